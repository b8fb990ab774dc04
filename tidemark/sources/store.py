"""Tables in parts of which a write replaces only those it touches.

A part is all rows with one value of the table's key: a ticker's price history, or a bucket of requests.
Each write goes to a new version with the rows of the touched parts and a list saying which version holds
each part of the table by now. One commit row, written last, puts that list in force (see ``snapshots``),
so a run that stops at any point leaves the table as it was. Parts that were not touched are never
rewritten. One job at a time may write to a table.

The price store is such a table of Date, Ticker, Close, keyed by Ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import snapshots

STORE_COLUMNS = ("Date", "Ticker", "Close")
_ROWS, _PARTS, _VERSION = "rows", "parts", "_version"


def store_exists(spark: SparkSession, root: str) -> bool:
    """Whether a write to ``root`` was completed."""
    return snapshots.current_version(spark, root) is not None


def replace_parts(
    spark: SparkSession, root: str, rows: DataFrame, key: str, touched: DataFrame | None = None, order: tuple[str, ...] = ()
) -> None:
    """Replace each part named in ``touched`` (by default those that ``rows`` has) by its ``rows``, possibly none.

    Rows lie sorted by ``key`` and ``order``, so that readers of few parts skip most of a version. A large part is
    spread over several files.
    """
    before = snapshots.current_version(spark, root)
    version = snapshots.new_version()
    # Range partitioning keeps small parts together and splits a very large one over several tasks.
    sort = [key, *order]
    spread = rows.withColumn(_VERSION, F.lit(version)).repartitionByRange(*sort).sortWithinPartitions(*sort)
    written = spark.read.parquet(snapshots.write_table(spread, root, version, _ROWS))
    parts = (written if touched is None else touched).select(key).distinct().withColumn(_VERSION, F.lit(version))
    if before is not None:
        kept = spark.read.parquet(snapshots.table_path(root, before, _PARTS))
        parts = parts.unionByName(kept.join(parts, key, "left_anti"))
    snapshots.write_table(parts, root, version, _PARTS)
    snapshots.commit(spark, root, version)


def read_parts(spark: SparkSession, root: str, key: str, only: list | None = None) -> DataFrame:
    """The table's rows, or those of the parts in ``only``, which the scan then looks up."""
    parts = snapshots.read_current(spark, root, _PARTS)
    if only is not None:
        parts = parts.where(F.col(key).isin(only))
    versions = [r[_VERSION] for r in parts.select(_VERSION).distinct().collect()]
    if not versions:
        versions = [snapshots.current_version(spark, root)]
    rows = spark.read.parquet(*(snapshots.table_path(root, v, _ROWS) for v in sorted(versions)))
    if only is not None:
        rows = rows.where(F.col(key).isin(only))
    return rows.join(parts, [key, _VERSION], "left_semi").drop(_VERSION)


def restore_parts(spark: SparkSession, root: str, key: str, version: str, touched: DataFrame) -> None:
    """Put the parts named in ``touched`` back to what they were at ``version``; those it lacked disappear.

    Only the list of parts is written anew: earlier rows still lie in the versions that hold them.
    """
    now, then = (snapshots.read_version(spark, root, v, _PARTS) for v in (snapshots.current_version(spark, root), version))
    touched = touched.select(key).distinct()
    parts = now.join(touched, key, "left_anti").unionByName(then.join(touched, key, "left_semi"))
    restored = snapshots.new_version()
    no_rows = snapshots.read_version(spark, root, version, _ROWS).where(F.lit(False))
    snapshots.write_table(no_rows, root, restored, _ROWS)
    snapshots.write_table(parts, root, restored, _PARTS)
    snapshots.commit(spark, root, restored)


def seed_store(spark: SparkSession, root: str, prices: DataFrame) -> None:
    """Write ``prices`` as the whole store, unless one is there. An interrupted write is done again."""
    if not store_exists(spark, root):
        replace_parts(spark, root, prices.select(*STORE_COLUMNS), "Ticker", order=("Date",))


def replace_tickers(spark: SparkSession, root: str, rows: DataFrame, tickers: DataFrame) -> None:
    """Replace the whole history of each ticker in ``tickers`` by its ``rows``; other tickers keep theirs."""
    replace_parts(spark, root, rows.select(*STORE_COLUMNS), "Ticker", tickers, order=("Date",))


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The store's price rows."""
    return read_parts(spark, root, "Ticker").select(*STORE_COLUMNS)
