"""Load price files continuously as their catalog rows and lines land.

Both tables are read as one stream. Lines of a file that is in the catalog are parsed exactly as in
the batch loader; lines that land before their file's catalog row are set aside and loaded with it.
So every line is loaded once, in whatever order the two tables land. Each micro-batch writes its own
partition of every table, which a repeat after a restart replaces. A file whose catalog row lands
again is not loaded again, and files that do not qualify add nothing and never stop the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources import price_store

_EPOCH = "_epoch"
_FILES = "file_id BIGINT, path STRING, header STRING, _epoch BIGINT"
_LINES = "file_id BIGINT, line_no INT, fields ARRAY<STRING>, _epoch BIGINT"
_PRICES = "file_id BIGINT, line_no INT, Date DATE, Ticker STRING, Close DOUBLE, _epoch BIGINT"


def _write(rows: DataFrame, path: str, epoch: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/{_EPOCH}={epoch}")


def _load_batch(root: str):
    catalog, waiting, prices = f"{root}/catalog", f"{root}/waiting_lines", f"{root}/prices"

    def load(landed: DataFrame, epoch: int) -> None:
        spark = landed.sparkSession
        lines = landed.where("is_line").select("file_id", "line_no", "fields")
        files = landed.where("NOT is_line").select("file_id", "path", "header")
        # The first micro-batch has nothing before it; its own folders make the tables exist.
        if epoch == 0:
            before = spark.createDataFrame([], _FILES)
        else:
            before = spark.read.schema(_FILES).parquet(catalog).where(F.col(_EPOCH) < epoch)
        before = before.drop(_EPOCH)
        _write(files.dropDuplicates(["file_id"]).join(before, "file_id", "left_anti"), catalog, epoch)
        new = spark.read.schema(_FILES).parquet(f"{catalog}/{_EPOCH}={epoch}").drop(_EPOCH)
        known = before.unionByName(new)
        _write(lines.join(known, "file_id", "left_anti"), waiting, epoch)
        early = spark.read.schema(_LINES).parquet(waiting).where(F.col(_EPOCH) < epoch).drop(_EPOCH)
        parsed = price_store.parsed_price_lines(known, lines).unionByName(
            price_store.parsed_price_lines(new, early)
        )
        _write(parsed.where("Date IS NOT NULL AND Close IS NOT NULL"), prices, epoch)

    return load


def start_loading(
    files_stream: DataFrame,
    lines_stream: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading the price rows of arriving files into the tables below ``root``."""
    files = files_stream.select("file_id", "path", "header", F.lit(False).alias("is_line"))
    lines = lines_stream.select("file_id", "line_no", "fields", F.lit(True).alias("is_line"))
    writer = (
        files.unionByName(lines, allowMissingColumns=True)
        .writeStream.foreachBatch(_load_batch(root.rstrip("/")))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def loaded_prices(spark: SparkSession, root: str) -> DataFrame:
    """The rows loaded so far (Date, Ticker, Close)."""
    stored = spark.read.schema(_PRICES).parquet(f"{root.rstrip('/')}/prices")
    return stored.select(*price_store.PRICE_COLUMNS)
