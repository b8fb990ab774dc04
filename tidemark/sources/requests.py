"""Service-request exports: token cleaning, report fields and merged current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.functions.parse import fail_if, month_label, parse_created
from tidemark.functions.text import null_if_token
from tidemark.sources.store import read_parts, replace_parts, store_exists

BUCKETS = 1024  # parts of the table of current requests; fixed once such a table exists
REPORT_COLUMNS = ("Created_Date", "Complaint_Type", "Borough", "Status", "Month")


def scan_requests(raw: DataFrame) -> DataFrame:
    """Every exported row, with missing-value tokens in text columns turned into NULL.

    Only exact, case-sensitive token matches change; other values and the
    non-text columns pass unchanged.
    """
    cols = []
    for f in raw.schema.fields:
        c = F.col(f.name)
        cols.append(null_if_token(c).alias(f.name) if isinstance(f.dataType, StringType) else c)
    return raw.select(*cols)


def clean_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose created date, type, borough and status are all present.

    ``requests`` must already have tokens turned into NULL (``scan_requests``).
    The creation time is parsed as MM/dd/yyyy hh:mm:ss AM|PM; an unparseable
    value on a kept row fails the job. The check is part of the filter, so it
    runs even when only counts that ignore the time are taken. ``keep`` names
    extra input columns to carry along.
    """
    present = (
        F.col("created_date").isNotNull()
        & F.col("complaint_type").isNotNull()
        & F.col("borough").isNotNull()
        & F.col("status").isNotNull()
    )
    created = parse_created(F.col("created_date"))
    message = "unparseable created_date on a request with all report fields"
    kept = requests.where(present).where(fail_if(present & created.isNull(), message))
    return kept.select(
        *[F.col(c) for c in keep],
        created.alias("Created_Date"),
        F.col("complaint_type").alias("Complaint_Type"),
        F.col("borough").alias("Borough"),
        F.col("status").alias("Status"),
        month_label(created).alias("Month"),
    )


def merge_request_exports(raw: DataFrame) -> DataFrame:
    """One current row per unique_key: the most recently exported version.

    A map-side-combined ``max_by`` keeps the newest row per key, so a key that
    is exported very often never gathers its copies in one task.
    """
    cols = [c for c in raw.columns]
    latest = raw.groupBy("unique_key").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("exported_at")).alias("_row")
    )
    return latest.select(*[F.col("_row")[c].alias(c) for c in cols])


def upsert_current_requests(spark: SparkSession, root: str, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` exports into the table of current requests at ``root``; returns the whole table.

    Requests lie in buckets by a hash of their number. Only the buckets that the exports touch are read and
    written again, so a small export leaves most of a large table alone.
    """
    incoming = incoming.withColumn("_bucket", F.pmod(F.xxhash64("unique_key"), F.lit(BUCKETS)).cast("int"))
    rows = incoming
    if store_exists(spark, root):
        touched = [r["_bucket"] for r in incoming.select("_bucket").distinct().collect()]
        rows = read_parts(spark, root, "_bucket", touched).unionByName(incoming)
    replace_parts(spark, root, merge_request_exports(rows), "_bucket", order=("unique_key",))
    return read_parts(spark, root, "_bucket").drop("_bucket")
