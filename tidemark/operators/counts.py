"""Counts over cleaned service requests: by type, month, borough and their pairs.

Every count is a ``groupBy`` with map-side partial aggregation, so a category
that holds a large share of rows is combined before the shuffle. Labels are
compared exactly as written. Top-k per group uses ``row_number`` with a limit,
which Spark plans as a per-partition group limit ahead of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_by(clean: DataFrame, *keys: str) -> DataFrame:
    """Rows per observed combination of ``keys``, as ``Count``."""
    return clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("Count"))


def top_k(counts: DataFrame, k: int, label: str) -> DataFrame:
    """The ``k`` rows with the highest Count, ties by ``label`` ascending."""
    return counts.orderBy(F.col("Count").desc(), F.col(label).asc()).limit(k)


def top_k_per_group(counts: DataFrame, group: str, label: str, k: int) -> DataFrame:
    """Per ``group``, the ``k`` rows with the highest Count, ties by ``label``."""
    w = Window.partitionBy(group).orderBy(F.col("Count").desc(), F.col(label).asc())
    return counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def with_share(counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``Share`` = Count / total Count (within ``within`` groups, else overall).

    The totals are an aggregate of the counts table: one row overall (broadcast)
    or one row per group (joined).
    """
    within = list(within)
    totals = counts.groupBy(*within).agg(F.sum("Count").alias("_total"))
    if within:
        joined = counts.join(totals, within)
    else:
        joined = counts.crossJoin(F.broadcast(totals))
    return joined.withColumn("Share", F.col("Count") / F.col("_total")).drop("_total")


def top_complaint_types(clean: DataFrame, k: int = 5) -> DataFrame:
    return top_k(count_by(clean, "Complaint_Type"), k, "Complaint_Type")


def monthly_counts(clean: DataFrame) -> DataFrame:
    return count_by(clean, "Month").orderBy("Month")


def borough_counts(clean: DataFrame) -> DataFrame:
    return count_by(clean, "Borough").orderBy(F.col("Count").desc(), F.col("Borough").asc())


def borough_share(clean: DataFrame) -> DataFrame:
    return with_share(count_by(clean, "Borough"))


def borough_type_counts(clean: DataFrame) -> DataFrame:
    return count_by(clean, "Borough", "Complaint_Type")


def top_types_per_borough(clean: DataFrame, k: int = 3) -> DataFrame:
    top = top_k_per_group(borough_type_counts(clean), "Borough", "Complaint_Type", k)
    return top.orderBy(F.col("Borough").asc(), F.col("Count").desc(), F.col("Complaint_Type").asc())


def monthly_type_counts(clean: DataFrame) -> DataFrame:
    return count_by(clean, "Month", "Complaint_Type")


def monthly_borough_counts(clean: DataFrame) -> DataFrame:
    return count_by(clean, "Month", "Borough")


def top_types_per_month(clean: DataFrame, k: int = 3) -> DataFrame:
    return top_k_per_group(monthly_type_counts(clean), "Month", "Complaint_Type", k)


def type_seasonal_profile(clean: DataFrame) -> DataFrame:
    """Per type and month of the year (1-12, all years pooled): Count and Share."""
    counts = count_by(
        clean.withColumn("Month_Of_Year", F.month("Created_Date")), "Complaint_Type", "Month_Of_Year"
    )
    return with_share(counts, ["Complaint_Type"]).select(
        "Complaint_Type", "Month_Of_Year", "Count", "Share"
    )


def service_request_report(clean: DataFrame, top_types: int = 5, top_per_borough: int = 3) -> DataFrame:
    """The whole report as one labelled table with four sections.

    All sections come from one (Month, Borough, Complaint_Type) count of the
    cleaned rows; Spark reuses that shuffle across the sections, so the
    exports are scanned and cleaned once.
    """
    base = count_by(clean, "Month", "Borough", "Complaint_Type")

    def rollup(*keys: str) -> DataFrame:
        return base.groupBy(*keys).agg(F.sum("Count").alias("Count"))

    null_text = F.lit(None).cast("string")
    null_share = F.lit(None).cast("double")
    types = top_k(rollup("Complaint_Type"), top_types, "Complaint_Type").select(
        F.lit("top_types").alias("section"),
        F.col("Complaint_Type").alias("label"),
        null_text.alias("detail"),
        "Count",
        null_share.alias("Share"),
    )
    monthly = rollup("Month").select(
        F.lit("monthly").alias("section"),
        F.col("Month").alias("label"),
        null_text.alias("detail"),
        "Count",
        null_share.alias("Share"),
    )
    boroughs = with_share(rollup("Borough")).select(
        F.lit("borough").alias("section"),
        F.col("Borough").alias("label"),
        null_text.alias("detail"),
        "Count",
        "Share",
    )
    top3 = top_k_per_group(
        rollup("Borough", "Complaint_Type"), "Borough", "Complaint_Type", top_per_borough
    ).select(
        F.lit("borough_top3").alias("section"),
        F.col("Borough").alias("label"),
        F.col("Complaint_Type").alias("detail"),
        "Count",
        null_share.alias("Share"),
    )
    return types.unionByName(monthly).unionByName(boroughs).unionByName(top3)
