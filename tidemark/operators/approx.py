"""Bounded-memory estimates: frequent complaint types and distinct requests per month.

Both are Spark's own sketch aggregates. They have a fixed size and merge
map-side, so the shuffle carries sketches, never the values themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labels the sketch tracks. Estimates miss by at most 3.5 / 16384 of the rows, about 0.02%.
TRACKED_LABELS = 12_000


def approx_top_k(df: DataFrame, label: str, k: int = 5, tracked: int = TRACKED_LABELS) -> DataFrame:
    """The ``k`` labels with the highest estimated count; NULL labels are left out."""
    top = df.where(F.col(label).isNotNull()).agg(F.expr(f"approx_top_k(`{label}`, {k}, {tracked})").alias("_top"))
    return top.select(F.inline("_top").alias(label, "Count"))


def approx_distinct_by(df: DataFrame, key: str, value: str, alias: str, rsd: float = 0.0075) -> DataFrame:
    """Estimated distinct ``value`` count per ``key`` (at least 1 for any present key).

    A relative standard deviation of 0.75% gives Spark's sketch 2^15 registers
    (a standard error near 0.6%), so an estimate misses the truth by more than
    2% with a probability well under 0.1%. The sketch is fixed-size and merges
    map-side: the shuffle carries one sketch per key and partition, never the
    distinct values themselves.
    """
    est = df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias(alias))
    return est.withColumn(alias, F.greatest(F.col(alias), F.lit(1)).cast("long"))
