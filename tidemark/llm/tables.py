"""How tables of texts are passed on: stored in the cluster's shared folder, broadcast if small, and in small batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import stored

__all__ = ["broadcast_if_small", "small_batches", "stored"]

_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(spark: SparkSession, size: str = "2m") -> None:
    """Pass at most ``size`` of rows to Python at once, unless the session has a limit of its own.

    Each running task holds such a batch twice outside of Spark's heap, in buffers that double as they fill, and
    its Python worker holds it once more; by default it may have 64 MB. A longer single row is a batch of its own.
    """
    if spark.conf.get(_BATCH, None) is None:
        spark.conf.set(_BATCH, size)


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has at most ``rows`` of them.

    A larger one is left to a shuffled join.
    """
    return F.broadcast(df) if df.count() <= rows else df
