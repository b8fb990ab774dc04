"""Request counts maintained while exported rows arrive as a stream.

The counts are a streaming aggregation without a watermark: every row counts
once however late it arrives, and the state holds one row per group (months,
or borough and type pairs), which stays small. Each micro-batch writes the
complete counts as a new snapshot version named after the batch, so a batch
replayed after a restart rewrites the same version; the state store and the
checkpoint make sure no row is counted twice or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources import snapshots
from tidemark.sources.requests import clean_requests, scan_requests

COUNTS_TABLE = "counts"


def _snapshot_writer(out_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        version = f"batch-{batch_id:012d}"
        snapshots.write_table(batch, out_root, version, COUNTS_TABLE)
        snapshots.commit(batch.sparkSession, out_root, version)

    return write


def start_counts(
    exports: DataFrame, keys: list[str], out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start maintaining request counts by ``keys`` from a stream of exported rows.

    Rows are cleaned exactly as in the batch report; a kept row with an
    unparseable creation date fails the query.
    """
    clean = clean_requests(scan_requests(exports))
    counts = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("Count"))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(out_root))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_counts(spark, out_root: str) -> DataFrame:
    """The counts written by the latest finished micro-batch."""
    return snapshots.read_current(spark, out_root, COUNTS_TABLE)
