"""Keep the price store current while requests, downloads and their bars land.

The three landed tables are watched as one stream of ids. Each micro-batch finds the requests that
its rows belong to and applies those again, from the tables as they are by then. A row that lands
before the rows it belongs to changes nothing yet; the request is applied when the last of them
lands. The request that last replaced each ticker is recorded next to the store, so late bars of an
older request never override a newer one's rows, and a micro-batch that is repeated after a restart
leaves the same store. Once everything has landed the store equals the replay of all requests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.refresh import apply_requests
from tidemark.sources import store as store_io
from tidemark.sources.tables import stored, temporary_tables

#: Reads the requests, downloads and bars that have landed by the time of the call.
Landed = Callable[[], tuple[DataFrame, DataFrame, DataFrame]]


def _apply_batch(spark: SparkSession, store_root: str, landed: Landed):
    def apply(changes: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            apply_changes(changes)

    def apply_changes(changes: DataFrame) -> None:
        requests, batches, bars = landed()
        downloads = changes.where("batch_id IS NOT NULL").select("batch_id").distinct()
        touched = (
            batches.join(downloads, "batch_id", "left_semi").select("request_id")
            .unionByName(changes.where("request_id IS NOT NULL").select("request_id"))
            .distinct()
        )
        step = stored(requests.join(touched, "request_id", "left_semi"), "touched_requests")
        # Bars land download by download, so this range of ids lets the scan skip most older files.
        ids = batches.join(step.select("request_id"), "request_id", "left_semi").agg(
            F.min("batch_id").alias("low"), F.max("batch_id").alias("high")
        ).first()
        if ids.low is not None:
            apply_requests(
                spark, store_root, step, batches, bars.where(F.col("batch_id").between(ids.low, ids.high))
            )

    return apply


def start_store_updates(
    spark: SparkSession,
    requests_stream: DataFrame,
    batches_stream: DataFrame,
    bars_stream: DataFrame,
    landed: Landed,
    initial_prices: DataFrame,
    store_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start applying what lands to the store at ``store_root``.

    ``landed`` reads the same three tables, each time anew. The store is seeded from
    ``initial_prices`` on first use.
    """
    store_io.seed_store(spark, store_root, initial_prices)
    none = F.lit(None).cast("bigint")
    changes = (
        bars_stream.select("batch_id", none.alias("request_id"))
        .unionByName(batches_stream.select("batch_id", none.alias("request_id")))
        .unionByName(requests_stream.select(none.alias("batch_id"), "request_id"))
    )
    writer = (
        changes.writeStream.foreachBatch(_apply_batch(spark, store_root, landed))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
