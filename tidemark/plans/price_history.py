"""One lasting price history from the store and all daily downloads.

A refresh replaces a ticker's whole stored history, so one over a short period loses older prices. The history
keeps them: a download only replaces the dates that it delivers, and a newer request's close wins wherever two
deliver one date, in whatever order they are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.refresh import refresh_frames
from tidemark.sources.store import read_parts, replace_parts, store_exists
from tidemark.sources.tables import stored

DAILY = ("1d", "1h")  # intervals whose rows are daily closes
_KEY = ["Ticker", "Date"]
_AGE = ["requested_at", "request_id"]  # newer requests compare greater


def daily_closes(requests: DataFrame, batches: DataFrame, bars: DataFrame) -> DataFrame:
    """Each ticker's and date's close from the newest daily request that delivers one, with that request."""
    daily = requests.where(F.col("bar_interval").isin(*DAILY))
    rows = refresh_frames(daily, batches, bars).rows.join(daily.select("request_id", "requested_at"), "request_id")
    newest = rows.groupBy(*_KEY).agg(F.max_by(F.struct("Close", "request_id", "requested_at"), F.struct(*_AGE)).alias("_row"))
    return newest.select("Date", "Ticker", "_row.*")


def update_history(spark: SparkSession, root: str, prices: DataFrame, closes: DataFrame) -> DataFrame:
    """Merge ``closes`` (see ``daily_closes``) into the history at ``root``; returns it with ``request_id``.

    A new history begins with the store's ``prices``, repeats included, without a request. Only tickers with new
    closes are written again. The history is a price store, from which reports can be built.
    """
    if not store_exists(spark, root):
        first = prices.select("Date", "Ticker", "Close", F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("timestamp_ntz").alias("requested_at"))
        replace_parts(spark, root, first, "Ticker", order=("Date",))
    closes = stored(closes, "daily_closes")
    old = read_parts(spark, root, "Ticker").join(closes.select("Ticker").distinct(), "Ticker", "left_semi")
    newer = old.where("request_id is not null").select(*_KEY, F.struct(*_AGE).alias("_age"))
    added = closes.join(newer, _KEY, "left").where(F.col("_age").isNull() | (F.struct(*_AGE) >= F.col("_age"))).drop("_age")
    added = stored(added, "new_closes")
    kept = old.join(added.select(*_KEY), _KEY, "left_anti")
    replace_parts(spark, root, kept.unionByName(added), "Ticker", closes.select("Ticker"), order=("Date",))
    return read_parts(spark, root, "Ticker").select("Date", "Ticker", "Close", "request_id")
