"""Refresh runs against the price store.

``refresh_frames`` derives, for any set of requests at once, everything a run
needs: watchlists, counting downloads, missing tickers, fetched tickers and
the rows each request writes. The plans then apply them to the store:

- ``fetch_bars_to_store``: the latest request replaces its fetched tickers;
- ``refresh_and_build``: that, then the full report from the whole store;
- ``replay_refresh_schedule``: every request in time order. A ticker's final
  history is the rows of the last request that fetched it, so the replay is a
  per-ticker "latest wins" join rather than a loop over requests. Requests are
  applied in time-ordered steps, each recorded in a progress table, so a run
  that stops resumes after the last recorded step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import bars as ops
from tidemark.operators.sequence import with_positions
from tidemark.plans.price_report import build_price_report
from tidemark.sources import snapshots
from tidemark.sources import store as store_io
from tidemark.sources.tables import path_exists, stored


@dataclass
class RefreshFrames:
    watchlist: DataFrame  # request_id, Ticker
    missing: DataFrame  # request_id, Ticker
    fetched: DataFrame  # request_id, Ticker
    normalized: DataFrame  # bars of the requests' batches as price bars
    rows: DataFrame  # request_id, Ticker, Date, Close (fetched tickers only)


def refresh_frames(requests: DataFrame, batches: DataFrame, bars: DataFrame) -> RefreshFrames:
    """All refresh intermediates for the requests in ``requests``."""
    batches = batches.join(requests.select("request_id"), "request_id", "left_semi")
    bars = bars.join(batches.select("batch_id"), "batch_id", "left_semi")
    watchlist = ops.parse_watchlist(requests)
    missing = ops.missing_tickers(watchlist, bars, batches)
    fetched = ops.fetched_tickers(watchlist, missing)
    normalized = ops.normalize_bars(bars, batches)
    counting = ops.counting_batches(bars, batches, watchlist)
    in_period = ops.filter_lookback(ops.filter_watchlist(normalized, counting), requests)
    rows = ops.refresh_rows(in_period, requests).join(fetched, ["request_id", "Ticker"], "left_semi")
    return RefreshFrames(watchlist, missing, fetched, normalized, rows)


@dataclass
class RefreshResult:
    store: DataFrame  # Date, Ticker, Close after the refresh
    missing: DataFrame  # request_id, Ticker requested without bars
    fetched: DataFrame  # request_id, Ticker replaced in the store
    rows: DataFrame  # request_id, Ticker, Date, Close written


def fetch_bars_to_store(
    spark: SparkSession,
    store_root: str,
    initial_prices: DataFrame,
    requests: DataFrame,
    batches: DataFrame,
    bars: DataFrame,
) -> RefreshResult:
    """Apply the latest request to the store at ``store_root``.

    The store is first seeded from ``initial_prices`` if it does not exist yet.
    Each fetched ticker's partition is replaced by the request's rows (possibly
    none); tickers without bars and tickers not requested keep their rows.
    """
    latest = ops.latest_request(requests)
    f = refresh_frames(latest, batches, bars)
    store_io.seed_store(spark, store_root, initial_prices)
    store_io.replace_tickers(
        spark, store_root, f.rows.select("Date", "Ticker", "Close"), f.fetched.select("Ticker")
    )
    return RefreshResult(store_io.read_store(spark, store_root), f.missing, f.fetched, f.rows)


def refresh_and_build(
    spark: SparkSession,
    store_root: str,
    report_root: str,
    initial_prices: DataFrame,
    requests: DataFrame,
    batches: DataFrame,
    bars: DataFrame,
) -> tuple[RefreshResult, DataFrame]:
    """Refresh the store from the latest request, then rebuild the whole report.

    Returns the refresh result and the report's ticker summary. A repeated
    (Ticker, Date) in the refreshed store fails before any report write.
    """
    result = fetch_bars_to_store(spark, store_root, initial_prices, requests, batches, bars)
    summary = build_price_report(spark, result.store, report_root)
    return result, summary


def latest_fetch_per_ticker(requests: DataFrame, fetched: DataFrame) -> DataFrame:
    """Per Ticker, the request that fetched it last (by requested_at, then request_id)."""
    timed = fetched.join(requests.select("request_id", "requested_at"), "request_id")
    return timed.groupBy("Ticker").agg(
        F.max_by("request_id", F.struct("requested_at", "request_id")).alias("request_id")
    )


def store_refresh_history(prices: DataFrame, requests: DataFrame, batches: DataFrame, bars: DataFrame) -> DataFrame:
    """Per stored or fetched Ticker, the request that last replaced its history and when its download finished.

    NULL for tickers that no request fetched. Requests that got no bars for a ticker do not count.
    """
    counting = ops.counting_batches(bars, batches, ops.parse_watchlist(requests))
    timed = counting.join(batches.select("batch_id", "fetched_at"), "batch_id").join(requests.select("request_id", "requested_at"), "request_id")
    last = timed.groupBy("Ticker").agg(
        F.max_by(F.struct("request_id", "requested_at", "fetched_at"), F.struct("requested_at", "request_id")).alias("_last")
    )
    return prices.select("Ticker").distinct().join(last, "Ticker", "full_outer").select("Ticker", "_last.*")


_APPLIED = "_applied_requests"
_WINNERS = "_ticker_requests"
_WINNER = "Ticker STRING, request_id BIGINT, requested_at TIMESTAMP_NTZ"
_BEFORE = "_versions_before"


def apply_requests(
    spark: SparkSession, store_root: str, requests: DataFrame, batches: DataFrame, bars: DataFrame
) -> None:
    """Apply ``requests`` to the store, unless a newer request already replaced a ticker.

    Each ticker they fetched takes the rows of its latest request. That request is recorded next to
    the store, so requests may be applied in any order, and again when more of their bars have landed.
    """
    winners_path = f"{store_root.rstrip('/')}/{_WINNERS}"
    frames = refresh_frames(requests, batches, bars)
    winners = latest_fetch_per_ticker(requests, frames.fetched).join(
        requests.select("request_id", "requested_at"), "request_id"
    )
    if path_exists(spark, winners_path):
        # A request that landed late must not undo a newer one applied before it.
        before = spark.read.schema(_WINNER).parquet(winners_path).groupBy("Ticker").agg(
            F.max(F.struct("requested_at", "request_id")).alias("_newest")
        )
        winners = winners.join(before, "Ticker", "left").where(
            F.col("_newest").isNull() | (F.struct("requested_at", "request_id") >= F.col("_newest"))
        ).drop("_newest")
    winners = stored(winners.select("Ticker", "request_id", "requested_at"), "step_winners")
    rows = frames.rows.join(winners, ["request_id", "Ticker"], "left_semi")
    store_io.replace_tickers(
        spark, store_root, rows.select("Date", "Ticker", "Close"), winners.select("Ticker")
    )
    winners.write.mode("append").parquet(winners_path)


def replay_refresh_schedule(
    spark: SparkSession,
    store_root: str,
    initial_prices: DataFrame,
    requests: DataFrame,
    batches: DataFrame,
    bars: DataFrame,
    requests_per_step: int = 100_000,
) -> DataFrame:
    """Apply every request to the store in requested_at order; return the final store.

    Pending requests are numbered in time order and applied ``requests_per_step``
    at a time: within a step each fetched ticker takes the rows of its latest
    request there, written with partition overwrite, and the step's request ids
    are then appended to a progress table next to the store. A rerun skips
    recorded requests, so a stop never loses or redoes an applied step.
    The request that last replaced each ticker is recorded too.
    """
    store_io.seed_store(spark, store_root, initial_prices)
    applied_path = f"{store_root.rstrip('/')}/{_APPLIED}"
    pending = requests
    if path_exists(spark, applied_path):
        applied = spark.read.schema("request_id BIGINT").parquet(applied_path)
        pending = requests.join(applied, "request_id", "left_anti")
    order = [F.col("requested_at").asc(), F.col("request_id").asc()]
    numbered = with_positions(pending.select("request_id", "requested_at"), [], order, "_seq")
    # Freeze the step plan: the progress table changes while the steps run.
    stepped = numbered.withColumn(
        "_step", F.floor((F.col("_seq") - 1) / requests_per_step)
    ).checkpoint(eager=True)
    n_steps = stepped.agg(F.max("_step").alias("m")).collect()[0]["m"]
    n_steps = 0 if n_steps is None else int(n_steps) + 1
    for step in range(n_steps):
        ids = stepped.where(F.col("_step") == step).select("request_id")
        apply_requests(
            spark, store_root, requests.join(ids, "request_id", "left_semi"), batches, bars
        )
        ids.write.mode("append").parquet(applied_path)
    return store_io.read_store(spark, store_root)


def undo_latest_refresh(
    spark: SparkSession, store_root: str, initial_prices: DataFrame, requests: DataFrame, batches: DataFrame, bars: DataFrame
) -> DataFrame:
    """Apply every request to the store, then take the latest one back; returns the store.

    The store's version before the latest request is noted before that request is applied, so the tickers it
    replaced get their rows back from the store itself. A run that stops leaves the store before or after the
    undoing, and another run over the same requests ends with the same store: it never takes back a second one.
    """
    latest = ops.latest_request(requests).select("request_id").first()
    others = requests if latest is None else requests.where(F.col("request_id") != latest.request_id)
    store = replay_refresh_schedule(spark, store_root, initial_prices, others, batches, bars)
    if latest is None:
        return store
    if _version_before(spark, store_root, latest.request_id) is None:
        applied = spark.read.schema("request_id BIGINT").parquet(f"{store_root}/{_APPLIED}") if path_exists(spark, f"{store_root}/{_APPLIED}") else None
        if applied is not None and not applied.where(F.col("request_id") == latest.request_id).isEmpty():
            raise ValueError(f"request {latest.request_id} was applied without a note of the version before it")
        note = spark.createDataFrame([(latest.request_id, snapshots.current_version(spark, store_root))], "request_id BIGINT, version STRING")
        note.coalesce(1).write.mode("append").parquet(f"{store_root}/{_BEFORE}")
    replay_refresh_schedule(spark, store_root, initial_prices, requests, batches, bars)
    undo_refresh(spark, store_root, latest.request_id)
    return store_io.read_store(spark, store_root)


def _version_before(spark: SparkSession, store_root: str, request_id: int) -> str | None:
    path = f"{store_root}/{_BEFORE}"
    if not path_exists(spark, path):
        return None
    note = spark.read.schema("request_id BIGINT, version STRING").parquet(path).where(F.col("request_id") == request_id).first()
    return note.version if note else None


def undo_refresh(spark: SparkSession, store_root: str, request_id: int) -> None:
    """Give each ticker that ``request_id`` was the last to replace the rows it had before. Repeating it changes nothing."""
    replaced = spark.read.schema(_WINNER).parquet(f"{store_root}/{_WINNERS}").groupBy("Ticker").agg(
        F.max_by("request_id", F.struct("requested_at", "request_id")).alias("request_id")
    )
    tickers = replaced.where(F.col("request_id") == request_id).select("Ticker")
    store_io.restore_parts(spark, store_root, "Ticker", _version_before(spark, store_root, request_id), tickers)
