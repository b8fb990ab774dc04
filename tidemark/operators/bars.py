"""Refresh runs: watchlists, vendor bars, lookback periods and resampling.

A refresh request names tickers; each non-blank entry became one vendor
download (a batch) and each batch returned bars. These operators turn those
tables into the rows a request writes to the price store. All steps are joins
and aggregations keyed by request or batch; the per-request loop of a
single-machine script becomes set operations over every request at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parse import fail_if, finite
from tidemark.functions.text import strip

# Trailing periods a refresh may ask for, in months; "max" has no lower bound.
LOOKBACK_MONTHS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "2y": 24}
MAX_LOOKBACK = "max"
# Bar intervals and the store period each one produces.
INTERVAL_UNITS = {"1d": "day", "1h": "day", "1wk": "week", "1mo": "month"}


def normalise_symbol(c: Column) -> Column:
    return F.upper(strip(c))


def parse_watchlist(requests: DataFrame) -> DataFrame:
    """(request_id, Ticker) for every distinct non-blank entry of each watchlist."""
    entries = requests.select(
        "request_id", F.explode(F.split(F.col("tickers"), ",", -1)).alias("_entry")
    )
    named = entries.select("request_id", normalise_symbol(F.col("_entry")).alias("Ticker"))
    return named.where(F.col("Ticker") != "").distinct()


def normalize_bars(bars: DataFrame, batches: DataFrame) -> DataFrame:
    """Vendor bars as price bars: request_id, batch_id, Ticker, Date, bar_time, Close.

    Close comes from the ``close`` column when the batch's vendor columns list
    ``Close``, else from ``adj_close`` when they list ``Adj Close``; the choice
    is per batch. A batch with bars that lists neither fails the job. NaN is
    NULL. Date is the bar's own local calendar date.
    """
    names = F.split(F.col("vendor_columns"), ",", -1)
    source = (
        F.when(F.array_contains(names, "Close"), F.lit("close"))
        .when(F.array_contains(names, "Adj Close"), F.lit("adj_close"))
    )
    b = batches.select(
        "batch_id", "request_id", normalise_symbol(F.col("symbol")).alias("Ticker"),
        source.alias("_source"),
    )
    joined = bars.join(b, "batch_id")
    # Naming the bar's time keeps the check above the join: a download without bars may lack both.
    checked = joined.where(
        fail_if(F.col("_source").isNull() & F.col("bar_time").isNotNull(), "a vendor download has neither Close nor Adj Close")
    )
    close = F.when(F.col("_source") == "close", F.col("close")).otherwise(F.col("adj_close"))
    return checked.select(
        "request_id",
        "batch_id",
        "Ticker",
        F.to_date(F.col("bar_time")).alias("Date"),
        F.col("bar_time"),
        finite(close).alias("Close"),
    )


def batches_with_bars(bars: DataFrame, batches: DataFrame) -> DataFrame:
    """Batches that returned at least one bar: batch_id, request_id, Ticker, fetched_at."""
    returned = bars.select("batch_id").distinct()
    return batches.join(returned, "batch_id", "left_semi").select(
        "batch_id", "request_id", normalise_symbol(F.col("symbol")).alias("Ticker"), "fetched_at"
    )


def counting_batches(bars: DataFrame, batches: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per requested (request_id, Ticker), the batch whose bars count.

    That is the latest batch (by fetched_at, then batch_id) of the request for
    the ticker that returned bars; later empty downloads change nothing.
    """
    full = batches_with_bars(bars, batches)
    latest = full.groupBy("request_id", "Ticker").agg(
        F.max_by("batch_id", F.struct("fetched_at", "batch_id")).alias("batch_id")
    )
    return latest.join(watchlist, ["request_id", "Ticker"], "left_semi")


def filter_watchlist(normalized: DataFrame, counting: DataFrame) -> DataFrame:
    """Bars of the counting batch of each requested ticker; repeats inside it stay."""
    return normalized.join(counting.select("batch_id"), "batch_id", "left_semi").select(
        "request_id", "batch_id", "Ticker", "Date", "bar_time", "Close"
    )


def missing_tickers(watchlist: DataFrame, bars: DataFrame, batches: DataFrame) -> DataFrame:
    """Requested (request_id, Ticker) pairs none of whose batches returned a bar."""
    full = batches_with_bars(bars, batches).select("request_id", "Ticker")
    return watchlist.join(full, ["request_id", "Ticker"], "left_anti")


def _months_back(period: Column) -> Column:
    m = F.lit(None).cast("int")
    for name, n in LOOKBACK_MONTHS.items():
        m = F.when(period == name, F.lit(n)).otherwise(m)
    return m


def filter_lookback(kept: DataFrame, requests: DataFrame) -> DataFrame:
    """Bars inside their request's trailing period, which ends on the request date.

    Keeps Date <= as_of and, unless the period is 'max', Date > as_of minus the
    period's months (day of month clamped to the month's end). Any other period
    text fails the job.
    """
    r = requests.select(
        "request_id",
        F.col("lookback_period").alias("_period"),
        F.to_date(F.col("requested_at")).alias("_as_of"),
    )
    joined = kept.join(r, "request_id")
    known = F.col("_period").isin(*LOOKBACK_MONTHS, MAX_LOOKBACK)
    checked = joined.where(fail_if(~known, "unknown lookback_period"))
    months = _months_back(F.col("_period"))
    inside = (F.col("Date") <= F.col("_as_of")) & (
        (F.col("_period") == MAX_LOOKBACK) | (F.col("Date") > F.add_months(F.col("_as_of"), -months))
    )
    return checked.where(inside).select(*kept.columns)


def period_start(date: Column, unit: str) -> Column:
    """First day of the day, Monday-starting week or month containing ``date``."""
    if unit == "day":
        return date
    if unit == "week":
        return F.trunc(date, "week")
    if unit == "month":
        return F.trunc(date, "month")
    raise ValueError(f"unknown period unit {unit!r}")


def resample_close(normalized: DataFrame, unit: str, label: str) -> DataFrame:
    """One close per batch and period: the close of the period's latest bar."""
    priced = normalized.where(F.col("Close").isNotNull())
    return priced.groupBy("batch_id", "Ticker", period_start(F.col("Date"), unit).alias(label)).agg(
        F.max_by("Close", "bar_time").alias("Close")
    )


def refresh_rows(in_period: DataFrame, requests: DataFrame) -> DataFrame:
    """The rows each request writes: one close per requested ticker and period.

    The period is the request's bar interval: dates for 1d and 1h, Monday weeks
    for 1wk, months for 1mo; any other interval fails the job. Date is the
    period's first day and Close that of its latest bar with a close.
    """
    r = requests.select("request_id", F.col("bar_interval").alias("_interval"))
    joined = in_period.where(F.col("Close").isNotNull()).join(r, "request_id")
    checked = joined.where(fail_if(~F.col("_interval").isin(*INTERVAL_UNITS), "unknown bar_interval"))
    day, week, month = (period_start(F.col("Date"), u) for u in ("day", "week", "month"))
    unit = F.col("_interval")
    start = (
        F.when(unit.isin("1d", "1h"), day)
        .when(unit == "1wk", week)
        .otherwise(month)
    )
    return checked.groupBy("request_id", "Ticker", start.alias("Date")).agg(
        F.max_by("Close", "bar_time").alias("Close")
    )


def fetched_tickers(watchlist: DataFrame, missing: DataFrame) -> DataFrame:
    """Requested (request_id, Ticker) pairs that are not missing."""
    return watchlist.join(missing, ["request_id", "Ticker"], "left_anti")


def refresh_run_report(
    requests: DataFrame,
    watchlist: DataFrame,
    batches: DataFrame,
    bars: DataFrame,
    missing: DataFrame,
    written: DataFrame,
) -> DataFrame:
    """Per request: requested, downloads, fetched, missing, bars and rows_written.

    Each count is an aggregate keyed by request_id, joined to every request
    (absent counts are 0).
    """

    def per_request(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("request_id").agg(F.count(F.lit(1)).alias(name))

    bar_counts = bars.join(batches.select("batch_id", "request_id"), "batch_id")
    out = requests.select("request_id")
    for df, name in (
        (watchlist, "requested"),
        (batches, "downloads"),
        (missing, "missing"),
        (bar_counts, "bars"),
        (written, "rows_written"),
    ):
        out = out.join(per_request(df, name), "request_id", "left")
    filled = out.na.fill(0, ["requested", "downloads", "missing", "bars", "rows_written"])
    return filled.select(
        "request_id",
        "requested",
        "downloads",
        (F.col("requested") - F.col("missing")).alias("fetched"),
        "missing",
        "bars",
        "rows_written",
    )


def latest_request(requests: DataFrame) -> DataFrame:
    """The one request with the greatest requested_at (ties: larger request_id)."""
    top = requests.agg(
        F.max_by("request_id", F.struct("requested_at", "request_id")).alias("request_id")
    )
    return requests.join(F.broadcast(top), "request_id", "left_semi")


def price_corrections(old: DataFrame, new: DataFrame, fetched: DataFrame) -> DataFrame:
    """Dates whose stored close a refresh adds, removes or changes, per fetched ticker.

    ``old`` and ``new`` are (Date, Ticker, Close); ``fetched`` holds the fetched
    tickers. Fails if a fetched ticker's old rows repeat a date.
    """
    tickers = fetched.select("Ticker").distinct()
    old_rows = old.join(tickers, "Ticker", "left_semi")
    per_date = old_rows.groupBy("Ticker", "Date").agg(
        F.count(F.lit(1)).alias("_n"), F.max("Close").alias("Old_Close")
    )
    old_checked = per_date.where(
        fail_if(F.col("_n") > 1, "a fetched ticker's stored rows repeat a date")
    ).drop("_n")
    new_rows = new.join(tickers, "Ticker", "left_semi").select(
        "Ticker", "Date", F.col("Close").alias("New_Close")
    )
    both = old_checked.join(new_rows, ["Ticker", "Date"], "full_outer")
    change = (
        F.when(F.col("Old_Close").isNull(), "added")
        .when(F.col("New_Close").isNull(), "removed")
        .when(F.col("Old_Close") != F.col("New_Close"), "changed")
    )
    return both.select("Ticker", "Date", "Old_Close", "New_Close", change.alias("change")).where(
        F.col("change").isNotNull()
    )
