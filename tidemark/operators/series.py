"""Per-ticker series analytics: returns, moving averages, volatility, summaries.

Rows of one ticker are ordered by Date, then Close (so repeated dates order
deterministically); "row k" means the k-th row in that order, and gaps between
dates are ignored. Windows are trailing ROWS frames evaluated by
``tidemark.operators.sequence`` so a very long ticker is split across tasks.
Warm-up rows are NULL until a frame is full, as in the spreadsheet the report
replaces.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parse import fail_if, month_label
from tidemark.operators.sequence import DEFAULT_BUCKET_ROWS, Frames, grouped_trailing_windows, with_positions

SHORT_WINDOW = 10
LONG_WINDOW = 30
RETURN_LAG = 5
PERIODS_PER_YEAR = 252

METRIC_COLUMNS = ("Date", "Ticker", "Close", "Pct_Change", "MA_10", "MA_30", "Vol_10")
SUMMARY_COLUMNS = ("Ticker", "Total_Return", "Return_5D", "Vol_10", "Last_Close")

_POS = "_pos"
_RET_N = "_ret_n"


def _full_mean(c: str, frames: Frames, n: int) -> Column:
    w = frames.rows(n)
    return F.when(F.count(c).over(w) == n, F.avg(c).over(w))


def _metric_stages(short: int, long: int, lag_n: int, periods_per_year: int):
    def returns(frames: Frames) -> dict[str, Column]:
        prev = F.lag("Close", 1).over(frames.ordered)
        back = F.lag("Close", lag_n).over(frames.ordered)
        return {
            "Pct_Change": F.try_divide(F.col("Close"), prev) - 1,
            f"MA_{short}": _full_mean("Close", frames, short),
            f"MA_{long}": _full_mean("Close", frames, long),
            _RET_N: F.try_divide(F.col("Close"), back) - 1,
        }

    def volatility(frames: Frames) -> dict[str, Column]:
        w = frames.rows(short)
        vol = F.stddev_samp("Pct_Change").over(w) * F.lit(math.sqrt(periods_per_year))
        return {f"Vol_{short}": F.when(F.count("Pct_Change").over(w) == short, vol)}

    return [returns, volatility]


def positioned_metrics(
    prices: DataFrame,
    date_col: str = "Date",
    periods_per_year: int = PERIODS_PER_YEAR,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Metrics plus the internal ``_pos`` (row number) and ``_ret_n`` columns.

    Columns of ``prices`` other than the price columns (such as a source file
    and line) are kept and tell repeated rows apart.
    """
    extra = [c for c in prices.columns if c not in (date_col, "Ticker", "Close")]
    order = [F.col(date_col).asc(), F.col("Close").asc()]
    lookback = max(LONG_WINDOW - 1, SHORT_WINDOW, RETURN_LAG)
    return grouped_trailing_windows(
        prices,
        ["Ticker"],
        order,
        _POS,
        lookback,
        _metric_stages(SHORT_WINDOW, LONG_WINDOW, RETURN_LAG, periods_per_year),
        bucket_rows=bucket_rows,
        tie=extra or None,
    )


def price_metrics(prices: DataFrame, periods_per_year: int = PERIODS_PER_YEAR) -> DataFrame:
    """Add Pct_Change, MA_10, MA_30 and Vol_10 to every price row, per ticker.

    Pct_Change is NULL on row 1 and after a zero close; MA_n is NULL before row
    n; Vol_10 is the sample deviation of the last ten Pct_Change values times
    sqrt(periods_per_year), NULL unless all ten exist.
    """
    return positioned_metrics(prices, periods_per_year=periods_per_year).select(*METRIC_COLUMNS)


def rolling_drawdown(prices: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Running_Max and Drawdown of every price row, per ticker in Date and Close order.

    Each bucket of a long ticker takes the highest close of the buckets before it from a
    small table of bucket maxima. Drawdown is NULL while the maximum is not positive.
    """
    rows = with_positions(prices, ["Ticker"], [F.col("Date").asc(), F.col("Close").asc()], _POS)
    rows = rows.withColumn("_bucket", F.floor((F.col(_POS) - 1) / bucket_rows))
    earlier = Window.partitionBy("Ticker").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    tops = rows.groupBy("Ticker", "_bucket").agg(F.max("Close").alias("_top"))
    tops = tops.select("Ticker", "_bucket", F.max("_top").over(earlier).alias("_before"))
    so_far = Window.partitionBy("Ticker", "_bucket").orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    highest = F.greatest(F.max("Close").over(so_far), F.col("_before"))
    return rows.join(tops, ["Ticker", "_bucket"]).select("Date", "Ticker", "Close", highest.alias("Running_Max")).withColumn(
        "Drawdown", F.when(F.col("Running_Max") > 0, F.col("Close") / F.col("Running_Max") - 1)
    )


def summary_from_metrics(m: DataFrame) -> DataFrame:
    """The ticker summary from ``positioned_metrics`` output."""
    pos = F.col(_POS)
    agg = m.groupBy("Ticker").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("Close", pos).alias("_first"),
        F.max_by("Close", pos).alias("Last_Close"),
        F.max_by(_RET_N, pos).alias("Return_5D"),
        F.max_by("Vol_10", F.when(F.col("Vol_10").isNotNull(), pos)).alias("Vol_10"),
    )
    total = F.when(F.col("_n") >= 2, F.try_divide(F.col("Last_Close"), F.col("_first")) - 1)
    return agg.select(
        "Ticker",
        total.alias("Total_Return"),
        "Return_5D",
        "Vol_10",
        "Last_Close",
    )


def ticker_summary(prices: DataFrame, periods_per_year: int = PERIODS_PER_YEAR) -> DataFrame:
    """One row per ticker: Total_Return, Return_5D, Vol_10 (latest non-NULL), Last_Close.

    Total_Return is last/first - 1 (NULL under 2 rows or a zero first close);
    Return_5D is last over the sixth-last close - 1 (NULL under 6 rows or a zero
    base). The final aggregate is partial per partition, so it stays balanced.
    """
    return summary_from_metrics(positioned_metrics(prices, periods_per_year=periods_per_year))


def summary_and_metrics(prices: DataFrame, periods_per_year: int = PERIODS_PER_YEAR):
    """(metrics, summary) sharing one positioned computation, for the report."""
    m = positioned_metrics(prices, periods_per_year=periods_per_year)
    return m.select(*METRIC_COLUMNS), summary_from_metrics(m)


def latest_metrics(prices: DataFrame) -> DataFrame:
    """The metrics of each ticker's last row (NULLs included)."""
    m = positioned_metrics(prices)
    last = m.groupBy("Ticker").agg(
        F.max_by(F.struct(*[F.col(c) for c in METRIC_COLUMNS]), F.col(_POS)).alias("_last")
    )
    return last.select(*[F.col("_last")[c].alias(c) for c in METRIC_COLUMNS])


def _last_in_period(prices: DataFrame, period: Column, label: str) -> DataFrame:
    """Each ticker's last close per period, by Date then Close."""
    return prices.groupBy("Ticker", period.alias(label)).agg(
        F.max_by("Close", F.struct("Date", "Close")).alias("Close")
    )


def weekly_price_metrics(prices: DataFrame, periods_per_year: int = PERIODS_PER_YEAR) -> DataFrame:
    """Metrics over weekly closes: last close per Monday-starting week."""
    weekly = _last_in_period(prices, F.trunc("Date", "week"), "Week")
    m = positioned_metrics(weekly, date_col="Week", periods_per_year=periods_per_year)
    return m.select("Week", *METRIC_COLUMNS[1:])


def monthly_ticker_summary(prices: DataFrame) -> DataFrame:
    """Per ticker and month: first and last close, return over last month, rows.

    The window runs over one row per ticker-month, so it stays small.
    """
    monthly = prices.groupBy("Ticker", month_label(F.col("Date")).alias("Month")).agg(
        F.min_by("Close", F.struct("Date", "Close")).alias("First_Close"),
        F.max_by("Close", F.struct("Date", "Close")).alias("Last_Close"),
        F.count(F.lit(1)).alias("Rows"),
    )
    prev = F.lag("Last_Close").over(Window.partitionBy("Ticker").orderBy("Month"))
    return monthly.select(
        "Ticker",
        "Month",
        "First_Close",
        "Last_Close",
        (F.try_divide(F.col("Last_Close"), prev) - 1).alias("Month_Return"),
        "Rows",
    )


def trailing_period(prices: DataFrame, months: int | None, as_of: Column | None = None) -> DataFrame:
    """Rows with as_of - months < Date <= as_of; as_of defaults to the latest Date.

    Month arithmetic keeps the day of month, clamped to the target month's end.
    ``months=None`` keeps everything up to as_of.
    """
    if as_of is None:
        latest = prices.agg(F.max("Date").alias("_as_of"))
        framed = prices.crossJoin(F.broadcast(latest))
    else:
        framed = prices.withColumn("_as_of", as_of)
    keep = F.col("Date") <= F.col("_as_of")
    if months is not None:
        keep = keep & (F.col("Date") > F.add_months(F.col("_as_of"), -months))
    return framed.where(keep).drop("_as_of")


def lookback_summary(prices: DataFrame, months: int = 3) -> DataFrame:
    """ticker_summary over the trailing ``months`` ending at the latest Date."""
    return ticker_summary(trailing_period(prices, months))


def market_beta(metrics: DataFrame, index: str) -> DataFrame:
    """How each ticker's daily returns follow those of the ``index`` ticker: Days, Beta and Correlation.

    ``metrics`` has Date, Ticker and Pct_Change. A ticker's rows are paired with the index's row of the same
    date, where both have a return. Beta is the covariance over the index's variance. Both figures are NULL
    under two pairs or if the index's returns in them are all equal, Correlation also if the ticker's are.
    Fails if the index has two rows on one date.
    """
    market = metrics.where(F.col("Ticker") == index).groupBy("Date").agg(
        F.count(F.lit(1)).alias("_n"), F.max("Pct_Change").alias("_market")
    )
    market = market.where(fail_if(F.col("_n") > 1, f"the index {index} repeats a date")).drop("_n")
    own, other = F.when(F.col("_market").isNotNull(), F.col("Pct_Change")), F.when(F.col("Pct_Change").isNotNull(), F.col("_market"))
    paired = metrics.select("Date", "Ticker", "Pct_Change").join(market, "Date", "left").select("Ticker", own.alias("x"), other.alias("y"))
    moments = paired.groupBy("Ticker").agg(
        F.count("x").alias("Days"),
        (F.min("x") < F.max("x")).alias("_moves"), (F.min("y") < F.max("y")).alias("_market_moves"),
        F.covar_pop("x", "y").alias("_cov"), F.var_pop("x").alias("_own_var"), F.var_pop("y").alias("_var"),
    )
    return moments.select(
        "Ticker", "Days",
        F.when(F.col("_market_moves"), F.try_divide("_cov", "_var")).alias("Beta"),
        F.when(F.col("_market_moves") & F.col("_moves"), F.try_divide("_cov", F.sqrt("_own_var") * F.sqrt("_var"))).alias("Correlation"),
    )


def crossover_backtest(prices: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """What holding each ticker only while its short average is above its long one would have returned.

    ``prices`` have positive closes. A row is held if the row before it has MA_10 above MA_30; averages that differ
    by a billionth or less count as equal. Hold_Return is that of holding from the first possible row on. Both
    returns are NULL until a ticker has a row after its first long average.
    """
    def averages(frames: Frames) -> dict[str, Column]:
        return {
            "_short": _full_mean("Close", frames, SHORT_WINDOW), "_long": _full_mean("Close", frames, LONG_WINDOW),
            "_gain": F.ln("Close") - F.ln(F.lag("Close", 1).over(frames.ordered)),
        }

    def signal(frames: Frames) -> dict[str, Column]:
        above = F.col("_short") - F.col("_long") > 1e-9 * F.greatest("_short", "_long")
        held = lambda rows: F.coalesce(F.lag(above, rows).over(frames.ordered), F.lit(False))
        return {"_held": held(1), "_held_before": held(2)}

    extra = [c for c in prices.columns if c not in ("Date", "Ticker", "Close")]
    order = [F.col("Date").asc(), F.col("Close").asc()]
    rows = grouped_trailing_windows(
        prices, ["Ticker"], order, _POS, LONG_WINDOW + 1, [averages, signal], bucket_rows=bucket_rows, tie=extra or None
    )
    totals = rows.groupBy("Ticker").agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum(F.when(F.col("_held"), F.col("_gain"))), F.lit(0.0)).alias("_gain"),
        F.max(F.when(F.col(_POS) == LONG_WINDOW, F.col("Close"))).alias("_from"), F.max_by("Close", _POS).alias("_to"),
        F.count_if("_held").alias("Held_Rows"), F.count_if(F.col("_held") & ~F.col("_held_before")).alias("Entries"),
    )
    long_enough = F.col("_n") > LONG_WINDOW
    return totals.select(
        "Ticker", F.when(long_enough, F.expm1("_gain")).alias("Strategy_Return"),
        F.when(long_enough, F.col("_to") / F.col("_from") - 1).alias("Hold_Return"), "Held_Rows", "Entries",
    )


def duplicate_price_keys(prices: DataFrame) -> DataFrame:
    """(Ticker, Date) pairs that occur more than once, with their row count n."""
    counts = prices.groupBy("Ticker", "Date").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > 1)


def store_ticker_coverage(sourced_prices: DataFrame) -> DataFrame:
    """Per ticker: rows, first and last date, and how many files contribute."""
    return sourced_prices.groupBy("Ticker").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.min("Date").alias("First_Date"),
        F.max("Date").alias("Last_Date"),
        F.count_distinct("file_id").alias("Files"),
    )
