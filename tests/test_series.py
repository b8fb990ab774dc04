"""Series metrics and summaries on short, flat, ramped and zero-priced tickers."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import series_prices
from tidemark.operators import series
from tidemark.operators.sequence import with_positions

SERIES = {
    "ONE": [10],
    "TWO": [10, 12],
    "FIVE": [10, 11, 12, 13, 14],
    "SIX": [10, 11, 12, 13, 14, 15],
    "FLAT": [50] * 11,
    "RAMP": list(range(1, 32)),
    "ZFIRST": [0, 5, 10],
    "ZBASE": [1, 0, 1, 1, 1, 1, 2],
    "ZLATE": [100, 110] * 5 + [100, 0, 100],
}
# Ticker: (Total_Return, Return_5D, Vol_10, Last_Close)
EXPECTED = {
    "ONE": (None, None, None, 10),
    "TWO": (0.2, None, None, 12),
    "FIVE": (0.4, None, None, 14),
    "SIX": (0.5, 0.5, None, 15),
    "FLAT": (0.0, 0.0, 0.0, 50),
    "RAMP": (30.0, 0.192308, 0.076006, 31),
    "ZFIRST": (None, None, None, 10),
    "ZBASE": (1.0, None, None, 2),
    "ZLATE": (0.0, -0.090909, 5.211836, 100),
}


def _r(v):
    return None if v is None else round(v, 6)


@pytest.fixture(scope="module")
def prices(spark):
    return series_prices(spark, SERIES)


def test_summary_edge_cases(prices):
    got = {r["Ticker"]: r for r in series.ticker_summary(prices).collect()}
    assert set(got) == set(EXPECTED)
    for ticker, (tr, r5, vol, last) in EXPECTED.items():
        r = got[ticker]
        assert (_r(r["Total_Return"]), _r(r["Return_5D"]), _r(r["Vol_10"]), r["Last_Close"]) == (
            tr, r5, vol, last
        ), ticker


def test_ramp_warm_up_boundaries(prices):
    m = series.price_metrics(prices).where("Ticker = 'RAMP'").orderBy("Date").collect()
    expect = {
        9: (0.125, None, None, None),
        10: (0.111111, 5.5, None, None),
        11: (0.1, 6.5, None, 4.401443),
        29: (0.035714, 24.5, None, 0.089947),
        30: (0.034483, 25.5, 15.5, 0.082532),
    }
    for row_no, values in expect.items():
        r = m[row_no - 1]
        assert tuple(_r(r[c]) for c in ("Pct_Change", "MA_10", "MA_30", "Vol_10")) == values
    assert m[0]["Pct_Change"] is None


def test_one_output_row_per_input_row_with_repeats(spark):
    p = series_prices(spark, {"DUP": [5, 6, 7]})
    doubled = p.unionByName(p)
    m = series.price_metrics(doubled)
    assert m.count() == 6
    # Each copy takes its own position: the second copy of a row returns 0.
    pct = sorted((r["Date"], r["Pct_Change"] is None, r["Pct_Change"]) for r in m.collect())
    assert [p[2] for p in pct if not p[1]].count(0.0) == 3


def test_empty_input_keeps_schemas(spark, prices):
    empty = prices.limit(0)
    assert series.price_metrics(empty).columns == list(series.METRIC_COLUMNS)
    assert series.ticker_summary(empty).columns == list(series.SUMMARY_COLUMNS)
    assert series.price_metrics(empty).count() == 0
    assert series.ticker_summary(empty).count() == 0


def test_split_path_for_a_hot_ticker_matches_plain_windows(spark):
    rng = random.Random(3)
    closes = [round(rng.uniform(1, 100), 2) for _ in range(400)]
    closes[50] = 0.0
    p = series_prices(spark, {"HOT": closes, "COLD": closes[:20]})
    # Exact repeats of some rows, as a backup copy of a file would add.
    p = p.unionByName(p.where(F.col("Close") > 90))
    plain = series.positioned_metrics(p, bucket_rows=10_000)
    split = series.positioned_metrics(p, bucket_rows=64)
    cols = list(series.METRIC_COLUMNS)

    def rows(df):
        return sorted((tuple(_r(v) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)

    assert rows(plain.select(cols)) == rows(split.select(cols))
    assert rows(series.summary_from_metrics(plain)) == rows(series.summary_from_metrics(split))


def test_weekly_and_monthly_rollups(spark):
    p = series_prices(spark, {"W": [float(i) for i in range(1, 22)]})  # 2024-01-01 is a Monday
    weekly = series.weekly_price_metrics(p).orderBy("Week").collect()
    assert [str(r["Week"]) for r in weekly] == ["2024-01-01", "2024-01-08", "2024-01-15"]
    assert [r["Close"] for r in weekly] == [7.0, 14.0, 21.0]
    monthly = series.monthly_ticker_summary(
        series_prices(spark, {"M": [float(i) for i in range(1, 41)]})
    ).orderBy("Month").collect()
    assert [(r["Month"], r["First_Close"], r["Last_Close"], r["Rows"]) for r in monthly] == [
        ("2024-01", 1.0, 31.0, 31), ("2024-02", 32.0, 40.0, 9)
    ]
    assert monthly[0]["Month_Return"] is None
    assert round(monthly[1]["Month_Return"], 6) == round(40 / 31 - 1, 6)


def test_lookback_window_clamps_month_end(spark):
    import datetime as dt

    rows = [(dt.date(2025, 2, 28), "A", 1.0), (dt.date(2025, 3, 1), "A", 2.0), (dt.date(2025, 5, 31), "A", 3.0)]
    p = spark.createDataFrame(rows, "Date DATE, Ticker STRING, Close DOUBLE")
    kept = series.trailing_period(p, 3).orderBy("Date").collect()
    assert [str(r["Date"]) for r in kept] == ["2025-03-01", "2025-05-31"]
    s = series.lookback_summary(p).collect()[0]
    assert s["Total_Return"] == 0.5


def test_latest_metrics_takes_last_position(prices):
    latest = {r["Ticker"]: r for r in series.latest_metrics(prices).collect()}
    assert latest["RAMP"]["Close"] == 31 and str(latest["RAMP"]["Date"]) == "2024-01-31"
    assert latest["ZLATE"]["Vol_10"] is None
    assert latest["SIX"]["MA_30"] is None


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_of_a_million_rows_match_a_plain_window(spark, reuse):
    # One ticker over several range partitions, with a column the ranking does not need.
    rows = spark.range(0, 1_000_000, 1, 8).select(
        F.date_add(F.lit("2000-01-01").cast("date"), (F.col("id") * 7919 % 1_000_003 % 9000).cast("int")).alias("Date"),
        F.lit("HOT").alias("Ticker"), (F.col("id") % 977).cast("double").alias("Close"), F.col("id").alias("line_no"),
    )
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = with_positions(rows, ["Ticker"], [F.col("Date").asc(), F.col("Close").asc()], tie=["line_no"])
        n, least, most, distinct = got.agg(F.count("*"), F.min("_pos"), F.max("_pos"), F.countDistinct("_pos")).first()
        assert (n, least, most, distinct) == (1_000_000, 1, 1_000_000, 1_000_000)
        plain = rows.withColumn("_pos", F.row_number().over(Window.partitionBy("Ticker").orderBy("Date", "Close")).cast("long"))
        columns = ["_pos", "Date", "Close"]
        assert got.select(columns).exceptAll(plain.select(columns)).count() == 0
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_drawdown_follows_the_highest_close_over_bucket_edges(spark):
    closes = [5.0, 10.0, 8.0, 4.0, 12.0, 6.0]
    p = series_prices(spark, {"A": closes, "B": [-1.0, 0.0, 2.0]})
    got = {(r["Ticker"], r["Close"]): (r["Running_Max"], r["Drawdown"]) for r in series.rolling_drawdown(p, bucket_rows=2).collect()}
    assert got["A", 4.0] == (10.0, 4.0 / 10.0 - 1) and got["A", 12.0] == (12.0, 0.0) and got["A", 6.0] == (12.0, -0.5)
    assert got["B", 0.0] == (0.0, None) and got["B", 2.0] == (2.0, 0.0)
