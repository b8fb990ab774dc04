"""Properties of the series metrics, checked against a brute-force computation.

Results must not depend on row order or partitioning, scaling every close of a
ticker leaves its returns and volatility unchanged, and the plan keeps the
windows JVM-side and partitioned by ticker.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import PRICES_SCHEMA
from tidemark.operators import series

COLS = ["Pct_Change", "MA_10", "MA_30", "Vol_10"]


def brute_force_metrics(rows: list[tuple]) -> dict[tuple, tuple]:
    """Per (Date, Ticker): Pct_Change, MA_10, MA_30, Vol_10 by plain pandas per ticker."""
    df = pd.DataFrame(rows, columns=["Date", "Ticker", "Close"])
    out = {}
    for ticker, g in df.groupby("Ticker"):
        g = g.sort_values(["Date", "Close"]).reset_index(drop=True)
        pct = g["Close"] / g["Close"].shift(1) - 1
        ma10 = g["Close"].rolling(10).mean()
        ma30 = g["Close"].rolling(30).mean()
        vol = pct.rolling(10).std() * math.sqrt(252)
        for i in range(len(g)):
            vals = tuple(None if pd.isna(v[i]) else float(v[i]) for v in (pct, ma10, ma30, vol))
            out[(g["Date"][i], ticker)] = vals
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def _metrics(spark, rows, partitions):
    df = spark.createDataFrame(rows, PRICES_SCHEMA).repartition(partitions)
    got = series.price_metrics(df).collect()
    return {(r["Date"], r["Ticker"]): tuple(r[c] for c in COLS) for r in got}


series_strategy = st.dictionaries(
    keys=st.sampled_from(["AAA", "BBB", "CCC", "D.E"]),
    values=st.lists(st.floats(min_value=0.5, max_value=500.0), min_size=1, max_size=45),
    min_size=1,
    max_size=3,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=series_strategy, seed=st.integers(0, 10_000), partitions=st.integers(1, 7))
def test_metrics_match_brute_force_in_any_order_and_partitioning(spark, data, seed, partitions):
    start = dt.date(2024, 1, 1)
    rows = [
        (start + dt.timedelta(days=2 * i), t, round(c, 4))
        for t, closes in data.items()
        for i, c in enumerate(closes)
    ]
    random.Random(seed).shuffle(rows)
    got = _metrics(spark, rows, partitions)
    expected = brute_force_metrics(rows)
    assert set(got) == set(expected)
    for key, vals in expected.items():
        assert all(_close(a, b) for a, b in zip(got[key], vals)), (key, got[key], vals)


def test_scaling_closes_keeps_returns_and_volatility(spark):
    rng = random.Random(5)
    start = dt.date(2024, 1, 1)
    rows = [(start + dt.timedelta(days=i), "AAA", rng.uniform(10, 20)) for i in range(60)]
    scaled = [(d, t, c * 37.5) for d, t, c in rows]
    a = series.ticker_summary(spark.createDataFrame(rows, PRICES_SCHEMA)).collect()[0]
    b = series.ticker_summary(spark.createDataFrame(scaled, PRICES_SCHEMA)).collect()[0]
    for c in ("Total_Return", "Return_5D", "Vol_10"):
        assert b[c] == pytest.approx(a[c], rel=1e-9)
    assert b["Last_Close"] == pytest.approx(a["Last_Close"] * 37.5)


def test_metrics_plan_stays_in_the_jvm_and_partitions_windows_by_ticker(spark):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), "AAA", 1.0 + i) for i in range(40)]
    df = series.price_metrics(spark.createDataFrame(rows, PRICES_SCHEMA))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    assert all("[Ticker" in line.split("]", 1)[1] for line in windows), windows
