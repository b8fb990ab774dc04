"""Lasting price history, undone refreshes and the backtest, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.builders import series_prices
from tests.test_store import DAY, closes, landed, prices
from tidemark import jobs
from tidemark.operators import series
from tidemark.plans import price_history, refresh
from tidemark.sources import store
from tidemark.sources.tables import read_table

CLOSES = "Date DATE, Ticker STRING, Close DOUBLE, request_id BIGINT, requested_at TIMESTAMP_NTZ"


def tables(spark, folder):
    return [read_table(spark, folder, t) for t in ("refresh_requests", "fetch_batches", "vendor_bars")]


def test_the_latest_refresh_is_undone_once(spark, scratch, monkeypatch):
    root = f"{scratch}/lasting"
    one, two = landed(spark, f"{scratch}/one", 1, "AAA", [8.0]), landed(spark, f"{scratch}/two", 2, "AAA,DDD", [9.0, 6.0])
    jobs.replay_refresh_schedule(spark, one, root)
    both = [a.unionByName(b) for a, b in zip(tables(spark, one), tables(spark, two))]
    both[1] = both[1].replace("AAA,DDD", "AAA")  # of the second request's tickers only AAA has bars
    arguments = (spark, f"{root}/store", prices(spark), *both)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(refresh, "undo_refresh", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.undo_latest_refresh(*arguments)
    assert closes(store.read_store(spark, f"{root}/store"))["AAA"] in (9.0, 6.0)
    for _ in range(2):
        assert closes(refresh.undo_latest_refresh(*arguments)) == {"AAA": 8.0, "BBB": 2.0, "CCC": 3.0}


def test_undoing_a_new_ticker_removes_it(spark, scratch):
    folder = landed(spark, f"{scratch}/new", 4, "NEW", [5.0])
    assert closes(jobs.replay_refresh_schedule(spark, folder)) == {"AAA": 1.0, "BBB": 2.0, "CCC": 3.0, "NEW": 5.0}
    assert closes(jobs.undo_latest_refresh(spark, folder)) == {"AAA": 1.0, "BBB": 2.0, "CCC": 3.0}


def test_a_refresh_applied_without_a_note_is_not_undone(spark, scratch):
    folder = landed(spark, f"{scratch}/new", 4, "AAA", [5.0])
    jobs.replay_refresh_schedule(spark, folder, f"{scratch}/root")
    with pytest.raises(ValueError, match="without a note"):
        jobs.undo_latest_refresh(spark, folder, f"{scratch}/root")


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_history_does_not_depend_on_the_order_of_downloads(spark, scratch, order):
    day = lambda n: DAY + dt.timedelta(days=n)
    at = lambda n: dt.datetime(2024, 5, n)
    downloads = [
        [(day(0), "AAA", 10.0, 1, at(1)), (day(1), "AAA", 11.0, 1, at(1))],
        [(day(1), "AAA", 21.0, 2, at(2)), (day(2), "NEW", 22.0, 2, at(2))],
        [(day(1), "AAA", 31.0, 3, at(2)), (day(3), "AAA", 33.0, 3, at(2))],
    ]
    # AAA repeats a date that is delivered anew, BBB one that is not.
    first = prices(spark, AAA=1.0, BBB=2.0).unionByName(prices(spark, AAA=1.5, BBB=2.0))
    for i in order:
        got = price_history.update_history(spark, f"{scratch}/history", first, spark.createDataFrame(downloads[i], CLOSES))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (day(0), "AAA", 10.0, 1), (day(1), "AAA", 31.0, 3), (day(3), "AAA", 33.0, 3), (day(2), "NEW", 22.0, 2),
        (DAY, "BBB", 2.0, None), (DAY, "BBB", 2.0, None),
    ], key=str)
    assert store.read_store(spark, f"{scratch}/history").columns == ["Date", "Ticker", "Close"]


def backtested(values):
    """Row by row: (strategy, hold, held rows, entries)."""
    mean = lambda k, n: sum(values[k - n + 1 : k + 1]) / n
    total, held, entries, before = 1.0, 0, 0, False
    for k in range(30, len(values)):
        now = mean(k - 1, 10) - mean(k - 1, 30) > 1e-9 * mean(k - 1, 30)
        total *= values[k] / values[k - 1] if now else 1
        held, entries, before = held + now, entries + (now and not before), now
    return (total - 1, values[-1] / values[29] - 1, held, entries) if len(values) > 30 else (None, None, 0, 0)


@pytest.mark.parametrize("bucket_rows", [32, 50_000])
def test_backtest_follows_the_averages(spark, bucket_rows):
    wave = [50 + 20 * math.sin(k / 9) + k % 3 for k in range(200)]
    own = {"wave": wave, "scaled": [x * 1e-4 for x in wave], "flat": [0.1] * 80, "short": wave[:30], "just": wave[:31], "rise": [1.01**k for k in range(70)]}
    got = series.crossover_backtest(series_prices(spark, own), bucket_rows)
    assert got.columns == ["Ticker", "Strategy_Return", "Hold_Return", "Held_Rows", "Entries"]
    found = {r[0]: tuple(r)[1:] for r in got.collect()}
    assert found == {t: pytest.approx(backtested(v), abs=1e-9) for t, v in own.items()}
    assert found["flat"][2:] == (0, 0) and found["wave"][3] > 2
