"""Report snapshots, display text, the colour scale and refresh runs on built rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import PRICES_SCHEMA
from tidemark.plans import refresh
from tidemark.sources.store import read_store

REQUESTS_SCHEMA = (
    "request_id BIGINT, tickers STRING, lookback_period STRING, bar_interval STRING, "
    "requested_at TIMESTAMP_NTZ"
)
BATCHES_SCHEMA = (
    "batch_id BIGINT, request_id BIGINT, symbol STRING, vendor_columns STRING, fetched_at TIMESTAMP_NTZ"
)
BARS_SCHEMA = (
    "batch_id BIGINT, bar_time TIMESTAMP_NTZ, utc_offset_min INT, open DOUBLE, high DOUBLE, "
    "low DOUBLE, close DOUBLE, adj_close DOUBLE, volume BIGINT"
)
VENDOR = "Date,Open,High,Low,Close,Adj Close,Volume"


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


# ---------------------------------------------------------------- display and scale


# ---------------------------------------------------------------- report snapshots


def _versions(root):
    return sorted(p for p in os.listdir(root) if p.startswith("version=")) if os.path.isdir(root) else []


# ---------------------------------------------------------------- refresh runs


def _store_prices(spark):
    d = dt.date
    rows = [
        (d(2024, 1, 2), "AAA", 1.0), (d(2024, 1, 3), "AAA", 1.1), (d(2024, 1, 4), "AAA", 1.2),
        (d(2024, 1, 2), "BBB", 2.0), (d(2024, 1, 3), "BBB", 2.1),
        (d(2024, 1, 2), "CCC", 3.0), (d(2024, 1, 3), "CCC", 3.1),
        (d(2024, 1, 2), "DDD", 4.0),
    ]
    return spark.createDataFrame(rows, PRICES_SCHEMA)


def _bar(batch, when, close, adj=None):
    return (batch, when, None, close, close, close, close, adj if adj is not None else close, 100)


def _refresh_inputs(spark):
    t = dt.datetime
    # Request 1 asks for AAA twice (in different spellings), BBB and DDD, over one month.
    requests = [
        (1, " aaa,BBB , DDD,AAA,", "1mo", "1d", t(2024, 3, 1, 18, 0)),
        (2, "CCC", "max", "1wk", t(2024, 3, 5, 18, 0)),
    ]
    batches = [
        (10, 1, "AAA", VENDOR, t(2024, 3, 1, 18, 1)),
        (11, 1, "bbb", VENDOR, t(2024, 3, 1, 18, 1)),
        (12, 1, "DDD", VENDOR, t(2024, 3, 1, 18, 1)),
        (13, 1, "AAA", VENDOR, t(2024, 3, 1, 18, 2)),
        (20, 2, "CCC", "Date,Open,High,Low,Adj Close,Volume", t(2024, 3, 5, 18, 1)),
    ]
    bars = [
        # Batch 10 is superseded by the later batch 13 for AAA.
        _bar(10, t(2024, 2, 20), 9.0),
        _bar(13, t(2024, 1, 31), 7.0),          # outside the month before 2024-03-01
        _bar(13, t(2024, 2, 1), 7.5),           # the boundary day itself is outside
        _bar(13, t(2024, 2, 2), 8.0),
        _bar(13, t(2024, 2, 5), float("nan")),  # a NaN close is no close
        _bar(13, t(2024, 3, 1), 8.5),
        _bar(13, t(2024, 3, 2), 8.7),           # after the request date
        # BBB returned bars, but none inside the lookback: its history is emptied.
        _bar(11, t(2023, 12, 1), 2.5),
        # Batch 12 (DDD) returned nothing: DDD is missing and keeps its rows.
        # CCC uses Adj Close; weekly closes are the week's last bar, labelled with the Monday.
        _bar(20, t(2024, 2, 26), 0.0, 30.0),
        _bar(20, t(2024, 2, 29), 0.0, 31.0),
        _bar(20, t(2024, 3, 4), 0.0, 32.0),
    ]
    return (
        spark.createDataFrame(requests, REQUESTS_SCHEMA),
        spark.createDataFrame(batches, BATCHES_SCHEMA),
        spark.createDataFrame(bars, BARS_SCHEMA),
    )


AFTER_REQUEST_1 = [
    (dt.date(2024, 1, 2), "CCC", 3.0), (dt.date(2024, 1, 3), "CCC", 3.1),
    (dt.date(2024, 1, 2), "DDD", 4.0),
    (dt.date(2024, 2, 2), "AAA", 8.0), (dt.date(2024, 3, 1), "AAA", 8.5),
]
AFTER_BOTH = [r for r in AFTER_REQUEST_1 if r[1] != "CCC"] + [
    (dt.date(2024, 2, 26), "CCC", 31.0), (dt.date(2024, 3, 4), "CCC", 32.0),
]


def _key(rows):
    return sorted(rows, key=lambda r: (r[1], r[0]))


def test_latest_request_replaces_only_its_fetched_tickers(spark, scratch):
    requests, batches, bars = _refresh_inputs(spark)
    only_first = requests.where("request_id = 1")
    root = f"{scratch}/store"
    result = refresh.fetch_bars_to_store(spark, root, _store_prices(spark), only_first, batches, bars)
    assert _key([tuple(r) for r in result.store.collect()]) == _key(AFTER_REQUEST_1)
    assert _rows(result.missing) == [(1, "DDD")]
    assert _rows(result.fetched) == [(1, "AAA"), (1, "BBB")]

    # Rerunning after a finished (or stopped) run leaves the same store.
    again = refresh.fetch_bars_to_store(spark, root, _store_prices(spark), only_first, batches, bars)
    assert _key([tuple(r) for r in again.store.collect()]) == _key(AFTER_REQUEST_1)


def test_replay_resumes_after_a_stop(spark, scratch):
    requests, batches, bars = _refresh_inputs(spark)
    root = f"{scratch}/store"
    # The second request has not landed yet when the first run ends.
    partial = refresh.replay_refresh_schedule(
        spark, root, _store_prices(spark), requests.where("request_id = 1"), batches, bars
    )
    assert _key([tuple(r) for r in partial.collect()]) == _key(AFTER_REQUEST_1)
    final = refresh.replay_refresh_schedule(
        spark, root, _store_prices(spark), requests, batches, bars, requests_per_step=1
    )
    assert _key([tuple(r) for r in final.collect()]) == _key(AFTER_BOTH)

    in_one_go = refresh.replay_refresh_schedule(
        spark, f"{scratch}/other", _store_prices(spark), requests, batches, bars
    )
    assert _key([tuple(r) for r in in_one_go.collect()]) == _key(AFTER_BOTH)
    assert _key([tuple(r) for r in read_store(spark, root).collect()]) == _key(AFTER_BOTH)


def test_refresh_and_build_reports_on_the_whole_store(spark, scratch):
    requests, batches, bars = _refresh_inputs(spark)
    result, summary = refresh.refresh_and_build(
        spark, f"{scratch}/store", f"{scratch}/report", _store_prices(spark), requests, batches, bars
    )
    got = {r["Ticker"]: r for r in summary.collect()}
    # The latest request refreshes CCC only; every ticker in the store is reported.
    assert set(got) == {"AAA", "BBB", "CCC", "DDD"}
    assert got["CCC"]["Last_Close"] == 32.0
    assert got["CCC"]["Total_Return"] == pytest.approx(32.0 / 31.0 - 1)
    assert got["AAA"]["Total_Return"] == pytest.approx(0.2)
    assert got["DDD"]["Total_Return"] is None
    assert _rows(result.missing) == []
    assert _rows(result.fetched) == [(2, "CCC")]


def test_unknown_interval_fails_the_refresh(spark, scratch):
    requests, batches, bars = _refresh_inputs(spark)
    odd = requests.withColumn("bar_interval", F.lit("5m"))
    with pytest.raises(Exception, match="unknown bar_interval"):
        refresh.refresh_frames(odd, batches, bars).rows.collect()


def test_a_request_that_lands_late_does_not_undo_a_newer_one(spark, scratch):
    requests, batches, bars = _refresh_inputs(spark)
    root = f"{scratch}/store"
    refresh.replay_refresh_schedule(spark, root, _store_prices(spark), requests.where("request_id = 2"), batches, bars)
    final = refresh.replay_refresh_schedule(spark, root, _store_prices(spark), requests, batches, bars)
    assert _key([tuple(r) for r in final.collect()]) == _key(AFTER_BOTH)
