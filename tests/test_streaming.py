"""Streaming jobs fed in pieces, with restarts, against their batch results."""

from __future__ import annotations

import datetime as dt

from tests.builders import price_store_tables
from tests.test_report_refresh import _refresh_inputs, _store_prices
from tests.test_requests import ROWS, export
from tidemark.plans import refresh
from tidemark.sources import price_store
from tidemark.sources import requests as req
from tidemark.sources.store import read_store
from tidemark.streaming import bars_store, price_files, request_counts
from tidemark.streaming.common import file_stream, run_to_end


def _land(df, folder, part):
    df.coalesce(1).write.mode("append").parquet(f"{folder}/part={part:03d}")


def _stream(spark, folder, like):
    return file_stream(spark, f"{folder}/*", like, max_files_per_trigger=1)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_counts_stream_matches_batch_counts_across_restarts(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/ckpt"
    rows = list(ROWS) + [("02/29/2024 01:00:00 PM", "Heat", "SOUTH", "Open")]
    full = export(spark, rows)
    # Later files carry rows of earlier months: late rows still count once.
    _land(full.where("unique_key > 6"), landing, 1)
    _land(full.where("unique_key <= 3"), landing, 2)
    q = request_counts.start_counts(_stream(spark, landing, full), ["Month"], out, ckpt)
    run_to_end(q)
    first = _sorted(request_counts.current_counts(spark, out))

    _land(full.where("unique_key > 3 AND unique_key <= 6"), landing, 3)
    q = request_counts.start_counts(_stream(spark, landing, full), ["Month"], out, ckpt)
    run_to_end(q)
    got = _sorted(request_counts.current_counts(spark, out))

    clean = req.clean_requests(req.scan_requests(full))
    expected = _sorted(clean.groupBy("Month").count())
    assert got == expected
    assert sum(n for _, n in first) < sum(n for _, n in got)

    # A restart with nothing new leaves the counts as they are.
    run_to_end(request_counts.start_counts(_stream(spark, landing, full), ["Month"], out, ckpt))
    assert _sorted(request_counts.current_counts(spark, out)) == expected


def test_price_file_stream_equals_the_batch_loader(spark, scratch):
    # Made-up store files: two clean, one without a Close column, one with a bad line.
    files, lines = price_store_tables(spark, {
        "a.csv": "Date,Ticker,Close\n2024-01-02,AAA,10\n2024-01-03,AAA,11",
        "b.CSV": " close ,DATE,ticker\n5,2024-01-02,BBB\nx,2024-01-03,BBB",
        "c.csv": "Date,Ticker,Open\n2024-01-02,CCC,1",
        "d.csv": "Ticker,Date,Close\nDDD,2024-01-05,7.5",
    })
    catalog, content = f"{scratch}/catalog", f"{scratch}/lines"
    out, ckpt = f"{scratch}/loaded", f"{scratch}/ckpt"

    def start(**options):
        return price_files.start_loading(
            _stream(spark, catalog, files), _stream(spark, content, lines), out, ckpt, **options
        )

    _land(files.where("file_id <= 2"), catalog, 1)
    _land(lines.where("file_id <= 2"), content, 1)
    run_to_end(start())
    assert len(_sorted(price_files.loaded_prices(spark, out))) == 3

    # While the stream runs: the last file's lines land before its catalog row, and the first
    # file's catalog row lands again; it must not load twice.
    query = start(available_now=False)
    for df, folder, part in [
        (lines.where("file_id > 2"), content, 2),
        (files.where("file_id > 2"), catalog, 2),
        (files.where("file_id = 1"), catalog, 3),
    ]:
        _land(df, folder, part)
        query.processAllAvailable()
    query.stop()
    expected = _sorted(price_store.scan_price_dir(files, lines))
    assert _sorted(price_files.loaded_prices(spark, out)) == expected
    assert (dt.date(2024, 1, 5), "DDD", 7.5) in expected
    run_to_end(start())
    assert _sorted(price_files.loaded_prices(spark, out)) == expected


def test_bar_stream_ends_at_the_replayed_store_whatever_the_arrival_order(spark, scratch):
    tables = _refresh_inputs(spark)
    requests, batches, bars = tables
    folders = [f"{scratch}/{name}" for name in ("requests", "batches", "bars")]
    store = f"{scratch}/store"

    def landed():
        return tuple(spark.read.schema(t.schema).parquet(f"{f}/*") for t, f in zip(tables, folders))

    def start(**options):
        streams = [_stream(spark, f, t) for t, f in zip(tables, folders)]
        return bars_store.start_store_updates(
            spark, *streams, landed, _store_prices(spark), store, f"{scratch}/ckpt", **options
        )

    # The newer request's bars land first, one of them before its download is known.
    _land(requests, folders[0], 1)
    _land(batches.where("batch_id NOT IN (11, 20)"), folders[1], 1)
    _land(bars.where("batch_id IN (13, 20)"), folders[2], 1)
    run_to_end(start())

    # While the stream runs: that download, then the older request's bars and the last download.
    query = start(available_now=False)
    for df, folder, part in [
        (batches.where("batch_id = 20"), folders[1], 2),
        (bars.where("batch_id NOT IN (13, 20)"), folders[2], 2),
        (batches.where("batch_id = 11"), folders[1], 3),
    ]:
        _land(df, folder, part)
        query.processAllAvailable()
    query.stop()

    replayed = refresh.replay_refresh_schedule(
        spark, f"{scratch}/replayed", _store_prices(spark), requests, batches, bars
    )
    assert _sorted(read_store(spark, store)) == _sorted(replayed)
