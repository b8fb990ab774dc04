"""Stores and reports that several runs share, also after stops and with clocks that go back."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import PRICES_SCHEMA, price_store_tables, write_tables
from tests.test_report_refresh import BARS_SCHEMA, BATCHES_SCHEMA, REQUESTS_SCHEMA, VENDOR
from tidemark import jobs
from tidemark.sources import store
from tidemark.sources.tables import new_run_folder, shared_root, stored, temporary_tables

DAY = dt.date(2024, 1, 2)


@pytest.fixture
def no_success_files(spark):
    hadoop, name = spark.sparkContext._jsc.hadoopConfiguration(), "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    hadoop.set(name, "false")
    yield
    hadoop.unset(name)


def prices(spark, **closes):
    return spark.createDataFrame([(DAY, ticker, close) for ticker, close in closes.items()], PRICES_SCHEMA)


def closes(table):
    return {r.Ticker: r.Close for r in table.collect()}


def landed(spark, folder, request, ticker, values):
    """Tables in which one request, made up here, downloads one ticker's closes."""
    files, lines = price_store_tables(spark, {"a.csv": "Date,Ticker,Close\n2024-01-02,AAA,1\n2024-01-02,BBB,2\n2024-01-02,CCC,3"})
    at = dt.datetime(2024, 3, request, 18)
    bars = [(request, at - dt.timedelta(days=k), None, c, c, c, c, c, 1) for k, c in enumerate(values)]
    return write_tables(
        folder, price_files=files, price_lines=lines,
        refresh_requests=spark.createDataFrame([(request, ticker, "max", "1d", at)], REQUESTS_SCHEMA),
        fetch_batches=spark.createDataFrame([(request, request, ticker, VENDOR, at)], BATCHES_SCHEMA),
        vendor_bars=spark.createDataFrame(bars, BARS_SCHEMA),
    )


def test_a_second_refresh_keeps_what_the_first_one_stored(spark, scratch, no_success_files):
    root = f"{scratch}/lasting"
    jobs.fetch_bars_to_store(spark, landed(spark, f"{scratch}/one", 1, "AAA", [8.0]), root)
    summary = jobs.refresh_and_build(spark, landed(spark, f"{scratch}/two", 2, "CCC", [9.0, 6.0]), root)
    assert {r.Ticker: r.Last_Close for r in summary.collect()} == {"AAA": 8.0, "BBB": 2.0, "CCC": 9.0}
    changes = jobs.report_changes(spark, landed(spark, f"{scratch}/three", 3, "BBB", [4.0, 1.0]), root)
    assert {r.Ticker: tuple(r)[1:] for r in changes.collect()} == {
        "AAA": (8.0, 8.0, None, None, 2, 3), "BBB": (2.0, 4.0, None, 3.0, 3, 1), "CCC": (9.0, 9.0, 0.5, 0.5, 1, 2),
    }


def test_an_empty_store_and_one_emptied(spark, scratch):
    none = prices(spark, AAA=1.0).limit(0)
    store.seed_store(spark, f"{scratch}/a", none)
    assert store.read_store(spark, f"{scratch}/a").count() == 0
    store.seed_store(spark, f"{scratch}/b", prices(spark, AAA=1.0))
    store.replace_tickers(spark, f"{scratch}/b", none, prices(spark, AAA=1.0))
    assert store.read_store(spark, f"{scratch}/b").count() == 0


def test_temporary_tables_are_removed_and_others_stay(spark):
    kept = stored(spark.range(3), "kept")
    with pytest.raises(ZeroDivisionError), temporary_tables(spark):
        with temporary_tables(spark):
            inner = stored(spark.range(4), "inner").select(F.sum("id")).first()[0]
        outer = stored(spark.range(4), "outer").inputFiles()
        raise ZeroDivisionError
    path = shared_root(spark).removeprefix("file:")
    assert inner == 6 and not os.listdir(f"{path}/tidemark/inner") and not os.listdir(f"{path}/tidemark/outer") and outer
    assert kept.count() == 3 and new_run_folder(spark, "kept") != new_run_folder(spark, "kept")


def test_reports_leave_only_their_own_tables(spark, scratch):
    tables = landed(spark, f"{scratch}/one", 1, "AAA", [8.0, 9.0])
    jobs.refresh_and_build(spark, tables, f"{scratch}/lasting")
    folder = f"{shared_root(spark).removeprefix('file:')}/tidemark"
    count = lambda: sum(len(os.listdir(f"{folder}/{job}")) for job in os.listdir(folder))
    before = count()
    assert jobs.refresh_and_build(spark, tables, f"{scratch}/lasting").count() == 3
    assert count() == before
