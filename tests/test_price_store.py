"""The loader on a dirty store: odd headers, bad dates and closes, skipped files."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import price_store_tables
from tidemark.sources import price_store

# Made-up store files with every kind of defect the loader must survive.
A_CSV = """Date,Ticker,Close
2024-01-03,AAA,11
2024-01-02,AAA,10
not a date,AAA,12
2024-02-30,AAA,12
2024-01-04,AAA,N/A
2024-01-05,AAA,NaN
2024-01-08,AAA,12d
2024-01-09,AAA,"1,234.5"
2024-01-10,,7
2024-01-11 23:30:00-04:00,AAA,-1
2024-01-12,AAA,inf
2024-01-15,AAA
Date,Ticker,Close"""
B_CSV = """ close ,DATE,ticker,Volume
20,1/2/2024,0700,7
1.5e1,20240103,NA,1"""
STORE = {
    "a.csv": A_CSV,
    "b.CSV": B_CSV,
    "c.csv": "Date,Open\n2024-01-02,5",
    "header_only.csv": "Date,Ticker,Close",
    "empty.csv": None,
    "notes.txt": "Store notes\nsome text",
    "sub/d.csv": "Date,Ticker,Close\n2024-01-02,DDD,1",
    "e.csv.bak": "Date,Ticker,Close\n2024-01-02,EEE,1",
}


@pytest.fixture(scope="module")
def store(spark):
    return price_store_tables(spark, STORE)


def test_scan_keeps_only_clean_rows(store):
    got = sorted(tuple(r) for r in price_store.scan_price_dir(*store).collect())
    assert got == sorted([
        (dt.date(2024, 1, 2), "0700", 20.0),
        (dt.date(2024, 1, 3), "nan", 15.0),
        (dt.date(2024, 1, 2), "AAA", 10.0),
        (dt.date(2024, 1, 3), "AAA", 11.0),
        (dt.date(2024, 1, 11), "AAA", -1.0),
        (dt.date(2024, 1, 10), "nan", 7.0),
    ])


def test_file_status(store):
    got = {r["path"]: (r["status"], r["names"]) for r in price_store.file_status(store[0]).collect()}
    assert got["b.CSV"] == ("read", ["Close", "Date", "Ticker", "Volume"])
    assert got["c.csv"][0] == "missing_columns"
    assert got["header_only.csv"][0] == "read"
    assert got["empty.csv"] == ("empty", None)
    assert got["notes.txt"][0] == "not_csv"
    assert got["sub/d.csv"][0] == "subfolder"
    assert got["e.csv.bak"][0] == "not_csv"


def test_rejects_account_for_every_dropped_line(store):
    rejects = {(r["file_id"], r["line_no"]): r["reason"] for r in price_store.price_row_rejects(*store).collect()}
    loaded = price_store.scan_price_dir(*store).count()
    readable_lines = store[1].where("file_id in (1, 2, 4)").count()
    assert loaded + len(rejects) == readable_lines
    assert rejects[(1, 3)] == "bad_date" and rejects[(1, 4)] == "bad_date"
    assert rejects[(1, 5)] == "bad_close" and rejects[(1, 7)] == "bad_close"
    assert rejects[(1, 12)] == "bad_close"  # short line: no Close field
    assert rejects[(1, 13)] == "bad_date"  # repeated header line


def test_strict_loader_fails_on_unfit_files(spark, store):
    with pytest.raises(ValueError, match="c.csv"):
        price_store.scan_prices_strict(*store)
    ok = price_store_tables(spark, {"a.csv": A_CSV, "x.CSV": "junk", "sub/y.csv": "junk"})
    assert price_store.scan_prices_strict(*ok).count() == 4


def test_no_qualifying_file_fails_and_header_only_is_empty(spark):
    with pytest.raises(ValueError):
        price_store.scan_price_dir(*price_store_tables(spark, {"c.csv": "Date,Open\n2024-01-02,5"}))
    only = price_store_tables(spark, {"h.csv": "Date,Ticker,Close", "pad.csv": "Date,Ticker,Close\n"})
    assert price_store.scan_price_dir(*only).count() == 0
