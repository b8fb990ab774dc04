"""The close pivot and the notebook run on built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import price_store_tables
from tidemark.sources import price_store

D = dt.date


# Made-up store roots for the notebook run.
CLEAN = {
    "x.csv": "Date,Ticker,Close\n2024-01-02,XXX,10\n2024-01-03,XXX,12\n2024-01-04,XXX,9",
    "y.csv": "Ticker,Close,Date\nYYY,5,2024-01-02\nYYY,6,2024-01-03",
    "z.csv": "Date,Ticker,Close,Volume\n2024-01-02,ZZZ,7,100",
    "notes.txt": "not a price file",
    "sub/w.csv": "date,ticker,close\n2024-01-02,WWW,1",
}


def test_notebook_run_fails_on_an_unfit_root_file(spark, scratch):
    dirty = dict(CLEAN, **{"lower.csv": "date,ticker,close\n2024-01-02,LLL,1"})
    with pytest.raises(ValueError, match="lower.csv"):
        price_store.scan_prices_strict(*price_store_tables(spark, dirty))
