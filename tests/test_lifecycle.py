"""Status periods, backlog, response times and market beta on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.errors import PySparkException

from tests.test_requests import SCHEMA
from tidemark.operators import lifecycle, series
from tidemark.sources import requests as req

DAY = dt.datetime(2025, 1, 1)


def exports(spark, rows):
    """Made-up exports from (number, created, closed, type, status, days after the first export)."""
    data = [
        (key, created, closed, "AG", kind, "d", "NORTH", status, None, None, None, None, None, DAY + dt.timedelta(days=day))
        for key, created, closed, kind, status, day in rows
    ]
    return spark.createDataFrame(data, SCHEMA)


def closings(table):
    return lifecycle.with_closing_time(req.clean_requests(req.scan_requests(req.merge_request_exports(table)), ("closed_date",)))


@pytest.mark.parametrize("bucket_rows", [2, 50_000])
def test_status_periods(spark, bucket_rows):
    statuses = {1: ["Open", "Open", "Closed", "Open", "Open"], 2: ["N/A", None, "open", "Open"], 3: ["Closed"]}
    rows = [(k, "x", None, "t", s, day) for k, own in statuses.items() for day, s in enumerate(own)]
    random.Random(1).shuffle(rows)
    scanned = req.scan_requests(exports(spark, rows + rows[:4]))
    once = scanned.groupBy("unique_key", "exported_at").agg({"status": "max"}).withColumnRenamed("max(status)", "Status")
    at = lambda day: None if day is None else DAY + dt.timedelta(days=day)
    want = {
        (1, "Open", at(0), at(2)), (1, "Closed", at(2), at(3)), (1, "Open", at(3), None),
        (2, None, at(0), at(2)), (2, "open", at(2), at(3)), (2, "Open", at(3), None), (3, "Closed", at(0), None),
    }
    assert sorted(map(repr, lifecycle.request_status_history(scanned).collect())) == sorted(
        map(repr, lifecycle.value_periods(once, "unique_key", "exported_at", "Status", bucket_rows).collect())
    )
    assert {tuple(r) for r in lifecycle.request_status_history(scanned).collect()} == want


def test_backlog_follows_from_the_month_before(spark):
    rows = [
        (1, "01/05/2024 12:05:00 AM", "01/31/2024 11:59:59 PM", "a", "Closed", 0),
        (2, "01/06/2024 09:00:00 AM", None, "a", "Closed", 0),  # closed by status, but without a time
        (3, "01/07/2024 09:00:00 AM", "04/01/2024 12:00:00 AM", "a", "Closed", 0),
        (4, "04/30/2024 09:00:00 AM", "12/31/2023 09:00:00 AM", "a", "Closed", 0),  # closed before it was opened
        (5, "04/30/2024 09:00:00 AM", "05/01/2024 09:00:00 AM", "a", "Closed", 0),  # after the last month
        (6, "04/30/2024 09:00:00 AM", None, "a", "Open", 0),
        (6, "04/30/2024 09:00:00 AM", "04/30/2024 10:00:00 AM", "a", "Closed", 3),
    ]
    got = lifecycle.month_end_backlog(closings(exports(spark, rows)))
    assert got.columns == ["Month", "Opened", "Closed", "Open_At_End"]
    assert sorted(map(tuple, got.collect())) == [("2024-01", 3, 1, 2), ("2024-02", 0, 0, 2), ("2024-03", 0, 0, 2), ("2024-04", 3, 3, 2)]
    assert lifecycle.month_end_backlog(closings(exports(spark, []))).count() == 0


def test_median_response_with_one_very_common_type(spark):
    rng = random.Random(2)
    start, rows, hours = dt.datetime(2024, 3, 9, 22), [], {}
    for key in range(1500):
        kind = "common" if key % 10 else f"rare {key % 70}"
        took = rng.choice([None, *range(-3, 200_000, 7919)])
        closed = None if took is None else (start + dt.timedelta(seconds=took)).strftime("%m/%d/%Y %I:%M:%S %p")
        rows.append((key, start.strftime("%m/%d/%Y %I:%M:%S %p"), closed, kind, "Open", 0))
        hours.setdefault(kind, []).append(took)
    rows.append((2000, rows[0][1], "soon", "never", "Open", 0))
    hours["never"] = [None]
    want = set()
    for kind, all_of in hours.items():
        valid = [t for t in all_of if t is not None and t >= 0]
        want.add((kind, len(all_of), len(valid), round(statistics.median(valid) / 3600, 9) if valid else None))
    got = lifecycle.response_times_by_type(closings(exports(spark, rows))).collect()
    assert {(*r[:3], r[3] if r[3] is None else round(r[3], 9)) for r in got} == want


def test_an_unparseable_creation_time_fails(spark):
    table = closings(exports(spark, [(1, "soon", None, "a", "Open", 0)]))
    for job in (lifecycle.month_end_backlog, lifecycle.response_times_by_type):
        with pytest.raises(PySparkException, match="unparseable created_date"):
            job(table).collect()


def returns(spark, rows):
    return spark.createDataFrame([(DAY.date() + dt.timedelta(days=d), t, x) for d, t, x in rows], "Date date, Ticker string, Pct_Change double")


def test_beta_against_the_index(spark):
    market = [None, 0.01, -0.02, 0.03, 0.0]
    rows = [(d, "IDX", x) for d, x in enumerate(market)]
    rows += [(d, "twice", x and 2 * x) for d, x in enumerate(market)]
    rows += [(d, "against", None if x is None else 0.5 - x) for d, x in enumerate(market)]
    rows += [(d, "still", 0.25) for d in range(5)] + [(1, "once", 0.1), (9, "elsewhere", 0.1), (1, "idx", None)]
    rows += [(1, "same day", 0.1), (1, "same day", 0.2)]
    got = {r.Ticker: (r.Days, r.Beta, r.Correlation) for r in series.market_beta(returns(spark, rows), "IDX").collect()}
    near = lambda *x: pytest.approx(x, abs=1e-12)
    assert got.pop("IDX") == near(4, 1, 1)
    assert got.pop("twice") == near(4, 2, 1)
    assert got.pop("against") == near(4, -1, -1)
    days, beta, correlation = got.pop("still")
    assert (days, correlation) == (4, None) and beta == pytest.approx(0, abs=1e-12)
    assert got == {"once": (1, None, None), "elsewhere": (0, None, None), "idx": (0, None, None), "same day": (2, None, None)}


def test_a_repeated_index_date_fails(spark):
    with pytest.raises(PySparkException, match="repeats a date"):
        series.market_beta(returns(spark, [(1, "IDX", 0.1), (1, "IDX", 0.1), (2, "a", 0.3)]), "IDX").collect()
