"""Service-request cleaning and counts on a small made-up export."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidemark.operators import approx, counts
from tidemark.sources import requests as req

SCHEMA = (
    "unique_key BIGINT, created_date STRING, closed_date STRING, agency STRING, complaint_type STRING, "
    "descriptor STRING, borough STRING, status STRING, incident_zip STRING, incident_address STRING, "
    "resolution_description STRING, latitude DOUBLE, longitude DOUBLE, exported_at TIMESTAMP_NTZ"
)
T0 = dt.datetime(2025, 2, 1)
# Made-up export rows: created date, type, borough, status.
ROWS = [
    ("01/05/2024 12:05:00 AM", "Noise", "NORTH", "Open"),
    ("01/31/2024 11:59:59 PM", "Noise", "NORTH", "Closed"),
    ("03/01/2024 09:00:00 AM", "Water", "NORTH", "Open"),
    ("03/02/2024 09:00:00 AM", "Heat", "NORTH", "Open"),
    ("03/03/2024 09:00:00 AM", "Parking", "NORTH", "Open"),
    ("01/10/2025 09:00:00 AM", "Trees", "SOUTH", "Open"),
    ("01/11/2025 09:00:00 AM", "Litter", "SOUTH", "Open"),
    ("01/12/2025 09:00:00 PM", "Noise", "SOUTH", "Open"),
    ("junk", "Noise", "SOUTH", ""),
    ("01/13/2025 09:00:00 AM", "Noise", "N/A", "Open"),
]


def export(spark, rows=ROWS):
    data = [
        (i, c, None, "AG", t, "d", b, s, "N/A", None, None, None, None, T0)
        for i, (c, t, b, s) in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(data, SCHEMA)


@pytest.fixture(scope="module")
def clean(spark):
    return req.clean_requests(req.scan_requests(export(spark)))


def test_tokens_become_null(spark):
    scanned = req.scan_requests(export(spark)).collect()
    assert scanned[0]["incident_zip"] is None
    assert scanned[9]["borough"] is None
    assert scanned[8]["status"] is None
    padded = req.scan_requests(export(spark, [(" N/A", "x", "B", "Open")])).collect()[0]
    assert padded["created_date"] == " N/A"


def test_clean_drops_incomplete_rows_and_parses(clean):
    rows = clean.orderBy("Created_Date").collect()
    assert len(rows) == 8
    assert rows[0]["Created_Date"] == dt.datetime(2024, 1, 5, 0, 5)
    assert rows[-1]["Created_Date"] == dt.datetime(2025, 1, 12, 21, 0)
    assert {r["Month"] for r in rows} == {"2024-01", "2024-03", "2025-01"}


def test_bad_date_on_kept_row_fails_even_for_counts_that_ignore_time(spark):
    bad = list(ROWS)
    bad[8] = ("junk", "Noise", "SOUTH", "Open")
    clean = req.clean_requests(req.scan_requests(export(spark, bad)))
    with pytest.raises(PySparkException):
        counts.borough_counts(clean).collect()
    with pytest.raises(PySparkException):
        clean.count()


def test_counts(clean):
    assert [tuple(r) for r in counts.monthly_counts(clean).collect()] == [
        ("2024-01", 2), ("2024-03", 3), ("2025-01", 3)
    ]
    assert [tuple(r) for r in counts.borough_counts(clean).collect()] == [("NORTH", 5), ("SOUTH", 3)]
    assert sorted(tuple(r) for r in counts.borough_share(clean).collect()) == [
        ("NORTH", 5, 0.625), ("SOUTH", 3, 0.375)
    ]
    assert [tuple(r) for r in counts.top_complaint_types(clean).collect()] == [
        ("Noise", 3), ("Heat", 1), ("Litter", 1), ("Parking", 1), ("Trees", 1)
    ]
    assert [tuple(r) for r in counts.top_types_per_borough(clean).collect()] == [
        ("NORTH", "Noise", 2), ("NORTH", "Heat", 1), ("NORTH", "Parking", 1),
        ("SOUTH", "Litter", 1), ("SOUTH", "Noise", 1), ("SOUTH", "Trees", 1),
    ]


def test_breakdowns_sum_to_clean_rows(clean):
    n = clean.count()
    for df in (counts.monthly_type_counts(clean), counts.monthly_borough_counts(clean),
               counts.borough_type_counts(clean)):
        assert df.agg(F.sum("Count")).collect()[0][0] == n
    profile = counts.type_seasonal_profile(clean)
    shares = {r[0]: r[1] for r in profile.groupBy("Complaint_Type").agg(F.sum("Share")).collect()}
    assert all(abs(v - 1) < 1e-12 for v in shares.values())


def test_report_sections(clean):
    rep = counts.service_request_report(clean)
    sections = {}
    for r in rep.collect():
        sections.setdefault(r["section"], []).append(r)
    assert {k: len(v) for k, v in sections.items()} == {
        "top_types": 5, "monthly": 3, "borough": 2, "borough_top3": 6
    }
    assert all(r["Share"] is None for r in sections["monthly"])
    assert all(r["detail"] is not None for r in sections["borough_top3"])


def test_merge_keeps_latest_export(spark):
    a = export(spark, [("01/05/2024 12:05:00 AM", "Noise", "NORTH", "Open")])
    b = a.withColumn("status", F.lit("Closed")).withColumn("exported_at", F.lit(dt.datetime(2025, 3, 1)))
    merged = req.merge_request_exports(a.unionByName(b).unionByName(a)).collect()
    assert len(merged) == 1 and merged[0]["status"] == "Closed"
    again = req.merge_request_exports(spark.createDataFrame(merged, a.schema)).collect()
    assert again == merged


def test_frequent_items_stay_within_their_bounds(spark):
    import random

    rng = random.Random(11)
    labels = [f"t{min(int(rng.expovariate(0.15)), 60)}" for _ in range(20_000)]
    df = spark.createDataFrame([(x,) for x in labels] + [(None,)], "Complaint_Type STRING").repartition(6)
    top = {r[0]: r[1] for r in approx.approx_top_k(df, "Complaint_Type", 5).collect()}
    counts_ = sorted((labels.count(x) for x in set(labels)), reverse=True)
    assert len(top) == 5 and all(abs(n - labels.count(x)) <= 20 for x, n in top.items())
    assert min(labels.count(x) for x in top) >= counts_[4] - 40
    assert approx.approx_top_k(df.where("false"), "Complaint_Type").count() == 0


# Exact distinct request numbers per creation month, for checking the sketch.
EXACT_DISTINCT_PER_MONTH = """
SELECT strftime(try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p'), '%Y-%m') AS Month,
       count(DISTINCT unique_key) AS Requests
FROM service_requests
WHERE try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
GROUP BY 1
"""


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_distinct_per_month_sketch_within_two_percent(spark, data):
    from tests.compare import run_sql
    from tests.conftest import tables_dir
    from tidemark import jobs

    folder = tables_dir(data)
    exact = {r.Month: r.Requests for r in run_sql(folder, EXACT_DISTINCT_PER_MONTH).itertuples()}
    est = {r["Month"]: r["Requests"] for r in jobs.approx_distinct_requests_per_month(spark, folder).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert est[month] >= 1
        assert abs(est[month] - n) <= 0.02 * n, (month, est[month], n)
