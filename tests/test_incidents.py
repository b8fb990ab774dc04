"""Incidents against a comparison of all pairs, on made-up requests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tidemark.operators.incidents import request_incidents

SCHEMA = "unique_key BIGINT, Complaint_Type STRING, Created_Date TIMESTAMP_NTZ, latitude DOUBLE, longitude DOUBLE"
START = dt.datetime(2024, 3, 1)


def metres(a, b):
    p, q, r, s = (math.radians(x) for x in (a[3], a[4], b[3], b[4]))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def by_all_pairs(rows):
    located = [r for r in rows if all(x is not None and not math.isnan(x) for x in r[3:]) and abs(r[3]) <= 90 and abs(r[4]) <= 180]
    group = {r[0]: {r[0]} for r in rows}
    for i, a in enumerate(located):
        for b in located[:i]:
            if a[1] == b[1] and abs(a[2] - b[2]) <= dt.timedelta(hours=168) and metres(a, b) <= 100 and group[a[0]] is not group[b[0]]:
                group[a[0]] |= group[b[0]]
                for key in group[b[0]]:
                    group[key] = group[a[0]]
    return {(key, min(own), len(own)) for key, own in group.items()}


@pytest.mark.parametrize("lat, lon", [(44.2, -93.1), (0.0, 179.9999), (89.9995, 10.0), (-33.0, 0.0)])
def test_incidents_equal_a_comparison_of_all_pairs(spark, lat, lon):
    rng = random.Random(f"{lat} {lon}")
    rows = []
    for key in rng.sample(range(10_000), 700):
        around = lon + rng.uniform(-0.012, 0.012) / max(math.cos(math.radians(lat)), 0.01)
        at = START + dt.timedelta(seconds=rng.randrange(60 * 86400))
        rows.append((key, rng.choice("aaA"), at, min(lat + rng.uniform(-0.006, 0.006), 90.0), (around + 180) % 360 - 180))
    # One address with a third of all requests, calls exactly a week apart, and unusable coordinates.
    rows += [(20_000 + k, "a", START + dt.timedelta(hours=5 * k), lat, lon) for k in range(350)]
    rows += [(30_000 + k, "weekly", START + dt.timedelta(hours=168 * k), lat, lon) for k in range(5)]
    rows += [(40_000 + k, "late", START + dt.timedelta(hours=168 * k, seconds=k), lat, lon) for k in range(5)]
    odd = [(None, lon), (lat, None), (math.nan, lon), (lat, math.nan), (90.5, lon), (lat, -180.5), (None, None)]
    rows += [(50_000 + k, "a", START, *place) for k, place in enumerate(odd * 2)]
    got = request_incidents(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert got.columns == ["unique_key", "Incident", "Requests"]
    want = by_all_pairs(rows)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert max(n for _, _, n in want) >= 350 and len({i for _, i, _ in want}) > 20


def test_no_requests(spark):
    assert request_incidents(spark.createDataFrame([], SCHEMA)).count() == 0
