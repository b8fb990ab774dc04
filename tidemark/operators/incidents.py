"""Incidents: service requests that report the same problem, by type, place and time.

Two requests of one type are linked if they lie close together and were created soon after each other; an
incident is all that links connect. Requests in one small cell and one stretch of time are linked in any case,
so they are first merged into a group. Only different places are then compared with those around them, and
however often one address is reported, it counts as one place for each stretch of time.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import components
from tidemark.operators.lifecycle import seconds_between
from tidemark.sources.tables import stored

EARTH_RADIUS = 6_371_000.0
_PLACE = ["x", "y", "z"]
_GROUP = ["Complaint_Type", "_cx", "_cy", "_cz", "_span"]


def request_incidents(requests: DataFrame, metres: float = 100.0, hours: int = 168) -> DataFrame:
    """The incident of every request, named by its smallest ``unique_key``, and the number of requests in it.

    ``requests`` has one row per ``unique_key`` with ``Complaint_Type, Created_Date, latitude, longitude``. Links
    reach ``metres`` along the surface of a sphere and ``hours`` in time, both included. A request without valid
    coordinates is an incident of its own.
    """
    reach = 2 * EARTH_RADIUS * math.sin(metres / (2 * EARTH_RADIUS))  # as a straight line
    seconds = hours * 3600
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    lat, lon = (F.when(valid, F.radians(c)) for c in ("latitude", "longitude"))
    at = seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), F.col("Created_Date"))
    points = requests.select(
        "unique_key", "Complaint_Type", at.alias("at"), F.floor(at / seconds).alias("_span"),
        (EARTH_RADIUS * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_RADIUS * F.cos(lat) * F.sin(lon)).alias("y"), (EARTH_RADIUS * F.sin(lat)).alias("z"),
    )
    # The corners of such a cell are less than ``reach`` apart.
    side = 0.999 * reach / math.sqrt(3)
    points = stored(points.select("*", *(F.floor(F.col(c) / side).alias(f"_c{c}") for c in _PLACE)), "incident_points")

    placed = points.where("x is not null")
    groups = stored(placed.groupBy(*_GROUP).agg(F.min("unique_key").alias("id"), F.count(F.lit(1)).alias("n")), "incident_groups")
    places = placed.groupBy(*_GROUP, *_PLACE).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    places = stored(places.join(groups.drop("n"), _GROUP).select("id", "Complaint_Type", "_span", *_PLACE, "first", "last"), "incident_places")
    merged = components(_links(places, reach, seconds)).withColumnRenamed("component", "Incident")
    groups = groups.join(merged, "id", "left").withColumn("Incident", F.coalesce("Incident", "id"))
    sizes = groups.groupBy("Incident").agg(F.sum("n").alias("Requests"))
    named = groups.join(sizes, "Incident").select(*_GROUP, "Incident", "Requests")
    return points.join(named, _GROUP, "left").select(
        "unique_key", F.coalesce("Incident", "unique_key").alias("Incident"), F.coalesce("Requests", F.lit(1)).alias("Requests")
    )


def _links(places: DataFrame, reach: float, seconds: int) -> DataFrame:
    """Pairs of groups with a place each that are at most ``reach`` and ``seconds`` apart.

    A place looks for others in the wide cells that its surroundings touch, one or two in each direction, in its
    own stretch of time and the next.
    """
    wide = 4 * reach
    own = places.select("*", *(F.floor(F.col(c) / wide).alias(f"_w{c}") for c in _PLACE))
    around = places.withColumn("_span", F.explode(F.array(F.col("_span"), F.col("_span") + 1)))
    for c in _PLACE:
        around = around.withColumn(f"_w{c}", F.explode(F.sequence(F.floor((F.col(c) - reach) / wide), F.floor((F.col(c) + reach) / wide))))
    keys = ["Complaint_Type", "_span", *(f"_w{c}" for c in _PLACE)]
    pairs = own.alias("a").join(around.alias("b"), keys).where("a.id <> b.id")
    apart = sum((F.col(f"a.{c}") - F.col(f"b.{c}")) ** 2 for c in _PLACE)
    # Times of a place in one stretch are closer than ``seconds``, so its first and last stand for all.
    between = F.greatest("a.first", "b.first") - F.least("a.last", "b.last")
    return pairs.where((apart <= reach**2) & (between <= seconds)).select(F.col("a.id").alias("u"), F.col("b.id").alias("v")).distinct()
