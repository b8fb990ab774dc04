"""How service requests move from open to closed: status periods, backlog and response times.

``requests`` are the cleaned current requests (one row per request number) with a ``Closed_Date`` from
``with_closing_time``, unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parse import month_label, parse_created
from tidemark.operators.sequence import DEFAULT_BUCKET_ROWS, grouped_trailing_windows, with_positions


def value_periods(
    rows: DataFrame, key: str, at: str, value: str, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """Periods in which ``value`` stays the same, as ``key, value, Valid_From, Valid_To``.

    ``rows`` has one row per ``key`` and ``at``. A period begins with a key's first row and wherever the value
    differs from the row before (NULL equals NULL), and ends where the next one begins; the last has no end.
    Keys with very many rows are spread over tasks.
    """
    before = grouped_trailing_windows(
        rows.select(key, at, value), [key], [F.col(at).asc()], "_pos", 1,
        [lambda frames: {"_before": F.lag(value).over(frames.ordered)}], bucket_rows, tie=[at],
    )
    starts = before.where((F.col("_pos") == 1) | ~F.col(value).eqNullSafe(F.col("_before")))
    # Read from the latest start backwards, the row before is the next period.
    periods = grouped_trailing_windows(
        starts.select(key, value, F.col(at).alias("Valid_From")), [key], [F.col("Valid_From").desc()], "_pos", 1,
        [lambda frames: {"Valid_To": F.lag("Valid_From").over(frames.ordered)}], bucket_rows, tie=["Valid_From"],
    )
    return periods.select(key, value, "Valid_From", "Valid_To")


def request_status_history(exports: DataFrame) -> DataFrame:
    """The status periods of every request, from all its exports (tokens already turned into NULL).

    Exports that share request number and export time are copies and count once.
    """
    once = exports.groupBy("unique_key", "exported_at").agg(F.max("status").alias("Status"))
    return value_periods(once, "unique_key", "exported_at", "Status")


def with_closing_time(clean: DataFrame) -> DataFrame:
    """Turn the text ``closed_date`` into ``Closed_Date``, NULL where it is missing or no such time."""
    return clean.withColumn("_closed", parse_created(F.col("closed_date"))).drop("closed_date").withColumnRenamed(
        "_closed", "Closed_Date"
    )


def month_end_backlog(requests: DataFrame) -> DataFrame:
    """Requests opened and closed in each month, and those still open at its end.

    Every month from the first to the last creation has a row. A closing time before the creation counts as the
    creation. Openings and closings are first counted per month, so that only those counts are accumulated.
    """
    created = F.col("Created_Date")
    events = requests.select(
        F.trunc(created, "month").alias("opened"), F.trunc(F.greatest(created, F.col("Closed_Date")), "month").alias("closed"),
        F.col("Closed_Date").isNotNull().alias("done"),
    ).groupBy("opened", "closed", "done").agg(F.count(F.lit(1)).alias("n"))
    opened = events.groupBy(F.col("opened").alias("_month")).agg(F.sum("n").alias("Opened"))
    closed = events.where("done").groupBy(F.col("closed").alias("_month")).agg(F.sum("n").alias("Closed"))
    calendar = events.agg(F.min("opened").alias("first"), F.max("opened").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("_month")
    )
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    monthly = calendar.join(opened, "_month", "left").join(closed, "_month", "left").select("_month", count("Opened"), count("Closed"))
    so_far = Window.orderBy("_month").rowsBetween(Window.unboundedPreceding, 0)  # a row for each calendar month
    return monthly.select(
        month_label(F.col("_month")).alias("Month"), "Opened", "Closed", F.sum(F.col("Opened") - F.col("Closed")).over(so_far).alias("Open_At_End")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one local time to another, as written on the clock."""
    of_day = lambda t: F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return F.date_diff(end, start).cast("long") * 86400 + of_day(end) - of_day(start)


def grouped_median(rows: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """The exact median of ``value`` in each group: the middle value, or the mean of the two middle ones.

    NULLs are left out. Rows are numbered over range partitions, so no task holds a whole group.
    """
    by = list(by)
    placed = with_positions(rows.where(F.col(value).isNotNull()).select(*by, value), by, [F.col(value).asc()], "_at")
    sizes = placed.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    middle = placed.join(sizes, by).where(F.abs(2 * F.col("_at") - F.col("_n") - 1) <= 1)
    return middle.groupBy(*by).agg(F.avg(value).alias(name))


def response_times_by_type(requests: DataFrame) -> DataFrame:
    """Per complaint type, its requests, those with a valid closing time, and the median hours to it."""
    took = F.when(F.col("Closed_Date") >= F.col("Created_Date"), seconds_between(F.col("Created_Date"), F.col("Closed_Date")))
    timed = requests.select("Complaint_Type", took.alias("_seconds"))
    counts = timed.groupBy("Complaint_Type").agg(F.count(F.lit(1)).alias("Requests"), F.count("_seconds").alias("Closed"))
    medians = grouped_median(timed, ["Complaint_Type"], "_seconds", "_median")
    return counts.join(medians, "Complaint_Type", "left").select(
        "Complaint_Type", "Requests", "Closed", (F.col("_median") / 3600).alias("Median_Hours")
    )
