"""What analysts read off the request charts: when and where the most frequent types peak."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.lifecycle import response_times_by_type

_TYPE = "Complaint_Type"


def request_insights(requests: DataFrame, k: int = 5) -> DataFrame:
    """Peak season, busiest boroughs and median response time of the ``k`` types with the most requests.

    ``requests`` has ``Complaint_Type, Borough, Created_Date, Closed_Date`` and is read several times. The peak is
    the run of three calendar months, all years pooled, with the most requests; it may cross the turn of the year.
    Ties go to the earlier month or label.
    """
    top = requests.groupBy(_TYPE).agg(F.count(F.lit(1)).alias("Requests")).orderBy(F.desc("Requests"), _TYPE).limit(k)
    chosen = requests.join(F.broadcast(top.select(_TYPE)), _TYPE, "left_semi")  # k rows
    counts = chosen.groupBy(_TYPE, "Borough", F.month("Created_Date").alias("_month")).agg(F.count(F.lit(1)).alias("n"))

    # A month counts for the runs that begin with it and with each of the two months before it.
    starts = F.array(*((F.col("_month") + 11 - back) % 12 + 1 for back in range(3)))
    runs = counts.select(_TYPE, "n", F.explode(starts).alias("_start")).groupBy(_TYPE, "_start").agg(F.sum("n").alias("n"))
    peaks = runs.groupBy(_TYPE).agg(F.max(F.struct("n", -F.col("_start"))).alias("_peak"))

    order = Window.partitionBy(_TYPE).orderBy(F.desc("n"), "Borough")
    ranked = counts.groupBy(_TYPE, "Borough").agg(F.sum("n").alias("n")).withColumn("_rank", F.row_number().over(order)).where("_rank <= 2")
    boroughs = ranked.groupBy(_TYPE).agg(*(F.max(F.when(F.col("_rank") == i, F.col("Borough"))).alias(f"_borough{i}") for i in (1, 2)))
    hours = response_times_by_type(chosen).select(_TYPE, "Median_Hours")
    return top.join(peaks, _TYPE).join(boroughs, _TYPE).join(hours, _TYPE).select(
        _TYPE, "Requests",
        (-F.col("_peak.col2")).cast("int").alias("Peak_Month"), (F.col("_peak.n") / F.col("Requests")).alias("Peak_Share"),
        F.col("_borough1").alias("Top_Borough"), F.col("_borough2").alias("Second_Borough"), "Median_Hours",
    )
