"""Row positions and trailing ROWS windows that stay balanced under skew.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task. A price series is usually small, but one ticker (or one set of
repeated rows) may hold a large share of all rows, and that task would then
hold it alone. ``grouped_trailing_windows`` therefore works in two steps, the
same for every group:

1. ``with_positions`` numbers rows within each group the way ``zipWithIndex``
   does: a global range-partitioned sort (range bounds are sampled, so a large
   group is spread over many partitions), a per-partition row counter, and the
   per-(group, partition) counts prefix-summed into offsets. The numbered rows
   are stored first, so offsets and positions come from the same partitions.
2. ``trailing_windows`` cuts each group into buckets of ``bucket_rows``
   positions and copies the last ``lookback`` rows of each bucket into the next
   one, so every bucket evaluates its trailing frames exactly and can run in
   its own task. The copies are dropped afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import stored

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
DEFAULT_BUCKET_ROWS = 50_000


def with_positions(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    pos_col: str = "_pos",
    tie: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``pos_col``, the 1-based position of each row within its ``by`` group.

    ``order`` must be sort expressions (``F.col(c).asc()``, ``desc_nulls_last``).
    Rows that tie on ``by`` and ``order`` get distinct consecutive positions in
    an unspecified order; callers order on every column they output, so tied
    rows are identical. ``tie`` names columns that tell repeated rows apart
    (such as the source line); they only spread repeats over range partitions
    and default to all columns.
    """
    by = list(by)
    tie_cols = list(tie) if tie else list(df.columns)
    # A deterministic hash, so recomputing a lost partition gives the same ids.
    tagged = df.withColumn("_tie", F.xxhash64(*[F.col(c) for c in tie_cols]))
    sort_keys = [F.col(c).asc() for c in by] + list(order) + [F.col("_tie").asc()]
    ordered = tagged.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # Range bounds are sampled, so another run of this sort may cut the rows elsewhere.
    numbered = stored(ordered.withColumn("_mid", F.monotonically_increasing_id()), "numbered_rows")
    ids = numbered.withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
    keys = by + ["_part"]
    segments = ids.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_seg_n"), F.min("_mid").alias("_seg_first")
    )
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.withColumn(
        "_seg_off", F.coalesce(F.sum("_seg_n").over(before), F.lit(0))
    ).drop("_seg_n")
    out = ids.join(offsets, keys).withColumn(
        pos_col, F.col("_seg_off") + (F.col("_mid") - F.col("_seg_first")) + F.lit(1)
    )
    return out.drop("_tie", "_mid", "_part", "_seg_off", "_seg_first")


class Frames:
    """Windows handed to a ``trailing_windows`` callback."""

    def __init__(self, ordered: Window, lookback: int):
        self.ordered = ordered  # for lag(col, k) with k <= lookback
        self._lookback = lookback

    def rows(self, n: int) -> Window:
        """The current row and the ``n - 1`` rows before it in the group."""
        if n - 1 > self._lookback:
            raise ValueError(f"a {n}-row frame needs lookback >= {n - 1}")
        return self.ordered.rowsBetween(-(n - 1), 0)


def trailing_windows(
    df: DataFrame,
    by: Sequence[str],
    pos_col: str,
    lookback: int,
    stages: Sequence[Callable[[Frames], dict[str, Column]]],
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Evaluate trailing ROWS-frame expressions over positioned rows.

    Each stage receives a ``Frames`` and returns new columns, which later stages
    may read. ``lookback`` bounds how far back the stages reach in total
    (``rows(n)`` reaches ``n - 1`` rows, ``lag(c, k)`` over ``ordered`` reaches
    ``k``; a stage over an earlier stage's column adds both), counted across
    bucket edges. All stages share one shuffle and one sort.
    """
    if lookback >= bucket_rows:
        raise ValueError("lookback must be smaller than bucket_rows")
    by = list(by)
    pos = F.col(pos_col)
    own = F.floor((pos - 1) / bucket_rows)
    # The last `lookback` rows of a bucket also go to the next bucket, as halo.
    edge = ((pos - 1) % bucket_rows) >= bucket_rows - lookback
    targets = F.when(edge, F.array(own, own + 1)).otherwise(F.array(own))
    spread = (
        df.withColumn("_own", own)
        .withColumn("_bucket", F.explode(targets))
        .withColumn("_halo", F.col("_bucket") != F.col("_own"))
        .drop("_own")
    )
    ordered = Window.partitionBy(*by, "_bucket").orderBy(pos_col)
    out = spread
    for stage in stages:
        new_cols = stage(Frames(ordered, lookback))
        out = out.select("*", *[c.alias(name) for name, c in new_cols.items()])
    return out.where(~F.col("_halo")).drop("_bucket", "_halo")


def grouped_trailing_windows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    pos_col: str,
    lookback: int,
    stages: Sequence[Callable[[Frames], dict[str, Column]]],
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    tie: Sequence[str] | None = None,
) -> DataFrame:
    """Trailing-window stages per group, with ``pos_col`` the row number in ``order``."""
    positioned = with_positions(df, by, order, pos_col, tie=tie)
    return trailing_windows(positioned, by, pos_col, lookback, stages, bucket_rows)
