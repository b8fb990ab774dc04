"""Connected components of a link table, by alternating star contractions.

The contractions take several shuffles each. Links that are known to fit in one task's memory are
followed there instead, with the same result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import stored


ONE_TASK = 2_000_000  # links, of 16 bytes each, that a single task may follow


def _follow(batches):
    """Components of all links of one task: every id takes its neighbours' smallest label until
    nothing changes, with labels of labels followed in between."""
    links = pa.Table.from_batches(batches, pa.schema([("u", pa.int64()), ("v", pa.int64())]))
    ids, ends = np.unique(np.concatenate([links["u"].to_numpy(), links["v"].to_numpy()]), return_inverse=True)
    u, v = ends[: len(links)], ends[len(links) :]
    label = np.arange(len(ids))
    while (label[u] != label[v]).any():
        least = np.minimum(label[u], label[v])
        for end in (u, v):
            np.minimum.at(label, label[end], least)
            np.minimum.at(label, end, least)
        while (label[label] != label).any():
            label = label[label]
    rest = np.flatnonzero(label != np.arange(len(ids)))
    yield pa.RecordBatch.from_arrays([pa.array(ids[rest]), pa.array(ids[label[rest]])], ["id", "component"])


def _contract(links: DataFrame, around: DataFrame) -> DataFrame:
    """Point every ``v`` of ``links(u, v)`` and ``u`` itself to the smallest id near ``u``.

    The smallest ids are aggregated before the join, so a hub with very many links is spread
    over tasks.
    """
    least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    near = links.join(least, "u")
    return (
        near.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        .where("u <> v")
        .distinct()
    )


def components(links: DataFrame, one_task: int = ONE_TASK) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has two integer columns; rows may repeat, in any direction, and rows with a null
    or with equal ends are ignored. Returns ``id, component`` for all
    ids but the smallest of each component.
    Up to ``one_task`` links are followed in one task. With more, each step writes its links to the
    shared folder. Large stars hang a node's larger neighbours
    on its smallest one, small stars its smaller ones; both keep the components, and the
    links end as one star around each component's smallest id.
    """
    a, b = links.columns
    pairs = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct(),
        "links",
    )
    if pairs.count() <= one_task:
        return pairs.coalesce(1).mapInArrow(_follow, "id long, component long")
    state = None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _contract(both.where("v > u"), both).union(
            # The smallest neighbour itself has no larger one to be found by.
            both.groupBy("u").agg(F.min("v").alias("v")).where("v < u")
        )
        pairs = stored(_contract(large.where("v < u"), large), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if now == state:
            return pairs.select(F.col("u").alias("id"), F.col("v").alias("component"))
        state = now
