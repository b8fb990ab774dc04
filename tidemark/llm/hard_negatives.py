"""Hard negatives for contrastive training: rows of another label that score just below a true match.

Vectors are scaled to whole numbers, so that scores are exact. One further coordinate brings all of them
to the same length; a window of scores is then a window of distances from the anchor, which a tree of
pivots and distance ranges narrows down to the leaves that can hold an answer. Those are compared in full.

Neighbouring leaves form shelves. An anchor is sent once to each shelf that it has to visit, not to each leaf, and
meets the shelf's rows in a shuffle, so neither side has to fit in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.distance_tree import Tree
from tidemark.llm.tables import stored

SAMPLE = 8192  # rows on which the tree is fitted; every row is indexed
LEAF_ROWS = 4096  # rows for each leaf, as far as MAX_LEAVES allows
MAX_LEAVES = 1024
BLOCK = 4096  # rows of a leaf, or anchors, that are held together
SHELF_BYTES = 16 << 20  # vectors of a shelf
ANCHORS = 65536  # anchors that meet a shelf in one task
_STEP = 256  # anchors compared with a block at once


def _scaled(scale: int, kind: str):
    """Rows with whole numbers in place of their components; rows without a label or a finite vector go."""

    def convert(batches):
        for batch in batches:
            batch = batch.filter(pc.and_(batch.column(1).is_valid(), batch.column(2).is_valid()))
            vectors = batch.column(2)
            sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
            values = pc.cast(vectors.flatten(), pa.float64()).to_numpy(zero_copy_only=False)
            with np.errstate(over="ignore", invalid="ignore"):
                values = np.floor(values * scale)
            bounds = np.r_[0, np.cumsum(sizes)]
            bad = np.r_[0, np.cumsum(~np.isfinite(values))]
            good = bad[bounds[1:]] == bad[bounds[:-1]]
            raw = values[np.repeat(good, sizes)].astype(kind).tobytes()
            width = np.dtype(kind).itemsize
            ends = np.r_[0, np.cumsum(sizes[good] * width)].astype(np.int64)
            packed = pa.Array.from_buffers(pa.large_binary(), int(good.sum()), [None, pa.py_buffer(ends), pa.py_buffer(raw)])
            lengths = [float((values[a:b] ** 2).sum()) for a, b in zip(bounds[:-1][good], bounds[1:][good])]
            keep = pa.array(good)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(keep), batch.column(1).filter(keep), packed.cast(pa.binary()), pa.array(lengths, pa.float64())],
                ["vec_id", "label", "vector", "square"],
            )

    return convert


def _matrix(vectors, kind: str, width: int) -> np.ndarray:
    """Packed vectors as rows of a matrix; short ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, raw in zip(out, vectors):
        own = np.frombuffer(raw, kind)
        row[: len(own)] = own
    return out


def _lifted(matrix: np.ndarray, longest: float) -> np.ndarray:
    """With one more coordinate, which brings each row to the greatest squared length."""
    return np.column_stack([matrix, np.sqrt(np.maximum(longest - (matrix**2).sum(1), 0))])


class Index:
    """All rows in blocks by leaf, and the tree that leads to them."""

    def __init__(self, vectors: DataFrame, kind: str, leaf_rows: int):
        """``vectors`` is a stored table from ``_scaled``."""
        spark = vectors.sparkSession
        n, size, longest = vectors.agg(F.count("*"), F.max(F.octet_length("vector")), F.max("square")).first()
        self.kind, self.width, self.longest = kind, (size or 0) // np.dtype(kind).itemsize, longest or 0.0
        # The smallest hashes; all others are left out before the sort, which gathers SAMPLE rows of each partition.
        at, most = F.xxhash64("vec_id"), int(min(2 * SAMPLE / max(n, 1), 1) * ((1 << 64) - 1)) - (1 << 63)
        sample = vectors.where(at <= min(most, (1 << 63) - 1)).orderBy(at, "vec_id").limit(SAMPLE).select("vector").collect()
        points = _lifted(_matrix([r.vector for r in sample], kind, self.width), self.longest)
        tree = Tree(points, min(-(-n // leaf_rows), MAX_LEAVES))
        shared = spark.sparkContext.broadcast(tree)
        leaves = vectors.mapInArrow(self._leaves(shared), "leaf int, vec_id long, label long, vector binary")
        order = ["leaf", "vec_id", "label", "vector"]
        self.blocks = stored(
            leaves.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
                self._packed(shared), "leaf int, ids binary, labels binary, vectors binary, near array<double>, far array<double>"
            ),
            "vector_blocks",
        )
        ranges = (
            self.blocks.select("leaf", F.posexplode(F.arrays_zip("near", "far")))
            .groupBy("leaf", "pos").agg(F.min("col.near").alias("near"), F.max("col.far").alias("far"))
            .orderBy("leaf", "pos").collect()
        )
        spans: dict[int, tuple[list, list]] = {}
        for r in ranges:
            low, high = spans.setdefault(r.leaf, ([], []))
            low.append(r.near)
            high.append(r.far)
        self.tree = spark.sparkContext.broadcast(tree.measured({k: (np.array(a), np.array(b)) for k, (a, b) in spans.items()}))
        self._shelve(len(tree.paths))

    def _shelve(self, leaves: int) -> None:
        """Deal the blocks out to shelves of equal size, leaf after leaf."""
        held = np.zeros(leaves, np.int64)
        for leaf, n in self.blocks.groupBy("leaf").count().collect():
            held[leaf] = n
        fit = SHELF_BYTES // (BLOCK * max(self.width, 1) * np.dtype(self.kind).itemsize)
        tasks = 2 * self.blocks.sparkSession.sparkContext.defaultParallelism
        size = max(min(fit, -(-int(held.sum()) // tasks)), 1)
        before = np.cumsum(held) - held
        full = np.flatnonzero(held)
        first, last = before[full] // size, (before[full] + held[full] - 1) // size
        self.shelves = [full[(first <= k) & (last >= k)] for k in range(int(last.max(initial=-1)) + 1)]  # the leaves on each
        of_leaf = lambda numbers: F.element_at(F.lit(numbers.tolist()), F.col("leaf") + 1)
        place = of_leaf(before) + F.pmod(F.xxhash64("ids"), of_leaf(np.maximum(held, 1)))
        self.shelved = self.blocks.select(F.floor(place / size).cast("int").alias("shelf"), "leaf", "ids", "labels", "vectors")

    def _leaves(self, tree):
        kind, width, longest = self.kind, self.width, self.longest

        def assign(batches):
            for batch in batches:
                points = _lifted(_matrix(batch.column(2).to_pylist(), kind, width), longest)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tree.value.assign(points)), *batch.columns[:3]], ["leaf", "vec_id", "label", "vector"]
                )

        return assign

    def _packed(self, tree):
        """Neighbouring rows of one leaf as blocks; exact copies of a row count once."""
        kind, width, longest = self.kind, self.width, self.longest

        def pack(batches):
            last = None
            for batch in batches:
                rows = list(zip(*(c.to_pylist() for c in batch.columns)))
                new = [row for row, before in zip(rows, [last, *rows]) if row != before]
                last = rows[-1] if rows else last
                leaf = np.array([r[0] for r in new], np.int32)
                edges = np.flatnonzero(np.r_[True, leaf[1:] != leaf[:-1], True]) if new else []
                for first, end in zip(edges[:-1], edges[1:]):
                    for at in range(first, end, BLOCK):
                        own = new[at : min(at + BLOCK, end)]
                        matrix = _matrix([r[3] for r in own], kind, width)
                        near, far = tree.value.spans(own[0][0], _lifted(matrix, longest))
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([own[0][0]], pa.int32()), pa.array([np.array([r[1] for r in own], "<i8").tobytes()]),
                                pa.array([np.array([r[2] for r in own], "<i8").tobytes()]), pa.array([matrix.astype(kind).tobytes()]),
                                pa.array([near.tolist()], pa.list_(pa.float64())), pa.array([far.tolist()], pa.list_(pa.float64())),
                            ],
                            ["leaf", "ids", "labels", "vectors", "near", "far"],
                        )

        return pack

    def _routed(self, home: bool):
        """Anchors with their score windows, packed for each shelf with a leaf that may hold an answer, or with their own leaf.

        ``leaves`` has a byte for each anchor and leaf of the shelf: whether they have to meet.
        """
        kind, width, longest, tree, shelves = self.kind, self.width, self.longest, self.tree, self.shelves

        def route(batches):
            for batch in batches:
                for part in (batch.slice(k, BLOCK) for k in range(0, batch.num_rows, BLOCK)):
                    ids, labels = (part.column(k).to_numpy().astype("<i8") for k in (0, 1))
                    matrix = _matrix(part.column(2).to_pylist(), kind, width)
                    low, high = (np.array(part.column(k).to_pylist(), "<f8").reshape(len(ids), -1) for k in (3, 4))
                    share = part.column(5).to_numpy()
                    meets = np.zeros((len(ids), len(tree.value.paths)), bool)
                    if home:
                        meets[np.arange(len(ids)), tree.value.assign(_lifted(matrix, longest))] = True
                    else:
                        square = (matrix**2).sum(1)[:, None] + longest
                        inner, outer = (np.sqrt(np.maximum(square - 2 * s, 0)) for s in (high, low))
                        outer[low > high] = -1
                        points = np.column_stack([matrix, np.zeros(len(ids))])
                        for leaf, own in enumerate(tree.value.reached(points, inner - 1e-3, outer + 1e-3)):
                            meets[own, leaf] = True
                    for shelf, leaves in enumerate(shelves):
                        for k in np.unique(share):
                            own = np.flatnonzero(meets[:, leaves].any(1) & (share == k))
                            if len(own):
                                fields = [ids[own], labels[own], matrix[own].astype(kind), low[own], high[own], meets[np.ix_(own, leaves)]]
                                yield pa.RecordBatch.from_arrays(
                                    [pa.array([shelf], pa.int32()), pa.array([k], pa.int32()), *(pa.array([f.tobytes()]) for f in fields)],
                                    ["shelf", "share", "anchors", "anchor_labels", "anchor_vectors", "low", "high", "leaves"],
                                )

        return route

    def _compared(self, same: bool, k: int):
        """The ``k`` best rows of a shelf for each anchor and window, less those that are certainly not among the best."""
        kind, width, shelves = self.kind, self.width, self.shelves
        # Floating-point numbers add whole numbers exactly up to there.
        exact = np.float32 if self.longest < 1 << 24 else np.float64 if self.longest < 1 << 52 else np.int64
        limits = np.float32 if exact is np.float32 else np.float64

        def compare(asked: pa.Table, blocks: pa.Table) -> pa.Table:
            found = [_found([], 0, [], [])]
            if len(asked) and len(blocks):
                column = lambda name, kind: np.frombuffer(b"".join(asked[name].to_pylist()), kind)
                anchors, own = column("anchors", "<i8"), column("anchor_labels", "<i8")
                wanted = column("anchor_vectors", kind).reshape(len(anchors), width).astype(exact)
                low, high = (column(name, "<f8").reshape(len(anchors), -1).astype(limits) for name in ("low", "high"))
                leaves = shelves[asked["shelf"][0].as_py()]
                meets = column("leaves", bool).reshape(len(anchors), len(leaves))
                best = np.full((*low.shape, k), -np.inf, limits)
                for batch in blocks.to_batches(max_chunksize=1):
                    block = batch.to_pylist()[0]
                    ids, labels = (np.frombuffer(block[c], "<i8") for c in ("ids", "labels"))
                    vectors = np.frombuffer(block["vectors"], kind).reshape(len(ids), width).astype(exact)
                    visitors = np.flatnonzero(meets[:, np.searchsorted(leaves, block["leaf"])])
                    for some in (visitors[at : at + _STEP] for at in range(0, len(visitors), _STEP)):
                        scores = wanted[some] @ vectors.T
                        fit = (scores >= low[some].min(1)[:, None]) & (scores <= high[some].max(1)[:, None])
                        row, place = np.divmod(np.flatnonzero(fit), len(ids))
                        fit = ((labels[place] == own[some[row]]) == same) & (ids[place] != anchors[some[row]])
                        row, place = row[fit], place[fit]
                        score = scores[row, place]
                        order = np.lexsort((ids[place], -score, row))
                        row, place, score = row[order], place[order], score[order]
                        for window in range(low.shape[1]):
                            fit = np.flatnonzero((score >= low[some[row], window]) & (score <= high[some[row], window]))
                            rank = np.arange(len(fit)) - np.searchsorted(row[fit], row[fit])
                            fit, rank = fit[rank < k], rank[rank < k]
                            if not len(fit):
                                continue
                            found.append(_found(anchors[some[row[fit]]], window, ids[place[fit]], score[fit]))
                            new = np.full((len(some), k), -np.inf, limits)
                            new[row[fit], rank] = score[fit]
                            best[some, window] = np.sort(np.concatenate([best[some, window], new], axis=1), axis=1)[:, k:]
                            low[some, window] = np.maximum(low[some, window], best[some, window, 0])
            return pa.concat_tables(found)

        return compare

    def search(self, anchors: DataFrame, same: bool, k: int) -> DataFrame:
        """``anchor_id, window, place, vec_id, score``: the ``k`` best rows inside each window of scores.

        ``anchors`` has ``vec_id, label, vector, low, high``, with one bound in both arrays for each window.
        ``same`` asks for rows of the anchor's label, otherwise for those of all others. The anchor's own leaf is
        searched first; the score of its ``k``-th answer narrows the window for the tree.
        """
        first = self._answers(anchors, True, same, k).where(F.col("place") == k)
        reached = first.groupBy(F.col("anchor_id").alias("vec_id")).agg(
            F.map_from_entries(F.collect_list(F.struct("window", F.col("score").cast("double")))).alias("reached")
        )
        narrow = F.transform("low", lambda x, i: F.greatest(x, F.try_element_at("reached", i)))
        closer = anchors.join(reached, "vec_id", "left").select("vec_id", "label", "vector", narrow.alias("low"), "high")
        return self._answers(closer, False, same, k)

    def _answers(self, anchors: DataFrame, home: bool, same: bool, k: int) -> DataFrame:
        shares = -(-anchors.count() // ANCHORS) or 1
        share = F.pmod(F.xxhash64("vec_id"), F.lit(shares)).cast("int").alias("share")
        asked = anchors.select("vec_id", "label", "vector", "low", "high", share).hint("rebalance").mapInArrow(
            self._routed(home),
            "shelf int, share int, anchors binary, anchor_labels binary, anchor_vectors binary, low binary, high binary, leaves binary",
        )
        rows = self.shelved.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
        meeting, tasks = ["shelf", "share"], 2 * max(len(self.shelves), 1) * shares
        found = asked.repartition(tasks, *meeting).groupBy(*meeting).cogroup(rows.repartition(tasks, *meeting).groupBy(*meeting)).applyInArrow(
            self._compared(same, k), "anchor_id long, window int, vec_id long, score long"
        )
        best = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "vec_id")
        return stored(found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k), "best_scores")


def _found(anchors, window: int, ids, scores) -> pa.Table:
    return pa.table({
        "anchor_id": pa.array(anchors, pa.int64()), "window": pa.array(np.full(len(ids), window), pa.int32()),
        "vec_id": pa.array(ids, pa.int64()), "score": pa.array(np.asarray(scores, np.int64)),
    })


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
    least_percent: int = 50, most_percent: int = 95, scale: int = 256, leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """The best rows of other labels that score between two shares of a positive's score.

    ``rows`` has ``vec_id, embedding, label``; other columns are ignored. Components are multiplied by ``scale`` and
    rounded down; a score is the inner product with the anchor. Anchors are the rows for which ``is_anchor`` holds.
    For each of an anchor's ``positives`` best rows of its own label, the ``negatives`` best rows of other labels
    that score from ``least_percent`` to ``most_percent`` of the positive are returned:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Ties go to the smaller id.

    Rows with a null label or id, a null vector or a component that is null or not finite take no part. Vectors that are
    shorter than others end in zeros. Exact copies of a row count once; a row never meets others with its own id, and
    of several anchors with one id the one with the smallest label and vector counts. Without anchors, positives or
    negatives there are no rows. Scores must fit in 64 bits.
    """
    kind = "<f4" if dict(rows.dtypes)["embedding"] == "array<float>" else "<f8"  # both hold the whole numbers exactly
    asked = rows.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    vectors = stored(asked.mapInArrow(_scaled(scale, kind), "vec_id long, label long, vector binary, square double"), "vectors")
    index = Index(vectors, kind, leaf_rows)

    one = F.min(F.struct("label", "vector")).alias("row")
    anchors = stored(vectors.where(is_anchor).groupBy("vec_id").agg(one).select("vec_id", "row.*"), "anchors")
    any_score = [F.array(F.lit(x).cast("double")).alias(name) for name, x in (("low", "-inf"), ("high", "inf"))]
    best = index.search(anchors.select("*", *any_score), True, positives)

    share = lambda percent, whole: whole(F.col("score") * percent / 100.0)
    windows = best.select("anchor_id", F.col("place").alias("at"), share(least_percent, F.ceil).alias("low"), share(most_percent, F.floor).alias("high"))
    windows = windows.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("at", "low", "high"))).alias("w"))
    bound = lambda name: F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda i: F.coalesce(
        F.try_element_at("w", i)[name].cast("double"), F.lit("inf" if name == "low" else "-inf").cast("double")
    )).alias(name)
    found = index.search(anchors.join(windows, "vec_id").select("vec_id", "label", "vector", bound("low"), bound("high")), False, negatives)
    return best.select(
        "anchor_id", (F.col("place") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    ).join(found, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
