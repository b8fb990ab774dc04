"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is its set of distinct five-word shingles. Its signature is cut into ``TREES``
labels of ``DEPTH`` minima each. Every tree sorts all labels, and a document's candidates are
its neighbours in that order: they share the longest prefixes, so the depth at which documents
are compared adapts to how crowded their region is, without any bucket to overflow. Candidates
are confirmed on full sets.

Copies with equal sets are folded before anything else, and the sorted orders are dealt out by
ranges of whole labels, so neither a text with very many copies nor a crowd of near copies
meets in one task. Confirmation runs twice: first each document's best candidate, which joins
crowds into trees, then every candidate that would still join two of them.

Where more documents share the start of a label than have a place beside each other, neighbours
are not all partners. So documents from different groups that agree in any three minima in a row are
compared too: on signatures first, then on full sets. One common passage does not bring texts together
that way, only a large share of equal shingles does. The members of these crowds are looked up once. If a
large one is scattered over groups, the documents at its centre are tried first. Then most of it is one group,
which needs no comparison within itself: its members are dealt out in blocks, each of which meets the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.llm.tables import broadcast_if_small, stored
from tidemark.operators.components import components
from tidemark.sources.tables import read_table

WIDTH = 5  # words in a shingle
SIMILARITY = 75  # percent of the union that linked sets share
TREES, DEPTH = 12, 8
NEIGHBOURS = 3  # on either side in each sorted order
# Share of equal minima below which a pair is not looked up: four deviations under SIMILARITY.
LEAST_EQUAL = 0.5
BROADCAST_IDS = 2_000_000  # document ids that a task may hold
RUN = 3  # minima in a row that bring two documents together; two of 75% agree in one of the 32 runs but for 2 in 100 million
SMALL_CROWD = 64  # documents compared as one row
BLOCK = 500  # documents of a larger crowd that meet another such block in one task

_A = np.random.default_rng(7).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)
_B = np.random.default_rng(8).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64)


def _signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Big-endian 32-bit minima per set (sets may not be empty), so that bytes sort like numbers."""
    out = np.empty((len(bounds) - 1, len(_A)), ">u4")
    values = tx.mix(values)
    for k, (a, b) in enumerate(zip(_A, _B)):
        out[:, k] = np.minimum.reduceat(((values * a + b) >> np.uint64(32)).astype(np.uint32), bounds[:-1])
    return out


_PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"


def _profile(batches):
    for batch in batches:
        for part in tx.slices(batch, "text"):
            data, bounds = tx.utf8(part.column(1))
            w = tx.words(data, bounds)
            rows, values = tx.shingles(tx.word_hashes(data, w), w.first, WIDTH)
            values, at = tx.row_sets(rows, values, part.num_rows)
            count = np.diff(at)
            full = np.flatnonzero(count)
            sets = np.zeros((2, part.num_rows), np.uint64)
            signatures = np.full(part.num_rows, None, object)
            if len(full):
                starts = np.r_[at[full], at[-1]]
                for k, salt in enumerate((0, 0x5851F42D4C957F2D)):
                    sets[k, full] = np.add.reduceat(tx.mix(values ^ np.uint64(salt)), starts[:-1])
                for row, signature in zip(full, _signatures(values, starts)):
                    signatures[row] = signature.tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(count), *map(pa.array, sets.view(np.int64)), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )


def shingle_profiles(docs: DataFrame) -> DataFrame:
    """Set size, a 128-bit digest of the set and the MinHash signature of every document.

    Null and blank texts have size 0 and no signature.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_profile, _PROFILE)


_CANDIDATE = "a long, b long, equal double, part int, place int, tree int, label binary, id long, sketch binary"


def _neighbours(batches):
    """Pairs of neighbours in a sorted partition; its first and last rows are passed on, as
    their neighbours may lie in the next partition."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    kept: list[tuple] = []
    seen = 0
    first: list[tuple] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = kept + list(zip(*(c.to_pylist() for c in batch.columns)))
        first += rows[len(kept) :][: NEIGHBOURS - len(first)]
        seen += batch.num_rows
        yield _pairs(rows, len(kept))
        kept = rows[-NEIGHBOURS:]
    last = kept[-(seen - len(first)) :] if seen > len(first) else []
    edge = [(part, k, *r) for k, r in enumerate(first)] + [(part, NEIGHBOURS + k, *r) for k, r in enumerate(last)]
    if edge:
        part_, place, tree, label, ids, sketch = zip(*edge)
        none = pa.nulls(len(edge), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, pa.nulls(len(edge), pa.float64()), pa.array(part_, pa.int32()), pa.array(place, pa.int32()),
             pa.array(tree, pa.int32()), pa.array(label, pa.binary()), pa.array(ids, pa.int64()), pa.array(sketch, pa.binary())],
            _CANDIDATE_NAMES,
        )


_CANDIDATE_NAMES = [c.split()[0] for c in _CANDIDATE.split(", ")]


def _pairs(rows: list[tuple], old: int) -> pa.RecordBatch:
    """Neighbours among sorted (tree, label, id, sketch) rows that share a prefix and look
    similar enough; pairs within the first ``old`` rows were given before."""
    tree = np.array([r[0] for r in rows])
    head = np.array([int.from_bytes(r[1][:4], "big") for r in rows])
    ids = np.array([r[2] for r in rows])
    sketch = np.frombuffer(b"".join(r[3] for r in rows), np.uint8).reshape(len(rows), -1)
    found = []
    for step in range(1, NEIGHBOURS + 1):
        i = np.arange(max(old - step, 0), len(rows) - step)
        i = i[(tree[i] == tree[i + step]) & (head[i] == head[i + step])]
        equal = (sketch[i] == sketch[i + step]).mean(axis=1)
        i, equal = i[equal >= LEAST_EQUAL], equal[equal >= LEAST_EQUAL]
        found.append((np.minimum(ids[i], ids[i + step]), np.maximum(ids[i], ids[i + step]), equal))
    a, b, equal = (np.concatenate(x) for x in zip(*found))
    n = len(a)
    return pa.RecordBatch.from_arrays(
        [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(equal, pa.float64()),
         *(pa.nulls(n, t) for t in (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.binary()))],
        _CANDIDATE_NAMES,
    )


def _across(batches):
    """Pairs among the rows at partition borders, in sorted order."""
    rows: list[tuple] = []
    for batch in batches:
        rows += zip(*(c.to_pylist() for c in batch.columns))
        if len(rows) > NEIGHBOURS:
            yield _pairs(rows, 0).select(["a", "b", "equal"])
            rows = rows[-NEIGHBOURS:]
    if len(rows) > 1:
        yield _pairs(rows, 0).select(["a", "b", "equal"])


def candidates(profiles: DataFrame) -> DataFrame:
    """Pairs ``a < b`` that are neighbours in some tree, with their share of equal minima."""
    labels = F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)),
        lambda t: F.struct(t.alias("tree"), F.substring("signature", t * (4 * DEPTH) + 1, F.lit(4 * DEPTH)).alias("label")),
    )
    # The low byte of every second minimum: enough to estimate the similarity of a pair.
    sketch = F.concat(*(F.substring("signature", 4 * k + 4, 1) for k in range(0, TREES * DEPTH, 2)))
    order = ["tree", "label", "doc_id"]
    found = stored(
        profiles.select("doc_id", sketch.alias("sketch"), F.explode(labels).alias("l"))
        .select("l.tree", "l.label", "doc_id", "sketch")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_neighbours, _CANDIDATE),
        "forest",
    )
    # A few rows for each partition: their order decides which of them are neighbours.
    borders = (
        found.where("id is not null")
        .select("tree", "label", "id", "sketch")
        .repartition(1)
        .sortWithinPartitions("tree", "label", "id")
        .mapInArrow(_across, "a long, b long, equal double")
    )
    return found.where("a is not null").select("a", "b", "equal").union(borders).groupBy("a", "b").agg(F.max("equal").alias("equal"))


def _confirm(batches):
    for batch in batches:
        for part in tx.slices(batch, "text_a", tx.SLICE_BYTES // 2):
            sets = []
            for k in (2, 3):
                data, bounds = tx.utf8(part.column(k))
                w = tx.words(data, bounds)
                rows, values = tx.shingles(tx.word_hashes(data, w), w.first, WIDTH)
                values, at = tx.row_sets(rows, values, part.num_rows)
                row = np.repeat(np.arange(part.num_rows, dtype=np.uint64), np.diff(at))
                sets.append((row << np.uint64(48) | values, np.diff(at)))
            (x, n), (y, m) = sets
            both = np.sort(np.concatenate([x, y]))
            shared = np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(48)).astype(np.int64), minlength=part.num_rows)
            linked = 100 * shared >= SIMILARITY * (n + m - shared)
            yield part.select(["a", "b"]).filter(pa.array(linked))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets share enough of their union."""
    a, b = (texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    return (
        pairs.select("a", "b").join(a, "a").join(b, "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a long, b long")
    )


def _alike(batches):
    """Pairs from different groups within small crowds whose signatures look similar enough."""
    for batch in batches:
        found = [np.zeros((0, 2), np.int64)]
        for crowd in batch.column(0):
            ids, groups, signatures = zip(*(member.values() for member in crowd.as_py()))
            ids, groups = np.array(ids), np.array(groups)
            minima = np.frombuffer(b"".join(signatures), ">u4").reshape(len(ids), -1)
            equal = (minima[:, None] == minima).sum(2)
            found.append(ids[np.argwhere((equal >= LEAST_EQUAL * TREES * DEPTH) & (groups[:, None] != groups) & (ids[:, None] < ids))])
        a, b = np.concatenate(found).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _apart(block: pa.Table) -> np.ndarray:
    """Equal minima of each pair of rows that has to be compared here, and 0 for all other pairs.

    Left out are pairs of one group, pairs that look too different, and pairs that also share an
    earlier run of minima, as they meet there.
    """
    signature = tx.utf8(block["signature"])[0].view(">u4").reshape(len(block), -1).astype(np.uint32)
    own, group, run = block["own"].to_numpy(), block["component"].to_numpy(), block["run"][0].as_py()
    left, right = (np.flatnonzero(own == block[k][0].as_py()) for k in "xy")
    a, b = signature[left], signature[right]
    equal = np.zeros((len(left), len(right)), np.uint8)
    before = np.zeros(equal.shape, bool)
    for k in range(0, TREES * DEPTH, RUN):
        same = [a[:, j, None] == b[:, j] for j in range(k, k + RUN)]
        equal += np.sum(same, axis=0, dtype=np.uint8)
        if k < RUN * run:
            before |= np.all(same, axis=0)
    equal[(equal < LEAST_EQUAL * TREES * DEPTH) | (group[left, None] == group[right]) | before] = 0
    pairs = np.zeros((len(block), len(block)), np.uint8)
    pairs[np.ix_(left, right)] = equal
    return np.maximum(pairs, pairs.T)


_MEMBER = "run int, minima binary, outer long, x long, y long, own long, doc_id long, component long, signature binary"


def _meet(block: pa.Table) -> pa.Table:
    """The rows with a partner to be compared with, and how much they are like all their partners."""
    alike = _apart(block).sum(axis=1, dtype=np.int64)
    return block.append_column("alike", pa.array(alike)).filter(pa.array(alike > 0))


def _link(block: pa.Table) -> pa.Table:
    """Links between the groups of a block, from the full sets of all pairs that could join two."""
    pairs = _apart(block)
    sets, sizes = [], []
    for batch in block.select(["text"]).combine_chunks().to_batches():
        for part in tx.slices(batch, "text"):
            data, bounds = tx.utf8(part.column(0))
            w = tx.words(data, bounds)
            values, at = tx.row_sets(*tx.shingles(tx.word_hashes(data, w), w.first, WIDTH), part.num_rows)
            sets += np.split(values, at[1:-1])
            sizes.append(np.diff(at))
    size = np.concatenate(sizes)
    group, found = block["component"].to_numpy().copy(), []
    # Central documents first: they join most of the others, which then need no comparison.
    for row in np.argsort(-pairs.sum(axis=1, dtype=np.int64), kind="stable"):
        others = np.flatnonzero((pairs[row] > 0) & (group != group[row]))
        if not len(others):
            continue
        values = np.concatenate([sets[k] for k in others])
        place = np.minimum(np.searchsorted(sets[row], values), size[row] - 1)
        shared = tx.row_sums(sets[row][place] == values, np.r_[0, np.cumsum(size[others])])
        linked = others[100 * shared >= SIMILARITY * (size[row] + size[others] - shared)]
        found += [(row, k) for k in linked]
        group[np.isin(group, group[linked])] = group[row]
        pairs[others, row] = 0
    ids = block["doc_id"].to_numpy()[np.array(found, np.int64).reshape(-1, 2)]
    return pa.table({"a": ids.min(axis=1), "b": ids.max(axis=1)})


def _grouped(documents: DataFrame, linked: DataFrame) -> DataFrame:
    """``documents`` with the group that each belongs to by now."""
    joined = documents.join(linked.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _crowds(profiles: DataFrame, linked: DataFrame) -> DataFrame:
    """Documents of all crowds with more than one group: those that share a run of minima, with the size of their crowd."""
    grouped = _grouped(profiles, linked).select(
        "doc_id", "component", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES * DEPTH // RUN - 1))).alias("run"),
    ).withColumn("minima", F.substring("signature", F.col("run") * (4 * RUN) + 1, F.lit(4 * RUN)))
    crowds = stored(
        grouped.groupBy("run", "minima")
        .agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most"))
        .where("least < most").select("run", "minima", "n"),
        "crowds",
    )
    return stored(grouped.join(broadcast_if_small(crowds, BROADCAST_IDS // 4), ["run", "minima"]), "crowd_members")


def _crowded(members: DataFrame) -> DataFrame:
    """Members of large crowds that have a partner of another group there; one row for each pair of blocks in which they do.

    The largest group of a crowd meets all others, but not itself.
    """
    groups = members.groupBy("run", "minima", "component").agg(F.count("*").alias("own_n"))
    largest = groups.groupBy("run", "minima").agg(
        F.max_by("component", F.struct("own_n", "component")).alias("largest"),
        F.ceil(F.max("own_n") / BLOCK).alias("inner"), F.ceil((F.sum("own_n") - F.max("own_n")) / BLOCK).alias("outer"),
    ).where("outer > 0")
    within, at = F.col("component") == F.col("largest"), F.xxhash64("doc_id")
    dealt = (
        members.join(largest, ["run", "minima"])
        .withColumn("own", F.when(within, F.pmod(at, "inner")).otherwise(F.col("inner") + F.pmod(at, "outer")))
        .withColumn("other", F.explode(F.sequence(F.when(within, F.col("inner")).otherwise(F.lit(0).cast("long")), F.col("inner") + F.col("outer") - 1)))
        .withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")})
        .select(*(c.split()[0] for c in _MEMBER.split(", ")))
    )
    return dealt.groupBy("run", "minima", "x", "y").applyInArrow(_meet, _MEMBER + ", alike long")


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of the documents in ``ids``, fetched once."""
    wanted = stored(ids.distinct(), "crowd_ids")
    return stored(docs.join(broadcast_if_small(wanted, BROADCAST_IDS), "doc_id", "left_semi"), "crowd_texts")


def crowd_links(profiles: DataFrame, docs: DataFrame, links: DataFrame) -> DataFrame:
    """``links`` and those that still join two of their groups within a crowd."""
    members = _crowds(profiles, stored(components(links), "linked"))
    few = members.where(F.col("n") <= SMALL_CROWD).groupBy("run", "minima").agg(
        F.collect_list(F.struct("doc_id", "component", "signature")).alias("members")
    )
    pairs = stored(few.select("members").mapInArrow(_alike, "a long, b long").distinct(), "crowd_pairs")
    texts = _texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    links = stored(links.union(confirmed(pairs, texts)), "confirmed")
    large, blocks, texts, before = members.where(F.col("n") > SMALL_CROWD), [], None, None
    while True:
        linked = stored(components(links), "linked")
        met = stored(_crowded(_grouped(large.select("run", "minima", "doc_id", "signature"), linked)), "crowded")
        if texts is None:
            texts = _texts_of(docs, met.select("doc_id"))
        # A crowd with several blocks outside of its largest group is first compared with its most
        # central document, as long as that joins most of what is left.
        wide = met.where("outer > 1")
        rows = wide.count()
        if not rows or before is not None and 2 * rows > before:
            break
        before = rows
        centres = (
            wide.groupBy("run", "minima", "doc_id").agg(F.sum("alike").alias("alike"))
            .groupBy("run", "minima").agg(F.max_by("doc_id", F.struct("alike", "doc_id")).alias("centre"))
        )
        pairs = (
            wide.join(centres, ["run", "minima"]).where("doc_id <> centre")
            .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()
        )
        links = stored(links.union(confirmed(pairs, texts)), "confirmed")
        # Groups only grow, so whoever has no partner now never gets one.
        blocks.append(met.where("outer = 1"))
        large = wide.dropDuplicates(["run", "minima", "doc_id"])
    for other in blocks:
        met = met.union(other)
    left = _grouped(met.drop("component"), linked).join(texts, "doc_id").groupBy("run", "minima", "x", "y")
    return links.union(left.applyInArrow(_link, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` has ``doc_id`` (unique; other columns are ignored) and ``text``. Texts are lower-cased
    for A to Z and linked if their sets of five-word shingles share 75% or more of their union; a
    text of one to four words is one shingle. Returns ``doc_id, n_shingles, component_id, kept``:
    the smallest id reachable over links, and whether that is the document itself. Null and blank
    texts are linked with nothing and kept. An empty table gives an empty result. A row with a
    null id can be linked with nothing and is left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    profiles = stored(shingle_profiles(docs), "profiles")
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(profiles.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")), "classes")
    firsts = broadcast_if_small(classes.select(F.col("first_id").alias("doc_id")), BROADCAST_IDS)
    distinct = profiles.join(firsts, "doc_id", "left_semi")
    pairs = stored(candidates(distinct), "candidates")
    # Texts are fetched once, for documents with a candidate only.
    paired = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired")
    texts = stored(docs.join(broadcast_if_small(paired, BROADCAST_IDS), "doc_id", "left_semi"), "texts")
    best = pairs.groupBy("b").agg(F.max_by("a", F.struct("equal", -F.col("a"))).alias("a"))
    strong = stored(confirmed(best, texts), "confirmed")
    crowd = stored(components(strong), "crowds")
    of_a, of_b = (crowd.select(F.col("id").alias(k), F.col("component").alias(f"of_{k}")) for k in "ab")
    apart = (
        pairs.join(of_a, "a", "left").join(of_b, "b", "left")
        .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b"))
    )
    links = stored(strong.select("a", "b").union(confirmed(apart, texts)), "confirmed")
    linked = components(crowd_links(distinct.select("doc_id", "signature"), docs, links))
    groups = classes.join(linked, F.col("first_id") == F.col("id"), "left").select(
        *same, F.coalesce("component", "first_id").alias("component_id")
    )
    return (
        profiles.drop("signature").join(groups, same, "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, less all but the first document of each group."""
    dropped = stored(near_duplicates(docs).where("not kept").select("doc_id"), "dropped")
    return docs.join(broadcast_if_small(dropped, BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole documents table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
