"""Benchmark passages inside training documents.

A document is searched in windows as long as each benchmark item. Windows and items are lists of
hashed five-word shingles with their multiplicities as weights. A 64-bit SimHash of each is cut into
``RADIUS + 1`` blocks: two fingerprints that differ in at most ``RADIUS`` bits agree in at least one
block, so looking up a window's blocks among those of an item finds it. The exact weighted similarity then decides.

A window meets only items of which it holds enough shingles to reach the similarity. A window that begins
with a word run foreign to the item can be moved on without loss, so only those that begin with a shared
one, and the last of the text, are tried. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import broadcast_if_small, stored
from tidemark.sources.tables import read_table

WIDTH = 5  # words in a shingle
SIMILARITY = 75  # percent of the weight of the union
RADIUS = 27  # five deviations above what SIMILARITY leads to expect
BROADCAST_SHINGLES = 2_000_000  # rows of item shingles that a task may hold


def _words(text: str) -> Column:
    folded = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(folded, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def _shingles(words: Column) -> Column:
    """Hashes of all five-word runs in order; fewer words make one shingle, none make none."""
    n = F.size(words)
    runs = F.transform(
        F.sequence(F.lit(1), n - (WIDTH - 1)), lambda i: F.xxhash64(*(F.get(words, i + (k - 1)) for k in range(WIDTH)))
    )
    return F.when(n >= WIDTH, runs).when(n > 0, F.array(F.xxhash64(F.array_join(words, " ")))).otherwise(F.array().cast("array<long>"))


def _runs(words: Column, n: int) -> Column:
    """Hashes of all runs of ``n`` words, as whole texts of that length are hashed."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - (n - 1)), lambda i: F.xxhash64(F.array_join(F.slice(words, i, n), " ")))


def _fingerprint(shingles: Column) -> Column:
    """SimHash: each bit is the majority among the shingles, repeated ones counting each time."""
    majority = lambda k: F.aggregate(shingles, F.lit(0), lambda n, h: n + F.when(F.getbit(h, k) == 1, 1).otherwise(-1)) > 0
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
        lambda bits, k: F.shiftleft(bits, 1).bitwiseOR(F.when(majority(k), F.lit(1)).otherwise(F.lit(0)).cast("long")),
    )


def _blocks(fingerprint: Column) -> Column:
    """The fingerprint's ``RADIUS + 1`` blocks, each with its place."""
    edges = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    cut = lambda a, b: F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
    return F.array(*(cut(a, b) * 64 + k for k, (a, b) in enumerate(zip(edges, edges[1:]))))


def _numbered(shingles: Column) -> Column:
    """The list with its second and later copies of a shingle changed, so that plain sets of it keep the multiplicities."""
    earlier = lambda x, i: F.size(F.filter(F.slice(shingles, 1, i), lambda y: y == x))
    copies = F.transform(shingles, lambda x, i: F.when(earlier(x, i) == 0, x).otherwise(F.xxhash64(x, earlier(x, i))))
    return F.when(F.size(F.array_distinct(shingles)) == F.size(shingles), shingles).otherwise(copies)


def _starts(hits: Column, size: Column, n_words: Column) -> Column:
    """Where windows begin that may reach the similarity, from the sorted places of an item's shingles in a text.

    If no shingle stands there twice, their number is the shared weight, and the first window with most of them is enough.
    """
    last = F.greatest(size - n_words, F.lit(0))
    inside = F.greatest(F.least(size, n_words) - (WIDTH - 1), F.lit(1))
    whole = F.greatest(n_words - (WIDTH - 1), F.lit(1))
    least = F.ceil(SIMILARITY * (inside + whole) / (100.0 + SIMILARITY)).cast("int")
    far = lambda i: F.get(hits, i + least - 1)["at"]
    first = F.filter(F.transform(hits, lambda h, i: F.struct(h["at"].alias("start"), i.alias("i"))), lambda h: (h["start"] <= last) & (far(h["i"]) < h["start"] + inside))
    before = F.size(F.filter(hits, lambda h: h["at"] < last))
    ending = F.when(F.size(hits) - before >= least, F.array(F.struct(last.alias("start"), before.alias("i")))).otherwise(F.array())
    counted = F.transform(
        F.concat(first, ending),
        lambda h: F.struct((-F.size(F.filter(F.slice(hits, h["i"] + 1, inside), lambda x: x["at"] < h["start"] + inside))).alias("shared"), h["start"].alias("start")),
    )
    single = F.size(F.array_distinct(F.transform(hits, lambda h: h["shingle"]))) == F.size(hits)
    starts = F.transform(F.when(single & (F.size(counted) > 0), F.array(F.array_min(counted))).otherwise(counted), lambda h: h["start"])
    return F.array_distinct(starts)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, with the place of the closest window for each item.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other columns are ignored. A to Z are
    lower-cased. Returns ``doc_id, item_id, first_word, n_words, similarity`` for every pair in which some
    window of the item's length shares at least 75% of the union's shingle weight (ties: the first
    window that begins with a shared word run). Null and blank texts match nothing, repeated rows count once, and
    rows with a null id are left out. Texts of any length are searched whole; empty tables give no rows.
    """
    items = (
        benchmark.where("item_id is not null").select("item_id", _words("text").alias("words")).where(F.size("words") > 0)
        .select("item_id", F.size("words").alias("n_words"), _shingles(F.col("words")).alias("item")).distinct()
    )
    items = items.select("item_id", "n_words", _numbered(F.col("item")).alias("own"), "item")
    items = stored(items.select("*", _fingerprint(F.col("item")).alias("item_bits")), "items")
    known = stored(items.select("item_id", "n_words", F.explode("item").alias("shingle")).distinct(), "item_shingles")

    docs = docs.where("doc_id is not null").select("doc_id", "text")
    # An item of fewer than five words is one shingle of its own length, so documents are also cut so.
    sizes = [r.n_words for r in items.select("n_words").where(F.col("n_words") < WIDTH).distinct().collect()]
    words = docs.select("doc_id", _words("text").alias("words")).select("doc_id", "words", F.size("words").alias("size"))
    hits = words.select("doc_id", "size", F.posexplode(_shingles(F.col("words"))).alias("at", "shingle"))
    for n in sizes:
        # A text of just n words is one such shingle already.
        longer = words.where(F.col("size") > n)
        hits = hits.union(longer.select("doc_id", "size", F.posexplode(_runs(F.col("words"), n))))
    # A window may reach over neither end of its text; shorter texts are one window.
    met = (
        hits.join(broadcast_if_small(known, BROADCAST_SHINGLES), "shingle")
        .groupBy("doc_id", "item_id", "n_words", "size").agg(F.sort_array(F.collect_set(F.struct("at", "shingle"))).alias("hits"))
    )
    windows = stored(
        met.select("doc_id", "item_id", "n_words", F.explode(_starts(F.col("hits"), F.col("size"), F.col("n_words"))).alias("start")), "windows"
    )
    grouped = windows.groupBy("doc_id").agg(F.collect_set(F.struct("start", "n_words", "item_id")).alias("windows"))
    cut = F.slice("words", F.col("w.start") + 1, F.col("w.n_words"))
    # Only texts with a window are dealt out; the others are left out where they are read.
    ids = stored(windows.select("doc_id").distinct(), "texts_with_windows")
    pieces = (
        docs.join(broadcast_if_small(ids, BROADCAST_SHINGLES), "doc_id", "left_semi").join(grouped, "doc_id").select("doc_id", _words("text").alias("words"), F.explode("windows").alias("w"))
        .select("doc_id", "w.item_id", "w.start", _shingles(cut).alias("window"))
    )
    marked = stored(pieces.select("*", _fingerprint(F.col("window")).alias("bits")).distinct(), "fingerprints")
    by_block = lambda df, bits, *own: df.select("item_id", bits, *own, F.explode(_blocks(F.col(bits))).alias("block"))
    near = (
        by_block(marked, "bits", "doc_id", "start").join(by_block(items, "item_bits", "n_words"), ["item_id", "block"])
        .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
        .select("doc_id", "item_id", "start", "n_words", "bits", "item_bits").distinct()
    )
    compared = near.join(marked, ["doc_id", "item_id", "start", "bits"]).join(items, ["item_id", "n_words", "item_bits"])
    shared = F.size(F.array_intersect(_numbered(F.col("window")), F.col("own")))
    return (
        compared.select("doc_id", "item_id", "start", "n_words", shared.alias("shared"), (F.size("window") + F.size("own")).alias("both"))
        .withColumn("all", F.col("both") - F.col("shared"))
        .where(F.col("shared") * 100 >= F.col("all") * SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(F.max_by(F.struct("start", "n_words", (F.col("shared") / F.col("all")).alias("similarity")), F.struct(F.col("shared") / F.col("all"), -F.col("start"))).alias("best"))
        .select("doc_id", "item_id", F.col("best.start").alias("first_word"), "best.n_words", "best.similarity")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    found = stored(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(broadcast_if_small(found, BROADCAST_SHINGLES), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in the whole documents table."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
