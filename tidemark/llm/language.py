"""Language identification by prediction by partial matching over bytes.

Each language has a context tree of its training texts: how often each byte followed each run of up
to ``ORDER`` bytes. A byte costs its share after the longest context that has been seen with it;
every longer context that was seen without it adds the cost of its escape. The statistics are
frozen after training, so a text's exact code length is a sum of look-ups. The language that codes a
text shortest wins.

All byte values count, A to Z as a to z. Only runs that occur in the training texts are stored, as
sorted keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.llm.quality import id_remainder
from tidemark.sources.tables import read_table

ORDER = 3
UNKNOWN = "und"


def _grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each byte, itself after the ``ORDER`` bytes before it as one number.

    Before a text stand spaces, so its first bytes are coded like those of a word.
    """
    own = tx.LOWER[data].astype(np.uint32)
    code = own.copy()
    start, size = bounds[:-1], np.diff(bounds)
    for k in range(1, ORDER + 1):
        before = np.full(len(data), 32, np.uint32)
        before[k:] = own[:-k]
        for j in range(k):  # the first bytes of a text look back beyond its start
            before[start[size > j] + j] = 32
        code |= before << np.uint32(8 * k)
    return code


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key in order, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _count_grams(batches):
    counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for part in tx.slices(batch, "text"):
            languages = part.column(0).to_pylist()
            data, bounds = tx.utf8(part.column(1))
            code = _grams(data, bounds)
            for language in dict.fromkeys(languages):
                own = np.repeat(np.array([x == language for x in languages]), np.diff(bounds))
                found = np.unique(code[own], return_counts=True)
                if language in counts:
                    found = _summed(*(np.concatenate(both) for both in zip(counts[language], found)))
                counts[language] = found
    for language, (keys, n) in counts.items():
        for k in range(0, len(keys), 50_000):
            at = slice(k, k + 50_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(keys[at])), pa.array(keys[at].astype(np.int64)), pa.array(n[at].astype(np.int64))], ["lang", "gram", "n"]
            )


def _tree(keys: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """For contexts of 0 to ``ORDER`` bytes: the runs seen and the log share of their last byte, the
    contexts seen and the log share of their escape."""
    levels = []
    for order in range(ORDER + 1):
        seen, n = _summed(keys & np.uint32((1 << 8 * (order + 1)) - 1), counts)
        contexts, first, kinds = np.unique(seen >> np.uint32(8), return_index=True, return_counts=True)
        whole = np.log(np.add.reduceat(n, first) + kinds)
        share = np.log(n) - np.repeat(whole, kinds)
        levels.append((seen, share.astype(np.float32), contexts, (np.log(kinds) - whole).astype(np.float32)))
    return levels


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each wanted key is there, and its value."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, values[at]


def _costs(tree: list[tuple[np.ndarray, ...]], codes: np.ndarray) -> np.ndarray:
    """Log probability of each code's last byte after the bytes before it."""
    score = np.full(len(codes), -np.log(256))
    for order, (seen, share, contexts, escape) in enumerate(tree):
        own = codes & np.uint32((1 << 8 * (order + 1)) - 1)
        known, value = _look_up(seen, share, own)
        entered, cost = _look_up(contexts, escape, own >> np.uint32(8))
        score = np.where(known, value, np.where(entered, cost, 0) + score)
    return score


def fit(texts: DataFrame) -> tuple[list[str], list[list[tuple[np.ndarray, ...]]]]:
    """Count ``lang, text`` over all rows; null languages and texts are left out.

    Returns the languages in order and their context trees, whose size is set by the different runs of
    ``ORDER + 1`` bytes, not by the length of the texts.
    """
    texts = texts.where("lang is not null and text is not null").select("lang", "text")
    found = texts.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(found["lang"].unique().to_pylist())
    trees = []
    for language in languages:
        own = found.filter(pc.equal(found["lang"], language))
        trees.append(_tree(own["gram"].to_numpy().astype(np.uint32), own["n"].to_numpy()))
    return languages, trees


def _predict(model):
    def predict(batches):
        languages, trees = model.value
        for batch in batches:
            for part in tx.slices(batch, "text"):
                data, bounds = tx.utf8(part.column(2))
                codes, place = np.unique(_grams(data, bounds), return_inverse=True)
                length = np.stack([tx.row_sums(_costs(tree, codes)[place], bounds) for tree in trees], axis=1)
                best = length.argmax(1)
                score = 1 / np.exp(length - length.max(1, keepdims=True)).sum(1)
                known = part.column(1).to_numpy(zero_copy_only=False)
                names = np.where(known, np.array(languages, object)[best], UNKNOWN)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))], ["doc_id", "lang_pred", "score"]
                )

    return predict


def identify_language(docs: DataFrame, divisor: int = 5, held_out: int = 0) -> DataFrame:
    """Predict the language of every document from its whole text.

    Learns from the text and ``lang`` of documents outside the held-out share (id checksum modulo
    ``divisor`` equal to ``held_out``). Returns ``doc_id, held_out, lang_pred, score``: the score is
    the posterior probability with all languages equally likely beforehand. Texts that are null
    or have no letters, and all texts if no row has a language, are ``und`` with score 0.
    """
    apart = id_remainder(divisor) == held_out
    languages, trees = fit(docs.where(~apart))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(languages))
    if not languages:
        languages, trees = [UNKNOWN], [[]]
    model = docs.sparkSession.sparkContext.broadcast((languages, trees))
    return (
        docs.select(F.col("doc_id").cast("long"), lettered.alias("lettered"), "text")
        .mapInArrow(_predict(model), "doc_id long, lang_pred string, score double")
        .select("doc_id", apart.alias("held_out"), "lang_pred", "score")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every row of the documents table."""
    return identify_language(read_table(spark, tables_dir, "documents"))
