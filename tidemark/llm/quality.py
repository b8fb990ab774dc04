"""Document quality by boosted trees over document statistics: a classifier and a rule filter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import boosting
from tidemark.llm import text as tx
from tidemark.llm.statistics import COUNTS, SHARES, document_statistics, measure
from tidemark.llm.tables import stored
from tidemark.sources.tables import read_table

TRAINING_ROWS = 40_000  # labelled documents brought to the driver at most
ACCEPTED = 0.7  # score from which a document is predicted good

#: What can only speak against a text as it grows.
FAULTS = {"symbol_share", "dup_line_share", "repeat_share", "exclamation_share", "same_word_share"}


def id_remainder(divisor: int) -> Column:
    """A fixed split of documents: the checksum of the id's text modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def _some(labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` labelled ids, chosen by a hash of the id; null labels are left out."""
    labels = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).where("doc_id is not null and quality in (0, 1)")
    return F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))


def train(statistics: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, directions: np.ndarray | None = None) -> boosting.Trees:
    """Fit ``labels(doc_id, quality)`` on the statistics of at most ``rows`` labelled documents."""
    sample = _some(labels, rows).join(statistics.select("doc_id", *SHARES), "doc_id").toPandas()
    return boosting.fit(sample[SHARES].to_numpy(np.float64), sample["quality"].to_numpy(np.float64), directions)


def _scored(trees: boosting.Trees):
    def score(batches):
        for batch in batches:
            features = np.stack([batch.column(batch.schema.get_field_index(c)).to_numpy() for c in SHARES], axis=1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in range(1 + len(COUNTS))), pa.array(trees.score(features.astype(np.float64)))],
                ["doc_id", *COUNTS, "score"],
            )

    return score


def scored(statistics: DataFrame, trees: boosting.Trees) -> DataFrame:
    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "score double"])
    return statistics.select("doc_id", *COUNTS, *SHARES).mapInArrow(_scored(trees), schema)


def classify_quality(docs: DataFrame, labels: DataFrame, divisor: int = 4, held_out: int = 2) -> DataFrame:
    """Score every document by how likely its ``quality`` label is 1.

    Learns from labelled documents outside the held-out share (id checksum modulo ``divisor`` equal
    to ``held_out``). Returns ``doc_id, held_out, score, predicted``; null and empty texts are scored by
    their zero statistics, and without any labels every score is 0.5. Repeated rows are scored
    alike; an empty table gives an empty result.
    """
    statistics = stored(document_statistics(docs), "statistics")
    apart = id_remainder(divisor) == held_out
    trees = train(statistics, labels.where(~apart))
    return scored(statistics, trees).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the classifier accepts.

    Texts stay where they are: each batch is scored in place by trees fitted on labelled documents.
    """
    labelled = docs.select("doc_id", "text").join(_some(labels, TRAINING_ROWS).select("doc_id").distinct(), "doc_id", "left_semi")
    trees = train(document_statistics(labelled), labels)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for part in tx.slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            found = measure(*tx.utf8(part.column(0)))
            scores.append(trees.score(np.stack([found[c].astype(np.float32) for c in SHARES], 1).astype(np.float64)))
        return pa.array(np.concatenate(scores))

    return docs.where(score("text") >= ACCEPTED)


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep or reject every document by fixed rules and a monotonic tree model.

    Texts under 20 words, or with over 30% of their words in repeated eight-word runs, fail the
    fixed rules. The others are judged by trees whose score can only fall as symbols, repeated
    lines, repeated runs, exclamation marks or doubled words grow. Returns ``doc_id``, the exact
    counts, ``base_failed``, ``kept`` and the model's ``score``. Null texts count as empty and fail.
    """
    statistics = stored(document_statistics(docs), "statistics")
    trees = train(statistics, labels, directions=np.array([-(c in FAULTS) for c in SHARES], int))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return scored(statistics, trees).select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("score") >= 0.5)).alias("kept"), "score"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the whole documents table."""
    return classify_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule verdicts over the whole documents table."""
    return apply_quality_rules(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
