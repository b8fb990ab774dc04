"""Mixing documents to target shares of tokens by source, language and topic.

Documents fall into cells by these three. Iterative proportional fitting scales the cells' tokens
to the target share of each source, then each language, then each topic, again and again, and never
takes more from a cell than it holds. A document is then kept with its cell's probability, by a
hash of its id, so a rerun keeps the same ones.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from tidemark.llm import text as tx
from tidemark.llm.tables import broadcast_if_small, stored
from tidemark.sources.tables import read_table

BUDGET = 0.7  # share of all tokens to keep
FLATTEN = 0.7  # power on the natural shares that gives the default targets; 1 keeps them, 0 levels them
SWEEPS = 8
TOPIC_BITS = 4
BROADCAST_CELLS = 500_000  # cells that a task may hold

DIMENSIONS = ("source", "lang", "topic")


@F.arrow_udf(StructType().add("tokens", LongType()).add("topic", IntegerType()))
def _measure(texts: pa.Array) -> pa.Array:
    tokens, topics = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for part in tx.slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
        data, bounds = tx.utf8(part.column(0))
        w = tx.words(data, bounds)
        keys = tx.word_hashes(data, w)
        weight = np.maximum(w.end - w.start - 4, 0)  # short words say little about a topic
        topic = np.zeros(part.num_rows, np.int64)
        for bit in range(TOPIC_BITS):
            side = ((keys >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) * 2 - 1
            topic |= (tx.row_sums(side * weight, w.first) > 0).astype(np.int64) << bit
        tokens.append(np.diff(w.first))
        topics.append(topic)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(tokens)), pa.array(np.concatenate(topics), pa.int32())], ["tokens", "topic"])


def _in_cells(docs: DataFrame) -> DataFrame:
    """``docs`` as one column ``doc``, with its cell and tokens beside it."""
    return (
        docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), _measure("text").alias("m"))
        .select(
            "doc", F.coalesce("doc.source", F.lit("unknown")).alias("source"), F.coalesce("doc.lang", F.lit("unknown")).alias("lang"),
            "m.topic", "m.tokens",
        )
    )


def natural_targets(cells: DataFrame, power: float = FLATTEN) -> DataFrame:
    """``dimension, value, share``: each value's share of tokens to ``power``, scaled to sum to one."""
    sums = reduce(DataFrame.union, (
        cells.groupBy(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")).agg(F.pow(F.sum("tokens"), power).alias("n")) for d in DIMENSIONS
    ))
    whole = sums.groupBy("dimension").agg(F.sum("n").alias("all"))
    return sums.join(whole, "dimension").select("dimension", "value", (F.col("n") / F.col("all")).alias("share"))


def rake(cells: DataFrame, targets: DataFrame, budget: float = BUDGET, sweeps: int = SWEEPS) -> DataFrame:
    """Add to ``cells(source, lang, topic, tokens)`` the ``probability`` with which to keep a document.

    ``targets`` has one row for each value of each dimension; values without one are not kept. Where a
    cell would have to give more than it holds, it gives all, and the others make up for it.
    """
    whole = cells.select(F.sum("tokens")).first()[0] or 0
    for d in DIMENSIONS:
        own = targets.where(F.col("dimension") == d).select(F.col("value").alias(f"{d}_value"), F.col("share").alias(f"{d}_share"))
        cells = cells.join(own, F.col(d).cast("string") == F.col(f"{d}_value"), "left").drop(f"{d}_value")
    cells = stored(cells.withColumn("weight", F.col("tokens") * float(budget)), "cells")
    for _ in range(sweeps):
        for d in DIMENSIONS:
            held = F.sum("weight").over(Window.partitionBy(d))
            scaled = F.col("weight") * F.coalesce(f"{d}_share", F.lit(0.0)) * (whole * float(budget)) / F.when(held > 0, held)
            cells = cells.withColumn("weight", F.least("tokens", F.coalesce(scaled, F.lit(0.0))))
    return cells.select(*DIMENSIONS, "tokens", F.coalesce(F.col("weight") / F.when(F.col("tokens") > 0, F.col("tokens")), F.lit(budget)).alias("probability"))


def _chance() -> Column:
    """A number from 0 to 1, fixed for each document."""
    return F.pmod(F.xxhash64(F.col("doc.doc_id"), F.lit("mixture")), F.lit(1 << 32)) / float(1 << 32)


def _judged(docs: DataFrame, targets: DataFrame | None, budget: float) -> DataFrame:
    held = _in_cells(docs)
    cells = stored(held.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "cells")
    weights = stored(rake(cells, natural_targets(cells) if targets is None else targets, budget), "weights")
    weights = broadcast_if_small(weights.drop("tokens"), BROADCAST_CELLS)
    return held.join(weights, list(DIMENSIONS)).withColumn("sampled", _chance() < F.col("probability"))


def calibrated_sample(docs: DataFrame, targets: DataFrame | None = None, budget: float = BUDGET) -> DataFrame:
    """Every document with its cell, tokens, probability and whether it is sampled.

    ``docs`` has ``doc_id, text, source, lang``; other columns are ignored, whatever their names. Tokens are
    words. A missing source or language counts as ``unknown``; null and blank texts have no tokens and
    topic 0. The topic is the side on which a text's longer words fall for a few random
    planes, so texts that share vocabulary share it. Repeated rows are sampled alike.
    """
    return _judged(docs, targets, budget).select("doc.doc_id", *DIMENSIONS, F.col("tokens").alias("n_tokens"), "probability", "sampled")


def sampled_documents(docs: DataFrame, targets: DataFrame | None = None, budget: float = BUDGET) -> DataFrame:
    """The sampled rows of ``docs`` with all their columns."""
    return _judged(docs, targets, budget).where("sampled").select("doc.*")


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibrated sampling over the whole documents table."""
    return calibrated_sample(read_table(spark, tables_dir, "documents"))
