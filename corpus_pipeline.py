"""From raw documents to packed training data, one stored table after another.

Every stage takes the documents that the one before it kept and returns those it keeps, with all
their columns; the last returns rows of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontaminate import without_leaks
from tidemark.llm.mixture import sampled_documents
from tidemark.llm.near_dedup import without_near_duplicates
from tidemark.llm.packing import default_vocabulary, pack_tokens
from tidemark.llm.quality import good_documents
from tidemark.llm.tables import small_batches
from tidemark.sources.tables import new_run_folder, read_table, temporary_tables


def classify(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    small_batches(spark)
    return good_documents(docs, read_table(spark, tables_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents to the target shares of sources, languages and topics."""
    return sampled_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack their ids into rows of fixed width."""
    return pack_tokens(docs, default_vocabulary())


STAGES = [
    ("quality classifier", classify),
    ("near-duplicate removal", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix),
    ("token packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it.

    Null, blank and repeated texts, rows without an id and further columns pass through as each stage defines it; an
    empty table gives no rows. What a stage writes for itself is removed when its result is stored.
    """
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_run_folder(spark, name.replace(" ", "_"))
        with temporary_tables(spark):
            stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
