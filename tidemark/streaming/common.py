"""Stream sources and run helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def file_stream(
    spark: SparkSession, path: str, like: DataFrame, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream over ``path`` with the schema of ``like``.

    ``path`` is a folder or glob where files land; new files are picked up in
    later micro-batches and the query's checkpoint records which were read.
    """
    reader = spark.readStream.schema(like.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, re-raising its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def landed_glob(tables_dir: str, name: str) -> str:
    """A glob naming one landed table, whether it is a single file or a folder."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"
