"""Landed input tables and the job's shared work folder."""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# The landed tables, one Parquet dataset each under the tables directory.
PRICE_FILES = "price_files"
PRICE_LINES = "price_lines"
REFRESH_REQUESTS = "refresh_requests"
FETCH_BATCHES = "fetch_batches"
VENDOR_BARS = "vendor_bars"
SERVICE_REQUESTS = "service_requests"
NOTEBOOK_FILES = "notebook_files"
NOTEBOOK_LINES = "notebook_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder, taken from ``spark.checkpoint.dir``.

    Jobs write their tables, checkpoints and stream state below it so that every
    executor sees them and they survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/tidemark/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


_temporary: ContextVar[list[str] | None] = ContextVar("temporary_tables", default=None)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once in the shared work folder and read it back.

    Later steps then read the same rows however often they are planned. The table stays there, unless this is
    called within ``temporary_tables``.
    """
    path = new_run_folder(df.sparkSession, job)
    made = _temporary.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``stored`` wrote within this block when it ends, also if it fails.

    Results that still read them must have been written by then. Only folders created inside the block are removed.
    """
    made: list[str] = []
    before = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(before)
        for path in made:
            p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))
