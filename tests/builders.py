"""Small input tables built inside tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

from pyspark.sql import DataFrame, SparkSession

PRICES_SCHEMA = "Date DATE, Ticker STRING, Close DOUBLE"
FILES_SCHEMA = "file_id BIGINT, path STRING, header STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ"
LINES_SCHEMA = "file_id BIGINT, line_no INT, fields ARRAY<STRING>"


def series_prices(spark: SparkSession, series: dict[str, list[float]], start=dt.date(2024, 1, 1),
                  seed: int = 7) -> DataFrame:
    """Consecutive daily closes per ticker, shuffled."""
    rows = [
        (start + dt.timedelta(days=i), ticker, float(c))
        for ticker, closes in series.items()
        for i, c in enumerate(closes)
    ]
    random.Random(seed).shuffle(rows)
    return spark.createDataFrame(rows, PRICES_SCHEMA).repartition(3)


def price_store_tables(spark: SparkSession, files: dict[str, str | None]):
    """(price_files, price_lines) from file contents; None is a zero-byte file."""
    file_rows, line_rows = [], []
    for i, (path, text) in enumerate(files.items(), start=1):
        if text is None:
            file_rows.append((i, path, None, 0, dt.datetime(2026, 1, 1)))
            continue
        lines = text.split("\n")
        file_rows.append((i, path, lines[0], len(text), dt.datetime(2026, 1, 1)))
        for n, line in enumerate(lines[1:], start=1):
            if line == "":
                continue
            fields = next(csv.reader(io.StringIO(line)))
            line_rows.append((i, n, fields))
    return (
        spark.createDataFrame(file_rows, FILES_SCHEMA),
        spark.createDataFrame(line_rows, LINES_SCHEMA),
    )


def write_tables(folder: str, **tables: DataFrame) -> str:
    """Write each DataFrame as ``<folder>/<name>.parquet``; returns the folder."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
