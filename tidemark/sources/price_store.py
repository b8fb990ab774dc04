"""The price store: a folder of CSV files, landed as a file catalog and its lines.

``price_files`` holds one row per file (path, first line as ``header``) and
``price_lines`` one row per line after the header, already split into
``fields``. The loader decides per file whether it is a price file and where
its Date, Ticker and Close columns are, then parses every line of the chosen
files in one distributed pass.

The catalog is one row per file, so the per-file decisions are cheap; the
lines are joined to the catalog on ``file_id``. Adaptive execution turns that
join into a broadcast when the runtime size of the catalog side is small and
keeps a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parse import coerce_date, coerce_number, coerce_ticker
from tidemark.functions.text import header_names

REQUIRED = ("Date", "Ticker", "Close")
PRICE_COLUMNS = ("Date", "Ticker", "Close")


def _field(fields: Column, pos: Column) -> Column:
    """1-based element of the line's fields, NULL when the line is shorter."""
    return F.try_element_at(fields, pos)


def file_status(files: DataFrame) -> DataFrame:
    """Classify every catalog file: file_id, path, names, status.

    ``names`` is the header split at commas, each name stripped and title-cased.
    ``status`` is the first that applies: subfolder, not_csv, empty,
    missing_columns, read.
    """
    names = header_names(F.col("header"))
    has_all = F.forall(F.array(*[F.lit(n) for n in REQUIRED]), lambda r: F.array_contains(names, r))
    status = (
        F.when(F.col("path").contains("/"), "subfolder")
        .when(~F.lower(F.col("path")).endswith(".csv"), "not_csv")
        .when(F.col("header").isNull(), "empty")
        .when(~has_all, "missing_columns")
        .otherwise("read")
    )
    return files.select("file_id", "path", names.alias("names"), status.alias("status"))


def readable_files(files: DataFrame) -> DataFrame:
    """Files the loader reads, with the 1-based positions of Date, Ticker and Close."""
    st = file_status(files).where(F.col("status") == "read")
    return st.select(
        "file_id",
        F.array_position("names", "Date").cast("int").alias("_date_pos"),
        F.array_position("names", "Ticker").cast("int").alias("_ticker_pos"),
        F.array_position("names", "Close").cast("int").alias("_close_pos"),
    )


def _strict_files(files: DataFrame) -> DataFrame:
    """Files the notebook loader considers: root-level names ending exactly in .csv."""
    considered = files.where(~F.col("path").contains("/") & F.col("path").endswith(".csv"))
    names = header_names(F.col("header"), normalise=False)
    return considered.select(
        "file_id",
        "path",
        F.col("header").isNotNull().alias("_has_header"),
        F.array_position(names, "Date").cast("int").alias("_date_pos"),
        F.array_position(names, "Ticker").cast("int").alias("_ticker_pos"),
        F.array_position(names, "Close").cast("int").alias("_close_pos"),
    )


def parse_lines(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """Typed values of every line of the chosen files (NULL where unparseable)."""
    joined = lines.join(chosen, "file_id")
    return joined.select(
        "file_id",
        "line_no",
        coerce_date(_field(F.col("fields"), F.col("_date_pos"))).alias("Date"),
        coerce_ticker(_field(F.col("fields"), F.col("_ticker_pos"))).alias("Ticker"),
        coerce_number(_field(F.col("fields"), F.col("_close_pos"))).alias("Close"),
    )


def _require_any(chosen: DataFrame, message: str) -> None:
    if chosen.limit(1).count() == 0:
        raise ValueError(message)


def parsed_price_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of every readable file, parsed: file_id, line_no, Date, Ticker, Close.

    No file may qualify; there are no lines then.
    """
    return parse_lines(lines, readable_files(files))


def scan_price_dir(files: DataFrame, lines: DataFrame, with_source: bool = False) -> DataFrame:
    """Clean price rows (Date, Ticker, Close) from every readable store file.

    A file is read when it sits in the store root, ends in .csv in any case and
    its normalised header names include Date, Ticker and Close; others are
    skipped. Lines whose Date or Close does not parse are dropped; repeats stay.
    With ``with_source`` the file_id and line_no of each row are kept too. Raises
    when no file qualifies.
    """
    _require_any(readable_files(files), "no price file has the columns Date, Ticker and Close")
    parsed = parsed_price_lines(files, lines).where(
        F.col("Date").isNotNull() & F.col("Close").isNotNull()
    )
    cols = (["file_id", "line_no"] if with_source else []) + list(PRICE_COLUMNS)
    return parsed.select(*cols)


def scan_prices_strict(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The notebook loader: exact column names, failing on any unfit file.

    Considers root-level files ending exactly in ``.csv``; every one must have a
    header naming Date, Ticker and Close exactly, otherwise the load fails.
    """
    considered = _strict_files(files)
    bad = considered.where(
        ~F.col("_has_header")
        | F.col("_date_pos").isNull() | (F.col("_date_pos") == 0)
        | F.col("_ticker_pos").isNull() | (F.col("_ticker_pos") == 0)
        | F.col("_close_pos").isNull() | (F.col("_close_pos") == 0)
    )
    offenders = [r["path"] for r in bad.select("path").limit(5).collect()]
    if offenders:
        raise ValueError(
            "price files without exact Date, Ticker and Close columns: " + ", ".join(offenders)
        )
    _require_any(considered, "no .csv price file in the store root")
    chosen = considered.select("file_id", "_date_pos", "_ticker_pos", "_close_pos")
    parsed = parse_lines(lines, chosen)
    return parsed.where(F.col("Date").isNotNull() & F.col("Close").isNotNull()).select(
        *PRICE_COLUMNS
    )


def price_row_rejects(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of readable files that the loader drops, with the reason.

    ``bad_date`` when the Date is absent or unparseable, else ``bad_close``.
    Readable lines = loaded rows + rejected rows.
    """
    parsed = parsed_price_lines(files, lines)
    rejected = parsed.where(F.col("Date").isNull() | F.col("Close").isNull())
    reason = F.when(F.col("Date").isNull(), "bad_date").otherwise("bad_close")
    return rejected.select("file_id", "line_no", reason.alias("reason"))
