"""Coercion of landed text into typed values.

All parsers are built from Spark expressions and never depend on the session
time zone or on ANSI mode: bad text becomes NULL (the ``coerce_*`` family) or
is flagged so that a filter can fail the job (``parse_created``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import MISSING_TOKENS, strip

# A calendar date written YYYY-MM-DD, optionally followed by a time of day and
# a UTC offset; the time and offset are ignored, never applied.
_ISO_DATE = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$"
)
_US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
_COMPACT_DATE = r"^\d{8}$"

# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent. Thousands separators, suffixes, NaN and infinity fail.
_DECIMAL_NUMBER = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$"

# MM/dd/yyyy hh:mm:ss AM|PM, the export format of the request system.
_CREATED = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M$"


def coerce_date(raw: Column) -> Column:
    """Text to DATE: ISO (time and offset ignored), M/D/YYYY or YYYYMMDD.

    Impossible dates such as 2024-02-30 and any other text give NULL.
    """
    s = strip(raw)
    iso = F.regexp_extract(s, _ISO_DATE, 1)
    return F.coalesce(
        F.when(iso != "", F.try_to_date(iso, "yyyy-MM-dd")),
        F.when(s.rlike(_US_DATE), F.try_to_date(s, "M/d/yyyy")),
        F.when(s.rlike(_COMPACT_DATE), F.try_to_date(s, "yyyyMMdd")),
    )


def coerce_number(raw: Column) -> Column:
    """Text to DOUBLE when it is a finite decimal number, else NULL."""
    s = strip(raw)
    v = F.when(s.rlike(_DECIMAL_NUMBER), s.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def finite(c: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def coerce_ticker(raw: Column) -> Column:
    """Ticker text as written; absent, empty or a missing-value token is 'nan'."""
    return F.when(raw.isNull() | raw.isin(*MISSING_TOKENS), F.lit("nan")).otherwise(raw)


def parse_created(raw: Column) -> Column:
    """MM/dd/yyyy hh:mm:ss AM|PM to TIMESTAMP_NTZ (12 AM is midnight); NULL if bad.

    One anchored match checks the shape; the pattern is fixed-width, so the
    fields are then cut at fixed positions instead of re-running the match per
    field.
    """
    def part(pos: int, length: int) -> Column:
        return F.substring(raw, pos, length).try_cast("int")

    ok = raw.rlike(_CREATED)
    hour12 = part(12, 2)
    hour = (hour12 % 12) + F.when(F.substring(raw, 21, 2) == "PM", 12).otherwise(0)
    ts = F.try_make_timestamp_ntz(part(7, 4), part(1, 2), part(4, 2), hour, part(15, 2), part(18, 2))
    return F.when(ok & (hour12 >= 1) & (hour12 <= 12), ts)


def month_label(ts: Column) -> Column:
    """Calendar month of a date or timestamp as 'yyyy-MM'."""
    return F.date_format(ts, "yyyy-MM")


def fail_if(condition: Column, message: str) -> Column:
    """A filter predicate that is TRUE for every row and raises where ``condition``.

    Used inside ``where`` so the check runs for every row even when no later
    step reads the checked column.
    """
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(F.lit(True))
