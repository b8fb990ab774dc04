"""String helpers shared by the loaders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that pandas' CSV reader treats as missing by default, besides
# the empty string. Matching is exact and case-sensitive; padded values such
# as " N/A" are data, not tokens.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


# ASCII white space, the characters a regex \s matches: space, tab, newline,
# vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.btrim(c, F.lit(WHITESPACE))


def null_if_token(c: Column) -> Column:
    """NULL when the value is exactly one of MISSING_TOKENS, else the value."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def title_case(c: Column) -> Column:
    """Upper-case the first letter of each run of letters, lower-case the rest.

    ``adj close`` -> ``Adj Close``, `` CLOSE `` -> `` Close ``, ``x1y`` -> ``X1Y``.
    Spark's ``initcap`` only breaks words at spaces, so the rule is spelled out
    with a higher-order function over the characters.
    """
    chars = F.split(F.lower(c), "")
    cased = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.get(chars, i - 1).rlike(r"^\p{L}$"), F.upper(ch)
        ).otherwise(ch),
    )
    return F.array_join(cased, "")


def header_names(header: Column, normalise: bool = True) -> Column:
    """Split a CSV header at commas; optionally strip and title-case each name."""
    names = F.split(header, ",", -1)
    if normalise:
        names = F.transform(names, lambda n: title_case(strip(n)))
    return F.when(header.isNotNull(), names)
