"""Statistics of whole texts that tell prose from junk, computed in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as tx

WINDOW = 8  # words in a run that counts as repeated if it stands twice in a text

#: Exact counts, then shares and means; all are functions of the text alone.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = [
    "mean_word_chars", "symbol_share", "dup_line_share", "repeat_share", "upper_share", "digit_share",
    "exclamation_share", "stop_share", "comma_share", "wide_share", "distinct_share", "same_word_share",
    "words_per_line", "log_words",
]


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOL, _UPPER, _DIGIT = _table(b"#*$%&|<>"), _table(bytes(range(65, 91))), _table(b"0123456789")
_EXCLAMATION, _STOP, _COMMA, _WIDE = _table(b"!"), _table(b".?"), _table(b",;:"), _table(bytes(range(0xC0, 256)))
_FOLLOWING = _table(bytes(range(0x80, 0xC0)))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """All statistics of each row of a text column."""
    n = len(bounds) - 1
    w = tx.words(data, bounds)
    words = np.diff(w.first)
    sums = lambda table: tx.row_sums(table[data], bounds)

    newline = np.flatnonzero(data == 10)
    edges = np.unique(np.concatenate([bounds, newline + 1, newline]))
    start, end = edges[:-1], edges[1:]
    line_words = np.searchsorted(w.start, end) - np.searchsorted(w.start, start)
    start, end = start[line_words > 0], end[line_words > 0]
    row = np.searchsorted(bounds, start, "right") - 1
    lines = np.bincount(row, minlength=n)
    _, different = tx.row_sets(row, tx.span_hashes(data, start, end, fold=False), n)

    exact = tx.word_hashes(data, w, fold=False)
    runs, values = tx.shingles(exact, w.first, WINDOW)
    whole = max(len(exact) - WINDOW + 1, 0)
    inside = np.flatnonzero(w.doc[:whole] == w.doc[WINDOW - 1 :])
    keys = (runs.astype(np.uint64) << np.uint64(48)) | (values >> np.uint64(16))
    twice = inside[_repeated(keys[: len(inside)])]
    cover = np.zeros(len(exact) + 1, np.int32)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + WINDOW, -1)
    covered = np.cumsum(cover[:-1]) > 0

    _, vocabulary = tx.row_sets(w.doc, exact, n)
    again = np.zeros(len(exact), bool)
    again[1:] = (exact[1:] == exact[:-1]) & (w.doc[1:] == w.doc[:-1])

    following, spaces = sums(_FOLLOWING), sums(tx.SPACE)
    size = np.diff(bounds)
    chars = size - following - spaces
    out = {
        "n_words": words,
        "word_chars": chars,
        "n_symbols": sums(_SYMBOL),
        "n_dup_lines": lines - np.diff(different),
        "n_repeat_words": tx.row_sums(covered, w.first),
    }
    per_word, per_char, per_line = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    shares = [
        chars / per_word, out["n_symbols"] / per_char, out["n_dup_lines"] / per_line, out["n_repeat_words"] / per_word,
        sums(_UPPER) / per_char, sums(_DIGIT) / per_char, sums(_EXCLAMATION) / per_char, sums(_STOP) / per_word,
        sums(_COMMA) / per_word, sums(_WIDE) / per_char, np.diff(vocabulary) / per_word, tx.row_sums(again, w.first) / per_word,
        words / per_line, np.log1p(words),
    ]
    return out | dict(zip(SHARES, shares))


def _measured(batches):
    for batch in batches:
        for part in tx.slices(batch, "text"):
            found = measure(*tx.utf8(part.column(1)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(found[c].astype(np.int64)) for c in COUNTS), *(pa.array(found[c].astype(np.float32)) for c in SHARES)],
                ["doc_id", *COUNTS, *SHARES],
            )


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, the exact counts and the shares of every document's whole text.

    - ``n_words``: runs without white space; ``word_chars``: code points in them.
    - ``n_symbols``: characters out of ``#*$%&|<>``.
    - ``n_dup_lines``: lines with a word that equal an earlier line of the text.
    - ``n_repeat_words``: words inside runs of eight words that stand in the text twice or more.

    Null and blank texts give zeros. Other columns of ``docs`` are ignored.
    """
    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), *(f"{c} float" for c in SHARES)])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_measured, schema)
