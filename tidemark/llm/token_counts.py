"""Token counts of whole documents, long ones encoded in overlapping chunks.

The chunks of a long text overlap. Both encodings of an overlap are compared, and the text is spliced
where a token ends in both and no context could join the characters on either side. Without such a
place the overlap is widened, at last up to the whole text, so that counts always equal those of the
text encoded at once.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.sources.tables import read_table

CHUNK = 1 << 16  # characters encoded at once
OVERLAP = 256


def separable(left: str, right: str) -> bool:
    """Whether byte-level pre-tokenisation always cuts between two neighbouring characters.

    It does before white space that follows another character, and where letters, digits and other
    characters meet, except before a letter, which an apostrophe may take with it.
    """
    if right in " \t\r\n":
        return not left.isspace()
    if not (left.isascii() and right.isascii()) or left.isspace() or right.isspace():
        return False
    if left.isalpha():
        return not right.isalpha()
    return left.isdigit() != right.isdigit() and (left.isdigit() or not right.isalpha())


class _Chunk:
    """One encoded stretch of a text, with its tokens' places in the whole text."""

    def __init__(self, encode: Callable, text: str, begin: int, end: int):
        self.end = min(end, len(text))
        spans = encode(text[begin : self.end]).offsets
        self.starts = [begin + s for s, _ in spans]
        self.ends = [begin + e for _, e in spans]

    def cut(self, at: int) -> int | None:
        """How many tokens lie before ``at``; None if one spans it."""
        n = bisect_left(self.starts, at)
        return n if n < len(self.starts) and self.starts[n] == at and (not n or self.ends[n - 1] <= at) else None


def count_long(encode: Callable, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``; ``encode`` returns an encoding with character offsets.

    No special token may be longer than ``overlap``, so that one of two chunks always holds it whole.
    """
    total = done = skipped = 0  # tokens counted, the place up to which, and those before it in the chunk at hand
    now = _Chunk(encode, text, 0, chunk)
    while now.end < len(text):
        width = overlap
        found = None
        while found is None:
            begin = max(now.end - width, done)
            places = [p for p in range(now.end - 1, begin, -1) if separable(text[p - 1], text[p]) and now.cut(p) is not None]
            if places:
                after = _Chunk(encode, text, begin, begin + max(chunk, 2 * width))
                found = next((p for p in places if after.cut(p) is not None), None)
            if found is None and begin == done:
                break
            width *= 2
        if found is None:
            # No safe place since the last one: encode that stretch again, twice as far.
            now, skipped = _Chunk(encode, text, done, done + 2 * (now.end - done)), 0
        else:
            total += now.cut(found) - skipped
            now, skipped, done = after, after.cut(found), found
    return total + len(now.starts) - skipped


def _counter(vocabulary, chunk: int, overlap: int):
    def count(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task on each core
        from tokenizers import Tokenizer

        coder = Tokenizer.from_str(vocabulary.value)
        coder.no_truncation()
        coder.no_padding()
        encode = lambda text: coder.encode(text, add_special_tokens=False)
        shared = max([overlap, *(len(t.content) for t in coder.get_added_tokens_decoder().values())])
        for batch in batches:
            for part in tx.slices(batch, "text"):
                texts = part.column(1).fill_null("")
                short = pc.less_equal(pc.utf8_length(texts), chunk).to_pylist()
                texts = texts.to_pylist()
                counts = iter(coder.encode_batch_fast([t for t, s in zip(texts, short) if s], add_special_tokens=False))
                tokens = [len(next(counts)) if s else count_long(encode, t, max(chunk, 2 * shared), shared) for t, s in zip(texts, short)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
                )

    return count


def count_tokens(docs: DataFrame, vocabulary_file: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of each whole text, one row per input row.

    ``vocabulary_file`` is a byte-level byte-pair tokenizer as JSON, read here and sent to the workers.
    No begin or end tokens are added; special strings inside a text become their special token. Null and
    empty texts have no tokens. Other columns are ignored. Texts above ``chunk`` characters are encoded
    piece by piece and never held as one encoding, unless they have no place to cut.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select(F.col("doc_id").cast("long"), "text", size).mapInArrow(
        _counter(vocabulary, chunk, overlap), "doc_id long, n_bytes long, n_tokens long"
    )


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Token counts of the whole documents table, and which texts exceed ``limit`` tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read_table(spark, tables_dir, "documents"), vocabulary)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
