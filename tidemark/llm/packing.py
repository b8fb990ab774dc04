"""Token ids packed into matrices of fixed width for training.

Each text is tokenised with an existing byte-pair vocabulary and closed by an end token. Texts longer
than a row are cut into full rows and a rest, without loss. The pieces of a block of texts are
then packed best fit first in falling length: each goes to the fullest row that still has room,
found in a segment tree over the rows' free places.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

ROW = 4096  # tokens in a row of the matrix
BLOCK = 4 << 20  # tokens packed together
ROWS_AT_ONCE = 64  # rows of the matrix that a task holds

# How the vocabulary's makers cut text before merging bytes, without backtracking.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def best_fit(sizes: np.ndarray, room: int) -> list[list[int]]:
    """Pack pieces of at most ``room`` tokens into rows; returns each row's pieces."""
    leaves = 1 << room.bit_length()
    tree = [0] * (2 * leaves)  # open rows by free places, summed up towards the root
    free: list[list[int]] = [[] for _ in range(room + 1)]
    rows: list[list[int]] = []

    def change(place: int, by: int) -> None:
        node = place + leaves
        while node:
            tree[node] += by
            node >>= 1

    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        node = size + leaves
        if not tree[node]:
            # Up to the first subtree on the right that has an open row, then down to its left end.
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            node = node + 1 if node > 1 else 0
            while 0 < node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        if node:
            place = node - leaves
            row = free[place].pop()
            change(place, -1)
        else:
            place, row = room, len(rows)
            rows.append([])
        rows[row].append(piece)
        if place - size:
            free[place - size].append(row)
            change(place - size, 1)
    return rows


_PACKED = "row_id long, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, parts array<int>"


def _pack(ids: np.ndarray, cut: np.ndarray, docs: np.ndarray, first_id: int, room: int, end: int) -> Iterator[pa.RecordBatch]:
    """Rows of one block, a few at a time; ``cut`` bounds each text's ids in ``ids``."""
    lengths = np.diff(cut)
    pieces = -(-lengths // room)
    doc = np.repeat(np.arange(len(lengths)), pieces)
    part = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = cut[doc] + part * room
    size = np.minimum(start + room, cut[doc + 1]) - start
    kind = np.dtype("<u2") if end < 1 << 16 and room <= 1 << 16 else np.dtype("<u4")
    steps = np.arange(room, dtype=kind)
    owner, part = docs[doc], part.astype(np.int32)
    packed = best_fit(size, room)
    for first in range(0, len(packed), ROWS_AT_ONCE):
        rows = packed[first : first + ROWS_AT_ONCE]
        matrix, places = np.full((len(rows), room), end, kind), np.zeros((len(rows), room), kind)
        bounds = []
        for own, line, place in zip(rows, matrix, places):
            at = 0
            bounds.append([0])
            for piece in own:
                n = int(size[piece])
                line[at : at + n] = ids[start[piece] : start[piece] + n]
                place[at : at + n] = steps[:n]
                at += n
                bounds[-1].append(at)
        lists = lambda values, kind: pa.array([values[own] for own in map(np.array, rows)], pa.list_(kind))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(first_id + first, first_id + first + len(rows))), pa.array([b[-1] for b in bounds], pa.int32()),
                pa.array([x.tobytes() for x in matrix], pa.binary()), pa.array([x.tobytes() for x in places], pa.binary()),
                pa.array(bounds, pa.list_(pa.int32())), lists(owner, pa.int64()), lists(part, pa.int32()),
            ],
            ["row_id", "n_tokens", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "parts"],
        )


def _packer(ranks, room: int, block: int):
    def pack(batches):
        import tiktoken
        from pyspark import TaskContext

        encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={}).encode_ordinary
        end, row = len(ranks.value), TaskContext.get().partitionId() << 40
        ids, lengths, docs = array("i"), [], []

        def close():
            return _pack(np.frombuffer(ids, np.int32), np.r_[0, np.cumsum(lengths)], np.array(docs, object), row, room, end)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = encode(text.as_py() or "")
                own.append(end)
                ids.extend(own)
                lengths.append(len(own))
                docs.append(doc)
                if len(ids) >= block:
                    for packed in close():
                        yield packed
                        row += packed.num_rows
                    ids, lengths, docs = array("i"), [], []
        if docs:
            yield from close()

    return pack


def pack_tokens(docs: DataFrame, vocabulary_file: str, room: int = ROW, block: int = BLOCK) -> DataFrame:
    """Rows of ``room`` token ids holding every document whole.

    ``docs`` has ``doc_id, text``; other columns are ignored. Each row has

    - ``input_ids``: ``room`` little-endian unsigned ids (2 bytes each; 4 if ids or rows need it), filled
      up with the end token; the end token's id is the vocabulary's size.
    - ``position_ids``: alike, counting from 0 again at each piece.
    - ``cu_seqlens``: bounds of the pieces, 0 first; ``n_tokens`` is the last.
    - ``doc_ids`` and ``parts``: which document each piece is from (null if it has no id), and its number in it.

    A document's parts in order are its ids and one end token; null and empty texts are that token
    alone. Rows come from texts that lie near each other in the input; nothing is shuffled.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary_file))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_packer(ranks, room, block), _PACKED)


def default_vocabulary(tokenizers: str | None = None) -> str:
    """The byte-pair ranks in ``tokenizers``, by default the folder in ``TOKENIZER_DIR``."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed token ids of the whole documents table."""
    return pack_tokens(read_table(spark, tables_dir, "documents"), default_vocabulary())
