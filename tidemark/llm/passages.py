"""Removal of passages that stand in an earlier document, byte for byte.

Every ``LENGTH``-byte string of a text is a window. The smallest hash among a window's ``PIECE``-byte
pieces is its key: equal windows have equal keys, wherever they stand. Neighbouring windows with
one key make a run, about one for every sixteen bytes, and runs rather than windows are compared:

1. Texts are stored in slices of a few megabytes. A slice reports each of its different runs once, with
   the smallest document that holds it, so a passage in very many documents costs a row per slice.
2. Runs meet by key. If all runs of a key are equal, the smallest document settles all their
   windows. Otherwise a passage begins or ends there, and the key is open.
3. Windows of open keys are compared one by one, again once for each slice.
4. Each slice takes the answers and cuts its own texts.

Blocks of runs travel as packed arrays; the number of blocks grows with the text, so that each
stays small.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.llm.tables import stored
from tidemark.sources.tables import read_table

LENGTH = 50
PIECE = 20
SLICE_BYTES = 4 << 20  # text of a slice
BLOCK_BYTES = 12 << 20  # text whose runs meet in one task

_U64 = np.uint64


def _slice_up(batches):
    import zstandard
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    pack = zstandard.ZstdCompressor(3)
    for batch in batches:
        for part in tx.slices(batch, "text", SLICE_BYTES):
            data, bounds = tx.utf8(part.column(1))
            ids = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([len(data)]), pa.array([ids.tobytes()]), pa.array([bounds.tobytes()]), pa.array([pack.compress(data.tobytes())])],
                ["slice", "size", "ids", "bounds", "data"],
            )
            number += 1


class _Texts:
    """One slice with its runs of windows and its different runs in a fixed order."""

    def __init__(self, ids: bytes, bounds: bytes, data: bytes, blocks: int):
        import zstandard

        self.ids, self.bounds = np.frombuffer(ids, np.int64), np.frombuffer(bounds, np.int64)
        self.data = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
        self.blocks = blocks
        n = len(self.data)
        self.total, self.inverse = tx.prefix_hashes(self.data)
        size = np.diff(self.bounds)
        first, last = self.bounds[:-1][size >= LENGTH], self.bounds[1:][size >= LENGTH] - LENGTH + 1
        turn = np.zeros(max(n - LENGTH + 1, 0) + 2, np.int8)  # one place more on either side
        turn[first + 1] += 1
        turn[last + 1] -= 1
        inside = np.cumsum(turn, dtype=np.int8) > 0
        if n < LENGTH:
            least = np.zeros(0, np.uint64)
        else:
            at = np.arange(n - PIECE + 1)
            least = self.span(at, PIECE)
            del at
            reach, wanted = 1, LENGTH - PIECE + 1
            while 2 * reach <= wanted:
                least = np.minimum(least[:-reach], least[reach:])
                reach *= 2
            if reach < wanted:
                least = np.minimum(least[: reach - wanted], least[wanted - reach :])
        change = np.ones(len(least) + 1, bool)
        change[1:-1] = least[1:] != least[:-1]
        self.start = np.flatnonzero(inside[1:-1] & (change[:-1] | ~inside[:-2]))
        end = np.flatnonzero(inside[1:-1] & (change[1:] | ~inside[2:])) + 1
        self.count = end - self.start
        key = least[self.start]
        self.doc = self.ids[np.searchsorted(self.bounds, self.start, "right") - 1]
        run = tx.mix(self.span(self.start, self.count + LENGTH - 1) + key * _U64(3))
        self.runs = _Different(key, run, self.doc, blocks)

    def span(self, start: np.ndarray, size) -> np.ndarray:
        return tx.mix((self.total[start + size] - self.total[start]) * self.inverse[start] + np.asarray(size).astype(np.uint64))

    def windows(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, "_Different"]:
        """Places and documents of the windows in the marked runs, and the different windows."""
        count = self.count[runs]
        at = np.repeat(self.start[runs] - np.cumsum(count) + count, count) + np.arange(count.sum())
        doc, key = np.repeat(self.doc[runs], count), self.span(at, LENGTH)
        return at, doc, _Different(key, key, doc, self.blocks)


class _Different:
    """Different values with the smallest document of each, sorted by block and value."""

    def __init__(self, key: np.ndarray, value: np.ndarray, doc: np.ndarray, blocks: int):
        block = (key % _U64(blocks)).astype(np.int64)
        order = np.lexsort((value, block))
        new = np.ones(len(order), bool)
        new[1:] = (value[order[1:]] != value[order[:-1]]) | (block[order[1:]] != block[order[:-1]])
        first = np.flatnonzero(new)
        self.which = np.empty(len(order), np.int64)  # of each row given
        self.which[order] = np.cumsum(new) - 1
        self.least = np.minimum.reduceat(doc[order], first) if len(first) else doc
        self.key, self.value = key[order[first]], value[order[first]]
        self.edges = np.searchsorted(block[order[first]], np.arange(blocks + 1))
        self.blocks = blocks

    def report(self, number: int) -> pa.RecordBatch:
        """For each block a row of packed keys, values and smallest documents."""
        some = np.flatnonzero(np.diff(self.edges))
        narrow = len(self.least) == 0 or self.least.min() >= 0 and self.least.max() < 1 << 32
        key = (self.key // _U64(self.blocks)).astype(np.uint32)
        value, least = (self.value >> _U64(32)).astype(np.uint32), self.least.astype(np.uint32 if narrow else np.int64)
        cut = lambda x: pa.array([x[self.edges[b] : self.edges[b + 1]].tobytes() for b in some], pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(some.astype(np.int32)), pa.array([number] * len(some), pa.int64()), cut(key), cut(value), cut(least)], ["block", "slice", "key", "value", "least"]
        )


_REPORT = "block int, slice long, key binary, value binary, least binary"
_ANSWER = "slice long, block int, windows boolean, place binary, least binary, open binary"


def _report_runs(blocks: int):
    def report(batches):
        for batch in batches:
            for number, ids, bounds, data in zip(*batch.columns):
                yield _Texts(ids.as_py(), bounds.as_py(), data.as_py(), blocks).runs.report(number.as_py())

    return report


def _settle(windows: bool):
    """Answer every slice of one block: where another slice has a smaller document, and which keys are open."""

    def settle(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        size = np.array([len(r["key"]) // 4 for r in rows])
        key, value = (np.concatenate([np.frombuffer(r[c], np.uint32) for r in rows]).astype(np.uint64) for c in ("key", "value"))
        own = np.concatenate([np.frombuffer(r["least"], np.int64 if len(r["least"]) == 8 * n else np.uint32).astype(np.int64) for r, n in zip(rows, size)])
        pair = key << _U64(32) | value
        order = np.argsort(pair)
        pair = pair[order]
        first = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
        group = np.cumsum(np.r_[0, pair[1:] != pair[:-1]])
        least = np.empty(len(own), np.int64)
        least[order] = np.minimum.reduceat(own[order], first)[group]
        several = np.zeros(len(first) + 1, bool)
        if not windows:
            keys = pair[first] >> _U64(32)
            several[1:-1] = keys[1:] == keys[:-1]
        opened = np.empty(len(own), bool)
        opened[order] = (several[:-1] | several[1:])[group]
        out, at = [], 0
        for r, n in zip(rows, size):
            mine, less = opened[at : at + n], least[at : at + n] < own[at : at + n]
            place, still = np.flatnonzero(less & ~mine), np.flatnonzero(mine)
            if len(place) or len(still):
                out.append((r["slice"], r["block"], windows, place.astype(np.uint32).tobytes(), least[at : at + n][place].tobytes(), still.astype(np.uint32).tobytes()))
            at += n
        kinds = [pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]
        names = [c.split()[0] for c in _ANSWER.split(", ")]
        return pa.table([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], names)

    return settle


def _take(answers: list[dict], windows: bool, found: _Different) -> np.ndarray:
    """Bring the slice's smallest documents up to date; returns which values are open."""
    opened = np.zeros(len(found.least), bool)
    found.least = found.least.copy()
    for a in answers:
        if a["windows"] == windows:
            edge = found.edges[a["block"]]
            found.least[edge + np.frombuffer(a["place"], np.uint32)] = np.frombuffer(a["least"], np.int64)
            opened[edge + np.frombuffer(a["open"], np.uint32)] = True
    return opened


def _report_windows(blocks: int):
    def report(slices: pa.Table, answers: pa.Table) -> pa.Table:
        reports = []
        for row in slices.to_pylist():
            texts = _Texts(row["ids"], row["bounds"], row["data"], blocks)
            opened = _take(answers.to_pylist(), False, texts.runs)[texts.runs.which]
            reports.append(texts.windows(np.flatnonzero(opened))[2].report(row["slice"]))
        return pa.Table.from_batches(reports, pa.schema([("block", pa.int32()), ("slice", pa.int64()), *((c, pa.binary()) for c in ("key", "value", "least"))]))

    return report


_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _cut(blocks: int):
    def cut(slices: pa.Table, answers: pa.Table) -> pa.Table:
        answers, out = answers.to_pylist(), []
        for row in slices.to_pylist():
            texts = _Texts(row["ids"], row["bounds"], row["data"], blocks)
            opened = _take(answers, False, texts.runs)[texts.runs.which]
            at, doc, different = texts.windows(np.flatnonzero(opened))
            _take(answers, True, different)
            earlier = ~opened & (texts.runs.least[texts.runs.which] < texts.doc)
            single = at[different.least[different.which] < doc]
            turn = np.zeros(len(texts.data) + LENGTH + 1, np.int32)
            np.add.at(turn, texts.start[earlier], 1)
            np.add.at(turn, texts.start[earlier] + texts.count[earlier] + LENGTH - 1, -1)
            np.add.at(turn, single, 1)
            np.add.at(turn, single + LENGTH, -1)
            removed = np.cumsum(turn)[: len(texts.data)] > 0
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            edge = texts.bounds[:-1][np.diff(texts.bounds) > 0]
            begins[edge] = removed[edge]
            n_removed, n_spans = tx.row_sums(removed, texts.bounds), tx.row_sums(begins, texts.bounds)
            raw = texts.data.tobytes()
            for doc_id, a, b, gone, spans in zip(texts.ids.tolist(), texts.bounds.tolist(), texts.bounds[1:].tolist(), n_removed.tolist(), n_spans.tolist()):
                kept = texts.data[a:b][~removed[a:b]].tobytes() if gone else raw[a:b]
                out.append((doc_id, b - a, gone, spans, hashlib.sha256(kept).hexdigest()))
        names = [c.split()[0] for c in _RESULT.split(", ")]
        return pa.table([pa.array([r[k] for r in out], pa.string() if k == 4 else pa.int64()) for k in range(5)], names)

    return cut


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut from every text the bytes covered by a 50-byte string that also starts in a document with
    a smaller id.

    ``docs`` has ``doc_id, text``; other columns are ignored and rows with a null id left out. Strings do not
    cross documents, may overlap, and are judged on the texts as given. Returns ``doc_id, n_bytes,
    n_removed, n_spans, kept_sha256``: the UTF-8 length, the bytes cut, the maximal runs they form, and the hash
    of the rest. Null texts count as empty; texts under 50 bytes are never cut; rows that repeat an
    id do not cut each other.
    """
    slices = stored(
        docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(_slice_up, "slice long, size long, ids binary, bounds binary, data binary"),
        "slices",
    )
    blocks = 1 + int(slices.agg(F.sum("size")).first()[0] or 0) // BLOCK_BYTES
    slices = slices.drop("size")
    reported = slices.mapInArrow(_report_runs(blocks), _REPORT)
    of_runs = stored(reported.groupBy("block").applyInArrow(_settle(False), _ANSWER), "run_answers")
    by_slice = lambda df: df.groupBy("slice")
    windows = by_slice(slices).cogroup(by_slice(of_runs.where(F.length("open") > 0))).applyInArrow(_report_windows(blocks), _REPORT)
    of_windows = stored(windows.groupBy("block").applyInArrow(_settle(True), _ANSWER), "window_answers")
    return by_slice(slices).cogroup(by_slice(of_runs.union(of_windows))).applyInArrow(_cut(blocks), _RESULT)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages cut from the whole documents table."""
    return cut_repeated_passages(read_table(spark, tables_dir, "documents"))
