"""Documents rearranged for fill-in-the-middle training, cut at whole units.

A unit is a run of the letters A to Z and a to z, or any other single character. The texts of a slice
are split into blocks of equal byte length, and a Fenwick tree over the blocks holds how many units and
characters start in each. A cut is found by descending the tree to its block and looking only there.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.sources.tables import read_table

BLOCK = 128  # bytes of text in a leaf of the tree
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


class UnitTree:
    """Counts of unit and character starts over fixed blocks of a text column's bytes."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        n = -(-len(data) // BLOCK)
        starts = np.zeros((2, n * BLOCK), bool)
        unit, character = starts[0, : len(data)], starts[1, : len(data)]
        np.not_equal(data & 0xC0, 0x80, out=character)
        unit[:] = character
        letter = _LETTER[data]
        unit[1:] &= ~(letter[1:] & letter[:-1])
        unit[bounds[:-1][np.diff(bounds) > 0]] = True  # no unit spans two texts
        self.size, self.blocks = len(data), starts.reshape(2, n, BLOCK)
        self.tree = np.zeros((2, n + 1), np.int64)
        self.tree[:, 1:] = self.blocks.sum(2)
        step = 1
        while step <= n:
            upper = np.arange(2 * step, n + 1, 2 * step)
            self.tree[:, upper] += self.tree[:, upper - step]
            step *= 2

    def before(self, at: np.ndarray) -> np.ndarray:
        """Units and characters that start before each byte position."""
        block = at // BLOCK
        total = np.zeros((2, len(at)), np.int64)
        node = block.copy()
        while node.any():
            total += self.tree[:, node]
            node &= node - 1
        return total + self._inside(block, at % BLOCK)

    def _inside(self, block: np.ndarray, upto: np.ndarray) -> np.ndarray:
        last = np.minimum(block, max(self.blocks.shape[1] - 1, 0))
        if not self.blocks.shape[1]:
            return np.zeros((2, len(block)), np.int64)
        return (self.blocks[:, last] & (np.arange(BLOCK) < upto[:, None])).sum(2)

    def find(self, unit: np.ndarray) -> np.ndarray:
        """The byte at which each unit (numbered from 0 over all texts) starts; the end for the number of units."""
        n = self.tree.shape[1] - 1
        block, rest = np.zeros(len(unit), np.int64), unit.astype(np.int64)
        step = 1 << n.bit_length()
        while step:
            node = np.minimum(block + step, n)
            fits = (block + step <= n) & (self.tree[0, node] <= rest)
            rest -= np.where(fits, self.tree[0, node], 0)
            block += np.where(fits, step, 0)
            step >>= 1
        if not n:
            return block
        seen = np.cumsum(self.blocks[0, np.minimum(block, n - 1)], axis=1, dtype=np.int16)
        return np.minimum(block * BLOCK + np.where(block < n, (seen <= rest[:, None]).sum(1), 0), self.size)


def _draws(seed: int, ids: list) -> np.ndarray:
    """Four 32-bit numbers for each id, from its hash with the seed."""
    digests = b"".join(hashlib.sha256(f"{seed}:{i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(digests, ">u4").astype(np.int64).reshape(-1, 4)


def _rearranged(seed: int, rate: int, suffix_first: int):
    def rearrange(batches):
        for batch in batches:
            for part in tx.slices(batch, "text"):
                yield _slice(part)

    def _slice(part: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = tx.utf8(part.column(1))
        ids = part.column(0).to_pylist()
        draws = _draws(seed, ids)
        tree = UnitTree(data, bounds)
        units, _ = tree.before(bounds)
        n = np.diff(units)
        cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
        places = np.stack([bounds[:-1], tree.find(units[:-1] + cuts[:, 0]), tree.find(units[:-1] + cuts[:, 1])])
        chars = np.diff([tree.before(p)[1] for p in places], axis=0)
        raw = data.tobytes()
        forms, out = [], []
        for i, (start, first, second, end) in enumerate(zip(*places.tolist(), bounds[1:].tolist())):
            text = raw[start:end]
            if not text or ids[i] is None or draws[i, 2] % 100 >= rate or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                forms.append("plain")
                out.append(text)
                continue
            before, middle, after = raw[start:first], raw[first:second], raw[second:end]
            if draws[i, 3] % 100 < suffix_first:
                forms.append("spm")
                out.append(b"".join((SUFFIX, after, PREFIX, before, MIDDLE, middle)))
            else:
                forms.append("psm")
                out.append(b"".join((PREFIX, before, SUFFIX, after, MIDDLE, middle)))
        plain = np.array([f == "plain" for f in forms], bool)
        return pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(n), pa.array(forms, pa.string()), pa.array(chars[0], mask=plain), pa.array(chars[1], mask=plain), pa.array(out, pa.binary()).cast(pa.string())],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
        )

    return rearrange


def fill_in_middle(docs: DataFrame, seed: int = 1, rate: int = 90, suffix_first: int = 20) -> DataFrame:
    """Each document's text cut at two random units into prefix, middle and suffix, with the middle moved last.

    ``docs`` has ``doc_id, text``; other columns are ignored. Returns one row per input row, repeats included:

    - ``n``: units of the text. The two cuts lie before unit 0 to ``n``, drawn from the hash of the seed and the id.
    - ``form``: ``psm`` for ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, ``spm`` for ``<S>`` suffix ``<P>`` prefix
      ``<M>`` middle (``suffix_first`` percent), ``plain`` for an unchanged text (all but ``rate`` percent, and
      every text that is null, empty, without an id or already holds one of the three marks).
    - ``prefix_chars, middle_chars``: their characters, null if plain. ``output``: the rearranged text.

    A text of any length is cut as a whole; texts are taken a few megabytes at a time.
    """
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_rearranged(seed, rate, suffix_first), schema)


def restored(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    part = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )


def infill_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole documents table rearranged, with digests of each output and of the text restored from it."""
    done = fill_in_middle(read_table(spark, tables_dir, "documents"))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
