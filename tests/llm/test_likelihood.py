"""Every column of the text likelihood against plain counts and sums over all segmentations."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.test_operators import made_up_pieces
from tidemark.llm import likelihood

COLUMNS = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "mixed_score"]


def packed(words):
    return np.frombuffer(b"".join(words), np.uint8), np.r_[0, np.cumsum([len(w) for w in words])]


def segmentations(table, word):
    """Probability of a word over all its segmentations, by places instead of by recursion."""
    ways = [1.0]
    for end in range(1, len(word) + 1):
        ways.append(sum(ways[end - k] * table.get(word[end - k : end], 0) * (0.5 if end > k else 1) for k in (1, 2) if k <= end))
    return ways[-1] * 0.5


def test_every_column(spark, documents, monkeypatch):
    table, pieces = made_up_pieces()
    monkeypatch.setattr(likelihood, "read_pieces", lambda path: pieces)
    monkeypatch.setattr(likelihood, "fit_pieces", lambda words, own: own)
    rng = random.Random(3)
    texts = {i: " ".join("".join(rng.choices("abcABz", k=rng.choice([1, 2, 5]))) for _ in range(rng.randrange(30))) for i in range(60)}
    texts |= {60: None, 61: "", 62: " \n\t ", 63: "ab" * 40, 64: "only\x0bhere"}
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    words = {i: (t or "").lower().replace("\x0b", " ").split() for i, t in texts.items()}
    counts, ends = Counter(w for i, own in words.items() if not held(i) for w in own), sum(not held(i) for i in texts)
    n, kinds = sum(counts.values()) + ends, len(counts) + 1
    end = (ends + likelihood.END) / (n + 1)
    want = {}
    for i, own in words.items():
        parts = [(counts[w], segmentations(table, w.encode()) * (1 - end)) for w in own] + [(ends, end)]
        base, score, mixed = (sum(map(math.log10, x)) for x in zip(*(
            ((c + 1) / (n + kinds + 1), p, (c + (kinds + 1) * p) / (n + kinds + 1)) for c, p in parts
        )))
        want[i] = (held(i), len(parts), sum(c > 0 for c, _ in parts), n, *(pytest.approx(x, abs=1e-6) for x in (base, score, mixed)))
    got = likelihood.score_likelihood(documents(list(texts.items())).repartition(3), "made up")
    assert got.columns == COLUMNS
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want


def test_repeated_rows_missing_ids_and_empty_tables(spark, documents, monkeypatch):
    monkeypatch.setattr(likelihood, "read_pieces", lambda path: made_up_pieces()[1])
    got = likelihood.score_likelihood(documents([(1, "ab c"), (1, "ab c"), (None, "ab"), (None, None)]), "made up").collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 1), (0, 2), (1, 3), (1, 3)]
    assert all(r.score < 0 for r in got)
    assert likelihood.score_likelihood(documents([]), "made up").count() == 0


@pytest.mark.parametrize("stretch", [7, 1 << 15])
def test_long_words_are_followed_like_short_ones(monkeypatch, stretch):
    _, pieces = made_up_pieces()
    rng = random.Random(stretch)
    words = [bytes(rng.choices(b"abcz", k=k)) for k in (1, 2, 3, 50, 400)] + [b"ab!c"]  # the last has no segmentation
    times = np.arange(1, 7)
    together, counted = likelihood.lattice(*packed(words), pieces), likelihood.lattice(*packed(words[:5]), pieces, times[:5])
    monkeypatch.setattr(likelihood, "LONG_WORD", 0)
    monkeypatch.setattr(likelihood, "STRETCH", stretch)
    assert likelihood.lattice(*packed(words), pieces) == pytest.approx(together)
    for a, b in zip(likelihood.lattice(*packed(words[:5]), pieces, times[:5]), counted):
        assert a == pytest.approx(b)
    repeated = likelihood.lattice(*packed([w for w, n in zip(words[:5], times) for _ in range(n)]), pieces, np.ones(15))
    assert repeated[0] == pytest.approx(counted[0]) and counted[0].sum() == pytest.approx(times[:5].sum())
