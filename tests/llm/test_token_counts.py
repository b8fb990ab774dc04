"""Token counts against texts encoded at once."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from tidemark.llm.token_counts import count_long, count_tokens

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")


@pytest.fixture(scope="module")
def encode():
    coder = Tokenizer.from_file(VOCABULARY)
    return lambda text: coder.encode(text, add_special_tokens=False)


def odd_text(rng, n):
    pieces = ["tide's", "don't", " ", "  ", "\n\n ", "\t", "word", " Word", "123", "45a", "--", "'", "é", "日本語", "😀", "<|endoftext|>", "<|", "|>", "end", "　", "\x1c", "\x85", "x1'll"]
    return "".join(rng.choices(pieces, k=n))


def test_spliced_chunks_count_as_the_whole(encode):
    rng = random.Random(8)
    for chunk, overlap in ((20, 13), (30, 14), (64, 16), (200, 30)):
        for _ in range(60):
            text = odd_text(rng, rng.randrange(1, 150))
            assert count_long(encode, text, chunk, overlap) == len(encode(text)), (chunk, text)


@pytest.mark.parametrize("text", ["z" * 5000, "日本" * 900, " " * 3000, "<|endoftext|>" * 200, "a" * 999 + " b"])
def test_texts_without_a_place_to_cut_widen_the_overlap(encode, text):
    assert count_long(encode, text, 100, 13) == len(encode(text))


def test_documents(documents, encode):
    rng = random.Random(9)
    rows = [(1, None), (2, ""), (3, "é " * 40_000), (4, "same"), (4, "same"), (None, "no id"), (5, odd_text(rng, 40_000))]
    got = sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in count_tokens(documents(rows), VOCABULARY, chunk=10_000).collect())
    assert got == sorted((i or -1, len((t or "").encode()), len(encode(t or ""))) for i, t in rows)
    assert count_tokens(documents([]), VOCABULARY).count() == 0
