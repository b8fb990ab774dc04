"""Fill-in-the-middle rows against a plain cut of each text."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from tidemark.llm.infill import fill_in_middle, restored


def plain_cut(doc, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    n = len(units)
    if doc is None:
        return n, "plain", None, None, text
    digest = hashlib.sha256(f"1:{doc}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    before, middle, after = ("".join(units[x:y]) for x, y in ((0, a), (a, b), (b, n)))
    if h[3] % 100 < 20:
        return n, "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return n, "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


def test_cuts_equal_a_plain_cut_and_are_undone(documents):
    rng = random.Random(3)
    pieces = ["tide", "Mark", " ", " ", "\n", "é", "日本", "😀", "7", "-", "x" * 200, "\x00", "<P", ">"]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randrange(60)))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "a"), (403, "has <S> inside"), (404, "ab " * 300_000), (405, "é" * 127 + "z" * 700), (None, "no id"), (7, "again"), (7, "again")]
    done = fill_in_middle(documents(rows))
    got = done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", restored(F.col("output"), F.col("form")).alias("text"))
    want = sorted((i or -1, *plain_cut(i, t), t or "") for i, t in rows)
    key = lambda r: (r[0], r[1])
    assert sorted(((r[0] or -1, *r[1:]) for r in got.collect()), key=key) == sorted(want, key=key)
    assert {w[2] for w in want} == {"plain", "psm", "spm"}


def test_no_rows_and_other_settings(documents):
    assert fill_in_middle(documents([])).count() == 0
    rows = [(i, "one two three") for i in range(50)]
    assert {r.form for r in fill_in_middle(documents(rows), rate=0).collect()} == {"plain"}
    assert {r.form for r in fill_in_middle(documents(rows), rate=100, suffix_first=100).collect()} == {"spm"}
