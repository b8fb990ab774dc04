"""Benchmark passages against a comparison of every window with every item."""

from __future__ import annotations

import random
import re
from collections import Counter

from tidemark.llm.decontaminate import find_leaks


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({k: k + 32 for k in range(65, 91)}))


def shingles(own):
    return Counter(tuple(own[k : k + 5]) for k in range(len(own) - 4)) or Counter([tuple(own)] if own else [])


def brute_force(docs, items):
    """The best similarity of each pair, and all windows that have it."""
    out = {}
    for doc, text in docs:
        own = words(text)
        for item, asked in items:
            wanted = words(asked)
            if doc is None or item is None or not own or not wanted:
                continue
            for start in range(max(len(own) - len(wanted), 0) + 1):
                a, b = shingles(own[start : start + len(wanted)]), shingles(wanted)
                shared, union = sum((a & b).values()), sum((a | b).values())
                if 100 * shared >= 75 * union:
                    out.setdefault((doc, item), {}).setdefault(shared / union, set()).add(start)
    return {pair: (max(found), found[max(found)]) for pair, found in out.items()}


def test_equals_a_search_over_all_windows(spark, documents):
    rng = random.Random(12)
    vocabulary = [f"w{k}" for k in range(500)]
    item = lambda n: rng.choices(vocabulary, k=n)
    items = [item(60), item(30), item(12), item(5), item(3), ["so", "on"] * 15, item(8) * 3]
    docs = [items[0][30:] + items[0][:30], items[1][:26], items[5][:29], ["so", "on"] * 40, items[6][5:] + item(9)]
    for _ in range(80):
        own = []
        for part in rng.choices(items, k=rng.randrange(1, 4)):
            part = list(part)
            for _ in range(rng.choice([0, 0, 1, 2])):
                at = rng.randrange(len(part))
                part[at : at + rng.randrange(2)] = item(rng.randrange(2))
            own += item(rng.randrange(15)) + part
        docs.append(own)
    docs = [(k, " ".join(own)) for k, own in enumerate(docs)] + [(900, None), (901, ""), (None, " ".join(items[0])), (902, " ".join(items[1]).upper())]
    asked = [(k, " ".join(own)) for k, own in enumerate(items)] + [(90, None), (91, " "), (None, "so on"), (92, " ".join(items[0]))]
    table = spark.createDataFrame([*asked, asked[0]], "item_id long, text string").selectExpr("*", "text as doc_id")
    got = find_leaks(documents([*docs, docs[5]]), table).collect()
    want = brute_force(docs, asked)
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in got} == {pair: round(best, 9) for pair, (best, _) in want.items()}
    assert all(r.first_word in want[r.doc_id, r.item_id][1] for r in got)
    assert len(got) == len(want) > 80 and (0, 0) in want


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert find_leaks(documents([]), items).count() == find_leaks(documents([(1, "one two")]), items.limit(0)).count() == 0
