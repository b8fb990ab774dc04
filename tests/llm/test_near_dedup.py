"""Near duplicates against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from tidemark.operators.components import components
from tidemark.llm import near_dedup
from tidemark.llm.near_dedup import near_duplicates, without_near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({k: k + 32 for k in range(65, 91)}))
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force(rows):
    sets, parent = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {(i, len(sets[i]), root(i), root(i) == i) for i in sets}


def made_up_texts():
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)]
    rows, doc = [], 0
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([3, 30, 120, 900]))
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((doc * 7 % 1009, " ".join(copy)))
            doc += 1
    return rows + [(2000, None), (2001, ""), (2002, " \n "), (2003, "One two"), (2004, "one TWO"), (2005, "one two three")]


def test_groups_equal_those_of_all_pairs(documents):
    rows = made_up_texts()
    got = near_duplicates(documents(rows))
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert {tuple(r) for r in got.collect()} == brute_force(rows)


def test_a_crowd_of_near_copies_is_one_group(documents):
    rng = random.Random(4)
    base = [f"w{k}" for k in range(200)]
    rows = []
    for i in range(600):
        copy = list(base)
        copy[rng.randrange(200)] = f"x{i}"
        rows.append((i, " ".join(copy)))
    assert {r.component_id for r in near_duplicates(documents(rows)).collect()} == {0}


def edited_copies(words, copies, changes):
    """A made-up text and copies of it, each with other words changed."""
    rng = random.Random(6)
    rows = [(copies, " ".join(f"w{k}" for k in range(words)))]
    for i in range(copies):
        copy = rows[0][1].split()
        for k in rng.sample(range(words), changes):
            copy[k] = f"x{i}y{k}"
        rows.append((i, " ".join(copy)))
    return rows


def test_copies_linked_only_through_their_original_are_one_group(documents):
    rows = edited_copies(200, 300, 4)
    assert {tuple(r) for r in near_duplicates(documents(rows)).collect()} == brute_force(rows)


def test_a_large_crowd_meets_its_original(documents):
    rows = edited_copies(500, 2000, 10)
    original = shingles(rows[0][1])
    assert all(100 * len(original & s) >= 75 * len(original | s) for s in (shingles(t) for _, t in rows))
    assert {r.component_id for r in near_duplicates(documents(rows)).collect()} == {0}


def test_members_of_crowds_are_looked_up_once(documents, monkeypatch):
    written, store = [], near_dedup.stored
    monkeypatch.setattr(near_dedup, "stored", lambda df, job: written.append(job) or store(df, job))
    rows = edited_copies(200, 300, 4)
    # A made-up outsider: it shares many shingles with all others, but too few to be linked.
    rows.append((301, " ".join([f"w{k}" for k in range(140)] + [f"z{k}" for k in range(50)])))
    assert {tuple(r) for r in near_duplicates(documents(rows)).collect()} == brute_force(rows)
    assert written.count("crowd_members") == 1


def test_one_row_of_each_group_stays_with_its_columns(documents):
    docs = documents([(1, "a b c d e f"), (2, "A b c d e f"), (3, None), (None, "a b")])
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 3, None}


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0


def test_both_ways_of_following_links_agree(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(400, 460)] + [(None, 3), (9, 9)]
    table = spark.createDataFrame(links, "a long, b long")
    one, many = ({tuple(r) for r in components(table, limit).collect()} for limit in (1000, 0))
    assert one == many
    assert {c for i, c in one if i >= 400} == {400}
