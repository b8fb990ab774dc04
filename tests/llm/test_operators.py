"""Corpus operators on small rows built here, with null, blank, repeated and odd texts."""

from __future__ import annotations

import base64
import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import boosting, extraction, likelihood, packing
from tidemark.llm.decontaminate import find_leaks, without_leaks
from tidemark.llm.language import identify_language
from tidemark.llm.mixture import calibrated_sample, sampled_documents
from tidemark.llm.passages import cut_repeated_passages
from tidemark.llm.quality import apply_quality_rules, classify_quality, good_documents
from tidemark.llm.tables import small_batches

ODD = [(901, None), (902, ""), (903, " \n\t "), (904, "7 8"), (905, "x" * 3000), (906, "é ü ñ")]


def prose(rng, n, vocabulary="tide mark river stone light field water morning north wind over under".split()):
    return " ".join(rng.choice(vocabulary) for _ in range(n))


def test_passages_equal_a_brute_force_cut(documents):
    rng = random.Random(1)
    shared = [prose(rng, 30), prose(rng, 12), "ab" * 80]
    rows = []
    for i in range(60):
        parts = [f"{i} " + "".join(rng.choices("abcdefgh ", k=rng.randrange(120))) for _ in range(3)]
        parts.insert(rng.randrange(4), rng.choice(shared)[rng.randrange(20) :])
        rows.append((i * 37 % 101, "".join(parts)))
    rows += [(200, rows[0][1]), *ODD, (907, "x" * 49), (908, "x" * 60)]
    seen, want = set(), set()
    for doc, text in sorted(rows):
        raw = (text or "").encode()
        strings = [raw[k : k + 50] for k in range(len(raw) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        kept = bytes(b for k, b in enumerate(raw) if k not in gone)
        want.add((doc, len(raw), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest()))
    assert {tuple(r) for r in cut_repeated_passages(documents(rows)).collect()} == want
    assert cut_repeated_passages(documents([])).count() == 0


def test_leaks_are_found_whole_and_slightly_changed(spark, documents):
    rng = random.Random(2)
    words = [f"b{k}" for k in range(60)]
    changed = list(words[:40])
    changed[0] = "other"
    items = spark.createDataFrame([(1, " ".join(words[:40])), (2, "one two three"), (3, None), (4, "")], "item_id long, text string")
    rows = [
        (1, prose(rng, 50) + " " + " ".join(words[:40]).upper() + " " + prose(rng, 9)), (2, " ".join(changed)), (3, " ".join(words[20:60])),
        (4, "say One TWO three now and then"), (5, "one two three"), (6, prose(rng, 300)), *ODD,
    ]
    docs = documents(rows)
    found = {(r.doc_id, r.item_id): round(r.similarity, 3) for r in find_leaks(docs, items).collect()}
    assert found == {(1, 1): 1.0, (2, 1): round(35 / 37, 3), (4, 2): 1.0, (5, 2): 1.0}
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 6, *(i for i, _ in ODD)}


def test_packing_returns_every_text(spark, tmp_path):
    merges = [bytes([b]) for b in range(256)] + [b"ab", b"abc", b" a"]
    path = tmp_path / "made_up.tiktoken"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % k for k, t in enumerate(merges)))
    rng = random.Random(3)
    rows = [(i, "abc " * rng.randrange(60)) for i in range(80)] + ODD
    packed = packing.pack_tokens(spark.createDataFrame(rows, "doc_id long, text string"), str(path), room=64, block=1500).collect()
    parts = {}
    for row in packed:
        ids, places, cuts = np.frombuffer(row.input_ids, "<u2"), np.frombuffer(row.position_ids, "<u2"), row.cu_seqlens
        assert len(ids) == len(places) == 64 and cuts[-1] == row.n_tokens
        for doc, part, a, b in zip(row.doc_ids, row.parts, cuts, cuts[1:]):
            parts[doc, part] = ids[a:b].tolist()
            assert places[a:b].tolist() == list(range(b - a))
    for doc, text in rows:
        ids = sum((parts[key] for key in sorted(k for k in parts if k[0] == doc)), [])
        assert ids[-1] == len(merges) and b"".join(merges[i] for i in ids[:-1]) == (text or "").encode()
    assert len({r.row_id for r in packed}) == len(packed)


def test_packing_keeps_texts_without_an_id(spark, tmp_path):
    path = tmp_path / "made_up.tiktoken"
    path.write_bytes(b"".join(base64.b64encode(bytes([b])) + b" %d\n" % b for b in range(256)))
    docs = spark.createDataFrame([(None, "ab"), (7, "c")], "doc_id long, text string").coalesce(1)
    (row,) = packing.pack_tokens(docs, str(path), room=8).collect()
    ids = np.frombuffer(row.input_ids, "<u2").tolist()
    assert {doc: ids[a:b] for doc, a, b in zip(row.doc_ids, row.cu_seqlens, row.cu_seqlens[1:])} == {None: [97, 98, 256], 7: [99, 256]}


def test_packing_holds_a_few_rows_at_once():
    ids, cut = np.arange(1 << 20, dtype=np.int32) % 1000, np.arange(0, (1 << 20) + 1, 4096)
    tracemalloc.start()
    try:
        rows = sum(batch.num_rows for batch in packing._pack(ids, cut, np.arange(256), 0, 4096, 1000))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 256 and most < 4 << 20


def test_python_gets_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["n"])

    session = spark.newSession()
    small_batches(session)
    texts = session.range(0, 400, 1, 1).select(F.repeat(F.lit("tide "), 4000).alias("text"))
    got = [r.n for r in texts.mapInArrow(sizes, "n long").collect()]
    assert sum(got) >= 8_000_000 and max(got) < 3_000_000


def test_best_fit_takes_the_fullest_row_with_room():
    rows = packing.best_fit(np.array([6, 5, 4, 3, 2, 10]), 10)
    assert sorted(map(sorted, rows)) == [[0, 2], [1, 3, 4], [5]]


def test_sample_meets_the_targets(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 20), rng.choice(["en", "de", None]), "big" if i % 3 else "small") for i in range(3000)]
    docs = spark.createDataFrame(rows + [(5000, None, "en", "big")], "doc_id long, text string, lang string, source string")
    got = calibrated_sample(docs, budget=0.5).toPandas()
    weight = got.n_tokens * got.probability
    natural = got.groupby("source").n_tokens.sum() ** 0.7
    assert np.allclose(weight.groupby(got.source).sum() / weight.sum(), natural / natural.sum(), atol=0.01)
    assert set(got.lang) == {"en", "de", "unknown"} and got.probability.between(0, 1).all()
    assert {r.doc_id for r in sampled_documents(docs, budget=0.5).collect()} == set(got.doc_id[got.sampled])


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    words = {"en": "the of and thing other water with".split(), "de": "der und schloss nicht über wasser mit".split()}
    rows = [(i, prose(rng, 12, words[lang]), lang) for i, lang in enumerate(["en", "de"] * 60)]
    docs = spark.createDataFrame(rows + [(i, t, None) for i, t in ODD[:4]], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_language(docs).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i, _ in ODD[:4])
    assert {r.lang_pred for r in identify_language(docs.where("lang is null")).collect()} == {"und"}


def test_rare_scripts_are_told_apart(spark):
    # Made-up texts: two languages in one script, far fewer than those in another with many symbols.
    rng = random.Random(8)
    common = "".join(chr(k) for k in range(32, 127))
    words = {"en": ["".join(rng.choices(common, k=5)) for _ in range(400)], "ru": ["вода", "река", "поле"], "uk": ["ґїжї", "щіль", "єюцї"]}
    rows = [(k, lang, " ".join(rng.choices(words[lang], k=400 if lang == "en" else 20))) for k, lang in enumerate((["en"] * 8 + ["ru", "uk"]) * 20)]
    got = identify_language(spark.createDataFrame(rows, "doc_id long, lang string, text string")).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {k: lang for k, lang, _ in rows}


def test_monotonic_trees_never_rise_along_a_fault():
    rng = np.random.default_rng(6)
    x = rng.random((2000, 2))
    y = ((x[:, 0] < 0.5) ^ (rng.random(2000) < 0.2)).astype(float)
    trees = boosting.fit(x, y, np.array([-1, 0]))
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.3)], 1)
    assert (np.diff(trees.score(line)) <= 1e-12).all()
    assert ((trees.score(x) > 0.5) == (x[:, 0] < 0.5)).mean() > 0.9


def test_quality_of_held_out_documents(spark, documents):
    rng = random.Random(7)
    rows = [(i, prose(rng, 60) + ".") if i % 2 else (i, prose(rng, 60).replace(" ", "### ")) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows] + [(0, None), (9999, 1)], "doc_id long, quality int")
    docs = documents(rows + ODD)
    got = classify_quality(docs, labels).toPandas()
    unseen = got[got.held_out & (got.doc_id < 400)]
    assert len(got) == 406 and len(unseen) > 50 and (unseen.predicted == unseen.doc_id % 2).mean() > 0.95
    assert {i for i, _ in rows if i % 2} <= {r.doc_id for r in good_documents(docs, labels).collect()}
    rules = {r.doc_id: r for r in apply_quality_rules(docs, labels).collect()}
    assert rules[1].kept and not rules[0].kept and rules[901].base_failed and rules[906].word_chars == 3
    assert set(classify_quality(docs, labels.where("false")).toPandas().score) == {0.5}


def made_up_pieces():
    table = {bytes([b]): 0.001 for b in range(97, 123)} | {b"ab": 0.3, b"c": 0.2}
    data, at = np.frombuffer(b"".join(table), np.uint8), np.r_[0, np.cumsum([len(k) for k in table])]
    keys = likelihood.tx.span_hashes(data, at[:-1], at[1:], fold=False)
    order = np.argsort(keys)
    weights = np.log(np.array(list(table.values())))[order]
    return table, likelihood.Pieces(keys[order], weights, keys[order], weights, 2, 0.5)


@pytest.mark.parametrize("word", [b"a", b"ab", b"abc", b"abab", b"zabcab"])
def test_lattice_sums_all_segmentations(word):
    table, pieces = made_up_pieces()

    def total(rest, first=True):
        if not rest:
            return 0.5
        return sum((1 if first else 0.5) * table.get(rest[:k], 0) * total(rest[k:], False) for k in range(1, len(rest) + 1))

    found = likelihood.lattice(np.frombuffer(word, np.uint8), np.array([0, len(word)]), pieces)
    assert np.exp(found[0]) == pytest.approx(total(word))


def test_article_without_its_surroundings(spark):
    # Made-up pages: one labelled by its article element, one by nothing but its text.
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav><article><h1>Tide &amp; time</h1>"
        "<p>The water   rose <b>fast</b> that night.</p><p>It fell again, slowly, by the morning.</article><footer>&copy; Tidings</footer>"
    )
    pages = spark.createDataFrame([(1, "u", page)] * 2 + [(2, None, None), (3, "u", ""), (4, "u", "<br><p>")], "page_id long, url string, html string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in extraction.extract_text(pages).collect())
    text = "Tide & time The water rose fast that night. It fell again, slowly, by the morning."
    assert got == [(1, text, len(text))] * 2 + [(2, "", 0), (3, "", 0), (4, "", 0)]


@pytest.mark.parametrize(
    "markup",
    [
        '<svg class="icon" />', "<svg/>", "<svg><title>Icon</title><g><path d='M0'/></g></svg>", "<button>Share", "<button><div>Share</div></button>",
        "<select><option>One<option>Two</select>", "<noscript><p>Switch it on</p></noscript>", "<template><div><p>Row</p></div></template>",
        '<iframe src="a" />', "<script src=/a/>var a = '<p>';</script>", "<div><button class=share>Share</div>",
    ],
)
def test_unread_elements_end_where_they_should(markup):
    assert [b[0] for b in extraction.blocks(f"<article><p>Before</p>{markup}<p>After <b>it</b></p></article><p>End")] == ["Before", "After it", "End"]


def test_unread_elements_do_not_split_a_paragraph():
    assert [b[0] for b in extraction.blocks("<p>One <svg><g><path d=a /></g></svg>two <button>x</button>three")] == ["One two three"]


def test_elements_named_like_unread_ones_are_read():
    assert [b[0] for b in extraction.blocks("<button-bar>One</button-bar><title-card>Two</title-card><p>Three")] == ["One", "Two", "Three"]


def test_training_sees_whole_pages(spark, monkeypatch):
    # A made-up page whose article goes on for 300 paragraphs.
    page = "<article>" + "<p>The water rose.</p>" * 300 + "</article><footer>End</footer>"
    seen = []
    monkeypatch.setattr(extraction, "fit", lambda pages: seen.extend(len(labels) for _, labels in pages))
    extraction.train(spark.createDataFrame([(page,)], "html string"))
    assert max(seen) == 301


_NEWS = "<h1>Flood in the valley</h1>" + "<p>The river rose over night, and by morning the lower fields stood under water.</p>" * 5
_REMARK = "<p>" + "Great, I was there too and the water was terribly high on that day. " * 12 + "</p>"


@pytest.fixture(scope="module")
def page_model(spark):
    return extraction.train(spark.createDataFrame([(f"<nav>Home</nav><article>{_NEWS}</article><footer>End</footer>",)], "html string"))


@pytest.mark.parametrize("frame", ['<html class="no-comments"><body{}>', "<body{}>"])
@pytest.mark.parametrize(
    "names, before, after",
    [
        ("", "<article>", "</article>"), (' class="single right-sidebar"', "<article>", "</article>"), (' class="single-post comments-open"', "<article>", "</article>"),
        (' class="sticky-header"', "<article>", "</article>"), ("", '<article class="post comments-open">', "</article>"),
        ("", "<div>", "</div>"), (" class=right-sidebar", "<div class=post>", "</div>"), ("", '<div id=page class="has-sidebar"><div class=post>', "</div></div>"), (" id=comments-open", "", ""),
        ("", '<article class="post comments-open">', f"<section id=comments>{_REMARK}</section></article>"),
        ("", "<article>", f"</article><div id=comments><article class=comment>{_REMARK}</article></div>"),
        ("", "<article>", f"</article><div class=right-sidebar>{_REMARK}</div>"),
    ],
)
def test_names_of_the_page_frame_do_not_hide_the_article(page_model, frame, names, before, after):
    # Made-up pages; the same article stands in all of them.
    page = extraction.blocks(f"{frame.format(names)}<nav><a href=/>Home</a></nav>{before}{_NEWS}{after}<footer>All rights reserved</footer>")
    weights, steps = page_model
    kept = [b[0] for b, label in zip(page, extraction.decode(extraction.features(page) @ weights, steps)) if label]
    assert kept == [b[0] for b in extraction.blocks(_NEWS)]
