"""What each stage of the corpus pipeline keeps, on small tables made up here."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.builders import write_tables


def test_stages_keep_what_they_should(spark, documents, scratch):
    rng = random.Random(21)
    vocabulary = [f"{a}{b}" for a in "tide mark river stone light field water wind".split() for b in ("", "s", "ed", "ing", "er")]
    sentence = lambda: " ".join(rng.choices(vocabulary, k=12)).capitalize() + "."
    good = {k: " ".join(sentence() for _ in range(8)) for k in range(120)}
    junk = {k: "!!! $$$ CLICK ### " * 30 for k in range(200, 320)}
    asked = sentence() + " " + sentence()
    copies = {400 + k: good[k] + " Again." for k in range(10)}
    leaks = {500 + k: f"{sentence()} {asked} {sentence()}" for k in range(5)}
    docs = documents([*good.items(), *junk.items(), *copies.items(), *leaks.items(), (600, None), (601, ""), (0, good[0])])
    labels = spark.createDataFrame([*((k, 1, 0) for k in good), *((k, 0, 0) for k in junk)], "doc_id long, quality int, toxic int")
    folder = write_tables(f"{scratch}/in", documents=docs, labels=labels, benchmark=spark.createDataFrame([(1, asked)], "item_id long, text string"))
    kept, seen = docs, []
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
        kept.write.parquet(f"{scratch}/{len(seen)}")
        kept = spark.read.parquet(f"{scratch}/{len(seen)}")
        seen.append({r.doc_id for r in kept.select("doc_id").collect()} - {600, 601})
    assert seen == [set(good) | set(copies) | set(leaks), set(good) | set(leaks), set(good)]
    packed = corpus_pipeline.run(spark, folder)
    ids = {i for r in packed.select("doc_ids").collect() for i in r.doc_ids}
    assert ids and ids - {600, 601} <= set(good)
