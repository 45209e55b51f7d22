"""The whole way from documents to a mix, document by document; all texts are made up for the tests."""

from __future__ import annotations

import random

from tests.llm.test_text_operators import sentence


def test_each_stage_by_document(spark, tmp_path):
    from corpus_pipeline import STAGES

    rng = random.Random(21)
    item = "Anna buys 12 red apples for 30 cents each and sells 12 of them again to a friend before the long winter begins"
    texts = {i: sentence(rng, 120) for i in range(60)}
    shared = sentence(rng, 90)
    texts |= {i: " ".join(w + "###" for w in sentence(rng, 120).split()) for i in range(60, 70)}  # bad
    texts |= {70: texts[0], 71: texts[1]}  # copies
    texts |= {72: sentence(rng, 60) + " " + shared, 73: shared + " " + sentence(rng, 60)}  # a shared passage
    texts |= {74: sentence(rng, 60) + " " + item.replace("12", "17") + " " + sentence(rng, 60), 75: None, 76: ""}
    rows = [(i, t, "en", "web" if i % 3 else "books", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows + [rows[5]], "doc_id long, text string, lang string, source string, n_chars int")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for name, stage in STAGES:
        out = stage(spark, docs, str(tmp_path)).checkpoint()
        assert out.columns == docs.columns, name
        kept.append({r.doc_id: r.text for r in out.collect()})
        docs = out
    good, single, passages, clean, mixed = kept
    assert set(good) == set(texts) - set(range(60, 70)) - {75, 76}
    assert set(single) == set(good) - {70, 71}
    assert set(passages) == set(single)
    assert sum(shared in " ".join(passages[i].split()) for i in (72, 73)) == 1
    assert all(passages[i] == texts[i] for i in range(60))
    assert set(clean) == set(passages) - {74}
    assert set(mixed) <= set(clean) and {"web", "books"} == {r.source for r in docs.collect()}
