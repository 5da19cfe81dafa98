"""The stages on made-up documents whose ids and labels are odd."""

import random

from corpus_pipeline import STAGES


def test_texts_with_shared_or_missing_ids_and_no_labels_stay(spark):
    rng = random.Random(4)
    texts = ["\n".join(" ".join(f"w{rng.choice('abcdefgh')}{rng.randint(0, 10 ** 6)}" for _ in range(12)) for _ in range(n))
             for n in (2, 5, 3, 4, 6)]
    texts[1] += "\n" + texts[0]  # its last lines repeat the first text
    rows = [(i, t, None, "s", len(t)) for i, t in zip([7, 7, 7, None, None], texts)] + [(8, "12 !", None, "s", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").coalesce(1)
    stages = dict(STAGES)
    for name in ("language", "lines", "near-duplicates"):
        docs = stages[name](spark, docs, "").localCheckpoint()
    kept = [texts[0], texts[1][:-len(texts[0]) - 1], *texts[2:]]
    assert sorted(r["text"] for r in docs.collect()) == sorted(kept)
    assert {r["text"] for r in stages["mix"](spark, docs, "").collect()} >= set(kept) and docs.filter("doc_id is null").count() == 2
