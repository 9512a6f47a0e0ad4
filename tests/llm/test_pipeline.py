"""The corpus pipeline on rows that repeat an id or have none."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_rows_apart(spark, scratch_dir):
    # All texts are made up for this test.
    rng = random.Random(6)

    def prose(n: int) -> str:
        common = "the of and to in is that for it was".split()
        return " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices("abcdefghilmnorst", k=7)) for _ in range(n))

    item = prose(12)
    texts = [prose(100) for _ in range(40)]
    texts[1] += " " + item
    ids = [None, None, 7, 7, *range(100, 136)]
    rows = [(i, t, "en", "web", len(t)) for i, t in zip(ids, texts)]
    rows += [rows[10]] * 3 + [rows[0]]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, counts = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/stage-{i}")
        docs = spark.read.parquet(f"{scratch_dir}/stage-{i}")
        counts.append(docs.count())
        if i == 3:
            assert Counter((r.doc_id, r.text.strip()) for r in docs.collect()) == Counter(
                (i, t.replace(item, "").strip()) for i, t in zip(ids, texts)
            )
    assert counts[:4] == [44, 44, 40, 40]
    assert {r.doc_id for r in docs.collect()} == set(ids)
