"""Toxicity: accuracy on texts that were not learned from, and odd rows."""

from __future__ import annotations

import random

from shopfloor.llm.toxicity import measure, score_toxicity
from tests.llm.corpus import prose

SCHEMA = "doc_id long, text string, toxic int, score string"


def _texts(n: int) -> list[tuple]:
    """Made-up prose; toxic texts hold made-up insults, in changing forms, that no word list knows."""
    rng, rows = random.Random(3), []
    for i in range(n):
        words, toxic = prose(rng, rng.randrange(20, 200)).split(" "), i % 4 == 0
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = rng.choice(["blorgus", "grumpfel"]) + rng.choice(["", "en", "ich", "ung"])
        rows.append((i, " ".join(words), int(toxic), "x"))
    return rows


def test_finds_toxic_texts_that_it_has_not_seen(spark):
    rows = _texts(900) + [(900, None, 1, None), (901, "", 0, None), (None, "blorgus " * 50_000, 0, None), (902, "you blorgus " * 9, 0, "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = score_toxicity(docs, docs.where("doc_id % 3 != 1 and doc_id < 900")).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in got)
    predicted = {r["doc_id"]: r["predicted"] for r in got}
    unseen = [r for r in rows[:900] if r[0] % 3 == 1]
    assert sum(predicted[i] == toxic for i, _, toxic, _ in unseen) >= 0.98 * len(unseen)
    assert (predicted[900], predicted[901], predicted[None], predicted[902]) == (0, 0, 1, 1)


def test_measures():
    lexicon = {"blorg-": 2.0, "dolt": 3.0}
    plain, close = measure("They met a blorgus far from home", lexicon), measure("you BLORGUS!! you d0lt", lexicon)
    assert plain[2] == close[2] == 1 and plain[7] == 0 and close[7] == 1
    assert close[8] > plain[8] and close[11] > 0 and close[12] > 0
    assert len(measure("", lexicon)) == len(plain)


def test_few_labels_and_no_documents(spark):
    docs = spark.createDataFrame(_texts(8), SCHEMA)
    assert {r["score"] for r in score_toxicity(docs, docs).collect()} == {0.25}
    assert {r["score"] for r in score_toxicity(docs, docs.limit(0)).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), docs).collect() == []


def test_quality_classifier_learns_insults_from_labels(spark):
    """Made-up insults that no list knows are rejected only where labels show them to be toxic."""
    from shopfloor.llm.quality import classify_quality

    rng = random.Random(8)
    common = "the of and to in is that for it was".split()
    rows = []
    for i in range(1500):
        words = [rng.choice(common) if rng.random() < 0.4 else rng.choice("ab cd ef gh".split()) + "".join(rng.choices("ilmnorst", k=5)) for _ in range(90)]
        toxic = i % 5 == 0
        for _ in range(6 * toxic):
            words[rng.randrange(len(words))] = rng.choice(["blorgus", "grumpfel", "zwackel"])
        rows.append((i, " ".join(words), int(toxic), "x"))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    kept = {r["doc_id"]: r["kept"] for r in classify_quality(docs, docs.where("doc_id % 3 != 1")).collect()}
    unseen = [r for r in rows if r[0] % 3 == 1]
    assert sum(kept[i] != toxic for i, _, toxic, _ in unseen) >= 0.97 * len(unseen)
    assert all(r["kept"] for r in classify_quality(docs).where("doc_id % 5 > 0").collect())
