"""Toxicity: boosted trees over a few measures of a text, calibrated to chances by isotonic regression.

The measures are densities of insulting words, how close these stand to a second
person, capitals, punctuation and disguised spellings. Which words insult is
learned from labelled texts, so languages without a word list are covered too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, functions as F

from shopfloor.llm.insults import (
    INSULTS,
    MILD_INSULTS,
    PARTS,
    WORD,
    Lexicon,
    is_held_out,
    labelled_parts,
    learn_lexicons,
    learnable_labels,
    units_of,
)
from shopfloor.llm.staging import Stages, read_table

#: Words between an insult and a second person that count as close.
CLOSE = 5
#: Chance from which a text is called toxic.
TOXIC_FROM = 0.7
SECOND_PERSON = frozenset(
    """
    you your yours yourself yourselves
    du dich dir dein deine deinem deinen deiner euch euer eure ihr
    tu te toi ton ta tes vous votre vos
    tú ti usted ustedes vosotros vuestra vuestro
    """.split()
)
_LISTED = frozenset(INSULTS + MILD_INSULTS)
_DISGUISED = re.compile(r"[^\W\d_][*@$0-9]+[^\W\d_]")

def measure(text: str, lexicon: Lexicon) -> list[float]:
    """The measures of one text."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    letters = int(upper.sum() + lower.sum()) or 1
    same = (data[1:] == data[:-1]) & (data[1:] >= 65)
    words = WORD.findall(text.lower())
    n = len(words) or 1
    counts = Counter(words)
    weights = {}
    for word in counts:
        weight = max([lexicon.get(u, 0.0) for u in units_of(word)])
        if weight > 0 or word in _LISTED:
            weights[word] = weight
    insults = sum(counts[w] for w in weights)
    close = 0
    if insults and not counts.keys().isdisjoint(SECOND_PERSON):
        persons = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON])
        places = np.array([i for i, w in enumerate(words) if w in weights])
        nearest = np.searchsorted(persons, places)
        before = places - persons[np.maximum(nearest - 1, 0)]
        after = persons[np.minimum(nearest, len(persons) - 1)] - places
        close = int((np.minimum(abs(before), abs(after)) <= CLOSE).sum())
    return [
        sum(w * counts[k] for k, w in weights.items()) / n,
        insults / n,
        float(insults),
        float(len(weights)),
        max(weights.values(), default=0.0),
        sum(counts[w] for w in weights if w in _LISTED) / n,
        close / n,
        float(close),
        int(upper.sum()) / letters,
        text.count("!") / n,
        text.count("?") / n,
        (text.count("!!") + text.count("??")) / n,
        len(_DISGUISED.findall(text)) / n,
        int((same[1:] & same[:-1]).sum()) / n,
        float(np.log1p(len(words))),
    ]


def _measured(texts: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    """The rows of `texts` with `features` in place of `text`; `part` tells which lexicon to use."""
    known = texts.sparkSession.sparkContext.broadcast(lexicons)
    kept = [f for f in texts.schema.fields if f.name != "text"]
    at = texts.columns.index("text")

    def measure_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").to_pylist()
            # One text at a time: a batch may hold many long ones.
            features = [measure(t.as_py() or "", known.value[p]) for t, p in zip(batch.column(at), parts)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(features, pa.list_(pa.float64()))],
                names=[*(f.name for f in kept), "features"],
            )

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), "features array<double>"])
    return texts.mapInArrow(measure_all, schema).withColumn("features", array_to_vector("features"))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's chance of being toxic, as labelled documents mark it.

    docs: `doc_id` and `text`; labels: `doc_id` and `toxic`, 0 or 1. Other
    columns are ignored. At most 20,000 labelled documents are learned from,
    chosen by a hash of their ids.

    Returns `doc_id`, `score` (0 to 1) and `predicted` (1 from a score of 0.7)
    for every row of `docs`. Rows are judged by their text alone; null texts
    count as empty. With fewer than three labelled documents of either kind there is
    nothing to tell them apart by, and all scores are the share of toxic ones.
    """
    stages = Stages(docs.sparkSession, "toxicity")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = stages.write("known", labelled_parts(labels))
    examples = texts.join(F.broadcast(known), "doc_id").select("text", "part", "toxic")
    counts = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    if min(counts.get(0, 0), counts.get(1, 0)) < PARTS:
        score = F.lit(float(counts.get(1, 0) / (sum(counts.values()) or 1)))
        return texts.select("doc_id", score.alias("score"), (score >= TOXIC_FROM).cast("int").alias("predicted"))
    lexicons = learn_lexicons(examples)
    measured = stages.write("measured", _measured(examples, lexicons))
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(measured.where(F.col("part") != PARTS - 1))
    chance = vector_to_array("probability")[1]
    unseen = trees.transform(measured.where(F.col("part") == PARTS - 1)).select(F.col("toxic").cast("double").alias("label"), chance.alias("chance"))
    calibrated = IsotonicRegression(featuresCol="chance", predictionCol="calibrated").fit(unseen)
    judged = trees.transform(_measured(texts.withColumn("part", F.lit(PARTS)), lexicons)).select("doc_id", chance.alias("chance"))
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated"))
    return (
        calibrated.transform(judged)
        .select("doc_id", score.alias("score"))
        .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
    )


def score_toxicity_at(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of all documents under `root`, learned from labels outside the held-out third."""
    scored = score_toxicity(read_table(spark, root, "documents"), learnable_labels(spark, root))
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted")
