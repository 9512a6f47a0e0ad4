"""Personal data in texts: fixed formats by rule, names and secrets by a classifier trained on labellers' votes."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shopfloor.llm.staging import Stages, read_table
from shopfloor.llm.weak_labels import ABSTAIN, NO, YES, LabelModel, train_linear

#: Kinds found by rule, in the order in which spans are listed, then those that the classifier decides.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "name")
#: Candidates on which the classifier is trained, chosen by a hash.
TRAINING_SPANS = 5_000
FEATURES = 1 << 12

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only start at the first digit of a run; saying so keeps long runs from being read again and again.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_SECRET = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}")
_NAME = re.compile(r"(?<!\w)[A-Z][a-z]+ [A-Z][a-z]+(?!\w)")
_WORDS = re.compile(r"[A-Za-z]+")

GIVEN_NAMES = frozenset(
    """
    Adam Alice Andrea Andrew Anna Anne Antonio Barbara Bernard Carlos Carmen Catherine Charles Christian Christine
    Claire Daniel David Elena Elizabeth Emily Emma Eric Eva Francisco Frank George Hans Helen Henry Isabel Jack James
    Jane Javier Jean Jennifer Jessica Joan John Jorge Jose Joseph Juan Julia Karen Karl Klaus Laura Linda Louis Lucas
    Lucia Luis Manuel Maria Marie Mark Martin Mary Michael Miguel Nicolas Oliver Patricia Paul Pedro Peter Philippe
    Pierre Richard Robert Sarah Sofia Sophie Stefan Susan Thomas William Wolfgang
    """.split()
)
SECRET_CONTEXT = frozenset("api apikey auth bearer credential key passwd password private pwd secret token".split())
NAME_CONTEXT = frozenset("by contact dear dr from herr madame miss mr mrs ms name named signed sincerely".split())


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Emails, IP addresses, cards and phones as (index of the kind, start, end), in this order."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            found.append((0, start, m.end()))
            last = m.end()
        else:
            last = at + 1
        at = text.find("@", last)
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(d):
            found.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((3, *m.span()))
    return found


def candidates(text: str) -> Iterator[tuple[int, int, int, list[int], list[int]]]:
    """Possible secrets and names: kind, start, end, the labellers' votes and hashed features."""
    for kind, pattern, context in ((4, _SECRET, SECRET_CONTEXT), (5, _NAME, NAME_CONTEXT)):
        for m in pattern.finditer(text):
            span = m[0]
            if kind == 4:
                digits = sum(c.isdigit() for c in span)
                if not digits or digits == len(span):
                    continue
                form = YES if 0.15 <= digits / len(span) <= 0.85 else NO
                listed = NO if max(map(len, _WORDS.findall(span)), default=0) > 8 else YES
            else:
                given = span.split(" ")[0]
                listed = YES if given in GIVEN_NAMES else NO
                form = ABSTAIN if listed == YES else NO
            before = [w.lower() for w in _WORDS.findall(text[max(0, m.start() - 40) : m.start()])[-3:]]
            near = YES if context.intersection(before) else ABSTAIN
            shape = re.sub(r"[a-z]+", "a", re.sub(r"[A-Z]+", "A", re.sub(r"[0-9]+", "9", span)))[:6]
            facts = [f"kind {kind}", f"listed {kind} {listed}", f"shape {kind} {shape}", f"size {kind} {len(span) // 8}"]
            facts += [f"before {kind} {w}" for w in before]
            yield kind, *m.span(), [form, listed, near], sorted({_place(f) for f in facts})


def _place(fact: str) -> int:
    value = 0
    for b in fact.encode():
        value = (value * 16_777_619 ^ b) & 0xFFFFFFFF
    return (value ^ value >> 15) % FEATURES


_SPAN = pa.struct([("kind", pa.int32()), ("begin", pa.int64()), ("end", pa.int64())])
_MAYBE = pa.struct([*_SPAN, ("votes", pa.list_(pa.int32())), ("features", pa.list_(pa.int32()))])
_FOUND = (
    "doc_id long, spans array<struct<kind:int,begin:long,end:long>>, "
    "maybe array<struct<kind:int,begin:long,end:long,votes:array<int>,features:array<int>>>"
)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, maybe = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            spans.append([dict(zip(("kind", "begin", "end"), s)) for s in base_spans(text)])
            maybe.append([dict(zip(("kind", "begin", "end", "votes", "features"), c)) for c in candidates(text)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(spans, pa.list_(_SPAN)), pa.array(maybe, pa.list_(_MAYBE))],
            names=["doc_id", "spans", "maybe"],
        )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each text.

    docs: `doc_id` and `text`; other columns are ignored. Returns `doc_id` and
    `spans`, structs of `kind` (index into KINDS), `begin` and `end` in code
    points, in the order of kind and begin.

    Emails, IP addresses, payment cards and phone numbers are found by their
    format and always reported. For secrets (keys, tokens) and names, a format, a
    gazetteer and a context labeller vote on every candidate of the corpus;
    expectation-maximisation estimates how reliable they are, and the resulting
    chances train a linear classifier that decides.

    Null texts count as empty. Rows are judged by their own text, whatever their id.
    """
    spark = docs.sparkSession
    stages = Stages(spark, "personal-data")
    found = stages.write(
        "found", docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_find, _FOUND)
    )
    every = found.select("doc_id", F.explode("maybe").alias("m")).select("doc_id", "m.*")
    counted = every.groupBy("votes").count().collect()  # at most 27 combinations
    order = F.xxhash64("doc_id", "begin", "kind")
    sample = every.orderBy(order).limit(TRAINING_SPANS).select("votes", "features").collect()
    weights, bias = np.zeros(FEATURES, np.float32), -1.0
    if counted:
        model = LabelModel(np.array([r["votes"] for r in counted]), np.array([r["count"] for r in counted]))
        target = model.probability(np.array([r["votes"] for r in sample]))
        weights, bias = train_linear([np.array(r["features"]) for r in sample], target, FEATURES)
    shared = spark.sparkContext.broadcast((weights, bias))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            rows = []
            for spans, maybe in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                spans += [
                    {k: m[k] for k in ("kind", "begin", "end")} for m in maybe if bias + weights[m["features"]].sum() > 0
                ]
                rows.append(sorted(spans, key=lambda s: (s["kind"], s["begin"])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(_SPAN))], names=["doc_id", "spans"])

    return found.mapInArrow(decide, "doc_id long, spans array<struct<kind:int,begin:long,end:long>>")


def personal_data_at(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents under `root`: counts by kind, and where it stands."""
    found = find_personal_data(read_table(spark, root, "documents"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["begin"], s["end"])), ","
        )

    def count(i: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long").alias(f"n_{BASE_KINDS[i]}")

    counts = [count(i) for i in range(len(BASE_KINDS))]
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    return found.select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
