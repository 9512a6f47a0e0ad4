"""Spelling variants: words one edit away from a far more frequent one.

Edits leave either the first or the last letters of a word as they are. Words are
therefore compared with those that begin alike and, written backwards, with those
that end alike. Each such group is a sorted list, scanned once for all words that
ask: the rows of their edit matrices carry over to the next word as far as it
begins like the one before, and a beginning that is more than one edit away from
everybody ends the scan of all words that share it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shopfloor.llm.staging import Stages
from shopfloor.llm.words import text_blocks

#: Words are runs of letters up to U+00FF, so that one byte holds each.
WORD = re.compile("[a-zÀ-ÿ]+")
LEAST_LETTERS = 6
LEAST_USES = 5
#: A variant's usual form is at least so many times as frequent.
TIMES_AS_FREQUENT = 5
#: Letters that words of a group share; half of the shortest word, so that an edit leaves one end alone.
SHARED = LEAST_LETTERS // 2
#: Words that one task scans or asks for at a time. Larger groups are split into parts, which meet pair by pair.
GROUP_WORDS = 20_000
#: Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 200_000

_FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()

    def counted() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
        )
        counts.clear()
        return out

    for batch in batches:
        for texts in text_blocks(batch.column(0).cast(pa.binary()).to_pylist()):
            # Lower-casing bytes changes A-Z only.
            counts.update(w for w in WORD.findall(b"\n".join(texts).lower().decode()) if len(w) >= LEAST_LETTERS)
            if len(counts) >= COUNTED_AT_ONCE:
                yield counted()
    yield counted()


def count_words(docs: DataFrame) -> DataFrame:
    """`word` and `n`: the frequent words of at least six letters in all texts, and how often they occur."""
    counts = docs.select(F.col("text").cast("string")).mapInArrow(_count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_USES)


def near_words(words: list[bytes], asking: list[bytes], rank: np.ndarray, head: np.ndarray, own: np.ndarray):
    """For each of `asking`: how many of the sorted `words` are one edit away, and the lowest `rank` among these.

    All words begin with the same `SHARED` letters. `head` and `own` are values
    of both lists; words whose values are equal don't count as near.
    """
    text = np.frombuffer(b"".join([w + b"\0\0\0" for w in asking]), dtype=np.uint8)
    length = np.array([len(w) for w in asking])
    start = np.cumsum(length + 3) - length - 3
    found, best = np.zeros(len(asking), dtype=np.int64), np.full(len(asking), len(words))
    # The band of an edit matrix: the costs of turning the first d letters of a word into the first d - 1, d and d + 1
    # of one that asks. A row holds them for all that are within one edit, with where their letter d - 1 stands.
    band = np.repeat(np.array([[1], [0], [1]], dtype=np.int8), len(asking), axis=1)
    rows = [(np.arange(len(asking)), start + SHARED - 1, band)]
    reach = np.arange(3)[:, None]
    before, end = b"", 0
    for i, word in enumerate(words):
        alike, most = SHARED, min(len(before), len(word))
        while alike < most and before[alike] == word[alike]:
            alike += 1
        if before and alike >= end:
            continue
        del rows[alike - SHARED + 1 :]
        before, end = word, len(word) + 1
        for d in range(alike, len(word)):
            who, at, costs = rows[-1]
            new = costs + (text[at + reach] != word[d])
            np.minimum(new[:2], costs[1:] + 1, out=new[:2])
            np.minimum(new[1], new[0] + 1, out=new[1])
            np.minimum(new[2], new[1] + 1, out=new[2])
            near = np.flatnonzero(new.min(axis=0) <= 1)
            if not len(near):
                end = d + 1
                break
            rows.append((who[near], at[near] + 1, new[:, near]))
        else:
            who, _, costs = rows[-1]
            ends = length[who] - len(word) + 1
            fits = np.flatnonzero((ends >= 0) & (ends <= 2))
            who, ends = who[fits], ends[fits]
            who = who[(costs[ends, fits] == 1) & (own[who] != head[i])]
            found[who] += 1
            best[who] = np.minimum(best[who], rank[i])
    return found, best


def _scan(rows: pa.Table) -> pa.Table:
    """The near words of all that ask in some groups."""
    groups = rows.to_pandas().sort_values(["side", "shared", "i", "j"], kind="stable")
    keys = groups[["side", "shared", "i", "j"]]
    edges = np.flatnonzero((keys != keys.shift()).any(axis=1).to_numpy())
    out = {"word": [], "n_near": [], "form": [], "form_n": []}
    for a, b in zip(edges, [*edges[1:], len(groups)]):
        group = groups.iloc[a:b]
        if b - a == 1:
            continue
        group = group.assign(letters=[w.encode("latin-1") for w in group["written"]]).sort_values("letters")
        listed, asking = group[group["listed"]], group[group["asking"]]
        # The preferred form has the largest n, then the smallest word.
        order = np.lexsort((listed["word"].to_numpy(), -listed["n"].to_numpy()))
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        # Words that also begin alike have met on the other side.
        backwards = group["side"].iloc[0] == 1
        heads = [part["word"].str[:SHARED].to_numpy() if backwards else np.full(len(part), which) for which, part in enumerate((listed, asking))]
        found, best = near_words(listed["letters"].tolist(), asking["letters"].tolist(), rank, *heads)
        some = np.flatnonzero(found)
        form = listed.iloc[order[best[some]]]
        out["word"] += asking["word"].iloc[some].tolist()
        out["n_near"] += found[some].tolist()
        out["form"] += form["word"].tolist()
        out["form_n"] += form["n"].tolist()
    return pa.table(out, schema=_FOUND)


def _dealt(stages: Stages, words: DataFrame) -> DataFrame:
    """Every word under the letters it begins and ends with, and in every pair of parts of a large group that it belongs to."""
    written = words.select(
        "word",
        "n",
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("side"), F.col("word").alias("written")),
                F.struct(F.lit(1).alias("side"), F.reverse("word").alias("written")),
            )
        ),
    ).withColumn("shared", F.substring("written", 1, SHARED))
    parts = F.ceil(F.count("*") / GROUP_WORDS).cast("int")
    sizes = stages.write("sizes", written.groupBy("side", "shared").agg(parts.alias("parts")))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)

    def pair(i, j, listed, asking):
        return F.struct(i.alias("i"), j.alias("j"), listed.alias("listed"), asking.alias("asking"))

    pairs = F.concat(
        F.transform(every, lambda j: pair(own, j, F.lit(True), j == own)),
        F.transform(F.filter(every, lambda i: i != own), lambda i: pair(i, own, F.lit(False), F.lit(True))),
    )
    return written.join(sizes, ["side", "shared"]).select("word", "n", "written", "side", "shared", F.inline(pairs))


def _with_roots(stages: Stages, forms: DataFrame) -> DataFrame:
    """Follow each word's forms to the last one, by twice as many steps each time."""
    roots = stages.write("roots-0", forms.where("form is not null").select("word", F.col("form").alias("root")))
    turn = 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
        )
        turn += 1
        longer = stages.write(f"roots-{turn}", longer)
        stages.drop(f"roots-{turn - 1}")
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_spellings(docs: DataFrame) -> DataFrame:
    """Every frequent word of the texts with its usual form.

    docs: `text`; other columns are ignored, and so are null texts. Words are
    runs of letters up to U+00FF with A-Z lower-cased, of at least six letters
    and with at least five uses in all texts. Two are near if one inserted,
    deleted or replaced letter turns one into the other. A word's `form` is its
    most frequent near word (the first in code-point order among equals), if that
    is at least five times as frequent.

    Returns `word`, `form`, `root` (the last form that following forms leads to;
    the word itself if it has none), `n`, `n_near` and `form_n`.
    """
    stages = Stages(docs.sparkSession, "spellings")
    words = stages.write("words", count_words(docs))
    tasks = -(-2 * words.count() // GROUP_WORDS) or 1
    task = F.pmod(F.xxhash64("side", "shared", "i", "j"), F.lit(tasks))
    near = (
        _dealt(stages, words)
        .groupBy(task.alias("task"))
        .applyInArrow(_scan, "word string, n_near long, form string, form_n long")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
        .select("word", "n_near", F.col("best.form").alias("near_form"), (-F.col("best.col1")).alias("near_n"))
    )
    usual = F.col("near_n") >= TIMES_AS_FREQUENT * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("near_form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n"),
    )
    return _with_roots(stages, stages.write("forms", forms)).select("word", "form", "root", "n", "n_near", "form_n")
