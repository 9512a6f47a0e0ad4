"""Removal of benchmark passages from documents, with a suffix automaton of the benchmark's words."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shopfloor.llm.staging import Stages, read_table

#: Successive words of an item that count as a match; a shorter item counts as a whole.
WINDOW_WORDS = 10
#: A document of which more than this share of words is matched is removed whole.
MOST_COVERAGE = 0.5
#: Benchmark words held in one automaton (some 300 bytes each); more items take further passes.
WORDS_PER_PASS = 500_000

#: Lower-cases A-Z and turns all other ASCII but digits and letters into blanks.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def benchmark_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TO_WORDS).split()


class PassageIndex:
    """Generalised suffix automaton of word sequences that reports which items' windows a text holds."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW_WORDS):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.names: list[str | None] = []
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        owners: list[set[int]] = [set()]
        whole: dict[int, set[int]] = {}
        self.shortest = window
        for name, words in items:
            if not words:
                continue
            item, last = len(self.names), 0
            self.names.append(name)
            for word in words:
                last = self._extend(last, self.words.setdefault(word, len(self.words)), owners)
                owners[last].add(item)
            if len(words) < window:
                whole.setdefault(last, set()).add(item)
                self.shortest = min(self.shortest, len(words))
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(order):
            if self.length[self.link[state]] >= window:
                owners[self.link[state]] |= owners[state]
        #: For each state, the suffix state whose strings include the window, and the whole short items that end in it.
        self.at_window = [-1] * len(self.next)
        self.short: list[tuple[tuple[int, frozenset], ...]] = [()] * len(self.next)
        for state in order:
            up = self.link[state]
            if self.length[state] >= window:
                self.at_window[state] = state if self.length[up] < window else self.at_window[up]
            own = ((self.length[state], frozenset(whole[state])),) if state in whole else ()
            self.short[state] = self.short[up] + own
        self.owners = {s: frozenset(owners[s]) for s in set(self.at_window) if s >= 0}

    def _extend(self, last: int, word: int, owners: list[set[int]]) -> int:
        there = self.next[last].get(word)
        if there is not None:
            return there if self.length[there] == self.length[last] + 1 else self._split(last, word, there, owners)
        new = self._state(self.length[last] + 1, {}, owners)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            self.link[new] = 0
        else:
            there = self.next[at][word]
            self.link[new] = there if self.length[there] == self.length[at] + 1 else self._split(at, word, there, owners)
        return new

    def _state(self, length: int, follow: dict[int, int], owners: list[set[int]]) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(0)
        owners.append(set())
        return len(self.next) - 1

    def _split(self, at: int, word: int, there: int, owners: list[set[int]]) -> int:
        """Part the shorter strings of state `there` off into a state of their own."""
        part = self._state(self.length[at] + 1, dict(self.next[there]), owners)
        owners[part] |= owners[there]
        self.link[part], self.link[there] = self.link[there], part
        while at >= 0 and self.next[at].get(word) == there:
            self.next[at][word] = part
            at = self.link[at]
        return part

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Word ranges inside any matched window (merged, in order), and the items matched."""
        known = np.fromiter(map(self.words.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        gaps = np.concatenate(([-1], np.flatnonzero(known < 0), [len(words)]))
        ranges: list[tuple[int, int]] = []
        items: set[int] = set()
        for gap in np.flatnonzero(np.diff(gaps) > self.shortest).tolist():
            begin, end = int(gaps[gap]) + 1, int(gaps[gap + 1])
            state = length = 0
            for i, word in enumerate(known[begin:end].tolist(), begin + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if word in self.next[state]:
                    state = self.next[state][word]
                    length += 1
                covered = 0
                if length >= self.window:
                    covered = length
                    items |= self.owners[self.at_window[state]]
                for size, own in self.short[state]:
                    if size <= length:
                        covered = max(covered, size)
                        items |= own
                if covered:
                    a = i - covered
                    while ranges and ranges[-1][1] >= a:
                        a = min(a, ranges.pop()[0])
                    ranges.append((a, i))
        return ranges, items


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items in groups of bounded size; reads one group at a time."""
    group, size = [], 0
    for name, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        words = benchmark_words(bytes(text or b""))
        if not words:
            continue
        if group and size + len(words) > WORDS_PER_PASS:
            yield group
            group, size = [], 0
        group.append((name, words))
        size += len(words)
    if group:
        yield group


def _finder(shared):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            counts, spans, items = [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                words = benchmark_words(text)
                ranges, found = index.find(words)
                counts.append(len(words))
                spans.append([{"begin": a, "end": b} for a, b in ranges])
                items.append(list({index.names[i] for i in found} - {None}))
            span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(2), pa.array(counts, pa.int64()),
                    pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.string())),
                ],
                names=["doc_id", "text_key", "n_words", "spans", "items"],
            )

    return find


_FOUND = "doc_id long, text_key long, n_words long, spans array<struct<begin:long,end:long>>, items array<string>"


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents repeat ten successive words of a benchmark item, or a shorter item as a whole.

    docs: `doc_id`, `text`; benchmark: `item_id`, `text`; other columns are
    ignored. Words are runs of digits, letters and non-ASCII characters, without
    the case of A-Z. Returns `doc_id`, `n_words`, `spans` (word ranges, merged)
    and `items` for every document.

    A suffix automaton of the items follows each text word by word and knows the
    longest item passage that ends there. Its size is bounded; a benchmark with
    more words takes several automata, whose findings are joined by document.

    Null and blank texts have no words. An empty benchmark matches nothing.
    Items without an id are matched like others, but `items` leaves them out; ids
    that several items share are listed once. Every row gets the findings of its own
    text, also without an id or with one that other rows have.
    """
    return _matches(docs, benchmark).drop("text_key")


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with a hash each, which tells rows apart that share an id."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))


def _matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The findings with the `text_key` of their row."""
    texts = _keyed(docs)
    context = docs.sparkSession.sparkContext
    found = [
        texts.mapInArrow(_finder(context.broadcast(PassageIndex(group))), _FOUND) for group in _passes(benchmark)
    ] or [texts.mapInArrow(_finder(context.broadcast(PassageIndex([]))), _FOUND)]
    if len(found) == 1:
        return found[0]
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    # Equal rows have equal findings, which a set holds once; the rows come back in their number.
    merged = every.groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        (F.count("*") / len(found)).cast("long").alias("rows"),
    )
    empty = F.expr("cast(array() as array<struct<begin:bigint,end:bigint>>)")

    def join(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], span["end"]).alias("end"))
        apart = (F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["end"] < span["begin"])
        return F.when(apart, F.concat(done, F.array(span))).otherwise(
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
        )

    merged = merged.withColumn("spans", F.aggregate("spans", empty, join))
    return merged.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).drop("row", "rows")


_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.binary()).to_pylist()
        for row, spans in enumerate(batch.column(2).to_pylist()):
            if spans:
                words = [m.span() for m in _WORD.finditer(texts[row])]
                kept, at = [], 0
                for span in spans:
                    kept.append(texts[row][at : words[span["begin"]][0]])
                    at = words[span["end"] - 1][1]
                texts[row] = b"".join([*kept, texts[row][at:]])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "text"]
        )


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Cut matched passages out of texts, and remove documents that mostly consist of them.

    Returns `doc_id` and `text`; documents without a match keep their text, and
    those with more than half of their words matched are left out. Every row is
    judged by its own text, also without an id or with one that other rows have.
    """
    stages = Stages(docs.sparkSession, "decontamination")
    hit = _matches(docs, benchmark).where(F.size("spans") > 0)
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    hit = hit.select("doc_id", "text_key", "spans", (covered / F.col("n_words")).alias("coverage"))
    hit = stages.write("hit", hit.dropDuplicates(["doc_id", "text_key"]))
    return (
        _keyed(docs).alias("d")
        .join(hit.alias("h"), F.expr("d.doc_id <=> h.doc_id and d.text_key = h.text_key"), "left")
        .where(F.coalesce("coverage", F.lit(0.0)) <= MOST_COVERAGE)
        .select("d.doc_id", "text", "spans")
        .mapInArrow(_cut, "doc_id long, text string")
    )


def benchmark_matches_at(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document under `root` is benchmark text, and a digest of the items found."""
    found = benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
