"""Spelling variants against a comparison of all words with all others."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shopfloor.llm import spellings


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _plain(texts: list[str | None]) -> list[tuple]:
    counts = Counter()
    for t in texts:
        lower = "".join(c.lower() if c.isascii() else c for c in t or "")
        counts.update(w for w in re.findall("[a-zÀ-ÿ]+", lower) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    out = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(out)


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["abcdef", "abcabc", "ÿaaaaaa", "aaaaaa", "aaaaaaa", "éabcde×", "notions", "nations", "stationé"]
    for _ in range(3):
        for w in list(words):
            i, c = rng.randrange(len(w)), rng.choice("abcnÉ×")
            words += [w[:i] + w[i + 1 :], w[:i] + c + w[i + 1 :], w[:i] + c + w[i:]]
    texts = [" ".join([w] * rng.choice([4, 5, 6, 30, 200, 900])) for w in words]
    # Ties, capitals, other alphabets, empty and long texts, one word of very many letters.
    return texts + ["ABCDEF ÉABCDE Привет " * 9, None, "", " 1 ", "tiesaa tiesab tiesac " * 50, "tiesad " * 5, ("x" * 50_000 + " ") * 5]


@pytest.mark.parametrize("most", [20_000, 7])
def test_matches_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(spellings, "GROUP_WORDS", most)
    texts = _texts()
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int").repartition(4)
    got = sorted(tuple(r) for r in spellings.group_spellings(docs).collect())
    want = _plain(texts)
    assert any(r[2] not in (r[0], r[1]) for r in want), "no chain of forms to follow"
    assert got == want


def test_no_words(spark):
    assert spellings.group_spellings(spark.createDataFrame([(None,), ("",)], "text string")).collect() == []
    assert spellings.group_spellings(spark.createDataFrame([], "text string")).collect() == []
