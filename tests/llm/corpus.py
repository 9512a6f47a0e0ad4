"""Small made-up corpora with the oddities of real ones."""

from __future__ import annotations

import random

VOCABULARY = [a + b for a in ("ka", "mo", "ti", "re", "sul", "ün") for b in ("ra", "na", "de", "lo", "ß", "x1")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) + rng.choice(["", "", ",", "."]) for _ in range(n))


def documents(seed: int = 1) -> list[tuple]:
    """Rows of (text, doc_id, source, extra): copies, near copies, shared lines and passages, nulls and blanks."""
    rng = random.Random(seed)
    base, passage, line = prose(rng, 120), prose(rng, 90), "  This Line stands in very many documents of the corpus\t"
    texts = [None, "", " \n\t ", "one", "One", "a b c", base, base, base.upper(), prose(rng, 6000)]
    for _ in range(25):
        words = base.split(" ")
        for _ in range(rng.choice([1, 2, 4, 8])):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    for i in range(25):
        texts.append(f"{prose(rng, rng.randrange(3, 150))}\n{line}\n{passage if i % 3 else ''}\r\n{prose(rng, 9)}")
    rows = [(t, 10 * i + i % 7, rng.choice(["web", "web", "web", "books", "news", None]), "x") for i, t in enumerate(texts)]
    return rows


SCHEMA = "text string, doc_id long, source string, key string"
