"""Near-duplicate groups, shared lines and repeats against plain versions on small corpora."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from shopfloor.llm import near_duplicates as near
from shopfloor.llm import perfect_hash
from shopfloor.llm.components import connected_components
from shopfloor.llm.line_duplicates import drop_shared_lines
from shopfloor.llm.staging import Stages
from tests.llm.corpus import SCHEMA, documents

LOWER = {i: i + 32 for i in range(65, 91)}


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def groups(rows: list[tuple]) -> dict[int, tuple]:
    sets = {r[1]: shingles(r[0]) for r in rows}
    leader = {i: i for i in sets}

    def find(i):
        while leader[i] != i:
            i = leader[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                leader[y] = x
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("long_list, pairs_per_posting", [(near.LONG_LIST, near.PAIRS_PER_POSTING), (2, 8), (2, 0)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, long_list, pairs_per_posting):
    # With 2, lists of three members are already compared through their centres, as long ones are.
    monkeypatch.setattr(near, "LONG_LIST", long_list)
    monkeypatch.setattr(near, "PAIRS_PER_POSTING", pairs_per_posting)
    rows = documents()
    found = near.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == groups(rows)


def test_near_copies_of_one_text_match_all_pairs(spark):
    # Made-up copies with words replaced, dropped or added; some are only like other copies, not like the original.
    draw = np.random.RandomState(5)
    original = [f"w{i}" for i in range(90)]
    rows = []
    for i in range(150):
        words = list(original)
        for at in draw.choice(80, draw.randint(0, 6), replace=False):
            words[at] = ("", "new", f"x{draw.randint(4)}", "one two")[draw.randint(4)]
        rows.append((" ".join(words), i, None, None))
    found = near.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = groups(rows)
    assert len({leader for _, leader, _ in expected.values()}) > 5
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected


def test_members_with_edits_of_their_own_make_no_pair(spark):
    # Each shares 121 of 146 shingles with the centre and needs 126 in common with the other.
    def shingles(v, shared):
        return [*range(10_000, 10_121), *range(shared), *(1000 * v + i for i in range(25 - shared))]

    for shared, pairs in ((1, 0), (5, 1)):
        apart = spark.createDataFrame([(0, v, 146, v, False) for v in (1, 2)], "u long, v long, n int, label long, own boolean")
        sets = spark.createDataFrame([(v, shingles(v, shared)) for v in (1, 2)], "rep long, shingles array<long>")
        both = np.array(shingles(1, shared) + shingles(2, shared))
        assert near.common_shingles(both, np.array([146, 146]), np.array([0])).tolist() == [[146, 121 + shared]]
        assert near._linked_apart(apart, sets).count() == pairs


def test_copies_far_from_their_original_are_not_posted_again_and_again(spark, monkeypatch):
    # Made-up copies, each with edits of its own, mostly too far from the original and from each other to be linked.
    draw = np.random.RandomState(3)
    rows = []
    for i in range(120):
        words = [f"w{k}" for k in range(300)]
        for at in draw.choice(300, draw.randint(5, 14), replace=False):
            words[at] = f"x{draw.randint(3)}"
        rows.append((" ".join(words), i, None, None))
    written, write = {}, Stages.write

    def counted(self, name, df):
        table = write(self, name, df)
        written[name] = table.count()
        return table

    monkeypatch.setattr(Stages, "write", counted)
    monkeypatch.setattr(near, "BLOCK_TEXTS", 25)
    found = near.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == groups(rows)
    assert max(written.values()) <= len(rows) * (near.COORDINATES - near.MATCHES + 1)


def test_near_duplicates_of_no_rows_and_rows_without_id(spark):
    assert near.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [("a b", None, None, None), ("a b", 3, None, None), ("a b", 3, None, None)]
    found = near.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in found) == [(0, True), (3, True), (3, True)]


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 100), (205, 201), (203, 205)]
    edges = spark.createDataFrame(chain, "u long, v long")
    found = {r.node: r.component for r in connected_components(edges, Stages(spark, "test"), "c").collect()}
    assert found == {i: 0 for i in range(1, 61)} | {203: 201, 205: 201}


def test_perfect_hash_is_minimal():
    keys = np.random.RandomState(1).randint(1, 2**62, 5000).astype(np.uint64)
    keys = np.unique(keys)
    assert sorted(perfect_hash.places(perfect_hash.build(keys), keys)) == list(range(len(keys)))


def plain_lines(rows: list[tuple]) -> dict[int, tuple]:
    def key(line):
        return line.strip("\t\n\x0b\x0c\r ").translate(LOWER)

    holders = defaultdict(set)
    for text, doc_id, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    drop = {k: max(d) for k, d in holders.items() if len(k) >= 40 and len(d) >= 5}
    out = {}
    for text, doc_id, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if drop.get(key(x), doc_id) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_shared_lines_match_plain_version(spark):
    rows = documents()
    found = drop_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = plain_lines(rows)
    assert sum(n for _, n, _ in expected.values()) > 20
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found} == expected
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0
