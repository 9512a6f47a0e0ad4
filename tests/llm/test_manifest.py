"""Manifests and proofs against a plain tree built in Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shopfloor.llm import manifest

SCHEMA = "lang string, text string, doc_id long, source string, n_chars long, leaf string, height int"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row: dict) -> str:
    fields = [row[k] for k in ("doc_id", "source", "lang", "n_chars", "text")]
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what stands left and right of its way at every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append((nodes[i - 1], "") if i % 2 else ("", nodes[i + 1] if i + 1 < len(nodes) else ""))
        nodes = [_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], paths


def _plain(rows: list[dict], claimed: list[dict]) -> list[tuple]:
    order = {lang: [] for lang in sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))}
    for row, claim in zip(rows, claimed):
        order[row["lang"]].append((row["doc_id"] is not None, row["doc_id"] or 0, _leaf(row), _leaf(claim)))
    trees = {}
    for lang, leaves in order.items():
        leaves.sort()
        trees[lang] = _tree([leaf for _, _, leaf, _ in leaves])
    root, upper = _tree([subroot for subroot, _ in trees.values()])
    out = []
    for (lang, leaves), above in zip(order.items(), upper):
        subroot, paths = trees[lang]
        for (known, doc_id, leaf, folded), path in zip(leaves, paths):
            for left, right in path + above:
                folded = _hash(left, folded, right)
            proof = _hash(*(a + b for a, b in path + above))
            out.append((doc_id if known else None, leaf, subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


def _check(spark, rows: list[tuple]) -> None:
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    docs = [dict(zip(names, r)) for r in rows]
    claimed = [d if d["n_chars"] is None else d | {"n_chars": d["n_chars"] + (d["n_chars"] % 3 == 0)} for d in docs]
    change = {"n_chars": F.col("n_chars") + F.when(F.col("n_chars") % 3 == 0, 1).otherwise(0)}
    got = manifest.prove_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), change).collect()
    assert sorted((tuple(r) for r in got), key=str) == _plain(docs, claimed)


@pytest.mark.parametrize("stride", [2, 12])
def test_proofs_match_a_plain_tree(spark, monkeypatch, stride):
    monkeypatch.setattr(manifest, "STRIDE", stride)
    rows = [("en", f"text {i} ß", i * 3 % 41, "web", i, "x", 1) for i in range(38)]
    rows += [("de", None, i, None, None if i % 4 else i, "x", 1) for i in range(9)]
    rows += [(None, "", None, "", 0, "x", 1), ("Én", "one leaf", 5, "web", 3, None, None)]
    # Repeated rows, and rows that share an id.
    rows += [("en", "text", 7, "web", 5, "x", 1)] * 3 + [("en", "other", 7, "web", 6, "x", 1)]
    _check(spark, rows)


@pytest.mark.parametrize("n", [1, 2, 4097])
def test_trees_of_one_language(spark, n):
    _check(spark, [("en", f"text {i}", i, "web", i, "x", 1) for i in range(n)])


def test_no_documents(spark):
    assert manifest.prove_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_untouched_documents_verify_and_the_row_limit_stays(spark):
    limit = spark.conf.get("spark.sql.cteRecursionRowLimit")
    rows = [("en", "long text " * 20_000, 1, "web", 200_000, "x", 1), ("fr", "x", 2, "web", 1, "x", 1)]
    assert all(r["verified"] for r in manifest.prove_documents(spark.createDataFrame(rows, SCHEMA)).collect())
    assert spark.conf.get("spark.sql.cteRecursionRowLimit") == limit
