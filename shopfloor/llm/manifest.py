"""Merkle manifest: one root digest for a table of documents, and a proof of each document against it.

Every document is a leaf. The leaves of a language form a binary tree, ordered by
id, and the roots of the languages, ordered by language, form one more. Built
levels are stored as rows that name their parent, and a recursive query climbs
from each leaf to the root, gathering siblings and hashing its way up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopfloor.llm.staging import Stages
from shopfloor.operators.numbering import number_gapless

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels between a stored node and its stored parent. One row holds the siblings on the way.
STRIDE = 12
#: Rows that one task numbers.
ROWS_PER_TASK = 25_000
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB_SQL = """
WITH RECURSIVE climb(doc_id, leaf, at, subroot, siblings, folded) AS (
    SELECT doc_id, leaf, parent, CAST(NULL AS BINARY), siblings, folded FROM {leaves}
    UNION ALL
    SELECT c.doc_id, c.leaf, n.parent, coalesce(c.subroot, n.subroot), concat(c.siblings, n.siblings),
           aggregate(n.steps, c.folded,
                     (h, s) -> unhex(sha2(concat_ws('', lower(hex(s.left)), lower(hex(h)), lower(hex(s.right))), 256)))
    FROM climb c JOIN {nodes} n ON c.at = n.node
)
SELECT doc_id, leaf, subroot, siblings, folded FROM climb WHERE at IS NULL
"""


def document_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 of a document's fields, each as its byte count, a colon and its value, or `-` if null."""
    parts = [fields[name].cast("string") for name in FIELDS]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-")) for p in parts]), 256
    )


#: What a leaf carries along: its document's id and the digest of its claimed values, where that differs from its own.
DOCUMENT = "struct<doc_id: bigint, claim: binary>"


def _no_document() -> Column:
    return F.lit(None).cast(DOCUMENT).alias("document")


def _text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _height(leaves: Column) -> Column:
    """Levels above the leaves until one node is left."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0)


def _pairs(level: Column) -> Column:
    """The next level: each two nodes, or a last single one, hashed together."""
    return F.transform(
        F.sequence(F.lit(0), F.floor((F.size(level) - 1) / 2).cast("int")),
        lambda i: F.sha2(F.concat_ws("", F.get(level, i * 2), F.get(level, i * 2 + 1)), 256),
    )


def _stored_level(digests: DataFrame, base: int) -> DataFrame:
    """The nodes of one stored level, from their `tree`, `height`, `position`, `digest` and the `document` of a leaf.

    `steps` holds the sibling to the left or right of the way at each level up
    to the parent; `top` is the parent's digest, in the first row below it.
    """
    blocks = digests.groupBy("tree", "height", F.shiftright("position", STRIDE).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("position", "digest", "document"))).alias("nodes")
    )
    levels = blocks.select(
        "tree", "height", "block", "nodes", F.transform("nodes", lambda n: _text(n["digest"])).alias("level_0")
    )
    for i in range(STRIDE):
        here = F.col(f"level_{i}")
        levels = levels.withColumn(f"level_{i + 1}", F.when(F.col("height") > base + i, _pairs(here)).otherwise(here))

    def step(node: Column, i: int) -> Column:
        at, level = F.shiftright(node, i), F.col(f"level_{i}")
        odd = at % 2 == 1
        sides = F.struct(
            F.when(odd, F.unhex(F.get(level, at - 1))).alias("left"),
            F.when(~odd, F.unhex(F.get(level, at + 1))).alias("right"),
        )
        return F.when(F.col("height") > base + i, sides)

    nodes = F.transform(
        F.sequence(F.lit(0), F.size("level_0") - 1),
        lambda n: F.struct(
            (F.col("block") * (1 << STRIDE) + n).alias("position"),
            F.get("nodes", n)["digest"].alias("digest"),
            F.get("nodes", n)["document"].alias("document"),
            F.filter(F.array(*[step(n, i) for i in range(STRIDE)]), lambda s: s.isNotNull()).alias("steps"),
            F.when(n == 0, F.unhex(F.get(f"level_{STRIDE}", F.lit(0)))).alias("top"),
        ),
    )
    return levels.select("tree", "height", "block", F.inline(nodes))


def _node(tree: Column, level: int, position: Column) -> Column:
    return F.concat_ws("/", tree, F.lit(level), position)


def _build(stages: Stages, name: str, digests: DataFrame, highest: int, above: Column) -> tuple[list[DataFrame], DataFrame]:
    """All stored levels of some trees, and the roots of the trees. `above`: the node that a root is, if any."""
    levels, roots = [], []
    for base in range(0, max(highest, 1), STRIDE):
        built = stages.write(f"{name}-{base}", _stored_level(digests, base))
        last = F.col("height") <= base + STRIDE
        levels.append(
            built.select(
                _node(F.col("tree"), base, F.col("position")).alias("node"),
                F.when(last, above).otherwise(_node(F.col("tree"), base + STRIDE, F.col("block"))).alias("parent"),
                "digest",
                "document",
                "steps",
                # What a proof lists: the siblings alone.
                F.aggregate(
                    "steps",
                    F.lit(b""),
                    lambda path, s: F.concat(path, F.coalesce(s["left"], s["right"], F.lit(b""))),
                ).alias("siblings"),
            )
        )
        tops = built.where("top is not null").select("tree", "height", F.col("block").alias("position"), F.col("top").alias("digest"), _no_document())
        roots.append(tops.where(last))
        digests = tops.where(~last)
    return levels, reduce(DataFrame.union, roots)


def prove_documents(docs: DataFrame, claimed: dict[str, Column] | None = None) -> DataFrame:
    """The manifest's root, each document's proof, and whether its claimed values still lead to the root.

    docs: `doc_id`, `source`, `lang`, `n_chars` and `text`; other columns are
    ignored. `claimed` gives the values to be checked for some of these fields,
    as expressions over `docs`; the others are taken as they are.

    Returns one row for each row of `docs`: `doc_id`; `leaf`, `subroot` and
    `root`, the digests of the document, of its language and of all documents;
    `proof_sha256`, the digest of its siblings from leaf to root; `folded_root`,
    the root that the claimed values lead to; and `verified`, whether that is
    the root. Null fields differ from empty ones. Null ids and languages come
    first in order; rows of one id are ordered by their digests, and equal rows
    are leaves of their own. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    stages = Stages(spark, "manifest")
    fields = {name: F.col(name) for name in FIELDS}
    own, claim = document_digest(fields), document_digest(fields | (claimed or {}))
    leaves = stages.write(
        "leaves",
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("lang").cast("string").alias("lang"),
            F.unhex(own).alias("leaf"),
            F.unhex(F.nullif(claim, own)).alias("claim"),
        ),
    )
    numbered, total = number_gapless(leaves, ["lang", "doc_id", "leaf", "claim"], "number", ROWS_PER_TASK)
    languages = stages.write("languages", numbered.groupBy("lang").agg(F.min("number").alias("first"), F.count("*").alias("n")))
    ranked, n_languages = number_gapless(languages, ["first"], "tree")
    trees = stages.write("trees", ranked.select(F.col("lang").alias("tree_lang"), "first", "tree", _height(F.col("n")).alias("height")))
    digests = numbered.join(trees, F.col("lang").eqNullSafe(F.col("tree_lang"))).select(
        "tree",
        "height",
        (F.col("number") - F.col("first")).alias("position"),
        F.col("leaf").alias("digest"),
        F.struct("doc_id", "claim").alias("document"),
    )
    if total:  # otherwise the leaves themselves are the numbered ones
        stages.drop("leaves")
    highest = trees.agg(F.max("height")).first()[0] or 0
    levels, subroots = _build(stages, "tree", digests, highest, _node(F.lit(0), 0, F.col("tree") - 1))
    above, roots = _build(
        stages,
        "root",
        subroots.select(
            F.lit(0).cast("long").alias("tree"),
            _height(F.lit(n_languages)).alias("height"),
            (F.col("tree") - 1).alias("position"),
            "digest",
            _no_document(),
        ),
        max(n_languages - 1, 0).bit_length(),
        F.lit(None).cast("string"),
    )
    root = (roots.select(_text(F.col("digest"))).first() or [None])[0]

    def linked(nodes: DataFrame, subroot: Column) -> DataFrame:
        return nodes.select("node", "parent", subroot.cast("binary").alias("subroot"), "steps", "siblings")

    nodes = [linked(n, F.lit(None)) for n in levels[1:] + above[1:]] + [linked(above[0], F.col("digest"))]
    start = levels[0].select(
        "document.doc_id",
        F.col("digest").alias("leaf"),
        "parent",
        "siblings",
        F.aggregate(
            "steps",
            F.coalesce("document.claim", "digest"),
            lambda h, s: F.unhex(F.sha2(F.concat_ws("", _text(s["left"]), _text(h), _text(s["right"])), 256)),
        ).alias("folded"),
    )
    climbed = _climb(spark, stages, start, reduce(DataFrame.union, nodes))
    return climbed.select(
        "doc_id",
        _text(F.col("leaf")).alias("leaf"),
        _text(F.col("subroot")).alias("subroot"),
        F.lit(root).cast("string").alias("root"),
        F.sha2(_text(F.col("siblings")), 256).alias("proof_sha256"),
        _text(F.col("folded")).alias("folded_root"),
        (_text(F.col("folded")) == F.lit(root)).alias("verified"),
    )


def _climb(spark: SparkSession, stages: Stages, leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Run the recursive query, whose rows grow with the documents, without its usual limit of rows."""
    limit = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        return stages.write("climbed", spark.sql(CLIMB_SQL, leaves=leaves, nodes=nodes))
    finally:
        spark.conf.set(_ROW_LIMIT, limit)
