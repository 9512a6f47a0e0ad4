"""Near-duplicate documents: MinHash signatures joined coordinate by coordinate, links confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shopfloor.llm.components import connected_components
from shopfloor.llm.staging import Stages, read_table
from shopfloor.llm.words import mix, shingle_sets, text_blocks

#: Share of common shingles from which two documents are linked, in percent.
SIMILARITY_PERCENT = 75
#: A signature has this many coordinates, each the least of the shingles' hashes under its own factor.
COORDINATES = 64
#: Coordinates that must agree for a pair to be compared. At a similarity of 0.75 each
#: agrees with probability 0.75; fewer than 30 of 64 do so in about one of a million pairs.
MATCHES = 30
#: Members of longer lists are compared with the list's centre first, not with each other,
#: if all pairs of the list would be more than so many a posting.
LONG_LIST = 16
PAIRS_PER_POSTING = 8
#: Members of a long list that differ from its centre are compared in blocks of about so many texts, or shingles together.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 19
#: Cells of the table of texts and shingles that is multiplied at a time within a block.
CELLS = 1 << 22

_FACTORS = np.random.RandomState(7).randint(1, 2**63 - 1, COORDINATES, dtype=np.int64).astype(np.uint64) | np.uint64(1)
_SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, coordinates array<long>"


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of coordinates for each non-empty shingle set."""
    joined = np.concatenate(sets)
    begins = np.cumsum([0, *(len(s) for s in sets[:-1])])
    least = np.stack([np.minimum.reduceat(joined * factor, begins) for factor in _FACTORS], axis=1)
    return mix(least + np.arange(COORDINATES, dtype=np.uint64))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        ids, texts = batch.column(0), batch.column(1).cast(pa.binary()).to_pylist()
        for group in text_blocks(texts):
            sets = shingle_sets(group)
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            keys = np.zeros((len(sets), 2), dtype=np.uint64)
            rows = np.zeros((len(sets), COORDINATES), dtype=np.uint64)
            if full := [s for s in sets if len(s)]:
                begins = np.cumsum([0, *(len(s) for s in full[:-1])])
                joined = np.concatenate(full)
                keys[sizes > 0, 0] = np.add.reduceat(mix(joined), begins)
                keys[sizes > 0, 1] = np.add.reduceat(mix(joined + np.uint64(1)), begins)
                rows[sizes > 0] = signatures(full)
            lengths = np.where(sizes > 0, COORDINATES, 0)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(at, len(group)),
                    pa.array(sizes),
                    pa.array(keys[:, 0].view(np.int64)),
                    pa.array(keys[:, 1].view(np.int64)),
                    pa.ListArray.from_arrays(
                        np.append(0, np.cumsum(lengths)).astype(np.int32), rows[sizes > 0].ravel().view(np.int64)
                    ),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "coordinates"],
            )
            at += len(group)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for group in text_blocks(batch.column(1).cast(pa.binary()).to_pylist()):
            sets = shingle_sets(group)
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = pa.array(np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(group)), pa.ListArray.from_arrays(ends, values)],
                names=["rep", "shingles"],
            )
            at += len(group)


def _similar(n: str, m: str):
    return 100 * F.least(n, m) >= SIMILARITY_PERCENT * F.greatest(n, m)


def _matching(pairs: DataFrame, marks: DataFrame) -> DataFrame:
    """The pairs (`u`, `v`) that agree in enough coordinates."""
    left = marks.select(F.col("rep").alias("u"), F.col("coordinates").alias("of_u"))
    right = marks.select(F.col("rep").alias("v"), F.col("coordinates").alias("of_v"))
    agree = F.size(F.array_intersect("of_u", "of_v")) >= MATCHES
    return pairs.join(left, "u").join(right, "v").where(agree).select("u", "v")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (`u`, `v`) with both full shingle sets, `common` (shingles in both) and `linked` (similar enough)."""
    left = sets.select(F.col("rep").alias("u"), F.col("shingles").alias("of_u"))
    right = sets.select(F.col("rep").alias("v"), F.col("shingles").alias("of_v"))
    both = F.size("of_u") + F.size("of_v")
    return (
        pairs.join(left, "u")
        .join(right, "v")
        .withColumn("common", F.size(F.array_intersect("of_u", "of_v")))
        .withColumn("linked", 100 * F.col("common") >= SIMILARITY_PERCENT * (both - F.col("common")))
    )


def _apart(met: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts met by a centre (`u`), with the group (`label`) that each is known to be in and whether it is the centre's (`own`)."""
    known = met.select("u", "v", "n")
    for member in ("u", "v"):
        of_member = groups.select(F.col("node").alias(member), F.col("component").alias(f"{member}_in"))
        known = known.join(of_member, member, "left").withColumn(f"{member}_in", F.coalesce(f"{member}_in", member))
    return known.select("u", "v", "n", F.col("v_in").alias("label"), (F.col("u_in") == F.col("v_in")).alias("own"))


def _tiles(apart: DataFrame) -> DataFrame:
    """The members of each centre dealt to tiles, so that those outside its group meet one another and all inside it.

    Both kinds are cut into blocks, the outsiders' first. A tile holds two blocks,
    of which the `first` is one of outsiders: members inside the group need not
    meet each other.
    """

    def blocks(kind):
        texts, shingles = F.count_if(kind), F.coalesce(F.sum(F.when(kind, F.col("n"))), F.lit(0))
        return F.greatest(F.ceil(texts / BLOCK_TEXTS), F.ceil(shingles / BLOCK_SHINGLES))

    cut = apart.groupBy("u").agg(blocks(~F.col("own")).alias("outer"), blocks(F.col("own")).alias("inner"))
    dealt = apart.join(cut.where("outer > 0"), "u")
    place = F.when(F.col("own"), F.expr("outer + pmod(xxhash64(v), inner)")).otherwise(F.expr("pmod(xxhash64(v), outer)"))
    others = F.when(F.col("own"), F.col("outer")).otherwise(F.col("outer") + F.col("inner"))
    return (
        dealt.withColumn("block", place)
        .select("u", "v", "label", "block", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)).alias("other"))
        .select("u", "v", "label", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    )


def common_shingles(values: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many shingles each text of `rows` shares with every text; `values` holds all sets, one after the other."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    repeats = values[1:] == values[:-1]
    # A shingle of one text alone is common to none.
    shared = np.append(repeats, False) | np.append(False, repeats)
    codes = np.cumsum(np.append(True, ~repeats)[shared]) if shared.any() else np.empty(0, np.int64)
    owners = owners[shared]
    common = np.zeros((len(rows), len(sizes)), dtype=np.float32)
    width = max(1, CELLS // len(sizes))
    for low in range(1, int(codes[-1]) + 1 if len(codes) else 0, width):
        a, b = np.searchsorted(codes, [low, low + width])
        held = np.zeros((len(sizes), width), dtype=np.float32)
        held[owners[a:b], codes[a:b] - low] = 1
        common += held[rows] @ held.T
    common[np.arange(len(rows)), rows] = sizes[rows]
    return common.astype(np.int64)


def _linked_in_tile(tile: pa.Table) -> pa.Table:
    """Each text of a tile with the first one that it is linked with, directly or through others of the tile."""
    ids, labels = tile["v"].to_numpy(), tile["label"].to_numpy()
    rows = np.flatnonzero(tile["block"].to_numpy() == tile["first"].to_numpy())
    sets = tile["shingles"].combine_chunks()
    sizes = np.diff(sets.offsets.to_numpy())
    common = common_shingles(sets.flatten().to_numpy(), sizes, rows)
    linked = 100 * common >= SIMILARITY_PERCENT * (sizes[rows][:, None] + sizes - common)
    linked &= labels[rows][:, None] != labels
    least, before = np.arange(len(ids)), None
    while before is None or (least != before).any():
        before = least.copy()
        least[rows] = np.minimum(least[rows], np.where(linked, least, len(ids)).min(axis=1))
        least = np.minimum(least, np.where(linked, least[rows][:, None], len(ids)).min(axis=0))
    moved = np.flatnonzero(least != np.arange(len(ids)))
    return pa.table({"u": ids[least[moved]], "v": ids[moved]})


def _linked_apart(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between members of long lists that are in different groups so far, found on their full shingle sets."""
    tiles = _tiles(apart).join(sets.withColumnRenamed("rep", "v"), "v")
    return tiles.groupBy("u", "first", "second").applyInArrow(_linked_in_tile, "u long, v long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles are at least 75% alike, directly or through others.

    docs: `doc_id` and `text`; other columns are ignored. Returns `doc_id`,
    `n_shingles`, `component_id` (least id of the group) and `kept` (true for
    that document) for every row.

    Documents with equal shingle sets are first merged into one representative.
    Representatives are posted under each coordinate of their signature. Two that
    agree in 30 of 64 coordinates must meet in one of the rarest 35 lists of each,
    so the longer lists are skipped: what a common passage puts into thousands of
    texts makes no pairs. Members of short lists are compared with each other.
    Near copies of one text still share long lists. Their members are compared with
    the one that meets most others, mostly the original. Those linked with it belong
    together and need not meet again. Members of a list that are in other groups then
    are compared with each other and with the centre's group, block by block.

    Null and blank texts have no shingles and stay alone; so do rows without an
    id, which are kept. Rows that repeat an id are judged by their own texts.
    """
    spark = docs.sparkSession
    stages = Stages(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    signed = stages.write("signed", texts.mapInArrow(_sign, _SIGNATURES))

    classes = (
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"))
    )
    classes = stages.write("classes", classes)
    marks = signed.join(classes.select(F.col("rep").alias("doc_id"), "set_a", "set_b"), ["doc_id", "set_a", "set_b"])
    marks = marks.select(F.col("doc_id").alias("rep"), F.col("n_shingles").alias("n"), "coordinates")
    posted = marks.select("rep", "n", F.explode("coordinates").alias("key"))
    lists = posted.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    # Of each document's lists, rarest first, those of one member come first of all and yield no pair.
    shared = posted.join(lists, "key").groupBy("rep", "n").agg(F.collect_list(F.struct("length", "key")).alias("lists"))
    ahead = F.size("lists") - MATCHES + 1
    posted = (
        shared.where(ahead > 0)
        .select("rep", "n", F.slice(F.array_sort("lists"), F.lit(1), ahead).alias("lists"))
        .withColumn("weight", F.aggregate("lists", F.lit(0).cast("long"), lambda a, x: a + x["length"]))
        .select("rep", "n", "weight", F.explode("lists.key").alias("key"))
    )
    posted = stages.write("posted", posted)
    hub = F.struct("weight", F.xxhash64("rep"))
    lists = posted.groupBy("key").agg(F.count("*").alias("length"), F.max_by("rep", hub).alias("centre"))
    lists = stages.write("lists", lists.where("length > 1"))
    live = stages.write("live", posted.join(lists, "key").select("key", "rep", "n", "length", "centre"))
    near = live.select("rep").distinct()
    marks = stages.write("marks", marks.join(near, "rep").select("rep", "coordinates"))
    near = near.withColumnRenamed("rep", "doc_id")
    sets = stages.write("sets", texts.join(near, "doc_id").mapInArrow(_sets, "rep long, shingles array<long>"))

    is_long = (F.col("length") > LONG_LIST) & ((F.col("length") - 1) / 2 > PAIRS_PER_POSTING)
    short = live.where(~is_long).select("key", "rep", "n")
    other = short.select("key", F.col("rep").alias("rep_v"), F.col("n").alias("n_v"))
    pairs = short.join(other, "key").where((F.col("rep") < F.col("rep_v")) & _similar("n", "n_v"))
    pairs = pairs.select(F.col("rep").alias("u"), F.col("rep_v").alias("v")).distinct()
    found = stages.write("links", _with_sets(_matching(pairs, marks), sets).where("linked").select("u", "v"))
    members = live.where(is_long & (F.col("rep") != F.col("centre")))
    members = members.select(F.col("centre").alias("u"), F.col("rep").alias("v"), "n").distinct()
    met = stages.write("met", _with_sets(members, sets).select("u", "v", "n", "linked"))
    groups = connected_components(found.union(met.where("linked").select("u", "v")), stages, "components")
    # Members of one group need not meet again, however they came to belong together.
    more = stages.write("links-apart", _linked_apart(stages.write("apart", _apart(met, groups)), sets))
    groups = connected_components(more.union(groups.select("node", "component")), stages, "all-components")
    stages.drop("sets", "marks")

    grouped = classes.join(groups, F.col("rep") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("component", "rep").alias("component_id")
    )
    component = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component_id")), F.col("doc_id"))
    return signed.join(grouped, ["set_a", "set_b"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def near_duplicates_at(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents under `root`."""
    return near_duplicates(read_table(spark, root, "documents"))
