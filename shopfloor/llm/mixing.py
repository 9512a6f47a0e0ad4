"""Mixing of sources to target weights, dealt to output shards by a tree of hypergeometric draws."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shopfloor.llm.staging import Stages, read_table

#: Weights of the sources in order of their names, repeated from the start.
WEIGHTS = (5, 2, 1)
#: No source is taken more often than this.
MOST_PASSES = 3
#: Words of a block, the unit in which sources are dealt to shards.
BLOCK_WORDS = 10_000
BLOCKS_PER_SHARD = 250
#: Documents numbered together; hot sources are numbered in many such parts.
DOCS_PER_PART = 20_000
_SEED = 11
#: A prime above any number of blocks that a source has below 10**13 words, so it steps through all of them.
_STRIDE = 1_500_450_271

_WHITE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"{_WORD}+")), F.lit(0)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """The text up to and with its n-th word and the white space after it."""
    parts = F.split(text, f"(?<={_WHITE})(?={_WORD})")
    lead = F.when(text.rlike(f"^{_WHITE}"), 1).otherwise(0)
    return F.array_join(F.slice(parts, F.lit(1), (n + lead).cast("int")), "")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Each source's target, with `source` and `source_size` given.

    All words are shared by weight; what a source can't take within its passes
    goes to the others by weight. Taken in order of words per weight, the level
    at which the others share the rest rises while sources are filled, and falls
    afterwards: its peak is the share of one unit of weight.
    """
    named = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("rank") % len(WEIGHTS) + 1).cast("int"))
    most = named.withColumn("weight", weight).withColumn("most", F.col("source_size") * MOST_PASSES)
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    before, everything = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (
        most.withColumn("level", level)
        .withColumn("target", F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight")))
        .select("source", "rank", "source_size", "target", F.round("target").cast("long").alias("quota"))
    )


def _draw(good: Column, total: Column, drawn: Column, chance: Column) -> Column:
    """How many of `good` among `total` are met in `drawn` draws without replacement, by the inverse distribution."""
    least, most = F.greatest(F.lit(0), drawn - total + good), F.least(good, drawn)
    share = good / total
    mean = drawn * share
    wide = 8 * F.sqrt(mean * (1 - share) * (total - drawn) / F.greatest(total - 1, F.lit(1))) + 2
    low = F.greatest(least, F.floor(mean - wide)).cast("long")
    high = F.least(most, F.ceil(mean + wide)).cast("long")
    steps = F.when(high > low, F.sequence(low, high - 1)).otherwise(F.array().cast("array<bigint>"))

    def rise(k: Column) -> Column:
        return ((good - k).cast("double") * (drawn - k)) / ((k + 1).cast("double") * (total - good - drawn + k + 1))

    one, none = F.lit(1.0), F.lit(0).cast("long")
    whole = F.aggregate(
        steps,
        F.struct(one.alias("w"), one.alias("sum")),
        lambda a, k: F.struct((a["w"] * rise(k)).alias("w"), (a["sum"] + a["w"] * rise(k)).alias("sum")),
        lambda a: a["sum"],
    )
    passed = F.aggregate(
        steps,
        F.struct(one.alias("w"), (chance * whole - 1).alias("left"), none.alias("n")),
        lambda a, k: F.struct(
            (a["w"] * rise(k)).alias("w"),
            (a["left"] - a["w"] * rise(k)).alias("left"),
            (a["n"] + F.when(a["left"] > 0, 1).otherwise(0)).alias("n"),
        ),
        lambda a: a["n"],
    )
    return F.when((total <= 0) | (drawn <= 0) | (good <= 0), none).otherwise(low + passed)


def split_quotas(quotas: DataFrame, levels: int) -> DataFrame:
    """Deal an array of `quotas` (blocks of each source) to 2**levels shards, halving them level by level.

    Each half gets as many blocks as if they were drawn blindly from the whole, so
    every shard has nearly the same size, and the shards' quotas add up exactly.
    """
    node = quotas.select(F.lit(0).cast("long").alias("shard"), "quotas")
    for level in range(levels):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q)

        def chance(i: Column) -> Column:
            return F.pmod(F.xxhash64(F.lit(_SEED + level), "shard", i), F.lit(1 << 30)) / float(1 << 30)

        start = F.struct(
            F.array().cast("array<bigint>").alias("left"), total.alias("total"),
            F.floor(total / 2).cast("long").alias("drawn"), F.lit(0).cast("long").alias("i"),
        )

        def take(a: Column, q: Column) -> Column:
            # One-element array: the draw is computed once and used twice.
            return F.element_at(
                F.transform(
                    F.array(_draw(q, a["total"], a["drawn"], chance(a["i"]))),
                    lambda k: F.struct(
                        F.concat(a["left"], F.array(k)).alias("left"), (a["total"] - q).alias("total"),
                        (a["drawn"] - k).alias("drawn"), (a["i"] + 1).alias("i"),
                    ),
                ),
                1,
            )

        halves = node.withColumn("left", F.aggregate("quotas", start, take, lambda a: a["left"]))
        node = halves.select(
            "shard",
            F.posexplode(F.array("left", F.zip_with("quotas", "left", lambda q, k: q - k))).alias("side", "quotas"),
        ).select((F.col("shard") * 2 + F.col("side")).alias("shard"), "quotas")
    return node


def mixing_plan(docs: DataFrame, stages: Stages) -> DataFrame:
    """Where and how often each document enters the mix: a row for each pass, or one without a shard.

    docs: `doc_id`, `source`, `text`. Returns `row` (a number for each row of docs),
    `doc_id`, `source`, `text_key` (hash of the text), `size`, `source_size`, `target`,
    `pass`, `words` (taken in that pass), `shard` and `place` (order within the shard).
    """
    text_key = F.xxhash64("text")
    order = F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), text_key), F.lit(_SEED))
    sized = stages.write(
        "sized",
        docs.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "source", text_key.alias("text_key"),
            n_words(F.col("text")).alias("size"), order.alias("order"),
        ),
    )
    parts = sized.count() // DOCS_PER_PART + 1
    sized = sized.withColumn("part", F.pmod(F.xxhash64("order"), F.lit(parts)))
    by_part = sized.groupBy("source", "part").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = by_part.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    targets = source_targets(by_part.groupBy("source").agg(F.sum("n").alias("source_size")))
    targets = stages.write("targets", targets.withColumn("blocks", F.ceil(F.col("quota") / BLOCK_WORDS)))

    total = targets.agg(F.sum("blocks")).first()[0] or 0
    levels = max(0, math.ceil(math.log2(max(1, total / BLOCKS_PER_SHARD))))
    # One number for each source; the sources are in the order of their ranks.
    quotas = targets.agg(F.array_sort(F.collect_list(F.struct("rank", "blocks"))).alias("q")).select(
        F.col("q.blocks").alias("quotas")
    )
    shares = split_quotas(quotas, levels).select("shard", F.posexplode("quotas").alias("rank", "n"))
    before = Window.partitionBy("rank").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("n").over(before), F.lit(0))
    slots = (
        shares.withColumn("first", first)
        .where("n > 0")
        .select("rank", "shard", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("slot"))
    )

    inside = Window.partitionBy("source", "part").orderBy("order", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    numbered = sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = (
        numbered.alias("d")
        .join(by_part.alias("p"), F.expr("d.source <=> p.source and d.part = p.part"))
        .join(targets.alias("t"), F.expr("d.source <=> t.source"))
        .select(
            "row", "doc_id", "d.source", "text_key", "order", "size", "source_size", "target", "quota", "rank", "blocks",
            (F.col("before") + F.col("inside")).alias("start"),
        )
    )
    begin = F.col("start") + F.col("pass") * F.col("source_size")
    passes = F.filter(
        F.sequence(F.lit(0), F.lit(MOST_PASSES - 1)),
        lambda i: (F.col("size") > 0) & (F.col("start") + i * F.col("source_size") < F.col("quota")),
    )
    taken = placed.select("*", F.explode_outer(passes).alias("pass")).withColumn("begin", begin)
    slot = F.pmod(F.floor(F.col("begin") / BLOCK_WORDS) * F.lit(_STRIDE), F.col("blocks"))
    return (
        taken.withColumn("slot", slot)
        .join(slots, ["rank", "slot"], "left")
        .select(
            "row", "doc_id", "source", "text_key", "size", "source_size", "target", "pass",
            F.when(F.col("pass").isNull(), 0).otherwise(F.least("size", F.col("quota") - F.col("begin"))).alias("words"),
            "shard",
            F.xxhash64("order", "pass").alias("place"),
        )
    )


def mix_sources(docs: DataFrame) -> DataFrame:
    """The training mix: documents repeated or left out so that each source reaches its weight.

    docs: `doc_id`, `source`, `text` and any other columns, which are kept.
    Sources weigh 5, 2 and 1 in order of their names (null last) and share as many
    words as there are; none is taken more than three times over. Returns a row
    for each time a document is taken, with `mix_pass`, `mix_words` and
    `mix_shard`, dealt to shards and shuffled within them. The one document at
    which a source reaches its target is cut there.

    Each source is a stream of documents in random order, cut into blocks. A tree
    of hypergeometric draws deals exact numbers of blocks to the shards, which
    then take disjoint blocks in permuted order. Reruns give the same mix.

    Documents without words are left out. Rows without an id, or with one that others
    have, are taken by themselves; only rows equal in id, source and text are taken
    together. Own columns named like the three added ones are replaced.
    """
    plan = mixing_plan(docs, Stages(docs.sparkSession, "mixing")).where("words > 0")
    plan = plan.dropDuplicates(["doc_id", "source", "text_key", "pass"])
    cut = F.when(F.col("p.words") < F.col("p.size"), first_words(F.col("d.text"), F.col("p.words")))
    added = {"mix_pass": "pass", "mix_words": "words", "mix_shard": "shard"}
    same = F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")) & F.col("d.source").eqNullSafe(F.col("p.source"))
    return (
        docs.alias("d")
        .join(plan.alias("p"), same & (F.xxhash64("d.text") == F.col("p.text_key")))
        .repartition("p.shard")
        .sortWithinPartitions("p.shard", "p.place")
        .select(
            *(F.coalesce(cut, "d.text").alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns if c not in added),
            *(F.col(f"p.{c}").alias(name) for name, c in added.items()),
        )
    )


def mixed_words(docs: DataFrame) -> DataFrame:
    """How many words of each document the mix takes, repeats counted; a row for every row of `docs`."""
    plan = mixing_plan(docs, Stages(docs.sparkSession, "mixing"))
    return (
        plan.groupBy("row", "doc_id", "size", "source_size", "target")
        .agg(F.sum("words").alias("taken"), F.array_sort(F.collect_list("shard")).alias("shards"))
        .select("doc_id", "size", "source_size", "target", "taken", "shards")
    )


def mixed_words_at(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents under `root`, as words taken of each."""
    return mixed_words(read_table(spark, root, "documents"))
