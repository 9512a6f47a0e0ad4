"""Insulting words: lists for a few languages, and lexicons learned from labelled texts in any language."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shopfloor.llm.staging import Stages, has_table, read_table

#: Insults in English, German, French and Spanish that are rarely meant otherwise in any of them.
INSULTS = """
asshole bastard bitch cretin dumbass fuck fucker fucking idiot idiotic idiots imbecile jerk moron moronic morons scum
scumbag stupid shit
abschaum arschloch arschlöcher drecksau dreckskerl dummkopf fotze hurensohn hurensöhne idioten idiotin idiotisch
missgeburt scheißkerl schlampe schwachkopf vollidiot vollidioten wichser
abruti abrutis bâtard connard connards connasse crétin crétins débile débiles enculé enculés idiote imbécile imbéciles
ordure salaud salauds salope salopes
bastardo cabrón cabrones estúpida estúpido estúpidos gilipollas idiotas imbécil imbéciles malparido pendejo pendejos
subnormal zorra
""".split()
#: Words that insult in most uses, but not in all.
MILD_INSULTS = """
clown clowns crap creep damn dirt disgusting dumb failure filth filthy fool fools garbage hate hateful hideous
horrible kill loser losers nasty pathetic pig pigs rat rats repulsive rotten sick sucks trash ugly useless vermin vile
worthless
abscheulich dumm dumme dummer ekelhaft erbärmlich hässlich nutzlos scheiße verlierer widerlich wertlos
dégoûtant dégoûtante merde minable minables moche nulle pathétique pitoyable répugnant stupide stupides
asqueroso asquerosa basura inútil inútiles mierda patético patética payaso payasos repugnante tonta tonto tontos
""".split()

#: Labelled documents to learn from, chosen by a hash of their ids.
LABELLED_DOCS = 20_000
#: Words and beginnings of words that are learned as insulting, at most.
LEXICON_SIZE = 1_000
#: Toxic documents that must use a word before it is learned, and how much rarer it must be in others.
LEAST_DOCS, LEAST_ODDS = 5, 5.0
#: Lengths of the beginnings by which inflected forms are recognised.
BEGINNINGS = range(4, 9)
#: Parts of the labelled documents. The words by which one part is measured are learned from the others, and the chances
#: are calibrated on the last part, which the trees have not seen.
PARTS = 3

WORD = re.compile(r"[^\W\d_]+")
Lexicon = dict[str, float]


def units_of(word: str) -> list[str]:
    """A word and its beginnings, which are marked by a hyphen."""
    return [word, *[f"{word[:n]}-" for n in BEGINNINGS if n <= len(word)]]


def _count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents use a unit, by part and label, for every group of texts."""
    for batch in batches:
        counts = Counter()
        for text, part, toxic in zip(*(c.to_pylist() for c in batch.columns)):
            units = {u for w in set(WORD.findall((text or "").lower())) for u in units_of(w)}
            counts.update((u, part, toxic) for u in units)
        if counts:
            units, parts, labels = zip(*counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(units), pa.array(parts, pa.int32()), pa.array(labels, pa.int32()), pa.array(counts.values(), pa.int64())],
                names=["unit", "part", "toxic", "n"],
            )


def labelled_parts(labels: DataFrame) -> DataFrame:
    """`doc_id`, `toxic` and `part` of a bounded number of labelled documents; both labels are spread over all parts.

    A document that is labelled more than once counts as toxic if any label says so.
    """
    known = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(LABELLED_DOCS)
    )
    dealt = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    return known.withColumn("part", (F.row_number().over(dealt) % PARTS).cast("int"))


def learn_lexicons(
    examples: DataFrame, least_docs: int = LEAST_DOCS, least_odds: float = LEAST_ODDS, beginnings: bool = True
) -> list[Lexicon]:
    """Lexicons from `text`, `part` and `toxic` of examples.

    For each part the lexicon learned without it, and last the one learned from all.

    A unit's weight is the logarithm of how many times as often toxic documents use it.
    """
    sizes = {(r["part"], r["toxic"]): r["count"] for r in examples.groupBy("part", "toxic").count().collect()}
    counts = (
        examples.select(F.col("text").cast("string"), "part", "toxic")
        .mapInArrow(_count_units, "unit string, part int, toxic int, n long")
        .where(F.lit(beginnings) | ~F.endswith("unit", F.lit("-")))
        .groupBy("unit")
        .agg(
            *[
                F.coalesce(F.sum(F.when((F.col("part") == part) & (F.col("toxic") == toxic), F.col("n"))), F.lit(0)).alias(f"n{part}{toxic}")
                for part in range(PARTS)
                for toxic in (0, 1)
            ]
        )
    )
    choices = []
    for without in range(PARTS + 1):
        rest = [p for p in range(PARTS) if p != without]
        bad, good = (sum((F.col(f"n{p}{toxic}") for p in rest), F.lit(0)) for toxic in (1, 0))
        n_bad, n_good = (sum(sizes.get((p, toxic), 0) for p in rest) for toxic in (1, 0))
        odds = (bad + 0.5) / (n_bad + 1) / ((good + 0.5) / (n_good + 1))
        choices.append(F.when((bad >= least_docs) & (odds >= least_odds), F.struct((bad * F.log(odds)).alias("order"), F.log(odds).alias("weight"))))
    # One pass counts for all lexicons; each takes the units that tell most documents apart.
    counted = Stages(examples.sparkSession, "toxic-words").write(
        "chosen", counts.select("unit", *[c.alias(f"c{i}") for i, c in enumerate(choices)]).where(F.coalesce(*[f"c{i}" for i in range(PARTS + 1)]).isNotNull())
    )
    return [
        {
            r["unit"]: r["weight"]
            for r in counted.where(F.col(f"c{i}").isNotNull())
            .select("unit", F.col(f"c{i}.weight").alias("weight"), F.col(f"c{i}.order").alias("order"))
            .orderBy(F.desc("order"), "unit")
            .limit(LEXICON_SIZE)
            .collect()
        }
        for i in range(PARTS + 1)
    ]


def is_held_out(doc_id: str) -> Column:
    """A third of all ids, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def learnable_labels(spark: SparkSession, root: str) -> DataFrame | None:
    """The labels under `root` without those of the held-out third, or None where there is no such table."""
    return read_table(spark, root, "labels").where(~is_held_out("doc_id")) if has_table(spark, root, "labels") else None
