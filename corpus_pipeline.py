"""The corpus pipeline: from raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps; run()
writes every stage's result and reads it back as the next one's input. The first
stage gives each row a key, by which the others tell rows apart that repeat an id
or have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopfloor.llm.decontamination import remove_benchmark_passages
from shopfloor.llm.insults import learnable_labels
from shopfloor.llm.line_duplicates import drop_shared_lines
from shopfloor.llm.mixing import mix_sources
from shopfloor.llm.near_duplicates import near_duplicates
from shopfloor.llm.quality import QualityModel
from shopfloor.llm.staging import Stages, read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_keys(docs: DataFrame) -> DataFrame:
    """The documents with a `row_key` each: their id, or a number of its own for a row whose id is null or repeated.

    The numbers depend on how rows are dealt to tasks, so the result must be written before it is read twice.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("repeated_id")).where("repeated_id is not null")
    repeated = ids.groupBy("repeated_id").agg(F.count("*").alias("n")).where("n > 1").select("repeated_id")
    repeated = Stages(docs.sparkSession, "corpus-keys").write("repeated", repeated)
    doc_id = F.col("doc_id").cast("long")
    own = F.xxhash64(F.lit("row"), F.monotonically_increasing_id())
    return docs.join(repeated, doc_id == F.col("repeated_id"), "left").select(
        *COLUMNS, F.when(doc_id.isNotNull() & F.col("repeated_id").isNull(), doc_id).otherwise(own).alias("row_key")
    )


def _by_key(docs: DataFrame) -> DataFrame:
    """The documents as operators take them, with the key for an id."""
    return docs.withColumn("doc_id", F.col("row_key"))


def _with_texts(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The documents with new texts; those without one are gone."""
    return (
        docs.drop("text", "n_chars")
        .join(texts.select(F.col("doc_id").alias("row_key"), "text"), "row_key")
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .select(*COLUMNS, "row_key")
    )


def keep_sound(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _with_keys(QualityModel(docs, learnable_labels(spark, sf_dir)).keep(docs.select(*COLUMNS)))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _with_texts(docs, drop_shared_lines(_by_key(docs)))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    kept = near_duplicates(_by_key(docs)).where("kept").select(F.col("doc_id").alias("row_key"))
    return docs.join(kept, "row_key", "left_semi").select(*COLUMNS, "row_key")


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _with_texts(docs, remove_benchmark_passages(_by_key(docs), read_table(spark, sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    mixed = mix_sources(_by_key(docs.withColumn("own_id", F.col("doc_id"))))
    return mixed.withColumn("doc_id", F.col("own_id")).drop("own_id", "row_key")


STAGES = [
    ("quality classifier", keep_sound),
    ("line dedup", drop_lines),
    ("near dedup", keep_one_copy),
    ("decontamination", cut_benchmark),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of all documents under `sf_dir`."""
    stages = Stages(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = stages.write(f"stage-{i}", stage(spark, docs, sf_dir))
        if i:
            stages.drop(f"stage-{i - 1}")
    return docs
