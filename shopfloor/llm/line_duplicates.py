"""Removal of lines that many documents share, by probing sharded perfect-hash indexes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopfloor.llm import perfect_hash
from shopfloor.llm.staging import Stages, read_table

#: Shorter lines are never removed (code points, without surrounding white space).
LINE_CHARS = 40
#: Lines found in fewer documents stay.
LINE_DOCS = 5
#: Keys in one shard's index: about half a MB of arrays.
KEYS_PER_SHARD = 20_000
#: Lines that probe one copy of a shard's index; a shard with more of them gets more copies.
PROBES_PER_COPY = 200_000

_SPACES = b"\t\n\x0b\x0c\r "


def line_key(line: bytes) -> int | None:
    """Signed 64-bit hash of a line without surrounding white space and case (A-Z); null if it is short."""
    line = line.strip(_SPACES)
    if len(line) < LINE_CHARS or (not line.isascii() and len(line.decode()) < LINE_CHARS):
        return None
    return int.from_bytes(hashlib.blake2b(line.lower(), digest_size=8).digest(), "big", signed=True)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct line keys."""
    for batch in batches:
        ids, keys = [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            own = {line_key(line) for line in (text or b"").split(b"\n")} - {None}
            ids += [doc_id] * len(own)
            keys += own
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.int64())], names=["doc_id", "key"])


def _index(shard: pd.DataFrame) -> pd.DataFrame:
    """A shard's index: the hash's bit maps, and at each key's place its fingerprint, count and last document."""
    keys = shard["key"].to_numpy().view(np.uint64)
    levels = perfect_hash.build(keys)
    at = perfect_hash.places(levels, keys)
    arrays = []
    for column in ("key", "docs", "last_id"):
        array = np.empty(len(keys), dtype=np.int64)
        array[at] = shard[column].to_numpy()
        arrays.append(array.tobytes())
    return pd.DataFrame({"shard": [shard["shard"].iloc[0]], "levels": [[x.tobytes() for x in levels]], "arrays": [arrays]})


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines to drop, from rows in which each copy of an index comes before the lines that probe it."""
    levels, arrays = [], []
    for batch in batches:
        ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
        heads = np.flatnonzero(batch.column(1).to_numpy() == 0)
        for a, b in zip([0, *heads], [*heads, len(ids)]):
            if a in heads:
                levels = [np.frombuffer(x, np.uint8) for x in batch.column(4)[int(a)].as_py()]
                arrays = [np.frombuffer(x, np.int64) for x in batch.column(5)[int(a)].as_py()]
                a += 1
            if b <= a or not arrays:
                continue
            own_ids, own = ids[a:b].astype(np.int64), keys[a:b].astype(np.int64)
            at = perfect_hash.places(levels, own.view(np.uint64))
            fingerprints, docs, last = (x[at] for x in arrays)
            drop = (at >= 0) & (fingerprints == own) & (docs >= LINE_DOCS) & (last != own_ids)
            yield pa.RecordBatch.from_arrays([pa.array(own_ids[drop]), pa.array(own[drop])], names=["doc_id", "key"])


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, lines, dropped = [], [], []
        for text, keys in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
            own = (text or b"").split(b"\n")
            rest = [x for x in own if line_key(x) not in keys] if (keys := set(keys or ())) else own
            kept.append(b"\n".join(rest))
            lines.append(len(own))
            dropped.append(len(own) - len(rest))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(kept, pa.binary()).cast(pa.string()),
                pa.array(lines, pa.int64()),
                pa.array(dropped, pa.int64()),
            ],
            names=["doc_id", "text", "n_lines", "n_dropped"],
        )


def _spread(key: Column, n: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n))


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """Drop lines of 40 or more characters found in five or more documents, but for the last document holding them.

    docs: `doc_id` and `text`; other columns are ignored. Lines are compared
    without surrounding white space and without the case of A-Z. Returns
    `doc_id`, `text` without the dropped lines, `n_lines` (before) and
    `n_dropped` for every row.

    The distinct keys of frequent lines are dealt to shards. Each shard is a
    minimal perfect hash that leads to compact arrays of fingerprints, counts and
    last documents. Lines meet the arrays shard by shard; a shard that many lines
    probe, as one very common line makes it, is copied to several tasks.

    Null and empty texts are one empty line. Rows without an id are returned
    whole and don't count. Rows that repeat an id count once each.
    """
    spark = docs.sparkSession
    stages = Stages(spark, "line-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = stages.write("lines", texts.where("doc_id is not null").mapInArrow(_keys, "doc_id long, key long"))
    shared = lines.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_id"))
    shared = stages.write("shared", shared.where(F.col("docs") >= LINE_DOCS))

    n_keys, n_probes = shared.count(), lines.count()
    shards = n_keys // KEYS_PER_SHARD + 1
    copies = n_probes // (shards * PROBES_PER_COPY) + 1
    # One line may make up a third of all, so every shard has the copies that would take.
    copies = max(copies, n_probes // (3 * PROBES_PER_COPY) + 1)
    index = (
        shared.withColumn("shard", _spread(F.col("key"), shards))
        .groupBy("shard")
        .applyInPandas(_index, "shard long, levels array<binary>, arrays array<binary>")
        .select(
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"),
            "shard", F.lit(0).alias("is_line"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("key"),
            "levels", "arrays",
        )
    )
    probes = lines.select(
        _spread(F.col("doc_id"), copies).cast("int").alias("copy"),
        _spread(F.col("key"), shards).alias("shard"),
        F.lit(1).alias("is_line"), "doc_id", "key",
        F.lit(None).cast("array<binary>").alias("levels"), F.lit(None).cast("array<binary>").alias("arrays"),
    )
    place = F.struct("shard", "copy")
    dropped = (
        index.union(probes)
        .withColumn("place", F.xxhash64(place))
        .repartition(shards * copies, "place")
        .sortWithinPartitions("place", "is_line")
        .select("place", "is_line", "doc_id", "key", "levels", "arrays")
        .mapInArrow(_probe, "doc_id long, key long")
        .groupBy("doc_id")
        .agg(F.collect_set("key").alias("dropped"))
    )
    return (
        texts.join(dropped, "doc_id", "left")
        .select("doc_id", "text", "dropped")
        .mapInArrow(_strip, "doc_id long, text string, n_lines long, n_dropped long")
    )


def drop_shared_lines_at(spark: SparkSession, root: str) -> DataFrame:
    """What dropping shared lines leaves of all documents under `root`, as counts and a digest of each text."""
    kept = drop_shared_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
