"""Compact fingerprints of texts whose agreement estimates how many word shingles two texts share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from shopfloor.llm.staging import read_table
from shopfloor.llm.words import mix, shingle_sets, small_batches, text_blocks

BINS = 256
#: Bits kept of each bin's minimum. Two unlike minima agree in them by chance once in 16.
BITS = 4
_CHANCE = 2.0**-BITS


def bins_of(texts: list[bytes]) -> np.ndarray:
    """The low bits of each text's 256 bins; -1 throughout for a text without words.

    Every shingle is hashed once and falls into one bin, which keeps its least
    hash. An empty bin borrows from a bin picked by hashing its own number and the
    attempt, until it meets one that was filled: the same bins for every text.
    """
    sets = shingle_sets(texts)
    every = np.concatenate(sets)
    home = np.repeat(np.arange(len(sets)), [len(s) for s in sets]) * BINS + (every >> np.uint64(56)).astype(np.int64)
    first = np.append(True, home[1:] != home[:-1]) if len(home) else np.zeros(0, dtype=bool)
    least, filled = np.zeros(len(sets) * BINS, dtype=np.uint64), np.zeros(len(sets) * BINS, dtype=bool)
    least[home[first]], filled[home[first]] = every[first], True
    least, filled = least.reshape(len(sets), BINS), filled.reshape(len(sets), BINS)
    rows, bins = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while len(rows):
        attempt += 1
        source = (mix(np.arange(BINS, dtype=np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)).astype(np.int64)
        found = filled[rows, source[bins]]
        least[rows[found], bins[found]] = least[rows[found], source[bins[found]]]
        rows, bins = rows[~found], bins[~found]
    # The bin's number is mixed in, so that a minimum lent to many bins does not agree by chance in all of them at once.
    bits = mix(least + np.arange(BINS, dtype=np.uint64)) & np.uint64((1 << BITS) - 1)
    return np.where(filled.any(axis=1)[:, None], bits.astype(np.int8), np.int8(-1))


def pack(bins: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal digits, one for each bin; empty for texts without words."""
    digits = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)
    return ["" if row[0] < 0 else digits[row].tobytes().decode() for row in bins]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common shingles, without the agreement that chance brings."""
    same = ((a == b).mean(axis=1) - _CHANCE) / (1 - _CHANCE)
    return np.clip(same, 0.0, 1.0)


def fingerprint_texts(
    df: DataFrame,
    key: str,
    texts: dict[str, str],
    near: dict[str, tuple[str, str]],
    keep: dict[str, tuple[Column, str]] | None = None,
) -> DataFrame:
    """Fingerprints of one or more text columns, and how alike they are.

    texts: name of each fingerprint and the column it is made of; near: name of
    each likeness (0 to 1) and the two fingerprints it compares; keep: further
    columns, each an expression and its type. Returns the key (a number) and these
    columns for every row. Null texts count as empty; texts
    without words are alike with each other and with nothing else.
    """
    names, keep = list(texts), keep or {}
    kept_names = list(keep)

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            own = {
                name: np.concatenate(
                    [bins_of(g) for g in text_blocks(batch.column(i).cast(pa.binary()).to_pylist())] or [np.empty((0, BINS), np.int8)]
                )
                for i, name in enumerate(names, 1)
            }
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    *(batch.column(1 + len(names) + i) for i in range(len(kept_names))),
                    *(pa.array(pack(own[name]), pa.string()) for name in names),
                    *(pa.array(likeness(own[a], own[b]), pa.float64()) for a, b in near.values()),
                ],
                names=[key, *kept_names, *names, *near],
            )

    columns = [f"`{key}` long", *(f"`{n}` {kind}" for n, (_, kind) in keep.items()), *(f"`{n}` string" for n in names), *(f"`{n}` double" for n in near)]
    kept = [value.cast(kind).alias(f"kept_{i}") for i, (value, kind) in enumerate(keep.values())]
    return df.select(df[key].cast("long"), *(df[c] for c in texts.values()), *kept).mapInArrow(
        fingerprint, ", ".join(columns)
    )


def fingerprint_documents_at(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document under `root`."""
    return fingerprint_texts(read_table(spark, root, "documents"), "doc_id", {"fingerprint": "text"}, {})
