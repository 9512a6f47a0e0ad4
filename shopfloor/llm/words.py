"""Words, word shingles and their hashes, computed over whole blocks of text with numpy.

Texts are handled as UTF-8 bytes: ASCII white space separates words, A-Z is
lower-cased, and every other byte belongs to its word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Bytes of text hashed at a time; keeps temporary arrays at a few tens of MB however long a text is.
BLOCK_BYTES = 1 << 20

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_random = np.random.RandomState(20240501)
_BYTE_VALUE = _random.randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64) | np.uint64(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_BYTE_VALUE[_WHITE] = 0
_PLACE = _random.randint(1, 2**63 - 1, SHINGLE_WORDS, dtype=np.int64).astype(np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one-to-one."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _block_word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word of a block that cuts no word."""
    white = _WHITE[data]
    edge = np.empty(len(data), dtype=bool)
    edge[0] = not white[0]
    np.greater(white[:-1], white[1:], out=edge[1:])
    starts = np.flatnonzero(edge)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    body = data[starts[0] :]
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(len(body)) - np.repeat(starts - starts[0], spans)
    value = _BYTE_VALUE[body]
    # White space after a word has value 0, so its place does not matter.
    place[value == 0] = 0
    value = value * _powers(int(place.max()) + 1)[place]
    return mix(np.add.reduceat(value, starts - starts[0])), starts


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words begin (one more than texts)."""
    joined = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    hashes, starts, at = [], [], 0
    while at < len(joined):
        end = min(at + BLOCK_BYTES, len(joined))
        while end < len(joined) and not _WHITE[joined[end - 1]]:
            white = np.flatnonzero(_WHITE[joined[end : end + BLOCK_BYTES]])
            end = end + int(white[0]) + 1 if len(white) else min(end + BLOCK_BYTES, len(joined))
        h, s = _block_word_hashes(joined[at:end])
        hashes.append(h)
        starts.append(s + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Each text's distinct hashes of five successive words, sorted; fewer words make one shingle, none an empty set."""
    words, begins = word_hashes(texts)
    if len(words) >= SHINGLE_WORDS:
        n = len(words) - SHINGLE_WORDS + 1
        every = np.zeros(n, dtype=np.uint64)
        for i in range(SHINGLE_WORDS):
            every += words[i : i + n] * _PLACE[i]
        every = mix(every)
    out = []
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            own = np.sort(every[a : b - SHINGLE_WORDS + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        elif b > a:
            short = (words[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([short], dtype=np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def text_blocks(texts: Iterable[bytes | None], most: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Successive groups of texts of about `most` bytes together; null counts as empty."""
    group, size = [], 0
    for t in texts:
        group.append(t or b"")
        size += len(group[-1])
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


def small_batches(batches: Iterable[pa.RecordBatch], most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `most` bytes of text, so that what is made of them stays small too."""
    for batch in batches:
        size = np.zeros(len(batch), dtype=np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
                size += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size) // most
        cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(batch)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)
