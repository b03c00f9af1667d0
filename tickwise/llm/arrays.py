"""Texts as flat NumPy arrays inside Spark tasks.

Arrow hands a task its rows in batches.  The functions here view the text
column of a batch as one byte array with row offsets and find words, word
hashes and n-gram hashes for all its rows at once, so no Python loop runs per
word.  Work is cut into pieces of about a megabyte to bound memory; a longer
single text is one piece.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
PIECE_ROWS = 4096

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# Polynomial hashing modulo 2**64: one random word per byte value, an odd base.
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.Generator(np.random.PCG64(20240229)).integers(0, 2**64, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets): runs of rows with about ``limit`` bytes of text.

    ``bytes[offsets[i]:offsets[i + 1]]`` is the UTF-8 text of row i; a null
    text is empty.
    """
    for batch in batches:
        text = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "")
        text = text.cast(pa.large_string())
        _, ends, data = text.buffers()
        n = len(text)
        if not n:
            continue
        ends = np.frombuffer(ends, np.int64)[text.offset:text.offset + n + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        at = 0
        while at < n:
            to = int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1
            to = min(max(to, at + 1), at + PIECE_ROWS, n)
            yield (batch.slice(at, to - at), data[ends[at]:ends[to]],
                   ends[at:to + 1] - ends[at])
            at = to
    give_back_memory()


def text_runs(batches: Iterator[pa.RecordBatch], space: np.ndarray, column: str = "text", limit: int = PIECE_BYTES
              ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, bool]]:
    """``pieces`` for work on words: (rows, bytes, offsets, more), where a long text comes in runs.

    A text over ``limit`` bytes is cut in front of bytes in ``space``, so no word is split; ``more``
    says that further runs of the same row follow.
    """
    for rows, data, offsets in pieces(batches, column, limit):
        at = 0
        while len(data) - at > limit:
            after = data[at + limit:]
            step = next((i + int(np.argmax(space[after[i:i + limit]])) for i in range(0, len(after), limit)
                         if space[after[i:i + limit]].any()), None)
            if step is None:
                break
            yield rows, data[at:at + limit + step], np.array([0, limit + step]), True
            at += limit + step
        yield rows, data[at:], offsets if at == 0 else np.array([0, len(data) - at]), False


def give_back_memory() -> None:
    """Return freed memory to the system: a Python worker outlives its task and waits for others."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _grown(name: str, factor: int, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` gives the hash of any stretch of bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _grown("up", _BASE, len(data)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte stretches [start, end), equal for equal content."""
    down = _grown("down", pow(_BASE, -1, 2**64), len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start])


def word_spans(data: np.ndarray, offsets: np.ndarray,
               space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, words per row) of the maximal runs of bytes outside ``space``."""
    inside = ~space[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return start, end, np.diff(np.searchsorted(start, offsets))


def ngram_hash(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` neighbouring word hashes (len(words) - n + 1 of them)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[i:len(words) - n + 1 + i]
    return mix(out ^ np.uint64(n))
