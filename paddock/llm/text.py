"""Vectorised reading of texts inside Arrow tasks.

Texts are handled as one byte array per chunk of rows, so tokenising and
hashing cost a few NumPy passes over the bytes instead of Python work per word.
A chunk holds about half a megabyte of text (or one longer text) and at most
CHUNK_ROWS rows, which bounds a task's memory whatever the batch holds. Tasks
need some dozens of bytes for each byte of a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 2048
WORD = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
CODES, FOLDED_CODES = _CODES, _CODES[_LOWER]
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
_powers = np.ones((2, 1), np.uint64)


def text_chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, bytes and text boundaries of each chunk of a batch; a null text is empty."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1)
        end = min(end, start + CHUNK_ROWS, len(texts))
        bounds = offsets[start : end + 1]
        yield slice(start, end), data[bounds[0] : bounds[-1]], bounds - bounds[0]
        start = end


def powers(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.array([[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64).repeat(max(n, CHUNK_BYTES + 1), axis=1)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash of 64-bit values; span_hashes reads any span from it."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0, : len(values)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each span [begin, end); equal spans have equal hashes wherever they stand."""
    return mix((prefix[end] - prefix[begin]) * powers(len(prefix))[1][begin])


def words(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each word, and the place of each text's first word (one more entry at the end).

    between marks the bytes that separate words, white space by default.
    """
    gap = between[data]
    first, last = ~gap, ~gap
    first[1:] &= gap[:-1]
    last[:-1] &= gap[1:]
    full = bounds[1:] > bounds[:-1]
    heads, tails = bounds[:-1][full], bounds[1:][full] - 1
    first[heads], last[tails] = ~gap[heads], ~gap[tails]
    begin = np.flatnonzero(first)
    return begin, np.flatnonzero(last) + 1, np.searchsorted(begin, bounds)


def arrow_rows(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A batch of the given columns, in the order of the schema."""
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def blocks_for(docs: DataFrame, block_bytes: int, text: str = "text") -> int:
    """How many blocks of about block_bytes of text the documents fill (one at least)."""
    total = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    return max(1, -(-total // block_bytes))
