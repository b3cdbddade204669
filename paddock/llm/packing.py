"""Packing tokenised documents into sequences of fixed length.

Only how many pieces have each length matters for a packing, and there are at
most ``capacity`` lengths, so the plan is made from that histogram: a list of
recipes (lengths that share a sequence, and how often). For each gap the plan
looks up one, two or three lengths that fill it exactly, as far as pieces of
them are left, and puts the best-fitting length in where none do. The pieces
then find their sequences in parallel by their rank among pieces of the same
length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.text import arrow_rows
from paddock.session import scratch_path

CAPACITY = 2048
RANK_ROWS = 200_000
#: White space as the tokenizer's split pattern has it.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Parts of a text between which its tokens never reach: words, signs between them, and white space.
_PARTS = re.compile(rf"'[^\W_]+| ?[^\W_]+| ?(?:[^{_WHITE}\w]+|_+)+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
_CACHED_PARTS = 400_000
#: Characters of text whose new words are encoded together.
_TEXT_CHARS = 1 << 20
_encoders: dict[int, "_WordTokens"] = {}

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids_crc32", pa.int64())])


class _WordTokens:
    """Token ids of words with their leading space, remembered as little-endian 32-bit integers.

    Words not met again for long are dropped; a lookup moves a word on to the
    new generation.
    """

    def __init__(self, model: bytes):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(model)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, parts: set[str]) -> None:
        """Make sure that all parts are known."""
        if len(self.known) > _CACHED_PARTS:
            self.known, self.older = {}, self.known
        missing = parts.difference(self.known)
        self.known.update((part, self.older[part]) for part in missing.intersection(self.older))
        new = list(missing.difference(self.older))
        self.known.update(zip(new, self.encode(new)))


def encode_texts(model: bytes, texts: list[str]) -> Iterator[bytes]:
    """Token ids of each text as little-endian 32-bit integers, with a closing id 0.

    The tokenizer never joins characters across the ends of a word, so the ids
    of a word with its leading space can be kept and reused. Texts that spell
    out a special token are encoded whole.
    """
    key = zlib.crc32(model)
    if key not in _encoders:
        _encoders[key] = _WordTokens(model)
    words, end, start = _encoders[key], bytes(4), 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and size < _TEXT_CHARS:
            size += len(texts[stop])
            stop += 1
        own = [None if words.special.search(text) else _PARTS.findall(text) for text in texts[start:stop]]
        words.learn({part for parts in own if parts for part in parts})
        for text, parts in zip(texts[start:stop], own):
            yield (words.encode([text])[0] if parts is None else b"".join([words.known[part] for part in parts])) + end
        start = stop


def token_pieces(docs: DataFrame, model: bytes, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each document; the first piece takes the odd rest.

    A null or empty text is one piece that holds only the closing id.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   encode_texts(model, [t or "" for t in batch.column("text").to_pylist()])):
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            if rows:
                yield arrow_rows(PIECES, *zip(*rows))

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


class _Complements:
    """Lengths still available, and the one, two or three of them that sum to a gap."""

    def __init__(self, counts: np.ndarray):
        self.left, self.size = counts.copy(), len(counts)
        self.index()

    def index(self) -> None:
        """Sums of two available lengths; later a superset, as lengths run out."""
        there = (self.left > 0).astype(np.float64)
        self.pairs = np.convolve(there, there)[: self.size] > 0
        self.indexed = int(there.sum())

    def pair(self, gap: int, left: np.ndarray) -> tuple[int, ...]:
        a = np.arange(gap - 1, (gap - 1) // 2, -1)
        fits = a[(left[a] > 0) & (left[gap - a] > (a == gap - a))]
        return (int(fits[0]), gap - int(fits[0])) if len(fits) else ()

    def exact(self, gap: int, left: np.ndarray) -> tuple[int, ...]:
        """The fewest lengths that fill the gap exactly, the largest first; empty if none do."""
        if left[gap] > 0:
            return (gap,)
        if found := self.pair(gap, left):
            return found
        a = np.arange(gap - 2, 0, -1)
        for x in a[(left[a] > 0) & self.pairs[gap - a]]:
            left[x] -= 1
            found = self.pair(gap - int(x), left)
            left[x] += 1
            if found:
                return int(x), *found
        return ()


def packing_recipes(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Recipes (lengths in a sequence, number of sequences) that use up counts[length] pieces of each length."""
    lengths, recipes = _Complements(counts), []
    left = lengths.left
    while (there := np.flatnonzero(left)).size:
        if there.size < 0.9 * lengths.indexed:
            lengths.index()
        chosen, gap, free = [int(there[-1])], len(counts) - 1 - int(there[-1]), left.copy()
        free[chosen[0]] -= 1
        while gap:
            if found := lengths.exact(gap, free):
                chosen += found
                break
            fits = np.flatnonzero(free[: gap + 1])
            if not fits.size:
                break
            chosen.append(int(fits[-1]))
            free[fits[-1]] -= 1
            gap -= int(fits[-1])
        used = Counter(chosen)
        times = min(int(left[x]) // n for x, n in used.items())
        for x, n in used.items():
            left[x] -= n * times
        recipes.append((tuple(chosen), times))
    return recipes


def _slots(recipes: list[tuple[tuple[int, ...], int]], capacity: int) -> np.ndarray:
    """For each place in a recipe: length, first rank, first sequence and offset, by length and rank."""
    used, rows, sequence = np.zeros(capacity + 1, np.int64), [], 0
    for chosen, times in recipes:
        offset = 0
        for x in chosen:
            rows.append((x, used[x], sequence, offset))
            used[x] += times
            offset += x
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a sequence and an offset; pieces is read twice and should be a written table.

    Pieces of one length are ranked in parts of about RANK_ROWS rows, so that a
    length that most documents share does not meet in one task.
    """
    found = pieces.groupBy("length").count().collect()  # at most one row for each length
    counts = np.zeros(capacity + 1, np.int64)
    for row in found:
        counts[row["length"]] = row["count"]
    slots = _slots(packing_recipes(counts), capacity)
    parts = int(counts.max() // RANK_ROWS + 1)
    spread = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    by_length = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = spread.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(by_length), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = spread.withColumn("rank", F.row_number().over(within) - 1).join(firsts, ["length", "part"])
    ranked = ranked.select(*PIECES.names, (F.col("rank") + F.col("first")).alias("rank"))
    out = pa.schema([*PIECES, ("sequence_id", pa.int64()), ("offset", pa.int64())])
    key = slots[:, 0] << 44 | slots[:, 1]

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            slot = slots[np.searchsorted(key, length << 44 | rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])], schema=out)

    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise documents and pack them; the tokenizer is byte_bpe_50k.json of the folder (TOKENIZER_DIR by default)."""
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        model = file.read()
    path = scratch_path(docs.sparkSession, "pieces")
    token_pieces(docs, model, capacity).write.parquet(path)
    return pack_pieces(docs.sparkSession.read.parquet(path), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of a folder into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
