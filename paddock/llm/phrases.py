"""Mining of phrases whose words occur together more often than apart.

Every word begins a suffix: itself and up to four words after it. Suffixes are
routed by their leading words into ranges that follow each other, so that
suffixes with the same beginning meet in one task, and a beginning that much of
the text shares spreads over several. There a multikey three-way quicksort
splits the pointers to the suffixes by their first word, those with an equal
one by their second, and so on; the size of each equal part is the count of a
phrase, and parts too small to hold a frequent phrase are left unsorted.

Most suffixes never get that far. A table of counts by hash tells which words and
pairs may be frequent, a second one which longer runs of such pairs, and a suffix
is cut where its beginning cannot be frequent any more. A table has a fixed size,
but its counts are never too small, so nothing frequent is lost, however full it is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.text import FOLDED_CODES, blocks_for, mix, prefix_hashes, span_hashes, text_chunks, words
from paddock.session import scratch_path

LONGEST = 5
#: Suffixes sorted by one task, and suffixes that a task gathers before it counts equal ones together.
RANGE_ROWS, GATHERED_ROWS = 400_000, 1_000_000
#: Text from which one task lists suffixes, where that keeps all cores busy.
TASK_TEXT = 1 << 27
#: The table of counts has blocks of 65,536 places, one for each BLOCK_TEXT bytes of text up to MOST_BLOCKS.
BLOCK, BLOCK_TEXT, MOST_BLOCKS = 1 << 16, 1 << 20, 512

WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]
KEYS = ["lang", *WORDS]

#: Bytes that end a piece of text, and bytes between words.
_ENDS, _GAPS = np.zeros(256, bool), np.zeros(256, bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS[[0x20, 0x09]] = True
_GAPS |= _ENDS
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Words:
    """The words of a chunk of texts, with their language and hash."""

    def __init__(self, langs: pa.DictionaryArray, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.begin, self.end, first = words(data, bounds, _GAPS)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        self.lang = langs.indices.to_numpy()[text]
        piece = np.cumsum(_ENDS[data], dtype=np.int32)[self.begin]
        self.joined = np.zeros(len(text), bool)  # whether the next word follows in the same piece
        self.joined[:-1] = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])
        seeds = np.array([zlib.crc32(lang.encode()) for lang in langs.dictionary.to_pylist()], np.uint64)
        self.hash = mix(span_hashes(prefix_hashes(FOLDED_CODES[data]), self.begin, self.end) + seeds[self.lang])

    def beginnings(self, tables: list[np.ndarray], longest: int = LONGEST) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each number of words up to the longest: where a beginning of that length may be frequent, and its hash."""
        ahead = lambda values, k: np.append(values[k:], np.zeros(min(k, len(values)), values.dtype))
        fits, run, pairs = np.ones(len(self.hash), bool), self.hash, self.joined
        for k in range(longest):
            if k:
                fits, run = fits & ahead(pairs, k - 1), mix(run * np.uint64(3) + ahead(self.hash, k))
            if len(tables) > (k > 1):
                bits = tables[k > 1]
                place = run % np.uint64(len(bits) * 8)
                fits = fits & (bits[place >> np.uint64(3)] << (place & np.uint64(7)).astype(np.uint8) & 128).astype(bool)
            if k == 1:
                pairs = fits
            yield fits, run

    def texts(self) -> pa.Array:
        """The words themselves, in lower case."""
        edges = np.zeros(len(self.data) + 1, np.int8)
        edges[self.begin] += 1
        edges[self.end] -= 1
        inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
        offsets = np.concatenate([[0], np.cumsum(self.end - self.begin)]).astype(np.int32)
        return pa.StringArray.from_buffers(len(self.begin), pa.py_buffer(offsets), pa.py_buffer(_LOWER[self.data[inside]]))


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, _Words]]:
    """Languages and words of each chunk of a batch that has any word."""
    for rows, data, bounds in text_chunks(batch):
        langs = batch.column("lang").slice(rows.start, rows.stop - rows.start).dictionary_encode()
        found = _Words(langs, data, bounds)
        if len(found.begin):
            yield langs.dictionary, found


def _frequent_places(docs: DataFrame, least: int, blocks: int, tables: list[np.ndarray]) -> np.ndarray:
    """A bit for each place of the next table: whether beginnings hashed to it occur at least ``least`` times.

    The first table counts words and pairs, the second longer beginnings. Tasks
    send their counts in blocks, as places and counts of at most ``least``; the
    bits, 4 MB at most, come to the driver.
    """
    shortest, longest = (3, LONGEST) if tables else (1, 2)
    kind = np.min_scalar_type(least)

    def count(batches):
        counts = np.zeros(blocks * BLOCK, np.uint32)
        for batch in batches:
            for _, found in _chunks(batch):
                for fits, run in list(found.beginnings(tables, longest))[shortest - 1 :]:
                    np.add.at(counts, run[fits] % np.uint64(len(counts)), 1)
        for block, own in enumerate(counts.reshape(blocks, BLOCK)):
            places = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([places.astype(np.uint16).tobytes()]),
                 pa.array([np.minimum(own[places], least).astype(kind).tobytes()])], ["block", "places", "counts"])

    def add(batches):
        totals = {}
        for batch in batches:
            for block, places, counts in zip(*(column.to_pylist() for column in batch.columns)):
                totals.setdefault(block, np.zeros(BLOCK, np.int64))[np.frombuffer(places, np.uint16)] += np.frombuffer(counts, kind)
        for block, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([np.packbits(total >= least).tobytes()])], ["block", "bits"])

    parts = docs.mapInArrow(count, "block long, places binary, counts binary")
    found = parts.repartition(min(blocks, 64), "block").mapInArrow(add, "block long, bits binary").collect()
    bits = np.zeros((blocks, BLOCK // 8), np.uint8)
    for block, own in found:
        bits[block] = np.frombuffer(own, np.uint8)
    return bits.ravel()


def _counted(tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables).group_by(KEYS).aggregate([("n", "sum")]).rename_columns([*KEYS, "n"])


def _suffixes(docs: DataFrame, least: int) -> DataFrame:
    """Suffixes that may begin with a frequent phrase, and how often a task met each.

    A row without words counts all words of its language. Most tasks meet most
    frequent phrases, so small parts of the input are read by one task together:
    it reports a phrase once for all of them.
    """
    text, tables = blocks_for(docs, BLOCK_TEXT), []
    blocks = min(MOST_BLOCKS, text)
    tasks = max(2 * docs.sparkSession.sparkContext.defaultParallelism, text * BLOCK_TEXT // TASK_TEXT)
    for _ in range(2):
        tables.append(_frequent_places(docs, least, blocks, tables))

    def run(batches):
        gathered, rows = [], 0
        for batch in batches:
            for langs, found in _chunks(batch):
                inside = [fits for fits, _ in found.beginnings(tables)]
                texts = found.texts().dictionary_encode()
                codes = np.append(texts.indices.to_numpy(), np.zeros(LONGEST, np.int32))
                at = np.flatnonzero(inside[0])
                columns = [pa.array(found.lang[at]), *(pa.array(codes[at + k], mask=~inside[k][at]) for k in range(LONGEST))]
                own = _counted([pa.table([*columns, pa.array(np.ones(len(at), np.int64))], names=[*KEYS, "n"])])
                named = [langs.take(own["lang"]), *(texts.dictionary.take(own[w]) for w in WORDS), own["n"]]
                total = np.bincount(found.lang, minlength=len(langs))
                blank = [pa.nulls(len(langs), pa.string())] * LONGEST
                gathered += [pa.table(named, names=[*KEYS, "n"]), pa.table([langs, *blank, pa.array(total)], names=[*KEYS, "n"])]
                rows += len(own)
                if rows > GATHERED_ROWS:
                    gathered = [_counted(gathered)]
                    rows = len(gathered[0])
                    if rows > GATHERED_ROWS // 2:
                        yield from gathered[0].to_batches(max_chunksize=50_000)
                        gathered, rows = [], 0
        if gathered:
            yield from _counted(gathered).to_batches(max_chunksize=50_000)

    return docs.coalesce(tasks).mapInArrow(run, ", ".join(f"{key} string" for key in KEYS) + ", n long")


def equal_parts(keys: list[np.ndarray], n: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Beginnings that occur at least ``least`` times: length, a row that has it, and its count.

    A multikey three-way quicksort of the rows, whose order among equal counts
    does not matter: a part is split by the key at its depth into smaller, equal
    and larger ones, and only the equal one moves on to the next key. A negative
    key ends a row.
    """
    parts = [(np.arange(len(n)), 0)]
    while parts:
        rows, depth = parts.pop()
        key = keys[depth][rows]
        pivot = key[len(key) // 2]
        for part, deeper in ((rows[key < pivot], depth), (rows[key > pivot], depth), (rows[key == pivot], depth + 1)):
            if (total := int(n[part].sum())) < least or (deeper > depth and pivot < 0):
                continue
            if deeper > depth:
                yield deeper, int(part[0]), total
            if deeper < len(keys):
                parts.append((part, deeper))


def _outer_parts(table: pa.Table, n: np.ndarray) -> Iterator[tuple[tuple, int]]:
    """All beginnings of the first and of the last row in order, with their counts here.

    Only these can go on in the range before or after.
    """
    for least in (True, False):
        rows, beginning = np.arange(len(table)), ()
        for key in KEYS:
            own = table[key].take(rows)
            if own.null_count == len(own) or (least and own.null_count):  # rows that end here come first
                break
            value = pc.min_max(own)["min" if least else "max"]
            rows = rows[pc.equal(own, value).fill_null(False).to_numpy()]
            beginning += (value.as_py(),)
            yield beginning, int(n[rows].sum())


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """Phrases of one to five words that occur at least ``least`` times in their language: lang, phrase, size, n.

    The row with size 0 holds the number of all words of a language.
    """
    path = scratch_path(docs.sparkSession, "suffixes")
    _suffixes(docs, least).write.parquet(path)
    suffixes = docs.sparkSession.read.parquet(path)

    def run(batches):
        if not (parts := list(batches)):
            return
        table = pa.Table.from_batches(parts).combine_chunks()
        n = table["n"].to_numpy()
        outer = dict(_outer_parts(table, n))
        keys = [table[key].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False) for key in KEYS]
        found = {}
        for depth, row, total in equal_parts(keys, n, least):
            found[tuple(table[key][row].as_py() for key in KEYS[:depth])] = total
        rows = [(lang, " ".join(phrase), len(phrase), total) for (lang, *phrase), total in (found | outer).items() if phrase]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["lang", "phrase", "size", "n"])

    ranges = suffixes.count() // RANGE_ROWS + 1
    routed = suffixes.where("w1 is not null").repartitionByRange(ranges, *KEYS)
    counted = routed.mapInArrow(run, "lang string, phrase string, size long, n long")
    every = suffixes.where("w1 is null").selectExpr("lang", "'' as phrase", "0L as size", "n")
    return counted.unionByName(every).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, within: int = 100) -> DataFrame:
    """The strongest phrases of two to five words of each language: lang, rank, phrase, a, l, r, n, score.

    a is the phrase's count, n that of all words. A phrase is cut in two where
    its parts, with counts l and r, explain it best; the score, 1000 * a * n /
    (l * r) rounded down, tells how much more often the parts meet than they
    would by chance. A phrase that stands inside a longer frequent one in at
    least ``within`` percent of its occurrences is left out.

    Letters A to Z are lowered, and no phrase reaches over a punctuation mark
    or a line end. A null lang is "und"; null and empty texts have no words;
    repeated rows all count; other columns are left out. Equal scores are
    ordered by a, then by phrase.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    path = scratch_path(docs.sparkSession, "phrase-counts")
    phrase_counts(texts, least).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    phrases = counts.where("size >= 2").select("lang", "phrase", F.split("phrase", " ").alias("words"), "size", F.col("n").alias("a"))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")

    longer = phrases.where("size >= 3").select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
    inside = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("start"))
    inside = inside.select("lang", part(F.col("start"), F.col("k")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < within * F.col("a")))

    cuts = kept.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    counted = lambda name, n: counts.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    every = counts.where("size = 0").select("lang", "n")
    wide = lambda name: f"cast({name} as decimal(20, 0))"  # products pass 64 bits
    scored = cuts.join(counted("left", "l"), ["lang", "left"]).join(counted("right", "r"), ["lang", "right"]).join(every, "lang").withColumn(
        "score", F.expr(f"(1000 * {wide('a')} * {wide('n')}) div ({wide('l')} * {wide('r')})"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language over all documents of a folder."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
