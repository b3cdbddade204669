"""Removal of long passages that occur more than once in a corpus.

A byte goes if some 400-byte string that covers it starts anywhere else. A
suffix array of the whole corpus would find these strings but fits no single
task, so the index is a run-length compressed one that Spark holds as a table.

Like a Burrows-Wheeler transform it brings positions with the same context
together; contexts are in order of their hashes, and only equality up to the
match length is told apart. Positions with the same context and the same bytes
around it form a run, and of each run only its size class (one or more) and its
two ends are kept as samples. However many copies a passage has, they are one
run, combined before the shuffle.

The index is built from coarse to fine. At first a cell is up to 256 neighbouring
window starts around an anchor, a position whose following bytes have the
smallest hash nearby; equal windows have equal anchors. All windows of a cell
share its core bytes, and a cell's hull is all bytes of its windows.

* A hull that occurs twice makes all windows of the cell repeat.
* A core with a single run holds nothing else to find.
* Else the runs' samples are cut into smaller cells, down to single windows.

Matching statistics are then streamed text by text: the repeated cells of a
text are merged into its removed runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.text import CODES, arrow_rows, mix, powers, prefix_hashes, span_hashes, text_chunks
from paddock.session import discard, kept, limit_text_batches

MATCH_BYTES = 400
CELLS = pa.schema([("core", pa.int64()), ("hull", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64())])
CELL_COLUMNS = "core long, hull long, doc_id long, start long"


def cell_widths(length: int) -> tuple[int, ...]:
    """Window starts in a cell at each level: powers of two, at first two thirds of the length at most."""
    first = 1 << (2 * length // 3).bit_length() - 1
    return (first, *(w for w in (32, 4, 1) if w < first))


def _sliding(best, values: np.ndarray, width: int) -> np.ndarray:
    """best (minimum or maximum) of every `width` neighbouring values; width is a power of two."""
    step = 1
    while step < width:
        values = best(values[:-step], values[step:])
        step *= 2
    return values


def anchors(data: np.ndarray, prefix: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Positions whose next bytes hash lowest in some window of `length` bytes; equal windows choose alike."""
    width = cell_widths(length)[0]
    gram = length - width + 1
    if len(data) < length:
        return np.empty(0, np.int64)
    hashes = mix((prefix[gram:] - prefix[:-gram]) * powers(len(prefix))[1][: len(prefix) - gram])
    least = _sliding(np.minimum, hashes, width)
    for end in bounds[1:-1]:  # no window reaches into the next text
        least[max(0, end - length + 1) : end] = 0
    around = np.zeros(len(least) + 2 * (width - 1), np.uint64)
    around[width - 1 : width - 1 + len(least)] = least
    return np.flatnonzero(_sliding(np.maximum, around, width) == hashes)


def _cells(prefix: np.ndarray, low: np.ndarray, high: np.ndarray, start: np.ndarray, width: int, length: int):
    """Which cells hold a window of the text in [low, high), and the core and hull hashes of those."""
    first, last = np.maximum(start, low), np.minimum(start + width - 1, high - length)
    there = first <= last
    first, last, start = first[there], last[there], start[there]
    core = span_hashes(prefix, start + width - 1, start + length)
    cut = (first - start) * width + (start + width - 1 - last)  # windows that the text's ends cut off
    hull = span_hashes(prefix, first, last + length) + mix(cut.astype(np.uint64))
    return there, core.view(np.int64), hull.view(np.int64)


def _first_cells(length: int):
    width = cell_widths(length)[0]

    def run(batches):
        for batch in batches:
            for rows, data, bounds in text_chunks(batch):
                prefix = prefix_hashes(CODES[data])
                at = anchors(data, prefix, bounds, length)
                row = np.searchsorted(bounds, at, "right") - 1
                low, start = bounds[row], at - width + 1
                there, core, hull = _cells(prefix, low, bounds[row + 1], start, width, length)
                ids = batch.column("doc_id")[rows].to_numpy()
                yield arrow_rows(CELLS, core, hull, ids[row[there]], (start - low)[there])

    return run


def _finer_cells(width: int, finer: int, length: int):
    def run(batches):
        for batch in batches:
            starts = batch.column("starts")
            for rows, data, bounds in text_chunks(batch):
                prefix = prefix_hashes(CODES[data])
                own = starts[rows]
                row = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
                cells = own.flatten().to_numpy()[:, None] + np.arange(0, width, finer)
                row, cells = np.repeat(row, cells.shape[1]), cells.ravel()
                there, core, hull = _cells(prefix, bounds[row], bounds[row + 1], cells + bounds[row], finer, length)
                ids = batch.column("doc_id")[rows].to_numpy()
                yield arrow_rows(CELLS, core, hull, ids[row[there]], cells[there])

    return run


def repeated_spans(docs: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """Spans (doc_id, begin, end) that cover exactly the bytes of repeated strings of `length` bytes.

    Spans may overlap and reach past a text's ends. length is at least 16.

    Most cells have a core that stands nowhere else. They go first, so that only
    cells with a repeated core are grouped by their hulls.
    """
    spark = docs.sparkSession
    limit_text_batches(spark)
    at = F.struct("doc_id", "start")
    widths = cell_widths(length)
    every, every_path = kept(docs.select("doc_id", "text").mapInArrow(_first_cells(length), CELL_COLUMNS), "cells")
    spans, texts = None, None
    for width, finer in zip(widths, (*widths[1:], None)):
        again = every.groupBy("core").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first <> last")
        cells, path = kept(every.join(again.select("core"), "core", "left_semi"), "shared-cells")
        discard(spark, every_path)
        runs, runs_path = kept(cells.groupBy("hull").agg(
            F.first("core").alias("core"), F.min(at).alias("first"), F.max(at).alias("last")), "runs")
        repeated = runs.where("first <> last").select("hull")
        found, _ = kept(cells.join(repeated, "hull", "left_semi").select(
            "doc_id", F.col("start").alias("begin"), (F.col("start") + width - 1 + length).alias("end")), "spans")
        spans = found if spans is None else spans.union(found)
        discard(spark, path)
        if finer is None:
            discard(spark, runs_path)
            return spans
        several = runs.groupBy("core").agg(F.min("hull").alias("low"), F.max("hull").alias("high")).where("low <> high")
        samples = runs.join(several.select("core"), "core", "left_semi").select("first.doc_id", "first.start")
        samples = samples.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
        if texts is None:
            samples, _ = kept(docs.select("doc_id", "text").join(samples, "doc_id"), "cell-texts")
            texts = samples.select("doc_id", "text")
        else:
            samples = texts.join(samples, "doc_id")
        every, every_path = kept(samples.mapInArrow(_finer_cells(width, finer, length), CELL_COLUMNS), "cells")
        discard(spark, runs_path)


def merge_spans(begin: np.ndarray, end: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Maximal runs of the bytes that the spans cover within a text of `size` bytes."""
    order = np.argsort(begin)
    begin, end = np.maximum(begin[order], 0), np.maximum.accumulate(np.minimum(end[order], size))
    cut = np.flatnonzero(begin[1:] > end[:-1])
    return list(zip(begin[np.r_[0, cut + 1]].tolist(), end[np.r_[cut, len(end) - 1]].tolist())) if len(begin) else []


def remove_repeats(docs: DataFrame, length: int = MATCH_BYTES, as_text: bool = False) -> DataFrame:
    """doc_id, the kept bytes, n_bytes, n_removed and n_spans of every document.

    With as_text, kept is a string instead, without the bytes of characters
    that a removed run cut in part.

    A null text counts as empty, and texts shorter than `length` stay whole. An
    empty table gives no rows. doc_id names a document: a row that repeats one
    with the same text is no repeat of it.
    """
    spans = repeated_spans(docs, length).distinct().groupBy("doc_id").agg(
        F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    schema = pa.schema([("doc_id", pa.int64()), ("kept", pa.string() if as_text else pa.binary()), ("n_bytes", pa.int64()),
                        ("n_removed", pa.int64()), ("n_spans", pa.int64())])

    def run(batches):
        for batch in batches:
            for rows, data, bounds in text_chunks(batch):
                out = []
                part = batch.slice(rows.start, rows.stop - rows.start)
                for doc_id, begins, ends, low, high in zip(part.column("doc_id").to_pylist(), part.column("begins"),
                                                           part.column("ends"), bounds, bounds[1:]):
                    text, removed = data[low:high], []
                    if begins.is_valid:
                        removed = merge_spans(begins.values.to_numpy(), ends.values.to_numpy(), len(text))
                    edges = [0, *(x for span in removed for x in span), len(text)]
                    rest = b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2]))
                    out.append((doc_id, rest.decode("utf-8", "ignore") if as_text else rest, len(text), len(text) - len(rest), len(removed)))
                yield arrow_rows(schema, *zip(*out))

    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        run, f"doc_id long, kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")


def without_repeats(docs: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """The documents with their repeated passages cut out, in their own columns.

    A document that consisted of repeats keeps its row with an empty text.
    """
    left = remove_repeats(docs, length, as_text=True).where("n_removed > 0").select(
        F.col("doc_id").alias("_id"), "kept").dropDuplicates(["_id"])
    both = docs.select(F.struct(*docs.columns).alias("doc")).join(left, F.col("doc.doc_id") == F.col("_id"), "left")
    whole = F.col("_id").isNull()
    own = {"text": F.when(whole, F.col("doc.text")).otherwise(F.col("kept"))}
    if "n_chars" in docs.columns:
        own["n_chars"] = F.when(whole, F.col("doc.n_chars")).otherwise(F.length("kept"))
    return both.select(*[own.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every document of a folder."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
