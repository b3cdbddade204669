"""Scoring texts with a hidden Markov language model.

Latent states stand for kinds of text, such as languages or styles. A state
draws a word's class (its last letters) and the class draws the word, with the
word's share of the class over all training texts. So states stay small and can
be sent to every task, while word counts, which grow with the corpus, stay a
table. Documents are dealt into blocks; each block gets the counts of its own
words only.

Training starts from a bounded sample, and Baum-Welch rounds over all training
texts follow, whose expected counts Spark adds up over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.markov import Model, expected_counts, first_model, log10_likelihood, model_from_counts
from paddock.llm.text import FOLDED_CODES, arrow_rows, blocks_for, prefix_hashes, span_hashes, text_chunks, words
from paddock.session import scratch_path

STATES, CLASSES, ENDING = 8, 4096, 3
SAMPLE_ROWS, SAMPLE_ROUNDS, ROUNDS = 2000, 20, 2
BLOCK_BYTES = 32 << 20
ADDED = 0.1
#: The token that ends a text; it has class 0 to itself.
END = np.uint64(1)


def token_chunks(batches) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk of texts: hash and class of every token, and where each text's tokens start (one more entry at the end)."""
    for batch in batches:
        for _, data, bounds in text_chunks(batch):
            begin, end, first = words(data, bounds)
            prefix = prefix_hashes(FOLDED_CODES[data])
            stops = first[1:]
            ending = span_hashes(prefix, np.maximum(begin, end - ENDING), end)
            yield (np.insert(span_hashes(prefix, begin, end), stops, END),
                   np.insert((ending % np.uint64(CLASSES - 1)).astype(np.int64) + 1, stops, 0),
                   first + np.arange(len(first)))


def tokens(batches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of all chunks together, as token_chunks has them."""
    hashes, classes, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
    for own, kinds, first in token_chunks(batches):
        hashes.append(own)
        classes.append(kinds)
        sizes.append(np.diff(first))
    return np.concatenate(hashes), np.concatenate(classes), np.cumsum(np.concatenate(sizes))


def _counted_words(words: np.ndarray, classes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct word with its class and the sum of its counts."""
    found, at, of = np.unique(words, return_index=True, return_inverse=True)
    return found, classes[at], np.bincount(of, n, len(found)).astype(np.int64)


def _block_words(table: pa.Table) -> pa.Table:
    """Distinct words of a block, with their class and how often its training texts have them.

    Words are counted chunk by chunk, so a task never holds all tokens of its block.
    """
    train, row, parts = table.column("train").to_numpy(), 0, []
    for hashes, classes, first in token_chunks(table.select(["text"]).to_batches()):
        own = train[row : row + len(first) - 1]
        row += len(own)
        parts.append(_counted_words(hashes, classes, np.repeat(own, np.diff(first))))
    found, classes, n = _counted_words(*(np.concatenate(column) for column in zip(*parts)))
    return pa.table({"block": pa.array(np.full(len(found), table.column("block")[0].as_py()), pa.int64()),
                     "word": found.view(np.int64), "class": classes, "n": n})


def fit_states(texts: DataFrame, shares: np.ndarray) -> Model:
    """Baum-Welch: many rounds on the SAMPLE_ROWS texts whose doc_id hashes lowest, then ROUNDS on all texts."""

    def classes_of(batches):
        for batch in batches:
            _, classes, first = tokens([batch])
            yield arrow_rows(pa.schema([("classes", pa.binary())]), [c.astype("<i2").tobytes() for c in np.split(classes, first[1:-1])])

    place = F.xxhash64(F.lit(5), "doc_id")
    lowest = texts.select(place.alias("place")).orderBy("place").limit(SAMPLE_ROWS).agg(F.max("place")).first()[0]
    sample = texts.where(place <= F.lit(lowest)).select("text").mapInArrow(classes_of, "classes binary").toPandas()["classes"]
    first = np.cumsum([0, *(len(c) // 2 for c in sample)])
    classes = np.frombuffer(b"".join(sample), "<i2").astype(np.int64)
    model = first_model(STATES, shares)
    for _ in range(SAMPLE_ROUNDS if len(sample) else 0):
        model = model_from_counts(expected_counts(model, classes, first), STATES)

    def counts_under(model: Model):
        def run(batches):
            total = 0.0
            for batch in batches:
                if batch.num_rows:
                    total = total + expected_counts(model, *tokens([batch])[1:])
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "n"])

        return run

    for _ in range(ROUNDS):
        found = texts.select("text").mapInArrow(counts_under(model), "place long, n double").groupBy("place").agg(
            F.sum("n").alias("n")).toPandas()
        counts = np.zeros(STATES + STATES * STATES + CLASSES * STATES)
        counts[found["place"].to_numpy(int)] = found["n"]
        model = model_from_counts(counts, STATES)
    return model


def score_texts(docs: DataFrame, train) -> DataFrame:
    """Score every document with models learnt from those where the condition `train` holds.

    Returns doc_id, held_out, n_tokens, n_known (tokens that training texts
    have), train_tokens, base_score (log10 probability by word counts alone)
    and score (by the hidden Markov model). A null or empty text is one end
    token. Without training texts every word is unknown. Repeated rows are
    scored, and learnt from, each.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(train, F.lit(True)).alias("train"))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks_for(docs, BLOCK_BYTES))).alias("block")
    dealt = docs.select("*", block)
    dealt.groupBy("block").applyInArrow(_block_words, "block long, word long, class long, n long").write.parquet(
        path := scratch_path(spark, "block-words"))
    found = spark.read.parquet(path)
    counts = found.groupBy("word").agg(F.sum("n").alias("c"), F.first("class").alias("class"))
    by_class = counts.where("c > 0").groupBy("class").agg(F.sum("c").alias("n"), F.count("*").alias("v")).toPandas()
    n, v = np.zeros((2, CLASSES))
    n[by_class["class"].to_numpy(int)], v[by_class["class"].to_numpy(int)] = by_class["n"], by_class["v"]
    model = fit_states(docs.where("train"), (n + ADDED) / (n + ADDED).sum())
    every, of_class = np.log10(n.sum() + ADDED * (v.sum() + 1)), np.log10(n + ADDED * (v + 1))

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        listed, count = known.column("word").to_numpy().view(np.uint64), known.column("c").to_numpy()
        order = np.argsort(listed)
        listed, count = listed[order], count[order]
        scores = []
        for hashes, classes, first in token_chunks(texts.select(["text"]).to_batches()):
            own = count[np.searchsorted(listed, hashes)]
            share = np.log10(own + ADDED)
            total = lambda values: np.add.reduceat(values, first[:-1])
            scores.append((np.diff(first), total((own > 0).astype(np.int64)), total(share - every),
                           total(share - of_class[classes]) + log10_likelihood(model, classes, first)))
        size, n_known, base, by_model = (np.concatenate(column) for column in zip(*scores))
        return pa.table({
            "doc_id": texts.column("doc_id"), "held_out": pa.array(~texts.column("train").to_numpy()),
            "n_tokens": size, "n_known": n_known, "train_tokens": np.full(len(size), int(n.sum())),
            "base_score": base, "score": by_model})

    counted = found.join(counts.select("word", "c"), "word").select("block", "word", "c")
    return dealt.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of a folder; every tenth, by the checksum of its doc_id, is held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0)
