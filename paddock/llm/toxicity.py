"""Toxicity by a chain of classifiers.

Categories are predicted one after the other: insults to a person, contempt for
a thing or group, and last the overall label. Each linear model sees which
telling words a text has and the probabilities of the categories before it. In
training these probabilities come from models that had not seen the row (out of
fold), so that a later model does not trust them more than it can in use.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.linear import fit_logistic, sigmoid
from paddock.llm.text import FOLDED_CODES, SPACE, prefix_hashes, span_hashes, text_chunks, words

#: Labelled texts that the models are fitted on, at most.
SAMPLE_ROWS = 10_000
WORDS, FOLDS = 400, 4
CATEGORIES = ("insult", "contempt", "toxic")
#: Words that mark a toxic text as an insult or as contempt when its category is labelled for training.
INSULTS = "bastard bitch clown coward cretin creep dumbass fool freak hag idiot imbecile jerk liar loser moron pig psycho rat scum slob thug twit weirdo".split()
CONTEMPT = "disgusting dumb filthy foul garbage gross hopeless horrible lousy nasty pathetic repulsive revolting ridiculous rotten shameful sick stupid trash ugly useless vile worthless".split()
_SIGN = SPACE.copy()
_SIGN[:128] = [not chr(c).isalpha() for c in range(128)]


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of letters, in any case."""
    begin, end, first = words(data, bounds, _SIGN)
    return span_hashes(prefix_hashes(FOLDED_CODES[data]), begin, end), np.repeat(np.arange(len(first) - 1), np.diff(first))


def _hashes_of(terms: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(terms).encode(), np.uint8)
    return _word_hashes(data, np.array([0, len(data)]))[0]


def _distinct_words(batches):
    schema = pa.schema([("toxic", pa.int64()), ("words", pa.binary())])
    for batch in batches:
        for rows, data, bounds in text_chunks(batch):
            hashes, row = _word_hashes(data, bounds)
            first = np.searchsorted(row, np.arange(len(bounds)))
            own = [np.unique(hashes[a:b]).tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("toxic")[rows].cast(pa.int64()), pa.array(own, pa.binary())], schema=schema)


def _telling_words(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Hashes of the WORDS words whose presence differs most between toxic and other texts, in order."""
    every = np.concatenate([np.empty(0, np.uint64), *texts])
    found, at, count = np.unique(every, return_inverse=True, return_counts=True)
    with_it = np.bincount(at, np.repeat(toxic, [len(t) for t in texts]), len(found))
    expected = count * toxic.mean() if len(toxic) else count
    gain = np.where(count >= 5, np.abs(with_it - expected) / np.sqrt(expected + 1), 0)
    return np.sort(found[np.argsort(-gain, kind="stable")[:WORDS]])


def _presence(hashes: np.ndarray, row: np.ndarray, rows: int, telling: np.ndarray) -> np.ndarray:
    out = np.zeros((rows, len(telling)), np.float32)
    if len(telling):
        at = np.minimum(np.searchsorted(telling, hashes), len(telling) - 1)
        known = telling[at] == hashes
        out[row[known], at[known]] = 1
    return out


def fit_chain(rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """One model for each column of labels; model k also sees the k probabilities before it."""
    models, fold = [], np.arange(len(rows)) % FOLDS
    for column in labels.T:
        unseen = np.zeros(len(rows))
        for part in range(FOLDS):
            held = fold == part
            model = fit_logistic(rows[~held], column[~held], penalty=1e-3)
            unseen[held] = sigmoid(rows[held] @ model[:-1] + model[-1])
        models.append(fit_logistic(rows, column, penalty=1e-3))
        rows = np.column_stack([rows, unseen])
    return models


def apply_chain(models: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Probability of each category, each fed to the next model."""
    for model in models:
        rows = np.column_stack([rows, sigmoid(rows @ model[:-1] + model[-1])])
    return rows[:, rows.shape[1] - len(models) :]


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and the probabilities insult, contempt and toxic of every document.

    labels has doc_id and toxic (1, 0, or null for unknown); the models are
    fitted on at most SAMPLE_ROWS labelled documents, those whose doc_id hashes
    lowest. A null or empty text has no telling words and gets the rate of such
    texts. Without labels every probability is 0.5.
    """
    docs = docs.select("doc_id", "text")
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64(F.lit(5), "doc_id"), "doc_id").limit(SAMPLE_ROWS)
    sample = docs.join(chosen, "doc_id").select("toxic", "text").mapInArrow(_distinct_words, "toxic long, words binary").toPandas()
    sample = sample.sort_values(["words", "toxic"])  # the same folds however rows arrive
    texts = [np.frombuffer(w, np.uint64) for w in sample["words"]]
    toxic = sample["toxic"].to_numpy(float)
    telling = _telling_words(texts, toxic)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    every = np.concatenate([np.empty(0, np.uint64), *texts])
    marked = [np.bincount(row[np.isin(every, _hashes_of(terms))], minlength=len(texts)) > 0 for terms in (INSULTS, CONTEMPT)]
    models = fit_chain(_presence(every, row, len(texts), telling), np.column_stack([*(toxic * m for m in marked), toxic]))
    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.float64()) for c in CATEGORIES)])

    def score(batches):
        for batch in batches:
            for rows, data, bounds in text_chunks(batch):
                chances = apply_chain(models, _presence(*_word_hashes(data, bounds), len(bounds) - 1, telling))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], *map(pa.array, chances.T.astype(float))], schema=schema)

    return docs.mapInArrow(score, "doc_id long, insult double, contempt double, toxic double")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents of a folder, learnt from its labels; is_toxic from 0.5 on."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return toxicity_scores(docs, labels).withColumn("is_toxic", F.col("toxic") >= 0.5)
