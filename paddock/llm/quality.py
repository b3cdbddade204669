"""Text quality from weak labels.

No document needs a label. Seven rules of thumb each call a text good or bad, or
abstain. Expectation-maximisation over the counts of their vote patterns (at
most 3**7, whatever the corpus) finds how accurate each rule is and how likely
each pattern is a good text. These posterior labels train a linear scorer on
hashed shapes of neighbouring characters, which then judges every text.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from paddock.llm.linear import fit_logistic, sigmoid
from paddock.llm.text import CODES, arrow_rows, prefix_hashes, span_hashes, text_chunks, words
from paddock.session import limit_text_batches

#: Texts that the linear scorer is fitted on, at most.
SAMPLE_ROWS = 8000
FEATURES = 1024
_UPPER, _LETTER, _SYMBOL, _STOP = np.zeros((4, 256), bool)
_UPPER[65:91] = True
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SYMBOL[list(b"#$%&*+/<=>@[\\]^_`{|}~")] = True
_STOP[list(b"!,.:;?")] = True
#: Letters, capitals, digits and white space are alike; every other character is a shape of its own.
_SHAPE = np.arange(256)
_SHAPE[_LETTER], _SHAPE[_UPPER], _SHAPE[48:58], _SHAPE[[9, 11, 12, 13]] = 97, 65, 48, 32
#: For each rule: a text is bad from the first value on and good up to the second (reversed where the first is smaller).
RULES = ((0.03, 0.01), (0.4, 0.15), (0.1, 0.2), (10.0, 8.0), (0.5, 0.25), (0.3, 0.1), (0.2, 0.05))
#: Texts with fewer words say too little for a vote, and texts of few bytes for a strong score.
LEAST_WORDS, PRIOR_BYTES = 5, 64


def _echoes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which words repeat the word before them in their text."""
    hashes = span_hashes(prefix_hashes(CODES[data]), begin, end)
    same = np.zeros(len(begin), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[first[:-1][np.diff(first) > 0]] = False
    return same


def measures(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text: share of symbols, of capitals among letters, of short words, mean word length,
    stops per word, share of words whose end is a symbol or an exclamation mark, and share of words
    that repeat the word before. All are nan for a text with fewer than LEAST_WORDS words."""
    begin, end, first = words(data, bounds)

    def total(values: np.ndarray, at: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(values) + 1)
        np.cumsum(values, out=sums[1:])
        return np.diff(sums[at])

    size, count = np.maximum(np.diff(bounds), 1), np.maximum(np.diff(first), 1)
    last = data[end - 1]
    values = np.column_stack([
        total(_SYMBOL[data], bounds) / size,
        total(_UPPER[data], bounds) / np.maximum(total(_LETTER[data], bounds), 1),
        total(end - begin <= 3, first) / count,
        total(end - begin, first) / count,
        total(_STOP[data], bounds) / count,
        total(_SYMBOL[last] | (last == 33), first) / count,
        total(_echoes(data, begin, end, first), first) / count,
    ])
    values[np.diff(first) < LEAST_WORDS] = np.nan
    return values


def votes(values: np.ndarray) -> np.ndarray:
    """0 bad, 1 good or 2 abstains, for each text and rule."""
    bad, good = np.array(RULES).T
    sign = np.sign(bad - good)
    return np.where(values * sign >= bad * sign, 0, np.where(values * sign <= good * sign, 1, 2))


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern is a good text, from patterns (votes by rule) and their counts.

    Junk is of several kinds, at first one for each rule, and every rule has an
    accuracy for each kind. A rule that abstains says nothing either way.
    """
    bad = patterns == 0
    kinds = np.column_stack([~bad.any(1), bad / np.maximum(bad.sum(1), 1)[:, None]]).astype(float)
    for _ in range(rounds):
        odds = np.tile(np.log(counts @ kinds + 1), (len(counts), 1))
        for votes_of in patterns.T:
            weight = counts[:, None] * kinds
            share = (weight[votes_of == 1].sum(0) + 1) / (weight[votes_of < 2].sum(0) + 2)
            odds += np.select([(votes_of == 1)[:, None], (votes_of == 0)[:, None]], [np.log(share), np.log(1 - share)], 0)
        kinds = np.exp(odds - odds.max(1, keepdims=True))
        kinds /= kinds.sum(1, keepdims=True)
    return kinds[:, 0]


def _grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashed shape of each three neighbouring characters, by the first; 0 where a text ends.

    The first character of a word that repeats the word before has feature 1 to itself.
    """
    shape = _SHAPE[data]
    out = np.zeros(len(data), np.int64)
    if len(data) > 2:
        out[:-2] = ((shape[:-2] * 65536 + shape[1:-1] * 256 + shape[2:]) * 2654435761 >> 12) % (FEATURES - 2) + 2
    for back in (1, 2):
        out[np.maximum(bounds[1:] - back, 0)[bounds[1:] > bounds[:-1]]] = 0
    begin, end, first = words(data, bounds)
    out[begin[_echoes(data, begin, end, first)]] = 1
    return out


def _pattern(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return votes(measures(data, bounds)) @ 3 ** np.arange(len(RULES))


def _patterns(batches):
    for batch in batches:
        for _, data, bounds in text_chunks(batch):
            yield pa.RecordBatch.from_arrays([pa.array(_pattern(data, bounds))], names=["pattern"])


def _examples(batches):
    schema = pa.schema([("pattern", pa.int64()), ("shares", pa.binary())])
    for batch in batches:
        for _, data, bounds in text_chunks(batch):
            n = len(bounds) - 1
            row = np.repeat(np.arange(n), np.diff(bounds))
            shares = np.bincount(row * FEATURES + _grams(data, bounds), minlength=n * FEATURES).reshape(n, -1)
            shares = (shares / (np.diff(bounds) + PRIOR_BYTES)[:, None]).astype(np.float32)
            yield arrow_rows(schema, _pattern(data, bounds), [x.tobytes() for x in shares])


def quality_scores(docs: DataFrame, kept: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The kept columns and quality, the probability that a text is good, of every document.

    The label model counts the votes on all texts; the scorer is fitted on the
    SAMPLE_ROWS documents whose doc_id, or text without one, hashes lowest. A null or empty text
    holds nothing to keep and has quality 0. An empty table gives no rows;
    repeated rows are scored each.
    """
    limit_text_batches(docs.sparkSession)
    scored = docs.select(*dict.fromkeys([*kept, "text"]))
    docs = docs.select("doc_id", "text")
    found = docs.select("text").mapInArrow(_patterns, "pattern long").groupBy("pattern").count().toPandas()
    keys = found["pattern"].to_numpy(np.int64)
    patterns = keys[:, None] // 3 ** np.arange(len(RULES)) % 3
    good = dict(zip(keys.tolist(), label_model(patterns, found["count"].to_numpy(float))))
    place = F.xxhash64(F.lit(5), F.coalesce("doc_id", F.xxhash64("text")))
    lowest = docs.select(place.alias("place")).orderBy("place").limit(SAMPLE_ROWS).agg(F.max("place")).first()[0]
    sample = docs.where(place <= F.lit(lowest)).select("text").mapInArrow(_examples, "pattern long, shares binary").toPandas()
    shares = np.frombuffer(b"".join(sample["shares"]), np.float32).reshape(-1, FEATURES)
    weights = fit_logistic(shares, sample["pattern"].map(good).to_numpy(float))
    def score(batches):
        for batch in batches:
            for rows, data, bounds in text_chunks(batch):
                sums = np.zeros(len(data) + 1)
                np.cumsum(weights[_grams(data, bounds)], out=sums[1:])
                size = np.diff(bounds)
                quality = sigmoid(np.diff(sums[bounds]) / (size + PRIOR_BYTES) + weights[-1])
                columns = [batch.column(c)[rows] for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.where(size > 0, quality, 0.0))], names=[*kept, "quality"])

    return scored.mapInArrow(score, StructType([*scored.select(*kept).schema, StructField("quality", DoubleType())]))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents of a folder, and whether they are kept (0.5 or more)."""
    scores = quality_scores(spark.read.parquet(f"{folder}/documents.parquet"))
    return scores.withColumn("kept", F.col("quality") >= 0.5)
