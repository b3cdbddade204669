"""Text-corpus operators against brute force, on small made-up texts with odd rows among them."""

import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm import archive, fingerprints, language_model, mixing, neighbours, packing, quality, repeats, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, node string, size int"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def make_texts():
    """Made-up texts: copies, near copies, a passage that many share, and odd ones."""
    rng = random.Random(1)
    passage = sentence(rng, 90)
    texts = [sentence(rng, rng.randint(20, 200)) for _ in range(30)]
    texts += [texts[0]] * 4 + [f"{sentence(rng, 9)} {passage} {sentence(rng, 12)}" for _ in range(8)]
    for text in texts[1:6]:
        words = text.split()
        words[len(words) // 2] = "Changed"
        texts.append(" ".join(words))
    return texts + [None, "", " \n\t", "one", "One", "a\x00b ü ß", "x" * 900, "ab " * 700, sentence(rng, 6000)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(make_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with two extra columns whose names the operators use themselves."""
    sources = ["a", "b", None, "ß", "c"]
    rows = [(i, t, "en", sources[i % 5], None if t is None else len(t), "extra", 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def folded(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


@pytest.mark.parametrize("length", [400, 200])
def test_repeated_passages_go_to_the_byte(docs, texts, nothing, length):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[k : k + length] for d in data.values() for k in range(len(d) - length + 1))
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, length).collect()}
    assert found.keys() == data.keys() and sum(r.n_removed for r in found.values()) > 0
    for i, d in data.items():
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = True
        runs = sum(1 for value, _ in itertools.groupby(gone) if value)
        assert (bytes(found[i].kept), found[i].n_spans) == (np.frombuffer(d, np.uint8)[~gone].tobytes(), runs)
    assert repeats.without_repeats(docs).columns == docs.columns
    assert repeats.remove_repeats(nothing, length).count() == 0


def near_copy_components(texts):
    """Size and least linked id of every text's shingle set, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = folded(text)
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_tasks_get_texts_in_small_batches(spark, docs):
    def largest(batches):
        yield pa.RecordBatch.from_pydict({"size": [max(batch.nbytes for batch in batches)]})

    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    many = spark.range(0, 10000, 1, 1).select(F.repeat(F.lit("word "), 400).alias("text"))
    before = spark.conf.get(name)
    try:
        for limit, most in (("64m", 5 << 20), ("1m", 5 << 18)):
            spark.conf.set(name, limit)
            quality.quality_scores(docs)
            assert many.mapInArrow(largest, "size long").first().size < most
    finally:
        spark.conf.set(name, before)


def test_packing_keeps_every_token_and_wastes_little(docs, texts, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs).collect()
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == 2048 for r in pieces[1:])
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048
    assert len(sequences) <= math.ceil(sum(sequences.values()) / 2048) + 1
    assert packing.pack_documents(nothing).count() == 0


def test_remembered_words_give_the_tokenizers_ids():
    """Made-up texts of signs at which words, contractions and white space meet."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    signs = ["'", "'s", "don't", "_", "²", "é", "e\u0301", "漢", "Ⅷ", " ", "  ", "\n", "\t", "\x1c", "\x85", "\u3000", "a", "B", "9", ".", "...", " '", "<|endoftext|>"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 14))) for _ in range(20000)]
    tokenizer = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        found = packing.encode_texts(file.read(), texts)
        for text, ids in zip(texts, found):
            assert ids == np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes(), text


def test_recipes_use_every_length_once():
    counts = np.bincount(np.random.default_rng(0).integers(1, 100, 500), minlength=101)
    used = Counter()
    for lengths, times in packing.packing_recipes(counts):
        assert sum(lengths) <= 100
        used.update({x: n * times for x, n in Counter(lengths).items()})
    assert used == Counter({x: int(n) for x, n in enumerate(counts) if n})


def test_pipeline_tells_rows_apart_without_doc_ids(spark):
    """Made-up rows: exact repeats of a row, one doc_id for two texts, and rows without a doc_id."""
    rng = random.Random(5)
    prose = lambda: " ".join("The " + sentence(rng, 8).replace(" ", " of the ", 2) + "." for _ in range(12))
    junk = "$$$ ### BUY!!! NOW!!! %%% " * 30
    a, b, c, d, e = (prose() for _ in range(5))
    shared = sentence(rng, 120)
    rows = [(1, a), (1, a), (1, b), (None, c), (None, c), (None, d), (None, junk), (7, e), (3, e), (None, e)]
    table = lambda rows: spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    found = lambda df: Counter((r.doc_id, r.text) for r in df.collect())
    good = [r for r in rows if r[1] != junk]
    assert found(corpus_pipeline.keep_good_texts(spark, table(rows), "")) == Counter(good)
    single = [(1, a), (1, b), (None, c), (None, d), (3, e)]
    assert found(corpus_pipeline.keep_one_near_copy(spark, table(good), "")) == Counter(single)
    passages = [(None, f"{a} {shared}"), (None, f"{b}\n{shared}"), (2, c), (2, f"{d}\t{shared}")]
    left = found(corpus_pipeline.cut_repeated_passages(spark, table(passages), ""))
    assert sum(left.values()) == 4 and left[2, c] == 1 and not any(shared in text for _, text in left)


def test_mix_reaches_capped_targets(docs, texts, nothing):
    rows = mixing.mix_plan(docs).collect()
    size = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    sources = ["a", "b", "c", "ß", None]
    total = {s: sum(size[r.doc_id] for r in rows if ["a", "b", None, "ß", "c"][r.doc_id % 5] == s) for s in sources}
    weights, target, open_ = dict(zip(sources, [5, 2, 1, 5, 2])), {}, set(sources)
    while True:
        left = sum(total.values()) - sum(target.values())
        over = {s for s in open_ if left * weights[s] / sum(weights[x] for x in open_) > 3 * total[s]}
        if not over:
            break
        target |= {s: 3 * total[s] for s in over}
        open_ -= over
    target |= {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
    taken, once_more = Counter(), defaultdict(set)
    for r in rows:
        source = ["a", "b", None, "ß", "c"][r.doc_id % 5]
        if r.size and r.taken // r.size == target[source] // total[source]:
            once_more[source].add(r.size)
        assert r.size == size[r.doc_id] and r.source_size == total[source] and r.taken <= 3 * r.size
        assert r.target == pytest.approx(target[source])
        taken[source] += r.taken
    for source in sources:  # no other document would bring the source nearer to its target
        off = abs(taken[source] - target[source])
        assert all(abs(taken[source] + size - target[source]) >= off - 1e-6 for size in once_more[source])
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mix_plan(nothing).count() == 0


def test_sources_come_near_their_targets(spark, data_root):
    taken = mixing.mixing_plan(spark, f"{data_root}/sf0.01").join(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "source"), "doc_id")
    rows = taken.groupBy("source").agg({"taken": "sum", "target": "max"}).collect()
    assert rows and all(abs(r["sum(taken)"] - r["max(target)"]) <= 0.1 * r["max(target)"] for r in rows)


def test_mix_takes_whole_texts(spark, docs, nothing):
    rng = random.Random(3)
    rows = [(i if i % 7 else None, f"{i}\n\n{sentence(rng, rng.randint(5, 60))}\tend", "abc"[i % 3] if i % 3 else None) for i in range(1500)]
    rows += [(-1, " ", "no words"), (-2, None, "no words")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size = {text: len(WORD.findall(text or "")) for _, text, _ in rows}
    target = {r.source: r.target for r in mixing.source_targets(
        spark.createDataFrame([(s, sum(size[t] for _, t, x in rows if x == s)) for s in {r[2] for r in rows}], "source string, source_size long")).collect()}
    mixed = Counter(map(tuple, mixing.mix_documents(table).collect()))
    assert set(mixed) <= set(rows)
    for source in (None, "b", "c"):
        own = [r for r in rows if r[2] == source]
        rate = target[source] / sum(size[r[1]] for r in own)
        assert {mixed[r] for r in own} == {math.floor(rate), math.floor(rate) + 1}
        assert abs(sum(size[r[1]] * mixed[r] for r in own) - target[source]) <= 32
    taken = Counter((r.doc_id, r.taken) for r in mixing.mix_plan(table).collect())
    assert taken == Counter((r[0], size[r[1]] * mixed[r]) for r in rows)
    assert mixing.mix_documents(docs).columns == docs.columns and mixing.mix_documents(nothing).count() == 0


def test_language_model_scores(docs, texts, nothing):
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 10 != 0).collect()}
    tokens = {i: [*folded(t), 0] for i, t in texts.items()}
    count = Counter(w for i, words in tokens.items() if i % 10 for w in words)
    total = sum(count.values())
    for i, words in tokens.items():
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words)
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in count for w in words), total)
        assert row.base_score == pytest.approx(base) and row.held_out == (i % 10 == 0) and row.score < 0
    assert language_model.score_texts(nothing, F.lit(True)).count() == 0


def test_counting_the_words_of_a_block_takes_no_more_memory_for_more_texts():
    def peak(rows):
        table = pa.table({"text": ["some words of a text " * 5000] * rows, "train": [True] * rows, "block": [0] * rows})
        tracemalloc.start()
        counted = language_model._block_words(table)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert sorted(counted["n"].to_pylist()) == [rows, *[5000 * rows] * 5]
        return most

    peak(40)
    assert peak(400) < 1.5 * peak(40)


def test_forward_recursion_sums_over_all_state_paths():
    from paddock.llm.markov import first_model, log10_likelihood

    model, symbols = first_model(3, np.array([0.2, 0.5, 0.3])), [0, 2, 1, 1]
    paths = itertools.product(range(3), repeat=4)
    chance = sum(model.start[p[0]] * math.prod(model.step[a, b] for a, b in zip(p, p[1:]))
                 * math.prod(model.emit[c, s] for c, s in zip(symbols, p)) for p in paths)
    assert log10_likelihood(model, np.array([1, *symbols]), np.array([0, 1, 5]))[1] == pytest.approx(math.log10(chance))


def test_fingerprints(docs, texts, nothing):
    rows = {r.doc_id: r for r in fingerprints.edit_fingerprints(docs).collect()}
    order = sorted(texts, reverse=True)
    for i, after in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(text)
        assert 0 <= rows[i].near_next <= 1 and (text != other or rows[i].near_next == 1)
    assert rows[0].fingerprint == rows[30].fingerprint != rows[1].fingerprint
    assert np.mean([rows[i].near_edited for i in range(30)]) > 0.05
    assert fingerprints.edit_fingerprints(nothing).count() == 0


def test_fingerprints_compare_texts_without_spaces(spark):
    rng = random.Random(4)
    run = lambda: "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(600))
    a, b, c = run(), run(), run()
    table = spark.createDataFrame([(a + b, a + c)], "one string, half string")
    for name in ("one", "half"):
        table = fingerprints.with_fingerprint(table, name, f"{name}_print")
    half, same = table.select(fingerprints.likeness("one_print", "half_print"), fingerprints.likeness("one_print", "one_print")).first()
    assert 0.05 < half < 0.8 and same == 1


def test_archive_round_trip(spark, scratch):
    pages = [(1, "http://a", "x" * 1500), (2, None, "x" * 1500), (3, "u v", "short"), (4, "", "short"), (5, "u", None), (6, "ü", "ü" * 700)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in archive.read_archive(archive.write_archive(table, scratch), scratch).collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", 2) if i == 1 else ("response", None))
        assert bytes(rows[i].payload) == (b"" if i == 1 else data)


def test_cover_tree_search_is_exact(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (900, 6))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    found = neighbours.top_products(table, table.where("vec_id % 50 = 0")).collect()
    expected = set()
    for q in range(0, 900, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        expected |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in found} == expected


@pytest.mark.parametrize("operator, label, least", [("quality", "quality", 0.95), ("toxicity", "toxic", 0.95)])
def test_models_agree_with_labels(spark, data_root, operator, label, least):
    folder = f"{data_root}/sf0.01"
    report = quality.quality_report if operator == "quality" else toxicity.toxicity_report
    decided = "kept" if operator == "quality" else "is_toxic"
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", f"{label} as label")
    rows = report(spark, folder).join(labels, "doc_id").select("label", decided).collect()
    assert np.mean([bool(r.label) == r[decided] for r in rows]) >= least


def test_models_take_odd_rows(docs, nothing, spark):
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, toxic int")
    assert quality.quality_scores(docs).count() == docs.count()
    assert toxicity.toxicity_scores(docs, labels).count() == docs.count()
    assert quality.quality_scores(nothing).count() == toxicity.toxicity_scores(nothing, labels).count() == 0
