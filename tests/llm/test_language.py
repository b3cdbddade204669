"""Phrases, pieces and conversations against brute force, on small made-up texts with odd rows among them."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from paddock.llm import conversations, phrases, pieces


def most_common_cuts(rows, least, top=2000):
    """The phrases of each language by counting every run of up to five words."""
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(found)
            counts[lang].update(tuple(found[i : i + k]) for k in range(1, 6) for i in range(len(found) - k + 1))
    for lang, count in counts.items():
        often, inside, best = {p: a for p, a in count.items() if a >= least}, Counter(), []
        for p, a in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a)
        for p, a in often.items():
            if len(p) > 1 and inside[p] < a:
                score, k = min((1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(best)[:top])]
    return sorted(out)


@pytest.mark.parametrize("range_rows", [50, 10**6])
def test_phrases_equal_a_count_of_all_runs(spark, monkeypatch, range_rows):
    monkeypatch.setattr(phrases, "RANGE_ROWS", range_rows)
    rng = random.Random(2)
    vocabulary = ["The", "the", "a", "ß", "b\x01", "b", "c\x00", "New", "york", "x,y", "und", "Zé", "3.5", "é"]
    line = lambda: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", " ", ", ", "\n"]) for _ in range(rng.randint(1, 40)))
    rows = [(rng.choice(["en", "de", None, "und", ""]), line()) for _ in range(300)]
    rows += [("en", "one two three four five six")] * 40 + [("en", None), (None, ""), ("de", " \t\n.")]
    table = spark.createDataFrame([(i, *row, "extra") for i, row in enumerate(rows)], "doc_id long, lang string, text string, n string")
    found = phrases.collocations(table, least=9, top=30)
    assert sorted(map(tuple, found.collect())) == most_common_cuts(rows, 9, 30)
    assert phrases.collocations(table.where("false")).count() == 0


def test_suffix_counts_do_not_grow_with_the_parts_of_the_input(spark):
    table = spark.range(4000).selectExpr("'en' as lang", "'all day long' as text").repartition(400)
    rows = phrases._suffixes(table, 9).where("w1 is not null").collect()
    assert len(rows) <= 3 * 2 * spark.sparkContext.defaultParallelism
    assert sum(row.n for row in rows if row.w1 == "all") == 4000


def test_a_task_reports_a_suffix_once(spark, monkeypatch):
    monkeypatch.setattr(phrases, "GATHERED_ROWS", 8)
    table = spark.range(20_000).selectExpr("'en' as lang", "'all day long' as text").repartition(1)
    rows = phrases._suffixes(table, 9).where("w1 is not null").collect()
    assert sorted((row.w1, row.n) for row in rows) == [("all", 20_000), ("day", 20_000), ("long", 20_000)]


def test_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(1)
    signs = [*"ab  the \n\t▁éß漢ing.12²\x00😀", "<s>", "<0x0A>", "ation", " of the", "    "]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [None, "", " ", " " * 500 + "x", "aba" * 3000, "The same text.", "The same text."]
    model = pieces.read_model()
    table = spark.createDataFrame([(i if i % 9 else None, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, ids int").coalesce(1)
    encoded = pieces.encode_documents(table, model)
    ids = library.encode([t or "" for t in texts], add_eos=True)
    assert [r.ids for r in encoded.collect()] == ids
    assert [r.text for r in pieces.decode_documents(encoded, model).collect()] == [library.decode(i) for i in ids]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [tuple(r)[1:] for r in pieces.round_trip(table, model).collect()] == [
        (len(i), digest(" ".join(map(str, i))), digest(library.decode(i))) for i in ids]
    assert pieces.round_trip(table.where("false"), model).count() == 0


def cheapest_by_trying_all(rows):
    """Least cost and edits over every way to delete, keep, rerole and insert, by the row codes of cheapest_edits."""
    good, ways = re.compile("(s?(ua)+)?"), {("", ""): 0}
    for row in [*rows, None]:
        new = {}
        for (roles, audit), cost in ways.items():
            for inserted in ("", "u", "a", "ua", "au"):
                start, spent, edits = roles + inserted, cost + 3 * len(inserted), audit + "I" * len(inserted)
                options = [(start, "", 0)] if row is None else [(start, "D", 4)]
                if row and row != "-":
                    cut = 3 if row.isupper() else 0
                    options += [(start + row.lower(), "K", cut), (start + "u", "R", 3 + cut), (start + "a", "R", 3 + cut)]
                for roles_, edit, price in options:
                    key = roles_, edits + edit
                    new[key] = min(new.get(key, 99), spent + price)
        ways = new
    return min((cost, audit) for (roles, audit), cost in ways.items() if good.fullmatch(roles))


def test_edits_are_the_cheapest_and_least():
    for n in range(4):
        for rows in itertools.product("suaxUA-", repeat=n):
            assert conversations.cheapest_edits("".join(rows)) == cheapest_by_trying_all(rows), rows


def test_long_conversations_are_settled_in_windows(monkeypatch):
    rng = random.Random(4)
    rows = [(1, i, rng.choice(["user", "assistant", "system", "tool"]), f"{i}", rng.choice([None, None, "truncated", "blank"])) for i in range(400)]
    whole = list(conversations._edited(iter(rows)))
    for size in (1, 3, 50, 400):
        monkeypatch.setattr(conversations, "WINDOW_ROWS", size)
        assert list(conversations._edited(iter(rows))) == whole


def test_conversations_with_odd_rows(spark):
    """Made-up chat turns: a sound conversation, a damaged one, one without id or roles, and an empty table."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
            (2, 0, "user", "What is it?"), (2, 3, "assistant", "It is"), (2, 3, "assistant", "It is"), (2, 4, "user", " "), (2, 6, "user", "Thanks!"),
            (None, None, None, "Lost."), (None, 5, "assistant", None)]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    edited = conversations.repair_conversations(table)
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_summary(edited).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi.", "assistant:Hello!")),
        2: (3, 1, 1, 1, 2, 14, "KKDDKI", digest("user:What is it?", "assistant:It is", "user:Thanks!", "assistant:")),
        None: (0, 1, 0, 0, 1, 8, "DD", digest()),
    }
    assert conversations.repair_summary(conversations.repair_conversations(table.where("false"))).count() == 0
