"""Order MinHash fingerprints of texts, in DataFrame functions only.

A text's k-mers are pairs of neighbouring words; a long run without spaces, as in
Chinese text or tables, counts as one word for each of its characters, made of that
and the next ones. Each k-mer is numbered by how often
it occurred before, so that repeats count, and hashed with that number. A
fingerprint has SLOTS entries; each takes the two k-mers whose hashes follow
its own point of the hash range, puts them in the order of the text and hashes
them together. Texts share an entry only where they share both k-mers in the
same order, so moved text lowers the likeness as edits do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 64
#: A k-mer is one integer: 40 bits of its hash, then its place in the text.
PLACE_BITS = 24
PLACE = (1 << PLACE_BITS) - 1
RANGE_ROWS, MOST_RANGES = 5000, 1000
#: Characters between two spaces that still are one word, and those of each word that a longer run gives.
LONGEST_WORD, RUN_WORD = 40, 8


def _pack(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.cast("long").bitwiseAND(F.lit(PLACE)))


def _halving(start: Column, step) -> Column:
    """Binary search: step(place, width) is the next place, for widths from 2**23 down to 1."""
    widths = F.array(*[F.lit(1 << b) for b in reversed(range(PLACE_BITS))])
    return F.aggregate(widths, start.cast("int"), step)


def _words(text: Column) -> Column:
    """What stands between spaces, longer runs as overlapping words that begin at each of their characters."""
    words = F.split(text, " ")
    inside = lambda run: F.regexp_extract_all(run, F.lit(f"(?s)(?=(.{{1,{RUN_WORD}}}))"), 1)
    finer = F.flatten(F.transform(words, lambda x: F.when(F.length(x) > LONGEST_WORD, inside(x)).otherwise(F.array(x))))
    return F.when(text.rlike(f"[^ ]{{{LONGEST_WORD + 1}}}"), finer).otherwise(words)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column, an array of SLOTS numbers; null counts as empty.

    A text of one word has one k-mer.
    """
    grams, numbered = f"_{name}_grams", f"_{name}_numbered"
    key = lambda x: F.shiftright(x, PLACE_BITS)
    parts = f"_{name}_words"
    df = df.withColumn(parts, _words(F.coalesce(F.col(text), F.lit(""))))
    pairs = F.zip_with(parts, F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(1))), lambda a, b: F.xxhash64(a, b))
    whole = F.when(F.size(parts) > 1, F.slice(pairs, F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1)))).otherwise(pairs)
    df = df.withColumn(grams, F.sort_array(F.transform(whole, _pack))).drop(parts)

    sorted_grams = F.col(grams)
    same = lambda x, at: key(F.get(sorted_grams, at)) == key(x)

    def number(x: Column, i: Column) -> Column:
        """How many equal k-mers stand before x; they are neighbours once sorted."""
        first = _halving(i, lambda at, width: F.when((at >= width) & same(x, at - width), at - width).otherwise(at))
        before = F.when((i > 0) & same(x, i - 1), i - first).otherwise(F.lit(0))
        return _pack(F.xxhash64(key(x), before), x)

    df = df.withColumn(numbered, F.sort_array(F.transform(sorted_grams, number))).drop(grams)
    items = F.col(numbered)

    def entry(slot: Column) -> Column:
        point = (slot - SLOTS // 2) * F.lit((1 << 64) // SLOTS)
        first = _halving(F.lit(0), lambda at, width: F.when(
            (at + width <= F.size(items)) & (F.get(items, at + width - 1) < point), at + width).otherwise(at))
        return F.transform(F.array(first), lambda at: _together(
            F.get(items, at % F.size(items)), F.get(items, (at + 1) % F.size(items))))[0]

    def _together(a: Column, b: Column) -> Column:
        in_order = a.bitwiseAND(F.lit(PLACE)) <= b.bitwiseAND(F.lit(PLACE))
        return F.when(in_order, F.hash(key(a), key(b))).otherwise(F.hash(key(b), key(a)))

    slots = F.array(*[F.lit(s).cast("long") for s in range(SLOTS)])
    return df.withColumn(name, F.transform(slots, entry)).drop(numbered)


def likeness(a: str, b: str) -> Column:
    """Share of equal entries of two fingerprints."""
    equal = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)
    return F.size(equal) / F.lit(float(SLOTS))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as eight hexadecimal digits for each entry."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add next_<column>, taken from the document with the next smaller doc_id; after the last comes the first.

    Documents are dealt into ranges of doc_id, and the largest of each range
    also goes to the range above as its last row. Only the ranges' limits, at
    most MOST_RANGES numbers, pass through the driver.
    """
    rows, largest = docs.agg(F.count("*"), F.max("doc_id")).first()
    parts = min(MOST_RANGES, rows // RANGE_ROWS + 1)
    shares = [k / parts for k in range(1, parts)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 100_000)).first()[0] if shares and rows else []
    limits = [*sorted({x for x in found if x < largest}), largest]
    bounds = F.array(*[F.lit(x).cast("long") for x in limits])
    own = F.size(F.filter(bounds, lambda x: x < F.col("doc_id")))
    above = F.when(F.col("doc_id") == F.get(bounds, own), (own + 1) % len(limits))
    placed = docs.withColumn("_ranges", F.array(F.struct(own.alias("range"), F.lit(False).alias("guest")),
                                                F.struct(above.alias("range"), F.lit(True).alias("guest"))))
    placed = placed.select("*", F.explode("_ranges").alias("_at")).drop("_ranges").where("_at.range is not null")
    order = Window.partitionBy("_at.range").orderBy("_at.guest", F.desc("doc_id"))
    return placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where("not _at.guest").drop("_at")


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited text, whose second half is the next document's beginning.

    Returns doc_id, n_chars, edited_sha256, both fingerprints, and how alike the
    text's is to the edited text's (near_edited) and to the next document's
    (near_next). A null text is empty. An empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = with_next(with_fingerprint(texts, "text", "own"), ["text", "own"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    both = both.select("doc_id", F.length("text").cast("long").alias("n_chars"), "own", "next_own", edited.alias("edited"))
    both = with_fingerprint(both.withColumn("edited_sha256", F.sha2("edited", 256)), "edited", "changed")
    return both.select("doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"),
                       as_text("changed").alias("edited_fingerprint"), likeness("own", "changed").alias("near_edited"),
                       likeness("own", "next_own").alias("near_next"))


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents of a folder and of their edited texts."""
    return edit_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
