"""SentencePiece encoding and decoding of texts, exactly as the library encodes merge-type models.

A merge-type encoding is right when every two adjacent pieces, merged again
from their characters, fall apart into the same two pieces. So a word is read
from the left: an Aho-Corasick automaton lists the pieces that begin at each
place, the longest is taken first, and a piece that does not go with its left
neighbour gives way to the next shorter one. A place from which the rest of the
word could not be encoded is set in a bitfield and never tried again.

No piece has a space after another character, so a text falls apart before its
spaces, and where the model allows it around its letters, into words that are
encoded once and remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paddock.llm.text import arrow_rows

#: How the model writes a space.
SPACE_MARK = "▁"
#: Words and pairs of pieces remembered by a worker; those not met again are dropped first.
REMEMBERED = 500_000
NO_MERGE = float("-inf")

_encoders: dict[int, "PieceEncoder"] = {}


class _Recent(dict):
    """A dict that drops its rarely read half: entries move on to a new generation when they are read."""

    def __init__(self, make):
        self.make, self.older = make, {}

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value


class PieceEncoder:
    """Encodes with the pieces and scores of a merge-type model that spells unknown characters as bytes."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_proto=model)
        special = lambda i: library.is_unknown(i) or library.is_control(i) or library.is_byte(i) or library.is_unused(i)
        self.ids = {library.id_to_piece(i): i for i in range(len(library)) if not special(i)}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.merges = {piece: self.merge_steps(piece) for piece in self.ids}
        own = sorted(piece for piece, steps in self.merges.items() if steps[-1][1] == piece)
        self.automaton = ahocorasick.Automaton()
        self.shorter: dict[str, str] = {}
        open_: list[str] = []
        for piece in own:  # in this order a piece follows its prefixes
            self.automaton.add_word(piece, (len(piece) - 1, piece))
            while open_ and not piece.startswith(open_[-1]):
                open_.pop()
            if open_:
                self.shorter[piece] = open_[-1]
            open_.append(piece)
        self.automaton.make_automaton()
        self.written = [str(i) for i in range(len(library))]
        self.adjacent = _Recent(self._adjacent)
        self.words = _Recent(self._word)
        self.split = self._split()

    def _split(self) -> re.Pattern:
        """Cuts a text where no piece can reach across: before spaces and, if the model allows it, around letters."""
        numeric = re.escape("".join(sorted({c for piece in self.ids for c in piece if c.isnumeric() and not c.isalpha()})))
        letter, other = rf"[^\W\d_{numeric}]", rf"[^\w{SPACE_MARK}]|[\d_{numeric}]"
        for pattern in (f"{SPACE_MARK}*{letter}+|{SPACE_MARK}*(?:{other})+|{SPACE_MARK}+", f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+"):
            split = re.compile(pattern)
            if all(map(split.fullmatch, self.ids)):
                return split
        raise ValueError("the model has pieces that reach over a space between words")

    def merge_steps(self, text: str) -> list[tuple[float, str, str]]:
        """Merge the characters of a text, the best-scored piece first and the leftmost of equal ones.

        Before each merge, and at the end: the score of the next merge, and the
        leftmost and the rightmost piece.
        """
        parts, scores, steps = list(text), self.scores, []
        while found := [(-scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]:
            score, k = min(found)
            steps.append((-score, parts[0], parts[-1]))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return [*steps, (NO_MERGE, parts[0], parts[-1])]

    def _adjacent(self, pair: tuple[str, str]) -> bool:
        """Whether two pieces stay apart when their characters are merged again side by side."""
        left, right = (self.merges.get(piece) or [(NO_MERGE, piece, piece)] for piece in pair)
        i = j = 0
        while True:
            (own, _, end), (other, begin, _) = left[i], right[j]
            across = self.scores.get(end + begin, NO_MERGE)
            if across > own and across >= other:
                return False
            if own == other == NO_MERGE:
                return True
            if own >= other:
                i += 1
            else:
                j += 1

    def pieces(self, word: str) -> list[str]:
        """The pieces of a word; a character that the model lacks is a piece of its own."""
        longest = {end - before: piece for end, (before, piece) in self.automaton.iter(word)}  # the last one is the longest
        chosen, failed, at, piece = [], 0, 0, longest.get(0, word[0])
        while True:
            end = at + len(piece)
            if not failed >> end & 1 and (not chosen or self.adjacent[chosen[-1], piece]):
                chosen.append(piece)
                if end == len(word):
                    return chosen
                at, piece = end, longest.get(end, word[end])
                continue
            while not (piece := self.shorter.get(piece)):
                failed |= 1 << at
                piece = chosen.pop()
                at -= len(piece)

    def _word(self, word: str) -> bytes:
        """Ids of a word as 32-bit integers."""
        ids: list[int] = []
        for piece in self.pieces(word):
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> list[int]:
        """Ids of a text, with the closing id."""
        words = self.split.findall(self.library.normalize(text))
        ids = np.frombuffer(b"".join([self.words[word] for word in words]), np.int32).tolist()
        ids.append(self.library.eos_id())
        return ids


def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, made once in each Python process."""
    key = zlib.crc32(model)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def _map_texts(docs: DataFrame, model: bytes, schema: pa.Schema, row) -> DataFrame:
    """One row for each document, made by row(encoder, text); a null text is empty."""

    def run(batches):
        encoder = piece_encoder(model)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                rows = [row(encoder, text or "") for text in part.column("text").to_pylist()]
                yield arrow_rows(schema, part.column("doc_id"), *zip(*rows))

    kinds = {pa.int64(): "long", pa.string(): "string", pa.list_(pa.int32()): "array<int>"}
    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"{f.name} {kinds[f.type]}" for f in schema))


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Piece ids of each document: doc_id, ids.

    Whole texts are encoded, with an end id and without sampling. A null or
    empty text has the end id only; repeated rows and rows without a doc_id are
    encoded like any other, and other columns are left out.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])
    return _map_texts(docs, model, schema, lambda encoder, text: (encoder.encode(text),))


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Text of each row of ids: doc_id, text. Null ids give an empty text."""

    def run(batches):
        library = piece_encoder(model).library
        for batch in batches:
            texts = [library.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode each document and keep digests: doc_id, n_tokens, ids_sha256, decoded_sha256.

    Odd rows are treated as by encode_documents.
    """
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def row(encoder, text):
        ids = encoder.encode(text)
        return len(ids), digest(" ".join([encoder.written[i] for i in ids])), digest(encoder.library.decode(ids))

    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                        ("decoded_sha256", pa.string())])
    return _map_texts(docs, model, schema, row)


def read_model(tokenizer_folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The model file of a tokenizer folder (TOKENIZER_DIR by default)."""
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_report(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents of a folder."""
    return round_trip(spark.read.parquet(f"{folder}/documents.parquet"), read_model())
