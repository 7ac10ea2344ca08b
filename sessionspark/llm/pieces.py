"""Merge-type SentencePiece encoding by backtracking, and its decoding.

A sequence of pieces is what repeated merging makes of a text exactly if every two
neighbours are: merging the text of the two alone gives back the same two.  So the
encoder walks over the text, takes the longest piece there (one step of an
Aho-Corasick automaton) that is compatible with the piece before it, and steps back
when none is.  A bitfield holds the positions from which no way leads on, so no
position is tried twice and the work stays linear in the text.

Words repeat, and no piece crosses from a word into the blank before the next one;
the encoding of a word is kept for its next occurrence.

Null texts count as empty and have no ids.  Characters outside the vocabulary become
byte pieces.  Decoding gives back the text, with U+2581 read as a blank.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionspark.llm.text import read, whole_text

BLANK = "▁"
#: Words and pairs of pieces a task remembers; the memory of two such turns is kept.
REMEMBERED = 200_000
#: Rows given back at a time.
ROWS = 500
NEVER = float("-inf")


class PieceTable:
    """Pieces, merge scores and byte pieces of a merge-type model, small enough to ship to tasks."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}

        self.digest = hashlib.sha256(model.serialized_model_proto()).hexdigest()

    def __eq__(self, other: object) -> bool:
        return isinstance(other, PieceTable) and self.digest == other.digest

    def __hash__(self) -> int:
        return hash(self.digest)


class Encoder:
    """Encodes and decodes with a PieceTable; one per task."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.automaton = ahocorasick.Automaton()
        for piece in table.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.reach = max(map(len, table.ids))
        self.known = {c for piece in table.ids for c in piece}
        self.inside = {piece[i : i + 2] for piece in table.ids for i in range(len(piece) - 1)}
        joined = any(BLANK in piece.lstrip(BLANK) for piece in table.ids)
        # A word takes the blanks before it along; a line end outside the vocabulary stands alone.
        self.words = re.compile("(?s).+" if joined else f"{BLANK}*[^{BLANK}]+|{BLANK}+" if "\n" in self.known else f"\n|{BLANK}*[^{BLANK}\n]+|{BLANK}+")
        self.pairs: dict[tuple[str, str], bool] = {}
        self.memory: dict[str, str] = {}  # and before it filled up:
        self.older: dict[str, str] = {}
        self.bytes_of = {str(i): piece.replace(BLANK, " ").encode() for piece, i in table.ids.items()} | {str(i): bytes([b]) for b, i in table.byte_ids.items()}

    def apart(self, left: str, right: str) -> bool:
        """Whether repeated merging of the best pair, run on both pieces' text, leaves the two."""
        parts, scores = [*left, *right], self.table.scores
        border = len(left)  # parts before the border belong to the left piece
        while len(parts) > 2:
            found = [scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            at = found.index(max(found))
            if at == border - 1:
                return False
            border -= at < border
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return left + right not in scores

    def compatible(self, pair: tuple[str, str]) -> bool:
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        known = self.pairs[pair] = self.apart(*pair)
        return known

    def shorter(self, text: str, at: int, end: int) -> str | None:
        """The longest piece at a position that ends before `end`."""
        ids = self.table.ids
        for stop in range(end - 1, at, -1):
            if text[at:stop] in ids:
                return text[at:stop]
        return None

    def backtrack(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all in the vocabulary."""
        failed = bytearray(len(text) + 1)  # set where no way leads from a position to the end
        taken: list[str] = []
        at, last, size = 0, None, len(text)
        pairs, reach = self.pairs, self.reach
        # The automaton copies what it is given, so it only gets as much as a piece can hold.
        longest = lambda at: next(self.automaton.iter_long(text[at : at + reach]))[1]
        piece = longest(0)
        while True:
            while piece is not None:
                end = at + len(piece)
                if not failed[end]:
                    if last is None:
                        break
                    fits = pairs.get((last, piece))
                    if fits or fits is None and self.compatible((last, piece)):
                        break
                piece = self.shorter(text, at, end)
            if piece is not None:
                taken.append(piece)
                if end == size:
                    return taken
                at, last = end, piece
                piece = longest(at)
            else:
                failed[at] = 1
                end = at
                at -= len(taken.pop())
                last = taken[-1] if taken else None
                piece = self.shorter(text, at, end)

    def word(self, text: str) -> str:
        """Ids of a word, joined by commas."""
        known = self.memory.get(text)
        if known is not None:
            return known
        end = len(text)
        while end > 1 and text[end - 2 : end] not in self.inside:  # no piece spans this character and the one before
            end -= 1
        if end < len(text):
            return ",".join([self.word(text[:end]), *map(self.word, text[end:])])
        known = self.older.get(text)
        if known is None:
            ids: list[int] = []
            for known_part, part in groupby(text, self.known.__contains__):
                if known_part:
                    ids += [self.table.ids[p] for p in self.backtrack("".join(part))]
                else:
                    ids += [self.table.byte_ids[b] for b in "".join(part).encode()]
            known = ",".join(map(str, ids))
        if len(text) <= 64:
            if len(self.memory) >= REMEMBERED:
                self.memory, self.older = {}, self.memory
            self.memory[text] = known
        return known

    def encode(self, text: str) -> str:
        """Ids of a text, joined by commas."""
        return ",".join([self.word(w) for w in self.words.findall(BLANK + text.replace(" ", BLANK))]) if text else ""

    def decode(self, ids: str) -> str:
        """The text of comma-joined ids, without the blank that encoding puts before it."""
        if not ids:
            return ""
        text = b"".join([self.bytes_of[i] for i in ids.split(",")]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def shared_encoder(table: PieceTable) -> Encoder:
    """The worker process's encoder: tasks that follow each other share its memory of words."""
    return Encoder(table)


def model_path(folder: str | None = None) -> str:
    """The model in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """`doc_id`, `ids` (array) and `decoded` of every text."""
    return _encoded(docs, model_file, lambda ids, decoded: (np.array(ids.split(",") if ids else [], dtype="U5").astype(np.int32), decoded), "ids array<int>, decoded string")


def _encoded(docs: DataFrame, model_file: str, give, schema: str) -> DataFrame:
    table = docs.sparkSession.sparkContext.broadcast(PieceTable(model_file))  # the vocabulary: one model file
    names = [part.split()[0] for part in schema.split(", ")]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(table.value)
        for frame in frames:
            for start in range(0, len(frame), ROWS):
                part = frame.iloc[start : start + ROWS]
                rows = [give(ids, encoder.decode(ids)) for ids in map(encoder.encode, part["text"])]
                out = pd.DataFrame(rows, columns=names)
                out.insert(0, "doc_id", part["doc_id"].array)
                yield out

    return docs.select(F.col("doc_id").cast("string"), whole_text().alias("text")).mapInPandas(run, f"doc_id string, {schema}").withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def encode_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Number and digest of the ids, and digest of the decoded text, of every document."""
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return _encoded(docs, model_file, lambda ids, decoded: (ids.count(",") + bool(ids), digest(ids), digest(decoded)), "n_tokens long, ids_sha256 string, decoded_sha256 string")


def piece_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document with the 32k merge-type model."""
    return encode_digests(read(spark, data_dir, "documents"), model_path())
