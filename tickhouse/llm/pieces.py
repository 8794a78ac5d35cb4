"""Encoding texts into the pieces of a SentencePiece BPE model, and decoding them again.

A model of the merge type joins neighbouring pieces, best score first. The
outcome has a useful property: a sequence of pieces is the encoding of its
text exactly when each piece encodes to itself and each neighbouring pair
stays as it is when its joined text is encoded alone. So every prefix of a
word has one last piece: of the pieces that end there, the one that fits the
last piece of the prefix before it. An automaton over the vocabulary lists the
candidates, the table of last pieces is filled from left to right, and the ids
are read backwards from its end.

Pieces never hold a blank after another character, so words (with the blanks
before them) are encoded one by one and remembered.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.llm.textbatch import annotate
from tickhouse.llm.wordcache import WordCache

BLANK = "▁"
WORD_WITH_BLANKS = re.compile(f"{BLANK}+[^{BLANK}]*")


class PieceTable:
    """The prefix-table encoder and the decoder of one model file."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.piece = [model.id_to_piece(i) for i in ids]
        self.id = {self.piece[i]: i for i in ids if i not in special}
        if any(BLANK in piece.lstrip(BLANK) for piece in self.id):
            raise ValueError("the model has pieces that go beyond one word")
        self.score = {self.piece[i]: model.get_score(i) for i in self.id.values()}
        self.byte_id = {int(self.piece[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.chars = {piece for piece in self.id if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.id.items():
            if self.merged(piece) == [piece]:  # others never come out of merging
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.words = WordCache(self.encode_word)
        texts = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i)
                 else bytes([int(self.piece[i][3:5], 16)]) if model.is_byte(i)
                 else self.piece[i].replace(BLANK, " ").encode() for i in ids]
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.text_length = np.array([len(t) for t in texts])
        self.text_start = np.cumsum(self.text_length) - self.text_length

    def merged(self, text: str) -> list[str]:
        """The text's pieces by merging: best score first, leftmost of equals."""
        parts = list(text)
        while True:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                return parts
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fit(self, before: int, after: int) -> bool:
        """Whether two neighbouring pieces stay apart when their text is encoded."""
        a, b = self.piece[before], self.piece[after]
        if len(self.fits) > 1_000_000:
            self.fits.clear()
        fits = self.fits[before, after] = self.merged(a + b) == [a, b]
        return fits

    def encode_known(self, text: str) -> list[int]:
        """Ids of a text whose characters are all pieces."""
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        fits = self.fits
        for end, (length, piece) in self.automaton.iter(text):
            end += 1
            if last[end] is None:
                begin = end - length
                if begin == 0:
                    last[end] = begin, piece
                elif (before := last[begin]) is not None:
                    known = fits.get((before[1], piece))
                    if known if known is not None else self.fit(before[1], piece):
                        last[end] = begin, piece
        ids, end = [], len(text)
        while end:
            end, piece = last[end]
            ids.append(piece)
        return ids[::-1]

    def encode_word(self, word: str) -> bytes:
        """Ids of one word after a blank, as 32-bit integers; characters without a piece become bytes."""
        word = BLANK + word
        if self.chars.issuperset(word):
            return array("i", self.encode_known(word)).tobytes()
        ids, known = [], ""
        for char in word:
            if char in self.chars:
                known += char
            else:
                ids += self.encode_known(known)
                ids += [self.byte_id[b] for b in char.encode()]
                known = ""
        return array("i", ids + self.encode_known(known)).tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        text = text.replace(" ", BLANK)
        if BLANK + BLANK in text or text[0] == BLANK:
            words = [w[1:] for w in WORD_WITH_BLANKS.findall(BLANK + text)]
        else:
            words = text.split(BLANK)
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: np.ndarray) -> str:
        """The ids' text without the blank that encoding puts first."""
        length = self.text_length[ids]
        begin = np.cumsum(length) - length
        at = np.arange(length.sum()) + np.repeat(self.text_start[ids] - begin, length)
        text = self.text_bytes[at].tobytes().decode(errors="replace")
        return text[1:] if text[:1] == " " else text


@lru_cache(maxsize=2)
def piece_table(model_file: str) -> PieceTable:
    return PieceTable(model_file)


def int_lists(parts: list[bytes]) -> pa.Array:
    """Lists of 32-bit integers from their bytes."""
    offsets = np.cumsum([0, *map(len, parts)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``piece_ids`` (ids of the text, no begin or end ids) and ``decoded`` (the text they stand for).

    A null or empty text has no ids and decodes to the empty text. Rows,
    repeated ones too, are encoded one by one; a column of ``docs`` named
    like a new one gives way to it. ``model_file`` must be readable by
    every executor.
    """

    def work(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        table = piece_table(model_file)
        ids, decoded = [], []
        for value in batch.column(text):
            part = table.encode(value.as_py())
            ids.append(part)
            decoded.append(table.decode(np.frombuffer(part, np.int32)))
        return {"piece_ids": int_lists(ids), "decoded": pa.array(decoded, pa.string())}

    return annotate(docs, work, "piece_ids array<int>, decoded string", text, keep)


def piece_digests(encoded: DataFrame) -> DataFrame:
    """Per document: how many ids, and digests of the ids (decimal, joined by commas) and of the decoded text."""
    ids = F.array_join(F.col("piece_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
