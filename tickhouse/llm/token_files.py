"""Token ids of a corpus as files with random access to any token.

Documents are encoded with a byte-level BPE tokenizer, in ascending id order,
each followed by an end id. The ids are stored as directly addressable codes:
level 0 holds the low eight bits of every id, and a bitmap marks the ids that
go on; level 1 holds the next eight bits of those, and so on. A directory with
the number of set bits before every block of the bitmap finds an id's place in
the next level, so token i is read from a byte or two per level, without
decoding its neighbours.

The files are Parquet, one row per segment of about a million tokens, written
through Spark's commit protocol: lost or repeated tasks leave no half files.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tickhouse.llm.wordcache import WordCache

BLOCK = 64  # bitmap bytes per entry of the rank directory
SEGMENT_TOKENS = 1 << 20

SEGMENT = (
    "part int, before long, doc_ids array<long>, doc_tokens array<long>, n_tokens long, "
    "codes array<binary>, more array<binary>, ranks array<binary>"
)

# How byte-level tokenizers of this family split text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A blank next to another blank or line end may be split otherwise than before a word.
TWO_BLANKS = re.compile(r"\s\s")  # a quick first test
CROWDED_BLANK = regex.compile(r" (?:(?=\s)|(?<=\s ))")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class TokenTable:
    """Encodes texts with a tokenizer file, remembering words and the parts that words are split into."""

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Texts that name one of these are left to the tokenizer as a whole.
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        plain = pre_tokenizers.ByteLevel(add_prefix_space=False)
        # Splitting by word is sound only for plain byte-level tokenizers.
        self.by_word = (
            repr(self.tokenizer.pre_tokenizer) == repr(plain)
            and self.tokenizer.normalizer is None
            and self.tokenizer.post_processor is None
        )
        self.model = self.tokenizer.model
        self.characters = dict(enumerate(byte_characters()))
        self.words = WordCache(lambda word: self.encode_piece(" " + word), 1_000_000)
        self.parts = WordCache(self.encode_part)

    def encode_part(self, part: str) -> bytes:
        tokens = self.model.tokenize(part.encode().decode("latin-1").translate(self.characters))
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def encode_piece(self, text: str) -> bytes:
        parts = SPLIT.findall(text)
        # A word that is its own only part is remembered as a word.
        return self.encode_part(parts[0]) if len(parts) == 1 else b"".join(map(self.parts.__getitem__, parts))

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        if not text:
            return b""
        if not self.by_word or any(token in text for token in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if TWO_BLANKS.search(text) and CROWDED_BLANK.search(text):
            return self.encode_piece(text)
        first, *words = text.split(" ")
        return self.encode_piece(first) + b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def token_table(tokenizer_file: str) -> TokenTable:
    return TokenTable(tokenizer_file)


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Ids as directly addressable codes: per level its codes, continuation bitmap and rank directory."""
    codes, more, ranks = [], [], []
    while True:
        codes.append((ids & 0xFF).astype(np.uint8).tobytes())
        ids = ids >> 8
        goes_on = ids > 0
        bits = np.packbits(goes_on)
        blocks = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), BLOCK), dtype=np.uint32) if len(bits) else bits
        more.append(bits.tobytes())
        ranks.append((np.cumsum(blocks, dtype=np.uint32) - blocks).astype("<u4").tobytes())
        ids = ids[goes_on]
        if not len(ids):
            return codes, more, ranks


def token_at(codes: list[bytes], more: list[bytes], ranks: list[bytes], i: int) -> int:
    """Token ``i`` of a segment, without decoding any other."""
    token = 0
    for level, (code, bits, rank) in enumerate(zip(codes, more, ranks)):
        token |= code[i] << (8 * level)
        byte, bit = divmod(i, 8)
        if not bits[byte] >> (7 - bit) & 1:
            break
        block = byte // BLOCK
        i = (
            int.from_bytes(rank[4 * block : 4 * block + 4], "little")
            + int.from_bytes(bits[block * BLOCK : byte], "little").bit_count()
            + (bits[byte] >> (8 - bit)).bit_count()
        )
    return token


def unpack(codes: list[bytes], more: list[bytes]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for code, bits in zip(reversed(codes), reversed(more)):
        low = np.frombuffer(code, np.uint8).astype(np.uint32)
        low[np.unpackbits(np.frombuffer(bits, np.uint8), count=len(low)).astype(bool)] |= ids << np.uint32(8)
        ids = low
    return ids


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into new token files at ``path``.

    Documents follow each other by ``doc_id`` (nulls first; repeated ids by a
    hash of their text). A null or empty text is its end id alone. An empty
    table makes files without segments. ``path`` must be in storage that all
    executors share, and not exist yet.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end = token_table(tokenizer_file), np.array([end_id], "<u4").tobytes()
        part, before, size = TaskContext.get().partitionId(), 0, 0
        doc_ids, parts = [], []

        def segment() -> pa.RecordBatch:
            codes, more, ranks = pack(np.frombuffer(b"".join(parts), "<u4"))
            row = {"part": part, "before": before, "doc_ids": doc_ids, "doc_tokens": [len(p) // 4 for p in parts],
                   "n_tokens": size, "codes": codes, "more": more, "ranks": ranks}
            return pa.RecordBatch.from_pylist([row], schema=SEGMENT_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                parts.append(table.encode(text.as_py()) + end)
                size += len(parts[-1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    before, size, doc_ids, parts = before + size, 0, [], []
        if parts:
            yield segment()

    ordered.mapInArrow(encode, SEGMENT).write.parquet(path)


SEGMENT_ARROW = pa.schema(
    [("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
     ("n_tokens", pa.int64()), *[(name, pa.list_(pa.binary())) for name in ("codes", "more", "ranks")]]
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files alone: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``.

    The checksum covers the ids, end id included, as little-endian 32-bit integers.
    """
    segments = spark.read.parquet(path)
    # One row per written partition, so the running total stays small.
    totals = segments.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start"))
    placed = segments.join(F.broadcast(starts), "part").select(
        (F.col("part_start") + F.col("before")).alias("start"), "doc_ids", "doc_tokens", "codes", "more"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                data = unpack(row["codes"].as_py(), row["more"].as_py()).astype("<u4").tobytes()
                tokens = row["doc_tokens"].values.to_numpy()
                ends = np.cumsum(tokens)
                sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), tokens.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(row["start"].as_py() + ends - tokens), pa.array(tokens), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
