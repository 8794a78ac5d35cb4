"""Removing long byte strings that occur more than once anywhere in a corpus.

Strings of a few fixed lengths are named and their names looked up across the
corpus. Names are made by doubling: that of ``2n`` bytes from a place on is made
of the names of its halves. A place whose name is unique leaves, since no longer
string from there can repeat.

Not all places need to be looked up. Places chosen by their content are the same in
every copy of a string. If a chosen place has a unique name, so have all
strings that hold it; if the name of a string longer than the threshold
repeats, so do all the strings inside it. The strings that neither rule
settles, mostly at the edges of repeated text, are looked up one by one, together
with the settled ones that may equal them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.llm.exchange import Batch, Questions, by_shard, converse, found_elsewhere, short_names, whole
from tickhouse.llm.textbatch import eights, stretch

THRESHOLD = 400
SHORT, LONG = 128, 512  # lengths that prove a place unique, and repeated
SPREAD = 16  # one place in so many is chosen; unique ones are sought among half of them


class Places:
    """The byte positions of a batch: their names by length and how much of their document follows."""

    def __init__(self, batch: Batch) -> None:
        self.data, self.offsets = whole(batch.docs)
        n = len(self.data)
        ends = np.repeat(self.offsets[1:].astype(np.int64), np.diff(self.offsets))
        self.rest = (ends - np.arange(n)).astype(np.int64 if n >> 31 else np.int32)
        self.names = {16: stretch(eights(self.data)[:n], 8, 16)}
        self.length = 16

    def named(self, length: int) -> np.ndarray:
        """Names of the ``length`` bytes from each place on."""
        while self.length * 2 <= length:
            shorter = self.names.pop(self.length) if self.length > 16 else self.names[16]
            self.length *= 2
            self.names[self.length] = stretch(shorter, self.length // 2, self.length)
        return stretch(self.names[self.length], self.length, length)

    def chosen(self, one_in: int, length: int) -> np.ndarray:
        """Places chosen by the 16 bytes that follow, with ``length`` bytes left."""
        picked = np.flatnonzero(self.names[16] & np.uint64(one_in - 1) == 0)
        return picked[self.rest[picked] >= length]


def spread(at: np.ndarray, reach: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in ``[a, a + reach)`` for some ``a`` in ``at``; ``a`` may be below zero."""
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, np.clip(at, 0, n), 1)
    np.add.at(change, np.clip(at + reach, 0, n), -1)
    return np.cumsum(change[:-1]) > 0


def ask_short(batch: Batch) -> Questions:
    places = Places(batch)
    at = places.chosen(2 * SPREAD, SHORT)
    names = np.unique(places.named(SHORT)[at]) if len(at) else np.zeros(0, np.uint64)
    return Questions([short_names(names[part], batch.shards).tobytes() for part in by_shard(names, batch.shards)])


def repeated(batch: Batch, names: np.ndarray) -> np.ndarray:
    """For each name whether it occurs again, here or in another batch."""
    _, number, counts = np.unique(names, return_inverse=True, return_counts=True)
    return ((counts > 1) | (batch.answered(np.uint8) > 0))[number]


def possible_long(places: Places, alive: np.ndarray) -> np.ndarray:
    at = places.chosen(SPREAD, LONG)
    return at[alive[at] & alive[at + LONG - THRESHOLD]]


def ask_long(batch: Batch) -> Questions:
    places = Places(batch)
    at, n = places.chosen(2 * SPREAD, SHORT), len(places.data)
    alone = at[~repeated(batch, places.named(SHORT)[at])] if len(at) else at
    alive = (places.rest >= THRESHOLD) & ~spread(alone - (THRESHOLD - SHORT), THRESHOLD - SHORT + 1, n)
    at = possible_long(places, alive)
    names = np.unique(places.named(LONG)[at]) if len(at) else np.zeros(0, np.uint64)
    return Questions([names[part].tobytes() for part in by_shard(names, batch.shards)], pack_notes(alive))


def pack_notes(*flags: np.ndarray) -> bytes:
    return b"".join(np.packbits(flag).tobytes() for flag in flags)


def noted(batch: Batch, n: int, flags: int) -> list[np.ndarray]:
    """The flags per place that the step before has packed."""
    packed = np.frombuffer(batch.notes, np.uint8).reshape(flags, -1)
    return [np.unpackbits(part, count=n).astype(bool) for part in packed]


def marks(places: Places, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each long string in ``at`` the name of the first chosen place in it, and whether it has one.

    Equal strings have equal marks, so they can find each other by them.
    """
    chosen = places.chosen(SPREAD, SHORT)
    if not len(chosen) or not len(at):
        return np.zeros(len(at), np.uint64), np.zeros(len(at), bool)
    first = chosen[np.minimum(np.searchsorted(chosen, at), len(chosen) - 1)]
    marked = (first >= at) & (first <= at + THRESHOLD - SHORT)
    return np.where(marked, places.named(SHORT)[first], np.uint64(0)), marked


def ask_marks(batch: Batch) -> Questions:
    """Which strings are still open; equal strings may be settled elsewhere, and must be found by those."""
    places = Places(batch)
    n = len(places.data)
    (alive,) = noted(batch, n, 1)
    at = np.flatnonzero(alive)
    names, marked = marks(places, at)
    long = possible_long(places, alive)
    known = long[repeated(batch, places.named(LONG)[long])] if len(long) else long
    settled = spread(known, LONG - THRESHOLD + 1, n)
    distinct, number = np.unique(names[marked], return_inverse=True)
    is_open = np.zeros(len(distinct), np.uint8)
    is_open[number[~settled[at[marked]]]] = 1
    parts = by_shard(distinct, batch.shards)
    bodies = [short_names(distinct[part], batch.shards).tobytes() + is_open[part].tobytes() for part in parts]
    return Questions(bodies, pack_notes(alive, settled))


def answer_marks(bodies: list[bytes]) -> list[bytes]:
    """A byte per mark: 1 if any batch has an open string with it."""
    asked = [(np.frombuffer(b, np.uint32, len(b) // 5), np.frombuffer(b, np.uint8, offset=len(b) // 5 * 4)) for b in bodies]
    wanted = np.unique(np.concatenate([names[is_open > 0] for names, is_open in asked]))
    return [np.isin(names, wanted).astype(np.uint8).tobytes() for names, _ in asked]


def ask_rest(batch: Batch) -> Questions:
    places = Places(batch)
    n = len(places.data)
    alive, settled = noted(batch, n, 2)
    at = np.flatnonzero(alive)
    names, marked = marks(places, at)
    _, number = np.unique(names[marked], return_inverse=True)
    wanted = np.ones(len(at), bool)
    wanted[marked] = batch.answered(np.uint8)[number] > 0
    at = at[wanted]
    sought = np.zeros(n, bool)
    sought[at] = True
    names = np.unique(places.named(THRESHOLD)[at]) if len(at) else np.zeros(0, np.uint64)
    return Questions([names[part].tobytes() for part in by_shard(names, batch.shards)], pack_notes(sought, settled))


def cut(batch: Batch) -> pa.Table:
    places = Places(batch)
    data, offsets, n = places.data, places.offsets, len(places.data)
    sought, starts = noted(batch, n, 2)
    at = np.flatnonzero(sought)
    if len(at):
        starts[at[repeated(batch, places.named(THRESHOLD)[at])]] = True
    removed = spread(np.flatnonzero(starts), THRESHOLD, n)
    kept, spans = [], []
    for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
        own = removed[a:b]
        edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2)
        spans.append([{"start": s, "end": e} for s, e in edges.tolist()])
        kept.append(data[a:b][~own].tobytes() if len(edges) else data[a:b].tobytes())
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.table({"doc_id": batch.docs["doc_id"], "n_bytes": np.diff(offsets).astype(np.int64),
                     "removed": pa.array(spans, pa.list_(span)), "kept": pa.array(kept, pa.binary())})


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (runs of bytes, end exclusive) and ``kept`` (the other bytes) of every document.

    A byte goes if it lies in a string of 400 bytes that also starts anywhere
    else, in the same document too; overlaps count and the input is judged, so
    repeated rows lose all of their long strings. Null texts are empty; texts
    of fewer than 400 bytes stay whole. ``kept`` may end within a character.
    Other columns are ignored.
    """
    steps = [
        (ask_short, found_elsewhere(np.uint32)),
        (ask_long, found_elsewhere(np.uint64)),
        (ask_marks, answer_marks),
        (ask_rest, found_elsewhere(np.uint64)),
    ]
    fields = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return converse(docs, steps, cut, fields)


def repeat_digests(cleaned: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and a digest of what is left."""
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cleaned.select(
        "doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
