"""Removing passages that an earlier document already has.

A passage is a run of 13 words. To find the ones that repeat without sending
every run, documents first ask about shorter runs of seven words that start at
cover positions: those whose place in the document, modulo seven, is 0, 1 or
3. The differences of these numbers make every remainder, so two equal runs of
13 words, wherever they start, have equal seven-word anchors that both start
at cover positions. Only runs around an anchor that occurs again are looked up
in full.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.llm.exchange import Batch, Questions, by_shard, converse, found_elsewhere, short_names, whole
from tickhouse.llm.textbatch import SPACED_WORDS, Words, split_words, stretch

PERIOD, COVER = 7, (0, 1, 3)
WINDOW = 2 * PERIOD - 1
NO_ID = np.iinfo(np.int64).max  # documents without an id come last


def read_words(batch: Batch) -> Words:
    return split_words(*whole(batch.docs), SPACED_WORDS)


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places and names of the seven-word runs at cover positions."""
    place = np.arange(len(words.start)) - np.repeat(words.bounds[:-1], words.per_text)
    at = np.flatnonzero(np.isin(place % PERIOD, COVER) & words.inside(PERIOD))
    return at, stretch(words.names(), 1, PERIOD)[at]


def ask_anchors(batch: Batch) -> Questions:
    names = np.unique(anchors(read_words(batch))[1])
    return Questions([short_names(names[part], batch.shards).tobytes() for part in by_shard(names, batch.shards)])


def candidate_windows(batch: Batch, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, names and document ids of the windows with an anchor that occurs again."""
    at, names = anchors(words)
    _, number, counts = np.unique(names, return_inverse=True, return_counts=True)
    again = (batch.answered(np.uint8) > 0) | (counts > 1)
    before = np.zeros(len(words.start) + WINDOW + 1, np.int64)
    before[at[again[number]] + 1] = 1
    before = np.cumsum(before)
    n = len(words.start)
    places = np.flatnonzero((before[PERIOD : n + PERIOD] > before[:n]) & words.inside(WINDOW))
    return places, *named_windows(batch, words, places)


def named_windows(batch: Batch, words: Words, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ids = batch.docs["doc_id"].fill_null(NO_ID).to_numpy()
    return stretch(words.names(), 1, WINDOW)[places], np.repeat(ids, words.per_text)[places]


def first_documents(names: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct names, the smallest id of each, and each entry's place among them."""
    known, number = np.unique(names, return_inverse=True)
    first = np.full(len(known), NO_ID)
    np.minimum.at(first, number, ids)
    return known, first, number


def ask_windows(batch: Batch) -> Questions:
    places, names, ids = candidate_windows(batch, read_words(batch))
    known, first, _ = first_documents(names, ids)
    notes = np.diff(places, prepend=0).astype(np.int32).tobytes()
    return Questions([known[p].tobytes() + first[p].tobytes() for p in by_shard(known, batch.shards)], notes)


def answer_windows(bodies: list[bytes]) -> list[bytes]:
    """A byte per window: 1 if it also starts in a document with a smaller id in another batch."""
    asked = [np.frombuffer(body, np.uint64).reshape(2, -1) for body in bodies]
    names, ids = np.concatenate(asked, axis=1)
    known, first, _ = first_documents(names, ids.view(np.int64))
    return [(first[np.searchsorted(known, own)] < ids.view(np.int64)).astype(np.uint8).tobytes() for own, ids in asked]


def keep_first(batch: Batch) -> pa.Table:
    words = read_words(batch)
    places = np.cumsum(np.frombuffer(batch.notes, np.int32))
    names, ids = named_windows(batch, words, places)
    _, first, number = first_documents(names, ids)
    repeated = places[(ids > first[number]) | (batch.answered(np.uint8)[number] > 0)]
    change = np.zeros(len(words.start) + 1, np.int64)
    change[repeated] += 1
    change[repeated + WINDOW] -= 1
    kept = np.cumsum(change[:-1]) == 0
    texts = []
    for row, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
        own = (batch.docs["text"][row].as_py() or "").encode().split() if b > a else []
        texts.append(b" ".join(own if kept[a:b].all() else compress(own, kept[a:b])).decode())
    total = np.concatenate([[0], np.cumsum(~kept)])
    return pa.table({"doc_id": batch.docs["doc_id"], "n_words": words.per_text,
                     "n_removed": total[words.bounds[1:]] - total[words.bounds[:-1]], "kept": pa.array(texts, pa.string())})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the other words, joined by blanks) of every document.

    A word goes if it lies in a run of 13 words that also starts in a document
    with a smaller ``doc_id``; runs are judged on the input. Repeated rows and
    documents that share an id don't take words from each other. Documents
    without an id count as the last ones. A null, empty or wordless text has
    no words and an empty ``kept``. Other columns are ignored.
    """
    steps = [(ask_anchors, found_elsewhere(np.uint32)), (ask_windows, answer_windows)]
    return converse(docs, steps, keep_first, "doc_id long, n_words long, n_removed long, kept string")


def passage_digests(cleaned: DataFrame) -> DataFrame:
    """Per document: words, removed words and a digest of the kept text."""
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
