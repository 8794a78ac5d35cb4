"""Finding benchmark passages in training documents.

Texts are normalised to words: runs of ASCII letters and digits, in lower
case, and of characters beyond ASCII. Every run of 13 words of a benchmark item
is a window; a shorter item is one window as a whole. Executors get a hash set
of the windows, look up every window of every document and verify each hit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.llm.textbatch import PLAIN_WORDS, annotate, slices, split_words, stretch

WINDOW_WORDS = 13
# Benchmark bytes sent to executors at once. A larger benchmark is searched in parts.
PART_BYTES = 16 << 20
SLOTS = 20  # bits of a name that the quick test looks at


@dataclass
class WindowSet:
    """Benchmark windows of one length by name, with their text and the items that hold them."""

    found: dict[int, tuple[bytes, set[str]]] = field(default_factory=dict)

    def add(self, name: int, text: bytes, item: str | None) -> None:
        self.found.setdefault(name, (text, set()))[1].update([item] if item is not None else [])

    def freeze(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted names and the quick test: which leading bits occur."""
        names = np.sort(np.fromiter(self.found, np.uint64, len(self.found)))
        slots = np.zeros(1 << SLOTS, bool)
        slots[names >> np.uint64(64 - SLOTS)] = True
        return names, slots


def windows_of(items: list[tuple[str | None, str]]) -> dict[int, WindowSet]:
    """The windows of (item id, text) rows by their length in words."""
    sets: dict[int, WindowSet] = {}
    for item, text in items:
        data = np.frombuffer(text.encode(), np.uint8)
        words = split_words(data, np.array([0, len(data)]), PLAIN_WORDS, lower=True)
        length = min(WINDOW_WORDS, len(words.start))
        if length:
            for i, name in enumerate(stretch(words.names(), 1, length).tolist()):
                sets.setdefault(length, WindowSet()).add(name, words_text(words, i, length), item)
    return sets


def words_text(words, first: int, length: int) -> bytes:
    return b" ".join(words.data[words.start[i] : words.end[i]].tobytes() for i in range(first, first + length))


def mark_windows(docs: DataFrame, items: list[tuple[str | None, str]], text: str, keep: list[str]) -> DataFrame:
    """``docs`` with word counts, a bitmap of the words inside windows, and the items that occur.

    What an earlier pass left in ``earlier_hits`` and ``earlier_items`` is joined in.
    """
    known = docs.sparkSession.sparkContext.broadcast(windows_of(items))

    def work(batch: pa.RecordBatch) -> dict[str, pa.Array | np.ndarray]:
        frozen = {length: (*windows.freeze(), windows.found) for length, windows in known.value.items()}
        counts, hits, bitmaps, found = [], [], [], []
        for data, offsets in slices(batch.column(text)):
            words = split_words(data, offsets, PLAIN_WORDS, lower=True)
            change = np.zeros(len(words.start) + 1, np.int64)
            items_of: list[set[str]] = [set() for _ in range(len(offsets) - 1)]
            base = words.names()
            for length, (sorted_names, slots, windows) in frozen.items():
                names = stretch(base, 1, length)
                likely = np.flatnonzero(slots[names >> np.uint64(64 - SLOTS)])
                likely = likely[words.inside(length)[likely]]
                place = np.minimum(np.searchsorted(sorted_names, names[likely]), len(sorted_names) - 1)
                for i in likely[sorted_names[place] == names[likely]].tolist():
                    window, owners = windows[int(names[i])]
                    if words_text(words, i, length) == window:
                        change[i] += 1
                        change[i + length] -= 1
                        items_of[np.searchsorted(words.bounds, i, "right") - 1] |= owners
            hit = np.cumsum(change[:-1]) > 0
            for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
                row, own = len(bitmaps), hit[a:b]
                if "earlier_hits" in batch.schema.names:
                    before = np.frombuffer(batch.column("earlier_hits")[row].as_py(), np.uint8)
                    own = own | np.unpackbits(before, count=len(own)).astype(bool)
                    items_of[i] |= {*batch.column("earlier_items")[row].as_py()}
                hits.append(int(own.sum()))
                bitmaps.append(np.packbits(own).tobytes())
            counts.append(words.per_text)
            found += [sorted(i) for i in items_of]
        return {
            "n_words": np.concatenate([np.zeros(0, np.int64), *counts]),
            "n_hit": pa.array(hits, pa.int64()),
            "hit_words": pa.array(bitmaps, pa.binary()),
            "item_ids": pa.array(found, pa.list_(pa.string())),
        }

    return annotate(docs, work, "n_words long, n_hit long, hit_words binary, item_ids array<string>", text, keep)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None, part_bytes: int = PART_BYTES
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``hit_words``, ``item_ids`` and ``contaminated``.

    ``n_hit`` counts the words inside any occurrence of a window of
    ``benchmark`` (``item_id``, ``text``), ``hit_words`` is their bitmap,
    ``item_ids`` lists the items with occurring windows (sorted as strings,
    each once), and ``contaminated`` says that at least one word in twenty is
    hit. A null, empty or wordless text has no words and is clean; wordless
    items match nothing. Words of an item without an id are hit too, but
    ``item_ids`` can't list it. Repeated items count once.
    ``keep`` names the columns of ``docs`` to keep; one named like a new
    column gives way to it.

    A benchmark of more than ``part_bytes`` is searched in parts of about
    that size, one after the other over the same documents.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna(subset=["text"])
    parts = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes + 1
    kept = docs.columns if keep is None else keep
    marked = docs
    for i in range(parts):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == i) if parts > 1 else items
        rows = [(row.item_id, row.text) for row in part.toLocalIterator()]
        if i:
            marked = marked.drop("earlier_hits", "earlier_items").withColumnsRenamed({"hit_words": "earlier_hits", "item_ids": "earlier_items"})
        through = [*dict.fromkeys([*kept, text])] if i < parts - 1 else [*kept]
        marked = mark_windows(marked, rows, text, through + ["earlier_hits", "earlier_items"] * bool(i))
    share = (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    return marked.drop("earlier_hits", "earlier_items").withColumn("contaminated", share)


def contamination_digests(found: DataFrame) -> DataFrame:
    """Per document: word counts, the number of items found, a digest of their ids, and the verdict."""
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
