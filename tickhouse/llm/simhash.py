"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each of 64 votes over the hashes of a text's
shingles. Documents within a few differing bits are linked. The bits are split
into parts, correlated ones together, since they say little when taken apart.
By the generalised pigeonhole principle two fingerprints within ``d`` bits agree
in some parts, wherever they differ. Dynamic programming goes through the parts
and shares the ``d`` bits out among them: a key covers the pairs that agree in its
parts, however many of the bits are left for the others. It chooses the keys for
which the fewest fingerprints are expected to meet, so a larger table gets longer
keys. Those that meet nobody are done. The others are verified: within one or two
bits of each other means having a common neighbour at one bit's distance at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.llm.groups import connected_groups, saved
from tickhouse.llm.textbatch import LOWER_ASCII, annotate

BITS = 64
MOST_PARTS = 9
LOWER = LOWER_ASCII.tobytes()


def fingerprint(text: str | None, shingle_words: int, seed: int) -> int:
    """The text's fingerprint as a signed long; zero without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined, votes, n = b" ".join(words), np.zeros(BITS, np.int64), max(len(words) - shingle_words, 0) + 1
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()[min(shingle_words, len(words)) - 1 :]
    for first in range(0, n, 1 << 16):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts[first : first + (1 << 16)], ends[first:])]
        votes += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def add_fingerprints(
    docs: DataFrame, text: str = "text", keep: list[str] | None = None, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """``docs`` with ``fingerprint``, a long, over lower-cased ``shingle_words``-word shingles, repeats included.

    A text of fewer words is one shingle; a null, empty or wordless one has
    fingerprint zero.
    """

    def work(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        values = [fingerprint(value.as_py(), shingle_words, seed) for value in batch.column(text)]
        return {"fingerprint": pa.array(values, pa.int64())}

    return annotate(docs, work, "fingerprint long", text, keep)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have both bit i and bit j set, over all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1)[:, ::-1].astype(np.float32)
            both, n = both + bits.T @ bits, n + len(bits)
        yield pa.record_batch({"cell": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), n).astype(np.int64)})

    sums = prints.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").collect()
    return sums[-1].n if sums else 0, np.array([row.n for row in sums[:-1]], float).reshape(-1, BITS)


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of about equal size, correlated ones together."""
    share = np.diag(both) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(both / n - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [min(free)]
        free.remove(group[0])
        while len(group) < -(-(len(free) + len(group)) // left) and free:
            nearest = max(free, key=lambda bit: related[bit, group].sum())
            group.append(nearest)
            free.remove(nearest)
        groups.append(sorted(group))
    return groups


def allocate(n: int, both: np.ndarray, distance: int) -> list[int]:
    """The bits of each key to probe, as masks, with the least estimated work.

    Work is the number of probes plus that of verifying the fingerprints that
    meet another by chance, per fingerprint.
    """
    share = np.diag(both) / n
    alike = 1 - 2 * share * (1 - share)  # the chance that two fingerprints agree in a bit
    plans = []
    for parts in range(distance + 1, MOST_PARTS + 1):
        groups = correlated_parts(n, both, parts)
        chances = [float(np.prod(alike[group])) for group in groups]

        @lru_cache(None)
        def cheapest(part: int, left: int, key: tuple[int, ...]) -> tuple[float, list[tuple[int, ...]]]:
            """Keys for all pairs that agree on ``key`` and differ in ``left`` bits at most from ``part`` on."""
            if not left:  # they agree on all the rest
                key += tuple(range(part, parts))
            met = min(1.0, n * float(np.prod([chances[i] for i in key])))
            here = 1 + met * (BITS + 1), [key]
            if not left or part == parts:
                return here
            same, other = cheapest(part + 1, left, (*key, part)), cheapest(part + 1, left - 1, key)
            return min(here, (same[0] + other[0], same[1] + other[1]))

        work, keys = cheapest(0, distance, ())
        plans.append((work, [sum(1 << bit for part in key for bit in groups[part]) for key in keys]))
    return min(plans)[1]


def flips(value, bits: list[int]) -> list:
    """``value`` with each of ``bits`` changed in turn."""
    return [value.bitwiseXOR(F.lit(as_long(1 << bit))) for bit in bits]


def as_long(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def link_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct fingerprints that connect all within ``distance`` (0 to 2) bits.

    ``prints`` holds distinct values in ``fingerprint``. Every pair within the
    distance is connected directly or through pairs that are within it too.
    """
    if not 0 <= distance <= 2:
        raise ValueError("fingerprints link at 0, 1 or 2 differing bits")
    n, both = bit_statistics(prints)
    value = F.col("fingerprint")
    if not n or not distance:
        return prints.select(value.alias("a"), value.alias("b")).limit(0)
    masks = [F.lit(as_long(mask)) for mask in allocate(n, both, distance)]
    probes = [F.struct(F.lit(i).alias("part"), value.bitwiseAND(mask).alias("key")) for i, mask in enumerate(masks)]
    probed = prints.select("fingerprint", F.explode(F.array(*probes)).alias("probe"))
    shared = probed.groupBy("probe").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
    met = probed.join(shared.where("low < high").select("probe"), "probe", "left_semi").select("fingerprint").distinct()
    # A list holds the fingerprints around one value, at most 65 of them.
    every = [*range(BITS)]
    if distance == 2:
        around = [value, *flips(value, every)]
    else:  # two fingerprints that differ in one bit are equal without it
        around = [F.struct(F.lit(bit), value.bitwiseAND(F.lit(as_long((1 << BITS) - 1 - (1 << bit))))) for bit in every]
    near = met.select("fingerprint", F.explode(F.array(*around)).alias("neighbour"))
    lists = near.groupBy("neighbour").agg(F.collect_set("fingerprint").alias("members")).where("size(members) > 1")
    return lists.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a != b").distinct()


def placed_in_groups(prints: DataFrame, distance: int) -> DataFrame:
    """``prints`` (one row for each ``fingerprint``) with ``group``, a long that all connected fingerprints share."""
    groups = connected_groups(link_fingerprints(prints.select("fingerprint"), distance))
    return prints.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").select(
        *prints.columns, F.coalesce("group", "fingerprint").alias("group")
    )


def group_documents(fingerprinted: DataFrame, distance: int = 2, columns: list[str] | None = None) -> DataFrame:
    """``fingerprinted`` with ``component_id``, the smallest ``doc_id`` among the documents reachable by links.

    Documents with equal fingerprints are linked, those without words among
    them. Repeated rows keep their number. Where a whole group lacks ids,
    ``component_id`` is null. ``columns`` names the columns to keep.
    """
    kept = columns or [c for c in fingerprinted.columns if c.lower() != "component_id"]
    prints = saved(fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    placed = placed_in_groups(prints, distance)
    smallest = placed.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "group").select("fingerprint", "component_id")
    return fingerprinted.join(named, "fingerprint").select(*kept, "component_id")


def remove_near_duplicates(docs: DataFrame, text: str = "text", shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest ``doc_id``.

    Columns and their order stay. Of repeated rows with that id one stays.
    Documents without an id can't stand for a group that has ids; a group
    without any keeps one of its documents. Unrelated texts are kept even if
    they share an id or lack one.
    """
    # An id may be missing or shared, so a document goes by its id and text. Structs are equal where both lack an id.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(text).alias("text_name")).alias("key")
    prints = saved(add_fingerprints(docs.select(key, F.col(text).alias("text")), "text", ["key"], shingle_words), "document-fingerprints")
    firsts = saved(prints.groupBy("fingerprint").agg(F.min("key").alias("key")), "fingerprints")
    chosen = placed_in_groups(firsts, distance).groupBy("group").agg(F.min("key").alias("key")).select("key")
    rows = docs.select(key, F.struct(*docs.columns).alias("row"))
    return rows.join(chosen, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
