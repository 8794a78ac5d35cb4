"""Near-duplicate vectors through spherical-cap filters.

A filter is a direction; it holds the vectors within a cap around it. The
directions are a structured code: after a random rotation a vector is cut in
two halves, each half has its own list of random directions, and every
combination of one direction per half is a filter. The best combinations are
listed from the sorted scores of the halves, without trying all of them. Close
vectors share filters with high probability; a few independent codes make a
miss unlikely. Vectors meet in their common filters and are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.llm.groups import connected_groups, saved

CODES = 3
FILTERS_PER_CODE = 12  # what a typical vector exceeds in one code
FILTER_ROWS = 64  # vectors that a typical filter holds at most
BLOCK_ROWS = 1000  # vectors of a filter compared in one task at a time


@dataclass(frozen=True)
class CapFilters:
    """The filters for vectors of one dimension; ``size`` directions per half."""

    dimension: int
    size: int

    def codes(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per code: the rotation and the two halves' directions."""
        random, half = np.random.default_rng(self.dimension), (self.dimension + 1) // 2

        def directions(width: int) -> np.ndarray:
            drawn = random.standard_normal((self.size, max(width, 1)))
            return (drawn / np.linalg.norm(drawn, axis=1, keepdims=True))[:, :width]

        return [
            (np.linalg.qr(random.standard_normal((self.dimension, self.dimension)))[0],
             directions(half), directions(self.dimension - half))
            for _ in range(CODES)
        ]

    def threshold(self) -> float:
        """The score that a random vector exceeds in about ``FILTERS_PER_CODE`` filters of a code."""
        rotation, one, two = self.codes()[0]
        drawn = np.random.default_rng(0).standard_normal((100, self.dimension))
        drawn = drawn / np.linalg.norm(drawn, axis=1, keepdims=True) @ rotation
        best = []
        for a, b in zip(drawn[:, : one.shape[1]] @ one.T, drawn[:, one.shape[1] :] @ two.T):
            top = np.add.outer(np.sort(a)[::-1][:64], np.sort(b)[::-1][:64])
            best.append(np.sort(top, axis=None)[::-1][min(FILTERS_PER_CODE, top.size) - 1])
        return float(np.median(best))

    def decode(self, unit: np.ndarray, threshold: float) -> list[np.ndarray]:
        """Numbers of all filters that each unit vector exceeds, and of its best one in each code in any case."""
        found: list[list[np.ndarray]] = [[] for _ in unit]
        for number, (rotation, one, two) in enumerate(self.codes()):
            turned = unit @ rotation
            scores = turned[:, : one.shape[1]] @ one.T, turned[:, one.shape[1] :] @ two.T
            for row, (a, b) in enumerate(zip(*scores)):
                near_a, near_b = np.flatnonzero(a >= threshold - b.max()), np.flatnonzero(b >= threshold - a.max())
                i, j = np.nonzero(np.add.outer(a[near_a], b[near_b]) >= threshold)
                i, j = np.append(near_a[i], a.argmax()), np.append(near_b[j], b.argmax())
                found[row].append((number * self.size + i) * self.size + j)
        return [np.unique(np.concatenate(f)) for f in found]


def link_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Two rows are linked if the cosine of their embeddings, in double
    precision, is at least ``least``. ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest ``vec_id`` reachable by links
    and ``kept`` marks the row that has it. Null, empty and zero vectors and
    those with null or non-finite components link with nothing; neither do
    vectors of different dimensions. Equal vectors are compared once and count
    as many times as they occur. Filters may miss a few pairs just above
    ``least``; no pair below it is linked.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0
    )
    rows = vectors.select("vec_id", "embedding")
    classes = saved(
        rows.where(F.coalesce(good, F.lit(False)))
        .groupBy("embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("class", F.xxhash64("embedding")),
        "vector-classes",
    )
    facts = classes.groupBy(F.size("embedding").alias("dimension")).agg(F.count("*").alias("n")).collect()
    filters = {}
    for fact in facts:
        # The code grows with the table, so that filters stay small, but not so small that there is a group for every pair.
        size = int(np.clip(2 ** np.ceil(np.log2(np.sqrt(fact.n * FILTERS_PER_CODE / FILTER_ROWS))), 16, 8192))
        filters[fact.dimension] = CapFilters(fact.dimension, size)
    thresholds = {dimension: f.threshold() for dimension, f in filters.items()}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            embedding = batch.column("embedding")
            lengths = embedding.value_lengths().to_numpy(zero_copy_only=False)
            lists: list = [None] * len(batch)
            for dimension in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == dimension)
                unit = unit_rows(embedding.take(pa.array(at)))
                for i, found in zip(at.tolist(), filters[dimension].decode(unit, thresholds[dimension])):
                    lists[i] = found
            yield pa.RecordBatch.from_arrays(
                [batch.column("class"), batch.column("copies"), embedding, pa.array(lists, pa.list_(pa.int64()))],
                names=["class", "copies", "embedding", "filters"],
            )

    fields = f"class long, copies long, embedding {dict(classes.dtypes)['embedding']}, filters array<long>"
    decoded = saved(classes.mapInArrow(decode, fields), "vector-filters")
    member = decoded.select(F.size("embedding").alias("dimension"), F.explode("filters").alias("filter"), "class")
    # A large filter is cut into blocks, and each pair of blocks is a task of its own.
    crowded = member.groupBy("dimension", "filter").count().where("count > 1").select(
        "dimension", "filter", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")
    )
    placed = (
        member.join(crowded, ["dimension", "filter"])
        .withColumn("own", F.pmod("class", "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("class", "dimension", "filter", "own", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    )
    met = placed.join(decoded, "class").groupBy("dimension", "filter", "x", "y")
    compared = saved(met.applyInArrow(lambda table: compare(table, least), "class long, links long, first long"), "vector-links")
    counted = compared.groupBy("class").agg(F.sum("links").alias("links"))
    groups = connected_groups(compared.select(F.col("class").alias("a"), F.col("first").alias("b")).where("a != b"))
    known = classes.join(counted, "class", "left").join(groups.withColumnRenamed("id", "class"), "class", "left").select(
        "embedding", "first_id", F.coalesce("group", "class").alias("group"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    smallest = known.groupBy("group").agg(F.min("first_id").alias("component_id"))
    known = known.join(smallest, "group").select("embedding", "n_links", "component_id")
    result = rows.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def unit_rows(embedding: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as unit vectors in double precision."""
    rows = embedding.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(embedding), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of tiny and huge numbers in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def compare(table: pa.Table, least: float) -> pa.Table:
    """Links among the vectors of one filter (or between two of its blocks), for each vector that has any.

    A pair counts only in the first of the filters it shares, so that sums
    over filters count it once. ``first`` is a vector of the same connected
    group, the same for all of a group.
    """
    ids, copies = table["class"].to_numpy(), table["copies"].to_numpy()
    unit, here = unit_rows(table["embedding"].combine_chunks()), table["filter"][0].as_py()
    linked = unit @ unit.T >= least
    own = table["own"].to_numpy()
    if table["x"][0] != table["y"][0]:
        linked &= own[:, None] != own[None, :]
    np.fill_diagonal(linked, False)
    row, column = np.nonzero(linked)
    if len(row):
        lists = table["filters"].combine_chunks()
        values, of = lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
        used = np.unique(row)
        earlier = (values < here) & np.isin(of, used)
        values, of = values[earlier], of[earlier]
        _, number, holders = np.unique(values, return_inverse=True, return_counts=True)
        common = holders[number] > 1
        _, number = np.unique(number[common], return_inverse=True)
        shared = np.zeros((len(ids), number.max(initial=0) + 1), np.float32)
        shared[of[common], number] = 1
        linked[np.ix_(used, used)] &= shared[used] @ shared[used].T == 0
        row, column = np.nonzero(linked)
    links = np.bincount(row, copies[column], len(ids)).astype(np.int64)
    first = np.arange(len(ids))
    while True:  # spread the smallest number over each connected group
        lower = first.copy()
        np.minimum.at(lower, row, first[column])
        if (lower == first).all():
            break
        first = lower
    has = np.unique(row)
    return pa.table({"class": ids[has], "links": links[has], "first": ids[first[has]]})
