"""Ranked lexical search: the best documents for each of a set of queries, found by dual-tree search.

A term's share of a score grows with its count in the document, shrinks with
the document's length and is weighted by its rarity, all in whole numbers.
Documents become rows of such shares, queries rows of weights, and a score is
their product. Both kinds of rows lie in trees whose nodes hold the greatest
value of each term below them. The product of two nodes bounds every score
between their rows, so once each query has enough good documents, pairs of
nodes that cannot beat the weakest of them are left out, and the rest is scored
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.llm.groups import saved
from tickhouse.llm.textbatch import PLAIN_WORDS, annotate, slices, split_words

# Bytes of query text, and numbers in a block of documents, that a task holds at a time.
PART_BYTES = 1 << 20
BLOCK_CELLS = 4 << 20
LEAF = 8
SLOTS = 20  # leading bits of a name that the quick test looks at
# Queries get their first bounds from about so many documents.
TRIAL_DOCUMENTS = 10_000
LAST = np.iinfo(np.int64).max  # stands for a missing id, which comes last
EXACT = 1 << 53  # floats hold whole numbers up to here
MOST_SHARE = 1_000_000  # a term's share of a score stays below this, before its weight


@dataclass
class Queries:
    """Query texts as counts of their distinct terms."""

    names: np.ndarray  # sorted names of the terms
    counts: np.ndarray  # queries x terms

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        found = []
        for data, offsets in slices(pa.array(texts, pa.string())):
            words = split_words(data, offsets, PLAIN_WORDS, lower=True)
            found += np.split(words.names(), words.bounds[1:-1])
        names = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
        rows = [np.bincount(np.searchsorted(names, own), minlength=len(names)) for own in found]
        return cls(names, np.array(rows, np.int64).reshape(len(texts), len(names)))


def count_terms(docs: DataFrame, names: np.ndarray, text: str) -> DataFrame:
    """``doc_id``, the number of all terms in each document, and its counts of the terms in ``names``."""
    known = docs.sparkSession.sparkContext.broadcast(names)

    def work(batch: pa.RecordBatch) -> dict[str, pa.Array | np.ndarray]:
        names = known.value
        slots = np.zeros(1 << SLOTS, bool)
        slots[names >> np.uint64(64 - SLOTS)] = True
        lengths, sizes, terms, counts = [], [np.zeros(1, np.int64)], [], []
        for data, offsets in slices(batch.column(text)):
            words = split_words(data, offsets, PLAIN_WORDS, lower=True)
            own = words.names()
            likely = np.flatnonzero(slots[own >> np.uint64(64 - SLOTS)])
            place = np.minimum(np.searchsorted(names, own[likely]), len(names) - 1)
            same = names[place] == own[likely]
            doc = np.repeat(np.arange(len(offsets) - 1), words.per_text)[likely[same]]
            cells, often = np.unique(doc * len(names) + place[same], return_counts=True)
            lengths.append(words.per_text)
            sizes.append(np.bincount(cells // len(names), minlength=len(offsets) - 1))
            terms.append(cells % len(names))
            counts.append(often)
        bounds = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
        lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), pa.int64())) for parts in (terms, counts)]
        return {"n_terms": np.concatenate([np.zeros(0, np.int64), *lengths]), "terms": lists[0], "counts": lists[1]}

    return annotate(docs, work, "n_terms long, terms array<long>, counts array<long>", text, ["doc_id"])


def term_statistics(counted: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and how many documents hold each of the queries' terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(terms + 2, np.int64)
        for batch in batches:
            sums[:terms] += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
            length = batch.column("n_terms").to_numpy()
            sums[terms:] += (length > 0).sum(), length.sum()
        yield pa.record_batch({"term": np.arange(terms + 2), "n": sums})

    totals = counted.select("terms", "n_terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    sums = np.zeros(terms + 2, np.int64)
    for term, n in totals.toLocalIterator():  # no more rows than the queries have terms
        sums[term] = n
    return int(sums[-2]), int(sums[-1]), sums[:-2]


class Tree:
    """Rows in an order that keeps similar ones together, and the greatest values of ever smaller groups of them."""

    def __init__(self, rows: np.ndarray) -> None:
        leaves = 1 << max(-(-len(rows) // LEAF) - 1, 0).bit_length()
        self.order = np.arange(leaves * LEAF)  # places beyond the last row are empty
        self.rows = np.concatenate([rows, np.zeros((leaves * LEAF - len(rows), rows.shape[1]), rows.dtype)])
        size = len(self.rows)
        while size > LEAF:
            for first in range(0, len(self.rows), size):
                group = self.order[first : first + size]
                near = self.rows[group] @ self.rows[group[0]]
                far = self.rows[group] @ self.rows[group[near.argmin()]]
                self.order[first : first + size] = group[np.argsort(near - far, kind="stable")]
            size //= 2
        self.rows = self.rows[self.order]
        self.levels = [self.rows.reshape(leaves, LEAF, -1).max(axis=1)]
        while len(self.levels[0]) > 1:
            self.levels.insert(0, self.levels[0].reshape(len(self.levels[0]) // 2, 2, -1).max(axis=1))


def promising(queries: Tree, docs: Tree, weakest: np.ndarray) -> np.ndarray:
    """Which leaves of ``queries`` (rows) and ``docs`` (columns) may hold a score that matters.

    ``weakest`` is what a score must reach for each query in tree order. From the
    roots down, only children of pairs that are still open are looked at.
    """
    needs = [weakest.reshape(-1, LEAF).min(axis=1)]
    while len(needs[0]) > 1:
        needs.insert(0, needs[0].reshape(-1, 2).min(axis=1))
    alive = np.ones((1, 1), bool)
    for depth in range(max(len(queries.levels), len(docs.levels))):
        at, to = min(depth, len(queries.levels) - 1), min(depth, len(docs.levels) - 1)
        left, right = queries.levels[at], docs.levels[to]
        alive = alive.repeat(len(left) // len(alive), axis=0).repeat(len(right) // alive.shape[1], axis=1)
        rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        bounds = left[rows] @ right[columns].T
        alive[np.ix_(rows, columns)] &= (bounds > 0) & (bounds >= needs[at][rows, None])
    return alive


class Ranking:
    """The ``most`` best documents of each query so far: higher scores first, then smaller ids."""

    def __init__(self, weights: np.ndarray, least: np.ndarray, most: int) -> None:
        self.tree, self.most, self.queries = Tree(weights), most, len(weights)
        # Every query needs at least a score of 1; empty places in the tree can't be reached.
        self.least = np.full(len(self.tree.order), LAST)
        self.least[: self.queries] = np.maximum(least, 1)
        self.found = np.zeros((3, 0), np.int64)  # query, score, document

    def add(self, shares: np.ndarray, ids: np.ndarray) -> None:
        docs = Tree(shares)
        weakest = self.least[self.tree.order]
        alive = promising(self.tree, docs, weakest)
        new = [self.found]
        for leaf in np.flatnonzero(alive.any(axis=0)):
            rows = np.flatnonzero(alive[:, leaf].repeat(LEAF))
            places = slice(leaf * LEAF, leaf * LEAF + LEAF)
            scores = self.tree.rows[rows] @ docs.rows[places].T
            row, column = np.nonzero(scores >= weakest[rows, None])
            if len(row):
                new.append(np.array([self.tree.order[rows[row]], scores[row, column], ids[docs.order[places][column]]], np.int64))
        query, score, doc = found = np.concatenate(new, axis=1)
        order = np.lexsort((doc, -score, query))
        first = np.searchsorted(query[order], np.arange(self.queries + 1))
        place = np.arange(len(order)) - first[query[order]]
        self.found = found[:, order[place < self.most]]
        full = np.flatnonzero(np.diff(first) >= self.most)
        self.least[full] = np.maximum(self.least[full], score[order[first[full] + self.most - 1]])


@dataclass
class Search:
    """A set of queries with all that their scores depend on."""

    ids: pa.Array
    weights: np.ndarray  # queries x terms
    documents: int
    terms: int
    most: int
    least: np.ndarray  # what each query's best documents are known to reach

    def best(self, counted: DataFrame, id_type: str) -> DataFrame:
        """The best documents of ``counted``: ``query`` (its number), ``item_id``, ``doc_id``, ``score`` and ``rank``."""
        known = counted.sparkSession.sparkContext.broadcast(self)
        fields = f"query long, item_id {id_type}, doc_id long, score long"
        found = counted.mapInArrow(lambda batches: known.value.scan(batches), fields)
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= self.most)

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of one task."""
        columns = self.weights.shape[1]
        greatest = int(self.weights.sum(axis=1).max(initial=0)) * MOST_SHARE
        kind = np.float64 if greatest < EXACT else np.int64
        ranking = Ranking(self.weights.astype(kind), self.least, self.most)
        block = BLOCK_CELLS // max(columns, 1) + 1
        for batch in batches:
            for first in range(0, len(batch), block):
                part = batch.slice(first, block)
                length, terms = part.column("n_terms").to_numpy(), part.column("terms")
                often = part.column("counts").flatten().to_numpy()
                row = np.repeat(np.arange(len(part)), terms.value_lengths().to_numpy())
                damping = 75 + 25 * length * self.documents // self.terms
                shares = np.zeros((len(part), columns), kind)
                shares[row, terms.flatten().to_numpy()] = 1000 * MOST_SHARE * often // (1000 * often + 12 * damping[row])
                ranking.add(shares, part.column("doc_id").fill_null(LAST).to_numpy())
        query, score, doc = ranking.found
        yield pa.record_batch(
            {"query": query, "item_id": self.ids.take(pa.array(query)), "doc_id": pa.array(doc, mask=doc == LAST), "score": score})


def search_part(docs: DataFrame, queries: pa.Table, most: int, text: str, id_type: str) -> DataFrame:
    """The best documents for queries that fit into a task's memory."""
    wanted = Queries.of(queries["text"].to_pylist())
    counted = saved(count_terms(docs, wanted.names, text), "term-counts")
    documents, terms, holding = term_statistics(counted, len(wanted.names))
    rarity = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    search = Search(queries["item_id"].combine_chunks(), wanted.counts * np.maximum(rarity, 0), documents, max(terms, 1), most,
                    np.zeros(len(queries), np.int64))
    if documents > 2 * TRIAL_DOCUMENTS:
        trial = counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(documents // TRIAL_DOCUMENTS)) == 0)
        for row in search.best(trial, id_type).where(F.col("rank") == most).toLocalIterator():
            search.least[row["query"]] = row["score"]
    return search.best(counted, id_type)


def rank_documents(docs: DataFrame, queries: DataFrame, most: int = 20, text: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """The ``most`` best documents for each of ``queries``: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``queries`` has ``item_id`` and ``text``. Terms are runs of ASCII letters (in
    lower case), digits and characters beyond ASCII. Only scores above 0 count;
    equal ones go by ``doc_id``, a missing one last. Null, empty and wordless texts
    find nothing and are never found. Repeated documents are ranked one by one,
    repeated queries once; queries that share an id or lack one are ranked each
    by itself. Other columns are left out.

    Queries of more than ``part_bytes`` are searched in parts of about that
    size, one after the other over all documents.
    """
    asked = queries.select("item_id", "text").where("text is not null").distinct()
    parts = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes + 1
    id_type = queries.schema["item_id"].dataType.simpleString()
    results = []
    for i in range(parts):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == i)
        results.append(search_part(docs, part.toArrow(), most, text, id_type))
    return reduce(DataFrame.unionByName, results).select("item_id", "rank", "doc_id", "score")
