"""Scoring texts with a word-pair language model learnt from the corpus itself.

The model is a trie of word pairs, cut into shards. A shard's trie has a level
of contexts, a level of the words that follow them, and monotone pointers from
one to the other; all are Elias-Fano sequences, so an entry costs little more
than the logarithm of the average gap. Each pair has its count and each context
its number of successors, quantised to one byte. A query finds its context, then
the word as a successor relative to the context's range.

Every batch of documents sends its pairs once, with their counts in training
texts, and gets the model's answers for them. Contexts so frequent that one
shard would be crowded are spread over all shards by their successors. What
smoothing needs to know of all shards, the discount and the successors of spread
contexts, comes as parts with every shard's answer; the batch adds them up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickhouse.llm.exchange import Batch, Questions, by_shard, converse, whole
from tickhouse.llm.textbatch import K1, SPACED_WORDS, pair, split_words

END, START = np.uint64(0x6A09E667F3BCC909), np.uint64(0xBB67AE8584CAA73B)
HALF = np.uint64(32)
PRIOR = 0.1  # added to every word's count
STEP = np.log(2**32) / 254  # a byte covers counts from 1 to 2**32 in equal ratios; 0: none


class EliasFano:
    """A sorted sequence of 64-bit numbers: low bits as they are, high bits as gaps in a bitmap."""

    def __init__(self, values: np.ndarray) -> None:
        self.n = len(values)
        gap = (int(values[-1]) if self.n else 0) // max(self.n, 1)
        self.low_bytes = min(7, max(gap.bit_length() // 8, 0))
        self.shift = np.uint64(8 * self.low_bytes)
        self.low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.low_bytes].copy()
        high = (values >> self.shift).astype(np.int64)
        ones = np.zeros(self.n + (int(high[-1]) if self.n else 0) + 1, bool)
        ones[high + np.arange(self.n)] = True
        self.high = np.packbits(ones)
        # The directory: how many values come before each high part.
        self.before = np.flatnonzero(~ones) - np.arange(len(ones) - self.n)

    def at(self, i: np.ndarray) -> np.ndarray:
        """The values at places ``i``."""
        whole = np.zeros((len(i), 8), np.uint8)
        whole[:, : self.low_bytes] = self.low[i]
        high = np.searchsorted(self.before, i, "right").astype(np.uint64)
        return whole.view("<u8").ravel() | high << self.shift

    def find(self, values: np.ndarray) -> np.ndarray:
        """Places of the first entries not below ``values``: binary search within a value's high part."""
        high = np.minimum(values >> self.shift, np.uint64(len(self.before))).astype(np.int64)
        edges = np.concatenate([[0], self.before, [self.n]])
        low, top = edges[high], edges[np.minimum(high + 1, len(edges) - 1)]
        while (busy := low < top).any():
            middle = (low + top) // 2
            less = np.zeros(len(values), bool)
            less[busy] = self.at(middle[busy]) < values[busy]
            low, top = np.where(busy & less, middle + 1, low), np.where(busy & ~less, middle, top)
        return low


def quantised(counts: np.ndarray) -> np.ndarray:
    """Counts as bytes: exact up to 11, beyond that within a twentieth."""
    return np.where(counts > 0, 1 + np.rint(np.log(np.maximum(counts, 1)) / STEP), 0).astype(np.uint8)


def restored(code: np.ndarray) -> np.ndarray:
    return np.where(code > 0, np.rint(np.exp((code.astype(float) - 1) * STEP)), 0.0)


class PairTrie:
    """One shard's contexts and successors with their counts.

    ``pairs`` are sorted numbers, context in the high half and word in the
    low one.
    """

    def __init__(self, pairs: np.ndarray, counts: np.ndarray) -> None:
        contexts, first = np.unique(pairs >> HALF, return_index=True)
        self.sizes = np.diff(np.append(first, len(pairs)))
        self.contexts = EliasFano(contexts)
        self.pointers = EliasFano(np.append(first, len(pairs)).astype(np.uint64))
        # Successors count on from context to context, which keeps them sorted.
        self.words = EliasFano((np.repeat(np.arange(len(contexts), dtype=np.uint64), self.sizes) << HALF) | (pairs & np.uint64(0xFFFFFFFF)))
        self.count, self.successors = quantised(counts), quantised(self.sizes)

    def rows(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``contexts`` the shard has, and their rows."""
        if not self.contexts.n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        row = np.minimum(self.contexts.find(contexts), self.contexts.n - 1)
        known = np.flatnonzero(self.contexts.at(row) == contexts)
        return known, row[known]

    def spread(self, contexts: np.ndarray) -> np.ndarray:
        """How many successors each of ``contexts`` has in this shard."""
        sizes = np.zeros(len(contexts), np.int64)
        known, row = self.rows(contexts)
        sizes[known] = self.sizes[row]
        return sizes

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes for the pair's count and for the number of its context's successors."""
        count, successors = np.zeros((2, len(pairs)), np.uint8)
        known, row = self.rows(pairs >> HALF)
        if len(known):
            successors[known] = self.successors[row]
            sought = (row.astype(np.uint64) << HALF) | (pairs[known] & np.uint64(0xFFFFFFFF))
            place = np.minimum(self.words.find(sought), self.words.n - 1)
            seen = (self.words.at(place) == sought) & (place.astype(np.uint64) < self.pointers.at(row + 1))
            count[known[seen]] = self.count[place[seen]]
        return count, successors


class Tokens:
    """A batch's words, an end after each text, and whether the text serves for training."""

    def __init__(self, batch: Batch) -> None:
        words = split_words(*whole(batch.docs), SPACED_WORDS, lower=True)
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.names = np.insert(words.names(), words.bounds[1:], END)
        self.training = np.repeat(~batch.docs["held_out"].to_numpy(), np.diff(self.bounds))
        self.distinct, self.number = np.unique(self.names, return_inverse=True)
        # The word before each token, as a place in ``contexts``.
        self.contexts = np.append(self.distinct, START)
        self.before = np.roll(self.number, 1)
        self.before[self.bounds[:-1]] = len(self.distinct)

    def context_totals(self, totals: np.ndarray) -> np.ndarray:
        """How often training texts have each context; a text's start is as common as its end."""
        return np.append(totals, totals[np.searchsorted(self.distinct, END)])

    def pairs(self, common: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs, sorted by shard, each token's place among them, and their shards."""
        context, spread = self.contexts[self.before], common[self.before]
        key = np.where(spread, pair(context, self.names), context * K1)
        shard = (key >> np.uint64(40)) % np.uint64(shards)
        joined = (context & ~np.uint64(0xFFFFFFFF)) | (self.names >> HALF)
        order = np.lexsort((joined, shard))
        new = np.ones(len(order), bool)
        new[1:] = (joined[order][1:] != joined[order][:-1]) | (shard[order][1:] != shard[order][:-1])
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        return joined[order][new], place, shard[order][new]


def ask_words(batch: Batch) -> Questions:
    tokens = Tokens(batch)
    counts = np.bincount(tokens.number[tokens.training], minlength=len(tokens.distinct)).astype(np.int64)
    bodies = [tokens.distinct[p].tobytes() + counts[p].tobytes() for p in by_shard(tokens.distinct, batch.shards)]
    return Questions(bodies, all_answer=True)  # with their totals


def answer_words(bodies: list[bytes]) -> list[bytes]:
    """How many training tokens and distinct words the shard has, then each word's count."""
    asked = [np.frombuffer(body, np.uint64).reshape(2, -1) for body in bodies]
    names, counts = np.concatenate(asked, axis=1)
    known, number = np.unique(names, return_inverse=True)
    totals = np.zeros(len(known), np.int64)
    np.add.at(totals, number, counts.view(np.int64))
    head = np.array([totals.sum(), (totals > 0).sum()]).tobytes()
    return [head + totals[np.searchsorted(known, own)].tobytes() for own, _ in asked]


def word_totals(batch: Batch) -> tuple[int, int, np.ndarray]:
    """Training tokens, distinct training words, and the count of each of the batch's words."""
    answers = [np.frombuffer(a, np.int64) for a in batch.answers]
    return sum(int(a[0]) for a in answers), sum(int(a[1]) for a in answers), np.concatenate([a[2:] for a in answers])


def common_contexts(totals: np.ndarray, n: int, shards: int) -> np.ndarray:
    """Which contexts are spread over all shards: fewer words than there are shards, and the start that every text has."""
    return np.append(totals > n // shards, True)


def ask_pairs(batch: Batch) -> Questions:
    tokens, (n, v, totals) = Tokens(batch), word_totals(batch)
    common = common_contexts(totals, n, batch.shards)
    pairs, place, shard = tokens.pairs(common, batch.shards)
    counts = np.bincount(place[tokens.training], minlength=len(pairs)).astype(np.uint32)
    heads = tokens.contexts[common] >> HALF
    edges = np.searchsorted(shard, np.arange(batch.shards + 1))
    head = np.append(np.uint64(len(heads)), heads).tobytes()
    bodies = [head + pairs[a:b].tobytes() + counts[a:b].tobytes() for a, b in zip(edges, edges[1:])]
    return Questions(bodies, np.concatenate([[n, v], totals]).astype(np.int64).tobytes())


def answer_pairs(bodies: list[bytes]) -> list[bytes]:
    """Build the shard's trie from all batches' counts and look up each pair once for all batches.

    Before these stand the shard's parts of the sums over all shards: how many
    pairs occur once and twice, and the successors of each spread context.
    """
    asked = []
    for body in bodies:
        start = 8 + 8 * int(np.frombuffer(body, np.uint64, 1)[0])
        n = (len(body) - start) // 12
        heads = np.frombuffer(body, np.uint64, start // 8 - 1, 8)
        asked.append((heads, np.frombuffer(body, np.uint64, n, start), np.frombuffer(body, np.uint32, n, start + 8 * n)))
    pairs, number = np.unique(np.concatenate([own for _, own, _ in asked]), return_inverse=True)
    counts = np.bincount(number, np.concatenate([counts for _, _, counts in asked]), len(pairs)).astype(np.int64)
    trie = PairTrie(pairs[counts > 0], counts[counts > 0])
    rare = [(counts == 1).sum(), (counts == 2).sum()]
    found = np.stack(trie.look_up(pairs), axis=1)
    answers = np.split(number, np.cumsum([len(own) for _, own, _ in asked])[:-1])
    return [
        np.concatenate([rare, trie.spread(heads)]).astype(np.int64).tobytes() + found[own].tobytes()
        for (heads, _, _), own in zip(asked, answers)
    ]


def score(batch: Batch) -> pa.Table:
    tokens = Tokens(batch)
    notes = np.frombuffer(batch.notes, np.int64)
    n, v, totals = int(notes[0]), int(notes[1]), notes[2:]
    common = common_contexts(totals, n, batch.shards)
    _, place, _ = tokens.pairs(common, batch.shards)
    sums = 2 + int(common.sum())
    once, twice, *spread = sum(np.frombuffer(answer, np.int64, sums) for answer in batch.answers)
    discount = once / (once + 2 * twice) if once and twice else 0.9
    found = np.frombuffer(b"".join(answer[8 * sums :] for answer in batch.answers), np.uint8).reshape(-1, 2)
    count, successors = restored(found[place]).T
    everywhere = np.zeros(len(common))
    everywhere[common] = spread
    total = tokens.context_totals(totals)[tokens.before]
    successors = np.minimum(np.where(common[tokens.before], everywhere[tokens.before], successors), total)
    # Rounded counts must leave room for the context's other successors.
    count = np.minimum(count, total - successors + 1)
    single = (totals + PRIOR) / (n + PRIOR * (v + 1))
    weight = np.where(total > 0, discount * successors / np.maximum(total, 1), 1)
    chance = np.where(count > 0, count - discount, 0) / np.maximum(total, 1) + weight * single[tokens.number]
    first = tokens.bounds[:-1]
    return pa.table({
        "doc_id": batch.docs["doc_id"],
        "held_out": batch.docs["held_out"],
        "n_tokens": np.diff(tokens.bounds),
        "n_known": np.add.reduceat((totals > 0)[tokens.number].astype(np.int64), first),
        "train_tokens": np.full(len(first), n),
        "base_score": np.add.reduceat(np.log10(single)[tokens.number], first),
        "score": np.add.reduceat(np.log10(chance), first),
    })


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every text of ``docs`` (``doc_id``, ``text``, ``held_out``).

    The model learns from the texts that aren't held out. Tokens are the
    lower-cased words and one end per text, so a null, empty or wordless text
    has one token. ``base_score`` uses single words only, ``score`` the
    word-pair model. ``n_known`` counts the tokens that training texts have and
    ``train_tokens`` all training tokens. Repeated rows count as often as they
    occur. Without training texts both scores give every word the same chance.
    """
    fields = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return converse(docs, [(ask_words, answer_words), (ask_pairs, answer_pairs)], score, fields, ("held_out",), 8 << 20)
