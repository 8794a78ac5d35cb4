"""Questions that all documents have about the whole corpus, answered without moving each word or byte.

Documents lie in batches of a few megabytes. A batch names the strings it
asks about, each once, and sends the sorted names to shards, each of which
answers for a range of names. A string that occurs in a third of all documents
thus costs a shard one entry per batch. The answers come back in the order of
the names, and the batch, read again, asks its next question or returns its
result. A batch sends nothing to a shard that it has no names for, so there are
never more messages than names, however many batches and shards there are.
Nothing is kept on the driver, and a lost task only repeats its own batch or
shard.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.llm.textbatch import slices

MESSAGE = "to long, part long, body binary"
SHARD_BYTES = 8 << 20
BATCH_BYTES = 4 << 20


@dataclass
class Batch:
    """What a step knows: the documents, its notes from the step before, and the answers to its questions."""

    docs: pa.Table
    shards: int
    notes: bytes = b""
    answers: list[bytes] = field(default_factory=list)

    def answered(self, kind: type | str) -> np.ndarray:
        """The answers as one array, in the order of the names asked about."""
        return np.frombuffer(b"".join(self.answers), kind)


@dataclass
class Questions:
    """Sorted distinct names, a body for each shard, and notes for the batch's next step.

    Shards with an empty body are left out, unless ``all_answer``.
    """

    bodies: list[bytes]
    notes: bytes = b""
    all_answer: bool = False


Ask = Callable[[Batch], Questions]
Answer = Callable[[list[bytes]], list[bytes]]


def by_shard(names: np.ndarray, shards: int) -> list[slice]:
    """Where each shard's range of the sorted ``names`` lies; ``shards`` is a power of two."""
    width = 64 - (shards.bit_length() - 1)
    firsts = np.array([shard << width for shard in range(1, shards)], np.uint64)
    edges = [0, *np.searchsorted(names, firsts), len(names)]
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def short_names(names: np.ndarray, shards: int) -> np.ndarray:
    """The 32 bits that follow those which choose the shard: enough to rule a match out."""
    return ((names << np.uint64(shards.bit_length() - 1)) >> np.uint64(32)).astype(np.uint32)


def converse(
    docs: DataFrame,
    steps: list[tuple[Ask, Answer]],
    finish: Callable[[Batch], pa.Table],
    fields: str,
    also: tuple[str, ...] = (),
    batch_bytes: int | None = None,
) -> DataFrame:
    """``finish``'s rows for all batches of ``docs`` (``doc_id``, ``text`` and the columns ``also``), after each step's questions are answered.

    The number of batches and shards follows the size of the texts. A
    document is never cut, so one larger than ``batch_bytes`` (default: ``BATCH_BYTES``) makes a large batch.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 << (int(total) // SHARD_BYTES).bit_length()
    batches = int(total) // (batch_bytes or BATCH_BYTES) + 1
    keyed = docs.select("doc_id", "text", *also, F.xxhash64("doc_id", "text").alias("order"))
    rows = keyed.withColumn("batch", F.pmod("order", F.lit(batches)))

    def messages(docs: pa.Table, questions: Questions) -> pa.Table:
        own = docs["batch"][0].as_py()
        asked = [(to, body) for to, body in enumerate(questions.bodies) if body or questions.all_answer]
        # A batch is also a shard of its own, numbered below zero, that keeps its notes.
        to, bodies = zip((-1 - own, questions.notes), *asked)
        return pa.table({"to": pa.array(to, pa.int64()), "part": pa.array([own] * len(to), pa.int64()),
                         "body": pa.array(bodies, pa.binary())})

    def opened(ask: Ask) -> Callable[[pa.Table], pa.Table]:
        return lambda docs: messages(docs, ask(Batch(ordered(docs), shards)))

    def continued(ask: Ask) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda docs, answers: messages(docs, ask(informed(docs, answers)))

    def replied(answer: Answer) -> Callable[[pa.Table], pa.Table]:
        def reply(table: pa.Table) -> pa.Table:
            to = table["to"][0].as_py()
            if to < 0:
                return pa.table({"to": table["part"], "part": pa.array([-1] * len(table), pa.int64()), "body": table["body"]})
            bodies = answer(table["body"].to_pylist())
            return pa.table({"to": table["part"], "part": table["to"], "body": pa.array(bodies, pa.binary())})

        return reply

    def informed(docs: pa.Table, answers: pa.Table) -> Batch:
        notes, *bodies = answers.sort_by("part")["body"].to_pylist()
        return Batch(ordered(docs), shards, notes, bodies)

    talk = None
    for ask, answer in steps:
        if talk is None:
            asked = rows.groupBy("batch").applyInArrow(opened(ask), MESSAGE)
        else:
            asked = rows.groupBy("batch").cogroup(talk.groupBy("to")).applyInArrow(continued(ask), MESSAGE)
        talk = asked.groupBy("to").applyInArrow(replied(answer), MESSAGE)
    return rows.groupBy("batch").cogroup(talk.groupBy("to")).applyInArrow(
        lambda docs, answers: finish(informed(docs, answers)), fields
    )


def ordered(docs: pa.Table) -> pa.Table:
    """A batch's documents in the order that every reading of it must share, since shuffles keep none."""
    return docs.sort_by("order")


def found_elsewhere(kind: type) -> Answer:
    """Answers with a byte per name: 1 if another batch (or another of this batch's names) has it too."""

    def answer(bodies: list[bytes]) -> list[bytes]:
        asked = [np.frombuffer(body, kind) for body in bodies]
        names, counts = np.unique(np.concatenate(asked), return_counts=True)
        repeated = (counts > 1).astype(np.uint8)
        return [repeated[np.searchsorted(names, own)].tobytes() for own in asked]

    return answer


def whole(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a batch as bytes and offsets; null: empty."""
    return next(slices(docs["text"].combine_chunks(), 1 << 62))
