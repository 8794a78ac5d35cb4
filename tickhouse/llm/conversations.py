"""Repair of the structure of conversations, with an audit of every edit.

A sound conversation has an optional system turn and then pairs of a user's and
an assistant's turn. The cheapest edits are found by divide and conquer: costs
from the start to every state after the middle turn meet the costs from there
to the end, the best crossing is fixed, and both halves follow suit. That needs
memory for one pass only. Equally cheap edits go by their audit, the least one
in ASCII order; a rank that goes along with the costs tells which state after a
turn has the lesser audit so far.

Turns lie in blocks of bounded length, so a conversation of any length is
shared out: each block sums up the open ends of its conversations as a table of
costs, the crossings between blocks come from these tables, and then each block
finds its own edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.operators.keys import number_rows

BLOCK_TURNS = 8192
# What a conversation has come to: nothing yet, or its last turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
WANTED = {NOTHING: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
BLANKS = " \t\n\x0b\f\r"

# From each state to each state that a step can lead to: its cost and what orders equal costs.
Table = list[dict[int, tuple[int, str | int]]]

TURN = "conv_id {id}, turn {turn}, edit string, old_role string, role string, text string, fault string"
REPORT = (
    "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def after(state: int) -> int:
    """The state after a turn of the wanted role."""
    return FOLLOWS[state, WANTED[state][0]]


@lru_cache(None)
def turn_table(letter: str, truncated: bool) -> Table:
    """What it takes to get past one turn: up to two insertions, then keep, rerole or delete it."""
    table: Table = []
    for start in range(4):
        ways: dict[int, tuple[int, str]] = {}
        state = start
        for inserted in range(3):
            options = [(state, DELETE, "D"), (after(state), REROLE + truncated * TRUNCATED, "R")]
            if (state, letter) in FOLLOWS:
                options.append((FOLLOWS[state, letter], truncated * TRUNCATED, "K"))
            for end, cost, edit in options:
                way = cost + inserted * INSERT, "I" * inserted + edit
                ways[end] = min(way, ways.get(end, way))
            state = after(state)
        table.append(ways)
    return table


# A conversation may end empty or after an assistant's turn; insertions at its end lead there.
END: Table = [{NOTHING: (0, "")}, {NOTHING: (2 * INSERT, "II")}, {NOTHING: (INSERT, "I")}, {NOTHING: (0, "")}]


def forward(tables: list[Table], start: int) -> dict[int, tuple[int, int]]:
    """The cost of reaching each state, and the rank of its least audit among them."""
    reached = {start: (0, 0)}
    for table in tables:
        best: dict[int, tuple] = {}
        for state, (cost, rank) in reached.items():
            for end, (more, order) in table[state].items():
                way = cost + more, rank, order
                if end not in best or way < best[end]:
                    best[end] = way
        ranked = sorted(best, key=lambda end: best[end][1:])
        reached = {end: (best[end][0], rank) for rank, end in enumerate(ranked)}
    return reached


def backward(tables: list[Table], end: int) -> dict[int, int]:
    """The cost of reaching ``end`` from each state."""
    left = {end: 0}
    for table in reversed(tables):
        costs = {start: [cost + left[to] for to, (cost, _) in ways.items() if to in left] for start, ways in enumerate(table)}
        left = {start: min(options) for start, options in costs.items() if options}
    return left


def crossings(tables: list[Table], start: int, end: int) -> list[int]:
    """The state after each table on the cheapest way, of equally cheap ones that with the least audit."""
    if len(tables) < 2:
        return [end] * len(tables)
    first, second = tables[: len(tables) // 2], tables[len(tables) // 2 :]
    reached, left = forward(first, start), backward(second, end)
    middle = min(reached.keys() & left.keys(), key=lambda state: (reached[state][0] + left[state], reached[state][1]))
    return crossings(first, start, middle) + crossings(second, middle, end)


def edits(kinds: tuple[tuple[str, bool], ...], start: int, end: int | None) -> list[tuple[int, str]]:
    """The state before each turn and its edits; last, those after all turns. ``end`` None ends the conversation."""
    tables = [turn_table(*kind) for kind in kinds] + [END] * (end is None)
    states = [start, *crossings(tables, start, NOTHING if end is None else end)]
    steps = [(a, table[a][b][1]) for table, a, b in zip(tables, states, states[1:])]
    return steps if end is None else [*steps, (states[-1], "")]


short_edits = lru_cache(100_000)(edits)


def runs(block: pa.Table) -> tuple[pa.Table, list[tuple[int, int]]]:
    """A block's turns in order, and the first and last turn of each conversation in it."""
    block = block.sort_by("n")
    bounds, place = [], 0
    for _, rows in groupby(block["conv_id"].to_pylist()):
        size = sum(1 for _ in rows)
        bounds.append((place, place + size))
        place += size
    return block, bounds


def kinds_of(turns: pa.Table) -> tuple[tuple[str, bool], ...]:
    """Role letter and truncation of the turns that need not go."""
    columns = [turns[name].to_pylist() for name in ("role", "fault")]
    return tuple((role[:1], fault == "truncated") for role, fault in zip(*columns) if fault not in ("blank", "duplicate"))


def summarise_ends(block: pa.Table) -> pa.Table:
    """The cost tables of a block's first and last conversation, which may go on in other blocks."""
    block, bounds = runs(block)
    out = []
    for first, last in sorted({bounds[0], bounds[-1]}):
        tables = [turn_table(*kind) for kind in kinds_of(block.slice(first, last - first))]
        cells = [[start, end, *way] for start in range(4) for end, way in forward(tables, start).items()]
        out.append((block["conv_id"][first].as_py(), block["block"][0].as_py(), first, cells))
    conv_id, number, first, cells = zip(*out)
    return pa.table({"conv_id": pa.array(conv_id, block.schema.field("conv_id").type), "block": pa.array(number, pa.int64()),
                     "first": pa.array(first, pa.int64()), "cells": pa.array(cells, pa.list_(pa.list_(pa.int64())))})


def cross_blocks(ends: pa.Table) -> pa.Table:
    """The states in which one conversation enters and leaves each of its blocks."""
    ends = ends.sort_by("block")
    tables: list[Table] = []
    for cells in ends["cells"].to_pylist():
        tables.append([{}, {}, {}, {}])
        for start, end, cost, rank in cells:
            tables[-1][start][end] = cost, rank
    states = [NOTHING, *crossings([*tables, END], NOTHING, NOTHING)]
    leave = pa.array([*states[1:-2], None], pa.int64())  # the last block also ends the conversation
    return pa.table({"block": ends["block"], "first": ends["first"], "enter": pa.array(states[:-2], pa.int64()), "leave": leave})


def edit_block(block: pa.Table, known: pa.Table) -> pa.Table:
    """A block's turns with the state before each, its edits, and the insertions after it."""
    block, bounds = runs(block)
    outside = {row["first"]: (row["enter"], row["leave"]) for row in known.to_pylist()}
    states, steps, tails = [], [], []
    faults = block["fault"].to_pylist()
    for first, last in bounds:
        kinds = kinds_of(block.slice(first, last - first))
        enter, leave = outside.get(first, (NOTHING, None))
        found = iter((short_edits if len(kinds) < 32 else edits)(kinds, enter, leave))
        coming = next(found)
        for fault in faults[first:last]:
            states.append(coming[0])
            if fault in ("blank", "duplicate"):
                steps.append("D")
            else:
                steps.append(coming[1])
                coming = next(found)
        tails += [""] * (last - first - 1) + [coming[1]]
    return block.select(["conv_id", "turn", "role", "mark", "copies", "fault", "n"]).append_column(
        "state", pa.array(states, pa.int64())).append_column("step", pa.array(steps, pa.string())).append_column(
        "tail", pa.array(tails, pa.string()))


def planned(turns: DataFrame) -> tuple[DataFrame, list[str]]:
    """Texts, each followed by the edits of its turn once sorted by the columns named."""
    texts = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    ).withColumn("mark", F.md5("text"))
    key = ["conv_id", "turn", "role", "mark"]
    told = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(told == "", "blank").when(~F.substring(told, -1, 1).isin(*".!?"), "truncated")
    # Equal turns become one row that counts them, however many there are.
    turns_once = texts.select(*key, fault.alias("fault")).groupBy(*key).agg(F.count(F.lit(1)).alias("copies"), F.max("fault").alias("fault"))
    numbered = number_rows(turns_once, key, 0, "n", small_rows=None)
    firsts = numbered.groupBy("conv_id", "role", "mark").agg(F.min("n").alias("n")).select("n", F.lit(True).alias("is_first"))
    again = F.col("is_first").isNull() & ~F.col("fault").eqNullSafe("blank")
    marked = numbered.join(firsts, "n", "left").select(
        *key, "copies", F.when(again, "duplicate").otherwise(F.col("fault")).alias("fault"), "n",
        F.floor(F.col("n") / BLOCK_TURNS).alias("block"),
    )
    types = {field.name: field.dataType.simpleString() for field in marked.schema}
    ends = marked.groupBy("block").applyInArrow(
        summarise_ends, f"conv_id {types['conv_id']}, block long, first long, cells array<array<long>>")
    crossed = ends.groupBy("conv_id").applyInArrow(cross_blocks, "block long, first long, enter long, leave long")
    fields = [f"{name} {types[name]}" for name in (*key, "copies", "fault", "n")]
    edited = marked.groupBy("block").cogroup(crossed.groupBy("block")).applyInArrow(
        edit_block, ", ".join([*fields, "state long, step string, tail string"]))
    return texts.unionByName(edited, allowMissingColumns=True), [*key, "n"]


def edited_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, turn, edit, old role, role, text, fault) for every edit, in order."""
    names = ["conv_id", "turn", "role", "text", "n", "copies", "fault", "state", "step", "tail"]
    text = None
    for batch in batches:
        for conv_id, turn, role, own, n, copies, fault, state, step, tail in zip(*[batch.column(c).to_pylist() for c in names]):
            if n is None:
                text = own
                continue
            for edit in step:
                new = WANTED[state]
                if edit == "I":
                    yield conv_id, None, edit, None, new, "", None
                    state = after(state)
                elif edit == "D":
                    yield conv_id, turn, edit, role, None, text, fault
                else:
                    new = role if edit == "K" else new
                    yield conv_id, turn, edit, role, new, text, fault
                    state = FOLLOWS[state, new[0]]
            for _ in range(copies - 1):
                yield conv_id, turn, "D", role, None, text, "blank" if fault == "blank" else "duplicate"
            for edit in tail:
                yield conv_id, None, edit, None, WANTED[state], "", None
                state = after(state)


def in_batches(rows: Iterable[tuple], schema: pa.Schema, most: int = 2048) -> Iterator[pa.RecordBatch]:
    """Rows as batches of at most ``most`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)


def report(conv_id: object, turns: Iterable[tuple]) -> tuple:
    """One conversation's faults, costs, edits and digest, from its edited turns in order."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    digest, audit, places, illegal, cost, last_letter = hashlib.sha256(), [], [], 0, 0, None
    lines = 0
    for _, turn, edit, old_role, role, text, fault in turns:
        audit.append(edit)
        cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            if fault:
                faults[fault] += 1
                cost += TRUNCATED * (fault == "truncated" and edit != "D")
            illegal += last_letter is not None and last_letter + old_role[:1] not in ("su", "ua", "au")
            last_letter = old_role[:1]
            if turn is not None:
                places = [places[0], turn, places[2] + (turn != places[1])] if places else [turn, turn, 1]
        if role is not None:
            digest.update(f"{chr(10) * (lines > 0)}{role}:{text}".encode())
            lines += 1
    gaps = places[1] - places[0] + 1 - places[2] if places else 0
    return conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def arrow_schema(spark, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of the repaired conversations and every turn deleted, with its edit.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    left out. Turns go by ``turn`` (nulls first), then role and text. A null role
    or text counts as one space. ``edit`` is K (kept), R (``role`` is new), D
    (deleted: ``role`` is null) or I (inserted: ``old_role`` and ``turn`` are
    null, the text is empty). Blank turns and repeats of an earlier turn's role
    and text always go. ``fault`` is ``blank``, ``duplicate``, ``truncated`` or null.
    """
    rows, order = planned(turns)
    types = {field.name: field.dataType.simpleString() for field in turns.schema}
    ddl = TURN.format(id=types["conv_id"], turn=types["turn"])
    schema = arrow_schema(turns.sparkSession, ddl)
    # All rows of one turn share the columns that place it, so they stay together and a long conversation is shared out.
    placed = rows.repartitionByRange(*order[:-1]).sortWithinPartitions(*order)
    return placed.mapInArrow(lambda batches: in_batches(edited_turns(batches), schema), ddl)


def report_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cost and audit of its repair, and a digest of the result.

    ``gaps`` counts the numbers missing between the least and greatest ``turn``,
    ``illegal`` the neighbouring turns whose roles may not follow each other.
    The digest is of ``role:text`` lines. ``ids`` (``conv_id``) names
    conversations to report even if they have no turns. A digest
    needs the turns in order, so each conversation streams through one task, which
    holds a batch of its turns at a time.
    """
    rows, order = planned(turns)
    ddl = REPORT.format(id=turns.schema["conv_id"].dataType.simpleString())
    schema = arrow_schema(turns.sparkSession, ddl)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches((report(*group) for group in groupby(edited_turns(batches), lambda row: row[0])), schema)

    reports = rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(work, ddl)
    if ids is None:
        return reports
    all_ids = ids.select(F.col("conv_id").alias("id")).distinct()
    joined = all_ids.join(reports, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    empty = {"audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    return joined.select(
        F.col("id").alias("conv_id"),
        *[F.coalesce(F.col(c), empty.get(c, F.lit(0).cast("long"))).alias(c) for c in reports.columns[1:]],
    )
