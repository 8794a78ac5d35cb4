"""Scanning texts for secrets with one automaton for all rules.

Each rule has a short form: text that every match worth keeping holds. The short forms of all rules are compiled together: subset construction makes
them one deterministic automaton, minimisation merges its equal states, and
the result is a transition array. One pass over a text's bytes tells whether
any rule has a match; the rules' expressions then find the exact spans in the
few texts that do.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.llm.textbatch import annotate


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, the least length of the group that matters, and its short form."""

    kind: str
    pattern: str
    group: int
    least: int
    short: str


def any_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


KEYWORD = "(" + "|".join(map(any_case, ("password", "passwd", "secret", "token", "api_?key"))) + ")"
ASSIGNED = KEYWORD + "[\"']?\\x20*[:=]\\x20*[\"']?"

# A private key runs to its END line. Where that is missing, it runs on over its headers and base64: long runs of it, one
# shorter rest behind them, and whatever fills a line. Line breaks may be escaped, and lines quoted or indented.
KEY_BREAK = r"""(?:\s|\\+[nrt]|[">'#*|,])"""
KEY_BODY = (
    "(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    f"|(?:{KEY_BREAK}++(?:Proc-Type|DEK-Info): *[A-Za-z0-9,-]+)*+"
    f"(?:{KEY_BREAK}*+(?:[A-Za-z0-9+/=]{{16,}}+(?:[ \\t]+[A-Za-z0-9+/=]{{1,15}}+(?![A-Za-z0-9+/=]))?"
    f"|[A-Za-z0-9+/=]++(?=[\"', \\t]*(?:[\\r\\n\\\\]|\\Z))))*+)"
)

# The first three rules are the base kinds, in this order.
RULES = (
    Rule("assign", ASSIGNED + "([A-Za-z0-9+/_.=-]+)", 2, 6, ASSIGNED + "[A-Za-z0-9+/_.=-]{6}"),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20, "AKIA[A-Z0-9]{16}"),
    Rule("hex", "[0-9a-f]+", 0, 24, "[0-9a-f]{24}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----" + KEY_BODY, 0, 0, "-----BEGIN "),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]+", 0, 40, "gh[pousr]_[A-Za-z0-9]"),
)
BASE_KINDS = ("assign", "access", "hex")


class Fragments:
    """States and edges of a nondeterministic automaton, built from an expression of
    characters, classes, groups, alternatives and ``? * {n}``."""

    def __init__(self) -> None:
        self.empty: list[list[int]] = []
        self.edges: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.empty.append([])
        self.edges.append([])
        return len(self.empty) - 1

    def build(self, node: list, start: int) -> int:
        """Add what ``re`` parsed, from ``start`` on; the end state."""
        for op, value in node:
            name = str(op)
            if name in ("LITERAL", "IN"):
                end = self.state()
                self.edges[start].append((symbols(name, value), end))
            elif name == "SUBPATTERN":
                end = self.build(value[3], start)
            elif name == "BRANCH":
                end = self.state()
                for option in value[1]:
                    self.empty[self.build(option, start)].append(end)
            elif name == "MAX_REPEAT":
                least, most, body = value
                end = start
                for _ in range(least):
                    end = self.build(body, end)
                if most == 1 and least == 0:
                    skip, end = end, self.build(body, end)
                    self.empty[skip].append(end)
                elif most > least:
                    loop = self.state()
                    self.empty[end].append(loop)
                    self.empty[self.build(body, loop)].append(loop)
                    end = loop
            else:
                raise ValueError(f"{name} has no place in a short form")
            start = end
        return start


def symbols(name: str, value) -> frozenset[int]:
    if name == "LITERAL":
        return frozenset([value])
    return frozenset(b for op, v in value for b in ([v] if str(op) == "LITERAL" else range(v[0], v[1] + 1)))


class Automaton:
    """The minimal deterministic automaton that ends in ``found`` once any short form has occurred."""

    def __init__(self, short_forms: list[str]) -> None:
        parts = Fragments()
        root = parts.state()
        ends = {parts.build(_parser.parse(form), root) for form in short_forms}
        sets = {symbols for edges in parts.edges for symbols, _ in edges}
        # Bytes that no expression tells apart share a column of the transition array.
        columns: dict[tuple[bool, ...], int] = {}
        self.column = bytes(columns.setdefault(tuple(b in s for s in sets), len(columns)) for b in range(256))
        sample = [self.column.index(c) for c in range(len(columns))]

        def reach(state: int) -> set[int]:
            """The states that ``state`` leads to without a byte, itself included."""
            todo, done = [state], {state}
            while todo:
                new = set(parts.empty[todo.pop()]) - done
                done |= new
                todo += new
            return done

        # Per state and column, where a byte leads; a match may start anywhere, so the root always stays.
        steps = [
            [set().union(*(reach(end) for symbols, end in edges if byte in symbols)) for byte in sample]
            for edges in parts.edges
        ]
        start, found = frozenset(reach(root)), frozenset()
        number, order, rows = {start: 0, found: 1}, [start, found], []
        for states in order:  # grows while subsets are found
            row = []
            for column in range(len(sample)):
                after = start.union(*(steps[s][column] for s in states)) if states else found
                if not ends.isdisjoint(after):
                    after = found
                if after not in number:
                    number[after] = len(order)
                    order.append(after)
                row.append(number[after])
            rows.append(row)
        table = np.array(rows)
        group = (np.arange(len(table)) == 1).astype(int)
        while True:  # states stay together while their successors do
            _, finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)
            finer = finer.ravel()
            if finer.max() == group.max():
                break
            group = finer
        _, first = np.unique(group, return_index=True)
        self.link(group[table[first]], group[0], group[1])

    def link(self, transitions: np.ndarray, start: int, found: int) -> None:
        """Make each row list its successors' rows, so that a step is one look-up."""
        self.arrays = transitions, start, found
        linked: list[list] = [[] for _ in transitions]
        for row, successors in zip(linked, transitions.tolist()):
            row += [linked[s] for s in successors]
        self.start, self.found = linked[start], linked[found]

    def __reduce__(self) -> tuple:
        return restored, (self.column, *self.arrays)

    def search(self, text: bytes) -> bool:
        """Whether any short form occurs."""
        row = self.start
        for column in text.translate(self.column):
            row = row[column]
        return row is self.found


def restored(column: bytes, transitions: np.ndarray, start: int, found: int) -> Automaton:
    """An automaton from the arrays that another process has compiled."""
    automaton = Automaton.__new__(Automaton)
    automaton.column = column
    automaton.link(transitions, start, found)
    return automaton


@lru_cache(maxsize=4)
def compiled(rules: tuple[Rule, ...]) -> Automaton:
    return Automaton([rule.short for rule in rules])


def find_spans(text: str | None, automaton: Automaton, rules: tuple[Rule, ...]) -> list[tuple[str, int, int, int, int]]:
    """(kind, start, end, secret's start, secret's end) of each match, by start, then by the rules' order."""
    if not text or not automaton.search(text.encode()):
        return []
    found = [
        (match.start(), order, rule.kind, match.end(), *match.span(rule.group))
        for order, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text)
        if match.end(rule.group) - match.start(rule.group) >= rule.least
    ]
    return [(kind, start, end, a, b) for start, _, kind, end, a, b in sorted(found)]


def scan_secrets(
    docs: DataFrame, text: str = "text", keep: list[str] | None = None, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (in characters, end exclusive) of every match.

    Matches of one kind are leftmost and don't overlap; those of different
    kinds may. A null or empty text has none. A column of ``docs`` named
    ``secrets`` gives way to the new one.
    """

    automaton = compiled(rules)

    def work(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        found = [[dict(zip(("kind", "start", "end"), span)) for span in find_spans(value.as_py(), automaton, rules)]
                 for value in batch.column(text)]
        return {"secrets": pa.array(found, pa.list_(kind))}

    return annotate(docs, work, "secrets array<struct<kind: string, start: long, end: long>>", text, keep)


def redact_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by its kind in angle brackets; other texts stay as they are.

    Where secrets of several kinds overlap, they are replaced together,
    under the first one's kind. The rows and the other columns don't change.
    """

    automaton = compiled(rules)

    def clean(value: str | None) -> str | None:
        merged: list[list] = []
        for kind, _, _, start, end in sorted(find_spans(value, automaton, rules), key=lambda span: span[3:]):
            if merged and start < merged[-1][2]:
                merged[-1][2] = max(end, merged[-1][2])
            else:
                merged.append([kind, start, end])
        for kind, start, end in reversed(merged):
            value = f"{value[:start]}<{kind}>{value[end:]}"
        return value

    def work(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {text: pa.array([clean(value.as_py()) for value in batch.column(text)], pa.string())}

    return annotate(docs, work, f"`{text}` string", text).select(docs.columns)


def secret_digests(scanned: DataFrame) -> DataFrame:
    """Per document: matches of each base kind, a digest of the base matches, and all matches as text."""

    def listed(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return scanned.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )
