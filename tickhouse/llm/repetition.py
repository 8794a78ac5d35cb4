"""Quality rules: how much of a text repeats itself, by words, word runs and lines.

Texts are judged by shares of their characters: those inside runs of 5 to 10
words that occurred earlier in the text, those inside the most frequent run of
2 to 4 words, and those in lines that equal an earlier line. Runs are found by
rolling fingerprints over the words, for many texts at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.llm.textbatch import SPACED_WORDS, Words, annotate, name_spans, pair, slices, split_words, stretch

# The largest share of a good text's characters, in per cent, by length of the run in words:
# inside runs that occurred earlier, and inside the most frequent run.
REPEATED_RUNS = {5: 15, 6: 14, 7: 13, 8: 12, 9: 11, 10: 10}
TOP_RUN = {2: 20, 3: 18, 4: 16}
# The same for lines that equal an earlier one, by number and by characters.
REPEATED_LINES, REPEATED_LINE_CHARS = 30, 20
LEAST_WORDS, MOST_REPEATED_WORDS = 50, 50
SYMBOLS = np.isin(np.arange(256), [*b"#*$%&|<>"])
NEWLINE = 10

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, "
    "repeated_run_share double, top_run_share double, repeated_line_share double, base_failed boolean, kept boolean"
)


def before(flags: np.ndarray) -> np.ndarray:
    """How many are set before each position, and in all: spans then count by one subtraction."""
    return np.concatenate([[0], np.cumsum(flags)])


def copies(names: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every name: how often its text holds it, and whether it occurred earlier there."""
    own = pair(names, texts.astype(np.uint64))
    order = np.argsort(own, kind="stable")
    first = np.ones(len(own), bool)
    first[1:] = own[order[1:]] != own[order[:-1]]
    group = np.cumsum(first) - 1
    counts, later = np.empty(len(own), np.int64), np.empty(len(own), bool)
    counts[order] = np.bincount(group, minlength=1)[group]
    later[order] = ~first
    return counts, later


def covered(starts: np.ndarray, length: int, words: int) -> np.ndarray:
    """Which of ``words`` words lie in a run of ``length`` words that begins at one of ``starts``."""
    change = np.bincount(starts, minlength=words + length + 1)
    change[length:] -= change[: len(change) - length].copy()
    return np.cumsum(change)[:words] > 0


def lines_of(data: np.ndarray, offsets: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every line that holds a word."""
    breaks = np.flatnonzero(data == NEWLINE)
    edges = np.unique(np.concatenate([offsets, breaks, breaks + 1]))
    start, end = edges[:-1], edges[1:]
    held = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[held], end[held]
    return start, end, np.searchsorted(offsets, start, "right") - 1


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The columns of ``FIELDS`` for the texts ``data[offsets[i]:offsets[i + 1]]``."""
    texts = len(offsets) - 1
    words = split_words(data, offsets, SPACED_WORDS)
    n_words, total = words.per_text, len(words.start)
    text_of = np.repeat(np.arange(texts), n_words)
    chars_before = before((data & 0xC0) != 0x80)  # bytes that begin a character
    chars = chars_before[words.end] - chars_before[words.start]

    def per_text(of: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(of, values, minlength=texts)

    word_chars = per_text(text_of, chars)
    scale = 100 / np.maximum(word_chars, 1)
    bad = np.zeros(texts, bool)
    worst_run, worst_top = np.zeros(texts), np.zeros(texts)
    base, repeat_words = words.names(), np.zeros(texts)
    word_chars_before, starts = before(chars), np.arange(total)
    for length in sorted({*REPEATED_RUNS, *TOP_RUN}):
        starts = starts[words.inside(length)[starts]]
        counts, later = copies(stretch(base, 1, length)[starts], text_of[starts])
        if length == 3:
            repeat_words = per_text(text_of[covered(starts[counts > 1], length, total)])
        if length in TOP_RUN:
            run_chars = word_chars_before[starts + length] - word_chars_before[starts]
            share = np.zeros(texts)
            often = counts > 1
            np.maximum.at(share, text_of[starts[often]], (counts * run_chars)[often])
            share *= scale
            worst_top = np.maximum(worst_top, share)
            bad |= share > TOP_RUN[length]
        else:
            inside = covered(starts[later], length, total)
            share = per_text(text_of[inside], chars[inside]) * scale
            worst_run = np.maximum(worst_run, share)
            bad |= share > REPEATED_RUNS[length]
        starts = starts[counts > 1]  # a longer run repeats only where a shorter one does

    start, end, line_text = lines_of(data, offsets, words)
    later = copies(name_spans(data, start, end), line_text)[1]
    n_lines, dup_lines = per_text(line_text), per_text(line_text[later])
    line_chars = chars_before[end] - chars_before[start]
    line_share = 100 * per_text(line_text[later], line_chars[later]) / np.maximum(per_text(line_text, line_chars), 1)
    bad |= (100 * dup_lines > REPEATED_LINES * n_lines) | (line_share > REPEATED_LINE_CHARS)

    symbols_before = before(SYMBOLS[data])
    failed = (n_words < LEAST_WORDS) | (100 * repeat_words > MOST_REPEATED_WORDS * n_words)
    whole = {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": np.diff(symbols_before[offsets]),
        "n_lines": n_lines, "n_dup_lines": dup_lines, "n_repeat_words": repeat_words,
    }
    return {name: values.astype(np.int64) for name, values in whole.items()} | {
        "repeated_run_share": worst_run / 100, "top_run_share": worst_top / 100, "repeated_line_share": line_share / 100,
        "base_failed": failed, "kept": ~failed & ~bad,
    }


def judge_repetition(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the counts and shares of ``FIELDS`` and the verdict ``kept``.

    Words are runs of anything but ASCII blanks. ``n_repeat_words`` counts the
    words in runs of three that the text holds twice or more. ``base_failed``
    marks texts of fewer than 50 words or with more than half of their words
    in such runs; ``kept`` also asks for every share to be within its limit.
    Null, empty and blank texts have no words and fail. Repeated rows are
    judged alike. ``keep`` names the columns to keep; one named like a new
    column gives way to it.
    """

    def work(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        parts = [measure(*piece) for piece in slices(batch.column(text))] or [measure(np.zeros(0, np.uint8), np.zeros(1, np.int64))]
        return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}

    return annotate(docs, work, FIELDS, text, keep)


def keep_varied_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with their columns as they are."""
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    judged = judge_repetition(docs.select(row, docs[text].alias("text")), keep=["row"])
    return judged.where("kept").select("row.*")
