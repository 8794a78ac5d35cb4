"""Text columns as byte arrays: words, names of words and names of runs, all in numpy.

A *name* is a 64-bit fingerprint. Two equal strings have equal names; two
different ones share a name with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

K1, K2, K3 = (np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
HALF = np.uint64(32)
LONG_BYTES = 1024  # longer strings are named one by one
# Keeps the first n of eight little-endian bytes.
FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
LOWER_ASCII = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
# Words are runs of anything but blanks and ASCII control spaces.
SPACED_WORDS = np.array([b != 0x20 and not 9 <= b <= 13 for b in range(256)])
# Words are runs of ASCII digits, lower-case letters and everything beyond ASCII.
PLAIN_WORDS = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Names of ordered pairs of names."""
    out = a * K1
    out += b
    out ^= out >> HALF
    out *= K2
    out ^= out >> HALF
    return out


def stretch(names: np.ndarray, have: int, want: int) -> np.ndarray:
    """Names of runs of ``want`` units from names of runs of ``have``, by doubling.

    The last step overlaps the two halves where ``want`` is no power-of-two
    multiple of ``have``. Entry i names the run that starts at i.
    """
    while have < want:
        step = min(have, want - have)
        if len(names) <= step:
            return names[:0]
        names = pair(names[:-step], names[step:])
        have += step
    return names


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def name_long(string: np.ndarray) -> np.uint64:
    """A long string's name: neighbouring names are paired until one is left."""
    names = np.concatenate([string, np.zeros(-len(string) % 8, np.uint8)]).view("<u8")
    while len(names) > 1:
        names = np.append(names, np.zeros(len(names) % 2, names.dtype))
        names = pair(names[::2], names[1::2])
    return pair(np.array([len(string)], np.uint64), names)[0]


def name_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Names of the strings ``data[start:end]``."""
    view, length = eights(data), end - start
    names = pair(length.astype(np.uint64), view[start] & FIRST_BYTES[np.minimum(length, 8)])
    rows = np.flatnonzero((length > 8) & (length <= LONG_BYTES))
    # Longer strings go on in steps of eight bytes, with ever fewer of them left.
    offset = 8
    while len(rows):
        rest = length[rows] - offset
        names[rows] = pair(names[rows], view[start[rows] + offset] & FIRST_BYTES[np.minimum(rest, 8)])
        rows, offset = rows[rest > 8], offset + 8
    for row in np.flatnonzero(length > LONG_BYTES).tolist():
        names[row] = name_long(data[start[row] : end[row]])
    return names


@dataclass
class Words:
    """The words of some texts: bytes, spans, the text of each word and each text's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray  # words of text i: bounds[i] to bounds[i + 1]

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    def names(self) -> np.ndarray:
        return name_spans(self.data, self.start, self.end)

    def inside(self, length: int) -> np.ndarray:
        """Whether the ``length`` words from each word on lie in one text."""
        last = np.repeat(self.bounds[1:], self.per_text)
        return np.arange(len(self.start)) + length <= last


def split_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``; no word crosses texts."""
    if lower:
        data = LOWER_ASCII[data]
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = kind[data]
    edge = word[1:] != word[:-1]  # edge[i]: a word starts or ends before byte i
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    joined = np.unique(inner[word[inner] & word[inner + 1]])  # one text's last word touches the next one's first
    at = np.flatnonzero(edge)
    start, end = at[::2], at[1::2]
    if len(joined):
        start, end = np.sort(np.concatenate([start, joined])), np.sort(np.concatenate([end, joined]))
    return Words(data, start, end, np.searchsorted(start, offsets))


def slices(column: pa.Array | pa.ChunkedArray, most: int = 2 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The column's texts as (bytes, offsets), in pieces of at most ``most`` bytes or one text; null: empty."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if not len(chunk):
            continue
        chunk = pc.fill_null(chunk, "").cast(pa.large_string())
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(chunk):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
            yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last


def annotate(
    docs: DataFrame,
    work: Callable[[pa.RecordBatch], dict[str, list | np.ndarray | pa.Array]],
    fields: str,
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with the columns that ``work`` derives from each batch of rows.

    ``keep`` names the columns to keep (default: all). A kept column named
    like a new one gives way to it, the text column too.
    """
    new = T.StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    used = docs.select(*[docs[c] for c in dict.fromkeys([*kept, text])])
    schema = T.StructType([*[used.schema[c] for c in kept], *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = work(batch)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], *[as_arrow(made[f.name]) for f in new]],
                names=[*kept, *new.names],
            )

    return used.mapInArrow(run, schema)


def as_arrow(values: list | np.ndarray | pa.Array) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)
