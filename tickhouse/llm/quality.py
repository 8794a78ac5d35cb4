"""A quality classifier for texts: a factorisation machine.

Features of a text are the shares of its words in hashed buckets, statistics of
its structure, and numeric metadata. Beside a weight, each feature has a short
vector; two features interact by the product of their vectors. The sum over
all pairs costs no more than a sum over features, since
``2 * sum(<v_i, v_j> x_i x_j) = |sum(v_i x_i)|^2 - sum(|v_i x_i|^2)``.

Training takes place on the driver, on a sample of labelled documents whose size is
a parameter. Scoring reads every document once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.llm.textbatch import SPACED_WORDS, annotate, slices, split_words

BUCKETS = 1 << 12
SAMPLE_ROWS = 4000  # labelled documents used for training, at most
SCORED_ROWS = 256  # texts whose features are held in memory at a time

BYTES = np.arange(256)
# Byte classes whose shares describe a text's structure.
CLASSES = np.stack([
    (BYTES >= 65) & (BYTES <= 90),
    (BYTES >= 97) & (BYTES <= 122),
    (BYTES >= 48) & (BYTES <= 57),
    BYTES >= 128,
    BYTES == 10,
    (BYTES == 44) | (BYTES == 46),
    (BYTES > 32) & (BYTES < 127) & ~np.isin(BYTES, [*b".,"]) & ~np.array([chr(b).isalnum() for b in BYTES]),
])
STRUCTURE = len(CLASSES) + 3


def text_features(column: pa.Array) -> np.ndarray:
    """A row per text: structure statistics, then the share of words in each bucket."""
    rows = [np.zeros((0, STRUCTURE + BUCKETS), np.float32)]
    for data, offsets in slices(column, 1 << 20):
        n, length = len(offsets) - 1, np.diff(offsets)
        words = split_words(data, offsets, SPACED_WORDS)
        per_text, text = words.per_text, np.repeat(np.arange(n), words.per_text)
        bucket = (words.names() >> np.uint64(52)).astype(np.int64)
        shares = np.bincount(text * BUCKETS + bucket, minlength=n * BUCKETS).reshape(n, BUCKETS)
        structure = np.empty((n, STRUCTURE))
        for i, members in enumerate(CLASSES):
            total = np.concatenate([[0], np.cumsum(members[data])])
            structure[:, i] = (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(length, 1)
        structure[:, -3] = np.log1p(per_text)
        structure[:, -2] = length / np.maximum(per_text, 1)
        structure[:, -1] = (shares > 0).sum(1) / np.minimum(np.maximum(per_text, 1), BUCKETS)
        rows.append(np.hstack([structure, shares / np.maximum(per_text, 1)[:, None]]).astype(np.float32))
    return np.concatenate(rows)


@dataclass
class QualityModel:
    """Weights and interaction vectors of standardised features."""

    metadata: tuple[str, ...]
    mean: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def features(self, batch: pa.RecordBatch | pa.Table, text: str) -> np.ndarray:
        return standardised(raw_features(batch, text, self.metadata), self.mean, self.scale)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The estimated chance of a good text for each row."""
        crossed = ((x @ self.vectors) ** 2 - (x**2) @ (self.vectors**2)).sum(1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + crossed, -30, 30).astype(np.float64)))

    def score_texts(self, batch: pa.RecordBatch, text: str) -> np.ndarray:
        """``score`` for a batch of any size, a few texts at a time."""
        parts = [batch.slice(first, SCORED_ROWS) for first in range(0, len(batch), SCORED_ROWS)]
        return np.concatenate([np.zeros(0), *(self.score(self.features(part, text)) for part in parts)])


def raw_features(batch: pa.RecordBatch | pa.Table, text: str, metadata: tuple[str, ...]) -> np.ndarray:
    """Metadata on a log scale (null: not a number), then the text's features."""
    numbers = [np.log1p(np.maximum(batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False), 0)) for c in metadata]
    return np.column_stack([*numbers, text_features(batch.column(text))]).astype(np.float32)


def standardised(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Features on one scale; what is missing or beyond five deviations is pulled in."""
    return np.clip(np.nan_to_num((x - mean) / scale, nan=0.0), -5, 5)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    text: str = "text",
    metadata: tuple[str, ...] = ("n_chars",),
    sample_rows: int = SAMPLE_ROWS,
    rank: int = 8,
    steps: int = 150,
) -> QualityModel:
    """A model learnt from ``labels`` (``doc_id`` and a 0/1 column) of documents in ``docs``.

    At most ``sample_rows`` labelled documents are used, chosen by a hash of
    their id. Where labels of one document differ, the majority counts (a tie:
    good). Null labels and ids are left out. Without any labelled document
    every score is 0.5.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        (F.avg(label) >= 0.5).alias("good_text")
    )
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    chosen = docs.select("doc_id", text, *metadata).join(F.broadcast(sample), "doc_id")
    made = annotate(
        chosen, lambda batch: sparse_features(raw_features(batch, text, metadata)), "place array<int>, value array<float>",
        text, ["doc_id", "good_text", *metadata],
    )
    table = made.dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow()
    width = len(metadata) + STRUCTURE + BUCKETS
    x, y = np.zeros((len(table), width), np.float32), table["good_text"].to_numpy().astype(np.float32)
    for row, place, value in zip(x, table["place"], table["value"]):
        row[place.values.to_numpy()] = value.values.to_numpy()
    if not len(x):
        return QualityModel(metadata, np.zeros(width, np.float32), np.ones(width, np.float32), 0.0, np.zeros(width, np.float32), np.zeros((width, 1), np.float32))
    mean = np.nan_to_num(np.nanmean(x, axis=0))
    scale = np.nan_to_num(np.nanstd(x, axis=0)) + 1e-4
    dense = len(metadata) + STRUCTURE
    mean[dense:], scale[dense:] = 0, np.maximum(np.sqrt((x[:, dense:] ** 2).mean(0)), 1e-3) * np.sqrt(BUCKETS) / 8
    return fitted(standardised(x, mean, scale), y, metadata, mean, scale, rank, steps)


def sparse_features(x: np.ndarray) -> dict[str, pa.Array]:
    """The features that aren't zero, by place."""
    row, place = np.nonzero(x)
    offsets = pa.array(np.searchsorted(row, np.arange(len(x) + 1)), pa.int32())
    return {
        "place": pa.ListArray.from_arrays(offsets, pa.array(place, pa.int32())),
        "value": pa.ListArray.from_arrays(offsets, pa.array(x[row, place], pa.float32())),
    }


def fitted(x, y, metadata, mean, scale, rank: int, steps: int) -> QualityModel:
    """Minimise the logistic loss with Adam, with a little decay."""
    random = np.random.default_rng(7)
    share = np.clip(y.mean(), 0.01, 0.99)
    values = [np.array([np.log(share / (1 - share))], np.float32), np.zeros(x.shape[1], np.float32),
              random.normal(0, 0.01, (x.shape[1], rank)).astype(np.float32)]
    first, second, square = [0 * v for v in values], [0 * v for v in values], x**2
    for step in range(1, steps + 1):
        model = QualityModel(metadata, mean, scale, values[0][0], values[1], values[2])
        error = ((model.score(x) - y) / len(y)).astype(np.float32)
        summed = x @ values[2]
        slopes = [error.sum(keepdims=True), x.T @ error + 1e-4 * values[1],
                  x.T @ (error[:, None] * summed) - (square.T @ error)[:, None] * values[2] + 1e-4 * values[2]]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope**2
            values[i] = values[i] - 0.03 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    return QualityModel(metadata, mean, scale, float(values[0][0]), values[1], values[2])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the estimated chance that the text is good. Null texts count as empty ones."""
    known = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.columns if keep is None else keep
    through = [*dict.fromkeys([*kept, *model.metadata])]
    scored = annotate(docs, lambda batch: {"score": known.value.score_texts(batch, text)}, "score double", text, through)
    return scored.select(*[c for c in kept if c.lower() != "score"], "score")


def held_out(folds: int = 3, fold: int = 1):
    """Whether a document is kept from training, by a checksum of its id; one without an id isn't."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))
