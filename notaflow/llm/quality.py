"""Quality classifier: histogram gradient-boosted trees over statistics of whole documents.

Statistics are computed for all texts in Arrow batches. Trees are fitted on a bounded sample of
labelled rows, kept as flat arrays and applied to whole batches level by level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaflow.llm.folds import in_fold, training_labels
from notaflow.llm.words import hash_spans, text_slices, word_spans
from notaflow.session import shared_dir

SYMBOLS = b"!?.,;:|#$%&*<>{}=/\\@\"'()-_"
SAMPLE_PER_CLASS = 20_000  # labelled rows of each class that the trees are fitted on, at most
BINS = 64

_CLASSES = np.zeros((256, 6 + len(SYMBOLS)), dtype=np.float32)
_CLASSES[48:58, 0] = 1  # digits
_CLASSES[65:91, 1] = 1  # capitals
_CLASSES[97:123, 2] = 1  # small letters
_CLASSES[128:, 3] = 1  # parts of characters outside ASCII
_CLASSES[10, 4] = 1  # line breaks
_CLASSES[:32, 5] = 1  # control characters
for _i, _c in enumerate(SYMBOLS):
    _CLASSES[_c, 6 + _i] = 1
N_STATISTICS = _CLASSES.shape[1] + 9


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text: shares of character classes, word and line figures."""
    found = []
    for _, data, offsets in text_slices(texts):
        size = np.maximum(np.diff(offsets), 1)
        rows = len(offsets) - 1
        row_of = np.repeat(np.arange(rows), np.diff(offsets))
        counts = np.bincount(row_of * 256 + data, minlength=rows * 256).reshape(rows, 256)
        shares = counts.astype(np.float32) @ _CLASSES / size[:, None]
        starts, ends, bounds = word_spans(data, offsets)
        words = np.diff(bounds)
        per_word = np.maximum(words, 1)
        row = np.repeat(np.arange(rows), words)
        length = ends - starts
        pair = hash_spans(data, starts, ends) ^ (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, first, copies = np.unique(pair, return_index=True, return_counts=True)
        distinct = np.bincount(row[first], minlength=rows)
        commonest = np.zeros(rows)
        np.maximum.at(commonest, row[first], copies)
        mean = np.bincount(row, length, minlength=rows) / per_word
        square = np.bincount(row, length.astype(float) ** 2, minlength=rows) / per_word
        last = data[ends - 1] if len(ends) else data[:0]
        marked = np.bincount(row, (last < 48) & (last > 32), minlength=rows) / per_word
        lines = counts[:, 10] + 1
        found.append(
            np.column_stack(
                [
                    shares,
                    np.log1p(words),
                    mean,
                    np.sqrt(np.maximum(square - mean**2, 0)),
                    distinct / per_word,
                    commonest / per_word,
                    marked,
                    np.log1p(words / lines),
                    np.bincount(row, length == 1, minlength=rows) / per_word,
                    np.bincount(row, length > 14, minlength=rows) / per_word,
                ]
            ).astype(np.float32)
        )
    return np.concatenate(found) if found else np.zeros((0, N_STATISTICS), dtype=np.float32)


@dataclass
class Trees:
    """Complete binary trees of one depth: node n's children are 2n+1 and 2n+2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15) -> Trees:
    """Boost trees on the logistic loss with gradient histograms over quantile bins."""
    inner, n_features = 2**depth - 1, x.shape[1] if x.ndim == 2 else N_STATISTICS
    share = np.clip(y.mean(), 0.01, 0.99) if len(y) else 0.5
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model  # one class or no labels: every text scores the known share
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).astype(np.float32)
    binned = np.column_stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(n_features)])
    slot = binned + np.arange(n_features) * BINS
    total = np.full(len(y), model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = y - p, p * (1 - p) + 1e-6
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (n_features * BINS) + slot).ravel()
            shape = (width, n_features, BINS)
            g = np.bincount(at, np.repeat(grad, n_features), minlength=np.prod(shape)).reshape(shape).cumsum(axis=2)
            h = np.bincount(at, np.repeat(hess, n_features), minlength=np.prod(shape)).reshape(shape).cumsum(axis=2)
            left, right = (g, h), (g[:, :, -1:] - g, h[:, :, -1:] - h)
            gain = left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1)
            gain[(left[1] < 1) | (right[1] < 1)] = -1
            best = gain[:, :, :-1].reshape(width, -1).argmax(axis=1)
            feature, cut = np.divmod(best, BINS - 1)
            splits = gain[np.arange(width), feature, cut] > 0
            model.feature[t, first : first + width] = feature
            model.threshold[t, first : first + width] = np.where(splits, cuts[cut, feature], np.inf)
            go = x[np.arange(len(y)), model.feature[t, node]] > model.threshold[t, node]
            node = 2 * node + 1 + go
        leaf = node - inner
        model.leaf[t] = rate * np.bincount(leaf, grad, minlength=inner + 1) / (np.bincount(leaf, hess, minlength=inner + 1) + 1)
        total += model.leaf[t][leaf]
    return model


def document_statistics(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the statistics of every whole text, as one array of floats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = statistics(batch.column(1))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), N_STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists.cast(pa.list_(pa.float32()))], names=["key", "statistics"])

    rows = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, statistics array<float>").withColumnRenamed("key", key)


def train(stats: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, rows_per_class: int = SAMPLE_PER_CLASS) -> Trees:
    """Fit trees on at most ``rows_per_class`` labelled documents of each class outside the fold."""
    sample = training_labels(labels, label, in_fold("doc_id", folds, fold), rows_per_class)
    # Bounded by the sample size: at most 2 * rows_per_class rows of N_STATISTICS floats.
    rows = stats.join(F.broadcast(sample), "doc_id").select("statistics", "label").limit(2 * rows_per_class).toArrow()
    flat = rows["statistics"].combine_chunks()
    x = np.asarray(flat.flatten(), dtype=np.float32).reshape(-1, N_STATISTICS)
    order = np.lexsort(x.T)  # the fit does not depend on the order in which rows arrive
    return fit_trees(x[order], np.asarray(rows["label"], dtype=float)[order])


def quality_scores(documents: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1, threshold: float = 0.5) -> DataFrame:
    """Score every whole text: doc_id, held_out, score (0 to 1, higher: better), predicted.

    Trees learn only from labels outside the held-out fold. Null and empty texts get the score of
    an empty text; repeated rows and keys each give a row; other columns are ignored. Without
    labels of both classes every text scores the known share of class 1 (0.5 without any).
    """
    shared_dir(documents.sparkSession)
    stats = document_statistics(documents).checkpoint()
    trees = train(stats, labels, "quality", folds, fold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch.column(1).flatten(), dtype=np.float32).reshape(-1, N_STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(trees.score(x))], names=["doc_id", "score"])

    kind = stats.schema["doc_id"].dataType.simpleString()
    return stats.mapInArrow(run, f"doc_id {kind}, score double").select(
        "doc_id", in_fold("doc_id", folds, fold).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def keep_good(documents: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1, threshold: float = 0.5) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    shared_dir(documents.sparkSession)
    trees = train(document_statistics(documents).checkpoint(), labels, "quality", folds, fold)
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(trees.score(statistics(batch.column(at))) >= threshold))

    return documents.mapInArrow(run, documents.schema)
