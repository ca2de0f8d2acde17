"""Toxicity scores: a bidirectional gated recurrent network with attention pooling.

Each word enters as the sum of an embedding of the whole word and embeddings of its first and
last characters. Overlapping windows of words run through one recurrent pass in each direction;
attention pools a window's states, and a text scores as its most toxic window. Everything,
training included, is numpy; a fixed-size network is trained on a bounded sample of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaflow.llm.folds import in_fold, training_labels
from notaflow.llm.words import distinct, hash_spans, text_slices, word_spans

WINDOW, STEP = 40, 32  # words in a window, and between the starts of two windows
UNITS = 8  # of each direction
HASHED = 1 << 20  # hashed words and word parts that can have an embedding
ROUND_WINDOWS = 6_000  # windows of a training round, at least about this many
SEEN = 3  # training texts that must hold one before it gets an embedding
PIECES = 7  # the word itself, its first 3 to 6 bytes and its last 3 and 4
SAMPLE_PER_CLASS = 2_000  # labelled texts of each class that the network is trained on, at most


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def word_inputs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed parts of each distinct word, the distinct word of each position, rows' bounds."""
    starts, ends, bounds = word_spans(data, offsets)
    hashes, first, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    s, e = starts[first], ends[first]
    parts = [hashes]
    for k in (3, 4, 5, 6):
        parts.append(hash_spans(data, s, np.minimum(s + k, e)) * np.uint64(2 * k + 1))
    for k in (3, 4):
        parts.append(hash_spans(data, np.maximum(e - k, s), e) * np.uint64(2 * k + 15))
    rows = (np.column_stack(parts) >> np.uint64(40)).astype(np.int64) % HASHED
    return rows, which, bounds


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows that cover all words of all rows: first word, length, row."""
    words = np.diff(bounds)
    n = np.where(words > 0, 1 + np.maximum(0, -(-(words - WINDOW) // STEP)), 0)
    row = np.repeat(np.arange(len(n)), n)
    first = bounds[row] + STEP * (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n))
    return first, np.minimum(WINDOW, bounds[row + 1] - first), row


class Network:
    """Weights, the forward pass over many windows at once, and its gradients."""

    def __init__(self, known: np.ndarray, seed: int = 7) -> None:
        """``known``: hashed parts with an embedding; all others share row 0, which stays zero."""
        rng = np.random.default_rng(seed)
        self.rows = np.zeros(HASHED, np.int32)
        self.rows[known] = 1 + np.arange(len(known))
        u = UNITS

        def draw(*shape: int, scale: float = 0.3) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        self.w = {
            "embed": draw(1 + len(known), u, scale=0.1), "inputs": draw(u, 6 * u), "bias": np.zeros(6 * u, np.float32),
            "states0": draw(u, 3 * u), "states1": draw(u, 3 * u), "attend": draw(2 * u), "out": draw(2 * u), "level": np.full(1, -1.0, np.float32),
        }
        self.w["embed"][0] = 0

    def word_table(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Vectors of distinct words, and what they add to the gates of both directions."""
        vectors = self.w["embed"][rows[:, 0]]
        for k in range(1, rows.shape[1]):
            vectors += self.w["embed"][rows[:, k]]
        vectors *= np.float32(3 / rows.shape[1])
        gates = vectors @ self.w["inputs"] + self.w["bias"]
        return vectors, [np.ascontiguousarray(half) for half in np.split(gates, 2, axis=1)]

    def forward(self, table: list[np.ndarray], token: np.ndarray, length: np.ndarray, keep: bool = False):
        """Logits of windows; ``token`` is (step, window) into the rows of both tables."""
        w, u, steps = self.w, UNITS, len(token)
        live = np.arange(steps)[:, None] < length
        full = live.all(axis=1)
        states = np.zeros((steps, token.shape[1], 2 * u), np.float32)
        trace: list[list] = [[], []]
        for way in (0, 1):
            h = np.zeros((token.shape[1], u), np.float32)
            part = table[way]
            for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
                x, a = part[token[t]], h @ w[f"states{way}"]
                gates = _sigmoid(x[:, : 2 * u] + a[:, : 2 * u])
                z, r = gates[:, :u], gates[:, u:]
                n = np.tanh(x[:, 2 * u :] + r * a[:, 2 * u :])
                new = n + z * (h - n)
                if not full[t]:
                    new = np.where(live[t][:, None], new, h)
                if keep:
                    trace[way].append((t, h, z, r, n, a[:, 2 * u :]))
                h = new
                states[t, :, u * way : u * (way + 1)] = h
        focus = np.where(live, states @ w["attend"], -1e9)
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = np.einsum("tb,tbu->bu", focus, states)
        logit = pooled @ w["out"] * 3 + w["level"]
        return (logit, (live, states, trace, focus, pooled)) if keep else logit

    def gradients(self, rows: np.ndarray, token: np.ndarray, length: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, u = self.w, UNITS
        vectors, table = self.word_table(rows)
        logit, (live, states, trace, focus, pooled) = self.forward(table, token, length, keep=True)
        d = (_sigmoid(logit) - y) / len(y)
        g = {"out": 3 * pooled.T @ d, "level": d.sum(keepdims=True)}
        d_pooled = 3 * d[:, None] * w["out"]
        d_focus = np.einsum("bu,tbu->tb", d_pooled, states)
        d_focus = focus * (d_focus - (focus * d_focus).sum(axis=0))
        g["attend"] = np.einsum("tb,tbu->u", d_focus, states)
        d_states = focus[:, :, None] * d_pooled + d_focus[:, :, None] * w["attend"]
        d_table = np.zeros((len(rows), 6 * u), np.float32)
        for way in (0, 1):
            back = np.zeros((token.shape[1], u), np.float32)
            g[f"states{way}"] = np.zeros_like(w[f"states{way}"])
            for t, h, z, r, n, a in reversed(trace[way]):
                total = back + d_states[t, :, u * way : u * (way + 1)]
                on = live[t][:, None]
                dh = np.where(on, total, 0)
                dn = dh * (1 - z) * (1 - n * n)
                dz = dh * (h - n) * z * (1 - z)
                dr = dn * a * r * (1 - r)
                step = np.concatenate([dz, dr, dn * r], axis=1)
                g[f"states{way}"] += h.T @ step
                back = np.where(on, dh * z + step @ w[f"states{way}"].T, total)
                np.add.at(d_table[:, 3 * u * way : 3 * u * (way + 1)], token[t], np.concatenate([dz, dr, dn], axis=1))
        g["inputs"], g["bias"] = vectors.T @ d_table, d_table.sum(axis=0)
        d_vectors = d_table @ w["inputs"].T * (3 / rows.shape[1])
        g["embed"] = np.zeros_like(w["embed"])
        np.add.at(g["embed"], rows.ravel(), np.repeat(d_vectors, rows.shape[1], axis=0))
        g["embed"][0] = 0
        return g

    def score(self, texts: pa.Array) -> np.ndarray:
        """The score of each text: that of its most toxic window; 0 for a text without words."""
        found = []
        for _, data, offsets in text_slices(texts):
            rows, which, bounds = word_inputs(data, offsets)
            first, length, row = windows(bounds)
            best = np.zeros(len(offsets) - 1)
            np.maximum.at(best, row, _sigmoid(self.logits(self.rows[rows], which, first, length)))
            found.append(best)
        return np.concatenate(found) if found else np.zeros(0)

    def logits(self, rows: np.ndarray, which: np.ndarray, first: np.ndarray, length: np.ndarray, at_once: int = 2048) -> np.ndarray:
        """Logits of all windows of a slice."""
        table = self.word_table(rows)[1]
        parts = [slice(a, a + at_once) for a in range(0, len(first), at_once)]
        return np.concatenate([self.forward(table, tokens(first[p], which), length[p]) for p in parts] or [np.zeros(0)])


def tokens(first: np.ndarray, which: np.ndarray) -> np.ndarray:
    """(step, window) indexes of distinct words; steps past a window's end repeat the last word."""
    return which[np.minimum(first + np.arange(WINDOW)[:, None], len(which) - 1)]


def fit(texts: pa.Array, labels: np.ndarray, rounds: int = 8, seed: int = 7) -> Network:
    """Train on the window of each text that scores highest so far, at first on all windows."""
    if len(np.unique(labels)) < 2:
        net = Network(np.zeros(0, np.int64), seed)
        if len(labels):
            net.w["level"][:] = 4 if labels[0] else -4
        return net
    rng = np.random.default_rng(seed)
    data = np.concatenate([d for _, d, _ in text_slices(texts)])
    sizes = np.concatenate([np.diff(o) for _, _, o in text_slices(texts)])
    rows, which, bounds = word_inputs(data, np.concatenate([[0], np.cumsum(sizes)]))
    first, length, row = windows(bounds)
    pairs = distinct(np.repeat(np.arange(len(labels)), np.diff(bounds)) * len(rows) + which)
    text, word = np.divmod(pairs, len(rows))
    held = distinct((text[:, None] * HASHED + rows[word]).ravel()) % HASHED
    net = Network(np.flatnonzero(np.bincount(held, minlength=HASHED) >= SEEN), seed)
    rows = net.rows[rows]
    mean = {k: np.zeros_like(v) for k, v in net.w.items()}
    square = {k: np.zeros_like(v) for k, v in net.w.items()}
    step = 0
    for turn in range(rounds):
        if turn < 1:
            chosen = rng.permutation(len(first))[: 6 * len(labels)]
        else:
            logit = net.logits(rows, which, first, length)
            order = np.lexsort((-logit, row))
            chosen = order[np.concatenate([[True], row[order][1:] != row[order][:-1]])]
            chosen = rng.permutation(np.concatenate([chosen, rng.choice(np.flatnonzero(labels[row] == 0), len(chosen) // 2)]))
        # A small sample is gone through several times, so that a round has enough steps.
        chosen = np.concatenate([rng.permutation(chosen) for _ in range(max(1, ROUND_WINDOWS // len(chosen)))])
        for at in range(0, len(chosen), 128):
            pick = chosen[at : at + 128]
            used, local = np.unique(tokens(first[pick], which), return_inverse=True)
            grads = net.gradients(rows[used], local.reshape(WINDOW, -1), length[pick], labels[row[pick]].astype(np.float32))
            step += 1
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                net.w[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return net


def toxicity_scores(documents: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2, threshold: float = 0.3, rows_per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Score every whole text: doc_id, held_out, score (0 to 1, higher: more toxic), predicted.

    The network learns only from labels outside the held-out fold. Null and empty texts score 0;
    repeated rows and keys each give a row; other columns are ignored. Without labels of both
    classes all texts score alike.
    """
    # Bounded: at most 2 * rows_per_class keys are broadcast and as many texts come to the driver.
    sample = training_labels(labels, "toxic", in_fold("doc_id", folds, fold), rows_per_class)
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label").limit(2 * rows_per_class).toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    net = fit(rows["text"].combine_chunks(), np.asarray(rows["label"], dtype=float))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(net.score(batch.column(1)).astype(float))], names=["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, score double").select(
        "doc_id", in_fold("doc_id", folds, fold).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
