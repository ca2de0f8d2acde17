"""Benchmark decontamination by latent semantic retrieval and word alignment.

Passages of about thirty words are TF-IDF vectors over hashed words. A randomised singular value
decomposition, fitted by distributed products over the passages of all documents, maps words to a
few latent dimensions. Every passage of every document is compared there with the benchmark's
passages; near ones are confirmed on the words themselves: by the longest common subsequence of
the item and the stretch of text, and for looser paraphrases by the item's last sentence (its
answer) as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaflow.llm.files import new_folder, table_keeper
from notaflow.llm.words import hashed_words, text_slices

HALF = 16  # words; a passage is two neighbouring halves
FEATURES = 1 << 13  # hashed words
HALVES_AT_ONCE = 512  # summed together: few enough for the processor's cache
LATENT = 64
STRIPES = 16  # parts of a matrix that are summed apart from each other
BRANCHES = 32  # groups of tasks whose matrices are summed first
ITEMS_AT_ONCE = 2_000  # benchmark items held by a task; more are compared in further passes
NEAR = 0.5  # cosine from which a passage is a candidate
COPIED = 0.6  # common subsequence, as a share of the item's words, that shows a copy
PARAPHRASED = 0.45  # the share that does when the answer is there too


def halves(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and row of each half passage; the last one of a row may be shorter."""
    n = -(-np.diff(bounds) // HALF)
    row = np.repeat(np.arange(len(n)), n)
    return bounds[row] + HALF * (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)), row


def half_sums(table: np.ndarray, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the table's rows that each half passage lists in ``rows``, from ``first`` on.

    Equal to ``np.add.reduceat`` to the last bit, but whole halves are added up side by side.
    """
    length = np.diff(np.append(first, len(rows)))
    sums = np.empty((len(first), table.shape[1]), table.dtype)
    whole, others = np.flatnonzero(length == HALF), np.flatnonzero(length != HALF)
    for a in range(0, len(whole), HALVES_AT_ONCE):
        some = whole[a : a + HALVES_AT_ONCE]
        word = [table.take(rows[first[some] + k], axis=0) for k in range(HALF)]
        total = ((word[1] + word[2]) + (word[3] + word[4])) + ((word[5] + word[6]) + (word[7] + word[8]))
        for k in range(9, HALF):
            total += word[k]
        sums[some] = word[0] + total
    if len(others):
        ends = np.cumsum(length[others])
        at = np.arange(ends[-1]) + np.repeat(first[others] - ends + length[others], length[others])
        sums[others] = np.add.reduceat(table[rows[at]], ends - length[others], axis=0)
    return sums


def passage_vectors(table: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors of all overlapping passages, their first words and their rows."""
    first, row = halves(words, bounds)
    if not len(first):
        return np.zeros((0, table.shape[1]), np.float32), first, row
    total = half_sums(table, (words % np.uint64(FEATURES)).astype(np.int64), first)
    same = np.flatnonzero(row[1:] == row[:-1])
    total[same] += total[same + 1]
    alone = np.ones(len(row), dtype=bool)  # the last half of a longer row is in the passage before
    alone[1:] = row[1:] != row[:-1]
    alone[same] = True
    total, first, row = total[alone], first[alone], row[alone]
    return total / np.maximum(np.sqrt(np.einsum("ij,ij->i", total, total)), 1e-9)[:, None], first, row


def passage_words(documents: DataFrame) -> DataFrame:
    """The hashed words of all half passages: how many distinct ones each holds, these, and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                words, bounds = hashed_words(data, offsets)
                first, _ = halves(words, bounds)
                passage = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(words))))
                cells, counts = np.unique(passage * FEATURES + (words % np.uint64(FEATURES)).astype(np.int64), return_counts=True)
                passage, feature = np.divmod(cells, FEATURES)
                columns = (np.bincount(passage).astype(np.uint8), feature.astype(np.uint16), counts.astype(np.uint8))
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], names=["held", "features", "counts"])

    return documents.select(F.col("text").cast("string")).mapInArrow(run, "held binary, features binary, counts binary")


def latent_words(documents: DataFrame, seed: int = 11) -> np.ndarray:
    """Latent vector of each hashed word, weighted by its inverse passage frequency."""
    spark = documents.sparkSession
    # Texts are cut into words once, for all three sums over them.
    passages = table_keeper(spark, new_folder(spark, "decontamination"))(passage_words(documents), "passages")
    # Each task returns a matrix, so there are a few tasks per core, whatever the number of files.
    passages = passages.coalesce(2 * spark.sparkContext.defaultParallelism)

    def summed(weights: np.ndarray, basis: np.ndarray | None) -> np.ndarray:
        """Over all passages: how many hold a word, or their products with themselves and a basis."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((1 if basis is None else basis.shape[1], FEATURES))
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    held, feature, counts = (np.frombuffer(c, t) for c, t in zip(row, (np.uint8, np.uint16, np.uint8)))
                    passage, feature = np.repeat(np.arange(len(held)), held), feature.astype(np.int64)
                    if basis is None:
                        total[0] += np.bincount(feature, minlength=FEATURES)
                    elif len(feature):
                        value = counts * weights[feature]
                        value = value / np.sqrt(np.bincount(passage, value**2))[passage]
                        for sums, direction in zip(total, np.ascontiguousarray(basis.T)):
                            product = np.bincount(passage, value * direction[feature])
                            sums += np.bincount(feature, value * product[passage], minlength=FEATURES)
            task = TaskContext.get().partitionId()
            parts = [p.tobytes() for p in np.split(total.ravel(), STRIPES)]
            yield pa.RecordBatch.from_pydict({"stripe": list(range(STRIPES)), "task": [task] * STRIPES, "total": pa.array(parts, pa.binary())})

        def add(table: pa.Table) -> pa.Table:
            table = table.sort_by("task")  # sums then do not depend on the order of arrival
            total = sum(np.frombuffer(t) for t in table["total"].to_pylist())
            return pa.table({"stripe": table["stripe"][:1], "task": table["task"][:1], "total": pa.array([total.tobytes()], pa.binary())})

        kind = "stripe long, task long, total binary"
        branches = passages.mapInArrow(run, kind).groupBy("stripe", F.col("task") % BRANCHES).applyInArrow(lambda _, t: add(t), kind)
        parts = branches.groupBy("stripe").applyInArrow(lambda _, t: add(t), kind).collect()
        whole = b"".join(bytes(p.total) for p in sorted(parts, key=lambda p: p.stripe))
        return np.frombuffer(whole).reshape(-1, FEATURES).T if parts else np.zeros((FEATURES, 1))

    held = summed(np.ones(FEATURES), None)[:, 0]
    weights = np.log((held.sum() / HALF + 2) / (held + 1)).clip(0.05)
    basis = np.random.default_rng(seed).standard_normal((FEATURES, LATENT))
    basis, _ = np.linalg.qr(summed(weights, basis) + 1e-9 * basis)
    squares, turn = np.linalg.eigh(basis.T @ (summed(weights, basis) + 1e-9 * basis))
    # Scaled by the singular values, or else frequent words would make all passages look alike. A
    # small sample spans few directions; the others keep a scale of their own.
    scale = 1 / np.sqrt(np.maximum(squares, max(squares.max() * 1e-4, 1e-9)))
    return (weights[:, None] * (basis @ turn) * scale).astype(np.float32)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    where: dict[int, int] = {}
    for i, w in enumerate(a.tolist()):
        where[w] = where.get(w, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for w in b.tolist():
        if held := row & where.get(w, 0):
            row = (row + held | row - held) & full
    return len(a) - row.bit_count()


def _holds(text: np.ndarray, part: np.ndarray) -> bool:
    at = np.flatnonzero(text[: len(text) - len(part) + 1] == part[0]) if len(part) and len(part) <= len(text) else []
    return any((text[i : i + len(part)] == part).all() for i in at)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, common_words) of every benchmark item found in a document.

    ``common_words`` is the common subsequence as a share of the item's words. Null, empty and
    wordless texts match nothing. Repeated rows and ids each give their own rows; an item repeated
    in the benchmark is reported under each id. Other columns are ignored.
    """
    table = latent_words(documents)
    listed = benchmark.where("text is not null").select("item_id", F.col("text").cast("string"))
    blocks = max(1, -(-listed.count() // ITEMS_AT_ONCE))
    numbered = listed.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    kinds = {t: d.schema[f"{t}_id"].dataType.simpleString() for t, d in (("doc", documents), ("item", benchmark))}
    found = None
    for block in range(blocks):
        items = numbered.where(F.col("block") == block).select("item_id", "text").toArrow()
        part = documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
            _search(items["item_id"].combine_chunks(), items["text"].combine_chunks(), table),
            f"doc_id {kinds['doc']}, item_id {kinds['item']}, similarity double, common_words double",
        )
        found = part if found is None else found.unionByName(part)
    return found


def _search(item_ids: pa.Array, item_texts: pa.Array, table: np.ndarray):
    """A task that finds the given items in batches of (doc_id, text)."""
    items, answers = [], []
    for text in item_texts.to_pylist():
        sentences = [s for s in text.replace("\n", " ").split(". ") if s.strip()]
        for held, value in ((items, text), (answers, sentences[-1] if sentences else "")):
            words = [hashed_words(d, o)[0] for _, d, o in text_slices(pa.array([value]))]
            held.append(np.concatenate(words))
    listed = [i.tolist() for i in items]
    bounds = np.concatenate([[0], np.cumsum([len(i) for i in items])]).astype(np.int64)
    vectors, _, item_of = passage_vectors(table, np.concatenate([*items, np.zeros(0, np.uint64)]), bounds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, list, list, list] = ([], [], [], [])
            for top, data, offsets in text_slices(batch.column(1)):
                words, rows = hashed_words(data, offsets)
                passages, first, row = passage_vectors(table, words, rows)
                best: dict[tuple[int, int], tuple[float, float]] = {}
                for a in range(0, len(passages) if len(vectors) else 0, 4096):
                    cosine = passages[a : a + 4096] @ vectors.T
                    near = np.nonzero(cosine >= NEAR)
                    for p, v, doc, item in zip(*near, row[a + near[0]].tolist(), item_of[near[1]].tolist()):
                        known = best.get((doc, item), (0.0, 0.0))
                        if known[1] >= 0.99:
                            continue
                        words_of, start = items[item], first[a + p]
                        stretch = words[max(rows[doc], start - len(words_of)) : min(rows[doc + 1], start + 2 * HALF + len(words_of))]
                        held = set(stretch.tolist())
                        if sum(map(held.__contains__, listed[item])) < PARAPHRASED * len(words_of):
                            continue  # the common subsequence cannot be longer than this
                        share = common_subsequence(words_of, stretch) / len(words_of)
                        if share >= COPIED or share >= PARAPHRASED and _holds(stretch, answers[item]):
                            best[doc, item] = (max(known[0], float(cosine[p, v])), max(known[1], share))
                for (doc, item), (similarity, share) in sorted(best.items()):
                    for column, value in zip(out, (top + doc, item, similarity, share)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(out[0], pa.int64())), item_ids.take(pa.array(out[1], pa.int64())), pa.array(out[2], pa.float64()), pa.array(out[3], pa.float64())],
                names=["doc_id", "item_id", "similarity", "common_words"],
            )

    return run


def keep_clean(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""
    leaks = benchmark_leaks(documents, benchmark).select(F.col("doc_id").alias("leaked")).distinct()
    return documents.join(leaks, documents["doc_id"].eqNullSafe(leaks["leaked"]), "left_anti")
