"""Exact BM25 top-k search over shards of an inverted index with block-max pruning.

Each shard keeps its documents' word weights, and for every word the largest weight within each
small block of documents. A query first sums these maxima: no document of a block can score more.
A block is scored only for the queries whose bound reaches their k-th best score so far, which a
task carries from shard to shard. Word frequencies and lengths are those of the whole corpus, so the
tasks' results merge exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notaflow.llm import vocabulary
from notaflow.llm.files import new_folder, table_keeper
from notaflow.llm.words import distinct, hashed_words, text_slices

K1, B = 1.2, 0.75
BLOCK = 32  # documents that share one bound per word
QUERIES_AT_ONCE = 2_000  # held by a task; more are searched in further passes
QUERIES_SCORED = 500  # of these, scored together
SHARD_BYTES = 4 << 20  # of shards handed to a task at once
ROUNDING = 1 + 1e-4  # lifts 32-bit sums above the exact ones, so that pruning loses nothing
DIGITS = 9  # of the exact scores


def index_shards(documents: DataFrame) -> DataFrame:
    """Shards of documents: ids, lengths, and per document its distinct words and their counts."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                stream, bounds = hashed_words(data, offsets)
                rows = len(offsets) - 1
                words, which = np.unique(stream, return_inverse=True)
                cells, counts = np.unique(np.repeat(np.arange(rows), np.diff(bounds)) * max(1, len(words)) + which, return_counts=True)
                row, word = np.divmod(cells, max(1, len(words)))
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": [f"{TaskContext.get().partitionId()}-{number}"],
                        "keys": pa.array([batch.column(0).slice(first, rows).to_pylist()], pa.list_(batch.schema.field(0).type)),
                        "lengths": pa.array([np.diff(bounds).tolist()], pa.list_(pa.int64())),
                        "stops": pa.array([np.searchsorted(row, np.arange(rows + 1)).tolist()], pa.list_(pa.int64())),
                        "word": [_packed(word)],
                        "count": [_packed(counts)],
                        "words": [words.tobytes()],
                        "held": [np.bincount(word, minlength=len(words)).astype(np.uint32).tobytes()],
                        "n_words": [len(words)],
                    }
                )
                number += 1

    schema = f"block string, keys array<{kind}>, lengths array<long>, stops array<long>, word binary, count binary, words binary, held binary, n_words long"
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as bytes, each in as few as the largest needs."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0))).tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // max(1, n) or 1}")


class Best:
    """The k best documents so far of a group of queries; ties go to the smaller key."""

    def __init__(self, names: np.ndarray, words: list[np.ndarray], k: int) -> None:
        self.names, self.k = names, k
        self.words, self.at = np.unique(np.concatenate(words), return_inverse=True)
        self.row = np.repeat(np.arange(len(words)), [len(w) for w in words])
        self.scores = np.zeros((len(words), k))
        self.keys = np.repeat(names[:, None], k, axis=1)  # those with a score of 0 are never read

    def incidence(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of a shard's sorted words (rows) each query (columns) holds, as zeros and ones.

        Only words that some query holds have a row; the last row, without any, stands for all others.
        Returns the words with a row, the row of every word, and the rows.
        """
        place = np.minimum(np.searchsorted(words, self.words), max(0, len(words) - 1))
        known = (words[place] == self.words)[self.at] if len(words) else np.zeros(len(self.at), dtype=bool)
        asked = np.zeros(len(words), dtype=bool)
        asked[place[self.at[known]]] = True
        used = np.flatnonzero(asked)
        row_of = np.full(len(words), len(used))
        row_of[used] = np.arange(len(used))
        held = np.zeros((len(used) + 1, len(self.names)), np.float32)
        held[row_of[place[self.at[known]]], self.row[known]] = 1
        return used, row_of, held

    def add(self, queries: np.ndarray, keys: np.ndarray, scores: np.ndarray) -> None:
        """Offer documents to some queries; ``scores`` is (query, document)."""
        scores[self.names[queries][:, None] == keys] = 0
        better = ((scores > 0) & (scores >= self.scores[queries, -1:])).any(axis=1)
        queries = queries[better]
        scores = np.concatenate([self.scores[queries], scores[better]], axis=1)
        keys = np.concatenate([self.keys[queries], np.broadcast_to(keys, (len(queries), len(keys)))], axis=1)
        order = np.lexsort((keys, -scores), axis=1)[:, : self.k]
        self.scores[queries], self.keys[queries] = np.take_along_axis(scores, order, 1), np.take_along_axis(keys, order, 1)


class Shard:
    """One shard's weights by document, and the largest weight of each word per block of documents."""

    def __init__(self, keys: np.ndarray, words: np.ndarray, weight: np.ndarray, word: np.ndarray, stops: np.ndarray) -> None:
        self.keys, self.words, self.weight, self.word, self.stops = keys, words, weight, word, stops
        self.short = weight.astype(np.float32)
        block = np.repeat(np.arange(len(keys)) // BLOCK, np.diff(stops))
        self.bound = np.zeros((-(-len(keys) // BLOCK), len(words)), np.float32)
        np.maximum.at(self.bound, (block, word), self.short)

    def search(self, best: Best) -> None:
        """Score each block's documents unless no query's bound reaches its k-th best score so far."""
        used, row_of, held = best.incidence(self.words)
        bounds = self.bound[:, used] @ held[:-1] * ROUNDING
        row = row_of[self.word]
        for block in np.argsort(-bounds.sum(axis=1)):
            least = best.scores[:, -1]
            if not ((bounds[block] > 0) & (bounds[block] >= least)).any():
                continue
            rows = range(block * BLOCK, min(len(self.keys), (block + 1) * BLOCK))
            cells = [slice(self.stops[r], self.stops[r + 1]) for r in rows]
            highest = np.max([self.short[c] @ held[row[c]] for c in cells], axis=0) * ROUNDING
            queries = np.flatnonzero((highest > 0) & (highest >= least))
            if len(queries):
                # Summed in 64 bits and rounded, so that equal texts tie whatever the order of words.
                exact = [self.weight[c] @ held[row[c][:, None], queries] for c in cells]
                best.add(queries, self.keys[rows.start : rows.stop], np.round(np.column_stack(exact), DIGITS))


def search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents by BM25 for every query text: query_id, rank, doc_id, score.

    A query is the set of all words of its text. ``queries`` has query_id and text; a document
    with the query's own id is not returned for it. Documents that share no word are not returned,
    so a query may have fewer than k rows, and one without words has none. Ties go to the smaller
    doc_id. Rows that repeat an id are documents of their own, rows without doc_id or query_id are
    left out, and other columns are ignored. Both ids have the same type.
    """
    spark = documents.sparkSession
    documents = documents.where("doc_id is not null")
    folder = new_folder(spark, "search")
    kept = table_keeper(spark, folder)

    shards = kept(index_shards(documents), "shards")
    sizes = shards.agg(
        F.coalesce(F.sum("n_words"), F.lit(0)), F.coalesce(F.sum(F.size("keys")), F.lit(0)), F.coalesce(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0))
    ).first()
    held = kept(vocabulary.per_block(vocabulary.totals(shards, "words", "held", sizes[0])), "totals")
    ready = shards.drop("held", "n_words").join(held, "block")  # moved once for all passes, not stored again
    n, mean = sizes[1], max(1.0, sizes[2] / max(1, sizes[1]))

    asked = queries.where("query_id is not null and text is not null").select("query_id", F.col("text").cast("string"))
    passes = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    kind = documents.schema["doc_id"].dataType.simpleString()
    found = None
    for turn in range(passes):
        part = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == turn)
        words = part.mapInArrow(_query_words, f"query_id {queries.schema['query_id'].dataType.simpleString()}, words binary").toArrow()
        held_queries = spark.sparkContext.broadcast(list(zip(words["query_id"].to_pylist(), words["words"].to_pylist())))
        result = ready.mapInArrow(_answer(held_queries, n, mean, k), f"query_id {kind}, doc_id {kind}, score double")
        found = result if found is None else found.unionByName(result)
    found = table_keeper(spark, folder, SHARD_BYTES)(found, "found")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for _, data, offsets in text_slices(batch.column(1)):
            words, bounds = hashed_words(data, offsets)
            found += [distinct(words[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["query_id", "words"])


def _answer(queries, n: int, mean: float, k: int):
    """A task that answers all queries of a pass on its shards, and returns its k best for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [(key, np.frombuffer(words, np.uint64)) for key, words in queries.value]
        groups = [asked[a : a + QUERIES_SCORED] for a in range(0, len(asked), QUERIES_SCORED)]
        found = [Best(_names([key for key, _ in g]), [words for _, words in g], k) for g in groups]
        kind = pa.null()
        for batch in batches:
            kind = batch.schema.field("keys").type.value_type
            for at in range(batch.num_rows):
                shard = batch.slice(at, 1).to_pylist()[0]
                held = np.frombuffer(shard["totals"], np.uint64).astype(float)
                rarity = np.log(1 + (n - held + 0.5) / (held + 0.5))
                stops = np.array(shard["stops"])
                word, count = _unpacked(shard["word"], stops[-1]), _unpacked(shard["count"], stops[-1]).astype(float)
                length = np.repeat(np.array(shard["lengths"], dtype=float), np.diff(stops))
                weight = rarity[word] * count * (K1 + 1) / (count + K1 * (1 - B + B * length / mean))
                index = Shard(_names(shard["keys"]), np.frombuffer(shard["words"], np.uint64), weight, word, stops)
                for best in found:
                    index.search(best)
        for best in found if kind != pa.null() else []:
            query, place = np.nonzero(best.scores)
            columns = [pa.array(best.names[query], kind), pa.array(best.keys[query, place], kind), pa.array(best.scores[query, place])]
            yield pa.RecordBatch.from_arrays(columns, names=["query_id", "doc_id", "score"])

    return run


def _names(keys: list) -> np.ndarray:
    """Keys as an array: whole numbers as such, all others as objects."""
    return np.array(keys, dtype=np.int64 if isinstance(keys[0], int) else object)
