"""Language-model scores from weighted backoff automata of word sequences.

States are contexts: the empty one, words, and pairs of them. An arc reads a word, adds its
log-probability and moves to the longest context that the model knows. A context without an arc
for a word follows its failure arc, which adds the backoff weight and leads to the context without
its first word. The empty context has an arc for every word of the corpus.

Counts cover all training texts, and every word, pair and triple that occurs LEAST times is in the
model, so the model grows with the corpus. It is nowhere held whole: each block of texts asks for
the totals of its own words, then of pairs of known words, then of triples of known pairs, and for
the backoff weights of its contexts. The answers make up the part of the automaton that its texts
can pass through.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaflow.llm import vocabulary
from notaflow.llm.files import Inputs, Output, new_folder, table_keeper
from notaflow.llm.folds import in_fold
from notaflow.llm.words import hashed_words, mix, text_slices

LEAST = 2  # occurrences from which a word, pair or triple is known, whatever the size of the corpus
DISCOUNT = 0.5
END = np.uint64(0x5EED0FE4D)  # the value of the end token
QUESTIONS = 4  # words; pairs; triples and the weights of words; the weights of pairs
BLOCKS_PER_TASK = 32  # at most, about


def _stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word values of all rows, each row followed by an end token, and the rows' bounds."""
    words, bounds = hashed_words(data, offsets)
    rows = len(offsets) - 1
    out = np.full(len(words) + rows, END)
    row = np.repeat(np.arange(rows), np.diff(bounds))
    out[np.arange(len(words)) + row] = words
    return out, bounds + np.arange(rows + 1)


def text_blocks(documents: DataFrame, train: F.Column, folder: str) -> DataFrame:
    """Blocks of texts as words, written to files: where each one lies, and its numbers of tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                stream, bounds = _stream(data, offsets)
                rows = batch.slice(first, len(offsets) - 1)
                words, which = np.unique(stream, return_inverse=True)
                learn = np.repeat(np.asarray(rows.column(2).to_pylist(), dtype=bool), np.diff(bounds))
                held = pa.RecordBatch.from_pydict(
                    {
                        "keys": pa.array([rows.column(0).to_pylist()], pa.list_(rows.schema.field(0).type)),
                        "bounds": [bounds.astype(np.int64).tobytes()],
                        "learn": [np.packbits(learn).tobytes()],
                        "tokens": pa.array([which.astype(np.uint32).tobytes()], pa.large_binary()),
                        "words": pa.array([words.tobytes()], pa.large_binary()),
                    }
                )
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, held.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream_out:
                    stream_out.write_batch(held)
                packed = sink.getvalue()
                out = out or Output(folder, ".blocks")
                block = f"{out.write(packed)} {packed.size} {out.path}"
                yield pa.RecordBatch.from_pydict({"block": [block], "n_tokens": [len(which)], "n_train": [int(learn.sum())]})
        if out:
            out.stream.close()

    return documents.select("doc_id", F.col("text").cast("string"), train).mapInArrow(run, "block string, n_tokens long, n_train long")


class Block:
    """The texts of a block: keys, row bounds, training tokens, and tokens as indexes into words."""

    def __init__(self, files: Inputs, block: str) -> None:
        offset, length, path = block.split(" ", 2)
        held = pa.ipc.open_stream(files.read(path, int(offset), int(length))).read_next_batch()
        self.keys = held["keys"].flatten()
        self.bounds, bits, tokens, self.words = (np.frombuffer(held[c][0].as_buffer(), t) for c, t in (("bounds", np.int64), ("learn", np.uint8), ("tokens", np.uint32), ("words", np.uint64)))
        self.tokens = tokens.astype(np.int64)
        self.learn = np.unpackbits(bits, count=len(tokens)).astype(bool)
        self.start = np.zeros(len(tokens), dtype=bool)
        self.start[self.bounds[:-1]] = True


class Level:
    """The distinct sequences of one length in a block, and which of them ends at each token."""

    def __init__(self, values: np.ndarray, ends: np.ndarray, which: np.ndarray, learn: np.ndarray) -> None:
        self.values, self.ends = values, ends
        self.at = np.full(len(learn), -1)
        self.at[ends] = which
        self.counts = np.bincount(which[learn[ends]], minlength=len(values))
        self.sample = np.zeros(len(values), dtype=np.int64)  # a token at which each one ends
        self.sample[which] = ends

    def answer(self, totals: np.ndarray) -> None:
        """Take the totals over the corpus, with a last bit that is set in one block only."""
        self.totals, self.counted_here = (totals >> np.uint64(1)).astype(np.int64), (totals & np.uint64(1)).astype(np.int64)
        self.known = self.totals >= LEAST

    def longer(self, block: Block) -> Level:
        """Sequences of one more word whose two parts are both known: others cannot occur LEAST times."""
        fit = np.zeros(len(self.at), dtype=bool)
        fit[self.ends] = self.known[self.at[self.ends]]
        ends = np.flatnonzero(fit[1:] & fit[:-1] & ~block.start[1:]) + 1
        values = mix(self.values[self.at[ends - 1]] * np.uint64(0xD6E8FEB86659FD93) + self.values[self.at[ends]])
        return Level(*_distinct(values, ends), block.learn)

    def taken(self, shorter: Level) -> np.ndarray:
        """This block's share of what the known sequences take from each context, in DISCOUNTs.

        An arc takes its count less DISCOUNT. Each block adds the occurrences in its own texts, and
        one block of all subtracts the discount.
        """
        context = shorter.at[self.sample[self.known] - 1]
        share = self.counts[self.known] / DISCOUNT - self.counted_here[self.known]
        return np.bincount(context, share, minlength=len(shorter.values)).astype(np.int64)


def _distinct(values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found, which = np.unique(values, return_inverse=True)
    return found, ends, which


def questions(block: Block, tokens: int, distinct: int) -> Generator[tuple[np.ndarray, np.ndarray], np.ndarray, tuple]:
    """Asks for the totals of values, given with the block's own counts; returns what scores it."""
    one = Level(block.words, np.arange(len(block.tokens)), block.tokens, block.learn)
    one.answer((yield one.values, one.counts))
    two = one.longer(block)
    two.answer((yield two.values, two.counts))
    three = two.longer(block)
    # Contexts are asked for under values of their own beside the triples.
    values = np.concatenate([three.values, mix(one.values[one.known] + np.uint64(1))])
    order = np.argsort(values)
    totals = np.empty(len(values), dtype=np.uint64)
    totals[order] = yield values[order], np.concatenate([three.counts, two.taken(one)[one.known]])[order]
    three.answer(totals[: len(three.values)])
    taken = [totals[len(three.values) :] >> np.uint64(1)]
    taken.append((yield two.values[two.known], three.taken(two)[two.known]) >> np.uint64(1))

    # Known words are numbered from 1, known pairs in the order of their two words.
    number = np.where(one.known, np.cumsum(one.known), 0)
    base = int(one.known.sum()) + 1
    pair = number[block.tokens[two.sample[two.known] - 1]] * base + number[block.tokens[two.sample[two.known]]]
    order = np.argsort(pair)
    place = np.zeros(len(two.values), dtype=np.int64)
    place[np.flatnonzero(two.known)[order]] = np.arange(len(pair))
    last = three.sample[three.known]
    triple = place[two.at[last - 1]] * base + number[block.tokens[last]]
    counts = np.concatenate([one.totals[one.known], two.totals[two.known][order]])
    left = 1 - DISCOUNT * np.concatenate([taken[0], taken[1][order]]) / counts
    automaton = Automaton(one.values[one.known], one.totals[one.known], (pair[order], two.totals[two.known][order]), (triple, three.totals[three.known]), tokens, distinct, left)
    single = np.log10((one.totals + 1) / (tokens + distinct + 1))
    return automaton, number[block.tokens], single[block.tokens], (one.totals > 0)[block.tokens]


def _after(asking: Generator, answered: int, answers: list[dict]) -> tuple:
    """What a block asks, or in the end returns, after so many answers: rows (question, bucket, totals)."""
    out = next(asking)
    try:
        for question in range(answered):
            totals = b"".join(a["totals"] for a in answers if a["question"] == question)
            out = asking.send(np.frombuffer(totals, np.uint64))
    except StopIteration as end:
        return end.value
    return out


class Automaton:
    """States, arcs, failure arcs and weights; state 0 is the empty context."""

    def __init__(self, context_words: np.ndarray, word_counts: np.ndarray, pairs: tuple[np.ndarray, np.ndarray], triples: tuple[np.ndarray, np.ndarray], tokens: int, distinct: int, left: np.ndarray | None = None) -> None:
        """Words count from 1. Pairs are sorted values of first word * base + second word, triples
        of index of the pair * base + third word, where base is the number of words and 1.

        ``left`` is the share that the arcs of each word and pair leave to the shorter context.
        Without it, the given arcs are taken for all there are.
        """
        base = self.base = len(context_words) + 1
        single = np.concatenate([[1.0], (word_counts + 1) / (tokens + distinct + 1)])
        # The context of pair i is state base + i.
        pair, pair_count = pairs
        triple, triple_count = triples
        first, second = pair // base, pair % base
        at, third = triple // base, triple % base
        self.failure = np.concatenate([np.zeros(base, np.int64), second])
        pair_seen = (pair_count - DISCOUNT) / word_counts[first - 1]
        triple_seen = (triple_count - DISCOUNT) / pair_count[at]
        if left is None:
            left = np.ones(len(word_counts) + len(pair))
            np.subtract.at(left, first - 1, pair_seen)
            np.subtract.at(left, base - 1 + at, triple_seen)
        left = np.concatenate([[1.0], left])
        pair_probability = pair_seen + left[first] * single[second]
        shorter = np.searchsorted(pair, second[at] * base + third)
        triple_probability = triple_seen + left[base + at] * pair_probability[shorter]
        keys = np.concatenate([pair, (base + at) * base + third])
        order = np.argsort(keys)
        self.arcs = keys[order]
        self.weight = np.log10(np.concatenate([pair_probability, triple_probability]))[order]
        self.target = np.concatenate([base + np.arange(len(pair)), base + shorter])[order].astype(np.int64)
        self.backoff = np.log10(np.maximum(left, 1e-12))

    def find(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which states other than the empty one have an arc for the word, and its index."""
        if not len(self.arcs):
            return np.zeros(len(state), dtype=bool), np.zeros(len(state), dtype=np.int64)
        key = state * self.base + word
        arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
        return (self.arcs[arc] == key) & (state > 0) & (word > 0), arc

    def score(self, ids: np.ndarray, single: np.ndarray, row_start: np.ndarray) -> np.ndarray:
        """Log-probability of each token.

        Contexts hold two words at most, so the state behind a token follows from it and the one
        before, and all tokens are read at once.
        """
        before = np.where(row_start, 0, np.roll(ids, 1))
        hit, arc = self.find(before, ids)
        behind = ids.copy()
        behind[hit] = self.target[arc[hit]]
        state = np.where(row_start, 0, np.roll(behind, 1))
        out = np.zeros(len(ids))
        todo = np.arange(len(ids))
        while len(todo):
            hit, arc = self.find(state[todo], ids[todo])
            out[todo[hit]] += self.weight[arc[hit]]
            todo = todo[~hit]
            empty = state[todo] == 0
            out[todo[empty]] += single[todo[empty]]
            todo = todo[~empty]
            out[todo] += self.backoff[state[todo]]
            state[todo] = self.failure[state[todo]]
        return out


def language_model_scores(documents: DataFrame, folds: int = 7, fold: int = 2) -> DataFrame:
    """Log10-probability of every whole text under the automaton and under single words.

    The model learns from the texts outside the held-out fold. A null or empty text is one end
    token. Repeated rows and keys each give a row; other columns are ignored. Without training
    texts all words are unknown.
    """
    spark = documents.sparkSession
    folder = new_folder(spark, "language_model")
    kept = table_keeper(spark, folder)

    blocks = kept(text_blocks(documents, ~in_fold("doc_id", folds, fold), f"{folder}/texts"), "blocks")
    n_blocks, size, n = blocks.agg(F.count("*"), F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_train"), F.lit(0))).first()
    tasks = max(1, min(n_blocks, 4 * spark.sparkContext.defaultParallelism), n_blocks // BLOCKS_PER_TASK)
    # Each block has a row of its own besides the answers, so that none is lost for want of them.
    answers = blocks.select("block", F.lit(-1).alias("question"), F.lit(0).cast("long").alias("bucket"), F.lit(b"").alias("totals"))
    distinct = 0

    def answered() -> DataFrame:
        rows = F.array_sort(F.collect_list(F.struct("question", "bucket", "totals")))
        return answers.repartition(tasks, "block").groupBy("block").agg(rows.alias("answers"))

    def ask(question: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            files = Inputs()
            for batch in batches:
                for block, known in zip(batch.column(0).to_pylist(), batch.column(1)):
                    values, counts = _after(questions(Block(files, block), n, 0), question, known.as_py())
                    yield pa.RecordBatch.from_pydict({"block": [block], "words": [values.tobytes()], "counts": [counts.astype(np.uint32).tobytes()]})

        return run

    for question in range(QUESTIONS):
        asked = answered().mapInArrow(ask(question), "block string, words binary, counts binary")
        summed = vocabulary.totals(asked, "words", "counts", size, mark_one=True)
        if question:
            summed = summed.where("block is not null")
        summed = kept(summed, f"answers{question}")
        if not question:
            distinct = summed.where("block is null").agg(F.coalesce(F.sum(F.octet_length("values")), F.lit(0))).first()[0] // 8
        answers = answers.unionByName(summed.where("block is not null").select("block", F.lit(question).alias("question"), "bucket", "totals"))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = Inputs()
        for batch in batches:
            for name, known in zip(batch.column(0).to_pylist(), batch.column(1)):
                block = Block(files, name)
                automaton, ids, single, seen = _after(questions(block, n, distinct), QUESTIONS, known.as_py())
                first = block.bounds[:-1]
                sums = (np.add.reduceat(x, first) for x in (seen.astype(np.int64), single, automaton.score(ids, single, block.start)))
                yield pa.RecordBatch.from_arrays([block.keys, pa.array(np.diff(block.bounds)), *map(pa.array, sums)], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    scored = answered().mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", in_fold("doc_id", folds, fold).alias("held_out"), "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")
