"""Spelling variant grouping: rare words one edit away from a far more frequent one.

Two words one edit apart (a code point inserted, deleted or replaced) share everything before the
edit and everything after it. So words are dealt into groups that share their first or their last
half. Groups of more than ``LARGEST`` words are dealt again by half of what is left, until they are
small; no pair is lost, and each is found in exactly one group.

Within a group the vocabulary is sorted and compared by dynamic programming. Rows of the edit
matrix, three cells wide, belong to a shared prefix: neighbours in the sorted list reuse them as far
as their longest common prefix reaches, and a range whose prefix is already more than one edit away
is skipped whole. All words of many groups advance through the list together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaflow.llm.files import new_folder
from notaflow.llm.line_runs import lower_ascii

LETTERS = "A-Za-zÀ-ÿ"
LARGEST = 20_000  # words compared with each other in one group
CELLS = 1 << 20  # code points of the words that are scanned at once, about


def letter_runs(documents: DataFrame, shortest: int = 7) -> DataFrame:
    """doc_id and word: each unbroken run of at least ``shortest`` Latin letters, A-Z lower-cased.

    Null and empty texts have none; repeated rows give theirs again; other columns are ignored.
    """
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"[{LETTERS}]{{{shortest},}}+"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def near_pairs(group: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs (i, j) of one group whose texts are exactly one edit apart.

    ``texts`` are distinct within a group and sorted by group, then code points.
    """
    size, width = len(texts), texts.dtype.itemsize // 4
    chars = np.zeros((size, width + 2), dtype=np.uint32)
    chars[:, :width] = texts.view(np.uint32).reshape(size, width)
    length = np.char.str_len(texts)
    shared = np.full(size, -1)
    same = group[1:] == group[:-1]
    shared[1:][same] = np.argmin(chars[1:] == chars[:-1], axis=1)[same]
    first = np.flatnonzero(shared < 0)
    which = np.cumsum(shared < 0) - 1
    word = np.arange(size)
    # One entry per word and range of the list: the cells for one code point less, as many, one more.
    low, high = first[which], np.append(first, size)[which + 1]
    cells = np.tile(np.array([9, 0, 1], dtype=np.int8), (size, 1))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for depth in range(width + 1):
        ends = np.flatnonzero(length[low] == depth)
        beyond = length[word[ends]] - depth
        near = ends[np.abs(beyond) <= 1]
        near = near[cells[near, (length[word[near]] - depth) + 1] == 1]
        found.append((word[near], low[near]))
        low = low.copy()
        low[ends] += 1
        open_ = np.flatnonzero(low < high)
        if not len(open_):
            break
        word, low, high, cells = word[open_], low[open_], high[open_], cells[open_]
        starts = np.flatnonzero(shared < depth + 1)
        before = np.concatenate([[0], np.cumsum(shared < depth + 1)])
        parts = before[high] - before[low]
        entry = np.repeat(np.arange(len(word)), parts)
        child = np.repeat(before[low] - np.cumsum(parts) + parts, parts) + np.arange(parts.sum())
        word, old = word[entry], cells[entry]
        low, high = starts[child], np.append(starts, size)[child + 1]
        char = chars[low, depth]
        less = np.minimum(old[:, 0] + (chars[word, max(depth - 1, 0)] != char), old[:, 1] + 1)
        even = np.minimum(np.minimum(old[:, 1] + (chars[word, depth] != char), old[:, 2] + 1), less + 1)
        more = np.minimum(old[:, 2] + (chars[word, depth + 1] != char), even + 1)
        cells = np.stack([less, even, more], axis=1).astype(np.int8)
        alive = np.flatnonzero(cells.min(axis=1) <= 1)
        word, low, high, cells = word[alive], low[alive], high[alive], cells[alive]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _scan(rows: pa.Table, times: int) -> pa.RecordBatch:
    """Per word of whole groups: near words found there, and the most frequent of those that are
    ``times`` as frequent as the word."""
    key = rows["key"].combine_chunks().dictionary_encode()
    group = np.asarray(key.indices)
    middle = np.array(rows["middle"].to_pylist(), dtype=np.str_)
    longer, room, n = (np.asarray(rows[c].combine_chunks()) for c in ("longer", "room", "n"))
    a, b = near_pairs(group, middle)
    keep = (longer[a] + longer[b]) < 2  # two longer words meet in groups of their own length
    a, b = a[keep], b[keep]
    # If the shorter one is the start of the longer one, they also differ further right: found there.
    odd = np.flatnonzero((longer[a] != longer[b]) & (room[a] > 0))
    short, long = np.where(longer[a[odd]] == 1, b[odd], a[odd]), np.where(longer[a[odd]] == 1, a[odd], b[odd])
    keep = np.ones(len(a), dtype=bool)
    keep[odd] = ~np.char.startswith(middle[long], middle[short])
    a, b = a[keep], b[keep]
    near = np.bincount(a, minlength=len(n))
    some = np.flatnonzero(near)
    word = rows["word"].combine_chunks()
    best: dict[int, tuple[int, str]] = {}
    far = np.flatnonzero(n[b] >= times * n[a])
    for i, more, name in zip(a[far].tolist(), (-n[b[far]]).tolist(), word.take(pa.array(b[far])).to_pylist()):
        best[i] = min(best.get(i, (0, "")), (more, name))
    forms = [best.get(i, (None, None)) for i in some.tolist()]
    columns = [word.take(pa.array(some)), pa.array(near[some]), pa.array([f[0] for f in forms], pa.int64()), pa.array([f[1] for f in forms], pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "less", "form"])


def near_words(words: DataFrame, shortest: int, times: int, largest: int = LARGEST) -> DataFrame:
    """(word, n_near, form) for words (word, n) that have near words; see ``spelling_variants``."""
    spark = words.sparkSession
    folder = new_folder(spark, "spelling")
    # The edit is at place low to high - 1 of the shorter word, which has ``short`` code points.
    short = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("short")
    open_ = words.select("word", "n", short).where(F.col("short") >= shortest).withColumns({"low": F.lit(0), "high": F.col("short") + 1})
    dealt, turn = [], 0
    while True:
        half = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        sides = F.explode(F.array(F.struct("low", half.alias("high")), F.struct(half.alias("low"), "high"))).alias("side")
        tail = F.greatest(F.col("short") - F.col("high"), F.lit(0))
        keyed = open_.select("word", "n", "short", sides).select("word", "n", "short", "side.*").select(
            "*", F.concat_ws(":", "short", "low", "high", F.expr("left(word, low)"), F.right("word", tail)).alias("key"), F.expr("substr(word, low + 1, length(word) - low - greatest(short - high, 0))").alias("middle")
        )
        large = keyed.where("high - low > 1").groupBy("key").agg(F.count("*").alias("words")).where(F.col("words") > largest).select("key")
        large.write.parquet(f"{folder}/large{turn}")
        large = spark.read.parquet(f"{folder}/large{turn}")
        if large.isEmpty():
            dealt.append(keyed)
            break
        dealt.append(keyed.join(large, "key", "left_anti"))
        open_, turn = keyed.join(large, "key", "left_semi").select("word", "n", "short", "low", "high"), turn + 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        cells = 0
        for batch in batches:
            waiting.append(batch)
            cells += batch.num_rows * (2 + max(map(len, batch["middle"].to_pylist()), default=0))
            if cells < CELLS:
                continue
            rows = pa.Table.from_batches(waiting)
            keys = rows["key"].combine_chunks()
            start = keys.index(keys[-1]).as_py()  # the last group may go on in the next batch
            if start:
                yield _scan(rows.slice(0, start), times)
            waiting = rows.slice(start).to_batches()
            cells = 0
        if waiting:
            yield _scan(pa.Table.from_batches(waiting), times)

    rows = None
    for part in dealt:
        part = part.select("key", "middle", "word", "n", (F.length("word") > F.col("short")).cast("int").alias("longer"), F.when(F.col("high") <= F.col("short"), 1).otherwise(0).alias("room"))
        rows = part if rows is None else rows.unionByName(part)
    scanned = rows.repartition("key").sortWithinPartitions("key", "middle").mapInArrow(scan, "word string, n_near long, less long, form string")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct("less", "form")))
    return scanned.groupBy("word").agg(F.sum("n_near").alias("n_near"), best["form"].alias("form"), (-best["less"]).alias("form_n"))


def spelling_variants(words: DataFrame, shortest: int = 7, fewest: int = 2, times: int = 10) -> DataFrame:
    """Distinct words with the form that each is most likely a variant of.

    ``words`` has a row with ``word`` for each occurrence, as ``letter_runs`` gives them. Returns
    ``word, form, root, n, n_near, form_n`` for those with at least ``shortest`` code points and
    ``fewest`` occurrences (n). ``n_near`` counts the words one edit away. The most frequent of them
    (of equals the first in code point order) is the form if it occurs at least ``times`` as often
    as the word; otherwise form and form_n are null. The root is where forms lead to in the end, or
    the word itself. Null words and other columns are ignored.
    """
    spark = words.sparkSession
    folder = new_folder(spark, "spelling")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    words = kept(counted.where(F.col("n") >= fewest), "words")
    near = kept(near_words(words, shortest, times), "near")
    # A form is ``times`` as frequent as its word, so chains are short; each turn doubles the step.
    roots, turn = near.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = kept(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots{turn}")
        roots, turn = joined.select("word", "root"), turn + 1
        if joined.where("moved").isEmpty():
            break
    out = words.join(near, "word", "left").join(roots, "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
