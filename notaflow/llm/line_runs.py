"""Line dedup: drop the lines that many documents share, found through levelled sorted runs.

A line's key is the line without white space at its ends, with A-Z in lower case. ``LineRuns``
keeps how many documents hold each key in runs sorted by the key's hash. A new batch leaves out
keys that a run already shows to be common, by a merge anti-join, and adds what remains as a run of
its own. As soon as a level has ``fanout`` runs they are merged into one run of the next level, so
there are few runs however many batches come. Runs are bucketed by the hash: only the batch moves.

Everything is column expressions, joins and aggregations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.llm.files import new_folder

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ("line", "line2")  # two hashes of a line's key, 96 bits together
TEXT = ("text_hash", "text_hash2")
BATCHES = 8


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, other letters as they are; texts of ASCII alone take the quick way."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


class LineRuns:
    """How many documents hold each line, in sorted runs; exact for lines in fewer than ``enough``.

    Batches have the columns of KEY and ``n``, each key once. A key that ``enough`` documents hold
    is common; later batches no longer count it.
    """

    def __init__(self, spark: SparkSession, enough: int, fanout: int = 4) -> None:
        self.spark, self.enough, self.fanout = spark, enough, fanout
        self.folder = new_folder(spark, "line_runs")
        self.levels: list[list[str]] = []

    def _sums(self, names: list[str]) -> DataFrame:
        """Several runs merged. Their files are read without buckets: a union of bucketed tables
        that are read in columns loses rows of a group in Spark 4.1."""
        files = self.spark.read.schema("line long, line2 int, n long").parquet(*(f"{self.folder}/{name}" for name in names))
        return files.groupBy(*KEY).agg(F.sum("n").alias("n"))

    def _write(self, counts: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        # As many buckets as a shuffle has partitions: each task then holds whole buckets.
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        counts.write.bucketBy(buckets, *KEY).sortBy(*KEY).option("path", f"{self.folder}/{name}").saveAsTable(name)
        return name

    def runs(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def add(self, batch: DataFrame) -> None:
        """Add a batch as a run without the lines known to be common; merge levels that are full."""
        for run in self.runs():
            batch = batch.join(self.spark.table(run).where(F.col("n") >= self.enough), list(KEY), "left_anti")
        run, level = self._write(batch), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fanout:
                return
            full, self.levels[level] = self.levels[level], []
            run, level = self._write(self._sums(full)), level + 1
            self._forget(full)

    def common(self) -> DataFrame:
        """Keys of all lines that at least ``enough`` documents hold."""
        return self._sums(self.runs()).where(F.col("n") >= self.enough).select(*KEY)

    def _forget(self, names: list[str]) -> None:
        """Take tables of this object out of the catalog; their files stay in the shared folder."""
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def close(self) -> None:
        self._forget(self.runs())
        self.levels = []


def _hashed_texts(documents: DataFrame, shortest: int) -> DataFrame:
    """Each distinct text: its hashes, the hashes of its lines in order, and its number of copies.

    Lines with a key of fewer than ``shortest`` code points have null in place of hashes.
    """
    lines = F.transform(F.split(lower_ascii(_text()), "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))
    hashes = F.transform(lines, lambda key: F.when(F.length(key) >= shortest, F.struct(F.xxhash64(key).alias(KEY[0]), F.hash(key).alias(KEY[1]))))
    rows = documents.select(F.xxhash64(_text()).alias(TEXT[0]), F.hash(_text()).alias(TEXT[1]), hashes.alias("lines"))
    return rows.groupBy(*TEXT, "lines").agg(F.count("*").alias("copies"))


def drop_common_lines(documents: DataFrame, enough: int = 10, shortest: int = 1, batches: int = BATCHES) -> DataFrame:
    """``documents`` with ``kept`` (the text without common lines), ``n_lines`` and ``n_dropped``.

    A line is common if at least ``enough`` documents hold its key and the key has at least
    ``shortest`` code points; all its occurrences go. Null and empty texts have one empty line.
    Every row counts as a document, also if it repeats another. Columns of documents stay, unless
    they have the name of a new one.
    """
    spark = documents.sparkSession
    path = new_folder(spark, "line_texts")
    batch = F.pmod(F.col(TEXT[0]), F.lit(batches)).alias("batch")
    _hashed_texts(documents, shortest).select("*", batch).write.partitionBy("batch").parquet(path)
    texts = spark.read.schema("text_hash long, text_hash2 int, lines array<struct<line:long,line2:int>>, copies long, batch int").parquet(path)

    runs = LineRuns(spark, enough)
    for number in range(batches):
        held = texts.where(F.col("batch") == number).select(F.explode(F.array_distinct("lines")).alias("key"), "copies").where("key is not null")
        runs.add(held.groupBy(F.col("key.line").alias(KEY[0]), F.col("key.line2").alias(KEY[1])).agg(F.sum("copies").alias("n")))
    runs.common().write.parquet(f"{path}-common")
    runs.close()

    places = texts.select(*TEXT, F.posexplode("lines").alias("at", "key")).where("key is not null").select(*TEXT, "at", "key.*")
    dropped = places.join(spark.read.parquet(f"{path}-common"), list(KEY), "left_semi").groupBy(*TEXT).agg(F.array_sort(F.collect_list("at")).alias("dropped"))
    # Whole rows travel as one column, so no name of theirs can clash.
    rows = documents.select(F.struct("*").alias("row"), _text().alias("whole"), F.xxhash64(_text()).alias(TEXT[0]), F.hash(_text()).alias(TEXT[1]))
    lines, gone = F.split("whole", "\n"), F.coalesce("dropped", F.array().cast("array<int>"))
    joined = rows.join(dropped, list(TEXT), "left").select("row", lines.alias("all_lines"), gone.alias("dropped"))
    # What stays are the stretches between dropped lines.
    before, after = F.concat(F.array(F.lit(-1)), "dropped"), F.concat("dropped", F.array(F.size("all_lines")))
    stretches = F.zip_with(before, after, lambda a, b: F.slice("all_lines", a + 2, b - a - 1))
    new = {"kept": F.array_join(F.flatten(stretches), "\n"), "n_lines": F.size("all_lines").cast("long"), "n_dropped": F.size("dropped").cast("long")}
    stay = [F.col("row")[c].alias(c) for c in documents.columns if c.lower() not in new]
    return joined.select(*stay, *(column.alias(name) for name, column in new.items()))


def line_report(documents: DataFrame) -> DataFrame:
    """Per document: its lines, how many were dropped as common, and a digest of the rest."""
    return drop_common_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
