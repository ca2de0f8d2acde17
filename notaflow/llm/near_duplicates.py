"""N-gram Jaccard join: documents whose sets of word shingles overlap by 80 % or more.

Equal sets are one node. Signatures (see ``part_enum``) tell which sets may be similar, and the
shingles of both texts decide. Comparisons go in turns. In each, a component is compared only with
the leader of the signature group that it shares most with, and signatures whose sets have all come
into one component are dropped. So a large group of near copies costs about one comparison for each
copy. Once a turn finds nothing, the sets that still share signatures across components are all
compared, so no link between components is missed. Signatures that more than COMMON sets share are
used only for sets that have too few others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notaflow.llm.components import connected_components
from notaflow.llm.files import new_folder, table_keeper
from notaflow.llm.part_enum import signatures
from notaflow.llm.words import hashed_words, mix, shingle_sets, text_slices

PERCENT = 80
COMMON = 16
BITS = [f"bits{i}" for i in range(4)]
FILTER_BITS = 1 << 23  # size of the bitmap that finds the texts to compare: 1 MB


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def _sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, shingles, bounds and set names of each slice of texts; an empty set is named 0."""
    for first, data, offsets in text_slices(texts):
        values, bounds = shingle_sets(*hashed_words(data, offsets))
        run = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(99)), dtype=np.uint64)])
        size = np.diff(bounds).astype(np.uint64)
        name = mix(run[bounds[1:]] - run[bounds[:-1]] + size)
        yield first, values, bounds, np.where(size > 0, name, np.uint64(0)).view(np.int64)


def shingle_names(documents: DataFrame) -> DataFrame:
    """doc_id, text_hash, set (its name), n_shingles, its signatures' margins and its parity bits, per row.

    Bit i tells whether an odd number of shingles fall on i: two sets differ in at least as many
    shingles as their bits do.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds, name in _sets(batch.column(1)):
                spare = signatures(values, bounds, PERCENT)[2]
                ids = batch.column(0).slice(first, len(name))
                cell = np.repeat(np.arange(len(name)), np.diff(bounds)) * 256 + (values & np.uint64(255)).astype(np.int64)
                odd = (np.bincount(cell, minlength=256 * len(name)) & 1).astype(np.uint8)
                bits = np.packbits(odd).view(np.int64).reshape(-1, 4)
                columns = [name, np.diff(bounds), spare[:, 0], spare[:, 1], *bits.T.copy()]
                hashes = batch.column(2).slice(first, len(name))
                yield pa.RecordBatch.from_arrays([ids, hashes, *map(pa.array, columns)], names=["doc_id", "text_hash", "set", "n_shingles", "spare0", "spare1", *BITS])

    schema = f"doc_id {kind}, text_hash long, set long, n_shingles long, spare0 long, spare1 long, " + ", ".join(f"{b} long" for b in BITS)
    return documents.select("doc_id", F.col("text").cast("string"), _text_hash()).mapInArrow(run, schema)


def shared_signatures(documents: DataFrame) -> DataFrame:
    """Signatures that several sets share: (signature, sets), with one row per set beyond COMMON."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, values, bounds, name in _sets(batch.column(0)):
                found, at, _ = signatures(values, bounds, PERCENT)
                for a in range(0, len(found), 100_000):
                    yield pa.RecordBatch.from_arrays([pa.array(found[a : a + 100_000].view(np.int64)), pa.array(name[at[a : a + 100_000]])], names=["signature", "set"])

    all_rows = documents.select(F.col("text").cast("string")).mapInArrow(run, "signature long, set long")
    one = Window.partitionBy("signature")
    ordered = one.orderBy("set")
    beside = all_rows.withColumns({"before": F.lag("set").over(ordered), "after": F.lead("set").over(ordered)})
    # Most signatures occur once: they go before anything is counted, as do repeats of equal sets.
    distinct = beside.where("coalesce(before, after) is not null and (before is null or before <> set)")
    sized = distinct.select("signature", "set", F.count("*").over(one).alias("n")).where("n > 1")
    # Common signatures keep a row per set: they are never gathered.
    part = F.when(F.col("n") > COMMON, F.col("set")).otherwise(0)
    return sized.groupBy("signature", part.alias("part")).agg(F.first("n").alias("n"), F.collect_list("set").alias("sets"))


def _pairs(sets: Column) -> Column:
    """All pairs of a short list that are in different components, smaller name first."""
    apart = lambda a: F.filter(sets, lambda b: (b["set"] > a["set"]) & (b["component"] != a["component"]))
    return F.flatten(F.transform(sets, lambda a: F.transform(apart(a), lambda b: F.struct(a["set"].alias("a"), b["set"].alias("b")))))


def _close(a: str, b: str) -> Column:
    """Whether the parity bits leave it open that two sets are similar; a and b stand before the columns."""
    apart = sum((F.bit_count(F.col(a + bits).bitwiseXOR(F.col(b + bits))) for bits in BITS), F.lit(0))
    return apart * PERCENT <= (100 - PERCENT) * F.least(a + "n_shingles", b + "n_shingles")


def similar(pairs: DataFrame, documents: DataFrame, names: DataFrame) -> DataFrame:
    """The pairs (a, b) of set names whose shingles overlap by PERCENT or more."""
    known = names.where("n_shingles > 0").select("set", "n_shingles", *BITS).dropDuplicates(["set"])
    for c in "ab":
        pairs = pairs.join(known.select(F.col("set").alias(c), *(F.col(k).alias(f"{c}_{k}") for k in ("n_shingles", *BITS))), c)
    pairs = pairs.where(_close("a_", "b_")).select("a", "b").checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    # A text is told by its hash, and of equal texts only that of the smallest doc_id is fetched.
    texts = names.where("n_shingles > 0").groupBy("set").agg(F.min(F.struct("doc_id", "text_hash")).alias("id")).join(wanted, "set").select("set", F.xxhash64("id.doc_id", "id.text_hash").alias("id"))
    # A bitmap of fixed size leaves most other texts out; what passes by chance is dropped by the join.
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    words = texts.select(F.floor(slot / 32).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(32)).cast("int")).alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 32, dtype=np.int64)
    bits[np.asarray(words["word"].combine_chunks(), dtype=np.int64)] = np.asarray(words["bits"].combine_chunks(), dtype=np.int64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.asarray(batch.column(2))
            some = batch.filter(pa.array(bits[at // 32] >> (at % 32) & 1 == 1))
            packed = [zlib.compress(t.encode(), 1) for t in some.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([some.column(0), pa.array(packed, pa.binary())], names=["id", "packed"])

    rows = documents.where("text is not null").select(F.xxhash64("doc_id", _text_hash()).alias("id"), F.col("text").cast("string"))
    packed = rows.select("id", "text", F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))).mapInArrow(pack, "id long, packed binary").join(texts, "id").select("set", "packed").dropDuplicates(["set"])
    left, right = (packed.select(F.col("set").alias(c), F.col("packed").alias(f"text_{c}")) for c in "ab")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                sets = [[], []]
                for side in (0, 1):
                    texts = pa.array([zlib.decompress(t).decode() for t in batch.column(2 + side).to_pylist()], pa.large_string())
                    for _, values, bounds, _ in _sets(texts):
                        sets[side] += np.split(values, bounds[1:-1])
                both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)])
                total = np.array([len(x) + len(y) for x, y in zip(*sets)]) - both
                yield batch.select([0, 1]).filter(pa.array(100 * both >= PERCENT * total))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _components(documents: DataFrame) -> DataFrame:
    """doc_id, text_hash, n_shingles and component of every row; rows without shingles have none."""
    spark = documents.sparkSession
    kept = table_keeper(spark, new_folder(spark, "near_duplicates"))

    names = kept(shingle_names(documents), "names")
    shared = kept(shared_signatures(documents), "signatures")
    band = F.pmod("signature", F.lit(2)).alias("band")
    common = shared.where(F.col("n") > COMMON).select("signature", F.element_at("sets", 1).alias("set"), band, "n")
    spare = names.where("n_shingles > 0").groupBy("set").agg(F.first("spare0").alias("spare0"), F.first("spare1").alias("spare1"))
    lost = common.groupBy("set").pivot("band", [0, 1]).count().na.fill(0)
    left = kept(
        spare.join(lost, "set", "left").select("set", *((F.col(f"spare{i}") - F.coalesce(F.col(str(i)), F.lit(0))).alias(f"left{i}") for i in (0, 1))), "left"
    )

    # Sets that lose too many signatures: similar ones share at least "spare" of them, so each can
    # still do without its spare - 1 most common ones.
    few = left.where("left0 <= 0 or left1 <= 0").select("set", "left0", "left1").join(spare, "set")
    own = F.when(F.col("band") == 0, F.struct(F.col("left0").alias("left"), F.col("spare0").alias("spare"))).otherwise(F.struct(F.col("left1").alias("left"), F.col("spare1").alias("spare")))
    ranked = common.join(few, "set").withColumn("own", own).where("own.left <= 0")
    rarest = F.row_number().over(Window.partitionBy("set", "band").orderBy(F.desc("n"), "signature"))
    hot = ranked.withColumn("place", rarest).where("place >= own.spare").select("signature", "set", F.lit(True).alias("common"))
    members = shared.where(F.col("n") <= COMMON).select("signature", F.explode("sets").alias("set"), F.lit(False).alias("common")).unionByName(hot)
    members = kept(members.withColumn("component", F.col("set")), "members")

    links = spark.createDataFrame([], "a long, b long")
    compared, groups, turn = links, None, 0
    while True:
        leader = F.min(F.struct("component", "set")).alias("leader")
        leaders = members.groupBy("signature").agg(leader, F.max("component").alias("last")).where("leader.component <> last").select("signature", "leader")
        # Signatures within one component have nothing more to tell.
        mixed = kept(members.join(leaders, "signature"), f"mixed{turn}")
        members = mixed.drop("leader")
        pairs = mixed.where("component <> leader.component").groupBy("component", F.col("leader.set").alias("x"), F.col("set").alias("y")).agg(F.count("*").alias("n"))
        best = pairs.groupBy("component").agg(F.max_by(F.struct("x", "y"), F.struct("n", "x", "y")).alias("p"))
        best = best.select(F.least("p.x", "p.y").alias("a"), F.greatest("p.x", "p.y").alias("b")).distinct().join(compared, ["a", "b"], "left_anti")
        best = kept(best, f"best{turn}")
        found = kept(similar(best, documents, names), f"links{turn}")
        if found.isEmpty():
            break
        links, compared, turn = links.unionByName(found), compared.unionByName(best), turn + 1
        groups = kept(connected_components(links), f"groups{turn}")
        members = mixed.select("signature", "set", "common").join(groups, F.col("set") == F.col("node"), "left").select("signature", "set", "common", F.coalesce("component", "set").alias("component"))

    # What is left shares signatures across components. Pairs need as many as the margins promise.
    members = members.withColumn("band", band)
    here = members.where("not common").groupBy("signature", "band").agg(F.collect_list(F.struct("set", "component")).alias("sets"))
    one_of = here.select("band", F.explode(_pairs(F.col("sets"))).alias("p")).groupBy("p.a", "p.b", "band").agg(F.count("*").alias("n"))
    for c in "ab":
        own = left.select(F.col("set").alias(c), F.col("left0").alias(f"{c}0"), F.col("left1").alias(f"{c}1"))
        one_of = one_of.join(own, c)
    needed = F.when(F.col("band") == 0, F.greatest("a0", "b0")).otherwise(F.greatest("a1", "b1"))
    # Bits are compared within the join, so that it gives only pairs that may be similar.
    known = names.where("n_shingles > 0").select("set", "n_shingles", *BITS).dropDuplicates(["set"])
    hot = members.where("common").join(known, "set")
    across = hot.alias("l").join(hot.alias("r"), "signature").where(F.expr("l.component <> r.component and l.set < r.set") & _close("l.", "r.")).select(F.col("l.set").alias("a"), F.col("r.set").alias("b"))
    rest = one_of.where(F.col("n") >= needed).select("a", "b").unionByName(across).distinct().join(compared.unionByName(best), ["a", "b"], "left_anti")
    groups = connected_components(links.unionByName(kept(similar(rest, documents, names), "links")))
    placed = names.join(groups, F.col("set") == F.col("node"), "left")
    return kept(placed.select("doc_id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set")).alias("component")), "placed")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id that links lead to.

    Every row gives one row. A text without words has no shingles and links to nothing; one with
    fewer than five words is one shingle. Rows that repeat a doc_id, or have none, are documents of
    their own. Other columns are ignored.
    """
    placed = _components(documents)
    first = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
    joined = placed.join(first, "component", "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without those that links lead from to a smaller doc_id; all columns stay.

    Of rows that are equal in doc_id and text one stays; rows that only share a doc_id are told
    apart by their text. Rows without doc_id all stay.
    """
    placed = _components(documents).where("doc_id is not null")
    first = placed.where("component is not null").groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("k")).select("k.*")
    alone = placed.where("component is null").select("doc_id", "text_hash")
    stay = first.unionByName(alone).distinct().select(F.col("doc_id").alias("k1"), F.col("text_hash").alias("k2"))
    # Whole rows travel as one column, so no name of theirs can clash.
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("k1"), _text_hash().alias("k2"))
    known = rows.join(stay, ["k1", "k2"], "left_semi").dropDuplicates(["k1", "k2"])
    return known.unionByName(rows.where("k1 is null").select("k1", "k2", "row")).select("row.*")
