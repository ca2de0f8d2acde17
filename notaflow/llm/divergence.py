"""Source divergence audit: which sources of a language use other words than the rest.

Identical texts of a language are collapsed first, with the number of copies in each source. Each
distinct text is cut into terms once, and its counts are weighted by those copies. A group is one
source of one language; its share of a term is p = 1 + floor(SCALE * (count + 1) / (N + V)) over
the V terms kept for the language, and two shares are compared by floor((p - q)^2 / q). Everything
is exact integer arithmetic.

Most sources lack most terms. Pairs of sources are therefore summed from what they do hold: the
terms that neither has add up to one product, those that one has are grouped by count, and only
terms that both have are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notaflow.llm.files import new_folder
from notaflow.llm.words import hash_spans, span_texts, text_slices, word_spans

SCALE = 1_000_000_000
MEETINGS = ["term", "group", "n", "of_all", "other", "m", "times"]
ROWS = 200_000  # counts that are compared at once, about
PAIRS = 2_000_000  # meetings of two groups that are counted at once, about
NO_TERM = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])  # bytes between terms


def collapsed(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang_no, text, owners): each distinct text of a language with its copies per group.

    Copies are counted by the hash of their text, so each text is shuffled once.
    """
    key = ["lang", "text_hash", "text_hash2"]
    hashed = rows.select("lang", "source", F.xxhash64("text").alias("text_hash"), F.hash("text").alias("text_hash2"), "text")
    copies = hashed.groupBy(*key, "source").agg(F.count("*").alias("copies")).join(groups, ["lang", "source"])
    owners = copies.groupBy(*key).agg(F.first("lang_no").alias("lang_no"), F.collect_list(F.struct("group", "copies")).alias("owners"))
    return hashed.groupBy(*key).agg(F.first("text").alias("text")).join(owners, key).select("lang_no", "text", "owners")


def _summed(keys: np.ndarray, *weights: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct keys and the sums of their weights; there is at least one key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], [np.add.reduceat(w[order], first) for w in weights]


def weighted_terms(texts: DataFrame) -> DataFrame:
    """(lang_no, term, group, n, docs): occurrences and documents, summed within slices of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, lists = np.asarray(batch.column(0)), batch.column(2)
            bounds = np.asarray(lists.offsets, dtype=np.int64)
            groups, group = np.unique(np.asarray(lists.values.field("group")), return_inverse=True)
            copies = np.asarray(lists.values.field("copies"))
            lang = np.zeros(len(groups), dtype=np.int32)  # a group has one language
            lang[group] = np.repeat(langs, np.diff(bounds))
            for first, data, offsets in text_slices(batch.column(1)):
                starts, ends, rows = word_spans(data, offsets, NO_TERM)
                if not len(starts):
                    continue
                _, example, term = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
                terms = span_texts(data, starts[example], ends[example])
                # Each distinct term of each text, with its occurrences there.
                held, (times,) = _summed(np.repeat(np.arange(len(rows) - 1), np.diff(rows)) * len(terms) + term, np.ones(len(term), np.int64))
                text, term = held // len(terms) + first, held % len(terms)
                owners = np.diff(bounds)[text]
                at = np.repeat(bounds[text] - np.cumsum(owners) + owners, owners) + np.arange(owners.sum())
                found, (n, docs) = _summed(group[at] * len(terms) + np.repeat(term, owners), np.repeat(times, owners) * copies[at], copies[at])
                owner, term = found // len(terms), pa.array(found % len(terms))
                columns = [pa.array(lang[owner]), terms.take(term), pa.array(groups[owner]), pa.array(n), pa.array(docs)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang_no", "term", "group", "n", "docs"])

    # Texts of one group side by side share more terms in a slice.
    near = texts.select("lang_no", "text", "owners").sortWithinPartitions(F.col("owners")[0]["group"])
    return near.mapInArrow(run, "lang_no int, term string, group int, n long, docs long")


def _meetings(rows: pa.Table, fewest: int) -> Iterator[pa.RecordBatch]:
    """From all counts of some terms: those of terms in ``fewest`` documents, with the term's total,
    and how often two groups meet in a term with counts n and m."""
    term, lang = rows["term"].combine_chunks().dictionary_encode(), np.asarray(rows["lang_no"].combine_chunks())
    key = np.asarray(term.indices).astype(np.int64) * (int(lang.max()) + 1) + lang
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    size = np.diff(np.append(first, len(key)))
    n, docs, group = (np.asarray(rows[c].combine_chunks()) for c in ("n", "docs", "group"))
    keep = np.repeat(np.add.reduceat(docs, first) >= fewest, size)
    total = np.repeat(np.add.reduceat(n, first), size)[keep]
    last = np.repeat(np.cumsum(keep)[first + size - 1], size)[keep]
    n, group = n[keep], group[keep]
    kept = rows.filter(pa.array(keep))
    if not len(n):
        return
    nothing = pa.nulls(len(n), pa.int64())
    opens = pa.array(np.isin(np.flatnonzero(keep), first).astype(np.int32))  # 1 in one row of each term
    columns = [kept[c].combine_chunks() for c in ("term", "group", "n")]
    yield pa.RecordBatch.from_arrays([*columns, pa.array(total), opens, nothing, nothing], names=MEETINGS)

    _, example, alike = np.unique(np.stack([group, n]), axis=1, return_index=True, return_inverse=True)
    alike = alike.ravel()
    later = last - np.arange(len(n)) - 1  # rows of the same term that follow
    done = np.cumsum(later)
    at = 0
    while at < len(n):
        stop = max(at + 1, int(np.searchsorted(done, done[at] - later[at] + PAIRS, "right")))
        one = np.repeat(np.arange(at, stop), later[at:stop])
        other = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(later[at:stop]) - later[at:stop], later[at:stop])
        at = stop
        if not len(one):
            continue
        found, times = np.unique(alike[one] * len(example) + alike[other], return_counts=True)
        a, b = example[found // len(example)], example[found % len(example)]
        yield pa.RecordBatch.from_arrays([pa.nulls(len(a), pa.string()), *map(pa.array, (group[a], n[a])), pa.nulls(len(a), pa.int64()), *map(pa.array, (group[b], n[b], times))], names=MEETINGS)


def term_meetings(counts: DataFrame, fewest: int) -> DataFrame:
    """What ``_meetings`` finds over all terms. A term has at most one row per group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            last = pc.and_(pc.equal(rows["term"], rows["term"][-1]), pc.equal(rows["lang_no"], rows["lang_no"][-1]))
            start = pc.index(last, True).as_py()  # this term may go on in the next batch
            if start >= ROWS:
                yield from _meetings(rows.slice(0, start), fewest)
                rows = rows.slice(start)
            waiting = rows
        if waiting is not None:
            yield from _meetings(waiting, fewest)

    dealt = counts.repartition("lang_no", "term").sortWithinPartitions("term", "lang_no", "group")
    return dealt.mapInArrow(run, "term string, group int, n long, of_all long, other int, m long, times long")


def _share(count: Column, total: str) -> Column:
    """The share of a term with ``count`` of ``total`` occurrences; 1 where no term is kept."""
    among = F.greatest(F.col(total) + F.col("terms"), F.lit(1))
    scaled = (count + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    exact = F.call_function("div", scaled, among.cast("decimal(20,0)"))
    # 64 bits hold the product up to this count, and are faster.
    return F.when(count < SCALE, F.call_function("div", (count + 1) * SCALE, among)).otherwise(exact) + 1


def _apart(p: str, q: str) -> Column:
    gap = F.col(p) - F.col(q)
    return F.call_function("div", gap * gap, F.col(q))


def _ranked(values: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(documents: DataFrame, fewest: int = 3, top: int = 200) -> DataFrame:
    """How far each source of a language is from every other one, and by which terms it stands out.

    ``lang, source, part, item, value, rank``. Part ``pair``: item is another source of the
    language and value the sum over all kept terms. Part ``term``: the ``top`` terms that the
    source uses more than the language as a whole. A language keeps the terms that at least
    ``fewest`` of its documents hold. Null text, lang and source count as ''; a language without
    kept terms has pairs of value 0 and no terms. Repeated rows count each; other columns are
    ignored.
    """
    spark = documents.sparkSession
    folder = new_folder(spark, "divergence")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    names = rows.select("lang", "source").distinct()
    numbered = names.select("*", F.dense_rank().over(Window.orderBy("lang")).alias("lang_no"), F.row_number().over(Window.orderBy("lang", "source")).alias("group"))
    numbered = kept(numbered, "names")
    counts = weighted_terms(collapsed(rows, numbered)).groupBy("lang_no", "term", "group").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    found = kept(term_meetings(counts, fewest), "terms")
    terms, met = found.where("times is null"), found.where("times is not null").select("group", "n", "other", "m", "times")

    totals = terms.groupBy("group").agg(F.sum("n").alias("total"), F.sum("other").alias("opened"))
    groups = numbered.join(totals, "group", "left").na.fill(0, ["total", "opened"])
    sizes = groups.groupBy("lang_no").agg(F.sum("total").alias("of_lang"), F.sum("opened").alias("terms"))
    groups = kept(groups.join(sizes, "lang_no").drop("lang_no", "opened"), "groups")

    shares = terms.select("term", "group", "n", "of_all").join(groups, "group")
    shares = shares.select("lang", "source", F.col("term").alias("item"), _share(F.col("n"), "total").alias("p"), _share(F.col("of_all"), "of_lang").alias("q"))
    standing = shares.where("p > q").select("lang", "source", "item", _apart("p", "q").alias("value"))

    # p belongs to a group and q to the other one (the item); p0 and q0 are shares of a term it lacks.
    p0 = _share(F.lit(0).cast("long"), "total")
    mine = groups.select("lang", "source", "group", "terms", "total", p0.alias("p0"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("group").alias("other"), F.col("total").alias("others"), p0.alias("q0"))
    pairs = mine.join(other, "lang").where("source <> item")
    lacking = _apart("p0", "q0")
    neither = pairs.select("lang", "source", "item", F.when(F.col("terms") > 0, F.col("terms") * lacking).otherwise(0).alias("value"))
    times = terms.groupBy("group", "n").agg(F.count("*").alias("times"))
    own = pairs.join(times, "group").withColumn("p", _share(F.col("n"), "total"))
    own = own.select("lang", "source", "item", (F.col("times") * (_apart("p", "q0") - lacking)).alias("value"))
    theirs = pairs.join(times.withColumnRenamed("group", "other"), "other").withColumn("q", _share(F.col("n"), "others"))
    theirs = theirs.select("lang", "source", "item", (F.col("times") * (_apart("p0", "q") - lacking)).alias("value"))
    both = met.unionByName(met.select(F.col("other").alias("group"), F.col("m").alias("n"), F.col("group").alias("other"), F.col("n").alias("m"), "times"))
    both = both.join(mine, "group").join(other.drop("lang"), "other")
    both = both.withColumns({"p": _share(F.col("n"), "total"), "q": _share(F.col("m"), "others")})
    both = both.select("lang", "source", "item", (F.col("times") * (_apart("p", "q") - _apart("p", "q0") - _apart("p0", "q") + lacking)).alias("value"))
    distance = neither
    for part in (own, theirs, both):
        distance = distance.unionByName(part.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    distance = distance.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(distance, "pair").unionByName(_ranked(standing, "term").where(F.col("rank") <= top))
