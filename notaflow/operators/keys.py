"""Row order, first-row deduplication and gapless ids.

The source order of a row is its workbook's load order, then its sheet row. Both are packed into
one long, ``_ord``, so "first row" becomes a plain ``min`` that partial aggregation computes
before any shuffle, and so every id can be derived from it deterministically, whatever the
partitioning of the input.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = "_ord"

# Sheet rows use the low 40 bits of the packed order, the load order the 23 bits above them.
ROW_BITS = 40
MAX_ROW_NO = (1 << ROW_BITS) - 1
MAX_LOAD_ORD = (1 << 23) - 1

# Rows per id bucket. Ids are a running count over buckets of consecutive source positions, so a
# bucket never holds more rows than this, however skewed the keys are.
DEFAULT_BUCKET_BITS = 20


def packed_order(load_ord: Column, row_no: Column) -> Column:
    """``(load_ord, row_no)`` as one sortable long; out-of-range positions fail the job."""
    ok = load_ord.between(0, MAX_LOAD_ORD) & row_no.between(0, MAX_ROW_NO)
    packed = F.shiftleft(load_ord.cast("long"), ROW_BITS).bitwiseOR(row_no)
    return F.when(ok, packed).otherwise(
        F.raise_error(F.lit("load_ord or row_no out of range for the packed row order"))
    )


def first_rows(df: DataFrame, keys: list[str], order: str = ORDER) -> DataFrame:
    """Keep the whole first row of each key, NULL keys forming one group.

    Planned as a rank-limited window: each map task keeps only its own first row per key before
    the shuffle, so a key holding a third of all rows still moves one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_appearance(df: DataFrame, keys: list[str], order: str = ORDER) -> DataFrame:
    """Distinct key tuples with the position of their first row; NULLs compare equal."""
    return df.groupBy(*keys).agg(F.min(order).alias(order))


def assign_ids(
    df: DataFrame,
    id_col: str,
    order_cols: list[str],
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Prepend ids 1..N without gaps, in the order of ``order_cols``.

    The last order column must be a non-negative long; leading ones are small non-NULL
    integers. Rows are bucketed by the leading columns and the last one shifted right by
    ``bucket_bits``. A small table of bucket sizes gives each bucket's offset; a row number
    within the bucket completes the id. Nothing is ever gathered in one partition except the
    bucket-size table, whose length is the number of buckets.
    """
    *lead, last = order_cols
    keyed = df.withColumn("_bkt", F.shiftright(F.col(last), bucket_bits))
    bucket = [*lead, "_bkt"]
    sizes = keyed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(*bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*bucket, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*bucket).orderBy(*order_cols)
    numbered = keyed.withColumn("_rn", F.row_number().over(within))
    out = numbered.join(offsets, bucket, "inner").withColumn(
        id_col, (F.col("_off") + F.col("_rn")).cast("long")
    )
    return out.select(id_col, *df.columns)


# Positions are also kept as bits: a row of this many 64-bit words covers a run of 512 positions.
RUN_WORDS = 8
RUN_BITS = 9

# Runs that are sent to every task at most, about 100 MB. Sheets without large gaps need one for
# every 512 rows.
MAX_RUNS = 1 << 20


def _position_runs(df: DataFrame, order: str) -> DataFrame:
    """(_run, _w0 to _w7, _n): a bit for each position of a run that is taken, and its rows."""
    place = F.col(order).bitwiseAND((1 << RUN_BITS) - 1)
    bit = F.expr(f"shiftleft(1L, cast({order} & 63 as int))")
    words = [F.coalesce(F.bit_or(F.when(F.shiftright(place, 6) == i, bit)), F.lit(0).cast("long")).alias(f"_w{i}") for i in range(RUN_WORDS)]
    return df.groupBy(F.shiftright(order, RUN_BITS).alias("_run")).agg(*words, F.count("*").alias("_n"))


def _distinct_and_dense(runs: DataFrame) -> bool:
    """Whether no two rows share a position and the runs are few enough for every task."""
    taken = reduce(add, (F.bit_count(f"_w{i}") for i in range(RUN_WORDS)))
    found = runs.agg(F.count("*").alias("runs"), F.coalesce(F.bool_and(taken == F.col("_n")), F.lit(True)).alias("distinct")).first()
    return found.distinct and found.runs <= MAX_RUNS


def number_rows(df: DataFrame, id_col: str, order: str = ORDER) -> DataFrame:
    """The ids of ``assign_ids`` by one order column, counted from bits so that no row is moved.

    A row's id is the number of positions taken up to its own. Rows that share a position, or lie
    very far apart, are sorted instead. Reads the order column once before it returns.
    """
    runs = _position_runs(df, order)
    if not _distinct_and_dense(runs):
        return assign_ids(df, id_col, [order])
    # Runs are summed within groups of 2^11, then the groups, so no task gets all of them.
    group = F.shiftright("_run", DEFAULT_BUCKET_BITS - RUN_BITS)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sizes = runs.groupBy(group.alias("_group")).agg(F.sum("_n").alias("_n"))
    starts = sizes.select("_group", F.coalesce(F.sum("_n").over(before.orderBy("_group")), F.lit(0)).alias("_start"))
    within = F.coalesce(F.sum("_n").over(before.partitionBy("_group").orderBy("_run")), F.lit(0))
    placed = runs.withColumn("_group", group).withColumn("_within", within).join(starts, "_group")
    placed = placed.select("_run", (F.col("_start") + F.col("_within")).alias("_before"), *(f"_w{i}" for i in range(RUN_WORDS)))
    place = f"({order} & {(1 << RUN_BITS) - 1})"
    up_to = [F.expr(f"if({place} >= {64 * i}, bit_count(_w{i} & shiftrightunsigned(-1L, cast(63 - least({place} - {64 * i}, 63) as int))), 0)") for i in range(RUN_WORDS)]
    joined = df.join(F.broadcast(placed), F.shiftright(order, RUN_BITS) == F.col("_run"))
    return joined.select((F.col("_before") + reduce(add, up_to)).cast("long").alias(id_col), *df.columns)


def first_rows_in_place(df: DataFrame, key: str, order: str = ORDER) -> DataFrame:
    """``first_rows`` of a key with about as many values as rows: only keys and positions are moved.

    The positions of first rows are marked as bits, and each task keeps the rows that are marked.
    Reads the order column once before it returns.
    """
    if not _distinct_and_dense(_position_runs(df, order)):
        return first_rows(df, [key], order)
    marked = _position_runs(first_appearance(df, [key], order), order).drop("_n")
    word = reduce(lambda rest, i: F.when(F.shiftright(order, 6).bitwiseAND(RUN_WORDS - 1) == i, F.col(f"_w{i}")).otherwise(rest), range(1, RUN_WORDS), F.col("_w0"))
    joined = df.join(F.broadcast(marked), F.shiftright(order, RUN_BITS) == F.col("_run"))
    bit = F.expr(f"shiftleft(1L, cast({order} & 63 as int))")
    return joined.where(word.bitwiseAND(bit) != 0).select(*df.columns)
