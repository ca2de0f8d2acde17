"""Key lookups against dimensions.

Lookups are plain joins: Spark broadcasts a side whose size in bytes is under
``spark.sql.autoBroadcastJoinThreshold``, as planned or as measured by adaptive execution, and
splits the partitions of skewed keys otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Join condition where NULL equals NULL on every key pair."""
    return reduce(lambda a, b: a & b, [left[l].eqNullSafe(right[r]) for l, r in pairs])


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` of the child should be found in ``parent_column`` of the parent.

    ``numbered`` keys are ids that were counted from 1. A NULL key counts as an orphan only
    without ``nulls_pass``, as ``LEFT JOIN ... IS NULL`` would count it.
    """

    name: str
    child: DataFrame
    column: str
    parent: DataFrame
    parent_column: str
    numbered: bool = True
    nulls_pass: bool = True


def id_bitmaps(df: DataFrame, key: str, *by: Column) -> DataFrame:
    """(by, bucket, bits, n): one bit per distinct id and the number of rows, in buckets of ids.

    Ids counted from 1 fill their buckets, so a table of them shrinks to a bit per row before
    anything is shuffled.
    """
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("bits")
    return df.groupBy(*by, F.bitmap_bucket_number(key).alias("bucket")).agg(bits, F.count("*").alias("n"))


def _dangling(references: list[Reference]) -> set[str]:
    """Names of the references whose child holds an id that its parent lacks."""
    if not references:
        return set()
    sides = []
    for r in references:
        for df, column, parent in ((r.child, r.column, False), (r.parent, r.parent_column, True)):
            keys = df.select(F.col(column).alias("_k")).where("_k is not null")
            sides.append(id_bitmaps(keys, "_k", F.lit(r.name).alias("name")).withColumn("parent", F.lit(parent)))
    both = reduce(DataFrame.unionByName, sides).groupBy("name", "bucket")
    known = F.coalesce(F.max(F.when(F.col("parent"), F.bitmap_count("bits"))), F.lit(0))
    found = both.agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("all"), known.alias("known"))
    return {row.name for row in found.where("all > known").select("name").distinct().collect()}  # a name per foreign key


def orphan_counts(references: list[Reference]) -> DataFrame:
    """(name, n): rows of each child whose key no parent row has.

    Sets of numbered ids are compared as bitmaps first. Only where they differ, and for other
    keys, is the child joined, and then as one row per key.
    """
    dangling = _dangling([r for r in references if r.numbered])
    parts = []
    for r in references:
        if r.numbered and r.nulls_pass and r.name not in dangling:
            parts.append(r.child.sparkSession.range(1).select(F.lit(r.name).alias("name"), F.lit(0).cast("long").alias("n")))
            continue
        counted = r.child.groupBy(F.col(r.column).alias("_k")).agg(F.count("*").alias("_n"))
        orphans = counted.where("_k is not null").join(r.parent.select(F.col(r.parent_column).alias("_k")), "_k", "left_anti")
        if not r.nulls_pass:
            orphans = orphans.unionByName(counted.where("_k is null"))
        parts.append(orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n")).select(F.lit(r.name).alias("name"), "n"))
    return reduce(DataFrame.unionByName, parts)
