"""Hold-out folds by document id, and bounded training samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: str, folds: int, fold: int) -> Column:
    """True where the CRC-32 of the key as text leaves ``fold`` modulo ``folds``; null keys: false."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_labels(labels: DataFrame, label: str, held_out: Column, rows_per_class: int, key: str = "doc_id") -> DataFrame:
    """At most ``rows_per_class`` labelled keys of each class outside the held-out fold.

    The keys with the smallest hash are taken, so the sample does not depend on row order. Rows
    without key or label are left out; a key with both labels counts as class 1.
    """
    known = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull() & ~held_out)
        .groupBy(key)
        .agg(F.max(F.col(label).cast("int")).alias("label"))
    )
    order = [F.xxhash64(key), F.col(key)]
    parts = [known.where(F.col("label") == c).orderBy(*order).limit(rows_per_class) for c in (0, 1)]
    return parts[0].unionByName(parts[1])
