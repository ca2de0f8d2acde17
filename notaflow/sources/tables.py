"""Readers for the source manifest and the two raw row tables (Parquet exports of the workbooks).

Both row tables are read with a declared schema, so a file whose types drift fails the read
instead of silently changing the columns downstream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.schema import EXAM_ROWS_SCHEMA, RESIT_ROWS_SCHEMA, WORKBOOKS_SCHEMA


@dataclass(frozen=True)
class Sources:
    """The three raw inputs of a load."""

    workbooks: DataFrame
    exam_rows: DataFrame
    resit_rows: DataFrame


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """The manifest: one row per source workbook with its session label and load order."""
    return spark.read.schema(WORKBOOKS_SCHEMA).parquet(path)


def read_exam_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the June and errata workbooks."""
    return spark.read.schema(EXAM_ROWS_SCHEMA).parquet(path)


def read_resit_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the resit workbooks: other column order, no digital score, an extra remark."""
    return spark.read.schema(RESIT_ROWS_SCHEMA).parquet(path)


def read_sources(spark: SparkSession, folder: str) -> Sources:
    """The manifest and both row tables stored side by side as ``<name>.parquet`` in a folder."""
    return Sources(
        read_workbooks(spark, table_path(folder, "workbooks")),
        read_exam_rows(spark, table_path(folder, "exam_rows")),
        read_resit_rows(spark, table_path(folder, "resit_rows")),
    )


def content_digest(df: DataFrame, *keys: str) -> DataFrame:
    """One row (per key): how many rows there are and two sums over hashes of whole rows, so any
    changed, added or missing value shows, whatever the order of rows and files."""
    row = F.xxhash64(*df.columns)
    digest = F.concat_ws(" ", F.count("*"), F.bit_xor(row), F.sum(F.pmod(row, F.lit((1 << 24) - 3))))
    return df.groupBy(*keys).agg(digest.alias("digest"))
