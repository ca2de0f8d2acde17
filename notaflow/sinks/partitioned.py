"""exam_results stored split by session, so a query on one session reads only its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.schema import SPEC

PARTITION = "exam_session"

# Files that a task keeps open at once while it writes a folder per value.
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = "32"


def write_split(df: DataFrame, path: str, column: str, **options) -> None:
    """Write a dataset with a folder per value of ``column``, which has few values.

    Each task keeps a file open for every value it meets. With one open file it would have to sort
    its rows by the column first, and large tasks would spill all their rows for that.
    """
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES_CONF)
    conf.set(OPEN_FILES_CONF, OPEN_FILES)
    try:
        df.write.mode("error").partitionBy(column).options(**options).parquet(path)
    finally:
        conf.set(OPEN_FILES_CONF, before)


def write_by_session(results: DataFrame, path: str) -> None:
    """Write results as one dataset with a folder per session.

    No repartition by session happens first: a session holding a third of all rows would then
    be written by one task. Each task writes at most one file per session instead.
    """
    write_split(results, path, PARTITION)


def read_all(spark: SparkSession, path: str) -> DataFrame:
    """The whole dataset, columns back in table order."""
    return (
        spark.read.option("basePath", path)
        .schema(_schema_with_partition())
        .parquet(path)
        .select(*SPEC["exam_results"].column_names)
    )


def read_session(spark: SparkSession, path: str, session: str) -> DataFrame:
    """One session's rows; the filter on the partition column prunes every other folder."""
    return read_all(spark, path).where(F.col(PARTITION) == F.lit(session))


def _schema_with_partition():
    from notaflow.schema import spark_schema

    return spark_schema("exam_results")
