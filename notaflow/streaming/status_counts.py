"""Final-status counts per session, kept up to date as row files arrive.

Both row tables are read as file streams, aligned by name, cleaned exactly as the batch load
cleans, and counted per (workbook, final status) in Spark's state store. The session of a workbook
is looked up when the counts are read, so rows may arrive before the manifest lists their workbook. The checkpoint
records which files each micro-batch consumed together with the running counts, so a stopped
job resumes where it stopped and no row is counted twice. Every micro-batch writes the whole
(small) count table as a new snapshot; readers take the newest one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from notaflow.operators.clean import align_layouts, clean_rows
from notaflow.schema import EXAM_ROWS_SCHEMA, RESIT_ROWS_SCHEMA
from notaflow.sources.tables import content_digest, read_workbooks, table_path

SNAPSHOTS = "snapshots"
CHECKPOINT = "checkpoint"


def row_stream(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of one row table inside ``folder``: a single file
    ``<name>.parquet`` or a folder of that name holding part files (the glob matches both)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet*")


def status_counts(rows: DataFrame) -> DataFrame:
    """Clean result rows per (workbook, final status); NULL status is a group."""
    untagged = rows.withColumns({"exam_session": F.lit(None).cast("string"), "load_ord": F.lit(0)})
    return clean_rows(untagged).groupBy("workbook_id", F.col("status").alias("final_status")).agg(F.count(F.lit(1)).alias("nr"))


def _write_snapshot(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")

    return write


def run(spark: SparkSession, folder: str, state_dir: str) -> None:
    """Consume every row file now in ``folder`` and stop; rerunning resumes from the checkpoint."""
    rows = align_layouts(
        row_stream(spark, folder, "exam_rows", EXAM_ROWS_SCHEMA),
        row_stream(spark, folder, "resit_rows", RESIT_ROWS_SCHEMA),
    )
    query = (
        status_counts(rows)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{state_dir}/{CHECKPOINT}")
        .foreachBatch(_write_snapshot(f"{state_dir}/{SNAPSHOTS}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_counts(spark: SparkSession, state_dir: str, workbooks: DataFrame) -> DataFrame:
    """The newest counts per session (empty before the first micro-batch)."""
    schema = "workbook_id long, final_status string, nr long, batch string"
    try:
        snaps = spark.read.schema(schema).parquet(f"{state_dir}/{SNAPSHOTS}")
    except AnalysisException:
        return spark.createDataFrame([], "exam_session string, final_status string, nr long")
    newest = snaps.join(snaps.agg(F.max("batch").alias("batch")), "batch", "left_semi")
    by_session = newest.join(workbooks.select("workbook_id", "exam_session"), "workbook_id")
    return by_session.groupBy("exam_session", "final_status").agg(F.sum("nr").alias("nr"))


def file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """A content digest of every row file now in ``folder``."""
    parts = [
        content_digest(spark.read.schema(schema).parquet(table_path(folder, name)).withColumn("file", F.input_file_name()), "file")
        for name, schema in (("exam_rows", EXAM_ROWS_SCHEMA), ("resit_rows", RESIT_ROWS_SCHEMA))
    ]
    return parts[0].unionByName(parts[1])


def count_files(spark: SparkSession, folder: str, state_root: str) -> DataFrame:
    """Counts over all row files of ``folder``, resuming where the last call stopped.

    Digests of the consumed files are kept beside the state. When one of them has changed or gone
    since, its rows cannot be taken back, so a new state is started that counts all files again.
    """
    start, now = 0, file_digests(spark, folder).checkpoint()
    while True:
        state = f"{state_root}/{start}"
        try:
            seen = spark.read.schema(now.schema).parquet(f"{state}/files/*")
        except AnalysisException:
            break
        if seen.join(now, ["file", "digest"], "left_anti").isEmpty():
            break
        start += 1
    # Noted first: a stop in between can only lead to a needless fresh start.
    now.write.parquet(f"{state}/files/{uuid.uuid4().hex}")
    run(spark, folder, state)
    return latest_counts(spark, state, read_workbooks(spark, table_path(folder, "workbooks")))
