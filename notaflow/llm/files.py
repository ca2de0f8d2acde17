"""Binary files in the cluster's shared folder, written and read inside tasks.

Paths are URIs that Arrow's file systems open (local, HDFS, S3 and others). A task writes under a
name of its own, so a retried or speculative attempt never touches another attempt's file; only
the names that a finished job returns are ever read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from notaflow.session import work_path


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path under the shared folder that no other run uses."""
    return work_path(spark, purpose, uuid.uuid4().hex)


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def table_keeper(spark: SparkSession, folder: str, batch_bytes: int | None = None) -> Callable[[DataFrame, str], DataFrame]:
    """A function that writes a table under the folder and returns it as read from there.

    What was shuffled for the table is freed once it is written, so a job of many steps holds the
    shuffle files of one step at a time. With ``batch_bytes``, Python gets rows in batches of about
    that size, for rows that are large or need much memory each.
    """
    settings = {FREE_SHUFFLES: "true"} | ({BATCH_BYTES: str(batch_bytes)} if batch_bytes else {})

    def kept(df: DataFrame, name: str) -> DataFrame:
        before = {setting: spark.conf.get(setting) for setting in settings}
        for setting, value in settings.items():
            spark.conf.set(setting, value)
        try:
            df.write.parquet(f"{folder}/{name}")
        finally:
            for setting, value in before.items():
                spark.conf.set(setting, value)
        return spark.read.parquet(f"{folder}/{name}")

    return kept


class Output:
    """A new binary file that knows its length so far."""

    def __init__(self, folder: str, suffix: str) -> None:
        self.path = f"{folder}/{uuid.uuid4().hex}{suffix}"
        system, inner = fs.FileSystem.from_uri(self.path)
        system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
        self.stream: pa.NativeFile = system.open_output_stream(inner, compression=None)
        self.size = 0

    def write(self, data: bytes) -> int:
        """Append bytes; returns where they start."""
        self.stream.write(data)
        self.size += len(data)
        return self.size - len(data)


class Inputs:
    """Open files for range reads; the oldest is closed beyond a fixed number."""

    def __init__(self, limit: int = 64) -> None:
        self.limit, self.files = limit, {}

    def open(self, path: str) -> pa.NativeFile:
        if path not in self.files:
            if len(self.files) >= self.limit:
                self.files.pop(next(iter(self.files))).close()
            system, inner = fs.FileSystem.from_uri(path)
            self.files[path] = system.open_input_file(inner)
        return self.files[path]

    def read(self, path: str, offset: int, length: int) -> bytes:
        return self.open(path).read_at(length, offset)
