"""Digests of the rows of source files, kept so that an unchanged file is never read again.

A file is known by its size, its time and a mark that its store changes with every write: the
checksum that distributed stores keep, or the change time and number of a local file, which no
program can set. A file whose store gives no such mark is read each time: a changed value must
never be answered from an older build.
"""

from __future__ import annotations

import os
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from notaflow.session import input_key, work_path
from notaflow.sources.tables import Sources, content_digest, table_path

KNOWN_SCHEMA = "file string, mark string, digest string"

# Digests seen in this application: (application, file, mark) -> digest.
_KNOWN: dict[tuple[str, str, str], str] = {}


def _plain(uri: str) -> str:
    """A file's address in one form, however it was written."""
    return re.sub(r"^(\w+):/+", r"\1:/", unquote(uri))


def file_marks(spark: SparkSession, path: str) -> dict[str, str | None]:
    """The data files under a path with what identifies their content, or None where nothing does."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[str, str | None] = {}
    files = fs.listFiles(root, True)
    while files.hasNext():
        status = files.next()
        file = status.getPath()
        if file.getName().startswith(("_", ".")):
            continue
        checksum = fs.getFileChecksum(file)
        if checksum is not None:
            own = checksum.toString()
        elif file.toUri().getScheme() == "file":
            stat = os.stat(file.toUri().getPath())
            own = f"{stat.st_ctime_ns}-{stat.st_ino}"
        else:
            own = None
        found[_plain(file.toString())] = own and f"{status.getLen()}-{status.getModificationTime()}-{own}"
    return found


def _combined(digests: list[str]) -> str:
    """The digest of all rows of several files, whatever the number and order of files."""
    rows = both = total = 0
    for digest in digests:
        n, xor, part = map(int, digest.split())
        rows, both, total = rows + n, both ^ xor, total + part
    return f"{rows} {both} {total}"


def _digest_files(df: DataFrame, files: list[str]) -> dict[str, str]:
    """Digests of whole files, from one pass over their rows."""
    per_file = content_digest(df.withColumn("file", F.col("_metadata.file_path")), "file").collect()  # one row per file
    found = {_plain(r.file): r.digest for r in per_file}
    return {file: found.get(file, "0 0 0") for file in files}


def input_digests(spark: SparkSession, folder: str, sources: Sources) -> list[str]:
    """One digest of all rows for each of the three inputs; only new or changed files are read."""
    store = work_path(spark, "digests", input_key(folder.rstrip("/")))
    app = spark.sparkContext.applicationId
    tables = {name: file_marks(spark, table_path(folder, name)) for name in ("workbooks", "exam_rows", "resit_rows")}
    if any((app, file, mark) not in _KNOWN for marks in tables.values() for file, mark in marks.items() if mark):
        try:
            for r in spark.read.schema(KNOWN_SCHEMA).json(store).collect():  # one small row per file
                _KNOWN[app, r.file, r.mark] = r.digest
        except AnalysisException:  # nothing kept yet
            pass
    out, new = [], []
    for name, marks in tables.items():
        digests = {file: _KNOWN[app, file, mark] for file, mark in marks.items() if mark and (app, file, mark) in _KNOWN}
        unread = [file for file in marks if file not in digests]
        if unread:
            df = getattr(sources, name)
            read = _digest_files(spark.read.schema(df.schema).parquet(*unread), unread)
            digests |= read
            new += [(file, marks[file], digest) for file, digest in read.items() if marks[file]]
        out.append(f"{name}:{_combined(list(digests.values()))}")
    if new:
        _KNOWN.update({(app, file, mark): digest for file, mark, digest in new})
        spark.createDataFrame(new, KNOWN_SCHEMA).coalesce(1).write.mode("append").json(store)
    return out
