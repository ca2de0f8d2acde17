"""Publish the five tables as one versioned, all-or-nothing set of Parquet tables.

Layout under a root folder::

    <root>/<version>/<table>/part-*.parquet     the tables of one version
    <root>/_commits/<version>/part-*.json       the commit record, written last
    <root>/_retired/<version>/part-*.json       written when an old version expires

A version becomes visible only when its commit record exists, and the record is written only
after every table is written and every constraint check passed. Readers take the newest
committed version, so they see the old or the new tables, never a mix.
"""

from __future__ import annotations

import json
import time
import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from notaflow.operators.checks import constraint_violations
from notaflow.plans.normalize import (
    Tables,
    build_candidates,
    build_exam_results,
    build_exam_subjects,
    build_schools,
    build_specializations,
)
from notaflow.schema import TABLE_NAMES
from notaflow.sinks.partitioned import write_split

COMMITS = "_commits"
RETIRED = "_retired"
RETIRED_SCHEMA = "version string, deleted boolean"

# (root, version) of what this process has published: only these folders may it delete.
_PUBLISHED_HERE: set[tuple[str, str]] = set()


class ConstraintViolation(RuntimeError):
    """Raised when a table set breaks a constraint; nothing is published."""


def new_version() -> str:
    """A version name that sorts by creation time."""
    return time.strftime("v%Y%m%dT%H%M%S", time.gmtime()) + f"{int(time.time() * 1000) % 1000:03d}-{uuid.uuid4().hex[:8]}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (a refused, never-committed version)."""
    p, fs = _hadoop_fs(spark, path)
    fs.delete(p, True)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table and return it read back, which cuts lineage and gives the planner its real
    size."""
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


ROWS_PER_FILE_CONF = "notaflow.rowsPerFile"
DEFAULT_ROWS_PER_FILE = 4_000_000


def write_clean_rows(clean: DataFrame, path: str) -> DataFrame:
    """Write the clean rows once, split by workbook load order, and read them back.

    The five builders then neither clean nor re-read the raw files, a lost executor recomputes
    from this copy rather than from the source, and a job that needs one workbook reads only
    its folder. Files hold at most ``notaflow.rowsPerFile`` rows (about 128 MB of Parquet).
    """
    spark = clean.sparkSession
    rows = int(spark.conf.get(ROWS_PER_FILE_CONF, str(DEFAULT_ROWS_PER_FILE)))
    write_split(clean, path, "load_ord", maxRecordsPerFile=rows)
    return spark.read.schema(clean.schema).parquet(path).select(*clean.columns)


def build_and_write(clean: DataFrame, folder: str, clean_folder: str | None = None, stored: bool = False) -> Tables:
    """Build the five tables from the clean rows, writing each before its dependants use it.

    Clean rows that are read from a ``stored`` copy are not written again.
    """
    if not stored:
        clean = write_clean_rows(clean, clean_folder or f"{folder}/clean_rows")
    schools = write_table(build_schools(clean), f"{folder}/schools")
    specs = write_table(build_specializations(clean), f"{folder}/specializations")
    subjects = write_table(build_exam_subjects(clean), f"{folder}/exam_subjects")
    candidates = write_table(build_candidates(clean, schools, specs), f"{folder}/candidates")
    results = write_table(build_exam_results(clean, subjects), f"{folder}/exam_results")
    return Tables(schools, specs, subjects, candidates, results)


def gate(tables: Tables) -> None:
    """Raise ConstraintViolation when any key, NOT NULL, UNIQUE or foreign-key check fails."""
    bad = constraint_violations(tables).where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.constraint_name}={r.violations}" for r in bad)
        raise ConstraintViolation(f"refusing to publish: {detail}")


def commit(spark: SparkSession, root: str, version: str, tables: Tables, note: dict | None = None) -> None:
    """Write the commit record of a version, making it the newest visible one."""
    record = {"version": version, "committed_at": time.time(), "note": json.dumps(note or {}, sort_keys=True)}
    spark.createDataFrame([record], "version string, committed_at double, note string").coalesce(1).write.mode(
        "error"
    ).json(f"{root}/{COMMITS}/{version}")


def write_version(spark: SparkSession, clean: DataFrame, root: str) -> tuple[str, Tables]:
    """Build and write the five tables as a new, not yet committed version under ``root``."""
    version = new_version()
    return version, build_and_write(clean, f"{root}/{version}")


def publish(spark: SparkSession, clean: DataFrame, root: str, note: dict | None = None, stored: bool = False) -> tuple[str, Tables]:
    """Full rebuild: build, write, check and commit a new version; returns it and its tables.

    A version holds the five tables alone: the clean rows they are built from are staged beside it
    and removed at the end, unless they are read from a ``stored`` copy already. On a violation the new version's folder, made by this run, is removed
    too, and the previous version stays the one readers see.
    """
    version = new_version()
    staged = f"{root}/_staged/{version}"
    try:
        tables = build_and_write(clean, f"{root}/{version}", staged, stored)
        try:
            gate(tables)
        except ConstraintViolation:
            remove_own_folder(spark, f"{root}/{version}")
            raise
    finally:
        remove_own_folder(spark, staged)
    commit(spark, root, version, tables, note)
    _PUBLISHED_HERE.add((root, version))
    return version, tables


def committed_versions(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema("version string, committed_at double, note string").json(f"{root}/{COMMITS}/*")
    except AnalysisException:
        return None


def retired_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versions that are no longer offered to readers, and whether their data is deleted."""
    try:
        return spark.read.schema(RETIRED_SCHEMA).json(f"{root}/{RETIRED}/*").groupBy("version").agg(F.max("deleted").alias("deleted"))
    except AnalysisException:
        return spark.createDataFrame([], RETIRED_SCHEMA)


def expire_versions(spark: SparkSession, root: str, published_at: dict[str, datetime], as_of: datetime, grace: timedelta) -> DataFrame:
    """Retire the versions that were superseded more than ``grace`` before ``as_of``.

    ``published_at`` has the versions to look at with their times; each is superseded when the next
    one is published, and the newest always stays. A retired version is recorded first, so readers
    stop choosing it, then its data is deleted. Folders that other runs published are only
    recorded: whoever owns the storage can delete what ``retired_versions`` lists.

    Returns version, published_at, superseded_at and kept, one row per version.
    """
    order = sorted(published_at, key=lambda v: (published_at[v], v))  # a version per full load
    superseded = dict(zip(order, [published_at[v] for v in order[1:]]))
    gone = {v for v, at in superseded.items() if as_of - at > grace}
    done = {r.version for r in retired_versions(spark, root).collect()}
    for version in order:
        if version in gone and version not in done:
            own = (root, version) in _PUBLISHED_HERE
            record = spark.createDataFrame([(version, own)], RETIRED_SCHEMA).coalesce(1)
            record.write.mode("error").json(f"{root}/{RETIRED}/{version}")
            if own:
                remove_own_folder(spark, f"{root}/{version}")
    rows = [(v, published_at[v], superseded.get(v), v not in gone) for v in order]
    return spark.createDataFrame(rows, "version string, published_at timestamp, superseded_at timestamp, kept boolean")


def newest_version(spark: SparkSession, root: str, note: dict | None = None) -> str | None:
    """The newest committed version, optionally only among those with this exact note."""
    commits = committed_versions(spark, root)
    if commits is None:
        return None
    commits = commits.join(F.broadcast(retired_versions(spark, root)), "version", "left_anti")  # a row per full load
    if note is not None:
        commits = commits.where(F.col("note") == json.dumps(note, sort_keys=True))
    row = commits.agg(F.max("version").alias("v")).first()
    return row.v if row else None


def read_version(spark: SparkSession, root: str, version: str) -> Tables:
    return Tables(*[spark.read.parquet(f"{root}/{version}/{name}") for name in TABLE_NAMES])


def read_published(spark: SparkSession, root: str) -> Tables:
    """The tables of the newest committed version."""
    version = newest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return read_version(spark, root, version)
