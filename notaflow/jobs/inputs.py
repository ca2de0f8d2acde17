"""Shared inputs of the jobs: tagged rows, clean rows and the tables, for a folder of sources.

Jobs take ``(spark, folder)`` where the folder holds ``workbooks.parquet``, ``exam_rows.parquet``
and ``resit_rows.parquet``. Reports, checks and clean-row profiles read the build of that input:
the clean rows and five tables written once under the shared folder and recorded with digests of
the input's rows and of the package's source; a matching build is reused, otherwise one is made
first. ``load`` is the full, checked rebuild that publishes a version.
"""

from __future__ import annotations

import hashlib
import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from notaflow.operators.clean import clean_rows, union_sessions, validate_raw_rows
from notaflow.operators.keys import ORDER
from notaflow.plans.normalize import Tables
from notaflow.session import input_key, work_path
from notaflow.sinks.publish import commit, newest_version, publish, read_version, write_version
from notaflow.sources.digests import input_digests
from notaflow.sources.tables import read_sources


def tagged(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of both row tables tagged with session and load order, with ``_ord``."""
    src = read_sources(spark, folder)
    return union_sessions(src.workbooks, src.exam_rows, src.resit_rows)


def clean_from_source(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with ``_ord``, computed from the source files."""
    return clean_rows(tagged(spark, folder))


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with ``_ord``: the copy the build of this input wrote (split by load order),
    so jobs over clean rows neither re-read the raw files nor clean them again."""
    root, version, _ = resolve(spark, folder)
    schema = clean_from_source(spark, folder).schema
    return spark.read.schema(schema).parquet(f"{root}/{version}/clean_rows").select(*schema.names)


def without_order(df: DataFrame) -> DataFrame:
    return df.drop(ORDER)


def published_root(spark: SparkSession, folder: str) -> str:
    """Where the checked, published versions of this input live."""
    return work_path(spark, "published", input_key(folder.rstrip("/")))


def built_root(spark: SparkSession, folder: str) -> str:
    """Where unchecked builds of this input are kept for the reports."""
    return work_path(spark, "built", input_key(folder.rstrip("/")))


def _code_version() -> str:
    """A digest of this package's source, so a build made by other code is never reused."""
    root = Path(__file__).resolve().parents[1]
    digest = hashlib.sha1()
    for path in sorted(root.rglob("*.py")):
        digest.update(path.relative_to(root).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:16]


CODE_VERSION = _code_version()


def fingerprint(spark: SparkSession, folder: str) -> dict:
    """Digests of all rows of the three inputs, and the version of the code that builds from them."""
    return {"inputs": input_digests(spark, folder, read_sources(spark, folder)), "code": CODE_VERSION}


class RawRowsRejected(RuntimeError):
    """Raised when raw rows break a rule the load cannot accept; nothing is loaded."""


def load(spark: SparkSession, folder: str) -> tuple[str, Tables]:
    """Full rebuild of the five tables for this input: refuse raw rows the load cannot accept,
    then build, check and publish a new version."""
    src = read_sources(spark, folder)
    rejected = validate_raw_rows(src.workbooks, src.exam_rows, src.resit_rows)
    first = rejected.limit(5).collect()
    if first:
        detail = ", ".join(f"{r.table_name}:{r.workbook_id}:{r.row_no}:{r.rule}" for r in first)
        raise RawRowsRejected(f"raw rows the load cannot accept, e.g. {detail}")
    return publish(spark, clean_from_source(spark, folder), published_root(spark, folder), fingerprint(spark, folder))


# Builds already resolved in this application: (application, root, fingerprint) -> the build.
# A build is immutable once recorded, so reusing its DataFrames within one application is safe;
# a changed input has another fingerprint and is looked up afresh.
_RESOLVED: dict[tuple[str, str, str], tuple[str, str, Tables]] = {}


def resolve(spark: SparkSession, folder: str) -> tuple[str, str, Tables]:
    """(root, version, tables) of the build of this input, building and recording it first when
    no build matches the current input files and code.

    Unlike ``load`` this does not refuse data that breaks a constraint, so the checks and
    reports can show what is wrong.
    """
    root = built_root(spark, folder)
    note = fingerprint(spark, folder)
    key = (spark.sparkContext.applicationId, root, json.dumps(note, sort_keys=True))
    if key in _RESOLVED:
        return _RESOLVED[key]
    version = newest_version(spark, root, note)
    if version is not None:
        found = read_version(spark, root, version)
    else:
        version, found = write_version(spark, clean_from_source(spark, folder), root)
        commit(spark, root, version, found, note)
    _RESOLVED[key] = (root, version, found)
    return _RESOLVED[key]


def tables(spark: SparkSession, folder: str, version: str | None = None) -> Tables:
    """The five tables of this input as the load builds them, written once and reused; or those of
    a published ``version``, which are read without a look at the input."""
    if version is not None:
        return read_version(spark, published_root(spark, folder), version)
    return resolve(spark, folder)[2]
