"""Jobs over the raw and clean rows of a source folder: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notaflow.jobs.inputs import clean, tagged, without_order
from notaflow.operators import clean as cleaning
from notaflow.plans import profiling, variants
from notaflow.sources.tables import read_sources, read_workbooks, table_path


def union_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of every workbook, both layouts aligned by name, tagged with session and load order."""
    return without_order(tagged(spark, folder))


def clean_exam_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The tagged rows with white space stripped, blanks, NaN and grade sentinels made NULL."""
    return without_order(clean(spark, folder))


def validate_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows the load cannot accept, one row per broken rule."""
    src = read_sources(spark, folder)
    return cleaning.validate_raw_rows(src.workbooks, src.exam_rows, src.resit_rows)


def sentinel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per slot grade column: raw -1 and -2 values that cleaning turns into NULL."""
    return cleaning.sentinel_counts(tagged(spark, folder))


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw text column: cells NULL already, cells trimmed and cells blanked by cleaning."""
    return cleaning.cleaning_report(tagged(spark, folder))


def unpivot_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """One row per clean row and slot sat."""
    return profiling.unpivot_subjects(clean(spark, folder))


def duplicate_result_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of raw rows of one workbook that repeat each other in every cell but the row."""
    return profiling.duplicate_result_rows(tagged(spark, folder))


def residency_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Schools whose rows disagree on the area."""
    return profiling.residency_conflicts(clean(spark, folder))


def school_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """School codes seen with several second codes."""
    return profiling.school_code_conflicts(clean(spark, folder))


def candidate_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates whose attributes differ between their rows."""
    return profiling.candidate_attribute_drift(clean(spark, folder))


def errata_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows re-issued for a session by a later workbook, with the values before and after."""
    return profiling.errata_changes(clean(spark, folder), read_workbooks(spark, table_path(folder, "workbooks")))


def session_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per exam year: candidates in June, in the resit, and in both."""
    return profiling.session_overlap(clean(spark, folder), read_workbooks(spark, table_path(folder, "workbooks")))


def june_resit_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """June final status against resit final status, per year."""
    return profiling.june_resit_transitions(clean(spark, folder), read_workbooks(spark, table_path(folder, "workbooks")))


def candidate_session_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate: sessions in order, result rows, and whether any passed."""
    return profiling.candidate_session_history(clean(spark, folder))


def candidates_per_school_session(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct candidates and rows per school code on the row and session."""
    return profiling.candidates_per_school_session(clean(spark, folder))


def approx_distinct_candidates_by_school(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct candidates per school code."""
    return profiling.approx_distinct_candidates_by_school(clean(spark, folder))


def stream_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Final-status counts per session from the row files read as a stream; the progress lives
    in the shared folder (one per input folder and code version), so a rerun resumes instead of
    counting again."""
    from notaflow.jobs.inputs import CODE_VERSION
    from notaflow.session import input_key, work_path
    from notaflow.streaming import status_counts

    state = work_path(spark, "streams", "status_counts", input_key(folder.rstrip("/")), CODE_VERSION)
    return status_counts.count_files(spark, folder, state)


def candidate_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Successive states of each candidate, with the sessions in which they held."""
    return variants.candidate_versions(clean(spark, folder), read_workbooks(spark, table_path(folder, "workbooks")))
