"""Jobs that build, check, publish and export the five tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.jobs import inputs
from notaflow.operators import checks
from notaflow.plans import export, normalize, reports
from notaflow.session import input_key, work_path
from notaflow.sinks.publish import new_version


def build_schools(spark: SparkSession, folder: str) -> DataFrame:
    """School dimension: one row per school code from its first row, ids by first appearance."""
    return normalize.build_schools(inputs.clean(spark, folder))


def build_specializations(spark: SparkSession, folder: str) -> DataFrame:
    """Specialization dimension: distinct triples, NULLs included, ids by first appearance."""
    return normalize.build_specializations(inputs.clean(spark, folder))


def build_exam_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Subject dimension: distinct (slot, subject), ids by slot, then first appearance."""
    return normalize.build_exam_subjects(inputs.clean(spark, folder))


def build_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate entity from each candidate's first row, with school and specialization ids."""
    clean = inputs.clean(spark, folder)
    schools = normalize.build_schools(clean)
    specs = normalize.build_specializations(clean)
    return normalize.build_candidates(clean, schools, specs)


def build_exam_results(spark: SparkSession, folder: str) -> DataFrame:
    """Result fact: one row per clean row, ids in source order, four subject ids."""
    clean = inputs.clean(spark, folder)
    return normalize.build_exam_results(clean, normalize.build_exam_subjects(clean))


def load_exam_results(spark: SparkSession, folder: str) -> DataFrame:
    """Full rebuild: build, check and publish the five tables as a new version; returns the
    published exam_results read back."""
    _, tables = inputs.load(spark, folder)
    return tables.exam_results


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_primary_keys(inputs.tables(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_not_null(inputs.tables(spark, folder))


def check_unique_siiir(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique_siiir(inputs.tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_foreign_keys(inputs.tables(spark, folder))


def check_oracle_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_oracle_lengths(inputs.tables(spark, folder))


def repeat_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates with more than one result row, as the load reports it."""
    return reports.repeat_candidates(inputs.tables(spark, folder).exam_results)


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Counts a load reports: raw rows per session, rows per table, sentinels, repeat candidates."""
    from notaflow.plans.load_report import load_metrics as metrics

    return metrics(inputs.tagged(spark, folder), inputs.tables(spark, folder))


def quote_folding(spark: SparkSession, folder: str) -> DataFrame:
    """Text values with quote characters and how each script writes them."""
    return export.quote_folding(inputs.tables(spark, folder))


def insert_batches_sqlite(spark: SparkSession, folder: str) -> DataFrame:
    """The candidates table as SQLite INSERT statements of 500 rows, in first-row order."""
    t = inputs.tables(spark, folder)
    positioned = export.candidates_in_load_order(t.candidates, inputs.clean(spark, folder))
    return export.insert_batches(positioned, "candidates", "_pos", export.SQLITE)


def insert_batches_oracle(spark: SparkSession, folder: str) -> DataFrame:
    """The exam_results table as Oracle INSERT statements of 500 rows, in id order."""
    results = inputs.tables(spark, folder).exam_results
    return export.insert_batches(results, "exam_results", "exam_result_id", export.ORACLE)


def _export_script(spark: SparkSession, folder: str, dialect: str) -> DataFrame:
    t = inputs.tables(spark, folder)
    statements = export.script_statements(t, inputs.clean(spark, folder), dialect)
    path = work_path(spark, "scripts", input_key(folder), f"{dialect}-{new_version()}")
    export.write_script(statements, path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def export_sqlite_script(spark: SparkSession, folder: str) -> DataFrame:
    """Write the SQLite load script of the five tables; returns its lines read back."""
    return _export_script(spark, folder, export.SQLITE)


def export_oracle_script(spark: SparkSession, folder: str) -> DataFrame:
    """Write the Oracle load script of the five tables; returns its lines read back."""
    return _export_script(spark, folder, export.ORACLE)


def publish_results_by_session(spark: SparkSession, folder: str) -> DataFrame:
    """Write exam_results partitioned by session; returns the June 2025 partition read back."""
    from notaflow.sinks.partitioned import read_session, write_by_session

    path = work_path(spark, "by_session", input_key(folder), new_version())
    write_by_session(inputs.tables(spark, folder).exam_results, path)
    return read_session(spark, path, "iunie_2025")


def incremental_session_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the workbooks one by one into append-only tables; returns the final exam_subjects.

    Progress is kept per input folder in the shared folder with a digest of each loaded workbook's
    rows: a rerun loads only workbooks that are new. When a loaded workbook has changed, the
    tables are started afresh beside the old ones.
    """
    from notaflow.sinks.incremental import load_incrementally, loaded_workbooks
    from notaflow.sources.tables import content_digest, read_workbooks, table_path

    clean = inputs.clean(spark, folder)
    digests = {r.workbook_id: r.digest for r in content_digest(clean, "workbook_id").collect()}  # one row per workbook
    start = 0
    while True:
        root = work_path(spark, "incremental", input_key(folder), inputs.CODE_VERSION, str(start))
        if all(digests.get(rec["workbook_id"], "") == rec["digest"] for rec in loaded_workbooks(spark, root)):
            break
        start += 1
    workbooks = read_workbooks(spark, table_path(folder, "workbooks"))
    return load_incrementally(spark, clean, workbooks, root, digests=digests).exam_subjects


def reconcile_workbook_load(spark: SparkSession, folder: str, files: str) -> DataFrame:
    """Load the workbook files under ``files`` and compare each session's row counts with the source.

    The rows read and the results built from them are written first, and counted from there.
    """
    from notaflow.operators.clean import clean_rows
    from notaflow.plans.load_report import reconcile_load
    from notaflow.plans.normalize import build_exam_results, build_exam_subjects
    from notaflow.sources.tables import read_sources
    from notaflow.sources.workbooks import scan_workbooks

    src = read_sources(spark, folder)
    path = work_path(spark, "reconciled", input_key(folder), new_version())
    scan_workbooks(spark, src.workbooks, files).write.parquet(f"{path}/rows")
    read = spark.read.parquet(f"{path}/rows")
    clean = clean_rows(read)
    build_exam_results(clean, build_exam_subjects(clean)).write.parquet(f"{path}/exam_results")
    return reconcile_load(src.workbooks, [src.exam_rows, src.resit_rows], read, spark.read.parquet(f"{path}/exam_results"))


def load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tables of all acceptable rows; set the others aside, whole, with their reasons.

    Returns one row per source row: the id of its result, or the rules that it breaks. Result ids
    follow the row order of what was accepted, so they are counted again from the rows' positions.
    """
    from notaflow.operators.clean import clean_rows, union_sessions, with_broken_rules
    from notaflow.operators.keys import ORDER, number_rows, packed_order
    from notaflow.sinks.publish import publish
    from notaflow.sources.tables import read_sources

    src = read_sources(spark, folder)
    path = work_path(spark, "quarantine", input_key(folder), new_version())
    accepted, positions, outcomes = [], None, None
    for name, rows in (("exam_rows", src.exam_rows), ("resit_rows", src.resit_rows)):
        judged = with_broken_rules(src.workbooks, rows)
        judged.where(F.size("broken_rules") > 0).write.parquet(f"{path}/{name}")
        broken = spark.read.parquet(f"{path}/{name}").select(F.lit(name).alias("table_name"), "workbook_id", "row_no", F.lit(None).cast("long").alias("exam_result_id"), "broken_rules")
        good = judged.where(F.size("broken_rules") == 0)
        accepted.append(good.drop("broken_rules"))
        placed = good.select(F.lit(name).alias("table_name"), "workbook_id", "row_no")
        outcomes = broken if outcomes is None else outcomes.unionByName(broken)
        positions = placed if positions is None else positions.unionByName(placed)
    publish(spark, clean_rows(union_sessions(src.workbooks, *accepted)), work_path(spark, "published_accepted", input_key(folder)))
    manifest = F.broadcast(src.workbooks.select("workbook_id", "load_ord"))  # one row per source file
    ordered = positions.join(manifest, "workbook_id").withColumn(ORDER, packed_order(F.col("load_ord"), F.col("row_no")))
    numbered = number_rows(ordered, "exam_result_id").withColumn("broken_rules", F.lit(None).cast("array<string>"))
    return numbered.select(*outcomes.columns).unionByName(outcomes)
