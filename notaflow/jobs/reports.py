"""Report jobs over the five tables of a source folder: ``job(spark, folder) -> DataFrame``.

Each reads the tables as the load builds them (written once per input, then reused) and runs
one report of ``notaflow.plans.reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.jobs import inputs
from notaflow.jobs.inputs import tables
from notaflow.plans import changes, reports, standings, variants
from notaflow.plans.normalize import Tables
from notaflow.session import input_key, work_path
from notaflow.sinks.publish import gate, new_version, newest_version, read_version, write_table


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the five tables."""
    return reports.table_row_counts(tables(spark, folder))


def results_per_session(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows per exam session."""
    return reports.results_per_session(tables(spark, folder))


def fk_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """One row of orphan counts for four foreign keys."""
    return reports.fk_integrity(tables(spark, folder))


def result_details(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten results joined across the five tables."""
    return reports.result_details(tables(spark, folder))


def leftover_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows still holding a grade sentinel."""
    return reports.leftover_sentinels(tables(spark, folder))


def passed_grade_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded average grades and the final-average range of passed results."""
    return reports.passed_grade_stats(tables(spark, folder))


def final_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows per final status, largest first."""
    return reports.final_status_distribution(tables(spark, folder))


def residency_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates per area of their school."""
    return reports.residency_distribution(tables(spark, folder))


def candidates_in_both_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates whose results span exactly two sessions."""
    return reports.candidates_in_both_sessions(tables(spark, folder))


def status_ea_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows per status of the Romanian paper, largest first."""
    return reports.status_ea_distribution(tables(spark, folder))


def pass_rate_by_school(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate school: results, passed and pass rate."""
    return reports.pass_rate_by_school(tables(spark, folder))


def top_schools_by_average(spark: SparkSession, folder: str) -> DataFrame:
    """The ten schools with the best mean final average of passed results."""
    return reports.top_schools_by_average(tables(spark, folder))


def top_candidates_per_school(spark: SparkSession, folder: str) -> DataFrame:
    """Per school: the three best results by final average."""
    return reports.top_candidates_per_school(tables(spark, folder))


def specialization_pass_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per specialization: results, passed and pass rate."""
    return reports.specialization_pass_rates(tables(spark, folder))


def final_status_by_residency(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows per school area and final status."""
    return reports.final_status_by_residency(tables(spark, folder))


def gender_pass_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per sex and session: results and passed."""
    return reports.gender_pass_rates(tables(spark, folder))


def cohort_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows per graduating cohort and final status."""
    return reports.cohort_distribution(tables(spark, folder))


def education_form_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per form of education and session: results and passed."""
    return reports.education_form_distribution(tables(spark, folder))


def language_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates per modern language."""
    return reports.language_distribution(tables(spark, folder))


def digital_score_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: digital-skills score coverage and range."""
    return reports.digital_score_stats(tables(spark, folder))


def grade_stats_by_session(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: unrounded grade and final-average statistics."""
    return reports.grade_stats_by_session(tables(spark, folder))


def status_by_slot_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows per slot and slot status."""
    return reports.status_by_slot_distribution(tables(spark, folder))


def grade_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per slot: grades in whole-point bands."""
    return reports.grade_histogram(tables(spark, folder))


def grade_stats_by_subject(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject: results, graded and grade statistics."""
    return reports.grade_stats_by_subject(tables(spark, folder))


def approx_grade_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject: approximate 10th, 50th and 90th grade percentiles."""
    return reports.approx_grade_quantiles(tables(spark, folder))


def subject_choice_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows per compulsory and elective subject pair."""
    return reports.subject_choice_matrix(tables(spark, folder))


def appeal_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per session and slot: appeals and how appeal grades compare."""
    return reports.appeal_outcomes(tables(spark, folder))


def schools_without_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Schools no candidate points to."""
    return reports.schools_without_candidates(tables(spark, folder))


def inconsistent_final_status(spark: SparkSession, folder: str) -> DataFrame:
    """Results whose final status contradicts their slot statuses or final average."""
    return reports.inconsistent_final_status(tables(spark, folder))


def run_validation_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ten validation queries on the newest published version and keep each result.

    A version is published first when there is none. Results are stored per version and run under
    the shared folder; returns them as (version, query_name, result), one JSON text per row.
    """
    root = inputs.published_root(spark, folder)
    version = newest_version(spark, root)
    if version:
        published = read_version(spark, root, version)
    else:
        version, published = inputs.load(spark, folder)
    run = f"{root}_validation/{version}/{new_version()}"
    kept = None
    for name in reports.VALIDATION_QUERIES:
        getattr(reports, name)(published).write.parquet(f"{run}/{name}")
        rows = spark.read.parquet(f"{run}/{name}")
        as_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        part = rows.select(F.lit(version).alias("version"), F.lit(name).alias("query_name"), as_json.alias("result"))
        kept = part if kept is None else kept.unionByName(part)
    return kept


def current_exam_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write the results in force as a table of their own; returns its rows read back."""
    path = work_path(spark, "current_results", input_key(folder), new_version())
    standings.current_exam_results(tables(spark, folder).exam_results).write.parquet(path)
    return spark.read.parquet(path)


def session_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Places of passed candidates in their session and school."""
    return standings.session_ranking(tables(spark, folder))


def appeal_outcomes_by_school(spark: SparkSession, folder: str) -> DataFrame:
    """Per school of the candidate: appeals and how many changed the grade."""
    return standings.appeal_outcomes_by_school(tables(spark, folder))


def subject_pass_rates_by_school(spark: SparkSession, folder: str) -> DataFrame:
    """Per school and compulsory subject: results and pass rate of the paper."""
    return standings.subject_pass_rates_by_school(tables(spark, folder))


def dimension_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects and specializations stored more than once because of their spelling."""
    return variants.dimension_spelling_variants(tables(spark, folder))


def school_value_added(spark: SparkSession, folder: str) -> DataFrame:
    """How far each school's final averages lie above those of comparable results."""
    return standings.school_value_added(tables(spark, folder))


def release_anonymous_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write the results in force as open data without candidate codes; returns them read back."""
    path = work_path(spark, "open_data", input_key(folder), new_version())
    standings.anonymous_results(tables(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def merge_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tables with one entry per subject and specialization; returns the entries left.

    The new set is refused if any of its foreign keys does not resolve.
    """
    before = tables(spark, folder)
    path = work_path(spark, "merged_spellings", input_key(folder), new_version())
    after = Tables(*[write_table(df, f"{path}/{name}") for name, df in changes.merge_spelling_variants(before).items()])
    gate(after)
    return changes.merged_entries(before, after)
