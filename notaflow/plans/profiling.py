"""Data-quality and cohort profiles of the clean rows.

These explain why the normalized tables look the way they do: which schools disagree on their
area or second code, which candidates drift between rows, which rows repeat, which rows are
late re-issues, and how candidates move between the June and resit sessions. They read the
clean rows (with ``_ord``) directly, since the tables keep only each key's first row.

Wherever a key may be hot (one school or one group of copies can hold a large share of all
rows), rows are first reduced per (key, value) with partial aggregation, so no task receives
more than one partial row per key and value from each map task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaflow.operators.keys import ORDER
from notaflow.schema import EXAM_COLUMNS, SLOTS

JUNE_PREFIX = "iunie_"
RESIT_PREFIX = "sesiunea2_"
PASSED = "Promovat"


def unpivot_subjects(clean: DataFrame) -> DataFrame:
    """One row per clean row and slot actually sat."""
    from notaflow.plans.normalize import subject_rows

    return subject_rows(clean, ("workbook_id", "row_no")).select("workbook_id", "row_no", "exam_code", "subject_name")


def residency_conflicts(clean: DataFrame) -> DataFrame:
    """Schools whose rows hold more than one distinct non-NULL area, with the first row's area."""
    per_value = (
        clean.where(F.col("unitate_siiir").isNotNull())
        .groupBy("unitate_siiir", "mediu_candidat")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(ORDER).alias(ORDER))
    )
    per_school = per_value.groupBy("unitate_siiir").agg(
        F.count("mediu_candidat").alias("n_areas"),
        F.sum("_n").cast("long").alias("n_rows"),
        F.min_by("mediu_candidat", ORDER).alias("first_area"),
    )
    return per_school.where(F.col("n_areas") > 1).select(
        F.col("unitate_siiir").alias("siiir_code"), "n_areas", "n_rows", "first_area"
    )


def school_code_conflicts(clean: DataFrame) -> DataFrame:
    """School codes seen with more than one distinct non-NULL second (SIRUES) code."""
    per_value = (
        clean.where(F.col("unitate_siiir").isNotNull())
        .groupBy("unitate_siiir", "unitate_sirues")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_school = per_value.groupBy("unitate_siiir").agg(
        F.count("unitate_sirues").alias("n_sirues"),
        F.sum("_n").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("unitate_sirues").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_sirues"),
    )
    return per_school.where(F.col("n_sirues") > 1).select(
        F.col("unitate_siiir").alias("siiir_code"), "n_sirues", "n_rows", "null_sirues"
    )


# Candidate attributes whose values may differ between a candidate's rows.
DRIFT_ATTRIBUTES = ("sex", "forma_invatamant", "clasa", "promotie", "limba_moderna", "unitate_siiir")


def candidate_attribute_drift(clean: DataFrame) -> DataFrame:
    """Per candidate and attribute with more than one distinct value (NULL is a value): the number
    of values. The specialization triple counts as one attribute.

    Most candidates never differ: one row per candidate with the extremes of each column finds the
    others, and only their rows are unpivoted.
    """
    columns = (*DRIFT_ATTRIBUTES, "specializare", "profil", "fileira")
    differs = [
        (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))) for c in columns
    ]
    drifting = clean.groupBy("cod_unic_candidat").agg(
        F.array_contains(F.array(*differs), True).alias("_differs")
    ).where("_differs").select("cod_unic_candidat")
    clean = clean.select("cod_unic_candidat", *columns).join(drifting, "cod_unic_candidat", "left_semi")
    values = [F.struct(F.lit(a).alias("attribute"), F.array(F.col(a)).alias("value")) for a in DRIFT_ATTRIBUTES]
    values.append(
        F.struct(F.lit("specialization").alias("attribute"), F.array("specializare", "profil", "fileira").alias("value"))
    )
    stacked = clean.select("cod_unic_candidat", F.explode(F.array(*values)).alias("a")).select(
        "cod_unic_candidat", "a.attribute", "a.value"
    )
    distinct_values = stacked.groupBy("cod_unic_candidat", "attribute", "value").agg(F.count(F.lit(1)).alias("_n"))
    per = distinct_values.groupBy("cod_unic_candidat", "attribute").agg(F.count(F.lit(1)).alias("n_values"))
    return per.where(F.col("n_values") > 1).select(
        F.col("cod_unic_candidat").alias("candidate_id"), "attribute", "n_values"
    )


def duplicate_result_rows(tagged: DataFrame) -> DataFrame:
    """Groups of two or more raw rows of one workbook equal in every exam cell (NULL equals NULL,
    NaN equals NaN), with the smallest sheet row and the group size.

    Hashes of the rows find the few that may repeat; only those are compared cell by cell.
    """
    key = ["workbook_id", "cod_unic_candidat", "_hash"]
    hashed = tagged.withColumn("_hash", F.xxhash64(*EXAM_COLUMNS))
    repeated = hashed.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*key)
    groups = hashed.join(repeated, key, "left_semi").groupBy("workbook_id", *EXAM_COLUMNS).agg(
        F.min("row_no").alias("first_row_no"), F.count(F.lit(1)).alias("copies")
    )
    return groups.where(F.col("copies") >= 2).select("workbook_id", "first_row_no", "cod_unic_candidat", "copies")


def errata_changes(clean: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Rows a later workbook of the same session re-issues for a candidate, with the final average
    and status of the candidate's first row in the earliest workbook of that session.

    Only sessions the manifest lists under more than one workbook can hold late rows, so other
    sessions are dropped by a broadcast semi join before any shuffle.
    """
    multi = workbooks.groupBy("exam_session").agg(F.count(F.lit(1)).alias("_w")).where(F.col("_w") > 1).select("exam_session")
    rows = clean.join(F.broadcast(multi), "exam_session", "left_semi")
    firsts = rows.groupBy("exam_session", "cod_unic_candidat").agg(
        F.min("load_ord").alias("_first_load"),
        F.min_by(F.struct("medie", "status"), ORDER).alias("_old"),
    )
    late = rows.join(firsts, ["exam_session", "cod_unic_candidat"], "inner").where(
        F.col("load_ord") > F.col("_first_load")
    )
    return late.select(
        "workbook_id",
        "row_no",
        F.col("cod_unic_candidat").alias("candidate_id"),
        "exam_session",
        F.col("_old.medie").alias("old_final_average"),
        F.col("_old.status").alias("old_status"),
        F.col("medie").alias("new_final_average"),
        F.col("status").alias("new_status"),
    )


def with_year(clean: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Clean rows with their workbook's exam year (broadcast manifest, no shuffle)."""
    return clean.join(F.broadcast(workbooks.select("workbook_id", "exam_year")), "workbook_id", "inner")


def _june():
    return F.col("exam_session").startswith(JUNE_PREFIX)


def _resit():
    return F.col("exam_session").startswith(RESIT_PREFIX)


def session_overlap(clean: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Per exam year: candidates with a June row, with a resit row, and with both."""
    per = (
        with_year(clean, workbooks)
        .groupBy("exam_year", "cod_unic_candidat")
        .agg(F.max(_june()).alias("j"), F.max(_resit()).alias("r"))
    )
    return per.groupBy("exam_year").agg(
        F.count_if(F.col("j")).cast("long").alias("june"),
        F.count_if(F.col("r")).cast("long").alias("resit"),
        F.count_if(F.col("j") & F.col("r")).cast("long").alias("june_and_resit"),
    )


def june_resit_transitions(clean: DataFrame, workbooks: DataFrame) -> DataFrame:
    """For candidates with June and resit rows in one year: final status of the last June row
    against that of the last resit row, counted per year and pair."""
    rows = with_year(clean, workbooks)
    per = rows.groupBy("exam_year", "cod_unic_candidat").agg(
        F.max_by(F.when(_june(), F.struct("status")), F.when(_june(), F.col(ORDER))).alias("j"),
        F.max_by(F.when(_resit(), F.struct("status")), F.when(_resit(), F.col(ORDER))).alias("r"),
    )
    both = per.where(F.col("j").isNotNull() & F.col("r").isNotNull())
    return both.groupBy(
        "exam_year", F.col("j.status").alias("june_status"), F.col("r.status").alias("resit_status")
    ).agg(F.count(F.lit(1)).alias("candidates"))


def candidate_session_history(clean: DataFrame) -> DataFrame:
    """Per candidate: distinct sessions in order of first load, result rows, and whether any row
    passed. Rows are first reduced per (candidate, session), so each list holds at most one
    entry per session label."""
    per_session = clean.groupBy("cod_unic_candidat", "exam_session").agg(
        F.min("load_ord").alias("_first"),
        F.count(F.lit(1)).alias("_n"),
        F.max(F.col("status") == F.lit(PASSED)).alias("_passed"),
    )
    per = per_session.groupBy("cod_unic_candidat").agg(
        F.sort_array(F.collect_list(F.struct("_first", "exam_session"))).alias("_s"),
        F.sum("_n").cast("long").alias("results"),
        F.coalesce(F.max("_passed"), F.lit(False)).alias("passed_any"),
    )
    return per.select(
        F.col("cod_unic_candidat").alias("candidate_id"),
        F.transform("_s", lambda x: x["exam_session"]).alias("sessions"),
        "results",
        "passed_any",
    )


def candidates_per_school_session(clean: DataFrame) -> DataFrame:
    """Distinct candidates and rows per school code written on the row and session."""
    per_candidate = clean.groupBy("unitate_siiir", "exam_session", "cod_unic_candidat").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_candidate.groupBy("unitate_siiir", "exam_session").agg(
        F.count(F.lit(1)).alias("candidates"), F.sum("_n").cast("long").alias("n_rows")
    ).withColumnRenamed("unitate_siiir", "siiir_code").select("siiir_code", "exam_session", "candidates", "n_rows")


def approx_distinct_candidates_by_school(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per school code: HyperLogLog estimate of distinct candidates (relative sd ``rsd``), merged
    from per-task sketches, so a hot school costs one sketch per task. A sketch grows with what it
    counts, so many small schools take little memory."""
    registers = math.ceil(2 * math.log2(1.04 / rsd))  # as a power of two
    return clean.groupBy(F.col("unitate_siiir").alias("siiir_code")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("cod_unic_candidat", registers)).cast("double").alias("approx_candidates")
    )



# DuckDB SQL that states the result over the source views, on top of the clean rows of
# ``notaflow.operators.clean.CLEAN_ROWS_SQL``; the tests compare each profile with it.
def _on_clean(select: str) -> str:
    from notaflow.operators.clean import CLEAN_ROWS_SQL

    return CLEAN_ROWS_SQL + " " + select


def _on_tagged(select: str) -> str:
    from notaflow.operators.clean import UNION_SESSIONS_SQL

    return UNION_SESSIONS_SQL + " " + select


UNPIVOT_SUBJECTS_SQL = _on_clean(
    " UNION ALL ".join(
        f"SELECT workbook_id, row_no, '{s}' AS exam_code, subiect_{s} AS subject_name FROM clean WHERE subiect_{s} IS NOT NULL"
        for s in SLOTS
    )
)
RESIDENCY_CONFLICTS_SQL = _on_clean(
    "SELECT unitate_siiir AS siiir_code, count(DISTINCT mediu_candidat) AS n_areas, count(*) AS n_rows,"
    " arg_min([mediu_candidat], o)[1] AS first_area FROM clean WHERE unitate_siiir IS NOT NULL GROUP BY unitate_siiir"
    " HAVING count(DISTINCT mediu_candidat) > 1"
)
SCHOOL_CODE_CONFLICTS_SQL = _on_clean(
    "SELECT unitate_siiir AS siiir_code, count(DISTINCT unitate_sirues) AS n_sirues, count(*) AS n_rows,"
    " count(*) FILTER (WHERE unitate_sirues IS NULL) AS null_sirues FROM clean WHERE unitate_siiir IS NOT NULL"
    " GROUP BY unitate_siiir HAVING count(DISTINCT unitate_sirues) > 1"
)
CANDIDATE_ATTRIBUTE_DRIFT_SQL = _on_clean(
    "SELECT candidate_id, attribute, n_values FROM ("
    + " UNION ALL ".join(
        f"SELECT cod_unic_candidat AS candidate_id, '{a}' AS attribute, count(DISTINCT [{a}]) AS n_values"
        " FROM clean GROUP BY cod_unic_candidat"
        for a in DRIFT_ATTRIBUTES
    )
    + " UNION ALL SELECT cod_unic_candidat, 'specialization', count(DISTINCT [specializare, profil, fileira])"
    " FROM clean GROUP BY cod_unic_candidat) WHERE n_values > 1"
)
DUPLICATE_RESULT_ROWS_SQL = _on_tagged(
    "SELECT workbook_id, min(row_no) AS first_row_no, cod_unic_candidat, count(*) AS copies FROM tagged GROUP BY workbook_id, "
    + ", ".join(EXAM_COLUMNS)
    + " HAVING count(*) >= 2"
)
ERRATA_CHANGES_SQL = _on_clean(
    ", firsts AS (SELECT exam_session, cod_unic_candidat, min(load_ord) AS first_load, arg_min([medie], o)[1] AS old_avg,"
    " arg_min([status], o)[1] AS old_status FROM clean GROUP BY exam_session, cod_unic_candidat)"
    " SELECT c.workbook_id, c.row_no, c.cod_unic_candidat AS candidate_id, c.exam_session, f.old_avg AS old_final_average,"
    " f.old_status, c.medie AS new_final_average, c.status AS new_status FROM clean c JOIN firsts f"
    " ON c.exam_session = f.exam_session AND c.cod_unic_candidat = f.cod_unic_candidat WHERE c.load_ord > f.first_load"
)
_YEAR_ROWS = (
    "(SELECT c.*, w.exam_year, starts_with(c.exam_session, 'iunie_') AS j, starts_with(c.exam_session, 'sesiunea2_') AS r"
    " FROM clean c JOIN workbooks w ON c.workbook_id = w.workbook_id)"
)
SESSION_OVERLAP_SQL = _on_clean(
    "SELECT exam_year, count(*) FILTER (WHERE j) AS june, count(*) FILTER (WHERE r) AS resit,"
    " count(*) FILTER (WHERE j AND r) AS june_and_resit FROM (SELECT exam_year, cod_unic_candidat, bool_or(j) AS j,"
    f" bool_or(r) AS r FROM {_YEAR_ROWS} GROUP BY exam_year, cod_unic_candidat) GROUP BY exam_year"
)
JUNE_RESIT_TRANSITIONS_SQL = _on_clean(
    "SELECT exam_year, june_status, resit_status, count(*) AS candidates FROM (SELECT exam_year, cod_unic_candidat,"
    " arg_max([status], o) FILTER (WHERE j) AS js, arg_max([status], o) FILTER (WHERE r) AS rs"
    f" FROM {_YEAR_ROWS} GROUP BY exam_year, cod_unic_candidat) x, LATERAL (SELECT js[1] AS june_status, rs[1] AS resit_status)"
    " WHERE js IS NOT NULL AND rs IS NOT NULL GROUP BY exam_year, june_status, resit_status"
)
CANDIDATE_SESSION_HISTORY_SQL = _on_clean(
    "SELECT cod_unic_candidat AS candidate_id, list(exam_session ORDER BY first_load) AS sessions, sum(n) AS results,"
    " bool_or(passed) AS passed_any FROM (SELECT cod_unic_candidat, exam_session, min(load_ord) AS first_load,"
    " count(*) AS n, coalesce(bool_or(status = 'Promovat'), false) AS passed FROM clean GROUP BY cod_unic_candidat,"
    " exam_session) GROUP BY cod_unic_candidat"
)
CANDIDATES_PER_SCHOOL_SESSION_SQL = _on_clean(
    "SELECT unitate_siiir AS siiir_code, exam_session, count(DISTINCT cod_unic_candidat) AS candidates, count(*) AS n_rows"
    " FROM clean GROUP BY unitate_siiir, exam_session"
)
