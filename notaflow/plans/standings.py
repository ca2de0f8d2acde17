"""Results in force, rankings, and outcomes per school of the candidate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notaflow.operators.joins import null_safe_on
from notaflow.plans.normalize import TABLES_SQL, Tables
from notaflow.plans.reports import PASSED, per_candidate
from notaflow.schema import SLOTS


def current_exam_results(results: DataFrame) -> DataFrame:
    """One row per candidate and session: the last one loaded, taken whole, so errata win."""
    last = Window.partitionBy("candidate_id", "exam_session").orderBy(F.desc("exam_result_id"))
    return results.withColumn("_n", F.row_number().over(last)).where("_n = 1").drop("_n")


def _places(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """1 plus the number of rows of the same keys with a higher average, per keys and average.

    Rows are counted per distinct average first, so a window never holds the rows of a session.
    """
    counts = rows.groupBy(*keys, "final_average").agg(F.count("*").alias("n"))
    higher = Window.partitionBy(*keys).orderBy(F.desc("final_average")).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(*keys, "final_average", (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).alias(name))


def session_ranking(t: Tables) -> DataFrame:
    """Places of all passed candidates by final average, in their session and in their school.

    Equal averages share a place. A candidate without a school code has no place in a school.
    """
    passed = current_exam_results(t.exam_results).where((F.col("final_status") == PASSED) & F.col("final_average").isNotNull())
    schools = t.candidates.select("candidate_id", "school_id").join(t.schools.select("school_id", "siiir_code"), "school_id")
    rows = passed.select("exam_session", "candidate_id", "final_average").join(schools.drop("school_id"), "candidate_id", "left")
    in_session = _places(rows, ["exam_session"], "place")
    in_school = _places(rows.where(F.col("siiir_code").isNotNull()), ["exam_session", "siiir_code"], "school_place")
    placed = rows.join(in_session, ["exam_session", "final_average"]).join(in_school, ["exam_session", "siiir_code", "final_average"], "left")
    return placed.select("exam_session", "candidate_id", "final_average", "siiir_code", "place", "school_place")


def appeal_outcomes_by_school(t: Tables) -> DataFrame:
    """Appeals per school of the candidate, and how many changed the grade."""

    def slots(condition: str):
        """How many slots of all results meet the condition; ``{}`` stands for the slot."""
        return F.sum(sum((F.when(F.expr(condition.format(s, s, s, s)), 1).otherwise(0) for s in SLOTS), F.lit(0)))

    regraded = "contest_{} = 'Da' AND contest_grade_{} BETWEEN 1 AND 10 AND "
    counts = {
        "appeals": slots("contest_{} = 'Da'"),
        "regraded": slots(regraded + "grade_{} IS NOT NULL"),
        "raised": slots(regraded + "contest_grade_{} > grade_{}"),
        "lowered": slots(regraded + "contest_grade_{} < grade_{}"),
    }
    per_school = per_candidate(t, (), ("school_id",), **counts).groupBy("school_id").agg(*(F.sum(c).alias(c) for c in counts))
    named = per_school.where("appeals > 0").join(t.schools.select("school_id", "siiir_code"), "school_id")
    changed = (F.col("raised") + F.col("lowered")) / F.col("appeals")
    return named.select("school_id", "siiir_code", *counts, changed.alias("changed_rate"))


def subject_pass_rates_by_school(t: Tables) -> DataFrame:
    """Results and passed papers per school of the candidate and compulsory subject."""
    passed = F.count_if(F.col("status_ec") == PASSED)
    per = per_candidate(t, ("subject_ec_id",), ("school_id",), _n=F.count("*"), _p=passed)
    counts = per.groupBy("school_id", F.col("subject_ec_id").alias("subject_id")).agg(F.sum("_n").alias("results"), F.sum("_p").alias("passed"))
    named = counts.join(t.schools.select("school_id", "siiir_code"), "school_id").join(t.exam_subjects.select("subject_id", "subject_name"), "subject_id")
    return named.select("school_id", "siiir_code", "subject_id", "subject_name", "results", "passed", (F.col("passed") / F.col("results")).alias("pass_rate"))


def school_value_added(t: Tables) -> DataFrame:
    """How far each school's final averages lie above what its specializations and sessions expect.

    A result is expected to have the mean of all results with its session and specialization.
    Results are summed per session, specialization and school first, so no hot group is ever
    gathered. Candidates without a school are left out before anything is averaged.
    """
    graded = current_exam_results(t.exam_results.select("exam_result_id", "candidate_id", "exam_session", "final_average")).where("final_average is not null")
    placed = graded.join(t.candidates.where("school_id is not null").select("candidate_id", "school_id", "specialization_id"), "candidate_id")
    peers = ["exam_session", "specialization_id"]
    sums = placed.groupBy(*peers, "school_id").agg(F.count("*").alias("n"), F.sum("final_average").alias("total"))
    means = sums.groupBy(*(F.col(c).alias(f"_{c}") for c in peers)).agg((F.sum("total") / F.sum("n")).alias("mean"))
    matched = sums.join(means, null_safe_on(sums, means, [(c, f"_{c}") for c in peers])).select("school_id", "n", "total", "mean")
    per = matched.groupBy("school_id").agg(F.sum("n").alias("results"), (F.sum("total") / F.sum("n")).alias("avg_final"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("expected_avg"))
    named = per.join(t.schools.select("school_id", "siiir_code"), "school_id")
    return named.select("school_id", "siiir_code", "results", "avg_final", "expected_avg", (F.col("avg_final") - F.col("expected_avg")).alias("value_added"))


RELEASED = ["exam_session", "siiir_code", "profile", "sex", "final_average", "final_status"]


def anonymous_results(t: Tables, fewest: int = 5) -> DataFrame:
    """Results in force without candidate codes, each like at least ``fewest`` - 1 others.

    Records are alike if session, school, profile and sex are equal. In smaller groups the school
    is withheld first; records that are still in a smaller group are left out. Rows are dealt and
    sorted by what they show, so their order tells nothing else.
    """
    current = current_exam_results(t.exam_results.select("exam_result_id", "candidate_id", "exam_session", "final_average", "final_status"))
    people = t.candidates.select("candidate_id", "sex", "school_id", "specialization_id")
    people = people.join(t.schools.select("school_id", "siiir_code"), "school_id", "left").join(t.specializations.select("specialization_id", "profile"), "specialization_id", "left")
    rows = current.join(people, "candidate_id", "left").select(*RELEASED)
    group = RELEASED[:4]

    def sized(df: DataFrame) -> DataFrame:
        counts = df.groupBy(*(F.col(c).alias(f"_{c}") for c in group)).agg(F.count("*").alias("alike"))
        return df.join(counts, null_safe_on(df, counts, [(c, f"_{c}") for c in group])).select(*RELEASED, "alike")

    withheld = sized(rows).withColumn("siiir_code", F.when(F.col("alike") >= fewest, F.col("siiir_code"))).select(*RELEASED)
    return sized(withheld).where(F.col("alike") >= fewest).select(*RELEASED).repartition(*RELEASED).sortWithinPartitions(*RELEASED)


# DuckDB SQL that states the results over the source views; the tests compare the jobs with it.
_CURRENT_SQL = TABLES_SQL + (
    ", current_results AS (SELECT * FROM exam_results WHERE exam_result_id IN"
    " (SELECT max(exam_result_id) FROM exam_results GROUP BY candidate_id, exam_session))"
)
CURRENT_EXAM_RESULTS_SQL = _CURRENT_SQL + " SELECT * FROM current_results"
SESSION_RANKING_SQL = _CURRENT_SQL + (
    " SELECT exam_session, candidate_id, final_average, siiir_code,"
    " rank() OVER (PARTITION BY exam_session ORDER BY final_average DESC) AS place,"
    " CASE WHEN siiir_code IS NOT NULL THEN rank() OVER (PARTITION BY exam_session, siiir_code ORDER BY final_average DESC) END AS school_place"
    " FROM current_results JOIN candidates USING (candidate_id) LEFT JOIN schools USING (school_id)"
    " WHERE final_status = 'Promovat' AND final_average IS NOT NULL"
)
APPEAL_OUTCOMES_BY_SCHOOL_SQL = TABLES_SQL + (
    ", appeals AS ("
    + " UNION ALL ".join(f"SELECT candidate_id, grade_{s} AS g, contest_grade_{s} AS a FROM exam_results WHERE contest_{s} = 'Da'" for s in SLOTS)
    + ") SELECT school_id, siiir_code, count(*) AS appeals, count(*) FILTER (a BETWEEN 1 AND 10 AND g IS NOT NULL) AS regraded,"
    " count(*) FILTER (a BETWEEN 1 AND 10 AND a > g) AS raised, count(*) FILTER (a BETWEEN 1 AND 10 AND a < g) AS lowered,"
    " count(*) FILTER (a BETWEEN 1 AND 10 AND a <> g) / count(*) AS changed_rate"
    " FROM appeals JOIN candidates USING (candidate_id) JOIN schools USING (school_id) GROUP BY school_id, siiir_code"
)
SUBJECT_PASS_RATES_BY_SCHOOL_SQL = TABLES_SQL + (
    " SELECT school_id, siiir_code, subject_id, subject_name, count(*) AS results, count(*) FILTER (status_ec = 'Promovat') AS passed,"
    " count(*) FILTER (status_ec = 'Promovat') / count(*) AS pass_rate FROM exam_results JOIN candidates USING (candidate_id)"
    " JOIN schools USING (school_id) JOIN exam_subjects ON subject_id = subject_ec_id GROUP BY ALL"
)
SCHOOL_VALUE_ADDED_SQL = _CURRENT_SQL + (
    ", graded AS (SELECT school_id, final_average AS got, avg(final_average) OVER (PARTITION BY exam_session, specialization_id) AS expected"
    " FROM current_results JOIN candidates USING (candidate_id) WHERE final_average IS NOT NULL AND school_id IS NOT NULL)"
    " SELECT school_id, siiir_code, count(*) AS results, avg(got) AS avg_final, avg(expected) AS expected_avg,"
    " avg(got) - avg(expected) AS value_added FROM graded JOIN schools USING (school_id) GROUP BY school_id, siiir_code"
)
RELEASE_ANONYMOUS_RESULTS_SQL = _CURRENT_SQL + (
    ", records AS (SELECT exam_session, siiir_code, profile, sex, final_average, final_status FROM current_results"
    " LEFT JOIN candidates USING (candidate_id) LEFT JOIN schools USING (school_id) LEFT JOIN specializations USING (specialization_id))"
    ", withheld AS (SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY exam_session, siiir_code, profile, sex) >= 5"
    " THEN siiir_code END AS siiir_code) FROM records)"
    " SELECT * FROM withheld QUALIFY count(*) OVER (PARTITION BY exam_session, siiir_code, profile, sex) >= 5"
)
