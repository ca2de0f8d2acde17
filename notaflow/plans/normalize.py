"""Normalize the clean rows into the five target tables.

Each builder takes the clean rows (with ``_ord``) and returns a lazy DataFrame in the target
schema; candidates and results first look at the rows' positions. Ids follow source order and are derived from ``_ord`` alone, so reruns give the same ids
whatever the partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaflow.operators.joins import null_safe_on
from notaflow.operators.keys import ORDER, assign_ids, first_appearance, first_rows, first_rows_in_place, number_rows
from notaflow.schema import SLOTS, SPEC, TABLE_NAMES

SPECIALIZATION_KEYS = ["specializare", "profil", "fileira"]


@dataclass(frozen=True)
class Tables:
    """The five normalized tables, in load order."""

    schools: DataFrame
    specializations: DataFrame
    exam_subjects: DataFrame
    candidates: DataFrame
    exam_results: DataFrame

    def items(self):
        return [(name, getattr(self, name)) for name in TABLE_NAMES]


def _select(df: DataFrame, table: str) -> DataFrame:
    return df.select(*SPEC[table].column_names)


def build_schools(clean: DataFrame) -> DataFrame:
    """One row per school code, taken whole from the code's first row; ids by first appearance."""
    firsts = first_rows(
        clean.select("unitate_siiir", "unitate_sirues", "mediu_candidat", ORDER), ["unitate_siiir"]
    )
    named = firsts.select(
        F.col("unitate_siiir").alias("siiir_code"),
        F.col("unitate_sirues").alias("sirues_code"),
        F.col("mediu_candidat").alias("residency_area"),
        ORDER,
    )
    return _select(assign_ids(named, "school_id", [ORDER]), "schools")


def build_specializations(clean: DataFrame) -> DataFrame:
    """Distinct (name, profile, track) triples, NULLs included; ids by first appearance."""
    firsts = first_appearance(clean, SPECIALIZATION_KEYS).select(
        F.col("specializare").alias("specialization_name"),
        F.col("profil").alias("profile"),
        F.col("fileira").alias("track"),
        ORDER,
    )
    return _select(assign_ids(firsts, "specialization_id", [ORDER]), "specializations")


def subject_rows(clean: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per clean row and slot actually sat: ``exam_code``, ``subject_name``."""
    stacked = clean.select(
        *extra,
        ORDER,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("slot_no"),
                        F.lit(s).alias("exam_code"),
                        F.col(f"subiect_{s}").alias("subject_name"),
                    )
                    for i, s in enumerate(SLOTS)
                ]
            )
        ).alias("s"),
    )
    return stacked.select(*extra, ORDER, "s.*").where(F.col("subject_name").isNotNull())


def build_exam_subjects(clean: DataFrame) -> DataFrame:
    """Distinct (slot, subject) pairs; ids ordered by slot first, then by first appearance."""
    firsts = first_appearance(subject_rows(clean), ["slot_no", "exam_code", "subject_name"])
    return _select(assign_ids(firsts, "subject_id", ["slot_no", ORDER]), "exam_subjects")


def build_candidates(clean: DataFrame, schools: DataFrame, specializations: DataFrame) -> DataFrame:
    """One row per candidate code, taken whole from the candidate's first row, with the school and
    specialization ids of that row. The specialization lookup matches NULL to NULL."""
    firsts = first_rows_in_place(
        clean.select(
            "cod_unic_candidat",
            "sex",
            "forma_invatamant",
            "clasa",
            "promotie",
            "limba_moderna",
            "unitate_siiir",
            *SPECIALIZATION_KEYS,
            ORDER,
        ),
        "cod_unic_candidat",
    )
    school_dim, spec_dim = schools.select("school_id", "siiir_code"), specializations
    with_school = firsts.join(school_dim, firsts["unitate_siiir"] == school_dim["siiir_code"], "left")
    pairs = list(zip(SPECIALIZATION_KEYS, ["specialization_name", "profile", "track"]))
    with_spec = with_school.join(spec_dim, null_safe_on(with_school, spec_dim, pairs), "left")
    return with_spec.select(
        F.col("cod_unic_candidat").alias("candidate_id"),
        F.col("sex"),
        F.col("forma_invatamant").alias("education_form"),
        F.col("clasa").alias("class"),
        F.col("promotie").alias("promotion_year"),
        F.col("limba_moderna").alias("modern_language"),
        school_dim["school_id"],
        spec_dim["specialization_id"],
    )


def lookup_subject_ids(clean: DataFrame, subjects: DataFrame) -> DataFrame:
    """Add ``subject_eX_id`` for the four slots from one subject dimension; NULL subject, NULL id."""
    out = clean
    for s in SLOTS:
        dim = subjects.where(F.col("exam_code") == s).select(
            F.col("subject_name").alias(f"_name_{s}"), F.col("subject_id").alias(f"subject_{s}_id")
        )
        out = out.join(dim, out[f"subiect_{s}"] == dim[f"_name_{s}"], "left").drop(f"_name_{s}")
    return out


def build_exam_results(clean: DataFrame, subjects: DataFrame) -> DataFrame:
    """One row per clean row, never deduplicated, ids 1..N in source order, four subject ids."""
    # Ids come first, so that counting rows for them reads one column and joins nothing.
    ided = lookup_subject_ids(number_rows(clean, "exam_result_id"), subjects)
    renamed = ided.select(
        "exam_result_id",
        F.col("cod_unic_candidat").alias("candidate_id"),
        *[f"subject_{s}_id" for s in SLOTS],
        "exam_session",
        *[F.col(f"nota_{s}").alias(f"grade_{s}") for s in SLOTS],
        *[f"status_{s}" for s in SLOTS],
        *[
            c
            for s in SLOTS
            for c in (
                F.col(f"contestatie_{s}").alias(f"contest_{s}"),
                F.col(f"nota_contestatie_{s}").alias(f"contest_grade_{s}"),
            )
        ],
        F.col("punctaj_digitale").alias("digital_score"),
        F.col("medie").alias("final_average"),
        F.col("status").alias("final_status"),
    )
    return _select(renamed, "exam_results")


def build_tables(clean: DataFrame) -> Tables:
    """All five tables from the clean rows, lazily."""
    schools = build_schools(clean)
    specializations = build_specializations(clean)
    subjects = build_exam_subjects(clean)
    candidates = build_candidates(clean, schools, specializations)
    results = build_exam_results(clean, subjects)
    return Tables(schools, specializations, subjects, candidates, results)


# DuckDB SQL that states the result for the five tables, on top of the clean rows. The tests run
# each BUILD_*_SQL over the source views and compare it with the builder above.
_SUBJECT_UNION = " UNION ALL ".join(
    f"SELECT {i} AS slot_no, '{s}' AS exam_code, subiect_{s} AS subject_name, o FROM clean WHERE subiect_{s} IS NOT NULL"
    for i, s in enumerate(SLOTS)
)
_SLOT_JOINS = " ".join(
    f"LEFT JOIN exam_subjects s_{s} ON s_{s}.exam_code = '{s}' AND s_{s}.subject_name = c.subiect_{s}" for s in SLOTS
)
_RESULT_VALUES = ", ".join(
    [f"s_{s}.subject_id AS subject_{s}_id" for s in SLOTS]
    + ["c.exam_session"]
    + [f"c.nota_{s} AS grade_{s}" for s in SLOTS]
    + [f"c.status_{s}" for s in SLOTS]
    + [x for s in SLOTS for x in (f"c.contestatie_{s} AS contest_{s}", f"c.nota_contestatie_{s} AS contest_grade_{s}")]
    + ["c.punctaj_digitale AS digital_score", "c.medie AS final_average", "c.status AS final_status"]
)


def _tables_sql() -> str:
    from notaflow.operators.clean import CLEAN_ROWS_SQL

    return (
        CLEAN_ROWS_SQL
        + ", schools AS (SELECT CAST(row_number() OVER (ORDER BY o) AS BIGINT) AS school_id, unitate_siiir AS siiir_code,"
        " unitate_sirues AS sirues_code, mediu_candidat AS residency_area FROM (SELECT *, row_number() OVER"
        " (PARTITION BY unitate_siiir ORDER BY o) AS rn FROM clean) WHERE rn = 1)"
        ", specializations AS (SELECT CAST(row_number() OVER (ORDER BY o) AS BIGINT) AS specialization_id,"
        " specializare AS specialization_name, profil AS profile, fileira AS track FROM (SELECT specializare, profil,"
        " fileira, min(o) AS o FROM clean GROUP BY specializare, profil, fileira))"
        ", subject_rows AS (" + _SUBJECT_UNION + ")"
        ", exam_subjects AS (SELECT CAST(row_number() OVER (ORDER BY slot_no, o) AS BIGINT) AS subject_id, exam_code,"
        " subject_name FROM (SELECT slot_no, exam_code, subject_name, min(o) AS o FROM subject_rows GROUP BY ALL))"
        ", candidates AS (SELECT f.cod_unic_candidat AS candidate_id, f.sex, f.forma_invatamant AS education_form,"
        ' f.clasa AS "class", f.promotie AS promotion_year, f.limba_moderna AS modern_language, s.school_id,'
        " sp.specialization_id FROM (SELECT *, row_number() OVER (PARTITION BY cod_unic_candidat ORDER BY o) AS rn"
        " FROM clean) f LEFT JOIN schools s ON f.unitate_siiir = s.siiir_code LEFT JOIN specializations sp ON"
        " f.specializare IS NOT DISTINCT FROM sp.specialization_name AND f.profil IS NOT DISTINCT FROM sp.profile"
        " AND f.fileira IS NOT DISTINCT FROM sp.track WHERE f.rn = 1)"
        ", exam_results AS (SELECT CAST(row_number() OVER (ORDER BY c.o) AS BIGINT) AS exam_result_id,"
        " c.cod_unic_candidat AS candidate_id, " + _RESULT_VALUES + " FROM clean c " + _SLOT_JOINS + ")"
    )


# WITH list defining clean, schools, specializations, exam_subjects, candidates, exam_results.
TABLES_SQL = _tables_sql()
BUILD_SCHOOLS_SQL = TABLES_SQL + " SELECT * FROM schools"
BUILD_SPECIALIZATIONS_SQL = TABLES_SQL + " SELECT * FROM specializations"
BUILD_EXAM_SUBJECTS_SQL = TABLES_SQL + " SELECT * FROM exam_subjects"
BUILD_CANDIDATES_SQL = TABLES_SQL + " SELECT * FROM candidates"
BUILD_EXAM_RESULTS_SQL = TABLES_SQL + " SELECT * FROM exam_results"
