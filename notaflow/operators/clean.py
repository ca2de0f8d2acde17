"""Ingest and cleaning: tag the raw rows with their session, align both layouts, clean cells.

Row order is kept explicitly as the packed ``_ord`` column (load order, then sheet row); no
operator relies on the physical order of a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notaflow.functions.text import WHITESPACE, clean_text, nan_to_null, strip_ws
from notaflow.operators.keys import ORDER, packed_order
from notaflow.schema import (
    DOUBLE_COLUMNS,
    EXAM_COLUMNS,
    GRADE_COLUMNS,
    GRADE_SENTINELS,
    ROW_COLUMNS,
    TEXT_COLUMNS,
)

# Columns read from the manifest onto every row.
MANIFEST_COLUMNS = ("workbook_id", "exam_session", "load_ord")


def required(c: str, message: str) -> Column:
    """The column itself, or a failed job when it is NULL."""
    return F.when(F.col(c).isNotNull(), F.col(c)).otherwise(F.raise_error(F.lit(message)))


def align_layouts(*row_tables: DataFrame) -> DataFrame:
    """Append row tables by column name; a column one layout lacks becomes NULL, extra ones drop."""
    wanted = ["workbook_id", "row_no", *EXAM_COLUMNS]
    aligned = None
    for t in row_tables:
        part = t.select(*[c for c in wanted if c in t.columns])
        aligned = part if aligned is None else aligned.unionByName(part, allowMissingColumns=True)
    return aligned.select(*wanted)


def tag_sessions(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Add each row's session and load order; rows of workbooks missing from the manifest drop.

    The manifest has one row per source file, so it is broadcast and the rows never shuffle.
    """
    manifest = F.broadcast(workbooks.select(*MANIFEST_COLUMNS))
    return rows.join(manifest, "workbook_id", "inner")


def union_sessions(workbooks: DataFrame, exam_rows: DataFrame, resit_rows: DataFrame) -> DataFrame:
    """Tagged raw rows of every workbook in the manifest, values untouched.

    Carries ``_ord`` (load order and sheet row packed into one long) after the named columns.
    A NULL candidate code fails the job.
    """
    tagged = tag_sessions(align_layouts(exam_rows, resit_rows), workbooks)
    cols = [
        required("cod_unic_candidat", "cod_unic_candidat is required").alias(c)
        if c == "cod_unic_candidat"
        else F.col(c)
        for c in ROW_COLUMNS
    ]
    return tagged.select(*cols, packed_order(F.col("load_ord"), F.col("row_no")).alias(ORDER))


def clean_rows(tagged: DataFrame) -> DataFrame:
    """Strip white space from every text cell and turn blanks into NULL; NaN becomes NULL in every
    double column and the grade sentinels become NULL in the four slot grades. One output row per
    input row, same columns. Cleaning twice changes nothing."""
    out = []
    for c in tagged.columns:
        if c in TEXT_COLUMNS:
            out.append(clean_text(F.col(c)).alias(c))
        elif c in GRADE_COLUMNS:
            out.append(F.when(~F.col(c).isin(*GRADE_SENTINELS) & ~F.isnan(c), F.col(c)).alias(c))
        elif c in DOUBLE_COLUMNS:
            out.append(nan_to_null(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return tagged.select(*out)


def sentinel_counts(tagged: DataFrame) -> DataFrame:
    """Per slot grade column: how many raw cells hold -1 or -2 (NULL and NaN do not count)."""
    counts = tagged.agg(
        *[F.count_if(F.col(c).isin(*GRADE_SENTINELS)).alias(c) for c in GRADE_COLUMNS]
    )
    return counts.unpivot([], list(GRADE_COLUMNS), "column_name", "n").select(
        "column_name", F.col("n").cast("long").alias("n")
    )


def cleaning_report(tagged: DataFrame) -> DataFrame:
    """Per raw text column: cells NULL before cleaning, non-NULL cells that stripping changes and
    non-NULL cells that become NULL. One pass over the rows, then a four-way unpivot."""
    cols = [c for c in TEXT_COLUMNS]
    aggs = []
    for c in cols:
        v = F.col(c)
        stripped = strip_ws(v)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__raw_nulls"),
            F.count_if(v.isNotNull() & (stripped != v)).alias(f"{c}__trimmed"),
            F.count_if(v.isNotNull() & (stripped == F.lit(""))).alias(f"{c}__blanked"),
        ]
    wide = tagged.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__raw_nulls").cast("long").alias("raw_nulls"),
                    F.col(f"{c}__trimmed").cast("long").alias("trimmed"),
                    F.col(f"{c}__blanked").cast("long").alias("blanked"),
                )
                for c in cols
            ]
        )
    )
    return wide.select(stacked.alias("r")).select("r.*")


# Rules a raw row must meet before a load may proceed.
RULES = ("unknown_workbook", "missing_candidate", "missing_school")


def with_broken_rules(workbooks: DataFrame, rows: DataFrame) -> DataFrame:
    """Raw rows with ``broken_rules``: the names of the rules each breaks, in alphabetical order.

    Workbook membership is a broadcast left join against the manifest, so the rows never shuffle.
    """
    known = F.broadcast(workbooks.select("workbook_id").distinct().withColumn("_known", F.lit(True)))
    broken = F.array(
        F.when(F.col("cod_unic_candidat").isNull(), F.lit("missing_candidate")),
        F.when(clean_text(F.col("unitate_siiir")).isNull(), F.lit("missing_school")),
        F.when(F.col("_known").isNull(), F.lit("unknown_workbook")),
    )
    return rows.join(known, "workbook_id", "left").select(*rows.columns, F.filter(broken, lambda r: r.isNotNull()).alias("broken_rules"))


def validate_raw_rows(workbooks: DataFrame, exam_rows: DataFrame, resit_rows: DataFrame) -> DataFrame:
    """One row per raw row and broken rule: unknown workbook, NULL candidate code, NULL or blank
    school code. Empty when the load may proceed."""
    parts = [
        with_broken_rules(workbooks, t.select("workbook_id", "row_no", "cod_unic_candidat", "unitate_siiir")).select(
            F.lit(name).alias("table_name"), "workbook_id", "row_no", F.explode("broken_rules").alias("rule")
        )
        for name, t in (("exam_rows", exam_rows), ("resit_rows", resit_rows))
    ]
    return parts[0].unionByName(parts[1])


# DuckDB SQL that states the result over the views workbooks, exam_rows and resit_rows, used by the
# tests to check the jobs above. UNION_SESSIONS_SQL and CLEAN_ROWS_SQL are WITH lists defining
# ``tagged`` and ``clean`` (with ``o``, the packed row order); other queries append to them.


def _sql_text(c: str) -> str:
    return f"NULLIF(trim({c}, '{WHITESPACE}'), '') AS {c}"


def _sql_double(c: str) -> str:
    # NaN is tested on the text form: DuckDB folds isnan() to false from Parquet statistics.
    nan = f"CAST({c} AS VARCHAR) IN ('nan', '-nan')"
    if c in GRADE_COLUMNS:
        return f"CASE WHEN {nan} OR {c} IN (-1, -2) THEN NULL ELSE {c} END AS {c}"
    return f"CASE WHEN {nan} THEN NULL ELSE {c} END AS {c}"


def _sql_exam_select(available: set[str]) -> str:
    return ", ".join(c if c in available else f"CAST(NULL AS BIGINT) AS {c}" for c in EXAM_COLUMNS)



# Tagged rows: both layouts aligned by name and joined to the manifest, with the packed order.
UNION_SESSIONS_SQL = (
    "WITH raw AS (SELECT workbook_id, row_no, "
    + _sql_exam_select(set(EXAM_COLUMNS))
    + " FROM exam_rows UNION ALL SELECT workbook_id, row_no, "
    + _sql_exam_select(set(EXAM_COLUMNS) - {"punctaj_digitale"})
    + " FROM resit_rows), tagged AS (SELECT r.workbook_id, r.row_no, w.exam_session, w.load_ord, "
    + ", ".join(f"r.{c}" for c in EXAM_COLUMNS)
    + ", w.load_ord * 1099511627776 + r.row_no AS o FROM raw r JOIN workbooks w ON r.workbook_id = w.workbook_id)"
)

# Clean rows on top of the tagged rows.
CLEAN_ROWS_SQL = (
    UNION_SESSIONS_SQL
    + ", clean AS (SELECT workbook_id, row_no, exam_session, load_ord, cod_unic_candidat, "
    + ", ".join(
        _sql_text(c) if c in TEXT_COLUMNS else _sql_double(c) if c in DOUBLE_COLUMNS else c
        for c in EXAM_COLUMNS
        if c != "cod_unic_candidat"
    )
    + ", o FROM tagged)"
)

SENTINEL_COUNTS_SQL = (
    UNION_SESSIONS_SQL
    + " "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IN (-1, -2)) AS BIGINT) AS n FROM tagged"
        for c in GRADE_COLUMNS
    )
)

UNION_SESSIONS_ROWS_SQL = UNION_SESSIONS_SQL + " SELECT " + ", ".join(ROW_COLUMNS) + " FROM tagged"
CLEAN_EXAM_ROWS_SQL = CLEAN_ROWS_SQL + " SELECT " + ", ".join(ROW_COLUMNS) + " FROM clean"
VALIDATE_RAW_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, workbook_id, row_no, rule FROM (SELECT workbook_id, row_no, unnest(list_filter(["
    f"CASE WHEN workbook_id NOT IN (SELECT workbook_id FROM workbooks) OR workbook_id IS NULL THEN 'unknown_workbook' END, "
    f"CASE WHEN cod_unic_candidat IS NULL THEN 'missing_candidate' END, "
    f"CASE WHEN NULLIF(trim(unitate_siiir, '{WHITESPACE}'), '') IS NULL THEN 'missing_school' END], lambda x: x IS NOT NULL)) AS rule"
    f" FROM {t})"
    for t in ("exam_rows", "resit_rows")
)
CLEANING_REPORT_SQL = UNION_SESSIONS_SQL + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS raw_nulls,"
    f" count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, '{WHITESPACE}') <> {c}) AS trimmed,"
    f" count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, '{WHITESPACE}') = '') AS blanked FROM tagged"
    for c in TEXT_COLUMNS
)
STREAM_STATUS_COUNTS_SQL = CLEAN_ROWS_SQL + (
    " SELECT exam_session, status AS final_status, count(*) AS nr FROM clean GROUP BY exam_session, status"
)
