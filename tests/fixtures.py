"""Small hand-built source tables with the oddities a load must handle.

All values are made up for the tests: six result rows over two sessions, with stray white
space, blanks, sentinels, a repeated row, a candidate who changes school and a typographic
quote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from notaflow.schema import EXAM_COLUMNS, EXAM_ROWS_SCHEMA, RESIT_ROWS_SCHEMA, WORKBOOKS_SCHEMA

SESSION_1 = "iunie_2025"
SESSION_2 = "sesiunea2_2025"

# cod, siiir, sirues, mediu, (spec, profile, track), clasa, subjects ea..ed, grades ea..ed, medie, status
_ROWS = [
    (1, 2, 101, "0012", "007", "URBAN", ("Mate", "Real", "Teoretică"), "  ", (" Română ", None, "Istorie", "Fizică"), (9.5, None, 8.0, -2.0), None, "Absent"),
    (1, 3, 102, "0012", "008", "RURAL", ("Mate", "Real", "Teoretică"), "XII A", ("Română", "Maghiară", "Matematică", "Istorie"), (7.0, 8.0, 6.5, 9.0), 7.62, "Promovat"),
    (1, 4, 103, "0034", "", "RURAL", ("Filologie", "Uman", ""), "XII „B”", ("Română", None, "Istorie", "Fizică"), (-1.0, None, 4.0, 5.0), None, "Eliminat"),
    (2, 2, 101, "0056", "009", "URBAN", ("Mate", "Real", "Teoretică"), "XII C", ("Română", None, "Istorie", "Biologie"), (9.5, None, 8.0, 7.0), 8.16, "Promovat"),
    (2, 3, 104, "0034", "010", "URBAN", ("Filologie", "Uman", ""), "XII D", ("Română", None, "Istorie", "Biologie"), (5.0, None, 3.0, 6.0), None, "Nepromovat"),
    (2, 4, 104, "0034", "010", "URBAN", ("Filologie", "Uman", ""), "XII D", ("Română", None, "Istorie", "Biologie"), (5.0, None, 3.0, 6.0), None, "Nepromovat"),
]


def _record(r) -> dict:
    wb, row_no, cod, siiir, sirues, mediu, spec, clasa, subjects, grades, medie, status = r
    rec = {c: None for c in EXAM_COLUMNS}
    rec.update(
        workbook_id=wb,
        row_no=row_no,
        cod_unic_candidat=cod,
        unitate_siiir=siiir,
        unitate_sirues=sirues,
        mediu_candidat=mediu,
        specializare=spec[0],
        profil=spec[1],
        fileira=spec[2],
        clasa=clasa,
        medie=medie,
        status=status,
    )
    for s, subj, g in zip(("ea", "eb", "ec", "ed"), subjects, grades):
        rec[f"subiect_{s}"] = subj
        rec[f"nota_{s}"] = g
    return rec


def golden_sources(spark: SparkSession, rows=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(workbooks, exam_rows, resit_rows): session 1 in exam_rows, session 2 in resit_rows."""
    rows = _ROWS if rows is None else rows
    published = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    workbooks = spark.createDataFrame(
        [(1, SESSION_1, 2025, 1, "a.xlsx", "Sheet1", published), (2, SESSION_2, 2025, 2, "b.xlsx", "Sheet1", published)],
        WORKBOOKS_SCHEMA,
    )
    recs = [_record(r) for r in rows]
    exam = spark.createDataFrame(
        [tuple(rec.get(f.name) for f in EXAM_ROWS_SCHEMA.fields) for rec in recs if rec["workbook_id"] == 1], EXAM_ROWS_SCHEMA
    )
    resit = spark.createDataFrame(
        [tuple(rec.get(f.name) for f in RESIT_ROWS_SCHEMA.fields) for rec in recs if rec["workbook_id"] == 2], RESIT_ROWS_SCHEMA
    )
    return workbooks, exam, resit


GOLDEN_ROWS = _ROWS
