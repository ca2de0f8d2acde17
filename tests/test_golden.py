"""The six hand-worked rows: every table and validation query against results worked by hand."""

from __future__ import annotations

import pytest

from fixtures import golden_sources
from notaflow.operators.clean import clean_rows, sentinel_counts, union_sessions
from notaflow.plans.normalize import build_tables


@pytest.fixture(scope="module")
def golden(spark):
    wb, exam, resit = golden_sources(spark)
    tagged = union_sessions(wb, exam, resit)
    return tagged, build_tables(clean_rows(tagged))


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()] if cols else [tuple(r) for r in df.collect()]


def test_schools_first_row_wins_with_nulls(golden):
    _, t = golden
    assert sorted(rows(t.schools)) == [(1, "0012", "007", "URBAN"), (2, "0034", None, "RURAL"), (3, "0056", "009", "URBAN")]


def test_specializations_by_first_appearance(golden):
    _, t = golden
    assert sorted(rows(t.specializations)) == [(1, "Mate", "Real", "Teoretică"), (2, "Filologie", "Uman", None)]


def test_subjects_slot_first(golden):
    _, t = golden
    assert sorted(rows(t.exam_subjects)) == [
        (1, "ea", "Română"),
        (2, "eb", "Maghiară"),
        (3, "ec", "Istorie"),
        (4, "ec", "Matematică"),
        (5, "ed", "Fizică"),
        (6, "ed", "Istorie"),
        (7, "ed", "Biologie"),
    ]


def test_candidates_from_first_row_null_safe(golden):
    _, t = golden
    got = sorted(rows(t.candidates, "candidate_id", "class", "school_id", "specialization_id"))
    assert got == [(101, None, 1, 1), (102, "XII A", 1, 1), (103, "XII „B”", 2, 2), (104, "XII D", 2, 2)]


def test_results_keep_repeated_rows(golden):
    _, t = golden
    got = sorted(rows(t.exam_results, "exam_result_id", "subject_ea_id", "subject_eb_id", "subject_ec_id", "subject_ed_id"))
    assert [g[1:] for g in got] == [(1, None, 3, 5), (1, 2, 4, 6), (1, None, 3, 5)] + [(1, None, 3, 7)] * 3
    assert [g[0] for g in got] == [1, 2, 3, 4, 5, 6]


def test_sentinels_counted_before_cleaning(golden):
    tagged, _ = golden
    assert dict(rows(sentinel_counts(tagged))) == {"nota_ea": 1, "nota_eb": 0, "nota_ec": 0, "nota_ed": 1}
