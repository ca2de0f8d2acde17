"""Expiry and comparison of versions, merged spellings, quarantined rows and unread files."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from notaflow.jobs import inputs, reports, tables
from notaflow.operators import joins
from notaflow.sinks import publish
from notaflow.sources import digests


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


def test_unchanged_files_are_not_read_again(spark, folder, monkeypatch):
    first = inputs.fingerprint(spark, folder)
    monkeypatch.setattr(digests, "content_digest", lambda *_: pytest.fail("a known file was read"))
    assert inputs.fingerprint(spark, folder) == first
    digests._KNOWN.clear()  # as another application would start
    assert inputs.fingerprint(spark, folder) == first


def test_first_results_are_found_by_their_ids(spark, folder, capsys):
    reports.result_details(spark, folder).explain()
    assert "LessThanOrEqual(exam_result_id,10)" in capsys.readouterr().out


def test_resolved_keys_need_no_join(spark, folder):
    t = inputs.tables(spark, folder)
    keys = [joins.Reference("s", t.candidates, "school_id", t.schools, "school_id")]
    assert joins.orphan_counts(keys).first() == ("s", 0)
    assert joins._dangling(keys) == set()
    lost = t.schools.where("school_id <> 3")
    keys = [joins.Reference("s", t.candidates, "school_id", lost, "school_id")]
    assert joins.orphan_counts(keys).first().n == t.candidates.where("school_id = 3").count() > 0


def test_versions_expire_after_the_grace_period(spark, folder, tmp_path):
    root, start = str(tmp_path / "v"), datetime(2025, 1, 1)
    clean = inputs.clean(spark, folder).where("row_no < 60")
    versions = {publish.publish(spark, clean, root)[0]: start + timedelta(days=d) for d in (0, 10, 50)}
    names = list(versions)
    as_of = start + timedelta(days=75)  # superseded 65 and 25 days ago
    for _ in range(2):
        found = publish.expire_versions(spark, root, versions, as_of, timedelta(days=60)).collect()
        assert [(r.version, r.kept) for r in found] == list(zip(names, (False, True, True)))
    assert not (tmp_path / "v" / names[0]).exists() and not (tmp_path / "v" / names[1] / "clean_rows").exists()
    assert publish.read_version(spark, root, names[1]).exam_results.count() == clean.count()
    assert publish.newest_version(spark, root) == names[2]
    publish._PUBLISHED_HERE.clear()  # as another run would find them
    publish.expire_versions(spark, root, versions, as_of + timedelta(days=90), timedelta(days=60))
    assert (tmp_path / "v" / names[1]).exists()
    assert {(r.version, r.deleted) for r in publish.retired_versions(spark, root).collect()} == {(names[0], True), (names[1], False)}


def test_merged_spellings_keep_every_use(spark, folder):
    t = inputs.tables(spark, folder)
    left = reports.merge_spelling_variants(spark, folder).collect()
    variants = [r for r in reports.dimension_spelling_variants(spark, folder).collect() if r.id != r.merge_into]
    assert variants and sum(r.merged for r in left) == len(variants)
    assert not {(r.table_name, r.id) for r in left} & {(r.table_name, r.id) for r in variants}
    assert sum(r.uses for r in left if r.table_name == "specializations") == t.candidates.count()
    assert sum(r.uses for r in left if r.table_name == "exam_subjects") == t.exam_results.select(sum(F.col(f"subject_{s}_id").isNotNull().cast("int") for s in ("ea", "eb", "ec", "ed")).alias("n")).agg(F.sum("n")).first()[0]


def test_quarantine_accounts_for_every_row(spark, data_dir):
    folder = str(data_dir / "odd")
    rows = tables.load_with_quarantine(spark, folder).collect()
    broken = Counter((r.table_name, r.workbook_id, r.row_no, rule) for r in rows for rule in r.broken_rules or ())
    from notaflow.jobs.rows import validate_raw_rows

    assert broken and broken == Counter(tuple(r) for r in validate_raw_rows(spark, folder).collect())
    assert all((r.exam_result_id is None) != (r.broken_rules is None) for r in rows)
    ids = sorted(r.exam_result_id for r in rows if r.exam_result_id)
    assert ids == list(range(1, len(ids) + 1))
    assert len(rows) == sum(spark.read.parquet(f"{folder}/{t}.parquet").count() for t in ("exam_rows", "resit_rows"))


def test_stored_clean_rows_are_not_written_again(spark, folder, tmp_path, monkeypatch):
    from notaflow.jobs import inputs
    from notaflow.sinks import publish

    clean = inputs.clean(spark, folder)
    monkeypatch.setattr(publish, "write_clean_rows", None)
    _, tables = publish.publish(spark, clean, str(tmp_path / "published"), stored=True)
    assert tables.exam_results.count() == clean.count()
