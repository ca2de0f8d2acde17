"""Loads that keep state between runs: the streaming status counts and the incremental load,
on the hand-built rows written out as source files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixtures import golden_sources
from notaflow.jobs.inputs import clean
from notaflow.plans.normalize import build_tables
from notaflow.sinks.incremental import load_incrementally
from notaflow.sources.tables import read_workbooks, table_path
from notaflow.streaming import status_counts


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def source_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("sources")
    wb, exam, resit = golden_sources(spark)
    for name, df in (("workbooks", wb), ("exam_rows", exam), ("resit_rows", resit)):
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_stream_counts_equal_batch_and_survive_restart(spark, source_folder, tmp_path):
    state = str(tmp_path / "state")
    status_counts.run(spark, source_folder, state)
    first = bag(status_counts.latest_counts(spark, state, golden_sources(spark)[0]))
    status_counts.run(spark, source_folder, state)
    assert bag(status_counts.latest_counts(spark, state, golden_sources(spark)[0])) == first
    batch = clean(spark, source_folder).groupBy("exam_session", F.col("status").alias("final_status")).agg(F.count(F.lit(1)).alias("nr"))
    assert first == bag(batch)
    assert dict(((s, st), n) for s, st, n in first)[("sesiunea2_2025", "Nepromovat")] == 2


def test_stream_counts_rows_arriving_later_once(spark, tmp_path):
    folder = tmp_path / "arriving"
    wb, exam, resit = golden_sources(spark)
    wb.write.parquet(str(folder / "workbooks.parquet"))
    exam.where("row_no = 2").write.parquet(str(folder / "exam_rows.parquet"))
    resit.write.parquet(str(folder / "resit_rows.parquet"))
    state = str(tmp_path / "state")
    status_counts.run(spark, str(folder), state)
    before = dict(((s, st), n) for s, st, n in bag(status_counts.latest_counts(spark, state, golden_sources(spark)[0])))
    assert before[("iunie_2025", "Absent")] == 1 and ("iunie_2025", "Promovat") not in before
    # Late rows of the first session arrive as a new file in the same table folder.
    exam.where("row_no > 2").write.mode("append").parquet(str(folder / "exam_rows.parquet"))
    status_counts.run(spark, str(folder), state)
    status_counts.run(spark, str(folder), state)
    after = dict(((s, st), n) for s, st, n in bag(status_counts.latest_counts(spark, state, golden_sources(spark)[0])))
    assert after[("iunie_2025", "Promovat")] == 1 and after[("iunie_2025", "Eliminat")] == 1
    assert after[("iunie_2025", "Absent")] == 1 and after[("sesiunea2_2025", "Nepromovat")] == 2


def test_incremental_load_resumes_and_matches_full_load(spark, source_folder, tmp_path):
    rows = clean(spark, source_folder)
    workbooks = read_workbooks(spark, table_path(source_folder, "workbooks"))
    root = str(tmp_path / "incremental")
    after_one = load_incrementally(spark, rows, workbooks, root, stop_after=1)
    assert after_one.exam_results.count() == 3
    final = load_incrementally(spark, rows, workbooks, root)
    again = load_incrementally(spark, rows, workbooks, root)
    full = build_tables(rows)
    for name in ("schools", "specializations", "candidates"):
        assert bag(getattr(final, name)) == bag(getattr(full, name))
    keep = [c for c in full.exam_results.columns if not c.startswith("subject_")]
    assert bag(final.exam_results.select(*keep)) == bag(full.exam_results.select(*keep))
    # Subjects of the second workbook come after all subjects of the first.
    assert bag(final.exam_subjects) == [
        (1, "ea", "Română"),
        (2, "eb", "Maghiară"),
        (3, "ec", "Istorie"),
        (4, "ec", "Matematică"),
        (5, "ed", "Fizică"),
        (6, "ed", "Istorie"),
        (7, "ed", "Biologie"),
    ]
    assert bag(again.exam_subjects) == bag(final.exam_subjects)


def test_stream_starts_afresh_when_a_counted_file_changes(spark, tmp_path):
    folder, state = tmp_path / "replaced", str(tmp_path / "state")
    wb, exam, resit = golden_sources(spark)
    wb.write.parquet(str(folder / "workbooks.parquet"))
    resit.write.parquet(str(folder / "resit_rows.parquet"))
    exam.write.parquet(str(folder / "exam_rows.parquet"))
    full = sum(r.nr for r in status_counts.count_files(spark, str(folder), state).collect())
    assert sum(r.nr for r in status_counts.count_files(spark, str(folder), state).collect()) == full
    exam.where("row_no = 2").write.mode("overwrite").parquet(str(folder / "exam_rows.parquet"))
    now = sum(r.nr for r in status_counts.count_files(spark, str(folder), state).collect())
    assert now == exam.where("row_no = 2").count() + resit.count() < full


def test_rows_may_arrive_before_the_manifest_lists_their_workbook(spark, source_folder, tmp_path):
    state = str(tmp_path / "state")
    status_counts.run(spark, source_folder, state)
    wb = golden_sources(spark)[0]
    some = status_counts.latest_counts(spark, state, wb.where("workbook_id = 1"))
    every = status_counts.latest_counts(spark, state, wb)
    assert 0 < some.agg(F.sum("nr")).first()[0] < every.agg(F.sum("nr")).first()[0]


def test_reports_follow_a_changed_value_in_a_file_of_equal_size_and_time(spark, source_folder, tmp_path):
    import os
    import shutil

    from notaflow.jobs.reports import passed_grade_stats

    folder = tmp_path / "changing"
    shutil.copytree(source_folder, folder)
    before = passed_grade_stats(spark, str(folder)).first()
    file = next(p for p in (folder / "exam_rows.parquet").iterdir() if p.suffix == ".parquet" and spark.read.parquet(str(p)).where("status = 'Promovat'").count())
    size, times = file.stat().st_size, (file.stat().st_atime_ns, file.stat().st_mtime_ns)
    halved = spark.read.parquet(str(file)).withColumn("medie", F.col("medie") / 2)
    halved.coalesce(1).write.parquet(str(tmp_path / "halved"))
    shutil.copy(next((tmp_path / "halved").glob("part-*.parquet")), file)
    for crc in file.parent.glob(f".{file.name}.crc"):
        crc.unlink()
    os.utime(file, ns=times)
    assert abs(file.stat().st_size - size) < 200
    after = passed_grade_stats(spark, str(folder)).first()
    assert after.media_finala < before.media_finala


def test_ids_stay_unique_when_workbooks_are_loaded_out_of_order(spark, source_folder, tmp_path):
    rows = clean(spark, source_folder)
    workbooks = read_workbooks(spark, table_path(source_folder, "workbooks"))
    ids = [r.workbook_id for r in workbooks.orderBy(F.desc("load_ord")).collect()]
    root = str(tmp_path / "late")
    (tmp_path / "late" / "_loaded" / f"wb={ids[0]}-stopped").mkdir(parents=True)  # left by a stopped run
    for k in range(1, len(ids) + 1):
        tables = load_incrementally(spark, rows, workbooks.where(F.col("workbook_id").isin(ids[:k])), root)
    found = tables.exam_results
    assert found.count() == rows.count() == found.select("exam_result_id").distinct().count()


def test_validation_suite_reads_the_newest_published_version(spark, source_folder):
    from notaflow.jobs.inputs import load
    from notaflow.jobs.reports import run_validation_suite

    load(spark, source_folder)
    newest, _ = load(spark, source_folder)
    rows = run_validation_suite(spark, source_folder).collect()
    assert {r.version for r in rows} == {newest}
    assert len({r.query_name for r in rows}) == 10
