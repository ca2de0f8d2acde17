"""Edge and failure cases of the operators: ids under repartitioning, refused loads, literals,
statement batching, required codes, idempotent cleaning and the workbook scan."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixtures import GOLDEN_ROWS, golden_sources
from notaflow.operators.clean import clean_rows, union_sessions
from notaflow.plans.normalize import build_tables
from notaflow.schema import TEXT_COLUMNS
from notaflow.sinks.publish import newest_version, publish


def _clean(spark, rows=None):
    return clean_rows(union_sessions(*golden_sources(spark, rows)))


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_ids_do_not_depend_on_partitioning(spark, data_dir, parts):
    from notaflow.jobs.inputs import clean_from_source

    rows = clean_from_source(spark, str(data_dir / "odd"))
    base = build_tables(rows)
    again = build_tables(rows.repartition(parts, F.rand(7)))
    for (name, a), (_, b) in zip(base.items(), again.items()):
        assert bag(b) == bag(a), name
    for name, key in (("schools", "school_id"), ("specializations", "specialization_id"), ("exam_results", "exam_result_id")):
        ids = sorted(r[0] for r in getattr(base, name).select(key).collect())
        assert ids == list(range(1, len(ids) + 1)), name


def test_ids_follow_positions_without_moving_rows(spark):
    from notaflow.operators.keys import number_rows

    spread = [0, 1, 63, 64, 511, 512, 513, (3 << 40) + 2, (3 << 40) + 3, (1 << 62) + 575]
    for positions in (spread, [*range(2, 4000), *spread[7:]], [5, 5, 9]):
        rows = spark.createDataFrame([(p, f"r{p}") for p in positions], "_ord long, name string").repartition(3, "name")
        numbered = number_rows(rows, "id")
        assert [(r.id, r._ord) for r in numbered.orderBy("id").collect()] == list(enumerate(sorted(positions), start=1))
        if len(positions) > 100:  # only repeated positions need the rows sorted
            assert "row_number" not in numbered._jdf.queryExecution().optimizedPlan().toString()


def test_candidates_keep_their_first_row_when_positions_repeat(spark):
    from notaflow.operators.keys import first_rows_in_place

    rows = [(1, 7, "a"), (1, 9, "b"), (2, 8, "c"), (2, 12, "d"), (None, 11, "e"), (None, 13, "f")]
    df = spark.createDataFrame(rows, "k long, _ord long, v string")
    assert bag(first_rows_in_place(df, "k").select("v")) == [("a",), ("c",), ("e",)]
    tied = df.unionByName(spark.createDataFrame([(3, 7, "g"), (3, 7, "g")], df.schema))
    assert bag(first_rows_in_place(tied, "k").select("v")) == [("a",), ("c",), ("e",), ("g",)]


def test_null_candidate_code_fails_the_read(spark):
    bad = list(GOLDEN_ROWS)
    bad[0] = bad[0][:2] + (None,) + bad[0][3:]
    with pytest.raises(Exception, match="cod_unic_candidat is required"):
        union_sessions(*golden_sources(spark, bad)).collect()


def test_cleaning_twice_changes_nothing(spark, data_dir):
    from notaflow.jobs.inputs import tagged

    once = clean_rows(tagged(spark, str(data_dir / "odd")))
    assert bag(clean_rows(once)) == bag(once)
    blanks = once.agg(*[F.count_if(F.col(c) == "").alias(c) for c in TEXT_COLUMNS]).first()
    assert all(v == 0 for v in blanks)


def _tiny_xlsx(rows: list[tuple[int, list]]) -> bytes:
    """A one-sheet workbook with shared and inline strings, made up for the test."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    shared = ["Cod unic candidat", "Unitate (SIIIR)", "Clasa", "Observații", "N/A"]
    body = []
    for r, cells in rows:
        out = []
        for i, v in enumerate(cells):
            ref = f"{chr(65 + i)}{r}"
            if v is None:
                continue
            if isinstance(v, str) and v in shared:
                out.append(f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>')
            elif isinstance(v, str):
                out.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>')
            else:
                out.append(f'<c r="{ref}"><v>{v}</v></c>')
        body.append(f'<row r="{r}">{"".join(out)}</row>')
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId9"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}"><Relationship Id="rId9" Target="worksheets/data.xml" Type="{rel}/worksheet"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{sst}</sst>')
        zf.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(body)}</sheetData></worksheet>')
    return buf.getvalue()


def test_load_refuses_raw_rows_it_cannot_accept(spark, data_dir):
    from notaflow.jobs.inputs import RawRowsRejected, load

    with pytest.raises(RawRowsRejected, match="missing_school"):
        load(spark, str(data_dir / "odd"))


def test_session_split_reads_only_one_session(spark, tmp_path):
    from notaflow.sinks.partitioned import read_all, read_session, write_by_session

    t = build_tables(_clean(spark))
    path = str(tmp_path / "by_session")
    write_by_session(t.exam_results, path)
    june = read_session(spark, path, "iunie_2025")
    plan = june._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(exam_session" in plan and "iunie_2025" in plan
    assert bag(june) == bag(t.exam_results.where("exam_session = 'iunie_2025'"))
    assert bag(read_all(spark, path)) == bag(t.exam_results)


def test_rows_are_split_into_folders_without_a_sort(spark, tmp_path, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from notaflow.sinks.partitioned import OPEN_FILES_CONF, write_by_session

    written, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (written.append(int(spark.conf.get(OPEN_FILES_CONF))), write(self, path)))
    before = spark.conf.get(OPEN_FILES_CONF)
    write_by_session(build_tables(_clean(spark)).exam_results, str(tmp_path / "by_session"))
    assert len(written) == 1 and written[0] > 7  # a file for each workbook
    assert spark.conf.get(OPEN_FILES_CONF) == before
