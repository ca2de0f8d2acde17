"""Properties: white-space stripping agrees with Python's str.strip on arbitrary text, and the
hot paths plan without Python UDFs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from notaflow.functions.text import WHITESPACE, clean_text, strip_ws

_ALPHABET = st.sampled_from(list(WHITESPACE) + list("aȘț„”'\" x1"))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=_ALPHABET, max_size=12), min_size=200, max_size=200))
def test_strip_matches_python(spark, values):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [tuple(r) for r in df.select(strip_ws(F.col("v")), clean_text(F.col("v"))).collect()]
    assert got == [(v.strip(), v.strip() or None) for v in values]


def test_no_python_in_table_and_report_plans(spark, data_dir):
    from notaflow.jobs import reports, rows, tables

    folder = str(data_dir / "sf0.001")
    for job in (
        tables.build_exam_results,
        tables.build_candidates,
        rows.clean_exam_rows,
        rows.errata_changes,
        reports.pass_rate_by_school,
        reports.top_candidates_per_school,
    ):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__
