"""Load workbooks one at a time into append-only tables, resumable after a stop.

Layout under a root folder::

    <root>/<table>/wb=<workbook_id>-<attempt>/part-*.parquet   rows a workbook added
    <root>/_loaded/wb=<workbook_id>/part-*.json                 commit record, written last

A workbook's rows become part of the tables only when its commit record exists; the record
names the attempt folder that holds them and the largest ids so far. An attempt stopped before
its record is written leaves folders that no reader lists, so a restart simply loads that
workbook again into a new attempt folder.

Each workbook adds only what is new: dimension keys already present keep their row and id
(school code, specialization triple with NULL equal to NULL, slot and subject, candidate code);
new keys get ids after the current maximum in order of first appearance within the workbook,
new subjects ordered by slot first. Results are appended with ids continuing in row order.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from notaflow.operators.keys import ORDER, assign_ids
from notaflow.plans import normalize
from notaflow.plans.normalize import SPECIALIZATION_KEYS, Tables
from notaflow.schema import SPEC, TABLE_NAMES, spark_schema
from notaflow.sinks.publish import ConstraintViolation, write_clean_rows

LOADED = "_loaded"
ID_COLUMNS = {t: SPEC[t].key for t in TABLE_NAMES}


def loaded_workbooks(spark: SparkSession, root: str) -> list[dict]:
    """Commit records of the loaded workbooks (one small row per workbook of the manifest)."""
    try:
        rows = spark.read.schema("workbook_id long, attempt string, max_ids string, digest string").json(f"{root}/{LOADED}/*").collect()
    except AnalysisException:
        return []
    return [{"workbook_id": r.workbook_id, "attempt": r.attempt, "max_ids": json.loads(r.max_ids), "digest": r.digest} for r in rows]


def current_tables(spark: SparkSession, root: str, loaded: list[dict]) -> Tables:
    """The tables as the committed workbooks built them (empty before the first)."""
    out = []
    for name in TABLE_NAMES:
        paths = [f"{root}/{name}/{rec['attempt']}" for rec in loaded]
        if paths:
            out.append(spark.read.schema(spark_schema(name)).parquet(*paths))
        else:
            out.append(spark.createDataFrame([], spark_schema(name)))
    return Tables(*out)


def _after(df: DataFrame, id_col: str, start: int, order_cols: list[str]) -> DataFrame:
    ided = assign_ids(df, id_col, order_cols)
    return ided.withColumn(id_col, F.col(id_col) + F.lit(start))


def dimension_additions(clean: DataFrame, current: Tables, max_ids: dict) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The schools, specializations and subjects one workbook's clean rows add."""
    schools_now = current.schools.select("siiir_code")
    firsts = normalize.first_rows(clean.select("unitate_siiir", "unitate_sirues", "mediu_candidat", ORDER), ["unitate_siiir"])
    new_schools = firsts.join(schools_now, firsts["unitate_siiir"].eqNullSafe(schools_now["siiir_code"]), "left_anti").select(
        F.col("unitate_siiir").alias("siiir_code"),
        F.col("unitate_sirues").alias("sirues_code"),
        F.col("mediu_candidat").alias("residency_area"),
        ORDER,
    )
    schools = _after(new_schools, "school_id", max_ids["schools"], [ORDER]).select(*SPEC["schools"].column_names)

    specs_now = current.specializations
    triples = normalize.first_appearance(clean, SPECIALIZATION_KEYS)
    pairs = list(zip(SPECIALIZATION_KEYS, ["specialization_name", "profile", "track"]))
    new_specs = triples.join(specs_now, normalize.null_safe_on(triples, specs_now, pairs), "left_anti").select(
        F.col("specializare").alias("specialization_name"), F.col("profil").alias("profile"), F.col("fileira").alias("track"), ORDER
    )
    specs = _after(new_specs, "specialization_id", max_ids["specializations"], [ORDER]).select(
        *SPEC["specializations"].column_names
    )

    subjects_now = current.exam_subjects.select("exam_code", "subject_name")
    pairs_seen = normalize.first_appearance(normalize.subject_rows(clean), ["slot_no", "exam_code", "subject_name"])
    new_subjects = pairs_seen.join(subjects_now, ["exam_code", "subject_name"], "left_anti")
    subjects = _after(new_subjects, "subject_id", max_ids["exam_subjects"], ["slot_no", ORDER]).select(
        *SPEC["exam_subjects"].column_names
    )

    return schools, specs, subjects


def entity_additions(clean: DataFrame, current: Tables, dims: tuple[DataFrame, DataFrame, DataFrame], max_ids: dict):
    """The candidates and results one workbook adds, looked up in the committed and the new
    (already written) dimensions."""
    schools, specs, subjects = dims
    all_schools = current.schools.unionByName(schools)
    all_specs = current.specializations.unionByName(specs)
    all_subjects = current.exam_subjects.unionByName(subjects)
    candidates_all = normalize.build_candidates(clean, all_schools, all_specs)
    candidates = candidates_all.join(current.candidates.select("candidate_id"), "candidate_id", "left_anti")
    results = normalize.build_exam_results(clean, all_subjects).withColumn(
        "exam_result_id", F.col("exam_result_id") + F.lit(max_ids["exam_results"])
    )
    return candidates, results


def _max_ids(current: dict, added: Tables) -> dict:
    """Largest ids after a workbook, from one small aggregate job over the additions."""
    names = [n for n in TABLE_NAMES if n != "candidates"]
    parts = [getattr(added, n).agg(F.max(ID_COLUMNS[n]).alias("m")).select(F.lit(n).alias("t"), "m") for n in names]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    out = dict(current)
    for r in union.collect():
        if r.m is not None:
            out[r.t] = max(out[r.t], int(r.m))
    return out


def gate_additions(current: Tables, added: Tables, workbook_id: int) -> None:
    """Check the tables a workbook would publish, touching the large tables only where they grow.

    Keys, NOT NULL and UNIQUE are checked on the additions alone: new ids start after the
    current maximum and new natural keys were anti-joined against the current ones, so they
    cannot collide with committed rows, which passed before. Foreign keys are checked for the
    new candidates and new results against the committed and new parents together; committed
    rows keep pointing at committed parents, which are never removed.
    """
    from notaflow.operators.checks import check_foreign_keys, check_not_null, check_primary_keys, check_unique_siiir

    union = Tables(*[a.unionByName(b) for (_, a), (_, b) in zip(current.items(), added.items())])
    fk_view = Tables(union.schools, union.specializations, union.exam_subjects, union.candidates, added.exam_results)
    fk_children = added.candidates
    checks = (
        check_primary_keys(added)
        .unionByName(check_not_null(added))
        .unionByName(check_unique_siiir(added))
        .unionByName(check_foreign_keys(fk_view, child_candidates=fk_children))
    )
    bad = checks.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.constraint_name}={r.violations}" for r in bad)
        raise ConstraintViolation(f"workbook {workbook_id} not loaded: {detail}")


def load_workbook(spark: SparkSession, root: str, workbook_id: int, clean: DataFrame, loaded: list[dict], digest: str = "") -> dict:
    """Add one workbook: write its additions, check the resulting tables, then commit."""
    # Workbooks may have been loaded in any order, so the largest ids of all of them count.
    max_ids = {t: max([0, *(rec["max_ids"][t] for rec in loaded)]) for t in TABLE_NAMES if t != "candidates"}
    current = current_tables(spark, root, loaded)
    attempt = f"wb={workbook_id}-{uuid.uuid4().hex[:12]}"

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{root}/{name}/{attempt}"
        df.write.mode("error").parquet(path)
        return spark.read.schema(spark_schema(name)).parquet(path)

    # Dimensions are written first, so the lookups of candidates and results read them back
    # instead of computing them again.
    dims = tuple(
        write(name, df) for name, df in zip(("schools", "specializations", "exam_subjects"), dimension_additions(clean, current, max_ids))
    )
    candidates, results = entity_additions(clean, current, dims, max_ids)
    added = Tables(*dims, write("candidates", candidates), write("exam_results", results))
    gate_additions(current, added, workbook_id)
    record = {"workbook_id": workbook_id, "attempt": attempt, "max_ids": json.dumps(_max_ids(max_ids, added)), "digest": digest}
    spark.createDataFrame([record], "workbook_id long, attempt string, max_ids string, digest string").coalesce(1).write.mode(
        "error"
    ).json(f"{root}/{LOADED}/{attempt}")  # a name of its own: what a stopped run left is not in the way
    return record | {"max_ids": json.loads(record["max_ids"])}


def load_incrementally(
    spark: SparkSession, clean: DataFrame, workbooks: DataFrame, root: str, stop_after: int | None = None, digests: dict[int, str] | None = None
) -> Tables:
    """Load every not yet loaded workbook in load order; ``stop_after`` stops after that many
    workbooks in this call, as an interrupted run would. ``digests`` are kept with each workbook's record. Returns the
    tables after the call."""
    manifest = workbooks.select("workbook_id", "load_ord").orderBy("load_ord").collect()
    by_ord = {r.workbook_id: r.load_ord for r in manifest}
    staged = None
    loaded = sorted(loaded_workbooks(spark, root), key=lambda rec: by_ord.get(rec["workbook_id"], 0))
    done = {rec["workbook_id"] for rec in loaded}
    count = 0
    for wb in manifest:
        if wb.workbook_id in done:
            continue
        if stop_after is not None and count >= stop_after:
            break
        if staged is None:
            staged = write_clean_rows(clean, f"{root}/clean_rows/{uuid.uuid4().hex[:12]}")
        # The filter on the partition column reads only this workbook's folder.
        rows = staged.where((F.col("load_ord") == F.lit(wb.load_ord)) & (F.col("workbook_id") == F.lit(wb.workbook_id)))
        loaded.append(load_workbook(spark, root, wb.workbook_id, rows, loaded, (digests or {}).get(wb.workbook_id, "")))
        count += 1
    return current_tables(spark, root, loaded)

