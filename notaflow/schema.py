"""Column layouts of the raw exports and the target relational schema.

Everything that names an exam column, a target table or a constraint lives here, so the
operators stay generic and take column lists as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The four exam slots, in the order the ids of the subject dimension follow:
# ea Romanian, eb mother tongue, ec compulsory paper, ed elective paper.
SLOTS = ("ea", "eb", "ec", "ed")

# Raw exam columns shared by both row tables, in the order of the cleaned rows.
PERSON_COLUMNS = (
    "sex",
    "forma_invatamant",
    "clasa",
    "promotie",
    "limba_moderna",
    "unitate_siiir",
    "unitate_sirues",
    "mediu_candidat",
    "specializare",
    "profil",
    "fileira",
)
SUBJECT_COLUMNS = tuple(f"subiect_{s}" for s in SLOTS)
GRADE_COLUMNS = tuple(f"nota_{s}" for s in SLOTS)
STATUS_COLUMNS = tuple(f"status_{s}" for s in SLOTS)
APPEAL_COLUMNS = tuple(c for s in SLOTS for c in (f"contestatie_{s}", f"nota_contestatie_{s}"))

_STRING = T.StringType()
_DOUBLE = T.DoubleType()
_LONG = T.LongType()


def _exam_fields() -> list[T.StructField]:
    fields = [T.StructField("cod_unic_candidat", _LONG)]
    fields += [T.StructField(c, _STRING) for c in PERSON_COLUMNS + SUBJECT_COLUMNS]
    fields += [T.StructField(c, _DOUBLE) for c in GRADE_COLUMNS]
    fields += [T.StructField(c, _STRING) for c in STATUS_COLUMNS]
    for s in SLOTS:
        fields += [T.StructField(f"contestatie_{s}", _STRING), T.StructField(f"nota_contestatie_{s}", _DOUBLE)]
    fields += [
        T.StructField("punctaj_digitale", _LONG),
        T.StructField("medie", _DOUBLE),
        T.StructField("status", _STRING),
    ]
    return fields


EXAM_FIELDS = _exam_fields()
EXAM_COLUMNS = tuple(f.name for f in EXAM_FIELDS)

# Declared read schemas of the two row tables and the manifest. Column order differs between the
# two row tables; they are always aligned by name.
EXAM_ROWS_SCHEMA = T.StructType(
    [T.StructField("workbook_id", _LONG), T.StructField("row_no", _LONG)] + EXAM_FIELDS
)
RESIT_ROWS_SCHEMA = T.StructType(
    [T.StructField("workbook_id", _LONG), T.StructField("row_no", _LONG)]
    + [f for f in EXAM_FIELDS if f.name != "punctaj_digitale"]
    + [T.StructField("observatii", _STRING)]
)
WORKBOOKS_SCHEMA = T.StructType(
    [
        T.StructField("workbook_id", _LONG),
        T.StructField("exam_session", _STRING),
        T.StructField("exam_year", T.IntegerType()),
        T.StructField("load_ord", T.IntegerType()),
        T.StructField("path", _STRING),
        T.StructField("sheet_name", _STRING),
        T.StructField("published_at", T.TimestampType()),
    ]
)

# Columns of the tagged rows (union of both layouts plus the manifest's session and load order).
ROW_COLUMNS = ("workbook_id", "row_no", "exam_session", "load_ord") + EXAM_COLUMNS
TEXT_COLUMNS = tuple(f.name for f in EXAM_FIELDS if isinstance(f.dataType, T.StringType))
DOUBLE_COLUMNS = tuple(f.name for f in EXAM_FIELDS if isinstance(f.dataType, T.DoubleType))

# Grade values that mean "missing" in the four slot grades (not in appeal grades or the average).
GRADE_SENTINELS = (-1.0, -2.0)

# Original workbook headers of each raw column, as a spreadsheet export writes them.
WORKBOOK_HEADERS = {
    "cod_unic_candidat": "Cod unic candidat",
    "sex": "Sex",
    "forma_invatamant": "Forma de învățământ",
    "clasa": "Clasa",
    "promotie": "Promoție",
    "limba_moderna": "Limba modernă",
    "unitate_siiir": "Unitate (SIIIR)",
    "unitate_sirues": "Unitate (SIRUES)",
    "mediu_candidat": "Mediu candidat",
    "specializare": "Specializare",
    "profil": "Profil",
    "fileira": "Fileira",
    "subiect_ea": "Subiect ea",
    "subiect_eb": "Subiect eb",
    "subiect_ec": "Subiect ec",
    "subiect_ed": "Subiect ed",
    "nota_ea": "NOTA_EA",
    "nota_eb": "NOTA_EB",
    "nota_ec": "NOTA_EC",
    "nota_ed": "NOTA_ED",
    "status_ea": "STATUS_EA",
    "status_eb": "STATUS_EB",
    "status_ec": "STATUS_EC",
    "status_ed": "STATUS_ED",
    "contestatie_ea": "CONTESTATIE_EA",
    "contestatie_eb": "CONTESTATIE_EB",
    "contestatie_ec": "CONTESTATIE_EC",
    "contestatie_ed": "CONTESTATIE_ED",
    "nota_contestatie_ea": "NOTA_CONTESTATIE_EA",
    "nota_contestatie_eb": "NOTA_CONTESTATIE_EB",
    "nota_contestatie_ec": "NOTA_CONTESTATIE_EC",
    "nota_contestatie_ed": "NOTA_CONTESTATIE_ED",
    "punctaj_digitale": "PUNCTAJ DIGITALE",
    "medie": "Medie",
    "status": "STATUS",
}


@dataclass(frozen=True)
class Column:
    name: str
    kind: str  # "id", "text", "real" or "int"
    length: int | None = None  # Oracle VARCHAR2 byte limit of a text column
    not_null: bool = False
    unique: bool = False


@dataclass(frozen=True)
class ForeignKey:
    name: str
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[Column, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]


def _text(name: str, length: int, **kw) -> Column:
    return Column(name, "text", length, **kw)


def _results_columns() -> tuple[Column, ...]:
    cols = [Column("exam_result_id", "id", not_null=True), Column("candidate_id", "id", not_null=True)]
    cols += [Column(f"subject_{s}_id", "id") for s in SLOTS]
    cols += [_text("exam_session", 50)]
    cols += [Column(f"grade_{s}", "real") for s in SLOTS]
    cols += [_text(f"status_{s}", 100) for s in SLOTS]
    for s in SLOTS:
        cols += [_text(f"contest_{s}", 10), Column(f"contest_grade_{s}", "real")]
    cols += [Column("digital_score", "int"), Column("final_average", "real"), _text("final_status", 100)]
    return tuple(cols)


# The five target tables in load order: parents before children.
TABLES: tuple[TableSpec, ...] = (
    TableSpec(
        "schools",
        "school_id",
        (
            Column("school_id", "id", not_null=True),
            _text("siiir_code", 50, not_null=True, unique=True),
            _text("sirues_code", 50),
            _text("residency_area", 100),
        ),
    ),
    TableSpec(
        "specializations",
        "specialization_id",
        (
            Column("specialization_id", "id", not_null=True),
            _text("specialization_name", 500),
            _text("profile", 100),
            _text("track", 100),
        ),
    ),
    TableSpec(
        "exam_subjects",
        "subject_id",
        (
            Column("subject_id", "id", not_null=True),
            _text("exam_code", 10, not_null=True),
            _text("subject_name", 500, not_null=True),
        ),
    ),
    TableSpec(
        "candidates",
        "candidate_id",
        (
            Column("candidate_id", "id", not_null=True),
            _text("sex", 10),
            _text("education_form", 100),
            _text("class", 200),
            _text("promotion_year", 20),
            _text("modern_language", 200),
            Column("school_id", "id"),
            Column("specialization_id", "id"),
        ),
        (
            ForeignKey("fk_cand_school", "school_id", "schools", "school_id"),
            ForeignKey("fk_cand_spec", "specialization_id", "specializations", "specialization_id"),
        ),
    ),
    TableSpec(
        "exam_results",
        "exam_result_id",
        _results_columns(),
        (ForeignKey("fk_res_candidate", "candidate_id", "candidates", "candidate_id"),)
        + tuple(
            ForeignKey(f"fk_res_subject_{s}", f"subject_{s}_id", "exam_subjects", "subject_id")
            for s in SLOTS
        ),
    ),
)

TABLE_NAMES = tuple(t.name for t in TABLES)
SPEC = {t.name: t for t in TABLES}

_SPARK_TYPES = {"id": _LONG, "int": _LONG, "real": _DOUBLE, "text": _STRING}


def spark_schema(table: str) -> T.StructType:
    """Spark schema of a target table."""
    return T.StructType([T.StructField(c.name, _SPARK_TYPES[c.kind]) for c in SPEC[table].columns])
