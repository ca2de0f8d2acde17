"""Secret scans: credentials by pattern, and multipart credentials by linking their parts.

Passwords and tokens in assignments, access key ids and long hexadecimal keys are reported by
themselves. Short secret values are weak candidates: they are reported only when an account
identifier and an endpoint stand close by, found by joining the parts' intervals within a
document. All of it is column expressions and joins; spans count code points, ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notaflow.session import shared_dir

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
IDENTIFIER = r"""(?i:(?:access_?key_?id|client_?id|user_?name|user|login|account)["']?\x20*[:=]\x20*["']?[a-z0-9_.@-]{3,})"""
ENDPOINT = r"""(?i:https?://[a-z0-9.-]+(?::[0-9]+)?|(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[a-z0-9.:-]{4,})|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])"""
STRONG_LENGTH = 12  # assigned values from this length on are reported by themselves
WEAK_LENGTH = 6  # shorter ones from this length on need the other parts
SCOPE = 300  # code points between the start of a weak value and those of its other parts

KINDS = ("assign", "access", "hex", "linked")
_SPAN = "array<struct<start:int,kind_no:int,end:int,value:int>>"


def _spans(text: Column, pattern: str, kind: int, group: int | None = None) -> Column:
    """All matches as (start, kind, end, length of the value), from the texts between them."""
    p = F.lit(pattern)
    whole = F.regexp_extract_all(text, p, F.lit(0))
    value = whole if group is None else F.regexp_extract_all(text, p, F.lit(group))
    between = F.split(text, pattern, -1)
    steps = F.arrays_zip(F.transform(between, F.length).alias("gap"), F.transform(whole, F.length).alias("size"), F.transform(value, F.length).alias("value"))
    found = F.aggregate(
        F.filter(steps, lambda s: s["size"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found")),
        lambda done, s: F.struct(
            (done["at"] + s["gap"] + s["size"]).alias("at"),
            F.array_append(
                done["found"],
                F.struct((done["at"] + s["gap"]).alias("start"), F.lit(kind).alias("kind_no"), (done["at"] + s["gap"] + s["size"]).alias("end"), s["value"].alias("value")),
            ).cast(_SPAN).alias("found"),
        ),
        lambda done: done["found"],
    )
    return F.when(F.size(whole) > 0, found).otherwise(F.array().cast(_SPAN))


def _joined(spans: Column) -> Column:
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind_no"] + 1), s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame) -> DataFrame:
    """Secrets of every whole text: doc_id, text_hash, base and all spans, in order of position.

    A null text counts as empty. Rows that repeat a doc_id with another text have results of their
    own, told apart by ``text_hash``; equal rows give equal results. Other columns are ignored.
    """
    shared_dir(documents.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    assigned = _spans(text, ASSIGNED, 0, group=2)
    parts = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        assigned.alias("assigned"),
        F.concat(_spans(text, ACCESS, 1), _spans(text, HEX, 2)).alias("keys"),
        _spans(text, IDENTIFIER, 3).alias("identifiers"),
        _spans(text, ENDPOINT, 3).alias("endpoints"),
    ).checkpoint()

    key = ["doc_id", "text_hash"]
    weak = F.filter("assigned", lambda s: (s["value"] < STRONG_LENGTH) & (s["value"] >= WEAK_LENGTH))
    access = F.filter("keys", lambda s: s["kind_no"] == 1)
    # A part lies within SCOPE of a value only if its stretch of SCOPE code points is the same or
    # the next one, so the joins meet equal keys and never all pairs of a document.
    some = parts.where((F.size(weak) > 0) & (F.size("endpoints") > 0) & (F.size("identifiers") + F.size(access) > 0))
    values = some.select(*key, F.explode(weak).alias("s")).distinct()
    near = values.select(*key, "s", F.explode(F.sequence(F.floor(F.col("s.start") / SCOPE) - 1, F.floor(F.col("s.start") / SCOPE) + 1)).alias("stretch"))

    def close_to(column: Column) -> DataFrame:
        other = some.select(*key, F.explode(column).alias("o")).select(*key, F.col("o.start").alias("other"), F.floor(F.col("o.start") / SCOPE).alias("stretch")).distinct()
        on = near["doc_id"].eqNullSafe(other["doc_id"]) & (near["text_hash"] == other["text_hash"]) & (near["stretch"] == other["stretch"])
        return near.join(other, on & (F.abs(F.col("s.start") - other["other"]) <= SCOPE), "left_semi").select(*key, "s").distinct()

    complete = close_to(F.concat("identifiers", access)).intersect(close_to(F.col("endpoints")))
    linked = complete.groupBy(*key).agg(F.collect_list("s").alias("linked")).select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"), "linked")
    strong = F.filter("assigned", lambda s: s["value"] >= STRONG_LENGTH)
    base = F.array_sort(F.concat(strong, "keys"))
    as_linked = F.transform(F.coalesce("linked", F.array().cast(_SPAN)), lambda s: F.struct(s["start"].alias("start"), F.lit(3).alias("kind_no"), s["end"].alias("end"), s["value"].alias("value")))
    return parts.join(linked, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left").select(
        *key, base.alias("base"), F.array_sort(F.concat(base, as_linked)).alias("spans")
    )


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: how many secrets of each kind, a digest of the base spans, and all spans."""
    found = find_secrets(documents)

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind_no"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", *map(count, range(3)), F.sha2(_joined(F.col("base")).cast("binary"), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def redact_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every found span replaced by ``mark``; ``n_chars`` follows the text."""
    found = find_secrets(documents).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    # Whole rows travel as one column, so no name of theirs can clash.
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("h"))
    joined = rows.join(found, rows["row.doc_id"].eqNullSafe(found["doc_id"]) & (rows["h"] == found["text_hash"]), "left")
    text = F.col("row.text")
    cut = F.aggregate(
        "spans",
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda done, s: F.struct(
            F.when(s["start"] >= done["at"], F.concat(done["out"], text.substr(done["at"] + 1, s["start"] - done["at"]), F.lit(mark))).otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], s["end"]).alias("at"),
        ),
        lambda done: F.concat(done["out"], text.substr(done["at"] + 1, F.length(text))),
    )
    new = F.col("row").withField("text", cut)
    if "n_chars" in documents.columns:
        new = new.withField("n_chars", F.length(cut).cast(documents.schema["n_chars"].dataType))
    return joined.select(F.when(F.col("spans").isNotNull(), new).otherwise(F.col("row")).alias("row")).select("row.*")
