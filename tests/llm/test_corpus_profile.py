"""Common lines, spelling variants and source divergence against brute-force versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from notaflow.llm import divergence, line_runs, spelling

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
BLANKS = "\x20\t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, lang string, source string, kept string, n long, term string, word string, `dropped` string, row string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, "a", 1, "b", "c", "d", "e") for i, t, lang, source in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    vocabulary = ["".join(rng.choice(list("abceinorst"), rng.integers(5, 9))) for _ in range(60)] + ["Élan", "naïveté", "ÉTAT", "İstanbul"]
    shared = ["Terms of use apply", "  terms OF use apply\t", "Ärger im Büro", "\x0bÄrger IM Büro ", "ärger im büro", "x", " x"]

    def line():
        return " ".join(rng.choice(vocabulary, rng.integers(1, 9)))

    out = []
    for i in range(120):
        lines = [line() for _ in range(rng.integers(0, 6))]
        for s in rng.choice(shared, rng.integers(0, 4)):
            lines.insert(int(rng.integers(0, len(lines) + 1)), str(s))
        out.append((i, "\n".join(lines), str(rng.choice(["en", "fr", "tr"])), str(rng.choice(["a", "a", "a", "b", "c"]))))
    copy = "one common page\nTerms of use apply\n\n" + line()
    out += [(200 + i, copy, "en", "abc"[i % 3]) for i in range(40)]
    out += [(300, None, None, None), (301, "", "en", "a"), (302, "\n", "de", "only"), (303, "\n" * 5000 + "x" * 30_000, "en", "b")]
    return out + [(None, "Terms of use apply\nno id", "en", "a"), (5, "another text of the same id", "en", "a"), (5, "another text of the same id", "en", "a")]


def test_common_lines_equal_a_count_over_all_documents(spark, rows):
    keys = [[line.strip(BLANKS).translate(LOWER) for line in (text or "").split("\n")] for _, text, *_ in rows]
    held = Counter(key for line in keys for key in set(line))
    for enough, shortest in ((10, 1), (3, 2)):
        common = {key for key, n in held.items() if n >= enough and len(key) >= shortest}
        expected = Counter()
        for (i, text, *_), line in zip(rows, keys):
            stay = [part for part, key in zip((text or "").split("\n"), line) if key not in common]
            expected[i, len(line), len(line) - len(stay), "\n".join(stay)] += 1
        assert any(dropped for _, _, dropped, _ in expected)
        found = line_runs.drop_common_lines(frame(spark, rows), enough, shortest, batches=6)
        assert Counter(tuple(r) for r in found.select("doc_id", "n_lines", "n_dropped", "kept").collect()) == expected
        assert found.columns.count("kept") == 1 and "source" in found.columns


def test_runs_merge_and_leave_common_lines_out(spark):
    runs = line_runs.LineRuns(spark, enough=3, fanout=2)
    for batch in ([(1, 4), (2, 1)], [(1, 9), (2, 1)], [(2, 1), (3, 2)], [(1, 1), (2, 5)]):
        runs.add(spark.createDataFrame([(k, 0, n) for k, n in batch], "line long, line2 int, n long"))
    assert len(runs.runs()) == 1
    assert {(r.line, r.n) for r in spark.table(runs.runs()[0]).collect()} == {(1, 4), (2, 8), (3, 2)}
    assert {r.line for r in runs.common().collect()} == {1, 2}
    runs.close()


def test_line_digest_of_an_empty_text(spark, rows):
    found = {r.doc_id: r for r in line_runs.line_report(frame(spark, rows)).collect()}
    assert tuple(found[300]) == (300, 1, 0, hashlib.sha256(b"").hexdigest())
    assert line_runs.line_report(frame(spark, rows).where("false")).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("largest", [20_000, 3])
def test_near_words_equal_a_comparison_of_all(spark, largest):
    rng = np.random.default_rng(7)
    words = {"".join(rng.choice(list("aabé"), n)) for n in range(4, 9) for _ in range(70)} | {"a" * 40, "a" * 41, "a" * 39 + "b"}
    counts = {w: int(rng.choice([2, 3, 30, 31, 400])) for w in sorted(words)}
    found = {r.word: r for r in spelling.near_words(spark.createDataFrame(list(counts.items()), "word string, n long"), 4, 10, largest).collect()}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        if form is not None and counts[form] < 10 * n:
            form = None
        row = found.get(word)
        assert (row.n_near if row else 0) == len(near), word
        assert (row.form if row else None) == form and (row.form_n if row else None) == counts.get(form)


def test_variants_lead_to_their_root(spark):
    text = "Example " * 500 + "examplé " * 30 + "xamplé " * 2 + "unrelated unrelated tiny tiny onceééé"
    rows = [(1, text, "en", "a"), (2, None, "en", "a"), (None, "", None, None)]
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(spelling.letter_runs(frame(spark, rows), 6), 6).collect()}
    assert found == {
        "example": (None, "example", 500, 1, None),
        "examplé": ("example", "example", 30, 2, 500),
        "xamplé": ("examplé", "example", 2, 1, 30),
        "unrelated": (None, "unrelated", 2, 0, None),
    }
    assert spelling.spelling_variants(spelling.letter_runs(frame(spark, rows).where("false"))).count() == 0


def test_divergence_equals_dense_evaluation(spark, rows):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        terms = [t.translate(LOWER) for t in term.findall(text or "")]
        groups[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    expected = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in sources if o != s]
            stand = [(t, (p[s][t] - q[t]) ** 2 // q[t]) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items, top in (("pair", pairs, None), ("term", stand, 20)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:top]
                expected |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    found = divergence.source_divergence(frame(spark, rows), top=20).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert divergence.source_divergence(frame(spark, rows).where(F.lit(False))).count() == 0
