"""Near copies in growing groups, and rows that share a doc_id; all texts are made up."""

from __future__ import annotations

import numpy as np

from notaflow.llm import near_duplicates


def near_copies(rng: np.random.Generator, n: int) -> list[str]:
    """Copies of one text of 300 words, each with two words changed."""
    text = ["".join(rng.choice(list("abdeilnorstu"), 6)) for _ in range(300)]
    out = []
    for i in range(n):
        copy = list(text)
        for at in rng.choice(300, 2, replace=False):
            copy[at] = f"changed{i}x{at}"
        out.append(" ".join(copy))
    return out


def test_comparisons_grow_with_the_group_and_shared_ids_stay_apart(spark, monkeypatch):
    compared = []
    plain = near_duplicates.similar
    monkeypatch.setattr(near_duplicates, "similar", lambda pairs, *rest: compared.append(pairs.count()) or plain(pairs, *rest))
    counts = []
    for n in (40, 200):
        compared.clear()
        texts = near_copies(np.random.default_rng(n), n)
        other = near_copies(np.random.default_rng(1), 2)
        # The last two share their ids with other texts.
        rows = [*enumerate(texts), (0, other[0]), (1, other[1]), (None, other[1])]
        documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        if n == 40:
            kept = {(r.doc_id, r.text) for r in near_duplicates.keep_one_of_each(documents).collect()}
            assert kept == {(0, texts[0]), (0, other[0]), (None, other[1])}
        else:
            assert {r.component_id for r in near_duplicates.near_duplicate_groups(documents).collect()} == {0}
        counts.append(sum(compared))
    assert counts[1] < 8 * counts[0]
