"""Counts over all words of a corpus, without sending texts or the vocabulary anywhere whole.

Texts are cut into blocks of a few megabytes. Each block lists its distinct values (hashed words
or word sequences) with their counts. The lists are cut by value into buckets; a bucket sums the
counts of its values over all blocks and answers each block with the totals of the values it
sent. Data moved is in proportion to the distinct values of blocks, and a value in a third of all
texts is still one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_VALUES = 1 << 20  # distinct values of blocks that one bucket gathers, about


def totals(blocks: DataFrame, values: str, counts: str, entries: int, mark_one: bool = False) -> DataFrame:
    """Sum counts per value over all blocks.

    ``values`` holds sorted 64-bit values and ``counts`` 32-bit counts, both as bytes; ``entries``
    is about how many there are in all. Returns one row per block and bucket (block, bucket,
    totals: 64-bit sums in the order of the block's values), and with a null block one row per
    bucket that lists its distinct values with a sum above zero (``values``, ``totals``).

    With ``mark_one`` a block's totals are doubled, and one is added in a single one of the blocks
    that counted the value, so that blocks can add up something per distinct value.
    """
    buckets = max(1, -(-entries // BUCKET_VALUES))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, v, c in zip(*(col.to_pylist() for col in batch.columns)):
                v, c = np.frombuffer(v, np.uint64), np.frombuffer(c, np.uint32)
                edges = np.searchsorted((v >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))
                used = np.flatnonzero(np.diff(edges))
                yield pa.RecordBatch.from_pydict(
                    {
                        "bucket": pa.array(used, pa.int64()),
                        "block": pa.array([block] * len(used), pa.string()),
                        "v": pa.array([v[edges[b] : edges[b + 1]].tobytes() for b in used], pa.binary()),
                        "c": pa.array([c[edges[b] : edges[b + 1]].tobytes() for b in used], pa.binary()),
                    }
                )

    def add(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("block")  # a repeated task then marks the same block
        parts = [np.frombuffer(v, np.uint64) for v in table["v"].to_pylist()]
        counts = np.concatenate([np.frombuffer(c, np.uint32) for c in table["c"].to_pylist()])
        distinct, which = np.unique(np.concatenate(parts), return_inverse=True)
        total = np.bincount(which, counts, minlength=len(distinct)).astype(np.uint64)
        stops = np.cumsum([len(p) for p in parts])[:-1]
        answer = total[which]
        if mark_one:
            counted = np.flatnonzero(counts)
            answer <<= np.uint64(1)
            answer[counted[np.unique(which[counted], return_index=True)[1]]] += np.uint64(1)
        answers = [a.tobytes() for a in np.split(answer, stops)]
        known = total > 0
        return pa.table(
            {
                "block": pa.array([*table["block"].to_pylist(), None], pa.string()),
                "bucket": pa.array([key[0].as_py()] * (len(parts) + 1), pa.int64()),
                "values": pa.array([None] * len(parts) + [distinct[known].tobytes()], pa.binary()),
                "totals": pa.array([*answers, total[known].tobytes()], pa.binary()),
            }
        )

    dealt = blocks.select("block", F.col(values).alias("v"), F.col(counts).alias("c")).mapInArrow(deal, "bucket long, block string, v binary, c binary")
    return dealt.groupBy("bucket").applyInArrow(add, "block string, bucket long, values binary, totals binary")


def per_block(summed: DataFrame) -> DataFrame:
    """(block, totals): the answers of all buckets to a block, in the order of its values."""
    parts = F.array_sort(F.collect_list(F.struct("bucket", "totals")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, p: F.concat(done, p["totals"]))
    return summed.where("block is not null").groupBy("block").agg(joined.alias("totals"))
