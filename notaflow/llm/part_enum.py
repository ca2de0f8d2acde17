"""PartEnum signatures of sets: similar sets of neighbouring sizes share at least one signature.

Two sets with a Jaccard similarity of at least ``percent`` differ in at most ``d`` elements, where
``d`` follows from the smaller size. The 64-bit hash domain is cut into ``n`` equal ranges and
each range into three parts. At most ``d // 2`` ranges can hold two or more differing elements, so
with ``n > d // 2`` some range has at most one, and then two of its three parts are equal in both
sets. A signature is the content of two parts of one range; each range gives the three choices.

With ``n`` larger than ``d // 2`` by a margin, similar sets even agree in this way in at least as
many ranges as the margin. So signatures that many sets share can be left out: as long as a set
loses fewer than the margin, a similar set still shares the difference with it, which also tells
how many signatures a candidate pair must have in common. This holds for both sets of a pair only
because each set has the signatures of all its ranges, also of those that hold few elements.
"""

from __future__ import annotations

import numpy as np

from notaflow.llm.words import mix

PARTS = 3


def size_bands(percent: int, largest: int) -> np.ndarray:
    """Upper ends of the size bands; sets of one band only match the same or a neighbouring band."""
    ends = [0]
    while ends[-1] < largest:
        ends.append((ends[-1] + 1) * 100 // percent)
    return np.array(ends[1:], dtype=np.int64)


def ranges_of_band(percent: int, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of ranges, margin) for pairs whose smaller set has at most ``end`` elements."""
    differing = (100 - percent) * end // percent
    margin = 1 + differing // 4
    return differing // 2 + margin, margin


def signatures(values: np.ndarray, bounds: np.ndarray, percent: int = 80) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of sorted distinct hash sets laid end to end.

    Returns the signatures, the index of each one's set, and per set the margin for even and for
    odd bands. The last bit of a signature tells whether its band is even or odd.
    """
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    spare = np.zeros((len(sizes), 2), dtype=np.int64)
    if not len(full):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), spare
    ends = size_bands(percent, int(sizes.max()))
    band = np.searchsorted(ends, sizes[full])
    content = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
    found = []
    for down in (0, 1):  # as the smaller or equal set, then as the larger one of the band below
        rows, bands = full[band >= down], band[band >= down] - down
        n, margin = ranges_of_band(percent, ends[bands])
        cells = n * PARTS
        first = np.concatenate([[0], np.cumsum(cells)])
        size = sizes[rows]
        at = np.repeat(np.arange(len(rows)), size)
        element = np.arange(len(at)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(bounds[rows], size)
        cell = ((values[element] >> np.uint64(32)) * cells[at].astype(np.uint64)) >> np.uint64(32)
        count = np.bincount(first[at] + cell.astype(np.int64), minlength=first[-1])
        # Elements of a set are sorted, so the cells of a set hold consecutive elements.
        stop = np.cumsum(count)
        order = np.concatenate([[0], stop])
        where = element if len(element) else np.zeros(1, dtype=np.int64)
        run = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(content[where + 1] - content[where], dtype=np.uint64)])
        part = (run[order[1:]] - run[order[:-1]]).reshape(-1, PARTS)
        choice = part.sum(axis=1, dtype=np.uint64)[:, None] - part
        row = np.repeat(np.arange(len(rows)), n)
        index = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        spare[rows, bands & 1] = margin
        label = (bands[row].astype(np.uint64) << np.uint64(40)) + index.astype(np.uint64) * np.uint64(PARTS)
        label = label[:, None] + np.arange(PARTS, dtype=np.uint64)
        value = mix(choice + mix(label + np.uint64(1)))
        value = value >> np.uint64(1) << np.uint64(1) | (bands[row] & 1).astype(np.uint64)[:, None]
        found.append((value.ravel(), np.repeat(rows[row], PARTS)))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]), spare
