"""SentencePiece encoding by an agenda of adjacent symbol pairs, for merge-type vocabularies.

The text becomes single characters; the adjacent pair whose union is the best-scored piece merges
first, the leftmost on ties, until no pair forms a piece. Characters outside the vocabulary become
byte pieces. Since no piece holds a word mark after another character, or a line break, texts are
cut there and each distinct segment of a batch runs through the agenda once. The sentencepiece
library encodes the same segments; where it disagrees its ids are used and counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaflow.llm.words import hash_spans, text_slices

MARK = "▁"  # the word mark that stands for a space in pieces
CACHE_SEGMENTS = 300_000


class PieceEncoder:
    """Agenda encoder over the pieces and scores of one model file."""

    def __init__(self, model_file: str) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        lib = self.library
        plain = [i for i in range(len(lib)) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        if any(MARK in p.lstrip(MARK) or "\n" in p for p in self.ids):
            raise ValueError("pieces with a word mark after other characters, or a line break, are not supported")
        self.score = {p: lib.get_score(i) for p, i in self.ids.items() if len(p) > 1}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.known: dict[bytes, np.ndarray] = {}
        self.corrected = 0

    def merge(self, text: str) -> list[int]:
        """Ids of one segment: pop the best pair, join it, add its new neighbour pairs."""
        symbols: list[str | None] = list(text)
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        score = self.score
        agenda = [(-score[p], i, p) for i in range(n - 1) if (p := text[i : i + 2]) in score]
        heapify(agenda)
        while agenda:
            _, i, piece = heappop(agenda)
            j = after[i]
            if symbols[i] is None or j >= n or symbols[i] + symbols[j] != piece:
                continue  # one of the two has merged with another symbol meanwhile
            symbols[i], symbols[j] = piece, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (p := piece + symbols[k]) in score:
                    heappush(agenda, (-score[p], i, p))
            if (h := before[i]) >= 0 and (p := symbols[h] + piece) in score:
                heappush(agenda, (-score[p], h, p))
        out: list[int] = []
        for s in symbols:
            if s is not None:
                i = self.ids.get(s)
                out.extend([i] if i is not None else [self.bytes[b] for b in s.encode()])
        return out

    def segments(self, raw: list[bytes]) -> list[np.ndarray]:
        """Ids of distinct segments, kept between batches up to a fixed number."""
        new = [r for r in raw if r not in self.known]
        if len(self.known) + len(new) > CACHE_SEGMENTS:
            self.known = {}
            new = raw
        texts = [r.decode().replace(" ", MARK) for r in new]
        # The library puts a word mark before each text; a line break in front takes it up.
        checked = self.library.encode(["\n" + t for t in texts], num_threads=1)
        lead = len(self.library.encode("\n"))
        for r, text, expected in zip(new, texts, checked):
            ids = self.merge(text)
            if ids != expected[lead:]:
                self.corrected += 1
                ids = expected[lead:]
            self.known[r] = np.array(ids, dtype=np.uint32)
        return [self.known[r] for r in raw]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text, with begin and end ids."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), MARK, " ")
        lead, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        texts = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(lead, texts, none))
        begin = np.array([self.library.bos_id()], dtype=np.uint32)
        end = np.array([self.library.eos_id()], dtype=np.uint32)
        for _, data, offsets in text_slices(texts):
            space, line = data == 32, data == 10
            start = space | line
            start[1:] &= ~(space[1:] & space[:-1])
            start[1:] |= line[:-1]
            start[offsets[:-1][np.diff(offsets) > 0]] = True
            starts = np.flatnonzero(start)
            ends = np.append(starts[1:], len(data))
            _, first, which = np.unique(hash_spans(data, starts, ends, lower=False), return_index=True, return_inverse=True)
            raw = data.tobytes()
            ids = self.segments([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
            size = np.array([len(i) for i in ids], dtype=np.int64)
            flat = np.concatenate(ids) if ids else np.zeros(0, dtype=np.uint32)
            base = np.cumsum(size) - size
            length = size[which]
            stop = np.concatenate([[0], np.cumsum(length)])
            tokens = flat[np.arange(stop[-1]) + np.repeat(base[which] - stop[:-1], length)]
            rows = stop[np.searchsorted(starts, offsets)]
            for a, b in zip(rows[:-1], rows[1:]):
                yield np.concatenate([begin, tokens[a:b], end])


@lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    """One encoder per worker process and model."""
    return PieceEncoder(model_file)


def encode_and_decode(df: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text decoded from them.

    Returns the key, ``ids`` (begin and end ids included, as little-endian unsigned 32-bit
    integers), ``decoded`` and ``corrected`` (segments for which the library's ids replaced the
    agenda's, counted on the first row of a batch). A null text counts as empty: it has the two
    end ids and decodes to an empty text. Repeated rows and keys stay; other columns are ignored.
    The model file must be readable under the same path on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(model_file)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                coder.corrected = 0
                ids = list(coder.encode(batch.column(1)))
                decoded = coder.library.decode([i.tolist() for i in ids], num_threads=1)
                corrected = [coder.corrected] + [0] * (len(ids) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(decoded, pa.string()), pa.array(corrected, pa.int64())],
                    names=["key", "ids", "decoded", "corrected"],
                )

    rows = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    out = rows.mapInArrow(run, f"key {kind}, ids binary, decoded string, corrected long")
    return out.withColumnRenamed("key", key)


def token_digests(encoded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded text, per row."""
    return encoded.select(
        key,
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        "corrected",
    )
