"""Token ids in binary shard files with constant-time access by document key.

A shard holds the ids of a range of keys back to back, then an index: a minimal perfect hash of
its keys gives each key one slot, and the slot stores the key's fingerprint, the offset of its ids
and where its documents stand in the list of lengths. A reader needs two small reads for any
document. Layout, all little-endian:

    ids (2 bytes each, or 4 for large vocabularies) | levels of the hash | slots | lengths | footer
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from notaflow.llm.files import Inputs, Output, new_folder
from notaflow.llm.words import hash_spans, mix, text_slices, word_spans

SLOT = np.dtype([("fingerprint", "<u4"), ("count", "<u4"), ("offset", "<u8"), ("document", "<u8")])
FOOTER = np.dtype([("ids", "<u8"), ("width", "<u4"), ("levels", "<u4"), ("keys", "<u8"), ("documents", "<u8"), ("bits", "<u8")])
SHARD_DOCUMENTS = 20_000
CACHE_WORDS = 1_000_000


def _slots_at(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys.astype(np.uint64) + np.uint64(level + 1) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(size)).astype(np.int64)


def build_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Bit levels of a minimal perfect hash of distinct keys: keys that collide go one level down."""
    levels = []
    while len(keys):
        size = max(64, int(1.5 * len(keys)))
        at = _slots_at(keys, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[at]]
    return levels


def find_slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key: how many bits are set before its own; -1 if it surely is unknown."""
    out = np.full(len(keys), -1)
    todo, base = np.arange(len(keys)), 0
    for n, bits in enumerate(levels):
        at = _slots_at(keys[todo], n, len(bits))
        rank = np.cumsum(bits)
        out[todo[bits[at]]] = base + rank[at[bits[at]]] - 1
        todo, base = todo[~bits[at]], base + int(rank[-1])
    return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64) ^ np.uint64(0xA5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


class WordTokens:
    """Encodes texts word by word, for tokenizers whose tokens never hold white space.

    The library encodes each distinct word once for as long as its ids are remembered.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        self.library = Tokenizer.from_file(tokenizer_file)
        if self.library.encode(" \t\n\v\f\r", add_special_tokens=False).ids:
            raise ValueError(f"{tokenizer_file} has tokens for white space, so words cannot be encoded alone")
        self.forget()

    def forget(self) -> None:
        self.words = np.zeros(0, np.uint64)  # sorted hashes
        self.first, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)  # each word's part of the ids
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        coded = []
        for at in range(0, len(words), 20_000):
            coded += [c.ids for c in self.library.encode_batch_fast(words[at : at + 20_000], add_special_tokens=False)]
        length = np.fromiter(map(len, coded), np.int64, len(coded))
        first = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(coded), np.uint32, int(length.sum()))])
        every = np.concatenate([self.words, hashes])
        order = np.argsort(every, kind="stable")
        self.words = every[order]
        self.first, self.length = np.concatenate([self.first, first])[order], np.concatenate([self.length, length])[order]

    def encode(self, texts: pa.Array, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each slice of texts all ids, with the end id behind each text, and the texts' lengths."""
        for _, data, offsets in text_slices(texts):
            starts, ends, bounds = word_spans(data, offsets)
            hashes, one, which = np.unique(hash_spans(data, starts, ends, lower=False), return_index=True, return_inverse=True)
            if len(self.words) > CACHE_WORDS:
                self.forget()
            new = ~np.isin(hashes, self.words, assume_unique=True)
            raw = data.tobytes()
            self.learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts[one[new]].tolist(), ends[one[new]].tolist())])
            place = np.searchsorted(self.words, hashes)
            length, first = self.length[place][which], self.first[place][which]
            stop = np.concatenate([[0], np.cumsum(length)])
            tokens = self.ids[np.arange(stop[-1]) + np.repeat(first - stop[:-1], length)]
            text_stop = stop[bounds[1:]]
            yield np.insert(tokens, text_stop, end), np.diff(text_stop, prepend=0) + 1


@lru_cache(maxsize=2)
def word_tokens(tokenizer_file: str) -> WordTokens:
    return WordTokens(tokenizer_file)


def write_tokens(documents: DataFrame, tokenizer_file: str, end: int, folder: str | None = None) -> DataFrame:
    """Encode all texts and write them in ascending order of doc_id.

    Returns the shards: path, first_key, last_key, tokens and start (ids in all shards before). A
    null text counts as empty. Rows that repeat a doc_id share one index entry, which says how
    many there are; they lie side by side, in order of their texts. Rows without doc_id cannot be
    looked up and are left out.
    """
    spark = documents.sparkSession
    folder = folder or new_folder(spark, "tokens")
    wide = Tokenizer.from_file(tokenizer_file).get_vocab_size() > 1 << 16 or end >= 1 << 16
    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shards = max(1, -(-rows.count() // SHARD_DOCUMENTS))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, out = word_tokens(tokenizer_file), None
        keys, sizes = [], []
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                out = out or Output(folder + "/shards", ".ids")
                keys.append(np.asarray(part.column(0)))
                for ids, lengths in coder.encode(part.column(1), end):
                    out.write(ids.astype("<u4" if wide else "<u2").tobytes())
                    sizes.append(lengths)
        if not out:
            return
        every, length = np.concatenate(keys), np.concatenate(sizes).astype(np.uint64)
        offset = np.cumsum(length) - length
        distinct, first, count = np.unique(every, return_index=True, return_counts=True)
        levels = build_hash(distinct)
        slots = np.zeros(len(distinct), SLOT)
        at = find_slots(levels, distinct)
        slots["fingerprint"][at], slots["count"][at], slots["offset"][at] = fingerprints(distinct), count, offset[first]
        slots["document"][at] = first
        sizes_of_levels = np.array([len(b) for b in levels], "<u8")
        bits = b"".join(np.packbits(b, bitorder="little").tobytes() for b in levels)
        footer = np.array([(int(length.sum()), 4 if wide else 2, len(levels), len(distinct), len(length), len(bits))], FOOTER)
        out.write(bits + sizes_of_levels.tobytes() + slots.tobytes() + length.astype("<u4").tobytes() + footer.tobytes())
        out.stream.close()
        yield pa.RecordBatch.from_pydict({"path": [out.path], "first_key": [int(every[0])], "last_key": [int(every[-1])], "tokens": [int(length.sum())]})

    ordered = rows.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, "path string, first_key long, last_key long, tokens long").write.parquet(f"{folder}/manifest")
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    return spark.read.parquet(f"{folder}/manifest").withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


class Shard:
    """Keyed access to one shard file."""

    def __init__(self, path: str) -> None:
        self.path, self.inputs = path, Inputs()
        end = self.inputs.open(path).size() - FOOTER.itemsize
        self.footer = np.frombuffer(self.inputs.read(path, end, FOOTER.itemsize), FOOTER)[0]
        keys, documents, levels, bits = (int(self.footer[c]) for c in ("keys", "documents", "levels", "bits"))
        size = bits + 8 * levels + keys * SLOT.itemsize + 4 * documents
        index = self.inputs.read(path, end - size, size)
        self.slots = np.frombuffer(index, SLOT, keys, bits + 8 * levels)
        self.lengths = np.frombuffer(index, "<u4", documents, size - 4 * documents).astype(np.int64)
        self.levels, at = [], 0
        for size in np.frombuffer(index, "<u8", levels, bits).tolist():
            self.levels.append(np.unpackbits(np.frombuffer(index, np.uint8, -(-size // 8), at), count=size, bitorder="little").astype(bool))
            at += -(-size // 8)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index entries of keys, and which keys the shard holds."""
        at = find_slots(self.levels, keys)
        slots = self.slots[np.maximum(at, 0)]
        return slots, (at >= 0) & (slots["fingerprint"] == fingerprints(keys))

    def documents(self, slot: np.void) -> Iterator[tuple[int, np.ndarray]]:
        """Offset and ids of each document of an index entry."""
        offset, width = int(slot["offset"]), int(self.footer["width"])
        for length in self.lengths[int(slot["document"]) :][: int(slot["count"])].tolist():
            yield offset, np.frombuffer(self.inputs.read(self.path, offset * width, length * width), f"<u{width}").astype("<u4")
            offset += length


def read_tokens(shards: DataFrame, keys: DataFrame) -> DataFrame:
    """Look up keys in the shards: doc_id, start (position among all ids), n_tokens, ids_crc32.

    Each distinct key gives one row per document stored under it; unknown keys give none.
    """
    listed = sorted(shards.select("first_key", "last_key", "path", "start").collect())  # one row per shard
    first, last = (np.array([s[c] for s in listed], dtype=np.int64) for c in ("first_key", "last_key"))
    wanted = keys.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
    wanted = wanted.repartitionByRange(max(1, len(listed)), "doc_id").sortWithinPartitions("doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            if not batch.num_rows:
                continue
            every = np.asarray(batch.column(0))
            for at in range(np.searchsorted(last, every[0]), np.searchsorted(first, every[-1], "right")):
                asked = every[(every >= first[at]) & (every <= last[at])]
                path, start = listed[at].path, listed[at].start
                shard = shard if shard and shard.path == path else Shard(path)
                slots, held = shard.find(asked)
                out = [
                    (key, start + offset, len(ids), zlib.crc32(ids.tobytes()))
                    for key, slot in zip(asked[held].tolist(), slots[held])
                    for offset, ids in shard.documents(slot)
                ]
                columns = zip(*out) if out else ([],) * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return wanted.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
