"""Remove passages that an earlier document already has.

A byte goes when a string of 50 bytes around it also starts in a document with
a smaller id.  Sorting every suffix of a corpus would shuffle many times its
size, so suffixes are sorted in two steps, as difference-cover suffix sorting
does:

1. Positions in a difference cover modulo 21 are sampled.  For any two places
   in the corpus, some distance below 21 leads from both to sampled positions,
   so two equal strings of 50 bytes share a sampled string of 30 bytes.  Strings
   get names from the names of their thirds, and the sampled names are sorted.
2. The suffixes near sampled names that two documents share are merged in:
   their names of 50 bytes are sorted, and equal neighbours are compared by
   document id.

Documents are packed into blocks of text.  Each block sends sorted, packed
names to the task of their range and gets one bit back for each, so Spark
shuffles a few large rows instead of one row for each byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.llm.columns import join_small, settle, text_chunks, utf8

LENGTH = 50
COVER = (3, 6, 7, 12, 14)
PERIOD = 21
SAMPLED = LENGTH - PERIOD + 1
#: Names of longer strings are made from those of their first and last 27 bytes.
BASE = 27
#: Text whose names one task sorts.
RANGE_BYTES = 16_000_000

#: Text up to which names of samples, which only lead to the passages to compare, have 5 bytes;
#: fewer than one in 64 is then in another block by chance.  Beyond, they have 6.
SHORT_NAMES = (1 << 34) * PERIOD // len(COVER)

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _name(*parts: np.ndarray) -> np.ndarray:
    """Names of strings from the names of their parts."""
    out = parts[0] * _A
    for part, factor in zip(parts[1:], (_B, _C), strict=False):
        out += part * factor
    out ^= out >> np.uint64(32)
    out *= _B
    out ^= out >> np.uint64(29)
    return out


def names(data: np.ndarray) -> np.ndarray:
    """A 64-bit name for the string of 27 bytes at each position."""
    if len(data) < BASE:
        return np.zeros(0, np.uint64)
    name = data.astype(np.uint64)
    name = name[:-2] | (name[1:-1] << np.uint64(8)) | (name[2:] << np.uint64(16))
    for third in (3, 9):
        name = _name(name[:-2 * third], name[third:-third], name[2 * third:])
    return name


def _pack(numbers: np.ndarray, skip: int) -> bytes:
    """Byte by byte, highest first, without the lowest ``skip``; small numbers compress well so."""
    return pa.compress(numbers.astype(">u8").view(np.uint8).reshape(-1, 8).T[:8 - skip].tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int, skip: int) -> np.ndarray:
    planes = np.zeros((8, n), np.uint8)
    planes[:8 - skip] = np.frombuffer(pa.decompress(packed, n * (8 - skip), "zstd", asbytes=True), np.uint8).reshape(8 - skip, -1)
    return np.ascontiguousarray(planes.T).view(">u8").ravel().astype(np.uint64)


def _order(name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(Stable order by name, names in that order).

    Sorting plain numbers is several times faster than sorting places by them, so each
    name's lowest bits give way to its place.  Names that differ only in those bits are rare.
    """
    bits = np.uint64(len(name).bit_length())
    key = name >> bits << bits
    key |= np.arange(len(name), dtype=np.uint64)
    key.sort()
    key &= (np.uint64(1) << bits) - np.uint64(1)
    order = key.view(np.int64)
    in_order = name[order]
    if (in_order[1:] < in_order[:-1]).any():
        order = np.argsort(name, kind="stable")
        in_order = name[order]
    return order, in_order


def _starts(in_order: np.ndarray) -> np.ndarray:
    """Where each group of equal neighbours starts."""
    new = np.ones(len(in_order), bool)
    np.not_equal(in_order[1:], in_order[:-1], out=new[1:])
    return np.flatnonzero(new)


class Block:
    """Texts of some documents, end to end."""

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, data: np.ndarray, spared: int):
        self.ids, self.offsets, self.data = ids, offsets, data
        self.spared = np.uint64(8 * spared)
        self.doc = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(offsets))
        self.name = names(data)

    def _names(self, at: np.ndarray, length: int) -> np.ndarray:
        return _name(self.name[at], self.name[at + (length - BASE)])

    def _fitting(self, length: int) -> np.ndarray:
        """For each position, if a string of ``length`` bytes from there ends in the same document."""
        fits = np.zeros(len(self.data), bool)
        if len(fits) >= length:
            np.equal(self.doc[length - 1:], self.doc[:len(fits) - length + 1], out=fits[:len(fits) - length + 1])
        return fits

    def sampled(self) -> tuple[np.ndarray, np.ndarray]:
        """Sampled positions and their names."""
        covered = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
        place = np.repeat((-self.offsets[:-1] % PERIOD).astype(np.uint8), np.diff(self.offsets))
        place += np.tile(np.arange(PERIOD, dtype=np.uint8), len(place) // PERIOD + 1)[:len(place)]
        at = np.flatnonzero(covered[place] & self._fitting(SAMPLED))
        return at, self._names(at, SAMPLED) >> self.spared << self.spared

    def near_shared(self, elsewhere: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions whose string of 50 bytes has a sampled string that two documents share, and
        the names of those 50 bytes.  ``elsewhere`` tells for each sampled name, in order, if another block has it."""
        at, name = self.sampled()
        order, in_order = _order(name)
        first = _starts(in_order)
        at = at[order]
        last = np.append(first[1:], len(name)) - 1
        shared = elsewhere[:len(first)] | (self.doc[at[first]] != self.doc[at[last]]) if len(first) else np.zeros(0, bool)
        marks = np.zeros(len(self.data) + PERIOD + 1, np.int32)
        marks[at[np.repeat(shared, last - first + 1)] + 1] = 1
        marks = np.cumsum(marks, dtype=np.int32)
        near = np.flatnonzero((marks[PERIOD:-1] > marks[:len(self.data)]) & self._fitting(LENGTH))
        return near, self._names(near, LENGTH)

    def least(self, at: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(order by name, distinct names in order, size of each one's group, least document id that has it)."""
        order, in_order = _order(name)
        first = _starts(in_order)
        ids = self.ids[self.doc[at[order]]]
        return order, in_order[first], np.diff(np.append(first, len(name))), np.minimum.reduceat(ids, first) if len(first) else ids

    def repeats(self, at: np.ndarray, name: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Which bytes go.  ``earlier`` tells for each name, in order, if another block has it in a smaller document."""
        order, distinct, size, least = self.least(at, name)
        at = at[order]
        gone = at[np.repeat(earlier[:len(distinct)], size) | (self.ids[self.doc[at]] > np.repeat(least, size))]
        edges = np.zeros(len(self.data) + 1, np.int32)
        edges[gone] += 1
        edges[gone + LENGTH] -= 1
        return np.cumsum(edges[:-1], dtype=np.int32) > 0


def _packed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        for first, data, offsets in text_chunks(batch.column(1)):
            own = ids[first:first + len(offsets) - 1]
            text = pa.compress(data.tobytes(), "zstd", asbytes=True)
            yield pa.RecordBatch.from_pylist([{"block": number, "ids": own.tobytes(), "offsets": offsets.astype(np.int64).tobytes(), "text": text}],
                                             pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("offsets", pa.binary()), ("text", pa.binary())]))
            number += 1


def _blocks(batches: Iterator[pa.RecordBatch], spared: int) -> Iterator[tuple[dict, Block]]:
    """Blocks whose names of samples go without their lowest ``spared`` bytes."""
    for batch in batches:
        for n in range(batch.num_rows):
            row = batch.slice(n, 1).to_pylist()[0]
            offsets = np.frombuffer(row["offsets"], np.int64)
            data = pa.decompress(row["text"], int(offsets[-1]), "zstd", asbytes=True) if offsets[-1] else b""
            yield row, Block(np.frombuffer(row["ids"], np.int64), offsets, np.frombuffer(data, np.uint8), spared)


def _bits(parts: list[dict] | None) -> np.ndarray:
    """The bits that all ranges sent back for a block, in the order of its names."""
    found = [np.unpackbits(np.frombuffer(p["bits"], np.uint8), count=p["n"]) for p in parts or []]
    return np.concatenate(found).astype(bool) if found else np.zeros(0, bool)


_SENT = "range int, block long, n int, names binary, least long, docs binary"


def _sent(block: int, name: np.ndarray, ranges: int, skip: int, docs: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Sorted distinct names, one row for each range of names that has any."""
    part = ((name >> np.uint64(40)) * np.uint64(ranges)) >> np.uint64(24)
    cuts = np.searchsorted(part, np.arange(ranges + 1, dtype=np.uint64))
    docs = np.zeros(len(name), np.int64) if docs is None else docs
    least = int(docs.min()) if len(docs) else 0
    rows = [{"range": r, "block": block, "n": int(b - a), "names": _pack(np.diff(name[a:b], prepend=np.uint64(0)), skip), "least": least,
             "docs": _pack((docs[a:b] - least).view(np.uint64), 0)}
            for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
    if rows:
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("range", pa.int32()), ("block", pa.int64()), ("n", pa.int32()), ("names", pa.binary()),
                                                          ("least", pa.int64()), ("docs", pa.binary())]))


def _send_samples(ranges: int, spared: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _blocks(batches, spared):
            name = np.sort(block.sampled()[1])
            yield from _sent(row["block"], name[_starts(name)], ranges, spared, None)

    return run


def _send_suffixes(ranges: int, spared: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _blocks(batches, spared):
            _, name, _, least = block.least(*block.near_shared(_bits(row["shared"])))
            yield from _sent(row["block"], name, ranges, 0, least)

    return run


def _compare(skip: int):
    """Sort the names of one range and answer each block with a bit for each name: if another
    block has it (samples), or has it in a smaller document (suffixes, which come with ids)."""

    def run(table: pa.Table) -> pa.Table:
        sizes = table.column("n").to_pylist()
        name = np.concatenate([np.cumsum(_unpack(p, n, skip), dtype=np.uint64) for p, n in zip(table.column("names").to_pylist(), sizes, strict=True)])
        order = np.argsort(name, kind="stable")
        new = np.ones(len(name), bool)
        new[1:] = name[order[1:]] != name[order[:-1]]
        first, group = np.flatnonzero(new), np.cumsum(new) - 1
        if skip:
            found = (np.diff(np.append(first, len(name))) > 1)[group]
        else:
            packed = zip(table.column("docs").to_pylist(), sizes, table.column("least").to_pylist(), strict=True)
            docs = np.concatenate([_unpack(d, n, 0).view(np.int64) + least for d, n, least in packed])[order]
            found = docs > np.minimum.reduceat(docs, first)[group]
        bits = np.zeros(len(name), bool)
        bits[order] = found
        parts = np.split(bits, np.cumsum(sizes)[:-1])
        return pa.table({"range": table.column("range"), "block": table.column("block"), "n": pa.array(sizes, pa.int32()),
                         "bits": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())})

    return run


def _answered(blocks: DataFrame, sent: DataFrame, skip: int, column: str) -> DataFrame:
    """``blocks`` with the answers to the names they sent."""
    bits = sent.groupBy("range").applyInArrow(_compare(skip), "range int, block long, n int, bits binary")
    answers = settle(bits.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("range", "n", "bits"))).alias(column)))
    size = answers.agg(F.sum(F.aggregate(column, F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p["bits"]) + 40))).first()[0]
    return join_small(blocks, answers, "block", size or 0, "left")


def _kept(spared: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _blocks(batches, spared):
            gone = block.repeats(*block.near_shared(_bits(row["shared"])), _bits(row["earlier"]))
            spans, kept = [], []
            for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True):
                own = gone[a:b]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
                spans.append(edges.reshape(-1, 2).tolist())
                kept.append(block.data[a:b][~own].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(block.ids), pa.array(np.diff(block.offsets)), pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return run


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of each document without the passages that smaller doc_ids have.

    Returns one row per row of ``docs``: doc_id, n_bytes, spans (removed runs, [first
    byte, byte after the last]) and kept (the other bytes).  Texts are UTF-8 bytes,
    null counts as empty, and a string never spans two documents.  Rows with the same
    doc_id do not remove each other's text.  A copy of a whole earlier text is settled
    by its digest and takes no part in the sort.  An empty table gives an empty result.
    """
    digest = F.unhex(F.sha2(utf8("text"), 256))
    rows = docs.select("doc_id", utf8("text").alias("text"), digest.alias("digest"))
    light = settle(rows.select("doc_id", "digest", F.octet_length("text").alias("n")))
    first = light.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = settle(light.join(first, "digest").filter(F.col("doc_id") > F.col("first")).select("doc_id", "digest").distinct())
    marked = join_small(rows, copies.withColumn("copy", F.lit(True)), ["doc_id", "digest"], copies.count() * 64, "left")
    n = F.octet_length("text").cast("long")
    whole = (F.col("copy") & (n >= LENGTH))
    later = marked.filter("copy").select(
        "doc_id", n.alias("n_bytes"), F.when(whole, F.array(F.array(F.lit(0).cast("long"), n))).otherwise(F.array()).alias("spans"),
        F.when(whole, F.lit(b"")).otherwise(F.col("text")).alias("kept"))
    blocks = settle(marked.filter("copy is null").select("doc_id", "text")
                    .mapInArrow(_packed_blocks, "block long, ids binary, offsets binary, text binary"))
    size = light.agg(F.sum("n")).first()[0] or 0
    ranges, spared = max(1, math.ceil(size / RANGE_BYTES)), 3 if size <= SHORT_NAMES else 2
    blocks = _answered(blocks, blocks.mapInArrow(_send_samples(ranges, spared), _SENT), spared, "shared")
    blocks = _answered(blocks, blocks.mapInArrow(_send_suffixes(ranges, spared), _SENT), 0, "earlier")
    return blocks.mapInArrow(_kept(spared), "doc_id long, n_bytes long, spans array<array<bigint>>, kept binary").unionByName(later)
