"""Remove word passages that start earlier in the corpus.

A word goes when a window of 20 words around it also starts in a document with a
smaller id, or earlier in its own document.

1. The run of 8 words with the smallest hash is a window's anchor, so equal windows have
   equal anchors.  Blocks of documents learn which of their anchors occur elsewhere; only
   the passages around those go on.
2. Anchors deal the passages out to shards.  Each shard keeps its passages in an FM-index
   and streams them through it: backward search tells where 20 words match, and the rows
   of a match tell where its words start first.
3. Each block drops the words that its shards report.

An anchor that very many blocks have would fill one shard, so the windows around it are
dealt out one by one, by all their words.  Equal passages are sent once by each block and
searched once in each shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.llm.columns import join_small, settle, text_chunks, utf8
from wicketlake.llm.fm_index import FMIndex
from wicketlake.llm.words import Words, read_words

WINDOW = 20
ANCHOR = 8
#: Text whose anchors, and later passages, one task compares.
SHARD_BYTES = 3_000_000
#: An anchor that more blocks have is dealt out window by window.
MANY_BLOCKS = 64
#: Answers up to this size are sent to every executor.
SENT_BYTES = 16 << 20

#: Low bits of a name that give way to the place, so that of equal anchors the first one counts.
_PLACE = np.uint64((1 << 28) - 1)
_FACTORS = np.random.default_rng(5).integers(0, 2**63, WINDOW, np.uint64) * np.uint64(2) + np.uint64(1)

_BLOCK = {"block": pa.int64(), "ids": pa.list_(pa.int64()), "offsets": pa.binary(), "text": pa.binary()}
_ANCHORS = {"shard": pa.int32(), "block": pa.int64(), "n": pa.int32(), "names": pa.binary(), "twice": pa.binary()}
_KNOWN = {"shard": pa.int32(), "block": pa.int64(), "n": pa.int32(), "again": pa.binary(), "many": pa.binary()}
_PASSAGES = {"shard": pa.int32(), "block": pa.int64(), "size": pa.int64(), "text": pa.binary(), "doc": pa.binary(), "at": pa.binary(),
             "first": pa.binary(), "gone": pa.binary()}
_SPANS = {"block": pa.int64(), "gone": pa.binary()}


def _ddl(columns: dict[str, pa.DataType]) -> str:
    kinds = {pa.int64(): "long", pa.int32(): "int", pa.binary(): "binary", pa.list_(pa.int64()): "array<long>"}
    return ", ".join(f"{name} {kinds[kind]}" for name, kind in columns.items())


def _rows(rows: list[dict], columns: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_pylist(rows, pa.schema(list(columns.items())))


def _bits(mask: np.ndarray) -> bytes:
    return np.packbits(mask).tobytes()


def _mask(packed: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=n).astype(bool)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column(1)):
            yield from _rows([{"block": number, "ids": batch.column(0).slice(first, len(offsets) - 1).to_pylist(), "offsets": offsets.astype(np.int64).tobytes(),
                               "text": pa.compress(data.tobytes(), "zstd", asbytes=True)}], _BLOCK)
            number += 1


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Words]]:
    for batch in batches:
        for n in range(batch.num_rows):
            row = batch.slice(n, 1).to_pylist()[0]
            size = int(np.frombuffer(row["offsets"], np.int64)[-1])
            text = pa.decompress(row["text"], size, "zstd") if size else pa.py_buffer(b"")
            yield row, read_words(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row["ids"]), [None, pa.py_buffer(row["offsets"]), text]))


def _one_by_one(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first``, ``first`` + 1 and so on, ``count`` numbers of each."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def _names(word: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name for the ``length`` words from each place on."""
    name = np.zeros(max(0, len(word) - length + 1), np.uint64)
    for k in range(length):
        name += word[k:k + len(name)] * _FACTORS[k]
    name = (name ^ (name >> np.uint64(32))) * _FACTORS[0]
    return name ^ (name >> np.uint64(29))


def passages(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows with a common anchor: the first window of each, their number, the anchor's
    name, and the names of all words."""
    hashed = [int.from_bytes(blake2b(w, digest_size=8).digest(), "little") for w in words.vocabulary.to_pylist()]
    word = np.array(hashed, np.uint64)[words.number]
    anchor = _names(word, ANCHOR)
    least, reach = (anchor & ~_PLACE) | np.arange(len(anchor), dtype=np.uint64), 1
    while reach <= WINDOW - ANCHOR:
        more = min(reach, WINDOW - ANCHOR + 1 - reach)
        least = np.minimum(least[:-more], least[more:])
        reach += more
    end = np.repeat(words.starts[1:], np.diff(words.starts))[:len(least)]
    place = np.where(np.arange(len(least)) + WINDOW <= end, (least & _PLACE).astype(np.int64), -1)
    cuts = np.flatnonzero(np.diff(place, prepend=-2, append=-2))
    first, count = cuts[:-1], np.diff(cuts)
    real = place[first] >= 0
    return first[real], count[real], anchor[place[first[real]]], word


def _shard(name: np.ndarray, shards: int) -> np.ndarray:
    """Shards are ranges of names."""
    return (((name >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int64)


def _send_anchors(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, words in _unpack(batches):
            name, count = np.unique(passages(words)[2], return_counts=True)
            cuts = np.searchsorted(_shard(name, shards), np.arange(shards + 1))
            yield from _rows([{"shard": s, "block": row["block"], "n": int(b - a), "names": name[a:b].tobytes(), "twice": _bits(count[a:b] > 1)}
                              for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a], _ANCHORS)

    return run


def _compare_anchors(table: pa.Table) -> pa.Table:
    """Tells each block which of its anchors occur twice in the corpus, and which ones very many blocks have."""
    sizes = table.column("n").to_pylist()
    name = np.frombuffer(b"".join(table.column("names").to_pylist()), np.uint64)
    twice = np.concatenate([_mask(b, n) for b, n in zip(table.column("twice").to_pylist(), sizes)])
    _, group, blocks = np.unique(name, return_inverse=True, return_counts=True)
    blocks, cuts = blocks[group], np.cumsum(sizes)[:-1]
    again, many = ([_bits(part) for part in np.split(mask, cuts)] for mask in (twice | (blocks > 1), blocks > MANY_BLOCKS))
    return pa.table([table.column("shard"), table.column("block"), table.column("n"), pa.array(again, pa.binary()), pa.array(many, pa.binary())], list(_KNOWN))


def _first_copies(texts: pa.Array, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of some passages are the first with their words, and which ones have an earlier copy."""
    order = np.lexsort((at, doc))
    copy = texts.dictionary_encode().indices.to_numpy()
    leader = np.full(copy.max(initial=-1) + 1, len(copy))
    np.minimum.at(leader, copy[order], np.arange(len(copy)))
    leader = order[leader[copy]]
    first = (doc == doc[leader]) & (at == at[leader])
    return first, ~first


def _spans(first: np.ndarray, last: np.ndarray) -> bytes:
    return np.stack([first, last], 1).astype(np.int64).tobytes()


def _send_passages(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, words in _unpack(batches):
            first, count, anchor, word = passages(words)
            answers = row["known"] or []
            again, many = (np.concatenate([_mask(a[what], a["n"]) for a in answers] or [np.zeros(0, bool)]) for what in ("again", "many"))
            at = np.unique(anchor, return_inverse=True)[1]
            whole, single = again[at] & ~many[at], _one_by_one(first[many[at]], count[many[at]])
            name = np.concatenate([anchor[whole], _names(word, WINDOW)[single]])
            first, count = np.concatenate([first[whole], single]), np.concatenate([count[whole], np.ones(len(single), np.int64)])
            if not len(first):
                continue
            length = count + WINDOW - 1
            each = words.vocabulary.take(pa.array(words.number[_one_by_one(first, length)]))
            text = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)])), each), pa.scalar(b" ", pa.large_binary()))
            document = np.searchsorted(words.starts, first, "right") - 1
            doc, at = np.array([-2**63 if i is None else i for i in row["ids"]], np.int64)[document], first - words.starts[document]
            sent, copies = _first_copies(text, doc, at)
            # The first row also carries what the block found out alone.
            gone, rows, shard = _spans(first[copies], (first + length)[copies]), [], _shard(name, shards)
            order = np.flatnonzero(sent)[np.argsort(shard[sent], kind="stable")]
            for own in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                lines = b"\n".join(text.take(pa.array(own)).to_pylist())
                rows.append({"shard": int(shard[own[0]]), "block": row["block"], "size": len(lines), "text": pa.compress(lines, "zstd", asbytes=True),
                             "doc": doc[own].tobytes(), "at": at[own].tobytes(), "first": first[own].tobytes(), "gone": gone})
                gone = b""
            yield from _rows(rows, _PASSAGES)

    return run


def earlier_windows(texts: pa.Array, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows of ``texts`` that start earlier in another one: (text, first window, last window).

    Text t is what document ``doc[t]`` has from word ``at[t]`` on."""
    words = read_words(texts)
    length = np.diff(words.starts)
    starts = words.starts[:-1] + np.arange(len(length))  # a mark stands after each text
    places = _one_by_one(starts, length)
    sequence = np.zeros(len(places) + len(length), np.int64)
    sequence[places] = words.number + 1
    index = FMIndex(sequence, WINDOW)
    windows = np.maximum(length - WINDOW + 1, 0)
    key = np.full(len(sequence), 2**63 - 1)
    number = np.unique(doc, return_inverse=True)[1] * (int(at.max(initial=0)) + int(windows.max(initial=0)) + 1) + at
    key[_one_by_one(starts, windows)] = _one_by_one(number, windows)
    groups = np.flatnonzero(index.first == np.arange(len(sequence)))
    least = np.zeros(len(sequence), np.int64)
    least[groups] = np.minimum.reduceat(key[index.order], groups)
    found, row = index.matches(sequence, starts, length)
    found = np.sort(found[least[row] < key[found]])
    cuts = np.flatnonzero(np.diff(found, prepend=-2, append=2**62) > 1)
    first, last = found[cuts[:-1]], found[cuts[1:] - 1]
    text = np.searchsorted(starts, first, "right") - 1
    return text, first - starts[text], last - starts[text]


def _search_shard(table: pa.Table) -> pa.Table:
    """Tells each block which words of its passages lie in windows that start earlier."""
    lines = [pa.decompress(t, n, "zstd", asbytes=True).split(b"\n") for t, n in zip(table.column("text").to_pylist(), table.column("size").to_pylist())]
    text = pa.array([line for part in lines for line in part], pa.large_binary())
    doc, at, first = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in ("doc", "at", "first"))
    row, length = np.repeat(np.arange(len(lines)), [len(part) for part in lines]), pc.count_substring(text.cast(pa.large_string(), safe=False), " ").to_numpy() + 1
    searched, copies = _first_copies(text, doc, at)
    own = np.flatnonzero(searched)
    found, a, b = earlier_windows(text.take(pa.array(own)), doc[own], at[own])
    found = own[found]
    begins = np.concatenate([first[copies], first[found] + a])
    ends = np.concatenate([(first + length)[copies], first[found] + b + WINDOW])
    rows = np.concatenate([row[copies], row[found]])
    order = np.argsort(rows, kind="stable")
    cuts = np.searchsorted(rows[order], np.arange(len(lines) + 1))
    gone = [known + _spans(begins[order[x:y]], ends[order[x:y]]) for known, x, y in zip(table.column("gone").to_pylist(), cuts[:-1], cuts[1:])]
    return pa.table([table.column("block"), pa.array(gone, pa.binary())], list(_SPANS))


def _drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, words in _unpack(batches):
        spans = np.frombuffer(b"".join(row["gone"] or []), np.int64).reshape(-1, 2)
        edges = np.bincount(spans[:, 0], minlength=len(words.number) + 1) - np.bincount(spans[:, 1], minlength=len(words.number) + 1)
        kept = np.cumsum(edges[:-1]) == 0
        n = np.diff(words.starts)
        left = np.diff(np.concatenate([[0], np.cumsum(kept)])[words.starts])
        yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(n), pa.array(n - left), words.joined(kept).cast(pa.binary())],
                                         ["doc_id", "n_words", "n_removed", "kept"])


def _answered(blocks: DataFrame, answers: DataFrame, column: str, size: F.Column) -> DataFrame:
    answers = settle(answers)
    return join_small(blocks, answers, "block", answers.agg(F.sum(size)).first()[0] or 0, "left", SENT_BYTES)


def remove_earlier_passages(docs: DataFrame) -> DataFrame:
    """What is left of each document without the passages of 20 words that start earlier.

    Returns one row per row of ``docs``: doc_id, n_words, n_removed and kept (the words that
    stay, joined by one space, as UTF-8 bytes).  Words are split at ASCII white space and
    compared as they are; a null text has none.  Windows are judged on the input, not on what
    is left.  Rows with the same doc_id count as one document laid over itself: a window goes
    if its words start at a smaller word number in any of them.  A null doc_id comes first.
    Other columns are ignored.  An empty table gives an empty result.
    """
    rows = docs.select("doc_id", utf8("text").alias("text"))
    blocks = settle(rows.mapInArrow(_pack, _ddl(_BLOCK)))
    shards = max(1, math.ceil((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / SHARD_BYTES))
    known = blocks.mapInArrow(_send_anchors(shards), _ddl(_ANCHORS)).groupBy("shard").applyInArrow(_compare_anchors, _ddl(_KNOWN))
    known = known.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "n", "again", "many"))).alias("known"))
    size = F.aggregate("known", F.lit(0).cast("long"), lambda n, k: n + 2 * F.octet_length(k["again"]) + 40)
    asked = _answered(blocks, known, "known", size)
    gone = asked.mapInArrow(_send_passages(shards), _ddl(_PASSAGES)).groupBy("shard").applyInArrow(_search_shard, _ddl(_SPANS))
    gone = gone.groupBy("block").agg(F.collect_list("gone").alias("gone"))
    size = F.aggregate("gone", F.lit(0).cast("long"), lambda n, g: n + F.octet_length(g) + 16)
    return _answered(blocks, gone, "gone", size).mapInArrow(_drop, "doc_id long, n_words long, n_removed long, kept binary")
