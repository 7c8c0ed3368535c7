"""Group documents that share most of their word shingles.

Two documents link when the Jaccard similarity of their shingle sets is high, 0.8
unless told otherwise.  Then few shingles are in one set only: at most a ninth of
both sizes together.  The join rests on that bound:

1. For each band of sizes, the space of shingles is cut into more parts than
   linked sets can differ in.  Some part is then the same in both, and so is the
   exclusive-or of its shingles.  There are more parts than needed, so each set
   leaves out its most common ones; passages that many documents share then bring
   few of them together.
2. Documents that share a part are compared by sketches of 1024 bits, in which every
   shingle flips one bit.  The bits that differ never outnumber the shingles
   that differ, so a sketch rules pairs out without error.  In a large corpus most
   shared parts are phrases that unrelated texts have by chance; without this step
   they would chain all documents into one group.
3. The pairs that remain make groups of candidates, which are decided on the
   shingle sets themselves.

Equal sets are one document until the end.  The result is the groups, not the
pairs: pairs already known to be connected are not looked at again.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketlake.llm.columns import join_small, settle, utf8
from wicketlake.llm.components import components
from wicketlake.llm.shingles import _mixed, shingle_sets

#: Documents and shingles that one task compares with each other.
GROUP_ROWS, GROUP_SHINGLES = 8000, 5_000_000
#: Signatures held while one task looks for documents that share them.
HELD = 2_000_000
#: Common parts that every task knows; 9 bytes each.
COMMON = 1 << 20
#: Documents with the same part up to which all are compared by sketches; beyond, all are candidates.
#: The second number is for the documents that one task reads together.
MANY, MANY_HERE = 20_000, 1000
#: Documents with the same part that are compared one by one instead of by their distance in a list.
LONG = 32


class Rule:
    """When texts link: their shingles of ``words`` words share ``percent`` of their union."""

    def __init__(self, words: int = 5, percent: int = 80):
        self.words, self.percent = words, percent
        # First size, differences and parts of each size band; the smaller set of a pair names its band.
        self.first, self.differ, self.parts = [1], [], []
        while self.first[-1] < 1 << 40:
            end = max(self.first[-1] + 1, self.first[-1] * 27 // 20)
            differ = int(self.most_different(end - 1, (end - 1) * 100 // percent))
            self.differ.append(differ)
            self.parts.append(differ + 2 + differ // 4 if differ else 1)
            self.first.append(end)

    def most_different(self, a, b):
        """Shingles that two linked sets of these sizes can have in one of them only."""
        return (100 - self.percent) * (a + b) // (100 + self.percent)

    def least_partner(self, n):
        """Size of the smallest set that a set of ``n`` can link with."""
        return -(-self.percent * n // 100)

    def band(self, n: Column) -> Column:
        """Number of the size band that holds ``n``."""
        return F.size(F.filter(F.array(*map(F.lit, self.first)), lambda first: first <= n)) - 1

    def links(self, a: int, b: int, both: int) -> bool:
        return 100 * both >= self.percent * (a + b - both)

    def signatures(self, shingles: np.ndarray, common: Common | None = None) -> np.ndarray:
        """One name for each part of the set, in every band in which it can have a partner.

        Linked sets share more parts than one.  So each set may leave out a few, if all
        sets agree which parts go first: those without shingles, then the ones most
        common in the corpus, then those with the fewest shingles.  The last part that
        two linked sets share in this order is left out by neither.  Without ``common``
        all parts with shingles are named.
        """
        n, out = len(shingles), []
        if not n:
            return np.zeros(0, np.uint64)
        low = bisect.bisect_right(self.first, self.least_partner(n)) - 1
        for band in range(low, bisect.bisect_right(self.first, n)):
            parts = self.parts[band]
            spare = parts - self.differ[band] - 1
            part = (shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            start = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            names, own = np.bitwise_xor.reduceat(shingles, start), part[start]
            spare -= parts - len(start)
            if spare < 0:
                own = np.append(own, np.setdiff1d(np.arange(parts, dtype=np.uint64), own))
                names = np.append(names, np.zeros(parts - len(start), np.uint64))
            names = _mixed(names + _mixed(own + np.uint64(band << 40)))
            if common and spare > 0:
                held = np.diff(np.append(start, n))
                names = names[np.lexsort((names, held, -common.rank(names)))[spare:]]
            out.append(names)
        return np.concatenate(out)


class Common:
    """The parts that most documents have, and how common they are (powers of two)."""

    def __init__(self, names: np.ndarray, counts: np.ndarray):
        order = np.argsort(names)
        self.names, self.power = names[order], np.log2(counts[order]).astype(np.int8)

    def rank(self, names: np.ndarray) -> np.ndarray:
        if not len(self.names):
            return np.zeros(len(names), np.int8)
        at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        return np.where(self.names[at] == names, self.power[at], 0)


def _repeated_parts(rule: Rule):
    """Parts that several documents of a task have, with their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def found() -> pa.RecordBatch:
            name, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(name[n > 1].view(np.int64)), pa.array(n[n > 1])], ["name", "n"])

        for batch in batches:
            for shingles in shingle_sets(batch.column(0), rule.words):
                held.append(rule.signatures(shingles))
                size += len(held[-1])
                if size >= HELD:
                    yield found()
                    size = 0
        if held:
            yield found()

    return run


def common_parts(rule: Rule, texts: DataFrame) -> Common:
    """The ``COMMON`` most common parts.  They only decide which parts are left out, never which sets link."""
    counts = texts.select("text").mapInArrow(_repeated_parts(rule), "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "name").limit(COMMON).toArrow()
    return Common(top.column("name").to_numpy().view(np.uint64), top.column("n").to_numpy())


def _set_name(words: int):
    @F.arrow_udf("n long, name binary, sketch binary")
    def run(text: pa.Array) -> pa.Array:
        sets = shingle_sets(text, words)
        digests = [blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
        sketches = [sketch(s).tobytes() for s in sets]
        return pa.StructArray.from_arrays(
            [pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())], ["n", "name", "sketch"])

    return run


def _pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    pairs = np.stack([a, b], 1)[a != b]
    return np.unique(pairs, axis=0) if len(pairs) else pairs


def _first_of(name: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted by name: names, ids, the smallest id with the same name, and where each name begins."""
    order = np.lexsort((ids, name))
    name, ids = name[order], ids[order]
    new = np.append(True, name[1:] != name[:-1]) if len(name) else np.zeros(0, bool)
    return name, ids, ids[np.flatnonzero(new)][np.cumsum(new) - 1], new


def _rows(key: np.ndarray, a: np.ndarray, b: np.ndarray, alone: np.ndarray) -> pa.RecordBatch:
    """(key, a, b), without b where a row is ``alone``."""
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(a), pa.array(b, mask=alone)], ["key", "a", "b"])


def _spread(ids: np.ndarray) -> np.ndarray:
    return _mixed(ids.astype(np.uint64))


def _shared_here(rule: Rule, common: Common, many: int):
    """The documents that have each signature: (key, a), with b null.

    A signature of more than ``many`` documents leaves a task once, with b = a.  Those
    documents are candidates, and linked by pairs (a, b).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def found() -> pa.RecordBatch:
            name, ids, least, new = _first_of(*(np.concatenate(x) for x in zip(*held, strict=True)))
            held.clear()
            start = np.flatnonzero(new)
            count = np.diff(np.append(start, len(name)))
            full = np.repeat(count > many, count)
            pairs, once = _pairs(least[full], ids[full]), full & new
            return _rows(np.concatenate([name[~full], name[once], _spread(pairs[:, 1])]),
                         np.concatenate([ids[~full], ids[once], pairs[:, 0]]), np.concatenate([ids[~full], ids[once], pairs[:, 1]]),
                         np.arange((~full).sum() + once.sum() + len(pairs)) < (~full).sum())

        size = 0
        for batch in batches:
            for doc, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), rule.words), strict=True):
                names = rule.signatures(shingles, common)
                held.append((names, np.full(len(names), doc, np.int64)))
                size += len(names)
                if size >= HELD:
                    yield found()
                    size = 0
        if held:
            yield found()

    return run


def _shared_anywhere(many: int):
    """What is to be compared, (key, a) with b null, and candidates, (a, b).

    Signatures that the same documents share get the same key, so these are compared once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).fill_null(0).to_numpy(),
                 batch.column(2).is_null().to_numpy(zero_copy_only=False)] for batch in batches]
        if not rows:
            return
        key, a, b, alone = (np.concatenate(x) for x in zip(*rows, strict=True))
        paired = ~alone & (a != b)
        pairs = [np.stack([a[paired], b[paired]], 1)]
        order = np.lexsort((a[~paired], key[~paired]))
        key, a, alone = key[~paired][order], a[~paired][order], alone[~paired][order]
        if len(key):
            start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            count = np.diff(np.append(start, len(key)))
            full = np.repeat((count > many) | ~np.logical_and.reduceat(alone, start), count)
            pairs.append(_pairs(np.repeat(a[start], count)[full], a[full]))
            key = np.repeat(np.add.reduceat(_spread(a), start), count)
            few = ~full & np.repeat(count > 1, count)
            key, a = key[few], a[few]
        pairs = np.concatenate(pairs)
        yield _rows(np.append(key, _spread(pairs[:, 1]).view(key.dtype)), np.append(a, pairs[:, 0]), np.append(a, pairs[:, 1]),
                    np.arange(len(key) + len(pairs)) < len(key))

    return run


def _alike(rule: Rule):
    """Pairs among the documents of each key that connect all whose sketches allow a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[batch.column(n).to_numpy() for n in range(3)] + [np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint64).reshape(-1, 16)]
                for batch in batches if len(batch)]
        if not rows:
            return
        key, ids, size, bits = (np.concatenate(x) for x in zip(*rows, strict=True))
        rows.clear()
        order = np.argsort(key, kind="stable")
        start = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
        count = np.diff(np.append(start, len(key)))

        def allowed(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            near = rule.least_partner(np.maximum(size[i], size[j])) <= np.minimum(size[i], size[j])
            i, j = i[near], j[near]
            near[near] = np.bitwise_count(bits[i] ^ bits[j]).sum(1) <= rule.most_different(size[i], size[j])
            return near

        def pairs(i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(ids[j])], ["a", "b"])

        left = np.repeat(np.where(count > LONG, 0, start + count), count) - np.arange(len(key))
        for apart in range(1, LONG):
            at = np.flatnonzero(left > apart)
            for part in np.array_split(at, 1 + len(at) // 100_000):
                i, j = order[part], order[part + apart]
                near = allowed(i, j)
                yield pairs(i[near], j[near])
        for first, n in zip(start[count > LONG], count[count > LONG], strict=True):
            rest, group, found = order[first:first + n], np.arange(n), []
            for i in range(1, n):
                # A few documents first: they mostly connect what the others would.
                for low, high in ((0, min(i, LONG)), (LONG, i)):
                    other = low + np.flatnonzero(group[low:high] != i)
                    other = other[allowed(rest[other], np.full(len(other), rest[i]))]
                    joined, at = np.unique(group[other], return_index=True)
                    if len(joined):
                        group[np.isin(group, joined)] = i
                        found.append((rest[other[at]], np.full(len(at), rest[i])))
            if found:
                yield pairs(*(np.concatenate(x) for x in zip(*found, strict=True)))

    return run


def _candidates(rule: Rule, texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents that connect all which may link."""
    shared = settle(texts.select("doc_id", "text").mapInArrow(_shared_here(rule, common_parts(rule, texts), MANY_HERE), "key long, a long, b long")
                    .repartition("key").mapInArrow(_shared_anywhere(MANY), "key long, a long, b long"))
    compared = shared.filter("b IS NULL").select(F.col("a").alias("doc_id"), "key").repartition("doc_id").distinct()
    alike = compared.join(sketches, "doc_id").select("key", "doc_id", "n", "sketch").repartition("key").mapInArrow(_alike(rule), "a long, b long")
    return shared.filter("b IS NOT NULL").select("a", "b").union(alike)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """1024 bits; every shingle flips one."""
    odd = np.bincount((shingles & np.uint64(1023)).astype(np.int64), minlength=1024) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def linked(rule: Rule, sets: list[np.ndarray], group: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect ``sets`` as all their links would.  Sets of one ``group`` are connected already."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    size = np.array([len(sets[i]) for i in order])
    bits = np.stack([sketch(sets[i]) for i in order])
    group, links = np.unique(np.asarray(group)[order], return_inverse=True)[1], []
    for i in range(1, len(order)):
        low = np.searchsorted(size, rule.least_partner(size[i]))
        other = low + np.flatnonzero(group[low:i] != group[i])
        differ = np.bitwise_count(bits[other] ^ bits[i]).sum(1)
        other = other[differ <= rule.most_different(size[other], size[i])]
        for j in other:
            if group[j] != group[i]:
                both = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
                if rule.links(size[i], size[j], both):
                    group[group == group[j]] = group[i]
                    links.append((order[i], order[j]))
    return links


def _link_group(rule: Rule):
    """Links within one group, from texts; ``known`` names what is connected already."""

    def run(table: pa.Table) -> pa.Table:
        ids, links = table.column("doc_id").to_numpy(), []
        if len(ids) > 1:
            links = linked(rule, shingle_sets(table.column("text").combine_chunks(), rule.words), table.column("known").to_numpy())
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()), "b": pa.array([ids[j] for _, j in links], pa.int64())})

    return run


def _links(rule: Rule, texts: DataFrame, tasks: DataFrame) -> DataFrame:
    """Links among the documents of each task; ``tasks`` has doc_id, known and the task's key."""
    rows = join_small(texts, tasks, "doc_id", tasks.count() * 40)
    return settle(rows.groupBy("key").applyInArrow(_link_group(rule), "a long, b long"))


def _in_large_groups(rule: Rule, texts: DataFrame, placed: DataFrame, links: DataFrame) -> DataFrame:
    """Add the links between the blocks of groups that are too large for one task.

    First a few documents of each block connect what is connected in most blocks.
    Then only documents outside their group's largest component are compared with
    the whole group.
    """
    large = placed.filter("blocks > 1")
    if large.isEmpty():
        return links
    for step in ("heads", "rest"):
        known = components(links).withColumnRenamed("id", "doc_id")
        now = settle(large.join(known, "doc_id", "left").withColumn("known", F.coalesce("component_id", "doc_id")).drop("component_id"))
        counts = now.groupBy("candidates", "known").count()
        if step == "heads":
            # The smallest id of every component in every block, dealt to tasks by rank.
            heads = now.groupBy("candidates", "block", "known").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
            tasks = heads.filter(F.col("n") >= GROUP_ROWS // 20).select("doc_id", "known", F.struct("candidates", F.lit(0).alias("x"), F.lit(0).alias("y")).alias("key"))
        else:
            main = counts.groupBy("candidates").agg(F.max_by("known", F.struct("count", "known")).alias("main"))
            now = now.join(main, "candidates")
            rest = now.filter("known != main")
            blocks = rest.groupBy("candidates").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("y"))
            every = now.join(blocks, "candidates").withColumn("y", F.explode(F.expr("sequence(0, y - 1)")))
            few = rest.join(blocks, "candidates").withColumn("y", F.pmod(F.xxhash64("doc_id"), "y").cast("int")).withColumn(
                "block", F.explode(F.expr("sequence(0, blocks - 1)")))
            tasks = every.unionByName(few).select("doc_id", "known", F.struct("candidates", F.col("block").alias("x"), "y").alias("key")).distinct()
        links = links.union(_links(rule, texts, settle(tasks)))
    return links


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of similar documents that each document belongs to.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links, itself included).  Documents link when their
    shingles of ``words`` words share ``percent`` of their union.  A-Z are lower-cased;
    a text with fewer words is one shingle.  Null texts and
    texts without words have none and link with nothing.  An empty table gives an
    empty result; other columns are ignored.
    """
    rule = Rule(words, percent)
    named = settle(docs.select("doc_id", _set_name(words)(utf8("text")).alias("set")).select("doc_id", "set.*"))
    firsts = settle(named.filter("n > 0").groupBy("name").agg(F.min("doc_id").alias("first"), F.first("n").alias("n"), F.first("sketch").alias("sketch")))
    alone = firsts.select(F.col("first").alias("doc_id"), "n")
    texts = join_small(docs.select("doc_id", utf8("text").alias("text")), alone.select("doc_id"), "doc_id", firsts.count() * 16)
    pairs = _candidates(rule, texts, firsts.select(F.col("first").alias("doc_id"), "n", "sketch"))
    # Candidates share a size band as well, so each band of a group is a group of its own.
    groups = (components(pairs).withColumnRenamed("id", "doc_id").join(alone, "doc_id")
              .withColumn("band", F.explode(F.sequence(rule.band(F.ceil(F.col("n") * percent / 100)), rule.band(F.col("n")))))
              .select("doc_id", "n", F.xxhash64("component_id", "band").alias("candidates")))
    needed = F.greatest(F.count("*") / GROUP_ROWS, F.sum("n") / GROUP_SHINGLES)
    blocks = groups.groupBy("candidates").agg(F.ceil(needed).cast("int").alias("blocks"), F.count("*").alias("of")).filter("of > 1")
    placed = settle(groups.join(blocks, "candidates").select(
        "doc_id", "candidates", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block")))
    key = F.struct("candidates", F.col("block").alias("x"), F.lit(0).alias("y")).alias("key")
    links = _links(rule, texts, placed.select("doc_id", F.col("doc_id").alias("known"), key))
    found = components(_in_large_groups(rule, texts, placed, links)).withColumnRenamed("id", "first")
    final = firsts.select("name", "first").join(found, "first", "left").select("name", F.coalesce("component_id", "first").alias("component_id"))
    return named.join(final, "name", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without all but the smallest doc_id of each group of similar documents."""
    groups = similar_documents(docs, **options)
    gone = settle(groups.filter("doc_id != component_id").select("doc_id").distinct())
    return join_small(docs, gone, "doc_id", gone.count() * 16, "left_anti")
