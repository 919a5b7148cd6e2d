"""N-gram Jaccard join: documents whose sets of word shingles are alike, and the groups they form.

Two texts link if the Jaccard similarity of their sets of five-word shingles is at least 0.8. A
set then shares all but a fifth of its members with a partner, which allows these steps:

1. Equal sets become one node, however many copies there are.
2. A set with more than a fifth of lonely shingles, found in no other set, has no partner. An
   extended prefix of the shingles in hash order is enough to see that.
3. The shingles of the remaining sets are put in one order, rare ones first. Partners share at
   least ``k`` shingles in the first fifth and ``k`` more of each set. Rare shingles of this
   prefix are index keys by themselves. Frequent ones only count in combinations of two: they
   fall into ``k - 1`` classes by hash, so of ``k`` shared ones two are in the same class.
4. Sets that share keys, directly or through others, form a cluster. Every pair of a cluster is
   compared exactly, in blocks that go to different tasks. A block returns only as many links as
   connect its sets, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.llm.arrays import SLICE_CHARS, code_points, text_slices
from crosswave.llm.common import col, join_groups
from crosswave.llm.components import components
from crosswave.session import materialize

WORDS = 5
FREQUENT = 16
BLOCK = 256
HEAD_SHIFT = np.uint64(20)
BROADCAST_ROWS = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _spare(n):
    """How many of ``n`` shingles a partner may lack."""
    return n // 5


def _scramble(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def _character_hashes() -> np.ndarray:
    """A hash for each code point: 0 between words, the same for A to Z as for a to z."""
    table = _scramble(np.arange(1, 0x110001, dtype=np.uint64))
    table[65:91] = table[97:123]
    table[[32, *range(9, 14)]] = 0
    return table


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2^bits powers of an odd number and of its inverse, modulo 2^64."""
    base = int(_MIX)
    return tuple(np.multiply.accumulate(np.append(np.uint64(1), np.full((1 << bits) - 1, x, np.uint64)))
                 for x in (base, pow(base, -1, 1 << 64)))


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer than five words is one shingle.

    Words end at a space or a control from tab to carriage return; A to Z count as lower case.
    """
    codes, starts, _ = code_points(texts)
    chars = _character_hashes()[codes]
    gap = chars == 0
    first = np.flatnonzero(~gap & np.append(True, gap[:-1]))
    if not len(first):
        return [np.zeros(0, np.uint64)] * len(texts)
    # A word's hash is a polynomial of its characters, summed from the slice's start and shifted back.
    powers, inverse = _powers(max(SLICE_CHARS, len(codes)).bit_length())  # one table serves all usual slices
    chars *= powers[:len(codes)]
    words = _scramble(np.add.reduceat(chars, first) * inverse[first])
    edge = np.searchsorted(first, np.append(starts, len(codes)))
    full = max(0, len(words) - WORDS + 1)
    runs = words[:full].copy()
    for n in range(1, WORDS):
        runs = runs * _MIX + words[n:full + n]
    runs, out = _scramble(runs), []
    for a, b in zip(edge, edge[1:]):
        if b - a >= WORDS:
            own = np.sort(runs[a:b - WORDS + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        elif b > a:
            h = np.uint64(b - a)
            for w in words[a:b]:
                h = np.uint64((int(h) * int(_MIX) + int(w)) & 0xFFFFFFFFFFFFFFFF)
            out.append(_scramble(np.array([h])))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _set_key(h: np.ndarray) -> int:
    """One number for a whole set; 0 for the empty set."""
    return int(_scramble(np.array([np.bitwise_xor.reduce(_scramble(h)) ^ np.uint64(len(h))])).view(np.int64)[0]) if len(h) else 0


def _shingled(docs: DataFrame, head: bool) -> DataFrame:
    """(id, n, key, shingles) of the documents (id, text); ``head`` leaves the extended prefix in hash order.

    The hashes of a prefix are cut to 44 bits, as they only show which shingles are lonely. Two that
    look alike keep a set in the join that could have been left out, no more.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                found = shingle_sets(texts)
                n = np.fromiter(map(len, found), np.int64, len(found))
                keys = [_set_key(h) for h in found]
                if head:
                    found = [h[:_spare(len(h)) + len(h) // 10 + 4] >> HEAD_SHIFT for h in found]
                offsets = np.cumsum([0, *map(len, found)])
                values = np.concatenate(found).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(n), pa.array(keys, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))], ["id", "n", "key", "shingles"])

    return docs.mapInArrow(sets, f"id {docs.schema['id'].dataType.simpleString()}, n long, key long, shingles array<long>")


def _may_have_partner(sets: DataFrame, heads: DataFrame) -> DataFrame:
    """(key, id): one document for each distinct set that has at most a fifth of lonely shingles among its ``heads``."""
    lonely = (
        heads.select("key", F.explode("shingles").alias("h")).groupBy("h")
        .agg(F.min("key").alias("key"), F.max("key").alias("other")).filter("key = other")
        .groupBy("key").agg(F.count(F.lit(1)).alias("lonely")))
    nodes = sets.filter("n > 0").groupBy("key").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    few = F.coalesce(F.col("lonely"), F.lit(0)) <= F.floor(F.col("n") / 5)
    return nodes.join(lonely, "key", "left").filter(few).select("key", "id")


def _index_keys(ordered: DataFrame) -> DataFrame:
    """(key, hub) of the sets (key, n, shared), where ``shared`` lists (df, h), rare ones first."""
    def classes(n: int) -> list[int]:
        """Size classes in which a set of ``n`` shingles may meet a partner that is not smaller."""
        own, largest = n.bit_length(), (n * 5 // 4).bit_length()
        return list(range(own, largest + 1))

    def hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, out = [], []
            for key, n, shared in zip(*(batch.column(i) for i in range(3)), strict=True):
                key, n = key.as_py(), n.as_py()
                df = shared.values.field(0).to_numpy(zero_copy_only=False)
                h = shared.values.field(1).to_numpy(zero_copy_only=False).view(np.uint64)
                found = []
                for size in classes(n):
                    parts = max(1, (1 << size) // 32)
                    # Lonely shingles come first in the order; they fill the prefix but index nothing.
                    prefix = max(0, _spare(n) + parts + 1 - (n - len(h)))
                    rare = df[:prefix] <= FREQUENT
                    found.append(h[:prefix][rare])
                    often = np.sort(h[:prefix][~rare])
                    part = often % np.uint64(parts)
                    by_part = np.argsort(part, kind="stable")
                    often, part = often[by_part], part[by_part]
                    for step in range(1, len(often)):
                        same = part[step:] == part[:-step]
                        if not same.any():
                            break
                        found.append(_scramble(often[:-step][same] * _MIX + often[step:][same] + np.uint64(size)))
                found = np.unique(np.concatenate(found))
                out.append(found)
                keys.append(np.full(len(found), key, np.int64))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(out).view(np.int64))], ["key", "hub"])

    return ordered.mapInArrow(hubs, "key long, hub long")


def links_of(keys: np.ndarray, sizes: np.ndarray, shingles: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links between sets marked ``left`` and sets marked ``right``: as many as connect those that link.

    Each pair is compared exactly, unless both sets are connected already.
    """
    _, flat = np.unique(np.concatenate(shingles), return_inverse=True)
    starts = np.cumsum([0, *map(len, shingles)])
    root, out = np.arange(len(keys)), []
    mark = np.zeros(len(flat) + 1, bool)
    for x in np.flatnonzero(left):
        open_ = np.flatnonzero(right & (root != root[x]) & (5 * sizes >= 4 * sizes[x]) & (4 * sizes <= 5 * sizes[x]))
        if not len(open_):
            continue
        own = flat[starts[x]:starts[x + 1]]
        mark[own] = True
        both = np.add.reduceat(mark[flat], starts[:-1], dtype=np.int64)[open_]
        mark[own] = False
        for y in open_[100 * both >= 80 * (sizes[x] + sizes[open_] - both)]:
            if root[x] != root[y]:
                root[root == root[y]] = root[x]
                out.append((int(keys[x]), int(keys[y])))
    return out


def _compare(rows: DataFrame) -> DataFrame:
    """Links within the blocks of ``rows`` (cluster, low, high, block, key, shingles), sorted by block pair."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, now, out = [], None, []

        def finish() -> None:
            if len(held) > 1:
                block = np.array([r[0] for r in held])
                sets = [r[2] for r in held]
                out.extend(links_of(np.array([r[1] for r in held]), np.array(list(map(len, sets))), sets, block == now[1], block == now[2]))

        for batch in batches:
            ids = [batch.column(i).to_pylist() for i in range(5)]
            for row, (cluster, low, high, block, key) in enumerate(zip(*ids, strict=True)):
                if now != (cluster, low, high):
                    finish()
                    held, now = [], (cluster, low, high)
                held.append((block, key, batch.column(5)[row].values.to_numpy()))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in (0, 1)], ["a", "b"])
            out = []
        finish()
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in (0, 1)], ["a", "b"])

    return rows.mapInArrow(links, "a long, b long")


def _linked(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect the alike ones among the distinct sets (key, n, shingles)."""
    tokens = sets.select("key", F.explode("shingles").alias("h"))
    common = tokens.groupBy("h").agg(F.count(F.lit(1)).alias("df")).filter("df > 1")
    ordered = tokens.join(common, "h").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("df", "h"))).alias("shared"))
    hubs = materialize(_index_keys(ordered.join(sets.select("key", "n"), "key").select("key", "n", "shared")), "shingle-hubs")
    centre = hubs.groupBy("hub").agg(F.min("key").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    clusters = components(hubs.join(centre, "hub").select(F.col("key").alias("a"), "b").filter("a <> b"))
    clusters = materialize(clusters.withColumnsRenamed({"node": "key", "component": "cluster"}), "shingle-clusters")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    dealt = (
        sets.join(clusters, "key").join(blocks, "cluster").withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "key", "shingles"))
    at = ["cluster", "low", "high"]
    return _compare(dealt.repartition(*at).sortWithinPartitions(*at, "key"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for each row: the size of its set and the smallest id it is linked to.

    Links may lead through other documents. Null and empty texts, and those without words, have
    an empty set and are linked with nothing. Rows with equal sets belong together, repeated rows
    included. Null ids are never the smallest; a group of null ids only has a null component.
    """
    given = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    heads = _shingled(given, head=True)  # computed twice, since a table of them would be half as large as the texts
    sets = materialize(heads.select("id", "n", "key"), "shingle-sets")
    wanted = materialize(_may_have_partner(sets, heads), "shingle-nodes")
    small = wanted.count() <= BROADCAST_ROWS
    picked = wanted.select("id", F.col("key").alias("wanted"))
    texts = given.join(F.broadcast(picked) if small else picked, given["id"].eqNullSafe(picked["id"])).select(given["id"], "text", "wanted")
    full = _shingled(texts.select("id", "text"), head=False).join(wanted.select("key"), "key", "left_semi")
    full = materialize(full.dropDuplicates(["key"]).select("key", "n", "shingles"), "shingle-full")
    together = components(_linked(full)).withColumnsRenamed({"node": "key"})
    nodes = sets.filter("n > 0").groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    nodes = nodes.join(together, "key", "left")
    group = F.coalesce("component", "key")
    smallest = nodes.groupBy(group.alias("component")).agg(F.min("first").alias("component_id"))
    of_set = nodes.select("key", "copies", group.alias("component")).join(smallest, "component").select("key", "copies", "component_id")
    words = sets.select("id", "n", "key")
    return (
        join_groups(words.filter("n > 0"), of_set, "key", "copies", sets.count()).select("id", F.col("n").alias("n_shingles"), "component_id")
        .unionByName(words.filter("n = 0").select("id", F.col("n").alias("n_shingles"), F.col("id").alias("component_id"))))
