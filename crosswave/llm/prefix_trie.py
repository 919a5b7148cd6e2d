"""A trie of conversations: which openings they share, how often, and what that saves.

A conversation is the sequence of its turns, 20 bytes for each: a digest and the text's length.
Sorted by these sequences, the conversations below any node of the trie lie side by side. The
sorted table is dealt to ranges. The sequences at the cuts between ranges form a small trie, the
skeleton, which every task gets. A node off the skeleton has all its conversations in one range,
which finishes it alone. Nodes on the skeleton may span ranges; each range gives a partial
aggregate for them, and the partial ones are added up afterwards.

The skeleton has one path for each range, so it is as bounded as the number of ranges. A range
holds about ``RANGE_TURNS`` turns even if a third of all conversations are equal, since equal ones
are cut by their ids.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswave.llm.common import col, text_of
from crosswave.session import materialize

TURN_BYTES = 20
RANGE_TURNS = 1 << 17
SAMPLES_A_RANGE = 32

PARTS = pa.schema([
    ("cut", pa.int64()), ("depth", pa.int64()), ("parent_cut", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ids", pa.list_(pa.int64()))])
PARTS_DDL = ", ".join(f"{f.name} {'array<bigint>' if f.name == 'ids' else 'bigint'}" for f in PARTS)
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
NODE_COLUMNS = [c.split()[0] for c in NODE.split(", ")]


def turn_key(role: Column, text: Column) -> Column:
    """A turn as 20 bytes: 16 of the digest of role and text, then the number of characters of the text."""
    whole = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.unhex(F.concat(F.substring(F.sha2(whole.cast("binary"), 256), 1, 32), F.lpad(F.hex(F.char_length(text)), 8, "0")))


def conversation_turns(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role",
                       text_col: str = "text") -> DataFrame:
    """(conv_id, turns): the keys of each conversation's turns in order.

    Turns without a number come first; those with equal numbers are ordered by their keys. Null
    roles and texts count as empty. Turns without a conversation id belong to none.
    """
    keyed = F.struct(col(order_col).alias("at"), turn_key(text_of(role_col), text_of(text_col)).alias("key"))
    listed = turns.filter(col(id_col).isNotNull()).groupBy(col(id_col).cast("bigint").alias("conv_id")).agg(
        F.sort_array(F.collect_list(keyed)).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: t["key"]).alias("turns"))


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two sequences have in common at their start."""
    least = min(len(a), len(b))
    if a[:least] == b[:least]:
        return least // TURN_BYTES
    at = 0
    while a[at:at + TURN_BYTES] == b[at:at + TURN_BYTES]:
        at += TURN_BYTES
    return at // TURN_BYTES


class Skeleton:
    """The trie of the cuts between ranges. A node is known by its depth and the first cut below it."""

    def __init__(self, cuts: list[tuple[bytes, int]]):
        self.cuts, self.first = cuts, []
        for i, (path, _) in enumerate(cuts):
            shared = _shared_turns(cuts[i - 1][0], path) + 1 if i else 0
            self.first.append((self.first[-1][:shared] if i else []) + [i] * (len(path) // TURN_BYTES + 1 - shared))

    def range_of(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.cuts, (path, conv_id))

    def cuts_above(self, at: int, path: bytes) -> list[int]:
        """The first cuts of those nodes above ``path``, in range ``at``, that are on the skeleton, from the root down."""
        best: list[int] = []
        for i in (at - 1, at):
            if 0 <= i < len(self.cuts):
                found = self.first[i][:_shared_turns(self.cuts[i][0], path) + 1]
                best = max(best, found, key=len)
        return best

    def add_up(self, parts: dict[tuple[int, int], list[int]]) -> list[tuple[int, ...]]:
        """(cut, *node) for each node, from the sums [conv_id, n_convs, n_children, n_leaves, saved_tokens] of its parts."""
        nodes = sorted({(d, c) for firsts in self.first for d, c in enumerate(firsts)}, reverse=True)
        for depth, cut in nodes:
            own = parts[cut, depth]
            own[3] = own[3] or 1
            if depth:
                length = int.from_bytes(self.cuts[cut][0][depth * TURN_BYTES - 4:depth * TURN_BYTES], "big")
                own[4] += (own[1] - 1) * length
                above = parts[self.first[cut][depth - 1], depth - 1]
                above[0] = min(above[0], own[0])
                for i, more in ((1, own[1]), (2, 1), (3, own[3]), (4, own[4])):
                    above[i] += more
        return [(cut, parts[cut, d][0], d, parts[self.first[cut][d - 1], d - 1][0] if d else None, *parts[cut, d][1:]) for d, cut in nodes]


class _Node:
    """An open node of the range at hand; ``cut`` is set for nodes on the skeleton."""

    __slots__ = ("cut", "length", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ids", "waiting")

    def __init__(self, cut: int | None, length: int):
        self.cut, self.length, self.conv_id = cut, length, None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.ids, self.waiting = [], []


def _finish_range(rows: Iterator[tuple[int, bytes, int]], skeleton: Skeleton) -> Iterator[tuple]:
    """Rows of ``PARTS`` for the nodes of sorted (range, path, conv_id) rows.

    A node's children wait until its smallest conversation is known. On the skeleton this takes
    other ranges, so there they only name the parent's cut.
    """
    open_nodes: list[_Node] = []
    before, now = b"", None

    def close(down_to: int) -> Iterator[tuple]:
        while len(open_nodes) > down_to:
            node, depth = open_nodes.pop(), len(open_nodes)
            for child in node.waiting:
                yield (*child[:4], node.conv_id, *child[5:])
            parent = open_nodes[-1] if open_nodes else None
            if node.cut is not None:
                yield (node.cut, depth, None, node.conv_id, None, node.n_convs, node.n_children, node.n_leaves, node.saved, node.ids)
                continue
            node.n_leaves = node.n_leaves or 1
            node.saved += (node.n_convs - 1) * node.length
            row = (None, depth, parent and parent.cut, node.conv_id, None, node.n_convs, node.n_children, node.n_leaves, node.saved, node.ids)
            if parent is None or parent.cut is not None:
                yield row
            else:
                parent.waiting.append(row)
            if parent is not None:
                parent.conv_id = node.conv_id if parent.conv_id is None else min(parent.conv_id, node.conv_id)
                parent.n_convs += node.n_convs
                parent.n_children += 1
                parent.n_leaves += node.n_leaves
                parent.saved += node.saved

    for at, path, conv_id in rows:
        if at != now:
            yield from close(0)
            before, now = b"", at
        yield from close(_shared_turns(before, path) + 1)
        depth = len(path) // TURN_BYTES
        if len(open_nodes) <= depth:
            cuts = skeleton.cuts_above(at, path)
            for d in range(len(open_nodes), depth + 1):
                length = int.from_bytes(path[d * TURN_BYTES - 4:d * TURN_BYTES], "big") if d else 0
                open_nodes.append(_Node(cuts[d] if d < len(cuts) else None, length))
        node = open_nodes[-1]
        node.ids.append(conv_id)
        node.n_convs += 1
        node.conv_id = conv_id if node.conv_id is None else min(node.conv_id, conv_id)
        before = path
    yield from close(0)


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 20_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns], strict=True)


def _cut_ranges(paths: DataFrame) -> tuple[Skeleton, int]:
    """The skeleton of evenly spaced cuts through a hashed sample of ``paths``, and the number of ranges."""
    convs, size = paths.agg(F.count(F.lit(1)), F.sum(F.octet_length("path") / TURN_BYTES + 1)).first()
    tasks = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(int(size or 0) // RANGE_TURNS + 1, min(tasks, convs // 1000 + 1))
    share = max(1, convs // (SAMPLES_A_RANGE * ranges))
    sample = sorted((bytes(r["path"]), r["conv_id"]) for r in paths.filter(F.xxhash64("conv_id") % share == 0).collect()) if ranges > 1 else []
    return Skeleton(sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)} if sample else [])), ranges


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of the trie of ``conversations`` (conv_id, turns), where turns come from :func:`turn_key`.

    ``nodes`` has one row for each distinct sequence of first turns, the empty one included:
    ``conv_id`` (the smallest that starts with it), ``depth``, ``parent_conv_id`` (null for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below or at it) and
    ``saved_tokens``: characters that need not be processed again if each shared turn is processed
    once, for the node and all below it.

    ``ends`` (conv_id, depth, ids) lists the conversations that end at a node in ascending order. A
    long list takes several rows; they follow each other by their first ids.

    Null turns count as none. Conversations with a repeated id are counted each time. An empty
    table has no nodes.
    """
    path = F.unhex(F.array_join(F.transform(F.coalesce("turns", F.array().cast("array<binary>")), F.hex), ""))
    paths = materialize(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), path.alias("path")), "conversation-paths")
    skeleton, ranges = _cut_ranges(paths)
    session = paths.sparkSession
    sent = session.sparkContext.broadcast(skeleton)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = [sent.value.range_of(p, i) for i, p in _rows([batch])]
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), batch.column(1), batch.column(0)], ["range", "path", "conv_id"])

    dealt = paths.mapInArrow(deal, "range int, path binary, conv_id bigint")
    in_order = dealt.repartitionById(ranges, F.col("range")).sortWithinPartitions("range", "path", "conv_id")
    parts = materialize(in_order.mapInArrow(lambda b: _batches(_finish_range(_rows(b), sent.value), PARTS), PARTS_DDL), "trie-parts")

    sums = parts.filter("cut is not null").groupBy("cut", "depth").agg(
        F.min("conv_id"), *[F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    no_conversation = 1 << 63  # above every id
    found = {(r[0], r[1]): [no_conversation if r[2] is None else r[2], *r[3:]] for r in sums.collect()}
    spanning = F.broadcast(session.createDataFrame(skeleton.add_up(found), "cut bigint, " + NODE))
    above = spanning.select(F.col("cut").alias("parent_cut"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above_conv_id"))
    whole = parts.filter("cut is null")
    nodes = whole.join(above, ["parent_cut", "depth"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id")).select(*NODE_COLUMNS).unionByName(spanning.select(*NODE_COLUMNS))
    lists = parts.filter("cut is not null").select("cut", "depth", "ids").join(spanning.select("cut", "depth", "conv_id"), ["cut", "depth"])
    ends = whole.select("conv_id", "depth", "ids").unionByName(lists.select("conv_id", "depth", "ids")).filter(F.size("ids") > 0)
    return nodes, ends
