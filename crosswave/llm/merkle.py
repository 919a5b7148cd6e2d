"""A Merkle tree over the rows of a dataset, with the siblings that prove each row's place in it.

Rows are leaves in the order of their ids, one tree for each group. Every 16 consecutive nodes
have a parent; when one node is left, it is the group's subroot. The subroots are joined in the
same way into one root, so two copies of a dataset are equal if their roots are.

A parent is built by a slot pivot: conditional aggregates spread its children into 16 columns.
Hashing the columns together gives the parent. The columns other than a child's own are its
siblings. Digests are lowercase hex SHA-256 and are hashed as text. A parent's group never holds
more than 16 rows, however large a source is, and each floor is written before the next is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswave.llm.common import col
from crosswave.operators.numbering import place_in_group
from crosswave.session import materialize

FANOUT = 16
RESULT = ("leaf", "subroot", "root", "path")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values: each as its length in bytes, a colon and its text, or ``-`` for null.

    The lengths keep values apart, so moving text from one column to the next changes the digest.
    """
    texts = [v.cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return digest(F.concat(*written))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings in its ``path``."""
    return F.aggregate(path, leaf, lambda own, floor: digest(F.concat(floor["before"], own, floor["after"])))


def siblings(path: Column) -> Column:
    """The digests of all siblings in a ``path`` as one text, from the leaf's floor up, left to right."""
    return F.array_join(F.transform(path, lambda floor: F.concat(floor["before"], floor["after"])), "")


def _floors(nodes: DataFrame) -> list[DataFrame]:
    """All floors above ``nodes`` (tree, place, group_rows, hash and perhaps row), the lowest first.

    A floor's rows have the same columns and ``children``. A tree that is down to one node goes no higher.
    """
    floors, most = [], nodes.agg(F.max("group_rows")).first()[0] or 0
    child = F.struct(*[c for c in ("hash", "row") if c in nodes.columns])
    while most > 1:
        slots = [F.first(F.when(F.col("place") % FANOUT == k, child), ignorenulls=True).alias(f"slot{k}") for k in range(FANOUT)]
        pivoted = nodes.filter("group_rows > 1").groupBy("tree", "group_rows", F.floor(F.col("place") / FANOUT).alias("place")).agg(*slots)
        together = F.concat(*[F.coalesce(F.col(f"slot{k}")["hash"], F.lit("")) for k in range(FANOUT)])
        nodes = materialize(pivoted.select(
            "tree", "place", F.ceil(F.col("group_rows") / FANOUT).alias("group_rows"), digest(together).alias("hash"),
            F.filter(F.array(*[f"slot{k}" for k in range(FANOUT)]), lambda c: c.isNotNull()).alias("children")), "merkle-floor")
        floors.append(nodes)
        child, most = F.struct("hash"), -(-most // FANOUT)
    return floors


def _top_nodes(nodes: DataFrame, floors: list[DataFrame]) -> DataFrame:
    """(tree, subroot): the last node of each tree."""
    tops = nodes.filter("group_rows = 1").select("tree", F.col("hash").alias("subroot"))
    for floor in floors:
        tops = tops.unionByName(floor.filter("group_rows = 1").select("tree", F.col("hash").alias("subroot")))
    return tops


def _with_paths(nodes: DataFrame, floors: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(row, leaf, subroot, root, path) of every leaf; ``tops`` has (tree, subroot, root, path) of each tree."""
    above = None
    for floor in reversed(floors):
        placed = floor.filter("group_rows = 1").join(tops, "tree")
        if above is not None:
            placed = placed.unionByName(floor.filter("group_rows > 1").join(above.drop("child"), ["tree", "place"]))
        hashes = F.transform("children", lambda c: c["hash"])
        beside = F.struct(F.array_join(F.slice(hashes, F.lit(1), F.col("slot")), "").alias("before"),
                          F.array_join(F.slice(hashes, F.col("slot") + 2, F.lit(FANOUT)), "").alias("after"))
        each = placed.select("*", F.posexplode("children").alias("slot", "child"))
        above = each.select("tree", (F.col("place") * FANOUT + F.col("slot")).alias("place"), "child", "subroot", "root",
                            F.concat(F.array(beside), "path").alias("path"))
    alone = nodes.filter("group_rows = 1").join(tops, "tree").select("row", F.col("hash").alias("leaf"), *RESULT[1:])
    if above is None:
        return alone
    return alone.unionByName(above.select(F.col("child")["row"].alias("row"), F.col("child")["hash"].alias("leaf"), *RESULT[1:]))


def manifest(rows: DataFrame, leaf: Column, group_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """``rows`` with ``leaf``, the ``subroot`` of their group, the ``root`` of all and their ``path``.

    ``leaf`` is each row's digest, such as :func:`leaf_digest` gives. ``path`` lists for each floor
    the siblings ``before`` and ``after`` the node, as texts. Input columns of these names are
    replaced. All other columns travel with the tree, so pass only those that are needed.

    Groups are ordered by their text, a null group comes first. Null ids come first in their
    group. Rows with equal ids are ordered by digest, so repeated rows are leaves side by side. A
    group's only row is its subroot, an only subroot the root. An empty table gives an empty result.
    """
    kept = [col(c) for c in rows.columns if c.lower() not in RESULT]
    tree = F.coalesce(F.concat(F.lit("+"), col(group_col).cast("string")), F.lit(""))
    leaves = place_in_group(rows.select(tree.alias("tree"), col(id_col).alias("id"), leaf.alias("hash"), F.struct(*kept).alias("row")),
                            "tree", ["id", "hash"])
    floors = _floors(leaves)
    tops = _top_nodes(leaves, floors)
    of_groups = place_in_group(tops.select(F.lit("").alias("tree"), F.struct("tree", "subroot").alias("row"), F.col("subroot").alias("hash"),
                                           F.col("tree").alias("name")), "tree", ["name"])
    upper = _floors(of_groups)
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    root = _top_nodes(of_groups, upper).select("tree", F.lit("").alias("subroot"), F.col("subroot").alias("root"), no_path.alias("path"))
    groups = materialize(_with_paths(of_groups, upper, root).select("row.*", "root", "path"), "merkle-subroots")
    return _with_paths(leaves, floors, groups).select("row.*", *RESULT)
