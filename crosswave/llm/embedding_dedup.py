"""Near-duplicate embeddings by a PCA-ordered tiled comparison.

Vectors of a label are sorted by their leading principal component and cut into tiles. Unit
vectors whose cosine reaches the threshold are close in every direction, so tiles that lie too far
apart in the leading component are never compared. Within a pair of tiles, inner products are
accumulated over the principal components, the strongest first. What the rest can add is at most
the product of the two remaining norms, so most pairs are settled after a few components. Those
left are decided by the cosine of the vectors themselves, in double precision.

Equal vectors are compared once. A pair of tiles returns counts and the links that connect what
belongs together, never all pairs. Every pair is compared or excluded by its bound, so none is
missed; for vectors that differ in no particular direction the number of tile pairs grows with the
square of a label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosswave.llm.common import col, join_groups, unused_names, without
from crosswave.llm.components import components
from crosswave.operators.numbering import place_in_group
from crosswave.session import materialize

TILE_NUMBERS = 1 << 21
BASIS_ROWS = 20_000
STEPS = (4, 8, 16, 32)
BLOCK = 1024
SPARSE = 32
ROUNDING = 1e-9
RESULT = ("n_links", "component_id", "kept")


def usable(vector: Column) -> Column:
    """True for vectors with a direction: not null, no null, infinite or NaN component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthonormal columns, in order of how much of the unit vectors' length they hold."""
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


def _unit(column: pa.Array, size: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # keeps squares within range
    return values / np.linalg.norm(values, axis=1, keepdims=True)


class _Groups:
    """Connected groups of numbered rows; a group is named by its smallest row."""

    def __init__(self, rows: int):
        self.top = np.arange(rows)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.top[a], self.top[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.top, np.maximum(a, b), np.minimum(a, b))
            while (self.top[self.top] != self.top).any():
                self.top = self.top[self.top]


def _pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows of left, rows of right) whose cosine is at least ``least``, in blocks."""
    turned = [side @ axes for side in (left, right)]
    steps = [s for s in STEPS if s < left.shape[1]] + [left.shape[1]]
    rest = [{s: np.sqrt((side[:, s:] ** 2).sum(axis=1)) for s in steps} for side in turned]
    for i in range(0, len(left), BLOCK):
        for j in range(0, len(right), BLOCK):
            rows, others, done = slice(i, i + BLOCK), slice(j, j + BLOCK), 0
            product = 0.0
            for step in steps:
                product = product + turned[0][rows, done:step] @ turned[1][others, done:step].T
                open_ = product + np.outer(rest[0][step][rows], rest[1][step][others]) >= least - ROUNDING
                done, count = step, np.count_nonzero(open_)
                if count * SPARSE < open_.size:
                    break
            a, b = np.nonzero(open_)
            for at in range(0, len(a), 1 << 16):
                x, y = a[at:at + (1 << 16)] + i, b[at:at + (1 << 16)] + j
                alike = np.einsum("ij,ij->i", left[x], right[y]) >= least
                yield x[alike], y[alike]


def _compare(axes: dict[int, np.ndarray], least: float):
    """A function that compares the two tiles of a pair: (pair, second, node, copies, vector) to (node, links, other)."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        second = table["second"].to_numpy()
        nodes, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        vectors = table["vector"].combine_chunks()
        size = len(vectors[0])
        units = _unit(vectors, size)
        basis = axes.get(size, np.eye(size))
        first, last = np.flatnonzero(second == 0), np.flatnonzero(second == 1)
        same = not len(last)
        last = first if same else last
        links, groups = np.zeros(len(nodes), np.int64), _Groups(len(nodes))
        for a, b in _pairs(units[first], units[last], basis, least):
            a, b = first[a], last[b]
            if same:
                a, b = a[a < b], b[a < b]
            links += np.bincount(a, copies[b], len(nodes)).astype(np.int64) + np.bincount(b, copies[a], len(nodes)).astype(np.int64)
            groups.join(a, b)
        found = np.flatnonzero(links)
        return pa.table({"node": nodes[found], "links": links[found], "other": nodes[groups.top[found]]})

    return compare


def _tile_pairs(placed: DataFrame, least: float) -> DataFrame:
    """(group, tile, pair, second): for every two tiles near enough, and every tile with itself, a pair and its sides."""
    span = placed.groupBy("group", "tile").agg(F.min("lead").alias("low"), F.max("lead").alias("high"))
    other = span.select("group", F.col("tile").alias("tile2"), F.col("low").alias("low2"), F.col("high").alias("high2"))
    reach = (2 - 2 * least) ** 0.5 + ROUNDING
    near = span.join(other, "group").filter((F.col("tile") <= F.col("tile2")) & (F.col("low2") - F.col("high") <= reach))
    pair = F.struct("group", "tile", "tile2").alias("pair")
    sides = near.select(pair, "group", "tile", F.lit(0).alias("second"))
    return sides.unionByName(near.filter("tile < tile2").select(pair, "group", F.col("tile2").alias("tile"), F.lit(1).alias("second")))


def _links(vectors: DataFrame, least: float) -> DataFrame:
    """(node, links, other) of distinct ``vectors`` (group, node, copies, vector), one row for each tile pair that links a node."""
    sample = vectors.select("vector").orderBy(F.xxhash64("node")).limit(BASIS_ROWS).toArrow()["vector"].combine_chunks()
    lengths = np.asarray(sample.value_lengths())
    axes = {int(n): principal_axes(_unit(sample.filter(pa.array(lengths == n)), int(n))) for n in np.unique(lengths)}

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            along, column = np.zeros(len(batch)), batch.column("vector")
            sizes = np.asarray(column.value_lengths())
            for n in np.unique(sizes):
                units = _unit(column.filter(pa.array(sizes == n)), int(n))
                along[sizes == n] = units @ axes[n][:, 0] if n in axes else units[:, 0]
            yield batch.append_column("lead", pa.array(along))

    schema = T.StructType([*vectors.schema.fields, T.StructField("lead", T.DoubleType())])
    placed = place_in_group(vectors.mapInArrow(lead, schema), "group", ["lead", "node"])
    tile = F.floor(F.col("place") * F.size("vector") / TILE_NUMBERS)
    placed = materialize(placed.select("group", "node", "copies", "vector", "lead", tile.alias("tile")), "embedding-tiles")
    sides = placed.join(_tile_pairs(placed, least), ["group", "tile"]).select("pair", "second", "node", "copies", "vector")
    return sides.groupBy("pair").applyInArrow(_compare(axes, least), "node bigint, links bigint, other bigint")


def near_duplicates(docs: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """``docs`` with ``n_links``, ``component_id`` and ``kept``; input columns of these names are replaced.

    Two vectors link if they have the same label and length and a cosine of at least ``least``.
    ``n_links`` counts the other vectors linked directly. ``component_id`` is the smallest id
    reachable by links, and ``kept`` marks the vector with that id.

    A vector without a direction (see :func:`usable`), label or id links with nothing and is kept.
    Ids are whole numbers; rows that share one count as copies only if their vectors are equal. An
    empty table gives an empty result.
    """
    key, copies = unused_names(docs, "vector_key", "vector_copies")
    vector = col(vector_col)
    compared = usable(vector) & col(label_col).isNotNull() & col(id_col).isNotNull()
    rest = without(docs, *RESULT)
    digest = F.struct(F.xxhash64(vector), F.xxhash64(F.lit("second"), vector))
    keyed = docs.filter(compared).select(
        *rest, F.struct(col(label_col).alias("label"), F.size(vector).alias("size"), digest.alias("digest")).alias(key))
    classes = materialize(keyed.groupBy(key).agg(
        F.min(col(id_col)).cast("bigint").alias("node"), F.count(F.lit(1)).alias("copies"), F.first(vector).alias("vector")), "embeddings")
    links = materialize(_links(classes.select(F.struct(f"{key}.label", f"{key}.size").alias("group"), "node", "copies", "vector"), least), "embedding-links")
    found = links.groupBy("node").agg(F.sum("links").alias("links"))
    together = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    nodes = classes.drop("vector").join(found, "node", "left").join(together, "node", "left").select(
        key, F.col("copies").alias(copies), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    linked = join_groups(keyed, nodes, key, copies, docs.count()).select(*rest, "n_links", "component_id")
    alone = docs.filter(~compared).select(*rest, F.lit(0).cast("bigint").alias("n_links"), col(id_col).cast("bigint").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", col(id_col).eqNullSafe(F.col("component_id")))
