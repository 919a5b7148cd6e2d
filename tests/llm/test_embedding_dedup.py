"""Near-duplicate embeddings against a comparison of all pairs, on invented vectors."""

from __future__ import annotations

import numpy as np
import pytest

from crosswave.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, kept string, node int, copies string"


def vectors(seed: int, size: int = 24) -> list[tuple]:
    """Random directions, families of near copies, a chain, equal vectors and odd rows."""
    dice = np.random.default_rng(seed)
    bases = dice.normal(size=(60, size))
    chain = np.cumsum(np.vstack([bases[0], dice.normal(size=(40, size)) * 0.17]), axis=0)
    many = np.vstack([bases, bases[dice.integers(0, 6, 300)] + dice.normal(size=(300, size)) * 0.08, chain, chain[:5] * 3, [bases[1]] * 50])
    rows = [(i * 7 % 1009, [float(x) for x in v], i % 2, "in", 1, "c") for i, v in enumerate(many.astype(np.float32))]
    odd = [None, [], [0.0] * size, [float("nan")] * size, [float("inf")] + [1.0] * (size - 1), [None] + [1.0] * (size - 1), rows[0][1][:5], [1e-30] * size, [2e30] * size]
    rows += [(2000 + i, v, 0, None, None, None) for i, v in enumerate(odd)]
    return rows + [(3000, rows[0][1], None, None, None, None), (3001, rows[0][1], None, None, None, None), (None, rows[0][1], 0, None, None, None)]


def all_pairs(rows: list[tuple], least: float) -> dict:
    def unit(v):
        if not v or None in v or not np.isfinite(v).all() or not np.any(v):
            return None
        v = np.array(v, np.float64)
        return v / np.linalg.norm(v)

    units = [unit(r[1]) if r[0] is not None and r[2] is not None else None for r in rows]
    links = {i: [j for j, w in enumerate(units) if i != j and v is not None and w is not None and len(v) == len(w)
                 and rows[i][2] == rows[j][2] and v @ w >= least] for i, v in enumerate(units)}
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        top = None if rows[i][0] is None else min(rows[j][0] for j in seen)
        out[rows[i][0]] = (len(links[i]), top, rows[i][0] == top)
    return out


@pytest.mark.parametrize("tile", [1 << 21, 24 * 40])
def test_equals_all_pairs_for_every_tile_size(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_dedup, "TILE_NUMBERS", tile)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 32)
    rows = vectors(tile)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = embedding_dedup.near_duplicates(docs)
    assert found.columns == ["vec_id", "embedding", "label", "node", "copies", "n_links", "component_id", "kept"]
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found.collect()}
    want = all_pairs(rows, 0.98)
    assert len(got) == len(rows)
    assert {k: (v, want[k]) for k, v in got.items() if v != want[k]} == {}
    assert max(v[0] for v in got.values()) > 20


def test_an_empty_table_and_one_without_usable_vectors(spark):
    docs = spark.createDataFrame([(1, None, 1, None, None, None), (2, [0.0], 1, None, None, None)], SCHEMA)
    assert embedding_dedup.near_duplicates(docs.limit(0)).count() == 0
    assert {(r["vec_id"], r["n_links"], r["kept"]) for r in embedding_dedup.near_duplicates(docs).collect()} == {(1, 0, True), (2, 0, True)}
