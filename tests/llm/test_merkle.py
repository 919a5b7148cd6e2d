"""The Merkle manifest against a plain Python tree, on small invented rows."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from crosswave.llm import merkle

SCHEMA = "doc_id long, source string, text string, root string, slot int, place string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(hashes: list[str]) -> tuple[str, list[str]]:
    """(top, siblings of each leaf as one text)."""
    proofs, where, nodes = [""] * len(hashes), list(range(len(hashes))), hashes
    while len(nodes) > 1:
        for leaf, at in enumerate(where):
            run = nodes[at - at % 16:at - at % 16 + 16]
            proofs[leaf] += "".join(run[:at % 16] + run[at % 16 + 1:])
        where = [at // 16 for at in where]
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def leaf_of(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def expected(rows: list[tuple]) -> dict[str, tuple]:
    ordered = sorted(((r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf_of(r)) for r in rows))
    tops, leaves = [], []
    for _, group in groupby(ordered, key=lambda r: r[:2]):
        hashes = [r[4] for r in group]
        top, proofs = tree(hashes)
        tops.append(top)
        leaves.append((hashes, proofs))
    root, upper = tree(tops)
    return {h: (top, root, p + above) for top, above, (hashes, proofs) in zip(tops, upper, leaves, strict=True)
            for h, p in zip(hashes, proofs, strict=True)}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17, "ä": 1, None: 300, "": 2}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_every_leaf_has_its_place_and_proof(spark, sizes):
    rows = [(i, s, None if i % 7 == 0 else "Text ä" * (i % 5), "in", 1, "p") for s, n in sizes.items() for i in range(100, 100 + n)]
    rows += [(None, "a", "no id", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaf = merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    proved = merkle.manifest(docs, leaf)
    got = proved.select("*", merkle.siblings(F.col("path")).alias("proof"), merkle.fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    want = expected(rows)
    assert len(got) == len(rows)
    for r in got:
        assert r["leaf"] == leaf_of((r["doc_id"], r["source"], r["text"]))
        assert (r["subroot"], r["root"], r["proof"]) == want[r["leaf"]]
        assert r["folded"] == r["root"]


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "x", "", 0, "")] * 20, SCHEMA)
    leaf = merkle.leaf_digest(F.col("doc_id"), F.col("text"))
    got = merkle.manifest(docs, leaf).select("root", merkle.fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert len(got) == 20 and {r["folded"] for r in got} == {got[0]["root"]}
    assert merkle.manifest(docs.limit(0), leaf).count() == 0


def test_a_changed_or_moved_value_is_noticed(spark):
    docs = spark.createDataFrame([(i, "a", f"text {i}", "", 0, "") for i in range(40)], SCHEMA)
    proved = merkle.manifest(docs, merkle.leaf_digest(F.col("source"), F.col("text")))
    now = F.when(F.col("doc_id") == 7, merkle.leaf_digest(F.lit("at"), F.lit("ext 7"))).otherwise(F.col("leaf"))
    bad = proved.where(merkle.fold(now, F.col("path")) != F.col("root")).select("doc_id").collect()
    assert [r["doc_id"] for r in bad] == [7]
