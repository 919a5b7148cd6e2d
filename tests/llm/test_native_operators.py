"""De-duplication, sharding, mixing and fingerprints against plain Python, on small invented rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crosswave.llm import exact_dedup, fingerprint, mixing, sharding

SCHEMA = "doc_id long, text string, source string, kept string, size string, bit int, word string"


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the tests: copies, nulls, empty ones, a very long one, a repeated row."""
    texts = ["a b c d e f", "", None, "a b c d e f", "x" * 50_000, "one two three four five", "a b c d e f ",
             " \t\n", "a a a a a a a a", "ä ö ü ß € 漢字 one", "a b c d e f", "word " * 9_000]
    out = [(i, t, f"s{i % 3}" if i % 5 else None, "input", "input", 1, "w") for i, t in enumerate(texts * 3)]
    return out + [out[5], (None, "no id", "s1", None, None, None, None), (None, "a b c d e f", "s1", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_mark_copies_equals_grouping_by_text(docs, rows):
    ids = defaultdict(list)
    for r in rows:
        ids[r[1] or ""].append(r[0])
    got = exact_dedup.mark_copies(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        group = ids[r["text"] or ""]
        keep = max((i for i in group if i is not None), default=None)
        assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(group), r["doc_id"] == keep)
        assert r["text_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()


def test_drop_copies_leaves_one_row_for_each_text(docs, rows):
    out = exact_dedup.drop_copies(docs)
    assert out.columns == docs.columns
    got = Counter((r["text"] or "") for r in out.collect())
    assert got == Counter({r[1] or "" for r in rows})


def test_a_full_bit_table_changes_no_result(docs, monkeypatch):
    expected = Counter(exact_dedup.mark_copies(docs).drop("source").collect())
    monkeypatch.setattr(exact_dedup, "MAX_BITS", 64)
    assert Counter(exact_dedup.mark_copies(docs).drop("source").collect()) == expected


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark):
    docs = spark.range(5000).withColumn("shard", F.lit("input")).withColumnRenamed("id", "doc_id")
    got = sharding.assign_shards(docs, 12).collect()
    grown = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(docs, 13).collect()}
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert grown[r["doc_id"]] == r["grown_shard"] and r["grown_shard"] in (r["shard"], 12)
    assert set(slots) == set(range(12))
    assert all(sorted(s) == list(range(len(s))) and 300 < len(s) < 540 for s in slots.values())
    assert 250 < sum(r["grown_shard"] == 12 for r in got) < 520


def test_shards_of_odd_rows(docs, spark):
    got = sharding.assign_shards(docs, 3).collect()
    assert len(got) == docs.count() and len({r["shard"] for r in got if r["doc_id"] is None}) == 1
    assert len({(r["shard"], r["slot"]) for r in got}) == len(got)
    assert sharding.assign_shards(docs.limit(0), 3).count() == 0


def _targets(sizes, weights, total, low, high):
    """Share by weight again and again until no source is above its limit."""
    out, open_ = {s: low * n for s, n in sizes.items()}, set(sizes)
    left = total * sum(sizes.values()) - sum(out.values())
    while open_:
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        above = {s for s in open_ if share[s] > (high - low) * sizes[s]}
        if not above:
            return out | {s: out[s] + share[s] for s in open_}
        for s in above:
            out[s] = high * sizes[s]
            left -= (high - low) * sizes[s]
        open_ -= above
    return out


@pytest.mark.parametrize("low", [0.0, 1.0])
def test_mix_meets_its_targets(spark, low):
    rows = [(i, "w " * (i % 90), "abcdefg"[min(6, i % 11)] if i % 11 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sources = mixing.source_sizes(docs)
    weight = F.when(F.col("source").isin("a", "b", "c"), 9.0).otherwise(1.0)
    plan = mixing.plan_targets(sources.withColumn("knots", mixing.schedule([0, 0.5, 1], [weight, weight * 2, weight])),
                               total=1.5, at_least=low)
    sizes = {r["source"]: r["source_size"] for r in plan.collect()}
    expected = _targets(sizes, {s: 9.0 if s in ("a", "b", "c") else 1.0 for s in sizes}, 1.5, low, 2.0)
    taken, seen = Counter(), 0
    for r in mixing.mix(docs, plan).collect():
        words = sum(t["words"] for t in r["takes"])
        assert words <= 2 * r["size"] and r["size"] == len(r["text"].split())
        assert r["target"] == pytest.approx(expected[r["source"]])
        assert all(0 <= t["position"] <= 1 for t in r["takes"])
        taken[r["source"]] += words
        seen += 1
    assert seen == len(rows)
    assert all(abs(taken[s] - t) <= 2 for s, t in expected.items())


def test_positions_follow_the_schedule(spark):
    """Source a is only wanted in the first half, b evenly: every position must match its demand."""
    docs = spark.createDataFrame([(i, "w w", "ab"[i % 2]) for i in range(4000)], "doc_id long, text string, source string")
    falling = F.when(F.col("source") == "a", 1.0).otherwise(0.5)
    end = F.when(F.col("source") == "a", 0.0).otherwise(0.5)
    plan = mixing.plan_targets(mixing.source_sizes(docs).withColumn("knots", mixing.schedule([0, 1], [falling, end])))
    at = defaultdict(list)
    for r in mixing.mix(docs, plan).collect():
        at[r["source"]] += [t["position"] for t in r["takes"]]
    early = {s: sum(p < 0.5 for p in x) / len(x) for s, x in at.items()}
    assert early["a"] == pytest.approx(0.75, abs=0.01) and early["b"] == pytest.approx(0.5, abs=0.01)


def test_training_order_repeats_whole_documents(docs, rows):
    sources = mixing.source_sizes(docs).withColumn("knots", mixing.schedule([0, 1], [F.lit(1.0), F.lit(1.0)]))
    out = mixing.in_training_order(docs, mixing.plan_targets(sources, total=1.4, at_least=1.0))
    assert out.columns == docs.columns
    got, had = Counter(tuple(r) for r in out.collect()), Counter(rows)
    assert set(got) == set(had) and all(had[r] <= n <= 2 * had[r] for r, n in got.items())
    empty = docs.limit(0)
    plan = mixing.plan_targets(mixing.source_sizes(empty).withColumn("knots", mixing.schedule([0, 1], [F.lit(1.0), F.lit(1.0)])))
    assert mixing.in_training_order(empty, plan).count() == 0


def test_next_documents_and_edited_texts(docs, rows):
    with_id = [r for r in rows if r[0] is not None and rows.count(r) == 1]
    plain = docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    order = sorted({r[0]: r[1] or "" for r in rows if r[0] is not None}.items(), reverse=True)
    following = {i: order[(n + 1) % len(order)][1] for n, (i, _) in enumerate(order)}
    got = fingerprint.compare_with_next(plain).collect()
    assert len(got) == len(order) and len(with_id) == len(order) - 1
    prints = {}
    for r in got:
        t = r["text"] or ""
        half = len(t) // 2
        assert r["n_chars"] == len(t) and r["edited"] == t[:len(t) - half] + following[r["doc_id"]][:half]
        assert prints.setdefault(t, r["fingerprint"]) == r["fingerprint"]
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
        assert r["near_next"] == 1 or t != following[r["doc_id"]]
    assert fingerprint.compare_with_next(docs).count() == len(rows)
    assert fingerprint.compare_with_next(docs.limit(0)).count() == 0


def test_fingerprints_see_order_repetition_and_edits(spark):
    words = re.findall(r"\w+", " ".join(hashlib.sha256(str(i).encode()).hexdigest()[:6] for i in range(400)))
    half = len(words) // 2
    texts = {"same": words, "edited": words[:-40] + ["new"] * 40, "turned": words[half:] + words[:half],
             "reversed": words[::-1], "twice": words * 2}
    df = spark.createDataFrame([(k, " ".join(w), " ".join(words)) for k, w in texts.items()], "name string, a string, b string")
    df = fingerprint.add_fingerprint(fingerprint.add_fingerprint(df, F.col("a"), "x"), F.col("b"), "y")
    near = {r["name"]: r["n"] for r in df.select("name", fingerprint.likeness(F.col("x"), F.col("y")).alias("n")).collect()}
    assert near["same"] == 1 and near["reversed"] == 0
    assert 0.5 < near["edited"] < 1 and near["twice"] < 0.9 and near["edited"] > near["twice"]


def test_fingerprints_follow_edits_in_short_texts_and_without_spaces(spark):
    """Half of each text is kept, or only one character changed; the long ones are random characters."""
    rng = random.Random(5)
    han, thai = ("".join(chr(rng.randrange(a, b)) for _ in range(1200)) for a, b in ((0x4E00, 0x9000), (0x0E01, 0x0E2F)))
    rows = [(t, t[:len(t) // 2] + other[:len(t) // 2], t[:-2] + "#" + t[-1:], other) for t, other in (
        (han, han[::-1]), (thai, thai[::-1]), ("three short words", "quite another text"), ("abcdefghijklm" * 2, "zyxwvutsrqpon" * 2))]
    df = spark.createDataFrame(rows, "a string, half string, typo string, other string")
    for name in df.columns:
        df = fingerprint.add_fingerprint(df, F.col(name), f"{name}_print")
    near = df.select(*[fingerprint.likeness(F.col("a_print"), F.col(f"{x}_print")).alias(x) for x in ("half", "typo", "other")]).collect()
    assert all(0.1 < r["half"] < r["typo"] < 1 and r["other"] < 0.1 for r in near), near
