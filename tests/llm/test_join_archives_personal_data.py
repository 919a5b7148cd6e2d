"""Similarity join, web archives and personal data on small invented rows; then the whole pipeline."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crosswave.llm import ngram_join, personal_data, queries, warc
from crosswave.llm.tagger import Tagger


def _shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else ({tuple(words)} if words else set())


@pytest.fixture(scope="module")
def near_copies():
    """A family of edited copies, texts that only share a passage, exact copies and odd rows."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    base, passage = [word() for _ in range(120)], [word() for _ in range(60)]
    texts = []
    for _ in range(330):
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [" ".join([word() for _ in range(60)] + passage + [word() for _ in range(30)]) for _ in range(80)]
    texts += [None, "", "  \t\n", "one two", "One  TWO", "a b c d e", "a b c d e f", "x y " * 20_000, texts[3], texts[3], "É é É é É"]
    return texts


def test_groups_equal_those_of_all_pairs(spark, near_copies):
    sets, root = [_shingles(t) for t in near_copies], list(range(len(near_copies)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    docs = spark.createDataFrame(list(enumerate(near_copies)), "doc_id long, text string").repartition(5)
    got = {r["id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert 3 < len(set(root[:330])) < 330, "the family should neither fall apart nor be one group"
    assert ngram_join.near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages: copies above and below the smallest size of a revisit, null html, odd addresses."""
    html = ["<p>" + "same page " * 20, "small", None, "", "ünï " * 40, "<p>" + "same page " * 20, "small", "x" * 300_000]
    rows = [(i, f"http://example.com/{i}\r\nX: y" if i % 3 else None, html[i % len(html)], "extra", "more") for i in range(60)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string, payload string")


@pytest.mark.parametrize("dictionary", [b"", b"made-up raw dictionary: same page same page " * 20])
def test_archives_round_trip(spark, pages, tmp_path, dictionary):
    path = str(tmp_path / "archives")
    warc.write_archives(warc.with_revisits(pages), path, dictionary, archives=3)
    got = {r["page_id"]: r for r in warc.read_archives(spark, path).withColumns(
        {"page_id": warc.page_id("record_id").cast("long"), "of": warc.page_id("refers_to").cast("long")}).collect()}
    first = {}
    source = {r["page_id"]: (r["html"] or "").encode() for r in pages.collect()}
    assert len(got) == len(source)
    for i, payload in sorted(source.items()):
        r, of = got[i], first.setdefault(payload, i)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = len(payload) >= 100 and of != i
        assert (r["record_type"], r["of"]) == (("revisit", of) if revisit else ("response", None))
        assert r["payload"] == (None if revisit else payload)


def test_broken_archives_are_refused(spark, pages, tmp_path):
    """Bytes are damaged on purpose."""
    path = tmp_path / "archives"
    warc.write_archives(warc.with_revisits(pages.limit(5)), str(path), archives=1)
    (good,) = [p.read_bytes() for p in path.glob("part-*") if p.stat().st_size > 100]
    assert len(list(warc.read_records(good))) == 5
    for bad in (good[:-20], good + b"junk", good[:200] + b"\x00\x01" + good[202:], b"WARC/1.1" + good):
        with pytest.raises(warc.ArchiveError):
            list(warc.read_records(bad))
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Date: x\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n"
    with pytest.raises(warc.ArchiveError, match="states 9"):
        warc.parse_record(record)


# Invented addresses and numbers; none belongs to anyone.
PERSONAL = [
    ("mail ann.b+c@mail.example.com now", [(0, 5, 29)]), ("a@b c@d.e@f.gh", [(0, 4, 9)]), ("@x.yz a@b.c.", [(0, 6, 11)]),
    ("at 10.0.0.255 or 1.2.3.256 or 1.2.3.4.5", [(1, 3, 13), (1, 30, 37)]), ("card 4111 1111-1111 1111.", [(2, 5, 24)]),
    ("card 4111111111111112", []), ("call +1 (555) 010-9999 or +12", [(3, 5, 22)]), ("", []), ("ü" * 20, []),
]


@pytest.mark.parametrize("text,spans", PERSONAL)
def test_patterns(text, spans):
    assert personal_data.pattern_spans(text) == spans


def test_tagger_gradients_match_differences():
    tagger, rng = Tagger(4, size=3), np.random.default_rng(2)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    codes, tags = rng.integers(60, 66, (3, 7)), rng.integers(0, 4, (3, 7))
    _, gradients = tagger.gradients(codes, tags)
    for name, w in tagger.weights.items():
        at = np.unravel_index(np.abs(gradients[name]).argmax(), w.shape)
        old, losses = w[at], []
        for step in (1e-2, -1e-2):
            w[at] = old + step
            losses.append(tagger.gradients(codes, tags)[0])
        w[at] = old
        assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(gradients[name][at], rel=0.02)


def test_model_adds_loose_forms_and_keeps_the_rest(spark):
    """Phone numbers made up for the test; the last ones lack the country code that the pattern needs."""
    rng = random.Random(3)
    words = lambda n: " ".join(rng.choice(["tho", "ing", "wer", "andly"]) for _ in range(n))
    phone = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    texts = [f"{words(30)} +1 {phone()} {words(30)}" for _ in range(400)] + [f"{words(30)} version {rng.randint(1, 9)}.0 {words(9)}" for _ in range(200)]
    train = spark.createDataFrame([(t,) for t in texts], "text string")
    held = [f"{words(20)} {phone()} {words(20)}" for _ in range(40)] + [f"{words(20)} version 3.0 {words(9)}" for _ in range(40)] + [None, "", "1" * 5000]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(held + texts[:50])], "doc_id long, text string, spans string")
    got = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs, personal_data.learn(train)).collect()}
    assert len(got) == len(held) + 50
    hit = sum(any(held[i][s["start"]:s["end"]].strip("(").startswith(held[i].split("(")[1][:3]) and s["kind"] == "phone" for s in got[i]) for i in range(40))
    assert hit >= 30 and sum(bool(got[i]) for i in range(40, 80)) <= 2
    for i, t in enumerate(texts[:50]):
        fixed = [(s["start"], s["end"]) for s in got[len(held) + i] if s["by_pattern"]]
        assert fixed == [s[1:] for s in personal_data.pattern_spans(t)]
    assert personal_data.learn(train.limit(0)) is None
    assert personal_data.find_personal_data(docs, None).count() == docs.count()


def test_pipeline_keeps_one_document_of_each_group(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), base).columns == docs.columns
    got = Counter(r["doc_id"] for r in corpus_pipeline.run(spark, base).collect())
    groups = {r["component_id"] for r in ngram_join.near_duplicate_groups(docs).collect()}
    assert 0.95 * len(groups) <= len(got) <= len(groups) and set(got.values()) <= {1, 2}


def test_token_ids_keep_the_training_order_of_many_files(spark, tmp_path):
    """Later files are larger, and Spark reads large files first."""
    ids = spark.range(600).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit("s").alias("source"),
                                  F.expr("repeat(sha2(string(id), 256), int(id / 50) + 1)").alias("text"))
    ids.repartitionByRange(12, "doc_id").sortWithinPartitions("doc_id").write.parquet(str(tmp_path / "sorted"))
    docs = spark.read.parquet(str(tmp_path / "sorted"))
    assert [r["doc_id"] for r in docs.select("doc_id").collect()] != list(range(600))
    got = {r["doc_id"]: r["position"] for r in corpus_pipeline.token_ids(spark, docs, "").collect()}
    assert got == {i: i for i in range(600)}


def test_mixed_documents_come_in_order(spark, data_dir):
    got = [r["position"] for r in queries.source_mix(spark, os.path.join(data_dir, "sf0.001")).collect()]
    due = [p for p in got if p is not None]
    assert due == sorted(due) and got[:len(due)] == due


def test_unlabelled_documents_with_a_letter_stay(spark):
    texts = ["plain words", "漢字", "7 é", "", None, "12 + 3", " \n"]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 1, 2}


def test_unlabelled_documents_get_the_language_found(spark):
    """Two made-up languages; every third document lacks its label, and labels that are there stay."""
    words = {"aa": "thoing wering tho", "bb": "São ção lhoção"}
    rows = [(i, words["ab"[i % 2] * 2] * (1 + i % 5), None if i % 3 == 0 else "ab"[i % 2] * 2, "s", "mine") for i in range(90)]
    rows.append((90, words["aa"], "bb", "s", "mine"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, found_lang string")
    got = corpus_pipeline.known_language(spark, docs, "")
    assert got.columns == docs.columns
    found = {r["doc_id"]: (r["lang"], r["found_lang"]) for r in got.collect()}
    assert found == {i: ("ab"[i % 2] * 2, "mine") for i in range(90)} | {90: ("bb", "mine")}
