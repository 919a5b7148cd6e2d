"""Tokenizer, language and toxicity operators on small invented rows, against the library or held-out labels."""

from __future__ import annotations

import os
import pickle
import random

import numpy as np
import pytest

from crosswave.llm import language_id, sentencepiece_bpe, toxicity
from crosswave.llm.arrays import Lookup

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", None, " ", "   ", "  a  b ", "a\n\nb\tc", "漢字 ▁x ▁▁y", "é" * 300, "ab" * 500, "x" * 70 + " " * 90 + "y",
       "\x00 😀😀", "Å ﬁ", "plain words here", "plain words here", "long text " * 30_000]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "mine", 7, None) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, decoded string, ids int, score string")


def test_ids_and_texts_equal_the_library(odd):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    out = sentencepiece_bpe.encode_and_decode(odd, MODEL)
    assert sorted(out.columns) == sorted(odd.columns)
    got = out.collect()
    assert len(got) == len(ODD)
    for r in got:
        ids = library.encode(r["text"] or "") + [library.eos_id()]
        assert r["ids"] == ids and r["decoded"] == library.decode(ids)
    assert sentencepiece_bpe.encode_and_decode(odd.limit(0), MODEL).count() == 0


def test_a_long_word_merges_like_short_ones():
    with open(MODEL, "rb") as f:
        vocabulary = sentencepiece_bpe.Vocabulary(f.read())
    rng = random.Random(4)
    for _ in range(200):
        word = "▁" + "".join(rng.choice("theringso") for _ in range(rng.randint(1, 60)))
        symbols = [int(vocabulary.first[ord(c)]) for c in word]
        assert vocabulary.merge_alone(list(symbols)) == vocabulary.encode_words([word])[0].tolist()


def test_lookup_equals_a_dictionary():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(1, 1 << 62, 5000, dtype=np.uint64))
    table = Lookup(keys, np.arange(len(keys)), -1)
    asked = np.concatenate([keys, keys + np.uint64(1), np.zeros(1, np.uint64)])
    known = {int(k): i for i, k in enumerate(keys)}
    for t in (table, pickle.loads(pickle.dumps(table))):
        assert t.get(asked).tolist() == [known.get(int(k), -1) for k in asked]
    assert len(pickle.dumps(table)) < 17 * len(keys) + 1000


def _texts(stems, n, seed, extra=()):
    rng = random.Random(seed)
    return [" ".join(rng.choice(stems) + rng.choice(stems) for _ in range(rng.randint(5, 60))) + "".join(f" {e}" for e in extra)
            for _ in range(n)]


def test_languages_of_held_out_texts(spark, odd):
    """Three made-up languages, one labelled too rarely to be common."""
    stems = {"aa": ["tho", "ing", "wer"], "bb": ["são", "ção", "lho"], "cc": ["при", "вет", "мир"]}
    rows = [(t, k) for k, s in stems.items() for t in _texts(s, 60, 1)] + [("no label", None)]
    model = language_id.learn(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ("aa", "bb", "cc")
    for k, s in stems.items():
        assert set(language_id.predict_texts(model, _texts(s, 40, 2))[0]) == {k}
    got = {r["doc_id"]: r for r in language_id.identify(odd, model).collect()}
    assert len(got) == len(ODD) and got[0]["text"] == ""
    assert [got[i]["lang_pred"] for i in range(4)] == ["und"] * 4 and all(0 <= r["score"] <= 1 for r in got.values())
    alone = [language_id.predict_texts(model, [t or ""])[1][0] for t in ODD]
    assert [got[i]["score"] for i in range(len(ODD))] == pytest.approx(alone)
    none = language_id.learn(spark.createDataFrame([("a", None)], "text string, lang string"))
    assert {r["lang_pred"] for r in language_id.identify(odd, none).collect()} == {"und"}


def test_every_language_is_learned(spark):
    """More made-up languages than fit the matrix with all its buckets."""
    rng = random.Random(4)
    stems = {f"l{i:03}": ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(4)) for _ in range(3)] for i in range(400)}
    rows = [(t, k) for k, s in stems.items() for t in _texts(s, 4, 1)]
    model = language_id.learn(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == tuple(stems) and model.weights.size <= language_id.MOST_CELLS
    found = [language_id.predict_texts(model, _texts(s, 1, 2))[0][0] == k for k, s in stems.items()]
    assert sum(found) >= 0.98 * len(found)


def _learn(spark, rows):
    """A model of (text, label) rows, with one document and one label that belong to nothing."""
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)] + [(-1, "no label")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, n) for i, (_, n) in enumerate(rows)] + [(-2, 1)], "doc_id long, toxic int")
    return toxicity.learn(docs, labels)


def test_toxic_words_are_found_in_held_out_texts(spark, odd):
    """The insults are made up: one stem with changing endings."""
    stems, insults = ["tho", "ing", "wer", "and", "ly"], ["grumfly", "grumfing", "grumfand"]
    rows = [(t, 0) for t in _texts(stems, 300, 1)] + [(t, 1) for x in insults for t in _texts(stems, 40, 3, [x])]
    model = _learn(spark, [*rows, ("no label", None)])
    texts = _texts(stems, 50, 5) + _texts(stems, 50, 6, ["grumfwer"])
    p = 1 / (1 + np.exp(-toxicity.evidence(model, texts) @ model.curve))
    assert (p[:50] < 0.5).mean() > 0.95 and (p[50:] >= 0.5).mean() > 0.95
    got = toxicity.score_toxicity(odd, model).collect()
    assert len(got) == len(ODD) and all(0 <= r["score"] <= 1 for r in got)
    assert got[0]["score"] == got[1]["score"] < 0.5


def test_rare_toxic_words_count_in_a_large_corpus(spark, monkeypatch):
    """Only 1 in 400 toxic texts has the second insult, too few for a small sample; both are made up."""
    stems = ["tho", "ing", "wer", "and", "ly"]

    def texts(n, seed, *insult):
        return [" ".join(t.split()[:8] + list(insult)) for t in _texts(stems, n, seed)]

    def found(model, *insult):
        return (toxicity.evidence(model, texts(50, 6, *insult)) @ model.curve >= 0).mean()

    rows = ([(t, 0) for t in texts(40_000, 1)] + [(t, 1) for t in texts(39_900, 2, "grumfly")]
            + [(t, 1) for t in texts(100, 3, "zobquix")])
    model = _learn(spark, rows)
    assert found(model) < 0.05 and found(model, "grumfly") > 0.95 and found(model, "zobquix") > 0.95
    assert model.rows == _learn(spark, rows[:10]).rows == toxicity.MOST_GRAMS  # the size of the input changes no method
    monkeypatch.setattr(toxicity, "MOST_GRAMS", 97)  # fewer rows than runs of letters, so that some share one
    model = _learn(spark, rows)
    assert model.rows == 97 and found(model) < 0.05 and found(model, "grumfly") > 0.95
