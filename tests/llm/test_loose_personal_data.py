"""Personal data that the patterns miss, in documents kept out of training."""

from __future__ import annotations

import os
import random
from collections import Counter

from crosswave.llm import personal_data
from crosswave.llm.common import in_learning_part


def test_model_finds_rewritten_spans_in_held_out_documents(spark, data_dir):
    """Every e-mail address, card and phone number is rewritten in a form that no pattern matches."""
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet")).select("doc_id", "text")
    tagger = personal_data.learn(docs.filter(in_learning_part("doc_id")))
    rows, rng = [], random.Random(5)
    for r in docs.filter(~in_learning_part("doc_id")).orderBy("doc_id").collect():
        text = r["text"] or ""
        rows.append((len(rows), text, None, None, None))
        for kind, start, end in personal_data.pattern_spans(text):
            loose = personal_data._loosen(kind, text[start:end], rng)
            if loose != text[start:end]:
                changed = text[:start] + loose + text[end:]
                rows.append((len(rows), changed, personal_data.KINDS[kind], start, start + len(loose)))
    given = spark.createDataFrame(rows, "id long, text string, kind string, start int, end int").repartition(8)
    found, total, false_alarms = Counter(), Counter(), 0
    for r in personal_data.find_personal_data(given, tagger).collect():
        added = [(s["kind"], s["start"], s["end"]) for s in r["spans"] if not s["by_pattern"]]
        if r["kind"]:
            total[r["kind"]] += 1
            found[r["kind"]] += (r["kind"], r["start"], r["end"]) in added
        else:
            false_alarms += len(added)
    assert set(total) == {"email", "card", "phone"}
    assert all(found[k] >= 0.5 * n for k, n in total.items()), (found, total)
    assert false_alarms <= 0.02 * sum(total.values()), false_alarms
    print(found, total, false_alarms)
