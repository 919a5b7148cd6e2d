"""Language identification by multinomial naive Bayes over hashed character n-grams.

Every text is read as runs of one to three characters; what is no letter counts as a space. The
runs are hashed to buckets. Spark counts them by language over a bounded sample of labelled
documents. The matrix of log probabilities, one row for each bucket, is broadcast, and numpy
adds up its rows for each text of an Arrow batch. Every label is learned: beyond 170 languages
there are fewer buckets, so the matrix never takes more than 128 MB.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.llm.arrays import code_points, letter_table, reduce_texts, text_slices
from crosswave.llm.common import col, text_of, with_text, without

ORDERS = 3
MOST_BITS = 16
MOST_CELLS = 1 << 25
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row for each bucket and a column for each language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    prior: np.ndarray
    bits: int = MOST_BITS


def bucket_bits(languages: int) -> int:
    """Bits of a bucket's number, so that buckets times languages stay within ``MOST_CELLS``."""
    return min(MOST_BITS, max(1, (MOST_CELLS // (ORDERS * max(1, languages))).bit_length() - 1))


def _buckets(letters: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The bucket of the run of each length that starts at each character."""
    run = np.zeros(len(letters), np.uint32)
    for n in range(ORDERS):
        run = run * np.uint32(0x01000193) + np.concatenate([letters[n:], np.zeros(n, np.uint32)]) + np.uint32(1)
        yield ((run * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)).astype(np.int64) + (n << bits)


def _count(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Bucket counts by language, summed over a task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for first, texts in text_slices(batch.column(1)):
            codes, starts, ends = code_points(texts)
            buckets = list(_buckets(letter_table()[codes], bits))
            for i, (a, b) in enumerate(zip(starts, ends, strict=True)):
                total = counts.setdefault(langs[first + i], np.zeros(ORDERS << bits, np.int64))
                for x in buckets:
                    np.add.at(total, x[a:b], 1)
    for lang, total in counts.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(total[at])], ["lang", "bucket", "n"])


def learn(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", per_language: int = 500) -> LanguageModel:
    """Learn every language from about ``per_language`` of its documents.

    The sample is drawn by a hash of the text. Rows without a label are ignored. A table without
    labels gives a model that answers ``und`` to everything.
    """
    known = labelled.select(col(lang_col).alias("lang"), text_of(text_col).alias("text")).filter("lang is not null")
    size = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = tuple(sorted(size))
    bits = bucket_bits(len(languages))
    if not languages:
        return LanguageModel((), np.zeros((ORDERS << bits, 0), np.float32), np.zeros(0), bits)
    shares = known.sparkSession.createDataFrame([(k, per_language / n) for k, n in size.items()], "lang string, share double")
    draw = F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1_000_003)) / 1_000_003
    sample = known.join(F.broadcast(shares), "lang").filter(draw < F.col("share")).select("lang", "text")
    counted = (sample.mapInArrow(lambda batches: _count(batches, bits), "lang string, bucket long, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    weights = np.full((ORDERS << bits, len(languages)), 0.5, np.float32)
    column = {k: i for i, k in enumerate(languages)}
    weights[counted["bucket"], counted["lang"].map(column)] += counted["n"]
    for n in range(ORDERS):
        part = weights[n << bits:(n + 1) << bits]
        part /= part.sum(axis=0, dtype=np.float64)
    prior = np.array([size[k] for k in languages], float)
    return LanguageModel(languages, np.log(weights, out=weights), np.log(prior / prior.sum()), bits)


def predict_texts(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The language of each text and its posterior probability."""
    codes, starts, ends = code_points(texts)
    letters = letter_table()[codes]
    has_letter = reduce_texts(np.logical_or, letters > 0, starts, ends, False)
    total = np.tile(model.prior, (len(texts), 1))
    for buckets in _buckets(letters, model.bits):
        total += reduce_texts(np.add, model.weights[buckets], starts, ends, 0)
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    best = total.argmax(axis=1)
    return ([model.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter, strict=True)],
            np.where(has_letter, 1 / odds.sum(axis=1), 0.0))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text",
             pred_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the language and its probability; input columns of these names are replaced.

    Null, empty and letterless texts give ``und`` with score 0. Whole texts are read, whatever
    their length.
    """
    given, kept, text = with_text(docs, text_col, pred_col, score_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for _, texts in text_slices(batch.column(text)):
                found, p = predict_texts(shared.value, texts)
                langs += found
                scores.append(p)
            columns = [*batch.columns[:kept], pa.array(langs, pa.string()),
                       pa.array(np.concatenate(scores) if scores else [], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = docs.select(*without(docs, pred_col, score_col), F.lit("").alias(pred_col), F.lit(0.0).alias(score_col)).schema
    names = schema.names
    return given.mapInArrow(score, schema)
