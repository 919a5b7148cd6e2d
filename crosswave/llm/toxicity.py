"""Toxicity by class-conditional Kneser-Ney models.

Two character models, one of toxic and one of ordinary texts, predict each letter of a word from
the five before it. Only counts above a discount are kept by class. The rest of the probability
goes to lower orders, whose continuation counts both classes share, so a rare expression weighs
the same in both models. The evidence of a stretch of letters in a word is the difference of its
two log-likelihoods, divided by its length. A logistic curve turns the strongest evidence in a
text, and the mean over the text, into a probability.

All labelled texts are counted. Runs of letters are hashed to ``MOST_GRAMS`` rows, however many
occur, so that the table of counts can always be broadcast. Few share a row: 3 in 100 when 258,740 occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.llm.arrays import Lookup, code_points, letter_table, reduce_texts, text_slices
from crosswave.llm.common import col, text_of, with_text, without

ORDER = 6
DISCOUNT = 2.0
STRETCH = 4
CHAR_BITS = 10
MOST_GRAMS = 4_194_301


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood differences of seen letters and of unseen ones by context, and the curve.

    ``rows`` is the number of rows to which ``letters`` are hashed.
    """

    letters: Lookup
    contexts: Lookup
    curve: np.ndarray
    rows: int


def _grams(codes: np.ndarray) -> np.ndarray:
    """For each letter, itself and up to five before it in its word, packed; 0 between words."""
    c = letter_table()[codes].astype(np.uint64)
    c = np.where(c > 0, c % np.uint64((1 << CHAR_BITS) - 1) + np.uint64(1), np.uint64(0))
    at = np.arange(len(c))
    since = at - np.maximum.accumulate(np.where(c == 0, at, -1))
    grams = c.copy()
    for n in range(1, min(ORDER, len(c))):
        grams[n:] |= np.where(since[n:] > n, c[:-n], np.uint64(0)) << np.uint64(CHAR_BITS * n)
    grams[c == 0] = 0
    return grams


def _keys(grams: np.ndarray, rows: int) -> np.ndarray:
    """The row of each gram, from 1."""
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(24)) % np.uint64(rows) + np.uint64(1)


def _count(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """How often each gram occurs in the texts of each part, and its row."""
    for batch in batches:
        part = batch.column(0).to_numpy()
        for first, texts in text_slices(batch.column(1)):
            codes, starts, ends = code_points(texts)
            grams = _grams(codes)
            owner = np.repeat(part[first:first + len(texts)], ends - starts + 2)
            for p in np.unique(owner):
                g, n = np.unique(grams[(owner == p) & (grams > 0)], return_counts=True)
                columns = g.view(np.int64), _keys(g, rows).view(np.int64), np.full(len(g), p, np.int64), n
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "row", "part", "n"])


def _group(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of the values with the same key, for each row."""
    _, at = np.unique(keys, return_inverse=True)
    return np.bincount(at, values)[at]


def _shared(grams: np.ndarray, order: int) -> np.ndarray:
    """The backoff probability of each gram's last letter from continuation counts of ``order`` letters."""
    if order == 0:
        return np.full(len(grams), 1 / (1 << CHAR_BITS))
    keep = np.uint64((1 << (CHAR_BITS * order)) - 1)
    types, at = np.unique(grams & keep, return_inverse=True)
    seen = np.bincount(at).astype(float)  # in how many longer grams each one ends
    context = types >> np.uint64(CHAR_BITS)
    total, kinds = _group(context, seen), _group(context, np.ones(len(types)))
    p = np.maximum(seen - 0.75, 0) / total + 0.75 * kinds / total * _shared(types, order - 1)
    return p[at]


def _differences(grams: np.ndarray, counts: np.ndarray, rows: int) -> tuple[Lookup, Lookup]:
    """Toxic minus ordinary log-likelihood; ``counts`` has a column for ordinary and one for toxic texts."""
    seen = counts.any(axis=1)
    grams, counts = grams[seen], counts[seen]
    context = grams >> np.uint64(CHAR_BITS)
    backoff = _shared(grams, ORDER - 1)
    logs, left = [], []
    for n in counts.T:
        total = _group(context, n)
        free = np.where(total > 0, _group(context, np.minimum(n, DISCOUNT)) / np.maximum(total, 1), 1.0)
        logs.append(np.log(np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1) + free * backoff + 1e-12))
        left.append(np.log(np.maximum(free, 1e-4)))
    first = np.unique(context, return_index=True)[1]
    unseen = (left[1] - left[0])[first]
    tell = np.abs(unseen) > 0.1
    mark = np.uint64(1 << 62)  # keeps the empty context apart from an empty slot
    return (Lookup(_keys(grams, rows), (logs[1] - logs[0]).astype(np.float32), np.nan),
            Lookup((context[first] | mark)[tell], unseen[tell].astype(np.float32), 0))


def evidence(model: ToxicityModel, texts: list[str]) -> np.ndarray:
    """For each text: a constant, the strongest evidence of a stretch of letters and the mean of all."""
    codes, starts, ends = code_points(texts)
    grams = _grams(codes)
    llr = np.zeros(len(grams))
    inside = np.flatnonzero(grams)
    value = model.letters.get(_keys(grams[inside], model.rows))
    new = np.flatnonzero(np.isnan(value))
    value[new] = model.contexts.get((grams[inside[new]] >> np.uint64(CHAR_BITS)) | np.uint64(1 << 62))
    llr[inside] = value
    total, at = np.concatenate([[0.0], np.cumsum(llr)]), np.arange(len(grams))
    length = np.minimum(at - np.maximum.accumulate(np.where(grams == 0, at, -1)), STRETCH)
    stretch = np.where(grams == 0, -1.0, (total[at + 1] - total[at + 1 - length]) / STRETCH)
    strongest = reduce_texts(np.maximum, stretch, starts, ends, -1.0)
    mean = reduce_texts(np.add, llr, starts, ends, 0.0) / np.maximum(ends - starts, 1)
    return np.column_stack([np.ones(len(texts)), np.clip(strongest, -1, 4), np.clip(10 * mean, -3, 3)])


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


def _count_all(known: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The commonest gram of each row and the counts of all grams in it, from all texts.

    The columns of the counts are ordinary and toxic texts outside the part ``fit``, then those in it.
    """
    part = F.col("toxic").cast("int") + 2 * F.col("fit").cast("int")
    parts = [F.sum(F.when(F.col("part") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(4)]
    grams = known.select(part.alias("part"), "text").mapInArrow(
        lambda batches: _count(batches, rows), "gram long, row long, part long, n long").groupBy("row", "gram").agg(*parts)
    total = F.col("n0") + F.col("n1") + F.col("n2") + F.col("n3")
    table = grams.groupBy("row").agg(F.max_by("gram", F.struct(total, "gram")).alias("gram"), *[
        F.sum(f"n{i}").alias(f"n{i}") for i in range(4)]).drop("row").toPandas()
    return table["gram"].to_numpy().view(np.uint64), table[[f"n{i}" for i in range(4)]].to_numpy(float)


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", text_col: str = "text",
          per_class: int = 500) -> ToxicityModel:
    """Count the letters of all labelled documents (label 0 or 1) and fit the curve on a few of them.

    The curve is fitted on about ``per_class`` documents of either label, at most a quarter, drawn
    by a hash of their ids. It is fitted to a model that has not counted them; the model returned
    has. Rows without a label are ignored. Without any toxic document every text scores low.

    Texts are shuffled once, to meet their labels. Those drawn for the curve are found by a
    broadcast of their few ids.
    """
    marked = labels.select(col(id_col).alias("id"), (col(label_col) == 1).alias("toxic")).filter("toxic is not null")
    size = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic"), min(0.25, per_class / size.get(True, 1))).otherwise(min(0.25, per_class / size.get(False, 1)))
    draw = F.pmod(F.xxhash64(F.lit("fit"), "id"), F.lit(1_000_003)) / 1_000_003
    marked = marked.withColumn("fit", draw < share)
    texts = docs.select(col(id_col).alias("id"), text_of(text_col).alias("text"))
    known = texts.join(marked.hint("merge"), "id")
    rows = MOST_GRAMS
    grams, counts = _count_all(known, rows)
    model = ToxicityModel(*_differences(grams, counts[:, :2], rows), np.zeros(3), rows)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(0).to_pylist()
            for first, texts in text_slices(batch.column(1)):
                x = evidence(shared.value, texts)
                y = np.array(toxic[first:first + len(texts)], float)
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (x[:, 1], x[:, 2], y)], ["a", "b", "y"])

    drawn_texts = texts.join(F.broadcast(marked.filter("fit")), "id").select("toxic", "text")
    fit = drawn_texts.mapInArrow(measure, "a double, b double, y double").toPandas().sort_values(["a", "b", "y"])
    x = np.column_stack([np.ones(len(fit)), fit["a"], fit["b"]])
    curve = _fit_curve(x, fit["y"].to_numpy()) if fit["y"].nunique() == 2 else np.array([-4.0, 2.0, 1.0])
    share_toxic = size.get(True, 0) / max(1, sum(size.values()))
    drawn = fit["y"].mean() if len(fit) else 0.5
    if 0 < share_toxic < 1 and 0 < drawn < 1:  # the sample holds more toxic texts than the corpus
        curve[0] += np.log(share_toxic / (1 - share_toxic)) - np.log(drawn / (1 - drawn))
    return ToxicityModel(*_differences(grams, counts[:, :2] + counts[:, 2:], rows), curve, rows)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that a text is toxic; an input ``score`` is replaced.

    Every word of a text is read. Null and empty texts get the score of a text without evidence.
    """
    given, kept, text = with_text(docs, text_col, "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select(*without(docs, "score"), F.lit(0.0).alias("score")).schema
    names = schema.names

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = [evidence(shared.value, texts) @ shared.value.curve for _, texts in text_slices(batch.column(text))]
            p = 1 / (1 + np.exp(-np.concatenate(z))) if z else []
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], pa.array(p, pa.float64())], names)

    return given.mapInArrow(score, schema)
