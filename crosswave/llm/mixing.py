"""Mixing sources to target weights along a training run.

Each source has a weight that changes over the run, given at knots in time from 0 to 1 and
linear between them. Its integral, scaled to the source's target, is the source's cumulative
demand for words. A source supplies its documents in a fixed random order, again from the start
when it runs out. Inverting the demand at the words supplied so far gives the position in
training at which a document is due. Sorting all documents by position yields the curriculum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswave.llm.common import WORD, col, text_of, unused_names, without
from crosswave.session import materialize

BLOCKS = 1 << 12


def source_key(source_col: str) -> Column:
    """A text key for a source that is never null, so that null is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), col(source_col).cast("string")), F.lit(""))


def word_count(text_col: str) -> Column:
    return F.regexp_count(text_of(text_col), F.lit(WORD)).cast("long")


def source_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(key, source, source_size): the words of each source."""
    return docs.groupBy(source_key(source_col).alias("key")).agg(
        F.first(col(source_col)).alias("source"), F.sum(word_count(text_col)).alias("source_size"))


def schedule(times: Sequence[float], weights: Sequence[Column]) -> Column:
    """A weight schedule: weights at increasing times, the first at 0 and the last at 1."""
    return F.array(*[F.struct(F.lit(float(t)).alias("t"), w.cast("double").alias("w"))
                     for t, w in zip(times, weights, strict=True)])


def _pieces(knots: Column) -> Column:
    """The linear pieces of a schedule with the area under the curve before each."""
    starts = F.struct(F.lit(0.0).alias("area"), F.array().cast("array<struct<t:double,area:double,w:double,slope:double>>").alias("p"))

    def add(s: Column, i: Column) -> Column:
        a, b = F.get(knots, i - 1), F.get(knots, i)
        width = b["t"] - a["t"]
        piece = F.struct(a["t"].alias("t"), s["area"].alias("area"), a["w"].alias("w"),
                         ((b["w"] - a["w"]) / width).alias("slope"))
        return F.struct((s["area"] + width * (a["w"] + b["w"]) / 2).alias("area"),
                        F.concat(s["p"], F.array(piece)).alias("p"))

    return F.aggregate(F.sequence(F.lit(1), F.size(knots) - 1), starts, add)


def plan_targets(sources: DataFrame, total: float = 1.0, at_least: float = 0.0, at_most: float = 2.0) -> DataFrame:
    """``sources`` (key, source_size, knots) with ``pieces``, ``weight`` and ``target``.

    The targets share ``total`` times all words. Every source first gets ``at_least`` times its
    size; the rest is shared by mean weight. No target exceeds ``at_most`` times its source's
    size; what a source can't take is shared again by weight until none is above. Each round of
    sharing brings two sums to the driver. The result is written once.
    """
    planned = materialize(
        sources.withColumn("curve", _pieces(F.col("knots")))
        .withColumn("pieces", F.col("curve")["p"]).withColumn("weight", F.col("curve")["area"])
        .withColumn("room", (at_most - at_least) * F.col("source_size")).drop("curve"), "mix-sources")
    sums = planned.agg(F.sum("source_size"), F.sum(F.when(F.col("room") > 0, F.col("weight")))).first()
    budget, open_weight, level, full = (total - at_least) * (sums[0] or 0), sums[1] or 0.0, 0.0, 0.0
    while open_weight > 0 and (new := (budget - full) / open_weight) > level:
        level = new
        above = F.col("weight") * level >= F.col("room")
        row = planned.agg(F.sum(F.when(above, F.col("room"))), F.sum(F.when(~above, F.col("weight")))).first()
        full, open_weight = row[0] or 0.0, row[1] or 0.0
    target = at_least * F.col("source_size") + F.least(F.col("room"), F.col("weight") * F.lit(float(level)))
    return planned.withColumn("target", target)


def _due(pieces: Column, area: Column) -> Column:
    """The time at which the area under a schedule reaches ``area``."""
    p = F.element_at(F.filter(pieces, lambda x: (x["area"] <= area) | (x["t"] == 0)), -1)
    more = F.greatest(F.lit(0.0), area - p["area"])
    root = F.sqrt(F.greatest(F.lit(0.0), p["w"] * p["w"] + 2 * p["slope"] * more))
    return F.least(F.lit(1.0), p["t"] + F.when(more > 0, F.try_divide(2 * more, p["w"] + root)).otherwise(0.0))


def mix(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", source_col: str = "source",
        text_col: str = "text", passes: int = 2, whole: bool = False) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``takes``; input columns of these names are replaced.

    ``takes`` has one entry (position, words) for each time the mix takes the document, at most
    ``passes``. Normally the last document that a source supplies is cut where its target is
    reached. With ``whole``, a document is taken whole if at least half of it fits, and
    documents without words are taken once. A source absent from ``targets`` is not taken. Null
    is a source of its own. A source's order comes from a hash of the ids; its running sums are
    formed in blocks of that order, so that no task holds a whole source.
    """
    key, order, block, before, got = unused_names(docs, "mix_key", "mix_order", "mix_block", "mix_before", "mix_plan")
    rest = without(docs, "size", "source_size", "target", "takes")
    sized = docs.select(*[col(c) for c in docs.columns if c.lower() != "size"], word_count(text_col).alias("size"),
                        source_key(source_col).alias(key), F.xxhash64(F.lit("mix"), col(id_col)).alias(order))
    sized = sized.withColumn(block, F.shiftrightunsigned(F.col(order), 52).cast("int"))
    earlier = Window.partitionBy(key).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    plan = F.struct("source_size", "target", "pieces", "weight").alias(got)
    offsets = (
        sized.groupBy(key, block).agg(F.sum("size").alias("words"))
        .select(key, block, F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias(before))
        .join(targets.select(F.col("key").alias(key), plan), key, "left"))
    within = Window.partitionBy(key, block).orderBy(order, "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).join(offsets, [key, block])
    size, target = F.col("size"), F.coalesce(F.col(got)["target"], F.lit(0.0))

    def take(n: int) -> Column:
        start = F.col("start") + F.col(before) + n * F.col(got)["source_size"]
        left = target - start
        if whole:
            words = F.when((left * 2 >= size) & (left > 0) & ((size > 0) | F.lit(n == 0)), size)
        else:
            words = F.when((left >= 1) & (size > 0), F.least(size, F.floor(left)))
        due = _due(F.col(got)["pieces"], start / target * F.col(got)["weight"])
        return F.when(words.isNotNull(), F.struct(due.alias("position"), words.cast("long").alias("words")))

    takes = F.filter(F.array(*[take(n) for n in range(passes)]), lambda x: x.isNotNull())
    return placed.select(*rest, "size", F.col(got)["source_size"].alias("source_size"),
                         F.col(got)["target"].alias("target"), takes.alias("takes"))


def in_training_order(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                      text_col: str = "text") -> DataFrame:
    """The documents of ``docs`` as often as the mix takes them, whole and range-sorted by position.

    All columns of ``docs`` keep their values. Where two documents are due at once, the one with
    the smaller id comes first.
    """
    whole = F.struct(*[col(c) for c in docs.columns]).alias("doc")
    parts = docs.select(col(id_col).alias("id"), col(source_col).alias("source"), col(text_col).alias("text"), whole)
    mixed = mix(parts, targets, "id", "source", "text", whole=True)
    due = mixed.select("id", "doc", F.explode("takes").alias("take"))
    return due.orderBy(F.col("take")["position"], "id").select("doc.*")
