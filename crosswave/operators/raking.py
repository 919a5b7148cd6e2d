"""Rake weights: make a sample's make-up match the population in several questions at once.

Respondents with the same answers get the same factor. So the weights are first added up per
combination of answers, and only these totals are raked, all countries of a wave at once. The
respondents themselves are never gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosswave.operators.estimates import GROUP, null_safe_join
from crosswave.session import materialize

TOLERANCE = 1e-6
ROUNDS = 100


def positive_weight(weight: str | Column) -> Column:
    """The weight, or 1 where it is null, NaN, infinite, zero or negative."""
    w = F.col(weight) if isinstance(weight, str) else weight
    return F.when((w > 0) & (w < float("inf")), w).otherwise(1.0)


def sample_margins(people: DataFrame, questions: Sequence[str], by: str = "country") -> DataFrame:
    """(by, question, category, share): each answer's share of a country's rows over all waves.

    It stands in for population margins where none are at hand. Null is a country and a category.
    """
    each = people.select(by, F.posexplode(F.array(*questions)).alias("question", "category"))
    counts = each.groupBy(by, "question", "category").agg(F.count("*").alias("n"))
    totals = people.groupBy(by).agg(F.count("*").alias("total"))
    return null_safe_join(counts, totals, [by], broadcast=False).select(
        by, F.element_at(F.array(*map(F.lit, questions)), F.col("question") + 1).alias("question"), "category",
        (F.col("n") / F.col("total")).alias("share"))


def rake_totals(groups: np.ndarray, weights: np.ndarray, categories: list[np.ndarray], targets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(weights, rounds, gap) after raking the ``weights`` of cells, each group by itself.

    ``groups`` numbers each cell's group. ``categories`` numbers its answer to every question, with
    numbers of its own for each group, and ``targets`` has the share wanted for each of these. A
    round takes the questions in order. A group is done when every share is within ``TOLERANCE``
    of its target, or after ``ROUNDS``. ``gap`` is the largest distance left in each group.
    """
    size = groups.max() + 1
    weights, rounds, gap = weights.astype(float), np.zeros(size, np.int64), np.full(size, np.inf)
    group_of = [np.zeros(len(t), np.int64) for t in targets]
    for of, group in zip(categories, group_of, strict=True):
        group[of] = groups
    for _ in range(ROUNDS):
        going = gap > TOLERANCE
        if not going.any():
            break
        rounds += going
        for of, wanted, group in zip(categories, targets, group_of, strict=True):
            now, total = np.bincount(of, weights, len(wanted)), np.bincount(groups, weights, size)
            factor = np.divide(wanted * total[group], now, out=np.zeros(len(now)), where=now > 0)
            weights = np.where(going[groups], weights * factor[of], weights)
        total, worst = np.bincount(groups, weights, size), np.zeros(size)
        for of, wanted, group in zip(categories, targets, group_of, strict=True):
            share = np.divide(np.bincount(of, weights, len(wanted)), total[group], out=np.full(len(wanted), np.inf), where=total[group] > 0)
            np.maximum.at(worst, group, np.abs(share - wanted))
        gap = np.where(going, worst, gap)
    return weights, rounds, gap


def _rake_wave(questions: int):
    """A function that rakes one wave's cells: ``cell``, ``country``, ``total``, ``n`` and the population share of each answer."""
    def numbered(*columns: pa.ChunkedArray) -> np.ndarray:
        codes = [c.combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy() for c in columns]
        return np.unique(np.column_stack(codes), axis=0, return_inverse=True)[1].ravel()

    def rake(cells: pa.Table) -> pa.Table:
        groups, categories, targets = numbered(cells["country"]), [], []
        for q in range(questions):
            of = numbered(cells["country"], cells[f"answer{q}"])
            share, group = np.zeros(of.max() + 1), np.zeros(of.max() + 1, np.int64)
            share[of], group[of] = np.nan_to_num(cells[f"share{q}"].to_numpy()), groups
            total = np.bincount(group, share)[group]
            categories.append(of)
            targets.append(np.divide(share, total, out=share, where=total > 0))
        before = cells["total"].to_numpy()
        after, rounds, gap = rake_totals(groups, before, categories, targets)
        mean = np.bincount(groups, after) / np.bincount(groups, cells["n"].to_numpy())
        met = (gap <= TOLERANCE)[groups]
        factor = np.divide(after, before * mean[groups], out=np.zeros(len(before)), where=met)
        return pa.table({"cell": cells["cell"], "factor": pa.array(factor, mask=~met), "converged": met, "rounds": rounds[groups], "gap": gap[groups]})

    return rake


def rake(people: DataFrame, questions: Sequence[str], margins: DataFrame | None = None, weight: str = "weight") -> tuple[DataFrame, DataFrame]:
    """(people, groups): everyone's ``weight_raked`` and ``converged``, and how raking went in each group.

    ``people`` has archive_id, country, ``weight`` and a column of answer codes for each of
    ``questions``. A group is a wave and country; a null country is one. ``margins`` (country,
    question, category, share) gives the population; without it :func:`sample_margins` stands in.
    A group's targets are the shares of the answers it has, rescaled to sum to 1. An answer
    without a share gets weight 0.

    Raked weights average 1 in their group. Where the margins can't be met, they are null, and
    ``groups`` tells how far the worst share stayed off (``gap``).
    """
    margins = sample_margins(people, questions) if margins is None else margins
    margins = materialize(margins.select("country", "question", "category", "share"), "margins")
    answers = [F.col(q).alias(f"answer{i}") for i, q in enumerate(questions)]
    started = people.withColumn("_start", positive_weight(weight)).withColumn(
        "cell", F.struct(*GROUP, *answers))
    totals = started.groupBy("cell").agg(F.sum("_start").alias("total"), F.count("*").alias("n")).select("cell", "cell.*", "total", "n")
    for i, question in enumerate(questions):
        shares = margins.filter(F.col("question") == question).select("country", F.col("category").alias(f"answer{i}"), F.col("share").alias(f"share{i}"))
        totals = null_safe_join(totals, shares, ["country", f"answer{i}"], broadcast=False)
    schema = T.StructType([totals.schema["cell"], T.StructField("factor", T.DoubleType()), T.StructField("converged", T.BooleanType()),
                           T.StructField("rounds", T.LongType()), T.StructField("gap", T.DoubleType())])
    raked = materialize(totals.groupBy("archive_id").applyInArrow(_rake_wave(len(questions)), schema), "raked-cells")
    groups = raked.groupBy("cell.archive_id", "cell.country").agg(*[F.first(c).alias(c) for c in ("converged", "rounds", "gap")])
    out = started.join(raked.select("cell", "factor", "converged"), "cell").select(
        *people.columns, (F.col("_start") * F.col("factor")).alias("weight_raked"), "converged")
    return out, groups
