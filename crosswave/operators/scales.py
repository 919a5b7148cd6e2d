"""Trust answers on different scales: link them to one scale, and check that the items belong together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswave.operators.estimates import GROUP, null_safe_join


def link_to_binary(long: DataFrame, scales: dict[int, Sequence[str]]) -> DataFrame:
    """Where each value of the longer scales lies on the binary one, by equal percentiles.

    ``long`` has archive_id, country, var, value and year. ``scales`` maps the highest value of a
    scale, which starts at 0, to its waves; values off the scale are left out. All other waves are
    binary and keep their values. The others are linked to the binary wave nearest in year that
    asked ``var`` in a common country, an earlier archive_id first; unknown years and countries
    never match. Over the common countries a value spans from the share of answers below it to the
    share up to it. ``linked`` is the part of this span above the reference's share of 0, so the
    mean over these countries stays that of the reference.

    Everything after the first count works on one row per wave, country, item and value.
    """
    highest = F.lit(None).cast("double")
    for top, waves in scales.items():
        highest = F.when(F.col("archive_id").isin(list(waves)), float(top)).otherwise(highest)
    counts = (
        long.filter(F.col("value").isNotNull()).groupBy("archive_id", "year", "country", "var", "value").agg(F.count("*").alias("n"))
        .withColumn("_top", highest)
        .filter(F.col("_top").isNull() | (F.col("value").between(0, F.col("_top")) & (F.col("value") == F.floor("value")))))
    totals = counts.groupBy("archive_id", "var", "value", "_top").agg(F.sum("n").alias("n"))
    comparable = counts.filter(F.col("year").isNotNull() & (F.col("country") != ""))
    longer = comparable.filter(F.col("_top").isNotNull())
    binary = comparable.filter(F.col("_top").isNull())

    def asked(rows: DataFrame) -> DataFrame:
        return rows.select("archive_id", "year", "country", "var").distinct()

    near = asked(longer).join(asked(binary).select("country", "var", F.col("archive_id").alias("reference_wave"), F.col("year").alias("_year")), ["country", "var"])
    reference = near.groupBy("archive_id", "var").agg(F.min_by("reference_wave", F.struct(F.abs(F.col("year") - F.col("_year")), "reference_wave")).alias("reference_wave"))
    common = near.join(reference, ["archive_id", "var", "reference_wave"]).select("archive_id", "var", "reference_wave", "country").distinct()
    zero = common.join(binary.select(F.col("archive_id").alias("reference_wave"), "var", "country", "value", "n"), ["reference_wave", "var", "country"]).groupBy(
        "archive_id", "var", "reference_wave").agg((F.sum(F.when(F.col("value") == 0, F.col("n")).otherwise(0)) / F.sum("n")).alias("_zero"))
    shares = longer.join(common, ["archive_id", "var", "country"]).groupBy("archive_id", "var", "value").agg(F.sum("n").alias("_n"))
    # A scale has few values, so each one is compared with the others of its wave and item.
    others = shares.select("archive_id", "var", F.col("value").alias("_other"), F.col("_n").alias("_m"))
    spans = shares.join(others, ["archive_id", "var"]).groupBy("archive_id", "var", "value").agg(
        F.sum(F.when(F.col("_other") < F.col("value"), F.col("_m")).otherwise(0)).alias("_below"), F.first("_n").alias("_own"), F.sum("_m").alias("_all"))
    above = (F.col("_below") + F.col("_own")) / F.col("_all") - F.when(
        F.col("_zero").isNotNull(), F.greatest(F.col("_below") / F.col("_all"), F.col("_zero")))
    linked = F.when(above.isNotNull(), F.round(F.least(F.lit(1.0), F.greatest(F.lit(0.0), above * F.col("_all") / F.col("_own"))), 6))
    placed = totals.join(zero, ["archive_id", "var"], "left").join(spans, ["archive_id", "var", "value"], "left")
    return placed.select("archive_id", "var", "value", "n", "reference_wave",
                         F.when(F.col("_top").isNull(), F.col("value")).otherwise(linked).alias("linked"))


def _alpha(items: Column, variances: Column, total: Column) -> Column:
    """Cronbach's alpha of ``items`` items from the sum of their variances and the variance of their sum."""
    return F.when((items >= 2) & (total > 0), items / (items - 1) * (1 - variances / total))


def reliability(long: DataFrame) -> DataFrame:
    """Cronbach's alpha of the items of each wave and country, and what it is without each item.

    ``long`` has archive_id, caseid, country, var and value; a null country is a group. A group's
    items are those that anyone in it answered. Only respondents who answered all of them count:
    ``n``. Either alpha is null if it rests on fewer than 2 items or respondents, or if the sums
    don't vary.

    A respondent's answers are gathered, a few for each institution. After that, variances of
    items, of sums and of sums without an item come from one grouping.
    """
    answered = long.filter(F.col("value").isNotNull())
    items = answered.select(*GROUP, "var").distinct()
    sizes = items.groupBy(*GROUP).agg(F.count("*").cast("int").alias("n_items"))
    sheets = answered.groupBy("archive_id", "caseid", "country").agg(F.collect_list(F.struct("var", "value")).alias("sheet"))
    complete = null_safe_join(sheets, sizes, GROUP, "inner", broadcast=False).filter(F.size("sheet") == F.col("n_items"))
    total = F.aggregate("sheet", F.lit(0.0), lambda s, a: s + a["value"])
    each = complete.select(*GROUP, total.alias("_total"), F.explode("sheet").alias("a")).select(
        *GROUP, "_total", "a.var", F.col("a")["value"].alias("_x"), (F.col("_total") - F.col("a")["value"]).alias("_rest"))

    def spread(name: str) -> Column:
        return F.when(F.min(name) < F.max(name), F.var_pop(name)).otherwise(0.0)  # exactly 0 for equal values

    moments = each.groupBy(*GROUP, "var").agg(
        F.count("*").alias("n"), spread("_x").alias("_item"), spread("_total").alias("_sum"), spread("_rest").alias("_without"))
    together = moments.groupBy(*GROUP).agg(F.sum("_item").alias("_items"))
    rows = null_safe_join(null_safe_join(items, sizes, GROUP, broadcast=False), moments, [*GROUP, "var"], broadcast=False)
    rows = null_safe_join(rows, together, GROUP, broadcast=False)
    others = F.col("n_items") - 1
    return rows.select(*GROUP, "var", "n_items", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                       _alpha(F.col("n_items"), F.col("_items"), F.col("_sum")).alias("alpha"),
                       _alpha(others, F.col("_items") - F.col("_item"), F.col("_without")).alias("alpha_without"))
