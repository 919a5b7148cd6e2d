"""Number the rows of large groups without putting a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswave.session import materialize


def place_in_group(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``place``, their number in their group from 0, and ``group_rows``, the group's size.

    Ranges of the whole sorted table are numbered on their own and shifted by the rows of the same
    group in earlier ranges. The sorted table is written to the shared work folder first, which
    fixes the places of equal rows. ``group`` must not be null.
    """
    by = [group, *order]
    marked = materialize(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                         .withColumn("_mark", F.monotonically_increasing_id()), "in-order")
    marked = marked.withColumn("_range", F.shiftright("_mark", 33))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = marked.groupBy(group, "_range").agg(F.min("_mark").alias("_first"), F.count("*").alias("_n")).select(
        group, "_range", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(whole).alias("group_rows"))
    return marked.join(ranges, [group, "_range"]).withColumn(
        "place", F.col("_mark") - F.col("_first") + F.col("_before")).drop("_mark", "_range", "_first", "_before")
