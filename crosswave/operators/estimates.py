"""Weights and estimates per wave and country.

Group statistics are aggregations, never windows over a wave or a wave-country
group: a large group would otherwise sit in one task. Calibration computes the
group means as an aggregate (one row per wave and country) and joins them back with
a null-safe join, a null country being a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["archive_id", "country"]

# Blank, sub-national and special sample codes left out of country reports.
EXCLUDED_COUNTRIES = ["", "CY-TCC", "RS-KM", "DE-E", "DE-W", "GB-GBN", "GB-NIR", "GB", "DE"]


def repair_weights(w: str | Column) -> Column:
    """1.0 for a null, NaN or zero weight; any other weight, negative ones too, unchanged."""
    x = F.col(w) if isinstance(w, str) else w
    return F.when(x.isNull() | F.isnan(x) | (x == 0), F.lit(1.0)).otherwise(x)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left",
                   broadcast: bool = True) -> DataFrame:
    """Join on ``keys`` where null matches null; the right side's keys are dropped."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    r = F.broadcast(r) if broadcast else r
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def calibrate(df: DataFrame, weight: str = "weight_repaired", by: Sequence[str] = GROUP,
              out: str = "weight_cal") -> DataFrame:
    """Divide each weight by its group mean (rescaling, not raking); a zero mean gives null."""
    means = df.groupBy(*by).agg(F.avg(weight).alias("_mean_w"))
    joined = null_safe_join(df, means, list(by), broadcast=False)
    return joined.withColumn(out, F.try_divide(F.col(weight), F.col("_mean_w"))).drop("_mean_w")


def weights_check(df: DataFrame, by: Sequence[str] = GROUP, weight: str = "weight_cal") -> DataFrame:
    """Rows and mean calibrated weight per group; the mean should be 1."""
    return df.groupBy(*by).agg(F.count("*").cast("bigint").alias("n"), F.avg(weight).alias("mean_weight_cal"))


def weighted_mean_ci(df: DataFrame, x: str = "lrscale", w: str = "weight_cal", by: Sequence[str] = GROUP,
                     z: float = 1.96) -> DataFrame:
    """The project's weighted mean with its standard error and normal bounds.

    ``mean`` is the sum of x*w over valid answers divided by their *count*;
    ``se`` is the sample deviation of x divided by the square root of all rows,
    missing included; ``mean_normalized`` divides by the weight total instead.
    """
    valid = F.col(x).isNotNull()
    xw = F.when(valid, F.col(x) * F.col(w))
    agg = df.groupBy(*by).agg(
        F.count("*").cast("bigint").alias("n"),
        F.count(x).cast("bigint").alias("n_valid"),
        F.sum(xw).alias("_sxw"),
        F.stddev_samp(x).alias("_sd"),
        F.sum(F.when(valid, F.col(w))).alias("_sw"),
    )
    mean = F.when(F.col("n_valid") > 0, F.col("_sxw") / F.col("n_valid"))
    se = F.when(F.col("n_valid") > 1, F.col("_sd") / F.sqrt(F.col("n")))
    return agg.select(
        *by, "n", "n_valid",
        mean.alias("mean"),
        se.alias("se"),
        (mean - F.lit(z) * se).alias("lower"),
        (mean + F.lit(z) * se).alias("upper"),
        F.when(F.col("n_valid") > 0, F.try_divide(F.col("_sxw"), F.col("_sw"))).alias("mean_normalized"),
    )


def correlation(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Rows and Pearson correlation of ``x`` and ``y`` per group; null where either never varies."""
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    ratio = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))  # corr() fails on a constant group
    r = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), ratio))
    return df.groupBy(*by).agg(F.count("*").alias("n"), F.when(varies, r).alias("correlation"))


def weighted_missing_rate(df: DataFrame, x: str = "lrscale", w: str = "weight_cal",
                          by: Sequence[str] = GROUP) -> DataFrame:
    """Weighted share of null answers; null when the weight total is 0 or null."""
    agg = df.groupBy(*by).agg(
        F.sum(F.when(F.col(x).isNull(), F.col(w)).otherwise(F.lit(0.0))).alias("_miss"),
        F.sum(w).alias("_tot"),
    )
    share = F.when(F.col("_tot") != 0, F.col("_miss") / F.col("_tot"))
    return agg.select(*by, share.alias("missing_share"))


def drop_all_missing_groups(df: DataFrame, x: str = "lrscale", by: Sequence[str] = GROUP) -> DataFrame:
    """Groups with at least one valid answer, decided by the count."""
    return df.groupBy(*by).agg(F.count(x).cast("bigint").alias("n_valid")).where(F.col("n_valid") > 0)


def early_country_cohort(df: DataFrame, cutoff: int = 2004) -> DataFrame:
    """All rows of the countries (null included) already seen before ``cutoff``.

    The cohort holds distinct country codes, crosswalk levels, so it is broadcast.
    """
    cohort = df.where(F.col("year") < F.lit(cutoff)).select("country").distinct()
    c = F.broadcast(cohort.select(F.col("country").alias("_c")))
    return df.join(c, F.col("country").eqNullSafe(F.col("_c")), "left_semi")


def filter_countries(df: DataFrame, exclude: Sequence[str] | None = tuple(EXCLUDED_COUNTRIES),
                     keep: str | None = None) -> DataFrame:
    """Exclude listed codes (null kept) or keep only one code (null dropped)."""
    if keep is not None:
        return df.where(F.col("country") == F.lit(keep))
    return df.where(~F.coalesce(F.col("country").isin(list(exclude or [])), F.lit(False)))


def country_names(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Left join the fixed code-to-name lookup; unknown codes get a null name."""
    lookup = F.broadcast(countries.select("country", "country_name").dropDuplicates(["country"]))
    return df.join(lookup, "country", "left")


def trust_trends(long: DataFrame, start: int = 2004, countries: Sequence[str] | None = None) -> DataFrame:
    """Unweighted mean value per country, wave, year and institution, from ``start``."""
    rows = long.where(F.col("year") >= F.lit(start))
    if countries is not None:
        rows = rows.where(F.col("country").isin(list(countries)))
    return rows.groupBy("country", "archive_id", "year", "var").agg(
        F.count("value").cast("bigint").alias("n"), F.avg("value").alias("mean")
    )


def waves_per_country(long: DataFrame) -> DataFrame:
    """Distinct (wave, year) pairs per country, nulls counting as values."""
    return long.select("country", "wave", "year").distinct().groupBy("country").agg(
        F.count("*").cast("bigint").alias("n")
    )


def countries_by_coverage(per_country: DataFrame) -> DataFrame:
    """Display position by ascending n, ties by country, null country last among ties.

    One row per country: a small table, so a global window is fine here.
    """
    w = Window.orderBy(F.col("n").asc(), F.col("country").asc_nulls_last())
    return per_country.withColumn("pos", F.row_number().over(w).cast("int"))


def sorted_waves(df: DataFrame) -> DataFrame:
    """Distinct wave texts with their position in binary text order, null last."""
    w = Window.orderBy(F.col("wave").asc_nulls_last())
    return df.select("wave").distinct().withColumn("pos", F.row_number().over(w).cast("int"))


def bucket_waves(sorted_df: DataFrame, buckets: int = 7) -> DataFrame:
    """bucket = ceil(K * pos / N) in exact integer arithmetic (not an equal-count split).

    N comes from a window over the whole wave list, which is small (one row per wave).
    """
    n = F.count("*").over(Window.partitionBy())
    k = F.lit(buckets).cast("bigint")
    bucket = F.floor((k * F.col("pos").cast("bigint") + n - F.lit(1)) / n)
    return sorted_df.withColumn("bucket", bucket.cast("int"))


def wave_list_caption(buckets_df: DataFrame) -> DataFrame:
    """Waves joined by ', ' within a bucket in pos order, buckets joined by newlines."""
    per_bucket = buckets_df.groupBy("bucket").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("pos", F.coalesce("wave", F.lit("NA")).alias("w")))),
                        lambda s: s["w"]),
            ", ",
        ).alias("text")
    )
    return per_bucket.agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("bucket", "text"))), lambda s: s["text"]), "\n"
        ).alias("caption")
    )


def preview_rows(df: DataFrame, n: int = 6, keys: Sequence[str] = ("archive_id", "caseid")) -> DataFrame:
    """The first ``n`` rows in key order: a top-n, so Spark keeps n rows per task."""
    return df.orderBy(*keys).limit(n)


def trust_scale_ranges(long: DataFrame) -> DataFrame:
    """Per wave and target: answers, smallest and largest value, distinct values.

    Trust values stay on their wave's scale (0-1, 0-3 or 0-9); this shows which
    scale each wave ended on and flags values outside every known scale. A target without
    a valid answer has no scale.
    """
    return long.groupBy("archive_id", "var").agg(
        F.count("value").cast("bigint").alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count_distinct("value").cast("bigint").alias("n_values"),
    ).withColumn(
        "scale",
        F.when(F.col("n") == 0, F.lit(None).cast("string")).when(F.col("min_value") < 0, F.lit("out_of_range"))
        .when(F.col("max_value") <= 1, F.lit("0-1")).when(F.col("max_value") <= 3, F.lit("0-3"))
        .when(F.col("max_value") <= 9, F.lit("0-9")).otherwise(F.lit("out_of_range")),
    )
