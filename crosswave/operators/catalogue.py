"""Reports over the variable catalogue: the dictionary, its updates and the group list.

All inputs are dictionary-sized (one row per wave and variable), so these are small
aggregations and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.operators.selection import DICT_COLS, distinct_dictionary

# Words left out of label word counts.
STOP_WORDS = ["a", "an", "and", "for", "from", "in", "of", "on", "or", "the", "to", "with"]


def match_variable_groups(groups: DataFrame, dictionary: DataFrame, wave_metadata: DataFrame) -> DataFrame:
    """Catalogue rows with their wave number and whether the dictionary has the exact label."""
    g = groups.select("archive_id", "var_group", "var_label").distinct()
    waves = F.broadcast(wave_metadata.select("archive_id", "wave").dropDuplicates(["archive_id"]))
    counts = dictionary.where(F.col("var_label").isNotNull()).groupBy("archive_id", "var_label").agg(
        F.count_distinct("var_name").alias("_n")
    )
    out = g.join(waves, "archive_id", "left").join(counts, ["archive_id", "var_label"], "left")
    n_vars = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return out.select(
        "archive_id", "var_group", "var_label", "wave", (n_vars > 0).alias("in_dictionary"), n_vars.alias("n_vars")
    )


def label_word_counts(dictionary: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Occurrences of each lower-cased word of the labels and the number of labels holding it."""
    labels = distinct_dictionary(dictionary).where(F.col("var_label").isNotNull())
    words = labels.select(
        "archive_id", "var_name",
        F.explode(F.regexp_extract_all(F.lower("var_label"), F.lit(r"(\p{L}+)"), 1)).alias("word"),
    ).where(~F.col("word").isin(list(stop_words)))
    return words.groupBy("word").agg(
        F.count("*").cast("bigint").alias("n"),
        F.count_distinct("archive_id", "var_name").cast("bigint").alias("n_labels"),
    )


def duplicate_group_labels(groups: DataFrame) -> DataFrame:
    """Labels listed under two or more distinct groups within one wave."""
    return (
        groups.groupBy("archive_id", "var_label")
        .agg(
            F.count_distinct("var_group").cast("bigint").alias("n_groups"),
            F.array_sort(F.collect_set("var_group")).alias("var_groups"),
        )
        .where(F.col("n_groups") >= 2)
    )


def repeated_questions(dictionary: DataFrame) -> DataFrame:
    """Per exact label: number of waves, first and last wave, repeated or one-off."""
    return (
        dictionary.where(F.col("var_label").isNotNull())
        .groupBy("var_label")
        .agg(
            F.count_distinct("archive_id").cast("bigint").alias("n_waves"),
            F.min("archive_id").alias("first_wave"),
            F.max("archive_id").alias("last_wave"),
        )
        .withColumn("kind", F.when(F.col("n_waves") >= 2, F.lit("repeated")).otherwise(F.lit("one_off")))
    )


def winning_batches(updates: DataFrame) -> DataFrame:
    """Per archive_id, the batch with the latest published_at, ties by larger batch_id."""
    return updates.groupBy("archive_id").agg(
        F.max_by("batch_id", F.struct("published_at", "batch_id")).alias("batch_id")
    )


def new_wave_rows(dictionary: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct rows of the winning batch of every wave not yet in the dictionary."""
    known = dictionary.select("archive_id").distinct()
    fresh = updates.join(known, "archive_id", "left_anti")
    win = winning_batches(fresh)
    return (
        fresh.join(win, ["archive_id", "batch_id"], "left_semi")
        .select(*DICT_COLS)
        .dropDuplicates(["archive_id", "var_name"])
    )


def append_new_waves(dictionary: DataFrame, updates: DataFrame) -> DataFrame:
    """The dictionary extended by newly published waves; known waves stay untouched."""
    return distinct_dictionary(dictionary).unionByName(new_wave_rows(dictionary, updates))


def applied_batches(dictionary: DataFrame, updates: DataFrame) -> DataFrame:
    """batch_id, archive_id and published_at of the batches that extend the dictionary."""
    known = dictionary.select("archive_id").distinct()
    fresh = updates.join(known, "archive_id", "left_anti")
    win = winning_batches(fresh)
    return fresh.join(win, ["archive_id", "batch_id"], "left_semi").select(
        "batch_id", "archive_id", "published_at"
    ).distinct()


def dictionary_revisions(dictionary: DataFrame, updates: DataFrame) -> DataFrame:
    """Re-delivered waves whose names, positions or labels differ from the stored dictionary."""
    stored = distinct_dictionary(dictionary)
    known = stored.select("archive_id").distinct()
    upd = updates.dropDuplicates(["archive_id", "batch_id", "var_name"]).join(known, "archive_id", "left_semi")
    s = stored.select("archive_id", "var_name", F.col("var_pos").alias("s_pos"), F.col("var_label").alias("s_label"))
    found = s.select("archive_id", "var_name").withColumn("_found", F.lit(True))
    compared = upd.join(s, ["archive_id", "var_name"], "left").join(found, ["archive_id", "var_name"], "left")
    change = (
        F.when(F.col("_found").isNull(), F.lit("new"))
        .when(~F.col("var_label").eqNullSafe(F.col("s_label")), F.lit("label"))
        .when(~F.col("var_pos").eqNullSafe(F.col("s_pos")), F.lit("position"))
    )
    delivered = compared.select(
        "batch_id", "archive_id", "var_name", change.alias("change"),
        F.col("s_label").alias("stored_label"), F.col("var_label").alias("delivered_label"),
    ).where(F.col("change").isNotNull())
    batches = upd.select("batch_id", "archive_id").distinct()
    dropped = (
        batches.join(stored.select("archive_id", "var_name", "var_label"), "archive_id")
        .join(upd.select("batch_id", "archive_id", "var_name"), ["batch_id", "archive_id", "var_name"], "left_anti")
        .select(
            "batch_id", "archive_id", "var_name", F.lit("dropped").alias("change"),
            F.col("var_label").alias("stored_label"), F.lit(None).cast("string").alias("delivered_label"),
        )
    )
    return delivered.unionByName(dropped)
