"""Codebooks: labels and level frequencies of every variable of every wave.

A codebook row is one level of one variable: its canonical code, display text,
count and position. It is computed from the long cells in one pass:

1. distinct respondents are counted per (wave, variable, code), as bits that
   neighbours share: a shuffle that is small next to the cells;
2. labelled codes that never occur are added with ``n = 0``;
3. variables with too many levels (IDs, postal codes) are cut to a single
   label row by an exact guard, so later windows and broadcasts stay bounded;
4. levels are numbered in frequency-table order and formatted, then joined to the
   variable labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswave.functions.codes import level_order
from crosswave.operators.cells import respondent_marks, with_value_code
from crosswave.session import materialize

LEVEL_LIMIT = 1000
FREQ_KEY = ["archive_id", "var_name", "value_code"]
VAR_KEY = ["archive_id", "var_name"]
# A level as the cells have it, before its canonical code is written.
RAW_LEVEL = ["archive_id", "var_name", "num_code", "str_code"]
CODEBOOK_COLS = ["archive_id", "var_name", "var_label", "npos", "value", "value_code", "n", "value_n"]


def observed_levels(coded: DataFrame) -> DataFrame:
    """Distinct respondents per (archive_id, var_name, value_code) of coded distinct cells."""
    return coded.groupBy(*FREQ_KEY).agg(F.count("*").cast("bigint").alias("n"))


def count_marks(marks: DataFrame) -> DataFrame:
    """Distinct respondents per (archive_id, var_name, value_code) from the marks of each ``RAW_LEVEL``."""
    return with_value_code(marks).groupBy(*FREQ_KEY).agg(F.sum(F.bit_count("marks")).cast("bigint").alias("n"))


def count_levels(cells: DataFrame) -> DataFrame:
    """Distinct respondents per (archive_id, var_name, value_code) of cells that may be repeated."""
    return count_marks(respondent_marks(cells, RAW_LEVEL))


def value_frequencies(coded: DataFrame | None, value_labels: DataFrame, obs: DataFrame | None = None) -> DataFrame:
    """Every observed level (the null code is a level) plus unused labelled codes with n = 0.

    ``coded`` are distinct cells with their canonical ``value_code``; it is not read if their
    level counts ``obs`` are given. These are used twice, so pass a written table. Unused labelled codes are added only
    for variables that have cells. Labels are few and broadcast, so the many levels of ids are neither shuffled nor sorted.
    """
    obs = obs if obs is not None else observed_levels(coded)
    labels = value_labels.select(*FREQ_KEY, "value_label").dropDuplicates(FREQ_KEY)
    seen_vars = obs.select(*VAR_KEY).distinct()
    labels = labels.join(F.broadcast(seen_vars), VAR_KEY, "left_semi")
    used = obs.join(F.broadcast(labels.select(*FREQ_KEY)), FREQ_KEY, "left_semi").select(*FREQ_KEY)
    unused = labels.join(F.broadcast(used), FREQ_KEY, "left_anti").withColumn("n", F.lit(0).cast("bigint"))
    return obs.join(F.broadcast(labels), FREQ_KEY, "left").select(*FREQ_KEY, "value_label", "n").unionByName(unused)


def cardinality_guard(freq: DataFrame, limit: int = LEVEL_LIMIT) -> DataFrame:
    """Exact level count per variable and whether it stays under ``limit``."""
    return freq.groupBy(*VAR_KEY).agg(F.count("*").cast("bigint").alias("n_levels")).withColumn(
        "kept", F.col("n_levels") < F.lit(limit)
    )


def kept_levels(freq: DataFrame, limit: int = LEVEL_LIMIT) -> DataFrame:
    """Frequency rows of the variables that pass the guard."""
    guard = cardinality_guard(freq, limit).where("kept").select(*VAR_KEY)
    # One row per variable (dictionary-sized): broadcast, so the levels of a very
    # large variable are never gathered in one task by this filter.
    return freq.join(F.broadcast(guard), VAR_KEY, "left_semi")


def level_positions(levels: DataFrame) -> DataFrame:
    """Add ``npos``: numeric codes by value, then text codes, then the null level.

    Only guarded variables reach this window, so a partition holds fewer than
    the guard limit of rows.
    """
    w = Window.partitionBy(*VAR_KEY).orderBy(*level_order("value_code"))
    return levels.withColumn("npos", F.row_number().over(w).cast("int"))


def display_value(code: Column, label: Column) -> Column:
    """``[code] label`` for a labelled level, the code alone otherwise, null for the null level."""
    return (
        F.when(code.isNull(), F.lit(None).cast("string"))
        .when(label.isNotNull(), F.concat(F.lit("["), code, F.lit("] "), label))
        .otherwise(code)
    )


def format_value_counts(freq: DataFrame) -> DataFrame:
    """Add ``value`` (display text) and ``value_n`` (``text: count``, null text as NA)."""
    value = display_value(F.col("value_code"), F.col("value_label"))
    return freq.withColumn("value", value).withColumn(
        "value_n", F.concat(F.coalesce(F.col("value"), F.lit("NA")), F.lit(": "), F.col("n").cast("string"))
    )


def parse_frequency_keys(keys: DataFrame, key: str = "key") -> DataFrame:
    """Split ``variable.[code] label`` keys into var_name, value and value_code.

    The name ends at the first dot, the display text follows it, and the code is
    the content of the last bracketed token, or the display text itself when it
    has none. A code text ``NA`` stays text.
    """
    k = F.col(key)
    dot = F.instr(k, ".")
    value = F.when(dot > 0, F.substr(k, dot + 1, F.length(k)))
    bracket = F.regexp_extract(value, r"(?s)^.*\[([^\[\]]*)\]", 1)
    has_bracket = value.rlike(r"\[[^\[\]]*\]")
    return keys.select(
        k.alias("key"),
        F.when(dot > 0, F.substring_index(k, ".", 1)).alias("var_name"),
        value.alias("value"),
        F.when(has_bracket, bracket).otherwise(value).alias("value_code"),
    )


def label_rows(dictionary: DataFrame) -> DataFrame:
    """One (archive_id, var_name, var_label) row per distinct dictionary variable."""
    return dictionary.select("archive_id", "var_name", "var_label").dropDuplicates(VAR_KEY)


def join_labels_frequencies(labels: DataFrame, levels: DataFrame) -> DataFrame:
    """Full join of variable labels with numbered, formatted level rows.

    A variable without level rows keeps one row with its label and null level fields.
    """
    lv = levels.select(*VAR_KEY, "npos", "value", "value_code", "n", "value_n")
    return labels.join(lv, VAR_KEY, "full").select(*CODEBOOK_COLS)


def codebook(
    cells: DataFrame,
    value_labels: DataFrame,
    labels: DataFrame,
    limit: int | None = LEVEL_LIMIT,
) -> DataFrame:
    """Codebook rows for the variables of ``cells``: labels, levels, counts, positions.

    With ``limit`` None every level stays, however many a variable has. Positions are then
    null, since numbering them would gather a variable in one task.
    """
    # The level counts feed the label filter, the guard and the levels: write them once
    # so the cells are read once, and later steps start from a short lineage.
    freq = value_frequencies(None, value_labels, materialize(count_levels(cells), "levels"))
    if limit is None:
        levels = format_value_counts(freq).withColumn("npos", F.lit(None).cast("int"))
    else:
        levels = format_value_counts(level_positions(kept_levels(freq, limit)))
    return join_labels_frequencies(labels, levels)
