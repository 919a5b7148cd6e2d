"""What the questions cover and how well the interviews were done.

Coverage is counted in bits, which 64 neighbouring respondents share. For interviews, a respondent's
cells are gathered once. Repeated cells fall together in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswave.functions.codes import nan_to_null
from crosswave.operators.cells import RESPONDENT_KEY, join_marks, respondent_marks, with_value_code
from crosswave.operators.crosswalk import XW_KEY
from crosswave.operators.estimates import GROUP, null_safe_join
from crosswave.operators.upkeep import VARIABLE
from crosswave.session import materialize

STRAIGHT_ITEMS = 5


def _coded(cells: DataFrame, variables: DataFrame, missing: DataFrame) -> DataFrame:
    """Cells of ``variables`` with their columns, the canonical code and ``answered``: neither null nor declared missing."""
    declared = F.broadcast(missing.select(*XW_KEY).distinct().withColumn("_declared", F.lit(True)))
    coded = with_value_code(cells.join(F.broadcast(variables), VARIABLE)).join(declared, XW_KEY, "left")
    return coded.withColumn("answered", F.col("value_code").isNotNull() & F.col("_declared").isNull())


def question_coverage(cells: DataFrame, dictionary: DataFrame, country: DataFrame, missing: DataFrame, years: DataFrame) -> DataFrame:
    """For every label and country: who answered, in which waves and with which gaps.

    ``country`` names each wave's country variable, ``missing`` the codes that are no answers and
    ``years`` (archive_id, year) the year of a wave. A respondent without a country code belongs to
    the null country. A gap is a wave between the first and the last with an answer in which the
    country has respondents, but none answered.

    Result: var_label, country, n (respondents who answered), waves, gaps, first_year, last_year.
    """
    asked = dictionary.select(*VARIABLE, "var_label").distinct().join(
        country.select(*VARIABLE, F.lit(True).alias("is_country")), VARIABLE, "left")
    coded = _coded(cells, asked, missing).withColumn("country", F.when(F.col("is_country"), F.col("value_code")))
    coded = materialize(respondent_marks(coded, [*GROUP, "var_label", "answered"]), "answer-marks")
    placed = join_marks(coded.where(F.col("country").isNotNull()), GROUP)
    everyone = coded.groupBy("archive_id", "block").agg(
        F.bit_or("marks").alias("all"), F.bit_or(F.when(F.col("country").isNotNull(), F.col("marks"))).alias("placed"))
    others = everyone.select("archive_id", F.lit(None).cast("string").alias("country"), "block", F.col("all").bitwiseAND(
        F.bitwise_not(F.coalesce("placed", F.lit(0)))).alias("marks")).where("marks != 0")
    people = materialize(placed.unionByName(others), "country-marks")
    present = people.groupBy("country").agg(F.sort_array(F.collect_set("archive_id")).alias("present"))
    answers = join_marks(coded.where(F.col("answered") & F.col("var_label").isNotNull()), ["archive_id", "var_label"])
    both = answers.withColumnRenamed("marks", "answered").join(people, ["archive_id", "block"])
    counts = materialize(both.groupBy(*GROUP, "var_label").agg(
        F.sum(F.bit_count(F.col("marks").bitwiseAND(F.col("answered")))).alias("n")).where("n > 0"), "answers-by-wave")
    covered = counts.join(F.broadcast(years.dropDuplicates(["archive_id"])), "archive_id", "left").groupBy("var_label", "country").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_set("archive_id")).alias("waves"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    between = F.filter("present", lambda w: (w > F.element_at("waves", 1)) & (w < F.element_at("waves", -1)))
    return null_safe_join(covered, present, ["country"], broadcast=False).select(
        "var_label", "country", "n", "waves", F.array_except(between, "waves").alias("gaps"), "first_year", "last_year")


def interview_flags(cells: DataFrame, roles: DataFrame, missing: DataFrame) -> DataFrame:
    """One row per respondent: country, ``n_answered`` labelled variables, and whether something is odd.

    ``roles`` has a row for each variable with the flags is_country, is_labelled, is_item,
    is_duration and is_id, and ``n_items``, the number of trust items of its wave. ``reasons`` may
    hold ``straight`` (one same code in all items, of which there are at least ``STRAIGHT_ITEMS``),
    ``fast`` (less than half the median duration of the wave and country) and ``shared_id``.
    """
    in_wave = Window.partitionBy("archive_id").orderBy("var_name")
    roles = materialize(roles.withColumn("place", F.row_number().over(in_wave) - 1), "interview-roles")
    words = range((roles.agg(F.max("place")).first()[0] or 0) // 64 + 1)
    coded = _coded(cells, roles, missing)

    def code_of(flag: str) -> Column:
        return F.when(F.col(flag), F.col("value_code"))

    def marks(which: Column, word: int) -> Column:
        """Bits of the variables for which ``which`` is true; a repeated cell sets the same bit again."""
        return F.bit_or(F.when(which & (F.floor(F.col("place") / 64) == word), F.expr("shiftleft(1L, place % 64)")))

    def counted(name: str) -> Column:
        return sum((F.bit_count(F.coalesce(f"{name}_{w}", F.lit(0))) for w in words), F.lit(0)).alias(name)

    answered, item = F.col("is_labelled") & F.col("answered"), code_of("is_item")
    counts = coded.groupBy(*RESPONDENT_KEY).agg(
        F.max("n_items").alias("n_items"), F.max(F.when(F.col("is_duration"), nan_to_null("num_code"))).alias("minutes"),
        *[marks(answered, w).alias(f"n_answered_{w}") for w in words],
        *[marks(F.col("is_item") & F.col("value_code").isNotNull(), w).alias(f"answered_items_{w}") for w in words]).select(
        *RESPONDENT_KEY, "n_items", "minutes", counted("n_answered"), counted("answered_items"))
    # Texts are gathered by sorting, so only the cells whose codes are needed take part.
    codes = with_value_code(cells.join(F.broadcast(roles.where("is_country or is_item or is_id")), VARIABLE)).groupBy(*RESPONDENT_KEY).agg(
        F.max(code_of("is_country")).alias("country"), F.min(item).alias("low"), F.max(item).alias("high"), F.max(code_of("is_id")).alias("id"))
    people = materialize(counts.join(codes, RESPONDENT_KEY, "left").withColumn(
        "all_items", F.col("answered_items") == F.col("n_items")), "interviews")
    usual = people.groupBy(*GROUP).agg(F.median("minutes").alias("usual"))
    shared = people.where(F.col("id").isNotNull()).groupBy("archive_id", "id").agg((F.count("*") > 1).alias("is_shared")).where("is_shared")
    judged = null_safe_join(people, usual, GROUP, broadcast=False).join(shared, ["archive_id", "id"], "left")
    straight = (F.col("n_items") >= STRAIGHT_ITEMS) & F.col("all_items") & (F.col("low") == F.col("high"))
    reasons = F.array(F.when(straight, F.lit("straight")), F.when(F.col("minutes") < F.col("usual") / 2, F.lit("fast")),
                      F.when(F.col("is_shared"), F.lit("shared_id")))
    return judged.select(*RESPONDENT_KEY, "country", "n_answered", F.array_compact(reasons).alias("reasons"))


def interview_quality(flags: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per wave and country: respondents, share of labelled variables without an answer, and odd interviews.

    ``flags`` comes from :func:`interview_flags`; ``labelled`` (archive_id, var_name) lists the
    variables that should be answered. A wave without any has a null share.
    """
    asked = F.broadcast(labelled.groupBy("archive_id").agg(F.count_distinct("var_name").alias("asked")))

    def having(reason: str) -> Column:
        return F.count_if(F.array_contains("reasons", reason))

    return flags.join(asked, "archive_id", "left").groupBy(*GROUP).agg(
        F.count("*").alias("n"), (1 - F.sum("n_answered") / F.sum("asked")).alias("missing_share"), having("straight").alias("n_straight"),
        having("fast").alias("n_fast"), having("shared_id").alias("n_shared_id"))
