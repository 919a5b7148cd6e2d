"""Checks that keep waves and crosswalks fit for use: what changed, what is missing, what repeats.

Dictionaries, labels and variable lists are small and may be broadcast. Cells are grouped by
level or respondent, so no task holds a whole wave.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswave.functions.codes import canonical_code, code_number
from crosswave.operators.cells import RESPONDENT_KEY, assign_case_ids, coded_cells, respondents
from crosswave.operators.crosswalk import XW_KEY, clean_target_value
from crosswave.session import materialize

VARIABLE = ["archive_id", "var_name"]


def crosswalk_diff(crosswalk: DataFrame, cells: DataFrame, value_labels: DataFrame) -> DataFrame:
    """Levels that appeared, vanished or were relabelled since ``crosswalk`` was saved.

    Current levels are the codes in the cells and in the value labels of every variable that
    the crosswalk names. ``n`` counts the respondents who have the code now.
    """
    saved = crosswalk.select(*XW_KEY, F.col("value_label").alias("stored_label"), "target_var", "target_value",
                             F.lit(True).alias("_saved")).dropDuplicates(XW_KEY)
    variables = F.broadcast(saved.select(*VARIABLE).distinct())
    used = coded_cells(cells.join(variables, VARIABLE, "left_semi")).where(F.col("value_code").isNotNull())
    counts = used.groupBy(*XW_KEY).agg(F.count("*").alias("n"))
    labels = value_labels.join(variables, VARIABLE, "left_semi").select(
        *XW_KEY, F.col("value_label").alias("current_label")).dropDuplicates(XW_KEY)
    current = counts.join(labels, XW_KEY, "full").withColumn("_current", F.lit(True))
    change = (
        F.when(F.col("_saved").isNull(), F.lit("appeared"))
        .when(F.col("_current").isNull(), F.lit("vanished"))
        .when(~F.col("stored_label").eqNullSafe(F.col("current_label")), F.lit("relabelled"))
    )
    return current.join(saved, XW_KEY, "full").withColumn("change", change).where(F.col("change").isNotNull()).select(
        *XW_KEY, "change", "stored_label", "current_label", "target_var", "target_value",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def codebook_drift(dictionary: DataFrame, value_labels: DataFrame) -> DataFrame:
    """Codes and label texts of repeated questions that differ from the question's previous wave.

    A question is an exact variable label. A code with a new text is removed and added.
    """
    asked = dictionary.where(F.col("var_label").isNotNull()).select("var_label", *VARIABLE).distinct()
    pair = ["value_code", "value_label"]
    coding = asked.join(value_labels, VARIABLE).select("var_label", "archive_id", *pair).distinct()
    earlier = F.lag("archive_id").over(Window.partitionBy("var_label").orderBy("archive_id"))
    steps = asked.select("var_label", "archive_id").distinct().withColumn("previous_wave", earlier).where(
        F.col("previous_wave").isNotNull())
    after = steps.join(coding, ["var_label", "archive_id"]).withColumn("change", F.lit("added"))
    before = steps.join(coding.withColumnRenamed("archive_id", "previous_wave"), ["var_label", "previous_wave"])
    both = after.unionByName(before.withColumn("change", F.lit("removed")))
    return (
        both.groupBy("var_label", "archive_id", "previous_wave", *pair)
        .agg(F.count("*").alias("n"), F.min("change").alias("change")).where("n = 1")
        .select("var_label", "archive_id", "previous_wave", "change", *pair)
    )


def crosswalk_history(generated: DataFrame, edits: DataFrame) -> DataFrame:
    """Every value that each crosswalk key has held, numbered, with the time it was valid.

    The generated row comes first, then the key's edits by ``edited_at``. When an edit was
    loaded plays no part.
    """
    first = generated.select(*XW_KEY, "target_var", "target_value", F.lit("generated").alias("source"))
    later = edits.dropDuplicates(["edit_id"]).select(
        *XW_KEY, "target_var", clean_target_value(F.col("target_value")).alias("target_value"), F.lit("edit").alias("source"),
        "edit_id", "editor", F.col("edited_at").alias("valid_from"))
    in_time = Window.partitionBy(*XW_KEY).orderBy(F.col("source").desc(), "valid_from", "edit_id")
    return first.unionByName(later, allowMissingColumns=True).select(
        *XW_KEY, F.row_number().over(in_time).alias("version"), "target_var", "target_value", "source", "edit_id",
        "editor", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def edited_crosswalk(crosswalk: DataFrame, edits: DataFrame) -> DataFrame:
    """Each key of ``crosswalk`` or ``edits`` with its target before and after the edits.

    Per key the edit with the latest ``edited_at`` wins, ties by larger ``edit_id``. Edits of the
    null level are left out, since a saved crosswalk has none. Result: the key, value_label,
    old_target_var, old_target_value, target_var, target_value, edit_id (null if not edited) and
    ``change``: ``added``, ``changed`` or null. White space around a target, the text NA and an
    empty target_var make no change; an empty target_value means that a code is not recoded yet.
    """
    def clean(target_var: str, target_value: str) -> Column:
        name, value = (F.regexp_replace(c, r"^\s+|\s+$", "") for c in (target_var, target_value))
        return F.struct(F.when(name != "", name).alias("target_var"), F.when(value != "NA", value).alias("target_value"))

    saved = crosswalk.select(*XW_KEY, "value_label", F.col("target_var").alias("old_target_var"), F.col("target_value").alias("old_target_value"),
                             F.lit(True).alias("_saved")).dropDuplicates(XW_KEY)
    latest = edits.where(F.col("value_code").isNotNull()).groupBy(*XW_KEY).agg(
        F.max_by(F.struct("edit_id", "target_var", "target_value"), F.struct("edited_at", "edit_id")).alias("_edit"))
    both = saved.join(latest, XW_KEY, "full").select("*", "_edit.*")
    differs = ~clean("old_target_var", "old_target_value").eqNullSafe(clean("target_var", "target_value"))
    change = F.when(F.col("_edit").isNull(), F.lit(None)).when(F.col("_saved").isNull(), F.lit("added")).when(differs, F.lit("changed"))
    now = [F.when(F.col("_edit").isNull(), F.col(f"old_{c}")).otherwise(F.col(c)).alias(c) for c in ("target_var", "target_value")]
    before, after = clean("old_target_var", "old_target_value"), clean("target_var", "target_value")
    return both.select(*XW_KEY, "value_label", "old_target_var", "old_target_value", *now, "edit_id", change.alias("change")).select(
        *XW_KEY, "value_label", before["target_var"].alias("old_target_var"), before["target_value"].alias("old_target_value"),
        after["target_var"].alias("target_var"), after["target_value"].alias("target_value"), "edit_id", "change")


def repeated_interviews(cells: DataFrame, questions: DataFrame) -> DataFrame:
    """Respondents of one wave whose codes are equal in every question.

    ``questions`` lists (archive_id, var_name, is_country). A missing answer equals an absent
    one. Respondents who answered nothing but the country are left out.
    """
    answered = coded_cells(cells.join(F.broadcast(questions.select(*VARIABLE)), VARIABLE, "left_semi")).where(
        F.col("value_code").isNotNull())
    answers = F.array_sort(F.collect_list(F.struct("var_name", "value_code")))
    sheets = (
        answered.join(F.broadcast(questions), VARIABLE).groupBy(*RESPONDENT_KEY)
        .agg(F.sha2(F.to_json(answers).cast("binary"), 256).alias("sheet"), F.min("is_country").alias("_only_country"))
        .where(~F.col("_only_country")).drop("_only_country")
    )
    people = assign_case_ids(materialize(respondents(cells), "respondents"))
    numbered = materialize(people.join(sheets, RESPONDENT_KEY).select("archive_id", "caseid", "sheet"), "answer-sheets")
    alike = numbered.groupBy("archive_id", "sheet").agg(
        F.min("caseid").alias("first_caseid"), F.count("*").alias("n_alike")).where("n_alike > 1")
    return numbered.join(alike, ["archive_id", "sheet"]).select("archive_id", "caseid", "first_caseid", "n_alike")


# ----- problems of waves --------------------------------------------------------------------------


def loose_label(label: str | Column) -> Column:
    """A label in upper case, without outer white space and with single spaces."""
    return F.upper(F.trim(F.regexp_replace(label, r"\s+", " ")))


def lacking(waves: DataFrame, having: DataFrame, problem: str) -> DataFrame:
    """A problem row for each of ``waves`` that has no row in ``having``."""
    return waves.join(having.select("archive_id").distinct(), "archive_id", "left_anti").select(
        "archive_id", F.lit(problem).alias("problem"), F.array().cast("array<string>").alias("var_names"))


def concerning(variables: DataFrame, problem: str, at_least: int = 1) -> DataFrame:
    """A problem row for each wave with ``at_least`` so many of ``variables``, which it lists in file order."""
    listed = F.array_sort(F.collect_set(F.struct("var_pos", "var_name")))
    return variables.groupBy("archive_id").agg(listed.alias("_v")).where(F.size("_v") >= at_least).select(
        "archive_id", F.lit(problem).alias("problem"), F.transform("_v", lambda v: v["var_name"]).alias("var_names"))


def doubled_targets(selected: DataFrame) -> DataFrame:
    """Variables that share their ``target_var`` with another variable of their wave."""
    shared = selected.groupBy("archive_id", "target_var").agg(F.count_distinct("var_name").alias("_n")).where("_n > 1")
    return selected.join(shared, ["archive_id", "target_var"], "left_semi")


def overlooked_labels(dictionary: DataFrame, label: str) -> DataFrame:
    """Variables labelled like ``label`` but for case and white space, in waves without the exact label."""
    exact = dictionary.where(F.col("var_label") == F.lit(label)).select("archive_id").distinct()
    return dictionary.where(loose_label("var_label") == loose_label(F.lit(label))).join(exact, "archive_id", "left_anti")


# ----- recoding by a saved crosswalk --------------------------------------------------------------


def usable_rows(crosswalk: DataFrame) -> DataFrame:
    """Distinct crosswalk rows that name a target, without white space around target and value."""
    def trimmed(name: str) -> Column:
        return F.regexp_replace(name, r"^\s+|\s+$", "").alias(name)

    return crosswalk.select(*XW_KEY, trimmed("target_var"), trimmed("target_value")).where("target_var <> ''").distinct()


def respondent_codes(cells: DataFrame, missing: DataFrame, variables: DataFrame) -> DataFrame:
    """Each respondent's codes in ``variables``: archive_id, row_pos and the arrays ``names`` and ``codes``.

    Codes listed in ``missing`` count as no answer. Respondents without any code are left out.
    """
    declared = F.broadcast(missing.select(*XW_KEY).distinct())
    wanted = cells.join(F.broadcast(variables.select(*VARIABLE).distinct()), VARIABLE, "left_semi")
    coded = wanted.select(*RESPONDENT_KEY, "var_name", canonical_code().alias("value_code")).where(
        F.col("value_code").isNotNull()).join(declared, XW_KEY, "left_anti")
    given = coded.groupBy(*RESPONDENT_KEY).agg(F.collect_set(F.struct("var_name", "value_code")).alias("given"))
    return given.select(*RESPONDENT_KEY, F.col("given.var_name").alias("names"), F.col("given.value_code").alias("codes"))


def count_codes(people: DataFrame) -> DataFrame:
    """How many of ``people``, from :func:`respondent_codes`, have each code: archive_id, var_name, value_code, n."""
    each = people.select("archive_id", F.explode(F.arrays_zip("names", "codes")).alias("a"))
    return each.groupBy("archive_id", F.col("a.names").alias("var_name"), F.col("a.codes").alias("value_code")).agg(F.count("*").alias("n"))


def _status(code: Column, has_row: Column, value: Column) -> Column:
    return (
        F.when(code.isNull(), F.lit("missing")).when(has_row.isNull(), F.lit("unmapped"))
        .when(value.isNull() | (value == "NA"), F.lit("missing")).when(value == "", F.lit("unmapped")).otherwise(F.lit("valid"))
    )


def unmapped_codes(counts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Codes of :func:`count_codes` that ``crosswalk`` does not recode, with their ``count`` over all targets."""
    mappings = crosswalk.where("target_var <> 'country'").select(*VARIABLE, "target_var").distinct()
    found = counts.join(mappings, VARIABLE).join(crosswalk.withColumn("_row", F.lit(True)), [*XW_KEY, "target_var"], "left")
    return found.where(_status(F.col("value_code"), F.col("_row"), F.col("target_value")) == "unmapped").groupBy(*XW_KEY).agg(
        F.sum("n").alias("count"))


def recode_long(people: DataFrame, counts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Each respondent's target values: one row per respondent and mapped variable of their wave.

    ``people`` comes from :func:`respondent_codes`, ``counts`` from :func:`count_codes` and ``crosswalk``,
    which analysts edit by hand and is small, from :func:`usable_rows`. Result: the other columns of
    ``people``, country, var_name, var, value and status. Rows stay in the task of their respondent.
    """
    is_country = F.col("target_var") == "country"
    mappings = crosswalk.select(*VARIABLE, "target_var").distinct().join(counts.select(*VARIABLE).distinct(), VARIABLE, "left_semi")
    asked = mappings.groupBy("archive_id").agg(
        F.collect_list(F.when(~is_country, F.struct("var_name", F.col("target_var").alias("var")))).alias("asked"),
        F.collect_set("var_name").alias("mapped"))
    places = crosswalk.where(is_country & F.col("target_value").isNotNull() & F.col("value_code").isNotNull()).groupBy(*XW_KEY).agg(
        F.min("target_value").alias("place")).groupBy(*VARIABLE).agg(
        F.map_from_entries(F.collect_list(F.struct("value_code", "place"))).alias("places")).groupBy("archive_id").agg(
        F.collect_list(F.struct("var_name", "places")).alias("places"))
    waves = F.broadcast(asked.join(places, "archive_id", "left"))
    own = F.transform("places", lambda p: F.try_element_at(p["places"], _code_of(p["var_name"])))
    kept = [c for c in people.columns if c not in ("names", "codes")]
    each = people.join(waves, "archive_id").where(F.arrays_overlap("names", "mapped")).select(
        *kept, "names", "codes", F.array_min(own).alias("country"), F.explode("asked").alias("q")).select(
        *kept, "country", "q.*", _code_of(F.col("q.var_name")).alias("value_code"))
    # Numbers are read and outcomes judged once for each crosswalk row, not for each answer.
    rows = F.broadcast(crosswalk.select(*XW_KEY, F.col("target_var").alias("var"), code_number("target_value").alias("value"), _status(
        F.col("value_code"), F.lit(True), F.col("target_value")).alias("_status")))
    status = F.when(F.col("value_code").isNull(), F.lit("missing")).otherwise(F.coalesce("_status", F.lit("unmapped")))
    return each.join(rows, [*XW_KEY, "var"], "left").select(*kept, "country", "var_name", "var", "value", status.alias("status"))


def _code_of(variable: Column) -> Column:
    """A respondent's code in ``variable``, null without one."""
    return F.get("codes", F.array_position("names", variable).cast("int") - 1)
