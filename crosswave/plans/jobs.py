"""Runnable jobs: each takes a session and the folder of survey tables and returns a DataFrame.

The jobs name the intermediate and final tables of the two harmonization plans
and the catalogue, profiling and crosswalk-maintenance reports, so each can be
run, inspected and tested on its own. They read only the survey tables in
``base`` (``var_dictionary``, ``answer_cells``, ``value_labels``,
``wave_metadata``, ``variable_groups``, ``countries``, ``crosswalk_edits``,
``dictionary_updates``) and stay lazy: nothing is collected apart from the small
variable maps that shape the plans.
"""

from __future__ import annotations

import logging
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswave.functions.codes import code_number, named, nan_to_null
from crosswave.operators import catalogue, codebook as cb, crosswalk as xw, estimates as est
from crosswave.operators import profiling, selection as sel, upkeep
from crosswave.operators.cells import (
    answered_targets,
    assign_case_ids as number_cases,
    case_ids,
    densify_long as densify,
    pivot_targets as pivot,
    project_wave_variables as project,
    strip_labels as strip,
    unpivot_responses as unpivot,
)
from crosswave.operators.waves import attach_wave_metadata as attach_waves, fieldwork
from crosswave.plans.left_right import HARMONIZED_COLS, LeftRightPlan, read_harmonized, write_harmonized
from crosswave.plans.trust import TrustPlan
from crosswave.session import fresh_dir, in_wave_files, materialize
from crosswave.sources import stored
from crosswave.sources.tables import ANSWER_CELLS, SCHEMAS, SurveyTables, read_table

LOG = logging.getLogger(__name__)


def tables(spark: SparkSession, base: str) -> SurveyTables:
    return SurveyTables(spark, base)


def left_right(spark: SparkSession, base: str) -> LeftRightPlan:
    return LeftRightPlan(tables(spark, base))


def trust(spark: SparkSession, base: str) -> TrustPlan:
    return TrustPlan(tables(spark, base))


# ----- sources ---------------------------------------------------------------------------------


def scan_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """The all-wave variable dictionary, exactly as stored, read with its declared schema."""
    return read_table(spark, os.path.join(base, "var_dictionary.parquet"), SCHEMAS["var_dictionary"])


def scan_wave_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Wave numbers (kept as text) and free-text fieldwork periods."""
    return read_table(spark, os.path.join(base, "wave_metadata.parquet"), SCHEMAS["wave_metadata"])


# ----- dictionary selection ----------------------------------------------------------------------


def select_by_exact_label(spark: SparkSession, base: str) -> DataFrame:
    """Variables labelled exactly LEFT-RIGHT PLACEMENT outside waves without a country variable."""
    return left_right(spark, base).targets


def select_by_label_pattern(spark: SparkSession, base: str) -> DataFrame:
    """Trust-like items: labels matching TRUST|RELY from the first wave fielded in 1995 on."""
    return trust(spark, base).matched


def exclude_by_label_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Trust-like items without the false positives (people, indexes, recodes, sources)."""
    return trust(spark, base).items


def select_country_variable(spark: SparkSession, base: str) -> DataFrame:
    """The ISO country variable of every wave; waves without one or with several are logged."""
    t = tables(spark, base)
    found = sel.select_country_variable(t.dictionary)
    for problem in stored.country_report(sel.country_variable_problems(found, t.dictionary)):
        LOG.warning(problem)
    return found


def select_weight_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Every variable labelled as one of the known design weights."""
    t = tables(spark, base)
    return sel.select_weight_candidates(t.dictionary, LeftRightPlan(t).spec.weight_labels)


def select_id_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Respondent-ID variables by label phrase and name prefix."""
    t = tables(spark, base)
    s = LeftRightPlan(t).spec
    return sel.select_id_candidates(t.dictionary, s.id_phrases, s.id_prefixes, s.id_exempt_names)


def first_candidate_per_wave(spark: SparkSession, base: str) -> DataFrame:
    """Each wave's first weight and first id candidate in dictionary order."""
    return sel.first_candidate_per_wave(
        select_weight_candidates(spark, base).unionByName(select_id_candidates(spark, base))
    )


def union_variable_map(spark: SparkSession, base: str) -> DataFrame:
    """The left-right variable map: country, weight, id and lrscale rows."""
    return left_right(spark, base).variable_map


def restrict_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """All dictionary rows of the left-right waves."""
    return left_right(spark, base).restricted


def resolve_wave_roles(spark: SparkSession, base: str) -> DataFrame:
    """Per left-right wave and role, the source variable names and their number."""
    p = left_right(spark, base)
    roles = sel.resolve_wave_roles(p.variable_map)
    sel.check_roles(roles.collect(), [r["archive_id"] for r in p.waves.collect()], required=["country"], at_most_one=["weight", "id"])
    return roles


def selected_waves(spark: SparkSession, base: str) -> DataFrame:
    """The waves each harmonization job reads."""
    lr = left_right(spark, base).waves.select(F.lit("left_right").alias("job"), "archive_id")
    tr = trust(spark, base).items.select(F.lit("trust").alias("job"), "archive_id").distinct()
    return lr.unionByName(tr)


def variables_per_wave(spark: SparkSession, base: str) -> DataFrame:
    """Rows as stored and distinct variables per wave; a gap reveals a repeated harvest."""
    return sel.variables_per_wave(tables(spark, base).dictionary)


def slugify_labels(spark: SparkSession, base: str) -> DataFrame:
    """Target slugs of the trust items."""
    return trust(spark, base).named.select("archive_id", "var_name", "var_label", "target_slug")


def canonicalize_targets(spark: SparkSession, base: str) -> DataFrame:
    """Target names of the trust items after the synonym rules."""
    return trust(spark, base).named.select("archive_id", "var_name", "target_slug", "target_var")


def variables_per_target(spark: SparkSession, base: str) -> DataFrame:
    """Source variables and waves per trust target."""
    return trust(spark, base).named.groupBy("target_var").agg(
        F.count_distinct("archive_id", "var_name").cast("bigint").alias("n"),
        F.count_distinct("archive_id").cast("bigint").alias("n_waves"),
    )


# ----- cells ---------------------------------------------------------------------------------------


def assign_case_ids(spark: SparkSession, base: str) -> DataFrame:
    """Respondents numbered from 1 within each wave in file order."""
    return case_ids(tables(spark, base).cells)


def strip_labels(spark: SparkSession, base: str) -> DataFrame:
    """Canonical codes of all cells, with code 99 of AGE EXACT variables declared missing."""
    t = tables(spark, base)
    missing = (
        sel.distinct_dictionary(t.dictionary)
        .where(F.col("var_label") == "AGE EXACT")
        .select("archive_id", "var_name", F.lit("99").alias("value_code"))
    )
    return strip(t.cells, missing)


def project_wave_variables(spark: SparkSession, base: str) -> DataFrame:
    """Mapped columns of the left-right waves, one row per respondent."""
    p = left_right(spark, base)
    return project(p.wave_cells(), p.role_map, p.spec.target)


def unpivot_responses(spark: SparkSession, base: str) -> DataFrame:
    """Left-right cells long again: respondent x (country, left-right) with caseid, id and weight."""
    p = left_right(spark, base)
    projected = number_cases(project(p.wave_cells(), p.role_map, p.spec.target))
    long = unpivot(projected.drop("row_pos"), p.role_map, [("country", "country"), ("lr_code", p.spec.target)])
    return long.select("archive_id", "caseid", "id", "weight", "var_name", "value_code")


def apply_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    """Every left-right cell with its target and status through the left-right crosswalk."""
    p = left_right(spark, base)
    cw = p.crosswalk()
    xw.check_unique_keys(xw.level_rows(cw))
    cells = unpivot_responses(spark, base).select("archive_id", "caseid", "var_name", "value_code")
    return xw.apply_crosswalk(cells, cw).select(
        "archive_id", "caseid", "var_name", "value_code", "target_var", "target_value", "status"
    )


def drop_missing_cells(spark: SparkSession, base: str) -> DataFrame:
    """Recoded left-right cells with a source code."""
    from crosswave.operators.cells import drop_missing_cells as drop
    return drop(apply_crosswalk(spark, base))


def _recoded_with_carry(spark: SparkSession, base: str) -> DataFrame:
    p = left_right(spark, base)
    cw = p.crosswalk()
    long = unpivot_responses(spark, base)
    rec = xw.apply_crosswalk(long, cw)
    return rec.where(F.col("value_code").isNotNull())


def pivot_targets(spark: SparkSession, base: str) -> DataFrame:
    """One row per respondent with a country and an lrscale column of target texts."""
    p = left_right(spark, base)
    p.validate()
    return pivot(_recoded_with_carry(spark, base), ["country", p.spec.target], carry=["id", "weight"])


def stack_waves(spark: SparkSession, base: str) -> DataFrame:
    """The pivoted waves in one table; a target that a wave lacks is null there.

    One grouping by wave and respondent pivots all waves at once, so the plan stays the same
    however many waves there are.
    """
    return pivot_targets(spark, base).select("archive_id", "caseid", "id", "weight", "country", "lrscale")


def densify_long(spark: SparkSession, base: str) -> DataFrame:
    """Trust respondents x targets of their wave with the target value text."""
    p = trust(spark, base)
    people = p.respondents(materialize(p.crosswalk(), "crosswalk"), require_match=True)
    kept = people.where(p.answered()).select("archive_id", "caseid", "country", *map(named, p.target_names))
    return densify(kept, answered_targets(people, p.target_names), p.target_names).select("archive_id", "caseid", "country", "var", "value")


def cast_target_values(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct target value text of the edits with the number it denotes."""
    e = tables(spark, base).crosswalk_edits
    return e.where(F.col("target_value").isNotNull()).select("target_value").distinct().withColumn(
        "value", code_number("target_value")
    )


# ----- codebook ------------------------------------------------------------------------------------


def value_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Level counts of every variable of every wave, with unused labelled codes at zero."""
    t = tables(spark, base)
    return cb.value_frequencies(None, t.value_labels, materialize(cb.count_levels(t.cells), "levels"))


def cardinality_guard(spark: SparkSession, base: str) -> DataFrame:
    """Levels per variable and whether the variable is small enough to profile."""
    return cb.cardinality_guard(value_frequencies(spark, base))


def level_positions(spark: SparkSession, base: str) -> DataFrame:
    """Position of each level in frequency-table order, for guarded variables."""
    freq = value_frequencies(spark, base)
    return cb.level_positions(cb.kept_levels(freq)).select("archive_id", "var_name", "value_code", "npos")


def format_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Display text and 'text: count' string of every level."""
    return cb.format_value_counts(value_frequencies(spark, base)).select(
        "archive_id", "var_name", "value_code", "value", "value_n"
    )


def parse_frequency_keys(spark: SparkSession, base: str) -> DataFrame:
    """Codebook keys 'variable.[code] label' split back into name, text and code."""
    fmt = format_value_counts(spark, base).where(F.col("value").isNotNull())
    keys = fmt.select(F.concat("var_name", F.lit("."), "value").alias("key")).distinct()
    return cb.parse_frequency_keys(keys)


def _labels_of_cell_waves(t: SurveyTables) -> DataFrame:
    waves = t.cells.select("archive_id").distinct()
    return cb.label_rows(sel.distinct_dictionary(t.dictionary)).join(waves, "archive_id", "left_semi")


def join_labels_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Labels joined to numbered, formatted levels; guard-cut variables keep one label row."""
    t = tables(spark, base)
    return cb.codebook(t.cells, t.value_labels, _labels_of_cell_waves(t))


def _left_right_codebook(spark: SparkSession, base: str) -> DataFrame:
    p = left_right(spark, base)
    t = p.tables
    labels = cb.label_rows(p.dictionary).join(
        F.broadcast(p.role_map.select("archive_id", "var_name")), ["archive_id", "var_name"], "left_semi"
    ).join(t.cells.select("archive_id").distinct(), "archive_id", "left_semi")
    return cb.codebook(p.mapped_cells(technical=True), t.value_labels, labels)


def attach_target_variables(spark: SparkSession, base: str) -> DataFrame:
    """Left-right codebook rows (weight and id included) with their target_var."""
    p = left_right(spark, base)
    return xw.attach_target_variables(_left_right_codebook(spark, base), p.role_map)


def drop_technical_variables(spark: SparkSession, base: str) -> DataFrame:
    """attach_target_variables without the weight and id variables."""
    return xw.drop_technical_variables(attach_target_variables(spark, base))


def crosswalk_template(spark: SparkSession, base: str) -> DataFrame:
    """The editable left-right crosswalk template, saved as one CSV file and read back."""
    template = left_right(spark, base).template()
    path = fresh_dir(spark, "template")
    stored.save_template(template, path)
    return stored.read_template(spark, path, template.schema)


def codebook_full(spark: SparkSession, base: str) -> DataFrame:
    """Codebook of every variable of every wave with dates, stored in one folder for each wave."""
    t = tables(spark, base)
    labels = cb.label_rows(sel.distinct_dictionary(t.dictionary))
    book = cb.codebook(t.cells, t.value_labels, labels)
    dated = attach_waves(book, t.wave_metadata, ("wave", "year", "mid_survey"))
    shaped = dated.select("archive_id", "wave", "year", "mid_survey", *cb.CODEBOOK_COLS[1:])
    # One file for each wave: a codebook has fewer than the level limit of rows for each variable.
    return materialize(shaped.repartition("archive_id"), "codebook", ["archive_id"])


# ----- recode rules --------------------------------------------------------------------------------


def _trust_template(spark: SparkSession, base: str) -> tuple[TrustPlan, DataFrame]:
    p = trust(spark, base)
    return p, xw.level_rows(p.template())


def recode_passthrough(spark: SparkSession, base: str) -> DataFrame:
    """Trust crosswalk country rows: the code passes through."""
    p, tpl = _trust_template(spark, base)
    r = xw.passthrough_rule()
    return tpl.where(r.applies).select("archive_id", "var_name", "value_code", r.value.alias("target_value"))


def recode_missing_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Trust crosswalk rows whose display text says don't know, no answer or inapplicable."""
    p, tpl = _trust_template(spark, base)
    r = xw.missing_by_label_rule(p.spec.missing_pattern)
    return tpl.where(r.applies).select(
        "archive_id", "var_name", "value_code", "value", r.value.alias("target_value"), F.lit("missing").alias("status")
    )


def recode_shift_scale(spark: SparkSession, base: str) -> DataFrame:
    """Trust crosswalk rows of ten-point waves: 1..10 read as 0..9."""
    p, tpl = _trust_template(spark, base)
    r = xw.map_codes_rule("shift_scale", p.shift_waves, xw.SHIFT_MAP, p.spec.unmatched)
    return tpl.where(r.applies).select("archive_id", "var_name", "value_code", r.value.alias("target_value"))


def recode_reverse_scale(spark: SparkSession, base: str) -> DataFrame:
    """Trust crosswalk rows of the reversed four-point wave: 1..4 read as 3..0."""
    p, tpl = _trust_template(spark, base)
    r = xw.map_codes_rule("reverse_scale", p.reverse_waves, xw.REVERSE_MAP, p.spec.unmatched)
    return tpl.where(r.applies).select("archive_id", "var_name", "value_code", r.value.alias("target_value"))


def recode_binary(spark: SparkSession, base: str) -> DataFrame:
    """Trust crosswalk rows of binary waves: 1 trust, 2 no trust, 3 missing, else unmapped."""
    p, tpl = _trust_template(spark, base)
    r = xw.binary_rule(missing_codes=p.spec.binary_missing_codes)
    scaled = p.shift_waves + p.reverse_waves
    rows = tpl.where(r.applies & ~F.col("archive_id").isin(scaled)) if scaled else tpl.where(r.applies)
    status = F.when(r.value.isNotNull(), F.lit("valid")).otherwise(xw.binary_status(p.spec.binary_missing_codes))
    return rows.select("archive_id", "var_name", "value_code", r.value.alias("target_value"), status.alias("status"))


def recode_valid_range(spark: SparkSession, base: str) -> DataFrame:
    """Left-right crosswalk rows: numeric codes up to 10 stay, others are missing."""
    p = left_right(spark, base)
    r = xw.valid_range_rule(p.spec.valid_max)
    tpl = xw.level_rows(p.template())
    return tpl.where(r.applies).select("archive_id", "var_name", "value_code", r.value.alias("target_value"))


# ----- fieldwork -----------------------------------------------------------------------------------


def fieldwork_year(spark: SparkSession, base: str) -> DataFrame:
    """Fieldwork start year of each wave."""
    return fieldwork(tables(spark, base).wave_metadata).select("archive_id", "timeframe", "year")


def fieldwork_months(spark: SparkSession, base: str) -> DataFrame:
    """First and second fieldwork month of each wave."""
    return fieldwork(tables(spark, base).wave_metadata).select("archive_id", "timeframe", "month1", "month2")


def fieldwork_midpoint(spark: SparkSession, base: str) -> DataFrame:
    """Mid-fieldwork date of each wave."""
    return fieldwork(tables(spark, base).wave_metadata).select("archive_id", "wave", "timeframe", "year",
                                                              "mid_survey")


def attach_wave_metadata(spark: SparkSession, base: str) -> DataFrame:
    """pivot_targets rows with year, wave, mid-fieldwork date and fieldwork text."""
    t = tables(spark, base)
    wide = pivot_targets(spark, base)
    return attach_waves(wide, t.wave_metadata).select(
        "archive_id", "caseid", "country", "lrscale", "year", "wave", "mid_survey", "timeframe"
    )


# ----- harmonized tables and estimates ---------------------------------------------------------


def harmonize_left_right(spark: SparkSession, base: str) -> DataFrame:
    """The harmonized left-right respondent table."""
    return left_right(spark, base).harmonized()


def harmonize_trust(spark: SparkSession, base: str) -> DataFrame:
    """The harmonized trust table: one row per respondent and institution of their wave."""
    return trust(spark, base).long()


def harmonized_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """The harmonized left-right table written partitioned by archive_id and read back."""
    path = fresh_dir(spark, "harmonized")
    write_harmonized(harmonize_left_right(spark, base), path)
    return read_harmonized(spark, path)


def repair_weights(spark: SparkSession, base: str) -> DataFrame:
    """Projected weights with zero, NaN and missing weights replaced by 1."""
    w = project_wave_variables(spark, base)
    return w.select("archive_id", "row_pos", "weight", est.repair_weights("weight").alias("weight_repaired"))


def calibrate_weights(spark: SparkSession, base: str) -> DataFrame:
    """Repaired and calibrated weight of each harmonized respondent."""
    h = harmonize_left_right(spark, base)
    return h.select("archive_id", "caseid", "country", F.col("weight").alias("weight_repaired"), "weight_cal")


def weights_check(spark: SparkSession, base: str) -> DataFrame:
    """Mean calibrated weight per wave and country."""
    return est.weights_check(harmonize_left_right(spark, base))


def filter_countries(spark: SparkSession, base: str) -> DataFrame:
    """Harmonized respondents outside blank, sub-national and special samples."""
    return est.filter_countries(harmonize_left_right(spark, base)).select("archive_id", "caseid", "country")


def weighted_mean_ci(spark: SparkSession, base: str) -> DataFrame:
    """Weighted left-right mean, standard error, bounds and normalized mean per wave and country."""
    return est.weighted_mean_ci(harmonize_left_right(spark, base))


def weighted_missing_rate(spark: SparkSession, base: str) -> DataFrame:
    """Weighted share of missing left-right answers per wave and country."""
    return est.weighted_missing_rate(harmonize_left_right(spark, base))


def drop_all_missing_groups(spark: SparkSession, base: str) -> DataFrame:
    """Wave-country groups with at least one valid left-right answer."""
    return est.drop_all_missing_groups(harmonize_left_right(spark, base))


def early_country_cohort(spark: SparkSession, base: str) -> DataFrame:
    """All harmonized rows of countries surveyed before 2004."""
    return est.early_country_cohort(harmonize_left_right(spark, base)).select("archive_id", "caseid", "country",
                                                                               "year")


def country_names(spark: SparkSession, base: str) -> DataFrame:
    """English name of every country code of the harmonized table."""
    t = tables(spark, base)
    codes = harmonize_left_right(spark, base).select("country").distinct()
    return est.country_names(codes, t.countries).select("country", "country_name")


def _report_rows(spark: SparkSession, base: str) -> DataFrame:
    return est.filter_countries(est.early_country_cohort(harmonize_left_right(spark, base)))


def left_right_report(spark: SparkSession, base: str) -> DataFrame:
    """Left-right estimates for the early country cohort, with names and wave dates."""
    t = tables(spark, base)
    rows = _report_rows(spark, base)
    means = est.weighted_mean_ci(rows)
    miss = est.weighted_missing_rate(rows)
    stats = est.null_safe_join(means, miss, ["archive_id", "country"], how="inner", broadcast=False)
    stats = stats.where(F.col("n_valid") > 0)
    dated = attach_waves(stats, t.wave_metadata, ("year", "wave", "mid_survey"))
    named = est.null_safe_join(dated, t.countries.select("country", "country_name").dropDuplicates(["country"]),
                               ["country"])
    return named.select(
        "archive_id", "country", "year", "wave", "mid_survey", "country_name", "n", "n_valid", "mean", "se",
        "lower", "upper", "mean_normalized", "missing_share",
    )


def sorted_waves(spark: SparkSession, base: str) -> DataFrame:
    """Wave numbers of the report population in text order."""
    return est.sorted_waves(_report_rows(spark, base))


def bucket_waves(spark: SparkSession, base: str) -> DataFrame:
    """Sorted waves split into seven consecutive caption buckets."""
    return est.bucket_waves(sorted_waves(spark, base))


def wave_list_caption(spark: SparkSession, base: str) -> DataFrame:
    """The caption listing the report's waves bucket by bucket."""
    return est.wave_list_caption(bucket_waves(spark, base))


def preview_rows(spark: SparkSession, base: str) -> DataFrame:
    """The first six harmonized respondents by wave and case number."""
    return est.preview_rows(harmonize_left_right(spark, base)).select(*HARMONIZED_COLS)


def trust_trends(spark: SparkSession, base: str) -> DataFrame:
    """Mean trust per country, wave and institution from 2004 on."""
    return est.trust_trends(harmonize_trust(spark, base))


def waves_per_country(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (wave, year) pairs per country in the harmonized trust table."""
    return est.waves_per_country(harmonize_trust(spark, base))


def countries_by_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Countries ordered by their number of trust waves."""
    return est.countries_by_coverage(waves_per_country(spark, base))


def trust_coverage_report(spark: SparkSession, base: str) -> DataFrame:
    """Trust waves per country with a display position."""
    return countries_by_coverage(spark, base)


def crosswalk_audit(spark: SparkSession, base: str) -> DataFrame:
    """Valid, missing and unmapped trust cells per wave and target."""
    return profiling.crosswalk_audit(trust(spark, base).recoded_cells())


def merge_crosswalk_edits(spark: SparkSession, base: str) -> DataFrame:
    """The stored trust crosswalk after merging the analysts' latest edits into it."""
    p = trust(spark, base)
    return stored.merge_into_crosswalk(spark, fresh_dir(spark, "stored-crosswalk"), p.tables.crosswalk_edits,
                                       xw.level_rows(p.crosswalk()))


# ----- catalogue ----------------------------------------------------------------------------------


def match_variable_groups(spark: SparkSession, base: str) -> DataFrame:
    """Thematic group catalogue matched to waves and the dictionary."""
    t = tables(spark, base)
    return catalogue.match_variable_groups(t.variable_groups, t.dictionary, t.wave_metadata)


def label_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Word frequencies over all variable labels."""
    return catalogue.label_word_counts(tables(spark, base).dictionary)


def duplicate_group_labels(spark: SparkSession, base: str) -> DataFrame:
    """Labels listed under two or more thematic groups in one wave."""
    return catalogue.duplicate_group_labels(tables(spark, base).variable_groups)


def repeated_questions(spark: SparkSession, base: str) -> DataFrame:
    """Labels repeated across waves and one-off items."""
    return catalogue.repeated_questions(tables(spark, base).dictionary)


def append_new_waves(spark: SparkSession, base: str) -> DataFrame:
    """The stored dictionary after newly published waves were appended to it."""
    t = tables(spark, base)
    folder = fresh_dir(spark, "stored-dictionary")
    sel.distinct_dictionary(t.dictionary).write.parquet(os.path.join(folder, "dictionary"))
    return stored.extend_dictionary(spark, folder, t.dictionary_updates)


def dictionary_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Differences between re-delivered waves and the stored dictionary."""
    t = tables(spark, base)
    return catalogue.dictionary_revisions(t.dictionary, t.dictionary_updates)


# ----- profiling ----------------------------------------------------------------------------------


def approx_distinct_levels(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct codes per variable, for screening before profiling."""
    return profiling.approx_distinct_levels(tables(spark, base).cells)


def approx_weight_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate weight quantiles per wave with counts of broken weights."""
    p = left_right(spark, base)
    weight_vars = p.role_map.where(F.col("target_var") == "weight").select("archive_id", "var_name")
    weights = (
        p.wave_cells()
        .join(F.broadcast(weight_vars), ["archive_id", "var_name"], "left_semi")
        .dropDuplicates(["archive_id", "row_pos", "var_name"])
        .select("archive_id", F.col("num_code").alias("weight"))
    )
    return profiling.approx_weight_quantiles(weights)


def unlabelled_codes(spark: SparkSession, base: str) -> DataFrame:
    """Observed codes without labels and labels never observed, per labelled variable."""
    t = tables(spark, base)
    return profiling.unlabelled_codes(t.cells, t.value_labels)


def ingest_answer_cells(spark: SparkSession, base: str) -> DataFrame:
    """Clean cells after validation against the dictionary; bad rows go to quarantine."""
    from crosswave.sources.ingest import ingest_answer_cells as ingest
    t = tables(spark, base)
    out = ingest(spark, t.path("answer_cells"), t.dictionary, fresh_dir(spark, "ingest"))
    return spark.read.schema(ANSWER_CELLS).parquet(out["clean_path"]).select(*ANSWER_CELLS.names)


# ----- upkeep of waves and crosswalks -----------------------------------------------------------


def harmonize_by_crosswalk(spark: SparkSession, base: str, out: str | None = None, people: DataFrame | None = None,
                           table: str | None = None) -> DataFrame:
    """Every wave recoded by the analysts' saved crosswalk, stored by wave.

    The crosswalk goes through a CSV file, as analysts edit it. Codes it does not cover are
    counted in ``unmapped_codes`` below ``out``, a folder that the caller may name. The result is written
    to the new folder ``table``. ``people`` is that of :func:`recode_by_crosswalk`.
    """
    t, out = tables(spark, base), out or fresh_dir(spark, "by-crosswalk")
    table = table or fresh_dir(spark, "harmonized-by-crosswalk")
    saved, path = t.read("stored_crosswalk").distinct(), os.path.join(out, "edited_crosswalk")
    stored.save_template(saved, path, level="value_code")
    recoded = recode_by_crosswalk(t, stored.read_template(spark, path, saved.schema), os.path.join(out, "unmapped_codes"), people=people)
    LOG.info("codes that the crosswalk does not cover: %s", os.path.join(out, "unmapped_codes"))
    recoded.write.partitionBy("archive_id").parquet(table)
    return spark.read.schema(recoded.schema).parquet(table).select(*recoded.columns)


def coded_respondents(t: SurveyTables, variables: DataFrame) -> DataFrame:
    """Respondents with their case number and their codes in ``variables``, written once for all recodes."""
    waves = F.broadcast(variables.select("archive_id").distinct())
    cells = t.cells.join(waves, "archive_id", "left_semi")
    people = number_cases(materialize(cells.select("archive_id", "row_pos").distinct(), "respondents"))
    codes = upkeep.respondent_codes(cells, t.read("missing_codes"), variables)
    return materialize(codes.join(people, ["archive_id", "row_pos"]).drop("row_pos"), "coded-respondents")


def recode_by_crosswalk(t: SurveyTables, saved: DataFrame, unmapped_path: str, waves: list[str] | None = None,
                        people: DataFrame | None = None) -> DataFrame:
    """The answers of all waves in the crosswalk ``saved``, or only of ``waves``, recoded by it.

    Codes without a usable row are counted per variable in a new table at ``unmapped_path``.
    ``people`` comes from :func:`coded_respondents` with at least the crosswalk's variables. The rows
    are dealt out as by :func:`in_wave_files`.
    """
    crosswalk = upkeep.usable_rows(saved)
    if waves is not None:
        crosswalk = crosswalk.where(F.col("archive_id").isin(waves))
    crosswalk = materialize(crosswalk, "usable-crosswalk")
    xw.check_unique_keys(crosswalk, [*xw.XW_KEY, "target_var"])
    people = coded_respondents(t, crosswalk) if people is None else people
    if waves is not None:
        people = people.where(F.col("archive_id").isin(waves))
    counts = materialize(upkeep.count_codes(people), "code-counts")
    upkeep.unmapped_codes(counts, crosswalk).write.parquet(unmapped_path)
    dated = attach_waves(upkeep.recode_long(in_wave_files(people), counts, crosswalk), t.wave_metadata, ("year", "wave"))
    return dated.select("archive_id", "caseid", "country", "var_name", "var", "value", "status", "year", "wave")


def intake_new_waves(spark: SparkSession, base: str) -> DataFrame:
    """Variables of newly published waves that feed a harmonization, with the wave to copy recodes from."""
    known, extended = tables(spark, base), tables(spark, base)
    extended.dictionary = materialize(append_new_waves(spark, base), "extended-dictionary")
    selected = LeftRightPlan(extended).variable_map.withColumn("job", F.lit("left_right")).unionByName(
        TrustPlan(extended).variable_map.withColumn("job", F.lit("trust")))
    old = F.broadcast(known.dictionary.select("archive_id").distinct())
    latest = selected.join(old, "archive_id", "left_semi").groupBy("job", "target_var").agg(
        F.max("archive_id").alias("latest_wave"))
    return selected.join(old, "archive_id", "left_anti").join(latest, ["job", "target_var"], "left").select(
        "job", "archive_id", "var_pos", "var_name", "var_label", "target_var", "latest_wave")


def check_waves(spark: SparkSession, base: str) -> DataFrame:
    """Problems that would stop or spoil a harmonization, one row per wave and problem."""
    t = tables(spark, base)
    spec, words = LeftRightPlan(t).spec, sel.distinct_dictionary(t.dictionary)
    country, answered = sel.select_country_variable(words), t.cells.select("archive_id").distinct()
    ids = sel.select_id_candidates(words, spec.id_phrases, spec.id_prefixes, spec.id_exempt_names)
    dated = fieldwork(t.wave_metadata).where(F.col("mid_survey").isNotNull())
    targets = select_by_exact_label(spark, base).unionByName(trust(spark, base).named.select(*sel.MAP_COLS))
    waves = materialize(words.select("archive_id").union(t.wave_metadata.select("archive_id")).union(answered).distinct(), "waves")
    problems = [
        upkeep.lacking(waves, country, "no_country"),
        upkeep.concerning(country, "several_countries", at_least=2),
        upkeep.lacking(waves, sel.select_weight_candidates(words, spec.weight_labels), "no_weight"),
        upkeep.lacking(waves, ids, "no_id"),
        upkeep.concerning(upkeep.doubled_targets(targets), "doubled_target"),
        upkeep.concerning(upkeep.overlooked_labels(words, spec.target_label), "overlooked_target"),
        upkeep.lacking(waves, dated, "no_dates"),
        upkeep.lacking(waves, answered, "no_answers"),
    ]
    return reduce(DataFrame.unionByName, problems)


def crosswalk_diff(spark: SparkSession, base: str) -> DataFrame:
    """Levels that no longer match the saved crosswalk."""
    t = tables(spark, base)
    return upkeep.crosswalk_diff(t.read("stored_crosswalk"), t.cells, t.value_labels)


def codebook_drift(spark: SparkSession, base: str) -> DataFrame:
    """Codes of repeated questions that changed since the question's previous wave."""
    t = tables(spark, base)
    return upkeep.codebook_drift(t.dictionary, t.value_labels)


def crosswalk_history(spark: SparkSession, base: str) -> DataFrame:
    """Every value that each key of the trust crosswalk has held, kept as a table."""
    p = trust(spark, base)
    history = upkeep.crosswalk_history(xw.level_rows(p.crosswalk()), p.tables.crosswalk_edits)
    return materialize(history, "crosswalk-history")


def comparable_questions(t: SurveyTables) -> DataFrame:
    """(archive_id, var_name, is_country): the labelled and country variables, by which interviews are compared."""
    country = sel.select_country_variable(t.dictionary).select("archive_id", "var_name", F.lit(True).alias("is_country"))
    labelled = t.value_labels.select("archive_id", "var_name", F.lit(False).alias("is_country"))
    return country.unionByName(labelled).groupBy("archive_id", "var_name").agg(F.max("is_country").alias("is_country"))


def repeated_interviews(spark: SparkSession, base: str) -> DataFrame:
    """Respondents whose answers equal those of another respondent of their wave."""
    t = tables(spark, base)
    return upkeep.repeated_interviews(t.cells, comparable_questions(t))


def weighted_trust_trends(spark: SparkSession, base: str, start: int = 2004, countries: list[str] | None = None) -> DataFrame:
    """Weighted mean trust with its 95% interval per country, wave and institution."""
    p = trust(spark, base)
    people = p.respondents(materialize(p.crosswalk(), "crosswalk"))
    first = first_candidate_per_wave(spark, base).where("target_var = 'weight'").select("archive_id", "var_name")
    weights = p.wave_cells().join(F.broadcast(first), ["archive_id", "var_name"], "left_semi").groupBy(
        "archive_id", "row_pos").agg(F.max(nan_to_null("num_code")).alias("weight"))
    weighed = people.where(p.answered()).join(weights, ["archive_id", "row_pos"], "left").select(
        "archive_id", "caseid", "country", est.repair_weights("weight").alias("weight"))
    calibrated = est.calibrate(materialize(weighed, "weights"), weight="weight").select("archive_id", "caseid", "weight_cal")
    rows = p.finish(people).where(F.col("year") >= start)
    if countries is not None:
        rows = rows.where(F.col("country").isin(countries))
    return est.weighted_mean_ci(rows.join(calibrated, ["archive_id", "caseid"]), x="value",
                                by=["country", "archive_id", "year", "var"])


def trust_by_left_right(spark: SparkSession, base: str) -> DataFrame:
    """How trust in each institution goes with left-right position, per wave and country."""
    places = harmonize_left_right(spark, base).where(F.col("lrscale").isNotNull()).select("archive_id", "caseid", "lrscale")
    p = trust(spark, base)
    people = p.respondents(materialize(p.crosswalk(), "crosswalk"))
    # Joined while a respondent is one row, before there is one for each institution.
    both = p.finish(people.join(places, ["archive_id", "caseid"]), ["lrscale"]).where(F.col("value").isNotNull())
    return est.correlation(both, "value", "lrscale", ["archive_id", "country", "var", "year"])


# ----- streaming -----------------------------------------------------------------------------------


def stream_dictionary_updates(spark: SparkSession, base: str) -> DataFrame:
    """The dictionary after applying dictionary_updates as a stream."""
    from crosswave.streaming import jobs as streams
    t = tables(spark, base)
    return streams.stream_dictionary_updates(spark, t.dictionary, t.path("dictionary_updates"),
                                             streams.StreamRun.fresh(spark, "dictionary-updates"))


def stream_crosswalk_edits(spark: SparkSession, base: str) -> DataFrame:
    """The trust crosswalk after upserting crosswalk_edits as a stream."""
    from crosswave.streaming import jobs as streams
    p = trust(spark, base)
    base_cw = materialize(xw.level_rows(p.crosswalk()).select(*xw.XW_KEY, "target_var", "target_value"),
                          "crosswalk")
    return streams.stream_crosswalk_edits(spark, base_cw, p.tables.path("crosswalk_edits"),
                                          streams.StreamRun.fresh(spark, "crosswalk-edits"))


def stream_value_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Level counts of every variable kept up to date over streamed answer cells."""
    from crosswave.streaming import jobs as streams
    t = tables(spark, base)
    return streams.stream_value_frequencies(spark, t.path("answer_cells"),
                                            streams.StreamRun.fresh(spark, "value-frequencies"))


def stream_harmonize_trust(spark: SparkSession, base: str) -> DataFrame:
    """The harmonized trust table built incrementally from streamed answer cells."""
    from crosswave.streaming import jobs as streams
    t = tables(spark, base)
    return streams.stream_harmonize_trust(spark, t, t.path("answer_cells"),
                                          streams.StreamRun.fresh(spark, "harmonize-trust"))


# ----- learned helpers -----------------------------------------------------------------------------


def label_group_classifier(spark: SparkSession, base: str) -> DataFrame:
    """A predicted thematic group for each dictionary variable missing from the group catalogue."""
    from crosswave.operators import learn
    t = tables(spark, base)
    return learn.label_group_classifier(t.variable_groups, t.dictionary)


def _new_trust_items(p: TrustPlan) -> DataFrame:
    t = p.tables
    fresh = catalogue.new_wave_rows(t.dictionary, t.dictionary_updates)
    items = sel.exclude_by_label_patterns(
        fresh.where(F.col("var_label").rlike(p.spec.pattern)), p.spec.exclusions
    )
    return items.select("archive_id", "var_name", "var_label")


def target_name_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Suggested trust targets for the trust-like labels of newly published waves."""
    from crosswave.operators import learn
    p = trust(spark, base)
    return learn.target_name_suggestions(p.named, _new_trust_items(p), p.spec.phrases, p.spec.synonyms)


def trust_scale_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Per wave and institution, the range of harmonized trust values and the scale it implies."""
    return est.trust_scale_ranges(harmonize_trust(spark, base))
