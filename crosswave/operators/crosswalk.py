"""Crosswalks: the editable table that maps each source level to a target value.

A crosswalk row is keyed by (archive_id, var_name, value_code) and carries
``target_var``, ``target_value`` and ``status`` (valid, missing or unmapped).
Recode rules run on the crosswalk, once per level, never on respondents; the
cells then pick up their target through one broadcast join. The crosswalk is
bounded: the cardinality guard caps each variable below the level limit, so its
size is at most (mapped variables x limit) rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswave.functions.codes import code_number

XW_KEY = ["archive_id", "var_name", "value_code"]
TEMPLATE_COLS = [
    "archive_id", "var_name", "var_label", "npos", "value", "value_code", "n", "value_n",
    "target_var", "target_value", "status",
]
TECHNICAL = ("weight", "id")


class CrosswalkKeyError(ValueError):
    """The crosswalk repeats a (archive_id, var_name, value_code) key."""


def attach_target_variables(codebook_rows: DataFrame, variable_map: DataFrame) -> DataFrame:
    """Codebook rows of the map's variables with their ``target_var``.

    The map is a dictionary selection, so it is broadcast.
    """
    m = variable_map.select("archive_id", "var_name", "target_var").dropDuplicates(["archive_id", "var_name"])
    return codebook_rows.join(F.broadcast(m), ["archive_id", "var_name"], "left")


def drop_technical_variables(rows: DataFrame, technical: Sequence[str] = TECHNICAL) -> DataFrame:
    """Drop weight and id variables (by target or by name); null targets stay."""
    keep = ~F.coalesce(F.col("target_var").isin(list(technical)), F.lit(False)) & ~F.coalesce(
        F.col("var_name").isin(list(technical)), F.lit(False)
    )
    return rows.where(keep)


def crosswalk_template(codebook_rows: DataFrame, variable_map: DataFrame,
                       technical: Sequence[str] = TECHNICAL) -> DataFrame:
    """Template rows for the map's variables: codebook plus target_var, empty target_value and status."""
    vars_ = variable_map.select("archive_id", "var_name").distinct()
    rows = codebook_rows.join(F.broadcast(vars_), ["archive_id", "var_name"], "left_semi")
    rows = drop_technical_variables(attach_target_variables(rows, variable_map), technical)
    return rows.withColumn("target_value", F.lit(None).cast("string")).withColumn(
        "status", F.lit(None).cast("string")
    ).select(*TEMPLATE_COLS)


# ----- recode rules ---------------------------------------------------------------------------


@dataclass(frozen=True)
class Rule:
    """One recode rule: where it applies, the value it gives and the status of a null value."""

    name: str
    applies: Column
    value: Column
    null_status: str = "missing"


def is_country(target: str = "country") -> Column:
    return F.col("target_var") == F.lit(target)


def not_country(target: str = "country") -> Column:
    return ~F.coalesce(is_country(target), F.lit(False))


def passthrough_rule(target: str = "country") -> Rule:
    """Country codes keep their value, so a code such as DK stays a country."""
    return Rule("passthrough", is_country(target), F.col("value_code"))


def missing_by_label_rule(pattern: str = "know|DK|NA|Inap", target: str = "country") -> Rule:
    """Missing when the display text matches ``pattern`` (case-sensitive, unanchored)."""
    return Rule("missing_by_label", not_country(target) & F.coalesce(F.col("value").rlike(pattern), F.lit(False)),
                F.lit(None).cast("string"))


def map_codes_rule(name: str, waves: Sequence[str], mapping: dict[str, str], unmatched: str = "keep",
                   target: str = "country") -> Rule:
    """Wave-scoped code map; unlisted codes stay (``keep``) or become null (``null``)."""
    if unmatched not in ("keep", "null"):
        raise ValueError("unmatched must be 'keep' or 'null'")
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    mapped = F.try_element_at(lookup, F.col("value_code"))
    other = F.col("value_code") if unmatched == "keep" else F.lit(None).cast("string")
    value = F.when(F.col("value_code").isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(mapped, other))
    applies = not_country(target) & F.col("archive_id").isin(list(waves))
    return Rule(name, applies, value, "unmapped")


# Ten-point trust scale 1..10 read as 0..9.
SHIFT_MAP = {str(i): str(i - 1) for i in range(1, 11)}
# Reversed four-point trust scale 1..4 read as 3..0.
REVERSE_MAP = {"1": "3", "2": "2", "3": "1", "4": "0"}
# Binary trust items: 1 trust, 2 no trust.
BINARY_MAP = {"1": "1", "2": "0"}


def binary_rule(target: str = "country", missing_codes: Sequence[str] = ("3",)) -> Rule:
    """1 stays 1, 2 becomes 0, listed don't-know codes are missing, anything else unmapped."""
    lookup = F.create_map(*[F.lit(x) for kv in BINARY_MAP.items() for x in kv])
    return Rule("binary", not_country(target), F.try_element_at(lookup, F.col("value_code")), "unmapped")


def binary_status(missing_codes: Sequence[str] = ("3",)) -> Column:
    return F.when(F.col("value_code").isin(list(missing_codes)), F.lit("missing")).otherwise(F.lit("unmapped"))


def valid_range_rule(high: float = 10.0, target: str = "country") -> Rule:
    """Numeric codes up to ``high`` stay; higher, non-numeric and null codes are missing."""
    num = code_number(F.col("value_code"))
    return Rule("valid_range", not_country(target), F.when(num <= F.lit(high), F.col("value_code")))


def apply_rules(template: DataFrame, rules: Sequence[Rule], status_of_binary: Column | None = None) -> DataFrame:
    """Fill target_value and status by the first rule that applies; no rule gives unmapped."""
    value: Column | None = None
    status: Column | None = None
    for r in rules:
        st = F.when(r.value.isNotNull(), F.lit("valid")).otherwise(
            status_of_binary if (r.name == "binary" and status_of_binary is not None) else F.lit(r.null_status)
        )
        if value is None:
            value = F.when(r.applies, r.value)
            status = F.when(r.applies, st)
        else:
            value = value.when(r.applies, r.value)
            status = status.when(r.applies, st)
    value = value.otherwise(F.lit(None).cast("string"))
    status = status.otherwise(F.lit("unmapped"))
    return template.withColumn("target_value", value).withColumn("status", status)



def status_from_value() -> Column:
    return F.when(F.col("target_value").isNotNull(), F.lit("valid")).otherwise(F.lit("missing"))


def level_rows(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk rows that describe a level (a guard-cut variable's label row is not one)."""
    return crosswalk.where(F.col("n").isNotNull()) if "n" in crosswalk.columns else crosswalk


def duplicate_keys(crosswalk: DataFrame, key: Sequence[str] = XW_KEY) -> DataFrame:
    """Keys that occur more than once."""
    return crosswalk.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")


def check_unique_keys(crosswalk: DataFrame, key: Sequence[str] = XW_KEY) -> None:
    """Raise ``CrosswalkKeyError`` when the crosswalk repeats a key (checked on the small table)."""
    dups = duplicate_keys(crosswalk, key).limit(5).collect()
    if dups:
        shown = ", ".join(str(tuple(r[k] for k in key)) for r in dups)
        raise CrosswalkKeyError(f"crosswalk repeats keys: {shown}")


def apply_crosswalk(cells: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Give every cell its target_var, target_value and status; exactly one row per cell.

    A null cell code matches the crosswalk's null level. Cells without a crosswalk
    row get status ``unmapped`` and null targets. The crosswalk must be unique on its
    key. Its size is not bounded, so Spark picks the join by the size it finds.
    """
    cw = level_rows(crosswalk).select(
        F.col("archive_id").alias("_a"), F.col("var_name").alias("_v"), F.col("value_code").alias("_c"),
        "target_var", "target_value", F.lit(True).alias("_hit"),
    )
    cond = (
        (F.col("archive_id") == F.col("_a"))
        & (F.col("var_name") == F.col("_v"))
        & F.col("value_code").eqNullSafe(F.col("_c"))
    )
    joined = cells.join(cw, cond, "left")
    status = (
        F.when(F.col("_hit").isNull(), F.lit("unmapped"))
        .when(F.col("target_value").isNotNull(), F.lit("valid"))
        .otherwise(F.lit("missing"))
    )
    return joined.withColumn("status", status).drop("_a", "_v", "_c", "_hit")


# ----- analysts' edits ------------------------------------------------------------------------


def clean_target_value(c: Column) -> Column:
    """Trim white space; the text NA and an empty text mean missing."""
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when((t == "NA") | (t == ""), F.lit(None).cast("string")).otherwise(t)


def latest_edits(edits: DataFrame) -> DataFrame:
    """The winning edit per crosswalk key: latest edited_at, ties by larger edit_id.

    Load time plays no part, so late-loaded edits still lose to newer ones. A null
    value_code is a key of its own (the null level).
    """
    once = edits.dropDuplicates(["edit_id"])
    win = F.max_by(
        F.struct("edit_id", "target_var", "target_value"), F.struct("edited_at", "edit_id")
    )
    return (
        once.groupBy(*XW_KEY)
        .agg(win.alias("_w"))
        .select(*XW_KEY, "_w.edit_id", "_w.target_var",
                clean_target_value(F.col("_w.target_value")).alias("target_value"))
    )


MERGED_COLS = ["archive_id", "var_name", "value_code", "target_var", "target_value", "status", "source", "edit_id"]


def merge_edits(base: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert the winning edits into a crosswalk; keys new to the base are inserted.

    ``base`` has one row per key with target_var and target_value. The result has
    status (valid or missing), source (edit or generated) and the winning edit_id.
    Applying the same edits again changes nothing.
    """
    b = base.select(*XW_KEY, "target_var", "target_value")
    w = latest_edits(edits).select(
        F.col("archive_id").alias("_a"), F.col("var_name").alias("_v"), F.col("value_code").alias("_c"),
        F.col("edit_id").alias("_edit_id"), F.col("target_var").alias("_tv"), F.col("target_value").alias("_tval"),
    )
    cond = (
        (F.col("archive_id") == F.col("_a")) & (F.col("var_name") == F.col("_v"))
        & F.col("value_code").eqNullSafe(F.col("_c"))
    )
    j = b.join(w, cond, "full")
    edited = F.col("_edit_id").isNotNull()
    out = j.select(
        F.coalesce("archive_id", "_a").alias("archive_id"),
        F.coalesce("var_name", "_v").alias("var_name"),
        F.when(edited, F.col("_c")).otherwise(F.col("value_code")).alias("value_code"),
        F.when(edited, F.col("_tv")).otherwise(F.col("target_var")).alias("target_var"),
        F.when(edited, F.col("_tval")).otherwise(F.col("target_value")).alias("target_value"),
        F.when(edited, F.lit("edit")).otherwise(F.lit("generated")).alias("source"),
        F.col("_edit_id").cast("bigint").alias("edit_id"),
    )
    return out.withColumn("status", status_from_value()).select(*MERGED_COLS)


def replaced_rows(base: DataFrame, merged: DataFrame) -> DataFrame:
    """Base rows that a merge replaced, for the crosswalk history."""
    m = merged.where(F.col("source") == "edit").select(
        F.col("archive_id").alias("_a"), F.col("var_name").alias("_v"), F.col("value_code").alias("_c"), "edit_id"
    )
    cond = (
        (F.col("archive_id") == F.col("_a")) & (F.col("var_name") == F.col("_v"))
        & F.col("value_code").eqNullSafe(F.col("_c"))
    )
    return base.join(m, cond, "inner").drop("_a", "_v", "_c").withColumnRenamed("edit_id", "replaced_by")
