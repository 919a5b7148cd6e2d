"""Find the variables that measure a concept, by searching the variable dictionary.

Variable names mean nothing across waves, so every selector works on labels. The
dictionary is small (one row per wave and variable), so these steps are cheap
shuffles; their results are collected once to build per-wave column lists.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DICT_COLS = ["archive_id", "var_pos", "var_name", "var_label"]
MAP_COLS = DICT_COLS + ["target_var"]


class RoleError(ValueError):
    """A wave lacks a required role variable or has more than one."""


class DuplicateTargetError(ValueError):
    """Two source variables of one wave map to the same target."""


def distinct_dictionary(dictionary: DataFrame) -> DataFrame:
    """Dictionary rows with harvest repeats removed: one row per (archive_id, var_name)."""
    return dictionary.select(*DICT_COLS).dropDuplicates(["archive_id", "var_name"])


def _not(pred: Column) -> Column:
    """Negate a predicate so that a null test keeps the row."""
    return ~F.coalesce(pred, F.lit(False))


def waves_with_label_containing(dictionary: DataFrame, text: str) -> DataFrame:
    """Distinct archive_ids having a variable whose label contains ``text`` literally."""
    return dictionary.where(F.col("var_label").contains(text)).select("archive_id").distinct()


def waves_without_label_containing(dictionary: DataFrame, text: str) -> DataFrame:
    """Distinct archive_ids of the dictionary with no label containing ``text``."""
    has = F.max(F.coalesce(F.col("var_label").contains(text), F.lit(False)))
    return dictionary.groupBy("archive_id").agg(has.alias("_has")).where(~F.col("_has")).select("archive_id")


def select_by_exact_label(
    dictionary: DataFrame, label: str, target: str, skip: DataFrame | Sequence[str] | None = None
) -> DataFrame:
    """Variables whose label equals ``label`` exactly, outside the ``skip`` waves, tagged ``target``."""
    rows = distinct_dictionary(dictionary).where(F.col("var_label") == F.lit(label))
    if skip is not None:
        if isinstance(skip, DataFrame):
            rows = rows.join(F.broadcast(skip.select("archive_id")), "archive_id", "left_anti")
        else:
            rows = rows.where(_not(F.col("archive_id").isin(list(skip))))
    return rows.withColumn("target_var", F.lit(target)).select(*MAP_COLS)


def select_by_label_pattern(dictionary: DataFrame, pattern: str, floor: str | None = None) -> DataFrame:
    """Variables whose label matches a case-sensitive regex, from archive_id ``floor`` on."""
    rows = distinct_dictionary(dictionary).where(F.col("var_label").rlike(pattern))
    if floor is not None:
        rows = rows.where(F.col("archive_id") >= F.lit(floor))
    return rows.select(*DICT_COLS)


def exclude_by_label_patterns(items: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Drop rows whose label matches any of the regexes; null labels stay."""
    out = items
    for p in patterns:
        out = out.where(_not(F.col("var_label").rlike(p)))
    return out


def select_country_variable(
    dictionary: DataFrame, waves: DataFrame | None = None, marker: str = "ISO "
) -> DataFrame:
    """Variables whose label contains ``marker`` (an ISO country code), tagged ``country``."""
    rows = distinct_dictionary(dictionary)
    if waves is not None:
        rows = rows.join(F.broadcast(waves.select("archive_id").distinct()), "archive_id", "left_semi")
    return (
        rows.where(F.col("var_label").contains(marker))
        .withColumn("target_var", F.lit("country"))
        .select(*MAP_COLS)
    )


def country_variable_problems(country_vars: DataFrame, waves: DataFrame) -> DataFrame:
    """Waves with no country variable or with more than one: archive_id, n."""
    counts = country_vars.groupBy("archive_id").agg(F.count("*").alias("n"))
    return (
        waves.select("archive_id").distinct()
        .join(counts, "archive_id", "left")
        .select("archive_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
        .where(F.col("n") != 1)
    )


def select_weight_candidates(dictionary: DataFrame, labels: Iterable[str]) -> DataFrame:
    """Variables whose label is one of the exact weight labels, tagged ``weight``."""
    return (
        distinct_dictionary(dictionary)
        .where(F.col("var_label").isin(list(labels)))
        .withColumn("target_var", F.lit("weight"))
        .select(*MAP_COLS)
    )


def _literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in text)


def select_id_candidates(
    dictionary: DataFrame,
    phrases: Sequence[str],
    prefixes: Sequence[str],
    exempt_names: Sequence[str] = (),
) -> DataFrame:
    """Respondent-ID variables, tagged ``id``.

    The label must contain one of ``phrases`` and the name start with one of
    ``prefixes``, both ignoring case; a name in ``exempt_names`` (exact) needs no prefix.
    """
    label_ok = F.col("var_label").rlike("(?i)(" + "|".join(_literal(p) for p in phrases) + ")")
    name_ok = F.col("var_name").rlike("(?i)^(" + "|".join(_literal(p) for p in prefixes) + ")")
    if exempt_names:
        name_ok = name_ok | F.col("var_name").isin(list(exempt_names))
    return (
        distinct_dictionary(dictionary)
        .where(F.coalesce(label_ok, F.lit(False)) & name_ok)
        .withColumn("target_var", F.lit("id"))
        .select(*MAP_COLS)
    )


def first_candidate_per_wave(candidates: DataFrame) -> DataFrame:
    """Per (archive_id, target_var), the rows named like the candidate with the smallest var_pos."""
    w = Window.partitionBy("archive_id", "target_var")
    first_name = F.min_by("var_name", F.struct("var_pos", "var_name")).over(w)
    return (
        candidates.dropDuplicates(["archive_id", "var_name", "target_var"])
        .withColumn("_first", first_name)
        .where(F.col("var_name") == F.col("_first"))
        .drop("_first")
        .select(*MAP_COLS)
    )


def restrict_dictionary(dictionary: DataFrame, waves: DataFrame) -> DataFrame:
    """All distinct dictionary rows of the given waves."""
    return distinct_dictionary(dictionary).join(
        F.broadcast(waves.select("archive_id").distinct()), "archive_id", "left_semi"
    )


def union_variable_map(*selections: DataFrame) -> DataFrame:
    """Stack selections by column name; one row per (archive_id, var_name, target_var)."""
    out = selections[0].select(*MAP_COLS)
    for s in selections[1:]:
        out = out.unionByName(s.select(*MAP_COLS))
    return out.dropDuplicates(["archive_id", "var_name", "target_var"])


def variables_per_wave(dictionary: DataFrame) -> DataFrame:
    """Rows as stored and distinct variables per wave."""
    return dictionary.groupBy("archive_id").agg(
        F.count("*").alias("n"), F.count_distinct("var_name").alias("n_vars")
    )


def resolve_wave_roles(variable_map: DataFrame) -> DataFrame:
    """Per wave and role: source names in var_pos order and their number."""
    return variable_map.groupBy("archive_id", F.col("target_var").alias("role")).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("var_pos", "var_name"))), lambda s: s["var_name"]
        ).alias("var_names"),
        F.count("*").cast("int").alias("n"),
    )


def check_roles(roles: list, waves: Iterable[str], required: Sequence[str], at_most_one: Sequence[str]) -> None:
    """Raise ``RoleError`` naming the wave and role when a role count is wrong.

    ``roles`` are collected rows of :func:`resolve_wave_roles`. Roles in ``required``
    need exactly one variable per wave; roles in ``at_most_one`` need at most one.
    """
    counts = {(r["archive_id"], r["role"]): r["n"] for r in roles}
    for wave in sorted(set(waves)):
        for role in required:
            n = counts.get((wave, role), 0)
            if n != 1:
                raise RoleError(f"wave {wave}: role {role} has {n} variables, expected exactly 1")
        for role in at_most_one:
            n = counts.get((wave, role), 0)
            if n > 1:
                raise RoleError(f"wave {wave}: role {role} has {n} variables, expected at most 1")


def check_unique_targets(variable_map_rows: list) -> None:
    """Raise ``DuplicateTargetError`` when two variables of one wave share a target."""
    seen: dict[tuple[str, str], str] = {}
    for r in sorted(variable_map_rows, key=lambda r: (r["archive_id"], r["target_var"] or "", r["var_pos"] or 0)):
        key = (r["archive_id"], r["target_var"])
        if key in seen and seen[key] != r["var_name"]:
            raise DuplicateTargetError(
                f"wave {r['archive_id']}: target {r['target_var']} is mapped from both "
                f"{seen[key]} and {r['var_name']}"
            )
        seen[key] = r["var_name"]
