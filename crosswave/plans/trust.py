"""Trust harmonization: many items on three scales, one row per respondent and target.

Plan, for all waves at once:

1. items: labels matching the search pattern from the floor wave on, minus the
   exclusion patterns; target names from the slug and synonym rules; the country
   variable of each item wave. The map is collected once and checked: one country
   variable per wave, no target mapped twice in a wave;
2. a crosswalk template of the items and country variables, filled by the first
   matching rule: country passthrough, missing by label, ten-point shift,
   reversed four-point, binary default;
3. one pass over the cells of the item waves: broadcast joins to the map and the
   crosswalk, one ``groupBy`` per respondent with one column per target;
4. respondents are numbered, and each gets one row per target of their own wave
   (targets that someone in the wave answered), with fieldwork year and wave.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosswave.functions.codes import canonical_code, code_number, named
from crosswave.functions.text import canonicalize, slugify
from crosswave.operators import selection as sel
from crosswave.operators.cells import RESPONDENT_KEY, answered_targets, assign_case_ids, coded_cells, densify_long, respondent_roles, role_values
from crosswave.operators.codebook import codebook, label_rows
from crosswave.operators.crosswalk import (
    REVERSE_MAP,
    SHIFT_MAP,
    apply_crosswalk,
    apply_rules,
    binary_rule,
    binary_status,
    check_unique_keys,
    crosswalk_template,
    level_rows,
    map_codes_rule,
    missing_by_label_rule,
    passthrough_rule,
)
from crosswave.operators.waves import attach_wave_metadata, first_year
from crosswave.plans.left_right import MAP_SCHEMA
from crosswave.plans.spec import TRUST, TrustSpec
from crosswave.session import in_wave_files, materialize
from crosswave.sources.tables import SurveyTables

LONG_COLS = ["archive_id", "caseid", "country", "var", "value", "year", "wave"]


class TrustPlan:
    """The trust job over one set of survey tables."""

    def __init__(self, tables: SurveyTables, spec: TrustSpec = TRUST):
        self.tables = tables
        self.spec = spec
        self.spark = tables.spark

    @cached_property
    def dictionary(self) -> DataFrame:
        """Distinct dictionary rows, cached: every selection step reads them."""
        return sel.distinct_dictionary(self.tables.dictionary).cache()

    @cached_property
    def floor(self) -> str | None:
        """The first archive_id searched: given, or the earliest wave fielded in floor_year or later."""
        if self.spec.floor is not None:
            return self.spec.floor
        row = (
            self.tables.wave_metadata.where(first_year("timeframe") >= F.lit(self.spec.floor_year))
            .agg(F.min("archive_id").alias("floor"))
            .first()
        )
        return row["floor"] if row else None

    @cached_property
    def matched(self) -> DataFrame:
        """select_by_label_pattern."""
        return sel.select_by_label_pattern(self.dictionary, self.spec.pattern, self.floor)

    @cached_property
    def items(self) -> DataFrame:
        """exclude_by_label_patterns applied to the matched rows."""
        return sel.exclude_by_label_patterns(self.matched, self.spec.exclusions)

    @cached_property
    def named(self) -> DataFrame:
        """Items with target_slug and target_var."""
        slug = slugify(F.col("var_label"), self.spec.phrases)
        return self.items.withColumn("target_slug", slug).withColumn(
            "target_var", canonicalize(F.col("target_slug"), self.spec.synonyms)
        )

    @cached_property
    def waves(self) -> DataFrame:
        return self.items.select("archive_id").distinct()

    @cached_property
    def country_vars(self) -> DataFrame:
        return sel.select_country_variable(self.dictionary, self.waves, self.spec.country_marker)

    @cached_property
    def variable_map(self) -> DataFrame:
        return sel.union_variable_map(self.country_vars, self.named.select(*sel.MAP_COLS))

    @cached_property
    def map_rows(self) -> list:
        rows = self.variable_map.collect()
        item_waves = {r["archive_id"] for r in rows if r["target_var"] != "country"}
        counts: dict[str, int] = {}
        for r in rows:
            if r["target_var"] == "country":
                counts[r["archive_id"]] = counts.get(r["archive_id"], 0) + 1
        for wave in sorted(item_waves):
            n = counts.get(wave, 0)
            if n != 1:
                raise sel.RoleError(f"wave {wave}: {n} country variables, expected exactly 1")
        sel.check_unique_targets(rows)
        return rows

    def validate(self) -> list:
        """Collect and check the variable map; raises on a role or target problem."""
        return self.map_rows

    @cached_property
    def role_map(self) -> DataFrame:
        return self.spark.createDataFrame(self.map_rows, MAP_SCHEMA)

    @cached_property
    def wave_ids(self) -> list[str]:
        return sorted({r["archive_id"] for r in self.map_rows})

    @cached_property
    def target_names(self) -> list[str]:
        return sorted({r["target_var"] for r in self.map_rows if r["target_var"] not in (None, "country")})

    @cached_property
    def shift_waves(self) -> list[str]:
        if self.spec.shift_waves is not None:
            return list(self.spec.shift_waves)
        return sorted({
            r["archive_id"] for r in self.map_rows
            if r["target_var"] != "country" and (r["var_label"] or "").endswith(self.spec.shift_label_suffix)
        })

    @cached_property
    def reverse_waves(self) -> list[str]:
        if self.spec.reverse_waves is not None:
            return list(self.spec.reverse_waves)
        items = self.role_map.where(F.col("target_var") != "country").select("archive_id", "var_name")
        codes = (
            self.tables.value_labels.join(F.broadcast(items), ["archive_id", "var_name"], "left_semi")
            .groupBy("archive_id", "var_name")
            .agg(F.array_sort(F.collect_set("value_code")).alias("codes"))
        )
        wanted = sorted(self.spec.reverse_codes)
        rows = codes.where(F.col("codes") == F.array(*[F.lit(c) for c in wanted])).select("archive_id").distinct()
        return sorted(r["archive_id"] for r in rows.collect())

    # --- cells and crosswalk ------------------------------------------------------------------

    def wave_cells(self) -> DataFrame:
        return self.tables.cells.where(F.col("archive_id").isin(self.wave_ids))

    def mapped_cells(self) -> DataFrame:
        return self.wave_cells().join(
            F.broadcast(self.role_map.select("archive_id", "var_name")), ["archive_id", "var_name"], "left_semi"
        )

    def codebook(self, limit: int | None) -> DataFrame:
        labels = label_rows(self.dictionary).join(
            F.broadcast(self.role_map.select("archive_id", "var_name")), ["archive_id", "var_name"], "left_semi"
        )
        return codebook(self.mapped_cells(), self.tables.value_labels, labels, limit)

    def template(self) -> DataFrame:
        return crosswalk_template(self.codebook(self.spec.level_limit), self.role_map, technical=())

    def rules(self):
        s = self.spec
        return [
            passthrough_rule(),
            missing_by_label_rule(s.missing_pattern),
            map_codes_rule("shift_scale", self.shift_waves, SHIFT_MAP, s.unmatched),
            map_codes_rule("reverse_scale", self.reverse_waves, REVERSE_MAP, s.unmatched),
            binary_rule(missing_codes=s.binary_missing_codes),
        ]

    def crosswalk(self) -> DataFrame:
        """The filled crosswalk; it has every level of every variable."""
        every = crosswalk_template(self.codebook(None), self.role_map, technical=())
        return apply_rules(every, self.rules(), binary_status(self.spec.binary_missing_codes))

    def recoded_cells(self, crosswalk: DataFrame | None = None) -> DataFrame:
        """Distinct mapped cells with target_var, target_value and status (apply_crosswalk)."""
        cw = crosswalk if crosswalk is not None else self.crosswalk()
        cells = coded_cells(self.mapped_cells()).join(
            F.broadcast(self.role_map.select("archive_id", "var_name", "target_var")), ["archive_id", "var_name"]
        )
        return apply_crosswalk(cells.drop("target_var"), cw)

    def unmapped_cells(self, crosswalk: DataFrame | None = None) -> DataFrame:
        """Mapped cells with a code but no crosswalk row; they are left out and counted."""
        return self.recoded_cells(crosswalk).where(
            (F.col("status") == "unmapped") & F.col("value_code").isNotNull()
        )

    # --- respondents ---------------------------------------------------------------------------

    def recoded_wave_cells(self, cells: DataFrame, crosswalk: DataFrame) -> DataFrame:
        """Cells with their canonical code and crosswalk target_value (``_hit`` marks a match)."""
        cw = level_rows(crosswalk).select(
            F.col("archive_id").alias("_a"), F.col("var_name").alias("_v"), F.col("value_code").alias("_c"),
            F.col("target_value"), F.lit(True).alias("_hit"),
        )
        coded = cells.withColumn("value_code", canonical_code("num_code", "str_code"))
        cond = ((F.col("archive_id") == F.col("_a")) & (F.col("var_name") == F.col("_v"))
                & F.col("value_code").eqNullSafe(F.col("_c")))
        return coded.join(cw, cond, "left")

    def role_spec(self, require_match: bool = False) -> dict:
        """Per output column: the role it reads and the expression it takes from a recoded cell."""
        present = F.col("value_code").isNotNull()
        if require_match:
            present = present & F.col("_hit").isNotNull()
        cols = {"country": ("country", F.col("target_value")), "_has_country": ("country", present)}
        for t in self.target_names:
            cols[t] = (t, F.col("target_value"))
            cols[f"_has_{t}"] = (t, present)
        return cols

    def respondents(self, crosswalk: DataFrame, require_match: bool = False) -> DataFrame:
        """One row per respondent of the item waves: caseid, country, one value column per target, flags.

        ``_has_<target>`` flags a non-null source code; with ``require_match`` the
        code must also have a crosswalk row (unmapped cells count as absent).
        """
        people = respondent_roles(self.wave_cells(), self.role_map, self.role_spec(require_match),
                                  ["country", *self.target_names], lambda cells: self.recoded_wave_cells(cells, crosswalk))
        return materialize(people, "trust-respondents")

    def recoded_answers(self, cells: DataFrame, crosswalk: DataFrame) -> DataFrame:
        """Cells of mapped variables with target_var, canonical code and target_value."""
        roles = F.broadcast(self.role_map.select("archive_id", "var_name", "target_var"))
        return self.recoded_wave_cells(cells.join(roles, ["archive_id", "var_name"]), crosswalk)

    def numbered(self, people: DataFrame, answers: DataFrame) -> DataFrame:
        """The table of :meth:`respondents` from distinct respondents and their :meth:`recoded_answers`, repeated or not."""
        values = role_values(answers, self.role_spec(), ["country", *self.target_names])
        people = assign_case_ids(materialize(people, "respondents"))
        return materialize(people.join(values, RESPONDENT_KEY, "left"), "trust-respondents")

    def answered(self) -> Column:
        """True for respondents with a code in any mapped variable."""
        flags = [F.coalesce(named(f"_has_{t}"), F.lit(False)) for t in ["country", *self.target_names]]
        return F.greatest(*flags) if len(flags) > 1 else flags[0]

    def finish(self, people: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Long rows from respondents with caseid: each target of their wave that someone answered, with the columns ``carry``."""
        kept = people.where(self.answered()).select("archive_id", "caseid", "country", *carry, *map(named, self.target_names))
        long = densify_long(kept, answered_targets(people, self.target_names), self.target_names)
        long = long.withColumn("value", code_number(F.col("value")))
        dated = attach_wave_metadata(long, self.tables.wave_metadata, ("year", "wave"))
        return dated.select(*LONG_COLS, *carry)

    def long(self, crosswalk: DataFrame | None = None) -> DataFrame:
        """The harmonized long table: one row per respondent and target of their wave."""
        cw = crosswalk if crosswalk is not None else materialize(self.crosswalk(), "crosswalk")
        return self.finish(self.respondents(cw))

    def run(self, out_dir: str, mode: str = "errorifexists") -> dict[str, str]:
        """Write the crosswalk, the count of unmapped cells and the long table (partitioned by archive_id).

        ``mode`` is Spark's save mode for the output folders.
        """
        paths = {name: os.path.join(out_dir, name) for name in ("crosswalk", "harmonized_long", "unmapped")}
        cw = self.crosswalk()
        check_unique_keys(level_rows(cw))
        cw.write.mode(mode).parquet(paths["crosswalk"])
        stored = self.spark.read.parquet(paths["crosswalk"])
        self.unmapped_cells(stored).groupBy("archive_id", "var_name").count() \
            .write.mode(mode).parquet(paths["unmapped"])
        in_wave_files(self.long(stored)).write.mode(mode).partitionBy("archive_id").parquet(paths["harmonized_long"])
        return paths


LONG_SCHEMA = T.StructType([
    T.StructField("archive_id", T.StringType()),
    T.StructField("caseid", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("var", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("wave", T.StringType()),
])
