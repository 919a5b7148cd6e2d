"""Left-right harmonization: one concept, weights, one row per respondent.

Plan, for all waves at once:

1. select variables in the dictionary: the exact target label, the country (ISO)
   variable, and the first weight and id candidates of each wave; the small map
   is collected once and checked (exactly one country variable per wave);
2. profile the mapped non-technical variables into a crosswalk template and fill
   it with the recode rules (country codes pass through; codes above the valid
   maximum are missing);
3. one pass over the mapped cells of the selected waves: a join to the map and to the
   crosswalk, then a single ``groupBy`` per respondent that takes each role;
4. number respondents, attach fieldwork dates, repair and calibrate weights.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosswave.functions.codes import canonical_code, code_number, nan_to_null
from crosswave.operators import selection as sel
from crosswave.operators.cells import CELL_KEY, respondent_roles
from crosswave.operators.codebook import codebook, label_rows
from crosswave.operators.crosswalk import (
    apply_rules,
    check_unique_keys,
    crosswalk_template,
    level_rows,
    passthrough_rule,
    valid_range_rule,
)
from crosswave.operators.estimates import calibrate, repair_weights, weights_check
from crosswave.operators.waves import attach_wave_metadata
from crosswave.plans.spec import LEFT_RIGHT, LeftRightSpec
from crosswave.session import in_wave_files, materialize
from crosswave.sources.tables import SurveyTables

HARMONIZED_COLS = [
    "archive_id", "caseid", "id", "weight", "country", "lrscale", "year", "wave", "mid_survey",
    "timeframe", "weight_cal",
]

MAP_SCHEMA = T.StructType([
    T.StructField("archive_id", T.StringType()),
    T.StructField("var_pos", T.IntegerType()),
    T.StructField("var_name", T.StringType()),
    T.StructField("var_label", T.StringType()),
    T.StructField("target_var", T.StringType()),
])


class LeftRightPlan:
    """The left-right job over one set of survey tables."""

    def __init__(self, tables: SurveyTables, spec: LeftRightSpec = LEFT_RIGHT):
        self.tables = tables
        self.spec = spec
        self.spark = tables.spark

    # --- variable selection (dictionary-sized) ---------------------------------------------

    @cached_property
    def dictionary(self) -> DataFrame:
        """Distinct dictionary rows, cached: every selection step reads them."""
        return sel.distinct_dictionary(self.tables.dictionary).cache()

    @cached_property
    def skip(self) -> DataFrame | list[str]:
        if self.spec.skip_waves is not None:
            return list(self.spec.skip_waves)
        return sel.waves_without_label_containing(self.dictionary, self.spec.country_marker)

    @cached_property
    def targets(self) -> DataFrame:
        """select_by_exact_label: the target variables."""
        return sel.select_by_exact_label(self.dictionary, self.spec.target_label, self.spec.target, self.skip)

    @cached_property
    def waves(self) -> DataFrame:
        return self.targets.select("archive_id").distinct()

    @cached_property
    def restricted(self) -> DataFrame:
        return sel.restrict_dictionary(self.dictionary, self.waves)

    @cached_property
    def country_vars(self) -> DataFrame:
        return sel.select_country_variable(self.dictionary, self.waves, self.spec.country_marker)

    @cached_property
    def weight_candidates(self) -> DataFrame:
        return sel.select_weight_candidates(self.restricted, self.spec.weight_labels)

    @cached_property
    def id_candidates(self) -> DataFrame:
        return sel.select_id_candidates(
            self.restricted, self.spec.id_phrases, self.spec.id_prefixes, self.spec.id_exempt_names
        )

    @cached_property
    def first_candidates(self) -> DataFrame:
        return sel.first_candidate_per_wave(self.weight_candidates.unionByName(self.id_candidates))

    @cached_property
    def variable_map(self) -> DataFrame:
        """union_variable_map: country, weight, id and target rows."""
        return sel.union_variable_map(self.country_vars, self.first_candidates, self.targets)

    @cached_property
    def map_rows(self) -> list:
        """The map, collected once (dictionary-sized) and checked."""
        rows = self.variable_map.collect()
        counts: dict[tuple[str, str], int] = {}
        for r in rows:
            counts[(r["archive_id"], r["target_var"])] = counts.get((r["archive_id"], r["target_var"]), 0) + 1
        roles = [{"archive_id": a, "role": t, "n": n} for (a, t), n in counts.items()]
        sel.check_roles(roles, {r["archive_id"] for r in rows if r["target_var"] == self.spec.target},
                        required=["country"], at_most_one=["weight", "id", self.spec.target])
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

    # --- cells -------------------------------------------------------------------------------

    def wave_cells(self) -> DataFrame:
        """Cells of the selected waves; the literal list reaches the Parquet scan."""
        return self.tables.cells.where(F.col("archive_id").isin(self.wave_ids))

    def mapped_cells(self, technical: bool = False) -> DataFrame:
        """Cells of mapped variables (weight and id left out unless ``technical``)."""
        m = self.role_map
        if not technical:
            m = m.where(~F.col("target_var").isin("weight", "id"))
        return self.wave_cells().join(F.broadcast(m.select("archive_id", "var_name")),
                                      ["archive_id", "var_name"], "left_semi")

    # --- crosswalk -----------------------------------------------------------------------------

    def codebook(self, limit: int | None) -> DataFrame:
        """Codebook rows (label, levels) of the mapped non-technical variables."""
        labels = label_rows(self.dictionary).join(
            F.broadcast(self.role_map.select("archive_id", "var_name")), ["archive_id", "var_name"], "left_semi"
        )
        return codebook(self.mapped_cells(), self.tables.value_labels, labels, limit)

    def template(self) -> DataFrame:
        """crosswalk_template: codebook rows with target_var, target_value and status empty."""
        return crosswalk_template(self.codebook(self.spec.level_limit), self.role_map)

    def rules(self):
        return [passthrough_rule(), valid_range_rule(self.spec.valid_max)]

    def crosswalk(self) -> DataFrame:
        """The filled crosswalk with a status per row; it has every level of every variable."""
        return apply_rules(crosswalk_template(self.codebook(None), self.role_map), self.rules())

    # --- respondents -----------------------------------------------------------------------------

    def respondents(self, crosswalk: DataFrame) -> DataFrame:
        """One row per respondent of the selected waves with source and recoded roles."""
        t = self.spec.target
        cw = level_rows(crosswalk).select(
            F.col("archive_id").alias("_a"), F.col("var_name").alias("_v"), F.col("value_code").alias("_c"),
            F.col("target_value"),
        )
        cond = ((F.col("archive_id") == F.col("_a")) & (F.col("var_name") == F.col("_v"))
                & F.col("value_code").eqNullSafe(F.col("_c")))

        def recode(cells: DataFrame) -> DataFrame:
            return cells.withColumn("value_code", canonical_code("num_code", "str_code")).join(cw, cond, "left")

        cols = {
            "country_src": ("country", F.col("value_code")),
            "lr_src": (t, F.col("value_code")),
            "country": ("country", F.col("target_value")),
            "lr_value": (t, F.col("target_value")),
            "weight_src": ("weight", nan_to_null("num_code")),
            "id": ("id", F.col("value_code")),
        }
        return respondent_roles(self.wave_cells(), self.role_map, cols, ["country", t, "weight", "id"], recode)

    def harmonized(self, crosswalk: DataFrame | None = None) -> DataFrame:
        """The harmonized respondent table (one row per kept respondent)."""
        cw = crosswalk if crosswalk is not None else materialize(self.crosswalk(), "crosswalk")
        people = self.respondents(cw)
        kept = people.where(F.col("country_src").isNotNull() | F.col("lr_src").isNotNull())
        dated = attach_wave_metadata(kept, self.tables.wave_metadata)
        shaped = dated.select(
            "archive_id", "caseid", "id",
            repair_weights("weight_src").alias("weight"),
            "country",
            code_number("lr_value").alias("lrscale"),
            "year", "wave", "mid_survey", "timeframe",
        )
        # Written once: calibration needs the rows for the group means and again for the result.
        return calibrate(materialize(shaped, "uncalibrated"), weight="weight").select(*HARMONIZED_COLS)

    # --- job ---------------------------------------------------------------------------------------

    def run(self, out_dir: str, mode: str = "errorifexists") -> dict[str, str]:
        """Write the crosswalk, the harmonized table (partitioned by archive_id) and the weights check.

        ``mode`` is Spark's save mode for the output folders; existing outputs are
        kept unless the caller asks to replace them.

        The crosswalk is written first and read back, so the respondent pass joins a
        small materialized table instead of recomputing the profile.
        """
        paths = {name: os.path.join(out_dir, name) for name in ("crosswalk", "harmonized", "weights_check")}
        cw = self.crosswalk()
        check_unique_keys(level_rows(cw))
        cw.write.mode(mode).parquet(paths["crosswalk"])
        stored = self.spark.read.parquet(paths["crosswalk"])
        write_harmonized(self.harmonized(stored), paths["harmonized"], mode)
        harm = read_harmonized(self.spark, paths["harmonized"])
        weights_check(harm).write.mode(mode).parquet(paths["weights_check"])
        return paths


HARMONIZED_SCHEMA = T.StructType([
    T.StructField("archive_id", T.StringType()),
    T.StructField("caseid", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("lrscale", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("wave", T.StringType()),
    T.StructField("mid_survey", T.DateType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("weight_cal", T.DoubleType()),
])


def write_harmonized(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a harmonized table partitioned by archive_id (Spark save ``mode``; an existing table is kept by default)."""
    in_wave_files(df).write.mode(mode).partitionBy("archive_id").parquet(path)


def read_harmonized(spark, path: str, schema: T.StructType = HARMONIZED_SCHEMA) -> DataFrame:
    """Read a harmonized table back with its written schema (archive_id stays text)."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


__all__ = ["CELL_KEY", "HARMONIZED_COLS", "LeftRightPlan", "read_harmonized", "write_harmonized"]
