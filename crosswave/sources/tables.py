"""Declared schemas and validated readers for the survey tables.

Every table is read with its declared schema. A Parquet file whose columns are
missing or typed differently raises ``SchemaMismatch`` instead of being coerced,
and a CSV file must carry a header that names the declared columns; its empty
fields read as null. Only the footer of a Parquet file is opened to check it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DICTIONARY = T.StructType([
    T.StructField("archive_id", T.StringType()),
    T.StructField("var_pos", T.IntegerType()),
    T.StructField("var_name", T.StringType()),
    T.StructField("var_label", T.StringType()),
])

WAVE_METADATA = T.StructType([
    T.StructField("archive_id", T.StringType()),
    T.StructField("wave", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("title", T.StringType()),
])

VALUE_LABELS = T.StructType([
    T.StructField("archive_id", T.StringType()),
    T.StructField("var_name", T.StringType()),
    T.StructField("value_code", T.StringType()),
    T.StructField("value_label", T.StringType()),
])

VARIABLE_GROUPS = T.StructType([
    T.StructField("archive_id", T.StringType()),
    T.StructField("wave", T.StringType()),
    T.StructField("var_group", T.StringType()),
    T.StructField("var_label", T.StringType()),
])

COUNTRIES = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("country_name", T.StringType()),
])

ANSWER_CELLS = T.StructType([
    T.StructField("archive_id", T.StringType()),
    T.StructField("row_pos", T.LongType()),
    T.StructField("var_name", T.StringType()),
    T.StructField("num_code", T.DoubleType()),
    T.StructField("str_code", T.StringType()),
])

CROSSWALK_EDITS = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("archive_id", T.StringType()),
    T.StructField("var_name", T.StringType()),
    T.StructField("value_code", T.StringType()),
    T.StructField("target_var", T.StringType()),
    T.StructField("target_value", T.StringType()),
    T.StructField("editor", T.StringType()),
    T.StructField("edited_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

DICTIONARY_UPDATES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("archive_id", T.StringType()),
    T.StructField("var_pos", T.IntegerType()),
    T.StructField("var_name", T.StringType()),
    T.StructField("var_label", T.StringType()),
])

STORED_CROSSWALK = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("archive_id", "var_name", "value_code", "value_label", "target_var", "target_value")
])

MISSING_CODES = T.StructType([T.StructField(name, T.StringType()) for name in ("archive_id", "var_name", "value_code")])

SCHEMAS = {
    "var_dictionary": DICTIONARY,
    "wave_metadata": WAVE_METADATA,
    "value_labels": VALUE_LABELS,
    "variable_groups": VARIABLE_GROUPS,
    "countries": COUNTRIES,
    "answer_cells": ANSWER_CELLS,
    "crosswalk_edits": CROSSWALK_EDITS,
    "dictionary_updates": DICTIONARY_UPDATES,
    "stored_crosswalk": STORED_CROSSWALK,
    "missing_codes": MISSING_CODES,
}


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or types it differently."""


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    # Timestamps without time zone may be stored as either logical type.
    stamps = (T.TimestampType, T.TimestampNTZType)
    return isinstance(found, stamps) and isinstance(declared, stamps)


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise ``SchemaMismatch`` naming every declared column that is absent or mistyped."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not _same_type(have[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema, failing on a mismatch."""
    found = spark.read.parquet(path).schema
    check_schema(found, schema, path)
    df = spark.read.parquet(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read a CSV table with a header line and a declared schema.

    The header must name the declared columns; a value that does not parse as its
    declared type fails the read. Empty fields are null, quoted empty ones empty text; quotes within a
    field are doubled.
    ``multi_line`` allows line breaks in fields, at the price of one task for each file.
    """
    header = spark.read.option("header", True).option("escape", '"').csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise SchemaMismatch(f"{path}: missing column " + ", ".join(missing))
    ordered = T.StructType([
        next(f for f in schema.fields if f.name == name) if name in schema.names
        else T.StructField(name, T.StringType())
        for name in header
    ])
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("nullValue", "\0")  # no text stands for null, so that a quoted empty field stays empty
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .schema(ordered)
        .csv(path)
    )
    return df.select(*schema.names)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table in Parquet or CSV form, chosen by the file name."""
    if path.endswith(".csv"):
        return read_csv(spark, path, schema)
    return read_parquet(spark, path, schema)


@dataclass
class SurveyTables:
    """The survey tables of one folder, each read lazily with its declared schema."""

    spark: SparkSession
    base: str

    def path(self, name: str) -> str:
        return os.path.join(self.base, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), SCHEMAS[name])

    @cached_property
    def dictionary(self) -> DataFrame:
        return self.read("var_dictionary")

    @cached_property
    def wave_metadata(self) -> DataFrame:
        return self.read("wave_metadata")

    @cached_property
    def value_labels(self) -> DataFrame:
        return self.read("value_labels")

    @cached_property
    def variable_groups(self) -> DataFrame:
        return self.read("variable_groups")

    @cached_property
    def countries(self) -> DataFrame:
        return self.read("countries")

    @cached_property
    def cells(self) -> DataFrame:
        return self.read("answer_cells")

    @cached_property
    def crosswalk_edits(self) -> DataFrame:
        return self.read("crosswalk_edits")

    @cached_property
    def dictionary_updates(self) -> DataFrame:
        return self.read("dictionary_updates")
