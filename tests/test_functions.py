"""Column expressions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from crosswave.functions import canonical_code, canonicalize, code_number, fieldwork_columns, slugify
from crosswave.functions.codes import level_order, number_text


def test_number_text_forms(spark):
    values = [1.0, 2.5, 1e7, float("nan"), None, -1.0, 0.000512, 12345678.5, 1e-05, -0.0, 1e20, float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(number_text("x")).collect()]
    assert got == ["1", "2.5", "10000000", None, None, "-1", "0.000512", "12345678.5", "1e-05", "0",
                   "100000000000000000000", "inf"]


def test_canonical_code_prefers_text(spark):
    df = spark.createDataFrame([(1.0, None), (None, "01"), (None, "DK"), (None, None), (3.0, "IE")],
                               "num_code double, str_code string")
    assert [r[0] for r in df.select(canonical_code()).collect()] == ["1", "01", "DK", None, "IE"]


def test_code_number_is_strict(spark):
    df = spark.createDataFrame([(x,) for x in [" 3", "2.5", "-1", "NA", "", "NaN", "1d", "inf", None]], "c string")
    assert [r[0] for r in df.select(code_number("c")).collect()] == [3.0, 2.5, -1.0, None, None, None, None,
                                                                    None, None]


def test_level_order_numeric_then_text_then_null(spark):
    df = spark.createDataFrame([(x,) for x in ["10", "2", None, "IE", "-1", "2.5"]], "c string")
    assert [r[0] for r in df.orderBy(*level_order("c")).collect()] == ["-1", "2", "2.5", "10", "IE", None]


def test_slugify_examples(spark):
    cases = {
        "TRUST IN INSTITUTIONS: ARMY": "army",
        "RELY ON: WRITTEN PRESS": "written_press",
        "QA12 3 TRUST ARMY": "army",
        "TRUST IN RADIO (10PSCALE)": "radio",
        "QA12 12 TRUST INTERNET": "qa12_12_ternet",
        "TRUST IN THE  POLICE": "police",
    }
    df = spark.createDataFrame([(k,) for k in cases], "l string")
    got = {r[0]: r[1] for r in df.select("l", slugify("l")).collect()}
    assert got == cases


def test_canonicalize_rules_in_order(spark):
    cases = {
        "parliament": "national_parliament",
        "nat_parliament": "national_parliament",
        "written_press": "press",
        "justice": "justice_legal_system",
        "justice_courts": "justice_courts",
        "religious_inst": "religious_institutions",
        "religious_institutions": "religious_institutionsitutions",
        "regloc_authorities": "regional_local_authorities",
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r[0]: r[1] for r in df.select("s", canonicalize("s")).collect()}
    assert got == cases


def test_fieldwork_examples(spark):
    rows = ["December 2004 - January 2005", "December - January 2005", "Spring 2004", "March 1994",
            "May - June 1995", "December - December 1979", "January 1979 ", None, "march 1994"]
    df = spark.createDataFrame([(x,) for x in rows], "tf string")
    cols = fieldwork_columns("tf")
    got = df.select("tf", cols["year"].alias("y"), cols["mid_survey"].alias("m"), cols["month1"].alias("m1"),
                    cols["month2"].alias("m2")).collect()
    by = {r["tf"]: r for r in got}
    assert by["December 2004 - January 2005"]["m"] == datetime.date(2004, 12, 30)
    assert by["December - January 2005"]["m"] == datetime.date(2004, 12, 30)
    assert by["December - January 2005"]["y"] == 2004
    assert by["Spring 2004"]["m"] is None and by["Spring 2004"]["y"] == 2004
    assert by["March 1994"]["m"] == datetime.date(1994, 3, 14) and by["March 1994"]["m1"] == "03"
    assert by["May - June 1995"]["m2"] == "06"
    assert by["December - December 1979"]["m"] == datetime.date(1979, 12, 14)
    assert by["January 1979 "]["y"] == 1979
    assert by[None]["y"] is None and by[None]["m"] is None
    assert by["march 1994"]["m1"] is None and by["march 1994"]["m"] is None


def test_slug_of_null_label_is_null(spark):
    df = spark.createDataFrame([(None,)], "l string")
    assert df.select(slugify(F.col("l"))).first()[0] is None
