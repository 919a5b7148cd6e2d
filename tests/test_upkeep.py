"""Checks of waves and crosswalks over two small waves. All survey rows are made up for the tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from crosswave.operators import crosswalk as xw, upkeep
from crosswave.operators.estimates import correlation
from crosswave.plans import jobs
from crosswave.sources.tables import SCHEMAS

OLD, NEW, BARE = "SX1", "SX2", "SX3"


@pytest.fixture(scope="module")
def survey(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("upkeep")
    labels = ["LEFT-RIGHT PLACEMENT", "COUNTRY CODE ISO 3166", "NATION WEIGHT", "UNIQUE ID", "TRUST IN ARMY: RELY ON"]
    dictionary = [(w, i + 1, f"v{i + 1}", label) for w in (OLD, NEW) for i, label in enumerate(labels)]
    dictionary += [(BARE, 1, "a", " Left-right  placement"), (BARE, 2, "b", "ISO CODE"), (BARE, 3, "c", "ISO CODE 2")]
    answers = [(1, "BE", 5, 1), (2, "BE", 5, 1), (3, "BE", 7, 2), (4, "FR", None, None), (5, "FR", None, None), (6, "FR", 99, 1)]
    cells = []
    for wave in (OLD, NEW):
        for pos, country, place, trust in answers:
            cells += [(wave, pos, "v1", place and float(place), None), (wave, pos, "v2", None, country),
                      (wave, pos, "v3", 2.0, None), (wave, pos, "v4", float(pos), None), (wave, pos, "v5", trust and float(trust), None)]
    tables = {
        "var_dictionary": dictionary + dictionary[:3], "answer_cells": cells + cells[:7],
        "value_labels": [(w, "v5", "1", "Trust") for w in (OLD, NEW)] + [(OLD, "v1", "5", "Centre")],
        "wave_metadata": [(OLD, "61", "May 2004", "One"), (NEW, "62", "May 2005", "Two")],
        "missing_codes": [(OLD, "v1", "99")],
        "stored_crosswalk": [
            (OLD, "v1", "5", "Centre", " place ", " 50"), (OLD, "v1", "5", "Centre", " place ", " 50"), (OLD, "v1", "7", None, "place", ""),
            (OLD, "v2", "BE", None, "country", "BE"), (OLD, "v2", "FR", None, "country", "FR"), (OLD, "v5", "1", "Trust", "army", "NA")],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(str(base / f"{name}.parquet"))
    return str(base)


def test_harmonize_by_crosswalk(spark, survey):
    rows = jobs.harmonize_by_crosswalk(spark, survey).collect()
    got = {(r["caseid"], r["var"]): (r["country"], r["value"], r["status"], r["year"]) for r in rows}
    assert len(got) == len(rows) == 12
    assert got[1, "place"] == ("BE", 50.0, "valid", 2004)
    assert got[3, "place"] == ("BE", None, "unmapped", 2004), "not yet recoded"
    assert got[6, "place"] == ("FR", None, "missing", 2004), "99 is declared missing"
    assert got[4, "place"] == ("FR", None, "missing", 2004)
    assert got[1, "army"][2] == "missing" and got[3, "army"][2] == "unmapped", "NA is missing, code 2 has no row"


def test_codes_are_gathered_and_counted_once_per_respondent(spark):
    rows = [("SX1", 1, "v1", 5.0, None), ("SX1", 1, "v2", None, "BE"), ("SX1", 2, "v1", 99.0, None), ("SX1", 2, "v2", None, "BE"), ("SX1", 3, "v1", None, None)]
    cells = spark.createDataFrame(rows + rows[:2], "archive_id string, row_pos long, var_name string, num_code double, str_code string")
    missing = spark.createDataFrame([("SX1", "v1", "99")], "archive_id string, var_name string, value_code string")
    people = upkeep.respondent_codes(cells, missing, cells)
    assert {r["row_pos"]: dict(zip(r["names"], r["codes"])) for r in people.collect()} == {1: {"v1": "5", "v2": "BE"}, 2: {"v2": "BE"}}
    assert {tuple(r) for r in upkeep.count_codes(people).collect()} == {("SX1", "v1", "5", 1), ("SX1", "v2", "BE", 2)}


def test_differing_crosswalk_rows_with_one_key_are_named(spark):
    rows = spark.createDataFrame([("SX1", "v1", "5", "place", "1"), ("SX1", "v1", "5", "place", "2")], "archive_id string, "
                                 "var_name string, value_code string, target_var string, target_value string")
    with pytest.raises(xw.CrosswalkKeyError, match="v1"):
        xw.check_unique_keys(rows, [*xw.XW_KEY, "target_var"])


def test_check_waves(spark, survey):
    got = {(r["archive_id"], r["problem"]): r["var_names"] for r in jobs.check_waves(spark, survey).collect()}
    assert got == {
        (BARE, "several_countries"): ["b", "c"], (BARE, "no_weight"): [], (BARE, "no_id"): [],
        (BARE, "overlooked_target"): ["a"], (BARE, "no_dates"): [], (BARE, "no_answers"): []}


def test_repeated_interviews(spark, survey):
    got = {tuple(r) for r in jobs.repeated_interviews(spark, survey).where(F.col("archive_id") == OLD).collect()}
    assert got == {(OLD, 1, 1, 2), (OLD, 2, 1, 2)}, "cases 4 and 5 answered nothing but the country"


def test_equal_weights_give_the_unweighted_means(spark, survey):
    plain = {(r["country"], r["archive_id"], r["var"]): r["mean"] for r in jobs.trust_trends(spark, survey).collect()}
    rows = jobs.weighted_trust_trends(spark, survey).collect()
    assert {(r["country"], r["archive_id"], r["var"]): r["mean"] for r in rows} == pytest.approx(plain)
    assert all(r["mean"] == r["mean_normalized"] for r in rows)


def test_correlation(spark):
    rows = [("a", 0.0, 2.0), ("a", 1.0, 5.0), ("a", 1.0, 8.0), ("b", 1.0, 3.0), ("c", 1.0, 3.0), ("c", 1.0, 4.0)]
    got = correlation(spark.createDataFrame(rows, "g string, x double, y double"), "x", "y", ["g"])
    got = {r["g"]: (r["n"], r["correlation"]) for r in got.collect()}
    assert got["a"] == (3, pytest.approx(0.866025, abs=1e-6)) and got["b"] == (1, None) and got["c"] == (2, None)


def test_last_versions_are_the_merged_crosswalk(spark, sf0001):
    columns = [*xw.XW_KEY, "target_var", "target_value", "source", "edit_id"]
    history = jobs.crosswalk_history(spark, sf0001)
    last = {tuple(r) for r in history.where("valid_to IS NULL").select(*columns).collect()}
    assert last == {tuple(r) for r in jobs.merge_crosswalk_edits(spark, sf0001).select(*columns).collect()}
    starts = [r["valid_from"] for r in history.where("version > 1").collect()]
    assert starts and all(isinstance(s, datetime.datetime) for s in starts)


def test_new_waves_name_an_earlier_wave(spark, sf0001):
    known = {r[0] for r in jobs.scan_dictionary(spark, sf0001).select("archive_id").distinct().collect()}
    rows = jobs.intake_new_waves(spark, sf0001).collect()
    assert rows and not known & {r["archive_id"] for r in rows}
    assert {r["latest_wave"] for r in rows} <= known | {None}
