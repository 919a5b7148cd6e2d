"""Operators on small rows built here, including nulls, repeats and edge values."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crosswave.operators import cells, codebook, crosswalk as xw, estimates as est, selection as sel
from crosswave.session import distinct_in_wave_files

CELLS = "archive_id string, row_pos bigint, var_name string, num_code double, str_code string"
DICT = "archive_id string, var_pos int, var_name string, var_label string"


def test_filter_countries_keeps_null(spark):
    df = spark.createDataFrame([("A", 1, "IE"), ("A", 2, "DE-W"), ("A", 3, None), ("A", 4, "")],
                               "archive_id string, caseid int, country string")
    kept = {r["country"] for r in est.filter_countries(df).collect()}
    assert kept == {"IE", None}
    assert [r["country"] for r in est.filter_countries(df, keep="IE").collect()] == ["IE"]


def test_exclusion_pattern_is_a_group_and_null_label_stays(spark):
    df = spark.createDataFrame([("A", 1, "x", "TRUST IN DIRECTORS"), ("A", 2, "y", None),
                                ("A", 3, "z", "TRUST IN ARMY")], DICT)
    assert {r["var_name"] for r in sel.exclude_by_label_patterns(df, ["(REC)"]).collect()} == {"y", "z"}
    assert {r["var_name"] for r in sel.exclude_by_label_patterns(df, [r"\(REC\)"]).collect()} == {"x", "y", "z"}


def test_duplicate_target_is_an_error():
    rows = [{"archive_id": "A", "var_pos": 1, "var_name": "q1", "target_var": "press"},
            {"archive_id": "A", "var_pos": 2, "var_name": "q2", "target_var": "press"}]
    with pytest.raises(sel.DuplicateTargetError, match="wave A: target press"):
        sel.check_unique_targets(rows)


def test_role_error_names_wave_and_role():
    roles = [{"archive_id": "A", "role": "country", "n": 2}]
    with pytest.raises(sel.RoleError, match="wave A: role country"):
        sel.check_roles(roles, ["A"], required=["country"], at_most_one=[])
    with pytest.raises(sel.RoleError, match="wave B: role country has 0"):
        sel.check_roles(roles, ["B"], required=["country"], at_most_one=[])


def test_first_candidate_uses_dictionary_order(spark):
    df = spark.createDataFrame([("A", 7, "w2", "EUROPEAN WEIGHT", "weight"), ("A", 3, "w9", "NATION WEIGHT", "weight"),
                                ("A", 3, "w9", "NATION WEIGHT", "weight")],
                               DICT + ", target_var string")
    out = sel.first_candidate_per_wave(df).collect()
    assert [(r["var_name"], r["var_pos"]) for r in out] == [("w9", 3)]


def test_id_candidates_prefix_and_exemption(spark):
    df = spark.createDataFrame([("A", 1, "V2", "ID SERIAL NUMBER"), ("A", 2, "caseid", "SERIAL CASE ID"),
                                ("A", 3, "respid", "RESPONDENT ID"), ("A", 4, "uniqid", None)], DICT)
    got = {r["var_name"] for r in sel.select_id_candidates(df, ["id serial number", "respondent id",
                                                                "serial case id"], ["v", "uniqid"],
                                                           ["caseid"]).collect()}
    assert got == {"V2", "caseid"}


def test_weighted_mean_example(spark):
    df = spark.createDataFrame([("A", "IE", 2.0, 0.5), ("A", "IE", 4.0, 1.0), ("A", "IE", None, 1.5)],
                               "archive_id string, country string, lrscale double, weight_cal double")
    r = est.weighted_mean_ci(df).first()
    assert r["n"] == 3 and r["n_valid"] == 2
    assert r["mean"] == pytest.approx(2.5)
    assert r["se"] == pytest.approx(0.816497, abs=1e-6)
    assert r["mean_normalized"] == pytest.approx(3.333333, abs=1e-6)
    assert r["lower"] == pytest.approx(2.5 - 1.96 * 0.816497, abs=1e-5)
    assert est.weighted_missing_rate(df).first()["missing_share"] == pytest.approx(0.5)


def test_single_valid_answer_gives_null_se_and_no_valid_answer_null_mean(spark):
    df = spark.createDataFrame([("A", "IE", 2.0, 1.0), ("A", "DK", None, 1.0), ("A", None, None, 2.0)],
                               "archive_id string, country string, lrscale double, weight_cal double")
    by = {r["country"]: r for r in est.weighted_mean_ci(df).collect()}
    assert by["IE"]["se"] is None and by["IE"]["mean"] == 2.0
    assert by["DK"]["mean"] is None and by["DK"]["mean_normalized"] is None
    assert None in by
    assert {(r["country"], r["n_valid"]) for r in est.drop_all_missing_groups(df).collect()} == {("IE", 1)}


def test_repair_and_calibrate(spark):
    df = spark.createDataFrame([("A", None, 0.0), ("A", None, None), ("A", None, 4.0), ("A", "IE", -2.0),
                                ("A", "IE", float("nan"))], "archive_id string, country string, w double")
    rep = df.withColumn("weight_repaired", est.repair_weights("w"))
    cal = est.calibrate(rep).orderBy("country", "weight_repaired").collect()
    nulls = sorted((r["weight_repaired"], r["weight_cal"]) for r in cal if r["country"] is None)
    assert nulls == [(1.0, 0.5), (1.0, 0.5), (4.0, 2.0)]
    ie = sorted(r["weight_repaired"] for r in cal if r["country"] == "IE")
    assert ie == [-2.0, 1.0]
    means = {r["country"]: r["mean_weight_cal"] for r in est.weights_check(cal and est.calibrate(rep)).collect()}
    assert means[None] == pytest.approx(1.0, abs=1e-9)


def test_calibration_ignores_a_constant_factor(spark):
    base = [("A", "IE", w) for w in (0.5, 1.5, 3.0)]
    a = est.calibrate(spark.createDataFrame(base, "archive_id string, country string, weight_repaired double"))
    b = est.calibrate(spark.createDataFrame([(x, c, w * 7) for x, c, w in base],
                                            "archive_id string, country string, weight_repaired double"))
    assert sorted(r["weight_cal"] for r in a.collect()) == pytest.approx(sorted(r["weight_cal"] for r in b.collect()))


def test_bucket_waves_closed_form(spark):
    df = spark.createDataFrame([(str(i), i) for i in range(1, 11)], "wave string, pos int")
    got = [r["bucket"] for r in est.bucket_waves(df).orderBy("pos").collect()]
    assert got == [1, 2, 3, 3, 4, 5, 5, 6, 7, 7]


def test_sorted_waves_text_order_null_last(spark):
    df = spark.createDataFrame([("41.0",), ("100.3",), (None,), ("41.0",)], "wave string")
    got = [(r["wave"], r["pos"]) for r in est.sorted_waves(df).orderBy("pos").collect()]
    assert got == [("100.3", 1), ("41.0", 2), (None, 3)]


def test_caption(spark):
    df = spark.createDataFrame([("1", 1, 1), ("2", 2, 1), (None, 3, 2)], "wave string, pos int, bucket int")
    assert est.wave_list_caption(df).first()["caption"] == "1, 2\nNA"


def test_level_positions_example(spark):
    df = spark.createDataFrame([("A", "v", "10", None, 3), ("A", "v", "2", None, 1), ("A", "v", None, None, 2)],
                               "archive_id string, var_name string, value_code string, value_label string, n bigint")
    got = {r["value_code"]: r["npos"] for r in codebook.level_positions(df).collect()}
    assert got == {"2": 1, "10": 2, None: 3}


def test_guard_999_kept_1000_cut_and_label_row(spark):
    rows = [("A", i, "small", float(i), None) for i in range(999)]
    rows += [("A", i, "big", float(i), None) for i in range(1000)]
    c = spark.createDataFrame(rows, CELLS)
    labels = spark.createDataFrame([("A", "small", "SMALL"), ("A", "big", "BIG")],
                                   "archive_id string, var_name string, var_label string")
    vl = spark.createDataFrame([], "archive_id string, var_name string, value_code string, value_label string")
    book = codebook.codebook(c, vl, labels).collect()
    big = [r for r in book if r["var_name"] == "big"]
    assert len(big) == 1 and big[0]["var_label"] == "BIG" and big[0]["npos"] is None
    assert len([r for r in book if r["var_name"] == "small"]) == 999


def test_value_frequencies_null_level_unused_labels_and_repeats(spark):
    c = spark.createDataFrame([("A", 1, "v", 1.0, None), ("A", 1, "v", 1.0, None), ("A", 2, "v", None, None),
                               ("A", 3, "v", 12.0, None)], CELLS)
    vl = spark.createDataFrame([("A", "v", "1", "Yes"), ("A", "v", "9", "Inap."), ("B", "x", "1", "No cells")],
                               "archive_id string, var_name string, value_code string, value_label string")
    freq = {r["value_code"]: (r["value_label"], r["n"]) for r in
            codebook.value_frequencies(cells.coded_cells(c), vl).collect()}
    assert freq == {"1": ("Yes", 1), None: (None, 1), "12": (None, 1), "9": ("Inap.", 0)}
    fmt = {r["value_code"]: r["value_n"] for r in codebook.format_value_counts(
        codebook.value_frequencies(cells.coded_cells(c), vl)).collect()}
    assert fmt == {"1": "[1] Yes: 1", None: "NA: 1", "12": "12: 1", "9": "[9] Inap.: 0"}


def test_parse_frequency_keys(spark):
    keys = spark.createDataFrame([("v1.[9] DK/NA",), ("v1.[1] Yes",), ("v2.IE",), ("v3.NA",)], "key string")
    got = {r["key"]: (r["var_name"], r["value"], r["value_code"]) for r in codebook.parse_frequency_keys(keys).collect()}
    assert got["v1.[9] DK/NA"] == ("v1", "[9] DK/NA", "9")
    assert got["v1.[1] Yes"][2] == "1"
    assert got["v2.IE"] == ("v2", "IE", "IE")
    assert got["v3.NA"][2] == "NA"


def test_map_codes_keep_or_null(spark):
    tpl = spark.createDataFrame([("A", "q", "11", "press"), ("A", "q", "3", "press"), ("A", "q", None, "press")],
                                "archive_id string, var_name string, value_code string, target_var string")
    keep = xw.map_codes_rule("s", ["A"], xw.SHIFT_MAP, "keep")
    null = xw.map_codes_rule("s", ["A"], xw.SHIFT_MAP, "null")
    got = {r["value_code"]: (r["k"], r["n"]) for r in tpl.select("value_code", keep.value.alias("k"),
                                                                  null.value.alias("n")).collect()}
    assert got == {"11": ("11", None), "3": ("2", "2"), None: (None, None)}


def test_valid_range_has_no_lower_bound(spark):
    tpl = spark.createDataFrame([(c,) for c in ["-1", "0", "10", "11", "x", None, "2.5"]], "value_code string")
    tpl = tpl.withColumn("target_var", F.lit("lrscale"))
    r = xw.valid_range_rule(10.0)
    got = {x["value_code"]: x["t"] for x in tpl.select("value_code", r.value.alias("t")).collect()}
    assert got == {"-1": "-1", "0": "0", "10": "10", "11": None, "x": None, None: None, "2.5": "2.5"}


def test_trust_rules_first_match_wins(spark):
    tpl = spark.createDataFrame([
        ("A", "c", "DK", "DK", "country"),
        ("A", "q", "3", "[3] DK", "press"),
        ("A", "q", "1", "[1] Tend to trust", "press"),
        ("A", "q", "2", "[2] Tend not to trust", "press"),
        ("A", "q", "7", "7", "press"),
        ("B", "q", "1", "[1] Level 1", "press"),
        ("C", "q", "1", "[1] Level 1", "press"),
    ], "archive_id string, var_name string, value_code string, value string, target_var string")
    rules = [xw.passthrough_rule(), xw.missing_by_label_rule(), xw.map_codes_rule("shift", ["B"], xw.SHIFT_MAP),
             xw.map_codes_rule("reverse", ["C"], xw.REVERSE_MAP), xw.binary_rule()]
    out = {(r["archive_id"], r["value_code"]): (r["target_value"], r["status"])
           for r in xw.apply_rules(tpl, rules, xw.binary_status()).collect()}
    assert out[("A", "DK")] == ("DK", "valid")
    assert out[("A", "3")] == (None, "missing")
    assert out[("A", "1")] == ("1", "valid")
    assert out[("A", "2")] == ("0", "valid")
    assert out[("A", "7")] == (None, "unmapped")
    assert out[("B", "1")] == ("0", "valid")
    assert out[("C", "1")] == ("3", "valid")


def test_apply_crosswalk_statuses_and_row_count(spark):
    c = spark.createDataFrame([("A", 1, "v", "1"), ("A", 2, "v", None), ("A", 3, "v", "5"), ("A", 4, "w", "1")],
                              "archive_id string, caseid bigint, var_name string, value_code string")
    cw = spark.createDataFrame([("A", "v", "1", 1, "t", "1"), ("A", "v", None, 2, "t", None)],
                               "archive_id string, var_name string, value_code string, npos int, target_var string, "
                               "target_value string")
    out = {r["caseid"]: r["status"] for r in xw.apply_crosswalk(c, cw).collect()}
    assert out == {1: "valid", 2: "missing", 3: "unmapped", 4: "unmapped"}


def test_repeated_crosswalk_key_fails(spark):
    cw = spark.createDataFrame([("A", "v", "1"), ("A", "v", "1")], "archive_id string, var_name string, value_code string")
    with pytest.raises(xw.CrosswalkKeyError):
        xw.check_unique_keys(cw)


def test_merge_edits_latest_wins_and_is_idempotent(spark):
    import datetime as dt
    base = spark.createDataFrame([("A", "v", "1", "t", "1"), ("A", "v", None, "t", None)],
                                 "archive_id string, var_name string, value_code string, target_var string, "
                                 "target_value string")
    t0 = dt.datetime(2023, 1, 1)
    edits = spark.createDataFrame([
        (1, "A", "v", "1", "t", " 5", "ed", t0, t0),
        (2, "A", "v", "1", "t", "NA", "ed", t0 - dt.timedelta(days=1), t0 + dt.timedelta(days=90)),
        (2, "A", "v", "1", "t", "NA", "ed", t0 - dt.timedelta(days=1), t0 + dt.timedelta(days=90)),
        (3, "A", "v", None, "t", "0", "ed", t0, t0),
        (4, "A", "v", "99", "t", "9", "ed", t0, t0),
    ], "edit_id long, archive_id string, var_name string, value_code string, target_var string, "
       "target_value string, editor string, edited_at timestamp_ntz, loaded_at timestamp_ntz")
    merged = xw.merge_edits(base, edits)
    got = {r["value_code"]: (r["target_value"], r["status"], r["source"], r["edit_id"]) for r in merged.collect()}
    assert got == {"1": ("5", "valid", "edit", 1), None: ("0", "valid", "edit", 3), "99": ("9", "valid", "edit", 4)}
    again = xw.merge_edits(merged.select("archive_id", "var_name", "value_code", "target_var", "target_value"), edits)
    assert sorted(map(tuple, again.select("value_code", "target_value").collect()), key=str) == \
        sorted(map(tuple, merged.select("value_code", "target_value").collect()), key=str)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(-50, 5000)), min_size=1, max_size=60),
       st.sampled_from([1, 3, 64, 1 << 20]))
def test_case_ids_dense_and_independent_of_blocks(spark, people, block):
    df = spark.createDataFrame(people, "archive_id string, row_pos bigint").repartition(3)
    got = {(r["archive_id"], r["row_pos"]): r["caseid"] for r in cells.case_ids(df, block).collect()}
    expect = {}
    for wave in {"A", "B"}:
        for i, pos in enumerate(sorted({p for w, p in people if w == wave}), start=1):
            expect[(wave, pos)] = i
    assert got == expect


def test_pivot_and_unpivot_round_trip(spark):
    wide = spark.createDataFrame([("A", 1, "IE", "3"), ("A", 2, None, "12")],
                                 "archive_id string, caseid bigint, country string, lr_code string")
    role_map = spark.createDataFrame([("A", "iso", "country"), ("A", "d1", "lrscale")],
                                     "archive_id string, var_name string, target_var string")
    long = cells.unpivot_responses(wide, role_map, [("country", "country"), ("lr_code", "lrscale")])
    assert long.count() == 4
    recoded = long.join(F.broadcast(role_map), ["archive_id", "var_name"]).withColumn("target_value",
                                                                                    F.col("value_code"))
    back = cells.pivot_targets(recoded, ["country", "lrscale"]).orderBy("caseid").collect()
    assert [(r["caseid"], r["country"], r["lrscale"]) for r in back] == [(1, "IE", "3"), (2, None, "12")]


def test_strip_labels_declared_missing(spark):
    c = spark.createDataFrame([("A", 1, "age", 99.0, None), ("A", 2, "age", 45.0, None)], CELLS)
    missing = spark.createDataFrame([("A", "age", "99")], "archive_id string, var_name string, value_code string")
    got = {r["row_pos"]: r["value_code"] for r in cells.strip_labels(c, missing).collect()}
    assert got == {1: None, 2: "45"}


def test_missing_codes_from_column_metadata(spark):
    from pyspark.sql import types as T

    from crosswave.sources.files import labels_from_metadata, missing_from_metadata, wave_to_cells

    schema = T.StructType([
        T.StructField("row_pos", T.LongType()),
        T.StructField("age", T.DoubleType(), metadata={"label": "AGE EXACT", "missing_values": ["99"]}),
        T.StructField("sex", T.DoubleType(), metadata={"label": "GENDER", "value_labels": {"1": "Man", "2": "Woman"}}),
    ])
    wave = spark.createDataFrame([(1, 99.0, 1.0), (2, 40.0, 2.0)], schema)
    declared = spark.createDataFrame(missing_from_metadata(wave.schema, "A"),
                                     "archive_id string, var_name string, value_code string")
    cells_long = wave_to_cells(wave, "A")
    got = {(r["row_pos"], r["var_name"]): r["value_code"] for r in cells.strip_labels(cells_long, declared).collect()}
    assert got == {(1, "age"): None, (2, "age"): "40", (1, "sex"): "1", (2, "sex"): "2"}
    assert sorted(labels_from_metadata(wave.schema, "A")) == [("A", "sex", "1", "Man"), ("A", "sex", "2", "Woman")]


def test_respondents_of_a_level_are_counted_once_however_often_their_cells_are_repeated(spark):
    rows = [("A", pos, "v1", float(pos % 2), None) for pos in (*range(130), 5, 64, 2**40)] + [("A", 1, "v1", None, "x"), ("A", None, "v1", None, None)]
    c = spark.createDataFrame(rows + rows, "archive_id string, row_pos long, var_name string, num_code double, str_code string")
    got = {r["value_code"]: r["n"] for r in codebook.count_levels(c).collect()}
    assert got == {"0": 66, "1": 65, "x": 1, None: 1}


def test_distinct_rows_are_shuffled_once_to_their_wave_files(spark):
    df = spark.createDataFrame([("A", 1, "x"), ("A", 1, "x"), ("A", 2**20, "x"), ("B", None, None)], "archive_id string, row_pos long, code string")
    filed = distinct_in_wave_files(df, "row_pos")
    assert filed._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(map(str, filed.collect())) == sorted(map(str, df.distinct().collect()))


def test_text_answers_are_dealt_out_before_they_are_sorted(spark):
    from crosswave.operators.cells import role_values

    cells = spark.createDataFrame([("A", 1, "country", "BE"), ("A", 1, "trust", None), ("A", 2, "trust", "1")],
                                  "archive_id string, row_pos long, target_var string, value_code string")
    wide = role_values(cells, {"land": ("country", F.col("value_code")), "answer": ("trust", F.col("value_code"))}, ["country", "trust"])
    plan = wide._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("SortAggregate") < plan.rindex("Exchange")
    assert {r["row_pos"]: (r["land"], r["answer"]) for r in wide.collect()} == {1: ("BE", None), 2: (None, "1")}
