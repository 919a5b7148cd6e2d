"""Laws and brute-force checks of the jobs without reference SQL, on the smallest tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from crosswave.operators import catalogue
from crosswave.plans import jobs


@pytest.fixture(scope="module")
def base(sf0001):
    return sf0001


def test_stack_waves_equals_pivot(spark, base):
    assert rows_of_spark(jobs.stack_waves(spark, base)) == rows_of_spark(jobs.pivot_targets(spark, base))


def test_harmonized_tables_have_few_files_for_each_wave(spark, base, tmp_path):
    plan = jobs.left_right(spark, base)
    paths = plan.run(str(tmp_path / "left_right")), jobs.trust(spark, base).run(str(tmp_path / "trust"))
    for path in (paths[0]["harmonized"], paths[1]["harmonized_long"]):
        files = Counter(os.path.dirname(f) for f in glob.glob(path + "/archive_id=*/*.parquet"))
        assert len(files) > 10 and set(files.values()) == {1}


def test_the_plan_of_stacked_waves_does_not_grow_with_the_waves(spark, base):
    plan = jobs.stack_waves(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    assert jobs.left_right(spark, base).waves.count() > 50
    assert plan.count("\n") < 150, "a branch for each wave would take several lines each"


def test_apply_crosswalk_keeps_every_cell(spark, base):
    cells = jobs.unpivot_responses(spark, base)
    applied = jobs.apply_crosswalk(spark, base)
    assert applied.count() == cells.count()
    assert applied.where(F.col("status") == "unmapped").count() == 0


def test_unpivot_rows_are_respondents_times_variables(spark, base):
    assert jobs.unpivot_responses(spark, base).count() == 2 * jobs.project_wave_variables(spark, base).count()


def test_frequencies_sum_to_respondents(spark, base):
    t = jobs.tables(spark, base)
    freq = jobs.value_frequencies(spark, base).groupBy("archive_id", "var_name").agg(F.sum("n").alias("n"))
    have = t.cells.groupBy("archive_id", "var_name").agg(F.count_distinct("row_pos").alias("n"))
    assert rows_of_spark(freq) == rows_of_spark(have)


def test_template_counts_sum_to_wave_respondents(spark, base):
    tpl = jobs.crosswalk_template(spark, base).where(F.col("npos").isNotNull())
    sums = tpl.groupBy("archive_id", "var_name").agg(F.sum("n").alias("n"))
    t = jobs.tables(spark, base)
    people = t.cells.groupBy("archive_id").agg(F.count_distinct("row_pos").alias("p"))
    joined = sums.join(people, "archive_id")
    assert joined.where(F.col("n") != F.col("p")).count() == 0


def test_weights_average_one(spark, base):
    for r in jobs.weights_check(spark, base).collect():
        assert r["mean_weight_cal"] == pytest.approx(1.0, abs=1e-9)


def test_roundtrip_is_unchanged(spark, base):
    import tempfile

    from crosswave.plans.left_right import read_harmonized, write_harmonized
    back = jobs.harmonized_roundtrip(spark, base)
    assert dict(back.dtypes)["archive_id"] == "string"
    want = rows_of_spark(jobs.harmonize_left_right(spark, base))
    assert rows_of_spark(back) == want
    folder = tempfile.mkdtemp(prefix="roundtrip-") + "/t"
    write_harmonized(jobs.harmonize_left_right(spark, base), folder)
    with pytest.raises(Exception):
        write_harmonized(jobs.harmonize_left_right(spark, base), folder)
    write_harmonized(jobs.harmonize_left_right(spark, base), folder, mode="overwrite")
    assert rows_of_spark(read_harmonized(spark, folder)) == want


def test_append_new_waves_is_idempotent(spark, base):
    t = jobs.tables(spark, base)
    once = catalogue.append_new_waves(t.dictionary, t.dictionary_updates)
    twice = catalogue.append_new_waves(once, t.dictionary_updates)
    assert rows_of_spark(once) == rows_of_spark(twice)
    assert once.count() == once.select("archive_id", "var_name").distinct().count()


def test_ingest_covers_every_distinct_row(spark, base):
    from crosswave.sources.ingest import ingest_answer_cells
    from crosswave.session import fresh_dir
    t = jobs.tables(spark, base)
    out = ingest_answer_cells(spark, t.path("answer_cells"), t.dictionary, fresh_dir(spark, "ingest-test"))
    c = out["counts"]
    assert c["clean"] + c["quarantined"] == t.cells.distinct().count()
    clean = spark.read.parquet(out["clean_path"])
    assert clean.where(F.isnan("num_code")).count() == 0


def test_approx_distinct_levels_reads_the_cells_once(spark, base):
    read = jobs.approx_distinct_levels(spark, base).inputFiles()
    assert not [f for f in read if "answer_cells" in f], "estimates and exact counts come from the different answers"


def test_approx_distinct_levels_against_exact(spark, base):
    t = jobs.tables(spark, base)
    est = {(r["archive_id"], r["var_name"]): r["levels_est"] for r in jobs.approx_distinct_levels(spark, base).collect()}
    exact = {(r["archive_id"], r["var_name"]): r["n"] for r in jobs.value_frequencies(spark, base)
             .where(F.col("value_code").isNotNull() & (F.col("n") > 0))
             .groupBy("archive_id", "var_name").agg(F.count("*").alias("n")).collect()}
    bad = 0
    for k, n in exact.items():
        if n < 100:
            assert est[k] == n, k
        elif abs(est[k] - n) > 0.05 * n:
            bad += 1
    assert bad <= 0.05 * len(exact)


def test_weight_quantiles_rank_error(spark, base):
    t = jobs.tables(spark, base)
    got = {r["archive_id"]: r for r in jobs.approx_weight_quantiles(spark, base).collect()}
    p = jobs.left_right(spark, base)
    weight_vars = [(r["archive_id"], r["var_name"]) for r in p.map_rows if r["target_var"] == "weight"]
    for wave, var in weight_vars[:10]:
        vals = [r[0] for r in t.cells.where((F.col("archive_id") == wave) & (F.col("var_name") == var))
                .dropDuplicates(["archive_id", "row_pos", "var_name"]).select("num_code").collect()]
        vals = np.sort([v for v in vals if v is not None and not math.isnan(v)])
        assert got[wave]["n"] == len(vals)
        for q, col in [(0.01, "q01"), (0.5, "q50"), (0.99, "q99")]:
            rank = np.searchsorted(vals, got[wave][col], side="right")
            assert abs(rank - q * len(vals)) <= 0.01 * len(vals) + 1


def test_unlabelled_codes_brute_force(spark, base):
    t = jobs.tables(spark, base)
    got = {(r["archive_id"], r["var_name"], r["value_code"]): (r["kind"], r["n"])
           for r in jobs.unlabelled_codes(spark, base).collect()}
    labels = {(r[0], r[1], r[2]) for r in t.value_labels.select("archive_id", "var_name", "value_code").collect()}
    labelled_vars = {(a, v) for a, v, _ in labels}
    observed: dict[tuple, set] = {}
    for r in jobs.strip_labels(spark, base).collect():
        if (r["archive_id"], r["var_name"]) in labelled_vars and r["value_code"] is not None:
            observed.setdefault((r["archive_id"], r["var_name"], r["value_code"]), set()).add(r["row_pos"])
    # strip_labels nulls declared missing codes; count them back from the raw codes.
    for r in jobs.value_frequencies(spark, base).where("n > 0").collect():
        k = (r["archive_id"], r["var_name"], r["value_code"])
        if (k[0], k[1]) in labelled_vars and k[2] is not None:
            observed.setdefault(k, set())
    want = {}
    for k in set(observed) - labels:
        want[k] = "unlabelled"
    for k in labels - set(observed):
        want[k] = "unobserved"
    assert {k: v[0] for k, v in got.items()} == want


def test_dictionary_revisions_cases(spark):
    d = spark.createDataFrame([("A", 1, "x", "OLD"), ("A", 2, "y", "SAME"), ("A", 3, "z", "GONE"),
                               ("A", 3, "z", "GONE")], "archive_id string, var_pos int, var_name string, var_label string")
    t0 = dt.datetime(2024, 1, 1)
    u = spark.createDataFrame([(7, t0, "A", 1, "x", "NEW"), (7, t0, "A", 5, "y", "SAME"), (7, t0, "A", 4, "w", "ADDED"),
                               (8, t0, "B", 1, "q", "OTHER WAVE")],
                              "batch_id long, published_at timestamp_ntz, archive_id string, var_pos int, "
                              "var_name string, var_label string")
    got = {(r["var_name"], r["change"], r["stored_label"], r["delivered_label"])
           for r in catalogue.dictionary_revisions(d, u).collect()}
    assert got == {("x", "label", "OLD", "NEW"), ("y", "position", "SAME", "SAME"), ("w", "new", None, "ADDED"),
                   ("z", "dropped", "GONE", None)}


def test_merge_edits_keys_unique(spark, base):
    merged = jobs.merge_crosswalk_edits(spark, base)
    keys = merged.select("archive_id", "var_name", "value_code").distinct().count()
    assert keys == merged.count()


def test_wave_files_are_opened_at_once_and_listed_in_order(spark):
    from threading import Barrier
    from crosswave.sources.files import _of_each_wave
    waves = spark.createDataFrame([("B2", "/b"), ("A1", "/a")], "archive_id string, path string")
    both = Barrier(2)

    def describe(wave, path):
        both.wait(timeout=60)  # passes only while the other wave is open too
        return [(wave, path)]

    assert _of_each_wave(waves, describe) == [("A1", "/a"), ("B2", "/b")]


def test_selected_waves_are_described_at_once(spark, tmp_path, monkeypatch):
    from threading import Barrier
    from crosswave.sources.files import describe_waves
    for name, n in (("A1", 2), ("B2", 3)):
        spark.range(n).write.parquet(str(tmp_path / name))
    waves = spark.createDataFrame([(w, str(tmp_path / w)) for w in ("B2", "A1", "C3")], "archive_id string, path string")
    reader, both = type(spark.read), Barrier(2)
    read = reader.parquet

    def read_together(self, path):
        both.wait(timeout=60)  # passes only while the other wave is opened too
        return read(self, path)

    monkeypatch.setattr(reader, "parquet", read_together)
    assert [tuple(r) for r in describe_waves(spark, waves, ["A1", "B2"]).collect()] == [
        ("A1", 1, "id", "bigint", 2), ("B2", 1, "id", "bigint", 3)]
