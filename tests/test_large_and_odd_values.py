"""Harmonization of variables with very many levels, stored tables, and values that once went wrong.

All survey rows are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crosswave import session
from crosswave.functions.text import slugify
from crosswave.operators import codebook as cb
from crosswave.operators import estimates as est
from crosswave.operators.cells import densify_long
from crosswave.operators.crosswalk import clean_target_value
from crosswave.plans.left_right import LeftRightPlan, read_harmonized
from crosswave.plans.trust import TrustPlan
from crosswave.sources.ingest import ingest_answer_cells
from crosswave.sources.tables import SCHEMAS, SchemaMismatch, SurveyTables, read_csv

PEOPLE = 1500


@pytest.fixture(scope="module")
def survey(spark, tmp_path_factory):
    """One wave of 1,500 respondents, each with a country code and a left-right code of their own."""
    base = tmp_path_factory.mktemp("survey")
    wave = "0123"  # digits only: the leading zero must survive
    labels = ["LEFT-RIGHT PLACEMENT", "COUNTRY CODE ISO 3166", "NATION WEIGHT", "UNIQUE ID", "TRUST IN U.N.: RELY ON"]
    dictionary = [(wave, i + 1, f"v{i + 1}", label) for i, label in enumerate(labels)]
    cells = []
    for i in range(PEOPLE):
        cells += [(wave, i, "v1", 1 + i / 1000, None), (wave, i, "v2", None, f"C{i}"), (wave, i, "v3", 1.0, None),
                  (wave, i, "v4", float(i), None), (wave, i, "v5", float(1 + i % 2), None)]
    tables = {"var_dictionary": dictionary, "answer_cells": cells + cells[:10], "value_labels": [(wave, "v5", "1", "Trust")],
              "wave_metadata": [(wave, "41.2", "May 1996", "A wave")]}
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(str(base / f"{name}.parquet"))
    return str(base)


def _scans(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("answer_cells")


def test_left_right_keeps_every_level_and_run_writes_it(spark, survey, tmp_path):
    plan = LeftRightPlan(SurveyTables(spark, survey))
    paths = plan.run(str(tmp_path / "out"))
    rows = read_harmonized(spark, paths["harmonized"]).collect()
    assert len(rows) == PEOPLE and {r["archive_id"] for r in rows} == {"0123"}
    assert {r["country"] for r in rows} == {f"C{i}" for i in range(PEOPLE)}
    assert sorted(r["lrscale"] for r in rows) == [1 + i / 1000 for i in range(PEOPLE)]
    assert spark.read.parquet(paths["weights_check"]).count() == PEOPLE


def test_trust_keeps_every_level_and_run_writes_it(spark, survey, tmp_path):
    plan = TrustPlan(SurveyTables(spark, survey))
    assert any("." in t for t in plan.target_names), "the target's name has dots"
    rows = spark.read.parquet(plan.run(str(tmp_path / "out"))["harmonized_long"]).collect()
    assert len(rows) == PEOPLE and len({r["country"] for r in rows}) == PEOPLE
    assert {r["value"] for r in rows} == {0.0, 1.0}


def test_cells_are_read_from_the_table_once_a_pass(spark, survey):
    """Crosswalk, respondents and role values are written in turn; the result reads no cells again."""
    plan = LeftRightPlan(SurveyTables(spark, survey))
    assert _scans(plan.harmonized()) == 0


def test_ingest_keeps_wave_ids_and_writes_few_files(spark, survey, tmp_path):
    t = SurveyTables(spark, survey)
    out = ingest_answer_cells(spark, t.path("answer_cells"), t.dictionary, str(tmp_path / "out"))
    assert out["counts"] == {"read": 5 * PEOPLE + 10, "clean": 5 * PEOPLE, "quarantined": 0, "repeated": 10}
    assert len(list((tmp_path / "out" / "clean" / "archive_id=0123").glob("*.parquet"))) == 1


def test_csv_quotes_and_missing_columns(spark, tmp_path):
    (tmp_path / "d.csv").write_text('archive_id,var_pos,var_name,var_label\n01,1,v1,"SAYS ""YES"", NOW"\n')
    row = read_csv(spark, str(tmp_path / "d.csv"), SCHEMAS["var_dictionary"]).first()
    assert tuple(row) == ("01", 1, "v1", 'SAYS "YES", NOW')
    (tmp_path / "e.csv").write_text("archive_id,var_pos\n01,1\n")
    with pytest.raises(SchemaMismatch, match="var_name"):
        read_csv(spark, str(tmp_path / "e.csv"), SCHEMAS["var_dictionary"])


def test_white_space_and_line_breaks(spark):
    df = spark.createDataFrame([("TRUST IN POLICE\t", "\tNA \n", "v1.line one\nline two [7] end")], "label string, value string, key string")
    assert df.select(slugify("label"), clean_target_value(F.col("value"))).first()[1] is None
    assert not df.select(slugify("label")).first()[0].endswith(("\t", "_"))
    assert cb.parse_frequency_keys(df.select("key")).first()["value_code"] == "7"


def test_scales_of_odd_targets(spark):
    rows = [("A", "none", None), ("A", "low", -1.0), ("A", "low", 9.0), ("A", "ten", 0.0), ("A", "ten", 9.0)]
    got = {r["var"]: r["scale"] for r in est.trust_scale_ranges(spark.createDataFrame(rows, "archive_id string, var string, value double")).collect()}
    assert got == {"none": None, "low": "out_of_range", "ten": "0-9"}


def test_densify_takes_names_with_dots(spark):
    people = spark.createDataFrame([("A", 1, "5")], "archive_id string, caseid long, `u.n.` string")
    got = densify_long(people, spark.createDataFrame([("A", "u.n.")], "archive_id string, var string"), ["u.n."]).first()
    assert (got["var"], got["value"]) == ("u.n.", "5")


def test_work_folder(monkeypatch):
    class Context:
        master, folder = "spark://somewhere:7077", None

        def getCheckpointDir(self):
            return self.folder

        def setCheckpointDir(self, folder):
            self.folder = folder

    class Conf:
        value = None

        def get(self, key, default):
            return self.value

    class Session:
        sparkContext, conf = Context(), Conf()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.work_dir(Session)
    Context.master = "local[2]"
    assert session.work_dir(Session) == session.work_dir(Session)
    Conf.value = "/shared"
    assert session.work_dir(Session) == "/shared"


def test_levels_are_not_shuffled_to_meet_their_labels(spark, capsys):
    levels = spark.createDataFrame([("A1", "v1", "1", 5), ("A1", "v1", None, 2), ("A1", "id", "77", 1)], "archive_id string, var_name string, value_code string, n long")
    labels = spark.createDataFrame([("A1", "v1", "1", "yes"), ("A1", "v1", "2", "no"), ("B2", "v1", "1", "yes")],
                                   "archive_id string, var_name string, value_code string, value_label string")
    found = cb.value_frequencies(None, labels, levels)
    found.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert {tuple(r) for r in found.collect()} == {
        ("A1", "v1", "1", "yes", 5), ("A1", "v1", None, None, 2), ("A1", "id", "77", None, 1), ("A1", "v1", "2", "no", 0)}
