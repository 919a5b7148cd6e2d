"""The label classifiers beat always guessing the commonest class on held-out labels."""

from __future__ import annotations

from crosswave.operators import learn
from crosswave.plans.trust import TrustPlan
from crosswave.sources.tables import SurveyTables


def test_group_classifier_held_out(spark, sf001):
    t = SurveyTables(spark, sf001)
    score = learn.held_out_accuracy(learn.catalogue_training_rows(t.variable_groups), "var_group", ["var_label"])
    assert score["test_rows"] > 10
    assert score["accuracy"] >= score["majority"] + 0.1


def test_target_suggestions_held_out_by_wave(spark, sf001):
    plan = TrustPlan(SurveyTables(spark, sf001))
    rows = plan.named.select("archive_id", "var_label", "target_var")
    score = learn.held_out_accuracy(rows, "target_var", ["archive_id"])
    assert score["accuracy"] >= 0.8 and score["accuracy"] > score["majority"]


def test_uncatalogued_variables_are_exactly_the_gaps(spark):
    groups = spark.createDataFrame([("A", "1", "Politics", "TRUST IN ARMY"), ("A", "1", "Technical", "weight")],
                                   "archive_id string, wave string, var_group string, var_label string")
    dictionary = spark.createDataFrame([("A", 1, "q1", "TRUST IN ARMY"), ("A", 2, "w", "WEIGHT"), ("A", 3, "x", None)],
                                       "archive_id string, var_pos int, var_name string, var_label string")
    gaps = {r["var_name"] for r in learn.uncatalogued_variables(dictionary, groups).collect()}
    assert gaps == {"w"}
