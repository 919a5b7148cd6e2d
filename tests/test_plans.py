"""Physical plans: broadcast joins, pruned and filtered scans, no Python, no wave-wide windows."""

from __future__ import annotations

import re

import pytest

from crosswave.operators import cells, codebook
from crosswave.plans import left_right, trust
from crosswave.session import materialize
from crosswave.sources.tables import SurveyTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def steps(monkeypatch):
    """The plan of every step that a job writes on its way."""
    plans = []

    def recorded(df, name, partition_by=None):
        plans.append(_plan(df))
        return materialize(df, name, partition_by)

    for module in (cells, codebook, left_right, trust):
        monkeypatch.setattr(module, "materialize", recorded)
    return plans


def _check(plans: list[str]) -> None:
    whole = "\n".join(plans)
    assert "BroadcastHashJoin" in whole
    scans = [p for p in re.findall(r"FileScan parquet .*", whole) if "answer_cells" in p]
    assert 0 < len(scans) <= 3
    assert all("In(archive_id" in p for p in scans)
    assert any(re.match(r"FileScan parquet \[archive_id#\d+,row_pos#\d+L\]", p) for p in scans)
    assert not any(node in whole for node in PYTHON_NODES)
    assert not re.search(r"Window .*partitionBy=\[archive_id#\d+\]", whole)


def test_left_right_plan_shape(spark, sf0001, steps):
    result = left_right.LeftRightPlan(SurveyTables(spark, sf0001)).harmonized()
    _check([*steps, _plan(result)])


def test_trust_plan_shape(spark, sf0001, steps):
    result = trust.TrustPlan(SurveyTables(spark, sf0001)).long()
    _check([*steps, _plan(result)])
