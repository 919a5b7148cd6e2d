"""Every job that has reference SQL returns the same rows as DuckDB does over the same tables."""

from __future__ import annotations

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from crosswave.plans import jobs
from crosswave.plans.sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", ["harmonize_left_right", "value_frequencies", "left_right_report"])
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    got = rows_of_spark(getattr(jobs, name)(spark, odd))
    want = rows_of_duck(duck(odd), SQL[name])
    assert not diff(got, want), diff(got, want)
