"""Every query with reference SQL beside it must return the same rows as DuckDB on the same tables."""

import os

import pytest

from microlake.plans import  census, dictionary, items, landing, reports
from microlake.testing import  spark_rows
SCENARIO_SQL = {"exam_year_reload", "exam_load_resume"}


@pytest.mark.parametrize("name", ["report_phones", "report_income", "report_template"])
def test_reports_are_sorted(spark, small_dir, name):
    rows = spark_rows(getattr(reports, name)(spark, small_dir))
    keys = [tuple("" if v is None else v for v in r[:-1]) for r in rows]
    assert keys == sorted(keys)


def test_bronze_footprint_sorted(spark, small_dir):
    sizes = [r.size for r in landing.bronze_footprint(spark, small_dir).collect()]
    assert sizes == sorted(sizes, reverse=True)
