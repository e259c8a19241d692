"""Every job with reference SQL returns exactly what the SQL returns, at sf0.01."""

from __future__ import annotations

import pytest

from fundflow.plans import jobs
from fundflow.plans.reference import reference_names, reference_sql
from tests.compare import diff, duck, duck_rows, spark_rows


@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, sf001, name):
    check(spark, sf001, name)


@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    check(spark, odd, name)


def check(spark, root, name):
    job = getattr(jobs, name)
    df = job(spark, root)
    con = duck(root)
    cols, expected = duck_rows(con, reference_sql(name))
    assert df.columns == cols
    got = spark_rows(df)
    assert len(got) == len(expected), diff(got, expected)
    assert got == expected, diff(got, expected)
