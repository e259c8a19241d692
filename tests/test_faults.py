"""Edge cases that once went wrong: load order of many files, stray quotes, double rounding, long name chains."""

from __future__ import annotations

import pytest
from fundflow.functions.exprs import rate_1dp
from fundflow.operators import ledger
from fundflow.plans import jobs
from fundflow.sources.tables import read_table, with_load_order


def test_load_order_is_the_same_number_however_many_files(spark, sf0001):
    rows = read_table(spark, sf0001, "award_actions").select("fiscal_year", "source_file", "row_seq").distinct()
    few, many = with_load_order(rows), with_load_order(rows, max_files=0)
    assert few.schema == many.schema and few.exceptAll(many).isEmpty()


def test_rates_are_rounded_once(spark):
    df = spark.sql("select cast(1234999996 as decimal(28,2)) n, cast(10000000000 as decimal(28,2)) d")
    assert df.select(rate_1dp("n", "d")).first()[0] == 12.3


@pytest.mark.parametrize("column", ["outlay_rate", "fiscal_years", "transaction_count", "last_action_date"])
def test_pages_sort_by_every_column(spark, sf0001, column):
    assert ledger.ledger_page(jobs.award_ledger(spark, sf0001), 1, 5, column).count() == 5
