"""Loading yearly files with type drift, missing year columns and no files at all."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from fundflow.sources.storage import new_table_dir
from fundflow.sources.yearly import loaded_years, read_yearly_files


def test_drift_and_unlabelled_year(spark):
    root = new_table_dir(spark, "test_yearly")
    # Three made-up yearly files: a long amount, a double amount with an extra column, and no year column.
    spark.createDataFrame([("A", 2021, 100)], "award_id_fain string, fiscal_year int, federal_action_obligation long").write.parquet(
        os.path.join(root, "req_fy2021_transactions.parquet")
    )
    spark.createDataFrame([("B", 2022, 2.5, "x")], "award_id_fain string, fiscal_year int, federal_action_obligation double, extra string").write.parquet(
        os.path.join(root, "req_fy2022_transactions.parquet")
    )
    spark.createDataFrame([("C", 7)], "award_id_fain string, federal_action_obligation int").write.parquet(
        os.path.join(root, "x_fy2023_awards.parquet")
    )
    df = read_yearly_files(spark, os.path.join(root, "*.parquet"))
    assert dict(df.dtypes)["federal_action_obligation"] == "decimal(18,2)"
    got = {r.award_id_fain: (r.fiscal_year, r.federal_action_obligation, r.extra) for r in df.collect()}
    assert got == {"A": (2021, Decimal("100.00"), None), "B": (2022, Decimal("2.50"), "x"), "C": (2023, Decimal("7.00"), None)}
    assert [tuple(r) for r in loaded_years(df).collect()] == [(2021, 1), (2022, 1), (2023, 1)]


def test_no_files_is_an_error(spark):
    root = new_table_dir(spark, "test_yearly_empty")
    with pytest.raises(FileNotFoundError):
        read_yearly_files(spark, os.path.join(root, "*.parquet"))
