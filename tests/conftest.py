"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("fundflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    sc = s.sparkContext
    if not (s.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def emptied(spark, sf0001) -> str:
    """Tables whose log ends with a made-up delivery that replaces a request's year by no rows at all."""
    from fundflow.sources.storage import new_table_dir
    from fundflow.sources.tables import newest_deliveries, read_table

    root = new_table_dir(spark, "test_emptied")
    log = read_table(spark, sf0001, "deliveries")
    actions = read_table(spark, sf0001, "award_actions")
    replaced = newest_deliveries(log).join(actions, "delivery_id", "left_semi").agg(F.max("delivery_id")).scalar()
    later = log.where(F.col("delivery_id") == replaced).withColumns(
        {"delivery_id": F.lit(10**9).cast("long"), "received_at": F.col("received_at") + F.expr("interval 1 day")}
    )
    log.unionByName(later).write.parquet(f"{root}/deliveries.parquet")
    actions.write.parquet(f"{root}/award_actions.parquet")
    return root


@pytest.fixture(scope="session")
def odd() -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path
