"""Audit jobs without reference SQL, checked against brute-force versions."""

from __future__ import annotations

import re
from fundflow.sources.tables import current_actions


def test_running_balance_split_path_equals_window(spark, sf0001):
    from fundflow.operators import awards
    from tests.compare import spark_rows

    cur = current_actions(spark, sf0001, columns=["award_id_fain", "action_date", "federal_action_obligation"]).repartition(3)
    plain = awards.award_running_balance(cur)
    # A bound of 2 rows sends every award with three or more actions through the split path.
    split = awards.award_running_balance(cur, hot_rows=2)
    assert spark_rows(split) == spark_rows(plain)
    many = {r[0] for r in cur.groupBy("award_id_fain").count().where("count > 2").collect() if r[0] is not None}
    assert many


def test_running_balance_of_one_hot_award_spans_partitions(spark):
    from pyspark.sql import functions as F

    from fundflow.operators import awards

    # One made-up award holding every row, with actions on 2,000 distinct days.
    n = 2000
    rows = spark.range(n).select(
        F.col("id").alias("row_seq"),
        F.lit(1).cast("long").alias("delivery_id"),
        F.lit("HOT").alias("award_id_fain"),
        F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")).alias("action_date"),
        (F.col("id") % 7 - 3).cast("decimal(18,2)").alias("federal_action_obligation"),
        F.col("id").alias("load_ord"),
    ).repartition(8)
    got = {r.row_seq: (r.action_number, r.running_obligation) for r in awards.award_running_balance(rows, hot_rows=100).collect()}
    total = 0
    for i in range(n):
        total += i % 7 - 3
        assert got[i] == (i + 1, total)
