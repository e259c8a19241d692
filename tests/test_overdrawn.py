"""The list of overdrawn awards ends the same however payments arrive."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fundflow.plans.reference import reference_sql
from fundflow.sources.storage import new_table_dir
from fundflow.sources.tables import current_actions, read_table
from fundflow.streaming.overdrawn import OverdrawnAwards, changes
from tests.compare import duck, duck_rows, spark_rows

PAYMENT = "payment_id long, revision int, award_id_fain string, amount decimal(18,2)"


def watch(spark, state, rows, folder):
    """A stream over a folder that takes one file at a time, as a process of its own would start it."""
    schema = spark.read.parquet(folder).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    return OverdrawnAwards(spark, state, rows).run(stream)


def test_shuffled_and_restarted_stream_equals_batch(spark, sf0001):
    payments = read_table(spark, sf0001, "award_payments")
    rows = current_actions(spark, sf0001, ["award_id_fain", "federal_action_obligation"], load_order=False)
    folder, state = new_table_dir(spark, "test_payments"), new_table_dir(spark, "test_overdrawn")
    part = F.pmod(F.xxhash64("payment_id", "revision", F.lit(1)), F.lit(4))
    for k in (2, 0):
        payments.where(part == k).coalesce(1).write.mode("append").parquet(folder)
    watch(spark, state, rows, folder)
    for k in (3, 1, 3):  # the last one arrives twice
        payments.where(part == k).coalesce(1).write.mode("append").parquet(folder)
    got = watch(spark, state, rows, folder)
    _, expected = duck_rows(duck(sf0001), reference_sql("streaming_overdrawn_awards"))
    assert expected and spark_rows(got) == expected
    assert spark_rows(watch(spark, state, rows, folder)) == expected


@pytest.mark.parametrize("seed", range(2))
def test_revisions_raise_move_and_clear_alerts(spark, seed):
    rows = spark.createDataFrame([("a", 100), ("b", 50), ("c", -5), ("d", None), (None, 1)], "award_id_fain string, federal_action_obligation int")
    payments = [(1, 1, "a", 150), (1, 2, "a", 90), (2, 1, "a", 30), (2, 3, "b", 60), (2, 2, None, 7), (3, 1, "d", None), (4, 1, "x", 9), (5, 1, None, 9)]
    random.Random(seed).shuffle(payments)
    folder, state = new_table_dir(spark, "test_payments"), new_table_dir(spark, "test_overdrawn")
    for part in (payments[:4], payments[4:]):
        frame = spark.createDataFrame(part, PAYMENT.replace("decimal(18,2)", "int")).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
        frame.coalesce(1).write.mode("append").parquet(folder)
    got = {r["award_id_fain"]: float(r["excess"]) for r in watch(spark, state, rows, folder).collect()}
    assert got == {"b": 10, "c": 5}


def test_a_batch_that_runs_again_counts_once(spark):
    rows = spark.createDataFrame([("a", 1)], "award_id_fain string, federal_action_obligation int")
    handler = OverdrawnAwards(spark, new_table_dir(spark, "test_overdrawn"), rows)
    batches = [spark.createDataFrame([("a", cents)], "award_id_fain string, cents long") for cents in (300, 200)]
    for number in (0, 0, 1, 1):
        handler.on_batch(batches[number], number)
    assert [float(r["paid"]) for r in spark.read.parquet(handler.alerts_path).collect()] == [5]


def test_changes_of_all_payments_come_from_one_aggregation(spark):
    # Made-up revisions: payment 1 moves from a to b in batch 1, payment 2 gets an older one, payment 3 is new.
    known = [(1, 1, "a", 5, 0), (1, 2, "b", 7, 1), (2, 3, "a", 4, 0), (2, 1, "c", 9, 1), (3, 1, "c", 1, 1)]
    found = changes(spark.createDataFrame(known, "payment_id long, revision int, award_id_fain string, cents long, batch long"), 1)
    assert sorted(tuple(r) for r in found.where("cents is not null").collect()) == [("a", -5), ("b", 7), ("c", 1)]
    assert "Pandas" not in found._jdf.queryExecution().toString()
