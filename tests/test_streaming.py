"""Streaming jobs end equal to their batch counterparts whatever the batch split, order or replay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundflow.operators import ledger, reports
from fundflow.sources.storage import new_table_dir
from fundflow.sources.tables import current_actions, read_table
from fundflow.streaming.reports import StreamingReports
from tests.compare import spark_rows

LEDGER_COLS = ["award_id_fain", "obligations", "outlays", "unspent", "transaction_count"]


def splits(actions, how):
    """Batches of the stored rows: per delivery newest first, three uneven slices, or one batch replayed."""
    if how == "by_delivery_reversed":
        ids = sorted((r[0] for r in actions.select("delivery_id").distinct().collect()), reverse=True)
        return [actions.where(F.col("delivery_id") == i) for i in ids]
    if how == "slices":
        h = F.pmod(F.xxhash64("row_seq", "delivery_id"), F.lit(3))
        return [actions.where(h == k) for k in range(3)]
    if how == "replayed":
        return [actions, actions]
    raise ValueError(how)


@pytest.mark.parametrize("how", ["by_delivery_reversed", "slices", "replayed"])
def test_streaming_reports_equal_batch(spark, sf0001, how):
    actions = read_table(spark, sf0001, "award_actions")
    handler = StreamingReports(spark, new_table_dir(spark, "test_stream"), read_table(spark, sf0001, "deliveries"))
    for i, batch in enumerate(splits(actions, how)):
        handler.on_batch(batch, i)
    cur = current_actions(spark, sf0001)
    assert spark_rows(handler.series()) == spark_rows(reports.monthly_series(cur))
    totals = reports.summary_totals(cur).select(
        "total_transactions", "unique_awards", "net_obligations", "total_outlays"
    )
    assert spark_rows(handler.summary()) == spark_rows(totals)
    expected_ledger = ledger.award_ledger(cur).select(*LEDGER_COLS)
    assert spark_rows(handler.ledger().select(*LEDGER_COLS)) == spark_rows(expected_ledger)
    assert spark_rows(handler.ledger().select(*LEDGER_COLS)) == spark_rows(ledger.award_ledger(cur).select(*LEDGER_COLS))


def test_superseded_delivery_is_retracted(spark, sf0001):
    actions = read_table(spark, sf0001, "award_actions")
    deliveries = read_table(spark, sf0001, "deliveries")
    handler = StreamingReports(spark, new_table_dir(spark, "test_retract"), deliveries, ("series",))
    # Newest deliveries first, then the stale ones: the stale rows must not count.
    ids = [r[0] for r in actions.select("delivery_id").distinct().orderBy(F.col("delivery_id").desc()).collect()]
    for i, d in enumerate(ids):
        handler.on_batch(actions.where(F.col("delivery_id") == d), i)
    assert spark_rows(handler.series()) == spark_rows(reports.monthly_series(current_actions(spark, sf0001)))


def test_results_follow_the_delivery_log(spark, sf0001, emptied):
    actions = read_table(spark, sf0001, "award_actions")
    log = read_table(spark, sf0001, "deliveries")
    state = new_table_dir(spark, "test_log")
    # The rows land while half of the deliveries are not logged yet.
    StreamingReports(spark, state, log.where("delivery_id % 2 = 0")).on_batch(actions, 0)
    for root in (sf0001, emptied):
        handler = StreamingReports(spark, state, read_table(spark, root, "deliveries"))
        handler.catch_up()
        cur = current_actions(spark, root)
        assert spark_rows(handler.series()) == spark_rows(reports.monthly_series(cur))
        assert handler.summary().first().total_transactions == reports.summary_totals(cur).first().total_transactions
        assert spark_rows(handler.ledger().select(*LEDGER_COLS)) == spark_rows(ledger.award_ledger(cur).select(*LEDGER_COLS))


@pytest.mark.parametrize("product", ["ledger", "series", "totals"])
def test_files_do_not_multiply_with_deliveries(spark, product):
    # Made-up rows: each of 60 deliveries brings 10, spread over all tasks.
    rows = spark.sql(
        "select id % 60 delivery_id, id row_seq, concat('A', id) award_id_fain, date'2023-01-01' action_date, 2023 fiscal_year,"
        " 'f' source_file, 5.00BD federal_action_obligation, 1.00BD total_outlayed_amount_for_overall_award from range(0, 600, 1, 4)"
    )
    log = spark.sql(
        "select id delivery_id, concat('R', id) extract_request, 2023 fiscal_year, 'prime_transactions' download_type,"
        " 'finished' status, timestamp_ntz'2023-01-01 00:00:00' received_at from range(60)"
    )
    state = new_table_dir(spark, "test_files")
    handler = StreamingReports(spark, state, log, (product,))
    handler.on_batch(rows, 0)
    assert len(spark.read.parquet(f"{state}/rows").inputFiles()) < 60
    result = {"ledger": handler.ledger, "series": handler.series, "totals": handler.summary}[product]()
    assert result.count() == (600 if product == "ledger" else 1)


def test_award_alone_in_its_bucket_is_deleted(spark):
    # Made-up deliveries: the second replaces the only award by nothing.
    log = spark.createDataFrame(
        [(1, "R", 2023, "prime_transactions", "finished", "2023-01-01"), (2, "R", 2023, "prime_transactions", "finished", "2023-02-01")],
        "delivery_id long, extract_request string, fiscal_year int, download_type string, status string, received_at string",
    ).withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    rows = spark.sql(
        "select 1L delivery_id, 1L row_seq, 'A' award_id_fain, date'2023-01-01' action_date, 2023 fiscal_year, 'f' source_file,"
        " 5.00BD federal_action_obligation, 1.00BD total_outlayed_amount_for_overall_award"
    )
    state = new_table_dir(spark, "test_bucket")
    handler = StreamingReports(spark, state, log.where("delivery_id = 1"), ("ledger",))
    handler.on_batch(rows, 0)
    assert handler.ledger().count() == 1
    handler = StreamingReports(spark, state, log, ("ledger",))
    handler.catch_up()
    assert handler.ledger().count() == 0


def _land_by_delivery(df, path, ids):
    for i in ids:
        df.where(F.col("delivery_id") == i).coalesce(1).write.mode("append").parquet(path)
