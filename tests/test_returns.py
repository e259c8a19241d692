"""The forecast of returned money ranks awards well and never looks ahead."""

from __future__ import annotations

from pyspark.sql import functions as F

from fundflow.operators import returns
from fundflow.plans import jobs
from fundflow.sources.tables import current_actions, read_table
from tests.compare import duck, duck_rows, norm

DAY, UNTIL, LEARN = "2023-10-01", "2025-10-01", "2021-10-01"


def ranked(rows) -> float:
    """How often an award that returned a quarter of its money is ranked above one that did not."""
    scored = [(r["expected_return"] / float(r["net_at_cut"]), 4 * r["returned_later"] >= r["net_at_cut"]) for r in rows]
    good, bad = ([s for s, y in scored if y is side] for side in (True, False))
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


def test_forecast_ranks_awards_and_reports_what_came_back(spark, sf001):
    rows = jobs.returned_money_forecast(spark, sf001).collect()
    assert len(rows) > 500 and ranked(rows) >= 0.75
    assert all(0 <= r["expected_return"] <= float(r["net_at_cut"]) for r in rows)
    sql = """
        WITH newest AS (
          SELECT arg_max(delivery_id, (received_at, delivery_id)) AS delivery_id FROM deliveries
          WHERE status = 'finished' AND download_type = 'prime_transactions' GROUP BY extract_request, fiscal_year
        ), r AS (SELECT DISTINCT a.* FROM award_actions a SEMI JOIN newest USING (delivery_id))
        SELECT award_id_fain,
          sum(CASE WHEN action_date < DATE '2023-10-01' THEN federal_action_obligation ELSE 0 END) AS net,
          sum(CASE WHEN action_date BETWEEN DATE '2023-10-01' AND DATE '2025-09-30' AND federal_action_obligation < 0
              THEN -federal_action_obligation ELSE 0 END) AS returned
        FROM r WHERE award_id_fain IS NOT NULL GROUP BY award_id_fain
        HAVING max(CASE WHEN action_date < DATE '2023-10-01' THEN period_of_performance_current_end_date END) >= DATE '2023-10-01'
          AND net > 0
    """
    _, expected = duck_rows(duck(sf001), sql)
    assert {tuple(norm(x) for x in r[:3]) for r in rows} == set(expected)


def test_later_rows_and_payments_have_no_influence(spark, sf0001):
    rows = current_actions(spark, sf0001, returns.COLUMNS, load_order=False)
    payments = read_table(spark, sf0001, "award_payments")
    known = returns.returned_money_forecast(rows, payments, DAY, UNTIL, LEARN)
    changed = returns.returned_money_forecast(
        rows.where(F.col("action_date") < DAY), payments.where(F.col("posted_at") < DAY), DAY, UNTIL, LEARN
    )

    def expected(df):
        return {r["award_id_fain"]: round(r["expected_return"], 6) for r in df.collect()}

    assert expected(known) == expected(changed) and len(expected(known)) > 50


def test_without_any_history_nothing_is_expected(spark, sf0001):
    rows = current_actions(spark, sf0001, returns.COLUMNS, load_order=False).where(F.col("action_date") >= "2022-10-01")
    payments = read_table(spark, sf0001, "award_payments").limit(0)
    got = returns.returned_money_forecast(rows, payments, DAY, UNTIL, LEARN).collect()
    assert got and all(r["expected_return"] == 0 for r in got)
