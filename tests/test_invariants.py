"""Invariants that hold between reports on the same current rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundflow.operators import awards, ledger, reports
from fundflow.sources.tables import current_actions


@pytest.fixture(scope="module")
def cur(spark, sf001):
    return current_actions(spark, sf001).cache()


def test_obligations_plus_deobligations_is_net(cur):
    for df in (reports.monthly_series(cur), reports.state_summary(cur), reports.recipient_summary(cur)):
        bad = df.where(F.col("obligations") + F.col("deobligations") != F.col("net_obligations"))
        assert bad.count() == 0


def test_monthly_nets_sum_to_headline_net(cur):
    total = reports.monthly_series(cur).agg(F.sum("net_obligations")).first()[0]
    assert total == reports.summary_totals(cur).first().net_obligations


def test_cohort_shares_total_100_without_null_end_dates(cur):
    life = awards.award_lifecycle(cur, "last").where(F.col("end_date").isNotNull())
    status = awards.cohort_outlay_status(life).where(F.col("total_obligations") > 0).collect()
    assert status
    for r in status:
        assert r.expired_awards + r.active_awards == r.total_awards
        share = r.percent_outlayed + r.percent_expired_unspent + r.percent_active_unspent
        assert share == pytest.approx(100.0, abs=1e-9)


def test_ledger_totals_reconcile_with_rows(cur):
    led = ledger.award_ledger(cur)
    got = led.agg(F.sum("obligations"), F.sum("transaction_count")).first()
    s = reports.summary_totals(cur).first()
    assert got[0] == s.net_obligations
    assert got[1] == cur.count()


def test_cohort_totals_equal_lifecycle_totals(cur):
    life = awards.award_lifecycle(cur, "last")
    a = life.agg(F.count("*"), F.sum("net_obligation")).first()
    b = awards.cohort_outlay_status(life).agg(F.sum("total_awards"), F.sum("total_obligations")).first()
    assert (a[0], a[1]) == (b[0], b[1])
