"""Forecast of money that running awards will return, learned from how long awards wait for their first payment.

Troubled projects draw their money late or never. At any day an award has either been paid for the
first time, after some part of its period, or is still waiting. The share of money that awards of
each kind returned after an earlier day is known by now, and is expected of awards of the same
kind from today on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.functions.exprs import ACTION_DATE, AWARD, END, OB, money, sum0

START = "period_of_performance_start_date"
COLUMNS = [AWARD, OB, ACTION_DATE, START, END]
# Waits are told apart by twentieths of the award's period; this kind is still unpaid.
STEPS = 20
UNPAID = -1
# Each kind's share is drawn towards that of all awards as if by so many awards.
PRIOR = 5


def first_payments(payments: DataFrame, day: str) -> DataFrame:
    """``award_id_fain, first_paid``: each award's first payment, by what had been reported before ``day``."""
    known = payments.where(F.col("posted_at") < F.lit(day).cast("timestamp_ntz"))
    last = known.groupBy("payment_id").agg(F.max(F.struct("revision", AWARD, "payment_date", "amount")).alias("p"))
    paid = last.where((F.col("p.amount") > 0) & F.col(f"p.{AWARD}").isNotNull())
    return paid.groupBy(F.col(f"p.{AWARD}").alias(AWARD)).agg(F.min("p.payment_date").alias("first_paid"))


def running_awards(rows: DataFrame, payments: DataFrame, day: str, until: str) -> DataFrame:
    """``award_id_fain, net_at_cut, returned_later, kind`` of the awards that run on ``day`` with money left to return.

    ``returned_later`` is what was deobligated from ``day`` to ``until``, the latter excluded;
    everything else depends on earlier rows only.
    """
    date, start = F.col(ACTION_DATE), F.lit(day).cast("date")
    past = date < start

    def before(c: str) -> Column:
        return F.when(past, F.col(c))

    later = (date >= start) & (date < F.lit(until).cast("date")) & (F.col(OB) < 0)
    awards = rows.where(F.col(AWARD).isNotNull()).groupBy(AWARD).agg(
        money(sum0(before(OB))).alias("net_at_cut"),
        money(-sum0(F.when(later, F.col(OB)))).alias("returned_later"),
        F.coalesce(F.min(before(START)), F.min(before(ACTION_DATE))).alias("start"),
        F.max(before(END)).alias("end"),
    )
    running = awards.where((F.col("end") >= start) & (F.col("net_at_cut") > 0))
    waited = F.datediff("first_paid", "start") / F.greatest(F.datediff("end", "start"), F.lit(1))
    kind = F.when(F.col("first_paid").isNull(), UNPAID).otherwise(F.floor(F.greatest(F.least(waited, F.lit(1.0)), F.lit(0.0)) * STEPS))
    return running.join(first_payments(payments, day), AWARD, "left").select(
        AWARD, "net_at_cut", "returned_later", kind.cast("int").alias("kind")
    )


def returned_shares(awards: DataFrame) -> DataFrame:
    """``kind, expected_share``: the share of their money that awards of each kind returned. One row for every kind."""
    share = F.least(F.col("returned_later") / F.col("net_at_cut"), F.lit(1)).cast("double")
    kinds = awards.groupBy("kind").agg(F.sum(share).alias("shares"), F.count("*").alias("awards"))
    every = awards.sparkSession.range(UNPAID, STEPS + 1).select(F.col("id").cast("int").alias("kind"))
    total = kinds.agg(F.coalesce(F.try_divide(F.sum("shares"), F.sum("awards")), F.lit(0.0)).alias("usual"))
    filled = every.join(F.broadcast(kinds), "kind", "left").join(F.broadcast(total))  # one row of totals
    seen = [F.coalesce(c, F.lit(0)) for c in ("shares", "awards")]
    return filled.select("kind", ((seen[0] + PRIOR * F.col("usual")) / (seen[1] + PRIOR)).alias("expected_share"))


def returned_money_forecast(rows: DataFrame, payments: DataFrame, day: str, until: str, learn_from: str) -> DataFrame:
    """What each award running on ``day`` is expected to return by ``until``, beside what it did return.

    Shares are learned from the awards that ran on ``learn_from`` and what they returned by
    ``day``, so nothing that happened or was reported from ``day`` on has any influence.
    """
    shares = returned_shares(running_awards(rows, payments, learn_from, day))
    expected = F.col("net_at_cut").cast("double") * F.col("expected_share")
    return running_awards(rows, payments, day, until).join(F.broadcast(shares), "kind").select(
        AWARD, "net_at_cut", "returned_later", expected.alias("expected_return")
    )
