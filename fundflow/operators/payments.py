"""Dated payments beside obligations: the monthly cash view, and how long money waits to be paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.exprs import ACTION_DATE, AWARD, FY, LOAD_ORD, OB, money, sum0


def current_payments(payments: DataFrame) -> DataFrame:
    """``award_id_fain, payment_date, amount`` of each payment as last corrected, stored copies once."""
    last = payments.groupBy("payment_id").agg(F.max(F.struct("revision", AWARD, "payment_date", "amount")).alias("p"))
    return last.select(f"p.{AWARD}", "p.payment_date", "p.amount")


def month_end_open_balance(rows: DataFrame, payments: DataFrame) -> DataFrame:
    """Money obligated and paid in each calendar month, and what is open at its end.

    ``payments`` are current payments; those to awards without any row are left out, as are
    rows and payments without a date. Months without either appear between the first and the last.
    """
    awards = rows.select(AWARD).distinct()
    obligated = rows.select(F.trunc(ACTION_DATE, "month").alias("m"), F.col(OB).alias("obligated"), F.lit(None).alias("paid"))
    paid = payments.join(awards, AWARD, "left_semi").select(
        F.trunc("payment_date", "month").alias("m"), F.lit(None).alias("obligated"), F.col("amount").alias("paid")
    )
    sums = (
        obligated.unionByName(paid)
        .where(F.col("m").isNotNull())
        .groupBy("m")
        .agg(sum0("obligated").alias("obligated"), sum0("paid").alias("paid"))
    )
    # From here on there is one row a month. Each row also fills the months up to the next one.
    w = Window.orderBy("m")
    following = F.coalesce(F.add_months(F.lead("m").over(w), -1), F.col("m"))
    open_balance = F.sum(F.col("obligated") - F.col("paid")).over(w)
    months = sums.select("*", open_balance.alias("open_balance"), following.alias("upto")).withColumn(
        "month", F.explode(F.sequence("m", "upto", F.expr("interval 1 month")))
    )
    moved = F.col("month") == F.col("m")
    return months.select(
        F.date_format("month", "yyyy-MM").alias("month"),
        *[money(F.when(moved, F.col(c)).otherwise(0)).alias(c) for c in ("obligated", "paid")],
        money("open_balance").alias("open_balance"),
    )


def obligation_payment_lag(rows: DataFrame, payments: DataFrame, soon: int = 365) -> DataFrame:
    """How long obligated money waits to be paid, per fiscal year of the obligation.

    Within an award, payments settle obligations cent by cent, oldest first. Lay both sides out
    as stretches of one line of money: each place where an obligation or a payment begins starts
    a piece that one obligation and one payment share, up to where the shorter side ends.
    """
    owed = rows.where(F.col(OB) > 0).select(
        AWARD, F.lit(0).alias("side"), F.col(ACTION_DATE).alias("date"), F.col(LOAD_ORD).alias("ord"), F.col(OB).alias("amount"), FY
    )
    paid = payments.where(F.col("amount") > 0).select(
        AWARD, F.lit(1).alias("side"), F.col("payment_date").alias("date"), F.lit(0).alias("ord"), "amount", F.lit(None).alias(FY)
    )
    both = owed.unionByName(paid).where(F.col(AWARD).isNotNull() & F.col("date").isNotNull())

    award = Window.partitionBy(AWARD)
    earlier = award.orderBy("side", "date", "ord").rowsBetween(Window.unboundedPreceding, -1)
    of = [F.when(F.col("side") == side, F.col("amount")) for side in (0, 1)]
    begin = F.when(F.col("side") == 0, sum0_over(of[0], earlier)).otherwise(sum0_over(of[1], earlier))
    shorter = F.least(*[sum0_over(amount, award) for amount in of])
    line = both.select("*", begin.alias("begin"), shorter.alias("limit"))

    along = award.orderBy("begin", "side", "date", "ord")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def latest(column: str, side: int):
        return F.last(F.when(F.col("side") == side, F.col(column)), ignorenulls=True).over(so_far)

    end = F.least(F.coalesce(F.lead("begin").over(along), F.col("limit")), F.col("limit"))
    pieces = line.select(
        latest(FY, 0).alias(FY),
        F.datediff(latest("date", 1), latest("date", 0)).alias("days"),
        F.greatest(end - F.col("begin"), F.lit(0)).alias("settled"),
        of[0].alias("obligated"),
    )
    weighted = F.sum(F.col("settled") * F.col("days")).cast("double")
    return (
        pieces.where(F.col(FY).isNotNull())
        .groupBy(F.col(FY).cast("int").alias(FY))
        .agg(
            money(sum0("obligated")).alias("obligated"),
            money(sum0("settled")).alias("settled"),
            money(sum0(F.when(F.col("days") <= soon, F.col("settled")))).alias("settled_within_year"),
            F.try_divide(weighted, F.sum("settled").cast("double")).alias("avg_days"),
        )
    )


def sum0_over(amount, window):
    """A windowed sum that is 0 over no rows."""
    return F.coalesce(F.sum(amount).over(window), F.lit(0))
