"""Awards over time: end-date history, age of unspent money, and overlapping awards for one project."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.exprs import ACTION_DATE, AWARD, END, FY, LOAD_ORD, OB, OL, money, sum0

START, UEI, DESCRIPTION, OFFICE = (
    "period_of_performance_start_date",
    "recipient_uei",
    "award_description",
    "awarding_sub_agency_name",
)


def award_end_date_history(rows: DataFrame) -> DataFrame:
    """One row for each time an award's end date changed, with the days between which it held."""
    known = rows.where(F.col(AWARD).isNotNull() & F.col(ACTION_DATE).isNotNull() & F.col(END).isNotNull())
    w = Window.partitionBy(AWARD).orderBy(ACTION_DATE, LOAD_ORD)
    before = F.lag(END).over(w)
    changes = known.select(AWARD, ACTION_DATE, LOAD_ORD, END, before.alias("before")).where(
        F.col("before").isNull() | (F.col("before") != F.col(END))
    )
    return changes.select(
        AWARD,
        F.row_number().over(w).alias("version"),
        F.col(END).alias("end_date"),
        F.col(ACTION_DATE).alias("valid_from"),
        F.lead(ACTION_DATE).over(w).alias("valid_to"),
        F.datediff(END, "before").alias("moved_days"),
    )


def unspent_money_by_age(rows: DataFrame) -> DataFrame:
    """Unspent money by awarding office and the fiscal year in which it was obligated.

    An award spends its oldest money first, so what is left lies on its newest obligations.
    """
    award = Window.partitionBy(AWARD)
    unspent = F.coalesce(F.sum(OB).over(award), F.lit(0)) - F.coalesce(F.max(OL).over(award), F.lit(0))
    newer = award.orderBy(F.col(ACTION_DATE).desc_nulls_last(), F.col(LOAD_ORD).desc()).rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum(F.when(F.col(OB) > 0, F.col(OB))).over(newer), F.lit(0))
    placed = rows.where(F.col(AWARD).isNotNull()).select(
        OFFICE, F.col(FY).cast("int").alias(FY), AWARD, OB, F.least(F.col(OB), unspent - taken).alias("left")
    )
    return (
        placed.where((F.col(OB) > 0) & (F.col("left") > 0))
        .groupBy(OFFICE, FY)
        .agg(money(F.sum("left")).alias("unspent_amount"), F.countDistinct(AWARD).alias("awards"))
    )


def repeat_funding_groups(rows: DataFrame) -> DataFrame:
    """Recipients with two or more awards running on one day for the same described project.

    Descriptions are compared without regard to case and white space. The number of awards
    running on a day is a running sum over the days on which one begins or has ended.
    """
    project = F.trim(F.regexp_replace(F.upper(DESCRIPTION), r"(?U)\s+", " "))
    awards = (
        rows.where(F.col(UEI).isNotNull() & F.col(AWARD).isNotNull())
        .select(UEI, project.alias("project"), AWARD, START, END, OB)
        .where(F.col("project") != "")
        .groupBy(UEI, "project", AWARD)
        .agg(F.min(START).alias("start"), F.max(END).alias("end"), sum0(OB).alias("net"))
    )
    runs = F.coalesce(F.col("start") <= F.col("end"), F.lit(False)).cast("int")
    begins = F.struct(F.col("start").alias("day"), runs.alias("change"), F.lit(1).alias("awards"), F.col("net").alias("net"))
    ended = F.struct(F.date_add("end", 1).alias("day"), (-runs).alias("change"), F.lit(0).alias("awards"), (F.col("net") * 0).alias("net"))
    group = Window.partitionBy(UEI, "project")
    days = awards.select(UEI, "project", F.inline(F.array(begins, ended)))
    running = days.withColumn("running", F.sum("change").over(group.orderBy("day")))
    return (
        running.groupBy(UEI, "project")
        .agg(
            F.sum("awards").alias("awards"),
            F.max("running").alias("most_at_once"),
            money(F.sum("net")).alias("net_obligation"),
        )
        .where("most_at_once >= 2")
    )
