"""Dashboard reports over current transaction rows.

Headline totals, monthly, state and recipient summaries, year comparison,
deobligations, fiscal-month cycles and the transaction listing. Each is one
grouped aggregation (plus, for the cycles, a running window over at most twelve
month rows per year), so each costs one scan and one shuffle of partially
aggregated data.

Outlays here follow the ``row_sum`` policy of the dashboard: an award's
cumulative outlay is counted once per row, which overstates money paid; the
award-level reports in ``fundflow.operators.awards`` do not reconcile with
these figures by design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.exprs import (
    ACTION_DATE,
    AWARD,
    FY,
    LOAD_ORD,
    OB,
    OL,
    fiscal_month_num,
    money,
    month_abbrev,
    month_text,
    neg_sum,
    pct,
    pos_sum,
    rate_1dp,
    sum0,
)
from fundflow.operators.ordering import with_position
from fundflow.sources.storage import checkpointed


def classify_transactions(rows: DataFrame) -> DataFrame:
    """``transaction_type``: Obligation (> 0), Deobligation (< 0), else Zero, null amounts included."""
    ob = F.col(OB)
    label = F.when(ob > 0, F.lit("Obligation")).when(ob < 0, F.lit("Deobligation")).otherwise(F.lit("Zero"))
    return rows.withColumn("transaction_type", label)


def fiscal_calendar(rows: DataFrame) -> DataFrame:
    """Adds ``month`` (``yyyy-MM`` or ``NaT``), ``calendar_year``, ``fiscal_month_num``, ``fiscal_month_name``."""
    d = F.col(ACTION_DATE)
    return rows.withColumns(
        {
            "month": month_text(d),
            "calendar_year": F.year(d).cast("int"),
            "fiscal_month_num": fiscal_month_num(d),
            "fiscal_month_name": month_abbrev(d),
        }
    )


def summary_totals(rows: DataFrame) -> DataFrame:
    """One row of headline figures: transactions, awards, money, outlay rate, years and date range.

    A transaction is a row whose obligation is null or non-zero.
    """
    ob = F.col(OB)
    g = rows.agg(
        F.count_if(ob.isNull() | (ob != 0)).alias("total_transactions"),
        F.countDistinct(AWARD).alias("unique_awards"),
        pos_sum(ob).alias("total_obligated"),
        neg_sum(ob).alias("total_deobligated"),
        sum0(ob).alias("net_obligations"),
        sum0(OL).alias("total_outlays"),
        F.sort_array(F.collect_set(F.col(FY).cast("int"))).alias("fiscal_years"),
        F.min(ACTION_DATE).alias("first_date"),
        F.max(ACTION_DATE).alias("last_date"),
    )
    return g.select(
        "total_transactions",
        "unique_awards",
        money("total_obligated").alias("total_obligated"),
        money("total_deobligated").alias("total_deobligated"),
        money("net_obligations").alias("net_obligations"),
        money("total_outlays").alias("total_outlays"),
        pct("total_outlays", "net_obligations").alias("outlay_rate"),
        "fiscal_years",
        "first_date",
        "last_date",
    )


def _money_measures():
    ob = F.col(OB)
    return [
        pos_sum(ob).alias("obligations"),
        neg_sum(ob).alias("deobligations"),
        sum0(ob).alias("net_obligations"),
    ]


def _money_out(*names):
    return [money(n).alias(n) for n in names]


def monthly_series(rows: DataFrame) -> DataFrame:
    """Per calendar month of the action (``NaT`` for null dates): money, row count and outlays."""
    g = rows.groupBy(month_text(ACTION_DATE).alias("month")).agg(
        *_money_measures(),
        F.count(AWARD).alias("transaction_count"),
        sum0(OL).alias("outlays"),
    )
    return g.select(
        "month",
        *_money_out("obligations", "deobligations", "net_obligations"),
        "transaction_count",
        money("outlays").alias("outlays"),
    )


def state_summary(rows: DataFrame) -> DataFrame:
    """Per recipient state (exact text): money, distinct awards, outlays; states netting to 0 are left out."""
    g = rows.where(F.col("recipient_state_code").isNotNull()).groupBy("recipient_state_code").agg(
        *_money_measures(),
        F.countDistinct(AWARD).alias("unique_awards"),
        sum0(OL).alias("outlays"),
    )
    return g.where(F.col("net_obligations") != 0).select(
        "recipient_state_code",
        *_money_out("obligations", "deobligations", "net_obligations"),
        "unique_awards",
        money("outlays").alias("outlays"),
    )


def first_state_by_recipient(rows: DataFrame) -> DataFrame:
    """Each recipient name's first non-null state in load order.

    Rows are first reduced to one row per (name, state) with the smallest load
    key (a hash aggregation), so picking the state by key only touches that
    small table instead of forcing a sort-based aggregate over every row.
    """
    pairs = (
        rows.where(F.col("recipient_name").isNotNull() & F.col("recipient_state_code").isNotNull())
        .groupBy("recipient_name", "recipient_state_code")
        .agg(F.min(LOAD_ORD).alias("_k"))
    )
    return pairs.groupBy("recipient_name").agg(F.min_by("recipient_state_code", "_k").alias("recipient_state_code"))


def recipient_summary(rows: DataFrame) -> DataFrame:
    """Per recipient name as written: money, first state in load order, distinct awards, outlays."""
    g = rows.where(F.col("recipient_name").isNotNull()).groupBy("recipient_name").agg(
        *_money_measures(),
        F.countDistinct(AWARD).alias("unique_awards"),
        sum0(OL).alias("outlays"),
    )
    g = g.join(first_state_by_recipient(rows), "recipient_name", "left")
    return g.select(
        "recipient_name",
        *_money_out("obligations", "deobligations", "net_obligations"),
        "recipient_state_code",
        "unique_awards",
        money("outlays").alias("outlays"),
    )


def top_recipients(rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` recipients with the largest net obligations; ties go to the smaller name."""
    top = recipient_summary(rows).orderBy(F.col("net_obligations").desc(), F.col("recipient_name").asc()).limit(k)
    w = Window.orderBy(F.col("net_obligations").desc(), F.col("recipient_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *top.columns)


def year_comparison(rows: DataFrame) -> DataFrame:
    """Per fiscal year: awards, net obligations, outlays and rate; empty unless two or more years exist.

    The rate is not guarded: a negative net gives a negative rate, zero gives null.
    """
    g = rows.groupBy(FY).agg(
        F.countDistinct(AWARD).alias("unique_awards"),
        sum0(OB).alias("total_obligations"),
        sum0(OL).alias("total_outlays"),
    )
    # The grouped table has one row per year, so counting it in one window is cheap.
    g = g.withColumn("_years", F.count(F.lit(1)).over(Window.partitionBy()))
    return g.where(F.col("_years") > 1).select(
        F.col(FY).cast("int").alias(FY),
        "unique_awards",
        money("total_obligations").alias("total_obligations"),
        money("total_outlays").alias("total_outlays"),
        rate_1dp("total_outlays", "total_obligations", guarded=False).alias("outlay_rate"),
    )


def deobligation_by_year(rows: DataFrame) -> DataFrame:
    """Per fiscal year with a deobligation: amounts, rate and how many awards were hit.

    Distinct award counts treat a null id as one award.
    """
    ob = F.col(OB)
    award_key = F.struct(F.col(AWARD))
    g = rows.groupBy(FY).agg(
        F.abs(neg_sum(ob)).alias("total_deobligation_amount"),
        pos_sum(ob).alias("total_obligation_amount"),
        F.count_if(ob < 0).alias("deobligation_count"),
        F.countDistinct(F.when(ob < 0, award_key)).alias("awards_with_deobligations"),
        F.countDistinct(award_key).alias("total_awards"),
    )
    g = g.where(F.col("deobligation_count") > 0)
    return g.select(
        F.col(FY).cast("int").alias(FY),
        money("total_deobligation_amount").alias("total_deobligation_amount"),
        money("total_obligation_amount").alias("total_obligation_amount"),
        pct("total_deobligation_amount", "total_obligation_amount").alias("deobligation_rate"),
        "deobligation_count",
        "awards_with_deobligations",
        "total_awards",
        (F.col("awards_with_deobligations") / F.col("total_awards") * F.lit(100.0)).alias("percent_awards_deobligated"),
    )


def deobligation_by_month(rows: DataFrame) -> DataFrame:
    """Deobligations per fiscal year and calendar month: signed total, count and distinct awards."""
    neg = rows.where((F.col(OB) < 0) & F.col(ACTION_DATE).isNotNull())
    g = neg.groupBy(F.col(FY).cast("int").alias(FY), F.month(ACTION_DATE).cast("int").alias("month_num")).agg(
        F.sum(OB).alias("amount"),
        F.count(F.lit(1)).alias("deobligation_count"),
        F.countDistinct(AWARD).alias("awards"),
    )
    return g.select(FY, "month_num", money("amount").alias("amount"), "deobligation_count", "awards")


def fiscal_month_totals(rows: DataFrame) -> DataFrame:
    """Per fiscal year and fiscal month (October = 1): net obligations, outlays and action count."""
    dated = rows.where(F.col(ACTION_DATE).isNotNull())
    g = dated.groupBy(
        F.col(FY).cast("int").alias(FY),
        fiscal_month_num(ACTION_DATE).alias("fiscal_month_num"),
        month_abbrev(ACTION_DATE).alias("fiscal_month_name"),
    ).agg(
        sum0(OB).alias("net_obligations"),
        sum0(OL).alias("outlays"),
        F.count(AWARD).alias("transaction_count"),
    )
    return g.select(
        FY,
        "fiscal_month_num",
        "fiscal_month_name",
        money("net_obligations").alias("net_obligations"),
        money("outlays").alias("outlays"),
        "transaction_count",
    )


def cumulative_by_fiscal_month(rows: DataFrame) -> DataFrame:
    """Cumulative obligations and outlays through each fiscal month, restarting each fiscal year.

    Aggregates first, then runs the window over the at most twelve month rows
    of each year. The rate is rounded to one decimal, half to even, and is 0
    unless cumulative obligations are positive.
    """
    m = fiscal_month_totals(rows)
    w = Window.partitionBy(FY).orderBy("fiscal_month_num").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = m.select(
        FY,
        "fiscal_month_num",
        "fiscal_month_name",
        F.col("net_obligations").alias("monthly_obligations"),
        F.col("outlays").alias("monthly_outlays"),
        F.sum("net_obligations").over(w).alias("_cum_ob"),
        F.sum("outlays").over(w).alias("_cum_ol"),
    )
    return c.select(
        FY,
        "fiscal_month_num",
        "fiscal_month_name",
        "monthly_obligations",
        "monthly_outlays",
        money("_cum_ob").alias("cumulative_obligations"),
        money("_cum_ol").alias("cumulative_outlays"),
        rate_1dp("_cum_ol", "_cum_ob").alias("outlay_rate"),
    )


def outlay_progression(rows: DataFrame) -> DataFrame:
    """Per fiscal month: unweighted mean over years of the rounded cumulative rate, and obligations."""
    c = cumulative_by_fiscal_month(rows)
    g = c.groupBy("fiscal_month_num", "fiscal_month_name").agg(
        F.avg("outlay_rate").alias("avg_outlay_rate"),
        sum0("monthly_obligations").alias("total_obligations"),
    )
    return g.select(
        "fiscal_month_num",
        F.col("fiscal_month_name").alias("month"),
        "avg_outlay_rate",
        money("total_obligations").alias("total_obligations"),
    )


LISTING_COLUMNS = [
    AWARD,
    "recipient_name",
    "recipient_state_code",
    "recipient_city_name",
    ACTION_DATE,
    OB,
    "award_description",
    "awarding_sub_agency_name",
    FY,
    OL,
]


def transaction_listing(rows: DataFrame) -> DataFrame:
    """Every transaction, newest action first (null dates last, then latest load order), dates as ISO text.

    ``position`` is the 1-based place in that order, assigned with a
    distributed sort rather than a single-partition window.
    """
    listed = rows.select(*[c for c in LISTING_COLUMNS], LOAD_ORD)
    ranked = with_position(listed, [F.col(ACTION_DATE).desc_nulls_last(), F.col(LOAD_ORD).desc()])
    return ranked.select(
        "position",
        AWARD,
        "recipient_name",
        "recipient_state_code",
        "recipient_city_name",
        F.date_format(ACTION_DATE, "yyyy-MM-dd").alias(ACTION_DATE),
        OB,
        "award_description",
        "awarding_sub_agency_name",
        F.col(FY).cast("int").alias(FY),
        OL,
    )


def unusual_state_months(rows: DataFrame, limit: float = 6.0) -> DataFrame:
    """Each state's new obligations per month beside what is usual there at that time of year.

    On a log scale, a month is the median of its state's October-September year plus the state's
    median departure from that in months of the same name. What is left is measured in the state's
    median departure; beyond ``limit`` of these a month is unusual. Medians are not moved by the
    unusual months themselves. Months without a row count as 0, from the first to the last month
    of all states.
    """
    known = rows.where(F.col(ACTION_DATE).isNotNull() & F.col("recipient_state_code").isNotNull())
    state = F.upper(F.trim("recipient_state_code")).alias("state")
    sums = known.groupBy(state, F.trunc(ACTION_DATE, "month").alias("m")).agg(pos_sum(OB).alias("amount"))
    # From here on there is one row per state and month.
    sums = checkpointed(sums)
    span = sums.agg(F.min("m").alias("first"), F.max("m").alias("last"))
    months = sums.select("state").distinct().join(F.broadcast(span)).select(
        "state", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("m")
    )
    y = months.join(sums, ["state", "m"], "left").withColumn("amount", money(F.coalesce("amount", F.lit(0))))
    y = y.withColumn("y", F.log1p(F.col("amount").cast("double")))
    of_year = Window.partitionBy("state", F.year(F.add_months("m", 3)))
    y = y.withColumn("level", F.median("y").over(of_year))
    y = y.withColumn("season", F.median(F.col("y") - F.col("level")).over(Window.partitionBy("state", F.month("m"))))
    y = y.withColumn("rest", F.col("y") - F.col("level") - F.col("season"))
    y = y.withColumn("spread", F.median(F.abs("rest")).over(Window.partitionBy("state")))
    deviation = F.when(F.col("spread") >= 1e-9, F.col("rest") / F.col("spread"))
    return y.select(
        "state",
        F.date_format("m", "yyyy-MM").alias("month"),
        "amount",
        F.round(F.exp(F.col("level") + F.col("season")) - 1, 2).alias("usual_amount"),
        F.round(deviation, 2).alias("deviation"),
        F.coalesce(F.abs(deviation) > limit, F.lit(False)).alias("unusual"),
    )
