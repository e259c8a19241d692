"""Award lifecycle operators: first obligation, status, cohorts, expiry and liquidation.

An award's *cohort* is the first fiscal year in which it has a positive
obligation. Outlays are cumulative per award, so they are never summed over an
award's rows here; an award takes either its latest reported outlay in load
order (``last``) or its largest (``max``).

All operators take current transaction rows carrying ``load_ord`` (see
``fundflow.sources.tables.current_actions``) and aggregate with one hash
aggregation per award; the cohort reports then aggregate the award rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.exprs import (
    ACTION_DATE,
    AWARD,
    END,
    FY,
    LOAD_ORD,
    OB,
    OL,
    as_of_literal,
    at_midnight,
    last_non_null,
    money,
    pct,
    sum0,
)
from fundflow.sources.storage import broadcast_if_small, checkpointed

COHORT = "initial_obligation_fy"
DEFAULT_AS_OF = "2025-10-01 00:00:00"


def award_rollup(rows: DataFrame, with_program: bool = False) -> DataFrame:
    """One row per non-null award with every award-level measure.

    Columns: ``award_id_fain, initial_obligation_fy, first_obligation_date,
    net_obligation, outlay_last, outlay_max, end_date`` and, with
    ``with_program``, the award's last non-null ``cfda_number``.
    """
    ob = F.col(OB)
    aggs = [
        F.min(F.when(ob > 0, F.col(FY))).alias(COHORT),
        F.min(F.when(ob > 0, F.col(ACTION_DATE))).alias("first_obligation_date"),
        sum0(ob).alias("net_obligation"),
        last_non_null(OL, LOAD_ORD).alias("outlay_last"),
        F.max(OL).alias("outlay_max"),
        last_non_null(END, LOAD_ORD).alias("end_date"),
    ]
    if with_program:
        aggs.append(last_non_null("cfda_number", LOAD_ORD).alias("cfda_number"))
    return rows.where(F.col(AWARD).isNotNull()).groupBy(AWARD).agg(*aggs)


def award_first_obligation(rows: DataFrame) -> DataFrame:
    """Each award's first fiscal year and earliest date with a positive obligation."""
    positive = rows.where((F.col(OB) > 0) & F.col(AWARD).isNotNull())
    return positive.groupBy(AWARD).agg(
        F.min(FY).cast("int").alias(COHORT),
        F.min(ACTION_DATE).alias("first_obligation_date"),
    )


def award_status(rows: DataFrame) -> DataFrame:
    """Per award: net obligation, outlay under the last and max policies, and current end date."""
    r = award_rollup(rows)
    return r.select(
        AWARD,
        money("net_obligation").alias("net_obligation"),
        money("outlay_last").alias("outlay_last"),
        money("outlay_max").alias("outlay_max"),
        F.col("end_date"),
    )


def award_lifecycle(rows: DataFrame, outlay_policy: str = "last", with_program: bool = False) -> DataFrame:
    """Awards with a first positive obligation, with cohort, net obligation, outlay and end date.

    ``outlay_policy`` is ``last`` (latest non-null in load order) or ``max``.
    """
    if outlay_policy not in ("last", "max"):
        raise ValueError(f"unknown outlay policy: {outlay_policy!r}")
    r = award_rollup(rows, with_program=with_program).where(F.col(COHORT).isNotNull())
    cols = [
        AWARD,
        F.col(COHORT).cast("int").alias(COHORT),
        "first_obligation_date",
        money("net_obligation").alias("net_obligation"),
        money(f"outlay_{outlay_policy}").alias("outlay"),
        "end_date",
    ]
    if with_program:
        cols.append("cfda_number")
    return r.select(*cols)


def _expiry_flags(lifecycle: DataFrame, as_of: str) -> DataFrame:
    end_ts = at_midnight("end_date")
    cutoff = as_of_literal(as_of)
    return lifecycle.withColumns(
        {
            "_expired": F.coalesce(end_ts < cutoff, F.lit(False)),
            "_active": F.coalesce(end_ts >= cutoff, F.lit(False)),
            "_outlay0": F.coalesce(F.col("outlay"), F.lit(0)),
        }
    )


def cohort_outlay_status(lifecycle: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per cohort: paid, expired and active money, with payout and unspent shares.

    An award is expired when its end date (at midnight) is before ``as_of`` and
    active otherwise; a null end date is neither, so the shares may total under
    100. Unspent shares are relative to all of the cohort's obligations and may
    be negative when outlays exceed obligations.
    """
    f = _expiry_flags(lifecycle, as_of)
    net, ol0 = F.col("net_obligation"), F.col("_outlay0")
    exp, act = F.col("_expired"), F.col("_active")
    g = f.groupBy(COHORT).agg(
        F.count(F.lit(1)).alias("total_awards"),
        sum0(net).alias("total_obligations"),
        sum0(ol0).alias("total_outlays"),
        F.count_if(exp).alias("expired_awards"),
        sum0(F.when(exp, net)).alias("expired_obligations"),
        sum0(F.when(exp, ol0)).alias("expired_outlays"),
        F.count_if(act).alias("active_awards"),
        sum0(F.when(act, net)).alias("active_obligations"),
        sum0(F.when(act, ol0)).alias("active_outlays"),
    )
    as_of_year = F.year(as_of_literal(as_of))
    return g.select(
        F.col(COHORT).cast("int").alias(COHORT),
        (as_of_year - F.col(COHORT)).cast("int").alias("years_elapsed"),
        "total_awards",
        money("total_obligations").alias("total_obligations"),
        money("total_outlays").alias("total_outlays"),
        pct("total_outlays", "total_obligations").alias("overall_outlay_rate"),
        "expired_awards",
        money("expired_obligations").alias("expired_obligations"),
        money("expired_outlays").alias("expired_outlays"),
        pct("expired_outlays", "expired_obligations").alias("expired_outlay_rate"),
        "active_awards",
        money("active_obligations").alias("active_obligations"),
        money("active_outlays").alias("active_outlays"),
        pct("active_outlays", "active_obligations").alias("active_outlay_rate"),
        pct("total_outlays", "total_obligations").alias("percent_outlayed"),
        pct(F.col("expired_obligations") - F.col("expired_outlays"), "total_obligations").alias("percent_expired_unspent"),
        pct(F.col("active_obligations") - F.col("active_outlays"), "total_obligations").alias("percent_active_unspent"),
    )


def cohort_outlay_status_by_program(lifecycle_with_program: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cohort payout status split by each award's programme code (null is its own group)."""
    f = _expiry_flags(lifecycle_with_program, as_of)
    g = f.groupBy("cfda_number", COHORT).agg(
        F.count(F.lit(1)).alias("total_awards"),
        sum0("net_obligation").alias("total_obligations"),
        sum0("_outlay0").alias("total_outlays"),
        F.count_if("_expired").alias("expired_awards"),
        F.count_if("_active").alias("active_awards"),
    )
    return g.select(
        "cfda_number",
        F.col(COHORT).cast("int").alias(COHORT),
        "total_awards",
        money("total_obligations").alias("total_obligations"),
        money("total_outlays").alias("total_outlays"),
        "expired_awards",
        "active_awards",
        pct("total_outlays", "total_obligations").alias("percent_outlayed"),
    )


def money_expiration(lifecycle_max: DataFrame) -> DataFrame:
    """Unspent money by cohort and the calendar year in which the awards end.

    Uses the ``max`` outlay policy; unspent is floored at 0 after summing.
    Awards without an end date drop out.
    """
    f = lifecycle_max.where(F.col("end_date").isNotNull())
    g = f.groupBy(
        F.col(COHORT).cast("int").alias("obligation_fy"),
        F.year("end_date").cast("int").alias("expiration_year"),
    ).agg(
        sum0("net_obligation").alias("ob"),
        sum0(F.coalesce(F.col("outlay"), F.lit(0))).alias("ol"),
        F.count(F.lit(1)).alias("awards_count"),
    )
    unspent = F.greatest(F.col("ob") - F.col("ol"), F.lit(0))
    return g.select(
        "obligation_fy",
        "expiration_year",
        money("ob").alias("total_obligations"),
        money("ol").alias("total_outlays"),
        money(unspent).alias("unspent_amount"),
        "awards_count",
        pct(unspent, "ob").alias("percent_unspent"),
    )


def liquidation_exposure(lifecycle_max: DataFrame, as_of: str = DEFAULT_AS_OF, years: int = 5) -> DataFrame:
    """Unspent money of expired awards by the year their liquidation period closes.

    The period closes ``years`` calendar years after the award's end year.
    Per award, unspent = net obligation - largest outlay, floored at 0.
    """
    expired = lifecycle_max.where(at_midnight("end_date") < as_of_literal(as_of))
    unspent = F.greatest(F.col("net_obligation") - F.coalesce(F.col("outlay"), F.lit(0)), F.lit(0))
    g = expired.withColumn("_unspent", unspent).groupBy(
        (F.year("end_date") + F.lit(years)).cast("int").alias("closing_year")
    ).agg(
        F.count(F.lit(1)).alias("awards"),
        sum0("_unspent").alias("unspent_amount"),
        F.count_if(F.col("_unspent") > 0).alias("awards_with_unspent"),
    )
    return g.select("closing_year", "awards", money("unspent_amount").alias("unspent_amount"), "awards_with_unspent")


def cohort_status_history(rows: DataFrame, first_year: int = 2018, last_year: int = 2025) -> DataFrame:
    """Cohort status as it stood at the end of each fiscal year, from extracts loaded by then.

    Snapshot ``Y`` sees rows with ``fiscal_year <= Y`` and judges expiry at
    1 October of calendar year ``Y``. Rows are first reduced to one row per
    (award, fiscal year); because load order starts with the fiscal year, the
    award's latest outlay and end date as of ``Y`` come from its latest year
    ``<= Y`` that has one. Each award-year row is then repeated once per later
    snapshot, which multiplies the small award-year table, not the raw rows.
    """
    ob = F.col(OB)
    per_year = rows.where(F.col(AWARD).isNotNull()).groupBy(AWARD, FY).agg(
        F.max(ob > 0).alias("_positive"),
        sum0(ob).alias("_net"),
        last_non_null(OL, LOAD_ORD).alias("_ol"),
        last_non_null(END, LOAD_ORD).alias("_end"),
    )
    snap = per_year.where(F.col(FY) <= last_year).withColumn(
        "snapshot_year", F.explode(F.sequence(F.greatest(F.col(FY), F.lit(first_year)), F.lit(last_year)))
    )
    per_award = snap.groupBy("snapshot_year", AWARD).agg(
        F.min(F.when(F.col("_positive"), F.col(FY))).alias(COHORT),
        sum0("_net").alias("net_obligation"),
        last_non_null("_ol", FY).alias("outlay"),
        last_non_null("_end", FY).alias("end_date"),
    ).where(F.col(COHORT).isNotNull())
    cutoff = F.make_timestamp_ntz(F.col("snapshot_year"), F.lit(10), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end_ts = at_midnight("end_date")
    g = per_award.groupBy("snapshot_year", COHORT).agg(
        F.count(F.lit(1)).alias("total_awards"),
        sum0("net_obligation").alias("total_obligations"),
        sum0(F.coalesce(F.col("outlay"), F.lit(0))).alias("total_outlays"),
        F.count_if(end_ts < cutoff).alias("expired_awards"),
        F.count_if(end_ts >= cutoff).alias("active_awards"),
    )
    return g.select(
        F.col("snapshot_year").cast("int").alias("snapshot_year"),
        F.col(COHORT).cast("int").alias(COHORT),
        "total_awards",
        money("total_obligations").alias("total_obligations"),
        money("total_outlays").alias("total_outlays"),
        "expired_awards",
        "active_awards",
    )


# A window over more rows than this for one award would load one task; such awards are split.
HOT_AWARD_ROWS = 5_000_000


def award_running_balance(rows: DataFrame, hot_rows: int = HOT_AWARD_ROWS) -> DataFrame:
    """Running net obligation of each award after each of its actions.

    Actions are ordered by action date (nulls last), then load order. Most
    awards go through one window per award. Awards with more than
    ``hot_rows`` actions (found with a map-side-combined count; there are at
    most ``rows / hot_rows`` of them, so the set is small and broadcast) are
    split instead: their rows are range-sorted across partitions, each
    partition computes running sums per award, and a tiny table of earlier
    partitions' totals per award supplies the carry-in.
    """
    r = rows.where(F.col(AWARD).isNotNull()).select(
        "delivery_id", "row_seq", AWARD, ACTION_DATE, F.coalesce(F.col(OB), F.lit(0)).alias("_ob"), LOAD_ORD
    )
    counts = r.groupBy(AWARD).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > hot_rows).select(AWARD)
    if hot.isEmpty():
        return _running_by_window(r)
    hot_ids = broadcast_if_small(checkpointed(hot))
    plain = _running_by_window(r.join(hot_ids, AWARD, "left_anti"))
    return plain.unionByName(_running_split(r.join(hot_ids, AWARD, "left_semi")))


def _order_within_award() -> list:
    return [F.col(ACTION_DATE).asc_nulls_last(), F.col(LOAD_ORD).asc()]


def _running_by_window(r: DataFrame) -> DataFrame:
    w = Window.partitionBy(AWARD).orderBy(*_order_within_award())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return r.select(
        "delivery_id",
        "row_seq",
        AWARD,
        F.row_number().over(w).cast("long").alias("action_number"),
        money(F.sum("_ob").over(running)).alias("running_obligation"),
    )


def _running_split(r: DataFrame) -> DataFrame:
    ordered = checkpointed(r.orderBy(F.col(AWARD).asc(), *_order_within_award()))
    tagged = ordered.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    local = Window.partitionBy("_pid", AWARD).orderBy("_mid")
    part = tagged.select(
        "delivery_id",
        "row_seq",
        AWARD,
        "_pid",
        F.row_number().over(local).alias("_n"),
        F.sum("_ob").over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_s"),
    )
    # One row per (partition, hot award): bounded by partitions plus hot awards.
    totals = tagged.groupBy("_pid", AWARD).agg(F.count(F.lit(1)).alias("_cnt"), F.sum("_ob").alias("_tot"))
    earlier = Window.partitionBy(AWARD).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        "_pid",
        AWARD,
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_carry_n"),
        F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_carry_s"),
    )
    out = part.join(F.broadcast(carry), ["_pid", AWARD])
    return out.select(
        "delivery_id",
        "row_seq",
        AWARD,
        (F.col("_n") + F.col("_carry_n")).cast("long").alias("action_number"),
        money(F.col("_s") + F.col("_carry_s")).alias("running_obligation"),
    )


def award_size_quantiles(lifecycle: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of award net obligation per cohort.

    ``percentile_approx`` keeps a bounded summary per cohort, so the error is
    at most ``1 / accuracy`` of the cohort's award count in rank.
    """
    q = F.percentile_approx("net_obligation", [0.5, 0.9, 0.99], accuracy)
    g = lifecycle.groupBy(COHORT).agg(q.alias("_q"))
    return g.select(
        F.col(COHORT).cast("int").alias(COHORT),
        money(F.col("_q")[0]).alias("p50"),
        money(F.col("_q")[1]).alias("p90"),
        money(F.col("_q")[2]).alias("p99"),
    )
