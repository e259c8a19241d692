"""Load profiles: what the ingest job prints after loading the yearly extracts.

Row counts and totals per fiscal year, top-k lists of recipients, states and
programme codes, and a one-row profile of the loaded data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.exprs import ACTION_DATE, AWARD, FY, OB, OL, money, sum0


class NoYearlyDataError(RuntimeError):
    """Raised when no stored yearly transaction data exists."""


def load_yearly_tables(rows: DataFrame) -> DataFrame:
    """Fiscal years present with their row and delivery counts; an error when there is no data."""
    if rows.isEmpty():
        raise NoYearlyDataError("no yearly transaction data: award_actions holds no current rows")
    return rows.groupBy(F.col(FY).cast("int").alias(FY)).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("delivery_id").alias("deliveries")
    )


def dataset_profile(rows: DataFrame, column_count: int) -> DataFrame:
    """One row: rows, columns, total obligations, distinct awards and the action-date range."""
    g = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        sum0(OB).alias("total_obligations"),
        F.countDistinct(AWARD).alias("unique_awards"),
        F.min(ACTION_DATE).alias("first_date"),
        F.max(ACTION_DATE).alias("last_date"),
    )
    return g.select(
        "rows",
        F.lit(column_count).cast("int").alias("columns"),
        money("total_obligations").alias("total_obligations"),
        "unique_awards",
        "first_date",
        "last_date",
    )


def year_totals(rows: DataFrame, candidates: tuple[str, ...] = (OB, "total_obligated_amount", "award_amount")) -> DataFrame:
    """Per fiscal year: rows and the total of the first candidate obligation column whose sum is positive."""
    present = [c for c in candidates if c in rows.columns]
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.sum(c).alias(f"_s{i}") for i, c in enumerate(present)]
    g = rows.groupBy(F.col(FY).cast("int").alias(FY)).agg(*aggs)
    picks = [F.when(F.col(f"_s{i}") > 0, F.col(f"_s{i}")) for i in range(len(present))]
    total = F.coalesce(*picks) if len(picks) > 1 else (picks[0] if picks else F.lit(None))
    return g.select(FY, "rows", money(total).alias("total"))


def year_outlay_rates(rows: DataFrame) -> DataFrame:
    """Per fiscal year with positive obligations: obligated, outlayed (each row counted) and the rate."""
    g = rows.groupBy(F.col(FY).cast("int").alias(FY)).agg(sum0(OB).alias("ob"), sum0(OL).alias("ol"))
    return g.where(F.col("ob") > 0).select(
        FY,
        money("ob").alias("obligated"),
        money("ol").alias("outlayed"),
        (F.col("ol").cast("double") / F.col("ob").cast("double") * F.lit(100.0)).alias("rate"),
    )


def extract_load_profile(rows: DataFrame) -> DataFrame:
    """Per fiscal year and overall (``fiscal_year`` null): rows, obligated, outlayed and the outlay rate."""
    g = rows.rollup(F.col(FY).cast("int").alias(FY)).agg(
        F.count(F.lit(1)).alias("rows"), sum0(OB).alias("ob"), sum0(OL).alias("ol")
    )
    return g.select(
        FY,
        "rows",
        money("ob").alias("total_obligated"),
        money("ol").alias("total_outlayed"),
        F.when(F.col("ob") > 0, F.col("ol").cast("double") / F.col("ob").cast("double") * F.lit(100.0)).alias("outlay_rate"),
    )


def _ranked_top(g: DataFrame, value: str, key: str, k: int) -> DataFrame:
    order = [F.col(value).desc(), F.col(key).asc()]
    top = g.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *top.columns)


def top_recipients_profile(rows: DataFrame, k: int = 10, name_chars: int = 50) -> DataFrame:
    """The ``k`` recipients with the largest summed obligations; names cut after ranking."""
    g = rows.where(F.col("recipient_name").isNotNull()).groupBy("recipient_name").agg(sum0(OB).alias("total"))
    top = _ranked_top(g, "total", "recipient_name", k)
    return top.select("rank", F.substring("recipient_name", 1, name_chars).alias("name"), money("total").alias("total"))


def top_states(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` recipient states with the largest summed obligations."""
    g = rows.where(F.col("recipient_state_code").isNotNull()).groupBy("recipient_state_code").agg(sum0(OB).alias("total"))
    top = _ranked_top(g, "total", "recipient_state_code", k)
    return top.select("rank", "recipient_state_code", money("total").alias("total"))


def top_program_codes(rows: DataFrame, k: int = 20, contains: str = "10.") -> DataFrame:
    """Diagnostic for an empty programme filter: the ``k`` most frequent codes, then those containing ``contains``."""
    g = rows.where(F.col("cfda_number").isNotNull()).groupBy("cfda_number").agg(F.count(F.lit(1)).alias("rows"))
    top = _ranked_top(g, "rows", "cfda_number", k)
    return top.where(F.col("cfda_number").contains(contains)).select("rank", "cfda_number", "rows")
