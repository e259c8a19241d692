"""The per-award ledger behind the award lookup, and its search, filter, sort and paging.

The ledger is one aggregation per award id; all null ids form one award.
Its outlay is the outlay of the award's earliest row that has one (earliest
action date, null dates first, then load order), and its recipient, place and
office come from the award's latest row even when those values are null there.
Filters run after the rollup, so an award's totals always span all its years.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.exprs import (
    ACTION_DATE,
    AWARD,
    FY,
    LOAD_ORD,
    OB,
    OL,
    currency_text,
    date_then_load_key,
    money,
    pct,
    percent_text,
    place_text,
    sum0,
    years_text,
)
from fundflow.operators.ordering import with_position

BRIEF_COLUMNS = [
    AWARD,
    "recipient_name",
    "recipient_city_name",
    "recipient_state_code",
    "obligations",
    "outlays",
    "unspent",
]


def award_ledger(rows: DataFrame, **counts: Column) -> DataFrame:
    """Roll current rows up to one row per award id (null ids together).

    Each of ``counts`` adds a column: the number of the award's rows for which it is true.
    """
    # Rows ordered by action date (null dates first), then load order: the
    # smallest key is the earliest row and the greatest key the latest one.
    key = date_then_load_key(ACTION_DATE, LOAD_ORD, nulls_first=True)
    ol = F.col(OL)
    g = rows.groupBy(AWARD).agg(
        F.max_by("recipient_name", key).alias("recipient_name"),
        F.max_by("recipient_city_name", key).alias("recipient_city_name"),
        F.max_by("recipient_state_code", key).alias("recipient_state_code"),
        F.max_by("awarding_sub_agency_name", key).alias("awarding_sub_agency_name"),
        sum0(OB).alias("_ob"),
        F.min_by(ol, F.when(ol.isNotNull(), key)).alias("_ol"),
        F.sort_array(F.collect_set(F.col(FY).cast("int"))).alias("fiscal_years"),
        F.min(ACTION_DATE).alias("first_action_date"),
        F.max(ACTION_DATE).alias("last_action_date"),
        F.count(F.lit(1)).alias("transaction_count"),
        *[F.count_if(c).alias(name) for name, c in counts.items()],
    )
    obligations = money("_ob")
    outlays = money(F.coalesce(F.col("_ol"), F.lit(0)))
    return g.select(
        AWARD,
        "recipient_name",
        "recipient_city_name",
        "recipient_state_code",
        obligations.alias("obligations"),
        outlays.alias("outlays"),
        money(obligations - outlays).alias("unspent"),
        "awarding_sub_agency_name",
        "fiscal_years",
        years_text("fiscal_years").alias("fiscal_years_text"),
        "first_action_date",
        "last_action_date",
        "transaction_count",
        pct(outlays, obligations).alias("outlay_rate"),
        *counts,
    )


def awards_per_fiscal_year(rows: DataFrame) -> DataFrame:
    """Distinct awards with actions in each fiscal year; all null ids count as one award."""
    g = rows.groupBy(F.col(FY).cast("int").alias(FY)).agg(F.countDistinct(F.struct(AWARD)).alias("awards"))
    return g


def facet_values(ledger: DataFrame) -> DataFrame:
    """Filter choices: distinct ledger states (null kept) and fiscal years, as ``(facet, value)``."""
    states = ledger.select(F.lit("state").alias("facet"), F.col("recipient_state_code").alias("value")).distinct()
    years = (
        ledger.select(F.explode("fiscal_years").alias("y"))
        .distinct()
        .select(F.lit("fiscal_year").alias("facet"), F.col("y").cast("string").alias("value"))
    )
    return states.unionByName(years)


def filter_choice_counts(ledger: DataFrame, states: list[str], years: list[int], status: str) -> DataFrame:
    """For each filter choice, how many awards it would leave under the other filters in force.

    Returns ``facet, value, awards`` for every state (null kept), fiscal year and spending status
    that an award has. A facet's own filter does not narrow its choices; an empty list or
    status is no constraint. Each award is read once and counts towards its own few choices.
    """
    spent = F.when(F.col("unspent") > 0, "unspent").otherwise("fullyspent")
    wanted = F.array(*[F.lit(int(y)) for y in years]).cast("array<int>")
    passes = {
        "state": F.coalesce(F.col("recipient_state_code").isin(list(states)), F.lit(False)) if states else F.lit(True),
        "fiscal_year": F.coalesce(F.arrays_overlap("fiscal_years", wanted), F.lit(False)) if years else F.lit(True),
        "status": spent == status if status else F.lit(True),
    }
    values = {
        "state": F.array("recipient_state_code"),
        "fiscal_year": F.col("fiscal_years").cast("array<string>"),
        "status": F.array(spent),
    }

    def choices(facet: str) -> Column:
        left = reduce(Column.__and__, [passed for other, passed in passes.items() if other != facet])
        return F.transform(values[facet], lambda v: F.struct(F.lit(facet).alias("facet"), v.alias("value"), left.alias("left")))

    return (
        ledger.select(F.inline(F.concat(*[choices(facet) for facet in values])))
        .groupBy("facet", "value")
        .agg(F.count_if("left").alias("awards"))
    )


def ledger_search(ledger: DataFrame, term: str) -> DataFrame:
    """Awards whose recipient, city or award id contains ``term`` as a literal, ignoring case.

    A null field never matches; an empty term keeps every award.
    """
    if term == "":
        return ledger
    t = F.lit(term.lower())
    hit = [F.coalesce(F.lower(F.col(c)).contains(t), F.lit(False)) for c in ("recipient_name", "recipient_city_name", AWARD)]
    return ledger.where(hit[0] | hit[1] | hit[2])


def ledger_filter(ledger: DataFrame, state: str | None = None, fiscal_year: int | None = None) -> DataFrame:
    """Awards of one state (exact text) that had actions in one fiscal year; ``None`` is no constraint."""
    out = ledger
    if state is not None:
        out = out.where(F.col("recipient_state_code") == F.lit(state))
    if fiscal_year is not None:
        out = out.where(F.array_contains("fiscal_years", F.lit(fiscal_year)))
    return out


def ledger_filter_status(ledger: DataFrame, status: str) -> DataFrame:
    """``unspent`` keeps awards with unspent > 0; ``fullyspent`` keeps unspent <= 0 (overspent included)."""
    if status == "unspent":
        return ledger.where(F.col("unspent") > 0)
    if status == "fullyspent":
        return ledger.where(F.col("unspent") <= 0)
    if status in ("", "all"):
        return ledger
    raise ValueError(f"unknown status filter: {status!r}")


def ledger_filter_multi(ledger: DataFrame, states: list[str], years: list[int]) -> DataFrame:
    """Awards in any listed state and with actions in any listed year; an empty list is no constraint."""
    out = ledger
    if states:
        out = out.where(F.col("recipient_state_code").isin(list(states)))
    if years:
        wanted = F.array(*[F.lit(int(y)) for y in years])
        out = out.where(F.coalesce(F.arrays_overlap("fiscal_years", wanted), F.lit(False)))
    return out


def ledger_search_all(ledger: DataFrame, text: str) -> DataFrame:
    """Awards where every whitespace-separated word of ``text`` occurs, ignoring case.

    The searched text joins, with spaces, the award id, recipient, city, state
    and the sorted years; null fields count as empty.
    """
    tokens = [t.lower() for t in text.split()]
    if not tokens:
        return ledger
    parts = [F.coalesce(F.col(c), F.lit("")) for c in (AWARD, "recipient_name", "recipient_city_name", "recipient_state_code")]
    years = F.array_join(F.transform(F.sort_array("fiscal_years"), lambda y: y.cast("string")), " ")
    hay = F.lower(F.concat_ws(" ", *parts, F.coalesce(years, F.lit(""))))
    cond: Column | None = None
    for t in tokens:
        c = hay.contains(F.lit(t))
        cond = c if cond is None else (cond & c)
    return ledger.where(cond)


def ledger_display(ledger: DataFrame) -> DataFrame:
    """Display / export formatting: whole-dollar texts, ``12.3%``, ``City, ST``, year list, overspent flag."""
    return ledger.select(
        AWARD,
        currency_text("obligations").alias("obligations_text"),
        currency_text("outlays").alias("outlays_text"),
        currency_text("unspent").alias("unspent_text"),
        percent_text(pct("outlays", "obligations")).alias("rate_text"),
        place_text("recipient_city_name", "recipient_state_code").alias("place"),
        years_text("fiscal_years").alias("years"),
        (F.col("unspent") < 0).alias("overspent"),
    )


NUMERIC_SORT_COLUMNS = {"obligations", "outlays", "unspent", "outlay_rate", "transaction_count"}


def ledger_order(column: str = "unspent", direction: str = "desc") -> list[Column]:
    """Lookup-table order: numeric columns with null as 0, text case-insensitively with null as ``"0"``;
    ties break on the award id, ascending with null first."""
    if column in NUMERIC_SORT_COLUMNS:
        key = F.coalesce(F.col(column), F.lit(0))
    else:
        key = F.lower(F.coalesce(F.col(column).cast("string"), F.lit("0")))
    key = key.desc() if direction == "desc" else key.asc()
    return [key, F.col(AWARD).asc_nulls_first()]


def ledger_sort(ledger: DataFrame, column: str = "unspent", direction: str = "desc") -> DataFrame:
    """Every award with its 1-based ``position`` in the chosen order."""
    return with_position(ledger.select(*BRIEF_COLUMNS), ledger_order(column, direction))


def ledger_page(
    ledger: DataFrame, page: int = 1, size: int = 25, column: str = "unspent", direction: str = "desc"
) -> DataFrame:
    """One page of the sorted ledger with the number of matching awards and pages.

    The page is a top-k with offset (each partition keeps only ``page * size``
    rows); the match count is a scalar subquery, not a join.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be positive")
    order = ledger_order(column, direction)
    start = (page - 1) * size
    rows = ledger.orderBy(*order).offset(start).limit(size)
    matches = ledger.select(F.count(F.lit(1))).scalar()
    w = Window.orderBy(*order)
    return rows.select(
        *BRIEF_COLUMNS,
        (F.row_number().over(w) + F.lit(start)).cast("long").alias("position"),
        matches.alias("match_count"),
        F.ceil(matches / F.lit(size)).cast("int").alias("page_count"),
    )
