"""Column expressions shared by the award-spending reports.

Everything here returns a ``Column`` built from built-in Spark SQL functions, so
the expressions stay inside whole-stage code generation and never call Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical column names of a transaction row.
AWARD = "award_id_fain"
OB = "federal_action_obligation"
OL = "total_outlayed_amount_for_overall_award"
END = "period_of_performance_current_end_date"
FY = "fiscal_year"
ACTION_DATE = "action_date"
LOAD_ORD = "load_ord"

MONEY = "decimal(18,2)"
# Wide exact type for ordering keys that pack several fields into one number.
ORDER_KEY = "decimal(38,0)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Cast to the money type used in every output."""
    return col(c).cast(MONEY)


def sum0(c: str | Column) -> Column:
    """Sum that is 0, not null, over an empty or all-null group."""
    return F.coalesce(F.sum(col(c)), F.lit(0))


def pos_sum(c: str | Column) -> Column:
    """Sum of the positive values (obligations)."""
    x = col(c)
    return sum0(F.when(x > 0, x))


def neg_sum(c: str | Column) -> Column:
    """Sum of the negative values (deobligations), kept negative."""
    x = col(c)
    return sum0(F.when(x < 0, x))


def pct(n: str | Column, d: str | Column) -> Column:
    """``n / d * 100`` as a double when ``d`` is positive, else 0."""
    n, d = col(n), col(d)
    return F.when(d > 0, n.cast("double") / d.cast("double") * F.lit(100.0)).otherwise(F.lit(0.0))


def rate_1dp(n: str | Column, d: str | Column, guarded: bool = True) -> Column:
    """Percentage rounded to one decimal, half to even, computed in exact decimals.

    With ``guarded`` the rate is 0 unless ``d`` is positive; otherwise a
    negative ``d`` gives a negative rate and a zero ``d`` gives null.
    """
    # Cents leave the quotient enough decimals that it is rounded only once.
    n, d = (col(x).cast("decimal(18,2)") for x in (n, d))
    r = F.bround(F.try_divide(n * F.lit(100), d), 1).cast("double")
    if guarded:
        return F.when(d > 0, r).otherwise(F.lit(0.0))
    return F.when(d != 0, r)


def last_non_null(value: str | Column, order: str | Column) -> Column:
    """The value of the row with the greatest ``order`` among rows where the value is not null."""
    v = col(value)
    return F.max_by(v, F.when(v.isNotNull(), col(order)))


def first_non_null(value: str | Column, order: str | Column) -> Column:
    """The value of the row with the smallest ``order`` among rows where the value is not null."""
    v = col(value)
    return F.min_by(v, F.when(v.isNotNull(), col(order)))


def date_then_load_key(date: str | Column, order: str | Column, nulls_first: bool) -> Column:
    """One exact number ordering rows by date, then by load order.

    A null date sorts before every date when ``nulls_first`` and after every
    date otherwise. Packing both parts into a ``decimal(38,0)`` keeps
    ``max_by`` / ``min_by`` in a hash aggregate (a struct key would force a
    sort-based aggregate).
    """
    days = F.datediff(col(date), F.lit("1900-01-01").cast("date"))
    # Shift days into a non-negative range well inside 2**22.
    shifted = days + F.lit(2_000_000)
    sentinel = F.lit(0) if nulls_first else F.lit(4_000_000)
    day_key = F.coalesce(shifted, sentinel).cast(ORDER_KEY)
    return (day_key * F.lit(str(2**63)).cast(ORDER_KEY) + col(order).cast(ORDER_KEY)).cast(ORDER_KEY)


# ---------------------------------------------------------------------------
# Calendar
# ---------------------------------------------------------------------------

def month_text(d: str | Column) -> Column:
    """``yyyy-MM`` of a date, or ``NaT`` when the date is null."""
    return F.coalesce(F.date_format(col(d), "yyyy-MM"), F.lit("NaT"))


def fiscal_month_num(d: str | Column) -> Column:
    """1 for October through 12 for September; null for a null date."""
    return (F.pmod(F.month(col(d)) - F.lit(10), F.lit(12)) + F.lit(1)).cast("int")


def month_abbrev(d: str | Column) -> Column:
    """English three-letter month name (``Oct``)."""
    return F.date_format(col(d), "MMM")


def date_fiscal_year(d: str | Column) -> Column:
    """Fiscal year of a date: its calendar year, plus one from October to December."""
    x = col(d)
    return (F.year(x) + F.when(F.month(x) >= 10, F.lit(1)).otherwise(F.lit(0))).cast("int")


def as_of_literal(as_of: str) -> Column:
    """A wall-clock instant given as ``yyyy-MM-dd[ HH:mm:ss]`` text, as timestamp_ntz."""
    return F.lit(as_of).cast("timestamp_ntz")


def at_midnight(d: str | Column) -> Column:
    """A date as timestamp_ntz at 00:00."""
    return col(d).cast("timestamp_ntz")


# ---------------------------------------------------------------------------
# Display formatting
# ---------------------------------------------------------------------------

def currency_text(x: str | Column) -> Column:
    """``$1,235`` / ``-$200``: whole dollars rounded half up, thousands separators."""
    v = col(x)
    whole = F.round(F.abs(v), 0).cast("decimal(38,0)")
    digits = F.format_number(whole, 0)
    return F.when(v.isNull(), F.lit(None)).otherwise(
        F.concat(F.when(v < 0, F.lit("-")).otherwise(F.lit("")), F.lit("$"), digits)
    )


def percent_text(r: str | Column) -> Column:
    """``12.3%`` with one decimal."""
    return F.concat(F.format_string("%.1f", col(r)), F.lit("%"))


def place_text(city: str | Column, state: str | Column) -> Column:
    """``City, ST``, or whichever part is present."""
    return F.concat_ws(", ", col(city), col(state))


def years_text(years: str | Column) -> Column:
    """Sorted years joined by ``, ``."""
    return F.array_join(F.transform(F.sort_array(col(years)), lambda y: y.cast("string")), ", ")


def date_text(d: str | Column, long_month: bool = False, missing: str | None = "—") -> Column:
    """``Jan 5, 2023`` (or ``January 5, 2023``); ``missing`` for a null date."""
    text = F.date_format(col(d), "MMMM d, yyyy" if long_month else "MMM d, yyyy")
    return text if missing is None else F.coalesce(text, F.lit(missing))
