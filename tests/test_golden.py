"""Operators on the golden rows give the hand-worked answers."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fundflow.operators import awards, ledger, reports
from tests.golden import AS_OF, golden_rows


def D(x):
    return Decimal(str(x)).quantize(Decimal("0.01"))


@pytest.fixture(scope="module")
def rows(spark):
    return golden_rows(spark).cache()


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_outlay_policies_differ_for_award_a(rows):
    status = by(awards.award_status(rows), "award_id_fain")["A"]
    assert status.outlay_last == D(550)
    assert status.outlay_max == D(600)
    assert by(ledger.award_ledger(rows), "award_id_fain")["A"].outlays == D(400)


def test_summary_totals(rows):
    s = reports.summary_totals(rows).collect()[0]
    assert (s.total_transactions, s.unique_awards) == (9, 6)
    assert (s.total_obligated, s.total_deobligated, s.net_obligations) == (D(2260), D(-650), D(1610))
    assert s.total_outlays == D(2440)
    assert s.outlay_rate == pytest.approx(151.552795, abs=1e-6)
    assert s.fiscal_years == [2022, 2023]


def test_state_summary_drops_zero_net_and_null_state(rows):
    s = by(reports.state_summary(rows), "recipient_state_code")
    assert set(s) == {"IA", "MN", "NE", "WI"}
    assert (s["IA"].net_obligations, s["IA"].outlays) == (D(800), D(1550))
    assert (s["MN"].net_obligations, s["MN"].outlays) == (D(560), D(710))
    assert (s["NE"].net_obligations, s["NE"].outlays) == (D(300), D(0))
    assert (s["WI"].net_obligations, s["WI"].outlays) == (D(-50), D(80))


def test_top_recipients_order_and_first_state(rows):
    top = reports.top_recipients(rows).orderBy("rank").collect()
    assert [(r.recipient_name, r.net_obligations, r.recipient_state_code) for r in top] == [
        ("Acme Farm", D(1100), "IA"),
        ("Birch LLC", D(560), "MN"),
        ("Infinity Solar", D(0), "OH"),
        ("Cedar Co", D(-50), "WI"),
    ]


def test_year_comparison_is_unguarded(rows):
    y = by(reports.year_comparison(rows), "fiscal_year")
    assert (y[2022].unique_awards, y[2022].total_obligations, y[2022].total_outlays, y[2022].outlay_rate) == (
        4,
        D(1750),
        D(1180),
        67.4,
    )
    assert (y[2023].unique_awards, y[2023].total_obligations, y[2023].total_outlays, y[2023].outlay_rate) == (
        3,
        D(-140),
        D(1260),
        -900.0,
    )


def test_year_comparison_needs_two_years(rows):
    assert reports.year_comparison(rows.where("fiscal_year = 2022")).count() == 0


def test_lifecycle_membership(rows):
    lc = by(awards.award_lifecycle(rows, "last"), "award_id_fain")
    assert {k: v.initial_obligation_fy for k, v in lc.items()} == {"A": 2022, "B": 2022, "D": 2022, "E": 2023}


def test_cohort_outlay_status(rows):
    c = by(awards.cohort_outlay_status(awards.award_lifecycle(rows, "last"), AS_OF), "initial_obligation_fy")
    a = c[2022]
    assert (a.total_awards, a.total_obligations, a.total_outlays) == (3, D(1600), D(1250))
    assert (a.expired_awards, a.expired_obligations, a.expired_outlays) == (1, D(800), D(550))
    assert (a.active_awards, a.active_obligations, a.active_outlays) == (1, D(500), D(700))
    assert a.percent_outlayed == pytest.approx(78.125)
    assert a.percent_expired_unspent == pytest.approx(15.625)
    assert a.percent_active_unspent == pytest.approx(-12.5)
    b = c[2023]
    assert (b.total_awards, b.total_obligations, b.total_outlays, b.active_awards, b.expired_awards) == (
        1,
        D(0),
        D(100),
        1,
        0,
    )
    assert (b.overall_outlay_rate, b.active_outlay_rate, b.expired_outlay_rate) == (0.0, 0.0, 0.0)


def test_money_expiration(rows):
    m = by(
        awards.money_expiration(awards.award_lifecycle(rows, "max")).selectExpr(
            "struct(obligation_fy, expiration_year) AS k", "*"
        ),
        "k",
    )
    got = {(k[0], k[1]): (r.total_obligations, r.total_outlays, r.unspent_amount) for k, r in m.items()}
    assert got == {
        (2022, 2024): (D(800), D(600), D(200)),
        (2022, 2025): (D(500), D(700), D(0)),
        (2023, 2024): (D(0), D(100), D(0)),
    }


def test_deobligation_by_year_counts_null_award(rows):
    d = by(reports.deobligation_by_year(rows), "fiscal_year")
    r = d[2022]
    assert (r.total_deobligation_amount, r.total_obligation_amount, r.deobligation_count) == (D(50), D(1800), 1)
    assert (r.awards_with_deobligations, r.total_awards) == (1, 4)
    r = d[2023]
    assert (r.total_deobligation_amount, r.total_obligation_amount, r.deobligation_count) == (D(600), D(460), 2)
    assert (r.awards_with_deobligations, r.total_awards) == (2, 4)


def test_cumulative_by_fiscal_month(rows):
    c = reports.cumulative_by_fiscal_month(rows).collect()
    got = {
        (r.fiscal_year, r.fiscal_month_name): (r.cumulative_obligations, r.cumulative_outlays, r.outlay_rate) for r in c
    }
    assert got[(2022, "Oct")] == (D(1000), D(400), 40.0)
    assert got[(2022, "Jan")] == (D(1450), D(1180), 81.4)
    assert got[(2022, "Sep")] == (D(1750), D(1180), 67.4)
    assert got[(2023, "Oct")] == (D(-200), D(600), 0.0)
    assert got[(2023, "Mar")] == (D(200), D(1250), 625.0)
    assert got[(2023, "Apr")] == (D(-140), D(1260), 0.0)


def test_outlay_progression(rows):
    p = {r.month: (r.avg_outlay_rate, r.total_obligations) for r in reports.outlay_progression(rows).collect()}
    assert p == {
        "Oct": (20.0, D(800)),
        "Jan": (81.4, D(450)),
        "Mar": (625.0, D(400)),
        "Apr": (0.0, D(-340)),
        "Sep": (67.4, D(300)),
    }


def test_ledger_sort_by_unspent(rows):
    s = ledger.ledger_sort(ledger.award_ledger(rows)).orderBy("position").collect()
    assert [(r.award_id_fain, r.unspent) for r in s] == [
        ("A", D(400)),
        ("D", D(300)),
        (None, D(50)),
        ("F", D(0)),
        ("E", D(-100)),
        ("C", D(-130)),
        ("B", D(-200)),
    ]
    assert [r.position for r in s] == list(range(1, 8))


def test_ledger_pages_concatenate_to_sorted_ledger(rows):
    led = ledger.award_ledger(rows)
    whole = [r.award_id_fain for r in ledger.ledger_sort(led).orderBy("position").collect()]
    pages = []
    for page in (1, 2, 3):
        p = ledger.ledger_page(led, page=page, size=3).orderBy("position").collect()
        pages += [r.award_id_fain for r in p]
        assert all(r.match_count == 7 and r.page_count == 3 for r in p)
    assert pages == whole


def test_ledger_display(rows):
    d = by(ledger.ledger_display(ledger.award_ledger(rows)), "award_id_fain")
    assert (d["B"].unspent_text, d["B"].overspent) == ("-$200", True)
    assert d["A"].obligations_text == "$800"
    assert d["A"].place == "IA"
    assert d["A"].years == "2022, 2023"


def test_results_survive_repartition(rows):
    a = sorted(reports.monthly_series(rows).collect())
    b = sorted(reports.monthly_series(rows.repartition(7)).collect())
    assert a == b


def test_zero_net_year_has_null_rate(spark, rows):
    from tests.golden import SCHEMA

    # Two made-up actions that cancel out within one year.
    extra = spark.createDataFrame(
        [
            (21, 2024, "Z", None, D(100), D(5), None, "Zed", "IA", None, None, "10.868", 24, "fy2024.csv"),
            (22, 2024, "Z", None, D(-100), None, None, "Zed", "IA", None, None, "10.868", 24, "fy2024.csv"),
        ],
        SCHEMA,
    )
    both = rows.unionByName(extra.withColumn("load_ord", extra["row_seq"]))
    y = by(reports.year_comparison(both), "fiscal_year")
    assert y[2024].total_obligations == D(0)
    assert y[2024].outlay_rate is None
