"""Model jobs: chain-ladder factors match a brute-force computation; risk scores cover the scored cohorts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundflow.operators import models
from fundflow.sources.tables import current_actions


@pytest.fixture(scope="module")
def cur(spark, sf0001):
    return current_actions(spark, sf0001).cache()


def test_development_factors_match_brute_force(cur):
    dev = models.outlay_development(cur)
    rows = [r.asDict() for r in dev.collect()]
    known = {(r["award_id_fain"], r["development_year"]): r for r in rows}
    sums = {}
    for (award, k), r in known.items():
        nxt = known.get((award, k + 1))
        if r["initial_obligation_fy"] > 2021 or nxt is None or r["outlay_known"] is None or r["outlay_known"] <= 0:
            continue
        s = sums.setdefault(k, [0, 0])
        s[0] += nxt["outlay_known"] if nxt["outlay_known"] is not None else r["outlay_known"]
        s[1] += r["outlay_known"]
    expected = {k: float(a) / float(b) for k, (a, b) in sums.items()}
    got = {r.development_year: r.factor for r in models.development_factors(dev, 2021).collect()}
    assert set(got) == set(expected)
    for k in expected:
        assert got[k] == pytest.approx(expected[k], rel=1e-9)


def test_known_outlay_is_carried_forward(cur):
    dev = models.outlay_development(cur)
    w = dev.groupBy("award_id_fain").agg(F.count("*").alias("n"), F.min("development_year").alias("k0"))
    assert w.where("k0 != 0").count() == 0
    last = dev.agg(F.max("fiscal_year")).first()[0]
    per_award = dev.groupBy("award_id_fain", "initial_obligation_fy").agg(F.count("*").alias("n")).collect()
    assert all(r.n == last - r.initial_obligation_fy + 1 for r in per_award)


def test_risk_scores_cover_recent_cohorts(cur):
    scored = models.deobligation_risk(cur, 2021, 2023)
    feats = models.award_features(cur).where("initial_obligation_fy >= 2023")
    assert scored.count() == feats.count()
    bad = scored.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1) | F.col("risk_score").isNull())
    assert bad.count() == 0


def test_risk_model_learns_a_planted_pattern(spark):
    # Made-up awards: one programme takes most of its money back a year later.
    awards = spark.range(800).selectExpr(
        "concat('A', id) as award_id_fain",
        "cast(2019 + id % 5 as int) as cohort",
        "if(id % 3 = 0, '10.868', '10.900') as cfda_number",
        "id % 7 = 0 as odd_one",
    )
    rows = awards.selectExpr(
        "award_id_fain",
        "cfda_number",
        "explode(array(0, 1)) as later",
        "cohort + later as fiscal_year",
        "cast(if(later = 0, 100, if((cfda_number = '10.868') != odd_one, -50, 10)) as decimal(18,2)) as federal_action_obligation",
        "make_date(cohort + later, 3, 1) as action_date",
        "make_date(cohort, 3, 1) as period_of_performance_start_date",
        "make_date(cohort + 3, 3, 1) as period_of_performance_current_end_date",
        "'04' as award_type_code",
        "'IA' as recipient_state_code",
        "'Office' as awarding_sub_agency_name",
        "cast(later as long) as load_ord",
    )
    features = models.award_features(rows)
    model = models.train_risk_model(features, 2021)
    assert models.holdout_auc(model, features.where("initial_obligation_fy > 2021")) > 0.75


def test_forecast_of_hand_worked_awards(spark):
    # Made-up awards: T paid 20, 50, then 80 % of its money; P has been paid once, U not at all.
    rows = spark.createDataFrame(
        [("T", 2020, 100, 20), ("T", 2021, 0, 50), ("T", 2022, 0, 80), ("P", 2023, 200, 10), ("U", 2023, 200, None)],
        "award_id_fain string, fiscal_year int, ob int, ol int",
    ).selectExpr(
        "award_id_fain",
        "fiscal_year",
        "cast(ob as decimal(18,2)) as federal_action_obligation",
        "cast(ol as decimal(18,2)) as total_outlayed_amount_for_overall_award",
        "date'2024-12-31' as period_of_performance_current_end_date",
        "cast(fiscal_year as long) as load_ord",
    )
    got = {r.award_id_fain: float(r.forecast_outlay) for r in models.outlay_forecast(rows, "2024-01-01", 2021, 2022).collect()}
    assert got == {"P": 10 * 2.5 * 1.6, "U": 200 * 0.8}


def test_features_use_first_year_rows_only(cur):
    feats = {r.award_id_fain: r for r in models.award_features(cur).collect()}
    first = (
        cur.where("federal_action_obligation > 0 and award_id_fain is not null")
        .groupBy("award_id_fain")
        .agg(F.min("fiscal_year").alias("c"))
    )
    counts = {
        r[0]: r[1]
        for r in cur.join(first, "award_id_fain").where("fiscal_year = c").groupBy("award_id_fain").count().collect()
    }
    assert {k: v.first_year_actions for k, v in feats.items()} == {k: float(v) for k, v in counts.items()}



def test_payout_curve_matches_brute_force(cur):
    dev = models.outlay_development(cur)
    sums = {}
    for r in dev.collect():
        if r.net_obligation is None or r.net_obligation <= 0:
            continue
        e = sums.setdefault((r.initial_obligation_fy, r.development_year), [0, 0, 0])
        e[0] += 1
        e[1] += r.net_obligation
        e[2] += r.outlay_known or 0
    got = {(r.initial_obligation_fy, r.development_year): r for r in models.cohort_payout_curve(dev).collect()}
    assert set(got) == set(sums)
    for k, (n, ob, ol) in sums.items():
        g = got[k]
        assert (g.awards, g.net_obligations, g.outlays_known) == (n, ob, ol)
        assert g.percent_outlayed == pytest.approx(float(ol) / float(ob) * 100)
