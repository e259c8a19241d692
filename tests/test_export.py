"""Export and display jobs: exact JSON round trips, the report bundle, display formats, empty input."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from fundflow.operators import ledger, profile
from fundflow.plans import jobs
from fundflow.sources.storage import export_report_json, new_table_dir, read_report_json
from fundflow.sources.tables import current_actions, dedupe_stored_copies, read_table
from tests.compare import spark_rows


def test_json_round_trip_keeps_tricky_text(spark):
    # Made-up names chosen to break naive JSON handling.
    names = ["Infinity Solar", "NaN Farms", 'Say "hi", Co', "Ñandú Öko", "-Infinity", None, "line\nbreak"]
    rows = [(f"A{i}", n, "2023-01-0%d" % (i + 1), Decimal("1.25") * i, 2023) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, jobs.LISTING_SCHEMA)
    out = new_table_dir(spark, "test_json")
    paths = export_report_json(spark, {"transactions": df}, out, {"source": "test"})
    back = read_report_json(spark, paths["transactions"], jobs.LISTING_SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_packed_sections_are_small_and_read_back(spark):
    rows = spark.sql("select concat('award ', id % 9) name, id from range(20000)")
    paths = export_report_json(spark, {"all": rows, "plain": rows}, new_table_dir(spark, "test_packed"), {"source": "test"}, packed=["all"])
    packed, plain = (spark.read.format("binaryFile").load(paths[s]).selectExpr("sum(length)").first()[0] for s in ("all", "plain"))
    assert packed * 4 < plain
    assert spark.read.json(paths["all"]).exceptAll(spark.read.json(paths["plain"])).isEmpty()


def test_read_report_json_job_equals_listing(spark, sf001):
    back = jobs.read_report_json(spark, sf001)
    cur = current_actions(spark, sf001, columns=[c.name for c in jobs.LISTING_SCHEMA], load_order=False)
    listing = cur.select(
        "award_id_fain",
        "recipient_name",
        F.date_format("action_date", "yyyy-MM-dd").alias("action_date"),
        "federal_action_obligation",
        "fiscal_year",
    )
    assert spark_rows(back) == spark_rows(listing)


def test_report_bundle_writes_every_section(spark, sf0001):
    written = {r.section: r.path for r in jobs.build_report_bundle(spark, sf0001).collect()}
    assert set(written) == {
        "summary",
        "monthly_data",
        "state_data",
        "top_recipients",
        "year_comparison",
        "cyclical_data",
        "outlay_by_obligation_year",
        "money_expiration",
        "deobligation_analysis",
        "outlay_progression",
        "transactions",
        "metadata",
    }
    meta = spark.read.json(written["metadata"]).first()
    assert meta.label.startswith("FY") and meta.fiscal_years
    summary = spark.read.json(written["summary"]).first()
    expected = jobs.summary_totals(spark, sf0001).first()
    assert summary.total_transactions == expected.total_transactions
    assert Decimal(str(summary.net_obligations)).quantize(Decimal("0.01")) == expected.net_obligations
    n_tx = spark.read.json(written["transactions"]).count()
    assert n_tx == jobs.transaction_listing(spark, sf0001).count()
    assert set(meta.label.split(", ")) == {f"FY{y}" for y in meta.fiscal_years}
    assert "transaction_type" in spark.read.json(written["transactions"]).columns
    assert spark_rows(jobs.exported_ledger(spark, written["transactions"])) == spark_rows(jobs._ledger(spark, sf0001))


def test_rows_of_an_award_are_kept_together(spark):
    # Made-up rows, each stored twice: half are of one award, the others of 100 more.
    rows = spark.sql(
        "select id % 4 delivery_id, id row_seq, if(id % 2 = 0, 'all', concat('A', id % 200)) award_id_fain"
        " from range(0, 20000, 1, 8), (select explode(array(1, 2)) copy)"
    )
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        once = dedupe_stored_copies(rows, ["award_id_fain"], near="award_id_fain")
        assert once.count() == 20000
        places = once.select("award_id_fain", F.spark_partition_id().alias("p")).distinct().groupBy("award_id_fain").agg(F.count("*").alias("n")).collect()
    finally:
        spark.conf.set(coalesce, before)
    n = {r.award_id_fain: r.n for r in places}
    assert n.pop("all") > 2
    assert sum(n.values()) < 100 + 8


def test_delivery_without_rows_empties_its_year(spark, emptied):
    cur = current_actions(spark, emptied, load_order=False)
    stored = jobs.write_year_partition(spark, emptied)
    assert spark_rows(stored) == spark_rows(cur.select(*stored.columns))


def _money_text(x):
    if x is None:
        return None
    whole = abs(x).quantize(Decimal("1"), rounding=ROUND_HALF_UP)
    return ("-" if x < 0 else "") + "$" + f"{int(whole):,}"


def test_ledger_display_matches_python_formatting(spark, sf001):
    led = jobs._ledger(spark, sf001)
    base = {r.award_id_fain: r for r in led.collect()}
    for r in ledger.ledger_display(led).collect():
        b = base[r.award_id_fain]
        assert r.obligations_text == _money_text(b.obligations)
        assert r.outlays_text == _money_text(b.outlays)
        assert r.unspent_text == _money_text(b.unspent)
        rate = float(b.outlays) / float(b.obligations) * 100 if b.obligations > 0 else 0.0
        assert r.rate_text == f"{Decimal(repr(rate)).quantize(Decimal('0.1'), rounding=ROUND_HALF_UP)}%"
        parts = [p for p in (b.recipient_city_name, b.recipient_state_code) if p is not None]
        assert r.place == ", ".join(parts)
        assert r.years == ", ".join(str(y) for y in sorted(b.fiscal_years))
        assert r.overspent == (b.unspent < 0)


def test_load_yearly_tables_fails_clearly_without_data(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("award_actions", "deliveries"):
        read_table(spark, sf0001, name).limit(0).write.parquet(os.path.join(root, f"{name}.parquet"))
    with pytest.raises(profile.NoYearlyDataError, match="award_actions"):
        jobs.load_yearly_tables(spark, root)


def test_load_order_fallback_orders_the_same(spark):
    from fundflow.operators import awards
    from fundflow.sources.tables import with_load_order
    from tests.golden import SCHEMA, golden_rows

    packed = awards.award_status(golden_rows(spark))
    raw = golden_rows(spark).drop("load_ord").select(*[f.name for f in SCHEMA])
    fallback = awards.award_status(with_load_order(raw, max_files=0))
    assert sorted(packed.collect()) == sorted(fallback.collect())
    assert dt.date(2024, 6, 30) in {r.end_date for r in packed.collect()}
