"""Named jobs over a folder of stored tables.

Each job takes a ``SparkSession`` and the folder holding the stored tables
(``award_actions``, ``award_summaries``, ``extract_files``, ``deliveries``) and
returns a lazy ``DataFrame``; nothing is collected to the driver. Jobs over
transactions start from the current rows (newest delivery per request and
year, stored copies once). Parameters default to the dashboard's settings.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.functions.exprs import ACTION_DATE, AWARD, END, FY, LOAD_ORD, OB, OL
from fundflow.operators import approx, audit, awards, entities, known_payments, ledger, models, payments, profile, projects, reports, returns
from fundflow.plans import ingest, register
from fundflow.sources import extracts
from fundflow.sources import storage
from fundflow.sources.storage import checkpointed, export_report_json, new_table_dir, replace_year_partitions
from fundflow.streaming import ingest as streaming_ingest
from fundflow.streaming.deliveries import run_available, stream_table
from fundflow.streaming.overdrawn import OverdrawnAwards
from fundflow.streaming.reports import StreamingReports
from fundflow.sources.tables import (
    TRANSACTIONS,
    broadcast_if_small,
    current_actions,
    current_summaries,
    dedupe_stored_copies,
    read_table,
)

AS_OF = awards.DEFAULT_AS_OF


def _current(spark: SparkSession, root: str, columns: list[str], load_order: bool = True) -> DataFrame:
    """Current rows with only the columns a job reads (plus the row key)."""
    return current_actions(spark, root, columns=columns, load_order=load_order)


def _with_copies(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Current rows, stored copies included, for jobs whose result copies cannot change."""
    return current_actions(spark, root, columns=columns, load_order=False, copies=True)


STATE, NAME, CITY, CFDA, UEI = "recipient_state_code", "recipient_name", "recipient_city_name", "cfda_number", "recipient_uei"
SUB_AGENCY = "awarding_sub_agency_name"
# Columns read by each family of jobs.
LIFECYCLE_COLS = [AWARD, FY, OB, OL, END, ACTION_DATE]
REPORT_COLS = [AWARD, FY, OB, OL, ACTION_DATE]
LEDGER_COLS = [AWARD, NAME, CITY, STATE, SUB_AGENCY, OB, OL, FY, ACTION_DATE]


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "extract_files")


# ---------------------------------------------------------------------------
# Award lifecycle
# ---------------------------------------------------------------------------

def award_first_obligation(spark: SparkSession, root: str) -> DataFrame:
    """Each award's first fiscal year and earliest date with a positive obligation."""
    return awards.award_first_obligation(_with_copies(spark, root, [AWARD, OB, FY, ACTION_DATE]))


def award_status(spark: SparkSession, root: str) -> DataFrame:
    """Per award: net obligation, latest and largest outlay, and last known end date."""
    return awards.award_status(_current(spark, root, LIFECYCLE_COLS))


def award_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Awards with a positive obligation: cohort, net obligation, latest outlay in load order, end date."""
    return awards.award_lifecycle(_current(spark, root, LIFECYCLE_COLS), "last")


def award_lifecycle_max(spark: SparkSession, root: str) -> DataFrame:
    """The award lifecycle with each award's largest reported outlay."""
    return awards.award_lifecycle(_current(spark, root, LIFECYCLE_COLS), "max").drop("first_obligation_date")


def cohort_outlay_status(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per cohort: money paid, and money in expired and in active awards, as of ``as_of``."""
    return awards.cohort_outlay_status(awards.award_lifecycle(_current(spark, root, LIFECYCLE_COLS), "last"), as_of)


def money_expiration(spark: SparkSession, root: str) -> DataFrame:
    """Unspent money by cohort and the calendar year the awards end."""
    return awards.money_expiration(awards.award_lifecycle(_current(spark, root, LIFECYCLE_COLS), "max"))


def cohort_outlay_status_by_program(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Cohort payout status split by each award's programme code."""
    lc = awards.award_lifecycle(_current(spark, root, [*LIFECYCLE_COLS, CFDA]), "last", with_program=True)
    return awards.cohort_outlay_status_by_program(lc, as_of)


def cohort_status_history(spark: SparkSession, root: str, first_year: int = 2018, last_year: int = 2025) -> DataFrame:
    """Cohort status as it stood at the end of each fiscal year, from extracts loaded by then."""
    return awards.cohort_status_history(_current(spark, root, [AWARD, FY, OB, OL, END]), first_year, last_year)


def liquidation_exposure(spark: SparkSession, root: str, as_of: str = AS_OF, years: int = 5) -> DataFrame:
    """Unspent money of expired awards by the year their liquidation period closes."""
    return awards.liquidation_exposure(awards.award_lifecycle(_current(spark, root, LIFECYCLE_COLS), "max"), as_of, years)


def award_running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Each action with its award's running net obligation after it."""
    return awards.award_running_balance(_current(spark, root, [AWARD, ACTION_DATE, OB]))


def approx_award_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of award net obligation per cohort."""
    return awards.award_size_quantiles(awards.award_lifecycle(_current(spark, root, LIFECYCLE_COLS), "last"))


def award_end_date_history(spark: SparkSession, root: str) -> DataFrame:
    """Every end date an award has had, and from when to when it held."""
    return projects.award_end_date_history(_current(spark, root, [AWARD, ACTION_DATE, END]))


def unspent_money_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Unspent money by awarding office and the fiscal year it was obligated in."""
    return projects.unspent_money_by_age(_current(spark, root, [AWARD, FY, OB, OL, ACTION_DATE, SUB_AGENCY]))


def repeat_funding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Possible double funding: a recipient's awards for one project that run at the same time."""
    columns = [UEI, AWARD, projects.DESCRIPTION, projects.START, END, OB]
    return projects.repeat_funding_groups(_current(spark, root, columns, load_order=False))


# ---------------------------------------------------------------------------
# Payments
# ---------------------------------------------------------------------------

def _payments(spark: SparkSession, root: str) -> DataFrame:
    return payments.current_payments(read_table(spark, root, "award_payments"))


def month_end_open_balance(spark: SparkSession, root: str) -> DataFrame:
    """Money obligated and paid per month, and what is still open at each month's end."""
    rows = _current(spark, root, [AWARD, OB, ACTION_DATE], load_order=False)
    return payments.month_end_open_balance(rows, _payments(spark, root))


def obligation_payment_lag(spark: SparkSession, root: str) -> DataFrame:
    """How long obligated money waits until it is paid, per fiscal year of the obligation."""
    return payments.obligation_payment_lag(_current(spark, root, [AWARD, FY, OB, ACTION_DATE]), _payments(spark, root))


def payment_outlay_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Outlays in the extracts beside the dated payments known when each extract arrived."""
    rows = _current(spark, root, [AWARD, FY, OL])
    deliveries, paid = read_table(spark, root, "deliveries"), read_table(spark, root, "award_payments")
    return known_payments.payment_outlay_reconcile(rows, deliveries, paid)


def monthly_payment_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Each month's paid total as known at its end, estimated then, and known in the end."""
    return known_payments.monthly_payment_estimate(read_table(spark, root, "award_payments"))


def payment_audit_sample(spark: SparkSession, root: str, interval: int = 1_000_000, start: int = 500_000) -> DataFrame:
    """Payments to audit, drawn in proportion to money."""
    return known_payments.payment_audit_sample(read_table(spark, root, "award_payments"), interval, start)


# ---------------------------------------------------------------------------
# Dashboard reports
# ---------------------------------------------------------------------------

def summary_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures over all current rows."""
    return reports.summary_totals(_current(spark, root, REPORT_COLS, load_order=False))


def monthly_series(spark: SparkSession, root: str) -> DataFrame:
    """Obligations, deobligations, net, actions and outlays per calendar month."""
    return reports.monthly_series(_current(spark, root, [AWARD, OB, OL, ACTION_DATE], load_order=False))


def state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Money, awards and outlays per recipient state; states netting to zero left out."""
    return reports.state_summary(_current(spark, root, [STATE, AWARD, OB, OL], load_order=False))


def recipient_summary(spark: SparkSession, root: str) -> DataFrame:
    """Money, first state, awards and outlays per recipient name as written."""
    return reports.recipient_summary(_current(spark, root, [NAME, STATE, AWARD, OB, OL]))


def top_recipients(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` recipients with the largest net obligations."""
    return reports.top_recipients(_current(spark, root, [NAME, STATE, AWARD, OB, OL]), k)


def unusual_state_months(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a state's new obligations stray far from what is usual there."""
    return reports.unusual_state_months(_current(spark, root, [STATE, ACTION_DATE, OB], load_order=False))


def year_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Awards, net obligations, outlays and rate per fiscal year, when several years exist."""
    return reports.year_comparison(_current(spark, root, [FY, AWARD, OB, OL], load_order=False))


def deobligation_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Deobligated and obligated amounts, rate and awards hit per fiscal year."""
    return reports.deobligation_by_year(_current(spark, root, [FY, AWARD, OB], load_order=False))


def deobligation_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Deobligations per fiscal year and calendar month."""
    return reports.deobligation_by_month(_current(spark, root, [FY, AWARD, OB, ACTION_DATE], load_order=False))


def fiscal_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Net obligations, outlays and actions per fiscal year and fiscal month."""
    return reports.fiscal_month_totals(_current(spark, root, REPORT_COLS, load_order=False))


def cumulative_by_fiscal_month(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative obligations, outlays and rate through each fiscal month."""
    return reports.cumulative_by_fiscal_month(_current(spark, root, REPORT_COLS, load_order=False))


def outlay_progression(spark: SparkSession, root: str) -> DataFrame:
    """Mean cumulative outlay rate per fiscal month across years."""
    return reports.outlay_progression(_current(spark, root, REPORT_COLS, load_order=False))


def transaction_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every current row, newest first, with its position."""
    return reports.transaction_listing(_current(spark, root, reports.LISTING_COLUMNS))


def classify_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Each row labelled obligation, deobligation or zero."""
    return reports.classify_transactions(_current(spark, root, [OB], load_order=False)).select(
        "delivery_id", "row_seq", "transaction_type"
    )


def fiscal_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each row's calendar month and year and fiscal month number and name."""
    return reports.fiscal_calendar(_current(spark, root, [ACTION_DATE], load_order=False)).select(
        "delivery_id", "row_seq", "month", "calendar_year", "fiscal_month_num", "fiscal_month_name"
    )


def tag_fiscal_year(spark: SparkSession, root: str) -> DataFrame:
    """Each row's extract fiscal year beside the fiscal year of its action date."""
    return audit.tag_fiscal_year(_current(spark, root, [FY, ACTION_DATE], load_order=False)).select(
        "delivery_id", "row_seq", F.col(FY).cast("int").alias(FY), "date_fiscal_year"
    )


def known_award_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of awards that have a positive obligation in the data."""
    return audit.known_award_rows(_current(spark, root, [AWARD, OB], load_order=False)).select("delivery_id", "row_seq", AWARD, OB)


def filter_program(spark: SparkSession, root: str, code: str = "10.868") -> DataFrame:
    """Rows of one programme code, by exact text."""
    return audit.filter_program(_current(spark, root, [AWARD, CFDA, OB], load_order=False), code).select(
        "delivery_id", "row_seq", AWARD, "cfda_number", OB
    )


def filter_extract(spark: SparkSession, root: str) -> DataFrame:
    """Rows passing an extract request's agency, programme, award-type and date filter."""
    rows = audit.filter_extract(
        _current(spark, root, [AWARD, ACTION_DATE, CFDA, "award_type_code", OB, "awarding_agency_name"], load_order=False),
        agency="Department of Agriculture",
        programs=["10.868"],
        award_types=[f"{i:02d}" for i in range(2, 12)],
        start="2020-10-01",
        end="2025-09-30",
    )
    return rows.select("delivery_id", "row_seq", AWARD, ACTION_DATE, "cfda_number", "award_type_code", OB)


def late_action_report(spark: SparkSession, root: str) -> DataFrame:
    """Actions delivered in a later fiscal year's extract than their date belongs to."""
    return audit.late_action_report(_current(spark, root, [FY, ACTION_DATE, OB], load_order=False))


# ---------------------------------------------------------------------------
# Award ledger and lookup
# ---------------------------------------------------------------------------

def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return ledger.award_ledger(_current(spark, root, LEDGER_COLS))


def store_ledger(spark: SparkSession, ledger_df: DataFrame) -> DataFrame:
    """Store the ledger as a table in the shared folder and read it back for repeated lookups."""
    path = new_table_dir(spark, "award_ledger")
    ledger_df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def award_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row per award (null ids together), stored as a table for repeated lookups."""
    return store_ledger(spark, _ledger(spark, root))


def awards_per_fiscal_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct awards with actions in each fiscal year."""
    return ledger.awards_per_fiscal_year(_with_copies(spark, root, [FY, AWARD]))


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ledger states and fiscal years offered as lookup filters."""
    return ledger.facet_values(_ledger(spark, root))


def filter_choice_counts(
    spark: SparkSession,
    root: str,
    states: tuple[str, ...] = ("IA", "MN"),
    years: tuple[int, ...] = (2022, 2023),
    status: str = "unspent",
) -> DataFrame:
    """How many awards each lookup filter choice would leave under the other filters in force."""
    return ledger.filter_choice_counts(_ledger(spark, root), list(states), list(years), status)


def ledger_search(spark: SparkSession, root: str, term: str = "Ridge") -> DataFrame:
    """Ledger awards whose recipient, city or id contains ``term``, ignoring case."""
    return ledger.ledger_search(_ledger(spark, root), term).select(*ledger.BRIEF_COLUMNS)


def ledger_filter(spark: SparkSession, root: str, state: str = "IA", fiscal_year: int = 2023) -> DataFrame:
    """Ledger awards of one state with actions in one fiscal year."""
    return ledger.ledger_filter(_ledger(spark, root), state, fiscal_year).select(*ledger.BRIEF_COLUMNS)


def ledger_filter_status(spark: SparkSession, root: str, status: str = "unspent") -> DataFrame:
    """Ledger awards with unspent money (or fully spent ones)."""
    return ledger.ledger_filter_status(_ledger(spark, root), status).select(*ledger.BRIEF_COLUMNS)


def ledger_filter_multi(
    spark: SparkSession, root: str, states: tuple[str, ...] = ("IA", "MN"), years: tuple[int, ...] = (2022, 2023)
) -> DataFrame:
    """Ledger awards in any of several states and years."""
    return ledger.ledger_filter_multi(_ledger(spark, root), list(states), list(years)).select(*ledger.BRIEF_COLUMNS)


def ledger_search_all(spark: SparkSession, root: str, text: str = "solar ne") -> DataFrame:
    """Ledger awards containing every word of ``text``."""
    return ledger.ledger_search_all(_ledger(spark, root), text).select(*ledger.BRIEF_COLUMNS)


def ledger_display(spark: SparkSession, root: str) -> DataFrame:
    """Ledger awards formatted for display and export."""
    return ledger.ledger_display(_ledger(spark, root))


def ledger_sort(spark: SparkSession, root: str, column: str = "unspent", direction: str = "desc") -> DataFrame:
    """Every ledger award with its position in the chosen order."""
    return ledger.ledger_sort(_ledger(spark, root), column, direction)


def ledger_page(spark: SparkSession, root: str, page: int = 3, size: int = 25) -> DataFrame:
    """One page of the sorted ledger with match and page counts."""
    stored = store_ledger(spark, _ledger(spark, root))
    return ledger.ledger_page(stored, page, size)


def award_lookup_page(
    spark: SparkSession,
    root: str,
    term: str = "farm",
    state: str = "IA",
    fiscal_year: int = 2023,
    status: str = "unspent",
    page: int = 1,
    size: int = 25,
) -> DataFrame:
    """Roll up, store, search and filter the ledger, then return one page sorted by unspent money."""
    stored = store_ledger(spark, _ledger(spark, root))
    found = ledger.ledger_search(stored, term)
    found = ledger.ledger_filter(found, state, fiscal_year)
    found = ledger.ledger_filter_status(found, status)
    p = ledger.ledger_page(found, page, size)
    return p.select(
        F.col("position").cast("int").alias("position"),
        AWARD,
        "recipient_name",
        "recipient_state_code",
        "obligations",
        "outlays",
        "unspent",
        "match_count",
        "page_count",
    )


# ---------------------------------------------------------------------------
# Load profile
# ---------------------------------------------------------------------------

def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the current rows."""
    columns = len(read_table(spark, root, "award_actions").columns)
    return profile.dataset_profile(_current(spark, root, [OB, AWARD, ACTION_DATE], load_order=False), columns)


def year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows and positive obligation total per fiscal year."""
    return profile.year_totals(_current(spark, root, [FY, OB], load_order=False))


def year_outlay_rates(spark: SparkSession, root: str) -> DataFrame:
    """Obligated, outlayed and rate per fiscal year with positive obligations."""
    return profile.year_outlay_rates(_current(spark, root, [FY, OB, OL], load_order=False))


def extract_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, obligated, outlayed and rate per fiscal year and overall."""
    return profile.extract_load_profile(_current(spark, root, [FY, OB, OL], load_order=False))


def load_yearly_tables(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal years present with rows and deliveries; an error when there is no data."""
    return profile.load_yearly_tables(_current(spark, root, [FY], load_order=False))


def top_recipients_profile(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` recipients with the largest summed obligations, names cut to 50 characters."""
    return profile.top_recipients_profile(_current(spark, root, [NAME, OB], load_order=False), k)


def top_states(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` states with the largest summed obligations."""
    return profile.top_states(_current(spark, root, [STATE, OB], load_order=False), k)


def top_program_codes(spark: SparkSession, root: str, k: int = 20, contains: str = "10.") -> DataFrame:
    """The most frequent programme codes, then those containing ``contains``."""
    return profile.top_program_codes(_current(spark, root, [CFDA], load_order=False), k, contains)


# ---------------------------------------------------------------------------
# Deliveries and audits
# ---------------------------------------------------------------------------

CURRENT_ROW_COLUMNS = [
    "delivery_id",
    "row_seq",
    "assistance_transaction_unique_key",
    AWARD,
    FY,
    ACTION_DATE,
    OB,
    "total_outlayed_amount_for_overall_award",
]


def current_delivery_rows(spark: SparkSession, root: str) -> DataFrame:
    """Resolve re-deliveries and store whole rows as the yearly table, partitioned by fiscal year; returns the main columns."""
    rows = current_actions(spark, root, load_order=False)
    path = new_table_dir(spark, "current_delivery_rows")
    rows.write.mode("overwrite").partitionBy(FY).parquet(path)
    stored = spark.read.parquet(path).withColumn(FY, F.col(FY).cast("int"))
    return stored.select(*CURRENT_ROW_COLUMNS)


def duplicate_action_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, stored copies and repeated source lines per delivery."""
    return audit.duplicate_action_audit(read_table(spark, root, "award_actions"))


def redelivery_diff(spark: SparkSession, root: str) -> DataFrame:
    """Transactions added, removed and changed between a year's last two deliveries."""
    return audit.redelivery_diff(read_table(spark, root, "award_actions"), read_table(spark, root, "deliveries"))


def delivery_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, failures and request-to-ready minutes per download type and year."""
    return audit.delivery_turnaround(read_table(spark, root, "deliveries"))


def award_summary_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Award-summary totals that differ from the sum of the award's actions."""
    return audit.award_summary_reconcile(_current(spark, root, [AWARD, FY, OB], load_order=False), current_summaries(spark, root, [AWARD, FY, "total_obligated_amount"]))


def write_year_partition(spark: SparkSession, root: str) -> DataFrame:
    """Apply every finished transaction delivery to a yearly table, each replacing its request and year.

    A delivery without rows leaves its request and year empty.
    """
    actions = read_table(spark, root, "award_actions")
    deliveries = read_table(spark, root, "deliveries")
    fin = deliveries.where((F.col("status") == "finished") & (F.col("download_type") == TRANSACTIONS))
    tags = broadcast_if_small(fin.select("delivery_id", "extract_request", "received_at"))
    rows = dedupe_stored_copies(actions.join(tags, "delivery_id"))
    table = new_table_dir(spark, "award_actions_yearly")
    replace_year_partitions(spark, rows, table, arrivals=fin)
    stored = storage.current_partition_rows(spark, table).withColumn(FY, F.col(FY).cast("int"))
    return stored.select("delivery_id", "row_seq", FY, AWARD, OB)


def ingest_award_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Award summaries in the transaction shape, stored partitioned by fiscal year."""
    s = current_summaries(
        spark,
        root,
        [FY, AWARD, "total_obligated_amount", OL, END, NAME, STATE, CFDA],
    )
    shaped = s.select(
        "delivery_id",
        "row_seq",
        F.col(FY).cast("int").alias(FY),
        AWARD,
        F.lit(None).cast("date").alias(ACTION_DATE),
        F.col("total_obligated_amount").cast("decimal(18,2)").alias(OB),
        "total_outlayed_amount_for_overall_award",
        "period_of_performance_current_end_date",
        "recipient_name",
        "recipient_state_code",
        "cfda_number",
    )
    path = new_table_dir(spark, "award_summaries_yearly")
    shaped.write.mode("overwrite").partitionBy(FY).parquet(path)
    return spark.read.parquet(path).withColumn(FY, F.col(FY).cast("int")).select(*shaped.columns)


# ---------------------------------------------------------------------------
# Landed extract files
# ---------------------------------------------------------------------------

def scan_extract_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every landed CSV record in long form (record, column, value)."""
    return extracts.scan_extract_csv(_files(spark, root))


def scan_extract_archives(spark: SparkSession, root: str) -> DataFrame:
    """Counted members, records and distinct columns per delivered archive."""
    return extracts.scan_extract_archives(_files(spark, root))


def union_extracts(spark: SparkSession, root: str) -> DataFrame:
    """All landed records aligned by column name, as text."""
    return extracts.union_extracts(_files(spark, root))


def bind_column_roles(spark: SparkSession, root: str) -> DataFrame:
    """The header chosen for each column role in each landed member."""
    return extracts.bind_column_roles(_files(spark, root))


def coerce_dates(spark: SparkSession, root: str) -> DataFrame:
    """Typed dates of each landed record."""
    return extracts.coerce_dates(extracts.member_records(_files(spark, root)))


def coerce_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Typed obligation and outlay of each landed record."""
    return extracts.coerce_amounts(extracts.member_records(_files(spark, root)))


def quarantine_bad_values(spark: SparkSession, root: str) -> DataFrame:
    """List unparseable date and amount fields and store them as a quarantine table."""
    bad = extracts.quarantine_bad_values(_files(spark, root))
    path = new_table_dir(spark, "quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Records read and kept by the programme filter per delivery and overall."""
    return extracts.load_audit(_files(spark, root))


def fiscal_year_from_path(spark: SparkSession, root: str) -> DataFrame:
    """The fiscal year written in each delivered file's name."""
    return extracts.fiscal_year_from_path(_files(spark, root))


def ingest_yearly_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Decode, filter, type and store the newest delivered extracts; returns the stored table."""
    table = new_table_dir(spark, "extract_yearly")
    return ingest.ingest_yearly_extracts(spark, _files(spark, root), read_table(spark, root, "deliveries"), table)


def award_register_from_archives(spark: SparkSession, root: str) -> DataFrame:
    """Store one programme's landed award summaries per year and show each award as its newest extract does."""
    table = new_table_dir(spark, "award_summaries_yearly")
    register.store_summaries(spark, read_table(spark, root, "award_archives"), read_table(spark, root, "deliveries"), table)
    return register.award_register(spark, table)


# ---------------------------------------------------------------------------
# Report export
# ---------------------------------------------------------------------------

LISTING_SCHEMA = T.StructType(
    [
        T.StructField(AWARD, T.StringType()),
        T.StructField("recipient_name", T.StringType()),
        T.StructField(ACTION_DATE, T.StringType()),
        T.StructField(OB, T.DecimalType(18, 2)),
        T.StructField(FY, T.IntegerType()),
    ]
)
# What the ledger needs of an exported listing.
EXPORTED_LISTING = [
    *LISTING_SCHEMA,
    *[T.StructField(c, T.StringType()) for c in (CITY, STATE, SUB_AGENCY)],
    T.StructField("total_outlayed_amount_for_overall_award", T.DecimalType(18, 2)),
    T.StructField("transaction_type", T.StringType()),
]


def read_report_json(spark: SparkSession, root: str) -> DataFrame:
    """Write the transaction listing as JSON and read it back with a declared schema."""
    rows = _current(spark, root, [AWARD, NAME, ACTION_DATE, OB, FY], load_order=False)
    listing = rows.select(
        AWARD,
        "recipient_name",
        F.date_format(ACTION_DATE, "yyyy-MM-dd").alias(ACTION_DATE),
        OB,
        F.col(FY).cast("int").alias(FY),
    )
    out = new_table_dir(spark, "report_json")
    paths = export_report_json(spark, {"transactions": listing}, out, {"source": "award_actions"})
    return storage.read_report_json(spark, paths["transactions"], LISTING_SCHEMA)


def report_sections(spark: SparkSession, root: str, as_of: str = AS_OF) -> dict[str, DataFrame]:
    """Every dashboard section as a lazy DataFrame over one set of current rows."""
    # Eleven sections read the same rows: resolve and deduplicate them once, then cut the lineage.
    # Most sections count or sum up awards, so the rows of an award are kept together.
    columns = list(dict.fromkeys([*LIFECYCLE_COLS, *reports.LISTING_COLUMNS, NAME, STATE]))
    cur = checkpointed(current_actions(spark, root, columns, near=AWARD))
    life_last = awards.award_lifecycle(cur, "last")
    life_max = awards.award_lifecycle(cur, "max")
    return {
        "summary": reports.summary_totals(cur),
        "monthly_data": reports.monthly_series(cur),
        "state_data": reports.state_summary(cur),
        "top_recipients": reports.top_recipients(cur),
        "year_comparison": reports.year_comparison(cur),
        "cyclical_data": reports.cumulative_by_fiscal_month(cur),
        "outlay_by_obligation_year": awards.cohort_outlay_status(life_last, as_of),
        "money_expiration": awards.money_expiration(life_max),
        "deobligation_analysis": reports.deobligation_by_year(cur),
        "outlay_progression": reports.outlay_progression(cur),
        "transactions": reports.classify_transactions(reports.transaction_listing(cur)),
    }


def exported_ledger(spark: SparkSession, path: str, **counts: Column) -> DataFrame:
    """The award ledger rebuilt from an exported ``transactions`` section, with ``counts`` of its records."""
    schema = T.StructType([T.StructField("position", T.LongType()), *EXPORTED_LISTING])
    rows = storage.read_report_json(spark, path, schema)
    # The listing runs from the latest row to the earliest.
    order = F.lit(1 << 62) - F.col("position")
    return ledger.award_ledger(rows.withColumns({ACTION_DATE: F.col(ACTION_DATE).cast("date"), LOAD_ORD: order}), **counts)


def exported_listing_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Publish the transaction listing with its metadata, then build the award lookup from those files alone."""
    rows = _current(spark, root, reports.LISTING_COLUMNS)
    listing = reports.classify_transactions(reports.transaction_listing(rows))  # its sorted rows are stored already
    years = [r[0] for r in listing.select(FY).distinct().collect()]
    out = new_table_dir(spark, "listing")
    paths = export_report_json(spark, {"transactions": listing}, out, _metadata(years), packed=["transactions"])
    kinds = {"obligation_count": "Obligation", "deobligation_count": "Deobligation", "zero_count": "Zero"}
    counts = {name: F.col("transaction_type") == kind for name, kind in kinds.items()}
    return exported_ledger(spark, paths["transactions"], **counts).select(
        AWARD, NAME, CITY, STATE, SUB_AGENCY, "fiscal_years_text", "obligations", "outlays", *counts
    )


def _metadata(years: list[int], **more) -> dict:
    return {
        "generated_at": _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "source": "award_actions",
        "fiscal_years": years,
        "label": ", ".join(f"FY{y}" for y in sorted(years)),
        **more,
    }


def build_report_bundle(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Write every dashboard section plus metadata as typed JSON; returns one row per written dataset."""
    sections = report_sections(spark, root, as_of)
    years = [r[0] for r in sections["summary"].select(F.explode("fiscal_years")).collect()]
    out = new_table_dir(spark, "report_bundle")
    paths = export_report_json(spark, sections, out, _metadata(years, as_of=as_of), packed=["transactions"])
    return spark.createDataFrame(sorted(paths.items()), "section string, path string")


def export_report_json_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the sections and read back each one's record count from the written JSON."""
    listing = build_report_bundle(spark, root)
    counts = []
    for name, path in listing.collect():
        counts.append(spark.read.json(path).select(F.lit(name).alias("section"), F.count(F.lit(1)).alias("records")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------------------
# Approximate summaries and entities
# ---------------------------------------------------------------------------

def approx_unique_awards_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct awards per recipient state."""
    return approx.unique_awards_by_state(_with_copies(spark, root, [STATE, AWARD]))


def approx_new_awards(spark: SparkSession, root: str) -> DataFrame:
    """Estimated awards that first appeared per state in every span of years, from small stored summaries."""
    sketches = storage.stored(approx.award_sketches(_with_copies(spark, root, [STATE, AWARD, FY])), "award_sketches")
    return approx.new_awards(sketches)


def approx_top_recipients(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Recipients holding at least ``share`` of all rows."""
    return approx.heavy_recipients(_current(spark, root, [UEI], load_order=False), share)


def recipient_name_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Recipient ids linked through shared normalised names, with their cluster."""
    return entities.recipient_name_clusters(_with_copies(spark, root, [UEI, NAME]))


def recipient_name_typos(spark: SparkSession, root: str) -> DataFrame:
    """Recipient names that differ by one typing error."""
    return entities.recipient_name_typos(_with_copies(spark, root, [NAME, AWARD]))


# ---------------------------------------------------------------------------
# Streaming
# ---------------------------------------------------------------------------

def _streaming_reports(spark: SparkSession, root: str, product: str) -> StreamingReports:
    state_dir = new_table_dir(spark, "streaming_reports")
    handler = StreamingReports(spark, state_dir, read_table(spark, root, "deliveries"), (product,))
    run_available(stream_table(spark, root, "award_actions"), state_dir, handler.on_batch)
    handler.catch_up()
    return handler


def streaming_monthly_series(spark: SparkSession, root: str) -> DataFrame:
    """The monthly series kept current by a stream over the actions table."""
    return _streaming_reports(spark, root, "series").series()


def streaming_summary_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headline totals kept current by a stream over the actions table."""
    return _streaming_reports(spark, root, "totals").summary()


def streaming_ledger_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The award ledger maintained by merging each streamed delivery into a stored table."""
    return _streaming_reports(spark, root, "ledger").ledger()


def streaming_overdrawn_awards(spark: SparkSession, root: str) -> DataFrame:
    """Awards paid more than is obligated to them, kept current by a stream over the payments table."""
    watch = OverdrawnAwards(spark, new_table_dir(spark, "overdrawn_awards"), _current(spark, root, [AWARD, OB], load_order=False))
    return watch.run(stream_table(spark, root, "award_payments"))


def ingest_incremental_extracts(spark: SparkSession, root: str) -> DataFrame:
    """The extract ingest run as a restartable stream over the landing table."""
    state_dir = new_table_dir(spark, "extract_stream")
    table = new_table_dir(spark, "extract_yearly")
    return streaming_ingest.ingest_incremental_extracts(
        spark, root, read_table(spark, root, "deliveries"), state_dir, table
    )


# ---------------------------------------------------------------------------
# Models
# ---------------------------------------------------------------------------

def deobligation_risk_model(
    spark: SparkSession, root: str, last_training_cohort: int = 2021, first_scored_cohort: int = 2023
) -> DataFrame:
    """Train on cohorts up to ``last_training_cohort``; score awards of cohorts from ``first_scored_cohort``."""
    return models.deobligation_risk(_current(spark, root, models.FEATURE_COLUMNS), last_training_cohort, first_scored_cohort)


def returned_money_forecast(
    spark: SparkSession, root: str, day: str = "2023-10-01", until: str = "2025-10-01", learn_from: str = "2021-10-01"
) -> DataFrame:
    """Money that awards running on ``day`` are expected to return before ``until``, by their payments so far."""
    rows = _current(spark, root, returns.COLUMNS, load_order=False)
    return returns.returned_money_forecast(rows, read_table(spark, root, "award_payments"), day, until, learn_from)


def outlay_rate_forecast(
    spark: SparkSession,
    root: str,
    as_of: str = AS_OF,
    last_training_cohort: int = 2021,
    first_scored_cohort: int = 2022,
) -> DataFrame:
    """Chain-ladder payout curves from older cohorts, applied to active awards of recent cohorts."""
    return models.outlay_forecast(_current(spark, root, [AWARD, FY, OB, OL, END]), as_of, last_training_cohort, first_scored_cohort)


def recipient_entity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Obligations, awards and transactions per recipient entity (ids linked through normalised names)."""
    rows = _current(spark, root, [UEI, NAME, AWARD, OB], load_order=False)
    return entities.recipient_entity_summary(rows, entities.recipient_name_clusters(rows))


def award_modification_audit(spark: SparkSession, root: str) -> DataFrame:
    """Gaps and repeats in each award's modification numbers over the current rows."""
    return audit.award_modification_audit(_current(spark, root, [AWARD, "modification_number"], load_order=False))


def cohort_payout_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of each cohort's net obligations outlayed, by years since first obligation."""
    return models.cohort_payout_curve(models.outlay_development(_current(spark, root, [AWARD, FY, OB, OL, END])))
