"""Ten made-up transactions with worked answers, covering nulls, signs and outlay policies."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fundflow.sources.tables import with_load_order

SCHEMA = T.StructType(
    [
        T.StructField("row_seq", T.LongType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("award_id_fain", T.StringType()),
        T.StructField("action_date", T.DateType()),
        T.StructField("federal_action_obligation", T.DecimalType(18, 2)),
        T.StructField("total_outlayed_amount_for_overall_award", T.DecimalType(18, 2)),
        T.StructField("period_of_performance_current_end_date", T.DateType()),
        T.StructField("recipient_name", T.StringType()),
        T.StructField("recipient_state_code", T.StringType()),
        T.StructField("recipient_city_name", T.StringType()),
        T.StructField("awarding_sub_agency_name", T.StringType()),
        T.StructField("cfda_number", T.StringType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
    ]
)


def _d(s):
    return dt.date.fromisoformat(s) if s else None


def _m(x):
    return None if x is None else Decimal(x).quantize(Decimal("0.01"))


# row_seq, year, award, action date, obligation, outlay, end date, recipient, state
ROWS = [
    (1, 2022, "A", "2021-10-15", 1000, 400, "2023-09-30", "Acme Farm", "IA"),
    (2, 2022, "B", "2022-01-10", 500, 700, "2025-03-31", "Birch LLC", "MN"),
    (3, 2022, "C", "2022-01-20", -50, 80, "2022-12-31", "Cedar Co", "WI"),
    (4, 2022, "D", "2022-09-30", 300, None, None, "Acme Farm", "NE"),
    (5, 2023, "A", "2022-10-01", -200, 600, "2024-06-30", "Acme Farm", "IA"),
    (6, 2023, "A", "2023-03-05", 0, 550, None, "Acme Farm", "IA"),
    (7, 2023, "E", "2023-03-06", 400, 100, "2024-07-01", "Infinity Solar", "OH"),
    (8, 2023, "E", "2023-04-02", -400, None, None, "Infinity Solar", "OH"),
    (9, 2023, "F", "2023-04-03", None, None, "2026-01-01", None, None),
    (10, 2023, None, "2023-04-04", 60, 10, "2026-01-01", "Birch LLC", "MN"),
]

AS_OF = "2024-07-01 00:00:00"


def golden_rows(spark: SparkSession) -> DataFrame:
    data = [
        (seq, fy, award, _d(ad), _m(ob), _m(ol), _d(end), name, state, None, None, "10.868", fy - 2000, f"fy{fy}.csv")
        for seq, fy, award, ad, ob, ol, end, name, state in ROWS
    ]
    return with_load_order(spark.createDataFrame(data, SCHEMA))
