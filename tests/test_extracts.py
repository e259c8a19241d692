"""Decoding of landed CSV members, checked against Python's csv module and small made-up files."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import types as T
from fundflow.sources.storage import new_table_dir
from fundflow.sources.tables import read_table

FILES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("archive_name", T.StringType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("member_index", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)
DELIVERIES_SCHEMA = (
    "delivery_id bigint, extract_request string, fiscal_year int, download_type string, status string, "
    "requested_at timestamp_ntz, ready_at timestamp_ntz, received_at timestamp_ntz, file_name string"
)


def python_cells(files):
    """Brute force: every (delivery, member, record, column, value) by Python's csv reader."""
    out = set()
    for r in files:
        name = r["member_name"]
        if name is not None and not name.endswith(".csv"):
            continue
        rows = list(csv.reader(io.StringIO(r["content"], newline="")))
        rows = [x for x in rows if x]
        if not rows:
            continue
        header = rows[0]
        for i, rec in enumerate(rows[1:], start=1):
            for j, col in enumerate(header):
                v = rec[j] if j < len(rec) else ""
                out.add((r["delivery_id"], r["member_index"], i, col, v if v != "" else None))
    return out


# Made-up landed files for the fixtures below.
HEADER_A = "award_id_fain,action_date,federal_action_obligation,total_outlayed_amount_for_overall_award,cfda_number,recipient_name,award_description"
MEMBER_A = (
    HEADER_A + "\r\n"
    'AW1,2023-01-05,100.50,10,10.868,"Smith, Jane","said ""hi""\nand left"\r\n'
    "AW2,2023-02-30,\"1,000.00\",$5,10.868,Plain Co,x\r\n"
    "AW3,02/03/2023,1e+03,NA,10.860,Other,\r\n"
    "AW4,2023-03-01,-2.005,,10.868,Short\n"
)
MEMBER_B = (
    "assistance_listing_number,award_id_fain,total_obligated_amount,action_date\n"
    "10.868,BW1,7,2023-05-01\n"
    "10.8680,BW2,8,2023-05-02\n"
)
MEMBER_NO_PROGRAM = "award_id_fain,federal_action_obligation\nCW1,1\nCW2,2\n"


def made_up_files(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = [
        (1, "req_fy2023_a.zip", "part_a.csv", 0, ts, MEMBER_A),
        (1, "req_fy2023_a.zip", "part_b.csv", 1, ts, MEMBER_B),
        (1, "req_fy2023_a.zip", "readme.txt", 2, ts, "not an extract"),
        (1, "req_fy2023_a.zip", "NOTES.CSV", 3, ts, "x,y\n1,2\n"),
        (2, "req_fy2023_b.zip", None, 0, ts, MEMBER_NO_PROGRAM),
        (3, "req_fy2022_c.zip", "only.txt", 0, ts, "nothing here"),
    ]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def made_up_deliveries(spark):
    t = dt.datetime
    rows = [
        (1, "req", 2023, "prime_transactions", "finished", t(2024, 1, 1), t(2024, 1, 1), t(2024, 1, 1), "a"),
        (2, "req2", 2023, "prime_transactions", "finished", t(2024, 1, 2), t(2024, 1, 2), t(2024, 1, 2), "b"),
        (3, "req", 2022, "prime_transactions", "finished", t(2024, 1, 3), t(2024, 1, 3), t(2024, 1, 3), "c"),
    ]
    return spark.createDataFrame(rows, DELIVERIES_SCHEMA)


# ---------------------------------------------------------------------------
# Brute-force versions of the typed jobs over the landed files
# ---------------------------------------------------------------------------

DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
TS_RE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
NUM_RE = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def py_date(s):
    if s is None or not DATE_RE.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d").date()
    except ValueError:
        return None


def py_ts(s):
    if s is None or not TS_RE.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def py_amount(s):
    if s is None or not NUM_RE.match(s):
        return None
    v = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal("1e16") else None


def py_records(files):
    """(delivery_id, member_index, row_seq, header, fields) of every CSV member record."""
    for r in files:
        if r["member_name"] is not None and not r["member_name"].endswith(".csv"):
            continue
        rows = [x for x in csv.reader(io.StringIO(r["content"], newline="")) if x]
        if not rows:
            continue
        header = rows[0]
        for i, rec in enumerate(rows[1:], start=1):
            vals = [(rec[j] if j < len(rec) else "") or None for j in range(len(header))]
            yield r["delivery_id"], r["member_index"], i, header, vals


def first_index(header, pred):
    for j, h in enumerate(header):
        if pred(h.lower()):
            return j
    return None


def roles(header):
    program = first_index(header, lambda h: "cfda" in h or "program_number" in h)
    ob = header.index("federal_action_obligation") if "federal_action_obligation" in header else first_index(
        header, lambda h: "obligat" in h
    )
    ol = first_index(header, lambda h: "outlay" in h and "total" in h)
    return program, ob, ol


def by_name(header, vals, name):
    return vals[header.index(name)] if name in header else None


@pytest.fixture(scope="module")
def landed(spark, sf001):
    files = read_table(spark, sf001, "extract_files")
    return files, [r.asDict() for r in files.collect()]


def test_each_year_partition_is_written_by_few_tasks(spark):
    from fundflow.sources.storage import new_table_dir, replace_year_partitions

    # Made-up rows of two deliveries, spread over all tasks.
    rows = spark.sql(
        "select id % 2 delivery_id, id row_seq, 2023 fiscal_year, concat('R', id % 2) extract_request,"
        " timestamp_ntz'2023-01-01 00:00:00' received_at from range(0, 400, 1, 8)"
    )
    table = new_table_dir(spark, "test_few_files")
    replace_year_partitions(spark, rows, table)
    stored = spark.read.parquet(table)
    assert stored.count() == 400 and len(stored.inputFiles()) == 2
