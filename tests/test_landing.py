"""Landing delivered files: ZIP members and bare CSV files become landing-table rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile

from fundflow.functions.exprs import date_text
from fundflow.sources.landing import land_files

# Made-up extract content for the test.
CSV_A = "award_id_fain,cfda_number,federal_action_obligation\nA1,10.868,5\nA2,10.860,6\n"
CSV_B = 'award_id_fain,recipient_name\nB1,"Smith, Jane"\n'


def make_landing():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with zipfile.ZipFile(os.path.join(root, "req_fy2023_transactions_1.zip"), "w") as z:
        z.writestr("part_a.csv", CSV_A)
        z.writestr("readme.txt", "not an extract")
        z.writestr("part_b.csv", CSV_B)
        z.writestr("NOTES.CSV", "x\n1\n")
    with open(os.path.join(root, "req_fy2022_transactions_2.zip"), "w") as f:
        f.write(CSV_A)  # a bare CSV delivered under a .zip name
    return root


def test_zip_members_and_bare_files(spark):
    rows = land_files(spark, make_landing()).collect()
    got = {(r.archive_name, r.member_name, r.member_index): r.content for r in rows}
    assert got == {
        ("req_fy2023_transactions_1.zip", "part_a.csv", 0): CSV_A,
        ("req_fy2023_transactions_1.zip", "readme.txt", 1): "not an extract",
        ("req_fy2023_transactions_1.zip", "part_b.csv", 2): CSV_B,
        ("req_fy2023_transactions_1.zip", "NOTES.CSV", 3): "x\n1\n",
        ("req_fy2022_transactions_2.zip", None, 0): CSV_A,
    }


def test_date_text(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 5),), (None,)], "d date")
    got = [r[0] for r in df.select(date_text("d")).collect()]
    assert got == ["Jan 5, 2023", "—"]
    assert df.select(date_text("d", long_month=True)).first()[0] == "January 5, 2023"
