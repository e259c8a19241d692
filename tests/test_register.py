"""The award register against Python's csv module, and a later delivery that replaces its own year."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io
import re

import pytest

from fundflow.plans import jobs, register
from fundflow.sources.tables import read_table

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def amount(text):
    if not text or not NUMBER.fullmatch(text):
        return None
    return decimal.Decimal(text).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)


def date(text):
    try:
        return dt.date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "") else None
    except ValueError:
        return None


def plain_register(archives, deliveries):
    newest = {}
    for d in deliveries:
        if d["status"] == "finished" and d["download_type"] == "prime_awards":
            key = d["extract_request"], d["fiscal_year"]
            newest[key] = max(newest.get(key, (dt.datetime.min, -1)), (d["received_at"], d["delivery_id"]))
    years = {delivery: year for (_, year), (_, delivery) in newest.items()}
    best = {}
    members = {(m["delivery_id"], m["member_index"]): m for m in archives if m["delivery_id"] in years}
    for (delivery, index), m in members.items():
        if m["member_name"] is not None and not m["member_name"].endswith(".csv"):
            continue
        header, *records = [r for r in csv.reader(io.StringIO(m["content"], newline="")) if r]
        program = next((i for i, h in enumerate(header) if "cfda" in h.lower() or "program_number" in h.lower()), None)
        for place, fields in enumerate(records):
            r = {h: f or None for h, f in zip(header, fields, strict=False)}
            if (program is None or fields[program] == "10.868") and r.get(register.KEY):
                rank = years[delivery], delivery, index, place
                best[r[register.KEY]] = max(best.get(r[register.KEY], ((-1,), None)), (rank, r), key=lambda x: x[0])
    out = set()
    for key, (rank, r) in best.items():
        row = [amount(r.get(c)) for c in register.AMOUNTS]
        out.add((key, r.get("award_id_fain"), rank[0], *row, date(r.get(register.END)), *[r.get(c) for c in register.TEXTS[1:]]))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_register_equals_the_csv_module(spark, folder, request):
    root = request.getfixturevalue(folder)
    got = jobs.award_register_from_archives(spark, root)
    assert got.columns == register.REGISTER
    want = plain_register(*[read_table(spark, root, t).collect() for t in ("award_archives", "deliveries")])
    assert want and {tuple(r) for r in got.collect()} == want
