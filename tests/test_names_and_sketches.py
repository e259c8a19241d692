"""Misspelt names against all pairs of names, and new awards from sketches against exact counts."""

from __future__ import annotations

import itertools
from collections import defaultdict

import pytest
from fundflow.plans import jobs
from fundflow.sources.tables import current_actions


def one_error(a: str, b: str) -> bool:
    """One insertion, deletion or replacement, or two neighbours swapped."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rests = [(a[i + 1 :], b[i + 1 :]), (a[i:], b[i + 1 :]), (a[i + 1 :], b[i:])]
    return any(x == y for x, y in rests) or (a[i : i + 2] == b[i : i + 2][::-1] and a[i + 2 :] == b[i + 2 :])


def names_of(rows):
    awards = defaultdict(set)
    for r in rows:
        name = " ".join((r["recipient_name"] or "").upper().replace(",", "").replace(".", "").split())
        if name:
            awards[name] |= {r["award_id_fain"]} - {None}
    return awards


def expected(rows):
    names = names_of(rows)
    pairs = itertools.combinations(sorted(names), 2)
    return {(a, b, len(names[a]), len(names[b])) for a, b in pairs if one_error(a, b)}


def test_name_typos_equal_a_comparison_of_all_pairs(spark, sf001):
    rows = current_actions(spark, sf001, ["recipient_name", "award_id_fain"], load_order=False).collect()
    got = jobs.recipient_name_typos(spark, sf001).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_new_awards_are_within_the_allowed_error(spark, folder, request):
    root = request.getfixturevalue(folder)
    seen, years = defaultdict(dict), set()
    for r in current_actions(spark, root, ["recipient_state_code", "award_id_fain", "fiscal_year"], load_order=False).collect():
        if r["recipient_state_code"] is not None and r["award_id_fain"] is not None:
            first = seen[r["recipient_state_code"]]
            first[r["award_id_fain"]] = min(first.get(r["award_id_fain"], 9999), r["fiscal_year"])
            years.add(r["fiscal_year"])
    got = {tuple(r)[:3]: r["new_awards"] for r in jobs.approx_new_awards(spark, root).collect()}
    assert len(got) == len(seen) * len(years) * (len(years) + 1) // 2
    for (state, start, end), estimate in got.items():
        first = seen[state].values()
        assert abs(estimate - sum(start <= y <= end for y in first)) <= 0.05 * sum(y <= end for y in first) + 1e-6
