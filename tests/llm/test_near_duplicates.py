"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pandas as pd

from fundflow.llm import near_duplicates
from fundflow.llm.jobs import near_duplicates as near_duplicates_of
from fundflow.llm.jobs import table
from fundflow.llm.near_duplicates import may_link
from fundflow.llm.shingles import folded, wide_bits

WORD = re.compile("[^ \t\n\x0b\x0c\r]+")


def shingle_set(text: str | None) -> set:
    """The rule in plain words: five consecutive words, A-Z lower-cased; fewer words are one shingle."""
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = WORD.findall(lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(sets: dict[int, set]) -> dict[int, int]:
    low = {i: i for i in sets}

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            low[max(root(a), root(b))] = min(root(a), root(b))
    return {i: root(i) for i in sets}


def test_groups_equal_a_comparison_of_all_pairs(spark, sf001):
    sets = {r["doc_id"]: shingle_set(r["text"]) for r in table(spark, sf001, "documents").collect()}
    want = components(sets)
    got = near_duplicates_of(spark, sf001).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}
    assert len(set(want.values())) < len(want)


def test_wide_sketches_never_rule_out_a_near_pair():
    r = np.random.default_rng(4)
    sets, group = [], []
    for g, size in enumerate([1, 4, 30, 31, 33, 64, 500, 1020, 1030, 5000]):
        s = r.integers(0, 1 << 63, size, dtype=np.uint64)
        for share in (1, 0.9, 0.76):
            sets.append(np.unique(s[: max(1, round(size * share))]))
            group.append(g)
    rows = pd.DataFrame({"group": range(len(sets)), "n": [len(s) for s in sets], "sketch": [wide_bits(s) for s in sets]})
    for i, j in itertools.combinations(range(len(sets)), 2):
        left, right = may_link(rows.iloc[[i]], rows.iloc[[j]], 75)
        near = group[i] == group[j] and 100 * min(len(sets[i]), len(sets[j])) >= 75 * max(len(sets[i]), len(sets[j]))
        assert left[0] == right[0] and (left[0] or not near)
        if group[i] != group[j] and min(len(sets[i]), len(sets[j])) > 60:
            assert not left[0]


def test_half_a_sketch_is_the_sketch_of_half_the_width():
    s = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 3000, dtype=np.uint64))
    few, many = (np.frombuffer(wide_bits(x), np.uint64) for x in (s[:1000], s))
    while len(many) > len(few):
        many = folded(many[None, :])[0]
    rest = np.frombuffer(wide_bits(s[1000:]), np.uint64)
    while len(rest) > len(few):
        rest = folded(rest[None, :])[0]
    assert (few ^ rest == many).all()


def test_large_buckets_are_compared_in_many_tasks(spark, monkeypatch):
    """Pages of one template, made up, with a few near pairs hidden among them."""
    monkeypatch.setattr(near_duplicates, "PART", 20_000)
    r = random.Random(2)

    def words(n):
        return ["".join(r.choice("abcdefgh") for _ in range(7)) for _ in range(n)]

    template = words(60)
    texts = {i: template + words(25) for i in range(150)}
    for a, b in ((3, 90), (20, 141)):
        texts[b] = texts[a][:-4] + words(4)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    want = components({i: shingle_set(" ".join(t)) for i, t in texts.items()})
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()} == want
    assert want[90] == 3 and want[141] == 20 and want[4] == 4


def test_members_of_a_large_group_are_dealt_once(spark):
    """Made-up buckets: 40 around one group that differ in one member each, and 40 with nothing but a group in common."""
    rows = [(key, m, 100, 0) for key in range(40) for m in range(200) if m != key]
    rows += [(key, 1000 + i, 100, 1000 + i) for key in range(40) for i in range(5)]
    rows += [(100 + key, 10_000 + 50 * key + i, 100, 10_000) for key in range(40) for i in range(50)]
    rows += [(100 + key, 20_000 + key, 100, 20_000 + key) for key in range(40)]
    members = spark.createDataFrame(rows, "key long, member long, n long, group long")
    got = near_duplicates.open_buckets(members).collect()
    together = [r for r in got if r["main"] == 0]
    assert sorted(r["member"] for r in together) == [*range(200), *range(1000, 1005)]
    assert {(r["volume"], r["rest"]) for r in together} == {(205 * 1124, 5 * 1124)}
    apart = {(r["key"], r["member"], r["n"], r["group"]) for r in got if r["main"] == 10_000}
    assert apart == {r for r in rows if r[0] >= 100} and len(got) == len(together) + len(apart)
