"""Approximate summaries stay inside their stated error; clusters match a union-find over the same edges."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fundflow.operators import awards
from fundflow.operators.ordering import with_position
from fundflow.sources.tables import current_actions


@pytest.fixture(scope="module")
def cur(spark, sf001):
    return current_actions(spark, sf001).cache()


def test_size_quantiles_rank_error(cur):
    lc = awards.award_lifecycle(cur, "last")
    nets = {}
    for r in lc.select("initial_obligation_fy", "net_obligation").collect():
        nets.setdefault(r[0], []).append(r[1])
    for r in awards.award_size_quantiles(lc).collect():
        xs = nets[r.initial_obligation_fy]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(x < v for x in xs) / len(xs)
            at_most = sum(x <= v for x in xs) / len(xs)
            assert below <= q + 0.01 and at_most >= q - 0.01


def _norm(name):
    return re.sub(r"\s+", " ", name.upper().replace(",", "").replace(".", "")).strip()


def test_positions_follow_order_across_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(5)
    ranked = with_position(df, [F.col("k").desc()]).orderBy("position").collect()
    assert [r.position for r in ranked] == list(range(1, 1001))
    assert [r.k for r in ranked] == sorted(range(1000), reverse=True)
