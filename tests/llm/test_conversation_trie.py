"""The prefix trie of made-up conversations against a plain version, in one and in many partitions."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from fundflow.llm.conversation_trie import NODE, conversation_trie, list_digests
from fundflow.llm.lookup import looked_up

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain(conversations: dict[int, list]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    out = set()
    for node, own in members.items():
        below = [m for m in members if m[: len(node)] == node]
        leaves = [m for m in below if not any(k[:-1] == m for k in members if k)]
        out.add(
            (
                own[0],
                len(node),
                members[node[:-1]][0] if node else None,
                len(own),
                sum(k[:-1] == node for k in members if k),
                len(leaves),
                sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m),
            )
        )
    return out


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_trie_equals_a_plain_version(spark, partitions):
    r = random.Random(3)
    conversations = {c: [(r.choice("ab"), r.choice(["", "one", "two words"])) for _ in range(r.choice([0, 1, 2, 4]))] for c in range(60)}
    conversations[7] = [("a", f"turn {k % 3}") for k in range(300)]  # longer than a partition
    conversations[70] = conversations[7][:200] + [("b", "end")]
    rows = [(c, t * 2, role, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    rows.append((None, 0, "a", "no conversation", "x"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
        nodes, ends = conversation_trie(spark.createDataFrame(rows, SCHEMA), ids)
        got = [tuple(r) for r in nodes.drop("node1", "node2").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words").collect()]
        digests = {r["digest"] for r in list_digests(ends, NODE, "conv_id").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = plain(conversations)
    assert len(got) == len(want) and set(got) == want
    ended = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        ended[tuple(turns)].append(str(c))
    assert digests == {hashlib.sha256(",".join(c).encode()).hexdigest() for c in ended.values()}


def test_order_of_turns_and_missing_parts(spark):
    rows = [(1, 5, None, "b", "x"), (1, None, "u", None, "x"), (2, 1, "u", "", "x"), (2, 2, "", "b", "x")]
    nodes, _ = conversation_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r["depth"], r["n_convs"]) for r in nodes.collect()) == [(0, 2), (1, 2), (2, 2)]


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none)[0].isEmpty()
    silent = spark.createDataFrame([(4,), (2,)], "conv_id long")
    root = conversation_trie(none, silent)[0].first()
    assert (root["conv_id"], root["depth"], root["n_convs"], root["n_leaves"]) == (2, 0, 2, 1)


def test_frequent_and_rare_keys_find_their_row(spark):
    keys = [1] * 50 + list(range(2, 40)) + [None]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, i long")
    facts = spark.createDataFrame([(k, keys.count(k), k * 10) for k in range(1, 60)], "k long, uses long, v long")
    got = looked_up(rows, facts, ["k"], "uses", frequent=10)
    assert sorted((r["i"], r["v"]) for r in got.collect()) == [(i, k * 10) for i, k in enumerate(keys) if k]
