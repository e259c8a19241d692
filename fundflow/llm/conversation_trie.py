"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

Conversations that are equal as a whole collapse into one weighted sequence first, with the list
of those that end there. A sequence that is a proper prefix of another ends inside the trie; the
rest, found by an anti-join, are its leaves. Every node is then the sum of the weighted sequences
that pass through it.

A node is named by a running polynomial over hashes of its turns (two of 64 bits). Turns are sorted
across partitions, and what a partition needs to know of the conversation it continues is
carried in afterwards, so a conversation may be longer than any task could hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.llm.lookup import looked_up
from fundflow.llm.text import text_of
from fundflow.sources.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BASE = 0x9E3779B97F4A7C15
NODE = ["node1", "node2", "depth"]
SUMS = ["node1", "node2", "words"]


def powers(n: int) -> np.ndarray:
    """``BASE`` to the power of 0 to n, modulo 2^64."""
    x = np.full(n + 1, BASE, np.uint64)
    x[0] = 1
    return np.multiply.accumulate(x)


def running(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums up to each turn, and before it, from the start of its conversation or of the partition. Rows come sorted."""
    nothing = dict.fromkeys(["depth", *SUMS], 0)
    last, so_far = None, nothing
    for rows in batches:
        if rows.empty:
            continue
        ids = rows["conv_id"].to_numpy()
        starts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
        length = np.diff([*starts, len(ids)])
        begun = so_far if ids[0] == last else nothing
        place = np.arange(len(ids)) - np.repeat(starts, length)
        weight = powers(int(place.max()))[place]
        weight[: length[0]] *= np.uint64(pow(BASE, begun["depth"], 1 << 64))
        place[: length[0]] += begun["depth"]
        out = {"conv_id": ids, "part": rows["part"].to_numpy(), "depth": place + 1}
        for name in SUMS:
            own = rows[name].to_numpy().view(np.uint64) * (weight if name != "words" else np.uint64(1))
            upto = np.cumsum(own, dtype=np.uint64)
            earlier = (upto - own)[starts]
            earlier[0] = -np.array(begun[name], np.uint64)
            upto -= np.repeat(earlier, length)
            out[name], out[f"before_{name}"] = upto.view(np.int64), (upto - own).view(np.int64)
        out = pd.DataFrame(out)
        last, so_far = ids[-1], {c: int(out[c].iloc[-1]) % (1 << 64) for c in nothing}
        yield out


def _joined(carry: dict, own: dict) -> dict:
    """The sums of a conversation after one more part of it."""
    factor = pow(BASE, carry["depth"], 1 << 64)
    sums = {c: carry[c] + own[c] * (factor if c != "words" else 1) for c in SUMS}
    return {c: x % (1 << 64) for c, x in sums.items()} | {"depth": carry["depth"] + own["depth"]}


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth`` of each prefix with its name and number of words, and those of the prefix before it."""
    role, text = text_of("role"), text_of("text")
    narrow = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.xxhash64(role, text).alias("node1"),
        F.xxhash64(F.lit(1), role, text).alias("node2"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "node1", "node2")]
    rows = stored(narrow, "turns").repartitionByRange(*order).sortWithinPartitions(*order)
    columns = ", ".join(f"{c} long, before_{c} long" for c in SUMS)
    sums = rows.withColumn("part", F.spark_partition_id()).mapInPandas(running, f"conv_id long, part int, depth long, {columns}")
    sums = stored(sums, "prefixes")

    # The parts of a conversation lie at the end of one partition and at the start of the next ones.
    ends = sums.groupBy("part").agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last"))
    ends = F.broadcast(stored(ends, "partition_ends"))  # one row a partition
    tails = sums.join(ends, "part").where("conv_id = last").groupBy("part", "first", "last").agg(
        F.max("depth").alias("depth"), *[F.max_by(c, "depth").alias(c) for c in SUMS]
    )
    carried, open_id, carry = {}, None, {}
    for tail in tails.orderBy("part").collect():
        if tail["first"] == open_id:
            carried[tail["part"], open_id] = carry
        carry = _joined(carry if tail["last"] == open_id else dict.fromkeys(["depth", *SUMS], 0), tail.asDict())
        open_id = tail["last"]
    if not carried:
        return sums.drop("part")

    def continued(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for key, own in rows.groupby(["part", "conv_id"]):
                carry = carried[key]
                factor = np.uint64(pow(BASE, carry["depth"], 1 << 64))
                moved = {"depth": own["depth"] + carry["depth"]}
                for c in (p + c for c in SUMS for p in ("", "before_")):
                    x = own[c].to_numpy().view(np.uint64) * (factor if "node" in c else np.uint64(1))
                    moved[c] = (x + np.uint64(carry[c.removeprefix("before_")])).view(np.int64)
                yield own.assign(**moved)

    keys = F.broadcast(turns.sparkSession.createDataFrame(list(carried), "part int, conv_id long"))
    late = sums.join(keys, ["part", "conv_id"]).select(*sums.columns).mapInPandas(continued, sums.schema)
    early = sums.join(keys, ["part", "conv_id"], "left_anti").select(*sums.columns)
    return stored(early.union(late).drop("part"), "prefixes")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Return the nodes of the trie, and ``node1, node2, depth, conv_id``, the node that each conversation ends at.

    A node stands for a distinct sequence of first turns (``role, text``), down from the empty
    sequence at the root, and has the columns

    * ``node1, node2, depth``: its name, the same for equal sequences; ``conv_id``: its smallest member;
    * ``parent_conv_id``: the smallest member of its parent, null for the root;
    * ``n_convs``: conversations that begin with it; ``n_children``; ``n_leaves``: childless nodes below, itself included;
    * ``saved_words``: words that need not be read again if each node below, itself included, is read once.

    ``turns`` has ``conv_id, turn, role, text``. Turns are ordered by number, null first; those of
    one number by a digest of their content. A null role or text is empty. Repeated rows are
    repeated turns, and rows without a ``conv_id`` are left out. ``conversations`` (``conv_id``)
    may name conversations without any turn, which end at the root. Without turns and
    conversations there is no node. Other columns are not read.
    """
    prefixes = _prefixes(turns)
    zero = F.lit(0).cast("long")
    whole = prefixes.groupBy("conv_id").agg(F.max("depth").alias("depth"), *[F.max_by(c, "depth").alias(c) for c in SUMS])
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        silent = named.join(whole, "conv_id", "left_anti")
        whole = whole.unionByName(silent.select("conv_id", *[zero.alias(c) for c in ("depth", *SUMS)]))
    whole = stored(whole, "conversations")
    sequences = whole.groupBy(*NODE, "words").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    sequences = stored(sequences, "sequences")

    # All prefixes of each distinct sequence, with the words from the prefix's last turn to the end.
    of = sequences.select("conv_id", F.col("words").alias("all"), F.col("depth").alias("end"), "weight")
    parents = [F.col(f"before_{c}").alias(f"parent_{c}") for c in NODE[:2]]
    steps = prefixes.join(of, "conv_id").select("conv_id", *NODE, *parents, "end", "weight", (F.col("all") - F.col("before_words")).alias("rest"))
    no_parents = [F.lit(None).cast("long").alias(f"parent_{c}") for c in NODE[:2]]
    root = of.select("conv_id", *[zero.alias(c) for c in NODE], *no_parents, "end", "weight", F.col("all").alias("rest"))
    steps = stored(steps.unionByName(root), "steps")

    # A node's smallest member owns it, and then all further nodes of its own sequence.
    nodes = steps.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("weight").alias("n_convs"),
        F.sum(F.col("weight") * F.col("rest")).alias("read"),
        F.min_by("rest", "conv_id").alias("own_rest"),
        *[F.min(f"parent_{c}").alias(f"parent_{c}") for c in NODE[:2]],
    )
    nodes = stored(nodes, "nodes")
    owned = nodes.groupBy("conv_id").agg(F.max("own_rest").alias("owned"))
    inner = steps.where("depth < end").select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    facts = sequences.select("conv_id").join(owned, "conv_id", "left").join(leaves, "conv_id", "left")
    below = steps.select("conv_id", *NODE).join(facts, "conv_id").groupBy(*NODE).agg(
        F.sum("owned").alias("once"), F.count("leaf").alias("n_leaves")
    )

    up = [F.col("parent_node1").alias("node1"), F.col("parent_node2").alias("node2"), (F.col("depth") - 1).alias("depth")]
    children = nodes.where("depth > 0").groupBy(*up).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(below, NODE).join(children, NODE, "left").join(owned, "conv_id").withColumn("n_children", F.coalesce("n_children", zero))
    # Read once, the words below a node are those that its sequences own; its owner has more than these.
    saved = F.col("read") - (F.col("once") - F.col("owned") + F.col("own_rest"))
    nodes = stored(nodes.withColumn("saved_words", saved), "nodes")

    parents = nodes.where("n_children > 0").select(
        F.col("node1").alias("parent_node1"), F.col("node2").alias("parent_node2"), (F.col("depth") + 1).alias("depth"),
        F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("uses"),
    )
    columns = [*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words"]
    under = looked_up(nodes.where("depth > 0"), parents, ["parent_node1", "parent_node2", "depth"], "uses").select(*columns)
    top = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns)
    return top.unionByName(under), whole.select(*NODE, "conv_id")


def list_digests(rows: DataFrame, key: list[str], value: str) -> DataFrame:
    """``key, digest``: the SHA-256 (hex) of each group's values as text, ascending and comma-joined.

    Values stream through the digest, so a group of any size takes no memory.
    """

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, digest = None, None
        for batch in batches:
            out = []
            for name, group in batch.groupby(key, sort=False):
                text = ",".join(map(str, group[value].tolist())).encode()
                if name == now:
                    digest.update(b"," + text)
                    continue
                if digest:
                    out.append((*now, digest.hexdigest()))
                now, digest = name, hashlib.sha256(text)
            yield pd.DataFrame(out, columns=[*key, "digest"])
        if digest:
            yield pd.DataFrame([(*now, digest.hexdigest())], columns=[*key, "digest"])

    schema = ", ".join(f"{c} {t}" for c, t in rows.select(*key).dtypes) + ", digest string"
    ordered = rows.select(*key, value).repartition(*key).sortWithinPartitions(*key, value)
    return ordered.mapInPandas(digested, schema)


def digest_or_empty(digest: Column) -> Column:
    """The digest, or that of the empty list."""
    return F.coalesce(digest, F.sha2(F.lit(""), 256))
