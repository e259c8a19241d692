"""Near duplicates: link documents whose sets of five-word shingles are at least 75 % alike.

Documents with equal sets become one class at once, however many they are. Each class then
meets others through its parity sketches: classes that share a block of a sketch form a
bucket. A bucket's members are compared with two of them only, not with each other: the one
that most other classes share blocks with (the original that copies were made from) and one
drawn by lot. Size and a short bit sketch rule out most pairs before any text is read, and
the rest are compared exactly.

In the first round all buckets draw from one order of the classes, so that the many buckets
of a large group agree on whom to compare with, and its members meet few others. Buckets whose
members are all connected are then done. Those too large for one task go on, each with lots of
its own, until a whole such round finds no further link. Whatever is still unconnected then is
compared in full. Open buckets around the same large group have most members in common and are
put together first, so that a member is sent once and not once a bucket. Each is then cut into
parts, and each pair of parts is a task of its own. It compares sketches as wide as the sets are large first, and reads the sets of those members
only that may have a link.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm.shingles import BITS, folded, level_keys, parity_bits, shingles, similar, wide_bits
from fundflow.llm.text import slices
from fundflow.operators.graph import connected_components
from fundflow.sources.storage import broadcast_if_small, stored

PERCENT = 75
# Shingles in a part of a bucket; a member counts as so many more than it has.
PART = 1 << 22
MEMBER = 1 << 10
# Buckets are put together if that takes at most so many times the comparisons.
MORE_WORK = 2
# Texts that are read into shingles at once.
TEXTS = 500


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n, set1, set2, bits, keys`` of each text: its shingles' number, digest and sketches."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longs = pa.list_(pa.int64())
        for batch in slices(batches, TEXTS):
            sets = [shingles(t) for t in batch["text"].to_pylist()]
            columns = {
                "doc_id": batch["doc_id"],
                "n": pa.array([len(s) for s in sets], pa.int64()),
                "set1": pa.array([int(s.sum().view("int64")) if len(s) else 0 for s in sets], pa.int64()),
                "set2": pa.array([int((s * s).sum().view("int64")) if len(s) else 0 for s in sets], pa.int64()),
                "bits": pa.array([parity_bits(s) for s in sets], longs),
                "keys": pa.array([level_keys(s) for s in sets], longs),
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n long, set1 long, set2 long, bits array<long>, keys array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketched, schema)


def linked_pairs(pairs: DataFrame, classes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose texts are alike, after sketches have ruled out what they can."""
    side = {x: classes.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}")) for x in "ab"}
    met = pairs.join(side["a"], "a").join(side["b"], "b")
    distance = sum(F.bit_count(F.get("bits_a", F.lit(i)).bitwiseXOR(F.get("bits_b", F.lit(i)))) for i in range(BITS))
    # Sets that share p % of their union differ in at most (100 - p) / (100 + p) of their summed sizes.
    total = F.col("n_a") + F.col("n_b")
    possible = (distance * (100 + percent) <= total * (100 - percent)) & (
        100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    )
    met = stored(met.where(possible).select("a", "b"), "pairs")
    wanted = broadcast_if_small(met.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = texts.join(wanted, "doc_id", "left_semi")
    read = met.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, TEXTS):
            known = functools.lru_cache(256)(shingles)
            texts = zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist(), strict=True)
            near = pa.array([similar(known(x), known(y), percent) for x, y in texts], pa.bool_())
            yield batch.select(["a", "b"]).filter(near)

    return read.select("a", "b", "text_a", "text_b").mapInArrow(alike, "a long, b long")


def links_between(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links from left to right members (``member, group, set``), as few as connect all groups that have any."""
    sets = [np.frombuffer(s, np.uint64) for s in right["set"]]
    sizes = np.array([len(s) for s in sets])
    everything, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(everything, kind="stable")
    everything, owner = everything[order], owner[order]
    names, group = np.unique(np.concatenate([left["group"], right["group"]]), return_inverse=True)
    now, members = np.arange(len(names)), right["member"].to_numpy()
    of_left, of_right = group[: len(left)], group[len(left) :]
    out = []
    for member, own, s in zip(left["member"], of_left, left["set"], strict=True):
        s = np.frombuffer(s, np.uint64)
        first, last = np.searchsorted(everything, s), np.searchsorted(everything, s, side="right")
        times = last - first
        places = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
        both = np.bincount(owner[places], minlength=len(sets))
        near = np.flatnonzero((100 * both >= percent * (len(s) + sizes - both)) & (now[of_right] != now[own]))
        met, one_each = np.unique(now[of_right[near]], return_index=True)
        out += [(member, other) for other in members[near[one_each]]]
        now[np.isin(now, met)] = now[own]
    return out


def may_link(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which left and which right members (``group, n, sketch``) may be near one of another group on the other side."""
    found = np.zeros(len(left), bool), np.zeros(len(right), bool)
    n, of = [side["n"].to_numpy() for side in (left, right)], [side["group"].to_numpy() for side in (left, right)]
    bands = [side.groupby(side["sketch"].map(len)).indices for side in (left, right)]
    for a_width, a in bands[0].items():
        for b_width, b in bands[1].items():
            if not a_width <= 2 * b_width <= 4 * a_width:  # such sizes are never near
                continue
            x, y = (np.frombuffer(b"".join(side["sketch"].iloc[i]), np.uint64).reshape(len(i), -1) for side, i in ((left, a), (right, b)))
            x, y = folded(x) if a_width > b_width else x, folded(y) if b_width > a_width else y
            for i, sketch in zip(a, x, strict=True):
                distance = np.bitwise_count(y ^ sketch).sum(1, dtype=np.int64)
                near = (distance * (100 + percent) <= (n[0][i] + n[1][b]) * (100 - percent)) & (of[1][b] != of[0][i])
                found[0][i] |= near.any()
                found[1][b] |= near
    return found


def open_buckets(members: DataFrame) -> DataFrame:
    """The buckets to compare in full: ``main, key, member, n, group, volume, rest``.

    ``main`` is the largest group of a bucket, whose members need not be compared with each other;
    ``volume`` is the size of the whole bucket and ``rest`` that of its other groups. Of buckets with
    the same members there is one. Those with the same largest group become one, without a key,
    unless they have too few members in common. Pairs that are alone in their bucket are left out.
    """
    size = F.col("n") + MEMBER
    groups = members.groupBy("key", "group").agg(
        F.count("*").alias("members"),
        F.sum(size).alias("volume"),
        *[F.sum(F.xxhash64("member", F.lit(i)) % (1 << 40)).alias(f"digest{i}") for i in range(2)],
    )
    sums = [F.sum(c).alias(c) for c in ("members", "volume", "digest0", "digest1")]
    buckets = groups.groupBy("key").agg(*sums, F.max(F.struct("volume", "group")).alias("main"))
    buckets = buckets.where("members > 2 and volume > main.volume").dropDuplicates(["volume", "digest0", "digest1"])
    buckets = buckets.select("key", F.col("main.group").alias("main"), "volume", (F.col("volume") - F.col("main.volume")).alias("rest"))
    buckets = stored(buckets, "open_buckets")

    work = F.col("volume").cast("double") * F.col("rest")
    whole = stored(members.join(buckets, "key").select("main", "member", "n", "group").distinct(), "open_buckets")
    joint = whole.groupBy("main").agg(F.sum(size).alias("volume"), F.sum(F.when(F.col("group") != F.col("main"), size)).alias("rest"))
    apart = buckets.groupBy("main").agg(F.sum(work).alias("apart"))
    joint = stored(joint.join(apart, "main").where(work <= MORE_WORK * F.col("apart")).drop("apart"), "open_buckets")

    columns = ["main", "key", "member", "n", "group", "volume", "rest"]
    single = members.join(buckets.join(joint, "main", "left_anti"), "key")
    return whole.join(joint, "main").withColumn("key", F.lit(None).cast("long")).select(*columns).union(single.select(*columns))


def remaining_links(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all groups with near members in a common bucket.

    ``members`` are ``key, member, n, group``. Pairs that are alone in their bucket must have been
    compared before.
    """
    parts = {"rows": F.ceil(F.col("rest") / PART).cast("int"), "columns": F.ceil(F.col("volume") / PART).cast("int")}
    dealt = open_buckets(members).withColumns(parts)
    place = {x: F.pmod(F.xxhash64("member"), F.col(x)).cast("int") for x in ("rows", "columns")}
    every = {x: F.explode(F.sequence(F.lit(0), F.col(x) - 1)) for x in ("rows", "columns")}
    what = ["main", "key", "member", "group", "n"]
    left = dealt.where("group != main").select(*what, F.lit(True).alias("left"), place["rows"].alias("row"), every["columns"].alias("column"))
    right = dealt.select(*what, F.lit(False).alias("left"), every["rows"].alias("row"), place["columns"].alias("column"))
    tasks = stored(left.union(right), "comparisons")

    def with_sets(tasks: DataFrame, name: str, form: Callable[[np.ndarray], bytes]) -> DataFrame:
        """The tasks' rows with their members' shingles in the given form."""

        @F.pandas_udf("binary")
        def formed(text: pd.Series) -> pd.Series:
            return text.map(lambda t: form(shingles(t)))

        wanted = broadcast_if_small(tasks.select(F.col("member").alias("doc_id")).distinct())
        of = texts.join(wanted, "doc_id", "left_semi").select(F.col("doc_id").alias("member"), formed("text").alias(name))
        return tasks.join(stored(of, name), "member")

    def hopeful(rows: pd.DataFrame) -> pd.DataFrame:
        sides = rows[rows["left"]], rows[~rows["left"]]
        return pd.concat([side[may] for side, may in zip(sides, may_link(*sides, percent), strict=True)])[columns]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(links_between(rows[rows["left"]], rows[~rows["left"]], percent), columns=["a", "b"], dtype="int64")

    task, columns = ["main", "key", "row", "column"], tasks.columns
    tasks = stored(with_sets(tasks, "sketch", wide_bits).groupBy(*task).applyInPandas(hopeful, tasks.schema), "comparisons")
    return with_sets(tasks, "set", np.ndarray.tobytes).groupBy(*task).applyInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every document.

    Documents are linked when their shingle sets share ``percent`` of their union;
    ``component_id`` is the smallest ``doc_id`` that can be reached over links.

    Null, empty and blank texts have no shingles and link with nothing. A text of fewer than
    five words is one shingle. Ids should be unique: rows that repeat an id are one document
    whose text is the one with the smallest digest, though each gets its own row. A row
    without an id is in no group. An empty table gives an empty result. Other columns are not read.
    """
    sketches = stored(sketch_documents(docs), "sketches")
    filled = sketches.where("n > 0 and doc_id is not null")
    equal = stored(filled.groupBy("set1", "set2", "n").agg(F.min("doc_id").alias("first")), "classes")
    classes = filled.join(equal.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")

    keys = classes.select(F.col("doc_id").alias("member"), "n", F.explode("keys").alias("key"))
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "bucket_sizes")
    members = stored(keys.join(shared, "key"), "buckets")
    weight = members.groupBy("member").agg(F.sum("size").alias("weight"))
    members = stored(members.join(weight, "member").select("key", "member", "n", "weight", F.col("member").alias("group")), "buckets")

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    links, groups, lot, drawing = None, None, 0, members
    while True:
        who = [F.col("member").alias("member"), F.col("group").alias("group")]
        pivots = drawing.groupBy("key").agg(
            F.max(F.struct("weight", -F.col("member"), *who)).alias("central"),
            F.min(F.struct(F.xxhash64(F.lit(lot), F.col("key") if lot else F.lit(0), "member"), *who)).alias("drawn"),
        )
        both = F.array(*[F.struct(f"{p}.member", f"{p}.group") for p in ("central", "drawn")])
        pivots = stored(pivots.select("key", both.alias("pivots")), "pivots")
        pairs = (
            drawing.join(pivots, "key")
            .select("member", "group", F.explode(F.array_distinct("pivots")).alias("pivot"))
            .where("group != pivot.group")
            .select(F.least("member", "pivot.member").alias("a"), F.greatest("member", "pivot.member").alias("b"))
            .distinct()
        )
        found = stored(linked_pairs(pairs, classes, texts, percent), "links")
        if not found.isEmpty():
            groups = stored(connected_components(found if links is None else links.union(found)), "groups")
            links = groups.select("node", "component")
            members = members.drop("group").join(links.toDF("member", "group"), "member", "left")
            members = members.withColumn("group", F.coalesce("group", "member"))
            open_keys = members.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
            members = stored(members.join(stored(open_keys.select("key"), "open_buckets"), "key"), "buckets")
        elif lot:
            break
        large = members.groupBy("key").agg(F.sum(F.col("n") + MEMBER).alias("volume")).where(F.col("volume") > PART)
        large = stored(large.select("key"), "large_buckets")
        if large.isEmpty():
            break
        drawing = members.join(large, "key")
        lot += 1

    found = stored(remaining_links(members, texts, percent), "links")
    if not found.isEmpty():
        groups = stored(connected_components(found if links is None else links.union(found)), "groups")

    result = sketches.join(equal, ["set1", "set2", "n"], "left")
    if groups is not None:
        result = result.join(groups.withColumnRenamed("node", "first"), "first", "left")
    else:
        result = result.withColumn("component", F.lit(None).cast("long"))
    return result.select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first", "doc_id").alias("component_id")
    )
