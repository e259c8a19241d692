"""Mixing: interleave sources so that any stretch of the corpus holds them in their target weights.

Each source is cut into blocks of equal volume. With integer weights w that add up to W,
block j of a source is released at turn floor(j * W / w) and due by turn
ceil((j + 1) * W / w); at every turn the released block that is due first is taken. Such a
schedule keeps every source within less than one block of its exact share at all times, and
it repeats after W turns. So one short cycle is worked out, and each document finds its
turn from the number of its block alone.

When a source runs out, its turns are skipped and the others keep their proportions; no
document is dropped or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.llm.text import text_of
from fundflow.sources.storage import broadcast_if_small, checkpointed

BLOCK_BYTES = 1 << 18
# Weights are rounded to integers that add up to about this number, the length of a cycle.
CYCLE = 1000
# A source's running volume is summed in this many hash ranges side by side.
RANGE_BITS = 12


def cycle_of(weights: Column) -> Column:
    """The source (its place in the array of integer weights) that has each turn of one cycle."""
    length = F.aggregate(weights, F.lit(0), lambda a, w: a + w)

    def turn(state: Column, now: Column) -> Column:
        all_turns = F.size(state["turns"])
        due = F.transform(
            weights,
            lambda w, i: F.when(
                F.floor(F.get(state["done"], i) * all_turns / w) <= now,
                F.struct(F.ceil((F.get(state["done"], i) + 1) * all_turns / w).alias("by"), i.alias("source")),
            ),
        )
        # The one-element array names the choice, so that it is made once a turn.
        return F.transform(
            F.array(F.array_min(due)["source"]),
            lambda chosen: F.struct(
                F.transform(state["done"], lambda d, i: d + F.when(i == chosen, 1).otherwise(0)).alias("done"),
                F.transform(state["turns"], lambda s, t: F.when(t == now, chosen).otherwise(s)).alias("turns"),
            ),
        )[0]

    start = F.struct(
        F.transform(weights, lambda w: F.lit(0)).alias("done"), F.array_repeat(F.lit(-1), length).alias("turns")
    )
    return F.aggregate(F.sequence(F.lit(0), length - 1), start, turn, lambda state: state["turns"])


def turns_by_source(shares: DataFrame, cycle: int = CYCLE) -> DataFrame:
    """From ``source, share`` to ``source, weight, cycle, turns``: integer weights and each source's turns in a cycle."""
    one = shares.groupBy().agg(F.sort_array(F.collect_list(F.struct("source", "share"))).alias("all"))
    total = F.aggregate("all", F.lit(0.0), lambda a, x: a + x["share"])
    weight = F.transform("all", lambda x: F.greatest(F.round(x["share"] * cycle / F.col("total")).cast("int"), F.lit(1)))
    turns = (
        one.where(F.size("all") > 0)
        .withColumn("total", total)
        .withColumn("weights", weight)
        .select("all", "weights", cycle_of(F.col("weights")).alias("turns"))
    )
    return turns.select(F.posexplode("all").alias("i", "of"), "weights", "turns").select(
        "of.source",
        F.get("weights", "i").alias("weight"),
        F.size("turns").alias("cycle"),
        F.filter(F.transform("turns", lambda s, t: F.when(s == F.col("i"), t)), lambda t: t.isNotNull()).alias("turns"),
    )


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, block_bytes: int = BLOCK_BYTES, cycle: int = CYCLE
) -> DataFrame:
    """Add ``block`` (within the row's source), ``turn`` and ``at`` to every row; ordered by ``turn, at`` the corpus is mixed.

    ``weights`` maps sources to the shares of bytes they should have; they need not add up
    to 1, and a source that is not named gets the least weight. Without ``weights`` a source
    weighs as the square root of its bytes, which lifts small sources.

    Rows without a source form the source ``''``. Null and empty texts have no bytes and lie
    in the block of the row before. A text longer than a block takes the turns that it covers.
    Rows of a source are ordered by a hash of id and text. An empty table gives an empty
    result. An input column named like an added one is replaced. The number of sources must
    suit one task (thousands); rows of a source need not.
    """
    docs = docs.withColumns(
        {
            "_source": F.coalesce("source", F.lit("")),
            "_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
            "at": F.xxhash64("doc_id", text_of()),
        }
    ).withColumn("_range", F.shiftright("at", 64 - RANGE_BITS))
    sums = checkpointed(docs.groupBy("_source", "_range").agg(F.sum("_bytes").alias("_sum")))
    share = F.sqrt(F.sum("_sum")) + 1
    if weights is not None:
        named = F.create_map(*[F.lit(x) for source, w in weights.items() for x in (source, float(w))])
        share = F.coalesce(F.try_element_at(named, F.col("_source")), F.lit(0.0))
    turns = turns_by_source(sums.groupBy("_source").agg(share.alias("share")).withColumnRenamed("_source", "source"), cycle)
    turns = broadcast_if_small(checkpointed(turns.select(F.col("source").alias("_source"), "weight", "cycle", "turns")))

    in_source = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    in_range = Window.partitionBy("_source", "_range").orderBy("at", "_bytes").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("_source", "_range", F.coalesce(F.sum("_sum").over(in_source), F.lit(0)).alias("_before"))
    start = F.col("_before") + F.coalesce(F.sum("_bytes").over(in_range), F.lit(0))
    turn = F.floor(F.col("block") / F.col("_of.weight")) * F.col("_of.cycle") + F.get(
        F.col("_of.turns"), (F.col("block") % F.col("_of.weight")).cast("int")
    )
    return (
        docs.join(before, ["_source", "_range"])
        .withColumn("block", F.floor(start / block_bytes))
        .join(turns.select("_source", F.struct("weight", "cycle", "turns").alias("_of")), "_source")
        .withColumn("turn", turn)
        .drop("_source", "_bytes", "_range", "_before", "_of")
    )
