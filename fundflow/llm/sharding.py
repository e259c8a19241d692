"""Sharding: cut a corpus into a fixed number of shards of nearly equal size in bytes.

Rows are ordered by a hash of their text, so equal texts lie side by side. A sample of
keys, drawn in proportion to row size, gives splitters that cut the key space into many
ranges of similar weight; a text that fills several ranges gets one of its own. The exact
size of every range is then summed. A range that is still overfull is subdivided by text.
At last each part, largest first, goes to the shard that holds least.

Equal texts go to one shard. Only where a text has so many copies that the shards would be
uneven are its copies divided.

Only sums per range reach the driver. Their number follows the row count (one range for
``ROWS_PER_RANGE`` rows at the least), so no task ever numbers many more rows than that.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.llm.text import text_of
from fundflow.sources.storage import checkpointed

ROW_OVERHEAD = 8
RANGES_PER_SHARD = 64
ROWS_PER_RANGE = 1_000_000
SAMPLES_PER_RANGE = 16
# A range above this part of a shard is subdivided, whatever its number of rows.
OVERFULL = 1 / 8


def splitters(keys: np.ndarray, weights: np.ndarray, ranges: int) -> np.ndarray:
    """First keys of the ranges that cut the weighted sample into equal parts.

    A key that fills a whole part by itself gets a range of its own.
    """
    if not len(keys):
        return np.empty(0, np.int64)
    order = np.argsort(keys, kind="stable")
    keys, upto = keys[order], np.cumsum(weights[order])
    cuts = keys[np.searchsorted(upto, upto[-1] * np.arange(1, ranges) / ranges)]
    found, times = np.unique(cuts, return_counts=True)
    heavy = found[(times > 1) & (found < np.iinfo(np.int64).max)]
    return np.unique(np.concatenate([found, heavy + 1]))


def pack(cells: list, shards: int, whole: float) -> tuple[int, list[tuple[int, int, int, int]]]:
    """Give the cells, largest first, to the lightest shard.

    The cells that one text was cut into stay together up to ``whole`` bytes. Returns how far the shards' sizes lie apart, and ``(range, part, shard, first slot)`` for each cell.
    """
    text_size = Counter()
    for cell in cells:
        text_size[cell["range"]] += cell["size"]
    units = defaultdict(list)
    for cell in cells:
        together = cell["one_text"] and text_size[cell["range"]] <= whole
        units[cell["range"], -1 if together else cell["part"]].append(cell)
    sizes = {unit: sum(cell["size"] for cell in parts) for unit, parts in units.items()}
    load = [(0, s) for s in range(shards)]
    filled = [0] * shards
    out = []
    for unit in sorted(units, key=lambda u: (-sizes[u], u)):
        size, s = heapq.heappop(load)
        for cell in units[unit]:
            out.append((cell["range"], cell["part"], s, filled[s]))
            filled[s] += cell["rows"]
        heapq.heappush(load, (size + sizes[unit], s))
    return max(load)[0] - min(load)[0], out


def pack_evenly(cells: list, shards: int) -> list[tuple[int, int, int, int]]:
    """Divide as few texts as it takes to make the shards as even as they get, but for a hundredth of a shard."""
    mean = sum(cell["size"] for cell in cells) / shards
    packed = [pack(cells, shards, whole) for whole in (mean, mean / 2, mean / 4, mean * OVERFULL, 0)]
    good_enough = min(gap for gap, _ in packed) + mean / 100
    return next(places for gap, places in packed if gap <= good_enough)


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Add ``size``, ``text_crc32``, ``shard`` and ``slot`` to every row.

    ``size`` is the text's UTF-8 bytes plus a fixed overhead; shards get nearly equal sums
    of it. ``slot`` numbers a shard's rows from 0 without gaps. Equal texts share a shard
    unless the shards can only be even without that, as when a text's copies outweigh a shard.

    A null text has no bytes. Rows may repeat; each gets its own slot. An empty table gives
    an empty result. An input column named like an added one is replaced.
    """
    spark = docs.sparkSession
    key, spread = F.xxhash64(text_of()), F.xxhash64("doc_id", "text")
    docs = docs.withColumns(
        {
            "size": (F.octet_length(text_of()) + ROW_OVERHEAD).cast("long"),
            "text_crc32": F.crc32(text_of()),
            "_key": key,
            "_spread": spread,
        }
    )
    narrow = checkpointed(docs.select("_key", "_spread", "size"))
    total, rows = narrow.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = max(shards * RANGES_PER_SHARD, rows // ROWS_PER_RANGE)

    # A row is drawn size * rate times on average; its own hash decides about the fraction. The least
    # rate for any row sees to it that a text with very many short copies gets a range of its own, too.
    rate = ranges * SAMPLES_PER_RANGE / max(total, 1)
    fraction = F.pmod(F.col("_spread"), F.lit(1 << 20)) / (1 << 20)
    times = F.floor(F.greatest(F.col("size") * rate, F.lit(SAMPLES_PER_RANGE / ROWS_PER_RANGE)) + fraction)
    drawn = narrow.select("_key", times.alias("times")).where("times > 0").toPandas()
    firsts = splitters(drawn["_key"].to_numpy(np.int64), drawn["times"].to_numpy(np.int64), ranges)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(firsts, keys.to_numpy(np.int64), side="right").astype(np.int32))

    totals = [F.sum("size").alias("size"), F.count("*").alias("rows")]
    one_text = (F.min("_key") == F.max("_key")).alias("one_text")
    most = max(total / shards * OVERFULL, 1)
    overfull = []
    for r in narrow.groupBy(range_of("_key").alias("range")).agg(*totals, one_text).collect():
        parts = max(math.ceil(r["size"] / most), math.ceil(r["rows"] / ROWS_PER_RANGE))
        if parts > 1:
            overfull.append((r["range"], parts, r["one_text"]))
    parts = spark.createDataFrame(overfull, "_range int, _parts int, _one_text boolean")

    def in_cells(frame: DataFrame) -> DataFrame:
        # Copies of one text are told apart by their ids; other ranges are cut between texts.
        by = F.when(F.col("_one_text"), F.col("_spread")).otherwise(F.xxhash64("_key"))
        part = F.coalesce(F.pmod(by, F.col("_parts")), F.lit(0)).cast("int")
        return frame.withColumn("_range", range_of("_key")).join(F.broadcast(parts), "_range", "left").withColumn("_part", part)

    cell = [F.col("_range").alias("range"), F.col("_part").alias("part"), F.col("_one_text").alias("one_text")]
    places = pack_evenly(in_cells(narrow).groupBy(*cell).agg(*totals).collect(), shards)
    places = spark.createDataFrame(places, "_range int, _part int, _shard int, _first long")
    within = Window.partitionBy("_range", "_part").orderBy("_key", "_spread", "size")
    return (
        in_cells(docs)
        .withColumn("_nth", F.row_number().over(within))
        .join(F.broadcast(places), ["_range", "_part"])
        .withColumns({"shard": F.col("_shard"), "slot": F.col("_first") + F.col("_nth") - 1})
        .drop("_range", "_part", "_parts", "_one_text", "_nth", "_key", "_spread", "_shard", "_first")
    )


def slots_by_turn(placed: DataFrame) -> DataFrame:
    """Number the slots of each shard anew, from 0, in the order of ``turn, at`` that mixing gave the rows.

    Rows are counted by turn and hash range first, so that no task numbers a whole shard.
    """
    placed = placed.withColumn("_span", F.shiftright("at", 52))
    step = ["shard", "turn", "_span"]
    before = Window.partitionBy("shard").orderBy("turn", "_span").rowsBetween(Window.unboundedPreceding, -1)
    counts = checkpointed(placed.groupBy(*step).agg(F.count("*").alias("_rows")))
    firsts = counts.select(*step, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    nth = F.row_number().over(Window.partitionBy(*step).orderBy("at"))
    return placed.withColumn("_nth", nth).join(firsts, step).select(
        *[c for c in placed.columns if c not in ("slot", "_span")], (F.col("_first") + F.col("_nth") - 1).alias("slot")
    )
