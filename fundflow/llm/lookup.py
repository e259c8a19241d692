"""Joins with a table of one row per key, when some keys may be very frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent keys that are broadcast at most.
FREQUENT = 500_000


def looked_up(rows: DataFrame, table: DataFrame, key: list[str], uses: str, frequent: int = FREQUENT) -> DataFrame:
    """Inner join of ``rows`` with ``table``, whose column ``uses`` counts the rows that have each key.

    Keys that more than one in ``frequent`` rows use are broadcast; there can be no more than
    ``frequent`` of them. The others are shuffled, and none of these is large. Both inputs are
    read twice, so they should be stored.
    """
    least = table.agg(F.sum(uses)).first()[0] or 0
    often = F.col(uses) * frequent > least
    hot = F.broadcast(table.where(often))
    rare = rows.join(hot.select(*key), key, "left_anti")
    return rows.join(hot, key).unionByName(rare.join(table.where(~often), key))
