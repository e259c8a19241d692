"""Stored tables and the resolution of re-delivered extracts.

Every yearly extract can be delivered more than once for the same request; the
newest finished delivery of a request and fiscal year is the complete
replacement and older deliveries are stale. ``current_actions`` turns the stored
``award_actions`` table into the rows that count: rows of the newest delivery,
each stored row once, with a single numeric load-order key attached.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundflow.functions.exprs import FY, LOAD_ORD, ORDER_KEY
from fundflow.sources.storage import BROADCAST_MAX_ROWS, broadcast_if_small, checkpointed

TRANSACTIONS = "prime_transactions"
AWARDS = "prime_awards"

# Bits of the load-order key given to the row position within a file.
ROW_BITS = 36


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def newest_deliveries(deliveries: DataFrame, download_type: str | None = TRANSACTIONS) -> DataFrame:
    """The newest finished delivery per extract request and fiscal year.

    Newest means the latest ``received_at``, ties going to the larger
    ``delivery_id``. With a ``download_type`` only deliveries of that type
    compete; with ``None`` each type is resolved separately.
    Returns ``extract_request, fiscal_year, download_type, delivery_id``.
    """
    d = deliveries.where(F.col("status") == "finished")
    if download_type is not None:
        d = d.where(F.col("download_type") == download_type)
    return d.groupBy("extract_request", FY, "download_type").agg(
        F.max_by("delivery_id", arrival_key("received_at", "delivery_id")).alias("delivery_id")
    )


def arrival_key(received_at: str, delivery_id: str) -> Column:
    """One exact number ordering deliveries by arrival time, then by id.

    Microseconds since 1970 (wall clock, no time zone) above 64 bits of id in a
    ``decimal(38,0)``, so picking the newest delivery stays a hash aggregation.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(received_at))
    shifted = micros.cast(ORDER_KEY) * F.lit(str(2**64)).cast(ORDER_KEY)
    return (shifted + F.col(delivery_id).cast(ORDER_KEY)).cast(ORDER_KEY)


def rows_of_newest(rows: DataFrame, deliveries: DataFrame, download_type: str | None = TRANSACTIONS) -> DataFrame:
    """Rows whose ``delivery_id`` is a newest delivery (semi join; size-checked broadcast)."""
    newest = broadcast_if_small(newest_deliveries(deliveries, download_type).select("delivery_id"))
    return rows.join(newest, "delivery_id", "left_semi")


def dedupe_stored_copies(rows: DataFrame, columns: list[str] | None = None, near: str | None = None) -> DataFrame:
    """One row per ``(delivery_id, row_seq)``; rows sharing that key are identical copies.

    With ``columns`` only those columns (plus the key) are kept and copies are
    removed with a keys-only hash aggregation (``distinct``), which stays in
    hash aggregation whatever the column types and is partially applied before
    the shuffle. Without it every column is kept (``dropDuplicates`` on the
    key). Either way the shuffle is keyed on a near-unique key, so a hot
    award or recipient cannot skew it.

    ``near``, one of the ``columns``, brings rows with the same value of it together, so that later
    aggregations by it have little left to shuffle. The rows of a frequent value fill several partitions.
    """
    if columns is None:
        return rows.dropDuplicates(["delivery_id", "row_seq"])
    keep = list(dict.fromkeys(["delivery_id", "row_seq", *columns]))
    rows = rows.select(*keep)
    if near is not None:  # copies fall into one range, so that removing them needs no further shuffle
        rows = rows.repartitionByRange(near, "delivery_id", "row_seq")
    return rows.distinct()


def with_load_order(rows: DataFrame, max_files: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Attach ``load_ord``: one long ordering rows by (fiscal_year, source_file, row_seq).

    Files are ranked once (their number is far below the number of rows) and
    the ranks are broadcast, so per-award "last in load order" aggregates can
    use a numeric key and stay in hash aggregation. The rank table is
    checkpointed so its size check and the join see the same ranks. If there
    are more files than can be broadcast, the same key comes from a shuffled join.
    """
    files = rows.select(FY, "source_file").distinct()
    ranked = files.select(
        FY,
        "source_file",
        F.row_number().over(Window.orderBy(FY, "source_file")).cast("long").alias("_file_rank"),
    )
    ranked = checkpointed(ranked)
    ranked = broadcast_if_small(ranked, max_files)
    key = F.shiftleft(F.col("_file_rank"), ROW_BITS) + F.col("row_seq")
    return rows.join(ranked, [FY, "source_file"], "inner").withColumn(LOAD_ORD, key).drop("_file_rank")


def current_actions(
    spark: SparkSession,
    root: str,
    columns: list[str] | None = None,
    load_order: bool = True,
    copies: bool = False,
    near: str | None = None,
) -> DataFrame:
    """Current transaction rows: newest delivery per request and year, stored copies once.

    ``columns`` names the columns a job reads (all when None); with
    ``load_order`` the rows also carry ``load_ord`` (see ``with_load_order``).
    ``copies`` leaves stored copies in, which saves a shuffle of all rows where
    they cannot change the result (minima, distinct values). ``near`` names one of the
    ``columns`` whose equal values are to lie together (see ``dedupe_stored_copies``).
    """
    actions = read_table(spark, root, "award_actions")
    deliveries = read_table(spark, root, "deliveries")
    rows = rows_of_newest(actions, deliveries, TRANSACTIONS)
    if load_order:
        rows = with_load_order(rows)
        if columns is not None:
            columns = [*columns, LOAD_ORD]
    if copies:
        return rows if columns is None else rows.select(*columns)
    return dedupe_stored_copies(rows, columns, near)


def current_summaries(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Award-summary rows of the newest finished ``prime_awards`` delivery, stored copies once."""
    summaries = read_table(spark, root, "award_summaries")
    deliveries = read_table(spark, root, "deliveries")
    return dedupe_stored_copies(rows_of_newest(summaries, deliveries, AWARDS), columns)
