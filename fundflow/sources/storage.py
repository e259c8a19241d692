"""Stored tables: the shared folder, year-partition replacement and typed JSON export.

Jobs that store tables write below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never below a machine-local temporary folder, so
their output survives the loss of any executor.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.functions.exprs import FY

PARTITION_COLUMNS = [FY, "extract_request"]
# Largest number of rows a side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    Beyond the bound the frame is returned unchanged and the join shuffles.
    The check reads at most ``max_rows + 1`` rows of a small side.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's reliable checkpoint folder and return it with a cut lineage.

    The frame is persisted first: a reliable checkpoint otherwise computes its
    input twice (once for the job, once to write the files).
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when the session has none."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; stored tables need a shared folder")
    return d


def new_table_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job that stores ``name``."""
    return os.path.join(shared_dir(spark), "fundflow", name, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table of its own in the shared folder and return it as read from there.

    Like a checkpoint this cuts the lineage and survives lost executors. It takes one pass, and
    Spark knows the table's size afterwards: it packs small files into few tasks and picks joins
    accordingly. The table stays until someone deletes it.
    """
    path = new_table_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Replace the partitions of a stored table that ``df`` has rows of, and leave the others.

    The rows of a partition are brought together first, large partitions in several parts.
    Otherwise every task would write a file into every partition.
    """
    df = df.hint("rebalance", *partition_by)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def _markers_path(table: str) -> str:
    return table.rstrip("/") + "__deliveries"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def stored_deliveries(spark: SparkSession, table: str) -> DataFrame | None:
    """The delivery stored for each (fiscal year, request) of a yearly table, or None before the first write."""
    path = _markers_path(table)
    if not exists(spark, path):
        return None
    return spark.read.parquet(path)


def replace_year_partitions(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    key: list[str] | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Store rows as the (fiscal_year, extract_request) partitions of their delivery.

    ``rows`` carry ``fiscal_year, extract_request, delivery_id, received_at``.
    For each request and year the newest delivery among the incoming rows is
    written only if it is newer (later ``received_at``, then larger id) than
    the one already stored; it then replaces exactly that partition, and every
    other request and year stays untouched. Writing the same delivery again
    rewrites identical content, so replays are idempotent. Returns the
    deliveries that were written.

    With ``key``, rows already stored for the same delivery are kept and
    merged with the incoming ones (one row per key), so a delivery whose
    files arrive in several batches is stored whole.

    ``arrivals`` lists the arriving deliveries (``fiscal_year, extract_request,
    delivery_id, received_at``) when some of them may bring no rows; such a
    delivery still supersedes the stored one, whose rows then stop being read
    (see ``current_partition_rows``).
    """
    if arrivals is None:
        arrivals = rows
    incoming = arrivals.select(*PARTITION_COLUMNS, "delivery_id", "received_at").distinct()
    newest = incoming.groupBy(*PARTITION_COLUMNS).agg(
        F.max(F.struct("received_at", "delivery_id")).alias("_d")
    ).select(*PARTITION_COLUMNS, "_d.received_at", "_d.delivery_id")
    stored = stored_deliveries(spark, table)
    if stored is not None:
        s = stored.select(
            *PARTITION_COLUMNS, F.col("received_at").alias("_s_at"), F.col("delivery_id").alias("_s_id")
        )
        newer = F.struct("received_at", "delivery_id") >= F.struct("_s_at", "_s_id")
        newest = newest.join(s, PARTITION_COLUMNS, "left").where(F.col("_s_id").isNull() | newer).select(
            *PARTITION_COLUMNS, "received_at", "delivery_id"
        )
    # One row per request and year: at most the number of yearly partitions.
    winners = checkpointed(newest)
    winner_ids = broadcast_if_small(winners.select("delivery_id"))
    data = rows.join(winner_ids, "delivery_id", "left_semi")
    if key is not None and stored is not None and exists(spark, table):
        # Read with the incoming schema: an earlier batch may have stored no rows yet.
        same = spark.read.schema(data.schema).parquet(table)
        same = same.join(winner_ids, "delivery_id", "left_semi")
        data = checkpointed(data.unionByName(same.select(*data.columns)).dropDuplicates(key))
    overwrite_partitions(data, table, *PARTITION_COLUMNS)
    overwrite_partitions(winners, _markers_path(table), *PARTITION_COLUMNS)
    return winners


def current_partition_rows(spark: SparkSession, table: str) -> DataFrame:
    """Rows of a yearly table that belong to the delivery stored for their request and year."""
    markers = stored_deliveries(spark, table)
    if markers is None or not exists(spark, table):
        raise RuntimeError(f"no yearly data stored in {table}")
    return spark.read.parquet(table).join(broadcast_if_small(markers.select("delivery_id")), "delivery_id", "left_semi")


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities in floating columns by null, so JSON stays typed."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c).alias(f.name)
        out.append(c)
    return df.select(*out)


def export_report_json(
    spark: SparkSession, sections: dict[str, DataFrame], root: str, metadata: dict, packed: Sequence[str] = ()
) -> dict[str, str]:
    """Write each section as JSON records (nulls kept) under ``root/<section>``, plus ``root/metadata``.

    The sections named in ``packed`` are written as gzip files: a listing of all rows takes a
    fraction of the space that way. Returns the folder written for each section.
    """
    paths = {}
    for name, df in sections.items():
        path = os.path.join(root, name)
        codec = "gzip" if name in packed else "none"
        null_non_finite(df).write.mode("overwrite").option("ignoreNullFields", "false").json(path, compression=codec)
        paths[name] = path
    meta_path = os.path.join(root, "metadata")
    spark.createDataFrame([metadata]).write.mode("overwrite").option("ignoreNullFields", "false").json(meta_path)
    paths["metadata"] = meta_path
    return paths


def read_report_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported section back with a declared schema (no inference)."""
    return spark.read.schema(schema).json(path)
