"""Awards that have been paid more than is obligated to them, kept current while payments stream in.

Payments are corrected by later revisions, and revisions may arrive in any order. All of them are
stored as they arrive. Whenever the one that counts changes, the old amount is taken
from its award and the new one given to its award. A batch's changes are then added to the totals
of the batch before, so a batch that runs again after a failure counts once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions.exprs import AWARD, OB, money, sum0
from fundflow.sources.storage import exists
from fundflow.sources.tables import broadcast_if_small
from fundflow.streaming.deliveries import BatchLog, run_available

CHANGE = f"{AWARD} string, cents long"


def changes(revisions: DataFrame, batch_id: int) -> DataFrame:
    """The cents that a batch takes from awards and gives to awards.

    ``revisions`` holds all those of the batch's payments so far, with the ``batch`` that brought
    each. The largest revision of a payment counts; of equal ones the first to arrive.
    """
    order = F.struct("revision", -F.col("batch"))
    amount = F.struct(AWARD, "cents")
    found = revisions.groupBy("payment_id").agg(
        F.max_by(amount, order).alias("now"),
        F.max_by(amount, F.when(F.col("batch") < batch_id, order)).alias("before"),
    )
    moved = found.where(~F.col("now").eqNullSafe(F.col("before")))
    taken = F.struct(F.col(f"before.{AWARD}").alias(AWARD), (-F.col("before.cents")).alias("cents"))
    return moved.select(F.inline(F.array("now", taken)))


class OverdrawnAwards:
    """The stream's handler and its stored tables below ``state_dir``.

    ``rows`` are the current transaction rows. Awards without any, and payments without an award,
    are never listed; null amounts count as 0.
    """

    def __init__(self, spark: SparkSession, state_dir: str, rows: DataFrame):
        self.spark, self.dir = spark, state_dir
        self.obligations = rows.where(F.col(AWARD).isNotNull()).groupBy(AWARD).agg(money(sum0(OB)).alias("net_obligation"))
        self.alerts_path = os.path.join(state_dir, "overdrawn")
        self.revisions = BatchLog(spark, os.path.join(state_dir, "revisions"))

    def _totals_path(self, batch_id: int) -> str:
        # Two tables take turns: a batch reads one and writes the other.
        return os.path.join(self.dir, f"paid_{batch_id % 2}")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch of payment revisions and count what they change."""
        arrived = self.revisions.write(batch, batch_id)
        known = arrived.withColumn("batch", F.lit(batch_id).cast("long"))
        if batch_id:
            ids = broadcast_if_small(arrived.select(F.col("payment_id").alias("_id")).distinct())
            earlier = self.revisions.read().where(F.col("batch") < batch_id)
            known = known.unionByName(earlier.join(ids, F.col("payment_id").eqNullSafe(F.col("_id")), "left_semi"))
        self.on_batch(changes(known, batch_id), batch_id)

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch's changes to the totals and renew the list."""
        moved = batch.where(F.col(AWARD).isNotNull())
        if batch_id:
            moved = moved.unionByName(self.spark.read.schema(CHANGE).parquet(self._totals_path(batch_id - 1)))
        totals = moved.groupBy(AWARD).agg(F.sum("cents").alias("cents"))
        totals.write.mode("overwrite").parquet(self._totals_path(batch_id))
        self.renew(self.spark.read.schema(CHANGE).parquet(self._totals_path(batch_id)))

    def renew(self, totals: DataFrame) -> None:
        """Store the list of overdrawn awards; those no longer overdrawn are gone."""
        paid = money(F.coalesce("cents", F.lit(0)) / F.lit(100).cast("decimal(3,0)"))
        listed = self.obligations.join(totals, AWARD, "left").withColumn("paid", paid).where("paid > net_obligation")
        listed = listed.select(AWARD, "paid", "net_obligation", money(F.col("paid") - F.col("net_obligation")).alias("excess"))
        listed.write.mode("overwrite").parquet(self.alerts_path)

    def run(self, payments: DataFrame) -> DataFrame:
        """Read all payments that are new to the stream, and return the list."""
        cents = F.coalesce(F.col("amount") * 100, F.lit(0)).cast("long").alias("cents")
        run_available(payments.select("payment_id", F.col("revision").cast("int"), AWARD, cents), self.dir, self.absorb)
        if not exists(self.spark, self.alerts_path):  # no payment so far
            self.renew(self.spark.createDataFrame([], CHANGE))
        return self.spark.read.parquet(self.alerts_path)
