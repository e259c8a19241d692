"""Dashboard figures kept current while deliveries stream in.

Each job is a ``foreachBatch`` handler over the ``award_actions`` stream:
absorb the batch into the delivery state, refresh the partial aggregates of
the touched deliveries, then rebuild the (small) result from the partials of
the current deliveries, or, for the ledger, merge the changed awards into the
stored ledger table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions.exprs import ACTION_DATE, AWARD, FY, OB, OL, money, month_text, neg_sum, pos_sum, sum0
from fundflow.sources.storage import checkpointed, exists, overwrite_partitions
from fundflow.sources.tables import broadcast_if_small
from fundflow.streaming.deliveries import DeliveryState, Partials

SERIES_COLUMNS = [AWARD, ACTION_DATE, OB, OL]
LEDGER_COLUMNS = [AWARD, ACTION_DATE, OB, OL, FY, "source_file"]
LEDGER_BUCKETS = 64


# ---------------------------------------------------------------------------
# Monthly series
# ---------------------------------------------------------------------------

def monthly_partial(rows: DataFrame) -> DataFrame:
    return rows.groupBy("delivery_id", month_text(ACTION_DATE).alias("month")).agg(
        pos_sum(OB).alias("obligations"),
        neg_sum(OB).alias("deobligations"),
        sum0(OB).alias("net_obligations"),
        F.count(AWARD).alias("transaction_count"),
        sum0(OL).alias("outlays"),
    )


def monthly_combine(partials: DataFrame) -> DataFrame:
    g = partials.groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("obligations", "deobligations", "net_obligations", "transaction_count", "outlays")]
    )
    return g.select(
        "month",
        money("obligations").alias("obligations"),
        money("deobligations").alias("deobligations"),
        money("net_obligations").alias("net_obligations"),
        F.col("transaction_count").cast("long").alias("transaction_count"),
        money("outlays").alias("outlays"),
    )


# ---------------------------------------------------------------------------
# Headline totals
# ---------------------------------------------------------------------------

def totals_partial(rows: DataFrame) -> DataFrame:
    ob = F.col(OB)
    return rows.groupBy("delivery_id", AWARD).agg(
        F.count_if(ob.isNull() | (ob != 0)).alias("transactions"),
        sum0(OB).alias("net"),
        sum0(OL).alias("outlays"),
    )


def totals_combine(partials: DataFrame) -> DataFrame:
    g = partials.agg(
        F.sum("transactions").alias("t"),
        F.countDistinct(AWARD).alias("unique_awards"),
        sum0("net").alias("net"),
        sum0("outlays").alias("ol"),
    )
    return g.select(
        F.coalesce(F.col("t"), F.lit(0)).cast("long").alias("total_transactions"),
        "unique_awards",
        money("net").alias("net_obligations"),
        money("ol").alias("total_outlays"),
    )


# ---------------------------------------------------------------------------
# Ledger
# ---------------------------------------------------------------------------

def _first_outlay_key() -> Column:
    # Earliest action date first (null dates before all), then load order.
    return F.struct(
        F.coalesce(F.col(ACTION_DATE), F.lit("0001-01-01").cast("date")).alias("d"),
        F.col(FY).alias("fy"),
        F.col("source_file").alias("f"),
        F.col("row_seq").alias("r"),
    )


def ledger_partial(rows: DataFrame) -> DataFrame:
    ol = F.col(OL)
    key = F.when(ol.isNotNull(), _first_outlay_key())
    return rows.groupBy("delivery_id", AWARD).agg(
        sum0(OB).alias("obligations"),
        F.min(key).alias("outlay_key"),
        F.min_by(ol, key).alias("outlay"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def ledger_combine(partials: DataFrame) -> DataFrame:
    g = partials.groupBy(AWARD).agg(
        sum0("obligations").alias("_ob"),
        F.min_by("outlay", "outlay_key").alias("_ol"),
        F.sum("transaction_count").alias("transaction_count"),
    )
    ob = money("_ob")
    ol = money(F.coalesce(F.col("_ol"), F.lit(0)))
    return g.select(
        AWARD,
        ob.alias("obligations"),
        ol.alias("outlays"),
        money(ob - ol).alias("unspent"),
        F.col("transaction_count").cast("long").alias("transaction_count"),
    )


def _bucket(c: str = AWARD) -> Column:
    return F.pmod(F.xxhash64(F.col(c)), F.lit(LEDGER_BUCKETS)).cast("int")


class StreamingReports:
    """The handler and stored results of the streaming jobs over one state folder."""

    PRODUCTS = ("series", "totals", "ledger")

    def __init__(self, spark: SparkSession, state_dir: str, deliveries: DataFrame, products: tuple[str, ...] = PRODUCTS):
        unknown = set(products) - set(self.PRODUCTS)
        if unknown:
            raise ValueError(f"unknown streaming products: {sorted(unknown)}")
        self.spark = spark
        self.dir = state_dir
        self.products = products
        columns = SERIES_COLUMNS + (LEDGER_COLUMNS if "ledger" in products else [])
        self.state = DeliveryState(spark, state_dir, deliveries, list(dict.fromkeys(columns)))
        self.monthly = Partials(self.state, "contrib_monthly", monthly_partial)
        self.totals = Partials(self.state, "contrib_totals", totals_partial)
        self.ledger_parts = Partials(self.state, "contrib_ledger", ledger_partial)
        self.series_path = os.path.join(state_dir, "monthly_series")
        self.totals_path = os.path.join(state_dir, "summary_totals")
        self.ledger_path = os.path.join(state_dir, "award_ledger")
        self.counted_path = os.path.join(state_dir, "counted_deliveries")

    def on_batch(self, batch: DataFrame, epoch_id: int) -> None:
        touched = self.state.absorb(batch, epoch_id)
        if not touched.isEmpty():
            self.publish(touched, epoch_id)

    def catch_up(self) -> None:
        """Rebuild the results if the delivery log has since changed which deliveries count."""
        if self.state.has_rows() and not self.newly_counted(self.state.current_ids()).isEmpty():
            self.publish()

    def newly_counted(self, current: DataFrame) -> DataFrame:
        """Deliveries that count now but did not when the results were stored, or the reverse."""
        if not exists(self.spark, os.path.join(self.counted_path, "_SUCCESS")):
            return self.state.deliveries.select("delivery_id").distinct()
        counted = self.spark.read.parquet(self.counted_path)
        return current.subtract(counted).union(counted.subtract(current))

    def publish(self, touched: DataFrame | None = None, epoch_id: int = 0) -> None:
        """Store the results anew, after a batch brought rows of the deliveries ``touched`` if there are any."""
        current = checkpointed(self.state.current_ids())
        kept = {"series": self.monthly, "totals": self.totals, "ledger": self.ledger_parts}
        if touched is not None:
            for product in self.products:
                kept[product].refresh(touched, epoch_id)
        if "series" in self.products:
            monthly_combine(self.monthly.current()).write.mode("overwrite").parquet(self.series_path)
        if "totals" in self.products:
            totals_combine(self.totals.current()).write.mode("overwrite").parquet(self.totals_path)
        if "ledger" in self.products:
            changed = self.newly_counted(current)
            self.upsert_ledger(changed if touched is None else changed.union(touched).distinct())
        current.write.mode("overwrite").parquet(self.counted_path)

    def upsert_ledger(self, changed: DataFrame) -> None:
        """Merge the awards with rows in the ``changed`` deliveries into the ledger.

        The ledger is stored in hash buckets of the award id; only buckets of
        touched awards are rewritten, with their other awards carried over.
        An award left without any current row is stored with a count of 0, so
        that its bucket is rewritten even when nothing else is in it; readers
        do not see such awards.
        """
        parts = self.ledger_parts.log.read()
        touched = parts.join(broadcast_if_small(changed), "delivery_id", "left_semi").select(AWARD).distinct()
        touched = touched.withColumn("_bucket", _bucket())
        keys = touched.select(F.col(AWARD).alias("_a"))
        current = self.ledger_parts.current()
        current = current.join(keys, current[AWARD].eqNullSafe(F.col("_a")), "left_semi")
        no_rows = touched.select(AWARD, F.lit(0).cast("long").alias("transaction_count"))
        fresh = ledger_combine(current.unionByName(no_rows, allowMissingColumns=True))
        fresh = fresh.withColumn("_bucket", _bucket())
        merged = fresh
        if exists(self.spark, self.ledger_path):
            old = self.spark.read.parquet(self.ledger_path)
            buckets = touched.select("_bucket").distinct()
            kept = old.join(broadcast_if_small(buckets), "_bucket", "left_semi")
            kept = kept.join(keys, kept[AWARD].eqNullSafe(F.col("_a")), "left_anti")
            merged = fresh.unionByName(kept.select(*fresh.columns))
        overwrite_partitions(checkpointed(merged), self.ledger_path, "_bucket")

    def series(self) -> DataFrame:
        return self.spark.read.parquet(self.series_path)

    def summary(self) -> DataFrame:
        return self.spark.read.parquet(self.totals_path)

    def ledger(self) -> DataFrame:
        return self.spark.read.parquet(self.ledger_path).where("transaction_count > 0").drop("_bucket")
