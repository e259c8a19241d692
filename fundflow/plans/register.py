"""The award register: every award as its newest landed summary extract describes it.

Members of the newest finished award deliveries are decoded, one programme is kept, and the records
are stored partitioned by fiscal year and request, so a newer delivery replaces only its own. What
was read and kept is logged per delivery beside the table. The register then picks one stored
record for each award.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions import csvtext as C
from fundflow.plans.ingest import arriving_deliveries, delivery_tags, load_log_path
from fundflow.sources.extracts import PROGRAM_CODE, csv_members
from fundflow.sources.storage import current_partition_rows, replace_year_partitions
from fundflow.sources.tables import AWARDS, rows_of_newest

KEY = "assistance_award_unique_key"
END = "period_of_performance_current_end_date"
AMOUNTS = ["total_obligated_amount", "total_outlayed_amount_for_overall_award"]
TEXTS = ["award_id_fain", "recipient_name", "recipient_state_code", "award_description"]
REGISTER = [KEY, "award_id_fain", "fiscal_year", *AMOUNTS, END, "recipient_name", "recipient_state_code", "award_description"]
POSITION = ["delivery_id", "member_index", "row_seq"]


def summary_records(files: DataFrame, code: str) -> DataFrame:
    """Typed records of all CSV members, with ``kept`` for those of the programme.

    Where a column stands is looked up once a member, not for every record.
    """
    members = csv_members(files).select("delivery_id", "member_index", C.split_records("content").alias("records"))
    header = C.split_fields(F.try_element_at("records", F.lit(1)))
    members = members.withColumn("header", header)
    at = {c: F.array_position("header", F.lit(c)).alias(c) for c in (KEY, END, *AMOUNTS, *TEXTS)}
    members = members.withColumn("at", F.struct(*at.values(), C.program_index("header").alias("program")))
    records = members.select("delivery_id", "member_index", "at", F.posexplode("records").alias("row_seq", "record"))
    fields = records.where("row_seq > 0").withColumn("fields", C.split_fields("record"))

    def text(column: str):
        return C.field("fields", F.col(f"at.{column}"))

    kept = (F.col("at.program") == 0) | F.coalesce(text("program") == code, F.lit(False))
    return fields.select(
        "delivery_id",
        "member_index",
        F.col("row_seq").cast("long").alias("row_seq"),
        kept.alias("kept"),
        *[text(c).alias(c) for c in (KEY, *TEXTS)],
        *[C.parse_amount(text(c)).alias(c) for c in AMOUNTS],
        C.parse_iso_date(text(END)).alias(END),
    )


def store_summaries(spark: SparkSession, files: DataFrame, deliveries: DataFrame, table: str, code: str = PROGRAM_CODE) -> None:
    """Store the programme's records of the newest deliveries in ``table``, and log rows read and kept."""
    files = rows_of_newest(files, deliveries, AWARDS)
    decoded = summary_records(files, code).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = decoded.where("kept").drop("kept").join(delivery_tags(deliveries), "delivery_id")
        replace_year_partitions(spark, rows, table, arrivals=arriving_deliveries(files, deliveries))
        log = decoded.groupBy("delivery_id").agg(F.count("*").alias("rows_read"), F.count_if("kept").alias("rows_kept"))
        log.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery_id").parquet(load_log_path(table))
    finally:
        decoded.unpersist()


def award_register(spark: SparkSession, table: str) -> DataFrame:
    """One row per award of the stored records: that of the latest fiscal year, then delivery, member and position."""
    rows = current_partition_rows(spark, table).where(F.col(KEY).isNotNull())
    rows = rows.withColumn("fiscal_year", F.col("fiscal_year").cast("int"))
    newest = rows.groupBy(KEY).agg(F.max_by(F.struct(*REGISTER[1:]), F.struct("fiscal_year", *POSITION)).alias("r"))
    return newest.select(KEY, *[f"r.{c}" for c in REGISTER[1:]])
