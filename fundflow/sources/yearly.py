"""Load stored yearly extract files whose columns and types drift between years.

Yearly extracts are written one file (or folder) per year and kind, and their
inferred types drift: an amount can be a long in one year and a double in the
next, and an older file may lack the ``fiscal_year`` column. Spark's
``mergeSchema`` refuses such drift, so files are grouped by their footer schema
(read from the file footers only), each group is read in one scan, known
columns are cast to the canonical types, a missing fiscal year is taken from
the file name, and the groups are stacked by column name with missing columns
as null. Duplicates are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions.exprs import MONEY

# Canonical types of the transaction columns that drift between yearly files.
CANONICAL_TYPES = {
    "award_id_fain": "string",
    "fiscal_year": "int",
    "action_date": "date",
    "federal_action_obligation": MONEY,
    "total_outlayed_amount_for_overall_award": MONEY,
    "total_obligated_amount": MONEY,
    "period_of_performance_start_date": "date",
    "period_of_performance_current_end_date": "date",
    "cfda_number": "string",
    "row_seq": "long",
}

# Digits after the first "fy" that is followed by digits and "_" (case-sensitive).
YEAR_IN_NAME = r"fy(\d+)_"


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob, in name order (the load order of yearly files)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(p) or []
    return sorted(str(s.getPath()) for s in statuses)


def year_from_name(name: F.Column) -> F.Column:
    digits = F.regexp_extract(name, YEAR_IN_NAME, 1)
    return F.when(digits != "", digits.try_cast("int"))


def _canonical(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        target = CANONICAL_TYPES.get(f.name)
        cols.append(c.try_cast(target).alias(f.name) if target else c)
    out = df.select(*cols, F.col("_metadata.file_path").alias("_file_path"))
    if "fiscal_year" not in df.columns:
        # The yearly name is the file's own, or its folder's when a year is stored as a folder of parts.
        parts = F.split(F.col("_file_path"), "/")
        from_file = year_from_name(F.element_at(parts, -1))
        from_folder = year_from_name(F.element_at(parts, -2))
        out = out.withColumn("fiscal_year", F.coalesce(from_file, from_folder))
    return out.drop("_file_path")


def read_yearly_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Stack every yearly file matching ``pattern``; an error when none exists.

    Files sharing a footer schema are read together, so the number of scans is
    the number of distinct schemas, not of files.
    """
    paths = list_files(spark, pattern)
    if not paths:
        raise FileNotFoundError(f"no yearly files match {pattern}")
    groups: dict[str, list[str]] = {}
    for path in paths:
        groups.setdefault(spark.read.parquet(path).schema.json(), []).append(path)
    frames = [_canonical(spark.read.parquet(*group)) for group in groups.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def loaded_years(df: DataFrame) -> DataFrame:
    """The fiscal years present, in order, with their row counts."""
    return df.groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("rows")).orderBy("fiscal_year")

