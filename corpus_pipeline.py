"""From raw documents to training shards: clean, remove copies and test passages, mix, and cut into shards.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)``, works on all that the
step before it kept, and returns documents again; the last one adds the shard and the slot
within it. ``run`` stores every step's result below the cluster's shared folder, so a lost
executor costs no more than the step it was busy with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm.decontamination import find_passages
from fundflow.llm.jobs import SHARDS, table
from fundflow.llm.mixing import mix_sources
from fundflow.llm.near_duplicates import near_duplicate_groups
from fundflow.llm.sharding import assign_shards, slots_by_turn
from fundflow.llm.toxicity import score_toxicity, train
from fundflow.sources.storage import broadcast_if_small, new_table_dir, stored


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not in ``ids``; those without an id stay."""
    return docs.join(_listed(ids), "doc_id", "left_anti")


def _listed(ids: DataFrame) -> DataFrame:
    """The distinct ids, worked out once."""
    return broadcast_if_small(stored(ids.select("doc_id").distinct(), "ids"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more."""
    # A column of the documents may have the name of the score.
    named = docs.withColumnRenamed("toxicity", "_toxicity")
    scored = score_toxicity(named, train(docs, table(spark, folder, "labels")))
    return scored.where(F.col("toxicity.score") < 0.5).select(*named.columns).withColumnRenamed("_toxicity", "toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id, and of repeated rows one."""
    kept = _without(docs, near_duplicate_groups(docs).where("doc_id != component_id"))
    repeated = _listed(docs.groupBy("doc_id").count().where("count > 1"))
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return _without(docs, find_passages(docs, table(spark, folder, "benchmark")).where(F.size("spans") > 0))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give the documents an order that interleaves their sources in steady proportions: ``turn, at``."""
    return mix_sources(docs).drop("block")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document its shard and its slot there; slots keep the mixed order."""
    return slots_by_turn(assign_shards(docs, SHARDS)).drop("turn", "at")


# Texts fill a default row group slowly, and each writing task holds one in memory.
ROW_GROUP_BYTES = 16 << 20

STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_table_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, folder).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
        docs = spark.read.parquet(path)
    return docs
