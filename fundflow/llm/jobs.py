"""Corpus jobs over a folder of Parquet tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm.alignment import alignment_report
from fundflow.llm.bpe_encoding import encode_documents, token_number
from fundflow.llm.decontamination import find_passages, words_covered
from fundflow.llm.embedding_duplicates import embedding_groups
from fundflow.llm.line_dedup import drop_repeated_lines
from fundflow.llm.mixing import mix_sources
from fundflow.llm.near_duplicates import near_duplicate_groups
from fundflow.llm.personal_data import find_personal_data
from fundflow.llm.quality import quality_score
from fundflow.llm.quality import train as train_quality
from fundflow.llm.sharding import assign_shards
from fundflow.llm.text import in_held_out_fold
from fundflow.llm.token_counts import count_tokens
from fundflow.llm.toxicity import score_toxicity
from fundflow.llm.toxicity import train as train_toxicity

SHARDS = 24


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines per document, with the digest of the text that is left."""
    return drop_repeated_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in the mixed corpus: its block within its source and the block's turn."""
    return mix_sources(table(spark, folder, "documents")).select("doc_id", "source", "block", "turn", "at")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document; shards are nearly equal in bytes."""
    return assign_shards(table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context of 1024 tokens."""
    return count_tokens(table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text that they decode to."""
    return encode_documents(table(spark, folder, "documents")).select(
        "doc_id",
        token_number("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common the pairs are that they form."""
    return alignment_report(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, with counts per kind."""

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = ["email", "ip", "card", "phone"]
    return find_personal_data(table(spark, folder, "documents")).select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(written(of(*base)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, by a model of the labels outside the held-out fold."""
    docs = table(spark, folder, "documents")
    scored = score_toxicity(docs, train_toxicity(docs, table(spark, folder, "labels")))
    return _scores(scored, F.col("toxicity.score"), 0.5)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, by a model of good documents outside the held-out fold and unlabelled text."""
    docs = table(spark, folder, "documents")
    return _scores(docs, quality_score(docs, train_quality(docs, table(spark, folder, "labels"))), 0.3)


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    found = find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        words_covered("spans").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the group of near copies of each embedding."""
    return embedding_groups(table(spark, folder, "embeddings"))


def _scores(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    return docs.select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
