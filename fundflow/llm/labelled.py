"""Bounded, repeatable samples of labelled and unlabelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.llm.text import in_held_out_fold

BUCKETS = 1 << 30


def drawn(share: float, seed: int = 0) -> Column:
    """True for about ``share`` of the documents, always the same ones."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BUCKETS)) < min(1.0, share) * BUCKETS


def class_counts(labels: DataFrame, label: str) -> dict[int, int]:
    """Documents of each class whose labels may be learned from."""
    usable = labels.where(~in_held_out_fold(F.col("doc_id")) & F.col(label).isin(0, 1))
    return dict(usable.groupBy(label).count().collect())


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, wanted: dict[int, float]) -> DataFrame:
    """``text, label`` of a share ``wanted[c]`` of each class c, without the held-out fold.

    The shares must be chosen so that the sampled labels suit a broadcast.
    """
    share = F.lit(False)
    for c, part in wanted.items():
        share = share | ((F.col(label) == c) & drawn(part))
    chosen = labels.where(~in_held_out_fold(F.col("doc_id")) & share).select("doc_id", F.col(label).alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
