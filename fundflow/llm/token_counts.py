"""Token counts: how many tokens each text has under a given byte-level BPE tokenizer.

The tokenizer file is compiled into an automaton that counts without building tokens (see
``tokenizer``). Long texts are read in chunks whose counts add up, so memory does not grow
with the text. There is no shuffle: each batch of texts is counted where it was read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm.text import text_of
from fundflow.llm.tokenizer import compiled


def token_counter(spark: SparkSession, tokenizer_file: str):
    """A column function that maps texts to token counts.

    The file (a few MB) is read here and sent to the executors, which need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = compiled(definition.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, limit: int = 1024) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit``, the counts of each whole text.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR``
    names. Strings of special tokens inside a text count as that one token; none are added.
    ``over_limit`` marks texts of more than ``limit`` tokens.

    Null and empty texts have no tokens. Rows may repeat. An empty table gives an empty result.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    n_tokens: Column = token_counter(docs.sparkSession, path)("text")
    return docs.select(
        "doc_id", F.octet_length(text_of()).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
