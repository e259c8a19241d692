"""Line dedup: drop long lines that many documents repeat (menus, licences, footers).

Every text is split at line breaks, each line normalised and hashed, and the
distinct documents of each hash counted. Lines whose hash reaches the threshold
are dropped from all documents but one, and what stays is put together again by
position.

Only hashes, ids and positions are shuffled for the counting; the text itself
moves once, when each document meets the positions it loses. A line that a third
of all documents hold costs nothing special: its counts combine before the
shuffle, and the join on its hash is split by the adaptive skew join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.llm.text import WHITE_SPACE, ascii_lower, text_of, wide_hash
from fundflow.sources.storage import checkpointed

MIN_LENGTH = 40
MIN_DOCUMENTS = 5


def line_key(line: Column) -> Column:
    """What makes two lines equal: white space at both ends and the case of A-Z do not count."""
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def without_positions(lines: Column, dropped: Column) -> Column:
    """``lines`` less those at the sorted positions ``dropped``, cut out as the runs between them."""
    # The one-element array binds the split text to a name, so it is split once and not once per run.
    return F.flatten(
        F.transform(
            F.array(F.struct(lines.alias("all"), F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines))).alias("at"))),
            lambda t: F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.size(t["at"]) - 1),
                    lambda i: F.slice(
                        t["all"], F.get(t["at"], i - 1) + 2, F.get(t["at"], i) - F.get(t["at"], i - 1) - 1
                    ),
                )
            ),
        )
    )


def drop_repeated_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``doc_id, text, n_lines, n_dropped``: each document without the lines that many others repeat.

    A line counts when its key has at least ``min_length`` code points. A key found in
    ``min_documents`` documents or more keeps its lines only in the largest ``doc_id``
    that holds it. Documents that lose nothing keep their text byte for byte.

    Null and empty texts are one empty line. Rows with the same id count as one document,
    and so do all rows without an id, which never count as the largest. An empty table gives
    an empty result. Columns other than ``doc_id`` and ``text`` are not read.
    """
    docs = docs.select("doc_id", text_of().alias("text"))
    version = F.xxhash64("text").alias("version")  # tells rows with the same id apart
    keys = (
        docs.select("doc_id", version, F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .select("doc_id", "version", "position", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_length)
        .select("doc_id", "version", "position", *wide_hash(F.col("key")))
    )
    # Stored apart, the keys meet the lines in a join whose hot partitions Spark can split.
    repeated = checkpointed(
        keys.groupBy("h1", "h2", "doc_id")
        .agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2")
        .agg(F.count("one").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("h1", "h2", "keeper")
    )
    losses = (
        keys.join(repeated, ["h1", "h2"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("loser"), F.col("version").alias("loser_version"))
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    )
    met = docs.join(
        losses, F.col("doc_id").eqNullSafe(F.col("loser")) & (F.xxhash64("text") == F.col("loser_version")), "left"
    )
    lines = F.split("text", "\n")
    kept = F.array_join(without_positions(lines, F.col("dropped")), "\n")
    return met.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
