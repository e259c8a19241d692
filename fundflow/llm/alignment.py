"""Cross-tokenizer alignment: which tokens of two tokenizers cover the same bytes, and how often they do.

Both tokenizers read each whole text. Where a token of each ends at the same byte, a group of linked
tokens ends. All groups of a text are found at once from the ends of its tokens, so a text full of
words never seen before costs no more than another.

How many documents link a pair of ids is counted over all documents. Each document's pairs are
stored for this, and meet their counts afterwards in a join.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm.bpe_encoding import ID, Fragments, certain_cuts, encoder_of, tokenizer_path
from fundflow.llm.lookup import looked_up
from fundflow.sources.storage import stored

SPACE = 0x20
PAIR_BITS = 32


class PieceEncoder(Fragments):
    """Encodes texts as a sentence-piece model does that adds a space in front; texts here bring that space."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [
            bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        left, right = np.arange(1 << 16) >> 8, np.arange(1 << 16) & 255
        self.cuts = (left > SPACE) & (left < 0x7F) & (right == SPACE) & certain_cuts(self.tokens)
        self.space = self.model.piece_to_id("▁")

    def ids_of(self, fragment: str) -> np.ndarray:
        # The model adds no space to an empty text, so the one that ends a text has to be named.
        return np.array(self.model.encode(fragment[1:]) or [self.space], ID)


class Aligner:
    """Aligns the tokens of a byte-level BPE tokenizer (a) with those of a sentence-piece model (b)."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = encoder_of(definition, special=False), PieceEncoder(model)
        tokens = self.a.tokens, self.b.tokens
        self.sizes = [np.array([len(t) for t in side], np.int64) for side in tokens]
        # Each id as written before another of its side, at the end of a's part of a group and of b's.
        self.ids = max(map(len, tokens))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.ids)]

    def align(self, text: str | None) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
        """``n_a, n_b, n_groups, groups, pairs, times`` of one text; a pair is the first id above 32 bits of the other."""
        nothing = 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int32)
        if not text:
            return nothing
        whole = (" " + text).encode()
        a, b = (np.frombuffer(side.ordinary(whole), ID).astype(np.int64) for side in (self.a, self.b))
        if b"".join(map(self.b.tokens.__getitem__, b.tolist())) != whole:  # the first always gives back its bytes
            return nothing

        # How many tokens of each side there are up to the end of every group, and within it.
        a_ends, b_ends = self.sizes[0][a].cumsum(), self.sizes[1][b].cumsum()
        at = np.searchsorted(b_ends, a_ends)
        shared = b_ends[at] == a_ends
        a_upto, b_upto = np.flatnonzero(shared) + 1, at[shared] + 1
        a_size, b_size = np.diff(a_upto, prepend=0), np.diff(b_upto, prepend=0)

        # Each token of a meets all tokens of b in its group.
        partners, first = np.repeat(b_size, a_size), np.repeat(b_upto - b_size, a_size)
        before = partners.cumsum() - partners
        met = np.arange(partners.sum()) + np.repeat(first - before, partners)
        pairs, times = np.unique(np.repeat(a << PAIR_BITS, partners) | b[met], return_counts=True)

        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + first] = a + self.ids * shared
        b_last = np.zeros(len(b), np.int64)
        b_last[b_upto - 1] = 2
        written[np.arange(len(b)) + np.repeat(a_upto, b_size)] = b + self.ids * b_last
        groups = "".join(map(self.written.__getitem__, written.tolist()))[:-1]
        return len(a), len(b), len(a_upto), groups, pairs, times.astype(np.int32)


@functools.lru_cache(1)
def aligner_of(definition: str, model: bytes) -> Aligner:
    """The aligner for two tokenizer files, built once in each process."""
    return Aligner(definition, model)


def align_documents(docs: DataFrame, a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """Return ``doc_id, n_a, n_b, n_groups, groups, pairs, times`` for every row.

    ``a_file`` is the JSON file of a byte-level BPE tokenizer, ``b_file`` a sentence-piece model
    that adds a space in front of a text; the first reads the text with such a space. Strings of
    special tokens are plain text. ``groups`` lists the shortest runs of tokens that cover the same
    bytes, as ``a1,a2|b1;a3|b2``. ``pairs`` are the distinct pairs of ids within a group, the first
    id above 32 bits of the second, and ``times`` how often each occurs.

    Null and empty texts, and those that either tokenizer doesn't give back byte by byte, have
    no tokens. Rows may repeat. An empty table gives an empty result. Other columns are not read.
    """
    context = docs.sparkSession.sparkContext
    with open(a_file or tokenizer_path(), encoding="utf-8") as f:
        definition = context.broadcast(f.read())
    with open(b_file or tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        model = context.broadcast(f.read())

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = aligner_of(definition.value, model.value)
        for batch in batches:
            for start in range(0, len(batch), 200):  # a few texts at a time, as the results are larger than they
                part = batch.iloc[start : start + 200]
                found = pd.DataFrame([aligner.align(t) for t in part["text"]], columns=["n_a", "n_b", "n_groups", "groups", "pairs", "times"])
                yield found.assign(doc_id=part["doc_id"].to_numpy())

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>, doc_id {kind}"
    return docs.select("doc_id", "text").mapInPandas(aligned, schema)


def pair_counts(pairs: DataFrame) -> DataFrame:
    """``pair, n_docs, best``: rows that hold each pair, and whether no pair of the same first id is in more."""
    counts = stored(pairs.groupBy("pair").agg(F.count("*").alias("n_docs")), "pair_counts")
    first = F.shiftright("pair", PAIR_BITS).alias("first")
    most = counts.groupBy(first).agg(F.max("n_docs").alias("most"))
    return counts.withColumn("first", first).join(most, "first").select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def alignment_report(docs: DataFrame, a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """Add to the alignment of each document how common its pairs are: ``n_links, n_best, count_sum``.

    ``n_links`` counts the linked occurrences of tokens. The count of a pair is the number of rows
    that link it anywhere; ``count_sum`` adds it up over the links, and ``n_best`` counts the links
    whose first id has no more common partner. Returns ``doc_id, n_a, n_b, n_groups, groups_sha256``
    beside these; the digest of a text without tokens is empty. See ``align_documents``.
    """
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    rows = align_documents(docs, a_file, b_file).select(
        "doc_id", "n_a", "n_b", "n_groups", digest, "pairs", "times", F.monotonically_increasing_id().alias("row")
    )
    rows = stored(rows, "alignments")
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = stored(pair_counts(links), "pair_counts").withColumn("uses", F.col("n_docs"))
    sums = looked_up(links, counts, ["pair"], "uses").groupBy("row").agg(
        F.sum(F.col("times").cast("long")).alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0).cast("long")).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"),
    )
    zero = F.lit(0).cast("long")
    return rows.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(c, zero).alias(c) for c in ("n_links", "n_best", "count_sum")], "groups_sha256"
    )
