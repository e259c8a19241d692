"""Benchmark decontamination: find the passages of test items that a training corpus contains.

The corpus is turned into a positional inverted index: for each document, the sorted
positions of every word that occurs in the benchmark at all. The index is stored, split by
document, so each part can be searched alone and nothing is shuffled by word, where the most
common words would swamp single tasks.

A passage is looked up from its rarest word in the whole corpus: that word's positions, less
its place in the passage, are the possible starts, and each further word's list, shifted
likewise, is intersected with them. Few passages survive even the first list.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.llm.text import slices
from fundflow.sources.storage import new_table_dir

WINDOW = 10
# Words of a passage that lie no further than this from its rarest word make a proximity match.
REACH = 15
# The benchmark is searched in blocks of about this many bytes, which bounds what executors hold.
BLOCK_BYTES = 4 << 20
# Texts that are indexed at once, which bounds what a worker holds.
TEXTS = 500
# Over UTF-8 bytes with A-Z lower-cased: digits, letters and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall(text.encode("utf-8", "surrogatepass").lower()) if text else []


@dataclass
class Passages:
    """A block of test items, cut into windows of consecutive words."""

    terms: dict[bytes, int] = field(default_factory=dict)
    windows: dict[tuple[int, ...], set] = field(default_factory=lambda: defaultdict(set))
    # How many documents hold each word, and the windows by their rarest word. Every worker holds these.
    frequency: dict[int, int] = field(default_factory=dict)
    plans: dict[int, list[tuple[int, ...]]] = field(default_factory=lambda: defaultdict(list))

    def add(self, item, text: str | None, length: int) -> None:
        ids = [self.terms.setdefault(w, len(self.terms)) for w in words_of(text)]
        for start in range(max(1, len(ids) - length + 1) if ids else 0):
            self.windows[tuple(ids[start : start + length])].add(item)

    def plan(self, frequency: dict[int, int]) -> None:
        """Keep the windows whose words all occur in the corpus."""
        self.frequency = frequency
        self.windows = {w: tuple(items) for w, items in self.windows.items() if all(term in frequency for term in w)}
        for window in self.windows:
            self.plans[self.places(window)[0][1]].append(window)

    def places(self, window: tuple[int, ...]) -> list[tuple[int, int]]:
        """The window as (place of a word, word), from rare to common."""
        return sorted(enumerate(window), key=lambda p: (self.frequency[p[1]], p))


def index_documents(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id, version, n_words, terms, positions``: postings of the given words, ordered by word and position."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, integers = known.value.get, pa.list_(pa.int32())
        for batch in slices(batches, TEXTS):
            counts, found, places = [], [], []
            for text in batch["text"].to_pylist():
                words = words_of(text)
                ids = np.fromiter((number(w, -1) for w in words), np.int32, len(words))
                at = np.flatnonzero(ids >= 0)
                at = at[np.argsort(ids[at], kind="stable")].astype(np.int32)
                counts.append(len(words))
                found.append(ids[at])
                places.append(at)
            columns = {"doc_id": batch["doc_id"], "version": batch["version"], "n_words": pa.array(counts, pa.int64())}
            columns |= {"terms": pa.array(found, integers), "positions": pa.array(places, integers)}
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    kind = dict(docs.dtypes)["doc_id"]
    return rows.mapInArrow(
        postings, f"doc_id {kind}, version long, n_words long, terms array<int>, positions array<int>"
    )


def search(passages: Passages, terms: np.ndarray, positions: np.ndarray, reach: int) -> tuple[dict, set]:
    """The ``{(start, end): items}`` of one document's exact matches, and the items with proximity matches."""
    firsts = np.flatnonzero(np.diff(terms, prepend=-1))
    ranges = dict(zip(terms[firsts].tolist(), zip(firsts, [*firsts[1:], len(terms)]), strict=True))
    lists: dict[int, list[int]] = {}

    def postings(term: int) -> list[int]:
        if term not in lists:
            lists[term] = positions[slice(*ranges[term])].tolist() if term in ranges else []
        return lists[term]

    def holds(term: int, at: int) -> bool:
        found = postings(term)
        i = bisect_left(found, at)
        return i < len(found) and found[i] == at

    def near(term: int, at: int) -> bool:
        found = postings(term)
        i = bisect_left(found, at - reach)
        return i < len(found) and found[i] <= at + reach

    exact, close = defaultdict(set), set()
    for rarest in ranges.keys() & passages.plans.keys():
        for window in passages.plans[rarest]:
            if any(term not in ranges for term in window):
                continue
            places = passages.places(window)
            starts = [p - places[0][0] for p in postings(rarest)]
            for place, term in places[1:]:
                starts = [s for s in starts if holds(term, s + place)]
                if not starts:
                    break
            items = passages.windows[window]
            for s in starts:
                exact[s, s + len(window)].update(items)
            if not starts and any(all(near(t, p) for t in window) for p in postings(rarest)):
                close.update(items)
    return exact, close


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW, reach: int = REACH) -> DataFrame:
    """Return ``doc_id, n_words, spans, items, near_items`` for every document.

    A test item (``item_id, text``) is cut into all its windows of ``length`` consecutive words;
    an item of fewer words is one window. ``spans`` are the places where any window occurs, as
    ``start, end`` in words, end exclusive, sorted; ``items`` are the ids, as strings, of the
    items they come from. ``near_items`` have no more than proximity matches: all words of a
    window within ``reach`` words of its rarest one.

    Null and empty texts have no words, on either side, and items without an id, which could not be
    named, are left out. Rows may repeat, in both tables. Empty
    tables give no rows or no matches. Other columns are not read.
    """
    spark = docs.sparkSession
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("item is not null and text is not null")
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    counts, matches = None, None
    for block in range(blocks):
        passages = Passages()
        for row in benchmark.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toLocalIterator():
            passages.add(row["item"], row["text"], length)
        path = new_table_dir(spark, "postings")
        index_documents(docs, passages.terms).write.parquet(path)
        index = spark.read.parquet(path)
        frequency = index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        passages.plan(dict(frequency))
        found = _search_index(index, passages, reach)
        counts = index.select("doc_id", "version", "n_words") if counts is None else counts
        matches = found if matches is None else matches.union(found)
    together = matches.groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version")).agg(
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("spans", "items", "near_items")]
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version"))
    return counts.join(together, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce(F.array_except("near_items", "items"), F.array().cast("array<string>")).alias("near_items"),
    )


def _search_index(index: DataFrame, passages: Passages, reach: int) -> DataFrame:
    """One row for each document of the index that has any match."""
    shared = index.sparkSession.sparkContext.broadcast(passages)

    def matches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, version, terms, positions in batch.itertuples(index=False):
                exact, close = search(shared.value, terms, positions, reach)
                if exact or close:
                    ends = sorted(exact)
                    items = sorted(set().union(*exact.values()))
                    rows.append((doc, version, [s for s, _ in ends], [e for _, e in ends], items, sorted(close)))
            yield pd.DataFrame(rows, columns=["doc_id", "version", "start", "end", "items", "near_items"])

    kind = dict(index.dtypes)["doc_id"]
    schema = f"doc_id {kind}, version long, start array<int>, end array<int>, items array<string>, near_items array<string>"
    found = index.select("doc_id", "version", "terms", "positions").mapInPandas(matches, schema)
    return found.select("doc_id", "version", F.arrays_zip("start", "end").alias("spans"), "items", "near_items")


def words_covered(spans: Column | str) -> Column:
    """How many words the sorted ``spans`` cover together."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("covered"))
    return F.aggregate(
        spans,
        start,
        lambda a, s: F.struct(
            F.greatest(a["upto"], s["end"]).alias("upto"),
            (a["covered"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["upto"], s["start"]))).alias("covered"),
        ),
        lambda a: a["covered"],
    )
