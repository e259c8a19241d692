"""Embedding near duplicates: link vectors whose cosine is at least 0.95.

All vectors are turned by the same random rotation and reduced to the signs of their
coordinates, with one stored factor each that corrects for what the signs lose. Vectors
that agree in a group of signs form a bucket. Inside a bucket the signs and the factor give an
unbiased estimate of each cosine and a bound on its error; only pairs that may reach the
threshold are computed again from the vectors, in double precision.

Equal vectors are one class from the start. A bucket too large for one task is cut into
parts, and each pair of parts is compared by a task of its own.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm.text import wide_hash
from fundflow.operators.graph import connected_components
from fundflow.sources.storage import checkpointed

THRESHOLD = 0.95
# Chance that a pair right at the threshold shares no bucket.
MISSED = 1e-3
BUCKET = 128
PART = 1500
# An estimate is trusted within this many standard errors.
ERRORS = 5.0


@functools.lru_cache(8)
def rotation(d: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((d, d)))
    return q * np.sign(np.diag(r))


def unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def bucket_keys(x: np.ndarray, bits: int, bands: int) -> np.ndarray:
    """For each unit vector and band, a number made of ``bits`` signs of rotated coordinates."""
    d, need = x.shape[1], bits * bands
    signs = np.concatenate([x @ rotation(d, 1 + i).T > 0 for i in range(math.ceil(need / d))], axis=1)[:, :need]
    return signs.reshape(len(x), bands, bits) @ (1 << np.arange(bits, dtype=np.int64))


def likely(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """True for the pairs whose cosine may reach the threshold, judged by the sign codes of ``b``."""
    d = a.shape[1]
    turned_a, turned_b = (x @ rotation(d, 0).T for x in (a, b))
    factor = np.abs(turned_b).sum(1) / math.sqrt(d)  # cosine of a vector and its own code
    estimate = (turned_a.astype(np.float32) @ np.sign(turned_b).astype(np.float32).T) / (math.sqrt(d) * factor)
    error = np.sqrt(np.maximum(1 - factor**2, 0)) / (factor * math.sqrt(max(d - 1, 1)))
    return estimate + ERRORS * error >= threshold - 1e-5


def links_in(rows: pd.DataFrame, bits: int, bands: int, threshold: float) -> pd.DataFrame:
    """``first, links, low`` for one bucket, or two parts of one: new links of each class, and a class it is connected to.

    A pair that met in an earlier band is not counted again.
    """
    band = int(rows["band"].iloc[0])
    own = (rows["part"] == rows["row"]).to_numpy()
    other = (rows["part"] == rows["column"]).to_numpy()
    x, first, copies = unit(rows["embedding"]), rows["first"].to_numpy(), rows["copies"].to_numpy()
    left, right = np.flatnonzero(own), np.flatnonzero(other)
    i, j = np.nonzero(likely(x[left], x[right], threshold))
    i, j = left[i], right[j]
    i, j = (i[i < j], j[i < j]) if own[other].all() else (i, j)
    near = np.concatenate([np.einsum("ij,ij->i", x[i[k : k + 100_000]], x[j[k : k + 100_000]]) for k in range(0, len(i), 100_000)] or [[]]) >= threshold
    i, j = i[near], j[near]
    low = np.arange(len(x))
    while True:  # spread the smallest place over the links until nothing changes
        before = low.copy()
        np.minimum.at(low, i, low[j])
        np.minimum.at(low, j, low[i])
        low = low[low]
        if (low == before).all():
            break
    keys = bucket_keys(x, bits, bands)
    new = np.ones(len(i), bool)
    for earlier in range(band):
        new &= keys[i, earlier] != keys[j, earlier]
    links = np.bincount(i[new], copies[j[new]], len(x)) + np.bincount(j[new], copies[i[new]], len(x))
    out = pd.DataFrame({"first": first, "links": links.astype(np.int64), "low": first[low]})
    return out[(out["links"] > 0) | (out["first"] != out["low"])]


def embedding_groups(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    ``n_links`` counts the other vectors with a cosine of at least ``threshold``;
    ``component_id`` is the smallest id that can be reached over links, and ``kept`` marks the
    vector that has it. No pair below the threshold is linked; a pair above it is missed with
    a chance of at most one in a thousand, at the threshold itself.

    Vectors that are null, empty or zero, or hold null or non-finite values, link with
    nothing, and neither do vectors of different lengths. Rows may repeat; they link like any
    equal vectors. An empty table gives an empty result. Other columns are not read.
    """
    rows = vectors.select("vec_id", "embedding", *wide_hash(F.col("embedding")))
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = rows.withColumn("sound", F.coalesce(sound & F.exists("embedding", lambda v: v != 0), F.lit(False)))
    counted = checkpointed(rows.where("sound").groupBy("h1", "h2").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    met = rows.where("sound").join(counted.drop("h1", "h2"), F.col("vec_id") == F.col("first"))
    classes = checkpointed(met.dropDuplicates(["first"]).select("first", "copies", "embedding"))

    bits = max(4, math.ceil(math.log2(max(classes.count(), 1) / BUCKET + 1)))
    shared = (1 - math.acos(threshold) / math.pi) ** bits
    bands = math.ceil(math.log(MISSED) / math.log(1 - shared))

    @F.pandas_udf("array<long>")
    def keys_of(embeddings: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(embeddings), dtype=object)
        for _, same in embeddings.groupby(embeddings.map(len)):
            for place, keys in zip(same.index, bucket_keys(unit(same), bits, bands), strict=True):
                out[place] = keys
        return out

    dealt = classes.select("*", F.posexplode(keys_of("embedding")).alias("band", "key"), F.size("embedding").alias("d"))
    bucket = ["d", "band", "key"]
    parts = checkpointed(dealt.groupBy(*bucket).count().where("count > 1").select(*bucket, F.ceil(F.col("count") / PART).cast("int").alias("parts")))
    cut = dealt.join(parts, bucket).withColumn("part", F.pmod(F.xxhash64("first"), "parts").cast("int"))
    each = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("with")
    tasks = cut.select("*", each).select(
        "*", F.least("part", "with").alias("row"), F.greatest("part", "with").alias("column")
    )
    found = checkpointed(
        tasks.groupBy(*bucket, "row", "column").applyInPandas(
            lambda rows: links_in(rows, bits, bands, threshold), "first long, links long, low long"
        )
    )
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("first", "low")).withColumnRenamed("node", "first")
    known = counted.join(links, "first", "left").join(groups, "first", "left")
    return (
        rows.select("vec_id", "sound", "h1", "h2")
        .join(known.withColumn("sound", F.lit(True)), ["sound", "h1", "h2"], "left")
        .select(
            "vec_id",
            F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
            F.coalesce("component", "first", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
