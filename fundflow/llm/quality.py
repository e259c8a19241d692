"""Quality: tell well-formed text from junk, learning from good examples and unlabelled text.

Positive-unlabelled learning: trusted good documents are compared with a sample of the
corpus as it is. With class prior q, the risk of calling junk good is estimated as the risk
on unlabelled text less q times that on good text, and kept from going below zero (the
non-negative unbiased estimator), so the model cannot profit from memorising the sample.

Features describe the shape of a text, not its words: how often each kind of character
follows each other kind, and how often words repeat. The model is a few hundred weights;
every document is scored where it was read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.llm.labelled import class_counts, drawn, labelled_sample
from fundflow.llm.text import in_held_out_fold

# Most trusted documents, and most unlabelled ones, that a model is fitted on.
SAMPLE = 6000
STEPS = 600
# Kinds of characters: lower case, upper case, digit, space, line break, then marks one by one, then all else.
MARKS = ".,;:!?#&$%*|@_-=+/\\<>(){}[]'\"~^`"
KINDS = 6 + len(MARKS)


def _kind_table() -> np.ndarray:
    kinds = np.full(0x250, KINDS - 1, np.int32)
    for code in range(len(kinds)):
        c = chr(code)
        if c in MARKS:
            kinds[code] = 5 + MARKS.index(c)
        elif c == "\n":
            kinds[code] = 4
        elif c.isspace():
            kinds[code] = 3
        elif c.isdigit():
            kinds[code] = 2
        elif c.isalpha():
            kinds[code] = int(c.isupper())
    return kinds


KIND = _kind_table()
WORD = re.compile(r"\w+")


def features(text: str) -> np.ndarray:
    """Root frequencies of pairs of character kinds, and measures of length and repetition."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = KIND[np.minimum(codes, len(KIND) - 1)]
    pairs = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS) if len(kinds) > 1 else np.zeros(KINDS**2)
    words = WORD.findall(text)
    n = max(len(words), 1)
    again = sum(a == b for a, b in zip(words, words[1:], strict=False)) / n
    couples = len(set(zip(words, words[1:], strict=False))) / n
    rest = [np.sqrt(again), couples, len(set(words)) / n, np.log1p(n) / 10, np.log1p(len(text) / n)]
    return np.concatenate([np.sqrt(pairs / max(len(kinds), 1)), rest])


@dataclass
class Model:
    """A logistic model over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights + self.intercept
        return 1 / (1 + np.exp(-z))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> Model:
    """Minimise the non-negative risk q * loss(good, +) + max(0, loss(unlabelled, -) - q * loss(good, -))."""
    both = np.concatenate([good, unlabelled])
    mean, scale = both.mean(0), both.std(0) + 0.02
    g, u = (np.clip((x - mean) / scale, -8, 8) for x in (good, unlabelled))
    x = np.zeros(g.shape[1] + 1)
    m, v = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, STEPS + 1):
        pg, pu = (1 / (1 + np.exp(-(a @ x[:-1] + x[-1]))) for a in (g, u))
        junk_risk = -np.log1p(-np.minimum(pu, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(pg, 1 - 1e-9)).mean()
        on_good, on_unlabelled = prior * (pg - 1) / len(g), pu / len(u)
        if junk_risk >= 0:
            on_good = on_good - prior * pg / len(g)
        else:  # the estimate has gone below zero: step back from what made it so
            on_good, on_unlabelled = prior * pg / len(g), -on_unlabelled
        slope = np.append(on_good @ g + on_unlabelled @ u, on_good.sum() + on_unlabelled.sum())
        slope[:-1] += 1e-3 * x[:-1]
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        x -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Model(mean, scale, x[:-1], float(x[-1]))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on at most about ``sample`` documents labelled good and as many unlabelled ones.

    The class prior is the share of good documents among the labels outside the held-out fold.
    """
    counts = class_counts(labels, "quality")
    good = labelled_sample(docs, labels, "quality", {1: sample / max(counts.get(1, 0), 1)})
    web = docs.where(~in_held_out_fold(F.col("doc_id")) & drawn(sample / max(docs.count(), 1), seed=1)).select("text")
    prior = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    g, u = (np.array([features(t or "") for t in rows.toPandas()["text"]]) for rows in (good, web))
    return fit(g, u, prior)


def quality_score(docs: DataFrame, model: Model) -> Column:
    """The score (0 to 1, higher is better) of each row's ``text``; null reads as the empty text, which is scored too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(shared.value.score(np.array([features(t or "") for t in texts])))

    return score("text")
