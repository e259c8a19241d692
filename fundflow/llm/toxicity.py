"""Toxicity: score documents by their sentences, learning from labels of whole documents.

Multiple-instance learning: a document is toxic if any of its sentences is. Each sentence
with suspect words has a logistic score p, and a document's score is the noisy-or
1 - (1 - leak) * product(1 - p). Fitting this to document labels shows the model which
sentences are to blame, without a single labelled sentence.

The model is a short table of word weights, fitted on a bounded sample and sent to all
executors; every document is scored where it was read.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.llm.labelled import class_counts, labelled_sample

# Most documents of each class that a model is fitted on.
SAMPLE = 5000
SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
STEM = 4
# Log-odds of a sentence whose suspect marks weigh nothing; learning it would let long clean texts drown rare slurs.
INTERCEPT = -2.0
STEPS = 200


def marks(words: list[str]) -> set[str]:
    """A sentence's features: its words, and the stems of longer words to know unseen forms by."""
    return {*words, *(w[:STEM] + "-" for w in words if len(w) > STEM)}


@dataclass
class Model:
    """Weights of suspect marks, and the chance that a document without any is toxic."""

    weights: dict[str, float]
    leak: float

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """``(start, end, score)`` of the sentences that hold suspect marks."""
        lower = text.lower()
        if self.weights.keys().isdisjoint(marks(WORD.findall(lower))):
            return []
        if len(lower) != len(text):  # a few letters grow when lower-cased; keep the offsets of the text
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        out = []
        for m in SENTENCE.finditer(lower):
            if found := self.weights.keys() & marks(WORD.findall(m[0])):
                z = INTERCEPT + sum(map(self.weights.__getitem__, found))
                out.append((m.start(), m.end(), float(1 / (1 + np.exp(-z)))))
        return out


def suspects(texts: list[str], labels: np.ndarray) -> list[str]:
    """Marks at least four times as frequent in toxic documents as in others, in three of them or more."""
    toxic, clean = Counter(), Counter()
    for text, label in zip(texts, labels, strict=True):
        (toxic if label else clean).update(marks(WORD.findall(text.lower())))
    n = max(labels.sum(), 1), max((1 - labels).sum(), 1)
    return sorted(m for m, k in toxic.items() if k >= 3 and k / n[0] >= 4 * (clean[m] + 0.5) / n[1])


def fit(texts: list[str], labels: np.ndarray, clean_weight: float = 1.0) -> Model:
    """Fit the noisy-or to document labels by gradient descent (Adam); ``clean_weight`` undoes uneven sampling."""
    number = {m: i for i, m in enumerate(suspects(texts, labels))}
    document, sentence, feature = [], [], []
    for d, text in enumerate(texts):
        for m in SENTENCE.finditer(text.lower()):
            if found := number.keys() & marks(WORD.findall(m[0])):
                sentence += [len(document)] * len(found)
                feature += sorted(number[f] for f in found)
                document.append(d)
    document, sentence, feature = (np.array(x, np.int64) for x in (document, sentence, feature))
    weight = np.where(labels == 1, 1.0, clean_weight)
    without = np.setdiff1d(np.arange(len(texts)), document)
    leak = (weight[without] @ labels[without] + 0.5) / (weight[without].sum() + 100)

    x = np.zeros(len(number))
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, STEPS + 1):
        z = np.bincount(sentence, x[feature], len(document)) + INTERCEPT
        p = 1 / (1 + np.exp(-z))
        clean = np.log1p(-leak) + np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-9)), len(texts))
        toxic = np.maximum(-np.expm1(clean), 1e-9)
        # d loss / d z: a sentence of a clean document is pushed down by p, one of a toxic document
        # is pulled up by p as far as the document is not explained yet.
        blame = weight * np.where(labels == 1, -(1 - toxic) / toxic, 1.0)
        pull = blame[document] * p
        slope = np.bincount(feature, pull[sentence], len(number)) / weight.sum() + 1e-5 * x
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x -= 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    # Marks that proved harmless are forgotten, or many of them would add up over a long text.
    return Model({m: float(x[i]) for m, i in number.items() if x[i] > 1}, float(leak))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit a model on at most about ``sample`` documents of each class in ``labels`` (``doc_id, toxic``)."""
    counts = class_counts(labels, "toxic")
    wanted = {c: sample / n for c, n in counts.items()}
    rows = labelled_sample(docs, labels, "toxic", wanted).toPandas()
    y = rows["label"].to_numpy(np.float64)
    seen = max((y == 0).sum(), 1), max((y == 1).sum(), 1)
    return fit([t or "" for t in rows["text"]], y, counts.get(0, 1) / seen[0] * seen[1] / counts.get(1, 1))


SCORED = T.StructType(
    [
        T.StructField("score", T.DoubleType()),
        T.StructField("start", T.ArrayType(T.IntegerType())),
        T.StructField("end", T.ArrayType(T.IntegerType())),
    ]
)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``toxicity``, a struct of ``score`` (0 to 1) and ``sentences``, the offending ones as ``start, end``.

    Offsets count code points, end exclusive. Only the text is read. Null and empty texts, like
    all texts without suspect words, get the small score of the model's leak. Rows may repeat. An
    empty table gives an empty result. An input column named ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(SCORED)
    def scored(texts: pd.Series) -> pd.DataFrame:
        m = shared.value
        rows = []
        for found in (m.sentences(t) if t else [] for t in texts):
            guilty = [s for s in found if s[2] >= 0.5]
            score = 1 - (1 - m.leak) * float(np.prod([1 - s[2] for s in found]))
            rows.append((score, [s[0] for s in guilty], [s[1] for s in guilty]))
        return pd.DataFrame(rows, columns=SCORED.names)

    found = docs.withColumn("toxicity", scored("text"))
    sentences = F.arrays_zip("toxicity.start", "toxicity.end").alias("sentences")
    return found.withColumn("toxicity", F.struct("toxicity.score", sentences))
