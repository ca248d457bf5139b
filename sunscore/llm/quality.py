"""Text quality by a linear model on n-gram indicators.

Which n-grams a text has, not how often, decides. Each indicator is scaled by
the log ratio of its frequencies in good and poor texts (naive Bayes), then a
linear hinge-loss model is fitted by dual coordinate descent. N-grams are taken
over words and over word forms: letter case, digits, the punctuation itself, and
whether a word repeats the one before.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunscore.llm.labelled import fit_logistic, labelled_texts, logistic

MAX_TRAINING_TEXTS = 12_000
SLOTS = 1 << 18
PASSES = 15
ACCEPTED = 0.7
REMEMBERED_TOKENS = 100_000

_TOKENS = re.compile(r"\w+|[^\w\s]+")


class _Tokens(dict):
    """Token to its slot and its form."""

    def __missing__(self, token: str) -> tuple[int, str]:
        if not (token[0].isalnum() or token[0] == "_"):
            form = token[:4]
        elif token.isdigit():
            form = "0"
        elif token.isupper() and len(token) > 1:
            form = "AA"
        else:
            form = "Aa" if token[0].isupper() else "a"
        if len(self) >= REMEMBERED_TOKENS:
            self.clear()
        self[token] = value = (_slot(token.lower()), form)
        return value


def _slot(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) % SLOTS


class _Forms(dict):
    """Run of forms to its slot."""

    def __missing__(self, forms: tuple[str, ...]) -> int:
        if len(self) >= REMEMBERED_TOKENS:
            self.clear()
        self[forms] = slot = _slot("\t".join(("", *forms)))
        return slot


class Features:
    """The n-grams of texts. Tokens seen before are remembered for as long as
    the object lives, which is one task."""

    def __init__(self) -> None:
        self._tokens, self._forms = _Tokens(), _Forms()

    def __call__(self, text: str) -> np.ndarray:
        """Slots of the n-grams that a text has, each once."""
        tokens = _TOKENS.findall(text)
        if not tokens:
            return np.empty(0, np.int32)
        slots, forms = zip(*map(self._tokens.__getitem__, tokens))
        forms = [form if token != before else "=" for form, token, before in zip(forms, tokens, [None, *tokens])]
        runs = chain(set(zip(forms)), set(zip(forms, forms[1:])), set(zip(forms, forms[1:], forms[2:])))
        return np.unique(np.fromiter(chain(set(slots), map(self._forms.__getitem__, runs)), np.int32))


class QualityModel(NamedTuple):
    """Weights by slot, and the logistic curve from margin to probability."""

    weights: np.ndarray
    bias: float
    slope: float
    intercept: float

    def margin(self, found: np.ndarray) -> float:
        """The weights of a text's slots, divided by the root of their number."""
        return float(self.weights[found].sum() / max(1, len(found)) ** 0.5 + self.bias)


def _fit_hinge(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0) -> tuple[np.ndarray, float]:
    """Naive Bayes ratios, then dual coordinate descent on the scaled rows, each
    of unit length but for the scale. The last weight is the bias."""
    sign = 2.0 * labels - 1
    counts = [np.bincount(np.concatenate([np.empty(0, np.int32), *(r for r, y in zip(rows, labels) if y == k)]), minlength=SLOTS) + 1.0 for k in (0, 1)]
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    ratio[counts[0] + counts[1] <= 4] = 0  # seen in at most two texts
    values = [ratio[r] / max(1, len(r)) ** 0.5 for r in rows]
    norms = np.array([v @ v + 1.0 for v in values])
    weights, bias, dual = np.zeros(SLOTS), 0.0, np.zeros(len(rows))
    share = len(rows) / 2 / np.maximum(1, np.bincount(labels, minlength=2))
    limit = cost * share[labels]
    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            gap = sign[i] * (values[i] @ weights[rows[i]] + bias) - 1
            new = min(max(dual[i] - gap / norms[i], 0.0), limit[i])
            if new != dual[i]:
                change = (new - dual[i]) * sign[i]
                weights[rows[i]] += change * values[i]
                bias += change
                dual[i] = new
    return weights * ratio, bias


def train_quality_model(
    docs: DataFrame, labels: DataFrame, label: str = "quality", most_texts: int = MAX_TRAINING_TEXTS
) -> QualityModel:
    """Learn from about ``most_texts`` labelled documents at most, evenly from
    both classes. Every fifth is kept back to calibrate the probabilities.
    With fewer than two classes every text scores the share of label 1."""

    def featurize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = Features()
        for batch in batches:
            yield pd.DataFrame({"slots": batch["text"].map(features), "label": batch["label"]})

    sample = labelled_texts(docs, labels, label, most_texts).mapInPandas(featurize, "slots array<int>, label int").collect()
    sample.sort(key=lambda r: (r["label"], r["slots"]))  # the same model whatever order rows arrive in
    rows = [np.array(r["slots"], np.int32) for r in sample]
    y = np.array([r["label"] for r in sample], int)
    if len(set(y)) < 2:
        return QualityModel(np.zeros(SLOTS, np.float32), 0.0, 0.0, 20.0 * (2 * float(y.mean()) - 1) if len(y) else 0.0)
    test = np.arange(len(y)) % 5 == 0
    weights, bias = _fit_hinge([r for r, t in zip(rows, test) if not t], y[~test])
    model = QualityModel(weights.astype(np.float32), bias, 1.0, 0.0)
    margins = np.array([weights[r].sum() / max(1, len(r)) ** 0.5 + bias for r, t in zip(rows, test) if t])
    slope, intercept = fit_logistic(margins, y[test])
    return model._replace(slope=slope, intercept=intercept)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality. Null and empty texts have
    no n-grams and all get the same score, that of the bias."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, features = shared.value, Features()
        for texts in batches:
            margins = np.array([model.margin(features(text)) for text in texts.fillna("")], float)
            yield pd.Series(logistic(margins * model.slope + model.intercept))

    return docs.withColumn(score, F.pandas_udf(scored, "double")(F.col(text).cast("string")))
