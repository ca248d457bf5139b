"""Toxic texts by compression distance.

Two zstandard dictionaries are made, one of ordinary words and one that also
holds words typical of toxic texts. A word that compresses clearly better with
the second resembles toxic text. Two signs count, and the stronger one decides:
the most toxic word, so that a single insult in a long text stands out, and what
all words of the text save together, so that many weaker ones add up.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunscore.llm.labelled import fit_logistic, labelled_texts, logistic
from sunscore.plans.storage import materialize

MAX_TRAINING_TEXTS = 12_000
#: A word is typical of toxic texts from this log-likelihood gain and this
#: frequency ratio on.
LEAST_GAIN = 12.0
LEAST_RATIO = 8.0
REMEMBERED_WORDS = 100_000
#: Ordinary words save up to so many bytes by chance.
CHANCE_BYTES = 2
#: Added to a text's number of different words, so that one word does not decide
#: a very short text.
LEAST_WORDS = 10

_WORDS = re.compile(r"[^\W_]+")

# zstandard stores short input as it is and finds no match near its end. With
# the same compressible bytes on both sides, even a short word can match.
_PADDING = bytes(range(33, 97))
_PARAMETERS = zstandard.ZstdCompressionParameters(
    format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    strategy=zstandard.STRATEGY_BTOPT,
    window_log=17,
    hash_log=14,
    chain_log=14,
    search_log=6,
    min_match=3,
    target_length=32,
    write_content_size=False,
    write_checksum=False,
    write_dict_id=False,
)


def text_words(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


class ToxicityModel(NamedTuple):
    """Words of the two dictionaries, most typical first, and the slope and
    intercept of each sign's logistic curve to a probability."""

    ordinary: list[str]
    toxic: list[str]
    curves: tuple[tuple[float, float], ...] = ()

    def probabilities(self, signs: np.ndarray) -> np.ndarray:
        """Of texts given as rows of signs."""
        slopes, intercepts = np.array(self.curves).T
        return logistic(signs * slopes + intercepts).max(1)


def _compressor(words: list[str]) -> zstandard.ZstdCompressor:
    """The most typical words come last: near matches are found first, and what
    lies beyond the compressor's window is the rarest."""
    content = f" {' '.join(reversed(words))} ".encode() + _PADDING
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=_PARAMETERS)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=_PARAMETERS)


class WordGains(dict):
    """Word to the share of its bytes that the toxic dictionary saves, and to
    the bytes saved beyond chance."""

    def __init__(self, model: ToxicityModel):
        self._ordinary = _compressor(model.ordinary).compress
        self._toxic = _compressor(model.toxic + model.ordinary).compress

    def __missing__(self, word: str) -> tuple[float, int]:
        window = f" {word} ".encode()
        padded = _PADDING + window + _PADDING
        saved = len(self._ordinary(padded)) - len(self._toxic(padded))
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = gain = saved / len(window), max(0, saved - CHANCE_BYTES)
        return gain

    def signs(self, texts: pd.Series) -> np.ndarray:
        """A row per text: the largest share of a word, and the bytes that its
        different words save together. Chance savings spread with the root of
        the number of words, so the sum is divided by that."""
        signs = np.zeros((len(texts), 2))
        for row, text in zip(signs, texts):
            if words := set(text_words(text)):
                shares, saved = zip(*map(self.__getitem__, words))
                row[:] = max(0.0, *shares), sum(saved) / math.sqrt(len(words) + LEAST_WORDS)
        return signs


def _word_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each word with the word before it, once per batch and label."""
    for batch in batches:
        for label, texts in batch.groupby("label")["text"]:
            pairs = {pair for words in texts.map(text_words) for pair in zip(words, ["", *words])}
            yield pd.DataFrame(pairs, columns=["word", "before"]).assign(label=label)


def _typical_words(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Words of ordinary texts, and words typical of toxic ones. A word counts once per word before it, so that
    copied passages don't make their words typical."""
    contexts = sample.mapInPandas(_word_contexts, "word string, before string, label int").distinct()
    counts = contexts.groupBy("word").agg(F.count_if(F.col("label") == 0).alias("ordinary"), F.count_if(F.col("label") == 1).alias("toxic"))
    totals = contexts.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    share = totals[1] / max(1, totals[0])
    expected = (F.col("ordinary") + 1) * F.lit(share)
    gain = F.col("toxic") * F.log(F.col("toxic") / expected) - F.col("toxic") + expected
    counts = counts.withColumn("gain", F.when((F.col("toxic") > 0) & (F.col("toxic") >= LEAST_RATIO * expected), gain))
    typical = F.coalesce(F.col("gain") >= LEAST_GAIN, F.lit(False))
    toxic = counts.where(typical).orderBy(F.desc("gain"), "word").collect()
    ordinary = counts.where(~typical & (F.col("ordinary") > 2)).orderBy(F.desc("ordinary"), "word").collect()
    return [r["word"] for r in ordinary], [r["word"] for r in toxic]


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", most_texts: int = MAX_TRAINING_TEXTS
) -> ToxicityModel:
    """Learn from about ``most_texts`` labelled documents at most, evenly from
    both classes. A fifth of them (equal texts together) is kept back to set the
    curves, which pass one half at the best threshold. Without toxic and
    ordinary texts in it every text scores near the share of toxic ones."""
    sample = materialize(
        labelled_texts(docs, labels, label, most_texts).withColumn("kept_back", F.pmod(F.xxhash64("text"), F.lit(5)) == 0)
    )
    model = ToxicityModel(*_typical_words(sample.where(~F.col("kept_back"))))

    def signs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gains = WordGains(model)
        for batch in batches:
            yield pd.DataFrame(gains.signs(batch["text"]), columns=["word", "total"]).assign(label=batch["label"].to_numpy())

    seen = sample.where("kept_back").select("text", "label").mapInPandas(signs, "word double, total double, label int").toPandas()
    y = seen["label"].to_numpy(int)
    if len(set(y)) < 2:
        share = (y.sum() + 0.5) / (len(y) + 1) if len(y) else 0.0
        return model._replace(curves=((0.0, math.log(max(share, 1e-6) / (1 - share))),) * 2)
    return model._replace(curves=tuple(fit_logistic(seen[sign].to_numpy(float), y) for sign in ("word", "total")))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability that the text is toxic. Null texts and
    texts without words show no sign."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = ToxicityModel(*shared.value)
        gains = WordGains(model)
        for texts in batches:
            yield pd.Series(model.probabilities(gains.signs(texts)))

    return docs.withColumn(score, F.pandas_udf(scored, "double")(F.col(text).cast("string")))
