"""Language identification: known words first, then shorter and shorter letters.

A word that the training texts hold often enough is scored by its log frequency
in each language. Any other word is scored by its longest character n-grams
that are known. The word scores of a text add up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunscore.llm.labelled import sample_per_class

MAX_TRAINING_TEXTS = 8_000
LEAST_COUNT = 3
LONGEST_GRAM = 5
REMEMBERED_WORDS = 100_000
UNDETERMINED = "und"

_WORDS = regex.compile(r"\p{L}+")


def letter_words(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word between spaces; for ``n`` = 0 the word."""
    if not n:
        return [word]
    framed = f" {word} " if n > 1 else word
    return [framed[i : i + n] for i in range(len(framed) - n + 1)]


def unit_hashes(units: Iterable[str], n: int) -> np.ndarray:
    """64-bit hashes of words (``n`` = 0) or n-grams."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(u.encode("utf-8", "surrogatepass"), n) for u in units), np.uint64).view(np.int64)


class LanguageModel:
    """Log frequencies of words and n-grams per language, found by their hashes,
    which are sorted."""

    def __init__(self, languages: list[str], hashes: np.ndarray, logs: np.ndarray):
        self.languages, self.hashes, self.logs = languages, hashes, logs

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row per word: its own log frequencies, or the mean of its longest
        known n-grams."""
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        left = np.arange(len(words))
        for n in (0, *range(LONGEST_GRAM, 0, -1)):
            if not len(left) or not len(self.hashes):
                break
            units = [grams(words[i], n) for i in left]
            word = np.repeat(np.arange(len(left)), [len(u) for u in units])
            hashes = unit_hashes((u for own in units for u in own), n)
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            known = self.hashes[place] == hashes
            count = np.bincount(word[known], minlength=len(left))
            total = np.zeros((len(left), len(self.languages)), np.float32)
            np.add.at(total, word[known], self.logs[place[known]])
            found = count > 0
            scores[left[found]] = total[found] / count[found, None]
            left = left[~found]
        return scores


def _count_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            words = Counter(w for t in texts for w in letter_words(t))
            for n in range(LONGEST_GRAM + 1):
                units = Counter()
                for word, count in words.items():
                    for gram in grams(word, n):
                        units[gram] += count
                yield pd.DataFrame({"lang": lang, "size": n, "unit": unit_hashes(units, n), "n": list(units.values())})


def train_language_model(labelled: DataFrame, key: str = "doc_id", most_texts: int = MAX_TRAINING_TEXTS) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``, where neither is null.

    At most about ``most_texts`` texts are counted, evenly over the languages.
    Every word and n-gram that they hold at least three times is kept.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sample = sample_per_class(usable.select(key, "text", "lang"), "lang", key, most_texts)
    counts = sample.select("lang", "text").mapInPandas(_count_units, "lang string, size int, unit long, n long")
    languages = sorted(r["lang"] for r in usable.select("lang").distinct().collect())
    per_language = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    per_unit = counts.groupBy("unit").agg(F.first("size").alias("size"), F.sum("n").alias("total"), *per_language)
    kept = per_unit.where(F.col("total") >= LEAST_COUNT).drop("total").toPandas().sort_values("unit")
    table = kept[[f"n{i}" for i in range(len(languages))]].to_numpy(np.float64)
    for size in kept["size"].unique():  # words and each n-gram length are distributions of their own
        own = (kept["size"] == size).to_numpy()
        table[own] = np.log((table[own] + 0.5) / (table[own].sum(axis=0) + 0.5 * own.sum()))
    if len(kept):
        table -= table.mean(axis=1, keepdims=True)
    return LanguageModel(languages if len(kept) else [], kept["unit"].to_numpy(np.int64), table.astype(np.float32))


class WordScores:
    """Scores of words seen before, to look each one up once."""

    def __init__(self, model: LanguageModel, most: int = REMEMBERED_WORDS):
        self.model, self.most = model, most
        self._forget()

    def _forget(self) -> None:
        self._rows: dict[str, int] = {}
        self._table = np.zeros((0, len(self.model.languages)), np.float32)

    def total(self, words: list[str]) -> np.ndarray:
        """The summed scores of a text's words."""
        new = list(dict.fromkeys(w for w in words if w not in self._rows))
        if len(self._rows) + len(new) > self.most:
            self._forget()
            new = list(dict.fromkeys(words))
        if new:
            end = len(self._rows) + len(new)
            if end > len(self._table):
                larger = np.zeros((2 * end, self._table.shape[1]), np.float32)
                larger[: len(self._rows)] = self._table[: len(self._rows)]
                self._table = larger
            self._table[len(self._rows) : end] = self.model.word_scores(new)
            self._rows.update(zip(new, range(len(self._rows), end)))
        rows = np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))
        return self._table[rows].sum(axis=0, dtype=np.float64)


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its posterior probability, all
    languages equally likely beforehand) per row. Null texts and texts without
    letters are undetermined, with score 0; of equal languages the first by
    name is taken."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        languages = shared.value.languages
        known = WordScores(shared.value)
        for batch in batches:
            names, scores = [], []
            for value in batch["text"]:
                words = letter_words(value)
                if not words or not languages:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = known.total(words)
                best = int(total.argmax())
                names.append(languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(predict, f"doc_id {kind}, lang_pred string, score double")
