"""Language identification by known words, backing off to character n-grams.

A word that the model knows adds its log frequency in each language. An unknown word is scored by its
longest character n-grams that the model knows, from five characters down to one.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.texts import WordVectors, whole_text, words_of

UNKNOWN = "und"
GRAMS = (5, 4, 3, 2, 1)


def _characters(texts: Iterable[str]) -> np.ndarray:
    """The characters of all texts in a row, as numbers."""
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


def _gram_keys(characters: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of the ``n`` characters from each place on."""
    places = max(len(characters) - n + 1, 0)
    keys = np.zeros(places, np.uint64)
    for i in range(n):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + characters[i : i + places]
    return keys


class LanguageModel:
    """Log frequencies of words and n-grams in each language, from counts ``{word: {language: n}}``."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        self.languages = sorted({lang for c in counts.values() for lang in c})
        rows = np.array([[c.get(lang, 0) for lang in self.languages] for c in counts.values()], float).reshape(len(counts), len(self.languages))
        #: Row 0 stands for what is not known at all and adds nothing.
        self.logs = np.zeros((1, len(self.languages)), np.float32)
        self.words = self._add(counts, rows)
        #: For each length the n-grams as sorted numbers, and their rows.
        self.grams: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for n in GRAMS:
            cut = [self._cut(word, n) for word in counts]
            found = self._add((g for grams in cut for g in grams), np.repeat(rows, [len(grams) for grams in cut], axis=0))
            keys = _gram_keys(_characters(found), n)[::n]
            order = np.argsort(keys)
            self.grams[n] = keys[order], np.fromiter(found.values(), np.int64, len(found))[order]

    def _add(self, keys: Iterable[str], counts: np.ndarray) -> dict[str, int]:
        """Append the log frequency of each key to the matrix; returns the keys' rows."""
        row: dict[str, int] = {}
        begin = len(self.logs)
        at = np.array([row.setdefault(key, begin + len(row)) for key in keys], np.int64) - begin
        totals = np.zeros((len(row), counts.shape[1]))
        np.add.at(totals, at, counts)
        self.logs = np.concatenate([self.logs, np.log((totals + 0.5) / (totals.sum(axis=0) + 1)).astype(np.float32)])
        return row

    @staticmethod
    def _cut(word: str, n: int) -> list[str]:
        marked = f"<{word}>" if n > 1 else word
        return [marked[i : i + n] for i in range(len(marked) - n + 1)]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """What each word adds to each language's score: its row if it is known, else the mean over its longest known n-grams."""
        rows = np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words))
        scores, left = self.logs[rows].astype(np.float64), np.flatnonzero(rows == 0)
        for n, (keys, row_of) in self.grams.items():
            if not len(left) or not len(keys):
                continue
            marked = [f"<{words[i]}>" for i in left]
            sizes = np.fromiter(map(len, marked), np.int64, len(marked))
            word, ends = np.repeat(np.arange(len(left)), sizes), np.cumsum(sizes)
            grams = _gram_keys(_characters(marked), n)
            at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
            word = word[: len(grams)]
            hits = np.flatnonzero((keys[at] == grams) & (np.arange(n, n + len(grams)) <= ends[word]))
            met, begins, times = np.unique(word[hits], return_index=True, return_counts=True)
            if len(met):
                scores[left[met]] = np.add.reduceat(self.logs[row_of[at[hits]]], begins, axis=0) / times[:, None]
                left = np.delete(left, met)
        return scores

    @cached_property
    def vectors(self) -> WordVectors:
        return WordVectors(self.word_scores, len(self.languages))

    def likeliest(self, scores: np.ndarray) -> tuple[str, float]:
        """The best language and its probability, from the scores of a text's words; `und` and 0 without words."""
        if not scores.size:
            return UNKNOWN, 0.0
        total = scores.sum(axis=0, dtype=np.float64)
        i = int(total.argmax())
        return self.languages[i], 1 / math.fsum(np.exp(total - total[i]))

    def best(self, words: list[str]) -> tuple[str, float]:
        """The likeliest language of lower-case words and its probability."""
        return self.likeliest(self.vectors.of(words))


def _count_words(batches: Iterator[pd.DataFrame], limit: int = 500_000) -> Iterator[pd.DataFrame]:
    """Counts of each word and language, handed on whenever there are more than ``limit`` and at the end."""
    counts = defaultdict(Counter)

    def counted() -> pd.DataFrame:
        words = [w for c in counts.values() for w in c]
        langs = np.repeat(np.array(list(counts), object), [len(c) for c in counts.values()])
        return pd.DataFrame({"lang": langs, "word": words, "n": [n for c in counts.values() for n in c.values()]}).astype({"word": object, "n": np.int64})

    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            counts[lang].update(words_of(text))
        if sum(map(len, counts.values())) > limit:
            yield counted()
            counts.clear()
    yield counted()


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", max_words: int = 40_000) -> LanguageModel:
    """Learn from all rows with a known language, keeping the ``max_words`` commonest words.

    That bound holds for any size of input, so the model fits in memory everywhere. Rows without a
    language are ignored; without any labelled row, every text gets the language `und`.
    """
    rows = labelled.where(F.col(lang).isNotNull())
    words = rows.select(whole_text(text).alias("text"), F.col(lang).alias("lang")).mapInPandas(_count_words, "lang string, word string, n long")
    by_language = words.repartition("word").groupBy("word", "lang").agg(F.sum("n").alias("n"))  # one shuffle serves both groupings
    totals = by_language.groupBy("word").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"))
    common = totals.orderBy(F.desc("total"), "word").limit(max_words).collect()
    return LanguageModel({r["word"]: r["by"] for r in common})


def identify_language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1); a text that is null or has no letter gets `und` and 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(shared.value.likeliest, shared.value.vectors.of_each(map(words_of, texts))), columns=["lang", "score"])

    return identify(F.coalesce(text, F.lit("")))
