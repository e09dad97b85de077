"""Masked pseudo-likelihood: how well each word of a text is predicted from the words on both sides.

A small network sees two words on either side of every position and gives the probability of the word
that stands there; a text's score is the sum of the logarithms. Words are counted over the whole corpus.
The commonest have probabilities of their own. Any other word is first predicted as such and then spelt,
letter by letter, so an odd word costs more than one that is merely rare. Every partition then trains a copy of the network on its share of texts, and the copies are averaged,
so what is learnt grows with the corpus while the network keeps its size.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain, compress, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from lakekit.llm.texts import whole_text, words_of

#: Positions that the network sees, relative to the word it predicts.
AROUND = (-2, -1, 1, 2)
#: A word is predicted as one of 64 classes, then as one of the class's 64 words.
CLASSES = 64
SIZE = CLASSES * CLASSES
#: Word numbers for what lies beyond a text and for all words outside the vocabulary.
EDGE, OTHER = 0, 1
#: Letters that the spelling looks at: one and up to three before it.
REACH = 4
#: How many characters there are: any may follow, however rarely.
CHARACTERS = 0x110000


def _safe(scores: np.ndarray) -> np.ndarray:
    """The scores, or in place scores with the same softmax, whose exponentials neither overflow nor all vanish."""
    if len(scores) and max(scores.max(), -scores.min()) > 60:
        scores -= scores.max(axis=1, keepdims=True)
    return scores


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Each row's probabilities, in place of its scores."""
    np.exp(_safe(scores), out=scores)
    scores /= (scores @ np.ones(CLASSES, np.float32))[:, None]
    return scores


def _log_softmax_at(scores: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log-probability of one column in each row; the scores are used up."""
    chosen = _safe(scores)[np.arange(len(scores)), at]
    return chosen - np.log(np.exp(scores, out=scores) @ np.ones(CLASSES, np.float32))


def _letter_runs(word: str) -> list[str]:
    """For each letter and the end of a word, the letter with those before it."""
    marked = f"<{word}>"
    return [marked[:i] for i in range(2, REACH)] + [marked[i : i + REACH] for i in range(len(marked) - REACH + 1)]


class Remembered(dict):
    """The log-probability of each word or run of letters met, worked out once."""

    def __init__(self, log: Callable[[str], float]):
        super().__init__()
        self.log = log

    def __missing__(self, letters: str) -> float:
        self[letters] = found = self.log(letters)
        return found


class Spelling:
    """Log-probabilities of words from counts of letter runs, shorter runs standing in for those not met (Witten-Bell)."""

    limit = 300_000

    def __init__(self, counts: dict[str, int]):
        total, kinds = defaultdict(int), defaultdict(int)
        for run, n in counts.items():
            total[run[:-1]] += n
            kinds[run[:-1]] += 1
        #: What is left after each run of letters for those that never followed it.
        self.rest = {before: math.log(kinds[before] / (total[before] + kinds[before])) for before in total}
        self.logs: dict[str, float] = {}
        for run in sorted(counts, key=len):
            before = run[:-1]
            shorter = math.exp(self._log(run[1:])) if before else 1 / CHARACTERS
            self.logs[run] = math.log((counts[run] + kinds[before] * shorter) / (total[before] + kinds[before]))

    def __getstate__(self):
        return {"rest": self.rest, "logs": self.logs}

    @cached_property
    def runs(self) -> Remembered:
        return Remembered(self._log)

    @cached_property
    def known(self) -> Remembered:
        return Remembered(lambda word: sum(map(self.runs.__getitem__, _letter_runs(word))))

    def _log(self, run: str) -> float:
        left = 0.0
        while run:
            if (found := self.logs.get(run)) is not None:
                return left + found
            left += self.rest.get(run[:-1], 0.0)
            run = run[1:]
        return left - math.log(CHARACTERS)

    def log_probability(self, words: list[str]) -> float:
        """The sum over words."""
        if len(self.known) + len(self.runs) > self.limit:
            self.known.clear()
            self.runs.clear()
        return math.fsum(map(self.known.__getitem__, words))


def _by_class(words: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that brings words of one class together, and where each class then lies."""
    order = np.argsort(words.astype(np.uint16), kind="stable")
    ends = np.searchsorted(words[order], np.arange(0, SIZE + 1, CLASSES)).tolist()
    return order, [(c, slice(a, b)) for c, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]


class WindowNetwork:
    """Weights as rows of one matrix: a context vector per position and word, then the classes, then the words."""

    def __init__(self, words: list[str], weights: np.ndarray | None = None, dim: int = 16, seed: int = 0, spelling: Spelling | None = None):
        self.words, self.spelling = words, spelling or Spelling({})
        rows = len(AROUND) * SIZE + CLASSES + SIZE
        self.weights = np.random.default_rng(seed).normal(0, 0.1, (rows, dim)).astype(np.float32) if weights is None else weights

    def __getstate__(self):
        return {"words": self.words, "weights": self.weights, "spelling": self.spelling}

    @cached_property
    def numbers(self) -> dict[str, int]:
        return {word: i for i, word in enumerate(self.words, OTHER + 1)}

    def encode(self, text: str) -> np.ndarray:
        return self.encode_and_spell(text, spell=False)[0]

    def encode_and_spell(self, text: str, spell: bool = True) -> tuple[np.ndarray, float]:
        """Numbers of a text's words, and the log-probability of how those outside the vocabulary are spelt."""
        words = words_of(text)
        encoded = np.fromiter(map(self.numbers.get, words, repeat(OTHER)), np.int64, len(words))
        return encoded, self.spelling.log_probability(list(compress(words, (encoded == OTHER).tolist()))) if spell else 0.0

    def contexts(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts, and for each the rows of the context vectors around it."""
        reach = max(AROUND)
        joined = np.concatenate([part for text in texts for part in (np.full(reach, EDGE), text)] + [np.full(reach, EDGE)])
        inside = np.concatenate([np.empty(0, bool), *(part for text in texts for part in (np.zeros(reach, bool), np.ones(len(text), bool)))])
        at = np.flatnonzero(inside)
        return joined[at], np.stack([joined[at + j] + k * SIZE for k, j in enumerate(AROUND)], axis=1)

    def _hidden(self, rows: np.ndarray) -> np.ndarray:
        hidden = np.take(self.weights, rows[:, 0], axis=0)
        for at in rows.T[1:]:
            hidden += np.take(self.weights, at, axis=0)
        np.tanh(hidden, out=hidden)
        hidden[:, -1] = 1  # stands for the bias
        return hidden

    @property
    def _outputs(self) -> tuple[np.ndarray, np.ndarray]:
        outputs = self.weights[len(AROUND) * SIZE :]
        return outputs[:CLASSES], outputs[CLASSES:].reshape(CLASSES, CLASSES, -1)

    def _within_classes(self, hidden: np.ndarray, groups: list[tuple[int, slice]]) -> np.ndarray:
        """Score of each member of the class that a word is in."""
        scores, members = np.empty((len(hidden), CLASSES), np.float32), self._outputs[1]
        for c, at in groups:
            np.matmul(hidden[at], members[c].T, out=scores[at])
        return scores

    def log_probabilities(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability given its surroundings."""
        order, groups = _by_class(words)
        words, hidden = words[order], self._hidden(rows[order])
        result = np.empty(len(words), np.float32)
        result[order] = _log_softmax_at(hidden @ self._outputs[0].T, words // CLASSES) + _log_softmax_at(self._within_classes(hidden, groups), words % CLASSES)
        return result

    def learn(self, words: np.ndarray, rows: np.ndarray, squares: np.ndarray, rate: float = 0.1) -> None:
        """One step on a batch of words, each weight slowed down by its past gradients (``squares``)."""
        order, groups = _by_class(words)
        words, rows, each = words[order], rows[order], np.arange(len(words))
        hidden, (classes, members) = self._hidden(rows), self._outputs
        outputs = np.zeros((CLASSES + SIZE, hidden.shape[1]), np.float32)
        error = _softmax(hidden @ classes.T)
        error[each, words // CLASSES] -= 1
        outputs[:CLASSES] = error.T @ hidden
        back, inner = error @ classes, np.empty_like(hidden)
        error = _softmax(self._within_classes(hidden, groups))
        error[each, words % CLASSES] -= 1
        for c, at in groups:
            np.matmul(error[at].T, hidden[at], out=outputs[CLASSES * (c + 1) : CLASSES * (c + 2)])
            np.matmul(error[at], members[c], out=inner[at])
        back += inner
        back *= 1 - hidden**2
        seen = rows.ravel().astype(np.uint16)
        order = np.argsort(seen, kind="stable")
        met, begins = np.unique(seen[order], return_index=True)
        inputs = np.add.reduceat(np.take(back, order // len(AROUND), axis=0), begins, axis=0)
        for at, gradient in ((met, inputs), (slice(len(AROUND) * SIZE, None), outputs)):
            past = gradient * gradient
            past += squares[at]
            squares[at] = past
            past += 1e-6
            np.sqrt(past, out=past)
            gradient *= rate
            gradient /= past
            self.weights[at] -= gradient


def count_words(texts: DataFrame) -> DataFrame:
    """How often each lower-case word occurs in column ``text``, counted in each batch before the shuffle."""

    def count(batches):
        for batch in batches:
            found = Counter(chain.from_iterable(map(words_of, batch["text"])))
            yield pd.DataFrame({"word": list(found), "n": list(found.values())}).astype({"word": object, "n": np.int64})

    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_spelling(counts: DataFrame, common: list[str], at_most: int = 200_000) -> Spelling:
    """Learn from the words outside the vocabulary as often as they occur, and from each ``common`` one once.

    The ``at_most`` commonest letter runs are kept, so the size is bounded; rarer ones go by shorter runs.
    """
    shared = counts.sparkSession.sparkContext.broadcast(set(common))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            longest, runs = Counter(), Counter()
            for word, n in zip(batch["word"], batch["n"].tolist()):
                n = 1 if word in shared.value else n
                for run in _letter_runs(word):
                    longest[run] += n
            for run, n in longest.items():
                for i in range(len(run)):
                    runs[run[i:]] += n
            yield pd.DataFrame({"run": list(runs), "n": list(runs.values())}).astype({"run": object, "n": np.int64})

    runs = counts.mapInPandas(count, "run string, n long").groupBy("run").agg(F.sum("n").alias("n"))
    return Spelling({r["run"]: r["n"] for r in runs.orderBy(F.desc("n"), F.length("run"), "run").limit(at_most).collect()})


def learn_network(docs: DataFrame, text: str = "text", share: float = 1.0, batch: int = 2048, dim: int = 16) -> WindowNetwork:
    """Count the words of all texts, then train on ``share`` of the texts of every partition and average the copies."""
    spark = docs.sparkSession
    texts = docs.select(whole_text(text).alias("text"))
    counts = count_words(texts).persist(StorageLevel.DISK_ONLY)
    words = [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(SIZE - OTHER - 1).collect()]
    spelling = learn_spelling(counts, words)
    counts.unpersist()
    shared = spark.sparkContext.broadcast(WindowNetwork(words, dim=dim))
    columns = [f"w{i}" for i in range(dim)]

    def train(batches):
        network = WindowNetwork(shared.value.words, shared.value.weights.copy())
        squares, met = np.zeros_like(network.weights), 0
        for rows in batches:
            encoded = [network.encode(t) for t in rows["text"]]
            targets, contexts = network.contexts(encoded)
            order = np.random.default_rng(len(targets)).permutation(len(targets))
            for i in range(0, len(order), batch):
                at = order[i : i + batch]
                network.learn(targets[at], contexts[at], squares)
            met += len(targets)
        if met:
            changed = np.flatnonzero(squares.any(axis=1))
            yield pd.DataFrame(network.weights[changed], columns=columns).assign(row=changed)

    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(10_000)) < int(share * 10_000))
    trained = chosen.mapInPandas(train, ", ".join(f"{c} float" for c in columns) + ", row long")
    mean = trained.groupBy("row").agg(*[F.avg(c).cast("float").alias(c) for c in columns]).toPandas()
    weights = shared.value.weights.copy()
    weights[mean["row"].to_numpy(np.int64)] = mean[columns].to_numpy(np.float32)
    return WindowNetwork(words, weights, spelling=spelling)


def pseudo_likelihood(spark: SparkSession, text: Column, network: WindowNetwork) -> Column:
    """A struct of ``n_words``, ``log_likelihood`` (their sum) and ``per_word``; a text without words has 0, 0 and null."""
    shared = spark.sparkContext.broadcast(network)

    @F.pandas_udf("n_words long, log_likelihood double")
    def score(texts: pd.Series) -> pd.DataFrame:
        network, results = shared.value, []
        for begin in range(0, len(texts), 64):
            encoded, spelt = zip(*map(network.encode_and_spell, texts.iloc[begin : begin + 64]))
            words, rows = network.contexts(encoded)
            sums = np.concatenate([[0.0], np.cumsum(np.concatenate([network.log_probabilities(words[i : i + 4096], rows[i : i + 4096]) for i in range(0, len(words), 4096)] or [np.empty(0)]), dtype=np.float64)])
            ends = np.cumsum([0] + [len(e) for e in encoded])
            results += [(len(e), sums[b] - sums[a] + s) for e, s, a, b in zip(encoded, spelt, ends, ends[1:])]
        return pd.DataFrame(results, columns=["n_words", "log_likelihood"])

    scored = score(F.coalesce(text, F.lit("")))
    return F.struct(scored["n_words"].alias("n_words"), scored["log_likelihood"].alias("log_likelihood"), F.try_divide(scored["log_likelihood"], scored["n_words"]).alias("per_word"))
