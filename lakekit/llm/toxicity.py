"""Toxicity scores from a small convolutional network over hashed word embeddings.

A word's vector is the sum of the hashed vectors of the word and of its first characters, so that forms
of one stem share what is learnt. Filters of several widths slide over the text, the maximum of each over
the whole text feeds a logistic output, and a threshold for each language is set on rows kept out of the
training. All labelled texts count: in each epoch every task trains a copy of the network on its share of
them, and the copies are averaged, so the network keeps its size however many there are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from zlib import compress, crc32, decompress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.language import LanguageModel
from lakekit.llm.texts import WordVectors, whole_text, words_of

WIDTHS = (1, 2, 3)
PREFIXES = (4, 6, 8)
#: Thresholds are sought among logits rounded to this fraction, which bounds how many there are.
LOGIT_STEPS = 1000
#: Weights travel and are averaged in blocks of this many rows.
BLOCK = 1 << 14


def word_buckets(words: Sequence[str], buckets: int) -> np.ndarray:
    """For each lower-case word the buckets of it and of its beginnings; bucket 0, always zero, where it has no such beginning."""
    whole, sizes = crc32(b"="), np.fromiter(map(len, words), np.int64, len(words))
    found = np.empty((len(words), 1 + len(PREFIXES)), np.int64)
    found[:, 0] = [crc32(w.encode(), whole) for w in words]
    for column, n in enumerate(PREFIXES, 1):
        found[:, column] = [crc32(w[:n].encode()) for w in words]
    found = found % (buckets - 1) + 1
    found[:, 1:][sizes[:, None] < PREFIXES] = 0
    return found


def _summed(embeddings: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """The vector of each word: the sum over its buckets."""
    first, *others = buckets.T
    x = embeddings.take(first, axis=0)
    for bucket in others:
        x += embeddings.take(bucket, axis=0)
    return x


@dataclass
class ToxicityNetwork:
    """Embeddings, filters (one array ``(width, dim, filters)`` per width) and output weights."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def start(cls, log_odds: np.ndarray, dim: int, count: int, seed: int = 0) -> ToxicityNetwork:
        """Random but for the first dimension, which starts as each bucket's log odds and is passed on by the first filter."""
        random = np.random.default_rng(seed)
        embeddings = random.normal(0, 0.05, (len(log_odds), dim)).astype(np.float32)
        embeddings[:, 0] = log_odds
        embeddings[0] = 0
        filters = [random.normal(0, 0.1, (w, dim, count)).astype(np.float32) for w in WIDTHS]
        for f in filters:
            f[:, 0, 0] = 1 / len(f)
        output = random.normal(0, 0.1, len(WIDTHS) * count).astype(np.float32)
        output[::count] = 0.5
        return cls(embeddings, filters, output, -1.0)

    @classmethod
    def untaught(cls, dim: int) -> ToxicityNetwork:
        """Scores every text below one half."""
        return cls(np.zeros((2, dim), np.float32), [np.zeros((w, dim, 1), np.float32) for w in WIDTHS], np.zeros(len(WIDTHS), np.float32), -5.0)

    def copy(self) -> ToxicityNetwork:
        return ToxicityNetwork(self.embeddings.copy(), [f.copy() for f in self.filters], self.output.copy(), self.bias, dict(self.thresholds))

    def weight_rows(self) -> np.ndarray:
        """All weights as rows of the embeddings' width: the embeddings, then filters, output weights and bias."""
        rest = np.concatenate([*(f.ravel() for f in self.filters), self.output, [self.bias]]).astype(np.float32)
        width = self.embeddings.shape[1]
        return np.concatenate([self.embeddings, np.pad(rest, (0, -len(rest) % width)).reshape(-1, width)])

    def with_weights(self, rows: np.ndarray) -> ToxicityNetwork:
        """A network of the same shape with the weights that ``weight_rows`` gave."""
        ends = np.cumsum([f.size for f in self.filters] + [len(self.output)])
        *filters, output, rest = np.split(rows[len(self.embeddings) :].ravel(), ends)
        return ToxicityNetwork(rows[: len(self.embeddings)], [f.reshape(old.shape) for f, old in zip(filters, self.filters)], output, float(rest[0]), dict(self.thresholds))

    def word_vectors(self, words: list[str]) -> np.ndarray:
        return _summed(self.embeddings, word_buckets(words, len(self.embeddings)))

    def _filtered(self, x: np.ndarray) -> list[np.ndarray]:
        """What each filter gives at each place of a text."""
        return [sum(x[j : j + len(x) - len(f) + 1] @ f[j] for j in range(len(f))) for f in self.filters]

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The maximum of each filter over a text's word vectors, and where it lies."""
        most, places = [], []
        for out in self._filtered(x):
            at = out.argmax(axis=0)
            places.append(at)
            most.append(out[at, np.arange(len(at))])
        return np.concatenate(most), places

    def logit(self, x: np.ndarray) -> float:
        most = np.concatenate([out.max(axis=0) for out in self._filtered(_padded(x))])
        return float(np.maximum(most, 0) @ self.output + self.bias)

    def learn(self, buckets: np.ndarray, toxic: int, rate: float) -> None:
        """One gradient step on one text, given as one row of buckets for each word."""
        x = _padded(_summed(self.embeddings, buckets))
        most, places = self.pooled(x)
        hidden = np.maximum(most, 0)
        error = 1 / (1 + np.exp(-np.clip(hidden @ self.output + self.bias, -30, 30))) - toxic
        if abs(error) < 0.03:  # learnt already
            return
        back = (error * self.output * (most > 0)).reshape(len(self.filters), -1)
        self.output -= rate * error * hidden
        self.bias -= rate * error
        for f, at, g in zip(self.filters, places, back):
            for j in range(len(f)):
                rows, steps = x[at + j], rate * (f[j] * g).T
                f[j] -= rate * rows.T * g
                inside = at + j < len(buckets)
                np.subtract.at(self.embeddings, buckets[(at + j)[inside]], steps[inside, None])
        self.embeddings[0] = 0

    def probability(self, x: np.ndarray, language: str) -> float:
        """How likely a text with these word vectors is toxic; the language's threshold lies at one half."""
        return float(1 / (1 + np.exp(-np.clip(self.logit(x) - self.thresholds.get(language, self.thresholds.get("", 0.0)), -30, 30))))


@dataclass
class TextScorer:
    """Scores texts with a network and the threshold of their language, looking each word up once for both."""

    network: ToxicityNetwork
    languages: LanguageModel

    def __reduce__(self):
        return TextScorer, (self.network, self.languages)

    @cached_property
    def vectors(self) -> WordVectors:
        width = len(self.languages.languages) + self.network.embeddings.shape[1]
        return WordVectors(lambda words: np.hstack([self.languages.word_scores(words), self.network.word_vectors(words)]), width)

    def read(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, str]]:
        """The network's vectors of each text's words, and the text's language."""
        for vectors in self.vectors.of_each(map(words_of, texts)):
            spoken, meant = np.split(vectors, [len(self.languages.languages)], axis=1)
            yield meant, self.languages.likeliest(spoken)[0]

    def scores(self, texts: Iterable[str]) -> list[float]:
        return [self.network.probability(*read) for read in self.read(texts)]

    def score(self, text: str) -> float:
        return self.scores([text])[0]


def _padded(x: np.ndarray) -> np.ndarray:
    short = max(WIDTHS) - len(x)
    return np.concatenate([x, np.zeros((short, x.shape[1]), x.dtype)]) if short > 0 else x


def best_threshold(logits: np.ndarray, toxic: np.ndarray, texts: np.ndarray | None = None) -> float:
    """The cut with the best F1, half way to the next logit; a clear margin is split in the middle.

    A logit may stand for several ``texts``, ``toxic`` of them being toxic.
    """
    order = np.argsort(-logits)
    hits = np.cumsum(toxic[order])
    found = np.arange(1, len(order) + 1) if texts is None else np.cumsum(texts[order])
    i = int((2 * hits / (found + toxic.sum())).argmax())
    ranked = logits[order]
    return float((ranked[i] + ranked[min(i + 1, len(ranked) - 1)]) / 2)


def _bucket_rows(buckets: int) -> WordVectors:
    return WordVectors(lambda words: word_buckets(words, buckets), 1 + len(PREFIXES), dtype=np.int32)


def _coded(texts: Iterable[str], known: WordVectors) -> list[np.ndarray]:
    """Each text as one row of buckets for each word."""
    return list(known.of_each(map(words_of, texts)))


def _count_buckets(coded: Sequence[np.ndarray], labels: np.ndarray, buckets: int) -> np.ndarray:
    """In how many clean and toxic texts each bucket occurs."""
    seen = np.zeros((2, buckets))
    for code, toxic in zip(coded, labels):
        seen[toxic, np.unique(code)] += 1
    return seen


def _log_odds(seen: np.ndarray, share: float) -> np.ndarray:
    """How much likelier a bucket makes a toxic text, given the share of these; zero where it is rare."""
    odds = np.log((seen[1] + 5 * share) / (seen[0] + 5 * (1 - share))) - np.log(share / (1 - share))
    return np.where(seen.sum(axis=0) > 2, odds, 0)


def _set_thresholds(network: ToxicityNetwork, held: pd.DataFrame) -> None:
    """From rows of ``language``, ``logit``, and how many ``texts`` have it and are ``toxic``.

    A language with fewer than five toxic texts shares the threshold of all.
    """
    for language in ["", *held["language"].unique()]:
        own = held[(held["language"] == language) | (language == "")].groupby("logit", as_index=False)[["texts", "toxic"]].sum()
        if own["toxic"].sum() >= 5:
            network.thresholds[str(language)] = best_threshold(own["logit"].to_numpy(), own["toxic"].to_numpy(), own["texts"].to_numpy())


def train_network(texts: Sequence[str], labels: np.ndarray, languages: LanguageModel, buckets: int = 1 << 18, dim: int = 8, filters: int = 8, epochs: int = 4, seed: int = 0) -> ToxicityNetwork:
    """Train on four fifths of some texts in memory; the others set the threshold of each language that they are written in.

    Without both classes among the labels, every score is below one half.
    """
    coded = _coded(texts, _bucket_rows(buckets))
    training = np.arange(len(labels)) % 5 != 0
    share = labels[training].mean() if training.any() else 0.0
    if not 0 < share < 1:
        return ToxicityNetwork.untaught(dim)
    seen = _count_buckets([coded[i] for i in np.flatnonzero(training)], labels[training], buckets)
    network = ToxicityNetwork.start(_log_odds(seen, share), dim, filters, seed)
    order = np.random.default_rng(seed)
    for epoch in range(epochs):
        for i in order.permutation(np.flatnonzero(training)):
            network.learn(coded[i], int(labels[i]), 0.05 / (1 + epoch))
    held = [(languages.best(words_of(texts[i]))[0], network.logit(_summed(network.embeddings, coded[i])), 1, labels[i]) for i in np.flatnonzero(~training)]
    _set_thresholds(network, pd.DataFrame(held, columns=["language", "logit", "texts", "toxic"]))
    return network


def _packed(text: Column) -> Column:
    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: compress(text.encode(), 1))

    return pack(text)


def _unpacked(batch: pd.DataFrame) -> Iterator[str]:
    """The texts one by one, so that a batch is never held unpacked."""
    return (decompress(text).decode() for text in batch["packed"])


def _share_out(texts: DataFrame, labels: DataFrame | None, id_column: str, text: str, toxic: str, texts_per_copy: int) -> DataFrame:
    """Labelled texts in random parts of about ``texts_per_copy``, in an order that only the ids set.

    One shuffle joins and parts them. Every run over the result reads the files of that shuffle again, so the
    texts, packed, lie on disk once.
    """
    label = F.col(toxic).cast("int").alias("toxic")
    known = (texts if labels is None else labels).where(F.col(toxic).isNotNull())
    copies = known.count() // texts_per_copy + 1
    key, packed = F.col(id_column).alias("id"), _packed(whole_text(text)).alias("packed")
    if labels is None:
        rows = known.select(key, packed, label).repartition(copies, "id")
    else:
        rows = texts.select(key, packed).repartition(copies, "id").join(known.select(key, label).repartition(copies, "id"), "id")
    rows = rows.select("packed", "toxic", F.xxhash64("id").alias("place")).sortWithinPartitions("place")
    return texts.sparkSession.createDataFrame(rows.rdd, rows.schema, verifySchema=False)


def _in_blocks(rows: np.ndarray, weights: np.ndarray) -> pd.DataFrame:
    """Rows of weights, by ascending number, packed into one row for each block that has any."""
    blocks, begins = np.unique(rows // BLOCK, return_index=True)
    parts = zip(np.split(rows.astype(np.int32), begins[1:]), np.split(weights.astype(np.float32), begins[1:])) if len(blocks) else ()
    return pd.DataFrame([(block, at.tobytes(), part.tobytes()) for block, (at, part) in zip(blocks, parts)], columns=["block", "rows", "weights"])


def _average_blocks(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    """The mean of each row over the copies that hold it, added up as they arrive."""
    found = defaultdict(lambda: (np.zeros((BLOCK, width)), np.zeros((BLOCK, 1))))
    for batch in batches:
        for block, rows, weights in batch.itertuples(index=False):
            (total, copies), at = found[block], np.frombuffer(rows, np.int32) % BLOCK
            total[at] += np.frombuffer(weights, np.float32).reshape(-1, width)
            copies[at] += 1
    for block, (total, copies) in found.items():
        at = np.flatnonzero(copies)
        yield _in_blocks(at + block * BLOCK, total[at] / copies[at])


def _average_copies(rows: DataFrame, network: ToxicityNetwork, rate: float, seed: int) -> ToxicityNetwork:
    """Train a copy in every partition; each weight becomes the mean over the copies that changed it."""
    shared = rows.sparkSession.sparkContext.broadcast(network)
    width, packed = network.embeddings.shape[1], "block long, rows binary, weights binary"

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        copy, order = shared.value.copy(), np.random.default_rng(seed)
        known = _bucket_rows(len(copy.embeddings))
        for batch in batches:
            coded, labels = _coded(_unpacked(batch), known), batch["toxic"].tolist()
            for i in order.permutation(len(labels)):
                copy.learn(coded[i], labels[i], rate)
        weights = copy.weight_rows()
        changed = np.flatnonzero((weights != shared.value.weight_rows()).any(axis=1))
        yield _in_blocks(changed, weights[changed])

    trained = rows.select("packed", "toxic").mapInPandas(train, packed).repartition("block")
    weights = network.weight_rows()
    for block in trained.mapInPandas(lambda batches: _average_blocks(batches, width), packed).collect():
        weights[np.frombuffer(block["rows"], np.int32)] = np.frombuffer(block["weights"], np.float32).reshape(-1, width)
    shared.unpersist()
    return network.with_weights(weights)


def learn_toxicity(
    texts: DataFrame, languages: LanguageModel, id_column: str = "doc_id", text: str = "text", toxic: str = "toxic",
    texts_per_copy: int = 5_000, buckets: int = 1 << 18, dim: int = 8, filters: int = 8, epochs: int = 4, seed: int = 0,
    labels: DataFrame | None = None,
) -> ToxicityNetwork:
    """Train on four fifths of all labelled texts; the others set the threshold of each language.

    The labels are a column of ``texts``, or of ``labels`` under the same ids; texts without one are ignored.
    Each copy of the network sees about ``texts_per_copy`` texts in an epoch. Without both classes among the
    labels, every score is below one half.
    """
    rows = _share_out(texts, labels, id_column, text, toxic, texts_per_copy)
    training, held = rows.where(F.pmod("place", F.lit(5)) != 0), rows.where(F.pmod("place", F.lit(5)) == 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _bucket_rows(buckets)
        for batch in batches:
            labels = batch["toxic"].to_numpy()
            seen = _count_buckets(_coded(_unpacked(batch), known), labels, buckets)
            seen[:, 0] = np.bincount(labels, minlength=2)  # no word's bucket, so it counts the texts
            met = np.flatnonzero(seen.any(axis=0))
            yield pd.DataFrame({"bucket": met, "clean": seen[0, met], "toxic": seen[1, met]})

    counts = training.select("packed", "toxic").mapInPandas(count, "bucket long, clean double, toxic double").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    seen = np.zeros((2, buckets))
    seen[:, counts["bucket"].to_numpy()] = counts["clean"].to_numpy(), counts["toxic"].to_numpy()
    if not seen[:, 0].all():
        return ToxicityNetwork.untaught(dim)
    network = ToxicityNetwork.start(_log_odds(seen, seen[1, 0] / seen[:, 0].sum()), dim, filters, seed)
    for epoch in range(epochs):
        network = _average_copies(training, network, 0.05 / (1 + epoch), seed + epoch)

    shared = texts.sparkSession.sparkContext.broadcast(TextScorer(network, languages))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            read = shared.value.read(_unpacked(batch))
            judged = pd.DataFrame([(language, round(shared.value.network.logit(x) * LOGIT_STEPS)) for x, language in read], columns=["language", "step"])
            yield judged.assign(toxic=batch["toxic"].to_numpy())

    judged = held.select("packed", "toxic").mapInPandas(judge, "language string, step long, toxic long").groupBy("language", "step")
    found = judged.agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).toPandas()
    _set_thresholds(network, found.assign(logit=found["step"] / LOGIT_STEPS))
    return network


def toxicity_score(spark: SparkSession, text: Column, network: ToxicityNetwork, languages: LanguageModel) -> Column:
    """How likely a text is toxic, 0 to 1, one half being the threshold of the text's own language. Null is the empty text."""
    shared = spark.sparkContext.broadcast(TextScorer(network, languages))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts), dtype="float64")

    return score(F.coalesce(text, F.lit("")))
