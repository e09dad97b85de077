"""Benchmark decontamination: passages of a text within a small edit distance of a benchmark item.

A random walk over a window's words (the CGK embedding) turns edits into differing positions: both texts
are copied word by word, each word repeated or not as a shared random bit for the step and the word says,
so two walks fall into step again after an edit. Windows as long as an item are embedded, a few positions
are sampled as a key, and equal keys make a candidate. Several walks reach the wanted recall. Words left out
or put in make a passage shorter or longer than its item, so each candidate is compared in full with every
stretch of the words in and around its window.

Counting word triples of the items first leaves out windows where no passage within the distance can begin:
each edit destroys three of an item's triples at most. That loses no match. Items of five words are found by
their pairs of words instead, shorter ones only as they are.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.llm.texts import whole_text

#: Characters of scripts that put no space between words; each counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def words_of(text: str) -> list[str]:
    """The lower-case words of a text: what white space separates, and each character of unspaced scripts."""
    text = text.lower()
    return (text if text.isascii() else UNSPACED.sub(r" \g<0> ", text)).split()


def edit_distances(a: np.ndarray, b: np.ndarray, anywhere: bool = False) -> list[int]:
    """Words to insert, delete or replace to turn one sequence into each beginning of the other (bit-parallel).

    With ``anywhere``, into whichever stretch that ends at the same word fits best.
    """
    where: dict[int, int] = defaultdict(int)
    for i, word in enumerate(a.tolist()):
        where[word] |= 1 << i
    full, top, first = (1 << len(a)) - 1, 1 << (len(a) - 1), int(not anywhere)
    plus, minus, distance = full, 0, len(a)
    distances = [distance]
    for word in b.tolist():
        equal = where.get(word, 0)
        zero = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | (~(zero | plus) & full), plus & zero
        distance += bool(up & top) - bool(down & top)
        distances.append(distance)
        up, down = (up << 1 | first) & full, (down << 1) & full
        plus, minus = down | (~(zero | up) & full), up & zero
    return distances


def closest_stretch(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Edits, first word and number of words of the stretch of a text that is closest to an item, the first and shortest of equals."""
    ends = edit_distances(item, text, anywhere=True)
    edits = min(ends)
    end = ends.index(edits)
    n = edit_distances(item[::-1], text[:end][::-1]).index(edits)
    return edits, end - n, n


class ItemIndex:
    """Benchmark items by the keys of their embeddings.

    ``similarity`` is the least share of an item's words left unedited. ``recall`` is the share of windows
    at exactly that distance that some walk should find; closer ones are found more surely.
    """

    #: Shorter items allow no edit.
    shortest = 5

    def __init__(self, items: list[tuple[int, str]], similarity: float = 0.8, recall: float = 0.95, sampled: int = 2, seed: int = 0):
        self.similarity, self.sampled, self.seed = similarity, sampled, seed
        #: After an edit two walks differ for about nine steps (measured) before they are in step again.
        agreement = (1 / (1 + 9 * (1 - similarity))) ** sampled
        self.walks = math.ceil(math.log(1 - recall) / math.log(1 - agreement))
        self.codes: dict[str, int] = {}
        self.items = []
        for item, text in items:
            if words := words_of(text):
                self.items.append((item, np.array([self.codes.setdefault(w, len(self.codes) + 1) for w in words], np.int64)))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("grams", "keys")}

    def gram(self, n: int) -> int:
        """How many words in a row mark the places of items of n words: so few that some survive all edits allowed."""
        return 3 if n > self.shortest else min(n, 2)

    def edits(self, n: int) -> int:
        """Edits allowed in an item of n words."""
        return min(math.floor(n * (1 - self.similarity) + 1e-9), (n - self.gram(n)) // self.gram(n)) if n >= self.shortest else 0

    def _grams(self, words: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
        """One number for each run of ``size`` words that begins at these places."""
        number = words[places]
        for i in range(1, size):
            number = number * (len(self.codes) + 1) + words[places + i]
        return number

    @cached_property
    def grams(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """For each size, the items' runs of words in order, and the lengths of items that have each, as bits (length modulo 64)."""
        lengths: dict[int, dict[int, int]] = defaultdict(lambda: defaultdict(int))
        for _, words in self.items:
            size = self.gram(len(words))
            for number in self._grams(words, np.arange(len(words) - size + 1), size).tolist():
                lengths[size][number] |= 1 << len(words) % 64
        return {size: (np.array(sorted(found), np.int64), np.array([found[g] for g in sorted(found)], np.uint64)) for size, found in lengths.items()}

    def _marked(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where some item's runs of so many words lie, and the lengths of items that have them."""
        order, lengths = self.grams[size]
        known = words > 0
        places = np.flatnonzero(np.logical_and.reduce([known[i : len(known) - size + 1 + i] for i in range(size)]))
        numbers = self._grams(words, places, size)
        row = np.minimum(np.searchsorted(order, numbers), len(order) - 1)
        return places[order[row] == numbers], lengths[row[order[row] == numbers]]

    def keys_of(self, windows: np.ndarray) -> np.ndarray:
        """For each row of word codes, one key per walk: the words met at the walk's sampled steps."""
        n = windows.shape[1]
        draw = np.random.default_rng([self.seed, n])
        sampled = np.array([draw.choice(2 * n, self.sampled, replace=False) for _ in range(self.walks)])
        own = draw.integers(1 << 62, size=self.walks, dtype=np.uint64)
        padded = np.pad(windows.astype(np.uint64), ((0, 0), (0, 1)))
        at, rows = np.zeros((len(windows), self.walks), np.int64), np.arange(len(windows))[:, None]
        keys = np.zeros(at.shape, np.uint64)
        for step in range(int(sampled.max()) + 1):
            met = padded[rows, at]
            if (now := (sampled == step).any(axis=1)).any():
                keys[:, now] = (keys[:, now] ^ met[:, now]) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
            mixed = (met + own + np.uint64(step * 7919)) * np.uint64(0xD6E8FEB86659FD93)
            at = np.minimum(at + (mixed >> np.uint64(40) & np.uint64(1)).astype(np.int64), n)
        return keys

    @cached_property
    def keys(self) -> dict[int, list[dict[int, list[int]]]]:
        """For each item length and walk, the items that have a key."""
        table: dict[int, list[dict[int, list[int]]]] = {}
        for i, (_, words) in enumerate(self.items):
            found = table.setdefault(len(words), [defaultdict(list) for _ in range(self.walks)])
            for walk, key in enumerate(self.keys_of(words[None])[0].tolist()):
                found[walk][key].append(i)
        return table

    def _starts(self, places: np.ndarray, n: int) -> np.ndarray:
        """Where passages may begin that hold enough of the runs found at these places, with as many words more than n as edits allow."""
        gram, edits = self.gram(n), self.edits(n)
        needed, reach = n - gram + 1 - gram * edits, n + edits - gram
        first, last = places[: max(len(places) - needed + 1, 0)], places[needed - 1 :]
        together = last - first <= reach
        spans = zip((last[together] - reach).tolist(), (first[together] + 1).tolist())
        return np.unique(np.concatenate([np.empty(0, np.int64), *(np.arange(max(a, 0), b) for a, b in spans)]))

    def find(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """The closest passage for each item in each text: number of the text, item, first word, number of words, edits.

        The texts are searched as one sequence, with so many empty places after each that no window
        reaches the next text.
        """
        if not self.items:
            return []
        gap = max(self.keys)
        split = list(map(words_of, texts))
        begins = np.cumsum([0] + [len(words) + gap for words in split])
        ends = begins[:-1] + np.array([len(words) for words in split], np.int64)
        words = np.zeros(begins[-1], np.int64)
        for begin, own in zip(begins.tolist(), split):
            words[begin : begin + len(own)] = np.fromiter(map(self.codes.get, own, repeat(0)), np.int64, len(own))
        marked = {size: self._marked(words, size) for size in self.grams}
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for n, walks in self.keys.items():
            places, lengths = marked[self.gram(n)]
            starts = self._starts(places[(lengths >> np.uint64(n % 64) & np.uint64(1)).astype(bool)], n)
            docs = np.searchsorted(begins, starts, "right") - 1
            inside = starts < ends[docs]
            starts, docs = starts[inside], docs[inside]
            if not len(starts):
                continue
            windows = np.lib.stride_tricks.sliding_window_view(words, n)[starts]
            candidates = set()
            for items, keys in zip(walks, self.keys_of(windows).T.tolist()):
                candidates.update((i, row) for row, key in enumerate(keys) if key in items for i in items[key])
            for i, row in sorted(candidates):
                doc, around = int(docs[row]), self.edits(n)
                if not around and (doc, i) in best:
                    continue
                begin, end = max(starts[row] - around, begins[doc]), min(starts[row] + n + around, ends[doc])
                distance, start, size = closest_stretch(self.items[i][1], words[begin:end])
                hit = (distance, int(begin - begins[doc]) + start, size)
                if distance <= around and hit < best.get((doc, i), (n + 1,)):
                    best[doc, i] = hit
        return [(doc, self.items[i][0], start, size, distance) for (doc, i), (distance, start, size) in sorted(best.items())]


def _portions(texts: list[str], characters: int) -> Iterator[tuple[int, list[str]]]:
    """Runs of whole texts with about so many characters, and where each run begins."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= characters:
            yield begin, texts[begin : i + 1]
            begin, size = i + 1, 0
    if begin < len(texts):
        yield begin, texts[begin:]


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", item_column: str = "item_id", item_text: str = "text", similarity: float = 0.8, block: int = 20_000) -> DataFrame:
    """One row per document and benchmark item found in it: ids, ``first_word``, ``n_words`` and ``edits``.

    Words are what white space separates, in lower case; in scripts without spaces each character is one.
    Items under five words match only word for word. Null texts and items without words match nothing. The benchmark is broadcast in blocks of about ``block`` items, so its size is not limited;
    each block takes one pass over the documents.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(item_text).alias("text")).where("text is not null")
    blocks = max(1, math.ceil(items.count() / block))
    texts = docs.select(F.col(id_column).alias("id"), whole_text(text).alias("text"))
    kind = f"{id_column} {docs.schema[id_column].dataType.simpleString()}, item_id long, first_word int, n_words int, edits int"
    found = None
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        index = spark.sparkContext.broadcast(ItemIndex([(r["item"], r["text"]) for r in rows], similarity))

        def search(batches, index=index):
            for batch in batches:
                ids = batch["id"].tolist()
                hits = [(ids[begin + doc], *hit) for begin, texts in _portions(batch["text"].tolist(), 2_000_000) for doc, *hit in index.value.find(texts)]
                yield pd.DataFrame(hits, columns=[id_column, "item_id", "first_word", "n_words", "edits"])

        part = texts.mapInPandas(search, kind)
        found = part if found is None else found.unionByName(part)
    return found
