"""Token counts of a byte-level BPE tokenizer, by merging alone.

A word starts as its UTF-8 bytes, kept as a linked list. A heap gives the adjacent pair of the lowest
rank again and again; each merge shortens the list by one, so the count is the initial symbols minus the
merges, and no token id is ever looked up.
"""

from __future__ import annotations

import json
from functools import cached_property
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How byte-level BPE splits a text into words before merging.
WORDS = regex.compile(r" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in the tokenizer's files: itself where it prints, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when no adjacent pair has a rank any more."""
    rank_of = ranks.get
    n = len(symbols)
    symbols.append("")
    after, before = list(range(1, n + 1)), list(range(-1, n))
    #: The rank of the pair that each symbol starts now; an entry of the heap that differs is out of date.
    now = list(map(rank_of, zip(symbols, symbols[1:])))
    heap = [(rank, i) for i, rank in enumerate(now) if rank is not None]
    heapify(heap)
    left = n
    while heap:
        rank, i = heappop(heap)
        if now[i] != rank:
            continue
        left -= 1
        j = after[i]
        merged = symbols[i] = symbols[i] + symbols[j]
        now[j] = None
        after[i] = k = after[j]
        before[k] = i
        now[i] = rank = rank_of((merged, symbols[k]))
        if rank is not None:
            heappush(heap, (rank, i))
        if (h := before[i]) >= 0:
            now[h] = rank = rank_of((symbols[h], merged))
            if rank is not None:
                heappush(heap, (rank, h))
    return left


class TokenCounter(dict):
    """Token counts of words, each computed once; words over 64 characters are not kept."""

    limit = 1_000_000

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.source = tokenizer_json

    def __reduce__(self):
        return TokenCounter, (self.source,)

    @cached_property
    def ranks(self) -> dict[tuple[str, str], int]:
        merges = json.loads(self.source)["model"]["merges"]
        return {tuple(m if isinstance(m, list) else m.split(" ")): rank for rank, m in enumerate(merges)}

    @cached_property
    def special(self) -> regex.Pattern | None:
        names = [t["content"] for t in json.loads(self.source)["added_tokens"]]
        return regex.compile("|".join(map(regex.escape, sorted(names, key=len, reverse=True)))) if names else None

    @cached_property
    def symbols(self) -> dict[int, str]:
        return byte_symbols()

    def __missing__(self, word: str) -> int:
        n = merged_length(list(word.encode().decode("latin-1").translate(self.symbols)), self.ranks)
        if len(word) <= 64:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special string in it is one token."""
        if len(self) > self.limit:
            self.clear()
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, WORDS.findall(part))) for part in parts)


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Tokens of ``text`` under a byte-level BPE ``tokenizer.json``; null and empty texts have none.

    The driver reads the file (a few megabytes) and sends it to the executors, which need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        counter = spark.sparkContext.broadcast(TokenCounter(file.read()))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(counter.value.count).astype("int64")

    return count(F.coalesce(text, F.lit("")))
