"""What the text operators share: words, bounded samples and a cache of word vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run of letters with their combining marks.
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
MARK, LETTER = regex.compile(r"\p{M}"), regex.compile(r"\p{L}")
#: ASCII characters between words, each turned into a space.
GAPS = {i: " " for i in range(128) if not chr(i).isalpha()}


class Gaps(dict):
    """Whether a character stands between words; None for combining marks, which may belong to one."""

    def __missing__(self, character: str) -> bool | None:
        self[character] = kind = None if MARK.match(character) else not LETTER.match(character)
        return kind


IS_GAP = Gaps()


def words_of(text: str) -> list[str]:
    """All words of a text in lower case, as ``WORD`` finds them; only combining marks need that slower pattern."""
    text = text.lower()
    if text.isascii():
        return text.translate(GAPS).split()
    for character in set(text):
        if (gap := IS_GAP[character]) is None:
            return WORD.findall(text)
        if gap:
            text = text.replace(character, " ")
    return text.split()


def whole_text(column: str) -> Column:
    """The text itself, null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def text_bytes(column: str) -> Column:
    """The text's UTF-8 bytes, null as no bytes."""
    return whole_text(column).cast("binary")


def remainder(id_column: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: a stable way to set rows aside."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(0)) % divisor


def bounded_sample(rows: DataFrame, id_column: str, at_most: int) -> DataFrame:
    """About ``at_most`` of the rows (all, if there are fewer), the same ones on every run."""
    n = rows.count()
    if n <= at_most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(id_column)), F.lit(1 << 30)) < int(at_most / n * (1 << 30)))


class RowNumbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        return row


class WordVectors:
    """Vectors of words as rows of a growing matrix, computed when a word is first met."""

    def __init__(self, vectors: Callable[[list[str]], np.ndarray], width: int, limit: int = 300_000, dtype: type = np.float32):
        self.vectors, self.limit = vectors, limit
        self.row = RowNumbers()
        self.rows = np.empty((1024, width), dtype)

    def of(self, words: list[str]) -> np.ndarray:
        """One row for each word; what earlier texts left is forgotten once it exceeds the limit."""
        if len(self.row) > self.limit:
            self.row.clear()
        begin = len(self.row)
        at = np.fromiter(map(self.row.__getitem__, words), np.int64, len(words))
        if (end := len(self.row)) > begin:
            if end > len(self.rows):
                self.rows = np.concatenate([self.rows, np.empty((end, self.rows.shape[1]), self.rows.dtype)])
            self.rows[begin:end] = self.vectors(list(islice(reversed(self.row), end - begin))[::-1])
        return self.rows[at]

    def of_each(self, texts: Iterable[list[str]], run: int = 30_000) -> Iterator[np.ndarray]:
        """The rows of each text, looked up for about ``run`` words at once."""
        some, size = [], 0
        for words in chain(texts, [None]):
            if words is not None:
                some.append(words)
                size += len(words)
            if some and (words is None or size >= run):
                yield from np.split(self.of(list(chain.from_iterable(some))), np.cumsum(list(map(len, some)))[:-1])
                some, size = [], 0


def row_place(docs: DataFrame) -> list[Column]:
    """Two longs, ``file`` and ``at``, that name a row of a table read from files, whatever its ids are."""
    place = docs.metadataColumn("_metadata")
    return [F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("at")]
