"""SentencePiece BPE encoding with seeded merge-dropout, and its exact decoding.

The agenda holds every adjacent pair that forms a piece, best score first. With dropout, every candidate at
every place of every text is skipped or not by a draw of its own. The draws follow from the seed and the
text's key, so they are the same on every run. Whatever was skipped, the pieces spell the text, and decoding
returns it unchanged.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import numpy as np
import pandas as pd
import sentencepiece
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.texts import RowNumbers

#: SentencePiece's sign for a space.
SPACE = "▁"
#: While merging, a space stands as its sign; a sign in the text itself stands as a surrogate, which no piece has, and is spelt in bytes.
SWAP, SPELT = {" ": SPACE, SPACE: "\ud800"}, {"\ud800": SPACE}
#: Merges never cross these parts: letters or other characters, with the spaces before them. The raised two counts as no letter, since it is merged with signs.
PARTS = re.compile(r" *+[^\W\d_²]++| *+(?:[^\w ]|[\d_²])++| ++")
#: The same for models with pieces that mix letters and other characters.
MIXED_PARTS = re.compile(r" *+[^ ]++| ++")
MIXED = re.compile(r"[^\W\d_²](?:\W|[\d_²])|(?:[^\w▁]|[\d_²])[^\W\d_²]")


#: Draws made at once for each part: enough for parts of a third as many characters.
DRAWS = 64
#: Longer parts are merged one by one, with as many draws as they need.
SHORT = DRAWS // 3


#: Symbol of a character that no piece has, and of what was merged into the symbol before.
UNKNOWN, GONE = 0, 1
#: Pairs are looked up by hashes of so many bits.
HASH_BITS = 19
#: Stands for the id of a symbol that is no piece.
SPELT_ID = -1


class PairTable:
    """Which piece two neighbouring symbols form: symbols are the pieces, and the characters that pieces have, by numbers."""

    def __init__(self, pieces: dict[str, tuple[float, int]]):
        names = [*pieces, *sorted(set("".join(pieces)) - pieces.keys())]
        number = {name: i for i, name in enumerate(names, GONE + 1)}
        self.size = len(names) + GONE + 1
        #: Id of each symbol, and its place in the order of merging, equal for equal costs.
        self.ids = np.array([SPELT_ID, 0, *(pieces[n][1] if n in pieces else SPELT_ID for n in names)], np.int32)
        order = np.unique([cost for cost, _ in pieces.values()], return_inverse=True)[1]
        self.never = len(pieces)
        self.order = np.full(self.size, self.never, np.int32)
        self.order[GONE + 1 : GONE + 1 + len(pieces)] = order
        #: Symbol of each character of a text.
        self.characters = np.full(0x110000, UNKNOWN, np.int32)
        for name in names:
            if len(name) == 1:
                self.characters[ord(name)] = number[name]
        self.characters[[ord(" "), ord(SPACE)]] = number.get(SPACE, UNKNOWN), UNKNOWN
        formed = {number[a] * self.size + number[b]: number[piece] for piece in pieces for i in range(1, len(piece)) if (a := piece[:i]) in number and (b := piece[i:]) in number}
        self.keys = np.array(sorted(formed), np.int64)
        self.formed = np.array([formed[k] for k in self.keys.tolist()] + [UNKNOWN], np.int32)
        #: The row of the pair that a hash belongs to, the row after the last where there is none, and -1 where several share it.
        self.known, places = np.append(self.keys, -1), self._places(self.keys)
        self.rows = np.full(1 << HASH_BITS, len(self.keys), np.int32)
        self.rows[places] = np.where(np.bincount(places, minlength=1)[places] > 1, -1, np.arange(len(self.keys))) if len(places) else ()

    @staticmethod
    def _places(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS)).view(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two symbols form, or ``UNKNOWN``."""
        keys = left.astype(np.int64) * self.size + right
        at = self.rows.take(self._places(keys))
        if len(shared := np.flatnonzero(at < 0)):
            at[shared] = np.searchsorted(self.keys, keys[shared])
        return np.where(self.known.take(at) == keys, self.formed.take(at), UNKNOWN)

    def merge(self, symbols: np.ndarray, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's symbols, best pair first and the leftmost of equals, and count the candidates met.

        All rows take one step at a time. A last column stands for what lies beyond both ends.
        """
        rows, n = symbols.shape
        width = n + 1
        symbols = np.pad(symbols, ((0, 0), (0, 1))).ravel()
        after = np.arange(1, rows * width + 1)
        before = after - 2
        before[::width] = after[::width] + n - 1
        pairs = np.zeros(rows * width, np.int32)
        pairs[:-1] = self.of(symbols[:-1], symbols[1:])
        order = self.order[pairs].reshape(rows, width)
        costs, met, live = order.ravel(), np.zeros(rows, np.int64), np.arange(rows)
        while len(live):
            at = order[live].argmin(axis=1) + live * width
            found = costs[at] < self.never
            live, at = live[found], at[found]
            skipped = (skip[live] >> met[live].astype(np.uint64) & np.uint64(1)).astype(bool)
            met[live] += 1
            costs[at[skipped]] = self.never
            at = at[~skipped]
            gone, own = after[at], pairs[at]
            following, previous = after[gone], before[at]
            symbols[at], symbols[gone], costs[gone] = own, GONE, self.never
            after[at], before[following] = following, at
            pairs[at] = joined = self.of(own, symbols[following])
            costs[at] = self.order[joined]
            pairs[previous] = joined = self.of(symbols[previous], own)
            costs[previous] = self.order[joined]
        return symbols.reshape(rows, width)[:, :n], met


class PieceCodec:
    """Encoder and decoder for a BPE model with byte fallback that keeps all white space.

    ``dropout`` is the share of candidate merges to skip.
    """

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0):
        self.model, self.dropout, self.seed = model, dropout, seed

    def __reduce__(self):
        return PieceCodec, (self.model, self.dropout, self.seed)

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def pieces(self) -> dict[str, tuple[float, int]]:
        """Cost (the lower, the earlier merged) and id of every ordinary piece."""
        p = self.processor
        ids = [i for i in range(p.vocab_size()) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))]
        return {p.id_to_piece(i): (-p.get_score(i), i) for i in ids}

    @cached_property
    def byte_ids(self) -> list[int]:
        return [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]

    @cached_property
    def spelling(self) -> list[bytes]:
        """The bytes that each id stands for; none for control pieces."""
        spelt = [b""] * self.processor.vocab_size()
        for piece, (_, i) in self.pieces.items():
            spelt[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            spelt[i] = bytes([b])
        return spelt

    def merge(self, part: str, skip: bytes = b"") -> tuple[bytes, int]:
        """Packed ids of one part of a text, which holds spaces as they are, and the number of candidates met.

        ``skip`` has a byte for each candidate, not 0 for those to skip; there are fewer than three to a character.
        """
        piece_of, met = self.pieces.get, 0
        symbols = [SWAP.get(c, c) for c in part]
        n = len(symbols)
        symbols.append("")
        after, before = list(range(1, n + 1)), list(range(-1, n))
        #: The piece that each symbol would form with the next one; an agenda entry that differs is out of date.
        now = list(map(add, symbols, symbols[1:]))
        now[n - 1] = ""
        agenda = [(found[0], i, pair) for i, pair in enumerate(now) if (found := piece_of(pair))]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            if now[i] != pair:
                continue
            met += 1
            if skip and skip[met - 1]:
                continue
            j = after[i]
            k = after[i] = after[j]
            symbols[i], now[j], before[k] = pair, "", i
            now[i] = joined = pair + symbols[k] if k < n else ""
            if found := piece_of(joined):
                heappush(agenda, (found[0], i, joined))
            if (h := before[i]) >= 0:
                now[h] = joined = symbols[h] + pair
                if found := piece_of(joined):
                    heappush(agenda, (found[0], h, joined))
        ids, i = [], 0
        while i < n:
            symbol = symbols[i]
            if found := piece_of(symbol):
                ids.append(found[1])
            else:
                ids += [self.byte_ids[b] for b in SPELT.get(symbol, symbol).encode()]
            i = after[i]
        return array("i", ids).tobytes(), met

    @cached_property
    def parts(self) -> regex.Pattern:
        return MIXED_PARTS if any(map(MIXED.search, self.pieces)) else PARTS

    @cached_property
    def pairs(self) -> PairTable:
        return PairTable(self.pieces)

    def merge_short(self, parts: list[str], skip: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``merge``, for many parts of up to ``SHORT`` characters at once: all ids, how many each part has, and the candidates met.

        The bits of each part's number in ``skip`` say which candidates to skip, the lowest bit the first.
        """
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        characters = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        begins, met = np.cumsum(lengths) - lengths, np.zeros(len(parts), np.int64)
        symbols = self.pairs.characters[characters]
        for n in np.unique(lengths[lengths > 1]).tolist():
            rows = np.flatnonzero(lengths == n)
            at = begins[rows, None] + np.arange(n)
            symbols[at], met[rows] = self.pairs.merge(symbols[at], skip[rows])
        ids = self.pairs.ids[symbols]
        spelt = characters[ids == SPELT_ID]
        sizes = (symbols != GONE).astype(np.int64)
        sizes[ids == SPELT_ID] += (spelt > 0x7F).astype(np.int64) + (spelt > 0x7FF) + (spelt > 0xFFFF)
        ids, ends = np.repeat(ids, sizes), np.concatenate([[0], np.cumsum(sizes)])
        ids[ids == SPELT_ID] = np.array(self.byte_ids, np.int32)[np.frombuffer(spelt.tobytes().decode("utf-32-le").encode(), np.uint8)]
        return ids, ends[begins + lengths] - ends[begins], met

    def _draw(self, parts: list[str], key: object) -> tuple[np.ndarray, dict[int, bytes]]:
        """For each part of a text, bits for the candidates to skip; and by their places the packed ids of the long parts."""
        draw = np.random.Generator(np.random.PCG64(xxhash.xxh64_intdigest(str(key), self.seed & 0xFFFFFFFFFFFFFFFF)))
        threshold, bits, long = round(self.dropout * 2**16), [], {}

        def skips(n: int) -> np.ndarray:
            return np.frombuffer(draw.bytes(2 * n), "<u2") < threshold

        for begin in range(0, len(parts), 4096):
            run = parts[begin : begin + 4096]
            bits.append(np.packbits(skips(len(run) * DRAWS), bitorder="little").view("<u8"))
            if len(max(run, key=len)) > SHORT:
                long |= {i: self.merge(part, skips(3 * len(part)).tobytes())[0] for i, part in enumerate(run, begin) if len(part) > SHORT}
        return np.concatenate(bits), long

    def encode_all(self, texts: list[str], keys: Iterable[object]) -> list[np.ndarray]:
        """Ids of each whole text; the empty text has none. Texts with different keys have different merges skipped."""
        split = [self.parts.findall(" " + text) if text else [] for text in texts]
        ends = np.cumsum([0] + list(map(len, split)))
        numbers, skip, long = RowNumbers(), np.zeros(ends[-1], np.uint64), {}
        kind = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, ends[-1])
        kinds = list(numbers)
        if self.dropout:
            for begin, parts, key in zip(ends.tolist(), split, keys):
                if parts:
                    skip[begin : begin + len(parts)], own = self._draw(parts, key)
                    long |= {begin + i: ids for i, ids in own.items()}
        else:
            merged = {i: self.merge(part)[0] for i, part in enumerate(kinds) if len(part) > SHORT}
            long = {i: merged[k] for i, k in enumerate(kind.tolist()) if k in merged} if merged else {}
        ids, sizes, met = self.merge_short([part if len(part) <= SHORT else "" for part in kinds], np.zeros(len(kinds), np.uint64))
        # Where none of the candidates met is skipped, the part stays as it is without dropout.
        varied = np.flatnonzero(skip & ((np.uint64(1) << met.astype(np.uint64)) - np.uint64(1))[kind])
        others, other_sizes, _ = self.merge_short([kinds[k] for k in kind[varied].tolist()], skip[varied])
        kind[varied] = len(kinds) + np.arange(len(varied))
        kind[list(long)] = len(kinds) + len(varied) + np.arange(len(long))
        ids = np.concatenate([ids, others, np.frombuffer(b"".join(long.values()), np.int32)])
        sizes = np.concatenate([sizes, other_sizes, np.array([len(packed) // 4 for packed in long.values()], np.int64)])
        begins, sizes = (np.cumsum(sizes) - sizes)[kind], sizes[kind]
        after = np.concatenate([[0], np.cumsum(sizes)])
        return np.split(ids[np.repeat(begins - after[:-1], sizes) + np.arange(after[-1])], after[ends[1:]])[:-1]

    def encode(self, text: str, key: object = None) -> np.ndarray:
        """Ids of one whole text."""
        return self.encode_all([text], [key])[0]

    def decode(self, ids: Iterable[int]) -> str:
        """The text that the ids were made from."""
        return b"".join(map(self.spelling.__getitem__, ids))[1:].decode(errors="replace")


def load_codec(model_file: str, dropout: float = 0.0, seed: int = 0) -> PieceCodec:
    """Read a SentencePiece model file on the driver; executors get its bytes."""
    with open(model_file, "rb") as file:
        return PieceCodec(file.read(), dropout, seed)


def _runs(batches: Iterator[tuple[pd.Series, pd.Series]], characters: int = 1_000_000) -> Iterator[tuple[pd.Series, pd.Series]]:
    """Batches of texts and keys in runs of about so many characters, since the ids of many texts take far more room than the texts."""
    for texts, keys in batches:
        for _, run in texts.groupby(texts.str.len().cumsum() // characters):
            yield run, keys.loc[run.index]


def encode_text(spark: SparkSession, text: Column, key: Column, codec: PieceCodec) -> Column:
    """Piece ids of whole texts (null and empty: none); ``key`` is any column that tells texts apart."""
    shared = spark.sparkContext.broadcast(codec)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, keys in _runs(batches):
            yield pd.Series(shared.value.encode_all(texts.tolist(), keys), dtype=object)

    return encode(F.coalesce(text, F.lit("")), F.coalesce(key.cast("string"), F.lit("")))


def encode_and_check(spark: SparkSession, text: Column, key: Column, codec: PieceCodec) -> Column:
    """A struct of ``pieces``, as by ``encode_text``, and ``lossless``: whether they decode to the text.

    Both steps run in one task, so neither texts nor ids travel to a second Python process.
    """
    shared = spark.sparkContext.broadcast(codec)

    @F.pandas_udf("pieces array<int>, lossless boolean")
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, keys in _runs(batches):
            pieces = shared.value.encode_all(texts.tolist(), keys)
            lossless = [shared.value.decode(ids.tolist()) == t for ids, t in zip(pieces, texts)]
            yield pd.DataFrame({"pieces": pd.Series(pieces, dtype=object), "lossless": pd.Series(lossless, dtype=bool)})

    return encode(F.coalesce(text, F.lit("")), F.coalesce(key.cast("string"), F.lit("")))


def decode_text(spark: SparkSession, ids: Column, codec: PieceCodec) -> Column:
    """The texts that piece ids stand for; null ids give the empty text."""
    shared = spark.sparkContext.broadcast(codec)

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([shared.value.decode(r.tolist()) for r in rows], dtype=object)

    return decode(F.coalesce(ids, F.array().cast("array<int>")))
