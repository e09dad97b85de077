"""Removal of every byte covered by a 200-byte string that occurs more than once in a corpus.

Texts are cut by prefix-free parsing: a rolling hash over eight bytes triggers the cuts, so equal strings
are cut alike wherever they stand. Each string of the given length belongs to the trigger with the
smallest hash in its middle, which makes a phrase of all neighbouring strings with the same trigger.
A highly repetitive corpus has few different phrases, and most are settled by counting them:

* the surroundings of its trigger occur once: none of the phrase's strings repeats;
* the whole phrase occurs again: all of them do.

Only phrases at the ends of repeats are left. They are cut into shorter phrases and counted again, down
to single strings: suffixes are thus compared to the depth of one string, as far as the order of the
corpus matters, and only where it is in doubt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lakekit.llm.texts import row_place, text_bytes
from lakekit.session import run_folder

GRAM = 8
#: Bytes on either side of a trigger that belong to every string that it stands for.
MARGIN = 24
#: Bytes parsed at once; a longer text is parsed in pieces, which cuts a phrase but loses none of its strings.
PIECE = 1 << 22
#: Strings in a phrase after the first and the second cut.
WIDTHS = (16, 1)
PHRASE = "file long, at long, first int, last int, trigger int, core long, whole binary"


@F.pandas_udf(BinaryType())
def packed(texts: pd.Series) -> pd.Series:
    """Texts as they travel between tasks: compressed."""
    return texts.map(zstandard.ZstdCompressor(level=3).compress)


def unpacked(text: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(text) if text else b""


def parse(data: bytes, length: int, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of several texts lying in ``data``: first and last start of their strings, trigger, and hash of its surroundings.

    Different surroundings may share a hash: equal hashes only make a phrase worth comparing.
    """
    grams = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), GRAM).copy().view(np.uint64).ravel()
    mixed = (grams ^ grams >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    low = np.uint64((1 << 24) - 1)
    least = (mixed ^ mixed >> np.uint64(32)) & ~low | np.arange(len(mixed), dtype=np.uint64)
    width, done = length - 2 * MARGIN - GRAM + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    trigger = (least[MARGIN:] & low).astype(np.int64)
    starts = np.concatenate([np.empty(0, np.int64), *(np.arange(b, e - length + 1) for b, e in zip(begins, ends) if e - b >= length)])
    own = trigger[starts]
    cuts = np.flatnonzero((np.diff(own) != 0) | (np.diff(starts) != 1))
    first, last = np.append(0, cuts + 1)[: len(starts)], np.append(cuts, len(starts) - 1)[: len(starts)]
    own, core = own[last], np.zeros(len(last), np.uint64)
    for shift in range(-MARGIN, MARGIN + 1, GRAM):
        core = (core ^ core >> np.uint64(32) ^ grams[own + shift]) * np.uint64(0x9E3779B97F4A7C15)
    return starts[first], starts[last], own, (core ^ core >> np.uint64(29)).view(np.int64)


def _pieces(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Runs of ``(number of the text, offset, bytes)``, each about ``PIECE`` bytes; pieces of one text share a string less one byte."""
    run, size = [], 0
    for i, text in enumerate(texts):
        for offset in range(0, max(len(text) - length + 1, 0), PIECE):
            piece = text[offset : offset + PIECE + length - 1]
            run.append((i, offset, piece))
            size += len(piece)
            if size >= PIECE:
                yield run
                run, size = [], 0
    if run:
        yield run


def _parsed(texts: list[bytes], length: int) -> Iterator[tuple]:
    """For each run of pieces: its bytes, its phrases, and for each phrase the number of its text and how far it was moved."""
    for run in _pieces(texts, length):
        ends = np.cumsum([len(piece) for _, _, piece in run])
        begins = np.append(0, ends[:-1])
        data = b"".join(piece for _, _, piece in run)
        found = parse(data, length, begins, ends)
        piece = np.searchsorted(ends, found[0], "right")
        yield data, found, np.array([i for i, _, _ in run])[piece], (np.array([o for _, o, _ in run]) - begins)[piece]


def find_cores(texts: DataFrame, length: int) -> DataFrame:
    """The hash around the trigger of every phrase, and nothing else."""

    def cores(batches):
        for batch in batches:
            for _, (_, _, _, core), _, _ in _parsed(batch["text"].tolist(), length):
                yield pd.DataFrame({"core": core})

    return texts.select("text").mapInPandas(cores, "core long")


def find_phrases(texts: DataFrame, length: int) -> DataFrame:
    """Phrases of all texts (``file``, ``at``, ``text``): first and last start, hash around the trigger, digest of the whole."""

    def phrases(batches):
        for batch in batches:
            files, ats = batch["file"].to_numpy(), batch["at"].to_numpy()
            for data, (first, last, trigger, core), text, shift in _parsed(batch["text"].tolist(), length):
                whole = [xxhash.xxh3_128_digest(data[a : b + length]) for a, b in zip(first.tolist(), last.tolist())]
                yield pd.DataFrame({"file": files[text], "at": ats[text], "first": (first + shift).astype(np.int32), "last": (last + shift).astype(np.int32), "trigger": (trigger + shift).astype(np.int32), "core": core, "whole": whole})

    return texts.mapInPandas(phrases, PHRASE)


def cut_phrases(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Cut the phrases given as ``spans`` of each packed text into shorter ones of up to ``width`` strings.

    Cuts lie at multiples of the width before the trigger, and the bytes that all strings between two cuts
    share are the new surroundings, so equal strings still meet.
    """

    def phrases(batches):
        for batch in batches:
            rows = []
            for file, at, text, spans in zip(batch["file"], batch["at"], map(unpacked, batch["text"]), batch["spans"]):
                for first, last, trigger in ((s["first"], s["last"], s["trigger"]) for s in spans):
                    for cut in range(trigger - (trigger - last) // width * width, first - 1, -width):
                        a, b = max(first, cut - width + 1), min(last, cut)
                        rows.append((file, at, a, b, trigger, xxhash.xxh3_64_intdigest(text[cut : cut - width + 1 + length]) - (1 << 63), xxhash.xxh3_128_digest(text[a : b + length])))
            yield pd.DataFrame(rows, columns=["file", "at", "first", "last", "trigger", "core", "whole"])

    return texts.mapInPandas(phrases, PHRASE)


def settle(phrases: DataFrame, every_core: DataFrame, length: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Spans of phrases that occur again as a whole, and one of each kind of phrase that may do so in part."""
    spark = phrases.sparkSession
    cores = every_core.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    phrases.join(cores, "core").write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    candidates.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("file", "at", "first", "last", "trigger")).alias("one")).write.parquet(f"{folder}/dictionary")
    dictionary = spark.read.parquet(f"{folder}/dictionary")
    again = candidates.join(dictionary.where("n > 1").select("core", "whole"), ["core", "whole"])
    differing = dictionary.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core")
    return again.select("file", "at", F.col("first").alias("a"), (F.col("last") + length).alias("b")), dictionary.join(differing, "core").select("one.*")


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the spans (first and next byte), and how many separate runs they made."""
    kept, reached, runs = [], 0, 0
    end = None
    for a, b in sorted(spans):
        if end is None or a > end:
            runs += 1
            kept.append(text[reached:a])
        end = reached = max(b, reached)
    kept.append(text[reached:])
    return b"".join(kept), runs


def repeated_spans(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """For each text with a repeated string of ``length`` bytes: its place and the ``spans`` that such strings cover."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "repeats")
    texts = docs.select(*row_place(docs), text_bytes(text).alias("text")).where(F.length("text") >= length)
    spans, doubtful = settle(find_phrases(texts, length), find_cores(texts, length), length, f"{folder}/phrases")
    for width in WIDTHS:
        by_text = doubtful.groupBy("file", "at").agg(F.collect_list(F.struct("first", "last", "trigger")).alias("spans"))
        cut_phrases(texts.withColumn("text", packed("text")).join(by_text, ["file", "at"]), length, width).write.parquet(f"{folder}/cut-{width}")
        cut = spark.read.parquet(f"{folder}/cut-{width}")
        more, doubtful = settle(cut, cut, length, f"{folder}/{width}")
        spans = spans.unionByName(more)
    return spans.groupBy("file", "at").agg(F.collect_list(F.struct("a", "b")).alias("spans"))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """One row per document: id, ``n_bytes``, ``kept`` (the remaining bytes), ``n_spans`` (runs removed).

    Strings never reach into the next document; those of one document count as repeats too. Texts shorter
    than ``length`` keep all, null counts as empty. ``docs`` must be read from files.
    """
    texts = docs.select(*row_place(docs), F.col(id_column).alias("id"), F.length(text_bytes(text)).alias("n_bytes"), packed(text_bytes(text)).alias("text"))

    @F.pandas_udf("kept binary, n_spans int")
    def cut(contents: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([remove_spans(t, [] if s is None else [(x["a"], x["b"]) for x in s]) for t, s in zip(map(unpacked, contents), spans)], columns=["kept", "n_spans"])

    joined = texts.join(repeated_spans(docs, text, length), ["file", "at"], "left").withColumn("left", cut("text", "spans"))
    return joined.select(F.col("id").alias(id_column), "n_bytes", F.col("left.kept").alias("kept"), F.col("left.n_spans").alias("n_spans"))
