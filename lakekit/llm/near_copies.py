"""Near copies by SimHash, found with multi-index hashing.

A fingerprint bit is set if it is set in more than half of the hashes of a text's word shingles. To find
all fingerprints within a few bits of each other, the 64 bits are cut into segments: two such
fingerprints must nearly agree in one of them. Each fingerprint therefore looks up, for every segment,
the values in a small Hamming ball around its own, and the whole distance is checked for what it finds.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.llm.texts import text_bytes
from lakekit.operators.components import connected_components
from lakekit.session import shared_root


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a text: A-Z lower-cased, words split at ASCII white space, XXH64 with seed 42.

    A text with fewer words than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(words), 42)).astype(np.int64))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[: -shingle].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)]
        ones += np.array([np.count_nonzero(part & np.uint64(1 << bit)) for bit in range(64)])
    set_bits = np.flatnonzero(2 * ones > len(hashes)).astype(np.uint64)
    return int((np.uint64(1) << set_bits).sum(dtype=np.uint64).astype(np.int64))


def fingerprint_of(text: str, shingle: int = 3) -> Column:
    """The fingerprint of a text column as a signed long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text_bytes(text))


def close_fingerprints(prints: DataFrame, column: str, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints at most ``max_bits`` apart; ``prints`` holds each one once.

    Of two fingerprints that close, some segment differs in ``max_bits // segments`` bits at most. Of two
    values that differ, only the larger looks the other up, which halves the lookups.
    """
    width, radius = 64 // segments, max_bits // segments
    masks = [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    low = (1 << width) - 1
    value = F.col(column)
    parts = F.array(*[F.struct(F.lit(i).alias("segment"), F.shiftrightunsigned(value, i * width).bitwiseAND(F.lit(low)).alias("part")) for i in range(segments)])
    split = prints.select(value.alias("a"), F.inline(parts))
    table = split.select("segment", "part", F.col("a").alias("b"))
    ball = split.select("a", "segment", "part", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
    lookups = ball.select("a", "segment", "mask", F.col("part").bitwiseXOR(F.col("mask")).alias("near")).where("mask = 0 or near < part")
    found = lookups.withColumnRenamed("near", "part").join(table, ["segment", "part"])
    return found.where((F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits) & ((F.col("mask") != 0) | (F.col("a") < F.col("b")))).select("a", "b")


def near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable.

    Documents link at ``max_bits`` or fewer differing bits, texts without words (null too) among
    themselves like any others. Equal fingerprints are one node of the graph, so copies add no links.
    """
    shared_root(docs.sparkSession)
    prints = docs.select(F.col(id_column).alias("id"), fingerprint_of(text, shingle).alias("print")).checkpoint()
    nodes = prints.groupBy("print").agg(F.min("id").alias("first"))
    groups = connected_components(close_fingerprints(nodes, "print", max_bits), "a", "b").withColumnRenamed("node", "print")
    grouped = nodes.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    first = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = grouped.join(first, "component").select("print", "component_id")
    return prints.join(of_print, "print").select(F.col("id").alias(id_column), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
