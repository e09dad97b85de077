"""The corpus pipeline: documents to token ids, one written table per stage.

Each stage takes ``(spark, docs, root)`` with the documents that the stage before kept, read from Parquet,
and ``root``, the folder of the lake's tables. All but the last return the documents that stay, columns
unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm import contamination, exact_copies, jobs, near_copies, pieces
from lakekit.llm.texts import row_place
from lakekit.session import run_folder
from lakekit.sources.tables import table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose place (``file``, ``at``) is not in ``dropped``."""
    file, at = row_place(docs)
    placed = docs.select(F.struct(*docs.columns).alias("doc"), file, at)
    return placed.join(dropped, ["file", "at"], "left_anti").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents scored under one half by a network learnt from the lake's labels."""
    return docs.where(jobs.toxicity_of(spark, docs, table(spark, root, "labels")) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of equal texts, the document with the largest id."""
    copies = exact_copies.exact_copies(docs).where("row <> keeper")
    return _without(docs, copies.select(F.xxhash64("row.file").alias("file"), F.col("row.at").alias("at")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents linked by similar fingerprints, the one with the smallest id."""
    file, at = row_place(docs)
    keyed = docs.select(F.struct(F.col("doc_id"), file, at).alias("key"), "text")
    others = near_copies.near_copies(keyed, id_column="key").where("key <> component_id")
    return _without(docs, others.select("key.file", "key.at"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of any benchmark item of five words or more; shorter ones turn up by chance."""
    file, at = row_place(docs)
    keyed = docs.select(F.struct(file, at).alias("place"), "text")
    leaks = contamination.contaminated_passages(keyed, table(spark, root, "benchmark"), id_column="place")
    return _without(docs, leaks.where("n_words + edits >= 5").select("place.*").distinct())


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Id and SentencePiece ids of each document, a tenth of the merges skipped."""
    codec = pieces.load_codec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), dropout=0.1, seed=1)
    return docs.select("doc_id", pieces.encode_text(spark, F.col("text"), F.col("doc_id"), codec).alias("pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the lake's documents; each result is written to the shared folder and read again."""
    folder, docs = run_folder(spark, "corpus"), table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
