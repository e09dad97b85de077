"""The text operators applied to a lake's tables: each job takes ``(spark, root)`` and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm import contamination, exact_copies, language, main_text, near_copies, pieces, pseudo_likelihood, repeats, token_counts, toxicity, urls
from lakekit.llm.texts import remainder, text_bytes
from lakekit.sources.tables import table

#: Which hosts and paths of the crawl are wanted whatever words they have; the longest that fits decides.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
#: Longest document, in tokens, that one training sample takes.
MAX_TOKENS = 1024


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones; the rest are ``held_out``."""
    docs = table(spark, root, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = language.learn_languages(docs.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), language.identify_language(spark, F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def repeated_text_removal(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is left, and its digest, without bytes in 200-byte strings that occur elsewhere."""
    left = repeats.remove_repeats(table(spark, root, "documents"))
    return left.select("doc_id", F.col("n_bytes").cast("long"), (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"), F.col("n_spans").cast("long"), F.sha2("kept", 256).alias("kept_sha256"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every crawled page's URL."""
    return table(spark, root, "pages").select("page_id", urls.judge_url(spark, F.col("url"), URL_RULES).alias("judged")).select("page_id", "judged.*")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every crawled page and its length; an empty text where a page has none."""
    pages = table(spark, root, "pages")
    text = main_text.main_text(spark, F.col("html"), main_text.learn_labeller(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def document_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document with a tenth of the merges skipped, and whether they decode to the text."""
    codec = pieces.load_codec(_tokenizer("piece_bpe_32k.model", tokenizer_dir), dropout=0.1, seed=1)
    encoded = table(spark, root, "documents").select("doc_id", pieces.encode_and_check(spark, F.col("text"), F.col("doc_id"), codec).alias("encoded"))
    return encoded.select("doc_id", "encoded.pieces", F.size("encoded.pieces").alias("n_pieces"), "encoded.lossless")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents with a passage of a benchmark item, one row per document and item; clean documents have none."""
    return contamination.contaminated_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))


def toxicity_of(spark: SparkSession, docs: DataFrame, labels: DataFrame, held_out=None):
    """The score of column ``text``, learnt from the labels of documents that are not held out."""
    languages = language.learn_languages(docs)
    taught = [docs, labels] if held_out is None else [docs.where(~held_out), labels.where(~held_out)]
    network = toxicity.learn_toxicity(taught[0], languages, labels=taught[1])
    return toxicity.toxicity_score(spark, F.col("text"), network, languages)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones; the rest are ``held_out``."""
    docs, held_out = table(spark, root, "documents"), remainder("doc_id", 5) == 0
    score = toxicity_of(spark, docs, table(spark, root, "labels"), held_out)
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    copies = exact_copies.exact_copies(table(spark, root, "documents"))
    return copies.select(F.col("id").alias("doc_id"), F.col("keeper.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keeper")).alias("kept"), F.col("digest").alias("text_sha256"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds one training sample."""
    tokens = token_counts.token_count(spark, F.col("text"), _tokenizer("byte_bpe_50k.json", tokenizer_dir))
    counted = table(spark, root, "documents").select("doc_id", F.length(text_bytes("text")).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near copies."""
    return near_copies.near_copies(table(spark, root, "documents"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How well a network trained on the documents predicts each one's words; low scores mark odd text."""
    docs = table(spark, root, "documents")
    network = pseudo_likelihood.learn_network(docs)
    return docs.select("doc_id", pseudo_likelihood.pseudo_likelihood(spark, F.col("text"), network).alias("scored")).select("doc_id", "scored.*")
