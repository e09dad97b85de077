"""The corpus pipeline and the jobs over a lake's tables."""

import hashlib
import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lakekit.llm import jobs, pieces


@pytest.fixture(scope="module")
def root(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def documents(spark, root) -> dict:
    return {r.doc_id: r for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def lowered(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_pipeline_keeps_whole_texts_of_one_document_per_group(spark, root, documents):
    kept = corpus_pipeline.run(spark, root).collect()
    codec = pieces.load_codec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), dropout=0.1, seed=1)
    assert all(codec.decode(list(r.pieces)) == (documents[r.doc_id].text or "") for r in kept)
    texts = [lowered(documents[r.doc_id].text) for r in kept]
    assert len(set(texts)) == len(texts)
    assert 0.7 * len(documents) < len(kept) < len(documents)


def test_copies_of_documents(spark, root, documents):
    groups = {}
    for doc_id, row in documents.items():
        groups.setdefault(lowered(row.text), []).append(doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text).hexdigest()) for text, ids in groups.items() for i in ids}
    found = jobs.document_copies(spark, root)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(r) for r in found.collect()} == expected


def test_token_counts_of_documents(spark, root, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts = {i: len(tokenizer.encode(d.text or "", add_special_tokens=False).ids) for i, d in documents.items()}
    expected = {(i, len((d.text or "").encode()), counts[i], counts[i] > 1024) for i, d in documents.items()}
    assert {tuple(r) for r in jobs.document_token_counts(spark, root).collect()} == expected


def test_main_text_of_pages(spark, root):
    found = jobs.page_main_text(spark, root)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    rows = found.collect()
    assert len(rows) == spark.read.parquet(f"{root}/pages.parquet").count() and all(r.n_chars == len(r.text) for r in rows)
