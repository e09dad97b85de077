"""Words and their vectors, as the text operators read them."""

import random

import numpy as np
from pyspark.sql import functions as F

from lakekit.llm import language, toxicity
from lakekit.llm.texts import WORD, WordVectors, words_of


def test_words_are_those_of_the_pattern():
    draw = random.Random(3)
    signs = "ab ZÄßéſİ,.\n\t-_09²Ⅳ ́कि中文\U0001d4d0\x1f"
    texts = ["".join(draw.choices(signs[: draw.choice([8, 20, 40])], k=30)) for _ in range(2000)]
    assert all(words_of(t) == WORD.findall(t.lower()) for t in texts)


def test_vectors_of_many_texts_are_those_of_each():
    vectors = WordVectors(lambda words: np.array([[len(w), ord(w[0])] for w in words]), 2, limit=5)
    texts = [["a", "bcd"], [], ["bcd", "e", "fg", "hi"], ["j", "k"], ["a"]]
    found = [x.tolist() for x in vectors.of_each(texts, run=4)]
    assert found == [[[len(w), ord(w[0])] for w in words] for words in texts]
    assert list(vectors.of_each([])) == []


def test_unknown_words_go_by_their_longest_known_letter_runs():
    model = language.LanguageModel({"house": {"en": 4}, "haus": {"de": 3}})
    scores = model.word_scores(["haus", "hausx", "xq", "use"])
    rows = {n: dict(zip(keys.tolist(), row_of.tolist())) for n, (keys, row_of) in model.grams.items()}
    known = [rows[5][k] for k in language._gram_keys(language._characters(["<haus"]), 5).tolist()]
    assert np.allclose(scores[0], model.logs[model.words["haus"]]) and np.allclose(scores[1], model.logs[known].mean(axis=0))
    assert not scores[2].any() and scores[3].argmax() == model.languages.index("en")


def test_toxicity_keeps_the_labelled_texts_on_disk_once(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.lit("Text "), "id").alias("text"))
    labels = spark.range(0, 800, 2).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, 1).alias("toxic"))
    before = set(spark.sparkContext._jsc.getPersistentRDDs())
    rows = toxicity._share_out(docs, labels, "doc_id", "text", "toxic", 100)
    assert sorted(toxicity._unpacked(rows.toPandas())) == sorted(f"Text {i}" for i in range(0, 400, 2) if i % 3)
    assert rows.rdd.getNumPartitions() == 3 and set(spark.sparkContext._jsc.getPersistentRDDs()) == before


def test_weights_are_averaged_over_the_copies_that_changed_them():
    far = toxicity.BLOCK + 3
    copies = [toxicity._in_blocks(np.array(rows), np.array(rows)[:, None] * np.ones(2) + add) for rows, add in [([1, 5, far], 0), ([5, far], 2), ([5], 4)]]
    assert [len(c) for c in copies] == [2, 2, 1] and toxicity._in_blocks(np.array([], int), np.empty((0, 2))).empty
    found = {}
    for block in toxicity._average_blocks(iter(copies), 2):
        for _, rows, weights in block.itertuples(index=False):
            found |= zip(np.frombuffer(rows, np.int32).tolist(), np.frombuffer(weights, np.float32).reshape(-1, 2).tolist())
    assert found == {1: [1, 1], 5: [7, 7], far: [far + 1, far + 1]}
