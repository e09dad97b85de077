"""Text operators against brute-force answers, exact round trips and held-out accuracy, on small made-up rows."""

import os
import random
from collections import Counter
from zlib import compress

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakekit.llm import contamination, exact_copies, language, near_copies, pieces, pseudo_likelihood, repeats, token_counts, toxicity, urls

SYLLABLES = {"en": "th er on ing st and wh".split(), "de": "ein ung ch auf ver keit".split()}
ODD = [None, "", " ", "a", "Ünïcode ▁ text\n\t 你好 😀", "x" * 5000, "word " * 3000, "<|endoftext|> 12½ it's\x1c\x85 "]


def prose(draw: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list:
    draw = random.Random(1)
    made = [prose(draw, "de" if i % 3 == 0 else "en", draw.randint(20, 120)) for i in range(60)]
    return [*made, *ODD, made[4], made[4].upper(), made[5][:300] + " new words " + made[6][:260], "a" * 450]


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    """The texts with ids, a repeated row's id clash and extra columns named like the operators' own."""
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    rows = [(i, t, "de" if i % 3 == 0 else "en", 1, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, score int, digest string").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_token_counts_equal_the_tokenizer(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for row in docs.select("text", token_counts.token_count(spark, F.col("text"), path).alias("n")).collect():
        assert row.n == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_pieces_decode_to_the_text(texts, dropout):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    codec, other = pieces.load_codec(path, dropout, 1), pieces.load_codec(path, dropout, 2)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for text in filter(None, texts):
        ids = codec.encode(text, 0).tolist()
        assert codec.decode(ids) == text
        if not dropout and "▁" not in text:
            assert ids == library.encode(text)
    assert (codec.encode(texts[0]).tolist() != other.encode(texts[0]).tolist()) == bool(dropout)


def test_pieces_vary_at_every_place_as_in_the_library():
    path, words = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 4000
    codec, library = pieces.load_codec(path, 0.1, 1), sentencepiece.SentencePieceProcessor(model_file=path)
    for word in ("understanding", "house", "internationalisation of"):
        ways = Counter(tuple(codec.encode(word, i).tolist()) for i in range(words))
        expected = Counter(tuple(library.encode(word, enable_sampling=True, alpha=0.1, nbest_size=-1)) for _ in range(words))
        assert all(abs(ways[way] - expected[way]) < 0.05 * words for way in ways | expected)
        assert len(ways) > 4
    repeated = codec.encode("understanding " * 500, 0).tolist()
    assert len({tuple(repeated[i : i + 4]) for i in range(len(repeated))}) > 50


def test_parts_merged_together_have_the_ids_of_parts_merged_alone(texts):
    codec = pieces.load_codec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 0.3, 1)
    parts = [part for text in [*filter(None, texts), " ▁ é\U0001f600"] for part in codec.parts.findall(text) if len(part) <= pieces.SHORT]
    for share in (0.0, 0.3):
        drawn = np.random.default_rng(0).random((len(parts), pieces.DRAWS)) < share
        ids, sizes, met = codec.merge_short(parts, np.packbits(drawn, axis=1, bitorder="little").view("<u8").ravel())
        alone = [codec.merge(part, skip.tobytes()) for part, skip in zip(parts, drawn)]
        assert ids.tobytes() == b"".join(packed for packed, _ in alone)
        assert list(zip((4 * sizes).tolist(), met.tolist())) == [(len(packed), n) for packed, n in alone]


def test_runs_of_letters_are_worked_out_once(monkeypatch):
    spelling, met = pseudo_likelihood.Spelling({"<a": 3, "<ab": 2, "ab": 2, "b": 4, "a": 5}), Counter()
    alone = {word: sum(map(spelling._log, pseudo_likelihood._letter_runs(word))) for word in ("a", "abab", "ababab")}
    log = spelling._log
    monkeypatch.setattr(spelling, "_log", lambda run: met.update([run]) or log(run))
    assert {word: spelling.log_probability([word]) for word in alone} == alone
    assert set(met) == {"<a", "<a>", "<ab", "<aba", "abab", "baba", "bab>"} and set(met.values()) == {1}


def test_packed_texts_are_unpacked_one_by_one():
    texts = toxicity._unpacked(pd.DataFrame({"packed": [compress("né".encode()), b"damaged for the test"]}))
    assert next(iter(texts)) == "né"


def test_pieces_of_a_table_decode_to_its_texts(spark, docs, texts):
    codec = pieces.load_codec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 0.1, 1)
    text, key = F.col("text"), F.col("doc_id")
    encoded = docs.select("doc_id", pieces.encode_text(spark, text, key, codec).alias("ids"), pieces.encode_and_check(spark, text, key, codec).alias("checked"))
    rows = encoded.withColumn("decoded", pieces.decode_text(spark, F.col("ids"), codec)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.decoded == (texts[row.doc_id] or "") and row.checked.lossless and row.checked.pieces == row.ids


def test_repeated_strings_equal_brute_force(docs, texts):
    length, contents = 200, [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in contents for i in range(len(t) - length + 1))
    for row in repeats.remove_repeats(docs).collect():
        text = contents[row.doc_id]
        gone = {j for i in range(len(text) - length + 1) if seen[text[i : i + length]] > 1 for j in range(i, i + length)}
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert row.n_spans == sum(i - 1 not in gone for i in gone)


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda content: F.substring(F.sha2(content, 256), 1, 1)])
def test_exact_copies_survive_clashing_digests(docs, texts, digest):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault((text or "").encode().lower(), []).append(i)
    found = {r.id: (r.keeper.id, r.group_size) for r in exact_copies.exact_copies(docs, digest=digest).collect()}
    assert found == {i: (max(ids), len(ids)) for ids in groups.values() for i in ids}


def test_near_copies_equal_brute_force(spark):
    draw = random.Random(3)
    prints = list({draw.getrandbits(40) for _ in range(60)})
    prints += [p ^ sum(1 << b for b in draw.sample(range(63), k)) for k in (1, 2, 3, 4) for p in prints[:15]]
    table = spark.createDataFrame([(p,) for p in set(prints)], "print long")
    found = {frozenset(r) for r in near_copies.close_fingerprints(table, "print").collect()}
    assert found == {frozenset((a, b)) for a in prints for b in prints if a != b and (a ^ b).bit_count() <= 3}


def test_near_copies_link_copies_and_texts_without_words(docs, texts):
    found = {r.doc_id: r for r in near_copies.near_copies(docs).collect()}
    assert len(found) == len(texts)
    assert found[60].fingerprint == "0" * 16 and found[61].component_id == found[62].component_id == 60
    assert found[texts.index(texts[4].upper())].component_id == 4


def test_decontamination_finds_edited_passages_only(spark):
    draw = random.Random(4)
    items = [(i, prose(draw, "en", 30)) for i in range(20)]
    edited = items[0][1].split()
    edited[7:9] = ["other"]
    rows = [(1, prose(draw, "en", 200)), (2, prose(draw, "en", 50) + " " + items[3][1] + " end"), (3, " ".join(edited)), (4, None), (5, "")]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*items, (99, None), (98, "too short")], "item_id long, text string")
    found = contamination.contaminated_passages(docs, benchmark, block=7).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(2, 3), (3, 0)}
    assert contamination.contaminated_passages(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("edit", ["delete", "insert", "replace"])
def test_decontamination_finds_passages_with_a_fifth_of_the_words_edited(edit):
    draw = random.Random(7)
    words = [f"w{i}" for i in range(3000)]
    items = [draw.choices(words, k=40) for _ in range(50)]
    texts = []
    for item in items:
        passage = list(item)
        for at in sorted(draw.sample(range(1, 39), 8), reverse=True):
            passage[at : at + (edit != "insert")] = [] if edit == "delete" else ["new"]
        texts.append(" ".join(draw.choices(words, k=30) + passage + draw.choices(words, k=30)))
    found = contamination.ItemIndex([(i, " ".join(item)) for i, item in enumerate(items)]).find(texts)
    assert all(doc == item and edits <= 8 for doc, item, _, _, edits in found)
    assert len(found) >= 47


def test_decontamination_searches_short_items_and_unspaced_scripts(spark):
    draw = random.Random(9)
    words = [f"w{i}" for i in range(500)]
    fives = [" ".join(draw.sample(words, 5)) for _ in range(60)]
    edited = []
    for i, item in enumerate(fives):  # one of five words replaced, left out or put in
        passage = item.split()
        at = draw.randrange(1, 4)
        passage[at : at + (i % 3 != 0)] = [["new"], ["new"], []][i % 3]
        edited.append(" ".join(["before", *passage, "after"]))
    index = contamination.ItemIndex(list(enumerate(fives)))
    assert len({doc for doc, item, *_, edits in index.find(edited) if doc == item and edits == 1}) >= 54
    chinese = "".join(chr(0x4E00 + draw.randrange(3000)) for _ in range(200))  # made-up text
    items = [(1, chinese), (2, "forty two"), (3, "Answer"), (4, " ")]
    texts = [f"序言{chinese}结束", "it is FORTY  two", "answers forty and two", "the answer"]
    found = contamination.ItemIndex(items).find([*texts, ""])
    assert [(doc, item, edits) for doc, item, _, _, edits in found] == [(0, 1, 0), (1, 2, 0), (3, 3, 0)]


def test_language_of_held_out_texts(spark, docs, texts):
    model = language.learn_languages(docs.where("doc_id < 40"))
    found = {r.doc_id: r.f for r in docs.select("doc_id", language.identify_language(spark, F.col("text"), model).alias("f")).collect()}
    assert all(found[i].lang == ("de" if i % 3 == 0 else "en") for i in range(40, 60))
    assert found[60].lang == found[61].lang == "und" and found[60].score == 0
    assert language.learn_languages(docs.limit(0)).best(["word"]) == ("und", 0.0)


def test_language_of_a_long_word_counts_all_its_letters():
    model = language.LanguageModel({"therstand": {"en": 5}, "einungkeit": {"de": 5}})
    assert model.best(["therstand" * 8 + "einungkeit" * 40])[0] == "de"


def test_toxicity_of_held_out_texts():
    draw = random.Random(5)
    made = [prose(draw, "en", 60).split() for _ in range(400)]
    labels = [int(i % 4 == 0) for i in range(400)]
    for words, toxic in zip(made, labels):  # "vilexx" and "vileyy" stand for insults here
        if toxic:
            words[draw.randrange(60)] = draw.choice(["vilexx", "vileyy"])
    made = [" ".join(words) for words in made]
    languages = language.LanguageModel({})

    def scorer(texts, labels):
        return toxicity.TextScorer(toxicity.train_network(texts, np.array(labels, int), languages, buckets=1 << 14), languages)

    trained = scorer(made[:300], labels[:300])
    hits = [(trained.score(t) >= 0.5) == bool(y) for t, y in zip(made[300:], labels[300:])]
    assert sum(hits) >= 97
    assert 0 <= trained.score("") < 0.5
    assert scorer([], []).score("word") < 0.5


def test_toxicity_learns_from_every_labelled_text(spark):
    draw = random.Random(7)
    insults = ["".join(draw.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(200)]  # made-up words, each in six texts of 18,000
    rows = [(i, f"{prose(draw, 'en', 8)} {insults[i // 15 % 200] if i % 15 == 0 else ''}", int(i % 15 == 0)) for i in range(18_000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    languages = language.LanguageModel({})
    scorer = toxicity.TextScorer(toxicity.learn_toxicity(labelled, languages), languages)
    assert sum(scorer.score(f"{prose(draw, 'en', 8)} {word}") >= 0.5 for word in insults) >= 196
    assert sum(scorer.score(prose(draw, "en", 8)) >= 0.5 for _ in range(200)) <= 4
    assert toxicity.TextScorer(toxicity.learn_toxicity(labelled.limit(0), languages), languages).score("word") < 0.5


def test_likelihood_prefers_word_order(spark):
    draw = random.Random(6)
    verse = "the old dog sees a young cat and the young cat sees a big old dog near the door".split()
    rows = [(i, " ".join(verse[draw.randrange(6) :] * 4)) for i in range(300)]
    shuffled = [w for w in verse * 4]
    draw.shuffle(shuffled)
    docs = spark.createDataFrame([*rows, (1000, " ".join(verse * 4)), (1001, " ".join(shuffled)), (1002, None)], "doc_id long, text string")
    network = pseudo_likelihood.learn_network(docs, share=1.0, batch=64)
    found = {r.doc_id: r.s for r in docs.select("doc_id", pseudo_likelihood.pseudo_likelihood(spark, F.col("text"), network).alias("s")).collect()}
    assert found[1000].per_word > found[1001].per_word + 0.5
    assert found[1002].n_words == 0 and found[1002].per_word is None


def test_likelihood_tells_odd_words_from_rare_ones(spark):
    draw = random.Random(8)
    rare = list({"".join(draw.choices(SYLLABLES["en"], k=5)) for _ in range(9000)})
    docs = spark.createDataFrame([(" ".join(rare[i : i + 50]),) for i in range(0, len(rare), 50)], "text string")
    network = pseudo_likelihood.learn_network(docs)
    unseen = next(w for w in map("".join, iter(lambda: draw.choices(SYLLABLES["en"], k=5), None)) if w not in rare)
    rows = spark.createDataFrame([(0, unseen), (1, "q" * len(unseen)), (2, unseen[::-1])], "id int, text string")
    found = {r.id: r.s.per_word for r in rows.select("id", pseudo_likelihood.pseudo_likelihood(spark, F.col("text"), network).alias("s")).collect()}
    assert found[0] > found[2] + 5 and found[0] > found[1] + 5
    assert sum(np.exp(network.spelling._log("th" + letter)) for letter in "abcdefghijklmnopqrstuvwxyz>") == pytest.approx(1, abs=1e-3)


def test_likelihood_learns_from_every_text(spark):
    docs = spark.createDataFrame([(f"{a}{b}a {a}{b}e {a}{b}o",) for a in "bdfg" for b in "klmnr"], "text string")
    network = pseudo_likelihood.learn_network(docs)
    changed = (network.weights != pseudo_likelihood.WindowNetwork([]).weights).any(axis=1)
    before = 1 * pseudo_likelihood.SIZE  # vectors of the word just before the one predicted
    assert all(changed[before + network.numbers[row.text.split()[0]]] for row in docs.collect())


def test_url_rules_and_vocabulary(spark):
    rules = [("allow", "com/"), ("block", "shop.com/en/"), ("allow", "www.shop.com/en/")]
    cases = {
        "http://A.Shop.com/en/x?q=1": ("a.shop.com", "/en/x", "shop.com/en/", "block"),
        "http://www.shop.com/en/": ("www.shop.com", "/en/", "www.shop.com/en/", "allow"),
        "http://casino.com/": ("casino.com", "/", "com/", "allow"),
        "http://casino-win.org/": ("casino-win.org", "/", None, "block"),
        "http://occasino.org/free": ("occasino.org", "/free", None, "allow"),
        "http://free-bets.org": ("free-bets.org", "", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    for row in pages.select("url", urls.judge_url(spark, F.col("url"), rules).alias("j")).collect():
        assert tuple(row.j) == cases[row.url]


@pytest.mark.parametrize("scale", [1, 30, 3000])
def test_likelihood_sums_to_one_however_large_the_weights(scale):
    network = pseudo_likelihood.WindowNetwork([])
    network.weights *= scale
    words = np.arange(pseudo_likelihood.SIZE)
    around = np.tile(np.arange(4) * pseudo_likelihood.SIZE + 7, (len(words), 1))
    assert np.exp(network.log_probabilities(words, around), dtype=np.float64).sum() == pytest.approx(1, abs=1e-3)
