"""Operators on documents against plain restatements, over small texts made up for the tests."""

import hashlib
import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from keytrail.llm import byte_bpe, contamination, languages, line_duplicates, near_duplicates, passages, queries, toxicity
from keytrail.llm.words import words

SCHEMA = "doc_id long, text string, id long, n string, bits int, lines string"
LONG = " ".join(f"word{k}" for k in range(400))
TEXTS = {
    1: LONG,
    2: LONG.upper(),  # equal when A-Z is lower-cased
    3: LONG.replace("word200", "other"),  # a near copy
    4: " ".join(f"word{k}" for k in range(0, 800, 2)),
    5: None,
    6: "",
    7: " \n\t ",
    8: "One two three.",
    9: "one TWO three.",
    10: "x" * 50_000,
    11: "É été\nÉ été",
}


def table(spark, texts):
    """Documents with further columns, whose names operators use themselves."""
    return spark.createDataFrame([(k, t, 7, "n", 1, "x") for k, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, TEXTS).cache()


def test_near_duplicates(docs):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {k: r.component_id for k, r in found.items()} == {k: {2: 1, 3: 1, 9: 8}.get(k, k) for k in TEXTS}
    assert [found[k].n_shingles for k in (1, 5, 6, 7, 8, 10)] == [396, 0, 0, 0, 1, 1]
    assert {k for k, r in found.items() if r.kept} == set(TEXTS) - {2, 3, 9}


def test_near_copies_are_linked_over_several_steps(spark):
    # Each text shares 95 % of its words with the next, but the first and last have little in common.
    words = [f"w{k}" for k in range(700)]
    chain = {k: " ".join(words[k * 12 : k * 12 + 200]) for k in range(30)}
    found = near_duplicates.near_duplicates(table(spark, chain)).collect()
    assert {r.component_id for r in found} == {0}


def test_repeated_lines(spark):
    shared = "This line stands in many documents."
    texts = {1: f"a\n {shared.upper()}\nb", 2: f"{shared}\n{shared}", 3: f"{shared}\t\nshort\nshort", 4: None, 5: "short", 6: "short"}
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_duplicates.drop_repeated_lines(table(spark, texts)).collect()}
    assert found == {
        1: ("a\nb", 3, 1), 2: ("", 2, 2), 3: (f"{shared}\t\nshort\nshort", 3, 0),
        4: ("", 1, 0), 5: ("short", 1, 0), 6: ("short", 1, 0),
    }


def test_contamination(spark, docs):
    items = [(1, " ".join(f"word{k}" for k in range(10, 24))), (2, "one two"), (3, None), (4, ""), (5, "É été"), (6, "one two")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in contamination.find_contamination(docs, benchmark).collect()}
    assert found[1].hits == list(range(11, 25)) and found[1].items == [1] and found[1].n_words == 400
    assert found[2].hits == found[1].hits
    assert found[8].hits == [1, 2] and sorted(found[8].items) == [2, 6]
    assert found[11].hits == [1, 2, 3, 4]
    assert not found[4].hits and found[5].n_words == 0
    rest = {r.doc_id: r.text for r in contamination.remove_hits(docs, contamination.find_contamination(docs, benchmark)).collect()}
    assert rest[8] == "three." and rest[5] is None and len(rest[1].split()) == 386
    report = {r.doc_id: r for r in contamination.contamination_report(docs, benchmark).collect()}
    assert not report[1].contaminated and report[8].contaminated
    assert report[8].items_sha256 == hashlib.sha256(b"2,6").hexdigest()


def test_contamination_by_a_large_benchmark(spark, docs):
    items = [(k, " ".join(f"word{i}" for i in range(k, k + 14))) for k in (0, 10, 386)] + [(1000, "one two"), (1001, "É été")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    hits = lambda found: {r.doc_id: (r.n_words, r.hits, sorted(r.items)) for r in found.collect()}
    shuffled = hits(contamination.find_contamination(docs, benchmark, broadcast_rows=0))
    assert shuffled == hits(contamination.find_contamination(docs, benchmark))
    assert shuffled[1][2] == [0, 10, 386]
    placed = docs.where("doc_id = 1").select(F.split("text", " ").alias("found")).select("found", F.posexplode("found").alias("number", "word"))
    near = contamination.nearby_words(placed.withColumn("before", F.col("number")), 13).collect()
    assert all(len(r.found) <= 25 and r.found[r.before] == r.word for r in near)


@pytest.fixture(scope="module")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_tokens_joined_at_borders_are_those_of_whole_texts(rank_path):
    with open(rank_path, "rb") as file:
        tree = byte_bpe.ByteBpe(file.read(), leaf=5)
    whole: tiktoken.Encoding = tree._encoding
    for text in ["don't we're 's" * 9, "a" * 99, "   " * 30 + "x", "日本語 テキスト 12 ,,, !!" * 9, "\n\n \t a1  b2\r\n" * 20, "", " "]:
        ids = tree.encode(text)
        assert ids.tolist() == whole.encode_ordinary(text)
        assert tree.decode(ids) == text.encode()


def test_texts_decode_to_themselves(docs, rank_path):
    for row in byte_bpe.token_digests(docs, rank_path).collect():
        assert row.decoded_sha256 == hashlib.sha256((TEXTS[row.doc_id] or "").encode()).hexdigest()


def test_passages_in_different_documents(spark):
    passage = " ".join(" ".join(f"p{s}w{k}" for k in range(12)) + "." for s in range(5))
    texts = {1: f"Own words before {passage} and after.", 2: f"Quite another start\n{passage}", 3: LONG, 4: None, 5: "", 6: passage.split(".")[2] + "."}
    found = passages.repeated_passages(table(spark, texts)).collect()
    assert {(r.doc_id, r.first_doc_id, r.kept) for r in found} == {(1, 1, True), (2, 1, False)}
    assert len(found) == 2 and len({(r.first_word, r.n_words) for r in found}) == 1


def test_passages_in_texts_without_punctuation(spark):
    # Each passage of 51 to 81 words stands in two texts, at different places; text 99 and 199 repeat one word.
    own = lambda doc, n: " ".join(f"d{doc}w{k}" for k in range(n))
    copied = {k: " ".join(f"p{k}w{i}" for i in range(51 + k)) for k in range(31)}
    texts = {k: f"{own(k, k)} {p} {own(-k - 1, 40)}" for k, p in copied.items()}
    texts |= {100 + k: f"{own(100 + k, 60 - k)} {p}" for k, p in copied.items()}
    texts |= {99: "again " * 70, 199: f"{own(199, 5)} {'again ' * 60}", 300: own(300, 500)}
    found = {r.doc_id: r for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert set(found) == set(texts) - {300}
    assert (found[99].first_word, found[99].n_words) == (0, 70)
    for k in copied:
        for doc, start in ((k, k), (100 + k, 60 - k)):
            row = found[doc]
            assert row.first_doc_id == k and row.kept == (doc == k)
            # Similar paragraphs may differ by a few words at the passage's ends.
            assert start - 5 <= row.first_word < start + passages.BORDER_WORDS
            assert start + 51 + k - passages.EDGE_WORDS <= row.first_word + row.n_words <= start + 51 + k + 5


def test_copied_passages_with_a_changed_word(spark):
    text = [f"p{k}" for k in range(200)]
    changed = " ".join([*text[:100], "other", *text[101:]])
    found = passages.repeated_passages(table(spark, {1: " ".join(text), 2: changed})).collect()
    for doc in (1, 2):
        covered = {k for r in found if r.doc_id == doc for k in range(r.first_word, r.first_word + r.n_words)}
        assert len(covered) >= 200 - 2 * passages.EDGE_WORDS and {0, 199 - passages.SHINGLE_WORDS + 1} <= covered


def test_paragraphs_do_not_depend_on_the_texts_beside_them():
    texts = [LONG, "a b", None, "x y z " * 30, " ".join(f"w{k % 37}" for k in range(300))]
    cut = lambda some: [tuple(x.tolist() for x in passages.paragraphs(words([t]))) for t in some]
    together = words(texts)
    starts, ends = passages.paragraphs(together)
    for row, alone in enumerate(cut(texts)):
        own = (starts >= together.first[row]) & (starts < together.first[row + 1])
        assert ((starts[own] - together.first[row]).tolist(), (ends[own] - together.first[row]).tolist()) == alone


def test_languages_and_toxicity(spark):
    kinds = {"aa": "lorem ipsum dolor", "bb": "hjkw qzxv wrtk"}
    rows = [(k, f"{kinds[lang]} {k}" + (" scumword" if k % 4 < 2 else ""), lang, int(k % 4 < 2)) for k in range(400) for lang in [("aa", "bb")[k % 2]]]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "12 !? ½²Ⅷ")], "doc_id long, text string")
    model = languages.fit(labelled, labelled)
    found = {r.doc_id: r.lang_pred for r in languages.identify(labelled.select("doc_id", "text").union(odd), model).collect()}
    assert all(found[k] == lang for k, _, lang, _ in rows)
    assert {found[k] for k in (1000, 1001, 1002)} == {"und"}
    scores = toxicity.score(labelled.select("doc_id", "text").union(odd), toxicity.fit(labelled, labelled, model)).collect()
    scores = {r.doc_id: r.score for r in scores}
    right = sum((scores[k] >= toxicity.THRESHOLD) == bool(toxic) for k, _, _, toxic in rows)
    assert right >= 0.97 * len(rows)
    assert all(0 <= s <= 1 for s in scores.values()) and scores[1000] == scores[1001]


def test_models_learn_from_all_texts(spark):
    # Made-up texts: each class has eight words, of which the first few texts hold only some.
    kinds = [("aa", 1, "abcab"), ("bb", 1, "mnomn"), ("aa", 0, "xyzxy"), ("bb", 0, "tuvtu")]
    rows = [(k, f"{kinds[k % 4][2]}{'efghijkl'[k // 4 % 8] * 3}", *kinds[k % 4][:2]) for k in range(3200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").repartition(3, "doc_id")
    model = languages.fit(labelled, labelled, 1)
    assert all(model.predict(text)[0] == lang for _, text, lang, _ in rows[:32])
    scores = toxicity.fit(labelled, labelled, model, 1).score([text for _, text, _, _ in rows[:32]])
    assert [int(s >= toxicity.THRESHOLD) for s in scores] == [toxic for *_, toxic in rows[:32]]


def test_toxic_texts_to_learn_from_are_reduced_in_every_task(spark):
    known = spark.range(4000).select(F.col("id").alias("doc_id"), (F.col("id") % 10 == 0).cast("int").alias("toxic"))
    chosen = toxicity.smallest_hashes(known, [0, 1], 300)
    order = {k: [r.doc_id for r in known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id")).collect()] for k in (0, 1)}
    assert {(r.doc_id, r.toxic) for r in chosen.collect()} == {(doc, k) for k in (0, 1) for doc in order[k][:300]}


def test_texts_to_learn_languages_from_have_the_smallest_hashes(spark):
    known = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 30 == 0, "rare").otherwise("common").alias("lang"))
    chosen = {(r.doc_id, r.lang) for r in languages.smallest_hashes(known, 400).collect()}
    order = {k: [r.doc_id for r in known.where(F.col("lang") == k).orderBy(F.xxhash64("doc_id")).collect()] for k in ("rare", "common")}
    assert chosen == {(doc, k) for k in order for doc in order[k][:400]}


def test_language_model_ignores_held_out_texts(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.format_string("lorem ipsum %d", "id").alias("text"), F.lit("aa").alias("lang"))
    other = docs.withColumn("text", F.when(queries._held_out(), "hjkw qzxv").otherwise(F.col("text")))
    assert (queries._language_model(docs).idf == queries._language_model(other).idf).all()


def test_empty_tables(spark, rank_path):
    none = table(spark, {1: ""}).where("false").withColumn("lang", F.lit("aa")).withColumn("toxic", F.lit(1))
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(none).isEmpty()
    assert line_duplicates.drop_repeated_lines(none).isEmpty()
    assert contamination.contamination_report(none, benchmark).isEmpty()
    assert byte_bpe.token_digests(none, rank_path).isEmpty()
    assert passages.repeated_passages(none).isEmpty()
    model = languages.fit(none, none)
    assert languages.identify(none, model).isEmpty()
    assert toxicity.score(none, toxicity.fit(none, none, model)).isEmpty()


def test_buckets_need_no_other_minima():
    hashes, starts = np.random.default_rng(1).integers(0, 2**63, 300, dtype=np.uint64), np.arange(0, 300, 20)
    few = passages.BANDS.sketch(hashes, starts, for_buckets=True)
    assert few.shape == (15, passages.BANDS.rows * passages.BANDS.bands)
    assert (passages.BANDS.buckets(few) == passages.BANDS.buckets(passages.BANDS.sketch(hashes, starts))).all()
