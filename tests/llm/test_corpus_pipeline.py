"""The corpus pipeline's stages on small documents made up for the tests."""

import pytest

import corpus_pipeline
from keytrail.llm import near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(k, text, lang, "web", len(text or "")) for k, text, lang in rows], SCHEMA)


def test_documents_stay_when_none_names_its_language(spark):
    docs = documents(spark, [(1, "Some words.", None), (2, "Été", None), (3, None, None), (4, "", None), (5, "12 !?", None)])
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 2}


def test_documents_without_letters_have_no_language(spark):
    docs = documents(spark, [(k, f"words and words {k}", "aa") for k in range(20)] + [(20, "12 !?", "aa"), (21, None, None), (22, "Words", None)])
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {*range(20), 22}


def test_missing_languages_are_filled_in_by_the_model(spark):
    kinds = {"aa": "lorem ipsum dolor", "bb": "hjkw qzxv wrtk"}
    right = {k: ("aa", "bb")[k % 3 == 0] for k in range(120)}
    docs = documents(spark, [(k, f"{kinds[lang]} {k}", None if k % 5 == 0 else lang) for k, lang in right.items()])
    found = corpus_pipeline.known_language(spark, docs, "")
    assert found.columns == docs.columns
    assert {r.doc_id: r.lang for r in found.collect()} == right


@pytest.fixture()
def odd_ids(spark):
    """Documents 1 and 2, of which 2 stands in three rows, and two different ones without an id."""
    text = lambda k: "\n".join(f"line {k} {n} with some words of its own" for n in range(9))
    return documents(spark, [(1, text(1), "aa"), *[(2, text(2), None)] * 3, (None, text(3), "aa"), (None, text(4), None)])


def test_repeated_rows_and_null_ids_in_all_stages(spark, odd_ids, tmp_path):
    odd_ids.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(found) == len({r.doc_id for r in found}) == len({r.decoded_sha256 for r in found}) == 4
    assert {1, 2} < {r.doc_id for r in found} and all(r.doc_id > 0 for r in found)


def test_near_duplicates_of_repeated_rows_and_null_ids(odd_ids):
    found = near_duplicates.near_duplicates(odd_ids).collect()
    assert sorted((r.doc_id or 0, r.n_shingles > 0, r.kept) for r in found) == [
        (0, False, True), (0, False, True), (1, True, True), *[(2, True, True)] * 3,
    ]
