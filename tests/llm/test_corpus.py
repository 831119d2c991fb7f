"""Stages of the corpus pipeline on small tables. All texts are made up."""

import random

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, n_chars bigint"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 8))) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, text, None, 0) for i, text in rows], DOCS)


def test_ids_with_several_texts_keep_one_row_of_each_family(spark):
    a, b, c = words(1, 60), words(2, 60), words(3, 60)
    near = f"{b} end"
    docs = frame(spark, [(3, a), (7, a), (7, b), (7, b), (9, near), (8, c), (8, c), (None, a)])
    found = corpus_pipeline.one_of_each_family(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(3, a), (7, b), (8, c), (None, a)], key=str)
    links = corpus_pipeline.near_duplicates.near_duplicates(docs).select("doc_id", "component_id", "kept").collect()
    expected = [(3, 3, True), (7, 3, False), (7, 7, True), (7, 7, True), (9, 7, False), (8, 8, True), (8, 8, True), (None, None, True)]
    assert sorted(map(tuple, links), key=str) == sorted(expected, key=str)


def test_passages_are_cut_from_each_text_of_an_id(spark):
    a, b, shared = words(4, 40), words(5, 40), words(6, 40)
    docs = frame(spark, [(1, shared), (2, a), (2, b + shared)])
    found = corpus_pipeline.without_repeated_passages(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.select("doc_id", "text").collect())) == sorted([(1, shared), (2, a), (2, b)])


def test_unlabelled_documents_with_letters_stay(spark):
    docs = frame(spark, [(1, words(7, 20)), (2, "12 ½ !"), (3, None), (4, ""), (5, "漢字")])
    found = corpus_pipeline.known_languages(spark, docs, "").select("doc_id").collect()
    assert sorted(r.doc_id for r in found) == [1, 5]
