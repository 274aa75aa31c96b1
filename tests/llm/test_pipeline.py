"""The stages from raw documents to packed sequences, on rows with missing and repeated ids."""

from collections import Counter

import corpus_pipeline
from catalog_history.llm.storage import stored

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def after(spark, docs, last):
    """The result of every stage up to ``last``, by the stage's name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = stored(stage(spark, docs, ""), name)
        if name == last:
            return results


def test_rows_without_a_unique_id_are_deduplicated_and_mixed_one_by_one(spark):
    # Invented texts: copies under one id, copies without id, and different texts without id.
    texts = [(7, "the same words under one id again")] * 4 + [(None, "a text that came without any id")] * 4
    texts += [(None, f"number {word} of the other texts without id") for word in ("one", "two", "three", "four")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts], DOCUMENTS)
    found = after(spark, docs, "packing")
    assert Counter((r.doc_id, r.text) for r in found["near_duplicates"].collect()) == Counter(set(texts))
    mixed = Counter((r.doc_id, r.text) for r in found["source_mix"].collect())
    assert set(mixed) == set(texts) and set(mixed.values()) == {1, 2}
    assert Counter(r.doc_id for r in found["packing"].collect()) == Counter(i for i, _ in mixed.elements())


def test_documents_stay_when_no_language_can_be_learned(spark):
    texts = ["some words", "élan", "文字", "123 456", " ", "", None]
    docs = spark.createDataFrame([(i, t, None, "web", 0) for i, t in enumerate(texts)], DOCUMENTS)
    found = after(spark, docs, "language")["language"].collect()
    assert {r.doc_id: r.lang for r in found} == {0: None, 1: None, 2: None}


def test_own_columns_of_the_input_come_through(spark):
    own = {"score": 0.25, "lang_pred": "mine", "copies": 7, "row_id": "r", "pack_group": 3, "key": None}
    texts = [f"number {word} of the texts with columns of their own" for word in ("one", "two", "three", "four")]
    rows = [(i, t, "en", "web", len(t), *own.values()) for i, t in enumerate(texts)]
    columns = DOCUMENTS + ", score double, lang_pred string, copies int, row_id string, pack_group int, key string"
    for name, docs in after(spark, spark.createDataFrame(rows, columns), "packing").items():
        if name != "packing":
            assert docs.count() >= 4 and {tuple(r[c] for c in own) for r in docs.collect()} == {tuple(own.values())}


def test_a_language_with_few_documents_is_still_told(spark):
    from catalog_history.llm import language

    # Invented sentences: many in two languages and ten in a third.
    rows = [(i, f"the thing that was {i} and then", "en") for i in range(400)] + [(1000 + i, f"das nicht {i} und der die", "de") for i in range(400)]
    rows += [(2000 + i, f"minun talossa {i} on kissa", "fi") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.fit(docs, terms=200).predict("kissa on talossa")[0] == "fi"
