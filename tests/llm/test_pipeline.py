"""The stages from raw documents to packed sequences, on small rows made up for the tests."""

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(start, count, space=" "):
    return space.join(f"w{i}" for i in range(start, start + count))


@pytest.fixture(scope="module")
def docs(spark):
    passage = words(900, 60)
    texts = [words(0, 50), words(0, 50), f"One\n\ntwo  three\n{passage}\nfour\n\nfive", f"{words(2000, 90)} {passage}", None, "", "short text"]
    return spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def test_one_of_each_group_of_near_duplicates_stays(spark, docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4, 5, 6]


def test_cut_texts_keep_their_line_breaks(spark, docs):
    kept = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert kept.columns == docs.columns
    found = {r.doc_id: r for r in kept.collect()}
    assert found[2].text == "One\n\ntwo  three\nfour\n\nfive" and found[2].n_chars == len(found[2].text)
    assert found[3].text == words(2000, 90)
    assert (found[4].text, found[5].text, found[6].text) == (None, "", "short text")


def test_mixed_documents_keep_their_columns(spark, docs):
    mixed = corpus_pipeline.mix_by_source(spark, docs, "")
    assert mixed.columns == docs.columns
    assert set(mixed.collect()) <= set(docs.collect())


def test_all_stages_end_in_sequences(spark, data_dir):
    packed = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001")).collect()
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        ends[r.sequence_id] = r.offset + r.length
    assert ends and max(ends.values()) <= 1024
