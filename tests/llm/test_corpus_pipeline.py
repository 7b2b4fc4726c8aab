"""The stages over a stored table, each fed with what the one before kept."""

import os

import pytest

import corpus_pipeline
from quarry.llm.mixing import topic_of
from tests.helpers import data_dir


def test_every_stage_keeps_the_columns_and_only_rows_it_got(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder = data_dir()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before = {r[0] for r in docs.select("doc_id").collect()}
        docs, _ = corpus_pipeline.materialize(stage(spark, docs, folder), f"test-{name}")
        after = [r[0] for r in docs.select("doc_id").collect()]
        assert after and set(after) <= before and len(after) == len(set(after))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == corpus_pipeline.COLUMNS


@pytest.mark.parametrize("rows", [0, 6])
def test_stages_take_rows_with_nulls_and_empty_tables(spark, rows):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder = data_dir()
    schema = spark.read.parquet(f"{folder}/documents.parquet").select(*corpus_pipeline.COLUMNS).schema
    # Made up for the test: a null in every column, an empty text and a long one.
    made_up = [
        (None, "a text without an id", "en", "web", 20),
        (None, "a text without an id", "en", "web", 20),
        (1, None, None, None, None),
        (2, "", "en", "web", 0),
        (3, "one long text " * 20_000, None, "web", 280_000),
        (4, "reach me at a.b@example.org", "en", None, 27),
    ]
    docs = spark.createDataFrame(made_up[:rows], schema)
    for name, stage in corpus_pipeline.STAGES:
        kept, _ = corpus_pipeline.materialize(stage(spark, docs, folder), f"test-odd-{name}")
        ids = sorted(r["doc_id"] or 0 for r in kept.collect())
        if name in ("toxicity", "personal_data", "encoding"):
            assert ids == [0, 0, 1, 2, 3, 4][:rows]
        if name == "near_duplicates":  # texts without a word are alike
            assert ids == [0, 1, 3, 4][:rows]


def test_topics_are_the_same_after_masking(spark, monkeypatch):
    # Invented texts and contact data.
    texts = [
        "Licensed under terms, ask a.b@example.org",
        "write to a.b@example.org",
        "call +1 (555) 555-0100 | today",
        "a | b",
        "plain words",
    ]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    masked = corpus_pipeline.mask_personal(spark, docs, "")
    used = {}
    monkeypatch.setattr(corpus_pipeline, "mix_to_targets", lambda d, groups: used.update(groups) or d)
    corpus_pipeline.mix_sources(spark, masked, "")
    before = docs.orderBy("doc_id").select(topic_of(docs["text"])).collect()
    after = masked.orderBy("doc_id").select(used["topic"]).collect()
    assert [r[0] for r in after] == [r[0] for r in before] == ["licence", "contact", "contact", "table", "prose"]


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    # Made up for the test: copies with equal ids and without an id.
    texts = [(None, "one text"), (None, "one text"), (7, "another text"), (7, "another text"), (None, "another text"), (8, "a third")]
    rows = [(i, t, "en", "web", len(t)) for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, "one text"), (7, "another text"), (8, "a third")]
