"""Tests that the pipeline removes injected defects and leaves clean documents unchanged."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chargelake.operators.frames import create_literal_df
from chargelake.sources.scratch import stored
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)


def make_full_documents(spark, texts, ids=None):
    metadata_columns = {"lang": F.lit(None).cast("string"), "source": F.lit("web")}
    docs = documents(spark, texts, ids).withColumns(metadata_columns)
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def write_labels(spark, data_dir, rows) -> str:
    labels = create_literal_df(spark, rows, "doc_id long, quality int")
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_its_target_defects(spark, tmp_path):
    # All texts are synthetic; the first ten are deliberately low quality.
    texts = [generate_text(seed, 80).upper().replace(" ", "!! ") for seed in range(10)]
    texts += [
        generate_text(seed, 4_000 if seed == 10 else 5 * seed) for seed in range(10, 40)
    ]
    boilerplate = "This notice stands on many pages."
    passage = generate_text(90, 51)
    texts += [
        f"{generate_text(40, 90)}\n{boilerplate}",
        f"{generate_text(41, 90)}\n{boilerplate[:-1]}!",
        texts[11],
    ]
    texts += [f"{texts[10]} And some more."]
    texts += [
        f"{generate_text(seed, 90)}{separator}{passage}"
        for seed, separator in [(44, "a"), (45, "b")]
    ]
    data_dir = write_labels(
        spark, tmp_path, [(doc_id, int(doc_id >= 10)) for doc_id in range(0, 40, 2)]
    )
    docs, expected = make_full_documents(spark, texts), dict(enumerate(texts))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    changes_by_stage = [
        dict.fromkeys(range(10)),
        {41: generate_text(41, 90), 42: None},
        {43: None},
        {44: f"{generate_text(44, 90)}a", 45: f"{generate_text(45, 90)}b"},
    ]
    for (name, stage), changes in zip(corpus_pipeline.STAGES, changes_by_stage):
        result = stored(stage(spark, docs, data_dir), name)
        expected = {
            doc_id: text for doc_id, text in (expected | changes).items() if text
        }
        assert result.dtypes == docs.dtypes
        expected_rows = [
            (doc_id, text, None, "web", len(text)) for doc_id, text in expected.items()
        ]
        assert_same_rows(result, expected_rows)
        docs = result

    packed_df = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    assert_same_rows(corpus_pipeline.run(spark, data_dir), collect_tuples(packed_df))


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2], ids=["empty", "odd"])
def test_all_stages_handle_edge_cases_and_extra_columns(spark, tmp_path, texts):
    ids = [i % len(EDGE_CASE_TEXTS) or None for i in range(len(texts))]
    docs = make_full_documents(spark, texts, ids)
    data_dir = write_labels(spark, tmp_path, [])
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs = stored(stage(spark, with_colliding_columns(docs), data_dir), name)
    assert_same_rows(
        docs.select("doc_id"), [(doc_id,) for doc_id in (1, 4, 5, 6, 7, 8) if texts]
    )
