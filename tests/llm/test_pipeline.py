"""Tests for the corpus pipeline. The corpus, toxic term and email address are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from reelkin.workspace import materialize
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)

CLEAN_DOCS = {n: generate_text(n, 150) for n in range(100)}
LOW_QUALITY_DOCS = {
    n: generate_text(n, 100).replace(" ", "### ") for n in range(100, 130)
}
TOXIC_DOCS = {n: generate_text(n, 150) + " you grubnort" for n in range(130, 160)}
BENCHMARK_QUESTION = generate_text("question", 25)
ORIGINAL_TEXT = generate_text("original", 5_000)
INJECTED_DOCS = {
    200: CLEAN_DOCS[3],
    201: ORIGINAL_TEXT,
    202: ORIGINAL_TEXT + " ther",
    203: f"{generate_text(203, 80)} {BENCHMARK_QUESTION} {generate_text(204, 80)}",
    205: f"{generate_text(205, 80)} me@example.com {generate_text(206, 80)}",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | TOXIC_DOCS
    labels = [
        (n, int(n not in LOW_QUALITY_DOCS), int(n in TOXIC_DOCS))
        for n in texts
        if n % 3
    ]
    tables = {
        "documents": documents(spark, (texts | INJECTED_DOCS).items()),
        "labels": table(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": table(
            spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_filters_masks_and_packs_documents(
    spark, corpus_dir, library_tokenizer
):
    ids = {}
    for chunk in sorted(corpus_pipeline.run(spark, corpus_dir).collect()):
        ids.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    texts = {n: library_tokenizer.decode(tokens[:-1]) for n, tokens in ids.items()}
    masked = texts.pop(205)
    assert "<EMAIL>" in masked and "example.com" not in masked
    assert texts == CLEAN_DOCS | {201: ORIGINAL_TEXT}


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_filter_stages_preserve_schema(spark, corpus_dir, rows):
    docs = add_conflicting_columns(documents(spark, rows))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered_df = materialize(stage(spark, docs, corpus_dir))
        assert filtered_df.dtypes == docs.dtypes
        assert bool(rows) <= filtered_df.count() <= len(rows)
    assert pack(spark, docs, corpus_dir).where("start = 0").count() == len(rows)
