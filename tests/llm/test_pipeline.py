import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hooplake.scratch import materialize
from hooplake.sources.lake import lake_write
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.llm.test_packing import ids_of
from tests.support import assert_rows, make_df, tuples

TEXT_GENERATOR = TextGenerator(11)
CLEAN_DOCS = {doc_id: TEXT_GENERATOR.text(120, vocabulary=900) for doc_id in range(40)}
QUESTION = TEXT_GENERATOR.text(20, vocabulary=900)
FRESH_LINE = TEXT_GENERATOR.text(60, vocabulary=900)
# Synthetic low-quality, duplicate and benchmark-contaminated documents.
LOW_QUALITY_DOCS = {
    doc_id: TEXT_GENERATOR.text(50).upper().replace(" ", "!! ")
    for doc_id in range(100, 106)
}
FAULTY_DOCS = {
    200: CLEAN_DOCS[0],
    201: f"{CLEAN_DOCS[1]}\n{FRESH_LINE}",
    202: CLEAN_DOCS[2][:200] + CLEAN_DOCS[2][200:].replace(" ", "\n", 1),
    203: f"{TEXT_GENERATOR.text(80, vocabulary=900)} {QUESTION}",
}


@pytest.fixture(scope="module")
def corpus_lake(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = documents(spark, (CLEAN_DOCS | LOW_QUALITY_DOCS | FAULTY_DOCS).items())
    lake_write(
        docs.withColumn("n_chars", F.length("text").cast("long")), root, "documents"
    )
    labels = [
        (doc_id, int(doc_id not in LOW_QUALITY_DOCS), 0)
        for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS | FAULTY_DOCS
    ]
    lake_write(
        make_df(spark, labels, "doc_id long, quality int, toxic int"), root, "labels"
    )
    lake_write(
        make_df(spark, [(1, QUESTION)], "item_id long, text string"), root, "benchmark"
    )
    return root


def test_each_stage_removes_expected_documents(spark, corpus_lake):
    docs = spark.read.parquet(f"{corpus_lake}/documents.parquet")
    for (_, stage), expected_removed_ids in zip(
        corpus_pipeline.STAGES, [set(LOW_QUALITY_DOCS), {200}, {202}, {203}]
    ):
        result = materialize(stage(spark, docs, corpus_lake))
        assert result.dtypes == docs.dtypes
        assert {row.doc_id for row in docs.collect()} - {
            row.doc_id for row in result.collect()
        } == expected_removed_ids
        docs = result
    assert_rows(
        docs,
        [
            (doc_id, text, len(text))
            for doc_id, text in (CLEAN_DOCS | {201: FRESH_LINE}).items()
        ],
    )


def test_pipeline_packs_retained_documents(spark, corpus_lake):
    packed = corpus_pipeline.run(spark, corpus_lake).groupBy("doc_id").sum("length")
    assert_rows(
        packed,
        [
            (doc_id, len(ids_of(text)) + 1)
            for doc_id, text in (CLEAN_DOCS | {201: FRESH_LINE}).items()
        ],
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_handle_edge_case_rows_and_empty_input(spark, corpus_lake, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, CLEAN_DOCS[0]),
        (30, CLEAN_DOCS[1]),
        (30, CLEAN_DOCS[1]),
        (31, TextGenerator(12).text(200_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "removed_lines", F.lit(None).cast("int")
    )
    result = stage(spark, docs, corpus_lake)
    assert {None, 30, 31} <= {doc_id for (doc_id,) in tuples(result.select("doc_id"))}
    assert stage is corpus_pipeline.pack or (
        result.dtypes == docs.dtypes and preserves_conflicting_columns(result)
    )
    assert stage(spark, docs.limit(0), corpus_lake).count() == 0
