"""Tests for the five pipeline stages on a synthetic corpus with spam, duplicates, contamination and PII."""

import pytest

import corpus_pipeline
from staymart.sources.scratch import materialize
from staymart.sources.tables import table_path
from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import make_edge_case_documents, generate_text, table

BENCHMARK_PASSAGE = generate_text(999, 30)
CLEAN_DOCS = [(n, generate_text(n + 20, 60 + 7 * n)) for n in range(80)]
LOW_QUALITY_DOCS = [(n, "BUY!! NOW!! " * (n - 90)) for n in range(100, 130)]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[3][1]),
    (201, CLEAN_DOCS[79][1].replace(". ", ".  ", 1)),
    CLEAN_DOCS[5],
]
CONTAMINATED_DOCS = [(300, f"{generate_text(300, 200)} {BENCHMARK_PASSAGE}")]
PII_DOCS = [(400, f"{generate_text(400, 400)} ann.lee@mail.example.com")]


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("planted"))
    labels = [(n, 1) for n, _ in CLEAN_DOCS[:60]] + [
        (n, 0) for n, _ in LOW_QUALITY_DOCS[:20]
    ]
    tables = {
        "documents": table(
            spark,
            CLEAN_DOCS
            + LOW_QUALITY_DOCS
            + DUPLICATE_DOCS
            + CONTAMINATED_DOCS
            + PII_DOCS,
        ),
        "labels": table(spark, labels, "doc_id long, quality int"),
        "benchmark": table(
            spark, [(1, BENCHMARK_PASSAGE)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))
    return data_dir


def test_each_stage_affects_only_its_target_documents(spark, planted_dir):
    docs_df = spark.read.parquet(table_path(planted_dir, "documents"))
    columns, stage_outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, planted_dir))
        assert docs_df.columns == columns
        stage_outputs.append(rows(docs_df.select("doc_id", "text")))
    assert_same_rows(
        stage_outputs[0], CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + PII_DOCS
    )
    assert_same_rows(stage_outputs[1], CLEAN_DOCS + CONTAMINATED_DOCS + PII_DOCS)
    assert_same_rows(stage_outputs[2], CLEAN_DOCS + PII_DOCS)
    assert (
        set(stage_outputs[2]) - set(stage_outputs[3]) == set(PII_DOCS)
        and "ann.lee" not in dict(stage_outputs[3])[400]
    )
    packed_rows = rows(corpus_pipeline.run(spark, planted_dir))
    assert {row[0] for row in packed_rows} == dict(stage_outputs[3]).keys()
    assert_same_rows(
        packed_rows, rows(corpus_pipeline.pack_sequences(spark, docs_df, planted_dir))
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, planted_dir, name, stage):
    actual = stage(
        spark, table(spark, make_edge_case_documents()), planted_dir
    ).collect()
    input_ids = {doc_id for doc_id, _ in make_edge_case_documents()}
    dropped_ids = {902, 903} if name == "near_duplicates" else set()
    assert {row.doc_id for row in actual} == input_ids - dropped_ids
    assert not stage(spark, table(spark, []), planted_dir).collect()
