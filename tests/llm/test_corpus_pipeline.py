"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    replace_words,
    make_edge_case_documents,
    generate_text,
)

BENCHMARK_ITEM = generate_text("benchmark item", 30)
SHARED_PASSAGE = generate_text("shared passage", 70)
TEXTS = {
    1: generate_text("clean", 300),
    2: "too short",
    3: generate_text("clean", 300),
    4: replace_words(generate_text("clean", 300), 0, 2),
    5: f"{generate_text('first', 100)}\n{SHARED_PASSAGE}",
    6: f"{SHARED_PASSAGE}\n{generate_text('second', 100)}",
    7: SHARED_PASSAGE,
    8: f"{generate_text('leaky', 60)} {BENCHMARK_ITEM} {generate_text('end', 20)}",
    9: generate_text("long", 3000),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in TEXTS.items()]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    benchmark = spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes = docs.dtypes
    doc_ids_by_stage = []
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.dtypes == expected_dtypes
        rows = collect_by_id(docs)
        docs = spark.createDataFrame(rows.values(), docs.schema)
        doc_ids_by_stage.append(sorted(rows))
    assert doc_ids_by_stage == [
        [1, 3, 4, 5, 6, 7, 8, 9],
        [1, 5, 6, 7, 8, 9],
        [1, 5, 6, 8, 9],
        [1, 5, 6, 9],
    ]
    assert [rows[doc_id].text for doc_id in (1, 5, 6)] == [
        TEXTS[1],
        TEXTS[5],
        generate_text("second", 100),
    ]
    assert all(row.n_chars == len(row.text) for row in rows.values())

    chunks = sorted(row[:5] for row in run(spark, folder).collect())
    assert chunks == sorted(
        row[:5] for row in STAGES[-1][1](spark, docs, folder).collect()
    )
    assert {chunk[0] for chunk in chunks} == {1, 5, 6, 9} and len(chunks) > 4


@pytest.mark.parametrize("name, stage", STAGES, ids=[name for name, _ in STAGES])
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    docs = make_edge_case_documents(spark)
    result_df = stage(spark, docs, folder)
    rows = result_df.collect()
    assert {7, 8, None} <= {row.doc_id for row in rows}
    if name != "packing":
        assert result_df.dtypes == docs.dtypes and {row[5:] for row in rows} == {
            tuple(CONFLICTING_COLUMNS)
        }
    assert stage(spark, make_edge_case_documents(spark, []), folder).count() == 0
