"""Test each pipeline stage on the sample corpus plus injected synthetic documents."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import assert_rows_equal, create_df, collect_rows
from tests.llm.samples import DOCS_SCHEMA, corpus, make_edge_case_rows, generate_text
from trackatlas.sources.scratch import OUTPUT_FOLDER_SETTING

TOXIC, COPY, ORIGINAL, NEAR_COPY, CLEAN = range(5000, 5005)
INJECTED_DOCS = [
    (TOXIC, f"{generate_text(1, 80)} 1d10t and m o r o n {generate_text(2, 80)}"),
    (COPY, generate_text(3, 200)),
    (NEAR_COPY, f"{generate_text(3, 200)} with a new ending"),
    (ORIGINAL, generate_text(3, 200)),
    (CLEAN, generate_text(4, 200)),
]


@pytest.fixture
def run_on(spark, data_dir, tmp_path):
    """Provide a function that runs the pipeline on ``docs`` and returns each stage's output."""

    def run_pipeline(docs):
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        (tmp_path / "labels.parquet").symlink_to(f"{data_dir}/labels.parquet")
        session = spark.newSession()
        session.conf.set(OUTPUT_FOLDER_SETTING, f"{tmp_path}/kept")
        result_df = corpus_pipeline.run(session, str(tmp_path))
        [output_dir] = tmp_path.glob("kept/corpus-*")
        stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
        return [
            *(spark.read.parquet(f"{output_dir}/{name}") for name in stage_names),
            result_df,
        ]

    return run_pipeline


def test_each_stage_processes_previous_stage_output(spark, run_on, documents):
    sample_rows = [
        (row["doc_id"], row["text"], row["lang"], row["source"]) for row in documents
    ]
    docs = corpus(spark, sample_rows + INJECTED_DOCS + make_edge_case_rows())
    non_toxic_df, exact_deduped_df, near_deduped_df, mixed_df, encoded_df = run_on(docs)
    assert all(
        df.dtypes == docs.dtypes
        for df in (non_toxic_df, exact_deduped_df, near_deduped_df, mixed_df)
    )

    for num_dropped, df in enumerate(
        (non_toxic_df, exact_deduped_df, near_deduped_df), start=1
    ):
        injected_df = df.where(f"doc_id BETWEEN {TOXIC} AND {CLEAN}").select(
            "doc_id", "text"
        )
        assert_rows_equal(injected_df, INJECTED_DOCS[num_dropped:])
    assert non_toxic_df.count() > 0.85 * len(sample_rows)
    assert (
        exact_deduped_df.count()
        == non_toxic_df.selectExpr("coalesce(text, '')").distinct().count()
    )

    input_counts, mixed_counts = (
        Counter(collect_rows(df.select("doc_id", "text")))
        for df in (near_deduped_df, mixed_df)
    )
    assert (
        set(input_counts.values()) == {1} and mixed_counts.keys() < input_counts.keys()
    )
    assert 1 < max(mixed_counts.values()) <= 3
    assert_rows_equal(
        encoded_df.where("round_trip").select("doc_id"),
        collect_rows(mixed_df.select("doc_id")),
    )


def test_handles_empty_corpus(spark, run_on):
    assert all(df.isEmpty() for df in run_on(create_df(spark, DOCS_SCHEMA, [])))
