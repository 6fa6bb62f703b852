import pytest

import corpus_pipeline
from tests.llm.support import documents, make_edge_case_rows, make_random_text
from tests.support.tables import bag

# The toxic words and the password are synthetic test data.
CLEAN_DOCS = [(doc_id, make_random_text(doc_id, 40)) for doc_id in range(1, 80)]
TOXIC_DOCS = [
    (doc_id, f"{make_random_text(doc_id, 30)} zorbax wabbac")
    for doc_id in range(100, 125)
]
DUPLICATE_DOCS = [(200, CLEAN_DOCS[0][1]), (201, f"{CLEAN_DOCS[1][1]} more")]
BENCHMARK_PASSAGE = make_random_text(300, 20)
CONTAMINATED_DOCS = [(301, f"{make_random_text(301, 50)} {BENCHMARK_PASSAGE}")]
DOCS_WITH_SECRETS = [(400, "Log in with password=opensesame now")]


def write_inputs(spark, input_dir, rows):
    documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_PASSAGE)], "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    labels = [
        (doc_id, int(doc_id >= 100)) for doc_id, _ in CLEAN_DOCS[:70] + TOXIC_DOCS[:20]
    ]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    edge_case_rows = make_edge_case_rows()
    write_inputs(
        spark,
        tmp_path,
        CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + DOCS_WITH_SECRETS
        + edge_case_rows,
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    # The empty text is treated as a duplicate of the null text.
    retained_rows = CLEAN_DOCS + list(set(edge_case_rows) - {edge_case_rows[1]})
    expected_by_stage = {
        "toxicity": CLEAN_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + DOCS_WITH_SECRETS
        + edge_case_rows,
        "near_duplicates": retained_rows + CONTAMINATED_DOCS + DOCS_WITH_SECRETS,
        "decontamination": retained_rows + DOCS_WITH_SECRETS,
        "secrets": [*retained_rows, (400, "Log in with password=[REDACTED] now")],
    }
    for stage, rows in expected_by_stage.items():
        actual_df = spark.read.parquet(str(tmp_path / "out" / stage))
        expected_df = documents(spark, rows)
        assert actual_df.columns == expected_df.columns and bag(actual_df) == bag(
            expected_df
        ), stage
    assert bag(packed_df.filter("piece = 0"), "doc_id") == bag(expected_df, "doc_id")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, sample_dir, name, stage):
    assert stage(spark, documents(spark, []), sample_dir).isEmpty()
