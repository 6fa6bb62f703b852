"""Compare each query with its DuckDB reference SQL on realistic and edge-case datasets."""

import sys

import pytest

from docferry.cli import available_queries
from docferry.queries import streams
from docferry.runtime import run_concurrently
from tests.support.tables import assert_matches_sql

QUERIES = available_queries()
STATEMENTS = {
    name: vars(sys.modules[query.__module__]).get(f"{name.upper()}_SQL")
    for name, query in QUERIES.items()
}
STATEMENTS["stream_sync"] = streams.THREE_NIGHTS_SYNC_SQL


@pytest.mark.parametrize(
    "name", [name for name, statement in STATEMENTS.items() if statement]
)
def test_query_matches_reference_sql(spark, sample_dir, odd_dir, name):
    def assert_results_match(data_dir):
        assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)

    run_concurrently(
        spark,
        lambda: assert_results_match(sample_dir),
        lambda: assert_results_match(odd_dir),
    )


def test_only_separately_tested_queries_lack_reference_sql():
    assert {name for name, statement in STATEMENTS.items() if not statement} == {
        "approx_enqueue_delay",
        "approx_hot_folders",
        "approx_listing_census",
        "approx_new_file_screen",
        "approx_size_quantiles",
        "detect_further_formats",
        "detect_intake_anomalies",
        "predict_file_types",
    }
