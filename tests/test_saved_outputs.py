"""Test that queries save their artifacts to the requested location and reuse them on later calls."""

import pytest

from docferry.queries import discovery, estimates
from tests.support.services import read_files_recursively
from tests.support.tables import bag


@pytest.mark.parametrize(
    "query", [estimates.approx_new_file_screen, estimates.predict_file_types]
)
def test_subsequent_calls_reuse_saved_artifacts(
    spark, sample_dir, odd_dir, tmp_path, query
):
    location = str(tmp_path / "saved")
    first_result = bag(query(spark, sample_dir, location=location))
    saved_files = read_files_recursively(tmp_path)
    assert (
        saved_files and bag(query(spark, sample_dir, location=location)) == first_result
    )
    assert bag(query(spark, odd_dir, location=location)) != bag(query(spark, odd_dir))
    assert read_files_recursively(tmp_path) == saved_files


def test_bad_pages_and_typed_records_are_written_to_the_given_location(
    spark, odd_dir, tmp_path
):
    discovery.scan_listing_pages(spark, odd_dir, str(tmp_path))
    discovery.normalize_listing(spark, odd_dir, str(tmp_path))
    assert not spark.read.parquet(f"{tmp_path}/bad_pages").isEmpty()
    for item_type in ("file", "folder"):
        assert set(
            bag(spark.read.parquet(f"{tmp_path}/{item_type}_records"), "type")
        ) == {(item_type,)}
