"""Test approximations against exact results, and models against held-out data or synthetic ground truth."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from docferry.estimates import anomalies, file_types, regressions, sketches
from docferry.estimates.membership import BloomFilter
from docferry.queries import estimates
from docferry.schemas import (
    ACCOUNTS,
    DOC_REGISTRY,
    FILE_MANIFEST,
    SOURCE_ITEMS,
    TRANSFER_CALLS,
)
from tests.support.tables import (
    RUN_TIME,
    bag,
    create_dataframe,
    collect_as_dict,
    read_rows,
)


def assert_quantiles(estimated, values_by_group):
    assert estimated.keys() == values_by_group.keys()
    for group, (count, *quantiles) in estimated.items():
        values = np.array(values_by_group[group])
        assert count == len(values)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in values
            assert (values < quantile).mean() <= probability + 0.01
            assert (values <= quantile).mean() >= probability - 0.01


def assert_listing_counts(counts_df, listing_rows):
    cumulative_ids = set()
    estimated = collect_as_dict(
        counts_df,
        "listed_at",
        "sightings",
        "files",
        "occupied_folders",
        "files_to_date",
    )
    assert estimated.keys() == {row["listed_at"] for row in listing_rows}
    for listed_at, (count, *distinct_counts) in sorted(estimated.items()):
        file_rows = [
            row
            for row in listing_rows
            if row["listed_at"] == listed_at and row["type"] == "file"
        ]
        cumulative_ids |= (file_ids := {row["item_id"] for row in file_rows})
        assert count == len(file_rows)
        exact_counts = [
            len(file_ids),
            len({row["parent_id"] for row in file_rows}),
            len(cumulative_ids),
        ]
        assert distinct_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def assert_hot_folders(hot_folders_df, listing_rows):
    exact_counts = Counter(row["parent_id"] for row in listing_rows)
    total = len(listing_rows)
    estimated = collect_as_dict(hot_folders_df, "parent_id", "sightings")
    assert {
        folder_id for folder_id, count in exact_counts.items() if count >= 0.002 * total
    } <= estimated.keys()
    for folder_id, count in estimated.items():
        assert exact_counts[folder_id] >= 0.001 * total
        assert count == pytest.approx(
            exact_counts[folder_id], abs=max(0.001 * total, 1)
        )


def test_size_quantiles(spark, data_dir):
    sizes = defaultdict(list)
    for file in read_rows(data_dir, FILE_MANIFEST):
        if file["size_bytes"] is not None:
            sizes[file["content_type"]].append(file["size_bytes"])
    result_df = estimates.approx_size_quantiles(spark, data_dir)
    assert_quantiles(
        collect_as_dict(result_df, "content_type", "files", "p50", "p90", "p99"), sizes
    )
    assert collect_as_dict(result_df, "content_type", "max_bytes") == {
        content_type: max(values) for content_type, values in sizes.items()
    }


def test_enqueue_delay_quantiles(spark, data_dir):
    exported_at_by_id = {
        file["document_id"]: file["exported_at"]
        for file in read_rows(data_dir, FILE_MANIFEST)
    }
    delays = defaultdict(list)
    for document in read_rows(data_dir, DOC_REGISTRY):
        start = exported_at_by_id.get(document["document_id"])
        end = document["enqueued_at"]
        if start and end and end >= start:
            delays[start.date().replace(day=1)].append(
                (end - start) // timedelta(seconds=1)
            )
    result_df = estimates.approx_enqueue_delay(spark, data_dir)
    assert_quantiles(
        collect_as_dict(result_df, "month", "documents", "p50", "p90", "p99"), delays
    )


def test_approx_listing_counts_and_hot_folders(spark, data_dir):
    listing_rows = read_rows(data_dir, SOURCE_ITEMS)
    assert_listing_counts(
        estimates.approx_listing_census(spark, data_dir), listing_rows
    )
    assert_hot_folders(estimates.approx_hot_folders(spark, data_dir), listing_rows)


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    items_df = spark.range(300_000, numPartitions=7).selectExpr(
        "'file' AS type",
        "string(id % 170000) AS item_id",
        "string(if(id % 3 = 0, -1, if(id % 10 = 1, int(sqrt(id % 1000)), id + 100))) AS parent_id",
        "timestamp_seconds(id div 100000) AS listed_at",
    )
    listing_rows = items_df.toArrow().to_pylist()
    assert_listing_counts(sketches.listing_census(items_df), listing_rows)
    assert_hot_folders(sketches.hot_folders(items_df), listing_rows)


def test_new_file_screen_has_no_false_negatives(spark, data_dir):
    known_ids = {file["document_id"] for file in read_rows(data_dir, FILE_MANIFEST)}
    listed_ids = {
        item["item_id"]
        for item in read_rows(data_dir, SOURCE_ITEMS)
        if item["type"] == "file"
    }
    maybe_known = collect_as_dict(
        estimates.approx_new_file_screen(spark, data_dir), "item_id", "maybe_known"
    )
    assert maybe_known.keys() == listed_ids
    assert all(maybe_known[id_] for id_ in listed_ids & known_ids)
    assert sum(maybe_known[id_] for id_ in listed_ids - known_ids) <= max(
        0.02 * len(listed_ids - known_ids), 3
    )


@pytest.mark.parametrize("members", [0, 30, 200_000])
def test_saved_bloom_filter_is_compact_with_low_false_positive_rate(
    spark, tmp_path, members
):
    path = tmp_path / "summary"
    BloomFilter.build(
        spark.range(members).selectExpr("string(id) AS key"), "key", str(path)
    )
    assert sum(part.stat().st_size for part in path.iterdir()) <= 4 * members + 4000
    probes_df = spark.range(members + 50_000).selectExpr("id", "string(id) AS key")
    confusion_matrix = bag(
        BloomFilter.load(spark, str(path)).screen(probes_df, "key"),
        f"id < {members}",
        "maybe_known",
    )
    assert confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= 50


def test_file_type_accuracy_is_comparable_to_extension_baseline(spark, data_dir):
    def get_extension(file):
        return (
            file["filename"].rpartition(".")[2].lower()
            if "." in file["filename"]
            else ""
        )

    files = read_rows(data_dir, FILE_MANIFEST)
    labelled = [
        file for file in files if file["processed"] and file["content_type"] is not None
    ]
    training = [
        file for file in labelled if file["exported_at"] < estimates.TRAINING_CUTOFF
    ]
    held_out = [
        file for file in labelled if file["exported_at"] >= estimates.TRAINING_CUTOFF
    ]
    label_counts = defaultdict(Counter)
    for file in training:
        for extension in (get_extension(file), None):
            label_counts[extension][file["content_type"]] += 1
    majority_labels = {
        extension: max(sorted(counts), key=counts.get)
        for extension, counts in label_counts.items()
    }
    baseline = np.mean(
        [
            majority_labels.get(get_extension(file), majority_labels[None])
            == file["content_type"]
            for file in held_out
        ]
    )

    predictions = collect_as_dict(
        estimates.predict_file_types(spark, data_dir),
        "document_id",
        "predicted_type",
        "confidence",
    )
    assert len(predictions) == len(files) - len(training)
    assert all(
        label in label_counts[None] and 0 <= confidence <= 1
        for label, confidence in predictions.values()
    )
    assert (
        np.mean(
            [
                predictions[file["document_id"]][0] == file["content_type"]
                for file in held_out
            ]
        )
        >= baseline - 0.05
    )


def test_saved_file_type_model_uses_name_and_size_when_extension_is_uninformative(
    spark, tmp_path
):
    cases = [
        ("IMG_1", 900, "image/png"),
        ("memo", 900, "application/pdf"),
        ("memo", 3, "text/plain"),
    ]
    examples = [
        {"filename": name, "size_bytes": size, "content_type": label}
        for name, size, label in cases
    ]
    file_types.FileTypeModel.train(
        create_dataframe(spark, FILE_MANIFEST, examples * 25), str(tmp_path / "model")
    )
    test_df = create_dataframe(
        spark,
        FILE_MANIFEST,
        [*examples, {"filename": "a.new", "content_type": "application/pdf"}],
    )
    predictions_df = file_types.FileTypeModel.load(
        spark, str(tmp_path / "model")
    ).predict(test_df)
    assert bag(predictions_df, "predicted_type = content_type") == Counter({(True,): 4})
    assert (
        file_types.FileTypeModel.train(test_df.limit(0), str(tmp_path / "blank"))
        .predict(test_df)
        .isEmpty()
    )


def staged(days_ago, count, customer="Acme", content_type="application/pdf"):
    exported_at = RUN_TIME - timedelta(days=days_ago)
    return [
        {
            "folder_path": f"Clients/{customer}",
            "content_type": content_type,
            "exported_at": exported_at,
        }
    ] * count


def test_forecast_matches_least_squares_fit_clipped_at_zero(spark):
    rng = random.Random(4)
    counts = [
        max(40 - day - 9 * (day % 7 > 4) + rng.randrange(-6, 6), 0) for day in range(30)
    ] + [1]
    files = staged(31, 500) + [
        file for day, count in enumerate(counts) for file in staged(30 - day, count)
    ]
    design_matrix = np.array(
        [[day, *(day % 7 == weekday for weekday in range(7))] for day in range(45)],
        dtype=float,
    )
    predictions = design_matrix[31:] @ np.linalg.lstsq(design_matrix[:31], counts)[0]
    expected = {
        RUN_TIME.date() + timedelta(days=days_ahead): max(value, 0)
        for days_ahead, value in enumerate(predictions, start=1)
    }
    assert min(predictions) < 0
    forecast_df = regressions.forecast_ingestion(
        create_dataframe(spark, FILE_MANIFEST, files)
    )
    assert collect_as_dict(forecast_df, "day", "expected_files") == pytest.approx(
        expected
    )


@pytest.mark.parametrize(("history_days", "forecast_days"), [(1, 0), (13, 0), (14, 14)])
def test_forecast_requires_two_weeks_of_history(spark, history_days, forecast_days):
    files_df = create_dataframe(
        spark, FILE_MANIFEST, staged(history_days, 1) + staged(0, 1)
    )
    assert regressions.forecast_ingestion(files_df).count() == forecast_days


def test_transfer_cost_regression_requires_two_distinct_sizes(spark):
    samples = [
        ("download", 300, 10**6),
        ("download", 700, 3 * 10**6),
        ("upload", 5, 10**5),
        ("upload", 9, 10**5),
    ]
    calls = [
        (id_, RUN_TIME, operation, "7", 0, RUN_TIME, 200, None, *metrics)
        for id_, (operation, *metrics) in enumerate(samples)
    ]
    costs_df = regressions.estimate_transfer_costs(
        create_dataframe(spark, TRANSFER_CALLS, calls * 2), FILE_MANIFEST.empty(spark)
    )
    assert bag(costs_df) == Counter(
        [("download", 2, 100, 200, 0, 0), ("upload", 2, None, None, None, None)]
    )


def test_detects_injected_anomalies_without_false_positives(spark):
    rng = random.Random(6)
    customers = ["Steady", "Bulk", "Silent", "Mixed", "Sparse"]
    files = [file for customer in customers for file in staged(90, 2000, customer)]
    for days_ago in range(90):
        for customer in customers:
            inactive = days_ago % 7 > 4 or {
                "Silent": days_ago < 21,
                "Sparse": days_ago % 30,
            }.get(customer)
            if not inactive:
                files += staged(days_ago, rng.randrange(5, 30), customer)
                files += staged(days_ago, rng.randrange(3), customer, "image/png")
    files += (
        staged(10, 900, "Bulk")
        + staged(10, 50, "Bulk", "image/png")
        + staged(3, 25, "Mixed", "application/zip")
    )
    accounts_df = create_dataframe(
        spark, ACCOUNTS, [(customer, f"Clients/{customer}/") for customer in customers]
    )

    anomalies_df = anomalies.detect_ingestion_anomalies(
        create_dataframe(spark, FILE_MANIFEST, files), accounts_df
    )
    anomalies_by_account = collect_as_dict(anomalies_df, "account_id", "kind", "day")
    kind, day = anomalies_by_account.pop("Silent")
    assert kind == "silence" and 7 <= (RUN_TIME.date() - day).days <= 16
    assert anomalies_by_account == {
        "Bulk": ("bulk_drop", RUN_TIME.date() - timedelta(days=10)),
        "Mixed": ("unusual_mix", RUN_TIME.date() - timedelta(days=3)),
    }


def test_sparse_account_is_flagged_for_volume_spike_but_not_inactivity(spark):
    files = [
        file for days_ago in (700, 650, 640, 630) for file in staged(days_ago, 1)
    ] + staged(0, 70)
    anomalies_df = anomalies.detect_ingestion_anomalies(
        create_dataframe(spark, FILE_MANIFEST, files),
        create_dataframe(spark, ACCOUNTS, [("A", "Clients/")]),
    )
    assert bag(anomalies_df, "kind", "day") == Counter([("bulk_drop", RUN_TIME.date())])


def test_anomalies_report_actual_daily_file_count_per_account(spark, sample_dir):
    root_paths = {
        account["id"]: account["root_path"]
        for account in read_rows(sample_dir, ACCOUNTS)
    }
    files = read_rows(sample_dir, FILE_MANIFEST)
    anomaly_rows = estimates.detect_intake_anomalies(spark, sample_dir).collect()
    assert anomaly_rows
    for anomaly in anomaly_rows:
        files_on_day = (
            file for file in files if file["exported_at"].date() == anomaly.day
        )
        assert anomaly.files == sum(
            (file["folder_path"] + "/").startswith(root_paths[anomaly.account_id])
            for file in files_on_day
        )
