"""Test query plans for tables too large to broadcast, where one skewed key holds a third of the rows."""

import random
import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from docferry.audits.retries import retry_verdicts
from docferry.estimates.sampling import sample_by_account
from docferry.operators import registry
from docferry.operators.hierarchy import find_live_folders, link_parents
from docferry.operators.listings import get_latest_listing
from docferry.operators.prefixes import join_files_to_accounts, join_folders_to_accounts
from docferry.operators.rows import screen
from docferry.operators.walk import Tree, walk
from docferry.queries import copying, discovery, estimates, streams
from docferry.queries.workspace import DRY_RUN_SETTINGS
from docferry.schemas import (
    DOC_FOLDERS,
    DOC_REGISTRY,
    FILE_MANIFEST,
    SOURCE_BLOBS,
    SOURCE_ITEMS,
    TRANSFER_CALLS,
)
from docferry.sources import base, landed
from docferry.sources.destination import Destination
from docferry.sources.tables import DataFolder, VersionedTable
from docferry.streaming.sync import ContinuousSyncJob
from tests.support import office
from tests.support.tables import (
    RUN_TIME,
    bag,
    create_dataframe,
    physical_plan,
    total_shuffle_write_bytes,
    write_table,
)

KEY_COLUMNS = [
    "document_id",
    "account_id",
    "parent_id",
    "item_id",
    "path",
    "wanted_path",
    "folder_path",
]

HOT_JOINS = {
    "files to accounts": lambda skewed_df, uniform_df: join_files_to_accounts(
        skewed_df.select("id", "folder_path"),
        uniform_df.selectExpr("id", "path AS root_path"),
    ),
    "documents to the manifest": lambda skewed_df, uniform_df: registry.with_staging_metadata(
        skewed_df, FILE_MANIFEST.conform(uniform_df)
    ),
    "documents to folders": lambda skewed_df, uniform_df: find_live_folders(
        skewed_df, uniform_df.selectExpr("*", "NULL AS deleted_at")
    ),
    "documents to accounts": lambda skewed_df, uniform_df: registry.propagate_match_groups(
        DOC_REGISTRY.conform(skewed_df),
        uniform_df.selectExpr("account_id AS id", "'group' AS match_group_id"),
    ),
    "files to their folders": lambda skewed_df, uniform_df: Tree(
        uniform_df.selectExpr("*", "1 AS depth"),
        SOURCE_ITEMS.conform(skewed_df.selectExpr("id AS item_id", "parent_id")),
        "0",
        "",
    ).files(),
    "retries to earlier attempts": lambda skewed_df, uniform_df: retry_verdicts(
        TRANSFER_CALLS.conform(
            skewed_df.selectExpr(
                "id AS call_id",
                "item_id",
                "'copy' AS operation",
                "now() AS run_at",
                "sign(id) AS attempt",
            )
        )
    ),
}


@pytest.fixture
def large_cluster(configure):
    """Disable broadcast joins and scale the AQE skew join thresholds down to the test data size."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.mark.parametrize("join", HOT_JOINS)
def test_skewed_join_key_is_split_across_tasks(spark, large_cluster, join):
    def make_keyed_df(key_expr):
        key_columns = (
            f"format_string('%06d', {key_expr}) AS {column}" for column in KEY_COLUMNS
        )
        return spark.range(120_000, numPartitions=8).selectExpr(
            "abs(xxhash64(id)) AS id", *key_columns
        )

    joined_df = HOT_JOINS[join](
        make_keyed_df("if(id % 3 = 0, 1, id)"), make_keyed_df("id")
    )
    assert joined_df.toArrow().num_rows == 120_000
    assert "skew=true" in physical_plan(joined_df)


def make_incompressible_name(seed):
    """Generate a pseudorandom 20 kB name that compresses poorly."""
    return random.Random(seed).randbytes(10_000).hex()


@pytest.mark.parametrize(("words", "most"), [(1, 3001), (1 << 10, 320)])
def test_screen_preserves_all_rows_regardless_of_filter_saturation(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr("docferry.operators.rows._FILTER_WORDS", words)
    df = spark.range(-1, 3000).selectExpr("if(id < 0, NULL, string(id % 1500)) AS key")
    lookup_df = df.filter("key IS NULL OR endswith(key, '7')")
    candidate_rows, unmatched_rows = map(bag, screen(df, lookup_df, "key"))
    assert candidate_rows + unmatched_rows == bag(df)
    assert bag(lookup_df) <= candidate_rows and candidate_rows.total() <= most


def test_files_without_duplicates_are_not_shuffled_with_their_paths(
    spark, large_cluster
):
    folders_df = spark.createDataFrame(
        [("d", make_incompressible_name(0), 1)],
        "item_id string, path string, depth int",
    )
    listing_rows = [
        *((str(n), "d", "file", "b.pdf") for n in range(500)),
        ("7", "d", "file", "a.pdf"),
    ]
    bytes_before = total_shuffle_write_bytes(spark)
    files = bag(
        Tree(
            folders_df, create_dataframe(spark, SOURCE_ITEMS, listing_rows), "0", ""
        ).files(),
        "item_id",
        "name",
        "path",
    )
    assert files == Counter(
        (str(n), "a.pdf" if n == 7 else "b.pdf", make_incompressible_name(0))
        for n in range(500)
    )
    assert total_shuffle_write_bytes(spark) - bytes_before < 300_000


def test_staging_new_file_does_not_shuffle_other_file_names(spark, large_cluster):
    folders_df = spark.createDataFrame(
        [("d", "Clients/d", 1)], "item_id string, path string, depth int"
    )
    tree = Tree(
        folders_df,
        create_dataframe(
            spark,
            SOURCE_ITEMS,
            [(str(n), "d", "file", make_incompressible_name(n)) for n in range(100)],
        ),
        "0",
        "",
    )
    bytes_before = total_shuffle_write_bytes(spark)
    assert bag(
        tree.files(spark.createDataFrame([("7",)], "item_id string")), "name"
    ) == Counter([(make_incompressible_name(7),)])
    assert total_shuffle_write_bytes(spark) - bytes_before < 300_000


def test_link_parents_does_not_shuffle_unrelated_folders(spark, large_cluster):
    parents_df = create_dataframe(
        spark,
        DOC_FOLDERS,
        [(str(n), "A", "name", make_incompressible_name(n)) for n in range(100)],
    )
    child_df = create_dataframe(
        spark,
        DOC_FOLDERS,
        [("child", "A", "Tax", f"{make_incompressible_name(7)}/Tax")],
    )
    bytes_before = total_shuffle_write_bytes(spark)
    assert bag(link_parents(child_df, parents_df), "id", "parent_id") == Counter(
        [("child", "7")]
    )
    assert total_shuffle_write_bytes(spark) - bytes_before < 300_000


def test_paths_without_matching_root_are_not_shuffled(spark, large_cluster):
    folders_df = spark.createDataFrame(
        [(f"Clients/{n:03d}/{make_incompressible_name(n)}",) for n in range(100)],
        "folder_path string",
    )
    accounts_df = spark.createDataFrame(
        [("A", "Clients/007/")], "id string, root_path string"
    )
    bytes_before = total_shuffle_write_bytes(spark)
    matched_rows = bag(
        join_folders_to_accounts(folders_df, accounts_df), "account_id", "folder_path"
    )
    assert matched_rows == Counter(
        [("A", f"Clients/007/{make_incompressible_name(7)}")]
    )
    assert total_shuffle_write_bytes(spark) - bytes_before < 300_000


def streamed_trees(spark, base_dir, monkeypatch, items):
    """Stream the items through a continuous sync job in ``base_dir`` and return the tree passed to each run."""
    trees = []
    monkeypatch.setattr(
        "docferry.streaming.sync.run_sync", lambda *_, tree: trees.append(tree)
    )
    write_table(base_dir / "source_items.parquet", SOURCE_ITEMS, items)
    initial_state = office.create_initial_state(spark, base_dir)
    destination = Destination(spark, str(base_dir))
    job = ContinuousSyncJob(
        spark,
        str(base_dir / "job"),
        initial_state,
        office.landed(spark),
        destination,
        DRY_RUN_SETTINGS,
    )
    job.drain(DataFolder(spark, str(base_dir)).stream(SOURCE_ITEMS))
    return trees


def test_continuous_sync_prunes_other_listings_from_scan(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.parquet.outputTimestampType": "INT96"})
    files = [(str(n), "0", "file", "a.pdf") for n in range(40_000)]
    listings = office.item_rows(files) + office.item_rows(
        files, RUN_TIME + timedelta(days=1)
    )
    first_tree, _ = streamed_trees(spark, tmp_path, monkeypatch, listings)
    assert first_tree.file_sightings.toArrow().num_rows == 40_000
    scan = (
        first_tree.file_sightings._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
    )
    assert 40_000 <= scan.metrics().apply("numOutputRows").value() <= 60_000


def test_continuous_sync_reads_rows_landed_without_listing_number(
    spark, tmp_path, monkeypatch
):
    existing_row, late_row = office.item_rows(
        [("f1", "0", "file", "a.pdf"), ("f2", "0", "file", "b.pdf")]
    )
    VersionedTable(spark, f"{tmp_path}/job/source_items", SOURCE_ITEMS).append(
        create_dataframe(spark, SOURCE_ITEMS, [existing_row])
    )
    (tree,) = streamed_trees(spark, tmp_path, monkeypatch, [late_row])
    assert bag(tree.file_sightings, "item_id") == Counter([("f1",), ("f2",)])


def test_sampling_applies_partial_group_limit_before_shuffle(spark, sample_dir):
    plan = physical_plan(sample_by_account(DataFolder(spark, sample_dir)[DOC_REGISTRY]))
    assert re.search(
        r"Exchange hashpartitioning\(account_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_file_discovery_prunes_columns_and_pushes_down_latest_listing_filter(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(
        walk(get_latest_listing(DataFolder(spark, sample_dir)[SOURCE_ITEMS])).file_ids()
    )
    assert "EqualTo(listed_at," in plan
    assert (
        "ReadSchema: struct<item_id:string,parent_id:string,type:string,listed_at:timestamp>"
        in plan
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the formatted query plan of each DataFrame written to Parquet during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(formatted_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def formatted_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.mark.parametrize("threshold", ["-1", "10m"])
@pytest.mark.parametrize(
    "query",
    [copying.transfer_files, discovery.scan_listing_pages, discovery.listing_outcomes],
)
def test_payload_columns_are_never_shuffled_sorted_or_broadcast(
    spark, sample_dir, configure, written_plans, query, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    plans = formatted_plan(query(spark, sample_dir)) + "".join(written_plans)
    exchange_and_sort_nodes = re.findall(
        r"\(\d+\) (?:Exchange|BroadcastExchange|Sort)\nInput.*", plans
    )
    assert exchange_and_sort_nodes and not [
        node
        for node in exchange_and_sort_nodes
        if re.search(r"\b(content|body|entries)#", node)
    ]


def test_landed_source_splits_copies_into_bounded_scans_with_file_pruning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landed, "ORDERS_PER_SCAN", 100)
    monkeypatch.setattr(landed, "FILES_PER_TASK", 40)
    ids_by_file = {
        "a": range(30),
        "b b": range(30, 60),
        "dense": range(60, 300),
        "unwanted": range(900, 910),
    }
    for name, ids in ids_by_file.items():
        blobs = [(str(n), b"%d" % n, 200) for n in ids]
        write_table(
            tmp_path / f"source_blobs.parquet/{name}.parquet", SOURCE_BLOBS, blobs
        )
    source = landed.LandedSource(
        SOURCE_ITEMS.empty(spark), DataFolder(spark, str(tmp_path))[SOURCE_BLOBS]
    )
    batches = list(
        source.distribute(spark.range(301).selectExpr("string(id) AS document_id"))
    )
    # This file is corrupted on purpose: a scan that opened it would fail.
    (tmp_path / "source_blobs.parquet/unwanted.parquet").write_bytes(b"unreadable")

    batch_results = [
        bag(batch_df, "document_id", "string(content)") for batch_df in batches
    ]
    assert sum(batch_results, Counter()) == Counter(
        [*((str(n), str(n)) for n in range(300)), ("300", None)]
    )
    assert len(batches) == 4 and max(result.total() for result in batch_results) <= 100
    assert (
        max(max(bag(batch_df, "spark_partition_id()").values()) for batch_df in batches)
        <= 60
    )


def test_dense_split_scan_tasks_are_bounded_by_core_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landed, "FILES_PER_TASK", 1)
    num_cores = spark.sparkContext.defaultParallelism
    ids = range(8 * num_cores)
    write_table(
        tmp_path / "source_blobs.parquet",
        SOURCE_BLOBS,
        [(str(n), b"%d" % n, 200) for n in ids],
    )
    source = landed.LandedSource(
        SOURCE_ITEMS.empty(spark), DataFolder(spark, str(tmp_path))[SOURCE_BLOBS]
    )
    (batch_df,) = source.distribute(
        spark.range(len(ids)).selectExpr("string(id) AS document_id")
    )
    assert (
        num_cores
        <= len(re.findall(r"ReadSchema:.*content:binary", formatted_plan(batch_df)))
        <= 3 * num_cores
    )
    assert bag(batch_df, "document_id", "string(content)") == Counter(
        (str(n), str(n)) for n in ids
    )


@pytest.mark.parametrize(
    ("files", "size", "waves"),
    [(100, 1, 1), (10_000, 1, 3), (100, base.BYTES_PER_TASK // 5, 5)],
)
def test_partition_files_scales_with_file_count_and_size_within_connection_limit(
    spark, files, size, waves
):
    batches = list(
        base.partition_files(
            spark.range(files).selectExpr(
                "id", f"{size} AS size_bytes", "xxhash64(id) AS lane"
            ),
            4,
        )
    )
    assert [batch_df.rdd.getNumPartitions() for batch_df in batches] == [4] * waves
    assert sum(batch_df.count() for batch_df in batches) == files


@pytest.mark.parametrize(
    "name", ["size_quantiles", "enqueue_delay", "listing_census", "hot_folders"]
)
def test_sketch_queries_do_not_coalesce_partitions(spark, sample_dir, name):
    assert "Coalesce" not in physical_plan(
        getattr(estimates, f"approx_{name}")(spark, sample_dir)
    )


def test_copy_confirmations_push_down_batch_time_filter(
    spark, sample_dir, written_plans
):
    streams.stream_copy_confirmations(spark, sample_dir)
    assert any(
        re.search(r"PushedFilters:.*GreaterThanOrEqual\(written_at", plan)
        for plan in written_plans
    )
