"""Test that streaming results match batch results despite shuffled, chunked input, restarts and replayed batches."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from docferry import schemas
from docferry.queries import sql_parts, streams
from docferry.queries.workspace import DRY_RUN_SETTINGS, Workspace
from docferry.schemas import (
    ACCOUNTS,
    FILE_MANIFEST,
    FOLDER_MANIFEST,
    SOURCE_ITEMS,
    TRANSFER_CALLS,
    Table,
)
from docferry.sources.destination import Destination
from docferry.sources.stores import resolve_file_system
from docferry.sources.tables import DataFolder, VersionedTable
from docferry.streaming.ingest import (
    FileTransferJob,
    FolderHierarchyJob,
    RegistrationJob,
)
from docferry.streaming.job import COMPACTION_THRESHOLD, MergeOnReadTable
from docferry.streaming.listings import FirstSeenItemsJob, LatestItemsJob
from docferry.streaming.monitors import (
    AccountIntakeJob,
    CallHealthJob,
    CopyConfirmationJob,
)
from docferry.streaming.sync import ContinuousSyncJob
from tests.support import office
from tests.support.services import JPEG, PDF, PNG, read_files_recursively
from tests.support.tables import (
    RUN_TIME,
    assert_matches_sql,
    bag,
    create_dataframe,
    collect_as_dict,
    read_rows,
    write_table,
)

NUM_CHUNKS = 3


class LandingZone(DataFolder):
    """A streaming input directory where files are added atomically, one at a time."""

    def add(self, table, rows):
        table_dir = self.location / f"{table.name}.parquet"
        write_table(table_dir / ".arriving", table, rows)
        (table_dir / ".arriving").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def work(spark, odd_dir):
    return Workspace(spark, odd_dir)


def crash_before_commit(job, stream_df):
    """Let the job write its next micro-batch, then fail before Spark commits it to the checkpoint."""
    original_process = job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("power cut")

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.drain(stream_df)


@pytest.fixture
def run_in_pieces(landing, odd_dir):
    """Return a runner that streams shuffled tables in chunks, with a new job per chunk; the middle chunk is replayed."""

    def run(create_job, *tables, combine=lambda stream_df: stream_df):
        rows_by_table = {table: read_rows(odd_dir, table) for table in tables}
        for rows in rows_by_table.values():
            random.Random(5).shuffle(rows)
        for chunk_index in range(NUM_CHUNKS):
            for table, rows in rows_by_table.items():
                landing.add(table, rows[chunk_index::NUM_CHUNKS])
            stream_df = combine(*(landing.stream(table) for table in tables))
            if chunk_index == 1:
                crash_before_commit(create_job(), stream_df)
            else:
                result_df = create_job().drain(stream_df)
        return result_df

    return run


def test_first_seen_items_match_batch(spark, work, odd_dir, run_in_pieces):
    manifest_dfs = work.data[FILE_MANIFEST], work.data[FOLDER_MANIFEST]
    result_df = run_in_pieces(
        lambda: FirstSeenItemsJob(spark, work.location, *manifest_dfs), SOURCE_ITEMS
    )
    assert_matches_sql(result_df, streams.STREAM_FIRST_SIGHTINGS_SQL, odd_dir)


def test_latest_items_match_batch(spark, work, odd_dir, run_in_pieces):
    result_df = run_in_pieces(
        lambda: LatestItemsJob(spark, work.location), SOURCE_ITEMS
    )
    assert_matches_sql(result_df, streams.STREAM_LATEST_ITEMS_SQL, odd_dir)


def test_file_transfers_match_batch(spark, work, odd_dir, run_in_pieces):
    def create_job():
        return FileTransferJob(spark, work.location, work.source(), work.destination())

    stored_objects_df = run_in_pieces(create_job, FILE_MANIFEST)
    assert_matches_sql(stored_objects_df, streams.STREAM_TRANSFER_FILES_SQL, odd_dir)
    outcomes_df = create_job().outcomes().select("id", "outcome")
    assert_matches_sql(
        outcomes_df,
        f"SELECT id, outcome FROM ({sql_parts.transfer_outcomes()})",
        odd_dir,
    )
    content_by_id = {
        blob["document_id"]: blob["content"] or b""
        for blob in read_rows(odd_dir, schemas.SOURCE_BLOBS)
    }
    path_by_key = dict(
        bag(
            work.destination().file_receipts.read().filter("result = 'written'"),
            "object_key",
            "stored_path",
        ).keys()
    )
    expected = {
        path_by_key[key]: content_by_id[document_id]
        for key, document_id in collect_as_dict(
            stored_objects_df, "object_key", "document_id"
        ).items()
    }
    assert (
        read_files_recursively(
            Path(resolve_file_system(work.location)[1], "destination/objects")
        )
        == expected
    )


def test_registrations_match_batch(spark, work, odd_dir, run_in_pieces):
    static_dfs = work.data[ACCOUNTS], work.data[schemas.DOC_REGISTRY]
    registered_df = run_in_pieces(
        lambda: RegistrationJob(spark, work.location, *static_dfs, DRY_RUN_SETTINGS),
        FILE_MANIFEST,
    )
    expected_df = streams.stream_register_and_enqueue(spark, odd_dir)
    actual_df = registered_df.withColumn("enqueued", col("enqueued_at").isNotNull())
    assert bag(actual_df, *expected_df.columns) == bag(expected_df)
    assert max(bag(registered_df, "id").values()) == 1


def test_folder_hierarchy_matches_batch(spark, work, odd_dir, run_in_pieces):
    result_df = run_in_pieces(
        lambda: FolderHierarchyJob(spark, work.location, work.data[ACCOUNTS]),
        FOLDER_MANIFEST,
    )
    assert_matches_sql(result_df, streams.STREAM_FOLDER_HIERARCHY_SQL, odd_dir)


def test_child_folder_is_linked_to_late_arriving_parent(spark, landing, tmp_path):
    job = FolderHierarchyJob(
        spark,
        str(tmp_path / "job"),
        create_dataframe(spark, ACCOUNTS, office.ACCOUNT_ROWS),
    )
    landing.add(FOLDER_MANIFEST, [(1, "1", "Clients/Acme/Tax/2024", RUN_TIME)])
    assert collect_as_dict(
        job.drain(landing.stream(FOLDER_MANIFEST)), "path", "parent_path"
    ) == {"Tax/2024": None}
    landing.add(FOLDER_MANIFEST, [(2, "2", "Clients/Acme/Tax", RUN_TIME)])
    assert collect_as_dict(
        job.drain(landing.stream(FOLDER_MANIFEST)), "path", "parent_path"
    ) == {"Tax/2024": "Tax", "Tax": None}


def test_account_intake_matches_batch(spark, work, odd_dir, run_in_pieces):
    result_df = run_in_pieces(
        lambda: AccountIntakeJob(spark, work.location, work.data[ACCOUNTS]),
        FILE_MANIFEST,
    )
    assert_matches_sql(result_df, streams.STREAM_ACCOUNT_INTAKE_SQL, odd_dir)


def test_running_job_processes_one_file_per_batch_across_compaction(
    spark, work, odd_dir, landing
):
    rows = read_rows(odd_dir, FILE_MANIFEST)
    num_files = COMPACTION_THRESHOLD + 2
    landing.add(FILE_MANIFEST, rows[::num_files])
    job = AccountIntakeJob(spark, work.location, work.data[ACCOUNTS])
    query = job.start(
        landing.stream(FILE_MANIFEST, files_per_batch=1), every="10 milliseconds"
    )
    try:
        for file_index in range(1, num_files):
            landing.add(FILE_MANIFEST, rows[file_index::num_files])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), streams.STREAM_ACCOUNT_INTAKE_SQL, odd_dir)


def test_call_health_matches_batch(spark, work, odd_dir, run_in_pieces):
    result_df = run_in_pieces(
        lambda: CallHealthJob(spark, work.location), TRANSFER_CALLS
    )
    assert_matches_sql(result_df, streams.STREAM_CALL_HEALTH_SQL, odd_dir)


def test_call_health_counts_very_late_events(spark, landing, tmp_path):
    for call_id, days_late in enumerate([0, 1, 400]):
        landing.add(
            TRANSFER_CALLS,
            [
                (
                    call_id,
                    RUN_TIME,
                    "upload",
                    "7",
                    0,
                    RUN_TIME - timedelta(days=days_late),
                )
            ],
        )
        windows_df = CallHealthJob(spark, str(tmp_path / "job")).drain(
            landing.stream(TRANSFER_CALLS)
        )
    assert bag(windows_df, "calls") == Counter({(1,): 3})


def test_copy_confirmations_match_batch(spark, work, odd_dir, run_in_pieces):
    tables = FILE_MANIFEST, schemas.STORE_OBJECTS
    result_df = run_in_pieces(
        lambda: CopyConfirmationJob(spark, work.location),
        *tables,
        combine=CopyConfirmationJob.events,
    )
    assert_matches_sql(result_df, streams.STREAM_COPY_CONFIRMATIONS_SQL, odd_dir)


def test_compaction_preserves_totals_and_batch_idempotency(spark, tmp_path):
    totals_schema = Table("totals", {"name": "string", "amount": "bigint"})
    versioned_table = VersionedTable(spark, str(tmp_path), totals_schema)
    table = MergeOnReadTable(
        versioned_table,
        lambda df: df.groupBy("name").agg(F.sum("amount").alias("amount")),
        compact_after=2,
    )
    for batch_id in (0, 1, 2, 2, 3, 3, 4):
        table.add(
            create_dataframe(spark, totals_schema, [("a", 10**batch_id)]), batch_id
        )
    assert (
        collect_as_dict(table.read(), "name", "amount"),
        versioned_table.tags(),
    ) == ({"a": 11111}, ["4"])


def test_late_row_from_earlier_listing_is_synced_in_event_time_order(
    spark, landing, tmp_path
):
    day1, day2, day3 = (RUN_TIME + timedelta(days=days) for days in range(3))

    def create_job():
        source = office.landed(spark, [], {**office.BLOBS, "f8": PDF})
        initial_state = office.create_initial_state(spark, tmp_path)
        destination = Destination(spark, str(tmp_path))
        return ContinuousSyncJob(
            spark,
            str(tmp_path / "job"),
            initial_state,
            source,
            destination,
            DRY_RUN_SETTINGS,
        )

    def sync_and_collect_new_file():
        registry_df = create_job().drain(landing.stream(SOURCE_ITEMS))
        return bag(registry_df.filter("document_id = 'f8'"), "file_name", "enqueued_at")

    renamed_rows = office.item_rows(
        [*office.ITEMS, ("f8", "d2", "file", "final.pdf")], day3
    )
    landing.add(
        SOURCE_ITEMS,
        renamed_rows
        + office.item_rows(office.ITEMS, day1)
        + office.item_rows(office.ITEMS, day2),
    )
    assert sync_and_collect_new_file() == Counter([("final.pdf", day3)])

    landing.add(
        SOURCE_ITEMS, office.item_rows([("f8", "d3", "file", "draft.pdf")], day2)
    )
    crash_before_commit(create_job(), landing.stream(SOURCE_ITEMS))
    assert sync_and_collect_new_file() == Counter([("draft.pdf", day2)])

    state = create_job().state()
    late_document = ("f8", "A", "application/pdf", "Tax/2024", "G1", True)
    assert office.documents(state) == office.EXPECTED_DOCUMENTS + Counter(
        [late_document]
    )
    assert collect_as_dict(state[schemas.SYNC_STATE], "key", "updated_at") == {
        "last_sync_completed_at": day3
    }
    assert len(list((tmp_path / "job/state").iterdir())) == 3 + 2


def test_replay_restores_overwritten_objects_preserves_ids_and_writes_only_changes(
    spark, landing, tmp_path
):
    day1, day2, day3 = (RUN_TIME + timedelta(days=days) for days in range(3))
    source = office.landed(spark, [], {"f1": PDF, "f2": PNG, "f3": JPEG})
    initial_state = office.create_initial_state(spark, tmp_path)
    destination = Destination(spark, str(tmp_path))
    job = ContinuousSyncJob(
        spark,
        str(tmp_path / "job"),
        initial_state,
        source,
        destination,
        DRY_RUN_SETTINGS,
    )
    folders = [("d1", "0", "folder", "Acme"), ("d2", "d1", "folder", "Tax")]

    def build_listing(listed_at, *extra_items, **file_names):
        return office.item_rows(
            [
                *folders,
                *extra_items,
                *(
                    (file_id, "d2", "file", name)
                    for file_id, name in file_names.items()
                ),
            ],
            listed_at,
        )

    def sync_and_collect_ids(rows):
        landing.add(SOURCE_ITEMS, rows)
        registry_ids = collect_as_dict(
            job.drain(landing.stream(SOURCE_ITEMS)), "document_id", "id"
        )
        return registry_ids, collect_as_dict(
            job.state()[schemas.DOC_FOLDERS], "path", "id"
        )

    overwriting_rows = build_listing(
        day3, ("d3", "d1", "folder", "New"), f1="a.pdf", f2="a.pdf", f3="stray.jpg"
    )
    original_ids = sync_and_collect_ids(
        build_listing(day1, f1="a.pdf") + overwriting_rows
    )
    assert (tmp_path / "objects/Clients/Acme/Tax/a.pdf").read_bytes() == PNG

    assert (
        sync_and_collect_ids(build_listing(day2, f1="a.pdf", f2="b.pdf", f3="c.jpg"))
        == original_ids
    )
    stored_files = read_files_recursively(tmp_path / "objects/Clients/Acme/Tax")
    assert stored_files == {
        "a.pdf": PDF,
        "b.pdf": PNG,
        "c.jpg": JPEG,
        "stray.jpg": JPEG,
    }
    assert bag(job.state()[schemas.RUN_ISSUES], "step", "path") == Counter(
        [("replay", "Clients/Acme/Tax/stray.jpg")]
    )
    for table in (FILE_MANIFEST, schemas.DOC_REGISTRY):
        changes_df = spark.read.schema(table.ddl).parquet(
            f"{tmp_path}/job/state/listing-2026030[45]*/{table.name}/*"
        )
        assert set(bag(changes_df, "document_id")) == {("f2",), ("f3",)}
