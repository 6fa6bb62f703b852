from collections import Counter
from datetime import timedelta
from types import SimpleNamespace

import pytest

from docferry.queries.discovery import stage_files, stage_folders
from docferry.queries.operations import record_checkpoint
from docferry.runtime import new_scratch_path
from docferry.schemas import (
    ACCOUNTS,
    FILE_MANIFEST,
    SOURCE_ITEMS,
    STATE_TABLES,
    SYNC_STATE,
)
from docferry.sources.state import (
    InvalidStateError,
    StateStore,
    load_latest_snapshot,
    save_snapshot,
    validate,
)
from docferry.sources.tables import DataFolder, VersionedTable
from tests.support import office
from tests.support.tables import (
    RUN_TIME,
    bag,
    create_dataframe,
    collect_as_dict,
    write_table,
)


def accounts(spark, account_ids):
    return create_dataframe(spark, ACCOUNTS, zip(account_ids))


def ids(df):
    return "".join(sorted(row.id for row in df.collect()))


def test_read_returns_latest_full_version_plus_later_appends(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ACCOUNTS)
    assert ids(table.read()) == ""
    table.append(accounts(spark, "a"))
    table.append(accounts(spark, "b"))
    previous_df = table.read()
    table.replace(previous_df.filter("id = 'b'"))
    table.append(accounts(spark, "c"))
    assert (ids(previous_df), ids(table.read())) == ("ab", "bc")


def test_appends_are_compacted_without_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("docferry.sources.tables.GATHER_AFTER", 3)
    table = VersionedTable(spark, str(tmp_path), ACCOUNTS)
    for account_id in "abcd":
        assert (
            ids(table.append(accounts(spark, account_id), tag=account_id)) == account_id
        )
    assert (ids(table.read()), table.tags()) == ("abcd", ["c", "d"])


def test_replace_unfinished_preserves_processed_rows_across_versions(
    spark, tmp_path, monkeypatch
):
    def make_manifest(*rows):
        return create_dataframe(
            spark,
            FILE_MANIFEST,
            [{"id": id_, "processed": processed} for id_, processed in rows],
        )

    monkeypatch.setattr("docferry.sources.state.MAX_PIECES", 4)
    state = StateStore(
        spark,
        str(tmp_path),
        {FILE_MANIFEST: make_manifest((0, True), (1, False), (99, False))},
    )
    for run_number in range(1, 5):
        state.replace_unfinished(
            FILE_MANIFEST, make_manifest((run_number, True), (-run_number, False))
        )
        state.append(FILE_MANIFEST, make_manifest((run_number + 1, False)))
        expected_processed = dict.fromkeys(range(run_number + 1), True)
        assert collect_as_dict(state[FILE_MANIFEST], "id", "processed") == {
            **expected_processed,
            -run_number: False,
            run_number + 1: False,
        }
    assert len(list(tmp_path.glob("file_manifest/*whole"))) == 2


def test_partially_written_version_is_neither_read_nor_reused(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ACCOUNTS)
    table.replace(accounts(spark, "a"))
    write_table(tmp_path / "v00000002-whole/part-0.parquet", ACCOUNTS, [("x",)])
    assert ids(table.read()) == "a"
    table.replace(accounts(spark, "b"))
    assert ids(table.read()) == "b"


def test_staging_tables_are_created_empty_but_application_tables_must_exist(
    spark, tmp_path
):
    state = StateStore(spark, str(tmp_path))
    state.create_missing_tables()
    manifest_df = spark.read.parquet(str(tmp_path / "file_manifest/v00000001-whole"))
    assert (dict(manifest_df.dtypes), manifest_df.count()) == (FILE_MANIFEST.types, 0)
    with pytest.raises(InvalidStateError, match="accounts"):
        state.tables()


def test_standalone_steps_handle_missing_staging_tables(spark, tmp_path):
    write_table(
        tmp_path / "source_items.parquet", SOURCE_ITEMS, office.item_rows(office.ITEMS)
    )
    for stage in (stage_files, stage_folders):
        assert collect_as_dict(
            stage(spark, str(tmp_path)), "id", "processed"
        ) == dict.fromkeys(range(1, 8), False)
    assert collect_as_dict(
        record_checkpoint(spark, str(tmp_path)), "key", "updated_at"
    ) == {"last_sync_completed_at": RUN_TIME}


def test_first_write_persists_seed_rows(spark, tmp_path):
    StateStore(spark, str(tmp_path), {ACCOUNTS: accounts(spark, "a")}).append(
        ACCOUNTS, accounts(spark, "b")
    )
    assert ids(StateStore(spark, str(tmp_path))[ACCOUNTS]) == "ab"


def test_validate_reports_all_constraint_violations(spark):
    tables = {
        ACCOUNTS: accounts(spark, ["a", "a", None]),
        SYNC_STATE: create_dataframe(spark, SYNC_STATE, [("k", None, RUN_TIME)]),
    }
    with pytest.raises(InvalidStateError) as exc_info:
        validate(tables)
    assert str(exc_info.value).split("; ") == [
        "accounts.id is repeated in 2 rows",
        "accounts.id is null in 1 rows",
        "sync_state.value is null in 1 rows",
    ]


def test_duplicate_staged_file_is_rejected_only_in_strict_mode(spark, caplog):
    rows = [(id_, "7", "a.pdf", "", None, None, None, RUN_TIME, True) for id_ in (1, 2)]
    tables = {FILE_MANIFEST: create_dataframe(spark, FILE_MANIFEST, rows)}
    validate(tables, strict=False)
    assert "file_manifest.document_id is repeated" in caplog.text
    with pytest.raises(InvalidStateError, match="document_id"):
        validate(tables)


def test_snapshot_round_trip_preserves_schema_and_rows(spark, odd_dir, tmp_path):
    seed_tables = DataFolder(spark, odd_dir).available(STATE_TABLES)
    seed_tables[SYNC_STATE] = create_dataframe(
        spark, SYNC_STATE, [("", "", RUN_TIME + timedelta(microseconds=1))]
    )
    snapshot = save_snapshot(
        StateStore(spark, str(tmp_path / "state"), seed_tables),
        str(tmp_path / "snapshots"),
    )
    for table, df in seed_tables.items():
        assert (snapshot[table].dtypes, bag(snapshot[table])) == (df.dtypes, bag(df))


def test_load_latest_snapshot_skips_incomplete_snapshot(spark, tmp_path):
    state = office.create_initial_state(spark, tmp_path)
    location = str(tmp_path / "snapshots")
    with pytest.raises(FileNotFoundError):
        load_latest_snapshot(spark, location)
    save_snapshot(state, location)
    accounts(spark, "x").write.parquet(f"{location}/v00000002/accounts.parquet")
    assert ids(load_latest_snapshot(spark, location)[ACCOUNTS]) == "ABCD"
    state.replace(ACCOUNTS, accounts(spark, "y"))
    save_snapshot(state, location)
    assert bag(load_latest_snapshot(spark, location)[ACCOUNTS], "id") == Counter(
        [("y",)]
    )


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert new_scratch_path(configured_session, "x").startswith(
        "hdfs:///shared/docferry-app-1/x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_scratch_path_falls_back_to_warehouse_dir_in_local_mode():
    context = SimpleNamespace(
        master="local[2]", applicationId="app-1", getCheckpointDir=lambda: None
    )
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/warehouse"}, sparkContext=context
    )
    assert new_scratch_path(session, "x").startswith("file:/warehouse/docferry-app-1/")


def test_state_store_extends_earlier_stores_without_copying_or_modifying_them(
    spark, tmp_path
):
    first_store = StateStore(spark, str(tmp_path / "first"))
    first_store.replace(ACCOUNTS, accounts(spark, "ab"))
    second_store = StateStore(
        spark, str(tmp_path / "second"), earlier=[first_store.location]
    )
    second_store.append(ACCOUNTS, accounts(spark, "c"))
    assert (ids(first_store[ACCOUNTS]), ids(second_store[ACCOUNTS])) == ("ab", "abc")
    assert ids(spark.read.parquet(f"{tmp_path}/second/accounts/*")) == "c"
