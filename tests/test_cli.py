import json
from collections import Counter

import pytest

from docferry import cli
from docferry.queries.reports import STORAGE_ROLLUP_SQL
from docferry.schemas import (
    ACCOUNTS,
    DOC_FOLDERS,
    DOC_REGISTRY,
    FILE_MANIFEST,
    FOLDER_MANIFEST,
    SOURCE_BLOBS,
    SOURCE_ITEMS,
    STORE_OBJECTS,
    SYNC_STATE,
    TRANSFER_CALLS,
)
from docferry.sources.rest import CREDENTIALS_ENV_VAR
from docferry.sources.state import StateStore, load_latest_snapshot
from tests.support import office
from tests.support.services import PDF, read_files_recursively
from tests.support.tables import (
    RUN_TIME,
    assert_matches_sql,
    collect_as_dict,
    read_rows,
    write_table,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def seed(tmp_path):
    for table, rows in (
        (ACCOUNTS, office.ACCOUNT_ROWS),
        (DOC_REGISTRY, []),
        (DOC_FOLDERS, []),
    ):
        write_table(tmp_path / f"seed/{table.name}.parquet", table, rows)
    return tmp_path / "seed"


def test_directory_sync_then_rollback_backfill_and_snapshot(spark, run, seed, tmp_path):
    (tmp_path / "share/Acme/Tax").mkdir(parents=True)
    (tmp_path / "share/Acme/Tax/a.txt").write_bytes(PDF)
    state = office.create_initial_state(spark, tmp_path)
    state_args = ("--state", tmp_path / "state", "--seed", seed)
    expected_documents = Counter(
        [("/Acme/Tax/a.txt", "A", "application/pdf", "Tax", "G1", True)]
    )

    run(
        "sync",
        *state_args,
        "--directory",
        tmp_path / "share",
        "--destination",
        tmp_path / "bucket",
    )
    assert read_files_recursively(tmp_path / "bucket") == {
        "Clients/Acme/Tax/a.txt": PDF
    }
    assert office.documents(state) == expected_documents

    run("rollback", *state_args, "--account", "A")
    assert state[DOC_FOLDERS].isEmpty()
    run("backfill-folders", *state_args)
    run("backfill-documents", *state_args, "--account", "A")
    assert office.documents(state) == expected_documents

    run("snapshot", *state_args, "--to", tmp_path / "snapshots")
    snapshot = load_latest_snapshot(spark, str(tmp_path / "snapshots"))
    assert (snapshot[DOC_REGISTRY].count(), snapshot[TRANSFER_CALLS].count()) == (1, 4)


def test_sync_from_landed_pages_can_stop_after_staging(
    spark, run, sample_dir, tmp_path
):
    path_args = (
        "--state",
        tmp_path,
        "--seed",
        sample_dir,
        "--destination",
        tmp_path / "bucket",
    )
    run("sync", *path_args, "--landed-pages", sample_dir, "--stop-after", "staged")
    state = StateStore(spark, str(tmp_path))
    assert state[FILE_MANIFEST].count() > len(read_rows(sample_dir, FILE_MANIFEST))
    assert not state.has_written(SYNC_STATE)


def test_sync_from_rest_source_with_file_backed_responses(
    run, seed, tmp_path, monkeypatch, spark, caplog
):
    listing = {
        "entries": [
            {"type": "file", "id": 7, "name": "a.pdf"},
            {"type": "folder", "id": 8, "name": "Locked"},
        ]
    }
    responses = {
        "token": b'{"access_token": "made up"}',
        "folders/5/items?offset=0&limit=1000&fields=id,type,name,size,content_type,modified_at": json.dumps(
            listing
        ),
        "files/7/content": PDF,
    }
    for resource, body in responses.items():
        (tmp_path / "api" / resource).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "api" / resource).write_bytes(
            body if isinstance(body, bytes) else body.encode()
        )
    # Dummy credentials for this test.
    monkeypatch.setitem(
        spark.sparkContext.environment, CREDENTIALS_ENV_VAR, "client_id=someone"
    )

    api_url = (tmp_path / "api").as_uri()
    path_args = (
        "--state",
        tmp_path / "state",
        "--seed",
        seed,
        "--destination",
        tmp_path / "bucket",
    )
    run(
        "sync",
        *path_args,
        "--api",
        api_url,
        "--token-url",
        f"{api_url}/token",
        "--root-id",
        5,
        "--connections",
        2,
    )
    assert read_files_recursively(tmp_path / "bucket") == {"Clients/a.pdf": PDF}
    assert "list: 1 issues" in caplog.text


def test_watch_syncs_landed_listings(run, seed, tmp_path):
    write_table(
        seed / "source_items.parquet/1.parquet",
        SOURCE_ITEMS,
        office.item_rows(office.ITEMS),
    )
    write_table(
        seed / "source_blobs.parquet", SOURCE_BLOBS, office.blob_rows(office.BLOBS)
    )
    path_args = ("--state", tmp_path / "state", "--destination", tmp_path / "bucket")
    run(
        "watch",
        *path_args,
        "--seed",
        seed,
        "--listings",
        seed,
        "--landed",
        seed,
        "--prefix",
        "",
    )
    assert read_files_recursively(tmp_path / "bucket")["Nobody/stray.pdf"] == PDF


def test_copy_tree_fails_if_any_entry_is_not_copied(run, tmp_path):
    with pytest.raises(SystemExit, match="1 entries were not copied"):
        run("copy-tree", tmp_path / "absent", tmp_path / "copy")


def test_query_writes_result_to_parquet(spark, run, sample_dir, tmp_path):
    run("query", "storage_rollup", sample_dir, "--output", tmp_path / "result")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), STORAGE_ROLLUP_SQL, sample_dir
    )


def test_query_accepts_root_id_prefix_and_run_at_options(spark, run, seed, tmp_path):
    items = [
        ("d1", "12345", "folder", "Acme"),
        ("f1", "d1", "file", "same.pdf"),
        ("f2", "d1", "file", "new name.pdf"),
    ]
    manifest_rows = [
        (n, f"f{n}", "same.pdf", "Cases/Acme", None, None, None, RUN_TIME, n == 1)
        for n in (1, 2)
    ]
    for table, rows in (
        (SOURCE_ITEMS, office.item_rows(items)),
        (FILE_MANIFEST, manifest_rows),
        (FOLDER_MANIFEST, []),
    ):
        write_table(seed / f"{table.name}.parquet", table, rows)
    run(
        "query",
        "file_drift",
        seed,
        "--root-id",
        12345,
        "--prefix",
        "Cases",
        "--output",
        tmp_path / "drift.parquet",
    )
    run(
        "query",
        "carry_over_work",
        seed,
        "--run-at",
        "2026-03-13T02:00Z",
        "--output",
        tmp_path / "work.parquet",
    )
    drift_by_id = collect_as_dict(
        spark.read.parquet(f"{tmp_path}/drift.parquet"),
        "document_id",
        "renamed",
        "moved",
    )
    assert drift_by_id == {"f2": (True, False)}
    assert collect_as_dict(
        spark.read.parquet(f"{tmp_path}/work.parquet"), "item_id", "age_days"
    ) == {"f1": 10, "f2": 10}


def test_sync_enqueues_heic_photo_and_repair_commands_update_state(
    spark, run, seed, tmp_path
):
    (tmp_path / "share/Acme/Tax").mkdir(parents=True)
    photo_path = tmp_path / "share/Acme/Tax/photo"
    photo_path.write_bytes(b"\0\0\0\x18ftypheic\0\0\0\0mif1heic")
    state = office.create_initial_state(spark, tmp_path)
    state_args = ("--state", tmp_path / "state", "--seed", seed)
    transfer_args = (
        "--directory",
        tmp_path / "share",
        "--destination",
        tmp_path / "bucket",
    )
    run("sync", *state_args, *transfer_args)
    assert office.documents(state) == Counter(
        [("/Acme/Tax/photo", "A", "image/heic", "Tax", "G1", True)]
    )

    photo_path.write_bytes(PDF)
    run("sync-changed", *state_args, *transfer_args)
    run("rollback", *state_args, "--account", "A")
    for command in (
        "backfill-batches",
        "create-wanted-folders",
        "adopt-replaced-folders",
    ):
        run(command, *state_args)
    assert office.documents(state) == Counter(
        [("/Acme/Tax/photo", "A", "application/pdf", "Tax", "G1", True)]
    )

    write_table(seed / "store_objects.parquet", STORE_OBJECTS, [])
    run("reopen-damaged", *state_args, "--inventory", seed)
    assert collect_as_dict(state[FILE_MANIFEST], "filename", "processed") == {
        "photo": False
    }


@pytest.mark.parametrize(
    "line",
    [
        "rollback --state s",
        "sync --state s --destination d --api a",
        "query nonsense d",
        "query file_drift d --account a",
    ],
)
def test_rejects_missing_or_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(*line.split())
