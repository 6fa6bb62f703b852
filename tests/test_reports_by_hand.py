"""Test reports, sync status and batch plans on small inputs with hand-computed expected results."""

from datetime import date, timedelta
from functools import partial

import pytest

from docferry.functions.times import EPOCH, MICROSECOND
from docferry.queries import estimates, operations, reports
from docferry.schemas import (
    ACCOUNTS,
    DOC_FOLDERS,
    DOC_REGISTRY,
    FILE_MANIFEST,
    FOLDER_MANIFEST,
    SOURCE_ITEMS,
    STORE_ERRORS,
    SYNC_STATE,
    TRANSFER_CALLS,
)
from tests.support.rows import document, file, folder, seen
from tests.support.tables import RUN_TIME, assert_rows, write_folder

DAY = timedelta(days=1)
PENDING_FILE_FIELDS = {"status": "New", "file_type": "image/png"}


@pytest.fixture
def given(tmp_path):
    return partial(write_folder, tmp_path)


@pytest.mark.parametrize(
    ("checkpoint", "last_sync"),
    [("2026-03-02T03:00+01:00", RUN_TIME - DAY), ("junk", RUN_TIME)],
)
def test_sync_status(spark, given, checkpoint, last_sync):
    tables = {
        SYNC_STATE: [
            ("last_sync_completed_at", checkpoint, RUN_TIME),
            ("other", "2020-01-01", RUN_TIME),
        ],
        FILE_MANIFEST: [
            file(1),
            file(2, processed=False, exported_at=RUN_TIME - 9 * DAY),
        ],
        FOLDER_MANIFEST: [
            folder(1, "a"),
            folder(2, "refused/", False),
            folder(3, "a/b/c", False),
            folder(4, "a/b/c/d", False),
        ],
        STORE_ERRORS: [("refused/", 403)],
    }
    assert_rows(
        operations.sync_status(spark, given(tables)), (last_sync, RUN_TIME, 1, 3, 2)
    )


def test_sync_status_before_first_run(spark, given):
    assert_rows(
        operations.sync_status(spark, given({STORE_ERRORS: []})),
        (EPOCH, EPOCH, 0, 0, None),
    )


def test_carry_over_work(spark, given):
    long_ago = RUN_TIME - 900 * DAY
    almost_a_day_ago = RUN_TIME - DAY + MICROSECOND
    future_time = RUN_TIME + MICROSECOND
    tables = {
        ACCOUNTS: [("A", "C/A/")],
        FOLDER_MANIFEST: [folder(1, "C/A", False, long_ago), folder(2, "C/B")],
        FILE_MANIFEST: [
            file(1, processed=False, exported_at=almost_a_day_ago),
            file(2, "C/A", exported_at=RUN_TIME - DAY),
            file(3, "C/a", exported_at=future_time),
            file(4, "C/A"),
            file(5, "C/A"),
        ],
        DOC_REGISTRY: [
            document("due", "f4", "A", **PENDING_FILE_FIELDS),
            document("deleted", "f5", "A", deleted_at=RUN_TIME, **PENDING_FILE_FIELDS),
            document("uploaded by hand", "other", "A", **PENDING_FILE_FIELDS),
        ],
    }
    assert_rows(
        operations.carry_over_work(spark, given(tables)),
        ("create", "d1", long_ago, 900),
        ("copy", "f1", almost_a_day_ago, 0),
        ("register", "f2", RUN_TIME - DAY, 1),
        ("await_account", "f3", future_time, -1),
        ("enqueue", "due", RUN_TIME, 0),
    )


def test_plan_file_batches(spark, given):
    files = [
        file(number, size=None if number == 2 else 1, processed=False)
        for number in range(0, 84, 2)
    ] + [file(3)]
    assert_rows(
        operations.plan_file_batches(spark, given({FILE_MANIFEST: files[::-1]})),
        (1, 0, 40, tuple(range(2, 41, 2)), 19),
        (2, 40, 80, tuple(range(42, 81, 2)), 20),
        (3, 80, 82, (82,), 1),
    )


def test_plan_folder_batches(spark, given):
    folders = [folder(number, f"a/{number}", False) for number in range(10, 111)]
    folders += [
        folder(1, "a/b/c/d", False),
        folder(2, "done"),
        folder(3, "refused", False),
        folder(500, "top", False),
    ]
    batches_df = operations.plan_folder_batches(
        spark, given({FOLDER_MANIFEST: folders, STORE_ERRORS: [("refused/", 403)]})
    )
    assert_rows(
        batches_df,
        (500, "top", 0, 1, 1),
        *((number, f"a/{number}", 1, 2, number - 9) for number in range(10, 110)),
        (110, "a/110", 1, 3, 1),
        (1, "a/b/c/d", 3, 4, 1),
    )


def test_plan_backfill_batches(spark, given):
    excluded_documents = [
        document("at the root", "f2", "A"),
        document("filed", "f1", "A", folder_id="x"),
        document("deleted", "f1", "A", deleted_at=RUN_TIME),
        document("no account", "f1", None),
        document("not staged", "f3", "A"),
    ]
    tables = {
        FOLDER_MANIFEST: [folder(number, "a") for number in range(502)],
        FILE_MANIFEST: [file(1, "C/A/Tax"), file(2, "C/A/")],
        DOC_REGISTRY: [
            document("a", "f1", "A"),
            document("B", "f1", "unknown"),
            *excluded_documents,
        ],
    }
    assert_rows(
        operations.plan_backfill_batches(spark, given(tables)),
        ("folders", 1, tuple(map(str, range(1, 501))), "500", 500),
        ("folders", 2, ("501",), "501", 1),
        ("documents", 1, ("B", "a"), "a", 2),
    )


def test_progress_storage_and_queue_reports(spark, given):
    data_dir = given(
        {
            ACCOUNTS: [("A", "C/A/", "G"), ("idle", None)],
            FILE_MANIFEST: [
                file(1, "C/A", size=9),
                file(2, "C/A/x", size=4, processed=False),
                file(3, "C/A", processed=False),
            ],
            DOC_FOLDERS: [
                ("live", "A", "x", "x"),
                ("deleted", "A", "y", "y", None, RUN_TIME),
            ],
            DOC_REGISTRY: [
                document(
                    "due",
                    "f1",
                    "A",
                    file_size_bytes=9,
                    folder_id="live",
                    **PENDING_FILE_FIELDS,
                ),
                document(
                    "queued",
                    "f1",
                    "A",
                    enqueued_at=RUN_TIME - DAY,
                    priority=2,
                    **PENDING_FILE_FIELDS,
                ),
                document(
                    "ownerless",
                    None,
                    None,
                    file_size_bytes=1,
                    status="New",
                    enqueued_at=RUN_TIME,
                ),
                document(
                    "deleted",
                    "f1",
                    "A",
                    file_size_bytes=50,
                    enqueued_at=RUN_TIME,
                    deleted_at=RUN_TIME,
                    **PENDING_FILE_FIELDS,
                ),
            ],
        }
    )
    assert_rows(
        reports.account_progress(spark, data_dir),
        ("A", 3, 1, 4, 2, 1, 1, 1),
        ("idle", 0, 0, 0, 0, 0, 0, 0),
    )
    assert_rows(
        reports.storage_rollup(spark, data_dir),
        ("account_type", "A", "image/png", 2, 9, 1),
        ("account_type", None, None, 1, 1, 0),
        ("account", "A", None, 2, 9, 1),
        ("account", None, None, 1, 1, 0),
        ("type", None, "image/png", 2, 9, 1),
        ("type", None, None, 1, 1, 0),
        ("total", None, None, 3, 10, 1),
    )
    assert_rows(
        reports.queue_by_match_group(spark, data_dir),
        ("G", 2, 2, 1, 1, 9, RUN_TIME - DAY),
        (None, None, 1, 0, 0, 1, RUN_TIME),
    )


def test_daily_intake(spark, given):
    midnight = RUN_TIME.replace(hour=0)
    files = [
        file(
            1,
            size=5,
            exported_at=midnight - MICROSECOND,
            modified_at=midnight - DAY - MICROSECOND,
        ),
        file(
            2,
            exported_at=midnight - DAY,
            modified_at=midnight - 2 * DAY - MICROSECOND,
            processed=False,
        ),
        file(3, size=1, exported_at=midnight + 6 * DAY),
    ]
    assert_rows(
        reports.daily_intake(spark, given({FILE_MANIFEST: files})),
        (date(2026, 3, 2), 2, 5, 1, 1, 2, 2),
        *((date(2026, 3, day), 0, 0, 0, 0, 2, 2) for day in range(3, 9)),
        (date(2026, 3, 9), 1, 1, 0, 0, 1, 3),
    )


def test_subtree_totals(spark, given):
    folders = [
        seen(item_id, parent_id, "folder")
        for item_id, parent_id in ("10", "21", "32", "40")
    ]
    files = [
        seen("f", "1", size=5),
        seen("f", "3", size=5),
        seen("g", "3", size=2),
        seen("h", "3"),
        seen("i", "0", size=9),
    ]
    assert_rows(
        reports.subtree_totals(spark, given({SOURCE_ITEMS: folders + files})),
        ("1", "Clients/a", 1, 3, 2, 7, 2),
        ("2", "Clients/a/a", 0, 2, 1, 2, 1),
        ("3", "Clients/a/a/a", 2, 2, 0, 2, 0),
        ("4", "Clients/a", 0, 0, 0, 0, 0),
    )


def test_run_history(spark, given):
    attempts = [
        ("at once", 0, 409),
        ("retried", 0, 503),
        ("retried", 1, 200),
        ("failed", 0, None),
    ]
    calls = [
        (
            n,
            RUN_TIME,
            "create_folder",
            item_id,
            attempt,
            RUN_TIME + timedelta(seconds=n),
            status,
            None,
            250,
        )
        for n, (item_id, attempt, status) in enumerate(attempts)
    ]
    history_df = reports.run_history(
        spark,
        given(
            {
                TRANSFER_CALLS: [
                    *calls,
                    *calls,
                    (9, RUN_TIME, "upload", "f", 0, RUN_TIME, 409),
                ]
            }
        ),
    )
    assert_rows(
        history_df,
        (RUN_TIME, "create_folder", 3, 1, 1, 3250),
        (RUN_TIME, "upload", 1, 0, 1, 0),
    )


def test_audit_sample(spark, given):
    documents = [document(id_, None, "A") for id_ in "abcdef"] + [
        document("g", "f1", "B"),
        document("h", None, None),
    ]
    sample_df = estimates.audit_sample(
        spark,
        given(
            {DOC_REGISTRY: [*documents, document("i", None, "B", deleted_at=RUN_TIME)]}
        ),
    )
    # The MD5 digests of a to f start with 0c, 92, 4a, 82, e1 and 8f.
    expected_rows = (
        (id_, "A", None, rank, 1.2) for rank, id_ in enumerate("acdfb", start=1)
    )
    assert_rows(sample_df, *expected_rows, ("g", "B", "f1", 1, 1.0))
