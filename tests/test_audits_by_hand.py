"""Tests for every audit verdict and finding, using small inputs with hand-computed expected results."""

import hashlib
from datetime import timedelta
from functools import partial

import pytest

from docferry.queries import (
    account_audits,
    catalogue_audits,
    cataloguing,
    source_audits,
    store_audits,
)
from docferry.schemas import (
    ACCOUNTS,
    DOC_FOLDERS,
    DOC_REGISTRY,
    FILE_MANIFEST,
    FOLDER_MANIFEST,
    SOURCE_BLOBS,
    SOURCE_ITEMS,
    STORE_OBJECTS,
    TRANSFER_CALLS,
)
from tests.support.rows import document, file, folder, seen
from tests.support.services import PDF, PNG
from tests.support.tables import RUN_TIME, assert_rows, write_folder

PREVIOUS_RUN_TIME = RUN_TIME - timedelta(days=1)


@pytest.fixture
def given(tmp_path):
    return partial(write_folder, tmp_path)


def test_file_and_folder_drift(spark, given):
    names = {"same": "a", "renamed": "A", "resized": "a", "later": "a", "earlier": "a"}
    modified_times = {
        "later": "2026-03-03T02:00:01Z",
        "earlier": "2026-03-03T02:30+01:00",
    }
    listing = [
        seen("d1", "0", "folder", "Acme"),
        seen("d2", "0", "folder", "New"),
        seen("moved", "d2"),
        seen("new", "d2"),
    ]
    listing += [
        seen(
            id_,
            "d1",
            name=name,
            size=2 if id_ == "resized" else None,
            time=modified_times.get(id_),
        )
        for id_, name in names.items()
    ]
    paths = dict.fromkeys([*names, "missing"], "Clients/Acme") | {
        "moved": "Clients/Old"
    }
    data_dir = given(
        {
            SOURCE_ITEMS: [*listing, seen("missing", "d1", at=PREVIOUS_RUN_TIME)],
            FILE_MANIFEST: [
                file(n, path, "a", 1, document_id=id_, modified_at=RUN_TIME)
                for n, (id_, path) in enumerate(paths.items())
            ],
            FOLDER_MANIFEST: [
                folder(1, "Clients/Acme"),
                folder(2, "Clients/Old"),
                folder(3, "Clients/Gone"),
            ],
        }
    )
    assert_rows(
        source_audits.file_drift(spark, data_dir),
        ("missing", True, False, False, False, None, None),
        ("renamed", False, True, False, False, "A", "Clients/Acme"),
        ("moved", False, False, True, False, "a", "Clients/New"),
        ("resized", False, False, False, True, "a", "Clients/Acme"),
        ("later", False, False, False, True, "a", "Clients/Acme"),
    )
    assert_rows(
        source_audits.folder_drift(spark, data_dir),
        ("d2", "Clients/Old", "Clients/New", 2, 1),
        ("d3", "Clients/Gone", None, 0, 0),
    )


def test_listing_changes(spark, given):
    previous = [
        seen(id_, "1", at=PREVIOUS_RUN_TIME)
        for id_ in ("same", "removed", "moved", "renamed", "edited")
    ]
    current = [
        seen("same", "1"),
        seen("same", "2"),
        seen("moved", "2", name="b"),
        seen("renamed", "1", name="b", size=5),
    ]
    current += [
        seen("edited", "1", size=5),
        seen("same", "1", "folder"),
        seen("link", "1", "web_link"),
    ]
    assert_rows(
        source_audits.listing_changes(spark, given({SOURCE_ITEMS: previous + current})),
        (RUN_TIME, "folder", "same", "added", None, "1", None, "a"),
        (RUN_TIME, "file", "removed", "removed", "1", None, "a", None),
        (RUN_TIME, "file", "moved", "moved", "1", "2", "a", "b"),
        (RUN_TIME, "file", "renamed", "renamed", "1", "1", "a", "b"),
        (RUN_TIME, "file", "edited", "edited", "1", "1", "a", "a"),
    )


def test_unreachable_items(spark, given):
    folders = [
        seen(item_id, parent_id, "folder")
        for item_id, parent_id in ("ab", "ba", "cz", "d0", "dz", "0z")
    ]
    files = [seen("f", "c"), seen("f", "a"), seen("g", "d"), seen("h", "g")]
    assert_rows(
        source_audits.unreachable_items(spark, given({SOURCE_ITEMS: folders + files})),
        ("folder", "a", "b", "cycle"),
        ("folder", "b", "a", "cycle"),
        ("folder", "c", "z", "missing_ancestor"),
        ("file", "f", "a", "cycle"),
        ("file", "h", "g", "missing_ancestor"),
    )


def test_audit_retries(spark, given):
    # (operation, attempt, previous status, previous Retry-After, seconds between start times, expected verdict)
    # The previous call always takes 500 ms.
    cases = [
        ("download", 1, 502, None, 1.5, "ok"),
        ("download", 1, 502, None, 1.499999, "too_early"),
        ("download", 3, 429, 0, 0.5, "ok"),
        ("download", 1, 429, 9, 9.4, "too_early"),
        ("upload", 1, 429, 9, 1.5, "ok"),
        ("upload", 1, 502, None, 60, "not_retryable"),
        ("upload", 1, None, None, 60, "not_retryable"),
        ("upload", 4, 503, None, 8.5, "ok"),
        ("upload", 5, 503, None, 60, "over_limit"),
        ("create_folder", 4, 503, None, 60, "over_limit"),
    ]
    calls = [(99, RUN_TIME, "upload", "alone", 2, RUN_TIME)] * 2
    expected = [(99, "upload", "alone", 2, None, "no_previous")]
    for n, (operation, attempt, status, retry_after, gap_seconds, verdict) in enumerate(
        cases
    ):
        calls.append(
            (
                n,
                RUN_TIME,
                operation,
                str(n),
                attempt - 1,
                RUN_TIME,
                status,
                retry_after,
                500,
            )
        )
        calls.append(
            (
                50 + n,
                RUN_TIME,
                operation,
                str(n),
                attempt,
                RUN_TIME + timedelta(seconds=gap_seconds),
            )
        )
        expected.append((50 + n, operation, str(n), attempt, n, verdict))
    assert_rows(
        source_audits.audit_retries(spark, given({TRANSFER_CALLS: calls})).filter(
            "call_id >= 50"
        ),
        *expected,
    )


def test_object_key_collisions(spark, given):
    files = [
        file(10, "a", "b", 7),
        file(2, "", "a/b", 5, processed=False),
        file(3, "a", "b"),
        file(4, "a", "B", 1),
    ]
    collisions_df = store_audits.object_key_collisions(
        spark, given({FILE_MANIFEST: files})
    )
    assert_rows(collisions_df, ("a/b", 3, 2, ("f2", "f3", "f10"), "f10", 5))


def test_reconcile_objects(spark, given):
    copied = [
        file(n, "", key, 5, content_type="t")
        for n, key in enumerate(["sound", "missing", "short", "retyped"])
    ]
    pending = [
        file(n, "", key, 9, processed=False)
        for n, key in enumerate(["sound", "unmarked", "waiting"], start=4)
    ]
    objects = [
        ("sound", 5, "t"),
        ("short", 4, None),
        ("retyped", 5, None),
        ("unmarked", 1),
        ("stray", 2),
        ("folder/", 0),
    ]
    assert_rows(
        store_audits.reconcile_objects(
            spark, given({FILE_MANIFEST: copied + pending, STORE_OBJECTS: objects})
        ),
        ("missing", "missing", "f1", 5, None),
        ("short", "size_differs", "f2", 5, 4),
        ("retyped", "type_differs", "f3", 5, 5),
        ("unmarked", "unmarked", "f5", 9, 1),
        ("stray", "stray", None, None, 2),
    )


def test_reconcile_folder_objects(spark, given):
    folders = [
        folder(1, "ok//"),
        folder(2, "ok", False),
        folder(3, "a_"),
        folder(4, "b", False),
        folder(5, "c", False),
    ]
    objects = [(key, 0) for key in ("ok/", "b/", "s/", "a_/x", "a_/y/z", "ax/x", "s/x")]
    findings_df = store_audits.reconcile_folder_objects(
        spark, given({FOLDER_MANIFEST: folders, STORE_OBJECTS: objects})
    )
    assert_rows(
        findings_df, ("a_/", "missing", 2), ("b/", "unmarked", 0), ("s/", "stray", 1)
    )


def test_checksum_verification(spark, given):
    empty_md5 = hashlib.md5(b"").hexdigest()
    pdf_md5 = hashlib.md5(PDF).hexdigest()
    tables = {
        FILE_MANIFEST: [
            *(file(n, "", key) for n, key in enumerate("xabaa")),
            file(5, "", "a", processed=False),
        ],
        SOURCE_BLOBS: [
            ("f0", PDF, 200),
            ("f1", PDF, 503),
            ("f2", PDF, 200),
            ("f3", None, 200),
            ("f4", PDF, 200),
        ],
        STORE_OBJECTS: [("a", 0, None, empty_md5), ("b", 0)],
    }
    assert_rows(
        store_audits.verify_copied_bytes(spark, given(tables)),
        ("f0", "x", pdf_md5, "no_object"),
        ("f1", "a", None, "no_source"),
        ("f2", "b", pdf_md5, "no_checksum"),
        ("f3", "a", empty_md5, "match"),
        ("f4", "a", pdf_md5, "differs"),
    )


def test_content_type_mismatches(spark, given):
    cases = [
        ("a.b.PDF", None),
        ("c.pdf", None),
        ("photo", "image/jpeg"),
        ("right.png", "image/png"),
        ("gone", None),
    ]
    tables = {
        FILE_MANIFEST: [
            file(n, "", name, content_type=declared_type)
            for n, (name, declared_type) in enumerate(cases)
        ],
        SOURCE_BLOBS: [
            ("f0", PDF, 200),
            ("f1", PDF, 200),
            ("f2", PNG, 200),
            ("f3", PNG, 200),
            ("f4", None, 404),
        ],
    }
    assert_rows(
        store_audits.content_type_mismatches(spark, given(tables)),
        (True, "pdf", None, "application/pdf", 2, True),
        (True, "", "image/jpeg", "image/png", 1, False),
    )


def test_account_ownership_audits(spark, given):
    data_dir = given(
        {
            ACCOUNTS: [
                ("A", "C/Beta"),
                ("B", "C/BetaMax/"),
                ("C", "C/BetaMax/"),
                ("D", "C/Beta/Tax/"),
                ("E", None),
                ("F", "C/_"),
            ],
            FILE_MANIFEST: [
                file(1, "C/BetaMax"),
                file(2, "C/Beta"),
                file(3, "C/beta/x", size=4, exported_at=PREVIOUS_RUN_TIME),
                file(4, "C/beta", processed=False),
                file(5, ""),
            ],
            FOLDER_MANIFEST: [
                folder(1, "C/Beta"),
                folder(2, "C/Beta/Tax"),
                folder(3, "C/Beta/Tax/Q1/"),
            ],
            DOC_REGISTRY: [
                document("r1", "f1", "B", deleted_at=RUN_TIME),
                document("r2", "f2", "A"),
                document("r3", "f2", "unknown"),
                document("r4", "f2", "B", deleted_at=RUN_TIME),
                document("r5", "elsewhere", "A"),
            ],
        }
    )
    assert_rows(
        account_audits.match_files_to_accounts(spark, data_dir),
        ("f1", "A", 3, False),
        ("f1", "B", 3, True),
        ("f1", "C", 3, False),
        ("f2", "A", 1, True),
    )
    assert_rows(
        account_audits.match_folders_to_accounts(spark, data_dir),
        ("d2", "A", "Tax", "Tax", None),
        ("d3", "A", "Tax/Q1", "Q1", "Tax"),
        ("d3", "D", "Tax/Q1", "Q1", "Tax"),
    )
    assert_rows(
        account_audits.unmatched_top_folders(spark, data_dir),
        ("C/beta", 2, 1, 4, PREVIOUS_RUN_TIME),
        ("", 1, 1, 0, RUN_TIME),
    )
    assert_rows(
        account_audits.overlapping_account_roots(spark, data_dir),
        ("A", "B", "partial_name", 1),
        ("A", "C", "partial_name", 1),
        ("A", "D", "nested", 0),
        ("B", "C", "equal", 1),
    )
    assert_rows(
        account_audits.misrouted_documents(spark, data_dir),
        ("f1", "A", "blocked", "C/BetaMax"),
        ("f1", "C", "blocked", "C/BetaMax"),
        ("f2", "unknown", "unexpected", "C/Beta"),
    )


def test_referential_integrity_violations(spark, given):
    parents = {
        "top": ("A", None),
        "orphan": ("A", "?"),
        "foreign": ("X", "top"),
        "hidden": ("A", "deleted"),
    }
    folders = [
        (id_, account_id, "n", "p", parent_id)
        for id_, (account_id, parent_id) in parents.items()
    ]
    documents = [
        document("r0", "f1", "A", folder_id="?", deleted_at=RUN_TIME),
        document("r1", "f1", "A", folder_id="deleted"),
        document("r2", "f1", "A", folder_id="?"),
        document("r3", "f1", "X", folder_id="top"),
        document("r4", "f1", None, folder_id="top"),
        document("r5", "f1", None),
    ]
    data_dir = given(
        {
            ACCOUNTS: [("A",)],
            DOC_FOLDERS: [*folders, ("deleted", "A", "n", "p", "?", RUN_TIME)],
            DOC_REGISTRY: documents,
        }
    )
    assert_rows(
        catalogue_audits.check_state_references(spark, data_dir),
        ("doc_registry", "r2", "unknown_folder"),
        ("doc_registry", "r2", "repeated"),
        ("doc_registry", "r3", "unknown_account"),
        ("doc_registry", "r3", "foreign_folder"),
        ("doc_folders", "orphan", "unknown_parent"),
        ("doc_folders", "foreign", "unknown_account"),
        ("doc_folders", "foreign", "foreign_parent"),
        ("doc_folders", "hidden", "deleted_parent"),
    )


def test_folder_hierarchy_audits(spark, given):
    folders = [
        ("old", "A", "Tax", "Tax", None, RUN_TIME),
        ("new", "A", "Tax", "Tax"),
        ("year", "A", "2024", "Tax/2024", "old"),
        ("case", "A", "q1", "Tax/2024/Q1", "year"),
        ("bin", "A", "Bin", "Tax/Bin", "old", RUN_TIME),
        ("self", "A", "x", "x", "self"),
        ("lost", "A", "y", "y", "?"),
    ]
    documents = [
        document(f"in {id_}", "f1", "A", folder_id=id_)
        for id_ in ("new", "case", "bin", "self", "lost")
    ]
    data_dir = given(
        {
            DOC_FOLDERS: folders,
            DOC_REGISTRY: [
                *documents,
                document("deleted", "f1", "A", folder_id="old", deleted_at=RUN_TIME),
            ],
        }
    )
    assert_rows(
        catalogue_audits.audit_folder_paths(spark, data_dir),
        ("new", "A", "Tax", "Tax", "ok"),
        ("year", "A", "Tax/2024", "Tax/2024", "ok"),
        ("case", "A", "Tax/2024/Q1", "Tax/2024/q1", "differs"),
        ("self", "A", "x", None, "loop"),
        ("lost", "A", "y", None, "dangling"),
    )
    hidden_df = catalogue_audits.documents_under_deleted_folders(spark, data_dir)
    assert_rows(hidden_df, ("in case", "old", 2, "new"), ("in bin", "bin", 0, None))


def test_explain_unresolved_documents(spark, given):
    cases = [
        ("X", "C/A/Tax"),
        ("B", "C/A/Tax"),
        ("A", "C/A/Renamed"),
        ("B", "C/B/Deep"),
        ("A", "C/A/Tax"),
        ("A", "C/A"),
    ]
    tables = {
        ACCOUNTS: [("A", "C/A/"), ("B", "C/B/Deep/")],
        FOLDER_MANIFEST: [folder(1, "C/A/Tax"), folder(2, "C/B/Deep")],
        FILE_MANIFEST: [file(n, path) for n, (_, path) in enumerate(cases)],
        DOC_REGISTRY: [
            document(f"r{n}", f"f{n}", account_id)
            for n, (account_id, _) in enumerate(cases)
        ],
        DOC_FOLDERS: [],
    }
    assert_rows(
        cataloguing.explain_unresolved_documents(spark, given(tables)),
        ("r0", "f0", "X", "C/A/Tax", "Tax", "unknown_account"),
        ("r1", "f1", "B", "C/A/Tax", "Tax", "outside_root"),
        ("r2", "f2", "A", "C/A/Renamed", "Renamed", "folder_not_staged"),
        ("r3", "f3", "B", "C/B/Deep", "Deep", "at_deep_root"),
    )
