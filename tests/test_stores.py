"""Tests for the built-in object stores, using the local filesystem and mock buckets."""

import errno
import os
import pickle
from unittest.mock import MagicMock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from docferry.sources.calls import (
    FOLDER_RETRY_POLICY,
    UPLOAD_RETRY_POLICY,
    ServiceError,
)
from docferry.sources.stores import (
    FALLBACK_FOLDER,
    MIME_TYPE_XATTR,
    BucketStore,
    DiskStore,
    open_store,
)
from tests.support.services import (
    PDF,
    PNG,
    EventLog,
    RecordingClock,
    read_files_recursively,
)

# Synthetic errors that mimic the messages from Arrow's filesystem clients.
TRANSIENT_ERRORS = [
    OSError(
        "When uploading part for key 'a': AWS Error SLOW_DOWN during UploadPart operation: slow down"
    ),
    OSError(
        "When creating key 'a': AWS Error UNKNOWN (HTTP status 500) during PutObject operation"
    ),
    OSError("google::cloud::Status(UNAVAILABLE: Retry policy exhausted)"),
    OSError(errno.ETIMEDOUT, "timed out"),
]
KEY_PARTS = ["a", "/", ".", "%", FALLBACK_FOLDER, "\0", "é" * 130, "a/" * 40]
KEYS = st.lists(st.sampled_from(KEY_PARTS), max_size=6).map("".join)


def make_flaky_filesystem(method_name, error):
    """Return a local filesystem whose given method raises the error on its first two calls."""
    local_fs = fs.LocalFileSystem()
    pending_errors = [error, error]
    flaky_fs = MagicMock(wraps=local_fs, type_name="local")

    def flaky_method(*args, **kwargs):
        if pending_errors:
            raise pending_errors.pop()
        return getattr(local_fs, method_name)(*args, **kwargs)

    setattr(flaky_fs, method_name, flaky_method)
    return flaky_fs


@pytest.mark.parametrize(
    "key",
    [
        "Clients/Acme Inc./README",
        "100%.pdf",
        "é" * 127,
        ("d" * 200 + "/") * 15 + "deep.pdf",
    ],
)
def test_valid_path_key_is_stored_unchanged(tmp_path, key):
    store = open_store(str(tmp_path))
    assert store.put(key, [PDF], "application/pdf").stored_path == key
    assert store.create_folder(f"Acme Inc./{key}/").stored_path == f"Acme Inc./{key}/"
    assert (
        read_files_recursively(tmp_path) == {key: PDF}
        and (tmp_path / "Acme Inc." / key).is_dir()
    )


def test_file_folder_collision_relocates_only_the_later_key(tmp_path):
    store = open_store(str(tmp_path))
    keys = ["file", "folder/inside", "file/inside", "folder", "file/", "folder/"]
    results = [
        (
            store.create_folder(key)
            if key.endswith("/")
            else store.put(key, [key.encode()], "")
        )
        for key in keys
    ]
    assert [result.stored_path == key for result, key in zip(results, keys)] == [
        True,
        True,
        False,
        False,
        False,
        True,
    ]
    assert read_files_recursively(tmp_path) == {
        result.stored_path: key.encode() for result, key in zip(results, keys[:4])
    }


def test_unnamed_file_with_same_key_as_folder_gets_distinct_path(tmp_path):
    store = open_store(str(tmp_path))
    store.create_folder("a/./")
    assert (
        tmp_path / store.put("a/./", [PDF], "application/pdf").stored_path
    ).read_bytes() == PDF


@settings(deadline=None, max_examples=50)
@given(st.lists(KEYS, min_size=2, max_size=20, unique=True))
def test_arbitrary_keys_are_stored_at_unique_paths_under_root(tmp_path_factory, keys):
    root = tmp_path_factory.mktemp("store")
    paths = [
        open_store(str(root)).put(key, [key.encode()], "text/plain").stored_path
        for key in keys
    ]
    assert len(set(paths)) == len(keys) and read_files_recursively(root) == dict(
        zip(paths, map(str.encode, keys))
    )


def test_local_put_sets_mime_type_xattr_or_reports_it_missing(tmp_path, monkeypatch):
    store = open_store(f"file://{tmp_path}")
    if store.put("a.txt", [PNG], "image/png").has_type:
        assert os.getxattr(tmp_path / "a.txt", MIME_TYPE_XATTR) == b"image/png"
    monkeypatch.setattr(
        os,
        "setxattr",
        MagicMock(side_effect=OSError(errno.ENOTSUP, "no attributes")),
        raising=False,
    )
    assert store.put("b.txt", [PNG], "image/png") == ("b.txt", False)


def test_local_put_skips_create_dir_for_existing_folder(tmp_path, monkeypatch):
    mock_fs = MagicMock(wraps=fs.LocalFileSystem(), type_name="local")
    monkeypatch.setattr(fs, "LocalFileSystem", lambda: mock_fs)
    store = open_store(str(tmp_path))
    for name in "abc":
        store.put(f"folder/{name}", [PDF, PNG], "application/pdf")
    assert mock_fs.create_dir.call_count == 1
    assert read_files_recursively(tmp_path) == {
        f"folder/{name}": PDF + PNG for name in "abc"
    }


def test_local_write_timeout_is_retryable_and_preserves_existing_object(
    tmp_path, monkeypatch
):
    store = open_store(str(tmp_path))
    store.put("a", [PDF], "application/pdf")
    with monkeypatch.context() as patch, pytest.raises(ServiceError, match="504"):
        patch.setattr(os, "replace", MagicMock(side_effect=TRANSIENT_ERRORS[-1]))
        store.put("a", [PNG], "image/png")
    assert os.listdir(tmp_path) == ["a"] and read_files_recursively(tmp_path) == {
        "a": PDF
    }


def test_bucket_put_writes_directly_to_key_with_content_type_metadata():
    assert isinstance(
        pickle.loads(pickle.dumps(open_store("gs://anonymous@bucket/root/"))),
        BucketStore,
    )
    mock_fs = MagicMock()
    BucketStore(mock_fs, "bucket").put("Acme Inc./100%.gz", [PDF], "application/pdf")
    mock_fs.open_output_stream.assert_called_once_with(
        "bucket/Acme Inc./100%.gz",
        compression=None,
        metadata={"Content-Type": "application/pdf"},
    )
    mock_fs.move.assert_not_called()


@pytest.mark.parametrize("kind", [DiskStore, BucketStore])
@pytest.mark.parametrize(
    "fault",
    TRANSIENT_ERRORS,
    ids=["slow down", "stated status", "unavailable", "timeout"],
)
def test_store_succeeds_after_two_transient_errors(tmp_path, kind, fault):
    root = tmp_path / "store"
    clock = RecordingClock(EventLog(tmp_path / "journal"))
    calls = []
    folder_store, object_store = (
        kind(make_flaky_filesystem(method_name, fault), str(root))
        for method_name in ("create_dir", "open_output_stream")
    )
    FOLDER_RETRY_POLICY.run(lambda: folder_store.create_folder("a/"), clock, calls)
    UPLOAD_RETRY_POLICY.run(
        lambda: object_store.put("a/b.pdf", [PDF], "application/pdf"), clock, calls
    )
    assert [call["status"] == 200 for call in calls] == [False, False, True] * 2
    assert read_files_recursively(root) == {"a/b.pdf": PDF}


def test_permanent_error_is_not_retried_or_treated_as_collision(tmp_path):
    with pytest.raises(PermissionError):
        DiskStore(
            make_flaky_filesystem("create_dir", OSError(errno.EACCES, "denied")),
            str(tmp_path),
        ).create_folder("a/")
