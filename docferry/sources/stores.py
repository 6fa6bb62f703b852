"""Object store clients. They are pickled and sent to the tasks, so they hold no open connection."""

from __future__ import annotations

import errno
import hashlib
import io
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from itertools import accumulate
from typing import NamedTuple, Protocol

from pyarrow import fs

from docferry.sources.calls import ServiceError

# The extended attribute from which desktop tools and web servers read a file's MIME type.
MIME_TYPE_XATTR = "user.mime_type"
# Objects that can't be stored at their keys are written to this folder, named by a hash of the key.
FALLBACK_FOLDER = ".%displaced"

_HADOOP_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BUCKET_TYPES = {"s3", "gcs", "abfs"}
_PARTIAL_PREFIX = ".%partial-"

# Length limits for POSIX file names and paths, and for bucket keys.
_MAX_NAME_BYTES = 255
_MAX_PATH_BYTES = 4095
_MAX_KEY_BYTES = 1024

# Transient error messages from Arrow's S3, GCS and Azure clients, keyed by the equivalent HTTP status.
_TRANSIENT_ERROR_PATTERNS = {
    429: r"AWS Error THROTTLING|Status\(RESOURCE_EXHAUSTED",
    500: r"AWS Error INTERNAL_FAILURE|Status\(INTERNAL",
    503: r"AWS Error (SLOW_DOWN|SERVICE_UNAVAILABLE|NETWORK_CONNECTION)|Status\(UNAVAILABLE",
    504: r"AWS Error REQUEST_TIMEOUT|Status\(DEADLINE_EXCEEDED",
}
_HTTP_STATUS_PATTERN = re.compile(r"(?:HTTP status |Azure Error: \[\w*\] )(\d{3})\b")
_TRANSIENT_ERRNOS = {
    errno.EAGAIN: 503,
    errno.EBUSY: 503,
    errno.ECONNRESET: 503,
    errno.ESTALE: 503,
    errno.ETIMEDOUT: 504,
}
# Error codes for a missing directory, a file/directory conflict, or a name that is too long.
_PATH_ERRNOS = {errno.ENOENT, errno.ENOTDIR, errno.EISDIR, errno.ENAMETOOLONG}


class StoredObject(NamedTuple):
    """An object's path relative to the store's root, and whether its content type was stored with it."""

    stored_path: str
    has_type: bool


class ObjectStore(Protocol):
    """The sync's storage interface. Both methods must be idempotent, and raise ``ServiceError`` to trigger a retry.

    They may return ``None`` if the object was stored at its key with its content type.
    """

    def put(
        self, key: str, chunks: Iterable[bytes], content_type: str
    ) -> StoredObject | None:
        """Overwrite the object. The download has already finished, so a source failure can't interrupt ``chunks``."""

    def create_folder(self, key: str) -> StoredObject | None:
        """Create the folder if it doesn't exist. ``key`` ends in a slash."""


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path."""
    scheme, colon, rest = uri.partition(":")
    if uri.startswith("/") or not colon:
        return fs.LocalFileSystem(), os.path.abspath(uri)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.strip("/")
    file_system, path = fs.FileSystem.from_uri(
        f"{_HADOOP_SCHEMES.get(scheme, scheme)}:{rest}"
    )
    return file_system, path.rstrip("/")


def open_store(uri: str) -> BucketStore | DiskStore:
    file_system, root = resolve_file_system(uri)
    if file_system.type_name == "local":
        return LocalStore(file_system, root)
    return (BucketStore if file_system.type_name in _BUCKET_TYPES else DiskStore)(
        file_system, root
    )


class BucketStore:
    """Uploads objects of any size directly to their keys, with the content type as metadata.

    A fallback path is used only for an invalid key: one that is too long, or has an empty or dot segment.
    """

    def __init__(self, files: fs.FileSystem, root: str):
        self._files = files
        self._root = root

    def put(self, key: str, chunks: Iterable[bytes], content_type: str) -> StoredObject:
        stored_path = self._name(key)
        with _translate_transient_errors():
            _write(self._files, f"{self._root}/{stored_path}", chunks, content_type)
        return StoredObject(stored_path, True)

    def create_folder(self, key: str) -> StoredObject:
        stored_path = self._name(key[:-1], is_folder=True)
        with _translate_transient_errors():
            self._files.create_dir(f"{self._root}/{stored_path}")
        return StoredObject(f"{stored_path}/", False)

    def _name(self, key: str, is_folder: bool = False) -> str:
        _, _, full_key = f"{self._root}/{key}".partition("/")
        return (
            key
            if _is_safe_path(key) and len(full_key.encode()) <= _MAX_KEY_BYTES
            else _get_fallback_path(key, is_folder)
        )


class DiskStore:
    """Stores objects as files at their keys under a root. Each is renamed into place, so partial writes aren't visible.

    A fallback path is used only if the key is not a valid path, or causes a file/directory conflict.
    The content type is stored as an extended attribute where the file system supports it.
    """

    def __init__(self, files: fs.FileSystem, root: str):
        self._files = files
        self._root = root

    def put(self, key: str, chunks: Iterable[bytes], content_type: str) -> StoredObject:
        def create_parent_dir(path: str) -> None:
            self._files.create_dir(posixpath.dirname(path))

        def move_to(path: str) -> None:
            if posixpath.dirname(path) != posixpath.dirname(temp_path):
                create_parent_dir(path)
            self._files.move(temp_path, path)

        with _translate_transient_errors():
            stored_path = self._at_key_or_displaced(key, create_parent_dir)
            temp_path = posixpath.join(
                self._root,
                posixpath.dirname(stored_path),
                _PARTIAL_PREFIX + uuid.uuid4().hex,
            )
            if len(temp_path.encode()) > _MAX_PATH_BYTES:
                temp_path = f"{self._root}/{posixpath.basename(temp_path)}"
            try:
                _write(self._files, temp_path, chunks, content_type)
                has_type = self._label(temp_path, content_type)
                return StoredObject(self._at_key_or_displaced(key, move_to), has_type)
            except Exception:
                with suppress(OSError):
                    self._files.delete_file(temp_path)
                raise

    def create_folder(self, key: str) -> StoredObject:
        with _translate_transient_errors():
            stored_path = self._at_key_or_displaced(
                key[:-1], self._files.create_dir, is_folder=True
            )
        return StoredObject(f"{stored_path}/", False)

    def _at_key_or_displaced(
        self, key: str, action: Callable[[str], None], is_folder: bool = False
    ) -> str:
        """Run ``action`` on the key's path if usable, otherwise on its fallback, and return the relative path used."""
        path = f"{self._root}/{key}"
        segments = key.split("/")
        max_segment_bytes = max(len(segment.encode()) for segment in segments)
        if (
            _is_safe_path(key)
            and max_segment_bytes <= _MAX_NAME_BYTES
            and len(path.encode()) <= _MAX_PATH_BYTES
        ):
            try:
                action(path)
                return key
            except OSError:
                *ancestors, target = self._files.get_file_info(
                    list(accumulate([self._root, *segments], posixpath.join))
                )
                conflicting_type = (
                    fs.FileType.File if is_folder else fs.FileType.Directory
                )
                if target.type != conflicting_type and not any(
                    entry.is_file for entry in ancestors
                ):
                    raise
        key = _get_fallback_path(key, is_folder)
        action(f"{self._root}/{key}")
        return key

    def _label(self, path_or_fd: str | int, content_type: str) -> bool:
        if self._files.type_name == "local":
            with suppress(OSError, AttributeError):
                os.setxattr(path_or_fd, MIME_TYPE_XATTR, content_type.encode())
                return True
        return False


class LocalStore(DiskStore):
    """A ``DiskStore`` on a mounted disk, with a fast path for the common case where the parent directory exists.

    The fast path uses plain system calls. Only if it fails is the key fully checked and the directory created.
    """

    def put(self, key: str, chunks: Iterable[bytes], content_type: str) -> StoredObject:
        # Iterators skip the fast path because they can't be replayed if it fails.
        if _is_safe_path(key) and not isinstance(chunks, Iterator):
            try:
                return StoredObject(
                    key,
                    self._put_in_folder(f"{self._root}/{key}", chunks, content_type),
                )
            except OSError as error:
                if error.errno not in _PATH_ERRNOS:
                    with _translate_transient_errors():
                        raise
        return super().put(key, chunks, content_type)

    def _put_in_folder(
        self, path: str, chunks: Iterable[bytes], content_type: str
    ) -> bool:
        temp_path = f"{path.rpartition('/')[0]}/{_PARTIAL_PREFIX}{os.urandom(16).hex()}".encode()
        out = io.BufferedWriter(io.FileIO(temp_path, "x"))
        try:
            with out:
                out.writelines(chunks)
                has_type = self._label(out.fileno(), content_type)
            os.replace(temp_path, path.encode())
            return has_type
        except Exception:
            with suppress(OSError):
                os.remove(temp_path)
            raise


def _is_safe_path(key: str) -> bool:
    """Return whether the key is a normalized relative path with no NUL characters, outside the fallback folder."""
    segments = key.split("/")
    return (
        "\0" not in key
        and segments[0] != FALLBACK_FOLDER
        and {"", ".", ".."}.isdisjoint(segments)
    )


def _get_fallback_path(key: str, is_folder: bool) -> str:
    digest = hashlib.sha256(key.encode()).hexdigest()
    return f"{FALLBACK_FOLDER}/{digest[:2]}/{digest}{'.folder' if is_folder else ''}"


def _write(
    files: fs.FileSystem, path: str, chunks: Iterable[bytes], content_type: str
) -> None:
    with files.open_output_stream(
        path, compression=None, metadata={"Content-Type": content_type}
    ) as out:
        for chunk in chunks:
            out.write(chunk)


@contextmanager
def _translate_transient_errors() -> Iterator[None]:
    """Re-raise transient errors as ``ServiceError``.

    Arrow raises ``OSError`` for every failure, so the status has to be inferred from the errno or the message.
    """
    try:
        yield
    except OSError as error:
        matched_statuses = (
            status
            for status, pattern in _TRANSIENT_ERROR_PATTERNS.items()
            if re.search(pattern, str(error))
        )
        http_match = _HTTP_STATUS_PATTERN.search(str(error))
        status = _TRANSIENT_ERRNOS.get(error.errno) or next(
            matched_statuses, http_match and int(http_match[1])
        )
        if status in _TRANSIENT_ERROR_PATTERNS:
            raise ServiceError(status) from error
        raise
