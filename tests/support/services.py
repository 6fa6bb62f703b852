"""Stand-ins for remote services. They run inside tasks, so they note what happens in a shared file."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

from pyspark import TaskContext

from docferry.sources.calls import Clock, ServiceError
from docferry.sources.stores import ObjectStore

PDF = b"%PDF-1.7 made up"
PNG = b"\x89PNG\r\n\x1a\n"
JPEG = b"\xff\xd8\xff\xe0\x00\x10JF"


@dataclass(frozen=True)
class EventLog:
    """Events from any process, in the order in which they happened."""

    path: Path

    def note(self, kind: str, *details) -> None:
        with self.path.open("a") as lines:
            lines.write(json.dumps([kind, *details]) + "\n")

    def events(self, kind: str) -> list[tuple]:
        lines = self.path.read_text().splitlines() if self.path.exists() else []
        return [
            tuple(details) for seen, *details in map(json.loads, lines) if seen == kind
        ]


@dataclass
class RecordingClock(Clock):
    """Notes each wait instead of waiting."""

    journal: EventLog
    seconds: float = 1_000_000.0

    def now(self) -> float:
        return self.seconds

    def sleep(self, seconds: float) -> None:
        self.journal.note("sleep", seconds)
        self.seconds += seconds


@dataclass
class FaultInjectingClient:
    """A source whose calls first raise the errors listed for them in ``faults``, and then succeed.

    A download's faults strike after its first piece, as when a connection breaks.
    """

    journal: EventLog
    folders: dict[str, list[dict]] = field(default_factory=dict)
    contents: dict[str, list[bytes]] = field(default_factory=dict)
    faults: dict = field(default_factory=dict)
    max_page: int = 1000
    clock: Clock = field(default_factory=Clock)

    def list_page(self, folder_id: str, offset: int, limit: int) -> str:
        self.journal.note("list", folder_id, offset)
        self.journal.note("call", self.clock.now())
        _raise_next_fault(self.faults, (folder_id, offset))
        limit = min(limit, self.max_page)
        return json.dumps(
            {
                "limit": limit,
                "entries": self.folders.get(folder_id, [])[offset : offset + limit],
            }
        )

    def download(self, document_id: str) -> Iterator[bytes]:
        self.journal.note("download", document_id)
        self.journal.note("call", self.clock.now())
        if document_id not in self.contents:
            raise ServiceError(404)
        for piece in self.contents[document_id]:
            yield piece
            _raise_next_fault(self.faults, document_id)


@dataclass
class FaultInjectingStore:
    """A real store whose calls first raise the errors listed for their key in ``faults``."""

    journal: EventLog
    store: ObjectStore
    faults: dict = field(default_factory=dict)

    def put(self, key: str, chunks: Iterable[bytes], content_type: str) -> None:
        self.journal.note("put", key, content_type)
        _raise_next_fault(self.faults, key)
        self.store.put(key, chunks, content_type)

    def create_folder(self, key: str) -> None:
        self.journal.note("create", key)
        _raise_next_fault(self.faults, key)
        self.store.create_folder(key)


@dataclass
class CrashingStore:
    """A real store whose process dies in the middle of the third upload of each task's first attempt."""

    store: ObjectStore
    uploads: int = 0

    def put(self, key: str, chunks: Iterable[bytes], content_type: str) -> None:
        self.uploads += 1
        doomed = self.uploads == 3 and TaskContext.get().attemptNumber() == 0
        self.store.put(
            key, (os._exit(1) if doomed else chunk for chunk in chunks), content_type
        )


def read_files_recursively(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def list_folders_recursively(root: Path) -> set[str]:
    return {str(path.relative_to(root)) for path in root.rglob("*") if path.is_dir()}


def _raise_next_fault(faults: dict, call) -> None:
    if faults.get(call):
        raise faults[call].pop(0)
