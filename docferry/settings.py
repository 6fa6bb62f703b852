"""Configuration for a single run."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from docferry.functions.content_types import COMMON_FORMATS, Formats

ROOT_ID = "0"
PATH_PREFIX = "Clients"


@dataclass(frozen=True)
class RunSettings:
    """Settings that control which source tree a run traverses and the metadata it assigns to new rows.

    Attributes:
        run_at: The run's timezone-aware start time. Every row the run timestamps gets this value,
            so a retried task writes the same values.
        root_id: The id of the source folder where traversal starts.
        prefix: The path assigned to the root folder.
        link_prefix: The URL prefix prepended to a file's source id to link back to the file.
        source_label: The registry's ``source`` value for documents ingested by the sync.
        priority: The queue priority of those documents.
        formats: The file signatures used to detect content types.
        copy_slices: The number of batches in which pending files are copied and marked processed. A crash
            repeats at most one batch, but each batch rewrites the backlog, so use this for long initial loads.
        strict: Whether a duplicate staged item fails the run instead of causing a warning.
    """

    run_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    root_id: str = ROOT_ID
    prefix: str = PATH_PREFIX
    link_prefix: str = "https://files.example/file/"
    source_label: str = "GCS"
    priority: int = 2
    formats: Formats = COMMON_FORMATS
    copy_slices: int = 1
    strict: bool = True

    def __post_init__(self) -> None:
        if self.run_at.tzinfo is None:
            raise ValueError("run_at needs a time zone")
        if self.copy_slices < 1:
            raise ValueError("copy_slices must be at least 1")
