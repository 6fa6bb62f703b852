"""Row factories with defaults, so tests specify only the fields they need."""

from __future__ import annotations

from datetime import datetime

from tests.support.tables import RUN_TIME


def seen(
    item_id: str,
    parent_id: str,
    kind="file",
    name="a",
    size=None,
    time=None,
    at: datetime = RUN_TIME,
) -> tuple:
    return item_id, parent_id, kind, name, size, None, time, at


def file(
    row_id: int, path: str = "", name: str = "a", size: int | None = None, **others
) -> dict:
    """Build a manifest row for a processed file, with ``document_id`` set to ``f<row_id>``."""
    metadata = {
        "id": row_id,
        "document_id": f"f{row_id}",
        "folder_path": path,
        "filename": name,
        "size_bytes": size,
    }
    return metadata | {"exported_at": RUN_TIME, "processed": True} | others


def folder(
    row_id: int, path: str, processed: bool = True, exported_at: datetime = RUN_TIME
) -> tuple:
    return row_id, f"d{row_id}", path, exported_at, processed


def document(
    id_: str, document_id: str | None, account_id: str | None, **others
) -> dict:
    return {"id": id_, "document_id": document_id, "account_id": account_id, **others}
