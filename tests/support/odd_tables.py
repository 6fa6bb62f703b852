"""Generate small tables covering the edge cases their schemas allow. All data is synthetic.

Values are sampled from short lists, so ties, collisions, cycles and dangling references are common.
"""

from __future__ import annotations

import hashlib
import json
import random
from datetime import timedelta
from pathlib import Path

from docferry import schemas
from docferry.schemas import Table
from tests.support.tables import RUN_TIME, write_table

CUSTOMERS = [
    "Acme",
    "acme",
    "Acme ",
    "Acmé",
    "Beta",
    "BetaMax",
    "100%_",
    "商事",
    "𝒜cme",
]
NAMES = [
    "Tax",
    "tax",
    "a",
    "a.pdf",
    "A.PDF",
    "a b",
    "a!",
    ".",
    "..",
    ".dot",
    "_x",
    "",
    "x/y",
    "é",
    "é",
    "n" * 260,
]
TYPES = [
    None,
    "",
    "application/pdf",
    "application/pdf",
    "Application/PDF",
    "image/png",
    "image/",
    "text/plain",
]
SIZES = [None, 0, 1, 7, 2_000_000, 5_000_000_000]
TIMES = [
    None,
    "",
    "junk",
    "2026",
    "10:15:00",
    "2026-02-27",
    "2026-02-30",
    "2026-02-27Z",
    "2026-02-27 10:15",
    "2026-02-27T10:15-00:30",
    "2026-02-27T24:00:00",
    "2026-02-27T10:15:60Z",
    "2026-02-27T10:15:07.123456789+05:30",
    "2026-02-27T10:15:07-23:59",
    " 2026-02-27",
    "2026-02-27\n",
]
CONTENTS = [
    None,
    b"",
    b"%PD",
    b"%PDF-1",
    b" %PDF",
    b"\x89PNG..",
    b"RIFF\n\0\xff\x85WEBP",
    b"RIFF....WAVE",
    b"BM" * 900,
]


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write all tables to ``output_dir`` and return its path."""
    for table, rows in _EdgeCaseTableGenerator(seed).build().items():
        write_table(output_dir / f"{table.name}.parquet", table, rows)
    return str(output_dir)


class _EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.paths = ["", "Clients", "/", *(self._path() for _ in range(45))]
        self.account_ids = [f"account-{index}" for index in range(24)]

    def build(self) -> dict[Table, list[tuple]]:
        files = [self._file(index) for index in range(-2, 220)]
        folders = [
            (3 * n, str(n + 2), self.pick(self.paths), self._time(), self._flag())
            for n in range(-1, 70)
        ]
        keys = {f"{path}/{name}" if path else name for _, _, name, path, *_ in files}
        keys = sorted(
            keys
            | {path.rstrip("/") + "/" for path in self.paths}
            | {"stray", "Clients/stray/"}
        )
        return {
            schemas.SOURCE_ITEMS: self._listings(),
            schemas.LISTING_PAGES: self._pages(),
            schemas.SOURCE_BLOBS: [
                (str(n), self.pick(CONTENTS), self.pick([200] * 6 + [404, 503]))
                for n in range(400)
                if n % 23
            ],
            schemas.FILE_MANIFEST: files,
            schemas.FOLDER_MANIFEST: folders,
            schemas.SYNC_STATE: [
                ("last_sync_completed_at", self.pick(TIMES[1:]), RUN_TIME),
                ("LAST_SYNC", "", RUN_TIME),
            ],
            schemas.ACCOUNTS: [
                (id_, self._root(), self.pick([None, "", "g1", "g2"]))
                for id_ in self.account_ids[2:]
            ],
            schemas.DOC_REGISTRY: [self._document(index) for index in range(170)],
            schemas.DOC_FOLDERS: [
                self._application_folder(index) for index in range(90)
            ],
            schemas.STORE_OBJECTS: [self._object(key) for key in keys if self._flag()],
            schemas.STORE_ERRORS: [
                (self.pick(keys), self.pick([403, 404, 409])) for _ in range(25)
            ],
            schemas.TRANSFER_CALLS: self._repeating(
                [self._call(index) for index in range(250)]
            ),
        }

    def _flag(self) -> bool:
        return self.random.random() < 0.6

    def _time(self):
        return RUN_TIME - timedelta(
            days=self.pick([-1, 0, 1, 1, 2, 5, 20, 100, 100]),
            hours=self.pick([0, 0, 2, 3, -12]),
        )

    def _sometimes(self, value):
        return value if self.random.random() < 0.2 else None

    def _repeating(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.sample(rows, len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def _path(self) -> str:
        subfolders = [
            self.pick(NAMES[:3] * 4 + NAMES) for _ in range(self.random.randrange(4))
        ]
        return self.pick([""] * 9 + ["/"]) + "/".join(
            ["Clients", self.pick(CUSTOMERS[:1] * 3 + CUSTOMERS), *subfolders]
        )

    def _root(self) -> str | None:
        folder = f"Clients/{self.pick(CUSTOMERS)}"
        edge_cases = [
            None,
            folder,
            folder[:-1],
            folder[:-1] + "/",
            folder + "/Tax/",
            folder.upper() + "//",
            folder + "𝒜/",
        ]
        return self.pick([folder + "/"] * 12 + edge_cases * 3 + [""])

    def _file(self, index: int) -> tuple:
        metadata = (
            self.pick(NAMES),
            self.pick(self.paths),
            self.pick(SIZES),
            self.pick(TYPES),
        )
        return (
            2 * index,
            str(index + 2),
            *metadata,
            self.pick([None, self._time()]),
            self._time(),
            self._flag(),
        )

    def _sighting(self, kind: str, index: int) -> tuple:
        is_top_level = kind == "folder" and 0 < index < 8
        earlier_id = self.random.randrange(max(min(index, 90), 1))
        parent_id = (
            0
            if is_top_level
            else self.pick([earlier_id] * 4 + [self.random.randrange(100)])
        )
        name = self.pick(CUSTOMERS if is_top_level else NAMES)
        return (
            str(index),
            str(parent_id),
            kind,
            name,
            self.pick(SIZES),
            self.pick(TYPES),
            self.pick(TIMES),
        )

    def _tree(self) -> list[tuple]:
        items = [("folder", n) for n in range(90)] + [
            ("file", n) for n in range(0, 400, 2)
        ]
        items += self.random.sample(items, 90) + [("web_link", 1), ("File", 3)]
        cycles = [
            (item, parent, "folder", "loop", None, None, None)
            for item, parent in ("aa", "bc", "cb", "db", "dz")
        ]
        return (
            [self._sighting(*item) for item in items]
            + cycles
            + [("1", "d", "file", "in a loop", 1, None, None)]
        )

    def _listings(self) -> list[tuple]:
        tree, rows = self._tree(), []
        for days_ago in (2, 1, 0):
            rows += [
                (*item, RUN_TIME - timedelta(days=days_ago))
                for item in tree
                if self.random.random() < 0.93
            ]
        return self._repeating(rows)

    def _pages(self) -> list[tuple]:
        children: dict[str, list] = {}
        for (
            item_id,
            parent,
            kind,
            name,
            size,
            content_type,
            modified_at,
        ) in self._tree():
            entry = {
                "type": kind,
                "id": int(item_id) if item_id.isdigit() and self._flag() else item_id,
                "name": name,
            }
            entry |= {
                "size": self.pick([size] * 5 + ["12", 1.5, 2.0, True, 10**20, {}]),
                "extra": {"entries": []},
            }
            entry |= {"content_type": content_type, "modified_at": modified_at}
            children.setdefault(parent, []).append(
                self.pick([entry] * 40 + [None, 7, {}, {"id": "9", "type": "file"}])
            )
        rows = []
        for folder_id, entries in children.items():
            size = 1000 if folder_id == "0" else 3
            for offset in range(0, len(entries) + self.pick([0, 1, 7]), size):
                body = json.dumps(
                    {
                        "offset": offset,
                        "limit": size,
                        "entries": entries[offset : offset + size],
                    }
                )
                # These response bodies are intentionally malformed.
                malformed = [
                    body[:-1],
                    body[:-9],
                    body + "}",
                    f"[{body}]",
                    "{'entries': []}",
                    '{"entries": {}}',
                    "",
                ]
                invalid_responses = (
                    []
                    if folder_id == "0"
                    else [(200, self.pick([*malformed, None])), (None, body)]
                )
                final_response = self.pick([(200, body)] * 9 + invalid_responses)
                for attempt, response in enumerate(
                    [(503, "{}")] * self.pick([0, 0, 1]) + [final_response]
                ):
                    rows.append(
                        (
                            len(rows),
                            folder_id,
                            offset,
                            size,
                            attempt,
                            RUN_TIME,
                            *response,
                        )
                    )
        return self._repeating(rows)

    def _account_id(self) -> str:
        return self.pick(self.account_ids + self.account_ids[1:4] * 8)

    def _document(self, index: int) -> tuple:
        document_id = self.pick([None, *[str(self.random.randrange(260))] * 9])
        account_id = self.pick([None, *[self._account_id()] * 9])
        metadata = ("name", None, self._time(), self.pick(SIZES), "upload", account_id)
        folder_id = self.pick([None, f"folder-{self.random.randrange(95)}"])
        workflow = (
            self.pick(["New", "New", "new", "Done", None]),
            folder_id,
            self.pick([None, None, "", "by hand"]),
        )
        queue = (self._sometimes(self._time()), self.pick([None, 2, 5]))
        return (
            f"document-{index}",
            document_id,
            *metadata,
            self.pick(TYPES),
            *workflow,
            *queue,
            self._sometimes(RUN_TIME),
        )

    def _application_folder(self, index: int) -> tuple:
        names = [
            self.pick(NAMES[:3] * 6 + [""]) for _ in range(self.pick([1, 1, 2, 3]))
        ]
        candidate_parents = (
            f"folder-{n}" for n in (index - 1, index + 1, self.random.randrange(95))
        )
        parent_id = self.pick([None, None, *candidate_parents])
        return (
            f"folder-{index}",
            self._account_id(),
            names[-1],
            "/".join(names),
            parent_id,
            self._sometimes(RUN_TIME),
        )

    def _object(self, key: str) -> tuple:
        checksum = self.pick(
            [None, hashlib.md5(self.pick(CONTENTS) or b"").hexdigest()]
        )
        return key, self.pick(SIZES[1:]), self.pick(TYPES), checksum, self._time()

    def _call(self, index: int) -> tuple:
        request = (
            self.pick(["download", "upload", "create_folder"]),
            self.pick("12345"),
            self.random.randrange(6),
        )
        started_at = RUN_TIME + timedelta(
            seconds=self.pick([0, 1, 2, 3, 5, 9, 600, -1])
        )
        status = self.pick([None, 200, 200, 404, 409, 429, 429, 502, 503])
        retry_after = self.pick([None, 0, 3])
        duration_ms = self.pick([None, 0, 1000])
        return (
            index,
            RUN_TIME,
            *request,
            started_at,
            status,
            retry_after,
            duration_ms,
            self.pick(SIZES),
        )
