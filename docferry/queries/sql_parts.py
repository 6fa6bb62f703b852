"""DuckDB SQL fragments shared by the reference queries.

They favour simplicity over performance, for example nested-loop prefix joins and level-by-level
tree traversal, so that they stay independent of the Spark implementation they validate.
"""

from __future__ import annotations

import string

MUTABLE_TABLES = ("file_manifest", "folder_manifest", "doc_registry", "doc_folders")

RUN_AT = "TIMESTAMPTZ '2026-03-03 02:00:00+00'"
OBJECT_KEY = "if(folder_path = '', filename, folder_path || '/' || filename)"
FOLDER_KEY = "rtrim(folder_path, '/') || '/'"
DEPTH = "(len(string_split(folder_path, '/')) - 1)::INTEGER"
OWNS_FILE = "starts_with(folder_path || '/', root_path)"

# Strip the first two path segments, which the application omits from its paths.
RELATIVE_PATH = "trim(regexp_replace(folder_path, '^[^/]+/[^/]+/?', ''), '/')"

DETECTED_TYPE = """
    CASE WHEN hex(content) LIKE '25504446%' THEN 'application/pdf'
         WHEN hex(content) LIKE '89504E47%' THEN 'image/png'
         WHEN hex(content) LIKE 'FFD8FF%' THEN 'image/jpeg'
         WHEN hex(content) LIKE '474946%' THEN 'image/gif'
         WHEN left(hex(content), 8) IN ('49492A00', '4D4D002A') THEN 'image/tiff'
         WHEN hex(content) LIKE '424D%' THEN 'image/bmp'
         WHEN hex(content) LIKE '52494646________57454250%' THEN 'image/webp'
         WHEN hex(content) LIKE '504B0304%' THEN 'application/zip'
         WHEN hex(content) LIKE '1F8B08%' THEN 'application/gzip'
         ELSE 'application/octet-stream' END
"""

LATEST_LISTING = "SELECT * FROM source_items WHERE listed_at = (SELECT max(listed_at) FROM source_items)"

IN_LARGEST_ACCOUNT = """
    account_id = (SELECT account_id FROM doc_registry WHERE account_id IS NOT NULL
                  GROUP BY account_id ORDER BY count(*) DESC, account_id LIMIT 1)
"""


def build_cte_query(*, select: str, **ctes: str) -> str:
    """Build a query from materialized CTEs and a final ``select``, each of which can reference earlier CTEs."""
    return (
        "WITH "
        + ",\n".join(f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items())
        + f"\n{select}"
    )


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def lower_ascii(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def queueable(content_type: str) -> str:
    return f"coalesce({content_type} = 'application/pdf' OR starts_with({content_type}, 'image/'), false)"


def instant(expr: str) -> str:
    hh_mm = r"([01]\d|2[0-3]):[0-5]\d"
    local_ts = rf"regexp_replace(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', ''), '(\.\d{{6}})\d+', '\1')"
    offset = rf"coalesce(try_cast(ltrim(regexp_extract({expr}, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL), '0s')"
    return rf"""
        CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d([T ]{hh_mm}(:[0-5]\d(\.\d+)?)?(Z|[+-]{hh_mm})?)?')
                  AND {expr} NOT LIKE '0000%'
             THEN make_timestamptz(epoch_us(try_cast({local_ts} AS TIMESTAMP) - {offset})) END
    """


def tree(listing: str = LATEST_LISTING) -> str:
    """Return SQL for a listing's reachable files and folders, with ``path``, ``depth`` and ancestor ids (``above``)."""
    return f"""
        WITH RECURSIVE
        sightings AS ({listing}),
        reached(type, item_id, parent_id, name, size, content_type, modified_at, path, depth, above)
        USING KEY (type, item_id) AS (
            SELECT 'folder', '0', '', '', 0::BIGINT, '', '', 'Clients', 0, []::VARCHAR[]
            UNION ALL
            SELECT s.type, s.item_id, s.parent_id, s.name, s.size, s.content_type, s.modified_at,
                   if(s.type = 'file', p.path, p.path || '/' || s.name) AS own_path,
                   p.depth + 1, list_append(p.above, p.item_id)
            FROM sightings s
            JOIN reached p ON p.type = 'folder' AND p.item_id = s.parent_id
            ANTI JOIN recurring.reached known ON known.type = s.type AND known.item_id = s.item_id
            WHERE s.type IN ('file', 'folder')
            QUALIFY row_number() OVER (
                PARTITION BY s.type, s.item_id
                ORDER BY own_path, s.name, s.parent_id, s.size, s.content_type, s.modified_at) = 1
        )
        SELECT * FROM reached WHERE depth > 0
    """


def staged_files(tree_items: str, manifest: str, run_at: str = RUN_AT) -> str:
    return f"""
        SELECT * FROM {manifest}
        UNION ALL
        SELECT (SELECT greatest(max(id), 0) FROM {manifest}) + row_number() OVER (ORDER BY path, item_id),
               item_id, name, path, size, content_type, {instant("modified_at")}, {run_at}, false
        FROM {tree_items} WHERE type = 'file' AND item_id NOT IN (SELECT document_id FROM {manifest})
    """


def staged_folders(tree_items: str, manifest: str, run_at: str = RUN_AT) -> str:
    return f"""
        SELECT * FROM {manifest}
        UNION ALL
        SELECT (SELECT greatest(max(id), 0) FROM {manifest}) + row_number() OVER (ORDER BY path, item_id),
               item_id, path, {run_at}, false
        FROM {tree_items} WHERE type = 'folder' AND item_id NOT IN (SELECT folder_id FROM {manifest})
    """


def transfer_outcomes(manifest: str = "file_manifest") -> str:
    """Return SQL for pending files with their ``object_key``, ``outcome``, ``bytes`` and ``detected_type``."""
    return f"""
        SELECT m.*, {OBJECT_KEY} AS object_key, coalesce(content, ''::BLOB) AS bytes, {DETECTED_TYPE} AS detected_type,
               CASE WHEN status = 404 THEN 'gone'
                    WHEN status = 200 AND {OBJECT_KEY} NOT IN (SELECT e.object_key FROM store_errors e) THEN 'copied'
                    ELSE 'failed' END AS outcome
        FROM {manifest} m LEFT JOIN source_blobs USING (document_id) WHERE NOT processed
    """


def manifest_after_transfer(manifest: str) -> str:
    return f"""
        SELECT * FROM {manifest} WHERE processed
        UNION ALL
        SELECT id, document_id, filename, folder_path, size_bytes, if(outcome = 'copied', detected_type, content_type),
               modified_at, exported_at, outcome = 'copied'
        FROM ({transfer_outcomes(manifest)}) WHERE outcome <> 'gone'
    """


def new_documents(
    manifest: str = "file_manifest", registry: str = "doc_registry"
) -> str:
    """Return SQL for the rows that registration inserts, with placeholder ids."""
    return f"""
        SELECT 'new ' || m.id || ' ' || a.id AS id, document_id, filename AS file_name,
               'https://files.example/file/' || document_id AS source_url, modified_at AS uploaded_date,
               size_bytes AS file_size_bytes, 'GCS' AS source, a.id AS account_id, content_type AS file_type,
               'New' AS status
        FROM (FROM {manifest} ANTI JOIN {registry} USING (document_id)) m JOIN accounts a ON {OWNS_FILE}
        WHERE processed
    """


def built_folders(
    manifest: str = "folder_manifest", folders: str = "doc_folders", scope: str = "true"
) -> str:
    """Return SQL that adds missing application folders (placeholder ids) and links parents, with a ``linked`` flag."""
    return build_cte_query(
        absent=f"""
            SELECT a.id AS account_id, {RELATIVE_PATH} AS path
            FROM {manifest} JOIN accounts a ON starts_with(folder_path, root_path)
            EXCEPT SELECT account_id, path FROM {folders} WHERE deleted_at IS NULL
        """,
        grown=f"""
            SELECT id, account_id, name, path, parent_id, deleted_at FROM {folders}
            UNION ALL
            SELECT 'new ' || account_id || ' ' || path, account_id, string_split(path, '/')[-1], path, NULL, NULL
            FROM absent WHERE path <> '' AND {scope}
        """,
        offered=f"""
            SELECT *, CASE WHEN parent_id IS NULL AND deleted_at IS NULL AND contains(path, '/') AND {scope} THEN (
                SELECT min(p.id) FROM grown p
                WHERE p.deleted_at IS NULL AND p.account_id = c.account_id
                  AND p.path = regexp_replace(c.path, '/[^/]*$', '')) END AS found
            FROM grown c
        """,
        select="""
            SELECT id, account_id, name, path, coalesce(parent_id, found) AS parent_id, deleted_at,
                   found IS NOT NULL AS linked
            FROM offered
        """,
    )


def filed(
    registry: str = "doc_registry",
    manifest: str = "file_manifest",
    folders: str = "doc_folders",
    scope: str = "true",
) -> str:
    """Return SQL for the registry after assigning documents to folders, with ``wanted_path`` and ``outcome``."""
    return build_cte_query(
        wanting=f"""
            SELECT r.*, CASE WHEN deleted_at IS NULL AND folder_id IS NULL AND account_id IS NOT NULL AND {scope}
                             THEN nullif({RELATIVE_PATH}, '') END AS wanted_path
            FROM {registry} r LEFT JOIN {manifest} USING (document_id)
        """,
        looked_up=f"""
            SELECT *, (SELECT min(f.id) FROM {folders} f
                       WHERE f.deleted_at IS NULL AND f.account_id = w.account_id AND f.path = w.wanted_path) AS found
            FROM wanting w
        """,
        select="""
            SELECT * EXCLUDE (found) REPLACE (coalesce(folder_id, found) AS folder_id),
                   CASE WHEN found IS NOT NULL THEN 'filed'
                        WHEN wanted_path IS NOT NULL THEN 'unresolved'
                        ELSE 'untouched' END AS outcome
            FROM looked_up
        """,
    )


def grouped(registry: str = "doc_registry") -> str:
    """Return SQL for the registry after propagating match groups, with ``matched`` and ``changed`` flags."""
    return f"""
        SELECT r.* REPLACE (coalesce(r.match_group_id, a.match_group_id) AS match_group_id),
               r.match_group_id IS NULL AND a.id IS NOT NULL AS matched,
               r.match_group_id IS NULL AND a.match_group_id IS NOT NULL AS changed
        FROM {registry} r LEFT JOIN accounts a ON a.id = r.account_id
    """


def queued(
    registry: str = "doc_registry",
    manifest: str = "file_manifest",
    run_at: str = RUN_AT,
) -> str:
    """Return SQL for the registry after enqueueing eligible documents, with a ``newly_queued`` flag."""
    return f"""
        SELECT * REPLACE (if(newly_queued, {run_at}, enqueued_at) AS enqueued_at,
                          if(newly_queued, 2, priority) AS priority)
        FROM (SELECT *, coalesce(status = 'New' AND {queueable("file_type")} AND account_id IS NOT NULL
                                 AND coalesce(enqueued_at, deleted_at) IS NULL
                                 AND document_id IN (SELECT document_id FROM {manifest}), false) AS newly_queued
              FROM {registry})
    """


def night(
    name: str,
    listing: str,
    input_tables: dict[str, str] | None = None,
    run_at: str = RUN_AT,
) -> dict[str, str]:
    """Return one sync run's CTEs for ``build_cte_query``, exposing each updated state table as ``<name>_<table>``.

    ``input_tables`` maps state table names to the relations to read instead of the stored tables.
    """
    files, folders, registry, hierarchy = (
        (input_tables or {}).get(table, table) for table in MUTABLE_TABLES
    )
    ctes = {
        "tree": tree(listing),
        "staged": staged_files(f"{name}_tree", files, run_at),
        "folder_manifest": staged_folders(f"{name}_tree", folders, run_at),
        "file_manifest": manifest_after_transfer(f"{name}_staged"),
        "added": new_documents(f"{name}_file_manifest", registry),
        "registered": f"FROM {registry} UNION ALL BY NAME FROM {name}_added",
        "doc_folders": built_folders(f"{name}_folder_manifest", hierarchy),
        "filed": filed(
            f"{name}_registered", f"{name}_file_manifest", f"{name}_doc_folders"
        ),
        "grouped": grouped(f"{name}_filed"),
        "queued": queued(f"{name}_grouped", f"{name}_file_manifest", run_at),
        "doc_registry": f"SELECT * EXCLUDE (wanted_path, outcome, matched, changed, newly_queued) FROM {name}_queued",
    }
    return {f"{name}_{cte_name}": sql for cte_name, sql in ctes.items()}


def registry_view(registry: str, folders: str) -> str:
    """Return SQL for registry rows with their ``prior_id`` and ``folder_path``."""
    return f"""
        SELECT r.*, stored.id AS prior_id, f.path AS folder_path
        FROM {registry} r LEFT JOIN doc_registry stored ON stored.id = r.id LEFT JOIN {folders} f ON f.id = r.folder_id
    """
