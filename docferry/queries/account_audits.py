"""Audits of file ownership and misconfigured account root paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.audits import ownership
from docferry.functions.paths import leaf_name, parent_path
from docferry.operators.hierarchy import get_account_paths
from docferry.queries import sql_parts as sql
from docferry.schemas import ACCOUNTS, DOC_REGISTRY, FILE_MANIFEST, FOLDER_MANIFEST
from docferry.sources.tables import DataFolder


def match_files_to_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each staged file to all accounts whose root is a prefix of its path, and flag the longest match."""
    data = DataFolder(spark, data_dir)
    return ownership.find_file_owners(data[FILE_MANIFEST], data[ACCOUNTS])


MATCH_FILES_TO_ACCOUNTS_SQL = f"""
    SELECT document_id, a.id AS account_id, (count(*) OVER (PARTITION BY m.id))::INTEGER AS matches,
           row_number() OVER (PARTITION BY m.id ORDER BY length(root_path) DESC, a.id) = 1 AS most_specific
    FROM file_manifest m JOIN accounts a ON {sql.OWNS_FILE}
"""


def match_folders_to_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged folder's relative path, name and parent path in every account that will display it."""
    data = DataFolder(spark, data_dir)
    return get_account_paths(data[FOLDER_MANIFEST], data[ACCOUNTS]).select(
        "folder_id",
        "account_id",
        "path",
        leaf_name("path").alias("name"),
        parent_path("path").alias("parent_path"),
    )


MATCH_FOLDERS_TO_ACCOUNTS_SQL = f"""
    SELECT folder_id, a.id AS account_id, {sql.RELATIVE_PATH} AS path, string_split(path, '/')[-1] AS name,
           nullif(regexp_replace(path, '/?[^/]*$', ''), '') AS parent_path
    FROM folder_manifest JOIN accounts a ON starts_with(folder_path, root_path) WHERE path <> ''
"""


def unmatched_top_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the customer folders whose files are never registered because no account owns them."""
    data = DataFolder(spark, data_dir)
    return ownership.summarize_unowned_files(data[FILE_MANIFEST], data[ACCOUNTS])


UNMATCHED_TOP_FOLDERS_SQL = f"""
    SELECT regexp_extract(folder_path, '^[^/]*(/[^/]*)?') AS top_folder, count(*) AS files,
           count(*) FILTER (processed) AS copied_files, sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes,
           min(exported_at) AS first_staged_at
    FROM file_manifest WHERE NOT EXISTS (FROM accounts WHERE {sql.OWNS_FILE}) GROUP BY ALL
"""


def overlapping_account_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with overlapping root paths, which cause one to receive the other's documents."""
    data = DataFolder(spark, data_dir)
    return ownership.find_overlapping_roots(data[ACCOUNTS], data[FILE_MANIFEST])


OVERLAPPING_ACCOUNT_ROOTS_SQL = """
    SELECT o.id AS outer_account_id, i.id AS inner_account_id,
           CASE WHEN o.root_path = i.root_path THEN 'equal'
                WHEN right(o.root_path, 1) IN ('', '/') OR i.root_path[length(o.root_path) + 1] = '/' THEN 'nested'
                ELSE 'partial_name' END AS relation,
           (SELECT count(*) FROM file_manifest WHERE starts_with(folder_path || '/', i.root_path)) AS shared_files
    FROM accounts o
    JOIN accounts i ON starts_with(i.root_path, o.root_path) AND (o.root_path, o.id) < (i.root_path, i.id)
"""


def near_miss_account_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended customer folder for accounts whose root path has a case mismatch or a typo."""
    data = DataFolder(spark, data_dir)
    return ownership.find_near_miss_roots(data[ACCOUNTS], data[FOLDER_MANIFEST])


# DuckDB's edit distance counts bytes, so single-character edits are checked explicitly.
NEAR_MISS_ACCOUNT_ROOTS_SQL = sql.build_cte_query(
    idle=f"""
        SELECT id AS account_id, root_path, {sql.lower_ascii("rtrim(root_path, '/')")} AS a FROM accounts
        WHERE root_path IS NOT NULL AND NOT EXISTS (FROM folder_manifest WHERE {sql.OWNS_FILE})
    """,
    tops=f"""
        SELECT DISTINCT folder_path, {sql.lower_ascii("folder_path")} AS b FROM folder_manifest WHERE {sql.DEPTH} = 1
    """,
    select="""
        SELECT account_id, folder_path, root_path, (a <> b)::INTEGER AS distance
        FROM idle JOIN tops ON levenshtein(a, b) <= 4
        WHERE list_bool_or([
            a[:n] = b[:n] AND (a[n + 2:] = b[n + 2:] OR a[n + 2:] = b[n + 1:] OR a[n + 1:] = b[n + 2:])
            FOR n IN range(length(a) + 1)])
    """,
)


def misrouted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents registered to the wrong account, and owning accounts for which registration is blocked."""
    data = DataFolder(spark, data_dir)
    return ownership.find_misrouted_files(
        data[FILE_MANIFEST], data[ACCOUNTS], data[DOC_REGISTRY]
    )


MISROUTED_DOCUMENTS_SQL = sql.build_cte_query(
    owned=f"SELECT document_id, a.id AS account_id, folder_path FROM file_manifest JOIN accounts a ON {sql.OWNS_FILE}",
    select="""
        SELECT document_id, account_id, 'unexpected' AS finding, folder_path
        FROM doc_registry JOIN file_manifest USING (document_id) ANTI JOIN owned USING (document_id, account_id)
        WHERE deleted_at IS NULL AND account_id IS NOT NULL
        UNION
        SELECT document_id, account_id, 'blocked', folder_path
        FROM owned ANTI JOIN doc_registry USING (document_id, account_id)
        WHERE document_id IN (SELECT r.document_id FROM doc_registry r)
    """,
)


def shared_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components by shared documents, to scope a cleanup of overlapping roots."""
    return ownership.group_accounts_by_shared_documents(
        DataFolder(spark, data_dir)[DOC_REGISTRY]
    )


SHARED_DOCUMENT_GROUPS_SQL = """
    WITH RECURSIVE
    pairs AS (
        SELECT document_id, a.account_id, b.account_id AS other
        FROM doc_registry a JOIN doc_registry b USING (document_id)
        WHERE a.deleted_at IS NULL AND b.deleted_at IS NULL AND a.account_id <> b.account_id
    ),
    connected AS (
        SELECT account_id, other FROM pairs
        UNION
        SELECT c.account_id, p.other FROM connected c JOIN pairs p ON p.account_id = c.other
    )
    SELECT account_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
           (SELECT count(DISTINCT document_id) FROM pairs p WHERE p.account_id = c.account_id) AS shared_documents
    FROM connected c GROUP BY account_id
"""
