"""Standalone queries for the pipeline steps that modify the application's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from docferry.audits.catalogue import diagnose_unresolved_documents
from docferry.operators.rows import in_account
from docferry.plans import repair, steps
from docferry.plans.batched_backfill import BatchedBackfill
from docferry.queries import sql_parts as sql
from docferry.queries.operations import PLAN_BACKFILL_BATCHES_SQL
from docferry.queries.workspace import DRY_RUN_SETTINGS, Workspace, with_folder_path
from docferry.schemas import ACCOUNTS, DOC_FOLDERS, DOC_REGISTRY, FOLDER_MANIFEST
from docferry.settings import RunSettings
from docferry.sources.state import StateStore

_ADDED_COLUMNS = (
    "file_name",
    "source_url",
    "uploaded_date",
    "file_size_bytes",
    "source",
    "file_type",
    "status",
)


def register_documents(
    spark: SparkSession, data_dir: str, settings: RunSettings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Register each copied, unregistered file under every account that owns its path, and return the new rows."""
    inserted = steps.register_documents(Workspace(spark, data_dir).state, settings).rows
    return inserted.select("document_id", "account_id", "id", *_ADDED_COLUMNS)


REGISTER_DOCUMENTS_SQL = f"""
    SELECT document_id, account_id, (digest[:12] || '3' || digest[14:16] || '8' || digest[18:])::UUID::VARCHAR AS id,
           {", ".join(_ADDED_COLUMNS)}
    FROM (SELECT *, md5(to_json(['document', document_id, account_id])::VARCHAR) AS digest
          FROM ({sql.new_documents()}))
"""


def propagate_match_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each document's missing match group from its account, and return all documents."""
    documents = steps.propagate_groups(Workspace(spark, data_dir).state).whole_table()
    return documents.select(
        "id", "account_id", "match_group_id", "matched", "changed"
    ).fillna(False)


PROPAGATE_MATCH_GROUP_SQL = (
    f"SELECT id, account_id, match_group_id, matched, changed FROM ({sql.grouped()})"
)


def enqueue_documents(
    spark: SparkSession, data_dir: str, settings: RunSettings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Enqueue every new PDF and image ingested by the sync, and return all documents."""
    documents = steps.enqueue_documents(
        Workspace(spark, data_dir).state, settings
    ).whole_table()
    return documents.select(
        "id", "document_id", "status", "enqueued_at", "priority", "newly_queued"
    ).fillna(False)


ENQUEUE_DOCUMENTS_SQL = f"SELECT id, document_id, status, enqueued_at, priority, newly_queued FROM ({sql.queued()})"


def backfill_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every account's folder hierarchy from the folder manifest, and return all folders."""
    return _run_folder_backfill(Workspace(spark, data_dir).state, None)


def backfill_folders_one_account(
    spark: SparkSession, data_dir: str, account_id: str | None = None
) -> DataFrame:
    """Build the folder hierarchy of one account (the largest by default), and return all accounts' folders."""
    state = Workspace(spark, data_dir).state
    return _run_folder_backfill(state, account_id or _get_largest_account_id(state))


_SELECT_FOLDERS_SQL = """
    SELECT stored.id AS prior_id, f.account_id, f.path, f.name, f.deleted_at, parent.path AS parent_path,
           if(parent.id NOT IN (SELECT id FROM doc_folders), NULL, f.parent_id) AS parent_prior_id
    FROM built f LEFT JOIN doc_folders stored ON stored.id = f.id LEFT JOIN built parent ON parent.id = f.parent_id
"""

BACKFILL_FOLDERS_SQL = sql.build_cte_query(
    built=sql.built_folders(), select=_SELECT_FOLDERS_SQL
)
BACKFILL_FOLDERS_ONE_ACCOUNT_SQL = sql.build_cte_query(
    built=sql.built_folders(scope=sql.IN_LARGEST_ACCOUNT), select=_SELECT_FOLDERS_SQL
)


def backfill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents without a folder to their account's existing folders, and return all documents' outcomes."""
    return _run_document_backfill(Workspace(spark, data_dir).state, None)


def backfill_documents_one_account(
    spark: SparkSession, data_dir: str, account_id: str | None = None
) -> DataFrame:
    """Assign documents to folders for one account (the largest by default), and return all documents' outcomes."""
    state = Workspace(spark, data_dir).state
    return _run_document_backfill(state, account_id or _get_largest_account_id(state))


_SELECT_FILING_SQL = (
    "SELECT id, account_id, folder_id, outcome, wanted_path FROM filing"
)

BACKFILL_DOCUMENTS_SQL = sql.build_cte_query(
    filing=sql.filed(), select=_SELECT_FILING_SQL
)
BACKFILL_DOCUMENTS_ONE_ACCOUNT_SQL = sql.build_cte_query(
    filing=sql.filed(scope=sql.IN_LARGEST_ACCOUNT), select=_SELECT_FILING_SQL
)


def apply_backfill_batches(
    spark: SparkSession, data_dir: str, account_id: str | None = None
) -> DataFrame:
    """Apply both backfills in batches of 500, and report inserts, parent links and folder assignments per batch.

    To exercise recovery, each job is stopped halfway and resumed using only the persisted state.
    """
    state = Workspace(spark, data_dir).state
    for job, batch_count in BatchedBackfill(state).batch_counts.items():
        for last_batch in (batch_count // 2, batch_count):
            BatchedBackfill(state, account_id=account_id).apply(job, 1, last_batch)
    return BatchedBackfill(state, account_id=account_id).report()


# A folder batch's counts are the delta between the full state before and after that batch.
APPLY_BACKFILL_BATCHES_SQL = sql.build_cte_query(
    members=f"SELECT job, batch_no, unnest(ids) AS item FROM ({PLAN_BACKFILL_BATCHES_SQL})",
    batches="SELECT DISTINCT batch_no FROM members WHERE job = 'folders'",
    stored="SELECT batch_no, account_id, path, parent_id FROM batches, doc_folders WHERE deleted_at IS NULL",
    added=f"""
        SELECT b.batch_no, a.id AS account_id, {sql.RELATIVE_PATH} AS path
        FROM batches b JOIN members m ON job = 'folders' AND m.batch_no <= b.batch_no
        JOIN folder_manifest f ON f.id::VARCHAR = item JOIN accounts a ON starts_with(folder_path, root_path)
        WHERE path <> '' EXCEPT SELECT batch_no, account_id, path FROM stored
    """,
    states="SELECT *, false AS is_new FROM stored UNION ALL SELECT *, NULL, true FROM added",
    totals="""
        SELECT batch_no, count(*) FILTER (is_new) AS inserts,
               count(*) FILTER (parent_id IS NULL AND contains(path, '/') AND EXISTS (
                   FROM states p WHERE p.batch_no = c.batch_no AND p.account_id = c.account_id
                                   AND p.path = regexp_replace(c.path, '/[^/]*$', ''))) AS links
        FROM batches LEFT JOIN states c USING (batch_no) GROUP BY batch_no
    """,
    built=sql.built_folders("(FROM folder_manifest WHERE id > 0)"),
    filing=sql.filed(folders="built"),
    select="""
        SELECT 'folders' AS job, batch_no, inserts - lag(inserts, 1, 0) OVER (ORDER BY batch_no) AS inserted,
               links - lag(links, 1, 0) OVER (ORDER BY batch_no) AS linked, 0 AS filed, 0 AS unresolved,
               links AS running_total
        FROM totals
        UNION ALL
        SELECT job, batch_no, 0, 0, count(*) FILTER (outcome = 'filed'), count(*) FILTER (outcome = 'unresolved'),
               (sum(count(*) FILTER (outcome = 'filed')) OVER (ORDER BY batch_no))::BIGINT
        FROM members JOIN filing ON job = 'documents' AND id = item GROUP BY job, batch_no
    """,
)


def explain_unresolved_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both backfills for all accounts, and report why each unresolved document has no matching folder."""
    state = Workspace(spark, data_dir).state
    return diagnose_unresolved_documents(
        repair.backfill(state).rows, state[ACCOUNTS], state[FOLDER_MANIFEST]
    )


EXPLAIN_UNRESOLVED_DOCUMENTS_SQL = sql.build_cte_query(
    built=sql.built_folders(),
    filing=sql.filed(folders="built"),
    select=f"""
        SELECT d.id, document_id, account_id, folder_path, wanted_path,
               CASE WHEN a.id IS NULL THEN 'unknown_account'
                    WHEN root_path IS NULL OR NOT {sql.OWNS_FILE} THEN 'outside_root'
                    WHEN folder_path NOT IN (SELECT s.folder_path FROM folder_manifest s) THEN 'folder_not_staged'
                    ELSE 'at_deep_root' END AS cause
        FROM filing d JOIN file_manifest USING (document_id) LEFT JOIN accounts a ON a.id = account_id
        WHERE outcome = 'unresolved'
    """,
)


def rollback_account(
    spark: SparkSession, data_dir: str, account_id: str | None = None
) -> DataFrame:
    """Roll back both backfills for one account (the largest by default), and return both tables' remaining rows."""
    state = Workspace(spark, data_dir).state
    repair.rollback_account(state, account_id or _get_largest_account_id(state))
    folders = state[DOC_FOLDERS].selectExpr(
        "'doc_folders' AS table_name", "id", "account_id", "parent_id AS folder_ref"
    )
    return folders.union(
        state[DOC_REGISTRY].selectExpr(
            "'doc_registry'", "id", "account_id", "folder_id"
        )
    )


ROLLBACK_ACCOUNT_SQL = f"""
    SELECT 'doc_folders' AS table_name, id, account_id, parent_id AS folder_ref
    FROM doc_folders WHERE ({sql.IN_LARGEST_ACCOUNT}) IS NOT TRUE
    UNION ALL
    SELECT 'doc_registry', id, account_id, if({sql.IN_LARGEST_ACCOUNT}, NULL, folder_id) FROM doc_registry
"""


def rebuild_account(
    spark: SparkSession, data_dir: str, account_id: str | None = None
) -> DataFrame:
    """Roll back and backfill one account (the largest by default), and return its documents' old and new paths."""
    state = Workspace(spark, data_dir).state
    account_id = account_id or _get_largest_account_id(state)

    def get_document_paths(path_column: str) -> DataFrame:
        documents = state[DOC_REGISTRY].filter(in_account(account_id))
        return with_folder_path(documents, state[DOC_FOLDERS], "folder_id", path_column)

    old_paths = get_document_paths("old_path").select("id", "document_id", "old_path")
    repair.rebuild_account(state, account_id)
    path_comparison = old_paths.join(
        get_document_paths("new_path").select("id", "new_path"), "id"
    )
    return path_comparison.withColumn("moved", expr("NOT old_path <=> new_path"))


REBUILD_ACCOUNT_SQL = sql.build_cte_query(
    no_folders="FROM doc_folders LIMIT 0",
    unfiled=f"SELECT * REPLACE (NULL::VARCHAR AS folder_id) FROM doc_registry WHERE {sql.IN_LARGEST_ACCOUNT}",
    built=sql.built_folders(folders="no_folders"),
    filing=sql.filed("unfiled", folders="built"),
    select="""
        SELECT d.id, d.document_id, was.path AS old_path, built.path AS new_path,
               was.path IS DISTINCT FROM built.path AS moved
        FROM filing d JOIN doc_registry stored ON stored.id = d.id
        LEFT JOIN doc_folders was ON was.id = stored.folder_id LEFT JOIN built ON built.id = d.folder_id
    """,
)


def _get_largest_account_id(state: StateStore) -> str:
    """Return the ID of the account with the most documents.

    If no document has an account, return an empty ID, which matches no rows.
    """
    document_counts = (
        state[DOC_REGISTRY]
        .filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .count()
    )
    largest = document_counts.orderBy(desc("count"), "account_id").first()
    return largest.account_id if largest else ""


def _run_folder_backfill(state: StateStore, account_id: str | None) -> DataFrame:
    folders = steps.build_hierarchy(state, account_id).whole_table()
    parents = folders.selectExpr(
        "id AS parent_id", "path AS parent_path", "is_new AS new_parent"
    )
    return folders.join(parents, "parent_id", "left").selectExpr(
        "if(is_new, NULL, id) AS prior_id",
        "account_id",
        "path",
        "name",
        "deleted_at",
        "parent_path",
        "if(new_parent, NULL, parent_id) AS parent_prior_id",
    )


def _run_document_backfill(state: StateStore, account_id: str | None) -> DataFrame:
    documents = (
        steps.file_documents(state, account_id)
        .whole_table()
        .fillna("untouched", "outcome")
    )
    return documents.select("id", "account_id", "folder_id", "outcome", "wanted_path")
