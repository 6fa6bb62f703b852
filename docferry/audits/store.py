"""Reconciliation of the object store against the manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, lit

from docferry.functions.content_types import (
    COMMON_FORMATS,
    Formats,
    detect_type,
    is_queueable,
)
from docferry.functions.paths import (
    extension,
    folder_key,
    object_key,
    parent_path,
    add_trailing_slash,
)
from docferry.operators.prefixes import explode_candidate_prefixes
from docferry.operators.rows import build_lookup_table
from docferry.runtime import materialize
from docferry.sources.calls import OK

_IS_FOLDER = "endswith(object_key, '/')"


def find_key_collisions(file_manifest: DataFrame) -> DataFrame:
    """Find object keys shared by multiple files. The file with the highest id is kept; the others' content is lost."""
    files = file_manifest.select(
        object_key().alias("object_key"), "id", "document_id", "size_bytes", "processed"
    )
    duplicate_keys = build_lookup_table(files, ["object_key"], files="count(*)").filter(
        "files > 1"
    )
    return (
        files.join(duplicate_keys, "object_key", "left_semi")
        .groupBy("object_key")
        .agg(
            expr("count(*) AS files"),
            expr("count_if(processed) AS copied_files"),
            expr(
                "sort_array(collect_list(struct(id, document_id))).document_id AS document_ids"
            ),
            expr("max_by(document_id, id) AS winner_document_id"),
            expr(
                "sum(coalesce(size_bytes, 0)) - max_by(coalesce(size_bytes, 0), id) AS shadowed_bytes"
            ),
        )
    )


def audit_store_objects(
    file_manifest: DataFrame, store_objects: DataFrame
) -> DataFrame:
    """Find objects that are orphaned, missing or not marked processed, or differ from the manifest in size or type."""
    expected = file_manifest.groupBy(object_key().alias("object_key")).agg(
        expr(
            "max(struct(processed, id, document_id, size_bytes, content_type)) AS file"
        )
    )
    stored = store_objects.filter(f"NOT {_IS_FOLDER}").withColumn("stored", lit(True))
    finding_expr = """
        CASE WHEN file IS NULL THEN 'stray'
             WHEN stored IS NULL THEN if(file.processed, 'missing', NULL)
             WHEN NOT file.processed THEN 'unmarked'
             WHEN file.size_bytes != size_bytes THEN 'size_differs'
             WHEN NOT file.content_type <=> content_type THEN 'type_differs' END
    """
    return (
        expected.join(stored, "object_key", "full")
        .selectExpr(
            "object_key",
            f"{finding_expr} AS finding",
            "file.id",
            "file.document_id",
            "file.size_bytes AS expected_bytes",
            "size_bytes AS stored_bytes",
        )
        .filter("finding IS NOT NULL")
    )


def folder_findings(folder_manifest: DataFrame, store_objects: DataFrame) -> DataFrame:
    """Find folder keys that are orphaned, missing or not marked processed, with a recursive object count for each."""
    staged = folder_manifest.groupBy(folder_key().alias("folder_key")).agg(
        bool_or("processed").alias("marked")
    )
    stored = store_objects.filter(_IS_FOLDER).selectExpr(
        "object_key AS folder_key", "true AS stored"
    )
    finding_expr = """
        CASE WHEN marked IS NULL THEN 'stray'
             WHEN marked AND stored IS NULL THEN 'missing'
             WHEN NOT marked AND stored THEN 'unmarked' END
    """
    findings = staged.join(stored, "folder_key", "full").selectExpr(
        "folder_key", f"{finding_expr} AS finding"
    )
    findings = materialize(findings.filter("finding IS NOT NULL"), "folder-findings")

    directory = add_trailing_slash(parent_path("object_key")).alias("directory")
    directory_counts = (
        store_objects.filter(f"NOT {_IS_FOLDER}").groupBy(directory).count()
    )
    prefix_counts = explode_candidate_prefixes(
        directory_counts, "directory", findings, "folder_key"
    )
    totals = prefix_counts.groupBy("folder_key").agg(
        F.sum("count").alias("objects_below")
    )
    return findings.join(totals, "folder_key", "left").fillna(0)


def verify_checksums(
    file_manifest: DataFrame, source_blobs: DataFrame, store_objects: DataFrame
) -> DataFrame:
    """Compare each copied file's stored MD5 with that of its current source content. Only checksums are shuffled."""
    readable_blobs = source_blobs.filter(f"status = {OK}")
    source_checksums = readable_blobs.selectExpr(
        "document_id", "md5(coalesce(content, X'')) AS source_md5"
    )
    store_checksums = store_objects.selectExpr("object_key", "md5", "true AS stored")
    verdict_expr = """
        CASE WHEN stored IS NULL THEN 'no_object'
             WHEN source_md5 IS NULL THEN 'no_source'
             WHEN md5 IS NULL THEN 'no_checksum'
             WHEN md5 = source_md5 THEN 'match'
             ELSE 'differs' END
    """
    return (
        file_manifest.filter("processed")
        .select("document_id", object_key().alias("object_key"))
        .join(source_checksums, "document_id", "left")
        .join(store_checksums, "object_key", "left")
        .selectExpr(
            "document_id", "object_key", "source_md5", f"{verdict_expr} AS verdict"
        )
    )


def detected_types(
    source_blobs: DataFrame, formats: Formats = COMMON_FORMATS
) -> DataFrame:
    """Detect each readable file's ``content_type`` from its bytes and flag whether that type is ``queueable``."""
    readable_blobs = source_blobs.filter(f"status = {OK}")
    detected = readable_blobs.select(
        "document_id", detect_type("content", formats).alias("content_type")
    )
    return detected.withColumn("queueable", is_queueable("content_type"))


def count_type_mismatches(
    file_manifest: DataFrame, source_blobs: DataFrame
) -> DataFrame:
    """Count files whose recorded and detected content types differ, and flag mismatches that affect queueing."""
    detected = detected_types(source_blobs).selectExpr(
        "document_id", "content_type AS detected_type"
    )
    return (
        file_manifest.withColumnRenamed("content_type", "recorded_type")
        .join(detected, "document_id")
        .filter("NOT recorded_type <=> detected_type")
        .groupBy(
            "processed",
            extension().alias("extension"),
            "recorded_type",
            "detected_type",
        )
        .agg(count("*").alias("files"))
        .withColumn(
            "changes_queueing",
            is_queueable("recorded_type") != is_queueable("detected_type"),
        )
    )
