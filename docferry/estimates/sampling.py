"""Stratified sampling for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, md5, row_number

from docferry.operators.rows import live


def sample_by_account(
    doc_registry: DataFrame, samples_per_account: int = 5
) -> DataFrame:
    """Return a deterministic sample of each account's live documents, with weights that sum to the population size.

    Documents are selected in order of their hashed ids. Spark applies the row number limit within
    each task before the shuffle, so even a large account shuffles only a few rows per task.
    """
    documents = (
        live(doc_registry)
        .filter("account_id IS NOT NULL")
        .select("id", "account_id", "document_id")
    )
    sample_rank = row_number().over(
        Window.partitionBy("account_id").orderBy(md5("id"), "id")
    )
    samples = documents.withColumn("pick_no", sample_rank).filter(
        col("pick_no") <= samples_per_account
    )
    population_size = count("*")
    weight = population_size / least(population_size, lit(samples_per_account))
    weights = documents.groupBy("account_id").agg(weight.alias("weight"))
    return samples.join(weights, "account_id").select(
        "id", "account_id", "document_id", "pick_no", "weight"
    )
