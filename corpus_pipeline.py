"""Build packed training data from raw documents: filter toxicity, deduplicate, decontaminate, redact secrets, pack.

Each stage consumes the previous stage's output, and all but the last preserve the ``documents`` schema.
Null text is treated as empty, other columns pass through unchanged, and empty input produces empty
output. ``sf_dir`` is a directory containing ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.llm.decontamination import drop_contaminated, find_contamination
from docferry.llm.near_duplicates import drop_near_duplicates
from docferry.llm.packing import tokenize_into_pieces, pack_pieces
from docferry.llm.queries import (
    END_ID,
    PACKING_TOKENIZER,
    read_table,
    read_training_labels,
)
from docferry.llm.secret_scan import redact_secrets
from docferry.llm.tokenizing import resolve_tokenizer_path
from docferry.llm.toxicity import drop_toxic, fit_toxicity
from docferry.runtime import new_scratch_path, temporary_scratch, write_parquet


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop documents that score 0.5 or higher."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No documents are dropped."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a sequence of at most 2,048 tokens."""
    return pack_pieces(
        tokenize_into_pieces(docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID)
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run all stages and return the final result. Stage outputs go under ``location`` (default: a scratch path)."""
    location = location or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_scratch(spark):
            docs = write_parquet(stage(spark, docs, sf_dir), f"{location}/{name}")
    return docs
