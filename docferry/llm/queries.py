"""Entry points that run each training-data operator on a directory of ``<table>.parquet`` with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    size,
    sort_array,
)

from docferry.llm.columns import with_columns_evaluated_once
from docferry.llm.decontamination import find_contamination
from docferry.llm.embedding_duplicates import find_embedding_duplicates
from docferry.llm.license_scan import BASE_TEMPLATES, find_licenses
from docferry.llm.near_duplicates import cluster_near_duplicates
from docferry.llm.packing import tokenize_into_pieces, pack_pieces
from docferry.llm.pseudo_likelihood import fit_language_model, score_pseudo_likelihood
from docferry.llm.token_counts import count_tokens
from docferry.llm.token_files import read_token_files, write_token_files
from docferry.llm.tokenizing import resolve_tokenizer_path
from docferry.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from docferry.llm.unigram_trie import Vocabulary, load_sentencepiece_log_probs
from docferry.runtime import resolve_output_path

END_ID = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
FILE_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
# Selects the 20% of documents whose labels are held out for evaluation.
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(f"NOT ({HELD_OUT})")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words covered by benchmark 13-grams, the matched items, and whether coverage is >= 5%."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS phrase
    FROM items WHERE len(words) > 0),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM tokens),
phrases AS (
    SELECT doc_id, place, width, array_to_string(words[1:width], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM phrases JOIN windows USING (width, phrase)),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS ids FROM hits GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (bags of 5-word shingles, similarity >= 0.8) and ``kept`` flag."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label from a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    return scores.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}) AS predicted",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its token id checksum and position in a sequence of at most 2,048 tokens."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        END_ID,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's most likely segmentation under a 32,000-piece vocabulary."""
    vocabulary = Vocabulary(
        load_sentencepiece_log_probs(resolve_tokenizer_path(COUNTING_VOCABULARY))
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def token_file_index(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token ids, then read it back and return each document's offset, length and checksum.

    Files are written to ``output_path``, which must be a new directory, or to scratch space by default.
    """
    output_path = resolve_output_path(spark, output_path, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_path,
        resolve_tokenizer_path(FILE_TOKENIZER),
        END_ID,
    )
    stored_tokens = read_token_files(spark, output_path)
    return stored_tokens.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood and perplexity under a masked model trained on all documents."""
    docs = read_table(spark, data_dir, "documents")
    return score_pseudo_likelihood(docs, fit_language_model(docs))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges (cosine similarity >= 0.95), connected component and kept flag, plus audited recall."""
    result = find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))
    return result.vectors.withColumn("audited_recall", lit(result.recall))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base template match positions, matched licence labels and highest notice score."""

    def concat_labels(notices_col: str) -> Column:
        return array_join(sort_array(array_distinct(col(notices_col).label)), ",")

    base_labels = [template.label for template in BASE_TEMPLATES]
    matches = find_licenses(read_table(spark, data_dir, "documents"))
    return with_columns_evaluated_once(
        matches, base=F.filter("notices", lambda notice: notice.label.isin(base_labels))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        concat_labels("base").alias("base_labels"),
        concat_labels("notices").alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )
