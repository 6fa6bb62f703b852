"""Write a corpus as compressed token ids and read it back.

The files are Parquet, so Spark's commit protocol handles failed and retried tasks on any file
system. Each row holds one :mod:`docferry.llm.range_coder` block, with the ids and lengths of the
complete documents in it. A shard is one range partition of ``doc_id``, and ``shard_offset`` is the
block's token offset within its shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from docferry.llm.arrays import (
    Batches,
    token_ids_to_binary,
    list_array,
    map_batches,
    sizes_to_offsets,
    slice_batches,
)
from docferry.llm.columns import select_texts
from docferry.llm.range_coder import decode_block, encode_block
from docferry.llm.tokenizing import Encoder, encoder_for, broadcast_tokenizer

BLOCK_SCHEMA = "shard long, shard_offset long, n_ids long, doc_ids array<long>, lengths array<long>, block binary"
# Rows can be several megabytes, so check sizes after every row and keep row groups small enough to read at once.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = 1 << 21,
) -> None:
    """Tokenize each text, append ``end_id`` and write the ids to a new directory in ascending ``doc_id`` order.

    All rows are written, including duplicates. Null ids sort first, and ties on ``doc_id`` are broken by
    a hash of the text. An empty text yields only ``end_id``. A block is flushed once it has at least
    ``block_ids`` token ids, and documents are never split across blocks.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def compress_partition(batches: Batches) -> Batches:
        shard_offset = 0
        for doc_ids, lengths, token_ids in _iter_token_blocks(
            batches, encoder_for(tokenizer.value), end_id, block_ids
        ):
            yield pa.record_batch(
                {
                    "shard": [TaskContext.get().partitionId()],
                    "shard_offset": [shard_offset],
                    "n_ids": [len(token_ids)],
                    "doc_ids": list_array(doc_ids, [0, len(doc_ids)]),
                    "lengths": list_array(lengths, [0, len(lengths)]),
                    "block": [encode_block(token_ids)],
                }
            )
            shard_offset += len(token_ids)

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_batches(sorted_docs, compress_partition, BLOCK_SCHEMA).write.options(
        **_LARGE_ROW_PARQUET_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its token offset in the corpus) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt block fails the job. Only the
    per-shard token counts are collected to the driver.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    shard_sizes = dict(sorted(blocks.groupBy("shard").sum("n_ids").collect()))
    shard_starts = dict(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))

    def decompress_partition(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            offsets = sizes_to_offsets(row["lengths"].values.to_numpy())
            start = shard_starts[row["shard"].as_py()] + row["shard_offset"].as_py()
            token_ids = token_ids_to_binary(decode_block(row["block"].as_py()), offsets)
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].values,
                    "start": start + offsets[:-1],
                    "ids": token_ids,
                }
            )

    return map_batches(
        blocks, decompress_partition, "doc_id long, start long, ids binary"
    )


def _iter_token_blocks(
    batches: Batches, encoder: Encoder, end_id: int, block_ids: int
) -> Iterator[tuple]:
    """Yield the document ids, document lengths and token ids of each block."""
    doc_ids, lengths, token_ids = [], [], []
    for batch in slice_batches(batches, min(block_ids, 1 << 19)):
        batch_token_ids, offsets = encoder.encode(batch["text"], end_id)
        doc_ids += batch["doc_id"].to_pylist()
        lengths.append(np.diff(offsets))
        token_ids.append(batch_token_ids)
        if sum(map(len, token_ids)) >= block_ids:
            yield pa.array(doc_ids, pa.int64()), np.concatenate(
                lengths
            ), np.concatenate(token_ids)
            doc_ids, lengths, token_ids = [], [], []
    if token_ids:
        yield pa.array(doc_ids, pa.int64()), np.concatenate(lengths), np.concatenate(
            token_ids
        )
