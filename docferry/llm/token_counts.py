"""Count each document's tokens under a unigram model without materializing the tokens."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docferry.llm.arrays import (
    Batches,
    from_utf8_buffers,
    map_batches,
    sizes_to_offsets,
    slice_batches,
    to_utf8_buffers,
)
from docferry.llm.columns import select_texts
from docferry.llm.unigram_trie import COST_SCALE, Vocabulary

_SPACE, _NEWLINE = b" \n"


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, trie_bytes: int = 4 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens``, ``n_tokens`` and ``log_prob`` per row, including null or duplicate ids.

    Each text is prefixed with a space, as in SentencePiece. A pre-token is either a newline or a run of
    spaces plus the text up to the next space or newline. ``n_tokens`` and ``log_prob`` describe the
    most likely segmentation. Empty texts yield zeros. No shuffle is required.

    Args:
        trie_bytes: Bytes of text processed per trie. Bounds task memory and doesn't affect results.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition_tokens(batches: Batches) -> Batches:
        for batch in slice_batches(batches, trie_bytes):
            data, text_offsets = to_utf8_buffers(batch["text"])
            boundaries = _find_pre_token_boundaries(data, text_offsets)
            pre_tokens = from_utf8_buffers(data, boundaries).dictionary_encode()
            doc_offsets, indices = (
                np.searchsorted(boundaries, text_offsets),
                pre_tokens.indices.to_numpy(),
            )
            pre_token_stats = broadcast_vocabulary.value.segment(pre_tokens.dictionary)
            counts, costs = (
                np.diff(sizes_to_offsets(values[indices])[doc_offsets])
                for values in pre_token_stats
            )
            totals = {
                "n_pre_tokens": np.diff(doc_offsets),
                "n_tokens": counts,
                "log_prob": -costs / COST_SCALE,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **totals})

    prefixed_docs = select_texts(docs).selectExpr(
        "doc_id", "if(text = '', '', ' ' || text) AS text"
    )
    return map_batches(
        prefixed_docs,
        count_partition_tokens,
        "doc_id long, n_pre_tokens long, n_tokens long, log_prob double",
    )


def _find_pre_token_boundaries(
    data: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    is_space = data == _SPACE
    is_newline = data == _NEWLINE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] | is_newline[1:] | is_newline[:-1]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
