"""Score toxicity with a factorization machine over hashed terms.

A text's terms are its words and their byte prefixes, which group inflected forms. In addition to a
weight per term, the model learns pairwise interactions: an insult combined with the mention of a group
can weigh more than the two do separately. The most informative terms get dedicated features, and all
others are hashed into shared features, so every term can get a weight and latent factors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from docferry.llm.arrays import (
    Batches,
    WordSpans,
    is_run_start,
    map_batches,
    map_texts,
    sizes_to_offsets,
    slice_batches,
)
from docferry.llm.columns import select_texts
from docferry.llm.factorization import (
    FactorizationMachine,
    PackedRows,
    SparseRows,
    TrainingConfig,
)
from docferry.runtime import materialize, observe_metrics

THRESHOLD = 0.5

_HASH_BITS = 22
_PREFIX_BYTES = (4, 5, 6, 7)
_SHARED_FEATURES = 1 << 14
# A term reaches this total information gain by chance about once in 10,000 times (G-test).
_MIN_INFORMATION_NATS = 7.6


@dataclass(frozen=True)
class TermFeatures:
    """The hash buckets with dedicated features. Shared features for all other buckets are indexed after them."""

    buckets: np.ndarray

    @property
    def n_features(self) -> int:
        return len(self.buckets) + _SHARED_FEATURES

    @cached_property
    def _feature_of(self) -> np.ndarray:
        features = (
            len(self.buckets)
            + np.arange(1 << _HASH_BITS, dtype=np.int32) % _SHARED_FEATURES
        )
        features[self.buckets] = np.arange(len(self.buckets))
        return features

    def rows(self, texts: pa.Array) -> SparseRows:
        """Return one sparse feature row per text, with values of ``log(1 + count)``.

        Each text's shared features are scaled to an L2 norm of at most 1. There are hundreds of them,
        so the model would overfit the training texts without this scaling.
        """
        text_indices, buckets = _extract_term_occurrences(texts)
        pairs, counts = np.unique(
            text_indices << _HASH_BITS | self._feature_of[buckets], return_counts=True
        )
        text_indices = pairs >> _HASH_BITS
        features = pairs & ((1 << _HASH_BITS) - 1)
        values = np.log1p(counts)
        is_shared = features >= len(self.buckets)
        norms = np.sqrt(
            np.maximum(np.bincount(text_indices, is_shared * values**2, len(texts)), 1)
        )
        offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        return SparseRows(
            offsets, features, np.where(is_shared, values / norms[text_indices], values)
        )


@dataclass(frozen=True)
class ToxicityModel:
    terms: TermFeatures
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.machine.probabilities(self.terms.rows(texts))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    n_terms: int = 2048,
    training_config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null ids and null labels are dropped, an id with conflicting labels counts as toxic, and identical
    texts with the same id are deduplicated. With no labels, every text scores below the threshold.

    Args:
        max_rows: Maximum number of labelled documents to train on, sampled by a hash of their ids.
            Only their features are collected to the driver.
        n_terms: Number of hashed terms that get dedicated features, ranked by mutual information with
            the label. If more terms than this are statistically significant, all of those are selected.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) AS toxic"
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        expr("int(max(toxic) > 0) AS toxic")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    labelled_docs = (
        select_texts(docs).join(broadcast(sampled_labels), "doc_id").distinct()
    )
    labelled_docs, metrics = observe_metrics(
        labelled_docs, total="count(*)", toxic="count_if(toxic = 1)"
    )
    labelled_docs = materialize(labelled_docs, "labelled")
    terms = _select_terms(
        labelled_docs, metrics.get["total"], metrics.get["toxic"], n_terms
    )

    def featurize(batch: pa.RecordBatch) -> pa.RecordBatch:
        entries = pa.array(terms.rows(batch["text"]).packed(), pa.binary())
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "toxic": batch["toxic"], "entries": entries}
        )

    table = map_texts(
        labelled_docs, featurize, "doc_id long, toxic int, entries binary"
    ).toArrow()
    entries = table["entries"].to_pylist()
    order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
    rows = PackedRows([entries[i] for i in order])
    fm = FactorizationMachine.fit(
        rows, table["toxic"].to_numpy()[order], terms.n_features, training_config
    )
    return ToxicityModel(terms, fm)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every input row, including null or duplicate ids.

    The score depends only on the text. A text with no words is scored from the model's bias alone.
    """
    return map_texts(
        select_texts(docs),
        lambda batch: pa.record_batch(
            {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
        ),
        "doc_id long, score double",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and including duplicates. No shuffle is required."""
    passthrough_cols = [f"column_{i}" for i in range(len(docs.columns))]
    input_docs = select_texts(docs, col("*")).toDF("doc_id", "text", *passthrough_cols)
    clean_docs = map_texts(
        input_docs,
        lambda batch: batch.select(passthrough_cols).filter(
            model.scores(batch["text"]) < threshold
        ),
        input_docs.select(passthrough_cols).schema,
    )
    return clean_docs.toDF(*docs.columns)


def _extract_term_occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each word and of each fixed-length prefix shorter than the word."""
    words = WordSpans(texts)
    word_text_indices = words.owners
    lengths = words.ends - words.starts
    text_indices = [word_text_indices]
    hashes = [words.hashes()]
    for prefix_length in _PREFIX_BYTES:
        longer_words = np.flatnonzero(lengths > prefix_length)
        text_indices.append(word_text_indices[longer_words])
        hashes.append(
            ~words.hashes(
                words.starts[longer_words], words.starts[longer_words] + prefix_length
            )
        )
    return np.concatenate(text_indices), (
        np.concatenate(hashes) >> (64 - _HASH_BITS)
    ).view(np.int64)


def _count_terms(batches: Batches) -> Batches:
    """Compute each bucket's document frequency in a partition's clean and toxic texts."""
    counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
    for batch in slice_batches(batches):
        text_indices, buckets = _extract_term_occurrences(batch["text"])
        pairs = np.sort(text_indices << _HASH_BITS | buckets)
        text_indices, buckets = np.divmod(pairs[is_run_start(pairs)], 1 << _HASH_BITS)
        np.add.at(
            counts.ravel(),
            batch["toxic"].to_numpy()[text_indices] << _HASH_BITS | buckets,
            np.int32(1),
        )
    seen = np.flatnonzero(counts[0] | counts[1])
    yield pa.record_batch(
        {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _select_terms(
    labelled_docs: DataFrame, n_rows: int, n_toxic: int, n_terms: int
) -> TermFeatures:
    """Select the buckets with the highest mutual information with the label, i.e. the lowest conditional entropy."""

    def entropy_sql(clean: str, toxic: str) -> str:
        total = f"greatest({clean} + {toxic}, 1)"
        return " + ".join(
            f"({count}) * ln({total} / greatest({count}, 1))"
            for count in (clean, toxic)
        )

    conditional_entropy = f"{entropy_sql('clean', 'toxic')} + {entropy_sql(f'{n_rows - n_toxic} - clean', f'{n_toxic} - toxic')}"
    partial_counts = map_batches(
        labelled_docs, _count_terms, "bucket long, clean int, toxic int"
    )
    counts = partial_counts.groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    n_significant_sql = f"count_if({entropy_sql(str(n_rows - n_toxic), str(n_toxic))} - ({conditional_entropy}) >= {_MIN_INFORMATION_NATS})"
    counts, metrics = observe_metrics(
        counts.filter("clean + toxic > 1"), telling=n_significant_sql
    )
    ranked = materialize(counts, "term-counts").orderBy(
        expr(conditional_entropy), "bucket"
    )
    selected = ranked.limit(max(n_terms, metrics.get["telling"]))
    return TermFeatures(np.array([row.bucket for row in selected.collect()], np.int64))
