"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020), using a model trained on the same corpus.

A word's probability given its left and right context is the probability of its unit, predicted by a window
network, times the word's relative frequency within that unit. The most frequent words have dedicated units,
and the rest are bucketed by suffix. Relative frequencies come from exact counts of every word in the corpus.
This lexicon grows with the corpus, so only the frequent words are broadcast and the rest are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    log,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from docferry.llm.arrays import (
    Batches,
    WordSpans,
    list_array,
    map_batches,
    map_texts,
    matrix_to_list_array,
    slice_batches,
)
from docferry.llm.columns import select_texts
from docferry.llm.window_network import NetworkShape, WindowNetwork
from docferry.runtime import materialize, observe_metrics

# A word's key is its hash, with the low bits replaced by a hash of its suffix.
_SUFFIX_BYTES = 3
_SUFFIX_MASK = 0xFFFF
_WORDS_PER_COUNT = 1 << 22
_NETWORKS_PER_MERGE = 32
_NETWORK_SCHEMA = "weight long, parameters array<float>"


@dataclass(frozen=True)
class UnitVocabulary:
    """Maps words to unit ids, which are assigned in descending order of frequency.

    Attributes:
        words, counts: Keys and counts of the frequent words, most frequent first.
        numbers: Unit ids of the suffix buckets, followed by those of the words with dedicated units.
        totals: Occurrence count of each unit.
    """

    words: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, lexicon: DataFrame, n_units: int, min_count: float) -> UnitVocabulary:
        frequent_words = lexicon.where(col("count") >= min_count).toArrow()
        frequent_words = frequent_words.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        words = frequent_words["word"].to_numpy()
        counts = frequent_words["count"].to_numpy()
        n_buckets = n_units // 2
        totals = np.zeros(n_units, np.int64)
        for bucket, total in (
            lexicon.groupBy(expr(f"(word & {_SUFFIX_MASK}) % {n_buckets}"))
            .sum("count")
            .collect()
        ):
            totals[bucket] = total
        dedicated_counts = counts[: n_units - n_buckets]
        totals[n_buckets : n_buckets + len(dedicated_counts)] = dedicated_counts
        np.subtract.at(
            totals,
            (words[: len(dedicated_counts)] & _SUFFIX_MASK) % n_buckets,
            dedicated_counts,
        )
        order = np.argsort(-totals, kind="stable")
        return cls(words, counts, np.argsort(order), totals[order])

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.words)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit id and its rank among the frequent words (-1 if it is not frequent)."""
        ranks = self._ranks.get_indexer(keys)
        n_buckets = len(self.numbers) // 2
        has_dedicated_unit = (ranks >= 0) & (ranks < len(self.numbers) - n_buckets)
        return (
            self.numbers[
                np.where(
                    has_dedicated_unit,
                    n_buckets + ranks,
                    (keys & _SUFFIX_MASK) % n_buckets,
                )
            ],
            ranks,
        )


@dataclass(frozen=True)
class LanguageModel:
    lexicon: DataFrame
    units: Broadcast[UnitVocabulary]
    network: WindowNetwork


def fit_language_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    averagings: int = 3,
    epochs: int = 1,
    mask_share: float = 1.0,
    learning_rate: float = 0.1,
    max_broadcast_words: int = 1 << 22,
    seed: int = 0,
) -> LanguageModel:
    """Build the lexicon and train the network on every word of every document, including duplicates.

    Args:
        averagings: Number of parameter averaging rounds per epoch, each on its own split of the documents. Every
            task trains a replica of the network and the replicas are averaged, so the fit depends slightly on
            partitioning.
        mask_share: Fraction of a document's words masked and predicted per epoch. Each window masks only its
            centre word, so a value below 1 only serves to reduce compute.
        max_broadcast_words: Words with a relative frequency of at least ``1 / max_broadcast_words`` are
            broadcast. Does not affect scores.
    """
    texts = select_texts(docs)
    partial_counts = map_batches(
        texts.select("text"), _count_words, "word long, count long"
    )
    lexicon, metrics = observe_metrics(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        words="coalesce(sum(count), 0)",
    )
    lexicon = materialize(lexicon, "lexicon")
    vocab = UnitVocabulary.of(
        lexicon, shape.n_units, metrics.get["words"] / max_broadcast_words
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocab)
    network = WindowNetwork.initial(shape, vocab.totals, seed)
    for step in range(epochs * averagings):
        split = texts.where(pmod(xxhash64("doc_id"), averagings) == step % averagings)
        network = _train(
            split,
            network,
            broadcast_vocab,
            mask_share,
            learning_rate / (1 + step) ** 0.5,
            [seed, step],
        )
    return LanguageModel(lexicon, broadcast_vocab, network)


def score_pseudo_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each document by masking each word in turn and summing the masked words' log-probabilities.

    Returns one row per input row, including null and duplicate ids, with ``doc_id``, ``n_words``,
    ``log_likelihood`` and per-word ``perplexity``. A text with no words has a log-likelihood of 0 and a null
    perplexity. Out-of-vocabulary words are scored as if they had a count of 1.
    """
    broadcast_vocab = model.units
    network = model.network

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordSpans(batch["text"])
        vocab = broadcast_vocab.value
        keys = _word_keys(words)
        units, ranks = vocab.look_up(keys)
        scores = network.log_probs(
            network.shape.windows(units, words.counts, slice(None)), units
        )
        scores -= np.log(np.maximum(vocab.totals, 1))[units]
        scores[ranks >= 0] += np.log(vocab.counts[ranks[ranks >= 0]])
        rare_indices = np.flatnonzero(ranks < 0)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "partial": np.bincount(words.owners, scores, len(batch)).astype(
                    np.float64
                ),
                "rare_words": list_array(
                    keys[rare_indices], np.searchsorted(rare_indices, words.offsets)
                ),
            }
        )

    scored = map_texts(
        select_texts(docs),
        score_batch,
        "doc_id long, n_words long, partial double, rare_words array<long>",
    )
    scored = materialize(
        scored.withColumn("row_id", monotonically_increasing_id()), "scored"
    )
    rare_words = scored.selectExpr("row_id", "explode(rare_words) AS word").join(
        model.lexicon.where("count > 1"), "word"
    )
    rare_log_counts = rare_words.groupBy("row_id").agg(
        F.sum(log("count")).alias("remainder")
    )
    return (
        scored.join(rare_log_counts, "row_id", "left")
        .selectExpr(
            "doc_id", "n_words", "partial + coalesce(remainder, 0) AS log_likelihood"
        )
        .selectExpr("*", "exp(-try_divide(log_likelihood, n_words)) AS perplexity")
    )


def _word_keys(words: WordSpans) -> np.ndarray:
    suffix_hashes = words.hashes(
        starts=np.maximum(words.starts, words.ends - _SUFFIX_BYTES)
    )
    return (
        words.hashes().view(np.int64) & ~_SUFFIX_MASK
        | suffix_hashes.view(np.int64) & _SUFFIX_MASK
    )


def _count_words(batches: Batches) -> Batches:
    def count_keys(keys: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(keys), return_counts=True)), ["word", "count"]
        )

    key_buffer = []
    for batch in slice_batches(batches):
        key_buffer.append(_word_keys(WordSpans(batch["text"])))
        if sum(map(len, key_buffer)) >= _WORDS_PER_COUNT:
            yield count_keys(key_buffer)
            key_buffer = []
    if key_buffer:
        yield count_keys(key_buffer)


def _train(
    texts: DataFrame,
    network: WindowNetwork,
    broadcast_vocab: Broadcast[UnitVocabulary],
    mask_share: float,
    learning_rate: float,
    seed: list[int],
) -> WindowNetwork:
    def generate_examples(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        for batch in slice_batches(batches):
            words = WordSpans(batch["text"])
            units, _ = broadcast_vocab.value.look_up(_word_keys(words))
            masked_indices = rng.choice(
                len(units), int(np.ceil(mask_share * len(units))), replace=False
            )
            yield network.shape.windows(units, words.counts, masked_indices), units[
                masked_indices
            ]

    def train_partition(batches: Batches) -> Batches:
        replica, n_examples = network.trained(generate_examples(batches), learning_rate)
        yield pa.record_batch(
            {
                "weight": [n_examples],
                "parameters": matrix_to_list_array(replica.parameters[None]),
            }
        )

    def average_parameters(batches: Batches) -> tuple[int, np.ndarray]:
        total_weight = 0
        weighted_sum = np.zeros(len(network.parameters))
        for batch in batches:
            weights = batch["weight"].to_numpy()
            total_weight += int(weights.sum())
            weighted_sum += weights @ batch["parameters"].flatten().to_numpy().reshape(
                len(batch), len(weighted_sum)
            )
        return total_weight, (
            (weighted_sum / total_weight).astype(np.float32)
            if total_weight
            else network.parameters
        )

    def merge_replicas(batches: Batches) -> Batches:
        total_weight, parameters = average_parameters(batches)
        yield pa.record_batch(
            {
                "weight": [total_weight],
                "parameters": matrix_to_list_array(parameters[None]),
            }
        )

    replicas = map_batches(texts.select("text"), train_partition, _NETWORK_SCHEMA)
    n_partitions = texts.rdd.getNumPartitions()
    while n_partitions > _NETWORKS_PER_MERGE:
        n_partitions = n_partitions // _NETWORKS_PER_MERGE + 1
        replicas = map_batches(
            replicas.repartition(n_partitions), merge_replicas, _NETWORK_SCHEMA
        )
    return WindowNetwork(
        network.shape, average_parameters(replicas.toArrow().to_batches())[1]
    )
