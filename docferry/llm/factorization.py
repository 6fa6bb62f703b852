"""A second-order factorization machine (Rendle, 2010) for binary classification of sparse rows."""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from docferry.llm.arrays import sizes_to_offsets, concat_ranges


@dataclass(frozen=True)
class SparseRows:
    """Rows in compressed sparse row (CSR) format. Row ``n`` holds the entries ``offsets[n]:offsets[n + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def take(self, indices: np.ndarray) -> SparseRows:
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], sizes)
        return SparseRows(
            sizes_to_offsets(sizes),
            self.features[entries].astype(np.int64),
            self.values[entries],
        )

    def packed(self) -> list[bytes]:
        """Compress each row with zlib, as delta-encoded feature indices followed by float32 values."""
        features = self.features.astype(np.int32)
        values = self.values.astype(np.float32).view(np.int32)
        return [
            zlib.compress(
                np.concatenate(
                    [
                        np.diff(features[start:end], prepend=np.int32(0)),
                        values[start:end],
                    ]
                ),
                1,
            )
            for start, end in pairwise(self.offsets)
        ]


@dataclass(frozen=True)
class PackedRows:
    """Compressed rows from :meth:`SparseRows.packed`, decompressed one batch at a time to limit memory use."""

    packed: list[bytes]

    def __len__(self) -> int:
        return len(self.packed)

    def take(self, indices: np.ndarray) -> SparseRows:
        deltas, values = zip(
            *(
                np.frombuffer(zlib.decompress(self.packed[i]), np.int32).reshape(2, -1)
                for i in indices
            )
        )
        features = np.concatenate([row.cumsum() for row in deltas])
        return SparseRows(
            sizes_to_offsets([len(row) for row in deltas]),
            features,
            np.concatenate(values).view(np.float32),
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Penalties are relative to the total loss over all rows.

    Weights use an L1 penalty, which zeroes out spurious features. Factors use an L2 penalty,
    because factors that reach zero could never grow again.
    """

    rank: int = 4
    steps: int = 500
    batch_rows: int = 192
    rate: float = 0.5
    weight_penalty: float = 0.25
    factor_penalty: float = 8.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as ``bias`` plus linear terms plus pairwise interactions weighted by factor dot products."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows | PackedRows,
        labels: np.ndarray,
        n_features: int,
        config: TrainingConfig,
    ) -> FactorizationMachine:
        """Minimise the logistic loss using proximal AdaGrad on random mini-batches."""
        rng = np.random.default_rng(config.seed)
        prior = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
        factors = rng.normal(0, 0.01, (config.rank, n_features))
        model = cls(np.full((1, 1), prior), np.zeros((1, n_features)), factors)
        parameters = (model.bias, model.weights, model.factors)
        squared_grad_sums = [np.full(param.shape[1], 1e-4) for param in parameters]
        learning_rates = (config.rate, config.rate, config.rate / 5)
        for _ in range(config.steps if len(rows) else 0):
            batch = rng.integers(len(rows), size=config.batch_rows)
            gradients = model._gradients(rows.take(batch), labels[batch])
            step_sizes = []
            for param, gradient, squared_grad_sum, learning_rate in zip(
                parameters, gradients, squared_grad_sums, learning_rates
            ):
                squared_grad_sum += (gradient**2).mean(axis=0)
                step_sizes.append(learning_rate / np.sqrt(squared_grad_sum))
                param -= step_sizes[-1] * gradient
            shrinkage = step_sizes[1] * config.weight_penalty / len(rows)
            model.weights[:] -= np.clip(model.weights, -shrinkage, shrinkage)
            model.factors[:] /= 1 + step_sizes[2] * config.factor_penalty / len(rows)
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, computing pairwise interactions in linear time as (squared sum - sum of squares) / 2."""
        row_indices = rows.owners
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = np.stack(
            [np.bincount(row_indices, factor, len(rows)) for factor in terms]
        )
        entry_scores = (
            self.weights[0, rows.features] * rows.values - (terms**2).sum(axis=0) / 2
        )
        log_odds = (
            self.bias[0, 0]
            + np.bincount(row_indices, entry_scores, len(rows))
            + (sums**2).sum(axis=0) / 2
        )
        return np.exp(-np.logaddexp(0, -log_odds)), terms, sums

    def _gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        probabilities, terms, sums = self._forward(rows)
        errors = (probabilities - labels) / len(rows)
        row_indices = rows.owners
        weight_grads = errors[row_indices] * rows.values
        entry_grads = [
            weight_grads,
            *(weight_grads * (sums.take(row_indices, axis=1) - terms)),
        ]
        feature_grads = np.stack(
            [
                np.bincount(rows.features, grad, self.weights.shape[1])
                for grad in entry_grads
            ]
        )
        return errors.sum().reshape(1, 1), feature_grads[:1], feature_grads[1:]
