"""A small neural network that predicts a masked token from its left and right context.

The concatenated context embeddings feed one hidden layer. The output is a two-level hierarchical softmax,
first over token groups and then within the token's group, so probabilities are exact and cheap to compute.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from docferry.llm.arrays import sizes_to_offsets, concat_ranges

_MAX_LOGIT = 60.0
_MAX_BATCH = 2048
_SCORING_BATCH = 4096


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: ``reach`` context tokens per side, and a vocabulary of ``fan`` groups of ``fan`` tokens."""

    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    fan: int = 32

    @property
    def n_units(self) -> int:
        return self.fan**2

    @property
    def layers(self) -> list[tuple[int, ...]]:
        """Shapes of the embeddings (with a padding row) and of the hidden, group and member weights and biases."""
        hidden_dim, group_size = self.hidden, self.fan
        embedding_shape = (self.n_units + 1, self.embedding)
        input_dim = 2 * self.reach * self.embedding
        return [
            embedding_shape,
            (input_dim, hidden_dim),
            (hidden_dim,),
            (hidden_dim, group_size),
            (group_size,),
            (group_size, hidden_dim, group_size),
            (group_size, group_size),
        ]

    def split(self, vector: np.ndarray) -> list[np.ndarray]:
        """Split a flat parameter vector into per-layer views."""
        bounds = pairwise(accumulate(map(math.prod, self.layers), initial=0))
        return [
            vector[start:end].reshape(layer)
            for (start, end), layer in zip(bounds, self.layers)
        ]

    def windows(
        self, tokens: np.ndarray, lengths: np.ndarray, positions: np.ndarray | slice
    ) -> np.ndarray:
        """Return the context windows at ``positions`` in concatenated token sequences of the given ``lengths``."""
        indices = concat_ranges(
            sizes_to_offsets(lengths + self.reach)[:-1] + self.reach, lengths
        )
        padded = np.full(
            len(tokens) + (len(lengths) + 1) * self.reach,
            self.n_units,
            np.min_scalar_type(self.n_units),
        )
        padded[indices] = tokens
        indices = indices[positions]
        return np.stack(
            [
                padded.take(indices + offset)
                for offset in range(-self.reach, self.reach + 1)
                if offset
            ],
            axis=1,
        )


@dataclass(frozen=True)
class WindowNetwork:
    """A masked-token model that stores its parameters in one flat vector, so that networks can be averaged."""

    shape: NetworkShape
    parameters: np.ndarray

    @classmethod
    def initial(
        cls, shape: NetworkShape, token_counts: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Initialize a network that predicts unigram frequencies regardless of context."""
        network = cls(
            shape, np.zeros(sum(np.prod(layer) for layer in shape.layers), np.float32)
        )
        embeddings, hidden_weights, _, _, group_bias, _, member_bias = shape.split(
            network.parameters
        )
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        counts = (token_counts + 0.01).reshape(shape.fan, shape.fan)
        group_bias[:] = np.log(counts.sum(axis=1) / counts.sum())
        member_bias[:] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    def log_probs(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log-probability of each target token given its context window."""
        scores = np.empty(len(targets))
        order = self._by_group(targets)
        workspace = _PassWorkspace(self, _SCORING_BATCH)
        for start in range(0, len(targets), _SCORING_BATCH):
            rows = order[start : start + _SCORING_BATCH]
            scores[rows] = workspace.log_probs(
                windows.take(rows, axis=0), targets.take(rows)
            )
        return scores

    def trained(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], learning_rate: float
    ) -> tuple[WindowNetwork, int]:
        """Train a copy for one AdaGrad epoch on (windows, targets) batches; return it with the example count."""
        network = WindowNetwork(self.shape, self.parameters.copy())
        workspace = _PassWorkspace(network, _MAX_BATCH)
        scratch = np.empty_like(self.parameters)
        squared_grad_sum = np.full_like(self.parameters, 1.0)
        n_seen = 0
        for windows, targets in batches:
            while len(targets):
                # Warm up the batch size, so that small datasets still get many updates.
                size = min(32 + n_seen // 64, _MAX_BATCH)
                rows = self._by_group(targets[:size])
                update = workspace.gradient(
                    windows.take(rows, axis=0), targets.take(rows)
                )
                squared_grad_sum += np.square(update, out=scratch)
                update *= learning_rate
                update /= np.sqrt(squared_grad_sum, out=scratch)
                np.subtract(network.parameters, update, out=network.parameters)
                windows = windows[size:]
                targets = targets[size:]
                n_seen = n_seen + len(rows)
        return network, n_seen

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the gradient of the summed negative log-likelihood. Targets must be sorted by group."""
        return _PassWorkspace(self, len(targets)).gradient(windows, targets)

    def _by_group(self, targets: np.ndarray) -> np.ndarray:
        return np.argsort((targets // self.shape.fan).astype(np.uint16), kind="stable")


class _PassWorkspace:
    """Runs forward and backward passes over up to ``size`` targets, which must be sorted by group.

    All passes reuse preallocated buffers, because allocating per pass would cost more than the arithmetic.
    """

    def __init__(self, network: WindowNetwork, size: int):
        shape = self._shape = network.shape
        self._gradient = np.empty_like(network.parameters)
        self._layers, self._slopes = shape.split(network.parameters), shape.split(
            self._gradient
        )
        self._inputs = np.empty((size, 2 * shape.reach, shape.embedding), np.float32)
        self._hidden, self._back = np.empty((2, size, shape.hidden), np.float32)
        self._odds = np.empty((2 * size, shape.fan), np.float32)
        # One complex addition adds two adjacent floats, which halves the number of scatter-adds.
        self._cell_type = np.float32 if shape.embedding % 2 else np.complex64
        packed_grads = self._slopes[0].view(self._cell_type)
        self._cells_of_unit = np.arange(packed_grads.size).reshape(packed_grads.shape)
        self._cells = np.empty((size, 2 * shape.reach, packed_grads.shape[1]), np.intp)

    def log_probs(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        _, _, exp_logits, normalizers = self._forward(
            windows, targets, self._group_rows(targets)
        )
        return np.log(
            exp_logits.take(self._answers(targets)) / normalizers + 1e-30
        ).sum(axis=0)

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the loss gradient. The next call overwrites the returned buffer."""
        _, hidden_weights, _, group_weights, _, member_weights, _ = self._layers
        (
            d_embeddings,
            d_hidden_weights,
            d_hidden_bias,
            d_group_weights,
            d_group_bias,
            d_member_weights,
            d_member_bias,
        ) = self._slopes
        group_slices = self._group_rows(targets)
        d_hidden = self._back[: len(targets)]
        inputs, hidden, d_logits, normalizers = self._forward(
            windows, targets, group_slices
        )
        d_logits /= normalizers[..., None]
        d_logits.ravel()[self._answers(targets)] -= 1
        d_group_logits, d_member_logits = d_logits
        unsaturated = np.abs(hidden, out=d_hidden) < 1

        self._gradient.fill(0)
        hidden.T.dot(d_group_logits, out=d_group_weights)
        np.add.reduce(d_group_logits, out=d_group_bias)
        for group, rows in group_slices:
            d_logits_slice = d_member_logits[rows]
            hidden[rows].T.dot(d_logits_slice, out=d_member_weights[group])
            np.add.reduce(d_logits_slice, out=d_member_bias[group])
            d_logits_slice.dot(member_weights[group].T, out=d_hidden[rows])
        # After a layer's activations are last used, their buffer is reused for its gradient.
        d_hidden += np.matmul(d_group_logits, group_weights.T, out=hidden)
        d_hidden *= unsaturated
        inputs.T.dot(d_hidden, out=d_hidden_weights)
        np.add.reduce(d_hidden, out=d_hidden_bias)
        d_inputs = np.matmul(d_hidden, hidden_weights.T, out=inputs).view(
            self._cell_type
        )
        scatter_indices = self._cells_of_unit.take(
            windows, axis=0, out=self._cells[: len(targets)], mode="clip"
        )
        np.add.at(
            d_embeddings.view(self._cell_type).ravel(),
            scatter_indices.ravel(),
            d_inputs.ravel(),
        )
        return self._gradient

    def _forward(
        self,
        windows: np.ndarray,
        targets: np.ndarray,
        group_slices: list[tuple[int, slice]],
    ) -> tuple:
        """Return the inputs, hidden activations, exponentiated group and member logits, and softmax normalizers."""
        (
            embeddings,
            hidden_weights,
            hidden_bias,
            group_weights,
            group_bias,
            member_weights,
            member_bias,
        ) = self._layers
        size, group_size = len(targets), self._shape.fan
        # Use clip mode because ``take`` buffers ``out`` in its default mode.
        inputs = embeddings.take(
            windows, axis=0, out=self._inputs[:size], mode="clip"
        ).reshape(size, -1)
        hidden = np.matmul(inputs, hidden_weights, out=self._hidden[:size])
        hidden += hidden_bias
        hidden.clip(-1, 1, out=hidden)
        group_logits, member_logits = logits = self._odds[: 2 * size].reshape(
            2, size, group_size
        )
        for group, rows in group_slices:
            hidden[rows].dot(member_weights[group], out=member_logits[rows])
        member_logits += member_bias.take(
            targets // group_size, axis=0, out=group_logits, mode="clip"
        )
        np.matmul(hidden, group_weights, out=group_logits)
        group_logits += group_bias
        if logits.max() > _MAX_LOGIT:
            np.minimum(logits, _MAX_LOGIT, out=logits)
        exp_logits = np.exp(logits, out=logits)
        return inputs, hidden, exp_logits, exp_logits @ np.ones(group_size, np.float32)

    def _group_rows(self, targets: np.ndarray) -> list[tuple[int, slice]]:
        bounds = pairwise(
            sizes_to_offsets(np.bincount(targets // self._shape.fan)).tolist()
        )
        return [
            (group, slice(start, end))
            for group, (start, end) in enumerate(bounds)
            if end > start
        ]

    def _answers(self, targets: np.ndarray) -> np.ndarray:
        """Return each target's group and member indices into the flattened logits."""
        group_size = self._shape.fan
        groups = targets // group_size
        return np.arange(0, 2 * len(targets) * group_size, group_size).reshape(
            2, -1
        ) + [groups, targets - groups * group_size]
