"""Batched Viterbi segmentation of pre-tokens under a unigram model, processing shared prefixes only once."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from docferry.llm.arrays import (
    is_run_start,
    sizes_to_offsets,
    concat_ranges,
    to_utf8_buffers,
)

# Costs are fixed-point integers in units of 1 / COST_SCALE nats, so sums and ties don't depend on summation order.
COST_SCALE = 1 << 16
_WORD_BOUNDARY_MARKER = "▁"
_FALLBACK_PENALTY = 10.0
_NO_PIECE = -1
_UNREACHED = np.iinfo(np.int64).max
# With this many branches or fewer on a trie level, vectorization costs more than it saves.
_LOW_FANOUT_THRESHOLD = 4


class Vocabulary:
    """Vocabulary pieces and their log-probabilities, stored as a byte-level trie.

    Out-of-vocabulary bytes become fallback pieces scored below the rarest piece, so every text has a segmentation.
    """

    def __init__(self, log_probs: Mapping[str, float]):
        fallback = min(log_probs.values(), default=0.0) - _FALLBACK_PENALTY
        pieces = {bytes([code]): fallback for code in range(256)}
        pieces |= {text.encode(): score for text, score in log_probs.items()}
        edges, costs = {}, [_NO_PIECE]
        for piece, log_prob in pieces.items():
            state = 0
            for byte in piece:
                state = edges.setdefault(state << 8 | byte, len(costs))
                if state == len(costs):
                    costs.append(_NO_PIECE)
            costs[state] = round(-log_prob * COST_SCALE)
        self._edges, self._targets = np.array(sorted(edges.items())).T.copy()
        self._costs = np.array(costs)

    def segment(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece count and cost of each pre-token's best segmentation, preferring fewer pieces on ties.

        The pre-tokens are inserted into a trie one level at a time. Each node computes the forward score
        of its prefix from the pieces that end there, and propagates partial piece matches to its
        children. The count is stored at a pre-token's terminal node.
        """
        order = pc.sort_indices(pre_tokens).to_numpy()
        data, offsets = to_utf8_buffers(pre_tokens.take(order))
        results = np.zeros((2, len(order)), np.int64)
        words = np.flatnonzero(np.diff(offsets))
        nodes, depth = np.zeros(len(words), np.int64), 0
        # Each active match holds a node, a vocabulary trie state, and the count and cost of the preceding prefix.
        active_matches = np.zeros((4, 1), np.int64)
        while len(words) > _LOW_FANOUT_THRESHOLD:
            next_bytes = data[offsets[words] + depth]
            is_new_branch = is_run_start(nodes, next_bytes)
            best, active_matches = self._descend(
                active_matches, nodes[is_new_branch], next_bytes[is_new_branch]
            )
            nodes = np.cumsum(is_new_branch) - 1
            depth = depth + 1
            is_terminal = offsets[words] + depth == offsets[words + 1]
            results[:, order[words[is_terminal]]] = best[:, nodes[is_terminal]]
            words = words[~is_terminal]
            nodes = nodes[~is_terminal]
        for word, node in zip(words, nodes):
            suffix = data[offsets[word] + depth : offsets[word + 1]].tobytes()
            results[:, order[word]] = self._follow_branch(
                active_matches[1:, active_matches[0] == node].T.tolist(), suffix
            )
        return results[0], results[1]

    @cached_property
    def _steps(self) -> dict[int, tuple[int, int]]:
        """Transition table mapping each edge to its target state and the cost of the piece that ends there."""
        return dict(
            zip(
                self._edges.tolist(),
                zip(self._targets.tolist(), self._costs[self._targets].tolist()),
            )
        )

    def _follow_branch(self, active_matches: list, suffix: bytes) -> tuple[int, int]:
        """Advance a node's active matches through a suffix of any length and return the final count and cost."""
        for byte in suffix:
            next_matches, candidates = [], []
            for state, count, cost in active_matches:
                if transition := self._steps.get(state << 8 | byte):
                    next_matches.append((transition[0], count, cost))
                    if transition[1] != _NO_PIECE:
                        candidates.append((cost + transition[1], count + 1))
            best_cost, best_count = min(candidates)
            active_matches = [*next_matches, (0, best_count, best_cost)]
        return best_count, best_cost

    def _descend(
        self, active_matches: np.ndarray, parents: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance one trie level and return each child node's best count and cost, along with the active matches."""
        n_children = np.bincount(parents, minlength=active_matches[0].max() + 1)
        fan_out = n_children[active_matches[0]]
        source = np.repeat(np.arange(len(fan_out)), fan_out)
        nodes = concat_ranges(sizes_to_offsets(n_children)[active_matches[0]], fan_out)
        edge_keys = active_matches[1][source] << 8 | labels[nodes]
        edge_indices = np.searchsorted(self._edges, edge_keys)
        matched = np.flatnonzero(
            self._edges.take(edge_indices, mode="clip") == edge_keys
        )
        next_matches = active_matches.take(source[matched], axis=1)
        next_matches[0], next_matches[1] = (
            nodes[matched],
            self._targets[edge_indices[matched]],
        )

        nodes, states, counts, costs = next_matches.take(
            np.flatnonzero(self._costs[next_matches[1]] != _NO_PIECE), axis=1
        )
        costs += self._costs[states]
        best = np.full((2, len(parents)), _UNREACHED)
        np.minimum.at(best[1], nodes, costs)
        np.minimum.at(
            best[0], nodes, np.where(costs == best[1][nodes], counts + 1, _UNREACHED)
        )
        root_matches = np.vstack(
            [np.arange(len(parents)), np.zeros(len(parents), np.int64), best]
        )
        return best, np.hstack([next_matches, root_matches])


def load_sentencepiece_log_probs(model_file: str) -> dict[str, float]:
    """Load the log-probability of each non-special piece in a SentencePiece model.

    The word boundary marker is replaced with a space. Unigram models store log-probabilities directly.
    BPE models store only integer merge ranks, which are converted to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = (
        piece_id
        for piece_id in range(model.vocab_size())
        if not any(check(piece_id) for check in special_checks)
    )
    scores = {
        model.id_to_piece(piece_id).replace(
            _WORD_BOUNDARY_MARKER, " "
        ): model.get_score(piece_id)
        for piece_id in regular_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked = enumerate(sorted(scores, key=scores.get, reverse=True), 1)
    return {piece: -math.log(rank * harmonic) for rank, piece in ranked}
