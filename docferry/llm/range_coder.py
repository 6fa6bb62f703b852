"""Self-contained blocks of token ids, compressed by an adaptive context-mixing range coder.

A block's ids are split into lanes of consecutive ids. Each lane has its own range coder, and all
lanes advance in lockstep and share one model, so each step is vectorized. The model is reset for
each block and updated only from ids already coded, using integer arithmetic, so the decoder can
reproduce its state exactly.

Block layout (little-endian): the header below; the distinct ids as zlib-compressed 32-bit deltas;
a 16-bit word count per lane; the lanes' 32-bit words; and the CRC-32 of all preceding bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from docferry.llm.arrays import sizes_to_offsets, concat_ranges

# Versioned magic bytes, number of ids, CRC-32 of the ids, compressed alphabet size in bytes.
_HEADER = struct.Struct("<4sQII")
_MAGIC = b"DFT2"
_IDS_PER_LANE = 512
_WORD_BITS = np.uint64(32)
_MIN_RANGE = np.uint64(1 << 32)
_MAX_ALPHABET = 1 << 21

_ORDER_2_SLOTS = 1 << 18
_CONFIDENCE_BITS = 4
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_CONFIDENCE_PER_HIT = 5
_WEIGHT_BITS = 8
_STEPS_PER_REFRESH = 64
# The current format updates the model on every step. Version 1 blocks remain readable: their model
# updates on every fourth step after the warm-up.
_STEPS_PER_UPDATE = {b"DFT1": 4, _MAGIC: 1}
_WARMUP_IDS = 1 << 18


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of token ids. Ids must be below 2**21."""
    if ids.max() >= _MAX_ALPHABET:
        raise ValueError(f"token ids must be below {_MAX_ALPHABET}")
    present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(present)
    n_lanes, n_steps = _shape(len(ids))
    symbols = np.zeros(n_lanes * n_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(present, dtype=np.int32) - 1)[ids]

    model = _MixingModel(len(alphabet), n_lanes, _STEPS_PER_UPDATE[_MAGIC])
    low, width = np.zeros(n_lanes, np.uint64), ~np.zeros(n_lanes, np.uint64)
    lane_starts = np.arange(n_lanes) * (n_steps + 2)
    emitted_lows = np.empty(n_lanes * (n_steps + 2), np.uint64)
    cursors = lane_starts.copy()

    def renormalize(lanes: np.ndarray) -> None:
        positions, lows = cursors[lanes], low[lanes]
        emitted_lows[positions], cursors[lanes], low[lanes] = (
            lows,
            positions + 1,
            lows << _WORD_BITS,
        )
        width[lanes] <<= _WORD_BITS

    for step_symbols in symbols.reshape(n_lanes, n_steps).T.copy():
        start, size = model.consume(step_symbols)
        width >>= model.total_bits
        low += width * start
        width *= size
        renormalize(np.flatnonzero(width < _MIN_RANGE))
    for _ in range(2):
        renormalize(np.arange(n_lanes))

    word_counts = cursors - lane_starts
    compressed_alphabet = zlib.compress(np.diff(alphabet, prepend=0).astype("<u4"))
    header = _HEADER.pack(
        _MAGIC,
        len(ids),
        zlib.crc32(np.ascontiguousarray(ids, "<u4")),
        len(compressed_alphabet),
    )
    body = b"".join(
        [
            header,
            compressed_alphabet,
            word_counts.astype("<u2"),
            _propagate_carries(emitted_lows[concat_ranges(lane_starts, word_counts)]),
        ]
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into little-endian unsigned 32-bit token ids, verifying both checksums."""
    body = block[:-4]
    if not body.startswith(tuple(_STEPS_PER_UPDATE)) or zlib.crc32(
        body
    ) != int.from_bytes(block[-4:], "little"):
        raise CorruptBlockError("the block's bytes don't match their checksum")
    magic, n_ids, ids_crc, n_alphabet_bytes = _HEADER.unpack_from(body)
    n_lanes, n_steps = _shape(n_ids)
    counts_offset = _HEADER.size + n_alphabet_bytes
    alphabet = np.cumsum(
        np.frombuffer(zlib.decompress(body[_HEADER.size : counts_offset]), "<u4"),
        dtype="<u4",
    )
    words = np.frombuffer(body, "<u4", offset=counts_offset + 2 * n_lanes).astype(
        np.uint64
    )
    cursors = (
        sizes_to_offsets(np.frombuffer(body, "<u2", n_lanes, counts_offset))[:-1] + 2
    )

    model = _MixingModel(len(alphabet), n_lanes, _STEPS_PER_UPDATE[magic])
    code_offset = words[cursors - 2] << _WORD_BITS | words[cursors - 1]
    width = ~np.zeros(n_lanes, np.uint64)
    symbols = np.empty((n_steps, n_lanes), np.int32)
    for step_symbols in symbols:
        width >>= model.total_bits
        step_symbols[:] = model.symbols_at((code_offset // width).astype(np.int32))
        start, size = model.consume(step_symbols)
        code_offset -= width * start
        width *= size
        lanes = np.flatnonzero(width < _MIN_RANGE)
        positions = cursors[lanes]
        code_offset[lanes], cursors[lanes] = (
            code_offset[lanes] << _WORD_BITS | words[positions],
            positions + 1,
        )
        width[lanes] <<= _WORD_BITS

    ids = alphabet[symbols.T.ravel()[:n_ids]]
    if zlib.crc32(ids) != ids_crc:
        raise CorruptBlockError("the decoded ids don't match their checksum")
    return ids


def _shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps for a block of ``n_ids`` ids."""
    n_lanes = -(-n_ids // _IDS_PER_LANE)
    return n_lanes, -(-n_ids // n_lanes)


def _propagate_carries(lows: np.ndarray) -> np.ndarray:
    """Return the upper word of each lower bound, carrying into the previous word where a bound wrapped around."""
    words = lows >> _WORD_BITS
    words[:-1] += lows[1:] < lows[:-1] << _WORD_BITS
    while len(overflowed := np.flatnonzero(words >> _WORD_BITS)):
        words[overflowed] -= _MIN_RANGE
        words[overflowed - 1] += 1
    return words.astype("<u4")


class _MixingModel:
    """A weighted mixture of order-0, order-1 and order-2 predictions of each lane's next symbol.

    Order 0 uses the symbol frequencies seen so far. Orders 1 and 2 each predict one symbol per
    context, with a confidence counter that increases on hits and decreases on misses. The mixing
    weights track each order's hit rate per mixer context, which consists of the two confidence
    levels and whether the two predictions agree.
    """

    def __init__(self, n_symbols: int, n_lanes: int, steps_per_update: int):
        self._steps_per_lesson = steps_per_update
        self._frequency_bits = min(n_symbols.bit_length() + 5, 22)
        self.total_bits = np.uint64(self._frequency_bits + _WEIGHT_BITS)
        self._counts = np.ones(n_symbols, np.int64)
        # Each slot packs a predicted symbol (high bits) and its confidence (low bits).
        # The hashed order-2 slots come first, followed by one order-1 slot per symbol.
        self._slots = np.zeros(_ORDER_2_SLOTS + n_symbols, np.int32)
        self._contexts = np.repeat([[_ORDER_2_SLOTS], [0]], n_lanes, axis=1)
        self._previous = np.zeros(n_lanes, np.int32)
        self._outcomes = np.tile([4, 1, 1, 0], (2 << 2 * _CONFIDENCE_BITS, 1))
        self._steps = 0
        self._refresh()
        self._predict()

    def consume(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's coding interval, and update the model for the next step."""
        hits = symbols == self._guesses
        mass_below = self._stakes * (symbols > self._guesses)
        hit_mass = self._stakes * hits
        indices = symbols.astype(np.int64)
        start = (
            self._base_weight * self._starts.take(indices)
            + mass_below[0]
            + mass_below[1]
        )
        size = (
            self._base_weight * self._frequencies.take(indices)
            + hit_mass[0]
            + hit_mass[1]
        )
        if (
            self._steps * len(symbols) < _WARMUP_IDS
            or self._steps % self._steps_per_lesson == 0
        ):
            self._learn(symbols, indices, hits)
        self._advance(symbols)
        return start.astype(np.uint64), size.astype(np.uint64)

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose coding intervals contain ``points``.

        Subtracting the order-1 and order-2 probability mass below a point reduces this to an order-0 table lookup.
        """
        prediction_starts = self._base_weight * self._starts.take(self._guesses)
        second_is_lower = self._guesses[1] < self._guesses[0]
        prediction_starts[0] += self._stakes[1] * second_is_lower
        prediction_starts[1] += self._stakes[0] * ~second_is_lower
        mass_below = np.minimum(
            np.maximum(points, prediction_starts) - prediction_starts, self._stakes
        )
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        order_0_points = (points - mass_below[0] - mass_below[1]).view(np.uint32)
        return self._symbol_at.take(order_0_points // self._base_weight.view(np.uint32))

    def _predict(self) -> None:
        self._entries = self._slots.take(self._contexts)
        self._guesses, self._trust = (
            self._entries >> _CONFIDENCE_BITS,
            self._entries & _MAX_CONFIDENCE,
        )
        packed_confidence = (
            self._trust[0] << (_CONFIDENCE_BITS + 1) | self._trust[1] << 1
        )
        self._situations = (
            packed_confidence | (self._guesses[0] == self._guesses[1])
        ).astype(np.int64)
        self._stakes = self._weights.take(self._situations, axis=1)
        self._base_weight = (1 << _WEIGHT_BITS) - (
            (self._stakes[0] + self._stakes[1]) >> self._frequency_bits
        )

    def _learn(
        self, symbols: np.ndarray, indices: np.ndarray, hits: np.ndarray
    ) -> None:
        np.add.at(self._counts, indices, 8)
        np.add.at(
            self._outcomes.ravel(),
            self._situations << 2 | (hits[0] + hits[1] * np.uint8(2)),
            1,
        )
        gain = np.minimum(_MAX_CONFIDENCE - self._trust, _CONFIDENCE_PER_HIT)
        entries = self._entries + (gain + 1) * hits - 1
        should_replace = (self._trust == 0) & ~hits
        entries += ((symbols << _CONFIDENCE_BITS) - entries) * should_replace
        # When several lanes share a context, the last write wins.
        self._slots[self._contexts.ravel()] = entries.ravel()

    def _advance(self, symbols: np.ndarray) -> None:
        self._contexts[0] = symbols + _ORDER_2_SLOTS
        self._contexts[1] = (self._previous * 40503 + symbols) & (_ORDER_2_SLOTS - 1)
        self._previous = symbols
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % _STEPS_PER_REFRESH == 0:
            self._refresh()
        self._predict()

    def _refresh(self) -> None:
        """Rebuild the coding tables from the counts. Symbol frequencies and the order-0 weight are at least 1."""
        frequency_budget = (1 << self._frequency_bits) - len(self._counts)
        self._frequencies = (
            1 + self._counts * frequency_budget // self._counts.sum()
        ).astype(np.int32)
        self._starts = sizes_to_offsets(self._frequencies).astype(np.int32)
        self._symbol_at = None
        _, order_1_hits, order_2_hits, joint_hits = self._outcomes.T
        scaled_hits = np.stack(
            [2 * order_1_hits + joint_hits, 2 * order_2_hits + joint_hits]
        ) * ((1 << _WEIGHT_BITS) - 1)
        self._weights = (
            scaled_hits // (2 * self._outcomes.sum(axis=1)) << self._frequency_bits
        ).astype(np.int32)
