"""Shared task utilities for size-bounded Arrow batches, and for words and ragged lists as NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docferry.runtime import ship_package

Batches = Iterator[pa.RecordBatch]

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# Maps each byte to lowercase, or to 0 if it is a word separator. Equivalent to columns.WORD on UTF-8.
_WORD_BYTES = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0 for code in range(256)
).lower()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession, "docferry")
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Iterable[str],
    func: Callable[[pa.Table], dict | list],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group, which must be bounded in size. ``func`` returns a dict of columns or a list of rows."""
    ship_package(df.sparkSession, "docferry")
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group):
        result = func(group)
        return (
            pa.Table.from_pylist if isinstance(result, list) else pa.Table.from_pydict
        )(result, arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
) -> DataFrame:
    """Split each partition with :func:`slice_batches` and apply ``func`` to each slice."""
    return map_batches(df, lambda batches: map(func, slice_batches(batches)), schema)


def slice_batches(batches: Batches, max_bytes: int = 1 << 19) -> Batches:
    """Split batches on row boundaries, so that each slice holds at most ``max_bytes`` of ``text`` plus one row."""
    for batch in batches:
        for start, end in split_by_budget(
            pc.binary_length(batch["text"]).to_numpy() + 256, max_bytes
        ):
            yield batch[start:end]


def split_by_budget(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into contiguous index ranges, each of which may exceed ``budget`` by less than its last entry."""
    starts = np.flatnonzero(
        is_run_start(sizes_to_offsets(sizes)[:-1] // budget)
    ).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def to_utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings, and their start offsets followed by the end offset."""
    _, offsets, data = (binary_array := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def token_ids_to_binary(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode the token ids between each pair of consecutive offsets as one binary value of little-endian uint32s."""
    buffers = [
        None,
        pa.py_buffer(offsets * 4),
        pa.py_buffer(np.ascontiguousarray(token_ids, "<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: Iterable[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def label_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest node id in its connected component."""
    labels = np.arange(count)
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


class WordSpans:
    """Word boundaries and hashes for an array of texts, computed without allocating a string per word.

    Attributes:
        starts, ends: Byte offsets of each word in the texts, concatenated with a separator between them.
        offsets: The number of words before each text, followed by the total word count.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = to_utf8_buffers(texts)
        normalised = np.frombuffer(
            np.insert(data, text_offsets, 0).tobytes().translate(_WORD_BYTES), np.uint8
        )
        is_word_byte = normalised != 0
        self.starts, self.ends = (
            (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1).reshape(-1, 2).T
        )
        self.offsets = np.searchsorted(
            self.starts, text_offsets + np.arange(len(text_offsets))
        )
        powers, self._inverse_powers = _hash_powers(max(len(normalised), 1 << 20))
        self._sums = np.cumsum(powers[: len(normalised)] * normalised)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(
        self, starts: np.ndarray | None = None, ends: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a 64-bit hash of each word, or of the word substrings given by custom ``starts`` or ``ends``."""
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        return mix64(
            (self._sums[ends - 1] - self._sums[starts - 1])
            * self._inverse_powers[starts]
        )


@lru_cache(maxsize=1)
def _hash_powers(count: int) -> list[np.ndarray]:
    """Return powers of the polynomial hash base and of its inverse, modulo 2**64."""
    return [
        np.cumprod(np.full(count, base, np.uint64))
        for base in (GOLDEN_GAMMA, pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    ]
