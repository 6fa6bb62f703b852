"""Tokenize text using a ``tokenizers`` file, caching the token ids of recently encoded words."""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from docferry.llm.arrays import (
    GOLDEN_GAMMA,
    from_utf8_buffers,
    sizes_to_offsets,
    concat_ranges,
    to_utf8_buffers,
)

_SLOT_BITS = 21
_KEY_BYTES = 16
_POOL_IDS = 1 << 23
# Cache key padding, indexed by chunk length. UTF-8 never contains 0xFF, so equal keys imply equal chunks.
_KEY_PADDING = (np.triu(np.ones((_KEY_BYTES + 1, _KEY_BYTES), np.uint8)) * 0xFF).view(
    np.uint64
)

# Byte-level vocabularies map printable bytes to themselves and all others to characters starting at U+0100.
_NON_PRINTABLE_BYTES = [
    code for code in range(256) if code == 0x20 or not chr(code).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(code)
        if code in _NON_PRINTABLE_BYTES
        else code
    )
    for code in range(256)
)

# Settings for the two tokenizer pipelines with known split rules: one preserves spaces, the other marks word ends.
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_PIPELINE = (None, _BYTE_LEVEL)
_WORD_LEVEL_PIPELINE = (
    {"type": "Sequence", "normalizers": _NORMALIZERS},
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
    },
)
# In both pipelines, a match is a single pre-token that is already in Unicode normal form.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

_BLANK, _NEWLINE, _STOP, _ALPHANUMERIC, _SOLID = (1 << bit for bit in range(5))
# _SOLID marks bytes that can't start whitespace. C2, E1, E2 and E3 are the UTF-8 lead bytes of non-ASCII whitespace.
_BYTE_CLASSES = bytes(
    _BLANK * (code in b" \n")
    | _NEWLINE * (code in b"\n")
    | _STOP * (code in b".,;:!?")
    | _ALPHANUMERIC * bytes([code]).isalnum()
    | _SOLID * (code > 0x20 and code not in b"\xc2\xe1\xe2\xe3")
    for code in range(256)
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast the tokenizer definition for :func:`encoder_for`, so executors don't need the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's cached encoder, which its tasks reuse sequentially."""
    return Encoder(definition)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Texts are split into chunks at the tokenizer's own pre-token boundaries. The ids of short chunks
    are cached in a fixed-size hash table, where a collision evicts the existing entry. Texts are
    passed whole to tokenizers with unknown split rules.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._fold_words = _get_word_normalizer(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and the text offsets plus the end offset."""
        data, text_offsets = to_utf8_buffers(texts)
        boundaries = (
            _find_chunk_boundaries(data, text_offsets)
            if self._fold_words
            else np.unique(text_offsets)
        )
        pool_offsets, counts = self._look_up(data, boundaries)
        offsets = sizes_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)]
        ids = np.insert(
            self._pool.take(concat_ranges(pool_offsets, counts)), offsets[1:], end_id
        )
        return ids, offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        # Each slot has two 64-bit words for the key and one for the pool offset and id count.
        # 0xFE marks empty slots because it never occurs in a chunk.
        self._table = np.full((1 << _SLOT_BITS, 3 * 8), 0xFE, np.uint8).view(np.uint64)
        self._pool = np.empty(_POOL_IDS, "<u4")
        self._pooled = 0

    def _look_up(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return each chunk's pool offset and id count, tokenizing any cache misses."""
        if self._pooled >= _POOL_IDS:
            self._forget()
        sizes = np.diff(boundaries)
        windows = np.ndarray(
            len(data), f"V{_KEY_BYTES}", data.tobytes() + bytes(_KEY_BYTES), strides=1
        )
        keys = windows[boundaries[:-1]].view(np.uint64).reshape(
            -1, 2
        ) | _KEY_PADDING.take(sizes, axis=0, mode="clip")
        hashes = keys[:, 0] * GOLDEN_GAMMA
        slots = (
            (hashes ^ (hashes >> 29) ^ keys[:, 1]) * GOLDEN_GAMMA >> (64 - _SLOT_BITS)
        ).view(np.int64)
        entries = self._table.take(slots, axis=0)
        misses = np.flatnonzero(
            (entries[:, 0] != keys[:, 0])
            | (entries[:, 1] != keys[:, 1])
            | (sizes > _KEY_BYTES)
        )

        missed_chunks = (
            from_utf8_buffers(data, boundaries).take(misses).dictionary_encode()
        )
        entries[misses, :2] = keys[misses]
        entries[misses, 2:] = self._pool_ids_of(missed_chunks.dictionary).view(
            np.uint64
        )[missed_chunks.indices.to_numpy()]
        cacheable = misses[sizes[misses] <= _KEY_BYTES]
        self._table[slots[cacheable]] = entries[cacheable]
        return entries.view(np.uint32)[:, 4:].T.astype(np.int64, order="C")

    def _pool_ids_of(self, chunks: pa.Array) -> np.ndarray:
        """Tokenize the chunks and append their ids to the pool. Plain words go directly to the tokenizer's model."""
        is_plain = np.zeros(len(chunks), bool)
        ids = []
        ends = [0]
        if self._fold_words:
            is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(
                zero_copy_only=False
            )
            normalized = self._fold_words(
                "|".join(chunks.filter(is_plain).to_numpy(zero_copy_only=False))
            ).encode()
            words = (
                codecs.charmap_decode(normalized, "strict", _BYTE_TO_UNICODE)[0].split(
                    "|"
                )
                if normalized
                else []
            )
            for tokens in map(self._tokenizer.model.tokenize, words):
                ids += [token.id for token in tokens]
                ends.append(len(ids))
        for text in chunks.filter(~is_plain).to_pylist():
            ids += self._tokenizer.encode(text, add_special_tokens=False).ids
            ends.append(len(ids))

        pool_offsets = self._pooled + np.array(ends)
        if pool_offsets[-1] > len(self._pool):
            self._pool = np.pad(self._pool, (0, pool_offsets[-1] - len(self._pool)))
        self._pool[self._pooled : pool_offsets[-1]] = ids
        self._pooled = pool_offsets[-1]
        spans = np.empty((len(chunks), 2), np.uint32)
        spans[np.argsort(~is_plain, kind="stable")] = np.column_stack(
            [pool_offsets[:-1], np.diff(pool_offsets)]
        )
        return spans


def _get_word_normalizer(settings: dict) -> Callable[[str], str] | None:
    """Return the tokenizer's normalization function for plain words, or None if its settings aren't recognized."""
    for token in settings["added_tokens"]:
        has_match_options = (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
        )
        if has_match_options or not re.fullmatch(r"<[\w|/]+>", token["content"]):
            return None
    pipeline = (settings["normalizer"], settings["pre_tokenizer"])
    if pipeline == _WORD_LEVEL_PIPELINE:
        return lambda words: words.lower().replace(" ", "")
    return str if pipeline == _BYTE_LEVEL_PIPELINE else None


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split the texts into chunks.

    Splits occur before the last character of a whitespace run, after it if it is a newline, and
    between a word and its trailing punctuation.
    """
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8).copy()
    # Prevent the lookahead from crossing into the next text.
    classes[text_offsets[text_offsets < len(data)]] &= 0xFF ^ _SOLID
    # Sequences with lead byte C3 are Latin letters, except for the multiplication and division signs.
    second_bytes = np.flatnonzero(data[:-1] == 0xC3) + 1
    classes[second_bytes[data[second_bytes] | 0x20 != 0xB7]] |= _ALPHANUMERIC
    current = classes[:-1]
    next_is_non_space = classes[1:] >= _SOLID
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (current & _BLANK != 0) & next_is_non_space
    is_boundary[1:-1] |= (current & _NEWLINE != 0) & next_is_non_space | (
        current & _ALPHANUMERIC != 0
    ) & (classes[1:] & _STOP != 0)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
