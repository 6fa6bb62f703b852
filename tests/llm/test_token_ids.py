import json
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docferry.llm import queries, range_coder, tokenizing
from docferry.llm.range_coder import CorruptBlockError, decode_block, encode_block
from docferry.llm.token_files import read_token_files, write_token_files
from docferry.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.support import documents, make_edge_case_rows, make_random_text
from tests.support.tables import bag

FRAGMENTS = [
    *" \n\t\r.,;!?'aZ9éÉß×÷İΣ漢🙂|\x00\x1c\x85\xa0́ 　",
    "  ",
    "'s",
    "'ll",
    "word",
    "x" * 17,
    "<|endoftext|>",
]


@cache
def both_encoders(name):
    definition = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return Encoder(definition), Tokenizer.from_str(definition)


def assert_same_ids(encoder, reference, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 0)
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [
        [*reference.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]


@pytest.mark.parametrize("name", [queries.FILE_TOKENIZER, queries.PACKING_TOKENIZER])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_cached_ids_match_reference_tokenizer(name, texts):
    assert_same_ids(*both_encoders(name), texts)


def test_ids_are_correct_with_small_hash_table_and_pool_overflow(monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 3)
    monkeypatch.setattr(tokenizing, "_POOL_IDS", 500)
    _, reference = both_encoders(queries.FILE_TOKENIZER)
    encoder = Encoder(reference.to_str())
    for seed in range(12):
        assert_same_ids(encoder, reference, [make_random_text(seed % 3, 60), "the end"])


def test_unsupported_tokenizer_config_falls_back_to_whole_text_encoding():
    definition = json.loads(both_encoders(queries.FILE_TOKENIZER)[1].to_str())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    assert_same_ids(
        Encoder(json.dumps(definition)),
        Tokenizer.from_str(json.dumps(definition)),
        ["a.\nb c", "", "a", "a"],
    )


@pytest.mark.parametrize("count", [1, 2, 511, 513, 400_000])
@pytest.mark.parametrize("alphabet", [1, 3, 130_000])
def test_blocks_round_trip(count, alphabet):
    ids = (np.random.default_rng(count).zipf(1.1, count) % alphabet).astype(np.uint32)
    assert (decode_block(encode_block(ids)) == ids).all()


def test_coder_learns_second_order_context():
    ids = [1, 1]
    for _ in range(50_000):
        ids.append((ids[-1] + ids[-2]) % 64)
    assert 8 * len(encode_block(np.array(ids))) / len(ids) < 0.5


def make_block_with_late_cycle():
    """Build a full block in which each lane starts with zeros and then cycles through four other ids."""
    return np.tile(
        np.r_[np.zeros(128, np.uint32), np.tile(np.uint32([1, 2, 3, 4]), 96)], 4096
    )


def test_coder_adapts_on_every_step_late_in_full_block():
    ids = make_block_with_late_cycle()
    block = encode_block(ids)
    assert 8 * len(block) / len(ids) < 0.5 and (decode_block(block) == ids).all()


def test_v1_blocks_remain_readable(monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(range_coder, "_MAGIC", b"DFT1")
        block = encode_block(make_block_with_late_cycle())
    assert (
        block[-4:].hex() == "a7a4fbc8"
        and (decode_block(block) == make_block_with_late_cycle()).all()
    )


def test_detects_corruption_in_any_byte():
    block = encode_block(np.arange(40))
    for offset in range(len(block)):
        with pytest.raises(CorruptBlockError):
            decode_block(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )


def test_files_store_all_edge_case_rows_contiguously_in_doc_id_order(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *make_edge_case_rows(),
        *((i * 7 % 101, make_random_text(i, 40)) for i in range(101)),
    ]
    write_token_files(
        documents(spark, rows),
        str(tmp_path / "ids"),
        resolve_tokenizer_path(queries.FILE_TOKENIZER),
        0,
        block_ids=900,
    )
    stored = sorted(
        read_token_files(spark, str(tmp_path / "ids")).collect(),
        key=lambda row: row.start,
    )
    _, reference = both_encoders(queries.FILE_TOKENIZER)
    expected = Counter(
        (doc_id, *reference.encode(text or "").ids, 0) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in stored)
        == expected
    )
    assert [row.start for row in stored] == list(
        accumulate((len(row.ids) // 4 for row in stored[:-1]), initial=0)
    )
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]


@pytest.mark.parametrize("rows", [[], [(2, "Hello world"), (1, None)]])
def test_query_returns_index_of_stored_tokens(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (1, 0, 1, zlib.crc32(bytes(4))),
        (2, 1, 3, zlib.crc32(np.array([15496, 995, 0], "<u4"))),
    ]
    assert bag(
        queries.token_file_index(spark, str(tmp_path), str(tmp_path / "ids"))
    ) == Counter(expected[: len(rows)])
