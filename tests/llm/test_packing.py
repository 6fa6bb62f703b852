import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from docferry.llm import queries
from docferry.llm.grouping_genetics import Island
from docferry.llm.packing import (
    EvolutionConfig,
    _run_epoch,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from docferry.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import documents, make_edge_case_rows, make_random_text
from tests.support.tables import bag


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_idx, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_idx, start, len(
                piece := ids[start : start + capacity]
            ), piece.tobytes()


def validated_sequence_lengths(packed_df, capacity):
    """Return each sequence's length, asserting that it is contiguous and does not exceed ``capacity``."""
    lengths = defaultdict(int)
    for row in sorted(packed_df.select("sequence_id", "offset", "length").collect()):
        assert row.offset == lengths[row.sequence_id] <= capacity - row.length
        lengths[row.sequence_id] += row.length
    return lengths


def test_sample_is_split_correctly_and_packed_into_fewest_sequences(spark, sample_dir):
    packed_df = queries.packed_pieces(spark, sample_dir)
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert bag(packed_df.drop("sequence_id", "offset")) == Counter(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_pieces(rows, 2048)
    )
    lengths = validated_sequence_lengths(packed_df, 2048)
    assert len(lengths) == -(-sum(lengths.values()) // 2048)


def test_edge_case_rows_are_packed_across_shards_and_assembled(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a " * 63),
        (2, "a " * 64),
        *((doc_id, make_random_text(doc_id, doc_id % 20)) for doc_id in range(10, 200)),
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), resolve_tokenizer_path(queries.PACKING_TOKENIZER), 0, 64
    )
    conflicting_df = pieces_df.selectExpr("*", "'kept' AS slot", "'replaced' AS offset")
    packed_df = pack_pieces(
        conflicting_df, 64, EvolutionConfig(shard_pieces=500, islands=2, children=3)
    )
    assert bag(packed_df.drop("sequence_id", "offset")) == Counter(
        (*piece, "kept") for piece in expected_pieces(rows, 64)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert {
        seq_id: len(ids) // 4 for seq_id, ids in sequences.items()
    } == validated_sequence_lengths(packed_df, 64)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    assert pack_pieces(
        tokenize_into_pieces(
            documents(spark, []), resolve_tokenizer_path(queries.PACKING_TOKENIZER), 0
        )
    ).isEmpty()
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(spark.range(7, 10).toDF("length"), 8)


def test_genetic_algorithm_outperforms_best_fit_decreasing():
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, 20)
    second = rng.integers(251, 259, 20)
    island = Island(
        np.concatenate([first, second, 1000 - first - second]) - rng.integers(0, 9, 60),
        1000,
        rng,
    )
    [baseline] = island.founders(1)
    best = island.evolve([baseline], survivors=6, children=1500)[0]
    assert best.max() < baseline.max() and np.bincount(best, island.sizes).max() <= 1000


def test_island_keeps_fitter_immigrant_and_migrates_it_to_next_island():
    island_state = {
        "shard": 0,
        "island": 3,
        "slots": [5, 6, 7, 8],
        "sizes": [4, 6, 3, 7],
        "packings": [[0, 1, 2, 3]],
    }
    immigrant = {"shard": 0, "island": 3, "packings": [[0, 0, 1, 1]]}
    next_state, emigrant = _run_epoch(
        pa.Table.from_pylist([island_state, immigrant]),
        1,
        10,
        EvolutionConfig(children=0),
    )
    assert (
        next_state["packings"][0].tolist()
        == emigrant["packings"][0].tolist()
        == [0, 0, 1, 1]
    )
    assert emigrant["island"] == 0
