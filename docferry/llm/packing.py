"""Bin packing of documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split. The pieces are hash-partitioned into shards of a few
thousand, and each shard is packed by an island-model grouping genetic algorithm. Between epochs, a
shuffle migrates each island's best packing to the next island. The search uses only piece lengths.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from docferry.llm.arrays import (
    token_ids_to_binary,
    map_groups,
    map_texts,
    concat_ranges,
)
from docferry.llm.columns import select_texts
from docferry.llm.grouping_genetics import Island
from docferry.llm.tokenizing import encoder_for, broadcast_tokenizer
from docferry.runtime import materialize, observe_metrics

SEQUENCE_LENGTH = 2048

_ISLANDS_PER_TASK = 32
_ISLAND_SCHEMA = "shard long, island int, slots array<long>, sizes array<long>, packings array<array<int>>, cost double"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings for each shard. ``children`` is the number of offspring per island per epoch."""

    shard_pieces: int = 8192
    islands: int = 4
    epochs: int = 3
    population: int = 4
    children: int = 24
    seed: int = 0


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). Every row yields its own pieces, including duplicate
    rows and rows with a null id. An empty text yields one piece containing only ``end_id``.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = encoder_for(tokenizer.value).encode(batch["text"], end_id)
        piece_counts = -(-np.diff(offsets) // capacity)
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        piece_offsets = np.append(
            offsets[row_indices] + piece_indices * capacity, len(token_ids)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids": token_ids_to_binary(token_ids, piece_offsets),
            }
        )

    return map_texts(
        select_texts(docs),
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` so that the pieces in a sequence are contiguous.

    Each row must have a ``length`` from 1 to ``capacity``. Existing ``sequence_id`` and ``offset`` columns are
    replaced and all others are preserved. Duplicate rows are packed separately, and longer pieces come first.
    """
    input_pieces = pieces.drop("sequence_id", "offset")
    indexed_pieces, metrics = observe_metrics(
        input_pieces.selectExpr(
            "struct(*) AS row",
            "bigint(length) AS size",
            "monotonically_increasing_id() AS slot",
        ),
        pieces="count(*)",
        fitting=f"count_if(size BETWEEN 1 AND {capacity})",
    )
    indexed_pieces = materialize(indexed_pieces, "pieces")
    if metrics.get["fitting"] < metrics.get["pieces"]:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    n_shards = metrics.get["pieces"] // evolution.shard_pieces + 1
    assignments = _assign_bins(
        indexed_pieces.select("slot", "size"), n_shards, capacity, evolution
    )
    return indexed_pieces.join(assignments, "slot").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with ``doc_ids``, ``lengths`` and concatenated ``ids`` in offset order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
    )


def _assign_bins(
    items: DataFrame, n_shards: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    shards = items.groupBy(pmod(xxhash64("slot"), n_shards).alias("shard")).agg(
        expr("sort_array(collect_list(struct(slot, size))) AS items")
    )
    islands = shards.selectExpr(
        "shard",
        f"explode(sequence(0, {evolution.islands - 1})) AS island",
        "items.slot AS slots",
        "items.size AS sizes",
        "CAST(array() AS array<array<int>>) AS packings",
        "0D AS cost",
    )
    # Islands are small but CPU-intensive, so the partition count must not be based on data size.
    n_partitions = n_shards * evolution.islands // _ISLANDS_PER_TASK + evolution.islands
    for epoch in range(evolution.epochs):
        run_epoch = partial(
            _run_epoch, epoch=epoch, capacity=capacity, evolution=evolution
        )
        repartitioned = islands.repartition(n_partitions, "shard", "island")
        islands = map_groups(
            repartitioned, ["shard", "island"], run_epoch, _ISLAND_SCHEMA
        )

    best_packings = (
        islands.filter("slots IS NOT NULL")
        .groupBy("shard")
        .agg(
            expr(
                "min_by(arrays_zip(slots, sizes, packings[0]), struct(cost, island)) AS items"
            )
        )
    )
    bin_window = Window.partitionBy("shard", "bin").orderBy(desc("size"), "slot")
    return best_packings.selectExpr(
        "shard", "inline(items) AS (slot, size, bin)"
    ).select(
        "slot",
        expr("shiftleft(shard, 32) + bin AS sequence_id"),
        (F.sum("size").over(bin_window) - col("size")).alias("offset"),
    )


def _run_epoch(
    group: pa.Table, epoch: int, capacity: int, evolution: EvolutionConfig
) -> list[dict]:
    """Evolve an island's population, including any migrant packing, for one epoch.

    Returns the updated island row and a row without items that migrates the best packing to the next island.
    """
    state, *immigrants = sorted(group.to_pylist(), key=lambda row: row["sizes"] is None)
    rng = np.random.default_rng(
        [evolution.seed, state["shard"], state["island"], epoch]
    )
    island = Island(np.array(state["sizes"]), capacity, rng)
    packings = [
        np.array(packing) for row in (state, *immigrants) for packing in row["packings"]
    ]
    packings = packings or island.founders(evolution.population)
    packings = island.evolve(packings, evolution.population, evolution.children)
    emigrant = {
        "shard": state["shard"],
        "island": (state["island"] + 1) % evolution.islands,
        "packings": packings[:1],
    }
    return [state | {"packings": packings, "cost": island.cost(packings[0])}, emigrant]
