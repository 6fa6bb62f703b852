import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from docferry.llm.bag_minhash import ShingleBags
from docferry.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    compute_connected_components,
    documents,
    make_edge_case_rows,
    make_random_text,
    words,
)
from tests.support.tables import bag, collect_as_dict


def shingles(text):
    tokens = words(text)
    return Counter(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
    )


def jaccard(left, right):
    return (left & right).total() / max((left | right).total(), 1)


def edited(text, seed, n_edits):
    tokens, rng = text.split(), random.Random(seed)
    for i in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{seed}x{i}"
    return " ".join(tokens)


def corpus():
    """Build rows with variants above and below the threshold, chained edits, boilerplate, duplicates and repeated text."""
    base = make_random_text(1, 120)
    boilerplate = make_random_text(2, 80)
    chain = [make_random_text(3, 100)]
    for step in range(12):
        chain.append(edited(chain[-1], 100 + step, 2))
    texts = [
        *(edited(base, seed, 1 + seed % 4) for seed in range(60)),
        *chain,
        *(
            f"{boilerplate} {make_random_text(200 + seed, 5 + seed)}"
            for seed in range(40)
        ),
        *[make_random_text(4, 50)] * 30,
        *("a b c d e " * count for count in (10, 11, 40)),
        "Two words",
        "two, WORDS!",
        make_random_text(5, 8),
        make_random_text(5, 9),
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block_shingles", [1 << 17, 400])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_shingles):
    rows = corpus()
    bags = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (a, b) for a, b in combinations(bags, 2) if jaccard(bags[a], bags[b]) >= 0.8
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(block_shingles=block_shingles)
    )
    assert collect_as_dict(
        clusters_df, "doc_id", "class_id"
    ) == compute_connected_components(bags, edges)


def test_keeps_one_document_per_cluster_with_edge_case_rows(spark):
    edge_cases = make_edge_case_rows()
    long_id, long_text = edge_cases[4]
    docs = documents(
        spark,
        [
            *edge_cases,
            (long_id + 100, f"{long_text} and a new end"),
            (7, "Another text"),
            (8, "?!"),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert bag(deduped_df) == bag(
        documents(spark, {*edge_cases, (8, "?!")} - {edge_cases[1]})
    )


def test_aggregates_only_when_ids_are_duplicated(spark):
    rows = [
        (1, make_random_text(1, 20)),
        (2, make_random_text(1, 20)),
        (3, make_random_text(3, 20)),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert "Aggregate" not in deduped_df._jdf.queryExecution().executedPlan().toString()
    assert bag(deduped_df) == bag(documents(spark, rows[::2]))
    null_id_rows = [(None, "one"), (None, "other")]
    deduped_df = drop_near_duplicates(documents(spark, (rows + null_id_rows) * 2))
    assert bag(deduped_df) == bag(documents(spark, rows[::2] + null_id_rows))


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("heaviest", [1, 6, 1000])
def test_signatures_estimate_weighted_jaccard_similarity(heaviest):
    rng, errors = np.random.default_rng(heaviest), []
    for _ in range(40):
        weights = rng.integers(0, heaviest + 1, (2, 12))
        doc_idx, shingle_idx = np.nonzero(weights)
        hashes = rng.integers(1 << 52, size=12, dtype=np.uint64)
        left, right = ShingleBags(
            2, doc_idx, hashes[shingle_idx], weights[doc_idx, shingle_idx]
        ).signatures(512)
        errors.append(
            (left == right).mean()
            - weights.min(axis=0).sum() / weights.max(axis=0).sum()
        )
    assert abs(np.mean(errors)) < 0.012 and np.std(errors) < 0.03


def test_signature_is_independent_of_other_rows_in_batch():
    single = ShingleBags.of(pa.array(["a b c"]), 5).signatures(64)
    batched = ShingleBags.of(
        pa.array([make_random_text(1, 500), "a b c", "", "d"]), 5
    ).signatures(64)
    assert (single[0] == batched[1]).all() and np.isfinite(single).all()
