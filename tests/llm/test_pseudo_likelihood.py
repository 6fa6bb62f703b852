import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from docferry.llm import queries
from docferry.llm.pseudo_likelihood import fit_language_model, score_pseudo_likelihood
from docferry.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.support import documents, make_edge_case_rows, words
from tests.support.tables import bag, collect_as_dict

SMALL_SHAPE = NetworkShape(reach=1, embedding=3, hidden=4, fan=3)


def generate_sentences(seed, count=30):
    """Generate synthetic sentences in which the subject determines the verb and object."""
    topics = random.Random(seed).choices(range(12), k=count)
    return " ".join(f"subject{topic} verb{topic} object{topic}." for topic in topics)


def random_network():
    n_params = len(WindowNetwork.initial(SMALL_SHAPE, np.ones(9), 0).parameters)
    return WindowNetwork(
        SMALL_SHAPE,
        np.random.default_rng(1).normal(0, 0.4, n_params).astype(np.float32),
    )


def test_probabilities_sum_to_one_and_depend_on_left_and_right_context():
    network = random_network()
    baseline, left_changed, right_changed = (
        network.log_probs(np.array([window] * 9), np.arange(9))
        for window in ([1, 2], [3, 2], [1, 3])
    )
    assert np.exp(baseline).sum() == pytest.approx(1)
    assert not np.allclose(baseline, left_changed) and not np.allclose(
        baseline, right_changed
    )


def test_windows_exclude_target_and_are_padded_at_document_boundaries():
    windows = SMALL_SHAPE.windows(
        np.array([1, 2, 3, 4]), np.array([3, 0, 1]), slice(None)
    )
    assert windows.tolist() == [[9, 2], [1, 3], [2, 9], [9, 9]]


def test_gradient_matches_finite_differences():
    network = random_network()
    windows = np.array([[1, 2], [9, 1], [1, 1]])
    targets = np.array([0, 1, 7])

    def loss(delta):
        return (
            -WindowNetwork(SMALL_SHAPE, network.parameters + delta)
            .log_probs(windows, targets)
            .sum()
        )

    deltas = np.eye(len(network.parameters), dtype=np.float32) * 1e-3
    assert network.gradient(windows, targets) == pytest.approx(
        [(loss(d) - loss(-d)) / 2e-3 for d in deltas], abs=5e-3
    )


@pytest.mark.parametrize(
    "shape", [SMALL_SHAPE, NetworkShape(reach=2, embedding=4, hidden=5, fan=3)]
)
def test_training_applies_adagrad_to_summed_per_example_gradients(shape):
    rng = np.random.default_rng(2)
    windows = rng.integers(0, 10, (50, 2 * shape.reach))
    # The second batch is smaller and omits one target group, which exposes any stale state from the first.
    targets = np.r_[rng.integers(0, 9, 32), rng.integers(0, 6, 18)]
    initial_params = rng.normal(0, 0.4, sum(map(math.prod, shape.layers))).astype(
        np.float32
    )
    expected, squared_grad_sum = initial_params, 1
    for batch in (range(32), range(32, 50)):
        gradient = sum(
            WindowNetwork(shape, expected).gradient(windows[[i]], targets[[i]])
            for i in batch
        )
        squared_grad_sum = squared_grad_sum + gradient**2
        expected = expected - 0.1 * gradient / np.sqrt(squared_grad_sum)
    trained, n_examples = WindowNetwork(shape, initial_params).trained(
        [(windows, targets)], 0.1
    )
    assert n_examples == 50 and trained.parameters == pytest.approx(expected, abs=1e-5)


def test_full_size_training_batches_do_not_allocate_layer_buffers():
    shape = NetworkShape()
    token_ids = np.random.default_rng(3).integers(0, 1024, (140_000, 5))
    peak_bytes = []

    def generate_batches():
        yield token_ids[:, 1:].copy(), token_ids[:, 0]
        last_batch = token_ids[:4096, 1:].copy(), token_ids[:4096, 0].copy()
        tracemalloc.start()
        yield last_batch
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()

    WindowNetwork.initial(shape, np.ones(1024), 0).trained(generate_batches(), 0.1)
    assert peak_bytes[0] < 2048 * shape.hidden * 4


def test_unseen_fluent_text_has_lower_perplexity_than_shuffled_text(spark):
    corpus = documents(
        spark, ((doc_id, generate_sentences(doc_id)) for doc_id in range(3000))
    )
    model = fit_language_model(corpus.repartition(34), averagings=2, mask_share=1)
    fluent = generate_sentences(-1)
    shuffled = " ".join(random.Random(0).sample(fluent.split(), 90))
    perplexity = collect_as_dict(
        score_pseudo_likelihood(documents(spark, [(1, fluent), (2, shuffled)]), model),
        "doc_id",
        "perplexity",
    )
    # A unigram model would give both texts a perplexity of 36.
    assert perplexity[1] < 6 and perplexity[2] > 36


def test_every_word_is_a_training_target(spark):
    # A word's embedding is updated only when its single neighbour is the prediction target.
    corpus = documents(
        spark, ((doc_id, f"left{doc_id} right{doc_id}") for doc_id in range(100))
    ).coalesce(1)
    untrained, trained = (
        fit_language_model(corpus, averagings=1, epochs=epochs).network
        for epochs in (0, 2)
    )
    is_updated = (trained.parameters != untrained.parameters)[
        : 200 * trained.shape.embedding
    ]
    assert is_updated.reshape(200, -1).any(axis=1).all()


@pytest.mark.parametrize("max_broadcast_words", [1, 1 << 22])
def test_untrained_model_matches_word_frequencies_with_broadcast_or_join(
    spark, max_broadcast_words
):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_sentences(doc_id)) for doc_id in range(20)),
    ]
    docs = documents(spark, rows)
    counts = Counter(word for _, text in rows for word in words(text))
    scored_df = score_pseudo_likelihood(
        docs,
        fit_language_model(
            docs, SMALL_SHAPE, epochs=0, max_broadcast_words=max_broadcast_words
        ),
    )
    total = counts.total()
    expected = [
        sum(math.log(counts[word] / total) for word in words(text)) for _, text in rows
    ]
    assert sorted(row.log_likelihood for row in scored_df.collect()) == pytest.approx(
        sorted(expected), rel=1e-4
    )
    assert bag(scored_df, "doc_id", "n_words", "perplexity IS NULL") == Counter(
        (doc_id, len(words(text)), not words(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_scores_corpus_without_words(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert bag(queries.pseudo_likelihood_scores(spark, str(tmp_path))) == Counter(
        [(1, 0, 0.0, None)] * len(rows)
    )
