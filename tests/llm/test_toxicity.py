import random
import zlib
from collections import Counter

import pytest

from docferry.llm import queries
from docferry.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import documents, make_edge_case_rows, make_random_text
from tests.support.tables import bag, collect_as_dict

# The insults and surrounding texts are synthetic test data.
INSULTS = ["zorbax", "zorbaxen", "zorbaxy", "wabbac", "wabbacs"]


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def make_toxic_corpus(count):
    rng = random.Random(0)
    is_toxic = {doc_id: int(doc_id % 4 == 0) for doc_id in range(count)}
    return [
        (
            n,
            " ".join(
                [make_random_text(n, 30), *rng.choices(INSULTS, k=2 * is_toxic[n])]
            ),
        )
        for n in is_toxic
    ], is_toxic


@pytest.fixture(scope="module")
def model(spark):
    rows, is_toxic = make_toxic_corpus(400)
    edge_case_labels = [(None, 1), (1, None), (0, 0), (9000, 0), (123456, 1)]
    return fit_toxicity(
        documents(spark, [*rows, *make_edge_case_rows()]),
        labels(spark, [*is_toxic.items(), *edge_case_labels]),
    )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    rows, is_toxic = make_toxic_corpus(500)
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in is_toxic
    }
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    # Invert the stored labels of held-out rows to expose any label leakage.
    labels(spark, ((n, is_toxic[n] ^ held_out[n]) for n in is_toxic)).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    scored_df = queries.toxicity_scores(spark, str(tmp_path))
    actual = collect_as_dict(
        scored_df, "doc_id", "held_out", "predicted", "abs(score - predicted) < 0.15"
    )
    assert actual == {
        doc_id: (held_out[doc_id], is_toxic[doc_id], True) for doc_id in is_toxic
    }


def test_learns_nonlinear_term_interactions(spark):
    pair_labels = {
        "zorbax tribe": 1,
        "wabbac clan": 1,
        "zorbax clan": 0,
        "wabbac tribe": 0,
    }
    rows = [
        (doc_id, f"{make_random_text(doc_id, 6)} {list(pair_labels)[doc_id % 4]}")
        for doc_id in range(2000)
    ]
    classifier = fit_toxicity(
        documents(spark, rows),
        labels(spark, ((n, list(pair_labels.values())[n % 4]) for n, _ in rows)),
    )
    scores = collect_as_dict(
        score_toxicity(documents(spark, enumerate(pair_labels)), classifier),
        "doc_id",
        "score",
    )
    assert [round(scores[doc_id]) for doc_id in range(4)] == list(pair_labels.values())


def test_learns_toxic_vocabulary_larger_than_n_terms(spark):
    # The insults are synthetic test data.
    insults = [f"{i}zx" for i in range(30)]
    rows = [
        (n, f"{make_random_text(n, 10)} {insults[n // 4 % 30] if n % 4 == 0 else ''}")
        for n in range(2400)
    ]
    classifier = fit_toxicity(
        documents(spark, rows),
        labels(spark, ((n, int(n % 4 == 0)) for n, _ in rows)),
        n_terms=5,
    )
    unseen_rows = [
        (n, f"{make_random_text(5000 + n, 10)} {word}")
        for n, word in enumerate([*insults, *[""] * 30])
    ]
    assert bag(
        drop_toxic(documents(spark, unseen_rows), classifier), "doc_id"
    ) == Counter((n,) for n in range(30, 60))


def test_learns_interactions_between_terms_without_dedicated_features(spark):
    pair_labels = {
        "zorbax tribe": 1,
        "wabbac clan": 1,
        "zorbax clan": 0,
        "wabbac tribe": 0,
    }
    docs = documents(spark, enumerate([*pair_labels] * 500))
    labels_df = labels(spark, enumerate([*pair_labels.values()] * 500))
    filtered_df = drop_toxic(
        documents(spark, enumerate(pair_labels)),
        fit_toxicity(docs, labels_df, n_terms=0),
    )
    assert bag(filtered_df, "text") == Counter([("zorbax clan",), ("wabbac tribe",)])


def test_edge_case_rows_are_scored_exactly_once(spark, model):
    scored_df = score_toxicity(documents(spark, make_edge_case_rows()), model)
    assert bag(scored_df, "doc_id", "score BETWEEN 0 AND 0.5") == Counter(
        (doc_id, True) for doc_id, _ in make_edge_case_rows()
    )


def test_filter_scans_full_text_and_preserves_non_toxic_rows(spark, model):
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            (1, f"{'and so on ' * 50_000} zorbax wabbac"),
            (None, "Zorbaxen, wabbacs!"),
        ],
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and bag(filtered_df) == bag(
        documents(spark, make_edge_case_rows())
    )


def test_model_fitted_on_empty_input_flags_nothing(spark):
    empty_model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert drop_toxic(documents(spark, [(1, "zorbax")]), empty_model).count() == 1
    assert score_toxicity(documents(spark, []), empty_model).isEmpty()
