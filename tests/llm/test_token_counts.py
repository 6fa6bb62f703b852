import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docferry.llm import queries
from docferry.llm.token_counts import count_tokens
from docferry.llm.tokenizing import resolve_tokenizer_path
from docferry.llm.unigram_trie import (
    COST_SCALE,
    Vocabulary,
    load_sentencepiece_log_probs,
)
from tests.llm.support import documents, make_edge_case_rows, make_random_text
from tests.support.tables import bag


def piece_costs(log_probs):
    byte_fallback = {
        bytes([code]): min(log_probs.values(), default=0) - 10 for code in range(256)
    }
    pieces = byte_fallback | {
        piece.encode(): score for piece, score in log_probs.items()
    }
    return {piece: round(-score * COST_SCALE) for piece, score in pieces.items()}


def viterbi(word, costs):
    """Return the cost and token count of a word's best segmentation, computed independently of other words."""
    data, best = word.encode(), [(0, 0)]
    for end in range(1, len(data) + 1):
        starts = (
            start for start in range(max(end - 48, 0), end) if data[start:end] in costs
        )
        best.append(
            min(
                (best[start][0] + costs[data[start:end]], best[start][1] + 1)
                for start in starts
            )
        )
    return best[-1]


@pytest.fixture(scope="module")
def log_probs():
    return load_sentencepiece_log_probs(
        resolve_tokenizer_path(queries.COUNTING_VOCABULARY)
    )


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=4), st.integers(-4, -1)),
    st.lists(st.text("abcé", max_size=9)),
)
def test_trie_segmentation_matches_per_word_viterbi(pieces, pre_tokens):
    counts, costs = Vocabulary(pieces).segment(pa.array(pre_tokens, pa.string()))
    assert list(zip(costs, counts)) == [
        viterbi(word, piece_costs(pieces)) for word in pre_tokens
    ]


def test_document_token_counts_match_brute_force(spark, log_probs):
    rows = [
        (1, "The quick  brown fox.\n\n  Jumps "),
        *((doc_id, make_random_text(doc_id, 50)) for doc_id in range(2, 30)),
        *make_edge_case_rows(),
    ]
    costs = piece_costs(log_probs)
    expected = Counter()
    for doc_id, text in rows:
        best = [
            viterbi(word, costs)
            for word in re.findall(r"\n| +[^ \n]*|[^ \n]+", f" {text}" if text else "")
        ]
        expected[
            doc_id,
            len(best),
            sum(count for _, count in best),
            sum(cost for cost, _ in best),
        ] += 1
    counts_df = count_tokens(
        documents(spark, rows), Vocabulary(log_probs), trie_bytes=2000
    )
    assert (
        bag(
            counts_df,
            "doc_id",
            "n_pre_tokens",
            "n_tokens",
            f"bigint(-log_prob * {COST_SCALE})",
        )
        == expected
    )


def test_long_pre_token_is_counted_without_truncation():
    counts, _ = Vocabulary({"a": -2, "aaa": -3}).segment(
        pa.array(["a" * 600_001, *("a" * n for n in range(1, 7))])
    )
    assert counts.tolist() == [200_001, 1, 2, 1, 2, 3, 2]


def test_merge_ranks_are_converted_to_probability_distribution(log_probs):
    assert sum(map(math.exp, log_probs.values())) == pytest.approx(1)
    assert log_probs[" the"] > log_probs[" quick"] and "<s>" not in log_probs


@pytest.mark.parametrize("rows", [[], [(1, "the quick brown dog")]])
def test_query_counts_common_words_as_one_token(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = bag(
        queries.unigram_token_counts(spark, str(tmp_path)), "doc_id", "n_tokens"
    )
    assert actual == Counter([(1, 4)] * len(rows))
