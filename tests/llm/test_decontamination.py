from collections import Counter

import pytest

from docferry.llm import queries
from docferry.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
    make_random_text,
    words,
)
from tests.support.tables import assert_matches_sql, bag

BENCHMARK_PASSAGE = make_random_text(1, 20)
BENCHMARK_NGRAM = " ".join(BENCHMARK_PASSAGE.split()[3:16])
BENCHMARK_ITEMS = [
    (10, BENCHMARK_PASSAGE),
    (10, BENCHMARK_PASSAGE),
    (9, BENCHMARK_NGRAM.upper().replace("É", "é")),
    (3, "Short item!"),
    (4, "..."),
    (5, None),
    (None, "lone"),
]
ROWS = [
    (1, f"{make_random_text(2, 30)} {BENCHMARK_PASSAGE.replace(' ', ', ')}"),
    (2, f"{make_random_text(3, 247)} {BENCHMARK_NGRAM}"),
    (3, f"{make_random_text(3, 248)} {BENCHMARK_NGRAM}"),
    (4, BENCHMARK_NGRAM.rpartition(" ")[0]),
    (5, "SHORT item, then short\nitem and short"),
    (5, "SHORT item, then short\nitem and short"),
    (None, "(lone) word"),
    *make_edge_case_rows(),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def expected_contamination(text, items):
    tokens = words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_tokens in (
        (item_id, words(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(len(item_tokens), 13)
        ngrams = {
            tuple(item_tokens[start : start + ngram_size])
            for start in range(len(item_tokens) - ngram_size + 1)
        } - {()}
        for start in (
            start
            for start in range(len(tokens))
            if tuple(tokens[start : start + ngram_size]) in ngrams
        ):
            matched_positions.update(range(start, start + ngram_size))
            matched_item_ids.add(item_id)
    is_contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
        tokens
    )
    return (
        len(tokens),
        tuple(sorted(matched_positions)),
        tuple(sorted(map(str, matched_item_ids - {None}))),
        is_contaminated,
    )


@pytest.mark.parametrize(
    ("items", "limit"),
    [(BENCHMARK_ITEMS, 1 << 20), (BENCHMARK_ITEMS[:3], 700), ([], 1 << 20)],
)
def test_findings_match_brute_force_regardless_of_broadcast_limit(spark, items, limit):
    findings = find_contamination(
        documents(spark, ROWS), benchmark(spark, items), max_broadcast_bytes=limit
    )
    assert_no_python_udfs(findings)
    assert bag(findings.drop("key")) == Counter(
        (doc_id, *expected_contamination(text, items)) for doc_id, text in set(ROWS)
    )


def test_finds_items_that_are_prefixes_of_longer_items(spark):
    items = [
        (n_words, " ".join(BENCHMARK_PASSAGE.split()[:n_words]))
        for n_words in (1, 2, 3, 4, 5, 14)
    ]
    rows = [*items, *((-n_words, f"before {text} after") for n_words, text in items)]
    findings = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert bag(findings.drop("key")) == Counter(
        (doc_id, *expected_contamination(text, items)) for doc_id, text in rows
    )


def test_drops_only_documents_at_or_above_five_percent_contamination(spark):
    docs = documents(spark, ROWS)
    retained_docs = drop_contaminated(docs, find_contamination(docs, benchmark(spark)))
    assert retained_docs.columns == docs.columns
    assert bag(retained_docs) == bag(
        documents(spark, [*ROWS[2:4], *make_edge_case_rows()])
    )


def test_removes_spans_and_updates_n_chars(spark):
    docs = documents(
        spark,
        [
            (1, f"« Keep »: {BENCHMARK_PASSAGE}. And, short item; this."),
            (2, "(lone)"),
            (3, None),
            (4, "Clean."),
        ],
    )
    cleaned_docs = remove_spans(docs, find_contamination(docs, benchmark(spark)), "… ")
    assert bag(cleaned_docs) == bag(
        documents(
            spark,
            [(1, "« Keep »: … And, … this."), (2, "… "), (3, None), (4, "Clean.")],
        )
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    findings = find_contamination(docs, benchmark(spark))
    assert findings.isEmpty() and drop_contaminated(docs, findings).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.benchmark_contamination(spark, sample_dir),
        queries.BENCHMARK_CONTAMINATION_SQL,
        sample_dir,
    )
