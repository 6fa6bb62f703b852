from collections import Counter

from docferry.llm import queries
from docferry.llm.license_scan import (
    NOTICE_TEMPLATES,
    Template,
    find_licenses,
    compute_word_idf,
)
from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
    words,
)
from tests.support.tables import bag, collect_as_dict

PHRASES = {
    "cc-by": ["cc", "by"],
    "gpl": ["general", "public", "license"],
    "reserved": ["all", "rights", "reserved"],
}


def expected_license_matches(text):
    tokens = words(text)
    matches = [
        (start, label)
        for start in range(len(tokens))
        for label, phrase in PHRASES.items()
        if tokens[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrases_match_brute_force_scan(spark, tmp_path):
    rows = [
        (1, "CC-BY cc by, cc cc by"),
        (2, "the GENERAL\npublic License. All rights... reserved"),
        (3, "by cc; general license; all rights are reserved; écc by; all rights"),
        (4, "cc by " * 5000),
        (None, "All rights reserved."),
        *make_edge_case_rows(),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.license_notices(spark, str(tmp_path))
    assert_no_python_udfs(result)
    assert bag(result.drop("labels", "score")) == Counter(
        (doc_id, *expected_license_matches(text)) for doc_id, text in rows
    )
    assert set(bag(result, "labels = base_labels", "score = double(n_base > 0)")) == {
        (True, True)
    }


def test_each_notice_template_matches_with_full_score(spark):
    docs = documents(
        spark,
        [
            (doc_id, f"Preface. {template.notice.title()} End.")
            for doc_id, template in enumerate(NOTICE_TEMPLATES)
        ],
    )
    matches = set(bag(find_licenses(docs).selectExpr("doc_id", "inline(notices)")))
    assert {
        (doc_id, 1, template.label, 1.0)
        for doc_id, template in enumerate(NOTICE_TEMPLATES)
    } <= matches


def test_key_phrases_are_required_but_tolerate_small_offsets(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0",
        "Apache License 2.0",
        "Licensed under the Apache License, Version 1.1",
        "The Apache License is something that was long ago raised to 2.0",
        "License Apache, version 2.0",
    ]
    scores = collect_as_dict(
        find_licenses(documents(spark, enumerate(texts))), "doc_id", "notices.score"
    )
    assert scores[0] == (1.0,) and 0 < scores[1][0] < 1
    assert scores[2] == scores[3] == scores[4] == ()


def test_idf_uses_document_frequency_not_term_frequency(spark):
    docs = documents(
        spark, enumerate(["often rare rare rare rare", "often", "often", None])
    )
    idf = compute_word_idf(docs, [Template("any", "[often rare never]")])
    assert 0 < idf["often"] < idf["rare"] < idf["never"]


def test_empty_input_returns_no_rows(spark):
    assert find_licenses(documents(spark, [])).isEmpty()
