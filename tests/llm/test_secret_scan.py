import hashlib
import re
from collections import Counter

import pytest
from docferry.llm.trigram_index import build_index, find_candidates, build_trigram_query
from tests.llm.support import documents, make_edge_case_rows
from tests.support.tables import bag

# All credentials here are fake test data.
HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "X7" * 8
ROWS = [
    (1, f'🙂 é TOKEN = "{HEX}" and ApiKey\':  abc.def'),
    (2, f"{ACCESS} {ACCESS[:-1]} {ACCESS.lower()} {HEX[:-1]} x{HEX}{HEX}y"),
    (3, "passwd=short secret:token:swallowed api_key=sixsix pass word=nothing"),
    (
        4,
        f"see ghp_{'Z' * 36} at https://me:made-up@host.example/ or -----BEGIN RSA PRIVATE KEY-----",
    ),
    (5, "the token and the secret are only words; toKen=kelvin"),
    (6, f"{HEX} " * 3000),
    (None, "password: unnamed"),
    *make_edge_case_rows(),
]


def matches_query(query, text):
    matches = (
        part in text if isinstance(part, str) else matches_query(part, text)
        for part in query.parts
    )
    return all(matches) if query.needs_all else any(matches)


def test_postings_are_intersected_across_shards(spark):
    query = build_trigram_query("abcd|xyz")
    docs = documents(
        spark, [(1, "ABCD"), (2, "abc"), (5000, "bcd abc"), (-7, "é xyz"), (9, "bcd")]
    )
    candidates = bag(
        find_candidates(build_index(docs, query.trigrams()), {"rule": query}), "doc_id"
    )
    assert candidates == Counter([(1,), (5000,), (-7,)])


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{24,}", "abc|d", "(abc)*", "ab.cd", r"\p{L}abc", "äöü"]
)
def test_patterns_without_mandatory_trigrams_have_no_query(pattern):
    assert build_trigram_query(pattern) is None
