"""Fuzz tests on texts built from a few edge-case fragments, so matches overlap, repeat and occur at both boundaries."""

import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import accumulate, combinations

import numpy as np
from tokenizers import Tokenizer

from docferry.llm import queries
from docferry.llm.decontamination import find_contamination
from docferry.llm.near_duplicates import cluster_near_duplicates
from docferry.llm.tokenizing import resolve_tokenizer_path
from tests.llm import test_decontamination
from tests.llm.support import compute_connected_components, documents, words
from tests.llm.test_near_duplicates import jaccard, shingles
from tests.support.tables import bag, collect_as_dict

# These credential fragments are fake test data.
SECRET_PARTS = [
    "token",
    "PassWord",
    "api_key",
    "secret",
    "=",
    ":",
    " ",
    '"',
    "'",
    "\n",
    "AKIA",
    "X7X7X7X7",
    "0123456789ab",
    "abcdef",
    ".",
    "🙂",
    "é",
    "İ",
    "\N{KELVIN SIGN}",
    "://",
    "@",
    "\x00",
]
TOKEN_PARTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{BOM}",
    "'s",
    "'",
    "'LL",
    "word",
    "Wörd",
    "e",
    "\N{COMBINING ACUTE ACCENT}",
    "İ",
    "Σ",
    "ß",
    "×",
    "漢",
    "🙂",
    "12",
    ".",
    ",",
    "!?",
    "<|endoftext|>",
    "<|",
    "|",
    "\x00",
]


def generate_random_texts(parts, count, max_parts, separator=""):
    rng = random.Random(count)
    return [
        (doc_id, separator.join(rng.choices(parts, k=rng.randint(0, max_parts))))
        for doc_id in range(count)
    ]


def write_corpus(spark, data_dir, rows):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def encode_with_reference(tokenizer_name, rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for _, text in rows
    ]


def test_contamination(spark):
    rows, items = generate_random_texts(
        ["a", "B", "a,", "é"], 300, 30, " "
    ), generate_random_texts(["A", "b", "é"], 60, 16, " ")
    items += [(100 + doc_id, text) for doc_id, text in rows[:10]]
    findings_df = find_contamination(
        documents(spark, rows), test_decontamination.benchmark(spark, items)
    )
    expected = (
        (doc_id, *test_decontamination.expected_contamination(text, items))
        for doc_id, text in rows
    )
    assert bag(findings_df.drop("key")) == Counter(expected)


def test_license_phrases(spark, tmp_path):
    phrases = {
        "cc-by": "cc by",
        "gpl": "general public license",
        "reserved": "all rights reserved",
    }
    rows = generate_random_texts(
        [
            *phrases.values(),
            *" ".join(phrases.values()).upper().split(),
            "-",
            "é",
            "nc",
        ],
        500,
        12,
        " ",
    )
    expected = {}
    for doc_id, text in rows:
        tokens = words(text)
        matches = {
            position: label
            for label, phrase in phrases.items()
            for position in range(len(tokens))
            if tokens[position:][: len(phrase.split())] == phrase.split()
        }
        bounds = min(matches, default=None), max(matches, default=None)
        expected[doc_id] = (
            len(tokens),
            len(matches),
            *bounds,
            ",".join(sorted(set(matches.values()))),
        )
    notices_df = queries.license_notices(
        spark, write_corpus(spark, tmp_path, rows)
    ).filter("score BETWEEN 0 AND 1")
    assert (
        collect_as_dict(
            notices_df,
            "doc_id",
            "n_words",
            "n_base",
            "first_word",
            "last_word",
            "base_labels",
        )
        == expected
    )


def test_near_duplicates(spark):
    rows = [
        row
        for row in generate_random_texts(
            ["a a a a", "a a a a", "a b", "a"], 150, 14, " "
        )
        if row[1]
    ]
    bags = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (a, b) for a, b in combinations(bags, 2) if jaccard(bags[a], bags[b]) >= 0.8
    ]
    assert collect_as_dict(
        cluster_near_duplicates(documents(spark, rows)), "doc_id", "class_id"
    ) == compute_connected_components(bags, edges)


def test_token_ids(spark, tmp_path):
    rows = generate_random_texts(TOKEN_PARTS, 5000, 12)
    data_dir = write_corpus(spark, tmp_path, rows)
    file_tokens = encode_with_reference(queries.FILE_TOKENIZER, rows)
    packing_tokens = encode_with_reference(queries.PACKING_TOKENIZER, rows)
    index = collect_as_dict(
        queries.token_file_index(spark, data_dir), "doc_id", "start", "ids_crc32"
    )
    assert index == dict(
        enumerate(
            zip(
                accumulate(map(len, file_tokens), initial=0),
                map(zlib.crc32, file_tokens),
            )
        )
    )
    pieces = collect_as_dict(
        queries.packed_pieces(spark, data_dir), "doc_id", "ids_crc32"
    )
    assert pieces == dict(enumerate(map(zlib.crc32, packing_tokens)))
