"""Small synthetic corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
# Column names that the operators use internally and that may collide with a caller's columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "words",
    "spans",
    "size",
    "slot",
    "score",
    "new_text",
    "class_id",
    "candidate_for",
    "column_0",
]


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def make_random_text(seed: int, n_words: int) -> str:
    """Generate a text of ``n_words`` random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvé", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (id, text) pairs, adding ``n_chars`` and columns with conflicting names."""
    ids, texts = list(zip(*rows)) or ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    conflicting_columns = {
        name: pa.array([name if doc_id else None for doc_id in ids], pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | conflicting_columns))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, wordless and very long texts, duplicate rows and ids, and null and negative ids."""
    texts = [
        None,
        "",
        " \n\t.,;",
        "Ünïcödé 漢字 🙂 İß\x00x",
        make_random_text(first_id, 30_000),
        "z" * 3000,
    ]
    duplicate_row = (first_id - 1, "This row stands twice.")
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (-5, "one text"),
        (-5, "another text"),
        (None, "without an id"),
    ]


def compute_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    labels = {node: node for node in ids}
    for left, right in edges:
        if labels[left] != labels[right]:
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
    )
