"""Detect and remove benchmark passages using a broadcast hash set of the benchmark's word windows (n-grams).

Only built-in functions are used. Documents are matched map-side, and one narrow row per
document is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    expr,
    flatten,
    get,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from docferry.llm.columns import (
    with_columns_evaluated_once,
    document_key,
    replace_spans,
    select_texts,
    unwrap_rows,
    with_words,
    wrap_rows,
)
from docferry.runtime import materialize, observe_metrics

WINDOW_WORDS = 13
MAX_BROADCAST_BYTES = 128 << 20

# Hashing a prefix of this many words filters out nearly all positions before the full window is built.
_PREFIX_WORDS = 4
_BYTES_PER_ENTRY = 96
# Matches a word in any case plus its trailing separators; the first match also includes leading separators.
_WORD_PIECE = r"[\p{ASCII}&&\P{Alnum}]*+[\P{ASCII}\p{Alnum}]+[\p{ASCII}&&\P{Alnum}]*"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find the words in each document that are covered by a matching benchmark window.

    Args:
        benchmark: Items with ``item_id`` and ``text``. An item shorter than a window yields one window,
            and an item without words yields none. Items with a null id match but are omitted from ``item_ids``.
        min_percent: Minimum percentage of matched words for a document to be flagged as contaminated.
        max_broadcast_bytes: Larger window sets are split into chunks of this size, and the
            documents are scanned once per chunk. This does not affect the result.

    Returns:
        One row per distinct ``doc_id`` and text, with ``key``, ``doc_id``, ``n_words``, ``hit_words``
        (ascending, zero-based), ``item_ids`` (distinct, sorted as strings) and ``contaminated``.
        Duplicate rows count once, a null id is treated like any other id, and a text without
        words is never flagged.
    """
    windows, metrics = observe_metrics(
        _windows(benchmark, window_words),
        opening_sizes=f"sort_array(collect_set(least(size(phrase), {_PREFIX_WORDS})))",
        bytes=f"coalesce(sum(octet_length(concat_ws(' ', item_id, phrase)) + {_BYTES_PER_ENTRY}), 0)",
    )
    windows = materialize(windows, "benchmark-windows")
    prefix_lengths = metrics.get["opening_sizes"] or [_PREFIX_WORDS]
    n_chunks = metrics.get["bytes"] // max_broadcast_bytes + 1
    chunks = (
        windows.filter(pmod(xxhash64("item_id", "phrase"), n_chunks) == n)
        for n in range(n_chunks)
    )

    tokenized = with_words(
        select_texts(docs).select(document_key().alias("key"), "text")
    )
    matches = reduce(
        DataFrame.union,
        (_match_windows(tokenized, chunk, prefix_lengths) for chunk in chunks),
    )
    doc_matches = matches.groupBy("key", "n_words").agg(
        collect_set("span").alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    matched_positions = flatten(
        transform(
            "spans", lambda span: sequence(span.start, span.start + span.width - 1)
        )
    )
    n_matched = size("hit_words").cast("long")
    return with_columns_evaluated_once(
        doc_matches, hit_words=sort_array(array_distinct(matched_positions))
    ).select(
        "key",
        "key.doc_id",
        "n_words",
        "hit_words",
        "item_ids",
        ((n_matched > 0) & (100 * n_matched >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination`. All other rows, including duplicates, are unchanged."""
    contaminated_keys = materialize(
        findings.filter("contaminated").select("key"), "contaminated"
    )
    return unwrap_rows(
        wrap_rows(docs)
        .withColumn("key", document_key())
        .join(contaminated_keys, "key", "left_anti")
    )


def remove_spans(docs: DataFrame, findings: DataFrame, marker: str = "") -> DataFrame:
    """Return all rows, replacing each run of matched words and its trailing separators with ``marker``."""
    positions = col("hit_words")
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = findings.filter(size(positions) > 0).select(
        "key",
        starts.alias("starts"),
        transform(inclusive_ends, lambda pos: pos + 1).alias("ends"),
    )
    joined = (
        wrap_rows(docs)
        .withColumn("key", document_key())
        .join(materialize(spans, "hit-runs"), "key", "left")
    )
    has_matches = col("starts").isNotNull()
    joined = with_columns_evaluated_once(
        joined,
        pieces=when(has_matches, regexp_extract_all("text", lit(_WORD_PIECE), 0)),
    )
    return unwrap_rows(
        joined,
        when(
            has_matches,
            replace_spans(col("pieces"), col("starts"), col("ends"), marker),
        ),
    )


def _windows(benchmark: DataFrame, width: int) -> DataFrame:
    items = with_words(
        benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
    )
    starts = items.filter("size(words) > 0").selectExpr(
        "*", f"explode(sequence(1, greatest(size(words) - {width} + 1, 1))) AS start"
    )
    return starts.selectExpr(
        "item_id", f"slice(words, start, {width}) AS phrase"
    ).distinct()


def _prefix_hash(words_col: str, start: Column, length: int) -> Column:
    """Hash up to ``length`` words beginning at ``start``."""
    return xxhash64(
        *(get(words_col, start + offset) for offset in range(length))
    ).alias("opening")


def _match_windows(
    tokenized: DataFrame, windows: DataFrame, prefix_lengths: list[int]
) -> DataFrame:
    """Return one row per verified match and item, keeping each document's first position so no document is dropped.

    Each prefix length is looked up separately, so a one-word item doesn't make the filter less selective for the rest.
    """
    prefix_lookup = windows.groupBy(_prefix_hash("phrase", lit(0), _PREFIX_WORDS)).agg(
        collect_set(size("phrase")).alias("widths")
    )
    window_lookup = windows.selectExpr(
        "item_id", "array_join(phrase, ' ') AS known", "size(phrase) AS known_width"
    )
    positions = tokenized.selectExpr("*", "posexplode_outer(words) AS (start, word)")
    width_cols = [f"widths_{length}" for length in prefix_lengths]
    for length, name in zip(prefix_lengths, width_cols):
        hashed = positions.select("*", _prefix_hash("words", col("start"), length))
        positions = (
            hashed.join(broadcast(prefix_lookup), "opening", "left")
            .withColumnRenamed("widths", name)
            .drop("opening")
        )
    all_widths = concat(*(coalesce(name, array()) for name in width_cols))
    candidates = (
        positions.filter(
            coalesce(*width_cols).isNotNull() | expr("coalesce(start, 0) = 0")
        )
        .select("key", "words", "start", explode_outer(all_widths).alias("width"))
        .selectExpr(
            "key",
            "bigint(size(words)) AS n_words",
            "start",
            "width",
            "array_join(slice(words, start + 1, width), ' ') AS seen",
        )
    )
    # Join on width too: a wide window truncated at the end of the text could otherwise match a shorter item.
    verified = candidates.join(
        broadcast(window_lookup), expr("seen = known AND width = known_width"), "left"
    )
    return verified.selectExpr(
        "key",
        "n_words",
        "item_id",
        "if(known IS NULL, NULL, struct(start, width)) AS span",
    )
