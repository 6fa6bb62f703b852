"""An inverted trigram index for finding candidate documents for a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Texts and
patterns are both lower-cased, so one index serves patterns of either case.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    lower,
    map_from_entries,
    shiftright,
    sort_array,
    struct,
)

from docferry.llm.columns import with_columns_evaluated_once, select_texts

# Each posting list covers 2**10 consecutive ids, so lists stay short even for a trigram found in every text.
_SHARD_BITS = 10
# A subpattern that matches more distinct strings than this is treated as matching anything.
_MAX_EXACT_STRINGS = 16
# Syntax Python accepts but interprets differently from Java: nested or intersected classes, some escapes, flags u and x.
_INCOMPATIBLE_SYNTAX = re.compile(
    r"\[\^?\]?[^\]]*(\[|&&)|\\(v|b\{|0|\d\d)|\(\?[a-z]*[ux]"
)
_ESCAPED_PUNCTUATION = re.compile(r"\\\W")


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean AND or OR query whose parts are trigrams or nested queries."""

    needs_all: bool
    parts: tuple[str | TrigramQuery, ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def documents(self, postings: Column) -> Column:
        """Return the document ids that satisfy the query, given a map from trigram to posting list."""
        posting_lists = (
            (
                coalesce(postings[part], array())
                if isinstance(part, str)
                else part.documents(postings)
            )
            for part in self.parts
        )
        return reduce(array_intersect if self.needs_all else array_union, posting_lists)


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Return a query that every matching text satisfies, or None if no trigram is required.

    Patterns use Java regex syntax. Also returns None for syntax that Python lacks or interprets differently.
    """
    if _INCOMPATIBLE_SYNTAX.search(_ESCAPED_PUNCTUATION.sub("_", pattern)):
        return None
    try:
        return _to_query(*_analyse_sequence(syntax.parse(pattern)))
    except re.error:
        return None


def build_index(docs: DataFrame, trigrams: Collection[str]) -> DataFrame:
    """Build posting lists for the given trigrams: ``trigram``, ``shard`` and ``doc_ids``. Null ids aren't indexed."""
    content = with_columns_evaluated_once(
        select_texts(docs).filter("doc_id IS NOT NULL"),
        content=lower("text").cast("binary"),
    )
    # Taking a substring of binary data is constant time, whereas a string is scanned from its start.
    positions = content.selectExpr(
        "doc_id",
        "content",
        "explode(sequence(1, greatest(length(content) - 2, 1))) AS place",
    )
    postings = positions.selectExpr(
        "doc_id", "string(substring(content, place, 3)) AS trigram"
    )
    return (
        postings.filter(col("trigram").isin(sorted(trigrams)))
        .groupBy("trigram", shiftright("doc_id", _SHARD_BITS).alias("shard"))
        .agg(sort_array(collect_set("doc_id")).alias("doc_ids"))
    )


def find_candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each ``doc_id`` that satisfies any query, with the matching query names in ``candidate_for``."""
    postings_map = map_from_entries(collect_list(struct("trigram", "doc_ids")))
    shards = index.groupBy("shard").agg(postings_map.alias("lists"))
    query_results = [
        struct(lit(name).alias("name"), query.documents(col("lists")).alias("doc_ids"))
        for name, query in queries.items()
    ]
    matches = shards.select(inline(array(*query_results))).select(
        "name", explode("doc_ids").alias("doc_id")
    )
    return matches.groupBy("doc_id").agg(collect_set("name").alias("candidate_for"))


# Analysis result for a subpattern: the exact set of strings it matches if that set is small, otherwise a query.
_RegexInfo = tuple[set[str] | None, TrigramQuery | None]
_UNKNOWN: _RegexInfo = (None, None)


def _all_of(parts: Iterable[str | TrigramQuery | None]) -> TrigramQuery | None:
    required = tuple(dict.fromkeys(part for part in parts if part))
    return TrigramQuery(True, required) if required else None


def _any_of(parts: Iterable[TrigramQuery | None]) -> TrigramQuery | None:
    alternatives = tuple(dict.fromkeys(parts))
    return None if None in alternatives else TrigramQuery(False, alternatives)


def _to_query(
    exact_strings: set[str] | None, query: TrigramQuery | None = None
) -> TrigramQuery | None:
    if exact_strings is None:
        return query
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(exact_strings)
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    prefixes, required = {""}, []
    for opcode, value in nodes:
        exact_strings, query = _analyse_node(opcode, value)
        if (
            exact_strings is not None
            and len(prefixes) * len(exact_strings) <= _MAX_EXACT_STRINGS
        ):
            prefixes = {
                prefix + suffix for prefix in prefixes for suffix in exact_strings
            }
        else:
            required += [_to_query(prefixes), query]
            prefixes = exact_strings or {""}
    return (
        (None, _all_of([*required, _to_query(prefixes)]))
        if required
        else (prefixes, None)
    )


def _analyse_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(exact_strings is not None for exact_strings, _ in branches):
        union = set().union(*(exact_strings for exact_strings, _ in branches))
        if len(union) <= _MAX_EXACT_STRINGS:
            return union, None
    return None, _any_of(_to_query(*branch) for branch in branches)


def _analyse_node(opcode, value) -> _RegexInfo:
    match opcode:
        case syntax.LITERAL if value < 0x80:
            return {chr(value).lower()}, None
        case syntax.IN:
            return _analyse_alternation([_analyse_node(*member) for member in value])
        case syntax.BRANCH:
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN:
            return _analyse_sequence(value[-1])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}, None
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if min_repeats:
                return None, _to_query(*_analyse_sequence(body))
            return (
                _analyse_alternation([({""}, None), _analyse_sequence(body)])
                if max_repeats == 1
                else _UNKNOWN
            )
    return _UNKNOWN
