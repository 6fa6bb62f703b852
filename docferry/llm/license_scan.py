"""Licence notice detection using a positional inverted index and only built-in Spark functions.

The first pass computes the document frequency of each template word. Each template is then indexed by
its words with the highest inverse document frequency (IDF). The second pass looks up each document's words
in that index. Each posting votes for a template start position, positions where a template's postings agree
become candidates, and candidates are verified against the template's key phrases. Documents are never shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    col,
    exists,
    explode,
    flatten,
    floor,
    forall,
    from_json,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from docferry.llm.columns import (
    WORD_PATTERN,
    with_columns_evaluated_once,
    select_texts,
    with_words,
)

_INDEXED_WORDS = 2
_POSTINGS = "map<string, array<struct<template: int, offset: int, rank: int>>>"
_TEMPLATES = """array<struct<
    label: string, size: int,
    phrases: array<struct<offset: int, slack: int, words: array<string>>>,
    terms: array<struct<word: string, weight: double>>>>"""


@dataclass(frozen=True)
class Template:
    """A lowercase licence notice with one or more required key phrases marked by square brackets."""

    label: str
    notice: str

    @property
    def words(self) -> list[str]:
        return re.findall(WORD_PATTERN, self.notice)

    @property
    def key_phrases(self) -> list[range]:
        """The range of word positions covered by each key phrase."""
        bounds = [
            len(re.findall(WORD_PATTERN, self.notice[: bracket.start()]))
            for bracket in re.finditer(r"[][]", self.notice)
        ]
        return [
            range(start, end)
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]


# Generic phrases that identify a licence family wherever they appear.
BASE_TEMPLATES = (
    Template("cc-by", "[cc by]"),
    Template("gpl", "[general public license]"),
    Template("reserved", "[all rights reserved]"),
)
# Standard notices for common public licences.
NOTICE_TEMPLATES = (
    Template("agpl", "under the terms of the gnu [affero general public license]"),
    Template("apache-2.0", "licensed under the [apache license], version [2.0]"),
    Template("apache-2.0", "[spdx-license-identifier: apache-2.0]"),
    Template(
        "bsd",
        "[redistribution and use in source and binary forms], with or without modification, [are permitted]",
    ),
    Template("cc-by-nc", "licensed under [cc by-nc]"),
    Template("cc-by-nc", "[creative commons attribution-noncommercial] license"),
    Template("cc-by-nd", "licensed under [cc by-nd]"),
    Template("cc-by-sa", "licensed under [cc by-sa]"),
    Template("cc-by-sa", "[creative commons attribution-sharealike] license"),
    Template("cc0", "[cc0 1.0] universal public domain dedication"),
    Template("epl", "under the terms of the [eclipse public license]"),
    Template("gpl-2.0", "licensed under the [gnu general public license], [version 2]"),
    Template(
        "gpl-2.0",
        "[gnu general public license] as published by the free software foundation, either [version 2]",
    ),
    Template("gpl-3.0", "licensed under the [gnu general public license], [version 3]"),
    Template(
        "gpl-3.0",
        "[gnu general public license] as published by the free software foundation, either [version 3]",
    ),
    Template(
        "isc",
        "[permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee]",
    ),
    Template("lgpl", "under the terms of the gnu [lesser general public license]"),
    Template("mit", "released under the [mit license]"),
    Template(
        "mit",
        "[permission is hereby granted, free of charge], to any person [obtaining a copy] of this software",
    ),
    Template("mit", "[spdx-license-identifier: mit]"),
    Template(
        "mpl-2.0", "subject to the terms of the [mozilla public license], v. [2.0]"
    ),
    Template(
        "unlicense",
        "this is [free and unencumbered software] released into the [public domain]",
    ),
)
TEMPLATES = BASE_TEMPLATES + NOTICE_TEMPLATES


def compute_word_idf(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> dict[str, float]:
    """Compute the corpus-wide IDF of each template word, collecting only one count per word to the driver."""
    vocabulary = sorted({word for template in templates for word in template.words})
    matched_words = array_distinct(
        F.filter("words", lambda word: word.isin(vocabulary))
    )
    # Add an empty-string sentinel to every document so that its count is the total document count.
    occurrences = with_words(select_texts(docs)).select(
        explode(array_append(matched_words, "")).alias("word")
    )
    doc_freqs = defaultdict(int, occurrences.groupBy("word").count().collect())
    return {
        word: math.log((doc_freqs[""] + 1) / (doc_freqs[word] + 0.5))
        for word in vocabulary
    }


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, slack: int = 4
) -> DataFrame:
    """Find every position where all key phrases of a template match.

    Args:
        slack: Maximum number of words a key phrase may be shifted relative to the indexed phrase.

    Returns:
        One row per input row, including null and duplicate ids, with ``doc_id``, ``n_words`` and ``notices``.
        Each notice has ``start`` (the zero-based word position where its template starts or would start),
        ``label`` and ``score`` (the IDF-weighted fraction of template words matched). Notices are sorted by
        those fields, in that order. A text with no words has no notices.
    """
    postings, template_metadata = _build_inverted_index(
        templates, compute_word_idf(docs, templates), slack
    )
    index = _typed_literal(postings, _POSTINGS)
    template_lookup = _typed_literal(template_metadata, _TEMPLATES)
    words = col("words")
    n_templates = len(templates)

    # Encode each (template, start) vote as one number, because numeric arrays intersect in linear time.
    def build_votes(rank: int) -> Column:
        def encode_votes(pos: Column) -> Column:
            rank_postings = F.filter(
                index[words[pos]], lambda posting: posting.rank == rank
            )
            return transform(
                rank_postings,
                lambda posting: (pos - posting.offset).cast("long") * n_templates
                + posting.template,
            )

        return flatten(transform("rare_places", encode_votes))

    def decode_vote(vote: Column) -> tuple[Column, Column]:
        return template_lookup[pmod(vote, n_templates).cast("int")], floor(
            vote / n_templates
        ).cast("int")

    indexed_positions = array_compact(
        transform(words, lambda word, pos: when(word.isin(sorted(postings)), pos))
    )
    candidates = reduce(array_intersect, map(build_votes, range(_INDEXED_WORDS)))
    verified = F.filter(
        candidates, lambda vote: _has_key_phrases(words, *decode_vote(vote))
    )
    notices = transform(
        verified, lambda vote: _score_notice(words, *decode_vote(vote), slack)
    )
    return with_columns_evaluated_once(
        with_words(select_texts(docs)), rare_places=indexed_positions
    ).select(
        "doc_id",
        size(words).cast("long").alias("n_words"),
        sort_array(notices).alias("notices"),
    )


def _build_inverted_index(
    templates: Sequence[Template], idf: Mapping[str, float], slack: int
) -> tuple[dict, list]:
    """Return the postings for each word and the metadata needed to verify each template.

    A template's indexed words all come from one key phrase, so the lookup cannot miss a valid match.
    """
    postings = defaultdict(list)
    template_metadata = []
    for template_id, template in enumerate(templates):
        words = template.words
        word_idfs = [idf[word] for word in words]
        indexed_phrase = max(
            template.key_phrases,
            key=lambda phrase: max(word_idfs[pos] for pos in phrase),
        )
        offsets_by_idf = sorted(indexed_phrase, key=word_idfs.__getitem__, reverse=True)
        for rank in range(_INDEXED_WORDS):
            offset = offsets_by_idf[rank % len(offsets_by_idf)]
            postings[words[offset]].append(
                {"template": template_id, "offset": offset, "rank": rank}
            )
        phrases = [
            {
                "offset": phrase.start,
                "slack": 0 if phrase == indexed_phrase else slack,
                "words": [words[pos] for pos in phrase],
            }
            for phrase in template.key_phrases
        ]
        terms = [{"word": word, "weight": idf[word] / sum(word_idfs)} for word in words]
        template_metadata.append(
            {
                "label": template.label,
                "size": len(words),
                "phrases": phrases,
                "terms": terms,
            }
        )
    return postings, template_metadata


def _typed_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _has_key_phrases(words: Column, template: Column, start: Column) -> Column:
    def matches_within_slack(phrase: Column) -> Column:
        positions = sequence(
            start + phrase.offset - phrase.slack, start + phrase.offset + phrase.slack
        )
        return exists(
            positions,
            lambda pos: (pos >= 0)
            & (F.slice(words, pos + 1, size(phrase.words)) == phrase.words),
        )

    return forall(template.phrases, matches_within_slack)


def _score_notice(words: Column, template: Column, start: Column, slack: int) -> Column:
    window_words = F.slice(
        words, greatest(start - slack, lit(0)) + 1, template.size + 2 * slack
    )
    matched_terms = F.filter(
        template.terms, lambda term: array_contains(window_words, term.word)
    )
    score = F.round(
        aggregate(matched_terms, lit(0.0), lambda acc, term: acc + term.weight), 6
    )
    return struct(
        greatest(start, lit(0)).alias("start"),
        template.label.alias("label"),
        score.alias("score"),
    )
