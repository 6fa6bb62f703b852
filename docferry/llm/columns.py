"""Built-in expressions for documents, their words and spans of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    greatest,
    inline_outer,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from docferry.functions.paths import lower_ascii

# A word of a lower-cased text: a run of digits, small letters and characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def select_texts(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id`` as a long and ``text`` with null made empty, followed by ``more``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *more
    )


def wrap_rows(docs: DataFrame) -> DataFrame:
    """:func:`texts` with each original row in the struct ``row``, where its column names clash with nothing."""
    return select_texts(docs, struct("*").alias("row"))


def unwrap_rows(rows: DataFrame, new_text: Column | None = None) -> DataFrame:
    """The original rows again. Where ``new_text`` isn't null it replaces the text, and ``n_chars`` follows it."""
    if new_text is None:
        return rows.select("row.*")
    fields = rows.schema["row"].dataType
    edited = col("row").withField("text", col("new_text"))
    if fields.names.count("n_chars") == 1:
        edited = edited.withField(
            "n_chars", length("new_text").cast(fields["n_chars"].dataType)
        )
    chosen = when(col("new_text").isNull(), col("row")).otherwise(edited)
    return (
        with_columns_evaluated_once(rows, new_text=new_text)
        .select(chosen.alias("row"))
        .select("row.*")
    )


def document_key() -> Column:
    """Tells documents apart even where ids are null or repeat. Repeated rows share their key."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    The optimizer would inline a plain projection into the filters and array lambdas that use it,
    and so evaluate it again for each element. It leaves a one-row generator alone.
    """
    return rows.select(
        "*",
        inline_outer(
            array(struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def with_words(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by the array ``words``. Only A to Z are lower-cased, so no locale has a say."""
    return with_columns_evaluated_once(
        rows, words=regexp_extract_all(lower_ascii("text"), lit(WORD_PATTERN), 0)
    ).drop("text")


def prefix_scan(values: Column, combine) -> Column:
    """An array's running sums, maxima or the like, by doubling: n log n steps where appending would take n²."""

    def widen(sums: Column, level: Column) -> Column:
        reach = F.pow(2, level).cast("int")
        return transform(
            sums,
            lambda own, at: when(at < reach, own).otherwise(
                combine(sums[at - reach], own)
            ),
        )

    levels = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
    return aggregate(levels, values, widen)


def replace_spans(pieces: Column, starts: Column, ends: Column, marker: str) -> Column:
    """Join an array of text pieces, with ``marker`` in place of each span of them.

    Ends are exclusive. Both starts and ends must ascend; spans that overlap share one marker.
    """
    gaps = zip_with(
        concat(array(lit(0)), ends),
        concat(starts, array(size(pieces))),
        lambda start, end: when(
            end >= start, array_join(F.slice(pieces, start + 1, end - start), "")
        ),
    )
    return array_join(gaps, marker)
