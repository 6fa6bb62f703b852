"""Parse the source's raw paginated responses.

Only the last attempt at each page is used. A folder's pages are accepted in offset order up to its first
partial page, stopping before its first failed page, because pages after a gap may be misaligned.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    concat,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)

from docferry.operators.rows import build_lookup_table
from docferry.runtime import materialize, observe_metrics
from docferry.sources.base import Listing
from docferry.sources.calls import OK

# Entries are read as strings and parsed individually, so that a malformed entry can't invalidate its page.
BODY_SCHEMA = "struct<entries: array<string>>"
ENTRY_SCHEMA = "id string, type string, name string, size bigint, content_type string, modified_at string"

_IDS_PER_BROADCAST = 4_000_000
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_HAS_REQUIRED_FIELDS = "item_id IS NOT NULL AND type IS NOT NULL AND name IS NOT NULL"


@dataclass(frozen=True)
class ParsedPages:
    """The source's responses, with their bodies parsed.

    Attributes:
        replies: The final response for each page: ``folder_id``, ``page_offset``, ``page_size``, ``status``, the
            number of ``requests`` made, its ``row_id``, and its ``entry_count`` (null if the page failed).
        bodies: The typed ``entries`` of every response, including earlier attempts, keyed by ``row_id``.
    """

    replies: DataFrame
    bodies: DataFrame

    def bad_pages(self) -> DataFrame:
        """Return the pages whose last attempt failed or whose body is malformed."""
        return self.replies.filter("entry_count IS NULL").select(
            "folder_id", "page_offset", "status"
        )

    def entries(self) -> DataFrame:
        """Return one typed row per entry in the accepted pages."""
        accepted_df = self._counted_bodies()
        exploded_df = accepted_df.selectExpr(
            "folder_id", "page_offset", "posexplode(entries) AS (position, entry)"
        )
        return exploded_df.select(
            "folder_id", "page_offset", "position", "entry.*"
        ).withColumnRenamed("id", "item_id")

    def listing(self) -> Listing:
        """Build a listing from the valid entries, reporting failed pages and invalid entries as issues."""
        entries = self.entries()
        items_df = (
            entries.filter(_HAS_REQUIRED_FIELDS)
            .drop("page_offset", "position")
            .withColumnRenamed("folder_id", "parent_id")
        )
        invalid_entries_df = entries.filter(f"NOT ({_HAS_REQUIRED_FIELDS})").selectExpr(
            "folder_id AS item_id",
            "format_string('entry %d at offset %d lacks an id, type or name', position, page_offset) AS cause",
        )
        failed_pages_df = self.bad_pages().selectExpr(
            "folder_id AS item_id",
            "format_string('bad page at offset %d, status %d', page_offset, status) AS cause",
        )
        return Listing(items_df, failed_pages_df.union(invalid_entries_df))

    def folder_outcomes(self) -> DataFrame:
        """Classify each folder's listing as ``complete``, ``abandoned`` or ``unfinished``."""
        is_failed = "page_offset = last_offset AND entry_count IS NULL"
        totals_df = build_lookup_table(
            self._with_last_offset(),
            ["folder_id"],
            pages="count_if(counted)",
            entries="sum(if(counted, entry_count, 0))",
            failed_offset=f"max(if({is_failed}, page_offset, NULL))",
            failed_status=f"max(if({is_failed}, status, NULL))",
            requests="sum(requests)",
            ended="max(last_offset) IS NOT NULL",
        )
        outcome_expr = "if(ended, if(failed_offset IS NULL, 'complete', 'abandoned'), 'unfinished')"
        return totals_df.selectExpr(
            "folder_id",
            f"{outcome_expr} AS outcome",
            "pages",
            "entries",
            "failed_offset",
            "failed_status",
            "requests",
        )

    def _counted_bodies(self) -> DataFrame:
        """Return accepted bodies. The few excluded ids are broadcast in bounded batches to avoid shuffling bodies."""
        valid_df = self.bodies.filter("entry_count > 0")
        excluded_df = valid_df.select("row_id").join(
            self._with_last_offset().filter("counted"), "row_id", "left_anti"
        )
        excluded_df, observation = observe_metrics(excluded_df, pages="count(*)")
        excluded_df = materialize(excluded_df, "ignored-pages")
        num_batches = observation.get["pages"] // _IDS_PER_BROADCAST + 1
        conditions = (f"row_id % {num_batches} = {i}" for i in range(num_batches))
        batches = (
            valid_df.filter(cond).join(
                broadcast(excluded_df.filter(cond)), "row_id", "left_anti"
            )
            for cond in conditions
        )
        return reduce(DataFrame.union, batches)

    def _with_last_offset(self) -> DataFrame:
        terminal_pages_df = self.replies.filter(
            "entry_count IS NULL OR entry_count < page_size"
        )
        last_offsets_df = build_lookup_table(
            terminal_pages_df, ["folder_id"], last_offset="min(page_offset)"
        )
        is_accepted = expr(
            "entry_count IS NOT NULL AND (last_offset IS NULL OR page_offset <= last_offset)"
        )
        return self.replies.join(last_offsets_df, "folder_id", "left").withColumn(
            "counted", is_accepted
        )


def read_pages(pages_df: DataFrame, keep_entries: bool = True) -> ParsedPages:
    """Parse each body once during the scan, then select each page's final response using only narrow columns.

    If ``keep_entries`` is false, only each body's entry count is kept, which is enough for the folder outcomes.
    """
    parsed_df = pages_df.withColumn(
        "entries", when(col("status") == OK, _entries("body"))
    ).withColumns(
        {"entry_count": array_size("entries"), "row_id": monotonically_increasing_id()}
    )
    typed_entries = transform(
        "entries", lambda entry: from_json(entry, ENTRY_SCHEMA, _STRICT_JSON)
    )
    parsed_df = (
        parsed_df.withColumn("entries", typed_entries)
        if keep_entries
        else parsed_df.drop("entries")
    )
    bodies_df = materialize(parsed_df.drop("body"), "pages")
    latest_df = bodies_df.groupBy("folder_id", "page_offset").agg(
        expr(
            "max(struct(attempt, request_id, row_id, page_size, status, entry_count)) AS reply"
        ),
        expr("bigint(size(collect_set(request_id))) AS requests"),
    )
    return ParsedPages(
        latest_df.select("folder_id", "page_offset", "requests", "reply.*"), bodies_df
    )


def _entries(body_col: str) -> Column:
    """Extract the entries if the body is exactly one JSON object, otherwise return null.

    The JSON parser accepts truncated input and ignores trailing text. To detect both, the body is wrapped
    in an object ending in a sentinel field, which the parser reaches only if the body is well formed.
    """
    wrapped = concat(lit('{"body":'), body_col, lit(',"whole":true}'))
    parsed = from_json(wrapped, f"body {BODY_SCHEMA}, whole boolean", _STRICT_JSON)
    return when(parsed["whole"], parsed["body"]["entries"])
