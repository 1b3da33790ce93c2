"""Document keys, column mappings and deduplication logic shared by the corpus operators."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dutylens.functions.sql import aggregate, quoted
from dutylens.limits import get_shuffle_partitions
from dutylens.operators.joins import lookup
from dutylens.operators.sieve import sparse_lookup
from dutylens.workspace import snapshot

# Ids may be duplicated or NULL, so rows are keyed by id plus a hash of the text.
DOC_KEY_COLUMNS = ("doc_id", "text_hash")

# Sort order for deduplication, where the first row is kept: ascending id, NULLs last.
DEDUP_ORDER_EXPRS = "doc_id IS NULL AS unnamed, doc_id, text_hash"


@dataclass(frozen=True)
class DocumentColumns:
    """Names of the input table's id, text and source columns. Outputs alias the id as ``doc_id``."""

    id: str = "doc_id"
    text: str = "text"
    source: str = "source"

    @property
    def doc_id(self) -> str:
        """SQL expression that selects the id as ``doc_id``."""
        return f"{quoted(self.id)} AS doc_id"

    @property
    def content(self) -> str:
        """SQL expression for the text, with NULL replaced by an empty string."""
        return f"coalesce(string({quoted(self.text)}), '')"

    @property
    def identity(self) -> tuple[str, str]:
        """SQL expressions that select the :data:`DOC_KEY_COLUMNS`."""
        return self.doc_id, f"xxhash64({self.content}) AS text_hash"


def choose_num_partitions(df: DataFrame, total_size: int, max_per_task: int) -> int:
    """Return the session's shuffle partition count, increased if a task would exceed ``max_per_task``."""
    return max(get_shuffle_partitions(df), math.ceil(total_size / max_per_task))


def deduplicate_by_group(
    docs_df: DataFrame, members_df: DataFrame, group_key: str, columns: DocumentColumns
) -> DataFrame:
    """Deduplicate ``docs_df``, keeping the first row of each group by :data:`DEDUP_ORDER_EXPRS`.

    ``members_df`` has the :data:`DOC_KEY_COLUMNS` and ``group_key`` of every row that is in a group. Only
    keys with rows to drop are joined back to the documents, so the remaining rows are not shuffled.
    """
    groups_df = aggregate(
        members_df,
        [group_key],
        senior=f"min(struct({DEDUP_ORDER_EXPRS}))",
        size="count(*)",
    )
    duplicates_df = lookup(
        members_df,
        snapshot(groups_df.filter("size > 1")),
        [group_key],
        "inner",
        weight="size",
    )
    decisions = aggregate(
        duplicates_df,
        DOC_KEY_COLUMNS,
        stays=f"bool_or(struct({DEDUP_ORDER_EXPRS}) = senior)",
        repeats="count(*)",
    )
    decisions = snapshot(
        decisions.filter("NOT stays OR repeats > 1"), repeated_seniors="count_if(stays)"
    )

    keyed_df = docs_df.selectExpr("struct(*) AS row", *columns.identity)
    joined_df = sparse_lookup(keyed_df, decisions, DOC_KEY_COLUMNS, weight="repeats")
    deduplicated_df = joined_df.filter("stays IS NULL").select("row")
    if decisions.metrics["repeated_seniors"]:
        representatives_df = aggregate(
            joined_df.filter("stays"),
            DOC_KEY_COLUMNS,
            row="min_by(row, xxhash64(string(row)))",
        )
        deduplicated_df = deduplicated_df.union(representatives_df.select("row"))
    return deduplicated_df.select("row.*")
