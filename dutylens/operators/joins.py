"""Skew-aware join against a lookup table of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutylens.functions.sql import aggregate, with_columns, quoted
from dutylens.limits import (
    get_broadcast_threshold,
    get_group_limit,
    get_shuffle_partitions,
)
from dutylens.workspace import MaterializedTable

# Pass as ``weight`` when the join keys are unique on the left side, to skip hot key detection.
ONE_ROW_PER_KEY = "1"

# Expected sample count, during hot key detection, of a key with as many rows as the group limit.
_PROBE_HITS = 100


def fits_broadcast(table: MaterializedTable) -> bool:
    """Return whether the table's measured size is within the broadcast threshold."""
    return table.size_bytes <= get_broadcast_threshold(table.df)


def lookup(
    rows: DataFrame,
    table: MaterializedTable,
    keys: Sequence[str],
    how: str = "left",
    weight: str | None = None,
) -> DataFrame:
    """Join ``table`` to ``rows`` on ``keys`` using null-safe equality.

    A table within the broadcast threshold is broadcast. Otherwise both sides are shuffled, and hot
    keys are salted across all tasks. Hot keys are identified from ``weight``, a SQL expression on
    ``table`` for each key's row count, or else by sampling ``rows``. ``how`` is one of
    ``left``, ``inner``, ``semi`` and ``anti``.
    """
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    lookup_df = table.df.withColumnsRenamed(aliases)
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    if fits_broadcast(table):
        lookup_df = F.broadcast(lookup_df)
    elif weight != ONE_ROW_PER_KEY and (
        hot_key_hashes := _find_hot_keys(rows, table, keys, weight)
    ):
        num_salts = get_shuffle_partitions(rows)
        row_salt = f"IF({_key_hash_expr(keys)} IN ({hot_key_hashes}), spark_partition_id() % {num_salts}, 0)"
        max_salt = f"IF({_key_hash_expr(list(aliases.values()))} IN ({hot_key_hashes}), {num_salts - 1}, 0)"
        rows = with_columns(rows, _salt=row_salt)
        lookup_df = with_columns(
            lookup_df, _key_salt=f"explode(sequence(0, {max_salt}))"
        )
        condition += " AND _salt = _key_salt"
    return rows.join(lookup_df, F.expr(condition), how).drop(
        *aliases.values(), "_salt", "_key_salt"
    )


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'string({quoted(key)})' for key in keys)})"


def _find_hot_keys(
    rows: DataFrame, table: MaterializedTable, keys: Sequence[str], weight: str | None
) -> str:
    """Return the hottest keys' hashes as a SQL list. Keys past the cutoff cannot exceed an average partition's size."""
    group_limit = get_group_limit(rows)
    if weight:
        weights = table.df.selectExpr(
            f"{_key_hash_expr(keys)} AS key", f"{weight} AS weight"
        )
    else:
        fraction = min(1.0, _PROBE_HITS / group_limit)
        sampled_keys = rows.selectExpr(f"{_key_hash_expr(keys)} AS key").sample(
            fraction, seed=0
        )
        weights = aggregate(sampled_keys, ["key"], weight=f"count(*) / {fraction!r}D")
    hot_keys = weights.filter(f"weight > {group_limit}").orderBy(F.desc("weight"))
    return ", ".join(
        f"{row.key}L" for row in hot_keys.take(get_shuffle_partitions(rows))
    )
