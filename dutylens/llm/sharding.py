"""Size-balanced sharding by range partitioning on sampled splitters.

Keys are sampled in proportion to record size, and the sample quantiles split the key space into
ranges, whose exact sizes are then computed. Ranges are assigned to shards in key order. A range that
crosses a shard boundary is resampled and subdivided until it cannot be split any further.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutylens.functions.draws import uniform
from dutylens.functions.sql import aggregate, with_columns, quoted
from dutylens.llm.batches import lengths_to_offsets
from dutylens.llm.documents import DocumentColumns
from dutylens.operators.joins import lookup
from dutylens.operators.ordering import with_row_number
from dutylens.workspace import MaterializedTable, job, scratch_scope, snapshot

_RANGES_PER_BOUNDARY = 64
_SAMPLES_PER_RANGE = 4
_KEY_DIGITS = 16


@job
def assign_shards(
    rows: DataFrame, shards: int, size: str, keys: Sequence[str]
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive, zero-based ``slot`` within that shard to ``rows``.

    ``size`` and ``keys`` are SQL expressions. Records are ordered by the hash of the first key, then of
    the second, and so on. Records with the same first key form a group, which is split only if it is
    larger than the largest record and crosses a shard boundary. Regardless of the sample, each
    shard's size differs from the mean by at most the size of the largest record.

    NULL is treated as a regular key value, and a size that is NULL or below 1 counts as 1. Duplicate
    rows each get their own slot and may span shards. Some shards may be empty if there are few or
    very large records. Existing ``shard`` and ``slot`` columns are replaced, and empty input returns
    an empty result.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    key_parts = [*(f"xxhash64({key})" for key in keys), "monotonically_increasing_id()"]
    sort_key_expr = " || ".join(
        f"lpad(hex({part}), {_KEY_DIGITS}, '0')" for part in key_parts
    )
    keyed = rows.selectExpr(
        "struct(*) AS row",
        f"{sort_key_expr} AS key",
        f"greatest(bigint({size}), 1) AS size",
    )
    keyed = snapshot(
        keyed, total="coalesce(sum(size), 0)", largest="coalesce(max(size), 0)"
    )

    units_df = _add_unit_key(keyed)
    splitters, range_sizes = _compute_range_partitions(
        units_df, keyed.metrics["total"], shards
    )
    midpoints = lengths_to_offsets(range_sizes)[:-1] + range_sizes / 2
    shard_by_range = np.minimum(
        midpoints * shards // max(1, range_sizes.sum()), shards - 1
    ).astype(np.int32)
    sharded_df = with_row_number(
        units_df.withColumn(
            "shard", _lookup_by_range(splitters, shard_by_range, "int")
        ),
        ["shard"],
        ["key"],
    )
    passthrough_columns = [
        f"row.{quoted(name)}"
        for name in rows.columns
        if name.lower() not in ("shard", "slot")
    ]
    return sharded_df.selectExpr(*passthrough_columns, "shard", "position - 1 AS slot")


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    columns: DocumentColumns = DocumentColumns(),
) -> None:
    """Write the documents as Parquet to the new directory ``path``, partitioned by ``shard``.

    A document's size is its UTF-8 byte length plus one. Documents with identical text are adjacent.
    """
    with scratch_scope():
        size_expr = f"octet_length({columns.content}) + 1"
        sharded_df = assign_shards(
            docs, shards, size_expr, [columns.content, quoted(columns.id)]
        )
        sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)


def _add_unit_key(keyed: MaterializedTable) -> DataFrame:
    """Add the key of each row's indivisible ``unit``: its group, or the record itself if the group is oversized."""
    grouped_df = with_columns(keyed.df, group=f"left(key, {_KEY_DIGITS})")
    group_sizes_df = aggregate(
        grouped_df, ["group"], weight="sum(size)", members="count(*)"
    )
    oversized_groups = snapshot(
        group_sizes_df.filter(f"weight > {keyed.metrics['largest']}")
    )
    return with_columns(
        lookup(grouped_df, oversized_groups, ["group"], weight="members"),
        unit="IF(weight IS NULL, group, key)",
    )


def _compute_range_partitions(
    units_df: DataFrame, total_size: int, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted splitters and range sizes such that no splittable range crosses a shard boundary."""
    splitters = np.array([], "S1")
    range_sizes = np.array([total_size])
    is_splittable = np.array([total_size > 0])
    shard_boundaries = np.arange(1, shards) * (total_size / shards)
    while True:
        offsets = lengths_to_offsets(range_sizes)
        boundary_counts = np.searchsorted(
            shard_boundaries, offsets[1:], "left"
        ) - np.searchsorted(shard_boundaries, offsets[:-1], "right")
        subrange_counts = np.where(
            is_splittable, boundary_counts * _RANGES_PER_BOUNDARY, 0
        )
        if not subrange_counts.any():
            return splitters, range_sizes
        splitters = np.union1d(
            splitters,
            _sample_splitters(units_df, splitters, range_sizes, subrange_counts),
        )
        ranged_df = units_df.withColumn(
            "range", _lookup_by_range(splitters, np.arange(len(splitters) + 1), "long")
        )
        has_multiple_units = "min(xxhash64(unit)) < max(xxhash64(unit))"
        range_stats = aggregate(
            ranged_df, ["range"], size="sum(size)", several=has_multiple_units
        ).toArrow()
        range_sizes, is_splittable = np.zeros((2, len(splitters) + 1), np.int64)
        range_ids = range_stats["range"].to_numpy()
        range_sizes[range_ids], is_splittable[range_ids] = (
            range_stats["size"].to_numpy(),
            range_stats["several"].to_numpy(),
        )


def _sample_splitters(
    units_df: DataFrame,
    splitters: np.ndarray,
    range_sizes: np.ndarray,
    subrange_counts: np.ndarray,
) -> np.ndarray:
    """Sample keys that split each range into roughly its target number of subranges.

    The sample size scales with the number of shards, not with the input size.
    """
    sampling_rates = subrange_counts * _SAMPLES_PER_RANGE / np.maximum(range_sizes, 1)
    random_value = F.expr(uniform(["key"], len(splitters), "splitter"))
    sample = units_df.filter(
        random_value
        < F.col("size") * _lookup_by_range(splitters, sampling_rates, "double")
    ).select("unit", "size")
    sample = sample.toArrow().sort_by("unit")
    keys = sample["unit"].to_numpy().astype("S")
    # A record large enough to always be sampled is weighted by the expected sample count for its size.
    weights = np.maximum(
        sample["size"].to_numpy()
        * sampling_rates[np.searchsorted(splitters, keys, "right")],
        1,
    )
    quantiles = keys[np.diff(np.cumsum(weights) // _SAMPLES_PER_RANGE, prepend=0) > 0]
    # Add a second splitter right after each quantile to isolate a large record in its own range.
    return np.concatenate([quantiles, np.strings.add(quantiles, b"+")])


def _lookup_by_range(
    splitters: np.ndarray, values: np.ndarray, return_type: str
) -> Column:
    """Return a column with the entry of ``values`` for the range that contains each row's unit key."""

    def lookup_batch(keys: pa.Array) -> pa.Array:
        return pa.array(
            values[
                np.searchsorted(
                    splitters, keys.to_numpy(zero_copy_only=False).astype("S"), "right"
                )
            ]
        )

    return F.arrow_udf(lookup_batch, return_type)("unit")
