"""Join a wide table to one that matches few of its rows, prefiltering to avoid shuffling the rest."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutylens.functions.sql import aggregate, quoted
from dutylens.limits import get_broadcast_threshold
from dutylens.operators.joins import ONE_ROW_PER_KEY, fits_broadcast, lookup
from dutylens.workspace import MaterializedTable, snapshot

log = logging.getLogger(__name__)

_IDS_PER_SHARD = 1_000_000
_SHARDS_PER_TASK = 16

# With three bits set per id, the Bloom filter has a false positive rate of about 1%.
_IDS_PER_WORD = 4
_BYTES_PER_WORD = 24


def sparse_lookup(
    rows: DataFrame,
    table: MaterializedTable,
    ids: Sequence[str],
    how: str = "left",
    weight: str | None = None,
) -> DataFrame:
    """Perform a ``left`` or ``inner`` :func:`lookup` while shuffling very few unmatched rows."""
    if how == "inner" and weight == ONE_ROW_PER_KEY and not fits_broadcast(table):
        num_words = math.ceil(table.rows / _IDS_PER_WORD)
        if num_words * _BYTES_PER_WORD <= get_broadcast_threshold(rows):
            return lookup(
                _apply_bloom_filter(rows, table.df, ids, num_words),
                table,
                ids,
                how,
                weight,
            )
    id_filter = None if fits_broadcast(table) else sieve(rows, table, ids)
    if id_filter is None:
        return lookup(rows, table, ids, how, weight)
    joined_df = lookup(rows.filter(id_filter), table, ids, how, weight)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(rows.filter(~id_filter), allowMissingColumns=True)
    )


def prefilter_by_ids(
    rows: DataFrame,
    table: MaterializedTable,
    ids: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Keep rows whose ``ids`` are in ``table``, with rare false positives. Avoids a shuffle if :func:`sieve` applies."""
    id_filter = None if fits_broadcast(table) else sieve(rows, table, ids)
    return (
        lookup(rows, table, ids, "semi", weight)
        if id_filter is None
        else rows.filter(id_filter)
    )


def sieve(
    rows: DataFrame, table: MaterializedTable, ids: Sequence[str]
) -> Column | None:
    """Build a filter condition matching all rows whose ``ids`` are in ``table``, with rare false positives.

    The id hashes are stored in shards, range-partitioned by the first id column. Each task reads only
    the shards that cover its rows: one or two when ids follow load order. Returns None if tasks would
    need too many shards, or if PyArrow cannot read the shared directory.
    """
    range_key = F.expr(quoted(ids[0]))
    id_hash = F.xxhash64(*map(quoted, ids))
    keys_df = table.df.select(range_key.alias("lead"), id_hash.alias("digest")).dropna()
    shards_df = snapshot(
        keys_df.repartitionByRange(math.ceil(table.rows / _IDS_PER_SHARD), "lead"),
        sidecar=True,
    ).df
    shard_index = aggregate(
        shards_df.selectExpr("lead", "input_file_name() AS uri"),
        ["uri"],
        last="max(lead)",
    ).toArrow()
    uris, upper_bounds = (
        column.to_numpy() for column in shard_index.sort_by("last").columns
    )
    shard_cache: dict[int, np.ndarray] = {}

    def get_shard_ids(range_keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                upper_bounds[:-1],
                range_keys.fill_null(upper_bounds[0]).to_numpy(zero_copy_only=False),
            )
        )

    def might_contain(range_keys: pa.Array, id_hashes: pa.Array) -> pa.Array:
        shard_ids = get_shard_ids(range_keys).to_numpy()
        mask = range_keys.is_null().to_numpy(zero_copy_only=False)
        for shard in np.unique(shard_ids):
            if shard not in shard_cache:
                if len(shard_cache) == _SHARDS_PER_TASK:
                    del shard_cache[next(iter(shard_cache))]
                shard_cache[shard] = np.sort(
                    pq.ParquetFile(uris[shard]).read(["digest"])["digest"].to_numpy()
                )
            probe_hashes = id_hashes.to_numpy()[shard_ids == shard]
            mask[shard_ids == shard] |= (
                shard_cache[shard].take(
                    np.searchsorted(shard_cache[shard], probe_hashes), mode="clip"
                )
                == probe_hashes
            )
        return pa.array(mask)

    if not len(uris) or not _is_readable(uris[0]):
        return None
    if len(uris) > _SHARDS_PER_TASK:
        shard_reads_df = rows.select(
            F.spark_partition_id().alias("task"),
            F.arrow_udf(get_shard_ids, "long")(range_key),
        ).distinct()
        if shard_reads_df.selectExpr(
            f"count(*) > {_SHARDS_PER_TASK} * count(DISTINCT task)"
        ).first()[0]:
            return None
    return F.arrow_udf(might_contain, "boolean")(range_key, id_hash)


def _apply_bloom_filter(
    rows: DataFrame, table: DataFrame, ids: Sequence[str], num_words: int
) -> DataFrame:
    """Return the rows that pass a broadcast Bloom filter of the table's ``ids``.

    Unlike :func:`sieve`, this drops non-matching rows at the scan, without buffering them for a Python UDF.
    It is best suited to unique ids, because a false positive lets through every row with that id.
    """
    id_hash = f"xxhash64({', '.join(map(quoted, ids))})"
    word_index = f"shiftrightunsigned({id_hash}, 18) % {num_words}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({id_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = aggregate(
        table.selectExpr(f"{word_index} AS _word", f"{bitmask} AS _bits"),
        ["_word"],
        _bits="bit_or(_bits)",
    )
    return rows.join(
        F.broadcast(bloom_df),
        F.expr(f"{word_index} = _word AND (_bits | {bitmask}) = _bits"),
        "semi",
    )


def _is_readable(uri: str) -> bool:
    try:
        pq.read_schema(uri)
    except (OSError, pa.ArrowException) as error:
        log.warning(
            "PyArrow cannot read the shared folder, so all rows are shuffled: %s", error
        )
        return False
    return True
