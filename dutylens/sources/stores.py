"""Crash-safe Parquet tables that are written incrementally in batches.

Each attempt at a batch writes to a new directory and is committed by a completion marker. Batch
writes are therefore atomic and idempotent, and no data is ever overwritten or deleted. Each batch
compacts small parts and writes a manifest of the table's current parts, so neither reads nor
writes need to replay earlier batches.
"""

from __future__ import annotations

import bisect
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Container, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from dutylens import files
from dutylens.functions.sql import aggregate, with_columns, alias_exprs, quoted

_COMPLETE = "_COMPLETE"
_MIN_PARTS_TO_COMPACT = 4


class _Part(NamedTuple):
    folder: str
    slice: int
    size_bytes: int


def get_or_build(
    spark: SparkSession, parent_dir: str, build: Callable[[str], None]
) -> str:
    """Return the directory of a completed build, running ``build`` in a new directory if none exists."""
    if path := _find_completed_build(spark, parent_dir):
        return path
    path = f"{parent_dir}/{uuid.uuid4().hex}"
    build(path)
    files.write_json(spark, f"{path}/{_COMPLETE}", {})
    return path


def _find_completed_build(spark: SparkSession, parent_dir: str) -> str | None:
    return next(
        (
            f"{parent_dir}/{name}"
            for name in files.list_dirs_with_marker(spark, parent_dir, _COMPLETE)
        ),
        None,
    )


class AppendTable:
    """An append-only table made up of batches numbered consecutively from 0.

    ``sliced_by`` is an integer SQL expression to partition by, such as a row's day. Reads can be
    pruned to specific partitions (slices).
    """

    _LARGEST_MERGED = 2**30

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        sliced_by: str = "0",
    ) -> None:
        self.spark = spark
        self.path = path
        self._sliced_by = sliced_by
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def next_batch(self) -> int:
        """Return the batch ID that follows the last committed batch."""
        upper_bound = 0
        while self._folder(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect.bisect_left(
            range(upper_bound), True, key=lambda batch_id: not self._folder(batch_id)
        )

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as batch ``batch_id`` unless it is already committed, and return the stored batch."""
        cast_exprs = {
            f.name: f"CAST({quoted(f.name)} AS {f.dataType.simpleString()})"
            for f in self.schema
        }

        def write_batch(batch_dir: str) -> None:
            added_parts = self._write(
                df.selectExpr(*alias_exprs(cast_exprs)), f"{batch_dir}/rows"
            )
            parts = self._parts(before=batch_id) + added_parts
            if small_parts := self._small_parts(parts):
                compacted_parts = self._write(
                    self._combined(self._scan(small_parts)),
                    f"{batch_dir}/merged",
                    rebalance=True,
                )
                parts = [
                    part for part in parts if part not in small_parts
                ] + compacted_parts
            files.write_json(
                self.spark,
                f"{batch_dir}/parts.json",
                {"added": added_parts, "all": parts},
            )

        if self._folder(batch_id):
            # A streaming query updates its state only if every batch is computed, including replayed ones.
            df.write.format("noop").mode("append").save()
        get_or_build(self.spark, f"{self.path}/batch_{batch_id}", write_batch)
        return self._scan(self._listed(batch_id, "added"))

    def read(
        self, before: int | None = None, slices: Container[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was ``before`` a batch or pruned to the partitions in ``slices``."""
        return self._combined(
            self._scan(
                [p for p in self._parts(before) if slices is None or p.slice in slices]
            )
        )

    def slices(self, before: int | None = None) -> set[int]:
        """Return the non-empty partitions, optionally as they were ``before`` a batch."""
        return {part.slice for part in self._parts(before)}

    def slices_of(self, batch_id: int) -> set[int]:
        """Return the partitions that a batch added rows to."""
        return {part.slice for part in self._listed(batch_id, "added")}

    def _combined(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple batches. Subclasses override this to aggregate or deduplicate."""
        return df

    def _folder(self, batch_id: int) -> str | None:
        return _find_completed_build(self.spark, f"{self.path}/batch_{batch_id}")

    def _listed(self, batch_id: int, manifest_key: str) -> list[_Part]:
        if batch_dir := self._folder(batch_id):
            return [
                _Part(*part)
                for part in files.read_json(self.spark, f"{batch_dir}/parts.json")[
                    manifest_key
                ]
            ]
        if batch_id >= 0:
            raise FileNotFoundError(f"Batch {batch_id} of {self.path} is missing")
        return []

    def _parts(self, before: int | None) -> list[_Part]:
        return self._listed(
            (self.next_batch() if before is None else before) - 1, "all"
        )

    def _small_parts(self, parts: Sequence[_Part]) -> list[_Part]:
        """Select the parts to compact in each partition.

        Selection starts at the first part no larger than all later ones combined, to limit write amplification.
        """
        parts_by_slice = defaultdict(list)
        small_parts = []
        for part in parts:
            if part.size_bytes < self._LARGEST_MERGED:
                parts_by_slice[part.slice].append(part)
        for candidates in parts_by_slice.values():
            while candidates and candidates[0].size_bytes > sum(
                part.size_bytes for part in candidates[1:]
            ):
                candidates.pop(0)
            small_parts += (
                candidates if len(candidates) >= _MIN_PARTS_TO_COMPACT else []
            )
        return small_parts

    def _write(self, df: DataFrame, path: str, rebalance: bool = False) -> list[_Part]:
        sliced_df = with_columns(df, _slice=f"coalesce(bigint({self._sliced_by}), 0)")
        (
            sliced_df.hint("rebalance", "_slice") if rebalance else sliced_df
        ).write.partitionBy("_slice").parquet(path)
        relative_dir = path.removeprefix(f"{self.path}/")
        dir_sizes = files.get_dir_sizes(self.spark, path)
        return [
            _Part(f"{relative_dir}/{name}", int(name.partition("=")[2]), size)
            for name, size in dir_sizes.items()
        ]

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{part.folder}" for part in parts)
        )


class RollupTable(AppendTable):
    """A table with one row per key, where each batch appends partial aggregates independently of the others.

    ``totals`` maps each non-key column to the SQL aggregate that merges its partial values.
    """

    _LARGEST_MERGED = math.inf

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        **totals: str,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys, self._totals = list(keys), totals

    def _combined(self, df: DataFrame) -> DataFrame:
        return aggregate(df, self.keys, **self._totals)

    def add(self, batch_id: int, partials_df: DataFrame) -> None:
        """Aggregate ``partials_df``, which may have multiple rows per key, and write it as batch ``batch_id``."""
        self.append(batch_id, self._combined(partials_df))


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key, where each batch stores only the changed rows."""

    _LARGEST_MERGED = math.inf

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys, self.schema = list(keys), StructType(
            [*self.schema, StructField("_batch", LongType())]
        )

    def start_from(self, get_initial_rows: Callable[[], DataFrame]) -> None:
        """Seed a new table with initial rows as batch -1. An existing table is left unchanged."""
        if not self._folder(-1) and not self._folder(0):
            self.upsert(-1, get_initial_rows())

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert ``df`` as batch ``batch_id``. Keys must be unique within ``df``."""
        self.append(batch_id, with_columns(df, _batch=f"{batch_id}L"))

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row for each key, optionally as it was ``before`` a batch.

        The large, oldest part is anti-joined with later changes to avoid aggregating it.
        """
        parts = self._parts(before)
        df = self._scan(parts[:1])
        if parts[1:]:
            changes_df = self._combined(self._scan(parts[1:]))
            join_condition = [df[key].eqNullSafe(changes_df[key]) for key in self.keys]
            df = df.join(changes_df, join_condition, "anti").union(changes_df)
        return df.drop("_batch")

    def _combined(self, df: DataFrame) -> DataFrame:
        return aggregate(df, self.keys, _row="max_by(struct(*), _batch)").select(
            "_row.*"
        )
