"""Gradient-boosted regression trees as a Spark job.

Spark ML's ``GBTRegressor`` stores one-hot features densely for every row and runs one job per tree
level: 1,800 passes over thousands of columns for the default model. This job needs one pass over
the table and 56 over a compact copy of it.

1. Rows are binned and packed into blocks. Each tree is subsampled at row level. All other work is
   done once per distinct feature vector, and once per peer group for the features it shares. Where
   many rows have identical features, only the sums of each tree's sample are stored.
2. In each pass, every task aggregates its blocks into sparse histograms. These are shuffled by tree
   and node, and the reducers choose the splits.
3. Trees are pipelined: a pass starts a few trees and grows the unfinished ones by one level. A tree
   chooses its splits on the residuals of all trees ahead of it in the pipeline, finished or not.
4. A tree's last pass counts the rows that its leaves share with those of the trees finishing in the
   same pass. These counts let its leaves be fitted to the exact residuals of all earlier trees.
5. Every few passes the blocks are rematerialized with the finished trees' predictions applied, so a
   late pass costs no more than an early one. Samples are stored in separate columns, so a pass reads
   only those of the trees it grows.

Tasks are stateless between passes, so any of them can be retried on any executor.
"""

from __future__ import annotations

import gc
import math
import pickle
import sys
from collections import ChainMap, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType

from dutylens import files
from dutylens.config import ModelSettings
from dutylens.functions.sql import alias_exprs, quoted
from dutylens.limits import batches_of, task_count
from dutylens.models import trees
from dutylens.models.trees import (
    CODE_BITS,
    NODE_SHIFT,
    TrainingBlock,
    Cells,
    Forest,
    round_to_grain,
)
from dutylens.operators.histograms import Histogram, log_bin_expr
from dutylens.workspace import scratch_scope, snapshot

# Pickle task code by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(trees)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Trees that start in the same pass choose their splits independently. As long as their learning rates
# sum to at most this value, the effect on the model is comparable to changing the seed.
_RATE_PER_PASS = 0.3

_ROWS_PER_BLOCK = 200_000
_BYTES_PER_BATCH = 2**20
_HISTOGRAMS_PER_MERGE = 4
_ENTRIES_PER_TASK = 4_000_000
_TREES_PER_SETTLEMENT = 48
_TREES_PER_COLUMN = 12

_ARRAYS = ("feature", "value", "leaf_value", "leaf_rows")
_HISTOGRAM_SCHEMA = "reducer long, tree long, keys binary, sums binary"

_TreeHistogram = tuple[int, np.ndarray, np.ndarray]
_Batch = TypeVar("_Batch", pa.RecordBatch, pa.Array)


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model: the bin edges of its numeric features, its categorical columns and its trees."""

    edges: Mapping[str, Sequence[float]]
    categories: Sequence[str]
    forest: Forest

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction column. Features must not be NULL; an unseen category matches no split."""
        return df.withColumn(output_col, self._per_row(Cells.output, DoubleType()))

    def explain(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array of each feature's contribution to the prediction, numeric features first.

        At each split on a row's decision path, the change in expected value is attributed to the split feature.
        """
        return df.withColumn(
            output_col, self._per_row(Cells.contributions, ArrayType(DoubleType()))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to the directory ``path``."""
        arrays = {name: getattr(self.forest, name).tolist() for name in _ARRAYS}
        payload = {
            "edges": self.edges,
            "categories": self.categories,
            "base": self.forest.base,
        }
        files.write_json(spark, f"{path}/trees.json", payload | arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        """Read a model written by :meth:`save`."""
        payload = files.read_json(spark, f"{path}/trees.json")
        num_trees, num_leaves = np.shape(payload["feature"])
        forest = Forest(
            num_trees,
            num_leaves.bit_length() - 1,
            len(payload["edges"]),
            payload["base"],
        )
        for name in _ARRAYS:
            getattr(forest, name)[:] = payload[name]
        return cls(payload["edges"], payload["categories"], forest)

    def _per_row(
        self, compute_fn: Callable[[Cells, Forest], np.ndarray], kind: DataType
    ) -> Column:
        """Apply ``compute_fn`` in an Arrow UDF, combining batches because small ones have few rows to deduplicate."""
        forest = self.forest
        edges = list(self.edges.values())

        def evaluate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch_group in _group_batches(batches, _ROWS_PER_BLOCK):
                result = trees.map_cells_to_rows(
                    compute_fn,
                    forest,
                    _encode(edges, _columns(pa.concat_arrays(batch_group))),
                )
                if result.ndim == 1:
                    yield pa.array(result)
                else:
                    yield pa.ListArray.from_arrays(
                        np.arange(len(result) + 1) * result.shape[1], result.ravel()
                    )

        return F.arrow_udf(evaluate_batches, kind)(_to_array_column(self._inputs()))

    def _inputs(self) -> list[Column]:
        return [
            F.expr(sql)
            for sql in (
                *map(quoted, self.edges),
                *map(_category_hash_expr, self.categories),
            )
        ]


def fit_boosted_trees(
    df: DataFrame,
    histograms: Mapping[str, Histogram],
    categories: Sequence[str],
    target: str,
    rows: int,
    settings: ModelSettings,
    ids: Sequence[str],
) -> BoostedTrees:
    """Fit boosted trees on ``df``, using ``categories`` and the numeric features in ``histograms``.

    ``rows`` is the row count of ``df``. The ``ids`` columns identify a row and determine which trees sample it.
    """
    edges = {
        name: _get_bin_edges(histogram, settings.bins)
        for name, histogram in histograms.items()
    }
    options = asdict(settings)
    code_exprs = {
        f"_code_{index}": _category_hash_expr(name)
        for index, name in enumerate(categories)
    }
    row_hash_expr = f"xxhash64({', '.join(map(quoted, ids))}) AS _identity"
    columns = (
        alias_exprs({"_target": f"double({quoted(target)})"})
        + list(map(quoted, edges))
        + alias_exprs(code_exprs)
    )
    projected_df = df.selectExpr(
        row_hash_expr, *columns, f"{_place(categories, list(edges))} AS _place"
    )
    num_tasks = task_count(df, rows)
    sorted_df = projected_df.repartitionByRange(
        num_tasks, "_place", "_identity"
    ).sortWithinPartitions("_place")
    array_col = _to_array_column(
        F.expr(quoted(name)) for name in ("_target", *edges, *code_exprs)
    ).alias("_numbers")
    schema = ", ".join(
        [
            *(f"{name} binary" for name in _block_columns(range(settings.trees))),
            "targets double",
        ]
    )
    packed_df = sorted_df.select("_identity", array_col).mapInArrow(
        partial(_pack_blocks, list(edges.values()), options), schema
    )

    with scratch_scope() as snapshots, batches_of(df, _BYTES_PER_BATCH):
        blocks_df, num_applied = snapshot(packed_df, bulky=True).df, 0
        (target_sum,) = blocks_df.selectExpr("sum(targets)").first()
        forest = Forest(
            settings.trees,
            settings.depth,
            len(edges),
            round_to_grain(target_sum / rows),
        )
        for levels in _schedule_passes(settings):
            if min(levels) - num_applied >= _TREES_PER_SETTLEMENT:
                num_applied = min(levels)
                pruned_df = blocks_df.selectExpr(
                    *_block_columns(range(num_applied, settings.trees))
                )
                blocks_df = snapshot(
                    pruned_df.mapInArrow(
                        partial(_apply_finished_trees, forest, num_applied),
                        pruned_df.schema,
                    ),
                    bulky=True,
                ).df
                snapshots.pop(0).remove()
            active_df = blocks_df.selectExpr(*_block_columns(levels))
            histograms_df = active_df.mapInArrow(
                partial(_build_partition_histograms, forest, levels, num_tasks),
                _HISTOGRAM_SCHEMA,
            )
            shuffled_df = (
                histograms_df.repartitionById(num_tasks, F.expr("int(reducer)"))
                if num_tasks > 1
                else histograms_df.coalesce(1)
            )
            splits_df = shuffled_df.mapInArrow(
                partial(_choose_splits, forest.binned, levels, options),
                _HISTOGRAM_SCHEMA,
            )
            for tree, keys, sums in _merge_histogram_stream(
                map(_histogram_from_row, splits_df.collect())
            ):
                update_tree = (
                    forest.finish if levels[tree] == settings.depth else forest.deepen
                )
                update_tree(
                    tree, keys, sums, settings.learning_rate, settings.leaf_penalty
                )
    return BoostedTrees(edges, list(categories), forest)


def _place(categories: Sequence[str], numeric: Sequence[str]) -> str:
    """Build a sort key that clusters rows with similar features. A single integer lets Spark use radix sort."""
    parts = [
        f"xxhash64({', '.join(map(quoted, names))})"
        for names in (categories[:1], categories[1:])
        if names
    ]
    parts += [
        f"try_cast({log_bin_expr(quoted(name))} AS BIGINT)" for name in numeric[:1]
    ]
    return " | ".join(
        f"shiftleft({part} & {2**20 - 1}, {40 - 20 * index})"
        for index, part in enumerate(parts)
    )


def _category_hash_expr(category: str) -> str:
    return f"shiftrightunsigned(xxhash64({quoted(category)}), {64 - CODE_BITS})"


def _get_bin_edges(histogram: Histogram, max_bins: int) -> list[float]:
    if len(histogram.count) > max_bins:
        histogram = histogram.coarsened(histogram.total / max_bins)
    return histogram.low[1:].tolist()


def _to_array_column(columns: Iterable[Column]) -> Column:
    """Pack numeric columns into one array of doubles.

    Spark checks the size of every column in an Arrow batch after each row, so one array is faster than many columns.
    """
    return F.array(*(column.cast("double") for column in columns))


def _columns(packed: pa.ListArray) -> np.ndarray:
    """Unpack the output of :func:`_to_array_column`. Category hashes are small enough to be exact as doubles."""
    return np.asarray(packed.flatten()).reshape(len(packed), -1).T


def _encode(
    edges: Sequence[Sequence[float]], columns: Iterable[np.ndarray | pa.Array]
) -> np.ndarray:
    arrays = list(map(np.asarray, columns))
    bins = [
        np.searchsorted(feature_edges, values, side="right")
        for feature_edges, values in zip(edges, arrays)
    ]
    return np.stack([*bins, *arrays[len(edges) :]], dtype=np.int64, casting="unsafe")


def _schedule_passes(settings: ModelSettings) -> Iterator[dict[int, int]]:
    """For each pass, yield a mapping from each active tree to its current level."""
    trees_per_pass = max(1, math.floor(_RATE_PER_PASS / settings.learning_rate + 1e-9))
    for pass_index in range(
        math.ceil(settings.trees / trees_per_pass) + settings.depth
    ):
        levels = {
            tree: pass_index - tree // trees_per_pass for tree in range(settings.trees)
        }
        yield {
            tree: level
            for tree, level in levels.items()
            if 0 <= level <= settings.depth
        }


def _group_batches(batches: Iterator[_Batch], rows: int) -> Iterator[list[_Batch]]:
    """Group batches into lists of at least ``rows`` rows. The last list may be smaller."""
    for first_batch in filter(len, batches):
        batch_group = [first_batch]
        while (
            sum(map(len, batch_group)) < rows
            and (batch := next(batches, None)) is not None
        ):
            batch_group.append(batch)
        yield batch_group


def _pack_blocks(
    edges: Sequence[Sequence[float]],
    options: Mapping[str, Any],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch_group in _group_batches(batches, _ROWS_PER_BLOCK):
        row_hashes, packed = pa.concat_batches(batch_group).columns
        targets, *columns = _columns(packed)
        rounded_targets = round_to_grain(targets)
        sampling_args = (options["trees"], options["seed"], options["row_share"])
        block = TrainingBlock.of(
            row_hashes.to_numpy(),
            rounded_targets,
            _encode(edges, columns),
            len(edges),
            *sampling_args,
        )
        samples = {
            name: [pickle.dumps({tree: block.left_out[tree] for tree in tree_ids})]
            for name, tree_ids in groupby(block.left_out, _sample_column)
        }
        yield pa.record_batch(
            {
                "block": [_serialise_without_samples(block)],
                **samples,
                "targets": [rounded_targets.sum()],
            }
        )


def _sample_column(tree: int) -> str:
    return f"samples_{tree // _TREES_PER_COLUMN}"


def _block_columns(tree_ids: Iterable[int]) -> list[str]:
    """Return the names of the block column and the sample columns for ``tree_ids``."""
    return ["block", *dict.fromkeys(map(_sample_column, tree_ids))]


def _serialise_without_samples(block: TrainingBlock) -> bytes:
    return pickle.dumps(
        {name: value for name, value in vars(block).items() if name != "left_out"}
    )


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[TrainingBlock]:
    for batch in batches:
        for row in zip(*batch.columns):
            fields, *samples = (pickle.loads(pickled.as_buffer()) for pickled in row)
            yield TrainingBlock(**fields, left_out=ChainMap(*samples))


def _apply_finished_trees(
    forest: Forest, finished: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = [
            _serialise_without_samples(block.after(forest, finished))
            for block in _unpack([batch.select(["block"])])
        ]
        yield batch.set_column(0, "block", pa.array(blocks, batch["block"].type))


def _freeze_gc() -> None:
    """Exclude existing objects from garbage collection.

    Spark runs the collector after every task, and scanning the imported modules takes longer than a short task.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def _histogram_to_batch(
    reducer: int, tree: int, keys: np.ndarray, sums: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "reducer": [reducer],
            "tree": [tree],
            "keys": [keys.tobytes()],
            "sums": [sums.tobytes()],
        }
    )


def _histogram_from_row(row: Mapping[str, Any]) -> _TreeHistogram:
    keys = np.frombuffer(row["keys"], np.int64)
    sums = np.frombuffer(row["sums"], complex)
    return (
        row["tree"],
        keys,
        sums if len(sums) == len(keys) else sums.reshape(len(keys), -1),
    )


def _merge_histogram_stream(
    histograms: Iterable[_TreeHistogram], max_entries: float = math.inf
) -> Iterator[_TreeHistogram]:
    """Merge histograms by tree, flushing in tree order at the end and whenever the buffer exceeds ``max_entries``."""
    buffered, entry_counts = defaultdict(list), {}

    def flush() -> Iterator[_TreeHistogram]:
        entry_counts.clear()
        return (
            (tree, *trees.merge_histograms(buffered.pop(tree)))
            for tree in sorted(buffered)
        )

    for tree, keys, sums in histograms:
        if len(keys):
            buffered[tree].append((keys, sums))
            if len(buffered[tree]) > _HISTOGRAMS_PER_MERGE:
                buffered[tree] = [trees.merge_histograms(buffered[tree])]
            entry_counts[tree] = sum(len(part[0]) for part in buffered[tree])
            if sum(entry_counts.values()) > max_entries:
                yield from flush()
    yield from flush()


def _build_partition_histograms(
    forest: Forest,
    levels: Mapping[int, int],
    reducers: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build one partition's histograms. If reducers outnumber active trees, each tree is sharded by node."""
    _freeze_gc()
    histograms = (
        histogram
        for block in _unpack(batches)
        for histogram in block.histograms(forest, levels)
    )
    shards_per_tree = math.ceil(reducers / len(levels))
    for tree, keys, sums in _merge_histogram_stream(histograms, _ENTRIES_PER_TASK):
        shard_ids = (keys >> NODE_SHIFT) % shards_per_tree
        for shard in np.flatnonzero(np.bincount(shard_ids)):
            yield _histogram_to_batch(
                tree * shards_per_tree + shard,
                tree,
                keys[shard_ids == shard],
                sums[shard_ids == shard],
            )


def _choose_splits(
    binned: int,
    levels: Mapping[int, int],
    options: Mapping[str, Any],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the best split for each node. A tree in its last pass has a small histogram, which is emitted in full."""
    _freeze_gc()
    for tree, keys, sums in _merge_histogram_stream(
        _histogram_from_row(row) for batch in batches for row in batch.to_pylist()
    ):
        if levels[tree] < options["depth"]:
            feature_ids = trees.get_split_feature_ids(keys, binned)
            feature_mask = trees.chosen(
                feature_ids, (options["seed"], tree, 1), options["feature_share"]
            )
            keys, sums = trees.find_best_splits(
                keys, sums, feature_mask, binned, options["leaf_penalty"]
            )
        yield _histogram_to_batch(0, tree, keys, sums)
