"""Mix sources to target weights using capped water-filling.

A word budget is allocated to the sources by weight. A source whose allocation exceeds ``max_epochs``
epochs is capped, and the excess is redistributed to the others until no source exceeds its cap.
Each document is then repeated for as many full epochs as its source's target allows. The remainder
is filled by sampling documents once more in a seeded random order.

The sampling plan has one row per source, so per-document repeat counts can be derived without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutylens.functions.sql import (
    aggregate,
    with_columns,
    double,
    double_array_literal,
    quoted,
)
from dutylens.llm.documents import DocumentColumns
from dutylens.operators.joins import ONE_ROW_PER_KEY, lookup
from dutylens.operators.ordering import with_row_number, with_running_totals
from dutylens.workspace import MaterializedTable, job, snapshot

_NUM_COPIES_EXPR = "epochs + IF(draw <= last_draw, 1, 0)"


@dataclass(frozen=True)
class MixSettings:
    """Source mixing settings. ``budget`` is the size of the mix as a multiple of the corpus size."""

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 42


def assign_cyclic_weights(
    docs: DataFrame,
    weight_cycle: Sequence[float],
    columns: DocumentColumns = DocumentColumns(),
) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin to sources sorted by code point, NULL last."""
    sources = docs.selectExpr(f"string({quoted(columns.source)}) AS source").distinct()
    numbered = with_row_number(snapshot(sources).df, [], [F.asc_nulls_last("source")])
    return numbered.selectExpr(
        "source",
        f"{double_array_literal(weight_cycle)}[int((position - 1) % {len(weight_cycle)})] AS weight",
    )


@job
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    columns: DocumentColumns = DocumentColumns(),
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, source, copies`` for each input row.

    Sizes are word counts, and ``taken`` is ``copies * size``. ``weights`` has columns ``source`` and
    ``weight``; sources that are missing from it or have no words are not sampled. Each source's sampled
    word count is within half a document of its target. If every source is capped, the mix is under budget.

    NULL is treated as a regular source, NULL text has zero words, and long texts are counted in full.
    Rows with the same id and text are sampled as one document. Other columns are ignored, and empty
    input produces an empty result. The result depends on the seed but not on the partitioning.
    """
    word_counts = _snapshot_word_counts(docs, columns, settings)
    planned = lookup(
        word_counts,
        _build_sampling_plan(word_counts, weights, settings),
        ["source"],
        weight="documents",
    )
    planned = with_columns(planned, copies=_NUM_COPIES_EXPR)
    return planned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


@job
def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    columns: DocumentColumns = DocumentColumns(),
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Repeat each row of ``docs`` as many times as :func:`plan_mix` specifies, with all columns unchanged."""
    sampling_plan = _build_sampling_plan(
        _snapshot_word_counts(docs, columns, settings), weights, settings
    )
    rows = docs.selectExpr(
        "struct(*) AS row", *_source_and_draw_exprs(columns, settings)
    )
    planned = lookup(rows, sampling_plan, ["source"], weight="documents")
    return planned.selectExpr(
        "row", f"explode(array_repeat(0, int({_NUM_COPIES_EXPR})))"
    ).select("row.*")


def _source_and_draw_exprs(
    columns: DocumentColumns, settings: MixSettings
) -> list[str]:
    draw_expr = (
        f"xxhash64({int(settings.seed)}L, {quoted(columns.id)}, {columns.content})"
    )
    return [f"string({quoted(columns.source)}) AS source", f"{draw_expr} AS draw"]


def _snapshot_word_counts(
    docs: DataFrame, columns: DocumentColumns, settings: MixSettings
) -> DataFrame:
    word_count_expr = rf"bigint(regexp_count({columns.content}, r'[^ \t-\r]+')) AS size"
    return snapshot(
        docs.selectExpr(
            columns.doc_id, word_count_expr, *_source_and_draw_exprs(columns, settings)
        )
    ).df


def _build_sampling_plan(
    word_counts: DataFrame, weights: DataFrame, settings: MixSettings
) -> MaterializedTable:
    """Compute each source's target, number of full ``epochs`` and ``last_draw`` cutoff for one extra copy."""
    source_weights = snapshot(
        aggregate(weights, ["source"], weight="double(sum(weight))")
    )
    sources = aggregate(
        word_counts, ["source"], source_size="sum(size)", documents="count(*)"
    )
    sources = lookup(sources, source_weights, ["source"], weight=ONE_ROW_PER_KEY)
    sources = snapshot(
        with_columns(
            sources,
            weight="greatest(weight, 0)",
            cap=f"{int(settings.max_epochs)} * source_size",
        )
    )

    targets = with_columns(
        sources.df,
        target=f"least(cap, weight * {double(_solve_water_filling(sources.df, settings.budget))})",
    )
    targets = with_columns(
        targets, epochs="coalesce(floor(try_divide(target, source_size)), 0)"
    )
    targets = snapshot(
        with_columns(targets, rest="target - epochs * source_size").drop(
            "weight", "cap"
        )
    )

    draws = aggregate(word_counts, ["source", "draw"], size="sum(size)")
    running_totals = with_running_totals(draws, ["source"], ["draw"], filled="size")
    sampled = lookup(running_totals, targets, ["source"], weight="documents").filter(
        "filled - size / 2 < rest"
    )
    cutoffs = snapshot(aggregate(sampled, ["source"], last_draw="max(draw)"))
    return snapshot(lookup(targets.df, cutoffs, ["source"], weight=ONE_ROW_PER_KEY))


def _solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Return the words per unit of weight for uncapped sources. Each iteration raises this level, capping more sources."""
    level = 0.0
    while True:
        is_capped = f"weight * {double(level)} >= cap"
        remaining_budget = (
            f"{double(budget)} * sum(source_size) - sum(IF({is_capped}, cap, 0))"
        )
        next_level = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(IF({is_capped}, 0, weight)))"
        ).first()[0]
        # Compare with a tolerance because floating-point sums vary slightly between runs.
        if next_level is None or next_level <= level * (1 + 1e-12):
            return level
        level = next_level
