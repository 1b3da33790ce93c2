"""Tests for physical plan properties that results on small datasets cannot verify."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from dutylens import production, scoring
from dutylens.analysis.evidence import find_nearest_unflagged_peers
from dutylens.config import MODEL_FREE_SETTINGS
from dutylens.limits import get_group_limit
from dutylens.operators import quantiles, sieve
from dutylens.operators.feed import deduplicate_messages
from dutylens.plans import casework, risk, streams
from dutylens.plans.inputs import declarations
from dutylens.workspace import snapshot
from tests.made_up import append_parquet_files, generate_edge_case_tables
from tests.support import DataFolder, collect_column, create_dataframe


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_of(monkeypatch):
    """Provide a function that runs a job and returns the physical plan of each Parquet write, then of its result."""
    recorded_plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        recorded_plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def run_job(job, folder):
        result = job(folder.spark, folder.path)
        return [*recorded_plans, get_physical_plan(result)]

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return run_job


def test_scoring_prunes_columns_and_avoids_python_udfs(sample, plans_of):
    first_plan, *other_plans = plans_of(risk.model_free_risk, sample)
    scanned_cols = re.search(r"FileScan parquet \[(.*?)\]", first_plan)[1]
    assert re.findall(r"(\w+)#", scanned_cols) == [
        "row_id",
        "product_code",
        "origin",
        "net_mass",
        "item_price",
    ]
    assert "PushedFilters: [IsNotNull(product_code), IsNotNull(origin)]" in first_plan
    assert not re.search(
        "SinglePartition|Python|SortMergeJoin", "".join([first_plan, *other_plans])
    )


def test_ranking_input_excludes_peer_statistics(spark, monkeypatch):
    fields = (
        "id AS row_id",
        "nullif(string(id % 3), '0') AS product_code",
        "'DE' AS origin",
        "1D AS net_mass",
    )
    input_df = spark.range(31).selectExpr(*fields, "double(id) AS item_price")
    ranking_cols = []
    original_rank = scoring.with_signal_ranks
    monkeypatch.setattr(
        scoring,
        "with_signal_ranks",
        lambda df: ranking_cols.extend(df.columns) or original_rank(df),
    )
    scored_df = scoring.score(input_df, MODEL_FREE_SETTINGS).rows
    assert ranking_cols and not set(ranking_cols) & set(scoring.PEER_STATISTICS)
    assert scored_df.columns == [*input_df.columns, *scoring.SCORE_COLUMNS]
    assert collect_column(scored_df, "peer_median_price") == [
        (15, 14.5, 15.5)[row_id % 3] for row_id in range(31)
    ]


def test_no_single_partition_or_broadcast_above_size_limits(awkward, plans_of):
    plans = "".join(plans_of(casework.duty_at_risk, awkward))
    assert "_salt" in plans
    assert not re.search("SinglePartition|Broadcast|Cartesian", plans)


def test_nearest_peer_search_avoids_cross_join(sample, plans_of):
    plans = "".join(plans_of(casework.comparable_declarations, sample))
    assert re.search("WindowGroupLimit .* Partial", plans)
    assert not re.search("SinglePartition|NestedLoop|Cartesian", plans)


def test_nearest_peer_search_breaks_large_mass_ties_by_smallest_id(spark):
    masses = [
        (i * 7919 % 6000, (9 if i % 2 else 11) + i * 1e-10, i % 200 == 0)
        for i in range(6000)
    ]
    rows = [
        (row_id, "a", "b", 10 + row_id * 1e-10 if flag else mass, 1.0, flag)
        for row_id, mass, flag in masses
    ]
    schema = "row_id long, product_code string, origin string, net_mass double, price_per_kg double, flag boolean"
    actual = (
        find_nearest_unflagged_peers(create_dataframe(spark, schema, rows))
        .select("row_id", "match_rank", "other_row_id")
        .collect()
    )
    expected = []
    for row_id, _, _, mass, _, _ in sorted(row for row in rows if row[-1]):
        distances = sorted(
            (round(abs(mass - other[3]) * 1e6), other[0])
            for other in rows
            if not other[-1]
        )
        expected += [
            (row_id, rank, other_id)
            for rank, (_, other_id) in enumerate(distances[:5], 1)
        ]
    assert sorted(map(tuple, actual)) == expected


def test_export_shuffles_only_flagged_rows_even_without_broadcast(
    awkward, tmp_path, monkeypatch
):
    prefiltered_dfs = []
    original_lookup = sieve.lookup
    monkeypatch.setattr(sieve, "_IDS_PER_SHARD", 10)
    monkeypatch.setattr(
        sieve,
        "lookup",
        lambda df, *args: prefiltered_dfs.append(df) or original_lookup(df, *args),
    )
    export = production.export_flagged(
        declarations(awkward.spark, awkward.path), str(tmp_path), MODEL_FREE_SETTINGS
    )
    assert (
        "Exchange" not in get_physical_plan(prefiltered_dfs[0])
        and "goods_description" in prefiltered_dfs[0].columns
    )
    assert (
        collect_column(prefiltered_dfs[0], "row_id")
        == collect_column(export.rows, "row_id")
        == list(awkward.scored().query("flag").index)
    )


@pytest.mark.parametrize(
    ("row_id", "is_sieved"), [("id", True), ("id * 7 % 400", False)]
)
def test_sparse_lookup_prefilters_only_clustered_ids_and_preserves_results(
    cramped, monkeypatch, row_id, is_sieved
):
    monkeypatch.setattr(sieve, "_IDS_PER_SHARD", 10)
    monkeypatch.setattr(sieve, "_SHARDS_PER_TASK", 2)
    df = cramped.range(0, 400, 1, 4).selectExpr(f"nullif({row_id}, 0) AS id")
    lookup_table = snapshot(
        cramped.range(0, 400, 10).selectExpr("nullif(id, 0) AS id", "id + 1 AS mark")
    )
    joined_df = sieve.sparse_lookup(df, lookup_table, ["id"])
    assert ("ArrowEvalPython" in get_physical_plan(joined_df)) == is_sieved
    assert Counter(map(tuple, joined_df.collect())) == Counter(
        (n or None, None if n % 10 else n + 1) for n in range(400)
    )


@pytest.mark.parametrize(
    ("row_id", "is_shuffled"), [("id", False), ("id * 7 % 400", True)]
)
def test_prefilter_by_ids_avoids_shuffle_for_clustered_ids(
    cramped, monkeypatch, row_id, is_shuffled
):
    monkeypatch.setattr(sieve, "_IDS_PER_SHARD", 10)
    monkeypatch.setattr(sieve, "_SHARDS_PER_TASK", 2)
    df = cramped.range(0, 400, 1, 4).selectExpr(f"{row_id} AS id")
    filtered_df = sieve.prefilter_by_ids(
        df, snapshot(cramped.range(0, 400, 10)), ["id"]
    )
    assert ("Exchange" in get_physical_plan(filtered_df)) == is_shuffled
    assert collect_column(filtered_df, "id", "id") == list(range(0, 400, 10))


def test_key_skewed_only_in_feed_is_salted(cramped, tmp_path, plans_of):
    folder = DataFolder(
        cramped,
        append_parquet_files(
            tmp_path,
            {"declaration_feed": generate_edge_case_tables()["declaration_feed"]},
        ),
    )
    history = [
        generate_edge_case_tables()["declarations"][0]
        | {"product_code": "1", "origin": "2", "net_mass": "1"}
    ]
    append_parquet_files(tmp_path, {"declarations": history}, part=1)
    plans = "".join(plans_of(streams.stream_office_daily_outliers, folder))
    assert re.search(r"hashpartitioning\(.*product_code.*_salt", plans)


def test_skewed_group_collects_only_values_near_quantile(cramped, monkeypatch):
    collected_counts = []
    original_gather = quantiles._gather

    def count_and_gather(values_df, keys):
        collected_counts.append(values_df.count())
        return original_gather(values_df, keys)

    monkeypatch.setattr(quantiles, "_gather", count_and_gather)
    df = cramped.range(100_000).selectExpr("0 AS key", "1000 + id / 1e6D AS value")
    median = quantiles.compute_group_quantiles(
        df, ["key"], "value", {"median": 0.5}
    ).first()["median"]
    assert median == pytest.approx(1000.0499995, abs=1e-12)
    assert max(collected_counts) <= 2 * get_group_limit(df) + 1


def test_stream_drops_most_duplicate_messages_before_shuffle(spark, tmp_path):
    spark.range(0, 30_000, 1, 2).selectExpr(
        "IF(id < 100, id, 0) AS message_id"
    ).write.parquet(f"{tmp_path}/in")
    feed = spark.readStream.schema("message_id long").parquet(f"{tmp_path}/in")
    writer = (
        deduplicate_messages(feed).writeStream.format("noop").trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", f"{tmp_path}/checkpoint").start()
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (
        state.numRowsTotal == 100
        and state.customMetrics["numDroppedDuplicateRows"] < 10
    )
