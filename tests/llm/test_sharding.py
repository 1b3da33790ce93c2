"""Tests that shards are balanced, have contiguous slots and do not depend on input partitioning."""

from __future__ import annotations

from collections import Counter

from dutylens.llm.sharding import assign_shards, write_shards


def test_shards_are_balanced_despite_key_skew_and_duplicate_rows(spark):
    def compute_assignments(num_partitions: int):
        df = spark.range(0, 30_000, 1, num_partitions).selectExpr(
            "IF(id % 10 = 0, 0, id) AS id"
        )
        df = df.selectExpr(
            "id",
            "nullif(IF(id % 3 = 0, 0, id % 999), 1) AS key",
            "1 + id * id % 1009 AS size",
        )
        return (
            assign_shards(df, 7, "size", ["key", "id"])
            .toArrow()
            .to_pandas()
            .sort_values(["shard", "slot"])
        )

    assignments = compute_assignments(1)
    assert (
        len(assignments) == 30_000
        and assignments.fillna(-1).values.tolist()
        == compute_assignments(5).fillna(-1).values.tolist()
    )
    assert (assignments.slot == assignments.groupby("shard").cumcount()).all()
    shard_sizes = assignments.groupby("shard")["size"].sum().reindex(range(7))
    assert ((shard_sizes - shard_sizes.mean()).abs() <= assignments["size"].max()).all()
    assert (assignments.key.fillna(-1).diff() != 0).sum() == assignments.key.nunique(
        dropna=False
    )


def test_groups_no_larger_than_largest_record_are_not_split(spark):
    df = spark.range(1001).selectExpr(
        "id", "id DIV 10 AS group", "IF(id = 1000, 10, 1) AS size"
    )
    assignments = assign_shards(df, 16, "size", ["group", "id"]).toArrow().to_pandas()
    assert assignments.groupby("group").shard.nunique().max() == 1
    assert set(assignments.groupby("shard")["size"].sum()) == {60, 70}


def test_write_shards_writes_each_edge_case_row_exactly_once(
    spark, docs, rows, tmp_path
):
    write_shards(docs, f"{tmp_path}/shards", 16)
    written_rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert Counter((*row[:3], row["size"]) for row in written_rows) == Counter(
        (*row[:3], "size") for row in rows
    )
    for shard, count in Counter(row.shard for row in written_rows).items():
        assert 0 <= shard < 16 and sorted(
            row.slot for row in written_rows if row.shard == shard
        ) == list(range(count))
