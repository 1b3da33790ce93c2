"""Test joining a wide table back to flagged rows that exceed the broadcast threshold."""

from __future__ import annotations

from collections import Counter

from dutylens.limits import BROADCAST_BYTES_KEY
from dutylens.operators import sieve
from dutylens.operators.joins import ONE_ROW_PER_KEY
from dutylens.workspace import snapshot


def test_prefilter_drops_unflagged_rows_without_python_udfs_or_false_negatives(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, "10000")
    source_df = session.range(20_000).selectExpr(
        "nullif(id * 7 % 20000, 0) AS id", "'a' AS part"
    )
    flagged_df = snapshot(
        session.range(0, 20_000, 20).selectExpr(
            "nullif(id, 0) AS id", "'a' AS part", "id + 1 AS mark"
        )
    )
    join_input_counts = []
    original_lookup = sieve.lookup
    monkeypatch.setattr(
        sieve,
        "lookup",
        lambda df, *args: join_input_counts.append(df.count())
        or original_lookup(df, *args),
    )
    joined_df = sieve.sparse_lookup(
        source_df, flagged_df, ["id", "part"], "inner", ONE_ROW_PER_KEY
    )
    assert "Python" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert join_input_counts[0] < 1000 + 0.02 * 19_000
    assert Counter(map(tuple, joined_df.collect())) == Counter(
        (n or None, "a", n + 1) for n in range(0, 20_000, 20)
    )
