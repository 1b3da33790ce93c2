"""Test how many Python workers are needed to compute feature contributions."""

from __future__ import annotations

from dutylens.models.boosting import BoostedTrees
from dutylens.models.contributions import compute_feature_contributions
from dutylens.models.imputation import Imputation, filled
from dutylens.models.price_model import PriceModel
from dutylens.models.trees import Forest


def test_feature_contributions_use_one_python_worker_per_task(spark):
    forest = Forest(1, 1, 1, 2.0)
    forest.feature[0, 1], forest.leaf_value[0], forest.leaf_rows[0] = 0, (-1, 1), 5
    regressor = BoostedTrees({filled("net_mass"): [1]}, [], forest)
    model = PriceModel("boosted", Imputation({"net_mass": 1.0}, {}), regressor)
    contributions_df = compute_feature_contributions(
        spark.range(2).selectExpr("id AS net_mass", "1D AS log_price_per_kg"), model
    )
    assert (
        contributions_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    contributions = sorted(
        map(
            tuple,
            contributions_df.select("net_mass", "feature", "contribution").collect(),
        )
    )
    assert contributions == [
        (0, "baseline", 2),
        (0, "net_mass", -1),
        (1, "baseline", 2),
        (1, "net_mass", 1),
    ]
