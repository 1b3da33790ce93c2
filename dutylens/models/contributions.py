"""Per-feature contributions to the price model's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dutylens.functions.sql import with_columns, quoted, records, text
from dutylens.models.boosting import BoostedTrees
from dutylens.models.imputation import filled
from dutylens.models.least_squares import LinearModel
from dutylens.models.price_model import EXPECTED, PriceModel
from dutylens.workspace import snapshot

BASELINE = "baseline"


def compute_feature_contributions(df: DataFrame, model: PriceModel) -> DataFrame:
    """Return one row per input row and feature, with the imputed value and its contribution to the prediction.

    An extra 'baseline' row holds the model's base value, so a declaration's contributions sum to
    its ``expected_log_price``. Only ``BoostedTrees`` and ``LinearModel`` are explained; any other
    model produces just the baseline row.
    """
    predicted_df = model.with_residuals(df)
    if isinstance(model.regressor, BoostedTrees) and not df.isStreaming:
        # Materialize first: a task that both predicts and explains would hold two Python workers.
        predicted_df = snapshot(predicted_df).df
    explained_df = with_columns(predicted_df, _shares="array(0D)")
    features = []
    if isinstance(model.regressor, BoostedTrees | LinearModel):
        explained_df = model.regressor.explain(
            model.imputation.apply(explained_df), "_shares"
        )
        features = model.imputation.features
    baseline_record = {
        "feature": text(BASELINE),
        "feature_value": "string(NULL)",
        "contribution": f"{EXPECTED} - aggregate(_shares, 0D, (total, share) -> total + share)",
    }
    feature_records = [
        {
            "feature": text(name),
            "feature_value": f"string({quoted(filled(name))})",
            "contribution": f"_shares[{index}]",
        }
        for index, name in enumerate(features)
    ]
    return explained_df.selectExpr(
        "*", records([baseline_record, *feature_records])
    ).drop("_shares", *map(filled, features))
