"""Pipeline for predicting prices of declarations outside the training set."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from dutylens import files
from dutylens.config import DEFAULT_SETTINGS, ModelSettings, Settings
from dutylens.models.price_model import PriceModel
from dutylens.operators.cleaning import CleaningResult
from dutylens.operators.peers import join_peer_stats
from dutylens.scoring import fit_with_peer_features, prepare_for_model, with_features
from dutylens.sources.stores import get_or_build
from dutylens.workspace import MaterializedTable, measure, scratch_scope

# On held-out data, fewer trees with a higher learning rate perform as well as the full model.
COMPACT_SETTINGS = Settings(model=ModelSettings(trees=40, learning_rate=0.15))


@dataclass(frozen=True)
class PricingPipeline:
    """Imputation medians, peer statistics and a price model, all fitted on the same training set."""

    medians: dict[str, float]
    peers: MaterializedTable
    model: PriceModel
    settings: Settings

    @classmethod
    def fit(
        cls, cleaned: CleaningResult, settings: Settings = COMPACT_SETTINGS
    ) -> PricingPipeline:
        """Fit the pipeline on cleaned training data."""
        _, peer_stats, model = fit_with_peer_features(cleaned.rows, settings)
        return cls(cleaned.medians, peer_stats, model, settings)

    def price(self, cleaned_df: DataFrame) -> DataFrame:
        """Add features, stored peer statistics, expected price and residual. Supports streaming input."""
        features_df = with_features(cleaned_df, self.settings)
        return self.model.with_residuals(
            join_peer_stats(features_df, self.peers, self.settings)
        )

    def save(self, path: str) -> None:
        """Save the pipeline to ``path``, which must be a new directory."""
        spark = self.peers.df.sparkSession
        self.peers.df.write.parquet(f"{path}/peers")
        self.model.save(spark, f"{path}/model")
        metadata = {
            "medians": self.medians,
            "peer_keys": self.settings.peer_keys,
            "use_dates": self.settings.model.use_dates,
        }
        files.write_json(spark, f"{path}/pricer.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PricingPipeline:
        """Load a pipeline written by :meth:`save`, without refitting."""
        metadata = files.read_json(spark, f"{path}/pricer.json")
        model_settings = replace(
            DEFAULT_SETTINGS.model, use_dates=metadata["use_dates"]
        )
        return cls(
            metadata["medians"],
            measure(spark.read.parquet(f"{path}/peers")),
            PriceModel.load(spark, f"{path}/model"),
            Settings(peer_keys=tuple(metadata["peer_keys"]), model=model_settings),
        )


def load_or_fit_pipeline(
    declarations_df: DataFrame, base_dir: str, settings: Settings = COMPACT_SETTINGS
) -> PricingPipeline:
    """Load the pipeline saved under ``base_dir``, fitting and saving it first if it does not exist."""

    def fit_and_save(path: str) -> None:
        with scratch_scope():
            PricingPipeline.fit(
                prepare_for_model(declarations_df, settings), settings
            ).save(path)

    spark = declarations_df.sparkSession
    return PricingPipeline.load(
        spark, get_or_build(spark, f"{base_dir}/pricer", fit_and_save)
    )
