"""Configuration for the scoring jobs. All classes are immutable; override fields with ``dataclasses.replace``."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

UNKNOWN = "UNKNOWN"

ALGORITHMS = ("boosted", "mllib_boosted", "linear", "peer_mean")
CATEGORY_FILL_STRATEGIES = ("constant", "most_frequent")


def _validate_fraction(name: str, value: float) -> None:
    if not 0 <= value <= 1:
        raise ValueError(f"{name} must lie between 0 and 1, got {value}")


def _validate_choice(name: str, value: str, choices: tuple[str, ...]) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, got {value!r}")


@dataclass(frozen=True)
class RiskWeights:
    """Weight of each signal's percentile rank in the risk score. Weights are not normalised."""

    residual: float = 0.4
    z: float = 0.0
    iqr: float = 0.4
    rarity: float = 0.2

    def by_signal(self) -> dict[str, float]:
        """Return the weights keyed by signal column name."""
        return {
            "residual_score": self.residual,
            "z_score": self.z,
            "iqr_score": self.iqr,
            "rarity_score": self.rarity,
        }


@dataclass(frozen=True)
class GaussianRule:
    """Normality thresholds that a peer group, and the table as a whole, must meet to use z-scores."""

    max_skewness: float = 1.0
    min_group_size: int = 5
    min_ok_share: float = 0.7


@dataclass(frozen=True)
class ModelSettings:
    """Settings for the model that predicts the log unit price.

    ``boosted`` is this library's distributed gradient boosting, ``mllib_boosted`` is Spark ML's
    ``GBTRegressor``, ``linear`` is least squares, and ``peer_mean`` skips training and predicts the
    mean of the row's peer group. No model is fitted on fewer than ``min_rows`` rows.
    """

    algorithm: str = "boosted"
    trees: int = 300
    depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.9
    feature_share: float = 0.9
    leaf_penalty: float = 1.0
    bins: int = 256
    seed: int = 42
    min_rows: int = 10
    use_dates: bool = False
    category_fill: str = "constant"

    def __post_init__(self) -> None:
        _validate_choice("algorithm", self.algorithm, ALGORITHMS)
        _validate_choice("category_fill", self.category_fill, CATEGORY_FILL_STRATEGIES)
        _validate_fraction("row_share", self.row_share)
        _validate_fraction("feature_share", self.feature_share)
        if self.trees < 1 or self.depth < 1 or not 0 < self.learning_rate <= 1:
            raise ValueError(
                "trees and depth must be positive and learning_rate in (0, 1]"
            )
        if self.algorithm == "boosted" and self.depth > 6:
            raise ValueError(
                "'boosted' grows trees up to depth 6; use 'mllib_boosted' for more"
            )

    @property
    def is_fitted(self) -> bool:
        """Whether the algorithm requires training."""
        return self.algorithm != "peer_mean"


@dataclass(frozen=True)
class InjectionSettings:
    """Settings for injecting labelled synthetic anomalies into a copy of the table to evaluate the detector."""

    share: float | Fraction = 0.12
    seed: int = 42
    undervaluation_range: tuple[float, float] = (0.3, 0.7)
    noise_deviation: float = 0.35
    noise_floor: float = 0.1
    borderline_factor: float = 1.2
    rare_product: str = "999999"
    rare_origin: str = "ZZ"
    max_rows: int | None = None

    def __post_init__(self) -> None:
        _validate_fraction("share", self.share)


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a scoring run.

    ``id_columns`` must uniquely identify a row. They break ties (smallest id first) and seed every
    random draw, so results do not depend on row order or partitioning.
    """

    id_columns: tuple[str, ...] = ("row_id",)
    peer_keys: tuple[str, ...] = ("product_code", "origin")
    flagged_share: float = 0.05
    evaluated_share: float = 0.1
    fence_factor: float = 1.5
    reason_threshold: float = 0.6
    weights: RiskWeights = RiskWeights()
    gaussian: GaussianRule = GaussianRule()
    model: ModelSettings = ModelSettings()
    injection: InjectionSettings = InjectionSettings()

    def __post_init__(self) -> None:
        _validate_fraction("flagged_share", self.flagged_share)
        _validate_fraction("evaluated_share", self.evaluated_share)
        if not self.id_columns or not self.peer_keys:
            raise ValueError("id_columns and peer_keys each need at least one column")


DEFAULT_SETTINGS = Settings()
MODEL_FREE_SETTINGS = Settings(model=ModelSettings(algorithm="peer_mean"))
