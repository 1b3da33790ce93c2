"""Peer-group risk scoring of customs declarations on Spark."""

from dutylens.config import (
    GaussianRule,
    InjectionSettings,
    ModelSettings,
    RiskWeights,
    Settings,
)
from dutylens.operators.cleaning import MissingColumnsError, clean, prepare
from dutylens.operators.injection import inject_anomalies
from dutylens.scoring import Scores, Trial, run_trial, score
from dutylens.session import build_session
from dutylens.workspace import scratch_scope

__all__ = [
    "GaussianRule",
    "InjectionSettings",
    "MissingColumnsError",
    "ModelSettings",
    "RiskWeights",
    "Scores",
    "Settings",
    "Trial",
    "build_session",
    "clean",
    "inject_anomalies",
    "prepare",
    "run_trial",
    "score",
    "scratch_scope",
]
