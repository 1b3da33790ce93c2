"""Naive single-machine reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import numpy as np
import pandas as pd

from dutylens.sources.tables import CSV_HEADERS
from dutylens.sources.uploads import REQUIRED_HEADERS


def parse_upload(content: str | None) -> tuple[bool, list[dict], int]:
    """Return whether the file is valid, its parsed records, and the number of records with too many fields."""
    reader = csv.reader(io.StringIO((content or "").removeprefix("\ufeff"), newline=""))
    header, *rows = [row for row in reader if row] or [[]]
    if not set(REQUIRED_HEADERS) <= set(header):
        return False, [], 0
    records = []
    for record_no, row in enumerate(rows, start=1):
        if len(row) <= len(header):
            values = dict(reversed(list(zip(header, row))))
            fields = {
                column: values.get(header_name) or None
                for header_name, column in CSV_HEADERS.items()
            }
            records.append({"record_no": record_no} | fields)
    return True, records, len(rows) - len(records)


def audit_csv(content: str | None) -> Iterator[tuple[int, int, int, int, str]]:
    """Scan character by character, yielding each record's number, first and last line, field count and status."""
    data = (content or "").removeprefix("\ufeff").replace("\r\n", "\n") + "\n"
    pos, record_no, expected_fields = 0, 0, 0
    while pos < len(data):
        start = pos
        field_count = 0
        has_broken_quote = False
        while not field_count or data[pos - 1] == ",":
            end = pos
            if data[pos] == '"':
                end += 1
                while end < len(data) and (data[end] != '"' or data[end + 1] == '"'):
                    end += 2 if data[end] == '"' else 1
                has_broken_quote = data[end + 1 : end + 2] not in (",", "\n")
                end = data.index("\n", pos) if has_broken_quote else end
            while data[end] not in ",\n":
                end += 1
            pos, field_count = end + 1, field_count + 1
        if pos > start + 1:
            expected_fields = expected_fields or field_count
            status = (
                "too_many_fields"
                if field_count > expected_fields
                else "short" if field_count < expected_fields else "ok"
            )
            line_range = data.count("\n", 0, start) + 1, data.count("\n", 0, pos)
            yield record_no, *line_range, field_count, (
                "broken_quote" if has_broken_quote else status
            )
            record_no += 1


def trimmed(prices: np.ndarray) -> tuple:
    """Iteratively trim IQR outliers and return the iteration count, retained and removed counts, and final quartiles."""
    retained, iterations = prices, 0
    while True:
        q1, median, q3 = np.quantile(retained, [0.25, 0.5, 0.75])
        fence_distance = np.maximum(
            q1 - 1.5 * (q3 - q1) - retained, retained - (q3 + 1.5 * (q3 - q1))
        )
        is_outlier = np.round(fence_distance / (q3 - q1 + 1e-9), 9) > 0
        if not is_outlier.any():
            return (
                iterations,
                len(retained),
                len(prices) - len(retained),
                q1,
                median,
                q3,
            )
        retained = retained[~is_outlier]
        iterations = iterations + 1


def huber(logs: np.ndarray) -> tuple:
    """Return the count, the MAD scale and the price at the Huber location estimate, found by bisection."""
    location = np.median(logs)
    scale = 1.4826 * np.median(np.abs(logs - location))
    low, high = logs.min(), logs.max()
    for _ in range(60 if round(scale, 9) else 0):
        location = (low + high) / 2
        too_low = np.clip((logs - location) / scale, -1.345, 1.345).sum() > 0
        low, high = (location, high) if too_low else (low, location)
    return len(logs), scale, np.expm1(location)


def tiers(logs: np.ndarray) -> tuple | None:
    """Return the sizes and centroids of two price tiers found by k-means, or None if there is too little data or spread."""
    low, high = np.quantile(logs, [0.25, 0.75])
    if len(logs) < 10 or high - low <= 1e-9:
        return None
    in_low_tier = None
    while not np.array_equal(
        in_low_tier, closer_to_low := np.abs(logs - low) <= np.abs(logs - high)
    ):
        in_low_tier = closer_to_low
        low = logs[closer_to_low].mean()
        high = logs[~closer_to_low].mean()
    return in_low_tier.sum(), (~in_low_tier).sum(), low, high


def one_hot_encode(pdf: pd.DataFrame) -> pd.DataFrame:
    """One-hot encode product and origin into columns labelled (factor, code)."""
    factors = {"product": pdf.product_code, "origin": pdf.origin}
    return pd.concat(
        {name: pd.get_dummies(codes, dtype=float) for name, codes in factors.items()},
        axis=1,
    )


def fit_least_squares(pdf: pd.DataFrame) -> np.ndarray:
    """Fit ordinary least squares on the model's features and return the fitted log prices."""
    numeric = pdf[
        [
            "net_mass",
            "tax_rate",
            "peer_mean_log_price",
            "peer_std_log_price",
            "peer_count",
        ]
    ]
    numeric = numeric.assign(log_mass=np.log1p(pdf.net_mass)).fillna(
        pdf.tax_rate.median()
    )
    design = np.hstack(
        [(numeric - numeric.mean()) / numeric.std(), one_hot_encode(pdf)]
    )
    gram_inverse = np.linalg.pinv(design.T @ design, 1e-12, hermitian=True)
    return design @ (gram_inverse @ (design.T @ pdf.log_price))


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression by Newton's method and return the intercept and weights."""
    design = np.column_stack([np.ones(len(labels)), features])
    ridge = l2_penalty * np.diag([0] + [1] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - labels) / len(labels) + ridge @ weights
        weights -= np.linalg.solve(
            (design.T * probs * (1 - probs)) @ design / len(labels) + ridge, gradient
        )
    return weights


def sequential_boosting_predictions(
    numeric: np.ndarray,
    categorical: np.ndarray,
    target: np.ndarray,
    num_trees: int,
    max_depth: int,
    learning_rate: float,
) -> np.ndarray:
    """Return predictions of sequential gradient boosting with exhaustive split search and an L2 leaf penalty of 1."""

    def generate_candidate_splits() -> Iterator[np.ndarray]:
        yield from (
            column > value for column in numeric.T for value in np.unique(column)
        )
        yield from (
            column == value for column in categorical.T for value in np.unique(column)
        )

    split_masks = np.array(list(generate_candidate_splits()), float)

    def grow_tree(
        node_mask: np.ndarray, residual: np.ndarray, remaining_depth: int
    ) -> np.ndarray:
        count = node_mask.sum()
        total = residual[node_mask].sum()
        if remaining_depth:
            right_counts = split_masks @ node_mask
            right_totals = split_masks @ (residual * node_mask)
            gains = right_totals**2 / (right_counts + 1) + (
                total - right_totals
            ) ** 2 / (count - right_counts + 1)
            if gains.max() - total**2 / (count + 1) > 1e-6:
                right_mask = split_masks[gains.argmax()] > 0
                return grow_tree(
                    node_mask & right_mask, residual, remaining_depth - 1
                ) + grow_tree(node_mask & ~right_mask, residual, remaining_depth - 1)
        return node_mask * total / (count + 1)

    prediction = np.full(len(target), target.mean())
    for _ in range(num_trees):
        prediction += learning_rate * grow_tree(
            np.ones(len(target), bool), target - prediction, max_depth
        )
    return prediction


def subsampled_boosting_residuals(
    binned: list[np.ndarray],
    categorical: list[np.ndarray],
    target: np.ndarray,
    seed: int,
) -> np.ndarray:
    """Return residuals of the default model trained sequentially, sampling 90% of the rows and features per tree."""
    rng = np.random.default_rng(seed)
    residual = target - target.mean()
    features = [(column, True) for column in binned] + [
        (column, False) for column in categorical
    ]
    for _ in range(300):
        row_mask, node = rng.random(len(target)) < 0.9, np.zeros(len(target), int)
        feature_masks = [
            rng.random(1 if is_ordered else column.max() + 1) < 0.9
            for column, is_ordered in features
        ]
        row_stats = (row_mask.astype(float), row_mask * residual)
        for level in range(6):
            best_gain = np.full(1 << level, 1e-6)
            goes_right = np.zeros(len(target), bool)
            for (column, is_ordered), feature_mask in zip(features, feature_masks):
                num_bins = column.max() + 1
                histograms = np.array(
                    [
                        np.bincount(node * num_bins + column, stat, num_bins << level)
                        for stat in row_stats
                    ]
                )
                histograms = histograms.reshape(2, -1, num_bins)
                parent = histograms.sum(axis=2, keepdims=True)
                left = histograms.cumsum(axis=2) if is_ordered else parent - histograms
                scores = [
                    total**2 / (count + 1)
                    for count, total in (left, parent - left, parent)
                ]
                gains = (scores[0] + scores[1] - scores[2]) * feature_mask
                split_bin = gains.argmax(axis=1)[node]
                is_better = gains.max(axis=1) > best_gain
                goes_right = np.where(
                    is_better[node],
                    column > split_bin if is_ordered else column == split_bin,
                    goes_right,
                )
                best_gain = np.maximum(best_gain, gains.max(axis=1))
            node = 2 * node + goes_right
        residual = (
            residual
            - 0.05
            * (np.bincount(node, row_stats[1]) / (np.bincount(node, row_stats[0]) + 1))[
                node
            ]
        )
    return residual


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Return ROC AUC as the fraction of correctly ranked positive-negative pairs, with ties counting half."""
    score_diffs = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return float((np.sign(score_diffs).mean() + 1) / 2)
