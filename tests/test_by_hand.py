"""Check job outputs against hand-calculated results for ten synthetic declarations.

Unit prices are 2 ** k - 1, so log prices are k times ln 2.

    row            1    2    3    4    5    6    7    8    9   10
    peer group     A    A    A    A    A    B    B    B    B    C
    k              1    2    3    4    6    0    4    4    4    2
    IQR score      0    0    0    0  2.5  1.5    0    0    0    0
    risk, in %    56   52   32   36   82   91   53   53   53   42
    label          1                   0    1    0    0         1

Only group A passes the normality check, so z-scores are disabled. Row 6 is flagged. Cleaning drops rows 11 to 14.
"""

from __future__ import annotations

import math
from datetime import date, datetime

import numpy as np
import pytest

from dutylens.plans import (
    baselines,
    casework,
    inspections,
    peers,
    preparation,
    prices,
    updates,
)
from tests.made_up import append_parquet_files
from tests.support import DataFolder

LN2 = math.log(2)
A = ("010121", "KR")
B = ("010129", "US")
C = ("020130", "CN")
EXPECTED_RANKS = {
    "iqr_score": [4.5, 4.5, 4.5, 4.5, 10, 9, 4.5, 4.5, 4.5, 4.5],
    "rarity_score": [3, 3, 3, 3, 3, 7.5, 7.5, 7.5, 7.5, 10],
    "residual_score": [8, 7, 2, 3, 9, 10, 5, 5, 5, 1],
    "z_score": [9, 8, 6, 7, 10, 3, 3, 3, 3, 3],
}
Z_REASON = "Unit price significantly deviates from peer average"
PRICE_REASONS = "Unit price lies outside robust peer IQR range; Value inconsistent with expected based on shipment characteristics"
RARE_REASON = "Rare product-origin combination"


def make_declaration(
    row_id,
    peer_group,
    k,
    month_day=None,
    office_id=None,
    importer_id=None,
    mass=1,
    **overrides,
) -> dict:
    return {
        "row_id": row_id,
        "declaration_id": 100 + row_id,
        "product_code": peer_group[0],
        "origin": peer_group[1],
        "net_mass": str(mass),
        "item_price": str(mass * (2**k - 1)),
        "decl_date": month_day and f"2024-{month_day}",
        "office_id": office_id,
        "importer_id": importer_id,
    } | overrides


def population_stability_index(bin_shares: dict[int, float]) -> float:
    baseline = {4: 0.2, 5: 0.1, 6: 0.5, 9: 0.1, 10: 0.1}
    return sum(
        (bin_shares.get(bin_id, 1e-4) - b) * math.log(bin_shares.get(bin_id, 1e-4) / b)
        for bin_id, b in baseline.items()
    )


INSPECTION_OUTCOMES = [
    (106, 0),
    (106, 1),
    (105, 0),
    (101, 1),
    (107, 0),
    (110, 1),
    (102, None),
]
TABLES = {
    "declarations": [
        make_declaration(1, A, 1, "01-01", "011", 1),
        make_declaration(2, A, 2, "01-07", "011", 1),
        make_declaration(3, A, 3, "01-08", "011"),
        make_declaration(4, A, 4, "02-05", "011"),
        make_declaration(5, A, 6, "04-01", "011", 1, transport_mode="AIR"),
        make_declaration(6, B, 0, "01-03", "011", 1, mass=10),
        make_declaration(7, B, 4, "02-06", "012", 2, mass=12),
        make_declaration(8, B, 4, "02-06", "012", 2, mass=8, declaration_id=107),
        make_declaration(9, B, 4, "05-06", "012", 2, mass=11),
        make_declaration(10, C, 2),
        make_declaration(11, ("10121.0", None), 1),
        make_declaration(12, ("10121.0", None), 1, declaration_id=111),
        make_declaration(13, (None, "US"), 1),
        make_declaration(14, ("9999999", "CN"), 1, mass=0),
    ],
    "declaration_feed": [
        make_declaration(
            0,
            B,
            0,
            message_id=1,
            change_type="new",
            revision=1,
            received_at=datetime(2025, 1, 1),
        )
    ],
    "inspections": [
        {
            "inspection_id": inspection_id,
            "declaration_id": declaration_id,
            "ground_truth": label,
        }
        for inspection_id, (declaration_id, label) in enumerate(INSPECTION_OUTCOMES)
    ],
    "tariff_codes": [
        {"product_code": code, "description": "horses", "general_rate": 20.0}
        for code, _ in (A, B)
    ],
    "customs_offices": [
        {"office_id": office, "district": "North"} for office in ("011", "012")
    ],
}

# The complete expected output of each job.
EXPECTED_FULL_RESULTS = {
    preparation.unknown_product_codes: [
        ("020130", 1, 1, None, None),
        ("10121.0", 2, 0, "010121", "horses"),
        ("9999999", 1, 1, None, None),
    ],
    preparation.repeated_declaration_ids: [(107, 2, 2, 7, 8), (111, 2, 1, 11, 12)],
    baselines.peer_price_drift: [
        (*A, "2024-01", 3, 3, None, None),
        (*A, "2024-02", 1, 15, 3, 5),
        (*A, "2024-04", 1, 63, None, None),
        (*B, "2024-01", 1, 0, None, None),
        (*B, "2024-02", 2, 15, 0, None),
        (*B, "2024-05", 1, 15, None, None),
    ],
    baselines.peer_key_comparison: [
        ("product_origin_transport", 4, 2, 0, False, 1),
        *((keys, 3, 1, 1 / 3, False, 2) for keys in ("product_origin", "product")),
        *((keys, 2, 1, 1 / 2, False, 1) for keys in ("heading", "chapter")),
    ],
    inspections.signal_auc: [
        *((signal, 5 / 9, 13 / 18) for signal in ("risk_score", "residual_score")),
        *((signal, 4 / 9, 1 / 2) for signal in ("iqr_score", "z_score")),
        ("rarity_score", 5.5 / 9, 2 / 3),
    ],
    # Row 5 (label 0) ranks first only when the rarity weight is zero and IQR is weighted above the residual.
    inspections.weight_sweep: [
        (
            residual_weight,
            iqr_weight,
            100 - residual_weight - iqr_weight,
            hit,
            hit,
            hit / 3,
            bool(hit),
        )
        for residual_weight in range(0, 101, 20)
        for iqr_weight in range(0, 101 - residual_weight, 20)
        for hit in [
            int(residual_weight + iqr_weight < 100 or iqr_weight < residual_weight)
        ]
    ],
    inspections.signal_agreement: [
        (
            a,
            b,
            np.corrcoef(EXPECTED_RANKS[a], EXPECTED_RANKS[b])[0, 1],
            int((a, b) == ("iqr_score", "z_score")),
        )
        for a in EXPECTED_RANKS
        for b in EXPECTED_RANKS
        if a < b
    ],
    inspections.reason_hit_rates: [(f"{PRICE_REASONS}; {RARE_REASON}", 1, 1, 1, 1)],
    casework.comparable_declarations: [
        (6, 1, 9, 1, 15),
        (6, 2, 7, 2, 15),
        (6, 3, 8, 2, 15),
    ],
    casework.duty_at_risk: [(6, *B, 150, 20, 30)],
    casework.office_inspection_queue: [
        ("011", date(2024, 1, 1), 1, 6, 0.91, True),
        ("011", date(2024, 1, 8), 1, 3, 0.32, False),
        ("011", date(2024, 2, 5), 1, 4, 0.36, False),
        ("011", date(2024, 4, 1), 1, 5, 0.82, False),
        ("012", date(2024, 2, 5), 1, 7, 0.53, False),
        ("012", date(2024, 5, 6), 1, 9, 0.53, False),
    ],
    casework.flag_rate_rollup: [
        ("chapter", "North", "011", "01", 6, 1, 1 / 6, 0, 3.49 / 6),
        ("office", "North", "011", "ALL", 6, 1, 1 / 6, 0, 3.49 / 6),
        ("chapter", "North", "012", "01", 3, 0, 0, 0, 0.53),
        ("office", "North", "012", "ALL", 3, 0, 0, 0, 0.53),
        ("district", "North", "ALL", "ALL", 9, 1, 1 / 9, 0, 5.08 / 9),
        ("chapter", "UNKNOWN", "UNKNOWN", "02", 1, 0, 0, 0, 0.42),
        ("office", "UNKNOWN", "UNKNOWN", "ALL", 1, 0, 0, 0, 0.42),
        ("district", "UNKNOWN", "ALL", "ALL", 1, 0, 0, 0, 0.42),
        ("total", "ALL", "ALL", "ALL", 10, 1, 0.1, 0, 0.55),
    ],
    casework.monthly_risk_drift: [
        (
            "2024-01",
            4,
            0.25,
            2.31 / 4,
            population_stability_index({4: 0.25, 6: 0.5, 10: 0.25}),
        ),
        ("2024-02", 3, 0, 1.42 / 3, population_stability_index({4: 1 / 3, 6: 2 / 3})),
        ("2024-04", 1, 0, 0.82, population_stability_index({9: 1})),
        ("2024-05", 1, 0, 0.53, population_stability_index({6: 1})),
        ("UNKNOWN", 1, 0, 0.42, population_stability_index({5: 1})),
    ],
    casework.importer_risk_profile: [
        (1, 4, 1, 2.81 / 4, 1, 1, 6),
        (2, 3, 0, 0.53, 0, 0, 7),
    ],
    # A second zero-price declaration in group B widens its IQR fences, so row 6 is no longer an outlier.
    updates.flag_changes_after_append: [
        (5, "raised", 0.82, 99 / 110),
        (6, "cleared", 0.91, 71 / 110),
    ],
}

# Representative expected rows for jobs with larger outputs.
EXPECTED_PARTIAL_RESULTS = {
    preparation.impute_categories: [
        (11, "10121.0", "UNKNOWN", "10121.0", "KR"),
        (13, "UNKNOWN", "US", "010121", "US"),
    ],
    preparation.profile_input_columns: [
        ("product_code", "double", 1, 5, 13, 10, 10121, 9999999, None),
        ("office_id", "bigint", 5, 2, 9, 9, 11, 12, None),
        ("origin", "string", 2, 3, 0, 0, None, None, "KR"),
        ("tax_rate", "empty", 14, 0, 0, 0, None, None, None),
    ],
    baselines.small_group_fallback: [
        (5, "peer", 5, 7, 2.5),
        (6, "peer", 4, 15, 1.5),
        (10, "all", 10, 11, 0),
    ],
    baselines.leave_one_out_z: [
        (5, 4, 2.5 * LN2, 3.5 / math.sqrt(5 / 3)),
        (6, 3, 4 * LN2, 0),
        (7, 3, 8 / 3 * LN2, 4 / 3 / math.sqrt(16 / 3)),
        (10, 0, None, 0),
    ],
    baselines.trailing_peer_signals: [
        (1, "2024-01", 0, None, 0, 1),
        (4, "2024-02", 3, 3, 5.5 / 3, 1 / 4),
        (5, "2024-04", 4, 5, 44.25 / 6.5, 1 / 5),
        (9, "2024-05", 2, 15, 0, 1 / 3),
        (10, None, 0, None, 0, 1),
    ],
    # tax_rate is null in every row, so the model drops that feature.
    prices.model_frame: [(10, 1, None, LN2, 2 * LN2, 0, 1, *C, 2 * LN2)],
    prices.model_input_drift: [
        ("net_mass", 10, 1, 0, 0.4),
        ("origin", 10, 1, 0, 0.6),
        ("tax_rate", 0, 0, 1, None),
    ],
}


def assert_has_rows(folder: DataFolder, job, expected: list[tuple]) -> None:
    actual = [tuple(row.values()) for row in folder.table(job).to_pylist()]
    for row in expected:
        assert pytest.approx(row, abs=1e-8) in actual


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory) -> DataFolder:
    return DataFolder(
        spark, append_parquet_files(tmp_path_factory.mktemp("small"), TABLES)
    ).start([*EXPECTED_FULL_RESULTS, *EXPECTED_PARTIAL_RESULTS])


@pytest.mark.parametrize("job", EXPECTED_FULL_RESULTS)
def test_output_matches_expected_rows(small, job):
    assert_has_rows(small, job, EXPECTED_FULL_RESULTS[job])
    assert small.table(job).num_rows == len(EXPECTED_FULL_RESULTS[job])


@pytest.mark.parametrize("job", EXPECTED_PARTIAL_RESULTS)
def test_output_contains_expected_rows(small, job):
    assert_has_rows(small, job, EXPECTED_PARTIAL_RESULTS[job])


def test_z_scores_apply_to_gaussian_groups_and_months_when_normality_check_passes(
    spark, tmp_path
):
    # Three groups like A in January, plus B in February: 3 of 4 pass the normality check, including all in January.
    row_specs = [
        ((A[0], origin), k, "01-15")
        for origin in ("KR", "JP", "DE")
        for k in (1, 2, 3, 4, 6)
    ]
    row_specs += [(B, k, "02-15") for k in (0, 4, 4, 4)]
    rows = [make_declaration(row_id, *spec) for row_id, spec in enumerate(row_specs, 1)]
    folder = DataFolder(
        spark, append_parquet_files(tmp_path, {"declarations": rows})
    ).start([updates.monthly_scoring_backfill])
    stddev = math.sqrt(3.7)
    expected_signals = [
        (1, 1, 2.2 / stddev, 0, 1 / 6),
        (5, 63, 2.8 / stddev, 2.5, 1 / 6),
        (16, 0, 0, 1.5, 1 / 5),
    ]
    assert_has_rows(folder, peers.statistical_signals, expected_signals)
    # With only four rows, even a constant signal ranks high enough to be reported as a reason.
    expected_flags = [
        (5, "2024-01", 5, 128 / 150, f"{Z_REASON}; {PRICE_REASONS}"),
        (16, "2024-02", 4, 37 / 40, f"{Z_REASON}; {PRICE_REASONS}; {RARE_REASON}"),
    ]
    assert_has_rows(folder, updates.monthly_scoring_backfill, expected_flags)
