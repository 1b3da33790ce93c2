"""Test edge cases of row-level SQL expressions with ANSI mode on and off."""

from __future__ import annotations

import datetime
import math

import pytest

from dutylens.functions import dates, draws, numbers, reasons, signals
from dutylens.functions.sql import double, double_array_literal, quoted, text
from tests.made_up import EDGE_CASE_TEXTS

INF, NAN = math.inf, math.nan


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return lambda exprs: list(session.range(1).selectExpr(*exprs).first())


def test_literals_round_trip(evaluate):
    values = [0.1, -1e-320, 1.7976931348623157e308, -INF, None]
    assert evaluate(map(text, EDGE_CASE_TEXTS)) == EDGE_CASE_TEXTS
    assert evaluate(map(double, values)) == values
    assert evaluate(
        [double_array_literal(values[:3]), f"1 AS {quoted('a `b`.c')}"]
    ) == [values[:3], 1]


def test_parses_only_well_formed_finite_numbers(evaluate):
    # Synthetic dirty values.
    valid = {
        " 12.5 ": 12.5,
        "+12.5": 12.5,
        "0012.5": 12.5,
        "1.25E+01": 12.5,
        ".5": 0.5,
        "-12.": -12,
    }
    invalid = [
        "",
        ".",
        "12d",
        "5f",
        "NaN",
        "inf",
        "1e999",
        "1,250",
        "１２",
        "0x1p3",
        "1\n",
        "\t1",
        "1 2",
    ]
    parsed = evaluate(
        numbers.finite_or_null(numbers.parse_number(text(value)))
        for value in [*valid, *invalid]
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_ratios_and_scores_are_always_finite(evaluate):
    pairs = [(6, 4), (1, 0), (None, 1), (1, None), (1e300, 1e-300), (NAN, 1)]
    assert evaluate(numbers.safe_ratio(double(a), double(b)) for a, b in pairs) == [
        1.5,
        0,
        0,
        0,
        0,
        0,
    ]
    assert evaluate(
        numbers.finite_or_zero(double(v)) for v in (-2, None, NAN, -INF)
    ) == [-2, 0, 0, 0]
    assert evaluate(numbers.safe_log1p(double(v)) for v in (None, -5, math.e - 1)) == [
        0,
        0,
        1,
    ]


def test_rounding_removes_float_noise_and_preserves_large_values(evaluate):
    values = [0.1 + 0.2, -1.0000000004, 123456789.12345679, 1e305, None]
    assert evaluate(numbers.settled(double(v)) for v in values) == [
        0.3,
        -1,
        *values[2:],
    ]


def test_parses_dates_from_first_ten_characters(evaluate):
    date_strings = [
        "2024-02-29",
        "2024-02-29T23:30:00-08:00",
        "2023-02-29",
        "0000-01-01",
        "2024-2-9",
        " 2024-02-29",
    ]
    leap_day = datetime.date(2024, 2, 29)
    assert (
        evaluate(dates.parse_date(text(value)) for value in date_strings)
        == [leap_day] * 2 + [None] * 4
    )
    assert evaluate([dates.parse_date("TIMESTAMP_NTZ'2024-02-29 23:59:59'")]) == [
        leap_day
    ]


def test_iqr_score_is_two_sided_and_uncapped(evaluate):
    cases = [
        (100, 11, 13),
        (4, 11, 13),
        (16, 11, 13),
        (6, 5, 5),
        (None, 1, 2),
        (9, None, None),
    ]
    scores = evaluate(signals.iqr_score(1.5, *map(double, case)) for case in cases)
    assert scores == pytest.approx([42, 2, 0, 1e9, 0, 0])


def test_rarity_is_one_for_an_unknown_group(evaluate):
    assert evaluate(map(signals.rarity_score, ["NULL", "1", "3"])) == [1, 0.5, 0.25]


def test_reasons_list_high_ranking_signals_in_fixed_order(spark):
    normalized_df = spark.createDataFrame(
        [(0.6, 0.9), (0.59, None)], "rarity_score_norm double, z_score_norm double"
    )
    both, neither = (
        row[0]
        for row in normalized_df.selectExpr(
            reasons.build_reason_expr(normalized_df.columns, 0.6)
        ).collect()
    )
    assert (
        both
        == "Unit price significantly deviates from peer average; Rare product-origin combination"
    )
    assert neither == reasons.DEFAULT_REASON


def test_random_draws_have_expected_moments_and_are_independent(spark):
    samples_df = spark.range(200_000).selectExpr(
        f"{draws.uniform(['id'], 42, 'a')} AS u",
        f"{draws.uniform(['id'], 42, 'b')} AS other_purpose",
        f"{draws.uniform(['id'], 43, 'a')} AS other_seed",
        f"{draws.standard_normal(['id'], 42, 'a')} AS z",
        f"{draws.poisson_from_uniform('u')} AS p",
    )
    moments = [f"{moment}({name})" for name in "uzp" for moment in ("avg", "variance")]
    stats = samples_df.selectExpr(
        *moments, "corr(u, other_purpose)", "corr(u, other_seed)"
    ).first()
    assert list(stats) == pytest.approx([0.5, 1 / 12, 0, 1, 1, 1, 0, 0], abs=0.015)
