"""Test validation and cleaning against hand-calculated results for a small CSV file."""

from __future__ import annotations

import math

import pytest

from dutylens import MissingColumnsError, clean, prepare
from dutylens.operators.features import with_date_parts, with_price_features
from dutylens.sources.csv_files import read_declarations_csv
from tests.support import collect_column, create_dataframe

# Synthetic declarations with deliberately missing and invalid values.
DIRTY_CSV = """\
Declaration ID,Date,HS6 Code,Country of Origin,Net Mass,Item Price,Tax Rate,Broker No.
1,2024-01-01,010121,NA,10,100,8.0,A
2,2024-01-07,010121,KR,abc,200,8.0,
3,not-a-date,010121,KR,30,,,A
4,2024-02-29,,KR,999,999,8.0,A
5,2024-03-01,020130,,999,999,8.0,A
6,2024-03-02,020130,CN,0,400,0.0,C
7,2024-03-03,020130,CN,20,-50,0.0,C
8,2024-03-04,020130,CN,40,0,0.0,C
"""


@pytest.fixture
def dirty(spark, tmp_path):
    path = tmp_path / "declarations.csv"
    path.write_text(DIRTY_CSV)
    return read_declarations_csv(spark, str(path)).rows


def test_medians_exclude_null_keys_but_include_out_of_range_values(dirty):
    assert prepare(dirty).medians == {"net_mass": 20, "item_price": 100}


def test_cleaning_imputes_nulls_drops_invalid_rows_and_preserves_extra_columns(dirty):
    cleaned_df = with_date_parts(with_price_features(clean(dirty)))
    assert collect_column(cleaned_df, "declaration_id") == ["1", "2", "3", "8"]
    assert collect_column(cleaned_df, "price_per_kg") == pytest.approx(
        [10, 10, 10 / 3, 0]
    )
    assert collect_column(cleaned_df, "product_code") == ["010121"] * 3 + ["020130"]
    assert collect_column(cleaned_df, "origin") == ["NA", "KR", "KR", "CN"]
    assert collect_column(cleaned_df, "tax_rate") == [8, 8, None, 0]
    assert collect_column(cleaned_df, "Broker No.") == ["A", "UNKNOWN", "A", "C"]
    assert collect_column(cleaned_df, "decl_dayofweek") == [0, 6, None, 0]


def test_typed_input_is_cleaned_by_the_same_rules(spark):
    schema = "declaration_id int, product_code int, origin string, net_mass int, item_price double"
    raw_df = create_dataframe(
        spark, schema, [(1, 10121, "KR", 2, math.inf), (2, 10121, "KR", None, math.nan)]
    )
    assert sorted(map(tuple, clean(raw_df).collect())) == [
        (1, "10121", "KR", 2, 0),
        (2, "10121", "KR", 2, 0),
    ]


@pytest.mark.parametrize("step", [clean, prepare])
def test_reports_all_missing_columns_before_reading_data(spark, step):
    unreadable_df = spark.range(1).selectExpr(
        "id AS row_id", "raise_error('read') AS origin", "id AS net_mass"
    )
    with pytest.raises(
        MissingColumnsError, match="declaration_id, product_code, item_price"
    ):
        step(unreadable_df)
