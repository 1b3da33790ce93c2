"""Data quality checks on raw declarations before scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dutylens.config import UNKNOWN
from dutylens.functions.numbers import finite_or_null, parse_number
from dutylens.functions.sql import (
    aggregate,
    add_pushdown_barrier,
    with_columns,
    quoted,
    records,
    text,
)
from dutylens.operators.joins import lookup
from dutylens.workspace import snapshot

PRODUCT_CODE_LENGTH = 6


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Return one profile row per string column, counting values first so each distinct value is parsed once."""
    string_cols = [name for name, dtype in raw_df.dtypes if dtype == "string"]
    unpivoted_df = raw_df.selectExpr(
        records(
            {"column_name": text(name), "value": quoted(name)} for name in string_cols
        )
    )
    placeholder_expr = records(
        {"column_name": text(name), "value": "string(NULL)", "rows": "0L"}
        for name in string_cols
    )
    counts_df = aggregate(unpivoted_df, ["column_name", "value"], rows="count(*)")
    counts_df = counts_df.union(raw_df.sparkSession.sql(f"SELECT {placeholder_expr}"))
    counts_df = add_pushdown_barrier(
        with_columns(
            with_columns(counts_df, number=parse_number("value")),
            number=finite_or_null("number"),
        ),
        ["number"],
    )

    def count_rows_where(condition: str) -> str:
        return f"sum(IF({condition}, rows, 0))"

    is_integer = "value NOT RLIKE '[.eE]' AND try_cast(value AS BIGINT) IS NOT NULL"
    return aggregate(
        counts_df,
        ["column_name"],
        inferred_type=f"""CASE WHEN count(value) = 0 THEN 'empty' WHEN count(number) < count(value) THEN 'string'
            WHEN count_if({is_integer}) = count(value) THEN 'bigint' ELSE 'double' END""",
        null_count=count_rows_where("value IS NULL"),
        distinct_count="count(value)",
        number_count=count_rows_where("number IS NOT NULL"),
        leading_zero_count=count_rows_where(
            "number IS NOT NULL AND value RLIKE '^ *[+-]?0[0-9]'"
        ),
        min_number="min(number)",
        max_number="max(number)",
        top_non_number="min(IF(value IS NOT NULL AND number IS NULL, struct(-rows, value), NULL)).value",
    )


def count_outcomes_by_office(df: DataFrame) -> DataFrame:
    """Count rows by office and cleaning ``outcome``, with each outcome's share of the office total."""
    filled_df = with_columns(df, office_id=f"coalesce(office_id, {text(UNKNOWN)})")
    counts_df = aggregate(filled_df, ["office_id", "outcome"], row_count="count(*)")
    return with_columns(
        counts_df,
        office_share="row_count / sum(row_count) OVER (PARTITION BY office_id)",
    )


def find_duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Return duplicate declaration ids with the number of distinct row versions for each.

    Ids are counted first so that only the few duplicate rows are shuffled with all their columns.
    """
    non_null_df = raw_df.filter("declaration_id IS NOT NULL")
    counts_df = aggregate(non_null_df, ["declaration_id"], _rows="count(*)")
    duplicate_ids = snapshot(counts_df.filter("_rows > 1"))
    versions_df = aggregate(
        lookup(non_null_df, duplicate_ids, ["declaration_id"], "semi", weight="_rows"),
        [name for name in raw_df.columns if name != "row_id"],
        _rows="count(*)",
        _first="min(row_id)",
        _last="max(row_id)",
    )
    return aggregate(
        versions_df,
        ["declaration_id"],
        row_count="sum(_rows)",
        version_count="count(*)",
        first_row_id="min(_first)",
        last_row_id="max(_last)",
    )


def find_unknown_product_codes(raw_df: DataFrame, tariff_df: DataFrame) -> DataFrame:
    """Return product codes missing from the tariff, suggesting fixes for spreadsheet formatting errors."""
    code_counts_df = aggregate(
        raw_df.filter("product_code IS NOT NULL"),
        ["product_code"],
        row_count="count(*)",
        origin_count="count(DISTINCT origin)",
    )
    digits_expr = r"replace(regexp_replace(trim(product_code), r'\.0\z', ''), '.', '')"
    repaired_expr = f"lpad({digits_expr}, greatest({PRODUCT_CODE_LENGTH}, length({digits_expr})), '0')"
    unmatched_df = with_columns(
        code_counts_df.join(tariff_df, "product_code", "anti"), repaired=repaired_expr
    )
    suggestions_df = tariff_df.selectExpr(
        "product_code AS suggested_code", "description"
    )
    return unmatched_df.join(
        suggestions_df,
        unmatched_df["repaired"] == suggestions_df["suggested_code"],
        "left",
    ).drop("repaired")
