"""Row-level features derived from a single declaration."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dutylens.config import UNKNOWN
from dutylens.functions.dates import parse_date, format_month
from dutylens.functions.numbers import finite_or_null, safe_log1p
from dutylens.functions.sql import with_columns, text

PRICE_FEATURES = ("price_per_kg", "log_price_per_kg", "log_mass")
DATE_PARTS = ("decl_year", "decl_month", "decl_dayofweek")

UNIT_PRICE = (
    f"CASE WHEN net_mass > 0 THEN {finite_or_null('item_price / net_mass')} END"
)


def with_price_features(df: DataFrame) -> DataFrame:
    """Add the unit price, log unit price and log mass, given numeric mass and price columns.

    The unit price is NULL unless the mass is positive; the log features are never NULL or negative.
    """
    return with_columns(
        with_columns(df, price_per_kg=UNIT_PRICE),
        log_price_per_kg=safe_log1p("price_per_kg"),
        log_mass=safe_log1p("net_mass"),
    )


def with_date_parts(df: DataFrame) -> DataFrame:
    """Add the parsed date, year, month and weekday (Monday is 0) of ``decl_date``; NULL if it is invalid."""
    return with_columns(
        with_columns(df, decl_day=parse_date()),
        decl_year="year(decl_day)",
        decl_month="month(decl_day)",
        decl_dayofweek="weekday(decl_day)",
    )


def with_month(df: DataFrame) -> DataFrame:
    """Add ``decl_month`` as 'YYYY-MM', or 'UNKNOWN' if the date cannot be parsed."""
    return with_columns(
        df, decl_month=f"coalesce({format_month(parse_date())}, {text(UNKNOWN)})"
    )
