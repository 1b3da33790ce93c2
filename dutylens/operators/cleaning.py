"""Validation and cleaning of raw declarations.

Step order matters: imputation medians exclude rows with missing peer keys, but include rows that
are later dropped for an invalid mass or price. Strings are never trimmed or case-normalized.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StringType

from dutylens.config import DEFAULT_SETTINGS, UNKNOWN, Settings
from dutylens.functions.numbers import finite_or_null, parse_number
from dutylens.functions.sql import add_pushdown_barrier, with_columns, double, quoted
from dutylens.operators.quantiles import compute_medians
from dutylens.workspace import scratch_scope, snapshot

REQUIRED_COLUMNS = (
    "declaration_id",
    "product_code",
    "origin",
    "net_mass",
    "item_price",
)
IMPUTED_COLUMNS = ("net_mass", "item_price")
NUMERIC_COLUMNS = (*IMPUTED_COLUMNS, "tax_rate")

IS_RETAINED = "outcome IN ('imputed', 'kept')"


class MissingColumnsError(ValueError):
    """Raised when the input is missing columns required for scoring."""

    def __init__(self, missing: Sequence[str]) -> None:
        super().__init__(
            f"The declarations lack required columns: {', '.join(missing)}"
        )
        self.missing = list(missing)


@dataclass(frozen=True)
class CleaningResult:
    """Cleaned rows and their imputation medians, which can be reused on new declarations.

    ``raw_ids`` are the join keys that link a cleaned row back to its raw row.
    """

    rows: DataFrame
    medians: dict[str, float]
    raw_ids: tuple[str, ...]


def require_columns(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return ``df``, or raise an error listing all missing required columns. Does not trigger a Spark job."""
    present = set(df.columns)
    if missing := [name for name in dict.fromkeys(required) if name not in present]:
        raise MissingColumnsError(missing)
    return df


def _keys_not_null_expr(df: DataFrame, keys: Sequence[str]) -> str:
    """Build a predicate rejecting NULL or NaN keys. Unlike ``dropna``, it supports Parquet predicate pushdown."""
    float_keys = [
        key
        for key in keys
        if isinstance(df.schema[key].dataType, (DoubleType, FloatType))
    ]
    not_null_exprs = [f"{quoted(key)} IS NOT NULL" for key in keys]
    return " AND ".join(
        not_null_exprs + [f"NOT isnan({quoted(key)})" for key in float_keys]
    )


def drop_missing_keys(
    df: DataFrame, keys: Sequence[str] = DEFAULT_SETTINGS.peer_keys
) -> DataFrame:
    """Drop rows with a NULL or NaN peer key."""
    return df.filter(_keys_not_null_expr(df, keys))


def cast_keys_to_string(
    df: DataFrame, keys: Sequence[str] = DEFAULT_SETTINGS.peer_keys
) -> DataFrame:
    """Cast the peer keys to string, regardless of their source type."""
    return with_columns(df, **{key: f"string({quoted(key)})" for key in keys})


def coerce_numeric(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Cast ``columns`` to double where present; unparseable and non-finite values become NULL."""
    cast_exprs = {
        field.name: (
            parse_number(quoted(field.name))
            if isinstance(field.dataType, StringType)
            else f"double({quoted(field.name)})"
        )
        for field in df.schema
        if field.name in columns
    }
    return with_columns(
        with_columns(df, **cast_exprs),
        **{name: finite_or_null(quoted(name)) for name in cast_exprs},
    )


def compute_imputation_medians(df: DataFrame) -> dict[str, float]:
    """Compute exact global medians of numeric mass and price, defaulting to 0 for a column with no values."""
    return dict.fromkeys(IMPUTED_COLUMNS, 0.0) | compute_medians(df, IMPUTED_COLUMNS)


def impute(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace NULL in each given numeric column with its fill value."""
    return with_columns(
        df,
        **{
            name: f"coalesce({quoted(name)}, {double(value)})"
            for name, value in fill_values.items()
        },
    )


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep rows with a positive mass and a non-negative price."""
    return df.filter("net_mass > 0 AND item_price >= 0")


def fill_unknown(df: DataFrame) -> DataFrame:
    """Replace NULL in every string column with 'UNKNOWN'."""
    return df.fillna(UNKNOWN)


def _parse_raw(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    return coerce_numeric(cast_keys_to_string(drop_missing_keys(raw, keys), keys))


def _impute_and_filter(parsed_df: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    return fill_unknown(filter_valid(impute(parsed_df, medians)))


def clean(
    raw: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    medians: Mapping[str, float] | None = None,
) -> DataFrame:
    """Validate and clean declarations, passing extra columns through.

    With precomputed ``medians`` this triggers no Spark job, so it also supports streaming input.
    """
    require_columns(raw, [*REQUIRED_COLUMNS, *settings.peer_keys])
    parsed_df = add_pushdown_barrier(
        _parse_raw(raw, settings.peer_keys), IMPUTED_COLUMNS
    )
    return _impute_and_filter(
        parsed_df, medians or compute_history_medians(raw, settings)
    )


def prepare(
    raw: DataFrame, settings: Settings = DEFAULT_SETTINGS, carry: Sequence[str] = ()
) -> CleaningResult:
    """Apply the same cleaning as :func:`clean` to a materialized projection that is cheap to rescan.

    The result contains the ID columns, peer keys, mass, price and any ``carry`` columns present in ``raw``.
    """
    base_cols = [*settings.id_columns, *settings.peer_keys, *IMPUTED_COLUMNS]
    require_columns(raw, [*REQUIRED_COLUMNS, *base_cols])
    projected_df = raw.selectExpr(
        *(quoted(name) for name in raw.columns if name in (*base_cols, *carry))
    )
    parsed_df = snapshot(_parse_raw(projected_df, settings.peer_keys)).df
    medians = compute_imputation_medians(parsed_df)
    return CleaningResult(
        _impute_and_filter(parsed_df, medians), medians, settings.id_columns
    )


def with_cleaning_outcome(
    raw: DataFrame, medians: Mapping[str, float], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add an ``outcome`` column recording how cleaning handles each row, leaving the raw values unchanged."""
    temp_cols = {f"_{name}": name for name in IMPUTED_COLUMNS}
    parsed_df = add_pushdown_barrier(
        coerce_numeric(with_columns(raw, **temp_cols), list(temp_cols)), temp_cols
    )
    outcome_expr = f"""CASE
        WHEN NOT ({_keys_not_null_expr(raw, settings.peer_keys)}) THEN 'missing_key'
        WHEN coalesce(_net_mass, {double(medians["net_mass"])}) <= 0 THEN 'bad_mass'
        WHEN coalesce(_item_price, {double(medians["item_price"])}) < 0 THEN 'negative_price'
        WHEN _net_mass IS NULL OR _item_price IS NULL THEN 'imputed'
        ELSE 'kept' END"""
    return with_columns(parsed_df, outcome=outcome_expr).drop(*temp_cols)


def compute_history_medians(
    raw: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, float]:
    """Compute imputation medians from raw declarations, materializing parsed values to avoid reparsing on each pass."""
    with scratch_scope():
        return compute_imputation_medians(
            snapshot(
                _parse_raw(require_columns(raw), settings.peer_keys).select(
                    *IMPUTED_COLUMNS
                )
            ).df
        )
