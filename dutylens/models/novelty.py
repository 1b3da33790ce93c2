"""An unsupervised anomaly score for unusual combinations of a declaration's fields.

Each aspect is the conditional probability of a value given its context, such as the departure country
given the origin. It is estimated from leave-one-out counts and smoothed towards the value's marginal
frequency, so a rare product alone is not anomalous. A row's score is its total surprisal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dutylens.functions.sql import aggregate, with_columns, records, text
from dutylens.operators.joins import lookup
from dutylens.workspace import snapshot

_MASS_BUCKET_EXPR = "floor(log_mass)"
_PRICE_BUCKET_EXPR = "floor(log_price_per_kg * 2)"
_TRANSPORT_MODE_EXPR = "upper(transport_mode)"

# Aspect name -> (value expression, context expression).
NOVELTY_ASPECTS = {
    "mass_for_product": (_MASS_BUCKET_EXPR, "product_code"),
    "price_for_product": (_PRICE_BUCKET_EXPR, "product_code"),
    "tax_for_product": ("tax_rate, tax_type", "product_code"),
    "tax_for_origin_proof": ("tax_type", "origin_indicator"),
    "departure_for_origin": ("IF(departure = origin, '', departure)", "origin"),
    "transport_for_mass": (_TRANSPORT_MODE_EXPR, _MASS_BUCKET_EXPR),
    "transport_for_office": (_TRANSPORT_MODE_EXPR, "office_id"),
    "procedure_for_use": ("process_type, import_type, payment_type", "import_use"),
}
NOVELTY_INPUTS = (
    "tax_rate",
    "tax_type",
    "origin_indicator",
    "departure",
    "transport_mode",
    "office_id",
    "process_type",
    "import_type",
    "import_use",
    "payment_type",
)

# Smoothing pseudo-count: a value's marginal frequency carries the weight of this many context rows.
_PRIOR_ROWS = 5


def add_novelty_score(priced_df: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` in nats, and its largest contributor as ``main_aspect``."""
    aspect_keys = {
        name: {"_value": f"xxhash64({value})", "_context": f"xxhash64({context})"}
        for name, (value, context) in NOVELTY_ASPECTS.items()
    }
    unpivoted_df = priced_df.selectExpr(
        records(
            {"aspect": text(name), **key_exprs}
            for name, key_exprs in aspect_keys.items()
        )
    )
    pair_counts = snapshot(
        aggregate(unpivoted_df, ["aspect", "_value", "_context"], _rows="count(*)"),
        seen="sum(_rows)",
    )
    counts_df = pair_counts.df
    for key_col in ("_value", "_context"):
        marginal_counts = snapshot(
            aggregate(
                pair_counts.df, ["aspect", key_col], **{f"{key_col}_rows": "sum(_rows)"}
            )
        )
        counts_df = lookup(counts_df, marginal_counts, ["aspect", key_col])
    row_count = max(1, (pair_counts.metrics["seen"] or 0) // len(NOVELTY_ASPECTS))
    prior_expr = f"{_PRIOR_ROWS} * _value_rows / {row_count}D"
    probability_expr = (
        f"(_rows - 1 + {prior_expr}) / (_context_rows - 1 + {_PRIOR_ROWS})"
    )
    surprisals = snapshot(
        with_columns(counts_df, surprise=f"abs(ln({probability_expr}))")
    )

    for name, key_exprs in aspect_keys.items():
        aspect_df = surprisals.df.filter(f"aspect = {text(name)}").selectExpr(
            *key_exprs, "_rows", f"surprise AS {name}"
        )
        priced_df = lookup(
            with_columns(priced_df, **key_exprs),
            surprisals.narrowed(aspect_df),
            list(key_exprs),
            weight="_rows",
        )
        priced_df = priced_df.drop(*key_exprs, "_rows")
    aspect_structs = ", ".join(
        f"struct({name} AS surprise, {text(name)} AS aspect)"
        for name in NOVELTY_ASPECTS
    )
    scored_df = with_columns(
        priced_df,
        anomaly_score=" + ".join(NOVELTY_ASPECTS),
        main_aspect=f"greatest({aspect_structs}).aspect",
    )
    return scored_df.drop(*NOVELTY_ASPECTS)
