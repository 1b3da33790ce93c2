"""Human-readable explanations for flagged rows."""

from __future__ import annotations

from collections.abc import Collection

from dutylens.functions.sql import double, text

# Messages shown to officers: one per signal, in display order, plus a fallback when none applies.
REASONS = {
    "z_score_norm": "Unit price significantly deviates from peer average",
    "iqr_score_norm": "Unit price lies outside robust peer IQR range",
    "residual_score_norm": "Value inconsistent with expected based on shipment characteristics",
    "rarity_score_norm": "Rare product-origin combination",
}
DEFAULT_REASON = "Combined signals indicate elevated anomaly risk"
REASON_SEPARATOR = "; "


def build_reason_expr(available_columns: Collection[str], threshold: float) -> str:
    """Concatenate the reasons for the available rank columns that reach ``threshold``, or use the default."""
    reason_exprs = [
        f"CASE WHEN {column} >= {double(threshold)} THEN {text(reason)} END"
        for column, reason in REASONS.items()
        if column in available_columns
    ]
    concat_expr = f"concat_ws({', '.join([text(REASON_SEPARATOR), *reason_exprs])})"
    return f"coalesce(nullif({concat_expr}, ''), {text(DEFAULT_REASON)})"
