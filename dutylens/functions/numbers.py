"""Safe arithmetic that never raises. Missing numbers are always NULL, never NaN or infinity."""

from __future__ import annotations

# Optional sign, ASCII digits with at most one decimal point, optional exponent and surrounding
# spaces. A plain cast would also accept strings such as '12d', '0x1p3' and 'inf'.
NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def parse_number(value: str) -> str:
    """Parse a string as a double, or return NULL if it is not numeric. Overflow gives infinity."""
    return f"CASE WHEN {value} RLIKE r'{NUMBER_PATTERN}' THEN try_cast({value} AS DOUBLE) END"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinity with NULL."""
    return f"CASE WHEN abs({value}) < double('inf') THEN {value} END"


def finite_or_zero(value: str) -> str:
    """Replace NULL, NaN and infinity with 0."""
    return f"IF(abs({value}) < double('inf'), {value}, 0D)"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if either operand is NULL, the denominator is 0 or the result overflows."""
    return finite_or_zero(f"try_divide(double({numerator}), {denominator})")


def settled(value: str, decimals: int = 9) -> str:
    """Round the value so that floating-point error from summation order cannot break a tie.

    Doubles too large to represent that many decimals are left unchanged. ``round`` would give the
    same result, but converts through a decimal string and is many times slower.
    """
    scale = 10**decimals
    max_roundable = 2 ** (53 - scale.bit_length())
    return f"IF(abs({value}) < {max_roundable}D, rint(({value}) * {scale}D) / {scale}D, {value})"


def safe_log1p(value: str) -> str:
    """Compute ln(1 + value), treating NULL and negative values as 0."""
    return f"log1p(greatest(0D, {value}))"
