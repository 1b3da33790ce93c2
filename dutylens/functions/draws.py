"""Deterministic, hash-based random sampling.

``rand(seed)`` depends on partitioning and can change when a task is retried. These expressions
hash a row's key columns instead, so a row gets the same value on any partition or retry.
Draws with different ``salt`` values are independent of each other.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from dutylens.functions.sql import double, quoted, text

# The Poisson(1) tail probability above this value is below the resolution of a 52-bit uniform draw.
_MAX_POISSON_DRAW = 17


def uniform(columns: Sequence[str], seed: int, salt: str) -> str:
    """Draw from the uniform distribution on the open interval (0, 1)."""
    hash_expr = (
        f"xxhash64({int(seed)}L, {text(salt)}, {', '.join(map(quoted, columns))})"
    )
    return f"((shiftrightunsigned({hash_expr}, 12) + 0.5D) / {double(2**52)})"


def standard_normal(columns: Sequence[str], seed: int, salt: str) -> str:
    """Draw from the standard normal distribution using the Box-Muller transform."""
    radius = uniform(columns, seed, f"{salt} radius")
    angle = uniform(columns, seed, f"{salt} angle")
    return f"(sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle}))"


def poisson_from_uniform(uniform_draw: str) -> str:
    """Convert a uniform draw to a Poisson(1) draw using the inverse CDF."""
    probabilities = (
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_DRAW)
    )
    when_clauses = " ".join(
        f"WHEN {uniform_draw} < {double(bound)} THEN {count}"
        for count, bound in enumerate(itertools.accumulate(probabilities))
    )
    return f"CASE {when_clauses} ELSE {_MAX_POISSON_DRAW} END"
