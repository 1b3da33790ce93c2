"""Lenient parsing of declaration dates: invalid dates become NULL instead of raising an error."""

from __future__ import annotations

DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(value: str = "decl_date") -> str:
    """Parse the first ten characters as a date. The rest is ignored, so a time zone cannot shift the date."""
    prefix = f"left(string({value}), 10)"
    return f"CASE WHEN {prefix} RLIKE r'{DATE_PATTERN}' THEN try_cast({prefix} AS DATE) END"


def format_month(date_expr: str) -> str:
    """Format a date as 'YYYY-MM'."""
    return f"left(string({date_expr}), 7)"


def month_index(date_expr: str) -> str:
    """Convert a date to a month index that increases by one per calendar month."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"
