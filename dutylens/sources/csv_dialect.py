"""SQL expressions and regex patterns for the CSV dialect of declaration files.

Fields are separated by commas, and lines end in LF or CRLF. A quote is special only in a field that
starts with one. Such a field may contain commas, line breaks and doubled quotes. It is *malformed*
if its closing quote is missing or is followed by anything but a comma or a line ending. A malformed
field and its record end on the line where the field starts, so a stray quote affects only one record.
"""

from __future__ import annotations

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED_FIELD = rf'"{QUOTED_TEXT}"(?=,|\r?\n|\z)'
_MALFORMED_FIELD = r'"(?:[^\r\n]++|\r(?!\n))*+'
_UNQUOTED_FIELD = r'(?!")(?:[^,\r\n]++|\r(?!\n))*+'
VALID_FIELD = rf"(?>{_QUOTED_FIELD}|{_UNQUOTED_FIELD})"
_FIELD = rf"(?>{_QUOTED_FIELD}|{_MALFORMED_FIELD}|{_UNQUOTED_FIELD})"

# Group 1 captures the next record, skipping any byte-order mark and empty lines.
RECORD_PATTERN = rf"(?:\A\x{{FEFF}})?+(?:\r?\n)*+({_FIELD}(?:,{_FIELD})*+)"

IS_REJECTED = "status IN ('broken_quote', 'too_many_fields')"

# These two expressions use the columns ``record``, ``fields`` and ``width`` (the header's field count).
STATUS_EXPR = rf"""CASE
    WHEN contains(record, '"') AND record NOT RLIKE r'\A{VALID_FIELD}(?:,{VALID_FIELD})*+\z' THEN 'broken_quote'
    WHEN size(fields) > width THEN 'too_many_fields'
    WHEN size(fields) < width THEN 'short' ELSE 'ok' END"""
REJECTION_REASON_EXPR = """CASE status
    WHEN 'broken_quote' THEN format_string('broken quote in field %d', size(fields))
    WHEN 'too_many_fields' THEN format_string('%d fields under a header of %d', size(fields), width) END"""


def split_fields_expr(record_expr: str) -> str:
    """Return a SQL expression that splits a record into unquoted fields. Empty fields become NULL."""
    unquote_expr = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return f"""transform(
        IF(contains({record_expr}, '"'), regexp_extract_all(',' || {record_expr}, r',({_FIELD})'), split({record_expr}, ',')),
        field -> CASE WHEN field IN ('', '""') THEN NULL
            WHEN field LIKE '"%"' THEN {unquote_expr} ELSE field END)"""
