"""DuckDB reference queries for the loading, validation and cleaning jobs."""

from dutylens.plans.inputs_sql import (
    CLEANED,
    DAY,
    PARSED,
    UNCLEANED,
    number,
    build_query,
)

CLEAN_DECLARATIONS = build_query(
    CLEANED, "SELECT * EXCLUDE (imputed, price_per_kg, log_price, day) FROM cleaned"
)

VALIDATE_FILE_HEADERS = build_query(
    r"""headers AS (
        SELECT file_id, file_name, regexp_extract_all(
            regexp_extract(coalesce(content, ''), '^\x{FEFF}?(?:\r?\n)*((?:"[^"]*"|[^"\r\n])*)', 1),
            '(?:"[^"]*"|[^",])+') AS names
        FROM declaration_files)""",
    """checked AS (
        SELECT *, [name FOR name IN
                ['Declaration ID', 'HS6 Code', 'Country of Origin', 'Net Mass', 'Item Price']
            IF NOT list_has_any(names, [name, '"' || name || '"'])] AS missing_columns
        FROM headers)""",
    "SELECT file_id, file_name, len(missing_columns) = 0 AS is_valid, missing_columns FROM checked",
)

CLEANING_AUDIT = build_query(
    PARSED,
    """counted AS (
        SELECT coalesce(office_id, 'UNKNOWN') AS office_id,
            CASE WHEN product_code IS NULL OR origin IS NULL THEN 'missing_key'
                WHEN coalesce(net_mass, mass_median) <= 0 THEN 'bad_mass'
                WHEN coalesce(item_price, price_median) < 0 THEN 'negative_price'
                WHEN net_mass IS NULL OR item_price IS NULL THEN 'imputed' ELSE 'kept' END AS outcome,
            count(*) AS row_count
        FROM parsed, medians GROUP BY 1, 2)""",
    "SELECT *, row_count / sum(row_count) OVER (PARTITION BY office_id) AS office_share FROM counted",
)

REPEATED_DECLARATION_IDS = build_query(
    """versions AS (
        SELECT declaration_id, count(*) AS version_count
        FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM declarations) GROUP BY 1)""",
    """SELECT declaration_id, count(*) AS row_count, version_count,
        min(row_id) AS first_row_id, max(row_id) AS last_row_id
    FROM declarations JOIN versions USING (declaration_id) GROUP BY ALL HAVING count(*) > 1""",
)

UNKNOWN_PRODUCT_CODES = build_query(
    r"""unknown AS (
        SELECT product_code, count(*) AS row_count, count(DISTINCT origin) AS origin_count,
            replace(regexp_replace(trim(product_code, ' '), '\.0$', ''), '.', '') AS digits
        FROM declarations ANTI JOIN tariff_codes USING (product_code)
        WHERE product_code IS NOT NULL GROUP BY 1)""",
    """SELECT u.* EXCLUDE (digits), t.product_code AS suggested_code, t.description
    FROM unknown u LEFT JOIN tariff_codes t ON t.product_code = repeat('0', 6 - length(digits)) || digits""",
)

UNIT_PRICE_FEATURES = build_query(
    UNCLEANED,
    """SELECT row_id, net_mass, item_price, price_per_kg, log_price AS log_price_per_kg,
        ln(1 + greatest(0, net_mass)) AS log_mass
    FROM uncleaned""",
)

DATE_PARTS = f"""
    SELECT row_id, {DAY} AS decl_day, year(decl_day)::INT AS decl_year,
        month(decl_day)::INT AS decl_month, (isodow(decl_day) - 1)::INT AS decl_dayofweek
    FROM declarations"""

_MODE_SUBQUERY = "(SELECT {0} FROM declarations WHERE {0} IS NOT NULL GROUP BY 1 ORDER BY -count(*), 1 LIMIT 1)"

IMPUTE_CATEGORIES = f"""
    SELECT row_id, coalesce(product_code, 'UNKNOWN') AS product_constant,
        coalesce(origin, 'UNKNOWN') AS origin_constant,
        coalesce(product_code, {_MODE_SUBQUERY.format("product_code")}, 'UNKNOWN') AS product_frequent,
        coalesce(origin, {_MODE_SUBQUERY.format("origin")}, 'UNKNOWN') AS origin_frequent
    FROM declarations"""

_TEXT_COLUMNS = (
    "SELECT column_name FROM (DESCRIBE declarations) WHERE column_type = 'VARCHAR'"
)

PROFILE_INPUT_COLUMNS = build_query(
    """cells AS (
        FROM (SELECT COLUMNS(*)::TEXT FROM declarations)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))""",
    f"""read AS (
        SELECT *, {number("value")} AS number, count(*) OVER (PARTITION BY column_name, value) AS times FROM cells)""",
    f"""SELECT column_name,
        CASE WHEN count(value) = 0 THEN 'empty' WHEN count(number) < count(value) THEN 'string'
            WHEN bool_and(regexp_full_match(value, ' *[+-]?[0-9]+ *'))
                AND count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
            ELSE 'double' END AS inferred_type,
        count(times) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
        count(number) AS number_count,
        count(number) FILTER (regexp_matches(value, '^ *[+-]?0[0-9]')) AS leading_zero_count,
        min(number) AS min_number, max(number) AS max_number,
        first(value ORDER BY times DESC, value) FILTER (value IS NOT NULL AND number IS NULL) AS top_non_number
    FROM ({_TEXT_COLUMNS}) LEFT JOIN read USING (column_name) GROUP BY column_name""",
)
