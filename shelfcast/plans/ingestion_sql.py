"""DuckDB reference SQL for the ingestion queries."""

from collections.abc import Callable

from shelfcast.functions.headers import HEADER_ALIASES, Aliases, extend_aliases
from shelfcast.plans.ingestion import FRANCHISE_ALIASES


def _nullify_missing(cell: str) -> str:
    return f"CASE WHEN {cell} NOT IN ('', 'NA', 'N/A', 'null', 'NaN') THEN {cell} END"


def _parse_number(cell: str) -> str:
    text = f"trim({cell}, ' ')"
    return rf"""
        CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def _parse_count(cell: str) -> str:
    return f"try_cast(trunc({_parse_number(cell)}) AS BIGINT)"


def _parse_flag(cell: str) -> str:
    return f"""
        CASE lower(trim({cell}, ' ')) WHEN 'true' THEN 1 WHEN 'false' THEN 0
             ELSE try_cast({_parse_count(cell)} AS INT) END"""


def _parse_timestamp(cell: str) -> str:
    text = f"trim({cell}, ' ')"
    return rf"""
        CASE WHEN contains({text}, '0000') THEN NULL
             WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)?')
             THEN try_cast({text} AS TIMESTAMP)
             WHEN regexp_full_match({text}, '\d\d/\d\d/\d{{4}}')
             THEN try_strptime({text}, '%m/%d/%Y') END"""


def _parse_franchise_timestamp(cell: str) -> str:
    text = f"trim({cell}, ' ')"
    return rf"""
        coalesce({_parse_timestamp(cell)}, CASE
            WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}') AND NOT contains({text}, '0000')
            THEN coalesce(try_strptime({text}, '%m/%d/%Y'), try_strptime({text}, '%d/%m/%Y'))
            WHEN regexp_full_match({text}, '\d{{4}}/\d\d?/\d\d?') AND NOT contains({text}, '0000')
            THEN try_strptime({text}, '%Y/%m/%d') END)"""


def _build_clean_sql(
    keys: str, timestamp_parser: Callable[[str], str] = _parse_timestamp
) -> str:
    """Build SQL to clean ``cells``, which has ``has_price`` and each canonical column as text."""
    return f"""
SELECT *, units_sold * price AS revenue, units_sold > inventory_level AS stockout_flag
FROM (
    SELECT {keys}, {timestamp_parser("date")} AS date,
           {_nullify_missing("store_id")} AS store_id, {_nullify_missing("product_id")} AS product_id,
           {_nullify_missing("category")} AS category, {_nullify_missing("region")} AS region,
           coalesce({_parse_count("units_sold")}, 0) AS units_sold,
           coalesce({_parse_count("inventory_level")}, 0) AS inventory_level,
           CASE WHEN has_price THEN coalesce({_parse_number("price")}, 0) END AS price,
           if({_nullify_missing("is_promo")} IS NULL, 0, {_parse_flag("is_promo")}) AS is_promo,
           if({_nullify_missing("is_holiday")} IS NULL, 0, {_parse_flag("is_holiday")}) AS is_holiday
    FROM cells
)
WHERE is_promo IS NOT NULL AND is_holiday IS NOT NULL"""


CLEAN_STORE_FEED = f"""
WITH cells AS (
    SELECT *, holiday_promotion AS is_promo, holiday_promotion AS is_holiday, true AS has_price
    FROM feed_rows
) {_build_clean_sql("line_id")}"""

QUARANTINED_FEED_LINES = f"""
SELECT * FROM feed_rows
WHERE {_nullify_missing("holiday_promotion")} IS NOT NULL AND {_parse_flag("holiday_promotion")} IS NULL"""

FEED_CELL_QUALITY = f"""
WITH cells AS (
    SELECT line_id, {_nullify_missing("store_id")} AS store_id, column_name, {_nullify_missing("cell")} AS cell
    FROM feed_rows UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (date, inventory_level, units_sold, price, holiday_promotion))
), marked AS (
    SELECT *, cell IS NOT NULL AND CASE column_name
        WHEN 'date' THEN {_parse_timestamp("cell")} IS NULL
        WHEN 'price' THEN {_parse_number("cell")} IS NULL
        WHEN 'holiday_promotion' THEN {_parse_flag("cell")} IS NULL
        ELSE {_parse_count("cell")} IS NULL END AS unreadable
    FROM cells
)
SELECT store_id, column_name, count(*) AS line_count, count(*) - count(cell) AS missing_count,
       count(*) FILTER (unreadable) AS unreadable_count,
       arg_min(cell, line_id) FILTER (unreadable) AS example
FROM marked GROUP BY ALL"""

_LINES_CTE = r"""
lines AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (
        SELECT file_id,
               regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS parts
        FROM export_files)
),
records AS (
    SELECT file_id, line, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no
    FROM lines WHERE line_no = 1 OR line <> ''
)"""


def _build_roles_cte(aliases: Aliases) -> str:
    alias_rows = ", ".join(
        f"('{role}', '{alias}', {priority})"
        for role, role_aliases in aliases.items()
        for priority, alias in enumerate(role_aliases)
    )
    return rf"""{_LINES_CTE},
parsed AS (
    SELECT file_id, record_no, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda cell: if(cell[1] = '"',
                        replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"'),
                        cell)) AS parts
    FROM records
),
headers AS (
    SELECT file_id, trim(unnest(parts)) AS header, generate_subscripts(parts, 1) AS place
    FROM parsed WHERE record_no = 0
),
aliases(role, alias, preference) AS (VALUES {alias_rows}),
roles AS (
    SELECT file_id, role, header, place
    FROM headers JOIN aliases ON contains(replace(lower(header), ' ', ''), replace(alias, ' ', ''))
    QUALIFY row_number() OVER (
        PARTITION BY file_id, role ORDER BY lower(header) <> alias, preference, place) = 1
),
layouts AS (
    SELECT file_id, map(list(role), list(place)) AS places FROM roles GROUP BY file_id
    HAVING count(*) FILTER (role IN ('date', 'store_id', 'product_id')) = 3
)"""


_ROLES_CTE = _build_roles_cte(HEADER_ALIASES)

RESOLVE_EXPORT_HEADERS = f"""
WITH {_ROLES_CTE}
SELECT file_id, role, header, file_id IN (SELECT file_id FROM layouts) AS accepted
FROM (SELECT file_id, unnest({list(HEADER_ALIASES)}) AS role FROM export_files)
LEFT JOIN roles USING (file_id, role)"""

REJECTED_EXPORT_FILES = f"""
WITH {_ROLES_CTE}, found AS (SELECT file_id, list(role) AS found FROM roles GROUP BY file_id)
SELECT file_id, file_name, received_at,
       CASE WHEN body <> '' THEN 'no column for ' || array_to_string(list_filter(
                ['date', 'store_id', 'product_id'],
                lambda role: NOT list_contains(coalesce(found, []), role)), ', ')
            ELSE 'empty file' END AS reason
FROM export_files LEFT JOIN found USING (file_id)
WHERE file_id NOT IN (SELECT file_id FROM layouts)"""

_EXPORT_CELLS_CTE = """
cells AS (
    SELECT file_id, record_no, places['price'] IS NOT NULL AS has_price,
           parts[places['date']] AS date, parts[places['store_id']] AS store_id,
           parts[places['product_id']] AS product_id,
           if(places['category'] IS NULL, 'UNKNOWN', parts[places['category']]) AS category,
           if(places['region'] IS NULL, 'UNKNOWN', parts[places['region']]) AS region,
           parts[places['units_sold']] AS units_sold,
           parts[places['inventory_level']] AS inventory_level, parts[places['price']] AS price,
           parts[places['is_promo']] AS is_promo, parts[places['is_holiday']] AS is_holiday
    FROM parsed JOIN layouts USING (file_id) WHERE record_no > 0
)"""

CLEAN_EXPORT_FILES = f"""WITH {_ROLES_CTE}, {_EXPORT_CELLS_CTE} {_build_clean_sql("file_id, record_no")}"""

RECOVERED_EXPORT_RECORDS = f"""
WITH usual AS ({CLEAN_EXPORT_FILES}),
repaired AS (
    WITH {_build_roles_cte(extend_aliases(FRANCHISE_ALIASES))}, {_EXPORT_CELLS_CTE}
    {_build_clean_sql("file_id, record_no", _parse_franchise_timestamp)}
)
SELECT changed.file_id, changed.record_no,
       if(usual.file_id IS NULL, 'inserted', 'updated') AS origin,
       changed.* EXCLUDE (file_id, record_no)
FROM (FROM repaired EXCEPT FROM usual) changed LEFT JOIN usual USING (file_id, record_no)"""

LANDED_EXPORT_RECORDS = f"""
WITH {_LINES_CTE},
newest AS (
    SELECT file_name, max(file_id) AS file_id, count(*) AS deliveries FROM export_files GROUP BY ALL
)
SELECT file_name, r.record_no, file_id, deliveries, h.line AS header, r.line AS record
FROM newest JOIN records r USING (file_id) JOIN records h USING (file_id)
WHERE h.record_no = 0 AND r.record_no > 0"""

PUBLISHED_CONTROL_TOTALS = """
WITH published AS (
    SELECT 'inventory_clean' AS table_name, store_id, category, date, units_sold::DOUBLE AS value
    FROM store_days
    UNION ALL
    SELECT 'forecast', store_id, category, date, CASE WHEN isfinite(forecast) THEN forecast END
    FROM plan_forecasts
)
SELECT table_name, nullif(store_id, '') AS store_id, nullif(category, '') AS category,
       count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       coalesce(sum(value), 0) AS total
FROM published GROUP BY 1, 2, 3"""
