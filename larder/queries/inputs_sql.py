"""DuckDB reference SQL for the loaders and input validation checks."""

from larder.queries.common_sql import (
    CSV_FIELD_PATTERN,
    HISTORY_CTES,
    WHITESPACE_PATTERN,
    split_csv_fields,
    name,
    number,
    null_if_missing,
    time,
    parse_timestamp,
    trim_whitespace,
    week,
    with_ctes,
)
from larder.queries.exports_sql import EXPORT_CTES

_CSV_RECORD_PATTERN = rf"({CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*)\n"
_CLEANED_HEADER = f"lower(replace({trim_whitespace('cell')}, chr(65279), ''))"
_COLUMN_NAME = f"replace(regexp_replace({_CLEANED_HEADER}, '{WHITESPACE_PATTERN}+', '_', 'g'), '.', '')"

# Columns where a parse failure affects the result, as (table, column, parser, effect).
_VALIDATION_RULES = (
    ("sales_history", "qty_sold", number, "set_to_zero"),
    ("sales_history", "sale_date", time, "row_dropped"),
    ("stock_history", "ingredient", name, "row_dropped"),
    ("stock_history", "stock", number, "row_dropped"),
    ("stock_history", "count_date", time, "row_dropped"),
    ("purchase_history", "order_date", time, "set_to_null"),
    ("purchase_history", "ingredient", name, "row_dropped"),
    ("purchase_history", "ordered_qty", number, "set_to_zero"),
    ("purchase_history", "expected_delivery", time, "set_to_null"),
    ("purchase_history", "received_date", time, "left_pending"),
)


def _cell(column: str) -> str:
    return f"cells[list_position(header, '{column}')]"


INPUT_CTES = {
    **HISTORY_CTES,
    "sheets": r"""
        SELECT *, regexp_replace(csv_text, '^\x{FEFF}', '') || chr(13) || chr(10) AS text,
               IF(kind = 'stock', ['ingredient', 'stock', 'date'],
                  ['date', 'ingredient', 'ordered_qty', 'expected_delivery']) AS required
        FROM sheet_files WHERE kind IN ('stock', 'purchase')""",
    "records": rf"""
        SELECT sheet_id, row_number() OVER (PARTITION BY sheet_id ORDER BY place) - 1 AS record_no,
               {split_csv_fields("record")} AS cells
        FROM (SELECT sheet_id, regexp_replace(unnest(found), '\r$', '') AS record,
                     generate_subscripts(found, 1) AS place
              FROM (SELECT sheet_id, regexp_extract_all(text, '{_CSV_RECORD_PATTERN}', 1) AS found FROM sheets))
        WHERE trim(record, ' ' || chr(9)) <> ''""",
    "sheet_headers": f"""
        SELECT sheet_id, [{_COLUMN_NAME} FOR cell IN arg_min(cells, record_no)] AS header, max(len(cells)) AS width
        FROM records GROUP BY sheet_id""",
    "checked_sheets": f"""
        SELECT sheet_id, kind, uploaded_at, header,
               [title FOR title IN required IF NOT list_contains(header, title)] AS missing,
               CASE WHEN NOT regexp_full_match(text, '(?:{_CSV_RECORD_PATTERN})*') OR width > len(header) THEN 'malformed'
                    WHEN header IS NULL THEN 'empty' WHEN len(missing) > 0 THEN 'missing_columns'
                    ELSE 'accepted' END AS status
        FROM sheets LEFT JOIN sheet_headers USING (sheet_id)""",
    "sheet_counts": f"""
        SELECT sheet_id, record_no, {name(_cell("ingredient"))} AS ingredient, {number(_cell("stock"))} AS stock,
               {time(_cell("date"))} AS date, uploaded_at
        FROM records JOIN checked_sheets USING (sheet_id)
        WHERE status = 'accepted' AND kind = 'stock' AND record_no > 0
          AND ingredient IS NOT NULL AND stock IS NOT NULL AND date IS NOT NULL""",
    "sheet_purchases": f"""
        SELECT sheet_id, record_no, {time(_cell("date"))} AS date, {name(_cell("ingredient"))} AS ingredient,
               coalesce({number(_cell("ordered_qty"))}, 0) AS ordered_qty,
               {time(_cell("expected_delivery"))} AS expected_delivery,
               {time(_cell("received_date"))} AS received_date, uploaded_at
        FROM records JOIN checked_sheets USING (sheet_id)
        WHERE status = 'accepted' AND kind = 'purchase' AND record_no > 0 AND ingredient IS NOT NULL""",
    "unread_cells": " UNION ALL ".join(
        f"""SELECT '{table}' AS source_table, '{column}' AS column_name, {column} AS raw_value,
                   IF({null_if_missing(column)} IS NULL, 'missing', 'unreadable') AS problem, '{effect}' AS effect
            FROM {table} WHERE {parser(column)} IS NULL"""
        for table, column, parser, effect in _VALIDATION_RULES
    ),
    "spellings": """
        SELECT ingredient, count(*) AS row_count
        FROM (SELECT ingredient FROM counts UNION ALL SELECT ingredient FROM purchases) GROUP BY ALL""",
    # DuckDB computes Levenshtein distance over bytes, so first map each distinct character to a unique byte.
    "alphabet": """
        SELECT string_agg(letter, '' ORDER BY code) AS letters, string_agg(chr(code), '' ORDER BY code) AS codes
        FROM (SELECT letter, CAST(row_number() OVER (ORDER BY letter) AS INTEGER) AS code FROM (
            SELECT DISTINCT unnest(regexp_extract_all(ingredient, '(?s).')) AS letter
            FROM (SELECT ingredient FROM spellings UNION SELECT ingredient FROM stock_policy)))""",
    "coded_spellings": """
        SELECT spellings.*, translate(ingredient, letters, codes) AS code FROM spellings JOIN alphabet ON true""",
    "coded_keys": """
        SELECT ingredient, translate(ingredient, letters, codes) AS code FROM stock_policy JOIN alphabet ON true""",
    "spelling_links": """
        SELECT a.ingredient AS one, b.ingredient AS another FROM coded_spellings a JOIN coded_spellings b
        ON CASE WHEN abs(len(a.code) - len(b.code)) <= 1 THEN levenshtein(a.code, b.code) = 1 END""",
    "variants": """
        SELECT ingredient, ingredient AS variant FROM spellings
        UNION SELECT ingredient, another FROM variants JOIN spelling_links ON variant = one""",
}

LOAD_SALES = with_ctes(
    INPUT_CTES,
    "SELECT product_name, qty_sold, date, document_number, source_file FROM sales",
)

LOAD_STOCK = with_ctes(INPUT_CTES, "SELECT * FROM counts")

LOAD_PURCHASE = with_ctes(INPUT_CTES, "SELECT * FROM purchases")

SHEET_HEADER_CHECK = with_ctes(
    INPUT_CTES,
    """
    SELECT sheet_id, kind, status,
           IF(status IN ('empty', 'malformed'), NULL, array_to_string(header, '|')) AS column_names,
           CASE status WHEN 'accepted' THEN '' WHEN 'missing_columns' THEN array_to_string(missing, '|')
           END AS missing_columns
    FROM checked_sheets""",
)

LOAD_COUNT_SHEETS = with_ctes(
    INPUT_CTES, "SELECT * EXCLUDE (uploaded_at) FROM sheet_counts"
)

LOAD_PURCHASE_SHEETS = with_ctes(
    INPUT_CTES,
    """
    SELECT * EXCLUDE (uploaded_at), received_date IS NULL AS pending FROM sheet_purchases""",
)

LOADER_QUARANTINE = with_ctes(
    INPUT_CTES,
    """
    SELECT *, count(*) AS cell_count FROM unread_cells
    WHERE effect <> 'left_pending' OR problem <> 'missing' GROUP BY ALL""",
)

CONFLICTING_COUNTS = with_ctes(
    INPUT_CTES,
    """
    SELECT ingredient, date, count(*) AS entries, count(DISTINCT stock) AS distinct_amounts, min(stock) AS min_stock,
           max(stock) AS max_stock, arg_max(stock, row_id) AS final_stock
    FROM counts GROUP BY ALL HAVING entries > 1""",
)

DUPLICATE_PURCHASES = with_ctes(
    INPUT_CTES,
    """
    SELECT row_id, min(row_id) OVER (PARTITION BY ingredient, date, ordered_qty, expected_delivery) AS first_row_id,
           ingredient, date, ordered_qty, IF(received_date IS NULL, 'pending', 'receipts') AS inflates
    FROM purchases WHERE date IS NOT NULL QUALIFY row_id > first_row_id""",
)

POLICY_COVERAGE = with_ctes(
    INPUT_CTES,
    f"""
    SELECT ingredient, ingredient IN (SELECT ingredient FROM stock_policy) AS in_policy,
           ingredient IN (SELECT ingredient FROM pack_sizes) AS has_pack_size,
           coalesce(counted, 0) AS count_rows, coalesce(bought, 0) AS purchase_rows, last_count_date,
           CASE WHEN ingredient <> lower({trim_whitespace("ingredient")}) THEN 'unmatchable_key'
                WHEN ingredient NOT IN (SELECT ingredient FROM stock_policy) THEN 'not_in_policy'
                WHEN counted IS NULL THEN 'never_counted'
                WHEN {week("last_count_date")} NOT IN (
                    SELECT DISTINCT {week("date")} FROM counts ORDER BY 1 DESC LIMIT 4) THEN 'stale'
                ELSE 'ok' END AS status
    FROM (SELECT ingredient FROM stock_policy UNION SELECT ingredient FROM pack_sizes
          UNION SELECT ingredient FROM spellings)
    LEFT JOIN (SELECT ingredient, count(*) AS counted, max(date) AS last_count_date FROM counts GROUP BY ALL)
        USING (ingredient)
    LEFT JOIN (SELECT ingredient, count(*) AS bought FROM purchases GROUP BY ALL) USING (ingredient)""",
)

INGREDIENT_NAME_MATCHES = with_ctes(
    INPUT_CTES,
    """
    SELECT n.ingredient, row_count, k.ingredient AS policy_ingredient, levenshtein(n.code, k.code)::INTEGER AS distance
    FROM coded_spellings n LEFT JOIN coded_keys k
        ON CASE WHEN abs(len(n.code) - len(k.code)) <= 2 THEN levenshtein(n.code, k.code) <= 2 END
    WHERE n.ingredient NOT IN (SELECT ingredient FROM stock_policy)
    QUALIFY row_number() OVER (PARTITION BY n.ingredient ORDER BY distance, k.ingredient) = 1""",
)

INGREDIENT_SPELLING_GROUPS = with_ctes(
    INPUT_CTES,
    """
    SELECT own.ingredient, own.row_count, first(variant ORDER BY other.row_count DESC, variant) AS canonical_name,
           count(*) AS group_size
    FROM variants JOIN spellings own USING (ingredient) JOIN spellings other ON other.ingredient = variant
    GROUP BY ALL""",
)

SHEET_EXTRA_COLUMNS = with_ctes(
    INPUT_CTES,
    f"""
    SELECT sheet_id, record_no, column_no::INTEGER AS column_no, kind, ingredient, date, column_name,
           {null_if_missing("cells[column_no]")} AS value
    FROM (SELECT sheet_id, record_no, ingredient, date FROM sheet_counts
          UNION ALL SELECT sheet_id, record_no, ingredient, date FROM sheet_purchases)
    JOIN records USING (sheet_id, record_no)
    JOIN (SELECT *, unnest(header) AS column_name, generate_subscripts(header, 1) AS column_no FROM checked_sheets)
        USING (sheet_id)
    WHERE column_no > list_position(header, column_name) OR NOT list_contains(
        IF(kind = 'stock', ['ingredient', 'stock', 'date'],
           ['date', 'ingredient', 'ordered_qty', 'expected_delivery', 'received_date']), column_name)""",
)

_DATE_FORMATS = [
    date_format + time_format
    for date_format in ("M/d/yyyy", "yyyy-M-d", "d/M/yyyy", "yyyy/M/d", "M/d/yy")
    for time_format in ("", " H:mm", " H:mm:ss", "TH:mm", "TH:mm:ss", " h:mm a")
]
_DATE_CTES = {
    "date_cells": f"""
        SELECT source, column_name, position, {trim_whitespace("cell")} AS text FROM (
            SELECT file_name AS source, 'Date' AS column_name, line_no AS position, {_cell("Date")} AS cell
            FROM lines JOIN headers USING (file_name) JOIN verdicts USING (file_name)
            WHERE reason IS NULL AND line_no > header_line_no
            UNION ALL
            SELECT sheet_id::VARCHAR, title, record_no, cells[list_position(header, title)]
            FROM records JOIN checked_sheets USING (sheet_id)
            JOIN (VALUES ('date'), ('expected_delivery'), ('received_date')) titles(title) ON true
            WHERE status = 'accepted' AND record_no > 0)
        WHERE {null_if_missing("cell")} IS NOT NULL""",
    "date_readings": f"""
        SELECT text, [{", ".join(parse_timestamp("text", fmt) for fmt in _DATE_FORMATS)}] AS times,
               list_position([moment IS NOT NULL FOR moment IN times], true) AS preferred
        FROM (SELECT DISTINCT text FROM date_cells)""",
}

INFER_DATE_FORMATS = with_ctes(
    {**EXPORT_CTES, **INPUT_CTES, **_DATE_CTES},
    f"""
    SELECT source, column_name, {_DATE_FORMATS}[chosen] AS date_format, count(*) AS cells, count(moment) AS read_cells,
           min(moment) AS first_date, max(moment) AS last_date
    FROM (SELECT *, first_value(preferred) OVER (PARTITION BY source, column_name ORDER BY position) AS chosen,
                 times[coalesce(chosen, preferred)] AS moment
          FROM date_cells JOIN date_readings USING (text))
    GROUP BY ALL""",
)
