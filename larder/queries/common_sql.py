"""DuckDB SQL builders for parsing raw text, and the CTEs shared by the reference queries."""

import re

_MISSING_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
QUANTITY = "DECIMAL(18, 6)"
# Matches one CSV field: quoted (with optional trailing text), unquoted, or empty.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"(?:[^,"\n][^,\n]*)?|[^,"\n][^,\n]*|)'
# Maps each date format token to its regex pattern and strptime directive.
_DATE_FORMAT_TOKENS = {
    "yyyy": (r"\d{4}", "%Y"),
    "yy": (r"\d\d", "%Y"),
    "M": (r"\d\d?", "%m"),
    "d": (r"\d\d?", "%d"),
    "H": (r"\d\d?", "%H"),
    "h": (r"\d\d?", "%I"),
    "mm": (r"\d\d", "%M"),
    "ss": (r"\d\d", "%S"),
    "a": ("[AP]M", "%p"),
}


def trim_whitespace(cell: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({cell}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def null_if_missing(cell: str) -> str:
    """Return SQL that replaces missing-value tokens with null."""
    return f"(CASE WHEN {cell} NOT IN ({_MISSING_TOKENS}) THEN {cell} END)"


def name(cell: str) -> str:
    """Return SQL that normalizes a name to trimmed lowercase, or null if it is missing."""
    return f"lower({trim_whitespace(null_if_missing(cell))})"


def number(cell: str) -> str:
    """Return SQL that parses text as a decimal, or null if it is invalid."""
    return rf"TRY_CAST(regexp_extract({trim_whitespace(cell)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS {QUANTITY})"


def time(cell: str) -> str:
    """Return SQL that parses text as a timestamp, or null if it is invalid."""
    pattern = r"^(\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?)([ T]\d\d?:\d\d(:\d\d)?)?$"
    formats = [
        date_fmt + time_fmt
        for date_fmt in ("%m/%d/%Y", "%Y-%m-%d")
        for time_fmt in ("", " %H:%M", " %H:%M:%S")
    ]
    parsed = f"try_strptime(replace(regexp_extract({trim_whitespace(cell)}, '{pattern}'), 'T', ' '), {formats})"
    return f"(CASE WHEN year({parsed}) BETWEEN 1678 AND 2261 THEN {parsed} END)"


def parse_timestamp(cell: str, fmt: str) -> str:
    """Return SQL that parses already trimmed text in the given format, such as ``M/d/yy h:mm a``."""
    tokens = re.findall("yyyy|yy|mm|ss|.", fmt)
    pattern, strptime_fmt = (
        "".join(_DATE_FORMAT_TOKENS.get(token, [token] * 2)[i] for token in tokens)
        for i in (0, 1)
    )
    normalized = (
        rf"regexp_replace({cell}, '^(\d+/\d+/)', '\120')" if "yy" in tokens else cell
    )
    parsed = f"try_strptime(IF(regexp_full_match({cell}, '{pattern}'), {normalized}, NULL), '{strptime_fmt}')"
    return f"(CASE WHEN year({parsed}) BETWEEN 1678 AND 2261 THEN {parsed} END)"


def split_csv_fields(record: str) -> str:
    """Return SQL that splits a CSV record into a list of fields: empty if blank, null if malformed."""
    quoted_pattern = """'(?s)^"((?:[^"]|"")*)"(.*)$'"""
    return f"""(CASE
        WHEN trim({record}, ' ' || chr(9)) = '' THEN []
        WHEN regexp_full_match({record}, '{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*') THEN [
            IF(cell LIKE '"%',
               replace(regexp_extract(cell, {quoted_pattern}, 1), '""', '"') || regexp_extract(cell, {quoted_pattern}, 2),
               cell)
            FOR cell IN regexp_extract_all({record} || ',', '({CSV_FIELD_PATTERN}),', 1)]
        END)"""


def week(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the Monday of its week."""
    return f"CAST(date_trunc('week', {timestamp}) AS DATE)"


def total(quantity: str, condition: str = "true") -> str:
    """Return SQL for the exact sum over rows matching the condition, defaulting to 0."""
    return f"CAST(coalesce(sum({quantity}) FILTER ({condition}), 0) AS {QUANTITY})"


def order_quantity(shortfall: str) -> str:
    """Return SQL that rounds the shortfall up to a multiple of ``order_multiple``, using integer millionths."""
    scaled_shortfall, scaled_multiple = (
        f"(({value})::DECIMAL(30, 6) * 1000000)::HUGEINT"
        for value in (shortfall, "order_multiple")
    )
    return f"""CAST(CASE
        WHEN coalesce({shortfall}, 0) <= 0 THEN 0
        WHEN order_multiple <= 0 THEN {shortfall}
        ELSE CAST(({scaled_shortfall} + {scaled_multiple} - 1) // {scaled_multiple} * {scaled_multiple} // 1000000 AS BIGINT) END AS {QUANTITY})"""


def with_ctes(ctes: dict[str, str], query: str) -> str:
    """Prepend a WITH clause containing the CTEs that ``query`` references, directly or transitively."""
    referencing_sql, required_ctes = query, []
    for cte_name, body in reversed(ctes.items()):
        if re.search(rf"\b(FROM|JOIN) {cte_name}\b", referencing_sql):
            required_ctes.insert(0, f"{cte_name} AS MATERIALIZED ({body})")
            referencing_sql += f" {body} "
    return (
        f"WITH RECURSIVE {', '.join(required_ctes)} {query}" if required_ctes else query
    )


HISTORY_CTES = {
    "sales": f"""
        SELECT {name("product_name")} AS product_name, coalesce({number("qty_sold")}, 0) AS qty_sold,
               {number("revenue")} AS revenue, {time("sale_date")} AS date,
               {null_if_missing("document_number")} AS document_number, {null_if_missing("transaction_type")} AS transaction_type,
               {null_if_missing("source_file")} AS source_file, entered_at
        FROM sales_history WHERE date IS NOT NULL""",
    "counts": f"""
        SELECT * FROM (
            SELECT row_id, {name("ingredient")} AS ingredient, {number("stock")} AS stock,
                   {time("count_date")} AS date
            FROM stock_history)
        WHERE ingredient IS NOT NULL AND stock IS NOT NULL AND date IS NOT NULL""",
    "purchases": f"""
        SELECT row_id, {time("order_date")} AS date, {name("ingredient")} AS ingredient,
               coalesce({number("ordered_qty")}, 0) AS ordered_qty, {time("expected_delivery")} AS expected_delivery,
               {time("received_date")} AS received_date
        FROM purchase_history WHERE {null_if_missing("ingredient")} IS NOT NULL""",
    "latest": """
        SELECT ingredient, stock AS current_stock, date AS stock_count_date, row_id FROM counts
        QUALIFY row_number() OVER (PARTITION BY ingredient ORDER BY date DESC, row_id DESC) = 1""",
    "weekly_sales": f"""
        SELECT {week("date")} AS period_start, {total("qty_sold")} AS total_sold_qty,
               count(DISTINCT product_name) AS product_count
        FROM sales GROUP BY ALL""",
}
