"""DuckDB reference SQL for the queries over the sales report exports."""

from larder.functions.menu import MENU_KEYWORDS
from larder.queries.common_sql import (
    split_csv_fields,
    number,
    null_if_missing,
    time,
    total,
    trim_whitespace,
    with_ctes,
)

_REQUIRED_HEADERS = ["Item", "Date", "Qty. Sold", "Document Number", "Transaction Type"]
_KEYWORDS = ", ".join(
    f"({priority}, '{category}', '{keyword}')"
    for priority, (category, keywords) in enumerate(MENU_KEYWORDS.items())
    for keyword in keywords
)
_REVENUE_WITHOUT_CURRENCY = (
    "regexp_replace(cells[list_position(header, 'Revenue')], '[$,]', '', 'g')"
)
_HEADING_WITHOUT_PREFIX = r"regexp_replace(heading, '^\$', '')"


def _cell(header: str) -> str:
    return f"cells[list_position(header, '{header}')]"


EXPORT_CTES = {
    "files": "SELECT * FROM export_files WHERE file_name GLOB 'SalesbyItemDetail*.csv'",
    "lines": rf"""
        SELECT *, {split_csv_fields("record")} AS cells FROM (
            SELECT file_name, line_no, regexp_replace(line_text, '^\x{{FEFF}}', '') AS record
            FROM export_lines JOIN files USING (file_name))""",
    "headers": f"""
        SELECT file_name, line_no AS header_line_no,
               [IF(title = 'Type', 'Transaction Type', title)
                FOR title IN [{trim_whitespace("cell")} FOR cell IN cells]] AS header,
               IF(header IS NULL, NULL, [title FOR title IN {_REQUIRED_HEADERS} IF NOT list_contains(header, title)]) AS missing
        FROM lines WHERE lower(record) LIKE '%item%' AND lower(record) LIKE '%date%'
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1""",
    "verdicts": """
        SELECT file_name, CASE
            WHEN header_line_no IS NULL THEN 'no_header'
            WHEN bool_or(contains(record, chr(65533))) THEN 'bad_encoding'
            WHEN len(missing) > 0 THEN 'missing_columns'
            WHEN bool_or(line_no >= header_line_no AND (cells IS NULL OR len(cells) > len(header))) THEN 'malformed'
            END AS reason, IF(reason IS NULL, 'accepted', 'skipped') AS status
        FROM files LEFT JOIN headers USING (file_name) LEFT JOIN lines USING (file_name)
        GROUP BY file_name, header_line_no, missing""",
    "roles": f"""
        SELECT file_name, line_no, {null_if_missing(_cell("Item"))} AS item, {time(_cell("Date"))} AS date,
               {number(_cell("Qty. Sold"))} AS qty_sold, {number(_REVENUE_WITHOUT_CURRENCY)} AS revenue,
               {null_if_missing(_cell("Document Number"))} AS document_number,
               {null_if_missing(_cell("Transaction Type"))} AS transaction_type,
               CASE WHEN line_no < header_line_no THEN 'preamble' WHEN line_no = header_line_no THEN 'header'
                    WHEN date IS NOT NULL THEN 'sale' WHEN {null_if_missing(_cell("Date"))} IS NOT NULL THEN 'bad_date'
                    WHEN item LIKE 'Total -%' THEN 'subtotal' WHEN item IS NOT NULL THEN 'heading'
                    ELSE 'other' END AS role
        FROM lines JOIN headers USING (file_name) JOIN verdicts USING (file_name) WHERE reason IS NULL""",
    "traced": """
        SELECT *, last_value(IF(role = 'heading', item, NULL) IGNORE NULLS) OVER so_far AS heading,
               count_if(role IN ('heading', 'subtotal')) OVER so_far - IF(role = 'subtotal', 1, 0) AS section
        FROM roles WINDOW so_far AS (PARTITION BY file_name ORDER BY line_no)""",
    "headings": f"""
        SELECT heading, lower({trim_whitespace("heading")}) AS folded, count(*) AS sale_rows
        FROM traced WHERE role = 'sale' GROUP BY ALL""",
    "keyword_hits": f"""
        SELECT heading, priority, category, bool_or(free) AS free FROM (
            SELECT heading, priority, category, regexp_matches(folded, '(^|[^a-z])' || word || '([^a-z]|$)') AS free
            FROM headings JOIN (VALUES {_KEYWORDS}) keywords(priority, category, word) ON contains(folded, word)
            UNION ALL SELECT heading, 0, 'Topping', true FROM headings WHERE folded LIKE '$%')
        GROUP BY ALL""",
    "catalogue": f"""
        SELECT heading, {trim_whitespace(_HEADING_WITHOUT_PREFIX)} AS product_name,
               coalesce(arg_min(category, priority), IF(heading IS NULL, 'Unknown', 'Other')) AS category, sale_rows
        FROM headings LEFT JOIN keyword_hits USING (heading) GROUP BY heading, sale_rows""",
    "sale_lines": """
        SELECT category, product_name, qty_sold, revenue, date, day(date)::INTEGER AS day,
               month(date)::INTEGER AS month, year(date)::INTEGER AS year, dayname(date) AS weekday,
               document_number, transaction_type, file_name AS source_file, line_no
        FROM traced JOIN catalogue ON traced.heading IS NOT DISTINCT FROM catalogue.heading WHERE role = 'sale'""",
    "clean_sales": "SELECT DISTINCT * EXCLUDE (line_no) FROM sale_lines",
    "file_sales": """
        SELECT DISTINCT source_file AS file_name, date,
               dense_rank() OVER (ORDER BY document_number, product_name, date, qty_sold) AS sale
        FROM sale_lines WHERE document_number IS NOT NULL""",
    "file_sizes": "SELECT file_name, count(*) AS size FROM file_sales GROUP BY ALL",
    "file_links": """
        SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS shared_sales,
               min(a.date) AS first_shared, max(a.date) AS last_shared
        FROM file_sales a JOIN file_sales b USING (sale) GROUP BY ALL""",
    "reachable": """
        SELECT file_name, file_name AS other FROM verdicts WHERE reason IS NULL
        UNION SELECT file_name, file_b FROM reachable JOIN file_links ON other = file_a""",
    "file_groups": "SELECT file_name, min(other) AS group_file, count(*) AS group_size FROM reachable GROUP BY ALL",
}

DETECT_HEADER_ROW = with_ctes(
    EXPORT_CTES,
    """
    SELECT file_name, header_line_no, array_to_string(header, '|') AS header_columns,
           IF(missing = [], '', array_to_string(missing, '|')) AS missing_columns,
           list_contains(header, 'Revenue') AS has_revenue
    FROM files LEFT JOIN headers USING (file_name)""",
)

INGEST_FILE_AUDIT = with_ctes(
    EXPORT_CTES,
    """
    SELECT file_name, status, reason, count(*) FILTER (role = 'sale') AS sale_rows
    FROM verdicts LEFT JOIN roles USING (file_name) GROUP BY ALL""",
)

REPORT_LINE_ROLES = with_ctes(
    EXPORT_CTES, "SELECT file_name, line_no, role, heading FROM traced"
)

FLATTEN_SALES_REPORT = with_ctes(EXPORT_CTES, "SELECT * FROM sale_lines")

DEDUPE_SALES = with_ctes(
    EXPORT_CTES,
    "SELECT * EXCLUDE (line_no), count(*) AS copies FROM sale_lines GROUP BY ALL",
)

SORT_SALES = with_ctes(
    EXPORT_CTES, "SELECT * FROM clean_sales ORDER BY date, product_name NULLS LAST"
)

SUBTOTAL_RECONCILIATION = with_ctes(
    EXPORT_CTES,
    f"""
    SELECT t.file_name, t.line_no, count(s.line_no) AS sale_rows,
           t.qty_sold AS reported_qty, {total("s.qty_sold")} AS detail_qty, reported_qty = detail_qty AS qty_matches,
           t.revenue AS reported_revenue, {total("s.revenue")} AS detail_revenue,
           reported_revenue = detail_revenue AS revenue_matches
    FROM traced t LEFT JOIN traced s ON s.file_name = t.file_name AND s.section = t.section AND s.role = 'sale'
    WHERE t.role = 'subtotal' GROUP BY t.file_name, t.line_no, t.qty_sold, t.revenue""",
)

CLASSIFY_PRODUCT = with_ctes(EXPORT_CTES, "SELECT * FROM catalogue")

CLASSIFY_WITH_CUSTOM_RULES = with_ctes(
    EXPORT_CTES,
    """
    SELECT heading, coalesce(arg_min(category, rule_no), IF(heading IS NULL, 'Unknown', 'Other')) AS category,
           min(rule_no) AS rule_no, sale_rows
    FROM headings LEFT JOIN menu_rules
        ON IF(at_start, starts_with(folded, lower(keyword)), contains(folded, lower(keyword)))
    GROUP BY heading, sale_rows""",
)

KEYWORD_CONFLICTS = with_ctes(
    EXPORT_CTES,
    """
    SELECT heading, arg_min(category, priority) AS category,
           string_agg(category, '|' ORDER BY priority) AS matched_categories,
           NOT arg_min(free, priority) AS inside_word_only, sale_rows
    FROM headings JOIN keyword_hits USING (heading)
    GROUP BY heading, sale_rows HAVING count(*) > 1 OR inside_word_only""",
)

CATEGORY_SALES_ROLLUP = with_ctes(
    EXPORT_CTES,
    f"""
    SELECT CASE grouping(year, month, category)
               WHEN 0 THEN 'month_category' WHEN 1 THEN 'month' WHEN 3 THEN 'year' WHEN 6 THEN 'category'
               ELSE 'total' END AS level,
           year, month, category, count(*) AS sale_rows, {total("qty_sold")} AS qty_sold, {total("revenue")} AS revenue,
           count(*) - count(revenue) AS rows_without_revenue, count(DISTINCT lower(product_name)) AS product_count
    FROM clean_sales GROUP BY GROUPING SETS (ROLLUP (year, month, category), (category))""",
)

MAIN_DISH_ATTACH_RATES = with_ctes(
    EXPORT_CTES,
    """
    SELECT lower(dish.product_name) AS product_name, count(DISTINCT document_number) AS documents,
           count(DISTINCT document_number) FILTER (extra.category = 'Topping') / documents AS topping_rate,
           count(DISTINCT document_number) FILTER (extra.category = 'Side') / documents AS side_rate,
           count(DISTINCT document_number) FILTER (extra.category = 'Drink') / documents AS drink_rate,
           count(DISTINCT document_number) FILTER (extra.category = 'Dessert') / documents AS dessert_rate
    FROM clean_sales dish JOIN clean_sales extra USING (document_number)
    WHERE dish.category = 'Main' AND dish.qty_sold > 0 AND extra.qty_sold > 0 GROUP BY 1""",
)

OVERLAPPING_EXPORTS = with_ctes(
    EXPORT_CTES,
    """
    SELECT file_a, file_b, a.size AS sales_a, b.size AS sales_b, shared_sales, first_shared, last_shared
    FROM file_links JOIN file_sizes a ON a.file_name = file_a JOIN file_sizes b ON b.file_name = file_b
    WHERE file_a < file_b""",
)

EXPORT_OVERLAP_GROUPS = with_ctes(
    EXPORT_CTES,
    """
    SELECT * FROM file_groups JOIN (
        SELECT group_file, count(DISTINCT sale) AS group_sales, count(sale) - group_sales AS surplus_sales
        FROM file_groups LEFT JOIN file_sales USING (file_name) GROUP BY group_file) USING (group_file)""",
)

SALES_WITHOUT_OVERLAP = with_ctes(
    EXPORT_CTES,
    """
    SELECT clean_sales.*,
           IF(document_number IS NULL, 1, count(DISTINCT source_file) OVER (PARTITION BY document_number)) AS file_count
    FROM clean_sales JOIN files ON file_name = source_file
    QUALIFY document_number IS NULL
        OR rank() OVER (PARTITION BY document_number ORDER BY arrived_at DESC, file_name DESC) = 1""",
)
