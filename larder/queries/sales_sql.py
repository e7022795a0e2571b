"""DuckDB reference SQL for the sales history queries."""

from larder.queries.common_sql import HISTORY_CTES, QUANTITY, total, week, with_ctes

SALES_CTES = {
    **HISTORY_CTES,
    "product_weeks": f"""
        SELECT {week("date")} AS period_start, product_name, {total("qty_sold")} AS qty_sold FROM sales GROUP BY ALL""",
    "product_days": f"SELECT date::DATE AS day, product_name, {total('qty_sold')} AS qty_sold FROM sales GROUP BY ALL",
    "baskets": """
        SELECT *, count(*) OVER (PARTITION BY product_name) AS size FROM (
            SELECT DISTINCT document_number, product_name FROM sales
            WHERE product_name IS NOT NULL AND document_number IS NOT NULL AND qty_sold > 0)""",
}

PERIOD_SALES = with_ctes(SALES_CTES, "SELECT * FROM weekly_sales")

TOP_PRODUCTS_PER_WEEK = with_ctes(
    SALES_CTES,
    """
    SELECT period_start,
           row_number() OVER (PARTITION BY period_start ORDER BY qty_sold DESC, product_name)::INTEGER AS position,
           product_name, qty_sold, qty_sold::DOUBLE / nullif(total_sold_qty, 0) AS week_share
    FROM product_weeks JOIN weekly_sales USING (period_start) WHERE product_name IS NOT NULL QUALIFY position <= 10""",
)

PRODUCT_ABC_CLASSES = with_ctes(
    SALES_CTES,
    f"""
    SELECT product_name, revenue, position, so_far::DOUBLE / overall AS cumulative_share,
           CASE WHEN (so_far - revenue) * 100 < overall * 80 THEN 'A'
                WHEN (so_far - revenue) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM (SELECT *, row_number() OVER best_first AS position, sum(revenue) OVER best_first AS so_far,
                 sum(revenue) OVER () AS overall
          FROM (SELECT product_name, {total("revenue")} AS revenue FROM sales GROUP BY ALL)
          WHERE product_name IS NOT NULL AND revenue > 0 WINDOW best_first AS (ORDER BY revenue DESC, product_name))""",
)

WEEKDAY_SALES_PROFILE = with_ctes(
    SALES_CTES,
    f"""
    SELECT product_name, dayname(day) AS weekday, count(*) AS trading_days, {total("qty_sold")} AS qty_sold,
           avg(coalesce(qty_sold, 0)::DOUBLE) AS avg_qty
    FROM (SELECT product_name, min(day) AS first_day, max(day) AS final_day FROM product_days GROUP BY ALL)
    JOIN (SELECT DISTINCT day FROM product_days) ON day BETWEEN first_day AND final_day
    LEFT JOIN product_days USING (product_name, day) WHERE product_name IS NOT NULL GROUP BY 1, 2""",
)

PRODUCT_WEEKLY_TREND = with_ctes(
    SALES_CTES,
    f"""
    SELECT *, (qty_sold - lag(qty_sold) OVER in_order)::{QUANTITY} AS week_change,
           avg(qty_sold::DOUBLE) OVER (in_order ROWS 3 PRECEDING) AS avg_qty_4_weeks,
           lag(qty_sold, 52) OVER in_order AS qty_year_before
    FROM (SELECT product_name, period_start, coalesce(qty_sold, 0) AS qty_sold
          FROM (SELECT product_name,
                       unnest(generate_series(min(period_start), max(period_start), INTERVAL 7 DAY))::DATE
                           AS period_start
                FROM product_weeks WHERE product_name IS NOT NULL GROUP BY product_name)
          LEFT JOIN product_weeks USING (product_name, period_start))
    WINDOW in_order AS (PARTITION BY product_name ORDER BY period_start)""",
)

PRODUCT_PRICE_AND_REFUNDS = with_ctes(
    SALES_CTES,
    f"""
    SELECT product_name, date_trunc('month', date)::DATE AS month_start,
           {total("qty_sold", "qty_sold > 0")} AS sold_qty, {total("-qty_sold", "qty_sold < 0")} AS refunded_qty,
           refunded_qty::DOUBLE / nullif(sold_qty, 0) AS refund_rate,
           sum(revenue::DOUBLE) FILTER (priced) / sum(qty_sold) FILTER (priced) AS avg_unit_price,
           max(revenue::DOUBLE / nullif(qty_sold, 0)) FILTER (priced) AS max_unit_price
    FROM (SELECT *, qty_sold > 0 AND revenue IS NOT NULL AS priced FROM sales)
    WHERE product_name IS NOT NULL GROUP BY 1, 2""",
)

PRODUCTS_SOLD_TOGETHER = with_ctes(
    SALES_CTES,
    """
    SELECT a.product_name AS product_a, b.product_name AS product_b, a.size AS baskets_a, b.size AS baskets_b,
           count(*) AS baskets_both,
           count(*) * (SELECT count(DISTINCT document_number) FROM baskets) / (a.size * b.size) AS lift
    FROM baskets a JOIN baskets b USING (document_number) WHERE a.product_name < b.product_name
    GROUP BY 1, 2, 3, 4 HAVING baskets_both >= 3""",
)
