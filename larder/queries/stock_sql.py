"""DuckDB reference SQL for the stock queries."""

from larder.queries.common_sql import QUANTITY, total, with_ctes
from larder.queries.consumption_sql import CONSUMPTION_CTES

STOCK_CTES = {
    **CONSUMPTION_CTES,
    "count_spans": """
        SELECT ingredient, min(date) AS first_date, max(date) AS last_date,
               first(stock ORDER BY date, row_id) AS opening_stock, last(stock ORDER BY date, row_id) AS closing_stock
        FROM counts GROUP BY ingredient""",
    "counted_days": """
        SELECT days.ingredient, day, stock, date AS counted_at
        FROM (SELECT ingredient, unnest(generate_series(first_date::DATE, last_date::DATE, INTERVAL 1 DAY))::DATE AS day
              FROM count_spans) days
        ASOF JOIN (SELECT ingredient, date, arg_max(stock, row_id) AS stock FROM counts GROUP BY ALL) c
            ON c.ingredient = days.ingredient AND (day + 1)::TIMESTAMP > date""",
    "lots": """
        SELECT ingredient, p.row_id AS purchase_row_id, received_date,
               least(ordered_qty, current_stock + ordered_qty - sum(ordered_qty) OVER (
                   PARTITION BY ingredient ORDER BY received_date DESC, p.row_id DESC)) AS remaining_qty,
               date_sub('day', received_date, stock_count_date) AS age_days
        FROM latest JOIN purchases p USING (ingredient) WHERE ordered_qty > 0 AND received_date <= stock_count_date
        QUALIFY remaining_qty > 0""",
}

LATEST_STOCK = with_ctes(STOCK_CTES, "SELECT * EXCLUDE (row_id) FROM latest")

STOCKOUT_SPELLS = with_ctes(
    STOCK_CTES,
    """
    SELECT first(row_id ORDER BY date, row_id) AS first_row_id, ingredient, min(date) AS started_at,
           max(date) AS last_empty_at, count(*) AS empty_counts, last(next_date ORDER BY date, row_id) AS restocked_at,
           date_sub('day', started_at, restocked_at) AS days_out
    FROM (SELECT *, lead(date) OVER in_order AS next_date, count(*) FILTER (stock > 0) OVER in_order AS spell
          FROM counts WINDOW in_order AS (PARTITION BY ingredient ORDER BY date, row_id))
    WHERE stock <= 0 GROUP BY ingredient, spell""",
)

INGREDIENT_BALANCE = with_ctes(
    STOCK_CTES,
    f"""
    SELECT ingredient, opening_stock, closing_stock,
           {total("ordered_qty", "received_date <= first_date")} AS received_before,
           {total("ordered_qty", "received_date > first_date AND received_date <= last_date")} AS received_within,
           {total("ordered_qty", "received_date > last_date")} AS received_after,
           (opening_stock + received_within - closing_stock)::{QUANTITY} AS net_consumption, longest_gap_days
    FROM count_spans LEFT JOIN purchases USING (ingredient)
    LEFT JOIN (SELECT ingredient, max(days_between_counts) AS longest_gap_days FROM intervals GROUP BY ALL)
        USING (ingredient)
    GROUP BY ingredient, opening_stock, closing_stock, longest_gap_days""",
)

ADJUSTMENT_CAUSES = with_ctes(
    STOCK_CTES,
    f"""
    SELECT *, CASE WHEN due_qty >= unexplained_qty THEN 'unrecorded_receipt' WHEN due_qty > 0 THEN 'partly_unrecorded'
                   ELSE 'stock_correction' END AS likely_cause
    FROM (SELECT i.row_id, i.ingredient, previous_count_date, current_count_date,
                 -estimated_consumption AS unexplained_qty, count(p.row_id) AS due_orders,
                 {total("ordered_qty")} AS due_qty
          FROM intervals i LEFT JOIN purchases p ON p.ingredient = i.ingredient AND received_date IS NULL
              AND expected_delivery > previous_count_date AND expected_delivery <= current_count_date
          WHERE adjustment_flag GROUP BY ALL)""",
)

DAILY_STOCK_POSITION = with_ctes(
    STOCK_CTES,
    f"""
    SELECT ingredient, day, stock AS last_counted_stock, (day - counted_at::DATE)::INTEGER AS days_since_count,
           {total("ordered_qty", "received_date > counted_at AND received_date < day + 1")} AS received_since_count,
           {total("ordered_qty", "date < day + 1 AND coalesce(received_date >= day + 1, true)")} AS on_order_qty
    FROM counted_days LEFT JOIN purchases USING (ingredient) GROUP BY ingredient, day, stock, counted_at""",
)

STOCK_AGE_BY_DELIVERY = with_ctes(
    STOCK_CTES,
    f"""
    SELECT * REPLACE (remaining_qty::{QUANTITY} AS remaining_qty) FROM lots
    UNION ALL
    SELECT ingredient, NULL, NULL, (current_stock - {total("remaining_qty")})::{QUANTITY} AS left_over, NULL
    FROM latest LEFT JOIN lots USING (ingredient) GROUP BY ingredient, current_stock HAVING left_over > 0""",
)
