"""DuckDB reference SQL for the ordering queries."""

from larder.queries.common_sql import QUANTITY, order_quantity, total, week, with_ctes
from larder.queries.consumption_sql import CONSUMPTION_CTES

ORDERING_CTES = {
    **CONSUMPTION_CTES,
    "policy": """
        SELECT ingredient, required_stock, coalesce(order_multiple, 1) AS order_multiple
        FROM stock_policy LEFT JOIN pack_sizes USING (ingredient)""",
    "pending": f"""
        SELECT ingredient, {total("ordered_qty")} AS pending_order_qty, min(expected_delivery) AS next_expected_delivery
        FROM purchases WHERE received_date IS NULL GROUP BY ingredient""",
    "positions": f"""
        SELECT *, (current_stock + pending_order_qty)::{QUANTITY} AS effective_stock,
               IF(required_stock IS NULL, NULL, greatest(required_stock - effective_stock, 0))::{QUANTITY}
                   AS raw_order_suggestion,
               {order_quantity("raw_order_suggestion")} AS suggested_order_qty,
               IF(suggested_order_qty > 0, 'Order', 'OK') AS order_status
        FROM (SELECT policy.*, coalesce(current_stock, 0) AS current_stock, stock_count_date,
                     coalesce(pending_order_qty, 0) AS pending_order_qty, next_expected_delivery
              FROM policy LEFT JOIN latest USING (ingredient) LEFT JOIN pending USING (ingredient))""",
    "suggestions": """
        SELECT ingredient, order_status, suggested_order_qty, current_stock, pending_order_qty, effective_stock,
               required_stock, raw_order_suggestion, coalesce(avg_daily_consumption, 0) AS avg_daily_consumption,
               coalesce(avg_period_consumption, 0) AS avg_period_consumption,
               coalesce(total_recent_consumption, 0) AS total_recent_consumption,
               coalesce(periods_used, 0) AS periods_used, stock_count_date, next_expected_delivery,
               coalesce(adjustment_count_recent, 0) AS adjustment_count_recent, order_multiple
        FROM positions LEFT JOIN recent USING (ingredient)""",
    "overdue": """
        SELECT row_id, ingredient, ordered_qty, expected_delivery,
               (today - expected_delivery::DATE)::INTEGER AS days_overdue
        FROM purchases JOIN (SELECT max(date)::DATE AS today FROM purchases) ON expected_delivery < today
        WHERE received_date IS NULL""",
    "past_stock": f"""
        SELECT period_start, grid.ingredient, required_stock, order_multiple, coalesce(stock, 0) AS current_stock,
               date AS stock_count_date
        FROM (SELECT * FROM policy JOIN (SELECT DISTINCT {week("date")} AS period_start FROM counts) ON true) grid
        ASOF LEFT JOIN (SELECT ingredient, date, arg_max(stock, row_id) AS stock FROM counts GROUP BY ALL) c
            ON c.ingredient = grid.ingredient AND (period_start + 7)::TIMESTAMP > date""",
    "replay": f"""
        SELECT ingredient, 0 AS week_no, 0::{QUANTITY} AS demand, 0::{QUANTITY} AS unmet, 0::{QUANTITY} AS ordered,
               greatest(required_stock, 0) AS stock
        FROM policy WHERE required_stock IS NOT NULL
        UNION ALL
        SELECT ingredient, week_no, demand, unmet, {order_quantity("required_stock - remaining")} AS refill,
               remaining + refill
        FROM (SELECT w.ingredient, w.week_no, consumption_for_average AS demand,
                     greatest(consumption_for_average - stock, 0) AS unmet,
                     greatest(stock - consumption_for_average, 0) AS remaining
              FROM replay r JOIN numbered_weeks w ON w.ingredient = r.ingredient AND w.week_no = r.week_no + 1)
        JOIN policy USING (ingredient)""",
}

ORDER_SUGGESTION = with_ctes(ORDERING_CTES, "SELECT * FROM suggestions")

SORT_ORDER_SUGGESTIONS = (
    f"{ORDER_SUGGESTION} ORDER BY order_status, suggested_order_qty DESC, ingredient"
)

POLICY_TABLE = with_ctes(ORDERING_CTES, "SELECT * FROM policy")

ORDER_POSITIONS = with_ctes(ORDERING_CTES, "SELECT * FROM positions")

RANKED_ORDER_SUGGESTIONS = with_ctes(
    ORDERING_CTES,
    """
    SELECT ingredient, row_number() OVER (ORDER BY order_status, suggested_order_qty DESC, ingredient) AS position,
           order_status, suggested_order_qty, position <= 30 AS in_preview
    FROM positions""",
)

ORDERS_WITH_LATE_RECEIPTS = with_ctes(
    ORDERING_CTES,
    f"""
    SELECT ingredient, current_stock, pending_order_qty, received_since_count, suggested_order_qty,
           {order_quantity("required_stock - effective_stock - received_since_count")} AS adjusted_order_qty,
           (suggested_order_qty - adjusted_order_qty)::{QUANTITY} AS avoided_qty
    FROM (SELECT positions.*,
                 {total("ordered_qty", "received_date > coalesce(stock_count_date, '-infinity')")}
                     AS received_since_count
          FROM positions LEFT JOIN purchases USING (ingredient) GROUP BY ALL)""",
)

DAYS_OF_COVER = with_ctes(
    ORDERING_CTES,
    """
    SELECT ingredient, current_stock, avg_daily_consumption,
           greatest(current_stock, 0) / nullif(avg_daily_consumption, 0) AS days_of_cover,
           greatest(effective_stock, 0) / nullif(avg_daily_consumption, 0) AS days_with_pending,
           (next_expected_delivery::DATE - stock_count_date::DATE)::INTEGER AS days_to_delivery,
           current_stock > 0 AND periods_used > 0 AND total_recent_consumption = 0 AS idle
    FROM suggestions""",
)

ORDER_HISTORY_BACKFILL = with_ctes(
    ORDERING_CTES,
    f"""
    SELECT period_start, ingredient, current_stock, stock_count_date, pending_order_qty,
           {order_quantity("required_stock - current_stock - pending_order_qty")} AS suggested_order_qty,
           IF(suggested_order_qty > 0, 'Order', 'OK') AS order_status
    FROM (SELECT s.*, {total("ordered_qty")} AS pending_order_qty
          FROM past_stock s LEFT JOIN purchases p ON p.ingredient = s.ingredient AND p.date < period_start + 7
              AND coalesce(received_date, 'infinity') >= period_start + 7
          GROUP BY ALL)""",
)

PENDING_ORDERS = with_ctes(
    ORDERING_CTES,
    """
    SELECT * EXCLUDE (received_date) FROM purchases WHERE received_date IS NULL""",
)

PENDING_SUMMARY = with_ctes(ORDERING_CTES, "SELECT * FROM pending")

OVERDUE_ORDERS = with_ctes(
    ORDERING_CTES,
    f"""
    SELECT overdue.*,
           order_status IS NOT DISTINCT FROM 'OK'
               AND {order_quantity("required_stock - effective_stock + overdue_qty")} > 0
               AS hides_order
    FROM overdue
    JOIN (SELECT ingredient, {total("ordered_qty")} AS overdue_qty FROM overdue GROUP BY ALL) USING (ingredient)
    LEFT JOIN positions USING (ingredient)""",
)

DELIVERY_LEAD_TIMES = with_ctes(
    ORDERING_CTES,
    """
    SELECT ingredient, count(*) AS deliveries, avg(days) AS mean_lead_days, median(days) AS median_lead_days,
           max(days)::INTEGER AS max_lead_days, count(expected_delivery) AS promised,
           count(*) FILTER (received_date::DATE > expected_delivery::DATE) AS late,
           late / nullif(promised, 0) AS late_share
    FROM (SELECT *, received_date::DATE - date::DATE AS days FROM purchases)
    WHERE days IS NOT NULL GROUP BY ingredient""",
)

POLICY_BACKTEST = with_ctes(
    ORDERING_CTES,
    f"""
    SELECT ingredient, count(*) AS weeks, count(*) FILTER (unmet > 0) AS short_weeks,
           count(*) FILTER (ordered > 0) AS orders_placed, {total("demand")} AS total_demand,
           {total("unmet")} AS unmet_qty, {total("ordered")} AS ordered_qty, arg_max(stock, week_no) AS closing_stock
    FROM replay WHERE week_no > 0 GROUP BY ingredient""",
)
