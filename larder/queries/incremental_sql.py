"""DuckDB reference SQL for the expected contents of the stored tables after an incremental update."""

import re

from larder.queries.common_sql import QUANTITY, name, order_quantity, with_ctes
from larder.queries.consumption_sql import PERIOD_REPORT
from larder.queries.inputs_sql import INPUT_CTES
from larder.queries.ordering_sql import ORDERING_CTES

_CUTOFF = """(
    SELECT max(entered_at) - INTERVAL 28 DAY FROM (
        SELECT entered_at FROM sales_history UNION ALL SELECT entered_at FROM stock_history
        UNION ALL SELECT entered_at FROM purchase_history))"""
_INITIAL_REPORT = re.sub(
    r"FROM (\w+_history)",
    rf"FROM (SELECT * FROM \1 WHERE entered_at <= {_CUTOFF})",
    PERIOD_REPORT,
)
_SAME_MEASURES = " AND ".join(
    f"earlier.{measure} = later.{measure}"
    for measure in (
        "estimated_consumption",
        "consumption_for_average",
        "count_intervals",
        "adjustment_count",
        "total_sold_qty",
        "product_count",
    )
)

PERIOD_REPORT_UPSERT = f"""
    SELECT later.*, CASE WHEN earlier.ingredient IS NULL THEN 'inserted' WHEN {_SAME_MEASURES} THEN 'unchanged'
                         ELSE 'updated' END AS change
    FROM ({PERIOD_REPORT}) later LEFT JOIN ({_INITIAL_REPORT}) earlier USING (period_start, ingredient)"""

MERGE_COUNT_SHEETS = with_ctes(
    INPUT_CTES,
    """
    SELECT ingredient, date, coalesce(uploaded.stock, previous_stock) AS stock, previous_stock, sheet_id,
           CASE WHEN previous_stock IS NULL THEN 'inserted' WHEN previous_stock <> uploaded.stock THEN 'updated'
                ELSE 'unchanged' END AS change
    FROM (SELECT ingredient, date, arg_max(stock, row_id) AS previous_stock FROM counts GROUP BY ALL)
    FULL JOIN (SELECT * FROM sheet_counts QUALIFY row_number() OVER (
        PARTITION BY ingredient, date ORDER BY uploaded_at DESC, sheet_id DESC, record_no DESC) = 1) uploaded
        USING (ingredient, date)""",
)

MERGE_PURCHASE_SHEETS = with_ctes(
    INPUT_CTES,
    """
    SELECT date, ingredient, ordered_qty, expected_delivery, received_date, row_id, NULL::BIGINT AS sheet_id,
           NULL::BIGINT AS record_no, 'kept' AS change
    FROM purchases ANTI JOIN sheet_purchases USING (ingredient, date)
    UNION ALL
    SELECT date, ingredient, ordered_qty, expected_delivery, received_date, NULL, sheet_id, record_no,
           IF(known, 'replaced', 'inserted')
    FROM sheet_purchases
    LEFT JOIN (SELECT DISTINCT ingredient, date, true AS known FROM purchases) USING (ingredient, date)
    WHERE date IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY ingredient, date ORDER BY uploaded_at DESC, sheet_id DESC) = 1""",
)

PLACE_ORDERS_JOB = with_ctes(
    ORDERING_CTES,
    f"""
    SELECT ingredient, IF({name("ingredient")} = ingredient, 'placed', 'held') AS action, suggested_order_qty,
           IF(action = 'placed', today, NULL) AS order_date,
           order_date + IF(lead < 0, 0, ceil(lead))::INTEGER AS expected_delivery,
           (pending_order_qty + IF(action = 'placed', suggested_order_qty, 0))::{QUANTITY} AS pending_after,
           {order_quantity("required_stock - current_stock - pending_after")} AS remaining_order_qty
    FROM positions
    LEFT JOIN (SELECT ingredient, median(received_date::DATE - date::DATE) AS lead FROM purchases GROUP BY ALL)
        USING (ingredient)
    JOIN (SELECT max(entered_at)::DATE AS today
          FROM (SELECT entered_at FROM stock_history UNION ALL SELECT entered_at FROM purchase_history)) ON true
    WHERE order_status = 'Order'""",
)
