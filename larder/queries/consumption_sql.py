"""DuckDB reference SQL for the consumption queries."""

from larder.queries.common_sql import HISTORY_CTES, QUANTITY, total, week, with_ctes

_PERIOD_MEASURES = f"""
    {total("estimated_consumption")} AS estimated_consumption,
    {total("consumption_for_average")} AS consumption_for_average,
    avg(avg_daily_consumption_interval) AS avg_daily_consumption, count(*) AS count_intervals,
    count(*) FILTER (adjustment_flag) AS adjustment_count"""

CONSUMPTION_CTES = {
    **HISTORY_CTES,
    "count_pairs": f"""
        SELECT row_id, ingredient, {week("date")} AS period_start, lag(date) OVER in_order AS previous_count_date,
               date AS current_count_date, lag(stock) OVER in_order AS previous_stock, stock AS current_stock
        FROM counts WINDOW in_order AS (PARTITION BY ingredient ORDER BY date, row_id)
        QUALIFY previous_count_date IS NOT NULL""",
    "intervals": f"""
        SELECT *, (previous_stock + received_qty_between_counts - current_stock)::{QUANTITY} AS estimated_consumption,
               greatest(estimated_consumption, 0) AS consumption_for_average,
               greatest(date_sub('day', previous_count_date, current_count_date), 1) AS days_between_counts,
               consumption_for_average::DOUBLE / days_between_counts AS avg_daily_consumption_interval,
               estimated_consumption < 0 AS adjustment_flag
        FROM (SELECT c.*, {total("ordered_qty")} AS received_qty_between_counts
              FROM count_pairs c LEFT JOIN purchases p ON p.ingredient = c.ingredient
                  AND received_date > previous_count_date AND received_date <= current_count_date
              GROUP BY ALL)""",
    "weekly": f"SELECT period_start, ingredient, {_PERIOD_MEASURES} FROM intervals GROUP BY ALL",
    "report": """
        SELECT weekly.*, coalesce(total_sold_qty, 0) AS total_sold_qty, coalesce(product_count, 0) AS product_count
        FROM weekly LEFT JOIN weekly_sales USING (period_start)""",
    "recent_weeks": "SELECT DISTINCT period_start FROM weekly ORDER BY 1 DESC LIMIT 4",
    "recent": f"""
        SELECT ingredient, avg(consumption_for_average::DOUBLE) AS avg_period_consumption,
               avg(avg_daily_consumption) AS avg_daily_consumption,
               {total("consumption_for_average")} AS total_recent_consumption, count(*) AS periods_used,
               sum(adjustment_count)::BIGINT AS adjustment_count_recent
        FROM weekly JOIN recent_weeks USING (period_start) GROUP BY ingredient""",
    "numbered_weeks": """
        SELECT *, row_number() OVER (PARTITION BY ingredient ORDER BY period_start) AS week_no FROM weekly""",
    "smoothed": """
        SELECT period_start, ingredient, avg_daily_consumption, avg_daily_consumption AS smoothed_rate,
               NULL::DOUBLE AS expected_rate, week_no
        FROM numbered_weeks WHERE week_no = 1
        UNION ALL
        SELECT w.period_start, w.ingredient, w.avg_daily_consumption,
               0.4 * w.avg_daily_consumption + 0.6 * s.smoothed_rate, s.smoothed_rate, w.week_no
        FROM smoothed s JOIN numbered_weeks w ON w.ingredient = s.ingredient AND w.week_no = s.week_no + 1""",
}

STOCK_CONSUMPTION = with_ctes(CONSUMPTION_CTES, "SELECT * FROM intervals")

PERIOD_CONSUMPTION = with_ctes(CONSUMPTION_CTES, "SELECT * FROM weekly")

PERIOD_REPORT = with_ctes(CONSUMPTION_CTES, "SELECT * FROM report")

SORT_PERIOD_REPORT = f"{PERIOD_REPORT} ORDER BY period_start, ingredient"

PERIOD_REPORT_BY_GRAIN = with_ctes(
    CONSUMPTION_CTES,
    " UNION ALL ".join(
        f"""SELECT '{grain}' AS grain, used.*, coalesce(sold_qty, 0) AS total_sold_qty,
               coalesce(products, 0) AS product_count
        FROM (SELECT date_trunc('{grain}', current_count_date)::DATE AS period_start, ingredient, {_PERIOD_MEASURES}
              FROM intervals GROUP BY 1, 2) used
        LEFT JOIN (SELECT date_trunc('{grain}', date)::DATE AS period_start, {total("qty_sold")} AS sold_qty,
                          count(DISTINCT product_name) AS products
                   FROM sales GROUP BY 1) USING (period_start)"""
        for grain in ("day", "month", "quarter", "year")
    ),
)

RECENT_PERIODS = with_ctes(CONSUMPTION_CTES, "SELECT * FROM recent_weeks")

RECENT_CONSUMPTION = with_ctes(CONSUMPTION_CTES, "SELECT * FROM recent")

ADJUSTMENT_EXCEPTIONS = with_ctes(
    CONSUMPTION_CTES,
    f"""
    SELECT period_start, ingredient, count_intervals, adjustment_count, estimated_consumption,
           (consumption_for_average - estimated_consumption)::{QUANTITY} AS unexplained_qty
    FROM weekly WHERE adjustment_count > 0""",
)

PRORATED_WEEKLY_CONSUMPTION = with_ctes(
    CONSUMPTION_CTES,
    f"""
    SELECT {week("day")} AS period_start, ingredient, sum(share) AS prorated_consumption,
           count(DISTINCT day)::INTEGER AS days_covered
    FROM (SELECT ingredient, greatest(current_count_date::DATE - previous_count_date::DATE, 1) AS days,
                 consumption_for_average::DOUBLE / days AS share,
                 current_count_date::DATE - unnest(range(days))::INTEGER AS day
          FROM intervals)
    GROUP BY ALL""",
)

SMOOTHED_CONSUMPTION = with_ctes(
    CONSUMPTION_CTES, "SELECT * EXCLUDE (week_no) FROM smoothed"
)

CONSUMPTION_OUTLIERS = with_ctes(
    CONSUMPTION_CTES,
    """
    SELECT period_start, ingredient, consumption_for_average, middle::DOUBLE AS median_use,
           spread::DOUBLE AS median_deviation, (consumption_for_average - middle)::DOUBLE / spread::DOUBLE AS score
    FROM (SELECT *, median(abs(consumption_for_average - middle)) OVER (PARTITION BY ingredient) AS spread
          FROM (SELECT *, median(consumption_for_average::DECIMAL(24, 8)) OVER (PARTITION BY ingredient) AS middle
                FROM weekly))
    WHERE spread > 0 AND abs(consumption_for_average - middle) > 5 * spread""",
)

CONSUMPTION_SALES_FIT = with_ctes(
    CONSUMPTION_CTES,
    """
    SELECT ingredient, count(*) AS weeks, sum(y) / sum(x) AS use_per_unit_sold,
           CASE WHEN count(DISTINCT x) > 1 THEN IF(count(DISTINCT y) > 1, regr_slope(y, x), 0) END AS slope,
           CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
    FROM (SELECT ingredient, total_sold_qty::DOUBLE AS x, consumption_for_average::DOUBLE AS y FROM report)
    WHERE x > 0 GROUP BY ingredient""",
)

REQUIRED_STOCK_REVIEW = with_ctes(
    CONSUMPTION_CTES,
    f"""
    SELECT ingredient, required_stock, count(used) AS weeks,
           min(used) FILTER (2 * place >= size) AS median_use, min(used) FILTER (100 * place >= 95 * size) AS p95_use,
           max(used) AS max_use,
           IF(required_stock IS NULL, NULL, count(*) FILTER (used > required_stock)) AS weeks_above,
           (required_stock - p95_use)::{QUANTITY} AS headroom
    FROM stock_policy LEFT JOIN (
        SELECT ingredient, consumption_for_average AS used, count(*) OVER (PARTITION BY ingredient) AS size,
               row_number() OVER (PARTITION BY ingredient ORDER BY used) AS place
        FROM weekly) USING (ingredient)
    GROUP BY ingredient, required_stock""",
)
