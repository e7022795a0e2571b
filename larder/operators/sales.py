"""Sales analytics by product, period and price.

Sale lines are always aggregated to one row per product and period before any window function is applied,
so best sellers do not skew the window partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import QUANTITY_TYPE, zero_if_null, safe_divide, total
from larder.functions.times import period_start, weekday_name
from larder.plans.running import running_totals
from larder.session import materialize

TOP_PRODUCTS = 10
# A product gets the first class whose threshold exceeds the cumulative revenue share of higher-ranked products.
ABC_PERCENTS = {"A": 80, "B": 95}
ROLLUP_LEVELS = {
    "month_category": ("year", "month", "category"),
    "month": ("year", "month"),
    "year": ("year",),
    "category": ("category",),
    "total": (),
}


def category_sales_rollup(clean_sales: DataFrame) -> DataFrame:
    """Aggregate clean sales by month and category, with month, year and category subtotals and a grand total."""
    dimensions = ROLLUP_LEVELS["month_category"]
    products = clean_sales.groupBy(
        *dimensions, F.lower("product_name").alias("product")
    ).agg(
        F.count("*").alias("sale_rows"),
        F.sum("qty_sold").alias("qty_sold"),
        F.sum("revenue").alias("revenue"),
        F.count_if(F.isnull("revenue")).alias("rows_without_revenue"),
    )
    grouping_sets = (
        F.struct(
            F.lit(level).alias("level"),
            *(
                F.when(F.lit(name in keys), F.col(name)).alias(name)
                for name in dimensions
            )
        )
        for level, keys in ROLLUP_LEVELS.items()
    )
    expanded = products.select(
        F.inline(F.array(*grouping_sets)), *products.drop(*dimensions).columns
    )
    # Unlike native GROUPING SETS, this yields the grand total even when there are no sales.
    empty_total = clean_sales.sparkSession.range(1, numPartitions=1).select(
        F.lit("total").alias("level")
    )
    return (
        expanded.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("level", *dimensions)
        .agg(
            zero_if_null(F.sum("sale_rows")).alias("sale_rows"),
            total("qty_sold").alias("qty_sold"),
            total("revenue").alias("revenue"),
            zero_if_null(F.sum("rows_without_revenue")).alias("rows_without_revenue"),
            F.count_distinct("product").alias("product_count"),
        )
    )


def aggregate_product_quantities(sales: DataFrame, grain: str) -> DataFrame:
    """Sum ``qty_sold`` by ``period_start`` and ``product_name``. Unnamed sales are grouped under a null name."""
    return sales.groupBy(
        period_start("date", grain).alias("period_start"), "product_name"
    ).agg(total("qty_sold").alias("qty_sold"))


def get_top_products_per_week(sales: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Return each week's ``top_n`` products by quantity sold, with their share of the weekly total."""
    weekly = aggregate_product_quantities(sales, "week")
    week_totals = weekly.groupBy("period_start").agg(
        F.sum("qty_sold").alias("week_qty")
    )
    # Spark pushes the row_number limit down into each task before shuffling by week.
    rank_window = Window.partitionBy("period_start").orderBy(
        F.desc("qty_sold"), "product_name"
    )
    ranked = weekly.filter(F.isnotnull("product_name")).withColumn(
        "position", F.row_number().over(rank_window)
    )
    return (
        ranked.filter(F.col("position") <= top_n)
        .join(F.broadcast(week_totals), "period_start")
        .select(
            "period_start",
            "position",
            "product_name",
            "qty_sold",
            safe_divide("qty_sold", "week_qty").alias("week_share"),
        )
    )


def product_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    revenue = F.col("revenue")
    product_revenue = (
        sales.filter(F.isnotnull("product_name"))
        .groupBy("product_name")
        .agg(total(revenue).alias("revenue"))
    )
    products = materialize(product_revenue.filter(revenue > 0))
    ranked = running_totals(
        products,
        [F.desc("revenue"), "product_name"],
        {"position": F.lit(1), "so_far": revenue},
    )
    # Reduce the precision so that multiplying by a percentage preserves all six decimal places.
    preceding_revenue = (F.col("so_far") - revenue).cast("decimal(30,6)")
    total_revenue = F.col("overall")
    classes = (
        F.when(preceding_revenue * 100 < total_revenue * percent, name)
        for name, percent in ABC_PERCENTS.items()
    )
    return ranked.withColumn("overall", products.agg(F.sum(revenue)).scalar()).select(
        "product_name",
        revenue,
        "position",
        safe_divide("so_far", total_revenue).alias("cumulative_share"),
        F.coalesce(*classes, F.lit("C")).alias("abc_class"),
    )


def compute_weekday_sales_profile(sales: DataFrame) -> DataFrame:
    """Compute each product's mean quantity per weekday over the trading days from its first sale to its last.

    The number of trading days in a range is the difference of two running counts in a calendar table, which
    avoids exploding each product into one row per day.
    """
    daily = materialize(
        aggregate_product_quantities(sales, "day").withColumnRenamed(
            "period_start", "day"
        )
    )
    weekday_totals = (
        total(F.when(F.weekday("day") == weekday, F.col("qty_sold")))
        for weekday in range(7)
    )
    products = (
        daily.filter(F.isnotnull("product_name"))
        .groupBy("product_name")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.array(*weekday_totals).alias("quantities"),
        )
    )
    weekdays = products.select(
        "*", F.posexplode("quantities").alias("weekday_no", "qty_sold")
    ).withColumns(
        {
            "from_day": F.expr(
                "date_add(first_day, pmod(weekday_no - weekday(first_day), 7) - 7)"
            ),
            "to_day": F.expr(
                "date_sub(last_day, pmod(weekday(last_day) - weekday_no, 7))"
            ),
        }
    )
    calendar = F.broadcast(_build_trading_calendar(daily.select("day").distinct()))
    with_day_counts = weekdays.join(
        calendar.toDF("to_day", "traded_by_end"), "to_day"
    ).join(calendar.toDF("from_day", "traded_before"), "from_day", "left")
    trading_days = F.col("traded_by_end") - zero_if_null("traded_before")
    return with_day_counts.filter(trading_days > 0).select(
        "product_name",
        weekday_name("to_day").alias("weekday"),
        trading_days.alias("trading_days"),
        "qty_sold",
        safe_divide("qty_sold", trading_days).alias("avg_qty"),
    )


def compute_product_weekly_trend(sales: DataFrame) -> DataFrame:
    """Compute zero-filled weekly sales per product, with weekly change, 4-week moving average and 52-week lag."""
    product_window = Window.partitionBy("product_name").orderBy("period_start")
    weekly = aggregate_product_quantities(
        sales.filter(F.isnotnull("product_name")), "week"
    ).withColumns(
        {
            "sold_week": F.col("period_start"),
            "until": F.coalesce(
                F.date_sub(F.lead("period_start").over(product_window), 7),
                "period_start",
            ),
        }
    )
    weeks = weekly.withColumn(
        "period_start",
        F.explode(F.sequence("sold_week", "until", F.expr("INTERVAL 7 DAYS"))),
    )
    quantity = F.col("qty_sold")
    filled = weeks.withColumn(
        "qty_sold",
        F.when(F.col("period_start") == F.col("sold_week"), quantity).otherwise(0),
    )
    rolling_window = product_window.rowsBetween(-3, 0)
    return filled.select(
        "product_name",
        "period_start",
        quantity,
        (quantity - F.lag(quantity).over(product_window))
        .cast(QUANTITY_TYPE)
        .alias("week_change"),
        safe_divide(
            F.sum(quantity).over(rolling_window), F.count("*").over(rolling_window)
        ).alias("avg_qty_4_weeks"),
        F.lag(quantity, 52).over(product_window).alias("qty_year_before"),
    )


def compute_product_price_and_refunds(sales: DataFrame) -> DataFrame:
    """Compute each product's realised unit price and refund rate by month. Negative quantities are refunds."""
    quantity = F.col("qty_sold")
    revenue = F.col("revenue")
    is_priced = (quantity > 0) & revenue.isNotNull()
    sold_qty = total(F.when(quantity > 0, quantity))
    refunded_qty = total(F.when(quantity < 0, -quantity))
    named_sales = sales.filter(F.isnotnull("product_name"))
    return named_sales.groupBy(
        "product_name", period_start("date", "month").alias("month_start")
    ).agg(
        sold_qty.alias("sold_qty"),
        refunded_qty.alias("refunded_qty"),
        safe_divide(refunded_qty, sold_qty).alias("refund_rate"),
        safe_divide(
            F.sum(F.when(is_priced, revenue)), F.sum(F.when(is_priced, quantity))
        ).alias("avg_unit_price"),
        F.max(F.when(is_priced, safe_divide(revenue, quantity))).alias(
            "max_unit_price"
        ),
    )


def _build_trading_calendar(trading_days: DataFrame) -> DataFrame:
    """Build a calendar up to the last trading day, with a running count of trading days per weekday."""
    weekday_window = Window.partitionBy(F.weekday("day")).orderBy("day")
    running_counts = trading_days.withColumns(
        {
            "traded": F.count("*").over(weekday_window),
            "until": F.coalesce(
                F.date_sub(F.lead("day").over(weekday_window), 1),
                trading_days.agg(F.max("day")).scalar(),
            ),
        }
    )
    return running_counts.select(
        F.explode(F.sequence("day", "until", F.expr("INTERVAL 7 DAYS"))), "traded"
    )
