"""Short-term forecasts of ingredient consumption and product sales.

Most series are too short or too sparse to model individually. Each is therefore summarised by a few simple
estimates, and a single regression pooled over all series learns the weights to blend them. Training uses a
rolling forecast *origin*, stepping back one test period at a time to the start of each series, with features
computed only from the data available at each origin.
"""

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import array_sum, zero_if_null
from larder.operators.consumption import recent_periods
from larder.operators.sales import aggregate_product_quantities
from larder.operators.usage import collect_weekly_series
from larder.session import materialize

# Strength of the equal-weight prior, in training rows. The prior dominates when there is little history.
PRIOR_ROWS = 20

TEST_WEEKS = 4
MEDIAN_WEEKS = (3, 9, 27)
# Miscounts inflate some weekly rates many times over. Training caps them at this multiple of the long-term median.
SPIKE_FACTOR = 3

TEST_DAYS = 14
FORECAST_DAYS = 7
MEAN_DAYS = (14, 56, 182)
# Credibility constant: the units sold in the shortest window that carry as much weight as the long-term mean.
CREDIBLE_UNITS = 100

DateRange = tuple[dt.date, dt.date]


def forecast_ingredient_consumption(weekly: DataFrame) -> DataFrame:
    """Forecast each ingredient's daily consumption rate for the held-out test weeks and for the next week.

    ``baseline_rate`` is the naive benchmark: the last rate observed before the test weeks.
    """
    series = materialize(collect_weekly_series(weekly, "avg_daily_consumption"))
    test_weeks = recent_periods(
        series.select(F.explode("series.period_start").alias("period_start")),
        TEST_WEEKS,
    )
    test_start, last_test_week = _date_range(test_weeks, "period_start")
    next_week = last_test_week + dt.timedelta(weeks=1)
    forecast_periods = [
        (test_start, next_week),
        (next_week, next_week + dt.timedelta(weeks=1)),
    ]

    def get_rates_before(day: Column) -> Column:
        return F.filter("series", lambda week: week.period_start < day).value

    placeholder_week = F.struct(
        F.lit(next_week).alias("period_start"),
        F.lit(None).cast("double").alias("value"),
    )
    horizon_weeks = F.filter(
        F.array_append("series", placeholder_week),
        lambda week: (week.period_start >= F.col("origin"))
        & (week.period_start < F.col("end")),
    )
    estimates = {
        f"median_{weeks}": _median_of_last(F.col("known"), weeks)
        for weeks in MEDIAN_WEEKS
    }
    examples = (
        series.filter(F.col("series")[0].period_start < test_start)
        .withColumn(
            "baseline_rate",
            F.try_element_at(get_rates_before(F.lit(test_start)), F.lit(-1)),
        )
        .select(
            "*",
            _explode_forecast_periods(
                F.col("series")[0].period_start, 7 * TEST_WEEKS, forecast_periods
            ),
        )
        .filter(F.col("series")[0].period_start < F.col("origin"))
        .withColumn("known", get_rates_before(F.col("origin")))
        .withColumns(estimates)
        .select(
            "ingredient", "baseline_rate", "origin", *estimates, F.inline(horizon_weeks)
        )
    )
    long_term_median = F.col(f"median_{max(MEDIAN_WEEKS)}")
    capped_columns = {
        name: F.least(name, long_term_median * SPIKE_FACTOR)
        for name in (*estimates, "value")
    }
    training = examples.filter(
        (F.col("origin") < test_start) & (long_term_median > 0)
    ).withColumns(capped_columns)
    forecast = _fit_blend(
        training,
        [F.col(name) for name in estimates],
        F.col("value"),
        scale=long_term_median,
    )
    return examples.filter(F.col("origin") >= test_start).select(
        "ingredient",
        "period_start",
        F.col("value").alias("actual_rate"),
        "baseline_rate",
        forecast.alias("forecast_rate"),
    )


def forecast_product_sales(sales: DataFrame) -> DataFrame:
    """Forecast each product's daily quantity sold for the held-out test days and for the days that follow.

    ``baseline_qty`` is the quantity sold on the same weekday in the week before the test period.
    """
    daily_sales = aggregate_product_quantities(
        sales.filter(F.isnotnull("product_name")), "day"
    ).withColumnRenamed("period_start", "day")
    products = materialize(
        daily_sales.groupBy("product_name").agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.map_from_entries(F.collect_list(F.struct("day", "qty_sold"))).alias(
                "sold"
            ),
        )
    )
    forecast_start = _date_range(products, "last_day")[1] + dt.timedelta(days=1)
    test_start = forecast_start - dt.timedelta(days=TEST_DAYS)
    forecast_periods = [
        (test_start, forecast_start),
        (forecast_start, forecast_start + dt.timedelta(days=FORECAST_DAYS)),
    ]

    def get_qty_sold(day: Column) -> Column:
        return zero_if_null(F.try_element_at("sold", day))

    day, origin = F.col("day"), F.col("origin")
    examples = (
        products.select(
            "*",
            _explode_forecast_periods(F.col("first_day"), TEST_DAYS, forecast_periods),
        )
        .filter(F.col("first_day") < F.least(origin, F.lit(test_start)))
        .withColumns({f"mean_{days}": _daily_mean(days) for days in MEAN_DAYS})
        .withColumn("day", F.explode(F.sequence(origin, F.date_sub("end", 1))))
    )
    weekday_factor = F.get(
        F.lit(_weekday_factors(products, test_start)), F.weekday(day)
    )
    means = [F.col(f"mean_{days}") for days in MEAN_DAYS]
    prior = CREDIBLE_UNITS / MEAN_DAYS[0]
    smoothed_mean = means[-1] * (means[0] + prior) / (means[-1] + prior)
    estimates = [mean * weekday_factor for mean in (*means, smoothed_mean)]
    # Poisson noise grows with the square root of the mean; scaling by it stops best sellers from dominating the fit.
    poisson_stddev = F.sqrt(F.greatest(*means) + 1 / TEST_DAYS)
    forecast = _fit_blend(
        examples.filter(origin < test_start),
        estimates,
        get_qty_sold(day).cast("double"),
        scale=poisson_stddev,
    )
    baseline_day = F.date_add(
        F.lit(test_start), F.datediff(day, F.lit(test_start)) % 7 - 7
    )
    return examples.filter(origin >= test_start).select(
        "product_name",
        day,
        F.when(day < forecast_start, get_qty_sold(day)).alias("actual_qty"),
        get_qty_sold(baseline_day).alias("baseline_qty"),
        forecast.alias("forecast_qty"),
    )


def _fit_blend(
    training: DataFrame, estimates: Sequence[Column], target: Column, scale: Column
) -> Column:
    """Fit a least-squares blend of the estimates, regularised towards equal weights, and clip its output at zero.

    Spark aggregates the normal equations in one pass; only that small system is solved on the driver.
    """
    features = [estimate / scale for estimate in estimates]
    cross_products = (
        zero_if_null(F.sum(left * right))
        for left in features
        for right in (*features, target / scale)
    )
    sums = np.array(training.agg(*cross_products).first()).reshape(len(features), -1)
    weights = np.linalg.solve(
        sums[:, :-1] + PRIOR_ROWS * np.eye(len(features)),
        sums[:, -1] + PRIOR_ROWS / len(features),
    )
    return F.greatest(
        sum(estimate * float(weight) for estimate, weight in zip(estimates, weights)),
        F.lit(0.0),
    )


def _date_range(df: DataFrame, column: str) -> DateRange:
    """Return the minimum and maximum date. Empty input has nothing to forecast, so it gets an arbitrary date."""
    min_date, max_date = df.agg(F.min(column), F.max(column)).first()
    return (min_date, max_date) if min_date else (dt.date(2000, 1, 3),) * 2


def _explode_forecast_periods(
    series_start: Column, period_days: int, forecast_periods: list[DateRange]
) -> Column:
    """Generate one row per forecast period, from ``origin`` (inclusive) to ``end`` (exclusive).

    Includes ``forecast_periods`` and all consecutive training periods of ``period_days`` before the first of them.
    """

    def make_period(origin: Column, end: Column) -> Column:
        return F.struct(origin.alias("origin"), end.alias("end"))

    cutoff = F.lit(forecast_periods[0][0])
    offsets = F.sequence(
        F.lit(period_days),
        F.greatest(F.datediff(cutoff, series_start), F.lit(period_days)),
        F.lit(period_days),
    )
    training_periods = F.transform(
        offsets,
        lambda offset: make_period(
            F.date_sub(cutoff, offset), F.date_sub(cutoff, offset - period_days)
        ),
    )
    return F.inline(
        F.concat(
            training_periods,
            F.array(*(make_period(*map(F.lit, bounds)) for bounds in forecast_periods)),
        )
    )


def _median_of_last(values: Column, window_size: int) -> Column:
    sorted_window = F.sort_array(F.slice(F.reverse(values), 1, window_size))
    return F.get(sorted_window, F.shiftright(F.size(sorted_window), 1))


def _daily_mean(window_days: int) -> Column:
    """Return the mean daily quantity over the window before the origin, excluding days before the first sale."""
    window_sales = F.map_filter(
        "sold", lambda day, _: F.datediff("origin", day).between(1, window_days)
    )
    quantity = array_sum(F.map_values(window_sales))
    days_on_sale = F.greatest(F.datediff("origin", "first_day"), F.lit(min(MEAN_DAYS)))
    return F.greatest(quantity, F.lit(0.0)) / F.least(days_on_sale, F.lit(window_days))


def _weekday_factors(products: DataFrame, cutoff: dt.date) -> list[float]:
    """Return each weekday's sales relative to an average day, starting with Monday."""
    daily_sales = products.select(F.explode("sold").alias("day", "qty")).filter(
        (F.col("day") < cutoff) & (F.col("qty") > 0)
    )
    qty_by_weekday = dict(
        daily_sales.groupBy(F.weekday("day")).agg(F.sum("qty")).collect()
    )
    smoothed = np.array(
        [float(qty_by_weekday.get(weekday, 0)) + 1 for weekday in range(7)]
    )
    return (smoothed / smoothed.mean()).tolist()
