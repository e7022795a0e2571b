"""Tests that approximate results stay within their error bounds of the exact values."""

import datetime as dt
import itertools
import math
from decimal import Decimal

import pytest

from larder.operators.overlap import file_sales, find_similar_exports
from larder.operators.sketches import estimate_best_sellers
from larder.queries import consumption, exports, ordering, sales
from larder.sources.tables import Tables
from tests.comparing import values


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def group_values_by_key(rows: list[tuple]) -> dict[object, list]:
    """Group pre-sorted rows by their first column, collecting the last column into a list."""
    return {
        key: [row[-1] for row in group]
        for key, group in itertools.groupby(rows, key=lambda row: row[0])
    }


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = values(
        Tables(spark, data_dir).sales, "date", "product_name", "document_number"
    )
    estimates = sales.approx_period_distincts(spark, data_dir).collect()
    assert sum(week.sale_rows for week in estimates) == len(rows)
    for week, (suffix, window_weeks) in itertools.product(
        estimates, {"": 1, "_4_weeks": 4}.items()
    ):
        end = week.period_start + dt.timedelta(weeks=1)
        window_rows = [
            row
            for row in rows
            if end - dt.timedelta(weeks=window_weeks) <= row[0].date() < end
        ]
        for column, measure in enumerate(("products", "documents"), 1):
            exact = len({row[column] for row in window_rows} - {None})
            assert abs(week[measure + suffix] - exact) <= 0.05 * exact


def test_best_sellers_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    sales_df = (
        Tables(spark, data_dir)
        .sales.selectExpr("trunc(date, 'MM') AS month", "product_name")
        .dropna()
    )
    month_counts = dict(sales_df.groupBy("month").count().collect())
    estimates = {
        (row.month_start, row.product_name): row
        for row in sales.approx_best_sellers(spark, data_dir).collect()
    }
    for month, product, count in (
        sales_df.groupBy("month", "product_name").count().collect()
    ):
        if estimate := estimates.pop((month, product), None):
            assert estimate.month_rows == month_counts[month]
            assert (
                abs(estimate.estimated_rows - count)
                <= 0.005 * month_counts[month]
                <= count
            )
        else:
            assert count < 0.01 * month_counts[month]
    assert not estimates


def test_best_sellers_are_detected_when_long_tail_exceeds_sketch_size(spark):
    name_expr = "CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 205 = 1 THEN 'under half' ELSE string(id) END"
    sales_df = spark.range(200_000).selectExpr(
        f"{name_expr} AS product_name", "timestamp_ntz'2024-05-09' AS date"
    )
    estimates = values(
        estimate_best_sellers(sales_df), "product_name", "estimated_rows"
    )
    assert estimates == [("one percent", pytest.approx(2000, abs=400))]


def test_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    intervals = consumption.stock_consumption(spark, data_dir)
    rates_by_ingredient = group_values_by_key(
        values(intervals, "ingredient", "avg_daily_consumption_interval")
    )
    estimates = consumption.approx_consumption_quantiles(spark, data_dir).collect()
    assert {row.ingredient: row.intervals for row in estimates} == {
        name: len(rates) for name, rates in rates_by_ingredient.items()
    }
    for row, percentile in itertools.product(estimates, (50, 90, 99)):
        rates = rates_by_ingredient[row.ingredient]
        min_rank = max((percentile - 1) * len(rates) // 100, 1)
        max_rank = math.ceil((percentile + 1) * len(rates) / 100)
        assert rates[min_rank - 1] <= row[f"p{percentile}_rate"] <= rates[max_rank - 1]


def test_detects_near_duplicates_and_excludes_dissimilar_files(spark, data_dir):
    sales_by_file = group_values_by_key(
        values(
            file_sales(exports.flatten_sales_report(spark, data_dir)),
            "file_name",
            "sale",
        )
    )
    sale_sets = {name: set(sale_keys) for name, sale_keys in sales_by_file.items()}
    exact_jaccard = {
        (a, b): len(sale_sets[a] & sale_sets[b]) / len(sale_sets[a] | sale_sets[b])
        for a, b in itertools.combinations(sale_sets, 2)
    }
    estimates = {
        (row.file_a, row.file_b): row
        for row in exports.approx_similar_exports(spark, data_dir).collect()
    }
    assert (
        set()
        < {pair for pair, similarity in exact_jaccard.items() if similarity >= 0.7}
        <= set(estimates)
    )
    for pair, row in estimates.items():
        assert exact_jaccard[pair] >= 0.3
        assert row.estimated_similarity == pytest.approx(exact_jaccard[pair], abs=0.2)
        assert (row.sales_a, row.sales_b) == (
            len(sale_sets[row.file_a]),
            len(sale_sets[row.file_b]),
        )


def test_estimates_similarity_for_files_larger_than_sketch(spark):
    offsets_expr = (
        "stack(4, 'a', 0, 'b', 0, 'c', 3000, 'd', 15000) AS (source_file, start)"
    )
    sales_df = (
        spark.range(20_000)
        .selectExpr("id", offsets_expr)
        .selectExpr(
            "source_file",
            "string(start + id) AS document_number",
            "'tea' AS product_name",
            "0 AS date",
            "1 AS qty_sold",
        )
    )
    expected_similarity = pytest.approx(17 / 23, abs=0.1)
    assert values(
        find_similar_exports(sales_df), "file_a", "file_b", "estimated_similarity"
    ) == [
        ("a", "b", pytest.approx(1, abs=0.05)),
        ("a", "c", expected_similarity),
        ("b", "c", expected_similarity),
    ]


def unmet_demand(
    target_stock: int, pack_size: Decimal, demands: list[Decimal]
) -> Decimal:
    stock, unmet = Decimal(target_stock), Decimal(0)
    for demand in demands:
        unmet += max(demand - stock, 0)
        stock = max(stock - demand, 0)
        if stock < target_stock:
            stock += (
                int(math.ceil((target_stock - stock) / pack_size) * pack_size)
                if pack_size > 0
                else target_stock - stock
            )
    return unmet


def test_tuned_stock_meets_fill_rate_and_one_unit_less_does_not(spark, data_dir):
    weekly_df = consumption.period_consumption(spark, data_dir)
    demands = group_values_by_key(
        values(weekly_df, "ingredient", "period_start", "consumption_for_average")
    )
    pack_sizes = dict(
        values(Tables(spark, data_dir).policy, "ingredient", "order_multiple")
    )
    tuned_rows = ordering.tune_required_stock(spark, data_dir).collect()
    assert sorted(row.ingredient for row in tuned_rows) == sorted(
        pack_sizes.keys() & demands.keys()
    )
    for row in tuned_rows:
        simulation_args = pack_sizes[row.ingredient], demands[row.ingredient]
        assert row.total_demand == sum(demands[row.ingredient])
        assert (
            row.unmet_qty
            == unmet_demand(row.tuned_stock, *simulation_args)
            <= row.total_demand / 20
        )
        assert (
            row.tuned_stock == 0
            or unmet_demand(row.tuned_stock - 1, *simulation_args)
            > row.total_demand / 20
        )
