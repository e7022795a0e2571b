"""Tests for the ML models: holdout accuracy, recovery of known patterns in synthetic data, and no data leakage."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from larder.functions.text import clean_text
from larder.models import selection
from larder.models.categories import learned_product_category
from larder.models.deliveries import late_delivery_risk
from larder.models.forecasts import (
    forecast_ingredient_consumption,
    forecast_product_sales,
)
from larder.models.losses import Kitchens
from larder.models.recipes import infer_ingredient_usage, infer_recipes
from larder.plans.skew import spread
from larder.queries import consumption, models
from larder.queries.index import get_builtin_queries
from larder.session import materialize
from larder.sources.tables import Tables
from tests.comparing import assert_same_rows, values
from tests.made_up import write_tables

MODELS = [
    query
    for query in get_builtin_queries().values()
    if query.__module__ == models.__name__
]
SUNDAY = dt.datetime(2024, 1, 7)


def day(offset: int) -> str:
    return f"{SUNDAY + dt.timedelta(days=int(offset)):%Y-%m-%d}"


def sale(name: str, quantity: object, offset: int, kitchen: str = "pier") -> tuple:
    return (
        name,
        str(quantity),
        None,
        day(offset),
        None,
        None,
        f"SalesbyItemDetail_{kitchen}_1.csv",
        SUNDAY,
    )


@pytest.mark.parametrize("query", MODELS)
def test_model_returns_no_rows_for_empty_input(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_category_predictions_match_held_out_labels(spark, medium_tables):
    labels = Tables(spark, medium_tables).read("product_labels")
    cleaned = labels.withColumn(
        "product_name", clean_text(F.col("product_name"))
    ).dropna()
    predicted = cleaned.join(
        models.learned_product_category(spark, medium_tables), "product_name", "left"
    ).toPandas()
    assert predicted.labelled.all() and predicted.confidence.between(0, 1).all()
    assert (predicted.category == predicted.predicted_category).mean() > 0.9


def test_category_prediction_has_no_label_leakage(spark):
    headings = spark.createDataFrame(
        [(" Red SOBA",), ("???",), (None,)], "heading string"
    )
    other_labels = [("hot soba", "Main"), ("cold soba", "Main"), ("iced tea", "Drink")]

    def predict(labels: list[tuple]) -> dict[str, tuple]:
        labels_df = spark.createDataFrame(
            labels, "product_name string, category string"
        )
        predictions = learned_product_category(labels_df, headings)
        return {
            row.product_name: (row.predicted_category, row.confidence)
            for row in predictions.collect()
        }

    unlabelled = predict(other_labels)
    assert unlabelled["red soba"][0] == unlabelled["???"][0] == "Main"
    assert (
        predict([*other_labels, *[("red soba", "Dessert")] * 9])["red soba"]
        == unlabelled["red soba"]
    )
    assert predict([])["red soba"] == (None, None)


def test_consumption_forecast_beats_baseline_without_leakage(spark, medium_tables):
    weekly = consumption.period_consumption(spark, medium_tables)
    forecast = forecast_ingredient_consumption(weekly)
    pdf = forecast.toPandas()
    holdout = pdf.dropna(subset="actual_rate")
    assert np.isfinite(pdf.forecast_rate).all() and (pdf.forecast_rate >= 0).all()
    assert (
        holdout.period_start.nunique() == 4
        and len(pdf) - len(holdout) == pdf.ingredient.nunique()
    )
    errors = [
        (pred - holdout.actual_rate).abs().sum()
        for pred in (holdout.forecast_rate, holdout.baseline_rate)
    ]
    assert errors[0] < errors[1]

    rate = F.when(
        F.col("period_start") < holdout.period_start.min(),
        F.col("avg_daily_consumption"),
    ).otherwise(99.0)
    perturbed = forecast_ingredient_consumption(
        weekly.withColumn("avg_daily_consumption", rate)
    )
    assert_same_rows(
        *(result.dropna().drop("actual_rate") for result in (perturbed, forecast))
    )


def test_sales_forecast_beats_baselines_without_leakage(spark, medium_tables):
    sales = Tables(spark, medium_tables).sales
    forecast = forecast_product_sales(sales)
    pdf = forecast.toPandas().astype({"actual_qty": float, "baseline_qty": float})
    holdout = pdf.dropna(subset="actual_qty")
    assert (len(pdf), len(holdout)) == (
        21 * pdf.product_name.nunique(),
        14 * pdf.product_name.nunique(),
    )
    errors = [
        ((pred - holdout.actual_qty) ** 2).sum()
        for pred in (holdout.forecast_qty, holdout.baseline_qty, 0)
    ]
    assert errors[0] < min(errors[1:])

    quantity = F.when(
        F.to_date("date") < holdout.day.min(), F.col("qty_sold")
    ).otherwise(99)
    perturbed = forecast_product_sales(sales.withColumn("qty_sold", quantity))
    assert_same_rows(
        *(result.dropna().drop("actual_qty") for result in (perturbed, forecast))
    )


def test_sales_forecast_only_covers_products_seen_in_training(spark, tmp_path):
    history = [
        sale("tea", 3, 1),
        sale("tea", 2, 8),
        sale("tea", 4, 15),
        sale("new", 1, 27),
    ]
    forecast = models.forecast_product_sales(
        spark, write_tables(tmp_path, sales_history=history)
    )
    mondays = values(
        forecast.where("weekday(day) = 0"),
        "day",
        "product_name",
        "actual_qty",
        "baseline_qty",
    )
    assert [row[1:] for row in mondays] == [
        ("tea", 4, 2),
        ("tea", 0, 2),
        ("tea", None, 2),
    ]


def test_late_orders_score_higher_without_label_leakage(spark, medium_tables):
    purchases = Tables(spark, medium_tables).purchases
    risk = late_delivery_risk(purchases)
    labelled = risk.dropna().toPandas()
    late, on_time = (
        labelled.late_probability[labelled.was_late == outcome].to_numpy()
        for outcome in (True, False)
    )
    assert (late[:, None] > on_time).mean() > 0.65

    masked_purchases = purchases.join(risk, "row_id", "left_semi").withColumn(
        "received_date", F.lit(None)
    )
    masked_risk = late_delivery_risk(
        purchases.join(risk, "row_id", "left_anti").unionByName(masked_purchases)
    )
    scores = [
        dict(values(result, "row_id", "late_probability"))
        for result in (masked_risk, risk)
    ]
    assert scores[0] == pytest.approx(scores[1])


def test_products_are_assigned_to_nearest_centroid(spark, medium_tables):
    clusters = (
        models.product_demand_clusters(spark, medium_tables)
        .toPandas()
        .set_index("product_name")
    )
    sales = Tables(spark, medium_tables).sales.where("qty_sold > 0").toPandas()
    profiles = pd.crosstab(
        sales.product_name,
        sales.date.dt.weekday,
        sales.qty_sold.astype(float),
        aggfunc="sum",
        normalize="index",
    ).loc[clusters.index]
    centroids = profiles.groupby(clusters.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4]
    assigned_distances = distances[np.arange(len(clusters)), clusters.cluster_no - 1]
    np.testing.assert_allclose(clusters.distance, assigned_distances, atol=1e-9)
    assert (distances.argmin(axis=1) + 1 == clusters.cluster_no).mean() >= 0.95


def test_identical_profiles_share_cluster_and_reduce_cluster_count(spark, tmp_path):
    history = [
        sale("a", "0.1", 1),
        sale("a", "0.2", 2),
        sale("b", 1, 1),
        sale("b", 2, 9),
    ]
    history += [sale("c", 1, 3), sale("d", -1, 4)]
    clusters = models.product_demand_clusters(
        spark, write_tables(tmp_path, sales_history=history)
    )
    assignments = dict(values(clusters, "product_name", "cluster_no"))
    assert assignments in ({"a": 1, "b": 1, "c": 2}, {"a": 2, "b": 2, "c": 1})


def test_empty_kmeans_clusters_are_filled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "larder.models.clusters.KMeans", lambda **kwargs: KMeans(**{**kwargs, "k": 2})
    )
    history = [sale(f"dish {offset}", 1, offset) for offset in range(6)]
    clusters = models.product_demand_clusters(
        spark, write_tables(tmp_path, sales_history=history)
    )
    assert set(values(clusters, "cluster_no")) == {(1,), (2,), (3,), (4,)}


def test_corrects_injected_count_errors_without_flagging_unrecorded_delivery(
    spark, tmp_path
):
    true_stock = [
        60 - 2 * offset + offset % 3 * 0.5 + 30 * (offset >= 15) for offset in range(25)
    ]
    bad_counts = {
        5: true_stock[5] * 10,
        10: true_stock[10] + 37,
        24: true_stock[24] * 10,
    }
    counts = [
        (n, "oil", str(bad_counts.get(n, stock)), day(n), SUNDAY)
        for n, stock in enumerate(true_stock)
    ]
    counts.append((99, "counted once", "5", day(0), SUNDAY))
    scored = models.suspect_count_detection(
        spark, write_tables(tmp_path, stock_history=counts)
    )
    suspects = values(scored.dropna(), "row_id", "likely_mistake", "proposed_stock")
    assert scored.where("score >= 0").count() == len(counts)
    assert [suspect[:2] for suspect in suspects] == [
        (5, "decimal_slip"),
        (10, "miscount"),
        (24, "decimal_slip"),
    ]
    assert [float(suspect[2]) for suspect in suspects] == pytest.approx(
        [true_stock[n] for n in bad_counts], abs=1
    )


def test_repairs_restore_constant_consumption(spark, tmp_path):
    counts = [
        (n, "olive oil", str(60 - 2 * n + 12 * (n >= 9)), day(n), SUNDAY)
        for n in range(20)
    ]
    counts[4] = (4, "olive oil", "520", day(4), SUNDAY)
    counts[13] = (13, "oilve oil", *counts[13][2:])
    orders = [
        (n, day(7), name, "12", day(9), day(9), SUNDAY)
        for n, name in enumerate(["olive oil", "olive oll"])
    ]
    data_dir = write_tables(
        tmp_path,
        stock_history=counts,
        purchase_history=orders,
        stock_policy=[("olive oil", None)],
    )
    repaired = models.repaired_consumption(spark, data_dir)
    assert (
        values(repaired, "ingredient", "estimated_consumption")
        == [("olive oil", 2)] * 19
    )


def test_established_and_ambiguous_names_are_not_treated_as_misspellings(
    spark, tmp_path
):
    rates = {
        "eggs - store 1": 4,
        "eggs - store 2": 2,
        "rice": 1,
        "ice": 3,
        "lime": 1,
        "lima": 1,
    }
    counts = [
        (name, str(100 - rate * n), day(n), SUNDAY)
        for name, rate in rates.items()
        for n in range(20)
    ]
    counts += [
        (name, str(20 - 4 * n), day(20 + n), SUNDAY)
        for name in ("eggs - store 3", "limo")
        for n in range(2)
    ]
    counts.append(("rjce", "80", day(20), SUNDAY))
    policy = [(key, None) for key in ("eggs - store 1", " Rice", "lime", "lima")]
    data_dir = write_tables(
        tmp_path,
        stock_history=[(n, *row) for n, row in enumerate(counts)],
        stock_policy=policy,
    )
    totals = (
        models.repaired_consumption(spark, data_dir)
        .groupBy("ingredient")
        .sum("estimated_consumption")
    )
    unchanged = {name: 19 * rate for name, rate in rates.items()}
    assert dict(totals.collect()) == unchanged | {
        "rice": 20,
        "eggs - store 3": 4,
        "limo": 4,
    }


@pytest.mark.parametrize("bucket_series", [500, 4], ids=["whole menus", "split menus"])
def test_recovers_known_recipes_and_includes_every_ingredient(
    spark, tmp_path, bucket_series
):
    rng = np.random.default_rng(1)
    qty_sold = {kitchen: rng.poisson(30, size=(20, 60)) for kitchen in ("pier", "hill")}
    weekly_usage = {
        "noodles - pier": 0.2 * qty_sold["pier"][3] + 0.5 * qty_sold["pier"][11],
        "noodles - hill": 1.5 * qty_sold["hill"][4],
        "broth - commissary": 0.3 * (qty_sold["pier"][7] + qty_sold["hill"][7]),
        "soap - pier": np.full(60, 5.0),
    }
    counts = [("new - pier", "5", day(1), SUNDAY), ("new - pier", "4", day(1), SUNDAY)]
    for name, qty_used in weekly_usage.items():
        levels = 9000 - np.cumsum([0, *(qty_used + rng.normal(0, 0.2, 60))])
        counts += [
            (name, f"{level:.2f}", day(7 * week), SUNDAY)
            for week, level in enumerate(levels)
        ]
    history = [
        sale(f"dish {dish}", quantity, 7 * week + 3, kitchen)
        for kitchen, quantities in qty_sold.items()
        for (dish, week), quantity in np.ndenumerate(quantities)
    ]
    counts_with_ids = [(row_id, *count) for row_id, count in enumerate(counts)]
    data_dir = write_tables(
        tmp_path, sales_history=history, stock_history=counts_with_ids
    )
    intervals = consumption.stock_consumption(spark, data_dir)

    usage = infer_ingredient_usage(
        Tables(spark, data_dir).sales, intervals, bucket_series
    )

    assert {
        row[:2]: row[2]
        for row in values(usage, "ingredient", "product_name", "qty_per_unit")
    } == {
        ("noodles - pier", "dish 3"): pytest.approx(0.2, abs=0.02),
        ("noodles - pier", "dish 11"): pytest.approx(0.5, abs=0.02),
        ("noodles - hill", "dish 4"): pytest.approx(1.5, abs=0.02),
        ("broth - commissary", "dish 7"): pytest.approx(0.3, abs=0.02),
        ("soap - pier", None): None,
        ("new - pier", None): None,
    }
    assert values(usage.where("product_name IS NULL"), "status") == [
        ("no_product_found",),
        ("too_few_counts",),
    ]


def generate_correlated_sales_and_usage(spark, menu_size, ingredients=60, days=210):
    """Generate daily sales and noisy usage where sauce n correlates at about 0.5 with each of dishes 2n and 2n + 1."""
    rng = np.random.default_rng(3)
    sold = rng.poisson(30, size=(menu_size, days))
    usage = sold[: 2 * ingredients].reshape(ingredients, 2, days).sum(
        axis=1
    ) + rng.normal(0, 7, (ingredients, days))

    def to_dataframe(amounts, *columns):
        series_id, offset = np.indices(amounts.shape).reshape(2, -1)
        table = pa.table(
            {
                "n": series_id,
                "day": np.datetime64(SUNDAY, "D") + offset,
                "amount": amounts.ravel(),
            }
        )
        return spark.createDataFrame(table).selectExpr("'pier' AS kitchen", *columns)

    interval_exprs = (
        "day - 1 AS previous_count_date",
        "day AS current_count_date",
        "amount AS estimated_consumption",
    )
    sales = to_dataframe(
        sold, "concat('dish ', n) AS product_name", "day AS date", "amount AS qty_sold"
    )
    return sales, to_dataframe(
        usage, "concat('sauce ', n) AS ingredient", *interval_exprs
    )


def test_inferred_recipes_are_independent_of_bucket_size(spark):
    sales, intervals = generate_correlated_sales_and_usage(spark, 600)
    single_bucket, multi_bucket = (
        {
            (row.ingredient, row.product_name): row.qty_per_unit
            for row in recipes.collect()
        }
        for recipes in (
            infer_recipes(sales, intervals, bucket_series)
            for bucket_series in (600, 32)
        )
    )
    assert multi_bucket.keys() >= {
        (f"sauce {dish // 2}", f"dish {dish}") for dish in range(120)
    }
    assert multi_bucket == pytest.approx(single_bucket)


def test_ingredients_with_too_few_intervals_are_filtered_before_menu_tiling(
    spark, monkeypatch
):
    tiled_row_counts = []

    def spread_spy(df, *keys):
        if "menu_tile" in keys:
            tiled_row_counts.append(df.count())
        return spread(df, *keys)

    monkeypatch.setattr("larder.models.recipes.spread", spread_spy)
    recipes = infer_recipes(
        *generate_correlated_sales_and_usage(spark, 40, ingredients=20, days=4),
        bucket_series=4,
    )
    assert values(recipes, "status") == [("too_few_counts",)] * 20
    assert tiled_row_counts == [0, 0]


def test_plan_size_estimates_do_not_compound_across_selection_steps(spark, monkeypatch):
    size_bit_lengths = []

    def materialize_spy(df):
        statistics = df._jdf.queryExecution().optimizedPlan().stats()
        size_bit_lengths.append(int(statistics.sizeInBytes()).bit_length())
        return materialize(df)

    monkeypatch.setattr("larder.models.recipes.materialize", materialize_spy)
    recipes = infer_recipes(
        *generate_correlated_sales_and_usage(spark, 12, ingredients=2), bucket_series=4
    )
    assert values(recipes, "ingredient", "product_name") == [
        (f"sauce {n // 2}", f"dish {n}") for n in range(4)
    ]
    assert max(size_bit_lengths) < 500


def test_partial_correlations_match_per_product_fits():
    rng = np.random.default_rng(2)
    ends = np.arange(19_700, 19_820, 3)
    mask = np.arange(40) % 4 > 0
    series = selection.Use(ends - 3, ends, rng.normal(9, 2, 40))
    sales = rng.poisson(3, (40, 6)).astype(float)
    covariates = np.column_stack([series.controls(), series.days, sales[:, 0]])
    residuals, sales_residuals, expected_dof = series.partial(covariates, sales, mask)
    expected = [
        0,
        *(
            residuals @ x / np.linalg.norm(residuals) / np.linalg.norm(x)
            for x in sales_residuals.T[1:]
        ),
    ]
    correlations, actual_dof = series.partial_correlations(covariates, sales, mask)
    assert (list(correlations), actual_dof) == (
        pytest.approx(expected, abs=1e-8),
        expected_dof,
    )


def test_permuted_sales_dates_yield_almost_no_recipe_links(spark, medium_tables):
    tables = Tables(spark, medium_tables)
    kitchens = Kitchens(
        tables.kitchen_sales, tables.kitchen_counts, tables.kitchen_receipts
    )
    first_day = tables.kitchen_sales.agg(F.min(F.to_date("date"))).first()[0]
    permuted_day = F.date_add(
        F.lit(first_day),
        F.pmod(F.datediff("date", F.lit(first_day)) * 37 + 11, F.lit(181)),
    )
    permuted = replace(
        kitchens,
        sales=kitchens.sales.withColumn("date", permuted_day.cast("timestamp_ntz")),
    )
    recipes, permuted_recipes = (
        dataset.recipes().toPandas() for dataset in (kitchens, permuted)
    )
    ingredient_statuses = recipes.groupby(["kitchen", "ingredient"]).status.first()
    assert (ingredient_statuses == "linked").mean() > 0.6
    assert recipes.held_out_gain.median() > 0.5
    assert (permuted_recipes.status == "linked").sum() <= 0.01 * len(
        ingredient_statuses
    )


def test_recent_loss_is_unexplained_usage_for_affected_ingredient_only(spark, tmp_path):
    sold = np.random.default_rng(2).poisson(30, size=(2, 3, 150))
    sales = [
        (
            kitchen,
            f" Dish {dish}",
            Decimal(int(quantity)),
            SUNDAY + dt.timedelta(n, hours=21),
        )
        for (kitchen, dish, n), quantity in np.ndenumerate(sold)
    ]
    loss = 30 * (np.arange(150) >= 140)
    usage = {
        (0, "Rice"): 2 * sold[0, 1] + 1 + loss,
        (1, "rice "): 3 * sold[1, 2],
        (1, "soap"): np.full(150, 2),
    }
    counts = [
        (
            *key,
            Decimal(int(50_000 + 7 * (n >= 145) - cumulative_usage)),
            SUNDAY + dt.timedelta(n, hours=23),
        )
        for key, daily_usage in usage.items()
        for n, cumulative_usage in enumerate(np.cumsum(daily_usage))
    ]
    receipts = [
        (n, *key, Decimal(7), SUNDAY + dt.timedelta(145, hours=8))
        for n, key in enumerate(usage)
    ]
    counts_with_ids = [(n, *count) for n, count in enumerate(counts)]
    data_dir = write_tables(
        tmp_path,
        kitchen_sales=sales,
        kitchen_counts=counts_with_ids,
        kitchen_receipts=receipts,
    )
    columns = (
        "kitchen_id",
        "ingredient",
        "test_intervals",
        "actual_use",
        "unexplained_use",
        "intervals_over",
    )
    assert values(models.unexplained_usage(spark, data_dir), *columns) == [
        (
            0,
            "rice",
            28,
            int(usage[0, "Rice"][-28:].sum()),
            pytest.approx(300, abs=0.01),
            10,
        ),
        (
            1,
            "rice",
            28,
            int(usage[1, "rice "][-28:].sum()),
            pytest.approx(0, abs=0.01),
            0,
        ),
        (1, "soap", 28, 56, pytest.approx(0, abs=0.01), 0),
    ]
