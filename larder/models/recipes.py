"""Inference of which products use which ingredients, from how consumption between counts correlates with sales.

An ingredient's candidate products are the menu of its ``kitchen``. Forward selection runs on two weeks in three,
and each selected product is tested on the held-out third. Links are filtered to control the false discovery rate
across all ingredients, so none remain where sales do not drive consumption.

Every step evaluates every product on the menu. A large menu is split into buckets; each returns its best candidate
given the products already selected, and the best overall is added. This is equivalent to searching the whole menu,
while a task holds only one bucket of products and one of ingredients. The cost is O(ingredients * products),
but an ingredient with too few intervals for another product, such as a misspelt name, is never joined to the menu.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from larder.functions.kitchens import extract_kitchen, extract_kitchen_from_file_name
from larder.models import selection
from larder.models.selection import Use
from larder.plans.projection import union_all
from larder.plans.skew import (
    broadcast_if_small,
    join_lookup,
    get_shuffle_partitions,
    spread,
)
from larder.session import materialize, materialize_as_table

FALSE_DISCOVERY_RATE = 0.02
# Approximate number of products or ingredients per bucket. Affects only partitioning, not the results.
BUCKET_SERIES = 256
# Each ingredient is refitted per menu bucket, so once every task has a bucket, their size grows by up to this factor.
BUCKET_GROWTH = 16
P_VALUE_STEPS_PER_DECADE = 20

_WHOLE_GROUP = "*"
_KEY_COLUMNS = ["kitchen", "ingredient"]
_PRODUCTS_TYPE = (
    "array<struct<product_name: string, days: array<int>, amounts: array<double>>>"
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pd.DataFrame]


def infer_ingredient_usage(
    sales: DataFrame, intervals: DataFrame, bucket_series: int = BUCKET_SERIES
) -> DataFrame:
    """Infer recipes as ``infer_recipes`` does, extracting the kitchen from file and ingredient names.

    An ingredient whose name does not identify a kitchen with sales falls back to the sales of all kitchens.
    """
    file_kitchen = F.nullif(
        extract_kitchen_from_file_name(F.col("source_file")), F.lit("")
    )
    sold = _build_daily_sales_series(
        sales.withColumn(
            "kitchen", F.explode(F.array(file_kitchen, F.lit(_WHOLE_GROUP)))
        )
    )
    kitchens_with_sales = materialize(
        sold.select("kitchen", F.lit(True).alias("sells")).distinct()
    )
    consumption = materialize(
        _build_consumption_series(
            intervals.withColumn("kitchen", extract_kitchen(F.col("ingredient")))
        )
    )
    kitchen = F.when(F.col("sells"), F.col("kitchen")).otherwise(_WHOLE_GROUP)
    used = (
        join_lookup(consumption, kitchens_with_sales, ["kitchen"], _KEY_COLUMNS, "left")
        .withColumn("kitchen", kitchen)
        .drop("sells")
    )
    return _infer_product_links(sold, used, bucket_series).drop("kitchen")


def infer_recipes(
    sales: DataFrame, intervals: DataFrame, bucket_series: int = BUCKET_SERIES
) -> DataFrame:
    """Return one row per ``kitchen``, ingredient and linked product, or one with a null product if none is confirmed.

    ``status`` is ``linked``, ``no_product_found`` or ``too_few_counts``. Predicted usage is ``base_use_per_day`` for
    each day plus ``qty_per_unit`` for each unit sold. ``p_value`` tests the holdout fit against the null hypothesis
    of no link, and ``held_out_gain`` is the fraction of holdout squared error that the ingredient's products explain.
    """
    return _infer_product_links(
        _build_daily_sales_series(sales),
        materialize(_build_consumption_series(intervals)),
        bucket_series,
    )


def _infer_product_links(
    sold: DataFrame, used: DataFrame, bucket_series: int
) -> DataFrame:
    menu_sizes = materialize(
        sold.groupBy("kitchen").agg(F.count("*").alias("menu_size"))
    )
    pending = join_lookup(used, menu_sizes, ["kitchen"], _KEY_COLUMNS, "left").fillna(
        0, ["menu_size"]
    )
    pending = materialize(
        pending.withColumn("products", F.array().cast(_PRODUCTS_TYPE))
    )
    completed = []
    while True:
        step_result = materialize(
            _select_candidate_products(pending, sold, bucket_series)
        )
        should_continue = (
            F.col("has_grown")
            & (F.col("menu_size") > bucket_series)
            & _can_add_product()
        )
        completed.append(step_result.where(~should_continue))
        if step_result.where(should_continue).isEmpty():
            break
        pending = materialize_as_table(
            step_result.where(should_continue).drop("has_grown")
        )

    selected = spread(union_all(*completed), *_KEY_COLUMNS)
    candidates = materialize(
        selected.mapInPandas(
            _test_selected_products,
            f"{_get_schema_ddl(selected, '*')}, chances array<double>",
        )
    )
    estimates_ddl = "qty_per_unit double, base_use_per_day double, p_value double, held_out_gain double"
    schema = f"{_get_schema_ddl(candidates, *_KEY_COLUMNS, 'intervals')}, status string, product_name string, {estimates_ddl}"
    return candidates.mapInPandas(
        partial(_fit_significant_products, _compute_p_value_threshold(candidates)),
        schema,
    )


def _collect_series(
    df: DataFrame, keys: list[str], point: Column, *extra_aggs: Column
) -> DataFrame:
    """Return one row per key with a sorted array for each field of ``point``. There is at most one point per day."""
    series = df.groupBy(keys).agg(
        F.sort_array(F.collect_list(point)).alias("points"), *extra_aggs
    )
    fields = series.schema["points"].dataType.elementType.names
    return series.withColumns({name: F.col(f"points.{name}") for name in fields}).drop(
        "points"
    )


def _build_daily_sales_series(sales: DataFrame) -> DataFrame:
    keys = ["kitchen", "product_name"]
    daily = (
        sales.dropna(subset=keys)
        .groupBy(*keys, _to_epoch_day("date").alias("days"))
        .agg(_sum_amounts("qty_sold"))
    )
    return materialize(_collect_series(daily, keys, F.struct("days", "amounts")))


def _build_consumption_series(intervals: DataFrame) -> DataFrame:
    """Build each ingredient's series, merging intervals that end on the same day so that intraday counts are included."""
    daily = intervals.groupBy(
        *_KEY_COLUMNS, _to_epoch_day("current_count_date").alias("ends")
    ).agg(
        F.min(_to_epoch_day("previous_count_date")).alias("starts"),
        _sum_amounts("estimated_consumption"),
        F.count("*").alias("n"),
    )
    point = F.when(
        F.col("starts") < F.col("ends"), F.struct("ends", "starts", "amounts")
    )
    return _collect_series(daily, _KEY_COLUMNS, point, F.sum("n").alias("intervals"))


def _to_epoch_day(column: str) -> Column:
    return F.unix_date(F.to_date(column))


def _sum_amounts(column: str) -> Column:
    return F.sum(column).cast("double").alias("amounts")


def _get_schema_ddl(df: DataFrame, *columns: str) -> str:
    return df.select(*columns).schema.toNullable().toDDL()


def _can_add_product() -> Column:
    """Check whether an ingredient has enough training intervals and menu products for ``select_products`` to add another."""
    num_training_intervals = F.size(
        F.filter(
            "ends", lambda end: F.floor(end / 7) % selection.HOLDOUT_EVERY_N_WEEKS != 0
        )
    )
    return F.size("products") < F.least(
        "menu_size",
        F.floor(num_training_intervals / selection.MIN_INTERVALS_PER_PRODUCT),
    )


def _select_candidate_products(
    used: DataFrame, sold: DataFrame, bucket_series: int
) -> DataFrame:
    """Append the next best product to each ingredient's ``products``, or all selected ones if the menu fits in one bucket."""
    tile_keys = ["kitchen", "use_tile", "menu_tile"]
    eligible = used.where(_can_add_product())
    num_buckets = F.max("menu_size") / bucket_series
    capped_num_buckets = F.least(
        num_buckets,
        F.greatest(num_buckets / BUCKET_GROWTH, F.lit(get_shuffle_partitions(used))),
    )
    tile_counts = F.ceil(F.count("*") / bucket_series).alias("use_tiles"), F.ceil(
        capped_num_buckets
    ).alias("menu_tiles")
    grid_sizes = broadcast_if_small(eligible.groupBy("kitchen").agg(*tile_counts))

    def group_by_tile(
        series: DataFrame, hash_key: str, hashed_axis: str, replicated_axis: str
    ) -> GroupedData:
        tiled = series.join(grid_sizes, "kitchen").withColumn(
            hashed_axis, F.pmod(F.xxhash64(hash_key), f"{hashed_axis}s")
        )
        tiled = tiled.withColumn(
            replicated_axis,
            F.explode(F.sequence(F.lit(0), F.col(f"{replicated_axis}s") - 1)),
        )
        # toDF assigns new attribute IDs to the columns; otherwise Spark treats the cogroup as a self-join.
        return spread(tiled.toDF(*tiled.columns), *tile_keys).groupBy(tile_keys)

    menu_tiles = group_by_tile(sold, "product_name", "menu_tile", "use_tile")
    cogrouped = group_by_tile(eligible, "ingredient", "use_tile", "menu_tile").cogroup(
        menu_tiles
    )
    candidates = cogrouped.applyInPandas(
        _select_best_in_tile,
        f"{_get_schema_ddl(used, *_KEY_COLUMNS)}, correlation double, added {_PRODUCTS_TYPE}",
    )
    # Break ties by product name, matching the order used within a tile.
    best_candidates = candidates.groupBy(_KEY_COLUMNS).agg(
        F.min(F.struct(-F.col("correlation"), "added"))["added"].alias("added")
    )
    products = F.coalesce(F.concat("products", "added"), "products")
    updated = used.join(best_candidates, _KEY_COLUMNS, "left").withColumns(
        {"products": products, "has_grown": F.isnotnull("added")}
    )
    return updated.drop("added")


def _compute_p_value_threshold(candidates: DataFrame) -> float:
    """Compute the Benjamini-Hochberg p-value threshold over all candidate links, using a histogram of bounded size."""
    bin_index = F.ceil(
        F.log10(F.greatest("chance", F.lit(1e-300))) * P_VALUE_STEPS_PER_DECADE
    )
    histogram = sorted(
        candidates.select(F.explode("chances").alias("chance"))
        .groupBy(bin_index)
        .count()
        .collect()
    )
    bin_edges = 10 ** (
        np.array([bin_index for bin_index, _ in histogram]) / P_VALUE_STEPS_PER_DECADE
    )
    cumulative_counts = np.cumsum([count for _, count in histogram])
    return float(
        bin_edges[
            bin_edges
            <= FALSE_DISCOVERY_RATE * cumulative_counts / cumulative_counts[-1:]
        ].max(initial=0)
    )


def _select_best_in_tile(used: pd.DataFrame, sold: pd.DataFrame) -> pd.DataFrame:
    products = sold.sort_values("product_name")[
        ["product_name", "days", "amounts"]
    ].to_dict("records")
    cumulative_sales = selection.compute_cumulative_sales(products)
    candidates = []
    for row in used.itertuples() if products else ():
        usage = Use(row.starts, row.ends, row.amounts)
        steps = selection.select_products(
            usage,
            usage.sold(row.products),
            usage.within(*cumulative_sales),
            row.menu_size,
        )
        # With multiple menu buckets, take only one step: the next depends on the best candidate across all of them.
        if steps := list(islice(steps, 1 if row.menu_tiles > 1 else None)):
            candidates.append(
                (
                    row.kitchen,
                    row.ingredient,
                    steps[0][1],
                    [products[index] for index, _ in steps],
                )
            )
    return pd.DataFrame(candidates)


def _test_selected_products(batches: Batches) -> Batches:
    def add_p_values(row: dict) -> dict:
        usage = Use(row["starts"], row["ends"], row["amounts"])
        return row | {
            "chances": selection.compute_holdout_p_values(
                usage, usage.sold(row["products"])
            )
        }

    for batch in batches:
        yield pd.DataFrame(map(add_p_values, batch.to_dict("records")))


def _fit_significant_products(largest_chance: float, batches: Batches) -> Batches:
    def build_links(row: dict) -> list[tuple]:
        usage = Use(row["starts"], row["ends"], row["amounts"])
        key = [row[name] for name in (*_KEY_COLUMNS, "intervals")]
        candidates = zip(row["products"], row["chances"])
        significant = [
            (product, p_value)
            for product, p_value in candidates
            if p_value <= largest_chance
        ]
        base_rate, unit_quantities, gain = selection.fit_recipe(
            usage, usage.sold([product for product, _ in significant])
        )
        is_testable = (
            min(usage.is_held_out.sum(), (~usage.is_held_out).sum())
            >= selection.MIN_INTERVALS_PER_PRODUCT
        )
        return [
            (
                *key,
                "linked",
                product["product_name"],
                qty_per_unit,
                base_rate,
                p_value,
                gain,
            )
            for (product, p_value), qty_per_unit in zip(significant, unit_quantities)
            if qty_per_unit > 0
        ] or [
            (
                *key,
                "no_product_found" if is_testable else "too_few_counts",
                None,
                None,
                base_rate,
                None,
                None,
            )
        ]

    for batch in batches:
        yield pd.DataFrame(
            [link for row in batch.to_dict("records") for link in build_links(row)]
        )
