"""Detection of consumption that a kitchen's sales do not explain: waste and loss that high sales could mask."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import safe_divide, total
from larder.models.recipes import infer_recipes
from larder.operators.consumption import (
    estimated_consumption,
    interval_columns,
    pair_consecutive_counts,
)
from larder.plans.projection import union_all
from larder.plans.skew import join_lookup
from larder.session import materialize

TEST_DAYS = 28
OVERUSE_FACTOR = 1.2

_KEY_COLUMNS = ["kitchen", "ingredient"]


@dataclass(frozen=True)
class Kitchens:
    """Typed ``sales``, ``counts`` and ``receipts`` DataFrames, each with ``kitchen`` and ``date`` columns.

    The test period is the ``test_days`` ending on the latest count date. Intervals that end in it are held out
    from training.
    """

    sales: DataFrame
    counts: DataFrame
    receipts: DataFrame
    test_days: int = TEST_DAYS

    def recipes(self) -> DataFrame:
        """Run ``infer_recipes`` on the data before the test period."""
        training_dfs = [
            df.filter(~self._is_tested)
            for df in (self.sales, self.counts, self.receipts)
        ]
        return infer_recipes(
            training_dfs[0],
            _pair_counts_by_kitchen(*training_dfs[1:]).select(
                "kitchen", *interval_columns("day")
            ),
        )

    def unexplained_usage(self) -> DataFrame:
        """Compare each ingredient's usage in its test intervals with the usage that ``recipes`` predicts from sales.

        ``intervals_over`` counts the intervals where usage is positive and over 1.2 times the prediction, which
        distinguishes a persistent loss from a single miscount.
        """
        recipes = materialize(self.recipes())
        portions = recipes.filter(F.isnotnull("product_name")).select(
            *_KEY_COLUMNS, "product_name", "qty_per_unit"
        )
        ingredient_sales = join_lookup(
            self.sales,
            portions,
            ["kitchen", "product_name"],
            ["kitchen", "product_name", "date"],
        )
        # Round before summing so that the timeline's running totals stay exact.
        sales_usage = ingredient_sales.groupBy(*_KEY_COLUMNS, "date").agg(
            total(F.expr("round(qty_sold * qty_per_unit, 6)")).alias("drawn_qty")
        )
        intervals = _pair_counts_by_kitchen(
            self.counts,
            union_all(
                self.receipts,
                sales_usage.withColumn("row_id", F.xxhash64(*_KEY_COLUMNS, "date")),
            ),
        )
        base_rates = recipes.select(*_KEY_COLUMNS, "base_use_per_day").distinct()
        intervals = join_lookup(
            materialize(intervals.filter(self._is_tested)),
            base_rates,
            _KEY_COLUMNS,
            ["row_id"],
            "left",
        )

        days = (F.col("date") - F.col("previous_date")).cast("interval second").cast(
            "bigint"
        ) / 86400
        expected = F.coalesce("base_use_per_day", F.lit(0)) * days + F.col("drawn_qty")
        actual = estimated_consumption()
        unexplained = total(actual) - F.sum(expected)
        return intervals.groupBy(_KEY_COLUMNS).agg(
            F.count("*").alias("test_intervals"),
            total(actual).alias("actual_use"),
            F.sum(expected).alias("expected_use"),
            unexplained.alias("unexplained_use"),
            F.when(
                F.sum(expected) > 0, safe_divide(unexplained, F.sum(expected))
            ).alias("unexplained_share"),
            F.count_if((actual > 0) & (actual > OVERUSE_FACTOR * expected)).alias(
                "intervals_over"
            ),
        )

    @cached_property
    def _is_tested(self) -> Column:
        (last_training_day,) = self.counts.agg(
            F.date_sub(F.max("date"), self.test_days)
        ).first()
        return F.to_date("date") > F.lit(last_training_day).cast("date")


def _pair_counts_by_kitchen(counts: DataFrame, movements: DataFrame) -> DataFrame:
    """Pair consecutive counts per kitchen and ingredient, dropping counts that have no predecessor."""
    keyed_dfs = (
        df.withColumn("ingredient", F.struct(*_KEY_COLUMNS)).drop("kitchen")
        for df in (counts, movements)
    )
    paired_counts = pair_consecutive_counts(*keyed_dfs).filter(
        F.isnotnull("previous_date")
    )
    return paired_counts.withColumns(
        {name: F.col("ingredient")[name] for name in _KEY_COLUMNS}
    )
