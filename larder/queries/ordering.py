"""Queries for order suggestions, pending orders and stock policy evaluation."""

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.snapshots import backfill_order_history
from larder.operators import backtest, ordering, purchasing
from larder.queries.consumption import period_consumption
from larder.session import new_scratch_path
from larder.sources.tables import Tables


def order_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suggested order quantity per ingredient, with recent consumption as context."""
    tables = Tables(spark, data_dir)
    return ordering.suggest_orders(
        ordering.aggregate_period_movements(tables.counts, tables.purchases),
        tables.policy,
    )


def sort_order_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the order suggestions to match the replenishment job's output."""
    return ordering.sort_order_suggestions(order_suggestion(spark, data_dir))


def policy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy ingredient with its required stock level and applicable pack size."""
    return Tables(spark, data_dir).policy


def order_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock positions and reorder decisions without computing consumption."""
    return _positions(Tables(spark, data_dir))


def ranked_order_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the suggestions in output order and flag the first 30 for the preview."""
    return ordering.rank_suggestions(order_positions(spark, data_dir))


def orders_with_late_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the order suggestions for deliveries received after the latest stock count."""
    tables = Tables(spark, data_dir)
    return ordering.adjust_orders_for_late_receipts(
        _positions(tables), tables.purchases
    )


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of cover for each policy ingredient at its recent consumption rate."""
    return ordering.days_of_cover(order_suggestion(spark, data_dir))


def order_history_backfill(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Backfill order suggestions as of the end of each past week, overwriting the snapshots in ``store``."""
    tables = Tables(spark, data_dir)
    path = store or new_scratch_path(spark, "order_history")
    return backfill_order_history(tables.counts, tables.purchases, tables.policy, path)


def pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that have not been received."""
    return ordering.filter_pending_orders(Tables(spark, data_dir).purchases).drop(
        "received_date"
    )


def pending_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity on order and the next expected delivery per ingredient."""
    return ordering.summarize_pending_orders(Tables(spark, data_dir).purchases)


def overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending orders past their expected delivery date and flag those that suppress a reorder."""
    tables = Tables(spark, data_dir)
    return purchasing.find_overdue_orders(tables.purchases, _positions(tables))


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead time statistics and the late delivery rate per ingredient."""
    return purchasing.compute_delivery_lead_times(Tables(spark, data_dir).purchases)


def policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stock policy against each ingredient's historical consumption."""
    return backtest.backtest_policy(
        period_consumption(spark, data_dir), Tables(spark, data_dir).policy
    )


def tune_required_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the required stock level at which each ingredient would just have reached a 95% fill rate."""
    return backtest.tune_required_stock(
        period_consumption(spark, data_dir), Tables(spark, data_dir).policy
    )


def _positions(tables: Tables) -> DataFrame:
    return ordering.compute_order_positions(
        tables.counts, tables.purchases, tables.policy
    )
