"""Data quality checks for manually maintained inputs: invalid values, duplicates and unmatched join keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import normalize_text, null_if_missing
from larder.functions.times import period_start
from larder.operators.consumption import RECENT_PERIODS, recent_periods
from larder.plans.projection import union_all, with_columns_no_pushdown
from larder.plans.skew import join_lookup
from larder.sources.histories import InvalidValueAction, FieldSpec, HistoryLayout


def quarantine_rows(
    raw: DataFrame, layout: HistoryLayout, column_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each raw row that would be dropped or modified on load, once, with all its ``reasons``.

    ``column_map`` maps the layout's field names to the table's column names where they differ.
    """
    specs = {
        (column_map or {}).get(field.name, field.name): field
        for field in layout.fields
        if field.effect
    }
    flags = {
        f"{name}_fails": _fails(field, F.col(name)) for name, field in specs.items()
    }
    invalid_rows = with_columns_no_pushdown(raw, flags).filter(
        F.array_contains(F.array(*flags), True)
    )
    reasons = (
        F.when(F.col(f"{name}_fails"), _build_quarantine_reason(name, field))
        for name, field in specs.items()
    )
    return invalid_rows.select(
        *raw.columns, F.array_compact(F.array(*reasons)).alias("reasons")
    )


def summarize_quarantine(quarantines: Mapping[str, DataFrame]) -> DataFrame:
    """Count occurrences of each invalid value, given ``quarantine_rows`` output keyed by source name."""
    reason_dfs = (
        df.select(F.lit(name).alias("source_table"), F.inline("reasons"))
        for name, df in quarantines.items()
    )
    violations = union_all(*reason_dfs)
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("cell_count"))


def find_conflicting_counts(counts: DataFrame) -> DataFrame:
    """Find timestamps with multiple counts of an ingredient. ``final_stock`` is the last value entered."""
    per_amount = counts.groupBy("ingredient", "date", "stock").agg(
        F.count("*").alias("entries"), F.max("row_id").alias("row_id")
    )
    per_timestamp = per_amount.groupBy("ingredient", "date").agg(
        F.sum("entries").alias("entries"),
        F.count("*").alias("distinct_amounts"),
        F.min("stock").alias("min_stock"),
        F.max("stock").alias("max_stock"),
        F.max_by("stock", "row_id").alias("final_stock"),
    )
    return per_timestamp.filter("entries > 1")


def find_duplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Find order lines that duplicate an earlier one, ignoring the received date, and the total each inflates."""
    dedupe_key = F.struct("ingredient", "date", "ordered_qty", "expected_delivery")
    dated = with_columns_no_pushdown(purchases, {"order": dedupe_key}).filter(
        F.isnotnull("order.date")
    )
    key_stats = dated.groupBy("order").agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("entries")
    )
    matched = join_lookup(dated, key_stats.filter("entries > 1"), ["order"], ["row_id"])
    return matched.filter("row_id > first_row_id").select(
        "row_id",
        "first_row_id",
        "order.ingredient",
        "order.date",
        "order.ordered_qty",
        F.when(F.isnull("received_date"), "pending")
        .otherwise("receipts")
        .alias("inflates"),
    )


def check_policy_coverage(
    counts: DataFrame,
    purchases: DataFrame,
    policy: DataFrame,
    pack_sizes: DataFrame,
    num_weeks: int = RECENT_PERIODS,
) -> DataFrame:
    """Reconcile ingredients across all four inputs and report the data coverage of each one's suggestion.

    ``status`` is the first match among ``unmatchable_key`` (uppercase or surrounding whitespace),
    ``not_in_policy``, ``never_counted``, ``stale`` (no count in the latest ``num_weeks`` weeks that
    have any counts) and ``ok``.
    """
    sources = {
        "count": counts.select("ingredient", "date"),
        "purchase": purchases.select("ingredient"),
        "policy": policy.select("ingredient"),
        "pack": pack_sizes.select("ingredient"),
    }
    combined = union_all(
        *(df.withColumn("source", F.lit(name)) for name, df in sources.items())
    )
    source = F.col("source")
    ingredients = combined.groupBy("ingredient").agg(
        F.bool_or(source == "policy").alias("in_policy"),
        F.bool_or(source == "pack").alias("has_pack_size"),
        F.count_if(source == "count").alias("count_rows"),
        F.count_if(source == "purchase").alias("purchase_rows"),
        F.max("date").alias("last_count_date"),
    )
    recent_weeks = recent_periods(
        counts.select(period_start("date").alias("period_start")), num_weeks
    )
    status = (
        F.when(
            F.col("ingredient") != normalize_text(F.col("ingredient")),
            "unmatchable_key",
        )
        .when(~F.col("in_policy"), "not_in_policy")
        .when(F.isnull("last_count_date"), "never_counted")
        .when(
            F.to_date("last_count_date")
            < recent_weeks.agg(F.min("period_start")).scalar(),
            "stale",
        )
        .otherwise("ok")
    )
    return ingredients.withColumn("status", status)


def _fails(field: FieldSpec, value: Column) -> Column:
    """Return whether a value fails to parse. An empty received date is valid because it marks a pending order."""
    failed = field.parse(value).isNull()
    return (
        failed & null_if_missing(value).isNotNull()
        if field.effect is InvalidValueAction.LEFT_PENDING
        else failed
    )


def _build_quarantine_reason(name: str, field: FieldSpec) -> Column:
    return F.struct(
        F.lit(name).alias("column_name"),
        F.col(name).alias("raw_value"),
        F.when(null_if_missing(F.col(name)).isNull(), "missing")
        .otherwise("unreadable")
        .alias("problem"),
        F.lit(field.effect.value).alias("effect"),
    )
