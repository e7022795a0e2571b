"""Full snapshots for downstream consumers. Each run overwrites the previous output."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from larder.operators import ordering, quality, sketches
from larder.sources.files import replace_parquet
from larder.sources.tables import DATE_COLUMNS, LAYOUTS


def quarantine_histories(raw_tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Quarantine each history table's invalid rows under ``folder`` and return a summary of the errors."""
    quarantined_tables = {}
    for name, raw_table in raw_tables.items():
        invalid_rows = quality.quarantine_rows(
            raw_table, LAYOUTS[name], {"date": DATE_COLUMNS[name]}
        )
        quarantined_tables[name] = replace_parquet(invalid_rows, f"{folder}/{name}")
    return quality.summarize_quarantine(quarantined_tables)


def backfill_order_history(
    counts: DataFrame, purchases: DataFrame, policy: DataFrame, path: str
) -> DataFrame:
    """Write order suggestions for all past weeks, partitioned by week, and return them."""
    history = ordering.order_history(counts, purchases, policy)
    return replace_parquet(
        history.hint("rebalance", "period_start"), path, partition_by=["period_start"]
    )


def write_weekly_sketches(sales: DataFrame, path: str) -> DataFrame:
    """Write weekly sketches that support estimates over any range of weeks without rescanning sales."""
    return replace_parquet(sketches.weekly_sketches(sales), path)
