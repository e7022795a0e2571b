"""Query plan helpers for avoiding repeated parsing, parallelizing small scans and unioning by name."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Below this range a shuffle costs more than it saves; above it, Spark splits the files itself.
REPARTITION_BYTES_RANGE = range(256 * 1024, 32 * 1024 * 1024)


def column_named(name: str) -> Column:
    """Return the column with this exact name, escaping any special characters."""
    return F.col(f"`{name.replace('`', '``')}`")


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown through expensive expressions.

    Catalyst pushes a filter below a projection by inlining the expressions, so each value would be parsed
    twice. A single-row generator blocks the pushdown without adding a stage.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    passthrough_cols = (
        column_named(name) for name in df.columns if name not in columns
    )
    return df.select(*passthrough_cols, F.inline(F.array(values)))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_small_scan(scan: DataFrame, *partition_cols: str) -> DataFrame:
    """Hash-partition a scan across all cores if it is too small for Spark to split. Skips tiny and large inputs."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        scan.repartition(num_cores, *partition_cols)
        if estimated_bytes in REPARTITION_BYTES_RANGE
        else scan
    )
