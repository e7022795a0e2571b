"""Ordered event processing per ingredient, without sending a skewed ingredient's full history to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.plans.skew import build_skewed_key_predicate
from larder.session import get_max_group_rows

EVENT_ORDER = ("date", "kind", "row_id")

Step = Callable[[DataFrame, Sequence[str]], DataFrame]


def scan_events(events: DataFrame, step: Step) -> DataFrame:
    """Apply ``step`` to the events of each ``ingredient``, ordered by ``EVENT_ORDER``.

    ``step(events, partition_cols)`` receives consecutive events partitioned by ``partition_cols`` and
    returns the same columns. It computes partial results and sets ``settled`` on every row that no event
    outside the group could change or depend on, leaving only a few unsettled rows at each boundary.

    Non-skewed ingredients need one step and so one shuffle. Skewed ingredients are first reduced in slices,
    by blocks of simultaneous events and then by day, so the final step merges only a few rows per day.
    """
    is_skewed = build_skewed_key_predicate(events, ["ingredient"], ["row_id"])
    events = events.withColumn("settled", F.lit(False))
    if is_skewed is None:
        return step(events, ["ingredient"]).drop("settled")

    def apply_step_by_slice(df: DataFrame, *slice_exprs: str) -> DataFrame:
        # Give each settled row its own slice so these rows stay distributed and pass through unchanged.
        slice_key = F.expr(
            f"struct({', '.join([*slice_exprs, 'IF(settled, row_id, NULL)'])})"
        )
        partition_cols = ["ingredient", "slice"]
        return step(
            df.withColumn("slice", slice_key).repartition(*partition_cols),
            partition_cols,
        ).drop("slice")

    block_expr = f"row_id div {get_max_group_rows(events.sparkSession)}"
    by_timestamp = apply_step_by_slice(
        events.filter(is_skewed), "date", "kind", block_expr
    )
    by_day = apply_step_by_slice(by_timestamp, "to_date(date)")
    return apply_step_by_slice(events.filter(~is_skewed).unionByName(by_day)).drop(
        "settled"
    )
