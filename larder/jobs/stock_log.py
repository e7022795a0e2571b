"""Event log of stock counts and receipts, used to recompute consumption for late-arriving data without a full scan."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import QUANTITY_TYPE
from larder.functions.times import period_start
from larder.operators.consumption import PERIOD_KEY, compute_intervals_from_events
from larder.session import materialize
from larder.sources.stored import AppendTable, KeyedTable

_EVENTS_SCHEMA = (
    f"row_id bigint, ingredient string, date timestamp_ntz, stock {QUANTITY_TYPE}, received_qty {QUANTITY_TYPE}, "
    "period_start date"
)


class StockLog:
    """Stores counts and receipts by week, plus a calendar row per ingredient listing the weeks with a stock count.

    An event can only affect intervals that end in its own week or in the ingredient's next counted week. Those
    intervals start no earlier than the previous counted week, so each batch reads only that range of weeks.

    The calendars and the weeks derived from them grow with the number of ingredients, but compress so well that Spark
    would underestimate their size and broadcast them. Joins against them therefore force a sort-merge join.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._events = AppendTable(
            spark, f"{folder}/events", _EVENTS_SCHEMA, week="period_start"
        )
        calendar_schema = "ingredient string, counted array<date>, touched array<date>"
        self._calendars = KeyedTable(
            spark, f"{folder}/calendars", ["ingredient"], calendar_schema
        )

    def add(self, events: DataFrame, batch_no: int) -> DataFrame:
        """Append a batch from ``build_stock_events`` and return all intervals for the affected ingredient-weeks.

        Idempotent: replaying a batch writes nothing and returns the same intervals.
        """
        self._events.write(
            events.withColumn("period_start", period_start("date")), batch_no
        )
        batch_weeks = (
            self._events.read_batch(batch_no)
            .groupBy("ingredient")
            .agg(
                F.collect_set(
                    F.when(F.isnotnull("stock"), F.col("period_start"))
                ).alias("newly_counted"),
                F.collect_set("period_start").alias("touched"),
            )
        )
        calendars = batch_weeks.join(
            self._calendars.read(through=batch_no - 1).drop("touched").hint("merge"),
            "ingredient",
            "left",
        )
        counted_weeks = F.array_union("newly_counted", F.coalesce("counted", F.array()))
        self._calendars.write(calendars.withColumn("counted", counted_weeks), batch_no)
        if batch_no == 1:
            return compute_intervals_from_events(self._events.read_batch(batch_no))

        join_keys = list(PERIOD_KEY)
        required_weeks = materialize(
            _find_surrounding_weeks(self._calendars.read_batch(batch_no))
        )
        required_events = self._events.read(
            batch_no, collect_distinct_weeks(required_weeks)
        ).join(required_weeks.hint("merge"), join_keys, "left_semi")
        return compute_intervals_from_events(materialize(required_events)).join(
            required_weeks.filter("is_affected").hint("merge"), join_keys, "left_semi"
        )


def collect_distinct_weeks(df: DataFrame) -> list[dt.date]:
    """Collect distinct ``period_start`` values to the driver. The supported date range bounds the result size."""
    return [week for (week,) in df.select("period_start").distinct().collect()]


def _find_surrounding_weeks(calendars: DataFrame) -> DataFrame:
    """Expand each week with new events to the range from the previous counted week through the next."""
    week = F.col("week")
    counted_weeks = F.col("counted")

    def default_to_event_week(boundary: Column) -> Column:
        return F.coalesce(boundary, week)

    start_week = default_to_event_week(
        F.array_max(F.filter(counted_weeks, lambda counted_week: counted_week < week))
    )
    end_week = default_to_event_week(
        F.array_min(F.filter(counted_weeks, lambda counted_week: counted_week > week))
    )
    event_weeks = calendars.withColumn("week", F.explode("touched"))
    expanded_weeks = event_weeks.withColumn(
        "period_start",
        F.explode(F.sequence(start_week, end_week, F.expr("INTERVAL 7 DAYS"))),
    )
    return expanded_weeks.groupBy(*PERIOD_KEY).agg(
        F.bool_or(F.col("period_start") >= week).alias("is_affected")
    )
