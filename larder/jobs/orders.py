"""Record order suggestions as pending purchases so the next run does not place duplicate orders."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import QUANTITY_TYPE, zero_if_null
from larder.functions.reorder import ORDER
from larder.functions.text import clean_text
from larder.functions.times import TIMESTAMP_TYPE
from larder.operators.ordering import (
    decide_orders,
    compute_order_positions,
    summarize_pending_orders,
)
from larder.operators.purchasing import compute_delivery_lead_times
from larder.plans.running import running_totals
from larder.session import materialize
from larder.sources.stored import AppendTable, claim_store

_ORDER_LINES_SCHEMA = (
    f"row_id bigint, date timestamp_ntz, ingredient string, ordered_qty {QUANTITY_TYPE}, expected_delivery timestamp_ntz, "
    "received_date timestamp_ntz"
)
_STARTING_BATCH, _UNDATED_BATCH = 1, 2


class OrderBook:
    """An append-only purchase ledger that records each day's orders exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._lines = AppendTable(spark, f"{folder}/order_lines", _ORDER_LINES_SCHEMA)

    def start_from(self, purchases: DataFrame) -> None:
        """Initialize the ledger from the loaded purchases, unless it already exists."""
        claim_store(self.spark, self.folder, type(self).__name__)
        self._lines.write(purchases, _STARTING_BATCH)

    def read(self) -> DataFrame:
        """Return all order lines."""
        return self._lines.read()

    def place_orders(
        self, counts: DataFrame, policy: DataFrame, run_date: dt.date | None
    ) -> DataFrame:
        """Record the orders needed on ``run_date`` and return them with updated pending and remaining quantities.

        Expected delivery is based on the ingredient's median lead time. An order is ``held`` instead of ``placed``
        if its policy key is not a normalized name, since that line would never count as pending. The batch number is
        derived from the date, so a rerun or resumed run starts from the same ledger state and writes no duplicates.
        """
        batch_no = _UNDATED_BATCH + (run_date.toordinal() if run_date else 0)
        if self._lines.last_batch() > batch_no:
            raise ValueError(
                f"{self.folder} already holds the orders of a later day than {run_date}"
            )
        prior_lines = self._lines.read(through=batch_no - 1)
        suggestions = compute_order_positions(counts, prior_lines, policy).filter(
            F.col("order_status") == ORDER
        )
        is_placed = clean_text(F.col("ingredient")).eqNullSafe(F.col("ingredient"))
        lead_days = F.ceil("median_lead_days")
        order_date = F.when(is_placed, F.lit(run_date).cast("date"))
        orders = materialize(
            suggestions.join(
                compute_delivery_lead_times(prior_lines), "ingredient", "left"
            ).withColumns(
                {
                    "action": F.when(is_placed, "placed").otherwise("held"),
                    "order_date": order_date,
                    "expected_delivery": F.date_add(
                        order_date,
                        F.when(lead_days < 0, 0).otherwise(lead_days).cast("int"),
                    ),
                    "ordered_qty": F.col("suggested_order_qty"),
                }
            )
        )
        self._lines.write(
            _to_order_lines(orders.filter(is_placed), prior_lines), batch_no
        )

        pending = summarize_pending_orders(self.read()).select(
            "ingredient", "pending_order_qty"
        )
        return decide_orders(
            orders.drop("pending_order_qty").join(pending, "ingredient", "left")
        ).selectExpr(
            "ingredient",
            "action",
            "ordered_qty AS suggested_order_qty",
            "order_date",
            "expected_delivery",
            "pending_order_qty AS pending_after",
            "suggested_order_qty AS remaining_order_qty",
        )


def _to_order_lines(placed_orders: DataFrame, ledger: DataFrame) -> DataFrame:
    numbered_orders = running_totals(
        placed_orders, ["ingredient"], {"position": F.lit(1)}
    )
    return numbered_orders.select(
        (zero_if_null(ledger.agg(F.max("row_id")).scalar()) + F.col("position")).alias(
            "row_id"
        ),
        F.col("order_date").cast(TIMESTAMP_TYPE).alias("date"),
        "ingredient",
        "ordered_qty",
        F.col("expected_delivery").cast(TIMESTAMP_TYPE),
    )
