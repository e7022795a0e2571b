"""Merge uploaded sheets into the stock count table and the purchase ledger.

Each row tracks its source upload and is overwritten only by a newer one, so merges are idempotent
and order-independent. The ``change`` column is always relative to the table that the store was
initialized from.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import QUANTITY_TYPE
from larder.sources.histories import PURCHASE_LAYOUT
from larder.sources.sheets import (
    load_count_sheets,
    load_purchase_sheets,
    rejected_sheets,
)
from larder.sources.stored import KeyedTable

_UPLOAD_COLUMNS = ("uploaded_at", "sheet_id")


class RejectedSheets(KeyedTable):
    """Sheets rejected during loading, with the rejection reason, so kitchens can re-upload them."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "sheet_id bigint, kind string, status string, column_names string, missing_columns string"
        super().__init__(spark, path, ["sheet_id"], schema)

    def report(self, sheets: DataFrame, kind: str) -> None:
        """Record the rejected sheets of the given kind."""
        self.write(rejected_sheets(sheets, kind))


class CountStore:
    """Stock counts keyed by ingredient and timestamp, keeping the latest correction for each key."""

    KEY = ["ingredient", "date"]
    SCHEMA = (
        f"ingredient string, date timestamp_ntz, stock {QUANTITY_TYPE}, previous_stock {QUANTITY_TYPE}, "
        "sheet_id bigint, change string, uploaded_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.rejected = RejectedSheets(spark, f"{folder}/rejected_sheets")
        self._table = KeyedTable(spark, f"{folder}/counts", self.KEY, self.SCHEMA)

    def start_from(self, counts: DataFrame) -> None:
        """Initialize the table with the last entered count per ingredient and timestamp, unless it already exists."""
        latest_counts = counts.groupBy(self.KEY).agg(
            F.max_by("stock", "row_id").alias("stock")
        )
        self._table.write(
            latest_counts.withColumns(
                {"previous_stock": F.col("stock"), "change": F.lit("unchanged")}
            ),
            1,
        )

    def merge(self, sheets: DataFrame) -> None:
        """Upsert the counts from the accepted stock sheets."""
        self.rejected.report(sheets, "stock")
        latest_record = F.max(F.struct(*_UPLOAD_COLUMNS, "record_no", "stock")).alias(
            "newest"
        )
        uploaded_counts = (
            load_count_sheets(sheets)
            .groupBy(self.KEY)
            .agg(latest_record)
            .select(*self.KEY, "newest.*")
        )
        existing_counts = self._table.read().select(
            *self.KEY, "previous_stock", _upload_version().alias("stored")
        )
        previous_stock = F.col("previous_stock")
        is_unchanged = previous_stock == F.col("stock")
        change_type = (
            F.when(previous_stock.isNull(), "inserted")
            .when(is_unchanged, "unchanged")
            .otherwise("updated")
        )
        self._table.write(
            uploaded_counts.join(existing_counts, self.KEY, "left")
            .filter(_is_newer())
            .withColumn("change", change_type)
        )

    def read(self) -> DataFrame:
        """Return all counts with their latest source sheet, initial value and change type."""
        return self._table.read().drop("uploaded_at")


class PurchaseLedger:
    """Purchase order lines. They have no unique key, so a sheet replaces all lines for an ingredient and order time."""

    GROUP = ["ingredient", "date"]
    SCHEMA = (
        f"date timestamp_ntz, ingredient string, ordered_qty {QUANTITY_TYPE}, expected_delivery timestamp_ntz, "
        "received_date timestamp_ntz, row_id bigint, sheet_id bigint, record_no bigint, change string, "
        "uploaded_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.rejected = RejectedSheets(spark, f"{folder}/rejected_sheets")
        self._table = KeyedTable(spark, f"{folder}/purchases", self.GROUP, self.SCHEMA)

    def start_from(self, purchases: DataFrame) -> None:
        """Initialize the ledger from the loaded purchases, unless it already exists."""
        self._table.write(
            purchases.select(
                "row_id", *PURCHASE_LAYOUT.names, F.lit("kept").alias("change")
            ),
            1,
        )

    def merge(self, sheets: DataFrame) -> None:
        """Upsert each group's lines from the latest accepted sheet that contains the group."""
        self.rejected.report(sheets, "purchase")
        uploaded_lines = load_purchase_sheets(sheets).filter(F.isnotnull("date"))
        latest_uploads = (
            uploaded_lines.groupBy(self.GROUP)
            .agg(F.max(_upload_version()).alias("newest"))
            .select(*self.GROUP, "newest.*")
        )
        existing_groups = (
            self._table.read()
            .groupBy(self.GROUP)
            .agg(
                F.max(_upload_version()).alias("stored"),
                F.bool_or(F.col("change") != "inserted").alias("was_at_start"),
            )
        )
        change_type = F.when(F.col("was_at_start"), "replaced").otherwise("inserted")
        groups_to_upsert = (
            latest_uploads.join(existing_groups, self.GROUP, "left")
            .filter(_is_newer())
            .withColumn("change", change_type)
        )
        self._table.write(
            uploaded_lines.join(groups_to_upsert, [*self.GROUP, *_UPLOAD_COLUMNS])
        )

    def read(self) -> DataFrame:
        """Return all order lines with their source and change type (kept, replaced or inserted)."""
        return self._table.read().drop("uploaded_at")


def _upload_version() -> Column:
    return F.struct(*_UPLOAD_COLUMNS)


def _is_newer() -> Column:
    """Check whether an upload supersedes the stored version. History rows have null upload fields, which sort first."""
    return F.isnull("stored") | (_upload_version() > F.col("stored"))
