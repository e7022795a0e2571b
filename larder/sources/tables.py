"""Read raw inputs from a directory of Parquet tables, each stored as ``<name>.parquet``."""

import datetime as dt
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import QUANTITY_TYPE, zero_if_null
from larder.functions.text import clean_text
from larder.functions.times import TIMESTAMP_TYPE
from larder.plans.projection import repartition_small_scan, with_columns_no_pushdown
from larder.sources.columns import require_columns
from larder.sources.exports import Exports, load_exports_from_tables
from larder.sources.histories import STOCK_LAYOUT, PURCHASE_LAYOUT, SALES_LAYOUT
from larder.sources.policy import lookup_order_multiple

SCHEMAS = {
    "export_files": "file_name string, arrived_at timestamp_ntz",
    "export_lines": "file_name string, line_no bigint, line_text string",
    "sales_history": (
        "product_name string, qty_sold string, revenue string, sale_date string, document_number string, "
        "transaction_type string, source_file string, entered_at timestamp_ntz"
    ),
    "stock_history": "row_id bigint, ingredient string, stock string, count_date string, entered_at timestamp_ntz",
    "purchase_history": (
        "row_id bigint, order_date string, ingredient string, ordered_qty string, expected_delivery string, "
        "received_date string, entered_at timestamp_ntz"
    ),
    "stock_policy": f"ingredient string, required_stock {QUANTITY_TYPE}",
    "pack_sizes": f"ingredient string, order_multiple {QUANTITY_TYPE}",
    "sheet_files": "sheet_id bigint, kind string, csv_text string, uploaded_at timestamp_ntz",
    "product_labels": "product_name string, category string",
    "menu_rules": "rule_no bigint, keyword string, at_start boolean, category string",
    "kitchen_sales": f"kitchen_id bigint, product_name string, qty_sold {QUANTITY_TYPE}, sold_at timestamp_ntz",
    "kitchen_counts": (
        f"row_id bigint, kitchen_id bigint, ingredient string, stock {QUANTITY_TYPE}, counted_at timestamp_ntz"
    ),
    "kitchen_receipts": (
        f"row_id bigint, kitchen_id bigint, ingredient string, received_qty {QUANTITY_TYPE}, received_at timestamp_ntz"
    ),
}

LAYOUTS = {
    "sales_history": SALES_LAYOUT,
    "stock_history": STOCK_LAYOUT,
    "purchase_history": PURCHASE_LAYOUT,
}

# The column in each history table that corresponds to the "Date" header in its CSV file.
DATE_COLUMNS = {
    "sales_history": "sale_date",
    "stock_history": "count_date",
    "purchase_history": "order_date",
}


def rename_to_file_headers(history: DataFrame) -> DataFrame:
    """Rename the date column of a batch or streaming history table to ``date``, as the loaders expect."""
    return history.withColumnsRenamed(dict.fromkeys(DATE_COLUMNS.values(), "date"))


@dataclass(frozen=True)
class Tables:
    """Lazy access to the tables in ``folder``, in raw or parsed form."""

    spark: SparkSession
    folder: str
    entered_after: dt.datetime | None = None
    entered_through: dt.datetime | None = None

    def entered(
        self, after: dt.datetime | None, through: dt.datetime | None
    ) -> "Tables":
        """Return a copy whose history tables are filtered to ``after < entered_at <= through``."""
        return replace(self, entered_after=after, entered_through=through)

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def history(self, name: str) -> DataFrame:
        """Read one of the three history tables, unparsed and ready for its loader.

        The schema is inferred from the files, since a declared schema would silently fill a missing column with nulls.
        """
        raw_df = rename_to_file_headers(self.spark.read.parquet(self.path(name)))
        require_columns(raw_df, LAYOUTS[name].required, name)
        # Pass the bounds as strings, because a Python datetime would be interpreted in the session time zone.
        if self.entered_after:
            raw_df = raw_df.filter(
                F.col("entered_at")
                > F.lit(str(self.entered_after)).cast(TIMESTAMP_TYPE)
            )
        if self.entered_through:
            raw_df = raw_df.filter(
                F.col("entered_at")
                <= F.lit(str(self.entered_through)).cast(TIMESTAMP_TYPE)
            )
        return repartition_small_scan(
            raw_df,
            *(["row_id"] if "row_id" in raw_df.columns else ["date", "product_name"]),
        )

    @cached_property
    def exports(self) -> Exports:
        return load_exports_from_tables(
            self.read("export_files"), self.read("export_lines")
        )

    @cached_property
    def sales(self) -> DataFrame:
        return SALES_LAYOUT.load(self.history("sales_history"), "sales_history")

    @cached_property
    def counts(self) -> DataFrame:
        return STOCK_LAYOUT.load(
            self.history("stock_history"), "stock_history", keep=["row_id"]
        )

    @cached_property
    def purchases(self) -> DataFrame:
        return PURCHASE_LAYOUT.load(
            self.history("purchase_history"), "purchase_history", keep=["row_id"]
        )

    @cached_property
    def policy(self) -> DataFrame:
        return lookup_order_multiple(self.read("stock_policy"), self.read("pack_sizes"))

    @cached_property
    def sheets(self) -> DataFrame:
        return repartition_small_scan(self.read("sheet_files"), "sheet_id")

    @cached_property
    def kitchen_sales(self) -> DataFrame:
        return self._of_kitchens("kitchen_sales", "product_name", "sold_at").withColumn(
            "qty_sold", zero_if_null("qty_sold")
        )

    @cached_property
    def kitchen_counts(self) -> DataFrame:
        return self._of_kitchens("kitchen_counts", "ingredient", "counted_at").filter(
            F.isnotnull("stock")
        )

    @cached_property
    def kitchen_receipts(self) -> DataFrame:
        return self._of_kitchens("kitchen_receipts", "ingredient", "received_at")

    def _of_kitchens(
        self, table_name: str, name_col: str, timestamp_col: str
    ) -> DataFrame:
        """Read a typed table with ``kitchen`` and ``date`` columns, dropping rows whose cleaned name is null."""
        df = self.read(table_name).withColumnsRenamed(
            {"kitchen_id": "kitchen", timestamp_col: "date"}
        )
        return with_columns_no_pushdown(
            df, {name_col: clean_text(F.col(name_col))}
        ).filter(F.isnotnull(name_col))
