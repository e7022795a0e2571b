"""Loaders that parse manually entered sales, stock counts and purchases into typed DataFrames.

Each takes string columns with their original headers, in any order, case and spacing. Counts and
purchases also need a ``row_id`` that increases in entry order; ``read_history`` supplies one.
Extra columns, such as notes, pass through unchanged under their normalized names.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import zero_if_null, parse_number
from larder.functions.text import clean_text, null_if_missing
from larder.functions.times import DEFAULT_DATE_FORMATS, DateFormats, parse_date
from larder.plans.projection import column_named, with_columns_no_pushdown
from larder.sources.columns import project_columns


class InvalidValueAction(str, Enum):
    """How a loader handles a missing or unparseable value."""

    ROW_DROPPED = "row_dropped"
    SET_TO_ZERO = "set_to_zero"
    SET_TO_NULL = "set_to_null"
    LEFT_PENDING = "left_pending"


@dataclass(frozen=True)
class FieldSpec:
    """Parsing rules for one column. If ``effect`` is not set, null is a valid value."""

    name: str
    parse: Callable[[Column], Column]
    effect: InvalidValueAction | None = None
    required: bool = True


@dataclass(frozen=True)
class HistoryLayout:
    """The column specifications for one type of history table."""

    fields: tuple[FieldSpec, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def optional(self) -> list[str]:
        return [field.name for field in self.fields if not field.required]

    @property
    def essential(self) -> list[str]:
        return [
            field.name
            for field in self.fields
            if field.effect is InvalidValueAction.ROW_DROPPED
        ]

    @property
    def times(self) -> list[str]:
        return [field.name for field in self.fields if field.parse is parse_date]

    def load(
        self,
        raw_df: DataFrame,
        source: str,
        keep: Sequence[str] = (),
        dates: DateFormats = DEFAULT_DATE_FORMATS,
        extras: bool = False,
    ) -> DataFrame:
        """Parse raw string columns and drop invalid rows. The ``keep`` columns come first and any ``extras`` last."""
        projected_df = project_columns(
            raw_df, source, [*keep, *self.required], self.optional, extras
        )
        # Block predicate pushdown for names and essential fields, which are filtered on; the rest stay prunable.
        prunable_cols, filter_cols = {}, {}
        for field in self.fields:
            value = (dates.parse if field.name in self.times else field.parse)(
                F.col(field.name)
            )
            target_cols = (
                filter_cols
                if field.name in self.essential or field.parse is clean_text
                else prunable_cols
            )
            target_cols[field.name] = (
                zero_if_null(value)
                if field.effect is InvalidValueAction.SET_TO_ZERO
                else value
            )
        output_cols = map(
            column_named, dict.fromkeys([*keep, *self.names, *projected_df.columns])
        )
        return self.drop_invalid_rows(
            with_columns_no_pushdown(projected_df, filter_cols)
            .withColumns(prunable_cols)
            .select(*output_cols)
        )

    def drop_invalid_rows(self, parsed_df: DataFrame) -> DataFrame:
        """Drop rows with a null in any essential field."""
        return parsed_df.dropna(subset=self.essential)


SALES_LAYOUT = HistoryLayout(
    (
        FieldSpec("product_name", clean_text),
        FieldSpec("qty_sold", parse_number, InvalidValueAction.SET_TO_ZERO),
        FieldSpec("revenue", parse_number, required=False),
        FieldSpec("date", parse_date, InvalidValueAction.ROW_DROPPED),
        FieldSpec("document_number", null_if_missing, required=False),
        FieldSpec("transaction_type", null_if_missing, required=False),
        FieldSpec("source_file", null_if_missing, required=False),
    )
)

STOCK_LAYOUT = HistoryLayout(
    (
        FieldSpec("ingredient", clean_text, InvalidValueAction.ROW_DROPPED),
        FieldSpec("stock", parse_number, InvalidValueAction.ROW_DROPPED),
        FieldSpec("date", parse_date, InvalidValueAction.ROW_DROPPED),
    )
)

PURCHASE_LAYOUT = HistoryLayout(
    (
        FieldSpec("date", parse_date, InvalidValueAction.SET_TO_NULL),
        FieldSpec("ingredient", clean_text, InvalidValueAction.ROW_DROPPED),
        FieldSpec("ordered_qty", parse_number, InvalidValueAction.SET_TO_ZERO),
        FieldSpec("expected_delivery", parse_date, InvalidValueAction.SET_TO_NULL),
        FieldSpec(
            "received_date", parse_date, InvalidValueAction.LEFT_PENDING, required=False
        ),
    )
)


def load_sales(
    raw_df: DataFrame, source: str = "sales", dates: DateFormats = DEFAULT_DATE_FORMATS
) -> DataFrame:
    """Load sales rows with a valid date. Invalid quantities become 0, and rows without a product are kept."""
    return SALES_LAYOUT.load(raw_df, source, dates=dates, extras=True)


def load_stock(
    raw_df: DataFrame,
    source: str = "stock counts",
    dates: DateFormats = DEFAULT_DATE_FORMATS,
) -> DataFrame:
    """Load stock counts with a valid ingredient, quantity and date. Invalid counts are dropped, not set to 0."""
    return STOCK_LAYOUT.load(raw_df, source, keep=("row_id",), dates=dates, extras=True)


def load_purchase(
    raw_df: DataFrame,
    source: str = "purchases",
    dates: DateFormats = DEFAULT_DATE_FORMATS,
) -> DataFrame:
    """Load order lines that have an ingredient. Orders without a valid received date are treated as pending."""
    return PURCHASE_LAYOUT.load(
        raw_df, source, keep=("row_id",), dates=dates, extras=True
    )
