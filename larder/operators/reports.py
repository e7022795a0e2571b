"""From grouped "sales by item" reports to clean sale lines.

A report has a preamble, a header, and then for each product a heading, dated sale lines and a subtotal.
A line's meaning depends on its file's header and on the heading above it, yet one file may be a large
part of all the data. So lines are shuffled once, into blocks of consecutive lines. All that a block
needs from the rest of its file (column positions, whether the file is sound, the heading in force at
its start) is worked out on a table with one row per block and joined back in place.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import fields
from larder.functions.menu import (
    MISSING_HEADING_CATEGORY,
    classify_product,
    clean_product_name,
)
from larder.functions.numbers import zero_if_null, parse_currency, parse_number, total
from larder.functions.text import null_if_missing
from larder.functions.times import DEFAULT_DATE_FORMATS, DateFormats, calendar_parts
from larder.operators.report_files import (
    validate_export_files,
    partition_and_detect_layouts,
)
from larder.plans.projection import union_all, with_columns_no_pushdown
from larder.session import materialize
from larder.sources.exports import Exports
from larder.sources.records import BLOCK_KEYS

SUBTOTAL_PREFIX = "Total -"

# The cells that are read from a report line, by the header that they stand under.
CELL_HEADERS = {
    "item": "Item",
    "date_text": "Date",
    "qty_text": "Qty. Sold",
    "revenue_text": "Revenue",
    "document_number": "Document Number",
    "transaction_type": "Transaction Type",
}

# The columns of clean sales, with the headers that they are saved under.
CLEAN_SALES_HEADERS = {
    "category": "Category",
    "product_name": "Product name",
    "qty_sold": "Qty. Sold",
    "revenue": "Revenue",
    "date": "Date",
    "day": "Day",
    "month": "Month",
    "year": "Year",
    "weekday": "Weekday",
    "document_number": "Document Number",
    "transaction_type": "Transaction Type",
    "source_file": "Source File",
}
CLEAN_SALES_COLUMNS = tuple(CLEAN_SALES_HEADERS)
# The others follow from the date, so they need not be stored or shuffled.
_STATED_COLUMNS = tuple(
    name
    for name in CLEAN_SALES_COLUMNS
    if name not in ("day", "month", "year", "weekday")
)


@dataclass(frozen=True)
class Reading:
    """How exports are read: what gives a heading its category, and the formats of dates.

    With ``multiline``, quoted cells such as memos may span lines. That is off by default, because a quote that was
    cut off could then swallow the sales after it.
    """

    classify: Callable[[Column], Column] = classify_product
    dates: DateFormats = DEFAULT_DATE_FORMATS
    multiline: bool = False

    def inspect(self, exports: Exports) -> tuple[DataFrame, DataFrame]:
        """The lines or records of exports by block, and the block layouts."""
        return partition_and_detect_layouts(
            exports.as_records() if self.multiline else exports
        )


STANDARD_READING = Reading()


class IngestResult(NamedTuple):
    """The clean sales of some exports, and what became of each file."""

    sales: DataFrame
    audit: DataFrame


def audit_export_files(
    exports: Exports, reading: Reading = STANDARD_READING
) -> DataFrame:
    """The ``file_verdicts`` with each export's number of sale lines, repeats included."""
    lines, layouts = reading.inspect(exports)
    cells = _split_cells(lines, _get_accepted_column_positions(layouts))
    sale_rows = cells.groupBy("file_name").agg(
        F.count(reading.dates.parse(F.col("date_text"))).alias("sale_rows")
    )
    return _build_file_audit(validate_export_files(exports, layouts), sale_rows)


def annotate_lines(exports: Exports, reading: Reading = STANDARD_READING) -> DataFrame:
    """Every line of the accepted exports with its ``role``, typed cells and the ``heading`` in force.

    ``section_start`` is the line number of the nearest earlier heading or subtotal.
    """
    return _annotate_block_lines(*reading.inspect(exports), reading).drop(
        "block", "is_split"
    )


def flatten_sales_report(
    exports: Exports, reading: Reading = STANDARD_READING
) -> DataFrame:
    """One typed, categorised row per sale line, with its ``source_file`` and ``line_no``."""
    return _select_sale_lines(annotate_lines(exports, reading))


def dedupe_sales(sales: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep one of the sales that are equal in every clean column, with their number as ``copies``.

    The file is one of those columns, so a sale shown by two exports stays twice;
    ``sales_without_overlap`` removes those. Sales that differ in the columns ``within`` stay apart too.
    """
    distinct = sales.groupBy(*within, *_STATED_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    return _with_calendar_columns(distinct, "copies", *within)


def clean_sales(exports: Exports, reading: Reading = STANDARD_READING) -> DataFrame:
    """The distinct sale lines of all accepted exports."""
    return dedupe_sales(flatten_sales_report(exports, reading)).drop("copies")


def ingest_exports(
    exports: Exports, reading: Reading = STANDARD_READING
) -> IngestResult:
    """Compute ``clean_sales`` and ``ingest_file_audit`` now, from a single read of the exports.

    Repeats are dropped within each block, where they lie. Only files of several blocks are shuffled a second time.
    """
    lines, layouts = reading.inspect(exports)
    place = ("block", "is_split")
    distinct = dedupe_sales(
        _select_sale_lines(_annotate_block_lines(lines, layouts, reading), *place),
        place,
    )
    distinct = distinct.select(*_STATED_COLUMNS, "copies", "is_split")
    # Stored as one table, because only within one query do the two share the shuffled lines.
    both = materialize(union_all(distinct, validate_export_files(exports, layouts)))
    sales = both.filter("status IS NULL")
    verdicts = both.filter("status IS NOT NULL")
    sale_rows = sales.groupBy(F.col("source_file").alias("file_name")).agg(
        F.sum("copies").alias("sale_rows")
    )
    across_blocks = materialize(
        sales.filter("is_split").select(*_STATED_COLUMNS).distinct()
    )
    clean = sales.filter("NOT is_split").select(*_STATED_COLUMNS).union(across_blocks)
    return IngestResult(
        _with_calendar_columns(clean),
        materialize(_build_file_audit(verdicts, sale_rows)),
    )


def extract_date_cells(exports: Exports) -> DataFrame:
    """The ``text`` and ``position`` of every Date cell that is not missing, with its accepted file as ``source``."""
    lines, layouts = partition_and_detect_layouts(exports)
    cells = _split_cells(lines, _get_accepted_column_positions(layouts))
    dates = with_columns_no_pushdown(cells, {"text": F.col("date_text")}).filter(
        F.isnotnull("text")
    )
    return dates.selectExpr(
        "file_name AS source", "'Date' AS column_name", "line_no AS position", "text"
    )


def sort_sales(sales: DataFrame) -> DataFrame:
    """Sales in their saved order: by date, then by product name with unnamed sales last."""
    return sales.orderBy("date", F.asc_nulls_last("product_name"))


def sort_clean_sales(sales: DataFrame) -> DataFrame:
    """``sort_sales`` of the clean columns, with the calendar parts worked out after the shuffle."""
    return _with_calendar_columns(sort_sales(sales.select(*_STATED_COLUMNS)))


def preview_sales(sales: DataFrame, count: int = 10) -> DataFrame:
    """A preview: the first sales in saved order, with their ``position`` from 1."""
    sortable = F.struct(
        "date",
        F.isnull("product_name"),
        "product_name",
        F.struct(*sales.columns).alias("sale"),
    )
    in_order = (
        sort_sales(sales)
        .limit(count)
        .agg(F.sort_array(F.collect_list(sortable)).alias("preview"))
    )
    numbered = in_order.select(F.posexplode("preview.sale").alias("index", "sale"))
    return numbered.select((F.col("index") + 1).alias("position"), "sale.*")


def reconcile_subtotals(traced: DataFrame) -> DataFrame:
    """Compare each printed subtotal with the sale lines of its section, to find lost or doubled lines."""
    is_sale = F.col("role") == "sale"
    is_subtotal = F.col("role") == "subtotal"
    measures = [
        F.max(F.when(is_subtotal, F.col("line_no"))).alias("line_no"),
        F.count_if(is_sale).alias("sale_rows"),
    ]
    for label, amount in (("qty", F.col("qty_sold")), ("revenue", F.col("revenue"))):
        reported = F.max(F.when(is_subtotal, amount))
        detail = total(F.when(is_sale, amount))
        measures += [
            reported.alias(f"reported_{label}"),
            detail.alias(f"detail_{label}"),
            (reported == detail).alias(f"{label}_matches"),
        ]
    sections = traced.groupBy("file_name", "section_start").agg(*measures)
    return sections.filter(F.isnotnull("line_no")).drop("section_start")


def _with_calendar_columns(sales: DataFrame, *others: str) -> DataFrame:
    return sales.withColumns(calendar_parts("date")).select(
        *CLEAN_SALES_COLUMNS, *others
    )


def _build_file_audit(verdicts: DataFrame, sale_rows: DataFrame) -> DataFrame:
    counted = verdicts.select("file_name", "status", "reason").join(
        sale_rows, "file_name", "left"
    )
    return counted.withColumn("sale_rows", zero_if_null("sale_rows"))


def _get_accepted_column_positions(layouts: DataFrame) -> DataFrame:
    positions = (
        fields.column_index("header", header).alias(cell)
        for cell, header in CELL_HEADERS.items()
    )
    accepted = layouts.filter(F.isnull("reason"))
    return accepted.select(
        *BLOCK_KEYS,
        "last_block",
        "is_split",
        "header_line_no",
        F.struct(*positions).alias("positions"),
    )


def _split_cells(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """The lines of the given blocks with their cells. All but ``item`` and ``date_text`` are still quoted."""
    below_header = F.expr("line_no > header_line_no")
    return (
        lines.join(blocks.hint("shuffle_hash"), BLOCK_KEYS)
        .withColumn(
            "fields", F.when(below_header, fields.split_fields(F.col("line_text")))
        )
        .withColumns(
            {cell: F.get("fields", f"positions.{cell}") for cell in CELL_HEADERS}
        )
        .withColumns({cell: _parse_text(cell) for cell in ("item", "date_text")})
    )


# Building expressions takes longer than running them on a small batch, so those that never vary are kept.
@cache
def _parse_text(cell: str) -> Column:
    return null_if_missing(fields.unquote(F.col(cell)))


@cache
def _parse_amounts() -> tuple[Column, Column]:
    return (
        parse_number(fields.unquote(F.col("qty_text"))).alias("qty_sold"),
        parse_currency(fields.unquote(F.col("revenue_text"))).alias("revenue"),
    )


def _annotate_block_lines(
    lines: DataFrame, layouts: DataFrame, reading: Reading
) -> DataFrame:
    """Fill headings down within each block. Products are classified per heading, not per sale line."""
    heading = F.col("heading")
    product = {
        "category": F.when(heading.isNotNull(), reading.classify(heading)),
        "product_name": clean_product_name(heading),
    }
    marks = _section_markers()
    filled_down = [*marks, *product]

    blocks = _get_accepted_column_positions(layouts)
    handing_over = _split_cells(lines, blocks.filter("block < last_block"))
    opening = _forward_fill_block_markers(
        blocks, with_columns_no_pushdown(handing_over, marks)
    ).withColumns(product)
    cells = _split_cells(
        lines, opening.select(*blocks.columns, F.struct(*filled_down).alias("opening"))
    )
    dated = cells.withColumns(
        {**marks, "date": reading.dates.parse(F.col("date_text"))}
    )
    marked = dated.withColumns({**product, "role": _classify_line_role()})

    earlier = (
        Window.partitionBy(*BLOCK_KEYS)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    above = {
        name: F.coalesce(
            F.last(name, ignorenulls=True).over(earlier), f"opening.{name}"
        )
        for name in filled_down
    }
    filled = marked.withColumns(
        {
            "heading": F.coalesce(heading, above["heading"]),
            "category": F.coalesce(
                "category", above["category"], F.lit(MISSING_HEADING_CATEGORY)
            ),
            "product_name": F.coalesce("product_name", above["product_name"]),
            "section_start": above["section_start"],
        }
    )
    # Read after the sort: in one stage with the roles, the generated method is too long for the JIT.
    return filled.select(
        *BLOCK_KEYS,
        "is_split",
        "line_no",
        "role",
        *filled_down,
        "date",
        *_parse_amounts(),
        *(
            _parse_text(cell).alias(cell)
            for cell in ("document_number", "transaction_type")
        ),
    )


@cache
def _section_markers() -> dict[str, Column]:
    """An item without a date starts a section, and is a heading unless it is a subtotal."""
    item = F.when(F.isnull("date_text"), F.col("item"))
    return {
        "heading": F.when(~item.startswith(SUBTOTAL_PREFIX), item),
        "section_start": F.when(item.isNotNull(), F.col("line_no")),
    }


def _classify_line_role() -> Column:
    return F.expr("""
        CASE WHEN line_no < header_line_no THEN 'preamble'
             WHEN line_no = header_line_no THEN 'header'
             WHEN date IS NOT NULL THEN 'sale'
             WHEN date_text IS NOT NULL THEN 'bad_date'
             WHEN heading IS NOT NULL THEN 'heading'
             WHEN section_start IS NOT NULL THEN 'subtotal'
             ELSE 'other' END
    """)


def _forward_fill_block_markers(
    blocks: DataFrame, marked_lines: DataFrame
) -> DataFrame:
    """Give each block the ``heading`` and ``section_start`` that the earlier blocks of its file leave in force."""
    closing = (
        marked_lines.filter("section_start IS NOT NULL")
        .groupBy(*BLOCK_KEYS)
        .agg(
            F.max_by("heading", F.when(F.isnotnull("heading"), F.col("line_no"))).alias(
                "heading"
            ),
            F.max("section_start").alias("section_start"),
        )
    )
    earlier = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    carried = {
        name: F.last(name, ignorenulls=True).over(earlier)
        for name in ("heading", "section_start")
    }
    return (
        union_all(blocks, closing).withColumns(carried).filter("positions IS NOT NULL")
    )


def _select_sale_lines(traced: DataFrame, *others: str) -> DataFrame:
    sales = traced.filter("role = 'sale'").withColumnRenamed("file_name", "source_file")
    return _with_calendar_columns(sales, "line_no", *others)
