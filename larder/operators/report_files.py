"""Header detection and file-level validation for sales exports.

File sizes can be heavily skewed, so files are processed in blocks of consecutive lines. Only the block
layouts, a summary with one row per block, are ever partitioned by file.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import fields
from larder.functions.text import (
    BYTE_ORDER_MARK,
    REPLACEMENT_CHARACTER,
    trim_whitespace,
    remove_prefix,
)
from larder.plans.projection import repartition_small_scan
from larder.sources.exports import Exports, looks_like_header
from larder.sources.records import BLOCK_KEYS, assign_line_blocks

REQUIRED_HEADERS = ("Item", "Date", "Qty. Sold", "Document Number", "Transaction Type")


def detect_header_row(exports: Exports) -> DataFrame:
    """Detect each export's header: the first line containing both "item" and "date" as substrings.

    Lists the header's columns and any missing required columns, unless the header is malformed CSV.
    """
    return _file_layouts(exports, _detect_layouts(exports)).select(
        "file_name",
        "header_line_no",
        F.array_join("header", "|").alias("header_columns"),
        F.array_join("missing", "|").alias("missing_columns"),
        F.array_contains("header", "Revenue").alias("has_revenue"),
    )


def validate_export_files(
    exports: Exports, layouts: DataFrame | None = None
) -> DataFrame:
    """Mark each export as ``accepted`` or ``skipped``, reusing the block ``layouts`` if provided.

    ``reason`` is the first match among ``no_header``, ``bad_encoding``, ``missing_columns`` and ``malformed``
    (an unclosed quote or a line with more fields than the header). Any failure skips the entire file.
    """
    reason = F.when(F.isnull("header_line_no"), "no_header").otherwise(F.col("reason"))
    status = F.when(reason.isNull(), "accepted").otherwise("skipped")
    files = _file_layouts(
        exports, _detect_layouts(exports) if layouts is None else layouts
    )
    return files.select("file_name", status.alias("status"), reason.alias("reason"))


def partition_and_detect_layouts(exports: Exports) -> tuple[DataFrame, DataFrame]:
    """Return the lines repartitioned by block, and the block layouts computed from the same shuffle."""
    lines = _assign_line_blocks(exports).repartition(*BLOCK_KEYS)
    return lines, _build_block_layouts(exports, lines)


def _assign_line_blocks(exports: Exports) -> DataFrame:
    return assign_line_blocks(
        exports.lines.withColumn(
            "line_text", remove_prefix(F.col("line_text"), BYTE_ORDER_MARK)
        )
    )


def _detect_layouts(exports: Exports) -> DataFrame:
    """Compute only the block layouts, which does not require shuffling the lines."""
    return _build_block_layouts(
        exports, repartition_small_scan(_assign_line_blocks(exports), *BLOCK_KEYS)
    )


def _build_block_layouts(exports: Exports, lines: DataFrame) -> DataFrame:
    """Return one row per block of each listed file, with the file's header and skip reason.

    Both are computed in one pass. The header position is not yet known, so each block records the last line
    number per field count; a file is malformed if an invalid field count last occurs at or after its header.
    """
    text = F.col("line_text")
    header_candidate = F.when(looks_like_header(text), text)
    width_stats = lines.groupBy(
        *BLOCK_KEYS,
        fields.field_count(text).alias("width"),
        header_candidate.alias("text")
    ).agg(
        F.min("line_no").alias("line_no"),
        F.max("line_no").alias("last_line_no"),
        F.bool_or(text.contains(REPLACEMENT_CHARACTER)).alias("bad_encoding"),
    )
    blocks = width_stats.groupBy(*BLOCK_KEYS).agg(
        F.min(F.when(F.isnotnull("text"), F.struct("line_no", "width", "text"))).alias(
            "found"
        ),
        F.collect_list(F.struct("width", "last_line_no")).alias("shapes"),
        F.bool_or("bad_encoding").alias("bad_encoding"),
    )

    def is_malformed(width_stat: Column) -> Column:
        too_many_fields = F.coalesce(
            width_stat.width > F.col("found.width"), F.lit(True)
        )
        return too_many_fields & (width_stat.last_line_no >= F.col("found.line_no"))

    file_window = Window.partitionBy("file_name")
    reason = (
        F.when(F.isnull("found"), "no_header")
        .when(F.bool_or("bad_encoding").over(file_window), "bad_encoding")
        .when(F.size("missing") > 0, "missing_columns")
        .when(
            F.bool_or(F.exists("shapes", is_malformed)).over(file_window), "malformed"
        )
    )
    return (
        blocks.join(exports.files, "file_name", "left_semi")
        .withColumns(
            {
                "found": F.min("found").over(file_window),
                "last_block": F.max("block").over(file_window),
            }
        )
        .withColumn("is_split", F.count("*").over(file_window) > 1)
        .withColumn(
            "header",
            F.when(
                F.isnotnull("found.width"), _build_file_layouts(F.col("found.text"))
            ),
        )
        .withColumn("missing", fields.missing_columns("header", REQUIRED_HEADERS))
        .withColumns({"header_line_no": F.col("found.line_no"), "reason": reason})
        .select(
            *BLOCK_KEYS,
            "last_block",
            "is_split",
            "header_line_no",
            "header",
            "missing",
            "reason"
        )
    )


def _build_file_layouts(header_line: Column) -> Column:
    names = F.transform(
        fields.split_fields(header_line),
        lambda cell: trim_whitespace(fields.unquote(cell)),
    )
    return F.transform(
        names, lambda name: F.when(name == "Type", "Transaction Type").otherwise(name)
    )


def _file_layouts(exports: Exports, layouts: DataFrame) -> DataFrame:
    per_file = layouts.filter("block = last_block").drop(
        "block", "last_block", "is_split"
    )
    return exports.files.select("file_name").join(per_file, "file_name", "left")
