"""Read sales report exports as two DataFrames: the landing directory's file listing and the lines of those files."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.fields import field_count, split_lines
from larder.functions.text import BYTE_ORDER_MARK, remove_prefix
from larder.plans.skew import broadcast_if_small
from larder.session import materialize
from larder.sources.files import (
    escape_glob,
    extract_file_name,
    list_input_files,
    number_lines,
    validate_no_hidden_files,
)
from larder.sources.records import join_records

EXPORT_PREFIX = "SalesbyItemDetail"
EXPORT_SUFFIX = ".csv"
EXPORT_GLOB = f"{EXPORT_PREFIX}*{EXPORT_SUFFIX}"
WHOLE_FILE_BYTES = 8 * 1024 * 1024
# Spark counts each file as at least 4 MB, so a task gets only a few dozen exports, though most are far smaller.
TINY_FILE_BYTES = 128 * 1024
SMALL_FILES_PER_TASK = 1000


@dataclass(frozen=True)
class Exports:
    """Export data: ``files`` has one row per ``file_name``; ``lines`` has ``file_name, line_no, line_text``.

    Empty files appear only in ``files``. Lines from files that are not listed in ``files`` are ignored.
    """

    files: DataFrame
    lines: DataFrame

    def only(self, files: DataFrame) -> "Exports":
        """Filter the exports to a subset of the listed files before any lines are parsed."""
        files = broadcast_if_small(files)
        return Exports(files, self.lines.join(files, "file_name", "left_semi"))

    def as_records(self) -> "Exports":
        """Merge multiline quoted records below the header. Each record keeps the ``line_no`` of its first line.

        Files in which no line ends inside quotes already have one record per line and pass through unchanged.
        """
        lines = materialize(self.lines.select("file_name", "line_no", "line_text"))
        text = F.col("line_text")
        open_quote_lines = lines.filter(text.contains('"') & field_count(text).isNull())
        multiline_files = broadcast_if_small(
            open_quote_lines.select("file_name").distinct()
        )
        records = join_records(
            materialize(lines.join(multiline_files, "file_name", "left_semi")),
            looks_like_header(text),
        )
        return Exports(
            self.files,
            lines.join(multiline_files, "file_name", "left_anti").union(
                materialize(records)
            ),
        )


def looks_like_header(line: Column) -> Column:
    """Check whether a line contains the substrings "item" and "date". The first match in a file is its header."""
    return F.lower(line).contains("item") & F.lower(line).contains("date")


def load_exports_from_tables(files: DataFrame, lines: DataFrame) -> Exports:
    """Select the sales exports from a landing directory that has already been ingested into tables."""
    file_name = F.col("file_name")
    is_export = file_name.startswith(EXPORT_PREFIX) & file_name.endswith(EXPORT_SUFFIX)
    return Exports(files.filter(is_export), lines.filter(is_export))


def list_report_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``file_name`` of each sales export in a directory."""
    return list_input_files(_scan_export_files(spark, directory, None, "text"))


def scan_report_files(
    spark: SparkSession,
    directory: str,
    file_names: Collection[str] | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> Exports:
    """Read a directory's sales exports, or only ``file_names`` without listing the rest. Raise if none are found.

    Files up to ``whole_file_bytes`` are read as a single value, which makes line numbering cheap. Larger files are
    read in parallel splits, with the same result. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    binary_scan = _scan_export_files(spark, directory, file_names, "binaryFile")
    files = materialize(list_input_files(binary_scan))
    if not (file_count := files.count()):
        raise FileNotFoundError(f"No file in {directory} matches {EXPORT_GLOB}")

    # Filters on file metadata prune the listing, so excluded files are never opened.
    is_small, is_tiny = (
        F.col("_metadata.file_size") <= limit
        for limit in (whole_file_bytes, TINY_FILE_BYTES)
    )
    num_partitions = max(
        3 * spark.sparkContext.defaultParallelism, file_count // SMALL_FILES_PER_TASK
    )
    tiny_files = _decode_file_contents(binary_scan.filter(is_small & is_tiny)).coalesce(
        num_partitions
    )
    lines = _split_files_into_lines(
        _decode_file_contents(binary_scan.filter(is_small & ~is_tiny)).union(tiny_files)
    )
    if binary_scan.filter(~is_small).rdd.getNumPartitions():
        lines = lines.union(
            number_lines(
                _scan_export_files(spark, directory, file_names, "text").filter(
                    ~is_small
                ),
                per_file=True,
            )
        )
    return Exports(files, lines)


def _decode_file_contents(scan: DataFrame) -> DataFrame:
    file_name = extract_file_name(F.col("_metadata.file_name"))
    return scan.select(
        file_name.alias("file_name"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("text"),
    )


def _split_files_into_lines(files: DataFrame) -> DataFrame:
    lines = split_lines(remove_prefix(F.col("text"), BYTE_ORDER_MARK))
    numbered_lines = files.select(
        "file_name", F.posexplode(lines).alias("line_no", "line_text")
    )
    return numbered_lines.withColumn("line_no", F.col("line_no").cast("bigint"))


def _scan_export_files(
    spark: SparkSession,
    directory: str,
    file_names: Collection[str] | None,
    file_format: str,
) -> DataFrame:
    if file_names is not None:
        return spark.read.load(
            [escape_glob(f"{directory}/{name}") for name in file_names], file_format
        )
    validate_no_hidden_files(spark, directory)
    return spark.read.load(
        escape_glob(directory), file_format, pathGlobFilter=EXPORT_GLOB
    )
