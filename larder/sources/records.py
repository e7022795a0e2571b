"""Reassemble multiline CSV records in parallel, regardless of file size.

Whether a line starts inside quotes depends on all preceding lines. However, each line applies one of only three
state transitions: preserve the quote state, toggle it, or reset it to a fixed value. The same is true of a block of
lines, so each block's initial state is computed on a table with one row per block and joined back to the lines.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from larder.functions.fields import field_count
from larder.session import get_max_group_rows

BLOCK_KEYS = ["file_name", "block"]


def assign_line_blocks(lines: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``line_text`` with a ``block`` ID that groups consecutive lines."""
    block_id = F.expr(f"line_no div {get_max_group_rows(lines.sparkSession)}")
    lines_with_block = lines.select(
        "file_name", block_id.alias("block"), "line_no", "line_text"
    )
    # Joins infer these null filters anyway. Applying them here lets all passes over the lines reuse one shuffle.
    return lines_with_block.filter("file_name IS NOT NULL AND block IS NOT NULL")


def join_records(lines: DataFrame, is_header: Column | None = None) -> DataFrame:
    """Merge lines into one row per CSV record, keeping the ``line_no`` of each record's first line.

    Line breaks inside quotes become line feeds. The lines of a record with an unclosed quote stay unmerged, leaving
    the first as malformed CSV. With ``is_header``, merging starts only after each file's first matching line.
    """
    lines = assign_line_blocks(lines).repartition(*BLOCK_KEYS)
    text = F.col("line_text")
    has_quotes = text.contains('"')
    if is_header is not None:
        block_headers = lines.groupBy(BLOCK_KEYS).agg(
            F.min(F.when(is_header, F.col("line_no"))).alias("header_no")
        )
        headers = block_headers.withColumn(
            "header_no", F.min("header_no").over(Window.partitionBy("file_name"))
        )
        lines = lines.join(headers.hint("shuffle_hash"), BLOCK_KEYS)
        has_quotes = has_quotes & F.expr("line_no > header_no")
    transitions = lines.withColumns(
        {
            "opens": F.when(has_quotes, field_count(text).isNull()).otherwise(False),
            "stays_open": F.when(
                has_quotes, field_count(F.concat(F.lit('"'), text)).isNull()
            ).otherwise(True),
        }
    )
    line_states = _with_prior_quote_state(
        transitions, Window.partitionBy(BLOCK_KEYS).orderBy("line_no")
    )

    in_quotes = F.when(F.col("starts_inside"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )
    running_window = (
        Window.partitionBy(BLOCK_KEYS)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    record_lines = line_states.join(
        _get_block_start_states(line_states).hint("shuffle_hash"), BLOCK_KEYS
    ).withColumns(
        {
            "start": F.coalesce(
                F.max(F.when(~in_quotes, F.col("line_no"))).over(running_window),
                "earlier_start",
            ),
            "is_piece": in_quotes | F.col("opens"),
        }
    )
    should_merge = F.col("is_piece") & ~F.col("start").eqNullSafe(
        F.col("unclosed_start")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    merged_records = (
        record_lines.filter(should_merge)
        .groupBy("file_name", "start")
        .agg(F.array_join(sorted_lines, "\n"))
    )
    return (
        record_lines.filter(~should_merge)
        .select("file_name", "line_no", "line_text")
        .union(merged_records)
    )


def _with_prior_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the quote state before each row for both possible initial states, as ``if_outside`` and ``if_inside``.

    ``opens`` means a row ends inside quotes when it starts outside; ``stays_open`` means it does when it starts inside.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    flipped = F.col("flipped")
    parity_df = transitions.withColumn(
        "flipped", F.count_if(opens & ~stays_open).over(preceding_window) % 2 == 1
    )
    last_reset = F.last(
        F.when(opens == stays_open, opens != flipped), ignorenulls=True
    ).over(preceding_window)
    return parity_df.withColumns(
        {
            "if_outside": F.coalesce(last_reset, F.lit(False)) != flipped,
            "if_inside": F.coalesce(last_reset, F.lit(True)) != flipped,
        }
    )


def _get_block_start_states(line_states: DataFrame) -> DataFrame:
    """Return each block's initial quote state and the start lines of the preceding record and any unclosed record."""

    def get_next_state(state_col: str) -> Column:
        return F.when(F.col(state_col), F.col("stays_open")).otherwise(F.col("opens"))

    blocks = line_states.groupBy(BLOCK_KEYS).agg(
        F.max_by(get_next_state("if_outside"), "line_no").alias("opens"),
        F.max_by(get_next_state("if_inside"), "line_no").alias("stays_open"),
        F.max(F.when(~F.col("if_outside"), F.col("line_no"))).alias("start_if_outside"),
        F.max(F.when(~F.col("if_inside"), F.col("line_no"))).alias("start_if_inside"),
    )
    window = Window.partitionBy("file_name").orderBy("block")
    file_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_record_start = F.when(F.col("if_outside"), F.col("start_if_inside")).otherwise(
        F.col("start_if_outside")
    )
    ends_in_quotes = F.last(get_next_state("if_outside")).over(file_window)
    return _with_prior_quote_state(blocks, window).select(
        *BLOCK_KEYS,
        F.col("if_outside").alias("starts_inside"),
        F.max(last_record_start)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("earlier_start"),
        F.when(ends_in_quotes, F.max(last_record_start).over(file_window)).alias(
            "unclosed_start"
        ),
    )
