"""Tests that stored counts and intervals are never broadcast, since they grow with the history."""

import pytest

from larder.jobs.stock_log import StockLog
from tests.comparing import values
from tests.measuring import capture_query_plans


def test_late_count_does_not_broadcast_stored_history(spark, tmp_path):
    log = StockLog(spark, str(tmp_path))
    date_expr = "make_timestamp_ntz(2026, 3, 2 + 7 * id, 0, 0, 0) AS date"
    stock_expr = "9 - id * id AS stock"
    counts = spark.range(3).selectExpr(
        "id AS row_id", "'oil' AS ingredient", date_expr, stock_expr
    )
    log.add(counts.filter("row_id != 1"), 1)

    def add_late_count() -> None:
        assert values(
            log.add(counts.filter("row_id = 1"), 2), "row_id", "estimated_consumption"
        ) == [(1, 1), (2, 3)]

    assert "BroadcastExchange" not in capture_query_plans(spark, add_late_count)
