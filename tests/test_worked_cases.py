"""Tests for queries on one synthetic kitchen, with expected results computed by hand from the query definitions."""

import datetime as dt
from decimal import Decimal

import pytest

from larder.queries import consumption, exports, ordering, sales, stock
from larder.sources.tables import Tables
from tests.comparing import values
from tests.example import march_datetime
from tests.made_up import write_tables
from tests.measuring import count_scanned_rows

# Oil counts starting on Sunday 1 March. With the receipts below, consumption per interval is 6, 1, -2, 9 and -3.
STOCK_COUNTS = [
    ("4", "3/1/2026"),
    ("0", "3/3/2026 12:00"),
    ("-1", "3/4/2026"),
    ("6", "3/6/2026"),
    ("0", "3/12/2026"),
]
STOCK_COUNTS += [("x", "3/13/2026"), ("7", "3/14/2026")]
# Fields: order date, quantity, expected delivery date, received date.
PURCHASES = [
    ("2/27/2026", "9", None, "3/1/2026"),
    ("3/1/2026", "2", None, "3/2/2026"),
    ("3/2/2026", "5", None, "3/6/2026"),
    (None, "3", None, "3/9/2026"),
    ("3/10/2026", "4", None, "3/12/2026 12:00"),
    ("3/14/2026", "8", None, "3/15/2026"),
    ("3/3/2026", "2", "3/6/2026", None),
    ("3/12/2026", "1", "3/13/2026", "soon"),
    ("3/12/2026", "1", "3/14/2026 8:00", None),
]


def day(number: int) -> dt.date:
    return march_datetime(1).date() + dt.timedelta(number - 1)


@pytest.fixture(scope="module")
def kitchen(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("kitchen"),
        stock_history=[
            (n, "Oil", *count, march_datetime(20))
            for n, count in enumerate(STOCK_COUNTS)
        ]
        + [(9, "salt", "2", "3/2/2026", march_datetime(20))],
        purchase_history=[
            (n, date, "oil", *rest, march_datetime(20))
            for n, (date, *rest) in enumerate(PURCHASES)
        ],
        stock_policy=[("oil", Decimal("8.5")), ("salt", Decimal(1))],
        pack_sizes=[("oil", Decimal(7))],
    )


def rows(df) -> list[tuple]:
    return values(df, *df.columns)


def test_daily_stock_position_carries_forward_last_count_and_open_orders(
    spark, kitchen
):
    positions = rows(stock.daily_stock_position(spark, kitchen))
    assert [row[1] for row in positions] == [*map(day, range(1, 15)), day(2)]
    assert [
        positions[day_number - 1][2:] for day_number in (1, 2, 3, 5, 6, 9, 11, 12, 14)
    ] == [
        (4, 0, 0, 2),
        (4, 1, 2, 5),
        (0, 0, 0, 7),
        (-1, 1, 0, 7),
        (6, 0, 0, 2),
        (6, 3, 3, 2),
        (6, 5, 3, 6),
        (0, 0, 4, 4),
        (7, 0, 0, 12),
    ]


def test_stockout_period_spans_first_out_of_stock_count_to_next_in_stock_count(
    spark, kitchen
):
    assert rows(stock.stockout_spells(spark, kitchen)) == [
        (1, "oil", march_datetime(3, 12), march_datetime(4), 2, march_datetime(6), 2),
        (4, "oil", march_datetime(12), march_datetime(12), 1, march_datetime(14), 2),
    ]


def test_stock_on_hand_is_allocated_to_latest_deliveries(spark, kitchen):
    assert rows(stock.stock_age_by_delivery(spark, kitchen)) == [
        ("oil", 3, march_datetime(9), 3, 5),
        ("oil", 4, march_datetime(12, 12), 4, 1),
        ("salt", None, None, 2, None),
    ]


def test_ingredient_balance_separates_receipts_outside_count_date_range(spark, kitchen):
    assert rows(stock.ingredient_balance(spark, kitchen)) == [
        ("oil", 4, 7, 9, 14, 8, 11, 6),
        ("salt", 2, 2, 0, 0, 0, 0, None),
    ]


def test_stock_increase_is_attributed_to_pending_orders_due_in_interval(spark, kitchen):
    assert rows(stock.adjustment_causes(spark, kitchen)) == [
        (3, "oil", march_datetime(4), march_datetime(6), 2, 1, 2, "unrecorded_receipt"),
        (
            6,
            "oil",
            march_datetime(12),
            march_datetime(14),
            3,
            1,
            1,
            "partly_unrecorded",
        ),
    ]


def test_orders_due_before_today_are_overdue_and_can_mask_shortfall(spark, kitchen):
    assert rows(ordering.overdue_orders(spark, kitchen)) == [
        (6, "oil", 2, march_datetime(6), 8, True),
        (7, "oil", 1, march_datetime(13), 1, True),
    ]


def test_backtest_treats_unmet_demand_as_lost_and_replenishes_in_whole_packs(
    spark, kitchen
):
    # Starting from 8.5, a demand of 7 leaves 1.5 (reorder one pack). A demand of 9 then leaves 0 (reorder two packs).
    assert rows(ordering.policy_backtest(spark, kitchen)) == [
        ("oil", 2, 1, 2, 16, Decimal("0.5"), 21, 14)
    ]


def test_interval_consumption_is_prorated_across_weeks(spark, kitchen):
    # 9 units are consumed from the 7th to the 12th, and two of those six days fall in the first week.
    assert rows(consumption.prorated_weekly_consumption(spark, kitchen)) == [
        (day(2), "oil", 10, 7),
        (day(9), "oil", 6, 6),
    ]


def test_outliers_are_strictly_more_than_five_deviations_from_median(spark, tmp_path):
    usage = [0, 10, 9, 11, 10, 15, 16, 10, 9, 4]
    counts = [
        (
            n,
            "oil",
            str(100 - sum(usage[: n + 1])),
            str(day(2 + 7 * n)),
            march_datetime(1),
        )
        for n in range(len(usage))
    ]
    assert rows(
        consumption.consumption_outliers(
            spark, write_tables(tmp_path, stock_history=counts)
        )
    ) == [
        (day(44), "oil", 16, 10, 1, 6),
        (day(65), "oil", 4, 10, 1, -6),
    ]


def test_weekday_mean_includes_all_trading_days_in_product_date_range(spark, tmp_path):
    lines = [
        ("tea", "5", 2),
        (None, "1", 9),
        ("Tea", "-2", 16),
        ("cake", "x", 3),
        (None, "1", 23),
    ]
    history = [
        (name, quantity, None, str(day(n)), None, None, None, march_datetime(30))
        for name, quantity, n in lines
    ]
    assert rows(
        sales.weekday_sales_profile(
            spark, write_tables(tmp_path, sales_history=history)
        )
    ) == [
        ("cake", "Tuesday", 1, 0, 0),
        ("tea", "Monday", 3, 3, 1),
        ("tea", "Tuesday", 1, 0, 0),
    ]


def test_deduplicates_documents_keeping_latest_export(spark, tmp_path):
    sales_by_file = {
        "a": ["7,1", "7,2", "8,3", ",4"],
        "b": ["7,5", "07,6", ",4"],
        "c": ["8,7"],
    }
    files = [
        (f"SalesbyItemDetail_{label}.csv", march_datetime(5 if label == "b" else 6))
        for label in sales_by_file
    ]
    header = "Date,Document Number,Qty. Sold,Item,Type"
    lines = [
        (name, line_no, text)
        for (name, _), records in zip(files, sales_by_file.values())
        for line_no, text in enumerate(
            [header, *(f"3/2/2026,{record}" for record in records)]
        )
    ]
    deduped = exports.sales_without_overlap(
        spark, write_tables(tmp_path, export_files=files, export_lines=lines)
    )
    assert values(deduped, "qty_sold", "document_number", "file_count") == [
        (1, "7", 2),
        (2, "7", 2),
        (4, None, 1),
        (4, None, 1),
        (6, "07", 1),
        (7, "8", 2),
    ]


def test_order_suggestion_scans_each_history_at_most_twice_including_skew_detection(
    spark, small_tables
):
    history_rows = sum(
        Tables(spark, small_tables).read(name).count()
        for name in ("stock_history", "purchase_history")
    )
    policy_rows = sum(
        Tables(spark, small_tables).read(name).count()
        for name in ("stock_policy", "pack_sizes")
    )
    assert (
        history_rows
        < count_scanned_rows(
            spark, lambda: ordering.order_suggestion(spark, small_tables).collect()
        )
        <= (2 * history_rows + policy_rows)
    )
