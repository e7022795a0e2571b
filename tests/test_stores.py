"""Tests for stored tables and their update jobs: reruns and interruptions must never lose or duplicate rows."""

import datetime as dt
from decimal import Decimal

import pytest
from larder.jobs.orders import OrderBook
from larder.jobs.report_store import ReportStore
from larder.jobs.sheet_merges import CountStore, PurchaseLedger
from larder.queries import consumption_sql, incremental, incremental_sql, ordering
from larder.sources.tables import Tables
from tests.comparing import assert_same_rows, run_sql, values
from tests.example import SALES_REPORT_CSV, march_datetime
from tests.made_up import write_tables
from tests.measuring import count_scanned_rows


def test_report_upsert_matches_full_recompute(spark, awkward_tables, tiny_groups):
    report = incremental.period_report_upsert(spark, awkward_tables)
    assert_same_rows(
        report.drop("change"), run_sql(consumption_sql.PERIOD_REPORT, awkward_tables)
    )


def test_incremental_update_scan_size_is_independent_of_history_length(spark, tmp_path):
    def make_batch(name: str, days_back: range, entered_at: dt.datetime) -> Tables:
        (tmp_path / name).mkdir()
        dates = {
            offset: f"{march_datetime(31) - dt.timedelta(offset):%Y-%m-%d}"
            for offset in days_back
        }
        return Tables(
            spark,
            write_tables(
                tmp_path / name,
                stock_history=[
                    (n, "oil", str(n), date, entered_at) for n, date in dates.items()
                ],
                purchase_history=[
                    (n, None, "oil", "1", None, date, entered_at)
                    for n, date in dates.items()
                ],
                sales_history=[
                    ("tea", "1", None, date, None, None, None, entered_at)
                    for date in dates.values()
                ],
            ),
        )

    recent_batch = make_batch("recent", range(2), march_datetime(31))

    def measure_update_scan(history_days: int) -> int:
        store = ReportStore(spark, str(tmp_path / f"store {history_days}"))
        store.update(
            make_batch(str(history_days), range(2, history_days), march_datetime(30)),
            march_datetime(30),
        )
        return count_scanned_rows(
            spark, lambda: store.update(recent_batch, march_datetime(31))
        )

    assert 0 < measure_update_scan(70) == measure_update_scan(140)


def test_place_orders_is_idempotent_and_holds_misspelt_keys(spark, tmp_path):
    deliveries = [
        (7, "3/1/2026", "oil", "1", None, "3/2/2026"),
        (9, "3/3/2026", "oil", "1", None, "3/5/2026"),
    ]
    data_dir = write_tables(
        tmp_path,
        stock_history=[
            (1, "oil", "3", "3/8/2026", march_datetime(9, 18)),
            (2, "rice", "9", "3/8/2026", march_datetime(8)),
        ],
        purchase_history=[
            (*row, march_datetime(6))
            for row in (*deliveries, (4, "3/6/2026", "oil", "2", None, None))
        ],
        stock_policy=[
            ("oil", Decimal(10)),
            ("Salt", Decimal(2)),
            ("rice", Decimal(5)),
            ("tea", Decimal(1)),
        ],
        pack_sizes=[("oil", Decimal(4))],
    )
    for _ in range(2):
        orders = incremental.place_orders_job(spark, data_dir, f"{data_dir}/book")
        assert values(orders, *orders.columns) == [
            ("Salt", "held", 2, None, None, 0, 2),
            ("oil", "placed", 8, dt.date(2026, 3, 9), dt.date(2026, 3, 11), 10, 0),
            ("tea", "placed", 1, dt.date(2026, 3, 9), None, 1, 0),
        ]
    book = OrderBook(spark, f"{data_dir}/book")
    tables = Tables(spark, data_dir)
    assert values(
        book.place_orders(tables.counts, tables.policy, dt.date(2026, 3, 10)),
        "ingredient",
    ) == [("Salt",)]
    assert values(book.read(), "row_id", "ordered_qty") == [
        (4, 2),
        (7, 1),
        (9, 1),
        (10, 8),
        (11, 1),
    ]
    with pytest.raises(ValueError, match="later day"):
        book.place_orders(tables.counts, tables.policy, dt.date(2026, 3, 1))


@pytest.mark.parametrize(
    ("store_type", "history", "definition"),
    [
        (CountStore, "counts", incremental_sql.MERGE_COUNT_SHEETS),
        (PurchaseLedger, "purchases", incremental_sql.MERGE_PURCHASE_SHEETS),
    ],
    ids=["counts", "purchases"],
)
def test_merge_is_idempotent_and_order_independent(
    spark, awkward_tables, tmp_path, store_type, history, definition
):
    tables = Tables(spark, awkward_tables)
    store = store_type(spark, str(tmp_path))
    store.start_from(getattr(tables, history))
    for batch_filter in ("sheet_id > 20", "sheet_id < 40"):
        store.merge(tables.sheets.filter(batch_filter))
    assert_same_rows(store.read(), run_sql(definition, awkward_tables))
    rejected = values(store.rejected.read(), "sheet_id", "status")
    assert len(dict(rejected)) == len(rejected) > 0


def test_backfill_overwrites_existing_snapshots(
    spark, awkward_tables, empty_tables, tmp_path
):
    assert not ordering.order_history_backfill(
        spark, awkward_tables, str(tmp_path)
    ).isEmpty()
    assert ordering.order_history_backfill(spark, empty_tables, str(tmp_path)).isEmpty()
