"""Tests for parsing grouped reports. The reports and their errors are synthetic."""

from decimal import Decimal

from larder.functions.text import REPLACEMENT_CHARACTER
from larder.operators import reports
from larder.sources.tables import Tables
from tests.comparing import assert_same_rows, values
from tests.example import SALES_REPORT_CSV, make_exports, march_datetime
from tests.measuring import count_shuffled_records


def test_clean_sales_forward_fills_headings_and_deduplicates(spark, tmp_path):
    sales = reports.clean_sales(make_exports(spark, tmp_path, a=SALES_REPORT_CSV))
    assert values(
        sales,
        "document_number",
        "category",
        "product_name",
        "qty_sold",
        "revenue",
        "date",
        "weekday",
    ) == [
        ("D0", "Unknown", None, 1, 1, march_datetime(2), "Monday"),
        ("D1", "Main", "Miso Ramen", 2, Decimal("1030.5"), march_datetime(2), "Monday"),
        ("D2", "Main", "Miso Ramen", -1, None, march_datetime(3), "Tuesday"),
        ("D4", "Topping", "Egg", None, 2, march_datetime(8), "Sunday"),
        ("D5", "Drink", "Steak Bowl", Decimal("1.5"), -5, march_datetime(9), "Monday"),
    ]


def test_invalid_files_are_skipped_with_first_matching_reason(spark, tmp_path):
    exports = make_exports(
        spark,
        tmp_path,
        a=SALES_REPORT_CSV,
        b="",
        c=f"no header here {REPLACEMENT_CHARACTER}",
        d=SALES_REPORT_CSV.replace("Document Number", "Doc") + REPLACEMENT_CHARACTER,
        e=f'Items updated\n{SALES_REPORT_CSV}"cut off',
        f=SALES_REPORT_CSV + ",,,,,,",
        g=SALES_REPORT_CSV + 'Ramen,"cut off',
        h=f'"open, and, far, too, wide, for, the, header\n{SALES_REPORT_CSV}',
        i="Item,Date,Qty. Sold,Document Number,Transaction Type",
    )
    audit = values(
        reports.audit_export_files(exports), "file_name", "reason", "sale_rows"
    )
    assert [row[1:] for row in audit] == [
        (None, 6),
        ("no_header", 0),
        ("no_header", 0),
        ("bad_encoding", 0),
        ("missing_columns", 0),
        ("malformed", 0),
        ("malformed", 0),
        (None, 6),
        (None, 0),
    ]


def test_heading_forward_fills_across_blocks_but_not_files(
    spark, tmp_path, tiny_groups
):
    header = "preamble\n" * 12 + "Date,Item,Qty. Sold,Type,Document Number\n"
    sales = "".join(f"3/2/2026,,1,Cash Sale,D{n}\n" for n in range(40))
    exports = make_exports(
        spark, tmp_path, a=f"{header},Gyoza\n{sales},Total - Gyoza,40", b=header + sales
    )
    annotated = reports.annotate_lines(exports)
    counts_by_heading = (
        annotated.filter("role = 'sale'").groupBy("file_name", "heading").count()
    )
    assert values(counts_by_heading, "heading", "count") == [(None, 40), ("Gyoza", 40)]
    assert values(
        reports.reconcile_subtotals(annotated), "sale_rows", "qty_matches"
    ) == [(40, True)]


def test_subtotal_reconciliation_detects_row_dropped_for_invalid_date(spark, tmp_path):
    subtotals = reports.reconcile_subtotals(
        reports.annotate_lines(make_exports(spark, tmp_path, a=SALES_REPORT_CSV))
    )
    assert values(
        subtotals, "reported_qty", "detail_qty", "qty_matches", "revenue_matches"
    ) == [(4, 3, False, True)]


def test_preview_uses_output_sort_order_with_null_product_names_last(spark, tmp_path):
    preview = reports.preview_sales(
        reports.clean_sales(make_exports(spark, tmp_path, a=SALES_REPORT_CSV)), count=3
    )
    assert values(preview, "position", "document_number") == [
        (1, "D1"),
        (2, "D0"),
        (3, "D2"),
    ]


def test_ingest_matches_separate_clean_and_audit_steps(
    spark, awkward_tables, tiny_groups
):
    exports = Tables(spark, awkward_tables).exports
    ingested = reports.ingest_exports(exports)
    assert_same_rows(ingested.sales, reports.clean_sales(exports))
    assert_same_rows(ingested.audit, reports.audit_export_files(exports))


def test_lines_are_scanned_and_shuffled_once(spark, small_tables, tiny_groups):
    sales = reports.flatten_sales_report(Tables(spark, small_tables).exports)
    sales.collect()
    final_plan = (
        sales._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        sum(
            "FileScan" in node and "line_text" in node
            for node in final_plan.split("\n")
        )
        == 1
    )


def test_ingest_does_not_reshuffle_sales_from_single_block_file(spark, tmp_path):
    exports = make_exports(
        spark,
        tmp_path,
        a=SALES_REPORT_CSV
        + "".join(f",Cash Sale,3/9/2026,E{n},1,$1\n" for n in range(1000)),
    )
    assert (
        1000
        < count_shuffled_records(spark, lambda: reports.ingest_exports(exports))
        < 1200
    )


def test_duplicates_across_blocks_are_dropped_but_counted_in_audit(
    spark, tmp_path, tiny_groups
):
    ingested = reports.ingest_exports(
        make_exports(
            spark, tmp_path, a=SALES_REPORT_CSV + ",Cash Sale,3/9/2026,E1,1,$1\n" * 12
        )
    )
    assert values(ingested.sales, "document_number") == [
        ("D0",),
        ("D1",),
        ("D2",),
        ("D4",),
        ("D5",),
        ("E1",),
    ]
    assert values(ingested.audit, "sale_rows") == [(18,)]


def test_cell_parsing_expressions_are_cached_across_batches(
    spark, tmp_path, monkeypatch
):
    exports = make_exports(spark, tmp_path, a=SALES_REPORT_CSV)
    first_batch = reports.clean_sales(exports)
    for builder in ("parse_number", "parse_currency", "null_if_missing"):
        monkeypatch.delattr(reports, builder)
    assert_same_rows(reports.clean_sales(exports), first_batch)
