"""Queries over the sales report exports."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import baskets, catalogue, overlap, report_files, reports, sales
from larder.sources.tables import Tables


def detect_header_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the header after each export's preamble, listing its columns and any missing required ones."""
    return report_files.detect_header_row(Tables(spark, data_dir).exports)


def ingest_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's ingestion status with its sale line count or skip reason."""
    return reports.audit_export_files(Tables(spark, data_dir).exports)


def report_line_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role and forward-filled product heading of each line in the accepted exports."""
    return reports.annotate_lines(Tables(spark, data_dir).exports).select(
        "file_name", "line_no", "role", "heading"
    )


def flatten_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, categorised sale lines with their source file and line number, including duplicates."""
    return reports.flatten_sales_report(Tables(spark, data_dir).exports)


def dedupe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sale lines within each export and count their occurrences."""
    return reports.dedupe_sales(flatten_sales_report(spark, data_dir))


def sort_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clean sales in the sales job's output order."""
    return reports.sort_sales(_load_clean_sales(spark, data_dir))


def first_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten clean sales in output order."""
    return reports.preview_sales(_load_clean_sales(spark, data_dir))


def subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each reported subtotal against the sale lines in its section."""
    return reports.reconcile_subtotals(
        reports.annotate_lines(Tables(spark, data_dir).exports)
    )


def classify_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product catalogue, mapping each heading with sales to a product name and menu category."""
    return catalogue.product_catalogue(
        catalogue.sold_headings(Tables(spark, data_dir).exports)
    )


def classify_with_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each heading with sales using the ``menu_rules`` table instead of the built-in keywords."""
    tables = Tables(spark, data_dir)
    return catalogue.classify_with_rules(
        catalogue.sold_headings(tables.exports), tables.read("menu_rules")
    )


def keyword_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose category depends on rule order or on a keyword matching inside another word."""
    return catalogue.keyword_conflicts(
        catalogue.sold_headings(Tables(spark, data_dir).exports)
    )


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up clean sales by month and menu category, with subtotals and a grand total."""
    return sales.category_sales_rollup(_load_clean_sales(spark, data_dir))


def main_dish_attach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each main dish is sold with a topping, side, drink or dessert."""
    return baskets.compute_main_dish_attach_rates(flatten_sales_report(spark, data_dir))


def overlapping_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of exports that have sales in common."""
    return overlap.find_overlapping_exports(flatten_sales_report(spark, data_dir))


def approx_similar_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate exports using compact sketches."""
    return overlap.find_similar_exports(flatten_sales_report(spark, data_dir))


def export_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exports into connected components by shared sales and count each group's duplicate sales."""
    exports = Tables(spark, data_dir).exports
    accepted_files = report_files.validate_export_files(exports).filter(
        "status = 'accepted'"
    )
    return overlap.group_overlapping_exports(
        reports.flatten_sales_report(exports), accepted_files
    )


def sales_without_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clean sales across exports, keeping each document's rows from its latest export."""
    exports = Tables(spark, data_dir).exports
    return overlap.dedupe_sales_across_exports(
        reports.clean_sales(exports), exports.files
    )


def _load_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clean_sales(Tables(spark, data_dir).exports)
