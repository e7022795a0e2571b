"""End-to-end tests for the file-based jobs and the CLI, using the synthetic example kitchen data."""

import csv
from pathlib import Path

import pytest

from larder import cli
from larder.operators.report_files import validate_export_files
from larder.sources.exports import scan_report_files
from larder.sources.policy import create_policy_table, read_policy
from tests import example
from tests.comparing import values


@pytest.fixture
def drop_folder(tmp_path: Path) -> Path:
    input_dir = tmp_path / "drop [1]"
    input_dir.mkdir()
    (input_dir / "SalesbyItemDetail_a.csv").write_text(
        example.SALES_REPORT_CSV, encoding="utf-8-sig", newline="\r\n"
    )
    return input_dir


def read_saved_csv(output_dir: Path | str) -> list[list[str]]:
    """Return the header and records of a saved CSV table, asserting that each part file starts with a UTF-8 BOM."""
    records = []
    for part_file in sorted(Path(output_dir).glob("part-*.csv")):
        assert part_file.read_bytes().startswith(b"\xef\xbb\xbf")
        with part_file.open(encoding="utf-8-sig", newline="") as csv_file:
            records += list(csv.reader(csv_file))[1 if records else 0 :]
    return records


def test_sales_job_skips_invalid_files_and_reports_them_in_audit(
    spark, drop_folder, tmp_path
):
    (drop_folder / "SalesbyItemDetail_b c+d%20é[1].csv").write_text(
        example.SALES_REPORT_CSV
    )
    (drop_folder / "SalesbyItemDetail_empty.csv").touch()
    # Deliberately not UTF-8.
    (drop_folder / "SalesbyItemDetail_latin.csv").write_text(
        example.SALES_REPORT_CSV + "Café", encoding="latin-1"
    )
    (drop_folder / "salesbyitemdetail_ignored.csv").write_text(example.SALES_REPORT_CSV)

    cli.main(
        [
            "clean-sales",
            str(drop_folder),
            str(tmp_path / "sales"),
            "--audit",
            str(tmp_path / "audit"),
        ]
    )

    assert read_saved_csv(tmp_path / "audit")[1:] == [
        ["SalesbyItemDetail_a.csv", "accepted", "", "6"],
        ["SalesbyItemDetail_b c+d%20é[1].csv", "accepted", "", "6"],
        ["SalesbyItemDetail_empty.csv", "skipped", "no_header", "0"],
        ["SalesbyItemDetail_latin.csv", "skipped", "bad_encoding", "0"],
    ]
    assert len(read_saved_csv(tmp_path / "sales")) == 1 + 10


def test_scan_raises_when_jvm_cannot_list_non_ascii_file_name(
    spark, drop_folder, monkeypatch
):
    monkeypatch.setattr("larder.sources.files.sees_accented_names", lambda _: False)
    assert scan_report_files(spark, str(drop_folder)).files.count() == 1
    (drop_folder / "SalesbyItemDetail_café.csv").write_text(example.SALES_REPORT_CSV)
    with pytest.raises(OSError, match="UTF-8"):
        scan_report_files(spark, str(drop_folder))


def test_query_command_writes_output_idempotently(spark, small_tables, tmp_path):
    for _ in range(2):
        cli.main(["query", "recent_periods", small_tables, "--output", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_read_policy_rejects_duplicate_ingredients(spark, tmp_path):
    (tmp_path / "policy.csv").write_text("Ingredient,Required stock\noil,1\noil,2\n")
    with pytest.raises(ValueError, match="'oil' more than once"):
        read_policy(spark, str(tmp_path / "policy.csv"))


@pytest.mark.parametrize(
    "whole_file_bytes", [0, 100, 10**6], ids=["in splits", "mixed", "whole"]
)
def test_export_line_numbers_match_for_split_and_whole_file_reads(
    spark, tmp_path, set_conf, whole_file_bytes
):
    set_conf("spark.sql.files.maxPartitionBytes", 1000)
    file_contents = {
        "SalesbyItemDetail a+b.csv": "one\r\n\rthree\n\nlast",
        "SalesbyItemDetail%20é.csv": "é\r\n\n" * 900,
    }
    for name, text in {
        **file_contents,
        "SalesbyItemDetail unwanted.csv": "x" * 200,
    }.items():
        (tmp_path / name).write_bytes(text.encode("utf-8-sig"))
    lines = scan_report_files(
        spark, str(tmp_path), list(file_contents), whole_file_bytes
    ).lines
    expected = [
        (name, *line)
        for name, text in file_contents.items()
        for line in enumerate(text.splitlines())
    ]
    assert values(lines, "file_name", "line_no", "line_text") == expected


def test_small_exports_share_partitions_when_read_with_larger_files(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", "4m")
    num_small_files = 20 * spark.sparkContext.defaultParallelism
    for index in range(num_small_files):
        (tmp_path / f"SalesbyItemDetail_{index}.csv").write_text("a\nb\n")
    (tmp_path / "SalesbyItemDetail_larger.csv").write_text("line\n" * 40_000)
    lines = scan_report_files(spark, str(tmp_path)).lines
    assert lines.count() == lines.distinct().count() == 2 * num_small_files + 40_000
    assert lines.rdd.getNumPartitions() <= num_small_files / 5
