"""Tests for parsing multiline records across file, split and block sizes. The malformed input is synthetic."""

import csv
import random

import pytest

from larder.operators.reports import Reading, flatten_sales_report, audit_export_files
from larder.sources.exports import scan_report_files
from larder.sources.records import join_records
from tests.comparing import values
from tests.example import SALES_REPORT_CSV, make_exports


def parse_reference_records(lines: list[str]) -> list[tuple[int, str]]:
    """Parse records with csv.reader. The sentinel line merges into the last record only if a quote is unclosed."""
    reader, starts = csv.reader(f"{line}\n" for line in (*lines, "end")), [0]
    starts += [reader.line_num for _ in reader][:-1]
    complete_records = [
        (start, "\n".join(lines[start:end])) for start, end in zip(starts, starts[1:])
    ]
    return complete_records + list(enumerate(lines))[starts[-1] :]


def test_join_records_matches_sequential_csv_reader(spark, tiny_groups):
    rng = random.Random(1)

    def generate_line(quote_weight: int) -> str:
        return "".join(rng.choices('",a', (quote_weight, 5, 9), k=rng.randrange(6)))

    files = {
        f"{n:03}": [generate_line(n % 5 + 1) for _ in range(rng.randrange(40))]
        for n in range(300)
    }
    rows = [
        (name, *numbered_line)
        for name, lines in files.items()
        for numbered_line in enumerate(lines)
    ]
    joined = join_records(
        spark.createDataFrame(rows, "file_name string, line_no long, line_text string")
    )
    expected = [
        (name, *record)
        for name, lines in files.items()
        for record in parse_reference_records(lines)
    ]
    assert values(joined, "file_name", "line_no", "line_text") == expected


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6], ids=["in splits", "whole"])
def test_multiline_export_parses_same_whole_or_split(
    spark, tmp_path, set_conf, tiny_groups, whole_file_bytes
):
    set_conf("spark.sql.files.maxPartitionBytes", 200)
    report = '"an open quote above the header\n' + SALES_REPORT_CSV.replace(
        "Refund", '"Refund,\r\n\r\n""card"""'
    )
    (tmp_path / "SalesbyItemDetail_a.csv").write_bytes(report.encode())
    (tmp_path / "SalesbyItemDetail_b.csv").write_bytes(f'{report}"cut\noff'.encode())
    exports = scan_report_files(spark, str(tmp_path), None, whole_file_bytes)
    options = Reading(multiline=True)
    assert values(audit_export_files(exports, options), "sale_rows", "reason") == [
        (0, "malformed"),
        (6, None),
    ]
    assert values(
        flatten_sales_report(exports, options), "line_no", "transaction_type"
    )[2:5] == [
        (10, "Cash Sale"),
        (11, 'Refund,\n\n"card"'),
        (17, "Cash Sale"),
    ]


def test_lines_are_joined_only_for_exports_with_open_quotes(
    spark, tmp_path, monkeypatch
):
    joined_files = set()

    def join_records_spy(lines, is_header):
        joined_files.update(values(lines, "file_name"))
        return join_records(lines, is_header)

    monkeypatch.setattr("larder.sources.exports.join_records", join_records_spy)
    exports = make_exports(
        spark,
        tmp_path,
        plain=SALES_REPORT_CSV,
        memo=SALES_REPORT_CSV.replace("Refund", '"Re\nfund"'),
    )
    assert values(
        audit_export_files(exports, Reading(multiline=True)), "sale_rows"
    ) == [(6,), (6,)]
    assert joined_files == {("SalesbyItemDetail_memo.csv",)}
