"""Tests for loading history tables and uploaded sheets. The malformed rows and sheets are synthetic."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from larder.functions.times import DateFormats
from tests.comparing import values
from tests.example import march_datetime


def drop_columns(table_path: Path, *columns: str) -> None:
    pq.write_table(pq.read_table(table_path).drop_columns(list(columns)), table_path)


def test_custom_date_formats_require_full_match(spark):
    formats = DateFormats(("M/d/yy", "d.M.yyyy"), (" h:mm a", ", H.mm.ss"))
    valid_cases = {
        " 3/2/26 12:00 PM": march_datetime(2, 12),
        "3/2/26 01:00 PM": march_datetime(2, 13),
        "2.3.2026, 7.00.00": march_datetime(2, 7),
    }
    expected = valid_cases | dict.fromkeys(
        ("3/2/26 0:00 AM", "3/2/26 13:00 PM", "2/30/26", "3/2/2026", "2x3x2026", "")
    )
    df = spark.createDataFrame([(text,) for text in (*expected, None)], "text string")
    assert dict(df.select("text", formats.parse(df.text)).collect()) == expected | {
        None: None
    }
    with pytest.raises(ValueError, match="h and a"):
        DateFormats(clocks=(" h:mm",))
