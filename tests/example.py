"""Sample data for a fictional kitchen, small enough to calculate every expected result by hand."""

import datetime as dt
from pathlib import Path

from pyspark.sql import SparkSession

from larder.sources.exports import Exports
from larder.sources.tables import Tables
from tests.made_up import write_tables

SALES_REPORT_CSV = """\
Example Kitchen
Sales by Item Detail
"March 2, 2026 - March 9, 2026"

Item ,Type ,Date ,Document Number ,Qty. Sold ,Revenue
,Cash Sale,3/2/2026,D0,1,$1.00
Food,,,,,
Miso Ramen,,,,,
,Cash Sale,3/2/2026,D1,2,"$1,030.50"
,Cash Sale,2026-03-02,D1,2.0,"$1,030.50"
,Refund,3/3/2026,D2,-1,($15.00)
,Cash Sale,soon,D3,1,$15.00
Total - Miso Ramen,,,,4,"$2,061.00"
$Egg,,,,,
,Cash Sale,3/8/2026,D4,"1,200",$2.00
Steak Bowl,,,,,
,Cash Sale,3/9/2026,D5,1.5,-$5.00
Total,,,,,
"""

STOCK_CSV = """\
Ingredient,Stock,Date
flour,10,3/2/2026
flour,,3/4/2026
 Flour ,8,3/6/2026
flour,9,3/8/2026
flour,3,3/10/2026
oil,0.5,3/2/2026
yeast,4,3/2/2026
yeast,1,3/17/2026
"""

# Cases: received on an opening count, received on a closing count, pending, pending due to an invalid date,
# and received after the last count.
PURCHASES_CSV = """\
Date,Ingredient,Ordered qty,Expected delivery,Received date
3/1/2026,flour,5,3/2/2026,3/2/2026
3/5/2026,flour,4,3/6/2026,3/6/2026
3/9/2026,flour,2,3/12/2026,
3/9/2026,flour,1,3/11/2026,tbd
3/10/2026,flour,7,3/11/2026,3/11/2026
"""

REQUIRED_STOCK = {"flour": 20, "oil": 1, "salt": 2.5, "sugar": 0}
PACK_SIZES = {"flour": 6, "salt": 0}


def march_datetime(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour)


def make_exports(spark: SparkSession, data_dir: Path, **reports: str) -> Exports:
    """Reports as landed tables. The keyword ``a`` stands for the file ``SalesbyItemDetail_a.csv``."""
    files = {f"SalesbyItemDetail_{label}.csv": text for label, text in reports.items()}
    lines = [
        (name, line_no, line)
        for name, text in files.items()
        for line_no, line in enumerate(text.splitlines())
    ]
    write_tables(
        data_dir,
        export_files=[(name, march_datetime(10)) for name in files],
        export_lines=lines[::-1],
    )
    return Tables(spark, str(data_dir)).exports
