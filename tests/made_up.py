"""Small synthetic test tables, including deliberately corrupted text.

Ties, duplicates, boundary timestamps and malformed CSV are far more frequent than in real data. The tables
are also skewed: one file, ingredient, product and document each account for about a third of their table.
"""

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from larder.functions.text import BYTE_ORDER_MARK, REPLACEMENT_CHARACTER
from larder.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,6)": pa.decimal128(18, 6),
}
START_DATE = dt.datetime(2023, 12, 18)
PADDING = ["", "", "", "", " ", "\t", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}"]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "N/A",
    "1,200",
    "1d",
    "inf",
    "$5",
    "(5)",
    "+3",
    ".5",
    "7.",
    "1e1",
    " 2 ",
    "-",
    "0.0000005",
    "1e12",
    "٣",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "tbd",
    "2/30/2024",
    "13/5/2024",
    "6/7/24",
    "2024",
    "1/1/1677",
    "2024-1-5 24:00",
    "3/10/2024 2:30",
]
INGREDIENTS = [
    "flour",
    "flours",
    "floor",
    "flr",
    "oil",
    "oi",
    "o",
    "",
    'lids, 6" round',
    "açaí - pier",
    "acai - pier",
    "🍜 base",
    "x base",
    "back\\slash",
    "two\nlines",
    "very long " * 12 + "name",
    "very long " * 12 + "nme",
    "#yeast",
]
PRODUCTS = [
    "Miso Ramen",
    "miso ramen",
    "$Egg",
    " $Egg",
    "$$Corn",
    "$",
    "Steak Plate",
    "Green Tea Ice Cream",
    "Beef Udon",
    "担々麺",
    'Skewers, 8" Long',
    "Extra Soup Pork",
    "Gift Card",
    "Crème Brûlée",
    "Cheese Cake",
    "Spicy Chicken",
    "$NA",
    "Total",
    "🍜",
]


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write the given rows to one Parquet file per source table. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        columns = [
            (column, ARROW_TYPES[data_type])
            for column, data_type in map(str.split, schema.split(", "))
        ]
        rows = [
            dict(zip(dict(columns), row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class EdgeCaseTableGenerator(random.Random):
    """Generates all source tables from a single random seed."""

    def write(self, output_dir: Path) -> str:
        files, lines = self.exports()
        stock_levels = [
            None,
            *map(Decimal, ("0", "-2", "0.3", "2.5", "12", "40", "300")),
        ]
        pack_sizes = [None, *map(Decimal, ("-1", "0", "0.5", "0.75", "2.5", "6"))]
        keys = ["soup", " Flour", "OIL", "never counted", *self.sample(INGREDIENTS, 10)]
        return write_tables(
            output_dir,
            export_files=files,
            export_lines=self.sample(lines, len(lines)),
            sales_history=self.with_copies([self.sale() for _ in range(500)]),
            stock_history=self.numbered([self.count() for _ in range(500)]),
            purchase_history=self.numbered([self.purchase() for _ in range(250)]),
            stock_policy=[(key, self.choice(stock_levels)) for key in keys],
            pack_sizes=[
                (key, self.choice(pack_sizes))
                for key in ["soup", "unlisted", *self.sample(INGREDIENTS, 12)]
            ],
            sheet_files=[self.sheet(sheet_id) for sheet_id in range(1, 60)],
            product_labels=[
                (self.name(PRODUCTS), self.choice(["Main", "Side", "Drink", None]))
                for _ in range(40)
            ],
            menu_rules=[
                (5, "$", True, "Garnish"),
                (3, "BRÛ", False, "Pastry"),
                (9, "麺", False, "Noodles"),
                (4, "t.a", False, "Never"),
                (7, ', 8"', False, "Grill"),
                (8, "🍜", True, "Noodles"),
                (2, " t", False, "Bar"),
                (6, "ramen", True, "Never"),
                *([(99, "", False, "Anything")] if self.random() < 0.5 else []),
            ],
        )

    def moment(self) -> dt.datetime:
        day_offset = self.choice(
            [
                self.randrange(100),
                self.randrange(14) * 7,
                self.randrange(14) * 7 + 6,
                83,
            ]
        )
        return START_DATE + dt.timedelta(
            days=day_offset, seconds=self.choice([0, 0, 0, 9000, 43200, 86399])
        )

    def time(self) -> str | None:
        if self.random() < 0.08:
            return self.choice(EDGE_CASE_TIMESTAMPS)
        ts = self.moment()
        date_part = self.choice(
            [
                f"{ts.month}/{ts.day}/{ts.year}",
                f"{ts:%Y-%m-%d}",
                f"{ts.year}-{ts.month}-{ts.day}",
            ]
        )
        time_part = (
            f"{self.choice(' T')}{ts.hour}:{ts:%M:%S}"
            if ts.time() != dt.time()
            else self.choice(["", " 0:00"])
        )
        return date_part + time_part + self.choice(PADDING)

    def number(self) -> str | None:
        typical_values = [
            "0",
            "0",
            "-1",
            "0.1",
            "0.7",
            "0.8",
            "2",
            "2.0",
            "5",
            "13.25",
            "40",
        ]
        return self.choice(
            EDGE_CASE_NUMBERS if self.random() < 0.12 else typical_values
        )

    def name(self, names: list[str], hot_key: str | None = None) -> str | None:
        if self.random() < 0.04:
            return self.choice([None, "", "NA", " NA", "null"])
        name = hot_key if hot_key and self.random() < 0.35 else self.choice(names)
        return (
            self.choice(PADDING)
            + self.choice([name, name, name.upper()])
            + self.choice(PADDING)
        )

    def document(self) -> str | None:
        document_numbers = [None, "", "007", "7", " 7", *(f"D{n}" for n in range(40))]
        return "BULK" if self.random() < 0.3 else self.choice(document_numbers)

    def sale(self) -> tuple:
        date = self.time() if self.random() < 0.97 else f"1/{self.randint(1, 28)}/2025"
        source_file = self.choice(["a.csv", "b.csv", None])
        transaction_type = self.choice(["Cash Sale", "N/A"])
        name = self.name(PRODUCTS, "Ramen")
        return (
            name,
            self.number(),
            self.number(),
            date,
            self.document(),
            transaction_type,
            source_file,
            self.moment(),
        )

    def count(self) -> tuple:
        return self.name(INGREDIENTS, "soup"), self.number(), self.time(), self.moment()

    def purchase(self) -> tuple:
        received_date = self.time() if self.random() < 0.75 else None
        return (
            self.time(),
            self.name(INGREDIENTS, "soup"),
            self.number(),
            self.time(),
            received_date,
            self.moment(),
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.sample(rows, len(rows) // 10) + self.sample(rows, 2) * 25
        return self.sample(rows, len(rows))

    def numbered(self, rows: list[tuple]) -> list[tuple]:
        return [
            (2 * index + self.randrange(2), *row)
            for index, row in enumerate(self.with_copies(rows))
        ]

    def record(self, cells: list[str | None]) -> str:
        def format_cell(cell: str) -> str:
            needs_quoting = cell.startswith('"') or any(char in cell for char in ",\n")
            return (
                '"' + cell.replace('"', '""') + '"'
                if needs_quoting or self.random() < 0.05
                else cell
            )

        return ",".join(format_cell(cell or "") for cell in cells)

    def report(self, sections: list[list[dict]]) -> list[str]:
        header = [
            "Item",
            self.choice(["Type", "Transaction Type"]),
            "Date",
            "Document Number",
            "Qty. Sold",
        ]
        header += self.sample(["Revenue", "Revenue", "Memo", ""], self.randrange(4))
        self.shuffle(header)
        lines = self.sample(
            ["Pier Kitchen", '"never closed', "", "a,b,c,d,e,f,g,h,i,j,k"],
            self.randrange(4),
        )
        lines.append(self.record([column + self.choice(PADDING) for column in header]))
        noise_lines = ["", " \t", ",,", lines[-1], '"Half"way "there"', "Section"]
        for row in (row for section in sections for row in section):
            lines.append(
                self.record([row.get(column.split(" ")[-1]) for column in header])
            )
            if self.random() < 0.1:
                lines.append(self.choice([*noise_lines, lines[-1], lines[-1]]))
        return [self.choice(["", BYTE_ORDER_MARK]) + lines[0], *lines[1:]]

    def section(self) -> list[dict]:
        revenues = ["$1,030.50", "($5.00)", "-$5.00", "$ 4", self.number()]
        sales = [
            {
                "Date": self.time(),
                "Number": self.document(),
                "Sold": self.number(),
                "Revenue": self.choice(revenues),
                "Type": self.choice(["Cash Sale", " Refund", None]),
                "Item": self.choice([None, None, "open key"]),
                "Memo": self.choice([None, 'item "dated", by hand']),
            }
            for _ in range(self.choice([0, 1, 2, 3, 25]))
        ]
        label = self.choice(["Total - x", "Total - x", "total - x"])
        subtotal = {"Item": label, "Sold": self.number(), "Revenue": "$4"}
        return (
            [{"Item": self.choice(PRODUCTS)}] * (self.random() < 0.85)
            + sales
            + [subtotal] * self.randrange(3)
        )

    def exports(self) -> tuple[list[tuple], list[tuple]]:
        sections = [self.section() for _ in range(90)]
        reports = {
            f"SalesbyItemDetail_{n}.csv": self.report(sections[2 * n : 2 * n + 3])
            for n in range(24)
        }
        reports["SalesbyItemDetail_head office.csv"] = self.report(sections[46:])
        for suffix in ("a+b%20[1].csv", "révisé.csv", ".csv", "_old.CSV", ".csv.bak"):
            reports[f"SalesbyItemDetail{suffix}"] = self.report(sections[:3])
        valid_lines = self.report(sections[5:12])
        invalid_reports = {
            "empty": [],
            "no header": ["just", "words"],
            "false header": ["Items updated", *valid_lines],
            "encoding": [*valid_lines, REPLACEMENT_CHARACTER],
            "wide": [*valid_lines, "," * 12],
            "cut": [*valid_lines, 'x,"cut ""off'],
            "broken header": ['Item,"Date', *valid_lines],
            "no sales": self.report([]),
        }
        reports.update(
            {
                f"SalesbyItemDetail {defect}.csv": lines
                for defect, lines in invalid_reports.items()
            }
        )
        files = [(name, self.moment()) for name in reports]
        reports["SalesbyItemDetail_unlisted.csv"] = valid_lines
        return files, [
            (name, line_no, line)
            for name, lines in reports.items()
            for line_no, line in enumerate(lines)
        ]

    def sheet(self, sheet_id: int) -> tuple:
        sheet_type = self.choice(["stock"] * 5 + ["purchase"] * 5 + ["Stock"])
        if sheet_type == "purchase":
            header, generate_row = [
                "Date",
                "Ingredient",
                "Ordered  Qty.",
                "Expected\tdelivery",
                "Received date",
            ], self.purchase
        else:
            header, generate_row = ["INGREDIENT", " Stock ", "Date."], self.count
        rows = [
            [*generate_row()[:-1], self.choice([None, 'a "b"\r\nc'])]
            for _ in range(self.randrange(25))
        ]
        table = [[*header, "Notes"], *rows]
        column_order = self.sample(
            range(len(table[0])), len(table[0]) - (self.random() < 0.3)
        )
        records = [
            self.record([row[column] for column in column_order]) for row in table
        ]
        for noise_line in self.sample(
            ["", "  ", "", "soup", "", "", '"cut', ",,,,,,,,"], self.randrange(3)
        ):
            records.insert(self.randint(0, len(records)), noise_line)
        text = (
            self.choice(["", BYTE_ORDER_MARK])
            + self.choice(["\n", "\r\n"]).join(records)
            + self.choice(["", "\n"])
        )
        if sheet_id % 20 == 0:
            text = self.choice(["", " \r\n\n"])
        return sheet_id, sheet_type, text, START_DATE + dt.timedelta(self.randrange(5))
