"""A complete set of input tables covering the edge cases that the schemas allow.

All values are synthetic, and much of the text is deliberately malformed. Keys are duplicated or missing,
one hot key accounts for a third of each table, version date ranges overlap arbitrarily, and text includes
CSV quoting and encoding edge cases.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starhouse.model import CUSTOMERS, OPEN_END_DATE, RUN_DATE, SALES
from starhouse.sources.inputs import INPUT_TYPES

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

MISSING = [None, "", "  "]
EDGE_CASE_TEXTS = [
    *MISSING,
    *[
        "NA",
        "null",
        " padded ",
        "tab\t",
        "space\u00a0",
        "#hash",
        "\ufeffmark",
        "a,b",
        'say "hi"',
        '"',
        '""',
    ],
    *[
        "back\\slash",
        "ends\\",
        '\\"',
        "line\nfeed",
        "\n",
        "carriage\rreturn",
        "both\r\nends",
        "\r",
    ],
    *["\u00e9", "e\u0301", "\u00c9", "\U0001f600", "\uff5e", "\u0130"],
]
EDGE_CASE_DATES = [
    *MISSING,
    *[
        "2026-02-30",
        "12-25-2025",
        "0000-01-01",
        "01-01-0000",
        "2026-1-5",
        "2026-01-05\n",
        "2026-01-05 10:00",
    ],
    *[
        "+2026-01-05",
        "2026/01/05",
        "\u0662026-01-05",
        "29-02-2025",
        " 2026-03-01 ",
        "2026-03-01\t",
    ],
]
BOUNDARY_DATES = ["0001-01-01", "31-12-9999", "1582-10-10", "2026-09-19", "20-09-2026"]
EDGE_CASE_NUMBERS = [
    *MISSING,
    *[
        "+5",
        "-0",
        "0",
        "-2",
        "007",
        " 4 ",
        "999999999",
        "1000000000",
        "1.",
        ".5",
        "1e3",
        "NaN",
        "Infinity",
    ],
    *[
        "0.000001",
        "0.0000001",
        "1.005",
        "12345678.9",
        "3 pcs",
        "1,299.00",
        "2\n",
        "\u0663",
        "1d",
    ],
]
NAMES = [
    "Ana Lo",
    "ana lo",
    "Anna Lo",
    "Ana La",
    "Ana L",
    "na Lo",
    "Ana Lo\U0001f600",
    "Bo Aaa",
    "Bo Aa",
    "A",
    "B",
]


def write_inputs(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to ``output_dir``. Those missing from ``tables`` are written empty."""
    for table_name in INPUT_TYPES:
        write_table(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        [
            (column, ARROW_TYPES[dtype])
            for column, dtype in INPUT_TYPES[table_name].items()
        ]
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


class EdgeCaseInputGenerator:
    """Random input row generator. ``size`` is the number of sales, and the other tables scale with it."""

    def __init__(self, seed: int, size: int):
        self.random = random.Random(seed)
        self.size = size

    def tables(self) -> dict[str, list[tuple]]:
        base_count = self.size // 10
        return {
            "raw_customers": self.master(self.customer, base_count),
            "raw_products": self.master(self.product, base_count // 2),
            "raw_stores": self.master(
                lambda: (self.key("ST", 12), self.text(NAMES), *self.place()), 30
            ),
            "raw_sales": self.with_copies(
                [(*self.sale(), self.arrival()) for _ in range(self.size)]
            ),
            "sales_updates": self.feed(
                lambda: (*self.sale(), self.pick(True, False, False, None)), base_count
            ),
            "product_updates": self.feed(
                lambda: (*self.product(), self.maybe(self.day())), base_count
            ),
            "customer_moves": self.feed(
                lambda: (self.customer_id(), *self.place(), self.maybe(self.day())),
                base_count,
            ),
            "customer_extract": self.with_copies(
                [self.customer() for _ in range(base_count)]
            ),
            "customer_versions": self.master(self.version, base_count),
            "landing_lines": self.landing_lines(),
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def usually(self, value, alternatives: list):
        return value if self.random.random() < 0.85 else self.pick(*alternatives)

    def maybe(self, value):
        return self.usually(value, [None])

    def text(self, common_values: list[str]) -> str | None:
        return self.usually(self.pick(*common_values), EDGE_CASE_TEXTS)

    def skewed(self, cardinality: int) -> int:
        return self.pick(
            2, self.random.randint(1, cardinality), self.random.randint(1, cardinality)
        )

    def key(self, prefix: str, cardinality: int) -> str | None:
        key = f"{prefix}{self.skewed(cardinality)}"
        return self.usually(
            key,
            [f" {key}  "] * 20
            + [key.lower(), f"{key}\t", "\U0001f600", "\uff5e", *MISSING],
        )

    def customer_id(self) -> str | None:
        return self.key("CU", self.size // 20)

    def product_id(self) -> str | None:
        return self.key("PR", self.size // 60)

    def day(self) -> date:
        return RUN_DATE - timedelta(
            days=self.pick(self.random.randint(-3, 6), self.random.randint(0, 450))
        )

    def date_text(self, edge_cases: list) -> str | None:
        return self.usually(
            self.day().strftime(self.pick("%Y-%m-%d", "%d-%m-%Y")), edge_cases
        )

    def price(self) -> str | None:
        return self.usually(
            self.pick("10", "10.0", "9.99", "0.125", "1.005", "250"), EDGE_CASE_NUMBERS
        )

    def place(self) -> tuple:
        return self.text(["Alder", "Birch", "alder"]), self.text(
            ["North", "South", "West"]
        )

    def customer(self) -> tuple:
        email = f"{self.pick('box', 'BOX')}{self.random.randint(1, self.size // 8)}@mail.test"
        signup_date = self.date_text(EDGE_CASE_DATES + BOUNDARY_DATES)
        return (
            self.customer_id(),
            self.text(NAMES),
            self.text([email]),
            *self.place(),
            signup_date,
        )

    def product(self) -> tuple:
        name = self.text(["Red Lamp", "Blue Lamp", "Red Boot"])
        return (
            self.product_id(),
            name,
            self.text(["Light", "Shoes", "shoes"]),
            self.price(),
        )

    def sale(self) -> tuple:
        sale_id = self.usually(
            5_000_000_000 + self.skewed(3 * self.size),
            [None, 0, -1, 2**63 - 1, -(2**63)],
        )
        foreign_keys = self.customer_id(), self.product_id(), self.key("ST", 14)
        quantity = self.usually(str(self.random.randint(1, 3)), EDGE_CASE_NUMBERS)
        return (
            sale_id,
            self.date_text(EDGE_CASE_DATES),
            *foreign_keys,
            quantity,
            self.price(),
        )

    def arrival(self) -> datetime:
        """Return an arrival time, usually on a two-day grid that covers a DST transition and exact 48-hour gaps."""
        offset = timedelta(
            microseconds=self.usually(0, [1, -1, 10**9, 5 * 10**10, 10**11])
        )
        return (
            datetime(2026, 3, 8, 2, 30)
            + timedelta(days=2 * self.random.randint(-150, 100))
            + offset
        )

    def version(self) -> tuple:
        end_date = self.pick(OPEN_END_DATE, self.day(), self.day(), self.day())
        customer_id, *attributes, _ = self.customer()
        return (
            customer_id or "",
            *attributes,
            self.maybe(self.day()),
            end_date,
            self.usually(end_date == OPEN_END_DATE, [True, False]),
        )

    def master(self, row_factory, count: int) -> list[tuple]:
        rows = [(3 * i - 4, *row_factory()) for i in range(count)]
        return self.random.sample(rows, count)

    def feed(self, row_factory, count: int) -> list[tuple]:
        return self.with_copies(self.master(row_factory, count))

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def landing_lines(self) -> list[tuple]:
        lines = []
        for entity, row_factory in ((CUSTOMERS, self.customer), (SALES, self.sale)):
            valid_header = ",".join(entity.columns)
            headers = [
                valid_header,
                f"\ufeff{valid_header}\r",
                f"{valid_header}\r\r",
                f"{valid_header},extra",
                valid_header.upper(),
                "",
                '"a,b",,c',
                '"',
                None,
            ]
            for i, header in enumerate(headers):
                for folder in (entity.name, "other"):
                    file_name = f"{folder}/{entity.name} 100%+{i}.csv"
                    lines += [(file_name, 1, header)] * (header is not None)
                    lines += [
                        (file_name, line_no, self.csv_line(row_factory()))
                        for line_no in range(2, self.size // 50)
                    ]
            lines.append((f"{entity.name}/only_header.csv", 1, valid_header))
        return self.random.sample(lines, len(lines))

    def csv_line(self, values: tuple) -> str:
        fields = [
            "" if value is None else str(value).replace("\n", " ") for value in values
        ]
        line = ",".join(
            self.pick(field, field, '"' + field.replace('"', '""') + '"')
            for field in fields
        )
        return self.usually(
            line,
            [
                "",
                "\r",
                " ",
                f"{line}\r",
                f"{line},",
                f'"{line}',
                line[:9],
                f"\ufeff{line}",
                ",,",
            ],
        )
