"""Generate small tables in which nearly every row contains an edge case.

All values, including the corrupted text and malformed CSV lines, are synthetic test data.
"""

from __future__ import annotations

import datetime as dt
import random
from collections.abc import Callable, Sequence
from decimal import Decimal

from tillbook.schema import ENTITIES, SALES

MISSING_VALUES = [None, "", "N/A", "null", "NaN", "#N/A N/A"]
STORE_IDS = [f"S{i}" for i in range(8)]
PRODUCT_IDS = ["PRD-000003", *(f"P{i}" for i in range(40))]
EDGE_CASE_IDS = [None, "", "s1", "p1", " S1", "P1 ", "X9", "ß1", "😀" * 10, "W" * 11]
DATES = ["2026-03-04", "2026-3-4", "03/04/2026", "3/3/2026", "12/31/2025", "4-MAR-2026"]
EDGE_CASE_DATES = (
    "2026-02-30|2024-02-29|29-feb-2025|13/01/2026|03/04/26|04-Sept-2026|0001-01-01|0000-01-01|"
    "1582-10-10|9999-12-31| 2026-03-04|2026-03-04 |2026-03-04T10:00|+2026-03-04|٢٠٢٦-03-04|soon"
).split("|")
NUMBERS = ["4", "4.0", "12.5", "-2", "0", "19.99"]
EDGE_CASE_NUMBERS = (
    ".5|5.|-.4|-0|-0.0|2.5|-2.5|1e2|1E-2|-1e-400|1e400|0e999|+3| 7 |\t7|0.005|0.00499999999999|"
    "2147483647.4|2147483647.5|-2147483648|-2147483649|99999999.994|99999999.995|1,250.00|two|"
    "4d|4f|0x10|Infinity|NaN |.|-|1e|٤|0000000000000000000000000000000000000000001|12345e-4|"
    "0.4999999999999999999999999999999999999999999|0.00000000000000000000000000000000000000001e42"
).split("|")
LABELS = ["Cash", "CARD", "gcash", "walk-in", "In-Store"]
EDGE_CASE_LABELS = (
    " GCASH\t| member |　|  |o'counter|2nd till|éCLAIR|a- b|a--b|two  words|x_y| N/A|"
    "paid later by the customer's cousin"
).split("|")
NAMES = ["Green Tea", "green  tea ", "Rice 5kg", "Soap", "Soup"]
EDGE_CASE_NAMES = [
    *'a, b|8" pan|"quoted"|""|"|back\\slash\\|\\"|#hash| padded |Añejo|😀|ﬀ|﻿mark'.split(
        "|"
    ),
    "L" * 151,
]
LINE_BREAKS = ["two\nlines", "two\r\nlines", "return\r"]
DAYS = [
    dt.date(2025, 6, 1) + dt.timedelta(offset)
    for offset in (0, 1, 5, 30, 31, 122, 140, 152)
]
EDGE_CASE_DAYS = [
    dt.date(1, 1, 1),
    dt.date(2025, 5, 31),
    dt.date(2025, 11, 1),
    dt.date(9999, 12, 31),
]
UNITS = [1, 2, 3, 9, -1, -2]
EDGE_CASE_UNITS = [None, None, 0, 2**31 - 1, -(2**31)]
PRICES = [Decimal(text) for text in ("2.00", "10.00", "10.00", "50.00")]
EDGE_CASE_PRICES = [None, None, *map(Decimal, ("0.00", "-3.50", "0.01", "99999999.99"))]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all input tables, guaranteeing only the data model's key and NOT NULL constraints."""
    generator = _TableGenerator(seed)
    return {
        "raw_stores": generator.with_copies(generator.raw_store, 12),
        "raw_inventory": generator.with_copies(generator.raw_product, 80),
        "raw_sales": generator.with_copies(generator.raw_sale, 600)
        + [(None,) * 9, ("N/A",) * 9],
        "export_lines": generator.export_lines(),
        "load_lines": generator.load_lines(),
        "stg_store": generator.with_copies(generator.staged_store, 12),
        "stg_product": generator.with_copies(generator.staged_product, 70),
        "stg_sales": generator.with_copies(generator.staged_sale, 600),
        "dim_store": [
            (key, generator.choice(NAMES), *generator.place()) for key in STORE_IDS[:-1]
        ],
        "dim_product": [
            (key, *generator.staged_product(0)[1:]) for key in PRODUCT_IDS[:-5]
        ],
        "fact_sales": [generator.fact(i) for i in range(0, 1600, 2)],
    }


class _TableGenerator(random.Random):
    def pick(self, typical_values: Sequence, *edge_cases: Sequence, rate: float = 0.3):
        return self.choice(
            self.choice(edge_cases) if self.random() < rate else typical_values
        )

    def with_copies(
        self, row_factory: Callable[[int], tuple], count: int
    ) -> list[tuple]:
        rows = [row_factory(i) for i in range(count)]
        return rows + self.choices(rows, k=count // 6)

    def sale_id(self, index: int) -> str | None:
        return self.pick([f"T{index}"], ["T1", "T2", "t3", "T" * 16, None], rate=0.15)

    def place(self) -> tuple:
        return self.choice(["Hill", "Bay", None]), self.choice(["North", "", None])

    def staged_store(self, index: int) -> tuple:
        key = (
            STORE_IDS[index]
            if index < len(STORE_IDS)
            else self.choice(["S0", *EDGE_CASE_IDS])
        )
        return key, self.pick(NAMES, EDGE_CASE_NAMES, MISSING_VALUES), *self.place()

    def raw_store(self, index: int) -> tuple:
        return *self.staged_store(index)[:3], self.pick(
            ["North"], LINE_BREAKS, MISSING_VALUES, rate=0.7
        )

    def raw_product(self, _: int) -> tuple:
        return (
            self.pick(PRODUCT_IDS, EDGE_CASE_IDS, MISSING_VALUES, rate=0.15),
            self.pick(
                NAMES,
                EDGE_CASE_NAMES,
                EDGE_CASE_NAMES,
                LINE_BREAKS,
                MISSING_VALUES,
                rate=0.6,
            ),
            self.pick(LABELS, EDGE_CASE_LABELS, MISSING_VALUES),
            *(self.pick(NUMBERS, EDGE_CASE_NUMBERS, MISSING_VALUES) for _ in range(3)),
            self.pick(NAMES, EDGE_CASE_NAMES, MISSING_VALUES),
        )

    def raw_sale(self, index: int) -> tuple:
        return (
            self.sale_id(index),
            self.pick(DATES, EDGE_CASE_DATES, MISSING_VALUES),
            self.pick(STORE_IDS, EDGE_CASE_IDS, rate=0.1),
            self.pick(PRODUCT_IDS, EDGE_CASE_IDS, rate=0.1),
            *(
                self.pick(
                    NUMBERS,
                    EDGE_CASE_NUMBERS,
                    EDGE_CASE_NUMBERS,
                    MISSING_VALUES,
                    rate=0.4,
                )
                for _ in range(2)
            ),
            *(self.pick(LABELS, EDGE_CASE_LABELS, MISSING_VALUES) for _ in range(3)),
        )

    def staged_product(self, _: int) -> tuple:
        return (
            self.pick(PRODUCT_IDS, EDGE_CASE_IDS, rate=0.15),
            self.pick(NAMES, EDGE_CASE_NAMES, MISSING_VALUES),
            self.pick(["Drinks", "Food", "food"], [None, "", "😀", "ﬀ"]),
            self.pick([3, 10, 15, 20, 40], EDGE_CASE_UNITS),
            self.pick([10], EDGE_CASE_UNITS),
            self.pick(PRICES, EDGE_CASE_PRICES),
            self.pick(NAMES, EDGE_CASE_NAMES, MISSING_VALUES),
        )

    def staged_sale(self, index: int) -> tuple:
        units = self.pick(UNITS, EDGE_CASE_UNITS, rate=0.15)
        return (
            self.sale_id(index),
            self.pick(DAYS, EDGE_CASE_DAYS, [None], rate=0.1),
            self.pick(STORE_IDS, EDGE_CASE_IDS, rate=0.1),
            self.pick(PRODUCT_IDS, EDGE_CASE_IDS, rate=0.1),
            units,
            self.pick(PRICES, EDGE_CASE_PRICES, rate=0.2),
            *(
                self.pick(LABELS[:3], EDGE_CASE_LABELS[-2:], [None, ""], rate=0.2)
                for _ in range(3)
            ),
            self.pick([(units or 0) < 0], [True, False, None]),
        )

    def fact(self, index: int) -> tuple:
        return (
            f"T{index}",
            self.pick(DAYS, EDGE_CASE_DAYS, rate=0.05),
            self.pick(STORE_IDS[1:], ["S1"], rate=0.4),
            self.pick(PRODUCT_IDS[3:], ["P5"], rate=0.4),
            *self.staged_sale(index)[4:],
        )

    def line(self, fields: Sequence[str | None], damage: float = 0.15) -> str:
        values = [" ".join((field or "").splitlines()) for field in fields]
        line = ",".join(
            (
                '"' + value.replace('"', '""') + '"'
                if "," in value or value.startswith('"') or self.random() < 0.1
                else value
            )
            for value in values
        )
        empty_row = "," * (len(fields) - 1)
        malformed_lines = [
            "",
            " ",
            empty_row,
            f"{line},",
            line[:12],
            f'"{line}',
            f'"a"b{line}',
            f'{line}"',
        ]
        return self.pick([line], malformed_lines, rate=damage)

    def export_lines(self) -> list[tuple]:
        headers = [field.header for field in SALES.raw_fields]
        lines = []
        for file_id in range(24):
            column_order = self.sample(range(9), 9) if file_id % 3 == 0 else range(9)
            columns = [headers[i] for i in column_order]
            invalid_headers = {
                1: columns[:-1],
                2: ["txn_date", *columns[1:]],
                4: [*columns, "date"],
                5: [],
            }
            sales = (
                self.raw_sale(self.randrange(200))
                for _ in range(0 if file_id == 7 else 25)
            )
            csv_lines = [
                self.line(invalid_headers.get(file_id, columns), damage=0),
                *(self.line([row[i] for i in column_order]) for row in sales),
            ]
            received_at = dt.datetime(
                2026, 3, self.choice([4, 11, 12]), self.choice([0, 23])
            )
            first_line_no = 2 if file_id == 8 else 1
            lines += [
                (file_id, line_no, received_at, text)
                for line_no, text in enumerate(csv_lines, first_line_no)
            ]
        return lines

    def load_lines(self) -> list[tuple]:
        def make_cleaned_sale(index: int) -> tuple:
            key, sale_date, *rest = self.raw_sale(index)
            flag = self.pick(["0", "1"], ["", "True", "1.0", " 0"], rate=0.2)
            return key, self.pick(DATES[:2], [sale_date]), *rest, flag

        row_factories = dict(
            zip(ENTITIES, (self.raw_store, self.raw_product, make_cleaned_sale))
        )
        lines = []
        for file_id, entity in enumerate([*ENTITIES, *ENTITIES, SALES, SALES]):
            for line_no in range(1, 60):
                target_table = self.pick(
                    [entity.staging_table], ["STG_SALES", ""], rate=0.03
                )
                lines.append(
                    (
                        file_id,
                        line_no,
                        target_table,
                        self.line(row_factories[entity](line_no)),
                    )
                )
        return lines
