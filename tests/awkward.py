"""Synthetic shop tables covering the edge cases that the declared schemas allow.

The data has nulls in every nullable column, IDs that differ only in case or whitespace, invalid and extreme
timestamps, tied versions, duplicates, and skew: one order, product and customer each get a third of the rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

from tallyhouse.tables import (
    BASE_TABLES,
    FEEDS,
    ITEMS,
    LOAD_RUNS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PROFILE_DOCUMENTS,
    TRANSLATION,
    TableSpec,
    bigint,
    text,
    timestamp,
)
from tests.support import write_parquet

# A user-defined table that the library does not declare.
CUSTOM_ORDERS = TableSpec(
    "orders", (bigint("o_custkey"), text("o_orderpriority"), timestamp("o_orderdate"))
)

INVALID_TIMESTAMPS = [
    "0000-00-00 00:00:00",
    "0000-01-01",
    "2017-02-29",
    "2017-03-01 24:00:00",
    "2017-03-01 23:59:60",
    "2017-03-01T10:00:00",
    "2017-03-01 10:00:00.5",
    "2017-03-01 10:00:00Z",
    "2017-11-24 10:00",
    " 2017-11-24",
    "2017-11-24 ",
    "2017-11-24\n",
    "2017-3-1",
    "2017",
    "٢٠١٧-٠٣-٠١",
    "31/01/2018 10:15",
    "today",
]

_PURCHASE_TIMESTAMPS = [
    "2016-02-29 12:00:00",
    "2016-12-31 23:59:59",
    "2017-01-01",
    "2017-01-31 23:59:59",
    "2017-02-01 00:00:00",
    "2017-10-15 00:00:00",
    "2017-10-15 00:30:00",
    "2017-11-24",
    "2017-11-24 23:59:59",
    "2017-11-25 00:00:00",
    "2018-01-15 08:00:00",
    "2018-04-30 23:59:59",
    "2018-05-01",
    "2018-07-04 09:00:00",
    "2018-09-02 23:59:59",
    "2018-09-03 00:00:00",
    "2018-09-09 00:00:00",
]
_CATEGORIES = {
    "casa": "home",
    "lar": "home",
    "Casa": "Home",
    "casa ": "home ",
    "mudo": None,
    "": "",
    "é": "￮",
}
_CATEGORIES |= {"riso": "😀", "it's": "a\\b"}
_STATUSES = ["delivered"] * 9 + [
    "Delivered",
    "delivered ",
    "shipped",
    "canceled",
    "unavailable",
    "",
    None,
]
_AMOUNTS = [None, 0, -5, 0.01, 10, 10, 19.99, 99.99, 100, 250.5, 300]
_ORDER_IDS = [f"o{n}" for n in range(70)] + ["", "O1", "o1 ", "😀", "￮", "o'2"]
_PRODUCT_IDS = [f"p{n}" for n in range(24)] + ["", "P1", "p1 ", "😀", "￮"]
_WIDE_TEXT = ' say "hi",\r\nthen\\" \n\r' + "😀" * 40 + "\\"


def write_shop_tables(output_dir: Path, seed: int | None) -> str:
    """Write all tables to `output_dir` as Parquet. The tables are empty if `seed` is None."""
    tables = {} if seed is None else _RowGenerator(seed).tables()
    for spec in (
        *BASE_TABLES,
        *FEEDS.values(),
        PROFILE_DOCUMENTS,
        LOAD_RUNS,
        CUSTOM_ORDERS,
    ):
        write_parquet(output_dir / f"{spec.name}.parquet", spec, tables.get(spec, []))
    return str(output_dir)


class _RowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[TableSpec, list]:
        row_factories = {
            ORDERS: self.order,
            ITEMS: self.item,
            PAYMENTS: self.payment,
            PRODUCTS: self.product,
        }
        sample_sizes = {ORDERS: 150, ITEMS: 330, PAYMENTS: 170, PRODUCTS: 80}
        tables = {
            TRANSLATION: list(_CATEGORIES.items()),
            PROFILE_DOCUMENTS: self.documents(),
            LOAD_RUNS: self.runs(),
        }
        for spec, make_row in row_factories.items():
            tables[spec] = _deduplicate_by_key(
                spec, [make_row() for _ in range(sample_sizes[spec])]
            )
            tables[FEEDS[spec]] = self.changes(
                spec, [[make_row() for _ in range(30)] for _ in range(6)]
            )
        return tables | {CUSTOM_ORDERS: self.own_orders()}

    def hot(self, values: list) -> object:
        return values[0] if self.random.random() < 1 / 3 else self.pick(values)

    def time(self, *extremes: str) -> str | None:
        return self.pick(
            [*_PURCHASE_TIMESTAMPS, *extremes, None, "", self.pick(INVALID_TIMESTAMPS)]
        )

    def moment(self) -> datetime:
        return datetime(2018, 9, 3) + timedelta(
            self.pick([0, 0, 3, 6, 9, 16, 30]), microseconds=self.pick([0, 0, 1])
        )

    def order(self) -> tuple:
        customer_id = self.hot(
            [*(f"c{n}" for n in range(12)), None, "", "C1", _WIDE_TEXT]
        )
        fulfillment_times = [
            self.time("0001-01-01", "1582-10-10 10:00:00", "9999-12-31 23:59:59")
            for _ in range(4)
        ]
        return (
            self.hot(_ORDER_IDS),
            customer_id,
            self.pick(_STATUSES),
            self.time(),
            *fulfillment_times,
        )

    def item(self) -> tuple:
        key = (
            self.hot(_ORDER_IDS),
            self.random.randint(1, 9),
            self.hot(_PRODUCT_IDS),
            self.hot(["s1", "s2", "S1", ""]),
        )
        timestamps = [
            self.pick(
                [None, datetime(2017, 10, 15, 0, 30), self.moment(), self.moment()]
            )
            for _ in range(2)
        ]
        return *key, self.time(), self.pick(_AMOUNTS), self.pick(_AMOUNTS), *timestamps

    def payment(self) -> tuple:
        payment_type = self.hot(
            ["credit_card", "voucher", "Voucher", "", None, _WIDE_TEXT]
        )
        key = self.hot(_ORDER_IDS), self.random.randint(0, 20)
        return *key, payment_type, self.pick([None, 0, 1, 3, 8]), self.pick(_AMOUNTS)

    def product(self) -> tuple:
        measurements = [
            self.pick([None, -1, 0, 3, 40, 500, 2**31 - 1]) for _ in range(7)
        ]
        return (
            self.hot(_PRODUCT_IDS),
            self.hot([*_CATEGORIES, None, "unlisted"]),
            *measurements,
        )

    def changes(self, spec: TableSpec, batches: list[list[tuple]]) -> list[tuple]:
        """Build a change feed: batch 2 has conflicting versions, 4 null keys and 5 duplicates. The rest are valid."""
        rows = []
        for batch_no, batch in enumerate(batches, 1):
            batch = batch if batch_no == 2 else _deduplicate_by_key(spec, batch)
            if batch_no == 4:
                batch += [(None, *row[1:]) for row in batch[:2]]
            for row in batch:
                rows.append((len(rows), batch_no, self.moment(), *row))
            if batch_no == 5:
                rows += [rows[-1]] * 60
        self.random.shuffle(rows)
        return rows

    def documents(self) -> list[tuple]:
        payloads = [
            None,
            "",
            "{}",
            "[]",
            '{"age": "old"}',
            '{"age": 7',
            '{"children": [], "address": {}}',
        ]
        return list(
            enumerate(
                [
                    *payloads,
                    '{"children": [null, "\\u00e9\\n"], "phone_numbers": [null, {}]}',
                ]
                * 2
            )
        )

    def own_orders(self) -> list[tuple]:
        timestamps = [
            None,
            "1995-03-01",
            "1999-12-31 23:59:59.999999",
            "2000-01-01",
            "2017-10-15 00:30:00",
        ]
        priorities = ["HIGH", "high", "HIGH ", "", None]
        return [
            (self.hot([*range(8), None]), self.pick(priorities), self.pick(timestamps))
            for _ in range(90)
        ]

    def runs(self) -> list[tuple]:
        dates = [
            "2017-01-01",
            "2017-01-31",
            "2017-11-24",
            "2017-11-25",
            "2017-1-1",
            "2017-02-01 ",
            "2016-12-31",
            None,
        ]
        return [
            (
                n,
                self.pick(dates),
                self.pick(["success", "success", "Success", "failure"]),
            )
            for n in range(20)
        ]


def _deduplicate_by_key(spec: TableSpec, rows: list[tuple]) -> list[tuple]:
    return list({row[: len(spec.key)]: row for row in rows}.values())
