"""Small synthetic input tables with frequent key collisions and dirty data.

Keys are drawn from small ranges and skewed so that one hot key covers about a third of the rows.
Values target the boundaries of the business rules, and many lines are deliberately malformed.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

MAX_BIGINT = 2**63 - 1

RESOURCES = [764, 765, 840, 1, 1000001, 20000000, 20000001, -15]
BALANCE_TYPES = [2000, 2200, 2500, 2504, 2513, 5001, 5002, 6001, 8180, 9999]
COUNTER_CODES = [1, 2, 3, 4, 5, 6, 2000]
NAMES = ["Gold", "gold", "Gold ", "Silver", "Caf\u00e9", "Cafe\u0301", ""]
AMOUNTS = [
    "0",
    "10050",
    "-12345",
    "5",
    "-0.5",
    "149.9999",
    "15000",
    "99999999999999999999.9999",
]
BALANCES = [
    "0",
    "1.5",
    "-0.00000001",
    "9999.99999999",
    "-10000",
    "25000",
    "-799999999999999.99",
]
EPOCHS = [
    0,
    -5,
    1704067200,
    1704067201,
    1719792000,
    1719792001,
    1735603200,
    2114380800,
    MAX_BIGINT,
]
VALID_TIMESTAMPS = [
    "2024-03-10T02:30:00Z",
    "2024-03-01T00:00:00Z",
    "2024-02-29T23:59:59Z",
    "2024-03-01 00:00:00",
    "2024-01-3100:00:00",
    "2037-01-01T00:00:00Z",
    "2037-01-01T00:00:01Z",
    "0001-01-01T00:00:00Z",
    "1582-10-10T12:00:00Z",
    "1969-12-31T23:59:59Z",
    "9999-12-31T23:59:59Z",
    "Z20T24-05-01 T06:00:00ZZ",
]
INVALID_TIMESTAMPS = [
    "2023-02-29T00:00:00Z",
    "2024-04-31T00:00:00Z",
    "1900-02-29T00:00:00Z",
    "0000-01-01T00:00:00Z",
    "2024-03-01T24:00:00Z",
    "2024-03-01T23:59:60Z",
    "2024-03-01T08:00:00.5Z",
    "2024-03-01T08:00:00 Z",
    "2024-3-1T08:00:00Z",
    "2024-03-01",
    "TZ",
    "null",
]
EDGE_CASE_FIELDS = [
    *("", "", " ", "NULL", " null", "x", "7.0", "1e3", "1,5", "\t7", "7\r", '"7"'),
    *(
        "+",
        ".",
        "5.",
        "-.5",
        "1.23456",
        "0.123456789",
        "７",
        "1 2",
        "0" * 30 + "7",
        "1" * 21,
    ),
    *(str(MAX_BIGINT + 1), str(-MAX_BIGINT - 2), "10000000000000", "110000000000000"),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table. The output is deterministic for a given seed."""
    rng = _RandomDataGenerator(seed)
    tables = {
        "balance_feed": [rng.balance() for _ in range(400)],
        "accumulator_feed": [rng.accumulator() for _ in range(400)],
        "balance_owners": [rng.owner() for _ in range(50)],
        "balance_headers": [rng.header() for _ in range(100)],
        "sub_balances": [rng.sub_balance() for _ in range(300)],
        "purchases": [rng.purchase() for _ in range(60)],
        "resource_map": [rng.mapping() for _ in range(30)],
        "catalog_entries": rng.catalog(),
        "credit_limits": [
            (rng.resource(), rng.key(5), *rng.settings("")) for _ in range(80)
        ],
    }
    with_dupes = {
        name: rows + rng.sample(rows, len(rows) // 8) for name, rows in tables.items()
    }
    return with_dupes | {
        "file_lines": rng.file_lines(),
        "balance_groups": [rng.group(group_id) for group_id in range(24)],
        "credit_profiles": [
            (2 * i + 1, rng.key(1), *rng.settings("|")) for i in range(40)
        ],
    }


class _RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.07 else value

    def skewed(self, values):
        return self.maybe(values[0] if self.random() < 0.33 else self.choice(values))

    def key(self, cardinality):
        return self.skewed(range(1, cardinality + 1))

    def resource(self):
        return self.skewed(RESOURCES)

    def amount(self):
        typical_amount = str(self.randint(1, 400))
        return self.maybe(
            Decimal(self.choice(AMOUNTS) if self.random() < 0.3 else typical_amount)
        )

    def time(self):
        return self.maybe(
            self.choice(
                INVALID_TIMESTAMPS + [""] if self.random() < 0.08 else VALID_TIMESTAMPS
            )
        )

    def delivery(self):
        shard = self.randint(1, 4)
        return shard, datetime(2024, 3, 8) + timedelta(
            days=self.choice([0, 0, 1, 2, 9, 9, 20])
        )

    def flag(self):
        return self.maybe(self.choice([0, 0, 0, 1, 1, 7]))

    def balance(self):
        key_fields = (self.key(30), self.time(), self.time(), self.key(14))
        values = (self.amount(), self.amount(), self.skewed(BALANCE_TYPES), self.key(2))
        return *key_fields, *values, self.flag(), self.maybe(0), *self.delivery()

    def accumulator(self):
        key_fields = (
            self.key(14),
            self.skewed(COUNTER_CODES),
            self.time(),
            self.time(),
        )
        values = (self.amount(), self.amount(), self.flag(), self.key(2))
        return *key_fields, *values, None, *self.delivery()

    def owner(self):
        key = self.randint(1, 12)
        key_variants = [f"{key}"] * 6 + [
            f"00{key}",
            f" {key} ",
            f"+{key}",
            f"{key}.0",
            f"{key}\n",
        ]
        owner_type = self.choice(["account", "service"])
        return (
            self.maybe(self.choice(key_variants)),
            owner_type,
            self.maybe(self.randint(1, 28)),
        )

    def group(self, group_id):
        return group_id, self.key(20), self.maybe(self.choice([0, 1, 1, 2]))

    def header(self):
        return (
            self.key(26),
            self.resource(),
            self.maybe(self.choice([0, 0, 0, 2, 3, 4, 9, 77])),
        )

    def sub_balance(self):
        key = (self.key(26), self.skewed([1, 2, 3, 7, 1000, 1001, -4]), self.resource())
        validity = (self.maybe(self.choice(EPOCHS)), self.maybe(self.choice(EPOCHS)))
        return (
            *key,
            self.maybe(Decimal(self.choice(BALANCES))),
            *validity,
            self.skewed([0, 1]),
        )

    def purchase(self):
        return self.key(20), self.key(9), self.skewed([1, 1, 3])

    def mapping(self):
        feed, codes = self.choice(
            [("balance", BALANCE_TYPES), ("accumulator", COUNTER_CODES)]
        )
        rounding = self.maybe(self.choice([2, 2, 0, 4, 8, 12, -1, -3, -20, -40]))
        role = self.choice(["Master", "Master", None, "master", "Master "])
        return (
            self.maybe(self.choice(codes[:-1])),
            feed,
            self.resource(),
            rounding,
            role,
        )

    def catalog(self):
        resources = [
            (resource, "resource", None) for resource in RESOURCES[:-1] + [None]
        ]
        entry_keys = [
            (i, kind)
            for kind in ("deal", "package")
            for i in (1, 1, 2, 3, 4, 6, 7, None)
        ]
        return resources + [(i, kind, self.skewed(NAMES)) for i, kind in entry_keys]

    def settings(self, prefix):
        floor = self.choice([None, Decimal(0), Decimal("-99.99"), Decimal(-100)])
        fixed = self.choice([None, prefix, f"{prefix}50", f"{prefix}50", "50"])
        return (
            floor,
            self.choice([None, Decimal(10), Decimal(500)]),
            self.maybe(0),
            fixed,
        )

    def file_lines(self):
        rows = []
        for feed in ("balance", "accumulator"):
            for kind in ("extract", "valid_extract", "header_chunk", "sub_chunk"):
                for shard in self.sample(
                    range(1, 5), 2 if kind == "valid_extract" else 3
                ):
                    for name, n_lines in (("B", 40), ("a", 15), ("é", 1)):
                        path = f"{feed}/{kind}/{5 - shard}{name}"
                        lines = enumerate(
                            (self.line(feed, kind) for _ in range(n_lines)), 1
                        )
                        rows += [
                            (path, n, feed, kind, shard, text) for n, text in lines
                        ]
        self.shuffle(rows)
        return rows

    def line(self, feed, kind):
        if kind == "header_chunk":
            values = list(self.header()[:2])
        elif kind == "sub_chunk":
            values = list(self.sub_balance()[:6])
        else:
            values = list(
                self.balance()[:9] if feed == "balance" else self.accumulator()[:8]
            )
            flag_idx = -1 if feed == "balance" else -2
            values[flag_idx] = {0: "0" * 15, 1: "01" + "0" * 13}.get(
                values[flag_idx], values[flag_idx]
            )
        fields = [self.field(value) for value in values]
        text = "|".join(fields)
        malformed_lines = [
            "",
            "  ",
            "\t",
            text + "|",
            text[: len(text) // 2],
            text + "\r",
        ]
        if self.random() < 0.08:
            text = self.choice(malformed_lines)
        return text + self.choice(["", "", "\r"])

    def field(self, value):
        text = (
            ""
            if value is None
            else format(value, "f" if isinstance(value, Decimal) else "")
        )
        if self.random() < 0.05:
            return "null" if self.random() < 0.3 else self.choice(EDGE_CASE_FIELDS)
        return (
            self.choice([f" {text}  ", f"0{text}", f"+{text}"])
            if self.random() < 0.04
            else text
        )
