"""Shared test data: a small synthetic migration with hand-computed expected results."""

from __future__ import annotations

from decimal import Decimal

from tests.support import make_file_rows

JAN = 1577836800
FEB = 1580515200
ENDLESS = 2114380800

_JAN_TO_FEB = "2020-01-01T00:00:00Z|2020-02-01T00:00:00Z"
_JAN_ONWARD = "2020-01-01T00:00:00Z|2037-01-01T00:00:00Z"

BALANCE_EXTRACT = (
    "ID|APPLY|EXPIRE|ACCOUNT|AMOUNT0|AMOUNT1|TYPE|HOME|FLAGS",
    f"1|{_JAN_ONWARD}|100|10050|7|2000|1|000000000000000",
    f"2|{_JAN_TO_FEB}|100|7|-12345|2500|1|010000000000000",
    f"3|{_JAN_TO_FEB}|100|50000|0|2200|1|000000000000000",
    f"4|{_JAN_TO_FEB}|200|25000|0|2200|1|000000000000000",
    "5|2020-01-01T00:00:00Z||200|125|0|5002|1|000000000000000",
    f"6|{_JAN_TO_FEB}|200|3|4|5001|1|110000000000000",
    f"7|{_JAN_TO_FEB}|100|1|1|6001|1|000000000000000",
    f"8|{_JAN_TO_FEB}|100|1|1|9999|1|000000000000000",
    f"9|{_JAN_TO_FEB}|400|1|1|2000|1|000000000000000",
    f"10|{_JAN_TO_FEB}|100|oops|1|2000|1|000000000000000",
)

ACCUMULATOR_EXTRACT = (
    "SUBSCRIBER|CODE|APPLY|EXPIRE|AMOUNT|PREVIOUS|FLAGS|HOME",
    f"500|1|{_JAN_TO_FEB}|12.5|0|000000000000000|1",
    f"500|1|{_JAN_TO_FEB}|3|99|010000000000000|1",
    f"500|2|{_JAN_ONWARD}|8|0|000000000000000|1",
    f"500|3|{_JAN_TO_FEB}|6|0|000000000000000|1",
    f"500|4|{_JAN_TO_FEB}|1|0|000000000000000|1",
    f"500|3|{_JAN_TO_FEB}|7|null|000000000000000|1",
)

LOOKUPS = {
    "resource_map": [
        (2000, "balance", 764, 2, None),
        (2200, "balance", 765, 2, None),
        (2500, "balance", 764, 4, None),
        (5001, "balance", 1000001, 0, None),
        (5002, "balance", 20000001, -1, None),
        (6001, "balance", 999, 0, None),
        (1, "accumulator", 1000002, None, "Master"),
        (2, "accumulator", 20000002, None, None),
        (3, "accumulator", 20000000, None, "Master"),
        (3, "accumulator", 1000003, None, "Other"),
        (4, "accumulator", 1000004, None, "master"),
    ],
    "catalog_entries": [
        *(
            (resource_id, "resource", None)
            for resource_id in (764, 765, 840, 1000001, 20000001)
        ),
        (11, "deal", "Gold"),
        (12, "deal", "Silver"),
        (1, "package", "Gold"),
        (2, "package", "Silver"),
    ],
    "balance_owners": [
        ("100", "account", 9001),
        ("0200", "account", 9002),
        ("abc", "account", 9003),
        ("400", "account", 9999),
        ("500", "service", 9101),
    ],
    "balance_groups": [(9001, 1, 1), (9002, 2, 1), (9003, 3, 0), (9101, 1, 1)],
    "purchases": [
        (1, 11, 1),
        (1, 11, 1),
        (1, 12, 1),
        (2, 11, 1),
        (2, 12, 3),
        (3, 11, 1),
    ],
    "credit_limits": [
        (1000002, 1, -100, 500, 0, "50"),
        (1000002, 2, None, 10, 0, None),
        (20000002, 1, -5, 70, 0, "9"),
    ],
    "credit_profiles": [(5, 201, -100, 500, 0, "|50"), (6, 201, None, None, 0, "|")],
}

EXTRACTS = [
    *make_file_rows("balance", "extract", 1, *BALANCE_EXTRACT),
    *make_file_rows("accumulator", "extract", 1, *ACCUMULATOR_EXTRACT),
]

# Each tuple follows the six-field layout of a sub-balance chunk line.
PREPARED_BALANCES = [
    (9001, 1, 764, Decimal("-1.01"), JAN, ENDLESS),
    (9001, 2, 764, Decimal("1.2345"), JAN, FEB),
    (9001, 1, 765, -5, JAN, FEB),
    (9002, 1, 765, Decimal("-2.5"), JAN, FEB),
    (9002, 1, 20000001, -130, JAN, None),
    (9002, 1, 1000001, None, JAN, FEB),
]

PREPARED_ACCUMULATORS = [
    (9101, 2, 1000002, Decimal("12.5"), JAN, FEB),
    (9101, 1, 1000002, 3, JAN, FEB),
    (9101, 1, 20000002, 8, JAN, ENDLESS),
    (9101, 1, 20000000, 6, JAN, FEB),
]

LOADED_BALANCES = [
    (9001, 1, 764, Decimal("-1.01"), JAN, 0, 0),
    (9001, 2, 764, Decimal("1.2345"), JAN, FEB, 0),
    (9001, 1000, 764, -5, JAN, FEB, 1),
    (9002, 1000, 764, Decimal("-2.5"), JAN, FEB, 1),
    (9002, 1, 20000001, -130, JAN, None, 0),
    (9002, 1, 1000001, None, JAN, FEB, 0),
]
