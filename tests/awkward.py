"""Small test tables sampled from few values, so ties, boundary values and odd formats are common.

All data is synthetic, including the deliberately malformed payloads and strings.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderlake.schema import CATEGORIES, NUMERIC_TYPES, ORDER_FIELDS

TEXT = pa.string()
WHOLE = pa.int64()
REAL = pa.float64()
INSTANT = pa.timestamp("us", "UTC")
RAW_FIELD_TYPES = dict.fromkeys(ORDER_FIELDS, TEXT)
DECODED_FIELD_TYPES = RAW_FIELD_TYPES | {
    "quantity": WHOLE,
    "unit_price": REAL,
    "amount": REAL,
}
PARTITION = dict.fromkeys(("year", "month", "day"), pa.int32())

SCHEMAS = {
    "order_events": DECODED_FIELD_TYPES | {"arrived_at": INSTANT},
    "delivery_records": {"record_id": WHOLE, "arrived_at": INSTANT, "payload": TEXT},
    "order_batches": {"batch_id": WHOLE} | RAW_FIELD_TYPES | {"arrived_at": INSTANT},
    "curated_orders": DECODED_FIELD_TYPES
    | {"event_time": INSTANT, "quantity": pa.int32()}
    | PARTITION,
    "lake_objects": {
        "object_key": TEXT,
        "lake_zone": TEXT,
        "size_bytes": WHOLE,
        "created_at": INSTANT,
    },
    "catalog_partitions": {
        "table_name": TEXT,
        **PARTITION,
        "folder": TEXT,
        "registered_at": INSTANT,
    },
    "quality_rules": {
        "rule_id": WHOLE,
        **dict.fromkeys(("ruleset", "rule_kind", "column_name", "comparison"), TEXT),
        "threshold": REAL,
        "allowed_values": pa.list_(TEXT),
    },
    "access_grants": {
        "grant_id": WHOLE,
        "grantee": TEXT,
        "permission": TEXT,
        "excluded_columns": pa.list_(TEXT),
        "countries": pa.list_(TEXT),
    },
}

TICK = timedelta(microseconds=1)
DAYS = [(5, 25), (6, 1), (6, 22), (6, 25), (6, 26), (6, 29), (7, 10), (8, 30)]
MIDNIGHTS = [datetime(2026, month, day, tzinfo=UTC) for month, day in DAYS]
TIME_OFFSETS = [
    timedelta(seconds=seconds) for seconds in (0, 0, 300, 600, 1200, 3600, 43200)
]
DELAYS = [
    timedelta(seconds=seconds)
    for seconds in (0, 60, 3600, 86400, 172800, -7200, -3456000)
]

MALFORMED_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2026",
    "2026-06-25T10:00",
    "2026-02-30",
    "2026-06-25T24:00:00",
    "2026-06-25T10:00:00 UTC",
    "2026-06-25Z",
    "\t2026-06-25",
    "2026-6-5",
    "0000-01-01",
]
MALFORMED_NUMBERS = [
    "",
    "NaN",
    "Infinity",
    "1e999",
    "$5",
    "12,50",
    "1d",
    "0x10",
    "\t3",
    "3000000000",
]
MALFORMED_PAYLOAD_TEMPLATES = [
    "",
    "  ",
    "null",
    "7",
    '"text"',
    "[]",
    "[{0}]",
    "[{0}, {0}]",
    "[{0}, 1]",
    "{0}{0}",
    " {0} \t{0} ",
    "{0},{0}",
    "{0}]",
    "{0} x",
    "{0:.25}",
    "{0}{0:.9}",
    "{{'order_id': 'quoted'}}",
    '{{"amount": NaN}}',
    '{{"amount": 01}}',
    '{{"amount": 1,}}',
    "\ufeff{0}",
]
EXTRA_FIELDS = {
    "channel": ["web", "", None],
    "Channel": ["shouted"],
    "coupon_code": ["SAVE-5", 17, None],
    "discount": [2, 2.5, "3", "none"],
    "note": ['} {"order_id": "inside text"}', "größer ☃"],
    "a.b c": [1, ""],
    "serial": [1, 10**23],
    "weight": [1, 5.0],
    "day": [True, False],
    "shipping": [{"days": 1}, {"Days": "two"}, {}],
    "tags": [[], ["gift"]],
    "referrer": [None],
}


class EdgeCaseRowGenerator(random.Random):
    """Generates random rows for each table. With ``faulty``, values may be null or invalid."""

    def __init__(self, seed: int, rows: int, faulty: bool):
        super().__init__(seed)
        self.rows, self.faulty = rows, faulty

    def value(self, valid: list, invalid: list = ()):
        return self.choice(
            [None, *invalid] if self.faulty and self.random() < 0.08 else valid
        )

    def moment(self) -> datetime:
        return (
            self.choice(MIDNIGHTS)
            + self.choice(TIME_OFFSETS)
            + TICK * self.choice([-1, 0, 0, 1])
        )

    def order(self) -> dict:
        quantity = self.value([1, 3], [0, -1])
        price = self.value([0.1, 0.335, 19.99], [0.0, -4.0])
        total = round((quantity or 1) * abs(price or 1), 3)
        regular_id = f"order-{self.randrange(self.rows // 2)}"
        return {
            "order_id": self.choice(["", "ORDER-1", "é", *[regular_id] * 20]),
            "event_time": self.moment(),
            "customer_id": self.choice(
                ["guest", "guest", "", None, f"c{self.randrange(12)}"]
            ),
            "category": self.value(
                [*CATEGORIES[:3], " Books ", "HOME"], ["UNKNOWN", "\tbooks"]
            ),
            "quantity": quantity,
            "unit_price": price,
            "amount": self.value([total, total, total + 1, 0.0, 0.005], [-total, -0.0]),
            "currency": self.choice(["USD", "USD", None]),
            "country": self.choice(["US", "US", "FR", "us", "", None]),
            "payment_method": self.choice(["card", "cartão 🂡", None]),
        }

    def spelled(self, timestamp: datetime) -> str | None:
        offset_tz = timezone(timedelta(minutes=self.choice([-180, 330])))
        naive = timestamp.replace(tzinfo=None)
        variants = [
            timestamp.isoformat(),
            timestamp.astimezone(offset_tz).isoformat(),
            f" {naive} ",
            f"{naive.isoformat(timespec='microseconds')}999Z",
            naive.isoformat().removesuffix("T00:00:00"),
        ]
        return self.choice(MALFORMED_TIMESTAMPS if self.random() < 0.1 else variants)

    def versions(self) -> list[dict]:
        """Generate orders, many of which duplicate an earlier one or differ in a single field."""
        orders = []
        for _ in range(self.rows):
            order = self.order()
            if orders and self.random() < 0.35:
                changed_fields = self.choice([[], [self.choice(ORDER_FIELDS)]])
                order = self.choice(orders) | {
                    name: order[name] for name in changed_fields
                }
            orders.append(order)
        return orders

    def arrival(self, timestamp: datetime) -> datetime:
        return timestamp + self.choice(DELAYS) + TICK * self.choice([0, 0, 1])

    def order_events(self) -> list[dict]:
        return [
            order
            | {
                "order_id": None if self.random() < 0.04 else order["order_id"],
                "event_time": self.spelled(order["event_time"]),
                "quantity": self.value([order["quantity"]], [2**31]),
                "arrived_at": self.arrival(order["event_time"]),
            }
            for order in self.versions()
        ]

    def number_text(self, name: str, number: float | None) -> str | None:
        templates = [
            "{}",
            " {} ",
            "{}e0",
            *(["{}.7", "{}.0"] if name == "quantity" else []),
        ]
        text = None if number is None else self.choice(templates).format(number)
        return self.value([text], MALFORMED_NUMBERS)

    def order_batches(self) -> list[dict]:
        return [
            event
            | {name: self.number_text(name, event[name]) for name in NUMERIC_TYPES}
            | {"batch_id": self.choice([0, self.randrange(self.rows // 3)])}
            for event in self.order_events()
        ]

    def payload(self, event: dict) -> str:
        fields = {name: event[name] for name in ORDER_FIELDS}
        for name in self.sample([*NUMERIC_TYPES], 1):
            fields[name] = self.number_text(name, event[name])
        for name in self.sample([*EXTRA_FIELDS], 2):
            fields[name] = self.choice(EXTRA_FIELDS[name])
        keys = [
            name for name in fields if fields[name] is not None or self.random() < 0.5
        ]
        self.shuffle(keys)
        ensure_ascii = self.random() < 0.5
        text = json.dumps(
            {name: fields[name] for name in keys}, ensure_ascii=ensure_ascii
        )
        text = text.replace('"country"', self.choice(['"country"', r'"c\u006funtry" ']))
        templates = (
            MALFORMED_PAYLOAD_TEMPLATES
            if self.random() < 0.2
            else ["{0}"] * 9 + ["\t{0} ", "{{}}"]
        )
        return self.choice(templates).format(text)

    def delivery_records(self) -> list[dict]:
        records = []
        for event, record_id in zip(
            self.order_events(), self.sample(range(self.rows), self.rows)
        ):
            record = {"arrived_at": event["arrived_at"], "payload": self.payload(event)}
            if records and self.random() < 0.3:
                redelivered = self.choice(records)
                record = redelivered | {
                    "arrived_at": self.arrival(redelivered["arrived_at"])
                }
            records.append(record | {"record_id": record_id})
        return records

    def curated_orders(self) -> list[dict]:
        return [
            order
            | {column: getattr(order["event_time"], column) for column in PARTITION}
            for order in self.versions()
        ]

    def lake_objects(self) -> list[dict]:
        prefixes = [
            "raw/events/",
            "curated/",
            "curated/_temporary/",
            "raw/errors/",
            "/",
            "",
        ]
        partitions = [
            "year=2026/month=3/day={}/",
            "year=2026/month=03/day=0{}/",
            "year=null/",
            "",
        ]
        names = [
            "part-{}",
            "part-{}",
            ".part-{}.crc",
            "_log-{}",
            "deeper/ü {}",
            "folder-{}/",
        ]
        ages = [timedelta(days=days) for days in (-1, 0, 6, 7, 29, 30, 89, 90)]
        return [
            {
                "object_key": self.choice(prefixes)
                + self.choice(partitions).format(self.randint(1, 6))
                + self.choice(names).format(i),
                "lake_zone": self.choice(["raw", "curated", "results", "logs", "RAW"]),
                "size_bytes": self.choice([0, 2**20 - 1, 2**20, 2**27, 2**27 + 1]),
                "created_at": datetime(2026, 10, 1, tzinfo=UTC)
                - self.choice(ages)
                - TICK * self.randint(0, 1),
            }
            for i in range(self.rows)
        ]

    def catalog_partitions(self) -> list[dict]:
        path_templates = {
            "raw": "raw/events/year=2026/month=03/day=0{}",
            "curated": "curated/year=2026/month=3/day={}",
        }
        return [
            {"table_name": table, "year": 2026, "month": 3, "day": day}
            | {"folder": template.format(day) + "/" * self.randint(0, 2)}
            for table, template in path_templates.items()
            for day in range(3, min(self.rows, 9))
        ]

    def quality_rules(self) -> list[dict]:
        kinds = [
            "complete",
            "unique",
            "bound",
            "bound",
            "in_set",
            "in_set",
            "row_count",
            "Bound",
        ]
        columns = [
            "amount",
            "quantity",
            "day",
            "country",
            "category",
            "event_time",
            "Amount",
            None,
        ]
        return [
            {
                "rule_id": rule_id,
                "ruleset": self.choice(["finance", "draft"]),
                "rule_kind": self.choice(kinds),
                "column_name": self.choice(columns),
                "comparison": self.choice(["<", "<=", "=", ">=", ">", "!=", None]),
                "threshold": self.choice([0.0, 1.0, 2.5, float(self.rows), None]),
                "allowed_values": self.choice(
                    [["US", "books", ""], ["US", None], [], None]
                ),
            }
            for rule_id in range(self.rows // 5)
        ]

    def access_grants(self) -> list[dict]:
        exclusions = [None, [], ["amount"], ["amount", "quantity", None]]
        exclusions += [["amount", "unit_price", "Country"]]
        return [
            {
                "grant_id": grant_id,
                "grantee": f"role-{self.randrange(8)}",
                "permission": self.choice(
                    ["SELECT", "SELECT", "SELECT", "DESCRIBE", "select"]
                ),
                "excluded_columns": self.choice(exclusions),
                "countries": self.choice([None, [], ["US"], ["US", "FR"], ["", None]]),
            }
            for grant_id in range(self.rows // 20)
        ]


def write_edge_case_tables(output_dir: Path, seed: int, rows: int, faulty: bool) -> str:
    """Write every table to ``output_dir`` as Parquet and return the directory path."""
    generator = EdgeCaseRowGenerator(seed, rows, faulty)
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(getattr(generator, name)(), pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
