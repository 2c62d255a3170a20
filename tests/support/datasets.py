"""Builders for small test datasets. All people, emails and data errors are synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ordermill.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_STATUSES,
    ORDERS,
    TABLES,
    Table,
)
from ordermill.sources.dataset import LINE_SCHEMA, LINE_TABLES, UPLOAD_SCHEMA

DELIVERIES = [date(2024, month, 1) for month in range(6, 13)]

_SCHEMAS = {
    **{f"raw_{table.name}": table.feed_schema for table in TABLES},
    **{f"stored_{table.name}": table.schema for table in TABLES},
    **{f"legacy_{table.name}": table.schema for table in TABLES},
    **dict.fromkeys(LINE_TABLES.values(), LINE_SCHEMA),
    "uploaded_lines": UPLOAD_SCHEMA,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
}

# Missing, malformed and boundary values that a feed might contain, by column.
_MISSING = [None, "", "  "]
_EDGE_CASE_VALUES = {
    "customer_id": [None, -3, 2**62],
    "order_id": [None, -3, 2**62],
    "line_no": [None, 0],
    "email": [
        *_MISSING,
        "nobody",
        "a@b",
        "\u00a0P1@SHOP.test\t",
        "\x1fp2@shop.test",
        "é@shop.test",
    ],
    "full_name": [*_MISSING, 'Ann "Bo", Jr', "back\\slash", "\U0001f600", "\uff21"],
    "signup_date": [
        *_MISSING,
        "2023-02-30",
        "2024/01/05",
        " 2024-01-05T23:00:00-05:00 ",
        "soon",
    ],
    "country_code": [
        *_MISSING,
        "NA",
        "D",
        "DEU",
        "DE  ",
        " DE",
        "\U0001f600\U0001f600",
    ],
    "is_active": [*_MISSING, "N", " Yes ", "0", "perhaps"],
    "order_ts": [
        *_MISSING,
        "12:30:00",
        "2024-03-01T00:30:00+02:00",
        "2024/03/02",
        "2024-3-1",
    ],
    "status": [*_MISSING, "Placed", "placed ", "processing"],
    "total_amount": [
        *_MISSING,
        "1.005",
        "-0.005",
        "125e-2",
        "1,204.50",
        "9999999999.995",
        "NaN",
    ],
    "currency": [*_MISSING, "€", "EUR ", " EUR", "EURO", "\U0001f600" * 3],
    "sku": [*_MISSING, "s1", "A, B"],
    "quantity": [*_MISSING, "0", "-1", "2.0", "0.0", " +2 ", "2147483648", "three"],
    "unit_price": [*_MISSING, "0", "-0.001", "0.004", ".5", "7.", "1e12", "free"],
    "category": [*_MISSING, "toys", 'Vinyl 12"'],
}
_BROKEN_FILES = {
    (ORDERS, 2, 0),
    (CUSTOMERS, 4, 1),
    (ORDER_ITEMS, 4, 2),
    (ORDER_ITEMS, 5, 0),
}
_BROKEN_JSON = [
    '{"order_id": 1',
    "{'order_id': 1}",
    '{"a": 1}{"a": 2}',
    "[]",
    "504",
    "retrying",
]


def write_dataset(dataset_dir: Path, **tables: list[tuple]) -> str:
    """Write every dataset table as Parquet. Tables that are not provided are written empty."""
    for name, ddl in _SCHEMAS.items():
        columns = (column.split() for column in ddl.split(", "))
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), dataset_dir / f"{name}.parquet"
        )
    return str(dataset_dir)


def read_rows(dataset_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{dataset_dir}/{table_name}.parquet").to_pylist()


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables so that duplicates, ties and conflicts are common.

    Every other delivery also contains edge-case values; the rest can pass validation.
    """
    rng = random.Random(seed)
    tables = {name: [] for name in _SCHEMAS} | _stored(rng)
    for batch_index, batch_date in enumerate(DELIVERIES):
        dirty = batch_index % 2 == 0
        for table, rows in _generate_delivery(rng, batch_index, dirty).items():
            if (table, batch_index) == (ORDER_ITEMS, 3):
                continue
            tables[f"raw_{table.name}"] += [(*row, batch_date) for row in rows]
            for part in range(3):
                serialise = _json_lines if table is ORDERS else _csv_lines
                lines = serialise(
                    rng,
                    table,
                    rows[part::3],
                    (table, batch_index, part) in _BROKEN_FILES,
                )
                path = f"{batch_date}/{table.name} é{part}"
                numbered = enumerate(lines, start=1)
                tables[LINE_TABLES[table]] += [
                    (path, n, text, batch_date) for n, text in numbered
                ]
    for rows in tables.values():
        rng.shuffle(rows)
    for table in TABLES:
        rows = rng.choices(tables[f"stored_{table.name}"], k=60)
        tables[f"legacy_{table.name}"] = [
            tuple(value if rng.random() < 0.9 else None for value in row)
            for row in rows
        ]
    return tables


def _stored(rng: random.Random) -> dict[str, list[tuple]]:
    start = datetime(2023, 12, 20, tzinfo=timezone.utc)
    names = ["Ann Bo", "ann  bo", "ANNBO", "Änn Bo", "änn Bo", " "]
    countries = ["DE", "de", "NA", "F ", None, None]
    customers = [
        (n, f"p{n}@shop.test", rng.choice(names), date(2023, 11, 1) + timedelta(3 * n))
        + (rng.choice(countries), n % 4 > 0)
        for n in range(30)
    ]
    offsets = [0, 0, 300_000_000, 300_000_001, 86_399_999_999]
    orders = [
        (n, rng.choice([0, rng.randrange(32)]))
        + (
            start
            + timedelta(
                rng.choice([0, 1, 2, 9, 12, 13, 80, 150]), 0, rng.choice(offsets)
            ),
        )
        + (
            rng.choice(ORDER_STATUSES),
            Decimal(rng.choice([-5, 0, 5, 10])),
            rng.choice(["EUR", "€  "]),
        )
        for n in range(120)
    ]
    items = [
        (order_id, line_no, f"S{rng.randrange(14)}", rng.choice([1, 2]))
        + (
            Decimal(rng.choice(["5", "5", "5", "0.5", "50", "49.99"])),
            rng.choice(["Toys", "toys"]),
        )
        for order_id in range(5, 123)
        for line_no in range(1, 90 if order_id == 7 else rng.randrange(2, 6))
    ]
    items += [
        (9, 20, "s1", 1, Decimal(5), "Toys"),
        (10, 9, "S1 ", 1, Decimal(5), "Toys"),
    ]
    return {
        "stored_customers": customers,
        "stored_orders": orders,
        "stored_order_items": items,
    }


def _generate_delivery(
    rng: random.Random, batch_index: int, dirty: bool
) -> dict[Table, list[tuple]]:
    sample = rng.choices if dirty else rng.sample
    customer_ids = sample(range(15, 40 + 8 * batch_index), k=24)
    order_ids = sample(range(90, 160 + 20 * batch_index), k=60)
    item_keys = sample(
        [(order_id, line_no) for order_id in order_ids for line_no in range(1, 7)],
        k=120,
    )

    def make_email(n: int) -> str:
        return f"p{rng.randrange(45) if dirty and rng.random() < 0.3 else n}@shop.test"

    feeds = {
        CUSTOMERS: [
            (
                n,
                make_email(n),
                rng.choice(["Ann", "Bo"]),
                f"2024-01-0{n % 2 + 4}",
                "DE",
                "true",
            )
            for n in customer_ids
        ],
        ORDERS: [
            (
                n,
                rng.choice([*customer_ids, 3, 41, 70]),
                f"2024-03-0{rng.randrange(1, 5)} 23:00:00",
            )
            + (
                rng.choice(ORDER_STATUSES),
                rng.choice(["10", "0.01", "-2.50"]),
                rng.choice(["EUR", "€"]),
            )
            for n in order_ids
        ],
        ORDER_ITEMS: [
            (*key, f"S{rng.randrange(14)}", "2", "5.00", "Toys") for key in item_keys
        ],
    }
    if not dirty:
        return feeds
    dirty_feeds = {
        table: [
            tuple(
                rng.choice(_EDGE_CASE_VALUES[c]) if rng.random() < 0.1 else v
                for c, v in zip(table.columns, row)
            )
            for row in rows
        ]
        for table, rows in feeds.items()
    }
    return {table: rows + rng.choices(rows, k=5) for table, rows in dirty_feeds.items()}


def _csv_lines(
    rng: random.Random, table: Table, rows: list[tuple], malformed: bool
) -> list[str]:
    header = rng.sample([*table.columns, "note"], k=7)
    csv_rows = [
        header,
        *([dict(zip(table.columns, row)).get(c) for c in header] for row in rows),
    ]
    if malformed and rng.random() < 0.5:
        csv_rows[0] = [
            name.upper() if name == table.columns[2] else name for name in header
        ]
    elif malformed:
        csv_rows.append([None] * 8)
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    ).writerows(csv_rows)
    lines = buffer.getvalue().split("\r\n")
    return rng.choice([lines, ["  ", *lines], ["\ufeff" + lines[0], *lines[1:]]])


def _json_lines(
    rng: random.Random, table: Table, rows: list[tuple], malformed: bool
) -> list[str]:
    lines = ["", " \t"] + (_BROKEN_JSON if malformed else [])
    for row in rows:
        pairs = [
            pair for pair in zip(table.columns, row) if pair[1] or rng.random() < 0.5
        ]
        pairs += rng.choice([[], [], [("gift", {"status": "ready", "tags": ["}"]})]])
        lines.append(
            json.dumps(
                dict(rng.sample(pairs, len(pairs))), ensure_ascii=rng.random() < 0.5
            )
        )
    return rng.sample(lines, len(lines))
