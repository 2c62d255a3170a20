"""Pure-Python reference model of parsing, cleaning and loading, used to verify the Spark jobs."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from tests.support.datasets import read_rows

TABLE_NAMES = ("customers", "orders", "order_items")
KEYS = {
    "customers": ["customer_id"],
    "orders": ["order_id"],
    "order_items": ["order_id", "line_no"],
}
WIDTHS = {"country_code": 2, "currency": 3}


def _written(text: str | None) -> datetime | None:
    pattern = (
        r"\d{4}([-/])\d\d\1\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?"
    )
    text = (text or "").strip(" ")
    if not re.fullmatch(pattern, text, re.ASCII) or text[11:13] == "24":
        return None
    try:
        parsed = datetime.fromisoformat(text.replace("/", "-"))
    except ValueError:
        return None
    parsed = parsed.replace(tzinfo=parsed.tzinfo or timezone.utc)
    return parsed if abs(parsed.utcoffset()) <= timedelta(hours=18) else None


def timestamp(text: str | None) -> datetime | None:
    return _written(text)


def day(text: str | None) -> date | None:
    return _written(text) and _written(text).date()


def integer(text: str | None) -> int | None:
    if re.fullmatch(r" *[+-]?[0-9]+ *", text or "") and -(2**31) <= int(text) < 2**31:
        return int(text)
    return None


def number(text: str | None) -> Decimal | None:
    """Parse a number, clamping its exponent to stay within the range of `Decimal`."""
    match = re.fullmatch(
        r" *([+-]?(?:\d+\.?\d*|\.\d+))(?:[eE]([+-]?\d+))? *", text or "", re.ASCII
    )
    return match and Decimal(f"{match[1]}e{max(-9999, min(9999, int(match[2] or 0)))}")


def round_to_cents(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def money(text: str | None) -> Decimal | None:
    value = number(text)
    in_range = value is not None and value.copy_abs() < Decimal("9999999999.995")
    return round_to_cents(value) if in_range else None


def non_positive(text: str | None) -> bool:
    return number(text) is not None and number(text) <= 0


def flag(text: str | None) -> bool | None:
    normalised = (text or "").strip(" ").lower()
    if normalised in ("", "true", "t", "yes", "y", "1"):
        return True
    return False if normalised in ("false", "f", "no", "n", "0") else None


def email(text: str | None) -> str | None:
    normalised = (text or "").lower().strip()
    return (
        normalised
        if re.fullmatch(r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}", normalised)
        else None
    )


_PARSERS = {
    "email": email,
    "signup_date": day,
    "is_active": flag,
    "order_ts": timestamp,
    "total_amount": money,
    "unit_price": money,
    "quantity": integer,
}


def _parse_row(row: dict) -> dict:
    return {
        column: (
            _PARSERS[column](value)
            if column in _PARSERS
            else None if value == "" else value
        )
        for column, value in row.items()
        if column != "batch_date"
    }


def clean(raw: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Parse and filter the rows of one delivery, deduplicating customers by email."""
    sort_cols = ("signup_date", "customer_id", "full_name", "country_code", "is_active")
    ranked = sorted(
        map(_parse_row, raw["customers"]),
        key=lambda r: [(r[c] is not None, r[c]) for c in sort_cols],
    )
    customers = list({row["email"]: row for row in ranked if row["email"]}.values())
    customer_ids = {row["customer_id"] for row in customers} - {None}
    orders = [
        _parse_row(row)
        for row in raw["orders"]
        if row["status"] in ("placed", "shipped", "cancelled", "refunded")
        and row["customer_id"] in customer_ids
    ]
    order_ids = {row["order_id"] for row in orders} - {None}
    items = [
        _parse_row(row)
        for row in raw["order_items"]
        if not (non_positive(row["quantity"]) or non_positive(row["unit_price"]))
        and row["order_id"] in order_ids
    ]
    return dict(zip(TABLE_NAMES, (customers, orders, items)))


def key(table_name: str, row: dict) -> tuple:
    return tuple(row[column] for column in KEYS[table_name])


def daily_metrics(orders) -> dict[date, tuple]:
    amounts_by_date = defaultdict(list)
    for order in orders:
        amounts_by_date[order["order_ts"].astimezone(timezone.utc).date()].append(
            order["total_amount"]
        )
    return {
        d: (d, len(amounts), sum(amounts), round_to_cents(sum(amounts) / len(amounts)))
        for d, amounts in amounts_by_date.items()
    }


def totals(tables: dict[str, dict]) -> dict[str, tuple]:
    """Return each table's row count and total (active customers, order amount or line revenue)."""
    measures = {
        "customers": lambda row: row["is_active"],
        "orders": lambda row: row["total_amount"],
        "order_items": lambda row: row["quantity"] * row["unit_price"],
    }
    return {
        n: (len(rows), sum(map(measures[n], rows.values())))
        for n, rows in tables.items()
    }


class Shop:
    """Expected table state after loading raw feeds, with a `log` entry per delivery and table."""

    def __init__(
        self, stored: dict[str, list[dict]], raw: dict[str, list[dict]], strict: bool
    ):
        self.tables = {
            name: {key(name, r): r for r in stored.get(name, [])}
            for name in TABLE_NAMES
        }
        self.log = []
        self.inserted_on = {name: {} for name in TABLE_NAMES}
        for batch_date in sorted(
            {row["batch_date"] for rows in raw.values() for row in rows}
        ):
            batch = {
                n: [r for r in raw[n] if r["batch_date"] == batch_date]
                for n in TABLE_NAMES
            }
            self._run(batch_date, batch, strict)

    @classmethod
    def of(
        cls, dataset_dir: str, strict: bool, skip_date: date | None = None
    ) -> "Shop":
        stored, raw = (
            {n: read_rows(dataset_dir, f"{prefix}_{n}") for n in TABLE_NAMES}
            for prefix in ("stored", "raw")
        )
        raw = {
            n: [row for row in rows if row["batch_date"] != skip_date]
            for n, rows in raw.items()
        }
        return cls(stored, raw, strict)

    def _run(self, batch_date: date, batch: dict, strict: bool) -> None:
        cleaned = clean(batch)
        staged = {name: dict(rows) for name, rows in self.tables.items()}
        outcomes = {
            name: self._load(name, cleaned[name], staged) for name in TABLE_NAMES
        }
        loaded = not (
            strict and any(o["invalid"] or o["conflicting"] for o in outcomes.values())
        )
        for name in TABLE_NAMES:
            if loaded:
                self.inserted_on[name] |= dict.fromkeys(
                    staged[name].keys() - self.tables[name], batch_date
                )
                self.tables[name] = staged[name]
            counts = {
                "read": len(batch[name]),
                "kept": len(cleaned[name]),
                "stored": len(self.tables[name]),
            }
            self.log.append(
                (
                    batch_date,
                    name,
                    loaded,
                    Counter(counts | (outcomes[name] if loaded else {})),
                )
            )

    @staticmethod
    def _load(table_name: str, rows: list[dict], tables: dict) -> Counter:
        key_counts = Counter(key(table_name, row) for row in rows)
        emails = {row["email"] for row in tables["customers"].values()}
        parent = {"orders": "customers", "order_items": "orders"}.get(table_name)
        outcomes = Counter()
        for row in rows:
            padded_codes = {
                c: row[c].rstrip(" ").ljust(n) for c, n in WIDTHS.items() if row.get(c)
            }
            if (
                any(
                    value is None
                    for column, value in row.items()
                    if column != "country_code"
                )
                or any(
                    len(code) > WIDTHS[column] for column, code in padded_codes.items()
                )
                or row.get("unit_price") == 0
                or key_counts[key(table_name, row)] > 1
            ):
                outcomes["invalid"] += 1
            elif key(table_name, row) in tables[table_name]:
                outcomes["skipped"] += 1
            elif (
                row.get("email") in emails
                or parent
                and key(parent, row) not in tables[parent]
            ):
                outcomes["conflicting"] += 1
            else:
                outcomes["inserted"] += 1
                tables[table_name][key(table_name, row)] = row | padded_codes
        return outcomes
