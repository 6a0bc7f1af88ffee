"""Small source tables of edge cases: skewed keys, ties, nulls, boundary values and malformed text.

All names, contacts and payloads are synthetic, and many are deliberately corrupted. Only the
tables' keys are guaranteed to be valid.
"""

import json
import random
import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martkit.sources.tables import SCHEMAS

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
HEADER = "occurred_at,login,action,sku,quantity,search_text"

# Day, quarter and year boundaries, plus a time in New York's daylight saving gap.
TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "1969-12-31 23:59:59.5",
        "2020-06-01 12:00:00",
        "2023-12-31 23:59:59.999999",
        "2024-01-01 00:00:00",
        "2024-03-10 02:30:00",
        "2024-03-10 05:29:59.999999",
        "2024-03-31 23:59:59.999999",
        "2024-06-30 23:59:59.999999",
        "2024-07-01 00:00:00",
        "2024-09-30 08:00:00",
        "2024-10-01 00:00:00",
        "2024-10-30 00:00:00",
        "2024-10-31 23:59:59.999999",
        "2024-11-01 00:00:00",
        "2024-11-29 23:59:59.999999",
        "2024-11-30 00:00:00",
        "2024-12-01 10:00:00",
        "2024-12-31 23:59:59.999999",
        "2025-01-01 00:00:00",
        "2034-05-05 05:05:05",
    )
]
BATCH_DATES = [
    date.fromisoformat(f"2024-{day}")
    for day in (
        "09-30",
        "10-01",
        "11-17",
        "11-18",
        "11-24",
        "11-25",
        "11-30",
        "12-01",
        "12-31",
    )
]
DECIMAL_AMOUNTS = [
    Decimal(text)
    for text in ("0.00", "0.01", "-5.50", "10.00", "10.05", "99999999999.99")
]
AMOUNT_TEXTS = [
    "",
    " ",
    "12,50",
    "1 234,5",
    "1.005",
    "1e3",
    "5.",
    ".5",
    "+5",
    "NaN",
    "１２",
    "7\n",
    "\t7",
    "1234567890123",
    None,
]
PARSEABLE_AMOUNTS = [
    "15",
    " 30.00 ",
    "59.99",
    "200",
    "-0.00",
    "-3.5",
    "007",
    "999999999999.99",
]
LABELS = [
    "a",
    "A",
    " a",
    "",
    "é",
    "я",
    "\N{GRINNING FACE}",
    "\N{REPLACEMENT CHARACTER}",
    None,
]
SKUS = ["A-1", "a-1", "B-2", "C-3", "7"]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(6,4)": pa.decimal128(6, 4),
}


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every source table to `data_dir`. Omitted tables are empty; omitted columns are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        columns = re.findall(r"(\w+) (decimal\(.*?\)|\w+)", ddl)
        schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns})
        arrow_table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


class EdgeCaseShopGenerator:
    """Generates random rows for each table, deterministically for a given seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        """Generate every source table that is read by at least one job."""
        return {
            name: list(getattr(self, name)()) for name in SCHEMAS if hasattr(self, name)
        }

    def one_of(self, *choices):
        return self.random.choice(choices)

    def key(self, max_id: int, nullable: bool = True) -> int | None:
        """Return a skewed ID up to `max_id`: a third are 1, and a few are out of range or null."""
        draw = self.random.random()
        if draw < 1 / 3:
            return 1
        if draw < 0.42:
            return self.one_of(
                -7, max_id + 1, max_id + 2, 2**62, None if nullable else 0
            )
        return self.random.randint(2, max_id)

    def moment(self, nullable: bool = True) -> datetime | None:
        if self.random.random() < 0.5:
            return self.one_of(*TIMESTAMPS, *([None] if nullable else []))
        return datetime(2024, 1, 1) + timedelta(hours=self.random.randrange(366 * 24))

    def money(self) -> Decimal | None:
        typical_amount = Decimal(self.random.randrange(5000)) / 100
        return self.one_of(*DECIMAL_AMOUNTS, None, *[typical_amount] * 6)

    def with_copies(self, rows: Iterable[dict]) -> list[dict]:
        return [row for row in rows for _ in range(self.one_of(1, 1, 1, 1, 2, 3))]

    def cities(self):
        for city_id in range(1, 9):
            yield {
                "city_id": city_id,
                "city_name": self.one_of("Aberg", "aberg", "Ярск"),
                "region_name": self.one_of("North", None),
                "country": self.one_of("X", "Y", None),
            }

    def products(self):
        for product_id in range(1, 16):
            yield {
                "product_id": product_id,
                "sku": self.one_of(*SKUS),
                "category": self.one_of("toys", "toys", "Toys", None),
                "brand": self.one_of("b", None),
            }

    def product_updates(self):
        updates = (
            {
                "update_id": update_id,
                "product_id": self.key(15, nullable=False),
                "changed_at": self.moment(nullable=False),
                "received_at": self.one_of(*TIMESTAMPS[-7:], datetime(2024, 12, 31)),
                "category": self.one_of("toys", "Toys", "books", None),
            }
            for update_id in range(1, 31)
        )
        return self.with_copies(updates)

    def shoppers(self):
        names = [
            "Ann Lee",
            " ann lee ",
            "ANN LEE",
            "Ann Le",
            "Anna Lee",
            "Ann Lea",
            "nAn Lee",
            "Яна",
            "ЯНА",
            "Яня",
            "a",
            "b",
            "a\N{GRINNING FACE}",
            "",
            "  ",
            None,
            f"\tAnn{NO_BREAK_SPACE} \r\nLee\n",
        ]
        for customer_id in range(1, 121):
            email_user = f"u{self.random.randrange(70)}"
            phone_suffix = f"{self.random.randrange(90):02d}"
            yield {
                "customer_id": customer_id,
                "login": f"login{customer_id // 2}",
                "full_name": self.one_of(*names),
                "email": self.one_of(
                    f"{email_user}@shop.test",
                    f" {email_user.upper()}@SHOP.test ",
                    f"{email_user}@shop.test\n",
                    f"{email_user}@shop",
                    "n/a",
                    "",
                    None,
                ),
                "phone": self.one_of(
                    f"+99900000000{phone_suffix}",
                    f"999 (000) 000-00-{phone_suffix}",
                    "0" * 13,
                    "１２3",
                    f"+99900000000{phone_suffix}\n",
                    f"+999000000000{phone_suffix}",
                    "",
                    None,
                ),
                "birth_date": self.one_of(date(1970, 1, 1), date(1990, 2, 3), None),
                "city_id": self.key(8),
                "segment": self.one_of("retail", "online", None),
                "registered_at": self.moment(),
                "merged_into": self.one_of(
                    None, None, self.key(120), *[customer_id + 1] * 6
                ),
            }

    def shopper_updates(self):
        return self.with_copies(
            {
                "update_id": update_id,
                "customer_id": self.key(120, nullable=False),
                "op": self.one_of("I", "U", "U", "U", "D", "u"),
                "changed_at": self.moment(nullable=False),
                "received_at": self.moment(nullable=False),
                "segment": self.one_of("retail", None),
                "city_id": self.one_of(1, None),
            }
            for update_id in range(300)
        )

    def shop_orders(self):
        for order_id in range(1, 601):
            amount = self.money()
            yield {
                "order_id": order_id,
                "customer_id": self.key(120),
                "order_ts": self.moment(),
                "status": self.one_of(
                    *["closed"] * 8, "Closed", "closed ", "new", "", None
                ),
                "channel": self.one_of("web", "Web", "", None),
                "amount": amount,
                "payment": self.one_of(amount, self.money()),
                "bonus_payment": self.one_of(Decimal(0), self.money()),
                "promo_codes": self.one_of(
                    "A;a|A", " ;, ", "", " зима ,\tB;", "X", None
                ),
                "note": self.one_of('say "hi"\r\n', "x" * 9000, *LABELS),
            }

    def order_positions(self):
        for position_id in range(900):
            yield {
                "position_id": position_id,
                "order_id": self.key(600, nullable=False),
                "product_id": self.key(15),
                "quantity": self.one_of(1, 1, 1, 2, 0, -1, 2**31 - 1, None),
                "price": self.one_of(Decimal(10), self.money()),
                "discount": self.one_of(None, Decimal(0), self.money()),
            }

    def order_status_log(self):
        for log_id in range(1200):
            yield {
                "log_id": log_id,
                "order_id": self.key(600, nullable=False),
                "status": self.one_of(
                    "new", "paid", "shipped", "closed", "closed", "cancelled", ""
                ),
                "changed_at": self.moment(nullable=False),
            }

    def legacy_shipping(self):
        addresses = [
            "012345, Aberg, Long road 7",
            "012345, Ярск, 5th road 007, apt 2147483648",
            "",
            None,
            "012345, Aberg, Long road 99999999999, apt 3",
            "012345, Aberg, Long road 7\n",
        ]
        for row_id in range(400):
            yield {
                "row_id": row_id,
                "shipment_id": self.key(60, nullable=False),
                "order_id": self.key(600),
                "customer_id": self.key(120),
                "seller_id": self.key(5),
                "priority": self.one_of("1-NO RUSH", "1-express", "12-X", "", None),
                "transfer": self.one_of(
                    "own:truck", "Own:truck", "own:truck\n", "a:b:c", None
                ),
                "transfer_rate": self.one_of(
                    Decimal("0.0500"), Decimal("99.9999"), None
                ),
                "country": self.one_of(*LABELS),
                "country_rate": self.one_of(Decimal("0.0500"), Decimal("0.0001"), None),
                "agreement": self.one_of(
                    "AG-1:0.1", "AG-01:9.9999", "AG-1:0.12345", "", None
                ),
                "address": self.one_of(*addresses),
                "amount": self.money(),
                "planned_ts": self.moment(),
                "state": self.one_of(
                    "booked", "delivered", "delivered", "returned", "Booked", None
                ),
                "state_ts": self.moment(),
            }

    def sale_feed(self):
        def make_record(record_id: int) -> dict:
            batch_date = self.one_of(*BATCH_DATES)
            is_bad_batch = batch_date in (BATCH_DATES[1], BATCH_DATES[5])
            is_malformed = self.random.random() < (0.6 if is_bad_batch else 0.05)
            return {
                "record_id": record_id,
                "batch_date": batch_date,
                "sale_id": self.key(250, nullable=is_bad_batch),
                "sold_at": self.one_of(*TIMESTAMPS[8:], None),
                "customer_id": self.key(120),
                "product_id": self.key(15),
                "city_name": self.one_of(*LABELS, f"New {batch_date:%d}"),
                "quantity": self.one_of(
                    "1", " -2 ", "1.0", "1234567890", "two", "", None
                ),
                "amount": self.one_of(
                    *(AMOUNT_TEXTS if is_malformed else PARSEABLE_AMOUNTS)
                ),
                "delivery_date": self.one_of(
                    "2024-02-29",
                    " 0001-01-01 ",
                    "1582-10-10",
                    "0000-01-01",
                    "2023-02-29",
                    "2024-1-5",
                    "2024-01-05 10:00",
                    " ",
                    None,
                ),
                "status": self.one_of(
                    "shipped", "shipped", "refunded", "Refunded", "", None
                ),
            }

        return self.with_copies(map(make_record, range(700)))

    def api_responses(self):
        def make_page() -> str:
            def make_record():
                fields = {
                    "sku": self.one_of(*SKUS, "Z-9", 7, None),
                    "city": self.one_of("Ярск", 'a"\\', "", ["x"], True),
                    "units": self.one_of(1, -2, "3", 1.5, 2.0, 2**63, None),
                    "amount_cents": self.one_of(1, 199, 2**53 + 1, False, {"value": 1}),
                }
                return self.one_of(
                    *[fields] * 6, {}, None, 5, [fields], json.dumps(fields)
                )

            day = self.one_of(
                *["2024-12-01"] * 4, "2024-02-30", " 2024-12-01", "2024-1-1", 20241201
            )
            records = [make_record() for _ in range(self.random.randrange(6))]
            return json.dumps(
                {"day": day, "records": records}, ensure_ascii=self.one_of(True, False)
            )

        for response_id in range(300):
            yield {
                "response_id": response_id,
                "url": f"https://reports.test/{self.key(110, nullable=False)}",
                "fetched_at": self.moment(nullable=False),
                "http_status": self.one_of(200, 200, 200, 204, 503, None),
                "body": self.one_of(
                    *[make_page()] * 12,
                    f" {make_page()}\n",
                    make_page()[:-1],
                    make_page() + "]",
                    make_page() + ",1",
                    f"[{make_page()}]",
                    '{"records":{}}',
                    '{"records":"[1]"}',
                    '{"records":null}',
                    "<html>",
                    "",
                    None,
                ),
            }

    def file_manifest(self):
        for name in (
            "good.csv",
            "a b+c%20=d.csv",
            "_bad.csv",
            "Ярск.csv",
            "007",
            "empty",
            "gone",
        ):
            yield {
                "file_name": name,
                "sender": "web",
                "business_date": date(2024, 3, 11 if name == "007" else 10),
                "due_at": datetime(2024, 12, 16),
            }

    def landing_lines(self):
        timestamp = "2024-03-10 02:30:00"
        valid_lines = [
            f"{timestamp},u,view,A-1,,",
            f'"{timestamp}","u","buy","7","007",""',
            f"{timestamp}, u ,,a-1,1, я\r",
            f'{timestamp},u,search,,,"a,""b"","',
            f'{timestamp},u,search,,,"' + 'x""' * 4000 + '"',
        ]
        malformed_lines = [
            f"{timestamp},u,view,,",
            f"{timestamp},u,view,,,,",
            f'{timestamp},u,view,,,"open',
            f'{timestamp},u,v,,,a"b',
            f'{timestamp},u,v,,,"a"b',
            f"{timestamp},u,v,,-1,",
            f"{timestamp},u,v,, 1,",
            f" {timestamp},u,v,,,",
            " ",
            "2024-02-30 10:00:00,u,v,,,",
            "2024-03-10 24:00:00,u,v,,,",
            ",u,v,,,",
            "occurred_at",
        ]
        lines_by_file = {
            "good.csv": valid_lines * 18 + malformed_lines[:10] + ["", HEADER],
            "a b+c%20=d.csv": valid_lines + [f'{timestamp},"",view,,,'],
            "_bad.csv": valid_lines + malformed_lines,
            "Ярск.csv": valid_lines + [f"{timestamp},,view,,,"] * 2,
            "007": valid_lines,
            "empty": ["", HEADER],
            "GOOD.csv": valid_lines,
        }
        lines = [
            (name, line)
            for name, file_lines in lines_by_file.items()
            for line in file_lines
        ]
        for line_id, (name, line) in enumerate(lines):
            offset = self.one_of(-1, -1, -1, -1, -1, 0, 1)
            arrived_at = datetime(2024, 12, 16) + timedelta(microseconds=offset)
            yield {
                "line_id": line_id,
                "file_name": name,
                "arrived_at": arrived_at,
                "line_text": line,
            }

    def customer(self):
        for key in range(1, 61):
            segment = (
                self.one_of(*["AUTO"] * 8, "auto", None, None) if key > 1 else "ALONE"
            )
            yield {
                "c_custkey": key,
                "c_mktsegment": segment,
                "c_acctbal": self.one_of(1.0, -1.0),
            }

    def orders(self):
        prices = (
            0.125,
            -0.125,
            10.0,
            33.33,
            1e15,
            -1e300,
            float("nan"),
            float("inf"),
            None,
        )
        dates = (
            datetime(1995, 1, 1),
            datetime(2001, 8, 1, 23, 59),
            datetime(2001, 8, 2),
            None,
        )
        for key in range(1, 301):
            yield {
                "o_orderkey": key,
                "o_custkey": self.key(60),
                "o_orderstatus": self.one_of("F", "F", "F", "f", None),
                "o_totalprice": self.one_of(*prices),
                "o_orderdate": self.one_of(*dates),
            }

    def lineitem(self):
        return self.with_copies(
            {
                "l_orderkey": self.key(300, nullable=False),
                "l_linenumber": self.one_of(1, None),
                "l_quantity": self.one_of(1.0, float("nan"), None),
                "l_returnflag": self.one_of("A", "a"),
                "l_shipdate": self.one_of(datetime(1999, 1, 1), None),
            }
            for _ in range(300)
        )
