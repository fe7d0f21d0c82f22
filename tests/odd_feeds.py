"""Test feeds dominated by edge cases: nulls, ties, duplicates, skewed keys, and malformed timestamps and lines.

All data is synthetic, including the corrupt records.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INSTANT = pa.timestamp("us", "UTC")
MONEY = pa.decimal128(10, 2)
INTERVAL_COLUMN = {"data_interval": pa.date32()}
COLUMNS = {
    "user_events": dict.fromkeys(
        ["user_id", "action", "timestamp", "session_id", "device"], TEXT
    )
    | INTERVAL_COLUMN,
    "product_snapshots": {
        "product_id": TEXT,
        "name": TEXT,
        "price": pa.float64(),
        "category": TEXT,
    }
    | {"in_stock": pa.bool_()}
    | INTERVAL_COLUMN,
    "product_reviews": dict.fromkeys(
        ["review_id", "product_id", "user_id", "rating", "timestamp"], TEXT
    )
    | INTERVAL_COLUMN,
    "purchase_orders": {
        "order_id": pa.int64(),
        "user_id": TEXT,
        "ordered_at": INSTANT,
        "amount": MONEY,
        "order_lines": pa.list_(
            pa.struct({"product_id": TEXT, "quantity": pa.int32(), "unit_price": MONEY})
        ),
        "shipping": pa.struct({"service": TEXT, "fee": MONEY}),
        **INTERVAL_COLUMN,
    },
    "landing_files": {"object_key": TEXT, "modified_at": INSTANT, "body": TEXT},
    "bucket_listing": {
        "object_key": TEXT,
        "size_bytes": pa.int64(),
        "modified_at": INSTANT,
        "etag": TEXT,
    },
    "ingest_runs": {
        "run_id": pa.int64(),
        "requested_interval": TEXT,
        "triggered_at": INSTANT,
        "run_state": TEXT,
    },
}

DAYS = [date(2026, 1, day) for day in (1, 2, 3, 4, 5, 6, 9, 12, 13)]
LANDED_DAYS = [str(day) for day in DAYS[:6]]
USERS = [
    None,
    "",
    " u_0001",
    "u_0001\n",
    "ü_0001",
    "🙂",
    "ｚ",
    *["u_0000"] * 12,
    *(f"u_{n:04d}" for n in range(1, 25)),
]
PRODUCTS = [
    None,
    "",
    "P_00001",
    "p_1",
    *["p_00000"] * 6,
    *(f"p_{n:05d}" for n in range(1, 12)),
]
ACTIONS = [
    None,
    "",
    " ",
    " Click",
    "VIEW ",
    "\tview",
    "clíck",
    "share",
    *["view", "click", "purchase", "scroll"] * 4,
]
DEVICES = [None, "", " ", "Mobile ", "tv", "mobile", "mobile", "desktop", "tablet"]
RATINGS = [None, "", "0", " 4", "4 ", "4.5", "five", "４", "03", "9" * 20, *"12345" * 5]
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "2026-02-30T10:00:00Z",
    "2026-01-05T24:00:00Z",
    "2026-01-05T10:00:60Z",
    "2026-01-05T10:00:00",
    "2026-01-05 10:00:00Z",
    "2026-01-05T10:00:00.5Z",
    "2026-01-05T10:00:00+18:01",
    "2026-01-05T10:00:00+01:60",
    "2026-01-05T10:00:00z",
    " 2026-01-05T10:00:00Z",
    "２026-01-05T10:00:00Z",
]
CORRUPT_LINES = [
    '{"user_id": "u_0',
    '{"a": 1,',
    "timed out",
    "null",
    "42",
    '[{"user_id": "u"}]',
    "{}{}",
    "{} x",
    "\t",
]


def write_edge_case_feeds(output_dir: Path, seed: int = 7) -> str:
    generator = _EdgeCaseGenerator(seed)
    return _write(
        output_dir,
        {
            "user_events": generator.with_repeats(
                [generator.event() for _ in range(1500)]
            ),
            "product_snapshots": generator.with_repeats(
                [generator.product() for _ in range(200)]
            )
            + _make_boundary_snapshot(),
            "product_reviews": generator.with_repeats(
                [generator.review() for _ in range(500)]
            ),
            "purchase_orders": generator.with_repeats(
                [generator.order() for _ in range(120)]
            ),
            "landing_files": [
                (key, generator.landing_time(), body)
                for key, body in generator.files().items()
            ],
            "bucket_listing": [generator.listed_object(index) for index in range(700)],
            "ingest_runs": [generator.run(run_id) for run_id in range(16)],
        },
    )


def write_empty_feeds(output_dir: Path) -> str:
    """Write empty tables, plus a landing archive with one empty file per dataset and interval."""
    formats = {
        "dataset_a": "json",
        "dataset_b": "json",
        "dataset_c": "csv",
        "dataset_e": "csv",
    }
    modified_at = datetime(2026, 1, 2, tzinfo=UTC)
    files = [
        (f"landing/{day}/{name}/0.{extension}", modified_at, "")
        for day in LANDED_DAYS
        for name, extension in formats.items()
    ]
    return _write(output_dir, {name: [] for name in COLUMNS} | {"landing_files": files})


def _write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        records = [dict(zip(COLUMNS[name], row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(COLUMNS[name])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _make_boundary_snapshot() -> list[tuple]:
    """Build a product snapshot with exactly one invalid row in twenty and prices at the lower and upper bounds."""
    prices = [4.99, 5.0, 500.0, *[20.0] * 17]
    return [
        (f"p_{n:05d}", "kettle", price, "home", True, date(2026, 1, 7))
        for n, price in enumerate(prices)
    ]


class _EdgeCaseGenerator(random.Random):
    def pick(self, *options: object) -> object:
        return self.choice(options)

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        duplicates = [
            (*row[:-1], self.pick(row[-1], self.choice(DAYS)))
            for row in self.sample(rows, len(rows) // 4)
        ]
        return [*rows, *duplicates, *[rows[0]] * 30]

    def time(self) -> str | None:
        if self.random() < 0.12:
            return self.choice(MALFORMED_TIMESTAMPS)
        day = self.pick(
            "1969-12-31",
            "2026-03-01",
            *[str(day) for day in DAYS[:4]] * 4,
            *map(str, DAYS),
        )
        time_of_day = self.pick(
            "00:00:00",
            "00:30:00",
            "01:00:01",
            "01:30:01",
            "21:59:59",
            "22:00:00",
            "23:30:00",
            "23:59:59",
        )
        return f"{day}T{time_of_day}{self.pick('+18:00', '-18:00', '-00:30', '+05:45', '-00:00', *['Z', '+00:00'] * 5)}"

    def landing_time(self) -> datetime:
        delay = timedelta(hours=12 * self.randrange(24), microseconds=self.pick(0, -1))
        return datetime(2026, 1, 1, tzinfo=UTC) + delay

    def event(self) -> tuple:
        session_id = self.pick(
            None, None, "", " ", f"s{self.randrange(40)}", f"s{self.randrange(40)}"
        )
        if self.random() < 0.05:
            link_id = self.randrange(30)
            return (
                f"chain_{link_id + self.randrange(2)}",
                "view",
                self.time(),
                f"link{link_id}",
                None,
                self.choice(DAYS),
            )
        return (
            self.choice(USERS),
            self.choice(ACTIONS),
            self.time(),
            session_id,
            self.choice(DEVICES),
            self.choice(DAYS),
        )

    def product(self) -> tuple:
        if self.random() < 0.6:
            return (
                self.choice(PRODUCTS),
                "kettle",
                20.0,
                "home",
                True,
                self.choice(DAYS),
            )
        name = self.pick(None, "", 'a "b",\r\nc', "kettle", "🙂" * 300)
        price = self.pick(
            None, float("nan"), float("inf"), 0.0, -0.0, -1.0, 5.0, 20.0, 500.01
        )
        category = self.pick(None, "", " ", "Home ", "home", "books", "unknown")
        return (
            self.choice(PRODUCTS),
            name,
            price,
            category,
            self.pick(None, True, False),
            self.choice(DAYS),
        )

    def review(self) -> tuple:
        review_id = self.pick(None, "", *(f"r{self.randrange(90)}" for _ in range(12)))
        return (
            review_id,
            *map(self.choice, (PRODUCTS, USERS, RATINGS)),
            self.time(),
            self.choice(DAYS),
        )

    def order(self) -> tuple:
        def make_amount() -> Decimal | None:
            return self.pick(None, Decimal("0.10"), Decimal("99999999.99"))

        def make_order_line() -> dict | None:
            quantity = self.pick(None, -2, 1, 2**31 - 1)
            fields = {
                "product_id": self.choice(PRODUCTS),
                "quantity": quantity,
                "unit_price": make_amount(),
            }
            return self.pick(None, *[fields] * 4)

        order_lines = self.pick(
            None, [], [make_order_line()], [make_order_line() for _ in range(4)]
        )
        shipping = self.pick(
            None,
            {"service": None, "fee": None},
            {"service": "post", "fee": make_amount()},
        )
        order_id = self.pick(None, 1, 1, *(self.randrange(50) for _ in range(5)))
        user_id = self.choice(USERS)
        ordered_at = self.pick(None, self.landing_time())
        return (
            order_id,
            user_id,
            ordered_at,
            make_amount(),
            order_lines,
            shipping,
            self.choice(DAYS[:3]),
        )

    def listed_object(self, index: int) -> tuple:
        area = self.pick("landing_old", "tmp/landing", "Landing", *["landing"] * 20)
        interval = self.pick(
            "latest", "2026-02-30", "2026-1-5", "_tmp", *map(str, DAYS), *map(str, DAYS)
        )
        table = self.pick(
            "A", "gift cards", "depot.scans", "bestände", ".trash", "b", *["a"] * 4
        )
        stem = f"{self.pick('_', '.', '🙂', 'ｚ', 'Z', *'p' * 8)}{index}"
        file_name = stem + self.pick(
            "", "/", ".csv.gz", ".CSV", ".parquet", *[".json"] * 6
        )
        subfolder = self.pick(
            "retry/", "landing/2026-01-01/", "_temporary/", *[""] * 12
        )
        folder = self.pick(
            "", f"{interval}/", *[f"{interval}/{table}/{subfolder}"] * 25
        )
        size_bytes = self.pick(0, 0, 10, 10, 20, 5 << 30)
        return (
            f"{area}/{folder}{file_name}",
            size_bytes,
            self.landing_time(),
            self.pick("e1", "e2"),
        )

    def run(self, run_id: int) -> tuple:
        interval = self.pick(
            None,
            "",
            " 2026-01-03",
            "2026-02-30",
            "latest",
            "2027-01-01",
            *LANDED_DAYS[:4] * 3,
        )
        return (
            run_id,
            interval,
            self.landing_time(),
            self.pick("failed", "running", *["success"] * 4),
        )

    def json_lines(self, record_factory: object) -> str:
        def make_line() -> str:
            sampled_fields = {
                name: value
                for name, value in record_factory().items()
                if self.random() < 0.9
            }
            text = json.dumps(sampled_fields, ensure_ascii=self.pick(True, False))
            return self.pick(
                "", "  ", "{}", self.choice(CORRUPT_LINES), f" {text} ", *[text] * 8
            )

        line_ending = self.pick("\n", "\r\n")
        return line_ending.join(
            make_line() for _ in range(self.pick(0, 1, 15, 30))
        ) + self.pick("", line_ending)

    def csv_lines(self, header: list[str], values_by_column: dict[str, list]) -> str:
        def make_field(column: str) -> str:
            text = self.choice(values_by_column[column.strip().lower()]) or ""
            needs_quotes = any(char in text for char in ',"\n') or self.random() < 0.2
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        def make_line() -> str:
            fields = [*map(make_field, header), "surplus"][
                : len(header) + self.pick(-1, 1, 0, 0, 0, 0)
            ]
            return self.pick("", "  ", *[",".join(fields)] * 10)

        line_ending = self.pick("\n", "\r\n")
        return line_ending.join(
            [",".join(header), *(make_line() for _ in range(self.pick(0, 12, 25)))]
        ) + self.pick("", line_ending)

    def files(self) -> dict[str, str]:
        files = {
            "landing/2026-01-01/dataset_a/_SUCCESS": "",
            "landing/2026-01-01/dataset_a/.part.json": '{"hidden": 1}',
            "landing/2026-01-02/dataset_a/retry/9.json": '{"in_subfolder": 1}',
            "landing/2026-01-02/dataset_a/try=2/9.json": '{"in_subfolder": 1}',
            "landing/2026-01-02/dataset_a/_try=2.json": '{"hidden": 1}',
            "landing/2026-01-02/dataset_a/upload/": "",
            "landing/2026-01-02/loose.json": "{}",
            "landing/2026-01-02/dataset_e/0.csv": "product_id,units\n\n",
            "landing/2026-01-02/dataset_f/0.xml": "<returns/>",
            "landing/2026-01-02/dataset_g/0.parquet": "not Parquet",
            "landing/2026-01-02/Gift cards [1]/a b+%41.JSON": '{"a.b": 1, "c`d": [1]}',
            "landing/2026-01-04/dataset_a/note.txt": "sent by hand",
            "landing/2026-01-04/dataset_b/0.json": " \r\n\n",
            "landing/2026-01-04/dataset_c/0.csv": "",
            "landing/2026-01-07/dataset_a/0.json": '{"screen width": "wide", "rejected_with_it": 1}',
            "landing/2026-01-07/dataset_h/0.json": "{}",
            "landing/2026-01-08/dataset_b/0.json": "{}",
            "landing/2026-01-01/dataset_b/first.json": '{"product_id": "p_00001", "name": "kettle", "price": 20.5}',
            "landing/2026-01-07/dataset_b/0.json": '{"maker_id": "x"}\n{"maker_ID": "y"}',
        }
        for day in LANDED_DAYS:
            for file_index in range(4):
                for key_template, body in self.bodies(int(day[-1])).items():
                    files[key_template.format(day, file_index)] = body
        return files

    def bodies(self, day: int) -> dict[str, str]:
        def make_event() -> dict:
            fields = dict(
                zip(
                    COLUMNS["user_events"],
                    self.event()[: 3 if day == 1 else 5],
                    strict=False,
                )
            )
            extra_fields_by_day = {
                3: {
                    "app_version": self.pick(None, "1.0"),
                    "ingested_date": "1999-01-01",
                },
                5: {
                    "app_version": self.pick(2, 2.5),
                    "screen width": self.pick(None, 320),
                },
                6: {
                    "scroll_depth": self.pick(1, 0.25, 1e-7),
                    "campaign": self.pick(None, "", True),
                },
            }
            return fields | extra_fields_by_day.get(day, {})

        def make_product() -> dict:
            prices = {3: [7, 20], 5: [7.5, "12.50", "", True, [1]]}.get(
                day, [None, 20.0, 20, 0.1, 1e22]
            )
            fields = {
                "product_id": self.choice(PRODUCTS),
                "name": self.pick(None, "kettle"),
            }
            fields["price"] = self.choice(prices)
            extra_fields_by_day = {
                5: {"in_stock": self.pick("yes", 1), "Name": "x"},
                6: {"weight_g": 3, "retired_on": None},
            }
            return (
                fields
                | ({"category": "home", "in_stock": False} if day > 1 else {})
                | extra_fields_by_day.get(day, {})
            )

        def make_client_log() -> dict:
            os_info = {"name": self.pick(None, 7, *["quillix"] * 6)} | (
                {"version": "9.2"} if day > 1 else {}
            )
            network = {}
            if day > 2:
                network["network"] = self.pick(
                    None, "off", *[{"rtt_ms": self.pick("slow", *[93] * 8)}] * 8
                )
            error = {"code": 404} | (
                {"retried": self.pick(True, False)} if day > 2 else {}
            )
            return {
                "user_id": self.choice(USERS),
                "severity": "info",
                "context": self.pick(
                    None,
                    {},
                    "lost",
                    *[{"os": self.pick(None, [], *[os_info] * 6), **network}] * 8,
                ),
                "errors": self.pick(None, [], [error], [error, {}, None, error]),
                "flags": self.pick(
                    {"a": 1}, {"a": {"b": [[1, 2.5], []]}}, {"a.b": "x", "A": None}, {}
                ),
            }

        def make_spec() -> dict:
            dimensions = self.pick(
                None, "big", {"width_cm": 1.5, "height_cm": self.pick(2, "2")}
            )
            tags = self.pick(None, "new", [], ["軽量", None, "a\nb"])
            product_id = self.choice(PRODUCTS)
            price = self.pick(None, "1.5", 35)
            return {
                "product_id": product_id,
                "price": price,
                "dimensions": dimensions,
                "tags": tags,
            }

        single_line_users = [user for user in USERS if "\n" not in (user or "")]
        values_by_column = {
            "review_id": ["r1", "r2", "#r3", " ", None],
            "product_id": PRODUCTS,
            "user_id": single_line_users,
            "reviewer_id": single_line_users,
            "rating": RATINGS,
            "timestamp": [self.time() for _ in range(5)],
            "verified": ["true", "FALSE", None],
            "units": ["-1", "007", *["12"] * 40, "1.5"],
            "depot": ["harbour, pier 2", " north "],
            "price": ["1.50", " 2", None],
            "currency": ["eur", None],
            "note": ["a, b", 'say "hi"', None],
            "remark": [
                "ends in \\",
                'a "b",\n\nc',
                "one\r\ntwo",
                '""',
                " 🙂 ",
                "x" * 30_000,
                None,
            ],
            "helpful_votes": ["1", None],
        }
        user_column = "reviewer_id" if day == 6 else "user_id"
        review_columns = [
            "review_id",
            "product_id",
            user_column,
            "rating",
            "timestamp",
            "verified",
        ]
        document = json.dumps(
            self.pick(
                make_spec(),
                [],
                [make_spec(), make_spec()],
                [make_spec(), 1],
                [None],
                "text",
            ),
            indent=2,
        )
        price_columns = self.sample(
            [" Product_ID ", "PRICE", "price", "currency", "note", "depot"], 4
        )
        bodies = {
            "landing/{}/dataset_a/{}.json": self.json_lines(make_event),
            "uploads/{}/client_logs/{}.json": self.json_lines(make_client_log),
            "uploads/{}/product_specs/{}.json": self.pick(
                " \n\t", document[:-1], document + "]", *[document] * 6
            ),
            "uploads/{}/price_lists/{}.csv": self.csv_lines(
                price_columns, values_by_column
            ),
            "uploads/{}/review_comments/{}.csv": self.csv_lines(
                self.sample([*review_columns[:2], "remark", "helpful_votes"], 4),
                values_by_column,
            ),
        }
        if day != 4:
            bodies["landing/{}/dataset_b/{}.json"] = self.json_lines(make_product)
        if day not in (1, 4):
            header = {2: review_columns[:5], 3: review_columns[4::-1]}.get(
                day, review_columns
            )
            bodies["landing/{}/dataset_c/{}.csv"] = self.csv_lines(
                header, values_by_column
            )
        if day in (3, 5, 6):
            header = ["product_id", "depot", "Units" if day == 5 else "units"]
            bodies["landing/{}/dataset_e/{}.CSV"] = self.csv_lines(
                header, values_by_column
            )
        return bodies
