"""Builders for test source folders. All rows, including malformed values, are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelpace.schemas import EXPORTS
from parcelpace.sources.exports import CHANGE_TABLES

SCHEMAS = {export.table: export.schema for export in EXPORTS} | {
    table: export.change_schema for export, table in CHANGE_TABLES.items()
}


def write_rows(path: Path, schema: StructType, rows: Sequence[tuple]) -> None:
    """Write tuples as one Parquet file."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every source table to ``folder``; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def write_split_tables(
    folder: Path, tables: Mapping[str, Sequence[tuple]], n_files: int
) -> str:
    """Like ``write``, but split each table round-robin into files read by different tasks."""
    for name, schema in SCHEMAS.items():
        for part in range(n_files):
            path = folder / f"{name}.parquet" / f"{part}.parquet"
            write_rows(path, schema, tables.get(name, [])[part::n_files])
    return str(folder)


def read_rows(source: str, table: str) -> list[tuple]:
    """Read a source table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{source}/{table}.parquet").to_pylist()
    ]


def make_order(
    order_id: str | None, customer_id: str | None, status: str | None, timestamps: str
) -> tuple:
    """Build a 2024 order row from five ``MM-DDTHH`` timestamps, where ``-`` means null."""
    parsed = (
        None if t == "-" else datetime.fromisoformat(f"2024-{t}:00")
        for t in timestamps.split()
    )
    return (order_id, customer_id, status, *parsed)


WORKED_EXAMPLE_TABLES = {
    "raw_orders": [
        make_order(
            "o1", "c1", "delivered", "01-01T10 01-01T22 01-02T04 01-05T10 01-10T10"
        ),
        make_order(
            "o2", "c2", "delivered", "01-31T18 02-01T06 02-03T06 02-10T06 02-10T00"
        ),
        make_order(
            "o3", "c1", "delivered", "02-01T00 02-02T00 02-01T12 02-08T00 02-08T00"
        ),
        make_order("o4", "c9", "shipped", "02-05T08 02-05T08 02-06T08 - 02-20T00"),
        make_order("o5", None, "canceled", "02-06T23 - - - 02-20T00"),
        make_order(
            "o6", "c2", "delivered", "02-10T12 02-10T12 02-11T12 02-09T12 02-20T00"
        ),
        make_order("o7", "c1", "delivered", "- 02-11T00 02-12T00 02-13T00 02-20T00"),
    ],
    "raw_order_items": [
        ("o1", 1, "p1", "s1", 10.0),
        ("o1", 2, "p2", "s1", 5.5),
        ("o2", 1, "p1", "s1", 8.0),
        ("o2", 2, "p2", "s2", 4.0),
        ("o3", 1, "p2", "s2", 3.0),
        ("o3", 2, "p1", "s2", None),
        ("o4", 1, "p9", "s9", 7.0),
        ("o6", 1, "p1", "s1", 2.0),
        ("o7", 1, "p1", "s1", 9.0),
    ],
    "raw_products": [("p1", "cat_a"), ("p2", "cat_b")],
    "category_translation": [("cat_a", "fruit")],
    "raw_customers": [
        ("c1", "b1", "01037", "north", "AA"),
        ("c2", "b2", "none", "south", "BB"),
    ],
    "raw_sellers": [("s1", "200", "east", "AA"), ("s2", "300.0", "west", "CC")],
    "raw_order_reviews": [
        ("r1", "o1", "5", None, "2024-01-06", "2024-01-07T08:00:00"),
        ("r2", "o2", "1", "late", "junk", None),
        ("r3", "o2", "2.9", None, None, None),
        ("r4", "o3", "x", None, None, None),
    ],
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "back\\slash",
    "é",
    "é",
    "～",
    "😀",
]
EDGE_CASE_NUMBERS = [
    *["5", "4.7", " 3 ", "+2", "-0.5", "01037"],
    *["4,5", "1e3", "", "2147483648", "five", "4\n"],
]
EDGE_CASE_TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2024-03-10T02:30:00",
    " 2024-02-29\t",
    "2023-02-29",
    "2024-05-06 24:00:00",
    "0000-01-01",
    "2024",
    "17/03/2024 09:30",
]


def generate_skewed_tables(seed: int, n_orders: int = 900) -> dict[str, list[tuple]]:
    """Generate tables from small value pools to produce duplicate keys, ties and a few hot keys."""
    rng = random.Random(seed)

    def choice_or_null(values: Sequence, null_rate: float = 0.06):
        return None if rng.random() < null_rate else rng.choice(values)

    def generate_id(prefix: str, cardinality: int) -> str | None:
        if rng.random() < 0.02:
            return rng.choice(["", f" {prefix}1", f"{prefix.upper()}1"])
        return choice_or_null(
            [f"{prefix}{0 if rng.random() < 0.05 else rng.randrange(cardinality)}"]
        )

    statuses = ["delivered"] * 14 + [
        "Delivered",
        "shipped",
        "canceled",
        "unavailable",
        "",
    ]

    def generate_order() -> tuple:
        purchase = datetime(
            2024, rng.choice([1, 3, 3, 6, 7, 11]), 10, rng.randrange(24), 30
        )
        if rng.random() < 0.01:
            purchase = purchase.replace(year=rng.choice([1024, 2026]))
        approval = purchase + timedelta(hours=rng.choice([-1, 0, 5, 30]))
        handover = approval + timedelta(hours=rng.choice([-12, 0, 12, 24, 24, 72]))
        estimate = purchase.replace(hour=0, minute=0) + timedelta(
            days=rng.choice([-1, 7, 14])
        )
        delivery = rng.choice(
            [
                estimate,
                estimate + timedelta(seconds=1),
                purchase - timedelta(seconds=1),
                *(handover + timedelta(days=days) for days in (1, 2, 2, 4, 9, 40)),
            ]
        )
        status = choice_or_null(statuses)
        timestamps = (
            choice_or_null([ts])
            for ts in (purchase, approval, handover, delivery, estimate)
        )
        return (generate_id("o", n_orders), generate_id("c", 200), status, *timestamps)

    states = [
        "AA",
        "AA",
        "AA",
        "BB",
        "aa",
        "UNKNOWN",
        "A -> A",
        *EDGE_CASE_TEXTS[-4:],
        "",
    ]
    categories = ["cat_a", "cat_b", "cat_c", "CAT_A", "é"]

    def generate_customer() -> tuple:
        address = (
            choice_or_null(EDGE_CASE_NUMBERS),
            choice_or_null(EDGE_CASE_TEXTS),
            choice_or_null(states),
        )
        return (generate_id("c", 180), generate_id("b", 90), *address)

    def generate_seller() -> tuple:
        return (
            generate_id("s", 13),
            choice_or_null(EDGE_CASE_NUMBERS),
            choice_or_null(EDGE_CASE_TEXTS),
            choice_or_null(states),
        )

    def generate_item() -> tuple:
        freight = choice_or_null(
            [0.0, -3.5, 0.1, 0.2, 0.3, 7.07, 7.07, 19.99, 98765.43], 0.1
        )
        ids = generate_id("p", 30), generate_id("s", 15)
        return (
            generate_id("o", n_orders + 30),
            choice_or_null([1, 2, 3]),
            *ids,
            freight,
        )

    def generate_review() -> tuple:
        fields = (
            choice_or_null(EDGE_CASE_NUMBERS),
            choice_or_null(EDGE_CASE_TEXTS),
            choice_or_null(EDGE_CASE_TIMESTAMPS),
            choice_or_null(EDGE_CASE_TIMESTAMPS),
        )
        return (generate_id("r", 4), generate_id("o", n_orders), *fields)

    def generate_table(row_factory, n: int) -> list[tuple]:
        rows = [row_factory() for _ in range(n)]
        return rows + rng.sample(rows, n // 10)

    def generate_changes(row_factory, n: int) -> list[tuple]:
        return generate_table(lambda: (*row_factory(), rng.randint(1, 4)), n)

    return {
        "raw_orders": [*generate_table(generate_order, n_orders), (None,) * 8],
        "raw_order_items": generate_table(generate_item, 3 * n_orders),
        "raw_products": generate_table(
            lambda: (generate_id("p", 25), choice_or_null(categories)), 40
        ),
        "category_translation": generate_table(
            lambda: (
                choice_or_null(categories[1:]),
                choice_or_null(["fruit", "tools", "UNKNOWN", "😀"], 0.2),
            ),
            10,
        ),
        "raw_customers": generate_table(generate_customer, 300),
        "raw_sellers": generate_table(generate_seller, 20),
        "raw_order_reviews": generate_table(generate_review, n_orders),
        "order_updates": generate_changes(generate_order, n_orders // 2),
        "customer_updates": generate_changes(generate_customer, 200),
        "seller_updates": generate_changes(generate_seller, 30),
    }
