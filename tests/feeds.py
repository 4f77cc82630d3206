"""Write small raw feeds for tests. All names, emails and phone numbers in them are synthetic."""

import os
import random
import re
import shutil
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq

from tallyhouse.sources.schemas import ERP_OFFERS, FEEDS

ALL_FEEDS = {**FEEDS, ERP_OFFERS.name: ERP_OFFERS}
LOOKUP_FOLDER = Path(__file__).parent.parent / "lookups"

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal": pa.decimal128(18, 2),
}
TEXT_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}


def write_feed_file(folder, feed_name, rows, file_time=None):
    """Add a Parquet file to a feed. Omitted columns are null; ``loaded`` is the load timestamp.

    Dates, timestamps and decimals may be given as strings. ``file_time`` sets the file's
    modification time, in seconds since the Unix epoch.
    """
    feed = ALL_FEEDS[feed_name]
    columns = {}
    for column, data_type in re.findall(r"(\w+) (\w+)", feed.schema):
        key = "loaded" if column == feed.stamp else column
        values = [
            row.get(key, "2025-01-01" if key == "loaded" else None) for row in rows
        ]
        parse = TEXT_PARSERS.get(data_type, str)
        parsed = [parse(value) if isinstance(value, str) else value for value in values]
        columns[column] = pa.array(parsed, ARROW_TYPES[data_type])
    assert {key for row in rows for key in row} <= {"loaded", *columns}
    path = Path(folder, f"{feed_name}.parquet", f"{uuid.uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    if file_time is not None:
        os.utime(path, (file_time, file_time))


def write_feeds(folder, **rows):
    """Write all feeds (empty by default) and both lookup tables, and return the folder path."""
    assert set(rows) <= set(ALL_FEEDS)
    for feed_name in ALL_FEEDS:
        write_feed_file(folder, feed_name, rows.get(feed_name, []))
    for lookup in LOOKUP_FOLDER.glob("*.csv"):
        shutil.copy(lookup, folder)
        pq.write_table(
            pyarrow.csv.read_csv(lookup), Path(folder, f"{lookup.stem}.parquet")
        )
    return str(folder)


def write_clean_feeds(folder):
    """Write freshly loaded feeds that pass every check: one purchase on 30 June 2025."""
    timestamps = {"created_at": "2025-06-30 12:00", "updated_at": "2025-06-30 12:00"}
    billing = {"customer_id": 1, "created": "2025-06-30 12:00"}
    prices = {"unit_cost": "4.00", "unit_price": "10.00"}
    stock = {"quantity_on_hand": 9, "quantity_reserved": 2, "unit_cost": "4.00"}
    rows = {
        "shop_customers": {"id": 1, "email": "ana@example.com", **timestamps},
        "shop_orders": {
            "id": 1,
            "customer_id": 1,
            "status": "open",
            "total_price": "20",
            **timestamps,
        },
        "shop_order_line": {
            "id": 1,
            "order_id": 1,
            "sku": "A",
            "quantity": 2,
            "price": 1000,
        },
        "shop_products": {"id": 1, "handle": "A", "status": "active"},
        "pay_customers": {"id": 1, "email": "ana@example.com"},
        "pay_payments": {
            "id": 1,
            "invoice_id": 1,
            "amount": 2000,
            "status": "succeeded",
            **billing,
        },
        "pay_invoices": {"id": 1, "amount_due": 2000, "status": "open", **billing},
        "erp_products": {"product_code": "A", "product_id": 1, **prices},
        "erp_inventory_snapshots": {**stock_key("2025-06-30"), **stock},
        "erp_suppliers": {"supplier_id": 1},
    }
    fresh_rows = {name: [{**row, "loaded": "2025-07-01"}] for name, row in rows.items()}
    return write_feeds(folder, **fresh_rows)


def stock_key(snapshot_date, product_code="A"):
    return {
        "warehouse_id": 1,
        "product_code": product_code,
        "snapshot_date": snapshot_date,
    }


def write_fuzzed_feeds(folder, seed=0):
    """Write random feeds that satisfy only the constraints on keys and load timestamps.

    Each version of a row is generated independently, so orders can change customers, lines can
    change orders and any value can become null. Each foreign key column is skewed toward one
    hot key, and timestamps fall on the exact boundaries that the jobs use.
    """
    rng = random.Random(seed)
    boundaries = [
        datetime.fromisoformat(day)
        for day in "2024-01-01 2024-07-01 2025-01-01 2025-04-02 2025-05-01 2025-06-01 "
        "2025-06-03 2025-06-24 2025-06-28 2025-06-29 2025-06-30 2025-07-01".split()
    ]
    offsets = [
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(hours=2),
        timedelta(days=-2),
    ]

    def random_load_time():
        return rng.choice(boundaries) + rng.choice(offsets)

    def one_of(*values):
        return lambda: None if rng.random() < 0.08 else rng.choice(values)

    def skewed(values):
        return one_of(*values, *[values[0]] * (len(values) // 2))

    times = [boundary + offset for boundary in boundaries for offset in offsets]
    timestamp = one_of(*times, datetime(2019, 12, 31), datetime(2025, 3, 9, 2, 30))
    cents = one_of(0, -250, 1, 999, 10_000, 33_333, 100_000)
    dollars = one_of(
        *map(Decimal, ["0", "-2.50", "0.01", "7.99", "8.00", "100.00", "333.33"])
    )
    units = one_of(-1, 0, 1, 1, 2, 3, 10)
    text = one_of("", " padded ", "Ñandú", "plain")
    flag = one_of(True, False)
    email = one_of(
        "", " ÉVA@example.com", "éva@example.com", *(f"{n}@x.test" for n in range(90))
    )
    codes = [f"P-{number}" for number in range(14)]
    product_code = skewed([*codes, "p-1", " P-2", "unknown"])
    customer_id = skewed(range(50))

    def generate_versions(keys, max_versions, **generators):
        rows = []
        for key in keys:
            for loaded in sorted(
                {random_load_time() for _ in range(rng.randint(1, max_versions))}
            ):
                row = {
                    **key,
                    "loaded": loaded,
                    **{name: gen() for name, gen in generators.items()},
                }
                if row.get("updated_at") and rng.random() < 0.9:
                    row["updated_at"] = loaded - timedelta(days=rng.choice([0, 1, 40]))
                elif row.get("updated_at"):
                    row["updated_at"] = min(row["updated_at"], loaded)
                rows += [row] * (rng.choice([1, 1, 1, 3]) if max_versions > 1 else 1)
        rng.shuffle(rows)
        return rows

    def id_keys(*bounds):
        return [{"id": number} for number in range(*bounds)]

    return write_feeds(
        folder,
        shop_customers=generate_versions(
            id_keys(40),
            5,
            email=email,
            first_name=text,
            last_name=text,
            phone=one_of("n/a", "(555) 01-00", *(f"5550{n}" for n in range(100, 160))),
            country_code=one_of("MX", "mx", "US"),
            total_spent=cents,
            created_at=timestamp,
            updated_at=timestamp,
        ),
        shop_orders=generate_versions(
            id_keys(150),
            4,
            customer_id=customer_id,
            status=one_of(
                "open", "closed", "cancelled", "archived", "Cancelled", " open"
            ),
            financial_status=one_of("paid", "pending", "refunded", "PAID"),
            fulfillment_status=text,
            cancel_reason=text,
            subtotal_price=dollars,
            total_price=dollars,
            total_discounts=dollars,
            total_line_items_price=dollars,
            created_at=timestamp,
            updated_at=timestamp,
            cancelled_at=timestamp,
            closed_at=timestamp,
        ),
        shop_order_line=generate_versions(
            id_keys(600),
            3,
            order_id=skewed(range(160)),
            product_id=skewed(range(12)),
            sku=product_code,
            quantity=units,
            price=cents,
            total_discount=one_of(0, 0, 1, 250),
        ),
        shop_products=generate_versions(
            id_keys(15), 1, handle=product_code, status=one_of("active", "draft", "Odd")
        ),
        pay_customers=generate_versions(
            [{"id": 0}, *id_keys(10, 45)], 1, email=email, created=timestamp
        ),
        pay_payments=generate_versions(
            id_keys(150),
            4,
            customer_id=customer_id,
            invoice_id=skewed(range(130)),
            amount=cents,
            amount_refunded=cents,
            status=one_of("succeeded", "succeeded", "refunded", "failed", "Succeeded"),
            created=timestamp,
        ),
        pay_invoices=generate_versions(
            id_keys(120),
            3,
            customer_id=customer_id,
            subscription_id=skewed(range(4)),
            amount_due=cents,
            amount_paid=cents,
            amount_remaining=cents,
            status=one_of("open", "open", "paid", "void", "uncollectible", "Paid"),
            currency=one_of("usd", "USD", "eur"),
            created=timestamp,
            period_start=timestamp,
            period_end=timestamp,
            due_date=timestamp,
        ),
        erp_products=generate_versions(
            [{"product_code": code} for code in codes],
            40,
            product_id=one_of(*range(20)),
            product_name=text,
            category_code=one_of("TOYS", "HOME"),
            brand=text,
            unit_cost=dollars,
            unit_price=dollars,
            is_active=flag,
            updated_date=timestamp,
        ),
        erp_inventory_snapshots=generate_versions(
            [
                {
                    "warehouse_id": warehouse_id,
                    "product_code": code,
                    "snapshot_date": date(2025, 6, day),
                }
                for warehouse_id in (1, 2, 3)
                for code in [*codes[:6], "unknown"]
                for day in rng.sample([20, 21, 24, 25, 26, 27, 28, 29, 30], 5)
            ],
            3,
            quantity_on_hand=units,
            quantity_reserved=one_of(0, 0, 1),
            reorder_point=units,
            reorder_quantity=units,
            unit_cost=dollars,
        ),
        erp_suppliers=generate_versions(
            [{"supplier_id": 1}, {"supplier_id": 2}], 1, supplier_name=text
        ),
    )
