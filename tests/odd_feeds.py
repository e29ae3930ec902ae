"""Small synthetic feed exports with a high proportion of edge-case values."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us")
AMOUNT = pa.decimal128(12, 2)

# Repeated values are sampled more often, creating hot keys.
ORDER_IDS = [None, -(2**63), 2**63 - 1, *range(-3, 110), *[7] * 10]
CUSTOMER_IDS = [None, -(2**63), 2**63 - 1, *range(-2, 30), *[5] * 15]
PRODUCT_IDS = [None, 2**63 - 1, -7, *range(14), *[3] * 8]
VALID_DATES = [str(date(2022, 9, 11) + timedelta(days=29 * step)) for step in range(30)]
EDGE_DATES = [
    "0001-01-01",
    "1582-10-10",
    "2023-12-31",
    "2024-02-29",
    "2025-01-01",
    "9999-12-31",
]
INVALID_DATES = [
    None,
    "",
    "2023-02-30",
    "2023-1-05",
    " 2023-01-05",
    "0000-01-01",
    "2023-01-05\n",
]
AMOUNTS = [
    None,
    *map(Decimal, ["0", "-5", "0.01", "9999999999.99", "-9999999999.99", "250.50"]),
]
AMOUNTS += [Decimal("10.00"), Decimal("20.00")] * 5
CHANGE_TIMES = [
    None,
    datetime(1, 1, 1),
    datetime(2022, 9, 11),
    datetime(2022, 9, 11, 0, 0, 0, 1),
    datetime(2022, 9, 11, 12),
    datetime(2022, 9, 11, 23, 59, 59, 999_999),
    datetime(2022, 9, 12),
    datetime(2023, 1, 31, 23, 59),
    datetime(2023, 2, 1),
    datetime(2024, 2, 29, 8),
    datetime(2024, 12, 31, 23),
    datetime(9999, 12, 31),
]
EMAILS = [
    None,
    "",
    "plain",
    "a@",
    "@b",
    "a@b@c",
    "None@NoMail.example",
    "x@postbox.example ",
]
EMAILS += [f"user{number}@postbox.example" for number in range(150)] + [
    " USER1@postbox.example"
]
STATES = [None, "", "North", "north", " North", "South", "Øst"]
RESCUED_VALUES = [None] * 12 + [
    "",
    "{}",
    "[1]",
    "7",
    "null",
    '{"quantity":"3"',
    '{"quantity":" 3 ","_file_path":"made/up"}',
    '{"quantity":3,"Quantity":"4"}',
    '{"total_amount":"-12.5","note":null}',
    '{"total_amount":"12,50","inner":{"quantity":"2"}}',
    '{"quantity":"5"} trailing',
]
NUMBER_TEXTS = [
    None,
    "",
    "7",
    "-7",
    "007",
    "+7",
    "7 ",
    "7.",
    "7.5",
    "7.125",
    "1e3",
    "٧",
    "NaN",
]
NUMBER_TEXTS += ["2147483648", "9999999999.99", "10000000000", "9223372036854775808"]

_DATES = (TEXT, VALID_DATES + EDGE_DATES + INVALID_DATES)
_LINE_COLUMN_SPECS = {
    "order_id": (ID, ORDER_IDS),
    "customer_id": (ID, [*CUSTOMER_IDS, 777]),
    "product_id": (ID, [*PRODUCT_IDS, 888]),
    "order_date": _DATES,
}
_PRODUCT_COLUMN_SPECS = {
    "product_id": (ID, PRODUCT_IDS),
    "product_name": (TEXT, [None, "", *["Desk lamp"] * 10]),
    "category": (TEXT, [None, " home", *["Home"] * 5]),
    "brand": (TEXT, [None, "Weiß", *["Acme"] * 10]),
    "price": (pa.float64(), [None, math.nan, math.inf, 0.0, -0.0, -2.5, *[9.99] * 4]),
}
_EXPORT_SPECS = {
    "raw_orders": {
        **_LINE_COLUMN_SPECS,
        "quantity": (pa.int32(), [None, 0, -1, 2**31 - 1, -(2**31), *[1, 2] * 6]),
        "unit_price": (AMOUNT, AMOUNTS),
        "total_amount": (AMOUNT, AMOUNTS),
        "_rescued_data": (TEXT, RESCUED_VALUES),
    },
    "raw_orders_wide": {
        **_LINE_COLUMN_SPECS,
        "quantity": (ID, [None, 1, 2**31 - 1, 2**31, -(2**31) - 1]),
        "total_amount": (AMOUNT, AMOUNTS),
        "channel": (TEXT, [None, "", "Web"]),
        "coupon_codes": (pa.list_(TEXT), [None, [], ["A", None]]),
        "ship_to": (
            pa.struct({"city": TEXT, "state": TEXT}),
            [None, {}, {"city": "Oldtown"}],
        ),
    },
    "raw_orders_text": {
        **dict.fromkeys(
            ["order_id", "customer_id", "product_id"], (TEXT, NUMBER_TEXTS)
        ),
        "order_date": _DATES,
        **dict.fromkeys(
            ["quantity", "unit_price", "total_amount"], (TEXT, NUMBER_TEXTS)
        ),
    },
    "raw_customers": {
        "customer_id": (ID, CUSTOMER_IDS),
        "first_name": (TEXT, [None, "", " ann", "Ann", "Anna", "Ann", "An", "An😀"]),
        "last_name": (TEXT, [None, "Lee", "LEE", "Lée", "Lee"]),
        "email": (TEXT, EMAILS),
        "city": (TEXT, [None, *["Oldtown", "oldtown "] * 3]),
        "state": (TEXT, STATES),
        "changed_at": (TIME, CHANGE_TIMES),
        "_rescued_data": (TEXT, RESCUED_VALUES),
    },
    "raw_products": {
        **_PRODUCT_COLUMN_SPECS,
        "changed_at": (TIME, CHANGE_TIMES),
        "_rescued_data": (TEXT, RESCUED_VALUES),
    },
    "product_dumps": _PRODUCT_COLUMN_SPECS,
}
_REFERENCE_TABLE_SPECS = {
    "customer_keys": {
        "dim_customer_key": (ID, [None, -4, 10**15, *range(1, 25)]),
        "customer_id": (ID, [*CUSTOMER_IDS, 555]),
        "create_date": (TIME, [datetime(2021, 1, 1), datetime(2022, 1, 1)]),
        "update_date": (TIME, [datetime(2022, 6, 1), datetime(2022, 7, 1)]),
    },
    "raw_regions": {
        "region_id": (ID, [None, 1, 2]),
        "region_name": (TEXT, [None, None, "Coast", "coast", "Élan", "Hills"]),
        "state": (TEXT, STATES[:-1]),
        "_rescued_data": (TEXT, RESCUED_VALUES),
    },
}


def generate_edge_case_feeds(seed=0):
    """Return Arrow tables keyed by feed name. Record ids are not in arrival order."""
    rng = random.Random(seed)

    def sample_columns(column_specs, n_rows):
        return {
            name: pa.array(rng.choices(values, k=n_rows), data_type)
            for name, (data_type, values) in column_specs.items()
        }

    arrival_times = [
        datetime(2024, 1, 1) + timedelta(days=10 * step) for step in range(-9, 9)
    ]
    dump_dates = [date(2023, month, 28) for month in range(1, 9)]
    feeds = {
        name: pa.table(sample_columns(column_specs, 30))
        for name, column_specs in _REFERENCE_TABLE_SPECS.items()
    }
    for name, column_specs in _EXPORT_SPECS.items():
        n_rows = 900 if name == "raw_orders" else 130
        arrival_spec = {"landed_at": (TIME, arrival_times)}
        if name == "product_dumps":
            arrival_spec = {"dump_date": (pa.date32(), dump_dates)}
        id_column = {"record_id": rng.sample(range(-5, n_rows), n_rows)}
        feeds[name] = pa.table(
            id_column | sample_columns(arrival_spec | column_specs, n_rows)
        )
    return {
        name: pa.concat_tables([table, table[:12], table[:3]])
        for name, table in feeds.items()
    }


def write_feeds(output_dir, feeds):
    """Write each feed as a Parquet file and return the output directory path."""
    for name, table in feeds.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
