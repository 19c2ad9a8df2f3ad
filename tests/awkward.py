"""Small raw tables covering the data quality issues that the jobs must handle.

All data is synthetic, including the e-mails, passwords and corrupted labels. Columns are sampled
independently, so an order can span customers, markets and years, and any column except the ids
can be null. The keys are skewed: one customer and one order each hold about a third of the lines.
"""

import csv
import datetime
import io
import random

from quayline.sources.schemas import ORDER_LINES_SCHEMA

MARKETS = ["Europe", "Europe", "europe ", "LATAM", "Pacific  Asia", " Africa", ""]
MODES = [
    "Same Day",
    "First Class",
    "Second Class",
    "Standard Class",
    "same day",
    "Drone",
    "",
]
SEGMENTS = ["Consumer", "Corporate", "Home Office", "consumer"]
CATEGORIES = ["", "Tents ", "tents", "Élan", *(f"Category {n}" for n in range(28))]
COUNTRIES = [
    *(
        "EE. UU.",
        " Estados  Unidos",
        "estados unidos",
        "United States",
        "USA",
        "U.S.A.",
    ),
    *("M�xico", "México", "Per�", "Perú", "Peru", "Japan\t", "�"),
]
CITIES = [
    *("Berl�n", " Berl�n ", "Berlín", "Berlin", "BERLÍN", "Le�n", "León", "Lean"),
    *("�vor�", "Évora", "Ivory", "a.c�", "a.cd", "abcd", "Oldtown", "Newtown"),
    *(
        "St. John's",
        "St Johns",
        "St -  Johns",
        "No\xa0Break",
        "Line\nBreak",
        "Москва",
        "カタナ",
    ),
    *("\U0001d4d0ville", "�ville", "Ａville", "--", "??", "- -", "", "  ", "Loop A"),
]
ZIPCODES = ["00123", "A1-2b", " 7  7 ", "1,5", 'say "9"', ""]
TEXTS = [
    "a, b",
    'the "best"',
    "back\\slash\\",
    '\\"',
    " pad ",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "",
]
INVALID_TIMESTAMPS = [
    *(
        "2016-03-04 10:00",
        "2/30/2016 9:15",
        "13/1/2016 1:00",
        "1/1/2016 24:00",
        "1/1/2016 9:60",
    ),
    *(
        "1/1/16 9:00",
        "1/1/2016",
        " 1/1/2016 9:00",
        "1/1/2016 9:00\n",
        "1/1/2016 9:00:00",
        "-",
        "",
    ),
]
AMOUNTS = [
    0.0,
    0.1,
    0.2,
    -0.3,
    3.39,
    10.0,
    10.0,
    -10.0,
    99.99,
    2500.0,
    40_000.5,
    250_000.0,
]

COLUMN_VALUES = {
    "product_card_id": range(1, 15),
    "category_id": range(1, 9),
    "department_id": range(1, 4),
    "order_item_discount_rate": [
        0.0,
        0.01,
        0.05,
        0.0501,
        0.1,
        0.15,
        0.2,
        0.25,
        0.26,
        -0.1,
    ],
    "order_item_quantity": [0, 1, 1, 2, 5, 19, 20, 120, -1],
    "product_price": [9.99, 1e-7, 12345678.9],
    "days_for_shipping_real": range(-1, 12),
    "days_for_shipment_scheduled": [0, 1, 2, 4],
    "late_delivery_risk": [0, 0, 1, 1, 2],
    "delivery_status": [
        *("Late delivery", "Advance shipping", "Shipping on time", "Shipping canceled"),
        *("shipping canceled", 'Held, "maybe"'),
    ],
    "shipping_mode": MODES,
    "order_status": ["COMPLETE", "PENDING"],
    "market": MARKETS,
    "order_region": [
        "North",
        "North  ",
        " North",
        "north",
        "Far\tEast",
        "Far East",
        "West\t",
    ],
    "customer_segment": SEGMENTS,
    "latitude": [0.0, 18.25],
    "longitude": [-66.5],
    "product_name": [*TEXTS, *(f"Product {n}" for n in range(9))],
    "product_category_id": [1, 2],
    "product_description": [*TEXTS, "long " * 3000],
    "product_status": [0, 1],
    "category_name": CATEGORIES,
    "department_name": ["Outdoors", "Fitness", "fitness"],
    **dict.fromkeys(["order_country", "customer_country"], COUNTRIES),
    **dict.fromkeys(["order_city", "customer_city"], CITIES),
    **dict.fromkeys(
        ["order_state", "customer_state"], ["Île-de-France", "ÎLEDEFRANCE", "CA"]
    ),
    **dict.fromkeys(["order_zipcode", "customer_zipcode"], ZIPCODES),
}


def tables(seed: int = 1, lines: int = 600) -> dict[str, list[dict]]:
    """Generate all raw tables deterministically from ``seed``."""
    rng = random.Random(seed)
    order_lines = [_generate_order_line(rng, item_id) for item_id in range(-10, lines)]
    return {
        "order_lines": _with_duplicates(rng, order_lines) + [order_lines[0]] * 20,
        "order_line_feed": _with_duplicates(rng, _generate_change_feed(rng, lines)),
        "landing_lines": _generate_landing_rows(rng),
        "text_fixes": _to_records(("field", "bad_value", "good_value"), CORRECTIONS),
        "text_fix_batches": _generate_correction_batches(rng),
        "user_markets": _to_records(("user_email", "market"), MARKET_ENTITLEMENTS),
        "contract_terms": _build_contract_terms(),
        "report_views": _generate_report_views(rng),
    }


def _to_records(columns, rows) -> list[dict]:
    return [dict(zip(columns, row)) for row in rows]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _generate_timestamp(rng: random.Random, days: int) -> str:
    if rng.random() < 0.08:
        return rng.choice(INVALID_TIMESTAMPS)
    ts = datetime.datetime(2015, 10, 1) + datetime.timedelta(
        minutes=rng.randrange(days * 1440)
    )
    # Leave a gap in May 2016 and create a spike on that year's leap day.
    if (ts.year, ts.month) == (2016, 5):
        ts = ts.replace(month=2, day=29, hour=0, minute=0)
    return rng.choice(
        [f"{ts:%m/%d/%Y %H:%M}", f"{ts.month}/{ts.day}/{ts:%Y} {ts.hour}:{ts:%M}"]
    )


def _generate_order_line(
    rng: random.Random, item_id: int, days: int = 850, customers: int = 70
) -> dict:
    line = {
        name: rng.choice(
            COLUMN_VALUES.get(name, AMOUNTS if data_type == "double" else ["made-up"])
        )
        for name, data_type in ORDER_LINES_SCHEMA.items()
    }
    line["customer_id"] = 7 if rng.random() < 1 / 3 else rng.randrange(customers)
    line["order_date_dateorders"] = _generate_timestamp(rng, days)
    line["shipping_date_dateorders"] = _generate_timestamp(rng, days)
    line = {
        name: None if rng.random() < 0.07 else value for name, value in line.items()
    }
    order_id = 7 if rng.random() < 1 / 3 else rng.randrange(-20, 180)
    return line | {"order_item_id": item_id, "order_id": order_id}


def _generate_change_feed(rng: random.Random, num_existing_lines: int) -> list[dict]:
    start = datetime.datetime(2018, 1, 30, tzinfo=datetime.timezone.utc)
    changes = []
    for change_id in range(200):
        changed_at = start + datetime.timedelta(hours=6 * rng.randrange(16))
        received_at = changed_at + datetime.timedelta(
            minutes=rng.choice([5, 1440, 1441, 50_000])
        )
        item_id = rng.randrange(num_existing_lines - 40, num_existing_lines + 30)
        cdc_metadata = {
            "change_id": change_id,
            "changed_at": changed_at,
            "received_at": received_at,
        }
        line = _generate_order_line(rng, item_id, days=950, customers=90)
        changes.append(
            cdc_metadata | {"batch_id": f"batch_{received_at:%Y%m%d}"} | line
        )
    return changes


def format_csv_record(fields) -> str:
    """Format fields as one RFC 4180 record, replacing line breaks with spaces."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue().replace("\r", " ").replace("\n", " ")


def _generate_landing_rows(rng: random.Random) -> list[dict]:
    column_names = list(ORDER_LINES_SCHEMA)
    shuffled_names = rng.sample(column_names, len(column_names))

    def generate_csv_lines(columns: list[str], header: str) -> list[str]:
        lines = (_generate_order_line(rng, rng.randrange(80)) for _ in range(40))
        return [
            header,
            *(format_csv_record(line[name] for name in columns) for line in lines),
            header,
        ]

    files = {
        "plain.csv": generate_csv_lines(
            column_names,
            ",".join(name.replace("_", " ").title() for name in column_names),
        ),
        "marked.csv": generate_csv_lines(
            shuffled_names,
            "\ufeff" + ", ".join(shuffled_names).upper().replace("_", " - "),
        ),
        "narrow.csv": [
            'Order Item Id,Sales,sales,"Sales_1",SALES,Tax %,,?,"Order/City",Order Item Quantity',
            *(
                '1,1.5,2,3,4,5,6,7,"a ""b"", c",3',
                "2,n/a,,,,,,, Berl�n ,2.5",
                '"3",,,,,,,,"",',
            ),
            *(
                '4,"12,50",,,,,,,x,99999999999',
                "5,NaN,,,,,,,x,1e2",
                "-6,-.5,,,,,,,x,-2",
            ),
            *(
                "7.0,,,,,,,,,",
                ",,,,,,,,,",
                "9223372036854775808,,,,,,,,,",
                "x,,,,,,,,,",
            ),
            *(
                "8,1",
                "9,,,,,,,,,,",
                "",
                '10,,,,,,,,"open,',
                '11,,,,,,,,a"b,',
                '12,,,,,,,,"a"b,',
            ),
        ],
        "no_id.csv": ["Order Id,Sales", "1,2"],
        "empty_header.csv": ["", "1"],
        "broken_header.csv": ['"Order Item Id,Sales', "1,2"],
        "only_header.csv": ["Order Item Id"],
    }
    numbered_lines = [
        (name, 10 + 2 * position, line)
        for name, lines in files.items()
        for position, line in enumerate(lines)
    ]
    return _to_records(
        ("file_name", "line_no", "line"),
        rng.sample(numbered_lines, len(numbered_lines)),
    )


CORRECTIONS = [
    *[
        ("city", "Berl�n", good_value)
        for good_value in ("Berlín", "Berlín", "Berlin", None)
    ],
    ("city", "Le�n", None),
    ("city", "Oldtown", "Midtown"),
    ("city", "MIDTOWN", "Latetown"),
    ("city", "Latetown", "Newtown"),
    ("city", "Loop A", "Loop B"),
    ("city", "Loop B", "Loop A"),
    ("city", "--", "Ivory"),
    ("city", "Lean", "Le�n"),
    ("city", "Per�", "Wrong field"),
    ("country", "M�xico", "México"),
    ("country", "U.S.A.", "United States"),
    ("state", "CA", "California"),
]

MARKET_ENTITLEMENTS = [
    ("ana@example.com", "Europe   "),
    ("ANA@example.com ", "EUROPE"),
    ("ana@example.com", "latam"),
    ("bo@example.com", "LATAM"),
    ("bo@example.com", "LATAM"),
    ("cy@example.com", "Africa"),
    ("di@example.com", None),
    ("ed@example.com", " "),
    (None, "Pacific  Asia"),
    (None, None),
]


def _generate_correction_batches(rng: random.Random) -> list[dict]:
    entries = (
        (
            entry_id,
            rng.randrange(4),
            "city",
            rng.choice(CITIES[:9]),
            rng.choice(["A", "B", None]),
        )
        for entry_id in range(30)
    )
    return _to_records(
        ("entry_id", "batch_no", "field", "bad_value", "good_value"), entries
    )


def _build_contract_terms() -> list[dict]:
    columns = (
        *(
            "customer_segment",
            "tier_label",
            "annual_spend_min_usd",
            "annual_spend_max_usd",
        ),
        *("rebate_pct", "payment_terms_days", "sla_service_level_target_pct"),
        *("sla_penalty_pct_per_day", "grace_period_hours"),
    )
    tiers = [
        ("Consumer", "Base", 0, 10, 0.0, 14, 0.5, 0.02, 24),
        ("Consumer", "Plus", 10, 250_000, 0.02, 30, 0.9, 0.02, 36),
        ("Corporate", "All", -100, 9_000_000, 0.01, 30, 0.5, 0.01, 0),
        ("Corporate", "Upper B", 2500, 500_000, 0.04, 60, 1.0, 0.03, 12),
        ("Corporate", "Upper A", 2500, 50_000, 0.03, 45, 0.95, 0.02, 48),
    ]
    return _to_records(columns, tiers)


def _generate_report_views(rng: random.Random) -> list[dict]:
    choices = {
        "order_years": [2015, 2016, 2017, 2018],
        "markets": [*MARKETS, "all"],
        "categories": CATEGORIES,
        "shipping_modes": MODES,
        "segments": SEGMENTS,
        "freight_surcharges": [0.1, 0.25],
        "moq_thresholds": [0, 5, 20],
        "rebate_shifts": [0.005, 0.02],
    }

    def sample_selection(values: list) -> list | None:
        size = rng.choice([None, 0, 0, 1, 2, 4])
        return None if size is None else rng.choices([*values, None], k=size)

    return [
        {
            "view_id": view_id,
            "user_email": rng.choice(
                [email for email, _ in MARKET_ENTITLEMENTS] + ["nobody@example.com"]
            ),
            "user_role": rng.choice(
                ["Executive", "MarketManager"] * 3 + ["executive", None]
            ),
            **{name: sample_selection(values) for name, values in choices.items()},
        }
        for view_id in range(150)
    ]
