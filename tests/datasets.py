"""Small test datasets. All names, contact details and malformed values are synthetic."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

# Small enough to verify by hand, and designed so that likely logic errors change the results.
HAND_CHECKED_TABLES = {
    "stores": [
        (1, "1 Mill Lane", "Northgate", "5550000000001", "2021-01-01 09:00"),
        (2, "2 Quay Road", "Riverside", "5550000000002", "2022-06-01 09:00"),
        (3, "3 Ridge Way", "Hilltop", "5550000000003", None),
    ],
    "customers": [
        (1, "Ana", "Ray", "ana.ray1@a.test", "5551110001234", "2024-01-01 10:00"),
        (2, "Abe", "Fox", "abe.fox2@a.test", "5552220001234", "2024-01-02 10:00"),
        (3, "Ash", "Lee", "ash.lee3@a.test", "5553330009876", "2024-01-03 10:00"),
        (4, "Kim", "Orr", "kim.orr4@b.test", "5554440001234", None),
    ],
    "ingredients": [
        (1, "Flour", "150.00", "grams"),
        (2, "Passata", "40.00", "ml"),
        (3, "Rocket", "49.00", "grams"),
        (4, "Capers", "10.00", "pieces"),
    ],
    "menu_items": [
        (1, "Plain Pie", "Classic", "Small", "10.00"),
        (2, "Plain Pie", "Classic", "Large", "15.50"),
        (3, "Garden Pie", "Vegetarian", None, "8.25"),
        (4, "Unsold Pie", "Deluxe", "Family", "20.00"),
    ],
    "item_ingredients": [
        (1, 1, "20.00"),
        (1, 2, "5.50"),
        (2, 1, "30.00"),
        (2, 2, "8.00"),
        (3, 1, "20.00"),
        (3, 3, "12.25"),
        (4, 3, "10.00"),
    ],
    "store_orders": [
        (1, 1, 1, "2024-03-01 17:05:00", "21.00", "Completed"),
        (2, 2, 1, "2024-03-01 17:59:59", "39.25", "Cancelled"),
        (3, None, 2, "2024-03-02 18:00:00", "17.00", "Completed"),
        (4, 1, 2, "2024-04-01 00:00:00", "18.25", "Preparing"),
        (5, 3, 1, "2024-04-02 23:59:59", "0.00", "Pending"),
    ],
    "order_items": [
        (1, 1, 1, 2, "10.50"),
        (2, 2, 2, 2, "15.50"),
        (3, 2, 3, 1, "8.25"),
        (4, 3, 3, 1, "8.00"),
        (5, 3, 3, 1, "9.00"),
        (6, 4, 1, 1, "9.75"),
        (7, 4, 3, 1, "8.50"),
    ],
}

TEXTS = [
    "",
    " ",
    "NULL",
    " Ana ",
    'a "b", c',
    "a\\",
    "x\ny",
    "x\r\ny\n",
    "\r",
    "007",
    "Ж🦊",
    "#",
]
STATUSES = [
    "Completed",
    "Cancelled",
    "Cancelled ",
    "cancelled",
    "Pending",
    "",
    "🦊" * 50,
]
EMAILS = [
    None,
    "",
    "none",
    "@x.test",
    "a@x.test",
    "ab@x.test",
    "a.b@c@d",
    " AB@x.test ",
    "🦊\nz@x",
]
EMAILS += ["a*@x.test", "a*+1000@x.test", "+1000@x.test"]
EMAILS += ["a" * 233 + "@x.test", "b" * 250 + "@x.test"]
PHONES = [
    None,
    "",
    "n/a",
    "****",
    "1234",
    "12345",
    "55551000",
    "55551001",
    "٩٩٩١٢٣٤٥٦٧",
    "²³ 12",
]
PHONES += [
    "+999 (01) 23-45",
    "*********1234",
    "9990000001234",
    "9990000001234 / 9990000009999",
]
TIMES = [None, "", "today", "2025-01-01", "2025-02-30T00:00:00", "2024-03-10T02:30:00"]
TIMES += ["2025-01-01 24:00:00", "2025-01-01T10:00:60"]
TIMES += ["2025-01-01T10:00:00Z\n", " 2025-01-01 10:00:00"]
TIMES += [
    "2025-01-01T00:00:00.5+18:00",
    "2025-01-01T00:00:00+18:01",
    "2025-01-01T00:00:00-00:30",
]
TIMES += [
    "1899-12-31T23:59:59Z",
    "2999-12-31T23:59:59.999999-01:00",
    "2025-01-01T00:00:00.1234567",
]
TIMES += [
    "2025-01-01T00:00:00+05:60",
    "２０２５-01-01T00:00:00",
    "2025-01-01t00:00:00z",
]
DOUBLES = [None, math.nan, math.inf, -math.inf, -0.0, 2.675, -2.675, 0.005, 1e-9, 1e300]
DOUBLES += [99999999.99, 99999999.994, 99999999.995, -99999999.995, 0.1 + 0.2]
OMITTED_FIELDS = [
    [],
    None,
    ["status"],
    ["order_timestamp", "status", None],
    ["Status", "store_id"],
]

# Includes times just before New York DST transitions, a leap day, and a year boundary.
BASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 1),
    datetime(2024, 11, 3),
    datetime(2024, 2, 28, 23),
]
BASE_TIMESTAMPS += [
    datetime(2023, 12, 31, 23),
    datetime(2024, 10, 31, 23),
    datetime(2024, 8, 20, 12),
]


def awkward(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case tables that satisfy the declared constraints but guarantee nothing else.

    The data includes skewed keys, ties, gaps, extreme and negative amounts, unusual strings,
    and duplicates.
    """
    rng = random.Random(seed)

    def skewed_choice(values: list):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def maybe_replace(value, edge_cases: list):
        return rng.choice(edge_cases) if rng.random() < 0.15 else value

    def random_amount() -> Decimal:
        return maybe_replace(
            Decimal(rng.randint(1, 40)) / 4, [0, -5, "99999999.99", "0.01", "10.10"]
        )

    def random_timestamp() -> datetime:
        minutes = rng.choice([0, 1, 2, 3, 59, 60, 61, 90, 120, 1440, 1441, 7 * 1440])
        return skewed_choice(BASE_TIMESTAMPS) + timedelta(
            minutes=minutes, microseconds=maybe_replace(0, [-1, 1])
        )

    def make_messages(count: int, make_payload) -> list[tuple]:
        rows = [
            (n, random_timestamp(), *make_payload())
            for n in rng.sample(range(-9, 4 * count), count)
        ]
        rows += [skewed_choice(rows) for _ in range(count // 3)]
        return rng.sample(rows, len(rows))

    def make_keys(count: int) -> list[int]:
        return rng.sample(range(-3, 3 * count), count)

    def random_foreign_key(parent_ids: list[int]):
        return maybe_replace(skewed_choice(parent_ids), [None, 10**12])

    store_ids, customer_ids, ingredient_ids, item_ids, order_ids = map(
        make_keys, (6, 30, 9, 14, 400)
    )
    new_order_ids = list(range(5000, 5120)) + order_ids[:20]
    raw_statuses = [None, "x" * 51, *STATUSES]
    order_lines = [
        (order_id, skewed_choice(item_ids[:2]), 1, random_amount())
        for order_id in order_ids[:350]
    ]
    order_lines += [
        (
            skewed_choice(order_ids[:150]),
            skewed_choice(item_ids[:11]),
            maybe_replace(rng.randint(1, 3), [2**31 - 1]),
            random_amount(),
        )
        for _ in range(600)
    ]
    return {
        "stores": [
            (
                n,
                rng.choice(TEXTS),
                skewed_choice(TEXTS),
                f"0{n}",
                maybe_replace(random_timestamp(), [None]),
            )
            for n in store_ids
        ],
        "customers": [
            (
                n,
                rng.choice(TEXTS),
                maybe_replace(rng.choice(TEXTS), ["🦊" * 100]),
                f"a*+{1003 + n}@x.test" if index else "a*@x.test",
                f"*********1234{1003 + n}" if index else "*********1234",
                maybe_replace(random_timestamp(), [None]),
            )
            for index, n in enumerate(customer_ids)
        ],
        "ingredients": [
            (
                n,
                "Salt" + " " * index,
                rng.choice([0, -1, 40, 300, 10**7]),
                rng.choice(TEXTS),
            )
            for index, n in enumerate(ingredient_ids)
        ],
        "menu_items": [
            (
                n,
                skewed_choice(TEXTS),
                skewed_choice(["Pie", "pie", "Pie ", ""]),
                skewed_choice([None, "", "L"]),
                random_amount(),
            )
            for n in item_ids
        ],
        "item_ingredients": [
            (item_id, ingredient_id, rng.choice([-3, 0, 1, "2.50", 7]))
            for item_id in item_ids[1:]
            for ingredient_id in rng.sample(ingredient_ids[:7], 3)
        ],
        "store_orders": [
            (
                n,
                maybe_replace(skewed_choice(customer_ids[:25]), [None]),
                skewed_choice(store_ids[:4]),
                random_timestamp(),
                random_amount(),
                skewed_choice(STATUSES),
            )
            for n in order_ids
        ],
        "order_items": [
            (n, *line) for n, line in zip(make_keys(len(order_lines)), order_lines)
        ],
        "new_customers": make_messages(
            300,
            lambda: (
                maybe_replace(rng.choice(TEXTS), [None, "🦊" * 100, "x" * 101]),
                maybe_replace("Ray", [None, "x" * 101]),
                rng.choice(EMAILS + [f"p{rng.randrange(90)}@x.test"] * 20),
                rng.choice(PHONES + [f"999-000-{rng.randrange(90):04}"] * 20),
                rng.choice(TIMES),
            ),
        ),
        "new_orders": make_messages(
            300,
            lambda: (
                maybe_replace(skewed_choice(new_order_ids), [None]),
                random_foreign_key(customer_ids),
                random_foreign_key(store_ids),
                maybe_replace(random_timestamp(), [None]),
                maybe_replace(rng.uniform(0, 50), DOUBLES),
                maybe_replace("Pending", raw_statuses),
                skewed_choice(OMITTED_FIELDS),
            ),
        ),
        "new_order_items": make_messages(
            600,
            lambda: (
                random_foreign_key(new_order_ids),
                random_foreign_key(item_ids),
                maybe_replace(rng.randint(1, 3), [None, 0, -2, 2**31 - 1]),
                maybe_replace(rng.uniform(0, 20), DOUBLES),
            ),
        ),
        "order_updates": make_messages(
            500,
            lambda: (
                random_foreign_key(order_ids[:60] + new_order_ids[:60]),
                maybe_replace(random_timestamp(), [None]),
                maybe_replace(rng.choice(STATUSES[:3]), raw_statuses),
                rng.choice([None, random_amount()]),
            ),
        ),
        "delete_requests": make_messages(
            60,
            lambda: [
                rng.choice([*ids, 10**12]) if rng.random() < 0.3 else None
                for ids in (
                    order_ids,
                    customer_ids,
                    store_ids,
                    ingredient_ids,
                    item_ids,
                )
            ],
        ),
        "signup_receipts": [
            (
                n,
                random_timestamp(),
                random_foreign_key(customer_ids),
                rng.choice(EMAILS),
                rng.choice(PHONES),
            )
            for n in range(80)
        ],
        "quarantined_orders": [
            (
                n,
                random_timestamp(),
                "bounds",
                random_foreign_key(order_ids),
                random_foreign_key(customer_ids),
                None,
                None,
                1e300,
                None,
            )
            for n in range(80)
        ],
    }
