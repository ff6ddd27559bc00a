"""Generate small input tables with nulls, duplicates, ties, orphaned foreign keys and boundary values.

All data is synthetic, including the deliberately malformed text. Each table is skewed so that one key
accounts for about a third of the rows.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import StructType

from tillwise.plans.churn.features import EVENT_NAMES
from tillwise.sources.schemas import SCHEMAS

# Month boundaries, and a time in the daylight saving gap of the test session's time zone.
EDGE_CASE_TIMESTAMPS = [
    datetime(2022, 3, 1),
    datetime(2022, 2, 28, 23, 59, 59, 999_999),
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 1, 1),
    datetime(2021, 12, 15, 23, 59, 59),
    datetime(2020, 1, 1),
    datetime(2019, 12, 31, 23),
]


class _DataGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def skewed(self, num_keys: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(num_keys)

    def or_null(self, value, share: float = 0.08):
        return None if self.random() < share else value

    def time(self, start: datetime, days: int) -> datetime:
        return start + timedelta(
            days=self.randrange(days), microseconds=self.randrange(86_400 * 10**6)
        )

    def with_copies(self, rows: list) -> list:
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 4)
        )
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def _generate_store_tables(rng: _DataGenerator) -> dict[str, list]:
    def pick_number(*typical_values: float) -> float | None:
        return rng.pick(*typical_values * 4, None, math.nan, math.inf, -math.inf)

    def pick_date() -> datetime | None:
        return rng.or_null(
            datetime(
                rng.pick(1994, 1995, 1997, 1998, 2001, 2002), rng.randint(1, 12), 1, 5
            )
        )

    categories = ("PROMO", "promo", "Promo ", "SMALL", "LARGE", None)
    return {
        "nation": [(key, f"Land {key}", 0) for key in range(9)],
        "supplier": [(key, None, None, None) for key in range(5)],
        "customer": [
            (key, rng.pick("Sam", "Kim", None), rng.or_null(key % 10), None, None)
            for key in range(40)
        ],
        "part": [
            (
                key,
                None,
                rng.pick("A", "a", "B", None),
                categories[key % 6],
                rng.pick(1, 2, 3, None),
                pick_number(1.005, 2),
            )
            for key in range(30)
        ],
        "orders": [
            (
                key,
                rng.or_null(rng.skewed(44)),
                "F",
                pick_number(10, 0.125, -2.675),
                pick_date(),
                None,
            )
            for key in range(150)
        ],
        "lineitem": rng.with_copies(
            [
                (
                    rng.skewed(160),
                    rng.or_null(rng.skewed(32)),
                    rng.or_null(rng.skewed(6)),
                    1,
                    pick_number(1, 2, 0.335),
                )
                for _ in range(400)
            ]
        ),
    }


def _generate_item_text(rng: _DataGenerator) -> str | None:
    items = [
        {
            "product_id": rng.or_null(rng.skewed(24)),
            "quantity": rng.or_null(rng.pick(0, 1, 3)),
            "item_price": 5,
        }
        for _ in range(rng.pick(1, 1, 2, 4))
    ]
    reordered = repr([dict(reversed(item.items())) for item in items])
    malformed = (
        None,
        "[]",
        "",
        repr(items)[:-7],
        "[{'product_id': 1}]",
        repr(items).replace(": 5", f": {2**63}"),
    )
    return (
        rng.pick(*malformed)
        if rng.random() < 0.15
        else rng.pick(repr(items), repr(items), reordered)
    )


def _generate_shop_tables(rng: _DataGenerator) -> dict[str, list]:
    session_times = [
        *EDGE_CASE_TIMESTAMPS,
        *(rng.time(datetime(2021, 6, 1), 422) for _ in range(400)),
    ]
    searches = (
        "Thrift",
        "thrift",
        "Kid's Thrift",
        "Écru",
        "\U0001f462",
        "～",
        *"abcdefgh",
    )
    metadata = [
        None,
        None,
        "{'search_keywords': 'Thri",
        *(repr({"search_keywords": text}) for text in searches),
    ]

    def make_booking(index: int) -> tuple:
        session = rng.skewed(len(session_times))
        created_at = (
            rng.choice(session_times) if session == 0 else session_times[session]
        )
        deadline = created_at + rng.pick(
            timedelta(hours=-2), timedelta(0), timedelta(days=1), timedelta(hours=47)
        )
        payment = (
            rng.pick("Card", "card", "Cash", None),
            rng.pick(*["Success"] * 5, "Failed", "success"),
        )
        promo = (rng.pick("SAVE", "save ", "", None, None), rng.pick(0, 7))
        ids = (f"b{index}", rng.or_null(rng.skewed(34)), f"s{session}")
        charges = (
            rng.pick(0, 250),
            rng.or_null(deadline),
            rng.pick(100, 100, 350, 9_000),
        )
        return *ids, created_at, _generate_item_text(rng), *payment, *promo, *charges

    def make_click(index: int) -> tuple:
        session = rng.skewed(len(session_times))
        session_time = (
            rng.choice(session_times) if session == 0 else session_times[session]
        )
        event_time = session_time - rng.pick(
            timedelta(0), timedelta(seconds=1.5), timedelta(hours=1), timedelta(days=3)
        )
        name = rng.pick(*EVENT_NAMES, "SEARCH", "search")
        return (
            f"e{index}",
            f"s{session}",
            name,
            event_time,
            rng.pick("MOBILE", "WEB", "web", None),
            rng.choice(metadata),
        )

    def make_customer(key: int) -> tuple:
        boundary_birth_dates = (
            date(1986, 2, 28),
            date(1987, 6, 1),
            date(2007, 12, 31),
            date(2008, 1, 1),
        )
        birth_date = rng.pick(None, date(1900, 1, 1), *boundary_birth_dates)
        location = rng.pick(
            "Norvath", "norvath", "Kestrim ", "Little Ylvessa", "NULL", None
        )
        join_date = rng.pick(
            date(2019, 7, 31), date(2020, 8, 1), date(2022, 1, 31), date(2022, 9, 1)
        )
        return (
            key,
            rng.pick("F", "M", "F", "M", "m", None),
            birth_date,
            rng.pick("iOS", "NULL", None),
            location,
            join_date,
        )

    def make_catalog_line() -> str:
        name = rng.pick(
            "Tee", "Tee", "Tee, Plain", 'Bag, 14", Gift', "A,b,c,d", "", ","
        )
        key = rng.pick(*[str(rng.randrange(22))] * 6, "007", "x1", " 3", "9" * 19, "٣")
        line = f"{key},Men,Wear,,{rng.pick('Tops', 'Bags', '')},{rng.pick('Ink', '')},Fall,"
        line += f"{rng.pick('2018', '2018', '18', 'soon', '')},Daily,{name}"
        return rng.pick(
            *[line] * 8, "", line[:12], "id,gender,a,b,c,d,e,f,g,productDisplayName"
        )

    return {
        "shop_transactions": rng.with_copies(
            [make_booking(index) for index in range(600)]
        ),
        "click_stream": rng.with_copies([make_click(index) for index in range(2_000)]),
        "shop_customers": [make_customer(key) for key in (*range(30), 98, 99)],
        "shop_catalog_lines": [
            (line_no, make_catalog_line()) for line_no in rng.sample(range(500), 80)
        ],
    }


def _generate_marketplace_tables(rng: _DataGenerator) -> dict[str, list]:
    def rarely_null(value):
        return rng.or_null(value, share=0.03)

    def make_order(key: str) -> tuple:
        location = map(
            rarely_null,
            ("123", rng.pick("Ély", "ely", "Ely ", "Oz"), rng.pick("AA", "BB")),
        )
        return (
            key,
            f"c{key}",
            f"person{rng.skewed(60)}",
            *location,
            "any",
            rng.time(datetime(2015, 11, 1), 1_100),
        )

    def make_product(key: int) -> tuple:
        category = rng.pick("health_beauty", "toys", "Toys", None) if key else "toys"
        return (
            f"p{key}",
            "nome",
            category,
            1,
            1,
            None if key == 5 else 1,
            rng.pick(0.1, 0.1, 700.0),
            1,
            1,
            1,
        )

    def make_item(key: str, index: int) -> tuple:
        price = Decimal(rng.pick("0.10", "499.90", "999.91", "1249.90"))
        return key, index, f"p{rng.skewed(13)}", "seller", price, Decimal("0.10")

    def make_review(key: str, index: int) -> tuple:
        texts = (
            None,
            None,
            "",
            " ",
            "NULL",
            "no comment title",
            'a,"b"\\\r\nc\t\U0001f600',
        )
        answered_at = datetime(2018, 3, 11, 2, rng.pick(0, 30), 0, 1)
        return (
            f"r{index}",
            key,
            rng.randint(1, 5),
            rng.pick(*texts),
            rng.pick(*texts),
            answered_at,
            answered_at,
        )

    order_ids = [f"o{index}" for index in range(300)]
    payments = [
        (key, index, rng.or_null(rng.pick("card", "slip")), Decimal(1))
        for key in order_ids
        for index in rng.sample(range(1, 5), rng.pick(0, 1, 1, 1, 2, 3))
    ]
    items = [
        make_item(key, index + 1)
        for key in order_ids
        for index in range(rng.pick(0, 1, 1, 1, 2, 2, 5, 7))
    ]
    reviews = [
        make_review(key, index)
        for key in order_ids
        for index in rng.sample(range(20), rng.pick(0, 1, 1, 1, 2, 3))
    ]
    return {
        "market_orders": [make_order(key) for key in order_ids],
        "market_products": [make_product(key) for key in range(12)],
        "market_items": rng.with_copies(items),
        "market_payments": rng.with_copies(payments),
        "market_reviews": rng.with_copies(reviews),
    }


def _generate_household_row(rng: _DataGenerator, key: int) -> tuple:
    if key % 3 == 0:
        rng = _DataGenerator(1)
    education = rng.pick("Graduation", "2n Cycle", "PhD", "Master", "Basic", "phd")
    status = rng.pick("Together", "Married", "Single", "Widow", "YOLO", "Other")
    income = rng.or_null(
        rng.pick(rng.uniform(1e3, 9e4), 50_000.0, rng.uniform(1e3, 9e5))
    )
    invalid_dates = (
        "31-02-2013",
        "2013-11-05",
        "1-2-2013",
        " 01-02-2013",
        "01-02-2013\n",
    )
    enrolled_on = (
        rng.pick(*invalid_dates)
        if key % 12 == 1
        else rng.pick("29-02-2012", "31-12-2014")
    )
    demographics = (
        rng.pick(1893, 1960, 1975, 1990),
        education,
        status,
        income,
        rng.randrange(3),
        rng.randrange(2),
    )
    spend = [rng.pick(0, 5, 5, 900) for _ in range(6)]
    counts = [rng.randrange(9) for _ in range(5)]
    flags = [rng.pick(0, 0, 0, 1) for _ in range(5)]
    return (
        key,
        *demographics,
        enrolled_on,
        rng.randrange(100),
        *spend,
        *counts,
        *flags,
        0,
        3,
        11,
        rng.randrange(2),
    )


def _generate_fare_row(rng: _DataGenerator, key: int) -> tuple:
    if key % 3 == 0:
        rng = _DataGenerator(1)
    airline = "Lone Air" if key == 1 else rng.pick("A.B", "a.b", "Sky `1`", "Ünï/x")
    seat_class = rng.pick("Economy", "Economy", "Business")
    days_left = rng.randrange(1, 9)
    route = (
        rng.pick("Ax", "By", "Cz"),
        rng.pick("Dawn", "Night"),
        rng.pick("zero", "one", "two_plus"),
        "Noon",
    )
    price = (
        rng.pick(1, 1, 1, 1, 2, 30) * (900 if seat_class == "Business" else 100)
        + 400 // days_left
    )
    destination = rng.pick("Ax", "By")
    duration = rng.pick(1.5, 9.25)
    return (
        key,
        airline,
        f"F{key % 3}",
        *route,
        destination,
        seat_class,
        duration,
        days_left,
        price,
    )


def _generate_response_row(rng: _DataGenerator, key: int) -> tuple:
    arm = rng.pick(*["control", "exposed"] * 3, "Control", "holdout", None)
    answer = rng.pick(
        (1, 0), (1, 0), (0, 1), (0, 0), (1, 1), (None, 1), (1, None), (2, 0)
    )
    return (
        f"a{key}",
        arm,
        date(2021, 3, 1 + rng.skewed(28)),
        0,
        rng.or_null("phone"),
        1,
        "browser",
        *answer,
    )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = _DataGenerator(seed)
    tables = {
        **_generate_store_tables(rng),
        **_generate_shop_tables(rng),
        **_generate_marketplace_tables(rng),
        "households": [_generate_household_row(rng, key) for key in range(240)],
        "flight_fares": [_generate_fare_row(rng, key) for key in range(400)],
        "ad_responses": rng.with_copies(
            [_generate_response_row(rng, key) for key in range(300)]
        ),
    }
    column_names = {table: StructType.fromDDL(SCHEMAS[table]).names for table in tables}
    return {
        table: [dict(zip(column_names[table], row)) for row in rows]
        for table, rows in tables.items()
    }
