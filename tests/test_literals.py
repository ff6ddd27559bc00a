"""Test that Python literal strings are parsed as Python parses them. All malformed inputs here are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import literal_eval_or_none
from tests.support import assert_rows_equal, read_pandas
from tillwise.plans.shop import jobs
from tillwise.plans.shop.bookings import ITEM_FIELDS, booking_items
from tillwise.plans.shop.clicks import INTEGER_KEYS, TEXT_KEYS, parse_event_metadata
from tillwise.sources.workspace import create_small_dataframe

pytestmark = pytest.mark.filterwarnings("ignore:.*invalid (octal )?escape sequence")

INTEGER_FORMS = [
    *"1_000 0_0 0x10 -0X_f_F +0o17 0b1_01 0x00000000000000000001 1__0 1_ _1 0_1 0x 0o8 0b2".split(),
    *[
        formatter(number)
        for formatter in (hex, oct, bin)
        for number in (2**63 - 1, -(2**63), 2**63, 2**64 - 1, 2**64, 2**66)
    ],
]

EDGE_CASE_RECORDS = [
    "{}",
    "",
    "None",
    "[]",
    "{,}",
    "{'quantity': 1,}",
    '{ "quantity" :+1 ,\n \'promo_code\':"it\'s" } ',
    "{'quantity': 1, 'quantity': 2}",
    "{'quantity': 1, \"quantity\": None}",
    "{'quantity': '1', 'promo_code': 5, 'other': 'x'}",
    "{'search_keywords': 'quantity', 'item_price': -3}",
    "{'search_keywords': \"', 'quantity': 7, '\"}",
    "{'search_keywords': 'None', 'promo_code': None, 'payment_status': ''}",
    r"{'search_keywords': '\x41\u00e9\U0001f462\ufeff\101\0\777\a\b\f\n\r\t\v\\n\'\"\q'}",
    r"{'qu\x61ntity': 3}",
    "{'search_keywords': 'a\\\nb\tc'}",
    "{'search_keywords': 'line\nbreak'}",
    r"{'search_keywords': '\x4'}",
    r"{'search_keywords': '\U00110000'}",
    "{'quantity': 007}",
    r"{u'search_keywords': U'Dress\xe9', u'quantity': 1, 'promo_code': u''}",
    "{uu'quantity': 1}",
    "{'promo_code': b'x'}",
    *[f"{{'quantity': {number}}}" for number in INTEGER_FORMS],
    "{'quantity': 1.5}",
    "{'quantity': True}",
    "{'quantity': [1]}",
    "{1: 2}",
    "{'quantity': 1} x",
    "{'quantity': 1 'item_price': 2}",
    f"{{'quantity': {2**63 - 1}, 'item_price': {-(2**63)}, 'product_id': {2**63}}}",
    repr({"search_keywords": "back\\slash " * 20_000}),
]


def _is_int64(value) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def _expected_fields(literal: str) -> tuple:
    record = literal_eval_or_none(literal)
    is_flat_dict = isinstance(record, dict) and all(
        type(key) is str and type(value) in (str, int, type(None))
        for key, value in record.items()
    )
    record = record if is_flat_dict else {}
    text_values = [
        record[key] if type(record.get(key)) is str else None for key in TEXT_KEYS
    ]
    return (
        not is_flat_dict,
        *text_values,
        *[record[key] if _is_int64(record.get(key)) else None for key in INTEGER_KEYS],
    )


def _check_records(spark, literals: list[str]) -> None:
    rows = [(str(index), "SEARCH", literal) for index, literal in enumerate(literals)]
    clicks_df = create_small_dataframe(
        spark, rows, "event_id string, event_name string, event_metadata string"
    )
    assert_rows_equal(
        parse_event_metadata(clicks_df),
        [
            (event_id, name, *_expected_fields(literal))
            for event_id, name, literal in rows
        ],
    )


def test_event_metadata_handles_edge_cases_and_truncated_records(spark):
    full_literal = repr({"search_keywords": "a'b\"c}", "quantity": 12})
    _check_records(
        spark,
        EDGE_CASE_RECORDS
        + [full_literal[:length] for length in range(len(full_literal) + 1)],
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.dictionaries(
            st.sampled_from(TEXT_KEYS + INTEGER_KEYS) | st.text(),
            st.none() | st.integers() | st.text(),
        ),
        min_size=25,
    )
)
def test_serialized_records_round_trip(spark, records):
    _check_records(
        spark, [serialize(record) for record in records for serialize in (repr, ascii)]
    )


def test_generated_event_metadata(spark, generated_folder):
    events = read_pandas(generated_folder, "click_stream")[
        ["event_id", "event_name", "event_metadata"]
    ]
    expected = [
        (event_id, name, *_expected_fields(literal))
        for event_id, name, literal in events.dropna().drop_duplicates().values
    ]
    assert_rows_equal(jobs.extract_event_metadata(spark, generated_folder), expected)


def _expected_items(literal: str | None) -> list[tuple]:
    items = literal_eval_or_none(literal or "")
    is_valid = isinstance(items, list) and all(
        isinstance(item, dict)
        and set(item) == set(ITEM_FIELDS)
        and all(v is None or _is_int64(v) for v in item.values())
        for item in items
    )
    if is_valid and items:
        return [
            (position, *map(item.get, ITEM_FIELDS), "ok")
            for position, item in enumerate(items, start=1)
        ]
    return [
        (
            0,
            None,
            None,
            None,
            "missing" if literal is None else "empty" if is_valid else "malformed",
        )
    ]


def test_explode_booking_items_handles_valid_and_malformed_lists(spark):
    item = {"product_id": 7, "quantity": None, "item_price": 0}
    full_literal = repr([item, item])
    literals = [
        None,
        "[ ]",
        "[,]",
        "[None]",
        repr(item),
        repr([item] * 5_000),
        repr([{**item, "extra": 1}]),
        repr([dict.fromkeys(item)]),
        *[
            repr([item, {**item, "quantity": value}])
            for value in (2**63 - 1, -(2**63), 2**63, "1", 1.0, True)
        ],
        '[ {"item_price" : -1, \'quantity\':+2,"product_id":\n3 , } , ]',
        "[{'product_id': 1, 'product_id': 2, 'quantity': 3}]",
        "[{'quantity': 9, u'product_id': 1, \"quantity\": 2, U'item_price': 3}, "
        + full_literal[1:],
        f"[{{'quantity': {2**70}, 'product_id': 1, 'item_price': 3, 'quantity': None}}]",
        *[full_literal.replace("7", number) for number in INTEGER_FORMS],
        full_literal.replace("7", "07"),
        full_literal.replace("}, {", "} {"),
        *[full_literal[:length] for length in range(len(full_literal) + 1)],
    ]
    rows = [(str(index), literal) for index, literal in enumerate(literals)]
    actual_df = booking_items(
        create_small_dataframe(
            spark, rows * 2, "booking_id string, product_metadata string"
        )
    )
    assert_rows_equal(
        actual_df,
        [
            (booking_id, *item_row)
            for booking_id, literal in rows
            for item_row in _expected_items(literal)
        ],
    )
