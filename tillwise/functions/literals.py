"""Reading records that were exported as Python literals, like `{'quantity': 1, 'promo_code': None}`.

A JSON reader alone would miss `None` and Python's escapes, and would salvage parts of cut-off text. Here a
pattern first checks the whole text, and then the values are cut out of it. Values are strings in single or double
quotes, with or without `u` before them, integers in any of Python's forms, and `None`. Nearly all texts are laid out
just as Python prints them, so that cheap case is tried first.
Every repetition is possessive, so time is linear and no stack grows, however long the text.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    forall,
    from_json,
    get,
    lit,
    lpad,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)

from tillwise.functions import ColumnOrName, as_column

# Maps the character after a backslash to its decoded value. Unrecognized escapes keep their backslash.
_SHORT_ESCAPES = {
    "\\": "\\",
    "'": "'",
    '"': '"',
    "a": "\a",
    "b": "\b",
    "f": "\f",
    "n": "\n",
    "r": "\r",
    "t": "\t",
    "v": "\v",
    "\n": "",
}

_ESCAPE_PATTERN = r"\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4}|[0-7]{1,3}+|[^xuUN])"
_STRING_PATTERN = rf"""[uU]?+(?:'(?:[^'\\\n\r]++|{_ESCAPE_PATTERN})*+'|"(?:[^"\\\n\r]++|{_ESCAPE_PATTERN})*+")"""
_DIGITS_PATTERN = r"0[xX](?:_?+\p{XDigit})++|0[oO](?:_?+[0-7])++|0[bB](?:_?+[01])++|[1-9](?:_?+\d)*+|0(?:_?+0)*+"
_INTEGER_PATTERN = rf"[-+]?+(?:{_DIGITS_PATTERN})"
_VALUE_PATTERN = rf"(?:{_STRING_PATTERN}|{_INTEGER_PATTERN}|None)"

# Each pattern matches the radix prefix and captures the digits of a number that fits in 64 bits.
_PATTERNS_BY_RADIX = {
    16: r"0[xX]0*(\w{1,16})",
    8: r"0[oO]0*(1?\d{1,21})",
    2: r"0[bB]0*(\d{1,64})",
}

# Fast-path values that need no unescaping or range check.
_PLAIN_STRING_PATTERN = r"'[^'\\\p{Cntrl}]*+'"
_PLAIN_INTEGER_PATTERN = r"(?:[1-9]\d{0,17}+|0)"


def _entry_pattern(key: str, value: str) -> str:
    return rf"{key}\s*+:\s*+{value}"


def _strict_collection_pattern(opening: str, element: str, closing: str) -> str:
    """Build an anchored regex for bracketed elements separated by a comma and a single space."""
    return rf"\A\{opening}(?:{element})(?:, (?:{element}))*+\{closing}\z"


def _lenient_collection_pattern(opening: str, element: str, closing: str) -> str:
    """Build an anchored regex for bracketed elements, allowing arbitrary whitespace and a trailing comma."""
    return rf"\A\s*+\{opening}\s*+(?:{element}\s*+(?:,\s*+|(?=\{closing})))*+\{closing}\s*+\z"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions inside a conditional branch.
    """
    return get(transform(array(value), func), 0)


def _decode_code_point(hex_digits: Column) -> Column:
    """Decode a hex code point to a character. Surrogates, which UTF-8 cannot encode, become U+FFFD."""
    code_point = regexp_replace(
        lpad(hex_digits, 8, "0"), "(?i)0000d[89a-f]..", "0000fffd"
    )
    byte_order_mark = lit("0000feff")
    return decode(unhex(concat(byte_order_mark, code_point)), "UTF-32")


def _unescape(piece: Column) -> Column:
    escapes = lit([f"\\{character}" for character in _SHORT_ESCAPES])
    unescaped = try_element_at(
        map_from_arrays(escapes, lit(list(_SHORT_ESCAPES.values()))), piece
    )
    return (
        when(piece.rlike(r"\A\\[xuU]"), _decode_code_point(substring(piece, 3, 8)))
        .when(
            piece.rlike(r"\A\\[0-7]"),
            _decode_code_point(conv(substring(piece, 2, 3), 8, 16)),
        )
        .otherwise(coalesce(unescaped, piece))
    )


def _parse_string_literal(literal: Column) -> Column:
    """Unquote and unescape a string literal, returning null for other literal types."""
    body = regexp_extract(literal, r"(?s)\A[uU]?+.(.*).\z", 1)
    pieces = regexp_extract_all(body, lit(rf"{_ESCAPE_PATTERN}|[^\\]++"), 0)
    return when(
        literal.rlike("\\A[uU]?['\"]"), array_join(transform(pieces, _unescape), "")
    )


def _parse_integer_literal(literal: Column) -> Column:
    """Parse an integer literal as a bigint, returning null on overflow or for other literal types."""
    cleaned = replace(literal, lit("_"))
    sign = regexp_extract(cleaned, r"\A-?", 0)
    candidates = [cleaned]
    for radix, pattern in _PATTERNS_BY_RADIX.items():
        candidates.append(
            concat(
                sign,
                conv(regexp_extract(cleaned, rf"\A[-+]?{pattern}\z", 1), radix, 10),
            )
        )
    return coalesce(*[candidate.try_cast("bigint") for candidate in candidates])


def parse_record(
    text: ColumnOrName, string_keys: Sequence[str], integer_keys: Sequence[str]
) -> Column:
    """Parse a flat dict literal with string keys into a struct of the given keys, or null for any other input.

    A field is null if its key is missing or its value is None, has the wrong type or overflows 64 bits.
    As in Python, duplicate keys resolve to the last value.
    """
    text = as_column(text)
    dtypes = {
        **dict.fromkeys(string_keys, "string"),
        **dict.fromkeys(integer_keys, "bigint"),
    }
    plain_patterns = {"string": _PLAIN_STRING_PATTERN, "bigint": _PLAIN_INTEGER_PATTERN}
    plain_entry = "|".join(
        f"'{re.escape(key)}': {plain_patterns[dtype]}" for key, dtype in dtypes.items()
    )
    parsed_json = from_json(
        text, ", ".join(f"`{key}` {dtype}" for key, dtype in dtypes.items())
    )

    def parse_token(literal: Column) -> Column:
        return struct(
            _parse_string_literal(literal).alias("string"),
            _parse_integer_literal(literal).alias("bigint"),
        )

    def extract_field(kv_tokens: Column, key: str) -> Column:
        values = F.filter(
            kv_tokens, lambda _, i: (i % 2 == 1) & (get(kv_tokens, i - 1).string == key)
        )
        return try_element_at(values, lit(-1))[dtypes[key]].alias(key)

    tokens = transform(regexp_extract_all(text, lit(_VALUE_PATTERN), 0), parse_token)
    fallback = _evaluate_once(
        tokens,
        lambda kv_tokens: struct(*[extract_field(kv_tokens, key) for key in dtypes]),
    )
    is_record = text.rlike(
        _lenient_collection_pattern(
            "{", _entry_pattern(_STRING_PATTERN, _VALUE_PATTERN), "}"
        )
    )
    return when(
        text.rlike(_strict_collection_pattern("{", plain_entry, "}")), parsed_json
    ).when(is_record, fallback)


def is_integer_records(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Return whether `text` is a list of dicts with exactly these keys and only 64-bit integer or None values."""
    text, escaped_keys = as_column(text), [re.escape(key) for key in keys]
    repr_entries = ", ".join(
        f"'{name}': (?:{_PLAIN_INTEGER_PATTERN}|None)" for name in escaped_keys
    )
    quoted_keys = [f"""[uU]?+(?:'{name}'|"{name}")""" for name in escaped_keys]
    key_lookaheads = "".join(rf"(?=[^}}]*?{key})" for key in quoted_keys)
    entry_pattern = _entry_pattern(
        f"(?:{'|'.join(quoted_keys)})", f"(?:{_INTEGER_PATTERN}|None)"
    )
    record_pattern = (
        rf"\{{{key_lookaheads}\s*+(?:{entry_pattern}\s*+(?:,\s*+|(?=\}})))*+\}}"
    )
    values = concat(*[_extract_last_literals(text, key) for key in keys])
    in_range = forall(
        values,
        lambda value: (value == "None") | _parse_integer_literal(value).isNotNull(),
    )
    is_repr_format = text.rlike(
        _strict_collection_pattern("[", rf"\{{{repr_entries}\}}", "]")
    )
    return is_repr_format | (
        text.rlike(_lenient_collection_pattern("[", record_pattern, "]")) & in_range
    )


def _extract_last_literals(text: ColumnOrName, key: str) -> Column:
    """Extract the raw literal for the last occurrence of `key` in each record."""
    key_pattern = f"['\"]{re.escape(key)}['\"]"
    return regexp_extract_all(
        text,
        lit(_entry_pattern(key_pattern, r"([-+\w]++)") + f"(?![^}}]*?{key_pattern})"),
        1,
    )


def extract_integer_field(text: ColumnOrName, key: str) -> Column:
    """Return an array with the value of `key` from each record.

    `text` must satisfy `is_integer_records`. Duplicate keys resolve to the last value.
    """
    return transform(_extract_last_literals(text, key), _parse_integer_literal)
