"""Licence detection by sentence matching (German, Manabe and Inoue, 2010), using only built-in Spark functions.

A text is split into sentences, each normalised sentence is mapped to the ids of the known sentences it contains,
and ordered rules are matched against the sequence of ids. All processing is per row, with no
shuffles, joins or Python UDFs.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    arrays_overlap,
    arrays_zip,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from tillwise.functions.labels import first_match
from tillwise.llm import license_rules as known
from tillwise.llm.batches import sanitize_text

NO_LICENSE = "none"

# Maximum number of unknown sentences allowed between two consecutive sentences of a rule.
MAX_GAP = 2

_UNKNOWN, _MATCHED = "?", "="
_SENTENCE_END_PATTERN = r"[.!?](?<!\b[vV]\.)\s+|\n[ \t\r]*\n"
_NOTICE_PATTERN = (
    f"(?:{known.NOTICE_PREFIX_PATTERN}|or(?: under)?){known.NOTICE_FILLER_PATTERN} "
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect the licences declared in each row of `docs` (doc_id, text). Returns doc_id and:

    - `sentence_ids`: the known sentences in order. `Notice:MIT` names a licence, `Or:MIT` an alternative licence;
    - `licenses`: the distinct licences whose rules match, sorted. "All rights reserved" applies only if the text
      grants no licence, since many open licences begin with it;
    - `category`: the category of the most restrictive licence, or `none`.

    Matching ignores case, punctuation, comment markers and line wrapping. A null or empty text has no licence.
    Duplicate rows and rows with a null id are scanned normally, and other columns are ignored.
    """
    sentences = split(lower(sanitize_text()), _SENTENCE_END_PATTERN)
    sequences = docs.select(
        "doc_id", flatten(transform(sentences, _extract_sentence_ids)).alias("sequence")
    )
    matched = sequences.select(
        "doc_id",
        array_remove("sequence", _UNKNOWN).alias("sentence_ids"),
        _match_licenses(col("sequence")).alias("licenses"),
    )
    return matched.withColumn("category", _strictest_category(col("licenses")))


def _normalize_text(lowercased: Column) -> Column:
    standardized = regexp_replace(
        replace(lowercased, lit("licenc"), lit("licens")), r"\+(?<=\d\+)", " or later"
    )
    # Skip single spaces: they are by far the most common separator and need no replacement.
    return trim(
        regexp_replace(standardized, r"[^\p{L}\p{N}](?:[^\p{L}\p{N}]+|(?<! ))", " ")
    )


def _extract_sentence_ids(sentence: Column) -> Column:
    """Return the known sentence ids in `sentence`, or the unknown marker. Unpunctuated lines may yield several."""
    names_pattern = "|".join(pattern for pattern, _ in known.NAMED_LICENSES.values())
    combined_pattern = rf"(?<![^ ])(?:{'|'.join(known.SENTENCE_PATTERNS.values())}|{_NOTICE_PATTERN}(?:{names_pattern}))\b"
    matches = regexp_extract_all(_normalize_text(sentence), lit(combined_pattern), 0)
    sentence_ids = transform(matches, _match_sentence_id)
    return _evaluate_once(
        sentence_ids,
        lambda ids: when(size(ids) > 0, ids).otherwise(array(lit(_UNKNOWN))),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), func)[0]


def _match_sentence_id(words: Column) -> Column:
    license_id = first_match(
        {
            spdx: words.rlike(f" (?:{pattern})$")
            for spdx, (pattern, _) in known.NAMED_LICENSES.items()
        }
    )
    notice_id = concat(
        when(words.startswith("or "), "Or:").otherwise("Notice:"), license_id
    )
    return first_match(
        {
            name: words.rlike(f"^(?:{pattern})$")
            for name, pattern in known.SENTENCE_PATTERNS.items()
        },
        notice_id,
    )


def _build_rules() -> Column:
    """Build an array of (licence, last sentence id, pattern) rules in evaluation order."""
    rules = [
        *known.TEXT_RULES,
        *[(name, (f"Notice:{name}",)) for name in known.NAMED_LICENSES],
    ]
    gap = rf"(?: {re.escape(_UNKNOWN)}){{0,{MAX_GAP}}} "
    patterns = [
        (name, ids[-1], f"(?<= ){gap.join(map(re.escape, ids))}(?= )")
        for name, ids in rules
    ]
    # An alternative matches only directly after a matched licence or after other alternatives to it.
    lookbehind = rf"(?<={_MATCHED} |{_MATCHED} Or:\S{{1,40}} )"
    patterns += [
        (name, f"Or:{name}", f"{lookbehind}Or:{re.escape(name)}(?= )")
        for name in known.NAMED_LICENSES
    ]
    columns = [split(lit("\n".join(values)), "\n") for values in zip(*patterns)]
    return arrays_zip(*columns).cast(
        "array<struct<license: string, last: string, pattern: string>>"
    )


def _match_licenses(sequence: Column) -> Column:
    """Return the matching licences. Rules consume the sentences they match, so later, shorter rules cannot reuse them."""

    def make_state(remaining: Column, licenses: Column) -> Column:
        return struct(remaining.alias("rest"), licenses.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining, pattern = acc["rest"], rule["pattern"]
        updated = make_state(
            regexp_replace(remaining, pattern, _MATCHED),
            array_append(acc["found"], rule["license"]),
        )
        return when(
            remaining.contains(rule["last"]) & regexp_like(remaining, pattern), updated
        ).otherwise(acc)

    def finalize(acc: Column) -> Column:
        is_rights_reserved = (size(acc["found"]) == 0) & acc["rest"].contains(
            " AllRightsReserved "
        )
        licenses = sort_array(array_distinct(acc["found"]))
        return when(is_rights_reserved, lit([known.ALL_RIGHTS_RESERVED])).otherwise(
            licenses
        )

    empty_array = array().cast("array<string>")
    initial_state = make_state(
        concat(lit(" "), array_join(sequence, " "), lit(" ")), empty_array
    )
    has_known_sentence = size(array_remove(sequence, _UNKNOWN)) > 0
    return when(
        has_known_sentence,
        aggregate(_build_rules(), initial_state, apply_rule, finalize),
    ).otherwise(empty_array)


def _strictest_category(licenses: Column) -> Column:
    def has_category(category: str) -> Column:
        names = [
            name
            for name, license_category in known.LICENSE_CATEGORIES.items()
            if license_category == category
        ]
        return arrays_overlap(licenses, lit(names))

    return first_match(
        {category: has_category(category) for category in reversed(known.CATEGORIES)},
        NO_LICENSE,
    )
