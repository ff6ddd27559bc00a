"""Column expressions that map values to category labels."""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    map_from_arrays,
    translate,
    try_element_at,
    when,
)

from tillwise.functions import ColumnOrName, as_column


def first_match(
    rules: Mapping[str, Column], default: Column | str | None = None
) -> Column:
    """Return the label of the first matching rule, or `default` if none match."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def group_label(
    value: ColumnOrName,
    groups: Mapping[str, Sequence],
    default: Column | str | None = None,
) -> Column:
    """Return the label of the group containing `value`, or `default` if there is none."""
    labels = {member: label for label, members in groups.items() for member in members}
    lookup = map_from_arrays(lit(list(labels)), lit(list(labels.values())))
    return coalesce(try_element_at(lookup, as_column(value)), lit(default))


def recode(value: ColumnOrName, groups: Mapping[str, Sequence[str]]) -> Column:
    """Map categories to their group labels, leaving unmapped values unchanged."""
    return group_label(value, groups, default=as_column(value))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only. `lower` would also map look-alikes such as the Kelvin sign to ASCII."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
