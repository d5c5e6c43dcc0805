"""Parse, convert and aggregate numbers from provider data."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    collect_list,
    get,
    lit,
    rint,
    sort_array,
    when,
)

from issuerbook.functions.control import as_column
from issuerbook.functions.text import (
    WHITESPACE_CHARS,
    extract_as_array,
    matches,
    remove_substrings,
)

_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_PLAIN_NUMBER = r"-?+[0-9][0-9,]{0,30}+\.?+[0-9]{0,30}+"
_BIGINT_LIMIT = float(2**63)


def number(text: Column | str) -> Column:
    """Parse a finite double, ignoring commas, percent signs and surrounding whitespace. Return null if invalid.

    A bare cast is too permissive: it also accepts `1d`, `NaN` and `inf`. However, nearly all inputs are
    plain numbers that are safe to cast, and a fast path for those halves the cost.
    """
    candidates = extract_as_array(
        remove_substrings(text, ",", "%"),
        f"[{WHITESPACE_CHARS}]*+({_DECIMAL})[{WHITESPACE_CHARS}]*+",
    ).cast("array<double>")
    finite_value = get(array_remove(array_remove(candidates, math.inf), -math.inf), 0)
    return when(
        matches(text, _PLAIN_NUMBER), remove_substrings(text, ",").cast("double")
    ).otherwise(finite_value)


def truncated(value: Column | str) -> Column:
    """Truncate toward zero to a bigint, or return null on 64-bit overflow."""
    value = as_column(value)
    return when(
        (value >= -_BIGINT_LIMIT) & (value < _BIGINT_LIMIT), value.cast("bigint")
    )


def whole(value: Column | str) -> Column:
    """Cast to bigint if the conversion is lossless, otherwise return null."""
    value = as_column(value)
    return when(rint(value) == value, truncated(value))


def scale_if_percent(is_percent: Column, value: Column | str = "value") -> Column:
    """Divide the value by 100 where `is_percent` is true."""
    value = as_column(value)
    return when(is_percent, value / 100).otherwise(value)


def trimmed_mean(value: Column | str) -> Column:
    """Compute a group's mean excluding one minimum and one maximum, or null for fewer than three values.

    This collects and sorts the group's values, so it is intended for series with one value per reporting date.
    Subtracting the extremes from the sum instead would lose floating-point precision on a large outlier.
    """
    values = sort_array(collect_list(value))
    count = F.count(value).cast("int") - 2
    return when(
        count > 0,
        aggregate(F.slice(values, 2, count), lit(0.0), lambda acc, x: acc + x) / count,
    )
