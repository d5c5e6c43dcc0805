"""String cleaning expressions. Nulls propagate unless noted otherwise."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    length,
    lit,
    lpad,
    regexp_extract_all,
    split,
    substring_index,
    when,
)

from issuerbook.functions.control import as_column

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WHITESPACE_CHARS = " \t\r\n" + NO_BREAK_SPACE


def trim(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs, line breaks and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def is_blank(text: Column | str) -> Column:
    """Check whether the string is null, empty or whitespace-only."""
    return coalesce(trim(text) == "", lit(True))


def replace(text: Column | str, old: str, new: str) -> Column:
    """Replace every literal occurrence of `old` with `new` in a single left-to-right pass."""
    return F.replace(text, lit(old), lit(new))


def remove_substrings(text: Column | str, *substrings: str) -> Column:
    """Remove each literal substring, in the order given."""
    text = as_column(text)
    for substring in substrings:
        text = F.replace(text, lit(substring))
    return text


def plain_spaces(text: Column | str) -> Column:
    """Replace non-breaking spaces with regular spaces."""
    return replace(text, NO_BREAK_SPACE, " ")


def before_first(text: Column | str, delimiter: str) -> Column:
    """Return the substring before the first `delimiter`, or the whole string if it is absent."""
    return substring_index(text, delimiter, 1)


def after_first(text: Column | str, delimiter: str) -> Column:
    """Return the substring after the first `delimiter`, or null if it is absent."""
    return get(split(text, re.escape(delimiter), 2), 1)


def after_last(text: Column | str, delimiter: str) -> Column:
    """Return the substring after the last `delimiter`, or the whole string if it is absent."""
    return substring_index(text, delimiter, -1)


def contains_any(text: Column | str, *substrings: str) -> Column:
    """Check whether the string contains any of the literal substrings."""
    return (
        as_column(text).rlike("|".join(map(re.escape, substrings)))
        if substrings
        else lit(False)
    )


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike `$`, this does not ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def extract_as_array(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of a full match as an array, which is empty if there is no match."""
    return regexp_extract_all(text, lit(rf"\A(?:{pattern})\z"), 1)


def extract(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of a full match, or null if there is no match."""
    return get(extract_as_array(text, pattern), 0)


def zero_pad(digits: Column, width: int) -> Column:
    """Left-pad with zeros to `width`. Unlike `lpad`, this does not truncate longer strings."""
    return when(length(digits) < width, lpad(digits, width, "0")).otherwise(digits)
