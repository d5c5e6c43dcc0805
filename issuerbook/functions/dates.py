"""Parse provider-specific date and reporting period formats."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    last_day,
    lit,
    regexp_replace,
    right,
    substring,
    translate,
    when,
)

from issuerbook.functions.control import as_column
from issuerbook.functions.text import (
    after_last,
    contains_any,
    matches,
    remove_substrings,
    replace,
    trim,
)
from issuerbook.vocabulary import ACTUAL, FORECAST, FORECAST_MARK, PROVISIONAL_MARK

_YEAR = "(?!0000)[0-9]{4}"
_MONTH = "(?:0[1-9]|1[0-2])"


def day(text: Column | str) -> Column:
    """Parse a `YYYY/MM/DD` date, or return null if it is invalid."""
    return when(
        matches(text, f"{_YEAR}/{_MONTH}/[0-9]{{2}}"),
        replace(text, "/", "-").try_cast("date"),
    )


def month_number(date_text: Column | str) -> Column:
    """Convert `YYYY/MM` to a month index (`year * 12 + month`), or return null if it is invalid."""
    month_index = substring(date_text, 1, 4).try_cast("int") * 12 + substring(
        date_text, 6, 2
    ).try_cast("int")
    return when(matches(date_text, f"[0-9]{{4}}/{_MONTH}"), month_index)


def period_end(date_text: Column | str) -> Column:
    """Parse any provider's column header into a month-end date, or return null if it is invalid.

    Supports `2024/06`, `2024.06`, `2024-06` and `24년06월`, ignoring forecast markers and leading lines.
    """
    cleaned = trim(
        remove_substrings(
            after_last(trim(date_text), "\n"), FORECAST_MARK, PROVISIONAL_MARK
        )
    )
    month = translate(
        regexp_replace(cleaned, r"\A([0-9]{2})년([0-9]{2})월\z", "20$1-$2"), "/.", "--"
    )
    return when(matches(month, f"{_YEAR}-{_MONTH}"), last_day(month.try_cast("date")))


def year_before(date_text: Column | str) -> Column:
    """Return the prior-year period as `YYYY/MM` for a header that starts with a year and ends with a month."""
    date_text = as_column(date_text)
    year = substring(date_text, 1, 4).try_cast("int")
    return when(
        date_text.rlike(r"\A[0-9]{4}"),
        format_string("%04d/%s", year - 1, right(date_text, lit(2))),
    )


def dashed(date_text: Column | str) -> Column:
    """Replace the date separator (`/` if present, otherwise `.`) with `-`."""
    date_text = as_column(date_text)
    return when(date_text.contains("/"), replace(date_text, "/", "-")).otherwise(
        replace(date_text, ".", "-")
    )


def forecast_flag(date_text: Column | str, *markers: str) -> Column:
    """Return `FORECAST` if the header contains any of the markers, otherwise `ACTUAL`."""
    return when(contains_any(date_text, *markers), FORECAST).otherwise(ACTUAL)
