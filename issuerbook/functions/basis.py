"""Normalize provider-specific accounting basis labels."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from issuerbook.functions.control import as_column
from issuerbook.vocabulary import CONSOLIDATED, SEPARATE, STANDALONE


def _label_variants(standard: str, basis: str) -> list[str]:
    return [f"{standard}{basis}", f"{standard} {basis}", f"{standard}({basis})"]


_CONSOLIDATED_LABELS = [
    CONSOLIDATED,
    *_label_variants("IFRS", CONSOLIDATED),
    *_label_variants("GAAP", CONSOLIDATED),
]
_SEPARATE_LABELS = [
    STANDALONE,
    SEPARATE,
    *_label_variants("IFRS", STANDALONE),
    *_label_variants("IFRS", SEPARATE),
    *_label_variants("GAAP", SEPARATE),
]


def plain_basis(header: Column | str) -> Column:
    """Map a header to consolidated or separate. Unknown labels become null so they never match in a join."""
    header = as_column(header)
    return when(header.isin(_CONSOLIDATED_LABELS), CONSOLIDATED).when(
        header.isin(_SEPARATE_LABELS), SEPARATE
    )
