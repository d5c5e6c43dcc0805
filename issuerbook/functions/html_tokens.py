"""Single-pass HTML tokenization that separates real tags from tag-like text before elements are selected.

The meaning of `<` depends on whether it appears in text, an attribute value, a comment or a script, which can
only be determined by scanning from the start. The page is therefore tokenized left to right and reassembled so
that every `<` starts a real tag that ends at the next `>`. Downstream patterns can then match at any offset.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    substr,
    substring,
    transform,
    when,
)

from issuerbook.functions.control import let
from issuerbook.functions.text import replace

NAME_END = r"[\s/>]"
ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""

# Elements whose content is not parsed as markup: it is either hidden or rendered verbatim.
_HIDDEN_ELEMENTS = ("script", "style")
_VERBATIM_ELEMENTS = ("textarea", "title")

_ATTRIBUTES = rf"(?:[^>=]++|=\s*+{ATTRIBUTE_VALUE})*+>"
_TAG = f"</?+[a-z]{_ATTRIBUTES}"
# Matches after the `<` of a tag that needs no escaping: no embedded angle brackets, no hidden or verbatim content.
_SIMPLE_TAG = (
    rf"(?!(?:{'|'.join(_HIDDEN_ELEMENTS + _VERBATIM_ELEMENTS)}){NAME_END})/?+[a-z]"
    r"""(?:[^<>=]++|=\s*+(?:"[^"<>]*+"|'[^'<>]*+'|(?!["'])[^\s<>]*+))*+>"""
)
_HIDDEN_TOKEN_PATTERNS = (
    r"<!--(?:-?>|.*?(?:--!?>|\z))",
    r"<[!?][^>]*+>",
    *(
        rf"<{name}(?={NAME_END}){_ATTRIBUTES}.*?(?:</{name}(?={NAME_END})[^>]*+>|\z)"
        for name in _HIDDEN_ELEMENTS
    ),
)
# Consecutive text and simple tags form a single token, so a typical page has only a few tokens.
_VISIBLE_TOKEN_PATTERNS = (
    f"(?:[^<]++|<{_SIMPLE_TAG})++",
    *(
        rf"<{name}(?={NAME_END}){_ATTRIBUTES}.*?(?=</{name}{NAME_END})"
        for name in _VERBATIM_ELEMENTS
    ),
    _TAG,
    "<",
)


def tokenised(page: Column | str) -> Column:
    """Strip comments, declarations, scripts and styles, and escape every `<` that does not start a tag.

    A `>` in an attribute value is also escaped. An unclosed comment or script extends to the end of the page.
    """
    tokens = regexp_extract_all(
        page,
        lit(
            f"(?is){'|'.join(_HIDDEN_TOKEN_PATTERNS)}|({'|'.join(_VISIBLE_TOKEN_PATTERNS)})"
        ),
        1,
    )
    return array_join(transform(tokens, _normalize_token), "")


def _normalize_token(token: Column) -> Column:
    """Escape literal angle brackets. A token that needs escaping is a tag, text, or a tag followed by text."""

    def escape_tag_and_text(tag: Column) -> Column:
        tag_body = _escape_angle_brackets(substring(tag, 2, length(tag) - 2))
        text = _escape_angle_brackets(substr(token, length(tag) + 1))
        return when(tag == "", text).otherwise(
            concat(lit("<"), tag_body, lit(">"), text)
        )

    escaped = let(regexp_extract(token, rf"(?i)\A{_TAG}", 0), escape_tag_and_text)
    return when(token.rlike(rf"(?i)\A<(?!{_SIMPLE_TAG})"), escaped).otherwise(token)


def _escape_angle_brackets(text: Column) -> Column:
    return replace(replace(text, "<", "&lt;"), ">", "&gt;")
