"""Extract elements and text from HTML columns using Spark's built-in regex functions.

Preprocess each page with `markup`, which ensures every `<` starts a tag (see `html_tokens`) and annotates tags
with their nesting depth. An element then ends at the first end tag with the same name and depth, however deeply
it is nested. Supported selectors are `tag`, `tag.class`, `tag[attribute]` and `#id`. Elements are returned as
inner HTML, so selections can be chained. Possessive quantifiers prevent stack overflows on long pages.
"""

import json
import re
from functools import cache
from html import unescape
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    lower,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    transform,
    try_element_at,
    try_reflect,
    when,
)

from issuerbook.functions.control import as_column, flat_map, let, record
from issuerbook.functions.html_tokens import NAME_END, ATTRIBUTE_VALUE, tokenised
from issuerbook.functions.text import after_first, before_first, trim

_TEXT = "[^<]*+"
_NAME = r"[a-z][a-z0-9-]*+"
_DEPTH_MARKER = r"(?: @-?\d++)?+"
_TAG_REST = "[^>]*+>"

# Elements with optional end tags -> (tags that implicitly close them, container that may be nested inside them).
_IMPLIED_END_TAGS = {
    "thead|tbody|tfoot": ("thead|tbody|tfoot", "table"),
    "tr": ("tr|thead|tbody|tfoot", "table"),
    "th|td": ("th|td|tr|thead|tbody|tfoot", "table"),
    "li": ("li", "[uo]l"),
    "dt|dd": ("dt|dd", "dl"),
    "p": ("p|li|th|td|tr", "div"),
}
_VOID_ELEMENTS = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"
# Matches the names of elements that require an explicit end tag. Only these get depth markers.
_PAIRED_TAG_NAME = f"(?!(?:{'|'.join([*_IMPLIED_END_TAGS, _VOID_ELEMENTS])}){NAME_END}){_NAME}(?={NAME_END})"


def markup(page: Column | str) -> Column:
    """Prepare a page for the other functions: tokenize it, normalize entities and annotate tag depth."""
    return _annotate_tag_depth(_normalize_entities(tokenised(page)))


def first(html: Column | str, selector: str) -> Column:
    """Return the first matching element at any depth, or null if there is none."""
    return get(
        _extract_matches(
            html, _element_prefix_pattern(selector) + _element_pattern(selector)
        ),
        0,
    )


def every(html: Column | str, selector: str) -> Column:
    """Return all matching elements at any depth, in document order."""
    return _extract_matches(
        html, f"<(?={_start(selector)})(?={_element_pattern(selector)})"
    )


def has(html: Column | str, selector: str) -> Column:
    """Check whether any element matches. Preprocessing the page with `tokenised` alone is sufficient."""
    return as_column(html).rlike(f"(?i)<{_start(selector)}")


def children(html: Column | str, tag: str) -> Column:
    """Return the direct children named `tag`, e.g. a row's cells but not those of a nested table."""
    return _extract_matches(html, rf"\G{_next_child_pattern(tag)}")


def first_child(html: Column | str, tag: str) -> Column:
    """Return the first direct child named `tag`, or null if there is none."""
    return get(_extract_matches(html, rf"\A{_next_child_pattern(tag)}"), 0)


def get_attribute(html: Column | str, selector: str, name: str) -> Column:
    """Return an entity-decoded attribute of the first match, or null if the element or attribute is missing."""
    value = get(
        _extract_matches(
            html,
            f"{_element_prefix_pattern(selector)}{_NAME}{_attribute_prefix_pattern(name)}(?<found>{ATTRIBUTE_VALUE})",
        ),
        0,
    )
    return let(
        regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2"), _decode_entities
    )


def text(html: Column | str) -> Column:
    """Return an element's text with tags stripped, entities decoded and whitespace trimmed."""

    def strip_markup(fragment: Column) -> Column:
        decoded = let(regexp_replace(fragment, f"<{_TAG_REST}", ""), _decode_entities)
        return when(fragment.contains("<") | fragment.contains("&"), decoded).otherwise(
            fragment
        )

    return trim(let(as_column(html), strip_markup))


def texts(elements: Column | str) -> Column:
    """Return the text of each element in an array."""
    return transform(elements, text)


def _annotate_tag_depth(page: Column) -> Column:
    """Annotate each tag with its nesting depth among tags of the same name: `<b @1><b @2></b @2></b @1>`.

    Tracking depth per name keeps an unclosed element from affecting other tag names. With tags sorted
    by name, depth is the running count of start tags minus that of end tags. Spark has no cumulative sum
    over arrays, so the sequence is split before each start tag and the segment index gives the start count.
    """
    fragments = split(page, f"(?i)(?=</?+{_PAIRED_TAG_NAME})")

    def parse_tag(fragment: Column, index: Column) -> Column:
        name = lower(regexp_extract(fragment, rf"(?i)\A</?+({_PAIRED_TAG_NAME})", 1))
        return record(
            name=name,
            at=index,
            is_end=fragment.startswith("</").cast("int"),
            piece=fragment,
        )

    def annotate_and_restore_order(tags: Column) -> Column:
        segments = split(
            array_join(array_prepend(tags["is_end"], 1).cast("array<string>"), ""),
            "(?=0)",
        )
        start_counts = flat_map(
            segments, lambda segment, index: array_repeat(index, length(segment))
        )
        return sort_array(
            let(
                start_counts,
                lambda counts: transform(
                    tags, lambda tag, i: add_depth_marker(tag, counts[i + 1], i)
                ),
            )
        )

    def add_depth_marker(tag: Column, start_count: Column, tag_index: Column) -> Column:
        marker = concat(
            lit(" @"), (2 * start_count - tag_index - 1 + tag["is_end"]).cast("string")
        )
        annotated = overlay(
            tag["piece"], marker, length(tag["name"]) + tag["is_end"] + 2, 0
        )
        return record(
            at=tag["at"],
            piece=when(tag["name"] == "", tag["piece"]).otherwise(annotated),
        )

    return array_join(
        let(sort_array(transform(fragments, parse_tag)), annotate_and_restore_order)[
            "piece"
        ],
        "",
    )


def _normalize_entities(page: Column) -> Column:
    """Rewrite entities that `_decode_entities` cannot handle: HTML5 entities and common ones missing a semicolon."""
    terminated = regexp_replace(
        page, r"&(nbsp|amp|lt|gt|quot|#\d++|#[xX]\p{XDigit}++)(?![\w;=])", "&$1;"
    )
    entity_map = from_json(lit(_entity_mapping_json()), "map<string, string>")

    def normalize(fragment: Column, index: Column) -> Column:
        mapped = concat(
            try_element_at(entity_map, before_first(fragment, ";")),
            after_first(fragment, ";"),
        )
        return when(index == 0, fragment).otherwise(
            coalesce(mapped, concat(lit("&"), fragment))
        )

    return array_join(
        transform(
            split(terminated, r"&(?!(?:nbsp|amp|lt|gt|quot|#\d\d);)(?=#?+\w++;)"),
            normalize,
        ),
        "",
    )


@cache
def _entity_mapping_json() -> str:
    """Return a JSON map from HTML5-only entities, and code points that HTML5 remaps, to numeric references."""
    names = [
        name[:-1]
        for name in html5
        if name.endswith(";") and name[:-1] not in name2codepoint
    ]
    numbers = [
        template.format(code)
        for code in (0, *range(0x80, 0xA0))
        for template in ("#{}", "#x{:x}", "#x{:X}")
    ]
    return json.dumps(
        {
            name: "".join(f"&#{ord(char)};" for char in unescape(f"&{name};"))
            for name in names + numbers
        }
    )


def _decode_entities(escaped: Column) -> Column:
    """Decode each entity separately using Spark's bundled Commons Text. Invalid code points become U+FFFD."""

    def decode_fragment(fragment: Column) -> Column:
        unescaped = try_reflect(
            lit("org.apache.commons.text.StringEscapeUtils"),
            lit("unescapeHtml4"),
            fragment,
        )
        return coalesce(
            unescaped,
            regexp_replace(fragment, r"\A&#\w++;", "\N{REPLACEMENT CHARACTER}"),
        )

    decoded = array_join(transform(split(escaped, "(?=&)"), decode_fragment), "")
    return when(escaped.contains("&"), decoded).otherwise(escaped)


def _extract_matches(html: Column | str, pattern: str) -> Column:
    """Extract the `found` group from every case-insensitive match. All capture groups must be named."""
    group_index = re.findall(r"\(\?<(\w+)>", pattern).index("found") + 1
    return regexp_extract_all(html, lit(f"(?i){pattern}"), group_index)


def _start(selector: str) -> str:
    """Build a pattern that matches only the selector's start tags, beginning after the `<`."""
    match = re.fullmatch(r"([a-z0-9]*)(?:#([\w-]+)|\.([\w-]+)|\[(\w+)\])?", selector)
    if not selector or not match:
        raise ValueError(f"unsupported selector: {selector!r}")
    tag, element_id, class_name, attribute_name = match.groups()
    if element_id:
        attr_pattern = (
            rf"""{_attribute_prefix_pattern("id")}["']?+(?-i:{element_id})["'\s>]"""
        )
    elif class_name:
        attr_pattern = rf"""{_attribute_prefix_pattern("class")}(?:["'](?:[^"']*?\s)?)?(?-i:{class_name})["'\s>]"""
    else:
        attr_pattern = (
            _attribute_prefix_pattern(attribute_name) if attribute_name else ""
        )
    return f"{tag or _NAME}(?={NAME_END}){attr_pattern}"


def _attribute_prefix_pattern(name: str) -> str:
    """Build a pattern that skips a tag's other attributes and stops at the value of `name`."""
    return rf"(?:[\s/]*+(?!{name}\s*+=)[^\s/=>]++(?:\s*+=\s*+{ATTRIBUTE_VALUE})?+)*+[\s/]*+{name}\s*+=\s*+"


def _element_prefix_pattern(selector: str) -> str:
    """Build a pattern that consumes the input up to and including the `<` of the first matching element."""
    start_pattern = _start(selector)
    return rf"\A{_TEXT}(?:<(?!{start_pattern}){_TEXT})*+<"


def _element_pattern(selector: str) -> str:
    """Build a pattern that matches an element after its `<` and captures its content as `found`."""
    tag = re.match("[a-z0-9]*", selector)[0]
    kinds = [names for names in _IMPLIED_END_TAGS if not tag or tag in names.split("|")]
    # Closing rules vary by element kind. An empty group flags the kind; its backreference matches only if it is set.
    kind_flags = "".join(
        f"(?:(?=(?:{names}){NAME_END})(?<kind{i}>)|)" for i, names in enumerate(kinds)
    )
    branches = [
        rf"\k<kind{i}>{_until_implied_end_pattern(names, f'inner{i}')}"
        for i, names in enumerate(kinds)
    ]
    return f"{kind_flags}(?<own>{_NAME}{_DEPTH_MARKER}){_TAG_REST}(?<found>{'|'.join([*branches, _until_end_tag_pattern('own')])})"


def _next_child_pattern(tag: str) -> str:
    """Build a pattern that skips other elements and their descendants, then captures the next `tag`'s content."""
    skip_pattern = (
        f"<(?!{_start(tag)})(?:{_whole_element_pattern(_PAIRED_TAG_NAME, 'other')})?+"
    )
    return f"{_TEXT}(?:{skip_pattern}{_TEXT})*+<{_element_pattern(tag)}"


def _until_implied_end_pattern(tag_names: str, group: str) -> str:
    terminators, container = _IMPLIED_END_TAGS[tag_names]
    not_boundary = f"(?!/?+(?:{terminators}|{container}){NAME_END})"
    return f"{_TEXT}(?:<(?:{not_boundary}|{_whole_element_pattern(container, group)}){_TEXT})*+"


def _whole_element_pattern(name_pattern: str, group: str) -> str:
    """Build a pattern that matches from after a start tag's `<` through the `<` of its end tag."""
    return f"(?<{group}>{name_pattern}(?={NAME_END}){_DEPTH_MARKER}){_TAG_REST}{_until_end_tag_pattern(group)}<?+"


def _until_end_tag_pattern(group: str) -> str:
    return rf"{_TEXT}(?:<(?!/\k<{group}>{NAME_END}){_TEXT})*+"
