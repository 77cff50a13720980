"""Column expressions that extract start tags from possibly malformed HTML within the JVM."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

# Repetitions are possessive or lazy, so matching is linear and long pages can't overflow the stack.
_ATTRIBUTE_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_TAG_BODY_PATTERN = rf"(?=[\s/>])(?:[^>=]++|=\s*+{_ATTRIBUTE_VALUE_PATTERN})*+"
_COMMENT_PATTERN = r"!--(?:-?>|.*?(?:--!?>|\z))"
_DECLARATION_PATTERN = r"[!?][^>]*+"
_RAW_TEXT_PATTERN = rf"(script|style){_TAG_BODY_PATTERN}.*?(?:</\1[\s/>]|\z)"
_ANY_TAG_PATTERN = rf"[a-z][^\s/>]*+(?:{_TAG_BODY_PATTERN})?"
_ASSIGNMENT_PATTERN = rf"(?:\s*+=\s*+{_ATTRIBUTE_VALUE_PATTERN})?"
_UNQUOTE_PATTERN = r"""(?s)\A[^=]++(?:=\s*+(?:"(.*)"|'(.*)'|(.*)))?\z"""


def extract_start_tags(html: Column, tag: str) -> Column:
    """Extract a page's `tag` start tags in document order, without their angle brackets.

    Comments, scripts, styles and other tags are also matched and then discarded, so tag-like text
    inside them does not produce false matches.
    """
    target_pattern = f"({re.escape(tag)}{_TAG_BODY_PATTERN})>"
    pattern = f"(?is)<(?:{_COMMENT_PATTERN}|{_DECLARATION_PATTERN}|{_RAW_TEXT_PATTERN}|{target_pattern}|{_ANY_TAG_PATTERN})"
    return array_remove(regexp_extract_all(html, lit(pattern), 2), "")


def extract_raw_attribute(start_tag: Column, name: str) -> Column:
    """Extract an attribute's value without decoding entities, or null if it is missing.

    As in a browser, the first occurrence of a duplicate attribute is used, and an attribute with
    no value yields an empty string.
    """
    name_pattern = rf"{re.escape(name)}(?![^\s/=])"
    other_attrs_pattern = (
        rf"(?:[\s/]++|(?!{name_pattern})[^\s/][^\s/=]*+{_ASSIGNMENT_PATTERN})*+"
    )
    attribute = regexp_extract(
        start_tag,
        rf"(?i)\A[^\s/]++{other_attrs_pattern}({name_pattern}{_ASSIGNMENT_PATTERN})",
        1,
    )
    return when(attribute != "", regexp_replace(attribute, _UNQUOTE_PATTERN, "$1$2$3"))
