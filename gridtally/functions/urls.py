"""HTML entity decoding and URL resolution for links, for which Spark has no built-in functions."""

from __future__ import annotations

import html
import re
from html.entities import html5
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc

_ENTITY_PATTERN = re.compile(
    r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*[;=]?)"
)

# Scheme, authority, path, query and fragment, each with its delimiter (RFC 3986, appendix B).
_URL_PARTS_PATTERN = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)
_ABSOLUTE_URL_PATTERN = r"\Ahttps?://[A-Za-z0-9.:-]+/"


def decode_entities_batch(values: pa.Array) -> pa.Array:
    """Apply `decode_entities` to an array. Only values with an ampersand are decoded in Python."""
    has_ampersand = pc.match_substring(values, "&").fill_null(False)
    decoded = map(decode_entities, values.filter(has_ampersand).to_pylist())
    return pc.replace_with_mask(values, has_ampersand, pa.array(decoded, values.type))


def resolve_links_batch(bases: pa.Array, hrefs: pa.Array) -> pa.Array:
    """Apply `resolve_link` to each pair. Absolute URLs without dot segments are passed through."""
    is_absolute = pc.match_substring_regex(hrefs, _ABSOLUTE_URL_PATTERN)
    needs_resolution = pc.or_(
        pc.invert(is_absolute), pc.match_substring(hrefs, "/.")
    ).fill_null(False)
    resolved = map(
        resolve_link,
        *(array.filter(needs_resolution).to_pylist() for array in (bases, hrefs)),
    )
    return pc.replace_with_mask(hrefs, needs_resolution, pa.array(resolved, hrefs.type))


def decode_entities(value: str) -> str:
    """Decode HTML entities in an attribute value, preserving query strings like `?a=1&copy=2`."""

    def decode_match(match: re.Match) -> str:
        return (
            html.unescape(match[0])
            if match[1][0] == "#"
            else html5.get(match[1], match[0])
        )

    return _ENTITY_PATTERN.sub(decode_match, value)


def resolve_link(base: str | None, href: str | None) -> str | None:
    """Resolve `href` against `base` per RFC 3986; return None if the result is not an absolute URL.

    `urllib.parse.urljoin` also normalizes case and drops empty segments and queries. Links are used
    as keys here, so they must be preserved as written in the page.
    """
    if href is None:
        return None
    scheme, authority, path, query, fragment = _URL_PARTS_PATTERN.match(href).groups("")
    if not scheme:
        scheme, base_authority, base_path, base_query, _ = _URL_PARTS_PATTERN.match(
            base or ""
        ).groups("")
        if not authority:
            authority = base_authority
            if not path:
                path, query = base_path, query or base_query
            elif not path.startswith("/"):
                base_dir = base_path[: base_path.rfind("/") + 1]
                path = (base_dir or ("/" if authority else "")) + path
    if not scheme or not _is_valid_authority(authority):
        return None
    return scheme + authority + _remove_dot_segments(path) + query + fragment


def _is_valid_authority(authority: str) -> bool:
    try:
        urlsplit(authority)
    except ValueError:
        return False
    return True


def _remove_dot_segments(path: str) -> str:
    root = "/" if path.startswith("/") else ""
    segments = path.removeprefix("/").split("/")
    output_segments: list[str] = []
    for segment in segments:
        if segment == "..":
            del output_segments[-1:]
        elif segment != ".":
            output_segments.append(segment)
    if segments[-1] in (".", ".."):
        output_segments.append("")
    return root + "/".join(output_segments)
