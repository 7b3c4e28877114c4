"""Raw page-source expressions: tag counts, anchors, attribute values, URL harvesting and the
embedded ``__NEXT_DATA__`` JSON blob. All regular-expression based and JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import rules
from .strings import col_, ustrip

ANCHOR = r"(?is)<a(?=[\s>]).*?</a>"
NEXT_DATA = r"""(?is)<script[^>]+id=["']__NEXT_DATA__["'][^>]*>(.*?)</script>"""
# JSON string literals, each with a following ':' when it is an object key.
JSON_STRING_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"\s*+:?'
OUTSIDE_URL = r"(?U)https?://[^\s'\"<>\\]{10,120}"
APPLY_TEXT = r"""["'][^"']{0,20}[Aa]pply[^"']{0,20}["']"""


def count_tag(html, tag: str) -> Column:
    """Opening tags ``<tag`` followed by white space, '>' or '/', case-insensitive."""
    return F.regexp_count(col_(html), F.lit(rf"(?i)<{tag}(?=[\s>/])")).cast("int")


def count_class_containing(html, needle: str) -> Column:
    """Opening tags of any element whose class attribute value contains ``needle`` (case-sensitive)."""
    value = rf"""(?:"[^"]*{needle}[^"]*"|'[^']*{needle}[^']*'|[^\s"'>]*{needle}[^\s"'>]*)"""
    pattern = rf"<[A-Za-z][^\s/>]*(?:\s[^>]*?)?\s(?i:class)\s*=\s*{value}[^>]*>"
    return F.regexp_count(col_(html), F.lit(pattern)).cast("int")


def anchors(html) -> Column:
    """Array of anchor elements, from '<a' to the nearest following '</a>', in document order."""
    return F.regexp_extract_all(col_(html), F.lit(ANCHOR), F.lit(0))


def anchor_open_tag(element) -> Column:
    return F.regexp_extract(col_(element), r"(?is)^<a([^>]*)", 1)


def attribute(open_tag, name: str) -> Column:
    """Quoted value of attribute ``name`` in an opening tag; null when absent."""
    quoted = F.regexp_extract(col_(open_tag), rf"""(?is)(?:^|\s){name}\s*=\s*("[^"]*"|'[^']*')""", 1)
    return F.when(quoted != "", quoted.substr(F.lit(2), F.length(quoted) - 2))


def anchor_text(element) -> Column:
    """Inner content of the anchor with tags removed, stripped."""
    inner = F.regexp_extract(col_(element), r"(?is)^<a[^>]*>(.*)</a>$", 1)
    return ustrip(F.regexp_replace(inner, r"<[^>]*>", ""))


def decode_unicode_escapes(text) -> Column:
    """Text with every \\uXXXX escape replaced by its character."""
    t = col_(text)
    tokens = F.regexp_extract_all(t, F.lit(r"(?s)\\u[0-9a-fA-F]{4}|[^\\]+|\\"), F.lit(0))
    decoded = F.transform(
        tokens,
        lambda x: F.when(x.rlike(r"^\\u[0-9a-fA-F]{4}$"), F.decode(F.unhex(F.substring(x, 3, 4)), "UTF-16BE"))
        .otherwise(x),
    )
    return F.when(t.contains("\\u"), F.array_join(decoded, "")).otherwise(t)


def clean_scanned(url) -> Column:
    """Scanned URL stripped, with trailing quotes, backslashes and spaces removed."""
    return F.regexp_replace(ustrip(col_(url)), r"""["'\\ ]+$""", "")


def scan_urls(text) -> Column:
    """Cleaned platform URLs found in the text, internal links removed (array, in order)."""
    found = F.transform(F.regexp_extract_all(col_(text), F.lit(rules.SCAN_PATTERN), F.lit(0)), clean_scanned)
    return F.filter(found, lambda u: ~F.lower(u).contains(rules.BOARD_DOMAIN))


def next_data_blob(html) -> Column:
    """Stripped content of the first __NEXT_DATA__ script element; null when there is none."""
    h = col_(html)
    return F.when(h.rlike(NEXT_DATA), ustrip(F.regexp_extract(h, NEXT_DATA, 1)))


def json_string_values(blob) -> Column:
    """Every JSON string value (object keys excluded) in a JSON text, unescaped, in order."""
    tokens = F.regexp_extract_all(col_(blob), F.lit(JSON_STRING_TOKEN), F.lit(0))
    values = F.filter(tokens, lambda t: ~t.endswith(":"))
    return F.transform(values, lambda t: F.get(F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<string>"), 0))


def outside_urls(html, n: int = 15) -> Column:
    found = F.regexp_extract_all(col_(html), F.lit(OUTSIDE_URL), F.lit(0))
    return F.slice(F.filter(found, lambda u: ~F.lower(u).contains(rules.BOARD_DOMAIN)), 1, n)


def apply_texts(html, n: int = 5) -> Column:
    return F.slice(F.regexp_extract_all(col_(html), F.lit(APPLY_TEXT), F.lit(0)), 1, n)


__all__ = [
    "count_tag", "count_class_containing", "anchors", "anchor_open_tag", "attribute", "anchor_text",
    "decode_unicode_escapes", "clean_scanned", "scan_urls", "next_data_blob", "json_string_values",
    "outside_urls", "apply_texts",
]
