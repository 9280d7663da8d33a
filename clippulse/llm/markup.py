"""Extract the visible text, title, meta tags and links from HTML, tolerating malformed markup."""

from __future__ import annotations

import codecs
import re
from html import unescape
from typing import NamedTuple

# Elements whose content a browser does not render as page text.
_HIDDEN_TAGS = "script|style|title|template|noscript|svg"

# Elements that start a new line of text.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|br|caption|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]"
    "|header|hr|li|main|nav|ol|option|p|pre|section|table|td|th|tr|ul"
)

# Matches the rest of a tag after its name. It never crosses a "<", so searches take linear time.
_TAG_SUFFIX = r"""(?![\w-])((?:[^<>=]++|=\s*"[^"<]*+"|=\s*'[^'<]*+'|=)*+)>"""

_HIDDEN_ELEMENT = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_HIDDEN_TAGS}){_TAG_SUFFIX}(?<!/>)(.*?)(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_BLOCK_TAG = re.compile(rf"</?(?:{_BLOCK_TAGS}){_TAG_SUFFIX}", re.I)
_TAG = re.compile(rf"<[/!?]?[A-Za-z][\w-]*+{_TAG_SUFFIX}")
_METADATA_TAG = re.compile(
    rf"<(a|area|base|iframe|img|link|meta){_TAG_SUFFIX}([^<]*)", re.I
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,}+;?")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I)

# Number of leading bytes a browser scans for a charset declaration.
_CHARSET_BYTES = 1024


class ParsedPage(NamedTuple):
    """Content extracted from a page. The text has one line per block, and URLs are not resolved."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_page(html: str) -> ParsedPage:
    """Parse an HTML page. An unclosed comment or script extends to the end of the input."""
    titles = []

    def strip_hidden_element(match: re.Match) -> str:
        if (match[1] or "").lower() == "title":
            titles.append(_normalize_text(match[3]))
        return ""

    visible_html = _HIDDEN_ELEMENT.sub(strip_hidden_element, html)
    metas = []
    links = []
    for tag, raw_attrs, anchor_text in _METADATA_TAG.findall(visible_html):
        tag = tag.lower()
        attributes = _parse_attributes(raw_attrs)
        if tag == "meta":
            metas.append(attributes)
        elif url := attributes.get("href") or attributes.get("src"):
            text = (
                _normalize_text(anchor_text)
                if tag == "a"
                else attributes.get("alt", "")
            )
            links.append({"tag": tag, "url": url, "text": text})
    lines = map(
        _normalize_text, _TAG.sub("", _BLOCK_TAG.sub("\n", visible_html)).split("\n")
    )
    return ParsedPage(
        "\n".join(filter(None, lines)), next(iter(titles), None), metas, links
    )


def decode_text(content: bytes, content_type: str) -> str:
    """Decode using the BOM, header charset or in-page charset, in that order. Default to UTF-8."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    if not content.startswith(codecs.BOM_UTF8):
        for source in (content_type, content[:_CHARSET_BYTES].decode("latin-1")):
            if charset_match := _CHARSET.search(source):
                try:
                    return content.decode(charset_match[1], "replace")
                except (LookupError, UnicodeError):
                    continue
    return content.decode("utf-8-sig", "replace")


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): _unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }


def _normalize_text(text: str) -> str:
    return text and " ".join(_unescape(text).split())


def _unescape(text: str) -> str:
    """Unescape HTML entities, replacing oversized numeric character references with U+FFFD.

    Python rejects very long integer strings, and such numbers are not valid code points anyway.
    """
    return (
        unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
