"""Low-level parsing and decoding of captured HTTP responses."""

from __future__ import annotations

import codecs
import html
import re
import zlib
from contextlib import suppress

# Reject bodies that decompress beyond this size, so that a single page cannot exhaust a task's memory.
LARGEST_BODY_BYTES = 64 * 1024 * 1024

Headers = list[tuple[str, str]]

_HEADER = re.compile(r"\n([^\s:]+):[ \t]*([^\r\n]*)")
_LINE_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,12})[^\n]*\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# Elements whose content is not rendered as text, and elements that start a new line.
_HIDDEN_TAGS = "script|style|template|noscript|svg"
_BLOCK_TAGS = (
    "p|br|div|li|ul|ol|dl|dt|dd|h[1-6]|hr|pre|blockquote|table|tr|td|th|"
    "article|section|nav|header|footer|main|aside|figure|form|option|title|body"
)
# Each pattern either stops at the next "<" or cannot fail after a long scan, so malformed HTML parses in linear time.
_TAG_END = r"""(?:[^<>"]*(?:"[^"<]*"[^<>"]*)*>|[^<>]*>)"""
_HIDDEN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|(?i:({_HIDDEN_TAGS})(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)))",
    re.DOTALL,
)
_BLOCK = re.compile(rf"</?(?i:{_BLOCK_TAGS})(?=[\s/>]){_TAG_END}")
_TAG = re.compile(rf"<[a-zA-Z/!?]{_TAG_END}")
_TITLE = re.compile(r"<(?i:title)[^<>]*>([^<]*)")
_LINK = re.compile(r"<[aA](\s[^<>]*)>([^<]*)")
_HREF = re.compile(r"""\s(?i:href)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""")


def parse_headers(raw_headers: bytes) -> Headers:
    """Parse WARC or HTTP headers into (name, value) pairs, skipping the first line and preserving order and duplicates."""
    text = raw_headers.decode(errors="replace")
    return _HEADER.findall(
        _LINE_FOLD.sub(" ", text) if "\n " in text or "\n\t" in text else text
    )


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value.rstrip() for name, value in reversed(headers)}


def dechunk(body: bytes) -> bytes:
    """Decode chunked transfer encoding. A body that the crawler has already dechunked is returned unchanged."""
    parts, offset = [], 0
    while chunk_header := _CHUNK.match(body, offset):
        offset = chunk_header.end() + int(chunk_header[1], 16)
        if offset == chunk_header.end():
            return b"".join(parts)
        parts.append(body[chunk_header.end() : offset])
    return body


def decompress(body: bytes, content_encoding: str) -> bytes | None:
    """Decompress a body. Return None if the encoding is unsupported, or the body is corrupt or exceeds the size limit."""
    if content_encoding in ("", "identity") or not body:
        return body
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
            with suppress(zlib.error):
                decompressor = zlib.decompressobj(wbits)
                content = decompressor.decompress(body, LARGEST_BODY_BYTES)
                return content if decompressor.eof else None
    return None


def decode(content: bytes, content_type: str) -> str:
    """Decode content using its BOM, else the charset declared in the header or at the start of the page, else UTF-8."""
    bom_encodings = [
        encoding
        for bom, encoding in _BYTE_ORDER_MARKS.items()
        if content.startswith(bom)
    ]
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        content, 0, 1024
    )
    for encoding in bom_encodings or (
        [charset_match[1].decode()] if charset_match else []
    ):
        with suppress(LookupError, UnicodeError):
            # Browsers treat ASCII and ISO-8859-1 as Windows-1252, and pages rely on this.
            codec = (
                "cp1252"
                if codecs.lookup(encoding).name in ("ascii", "iso8859-1")
                else encoding
            )
            # Re-encode to replace lone surrogates, which some codecs emit but string columns cannot store.
            return (
                content.decode(codec, errors="replace")
                .encode(errors="replace")
                .decode()
            )
    return content.decode(errors="replace")


def parse_html(markup: str) -> dict:
    """Extract a page's ``title``, unresolved ``links`` and visible ``text``, with one line per block element."""
    visible_html = _HIDDEN.sub("", markup)
    title_match = _TITLE.search(visible_html)
    anchors = [
        (_HREF.search(attributes), text)
        for attributes, text in _LINK.findall(visible_html)
    ]
    lines = (
        _normalise_text(_TAG.sub("", block))
        for block in _BLOCK.split(visible_html)
        if block
    )
    return {
        "title": _normalise_text(title_match[1]) if title_match else None,
        "links": [
            (html.unescape(href[href.lastindex]), _normalise_text(text))
            for href, text in anchors
            if href
        ],
        "text": "\n".join(filter(None, lines)),
    }


def _normalise_text(text: str) -> str:
    return " ".join(html.unescape(text).split())
