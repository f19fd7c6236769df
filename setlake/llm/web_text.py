"""Parse archived HTTP responses into headers, page text, title and links.

All parsing runs in linear time and tolerates malformed input, which is common in crawl data.
"""

from __future__ import annotations

import codecs
import html
import re
import zlib
from urllib.parse import urljoin

# Bodies that decompress beyond this limit are reported in ``problem``, as they could exhaust a task's memory.
MAX_DECOMPRESSED_BYTES = 256 << 20

# HTML elements whose content is excluded from the page text, and inline elements that do not start a new line.
_RAW_ELEMENTS = "script|style|title|template|noscript"
_INLINE_ELEMENTS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "script": "src",
}
_HTML_TYPES = ("text/html", "application/xhtml+xml")

_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_RAW_ELEMENTS})(?![\w-])({_TAG_BODY_PATTERN})>?(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>?|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_ENTITY_PATTERN = re.compile(r"&#[0-9]{100,};?")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9A-Fa-f]{1,8})[ \t]*(?:;[^\n]*)?\r?\n"
)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


def read_response(block: bytes | None, url: str | None) -> dict:
    """Parse an HTTP response. ``text`` is set only for HTML or plain text; if absent, ``problem`` gives the reason."""
    if not block or not block.startswith(b"HTTP/"):
        return {"head_length": 0, "problem": "no HTTP response"}
    head_end, head_length = (
        match.span()
        if (match := _HEADER_END_PATTERN.search(block))
        else (len(block), len(block))
    )
    status_line, *lines = re.split(
        r"\r?\n(?![ \t])", block[:head_end].decode("latin-1")
    )
    headers = [
        (name.strip(), " ".join(value.split()))
        for name, _, value in (line.partition(":") for line in lines)
    ]
    headers_by_name = {name.lower(): value.lower() for name, value in reversed(headers)}
    status_match = re.match(r"\S+ +([0-9]{3})\b", status_line)
    media_type = (
        headers_by_name.get("content-type", "").partition(";")[0].strip() or None
    )
    response = {
        "head_length": head_length,
        "status_line": status_line,
        "status": status_match and int(status_match[1]),
        "headers": headers,
        "media_type": media_type,
    }
    if media_type not in (*_HTML_TYPES, "text/plain", None):
        return response | {"problem": "no text"}
    try:
        body = _dechunk_and_decompress(block[head_length:], headers_by_name)
    except (ValueError, zlib.error) as error:
        return response | {"problem": str(error)}
    content, response["charset"] = _decode_body(
        body, headers_by_name.get("content-type", "")
    )
    if media_type == "text/plain":
        return response | {"text": content}
    if media_type is None and not content.lstrip().startswith("<"):
        return response | {"problem": "no text"}
    return response | parse_page(content, url or "")


def _dechunk_and_decompress(body: bytes, headers: dict[str, str]) -> bytes:
    """Decode chunked transfer encoding and decompress the body. Return partial content if it is truncated."""
    if "chunked" in headers.get("transfer-encoding", "") and _CHUNK_SIZE_PATTERN.match(
        body
    ):
        chunks, offset = [], 0
        while (size_match := _CHUNK_SIZE_PATTERN.match(body, offset)) and (
            size := int(size_match[1], 16)
        ):
            offset = size_match.end() + size
            chunks.append(body[size_match.end() : offset])
        body = b"".join(chunks)
    encoding = headers.get("content-encoding") or "identity"
    if encoding == "identity":
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    is_raw_deflate = encoding == "deflate" and int.from_bytes(body[:2]) % 31
    body = zlib.decompressobj(
        -zlib.MAX_WBITS if is_raw_deflate else zlib.MAX_WBITS | 32
    ).decompress(body, MAX_DECOMPRESSED_BYTES + 1)
    if len(body) > MAX_DECOMPRESSED_BYTES:
        raise ValueError("the unpacked body is too large")
    return body


def _decode_body(body: bytes, content_type: str) -> tuple[str, str]:
    """Return the decoded text and charset, trying the BOM, HTTP header, in-page declaration and UTF-8 in order."""
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    charset_matches = (
        _CHARSET_PATTERN.search(source)
        for source in (content_type.encode(), body[:1024])
    )
    for charset in (
        *bom_charsets,
        *(match[1].decode() for match in charset_matches if match),
    ):
        try:
            content = body.decode(charset, errors="replace")
            # Some codecs, such as UTF-7, can produce lone surrogates.
            return (
                content.encode(errors="replace").decode(),
                codecs.lookup(charset).name,
            )
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace"), "utf-8"


def parse_page(page: str, url: str) -> dict:
    """Extract a page's ``text`` (one line per block element), ``title``, ``metas`` and absolute ``links``."""
    parts = iter(_MARKUP_PATTERN.split(page))
    lines = [[next(parts)]]
    links = []
    metas = []
    title = None
    anchor_text = None
    for raw_name, raw_attributes, raw_content, name, attributes, trailing_text in zip(
        *[parts] * 6
    ):
        element = (name or raw_name or "").lower()
        if element in _LINK_ATTRIBUTES or element in ("meta", "base"):
            values = _parse_attributes(attributes or raw_attributes or "")
            if element == "base":
                url = _resolve_url(url, values.get("href", ""))
            elif element == "meta" and "content" in values:
                label = (
                    values.get("name")
                    or values.get("property")
                    or values.get("http-equiv")
                )
                metas.append((label, values["content"]))
            elif target := values.get(_LINK_ATTRIBUTES.get(element)):
                links.append((element, _resolve_url(url, target), []))
                anchor_text = links[-1][2] if element == "a" else anchor_text
        elif element == "/a":
            anchor_text = None
        elif element == "title" and title is None:
            title = _to_plain_text([raw_content])
        if name and element.lstrip("/") not in _INLINE_ELEMENTS and lines[-1]:
            lines.append([])
        if trailing_text:
            lines[-1].append(trailing_text)
            if anchor_text is not None:
                anchor_text.append(trailing_text)
    return {
        "text": "\n".join(filter(None, map(_to_plain_text, lines))),
        "title": title,
        "metas": metas,
        "links": [
            (element, target, _to_plain_text(label) or None)
            for element, target, label in links
        ],
    }


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): _unescape_entities("".join(value))
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(source))
    }


def _to_plain_text(pieces: list[str]) -> str:
    return " ".join(_unescape_entities("".join(pieces)).split())


def _unescape_entities(text: str) -> str:
    """Unescape HTML entities. Overlong numeric ones are replaced: they are invalid and can hit Python's digit limit."""
    return (
        html.unescape(_OVERLONG_ENTITY_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _resolve_url(base: str, target: str) -> str:
    try:
        return urljoin(base, target.strip())
    except ValueError:
        return target
