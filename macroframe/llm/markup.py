"""Extract visible text and metadata from HTML in a single linear-time pass that tolerates malformed markup."""

import re
from dataclasses import dataclass, field
from html import unescape

# Elements whose opening and closing tags insert a line break.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr li main nav ol option p pre section summary table td th tr ul".split()
)
# Elements that link to another resource, mapped to the attribute that holds the URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "script": "src",
}

_INSIDE_TAG = r"""((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|template|noscript)(?![^\s/>]){_INSIDE_TAG}(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+){_INSIDE_TAG}"
    r"|[!?][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Page:
    """A parsed HTML page.

    ``text`` has one line per block element. ``links`` and ``metas`` are in document order; URLs are not resolved.
    """

    text: str = ""
    title: str | None = None
    language: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def parse_page(html: str) -> Page:
    page, text_parts = Page(), []
    anchor, anchor_start, position = None, 0, 0
    for match in _MARKUP.finditer(html):
        if position < match.start():
            text_parts.append(html[position : match.start()])
        position = match.end()
        hidden_tag, hidden_attributes, content, tag, attributes = match.groups("")
        name = (hidden_tag or tag).lower()
        attributes = hidden_attributes or attributes

        if name.lstrip("/") in _BLOCK_TAGS:
            text_parts.append("\n")
        elif name == "/a" and anchor:
            anchor["text"], anchor = (
                _normalize_text("".join(text_parts[anchor_start:])),
                None,
            )
        elif name in _LINK_ATTRIBUTES and (
            url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[name])
        ):
            page.links.append(
                {"path": f"{name.upper()}@/{_LINK_ATTRIBUTES[name]}", "url": url}
            )
            if name == "a":
                anchor = page.links[-1]
                anchor_start = len(text_parts)
        elif name == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif name == "title" and page.title is None:
            page.title = _normalize_text(content)
        elif name == "html":
            page.language = _parse_attributes(attributes).get("lang")

    lines = "".join([*text_parts, html[position:]]).split("\n")
    page.text = "\n".join(filter(None, map(_normalize_text, filter(None, lines))))
    return page


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate attribute."""
    attributes = {}
    for name, *values in _ATTRIBUTE.findall(source):
        attributes.setdefault(name.lower(), _unescape_entities("".join(values)))
    return attributes


def _normalize_text(source: str) -> str:
    return " ".join(_unescape_entities(source).split())


def _unescape_entities(source: str) -> str:
    return (
        unescape(_OVERLONG_REFERENCE.sub("\ufffd", source)) if "&" in source else source
    )
