"""Extract the visible text, title, meta tags and links from HTML in a single lenient, linear-time pass."""

import re
from dataclasses import dataclass, field
from html import unescape

# Elements whose content is not rendered as text, and block elements that start and end a line.
HIDDEN_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "template",
    "title",
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol option p pre section summary table td th tr ul".split()
)
# The attribute that holds the URL for each linking element.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "img": "src",
    "link": "href",
}

# Unclosed markup extends to the end of the page, as in a browser, so the regex never retries a match.
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:({'|'.join(HIDDEN_TAGS)})(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}>?(.*?)(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    rf"|(/?[a-z][^\s/>]*)({_ATTRIBUTE_LIST_PATTERN})>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)


@dataclass
class Page:
    """Parsed page. ``text`` has one whitespace-collapsed line per block. ``links`` are unresolved, in page order."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML into a ``Page``. Accepts any string, including malformed markup."""
    parts, page = _MARKUP_PATTERN.split(html), Page()
    lines = [[parts[0]]]
    anchor = None
    anchor_text = []
    for hidden_tag, hidden_content, tag, attributes, text in zip(
        *(parts[offset::5] for offset in range(1, 6))
    ):
        if tag:
            tag = tag.lower()
            if tag.lstrip("/") in BLOCK_TAGS:
                lines.append([])
            elif tag == "meta":
                page.metas.append(_parse_attributes(attributes))
            elif tag == "/a" and anchor:
                anchor["text"], anchor = _collapse_whitespace(anchor_text), None
            elif tag in LINK_ATTRIBUTES and (
                url := _parse_attributes(attributes).get(LINK_ATTRIBUTES[tag])
            ):
                page.links.append(
                    {"path": f"{tag.upper()}@/{LINK_ATTRIBUTES[tag]}", "url": url}
                )
                if tag == "a":
                    anchor, anchor_text = page.links[-1], []
        elif page.title is None and hidden_tag and hidden_tag.lower() == "title":
            page.title = _collapse_whitespace([hidden_content])
        if text:
            lines[-1].append(text)
            if anchor:
                anchor_text.append(text)
    page.text = "\n".join(
        filter(
            None, [_collapse_whitespace(fragments) for fragments in lines if fragments]
        )
    )
    return page


def _collapse_whitespace(fragments: list[str]) -> str:
    text = unescape("".join(fragments))
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): unescape("".join(values))
        for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
