"""A single pass over HTML text.

The scanner never fails and never looks back, so its time grows with the length of the page
whatever is left open in it. It gives tags and text as they come; what an element means is
up to the caller.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

OPEN, CLOSE, TEXT, RAW = "open", "close", "text", "raw"

#: Elements whose content is text up to their own end tag.
RAW_TEXT = frozenset(("script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"))
#: Elements without content or end tag.
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))

_NAME = re.compile(r"[a-zA-Z][^\s/>]*")
# Quoted values may hold ">"; their length is limited so that a stray quote costs little.
_REST = re.compile(r"""(?:[^>"']++|"[^"]{0,4096}"|'[^']{0,4096}')*+>""")
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>]|$)", re.I) for name in RAW_TEXT}
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")


def scan(html: str) -> Iterator[tuple[str, str, str]]:
    """``(kind, name, content)`` for each tag, text and raw text, in page order.

    ``content`` is the attribute text of an opened element, the text itself (character
    references not decoded), or the content of a raw-text element. Comments, declarations
    and a tag that the page's end cuts off are left out. A title without an end tag doesn't take
    the rest of the page for itself: it is an element like any other.
    """
    at, end = 0, len(html)
    title_ends = True
    while at < end:
        mark = html.find("<", at)
        if mark < 0:
            yield TEXT, "", html[at:]
            return
        if mark > at:
            yield TEXT, "", html[at:mark]
        following = html[mark + 1:mark + 2]
        if following == "!" or following == "?":
            closing = "-->" if html.startswith("<!--", mark) else ">"
            stop = html.find(closing, mark + 2)
            if stop < 0:
                return
            at = stop + len(closing)
            continue
        closes = following == "/"
        name = _NAME.match(html, mark + 1 + closes)
        if not name:
            yield TEXT, "", "<"
            at = mark + 1
            continue
        rest = _REST.match(html, name.end())
        at = rest.end() if rest else html.find(">", name.end()) + 1
        if not at:
            return
        tag = name[0].lower()
        if closes:
            yield CLOSE, tag, ""
            continue
        yield OPEN, tag, html[name.end():at - 1]
        if tag in RAW_TEXT and (title_ends or tag != "title"):
            stop = _RAW_END[tag].search(html, at)
            if not stop and tag == "title":
                title_ends = False
                continue
            yield RAW, tag, html[at:stop.start() if stop else end]
            at = stop.start() if stop else end


def attributes(content: str) -> dict[str, str]:
    """Attributes of an opened element by lower-case name; the first of a name counts."""
    found: dict[str, str] = {}
    for name, double, single, bare in _ATTRIBUTE.findall(content):
        found.setdefault(name.lower(), double or single or bare)
    return found
