"""Title and main text of decoded HTML pages, from one pass over each page.

Text: the content of ``article`` or ``main`` elements where they hold any, else of the whole
page. Scripts, styles, navigation, page headers, footers, asides, form controls and regions whose
class or id has a word for reader comments or adverts are left out. Block elements become lines,
table cells are separated by spaces, and white space is folded.

Title: the first non-empty of the ``og:title`` metadata, the ``title`` element and the first
``h1``. An element without its end tag counts as absent.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from scorekit.functions.markup import CLOSE, OPEN, RAW, TEXT, VOID, attributes, scan

INLINE = frozenset((
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q",
    "s", "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr",
))
LEFT_OUT = frozenset(("nav", "footer", "aside", "select", "button", "template", "dialog", "head"))
#: Words in class names and ids of regions with reader comments or adverts.
SIDE_WORDS = frozenset(("comment", "comments", "replies", "disqus", "ad", "ads", "advert", "adverts", "advertisement"))
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _left_out(tag: str, content: str, in_main: bool) -> bool:
    if tag in LEFT_OUT or tag == "header" and not in_main:
        return True
    if tag in ("html", "body", "main", "article") or "=" not in content:
        return False
    found = attributes(content)
    words = {w.lower() for w in _WORD.findall(f"{found.get('class', '')} {found.get('id', '')}")}
    return bool(words & SIDE_WORDS) and not words & {"no", "has", "with", "without"}


def page_content(html: str) -> tuple[str | None, str]:
    """``(title, text)`` of a page; the title is None when the page has none."""
    whole: list[str] = []
    main: list[str] = []
    titles: dict[str, str] = {}
    opened: list[tuple[str, bool, bool]] = [("", False, False)]   # element, left out, in the main part
    depth: dict[str, int] = {}
    raw = ""
    heading: list[str] | None = None
    for kind, tag, content in scan(html):
        _, out, in_main = opened[-1]
        if kind == TEXT:
            if heading is not None:
                heading.append(content)
            if not out:
                (main if in_main else whole).append(content)
        elif kind == RAW:
            raw = content
        elif kind == OPEN:
            if tag == "meta" and "og:title" not in titles:
                found = attributes(content)
                if found.get("property", "").lower() == "og:title":
                    titles["og:title"] = found.get("content", "")
            if tag == "h1" and heading is None and "h1" not in titles:
                heading = []
            if tag not in INLINE and not out:
                (main if in_main else whole).append(" " if tag in ("td", "th") else "\n")
            if tag not in VOID:
                in_main = in_main or tag in ("article", "main")
                opened.append((tag, out or _left_out(tag, content, in_main), in_main))
                depth[tag] = depth.get(tag, 0) + 1
        elif kind == CLOSE:
            if tag == "title":
                titles.setdefault("title", raw)
            if tag == "h1" and heading is not None:
                titles.setdefault("h1", "".join(heading))
                heading = None
            while depth.get(tag):
                last = opened.pop()[0]
                depth[last] -= 1
                if last == tag:
                    break
            if tag not in INLINE and tag not in ("td", "th"):
                (main if opened[-1][2] or tag in ("article", "main") else whole).append("\n")
    title = next((t for t in (unescape(titles.get(k, "")).strip() for k in ("og:title", "title", "h1")) if t), None)
    return title, _lines(main) or _lines(whole)


def _lines(parts: list[str]) -> str:
    """White space in the page's source doesn't break lines; only the marks between parts do."""
    text = "".join(p if p == "\n" else " ".join(("x" + unescape(p) + "x").split())[1:-1] for p in parts)
    return "\n".join(line for line in (" ".join(one.split()) for one in text.split("\n")) if line)


#: Pages whose texts are held as Python strings at once.
PAGES_AT_ONCE = 200


@F.arrow_udf(StructType([StructField("title", StringType()), StructField("text", StringType())]))
def page_title_and_text(pages: pa.Array) -> pa.Array:
    """Title and text of each page, null for null pages. The text is also null where a page
    can't be read, so that callers can fall back to its source."""
    def content(html):
        if html is None:
            return None, None
        try:
            return page_content(html)
        except (ValueError, IndexError, RecursionError, MemoryError):
            return None, None

    def extracted(some: pa.Array) -> pa.Array:
        found = [content(page.as_py()) for page in some]
        return pa.StructArray.from_arrays([pa.array([one[part] for one in found], pa.string()) for part in (0, 1)], ["title", "text"])

    # At least one slice, so that an empty batch keeps its type.
    return pa.concat_arrays([extracted(pages.slice(at, PAGES_AT_ONCE)) for at in range(0, max(1, len(pages)), PAGES_AT_ONCE)])


def title_or_url(title: Column, url: Column) -> Column:
    return F.coalesce(title, url)
