"""Text blocks of an HTML page and the styled elements that hold them."""

from __future__ import annotations

import html
import re

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|textarea|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_STYLE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Numbers in names mostly count pages or parts; they are taken as equal.
_NUMBERS = re.compile(r"\d+")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code del dfn em font i ins kbd mark q s samp small span strong sub sup "
                   "time tt u var br wbr img td th label".split())
#: Elements whose classes and ids describe one page, not a part of it.
PAGE_WIDE = frozenset("html body main article".split())
#: Elements that a start tag of the same kind ends.
CLOSED_BY_NEXT = frozenset("p li dt dd tr option".split())


def page_blocks(page: str | None) -> list[tuple[str, str]]:
    """(path, text) of each block in page order; a path names the open elements by tag, class, id and role.

    Elements that hold the page or its article go by their tag alone, so that paths are alike from page to page.
    """
    page = page or ""
    blocks: list[tuple[str, str]] = []
    path: list[str] = []
    tags: list[str] = []
    held: list[str] = []

    def flush() -> None:
        if text := " ".join(html.unescape("".join(held)).split()):
            blocks.append(("/".join(path), text))
        held.clear()

    at = 0
    for token in _TOKENS.finditer(page):
        held.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag in ("br", "td", "th"):
                held.append(" ")
            continue
        flush()
        if token[2]:
            if tag in tags:
                keep = len(tags) - 1 - tags[::-1].index(tag)
                del tags[keep:], path[keep:]
        elif tag not in VOID:
            if tags and tag in CLOSED_BY_NEXT and tags[-1] == tag or tags and tags[-1] == "p":
                tags.pop(), path.pop()
            style = "" if tag in PAGE_WIDE else "".join(f".{next(filter(None, m.groups()[1:]), '')}" for m in _STYLE.finditer(token[4]))
            tags.append(tag)
            path.append(tag + _NUMBERS.sub("0", style.lower().replace("/", " ")))
    held.append(page[at:])
    flush()
    return blocks


def branches(path: str) -> list[str]:
    """The path of each element that holds a block, outermost first."""
    parts = path.split("/") if path else []
    return ["/".join(parts[:k + 1]) for k in range(len(parts))]
