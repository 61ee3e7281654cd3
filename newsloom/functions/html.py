"""Page metadata from raw HTML as Column expressions.

Head metadata needs no DOM: after comments, scripts and styles are cut out,
regular expressions find the title, ``<meta>``, ``<link>`` and ``<img>`` tags.
Tags are matched with quoted attribute values taken whole, so a '>' inside a
value does not end the tag, and attributes are read name by name, so their
order and quote style do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.markup import decode_html, trim_space
from newsloom.functions.urls import url_origin

# A start tag whose quoted attribute values may contain '>'.
_TAG_BODY = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
# Comments, scripts and styles, each running to the end of the page when unclosed.
HIDDEN_PATTERN = (r"(?is)<!--.*?(?:-->|\z)"
                  r"|<script\b" + _TAG_BODY + r".*?(?:</script\s*>|\z)"
                  r"|<style\b" + _TAG_BODY + r".*?(?:</style\s*>|\z)")
TITLE_PATTERN = r"(?is)<title\b" + _TAG_BODY + r"(.*?)</title\s*>"
META_PATTERN = r"(?i)<meta\b" + _TAG_BODY
LINK_PATTERN = r"(?i)<link\b" + _TAG_BODY
IMG_PATTERN = r"(?i)<img\b" + _TAG_BODY
# One attribute: name, '=', and a double-quoted, single-quoted or bare value.
ATTR_PATTERN = r"""(?s)\s([^\s"'>/=]++)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++)"""

# Kinds of lead image, in order of preference.
IMAGE_KINDS = ("og", "link", "img")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def visible_html(body) -> Column:
    """The page without comments, scripts and styles."""
    return F.regexp_replace(_col(body), HIDDEN_PATTERN, "")


def attribute(tag: Column, name: str) -> Column:
    """Raw value of attribute ``name`` (any case) of one tag, quotes removed; NULL if absent."""
    names = F.transform(F.regexp_extract_all(tag, F.lit(ATTR_PATTERN), 1), lambda n: F.lower(n))
    values = F.regexp_extract_all(tag, F.lit(ATTR_PATTERN), 2)
    raw = F.get(values, F.array_position(names, name).cast("int") - 1)
    return F.regexp_replace(raw, r"""(?s)^"(.*)"\z|^'(.*)'\z""", "$1$2")


def _clean_value(c: Column) -> Column:
    return trim_space(decode_html(c))


def _first_tag_with(tags: Column, attr: str, value: str) -> Column:
    """First tag whose attribute ``attr`` equals ``value`` ignoring case.

    Only tags that hold the value somewhere are taken apart.
    """
    return F.get(F.filter(tags, lambda t: F.lower(t).contains(value) & (F.lower(attribute(t, attr)) == value)), 0)


def title(visible) -> Column:
    """Text of the first closed <title>, entities decoded and trimmed; '' if none."""
    return _clean_value(F.regexp_extract(_col(visible), TITLE_PATTERN, 1))


def meta_tags(visible) -> Column:
    return F.regexp_extract_all(_col(visible), F.lit(META_PATTERN), 0)


def with_description(pages: DataFrame, out: str, meta: str = "_meta") -> DataFrame:
    """Add the content of the first <meta name=description>; NULL if missing or empty."""
    return _with_tag_values(pages, {out: (_first_tag_with(F.col(meta), "name", "description"), "content")})


def with_image_candidates(pages: DataFrame, visible: str = "_visible", meta: str = "_meta") -> DataFrame:
    """Add the lead-image candidates as columns named in IMAGE_KINDS; NULL if missing or empty.

    og: content of the first <meta property=og:image>; link: href of the first
    <link rel=image_src>; img: src of the first <img>.
    """
    return _with_tag_values(pages, {
        "og": (_first_tag_with(F.col(meta), "property", "og:image"), "content"),
        "link": (_first_tag_with(F.regexp_extract_all(F.col(visible), F.lit(LINK_PATTERN), 0), "rel", "image_src"),
                 "href"),
        "img": (F.regexp_extract(F.col(visible), IMG_PATTERN, 0), "src")})


def _with_tag_values(pages: DataFrame, wanted: dict[str, tuple[Column, str]]) -> DataFrame:
    """Add one attribute's value, decoded and trimmed, of one tag per new column.

    Tag, raw value and clean value are columns in turn, so each is worked out
    once a page however often the next step refers to it.
    """
    tags = pages.withColumns({f"_tag_{k}": tag for k, (tag, _) in wanted.items()})
    raw = tags.withColumns({f"_raw_{k}": attribute(F.col(f"_tag_{k}"), name) for k, (_, name) in wanted.items()})
    clean = raw.withColumns({f"_clean_{k}": _clean_value(F.col(f"_raw_{k}")) for k in wanted})
    return clean.withColumns({k: F.nullif(F.col(f"_clean_{k}"), F.lit("")) for k in wanted}).drop(
        *[f"_{step}_{k}" for step in ("tag", "raw", "clean") for k in wanted])


def absolute_link(value: Column, page_url) -> Column:
    """Prefix a value starting with '/' with the page's scheme and host."""
    return F.when(value.startswith("/"), F.concat(url_origin(page_url), value)).otherwise(value)


def main_image(page_url) -> Column:
    """The first present candidate as an absolute link; '' when none."""
    first = F.coalesce(*[F.col(k) for k in IMAGE_KINDS])
    return F.coalesce(absolute_link(first, page_url), F.lit(""))


def image_kind() -> Column:
    """Which candidate gave the lead image: og, link, img, or none."""
    kind = F.lit("none")
    for k in reversed(IMAGE_KINDS):
        kind = F.when(F.col(k).isNotNull(), F.lit(k)).otherwise(kind)
    return kind
