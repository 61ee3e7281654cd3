"""Sitemap XML as Column expressions.

Sitemaps are read with regular expressions rather than an XML parser: a
fetched body may be truncated or malformed, and a parser would either abort
the job or silently accept trailing junk. The patterns below only see
complete, unprefixed ``<loc>`` elements, so ``<image:loc>`` never matches.
Runs of plain characters are matched possessively to keep the regex engine
from recursing once per character on long documents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.markup import decode_xml, trim_space

# Text of a <loc> element: plain characters or CDATA sections.
_LOC_TEXT = r"(?:[^<]++|<!\[CDATA\[[\s\S]*?\]\]>)*+"
LOC_PATTERN = r"<loc\s*>(" + _LOC_TEXT + r")</loc\s*>"
# A <url> entry of a URL set and a <sitemap> entry of an index.
URL_ENTRY_PATTERN = r"<url(?:\s[^>]*+)?>([\s\S]*?)</url\s*>"
SITEMAP_ENTRY_PATTERN = r"<sitemap(?:\s[^>]*+)?>([\s\S]*?)</sitemap\s*>"
LASTMOD_PATTERN = r"<lastmod(?:\s[^>]*+)?>([^<]*+)</lastmod\s*>"
# The first element after the XML declaration, comments and a doctype.
ROOT_PATTERN = ("^\ufeff?" r"(?:\s++|<\?[\s\S]*?\?>|<!--[\s\S]*?-->|<!DOCTYPE[^>]*+>)*+"
                r"<([A-Za-z_][\w:.\-]*+)")
# The first complete <loc> that starts after the first <lastmod> element.
LOC_AFTER_LASTMOD_PATTERN = r"<lastmod(?:[\s/>])[\s\S]*?" + LOC_PATTERN


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_loc(raw: Column) -> Column:
    """Element text to value: CDATA unwrapped verbatim, otherwise entities decoded; trimmed."""
    unwrapped = F.regexp_replace(raw, r"<!\[CDATA\[|\]\]>", "")
    return trim_space(F.when(raw.contains("<![CDATA["), unwrapped).otherwise(decode_xml(raw)))


def root_element(body) -> Column:
    """Name of the document's root element as written ('' when there is none)."""
    return F.regexp_extract(_col(body), ROOT_PATTERN, 1)


def root_local_name(body) -> Column:
    return F.substring_index(root_element(body), ":", -1)


def has_closing_root(body) -> Column:
    """Whether the closing tag of the root element is present (the body is complete)."""
    body = _col(body)
    root = root_element(body)
    return (root != F.lit("")) & F.contains(body, F.concat(F.lit("</"), root, F.lit(">")))


def locs(body) -> Column:
    """Every plain <loc> value at any depth, in document order."""
    return F.transform(F.regexp_extract_all(_col(body), F.lit(LOC_PATTERN), 1), clean_loc)


def url_entry_locs(body) -> Column:
    """First <loc> of every <url> entry holding one, in document order."""
    entries = F.regexp_extract_all(_col(body), F.lit(URL_ENTRY_PATTERN), 1)
    firsts = F.transform(entries, lambda e: F.get(F.regexp_extract_all(e, F.lit(LOC_PATTERN), 1), 0))
    return F.transform(F.filter(firsts, lambda x: x.isNotNull()), clean_loc)


def url_entry_stats(body) -> Column:
    """Per <url> or <sitemap> entry, how many plain <loc> elements it holds."""
    body = _col(body)
    pattern = F.when(root_local_name(body) == "sitemapindex", F.lit(SITEMAP_ENTRY_PATTERN)) \
        .otherwise(F.lit(URL_ENTRY_PATTERN))
    entries = F.regexp_extract_all(body, pattern, 1)
    return F.transform(entries, lambda e: F.size(F.regexp_extract_all(e, F.lit(LOC_PATTERN), 1)))


def sitemap_entries(body) -> Column:
    """The <sitemap> entries of an index with their first loc and first lastmod (trimmed)."""
    entries = F.regexp_extract_all(_col(body), F.lit(SITEMAP_ENTRY_PATTERN), 1)
    return F.transform(entries, lambda e: F.struct(
        F.get(F.transform(F.regexp_extract_all(e, F.lit(LOC_PATTERN), 1), clean_loc), 0).alias("loc"),
        trim_space(F.get(F.regexp_extract_all(e, F.lit(LASTMOD_PATTERN), 1), 0)).alias("lastmod"),
    ))


def child_after_lastmod(body) -> Column:
    """Loc of the first complete <loc> after the first <lastmod>; NULL if none."""
    first = F.get(F.regexp_extract_all(_col(body), F.lit(LOC_AFTER_LASTMOD_PATTERN), 1), 0)
    return F.when(first.isNotNull(), clean_loc(first))


def child_by_position(body, index) -> Column:
    """The loc at a zero-based position among all plain locs; NULL when too few."""
    return F.get(locs(body), _col(index))
