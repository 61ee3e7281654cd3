"""URL-derived fields.

All of them work on plain splits of the whole URL string, exactly as listed,
so query strings, case and trailing slashes are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Piece used as the category when a site has no marker or the URL lacks it.
DEFAULT_CATEGORY_INDEX = 3


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_pieces(url) -> Column:
    """Number of pieces when the URL is split on '/', empty pieces included.

    The scheme ``https:`` and the empty piece after it count, and a trailing
    slash adds an empty piece, so six pieces mean three path segments.
    """
    return F.size(F.split(_col(url), "/", -1))


def url_website(url) -> Column:
    """Piece 1 of the whole URL split on '.'; NULL when the URL has no dot."""
    return F.get(F.split(_col(url), r"\.", -1), 1)


def url_category(url, marker=None, index=None) -> Column:
    """The '/'-piece at ``index`` when the URL contains ``marker``, else piece 3.

    The marker test is a case-sensitive substring test on the whole URL. A
    missing piece gives NULL, an empty one ''.
    """
    url = _col(url)
    if marker is None:
        position = F.lit(DEFAULT_CATEGORY_INDEX)
    else:
        marker = _col(marker)
        position = (F.when(marker.isNotNull() & F.contains(url, marker), _col(index))
                    .otherwise(F.lit(DEFAULT_CATEGORY_INDEX)))
    return F.get(F.split(url, "/", -1), position)


def url_host(url) -> Column:
    """Text between '//' and the next '/' (or the end); NULL without '//'."""
    url = _col(url)
    return F.when(url.contains("//"), F.regexp_extract(url, r"//([^/]*)", 1))


def url_origin(url) -> Column:
    """Scheme and host of an absolute URL, e.g. ``https://www.a.example``."""
    return F.regexp_extract(_col(url), r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)


def canonical_url(url) -> Column:
    """Drop everything from the first '?' or '#', then one final '/', then lower-case."""
    no_query = F.regexp_replace(_col(url), r"[?#][\s\S]*$", "")
    return F.lower(F.regexp_replace(no_query, r"/$", ""))
