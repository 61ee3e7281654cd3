"""Shared helpers for markup text: entity decoding and white-space trimming.

Entity decoding calls Apache Commons Text, which ships with Spark, through
``try_reflect``; the call is skipped for values without '&'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ESCAPE_UTILS = "org.apache.commons.text.StringEscapeUtils"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space (space, tab, CR, LF, FF, VT)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def decode_xml(c: Column) -> Column:
    """Decode the five XML entities and numeric character references."""
    return F.when(c.contains("&"),
                  F.call_function("try_reflect", F.lit(_ESCAPE_UTILS), F.lit("unescapeXml"), c)
                  ).otherwise(c)


def decode_html(c: Column) -> Column:
    """Decode HTML 4 named entities and numeric character references."""
    return F.when(c.contains("&"),
                  F.call_function("try_reflect", F.lit(_ESCAPE_UTILS), F.lit("unescapeHtml4"), c)
                  ).otherwise(c)
