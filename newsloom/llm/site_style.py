"""Main text of web pages, by a style tree of each site."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.config import ship_code
from newsloom.llm.common import read_table, stored
from newsloom.llm.page_tree import branches, page_blocks

#: Weight of an element whose presentation marks it as page furniture.
FURNITURE = 0.25
#: Elements that hold the page or its article, whatever they look like.
_FRAME = r"(?:html|body|main|article)(?:\.|\Z)"
_FURNITURE_TAG = re.compile(r"(?:nav|footer|aside|form|menu|dialog|button|select)(?:\.|\Z)")
_FURNITURE_STYLE = re.compile(
    r"[.\s_-](?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|menu|nav\w*|breadcrumbs?"
    r"|sidebar|footer|masthead|share|social|related|newsletter|subscribe|comments?|disqus|widget|contentinfo"
    r"|complementary)(?=[\s_.-]|\Z)")
#: Classes that tell whether an element has something, not what it is.
_STATE = re.compile(r"(?<=[.\s])(?:no|not|has|have|with|without|is|hide|show)[_-][^\s.]+"
                    r"|(?<=[.\s])[^\s.]+[_-](?:open|enabled|disabled)(?=[\s.]|\Z)")

#: Parts of an article that a class names after what the story is to others, and elements that hold running text.
_STORY = re.compile(r"(?<=[.\s])(?:related|social|share|promo|notice|banner|sponsor)[_-](?:story|article|text|body|content|lead)(?=[\s.]|\Z)")
_PROSE = re.compile(r"(?:p|h[1-6]|blockquote|figure|figcaption|pre)(?:\.|\Z)")


def presentation_weight(branch: str) -> float:
    """How much the tag, class, id and role of the last element of `branch` speak for content.

    Classes of html, body, main and article describe the whole page, and those such as
    no-sidebar or has-comments a state, so neither marks furniture.
    """
    parts = branch.split("/")
    last = parts[-1]
    if re.match(_FRAME, last):
        return 1.0
    in_article = any(re.match(r"(?:article|main)(?:\.|\Z)", p) for p in parts[:-1])
    if in_article and _PROSE.match(last):
        return 1.0
    if _FURNITURE_TAG.match(last) or _FURNITURE_STYLE.search(_STORY.sub("", _STATE.sub("", last))):
        return FURNITURE
    return FURNITURE if re.match(r"header(?:\.|\Z)", last) and not in_article else 1.0


def style_tree(pages: DataFrame) -> DataFrame:
    """Merge the pages of each host: (host, branch, pages, importance) for every element path.

    Importance is the entropy of the element's contents over the pages that have it, from 0
    (always the same) to 1 (always different), with one more page counted as different: the
    fewer pages there are, the less their likeness says. Copies count once: pages of a host whose texts
    outside page furniture are equal, and the same content fetched again from the same url.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights: dict[str, float] = {}
        for frame in frames:
            rows = []
            for host, url, page in zip(frame["host"], frame["url"], frame["html"]):
                inside, whole = defaultdict(xxhash.xxh64), xxhash.xxh64()
                for path, text in page_blocks(page):
                    furniture = False
                    for branch in branches(path):
                        inside[branch].update(text + "\n")
                        if branch not in weights:
                            weights[branch] = presentation_weight(branch)
                        furniture = furniture or weights[branch] < 1
                    if not furniture:
                        whole.update(text + "\n")
                key = whole.intdigest() - (1 << 63)
                address = key if url is None else xxhash.xxh64_intdigest(url) - (1 << 63)
                rows += [(host, b, h.intdigest() - (1 << 63), key, address) for b, h in inside.items()]
                if len(weights) > 100_000:
                    weights.clear()
            yield pd.DataFrame(rows, columns=["host", "branch", "content", "page", "address"])

    found = pages.mapInPandas(run, "host string, branch string, content long, page long, address long")
    contents = found.groupBy("host", "branch", "content", "page").agg(F.min("address").alias("address")).groupBy(
        "host", "branch", "content").agg(F.count_distinct("address").alias("n"))
    merged = contents.groupBy("host", "branch").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("repeats"))
    alike = F.when(F.col("pages") > 1, F.col("repeats") / F.log("pages")).otherwise(0.0)
    return merged.withColumn("importance", 1 - alike / (F.col("pages") + 1))


def main_texts(pages: DataFrame, least_importance: float = 0.3) -> DataFrame:
    """Main text of each row of `pages` (page_id, url, html).

    An element's branch is removed where its importance, the entropy of its contents over the
    site times the weight of its presentation, is below `least_importance`. A block that is the same
    on all pages goes from three pages on. Entropy never removes html, body, main or article. White space in a block becomes one space and blocks are joined by a
    line feed.

    Returns page_id, url, text and n_chars, one row per input row. Null and empty pages have
    an empty text; pages with a null url form a site of their own.
    """
    ship_code(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), F.col("html").cast("string"))
    same = stored(style_tree(rows.select("host", "url", "html")).where(
        (F.col("importance") < least_importance)
        & ~F.substring_index("branch", "/", -1).rlike("^" + _FRAME)).groupBy("host").agg(
        F.collect_set("branch").alias("noise")), "style-tree")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights: dict[str, float] = {}
        for frame in frames:
            texts = []
            for page, noise in zip(frame["html"], frame["noise"]):
                noise = set() if noise is None else set(noise)
                kept = []
                for path, text in page_blocks(page):
                    for branch in branches(path):
                        if branch not in weights:
                            weights[branch] = presentation_weight(branch)
                        if branch in noise or weights[branch] < least_importance:
                            break
                    else:
                        kept.append(text)
                texts.append("\n".join(kept))
                if len(weights) > 100_000:
                    weights.clear()
            yield pd.DataFrame({"page_id": frame["page_id"].astype("Int64"), "url": frame["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    # Sites without a removable branch need no partner; Spark broadcasts the tree while it is small.
    return rows.join(same, "host", "left").select("page_id", "url", "html", "noise").mapInPandas(
        run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return main_texts(read_table(spark, data_dir, "pages"))
