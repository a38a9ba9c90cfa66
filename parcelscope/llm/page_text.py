"""Main text of web pages by differencing each page with its nearest neighbour by URL.

Pages of a host are ordered by path, copies counted once, and each is compared with the
neighbour whose path shares the longer beginning. Their text lines are aligned by longest common subsequence;
shared lines are the site's template and are deleted. Two readings of the markup guard the
result: lines of an article element are kept even where both pages carry them, because
articles quote each other, and elements that say they are menus, adverts and the like are
deleted even where their text differs from page to page.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from parcelscope.llm.ordering import with_positions
from parcelscope.llm.storage import written

# A comment, an element whose content is not text, a tag (name, attributes), or a declaration.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)\b((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
TEMPLATE_ELEMENTS = frozenset("nav footer aside form button menu dialog".split())
MAIN_ELEMENTS = frozenset(["article", "main"])
# Elements whose class and id describe the page. A head has no text of its own: what follows an
# unclosed one belongs to the body.
WHOLE_PAGE = frozenset(["html", "head", "body", "main"])
# Words in class and id attributes that mark what is not the article. The second group has
# other meanings too, so there the word must be the whole name or start a usual compound.
TEMPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|cookies?|consent|popup|modal|sidebar|"
    r"nav|navbar|breadcrumbs?|footer|masthead|newsletter|subscribe|comments?|disqus)(?:$|[\s_-])"
    r"|(?:^|\s)(?:(?:site|page|main|top)[_-])?(?:banner|notice|menu|related|share|social|respond)"
    r"(?:[_-](?:bar|box|buttons?|icons?|items?|links?|list|posts?|articles?|stories|wrap(?:per)?))?(?:$|\s)",
    re.IGNORECASE,
)
NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
SPACE = re.compile(r"\s+")


def names_template(attributes: str) -> bool:
    """Whether a class, id or role says that an element is not part of the article."""
    return any(TEMPLATE_NAMES.search("".join(m)) for m in NAMING.findall(attributes))


def text_lines(page: str | None) -> list[tuple[str, bool, bool]]:
    """``(line, in_article, in_template)`` for each block of text, in page order: references
    decoded, white space collapsed, empty blocks left out. A null page has no lines.

    A class or id that names template is ignored on elements around the page's first article
    or first main element, such as a wrapper with the class ``has-sidebar``."""
    lines: list[tuple[str, bool, bool, tuple[int, ...]]] = []
    parts: list[str] = []
    # Open elements that matter: (name, in_article, in_template, named) below them. ``named``
    # holds the starts of the open elements that are template by class or id only.
    open_elements: list[tuple[str, bool, bool, tuple[int, ...]]] = []
    article = template = False
    named: tuple[int, ...] = ()
    # Whether the open paragraph says that it is template. Any block ends a paragraph.
    paragraph = False
    around_main: set[int] = set()
    seen: set[str] = set()
    end = 0
    page = page or ""

    def close_block() -> None:
        line = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if line:
            lines.append((line, article, template or paragraph, named))
        parts.clear()

    for tag in MARKUP.finditer(page):
        parts.append(page[end : tag.start()])
        end = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            parts.append(" ")
        if name in BLOCKS:
            close_block()
            paragraph = name == "p" and not tag[2] and names_template(tag[4])
        if not name or name in VOID or name == "p":
            continue
        if tag[2]:
            depth = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] == name), None)
            if depth is not None:
                if name not in BLOCKS and open_elements[depth][1:] != (article, template, named):
                    close_block()
                del open_elements[depth:]
                article, template, named = open_elements[-1][1:] if open_elements else (False, False, ())
        elif name in BLOCKS or tag[4]:
            if name in MAIN_ELEMENTS and name not in seen:
                seen.add(name)
                around_main.update(named)
            marked = name in TEMPLATE_ELEMENTS or (name == "header" and not article)
            by_name = not marked and name not in WHOLE_PAGE and names_template(tag[4])
            if (marked or by_name) and not (template or named) and name not in BLOCKS:
                close_block()
            article, template = article or name in MAIN_ELEMENTS, template or marked
            if by_name:
                named += (tag.start(),)
            open_elements.append((name, article, template, named))
    parts.append(page[end:])
    close_block()
    return [(line, article, template or not around_main.issuperset(named)) for line, article, template, named in lines]


def line_codes(lines: Sequence[str]) -> list[int]:
    """A code per line; the n-th copy of a line on a page has a code of its own, so that it
    aligns with the n-th copy on the other page."""
    seen: Counter = Counter()
    codes = []
    for line in lines:
        codes.append(xxhash.xxh3_64_intdigest(line.encode("utf-8", "replace"), seed=seen[line]) - (1 << 63))
        seen[line] += 1
    return codes


def shared_lines(codes: Sequence[int], other: Sequence[int]) -> set[int]:
    """Indexes of ``codes`` in the longest common subsequence with ``other``. Codes are
    unique per page, so that is the longest increasing run of positions."""
    place = {code: i for i, code in enumerate(other)}
    tails: list[int] = []
    ends: list[int] = []
    previous: dict[int, int | None] = {}
    for i, code in enumerate(codes):
        if code in place:
            k = bisect_left(tails, place[code])
            previous[i] = ends[k - 1] if k else None
            tails[k:k + 1] = [place[code]]
            ends[k:k + 1] = [i]
    shared: set[int] = set()
    i = ends[-1] if ends else None
    while i is not None:
        shared.add(i)
        i = previous[i]
    return shared


def main_text(page: str | None, neighbour: Sequence[int] | None) -> str:
    """The page's lines without template: those shared with the neighbour outside an
    article, those of template elements, and, where there is an article, all outside it."""
    lines = text_lines(page)
    shared = shared_lines(line_codes([line for line, _, _ in lines]), neighbour) if neighbour is not None else set()
    has_article = any(article and not template for _, article, template in lines)
    return "\n".join(
        line for i, (line, article, template) in enumerate(lines)
        if not template and (article or (not has_article and i not in shared))
    )


@F.pandas_udf(ArrayType(LongType()))
def _codes(pages: pd.Series) -> pd.Series:
    return pd.Series([np.array(line_codes([line for line, _, _ in text_lines(p)]), dtype=np.int64) for p in pages])


@F.pandas_udf(StringType())
def _main_text(pages: pd.Series, neighbours: pd.Series) -> pd.Series:
    return pd.Series([main_text(p, n) for p, n in zip(pages, neighbours)], dtype=object)


def nearest_by_url(pages: DataFrame, key: str, url: Column, codes: Column) -> DataFrame:
    """``key, neighbour``: the codes of the page next to it in path order on the same host.

    Pages of a host with equal codes take one place, that of their first path, and share
    its neighbour, so that no page is compared with a copy of itself.
    Of the two neighbours the one with the longer common start of the path is taken, the
    earlier one in a tie. A host's only content has none; pages without URL form one host.
    """
    address = F.coalesce(F.regexp_replace(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://", ""), F.lit(""))
    rows = pages.select(
        key, F.lower(F.substring_index(address, "/", 1)).alias("host"),
        F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1).alias("path"), codes.alias("codes"),
    )
    rows = written(rows.withColumn("content", F.xxhash64("codes")), "page_codes")
    distinct = rows.groupBy("host", "content").agg(F.min("path").alias("path"), F.first("codes").alias("codes"))
    order = [F.col("host"), F.col("path"), F.col("content")]
    placed = written(with_positions(distinct, order, "at", "pages"), "url_order")
    beside = placed.select(
        F.explode(F.array(F.col("at") - 1, F.col("at") + 1)).alias("at"), F.col("at").alias("from"),
        F.col("host").alias("_host"), F.col("path").alias("_path"), F.col("codes").alias("neighbour"),
    )
    near = placed.join(beside, "at").where("host = _host")
    same = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.length("path"), F.lit(1))), F.lit(0),
        lambda n, i: F.when((n == i - 1) & (F.substring("path", i, F.lit(1)) == F.substring("_path", i, F.lit(1))), i)
        .otherwise(n),
    )
    nearest = near.groupBy("host", "content").agg(
        F.max_by("neighbour", F.struct(same, -F.col("from"))).alias("neighbour")
    )
    return rows.select(key, "host", "content").join(nearest, ["host", "content"]).select(key, "neighbour")


def extracted(pages: DataFrame, key: str, url: Column, page: Column) -> DataFrame:
    """``key, url, text`` for every row of ``pages``; the text is empty where nothing of the
    page is left. ``key`` tells pages apart; repeated rows each get the text."""
    near = nearest_by_url(pages, key, url, _codes(page)).dropDuplicates([key])
    near = written(near, "page_neighbours").withColumnRenamed(key, "_key")
    rows = pages.select(F.col(key), url.alias("url"), page.alias("page"))
    return rows.join(near, F.col(key) == F.col("_key"), "left").select(
        key, "url", _main_text("page", "neighbour").alias("text")
    )
