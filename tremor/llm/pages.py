"""Main text of web pages by differencing each page with its nearest neighbour.

Pages are put in order of host and URL path, so a page's neighbour usually
comes from the same template. The text lines of both are aligned by their
longest common subsequence, and the lines they share are taken for template
and deleted, except inside an element that the page itself marks as its
article, where a shared line is a quotation. Template parts that differ from
page to page (menus of related links, adverts) go by their element or its name.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.alignment import common_positions
from tremor.llm.frames import ship_package, uniform

#: Pages in a range on average, and sampled keys for each range.
RANGE_PAGES, OVERSAMPLING = 64, 8
#: Ranges at most; more pages make them longer.
MAX_RANGES = 4096

#: Elements without closing tags.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the article.
_ASIDE = set("script style template noscript title nav header footer aside button select textarea svg iframe "
             "object audio video canvas dialog menu".split())
#: Elements that may stand in ``head``, whose end tag may be left out: any other one ends it.
_HEAD = set("head title base link meta style script noscript template".split())
#: Elements that run on in the line they stand in.
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
              "strike strong sub sup time tt u var wbr img br".split())
#: Words in class, id or role that name a part around the article.
_NAMED_ASIDE = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|header|masthead|footer|sidebar|"
    r"aside|complementary|contentinfo|comments?|disqus|repl(y|ies)|cookies?|consent|notices?|popup|modal|newsletter|"
    r"subscribe|signup|login|search|share|sharing|social|related|recommended|widgets?|pagination|pager)(?![a-z])", re.I)
#: Those that name comments, adverts and forms, which also stand inside articles.
_NAMED_INSERT = re.compile(r"(?<![a-z])(ads?|advert\w*|sponsor\w*|promo\w*|comments?|disqus|repl(y|ies)|newsletter|subscribe|"
                           r"signup|login)(?![a-z])", re.I)
_MAIN = re.compile(r"(?<![a-z])main(?![a-z])", re.I)


class _Lines(HTMLParser):
    """Collects text lines with the marks and names of the elements they stand in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        #: Line, stands in the article, in an element never part of it, numbers of the named parts around, number of the article.
        self.lines: list[tuple[str, bool, bool, tuple[int, ...], int]] = []
        self.open: list[tuple[str, bool, bool, tuple[int, ...], int]] = []
        self.inserts: list[bool] = []  # for each named part, whether its name is one of comments, adverts and forms
        self.forms: set[int] = set()  # the named parts that are forms
        self.articles: list[tuple[int, ...]] = [()]  # the named parts around each article; number 0 is none
        self.text: list[str] = []

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append((line, *(self.open[-1][1:] if self.open else (False, False, (), 0))))
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.end_line()
        elif tag == "br":
            self.text.append(" ")
        if tag not in _HEAD and any(element[0] == "head" for element in self.open):
            self.handle_endtag("head")
        if tag in _VOID:
            return
        if tag in ("p", "li") and self.open and self.open[-1][0] == tag:
            self.open.pop()
        _, article, aside, parts, number = self.open[-1] if self.open else ("", False, False, (), 0)
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        inside = article or tag in ("article", "main") or bool(named and _MAIN.search(named))
        # A heading block inside the article belongs to it.
        around = tag in _ASIDE and not (article and tag == "header") or tag == "head"
        if named and tag not in ("html", "body"):
            insert = bool(_NAMED_INSERT.search(named))
            names = {m[0].lower() for m in _NAMED_ASIDE.finditer(named)} - ({"header"} if article else set())
            if insert or names and all(element[0] != "article" for element in self.open):
                parts = (*parts, len(self.inserts))
                self.inserts.append(insert)
        if tag == "form":  # some sites wrap the whole page in one
            self.forms.add(len(self.inserts))
            parts = (*parts, len(self.inserts))
            self.inserts.append(False)
        if tag in ("article", "main") and (tag == "article" or not article):
            number = len(self.articles)
            self.articles.append(parts)
        self.open.append((tag, inside, aside or around, parts, number))

    def holders(self) -> set[int]:
        """Named parts that hold the article, such as a layout named after its sidebar.

        The article is the longest one marked, if possible outside comments
        and adverts; without a mark it is the page. A part with over half of
        its text holds it too, unless named after comments, adverts or forms.
        A form holds it only if it wraps the marked article or most of an
        unmarked page.
        """
        texts, held = Counter(), Counter()
        for line, _, aside, parts, number in self.lines:
            if not aside:
                texts[number] += len(line)
                held.update({(number, part): len(line) for part in parts})
        article = max((n for n in texts if n), default=0,
                      key=lambda n: (not any(self.inserts[p] for p in self.articles[n]), texts[n]))
        most = {p for (n, p), size in held.items()
                if n == article and 2 * size > texts[n] and not self.inserts[p] and not (n and p in self.forms)}
        return most.union(self.articles[article])

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool, bool]]:
    """Text lines of a page: (line, stands in the article, stands in a part around it)."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    holders = parser.holders()
    return [(line, article, aside or not holders.issuperset(parts)) for line, article, aside, parts, _ in parser.lines]


def main_text(lines: list[tuple[str, bool, bool]], neighbour: list[tuple[str, bool, bool]] | None) -> str:
    """The lines left after deleting those shared with the neighbour and the marked template parts."""
    shared = common_positions([line for line, _, _ in neighbour], [line for line, _, _ in lines]) if neighbour else set()
    own = [(line, article) for i, (line, article, aside) in enumerate(lines) if not aside and (article or i not in shared)]
    marked = any(article for _, article in own)
    return "\n".join(line for line, article in own if article or not marked)


def dealt_by_range(rows: DataFrame) -> DataFrame:
    """Deal pages out by ranges of host, path and page_id, with copies of the neighbours beyond each range.

    Adds ``range`` and ``guest`` (above 0 for a copy). Where a range ends
    inside a host, its last page also goes to the next range, and that
    range's first page to this one.
    """
    keys = ["host", "path", F.coalesce("page_id", F.lit(-(1 << 63))).alias("id")]
    count = rows.count()
    ranges = max(1, min(MAX_RANGES, count // RANGE_PAGES))
    drawn = rows.filter(uniform(F.col("host"), F.col("path"), F.col("page_id")) < ranges * OVERSAMPLING / max(1, count))
    starts = sorted({tuple(r) for r in drawn.select(*keys).collect()})[OVERSAMPLING::OVERSAMPLING]

    def homes(copies: dict[tuple, list[int]]):
        shared = rows.sparkSession.sparkContext.broadcast((starts, copies))

        @F.pandas_udf("array<int>")
        def places(hosts: pd.Series, paths: pd.Series, ids: pd.Series) -> pd.Series:
            """The range of a page, then those that need a copy of it."""
            cuts, guests = shared.value
            return pd.Series([[bisect_right(cuts, key), *guests.get(key, ())] for key in zip(hosts, paths, ids.tolist())], dtype=object)

        return places(*keys)

    ends = (rows.select(F.struct(*keys).alias("key"), F.element_at(homes({}), 1).alias("range"))
            .groupBy("range").agg(F.min("key").alias("first"), F.max("key").alias("last")).collect())
    ends.sort(key=lambda r: r["range"])
    copies: dict[tuple, list[int]] = {}
    for one, two in zip(ends, ends[1:]):
        if one["last"].host and one["last"].host == two["first"].host:
            copies.setdefault(tuple(one["last"]), []).append(two["range"])
            copies.setdefault(tuple(two["first"]), []).append(one["range"])
    return (rows.select("*", F.posexplode(homes(copies)).alias("guest", "range"))
            .repartitionByRange("range").sortWithinPartitions("range", "host", "path", "page_id"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page (columns ``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` (one line for each block, "" if
    none) and ``n_chars``. A page's neighbour is the one before it in order of
    host, path and page_id, or the one after it where it comes first; a host's
    only page and pages without a URL have none. Null html is an empty page.
    """
    ship_package(pages.sparkSession)
    url = F.coalesce("url", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                        F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][^:/]*:)?//([^/?#]*)", 1)).alias("host"),
                        F.regexp_extract(url, r"^(?:[A-Za-z][^:/]*:)?//[^/?#]*([^?#]*)", 1).alias("path"))
    ordered = dealt_by_range(rows)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = waiting = None

        def done(page, neighbour) -> list[tuple]:
            if page[4]:  # a copy; its own range returns it
                return []
            text = main_text(page[3], neighbour[3] if neighbour else None)
            return [(page[0], page[1], text, len(text))]

        def frame(out: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(out, columns=["page_id", "url", "text", "n_chars"]).astype({"page_id": "Int64"})

        for batch in batches:
            out = []
            ids = batch["page_id"].astype("Int64")
            for page_id, url, html, host, guest, span in zip(ids, batch["url"], batch["html"], batch["host"], batch["guest"], batch["range"]):
                page = (page_id, url, (span, host), page_lines(html), guest)
                near = before if before and host and before[2] == page[2] else None
                if waiting:
                    out += done(waiting, page if host and waiting[2] == page[2] else None)
                waiting = None if near else page
                if near:
                    out += done(page, near)
                before = page
            yield frame(out)
        if waiting:
            yield frame(done(waiting, None))

    return ordered.mapInPandas(extract, "page_id long, url string, text string, n_chars long")
