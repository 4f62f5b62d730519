"""The main text of web pages, with the help of a style tree of each site.

Pages of one host share a layout. Merging their element trees shows for each
branch (a path of elements) how its inner layout and its text vary over the
site's pages, as entropies between 0 and 1. A branch that looks and reads the
same everywhere, with all that lies below it, is of low importance and is removed
from each page, along with elements that declare themselves to be something else
than the article. Such a name never removes the article itself or what holds it,
nor a form or named part with most of the page's text.

Spark counts the variants of each branch, so no task sees a whole site.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from concord.llm.components import stored

LEAST_PAGES = 8
LOW_IMPORTANCE = 0.1
DECAY = 0.9
#: Elements below this depth belong to the branch above them.
DEPTH = 100

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
#: Elements whose text is not shown, or only as a control.
SILENT = frozenset("audio button canvas datalist head iframe map noscript object script select style svg template textarea title video".split())
IN_HEAD = frozenset("noscript script style template title".split())
#: Elements that declare themselves to be something else than the article; a form may also hold the whole page.
PARTS = frozenset("aside dialog footer menu nav".split())
#: Words in a class, id or role that mark such elements.
APART_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising advertorial banner breadcrumb breadcrumbs byline comment comments complementary consent
    contentinfo cookie cookies copyright disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification
    pager pagination popup promo promotion recommended related replies reply rss search share sharing sidebar signup skip social sponsor sponsored
    subscribe subscription tags toolbar topbar widget""".split()
)
#: Words that leave the meaning of those above as it is: site-footer is a footer, form-of-verbs is no form.
BESIDE = frozenset(
    """area article bar block bottom box button buttons container entry global group holder icons inner item items left link links list main
    page panel post posts primary right row secondary section site top wrap wrapper""".split()
)
#: Names of parts whose article elements are answers to the article.
ANSWERS = frozenset("comment comments disqus replies reply".split())
#: A start tag ends an open element of these kinds.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
#: Elements that hold the ones above, so that a nested list does not end the outer item.
SCOPES = frozenset("ul ol dl table select".split())
KEPT_IN_P = INLINE | SILENT | VOID - {"hr"}


class Mark(NamedTuple):
    """An element that is an article or declares itself to be something else."""

    above: int  # the mark around it, or -1
    kind: str  # article, main or nothing
    named: bool
    firm: bool  # its tag says so, not a mere name
    answer: bool  # it stands in a part for answers


class Block(NamedTuple):
    path: str
    text: str
    inside: bool  # in an article or main element
    mark: int
    weight: int  # characters outside links


class Open(NamedTuple):
    tag: str
    path: str
    silent: bool
    around: str  # article, main or nothing
    mark: int


ROOT = Open("", "", False, "", -1)


def telling(names: str) -> set[str]:
    """The words of those class names, ids and roles that say what a part is."""
    found = set()
    for name in names.split():
        words = set(re.findall("[a-z]+", name))
        if words <= APART_NAMES | BESIDE | {"header"}:
            found |= words - BESIDE
    return found


class Page(HTMLParser):
    """Blocks of text in page order, each with its branches from the root down."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [ROOT]
        self.count: Counter[str] = Counter()  # open elements by tag
        self.blocks: list[Block] = []
        self.marks: list[Mark] = []
        self.layouts: dict[str, list[str]] = {}
        self.parts: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.flush()

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            now = self.open[-1]
            self.blocks.append(Block(now.path, text, bool(now.around), now.mark, max(0, len(text) - self.linked)))
        self.parts, self.linked = [], 0

    def leave(self, depth: int) -> None:
        if any(element.tag not in INLINE and element.tag not in SILENT for element in self.open[depth:]):
            self.flush()
        self.count.subtract(element.tag for element in self.open[depth:])
        del self.open[depth:]

    def end_others(self, ends: set[str]) -> None:
        """Leave elements that a start tag ends, up to the list or table around it."""
        depth = len(self.open) - 1
        while depth and any(self.count[tag] > 0 for tag in ends) and self.open[depth].tag not in SCOPES:
            if self.open[depth].tag in ends:
                self.leave(depth)
            depth -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD and tag not in VOID:
            self.leave(len(self.open) - 1)
        if tag in VOID:
            if tag == "hr":
                self.flush()
            elif tag == "br":
                self.parts.append(" ")
            return
        if tag not in KEPT_IN_P:
            self.end_others(ENDED_BY.get(tag, set()) | {"p"})
            self.flush()
        above = self.open[-1]
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        silent = above.silent or tag in SILENT or any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        kind = "main" if tag == "main" or "main" in names.split() and "role" in dict(attrs) else tag if tag == "article" else ""
        words = telling(names) if tag not in ("html", "body") and (not kind or above.around == "article") else set()
        firm = tag in PARTS or tag == "header" and not above.around
        named = firm or tag == "form" or not words.isdisjoint(APART_NAMES) or "header" in words and not above.around
        mark = above.mark
        if kind or named:
            answer = mark >= 0 and self.marks[mark].answer or not words.isdisjoint(ANSWERS)
            self.marks.append(Mark(mark, kind, named, firm, answer))
            mark = len(self.marks) - 1
        path = above.path
        if tag not in INLINE and len(self.open) <= DEPTH:
            label = tag + re.sub(r"[\d/]+", "", f".{names}" if names else "")
            self.layouts.setdefault(path, []).append(label)
            path = f"{path}/{label}"
        self.open.append(Open(tag, path, silent, kind if kind == "article" else above.around or kind, mark))
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag] <= 0:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                return self.leave(depth)
            if tag in INLINE and self.open[depth].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].silent:
            self.parts.append(data)
            self.linked += len(data) if self.count["a"] > 0 else 0

    def article(self, low: frozenset[str] | set[str] = frozenset()) -> list[tuple[str, str]]:
        """Path and text of the article's blocks; branches in `low` and parts that are something else are left out.

        The article is what article and main elements hold, unless a single
        part of the page outside them has more text: then they are teasers.
        """
        blocks = [block for block in self.blocks if block.path not in low]
        gone = self.gone(blocks)
        left = [block for block in blocks if block.mark < 0 or not gone[block.mark]]
        outside: dict[str, int] = defaultdict(int)
        for block in left:
            if not block.inside:
                outside[block.path.rpartition("/")[0]] += block.weight
        inside = [block for block in left if block.inside]
        if inside and sum(block.weight for block in inside) < max(outside.values(), default=0):
            inside = [block for block in left if not block.inside]
        return [(block.path, block.text) for block in inside or left]

    def gone(self, blocks: list[Block]) -> list[bool]:
        """For each mark whether it is, or stands in, a part that is something else than the article."""
        marks = self.marks
        filled = [False] * len(marks)
        for block in blocks:
            if block.mark >= 0:
                filled[block.mark] = True
        holds, main = [False] * len(marks), [False] * len(marks)  # an article or main element with text, or one around it
        for k in range(len(marks) - 1, -1, -1):
            above, kind, _, _, answer = marks[k]
            holds[k] |= bool(kind) and filled[k] and not answer
            main[k] |= kind == "main" and filled[k]
            if above >= 0:
                filled[above] |= filled[k]
                holds[above] |= holds[k]
                main[above] |= main[k]
        declared = any(holds)
        other: list[bool] = []  # beside or in an article, named parts without one do not count
        for k, (above, kind, named, _, answer) in enumerate(marks):
            other.append(answer or above >= 0 and other[above] or declared and named and not holds[k])
        total, sizes = 0, [0] * len(marks)
        for block in blocks:
            if block.mark < 0 or not other[block.mark]:
                total += block.weight
                if block.mark >= 0:
                    sizes[block.mark] += block.weight
        for k in range(len(marks) - 1, -1, -1):
            if marks[k].above >= 0:
                sizes[marks[k].above] += sizes[k]
        gone: list[bool] = []
        for k, (above, _, named, firm, answer) in enumerate(marks):
            most = 2 * sizes[k] > total and (holds[k] or not declared and not firm)
            gone.append(above >= 0 and gone[above] or named and (answer or not (main[k] or most)))
        return gone


def _branches(path: str) -> Iterator[str]:
    while path:
        yield path
        path = path.rpartition("/")[0]


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=7).digest())


def _variants(batches):
    """A row for each branch of a page: host, page, branch, its layout, its text and its number of children."""
    for batch in batches:
        rows = []
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            page = Page(html)
            texts: dict[str, int] = {}
            for block in page.blocks:
                own = _digest(block.text)
                for branch in _branches(block.path):
                    texts[branch] = (texts.get(branch, 0) * 1_000_003 + own) % (2**61 - 1)
            # Copies of an article count as one page: it is known by its text.
            name = _digest("\n".join(text for _, text in page.article()))
            for branch, own in texts.items():
                layout = page.layouts.get(branch, [])
                rows.append((host, name, branch, " ".join(layout), own, len(layout)))
        columns = list(zip(*rows, strict=True)) or [()] * 6
        kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["host", "page", "branch", "layout", "text", "children"])


def unimportant_branches(pages: DataFrame, least_pages: int = LEAST_PAGES, low: float = LOW_IMPORTANCE) -> DataFrame:
    """For each host the branches of low importance: (host, branches). `pages` has host and html.

    With m pages, a branch's layouts have the entropy -sum(p log_m p), and its
    texts an average of 1 - log_m(pages with the same text). The first counts
    more the more children the branch has. A branch with an important one below
    it is important too. Branches on fewer than `least_pages` different pages
    are left alone.
    """
    found = pages.mapInArrow(_variants, "host string, page long, branch string, layout string, text long, children int")
    found = found.select("host", "branch", "children", *(F.xxhash64(c).alias(c) for c in ("page", "layout", "text"))).distinct()
    branch = ["host", "branch"]
    found = stored(found, "branches")
    amount = found.groupBy(*branch).agg(F.approx_count_distinct("page", 0.02).alias("pages"), F.count("*").alias("n"), F.avg("children").alias("children"))
    # With n variants in all, of which each kind k has c_k: sum(c_k log c_k) / n is the mean log of a variant's copies.
    repeats = lambda column: (
        found.groupBy(*branch, column).agg(F.count("*").alias("c")).groupBy(*branch).agg(F.sum(F.col("c") * F.log("c")).alias(f"same_{column}"))
    )
    both = amount.where(F.col("pages") >= least_pages).join(repeats("layout"), branch).join(repeats("text"), branch)
    varies = lambda column: 1 - F.col(f"same_{column}") / (F.col("n") * F.log("n"))
    weight = F.pow(F.lit(DECAY), F.col("children"))
    importance = (1 - weight) * varies("layout") + weight * varies("text")
    judged = both.select(*branch, (importance < low).alias("low"))
    parts = F.split("branch", "/")
    above = F.transform(F.sequence(F.lit(2), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    holders = judged.where("not low").where(F.size(parts) > 2).select("host", F.explode(above).alias("branch")).distinct()
    return judged.where("low").join(holders, branch, "left_anti").groupBy("host").agg(F.collect_set("branch").alias("branches"))


@F.arrow_udf(StringType())
def _main_text(html: pa.Array, removed: pa.Array) -> pa.Array:
    out = []
    for source, branches in zip(html.to_pylist(), removed.to_pylist(), strict=True):
        out.append("\n".join(text for _, text in Page(source or "").article(set(branches or ()))))
    return pa.array(out, pa.string())


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every page: (page_id, url, text, n_chars). `pages` needs page_id, url and html.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line feed in page order. The text is empty
    for pages without any (null html too). Pages without a host in their url
    are judged by their elements alone. Rows are returned as often as they occur.
    """
    host = F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), F.when(host != "", host).alias("host"))
    low = stored(unimportant_branches(pages.where("host is not null and html is not null").select("host", "html")), "low-branches")
    return (
        pages.join(low, "host", "left")
        .select("page_id", "url", _main_text("html", "branches").alias("text"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )
