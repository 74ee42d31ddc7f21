"""Main text of web pages, with the help of a style tree per site.

The markup itself tells most boilerplate: navigation, footers, forms, scripts, and elements whose class,
id or role says advert, menu, cookie notice or comments. If a page has an article, or else a main
element, its text is looked for in there alone.

Boilerplate without such names shows when the pages of a site are laid over each other. Every element
with a class, id or sectioning tag is a node of the site's *style tree*, found by the names on the way
to it. For each node the pages' variants are counted: of presentation (the kinds of blocks in it) and of
content (its text). A node that says the same on every page has an entropy near 0, an article's node one
near 1. The importance of a node mixes both, presentation counting more the more variants it has:

    (1 - g^n) * presentation entropy + g^n * content entropy,   n presentation variants

and nodes of low importance are removed from each page of the site. Where they hold most of an article,
it is a text that the site repeats, and stays.

Character references are decoded. White space inside a block (non-breaking spaces included) becomes one
space, and blocks are joined by one. Missing and empty pages give an empty text. Pages without a host are
judged by their markup alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.functions.shipping import ship_package
from shopkeep.llm.columns import unused
from shopkeep.sources.snapshots import new_run_dir

LEAST_PAGES = 10  # of a site, before its repetitions mean anything
LEAST_IMPORTANCE = 0.2
DAMPING = 0.9  # g above

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary table tbody"
    " td tfoot th thead tr ul".split()
)
SECTIONS = frozenset("article aside details dialog figure footer form header main nav section table".split())
# An element that opens ends open ones of these kinds, up to the nearest of the others.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
# No article, whatever is inside
NO_TEXT = frozenset(
    "head nav aside footer script style noscript template iframe svg math button select textarea dialog menu object canvas"
    " audio video".split()
)
NO_TEXT_ROLES = frozenset(
    "navigation contentinfo complementary search dialog alertdialog alert menu menubar toolbar tablist".split()
)
COMMENT_WORDS = frozenset("comment comments commentlist reply replies respond disqus".split())
# In a class or id: boilerplate, unless the page's only article is inside
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu"
    " breadcrumb breadcrumbs pagination pager sidebar related recommended widget footer copyright cookie cookies consent"
    " gdpr notice popup modal overlay newsletter subscribe subscription signup login search social share sharing toolbar"
    " skip".split()
)
HEADER_WORDS = frozenset("header masthead topbar".split())
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
WRAPPER = re.compile(r"\b(?:with|has|no|without)-[\w-]+")  # says what is beside the text


class Element:
    __slots__ = ("tag", "parent", "node", "barred", "doubtful", "region")

    def __init__(self, tag: str, attributes: dict[str, str | None], parent: Element | None):
        self.tag, self.parent = tag, parent
        self.region = parent.region if parent else None
        self.barred = parent.barred if parent else False
        self.doubtful = parent.doubtful if parent else None  # the innermost element with a doubtful name
        self.node = parent.node if parent else 0
        if not attributes and tag not in SECTIONS and tag not in NO_TEXT:
            return
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        role = (attributes.get("role") or "").lower()
        if names.strip() or role or tag in SECTIONS:
            style = re.sub(r"\d+", "#", f"{tag} {role} {names}")
            self.node = xxhash.xxh64_intdigest(f"{self.node} {style}") >> 1
        words = {w.lower() for w in NAME.findall(WRAPPER.sub("", names))} if tag not in ("html", "body") else set()
        hidden = "hidden" in attributes or "display:none" in (attributes.get("style") or "").replace(" ", "").lower()
        if tag in NO_TEXT or role in NO_TEXT_ROLES or hidden or words & COMMENT_WORDS:
            self.barred = True
        header = tag == "header" or role == "banner" or words & HEADER_WORDS
        if tag == "form" or words & BOILERPLATE_WORDS or (header and self.region is None):
            self.doubtful = self
        if tag in ("article", "main") and not self.barred:
            self.region = self


class PageReader(HTMLParser):
    """Collects the blocks of text of a page: (element, text)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.here: Element | None = None
        self.pieces: list[str] = []
        self.blocks: list[tuple[Element | None, str]] = []
        self.regions: list[Element] = []

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                self.blocks.append((self.here, text))
            self.pieces = []

    def leave(self, tags: Iterable[str], within: Iterable[str] = ()) -> None:
        """Close the innermost open element of these kinds, and all inside it."""
        at = self.here
        while at is not None and at.tag not in tags:
            if at.tag in within:
                return
            at = at.parent
        if at is not None:
            self.here = at.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.leave(("p",), SECTIONS | {"td", "th", "li", "div", "button"})
            if tag in ENDS:
                self.leave(*ENDS[tag])
        if tag in VOID:
            self.pieces.append(" " if tag == "br" else "")
            return
        element = Element(tag, dict(attrs), self.here)
        if element.region is element:
            self.regions.append(element)
        self.here = element

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # only void elements close themselves

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.pieces.append(" ")
        elif tag in BLOCKS:
            self.end_block()
            self.leave((tag,))
        elif tag in NO_TEXT:
            self.leave((tag,))
        else:  # an inline element ends no block
            at = self.here
            while at is not None and at.tag != tag and at.tag not in BLOCKS:
                at = at.parent
            if at is not None and at.tag == tag:
                self.here = at.parent

    def handle_data(self, data: str) -> None:
        if self.here is None or not self.here.barred:
            self.pieces.append(data)


def main_blocks(html: str | None) -> tuple[bool, list[tuple[int, str, str]]]:
    """Whether the page has an article, and (node, tag, text) of the blocks that its markup leaves."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    regions = [e for e in reader.regions if e.tag == "article"] or reader.regions
    clear = {id(e) for e in regions if e.doubtful is None}
    forgiven = set() if clear else {id(e.doubtful) for e in regions}

    def wanted(at: Element | None) -> bool:
        if at is None:
            return not regions
        if at.doubtful is not None and id(at.doubtful) not in forgiven:
            return False
        return not regions or any(id(e) in inside for e in _regions(at))

    inside = clear or {id(e) for e in regions}
    return bool(regions), [(e.node if e else 0, e.tag if e else "", text) for e, text in reader.blocks if wanted(e)]


def _regions(at: Element) -> Iterator[Element]:
    """The articles and main elements around an element."""
    region = at.region
    while region is not None:
        yield region
        region = region.parent.region if region.parent else None


def extract(html: str | None, unimportant: frozenset[int] = frozenset()) -> str:
    """The main text of a page, without the unimportant nodes of its site."""
    has_article, blocks = main_blocks(html)
    left = [text for node, _, text in blocks if node not in unimportant]
    lost = sum(len(text) for _, _, text in blocks) - sum(map(len, left))
    if not left or (has_article and lost > sum(map(len, left))):
        left = [text for _, _, text in blocks]
    return " ".join(left)


def node_variants(html: str | None) -> dict[int, tuple[int, int]]:
    """For every node with text, hashes of its presentation and of its content."""
    nodes: dict[int, tuple[list[str], list[str]]] = {}
    for node, tag, text in main_blocks(html)[1]:
        tags, texts = nodes.setdefault(node, ([], []))
        if tags[-1:] != [tag]:
            tags.append(tag)
        texts.append(text)
    return {n: tuple(xxhash.xxh64_intdigest("\n".join(part)) >> 1 for part in parts) for n, parts in nodes.items()}


def style_tree(pages: DataFrame) -> DataFrame:
    """(site, node, pages, importance) of every node that enough pages of a site have. `pages` has the
    columns site and html. Variants are counted before they meet at their node, so a site with a large
    share of all pages is spread over tasks."""

    def variants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [
                (site, node, kind, variant)
                for site, html in zip(b["site"], b["html"])
                for node, both in node_variants(html).items()
                for kind, variant in enumerate(both)
            ]
            yield pd.DataFrame(rows, columns=["site", "node", "kind", "variant"])

    ship_package(pages.sparkSession)
    seen = pages.filter("site IS NOT NULL").select("site", "html").mapInPandas(
        variants, "site string, node long, kind int, variant long"
    )
    n = F.col("n")
    counted = seen.groupBy("site", "node", "kind", "variant").agg(F.count("*").alias("n"))
    both = counted.groupBy("site", "node", "kind").agg(
        F.sum("n").alias("pages"), F.count("*").alias("variants"), F.sum(n * F.log(n)).alias("n_log_n")
    )
    # sum of -p log p with p = n / pages, to the base of the number of pages
    entropy = 1 - F.col("n_log_n") / F.col("pages") / F.log("pages")
    styles = F.max(F.when(F.col("kind") == 0, F.col("variants")))
    weight = F.pow(F.lit(DAMPING), styles)
    return both.filter(F.col("pages") >= LEAST_PAGES).groupBy("site", "node").agg(
        F.max("pages").alias("pages"),
        ((1 - weight) * F.max(F.when(F.col("kind") == 0, entropy)) + weight * F.max(F.when(F.col("kind") == 1, entropy))).alias(
            "importance"
        ),
    )


def site_of(url: str) -> F.Column:
    """The host of a URL in lower case, NULL without one."""
    host = F.regexp_extract(F.lower(F.col(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(host, F.lit(""))


def extract_pages(pages: DataFrame, html_col: str = "html", url_col: str = "url", text_col: str = "text") -> DataFrame:
    """`pages` with the main text of each, as column `text_col`. The unimportant nodes of all sites are
    written out first, so that Spark knows their size when it joins them to the pages."""
    spark = pages.sparkSession
    site, nodes = unused(pages, "site"), unused(pages, "nodes")
    tree = style_tree(pages.select(site_of(url_col).alias("site"), F.col(html_col).alias("html")))
    low = tree.filter(F.col("importance") < LEAST_IMPORTANCE).groupBy(F.col("site").alias(site)).agg(
        F.collect_set("node").alias(nodes)
    )
    path = new_run_dir(spark, "style_tree")
    low.write.parquet(path)
    low = spark.read.schema(low.schema).parquet(path)

    @F.pandas_udf("string")
    def main_text(html: pd.Series, unimportant: pd.Series) -> pd.Series:
        return pd.Series([extract(h, frozenset(u) if u is not None else frozenset()) for h, u in zip(html, unimportant)], dtype=object)

    joined = pages.withColumn(site, site_of(url_col)).join(low, site, "left")
    return joined.withColumn(text_col, main_text(html_col, nodes)).drop(site, nodes)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored page with its main text and that text's length."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return extract_pages(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
