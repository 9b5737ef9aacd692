"""The main text of web pages, by what a site's pages have in common.

The pages of a host are merged into a site style tree, whose text nodes hold their contents on each page.
Texts that hardly vary within a site have low importance and are its template.  A page loses the branches in
which every text is template, and those that its markup declares to be something else than the article.  A
branch with any text of its own stays, so how a site lays out its elements decides nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.common import append_columns, saved, slices, unused

#: Share of those pages that must have a text before it can be template.
SHARE = 0.5
#: Texts below this importance go.
LEAST_IMPORTANCE = 0.1
#: Pages that share their longest text are versions of one article if it has at least this many words.
PARAGRAPH = 25
#: Over how many keys the pages of a host are spread when they meet its template.
SPREAD = 32
#: Hosts whose template a task remembers.
HOSTS = 1000

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
_NOT_TEXT = frozenset(
    "head script style noscript template svg math iframe object embed audio video canvas map button select textarea"
    " datalist dialog".split()
)
_ASIDE = frozenset("nav aside footer menu".split())
_MAIN = frozenset(("article", "main"))
#: Open elements that the start of another ends.
_ENDED_BY = {
    "head": frozenset("article body div footer h1 header main nav p section".split()),
    "p": frozenset(
        "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main"
        " nav ol p pre section table ul".split()
    ),
    "li": frozenset(("li",)),
    "dt": frozenset(("dt", "dd")),
    "dd": frozenset(("dt", "dd")),
    "tr": frozenset(("tr", "tbody", "tfoot")),
    "td": frozenset(("td", "th", "tr", "tbody", "tfoot")),
    "th": frozenset(("td", "th", "tr", "tbody", "tfoot")),
    "option": frozenset(("option",)),
}
#: Names (class, id or role) of reader comments; nothing inside is the article.
_COMMENTS = frozenset("comment comments commentlist disqus respond replies".split())
#: Names of other parts around the article.
_OTHER = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs complementary consent"
    " contentinfo cookie cookies copyright footer gdpr header login masthead menu modal nav navbar navigation newsletter"
    " notice pager pagination popup promo promoted promotion recommended related search share sharing sidebar signup"
    " skip social sponsor sponsored subscribe subscription teaser toolbar widget".split()
)
#: A header within the article holds its title.
_OTHER_WITHIN = _OTHER - {"header"}
#: Words that a name may have besides: "site-footer" is a footer, but "with-sidebar" is no sidebar.
_BESIDES = frozenset(
    "area articles bar block body bottom box button buttons container div form global google gpt group inner item"
    " items label link links list main message posts primary secondary section site slot text thread title top"
    " trail unit wrap wrapper".split()
)
#: Comments are also named after what they belong to.
_COMMENTED = _BESIDES | {"article", "entry", "post", "reader", "user"}


class _Node:
    __slots__ = ("children", "drop", "firm", "form", "main", "path", "tag", "text")

    def __init__(self, tag: str, path: int, drop: bool, firm: bool, form: bool, main: bool, text: str = "") -> None:
        self.tag, self.path, self.drop, self.firm, self.form = tag, path, drop, firm, form
        self.main, self.text = main, text
        self.children: list[_Node] = []


def _digest(*parts: object) -> int:
    """A signed 64-bit digest, as Spark's long."""
    return xxhash.xxh3_64_intdigest("\x1f".join(map(str, parts)).encode("utf-8", "replace")) - (1 << 63)


def _names(named: str, parts: frozenset[str], besides: frozenset[str]) -> bool:
    """Whether one of the names in ``named`` as a whole is that of one of ``parts``; numbers do not matter."""
    for name in named.split():
        words = {w for w in name.replace("-", " ").replace("_", " ").split() if w.isalpha()}
        if words & parts and words <= parts | besides:
            return True
    return False


class _Tree(HTMLParser):
    """The blocks of a page.  ``drop`` marks what the markup declares not to be the article; an
    article inside is taken out of that again unless it is ``firm``."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Node("", 0, False, False, False, False)
        self.open = [self.root]
        self.words: list[str] = []
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words.clear()
        if text:
            top = self.open[-1]
            top.children.append(_Node("#text", top.path, top.drop, top.firm, top.form, top.main, text))

    def handle_data(self, data: str) -> None:
        self.words.append(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _INLINE and not attrs:
            return
        if tag == "br":
            self.words.append(" ")
            return
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        top = self.open[-1]
        # An article within the article may be a comment on it.
        whole = tag in ("html", "body", "main") or (tag == "article" and not top.main)
        comments = not whole and _names(named, _COMMENTS, _COMMENTED)
        parts = _OTHER_WITHIN if top.main else _OTHER
        other = tag not in ("html", "body", *_MAIN) and _names(named, parts, _BESIDES)
        if tag in _INLINE and not (comments or other):
            return
        self._flush()
        while len(self.open) > 1 and tag in _ENDED_BY.get(self.open[-1].tag, ()):
            self.open.pop()
        if tag in _VOID:
            return
        top = self.open[-1]
        firm = top.firm or comments or tag in _ASIDE or tag in _NOT_TEXT
        begins = tag in _MAIN and not firm
        declared = other or (tag == "header" and not top.main)
        drop = firm or declared or (top.drop and not begins)
        form = tag == "form" or (top.form and not begins)
        node = _Node(tag, _digest(top.path, tag, named), drop, firm, form, top.main or begins)
        top.children.append(node)
        self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self._flush()
                del self.open[i:]
                return
        if tag not in _INLINE:
            self._flush()


def _walk(root: _Node) -> list[_Node]:
    """Nodes that may hold the article, parents first, in page order."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        found.append(node)
        todo.extend(c for c in reversed(node.children) if not c.firm)
    return found


def site_template(pages: DataFrame) -> DataFrame:
    """The texts of low importance of each host: one row (host, nodes) for hosts that have any.

    ``nodes`` holds (node, shown): the path and the digest of a text that is on ``k`` of the ``m`` pages that have its
    path.  Its importance is 1 - log k / log m.  Versions of one article count once, so that no
    number of them makes it template.  Partial sums make a large host as
    cheap as many small ones, and what is kept is as small as its template.
    """

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                rows: list[tuple] = []
                for host, html in zip(part.column("host").to_pylist(), part.column("html").to_pylist(), strict=True):
                    found = [n for n in _walk(_Tree(html or "").root) if n.tag == "#text"]
                    seen = {(n.path, _digest(n.text)) for n in found}
                    texts = [n.text for n in found if not n.drop]
                    longest = max(texts, key=lambda text: (len(text), text), default="")
                    page = _digest(longest) if len(longest.split()) >= PARAGRAPH else _digest(*sorted(seen))
                    rows.extend((host, node, shown, page) for node, shown in seen)
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), names=names)

    names = ["host", "node", "shown", "page"]
    seen = pages.select("host", "html").mapInArrow(nodes, "host string, node bigint, shown bigint, page bigint")
    seen = saved(seen.distinct(), "site-nodes")  # read twice below
    shown = seen.groupBy("host", "node", "shown").agg(F.count("*").alias("k"))
    # A path may have many texts on one page.
    pages_with = seen.select("host", "node", "page").distinct().groupBy("host", "node").agg(F.count("*").alias("m"))
    shown = shown.filter("k > 1").join(pages_with, ["host", "node"])
    low = F.log("k") > (1 - LEAST_IMPORTANCE) * F.log("m")
    template = shown.filter((F.col("k") >= F.col("m") * SHARE) & low)
    return template.groupBy("host").agg(F.collect_list(F.struct("node", "shown")).alias("nodes"))


def main_text(html: str | None, template: set[tuple[int, int]]) -> str:
    """The article of a page: its blocks without those in ``template`` (node, shown), joined by one space."""
    texts = [n for n in _walk(_Tree(html or "").root) if n.tag == "#text" and not n.drop]
    in_form = [n for n in texts if n.form]
    # Some servers put the whole page into a form; one with most of the text and a paragraph is no form to fill in.
    wraps = sum(len(n.text) for n in in_form) * 2 > sum(len(n.text) for n in texts)
    if not (wraps and any(len(n.text.split()) >= PARAGRAPH for n in in_form)):
        texts = [n for n in texts if not n.form]
    has_main = any(n.main for n in texts)
    texts = [n for n in texts if n.main == has_main]
    return " ".join(n.text for n in texts if not template or (n.path, _digest(n.text)) not in template)


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", column: str = "text") -> DataFrame:
    """``pages`` with their main text in ``column``, which is empty where there is none.

    Hosts with a single page and pages without a valid address are judged by their markup alone.  An existing ``column`` is replaced.
    """
    host_key, nodes_key, part_key = unused(pages, "host", "nodes", "part")
    host = F.lower(F.regexp_extract(F.coalesce(pages[url], F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    keyed = pages.withColumn(host_key, host)
    template = site_template(keyed.filter(F.col(host_key) != "").select(F.col(host_key).alias("host"), pages[html].alias("html")))
    # Templates are small, so that each can meet its host's pages in many tasks.
    template = template.select(
        F.col("host").alias(host_key),
        F.col("nodes").alias(nodes_key),
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias(part_key),
    )
    part = F.pmod(F.xxhash64(pages[url], F.octet_length(pages[html])), F.lit(SPREAD)).cast("int")
    joined = keyed.withColumn(part_key, part).join(template, [host_key, part_key], "left")

    def extractor():
        known: dict[str, set] = {}

        def template_of(host: str, nodes: pa.ListScalar) -> set:
            if host not in known:
                if len(known) >= HOSTS:
                    known.clear()
                known[host] = {(n["node"], n["shown"]) for n in nodes.as_py() or ()}
            return known[host]

        def extract(part: pa.RecordBatch) -> list[list]:
            hosts, nodes = part.column(host_key).to_pylist(), part.column(nodes_key)
            raw = part.column(html).to_pylist()
            return [[main_text(h, template_of(*site)) for h, *site in zip(raw, hosts, nodes, strict=True)]]

        return extract

    return append_columns(joined, html, [(column, "string", pa.string())], extractor).drop(host_key, nodes_key, part_key)
