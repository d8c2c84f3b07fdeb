"""Extract the main text of web pages by learning each host's template.

A page's elements form a tree. Its layout is that tree with repeated siblings folded into
one, so all paragraphs of an article are one slot. The layout that most pages of a host
share is aligned with the host's other layouts by simple tree matching: of two trees, the
largest set of pairs of nodes that keeps order and parents. That tells which slots of
different pages are the same. A text that stands in the same slot on most pages of its host
belongs to the template; texts that vary are content.

Templates vary as well: menus and adverts may differ from page to page. So elements that
say what they are, such as nav or a class "sidebar", are left out from the start, and if
a page marks its article, only that counts.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.common import join_small, map_batches, store

#: A text belongs to the template if it stands in its slot on this share of the host's pages that have the slot,
TEMPLATE_SHARE = 0.5
#: and on so many different pages at least.
TEMPLATE_PAGES = 5
#: Repeated siblings may alternate with so many others.
PERIOD = 3

#: Elements that hold no part of the main text.
OUTSIDE = frozenset("head script style noscript template nav footer aside iframe object svg math canvas audio video button select textarea dialog menu".split())
#: Words of a class, id or role that say the same.
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs sidebar "
    "complementary footer contentinfo masthead search cookie cookies consent notice newsletter subscribe share sharing social related "
    "recommended comment comments disqus popup modal toolbar pagination pager widget".split()
)
#: Elements within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that a new one closes, up to the element that keeps them open.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
_WORD = re.compile(r"[a-z]+")


class Page(HTMLParser):
    """Blocks of text of one page, each with its slot in the page's layout.

    ``layout``: label and parent's number of every slot. ``blocks``: slot, text, whether it
    is within an article, and whether all of it is links.
    """

    def __init__(self, html: str):
        super().__init__()
        self.layout: list[tuple[str, int]] = [("", -1)]
        self.children: list[list[int]] = [[]]
        self.blocks: list[tuple[int, str, bool, bool]] = []
        self.text: list[str] = []
        self.links, self.plain = 0, False
        # tag, slot, last child's place among the slot's children, outside the text (1: only by a form), in an article
        self.open: list[list] = [["", 0, -1, 0, False]]
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self):
        if self.text:
            if text := " ".join("".join(self.text).split()):
                top = self.open[-1]
                self.blocks.append((top[1], text, top[4], not self.plain))
            self.text, self.plain = [], False

    def slot(self, label: str) -> int:
        """The slot of the next child: one that such a sibling has, if it is near, or a new one."""
        parent = self.open[-1]
        children, at = self.children[parent[1]], parent[2]
        near = [i for i in (at + 1, *range(at, at - PERIOD, -1), *range(at + 2, at + PERIOD)) if 0 <= i < len(children)]
        found = next((i for i in near if self.layout[children[i]][0] == label), None)
        if found is None:
            found = len(children)
            children.append(len(self.layout))
            self.layout.append((label, parent[1]))
            self.children.append([])
        parent[2] = found
        return children[found]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]):
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            elif tag == "br":
                self.text.append(" ")
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        words = _WORD.findall(names)
        article = tag in ("article", "main") or ("role", "main") in attrs
        told = not article and tag not in ("html", "body") and not OUTSIDE_WORDS.isdisjoint(words)
        hidden = told or any(k == "hidden" for k, _ in attrs)
        if tag in INLINE and not hidden:
            self.links += tag == "a"
            return
        if tag not in INLINE:
            self.end_block()
            closed, kept = CLOSES.get(tag, ({"p"}, {"td", "th", "li", "div", "button", "table"}))
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in kept:
                    break
                if self.open[i][0] in closed:
                    del self.open[i:]
                    break
            if tag == "body":  # ends a head that is still open
                self.open = [x for x in self.open if x[0] != "head"]
        top = self.open[-1]
        outside = 2 if hidden or tag in OUTSIDE or tag == "header" and not top[4] else int(tag == "form")
        outside = max(outside, top[3])
        if article and outside == 1:  # some pages are one form
            outside = 0
        self.open.append([tag, self.slot(" ".join([tag, *words[:2]])), -1, outside, top[4] or article])

    def handle_endtag(self, tag: str):
        if tag == "a" and self.links:
            self.links -= 1
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                if tag not in INLINE:
                    self.end_block()
                del self.open[i:]
                return
            if self.open[i][0] in ("td", "th", "table") and tag not in ("table", "tr", "td", "th", "tbody", "body", "html"):
                return

    def handle_data(self, data: str):
        if not self.open[-1][3]:
            self.text.append(data)
            self.plain = self.plain or not self.links and not data.isspace()


def main_blocks(html: str | None) -> tuple[list[tuple[int, str]], str]:
    """Slots and texts of the blocks that may be main text, and the page's layout as text."""
    page = Page(html or "")
    blocks = [b for b in page.blocks if b[2]] or [b for b in page.blocks if not b[3]]
    return [b[:2] for b in blocks], ";".join(f"{parent} {label}" for label, parent in page.layout)


def _tree(layout: str) -> tuple[list[str], list[int], list[list[int]]]:
    parents, labels = zip(*(x.split(" ", 1) for x in layout.split(";")))
    parents = [int(p) for p in parents]
    children: list[list[int]] = [[] for _ in parents]
    for i, p in enumerate(parents[1:], 1):
        children[p].append(i)
    return list(labels), parents, children


def _depths(parents: list[int]) -> list[int]:
    depths = [0]
    for p in parents[1:]:
        depths.append(depths[p] + 1)
    return depths


def match_trees(a: str, b: str) -> dict[int, int]:
    """Simple tree matching of two layouts: the nodes of ``a`` that have a partner in ``b``."""
    (labels, parents, below), (others, owners, under) = _tree(a), _tree(b)
    depths = _depths(parents)
    by_place: dict[tuple[int, str], list[int]] = {}
    for j, place in enumerate(zip(_depths(owners), others)):
        by_place.setdefault(place, []).append(j)
    size: dict[tuple[int, int], int] = {}

    def table(i: int, j: int) -> list[list[int]]:
        rows = [[0] * (len(under[j]) + 1)]
        for x in below[i]:
            last, row = rows[-1], [0]
            for k, y in enumerate(under[j]):
                row.append(max(row[k], last[k + 1], last[k] + size.get((x, y), 0)))
            rows.append(row)
        return rows

    for i in range(len(labels) - 1, -1, -1):  # children have larger numbers than their parents
        for j in by_place.get((depths[i], labels[i]), []):
            size[i, j] = 1 + table(i, j)[-1][-1]
    found: dict[int, int] = {}
    pairs = [(0, 0)]
    while pairs:
        i, j = pairs.pop()
        found[i] = j
        rows, m, n = table(i, j), len(below[i]), len(under[j])
        while m and n:
            if rows[m][n] == rows[m - 1][n]:
                m -= 1
            elif rows[m][n] == rows[m][n - 1]:
                n -= 1
            else:
                m, n = m - 1, n - 1
                pairs.append((below[i][m], under[j][n]))
    return found


def align(layout: str, reference: str) -> list[int]:
    """A name for every slot of ``layout``, which is the same wherever the slot matches the reference alike.

    A slot without a partner is named by its label and its parent's name.
    """
    partners = match_trees(layout, reference)
    names: list[int] = []
    for i, (label, parent) in enumerate(zip(*_tree(layout)[:2])):
        names.append(partners[i] if i in partners else xxhash.xxh64_intdigest(f"{names[parent]}/{label}") >> 1)
    return names


def learn_templates(pages: DataFrame) -> DataFrame:
    """host, layout and constant: hashes of the texts of this layout's slots that belong to the host's template.

    ``pages``: host, layout (hash), shape (the layout as text) and blocks. Pages with the
    same blocks count once, so that copies of an article don't make it a template.
    """
    shapes = store(pages.groupBy("host", "layout").agg(F.first("shape").alias("shape"), F.count("*").alias("n")), "layouts")
    usual = shapes.groupBy("host").agg(F.max_by("shape", F.struct("n", "layout")).alias("usual"))

    def start():
        return lambda batch: [[align(*pair) for pair in zip(batch.column("shape").to_pylist(), batch.column("usual").to_pylist())]]

    slots = store(map_batches(shapes.join(usual, "host").select("host", "layout", "shape", "usual"), {"names": "array<long>"}, start, ["shape", "usual"]), "slots")
    name, text = F.col("name"), F.col("text")
    distinct = pages.select("host", "layout", F.transform("blocks", lambda b: F.struct(b["slot"].alias("slot"), F.xxhash64(b["text"]).alias("text"))).alias("blocks")).distinct()
    named = join_small(distinct, slots.withColumnsRenamed({"host": "_host", "layout": "_layout"}), (F.col("host") == F.col("_host")) & (F.col("layout") == F.col("_layout")))
    texts = F.transform("blocks", lambda b: F.struct(F.get("names", b["slot"]).alias("name"), b["text"].alias("text")))
    places = F.transform("blocks", lambda b: F.struct(F.get("names", b["slot"]).alias("name"), F.lit(None).cast("long").alias("text")))
    counts = named.select("host", F.explode(F.array_distinct(F.concat(texts, places))).alias("b")).groupBy("host", "b.name", "b.text").count()
    frequent = counts.where(F.col("count") >= TEMPLATE_PAGES)
    whole = F.max(F.when(text.isNull(), F.col("count"))).over(W.partitionBy("host", "name"))
    constant = frequent.withColumn("pages", whole).where(text.isNotNull() & (F.col("count") >= TEMPLATE_SHARE * F.col("pages")))
    own = slots.select("host", "layout", F.posexplode("names").alias("slot", "name")).join(constant, ["host", "name"])
    return own.groupBy("host", "layout").agg(F.collect_set(F.xxhash64("slot", text)).alias("constant"))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Put text, the main text of every page, in place of its html: its blocks in their order, each on a line.

    Character references are decoded and white space within a block is one space. A null
    or empty page, and one that is all template, has an empty text. Pages without a host
    are one host. Repeated rows stay and have the same text. Columns named text are replaced.
    """

    def start():
        def compute(batch):
            found = [main_blocks(h) for h in batch.column(html).to_pylist()]
            return [[[{"slot": s, "text": t} for s, t in blocks] for blocks, _ in found], [shape for _, shape in found]]

        return compute

    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("text", html.lower())]
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    blocks = "array<struct<slot: int, text: string>>"
    read = map_batches(pages.select(F.struct(*kept).alias("_page"), host.alias("host"), F.col(html).alias(html)), {"blocks": blocks, "shape": "string"}, start, [html])
    read = store(read.withColumn("layout", F.xxhash64("shape")), "pages")
    templates = store(learn_templates(read).withColumnsRenamed({"host": "_host", "layout": "_layout"}), "templates")
    joined = join_small(read, templates, (F.col("host") == F.col("_host")) & (F.col("layout") == F.col("_layout")))
    content = F.filter("blocks", lambda b: F.col("constant").isNull() | ~F.array_contains("constant", F.xxhash64(b["slot"], F.xxhash64(b["text"]))))
    return joined.select("_page.*", F.array_join(F.transform(content, lambda b: b["text"]), "\n").alias("text"))


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
