"""Main text of web pages by wrapper induction.

Pages of one host share a layout.  Each page's DOM tree is reduced to its outline: repeated siblings of
one shape count once.  Equal outlines are one layout.  Some pages of each host also serve as patterns, and
other outlines are aligned with the most similar one by simple tree matching, so that rare variants of a
layout are judged together.  Texts that many different articles share at one node belong to the template
and are left out, if they make up most of what stands at that node; nodes that vary are content.  Within
what the markup names as the article, headings and labels stay, since articles of one kind share them.  What
the markup itself calls a menu, header, footer, sidebar, notice, advert, form or comment is never
content, however much it varies.
"""

from __future__ import annotations

import ast
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.session import new_location

#: Different articles that must share a node's text before it counts as template.
ARTICLES = 5
#: The same as a share of all articles that have the node.
SHARE = 0.01
#: Pages of a host that serve as patterns, at most.
PATTERNS = 8
#: What is known of all hosts is broadcast up to this many bytes, and joined by host beyond.
BROADCAST_BYTES = 32 << 20

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = frozenset("head script style noscript template svg math iframe object canvas audio video form button select "
                    "textarea nav footer aside dialog menu".split())
BLOCKS = frozenset("html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table caption "
                   "thead tbody tfoot tr td th figure figcaption header hgroup address details summary hr center".split())
#: These name what follows them.
LABELS = frozenset("h1 h2 h3 h4 h5 h6 dt th caption summary".split())
#: An opening tag ends an open element of the second kind, unless one of the third stands between.
ENDS = ({tag: (frozenset("p"), frozenset("table td th button".split())) for tag in BLOCKS - set("html body td th tr tbody thead tfoot caption".split())}
        | {"li": (frozenset("li"), frozenset("ul ol".split())), "tr": (frozenset("tr td th".split()), frozenset("table"  .split())),
           "td": (frozenset("td th".split()), frozenset("table tr".split())), "th": (frozenset("td th".split()), frozenset("table tr".split())),
           "dt": (frozenset("dt dd".split()), frozenset("dl".split())), "dd": (frozenset("dt dd".split()), frozenset("dl".split()))})
_WORDS = (r"(?:ads?|adverts?|advertisement|adsense|banner|sponsor(?:ed)?|promo(?:tion)?|cookies?|consent|gdpr|"
          r"notice|notification|alert|popup|modal|overlay|newsletter|subscribe|signup|sidebar|side-bar|menu|navbar|nav|"
          r"navigation|breadcrumbs?|pagination|pager|toolbar|masthead|footer|header|copyright|comments?|disqus|replies|"
          r"respond|share|sharing|social|related|recommended|complementary|contentinfo|search)")
#: Whole names in class, id or role that mark what is not the article: such words only, like "cookie-notice".
ASIDE = re.compile(rf"(?:^|\s)(?:site[_-])?{_WORDS}(?:[_-]{_WORDS})*(?:$|\s)", re.I)
#: Names of an article that is a reader's comment.
COMMENT = re.compile(r"(?:^|\s)comment(?:-body)?(?:$|\s)", re.I)


class Node:
    __slots__ = ("tag", "label", "children", "skipped", "article", "aside", "holds")

    def __init__(self, tag: str, label: str, skipped: bool, article: bool, aside: bool = False):
        self.tag, self.label, self.skipped, self.article = tag, label, skipped, article
        self.aside, self.holds = aside, False  # named as not the article; is or holds an article or headline
        self.children: list[Node | str] = []


class TreeBuilder(HTMLParser):
    """Builds the tree of a page; missing and misplaced end tags are put up with."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Node("#root", "", False, False)]

    def handle_starttag(self, tag, attrs):
        ends, barrier = ENDS.get(tag, ((), ()))
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in ends:
                del self.open[at:]
                break
            if self.open[at].tag in barrier:
                break
        marks = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        above = self.open[-1]
        named = " ".join(marks.get(k, "") for k in ("class", "id", "role"))
        inside = (tag in ("article", "main") or marks.get("role") == "main") and not (tag == "article" and COMMENT.search(named))
        skipped = above.skipped or tag in SKIPPED or "hidden" in marks or tag == "header" and not above.article
        node = Node(tag, f"{tag}.{marks.get('class', '')}" if marks.get("class") else tag, skipped, inside or above.article,
                    tag not in ("html", "body") and bool(ASIDE.search(named) or tag == "article" and not inside))
        if not skipped and (inside or tag == "h1"):
            node.holds = True
            for holder in reversed(self.open):
                if holder.holds:
                    break
                holder.holds = True
        above.children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "math"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str) -> Node:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    root = builder.open[0]
    # a name counts only now that all below the element is known
    todo = [root]
    while todo:
        here = todo.pop()
        here.skipped = here.skipped or here.aside and not here.holds
        for c in here.children:
            if isinstance(c, Node):
                c.skipped = c.skipped or here.skipped
                todo.append(c)
    return root


def outline(node: Node) -> tuple:
    """(label, children) of the block elements; siblings of one shape in a row count once.

    Walks without recursion, since trees may be very deep.
    """
    result: dict[int, tuple] = {}
    stack = [(node, False)]
    while stack:
        here, done = stack.pop()
        if not done:
            stack.append((here, True))
            stack += [(c, False) for c in here.children if isinstance(c, Node) and not c.skipped and c.tag in BLOCKS]
            continue
        shapes: list[tuple] = []
        for c in here.children:
            if id(c) in result and (not shapes or shapes[-1] != result[id(c)]):
                shapes.append(result[id(c)])
        result[id(here)] = (here.label, tuple(shapes)) if len(shapes) < 200 else (here.label, ())
    return result[id(node)]


def _deep(shape: tuple, left: int = 60) -> tuple:
    """The shape down to a depth that recursion can handle."""
    return (shape[0], tuple(_deep(c, left - 1) for c in shape[1]) if left else ())


def match_trees(a: tuple, b: tuple) -> tuple[int, dict[int, int]]:
    """Simple tree matching: the most nodes that two trees share in order, and which ones (in preorder)."""
    if a[0] != b[0]:
        return 0, {}
    places = lambda tree: [1 + sum(map(_size, tree[1][:k])) for k in range(len(tree[1]))]
    rows, columns = len(a[1]), len(b[1])
    pairs = [[match_trees(x, y) for y in b[1]] for x in a[1]]
    best = [[0] * (columns + 1) for _ in range(rows + 1)]
    for i in range(rows):
        for j in range(columns):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + pairs[i][j][0])
    matched, i, j, of_a, of_b = {0: 0}, rows, columns, places(a), places(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            matched |= {of_a[i] + x: of_b[j] + y for x, y in pairs[i][j][1].items()}
    return 1 + best[rows][columns], matched


@lru_cache(maxsize=20_000)
def _size(tree: tuple) -> int:
    return 1 + sum(map(_size, tree[1]))


@lru_cache(maxsize=5_000)
def _closest(page: str, patterns: tuple[str, ...]) -> tuple[str, dict[int, int]]:
    """The pattern most similar to a page of another outline, and its nodes by nodes of the page."""
    tree, best = ast.literal_eval(page), (0.0, "", {})
    for pattern in patterns:
        other = ast.literal_eval(pattern)
        size, nodes = match_trees(tree, other)
        best = max(best, (size / (_size(tree) + _size(other)), pattern, nodes), key=lambda x: x[:2])
    return best[1:]


def _number(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _marks(blocks: list[tuple[int, str]], nodes: dict[int, int] | None) -> dict[int, tuple[int, int]]:
    """By node of the page: the node it is in a layout, and a digest of all text that the page has there."""
    texts = defaultdict(list)
    for node, text in blocks:
        if node >= 0 and (nodes is None or node in nodes):
            texts[node].append(text)
    place = lambda node: node if nodes is None else nodes[node]
    return {node: (place(node), _number("\n".join([str(place(node)), *found]))) for node, found in texts.items()}


def text_blocks(root: Node) -> list[tuple[int, str]]:
    """The texts of the block elements in page order, each with its node in the outline.

    White space in a block becomes one space.  If the page names its article, only that counts.  Node -1
    marks what is never taken for template: the article's headings and labels, and what stands below a
    block that the outline cuts short.
    """
    out, parts, now = [], [], [0, False]

    def flush():
        if text := " ".join("".join(parts).split()):
            out.append((now[0], now[1], text))
        parts.clear()

    # in step with outline(): a sibling of the same shape as the one before shares its node
    shapes: dict[int, tuple] = {}
    sizes: dict[int, int] = {}
    short: set[int] = set()
    order, stack = [], [root]
    while stack:
        here = stack.pop()
        order.append(here)
        stack += [c for c in here.children if isinstance(c, Node) and not c.skipped and c.tag in BLOCKS]
    for here in reversed(order):
        own, size, last = [], 1, None
        for c in here.children:
            if id(c) in shapes and shapes[id(c)] != last:
                last = shapes[id(c)]
                own.append(last)
                size += sizes[id(c)]
        cut = len(own) >= 200
        if cut:
            short.add(id(here))
        shapes[id(here)], sizes[id(here)] = (here.label, () if cut else tuple(own)), 1 if cut else size

    todo: list = [(root, 0)]
    while todo:
        here, place = todo.pop()
        if here is None:
            flush()
            now[:] = place
            continue
        if isinstance(here, str):
            parts.append(here)
            continue
        if here.skipped:
            if here.tag in BLOCKS or here.tag in SKIPPED:
                flush()
            continue
        if here.tag == "br":
            parts.append(" ")
            continue
        block = here.tag in BLOCKS
        if block:
            flush()
            if here.article and here.tag in LABELS:
                place = -1
            before, now[:] = list(now), [place, here.article]
            todo.append((None, before))
        next_place, last, size = place + 1, None, 0
        below = []
        for c in here.children:
            if isinstance(c, Node) and id(c) in shapes and (block or here is root):
                if shapes[id(c)] != last:
                    next_place += size
                    last, size = shapes[id(c)], sizes[id(c)]
                below.append((c, -1 if place < 0 or id(here) in short else next_place))
            else:
                below.append((c, place))
        todo += reversed(below)
    flush()
    named = any(article for _, article, _ in out)
    return [(node, text) for node, article, text in out if article or not named]


BLOCK = "struct<text:string,own:long,near:long>"
PAGE = f"page_id long, url string, own long, near long, blocks array<{BLOCK}>, nodes array<struct<layout:long,node:int,mark:long>>"


def _page(html: str, host: str | None, patterns: list[str] | None) -> dict:
    """The texts of a page, and what it has at each node of its own layout and of the most similar pattern."""
    root = parse(html)
    blocks = text_blocks(root)
    if host is None or all(node < 0 for node, _ in blocks):
        return {"own": None, "near": None, "nodes": [], "blocks": [{"text": text} for _, text in blocks]}
    shape = repr(_deep(outline(root)))
    own = near = _number(f"{host} {shape}")
    marks, others = _marks(blocks, None), {}
    if patterns and shape not in patterns:
        pattern, nodes = _closest(shape, tuple(patterns))
        near, others = _number(f"{host} {pattern}"), _marks(blocks, nodes)
    mark = lambda found, node: found[node][1] if node in found else None
    return {"own": own, "near": near,
            "nodes": [{"layout": layout, "node": node, "mark": digest}
                      for layout, found in ((own, marks), (near, others)) for node, digest in found.values()],
            "blocks": [{"text": text, "own": mark(marks, node), "near": mark(others, node)} for node, text in blocks]}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = pa.struct([("text", pa.string()), ("own", pa.int64()), ("near", pa.int64())])
    node = pa.struct([("layout", pa.int64()), ("node", pa.int32()), ("mark", pa.int64())])
    kinds = {"own": pa.int64(), "near": pa.int64(), "blocks": pa.list_(block), "nodes": pa.list_(node)}
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            pages = [_page(html or "", host, patterns) for html, host, patterns in
                     zip(*(part.column(c).to_pylist() for c in ("html", "host", "patterns")), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), *(pa.array([p[c] for p in pages], kind) for c, kind in kinds.items())],
                names=["page_id", "url", *kinds])


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes = [repr(_deep(outline(parse(html or "")))) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(shapes, pa.string())], names=["host", "pattern"])


def _by_host(table: DataFrame) -> DataFrame:
    """A stored table of hosts to join pages with, so that pages need not move while it is small."""
    table = table.checkpoint(eager=True)
    size = table.agg(F.sum(F.length(F.to_json(F.struct(*table.columns))))).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text), one row per page: its main text, block by block, joined by line feeds.

    Needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Character references are decoded.
    A page without main text, or with NULL for ``html``, gets an empty text.  Pages without a host
    in their ``url`` are read by their own markup alone.
    """
    spark = pages.sparkSession
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    digest = F.xxhash64("html")
    chosen = _by_host(pages.where("host IS NOT NULL").groupBy("host", F.pmod(digest, F.lit(PATTERNS)).alias("part"))
                      .agg(F.min(digest).alias("digest"), F.count(F.lit(1)).alias("pages"))
                      .groupBy("host").agg(F.sum("pages").alias("pages"), F.collect_list("digest").alias("digests"))
                      .where(F.col("pages") >= ARTICLES).select("host", F.explode("digests").alias("digest")))
    patterns = (pages.withColumn("digest", digest).join(chosen, ["host", "digest"]).dropDuplicates(["host", "digest"])
                .select("host", "html").mapInArrow(_outlines, "host string, pattern string")
                .groupBy("host").agg(F.sort_array(F.collect_set("pattern")).alias("patterns")))
    root = new_location(spark, "page_blocks")
    pages.join(_by_host(patterns), "host", "left").mapInArrow(_read, PAGE).write.parquet(f"{root}/blocks")
    read = spark.read.schema(PAGE).parquet(f"{root}/blocks")

    # equal articles count once; a node may hold several blocks of a page, which count as one text
    shared = (read.select(F.xxhash64("blocks.text").alias("article"), F.explode("nodes").alias("at"))
              .select("at.*", "article").distinct()
              .groupBy("layout", "node", "mark").agg(F.count(F.lit(1)).alias("articles")))
    many = F.when(F.col("articles") >= ARTICLES, F.struct("articles", "mark"))
    common = F.filter("common", lambda c: c["articles"] >= SHARE * F.col("articles"))
    template = (shared.groupBy("layout", "node").agg(F.collect_list(many).alias("common"), F.sum("articles").alias("articles"))
                .withColumn("common", common)
                .where(2 * F.aggregate("common", F.lit(0).cast("long"), lambda n, c: n + c["articles"]) >= F.col("articles"))
                .groupBy("layout").agg(F.flatten(F.collect_list("common.mark")).alias("template")))
    template = _by_host(template)
    named = lambda layout: template.select(F.col("layout").alias(layout), F.col("template").alias(f"{layout}_template"))
    inside = lambda b, layout: F.coalesce(F.array_contains(f"{layout}_template", b[layout]), F.lit(False))
    kept = F.filter("blocks", lambda b: ~inside(b, "own") & ~inside(b, "near"))
    return read.join(named("own"), "own", "left").join(named("near"), "near", "left").select(
        "page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))
