"""Main text of web pages by wrapper induction.

Pages of one host share a template. Each page's element tree is aligned with that
of a reference page of its host: text that is equal on both sides belongs to the
template, varying text fills a slot. Summed over all pages of the host, the slots show which element holds the content; unless that is
an article as such, text that most pages repeat there is template too. The wrapper (the element's path and the
template's texts) then extracts every page of the host.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnlens.plans.joins import broadcast_if_small
from returnlens.plans.workspace import materialise, run_folder

# Total size of the reference pages up to which they are sent to every task.
MAX_BROADCAST_CHARACTERS = 32 << 20
MAX_BROADCAST_HOSTS = 100_000
# An element with at least this share of a host's varying text shows where the content is.
CONTENT_SHARE = 0.8
# Text counts as template if so many pages, and this share of them, repeat it around different content.
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.8

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s",
           "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_SECTIONS = {"article", "main", "section", "div", "td", "body"}
_CHROME = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "object", *_RAW}
_CHROME_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|menu|nav|navbar|navigation|breadcrumbs?|comments?|disqus|cookies?|consent|"
    r"notices?|newsletter|subscribe|share|sharing|social|related|popup|modal|footer|contentinfo|complementary|search)(?:$|[\s_-])", re.I)
# Of these names, those that also tell parts of an article apart; on a heading or paragraph there, no name does.
_ARTICLE_CHROME_NAME = re.compile(_CHROME_NAME.pattern.replace("|banner", "").replace("|social", "").replace("|search", ""), re.I)
_WORDING = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "figcaption", "li", "td", "th", "dt", "dd"}
# Names of articles that stand beside the page's own.
_OTHER_ARTICLE = re.compile(r"comment|related|promo|sponsor|teaser", re.I)
# Elements that an opening tag ends if they are open.
_ENDS = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
_ENDS_PARAGRAPH = {"p", "div", "article", "section", "main", "aside", "header", "footer", "nav", "ul", "ol", "dl", "table", "form", "pre", "blockquote",
                   "h1", "h2", "h3", "h4", "h5", "h6", "hr", "figure", "address"}


# Elements nested deeper than this many characters of their path share the path of the last one.
LONGEST_PATH = 2_000
# Children that are compared together with all on the other side.
ROWS_AT_ONCE = 64


class Node:
    """An element (``text`` is None) or a text. ``chrome`` elements are no content; ``named`` ones may turn out to be some.

    ``build`` names the element's tree of tags, ``whole`` its texts as well; ``size`` is its number of nodes.
    """

    __slots__ = ("tag", "path", "chrome", "named", "children", "text", "fixed", "build", "whole", "size")

    def __init__(self, tag: str, path: str, chrome: bool = False, text: str | None = None, named: bool = False):
        self.tag, self.path, self.chrome, self.text, self.named = tag, path, chrome, text, named
        self.children: list[Node] = []
        self.fixed = False


# The part of a path down to its outermost article or main element.
_WHOLE_ARTICLE = r"^(.*?>(?:article|main)(?:\.[^>]*)?)(?:>|$)"


def _in_article(node: Node) -> bool:
    return ">article" in node.path or ">main" in node.path


def _below(page: Node) -> Iterator[tuple[Node, tuple[Node, ...]]]:
    """All nodes outside elements that are no content by their tag, each with the elements around it that are none by name."""
    todo: list[tuple[Node, tuple[Node, ...]]] = [(page, ())]
    while todo:
        node, above = todo.pop()
        if node.chrome and not node.named:
            continue
        yield node, above
        inside = (*above, node) if node.chrome else above
        todo += [(child, inside) for child in node.children]


def _open_around_article(page: Node) -> bool:
    """Make content of the elements around the page's article, whatever their names; false if it has no article or main element."""
    found: dict[str, list[tuple[Node, ...]]] = {"article": [], "main": []}
    for node, above in _below(page):
        if node.tag in found and not _OTHER_ARTICLE.search(node.path.rpartition(">")[2]):
            found[node.tag].append(above)
    around = found["article"] or found["main"]
    for above in around:
        if len(above) == min(map(len, around)):
            for node in above:
                node.chrome = False
    return bool(around)


def _dominant(page: Node) -> set[str]:
    """Paths of elements that are no content by name but hold most of the varying text (of all text, if none varies)."""
    total, sizes = [0, 0], (Counter(), Counter())
    for node, above in _below(page):
        if node.text is not None:
            total[node.fixed] += len(node.text)
            for element in above:
                sizes[node.fixed][element.path] += len(node.text)
    kind = not total[False]
    return {path for path, size in sizes[kind].items() if 2 * size > total[kind]}


def _open_paths(page: Node, paths: Iterable[str]) -> None:
    for node, _ in _below(page) if paths else ():
        if node.path in paths:
            node.chrome = False


def parse(html: str) -> Node:
    """The tree of a page; unclosed and stray tags are tolerated, scripts and the like keep no text."""
    root = Node("", "")
    stack, at = [root], 0
    while True:
        match = _TAG.search(html, at)
        text = html[at:match.start() if match else len(html)]
        if text.strip():
            top = stack[-1]
            top.children.append(Node("#", top.path, text=unescape(text)))
        elif text and stack[-1].children:
            stack[-1].children.append(Node("#", stack[-1].path, text=" "))
        if not match:
            return root
        at = match.end()
        closes, name, rest = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if closes:
            if any(node.tag == name for node in stack[1:]):
                while stack.pop().tag != name:
                    pass
            continue
        ends = _ENDS.get(name, set()) | ({"p"} if name in _ENDS_PARAGRAPH else set())
        if ends:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ends:
                    del stack[depth:]
                    break
                if stack[depth].tag in _SECTIONS or stack[depth].tag in {"ul", "ol", "table"}:
                    break
        named = " ".join(a or b or c for a, b, c in _CLASS.findall(rest)) if rest else ""
        top = stack[-1]
        chrome = name in _CHROME or (name == "header" and not _in_article(top))
        names = _ARTICLE_CHROME_NAME if _in_article(top) else _CHROME_NAME
        by_name = not chrome and bool(named) and name not in ("body", "html", "article", "main") and bool(names.search(named))
        by_name &= not (name in _WORDING and _in_article(top))
        path = f"{top.path}>{name}" + (f".{re.sub(r'[0-9>]+', '', named)}" if named else "") if len(top.path) < LONGEST_PATH else top.path
        # Some sites put the whole page into a form.
        node = Node(name, path, chrome or by_name, named=by_name or name == "form")
        top.children.append(node)
        if name in _RAW:
            end = re.compile(rf"</{re.escape(name)}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in _VOID and not rest.endswith("/"):
            stack.append(node)


def _name_trees(page: Node) -> None:
    """Set ``build``, ``whole`` and ``size`` of all nodes, children first."""
    order = [page]
    for node in order:
        order += node.children
    for node in reversed(order):
        node.build = hash((node.tag, *(c.build for c in node.children)))
        node.whole = hash((node.tag, node.text, *(c.whole for c in node.children)))
        node.size = 1 + sum(c.size for c in node.children)


def _best_sums(xs: np.ndarray, ys: np.ndarray, above: np.ndarray) -> Iterator[np.ndarray]:
    """For each of the children ``xs``, the best sums of pairs with the first 0, 1, 2 ... of ``ys``, given those before it.

    A pair counts the nodes that can match, again if the builds are equal and again if the texts are.
    """
    for start in range(0, len(xs), ROWS_AT_ONCE):
        tag, build, whole, size = xs[start:start + ROWS_AT_ONCE].T[:, :, None]
        alike = (tag == ys[:, 0]) * np.minimum(size, ys[:, 3]) + size * ((build == ys[:, 1]) + (whole == ys[:, 2]).astype(int))
        sums = np.zeros((len(alike), len(ys) + 1), np.int64)
        for row, best in zip(alike, sums):
            row += above[:-1]
            np.maximum.accumulate(np.maximum(row, above[1:], out=row), out=best[1:])
            above = best
        yield from sums


def _paired(xs: list[Node], ys: list[Node]) -> list[tuple[Node, Node]]:
    """The pairs of children, in order on both sides, that are most alike in all.

    Of a long table of best sums only some rows are kept. Those between them are made
    again on the way back, so memory grows much slower than the table.
    """
    a, b = (np.array([(hash(n.tag), n.build, n.whole, n.size) for n in nodes], np.int64) for nodes in (xs, ys))
    step = max(ROWS_AT_ONCE, isqrt(len(xs)))
    starts, kept = range(0, len(xs), step), [np.zeros(len(ys) + 1, np.int64)]
    for start in starts[:-1]:
        for row in _best_sums(a[start:start + step], b, kept[-1]):
            pass
        kept.append(row)
    pairs, j = [], len(ys)
    for start in reversed(starts):
        rows = [kept.pop()]
        rows += _best_sums(a[start:start + step], b, rows[0])
        for i in range(len(rows) - 1, 0, -1):
            # A child that raises the sum is paired where the sum is first reached.
            if rows[i][j] > rows[i - 1][j]:
                j = int(rows[i].searchsorted(rows[i][j])) - 1
                pairs.append((xs[start + i - 1], ys[j]))
    return pairs


def match_trees(a: Node, b: Node) -> None:
    """Align two trees from the top and mark the texts of ``a`` that are equal in ``b`` as ``fixed``.

    Equal subtrees at both ends of two lists of children are matched at once, those
    between them by :func:`_paired`, however many there are. Nothing is recursive, so
    pages may be nested to any depth.
    """
    for page in (a, b):
        # A reference page is named only once.
        if not hasattr(page, "whole"):
            _name_trees(page)
    pairs = [(a, b)]
    while pairs:
        x, y = pairs.pop()
        if x.whole == y.whole:
            equal = [x]
            for node in equal:
                node.fixed = node.text is not None
                equal += node.children
            continue
        xs, ys = x.children, y.children
        low, high = 0, min(len(xs), len(ys))
        while low < high and xs[low].whole == ys[low].whole:
            low += 1
        end = 0
        while end < high - low and xs[-1 - end].whole == ys[-1 - end].whole:
            end += 1
        pairs += zip(xs[:low], ys[:low])
        pairs += zip(xs[len(xs) - end:], ys[len(ys) - end:])
        xs, ys = xs[low:len(xs) - end], ys[low:len(ys) - end]
        if len(xs) == len(ys) == 1:
            pairs += [(xs[0], ys[0])] if xs[0].tag == ys[0].tag else []
        elif xs and ys:
            pairs += _paired(xs, ys)


def _clean(text: str) -> str:
    return " ".join(text.split())


def _mark(text: str) -> int:
    return zlib.crc32(_clean(text).encode())


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host: varying characters of each section path and its number, pages that repeat each template text,
    and pages without an article on which an element dominates that is no content by name."""
    for batch in batches:
        found: Counter = Counter()
        references: dict[str, Node] = {}
        for host, html, reference in zip(*(c.to_pylist() for c in batch.columns)):
            if host not in references:
                references[host] = parse(reference)
            page = parse(html)
            match_trees(page, references[host])
            if not _open_around_article(page):
                dominant = _dominant(page)
                _open_paths(page, dominant)
                found[host, "plain", ""] += 1
                for path in dominant:
                    found[host, "dominant", path] += 1
            varying = fixed = 0
            repeated, todo = set(), [(page, ())]
            sections: Counter = Counter()
            while todo:
                node, above = todo.pop()
                if node.chrome:
                    continue
                if node.text is None:
                    if node.tag in _SECTIONS and node.path not in above[-1:]:
                        above = (*above, node.path)
                        found[host, "sections", node.path] += 1
                    todo += [(child, above) for child in node.children]
                elif node.fixed:
                    fixed += len(node.text)
                    repeated.add(_mark(node.text))
                else:
                    varying += len(node.text)
                    for path in above:
                        sections[path] += len(node.text)
            for path, size in sections.items():
                found[host, "varying", path] += size
            if varying > fixed:
                found[host, "pages", ""] += 1
                for mark in repeated:
                    found[host, "repeated", str(mark)] += 1
        rows = list(found)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([r[i] for r in rows], pa.string()) for i in range(3)), pa.array(list(found.values()), pa.int64())],
            ["host", "kind", "name", "n"])


def induce_wrappers(pages: DataFrame, folder: str) -> DataFrame:
    """``host, content, template, opened``, from all pages ``host, page_id, html``.

    These are the content element's path, the marks of the template's texts and the
    paths of elements that are content although their names speak against it.
    """
    first = materialise(pages.groupBy("host").agg(F.min("page_id").alias("page_id")), f"{folder}/first-pages")
    references = materialise(
        # Without a shuffle, as one by host would send a large host's pages to one task.
        pages.join(broadcast_if_small(first, MAX_BROADCAST_HOSTS), ["host", "page_id"]).groupBy("host").agg(F.max("html").alias("reference")), f"{folder}/references")
    if (references.agg(F.sum(F.length("reference"))).first()[0] or 0) <= MAX_BROADCAST_CHARACTERS:
        references = F.broadcast(references)
    counts = pages.join(references, "host").select("host", "html", "reference").mapInArrow(
        _compare, "host string, kind string, name string, n bigint").groupBy("host", "kind", "name").agg(F.sum("n").alias("n"))
    counts = materialise(counts, f"{folder}/slots")
    host = Window.partitionBy("host")
    depth = F.struct(F.size(F.split("name", ">")).alias("depth"), "name")
    # An article is taken as a whole; elsewhere the content is the deepest element that leaves no varying text out.
    whole = F.rlike("name", F.lit(r">(article|main)(\.[^>]*)?$")) & F.startswith(F.concat("densest", F.lit(">")), F.concat("name", F.lit(">")))
    sections = (
        counts.where("kind IN ('sections', 'varying')").groupBy("host", "name")
        .agg(F.max(F.when(F.col("kind") == "sections", F.col("n"))).alias("times"), F.max(F.when(F.col("kind") == "varying", F.col("n"))).alias("size"))
        .withColumn("most", F.max("size").over(host))
        .withColumn("body", F.max(F.when(F.col("name").rlike("body[^>]*$"), F.col("times"))).over(host))
        .where(F.col("times") <= F.coalesce("body", "times"))
        .withColumn("densest", F.max(F.when(F.col("size") >= CONTENT_SHARE * F.col("most"), depth)).over(host)["name"])
        .withColumn("article", F.regexp_extract("densest", _WHOLE_ARTICLE, 1))
        .withColumn("article_size", F.max(F.when(F.col("name") == F.col("article"), F.col("size"))).over(host))
        .where(F.when(F.col("article") == "", F.col("size") >= F.col("most")).otherwise(whole & (F.col("size") >= F.col("article_size"))))
        .groupBy("host").agg(F.max(depth)["name"].alias("content"))
    )
    compared = counts.where("kind = 'pages'").select("host", F.col("n").alias("compared"))
    template = (
        counts.where("kind = 'repeated'").join(compared, "host")
        .where((F.col("n") >= TEMPLATE_PAGES) & (F.col("n") >= TEMPLATE_SHARE * F.col("compared")))
        .groupBy("host").agg(F.collect_set(F.col("name").cast("bigint")).alias("template"))
    )
    plain = counts.where("kind = 'plain'").select("host", F.col("n").alias("plain"))
    opened = (
        counts.where("kind = 'dominant'").join(plain, "host").where(2 * F.col("n") > F.col("plain"))
        .groupBy("host").agg(F.collect_set("name").alias("opened"))
    )
    return sections.join(template, "host", "left").join(opened, "host", "full")


def extract(html: str, content: str | None = None, template: Iterable[int] = (), opened: Iterable[str] = ()) -> str:
    """The main text of one page: that of the element at path ``content``, else of its article, main or body element."""
    page, template = parse(html), set(template)
    if not _open_around_article(page):
        _open_paths(page, set(opened))
    order, todo = [], [page]
    while todo:
        node = todo.pop()
        order.append(node)
        todo += [c for c in reversed(node.children) if not c.chrome and c.text is None]
    roots: list[Node] = []
    for wanted in ((lambda n: n.path == content), (lambda n: n.tag == "article"), (lambda n: n.tag == "main"), (lambda n: n is page)):
        roots = [n for n in order if wanted(n)]
        if roots:
            break
    blocks = [""]
    done: set[int] = set()
    for root in roots:
        # An article is content as a whole; only a plain element may mix in texts of the template.
        known = set() if _in_article(root) else template
        todo = [root]
        while todo:
            node = todo.pop()
            if node is None:
                blocks.append("")
            elif node.text is not None:
                if not known or not node.text.strip() or _mark(node.text) not in known:
                    blocks[-1] += node.text
            elif not node.chrome and id(node) not in done:
                done.add(id(node))
                edge = [] if node.tag in _INLINE else [None]
                todo += [*edge, *reversed(node.children), *edge]
    return " ".join(filter(None, map(_clean, blocks)))


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [extract(html or "", content, template or (), opened or ()) for html, content, template, opened in zip(*(c.to_pylist() for c in batch.columns[2:]))]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page row.

    ``text`` is the article without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, markup and comments: character references decoded,
    white space inside a block made one space, blocks joined by one space. Null and
    empty pages have an empty text. Pages without a host in their url form a group
    of their own. A host with a single page, or only copies of one, has no slots;
    its article, main or body element is taken. Other columns are ignored.
    """
    folder = run_folder(pages.sparkSession, "page-text")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    hosted = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    wrappers = materialise(induce_wrappers(hosted.select("host", "page_id", "html"), folder), f"{folder}/wrappers")
    if wrappers.count() <= MAX_BROADCAST_HOSTS:
        wrappers = F.broadcast(wrappers)
    kind = pages.schema["page_id"].dataType.simpleString()
    return hosted.join(wrappers, "host", "left").select("page_id", "url", "html", "content", "template", "opened").mapInArrow(
        _extract, f"page_id {kind}, url string, text string, n_chars bigint")
