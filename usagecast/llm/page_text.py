"""Main text of web pages by wrapper induction.

Pages of one host that are built alike share a template. One page of each
template is the reference; every other page is aligned with it by simple tree
matching. Nodes that say the same on most pages belong to the template, and
slots whose text varies hold content. The result is a small wrapper per
template, the path of the element that holds the varying prose and the
constant texts, which is then applied to each page in one pass.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagecast.llm import texts as tx
from usagecast.llm.storage import Workspace

#: Pages other than the reference that a template needs, and the share of them that must repeat a text.
LEAST_PAGES, REPEATED = 2, 0.5

#: Elements that never hold article text.
SKIPPED = frozenset("head script style noscript template iframe svg canvas nav footer aside form button select "
                    "option textarea menu dialog object video audio".split())
#: Elements that start and end a block of text; others are part of the line.
BLOCKS = frozenset("html body main article section header div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody "
                   "tfoot tr td th caption blockquote pre figure figcaption address details summary hr center".split())
#: Levels that appear in an element's path; deeper elements share that of the last.
NAMED_LEVELS = 50
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An element opening here ends an open one of these, as browsers do.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: Names of boilerplate in class, id or role: each part is one of these words, and one says what it is.
MARKS = frozenset("ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice notices comment "
                  "comments sidebar menu nav navbar navigation breadcrumb breadcrumbs footer share social related newsletter subscribe "
                  "subscription popup modal login signup toolbar complementary contentinfo".split())
WITH_MARKS = frozenset("site page main top bottom left right box bar block container wrapper slot list links link posts section form "
                       "area inner outer global".split())


def _is_boilerplate(names: str) -> bool:
    parts = (re.split("[-_]+", name) for name in names.lower().split())
    return any(MARKS.intersection(p) and MARKS.union(WITH_MARKS).issuperset(p) for p in parts)


class Node:
    """A block element: its path, its own lines of text and its children in page order."""

    __slots__ = ("name", "path", "items", "skipped", "inline", "links")

    def __init__(self, name: str, path: str, skipped: bool):
        self.name, self.path, self.skipped = name, path, skipped
        self.inline = name not in BLOCKS and name not in SKIPPED
        self.items: list[Node | str] = []
        self.links = 0

    def children(self) -> list[Node]:
        return [x for x in self.items if isinstance(x, Node)]

    def text(self) -> str:
        return " ".join(" ".join(x for x in self.items if isinstance(x, str)).split())


class _Builder(HTMLParser):
    """Builds the tree of block elements and tolerates missing end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("", "", False)
        self.open = [self.root]
        self.line: list[str] = []
        self.in_link = False

    def _flush(self) -> None:
        if self.line:
            self.open[-1].items.append("".join(self.line))
            self.line = []

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.line.append(" ")
        elif tag == "a":
            self.in_link = True
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        skipped = tag in SKIPPED or tag not in ("html", "body", "main", "article") and _is_boilerplate(marks)
        if tag not in BLOCKS and not skipped or tag in VOID and tag not in BLOCKS:
            return
        self._flush()
        ends = CLOSES.get(tag, set()) | {"p"} if tag in BLOCKS or tag in SKIPPED else ()
        while len(self.open) > 1 and self.open[-1].name in ends:
            self.open.pop()
        if tag in VOID:
            self.open[-1].items.append(Node(tag, "", False))
            return
        label = tag + "." + marks.split()[0] if marks.strip() else tag
        above = self.open[-1]
        path = f"{above.path}/{label}" if len(self.open) <= NAMED_LEVELS else above.path
        node = Node(tag, path, above.skipped or skipped)
        above.items.append(node)
        self.open.append(node)

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        if tag not in BLOCKS and all(node.name != tag for node in self.open[1:]):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].name == tag:
                self._flush()
                del self.open[depth:]
                return

    def parse_marked_section(self, i, report=1):
        """Skip `<![name[ ... ]]>`, whatever its name."""
        end = re.compile(r"\]\s*\]\s*>").search(self.rawdata, i) or re.compile(">").search(self.rawdata, i)
        return end.end() if end else len(self.rawdata)

    def handle_data(self, data):
        if self.open[-1].skipped:
            return
        self.line.append(data)
        if self.in_link:
            self.open[-1].links += len(data)


def parse(html: str) -> Node:
    """The tree of a page; broken markup never fails."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    builder._flush()
    return builder.root


def _aligned(left: list[Node], right: list[Node]) -> list[tuple[Node, Node]]:
    """The longest order-preserving match of two lists of siblings.

    Of a path with more siblings on one page, the first and the last ones are
    matched, so that further paragraphs in the middle do no harm.
    """
    places: dict[str, tuple[list[int], list[int]]] = {}
    for side, nodes in enumerate((left, right)):
        for k, node in enumerate(nodes):
            places.setdefault(node.path, ([], []))[side].append(k)
    pairs = []
    for a, b in places.values():
        size = min(len(a), len(b))
        head = size - size // 2
        pairs += [*zip(a[:head], b[:head]), *zip(a[len(a) - size + head:], b[len(b) - size + head:])]
    pairs.sort()
    # Longest increasing run of places on the right.
    ends: list[int] = []
    last, before = [], [-1] * len(pairs)
    for k, (_, place) in enumerate(pairs):
        at = bisect_left(ends, place)
        before[k] = last[at - 1] if at else -1
        ends[at:at + 1], last[at:at + 1] = [place], [k]
    found, k = [], last[-1] if last else -1
    while k >= 0:
        found.append((left[pairs[k][0]], right[pairs[k][1]]))
        k = before[k]
    return found


def match_trees(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Simple tree matching: nodes that take the same place in two trees.

    Roots match when their paths are equal; then their children are aligned
    in order, and so on level by level.
    """
    found, waiting = [], [(a, b)] if a.path == b.path else []
    while waiting:
        x, y = waiting.pop()
        found.append((x, y))
        waiting.extend(_aligned(x.children(), y.children()))
    return found


def _prose(root: Node, constant: frozenset[str] = frozenset()) -> Counter:
    """Characters of varying text outside links below each element, by path."""
    total, order = Counter(), [(root, None)]
    for node, _ in order:
        order.extend((child, node) for child in node.children())
    size = {}
    for node, above in reversed(order):
        text = node.text()
        own = 0 if node.skipped or text in constant else max(len(text) - 2 * node.links, 0)
        size[id(node)] = size.get(id(node), 0) + own
        total[node.path] += size[id(node)]
        size[id(above)] = size.get(id(above), 0) + size[id(node)]
    return total


def _content_path(weight: Counter) -> str:
    """The deepest element that still holds nearly all varying prose and its headline.

    For an article or main element, half of the prose is enough.
    """
    below: dict[str, list[str]] = {}
    for path in weight:
        if path:
            below.setdefault(path.rpartition("/")[0], []).append(path)
    path = ""
    while True:
        inner = below.get(path, [])
        share = lambda p: weight[p] / (0.5 if re.search(r"/(article|main)[^/]*$", p) else 0.8)
        best = max(inner, key=share, default="")
        if not best or share(best) < weight[path] or not weight[path] or re.search(r"/(p|li|h\d|td|blockquote|pre)[^/]*$", best) or (
                any(re.search(r"/h[1-3][^/]*$", p) and weight[p] for p in inner)):
            return path
        path = best


class Induction:
    """What the pages of one template have in common with its reference page."""

    def __init__(self, reference: str):
        self.tree, self.pages = parse(reference), 0
        self.repeated: Counter = Counter()
        self.weight: Counter = Counter()

    def add(self, html: str) -> None:
        """Align a page. Near copies of the reference page say nothing about the template."""
        page = parse(html)
        same = {a.text() for a, b in match_trees(self.tree, page) if a.text() == b.text() and not a.skipped} - {""}
        varying = _prose(page, frozenset(same))
        if 10 * varying[""] <= _prose(page)[""]:
            return
        self.pages += 1
        self.repeated.update(same)
        self.weight.update(varying)


def template_wrappers(pages: DataFrame, references: DataFrame, work: Workspace) -> DataFrame:
    """One row per template: its content path and constant texts, from all its pages.

    Tasks send one small row per template and text, which are added up.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Induction] = {}
        for part, _ in tx.slices(batches, "html"):
            for key, html, reference in zip(*(part.column(c).to_pylist() for c in ("template", "html", "reference"))):
                if key not in found:
                    if len(found) == OPEN_TEMPLATES:
                        yield from _counts(found)
                        found = {}
                    found[key] = Induction(reference)
                found[key].add(html or "")
        yield from _counts(found)

    counts = pages.join(references, "template").select("template", "html", "reference").mapInArrow(
        run, "template long, kind string, name string, n long").groupBy("template", "kind", "name").agg(F.sum("n").alias("n"))
    counts = work.store(counts, "counts")  # read twice below
    total = counts.where("kind = 'pages'").select("template", F.col("n").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    kept = counts.join(total, "template").where((F.col("kind") == "path") | (F.col("kind") == "text") & (F.col("n") >= REPEATED * F.col("pages")))
    return kept.groupBy("template").agg(
        F.collect_list(F.when(F.col("kind") == "text", F.col("name"))).alias("constant"),
        F.map_from_entries(F.collect_list(F.when(F.col("kind") == "path", F.struct("name", "n")))).alias("weight"))


#: Templates that a task keeps at once before it sends their counts.
OPEN_TEMPLATES = 200


def _counts(found: dict[int, Induction]) -> Iterator[pa.RecordBatch]:
    for key, seen in found.items():
        rows = [("pages", "", seen.pages), *(("text", t, n) for t, n in seen.repeated.items()),
                *(("path", p, n) for p, n in seen.weight.items() if n)]
        kind, name, n = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array([key] * len(rows)), pa.array(kind), pa.array(name), pa.array(n, pa.int64())],
                                         names=["template", "kind", "name", "n"])


def extract(html: str, path: str, constant: frozenset[str]) -> str:
    """Blocks of the content element, one per line; a page that lacks it is judged alone."""
    root = parse(html)
    blocks = _blocks(root, path, constant)
    return "\n".join(blocks or _blocks(root, _content_path(_prose(root)), frozenset()))


def _blocks(root: Node, path: str, constant: frozenset[str]) -> list[str]:
    """Texts below the elements at `path`, in page order, without the constant ones."""
    blocks, line = [], []
    waiting: list[tuple[Node | str | None, bool]] = [(root, False)]

    def end_line(inside: bool) -> None:
        text = " ".join("".join(line).split())
        if inside and text and text not in constant:
            blocks.append(text)
        line.clear()

    while waiting:
        item, inside = waiting.pop()
        if isinstance(item, str):
            line.append(item)
        elif item is None:
            end_line(inside)
        elif not item.skipped:
            # A block ends the line before it, in the element around it, and its own last line.
            within = inside or item.path == path
            waiting.append((None, within))
            for part in reversed(item.items):
                if isinstance(part, Node) and part.inline:
                    continue
                waiting.append((part, within))
                if isinstance(part, Node):
                    waiting.append((None, within))
    return blocks


def _host() -> Column:
    return F.coalesce(F.lower(F.regexp_extract(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def _template() -> Column:
    """Pages of a host whose larger elements have the same classes, numbers aside, are built alike."""
    names = F.regexp_extract_all(F.lower("html"), F.lit(
        r"<(?:div|section|main|header|aside|nav|footer|article)\b[^<>]*?\bclass\s*=\s*[\"']?([\w-]+)"), 1)
    return F.xxhash64(_host(), F.array_sort(F.array_distinct(F.transform(names, lambda n: F.regexp_replace(n, "[0-9]+", "")))))


def main_texts(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, text) with each page's article text.

    A null or empty page, or one without prose, has an empty text. Pages
    without a usable URL count as one host. A template with fewer than
    LEAST_PAGES other pages has no wrapper, and its pages are judged alone.
    Repeated rows stay; other columns are ignored.
    """
    work = Workspace(pages.sparkSession)
    rows = pages.select("page_id", "url", "html").withColumn("template", _template())
    chosen = rows.where("html is not null").groupBy("template").agg(F.min_by("html", F.struct(F.xxhash64("page_id"), F.length("html"))).alias("reference"))
    wrappers = work.store(template_wrappers(rows, work.store(chosen, "references"), work), "wrappers")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths: dict[int, tuple[str, frozenset[str]]] = {}
        for part, _ in tx.slices(batches, "html"):
            texts = []
            for html, key, weight, constant in zip(*(part.column(c).to_pylist() for c in ("html", "template", "weight", "constant"))):
                if key not in paths:
                    if len(paths) == OPEN_TEMPLATES:
                        paths.clear()
                    paths[key] = _content_path(Counter(dict(weight or ()))), frozenset(constant or ())
                texts.append(extract(html or "", *paths[key]))
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return rows.join(wrappers, "template", "left").select("page_id", "url", "html", "template", "weight", "constant").mapInArrow(
        run, "page_id long, url string, text string")


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its length in code points."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return main_texts(pages).withColumn("n_chars", F.char_length("text").cast("long"))
