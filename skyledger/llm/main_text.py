"""The main text of web pages, found by a probabilistic model over the tree of elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.labelled_pages import labelled_pages
from skyledger.sources.tables import read_table

ROLES = ("wrapper", "content", "boilerplate")
CONTENT = 1
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style noscript template title svg iframe object select textarea".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# What can stand in a head; any other element, or text, ends an open head.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
TABLE_PARTS = {"caption", "colgroup", "thead", "tbody", "tfoot", "tr", "td", "th", "p"}
# An opening tag ends an open element of these, as in HTML's rules for omitted end tags.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
          "colgroup": {"caption", "colgroup", "p"}, "thead": TABLE_PARTS, "tbody": TABLE_PARTS, "tfoot": TABLE_PARTS,
          "tr": {"caption", "colgroup", "tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
          "option": {"option"}, "optgroup": {"option", "optgroup"}, "rt": {"rt", "rp"}, "rp": {"rt", "rp"}}
LONG_TEXT = 80
# What a feature counts in a role that the labelled pages never show it in.
UNSEEN_COUNT = 0.01
REMEMBERED_FEATURES = 100_000


@dataclass
class Node:
    parent: int
    tag: str
    names: list[str]
    role: int | None
    chars: int = 0


class PageTree(HTMLParser):
    """A page's elements in page order, and its lines as (element, text) parts."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, "#page", [], None)]
        self.open = [0]
        self.lines: list[list[tuple[int, str]]] = [[]]
        self.unseen = 0
        self.feed(page)
        self.close()

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.unseen and tag not in IN_HEAD:
            self._end_head(anywhere=tag == "body")
        if tag not in INLINE:
            self.lines.append([])
            ended = CLOSES.get(tag, {"p"})
            for depth in range(len(self.open) - 1, 0, -1):
                open_tag = self.nodes[self.open[depth]].tag
                if open_tag in ended:
                    self._end(depth)
                elif open_tag not in INLINE:
                    break
        elif tag == "br":
            self.lines[-1].append((self.open[-1], " "))
        if tag in VOID:
            return
        values = {name: value or "" for name, value in attributes}
        names = re.findall("[a-z]+", f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}".lower())
        role = ROLES.index(values["data-role"]) if values.get("data-role") in ROLES else None
        self.nodes.append(Node(self.open[-1], tag, names, role))
        self.open.append(len(self.nodes) - 1)
        self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.lines.append([])
        for depth in range(len(self.open) - 1, 0, -1):
            open_tag = self.nodes[self.open[depth]].tag
            if open_tag == tag:
                self._end(depth)
                break
            if tag in INLINE and open_tag not in INLINE:
                break

    def _end(self, depth: int) -> None:
        self.unseen -= sum(self.nodes[i].tag in UNSEEN for i in self.open[depth:])
        del self.open[depth:]

    def _end_head(self, anywhere: bool = False) -> None:
        """End a head that is the innermost open element, or one that is open anywhere."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.nodes[self.open[depth]].tag == "head":
                self._end(depth)
            elif not anywhere:
                break

    def handle_data(self, data: str) -> None:
        if self.unseen and data.strip():
            self._end_head()
        if not self.unseen:
            self.nodes[self.open[-1]].chars += len(data.strip())
            self.lines[-1].append((self.open[-1], data))

    def features(self) -> Iterator[tuple[str, ...]]:
        for node in self.nodes:
            amount = "text none" if not node.chars else "text short" if node.chars < LONG_TEXT else "text long"
            yield "<" + node.tag, amount, *node.names


class ContentModel:
    """Roles of elements as a Markov tree: a parent's role bears on its children's.

    An element's tag, names and text speak for its own role.  All parameters are
    smoothed frequencies in labelled pages.
    """

    def __init__(self, pages: Iterator[str]):
        seen, links, total = [Counter() for _ in ROLES], [[1e-3] * len(ROLES) for _ in ROLES], [1.0] * len(ROLES)
        for page in pages:
            tree, roles = PageTree(page), []
            bare = all(node.role is None for node in tree.nodes)
            for node, features in zip(tree.nodes, tree.features()):
                above = roles[node.parent] if node.parent >= 0 else int(bare)
                role = above if node.role is None else node.role
                roles.append(role)
                seen[role].update(set(features))
                total[role] += 1
                if node.parent >= 0:
                    links[above][role] += 1
        self.links = [[n / sum(row) for n in row] for row in links]
        self.beliefs: dict[tuple[str, ...], list[float]] = {}
        known = set().union(*seen)
        self.evidence = {name: [(seen[r][name] + UNSEEN_COUNT) / total[r] for r in range(len(ROLES))] for name in known}

    def belief(self, features: tuple[str, ...]) -> list[float]:
        """What an element's features alone say about its role."""
        if features not in self.beliefs:
            if len(self.beliefs) >= REMEMBERED_FEATURES:
                self.beliefs.clear()
            belief = [1.0] * len(ROLES)
            for name in set(features) & self.evidence.keys():
                belief = [b * w for b, w in zip(belief, self.evidence[name])]
            self.beliefs[features] = _scaled(belief)
        return self.beliefs[features]

    def content(self, tree: PageTree) -> list[float]:
        """Each element's probability of being content, by sum-product messages up and down the tree."""
        nodes, links = tree.nodes, self.links
        own = [self.belief(features) for features in tree.features()]
        up: list[list[float]] = [[]] * len(nodes)
        wrapper, inner, outer = links
        for i in range(len(nodes) - 1, 0, -1):
            a, b, c = own[i]
            message = up[i] = _scaled([wrapper[0] * a + wrapper[1] * b + wrapper[2] * c,
                                       inner[0] * a + inner[1] * b + inner[2] * c,
                                       outer[0] * a + outer[1] * b + outer[2] * c])
            parent = nodes[i].parent
            x, y, z = own[parent]
            own[parent] = _scaled([x * message[0], y * message[1], z * message[2]])
        for i in range(1, len(nodes)):
            above, message, (x, y, z) = own[nodes[i].parent], up[i], own[i]
            a, b, c = above[0] / message[0], above[1] / message[1], above[2] / message[2]
            own[i] = _scaled([x * (a * wrapper[0] + b * inner[0] + c * outer[0]),
                              y * (a * wrapper[1] + b * inner[1] + c * outer[1]),
                              z * (a * wrapper[2] + b * inner[2] + c * outer[2])])
        return [belief[CONTENT] / sum(belief) for belief in own]


def _scaled(belief: list[float]) -> list[float]:
    most = max(belief)
    return [b / most + 1e-100 for b in belief]


@lru_cache(maxsize=1)
def trained_model() -> ContentModel:
    return ContentModel(labelled_pages())


def main_text(page: str, model: ContentModel) -> str:
    """The page's content blocks in page order, one to a line."""
    tree = PageTree(page)
    content = [p >= 0.5 for p in model.content(tree)]
    lines = (" ".join("".join(text for node, text in line if content[node]).split()) for line in tree.lines)
    return "\n".join(line for line in lines if line)


def _extract(model: ContentModel) -> Callable:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", model) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])
    return extract


def extract_main_text(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """The main text of each page: page_id, url, text, n_chars (code points).

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and
    styles are left out.  Character references are decoded, white space inside a block
    becomes one space, and blocks are joined by a line feed.

    Elements form a tree in which each parent-child pair is tied by how often the two
    roles occur together.  Messages up and down the tree give every element's
    probability of being content.

    A null or empty page, and one without content, gives an empty text.  Broken markup
    is read as far as it goes.  Repeated rows give repeated results; extra columns are
    ignored.
    """
    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
            .mapInArrow(_extract(model or trained_model()), "page_id long, url string, text string, n_chars long"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return extract_main_text(read_table(spark, root, "pages"))
