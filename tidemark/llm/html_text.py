"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered where they
stand in links. An element that holds the article has many dense children, so
the element with the largest sum of its children's densities is taken as the
main part, and widened to the whole article around it. The least density on its
path up to the body is the threshold at which other parts of the page count as
content too.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.common import map_rows
from tidemark.sources.tables import read_table

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Never part of an article's text.
UNREAD = frozenset(
    "aside audio button canvas dialog footer head iframe math menu nav noscript object script select style "
    "svg template textarea title video".split()
)
#: Class, id or role names that mark furniture of a page.
FURNITURE = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies "
    "disqus footer menu nav navbar navigation newsletter notice notices pagination popup promo related replies "
    "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that a furniture name may have besides, as in "share-buttons"; any other word gives it another meaning.
PLAIN = frozenset(
    "area articles bar block body bottom box button buttons consent container content footer form global header icons "
    "inner items left level links list main media message overlay page posts primary right secondary section site "
    "stories top wrap wrapper".split()
)
#: Furniture that is often longer than the article.
REPLIES = frozenset("comment comments disqus replies respond".split())
#: What a page's head can hold; anything else ends a head without end tag.
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TAG_START = re.compile("<[A-Za-z/!?]")
TAG_NAME = re.compile(r"[A-Za-z][^\s/>]*")
#: Tags that stand around an article, not in it, or begin another one.
FRAME = frozenset("article footer header main menu nav".split())
#: An opening tag ends an open element of these, as in HTML written without end tags.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Implied ends do not reach beyond these.
SCOPES = frozenset("article aside body div footer header html main nav ol section table ul".split())


class _Page(HTMLParser):
    """Elements in page order with parent, own characters and whether they are read."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parent, self.read, self.link, self.chars = ["html"], [0], [True], [False], [0]
        self.named: dict[int, bool] = {}  # elements named as furniture, and whether as readers' comments
        self.open = [0]
        self.article = 0  # open article and main elements
        self.comments = self.quotes = True  # whether those that open may still end
        self.pieces: list[tuple[int, str]] = []  # element and text; "" is a break between blocks

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers aren't needed

    # The next three methods keep the time for broken markup in proportion to its length.

    def parse_html_declaration(self, i: int) -> int:
        """Skip a document type or whatever else begins like one."""
        return self.rawdata.find(">", i) + 1 or -1

    def parse_comment(self, i: int, report: bool = True) -> int:
        """Skip a comment. One without end stops where a tag would."""
        if self.comments:
            if end := self.rawdata.find("-->", i + 2) + 1:
                return end + 2
            self.comments = False  # none of those that follow has an end, either
        return self.parse_html_declaration(i)

    def parse_starttag(self, i: int) -> int:
        """Read a tag. After one whose quotes never end, tags stop at the next ``>`` and have no attributes."""
        if self.quotes:
            end = super().parse_starttag(i)
            if end >= 0:
                return end
            self.quotes = False
        tag = TAG_NAME.match(self.rawdata, i + 1)[0].lower()
        self.handle_starttag(tag, [])
        if tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)
        return self.rawdata.find(">", i) + 1 or -1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.tags[self.open[-1]] == "head" and tag not in HEAD_PARTS:
            self._pop_to(len(self.open) - 1)
        if tag == "br":
            self.pieces.append((self.open[-1], " "))
        if tag in VOID:
            if tag == "hr":
                self.pieces.append((self.open[-1], ""))
            return
        if tag in BLOCKS:
            self._end_implied({"p"} | CLOSES.get(tag, set()))
        top = self.open[-1]
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.parent.append(top)
        self.link.append(self.link[top] or tag == "a")
        self.read.append(self.read[top] and tag not in UNREAD and (tag != "header" or self.article > 0))
        if attrs and self.read[-1] and tag not in ("html", "body", "article", "main"):
            self._note_name(tag, attrs)
        if tag == "form":  # some stand around the whole page
            self.named.setdefault(len(self.tags) - 1, False)
        self.chars.append(0)
        self.article += tag in ("article", "main")
        if tag in BLOCKS:
            self.pieces.append((top, ""))

    def _note_name(self, tag: str, attrs: list) -> None:
        """Whole names count, and the id of a heading is made of its text."""
        for key, value in attrs:
            if value and (key in ("class", "role") or key == "id" and tag not in HEADINGS):
                for name in value.lower().split():
                    words = set(re.split(r"[-_]+", name.strip("-_")))
                    if words & FURNITURE and words <= FURNITURE | PLAIN:
                        self.named[len(self.tags) - 1] = bool(words & REPLIES) or self.named.get(len(self.tags) - 1, False)

    def leave_out_named(self) -> None:
        """Stop reading elements named as furniture, unless they hold the article.

        The article is the article or main element with the most text of its own,
        or the whole page if there is none. What is around it stays, and so does a
        part with most of its text. Comments must be nearly all of the text, as in
        a discussion.
        """
        if not self.named:
            return
        n = len(self.tags)
        home, own, total = [0] * n, [0] * n, list(self.chars)
        replies, inner = [False] * n, [False] * n  # in comments; in a named part of its article
        for i in range(1, n):
            up = self.parent[i]
            replies[i] = replies[up] or self.named.get(i, False)
            if self.tags[i] in ("article", "main"):
                home[i] = i
            else:
                home[i], inner[i] = home[up], inner[up] or i in self.named
            if not inner[i] and not replies[i]:
                own[home[i]] += self.chars[i]
        for i in range(n - 1, 0, -1):
            total[self.parent[i]] += total[i]
        article = max((i for i in range(1, n) if home[i] == i and own[i]), key=own.__getitem__, default=0)
        around, node = set(), article
        while node:
            node = self.parent[node]
            around.add(node)
        within = [not article] * n
        for i in range(1, n):
            up = self.parent[i]
            within[i] = within[up] or i == article
            if i in self.named and i not in around:
                self.read[i] = within[i] and total[i] > total[article] * (0.9 if self.named[i] else 0.5)
            self.read[i] = self.read[i] and self.read[up]
            if not self.read[i]:
                self.chars[i] = 0

    def _end_implied(self, tags: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                self._pop_to(depth)
                return
            if tag in SCOPES:
                return

    def _pop_to(self, depth: int) -> None:
        for node in self.open[depth:]:
            self.article -= self.tags[node] in ("article", "main")
        del self.open[depth:]

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            at = self.tags[self.open[depth]]
            if at == tag:
                self._pop_to(depth)
                break
            if at in SCOPES and tag not in SCOPES:
                break
        if tag in BLOCKS:
            self.pieces.append((self.open[-1], ""))

    def handle_data(self, data: str) -> None:
        node = self.open[-1]
        if self.read[node]:
            self.pieces.append((node, data))
            self.chars[node] += len("".join(data.split()))


def _densities(page: _Page) -> tuple[list[float], list[float], list[bool]]:
    """Of each element: its density, the sum of its children's densities, and whether it is a list of links."""
    n = len(page.tags)
    chars = list(page.chars)
    tags = [int(r) for r in page.read]
    link_chars = [c if a else 0 for c, a in zip(chars, page.link)]
    link_tags = [int(r and t == "a") for r, t in zip(page.read, page.tags)]
    for i in range(n - 1, 0, -1):
        up = page.parent[i]
        for of in (chars, tags, link_chars, link_tags):
            of[up] += of[i]
    linked = link_chars[0] / max(1, chars[0])
    density = [0.0] * n
    for i in range(n):
        if chars[i]:
            c, links = chars[i], max(1, link_chars[i])
            base = math.log(c / max(1, c - link_chars[i]) * links + linked * c + math.e)
            plain = math.log(max(1.0, c / links * max(1, tags[i]) / max(1, link_tags[i])) + 1)
            density[i] = c / max(1, tags[i]) * plain / math.log(base)
    sums = [0.0] * n
    for i in range(1, n):
        if page.tags[i] in BLOCKS:  # bold words or links inside a paragraph don't make it a main part
            sums[page.parent[i]] += density[i]
    lists = [t in BLOCKS and a > 2 and 2 * c > of for t, a, c, of in zip(page.tags, link_tags, link_chars, chars)]
    return density, sums, lists


def _whole(page: _Page, node: int, articles: list[int], lists: list[bool]) -> int:
    """The element that holds all of the article of which ``node`` is a part.

    This is the outermost article around it, or else the main element. It grows
    as long as that adds no frame of the page and no list of links: an article up
    to the main element, a part that is in neither up to the whole page.
    """
    above = [node]
    while above[-1]:
        above.append(page.parent[above[-1]])
    mains = [i for i in above if page.tags[i] == "main"]
    node = articles[node] or (mains[-1] if mains else node)
    top = mains[-1] if mains else node if articles[node] else 0
    own = [int(t in FRAME or a) for t, a in zip(page.tags, lists)]
    frames = list(own)
    for i in range(len(own) - 1, 0, -1):
        frames[page.parent[i]] += frames[i]
    while node > top and frames[page.parent[node]] - own[page.parent[node]] == frames[node]:
        node = page.parent[node]
    return node


def _content(page: _Page) -> list[bool]:
    """Whether each element belongs to the main text."""
    density, sums, lists = _densities(page)
    n = len(sums)
    best = list(range(n))  # of each subtree, the element with the largest sum
    for i in range(n - 1, 0, -1):
        up = page.parent[i]
        if sums[best[i]] > sums[best[up]]:
            best[up] = best[i]
    articles = [0] * n  # the outermost article around each element
    for i in range(1, n):
        articles[i] = articles[page.parent[i]] or (i if page.tags[i] == "article" else 0)
    main = best[0]
    threshold, node = density[main], main
    while node:
        node = page.parent[node]
        threshold = min(threshold, density[node])
    kept = [False] * n
    kept[_whole(page, main, articles, lists)] = True
    for i in range(1, n):  # parents come before their children
        kept[i] = kept[i] or kept[page.parent[i]]
        if not kept[i] and density[i] >= threshold > 0 and page.read[i]:
            kept[articles[best[i]] or best[i]] = True
    for i in range(1, n):
        kept[i] = kept[i] or kept[page.parent[i]]
    return kept


def main_text(html: str) -> str:
    """The article of a page as plain text, one line a block; "" if there is none.

    Menus, headers, footers, side parts, notices, adverts, forms, scripts and
    reader comments are left out. Character references are decoded and white
    space inside a block becomes one space. The whole page is read; time and
    memory are in proportion to its length.
    """
    page = _Page()
    end = html.rfind(">") + 1
    if unended := TAG_START.search(html, end):  # a tag that the page breaks off in isn't text
        html = html[: unended.start()]
    page.feed(html)
    page.close()
    page.leave_out_named()
    kept = _content(page)
    blocks: list[list[str]] = [[]]
    for node, text in page.pieces:
        if not text:
            blocks.append([])
        elif kept[node] and page.read[node]:
            blocks[-1].append(text)
    lines = (" ".join("".join(b).split()) for b in blocks if b)
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of every page with its ``text`` and length ``n_chars``.

    A null or empty page gives "" and 0. Repeated rows stay repeated; other
    columns are left out, so their names cannot clash.
    """
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    columns = [*keep, html_col]

    def rows(batch) -> dict:
        texts = [main_text(h) if h else "" for h in batch.column(html_col).to_pylist()]
        return {c: batch.column(c) for c in keep} | {"text": texts, "n_chars": [len(t) for t in texts]}

    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "text string", "n_chars long"])
    return map_rows(pages.select(*dict.fromkeys(columns)), rows, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_text(read_table(spark, tables_dir, "pages"))
