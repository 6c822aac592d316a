"""Extract the main text of web pages with a graphical model of the page's tree.

Every block of a page, such as a paragraph, a menu or a column, is a node that either is
content or not. What a block is and says (its tag, its class names, how much of its text is
in links) speaks for one or the other, and so does the block around it. Messages pass up
the tree and down again, which gives the exact probability that each block is content,
with all of the page taken into account. Both kinds of evidence are learned from labelled
pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<skip>script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</(?P=skip)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
#: White space, as the language of web pages and Unicode have it.
_SPACE = re.compile(r"\s+")

#: Tags that stand within a line of text; all others begin a block. A line break counts as white space.
_INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: A new one of these ends an open one.
_ENDS_ITSELF = {"p", "li", "dt", "dd", "option", "tr", "td", "th"}
#: An open paragraph or cell also ends with the next block, but not beyond these.
_HOLDS = set("html body div article section main aside nav header footer form table ul ol dl blockquote figure".split())


class Block:
    """A node of the page's tree with the text that is directly in it, in pieces between other blocks."""

    __slots__ = ("tag", "names", "parent", "length", "linked", "pieces", "label")

    def __init__(self, tag: str, names: tuple[str, ...], parent: int, label: bool | None = None):
        self.tag, self.names, self.parent, self.label = tag, names, parent, label
        self.length = self.linked = 0
        self.pieces: list[int] = []


@lru_cache(10_000)
def _names(rest: str) -> tuple[str, ...]:
    return tuple(w for found in _NAMES.findall(rest) for w in _WORD.findall("".join(found).lower()))


def parse(page: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """The blocks of a page, parents first, and its texts in page order with their block."""
    blocks = [Block("html", (), -1)]
    open_ = [0]
    texts: list[tuple[int, str]] = []
    current: list[str] = []
    links = 0

    def close_text() -> None:
        if current:
            text = _SPACE.sub(" ", html.unescape("".join(current))).strip()
            if text:
                block = blocks[open_[-1]]
                block.length += len(text)
                block.pieces.append(len(texts))
                texts.append((open_[-1], text))
            current.clear()

    for token in _TOKEN.finditer(page):
        text = token["text"]
        if text is not None:
            current.append(text)
            if links:
                blocks[open_[-1]].linked += len(text)
            continue
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _INLINE:
            if tag == "a":
                links = 0 if token["end"] else 1
            elif tag == "br":
                current.append(" ")
            continue
        close_text()
        links = 0
        if token["end"]:
            for depth in range(len(open_) - 1, 0, -1):
                if blocks[open_[depth]].tag == tag:
                    del open_[depth:]
                    break
            continue
        if tag in ("html", "body", "head"):
            continue
        for depth in range(len(open_) - 1, 0, -1):
            other = blocks[open_[depth]].tag
            if other == tag and tag in _ENDS_ITSELF or other == "p":
                del open_[depth:]
                break
            if other in _HOLDS:
                break
        if tag not in _EMPTY:
            rest = token["rest"]
            label = None if "data-content" not in rest else 'data-content="1"' in rest
            blocks.append(Block(tag, _names(rest), open_[-1], label))
            open_.append(len(blocks) - 1)
    close_text()
    return blocks, texts


def _evidence(block: Block) -> Iterator[str]:
    yield f"tag {block.tag}"
    for name in block.names:
        yield f"name {name}"
    if block.length:
        yield f"linked {min(4, 4 * block.linked // block.length)}"


class PageModel:
    """Weights of the evidence for content, and how strongly a block follows its parent."""

    def __init__(self, weights: dict[str, float], follow: tuple[tuple[float, float], tuple[float, float]]):
        self.weights, self.follow = weights, follow

    def content(self, blocks: list[Block]) -> list[float]:
        """The probability of each block to be content, by one pass up the tree and one down."""
        (f00, f01), (f10, f11) = self.follow
        own = []
        for block in blocks:
            score = sum(self.weights.get(e, 0.0) for e in _evidence(block))
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, score))))
            own.append((1 - p, p))
        # up[k]: what block k and all below it say about its parent.
        below, up = list(own), [(1.0, 1.0)] * len(blocks)
        for k in range(len(blocks) - 1, 0, -1):
            no, yes = below[k]
            to_no, to_yes = f00 * no + f01 * yes, f10 * no + f11 * yes
            total = to_no + to_yes
            up[k] = (to_no / total, to_yes / total)
            no, yes = below[blocks[k].parent]
            no, yes = no * up[k][0], yes * up[k][1]
            total = no + yes
            below[blocks[k].parent] = (no / total, yes / total)
        both = [below[0]] + [(0.0, 0.0)] * (len(blocks) - 1)
        for k in range(1, len(blocks)):
            # What the parent knows without this block.
            no, yes = both[blocks[k].parent]
            no, yes = no / max(up[k][0], 1e-300), yes / max(up[k][1], 1e-300)
            down_no, down_yes = f00 * no + f10 * yes, f01 * no + f11 * yes
            no, yes = below[k][0] * down_no, below[k][1] * down_yes
            total = no + yes
            both[k] = (no / total, yes / total)
        return [yes for _, yes in both]

    def text(self, page: str) -> str:
        """The page's content, a line for each block of text."""
        blocks, texts = parse(page)
        probability = self.content(blocks)
        return "\n".join(text for k, text in texts if probability[k] > 0.5)


def learn(pages: list[str], passes: int = 60, rate: float = 0.2) -> PageModel:
    """Learn from pages in which ``data-content="1"`` or ``"0"`` marks blocks; blocks in them are alike.

    How blocks follow their parents is counted. Weights of evidence then follow the gap
    between the labels and the probabilities that the whole tree gives.
    """
    trees = []
    follow = [[1.0, 1.0], [1.0, 1.0]]
    for page in pages:
        blocks, _ = parse(page)
        for block in blocks[1:]:
            parent = blocks[block.parent].label
            if block.label is None:
                block.label = bool(parent)
            if parent is not None:
                follow[parent][block.label] += 1
        trees.append(blocks)
    weights: dict[str, float] = defaultdict(float)
    model = PageModel(weights, tuple(tuple(x / sum(row) for x in row) for row in follow))
    for _ in range(passes):
        for blocks in trees:
            for block, probability in zip(blocks[1:], model.content(blocks)[1:]):
                for e in _evidence(block):
                    weights[e] += rate * (block.label - probability - 0.001 * weights[e])
    return PageModel(dict(weights), model.follow)


#: Parts of invented pages, to learn from. LINE stands for a sentence, LINES for a paragraph.
_CONTENT = [
    "<article data-content='1'><h1>LINE</h1><p>LINES</p><p>LINES</p><h2>LINE</h2><p>LINE</p></article>",
    "<main data-content='0'><div class='post-content' data-content='1'><h1>LINE</h1><p>LINES</p><ul><li>LINE</li><li>LINE</li></ul><p>LINES</p></div></main>",
    "<div id='content' class='main' data-content='1'><h1>LINE</h1><p>LINES</p><blockquote><p>LINE</p></blockquote><pre>LINE</pre></div>",
    "<article class='entry' data-content='1'><header><h1>LINE</h1></header><section><h2>LINE</h2><p>LINES</p></section><section><p>LINES</p></section></article>",
    "<main data-content='1'><article class='story article-body'><h1>LINE</h1><p>LINES</p><figure><figcaption>LINE</figcaption></figure><table><tr><td>LINE</td><td>LINE</td></tr></table></article></main>",
    "<h1 data-content='1'>LINE</h1><p data-content='1'>LINES</p><p data-content='1'>LINE</p><p data-content='1'>LINES</p>",
]
_OTHER = [
    "<nav><ul><li><a href='/'>LINK</a></li><li><a href='/'>LINK</a></li><li><a href='/'>LINK</a></li></ul></nav>",
    "<div class='menu navigation navbar' role='navigation'><ul><li><a href='/'>LINK</a></li><li><a href='/'>LINK</a></li></ul></div>",
    "<header class='site-header banner'><h1><a href='/'>LINK</a></h1><p>LINE</p></header>",
    "<div class='breadcrumb breadcrumbs'><a href='/'>LINK</a> / <a href='/'>LINK</a></div>",
    "<div class='ad'>LINE</div>",
    "<div class='ads advert advertisement sponsored promo'><p>LINES</p></div>",
    "<div class='cookie cookies notice consent banner'><p>LINES</p><button>LINK</button></div>",
    "<div class='newsletter subscribe popup modal'><form><p>LINE</p><label>LINK</label><input><button>LINK</button></form></div>",
    "<form class='search login'><p>LINE</p><label>LINK</label><button>LINK</button></form>",
    "<form><label>LINK</label></form>",
    "<form action='/'><label>LINE</label><p>LINE</p></form>",
    "<aside><h3>LINE</h3><p>LINES</p><ul><li><a href='/'>LINK</a></li></ul></aside>",
    "<div class='sidebar widget related' id='sidebar'><h3>LINE</h3><p>LINE</p><ul><li><a href='/'>LINK</a></li></ul></div>",
    "<section class='comments' id='comments'><h2>LINE</h2><div class='comment'><p>LINES</p></div><div class='comment reply'><p>LINE</p></div></section>",
    "<ol class='comment-list discussion responses'><li class='comment'><p>LINES</p></li><li><p>LINES</p></li></ol>",
    "<div class='share social tags meta byline'><a href='/'>LINK</a> <a href='/'>LINK</a></div>",
    "<footer><p>LINE</p></footer>",
    "<footer>LINE</footer>",
    "<div class='footer copyright legal' id='footer'><p>LINES</p><a href='/'>LINK</a></div>",
]


def labelled_pages() -> list[str]:
    """Invented pages: each kind of content, among and around other parts in changing order."""
    pages = []
    for n in range(95):
        others = [_OTHER[(n * 5 + k * 7) % len(_OTHER)] for k in range(6)]
        content = _CONTENT[n % len(_CONTENT)]
        marked = [x.replace(" ", " data-content='0' ", 1) if x.find(" ") < x.find(">") and " " in x else x.replace(">", " data-content='0'>", 1) for x in others]
        if n % 3 == 0:  # adverts, forms and comments also stand within the content
            content = content.replace("</p>", "</p>" + marked.pop(), 1)
        if n % 4 == 0:
            at = content.rindex("</")
            content = content[:at] + marked.pop() + content[at:]
        half = len(marked) // 2
        parts = ["".join(marked[:half]), content, "".join(marked[half:])]
        page = "<html><body>" + ("<div class='page wrapper container' data-content='0'>" if n % 2 else "") + "".join(parts)
        page = page.replace("LINES", "Some words that tell a reader one thing after another. " * (1 + n % 5))
        page = page.replace("LINE", "A few words to read" + " and some more" * (n % 4)).replace("LINK", "Go")
        pages.append(page.replace("'", '"'))
    return pages


def _extract(model: PageModel):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.text(page.as_py() or "") for page in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], names=["own", "text"])

    return extract


def with_main_text(pages: DataFrame, html: str = "html", model: PageModel | None = None) -> DataFrame:
    """The pages with ``text``, their main text, in place of their source.

    Menus, headers, footers, sidebars, notices, adverts, forms and readers' comments are left
    out, scripts and styles too. Character references are decoded and white space in a
    block becomes one space. A null or empty page, or one without content, has an empty
    text. A column ``text`` that the pages already have is replaced.
    """
    model = model or learn(labelled_pages())
    others = [c for c in pages.columns if c not in (html, "text")]
    own = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.struct(F.lit(1).alias("none"))
    rows = pages.select(F.col(f"`{html}`").alias("html"), own.alias("own"))
    found = rows.mapInArrow(_extract(model), rows.select("own", F.lit("").alias("text")).schema)
    return found.select(*[F.col(f"own.`{c}`").alias(c) for c in others], "text")


def page_texts(spark, tables: str) -> DataFrame:
    """The main text of every web page, from its whole source.

    Only what an author wrote is worth learning from; what surrounds it repeats on every
    page of a site. Per page: its address, its text and that text's length.
    """
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))
