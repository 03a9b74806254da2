"""The main text of web pages, chosen block by block with a recurrent network.

A page is read into its blocks: the runs of text between block-level tags, each with the tags
and class names around it.  A bidirectional LSTM reads the blocks' tag paths and words in page order,
so a block is judged by the whole page, and keeps or drops each.

No page comes with labels.  The network learns from a bounded sample of pages whose own markup
says where the article is (``<article>``, ``<main>``), and from pages composed of these pages' texts in
many other layouts, which name the same parts by class only or not at all.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repograph.llm.recurrent import BlockLabeller, Pages, train_labeller

# Pages and characters a page that the network learns from at most.
TRAINING_PAGES = 300
TRAINING_CHARACTERS = 200_000
COMPOSED_PAGES = 3000
PATH_WIDTH = 512
WORD_WIDTH = 32

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+|[^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose contents are no text of the page.
UNREAD = {"script", "style", "template", "noscript", "svg", "math", "iframe", "object", "canvas", "textarea", "select"}
# Elements that stand within a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
SPACES = {"br", "wbr", "img", "input"}
EMPTY = {"hr", "link", "meta", "base", "source", "col", "area", "embed", "track", "param"}
HEAD = {"head", "title", "meta", "link", "base", "script", "style", "template", "noscript"}
# Open elements that a new one of the same kind ends.
ENDED = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tr": {"td", "th", "tr"}, "option": {"option"},
}


class Block(NamedTuple):
    around: frozenset[str]  # tags and name words of all elements around the text, the innermost tag also as "in:tag"
    text: str
    linked: int  # characters inside links


def page_blocks(html: str) -> list[Block]:
    """The blocks of text of a page in page order, references decoded and white space merged.

    Unclosed, stray and cut-off tags are read as browsers do, roughly."""
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = []
    known: dict[tuple, frozenset[str]] = {}
    parts: list[str] = []
    linked, in_link, place = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text and not any(name == "head" for name, _ in stack[:2]):
            inner = stack[-1] if stack else ("", frozenset())
            key = (inner[1], inner[0], "in")
            if key not in known:
                known[key] = inner[1] | {f"in:{inner[0]}"}
            blocks.append(Block(known[key], text, linked))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            parts.append(unescape(raw))
            if in_link:
                linked += len(parts[-1])

    while place < len(html):
        match = MARKUP.search(html, place)
        if match is None:
            break
        add(html[place : match.start()])
        place = match.end()
        if match[2] is None:
            continue
        closing, name = bool(match[1]), match[2].lower()
        if name in SPACES:
            parts.append(" ")
        elif name in INLINE:
            if name == "a":
                in_link = not closing
        elif closing:
            if any(name == opened for opened, _ in stack):
                end_block()
                while stack.pop()[0] != name:
                    pass
            else:
                end_block()
        elif name in UNREAD:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(html, place)
            place = end.end() if end else len(html)
        else:
            end_block()
            in_link = False
            if stack and stack[-1][0] == "p":
                stack.pop()
            while stack and stack[-1][0] in ENDED.get(name, ()):
                stack.pop()
            if name not in HEAD:
                while any(opened == "head" for opened, _ in stack[:2]):
                    stack.pop()
            if name not in EMPTY:
                outer = stack[-1][1] if stack else frozenset()
                key = (outer, name, match[3])
                if key not in known:
                    words = " ".join(NAMES.findall(match[3]))
                    known[key] = outer | {f"<{name}"} | {word.lower() for word in NAME_WORD.findall(words)}
                stack.append((name, known[key]))
    add(html[place:])
    end_block()
    return blocks


class Features:
    """Numbers that the network reads, from blocks."""

    def __init__(self) -> None:
        self.codes: dict[str, int] = {}

    def _code(self, word: str) -> int:
        code = self.codes.get(word)
        if code is None:
            if len(self.codes) > 500_000:
                self.codes.clear()
            code = self.codes[word] = zlib.crc32(word.encode("utf-8", "replace")) % WORD_WIDTH
        return code

    def read(self, pages: list[list[Block]]) -> Pages:
        """Each distinct tag path once as hashed words, and for every block its path's number,
        its own hashed words, and how long, how linked and how punctuated it is."""
        blocks = [block for page in pages for block in page]
        numbers: dict[frozenset[str], int] = {}
        path = np.array([numbers.setdefault(block.around, len(numbers)) for block in blocks], dtype=np.int64)
        paths = np.zeros((len(numbers), PATH_WIDTH), dtype=np.float32)
        for around, number in numbers.items():
            for word in around:
                paths[number, zlib.crc32(word.encode("utf-8", "replace")) % PATH_WIDTH] = 1
        words = np.zeros((len(blocks), WORD_WIDTH + 3), dtype=np.float32)
        for row, block in zip(words, blocks):
            found = block.text.split(" ")
            row[:WORD_WIDTH] = np.bincount([self._code(word) for word in found], minlength=WORD_WIDTH) / len(found)
            size = len(block.text)
            row[WORD_WIDTH:] = np.log1p(size) / 6, block.linked / size, 10 * sum(map(block.text.count, ".,;:!?")) / size
        return Pages(np.array([len(page) for page in pages], dtype=np.int64), paths, path, words)


# Where articles and everything else stand in pages: elements from the outside in, each a tag and its names.
ARTICLES = [
    "article", "main", "main>article", "div.content", "div.post content", "div.entry content", "div.article body", "section.story",
    "div.main text", "div.page>div.post", "section.article>div.body", "div.text", "td.content", "div.main>article.post", "div", "",
]
ARTICLE_BLOCKS = ["p", "p", "p", "p", "h1", "h2", "h3", "ul>li", "ol>li", "blockquote", "pre", "figure>figcaption", "div", "table>tr>td"]
OTHERS = {
    "before": [
        "nav>ul>li", "nav", "header", "header>h1", "header>p", "div.header", "div.menu>ul>li", "ul.nav menu>li", "div.navigation", "div.nav bar",
        "div.top bar", "div.breadcrumb", "ol.breadcrumbs>li", "div.masthead", "div.banner", "div.site header>div", "div.logo",
    ],
    "within": [
        "aside", "aside>p", "aside>ul>li", "div.sidebar", "div.sidebar>ul>li", "div.side bar>p", "div.ad", "div.ads", "div.advert>p", "div.advertisement",
        "div.sponsored", "div.promo", "section.promotion", "div.cookie notice", "div.cookies>p", "div.consent", "div.notice", "div.alert", "div.popup",
        "div.modal", "form", "form>label", "form>p", "form>button", "div.search>form", "form.login", "div.newsletter", "div.subscribe>p", "div.signup",
        "div.social", "div.share>ul>li", "div.related>ul>li", "section.recommended", "div.widget",
    ],
    "after": [
        "div.comments>p", "div.comments>div.comment", "section.comments>article.comment>p", "ul.comments>li.comment", "ol.comment list>li>p", "div.comment",
        "div.comment body>p", "div.reply", "section.responses", "div.discussion>p", "div.disqus thread", "div.reviews",
        "footer", "footer>p", "footer>ul>li", "div.footer", "div.footer>p", "div.copyright", "div.bottom", "div.site footer", "div.legal", "div.pagination",
    ],
}
# Names that mark the parts of an article's own page as something else, where a sampled page is labelled.
OTHER_PARTS = {"<nav", "<aside", "<footer", "<form", "<header", "ad", "ads", "advert", "comment", "comments", "sidebar", "cookie", "menu", "notice", "banner", "share", "related", "newsletter"}


def _around(path: str) -> frozenset[str]:
    elements = [element.partition(".") for element in path.split(">") if element]
    names = {word for _, _, words in elements for word in words.split()}
    return frozenset({f"<{tag}" for tag, _, _ in elements} | names | {f"in:{elements[-1][0] if elements else ''}"})


def composed_page(random: np.random.Generator, texts: list[str]) -> tuple[list[Block], list[bool]]:
    """A page in a random layout with given texts, and which of its blocks are the article."""
    page: list[tuple[str, bool]] = []

    def other(kind: str) -> None:
        path = OTHERS[kind][random.integers(len(OTHERS[kind]))]
        page.extend([(path, False)] * random.integers(1, 8 if "li" in path or "omment" in path else 3))

    outer = ["", "html>body", "html>body", "html>body>div", "html>body>div.container", "html>body>div.wrapper page"][random.integers(6)]
    article = ARTICLES[random.integers(len(ARTICLES))]
    for _ in range(random.integers(0, 4)):
        other(["before", "before", "within"][random.integers(3)])
    if random.random() > 0.05:
        page.append((f"{article}>{['h1', 'h1', 'h2', 'header>h1', 'p'][random.integers(5)]}", True))
    for _ in range(int(random.geometric(0.12))):
        page.append((f"{article}>{ARTICLE_BLOCKS[random.integers(len(ARTICLE_BLOCKS))]}", True))
        if random.random() < 0.04:
            path = OTHERS["within"][random.integers(len(OTHERS["within"]))]
            page.append((f"{article}>{path}", False))
    for _ in range(random.integers(0, 5)):
        other(["after", "after", "within"][random.integers(3)])

    blocks = []
    for path, kept in page:
        text = texts[random.integers(len(texts))]
        if not kept and random.random() < 0.7 or kept and random.random() < 0.1:
            text = " ".join(text.split()[: random.integers(1, 12)])
        linked = len(text) if not kept and ("li" in path or random.random() < 0.2) else 0
        blocks.append(Block(_around(f"{outer}>{path}"), text, linked))
    return blocks, [kept for _, kept in page]


def train_extractor(pages: DataFrame) -> BlockLabeller:
    """Learn to tell articles from everything else, from a bounded sample of ``pages`` (html).

    Takes distinct pages of at most TRAINING_CHARACTERS characters in the order of a hash of their html."""
    usable = pages.where(F.length("html") <= TRAINING_CHARACTERS).select("html", F.xxhash64("html").alias("hash"))
    chosen = [row.hash for row in usable.select("hash").distinct().orderBy("hash").limit(TRAINING_PAGES).collect()]
    rows = usable.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("html").alias("html")).orderBy("hash").collect()
    sampled = [blocks for row in rows if (blocks := page_blocks(row.html))]
    texts = [block.text for blocks in sampled for block in blocks] or ["Words of a sentence, and some more of them.", "A title"]
    examples = [
        (blocks, [bool({"<article", "<main"} & block.around) and not OTHER_PARTS & block.around for block in blocks])
        for blocks in sampled
        if any({"<article", "<main"} & block.around for block in blocks)
    ]
    random = np.random.default_rng(7)
    examples += [composed_page(random, texts) for _ in range(COMPOSED_PAGES)]
    read = Features().read([blocks for blocks, _ in examples])
    return train_labeller(read, np.array([kept for _, labels in examples for kept in labels], dtype=np.float32))


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``page_id, url, text, n_chars``: the article of every page, one block a line.

    Reads whole pages.  Null and empty html and pages without an article give an empty text; repeated rows
    and null ids are kept; other columns are ignored."""
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    @F.pandas_udf("string")
    def article(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = Features()
        for frame in frames:
            texts: list[str] = []
            waiting: list[list[Block]] = []

            def judge() -> None:
                kept = iter(shared.value.label(features.read(waiting)) if waiting else ())
                texts.extend("\n".join([block.text for block in blocks if next(kept)]) for blocks in waiting)
                waiting.clear()

            for html in frame:
                waiting.append(page_blocks(html or ""))
                if sum(map(len, waiting)) > 10_000:
                    judge()
            judge()
            yield pd.Series(texts, dtype=object)

    found = pages.select("page_id", "url", article("html").alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
