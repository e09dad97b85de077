"""The main text of web pages, found by a recurrent network that labels every block of a page.

A page is read as a sequence of blocks: the text between two tags that begin or end a paragraph, heading, list
item and the like. Each block is described by the tags, classes and ids around it and by the hashed words in
it. An LSTM reads the sequence in both directions, so that each block is judged by the whole page.

The network is trained in numpy on a bounded sample of the pages themselves. Pages that mark their article
teach which blocks belong to one. Since few layouts mark it, each page is also rebuilt in other layouts, with
the names that templates commonly give to articles and to what surrounds them.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.texts import bounded_sample

#: Elements that stand within a line of text; any other begins and ends a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = set("head title script style template noscript svg math object iframe canvas audio video select textarea button".split())
#: Elements that end where one of the same kind begins.
SIBLINGS = {"li": "li", "p": "p", "td": "td", "th": "th", "tr": "tr", "dt": "dt dd", "dd": "dt dd", "option": "option"}

#: How templates name an article and its parts, and what stands around or inside it without being part of it.
ARTICLES = ["article", "main", "main article", "div.content", "div.main-content", "div.article-body", "div.post", "div.post-content", "div.entry-content", "div.story", "section.article", "div.text", "div.body-copy", "td.content"]
PARTS = ["p", "p", "p", "p", "h1", "h2", "h3", "ul li", "ol li", "blockquote", "blockquote p", "section p", "div p", "div", "table tr td", "figure figcaption", "pre", "header h1", "dl dd"]
OTHERS = {
    "menu": ["nav", "nav ul li", "div.menu ul li", "ul.nav li", "div.navigation ul li", "div.navbar", "div.breadcrumbs", "ol.breadcrumb li", "div.toc ul li", "div.pagination", "ul.tabs li", "menu li"],
    "header": ["header", "header p", "header h1", "div.header", "div.masthead", "div.topbar", "div.site-title", "div.logo", "div.branding p"],
    "footer": ["footer", "footer p", "div.footer", "div.footer p", "div.bottom", "div.copyright", "div.legal", "div.site-info", "div.colophon"],
    "sidebar": ["aside", "aside p", "aside ul li", "div.sidebar", "div.sidebar p", "div.widget", "div.widget ul li", "div.related ul li", "div.related p", "div.recommended", "div.trending", "div.popular", "div.recent ul li", "div.tags", "div.side p"],
    "notice": ["div.notice", "div.notice p", "div.cookie", "div.cookies p", "div.consent p", "div.cookie-banner", "div.gdpr", "div.alert", "div.message", "div.popup", "div.modal p", "dialog p", "div.disclaimer", "div.paywall", "div.privacy"],
    "advert": ["div.ad", "div.ads", "div.ad p", "div.advert", "div.advertisement p", "div.sponsored", "div.sponsor", "div.promo", "div.promotion p", "div.banner", "ins.adsbygoogle", "div.commercial"],
    "form": ["form", "form p", "form div", "form fieldset", "div.newsletter", "div.subscribe p", "div.signup", "div.login", "div.search", "form.search", "div.contact-form"],
    "comments": ["div.comments", "div.comments p", "div.comment", "section.comments p", "section.comments article p", "section.comments h2", "ul.comment-list li", "ol.commentlist li p", "div.replies p", "div.responses", "div.discussion p", "div.feedback p", "article.comment p", "div.disqus"],
    "sharing": ["div.share", "div.social ul li", "div.share-buttons", "div.follow", "div.author-bio p", "div.byline"],
}
#: Names around a whole page, which tell nothing.
WRAPPERS = ["", "", "", "div", "div.page", "div.wrapper", "div.container", "div.row div.col", "div.site", "center table tr td", "div.layout", "div.inner"]

#: Elements around a block that describe it, from the innermost out; only broken pages nest deeper.
MOST_AROUND = 100
NAME = re.compile(r"[a-z]+|[A-Z]+[a-z]*")
BUCKETS, PATH_SIZE, WORD_SIZE, HIDDEN_SIZE = 1 << 13, 16, 8, 16
#: Fixed random vectors that words are hashed to.
WORD_VECTORS = np.random.default_rng(7).normal(0, 1, (4096, WORD_SIZE)).astype(np.float32)


class Block(NamedTuple):
    """A block's text, the names of the elements around it from the outermost on, and how much of it is link text."""

    text: str
    path: tuple[str, ...]
    linked: float


class BlockReader(HTMLParser):
    """Cuts a page into blocks, however badly its tags are closed."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.text: list[str] = []
        self.linked = self.hidden = self.links = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if`` are no part of HTML and are read as comments."""
        return self.parse_bogus_comment(i, 0)

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            path = tuple(name for _, names in self.open[-MOST_AROUND:] for name in names)
            self.blocks.append(Block(text, path, min(self.linked / len(text), 1)))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE and tag != "br":
            self.end_block()
            closes = SIBLINGS.get(tag, "").split() + ["p"]
            if self.open and self.open[-1][0] in closes:
                self._close(len(self.open) - 1)
        if tag not in VOID:
            own = [tag] if tag not in INLINE else []
            self.open.append((tag, (*own, *(f".{n.lower()}" for key, value in attrs if key in ("class", "id", "role") and value for n in NAME.findall(value)))))
            self.hidden += tag in HIDDEN
            self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                break
            if tag in INLINE and self.open[at][0] not in INLINE:
                break

    def _close(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def read_blocks(html: str) -> list[Block]:
    """The blocks of a page in order."""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


class Lstm:
    """One direction of the network: weights of inputs, of the last output and of the constant, stacked."""

    def __init__(self, inputs: int, random: np.random.Generator):
        self.w = random.normal(0, (inputs + HIDDEN_SIZE) ** -0.5, (inputs + HIDDEN_SIZE + 1, 4 * HIDDEN_SIZE)).astype(np.float32)
        self.w[-1] = np.repeat([0, 1, 0, 0], HIDDEN_SIZE)  # keep what is known at first

    def read(self, x: np.ndarray, kept: list | None = None) -> np.ndarray:
        """Outputs for sequences ``(pages, blocks, inputs)``; ``kept`` takes what ``learn`` needs."""
        pages, length, inputs = x.shape
        given = x @ self.w[:inputs] + self.w[-1]
        h = c = np.zeros((pages, HIDDEN_SIZE), np.float32)
        out = np.empty((pages, length, HIDDEN_SIZE), np.float32)
        for t in range(length):
            z = given[:, t] + h @ self.w[inputs:-1]
            gates, new = 1 / (1 + np.exp(-np.clip(z[:, : 3 * HIDDEN_SIZE], -30, 30))), np.tanh(z[:, 3 * HIDDEN_SIZE :])
            write, keep, show = np.split(gates, 3, axis=1)
            before, last = c, h
            c = keep * c + write * new
            h = out[:, t] = show * np.tanh(c)
            if kept is not None:
                kept.append((write, keep, show, new, before, c, last))
        return out

    def learn(self, x: np.ndarray, kept: list, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the weights and of the inputs, from those of the outputs."""
        inputs = x.shape[2]
        dw, dx = np.zeros_like(self.w), np.empty_like(x)
        dh = dc = np.zeros((len(x), HIDDEN_SIZE), np.float32)
        for t in range(x.shape[1] - 1, -1, -1):
            write, keep, show, new, before, c, last = kept[t]
            dh = dh + error[:, t]
            flat = np.tanh(c)
            dc = dc + dh * show * (1 - flat**2)
            dz = np.hstack([dc * new * write * (1 - write), dc * before * keep * (1 - keep), dh * flat * show * (1 - show), dc * write * (1 - new**2)])
            dw[:inputs] += x[:, t].T @ dz
            dw[inputs:-1] += last.T @ dz
            dw[-1] += dz.sum(axis=0)
            dx[:, t], dh, dc = dz @ self.w[:inputs].T, dz @ self.w[inputs:-1].T, dc * keep
        return dw, dx


def _reversed(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each sequence backwards, its padding still at the end."""
    steps = np.arange(x.shape[1])
    at = np.where(steps < lengths[:, None], lengths[:, None] - 1 - steps, steps)
    return np.take_along_axis(x, at[:, :, None], axis=1)


class BlockLabeller:
    """How likely each block of a page belongs to its main text."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        inputs = PATH_SIZE + WORD_SIZE + 3
        #: Names never met while training stay at zero and tell nothing.
        self.names = np.zeros((BUCKETS, PATH_SIZE), np.float32)
        self.ahead, self.back = Lstm(inputs, rng), Lstm(inputs, rng)
        self.output = rng.normal(0, 0.2, 2 * HIDDEN_SIZE + 1).astype(np.float32)

    def _describe(self, pages: Sequence[Sequence[Block]]) -> tuple:
        """Padded inputs of some pages, their lengths, the place of each block, and the buckets of the names around each."""
        lengths = np.array([len(blocks) for blocks in pages])
        x = np.zeros((len(pages), lengths.max(), PATH_SIZE + WORD_SIZE + 3), np.float32)
        flat = [block for blocks in pages for block in blocks]
        page, step = np.repeat(np.arange(len(pages)), lengths), np.concatenate([np.arange(n) for n in lengths])
        names = [[crc32(name.encode()) % BUCKETS for name in block.path] or [0] for block in flat]
        starts = np.cumsum([0, *map(len, names)])[:-1]
        buckets = np.fromiter((b for own in names for b in own), np.int64)
        words = [[crc32(word.encode()) % len(WORD_VECTORS) for word in block.text.split()] for block in flat]
        first = np.cumsum([0, *map(len, words)])[:-1]
        meant = np.add.reduceat(WORD_VECTORS[np.fromiter((w for own in words for w in own), np.int64)], first, axis=0)
        size = np.fromiter(map(len, words), np.float32)[:, None]
        x[page, step, :PATH_SIZE] = np.add.reduceat(self.names[buckets], starts, axis=0)
        x[page, step, PATH_SIZE:-3] = meant / size / 4
        x[page, step, -3:] = [(np.log1p(len(b.text)) / 5, b.linked, b.text[-1] in ".!?:;\"'”»") for b in flat]
        return x, lengths, (page, step), (buckets, np.diff([*starts, len(buckets)]))

    def _logits(self, x: np.ndarray, lengths: np.ndarray, kept: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        both = np.concatenate([self.ahead.read(x, kept[0]), _reversed(self.back.read(_reversed(x, lengths), kept[1]), lengths)], axis=2)
        return both @ self.output[:-1] + self.output[-1], both

    def label(self, pages: Sequence[Sequence[Block]], cells: int = 1 << 14) -> list[np.ndarray]:
        """For each page, which of its blocks are main text. Pages of similar length are read together."""
        labels = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, blocks in enumerate(pages) if blocks), key=lambda i: len(pages[i]))
        while order:
            count = max(1, min(len(order), cells // len(pages[order[-1]])))
            part, order = order[-count:], order[:-count]
            x, lengths, _, _ = self._describe([pages[i] for i in part])
            logits, _ = self._logits(x, lengths)
            for i, n, own in zip(part, lengths, logits):
                labels[i] = own[:n] > 0
        return labels

    def train(self, batches: Iterable[tuple[list[list[Block]], list[list[bool]]]], rate: float = 0.01) -> None:
        """Adam on batches of pages and labels; half of the pages are learnt without their words."""
        weights = [self.names, self.ahead.w, self.back.w, self.output]
        mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        rng = np.random.default_rng(1)
        for step, (pages, wanted) in enumerate(batches, 1):
            x, lengths, at, (buckets, sizes) = self._describe(pages)
            x[rng.random(len(x)) < 0.5, :, PATH_SIZE:-3] = 0
            kept: tuple = ([], [])
            logits, both = self._logits(x, lengths, kept)
            error = np.zeros_like(logits)
            error[at] = (1 / (1 + np.exp(-np.clip(logits[at], -30, 30))) - np.concatenate(wanted)) / len(at[0])
            from_output = error[:, :, None] * self.output[:-1]
            ahead, dx = self.ahead.learn(x, kept[0], from_output[:, :, :HIDDEN_SIZE])
            back, dx_back = self.back.learn(_reversed(x, lengths), kept[1], _reversed(from_output[:, :, HIDDEN_SIZE:], lengths))
            names = np.zeros_like(self.names)
            np.add.at(names, buckets, np.repeat((dx + _reversed(dx_back, lengths))[at][:, :PATH_SIZE], sizes, axis=0))
            output = np.append(np.tensordot(error, both, 2), error.sum())
            for w, gradient, m, s in zip(weights, (names, ahead, back, output), mean, spread):
                m += 0.1 * (gradient - m)
                s += 0.01 * (gradient**2 - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)


def _names(selector: str) -> tuple[str, ...]:
    """The names in a path such as ``div.ad p``, written as ``BlockReader`` gives them."""
    return tuple(name for element in selector.split() for i, part in enumerate(element.split(".")) for name in ([part] if not i else [f".{n}" for n in part.split("-")]))


NOT_TEXT = {"nav", "aside", "footer", "form", "menu", "dialog"} | {n for s in (s for kind in OTHERS.values() for s in kind) for n in _names(s) if n[0] == "."}


def marked_text(blocks: Sequence[Block]) -> list[bool]:
    """Which blocks a page itself marks as its article; none if it marks nothing."""
    return [bool({"article", "main"} & set(b.path)) and not NOT_TEXT & set(b.path) for b in blocks]


def redress(draw: random.Random, text: Sequence[Block], pool: Sequence[Block]) -> tuple[list[Block], list[bool]]:
    """The page that has ``text`` as its article in another layout, surrounded by blocks of other pages, and its labels."""
    around = ("html", "body", *_names(draw.choice(WRAPPERS)))

    def region(inside: tuple[str, ...]) -> list[Block]:
        kind = draw.choice(list(OTHERS))
        names = draw.choice(OTHERS[kind])
        linked = float(kind in ("menu", "sharing") or draw.random() < 0.2)
        return [draw.choice(pool)._replace(path=(*inside, *_names(names)), linked=linked) for _ in range(draw.randint(1, 6))]

    article = (*around, *_names(draw.choice(ARTICLES)))
    page, labels = [], []

    def add(blocks: list[Block], wanted: bool) -> None:
        page.extend(blocks)
        labels.extend([wanted] * len(blocks))

    for _ in range(draw.randint(0, 4)):
        add(region(around), False)
    for block in text:
        add([block._replace(path=(*article, *_names(draw.choice(PARTS))), linked=draw.random() ** 8)], True)
        if draw.random() < 0.1:
            add(region(article), False)
    for _ in range(draw.randint(0, 4)):
        add(region(draw.choice([around, article])), False)
    return page, labels


def train_labeller(pages: Sequence[str], steps: int = 250, size: int = 20, seed: int = 0) -> BlockLabeller:
    """Train on pages as they are and in other layouts. Pages that mark no article only lend their blocks to others;
    if none does, any block may stand for text."""
    draw, labeller = random.Random(seed), BlockLabeller(seed)
    read = [blocks for html in pages if (blocks := read_blocks(html))]
    pool = [block for blocks in read for block in blocks]
    if not pool:
        return labeller
    taught = [(blocks, labels) for blocks in read if any(labels := marked_text(blocks))]
    articles = [[b for b, wanted in zip(*page) if wanted] for page in taught] or [draw.choices(pool, k=10) for _ in range(50)]

    def batch() -> tuple[list[list[Block]], list[list[bool]]]:
        made = [draw.choice(taught) if taught and draw.random() < 0.3 else redress(draw, draw.choice(articles)[:40], pool) for _ in range(size)]
        return [blocks for blocks, _ in made], [labels for _, labels in made]

    labeller.train(batch() for _ in range(steps))
    return labeller


def learn_labeller(pages: DataFrame, id_column: str = "page_id", html: str = "html", max_pages: int = 300, **settings) -> BlockLabeller:
    """Train on a sample of about ``max_pages`` pages, whatever the size of the table."""
    sample = bounded_sample(pages.where(F.length(html) > 0), id_column, max_pages).orderBy(F.xxhash64(F.col(id_column)))
    return train_labeller([row[0] for row in sample.select(html).collect()], **settings)


def main_text(spark: SparkSession, html: Column, labeller: BlockLabeller) -> Column:
    """The blocks of a page that are main text, in order, with an empty line between them.

    White space in a block becomes one space and character references are decoded. A page that is null,
    empty or without main text gives the empty text.
    """
    shared = spark.sparkContext.broadcast(labeller)

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        read = list(map(read_blocks, pages))
        labels = shared.value.label(read)
        return pd.Series(["\n\n".join(b.text for b, wanted in zip(*page) if wanted) for page in zip(read, labels)], dtype=object)

    return extract(F.coalesce(html, F.lit("")))
