"""Main text of web pages by a recurrent labeller of text blocks.

A page becomes the sequence of its leaf blocks: runs of text between the tags that
begin or end a block.  Each block is described by the tags around it, their class
and id, its hashed words, its size and how much of it is link text.  A bidirectional
LSTM reads the whole sequence, so that a block is judged by what surrounds it on the
page, and decides for every block whether it belongs to the article.

The labeller is trained once per process, in a few seconds, on pages that this module
composes in many layouts.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.made_up import invented_words
from milepost.llm.recurrent import Adam, lstm, lstm_gradient
from milepost.llm.storage import read_columns
from milepost.llm.text_arrays import text_slices, words_of

TAG_FEATURES, WORD_FEATURES = 1 << 12, 1 << 11
PATH_TAGS = 8  # innermost open tags that a block remembers; unclosed ones may pile up by thousands
UNITS = 8
STEPS, BATCH = 150, 24
BLOCKS_AT_ONCE = 1 << 15

_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                    "samp small span strong sub sup time tt u var wbr".split())
_SILENT = frozenset("script style noscript template head title iframe object svg math canvas select textarea".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
_CLOSED_BY_BLOCK = frozenset("p b i em strong span a font u small".split())


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    link_chars: int = 0


@dataclass
class _Run:
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0


class _Reader(HTMLParser):
    """Collects the blocks of a page; character references are decoded."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, str]] = []
        self._run, self._silent = _Run(), 0

    def _finish(self) -> None:
        text = " ".join("".join(self._run.parts).split())
        if text:
            near = islice((name for tag, name in reversed(self._open) if tag not in _INLINE), PATH_TAGS)
            self.blocks.append(Block(tuple(near)[::-1], text, self._run.link_chars))
        self._run = _Run()

    def _end_head(self) -> None:
        """End an open head at what cannot stand in it, as its end tag may be left out."""
        if self._silent == 1 and any(name == "head" for name, _ in self._open):
            self.handle_endtag("head")

    def handle_starttag(self, tag, attrs):
        if tag not in _IN_HEAD:
            self._end_head()
        if tag == "br":
            self._run.parts.append(" ")
        if tag not in _INLINE:
            self._finish()
            # A block ends an open paragraph and the inline tags left open in it.
            while self._open and self._open[-1][0] in _CLOSED_BY_BLOCK:
                self._open.pop()
        if tag in _EMPTY:
            return
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        self._open.append((tag, f"{tag}.{named}" if named else tag))
        self._silent += tag in _SILENT

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self._finish()
        if any(tag == name for name, _ in self._open):
            while self._open:
                name, _ = self._open.pop()
                self._silent -= name in _SILENT
                if name == tag:
                    break

    def handle_data(self, data):
        if self._silent and self._open[-1][0] == "head" and data.strip():
            self._end_head()
        if not self._silent:
            self._run.parts.append(data)
            if any(tag == "a" for tag, _ in self._open[-4:]):
                self._run.link_chars += len(data)

    def close(self):
        super().close()
        self._finish()


def read_blocks(html: str) -> list[Block]:
    reader = _Reader()
    reader.feed(html)
    reader.close()
    return reader.blocks


def _feature(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "surrogatepass")) % TAG_FEATURES


@lru_cache(maxsize=1 << 14)
def _path_features(path: tuple[str, ...]) -> tuple[int, ...]:
    names = {f"in {part.partition('.')[0]}" for part in path}
    names |= {f"named {word}" for part in path for word in re.findall(r"[a-z]+", part.partition(".")[2])}
    names.add("at " + " ".join(part.partition(".")[0] for part in path[-2:]))
    return tuple(_feature(name) for name in sorted(names))


@lru_cache(maxsize=1 << 10)
def _shape_features(words: int, links: int) -> tuple[int, ...]:
    return _feature(f"words {words}"), _feature(f"links {links}"), _feature(f"words {words} links {links}")


@dataclass
class Described:
    """Blocks of several pages: features ``index`` with weights ``value``, block k from ``first[k]`` on."""

    index: np.ndarray
    value: np.ndarray
    first: np.ndarray
    time: np.ndarray  # a block's place in its page
    page: np.ndarray
    pages: int


def describe(pages: list[list[Block]]) -> Described:
    """Features of every block; pages have at least one.  A block's words share a weight of 1."""
    blocks = [block for page in pages for block in page]
    index, count, tags = [], [], []
    for data, offsets in text_slices(pa.array([block.text for block in blocks], pa.large_string())):
        words = words_of(data, offsets)
        index.append((words.hashes % np.uint64(WORD_FEATURES)).astype(np.int64) + TAG_FEATURES)
        count.append(np.diff(words.first))
    index, count = np.concatenate(index), np.concatenate(count)
    for block, n in zip(blocks, count.tolist()):
        share = min(4, 4 * block.link_chars // len(block.text))
        tags.append(_path_features(block.path) + _shape_features(min(n, 4095).bit_length(), share))
    tag_count = np.array([len(x) for x in tags])
    row = np.concatenate((np.repeat(np.arange(len(blocks)), tag_count), np.repeat(np.arange(len(blocks)), count)))
    index = np.concatenate((np.fromiter((i for x in tags for i in x), np.int64), index))
    value = np.concatenate((np.full(tag_count.sum(), 0.5), np.repeat(1 / np.maximum(count, 1), count))).astype(np.float32)
    order = np.argsort(row, kind="stable")
    sizes = [len(page) for page in pages]
    return Described(index[order], value[order][:, None], np.concatenate(([0], np.cumsum(tag_count + count)[:-1])),
                     np.concatenate([np.arange(n) for n in sizes]), np.repeat(np.arange(len(pages)), sizes), len(pages))


class Labeller:
    def __init__(self, seed: int = 17):
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        # Words that training never shows keep a weight of 0.
        zero = lambda width: np.zeros((TAG_FEATURES + WORD_FEATURES, width), np.float32)
        self.weights = {"forward": zero(4 * UNITS), "backward": zero(4 * UNITS), "own": zero(1),
                        "forward_state": small(UNITS, 4 * UNITS), "backward_state": small(UNITS, 4 * UNITS),
                        "out": small(2 * UNITS + 1, 1)}

    def _run(self, x: Described, keep: bool = False):
        """Log odds with the axes (time, page), and what the gradient needs."""
        w = self.weights
        mask = np.zeros((int(x.time.max()) + 1, x.pages), np.float32)
        mask[x.time, x.page] = 1

        def gathered(table: np.ndarray) -> np.ndarray:
            sums = np.zeros((*mask.shape, table.shape[1]), np.float32)
            sums[x.time, x.page] = np.add.reduceat(table[x.index] * x.value, x.first)
            return sums

        ahead = lstm(gathered(w["forward"]), w["forward_state"], mask, keep)
        back = lstm(gathered(w["backward"])[::-1], w["backward_state"], mask[::-1], keep)
        states = np.concatenate(((ahead[0] if keep else ahead), (back[0] if keep else back)[::-1],
                                 np.ones((*mask.shape, 1), np.float32)), axis=2)
        odds = (states @ w["out"] + gathered(w["own"]))[:, :, 0]
        return (odds, mask, states, ahead, back) if keep else odds

    def label(self, x: Described) -> np.ndarray:
        """Which blocks are main text, all pages' blocks behind one another."""
        return self._run(x)[x.time, x.page] > 0

    def gradients(self, x: Described, labels: np.ndarray) -> dict[str, np.ndarray]:
        odds, mask, states, ahead, back = self._run(x, keep=True)
        wanted = np.zeros_like(mask)
        wanted[x.time, x.page] = labels
        d_odds = ((1 / (1 + np.exp(-np.clip(odds, -30, 30))) - wanted) * mask / x.pages)[:, :, None].astype(np.float32)
        w, d_states = self.weights, d_odds @ self.weights["out"].T
        block = np.repeat(np.arange(len(x.first)), np.diff(np.append(x.first, len(x.index))))
        order = np.argsort(x.index, kind="stable")
        used, begins = np.unique(x.index[order], return_index=True)

        def spread(d: np.ndarray) -> np.ndarray:
            table = np.zeros((TAG_FEATURES + WORD_FEATURES, d.shape[2]), np.float32)
            table[used] = np.add.reduceat((d[x.time, x.page][block] * x.value)[order], begins)
            return table

        found = {"out": np.einsum("tbs,tbk->sk", states, d_odds), "own": spread(d_odds)}
        d_drive, found["forward_state"] = lstm_gradient(d_states[:, :, :UNITS], ahead[1], w["forward_state"], mask)
        found["forward"] = spread(d_drive)
        d_drive, found["backward_state"] = lstm_gradient(
            d_states[::-1, :, UNITS:2 * UNITS], back[1], w["backward_state"], mask[::-1])
        found["backward"] = spread(d_drive[::-1])
        return found


_MAIN = "\ue000"  # a private-use character that marks main text in composed pages


def composed_page(rng: np.random.Generator) -> str:
    """A made-up page in a random layout; each block of its article begins with a mark."""
    pick = lambda *options: options[rng.integers(len(options))]
    chance = lambda p: rng.random() < p
    words = invented_words("etaoinshrdlucmfwypvbgkéüñ", 10)
    word = lambda: words[int(rng.random() * len(words))]
    sentence = lambda low=3, high=14: " ".join(word() for _ in range(rng.integers(low, high))).capitalize() + "."
    prose = lambda: " ".join(sentence() for _ in range(rng.integers(1, 4)))
    links = lambda low, high, tag="li": "".join(f'<{tag}><a href="/{word()}">{word()}</a></{tag}>' for _ in range(rng.integers(low, high)))
    many = lambda options, p: "".join(o() for o in options if chance(p))

    menu = lambda: pick("<nav><ul>{}</ul></nav>", '<div class="menu"><ul>{}</ul></div>', '<ul id="navigation">{}</ul>',
                        '<div class="breadcrumbs">{}</div>').format(links(2, 9))
    head = lambda: pick('<header class="site-header"><div class="logo">{}</div></header>', "<header><p>{}</p></header>",
                        '<div id="header"><h2>{}</h2></div>').format(sentence(1, 5))
    foot = lambda: pick("<footer>&copy; {} {}</footer>", "<footer><p>&copy; {}</p><p>{}</p></footer>",
                        '<div class="footer">{} {}</div>', '<div id="footer"><p>{} {}</p></div>').format(word(), pick(sentence, prose)())
    advert = lambda: pick('<div class="ad">{}</div>', '<div class="advert banner"><p>{}</p></div>', '<aside class="ads">{}</aside>',
                          '<div class="sponsored promo"><a href="/x">{}</a></div>').format(pick(sentence, prose)())
    notice = lambda: pick('<div class="cookie-notice"><p>We use cookies. {}</p><button>Accept</button></div>',
                          '<div id="consent" class="notice">{}</div>', '<div class="newsletter">Subscribe: {}</div>',
                          '<div class="alert notice"><p>{}</p></div>').format(prose())
    side = lambda: pick('<aside><h3>{}</h3><ul>{}</ul></aside>', '<div class="sidebar"><h4>{}</h4><ul>{}</ul></div>',
                        '<aside class="related"><p>{}</p>{}</aside>', '<div class="share">{}{}</div>').format(pick(sentence, prose)(), links(1, 7))
    form = lambda: pick('<form action="/s"><label>{0}</label><input><button>{1}</button></form>',
                        '<form class="login"><p>{0}</p><input type="text"><p>{1}</p></form>').format(pick(sentence, prose)(), word())
    comment = lambda: pick('<div class="comment"><b>{}</b><p>{}</p></div>', '<li class="comment"><span>{}</span><p>{}</p></li>',
                           "<article class=\"comment\"><h4>{}</h4><p>{}</p></article>").format(word(), prose())
    comments = lambda: pick('<section id="comments"><h3>Comments</h3>{}</section>', '<div class="comments">{}</div>',
                            '<ol class="comment-list">{}</ol>').format("".join(comment() for _ in range(rng.integers(1, 6))))

    def paragraph() -> str:
        text = _MAIN + (prose() if chance(0.85) else sentence(1, 4))
        if chance(0.2):
            text += f' <a href="/{word()}">{word()}</a> {word()}'
        return pick("<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<p>{}<br></p>", "<div>{}</div>", "<blockquote>{}</blockquote>",
                    "<ul><li>{}</li></ul>", "<pre>{}</pre>", "<h2>{}</h2>", "<table><tr><td>{}</td></tr></table>").format(text)

    title = lambda: pick("<h1>{}</h1>", "<h1>{}</h1>", "<header><h1>{}</h1></header>", "<h2>{}</h2>").format(_MAIN + sentence(2, 12))
    aside = lambda: many((advert, side, notice), 0.1)
    body = title() * chance(0.85) + "".join(paragraph() + aside() for _ in range(rng.integers(1, 13)))
    article = pick("<article>{}</article>", "<article>{}</article>", "<main>{}</main>", '<div class="content">{}</div>', '<div id="article-body">{}</div>',
                   '<main><article class="post">{}</article></main>', '<section class="entry-content">{}</section>', "<div>{}</div>").format(body)
    before, after = many((head, menu, notice, advert, side, form), 0.5), many((comments, side, form, advert, notice, menu, foot), 0.5)
    return f"<html><head><title>{word()}</title></head><body>{before}{article}{after}</body></html>"


def labelled_page(rng: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    blocks = read_blocks(composed_page(rng))
    labels = np.array([_MAIN in block.text for block in blocks])
    return [Block(b.path, b.text.replace(_MAIN, ""), b.link_chars) for b in blocks], labels


@lru_cache(maxsize=1)
def trained_labeller(seed: int = 17) -> Labeller:
    rng, labeller = np.random.default_rng(seed), Labeller(seed)
    adam = Adam(labeller.weights, 0.02)
    for step in range(STEPS):
        pages = [labelled_page(rng) for _ in range(BATCH)]
        gradients = labeller.gradients(describe([blocks for blocks, _ in pages]), np.concatenate([own for _, own in pages]))
        adam.step(gradients, share=1 - 0.9 * step / STEPS)
    return labeller


def extract(pages: list[str], labeller: Labeller) -> list[str]:
    """Main text of each page, its blocks joined by line ends; empty if there is none."""
    blocks = [read_blocks(page) for page in pages]
    texts = [""] * len(pages)
    # Pages of similar length go together, so that little of a group is padding.
    order = sorted((i for i, own in enumerate(blocks) if own), key=lambda i: len(blocks[i]))
    while order:
        count = max(1, min(len(order), BLOCKS_AT_ONCE // len(blocks[order[-1]]), 256))
        group, order = order[-count:], order[:-count]
        labels = iter(labeller.label(describe([blocks[i] for i in group])).tolist())
        for i in group:
            texts[i] = "\n".join([block.text for block in blocks[i] if next(labels)])
    return texts


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages (page_id, url, html)``.

    White space inside a block becomes one space.  A null or empty page, and one
    without an article, has an empty text.
    """
    labeller = pages.sparkSession.sparkContext.broadcast(trained_labeller())

    def extracted(batches):
        for batch in batches:
            html, texts, part, size = batch.column(2).to_pylist(), [], [], 0
            for page in html:
                part.append(page or "")
                size += len(part[-1])
                if size > 1 << 20:
                    texts += extract(part, labeller.value)
                    part, size = [], 0
            texts += extract(part, labeller.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extracted, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_main_text(read_columns(spark, tables_dir, "pages", "page_id", "url", "html"))
