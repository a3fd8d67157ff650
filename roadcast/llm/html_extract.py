"""Main text of web pages by a conditional random field over the page's text blocks.

A page is cut into leaf blocks: text between the tags that break lines. Each
block is described by its ancestors' tags and class names and by its text. A
linear-chain field, trained on labelled pages, labels the blocks as main text
or not; Viterbi decoding finds the best sequence for the whole page.
"""

from __future__ import annotations

import functools
import random
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.text import read_table
from roadcast.session import ship_package

# Elements whose text flows in a line, elements without content, and elements whose content is never shown as text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head iframe math noscript object script style svg template title".split())
# Start tags that end open elements whose end tag was left out, unless one of the last elements was opened in between.
CELLS, ROWS, SECTIONS = ("td", "th"), ("td", "th", "tr"), ("td", "th", "tr", "tbody", "thead", "tfoot")
IMPLIED = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
           "option": (("option",), ("select", "datalist")), "optgroup": (("option", "optgroup"), ("select",)),
           "td": (CELLS, ("table",)), "th": (CELLS, ("table",)), "tr": (ROWS, ("table",)),
           "tbody": (SECTIONS, ("table",)), "thead": (SECTIONS, ("table",)), "tfoot": (SECTIONS, ("table",))}
IN_HEAD = set("base link meta noscript script style template title".split())  # all others end the head
MAIN = "\x01"  # marks main text in the labelled pages
NOWHERE = ("", frozenset(), frozenset())


class Blocks(HTMLParser):
    """Collects (text, ancestor words, characters in links) of each leaf block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Tag of each open element, the words of all elements around its content and those of the nearest named one.
        # Elements that add no word share the set of the one around them.
        self.open: list[tuple[str, frozenset[str], frozenset[str]]] = []
        self.places: dict[str, list[int]] = defaultdict(list)  # where the open elements of each tag stand in ``open``
        self.breaking: list[int] = []  # where those stand that break lines
        self.hidden = 0
        self.links = 0
        self.text: list[str] = []
        self.linked = 0
        self.found: list[tuple[str, frozenset[str], int]] = []

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                _, words, nearest = self.open[-1] if self.open else NOWHERE
                self.found.append((text, words | nearest, self.linked))
            self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
            if tag == "p":
                self._close("p")
        if tag == "body" or (tag not in IN_HEAD and self._in_head()):
            self._close("head")
        if tag in IMPLIED:
            ended, bounds = IMPLIED[tag]
            bound = max(self._last(name) for name in bounds)
            open_now = [self.places[name][bisect_right(self.places[name], bound):] for name in ended]
            if any(open_now):
                self._cut(min(places[0] for places in open_now if places))
        if tag == "br":
            self.text.append(" ")
        if tag in EMPTY:
            return
        named = [word for name, value in attrs if name in ("class", "id", "role") and value
                 for word in re.findall(r"[a-z]+", value.lower())]
        _, around, nearest = self.open[-1] if self.open else NOWHERE
        words = around.union(named, () if tag in INLINE else ("<" + tag,))
        if named and tag not in INLINE:
            nearest = frozenset("in " + word for word in named)
        self.places[tag].append(len(self.open))
        if tag not in INLINE:
            self.breaking.append(len(self.open))
        self.open.append((tag, around if len(words) == len(around) else words, nearest))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def _last(self, tag):
        """Where the innermost open element of a tag stands; -1 if there is none."""
        return self.places[tag][-1] if self.places[tag] else -1

    def _in_head(self):
        return bool(self.open) and self.open[-1][0] == "head"

    def _cut(self, place):
        """End the open elements from a place on."""
        while len(self.open) > place:
            name = self.open.pop()[0]
            self.places[name].pop()
            if name not in INLINE:
                self.breaking.pop()
            self.hidden -= name in HIDDEN
            self.links -= name == "a"

    def _close(self, tag):
        place = self._last(tag)
        if place >= 0 and (tag != "p" or place == self.breaking[-1]):
            self._cut(place)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        self._close(tag)

    def handle_data(self, data):
        if self._in_head() and data.strip():
            self._close("head")
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked += len(data.strip())


def page_blocks(html: str) -> list[tuple[str, frozenset[str], int]]:
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.found


def block_features(text: str, ancestors: frozenset[str], linked: int) -> set[str]:
    share = linked / len(text)
    return {*ancestors, f"links {min(3, int(share * 4))}", f"length {min(6, len(text).bit_length() // 2)}",
            "sentence" if text[-1] in ".!?:\"'”»…" else "no stop", *(["sign"] if text[0] in "©®→»|" else [])}


def labelled_pages(count: int = 500, seed: int = 7) -> list[str]:
    """Pages with known main text (marked), built from the layouts and names that sites commonly use."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("aeioubcdlmnrst") for _ in range(r.randint(2, 9)))
    words = lambda a, b: " ".join(word() for _ in range(r.randint(a, b)))
    sentences = lambda a, b: " ".join(words(2, 16).capitalize() + "." for _ in range(r.randint(a, b)))
    items = lambda: "".join(f"<li><a href='/'>{words(1, 4)}</a></li>" for _ in range(r.randint(2, 8)))
    named = lambda names: r.choice(("class", "id")) + f"='{r.choice(names.split())}'"
    any_text = lambda: r.choice((items, lambda: f"<p>{sentences(1, 5)}</p>", lambda: f"<p>{words(2, 8)}</p>",
                                 lambda: f"<h3>{words(1, 4)}</h3><p>{sentences(1, 3)}</p>", lambda: sentences(1, 3)))()

    def around(kind: str) -> str:
        tag, names = {
            "menu": ("nav", "nav menu navbar navigation breadcrumb"), "head": ("header", "header masthead top banner"),
            "foot": ("footer", "footer copyright bottom legal"), "side": ("aside", "sidebar aside widget related"),
            "ad": ("div", "ad ads advert advertisement sponsor promo sponsored"),
            "notice": ("div", "cookie consent notice banner popup newsletter modal alert"),
            "form": ("form", "form search login subscribe signup"),
            "comments": ("section", "comments comment replies reply discussion responses"),
            "share": ("div", "share social tags meta pagination")}[kind]
        body = f"<ul>{items()}</ul>" if kind == "menu" and r.random() < 0.7 else any_text() + any_text() * (r.random() < 0.4)
        if kind == "comments" and r.random() < 0.6:
            one = r.choice(("article", "li", "div"))
            body = "".join(f"<{one} {named('comment reply')}><p>{sentences(1, 4)}</p></{one}>" for _ in range(3))
        plain = tag != "div" and r.random() < 0.5
        return f"<{tag}>{body}</{tag}>" if plain else f"<{r.choice((tag, 'div'))} {named(names)}>{body}</div>"

    def article() -> str:
        parts = [f"<h1>{MAIN}{r.choice((words(2, 9), sentences(1, 1)))}</h1>"] if r.random() < 0.9 else []
        for _ in range(r.randint(1, 12)):
            kind = r.random()
            body = (f"<p>{MAIN}{sentences(1, 9)}</p>" if kind < 0.75 else f"<p>{MAIN}{words(1, 3)}.</p>" if kind < 0.8 else
                    f"<h2>{MAIN}{words(1, 7)}</h2>" if kind < 0.88 else f"<blockquote>{MAIN}{sentences(1, 3)}</blockquote>"
                    if kind < 0.92 else f"<ul><li>{MAIN}{words(2, 12)}</li><li>{MAIN}{sentences(1, 1)}</li></ul>"
                    if kind < 0.95 else f"<pre>{MAIN}{words(3, 9)}</pre>" if kind < 0.97 else
                    f"<table><tr><td>{MAIN}{words(1, 3)}</td><td>{MAIN}{words(1, 3)}</td></tr></table>")
            parts.append(body)
            if r.random() < 0.06:
                parts.append(around(r.choice(("ad", "share", "notice", "side", "form"))))
        if r.random() < 0.3:  # many sites put the readers' comments into the article's own container
            parts.append(around("comments") if r.random() < 0.5 else f"<ol {named('comments comment-list replies thread')}>" + "".join(
                f"<li>{r.choice(('', '<h4>' + words(1, 3) + '</h4>'))}<p>{sentences(1, 4)}</p></li>" for _ in range(r.randint(1, 4))) + "</ol>")
        text = "".join(parts)
        return r.choice((f"<article>{text}</article>", f"<article>{text}</article>", f"<main>{text}</main>",
                         f"<div {named('content article post entry story main text body')}>{text}</div>",
                         f"<main><article>{text}</article></main>", text))

    def page() -> str:
        before = [around(k) for k in r.sample(("menu", "head", "ad", "notice", "side", "form"), r.randint(0, 4))]
        after = [around(k) for k in r.sample(("foot", "comments", "ad", "share", "side", "form", "menu"), r.randint(0, 4))]
        return f"<html><body>{''.join(before)}{article() if r.random() < 0.97 else ''}{''.join(after)}</body></html>"

    return [page() for _ in range(count)]


class ChainModel:
    """Linear-chain conditional random field with the labels 0 (other) and 1 (main text)."""

    def __init__(self, names: dict[str, int], weights: np.ndarray, moves: np.ndarray):
        self.names, self.weights, self.moves = names, weights, moves

    def decode(self, blocks: list[set[str]]) -> list[int]:
        """The most probable labels, by Viterbi."""
        if not blocks:
            return []
        score, back = np.zeros(2), []
        for i, block in enumerate(blocks):
            own = self.weights[[self.names[f] for f in block if f in self.names]].sum(axis=0)
            steps = score[:, None] + (self.moves if i else 0)
            back.append(steps.argmax(axis=0))
            score = steps.max(axis=0) + own
        labels = [int(score.argmax())]
        for last in reversed(back[1:]):
            labels.append(int(last[labels[-1]]))
        return labels[::-1]


def train(pages: list[str], rounds: int = 150, penalty: float = 1e-3) -> ChainModel:
    """Maximise the labels' likelihood by gradient steps; all pages go through forward and backward sums together."""
    parsed = [[(block_features(t.replace(MAIN, ""), a, n), int(MAIN in t)) for t, a, n in page_blocks(page)
               if t != MAIN] for page in pages]
    parsed = [page for page in parsed if page]
    names = {f: i for i, f in enumerate(sorted({f for page in parsed for block, _ in page for f in block}))}
    n, longest = len(parsed), max(map(len, parsed))
    x, y = np.zeros((longest, n, len(names)), np.float32), np.zeros((longest, n), int)
    there = np.zeros((longest, n, 1), np.float32)
    for p, page in enumerate(parsed):
        for t, (block, label) in enumerate(page):
            x[t, p, [names[f] for f in block]] = 1
            y[t, p], there[t, p] = label, 1
    truth = np.eye(2, dtype=np.float32)[y] * there
    pairs = np.einsum("tni,tnj->ij", truth[:-1], truth[1:])
    params = [np.zeros((len(names), 2), np.float32), np.zeros((2, 2), np.float32)]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    total = lambda a, axis: np.logaddexp.reduce(a, axis=axis)
    for step in range(1, rounds + 1):
        weights, moves = params
        own = x @ weights
        ahead, behind = [own[0]], [np.zeros((n, 2), np.float32)]
        for t in range(1, longest):
            ahead.append(np.where(there[t] > 0, total(ahead[-1][:, :, None] + moves, 1) + own[t], ahead[-1]))
        for t in range(longest - 1, 0, -1):
            behind.append(np.where(there[t] > 0, total(moves + (own[t] + behind[-1])[:, None, :], 2), behind[-1]))
        ahead, behind = np.stack(ahead), np.stack(behind[::-1])
        z = total(ahead[-1], 1)[:, None]
        single = np.exp(ahead + behind - z) * there
        double = np.exp(ahead[:-1, :, :, None] + moves + (own[1:] + behind[1:])[:, :, None, :] - z[:, :, None]
                        ) * there[1:, :, :, None]
        gradients = [np.tensordot(x, truth - single, ((0, 1), (0, 1))) / n - penalty * weights,
                     (pairs - double.sum(axis=(0, 1))) / n - penalty * moves]
        for k, g in enumerate(gradients):
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            params[k] = params[k] + 0.1 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return ChainModel(names, *params)


@functools.cache
def default_model() -> ChainModel:
    return train(labelled_pages())


def _extractor(model: ChainModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part, texts = batch.slice(first, 256), []
                for html in part.column("html").to_pylist():
                    blocks = page_blocks(html or "")
                    labels = model.decode([block_features(*b) for b in blocks])
                    texts.append("\n\n".join(b[0] for b, label in zip(blocks, labels) if label))
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    return run


def main_texts(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """page_id, url and the page's main text: its blocks in order, joined by an empty line.

    White space inside a block becomes one space. A null or empty page, or one
    without main text, has an empty text. Repeated rows are extracted alike.
    """
    ship_package(pages.sparkSession)
    return pages.select("page_id", "url", "html").mapInArrow(
        _extractor(model or default_model()), "page_id long, url string, text string")


def page_texts(spark, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_texts(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
