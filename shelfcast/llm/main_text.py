"""Extract the main text of web pages with a linear-chain conditional random field.

A page is the sequence of its leaf blocks. Every block has features from the
elements around it and from its text; the chain also learns how main and other
blocks follow each other. Weights are trained on labelled pages, and Viterbi
decoding finds the most likely labels of a whole page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.labelled_pages import labelled_pages

HIDDEN = frozenset("script style head title template noscript textarea select option button svg iframe object canvas".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter nobr q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
#: What may stand in a head. Anything else ends it, as its end tag may be missing.
IN_HEAD = frozenset("base link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_NEXT = {"p": (), "li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "td": ("table",), "th": ("table",), "tr": ("table",)}
# So many of the block elements around a text are near, and speak for themselves;
# of those further out only their names count.
NEAR = 3
STEPS = 300
PENALTY = 0.02

_NAME = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


class Block(NamedTuple):
    text: str
    features: frozenset[str]
    main: bool


class _Open(NamedTuple):
    tag: str
    names: tuple[str, ...]
    main: bool


class _Blocks(HTMLParser):
    """Collects leaf blocks: text between the starts and ends of block elements.

    What is open is counted as it changes, so the work does not grow with depth.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = []
        self.tags: Counter[str] = Counter()
        self.around: list[_Open] = []
        self.far: Counter[str] = Counter()
        self.hidden = 0
        self.text: list[str] = []
        self.linked = 0
        self.blocks: list[Block] = []

    def _end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            near = {f"near:{name}" for element in self.around[-NEAR:] for name in (f"<{element.tag}>", *element.names)}
            features = near | {f"far:{name}" for name in self.far} | {
                f"words:{min(text.count(' ') + 1, 64).bit_length()}",
                f"stops:{min(sum(map(text.count, '.,;?!')), 3)}",
                f"linked:{round(2 * self.linked / len(text))}",
            }
            if "©" in text:
                features.add("copyright")
            self.blocks.append(Block(text, frozenset(features), bool(self.open) and self.open[-1].main))
        self.text, self.linked = [], 0

    def _count(self, element: _Open, change: int) -> None:
        self.far.update(dict.fromkeys(element.names, change))
        for name in element.names:
            if not self.far[name]:
                del self.far[name]

    def _push(self, element: _Open) -> None:
        self.open.append(element)
        self.tags[element.tag] += 1
        self.hidden += element.tag in HIDDEN
        if element.tag not in INLINE and element.tag not in ("html", "body"):
            self.around.append(element)
            if len(self.around) > NEAR:
                self._count(self.around[-NEAR - 1], 1)

    def _close(self, at: int) -> None:
        while len(self.open) > at:
            element = self.open.pop()
            self.tags[element.tag] -= 1
            self.hidden -= element.tag in HIDDEN
            if self.around and self.around[-1] is element:
                if len(self.around) > NEAR:
                    self._count(self.around[-NEAR - 1], -1)
                self.around.pop()

    def _end_head(self, innermost: bool) -> None:
        """Close an open head; with ``innermost`` only if nothing inside it is open."""
        if self.tags["head"]:
            tags = [element.tag for element in (self.open[-1:] if innermost else self.open)]
            if "head" in tags:
                self._close(len(self.open) - len(tags) + tags.index("head"))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden and tag not in IN_HEAD:
            self._end_head(innermost=tag != "body")
        if tag not in INLINE:
            self._end_block()
            # A paragraph ends where the next block begins; items, cells and rows
            # end at the next of their kind in the same list or table.
            for i in range(len(self.open) - 1, -1, -1):
                other = self.open[i].tag
                if other == "p" and tag not in HIDDEN or other == tag and tag in CLOSED_BY_NEXT:
                    self._close(i)
                    break
                if other not in INLINE and (other in CLOSED_BY_NEXT.get(tag, ()) or tag not in CLOSED_BY_NEXT):
                    break
        elif tag == "br":
            self.text.append(" ")
        if tag not in VOID:
            values = dict(attrs)
            names = f"{values.get('class') or ''} {values.get('id') or ''} {values.get('role') or ''}".lower()
            names = {f".{name}" for name in names.split()} | {f"~{name}" for name in _NAME.findall(names)}
            mark = values.get("data-main")
            main = mark == "1" if mark else bool(self.open) and self.open[-1].main
            self._push(_Open(tag, tuple(names), main))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for i in range(len(self.open) - 1, -1, -1) if self.tags[tag] else ():
            if self.open[i].tag == tag:
                self._close(i)
                break
            if tag in INLINE and self.open[i].tag not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self.hidden and not data.isspace():
            self._end_head(innermost=True)
        if not self.hidden:
            self.text.append(data)
            if self.tags["a"]:
                self.linked += len(data.strip())


def leaf_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order, white space runs as one space."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return parser.blocks


class TextModel(NamedTuple):
    """weights: how much each feature speaks for main text; follow[i, j]: how
    well label j follows label i; first: how well each label starts a page."""

    weights: dict[str, float]
    follow: np.ndarray
    first: np.ndarray

    def labels(self, blocks: Sequence[Block]) -> list[bool]:
        """The most likely labels of a page's blocks (Viterbi)."""
        ((stay_other, to_main), (to_other, stay_main)), (other, main) = self.follow.tolist(), self.first.tolist()
        back = []
        for i, block in enumerate(blocks):
            if i:
                back.append((main + to_other > other + stay_other, main + stay_main >= other + to_main))
                other, main = max(other + stay_other, main + to_other), max(other + to_main, main + stay_main)
            main += sum(self.weights.get(name, 0.0) for name in block.features)
        out = [main > other]
        for from_main in reversed(back):
            out.append(from_main[out[-1]])
        return out[::-1] if blocks else []

    def extract(self, html: str | None) -> str:
        blocks = leaf_blocks(html)
        return "\n".join(block.text for block, main in zip(blocks, self.labels(blocks)) if main)


def _total(scores: np.ndarray, axis: int) -> np.ndarray:
    """log(sum(exp(scores))) over an axis of two."""
    return np.logaddexp(np.take(scores, 0, axis), np.take(scores, 1, axis))


def train_text_model(pages: Sequence[str] | None = None, steps: int = STEPS, penalty: float = PENALTY) -> TextModel:
    """Fit the field to ``pages`` (default: ``labelled_pages()``) by gradient ascent on
    the penalised log-likelihood. The pages are a small set by nature, so this runs
    where it is called; all of them are passed through together, block by block."""
    chains = [chain for page in pages or labelled_pages() if (chain := leaf_blocks(page))]
    names = sorted({name for chain in chains for block in chain for name in block.features})
    number = {name: i for i, name in enumerate(names)}
    count, length = len(chains), max(map(len, chains))
    inputs = np.zeros((count, length, len(names)), np.float32)
    real, truth = np.zeros((count, length), bool), np.zeros((count, length), int)
    for i, chain in enumerate(chains):
        for j, block in enumerate(chain):
            inputs[i, j, [number[name] for name in block.features]] = 1
            real[i, j], truth[i, j] = True, block.main
    flat, labels = inputs.reshape(-1, len(names)), np.eye(2)[truth] * real[..., None]
    pairs = real[:, 1:, None, None]
    seen = (labels[:, :-1, :, None] * labels[:, 1:, None, :]).sum((0, 1))
    weights, follow, first = np.zeros(len(names)), np.zeros((2, 2)), np.zeros(2)
    speed = [np.full_like(x, 1e-8) for x in (weights, follow, first)]
    for _ in range(steps):
        own = np.zeros((count, length, 2))
        own[..., 1] = (flat @ weights.astype(np.float32)).reshape(count, length)
        ahead, behind = own.copy(), np.zeros_like(own)
        ahead[:, 0] += first
        for t in range(1, length):  # behind a chain's end its last scores are carried on
            ahead[:, t] = np.where(real[:, t, None], own[:, t] + _total(ahead[:, t - 1, :, None] + follow, 1), ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            behind[:, t] = np.where(real[:, t + 1, None], _total(follow + (own + behind)[:, t + 1, None, :], 2), 0)
        total = _total(ahead[:, -1], 1)[:, None, None]
        chance = np.exp(ahead + behind - total) * real[..., None]
        both = np.exp(ahead[:, :-1, :, None] + follow + (own + behind)[:, 1:, None, :] - total[..., None]) * pairs
        slopes = [
            (truth * real - chance[..., 1]).ravel() @ flat - penalty * weights,
            seen - both.sum((0, 1)) - penalty * follow,
            (labels[:, 0] - chance[:, 0]).sum(0) - penalty * first,
        ]
        for value, slope, past in zip((weights, follow, first), slopes, speed):
            past += slope**2
            value += 0.5 * slope / np.sqrt(past)
    return TextModel(dict(zip(names, weights.tolist())), follow, first)


def main_text(spark: SparkSession, model: TextModel, html: str) -> Column:
    """Main text of the page in column ``html``: its blocks in page order, one
    per line. Empty for null and empty pages and for pages without any."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([shared.value.extract(page.as_py()) for page in pages], pa.string())

    return extract(F.coalesce(F.col(html), F.lit("")))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    texts = pages.select("page_id", "url", main_text(spark, train_text_model(), "html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
