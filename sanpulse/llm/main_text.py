"""Main text of web pages by a linear-chain conditional random field.

A page is cut into leaf blocks: runs of text that no block element interrupts.
Each block is described by the tags and names of the elements around it and by
the shape of its text. The field weighs these features together with how labels
follow each other, is fitted on labelled pages, and the likeliest labels of all
blocks of a page are found by the Viterbi algorithm.

Scripts, styles, comments in the markup, titles and form controls are no text.
Character references are decoded and white space inside a block becomes one
space.

Defined results for odd input: a null or empty page gives an empty text, as does
a page without an article; markup may be broken off anywhere. Pages are read
whole and one by one, so a worker needs memory for a few copies of the longest
page. Rows may repeat; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanpulse.llm.common import python_ready, read_table, spare
from sanpulse.llm.page_layouts import LABEL, labelled_pages

# Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that do not interrupt a run of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements whose content is never text of the page.
SILENT = frozenset("script style title noscript template textarea select button svg math iframe object audio video canvas datalist".split())
# Elements that say nothing about the role of their content.
NEUTRAL = frozenset("html body div span p br b i em strong a font small".split())
# How much of what an element says is left for content inside a further named element.
FADE = 0.3
# What a new element of a kind closes: open elements of these tags, up to the nearest of the others.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
HOLDS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table", "tr"), "th": ("table", "tr"), "option": ("select",)}
P_STAYS_IN = ("td", "th", "button", "object")


@dataclass
class Block:
    text: str
    around: object
    features: tuple[str, ...]
    main: bool


def element_names(tag: str, attributes: list[tuple[str, str | None]], in_article: bool) -> tuple[str, ...]:
    """The features of an element: its tag and the beginnings of the words in its class, id and role."""
    if tag in ("html", "body"):
        return ()
    own = [] if tag in NEUTRAL else [f"{tag} in article" if in_article and tag in ("header", "footer") else tag]
    for name, value in attributes:
        if value and name in ("class", "id", "role", "itemprop"):
            own.extend(f".{word[:6].lower()}" for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", value))
    return tuple(dict.fromkeys(own))


def text_features(text: str, linked: int, leaf: str, title: str) -> tuple[str, ...]:
    """The shape of a block's text: length, share of links, how it ends, its element."""
    size = len(text)
    found = [f"words {min(7, (text.count(' ') + 1).bit_length())}", f"links {4 * linked // size}", f"leaf {leaf}"]
    if text[-1] in ".!?:;\"'»”…)":
        found.append("ends like a sentence")
    if "©" in text:
        found.append("copyright")
    if size > 3 and title.startswith(text[:60]):
        found.append("page title")
    return tuple(found)


class _Page(HTMLParser):
    """Collects the leaf blocks; `add` folds the features of each element into a value that its content inherits."""

    def __init__(self, start: object, add: Callable[[object, tuple[str, ...]], object]):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.add = add
        self.stack = [("", start, False)]
        self.open = Counter()
        self.silent = 0
        self.title: list[str] = []
        self.parts: list[str] = []
        self.linked = 0
        self.place = self.stack[0]
        self.leaf = ""

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            features = text_features(text, min(self.linked, len(text)), self.leaf, " ".join("".join(self.title).split()))
            self.blocks.append(Block(text, self.place[1], features, self.place[2]))
        self.parts, self.linked = [], 0

    def pop_to(self, tags: tuple[str, ...], stops: tuple[str, ...] = ()) -> None:
        """Close the nearest open element of these tags with all it holds, unless one of the stops comes first."""
        if any(self.open[tag] for tag in tags):
            for depth in range(len(self.stack) - 1, 0, -1):
                tag = self.stack[depth][0]
                if tag in stops:
                    return
                if tag in tags:
                    for closed, _, _ in self.stack[depth:]:
                        self.open[closed] -= 1
                        self.silent -= closed in SILENT
                    del self.stack[depth:]
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            if tag == "br":
                self.parts.append(" ")
                return
            self.flush()
            self.pop_to(ENDS[tag], HOLDS[tag]) if tag in ENDS else self.pop_to(("p",), P_STAYS_IN)
        if tag in VOID:
            return
        _, value, main = self.stack[-1]
        names = element_names(tag, attrs, self.open["article"] > 0)
        label = [marked != "no" for name, marked in attrs if name == LABEL]
        self.stack.append((tag, self.add(value, names) if names else value, label[0] if label else main))
        self.open[tag] += 1
        self.silent += tag in SILENT

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # as browsers do, the slash is ignored

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        self.pop_to((tag,))

    def handle_data(self, data: str) -> None:
        if self.open["title"] and not self.open["svg"]:
            self.title.append(data)
        if self.silent:
            return
        if not self.parts:
            self.place = self.stack[-1]
            self.leaf = next((tag for tag, _, _ in reversed(self.stack) if tag not in INLINE), "")
        self.parts.append(data)
        if self.open["a"]:
            self.linked += len(data)


def _listed(inherited: tuple[tuple[str, float], ...], names: tuple[str, ...]) -> tuple[tuple[str, float], ...]:
    return (*((name, share * FADE) for name, share in inherited), *((name, 1.0) for name in names))


def page_blocks(html: str | None, start: object = (), add: Callable[[object, tuple[str, ...]], object] = _listed) -> list[Block]:
    """The leaf blocks of a page in order; `around` lists the features of the elements around each, with their shares."""
    page = _Page(start, add)
    page.feed(html or "")
    page.close()
    page.flush()
    return page.blocks


@dataclass
class ChainField:
    """Weights of the features for label 1, and of each label after each other label; the first row is for the page's first block."""

    weights: dict[str, float]
    follow: np.ndarray

    def labels(self, scores: list[float]) -> list[int]:
        """The likeliest labels of a page's blocks, by the Viterbi algorithm; label 0 wins ties."""
        (first0, first1), (stay0, rise), (fall, stay1) = self.follow.tolist()
        best0 = best1 = 0.0
        came: list[tuple[int, int]] = []
        for place, score in enumerate(scores):
            if place == 0:
                best0, best1 = first0, first1 + score
                continue
            from0 = int(best1 + fall > best0 + stay0), int(best1 + stay1 > best0 + rise)
            best0, best1 = max(best0 + stay0, best1 + fall), max(best0 + rise, best1 + stay1) + score
            came.append(from0)
        label = int(best1 > best0)
        found = [label] if scores else []
        for step in reversed(came):
            label = step[label]
            found.append(label)
        return found[::-1]

    def labelled(self, html: str | None) -> tuple[list[Block], list[int]]:
        """The blocks of a page and the label of each."""
        known = self.weights.get
        total = lambda names: sum(known(name, 0.0) for name in names)
        blocks = page_blocks(html, 0.0, lambda inherited, names: FADE * inherited + total(names))
        return blocks, self.labels([known("", 0.0) + block.around + total(block.features) for block in blocks])

    def main_text(self, html: str | None) -> str:
        blocks, labels = self.labelled(html)
        return " ".join(block.text for block, label in zip(blocks, labels, strict=True) if label)


def _expected(scores: np.ndarray, inside: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of label 1 per block and expected number of each pair of neighbouring labels, by the forward-backward algorithm over padded pages."""
    pages, longest = scores.shape
    emit = np.stack([np.zeros_like(scores), scores], axis=2)
    ahead = np.zeros((pages, longest, 2))
    behind = np.zeros((pages, longest, 2))
    ahead[:, 0] = follow[0] + emit[:, 0]
    for t in range(1, longest):
        step = np.logaddexp(ahead[:, t - 1, :1] + follow[1], ahead[:, t - 1, 1:] + follow[2]) + emit[:, t]
        ahead[:, t] = np.where(inside[:, t, None], step, ahead[:, t - 1])
    for t in range(longest - 2, -1, -1):
        later = emit[:, t + 1] + behind[:, t + 1]
        step = np.stack([np.logaddexp(*(follow[label] + later).T) for label in (1, 2)], axis=1)
        behind[:, t] = np.where(inside[:, t + 1, None], step, 0)
    total = np.logaddexp(*ahead[:, -1].T)
    chance = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * inside
    pairs = np.zeros((3, 2))
    pairs[0] = [(1 - chance[:, 0]).sum(), chance[:, 0].sum()]
    both = inside[:, 1:]
    for a in (0, 1):
        for b in (0, 1):
            joint = ahead[:, :-1, a] + follow[a + 1, b] + emit[:, 1:, b] + behind[:, 1:, b] - total[:, None]
            pairs[a + 1, b] = np.exp(joint[both]).sum()
    return chance, pairs


def fit_field(pages: list[str], ridge: float = 0.02, steps: int = 200, rate: float = 0.1) -> ChainField:
    """The field under which the labels of the pages are likeliest, by gradient steps of adapted length."""
    parsed = [found for found in map(page_blocks, pages) if found]
    described = [[[("", 1.0), *block.around, *((name, 1.0) for name in block.features)] for block in page] for page in parsed]
    names = {name: place for place, name in enumerate(sorted({name for page in described for block in page for name, _ in block}))}
    longest = max(map(len, parsed))
    inside = np.array([[t < len(page) for t in range(longest)] for page in parsed])
    truth = np.array([[t < len(page) and page[t].main for t in range(longest)] for page in parsed])
    table = np.zeros((int(inside.sum()), len(names)))
    for row, block in enumerate(block for page in described for block in page):
        for name, share in block:
            table[row, names[name]] += share
    seen = np.zeros((3, 2))
    for page in parsed:
        before = 0
        for block in page:
            seen[before, int(block.main)] += 1
            before = int(block.main) + 1
    weights = np.zeros(len(names) + 6)
    speed, size = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        scores = np.zeros(inside.shape)
        scores[inside] = table @ weights[:-6]
        chance, pairs = _expected(scores, inside, weights[-6:].reshape(3, 2))
        slope = np.r_[table.T @ (truth[inside] - chance[inside]), (seen - pairs).ravel()] - ridge * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.999 * size + 0.001 * slope**2
        weights += rate * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)
    return ChainField({name: float(weights[place]) for name, place in names.items()}, weights[-6:].reshape(3, 2))


def with_main_text(pages: DataFrame, labelled: list[str] | None = None, html_column: str = "html", text: str = "main_text") -> DataFrame:
    """The pages with their main text in a new column, whose name is lengthened if it is taken.

    `labelled` are pages whose main text carries the attribute `data-main`; a
    few hundred are enough, and they are read on the driver.
    """
    python_ready(pages.sparkSession)
    field = fit_field(labelled if labelled is not None else labelled_pages())

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(field.main_text, na_action=None)

    return pages.withColumn(spare(pages.columns, text), extracted(html_column))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = with_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
