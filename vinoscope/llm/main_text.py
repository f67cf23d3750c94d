"""Extract the main text of web pages with a linear-chain conditional random field.

A page is cut into leaf blocks: runs of text that no block element interrupts.
Each block is described by the tags and class names it lies in and by its
length, links and punctuation. The model scores blocks and transitions between
neighbours, and Viterbi decoding picks the most likely labelling of the page.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from .page_layouts import labelled_pages

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^'\">]|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?/][^>]*+>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub "
                   "sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when one of the same group begins.
SIBLINGS = {tag: group for group in (("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("option",)) for tag in group}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol "
                           "p pre section table ul".split())
ROUNDS, STEP = 12, 0.3  # passes over the labelled pages, and how far each example moves a weight
PAGE_SCHEMA = "page_id long, url string, text string, n_chars long"


class Block(NamedTuple):
    text: str
    features: tuple[str, ...]
    marks: str  # attributes of the elements around it, outermost first


def _text_features(text: str, linked: int, tag: str) -> tuple[str, ...]:
    return (f"length {min(8, len(text).bit_length())}", f"links {min(4, 4 * linked // max(1, len(text)))}", f"in {tag}",
            "sentence" if text[-1] in ".!?:。" else "no sentence", "copyright" if "©" in text else "no copyright")


def page_blocks(page: str) -> list[Block]:
    """Leaf blocks of a page in order, with character references decoded and blanks joined."""
    blocks: list[Block] = []
    path: list[tuple[str, tuple[str, ...], str]] = [("", (), "")]  # tag, features and attributes down to it
    parts: list[str] = []
    linked, in_link, last = 0, 0, 0

    def flush() -> None:
        nonlocal linked
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                outer = next((entry for entry in reversed(path) if entry[0] not in INLINE), path[0])
                blocks.append(Block(text, outer[1] + _text_features(text, linked, outer[0]), path[-1][2]))
            parts.clear()
        linked = 0

    def close(tags: tuple[str, ...]) -> None:
        for k in range(len(path) - 1, 0, -1):
            if path[k][0] in tags:
                del path[k:]
                return
            if path[k][0] in ("table", "ul", "ol", "select") and tags[0] in SIBLINGS:
                return

    for found in MARKUP.finditer(page):
        if found.start() > last:
            parts.append(page[last:found.start()])
            linked += (found.start() - last) * (in_link > 0)
        last = found.end()
        if not (tag := found["tag"]):
            continue
        tag = tag.lower()
        if tag not in INLINE:
            flush()
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = 0 if found["close"] else 1
        if found["close"]:
            close((tag,))
        elif tag not in VOID:
            if tag in ENDS_PARAGRAPH:
                close(("p",))
            elif tag in SIBLINGS:
                close(SIBLINGS[tag])
            attrs = found["attrs"]
            names = " ".join("".join(m) for m in NAMES.findall(attrs)).lower() if attrs else ""
            own = () if tag in INLINE else (f"under {tag}", *(f"named {n}" for n in set(re.findall(r"[a-z]+", names))))
            path.append((tag, path[-1][1] + own, path[-1][2] + attrs))
    parts.append(page[last:])
    flush()
    return blocks


class BlockLabeller:
    """Two labels, main text and the rest, with weights for features and transitions."""

    def __init__(self):
        self.weights: dict[str, float] = defaultdict(float)
        self.stay = [0.0, 0.0]  # added when a block has the label of the one before: rest, main text

    def scores(self, blocks: list[Block]) -> list[float]:
        get = self.weights.get
        return [sum([get(f, 0.0) for f in block.features]) for block in blocks]

    def labels(self, blocks: list[Block]) -> list[bool]:
        """Most likely labels, by Viterbi's algorithm."""
        rest, main, back = 0.0, 0.0, []
        for score in self.scores(blocks):
            to_rest, to_main = rest + self.stay[0] < main, main + self.stay[1] >= rest
            back.append((to_rest, to_main))
            rest, main = max(rest + self.stay[0], main), max(main + self.stay[1], rest) + score
        label, out = main > rest, []
        for step in reversed(back):
            out.append(label)
            label = step[label]
        return out[::-1]

    def learn(self, blocks: list[Block], truth: list[bool], step: float) -> None:
        """One gradient step on the log-likelihood of a labelled page."""
        scores, (rest_stay, main_stay) = self.scores(blocks), map(math.exp, self.stay)
        forward, backward = [], [(1.0, 1.0)]
        for k, score in enumerate(scores):
            rest, main = forward[-1] if k else (1.0, 0.0)
            rest, main = (rest * rest_stay + main, rest + main * main_stay) if k else (1.0, 1.0)
            main *= math.exp(min(30.0, max(-30.0, score)))
            forward.append((rest / (rest + main), main / (rest + main)))
        for score in scores[:0:-1]:
            rest, main = backward[-1][0], backward[-1][1] * math.exp(min(30.0, max(-30.0, score)))
            rest, main = rest * rest_stay + main, rest + main * main_stay
            backward.append((rest / (rest + main), main / (rest + main)))
        backward.reverse()
        for k, (block, label) in enumerate(zip(blocks, truth)):
            (a, b), (c, d) = forward[k], backward[k]
            change = step * (label - b * d / (a * c + b * d))
            for feature in block.features:
                self.weights[feature] += change
            if k:
                (a, b), main = forward[k - 1], math.exp(min(30.0, max(-30.0, scores[k]))) * d
                both = a * rest_stay * c, b * main_stay * main
                total = sum(both) + a * main + b * c
                for side in (0, 1):
                    seen = truth[k - 1] == label == bool(side)
                    self.stay[side] += step * (seen - both[side] / total)


def block_truth(block: Block) -> bool:
    """Whether the innermost mark around a block of a labelled page says main text."""
    marks = re.findall(r"\b(main|rest)\b(?!')", block.marks)
    return bool(marks) and marks[-1] == "main"


@lru_cache(maxsize=1)
def trained_labeller() -> BlockLabeller:
    """A model fitted to the labelled layouts; takes a few seconds, once per process."""
    model = BlockLabeller()
    pages = [page_blocks(page) for page in labelled_pages()]
    for turn in range(ROUNDS):
        for blocks in pages:
            model.learn(blocks, [block_truth(block) for block in blocks], STEP / (1 + turn))
    return model


def extracted_text(page: str | None, model: BlockLabeller) -> str:
    """Main text of a page, one line for each block; empty if there is none."""
    blocks = page_blocks(page or "")
    return "\n".join(block.text for block, main in zip(blocks, model.labels(blocks)) if main)


def main_texts(pages: DataFrame, model: BlockLabeller | None = None) -> DataFrame:
    """Main text of all ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    Null or empty html and pages without main text give an empty text;
    repeated pages are each extracted. The model is small: it knows the words
    of the labelled layouts and no others.
    """
    model = model or trained_labeller()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extracted_text(page.as_py(), model) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, PAGE_SCHEMA)
