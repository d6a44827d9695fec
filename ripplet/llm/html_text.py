"""Main-text extraction from HTML with a tree-structured graphical model.

A page becomes a tree: its elements, and a leaf for every block of text. Each node is content
or not. A node's own features (tag, words in class and id, length, share of links) pull it one
way; parent-child potentials tie it to its surroundings. Sum-product messages up and down the
tree give each node's exact probability of being content, and the weights are learned from
labelled pages by following the likelihood's gradient. The text blocks that are likelier content
than not make up the page's main text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplet.llm.batches import run_starts, text_slices
from ripplet.session import ship_package

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
HIDDEN = {"script", "style", "iframe", "textarea", "title", "svg", "select", "head"}
RAW = {"script", "style", "textarea", "title", "iframe", "xmp"}  # no tags inside
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var",
          "math", "mfrac", "mi", "mn", "mo", "mover", "mroot", "mrow", "ms", "msqrt", "mstyle", "msub",
          "msubsup", "msup", "mtext", "munder", "munderover", "semantics"}
WITHIN = {"button", "canvas", "noscript", "object", "template"}  # may stand in an open paragraph
# An opening tag of the key's kind ends an open element of these kinds, up to the given ancestors.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
        "th": ({"td", "th"}, {"tr", "table"})}
_MARK = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*'|["'])*+)>|<[!?/][^>]*>""",
                   re.S)
_NAMING = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LABEL = re.compile(r"\bdata-main\b")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE = re.compile(r"[.!?…。！？]")


class Page:
    """Nodes of one page, parents before children: ``parent``, ``depth``, ``features`` and, for the
    leaves, ``text``. ``marked`` tells which nodes lie inside an element with a ``data-main`` attribute."""

    def __init__(self, source: str):
        self.parent, self.depth, self.features = [-1], [0], [("root",)]
        self.text, self.marked = [None], [False]
        open_tags: list[tuple[str, int]] = [("", 0)]  # name, node of the nearest block
        pieces: list[str] = []
        linked = at = 0

        def flush() -> None:
            nonlocal linked
            words = " ".join(html.unescape("".join(pieces)).split()) if pieces else ""
            if words:
                node = open_tags[-1][1]
                size, links = len(words), linked / len(words)
                self._add(node, ("text", f"size={min(9, size.bit_length())}",
                                 f"links={'none' if links == 0 else 'some' if links < .5 else 'most'}",
                                 f"sentence={bool(_SENTENCE.search(words))}"), words, self.marked[node])
            pieces.clear()
            linked = 0

        for mark in _MARK.finditer(source):
            if mark.start() < at:  # inside raw text that was skipped
                continue
            piece = source[at:mark.start()]
            at = mark.end()
            if piece:
                pieces.append(piece)
                linked += len(piece) if any(t == "a" for t, _ in open_tags[-4:]) else 0
            name = (mark[2] or "").lower()
            if not name:
                continue
            if mark[1]:  # a closing tag
                depth = next((d for d in range(len(open_tags) - 1, 0, -1) if open_tags[d][0] == name), 0)
                if depth:
                    if any(t not in INLINE for t, _ in open_tags[depth:]):
                        flush()
                    del open_tags[depth:]
                continue
            if name in HIDDEN or name in VOID:
                if name == "br" or name == "hr":
                    pieces.append(" ")
                if name in HIDDEN and not mark[3].endswith("/"):
                    at = self._skip(source, name, at)
                continue
            if name in INLINE:
                open_tags.append((name, open_tags[-1][1]))
                continue
            flush()
            if name not in WITHIN:
                self._end_open(open_tags, name)
            words = {w.lower() for m in _NAMING.finditer(mark[3]) for w in _WORD.findall(m[m.lastindex])}
            above = open_tags[-1][1]
            node = self._add(above, (f"tag={name}", *sorted(f"word={w}" for w in words)), None,
                             self.marked[above] or bool(_LABEL.search(mark[3])))
            open_tags.append((name, node))
        pieces.append(source[at:])
        flush()

    def _add(self, parent: int, features: tuple[str, ...], text: str | None, marked: bool) -> int:
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        self.features.append(features)
        self.text.append(text)
        self.marked.append(marked)
        return len(self.parent) - 1

    @staticmethod
    def _skip(source: str, name: str, at: int) -> int:
        """Where the hidden element that opens before ``at`` ends. An unclosed head ends at the body."""
        ends = r"</head\s*>|(?=<body\b)" if name == "head" else rf"</{name}\s*>"
        if name == "head":  # its raw elements may hold anything, closing tags of the head included
            for inner in re.compile(r"<(script|style|title)\b[^>]*>.*?</\1\s*>|" + ends, re.S | re.I
                                    ).finditer(source, at):
                if not inner[1]:
                    return inner.end()
            return at
        found = re.compile(ends, re.I).search(source, at)
        return found.end() if found else len(source) if name in RAW else at

    @staticmethod
    def _end_open(open_tags: list[tuple[str, int]], name: str) -> None:
        """Close what a new block ends without a closing tag, such as an open paragraph."""
        kinds, limits = ENDS.get(name, (set(), {"table", "td", "th", "div", "article", "section"}))
        for depth in range(len(open_tags) - 1, 0, -1):
            tag = open_tags[depth][0]
            if tag in kinds or tag == "p":
                del open_tags[depth:]
                if tag != "p":
                    return
            elif tag in limits:
                return


class ContentModel:
    """Feature weights for "content", and parent-child potentials ``tie[parent, child]``."""

    def __init__(self, weights: dict[str, float], tie: np.ndarray):
        self.weights, self.tie = weights, tie
        self._known: dict[tuple[str, ...], float] = {}

    def pull(self, features: tuple[str, ...]) -> float:
        value = self._known.get(features)
        if value is None:
            value = sum(self.weights.get(f, 0.0) for f in features)
            if len(self._known) < 100_000:
                self._known[features] = value
        return value

    def main_texts(self, sources: list[str | None]) -> list[str]:
        """For each page, the text blocks that are likelier content than not, joined by spaces."""
        pages = [Page(source or "") for source in sources]
        local = np.array([self.pull(f) for p in pages for f in p.features])
        likely, _ = marginals(*_forest(pages), local, self.tie)
        chosen, out, at = (likely > 0.5).tolist(), [], 0
        for page in pages:
            out.append(" ".join(t for t, c in zip(page.text, chosen[at:]) if t and c)
                       if len(page.text) > 1 else "")
            at += len(page.text)
        return out


def _forest(pages: list[Page]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Parents of all pages' nodes under one numbering, and the nodes of each depth from 1 on."""
    sizes = np.array([len(p.parent) for p in pages], int)
    parent = np.concatenate([np.array(p.parent) for p in pages]) + np.repeat(run_starts(sizes), sizes)
    depth = np.concatenate([np.array(p.depth) for p in pages])
    order = np.argsort(depth, kind="stable")
    return parent, np.split(order, np.searchsorted(depth[order], np.arange(1, depth.max() + 1)))[1:]


def marginals(parent: np.ndarray, levels: list[np.ndarray], local: np.ndarray, tie: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Each node's probability of being content, and the expected count of each parent-child pair of
    states, by one pass of messages up the trees and one down. ``local``: pull towards content."""
    below = np.stack([np.zeros(len(parent)), local], 1)
    up = np.zeros_like(below)  # what a node tells its parent
    for nodes in reversed(levels):
        up[nodes] = np.logaddexp(tie[:, 0] + below[nodes, 0, None], tie[:, 1] + below[nodes, 1, None])
        for state in (0, 1):
            below[:, state] += np.bincount(parent[nodes], up[nodes, state], len(parent))
    belief, pairs = below.copy(), np.zeros((2, 2))
    for nodes in levels:
        rest = belief[parent[nodes]] - up[nodes]  # the parent's view without this child
        joint = rest[:, :, None] + tie + below[nodes][:, None, :]
        belief[nodes] = np.logaddexp(joint[:, 0], joint[:, 1])
        joint = np.exp(joint - joint.max((1, 2), keepdims=True))
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -60, 60))), pairs


def learn_content(labelled: list[str], steps: int = 150, penalty: float = 0.02) -> ContentModel:
    """Fit the model to pages whose content elements carry a ``data-main`` attribute (the attribute
    itself is not a feature). The gradient is observed minus expected counts."""
    pages = [Page(source) for source in labelled]
    features = [f for p in pages for f in p.features]
    names = sorted({name for f in features for name in f})
    index = {name: i for i, name in enumerate(names)}
    node = np.repeat(np.arange(len(features)), [len(f) for f in features])
    column = np.array([index[name] for f in features for name in f])
    parent, levels = _forest(pages)
    truth = np.array([m for p in pages for m in p.marked], int)
    children = np.concatenate(levels)
    observed = np.zeros((2, 2))
    np.add.at(observed, (truth[parent[children]], truth[children]), 1)
    w, tie, size = np.zeros(len(names)), np.zeros((2, 2)), np.zeros(len(names) + 4)
    for _ in range(steps):
        likely, pairs = marginals(parent, levels, np.bincount(node, w[column], len(features)), tie)
        slope = np.bincount(column, (truth - likely)[node], len(names)) - penalty * w
        both = np.concatenate([slope, (observed - pairs - penalty * tie).ravel()])
        size += both ** 2
        step = 0.5 * both / np.sqrt(size + 1e-8)
        w, tie = w + step[:-4], tie + step[-4:].reshape(2, 2)
    return ContentModel(dict(zip(names, w.tolist())), tie)


def extract_main_text(pages: DataFrame, model: ContentModel, html_col: str = "html",
                      keep: dict[str, Column] | None = None) -> DataFrame:
    """Every page's main ``text`` beside the columns in ``keep``; empty for null and empty pages and
    pages without content.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined in page order by one space.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(*[c.alias(n) for n, c in (keep or {}).items()], F.col(html_col).alias("_html"))
    kept = rows.schema[:-1]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_html"):
            texts = model.main_texts(batch.column("_html").to_pylist())
            yield pa.RecordBatch.from_pydict({f.name: batch.column(f.name) for f in kept}
                                             | {"text": pa.array(texts, pa.string())})

    return rows.mapInArrow(extract, f"{schema}text string")
