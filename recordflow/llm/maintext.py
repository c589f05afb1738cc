"""Main text of web pages with a tree-structured graphical model.

Every block element and every text run of a page is a node that is either content or not.
A node's own features speak for or against content, and potentials between parent and child
make neighbours agree.  Sum-product messages, first from the leaves upward and then back
down, give each node's exact marginal; text runs more likely content than not are the main
text.  The weights maximise the likelihood of labelled pages.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from recordflow.llm.dom import BLOCKS, Tree, parse
from recordflow.llm.page_examples import labelled_pages

#: Parts of class names, ids and roles, by what they tell.
NAME_KINDS = {
    "navigation": "nav menu breadcrumb pagination toc skip", "header": "header masthead banner logo topbar", "footer": "footer copyright colophon legal",
    "side": "side aside widget related recommended more trending popular", "advert": "ad ads adv advert advertisement sponsor promo commercial",
    "comment": "comment reply disqus discussion respond", "notice": "cookie consent notice alert popup modal overlay gdpr newsletter subscribe signup",
    "share": "share social follow toolbar tools", "content": "article content post story entry main body text"}
_KIND_OF = {word: kind for kind, words in NAME_KINDS.items() for word in words.split()}
_PARTS = re.compile(r"[a-z]+")
_NUMBER = {name: i for i, name in enumerate(
    ["any element", "any text", *sorted(BLOCKS), *(f"named {k}" for k in NAME_KINDS), *(f"length {i}" for i in range(8)), *(f"linked {i}" for i in range(4)), "sentence", "only text"])}
#: Pages whose messages are passed together.
PAGES_AT_ONCE = 64


@functools.lru_cache(4096)
def _element_features(tag: str, names: str) -> tuple[int, ...]:
    kinds = set()
    for word in _PARTS.findall(names):
        kind = _KIND_OF.get(word) or _KIND_OF.get(word.removesuffix("s")) or next(
            (k for part, k in _KIND_OF.items() if len(part) > 3 and part in word), None)
        kinds.add(kind)
    return (_NUMBER["any element"], _NUMBER[tag], *(_NUMBER[f"named {k}"] for k in sorted(kinds - {None})))


def node_features(tree: Tree, node: int) -> tuple[int, ...]:
    text = tree.text[node]
    if not text:
        return _element_features(tree.tag[node], tree.names[node])
    return (_NUMBER["any text"], _NUMBER[f"length {min(7, len(text).bit_length() // 2)}"], _NUMBER[f"linked {min(3, int(4 * tree.linked[node]))}"],
            *[_NUMBER["sentence"]] * (text[-1] in ".!?…\"'”"), *[_NUMBER["only text"]] * (len(text) == tree.length))


class Forest:
    """Nodes of several trees in one array, with the levels in which messages pass."""

    def __init__(self, trees: list[Tree]):
        parent, owner, feature, depth = [], [], [], []
        for tree in trees:
            base = len(parent)
            for node, up in enumerate(tree.parent):
                parent.append(base + up if up >= 0 else -1)
                depth.append(depth[base + up] + 1 if up >= 0 else 0)
                own = node_features(tree, node)
                feature += own
                owner += [base + node] * len(own)
        self.parent, self.owner, self.feature = np.array(parent, np.int64), np.array(owner, np.int64), np.array(feature, np.int64)
        depth = np.array(depth, np.int64)
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1]) if len(depth) else []

    def marginals(self, weights: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of content of every node, and the joint chances of (parent, child) per node."""
        n = len(self.parent)
        own = np.zeros((n, 2))
        own[:, 1] = np.bincount(self.owner, weights[self.feature], n)
        up, sent, down = own.copy(), np.zeros((n, 2)), np.zeros((n, 2))
        for level in reversed(self.levels[1:]):
            sent[level] = np.logaddexp(up[level, None, 0] + pair[:, 0], up[level, None, 1] + pair[:, 1])
            np.add.at(up, self.parent[level], sent[level])
        joint = np.zeros((n, 2, 2))
        for level in self.levels[1:]:
            above = self.parent[level]
            rest = up[above] + down[above] - sent[level]
            down[level] = np.logaddexp(rest[:, 0, None] + pair[0], rest[:, 1, None] + pair[1])
            joint[level] = rest[:, :, None] + pair + up[level, None, :]
        total = up + down
        child = self.parent >= 0
        joint[child] = np.exp(joint[child] - np.logaddexp.reduce(joint[child].reshape(-1, 4), axis=1)[:, None, None])
        return np.exp(total[:, 1] - np.logaddexp(total[:, 0], total[:, 1])), joint


def fit_pages(pages: list[str], steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and parent-child potentials that make the labels of ``pages`` likeliest."""
    trees = [parse(p) for p in pages]
    forest = Forest(trees)
    truth = np.array([label == "1" for tree in trees for label in tree.label], int)
    child = forest.parent >= 0
    agreed = np.zeros((2, 2))
    np.add.at(agreed, (truth[forest.parent[child]], truth[child]), 1)
    seen = np.bincount(forest.feature, truth[forest.owner], len(_NUMBER))
    weights, pair = np.zeros(len(_NUMBER)), np.zeros((2, 2))
    size = [np.zeros(len(_NUMBER)), np.zeros((2, 2))]
    for _ in range(steps):
        chance, joint = forest.marginals(weights, pair)
        slopes = ((seen - np.bincount(forest.feature, chance[forest.owner], len(_NUMBER))) / len(pages) - 0.001 * weights,
                  (agreed - joint[child].sum(0)) / len(pages) - 0.001 * pair)
        for k, (value, slope) in enumerate(zip((weights, pair), slopes)):
            size[k] += slope ** 2
            value += slope / np.sqrt(size[k] + 1e-8)
    return weights, pair


def main_texts(pages: list[str], model: tuple[np.ndarray, np.ndarray]) -> Iterator[str]:
    """Main text of each page: its content runs in page order, one line each; empty if there are none."""
    for at in range(0, len(pages), PAGES_AT_ONCE):
        trees = [parse(p) for p in pages[at:at + PAGES_AT_ONCE]]
        chance = Forest(trees).marginals(*model)[0]
        start = 0
        for tree in trees:
            yield "\n".join(t for t, c in zip(tree.text, chance[start:start + len(tree.text)].tolist()) if t and c > 0.5)
            start += len(tree.text)


def extract_main_text(pages: DataFrame, model: tuple[np.ndarray, np.ndarray] | None = None, html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row; null html counts as empty.

    ``model`` comes from :func:`fit_pages`; by default it is fitted on the built-in examples.
    """
    model = model or fit_pages(labelled_pages())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(main_texts([h or "" for h in batch.column(2).to_pylist()], model))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), html_col).mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
