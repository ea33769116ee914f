"""Main text of web pages by inference on the page's element tree.

Every block element is a variable: main text or not. An element's tag, class
names, text length and share of links speak for one or the other, and each
parent-child pair has a potential, since articles hold articles' parts. One
pass of messages from the leaves to the root and one back gives each element's
exact probability. Weights and potentials are learned from labelled pages.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.labelled_pages import labelled_pages

_TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|<(?:/?[a-zA-Z]|[!?])[^>]*$", re.S)
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"\s+")
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark object q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is no markup, up to the end tag or else the end of the page.
RAW = frozenset("script style textarea title iframe".split())
#: Browsers do not show their content; without an end tag only the tag itself is passed over.
HIDDEN = frozenset("noscript template annotation annotation-xml desc metadata".split())
#: Formulas and drawings run on within the text around them, whatever tags they hold.
FOREIGN = frozenset("math svg".split())
#: An opening tag ends an open element of these kinds, unless one of the others lies between.
CLOSES = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
          "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
#: Blocks that end an open paragraph.
ENDS_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Tags that end a formula or drawing whose own end tag is missing.
ENDS_FOREIGN = ENDS_P | CLOSES.keys() | {"body", "br", "html", "select"}


@dataclass
class Page:
    """Block elements in page order (parents first) and the runs of text between their tags."""

    parents: list[int] = field(default_factory=list)
    kinds: list[tuple[str, str]] = field(default_factory=list)
    chars: list[int] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    runs: list[tuple[int, str]] = field(default_factory=list)


def parse(html: str) -> Page:
    """Read a page the way browsers forgive it: missing end tags, stray tags and cut-off pages are fine."""
    page = Page([-1], [("html", "")], [0], [0])
    open_tags: list[tuple[str, int]] = [("html", 0)]
    text: list[str] = []
    node, at, in_link, foreign = 0, 0, False, False
    unclosed: set[str] = set()

    def flush() -> None:
        joined = _SPACE.sub(" ", unescape("".join(text))).strip()
        text.clear()
        if joined:
            page.runs.append((node, joined))
            page.chars[node] += len(joined)

    while True:
        match = _TAG.search(html, at)
        piece = html[at : match.start() if match else len(html)]
        if piece:
            text.append(piece)
            if in_link:
                page.link_chars[node] += len(piece.strip())
        if not match:
            break
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        closing = bool(match[1])
        if tag == "a":
            in_link = not closing
        if tag in RAW or tag in HIDDEN:
            if not closing and not match[3].endswith("/") and tag not in unclosed:
                end = re.compile(rf"</{tag}(?![\w-])[^>]*>", re.I).search(html, at)
                if end:
                    at = end.end()
                elif tag in RAW and not foreign:
                    at = len(html)
                else:
                    unclosed.add(tag)
            continue
        if tag in FOREIGN:
            foreign = not closing and not match[3].endswith("/")
            continue
        if foreign and tag not in ENDS_FOREIGN:
            if tag == "text":
                text.append(" ")
            continue
        foreign = False
        if tag == "br":
            text.append(" ")
            continue
        if tag in INLINE:
            continue
        flush()
        if closing:
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] == tag:
                    del open_tags[i:]
                    break
        else:
            ends, scope = ("p", "td th li button") if tag in ENDS_P else CLOSES.get(tag, ("", ""))
            for i in range(len(open_tags) - 1, 0, -1) if ends else ():
                if open_tags[i][0] in ends.split():
                    del open_tags[i:]
                    if tag != "tr":
                        break
                elif open_tags[i][0] in scope.split():
                    break
            if tag == "body" and "data-main" in match[3]:
                page.kinds[0] = ("html", match[3])
            if tag not in VOID and tag not in ("html", "body", "head"):
                page.parents.append(open_tags[-1][1])
                page.kinds.append((tag, match[3]))
                page.chars.append(0)
                page.link_chars.append(0)
                if not match[3].endswith("/"):
                    open_tags.append((tag, len(page.parents) - 1))
        node, in_link = open_tags[-1][1], False
    flush()
    return page


@lru_cache(maxsize=20000)
def element_features(tag: str, attributes: str) -> tuple[str, ...]:
    """The element's tag and the words of its class, id and role."""
    words = set()
    for name, *values in _ATTRIBUTE.findall(attributes):
        if name.lower() != "data-main":
            spread = re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(values))
            words |= {w.rstrip("s") for w in re.split(r"[^a-z]+", spread.lower()) if w}
    return ("any", f"<{tag}>", *sorted(words))


def text_features(chars: int, link_chars: int) -> tuple[str, ...]:
    """How long the element's own text is and whether it is mostly links."""
    length = f"length {min(int(math.log2(chars + 1)) // 2, 4)}"
    return (length, "links") if chars and 2 * link_chars > chars else (length,)


def features(page: Page, i: int) -> tuple[str, ...]:
    """All that speaks for or against element i. The page as a whole can only be main text if text stands directly in it."""
    found = (*element_features(*page.kinds[i]), *text_features(page.chars[i], page.link_chars[i]))
    if i > 0:
        return found
    direct = page.chars[0] or any(parent == 0 and tag == "p" for parent, (tag, _) in zip(page.parents, page.kinds, strict=True))
    return (*found, "text in body" if direct else "no text in body")


@dataclass(frozen=True)
class TreeModel:
    """Feature weights (log odds of main text) and the parent-child potentials [parent][child]."""

    weights: dict[str, float]
    potentials: tuple[tuple[float, float], tuple[float, float]]

    def marginals(self, page: Page) -> list[float]:
        """Probability of main text for every element, by sum-product messages up and down the tree."""
        (t00, t01), (t10, t11) = self.potentials
        weights, n = self.weights, len(page.parents)
        zero, one = [1.0] * n, [1.0] * n
        for i in range(n):
            odds = sum(weights.get(f, 0.0) for f in features(page, i))
            one[i] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
            zero[i] = 1 - one[i] + 1e-13
        up0, up1 = [1.0] * n, [1.0] * n
        for i in range(n - 1, 0, -1):
            a, b = zero[i], one[i]
            m0, m1 = t00 * a + t01 * b, t10 * a + t11 * b
            up0[i], up1[i] = m0 / (m0 + m1), m1 / (m0 + m1)
            p = page.parents[i]
            x, y = zero[p] * up0[i], one[p] * up1[i]
            zero[p], one[p] = x / (x + y) + 1e-200, y / (x + y) + 1e-200
        belief = [0.0] * n
        belief[0] = one[0] / (zero[0] + one[0])
        for i in range(1, n):
            p = page.parents[i]
            x, y = (1 - belief[p]) / up0[i], belief[p] / up1[i]
            a, b = zero[i] * (x * t00 + y * t10), one[i] * (x * t01 + y * t11)
            belief[i] = b / (a + b)
        return belief

    def extract(self, html: str | None) -> str:
        """The page's main text: its blocks in page order, joined by single spaces."""
        page = parse(html or "")
        if not page.runs:
            return ""
        belief = self.marginals(page)
        return " ".join(text for node, text in page.runs if belief[node] >= 0.5)


def labels_of(page: Page) -> list[int]:
    """1 for elements within data-main="yes", 0 for the others."""
    out: list[int] = []
    for parent, (_, attributes) in zip(page.parents, page.kinds, strict=True):
        mark = re.search(r'data-main="(yes|no)"', attributes)
        out.append(int(mark[1] == "yes") if mark else out[parent] if parent >= 0 else 0)
    return out


def train(pages: list[str] | None = None, steps: int = 200) -> TreeModel:
    """Learn the model from pages whose article is marked with data-main (default: the built-in set).

    Potentials are the frequencies of parent-child labels. Feature weights
    come from a logistic regression on the elements given their parents'
    labels, so they add to what the potentials already say.
    """
    rows, labels, above, pairs = [], [], [], np.ones((2, 2))
    for html in pages or labelled_pages():
        page = parse(html)
        truth = labels_of(page)
        for i, parent in enumerate(page.parents):
            rows.append(features(page, i))
            labels.append(truth[i])
            above.append(truth[parent] if parent >= 0 else 0)
            if parent >= 0:
                pairs[truth[parent], truth[i]] += 1
    names = sorted({f for row in rows for f in row})
    number = {f: i for i, f in enumerate(names)}
    x = np.zeros((len(rows), len(names)))
    for i, row in enumerate(rows):
        x[i, [number[f] for f in row]] = 1
    y, w = np.array(labels, dtype=float), np.zeros(len(names))
    pairs /= pairs.sum(axis=1, keepdims=True)
    given = np.log(pairs[:, 1] / pairs[:, 0])[above]
    step = np.linalg.inv(x.T @ x / 4 + np.eye(len(w)))  # bounds the curvature, so no step overshoots
    for _ in range(steps):
        w += step @ (x.T @ (y - 1 / (1 + np.exp(-(x @ w + given)))) - w)
    return TreeModel(dict(zip(names, w.tolist(), strict=True)), tuple(map(tuple, pairs.tolist())))


def extract_pages(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars.

    A NULL or empty page, and one without main text, gives an empty text. Other
    columns are ignored; a missing url column gives NULL.
    """
    model = model or train()

    def run(extract: Callable[[str | None], str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [extract(html.as_py()) for html in batch["html"]]
                yield pa.RecordBatch.from_arrays(
                    [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])

        return each

    url = F.col("url").cast("string") if "url" in pages.columns else F.lit(None).cast("string")
    rows = pages.select("page_id", url.alias("url"), F.col("html").cast("string").alias("html"))
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(run(model.extract), f"page_id {kind}, url string, text string, n_chars long")
