"""Main text of web pages by a tree-structured graphical model on the DOM.

Each element is main text or not. Its tag, names and text speak for one or the other, and potentials
between parent and child make neighbours agree. Sum-product messages travel from the leaves to the
root and back, which gives the exact probability of each element given the whole page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clinspark.llm.arrow_text import id_and, text_slices
from clinspark.llm.labelled_pages import MAIN, labelled_pages

# Elements without content, whose content is never text, and that begin a new block.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template svg iframe object select textarea button".split())
BLOCKS = frozenset(
    "html body address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that can stand in a head. As its end tag is optional, any other one or text ends it too.
IN_HEAD = frozenset("head base basefont bgsound link meta noframes noscript script style template title".split())
# Open elements that a start tag ends, up to the nearest element that can hold both.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}

# Parts of class, id and role that tell what an element is for.
HINTS = {
    "text": "article|content|entry|post|story|main|text",
    "menu": "nav|menu|breadcrumb|tabs|pager",
    "advert": r"\bads?\b|advert|sponsor|promo|banner",
    "header": "header|masthead|topbar",
    "footer": "footer|copyright|contentinfo|legal",
    "sidebar": "sidebar|related|widget|complementary|recommend|share|social",
    "notice": "cookie|consent|notice|popup|modal|alert|newsletter|subscribe|gdpr",
    "comment": "comment|disqus|replies|discussion",
    "form": "search|login|signup|form",
}
HINT = re.compile("|".join(f"(?P<{name}>{pattern})" for name, pattern in HINTS.items()))
TAGS = "article main section div p h1 h2 h3 h4 li ul ol nav header footer aside form table td tr blockquote pre figure figcaption label body".split()
COLUMNS = {name: i for i, name in enumerate([*TAGS, *(f"hint {h}" for h in HINTS), "few words", "many words", "linked", "sentence", "bias"])}
SPACE = re.compile(r"\s+")


class Page(HTMLParser):
    """Block elements of a page in order, each with its parent, features and own text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.facts, self.part = [-1], [[COLUMNS["bias"]]], [None]
        self.size, self.linked = [0], [0]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.blocks: list[tuple[int, list[str]]] = [(0, [])]
        self.hidden = self.links = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (tag not in IN_HEAD and self.open[-1][0] == "head"):
            self.handle_endtag("head")
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        if tag in CLOSES:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] in CLOSES[tag]:
                    self._close(depth)
                elif self.open[depth][0] in HOLDS[tag]:
                    break
        node = self.open[-1][1]
        if tag in BLOCKS:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] == "p":
                    self._close(depth)
                    break
                if self.open[depth][0] in BLOCKS:
                    break
            node = self._node(tag, attrs)
        self.open.append((tag, node))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def _node(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        node, facts, part = len(self.parent), [COLUMNS["bias"]], None
        if tag in COLUMNS:
            facts.append(COLUMNS[tag])
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                facts += {COLUMNS[f"hint {m.lastgroup}"] for m in HINT.finditer(value.lower().replace("_", " "))}
            elif name == "data-part":
                part = value
        self.parent.append(self.open[-1][1])
        self.facts.append(facts)
        self.part.append(part if part else self.part[self.open[-1][1]])
        self.size.append(0)
        self.linked.append(0)
        self.blocks.append((node, []))
        return node

    def _close(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        if any(tag in BLOCKS for tag, _ in self.open[depth:]):
            self.blocks.append((self.open[depth - 1][1], []))
        del self.open[depth:]

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self._close(depth)
                break
            if tag not in BLOCKS and self.open[depth][0] in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        if not self.hidden:
            node = self.open[-1][1]
            self.blocks[-1][1].append(data)
            self.size[node] += len(data)
            self.linked[node] += len(data) * (self.links > 0)

    def features(self) -> None:
        """Add what the own text of each element tells."""
        ends = {}
        for node, data in self.blocks:
            if data and (text := data[-1].rstrip() or (data[-2].rstrip() if len(data) > 1 else "")):
                ends[node] = text[-1] in ".!?:;…。\"'”)"
        for node, size in enumerate(self.size):
            if size:
                self.facts[node].append(COLUMNS["few words" if size < 60 else "many words"])
                if self.linked[node] * 2 > size:
                    self.facts[node].append(COLUMNS["linked"])
                if ends.get(node):
                    self.facts[node].append(COLUMNS["sentence"])


class MainTextModel:
    """Weights of the features and potentials between parent and child.

    The potentials are how much likelier labelled pages show a state beside the parent's state than
    by itself. The weights then maximise the likelihood of the labels by gradient steps, for which
    the marginals say what the model expects.
    """

    def __init__(self, pages: list[str], steps: int = 60, rate: float = 0.15, decay: float = 1e-3):
        parsed, pairs = [Page(p) for p in pages], np.ones((2, 2))
        for page in parsed:
            page.features()
            for node in range(1, len(page.part)):
                pairs[int(page.part[page.parent[node]] == MAIN), int(page.part[node] == MAIN)] += 1
        self.agree = (pairs / pairs.sum(axis=1, keepdims=True) / (pairs.sum(axis=0) / pairs.sum())).tolist()
        truth = np.array([part == MAIN for page in parsed for part in page.part], float)
        x = np.zeros((len(truth), len(COLUMNS)))
        for i, facts in enumerate(f for page in parsed for f in page.facts):
            x[i, facts] = 1
        w, first, second = np.zeros((3, len(COLUMNS)))
        for step in range(1, steps + 1):
            self.weights = w.tolist()
            expected = np.array([m for page in parsed for m in self.marginals(page)])
            slope = x.T @ (expected - truth) / len(parsed) + decay * w
            first, second = 0.8 * first + 0.2 * slope, 0.95 * second + 0.05 * slope**2
            w = w - rate * (first / (1 - 0.8**step)) / (np.sqrt(second / (1 - 0.95**step)) + 1e-6)
        self.weights = w.tolist()

    def marginals(self, page: Page) -> list[float]:
        """Probability of each element to be main text, by messages to the root and back."""
        (oo, om), (mo, mm) = self.agree
        n, parent, weights = len(page.parent), page.parent, self.weights
        own = [1.0] * n
        for i, facts in enumerate(page.facts):
            z = 0.0
            for f in facts:
                z += weights[f]
            own[i] = 2.718281828459045 ** max(-30.0, min(30.0, z))
        # Only the ratio of main text to other matters, so each belief and message is one number.
        up = [1.0] * n
        for i in range(n - 1, 0, -1):
            up[i] = (mo + mm * own[i]) / (oo + om * own[i])
            own[parent[i]] = min(1e30, max(1e-30, own[parent[i]] * up[i]))
        for i in range(1, n):
            above = min(1e30, own[parent[i]] / up[i])
            own[i] = min(1e30, max(1e-30, own[i] * (om + mm * above) / (oo + mo * above)))
        return [r / (1 + r) for r in own]

    def main_text(self, html: str | None) -> str:
        """Blocks of main text in page order, white space reduced, two line breaks between them."""
        if not html:
            return ""
        page = Page(html)
        page.features()
        # Text without any element around it is all there is to the page.
        chance = self.marginals(page) if len(page.parent) > 1 else [1.0]
        blocks = (SPACE.sub(" ", "".join(data)).strip() for node, data in page.blocks if data and chance[node] >= 0.5)
        return "\n\n".join(b for b in blocks if b)


def extract_main_text(pages: DataFrame, model: MainTextModel | None = None, id_column: str = "page_id") -> DataFrame:
    """Main text of every whole page.

    Returns the id, ``url``, ``text`` and ``n_chars``, its code points. Null and empty pages, and
    pages without main text, have an empty one; repeated rows stay repeated. The default model
    learns from ``labelled_pages``.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or MainTextModel(labelled_pages()))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches, "html"):
            text = [shared.value.main_text(h) for h in rows.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("url"), pa.array(text, pa.string()), pa.array([len(t) for t in text], pa.int64())], [id_column, "url", "text", "n_chars"])

    return pages.select(pages[id_column].alias("id"), pages["url"], pages["html"]).mapInArrow(extract, id_and(pages, id_column, "url string, text string, n_chars long"))
