"""Main text of web pages, by a tree-structured graphical model over their elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shopfloor.llm.labelled_pages import PAGES
from shopfloor.llm.staging import read_table

#: Elements inside a line of text; they start no block of their own.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements that never hold main text, but for forms around large parts of a page.
HIDDEN = frozenset(
    "button canvas dialog form head iframe input noscript object option script select style svg template textarea title".split()
)
#: Characters of text, links not counted, from which a form is a part of the page like any other.
FORM_TEXT = 200
#: Elements that only a form around a page's layout holds.
LAYOUT = frozenset("article aside footer header main nav".split())
#: Elements that may stand in a page's head; any other ends it, as its end tag may be left out.
IN_HEAD = frozenset("base head html link meta noscript script style template title".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A new element of these kinds closes an open one of the same kind.
CLOSES_ITSELF = frozenset("dd dt li option p td th tr".split())
#: Blocks that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu "
    "nav ol p pre section table ul".split()
)

#: Weight of facts other than class names. They overlap, so each says less than it would alone.
OVERLAP = 0.4
#: Added to all counts of facts; small, as one page's class name tells much.
RARE = 0.02

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_NAME = re.compile(r"[a-z]+")


class Page:
    """A page's block elements: parents, facts about each, and the pieces of text in page order."""

    def __init__(self, source: str):
        self.parent, self.tag, self.marks = [-1], ["page"], [""]
        self.pieces: list[tuple[int, str, bool]] = []
        self._read(source)
        self.hidden = self._hidden()

    def _read(self, source: str) -> None:
        open_, at, links = [0], 0, 0
        skip_to = None
        for m in _TOKEN.finditer(source):
            if m.start() < at:
                continue
            if self.tag[open_[-1]] == "head" and (source[at : m.start()].strip() or (m[2] and not m[1] and m[2].lower() not in IN_HEAD)):
                open_.pop()
            if m.start() > at:
                self.pieces.append((open_[-1], source[at : m.start()], links > 0))
            at = m.end()
            if not m[2]:
                continue
            tag = m[2].lower()
            if tag == "a":
                links = 0 if m[1] else 1
            if tag == "br":
                self.pieces.append((open_[-1], " ", False))
            if tag in INLINE or tag == "br":
                continue
            if m[1]:
                for depth in range(len(open_) - 1, 0, -1):
                    if self.tag[open_[depth]] == tag:
                        del open_[depth:]
                        break
                continue
            last = self.tag[open_[-1]]
            if (tag in CLOSES_ITSELF and last == tag) or (last == "p" and tag in ENDS_PARAGRAPH):
                open_.pop()
            self.parent.append(open_[-1])
            self.tag.append(tag)
            self.marks.append(m[3])
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
                skip_to = end.end() if end else len(source)
                at = skip_to
            elif tag not in EMPTY and not m[3].endswith("/"):
                open_.append(len(self.parent) - 1)
        if at < len(source):
            self.pieces.append((open_[-1], source[at:], links > 0))

    def _hidden(self) -> list[bool]:
        """Whether each element, or one around it, never holds main text."""
        hidden, held = [False] * len(self.tag), [0] * len(self.tag)
        for node in range(1, len(self.tag)):
            hidden[node] = hidden[self.parent[node]] or (self.tag[node] in HIDDEN and self.tag[node] != "form")
        for node, text, link in self.pieces:
            held[node] += 0 if link else len(text.strip())
        for node in range(len(self.tag) - 1, 0, -1):
            if not hidden[node]:
                held[self.parent[node]] += FORM_TEXT if self.tag[node] in LAYOUT else held[node]
        for node in range(1, len(self.tag)):
            hidden[node] |= hidden[self.parent[node]] or (self.tag[node] == "form" and held[node] < FORM_TEXT)
        return hidden

    def facts(self) -> list[list[str]]:
        """What the model sees of each element."""
        size, linked = np.zeros(len(self.tag)), np.zeros(len(self.tag))
        for node, text, link in self.pieces:
            n = len(text.strip())
            size[node] += n
            linked[node] += n * link
        out = []
        for node, tag in enumerate(self.tag):
            own = [f"tag {tag}"]
            if self.marks[node]:
                for m in _ATTRIBUTE.finditer(self.marks[node]):
                    own += [f"word {w.removesuffix('s')}" for w in _NAME.findall(m[2].lower())]
            if size[node]:
                own.append(f"links {int(3 * linked[node] / size[node])}")
                own.append(f"size {min(3, int(size[node]) // 60)}")
            out.append(own)
        return out


class ContentModel:
    """Chances of main text and other text for elements, given what they are and what surrounds them."""

    def __init__(self, pages: list[str]):
        """Count facts, and labels of parents and children, in pages with marked main text."""
        facts = (Counter(), Counter())
        edges, totals = np.ones((2, 2)), np.ones(2)
        for source in pages:
            page, labels = Page(source), []
            for node, own in enumerate(page.facts()):
                marks = page.marks[node]
                up = labels[page.parent[node]] if node else 0
                labels.append(1 if "data-main" in marks else 0 if "data-rest" in marks else up)
                facts[labels[-1]].update(set(own))
                totals[labels[-1]] += 1
                if node:
                    edges[up, labels[-1]] += 1
        self.edges = np.log(edges / edges.sum(axis=1, keepdims=True))
        known = set(facts[0]) | set(facts[1])
        self.weights = {
            f: float(np.log((facts[1][f] + RARE) / totals[1]) - np.log((facts[0][f] + RARE) / totals[0]))
            for f in known
        }

    def chances(self, page: Page) -> list[float]:
        """Each element's chance of being main text, by messages up the tree and down again."""
        own = [
            sum(self.weights.get(f, 0.0) * (1.0 if f.startswith("word") else OVERLAP) for f in set(facts))
            for facts in page.facts()
        ]
        (rr, rm), (mr, mm) = self.edges.tolist()
        n = len(own)
        # Log-odds throughout; `up` is what a child tells its parent.
        below, up = own[:], [0.0] * n
        for node in range(n - 1, 0, -1):
            b = below[node]
            up[node] = float(np.logaddexp(mr, mm + b) - np.logaddexp(rr, rm + b))
            below[page.parent[node]] += up[node]
        whole = below[:]
        for node in range(1, n):
            rest = whole[page.parent[node]] - up[node]
            down = float(np.logaddexp(rm, mm + rest) - np.logaddexp(rr, mr + rest))
            whole[node] = below[node] + down
        return [1 / (1 + float(np.exp(-min(max(w, -50.0), 50.0)))) for w in whole]


def main_text(source: str, model: ContentModel) -> str:
    """The blocks that are likely main text, in page order, with white space reduced to single spaces."""
    page = Page(source)
    chances = model.chances(page)
    blocks, last = [], None
    for node, text, _ in page.pieces:
        if page.hidden[node] or chances[node] < 0.5:
            continue
        if node != last:
            blocks.append([])
        blocks[-1].append(text)
        last = node
    joined = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return " ".join(b for b in joined if b)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of web pages, without menus, adverts, notices, comments and other surroundings.

    pages: `page_id`, `url`, `html`; other columns are ignored. Returns `page_id`,
    `url`, `text` (empty if there is none) for every row.

    A page's block elements form a tree. What each element is, its class names, its
    share of links and its length speak for or against main text, and elements
    tend to be like their parents; both are learned from labelled pages. Messages
    passed up and down the tree give every element's chance in view of the whole
    page. Null and empty pages have no text. Broken markup is read as far as it goes.
    """
    shared = pages.sparkSession.sparkContext.broadcast(ContentModel(PAGES))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source.as_py() or "", shared.value) for source in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    columns = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return columns.mapInArrow(extract, "page_id long, url string, text string")


def main_text_at(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages under `root`, and its length."""
    found = extract_main_text(read_table(spark, root, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
