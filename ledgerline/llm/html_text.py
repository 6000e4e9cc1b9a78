"""Main text of web pages: boosted trees over DOM nodes and a hierarchical decision."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.boosting import BoostedTrees
from ledgerline.llm.sample_pages import labelled_pages

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)

# Elements whose content is never text of the page.
RAW = frozenset("""script style noscript template title textarea iframe object svg select canvas audio video
    annotation annotation-xml""".split())
# Elements that do not end a block of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp
    small span strike strong sub sup time tt u var wbr br button input nobr picture source
    math mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle msub msup msubsup munder mover munderover mpadded
    semantics""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends an open element of its own kind, up to the nearest of the elements beside it.
SIBLINGS = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table",
            "option": "select", "p": ""}
# Tag groups and groups of words in attributes that the trees can test.
TAGS = ["article main", "section div", "p", "h1 h2 h3 h4 h5 h6", "ul ol dl menu", "li dt dd", "table tr td th tbody",
        "nav", "header", "footer", "aside", "form fieldset", "blockquote pre figure", "body html", "#text"]
NAMES = ["article content main post entry story text body", "nav navigation menu breadcrumb breadcrumbs pagination pager",
         "header masthead top banner", "footer bottom copyright legal", "sidebar aside side widget related recommended more",
         "ad ads advert advertisement sponsor sponsored promo", "cookie consent notice alert popup modal gdpr newsletter subscribe",
         "comment comments reply replies respond discussion disqus", "share social follow", "form login search signup"]
_TAG_GROUP = {t: i for i, group in enumerate(TAGS) for t in group.split()}
_NAME_GROUP = {n: 1 << i for i, group in enumerate(NAMES) for n in group.split()}


class Page:
    """Block elements and text runs of a page, in order; parents come before their children."""

    def __init__(self, html: str):
        self.tag: list[str] = ["html"]
        self.parent: list[int] = [-1]
        self.names: list[int] = [0]
        self.text: list[str] = [""]
        self.linked: list[int] = [0]
        self._read(html)

    def _add(self, tag: str, parent: int, names: int = 0, text: str = "", linked: int = 0) -> int:
        for values, value in ((self.tag, tag), (self.parent, parent), (self.names, names), (self.text, text),
                              (self.linked, linked)):
            values.append(value)
        return len(self.tag) - 1

    def _read(self, html: str) -> None:
        open_elements, run, linked, in_link, at = [0], [], 0, False, 0
        # Tags of the open elements, and how many of each, so that deep pages take no longer at every tag.
        tags, count = [self.tag[0]], Counter()

        def close_from(place: int) -> None:
            count.subtract(tags[place:])
            del open_elements[place:], tags[place:]

        def end_run() -> None:
            nonlocal run, linked
            text = " ".join(unescape("".join(run)).split()) if run else ""
            if text:
                self._add("#text", open_elements[-1], text=text, linked=linked)
            run, linked = [], 0

        while match := _MARKUP.search(html, at):
            if match.start() > at:
                run.append(html[at:match.start()])
                linked += in_link * (match.start() - at)
            at = match.end()
            tag = (match["tag"] or match["tag2"] or "").lower()
            if not tag:
                continue
            closing = bool(match["end"] or match["end2"])
            if tag in RAW:
                # Only drawings can end in their own tag; the slash of other tags means nothing.
                if not closing and not (tag == "svg" and html.endswith("/>", 0, at)):
                    end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                    at = end.end() if end else len(html)
                continue
            if tag == "a":
                in_link = not closing
            if tag in INLINE:
                if tag == "br":
                    run.append(" ")
                continue
            end_run()
            in_link = False
            if closing:
                if count[tag] > 0:
                    close_from(next(i for i in range(len(tags) - 1, 0, -1) if tags[i] == tag))
                continue
            if tag in ("html", "body", "head"):
                continue
            if tags[-1] == "p" and tag not in VOID:
                close_from(len(tags) - 1)
            elif tag in SIBLINGS:
                for i in range(len(tags) - 1, 0, -1):
                    if tags[i] in SIBLINGS[tag].split():
                        break
                    if tags[i] == tag or {tags[i], tag} in ({"dt", "dd"}, {"td", "th"}):
                        close_from(i)
                        break
            if tag in VOID:
                continue
            names = 0
            if attributes := match["attributes"]:
                for value in _NAMES.findall(attributes):
                    for token in _TOKEN.findall("".join(value)):
                        names |= _NAME_GROUP.get(token.lower(), 0)
                if _HIDDEN.search(attributes):
                    names |= _NAME_GROUP["popup"]
            open_elements.append(self._add(tag, open_elements[-1], names))
            tags.append(tag)
            count[tag] += 1
        if at < len(html):
            run.append(html[at:])
        end_run()

    def features(self) -> np.ndarray:
        """One row for each node: its kind, names, subtree text and density, depth, siblings and ancestors."""
        size, parent = len(self.tag), self.parent
        kind = np.array([_TAG_GROUP.get(t, 1) for t in self.tag])
        chars = np.array([len(t) for t in self.text], float)
        marks = np.array([sum(map(t.count, ".,;:!?")) for t in self.text], float)
        linked, nodes, runs = np.array(self.linked, float), np.ones(size), (chars > 0).astype(float)
        depth, rank, children = np.zeros(size), np.zeros(size), np.zeros(size)
        above_kinds, above_names = [0] * size, [0] * size
        for i in range(1, size):
            p = parent[i]
            depth[i], rank[i] = depth[p] + 1, children[p]
            children[p] += 1
            above_kinds[i] = above_kinds[p] | 1 << int(kind[p])
            above_names[i] = above_names[p] | self.names[p]
        before = np.cumsum(chars) - chars
        for i in range(size - 1, 0, -1):
            for values in (chars, marks, linked, nodes, runs):
                values[parent[i]] += values[i]
        up = np.maximum(parent, 0)
        bits = lambda values, count: (np.array(values)[:, None] >> np.arange(count)) & 1
        total = max(chars[0], 1)
        return np.column_stack([
            np.eye(len(TAGS))[kind], bits(self.names, len(NAMES)), bits(above_kinds, len(TAGS)),
            bits(above_names, len(NAMES)), np.log1p(chars), chars / total, chars / nodes, chars / np.maximum(runs, 1),
            linked / np.maximum(chars, 1), marks / np.maximum(chars, 1), np.log1p(nodes), depth, rank, children[up],
            rank / np.maximum(children[up], 1), chars / np.maximum(chars[up], 1), before / total,
            np.log1p(chars[up]), linked[up] / np.maximum(chars[up], 1)])

    def chosen(self, logits: np.ndarray) -> list[bool]:
        """The most likely choice of nodes in which every chosen node's ancestors are chosen too.

        ``gain`` is what choosing a node adds, with the best choice below it;
        a subtree without gain is dropped whole.
        """
        gain = np.clip(logits, -8, 8).tolist()
        for i in range(len(gain) - 1, 0, -1):
            if gain[i] > 0:
                gain[self.parent[i]] += gain[i]
        kept = [True] * len(gain)
        for i in range(1, len(gain)):
            kept[i] = kept[self.parent[i]] and gain[i] > 0
        return kept


def train_node_model() -> BoostedTrees:
    """Fit the node classifier on labelled sample pages of many layouts."""
    features, labels = [], []
    for html, mark in labelled_pages():
        page = Page(html)
        main = np.array([mark in t for t in page.text], float)
        for i in range(len(main) - 1, 0, -1):
            main[page.parent[i]] = max(main[page.parent[i]], main[i])
        page.text = [t.replace(mark, "") for t in page.text]
        features.append(page.features()[1:])
        labels.append(main[1:])
    return BoostedTrees().fit(np.concatenate(features), np.concatenate(labels))


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """Main text of each page: its blocks in page order, joined by an empty line."""
    parsed = [Page(html or "") for html in pages]
    logits = model.logits(np.concatenate([p.features() for p in parsed])) if parsed else np.zeros(0)
    out, at = [], 0
    for page in parsed:
        kept = page.chosen(logits[at:at + len(page.tag)])
        at += len(page.tag)
        out.append("\n\n".join(text for text, keep in zip(page.text, kept) if text and keep))
    return out


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    The text is the article without menus, headers, footers, sidebars, notices,
    adverts, forms and comments. A block's white space is reduced to single
    spaces. Pages are read whole; a null, empty or text-free page gives an
    empty text. Unclosed and truncated markup is read as browsers do. Repeated
    rows give equal results, and other columns are ignored.
    """
    model = model or train_node_model()

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.iloc[at:at + 128]
                texts = main_texts([None if pd.isna(h) else h for h in part["html"]], model)
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": texts,
                                    "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", F.col("html").cast("string")).mapInPandas(
        extracted, "page_id long, url string, text string, n_chars long")
