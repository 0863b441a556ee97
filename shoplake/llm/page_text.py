"""Main text of web pages: a recurrent network labels every block of a page.

A page is cut into blocks: text between tags that start a new line. Each block
becomes a vector of hashed words from its tag path (tag names, classes, ids,
roles) and of hashed words from its text. A bidirectional LSTM reads the page's
blocks in order and decides for each whether it belongs to the article, with
the whole page as context.

The network learns from pages of the same table, up to a stated number. Their
blocks are labelled by their containers (an article or main element against
menus, footers, adverts and so on), and the same texts are also laid out anew in
other containers, so that it knows layouts beyond those it was shown. Telling names
are hidden at random there, so that texts and neighbours have to count as well.

Defined results: null or empty html gives an empty text; repeated rows give
repeated results; pages of any length are read whole.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.block_lstm import BlockLstm

#: Places for names that tell something, for all other names, and for words of the text.
NAMED, UNNAMED, WORD_SIZE = 96, 16, 24
PATH_SIZE = NAMED + UNNAMED
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("script style noscript template svg math iframe object textarea select head".split())
#: Tags that can stand in a head; any other one ends it, as </head> may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: End tags that HTML lets authors leave out: per tag, what a start tag ends of its kind, and the
#: tags around it that neither its start nor its end tag reaches beyond.
_CELLS, _ROWS = ("td", "th"), ("tr", "td", "th")
_SCOPE = ("table", "td", "th", "caption", "button", "object", "template")
_PARTS = ("thead", "tbody", "tfoot", "caption", "colgroup", *_ROWS)
IMPLIED = {
    "p": (("p",), _SCOPE), "li": (("li",), ("ul", "ol", "menu", *_SCOPE)),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl", *_SCOPE))),
    **dict.fromkeys(_CELLS, (_CELLS, ("table", "template"))), "tr": (_ROWS, ("table", "template")),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (_PARTS, ("table", "template")))}
#: Start tags that end an open paragraph.
ENDS_P = frozenset("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search "
                   "section summary table ul".split())
#: Class names that say what a page has or lacks, not what the element is.
STATE = re.compile(r"(?<![\w-])(?:no|not|has|have|with|without|is|hide|show)-[\w-]+")
#: Words of tag names, classes, ids and roles that hold an article, and those that never do.
ARTICLE = ["article", "main", "content", "post", "entry", "story", "body-text", "articlebody"]
OTHER = ["nav", "header", "footer", "aside", "form", "menu", "sidebar", "ad", "ads", "advert",
         "advertisement", "banner", "sponsored", "promo", "cookie", "consent", "notice", "alert",
         "popup", "modal", "newsletter", "subscribe", "comment", "comments", "discussion", "reply",
         "related", "recommended", "share", "social", "breadcrumb", "pagination", "widget", "login"]
PLAIN = ["div", "section", "ul", "li", "p", "wrapper", "container", "inner", "row", "box"]
TELLING = frozenset([*ARTICLE, *OTHER, *PLAIN, *INLINE, *ENDS_P, *IMPLIED, "html", "body"])

Block = tuple[frozenset, str]


class _BlockParser(HTMLParser):
    """Collects (words of the tag path, text) for each block of visible text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        #: Open tags, each with the path and the number of unseen tags around it.
        self.open: list[tuple[str, frozenset, int]] = []
        self.unseen = 0
        self.places: dict[str, list[int]] = defaultdict(list)  # in ``open``, by tag
        self.path = frozenset()
        #: Path at the first visible text of the block.
        self.block_path: frozenset | None = None
        self.parts: list[str] = []

    def _end_block(self) -> None:
        if self.block_path is not None:
            self.blocks.append((self.block_path, " ".join("".join(self.parts).split())))
            self.block_path = None
        self.parts = []

    def _close(self, tags: tuple[str, ...], limits: tuple[str, ...] = ()) -> None:
        """Close the last open element of each of ``tags``, if opened after all ``limits``."""
        places = self.places
        if found := [places[tag][-1] for tag in tags if places.get(tag)]:
            inner = max((places[tag][-1] for tag in limits if places.get(tag)), default=-1)
            if found := [at for at in found if at > inner]:
                at = min(found)
                _, self.path, self.unseen = self.open[at]
                for tag, *_ in self.open[at:]:
                    places[tag].pop()
                del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if self.unseen and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.handle_endtag("head")
        if tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            self._end_block()
            if tag in IMPLIED:
                self._close(*IMPLIED[tag])
            if tag in ENDS_P:
                self._close(*IMPLIED["p"])
        if tag not in VOID:
            words = {tag}
            # The names of a whole page describe its theme, those of inline elements a few words.
            if attrs and tag not in INLINE and tag not in ("html", "body"):
                named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))
                words.update(re.findall(r"[a-z]+", STATE.sub(" ", named.lower())))
            self.places[tag].append(len(self.open))
            self.open.append((tag, self.path, self.unseen))
            self.unseen += tag in UNSEEN
            if not words <= self.path:
                self.path |= words

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        self._close((tag,), IMPLIED[tag][1] if tag in IMPLIED else ())

    def handle_data(self, data):
        if self.unseen:
            if self.open[-1][0] != "head" or not data.strip():
                return
            self.handle_endtag("head")
        if self.block_path is None and data.strip():
            self.block_path = self.path
        self.parts.append(data)


def page_blocks(html: str) -> list[Block]:
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.blocks


@lru_cache(maxsize=200_000)
def _slot(word: str, size: int) -> int:
    return zlib.crc32(word.encode()) % size


@lru_cache(maxsize=20_000)
def _path_slots(path: frozenset) -> list[int]:
    return [_slot(word, NAMED) if word in TELLING else NAMED + _slot(word, UNNAMED) for word in path]


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: hashed path words, hashed text words, and two measures of length."""
    rows = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 2))
    for row, (path, text) in zip(rows, blocks, strict=True):
        row[_path_slots(path)] = 1
        words = text.split()
        row[PATH_SIZE:-2] = np.bincount(
            [_slot(word, WORD_SIZE) for word in words], minlength=WORD_SIZE) / len(words)
        row[-2:] = min(len(words) / 50, 2), text[-1] in ".!?"
    return rows


def container_labels(blocks: list[Block]) -> list[bool]:
    """Whether each block's path names an article and nothing that never belongs to one."""
    return [not path.isdisjoint(ARTICLE) and path.isdisjoint(OTHER) for path, _ in blocks]


def _new_layout(texts: list[str], rng: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """The texts in random containers: other parts around and within one article.

    The article's name is often missing, at times all names are; other parts are then short.
    """
    all_hidden = rng.random() < 0.25
    article_hidden = all_hidden or rng.random() < 0.4

    def placed(words: list[str], some: list[str], tags: list[str]) -> list[Block]:
        own_names = [f"name-{i}" for i in rng.integers(0, 1000, rng.integers(0, 4))]
        path = frozenset([*words, *own_names, *rng.choice(PLAIN, rng.integers(0, 4)), "html", "body", "div"])
        return [(path | {str(rng.choice(tags))}, text) for text in some]

    def other_part() -> list[Block]:
        some = [str(rng.choice(texts)) for _ in range(rng.integers(1, 7))]
        if all_hidden or rng.random() < 0.6:
            some = [" ".join(text.split()[:rng.integers(1, 6)]).rstrip(".!?") or "-" for text in some]
        within = [str(rng.choice(ARTICLE))] if rng.random() < 0.3 and not article_hidden else []
        return placed(within if all_hidden else [str(rng.choice(OTHER)), *within], some, ["li", "a", "p", "div"])

    if article_hidden:  # what is left to tell it by should not be the length of this table's paragraphs
        texts = [" ".join(text.split()[:rng.integers(8, 60)]).rstrip(".!?,") + "." if rng.random() < 0.5 else text
                 for text in texts]
    article = placed([] if article_hidden else [str(rng.choice(ARTICLE))], texts, ["p", "p", "p", "div", "li"])
    cut = int(rng.integers(0, len(article) + 1))
    parts = [(other_part(), False) for _ in range(rng.integers(0, 4))]
    parts += [(article[:cut], True), (other_part() if rng.random() < 0.4 else [], False),
              (article[cut:], True)]
    parts += [(other_part(), False) for _ in range(rng.integers(0, 4))]
    return ([block for part, _ in parts for block in part],
            [label for part, label in parts for _ in part])


def padded(vectors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side as (time, batch, features), and their lengths."""
    lengths = np.array([len(v) for v in vectors])
    x = np.zeros((lengths.max(), len(vectors), vectors[0].shape[1]))
    for i, v in enumerate(vectors):
        x[:len(v), i] = v
    return x, lengths


def train_labeller(pages: list[str], steps: int = 150, batch: int = 24, seed: int = 11) -> BlockLstm:
    """Fit on the pages' own blocks and on new layouts of their texts."""
    rng = np.random.default_rng(seed)
    known = [blocks for html in pages if (blocks := page_blocks(html))]
    known = known or [[(frozenset(["article"]), "No page has any text.")]]

    def examples():
        for _ in range(steps):
            chosen = []
            for i in rng.integers(0, len(known), batch):
                labels = container_labels(known[i])
                texts = [t for (_, t), label in zip(known[i], labels) if label] or [known[i][0][1]]
                own = rng.random() < 0.4 and any(labels)
                blocks, labels = (known[i], labels) if own else _new_layout(texts[:40], rng)
                start = int(rng.integers(0, max(len(blocks) - 60, 0) + 1))
                chosen.append((blocks[start:start + 60], labels[start:start + 60]))
            x, lengths = padded([block_vectors(blocks) for blocks, _ in chosen])
            for page in range(0, batch, 2):  # as if the text were in another language
                x[:, page, PATH_SIZE:-2] = x[:, page, PATH_SIZE + rng.permutation(WORD_SIZE)]
            y = np.zeros(x.shape[:2])
            for i, (_, labels) in enumerate(chosen):
                y[:len(labels), i] = labels
            yield x, lengths, y

    model = BlockLstm(PATH_SIZE + WORD_SIZE + 2)
    model.fit(examples())
    return model


def main_texts(pages: list[str], model: BlockLstm, most_items: int = 20_000) -> list[str]:
    """The article text of each page; pages of similar length are labelled together."""
    blocks = [page_blocks(html) for html in pages]
    texts, waiting = [""] * len(pages), []
    order = sorted((i for i in range(len(pages)) if blocks[i]), key=lambda i: len(blocks[i]))

    def label(group: list[int]) -> None:
        belongs = model.predict(*padded([block_vectors(blocks[i]) for i in group])) > 0.5
        for column, i in enumerate(group):
            texts[i] = " ".join(text for (_, text), yes in zip(blocks[i], belongs[:, column]) if yes)

    for i in order:
        if waiting and len(blocks[i]) * (len(waiting) + 1) > most_items:
            label(waiting)
            waiting = []
        waiting.append(i)
    if waiting:
        label(waiting)
    return texts


def extract_texts(pages: DataFrame, max_training_pages: int = 200,
                  max_training_bytes: int = 500_000) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    The labeller is fitted on the first ``max_training_pages`` pages with html of at most
    ``max_training_bytes`` each.
    """
    sample = (pages.where(F.octet_length("html") <= max_training_bytes).select("html")
              .take(max_training_pages))
    model = train_labeller([row.html for row in sample])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = main_texts([html.as_py() or "" for html in part.column("html")], model)
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(text) for text in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {id_type}, url string, text string, n_chars long")
