"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

A page is read as a row of blocks: runs of text between block-level tags. Each block has features of
its ancestors (tags, telling words in their classes and ids) and of its text (length, links,
punctuation). The field weighs them together with the labels of neighbouring blocks; Viterbi
decoding picks the best row of labels for the whole page.

It learns from labelled pages: a few small ones below, and pages of the corpus that mark their article
with an ``article`` or ``main`` element. On every second of those the mark is hidden, so that the
other features learn to stand for it.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

TRAINING_PAGES = 300  # pages of the corpus brought to the driver at most

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    # Elements without markup inside; one that closes itself is empty.
    r"""|<(script|style|title|textarea|iframe)(?=[\s/>])(?:/>|(?:(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)(?:(?<=[\s"']/)>|>.*?(?:</\1\s*>|\Z)))"""
    r"""|<(/?)([a-z][a-z0-9-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<[a-z/!?][^>]*+(?:>|\Z)""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr img".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSES_ITSELF = {"p": "p", "li": "li", "dd": "dd", "dt": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"}
# Elements whose text is left out. The first three hold no paragraphs: one that starts inside shows that the end tag is missing.
_UNREAD = frozenset("svg button select noscript template".split())
_SHORT = frozenset("svg button select".split())
_ENDS_SHORT = frozenset("p h1 h2 h3 h4 h5 h6 article main section blockquote pre table ul ol button".split())
_IN_PARAGRAPH = frozenset(_INLINE | _VOID - {"hr"})

# Ancestor features: tags, then words in the names of an element.
_TAGS = {
    "nav": 0, "menu": 0, "header": 1, "footer": 2, "aside": 3, "form": 4, "fieldset": 4, "dialog": 4, "article": 5, "main": 5, "p": 6,
    "h1": 7, "h2": 7, "h3": 7, "h4": 7, "h5": 7, "h6": 7, "li": 8, "td": 9, "th": 9, "blockquote": 10, "pre": 10, "figure": 10, "a": 11,
}
_WORDS = [
    (12, re.compile(r"\b(?:ads?|advert\w*|sponsor\w*|promo\w*|banner\w*|cookies?|consent|notice|popup|modal|overlay|newsletter|subscribe|signup|alert)\b", re.I)),
    (13, re.compile(r"\b(?:nav\w*|menu\w*|breadcrumbs?|sidebar\w*|side|footer\w*|header|masthead|toolbar|share|sharing|social|related|recommended|tags|pagination|pager|widget\w*|search|login)\b", re.I)),
    (14, re.compile(r"\b(?:comments?|replies|reply|discussion|disqus|respond)\b", re.I)),
    (15, re.compile(r"\b(?:article|content|post|entry|story|body|text|main)\b", re.I)),
]
_ARTICLE, _LINK = 1 << 5, 1 << 11
# What names say about text beside the article. They hold for the whole element, unless that is the page's frame:
# a body of class "right-sidebar" has a sidebar and is none.
_BESIDE = 1 << 12 | 1 << 13 | 1 << 14
_FRAME = frozenset("html body main".split())
_COMMENT = re.compile(r"(?<![\w-])(?:comments?|reply|replies)(?![\w-])", re.I)
_BITS = 16
_HIDDEN = 1 << _BITS  # inside an unread element; not a feature
FEATURES = _BITS + 9

_SENTENCE = "The river rose over night, and by morning the lower fields stood under water."
# Small labelled pages, made up for training: the blocks inside <main-text> are the article.
_PAGES = [
    "<body><header><h1>Daily News</h1><nav><ul><li><a>Home</a><li><a>World</a></ul></nav></header><div class=content><main-text><h1>Flood in the valley</h1><p>{s}<p>{s} {s}<p>{s}</main-text></div><div class=sidebar><p>{s}<ul><li><a>Most read</a></ul></div><footer>&copy; Daily News</footer>",
    "<body><div id=cookie-notice><p>We use cookies. {s}</p></div><article><main-text><header><h1>Flood</h1></header><p>{s}</p><ul><li>{s}</li><li>Short item</li></ul><p>{s} {s}</p></main-text><div class=ad>{s}</div><main-text><p>{s}</p></main-text><section class=comments><h3>Comments</h3><p>{s}</p><p>Thanks!</p></section></article><footer><p>{s}</p></footer>",
    "<body><div class=menu><a>Home</a> <a>About</a></div><div class=post><main-text><h2>Flood</h2><blockquote>{s}</blockquote><p>{s}<table><tr><td>Level<td>4 m</table><p>{s}</main-text><form><p>{s}<label>Your name</label></form></div><div id=comments><p>{s}<p>{s} {s}</div>",
    "<body><main><aside><h4>Related</h4><p>{s}</aside><main-text><h1>Flood</h1><p>{s} {s}<p>Yes.<p>{s}</main-text><aside class=newsletter><p>{s}</aside><main-text><p>{s}</main-text><nav><a>Next</a></nav></main><div class=footer>All rights reserved. {s}</div>",
    "<body><table><tr><td class=nav><a>Home</a><td><main-text><p>{s}<p>{s} {s}<pre>level = 4</pre><p>{s}</main-text></table><div class=sponsored><p>{s} {s}</div><footer>{s}</footer>",
    "<body><nav>Home</nav><div class=banner>{s}</div><article><main-text><h1>Flood</h1><p>{s}</main-text></article><footer>&copy; {s}</footer>",
    "<body><nav>Home</nav><article><main-text><h1>Flood</h1><p>{s} {s} {s} {s}<p>{s}</main-text><section id=comments><p>{s} {s} {s} {s} {s}<p>{s} {s} {s} {s}</section></article><footer>{s}</footer>",
    "<body><nav>Home</nav><div class=post><main-text><h1>Flood</h1><p>{s}<p>{s} {s} {s} {s}</main-text></div><div id=comments><article class=comment><p>{s} {s} {s} {s} {s}</article><article class=comment><p>{s} {s}</article></div>",
    "<body><nav>Home</nav><article><main-text><h1>{s}</h1><p>{s}<figure><figcaption>The river</figcaption></figure><h2>After</h2><p>{s}</main-text><form>{s}</form><div class=share><a>Share</a></div></article>",
]


def blocks(html: str) -> list[tuple[str, int, float, bool]]:
    """The page's blocks in order: text, ancestor features, share of link text, and whether the
    block lies in a ``main-text`` element."""
    out: list[tuple[str, int, float, bool, int]] = []
    stack = [("", 0, False, 0)]
    # Elements with telling names: those names, the next such element around it, and whether the article's start lies inside.
    named_elements = [[0, 0, False]]
    texts: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(texts)).split())
        if text:
            _, mask, marked, named = stack[-1]
            out.append((text, mask, min(linked / len(text), 1.0), marked, named))
        texts.clear()
        linked = 0

    def show() -> None:
        while stack[-1][1] & _HIDDEN:
            stack.pop()

    def leave(depth: int) -> None:
        while len(stack) > depth and stack[-1][1] & _HIDDEN:
            stack.pop()
        # Inline elements that are still open end with the block around them.
        if any(name not in _INLINE for name, *_ in stack[depth:]):
            close()
        del stack[depth:]

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at and not stack[-1][1] & _HIDDEN:
            text = html[at : token.start()]
            texts.append(text)
            if stack[-1][1] & _LINK:
                linked += len(text)
        at = token.end()
        name = token[3]
        if not name:
            continue
        name = name.lower()
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    leave(depth)
                    break
            continue
        if stack[-1][1] & _HIDDEN and name in _ENDS_SHORT:
            inside = [own for own, mask, *_ in stack if mask & _HIDDEN]
            if inside[0] in _SHORT and "foreignobject" not in inside:
                show()
        _, mask, marked, around = stack[-1]
        if mask & _HIDDEN or name in _UNREAD:
            if name not in _VOID and not token[4].endswith("/"):
                stack.append((name, mask | _HIDDEN, marked, around))
            continue
        if name == "br":
            texts.append(" ")
            continue
        if name not in _INLINE:
            close()
            for closing in {_CLOSES_ITSELF.get(name), None if name in _IN_PARAGRAPH else "p"} - {None}:
                for depth in range(len(stack) - 1, 0, -1):
                    own = stack[depth][0]
                    if own == closing:
                        leave(depth)
                        break
                    if own in ("ul", "ol", "table", "div", "article", "section", "td"):
                        break
        if name in _VOID:
            continue
        _, mask, marked, around = stack[-1]
        if name in _TAGS:
            mask |= 1 << _TAGS[name]
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(token[4])).replace("_", " ") if token[4] else ""
        said = sum(1 << bit for bit, words in _WORDS if words.search(names)) if names else 0
        frame = name in _FRAME or name == "article" and not _COMMENT.search(names)
        if frame or name == "h1":
            inner = around
            while inner and not named_elements[inner][2]:
                named_elements[inner][2] = True
                inner = named_elements[inner][1]
        if said & _BESIDE and not frame:
            named_elements.append([said & _BESIDE, around, False])
            around = len(named_elements) - 1
        stack.append((name, mask | said & ~_BESIDE, marked or name == "main-text", around))
    if at < len(html) and not stack[-1][1] & _HIDDEN:
        texts.append(html[at:])
    show()
    close()
    return _with_names(out, named_elements)


def _with_names(page: list[tuple[str, int, float, bool, int]], elements: list[list]) -> list[tuple[str, int, float, bool]]:
    """Add to each block what the names around it say, but for elements that hold the article's start and most of the text."""
    size = [0] * len(elements)
    for text, *_, named in page:
        size[named] += len(text)
    whole = sum(size)
    for k in range(len(elements) - 1, 0, -1):  # inner elements come later
        size[elements[k][1]] += size[k]
    said = [0] * len(elements)
    for k, (names, around, holds_start) in enumerate(elements[1:], 1):
        said[k] = said[around] | (0 if holds_start and 2 * size[k] > whole else names)
    return [(text, mask | said[named], linked, marked) for text, mask, linked, marked, named in page]


def features(page: list[tuple[str, int, float, bool]], hide: bool = False) -> np.ndarray:
    """One row of features for each block; ``hide`` leaves out the article element."""
    mask = np.array([b[1] for b in page], np.int64)
    if hide:
        mask &= ~_ARTICLE
    size = np.array([b[0].count(" ") + 1 for b in page])
    text = [
        size <= 3, (size > 3) & (size <= 12), (size > 12) & (size <= 40), size > 40, np.array([b[2] > 0.5 for b in page]),
        np.array([b[0][-1] in ".!?:\"”»" for b in page]), np.array(["©" in b[0] or "copyright" in b[0].lower() for b in page]),
        (mask & _ARTICLE > 0) & (mask & (1 << 1 | 1 << 8) > 0), np.ones(len(page), bool),
    ]
    return np.concatenate([(mask[:, None] >> np.arange(_BITS)) & 1, np.stack(text, 1)], axis=1).astype(np.float64)


def fit(pages: list[tuple[np.ndarray, np.ndarray]], steps: int = 400, rate: float = 0.1, shrink: float = 0.002) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features for label 1 against 0, and of each pair of neighbouring labels.

    Climbs the regularised log likelihood of the labelled pages by its exact gradient, from forward
    and backward sums over all pages at once.
    """
    pages = sorted(pages, key=lambda page: -len(page[1]))
    size, n = np.array([len(y) for _, y in pages]), len(pages)
    # All first blocks, then all second ones and so on, each in the order of the pages: no page is padded.
    place, page = np.concatenate([np.arange(k) for k in size]), np.repeat(np.arange(n), size)
    order = np.lexsort((page, place))
    place, page = place[order], page[order]
    x, y = np.concatenate([own for own, _ in pages])[order], np.concatenate([labels for _, labels in pages])[order]
    count = np.bincount(place)
    start = np.r_[0, np.cumsum(count)]
    later = slice(n, None)
    earlier = start[place[later] - 1] + page[later]
    seen = np.bincount(2 * y[earlier] + y[later], minlength=4).reshape(2, 2).astype(float)
    # For each step along the pages, the blocks there and those before them.
    walk = [(slice(start[k], start[k + 1]), slice(start[k - 1], start[k - 1] + count[k])) for k in range(1, len(count))]
    w, t = np.zeros(FEATURES), np.zeros((2, 2))
    mean, spread = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
    for step in range(1, steps + 1):
        emit = np.stack([np.zeros(len(x)), x @ w], axis=1)
        forward, backward = emit.copy(), np.zeros((len(x), 2))
        for here, before in walk:
            forward[here] += np.logaddexp(forward[before, :1] + t[0], forward[before, 1:] + t[1])
        for here, before in reversed(walk):
            ahead = emit[here] + backward[here]
            backward[before] = np.logaddexp(ahead[:, :1] + t[:, 0], ahead[:, 1:] + t[:, 1])
        whole = np.logaddexp(*(forward[:n] + backward[:n]).T)[page]
        p = np.exp(forward[:, 1] + backward[:, 1] - whole)
        steps_p = np.exp(forward[earlier][:, :, None] + t + (emit + backward)[later, None, :] - whole[later, None, None])
        slope = np.r_[(y - p) @ x, (seen - steps_p.sum(0)).ravel()] / n - shrink * np.r_[w, t.ravel()]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        w, t = w + move[:FEATURES], t + move[FEATURES:].reshape(2, 2)
    return w, t


def decode(emit: np.ndarray, t: np.ndarray) -> list[int]:
    """The likeliest labels of one page, from each block's weight for label 1."""
    (t00, t01), (t10, t11) = t.tolist()
    zero, one, back = 0.0, 0.0, []
    for k, e in enumerate(emit.tolist()):
        if k:
            from_zero, from_one = zero + t00 >= one + t10, zero + t01 >= one + t11
            zero, one = (zero + t00 if from_zero else one + t10), (zero + t01 if from_one else one + t11)
            back.append((0 if from_zero else 1, 0 if from_one else 1))
        one += e
    labels = [int(one > zero)] if len(emit) else []
    for pair in reversed(back):
        labels.append(pair[labels[-1]])
    return labels[::-1]


def train(pages: DataFrame, rows: int = TRAINING_PAGES) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field on the small labelled pages and at most ``rows`` pages of the corpus that mark
    their article, chosen by a hash of their text."""
    labelled = []
    for page in _PAGES:
        found = blocks(page.replace("{s}", _SENTENCE))
        labelled += [(features(found, hide), np.array([b[3] for b in found], int)) for hide in (False, True) for _ in range(8)]
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select(F.xxhash64("html").alias("order"), "html")
    # Choose by the bare hashes first: whole pages leave their tasks only once chosen, one of each set of copies.
    chosen = [r.order for r in marked.select("order").distinct().orderBy("order").limit(rows).collect()]
    sample = marked.where(F.col("order") <= chosen[-1]).groupBy("order").agg(F.min("html").alias("html")).collect() if chosen else []
    for k, row in enumerate(sorted(sample, key=lambda r: r.order)):
        found = blocks(row.html)
        # Inside the article, what its own names call a menu, an advert, a form or comments is not text.
        aside = 1 << 0 | 1 << 2 | 1 << 3 | 1 << 4 | 1 << 12 | 1 << 13 | 1 << 14
        labels = np.array([bool(b[1] & _ARTICLE) and not b[1] & aside for b in found], int)
        if len(found):
            labelled.append((features(found, bool(k % 2)), labels))
    return fit(labelled)


def _extract(model):
    def extract(batches):
        weights, steps = model.value
        for batch in batches:
            texts = []
            for html in batch.column(2):
                page = blocks(html.as_py() or "")
                labels = decode(features(page) @ weights, steps) if page else []
                texts.append(" ".join(b[0] for b, label in zip(page, labels) if label))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return extract


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` has ``page_id, url, html``; other columns are ignored. Returns ``page_id, url, text, n_chars``: the
    article's blocks in page order, joined by one space, with character references decoded and
    white space inside a block turned into one space. Null, empty and markup-only pages give an empty
    text. Repeated rows are each extracted.
    """
    model = pages.sparkSession.sparkContext.broadcast(train(pages))
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        _extract(model), "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of the whole pages table."""
    return extract_text(read_table(spark, tables_dir, "pages"))
