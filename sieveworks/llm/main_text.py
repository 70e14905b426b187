"""Main text of web pages by a recurrent block labeller.

A page is read as the sequence of its text blocks.  Each block gives two
hashed vectors, one of its tag path and one of its words.  A bidirectional
LSTM reads the sequence both ways and says for every block, in view of the
whole page, whether it belongs to the main text.

The labeller is trained on a bounded sample of the pages themselves.  Where
their markup names its parts (article, nav, footer), that is the label.  The
same texts, set anew in other usual layouts, teach the parts and names that
the sample lacks.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveworks.session import stage
from sieveworks.sources.html import closed_tags
from sieveworks.sources.tables import read_table

SAMPLE_PAGES = 300
PATH_BITS, WORD_BITS = 96, 64
STATE = 24
# Blocks read in one go, and those of one page among them: longer pages go on from the state reached.
TOGETHER, MOST_BLOCKS = 8192, 512

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|$)|<(script|style|template|noscript|svg)\b.*?(?:</\1\s*>|$)|<[!?][^>]*>|"""
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Tags that stand inside a line of text and do not end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Tags that end an open one of the same name, as their end tag is often left out.
ENDS_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

MAIN_PARTS = {"article", "main"}
OTHER_PARTS = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "ad", "menu", "sidebar", "comments"}
# Usual paths of main text, and of everything else, for the layouts that are set anew.
MAIN_PATHS = ["article p", "article section p", "main p", "main div .content p", "div .post-body p", "div #content p",
              "div .entry-content p", "div .story p", "div .article-text div", "article blockquote", "article ul li", "article h2"]
OTHER_PATHS = [
    ["nav ul li", "div .menu ul li", "header nav ul li", "ul .breadcrumbs li"],
    ["header div", "header h1", "div #header p", "div .banner p"],
    ["div .ad", "div .advert p", "article div .ad", "aside .sponsored p"],
    ["div .cookie-notice p", "div .consent p", "div role-dialog p", "div .notice"],
    ["aside p", "div .sidebar p", "div .related ul li", "aside ul li", "div .share"],
    ["div .comments p", "section .comments div .comment p", "div #comments ul li", "article section .comments p"],
    ["form p", "form label", "div .newsletter form p", "article form p"],
    ["footer p", "footer", "div .footer p", "div #footer ul li"],
]

Block = tuple[tuple[str, ...], str, float]


def blocks(page: str | None) -> list[Block]:
    """Tag path, text and share of linked characters of a page's text blocks, in page order.

    A path has tag names and, with a mark before them, class names and ids.
    Scripts, styles and comments have no text; character references are
    decoded and white space in a block is one space.
    """
    found: list[Block] = []
    path: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    linked, at, page = 0, 0, closed_tags(page or "")

    def close() -> None:
        nonlocal linked
        if words := " ".join(html.unescape("".join(text)).split()):
            names = tuple(name for tag, more in path if tag not in INLINE for name in (tag, *more))
            found.append((names, words, min(1.0, linked / len(words))))
        text.clear()
        linked = 0

    def add(part: str) -> None:
        nonlocal linked
        text.append(part)
        if part and any(tag == "a" for tag, _ in path):
            linked += len(part)

    for mark in _MARKUP.finditer(page):
        add(page[at:mark.start()])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close()
        elif tag == "br":
            text.append(" ")
        if mark[2]:
            if any(tag == name for name, _ in path):
                while path.pop()[0] != tag:
                    pass
            continue
        if tag in ENDS_ITSELF and any(tag == name for name, _ in path[-3:]):
            while path.pop()[0] != tag:
                pass
        if tag not in VOID:
            names = " ".join("".join(x) for x in _NAMES.findall(mark[4])).lower().split() if mark[4] else ()
            path.append((tag, tuple("." + re.sub(r"[\W\d_]+", "-", name) for name in names)))
    add(page[at:])
    close()
    return found


class Places(dict):
    """Place of a name in a hashed vector, filled as names appear."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size

    def __missing__(self, name: str) -> int:
        if len(self) > 200_000:
            self.clear()
        place = self[name] = zlib.crc32(name.encode("utf-8", "surrogatepass")) % self.size
        return place


_PATHS, _WORDS = Places(PATH_BITS), Places(WORD_BITS)


def _hashed(names: list[str], places: Places) -> np.ndarray:
    return np.bincount([places[name] for name in names], minlength=places.size)


def _vector(block: Block, paths: dict) -> np.ndarray:
    """A block's input: its path, its words and three measures."""
    names, text, linked = block
    if (path := paths.get(names)) is None:
        parts = [part for name in names for part in ([name] if name[0] != "." else {name, *("." + x for x in name[1:].split("-"))})]
        if len(paths) > 50_000:
            paths.clear()
        path = paths[names] = np.minimum(_hashed(parts, _PATHS), 2)
    words = text.lower().split()
    share = _hashed(words, _WORDS)
    share = share / np.sqrt(share @ share)
    return np.concatenate([path, share, [np.log1p(len(words)) / 4, linked, float(text[-1] in ".!?")]], dtype=np.float32)


class Labeller:
    """A bidirectional LSTM with one output per block, in numpy."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None):
        rng, size = np.random.default_rng(3), PATH_BITS + WORD_BITS + 3
        self.w = weights or {
            **{f"in{d}": rng.normal(0, 0.1, (size, 4 * STATE)) for d in "fb"},
            **{f"state{d}": rng.normal(0, 0.1, (STATE, 4 * STATE)) for d in "fb"},
            **{f"bias{d}": np.repeat([1.0, 0.0, 0.0, 0.0], STATE) for d in "fb"},
            "out": rng.normal(0, 0.1, 2 * STATE), "bias": np.zeros(1)}

    def _read(self, x: np.ndarray, real: np.ndarray, d: str, learn: bool = False,
              reached: tuple | None = None) -> tuple[np.ndarray, list, tuple]:
        """States after each block, reading forward or backward, what learning needs, and where to go on from."""
        given = x @ self.w["in" + d] + self.w["bias" + d]
        h, c = reached or np.zeros((2, len(x), STATE), given.dtype)
        states, kept = np.zeros((*x.shape[:2], STATE), given.dtype), []
        for t in range(x.shape[1]) if d == "f" else range(x.shape[1] - 1, -1, -1):
            z = given[:, t] + h @ self.w["state" + d]
            gates = 1 / (1 + np.exp(-np.clip(z[:, :3 * STATE], -30, 30)))
            f, i, o = gates[:, :STATE], gates[:, STATE:2 * STATE], gates[:, 2 * STATE:]
            g, m = np.tanh(z[:, 3 * STATE:]), real[:, t, None]
            new = f * c + i * g
            shown = np.tanh(new)
            if learn:
                kept.append((t, h, c, f, i, o, g, shown, m))
            h, c = m * (o * shown), m * new
            states[:, t] = h
        return states, kept, (h, c)

    def scores(self, pages: list[list[Block]], paths: dict, most: int) -> np.ndarray:
        """A row of scores per page, each in view of the whole page; vectors of ``most`` blocks are held at a time."""
        longest = max(map(len, pages))
        scores = np.tile(self.w["bias"], (len(pages), longest))
        starts, held = range(0, longest, most), -1
        for k, d in enumerate("fb"):
            reached = None
            for start in starts if d == "f" else reversed(starts):
                if start != held:
                    x, real = _padded([[_vector(b, paths) for b in page[start:start + most]] for page in pages])
                    held = start
                states, _, reached = self._read(x, real, d, reached=reached)
                scores[:, start:start + most] += states @ self.w["out"][k * STATE:(k + 1) * STATE]
        return scores

    def gradients(self, x: np.ndarray, real: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over real blocks."""
        read = {d: self._read(x, real, d, learn=True) for d in "fb"}
        both = np.concatenate([read[d][0] for d in "fb"], axis=2)
        error = (1 / (1 + np.exp(-(both @ self.w["out"] + self.w["bias"]))) - y) * real / real.sum()
        grad = {"out": np.einsum("bt,bth->h", error, both), "bias": np.array([error.sum()])}
        for k, d in enumerate("fb"):
            into = error[:, :, None] * self.w["out"][k * STATE:(k + 1) * STATE]
            dz_all, dh, dc = np.zeros((*x.shape[:2], 4 * STATE)), 0.0, 0.0
            grad["state" + d] = np.zeros((STATE, 4 * STATE))
            for t, h, c, f, i, o, g, new, m in reversed(read[d][1]):
                dh, dc = (dh + into[:, t]) * m, dc * m
                dc = dc + dh * o * (1 - new**2)
                dz = np.concatenate([dc * c * f * (1 - f), dc * g * i * (1 - i), dh * new * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                dz_all[:, t] = dz
                grad["state" + d] += h.T @ dz
                dh, dc = dz @ self.w["state" + d].T, dc * f
            grad["in" + d] = np.einsum("bti,btj->ij", x, dz_all, optimize=True)
            grad["bias" + d] = dz_all.sum((0, 1))
        return grad


def _padded(pages: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, real = np.zeros((len(pages), longest, PATH_BITS + WORD_BITS + 3), np.float32), np.zeros((len(pages), longest), np.float32)
    for k, page in enumerate(pages):
        if page:
            x[k, :len(page)], real[k, :len(page)] = page, 1
    return x, real


def _named_part(names: tuple[str, ...]) -> int | None:
    """1 for blocks that the markup names main text, 0 for other named parts, else nothing."""
    plain = {name.lstrip(".") for name in names}
    return 0 if plain & OTHER_PARTS else 1 if plain & MAIN_PARTS else None


def _likely_part(block: Block, longest: int) -> int:
    """A guess where no markup names main text: long texts without many links are, outside other named parts."""
    names, text, linked = block
    return int(_named_part(names) != 0 and linked < 0.5 and 2 * len(text) >= longest)


def names_main_text(page: str | None) -> bool:
    """Whether the markup of ``page`` names some block main text."""
    return any(_named_part(names) for names, _, _ in blocks(page))


def _set_anew(main: list[str], other: list[str], rng: np.random.Generator) -> list[tuple[Block, int]]:
    """A page's main text in another usual layout, among parts that are not."""
    def pick(texts, most):
        return [texts[k] for k in rng.integers(0, len(texts), rng.integers(1, most + 1))]

    def part(choice, texts, label):
        names = tuple(choice[rng.integers(len(choice))].replace("#", ".").split())
        linked = float("li" in names and not label)
        return [((("html", "body") + names), text, linked) for text in texts], label

    prose, short = main, other or main
    page = [part(MAIN_PATHS, main, 1)]
    for k, choice in enumerate(OTHER_PATHS):
        if rng.random() < 0.5:
            there = part(choice, pick(prose if k in (2, 5) else short, 4), 0)
            page.insert(0 if k < 4 else len(page), there)
    return [(block, label) for found, label in page for block in found]


def train(pages: list[str], turns: int = 6, rate: float = 0.01) -> dict[str, np.ndarray]:
    """Weights learnt from pages whose markup names parts, and from their texts set anew.

    If no page names its main text, the long texts of each page count as it.
    Without such texts either, the weights find no main text anywhere.
    """
    rng, examples, paths = np.random.default_rng(5), [], {}
    read = [[(block, _named_part(block[0])) for block in blocks(page)] for page in pages]
    if not any(label for page in read for _, label in page):
        for page in read:
            longest = max((len(b[1]) for b, label in page if label != 0 and b[2] < 0.5), default=0)
            page[:] = [(b, _likely_part(b, longest)) for b, _ in page]
    for page in read:
        first = next((k for k, (_, label) in enumerate(page) if label), 0) // MOST_BLOCKS * MOST_BLOCKS
        named = page[first:first + MOST_BLOCKS]
        main, other = ([block[1] for block, label in named if label == k] for k in (1, 0))
        if main:
            examples += [[(b, label or 0) for b, label in named], _set_anew(main, other, rng), _set_anew(main, other, rng)]
    ready = [([_vector(b, paths) for b, _ in page], [label for _, label in page]) for page in examples]
    model = Labeller()
    if not ready:
        return model.w | {"out": np.zeros(2 * STATE), "bias": -np.ones(1)}
    first, second = ({k: np.zeros_like(v) for k, v in model.w.items()} for _ in range(2))
    step = 0
    for _ in range(turns):
        order = rng.permutation(len(ready))
        for at in range(0, len(order), 16):
            some = [ready[k] for k in order[at:at + 16]]
            x, real = _padded([page for page, _ in some])
            y = np.zeros(real.shape)
            for k, (_, labels) in enumerate(some):
                y[k, :len(labels)] = labels
            step += 1
            for name, g in model.gradients(x, real, y).items():  # Adam
                first[name] = 0.9 * first[name] + 0.1 * g
                second[name] = 0.99 * second[name] + 0.01 * g * g
                model.w[name] -= rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
    return model.w


def main_blocks(pages: list[str | None], model: Labeller, paths: dict) -> list[list[str]]:
    """The texts of each page's main blocks."""
    read = [blocks(page) for page in pages]
    left = sorted((k for k, page in enumerate(read) if page), key=lambda k: len(read[k]))
    main: list[list[str]] = [[] for _ in read]
    while left:
        many = TOGETHER // min(MOST_BLOCKS, len(read[left[-1]])) or 1
        some, left = left[-many:], left[:-many]
        for k, scores in zip(some, model.scores([read[k] for k in some], paths, MOST_BLOCKS)):
            main[k] = [b[1] for b, score in zip(read[k], scores) if score > 0]
    return main


def training_sample(pages: DataFrame, most: int) -> DataFrame:
    """``html`` of the first ``most`` pages, by hash of their id, whose markup names main text.

    Pages are read for it a share of all hashes at a time, until there are
    enough.  If no page names its main text, the first ones of all are taken.
    """
    @F.pandas_udf("boolean")
    def named(texts: pd.Series) -> pd.Series:
        return texts.map(names_main_text).astype(bool)

    placed = pages.filter("html is not null").select("page_id", "html", F.xxhash64("page_id").alias("place"))
    share = 2 * most / max(1, placed.count())
    while True:
        part = placed.filter(F.col("place") < int((share - 0.5) * 2**64)) if share < 1 else placed
        # Without one of these words in its markup no page names main text.
        found = part.filter(F.lower("html").rlike("|".join(sorted(MAIN_PARTS)))).filter(named("html"))
        n = found.select("place").count() if share < 1 else 0
        if n >= most or share >= 1:
            break
        share *= 8
    first = stage(found.orderBy("place", "page_id").limit(most).select("html"), "main-text")
    return first if not first.isEmpty() else placed.orderBy("place", "page_id").limit(most).select("html")


def extract(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """Main text of every page, its blocks in page order joined by one space.

    The labeller learns from at most ``sample_pages`` pages, the first by
    hash of their id whose markup names main text; if there are none, from
    the long texts of others.  Null and empty pages, and pages without main text,
    give an empty text.  Repeated rows stay; other columns are not read.
    """
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = train([page for batch in batches for page in batch["html"]])
        yield pd.DataFrame({"name": list(weights), "shape": [list(w.shape) for w in weights.values()],
                            "values": [w.astype(np.float32).tobytes() for w in weights.values()]})

    rows = pages.select("page_id", "url", "html")
    sample = (
        training_sample(rows, sample_pages).repartition(1)
        .sortWithinPartitions("html").mapInPandas(learn, "name string, shape array<int>, values binary").collect()
    )
    weights = {row["name"]: np.frombuffer(row["values"], np.float32).reshape(row["shape"]) for row in sample}
    sent = pages.sparkSession.sparkContext.broadcast(weights or None)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, paths = Labeller(sent.value), {}
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch[at:at + 1024]
                texts = [" ".join(found) for found in main_blocks(list(part["html"]), model, paths)]
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": texts,
                                    "n_chars": [len(text) for text in texts]})

    types = dict(rows.dtypes)
    return rows.mapInPandas(label, f"page_id {types['page_id']}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every stored web page, without menus, adverts, comments and markup."""
    return extract(read_table(spark, tables_dir, "pages"))
