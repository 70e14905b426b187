"""Elements of stored web pages, read with the standard library's HTML parser.

A page is parsed once, in Arrow batches where it is read, and only the few
texts and attributes a job asks for leave the parser.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from sieveworks.functions.text import _c

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class Element:
    """A tag with its attributes, and what stands inside it in page order."""

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag, self.attrs, self.inside = tag, attrs, []

    def find(self, tag: str, name: str | None = None) -> Iterator[Element]:
        """Elements below this one by tag and class name, in page order."""
        waiting = [x for x in reversed(self.inside) if isinstance(x, Element)]
        while waiting:
            one = waiting.pop()
            if one.tag == tag and (name is None or name in one.attrs.get("class", "").split()):
                yield one
            waiting += [x for x in reversed(one.inside) if isinstance(x, Element)]

    def text(self) -> str:
        """All text inside, tags removed and character references decoded."""
        parts, waiting = [], list(reversed(self.inside))
        while waiting:
            one = waiting.pop()
            if isinstance(one, str):
                parts.append(one)
            else:
                waiting += reversed(one.inside)
        return "".join(parts)


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {})
        for name, value in attrs:
            element.attrs.setdefault(name, value or "")
        self.open[-1].inside.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.open.pop()

    def handle_endtag(self, tag):
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return

    def handle_data(self, data):
        self.open[-1].inside.append(data)


_TAG, _STOP = re.compile(r"<(?=[a-zA-Z/])"), re.compile(r"""[>"']""")


# A plain tag, without < or > in its attributes; most pages have no others.
_PLAIN = re.compile(r"""<[a-zA-Z/](?>[^<>"']+|"[^"<>]*"|'[^'<>]*')*+>""")


def closed_tags(page: str) -> str:
    """The page with the ``<`` of every tag that never ends written as ``&lt;``, without a last comment that never does.

    Parsers look for the end of such a tag again and again, up to the end of
    the page.  Here each stretch between quotes is looked at once.
    """
    if page.count("<") == len(_PLAIN.findall(page)):
        return page
    ends: dict[int, bool] = {}  # whether a tag that is outside quotes at this place ends
    last = {sign: page.rfind(sign) for sign in "\"'>"}
    tail = page[last[">"] + 1:].split("<!--")[0].replace("<", "&lt;")
    kept, done, start, stop = [], 0, 0, None
    for tag in _TAG.finditer(page, 0, last[">"] + 1):
        at, passed = tag.end(), []
        while at not in ends:
            if stop is None or not start <= at <= stop.start():
                start, stop = at, _STOP.search(page, at)
            if stop is None or stop[0] == ">":
                ends[at] = stop is not None
            elif last[stop[0]] <= stop.start():
                ends[at] = False
            else:
                passed.append(at)
                at = page.index(stop[0], stop.end()) + 1
        ends.update(dict.fromkeys(passed, ends[at]))
        if not ends[at]:
            kept += [page[done:tag.start()], "&lt;"]
            done = tag.end()
    return "".join([*kept, page[done:last[">"] + 1], tail])


def parse(page: str | None) -> Element:
    """The page as a tree; comments are left out, and an unclosed tag ends with the one around it."""
    tree = _Tree()
    tree.feed(closed_tags(page or ""))
    tree.close()
    return tree.open[0]


def read_pages(pages: Column | str, read: Callable[[Element], list], returns: str) -> Column:
    """A column with what ``read`` finds on each parsed page."""
    def parsed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([read(parse(page)) for page in batch], dtype=object)

    return F.pandas_udf(parsed, returns)(_c(pages))


def attribute_values(page: Element, tag: str, name: str, where: tuple[str, str]) -> list[str]:
    """Attribute ``name`` of every ``tag`` that has it and whose other attribute has exactly the value."""
    return [x.attrs[name] for x in page.find(tag) if x.attrs.get(where[0]) == where[1] and name in x.attrs]
