"""Plain-Python restatements of query rules, used as brute-force checks."""

import html
import re
from html.parser import HTMLParser


class _Tree(HTMLParser):
    VOID = {"br", "img", "meta", "input", "hr", "link"}

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = {"tag": None, "attrs": {}, "children": [], "parent": None}
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = {"tag": tag, "attrs": dict(attrs), "children": [], "parent": self.cur}
        self.cur["children"].append(node)
        if tag not in self.VOID:
            self.cur = node

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n["tag"] != tag:
            n = n["parent"]
        if n is not None and n["parent"] is not None:
            self.cur = n["parent"]

    def handle_data(self, data):
        self.cur["children"].append(data)


def parse(doc):
    t = _Tree()
    t.feed(doc)
    return t.root


def walk(node):
    for c in node["children"]:
        if isinstance(c, dict):
            yield c
            yield from walk(c)


def text(node):
    out = []
    for c in node["children"]:
        out.append(c if isinstance(c, str) else text(c))
    return "".join(out)


def classes(node):
    return (node["attrs"].get("class") or "").split()


def first_digits(s):
    m = re.findall(r"\d+", s.replace(".", "").replace(",", ""))
    return int(m[0]) if m else 0


def listing_cards(page_html):
    cards = []
    for art in walk(parse(page_html)):
        if art["tag"] != "article" or "item" not in classes(art) or not art["attrs"].get("data-element-id"):
            continue
        nodes = list(walk(art))
        link = next((n for n in nodes if n["tag"] == "a" and "item-link" in classes(n)), None)
        price = next((n for n in nodes if n["tag"] == "span" and "item-price" in classes(n)), None)
        by_area = next((n for n in nodes if n["tag"] == "span" and "item-price-by-area" in classes(n)), None)
        rec = {
            "id": art["attrs"]["data-element-id"],
            "title": text(link).strip() if link else "N/A",
            "price": first_digits(text(price)) if price else 0,
            "price_mq": float(first_digits(text(by_area))) if by_area else 0.0,
            "rooms": 0,
            "area": 0,
        }
        for d in (n for n in nodes if n["tag"] == "span" and "item-detail" in classes(n)):
            t = text(d).lower()
            if "m²" in t:
                rec["area"] = first_digits(t)
            elif "bilocale" in t:
                rec["rooms"] = 2
            elif "trilocale" in t:
                rec["rooms"] = 3
            elif "quadrilocale" in t:
                rec["rooms"] = 4
            elif "local" in t:
                rec["rooms"] = first_digits(t)
        if rec["price_mq"] == 0 and rec["area"] > 0:
            from decimal import ROUND_HALF_UP, Decimal

            q = Decimal(rec["price"]) / Decimal(rec["area"])
            rec["price_mq"] = float(q.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        cards.append(rec)
    return cards


def title_items(snapshot_html):
    out = []
    for n in walk(parse(snapshot_html)):
        if n["tag"] == "div" and n["attrs"].get("data-testid") == "titleItem":
            t = (n["attrs"].get("data-title") or "").strip()
            if t and t not in out:
                out.append(t)
    return out


def paragraphs(page_texts):
    full = "".join(t + "\n" for t in page_texts if t)
    pieces = re.split(r"\n\s*\n", full)
    return [p.strip().replace("\n", " ") for p in pieces if p.strip() and len(p.split()) > 10]


def collect(passes, cap=1400, patience=5):
    """passes: list of title lists in pass order (pass numbers 1..n)."""
    collected, order, stale = set(), [], 0
    if len(passes) >= 2 and not passes[0] and not passes[1]:
        return []
    limit = None if cap is None else cap // 10 + 20
    for k, titles in enumerate(passes, start=1):
        new = sorted(set(titles) - collected)
        room = len(new) if cap is None else max(cap - len(collected), 0)
        take = new[:room]
        for t in take:
            collected.add(t)
            order.append((t, k))
        stale = 0 if take else stale + 1
        if cap is not None and len(collected) >= cap:
            break
        if stale >= patience:
            break
        if limit is not None and k >= limit:
            break
    return order


def unescape(s):
    return html.unescape(s)
