"""Each corpus operator against a plain restatement on small texts made up for the test."""

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sieveworks.llm import (
    decontamination, main_text, mixing, quality, repeats, sharding, similarity, token_counts, training_order,
)

SCHEMA = "doc_id long, text string, source string, hash long"  # ``hash`` clashes with a working column


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "Ru", "té", "os"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, loops, empty, null and long texts."""
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(60)] + [prose(rng, 4000)]
    passage = prose(rng, 60)
    texts += [prose(rng, 20) + " " + passage + " " + prose(rng, 20) for _ in range(12)]
    base = prose(rng, 100).split()
    for k in range(25):
        near = list(base)
        near[k * 4 % 100] = f"edit{k}"
        texts.append(" ".join(near))
    texts += texts[:6] + ["", "  \n", None, "one two", "One  two", "ha " * 90, "x" * 400]
    texts += [prose(random.Random(9), 13), prose(random.Random(9), 13) + " end"]
    return [(k, text, ["a", "b", None, "c"][k % 7 % 4], k) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_greedy_longest_match(docs, rows, nothing):
    vocabulary = [b" ka", b"ka", b"kalo", b"lomi", b" lom", b"mi", b"ikaka", b"Ru", b"osos", "té".encode()]
    known = {*vocabulary, *(bytes([b]) for b in range(256))}

    def greedy(word: bytes) -> int:
        n = at = 0
        while at < len(word):
            at += next(size for size in range(len(word) - at, 0, -1) if word[at:at + size] in known)
            n += 1
        return n

    expected = {k: sum(greedy(b" " + w.encode()) for w in (t or "").split()) for k, t, *_ in rows}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, vocabulary).collect()} == expected
    assert token_counts.count_tokens(nothing, vocabulary).count() == 0


def test_shards_keep_their_limit_and_every_document(docs, rows, nothing):
    placed = sharding.assign_shards(docs, max_bytes=3000).collect()
    size = {k: len((t or "").encode()) for k, t, *_ in rows}
    assert {r.doc_id: r.n_bytes for r in placed} == size and len(placed) == len(rows)
    shards = {}
    for r in placed:
        shards.setdefault(r.shard, []).append(size[r.doc_id])
    assert all(sum(s) <= 3000 or len(s) == 1 for s in shards.values()) and len(shards) > 5
    assert not any(a != b and b.startswith(a) for a in shards for b in shards)
    assert sharding.assign_shards(nothing).count() == 0


def test_edit_distance_and_leaks(spark, docs, nothing):
    def plain(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        return min(row)

    rng = random.Random(2)
    for _ in range(200):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(a, 12))) for a in (1, 0))
        assert decontamination.best_match(item, text)[0] == plain(item, text)
    item = "The quick brown fox jumps over the lazy dog, and then it sleeps for nine hours."
    texts = [f"Intro. {item} End.", item.upper().replace("QUICK", "QUIK"), item[:40], "clean text", None, item]
    mine = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, "yes"), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in decontamination.find_leaks(mine, bench).collect()}
    assert found == {(0, 7): 0, (1, 7): 1, (5, 7): 0}
    assert sorted(r.doc_id for r in decontamination.remove_leaks(mine, bench).collect()) == [2, 3, 4]
    assert decontamination.find_leaks(mine, bench.limit(0)).count() == 0 == decontamination.find_leaks(nothing, bench).count()


def test_training_order_is_a_permutation_and_round_trips(docs, rows, nothing):
    for n in (1, 2, 3, 17, 1000):
        order = training_order.Permutation(n, seed=5)
        slots = order.slot(np.arange(n))
        assert sorted(slots) == list(range(n)) and (order.index(slots) == np.arange(n)).all()
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], training_order.RANKS_FILE)
    got = training_order.training_order(docs, ranks, length=64, per_shard=16).collect()
    assert sorted(r.slot for r in got) == list(range(len(got)))
    assert all(r.offset == r.slot % 16 * 128 and r.shard == r.slot // 16 and len(r.tokens) == 128 for r in got)
    import base64

    tokens = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in open(ranks, "rb"))}
    pieces = {}
    for r in got:
        ids = np.frombuffer(r.tokens, np.uint16)[:r.n_tokens]
        for doc_id, start, end in zip(r.doc_ids, r.starts, [*r.starts[1:], len(ids)]):
            text = b"".join(tokens.get(int(i), b"|END|") for i in ids[start:end])
            pieces.setdefault(doc_id, []).append(text)
    for k, text, *_ in rows:
        assert sum(map(len, pieces[k])) == len((text or "").encode()) + 5
        if len(pieces[k]) == 1:
            assert pieces[k][0] == (text or "").encode() + b"|END|"
    assert training_order.training_order(nothing, ranks).count() == 0


@pytest.mark.parametrize("crowded", [5000, 1])
def test_repeats_equal_a_search_of_every_window(docs, rows, nothing, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    seen, expected = set(), {}
    for k, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        expected[k] = hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest(), len(re.findall(b"\1+", gone))
    got = {r.doc_id: (hashlib.sha256(r.kept).hexdigest(), len(r.spans)) for r in repeats.without_repeats(docs).collect()}
    assert got == expected
    assert repeats.without_repeats(nothing).count() == 0


def test_comparing_many_segments_takes_little_memory():
    text = np.random.default_rng(2).integers(97, 123, (20_000, 130)).astype(np.uint8)
    segments = pd.DataFrame({"doc_id": np.arange(40_000), "start": 0, "key": np.arange(40_000) // 2,
                             "segment": [row.tobytes() for row in text for _ in range(2)]})
    tracemalloc.start()
    spans = pd.concat(repeats._sorted_groups(segments[at:at + 10_000] for at in range(0, 40_000, 10_000)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(spans["doc_id"]) == list(range(1, 40_000, 2)) and set(spans["windows"]) == {31}
    assert peak < 200 << 20


def test_suffix_order():
    rng = np.random.default_rng(1)
    for size in (1, 2, 50, 700):
        data = rng.integers(97, 100, size).astype(np.uint8)
        text = data.tobytes()
        order, common = repeats.suffix_order(data, depth=size + 1)
        assert order.tolist() == sorted(range(size), key=lambda k: text[k:])
        for a, b, n in zip(order, order[1:], common[1:]):
            shared = os.path.commonprefix([text[a:], text[b:]])
            assert n >= len(shared)


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_near_copies_equal_comparing_all_pairs(docs, rows, nothing, width, percent):
    sets, group = {}, {}
    for k, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[k] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
        group[k] = k
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.near_copy_groups(docs, width, percent).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in sets}
    assert len(set(group.values())) < len(group) - 20
    assert similarity.near_copy_groups(nothing).count() == 0


def test_quality_on_held_out_labels(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    got = quality.document_quality(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").filter("held_out")
    right = got.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.98


def test_main_text_of_sample_pages(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    odd = spark.createDataFrame([(-1, "u", None), (-2, None, ""), (-3, "u", "<p>a<b")], "page_id long, url string, html string")
    got = {r.page_id: r for r in main_text.extract(pages.select("page_id", "url", "html").union(odd)).collect()}
    right = 0
    for page in pages.collect():
        inside = re.search("<article>(.*?)</article>", page.html, re.S)[1]
        import html

        right += got[page.page_id].text == " ".join(html.unescape(re.sub("<[^>]+>", " ", inside)).split())
    assert right > 0.97 * pages.count() and got[-1].text == got[-2].text == ""


def test_mix_meets_its_targets(docs, rows, nothing):
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows) and sorted(got) == sorted(mixing.mix_sources(docs.repartition(2)).collect())
    sizes, taken, target, largest = Counter(), Counter(), {}, Counter()
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source], largest[r.source] = r.target, max(largest[r.source], r.size)
        assert r.taken <= 3 * r.size
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(target[s] <= 3 * sizes[s] + 1e-6 and abs(taken[s] - target[s]) <= largest[s] / 2 for s in sizes)
    assert mixing.mix_sources(nothing).count() == 0


def test_small_documents_even_out_a_long_one_in_any_number_of_blocks(spark):
    sizes = [("a", 400)] * 300 + [("a", 40_000)] + [("b", 30 + k % 50) for k in range(900)] + [(None, 70)]
    units = spark.createDataFrame([(k, *row, 0.4) for k, row in enumerate(sizes)], "doc_id long, source string, size long, part double")
    for block in (20, 4096):
        for seed in range(3):
            got = mixing.round_copies(units, seed, block).collect()
            assert sorted((r.doc_id, r.source, r.size) for r in got if r.source) == [
                (k, *row) for k, row in enumerate(sizes) if row[0]] and len(got) == len(sizes)
            off = Counter()
            for r in got:
                assert r.part in (0, 1)
                off[r.source] += (r.part - 0.4) * r.size
            assert abs(off["a"]) <= 200.001 and abs(off["b"]) <= 15.001 and off[None] == pytest.approx(-28)


def test_leaks_of_short_items_in_any_script_and_without_id(spark):
    # Items and texts are made up for the test.
    items = [(1, "Who wrote Emma?"), (2, "水的沸点是多少度"), (3, "น้ำเดือดที่กี่องศา"), (4, "art"), (5, "?!"),
             (None, "Name the largest planet that orbits our sun.")]
    texts = ["Quiz: who wrote Emma? Austen.", "他问：水的沸点是多少度？一百度。", "ถามว่าน้ำเดือดที่กี่องศาครับ", "a party, smart",
             "modern art!", "Name the largest planet that orbits our sun", "?!"]
    mine = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.distance) for r in decontamination.find_leaks(mine, bench).collect()}
    assert found == {(0, 1, 0), (1, 2, 0), (2, 3, 0), (4, 4, 0), (5, None, 0)}
    assert sorted(r.doc_id for r in decontamination.remove_leaks(mine, bench).collect()) == [3, 6]


def test_long_pages_are_labelled_as_a_whole(monkeypatch):
    rng = random.Random(6)
    pages = ["".join(f"<{tag}>{prose(rng, 5)}</{tag}>" for tag in rng.choices(["p", "div", "h2", "li"], k=k)) for k in (90, 31, 7, 64)]
    model = main_text.Labeller()
    model.w = {name: w * 4 for name, w in model.w.items()}
    whole = main_text.main_blocks([*pages, None], model, {})
    assert 20 < len(whole[0]) < 70 and whole[-1] == []
    monkeypatch.setattr(main_text, "MOST_BLOCKS", 8)
    assert main_text.main_blocks([*pages, None], model, {}) == whole
    read = [main_text.blocks(page) for page in pages]
    assert model.scores(read, {}, most=8) == pytest.approx(model.scores(read, {}, most=100))


def test_labeller_learns_from_the_pages_that_name_main_text(spark):
    rng = random.Random(8)

    def page(k, tag):
        return (f"<body><nav><ul><li><a>{prose(rng, 2)}</a></li></ul></nav><{tag}>"
                + "".join(f"<p>text{k} {prose(rng, 40)}.</p>" for _ in range(4)) + f"</{tag}><footer>{prose(rng, 3)}</footer></body>")

    rows = [(k, "u", page(k, "article" if k % 50 == 7 else "div")) for k in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    sample = {r.html for r in main_text.training_sample(pages, 5).collect()}
    assert len(sample) == 5 and all("<article>" in html for html in sample)
    assert main_text.training_sample(pages, 20).count() == 8
    unnamed = pages.filter("page_id % 50 != 7")
    assert main_text.training_sample(unnamed, 20).count() == 20
    got = main_text.extract(unnamed, 20).collect()
    assert sum(r.text.count(f"text{r.page_id} ") == 4 for r in got) > 0.95 * len(got)
    nothing = main_text.Labeller(main_text.train(["<nav>a</nav>"]))
    assert main_text.main_blocks(["<p>a b c</p>"], nothing, {}) == [[]]


def test_a_common_passage_leaves_few_pieces_to_compare(spark):
    shared = prose(random.Random(3), 60).encode()[:107]
    rows = [(k, 10, 1, shared) for k in range(50)] + [(k, 200, 2, shared[7:100] + b"%07d" % k) for k in range(40)]
    rows += [(k, 400, 3, b"%03d" % k + shared[:97] + b"same") for k in range(30)]
    pieces = spark.createDataFrame([(*row[:3], bytearray(row[3])) for row in rows], "doc_id long, start long, key long, segment binary")
    left, later = repeats.settle_equal(pieces, most=35)
    assert Counter(r.key for r in left.collect()) == {1: 1, 3: 30}
    assert sorted(map(tuple, later.collect())) == [(k, 10, 8) for k in range(1, 50)]
    left, later = repeats.settle_equal(pieces, most=20)
    assert Counter(r.key for r in left.collect()) == {1: 1}
    assert sorted(r.start + k for r in later.collect() if r.start > 200 for k in range(r.windows)) == [402] * 20 + [403] * 29 + [404] * 29


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark):
    rng = random.Random(12)
    one, two, three = (prose(rng, 60) for _ in range(3))
    rows = [(5, one, 1), (3, one + " end", 2), (3, two, 3), (3, two, 4), (None, two, 5), (None, three, 6), (None, three, 7), (9, None, 8), (9, None, 9)]
    clashing = "doc_id long, text string, _copy long"
    kept = similarity.keep_one_of_each(spark.createDataFrame(rows, clashing)).collect()
    assert sorted(r.text or "" for r in kept) == sorted(["", "", one + " end", two, three])
    assert all(r.doc_id == 3 for r in kept if r.text in (one + " end", two))
    plain = spark.createDataFrame([(5, one, 1), (3, one, 2), (4, None, 3)], clashing)
    assert sorted(r._copy for r in similarity.keep_one_of_each(plain).collect()) == [2, 3]


def test_mixed_corpus_repeats_rows_whatever_their_columns(spark):
    rows = [(k, "word " * (k % 7 + 1), "ab"[k % 2], k) for k in range(200)] + [(None, "x y", None, 0), (300, None, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _copies long")
    got = Counter(r.doc_id for r in mixing.repeat_documents(docs).collect())
    assert got == {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect() if r.copies}
    assert mixing.repeat_documents(docs).columns == docs.columns


def test_shards_are_written_once_and_read_from_any_slot(docs, tmp_path):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], training_order.RANKS_FILE)
    ordered = training_order.training_order(docs, ranks, length=64, per_shard=16)
    rows = {r.slot: r.tokens for r in ordered.collect()}
    for _ in range(2):  # a second run replaces each file by the same one
        written = training_order.write_shards(ordered, str(tmp_path)).collect()
    assert sum(r.sequences for r in written) == len(rows) and all(r.first_slot == r.shard * 16 for r in written)
    assert sorted(p.name for p in tmp_path.iterdir() if p.suffix == ".bin") == sorted(os.path.basename(r.path) for r in written)
    for start in (0, 5, 16, len(rows) - 1, len(rows)):
        read = [tokens.tobytes() for tokens in training_order.read_from(str(tmp_path), start, 64, 16)]
        assert read == [rows[slot] for slot in range(start, len(rows))]
