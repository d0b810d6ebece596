"""Operators that compare rows with each other: shared lines, similar texts, leaks, mixes, addresses, revisits."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from tarmac.llm import jaccard_join
from tarmac.llm.components import connected_components
from tarmac.llm.decontamination import best_match, find_items, letter_masks, without_items
from tarmac.llm.jaccard_join import similar_groups
from tarmac.llm.line_dedup import drop_shared_lines
from tarmac.llm.mixing import apportion, mix
from tarmac.llm.revisits import resolve_revisits
from tarmac.llm.url_filter import judge_pages

DOCS = "doc_id long, text string, source string"


def smallest_reachable(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 140)] + [(7, 7), (200, 200), (None, 3), (101, 100)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = smallest_reachable(found, [e for e in edges if None not in e])
    assert set(found) == {*range(41), *range(100, 140), 200}
    assert len({(found[n], expected[n]) for n in found}) == len(set(found.values())) == 3
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_shared_lines_stay_in_the_largest_document_only(spark):
    line = "This sentence is long enough to count as shared."
    docs = [(n, f"own {n}\n \t{line.upper() if n == 2 else line}\nend", None) for n in range(5)]
    docs += [(10, "short\nshort", None), (11, None, None), (12, "", None), (13, "a\n\n", None)]
    rows = {r.doc_id: r for r in drop_shared_lines(spark.createDataFrame(docs, DOCS)).collect()}
    assert [rows[n].text for n in range(5)] == [f"own {n}\nend" for n in range(4)] + [f"own 4\n \t{line}\nend"]
    assert [tuple(rows[n])[1:] for n in (10, 11, 12, 13)] == [
        ("short\nshort", None, 2, 0), ("", None, 1, 0), ("", None, 1, 0), ("a\n\n", None, 3, 0)]
    assert drop_shared_lines(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("frequent", [64, 2])
def test_similar_groups_match_comparing_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefgh") + rng.choice("ijklmnop") + rng.choice("qrstuvwx")
    texts = []
    for length in (8, 60, 160, 400):
        base = [word() for _ in range(length)]
        for _ in range(24):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, length // 40))):
                copy[rng.randrange(length)] = word()
            texts.append(" ".join(copy))
    texts += [texts[0].upper(), "one two", "One  two\n", "", None, " "]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k: k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = smallest_reachable(range(len(sets)), linked)
    docs = spark.createDataFrame([(n, text, None) for n, text in enumerate(texts)], DOCS)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert found == {n: (len(sets[n]), expected[n]) for n in range(len(sets))}


def distance_inside(item, text):
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        new = [i]
        for j, y in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(9)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc") for _ in range(n)) for n in (rng.randint(1, 70), rng.randint(0, 90)))
        distance, end = best_match(letter_masks(item), len(item), text)
        assert distance == distance_inside(item, text) == distance_inside(item, text[:end])


def test_leaks_are_found_with_a_few_errors(spark):
    item = "Which of these rivers is the longest one that flows into the northern sea?"
    changed = item.upper().replace("THESE", "THOSE").replace(" ", "\n", 3)
    docs = spark.createDataFrame([(1, f"before {item} after", None), (2, f"x {changed} y", None), (3, "Which of these rivers is long?", None), (4, None, None)], DOCS)
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None), (None, item)], "item_id long, text string")
    assert [tuple(r)[:3] for r in find_items(docs, items).orderBy("doc_id").collect()] == [(1, 7, 0), (2, 7, 1)]
    assert [r.doc_id for r in without_items(docs, items).orderBy("doc_id").collect()] == [3, 4]
    assert find_items(docs, items.limit(0)).count() == 0


def test_apportionment_equals_dealing_seat_by_seat(spark):
    rng = random.Random(12)
    for _ in range(4):
        votes = [float(rng.randint(0, 1000)) for _ in range(12)]
        seats = rng.randint(0, 60)
        dealt = [0] * len(votes)
        for _ in range(seats):
            dealt[max(range(len(votes)), key=lambda k: (votes[k] / (2 * dealt[k] + 1), -k))] += 1
        rows = spark.createDataFrame([(0, k, v, seats) for k, v in enumerate(votes)], "g int, k int, v double, s long")
        assert {r.k: r.blocks for r in apportion(rows, ["g"], "k", "v", "s").collect()} == dict(enumerate(dealt))


def test_mix_comes_near_its_targets(spark):
    sizes = {"a": 30, "b": 300, None: 100}
    docs = spark.createDataFrame([(1000 * k + n, "w " * size, source) for k, (source, size) in enumerate(sizes.items()) for n in range(20)]
                                 + [(9000, None, "a"), (9001, "", "b")], DOCS)
    rows = mix(docs).collect()
    # Weights 1, 2, 3 of 8600 words; the third source stops at three passes, the rest is shared 1 : 2.
    targets = {600: 8600 / 6, 6000: 8600 / 3, 2000: 8600 / 2}
    assert len(rows) == 62 and sorted(rows) == sorted(mix(docs.repartition(5)).collect())
    for size, target in targets.items():
        own = [r for r in rows if r.source_size == size]
        assert all(abs(r.target - target) < 1e-6 and r.taken <= 3 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 50
    assert mix(docs.limit(0)).count() == 0


def test_pages_take_over_the_verdict_of_their_aliases(spark):
    pages = spark.createDataFrame([
        (1, "https://WWW.example.com/en/x?q#f", None), (2, "http://a.example.com/en/", None), (3, "http://b.net/es/1", None),
        (4, "http://other.org/1", '<link href="http://b.net/es/1/" rel="canonical">'), (5, "https://www.other.org/1/#top", None),
        (6, "http://free.org", None), (7, None, None), (8, "no address", None),
        (9, "http://both.org/", '<link rel=canonical href="http://shop.com/fr/">'), (10, "http://c.net/fr/2", '<link rel=canonical href="http://both.org">'),
    ], "page_id long, url string, html string")
    rows = {r.page_id: tuple(r)[1:] for r in judge_pages(pages).collect()}
    assert rows[1] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert [rows[n][2:] for n in range(2, 11)] == [
        ("example.com/en/", "block"), ("net/es/", "block"), (None, "block"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow"),
        (None, "allow"), ("net/fr/", "block")]
    assert rows[7][:2] == rows[8][:2] == ("", "")


def test_revisits_refer_to_the_latest_earlier_response(spark):
    day = lambda d, h=0: datetime(2031, 1, d, h)
    captures = spark.createDataFrame([
        (1, "http://a.org/x", day(1), "response", {"ETag": '"1"', "Content-Type": "text/html"}),
        (2, "https://www.a.org/x/", day(3), "response", {"etag": '"2"', "Date": "old"}),
        (3, "http://a.org/x", day(2), "revisit", {"ETag": 'W/"1"', "Content-Length": "0", "Date": "new"}),
        (4, "http://a.org/x", day(3), "revisit", {"ETag": '"2"'}), (5, "http://a.org/x", day(3, 1), "revisit", None),
        (6, "http://b.org", day(3), "revisit", {}), (7, None, None, "revisit", {}), (8, None, None, "response", {}),
    ], "record_id long, url string, captured_at timestamp, kind string, headers map<string, string>")
    for span in ("day", "year"):
        rows = {r.record_id: tuple(r)[1:] for r in resolve_revisits(captures, span).collect()}
        assert rows == {3: (1, "resolved", {"content-type": "text/html", "etag": 'W/"1"', "date": "new"}), 4: (None, "changed", None),
                        5: (2, "unchecked", {"etag": '"2"', "date": "old"}), 6: (None, "missing", None), 7: (None, "missing", None)}
