"""Corpus operators against plain versions on random rows, and on malformed, clashing, repeated or missing input."""

from __future__ import annotations

import random
import re
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import html_text, personal_data, url_filter
from tarmac.llm.decontamination import find_items, plain, without_items
from tarmac.llm.line_dedup import drop_shared_lines
from tarmac.llm.mixing import mix
from tarmac.llm.revisits import resolve_revisits

BLANKS = " \t\n\x0b\x0c\r"


def test_shared_lines_match_brute_force(spark):
    draw = random.Random(4)
    lines = ["A line of more than forty characters, number %d." % k for k in range(8)] + ["short", "", "  ", "é" * 40, "É" * 40]
    dress = [lambda x: x, str.upper, lambda x: f"\t{x} ", lambda x: x + "\r"]
    docs = [(k, "\n".join(draw.choice(dress)(draw.choice(lines)) for _ in range(draw.randint(1, 6))), "x", 7, 8) for k in range(60)]
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))
    holders = {}
    for k, text, *_ in docs:
        for line in text.split("\n"):
            holders.setdefault(key(line), set()).add(k)
    want = {}
    for k, text, *_ in docs:
        keep = [x for x in text.split("\n") if len(key(x)) < 40 or len(holders[key(x)]) < 9 or max(holders[key(x)]) == k]
        want[k] = ("\n".join(keep), text.count("\n") + 1, text.count("\n") + 1 - len(keep), "x", 7, 8)
    schema = "doc_id long, text string, _lines string, dropped int, rest int"  # names that the operator might use itself
    found = drop_shared_lines(spark.createDataFrame(docs, schema).repartition(5), min_docs=9).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped, r._lines, r.dropped, r.rest) for r in found} == want


def test_page_rules_match_brute_force(spark):
    draw = random.Random(5)
    hosts = ["example.com", "www.example.com", "x.www.Example.COM", "notexample.com", "com", "a.net", "net", "anet", "b.org", ""]
    paths = ["", "/", "/en/", "/en", "/en/x", "/es/1", "/fr/", "/fr"]
    urls = [f"{draw.choice(['http', 'ftp', ''])}://{draw.choice(hosts)}{draw.choice(paths)}{draw.choice(['', '?a/b', '#c://d', '?'])}" for _ in range(300)]
    none = spark.createDataFrame([], "a string, b string")
    pages = spark.createDataFrame([(k, url, None) for k, url in enumerate(urls + urls[:5])], "page_id long, url string, html string")
    for row in url_filter.judge_pages(pages, none).collect():
        url = (urls + urls[:5])[row.page_id]
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        fits = [r for r in url_filter.RULES if f".{host.lower()}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        assert tuple(row)[1:] == (host.lower(), path, best and best.host + best.path, best.verdict if best else "allow"), url
    assert url_filter.judge_pages(pages.limit(0)).count() == 0


def test_revisits_match_brute_force(spark):
    draw = random.Random(6)
    start = datetime(2031, 1, 1)
    rows = [(k, f"http://h{draw.randint(0, 3)}.org/", start + timedelta(hours=draw.randint(0, 90)), draw.choice(["response", "revisit"]), {}) for k in range(200)]
    found = resolve_revisits(spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, headers map<string, string>"))
    want = {k: max(((t, n) for n, u, t, kind, _ in rows if kind == "response" and u == url and t < at), default=(0, None))[1]
            for k, url, at, kind, _ in rows if kind == "revisit"}
    assert {r.record_id: r.refers_to for r in found.collect()} == want
    assert resolve_revisits(spark.createDataFrame([], "record_id long, url string, captured_at timestamp, kind string, headers map<string, string>")).count() == 0


def test_generated_pages_return_their_articles():
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randint(2, 9)))
    sentence = lambda: " ".join(word() for _ in range(draw.randint(9, 25))) + draw.choice([".", ", too.", "!"])
    menu = lambda: "<ul>" + "".join(f"<li><a href=/{word()}>{word()}</a></li>" for _ in range(draw.randint(3, 9))) + "</ul>"
    for _ in range(100):
        blocks = [" ".join(sentence() for _ in range(draw.randint(1, 4))) for _ in range(draw.randint(2, 9))]
        article = "".join(f"<p>{block.replace(' ', draw.choice([' ', chr(10), ' &#32;']), 1)}{draw.choice(['</p>', ''])}" for block in blocks)
        aside = draw.choice(["<aside>{}</aside>", "<div class='sidebar'>{}</div>", "<form>{}</form>", "<script>'{}'</script>", "<!--{}-->"])
        page = f"<body><nav>{menu()}</nav>{aside.format(sentence())}<div class=text>{article}</div><footer>{menu()}{sentence()}</footer>"
        assert html_text.main_text(page) == "\n".join(blocks), page


def test_any_page_has_a_text():
    draw = random.Random(8)
    parts = ["<", ">", "<!", "<![", "<![CDATA[", "]]>", "<![foo[bar]]>", "<!--", "-->", "<?", "</", "<p>", "</p", "<div class='ad", "'>", '"', "<a b=",
             "text, more. ", "&#", "&amp", "&#x110000;", ";", "<script>", "</script>", "<svg/>", "<table><li>", "\x00", "é", "]", "<br", "<article>", "/>"]
    for _ in range(5000):
        assert isinstance(html_text.main_text("".join(draw.choices(parts, k=draw.randint(1, 30)))), str)
    assert html_text.main_text("<p>One text, here.</p><![foo[bar]]><p>Two, there.</p><![CDATA[ a > b ]]>") == "One text, here.\nTwo, there."


@pytest.mark.parametrize("part", ["<a", "<!-- >", "<![CDATA[ >", "<div>x ", "<h1>x ", "<b", "<?", "<p class=ad>x", "&#", "</div>", "<![if >"])
def test_long_malformed_pages_take_seconds(part):
    start = time.monotonic()
    html_text.main_text(part * 60_000)
    assert time.monotonic() - start < 20


# Numbers and addresses below are made up for the tests.
def test_number_patterns_match_plain_ones():
    draw = random.Random(9)
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(draw.choices("0123.. 9a", k=draw.randint(0, 40)))
        want = [m.span() for m in ip.finditer(text) if all(int(part) <= 255 for part in m[0].split("."))]
        assert [(a, b) for k, a, b in personal_data.pattern_spans(text) if k == 1] == want


@pytest.mark.parametrize("text", ["7" * 1_000_000, "1." * 500_000, "+1 " * 300_000, "a@" * 500_000, "+" + " " * 1_000_000, "1 " * 500_000])
def test_long_runs_take_seconds(text):
    start = time.monotonic()
    personal_data.pattern_spans(text)
    assert time.monotonic() - start < 20


def test_spelled_out_addresses_may_have_several_dots():
    for text in ("jane (at) example (dot) co (dot) uk", "jane (dot) doe (at) example (dot) com", "jane[at]example.com"):
        assert personal_data.likely(0, text)
    assert not personal_data.likely(0, "jane (at) example") and not personal_data.likely(0, "(dot) (at) (dot)")


def least_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        new = [i]
        for j, y in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row)


def test_item_search_matches_brute_force(spark):
    draw = random.Random(10)
    words = ["river", "north", "stone", "a", "of", "which"]
    phrase = lambda n: " ".join(draw.choices(words, k=n))
    items = [(k, phrase(draw.choice([1, 2, 3, 9, 12]))) for k in range(12)]
    docs = []
    for k in range(60):
        text = list(phrase(8) + draw.choice([" ", "", "\n "]) + draw.choice(items)[1] + draw.choice([" ", "s "]) + phrase(5))
        for _ in range(draw.randint(0, 5)):
            text[draw.randrange(len(text))] = draw.choice("xyz ")
        docs.append((k, "".join(text)))
    want = set()
    for doc_id, text in docs:
        for item_id, item in items:
            if len(item) < 40:
                found = re.search(rf"(?<![^\W_]){re.escape(item)}(?![^\W_])", plain(text))
            else:
                found = least_distance(item, plain(text)) <= len(item) * 7 // 100
            want |= {(doc_id, item_id)} if found else set()
    table, bench = spark.createDataFrame(docs + docs[:3], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for block_chars in (10**6, 60):
        found = find_items(table, bench, block_chars=block_chars).collect()
        assert len(found) == len(want) + sum(d < 3 for d, _ in want) and {(r.doc_id, r.item_id) for r in found} == want
    long = {d for d, i in want if len(items[i][1]) >= 40}
    assert {r.doc_id for r in without_items(table, bench, least_chars=40).collect()} == {d for d, _ in docs} - long


def test_mix_of_rows_without_an_id_does_not_depend_on_partitions(spark):
    rows = [(None, f"{'w ' * 20}{k}", "a", 5) for k in range(300)] + [(None, "same text", "a", 5)] * 3 + [(k, "w " * 90, "b", 5) for k in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    mixes = [sorted(map(str, mix(docs.repartition(n), whole_rows=True).collect())) for n in (1, 7)]
    assert mixes[0] == mixes[1] and 0 < len(mixes[0]) < len(rows)
    assert mix(docs, whole_rows=True).columns == ["doc_id", "text", "source", "taken"]


def test_every_stage_takes_clashing_names_repeated_rows_and_empty_tables(spark, tmp_path):
    good = " ".join(f"word{k}" for k in range(80)) + "."
    extra = ["taken", "_lines", "_dropped", "size", "key", "c0", "row", "root", "n", "lines", "rest", "passes"]
    docs = (spark.createDataFrame([(1, good, "a"), (1, good, "a"), (2, None, "a"), (3, "", None), (4, good[::-1] + ".", None)], "doc_id long, text string, source string")
            .select("*", *(F.lit(k).alias(name) for k, name in enumerate(extra))))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "yes")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, rows, str(tmp_path)).collect()
            assert bool(found) == (rows is docs), name
            assert all(r["passes"] == 11 and r["_dropped"] == 2 for r in found), name
