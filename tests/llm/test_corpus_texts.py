"""Operators on single texts: counts, tokens, personal data and page text."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tarmac.llm import char_tagger, line_quality, personal_data
from tarmac.llm.html_text import extract_main_text, main_text
from tarmac.llm.token_counts import PrefixTables, count_tokens, with_prefix_counts
from tarmac.llm.words import Texts, shingles, windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = ["", None, " \t", "a", "a b c a b c", "A\n\nA\n", "é\x85x Y #*", "\n", "end", "x\x0by " * 30]


def test_words_match_a_plain_split():
    hashes, bounds = Texts(pa.array(ODD_TEXTS)).words(fold=False)
    plain = [WORD.findall(text or "") for text in ODD_TEXTS]
    assert np.diff(bounds).tolist() == [len(words) for words in plain]
    flat = [word for words in plain for word in words]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))
    assert len(shingles(hashes[:0], 4)) == 0 and len(shingles(hashes[:2], 4)) == 1 and len(windows(hashes[:5], 4)) == 2


def test_quality_counts_match_brute_force(spark):
    good = "This line holds several plain words, as an article would.\n" * 3 + " ".join(f"word{k}" for k in range(60)) + "."
    texts = [*ODD_TEXTS, good]
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, n_words string")
    model = line_quality.fit_line_model([])
    rows = {r.doc_id: r for r in line_quality.judge_documents(docs, model).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(rows[k])[1:6] == expected
        assert rows[k].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert rows[len(texts) - 1].kept and not rows[0].kept


def test_line_labels_separate_held_out_documents():
    rng = random.Random(1)
    sentence = lambda: " ".join(rng.choice(["tree", "house", "river", "stone"]) for _ in range(14)) + "."
    noise = lambda: " | ".join(rng.choice(["MENU", "LOGIN", "HOME"]) for _ in range(3)) + " |"
    features = lambda line: line_quality.line_features(Texts(pa.array(["\n".join(line() for _ in range(6))])))[0]
    model = line_quality.fit_line_model([(features((noise, sentence)[k % 2]), k % 2) for k in range(40)])
    for k in range(20):
        labels = line_quality.decode(features((noise, sentence)[k % 2]) @ model.weights, model.transitions)
        assert (labels == k % 2).all()


def test_an_article_between_menus_gets_both_labels(spark):
    rng = random.Random(2)
    sentence = lambda: " ".join(rng.choice(["tree", "house", "river", "stone", "walks", "under"]) for _ in range(14)).capitalize() + "."
    junk = lambda: " ".join(rng.choice(["###", "$$$", "WIN", "!!!", "free"]) for _ in range(9))
    features = lambda line: line_quality.line_features(Texts(pa.array(["\n".join(line() for _ in range(8))])))[0]
    model = line_quality.fit_line_model([(features((junk, sentence)[k % 2]), k % 2) for k in range(60)])
    menu = ["Start", "Our shop", "Opening times", "Jobs", "Help"]  # made-up lines that the fit has not seen
    texts = ["\n".join([*menu, *(sentence() for _ in range(6)), *menu]), "\n".join(sentence() for _ in range(9)), "\n".join(junk() for _ in range(9))]
    page, good, bad = line_quality.judge_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert 6 * 14 <= page.content_words < page.n_words and page.kept
    assert good.content_words == good.n_words and good.kept and bad.content_words == 0 and not bad.kept


def test_viterbi_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(4)
    for _ in range(20):
        scores, moves = rng.normal(size=(5, 2)), rng.normal(size=(2, 2))
        value = lambda path: sum(scores[t, x] for t, x in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))
        paths = [[n >> t & 1 for t in range(5)] for n in range(32)]
        assert line_quality.decode(scores, moves).tolist() == max(paths, key=value)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_prefix_counts_equal_encoding_every_prefix(vocabulary):
    library, tables, rng = Tokenizer.from_file(vocabulary), PrefixTables(vocabulary), random.Random(5)
    parts = ["a", "b", " ", "  ", "\n", "'", "'re", "'ll", "ve", "é", "😀", "23", "!", "<|endoftext|>", "<|end", "the", " of", "\xa0", "한국", "²"]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        counts = tables.prefixes(text).tolist()
        assert counts == [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        assert tables.count(text) == counts[-1]
        assert tables.fitting(text, 3, counts[-1]) == max(n for n, count in enumerate(counts) if count <= 3)


def test_token_counts_of_odd_rows(spark, vocabulary):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "the the"), (4, "word " * 2000), (4, "word " * 2000)], "doc_id long, text string")
    rows = count_tokens(docs, limit=10, vocabulary=vocabulary).collect()
    assert [(r.n_tokens > 10, r.over_limit) for r in rows] == [(False, False)] * 3 + [(True, True)] * 2
    assert rows[0][1:] == (0, 0, False, 0) and rows[3].fit_chars == len("word" + " word" * 9)
    assert [r.prefix_tokens for r in with_prefix_counts(docs.limit(2), vocabulary).collect()] == [[0], [0]]
    assert count_tokens(docs.limit(0), vocabulary=vocabulary).count() == 0


# Addresses and numbers below are made up for the tests.
def test_pattern_spans_match_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choice("a.@-b 1") for _ in range(rng.randint(0, 25)))
        assert [(a, b) for k, a, b in personal_data.pattern_spans(text) if k == 0] == [m.span() for m in email.finditer(text)]
    text = "ip 10.0.0.300 10.1.2.3 card 4111 1111 1111 1111 or 4111111111111112 call +1 (555) 010-9999 or " + "9" * 5000
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.pattern_spans(text)] == [
        ("ip", "10.1.2.3"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]


@pytest.fixture(scope="module")
def tagger():
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["the", "river", "runs,", "under", "old", "bridges."]) for _ in range(200)) for _ in range(40)]
    x, gold = personal_data.training_windows(texts, 3000)
    return texts, char_tagger.fit(x, gold, personal_data.CLASSES, 5)


def test_tagger_is_accurate_on_held_out_windows(tagger):
    texts, model = tagger
    x, gold = personal_data.training_windows(texts, 500, seed=77)
    found = char_tagger.best_labels(char_tagger.label_scores(model, x), model.moves)
    assert (found == gold)[gold > 0].mean() > 0.85 and (found == gold)[gold == 0].mean() > 0.985


def test_tags_do_not_depend_on_neighbouring_texts(tagger):
    rng = np.random.default_rng(8)
    parts = [rng.integers(1, 27, n).astype(np.uint8) for n in (0, 3, 256, 257, 900, 0, 5000)]
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    together = char_tagger.tag(tagger[1], np.concatenate(parts), bounds)
    alone = [char_tagger.tag(tagger[1], p, np.array([0, len(p)])) for p in parts]
    assert (together == np.concatenate(alone)).all()


def test_personal_data_keeps_pattern_spans_and_adds_others(spark, tagger):
    docs = spark.createDataFrame([(1, "write to ann@example.org or call (555) 010-9999 in the morning, under old bridges."), (2, None), (3, ""), (3, "")],
                                 "doc_id long, text string")
    rows = personal_data.find_personal_data(docs, tagger[1]).collect()
    assert (rows[0].n_email, rows[0].n_phone) == (1, 0) and "email:9:24" in rows[0].spans.split(",")
    assert [r.spans for r in rows[1:]] == ["", "", ""]


def test_main_text_leaves_out_what_is_no_article(spark):
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies, as all do.</div><article><h1>A  head</h1><p>First text, with marks &amp; more of it, here.
      <p>Second one is here, too.<br>It goes on.</article><section id="comments"><p>I like this, very much.</p></section><footer>&copy; us</footer>"""
    text = "A head\nFirst text, with marks & more of it, here.\nSecond one is here, too. It goes on."
    assert main_text(page) == text
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert [tuple(r) for r in extract_main_text(pages).collect()] == [(1, "u", text, len(text)), (2, None, "", 0), (3, "u", "", 0)]


@pytest.mark.parametrize("wrapper", ['class="content-sidebar-wrap"', 'class="page has-sidebar"', 'id="no-comments"'])
@pytest.mark.parametrize("holder", ["article", "main", "div"])
def test_main_text_inside_a_wrapper_named_for_what_is_beside_it(wrapper, holder):
    # Made-up page; the readers' comments are longer than the article.
    comment = "<article class=comment-body><p>I like this, very much, and could go on about it, at length.</p></article>"
    page = f"""<body><div {wrapper}><{holder}><h1>A head</h1><p>First text, with marks, here.</p><p>Second one is here, too.</p></{holder}>
      <div class="sidebar"><p>Read more, soon.</p></div><div id="comments">{comment * 9}</div></div></body>"""
    assert main_text(page) == "A head\nFirst text, with marks, here.\nSecond one is here, too."
