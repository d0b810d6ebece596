"""Hard negatives, source divergence and token files against brute force and round trips."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import hard_negatives, token_files
from tarmac.llm.source_divergence import divergence_report

VECTORS = "vec_id long, embedding array<float>, label int, row string"


def brute_negatives(rows, positives, negatives):
    rows = [(i, tuple(math.floor(256 * x) for x in v), label) for i, v, label, _ in rows
            if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for k, (anchor, vector, label) in enumerate(rows):
        if anchor % 3:
            continue
        scored = sorted((-sum(map(int.__mul__, vector, v)), i, other == label) for n, (i, v, other) in enumerate(rows) if n != k)
        for score, positive, _ in [s for s in scored if s[2]][:positives]:
            fits = [(i, s) for s, i, same in scored if not same and 30 * -score <= 100 * -s <= 90 * -score][:negatives]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (i, s) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [1.0, 3e5])
def test_hard_negatives_match_brute_force(spark, size):
    draw = random.Random(5)
    rows = [(k, [float(np.float32(size * draw.gauss(0.2, 0.4))) for _ in range(6)], draw.choice([0, 0, 0, 1, 2]), "x") for k in range(150)]
    rows += [(200 + k, rows[3][1], k % 2, "x") for k in range(30)] + [rows[3], rows[3], rows[4]]
    rows += [(None, rows[0][1], 1, "x"), (303, None, 1, "x"), (306, rows[0][1], None, "x"), (309, [1.0, None], 1, "x"),
             (312, [math.nan] * 6, 1, "x"), (315, [math.inf] * 6, 1, "x"), (318, [], 1, "x"), (321, [size], 2, "x")]
    padded = [(i, v and v + [0.0] * (6 - len(v)) if v != [] else [0.0] * 6, label, x) for i, v, label, x in rows]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 3 == 0, 3, 4, block_rows=32, block_anchors=20)
    want = brute_negatives(padded, 3, 4)
    assert want and sorted(tuple(r)[:6] for r in got.collect()) == want


def test_hard_negatives_meet_every_block_when_partitions_stay_apart(spark):
    draw = random.Random(6)
    rows = [(k, [draw.gauss(0.2, 0.4) for _ in range(6)], draw.choice([0, 1, 2]), "x") for k in range(150)]
    rows = [(k, [float(np.float32(x)) for x in v], label, x) for k, v, label, x in rows]
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        found = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 3 == 0, 3, 4, block_rows=32)
        got = sorted(tuple(r)[:6] for r in found.collect())
    finally:
        spark.conf.set(name, before)
    assert got == brute_negatives(rows, 3, 4)


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


@pytest.mark.parametrize("spread", [3, 2000, 1 << 30])
def test_packed_scores_are_exact(spread):
    draw = np.random.default_rng(3)
    a, b = draw.integers(-spread, spread, (41, 9)), draw.integers(-spread, spread // 2, (7, 9))
    assert (hard_negatives.packed_scores(a, b) == b.astype(object) @ a.astype(object).T).all()


def brute_divergence(rows, min_docs, top):
    docs, counts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
        counts[lang or "",].update(terms)
    found = []
    for lang in docs:
        kept = [term for term, n in docs[lang].items() if n >= min_docs]

        def shares(*group):
            total = sum(counts[group][t] for t in kept)
            return {t: 1 + 10**9 * (counts[group][t] + 1) // (total + len(kept)) for t in kept}

        def ranked(part, source, values):
            order = sorted(values, key=lambda v: (-v[1], v[0].encode()))
            return [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(order, 1)]

        sources = [g[1] for g in counts if len(g) == 2 and g[0] == lang]
        for source in sources:
            p, whole = shares(lang, source), shares(lang)
            found += ranked("pair", source, [(o, sum((p[t] - q) ** 2 // q for t, q in shares(lang, o).items())) for o in sources if o != source])
            found += ranked("term", source, [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept
                                             if counts[lang, source][t] and p[t] > whole[t]])[:top]
    return sorted(found)


def test_divergence_matches_brute_force(spark):
    draw = random.Random(7)
    words = [*"abcdefgh", "Élan", "élan", "ÉLAN", "naïve", "z中", "\U0001f600x", "I'm", "x1y", "KK"]
    rows = [(" ".join(draw.choices(words, k=draw.randint(0, 12))), draw.choice(["en", "en", "de", None]), draw.choice(["a", "b", "ß", None, "\U0001f600", "￮"]))
            for _ in range(120)]
    rows += [rows[0], (None, "en", "silent"), ("", "xx", "a"), ("once only", "xx", "b"), ("B-2, b_b", "en", ""), ("a " * 5000, "en", "long")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n long")
    for top in (3, 200):
        assert sorted(map(tuple, divergence_report(docs, top=top).collect())) == brute_divergence(rows, 3, top)
    assert divergence_report(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)


ODD = ["", None, " ", "It's  DON'T\tstop\n\nnow'S", "éÉ é İstanbul ΑΣ ς", "x<|endoftext|>y <|startoftext|>", "中文   a\x85b\x1cc", "12345 a1b2",
       "''s '''ll -'s", "\U0001f600‍\U0001f600", "a" * 3000, "word " * 5000, "\x00\x01", "ﬁ ſ K Å", "x\r\ny\x0bz", "÷×À"]


def test_words_encode_as_the_library_encodes_texts(vocabulary):
    library, known, draw = Tokenizer.from_file(vocabulary), token_files.word_ids(vocabulary), random.Random(3)
    letters = "aAzZéÉßñ'’0 9.,-  \n\t<|>sStTlLrRvVeEmMdD́ 　İΣ中"
    for text in [t or "" for t in ODD] + ["".join(draw.choices(letters, k=draw.randint(1, 40))) for _ in range(3000)]:
        assert known.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_blocks_return_their_ids():
    draw = np.random.default_rng(5)
    for ids in (np.array([7]), np.full(100, 49000), draw.integers(0, 1 << 32, 300), draw.integers(5, 900, 4096),
                np.where(draw.random(1000) < 0.03, 2**32 - 1, draw.integers(0, 50, 1000))):
        for percentile in (0, 50, 95, 100):
            block = token_files.encode_block(ids.astype(np.uint32), percentile)
            assert token_files.decode_block(memoryview(block)).tolist() == ids.tolist()
    small = draw.integers(0, 128, 4096).astype(np.uint32)
    small[5] = 49000
    assert len(token_files.encode_block(small)) < 4096


def test_token_files_return_every_document(spark, vocabulary, tmp_path):
    library = Tokenizer.from_file(vocabulary)
    texts = ODD * 12
    rows = [(k * 37 % 1009, text, "x", 1) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tie string, tokens long").repartition(5)
    files = token_files.write_token_files(docs, f"{tmp_path}/tokens", vocabulary, file_tokens=20_000)
    assert files.count() > 3
    got, start = sorted(map(tuple, token_files.read_token_files(files).collect())), 0
    for (doc_id, text, *_), row in zip(sorted(rows), got, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert row == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    path = files.orderBy("start").first().path
    file = token_files.TokenFile(path)
    whole = file.read(0, file.tokens)
    assert file.read(4090, 8200).tolist() == whole[4090:8200].tolist() and not len(file.read(5, 5))


def test_token_files_with_missing_and_repeated_ids(spark, vocabulary, tmp_path):
    rows = [(None, "b c"), (None, None), (4, "x"), (4, "x"), (4, "y z"), (-2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    results = [sorted(map(str, token_files.read_token_files(token_files.write_token_files(docs.repartition(n), f"{tmp_path}/{n}", vocabulary)).collect()))
               for n in (1, 4)]
    assert len(results[0]) == 6 and results[0] == results[1]
    assert token_files.write_token_files(docs.limit(0), f"{tmp_path}/none", vocabulary).count() == 0
