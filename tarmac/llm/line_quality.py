"""Quality rules for documents, with a line labeller that tells content from boilerplate.

Plain counts give the base rule. Beyond it, a linear-chain conditional random
field labels the lines of a document: each line has features (its share of
symbols, capitals, digits, repeated words and so on), neighbouring labels
influence each other, and Viterbi decoding finds the likeliest labelling. A
document stays when enough of its words lie in content lines.

The field is fitted on a bounded sample of documents with a quality label. The
lines of bad documents are boilerplate, those of good ones content. Good
documents also take part between menus and notices, as they stand on web pages,
so that the field learns where content begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.words import SPACES, Texts, slices, windows
from tarmac.sources import read_table

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
STOPS = np.zeros(256, bool)
STOPS[list(b".!?\"')")] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
LOWER = np.zeros(256, bool)
LOWER[97:123] = True
DIGITS = np.zeros(256, bool)
DIGITS[48:58] = True

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Words in content lines that a document needs, as a share of all its words.
CONTENT_SHARE = 0.5
#: Labelled documents that the labeller is fitted on, at most.
SAMPLE_DOCS = 1000
#: Lines of a document that take part in the fit, at most: a run from anywhere in its text.
SAMPLE_LINES = 24
#: Lines around an article, made up after common web pages, and how many of them stand on either side, at most.
FURNITURE = """Home|Menu|Search|Log in|Sign up|About us|Contact|News|Sport|Weather|Archive|Next page|Previous|Read more|Share|Print|Back to top
Related articles|Comments (12)|Leave a reply|Follow us|Subscribe to our newsletter|Accept all cookies|Privacy policy|Terms of use|Imprint
Home > News > Local|Home / About / Team|All rights reserved|Copyright 2031|Posted by admin|3 min read|Tags: city, river|Advertisement""".replace("\n", "|").split("|")
FURNITURE_LINES = 8
EDGES = (0.02, 0.1, 0.3)

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, content_words long, kept boolean")


@dataclass
class LineModel:
    """Weights of the field: features x 2 labels (boilerplate, content), 2 x 2 transitions."""

    weights: np.ndarray
    transitions: np.ndarray


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """0/1 features of every line, the words of every line, and each text's bounds among the lines."""
    data = texts.data
    cuts = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate([texts.bounds[:-1], cuts]), kind="stable")
    lines = np.concatenate([starts, [len(data)]])
    # A break just before a text's start opens the last, empty line of an earlier text.
    first = np.arange(len(texts.bounds) - 1) + np.searchsorted(cuts, texts.bounds[:-1], "right")
    bounds = np.concatenate([first, [len(starts)]])
    size = np.maximum(np.diff(lines), 1)
    word_at = np.zeros(len(data) + 1, bool)
    word_at[texts.word_starts()] = True
    words = texts.count(word_at[:-1], lines)
    letters = np.maximum(texts.count(UPPER[data] | LOWER[data] | (data >= 128), lines), 1)
    hashes, _ = texts.words(fold=True)
    same = np.zeros(len(hashes) + 1, np.int64)
    same[1:-1] = np.cumsum(hashes[1:] == hashes[:-1]) if len(hashes) > 1 else 0
    same[-1] = same[-2] if len(same) > 1 else 0
    at = np.concatenate([[0], np.cumsum(words)])
    repeats = same[np.maximum(at[1:] - 1, 0)] - same[np.minimum(at[:-1], len(same) - 1)]
    last = np.maximum(lines[1:] - 2, 0)
    stop = STOPS[data[np.minimum(last, len(data) - 1)]] if len(data) else np.zeros(len(size), bool)
    shares = [
        texts.count(SYMBOLS[data], lines) / size,
        texts.count(UPPER[data], lines) / letters,
        texts.count(DIGITS[data], lines) / size,
        texts.count(data == ord("!"), lines) / size,
        np.maximum(repeats, 0) / np.maximum(words, 1),
    ]
    columns = [np.ones(len(size), bool), words == 0, words < 4, words < 12, stop]
    columns += [share > edge for share in shares for edge in EDGES]
    return np.stack(columns, 1).astype(np.float64), words, bounds


def decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The likeliest labels (Viterbi) of one document's lines, given each line's two label scores."""
    (t00, t01), (t10, t11) = transitions.tolist()
    rows = scores.tolist()
    a, b = rows[0]
    back = []
    for x, y in rows[1:]:
        from_a, from_b = a + t00 >= b + t10, a + t01 > b + t11
        back.append((from_a, from_b))
        a, b = x + (a + t00 if from_a else b + t10), y + (a + t01 if from_b else b + t11)
    label = int(b >= a)
    labels = [label]
    for from_a, from_b in reversed(back):
        label = int(not (from_b if label else from_a))
        labels.append(label)
    return np.array(labels[::-1])


def between_furniture(documents: list[tuple[np.ndarray, int]], seed: int = 4) -> list[tuple[np.ndarray, np.ndarray]]:
    """The good documents once more, each between some lines that belong to a page and not to its article."""
    rng = np.random.default_rng(seed)
    furniture, _, _ = line_features(Texts(pa.array(FURNITURE)))
    out = []
    for features, label in documents:
        if label:
            before, after = (furniture[rng.integers(0, len(furniture), rng.integers(1, FURNITURE_LINES + 1))] for _ in range(2))
            out.append((np.concatenate([before, features, after]), np.repeat([0, 1, 0], [len(before), len(features), len(after)])))
    return out


def fit_line_model(documents: list[tuple[np.ndarray, int]], steps: int = 100, rate: float = 0.1) -> LineModel:
    """Maximise the likelihood of labelled line sequences, given as (features, label of all lines) per document.

    Without documents of both labels, every line counts as content.
    """
    n_features = 5 + 5 * len(EDGES)
    if len({label for _, label in documents}) < 2:
        weights = np.zeros((n_features, 2))
        weights[0, 1] = 1
        return LineModel(weights, np.zeros((2, 2)))
    documents = documents + between_furniture(documents)
    longest = max(len(x) for x, _ in documents)
    x = np.zeros((longest, len(documents), n_features))
    real = np.zeros((longest, len(documents), 1))
    gold = np.zeros((longest, len(documents), 2))
    for i, (features, label) in enumerate(documents):
        x[: len(features), i], real[: len(features), i] = features, 1
        gold[np.arange(len(features)), i, label] = 1
    lines = real.sum()
    gold_moves = np.einsum("tni,tnj->ij", gold[:-1], gold[1:])
    parameters = [np.zeros((n_features, 2)), np.zeros((2, 2))]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        weights, moves = parameters
        scores = x @ weights
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, longest):
            ahead[t] = np.where(real[t] > 0, scores[t] + np.logaddexp(ahead[t - 1][:, :1] + moves[0], ahead[t - 1][:, 1:] + moves[1]), ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            later = scores[t + 1] + behind[t + 1]
            behind[t] = np.where(real[t + 1] > 0, np.logaddexp(later[:, :1] + moves[:, 0], later[:, 1:] + moves[:, 1]), 0)
        total = np.logaddexp(ahead[-1][:, 0], ahead[-1][:, 1])[:, None]
        marginal = np.exp(ahead + behind - total) * real
        pair = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[..., None]) * real[1:, :, :, None]
        slopes = [np.einsum("tnf,tnk->fk", x, gold - marginal) / lines - 1e-4 * weights,
                  (gold_moves - pair.sum((0, 1))) / lines - 1e-4 * moves]
        for p, m, v, slope in zip(parameters, first, second, slopes):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            p += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return LineModel(*parameters)


def labelled_lines(documents: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> list[tuple[np.ndarray, int]]:
    """Line features of up to sample_docs documents with a quality label, picked by a hash of the id."""
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_docs).collect())
    quality = {r.doc_id: r.quality for r in chosen}
    if not quality:
        return []

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                x, _, bounds = line_features(Texts(part.column("text")))
                # Where the run starts follows from the id.
                starts = [a + doc_id * 7919 % max(1, b - a - SAMPLE_LINES + 1)
                          for doc_id, a, b in zip(part.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist())]
                rows = [x[a: min(b, a + SAMPLE_LINES)].astype(np.uint8).tobytes() for a, b in zip(starts, bounds[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "lines"])

    rows = (documents.where(F.col("doc_id").isin(list(quality))).select("doc_id", "text")
            .mapInArrow(features, "doc_id long, lines binary").orderBy("doc_id", "lines").limit(sample_docs).collect())
    return [(np.frombuffer(r.lines, np.uint8).reshape(-1, 5 + 5 * len(EDGES)).astype(float), quality[r.doc_id]) for r in rows]


def repeated_words(words: np.ndarray, size: int = 3) -> int:
    """Words that lie in a run of size words found twice or more."""
    runs = windows(words, size)
    if len(runs) < 2:
        return 0
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    twice = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[k: k + len(runs)] |= twice
    return int(covered.sum())


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def judge_documents(documents: DataFrame, model: LineModel, content_share: float = CONTENT_SHARE, whole_rows: bool = False) -> DataFrame:
    """Counts and verdict for every document, from its whole text; one row per input row.

    Columns: doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines equal to an earlier one), n_repeat_words (words in
    repeated runs of three), base_failed, content_words, kept. A null or empty
    text has no words and fails the base rule. Columns other than doc_id and
    text are ignored; an empty table gives no rows. With whole_rows, the result
    is instead the kept rows of documents, with all their columns.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = Texts(part.column("text"))
                words, word_bounds = texts.words(fold=False)
                x, line_words, line_bounds = line_features(texts)
                scores = x @ model.weights
                n_words = np.diff(word_bounds)
                data = texts.data.tobytes()
                spans = list(zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist()))
                duplicates = np.array([_repeated_lines(data[a:b]) for a, b in spans], np.int64)
                repeats = np.array([repeated_words(words[a:b]) for a, b in zip(word_bounds[:-1], word_bounds[1:])], np.int64)
                content = np.array([int((decode(scores[a:b], model.transitions) * line_words[a:b]).sum())
                                    for a, b in zip(line_bounds[:-1], line_bounds[1:])], np.int64)
                failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
                kept = pa.array(~failed & (content >= content_share * n_words))
                yield part.filter(kept) if whole_rows else pa.RecordBatch.from_arrays([
                    part.column("doc_id"), *map(pa.array, (
                        n_words.astype(np.int64), texts.count(~SPACES[texts.data] & ((texts.data & 0xC0) != 0x80)),
                        texts.count(SYMBOLS[texts.data]), duplicates, repeats, failed, content)), kept,
                ], [field.split()[0] for field in SCHEMA.split(", ")])

    if whole_rows:
        return documents.mapInArrow(judge, documents.schema)
    return documents.select("doc_id", "text").mapInArrow(judge, SCHEMA)


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Judge every row of documents with a labeller fitted on the table labels."""
    documents = read_table(spark, table_dir, "documents")
    return judge_documents(documents, fit_line_model(labelled_lines(documents, read_table(spark, table_dir, "labels"))))
