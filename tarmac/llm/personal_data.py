"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the usual spellings. A character tagger (see char_tagger) adds
others: numbers without a country code or with dots, addresses spelled with
"at" and "dot". It is fitted when the job starts, on labelled spans: sampled
texts with their pattern matches and with made-up values written in at random
places, among lookalikes such as dates, versions and order numbers.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.char_tagger import Tagger, fit, tag
from tarmac.llm.words import Texts, slices
from tarmac.sources import read_table

KINDS = ("email", "ip", "card", "phone")
#: Documents that training text is taken from, at most, and windows made of it.
SAMPLE_DOCS = 400
SAMPLE_WINDOWS = 3000
SAMPLE_CHARS = 128
#: Characters read of a sampled document, from a place anywhere in its text.
SAMPLE_TEXT = 4000

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Begins where a run of digits begins: from a later digit, only what an earlier one finds could match.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
#: An address with its signs spelled out: words joined by "(dot)" or ".", then "(at)", then words again.
_NAME = r"[^\s@()\[\]]+(\s?[(\[]dot[)\]]\s?[^\s@()\[\]]+)*"
SPELLED = re.compile(rf"{_NAME}\s?(@|[(\[]at[)\]])\s?{_NAME}")

#: Character classes by first UTF-8 byte: 0 padding, 1 other letters, then white space, marks, capitals, small letters, digits.
_CLASS = np.ones(256, np.uint8)
_CLASS[:128] = 2
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
for _place, _letter in enumerate("@.-+()[]:/,=#_\"%"):
    _CLASS[ord(_letter)] = 4 + _place
_CLASS[65:91], _CLASS[97:123], _CLASS[48:58] = 20, 21, 22
for _place, _letter in enumerate("atdo"):
    _CLASS[ord(_letter)] = 23 + _place
CLASSES = 27


def luhn(digits: str) -> bool:
    """Whether a number's last digit fits the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the pattern matches, by kind and place; each kind on its own."""
    out = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            out.append((0, start, done))
        at = text.find("@", max(at + 1, done))
    if not DIGIT.search(text):
        return out
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 3 or len(part.lstrip("0")) == 3 and int(part) <= 255 for part in m[0].split(".")):
            out.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(DIGIT.findall(m[0])) <= 15:
            out.append((3, *m.span()))
    return out


def _value(rng: np.random.Generator, kind: int) -> str:
    """A made-up value: of a kind, or for -1 a lookalike that is no personal data."""
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: "".join(rng.choice(list("abcdefghijklmnoprstuvwz"), rng.integers(3, 9)))
    pick = lambda *options: options[rng.integers(len(options))]
    if kind == 0:
        name, host, end = word() + pick("", "." + word(), "_" + word(), digits(2)), pick(word(), word() + "-" + word()), pick("com", "org", "net", "de")
        return pick(f"{name}@{host}.{end}", f"{name} (at) {host} (dot) {end}", f"{name} (at) {host} (dot) {pick('co', 'com')} (dot) {pick('uk', 'au')}",
                    f"{word()} (dot) {word()} (at) {host} (dot) {end}", f"{name} [at] {host} [dot] {end}", f"{name}(at){host}.{end}",
                    f"{name} @ {host}.{end}", f"{name}[at]{host}[dot]{end}")
    if kind == 1:
        return pick(".", ".", " . ", "[.]").join(str(n) for n in rng.integers(0, 256, 4))
    if kind == 2:
        body = digits(15)
        number = next(body + str(d) for d in range(10) if luhn(body + str(d)))
        return pick("", " ", "-", ".", "/").join(number[k: k + 4] for k in range(0, 16, 4))
    if kind == 3:
        a, b, c = digits(3), digits(3), digits(4)
        return pick(f"+{digits(1)} ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"+{digits(2)} {digits(2)} {b} {digits(2)} {digits(2)}",
                    f"00{digits(2)} {digits(2)} {b} {c}", f"({a}) {b} {c}")
    return pick(f"20{digits(2)}-{digits(2)}-{digits(2)}", f"{digits(2)}.{digits(2)}.20{digits(2)}", f"{digits(1)}.{digits(1)}.{digits(2)}", digits(5), digits(8),
                f"{digits(2)}:{digits(2)}", f"{digits(1)},{digits(3)}.{digits(2)}", f"token = \"{rng.bytes(12).hex()}\"", f"({word()}) ({word()})",
                f"@{word()}", f"#{digits(6)}", f"{word()}.{word()}", f"key={rng.bytes(8).hex()}", f"{digits(4)}-{digits(4)}", f"({digits(3)})", digits(20))


def training_windows(texts: list[str], windows: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Classes and labels, both (SAMPLE_CHARS, windows), with values written into sampled texts."""
    rng = np.random.default_rng(seed)
    texts = [text for text in texts if text] or [" "]
    x, gold = np.zeros((SAMPLE_CHARS, windows), np.uint8), np.zeros((SAMPLE_CHARS, windows), np.uint8)
    for column in range(windows):
        text = texts[rng.integers(len(texts))]
        start = int(rng.integers(max(1, len(text) - 60)))
        text, labels = text[start: start + SAMPLE_CHARS], []
        for _ in range(rng.integers(0, 3)):
            kind = int(rng.choice([-1, 0, 1, 2, 3], p=[0.4, 0.15, 0.1, 0.15, 0.2]))
            place = text.find(" ", int(rng.integers(max(1, len(text)))))
            if place >= 0 and not any(a < place < b for _, a, b in labels):
                value = _value(rng, kind)
                text = f"{text[:place]} {value}{text[place:]}"
                grown = len(value) + 1
                labels = [(k, a + grown * (a >= place), b + grown * (a >= place)) for k, a, b in labels] + [(kind, place + 1, place + grown)]
        text = text[:SAMPLE_CHARS]
        for kind, a, b in [*pattern_spans(text), *labels]:
            gold[a: min(b, SAMPLE_CHARS), column] = kind + 1
        codes = Texts(pa.array([text])).data
        x[: len(text), column] = _CLASS[codes[(codes & 0xC0) != 0x80]]
    return x, gold


def fit_tagger(documents: DataFrame, sample_docs: int = SAMPLE_DOCS, windows: int = SAMPLE_WINDOWS) -> Tagger:
    """Fit the tagger with up to sample_docs documents, picked by a hash of the id, as surrounding text."""
    ids = [r[0] for r in documents.where("doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).collect()]
    start = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.greatest(F.lit(1), F.length("text") - SAMPLE_TEXT)).cast("int") + 1
    rows = (documents.where(F.col("doc_id").isin(ids)).select("doc_id", F.substr("text", start, F.lit(SAMPLE_TEXT)).alias("text"))
            .orderBy("doc_id", "text").limit(sample_docs).collect())
    return fit(*training_windows([r.text for r in rows], windows), CLASSES, len(KINDS) + 1)


def likely(kind: int, text: str) -> bool:
    """Whether a tagged span has what every value of its kind has."""
    digits = re.sub("[^0-9]", "", text)
    if kind == 0:
        return bool(SPELLED.fullmatch(text)) and ("." in text or "dot" in text)
    if kind == 1:
        parts = re.split(r"[^0-9]+", text)
        return len(parts) == 4 and all(part and len(part) <= 3 and int(part) <= 255 for part in parts)
    if kind == 2:
        return 16 <= len(digits) <= 19 and luhn(digits)
    return 8 <= len(digits) <= 15 and not re.search("[A-Za-z]", text) and bool(re.search("[^0-9]", text))


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Spans of personal data in every whole text; one row per input row.

    Columns: doc_id; n_email, n_ip, n_card and n_phone, the pattern matches;
    base_sha256, the hash of their list; spans, the list of all spans as
    kind:start:end in characters, by kind and start. Spans that only the tagger
    finds are added where they overlap no pattern match. A null or empty text
    has none. Columns other than doc_id and text are ignored; an empty table
    gives no rows.
    """
    listed = lambda spans: ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = Texts(part.column("text"))
                leading = (texts.data & 0xC0) != 0x80
                bounds = np.concatenate([[0], np.cumsum(texts.count(leading))])
                labels = tag(tagger, _CLASS[texts.data[leading]], bounds)
                rows = []
                for text, a, b in zip(part.column("text").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    text = text or ""
                    base, added = pattern_spans(text), []
                    own = labels[a:b]
                    if own.any():
                        edges = np.flatnonzero(np.diff(own, prepend=0, append=0)).tolist()
                        for start, end in zip(edges[:-1], edges[1:]):
                            kind = int(own[start]) - 1
                            if kind >= 0 and likely(kind, text[start:end]) and not any(s < end and start < e for _, s, e in base):
                                added.append((kind, start, end))
                    counts = [sum(k == kind for k, _, _ in base) for kind in range(4)]
                    rows.append((*counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(base + added)))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.string()) for c in columns[4:])],
                                                 ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Personal data in every row of documents."""
    documents = read_table(spark, table_dir, "documents")
    return find_personal_data(documents, fit_tagger(documents))
