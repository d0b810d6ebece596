"""Exact token counts at every prefix of a text, for byte-level BPE vocabularies.

A text splits into pieces that are merged apart from each other. For a piece, a
dynamic programme finds, prefix by prefix, the last token of its encoding: the
one token that ends there and stands unmerged beside the last token of the
shorter prefix before it. The count follows from that shorter prefix. So one
pass yields the token count of every prefix, and questions on truncation and
budgets need no further encoding. Tables of pieces are kept, as words repeat.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.words import slices
from tarmac.sources import read_table

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 1024
#: Piece tables that one process keeps.
KEPT_PIECES = 400_000

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if printable, else one from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


class WordCounts(dict):
    """Tokens of a space and the text up to the next one, by that text."""

    def __init__(self, tables: PrefixTables):
        super().__init__()
        self.tables = tables

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_PIECES:
            self.clear()
        count = self[word] = sum(self.tables[piece][-1] for piece in PIECES.findall(" " + word))
        return count


class PrefixTables(dict):
    """Token counts after each byte of a piece, by piece."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        letters = byte_letters()
        plain = lambda token: bytes(letters[x] for x in token)
        self.special = [t["content"] for t in data["added_tokens"]]
        self.tokens = {plain(t) for t in data["model"]["vocab"] if t not in self.special}
        merges = (m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"])
        self.ranks = {(plain(a), plain(b)): rank for rank, (a, b) in enumerate(merges)}
        self.longest = max(map(len, self.tokens))
        self.words = WordCounts(self)
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def merged(self, text: bytes) -> list[bytes]:
        """Merge the bytes of a short text, always the pair of lowest rank first."""
        parts = [text[k: k + 1] for k in range(len(text))]
        while len(parts) > 1:
            rank, place = min((self.ranks.get(pair, 1 << 60), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[place: place + 2] = [parts[place] + parts[place + 1]]
        return parts

    def stands(self, before: bytes, token: bytes) -> bool:
        """Whether token follows before (or begins a piece, if that is empty) in an encoding."""
        if len(self.apart) >= 4 * KEPT_PIECES:
            self.apart.clear()
        known = self.apart[before, token] = self.merged(before + token) == ([before, token] if before else [token])
        return known

    def __missing__(self, piece: str) -> list[int] | bytes:
        text = piece.encode("utf-8", "surrogatepass")
        last, counts = [b""], [0]
        tokens, apart, longest = self.tokens, self.apart, self.longest
        for end in range(1, len(text) + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = text[start:end]
                if token in tokens:
                    stands = apart.get((last[start], token))
                    if stands or stands is None and self.stands(last[start], token):
                        last.append(token)
                        counts.append(counts[start] + 1)
                        break
        if len(self) >= KEPT_PIECES:
            self.clear()
        table = self[piece] = bytes(counts[1:]) if counts[-1] < 256 and max(counts) < 256 else counts[1:]
        return table

    def parts(self, text: str) -> list[str]:
        """Ordinary text at even places, special tokens at odd ones."""
        return self.split.split(text) if self.split else [text]

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        parts = self.parts(text)
        total = len(parts) // 2
        for part in parts[::2]:
            if "  " in part:
                total += sum(self[piece][-1] for piece in PIECES.findall(part))
            else:  # a piece begins at every single space, so what lies between two can be looked up whole
                first, *rest = part.split(" ")
                total += sum(self[piece][-1] for piece in PIECES.findall(first)) + sum(map(self.words.__getitem__, rest))
        return total

    def _ordinary(self, text: str) -> list[int]:
        """Tokens of every prefix of a text without special tokens, from one character on."""
        out: list[int] = []
        total, run_total, run = 0, 0, ""
        for piece in PIECES.findall(text):
            table = self[piece]
            if piece.isascii():
                counts = [total + n for n in table]
            else:
                ends = np.cumsum([len(x.encode("utf-8", "surrogatepass")) for x in piece])
                counts = [total + table[end - 1] for end in ends.tolist()]
            if piece in ("'re", "'ve", "'ll"):  # cut short, the letter is a piece of its own
                counts[1] = total + self["'"][-1] + self[piece[1]][-1]
            if run and piece[0].isspace():  # at a text's end, white space stays in one piece
                counts[0] = run_total + self[run + piece[0]][-1]
            run, run_total = (piece, total) if piece.isspace() else ("", 0)
            out += counts
            total += table[-1]
        return out

    def prefixes(self, text: str) -> np.ndarray:
        """Tokens of text[:n] for n = 0 ... len(text)."""
        parts = self.parts(text)
        out, total = [0], 0
        for k in range(0, len(parts), 2):
            special = parts[k + 1] if k + 1 < len(parts) else ""
            counts = self._ordinary(parts[k] + special[:-1])
            out += [total + n for n in counts]
            total += (counts[len(parts[k]) - 1] if parts[k] else 0) + bool(special)
            if special:
                out.append(total)
        return np.array(out, np.int32)

    def fitting(self, text: str, limit: int, tokens: int) -> int:
        """Characters of the longest prefix with at most limit tokens; tokens is the whole text's count."""
        size = int(1.2 * (limit + self.longest) * len(text) / max(tokens, 1)) + 100
        while True:
            counts = self.prefixes(text[:size])
            if size >= len(text) or counts[-1] > limit + self.longest:
                return int(np.flatnonzero(counts <= limit)[-1])
            size *= 2


@lru_cache(maxsize=2)
def tables(path: str) -> PrefixTables:
    return PrefixTables(path)


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def with_prefix_counts(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id and prefix_tokens: element n is the token count of the text's first n characters.

    element_at(prefix_tokens, n + 1) answers how many tokens a cut after n
    characters leaves. A null text counts as empty and gives [0].
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tables(_vocabulary(vocabulary))
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(
                    [known.prefixes(text or "") for text in part.column("text").to_pylist()], pa.list_(pa.int32()))], ["doc_id", "prefix_tokens"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, prefix_tokens array<int>")


def count_tokens(documents: DataFrame, limit: int = LIMIT, vocabulary: str | None = None) -> DataFrame:
    """Token count of every whole text, and how much of it fits a limit; one row per input row.

    Columns: doc_id, n_bytes, n_tokens, over_limit (n_tokens > limit) and
    fit_chars (characters of the longest prefix within limit). Special tokens
    written out in a text count as one token each. A null text counts as empty.
    vocabulary is a tokenizer file readable by every executor, by default
    byte_bpe_50k.json in the folder TOKENIZER_DIR. Columns other than doc_id
    and text are ignored; an empty table gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tables(_vocabulary(vocabulary))
        for batch in batches:
            for part in slices(batch):
                texts = [text or "" for text in part.column("text").to_pylist()]
                tokens = [known.count(text) for text in texts]
                fits = [len(text) if n <= limit else known.fitting(text, limit, n) for text, n in zip(texts, tokens)]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(text.encode()) for text in texts], pa.int64()), pa.array(tokens, pa.int64()),
                    pa.array([n > limit for n in tokens], pa.bool_()), pa.array(fits, pa.int64()),
                ], ["doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars"])

    return documents.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long")


def document_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Token counts of every row of documents."""
    return count_tokens(read_table(spark, table_dir, "documents"))
