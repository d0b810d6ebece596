"""Token ids of a corpus in compact binary files with random access.

Documents are sorted by id, encoded, and written to files of blocks. A block
holds up to BLOCK_TOKENS ids by patched frame of reference: the block's minimum
is subtracted, the rest is packed at the width that most ids need (a
percentile), and the ids that need more are listed as exceptions. An index at
the end of a file says where each block starts and where each document ends, so
any range of tokens can be read without the rest.

A file is, in little-endian order: the blocks; the index, being block starts
(u64), document ends in tokens (u64), document ids (i64) and whether they are
null (u8); and last the numbers of blocks, documents and tokens (u64) and MAGIC.
A block is: minimum (u32), ids (u32), width (u32), exceptions (u32), the packed
ids in rows of 64, and the exceptions' places (u32) and values (u32).
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.components import stored
from tarmac.llm.token_counts import byte_letters
from tarmac.llm.words import slices
from tarmac.sources import read_table, scratch_dir

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
BLOCK_TOKENS = 1 << 15
#: Share of a block's ids that its width must hold, in percent.
WIDTH_PERCENTILE = 95
#: A file is closed once it holds this many tokens.
FILE_TOKENS = 1 << 25
#: Words whose tokens one process keeps, twice over, and the longest of them.
KEPT_WORDS = 250_000
KEPT_CHARS = 40
MAGIC = b"TOKENS01"
#: Blocks read at once.
READ_BLOCKS = 16

#: Words whose pieces are found here as the library finds them: letters with one lower-case form and no composition.
PLAIN = regex.compile("[\n!-~À-ÖØ-öø-ÿ]+")
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class Remembered(dict):
    """A table that finds missing values itself and keeps those used lately: the latest and the ones before them."""

    def __init__(self):
        super().__init__()
        self.earlier: dict[str, bytes] = {}

    def find(self, key: str) -> bytes:
        raise NotImplementedError

    def __missing__(self, key: str) -> bytes:
        value = self.earlier.get(key)
        if value is None:
            value = self.find(key)
        if len(key) <= KEPT_CHARS:
            if len(self) >= KEPT_WORDS:
                self.earlier = self.copy()
                self.clear()
            self[key] = value
        return value


class PieceIds(Remembered):
    """Token ids, as 32-bit numbers side by side, of the pieces that the vocabulary's library cuts words into."""

    def __init__(self, library: Tokenizer):
        super().__init__()
        self.model = library.model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}

    def find(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else "".join(self.letters[byte] for byte in piece.encode())
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()


class WordIds(Remembered):
    """Token ids of the text between two spaces; the vocabulary never joins text across a space."""

    def __init__(self, path: str):
        super().__init__()
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        special = [regex.escape(token.content) for token in self.library.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(special) or "(?!)")
        self.pieces = PieceIds(self.library)

    def find(self, word: str) -> bytes:
        if PLAIN.fullmatch(word) and not self.special.search(word):
            return b"".join(map(self.pieces.__getitem__, PIECES.findall(word.lower())))
        return array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        return np.frombuffer(b"".join(map(self.__getitem__, text.split(" "))), np.uint32)


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Numbers below 2 ** width in rows of 64, as width 64-bit words a row."""
    rows = np.zeros((-(-len(values) // 64), 64), np.uint64)
    rows.reshape(-1)[: len(values)] = values
    out = np.zeros((len(rows), width + 1), np.uint64)
    for k in range(64):
        word, shift = divmod(k * width, 64)
        out[:, word] |= rows[:, k] << np.uint64(shift)
        if shift + width > 64:
            out[:, word + 1] |= rows[:, k] >> np.uint64(64 - shift)
    return out[:, :width]


def unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The numbers of packed rows, those that fill up the last row included."""
    rows = np.zeros((len(words), 64), np.uint64)
    for k in range(64 if width else 0):
        word, shift = divmod(k * width, 64)
        rows[:, k] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            rows[:, k] |= words[:, word + 1] << np.uint64(64 - shift)
    return (rows & np.uint64((1 << width) - 1)).reshape(-1)


def encode_block(ids: np.ndarray, percentile: int = WIDTH_PERCENTILE) -> bytes:
    """One block of ids."""
    low = int(ids.min())
    rest = ids - np.uint32(low)
    place = min(len(rest) - 1, len(rest) * percentile // 100)
    width = int(np.partition(rest, place)[place]).bit_length()
    places = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, int)
    packed = pack(rest & np.uint32((1 << width) - 1), width)
    return b"".join([struct.pack("<4I", low, len(ids), width, len(places)), packed.astype("<u8").tobytes(),
                     places.astype("<u4").tobytes(), rest[places].astype("<u4").tobytes()])


def decode_block(data: memoryview) -> np.ndarray:
    """The ids of one block."""
    low, n, width, exceptions = struct.unpack_from("<4I", data)
    rows = -(-n // 64)
    ids = unpack(np.frombuffer(data, "<u8", rows * width, 16).reshape(rows, width), width)[:n].astype(np.uint32)
    places, values = np.frombuffer(data, "<u4", 2 * exceptions, 16 + 8 * rows * width).reshape(2, exceptions)
    ids[places] = values
    return ids + np.uint32(low)


class TokenWriter:
    """Writes documents' ids to one file, block by block."""

    def __init__(self, path: str, block_tokens: int = BLOCK_TOKENS):
        system, self.path = fs.FileSystem.from_uri(path)
        system.create_dir(os.path.dirname(self.path), recursive=True)
        self.file = system.open_output_stream(self.path)
        self.block_tokens = block_tokens
        self.open: list[np.ndarray] = []
        self.waiting, self.tokens = 0, 0
        self.starts: list[int] = []
        self.ends: list[int] = []
        self.ids: list[int | None] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.open.append(ids)
        self.waiting += len(ids)
        self.tokens += len(ids)
        self.ends.append(self.tokens)
        self.ids.append(doc_id)
        if self.waiting >= 8 * self.block_tokens:
            self._write(self.waiting // self.block_tokens * self.block_tokens)

    def _write(self, n: int) -> None:
        ids = np.concatenate(self.open) if self.open else np.empty(0, np.uint32)
        for start in range(0, n, self.block_tokens):
            self.starts.append(self.file.tell())
            self.file.write(encode_block(ids[start: min(n, start + self.block_tokens)]))
        self.open, self.waiting = [ids[n:]], len(ids) - n

    def close(self) -> None:
        self._write(self.waiting)
        self.starts.append(self.file.tell())
        for values, kind in ((self.starts, "<u8"), (self.ends, "<u8"), ([i or 0 for i in self.ids], "<i8"), ([i is None for i in self.ids], "u1")):
            self.file.write(np.array(values, kind).tobytes())
        self.file.write(struct.pack("<3Q", len(self.starts), len(self.ends), self.tokens) + MAGIC)
        self.file.close()


class TokenFile:
    """Reads a file of token ids: doc_ids, ends (where each document ends), and any range of tokens."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        *numbers, magic = struct.unpack("<3Q8s", self.file.read_at(32, size - 32))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a file of token ids")
        blocks, docs, self.tokens = numbers
        index = self.file.read_at(8 * blocks + 17 * docs, size - 32 - 8 * blocks - 17 * docs)
        self.starts = np.frombuffer(index, "<u8", blocks).astype(np.int64)
        self.ends = np.frombuffer(index, "<u8", docs, 8 * blocks).astype(np.int64)
        ids = np.frombuffer(index, "<i8", docs, 8 * (blocks + docs))
        self.doc_ids = pa.array(ids, pa.int64(), mask=np.frombuffer(index, "u1", docs, 8 * blocks + 16 * docs).astype(bool))
        self.block_tokens = struct.unpack("<I", self.file.read_at(4, int(self.starts[0]) + 4))[0] if blocks > 1 else 1

    def read(self, start: int, stop: int) -> np.ndarray:
        """Tokens start to stop (exclusive) of the file."""
        if stop <= start:
            return np.empty(0, np.uint32)
        first, last = start // self.block_tokens, -(-stop // self.block_tokens)
        places = self.starts[first: last + 1] - self.starts[first]
        data = memoryview(self.file.read_at(int(places[-1]), int(self.starts[first])))
        ids = np.concatenate([decode_block(data[a:b]) for a, b in zip(places[:-1], places[1:])])
        return ids[start - first * self.block_tokens: stop - first * self.block_tokens]

    def documents(self) -> Iterator[tuple[int, int, int]]:
        """First token, number of tokens and CRC-32 of every document, read a few blocks at a time."""
        step = READ_BLOCKS * self.block_tokens
        ids, base, start = np.empty(0, np.uint32), 0, 0
        for end in self.ends.tolist():
            crc, place = 0, start
            while place < end:
                if place >= base + len(ids):
                    base, ids = place, self.read(place, min(self.tokens, place // step * step + step))
                crc = zlib.crc32(ids[place - base: end - base].astype("<u4").tobytes(), crc)
                place = min(end, base + len(ids))
            yield start, end - start, crc
            start = end


def _write_files(folder: str, vocabulary: str, file_tokens: int) -> Callable:
    """Encode and write sorted documents; one row per finished file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(vocabulary)
        end = np.array([END_ID], np.uint32)
        writer, first = None, None

        def closed() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_arrays(
                [pa.array([name], pa.string()), pa.array([first[0]], pa.int64()), pa.array([first[1]], pa.int64()), pa.array([first[2]], pa.int64()),
                 pa.array([writer.tokens], pa.int64())], ["path", "doc_id", "tie", "place", "tokens"])

        place = 0
        for batch in batches:
            for part in slices(batch):
                for doc_id, tie, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "tie", "text"))):
                    if writer is None:
                        # A repeated attempt writes files of its own; only those of the finished one are listed.
                        name, first = f"{folder}/{os.urandom(12).hex()}.tokens", (doc_id, tie, place)
                        writer = TokenWriter(name)
                    writer.add(doc_id, np.concatenate([known.encode(text or ""), end]))
                    place += 1
                    if writer.tokens >= file_tokens:
                        yield closed()
                        writer = None
        if writer is not None:
            yield closed()

    return write


def write_token_files(documents: DataFrame, folder: str, vocabulary: str | None = None, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Write the token ids of all documents to folder, in ascending order of doc_id.

    Returns one row per file in the order of its documents: path, start (tokens
    in earlier files) and tokens. Each document ends in END_ID; a null or empty
    text has no other ids. Rows without doc_id come first, rows that share one
    stand in the order of their texts' hashes. vocabulary is a tokenizer file,
    and folder a folder, that every executor can open (pyarrow's file systems).
    Columns other than doc_id and text are ignored; an empty table gives no files.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    placed = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("tie"), "text")
    files = stored(placed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
                   .mapInArrow(_write_files(folder, vocabulary, file_tokens), "path string, doc_id long, tie long, place long, tokens long"), "token-files")
    earlier = Window.orderBy("doc_id", "tie", "place").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"), "tokens")


def read_token_files(files: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in the files listed by write_token_files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                file = TokenFile(path)
                found = np.array(list(file.documents()), np.int64).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays(
                    [file.doc_ids, pa.array(found[:, 0] + start), pa.array(found[:, 1]), pa.array(found[:, 2])], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.repartition(max(1, files.count()), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write all rows of documents as token files and report each document as read back."""
    return read_token_files(write_token_files(read_table(spark, table_dir, "documents"), scratch_dir(spark, "tokens")))
