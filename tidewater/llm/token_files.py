"""Tokenized corpora as binary files with succinct document boundaries.

Each file holds the token ids of a range of documents in ascending ``doc_id``
order, end to end, followed by two Elias-Fano sequences: where each document
ends, and the document ids. A footer says where the parts lie::

    ids | boundaries | document ids | footer (JSON) | footer length (u32) | magic

Ids take two bytes where the vocabulary allows it, else four. Elias-Fano keeps
a rising sequence of n numbers below u in about 2 + log2(u / n) bits each and
finds any one of them without unpacking the others.

Tasks write a file under a name of their own and rename it when it is complete,
so a retried or speculative task never leaves half a file.
"""

from __future__ import annotations

import json
import os
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.words import WordTable, texts_of
from tidewater.session import run_folder

MAGIC = b"TWTOKEN1"
#: Text per file: enough for long reads, little enough for one task.
BYTES_PER_FILE = 32 << 20
#: Every so many entries, the position of one is kept for random access.
SELECT_STEP = 256
#: Ids that a reading task holds at a time.
IDS_PER_READ = 2 << 20
#: Letters below this code point never combine with the letter before them; above it, words take the tokenizer's whole way.
LATIN_END = 0x250
SIGNS = string.punctuation.encode()
_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        count = len(values)
        top = int(values[-1]) if count else 0
        low_bits = max(0, (top // max(count, 1)).bit_length() - 1)
        positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        bits = np.zeros(int(positions[-1]) + 1 if count else 0, np.uint8)
        bits[positions] = 1
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = ((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
        return cls(
            count, low_bits, np.packbits(low, bitorder="little"), np.packbits(bits, bitorder="little"),
            positions[::SELECT_STEP].astype("<i8"),
        )

    def __getitem__(self, index: int) -> int:
        """The entry at ``index``: a walk from the nearest sampled bit, then its low bits."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        start = int(self.samples[index // SELECT_STEP])
        left = index % SELECT_STEP
        byte = start // 8
        bits = np.unpackbits(self.high[byte : byte + 1], bitorder="little")
        bits[: start % 8] = 0
        ones = int(bits.sum())
        while ones <= left:
            left -= ones
            byte += 1
            ones = int(_ONES[self.high[byte]])
            bits = None
        if bits is None:
            bits = np.unpackbits(self.high[byte : byte + 1], bitorder="little")
        position = byte * 8 + int(np.flatnonzero(bits)[left])
        first = index * self.low_bits
        chunk = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        return (position - index) << self.low_bits | chunk >> first % 8 & (1 << self.low_bits) - 1

    def values(self) -> np.ndarray:
        """All entries at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        result = (ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)
        if self.low_bits:
            low = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little")
            low = low.reshape(self.count, self.low_bits)
            for bit in range(self.low_bits):
                result |= low[:, bit].astype(np.uint64) << np.uint64(bit)
        return result

    def to_bytes(self) -> bytes:
        head = np.array([self.count, self.low_bits, len(self.low), len(self.high)], "<i8")
        return b"".join(part.tobytes() for part in (head, self.samples, self.low, self.high))

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, low, high = (int(x) for x in np.frombuffer(data, "<i8", 4))
        samples = np.frombuffer(data, "<i8", -(-count // SELECT_STEP), 32)
        at = 32 + samples.nbytes
        return cls(
            count, low_bits, np.frombuffer(data, np.uint8, low, at), np.frombuffer(data, np.uint8, high, at + low),
            samples,
        )


class TokenFile:
    """Reads one file; single documents by position, or all of them in pieces."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        size = store.get_file_info(name).size
        self.file = store.open_input_file(name)
        tail = len(MAGIC) + 4
        end = self.file.read_at(tail, size - tail)
        if end[4:] != MAGIC:
            raise ValueError(f"not a token file: {path}")
        length = int.from_bytes(end[:4], "little")
        self.footer = json.loads(self.file.read_at(length, size - tail - length))
        self.kind = np.dtype(self.footer["id_type"])
        at = self.footer["ids"] * self.kind.itemsize
        self.ends = EliasFano.from_bytes(self.file.read_at(self.footer["ends_bytes"], at))
        self.keys = EliasFano.from_bytes(self.file.read_at(self.footer["keys_bytes"], at + self.footer["ends_bytes"]))

    def _ids(self, start: int, end: int) -> np.ndarray:
        width = self.kind.itemsize
        return np.frombuffer(self.file.read_at((end - start) * width, start * width), self.kind)

    def document(self, index: int) -> tuple[int | None, np.ndarray]:
        """Document id and token ids of the document at ``index`` in this file."""
        nulls = self.footer["null_keys"]
        key = None if index < nulls else self.keys[index - nulls] + self.footer["first_key"]
        return key, self._ids(self.ends[index - 1] if index else 0, self.ends[index])

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Document id, start in this file and token ids of every document, in order."""
        ends = self.ends.values().astype(np.int64)
        first = self.footer["first_key"]
        keys = [None] * self.footer["null_keys"] + [int(k) + first for k in self.keys.values()]
        at = 0
        while at < len(ends):
            start = int(ends[at - 1]) if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, start + IDS_PER_READ, "right")))
            block = self._ids(start, int(ends[upto - 1]))
            begin = start
            for index in range(at, upto):
                yield keys[index], begin, block[begin - start : int(ends[index]) - start]
                begin = int(ends[index])
            at = upto


class _Writer:
    """Appends documents to one file; only the boundaries stay in memory."""

    def __init__(self, folder: str, part: int, id_type: str):
        self.store, base = fs.FileSystem.from_uri(folder)
        self.part, self.kind = part, np.dtype(id_type)
        self.name = f"part-{part:06d}.tokens"
        self.final = f"{base}/{self.name}"
        self.own = f"{base}/.{self.name}-{uuid.uuid4().hex}"
        self.out = self.store.open_output_stream(self.own)
        self.lengths: list[int] = []
        self.keys: list[int | None] = []

    def add(self, key: int | None, ids: bytes) -> None:
        self.out.write(ids)
        self.lengths.append(len(ids) // self.kind.itemsize)
        self.keys.append(key)

    def close(self) -> tuple[int, str, int, int]:
        known = [key for key in self.keys if key is not None]
        first = known[0] if known else 0
        ends = EliasFano.encode(np.cumsum(self.lengths, dtype=np.uint64)).to_bytes()
        keys = EliasFano.encode(np.array([key - first for key in known], np.uint64)).to_bytes()
        total = sum(self.lengths)
        footer = json.dumps({
            "id_type": self.kind.str, "ids": total, "ends_bytes": len(ends), "keys_bytes": len(keys),
            "first_key": first, "null_keys": len(self.keys) - len(known),
        }).encode()
        self.out.write(ends + keys + footer + len(footer).to_bytes(4, "little") + MAGIC)
        self.out.close()
        self.store.move(self.own, self.final)
        return self.part, self.name, len(self.keys), total


@lru_cache(maxsize=2)
def word_encoder(path: str, id_type: str) -> WordTable:
    """Ids of each word under a tokenizer that drops white space and never joins words across it.

    Letters and the signs after them are always apart, so both are looked up on their own. Words of Latin letters go
    straight to the model, spelled as the tokenizer's normalizer and pre-tokenizer spell each letter; all others take
    the tokenizer's whole way.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenize = tokenizer.model.tokenize
    codes = {i: np.array([i], id_type).tobytes() for i in tokenizer.get_vocab().values()}
    letters = {}
    for letter in filter(str.isalpha, map(chr, range(LATIN_END))):
        if not tokenizer.normalizer or not tokenizer.pre_tokenizer:
            break
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(letter))
        if len(pieces) == 1:  # a letter that becomes several pieces would cut its word
            letters[letter] = pieces[0][0]

    def ids_of(word: bytes) -> bytes:
        stem = word.rstrip(SIGNS)
        try:
            spelled = "".join([letters[letter] for letter in stem.decode()])
        except (KeyError, UnicodeDecodeError):
            if len(word) > 1 and word[-1:] in (b".", b",") and word[-2:-1].isalpha():
                return table[word[:-1]] + table[word[-1:]]
            spelled = ""
        if spelled and stem != word:
            return table[stem] + table[word[len(stem) :]]
        if spelled:
            return b"".join([codes[token.id] for token in tokenize(spelled)])
        ids = tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        return b"".join([codes[i] for i in ids])

    table = WordTable(ids_of, 600_000)
    return table


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, bytes_per_file: int = BYTES_PER_FILE
) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    Reads ``doc_id`` and ``text`` of ``docs`` and ignores other columns. A null text is an empty one, of which only
    the end id remains. Null document ids come first; rows that repeat an id are all written, in the order of their
    ids' bytes. The tokenizer must treat white space as a mere separator. Returns a row per file: part, name,
    documents, ids. An empty table writes no file.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    vocabulary = Tokenizer.from_file(tokenizer_path).get_vocab_size()
    id_type = "<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4"
    end = np.array([end_id], id_type).tobytes()
    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    size = source.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    parts = max(1, round(size / bytes_per_file))
    shares = [i / parts for i in range(1, parts)]
    bounds = source.agg(F.percentile_approx("doc_id", shares, 20 * parts)).first()[0] if shares else []
    bounds = np.array(bounds or [], np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_encoder(tokenizer_path, id_type)
        for batch in batches:
            ids = [b"".join(map(table.__getitem__, text.split())) + end for text in texts_of(batch["text"])]
            keys = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            part = pa.array(np.searchsorted(bounds, keys).astype(np.int32))
            yield pa.record_batch([part, batch["doc_id"], pa.array(ids, pa.binary())], ["part", "doc_id", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done = None, []
        for batch in batches:
            for part, key, ids in zip(*(batch[c].to_pylist() for c in ("part", "doc_id", "ids"))):
                if writer is None or writer.part != part:
                    done += [writer.close()] if writer else []
                    writer = _Writer(folder, part, id_type)
                writer.add(key, ids)
        done += [writer.close()] if writer else []
        columns = list(zip(*done)) or [[], [], [], []]
        kinds = (pa.int32(), pa.string(), pa.int64(), pa.int64())
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "name", "documents", "ids"])

    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base)
    encoded = source.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "part int, doc_id long, ids binary"
    )
    written = (
        encoded.repartitionById(parts, F.col("part"))
        .sortWithinPartitions("part", F.col("doc_id").asc_nulls_first(), "ids")
        .mapInArrow(write, "part int, name string, documents long, ids long")
    )
    written.write.parquet(f"{folder}/manifest")  # files are written once, whoever reads the list
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """A row per document, read back from the files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the unsigned CRC-32 of its ids as
    little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/manifest")
    files = files.select("name", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["name"].to_pylist(), batch["start"].to_pylist()):
                rows = [
                    (key, start + at, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for key, at, ids in TokenFile(f"{folder}/{name}").documents()
                ]
                columns = zip(*rows)
                yield pa.record_batch(
                    [pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    parts = max(1, files.count())
    return files.repartition(parts, "name").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def corpus_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize all documents to files in the shared folder and list what the files hold."""
    folder = run_folder(spark, "token-files")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder, end_id=2)
    return read_token_files(spark, folder)
