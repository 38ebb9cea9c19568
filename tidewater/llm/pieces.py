"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it stands for.

A model first rewrites text: at each position the longest match in its compiled
character map is replaced. ``Normalizer`` does the same and records where each
byte of the result came from, so the pieces, which cut the rewritten text,
project back to byte spans of the original.

Models that rewrite nothing but spaces, and whose pieces never reach across a
space or a line end, can be applied word by word with the same result; tasks
then encode each word once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import WordTable, lists_of, texts_of

SPACE = "▁".encode()
#: Text that a task encodes before it hands rows on.
BYTES_PER_BATCH = 2 << 20
_RUNS = re.compile(rb"\n[^ \n]*| +[^ \n]*")


class CharacterMap:
    """The compiled map of a model: a double-array trie over replaced strings, then their replacements."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.texts = blob[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` has at ``at``."""
        if not self.units:
            return None
        found = None
        node = self._children(0, self.units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node = self._children(node, unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        start = found[1]
        return found[0], self.texts[start : self.texts.index(b"\0", start)]

    @staticmethod
    def _children(node: int, unit: int) -> int:
        return node ^ unit >> 10 << ((unit & 1 << 9) >> 6)


class Normalizer:
    """Rewrites text as the model does and keeps the source position of every byte."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.space = SPACE if spec.escape_whitespaces else b" "

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The rewritten text, and for each of its bytes and its end the position in ``text``."""
        steps, at = [], 0
        while at < len(text):
            length, new = self.map.longest(text, at) or (_width(text[at]), None)
            steps.append((at, text[at : at + length] if new is None else new))
            at += length
        end = len(text)
        if self.squeeze:
            while steps and not steps[0][1].strip(b" "):
                steps.pop(0)
            while steps and not steps[-1][1].strip(b" "):
                end = steps.pop()[0]
        out, sources = [], []
        if self.prefix and steps:
            out.append(self.space)
            sources += [steps[0][0]] * len(self.space)
        spaced = bool(out) or self.squeeze
        for at, new in steps:
            if self.squeeze and spaced:
                new = new.lstrip(b" ")
            if new:
                spaced = new.endswith(b" ")
                if self.squeeze and spaced:
                    new = new.rstrip(b" ") + b" "
            new = new.replace(b" ", self.space)
            out.append(new)
            sources += [at] * len(new)
        return b"".join(out), np.array([*sources, end], np.int32)


def _width(first: int) -> int:
    """Bytes of the UTF-8 character that starts with this byte."""
    return 1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4


class PieceEncoder:
    """Encodes whole texts into ids and the original byte span of each piece."""

    def __init__(self, model_file: str | None = None, model_proto: bytes | None = None):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.model = SentencePieceProcessor(model_file=model_file, model_proto=model_proto)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(self.model.serialized_model_proto())
        spec, kinds = proto.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        self.normalizer = Normalizer(spec)
        pieces = [piece.piece.encode() for piece in proto.pieces]
        byte = [piece.type == kinds.BYTE for piece in proto.pieces]
        self.widths = np.array([1 if b else len(p) for b, p in zip(byte, pieces)], np.int32)
        self.plain_widths = np.array([1 if b else len(p.replace(SPACE, b" ")) for b, p in zip(byte, pieces)], np.int32)
        self.by_word = (
            proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
            and proto.trainer_spec.byte_fallback
            and not spec.precompiled_charsmap
            and spec.add_dummy_prefix
            and spec.escape_whitespaces
            and not spec.remove_extra_whitespaces
            and not proto.trainer_spec.treat_whitespace_as_suffix
            and not any(piece.type == kinds.USER_DEFINED for piece in proto.pieces)
            and not any(b"\n" in p or SPACE in p.lstrip(SPACE) for p in map(_after_spaces, pieces))
        )
        self.words = WordTable(self._word)

    def _word(self, word: bytes) -> bytes:
        """Ids of a word with the space before it; of a line end and what follows it, without one."""
        ids = self.model.encode(word.decode()) if word else self.model.encode("\n")[:1]
        return np.array(ids[1:] if word[:1] == b"\n" else ids, np.int32).tobytes()

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, begins and ends; positions count the bytes of ``text``, which must be valid UTF-8."""
        if not text:
            return (np.empty(0, np.int32),) * 3
        if self.by_word and SPACE not in text:
            spaced = text.replace(b"\n", b" \n")
            plain = b"  " not in spaced and spaced[0] != 32 and spaced[-1] != 32
            words = spaced.split(b" ") if plain else _keys(text)
            ids = np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)
            ends = np.cumsum(self.plain_widths[ids], dtype=np.int32) - 1  # the first space is the model's own
            begins = np.empty_like(ends)
            begins[0], begins[1:] = 0, ends[:-1]
            return ids, begins, ends
        ids = np.array(self.model.encode(text.decode()), np.int32)
        normal, sources = self.normalizer(text)
        widths = self.widths[ids]
        if (ids == self.model.unk_id()).any():
            widths = np.array([len(p.encode()) for p in self.model.encode(text.decode(), out_type=str)], np.int32)
        stops = np.concatenate([[0], np.cumsum(widths)])
        if stops[-1] != len(normal):
            raise ValueError(f"pieces cover {stops[-1]} of {len(normal)} bytes of the normalized text")
        return ids, sources[stops[:-1]], sources[stops[1:]]


def _after_spaces(piece: bytes) -> bytes:
    while piece.startswith(SPACE):
        piece = piece[len(SPACE) :]
    return piece


def _keys(text: bytes) -> list[bytes]:
    """Words with all but one of the spaces before them; a line end starts a word of its own."""
    return [run if run[:1] == b"\n" else run[1:] for run in _RUNS.findall(b" " + text)]


@lru_cache(maxsize=2)
def piece_encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text, add the end id, and decode the ids again.

    Returns doc_id, ids, begins, ends (byte positions in the text) and decoded, a row for each row of ``docs``;
    other columns are ignored. The end id stands for no bytes. A null or empty text has the end id alone and decodes to
    an empty text; bytes that are not UTF-8 count as U+FFFD.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_file)
        end = np.array([encoder.model.eos_id()], np.int32)
        names = ["doc_id", "ids", "begins", "ends", "decoded"]

        def rows(first: int, last: int) -> pa.RecordBatch:
            columns = ([], [], [])
            for text in texts[first:last]:
                ids, begins, ends = encoder.encode(text)
                last_byte = ends[-1:] if len(ends) else np.zeros(1, np.int32)
                for column, values in zip(columns, ((ids, end), (begins, last_byte), (ends, last_byte))):
                    column.append(np.concatenate(values))
            decoded = [encoder.model.decode(ids.tolist()) for ids in columns[0]]
            arrays = [batch["doc_id"].slice(first, last - first), *(lists_of(c, pa.int32()) for c in columns)]
            return pa.record_batch([*arrays, pa.array(decoded, pa.string())], names)

        for batch in batches:
            texts = [t if t.isascii() else t.decode("utf-8", "replace").encode() for t in texts_of(batch["text"])]
            first = size = 0
            for at, text in enumerate(texts):
                size += len(text)
                if size >= BYTES_PER_BATCH:
                    yield rows(first, at + 1)
                    first, size = at + 1, 0
            if first < len(texts):
                yield rows(first, len(texts))

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(
        encode, "doc_id long, ids array<int>, begins array<int>, ends array<int>, decoded string"
    )


def piece_digests(encoded: DataFrame) -> DataFrame:
    """Length and digests of each encoded document: of its ids in decimal with spaces between, and of its text."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.element_at("ends", -1).cast("long").alias("text_bytes"),
    )


def corpus_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of the pieces of all documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return piece_digests(encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
