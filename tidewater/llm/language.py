"""Language of a text, from its words first and from parts of its words where those are unknown.

A known word adds its log frequency in each language. An unknown one is judged
by its character n-grams, the longest length first, going down to single
characters until some are known. The frequencies come from all training texts;
the model keeps the entries above a fixed share of any language's own, so a small
language has as many as a large one, and the size has a bound that depends on the
number of languages but not on the corpus.

The comparison alone always finds a winner, also for a text in none of the
languages. So the model also tells how much of a text the winner's own texts
know: the share of its n-grams that are usual there.
"""

from __future__ import annotations

import re
import struct
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import WordTable, lists_of, mix, texts_of

#: Entries rarer than this share in every language are not kept: at most 50,000 words a language, and as many n-grams of each length.
LEAST_SHARE = 2e-5
LENGTHS = (5, 4, 3, 2, 1)
#: Distinct words, and characters of words, that a counting task holds before it hands their counts on.
HELD, HELD_CHARACTERS = 200_000, 1_000_000
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_DIGIT = re.compile(rb"[0-9]")


def _letters(word: bytes) -> str:
    """The letters of a word in lower case."""
    lower = word.decode("utf-8", "replace").lower()
    return lower if lower.isalpha() else "".join(filter(str.isalpha, lower))


def _has_letter(text: str) -> bool:
    """Number signs such as a half are no letters, though the pattern takes them for some."""
    return any(found.group().isalpha() for found in _LETTER.finditer(text))


def _grams(word: str, length: int) -> list[str]:
    """Character n-grams of a word between marks for its start and end; single characters without the marks."""
    if length > 1:
        word = f"<{word}>"
    return [word[i : i + length] for i in range(len(word) - length + 1)]


def _marks(word: bytes, length: int) -> list[str]:
    """N-grams of a word by which its language is confirmed; a word shorter than that is one as a whole.

    Words with digits, such as numbers, codes and addresses, belong to no language and have none.
    """
    letters = "" if _DIGIT.search(word) else _letters(word)
    return _grams(letters, min(length, len(letters) + 2)) if letters else []


def count_grams(words: list[str], counts: np.ndarray) -> Iterator[tuple[list[str], np.ndarray]]:
    """For each length, the distinct n-grams of the words and their counts, from a row of counts for each word."""
    text = "".join(f"<{word}>" for word in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
    for length in LENGTHS:
        whole = owner[: len(owner) - length + 1] == owner[length - 1 :]
        if length == 1:  # single characters come without the marks
            whole = (codes != ord("<")) & (codes != ord(">"))
        starts = np.flatnonzero(whole)
        if not len(starts):
            continue
        keys = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + codes[starts + offset])
        order = np.argsort(keys)
        firsts = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
        grams = [text[at : at + length] for at in starts[order[firsts]].tolist()]
        yield grams, np.add.reduceat(counts[owner[starts[order]]], firsts, axis=0)


#: The row of an n-gram that the model does not have.
_NO_ROW = struct.pack("<i", -1)
#: A row of the model's log frequencies and the weight it has in a word's score.
_PART = np.dtype([("row", "<i4"), ("weight", "<f4")])


def _rows(entries: dict[str, np.ndarray], first: int) -> dict[str, bytes]:
    """The number of each entry's row, as packed in ``_PART``."""
    return {entry: struct.pack("<i", row) for row, entry in enumerate(entries, first)}


@dataclass
class LanguageModel:
    """The share of each language, and log frequencies by language with the rows of words and of n-grams.

    ``usual`` tells by row and language what is usual there, with a last row for unknown n-grams. ``lengths`` has the
    length of the n-grams that confirm each language, ``typical`` the share of them that are usual in its own texts.
    """

    languages: list[str]
    priors: np.ndarray
    words: dict[str, bytes]
    grams: dict[str, bytes]
    logs: np.ndarray
    usual: np.ndarray
    lengths: list[int]
    typical: list[float]
    table: WordTable | None = field(default=None, repr=False)
    marks: dict[int, WordTable] = field(default_factory=dict, repr=False)

    def _parts(self, word: bytes) -> bytes:
        """What a word's score is the weighted sum of: its own row, or the mean of its longest known n-grams."""
        letters = _letters(word)
        known = [self.words[letters]] if letters in self.words else []
        for length in LENGTHS:
            known = known or [self.grams[g] for g in _grams(letters, length) if g in self.grams]
        weight = struct.pack("<f", 1 / max(1, len(known)))
        return weight.join(known) + weight if known else b""

    def _known(self, words: list[bytes], language: int) -> float:
        """Share of the words' n-grams that are usual in a language, as a part of what its own texts have."""
        length = self.lengths[language]
        if length not in self.marks:
            self.marks[length] = WordTable(lambda w: b"".join(self.grams.get(g, _NO_ROW) for g in _marks(w, length)))
        rows = np.frombuffer(b"".join(map(self.marks[length].__getitem__, words)), "<i4")
        if not len(rows):
            return 0.0
        typical = self.typical[language]
        return min(1.0, float(self.usual[rows, language].mean()) / typical) if typical else 1.0

    def predict(self, text: bytes) -> tuple[str, float, float]:
        """Most probable language, its probability and how far its own texts know this one; ``und`` and 0 without a letter."""
        if not self.languages or not _has_letter(text.decode("utf-8", "replace")):
            return UNKNOWN, 0.0, 0.0
        if self.table is None:
            self.table = WordTable(self._parts)
        words = text.split()
        parts = np.frombuffer(b"".join(map(self.table.__getitem__, words)), _PART)
        total = self.priors + (self.logs[parts["row"]] * parts["weight"][:, None]).sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum()), self._known(words, best)


def _frequencies(counts: DataFrame, totals: np.ndarray, least: float) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Of the entries above the least share of any language's total: smoothed log frequency by language, centred over them.

    Also whether each is usual in a language, by the same share of its own total, and how much of that total is.
    """
    repeated = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b) >= 2
    limits = F.array(*[F.lit(max(1.0, least * float(total))) for total in totals])
    enough = F.exists(F.zip_with("counts", limits, lambda times, limit: times >= limit), lambda passes: passes)
    kept = counts.where(repeated & enough).toArrow()
    if not len(kept):
        return {}, np.empty((0, len(totals)), bool), np.zeros(len(totals))
    rows = np.array(kept["counts"].to_pylist(), np.float64)
    usual = rows >= np.maximum(2.0, least * totals)
    logs = np.log((rows + 0.5) / (totals + 0.5 * len(rows)))
    logs -= logs.mean(axis=1, keepdims=True)
    found = dict(zip((key.decode() for key in kept["entry"].to_pylist()), logs.astype(np.float32)))
    return found, usual, (rows * usual).sum(axis=0) / np.maximum(totals, 1)


def learn_languages(docs: DataFrame, least_share: float = LEAST_SHARE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of all rows; rows with a null in either teach nothing, nor do other columns.

    Without such rows the model knows no language and predicts ``und`` everywhere.
    """
    docs = docs.select(F.col("text").cast("binary").alias("text"), "lang").where("text is not null and lang is not null")
    found = docs.groupBy("lang").count().orderBy("lang").collect()
    languages = [row["lang"] for row in found]
    priors = np.log([row["count"] for row in found]) if found else np.empty(0)
    place = {language: i for i, language in enumerate(languages)}

    def batch_of(entries: list[str], counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array([e.encode() for e in entries], pa.binary()), lists_of(list(counts), pa.int64())], ["entry", "counts"])

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [Counter() for _ in languages]

        def rows() -> pa.RecordBatch:
            entries: dict[str, int] = {}
            found = []
            for at, counter in enumerate(held):
                for word, times in counter.items():
                    if letters := _letters(word):
                        found.append((entries.setdefault(letters, len(entries)), at, times))
                counter.clear()
            counts = np.zeros((len(entries), len(languages)), np.int64)
            entry, at, times = np.array(found, np.int64).reshape(-1, 3).T
            np.add.at(counts, (entry, at), times)
            return batch_of(list(entries), counts)

        for batch in batches:
            for text, language in zip(texts_of(batch["text"]), batch["lang"].to_pylist()):
                held[place[language]].update(text.split())
                if sum(map(len, held)) > HELD:
                    yield rows()
        yield rows()

    def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[str] = []
        counts: list[np.ndarray] = []
        characters = 0
        for batch in batches:
            words = [word.decode() for word in batch["entry"].to_pylist()]
            held += words
            counts.append(batch["counts"].flatten().to_numpy().reshape(-1, len(languages)))
            characters += sum(map(len, words))
            if characters > HELD_CHARACTERS:
                yield from starmap(batch_of, count_grams(held, np.concatenate(counts)))
                held, counts, characters = [], [], 0
        if held:
            yield from starmap(batch_of, count_grams(held, np.concatenate(counts)))

    def summed(rows: DataFrame) -> DataFrame:
        sums = [F.sum(F.col("counts")[i]).alias(f"c{i}") for i in range(len(languages))]
        return rows.groupBy("entry").agg(*sums).select("entry", F.array(*[f"c{i}" for i in range(len(languages))]).alias("counts"))

    if not languages:
        return LanguageModel([], priors, {}, {}, np.empty((0, 0)), np.empty((0, 0), bool), [], [])
    schema = "entry binary, counts array<bigint>"
    words = summed(docs.mapInArrow(count_words, schema)).checkpoint()
    grams = summed(words.mapInArrow(count_parts, schema)).checkpoint()

    def totals(rows: DataFrame) -> np.ndarray:
        row = rows.agg(*[F.coalesce(F.sum(F.col("counts")[i]), F.lit(0)) for i in range(len(languages))]).first()
        return np.array(row, np.float64)

    whole, usual, _ = _frequencies(words, totals(words), least_share)
    known: dict[str, np.ndarray] = {}
    tables, shares = [usual], []
    for length in LENGTHS:
        rows = grams.where(F.char_length(F.col("entry").cast("string")) == length)
        found, usual, share = _frequencies(rows, totals(rows), least_share)
        known |= found
        tables.append(usual)
        shares.append(share)
    # long n-grams tell most, but in scripts without spaces few of them come again
    chosen = [next((i for i, share in enumerate(shares) if share[at] >= 0.5), len(LENGTHS) - 1) for at in range(len(languages))]
    return LanguageModel(
        languages, priors - np.log(np.exp(priors).sum()), _rows(whole, 0), _rows(known, len(whole)),
        np.array([*whole.values(), *known.values()], np.float32).reshape(-1, len(languages)),
        np.concatenate([*tables, np.zeros((1, len(languages)), bool)]),
        [LENGTHS[i] for i in chosen], [float(shares[i][at]) for at, i in enumerate(chosen)],
    )


def language_of(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """Column of a struct of ``lang``, ``score`` and ``known`` for the whole text.

    ``score`` compares the learned languages with each other. ``known`` is near 1 for a text like those the language was
    learned from and near 0 for one in a language that was not learned. Null and letterless texts are ``und`` with 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, known double")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            found = [shared.value.predict(text) for text in texts_of(texts)]
            languages, scores, known = zip(*found) if found else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(known, pa.float64())],
                ["lang", "score", "known"],
            )

    return predict(F.col(text).cast("binary"))


def held_out(folds: int) -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 1, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out(3)))
    found = docs.select("doc_id", held_out(3).alias("held_out"), language_of(spark, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
