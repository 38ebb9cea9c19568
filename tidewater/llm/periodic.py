"""Runs of words that repeat with a period inside a text, such as a sentence pasted over and over.

A word that equals the one ``period`` words before it lies on the diagonal of that lag, and a run is a long enough
stretch of a diagonal. The diagonals are followed sparsely: a text is read in tiles, each tile's earlier occurrences
extend the active diagonals of their lags or open new ones, and a diagonal that ends yields its run if it is long enough.

A run of period q matches itself over q words at least, so lags from ``w`` to ``2 w`` are followed with tiles of ``w / 2``
words, and only occurrences at these lags count. A text of n words thus costs about n log n steps, however often a word
or a line returns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import mix, texts_of, word_hashes

#: Words read together; a longer text is read on its own.
_WORDS = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Words:
    """A sequence of words whose substrings compare by fingerprint."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.powers = np.cumprod(np.full(self.size + 1, _BASE, np.uint64))
        self.inverse = np.cumprod(np.full(self.size + 1, _INVERSE, np.uint64))
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(words * self.powers[:-1], out=self.sums[1:])

    def tiles(self, length: int) -> np.ndarray:
        """Fingerprint of the ``length`` words from each word on."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.inverse[: self.size - length + 1])

    def equal(self, starts: np.ndarray, lags: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether the words from each start equal those ``lag`` before."""
        ahead = (self.sums[starts + lengths] - self.sums[starts]) * self.inverse[starts]
        return ahead == (self.sums[starts - lags + lengths] - self.sums[starts - lags]) * self.inverse[starts - lags]

    def matched(self, starts: np.ndarray, lags: np.ndarray, most: np.ndarray, backwards: bool) -> np.ndarray:
        """How many words, up to ``most``, match in one direction, by bisection."""
        low, high = np.zeros(len(starts), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.equal(starts - middle if backwards else starts, lags, middle)
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def find_runs(words: np.ndarray, least: int = 12) -> np.ndarray:
    """All maximal runs of a sequence of word hashes: rows of start, length and smallest period, by start and period.

    A run has ``least`` words or more and two periods or more.
    """
    text, found = _Words(words), []
    tile, shortest, longest = max(1, least // 4), 1, max(2, 2 * (least // 3))
    while tile <= len(words) - shortest:
        prints = text.tiles(tile)
        order = np.argsort(prints, kind="stable")
        ranked = prints[order]
        new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        if new.all():
            break
        # occurrences of each tile in ascending order, so that those at the lags of this round are a slice
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        keys = place[order] * (len(words) + 1) + order
        at = np.arange(0, len(prints), tile)
        own = place[at] * (len(words) + 1)
        begin = np.searchsorted(keys, own + np.maximum(at - longest + 1, 0))
        count = np.maximum(np.searchsorted(keys, own + np.maximum(at - shortest, -1), "right") - begin, 0)
        if count.any():
            ends = np.cumsum(count)
            earlier = order[np.repeat(begin - ends + count, count) + np.arange(ends[-1])]
            starts = np.repeat(at, count)
            lags = starts - earlier
            # a diagonal that was active at the tile before goes on; only its first tile opens it
            line = np.lexsort((starts, lags))
            starts, lags = starts[line], lags[line]
            opens = np.concatenate([[True], (lags[1:] != lags[:-1]) | (starts[1:] != starts[:-1] + tile)])
            starts, lags = starts[opens], lags[opens]
            before = text.matched(starts, lags, np.minimum(starts - lags, tile - 1), True)
            after = text.matched(starts, lags, len(words) - starts, False)
            lengths = before + after + lags
            enough = lengths >= np.maximum(least, 2 * lags)
            found.append(np.stack([(starts - before - lags)[enough], lengths[enough], lags[enough]], axis=1))
        shortest, longest, tile = longest, 2 * longest, longest // 2
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # a stretch with a period also has its multiples: the smallest stays
    same = np.zeros(len(runs), bool)
    same[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~same]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that repeat an earlier period of a run."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Find the runs of every whole text and collapse them to one period: doc_id, runs, collapsed.

    ``runs`` lists start, length and smallest period in words, by start and period; a run has ``least`` words and two
    periods or more. ``collapsed`` holds the other words, joined by one space. Words are split at ASCII white space and
    compared exactly. A null or blank text has no runs and an empty ``collapsed``. Every row of ``docs`` gives one row,
    also with a null or repeated id; other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch["text"])
            first = 0
            while first < len(texts):
                words, size, last = [], 0, first
                while last < len(texts) and (size < _WORDS or last == first):
                    words.append(texts[last].split())
                    size += len(words[-1])
                    last += 1
                yield _found(batch["doc_id"].slice(first, last - first), words, least)
                first = last

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(find, "doc_id long, runs array<struct<start long, length long, period long>>, collapsed string")


def _found(ids: pa.Array, texts: list[list[bytes]], least: int) -> pa.RecordBatch:
    """Runs of several texts at once: a mark that occurs nowhere else keeps them apart."""
    marks = mix(np.arange(1, len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    joined = np.concatenate([part for words, mark in zip(texts, marks) for part in (word_hashes(words), [mark])])
    begins = np.concatenate([[0], np.cumsum([len(words) + 1 for words in texts])])
    runs = find_runs(joined, least)
    edges = np.searchsorted(runs[:, 0], begins)
    rows, kept = [], []
    for words, begin, a, b in zip(texts, begins, edges, edges[1:]):
        own = runs[a:b] - [begin, 0, 0]
        rows.append([dict(zip(("start", "length", "period"), run)) for run in own.tolist()])
        kept.append(_collapsed(words, own).decode("utf-8", "replace"))
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    return pa.record_batch([ids, pa.array(rows, kind), pa.array(kept, pa.string())], ["doc_id", "runs", "collapsed"])


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("least"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = found.withColumn("_longest", F.when(F.size("runs") > 0, longest))
    length, period = -F.col("_longest.least"), F.col("_longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_longest.start").alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
