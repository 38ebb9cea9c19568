"""Finds test items in training texts: BM25 over an inverted index of the items, then overlap of question and answer.

The items are few and the texts many, so each task holds the index and every
passage of a text is a query. A score counts as a share of what the item itself
would score, which gives all items one threshold. Postings come in blocks of
items with their highest contribution; a block is only looked into where these
bounds can reach the threshold (block-max WAND). The bounds of all passages of a
text are added up at once, and most passages end there.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from tidewater.llm.words import WordTable, texts_of

K1, B = 1.2, 0.75
#: Share of an item's own score that a passage needs, and of the shingles of its question and answer.
LEAST_SCORE, LEAST_OVERLAP = 0.6, 0.5
SHINGLE = 3
#: Items in one index, and the words up to which they share one. Longer items have indexes of their own, for items up to
#: 4, 16, ... times as long, so that they do not widen the passages in which short ones are looked for.
ITEMS_PER_INDEX, SHORT_ITEM = 20_000, 64
BLOCKS = 64
_FOUND = "array<struct<item_id:long,score:double,question:double,answer:double>>"
_MARKS = b".,;:!?\"'()[]"


def _words(text: str | bytes | None) -> list[bytes]:
    """Words in lower case without marks around them."""
    text = text.encode() if isinstance(text, str) else text or b""
    return [word for word in (w.strip(_MARKS) for w in text.lower().split()) if word]


def _shingles(words: list[bytes]) -> set[tuple]:
    size = min(SHINGLE, len(words))
    return set(zip(*(words[i:] for i in range(size)))) if size else set()


class ItemIndex:
    """Postings of its items, with the highest contribution of each word to each block of items.

    Where these are only some of all items, ``among`` tells what the scores need to know of all: their number, their mean
    length, and how many of them have each word.
    """

    def __init__(self, items: list[tuple[int, str | None, str | None]], among: tuple[int, float, dict[bytes, int]] | None = None):
        split = [(key, _words(question), _words(answer)) for key, question, answer in items]
        split = [item for item in split if item[1] or item[2]]
        # items of like length share a block, which keeps the bounds tight
        split.sort(key=lambda item: (len(item[1]) + len(item[2]), item[0]))
        self.keys = [key for key, _, _ in split]
        self.parts = [(_shingles(question), _shingles(answer)) for _, question, answer in split]
        texts = [Counter(question + answer) for _, question, answer in split]
        lengths = np.array([sum(text.values()) for text in texts])
        self.passage = 2 * max(SHORT_ITEM, int(lengths.max(initial=0)))
        self.block_of = np.arange(len(split)) * BLOCKS // max(1, len(split))
        count, mean, frequency = among or (len(texts), lengths.mean() if texts else 0, Counter(word for text in texts for word in text))
        postings: dict[bytes, dict[int, float]] = defaultdict(dict)
        for at, text in enumerate(texts):
            scores = {}
            for word, times in text.items():
                rarity = np.log(1 + (count - frequency[word] + 0.5) / (frequency[word] + 0.5))
                scores[word] = rarity * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[at] / mean))
            own = sum(scores.values())
            for word, score in scores.items():
                postings[word][at] = score / own
        self.rows = {word: at for at, word in enumerate(postings)}
        self.postings = [(list(found), list(found.values())) for found in postings.values()]
        self.bounds = np.zeros((len(postings), BLOCKS), np.float32)
        for row, found in enumerate(self.postings):
            np.maximum.at(self.bounds[row], self.block_of[found[0]], np.array(found[1], np.float32))
        self.highest = self.bounds.max(axis=1, initial=0).tolist()
        self.table: WordTable | None = None

    def _row(self, word: bytes) -> int:
        return self.rows.get(word.lower().strip(_MARKS), -1)

    def search(self, rows: np.ndarray, least: float) -> dict[int, float]:
        """Items that score at least ``least`` for a passage, given the rows of its words (block-max WAND).

        Cursors walk the postings in item order. The pivot is the first item at which the highest contributions of the
        words up to it reach the threshold; its block's own bounds then decide whether it is scored or skipped.
        """
        least -= 1e-6
        cursors = [[self.postings[row][0][0], 0, row] for row in np.unique(rows).tolist()]
        found = {}
        while cursors:
            cursors.sort()
            reach, pivot = 0.0, None
            for item, _, row in cursors:
                reach += self.highest[row]
                if reach >= least:
                    pivot = item
                    break
            if pivot is None:
                break
            upto = [cursor for cursor in cursors if cursor[0] <= pivot]
            block = self.block_of[pivot]
            if sum(self.bounds[row, block] for _, _, row in upto) < least - 1e-4:
                later = cursors[len(upto)][0] if len(upto) < len(cursors) else len(self.keys)
                target = min(later, int(np.searchsorted(self.block_of, block, "right")))
            elif cursors[0][0] == pivot:
                score = sum(self.postings[row][1][place] for _, place, row in upto)
                if score >= least:
                    found[pivot] = score
                target = pivot + 1
            else:
                target = pivot
            for cursor in upto:
                items = self.postings[cursor[2]][0]
                cursor[1] = bisect_left(items, target, cursor[1])
                cursor[0] = items[cursor[1]] if cursor[1] < len(items) else None
            cursors = [cursor for cursor in cursors if cursor[0] is not None]
        return found

    def leaks(self, text: bytes) -> list[tuple[int, float, float, float]]:
        """Items found in a whole text: key, best score, and the overlap of question and answer there."""
        if self.table is None:
            self.table = WordTable(self._row)
        words = text.split()
        rows = np.fromiter(map(self.table.__getitem__, words), np.int32, len(words))
        places = np.flatnonzero(rows >= 0)
        if not len(places):
            return []
        step = self.passage // 2
        rows = rows[places]
        # each word counts once in a piece
        pieces, distinct = np.divmod(np.unique(places // step * len(self.rows) + rows), len(self.rows))
        pieces, starts = np.unique(pieces, return_index=True)
        sums = np.zeros((int(pieces[-1]) + 2, BLOCKS), np.float32)
        sums[pieces] = np.add.reduceat(self.bounds[distinct], starts)
        found: dict[int, tuple[float, float, float]] = {}
        # a passage is two pieces on end, so that each item lies whole in one
        for piece in np.flatnonzero(((sums[:-1] + sums[1:]) >= LEAST_SCORE - 1e-3).any(axis=1)):
            inside = rows[(places >= piece * step) & (places < (piece + 2) * step)]
            hits = self.search(inside, LEAST_SCORE)
            if hits:
                passage = _shingles_of_all(_words(b" ".join(words[piece * step : (piece + 2) * step])))
                for at, score in hits.items():
                    overlaps = [len(part & passage) / len(part) if part else 1.0 for part in self.parts[at]]
                    if min(overlaps) >= LEAST_OVERLAP:
                        found[at] = max(found.get(at, (0.0,)), (score, *overlaps))
        return sorted((self.keys[at], *values) for at, values in found.items())


def _shingles_of_all(words: list[bytes]) -> set[tuple]:
    """Shingles of every size that an item's part can have."""
    return {s for size in range(1, SHINGLE + 1) for s in zip(*(words[i:] for i in range(size)))}


@F.arrow_udf(ArrayType(BinaryType()))
def _item_words(question: pa.Array, answer: pa.Array) -> pa.Array:
    both = zip(texts_of(question), texts_of(answer))
    return pa.array([_words(first) + _words(second) for first, second in both], pa.list_(pa.binary()))


def item_searches(spark: SparkSession, items: DataFrame, text: str = "text") -> list[Column]:
    """One column for each index of test items, with those it finds in each whole text: see ``leaked_items``.

    How the items are dealt over indexes changes no score.
    """
    kept = items.select(F.col("item_id").cast("long"), "question", "answer").where("item_id is not null").distinct()
    words = _item_words(F.col("question").cast("binary"), F.col("answer").cast("binary"))
    kept = kept.withColumn("words", words).withColumn("length", F.size("words")).where("length > 0")
    kept = kept.withColumn("size", F.ceil(F.log(4.0, F.greatest(F.col("length") / SHORT_ITEM, F.lit(1.0)))))
    sizes = kept.groupBy("size").agg(F.count("*").alias("items"), F.sum("length").alias("words")).orderBy("size").collect()
    parts = [(row.size, group, -(-row["items"] // ITEMS_PER_INDEX)) for row in sizes for group in range(-(-row["items"] // ITEMS_PER_INDEX))]
    count = sum(row["items"] for row in sizes)
    having = kept.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    found = []
    for size, group, groups in parts:
        part = kept.where((F.col("size") == size) & (F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group))
        among = None
        if len(parts) > 1:
            own = part.select(F.explode("words").alias("word")).distinct()
            among = count, sum(row["words"] for row in sizes) / count, {bytes(word): n for word, n in having.join(own, "word").collect()}
        index = ItemIndex([tuple(row) for row in part.select("item_id", "question", "answer").collect()], among)
        found.append(_search_udf(spark.sparkContext.broadcast(index), _FOUND)(F.col(text).cast("binary")))
    return found


def leaked_items(spark: SparkSession, items: DataFrame, text: str = "text") -> Column:
    """Column with the test items found in each whole text, an array of item_id, score, question and answer.

    ``items`` has item_id, question and answer; a part that is null or empty counts as found, and items without any word
    or without an id are left out. A null text holds nothing. Each task holds all indexes; where they are many,
    ``item_searches`` gives one at a time.
    """
    return F.concat(F.array().cast(_FOUND), *item_searches(spark, items, text))


def _search_udf(shared, kind: str):
    @F.arrow_udf(kind)
    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = [("item_id", pa.int64()), *((name, pa.float64()) for name in ("score", "question", "answer"))]
        for texts in columns:
            found = [[dict(zip(dict(fields), leak)) for leak in shared.value.leaks(text)] for text in texts_of(texts)]
            yield pa.array(found, pa.list_(pa.struct(fields)))

    return search


def whole_items(benchmark: DataFrame) -> DataFrame:
    """Items that are one text, without an answer of their own: the overlap is taken over the whole text."""
    return benchmark.select("item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document: doc_id, item_id, score and the overlap of question and answer.

    The items are one text each, so ``question`` is the overlap of the whole item and ``answer`` is 1.
    """
    items = whole_items(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    # a pass for each index, so that a task holds only one
    passes = [docs.select("doc_id", F.inline(search)) for search in item_searches(spark, items)]
    return reduce(DataFrame.unionAll, passes or [docs.select("doc_id", F.inline(F.array().cast(_FOUND)))])
