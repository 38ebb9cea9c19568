"""Log probability of documents under an interpolated bigram model of the corpus.

Word and bigram counts come from all training documents. Documents are dealt into
shards; each shard sends its distinct n-grams with their local counts, as sorted
hashes, to the part of the hash space that adds them up, and gets back what the
other shards have seen. No table of n-grams is ever held in one place.

The bigram estimate is mixed with the word estimate by a weight for each bucket
of context frequency. The weights maximise the likelihood of the training texts
by expectation-maximisation, each text scored with its own counts deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.language import held_out
from tidewater.llm.tables import without_leftovers
from tidewater.llm.words import mix, texts_of, word_hashes

#: Text in one shard; a task holds some twenty times as much. Shards whose counts meet in one part of the hash space.
BYTES_PER_SHARD, SHARDS_PER_PART = 8 << 20, 4
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
#: Contexts by the binary logarithm of their count; ratios of the two estimates by eighths of theirs.
BUCKETS, BINS, MIDDLE = 32, 640, 320
#: A factor is the binary logarithm of the ratio in steps of 1/512, the lowest for none, and the context's bucket.
_FACTOR, STEPS, NONE = np.dtype([("ratio", "<i2"), ("bucket", "u1")]), 512, -32768


def _packed(values: np.ndarray) -> bytes:
    """Integers in the narrowest type that holds them; its width shows in the length."""
    top = int(values.max(initial=0))
    return values.astype(next(t for t in ("<u1", "<u2", "<u4", "<u8") if top <= np.iinfo(t).max)).tobytes()


def _unpacked(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // count}").astype(np.uint64) if count else np.empty(0, np.uint64)


def _squeezed(factors: np.ndarray) -> bytes:
    """Factors of one text, compressed field by field after their number."""
    fields = factors["ratio"].tobytes() + factors["bucket"].tobytes()
    return len(factors).to_bytes(4, "little") + pa.compress(fields, "zstd", asbytes=True)


def _factors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ratios and buckets that ``_squeezed`` was given."""
    count = int.from_bytes(data[:4], "little")
    fields = pa.decompress(data[4:], 3 * count, "zstd", asbytes=True) if count else b""
    steps = np.frombuffer(fields, "<i2", count)
    return np.where(steps == NONE, 0, np.exp2(steps / STEPS)), np.frombuffer(fields, np.uint8, count, 2 * count)


class _Tokens:
    """Words and bigrams of a shard's texts, each text closed by an end token."""

    def __init__(self, texts: list[bytes], train: np.ndarray):
        hashes = [np.append(word_hashes(text.lower().split()), END) for text in texts]
        self.sizes = np.array([len(h) for h in hashes], np.int64)
        words = np.concatenate(hashes)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)[:-1]])
        before = np.concatenate([[START], words[:-1]])
        before[self.starts] = START
        self.train = np.repeat(train, self.sizes)
        self.document = np.repeat(np.arange(len(texts)), self.sizes)
        self.keys, self.ids, self.counts = [], [], []
        # bigrams take 48 bits, as a rare mix-up only blurs an estimate; words take 64 and stay exact
        for keys in (words, mix(before * np.uint64(0x9E3779B97F4A7C15) + words) >> np.uint64(16)):
            distinct, ids = np.unique(keys, return_inverse=True)
            self.keys.append(distinct)
            self.ids.append(ids)
            self.counts.append(np.bincount(ids[self.train], minlength=len(distinct)))
        self.context = np.concatenate([[0], self.ids[0][:-1]])
        self.first = np.zeros(len(words), bool)
        self.first[self.starts] = True

    def parts(self, order: int, parts: int) -> np.ndarray:
        """Where each part of the hash space begins among the keys of an order."""
        width = (1 << (64, 48)[order]) // parts + 1
        return np.searchsorted(self.keys[order], np.array([p * width for p in range(parts)] + [(1 << 64) - 1], np.uint64))

    def own(self, ids: np.ndarray) -> np.ndarray:
        """How often each token's entry occurs in the token's own document."""
        pairs = self.document * (int(ids.max(initial=0)) + 1) + ids
        _, inverse, times = np.unique(pairs, return_inverse=True, return_counts=True)
        return times[inverse]


def _send(parts: int):
    def send(table: pa.Table) -> pa.Table:
        tokens = _Tokens(texts_of(table["text"]), table["train"].to_numpy())
        rows = []
        for order in (0, 1):
            edges = tokens.parts(order, parts)
            for part, (a, b) in enumerate(zip(edges, [*edges[1:-1], len(tokens.keys[order])])):
                if b > a:
                    keys = tokens.keys[order][a:b]
                    gaps = np.diff(keys, prepend=np.uint64(0))
                    first = int(gaps[0])
                    gaps[0] = 0
                    rows.append((table["shard"][0].as_py(), order, part, int(b - a), first.to_bytes(8, "little"),
                                 _packed(gaps), _packed(tokens.counts[order][a:b])))
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        names = ["shard", "gram", "part", "size", "first", "gaps", "counts"]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return send


def _add(table: pa.Table) -> pa.Table:
    """Per shard, the counts that other shards have of its n-grams, where there are any."""
    rows = table.select(["shard", "gram", "part", "size", "first", "gaps", "counts"]).to_pylist()
    keys = []
    for row in rows:
        gaps = _unpacked(row["gaps"], row["size"])
        gaps[0] = int.from_bytes(row["first"], "little")
        keys.append(np.cumsum(gaps, dtype=np.uint64))
    counts = [_unpacked(row["counts"], row["size"]).astype(np.int64) for row in rows]
    _, ids = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(ids, weights=np.concatenate(counts)).astype(np.int64)
    out, at = [], 0
    for row, local in zip(rows, counts):
        others = total[ids[at : at + len(local)]] - local
        at += len(local)
        places = np.flatnonzero(others)
        out.append((row["shard"], row["gram"], row["part"], len(places), _packed(np.diff(places, prepend=0)), _packed(others[places])))
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["shard", "gram", "part", "size", "places", "others"])


def _score(parts: int, total: int, distinct: int, documents: int):
    space = total + 0.5 * (distinct + 1)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        train = left["train"].to_numpy()
        tokens = _Tokens(texts_of(left["text"]), train)
        edges = [tokens.parts(order, parts) for order in (0, 1)]
        for row in right.select(["gram", "part", "size", "places", "others"]).to_pylist():
            if row["size"]:
                places = np.cumsum(_unpacked(row["places"], row["size"])).astype(np.int64) + edges[row["gram"]][row["part"]]
                tokens.counts[row["gram"]][places] += _unpacked(row["others"], row["size"]).astype(np.int64)
        word, pair = (tokens.counts[order][tokens.ids[order]] for order in (0, 1))
        context = np.where(tokens.first, documents, tokens.counts[0][tokens.context])
        by_word = (word + 0.5) / space
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.where(context > 0, pair / context, 0) / by_word
        bucket = np.where(context > 0, np.frexp(context)[1], 0).astype(np.uint8)

        def sums(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, tokens.starts)

        factors = np.empty(len(word), _FACTOR)
        with np.errstate(divide="ignore"):
            factors["ratio"] = np.where(ratio > 0, np.clip(np.rint(STEPS * np.log2(ratio)), NONE + 1, -NONE - 1), NONE)
        factors["bucket"] = bucket
        use = bucket > 0
        ends = np.cumsum(sums(use.astype(np.int64)))
        factors = factors[use]
        packed = [_squeezed(factors[a:b]) for a, b in zip(np.concatenate([[0], ends[:-1]]), ends)]

        # the same with each training text's own counts taken away
        size = np.repeat(tokens.sizes, tokens.sizes)
        own_context = np.where(tokens.first, 1, 0)
        own_words = tokens.own(tokens.ids[0])
        own_context[~tokens.first] = own_words[np.flatnonzero(~tokens.first) - 1]
        rest = (context - own_context)[tokens.train]
        others = (pair - tokens.own(tokens.ids[1]))[tokens.train]
        apart = ((word - own_words + 0.5) / (space - size))[tokens.train]
        seen = rest > 0
        odds = others[seen] / rest[seen] / apart[seen]
        with np.errstate(divide="ignore"):
            bins = np.where(odds > 0, np.clip(np.rint(8 * np.log2(odds)) + MIDDLE, 1, BINS - 1), 0).astype(np.int64)
        cells = np.bincount(np.frexp(rest[seen])[1] * BINS + bins, minlength=1)
        filled = np.flatnonzero(cells)

        n, m = len(left), len(filled)
        def column(values, kind, first=True):
            nulls = pa.nulls(m if first else n, kind)
            return pa.chunked_array([pa.array(values, kind), nulls] if first else [nulls, pa.array(values, kind)])

        columns = {
            "doc_id": pa.chunked_array([*left["doc_id"].chunks, pa.nulls(m, pa.int64())], pa.int64()),
            "held_out": column(left["held_out"].to_pylist(), pa.bool_()),
            "n_tokens": column(tokens.sizes, pa.int64()),
            "n_known": column(sums((word > 0).astype(np.int64)), pa.int64()),
            "base_score": column(sums(np.log10(by_word)), pa.float64()),
            "factors": column(packed, pa.binary()),
            "cell": column(filled, pa.int64(), False),
            "times": column(cells[filled], pa.int64(), False),
        }
        return pa.table(columns)

    return score


def mixture_weights(cells: dict[int, int], rounds: int = 60) -> np.ndarray:
    """Weight of the bigram estimate for each bucket, by expectation-maximisation over binned ratios."""
    table = np.zeros((BUCKETS, BINS))
    for cell, times in cells.items():
        table[cell // BINS, cell % BINS] += times
    ratio = 2.0 ** ((np.arange(BINS) - MIDDLE) / 8)
    ratio[0] = 0
    weights = np.full(BUCKETS, 0.5)
    for _ in range(rounds):
        share = weights[:, None] * ratio / (weights[:, None] * ratio + 1 - weights[:, None])
        weights = np.clip((table * share).sum(axis=1) / np.maximum(table.sum(axis=1), 1), 1e-6, 1 - 1e-6)
    return weights


def score_documents(docs: DataFrame, test: Column, bytes_per_shard: int = BYTES_PER_SHARD) -> DataFrame:
    """Score every whole text with a model of those for which ``test`` is false.

    Returns doc_id, held_out (``test``), n_tokens, n_known, train_tokens, base_score and score, a row for each row of
    ``docs``. A token is a word with ASCII letters in lower case, or the end of the text, so a null or empty text has
    one. ``base_score`` takes the words alone, ``score`` the mixture; both are base-10 logarithms. Without training
    texts both are those of an unknown word each time.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), test.alias("held_out"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(text.lower().split()) for text in texts_of(batch["text"])]
            held, times = np.unique(np.concatenate(words), return_counts=True)
            yield pa.record_batch([pa.array(held.view(np.int64)), pa.array(times, pa.int64())], ["word", "times"])

    words = source.where("not held_out").select("text").mapInArrow(count, "word long, times long")
    with without_leftovers(docs.sparkSession):
        distinct, inside = words.groupBy("word").agg(F.sum("times").alias("times")).agg(F.count("*"), F.sum("times")).first()
    size, documents = source.agg(F.sum(F.octet_length("text") + 8), F.sum((~F.col("held_out")).cast("long"))).first()
    documents = documents or 0
    total, distinct = (inside or 0) + documents, distinct + min(documents, 1)
    shards = max(1, -(-(size or 0) // bytes_per_shard))
    parts = -(-shards // SHARDS_PER_PART)
    dealt = source.withColumns({
        "text": F.coalesce("text", F.lit(b"")), "train": ~F.col("held_out"),
        "shard": F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"),
    })
    sent = dealt.groupBy("shard").applyInArrow(
        _send(parts), "shard int, gram int, part int, size long, first binary, gaps binary, counts binary"
    )
    added = sent.groupBy("gram", "part").applyInArrow(
        _add, "shard int, gram int, part int, size long, places binary, others binary"
    )
    scored = dealt.groupBy("shard").cogroup(added.groupBy("shard")).applyInArrow(
        _score(parts, total, distinct, documents),
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, factors binary, cell long, times long",
    ).checkpoint()
    cells = scored.where("cell is not null").groupBy("cell").agg(F.sum("times")).collect()
    weights = mixture_weights(dict(map(tuple, cells)))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gains = []
            for data in batch["factors"].to_pylist():
                ratio, bucket = _factors(data)
                weight = weights[bucket]
                gains.append(float(np.log10(weight * ratio + (1 - weight)).sum()))
            score = pa.array(batch["base_score"].to_numpy() + np.array(gains))
            names = ["doc_id", "held_out", "n_tokens", "n_known"]
            columns = [*(batch[name] for name in names), pa.array([total] * len(batch), pa.int64()), batch["base_score"], score]
            yield pa.record_batch(columns, [*names, "train_tokens", "base_score", "score"])

    return scored.where("cell is null").drop("cell", "times").mapInArrow(
        finish,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model of four fifths of them."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), held_out(5))
