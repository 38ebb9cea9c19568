"""Toxicity by a chain of linear classifiers.

Each category has a logistic model over the presence of words and parts of
words. The categories are predicted one after the other, and each model also
sees what the chain says about the earlier ones. While learning, those earlier
probabilities come from models that have not seen the document (out of fold), as
they will when the chain meets new text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import WordTable, texts_of

#: Labelled documents that the chain is fitted on, at most; chosen by a hash of their ids.
SAMPLE = 12_000
#: Features per category, and the documents of the sample that must have one.
FEATURES, LEAST_DOCS = 160, 8
FOLDS = 3
PART_LENGTHS = (4, 5, 6)


def features_of(word: bytes) -> list[bytes]:
    """A word in lower case without marks around it, and its parts of a few characters."""
    word = word.decode("utf-8", "replace").lower().strip(".,;:!?\"'()[]*#%$&|")
    parts = {word[i : i + n] for n in PART_LENGTHS for i in range(len(word) - n + 1)}
    return [f"={word}".encode(), *(part.encode() for part in parts)] if word else []


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights, the constant last, of a ridge-penalised logistic model by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        change = np.linalg.solve(curve, slope)
        weights = weights + change
        if np.abs(change).max() < 1e-4:
            break
    return weights


def _chance(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


@dataclass
class ToxicityChain:
    """Feature list and, for each category in order, the weights over features and earlier probabilities."""

    categories: list[str]
    features: dict[bytes, int]
    weights: list[np.ndarray]
    table: WordTable | None = field(default=None, repr=False)

    def vector(self, text: bytes) -> np.ndarray:
        """Which features a whole text has."""
        if self.table is None:
            known = self.features
            self.table = WordTable(
                lambda w: np.array([known[f] for f in features_of(w) if f in known], np.int32).tobytes(), 400_000
            )
        present = np.zeros(len(self.features))
        present[np.frombuffer(b"".join(map(self.table.__getitem__, set(text.split()))), np.int32)] = 1
        return present

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of every category for rows of feature vectors."""
        for weights in self.weights:
            x = np.column_stack([x, _chance(x, weights)])
        return x[:, len(self.features) :]


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: np.ndarray) -> list[np.ndarray]:
    """Weights per category; each sees the out-of-fold probabilities of the earlier ones."""
    weights = []
    for y in labels.T:
        weights.append(fit_logistic(x, y))
        unseen = np.zeros(len(x))
        for fold in np.unique(folds):
            rest = folds != fold
            unseen[~rest] = _chance(x[~rest], fit_logistic(x[rest], y[rest]))
        x = np.column_stack([x, unseen])
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = SAMPLE) -> ToxicityChain:
    """Learn the 0/1 columns ``categories`` of ``labels`` in that order, from ``text`` of ``docs`` with the same id.

    At most ``sample`` labelled documents are used. Rows with a null id, label or text teach nothing; without any
    labelled text every probability is one half.
    """
    complete = labels.select("doc_id", *categories).dropna()
    chosen = complete.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    text = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    rows = text.join(F.broadcast(chosen), "doc_id").checkpoint()  # broadcast: never more than the sample

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = WordTable(features_of, 50_000)
        counts: dict[bytes, np.ndarray] = {}
        for batch in batches:
            marks = np.column_stack([np.ones(len(batch)), *(batch[c].to_numpy(zero_copy_only=False) for c in categories)])
            for text, mark in zip(texts_of(batch["text"]), marks.astype(np.int64)):
                for feature in {f for word in set(text.split()) for f in parts[word]}:
                    if feature in counts:
                        counts[feature] += mark
                    else:
                        counts[feature] = mark.copy()
            if len(counts) > 200_000:
                yield batch_of(counts)
                counts.clear()
        yield batch_of(counts)

    names = ["documents", *(f"with_{i}" for i in range(len(categories)))]

    def batch_of(counts: dict[bytes, np.ndarray]) -> pa.RecordBatch:
        table = np.array(list(counts.values()), np.int64).reshape(-1, len(names))
        return pa.record_batch([pa.array(list(counts), pa.binary()), *map(pa.array, table.T)], ["feature", *names])

    schema = "feature binary, " + ", ".join(f"{name} long" for name in names)
    found = rows.mapInArrow(count, schema).groupBy("feature").agg(*[F.sum(n).alias(n) for n in names])
    found = found.where(F.col("documents") >= LEAST_DOCS).checkpoint()
    sizes = rows.agg(F.count("*"), *[F.coalesce(F.sum(c), F.lit(0)) for c in categories]).first()
    features: dict[bytes, int] = {}
    for at in range(len(categories)):
        share = F.lit(float(sizes[at + 1] / max(1, sizes[0])))
        surprise = (F.col(f"with_{at}") - F.col("documents") * share) / F.sqrt(F.col("documents") * share * (1 - share) + 1)
        for row in found.orderBy(F.abs(surprise).desc(), "feature").limit(FEATURES).collect():
            features.setdefault(bytes(row["feature"]), len(features))
    chain = ToxicityChain(categories, features, [])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [np.packbits(chain.vector(text).astype(bool)).tobytes() for text in texts_of(batch["text"])]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(marks, pa.binary()), *(batch[c].cast(pa.int32()) for c in categories)],
                ["doc_id", "marks", *categories],
            )

    schema = "doc_id long, marks binary, " + ", ".join(f"{c} int" for c in categories)
    table = rows.mapInArrow(vectors, schema).toArrow().sort_by("doc_id")
    bits = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(len(table), -(-len(features) // 8))
    x = np.unpackbits(bits, axis=1, count=len(features)).astype(np.float64) if len(table) else np.zeros((0, len(features)))
    y = np.column_stack([table[c].to_numpy() for c in categories]).astype(np.float64)
    chain.weights = fit_chain(x, y, np.arange(len(x)) % FOLDS)
    chain.table = None
    return chain


def toxicity_of(spark: SparkSession, chain: ToxicityChain, text: str = "text") -> Column:
    """Column of a struct with the probability of each category for the whole text; a null text is an empty one."""
    shared = spark.sparkContext.broadcast(chain)

    @F.arrow_udf(", ".join(f"{c} double" for c in chain.categories))
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            x = np.array([shared.value.vector(text) for text in texts_of(texts)]).reshape(len(texts), len(shared.value.features))
            yield pa.StructArray.from_arrays(list(map(pa.array, shared.value.predict(x).T)), shared.value.categories)

    return predict(F.col(text).cast("binary"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each document is toxic, with the probabilities of good quality and of toxicity."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    chain = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ["quality", "toxic"])
    found = docs.select("doc_id", toxicity_of(spark, chain).alias("chance"))
    return found.select("doc_id", (F.col("chance.toxic") > 0.5).alias("is_toxic"), "chance.toxic", "chance.quality")
