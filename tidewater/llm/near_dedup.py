"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

One hash function orders all shingles, and each text keeps its ``SKETCH`` lowest
(a bottom-k sketch). Inverted lists of the kept values show which texts share
them. Similar texts share most: at the given similarity, fewer than ``_fewest``
common values are less likely than one in ten million. A text therefore needs
that many values that others keep too, and it need only be looked up under its
rarest ones, which leaves out the values of passages that many texts quote.

What the lists connect are families. Inside a family the union sketch of two texts
estimates their similarity, and every link is then confirmed on the full shingle
sets, from one text to all those not yet reached, so a family of n copies gives
n - 1 links and never all pairs. Families too large for one task are cut into blocks
that share a few pivots; what these leave apart is then compared with every block.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import likely_in, stored
from tidewater.llm.words import lists_of, shingle_hashes, texts_of, word_hashes
from tidewater.session import run_folder

SKETCH = 64
#: Texts compared in one task, and those of a larger family that all its blocks see.
BLOCK, PIVOTS = 1_000, 16


def _fewest(percent: int) -> int:
    """Values that two full sketches of texts this similar share, but for a chance below 1e-7."""
    p, chance = percent / 100, 0.0
    for shared in range(SKETCH + 1):
        chance += comb(SKETCH, shared) * p**shared * (1 - p) ** (SKETCH - shared)
        if chance > 1e-7:
            return shared
    return SKETCH


def shingles_of(text: bytes, size: int) -> np.ndarray:
    """Hashes of a text's distinct word shingles, ASCII letters in lower case, in ascending order."""
    return shingle_hashes(word_hashes(text.lower().split()), size)


def components(links: DataFrame, folder: str) -> DataFrame:
    """Connected components of an undirected graph of long ids ``a`` and ``b``: node, component (its smallest node).

    Labels spread to neighbours and then jump to their own label's label, so long chains close in few rounds.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), folder)
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")), folder)
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b")
        near = near.groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        spread = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        above = labels.select(F.col("node").alias("next"), F.col("component").alias("jump"))
        new = spread.join(above, "next").select("node", F.col("jump").alias("component"), F.col("component").alias("old"))
        new = stored(new, folder)
        labels = new.select("node", "component")
        if new.where("component != old").isEmpty():
            return labels


def _alike(own: np.ndarray, others: np.ndarray, percent: int, fewest: int) -> np.ndarray:
    """Which of the other sketches may belong to similar texts, by their union sketch with ``own``.

    The union's lowest values are a sketch of both texts together, and the share of them that both have estimates the
    similarity. A union with fewer values than a sketch is complete, and the estimate exact. Missing values are -1.
    """
    place = np.searchsorted(own, others)
    shared = own[np.minimum(place, len(own) - 1)] == others
    rank = place + np.arange(others.shape[1]) - (np.cumsum(shared, axis=1) - shared)
    inside = (shared & (rank < SKETCH)).sum(axis=1)
    width = len(own) + (others >= 0).sum(axis=1) - shared.sum(axis=1)
    return np.where(width < SKETCH, 100 * inside >= percent * width, inside >= fewest)


def _links(size: int, percent: int, fewest: int):
    """Links from the smallest id of each group to the others, for what is connected among the texts of one task."""

    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        nodes = table["node"].to_numpy()
        sets = [shingles_of(text, size) for text in texts_of(table["text"])]
        sizes = np.array([len(s) for s in sets])
        _, ids = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        kept = np.minimum(sizes, SKETCH)
        sketch = np.concatenate([ids[a : a + k] for a, k in zip(starts, kept)])
        sketch_starts = np.concatenate([[0], np.cumsum(kept)[:-1]])
        least = np.where(sizes < SKETCH, np.minimum(-(-percent * sizes // 100), fewest), fewest)
        lines = np.full((len(sets), SKETCH), -1)
        lines[np.arange(SKETCH) < kept[:, None]] = sketch
        mark = np.zeros(ids.max() + 1, bool)
        left = np.ones(len(sets), bool)
        found = []
        for first in range(len(sets)):
            reached = [first] if left[first] else []
            left[first] = False
            while reached and left.any():
                at = reached.pop()
                own = ids[starts[at] : starts[at + 1]]
                mark[own[: kept[at]]] = True
                close = np.flatnonzero(left & (np.add.reduceat(mark[sketch], sketch_starts, dtype=np.int64) >= np.minimum(least, least[at])))
                mark[own] = True
                for other in close[_alike(lines[at, : kept[at]], lines[close], percent, fewest)]:
                    common = int(mark[ids[starts[other] : starts[other + 1]]].sum())
                    if 100 * common >= percent * (sizes[at] + sizes[other] - common):
                        left[other] = False
                        reached.append(int(other))
                        found.append((nodes[first], nodes[other]))
                mark[own] = False
        a, b = zip(*found) if found else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return find


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have at least ``percent`` similarity: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest id reachable over links and ``kept`` marks the document that has it. A text with
    fewer than ``shingle`` words is one shingle; a null or blank text has none and stays alone, as does a row with a null
    id. Rows that share an id count as one document. Other columns are ignored.
    """
    fewest = _fewest(percent)
    folder = run_folder(docs.sparkSession, "near-duplicates")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles_of(text, shingle) for text in texts_of(batch["text"])]
            marks = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            columns = [
                batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(marks, pa.binary()),
                lists_of([s[:SKETCH].view(np.int64) for s in sets], pa.int64()),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "mark", "sketch"])

    sketches = stored(source.mapInArrow(sketch, "doc_id long, n_shingles long, mark binary, sketch array<long>"), folder)
    classes = (
        sketches.where("mark is not null and doc_id is not null").groupBy("mark")
        .agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch"))
    )
    classes = stored(classes, folder)
    entries = classes.select("node", F.size("sketch").alias("width"), F.explode("sketch").alias("value"))
    lists = entries.groupBy("value").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = entries.join(lists, "value").groupBy("node").agg(
        F.first("width").alias("width"), F.array_sort(F.collect_list(F.struct("texts", "value"))).alias("shared")
    )
    share = F.ceil(F.col("width") * percent / 100)
    least = F.when(F.col("width") < SKETCH, F.least(share, F.lit(fewest))).otherwise(fewest).cast("int")
    rarest = F.slice("shared", F.lit(1), F.size("shared") - least + 1)
    keys = shared.where(F.size("shared") >= least).select("node", F.explode(rarest).alias("key"))
    keys = stored(keys.select("node", F.col("key.value").alias("value")), folder)
    heads = keys.groupBy("value").agg(F.min("node").alias("head"))
    families = components(keys.join(heads, "value").select(F.col("node").alias("a"), F.col("head").alias("b")), folder)
    counts = families.groupBy(F.col("component").alias("family")).agg(F.count("*").alias("size")).where("size > 1")
    families = families.withColumnRenamed("component", "family").join(counts, "family")
    families = stored(families, folder)

    def confirmed(members: DataFrame) -> DataFrame:
        """Links among the texts that share a family and a part."""
        texts = members.join(likely_in(source.withColumnRenamed("doc_id", "node"), "node", members.select("node")), "node")
        return stored(texts.groupBy("family", "part").applyInArrow(_links(shingle, percent, fewest), "a long, b long"), folder)

    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = families.withColumn("part", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    large = dealt.where(F.col("size") > BLOCK)
    every_part = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("part")
    order = F.xxhash64("node", F.lit(1))
    pivots = large.groupBy("family", "size", F.pmod(order, F.lit(PIVOTS))).agg(F.min_by("node", order).alias("node"))
    members = dealt.select("node", "family", "part")
    links = confirmed(members.union(pivots.select("node", "family", every_part)).distinct())
    found = components(links, folder)
    if not large.isEmpty():
        joined = large.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        main = joined.groupBy("family", "component").count().groupBy("family").agg(F.max_by("component", "count").alias("main"))
        apart = stored(joined.join(main, "family").where("component != main").select("node", "family", "size"), folder)
        groups = max(1, -(-apart.count() // BLOCK))
        group = F.pmod(F.xxhash64("node", F.lit(2)), F.lit(groups)).cast("int")
        crossed = apart.select("node", "family", every_part, group.alias("group"))
        meet = crossed.select("family", "part", "group").distinct()
        both = crossed.union(members.join(meet, ["family", "part"]).select("node", "family", "part", "group")).distinct()
        part = (F.col("part") * groups + F.col("group")).alias("part")
        links = links.union(confirmed(both.select("node", "family", part)))
        found = components(links, folder)

    groups = classes.select("mark", "node").join(found, "node", "left")
    groups = groups.select("mark", F.coalesce("component", "node").alias("component"))
    joined = sketches.select("doc_id", "n_shingles", "mark").join(groups, "mark", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return joined.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=4)
