"""Exact search for the nearest vectors by inner product, as tiled matrix products.

Queries and rows are dealt into blocks by a hash of their ids. Every pair of a
query block and a row block is one group of bounded size, multiplied tile by
tile; only the best few of each query survive a tile. The lists that remain per
query are merged in a tree of bounded fan-in.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of one group, and of one matrix product.
QUERIES_PER_BLOCK, ROWS_PER_BLOCK = 16_384, 65_536
QUERIES_PER_TILE, ROWS_PER_TILE = 512, 4_096
#: Top lists merged at once.
FAN_IN = 16


def scaled(vector: str, scale: int):
    """Integer form of a float vector; null where the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order, each once, and their vectors."""
    column = table["vector"].combine_chunks()
    ids = table["vec_id"].to_numpy()
    vectors = column.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    order = np.lexsort((*vectors.T[::-1], ids))
    first = np.concatenate([[True], ids[order][1:] != ids[order][:-1]])
    return ids[order][first], vectors[order][first]


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products as exact integers: through floating point where no sum can leave its exact range."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    if bound < 2**53:
        return (queries.astype(np.float64) @ rows.astype(np.float64).T).astype(np.int64)
    return queries @ rows.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each line and their ids, ties to the smaller id; ids are in ascending order by line."""
    if scores.shape[1] <= k:
        return scores, ids
    edge = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k, None]
    above, level = scores > edge, scores == edge
    level &= np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True)
    keep = np.nonzero(above | level)[1].reshape(-1, k)
    return np.take_along_axis(scores, keep, 1), np.take_along_axis(ids, keep, 1)


def _search_block(k: int):
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            (query_ids, queries), (row_ids, rows) = _matrix(left), _matrix(right)
            for q in range(0, len(queries), QUERIES_PER_TILE):
                own = query_ids[q : q + QUERIES_PER_TILE]
                top = np.empty((len(own), 0), np.int64), np.empty((len(own), 0), np.int64)
                for r in range(0, len(rows), ROWS_PER_TILE):
                    ids = np.broadcast_to(row_ids[r : r + ROWS_PER_TILE], (len(own), len(row_ids[r : r + ROWS_PER_TILE])))
                    # one more than asked for, as a query may meet itself
                    new = _best(_products(queries[q : q + QUERIES_PER_TILE], rows[r : r + ROWS_PER_TILE]), ids, k + 1)
                    top = _best(*(np.concatenate(pair, axis=1) for pair in zip(top, new)), k + 1)
                scores, ids = top
                line, place = np.nonzero(ids != own[:, None])
                found.append((own[line], ids[line, place], scores[line, place]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return search


def top_inner_products(
    queries: DataFrame, rows: DataFrame, k: int, query_block: int = QUERIES_PER_BLOCK, row_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """For each query the ``k`` rows of highest inner product, ties to the smaller id: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and an integer ``vector``; other columns are ignored. Rows with a null id or vector take
    no part, and vectors meet only those of their own length. An id names one vector: of repeated ids the smallest
    vector counts, and no query finds its own id. Scores are exact while they fit a long. Fewer than ``k`` other rows
    give shorter lists; empty tables give none.
    """
    source = [t.select("vec_id", "vector").where("vec_id is not null and vector is not null") for t in (queries, rows)]
    counts = [max(1, -(-t.count() // size)) for t, size in zip(source, (query_block, row_block))]
    sides = []
    for table, own, other, block, each in (
        (source[0], counts[0], counts[1], "query_block", "row_block"),
        (source[1], counts[1], counts[0], "row_block", "query_block"),
    ):
        block_id = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")
        # new names for the columns, as both sides may come from one table
        named = (F.col(name).alias(name) for name in ("vec_id", "vector"))
        dealt = table.select(*named, F.size("vector").alias("length"), block_id.alias(block))
        sides.append(dealt.withColumn(each, F.explode(F.sequence(F.lit(0), F.lit(other - 1)))))
    keys = ["length", "query_block", "row_block"]
    lists = (
        sides[0].groupBy(*keys).cogroup(sides[1].groupBy(*keys))
        .applyInArrow(_with_block(_search_block(k)), "query_id long, vec_id long, score long, list int")
    )
    width = counts[1]
    while True:
        width = -(-width // FAN_IN)
        best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("least"), "vec_id", "score"))), 1, k)
        merged = lists.groupBy("query_id", F.floor(F.col("list") / FAN_IN).cast("int").alias("list")).agg(best.alias("top"))
        if width == 1:
            break
        lists = merged.select("query_id", "list", F.inline("top")).drop("least")
    return merged.select("query_id", F.posexplode("top").alias("at", "found")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", "found.score"
    )


def _with_block(search):
    """Number each list by the row block it comes from."""

    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found = search(left, right)
        return found.append_column("list", pa.array(np.full(len(found), key[2].as_py(), np.int32)))

    return run


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one, components in 1/1024."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    rows = table.select("vec_id", scaled("embedding", 1024).alias("vector"))
    return top_inner_products(rows.where(F.col("vec_id") % 100 == 0), rows, k=10)
