"""Intermediate tables of the text operators, and joins that leave out rows early."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of the filter in ``likely_in``: 8 MB, whatever the number of keys.
FILTER_BITS = 1 << 26
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def without_leftovers(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside delete their shuffle files when they end, not when the driver next collects garbage.

    A query whose result is stored does not need them again.
    """
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)


def stored(rows: DataFrame, folder: str) -> DataFrame:
    """The rows as a table in the shared folder: cuts the lineage, and joins are planned by the table's real size."""
    path = f"{folder}/{uuid.uuid4().hex}"
    with without_leftovers(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def likely_in(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows whose long ``key`` is in the only column of ``keys``, and a few others: for use before a join shuffles them.

    The keys set bits in a bitmap of fixed size, which every task gets. Beyond some ten million keys it lets more and more
    other rows through, up to all of them; the join that follows gives the same result in any case.
    """
    def bit(name: str):
        return F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(FILTER_BITS)) + 1

    own = bit(keys.columns[0])
    bitmaps = keys.groupBy(F.bitmap_bucket_number(own).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(own)).alias("_bits"))
    place = F.bitmap_bit_position(bit(key)).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    met = F.expr("shiftright(_byte, _bit) % 2 = 1")
    marked = rows.withColumn("_bucket", F.bitmap_bucket_number(bit(key))).join(F.broadcast(bitmaps), "_bucket")
    return marked.withColumns({"_byte": byte, "_bit": place % 8}).where(met).select(*rows.columns)
