"""Packing documents into shards of near-equal bytes while copies stay together.

Rows with equal texts form a group that must not be split.  Groups enter bins best-fit
decreasing: from the largest on, each goes to the bin with the least room that still takes it.

Only groups that matter for the balance are packed one by one, at most ``GRAIN`` for each
shard.  The others are first gathered by hash into as many bundles.  So the driver packs a
number of items set by the number of shards, whatever the size of the table.

A group larger than an equal share has a shard to itself, and the others are balanced over the
shards that remain.

Null texts count as empty, and a row's size is its text's bytes plus one.  An empty table gives
no rows.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginalia.session import materialize

SHARDS = 8
GRAIN = 512


def best_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """The bin of each item, given from the largest down.  Bins are opened when none has room."""
    room: list[tuple[int, int]] = []  # ordered by room left
    out = []
    for size in sizes:
        at = bisect_left(room, (size, -1))
        left, name = room.pop(at) if at < len(room) else (max(capacity, size), len(room))
        insort(room, (left - size, name))
        out.append(name)
    return out


def pack(sizes: Sequence[int], bins: int) -> list[int]:
    """``best_fit`` at about the least capacity that needs no more than ``bins`` bins.

    Items above an equal share of what is left come first, each in a bin of its own.
    """
    alone, left = 0, sum(sizes)
    while alone < len(sizes) and sizes[alone] * (bins - alone) > left:
        left -= sizes[alone]
        alone += 1
    if alone:
        return [*range(alone), *(alone + b for b in pack(sizes[alone:], bins - alone))]
    low = max([-(-sum(sizes) // bins), *sizes[:1]], default=1)
    high = low + max(sizes, default=1)
    while low < high:
        middle = (low + high) // 2
        if max(best_fit(sizes, middle), default=0) < bins:
            high = middle
        else:
            low = middle + 1
    return best_fit(sizes, high)


def shard(documents: DataFrame, shards: int = SHARDS, key: str = "doc_id") -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (0, 1, ... in each shard) of every row."""
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(key, (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"))
    rows = materialize(rows.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "sizes")
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    least = (groups.agg(F.sum("size")).first()[0] or 0) / (shards * GRAIN)
    # At most shards * GRAIN groups are above that size, and there are as many bundles.
    bundle = F.pmod("group", F.lit(shards * GRAIN))
    items = (groups.select(F.when(F.col("size") > least, F.col("group")).alias("large"), bundle.alias("bundle"), "size")
             .groupBy("large", F.when(F.col("large").isNull(), F.col("bundle")).alias("bundle"))
             .agg(F.sum("size").alias("size")).collect())
    items.sort(key=lambda x: (-x["size"], x["large"] or 0, x["bundle"] or 0))
    placed = [(x["large"], x["bundle"], b) for x, b in zip(items, pack([x["size"] for x in items], shards), strict=True)]
    places = spark.createDataFrame(placed, "large long, bundle long, shard int")
    large = places.where("large is not null").select(F.col("large").alias("group"), F.col("shard").alias("own"))
    bundles = places.where("large is null").select("bundle", "shard")
    located = (rows.join(F.broadcast(large), "group", "left").withColumn("bundle", bundle)
               .join(F.broadcast(bundles), "bundle", "left").withColumn("shard", F.coalesce("own", "shard")))

    # Rows are numbered within each part that was written; parts before it shift the numbers.
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (located.groupBy("part", "shard").agg(F.count("*").alias("n"))
              .select("part", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("part", "shard").orderBy("at"))
    return (located.withColumn("within", within).join(starts, ["part", "shard"])
            .select(key, "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).alias("slot")))


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = SHARDS) -> DataFrame:
    """A place in one of the shards for each document; ``law`` names what is balanced."""
    placed = shard(spark.read.parquet(f"{tables_dir}/documents.parquet"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
