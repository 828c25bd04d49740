"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the mixture's bytes over its share of
the input's.  A document appears Poisson(rate) times, so rates above one repeat documents and
rates below one thin them out, without a second pass to hit the weights.  The count comes from
inverting the distribution at a number hashed from the document and a seed.

Null is a source like any other, and null texts have a size of one byte.  Sources without a
weight are left out, weights of sources without documents have no effect, and rows equal in
key and text are repeated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginalia.session import materialize


def _uniform(seed: int, *columns) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def repetition_rates(documents: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """``source``, its ``rate`` and ``steps``: the Poisson probabilities of at most 0, 1, 2, ... copies."""
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    have = documents.groupBy("source").agg(F.sum(size).alias("bytes"))
    if weights is None:
        weighted = have.withColumn("weight", F.lit(1.0))
    else:
        wanted = weights.select(F.col("source").alias("wanted"), "weight").where("weight > 0")
        weighted = have.join(wanted, F.col("source").eqNullSafe(F.col("wanted"))).drop("wanted")
    whole = weighted.agg(F.sum("weight").alias("all_weights")).crossJoin(have.agg(F.sum("bytes").alias("all_bytes")))
    rates = weighted.crossJoin(whole).select(
        "source", (F.col("weight") / F.col("all_weights") * F.col("all_bytes") / F.col("bytes")).alias("rate"))
    # Logarithms keep large rates from underflowing; the tail left out is below 1e-16.
    order = Window.partitionBy("source").orderBy("i")
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 20).cast("int")
    factorial = F.sum(F.log(F.greatest("i", F.lit(1)))).over(order)
    return (rates.withColumn("i", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("log_p", F.col("i") * F.log("rate") - F.col("rate") - factorial)
            .withColumn("up_to", F.sum(F.exp("log_p")).over(order))
            .groupBy("source", "rate").agg(F.array_sort(F.collect_list("up_to")).alias("steps")))


def mix_sources(documents: DataFrame, weights: DataFrame | None = None, seed: int = 0,
                key: str = "doc_id", copy: str | None = None) -> DataFrame:
    """``documents`` repeated towards ``weights`` (``source``, ``weight``; equal shares if not given) and
    shuffled.  ``copy`` names a column that numbers the copies of a document from 1, in place of
    one that has that name."""
    # Written out, so that its small size is known and the documents need no shuffle to meet it.
    rates = materialize(repetition_rates(documents, weights), "repetition-rates").select(
        F.col("source").alias("of"), "steps")
    rows = documents.select(F.struct("*").alias("row"), _uniform(seed, key, "text").alias("draw"), "source")
    copies = F.size(F.filter("steps", lambda p: p <= F.col("draw")))
    drawn = (rows.join(rates, F.col("source").eqNullSafe(F.col("of")))
             .select("row", copies.alias("copies")).where("copies > 0")
             .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("number")))
    place = F.xxhash64(F.lit(seed + 1), F.col(f"row.{key}"), "row.text", "number")
    mixed = drawn.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return mixed.select(*(f"row.`{c}`" for c in documents.columns if c != copy), *([F.col("number").alias(copy)] if copy else []))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents, repeated so that every source has an equal share of the text."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"), copy="copy")
