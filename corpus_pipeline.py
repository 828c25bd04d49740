"""From raw documents to training pieces: one corpus, five stages.

Each stage takes all that the one before it kept.  Its result is written as Parquet and
read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginalia.llm.mixing import mix_sources
from marginalia.llm.pieces import model_path
from marginalia.llm.private_terms import redact
from marginalia.llm.quality import judge
from marginalia.llm.sampled_pieces import sample_pieces
from marginalia.llm.similar_texts import similar_texts
from marginalia.session import materialize


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules or their perplexity reject."""
    return docs.join(judge(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of similar texts.

    Word n-grams are five words long here, and texts link from a similarity of 0.8.
    """
    groups = similar_texts(docs, percent=80, length=5)
    return docs.join(groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id"), "doc_id", "left_semi")


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and generalise or remove the words that reveal it."""
    return redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that every source has an equal share of the text."""
    return mix_sources(docs)


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two segmentations of each document for training."""
    return sample_pieces(docs, model_path())


STAGES = [("quality rules", quality), ("near duplicates", near_duplicates), ("personal data", personal_data),
          ("source mixture", mixture), ("pieces", pieces)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
