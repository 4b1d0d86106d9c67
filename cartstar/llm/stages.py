"""Steps of the corpus pipeline.

Each takes (spark, docs, source_dir) and returns documents with the columns of
the ``documents`` table, extra ones included; the last one returns token ids.
Ids must be unique and not NULL: rows are told apart by them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartstar.llm import byte_bpe, exact_dedup, mixing, near_dedup, quality_classifier
from cartstar.llm.queries import tokenizer_file


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from the ``labels`` table."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = quality_classifier.fit_classifier(docs, labels)
    whole = docs.select("text", "n_chars", F.struct("*").alias("document"))  # extra columns may have any name
    return quality_classifier.score_quality(whole, model).where("predicted = 1").select("document.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the smallest doc_id of equal texts."""
    return exact_dedup.drop_equal_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the smallest doc_id of every group of linked texts."""
    kept = near_dedup.near_duplicate_groups(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights; a copy is a row."""
    copies = (mixing.mix_sources(docs, mixing.cyclic_weights(docs)).where("copies > 0")
              .groupBy("doc_id").agg(F.max("copies").alias("copies")))
    return (docs.select("doc_id", F.struct("*").alias("document")).join(copies, "doc_id")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*"))


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Byte-level BPE ids of every text."""
    encode = byte_bpe.encoder(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", "source", encode(F.col("text")).alias("ids")).withColumn(
        "n_tokens", F.size("ids").cast("long"))
