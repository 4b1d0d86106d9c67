"""The corpus operators applied to the whole ``documents`` table of a source folder.

Each function takes (spark, source_dir) and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartstar.llm import (
    byte_bpe,
    exact_dedup,
    license_scan,
    line_dedup,
    lm_scoring,
    mixing,
    near_dedup,
    quality_classifier,
    quality_rules,
    repeated_runs,
    sharding,
    token_files,
    whitening,
)
from cartstar.llm.corpus import documents, scratch_folder, stored, whole_text

SHARDS = 8


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with sources weighing 1, 2, 3 in turn."""
    docs = documents(spark, source_dir)
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents dealt to eight shards of nearly equal bytes, with their place in the shard."""
    text = whole_text()
    rows = stored(documents(spark, source_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        sharding.virtual_slot("doc_id").alias("virtual_slot")), "shard-rows")
    maps = scratch_folder(spark, "slot-maps")
    sharding.publish_map(sharding.edited_map(sharding.slot_loads(rows), SHARDS), maps, version=1)
    return sharding.shard_records(rows, sharding.load_map(spark, maps, version=1)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.judge(documents(spark, source_dir))


def equal_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of equal texts of every document and whether the document stays."""
    return exact_dedup.equal_text_groups(documents(spark, source_dir))


def common_lines_dropped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines dropped from every document because many share them, with a digest of what is left."""
    return line_dedup.drop_common_lines(documents(spark, source_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level BPE ids of every text, decoded again; both as digests."""
    convert = byte_bpe.round_trip(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    found = documents(spark, source_dir).select("doc_id", convert(F.col("text")).alias("tokens")).select("doc_id", "tokens.*")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(byte_bpe.joined_ids(F.col("ids")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document lies in the token files, with a checksum of the ids read back."""
    found = token_files.token_files(documents(spark, source_dir), tokenizer_file("byte_bpe_50k.json"), as_bytes=True)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))


def scored_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the ``labels`` of those not held out."""
    docs = documents(spark, source_dir)
    model = quality_classifier.fit_classifier(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", quality_classifier.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-equal texts of every document and whether the document stays."""
    return near_dedup.near_duplicate_groups(documents(spark, source_dir))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well a network trained on all documents predicts the words of each."""
    return lm_scoring.score_documents(documents(spark, source_dir))


def run_digests(docs: DataFrame) -> DataFrame:
    """How many periodic runs every document has, the longest one, and digests of all runs and of the collapsed text."""
    found = docs.select("doc_id", repeated_runs.scan_runs(F.col("text")).alias("scan")).select(
        "doc_id", "scan.runs", "scan.collapsed", repeated_runs.longest_run(F.col("scan.runs")).alias("longest"))
    lines = F.transform("runs", lambda run: F.concat(
        run["start"].cast("string"), F.lit(","), run["length"].cast("string"), F.lit(","), run["period"].cast("string"),
        F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(F.lit(1000) * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def licensed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that every document names or grants, and where its licence phrases stand."""
    found = license_scan.find_notices(documents(spark, source_dir))
    starts, named, granted = F.col("phrases.start"), F.col("phrases.label"), F.col("notices.label")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(named).alias("base_labels"),
        joined(F.concat(named, granted)).alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.containment", "notices.containment")), F.lit(0.0)).alias("score"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first four whitened components of every complete embedding, one row for each."""
    scaled = F.transform("embedding", lambda entry: F.floor(entry.cast("double") * 256).cast("long"))
    complete = F.forall("embedding", lambda entry: F.coalesce(F.abs(entry) < float("inf"), F.lit(False)))
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet").where(complete).select("vec_id", scaled.alias("x"))
    found = whitening.whiten(vectors)
    return found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained",
        "identity_error")
