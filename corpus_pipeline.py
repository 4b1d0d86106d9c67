"""From raw documents to token ids: filter, deduplicate, mix, tokenise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartstar.llm import stages
from cartstar.llm.corpus import documents, stored

#: Each stage takes (spark, docs, source_dir) and works on all documents that the one before it kept.
STAGES = [
    ("quality", stages.keep_good_quality),
    ("exact_duplicates", stages.drop_exact_duplicates),
    ("near_duplicates", stages.drop_near_duplicates),
    ("source_mix", stages.mix_sources),
    ("token_ids", stages.encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table; each result is stored before the next stage reads it."""
    docs = documents(spark, source_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"pipeline-{name}")
    return docs
