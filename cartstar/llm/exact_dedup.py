"""Exact deduplication by content sort.

Documents are range-partitioned on their normalised bytes by sampled
splitters and sorted inside each partition, which puts equal texts next to
each other; neighbours are compared in full and the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartstar.llm.corpus import SPACES, stored, whole_text

#: Characters of a text that the splitters are sampled from. The sample goes
#: through the driver, so its size must not depend on how long texts are.
SPLITTER_CHARS = 64


def equal_text_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal up to runs of white space.

    Takes doc_id and text; other columns are ignored. Returns one row per
    input row: doc_id, keep_id (smallest doc_id of the group), group_size,
    kept (doc_id = keep_id), text_sha256 (lower-case hex of the normalised
    text). A NULL text counts as empty, so all empty texts form one group.
    An empty table gives an empty result.

    A group may hold a large share of the table. The sort order is therefore
    (text, part), where a row's part is drawn from its id: a large group lies
    in many sorted stretches, each reduced to one head row, and only the heads
    meet by their digest.
    """
    parts = max(32, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = (docs.select("doc_id", F.regexp_replace(whole_text(), SPACES, " ").alias("body"))
              .withColumns({"lead": F.substring("body", 1, SPLITTER_CHARS), "mix": F.xxhash64("body"),
                            "part": F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")})
              .repartitionByRange("lead", "mix", "part"))
    # The range partitioning already keeps equal (text, part) together, so the
    # window sorts in place; it finds a stretch by comparing neighbouring texts.
    stretch = Window.partitionBy("lead", "mix", "part", "body")
    rows = stored(placed.select(
        "doc_id", F.unhex(F.sha2("body", 256)).alias("digest"),
        F.row_number().over(stretch.orderBy("doc_id")).alias("place"),
        F.count(F.lit(1)).over(stretch).alias("copies")), "equal-texts")
    groups = (rows.where("place = 1").groupBy("digest")
              .agg(F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")))
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    kept = equal_text_groups(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")
