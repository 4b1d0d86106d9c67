"""What the corpus operators share: the documents table, the definition of a word, stored intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartstar.session import shared_dir

#: White space is the six ASCII characters; a word is a run of anything else.
SPACES = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table of a source folder: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def whole_text(name: str = "text") -> Column:
    """The text column with NULL read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder's path in the shared folder, for one run's own tables."""
    return f"{shared_dir(spark)}/corpus/{label}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table once to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs a re-read and
    not a recomputation. Each call takes a folder of its own; the folders are
    scratch and fall under whatever retention the shared folder has.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
