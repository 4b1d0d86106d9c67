"""Writers for lookups kept as text files.

The exchange-rate lookup is sometimes exchanged as a UTF-8 CSV with a
header. Spark's CSV writer trims leading and trailing spaces by default,
which would turn ``' din.'`` into ``'din.'`` and merge two currencies, so the
writer here keeps every byte; ``cartstar.sources.readers.read_lookup_csv``
reads it back the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lookup_csv(df: DataFrame, path: str) -> None:
    """Write a small lookup as one CSV folder, whitespace and all."""
    (df.write.mode("errorifexists")
     .option("header", True)
     .option("encoding", "UTF-8")
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))
