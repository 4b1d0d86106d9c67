"""Loading raw tracking records: one JSON text per line, typed or set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartstar.sources.schemas import BEHAVIOR_LOG
from cartstar.sources.store import TableStore

REQUIRED = ["event_id", "time_stamp", "collection"]


def typed_records(lines: DataFrame, schema: T.StructType = BEHAVIOR_LOG) -> DataFrame:
    """Parse the column ``value`` into ``schema``, one row per line.

    ``reason`` is NULL for a record that conforms: complete JSON in which every value fits its column
    and the required ones are there. Any other line keeps its text in ``line``; its columns are NULL.
    """
    # The parser ignores what follows a complete value. So the line is put inside an object that must end well.
    wrapped = F.concat(F.lit('{"record":'), F.col("value"), F.lit(',"end":1}'))
    shape = T.StructType([T.StructField("record", schema), T.StructField("end", T.IntegerType()),
                          T.StructField("corrupt", T.StringType())])
    parsed = lines.select("value", wrapped.alias("wrapped"), F.from_json(
        wrapped, shape, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "corrupt"}).alias("line")).select(
        "value", "wrapped", "line.*")
    missing = F.lit(False)
    for name in REQUIRED:
        missing = missing | F.col(f"record.{name}").isNull()
    unfit = F.col("corrupt").isNotNull()
    incomplete = F.when(unfit, F.try_parse_json("wrapped").isNull()).otherwise(F.col("end").isNull())
    reason = (F.when(incomplete, "not complete JSON")
              .when(unfit, "a value doesn't fit its column")
              .when(missing, "no " + " or no ".join(REQUIRED)))
    judged = parsed.withColumn("reason", reason)
    conforms = F.col("reason").isNull()
    return judged.select(*[F.when(conforms, F.col(f"record.{name}")).alias(name) for name in schema.names],
                         F.when(~conforms, F.col("value")).alias("line"), "reason")


def ingest(lines: DataFrame, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Store all lines in one write; returns the typed event log and the lines set aside.

    Both are parts of one stored table, so together they are always the lines read.
    """
    rows = typed_records(lines)
    stored = store.replace(rows.withColumn("conforms", F.col("reason").isNull()), "ingested", "raw_events",
                           partition_by=["conforms"])
    return stored.where("conforms").select(*BEHAVIOR_LOG.names), stored.where("NOT conforms").select("line", "reason")
