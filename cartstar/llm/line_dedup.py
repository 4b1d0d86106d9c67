"""Removing lines that many documents share, with levelled sorted runs of line hashes.

Documents enter in batches, those with the largest ids first. A batch's line
hashes are anti-joined with the runs so far: lines already known to be common
are left out, as the document that keeps them is known too. The others become a
run of their own, in sorted order, with the number of documents and the largest
document holding each. A level that has ``fanout`` runs is merged into one run of the
next level, so few runs have to be merged with a new batch however many came before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartstar.llm.corpus import SPACE_CHARS, stored, whole_text

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEY = ["hash_a", "hash_b"]


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_hashes(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """doc_id, place (from 0) and a 128-bit hash of every line whose key has ``min_chars`` code points.

    A line's key is the line without white space at its ends and with A-Z in lower case.
    """
    keys = F.transform(_lines(F.translate(whole_text(), CAPITALS, CAPITALS.lower())),
                       lambda line: F.btrim(line, F.lit(SPACE_CHARS)))
    return (docs.select("doc_id", F.posexplode(keys).alias("place", "key"))
            .where(F.length("key") >= min_chars)
            .select("doc_id", "place", F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b")))


def falling_ranges(rows: DataFrame, parts: int) -> list[Column]:
    """Conditions that split rows into about equal ranges of doc_id, the largest ids (and NULL) first."""
    shares = [part / parts for part in range(1, parts)]
    cuts = sorted({int(cut) for cut in rows.approxQuantile("doc_id", shares, 0.01)}, reverse=True)
    doc, ranges, above = F.col("doc_id"), [], None
    for cut in cuts:
        ranges.append(doc.isNull() | (doc >= cut) if above is None else (doc >= cut) & (doc < above))
        above = cut
    return [*ranges, F.lit(True) if above is None else doc < above]


class LineRuns:
    """Sorted runs of line hashes by level, in the session's shared folder.

    A run has one row per line hash: n_docs and last_doc. Runs are immutable;
    merging writes a new one. A line is common once ``min_docs`` documents hold it.
    """

    def __init__(self, min_docs: int = 5, fanout: int = 3):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, hashes: DataFrame) -> None:
        """Add a batch of documents, whose ids are all smaller than those of earlier batches."""
        held = hashes.select(*KEY, "doc_id").distinct()
        lines = held.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        if any(self.levels):
            lines = lines.join(self.common(), KEY, "left_anti")
        self._put(0, lines)

    def _put(self, level: int, rows: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(rows.sortWithinPartitions(*KEY), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            merged, self.levels[level] = self._merged(self.levels[level]), []
            self._put(level + 1, merged)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def common(self) -> DataFrame:
        """Hashes of the common lines over all runs. ``last_doc`` is the largest document holding the line."""
        return self._merged([run for level in self.levels for run in level]).where(F.col("n_docs") >= self.min_docs)


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """Remove lines held by at least ``min_docs`` documents from all but the largest doc_id holding them.

    Takes doc_id and text; a NULL text is one empty line. Returns doc_id,
    kept_text, n_lines (before) and n_dropped, one row per input row. Rows that
    repeat a doc_id count as one document. An empty table gives an empty result.

    The lines' hashes are stored once and enter the runs in ``batches``; then
    every line is joined with the common ones. Texts are shuffled once, to meet
    the places of their dropped lines.
    """
    hashes = stored(line_hashes(docs, min_chars), "line-hashes")
    runs = LineRuns(min_docs)
    for batch in falling_ranges(hashes, batches):
        runs.add(hashes.where(batch))
    dropped = (hashes.join(runs.common(), KEY).where(F.col("doc_id") != F.col("last_doc"))
               .groupBy("doc_id").agg(F.collect_set("place").alias("dropped")))
    lines = F.col("lines")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped")),
                       lambda place: F.get(lines, place))
    return (docs.select("doc_id", whole_text().alias("text")).join(dropped, "doc_id", "left")
            .withColumn("lines", _lines(F.col("text")))
            .select("doc_id",
                    F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("kept_text"),
                    F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))
