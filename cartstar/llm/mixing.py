"""Mixing sources to target weights by Pareto order sampling.

Every document is wanted a certain, usually broken, number of times. The
whole copies are certain; the broken part is an inclusion probability p, and
documents are taken in the order of (u / (1 - u)) / (p / (1 - p)) with u
uniform, until the source's target is met. This gives samples of fixed size
whose inclusion probabilities are unequal and close to the wanted ones.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartstar.llm.corpus import WORDS, stored, whole_text

#: Pareto ranks are counted in this many bins to find where a source's target is met.
RANK_BINS = 1 << 16
#: At least so many later documents are tried for what is then left of the target.
FILLERS = 1000


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size in words; a NULL text has none."""
    return docs.select("doc_id", "source", F.regexp_count(whole_text(), F.lit(WORDS)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Share all words out among the sources by weight.

    ``weights`` has source and weight. A source is given at most
    ``max_repeats`` times its own size; what it can't use is shared out among
    the others by weight until none is above. Returns source, source_size,
    target and mean_favour, one row per source.

    Sources are filled in the order of the level at which they are full, so
    one pass over the list finds the common level of all that are not.
    """
    favour = F.col("size") * F.col("favour")
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(favour).alias("favoured"))
    table = (sums.join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
             .withColumn("most", F.col("source_size") * max_repeats)
             .withColumn("full_at", F.col("most") / F.col("weight")))
    everything = Window.partitionBy()
    fuller = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(fuller), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0))))
    table = table.withColumn("level", level).withColumn("full", F.col("full_at") <= F.col("level"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return table.select(
        "source", "source_size",
        F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * common).cast("double").alias("target"),
        F.coalesce(F.try_divide("favoured", "source_size"), F.lit(0.0)).alias("mean_favour"))


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Take documents in rank order while they fit what is left; at the end one more if that comes nearer."""
    rows = rows.sort_values(["rank", "doc_id"], kind="stable").reset_index(drop=True)
    left, extra = (float(rows["left"].iloc[0]) if len(rows) else 0.0), [0] * len(rows)
    for i, size in enumerate(rows["size"]):
        if size <= left:
            extra[i], left = 1, left - size
    rest = [(size, i) for i, size in enumerate(rows["size"]) if not extra[i]]
    if rest and min(rest)[0] < 2 * left:
        extra[min(rest)[1]] = 1
    return rows.assign(copies=rows["copies"] + extra)


def mix_sources(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, tilt: float = 0.5,
                seed: int = 20) -> DataFrame:
    """How often the mix takes each document.

    Takes doc_id (without NULLs), text and source; other columns are ignored. Returns doc_id,
    source, size, source_size, target, copies (0 to ``max_repeats``) and taken
    (copies times size). The words taken of a source come within about one
    short document of its target. The same input and seed give the same mix.

    Inside a source, longer documents are wanted more often: ``tilt`` between
    0 (all alike) and 1 says how much. The average stays at the target.
    Documents without words are taken as often as their source is wanted
    whole. A NULL source is a source of its own. An empty table gives an
    empty result.

    Only per-source sums over rank bins are brought together; rows of one
    source, however many, are never in one task, except those that are tried
    for the gap left where the target is met. Each has a word at least, so they
    are no more than one rank bin or one long document has words.
    """
    size = F.col("size").cast("double")
    sizes = stored(document_sizes(docs).withColumn("favour", size / (size + 500)), "sizes")
    targets = source_targets(sizes, weights, max_repeats)
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    wanted = F.col("ratio") + F.lit(tilt) * F.least("ratio", max_repeats - F.col("ratio")) * (
        F.col("favour") - F.col("mean_favour"))
    u = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    p = F.col("p")
    named = targets.withColumnRenamed("source", "named").withColumn("ratio", F.least(ratio, F.lit(float(max_repeats))))
    ranked = stored(
        sizes.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named")
        .withColumn("wanted", F.greatest(F.lit(0.0), wanted))
        .withColumn("copies", F.floor("wanted").cast("int")).withColumn("p", F.col("wanted") - F.col("copies"))
        .withColumn("odds", F.try_divide(u / (1 - u), p / (1 - p)))
        .withColumn("rank", F.when((p > 0) & (F.col("size") > 0), F.col("odds") / (1 + F.col("odds"))))
        .withColumn("bin", F.least(F.floor(F.col("rank") * RANK_BINS), F.lit(RANK_BINS - 1)).cast("int"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", "rank", "bin"), "ranks")
    bins = ranked.groupBy("source", "bin").agg(
        F.max("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("certain"),
        F.sum("size").alias("words"))
    whole, upto = Window.partitionBy("source"), Window.partitionBy("source").orderBy("bin")
    drawn = F.col("bin").isNotNull()
    bins = (bins.withColumn("open", F.col("target") - F.sum("certain").over(whole)).where(drawn)
            .withColumn("reached", F.sum("words").over(upto))
            .withColumn("inside", F.col("reached") <= F.col("open")))
    met = F.max(F.when(F.col("inside"), F.col("reached"))).over(whole)
    cuts = (bins.withColumn("left", F.col("open") - F.coalesce(met, F.lit(0))).groupBy("source").agg(
        F.max("left").alias("left"), F.max(F.when(F.col("inside"), F.col("bin"))).alias("last_inside"))
        .withColumnRenamed("source", "named"))
    cut = ranked.join(cuts, F.col("source").eqNullSafe(F.col("named")), "left").drop("named").withColumn(
        "inside", F.col("bin") <= F.coalesce("last_inside", F.lit(-1)))
    # Later documents no longer than what is left are tried in rank order, until they hold more than that.
    fitting = cut.where("NOT inside AND size <= left").groupBy("source", "bin").agg(
        F.max("left").alias("left"), F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
    before = upto.rowsBetween(Window.unboundedPreceding, -1)
    fillers = (fitting.withColumn("words_before", F.coalesce(F.sum("words").over(before), F.lit(0)))
               .withColumn("rows_before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
               .where((F.col("words_before") < F.col("left")) | (F.col("rows_before") < FILLERS))
               .groupBy("source").agg(F.max("bin").alias("last_filler")).withColumnRenamed("source", "named"))
    cut = cut.join(fillers, F.col("source").eqNullSafe(F.col("named")), "left").drop("named").withColumn(
        "step", F.when(F.col("inside"), "inside").when(F.expr("size <= left AND bin <= last_filler"), "filler").otherwise("outside"))
    columns = ["doc_id", "source", "size", "source_size", "target", "copies"]
    settled = cut.where("step != 'filler'").withColumn(
        "copies", F.col("copies") + (F.col("step") == "inside").cast("int")).select(columns)
    fillers = cut.where("step = 'filler'").select(*columns, "rank", "left")
    filled = fillers.groupBy("source").applyInPandas(_fill, fillers.schema).select(columns)
    return settled.unionByName(filled).withColumn("taken", F.col("copies") * F.col("size"))


def cyclic_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for the sources in code point order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().select("source", (F.pmod(place - 1, F.lit(cycle)) + 1).alias("weight"))
