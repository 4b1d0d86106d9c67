"""Near-duplicate detection with circulant MinHash.

Two fixed permutations of one universe make the whole signature: the first
scatters a document's shingles, the second gives every place a value, and
shifting it circularly by k gives coordinate k. A shingle thus contributes a
run of neighbouring values, and the signature is the smallest of those
runs, coordinate by coordinate. Documents that agree in a band are compared on
their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from cartstar.llm.corpus import stored

WIDTH = 5
PERCENT = 75
#: 32 bands of 4 coordinates: a pair at the limit is missed with a chance of 5 in a million.
BANDS, ROWS = 32, 4
UNIVERSE = 1 << 20
_SEED = 11


class _WordHashes(dict):
    """Hashes of words met so far; starts afresh when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


_words = _WordHashes()


def _mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    A-Z count as lower case. A text of fewer than ``width`` words has one
    shingle, all of it; a text without words has none.
    """
    words = (text or "").encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return np.array([], "u8")
    hashes = np.fromiter(map(_words.__getitem__, words), "u8", len(words))
    size = min(width, len(words))
    total = np.full(len(words) - size + 1, size, "u8")
    for k in range(size):
        total = _mixed(total + hashes[k:len(words) - size + 1 + k])
    return np.unique(total)


@cache
def _shifted_values() -> np.ndarray:
    """Row p holds the second permutation's values at p, p + 1, ... around the circle."""
    values = np.random.default_rng(_SEED).permutation(UNIVERSE).astype("i4")
    around = np.concatenate([values, values[:BANDS * ROWS]])
    return np.lib.stride_tricks.sliding_window_view(around, BANDS * ROWS)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The MinHash coordinates of a set of shingles (not empty)."""
    # The first permutation: equal hashes keep equal places, others are scattered.
    places = (_mixed(hashes + np.uint64(_SEED)) % np.uint64(UNIVERSE)).astype("i8")
    values, lowest = _shifted_values(), None
    for at in range(0, len(places), 2048):
        part = values[places[at:at + 2048]].min(axis=0)
        lowest = part if lowest is None else np.minimum(lowest, part)
    return lowest


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band."""
    keys = np.arange(BANDS, dtype="u8")
    for row in coordinates.reshape(BANDS, ROWS).T.astype("u8"):
        keys = _mixed(keys + row)
    return keys


SKETCH = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the shingle set, and the band keys (NULL without shingles)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                hashes = shingles(text.as_py())
                some = len(hashes) > 0
                rows.append((len(hashes), int(hashes.sum(dtype="u8").astype("i8")),
                             int(_mixed(hashes).sum(dtype="u8").astype("i8")),
                             band_keys(signature(hashes)).astype("i8") if some else None))
            counts, set_a, set_b, bands = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast("int64"), pa.array(counts, "int64"), pa.array(set_a, "int64"),
                 pa.array(set_b, "int64"), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sketch, SKETCH)


@lru_cache(maxsize=256)
def _known_shingles(text: str) -> np.ndarray:
    return shingles(text)


@F.arrow_udf(BooleanType())
def linked(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether the full shingle sets of two texts are similar enough."""
    def similar(a: str, b: str) -> bool:
        one, other = _known_shingles(a), _known_shingles(b)
        shared = len(np.intersect1d(one, other, assume_unique=True))
        return shared > 0 and 100 * shared >= PERCENT * (len(one) + len(other) - shared)
    return pa.array([similar(a.as_py(), b.as_py()) for a, b in zip(left, right, strict=True)], pa.bool_())


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, label) for every id in edges(a, b); the label is the smallest id that can be reached.

    Every round an id takes the smallest label around it, and then that label's
    own label, so distances halve and rounds grow with the logarithm of a chain.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("label")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("near")))
        lower = labels.join(near, F.col("id") == F.col("a")).select(
            "id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        onward = labels.select(F.col("id").alias("over"), F.col("label").alias("onward"))
        labels = stored(lower.join(onward, F.col("label") == F.col("over")).select(
            "id", "old", F.least("label", "onward").alias("label")), "labels")
        changed = labels.where("old != label").limit(1).count()
        labels = labels.select("id", "label")
        if not changed:
            return labels


#: In bands shared by at most this many different sets, pairs are compared one by one; larger ones in blocks.
SMALL_BAND = 64
#: About how many documents and shingles a block holds; two blocks are compared at a time.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 500_000


def _shared_counts(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many shingles every two sets have in common, as a product of 0/1 matrices of ``width`` shingles each."""
    owner = np.repeat(np.arange(len(sets)), [len(one) for one in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held > 1
    owner, column = owner[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.diag([len(one) for one in sets]).astype("i8")
    apart = ~np.eye(len(sets), dtype=bool)
    for start in range(0, int(common.sum()), width):
        low, high = np.searchsorted(column, [start, start + width])
        holds = np.zeros((len(sets), width), "f4")
        holds[owner[low:high], column[low:high] - start] = 1
        counts += (holds @ holds.T).astype("i8") * apart
    return counts


def _joined_in_blocks(table: pa.Table) -> pa.Table:
    """Compare all documents of the table with each other: (a, b) ties each to the smallest it can reach over links."""
    table = table.sort_by("doc")
    docs = table["doc"].to_numpy()
    sets = [shingles(text.as_py()) for text in table["text"]]
    sizes = np.array([len(one) for one in sets])
    shared = _shared_counts(sets)
    near = 100 * shared >= PERCENT * (sizes[:, None] + sizes - shared)
    label = np.arange(len(docs))
    while True:
        lower = np.where(near, label, len(docs)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    tied = label != np.arange(len(docs))
    return pa.table({"a": docs[label[tied]], "b": docs[tied]})


def _links_of_large_bands(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Ties (a, b) between the documents of large bands, from comparing all that share a band.

    Bands with the same smallest document hold much the same family and are
    taken together. A family is dealt into blocks, and every two blocks meet in
    one task, so rows grow with documents times blocks and not with pairs.
    """
    heads = rows.groupBy("band").agg(F.min("doc").alias("family"))
    members = stored(rows.join(heads, "band").select("family", "doc", "n_shingles").distinct(), "families")
    blocks = members.groupBy("family").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    dealt = (members.join(blocks, "family")
             .withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
             .withColumn("beside", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where("blocks = 1 OR block != beside")
             .select("family", F.least("block", "beside").alias("one"), F.greatest("block", "beside").alias("other"), "doc"))
    return (dealt.join(texts, F.col("doc") == F.col("doc_id")).select("family", "one", "other", "doc", "text")
            .groupBy("family", "one", "other").applyInArrow(_joined_in_blocks, "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents linked by near-equal texts.

    Takes doc_id and text; other columns are ignored. Two documents are linked
    if their sets of five-word shingles share at least three quarters of their
    union. Returns doc_id, n_shingles, component_id (smallest doc_id that can
    be reached over links, its own included) and kept (doc_id = component_id),
    one row per input row. Texts without words (NULL, empty) have no shingles
    and are linked with nothing. An empty table gives an empty result.

    Documents with equal sets are merged first and take part as one, so
    copies cost nothing further. The others are first compared with the
    smallest document of each of their bands. Then, in every band that still
    holds several components, all remaining pairs are compared on their full sets.
    """
    rows = stored(sketches(docs), "sketches")
    worded = rows.where("n_shingles > 0")
    sets = worded.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    members = stored(worded.select("doc_id", "set_a", "set_b").join(sets, ["set_a", "set_b"]).select("doc_id", "first"),
                     "equal-sets")
    bands = (rows.join(members.where("doc_id = first"), "doc_id", "left_semi").distinct()
             .select(F.col("doc_id").alias("doc"), "n_shingles", F.explode("bands").alias("band")))
    common = bands.groupBy("band").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1").select("band")
    shared = stored(bands.join(common, "band"), "shared-bands")
    texts = stored(docs.join(shared.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi")
                   .select("doc_id", "text"), "compared-texts")

    def links_among(pairs: DataFrame) -> DataFrame:
        left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left"))
        right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right"))
        return stored(stored(pairs.distinct(), "pairs").join(right, "b").join(left, "a")
                      .where(linked("left", "right")).select("a", "b"), "links")

    heads = shared.groupBy("band").agg(F.min("doc").alias("a"))
    links = links_among(shared.join(heads, "band").where("doc != a").select("a", F.col("doc").alias("b")))
    labels = connected_components(links)

    placed = shared.join(labels, F.col("doc") == F.col("id"), "left").select(
        "band", "doc", "n_shingles", F.coalesce("label", "doc").alias("label"))
    mixed = placed.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                       F.count(F.lit(1)).alias("docs")).where("low != high")
    unsettled = stored(placed.join(mixed.select("band", "docs"), "band"), "open-bands")
    small = unsettled.where(F.col("docs") <= SMALL_BAND)
    other = small.select("band", F.col("doc").alias("b"), F.col("label").alias("other_label"))
    links = links.union(links_among(small.join(other, "band").where("doc < b AND label != other_label")
                                    .select(F.col("doc").alias("a"), "b")))
    links = links.union(stored(_links_of_large_bands(unsettled.where(F.col("docs") > SMALL_BAND), texts), "links"))
    labels = connected_components(links)
    return (rows.select("doc_id", "n_shingles").join(members.distinct(), "doc_id", "left")
            .join(labels, F.col("first") == F.col("id"), "left")
            .withColumn("component_id", F.coalesce("label", "first", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))
