"""Scoring documents by masked pseudo-likelihood.

A small window network predicts every word from the two words on either side
of it. It is trained on all documents: each partition follows the gradient over
its own texts, and the partitions' networks are averaged. A document's score is
the mean of the log-probabilities of its words.

The network predicts a word's class. The commonest words are classes of their own;
the others share one with all words of the same ending, and a word's share of its class
is its share of the class's occurrences in all documents. The vocabulary thus grows
with the corpus, while the network stays small.

Texts are split into words once. Training and scoring both start from the stored codes of the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartstar.llm.corpus import SPACES, stored, whole_text

SIDE = 2  # words seen on either side
GROUPS = GROUP_SIZE = 32  # the output is a group and a place in it
CLASSES = GROUPS * GROUP_SIZE
NAMED = 768  # the commonest words, each a class of its own
OUTSIDE = CLASSES  # stands beyond the ends of a text
MIN_COUNT = 3  # rarer words aren't counted singly
#: Counts that are sent to the executors, at most: those of the most frequent words, ten bytes each. Others are joined.
MAX_WORDS = 1 << 21
HASH_SEED = 42  # that of Spark's xxhash64
HIDDEN = 16
SHAPES = [(2 * SIDE, CLASSES + 1, HIDDEN), (HIDDEN, GROUPS), (GROUPS, HIDDEN, GROUP_SIZE)]
SIZES = [int(np.prod(shape)) for shape in SHAPES]


class WindowNetwork:
    """The network's parameters in one flat array, and what is done with them."""

    def __init__(self, flat: np.ndarray):
        self.flat = flat
        ends = np.cumsum([0, *SIZES])
        self.inputs, self.groups, self.places = (
            flat[a:b].reshape(shape) for a, b, shape in zip(ends, ends[1:], SHAPES, strict=False))

    @classmethod
    def start(cls, seed: int = 3) -> WindowNetwork:
        return cls((0.1 * np.random.default_rng(seed).standard_normal(sum(SIZES))).astype("f4"))

    def log_probabilities(self, window: np.ndarray, targets: np.ndarray, slopes: WindowNetwork | None = None) -> np.ndarray:
        """Log-probability of each target between its neighbours. ``slopes`` takes up the gradient of the mean loss."""
        # Words of one group lie next to each other, and classes run down the columns, where sums are fast.
        n, group = len(targets), (targets // GROUP_SIZE).astype("u1")
        by_group = np.argsort(group, kind="stable")
        beside, group, place = window.take(by_group, 0).T, group[by_group], targets[by_group] % GROUP_SIZE
        bounds = np.searchsorted(group, np.arange(GROUPS + 1, dtype="u1")).tolist()
        parts = [(g, slice(start, end)) for g, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False)) if start < end]
        hidden = self.inputs[0].take(beside[0], 0)
        for k in range(1, 2 * SIDE):
            hidden += self.inputs[k].take(beside[k], 0)
        np.tanh(hidden, out=hidden)
        outer = _softmax(self.groups.T @ hidden.T)
        inner = np.empty((GROUP_SIZE, n), hidden.dtype)
        for g, part in parts:
            inner[:, part] = _softmax(self.places[g].T @ hidden[part].T)
        logs = 0
        for values, row in ((outer, group), (inner, place)):
            at = row.astype("i8") * n + np.arange(n)
            chances = values.take(at)
            logs += np.log(np.maximum(chances, 1e-12))
            if slopes is not None:
                values.put(at, chances - 1)
        if slopes is not None:
            slopes.groups += (outer @ hidden).T / n
            back = self.groups @ outer
            for g, part in parts:
                slopes.places[g] += (inner[:, part] @ hidden[part]).T / n
                back[:, part] += self.places[g] @ inner[:, part]
            back = np.ascontiguousarray(back.T)
            back *= 1 - hidden ** 2
            back /= n
            for k in range(2 * SIDE):
                classes = beside[k].astype("u2")  # short numbers are sorted in linear time
                order = np.argsort(classes, kind="stable")
                classes = classes[order]
                first = np.flatnonzero(np.diff(classes, prepend=CLASSES + 1))
                slopes.inputs[k][classes[first]] += np.add.reduceat(back.take(order, 0), first)
        found = np.empty_like(logs)
        found[by_group] = logs
        return found


def _softmax(values: np.ndarray) -> np.ndarray:
    """Chances of the classes in each column, in place of the values."""
    values -= values.max(0)
    np.exp(values, out=values)
    values /= values.sum(0)
    return values


@dataclass
class Vocabulary:
    """How often words occur in all documents."""

    named: list[str]
    hashes: np.ndarray  # of the words counted singly, sorted
    steps: np.ndarray  # 8 * log2 of their counts, rounded
    log_totals: np.ndarray  # per class: logarithm of its words' occurrences, 0 for named words
    log_rare: np.ndarray  # per class: logarithm of a word's share that isn't counted singly, 0 for named words
    more: bool = False  # whether other words are counted singly, too

    def log_shares(self, classes: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Logarithm of each word's share of its class."""
        return np.where(steps > 0, steps * (np.log(2) / 8) - self.log_totals[classes], self.log_rare[classes])


class Words(dict):
    """Words to their class and, above ``CLASS_BITS``, the step of their count.

    Remembers the words met so far and starts afresh when full.
    """

    CLASS_BITS = 11

    def __init__(self, vocabulary: Vocabulary, limit: int = 500_000):
        super().__init__()
        self.vocabulary, self.limit = vocabulary, limit
        self.start()

    def start(self) -> None:
        """Know the named words only."""
        self.clear()
        self.update(zip(self.vocabulary.named, range(NAMED), strict=False))
        self.endings = Endings()
        self.unsent: dict[str, int] = {}  # hashes of words met whose counts, if any, weren't sent

    def learn(self, words: list[str]) -> None:
        """Look up the classes and counts of words that haven't been met."""
        known = self.vocabulary.hashes
        hashes = np.fromiter((xxhash.xxh64_intdigest(word, HASH_SEED) for word in words), "u8", len(words))
        classes = np.fromiter((self.endings[word[-2:]] for word in words), "i8", len(words))
        steps = np.zeros(len(words), "i8")
        if len(known):
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            steps = np.where(known[at] == hashes, self.vocabulary.steps[at], 0).astype("i8")
        if self.vocabulary.more:
            unsent = np.flatnonzero(steps == 0)
            self.unsent.update(zip([words[i] for i in unsent], hashes[unsent].view("i8").tolist(), strict=True))
        self.update(zip(words, (classes | steps << self.CLASS_BITS).tolist(), strict=True))

    def codes(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Each text's words as codes."""
        if len(self) > self.limit:
            self.start()
        words = list(chain.from_iterable(texts))
        codes = np.fromiter(map(self.get, words, repeat(-1)), "i4", len(words))
        unmet = np.flatnonzero(codes < 0)
        found = [words[i] for i in unmet.tolist()]
        self.learn(list(dict.fromkeys(found)))
        codes[unmet] = np.fromiter(map(self.__getitem__, found), "i4", len(found))
        return np.split(codes, np.cumsum([len(some) for some in texts])[:-1])

    def windows(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``windows`` of whole texts."""
        return windows(self.codes([(text or "").split() for text in texts]))


class Endings(dict):
    """The last letters of words to the class that such words share."""

    def __missing__(self, ending: str) -> int:
        found = self[ending] = NAMED + xxhash.xxh64_intdigest(ending, HASH_SEED) % (CLASSES - NAMED)
        return found


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all words of the texts, given as codes: neighbours' classes, class, and step; and how many words each text has."""
    codes, lengths = np.concatenate(texts), np.array([len(some) for some in texts])
    at = np.arange(len(codes)) + SIDE * np.repeat(np.arange(1, len(texts) + 1), lengths)
    stream = np.full(len(codes) + SIDE * (len(texts) + 1), OUTSIDE, "i4")
    stream[at] = classes = codes & ((1 << Words.CLASS_BITS) - 1)
    return (np.stack([stream[at + k] for k in range(-SIDE, SIDE + 1) if k], 1), classes, codes >> Words.CLASS_BITS, lengths)


def count_words(docs: DataFrame, room: int = MAX_WORDS) -> Vocabulary:
    """Count the words of all documents."""
    return _counted(docs, room)[0]


def _counted(docs: DataFrame, room: int) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary with at most ``room`` counts, and the other words that are counted singly.

    Of those there is the ``hash``, and by how much a word's ``gain`` in log-probability exceeds a rare one's.
    """
    words = docs.select(F.explode(F.split(whole_text(), SPACES)).alias("word")).where("word != ''")
    counts = stored(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    named = [row["word"] for row in counts.orderBy(F.desc("n"), "word").limit(NAMED).collect()]
    others = counts.join(F.broadcast(docs.sparkSession.createDataFrame([(word,) for word in named], "word string")),
                         "word", "left_anti")
    ending = F.pmod(F.xxhash64(F.right("word", F.lit(2))), F.lit(CLASSES - NAMED)).cast("int").alias("ending")
    single = others.where(F.col("n") >= MIN_COUNT).select(
        F.xxhash64("word").alias("hash"), F.round(8 * F.log2("n")).cast("short").alias("step"), ending)
    # Words of one step are sent together or not at all.
    least, sent, more = 1 << 14, 0, False
    for row in single.groupBy("step").count().orderBy(F.desc("step")).collect():
        sent += row["count"]
        if sent > room:
            more = True
            break
        least = row["step"]
    known = single.where(F.col("step") >= least).select("hash", "step").toArrow()
    hashes = known["hash"].to_numpy().view("u8")
    order = np.argsort(hashes)
    rare = F.col("n") < MIN_COUNT
    log_totals, log_rare = np.zeros(CLASSES), np.zeros(CLASSES)
    log_rare[NAMED:] = -np.log(2)
    for row in others.groupBy(ending).agg(
            F.sum("n").alias("total"), F.sum(F.when(rare, F.col("n"))).alias("rare"), F.count_if(rare).alias("words")).collect():
        at = NAMED + row["ending"]
        log_totals[at] = np.log(row["total"])
        # One more word stands for all that have not been seen.
        log_rare[at] = np.log(((row["rare"] or 0) + 1) / (row["total"] + 1) / (row["words"] + 1))
    rare_gains = F.lit((log_totals + log_rare)[NAMED:].tolist())
    unsent = single.where(F.col("step") < least).select(
        "hash", (F.col("step") * (np.log(2) / 8) - rare_gains[F.col("ending")]).alias("gain"))
    return Vocabulary(named, hashes[order], known["step"].to_numpy()[order], log_totals, log_rare, more), unsent


def _by_size(batches: Iterator[pa.RecordBatch], chars: int = 200_000) -> Iterator[list[tuple]]:
    """Rows of the batches in lists of about ``chars`` characters, so memory doesn't follow the batch size.

    The first column tells how many characters a row's text has.
    """
    some, total = [], 0
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            some.append(row)
            total += row[0].as_py()
            if total >= chars:
                yield some
                some, total = [], 0
    if some:
        yield some


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Store all documents' words as codes: size (characters), doc_id, codes, and others.

    ``others`` are the hashes of words whose counts, if any, aren't in the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(shared.value)
        for some in _by_size(batches):
            sizes, ids, texts = zip(*some, strict=True)
            texts = [(text.as_py() or "").split() for text in texts]
            codes = words.codes(texts)
            others = [[words.unsent[word] for word in text if word in words.unsent] if words.unsent else None for text in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([size.as_py() for size in sizes], "int32"), pa.array([doc_id.as_py() for doc_id in ids], "int64"),
                 pa.array(codes, pa.list_(pa.int32())), pa.array(others, pa.list_(pa.int64()))],
                ["size", "doc_id", "codes", "others"])

    return stored(docs.select(F.length(whole_text()).alias("size"), "doc_id", "text").mapInArrow(
        encoded, "size int, doc_id bigint, codes array<int>, others array<bigint>"), "word-codes")


def train(encoded: DataFrame, rounds: int = 1, rate: float = 0.1, step: int = 8192) -> WindowNetwork:
    """Train on every word of all encoded documents, ``rounds`` times.

    In a round each partition starts from the shared network. Spark sums the
    partitions' parameters, weighted by words; only the averaged network comes to the driver.
    """
    network = WindowNetwork.start()
    for _ in range(rounds):
        shared = encoded.sparkSession.sparkContext.broadcast(network.flat)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            flat = shared.value
            own, seen = WindowNetwork(flat.copy()), 0
            squares = np.full(len(flat), 1e-6, "f4")
            for some in _by_size(batches):
                window, targets, _, _ = windows([codes.values.to_numpy() for _, codes in some])
                order = np.random.default_rng(seen).permutation(len(targets))
                for at in range(0, len(order), step):
                    slopes, part = WindowNetwork(np.zeros_like(flat)), order[at:at + step]
                    own.log_probabilities(window[part], targets[part], slopes)
                    squares += slopes.flat ** 2
                    own.flat -= rate * slopes.flat / np.sqrt(squares)
                seen += len(targets)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype="i4")), pa.array(
                    own.flat.astype("f8") * seen), pa.array(np.full(len(flat), seen, "i8"))], ["at", "value", "words"])

        sums = (encoded.select("size", "codes").mapInArrow(learn, "at int, value double, words bigint")
                .groupBy("at").agg((F.sum("value") / F.sum("words")).alias("value")).toPandas())
        if not len(sums):
            break
        network = WindowNetwork(sums.sort_values("at")["value"].to_numpy("f4"))
    return network


def score_documents(docs: DataFrame, room: int = MAX_WORDS) -> DataFrame:
    """Train on all documents and score each: doc_id, n_words, log_likelihood (sum) and score (mean per word).

    Takes doc_id and text; other columns are ignored. A text without words
    (NULL, empty) has log_likelihood 0 and a NULL score. An empty table gives an empty result.
    ``room`` bounds the word counts that each executor holds. Scores don't depend on it, as further counts are joined.
    """
    docs = docs.select("doc_id", "text")
    vocabulary, unsent = _counted(docs, room)
    encoded = encode(docs, vocabulary)
    # The codes hold what the counts say of each word.
    shares = replace(vocabulary, hashes=np.array([], "u8"), steps=np.array([], "i2"))
    shared = docs.sparkSession.sparkContext.broadcast((train(encoded).flat, shares))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, known = shared.value
        network = WindowNetwork(flat)
        for some in _by_size(batches):
            _, ids, codes, others = zip(*some, strict=True)
            window, targets, steps, lengths = windows([some.values.to_numpy() for some in codes])
            found = [network.log_probabilities(window[at:at + 16384], targets[at:at + 16384]).astype("f8")
                     for at in range(0, len(targets), 16384)]
            until = np.cumsum(np.concatenate([[0.0], np.concatenate([*found, []]) + known.log_shares(targets, steps)]))
            ends = np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_id.as_py() for doc_id in ids], "int64"), pa.array(lengths, "int64"),
                 pa.array(until[ends] - until[ends - lengths]), pa.array([some.as_py() for some in others], pa.list_(pa.int64()))],
                ["doc_id", "n_words", "log_likelihood", "others"])

    scored = encoded.mapInArrow(score, "doc_id bigint, n_words bigint, log_likelihood double, others array<bigint>")
    if vocabulary.more:
        each = scored.withColumn("row", F.monotonically_increasing_id()).select(
            "row", "doc_id", "n_words", "log_likelihood", F.explode_outer("others").alias("hash"))
        scored = each.join(unsent, "hash", "left").groupBy("row", "doc_id", "n_words", "log_likelihood").agg(
            F.coalesce(F.sum("gain"), F.lit(0.0)).alias("gain")).withColumn("log_likelihood", F.col("log_likelihood") + F.col("gain"))
    return scored.select("doc_id", "n_words", "log_likelihood", F.try_divide("log_likelihood", "n_words").alias("score"))
