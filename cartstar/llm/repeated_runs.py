"""Periodic runs: stretches of a text that say the same words over and over.

A run is a stretch of consecutive words with smallest period q (words q apart
are identical) that repeats at least ``MIN_REPEATS`` times, is at least
``MIN_WORDS`` long, and that no neighbouring word extends.

A word inside such a run occurs there ``MIN_REPEATS`` times or more. A word that is
rarer within its segment of the text can't belong to a run, so it splits the
segment; the pieces are split again by their own counts until nothing changes.
Ordinary prose falls apart in a few steps. Only the segments that survive are
compared with themselves at every lag.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_REPEATS = 4
MIN_WORDS = 6
RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Run(NamedTuple):
    """Where a run starts (words from 0), how many words it has, and its period."""

    start: int
    length: int
    period: int


def surviving_segments(words: np.ndarray) -> list[tuple[int, int]]:
    """Segments in which every word occurs often enough to belong to a run, as (start, end)."""
    todo, stable = [(0, len(words))], []
    while todo:
        start, end = todo.pop()
        if end - start < MIN_WORDS:
            continue
        _, which, counts = np.unique(words[start:end], return_inverse=True, return_counts=True)
        frequent = counts[which] >= MIN_REPEATS
        if frequent.all():
            stable.append((start, end))
            continue
        edges = np.flatnonzero(np.diff(frequent, prepend=False, append=False)) + start
        todo += zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)
    return stable


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words the two stretches share from their beginning on."""
    differ = np.flatnonzero(a != b)
    return int(differ[0]) if len(differ) else len(a)


def lag_scan(words: np.ndarray) -> list[Run]:
    """All runs of one segment, by comparing it with itself at every lag.

    A run of period q holds at least three neighbouring blocks of q words that begin at
    multiples of q and are equal. So each lag compares hashes of such blocks only, and the
    scan takes n log n steps. Where blocks agree, the words themselves decide how far the run
    reaches. Larger lags find a run again at multiples of its period; the first finding counts.
    """
    n, found = len(words), {}
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, _BASE, "u8")]))
    mixed = (words.astype("u8") + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed * powers[:n], dtype="u8")])
    for q in range(1, n // MIN_REPEATS + 1):
        blocks = np.diff(sums[::q])
        same = blocks[:-1] * powers[q] == blocks[1:]
        if not same.any():
            continue
        edges = np.flatnonzero(np.diff(same, prepend=False, append=False)) * q
        for first, last in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if last - first < (MIN_REPEATS - 2) * q:
                continue
            # The grid misses less than q words on either side.
            low = max(0, first - q)
            start = first - _equal_words(words[low:first][::-1], words[low + q:first + q][::-1])
            high = min(n - q, last + q)
            end = last + _equal_words(words[last:high], words[last + q:high + q]) + q
            if (end - start >= max(MIN_WORDS, MIN_REPEATS * q) and (start, end) not in found
                    and np.array_equal(words[start:end - q], words[start + q:end])):
                found[start, end] = Run(start, end - start, q)
    return list(found.values())


def find_runs(words: list) -> list[Run]:
    """All runs of a text's words, by start, then period."""
    numbers: dict = {}
    numbered = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), "i8", len(words))
    return sorted(Run(start + run.start, run.length, run.period)
                  for start, end in surviving_segments(numbered) for run in lag_scan(numbered[start:end]))


def collapse(words: list, runs: list[Run]) -> list:
    """The words without repeats: of every run only its first period stays."""
    if not runs:
        return words
    depth = np.zeros(len(words) + 1, "i8")
    for run in runs:
        depth[run.start + run.period] += 1
        depth[run.start + run.length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def scan_runs(text: Column) -> Column:
    """For a text column, a struct of ``runs`` (by start, then period) and the ``collapsed`` text.

    Words are runs of anything but ASCII white space and compared exactly. The
    collapsed text keeps the first period of every run and all other words, joined by one space.
    NULL and empty texts have no runs and collapse to an empty text. Texts are scanned
    whole, each by itself, so neither repeated rows nor long texts elsewhere matter.
    """
    @F.arrow_udf(f"struct<runs: {RUNS_TYPE}, collapsed: string>")
    def scan(texts: pa.Array) -> pa.Array:
        runs, kept = [], []
        for text in texts.cast(pa.binary()):
            words = (text.as_py() or b"").split()  # of bytes: white space is the six ASCII characters
            found = find_runs(words)
            runs.append([run._asdict() for run in found])
            kept.append(b" ".join(collapse(words, found)).decode())
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in Run._fields]))
        return pa.StructArray.from_arrays([pa.array(runs, kind), pa.array(kept, pa.string())], ["runs", "collapsed"])

    return scan(text)


def longest_run(runs: Column) -> Column:
    """The longest run; of equal ones that with the smallest start, then period. NULL without runs."""
    ranked = F.transform(runs, lambda run: F.struct(
        (-run["length"]).alias("shorter"), run["start"].alias("start"), run["period"].alias("period"),
        run["length"].alias("length")))
    return F.array_min(ranked)
