"""Licence notices in texts, found by an exact set-similarity join with templates.

A text block matches a template if it holds at least ``THRESHOLD`` of the
template's different words within one and a half times the template's length. Three
filters leave few blocks to compare, and lose none:

* prefix: words are ordered from rare to frequent over all documents. A
  block that misses all of a template's first (rarest) words misses too many to match,
  so only the surroundings of those words are looked at.
* length: a text with fewer words than must be shared can't match.
* position: besides the rarest shared word, only words that follow it in the
  template's order can be shared. If too few of them stand near it, no block there can match.

Phrases are templates too; they match where all their words stand one after another.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.9

#: Phrases that name a licence, by label.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: The usual wording of notices, by label. Version numbers are left out.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version",
               "You may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution International License"],
    "cc-by-nc": ["Licensed under CC BY-NC",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial International License"],
    "cc-by-sa": ["Licensed under CC BY-SA",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike International License"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
}

# Words are runs of digits, lower-case letters and non-ASCII characters, after lower-casing A-Z.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text."""
    return text.translate(_WORD_BYTES).split()


class Match(NamedTuple):
    """A block that matches: its label, first word (from 0), length in words and the share of the template it holds."""

    label: str
    start: int
    length: int
    containment: float


@dataclass
class Template:
    """A wording to look for; ``exact`` ones match only word for word."""

    label: str
    words: list[bytes]
    exact: bool = False

    def order(self, frequency: dict[bytes, int], threshold: float) -> None:
        """Sort the different words from rare to frequent and find how many a block must share."""
        self.ordered = sorted(set(self.words), key=lambda word: (frequency.get(word, 0), word))
        self.needed = len(self.ordered) if self.exact else math.ceil(threshold * len(self.ordered) - 1e-9)
        self.prefix = self.ordered[:len(self.ordered) - self.needed + 1]
        self.span = len(self.words) if self.exact else len(self.words) * 3 // 2

    def matches(self, words: list[bytes], places: dict[bytes, list[int]]) -> Iterator[Match]:
        """Blocks of one text that match; ``places`` says where the prefix words stand."""
        if len(words) < self.needed:
            return
        if self.exact:
            offset = self.words.index(self.prefix[0])
            for at in places.get(self.prefix[0], ()):
                if at >= offset and words[at - offset:at - offset + len(self.words)] == self.words:
                    yield Match(self.label, at - offset, len(self.words), 1.0)
            return
        around = sorted((at, rank) for rank, word in enumerate(self.prefix) for at in places.get(word, ()))
        while around:
            # Neighbouring rare words share one stretch, in which a block slides.
            count = next((i for i in range(1, len(around)) if around[i][0] - around[i - 1][0] >= 2 * self.span), len(around))
            group, around = around[:count], around[count:]
            start, end = max(0, group[0][0] - self.span + 1), group[-1][0] + self.span
            later = self.ordered[min(rank for _, rank in group):]
            if len(set(later).intersection(words[start:end])) >= self.needed:
                yield from self._slide(words, start, min(len(words), end))

    def _slide(self, words: list[bytes], start: int, end: int) -> Iterator[Match]:
        """Matching blocks within a stretch; overlapping ones are joined into one."""
        wanted, inside, shared, found = set(self.ordered), Counter(), 0, []
        for at in range(start, end):
            if words[at] in wanted:
                inside[words[at]] += 1
                shared += inside[words[at]] == 1
            if at - self.span >= start and (gone := words[at - self.span]) in wanted:
                inside[gone] -= 1
                shared -= inside[gone] == 0
            if shared >= self.needed:
                first = max(start, at - self.span + 1)
                if found and first <= found[-1][1]:
                    found[-1][1:] = at, max(found[-1][2], shared)
                else:
                    found.append([first, at, shared])
        for first, last, most in found:
            while words[first] not in wanted:
                first += 1
            while words[last] not in wanted:
                last -= 1
            yield Match(self.label, first, last - first + 1, most / len(wanted))


def word_frequencies(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each word of a vocabulary stands, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                found.update(vocabulary.intersection(words_of(text.as_py() or b"")))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                                         ["word", "documents"])

    counts = docs.select("text").mapInArrow(count, "word binary, documents bigint")
    return {bytes(row["word"]): row["documents"]
            for row in counts.groupBy("word").agg(F.sum("documents").alias("documents")).collect()}


def find_notices(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, list[str]] | None = None,
                 threshold: float = THRESHOLD) -> DataFrame:
    """Every licence phrase and notice of every document.

    Takes doc_id and text and returns one row per row: doc_id, n_words, and
    the lists ``phrases`` and ``notices`` of (label, start, length, containment) in order of their start.
    NULL and empty texts have no words and no matches. Repeated rows each give
    their own result. What is sent to the executors are the templates, whatever
    the size of the table.
    """
    templates = [Template(label, words_of(phrase.encode()), exact=True)
                 for label, phrase in (PHRASES if phrases is None else phrases).items()]
    templates += [Template(label, words_of(notice.encode()))
                  for label, wordings in (NOTICES if notices is None else notices).items() for notice in wordings]
    frequency = word_frequencies(docs, frozenset(word for template in templates for word in template.words))
    for template in templates:
        template.order(frequency, threshold)
    rare = frozenset(word for template in templates for word in template.prefix)
    match = "array<struct<label: string, start: bigint, length: bigint, containment: double>>"

    @F.arrow_udf(f"struct<n_words: bigint, phrases: {match}, notices: {match}>")
    def scan(texts: pa.Array) -> pa.Array:
        sizes, exact, similar = [], [], []
        for text in texts.cast(pa.binary()):
            words = words_of(text.as_py() or b"")
            places = defaultdict(list)
            if not rare.isdisjoint(words):
                for at, word in enumerate(words):
                    if word in rare:
                        places[word].append(at)
            found = [(template.exact, hit) for template in templates if places for hit in template.matches(words, places)]
            found.sort(key=lambda hit: (hit[1].start, hit[1]))
            sizes.append(len(words))
            exact.append([hit._asdict() for is_exact, hit in found if is_exact])
            similar.append([hit._asdict() for is_exact, hit in found if not is_exact])
        kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("length", pa.int64()),
                                   ("containment", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(exact, kind), pa.array(similar, kind)],
                                          ["n_words", "phrases", "notices"])

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")
