"""Byte-level BPE encoding and decoding.

A sequence of tokens is what the merges give exactly when every two
neighbours are compatible: merging their joined bytes leaves the border between
them alone. The encoder therefore takes the longest vocabulary entry at each
place, found by an Aho-Corasick automaton over bytes mapped to Latin-1, and
falls back to shorter ones only where neighbours clash. Every place is tried
once, so time is linear in the length of a match.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


#: How texts are split before merging. White space is spelled out, since engines differ on control characters.
_WHITE = r"\t-\r \x85\xa0  -     　"
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 rf"| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
NEVER = 1 << 62


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a base64 token and its rank on every line."""
    with open(path, "rb") as file:
        return file.read()


class Memo(dict):
    """Pieces of text to their ids, as little-endian 32-bit integers.

    Words repeat, so most pieces have been seen before. When it holds ``limit``
    pieces, only those met again afterwards are kept; very long ones never are. So memory stays bounded.
    """

    def __init__(self, encode, limit: int = 300_000, longest: int = 200):
        super().__init__()
        self.encode, self.limit, self.longest = encode, limit, longest
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encode(piece)
        if len(piece) <= self.longest:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class PieceEncoder:
    """Encodes texts piece by piece, given a function that encodes one match of the split pattern.

    Matches are independent of each other, and none reaches over a space that stands between other
    characters than white space. So a text is cut at its spaces, and each piece is looked up with the
    space before it; only new pieces are split into matches. Where a space follows white space and
    more comes after it, the cut would be wrong; such texts are split as a whole.
    """

    WRONG_CUT = re.compile(r"\s (?:\s|\Z)")

    def __init__(self, encode_match):
        self.split = regex.compile(SPLIT_PATTERN)
        self.matches = Memo(lambda match: array("i", encode_match(match)).tobytes())
        self.pieces = Memo(lambda piece: self._encode_matches(" " + piece))

    def _encode_matches(self, text: str) -> bytes:
        return b"".join(map(self.matches.__getitem__, self.split.findall(text)))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        if self.WRONG_CUT.search(text):
            return self._encode_matches(text)
        first, *others = text.split(" ")
        return self._encode_matches(first) + b"".join(map(self.pieces.__getitem__, others))


class BytePairEncoding:
    """Encoder and decoder for one vocabulary; ids are the ranks of the merges."""

    def __init__(self, rank_lines: bytes):
        rows = [line.split() for line in rank_lines.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token) - 1))
        self.automaton.make_automaton()
        self.halves = cache(self._halves)
        self.edges = cache(self._edges)
        self.shorter = cache(self._shorter)
        self.compatible: dict[tuple[int, int], bool] = {}
        self.pieces = PieceEncoder(lambda match: self.encode_match(match.encode()))
        self.by_rank = pa.array([self.tokens.get(rank, b"") for rank in range(max(self.tokens, default=-1) + 1)], pa.binary())

    def _halves(self, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge made this one; None for a single byte."""
        parts = [bytes([byte]) for byte in self.tokens[rank]]
        while len(parts) > 2:
            merges = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
            best = min(merges)
            if best >= rank:
                raise ValueError(f"token {rank} can't be made by merges")
            at = merges.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def _shorter(self, rank: int) -> int | None:
        """The longest token that this one properly begins with."""
        token = self.tokens[rank]
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def _edges(self, rank: int, side: int) -> list[tuple[int, int]]:
        """What stands at one edge (0 left, 1 right) of the token while it is merged: (token, rank of the merge that takes it up)."""
        history, taken_up = [], NEVER
        while True:
            history.append((rank, taken_up))
            if (halves := self.halves(rank)) is None:
                return history[::-1]
            taken_up, rank = rank, halves[side]

    def fits(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two tokens.

        Walks through both edges in the order of merging. A merge across the
        border happens if it comes before either side is taken up; of equal
        merges the leftmost goes first.
        """
        known = self.compatible.get((left, right))
        if known is None:
            ends, starts, i, j = self.edges(left, 1), self.edges(right, 0), 0, 0
            known = True
            while i < len(ends) and j < len(starts):
                (a, a_until), (b, b_until) = ends[i], starts[j]
                across = self.ranks.get(self.tokens[a] + self.tokens[b], NEVER)
                if across < a_until and across <= b_until and across != NEVER:
                    known = False
                    break
                i, j = (i + 1, j) if a_until <= b_until else (i, j + 1)
            if len(self.compatible) >= 1_000_000:
                self.compatible.clear()
            self.compatible[left, right] = known
        return known

    def encode_match(self, match: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if (whole := self.ranks.get(match)) is not None:
            return [whole]
        # Entries that begin at one place come from short to long, so the longest remains.
        longest = {end - last: rank for end, (rank, last) in self.automaton.iter(match.decode("latin-1"))}
        tokens, compatible = self.tokens, self.compatible
        ids, choice = [longest[0]], None
        at, end = len(tokens[longest[0]]), len(match)
        while at < end:
            choice = longest[at]
            while choice is not None:
                fits = compatible.get((ids[-1], choice))
                if self.fits(ids[-1], choice) if fits is None else fits:
                    break
                choice = self.shorter(choice)
            while choice is None:  # nothing goes on from here: take back the last token and try a shorter one
                at -= len(tokens[ids[-1]])
                choice = self.shorter(ids.pop())
                while choice is not None and ids and not self.fits(ids[-1], choice):
                    choice = self.shorter(choice)
            ids.append(choice)
            at += len(tokens[choice])
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        return np.frombuffer(self.pieces.encode(text), "<i4")

    def encode_column(self, texts: pa.Array) -> pa.ListArray:
        """Ids of every text; NULL gives none."""
        rows = [self.pieces.encode(text or "") for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, rows)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(rows), "<i4"))

    def decode_column(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes that every list of ids stands for; NULL stays NULL.

        All ids are looked up at once; the bytes of one list lie next to each other.
        """
        spoken = self.by_rank.take(ids.flatten())
        token_ends = np.frombuffer(spoken.buffers()[1], "<i4", len(spoken) + 1) if len(spoken) else np.zeros(1, "<i4")
        ends = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]).astype("i8")
        present = ids.is_valid().buffers()[1] if ids.null_count else None
        return pa.Array.from_buffers(pa.binary(), len(ids), [
            present, pa.py_buffer(token_ends[ends].tobytes()), spoken.buffers()[2] or pa.py_buffer(b"")])


@cache
def _encoding(rank_lines: bytes) -> BytePairEncoding:
    """One per worker process, kept with all it has memorised."""
    return BytePairEncoding(rank_lines)


def encoder(spark: SparkSession, path: str):
    """A function from a text column to a column of ids; NULL gives no ids.

    The rank file (under a megabyte) is read here and sent to the executors, which need not see the path.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoding(ranks.value).encode_column(texts)

    return lambda text: encode(text)


def decoder(spark: SparkSession, path: str):
    """A function from a column of ids to a column of the bytes they stand for; NULL stays NULL."""
    ranks = spark.sparkContext.broadcast(read_ranks(path))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _encoding(ranks.value).decode_column(ids)

    return lambda ids: decode(ids)


def round_trip(spark: SparkSession, path: str):
    """A function from a text column to a struct of its ``ids`` and of the bytes ``decoded`` from them.

    Encoder and decoder applied one after the other would encode every text twice, since Spark
    runs both in one pass over the rows and evaluates the encoder for each.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(path))

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def convert(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value)
        ids = encoding.encode_column(texts)
        return pa.StructArray.from_arrays([ids, encoding.decode_column(ids)], ["ids", "decoded"])

    return lambda text: convert(text)


def joined_ids(ids: Column) -> Column:
    """Decimal ids with one space between them."""
    return F.array_join(ids.cast("array<string>"), " ")
