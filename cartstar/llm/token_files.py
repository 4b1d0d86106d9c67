"""Token ids in files of directly addressable codes.

An id is cut into chunks of eight bits. The first level holds the lowest chunk
of every id; a bitmap marks the ids that go on, and only those have a chunk in
the next level. A directory counts the marks before every block, so the place of
an id's next chunk is known without reading the ids before it: any token, or any
run of tokens, is read by itself.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartstar.llm.corpus import scratch_folder

MAGIC = b"DAC1"
BLOCK_BYTES = 64  # of a bitmap, for one entry of the directory
SEGMENT_IDS = 1 << 20


def pack(ids: np.ndarray) -> bytes:
    """Ids (below 2^32) as addressable codes."""
    levels, rest = [], ids.astype("<u4")
    while not levels or len(rest):
        goes_on = rest > 255
        bitmap = np.packbits(goes_on, bitorder="little")
        blocks = np.add.reduceat(np.bitwise_count(bitmap), np.arange(0, len(bitmap), BLOCK_BYTES), dtype="<u4") \
            if len(bitmap) else np.array([], "<u4")
        directory = np.concatenate([[0], np.cumsum(blocks)[:-1]]).astype("<u4") if len(blocks) else blocks
        levels.append((len(rest), directory.tobytes() + bitmap.tobytes() + (rest & 255).astype("u1").tobytes()))
        rest = rest[goes_on] >> 8
    return MAGIC + struct.pack("<I", len(levels)) + b"".join(struct.pack("<I", n) for n, _ in levels) + b"".join(
        data for _, data in levels)


class PackedIds:
    """Reads ids out of packed codes by their place."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a block of addressable codes")
        count, = struct.unpack_from("<I", data, 4)
        sizes, at, self.levels = struct.unpack_from(f"<{count}I", data, 8), 8 + 4 * count, []
        for n in sizes:
            marks = -(-n // 8)
            blocks = -(-marks // BLOCK_BYTES)
            self.levels.append((np.frombuffer(data, "<u4", blocks, at), np.frombuffer(data, "u1", marks, at + 4 * blocks),
                                np.frombuffer(data, "u1", n, at + 4 * blocks + marks)))
            at += 4 * blocks + marks + n
        self.size = sizes[0]

    def __len__(self) -> int:
        return self.size

    @staticmethod
    def _marks_before(level: tuple, place: int) -> int:
        directory, bitmap, chunks = level
        if not len(directory):
            return 0
        block = min(place // (8 * BLOCK_BYTES), len(directory) - 1)
        marks = np.bitwise_count(bitmap[block * BLOCK_BYTES:place // 8]).sum(dtype="i8")
        part = int(bitmap[place // 8]) & ((1 << place % 8) - 1) if place % 8 else 0
        return int(directory[block]) + int(marks) + part.bit_count()

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < self.size:
            raise IndexError(place)
        return int(self.run(place, place + 1)[0])

    def run(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` up to ``stop``; on every level they are neighbours too."""
        ids = np.zeros(stop - start, "<u4")
        places = slice(None)
        for k, level in enumerate(self.levels):
            if start >= stop:
                break
            _, bitmap, chunks = level
            values = chunks[start:stop].astype("<u4") << np.uint32(8 * k)
            ids[places] |= values
            first = start // 8
            marks = np.unpackbits(bitmap[first:-(-stop // 8)], bitorder="little")[start - 8 * first:stop - 8 * first]
            places = np.arange(len(ids))[places][marks.astype(bool)]
            start = self._marks_before(level, start)
            stop = start + len(places)
        return ids


# What a byte says of the matches around it. Others may be white space or its first byte.
SPACE, LETTER, SIGN, VISIBLE = range(1, 5)


def _kind(byte: int) -> int:
    if byte == 0x20:
        return SPACE
    if byte < 0x20 or byte in (0xC2, 0xE1, 0xE2, 0xE3):
        return 0
    if byte > 0x7E or chr(byte).isdigit() or byte == ord("'"):
        return VISIBLE
    return LETTER if chr(byte).isalpha() else SIGN


KINDS = bytes(map(_kind, range(256)))


class LibraryEncoder:
    """Encodes texts with a tokenizer file of the tokenizers library.

    The file must describe a byte-level BPE that splits texts by ``byte_bpe.SPLIT_PATTERN``. Special
    tokens' strings in a text are ordinary text.

    A new match surely begins at a space before a visible character and at a sign after an ASCII letter.
    Texts are cut there, and the library is given each new piece once. Most pieces begin with such a
    space, so they can follow each other in one text, which costs the library half as much as a call for each.
    """

    SLICE_BYTES = 1 << 24  # of text that is cut at once
    JOINED = 10_000  # pieces in one text

    def __init__(self, definition: str, limit: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values(), default=-1) + 1, "i8")
        for token, rank in vocabulary.items():
            self.token_bytes[rank] = len(token)  # a character stands for a byte
        # Pieces to their ids. Beyond the limit, only those met again afterwards are kept.
        self.limit, self.known, self.older = limit, {}, {}

    def _library(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, "<i4") for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces."""
        alone, joined = [], []
        for piece in pieces:
            follows = len(piece) > 1 and KINDS[piece[0]] == SPACE and KINDS[piece[1]] >= LETTER
            (joined if follows else alone).append(piece)
        self.known.update(zip(alone, (ids.tobytes() for ids in self._library([piece.decode() for piece in alone])), strict=True))
        for at in range(0, len(joined), self.JOINED):
            some = joined[at:at + self.JOINED]
            ids, = self._library([b"".join(some).decode()])
            reached, ends = np.cumsum(self.token_bytes[ids]), np.cumsum([*map(len, some)])
            last = np.searchsorted(reached, ends)
            if last[-1] != len(ids) - 1 or (reached[last] != ends).any():
                raise ValueError("the tokenizer doesn't split texts at spaces")
            data, cuts = ids.tobytes(), [0, *(4 * (last + 1)).tolist()]
            self.known.update((piece, data[a:b]) for piece, a, b in zip(some, cuts, cuts[1:], strict=False))

    def _encode_slice(self, texts: pa.StringArray) -> list[memoryview]:
        ends = np.frombuffer(texts.buffers()[1], "<i4")[texts.offset:texts.offset + len(texts) + 1]
        first, data = ends[0], (texts.buffers()[2] or pa.py_buffer(b""))[ends[0]:ends[-1]]
        ends = ends - first
        kinds = np.frombuffer(data.to_pybytes().translate(KINDS), "u1")
        begins = np.zeros(len(kinds) + 1, bool)
        begins[:-2] = (kinds[:-1] == SPACE) & (kinds[1:] >= LETTER)
        begins[1:-1] |= (kinds[:-1] == LETTER) & (kinds[1:] == SIGN)
        begins[ends] = True
        cuts = np.flatnonzero(begins).astype("<i4")
        pieces = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), data]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) >= self.limit:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        if older:
            known.update((piece, older[piece]) for piece in distinct if piece not in known and piece in older)
        self._learn([piece for piece in distinct if piece not in known])
        found = pa.array([*map(known.__getitem__, distinct)], pa.large_binary()).take(pieces.indices)
        places = np.frombuffer(found.buffers()[1], "<i8", len(found) + 1)[np.searchsorted(cuts, ends)].tolist()
        ids = memoryview(found.buffers()[2] or b"")
        return [ids[a:b] for a, b in zip(places, places[1:], strict=False)]

    def encode_column(self, texts: pa.StringArray) -> Iterator[memoryview]:
        """Ids of every text as little-endian 32-bit integers; NULL gives none."""
        texts = texts.fill_null("")
        at, sizes = 0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype="i8")
        while at < len(texts):
            before = sizes[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(sizes, before + self.SLICE_BYTES, "right")))
            yield from self._encode_slice(texts[at:stop])
            at = stop

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        ids, = self.encode_column(pa.array([text], pa.string()))
        return bytes(ids)


@cache
def _library_encoder(definition: str) -> LibraryEncoder:
    """One per worker process, kept with all it has memorised."""
    return LibraryEncoder(definition)


SEGMENTS = "part int, segment int, before bigint, doc_ids array<bigint>, ends array<int>, n_ids bigint, codes binary"


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int) -> None:
    """Encode every text and store the ids in ascending doc_id order.

    Takes doc_id and text; a NULL text counts as empty. Every document ends in
    ``end_id``. Documents are range-partitioned by id and sorted, so the files
    follow each other in order. A file holds segments of about a million ids:
    how many come before it in the file, the documents' ids, where each ends, and the codes. Spark's writer stores
    them, so a task that is repeated leaves no half-written file.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number, before = _library_encoder(definition.value), TaskContext.get().partitionId(), 0, 0
        ending, ids, ends, codes, total = struct.pack("<i", end_id), [], [], [], 0

        def segment() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(codes), "<u4"))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], "int32"), pa.array([number], "int32"), pa.array([before], "int64"),
                 pa.array([ids], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int32())), pa.array([total], "int64"), pa.array([packed], "binary")],
                ["part", "segment", "before", "doc_ids", "ends", "n_ids", "codes"])

        for batch in batches:
            for doc_id, encoded in zip(batch.column(0).to_pylist(), encoder.encode_column(batch.column(1)), strict=True):
                codes += [encoded, ending]
                total += (len(codes[-2]) + 4) // 4
                ids.append(doc_id)
                ends.append(total)
                if total >= SEGMENT_IDS:
                    yield segment()
                    number, before, ids, ends, codes, total = number + 1, before + total, [], [], [], 0
        if ids:
            yield segment()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(segments, SEGMENTS).write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str, as_bytes: bool = False) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it) and ids.

    With ``as_bytes`` the ids are little-endian 32-bit integers in one binary value.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = PackedIds(row["codes"]).run(0, row["n_ids"])
                ends = np.array([0, *row["ends"]], "i4")
                for at in range(0, len(ends) - 1, 10_000):
                    cuts = ends[at:at + 10_001]
                    few, offsets = ids[cuts[0]:cuts[-1]], cuts - cuts[0]
                    n = len(offsets) - 1
                    values = pa.Array.from_buffers(pa.binary(), n, [None, *map(pa.py_buffer, (4 * offsets, few))]) \
                        if as_bytes else pa.ListArray.from_arrays(offsets, few.astype("i4"))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["part"]] * n, "int32"), pa.array(row["doc_ids"][at:at + n], "int64"),
                         pa.array(row["before"] + cuts[:-1].astype("i8")), values], ["part", "doc_id", "inside", "ids"])

    files = spark.read.schema(SEGMENTS).parquet(folder)
    # One row per file: few enough to sort in one task and to send to all.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("first"))
    kind = "binary" if as_bytes else "array<int>"
    found = files.select("part", "before", "doc_ids", "ends", "n_ids", "codes").mapInArrow(
        documents, f"part int, doc_id bigint, inside bigint, ids {kind}")
    return found.join(F.broadcast(parts), "part").select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "ids")


def token_files(docs: DataFrame, tokenizer_path: str, end_id: int = 2, as_bytes: bool = False) -> DataFrame:
    """Write the token files of a table into a new shared folder and read them back."""
    spark = docs.sparkSession
    folder = scratch_folder(spark, "token-files")
    write_token_files(docs, tokenizer_path, folder, end_id)
    return read_token_files(spark, folder, as_bytes)
