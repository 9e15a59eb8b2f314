"""Packing of token ids into sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.llm.tokens import encoder, read_vocabulary
from skyledger.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
# Windows a task keeps open, and partitions whose leftover windows one task merges.
OPEN_WINDOWS, MERGED_PARTITIONS = 32, 256
TEXTS_AT_ONCE = 1000
# Sequences made of leftovers are numbered from here.
MERGED_SEQUENCES = 1 << 62

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
    ("part", pa.int32()), ("open", pa.bool_())])
PIECE_COLUMNS = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
                 "offset long, ids binary, part int, open boolean")


@dataclass
class _Window:
    """A sequence being filled: (doc_id, start, ids, doc_tokens) pieces and their length."""

    pieces: list[tuple] = field(default_factory=list)
    used: int = 0


class BoundedPacker:
    """Best-fit packing with a fixed number of open windows."""

    def __init__(self, part: int, first_sequence: int, windows: int = OPEN_WINDOWS):
        self.part, self.sequence, self.windows = part, first_sequence, windows
        self.open: list[_Window] = []
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, start: int, ids: bytes, doc_tokens: int) -> None:
        """Place one document's ids, or a part of them that begins at ``start``."""
        at, size = 0, len(ids) // 4
        while size - at >= SEQUENCE_TOKENS:
            self._emit(_Window([(doc_id, start + at, ids[4 * at: 4 * (at + SEQUENCE_TOKENS)], doc_tokens)]))
            at += SEQUENCE_TOKENS
        if at == size:
            return
        fitting = [w for w in self.open if SEQUENCE_TOKENS - w.used >= size - at]
        if fitting:
            window = max(fitting, key=lambda w: w.used)
        elif len(self.open) < self.windows:
            window = _Window()
            self.open.append(window)
        else:
            fullest = max(self.open, key=lambda w: w.used)
            free = SEQUENCE_TOKENS - fullest.used
            self._place(fullest, (doc_id, start + at, ids[4 * at: 4 * (at + free)], doc_tokens))
            at += free
            window = _Window()
            self.open.append(window)
        self._place(window, (doc_id, start + at, ids[4 * at:], doc_tokens))

    def _place(self, window: _Window, piece: tuple) -> None:
        window.pieces.append(piece)
        window.used += len(piece[2]) // 4
        if window.used == SEQUENCE_TOKENS:
            self.open.remove(window)
            self._emit(window)

    def _emit(self, window: _Window, still_open: bool = False) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in window.pieces:
            length = len(ids) // 4
            self.rows.append((doc_id, start, length, zlib.crc32(ids), doc_tokens, self.sequence, offset, ids,
                              self.part, still_open))
            offset += length
        self.sequence += 1

    def leave(self) -> None:
        """Hand over the open windows as they are, for merging with other partitions'."""
        for window in self.open:
            self._emit(window, still_open=True)
        self.open = []

    def close(self) -> None:
        """Put the open windows' pieces into full sequences, and the rest into ones of power-of-two length."""
        pieces = [piece for window in self.open for piece in window.pieces]
        self.open = []
        left = sum(len(piece[2]) // 4 for piece in pieces)
        window, room = _Window(), 0
        for doc_id, start, ids, doc_tokens in pieces:
            at, size = 0, len(ids) // 4
            while at < size:
                if not room:
                    room = min(SEQUENCE_TOKENS, 1 << (left.bit_length() - 1))
                length = min(room, size - at)
                window.pieces.append((doc_id, start + at, ids[4 * at: 4 * (at + length)], doc_tokens))
                at, room, left = at + length, room - length, left - length
                if not room:
                    self._emit(window)
                    window = _Window()

    def take(self) -> pa.RecordBatch:
        """The finished rows so far."""
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind.type) for column, kind in zip(zip(*rows) if rows else [()] * len(PIECES), PIECES)],
            schema=PIECES)


def _pack(vocabulary: str, end_id: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = encoder(vocabulary), TaskContext.get().partitionId()
        packer, end = BoundedPacker(part, part << 33), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(first, TEXTS_AT_ONCE)
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), own.encode(rows.column("text"))):
                    packer.add(doc_id, 0, ids + end, len(ids) // 4 + 1)
                yield packer.take()
        packer.leave()
        yield packer.take()
    return pack


def _merge(key: tuple, table: pa.Table) -> pa.Table:
    packer = BoundedPacker(-1, MERGED_SEQUENCES + (key[0].as_py() << 33))
    for row in table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
        packer.add(row["doc_id"], row["start"], row["ids"], row["doc_tokens"])
    packer.close()
    return pa.Table.from_batches([packer.take()])


def pack_documents(documents: DataFrame, vocabulary_path: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Pack all documents' token ids, each with an end id, into sequences of 2048.

    Returns one row per piece of a document: doc_id, start (its document's ids before
    it), length, ids_crc32, doc_tokens, sequence_id, offset (its place in the sequence)
    and ids (little-endian unsigned 32-bit integers).  Every id lies in one piece.

    Each partition keeps 32 windows open and places a document where it fits best.
    When it fits nowhere, its beginning completes the fullest window.  The windows left
    open at the end of a partition are merged with those of up to 255 others; what then
    remains goes to sequences whose lengths are powers of two, so nothing is padded.

    Null and empty texts are packed as their end id.  A repeated row is packed again; a
    null doc_id stays null.  Extra columns are ignored.
    """
    pieces = stored(documents.select(F.col("doc_id").cast("long"), "text")
                    .mapInArrow(_pack(read_vocabulary(vocabulary_path), end_id), PIECE_COLUMNS))
    merged = (pieces.where("open").withColumn("merge_group", F.floor(F.col("part") / MERGED_PARTITIONS))
              .groupBy("merge_group").applyInArrow(_merge, PIECE_COLUMNS))
    return pieces.where("NOT open").unionAll(merged).drop("part", "open")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of the whole ``documents`` table lies in the packed sequences."""
    return pack_documents(read_table(spark, root, "documents")).drop("ids")
