"""Packing of training examples into sequences under several limits at once.

Each example is a vector: its tokens, the segment that it is, and the tokens
that bear loss. A sequence has a limit for each. The next example of a sequence
is the one that fits and whose vector has the largest dot product with what the
sequence has left, so examples that use up the scarce limit go where that limit
has room. Every task packs the rows of its own partition; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from martwright.llm.frames import only
from martwright.llm.tokenizer import token_ids

#: Examples that a task holds while it packs them.
OPEN_EXAMPLES = 2048
#: Sequence numbers that each partition has of its own.
PARTITION_IDS = 1 << 36


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


class _Sequence:
    """A sequence being filled from the examples at hand."""

    def __init__(self, limits: Limits):
        self.limits = np.array(limits, float)
        self.left = self.limits.copy()
        self.members: list = []

    def best(self, sizes: np.ndarray) -> int | None:
        """The fitting example with the largest dot product of its size and the room left."""
        if not len(sizes):
            return None
        fits = (sizes <= self.left).all(1)
        if not fits.any():
            return None
        score = (sizes / self.limits) @ (self.left / self.limits)
        return int(np.argmax(np.where(fits, score, -1.0)))

    def put(self, member, size: np.ndarray) -> None:
        self.members.append(member)
        self.left -= size


def pack_examples(
    examples: DataFrame,
    limits: Limits = Limits(),
    id_column: str = "example_id",
    tokens_column: str = "n_tokens",
    loss_column: str = "n_loss_tokens",
) -> DataFrame:
    """Place whole examples, such as formatted conversations, into sequences.

    Returns per example: the id, ``sequence_id`` and ``offset``, the tokens
    before it in that sequence. NULL counts are 0. An example beyond a limit by
    itself gets a NULL sequence. Repeated rows are packed one by one.
    """
    rows = only(examples, [id_column, tokens_column, loss_column], ["id", "tokens", "loss"])
    id_type = rows.schema["id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() * PARTITION_IDS
        for batch in batches:
            for lo in range(0, len(batch), OPEN_EXAMPLES):
                part = batch.slice(lo, OPEN_EXAMPLES)
                counts = [part[name].fill_null(0).to_numpy(zero_copy_only=False) for name in ("tokens", "loss")]
                sizes = np.stack([counts[0], np.ones(len(part)), counts[1]], 1).astype(float)
                place = np.full((len(part), 2), -1, np.int64)
                rest = np.flatnonzero((sizes <= np.array(limits)).all(1))
                while len(rest):
                    sequence, offset = _Sequence(limits), 0
                    while (at := sequence.best(sizes[rest])) is not None:
                        row = rest[at]
                        sequence.put(row, sizes[row])
                        place[row] = number, offset
                        offset += int(sizes[row, 0])
                        rest = np.delete(rest, at)
                    number += 1
                columns = [pa.array(place[:, i], mask=place[:, 0] < 0) for i in (0, 1)]
                yield pa.record_batch([part["id"], *columns], names=[id_column, "sequence_id", "offset"])

    return rows.mapInArrow(packed, f"`{id_column}` {id_type}, sequence_id bigint, offset bigint")


def pack_documents(
    documents: DataFrame,
    limits: Limits = Limits(),
    end_id: int = 0,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, end each with ``end_id``, and pack them into sequences that may cut them.

    All tokens bear loss. Full sequences are cut from a document first; what
    remains of the documents is packed by dot product, and when nothing fits
    whole any more, a remainder is cut to fill the sequence. A sequence that is full
    of segments before it is full of tokens, and the last one of a task, are split
    into sequences of 512, 256, ... tokens, lengths that need no padding.

    Returns one row per piece: the id, ``start`` (tokens of the document before
    it), ``length``, ``token_ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset``. NULL and empty texts are the
    end token alone. Repeated ids and NULL ids are packed row by row. Other
    columns are ignored.
    """
    rows = only(documents, [id_column, text_column], ["id", "text"])
    id_type = rows.schema["id"].dataType.simpleString()
    room = min(limits.tokens, limits.loss_tokens)
    names = [id_column, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filler = _Filler(limits, room, TaskContext.get().partitionId() * PARTITION_IDS)
        for batch in batches:
            for i in range(len(batch)):
                filler.add(batch["id"][i].as_py(), _token_ids(batch["text"][i].as_py(), end_id, tokenizer_path))
                if len(filler.rows) >= OPEN_EXAMPLES:
                    yield filler.taken(names, batch.schema.field("id").type)
        filler.finish()
        if filler.rows:
            yield filler.taken(names, batch.schema.field("id").type)

    return rows.mapInArrow(
        packed,
        f"`{id_column}` {id_type}, start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint",
    )


def _token_ids(text: str | None, end_id: int, tokenizer_path: str | None) -> np.ndarray:
    return np.append(token_ids(text or "", tokenizer_path), end_id).astype("<u4")


class _Piece(NamedTuple):
    id: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[_Piece, _Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(start=self.start + length, ids=self.ids[length:])


class _Filler:
    """Fills sequences with the pieces of documents, cutting what doesn't fit."""

    def __init__(self, limits: Limits, room: int, number: int):
        self.limits, self.room, self.number = limits, room, number
        self.waiting: list[_Piece] = []
        self.rows: list[tuple] = []
        self.open = _Sequence(limits)

    def add(self, id_: object, ids: np.ndarray) -> None:
        piece = _Piece(id_, 0, ids, len(ids))
        while len(piece.ids) >= self.room:
            full, piece = piece.cut(self.room)
            self._emit([full])
        if len(piece.ids):
            self.waiting.append(piece)
        if len(self.waiting) >= OPEN_EXAMPLES:
            self._pack()

    def _pack(self) -> None:
        """Place all waiting pieces; the last sequence stays open."""
        length = np.array([len(piece.ids) for piece in self.waiting], float)
        sizes = np.stack([length, np.ones(len(length)), length], 1)
        rest = np.arange(len(sizes))
        while len(rest):
            at = self.open.best(sizes[rest])
            if at is None and self.open.left.min() >= 1:
                at = int(np.argmax(sizes[rest, 0]))
                row, room = rest[at], int(min(self.open.left[0], self.open.left[2]))
                head, self.waiting[row] = self.waiting[row].cut(room)
                self.open.put(head, np.array([room, 1, room]))
                sizes[row, [0, 2]] -= room
            elif at is not None:
                self.open.put(self.waiting[rest[at]], sizes[rest[at]])
                rest = np.delete(rest, at)
            if self.open.left.min() < 1:
                self._close()
        self.waiting = []

    def finish(self) -> None:
        """Place what is waiting and close the last sequence."""
        if self.waiting:
            self._pack()
        self._close()

    def _close(self) -> None:
        """Hand on the open sequence: as it is when full, else in lengths that are powers of two."""
        members, total = self.open.members, sum(len(piece.ids) for piece in self.open.members)
        if total == self.limits.tokens:
            self._emit(members)
            total = 0
        while total:
            length, part = 1 << (total.bit_length() - 1), []
            total -= length
            while length:
                piece, *members = members
                head, tail = piece.cut(min(length, len(piece.ids)))
                part.append(head)
                length -= len(head.ids)
                if len(tail.ids):
                    members = [tail, *members]
            self._emit(part)
        self.open = _Sequence(self.limits)

    def _emit(self, pieces: list[_Piece]) -> None:
        offset = 0
        for piece in pieces:
            n = len(piece.ids)
            self.rows.append((piece.id, piece.start, n, piece.ids.tobytes(), piece.doc_tokens, self.number, offset))
            offset += n
        self.number += 1

    def taken(self, names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
        types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        rows, self.rows = self.rows, []
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
