"""Packing documents into training sequences under several limits at once.

Vector bin packing: a piece of a document weighs its tokens, one segment and
its loss-bearing tokens, and a sequence has a capacity in each.  The open
sequence takes, again and again, the waiting piece whose weights have the
largest dot product with the room left, among those that fit.  Documents may
be cut: one longer than a sequence fills sequences of its own first, and when
no waiting piece fits, the best one is cut to fill the rest.

Each task packs the documents it reads, so nothing is shuffled.  Only its last
sequence can stay short; that one is cut at powers of two, lengths that need
no padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.tokens import ID_BYTES, encoder

MAX_TOKENS = 1024        # a power of two
MAX_SEGMENTS = 64
END_ID = 0
WAITING = 512            # pieces to choose from
_ROWS = 4096             # pieces handed back at once

SCHEMA = ("doc_id long, start long, length long, doc_tokens long, loss_tokens long, "
          "sequence_id long, offset long, ids binary")
_ARROW = pa.schema([(name, pa.binary() if name == "ids" else pa.int64())
                    for name in (part.split()[0] for part in SCHEMA.split(", "))])


class Piece:
    """Consecutive ids of one document, of which the first ``prompt`` bear no loss."""

    __slots__ = ("doc_id", "doc_tokens", "start", "ids", "length", "prompt")

    def __init__(self, doc_id, doc_tokens: int, start: int, ids: bytes, prompt: int):
        self.doc_id, self.doc_tokens, self.start, self.ids = doc_id, doc_tokens, start, ids
        self.length = len(ids) // ID_BYTES
        self.prompt = min(prompt, self.length)

    def weight(self) -> tuple[int, int, int]:
        return self.length, 1, self.length - self.prompt

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * ID_BYTES
        return (Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:at], self.prompt),
                Piece(self.doc_id, self.doc_tokens, self.start + length, self.ids[at:],
                      max(0, self.prompt - length)))


class Packer:
    """Turns a stream of pieces into sequences, each a list of pieces."""

    def __init__(self, max_tokens: int, max_segments: int, max_loss: int):
        self.limits = np.array([max_tokens, max_segments, max_loss], float)
        self.weights = np.zeros((WAITING, 3))
        self.pieces: list[Piece | None] = [None] * WAITING
        self.free = list(range(WAITING))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take a piece in; yields the sequences that this completes."""
        while (fits := self._fitting(piece, self.limits)) < piece.length or fits == self.limits[0]:
            full, piece = piece.cut(fits)
            yield [full]
            if not piece.length:
                return
        if not self.free:
            yield self._fill()
        self._wait(self.free.pop(), piece)

    def finish(self) -> Iterator[list[Piece]]:
        """The sequences left; a short last one is cut at powers of two."""
        while len(self.free) < WAITING:
            sequence = self._fill()
            if len(self.free) < WAITING:
                yield sequence
                continue
            total = sum(p.length for p in sequence)
            while total:
                room, part = 1 << (total.bit_length() - 1), []
                total -= room
                while room:
                    piece = sequence.pop(0)
                    if piece.length > room:
                        piece, rest = piece.cut(room)
                        sequence.insert(0, rest)
                    part.append(piece)
                    room -= piece.length
                yield part

    @staticmethod
    def _fitting(piece: Piece, room: np.ndarray) -> int:
        """How many of the piece's first ids fit."""
        return int(min(piece.length, room[0], piece.prompt + room[2]))

    def _wait(self, slot: int, piece: Piece) -> None:
        self.pieces[slot], self.weights[slot] = piece, piece.weight()

    def _take(self, slot: int) -> Piece:
        piece, self.pieces[slot], self.weights[slot] = self.pieces[slot], None, 0
        self.free.append(slot)
        return piece

    def _fill(self) -> list[Piece]:
        room, sequence = self.limits.copy(), []
        while room[0] > 0 and room[1] > 0 and len(self.free) < WAITING:
            worth = self.weights @ (room / self.limits ** 2)
            fits = (self.weights <= room).all(axis=1) & (self.weights[:, 0] > 0)
            if fits.any():
                piece = self._take(int(np.argmax(np.where(fits, worth, -1))))
            else:
                slot = int(np.argmax(worth))
                length = self._fitting(self.pieces[slot], room)
                if not length:
                    break
                piece, rest = self._take(slot).cut(length)
                self._wait(self.free.pop(), rest)
            sequence.append(piece)
            room -= piece.weight()
        return sequence


def pack(docs: DataFrame, tokenizer: str, end_id: int = END_ID, max_tokens: int = MAX_TOKENS,
         max_segments: int = MAX_SEGMENTS, max_loss: int | None = None,
         prompt: str | None = None) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text); one row per piece.

    ``tokenizer`` is the content of a tokenizers JSON file.  A document's ids
    are those of its text, without special tokens, then ``end_id``.
    ``prompt`` names a text column to put before the text; its tokens bear no
    loss, all others do.  ``max_loss`` bounds the loss-bearing tokens of a
    sequence (default: no bound beside ``max_tokens``).

    Columns: doc_id, start (ids of the document before the piece), length,
    doc_tokens, loss_tokens, sequence_id, offset (in the sequence, gapless
    from 0) and ids (little-endian unsigned 32-bit integers).  Null and empty
    texts are documents of the end id alone; null and repeated doc_ids are
    kept as they are.
    """
    if max_tokens & (max_tokens - 1) or min(max_tokens, max_segments, max_loss or 1) < 1:
        raise ValueError("max_tokens must be a power of two and every limit at least 1")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(tokenizer) as encode:
            yield from packed(batches, encode)

    def packed(batches: Iterator[pa.RecordBatch], encode: Callable) -> Iterator[pa.RecordBatch]:
        packer = Packer(max_tokens, max_segments, max_loss or max_tokens)
        end = end_id.to_bytes(ID_BYTES, "little")
        number = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def sequences():
            for batch in batches:
                for doc_id, text, before in zip(*batch.columns):
                    head = encode(before.as_py())
                    ids = head + encode(text.as_py()) + end
                    yield from packer.add(Piece(doc_id.as_py(), len(ids) // ID_BYTES, 0, ids,
                                                len(head) // ID_BYTES))
            yield from packer.finish()

        for sequence in sequences():
            offset = 0
            for p in sequence:
                rows.append((p.doc_id, p.start, p.length, p.doc_tokens, p.length - p.prompt,
                             number, offset, p.ids))
                offset += p.length
            number += 1
            if len(rows) >= _ROWS:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), _ARROW.types)),
                                                 schema=_ARROW)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), _ARROW.types)),
                                             schema=_ARROW)

    before = F.col(prompt) if prompt else F.lit(None).cast("string")
    return docs.select("doc_id", "text", before.alias("before")).mapInArrow(run, SCHEMA)
