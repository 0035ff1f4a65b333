"""Packs tokenised documents into fixed-length sequences by bounded-space best fit.

Every task keeps a fixed number of open sequences in a bitset keyed by free space. A piece
goes into the fullest sequence that still holds it; when a new one is needed and none may be
opened, the fullest closes first. Pieces arrive in windows, longest first. Documents never
leave the task that reads them, so nothing is shuffled and memory is one window of pieces.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Splits text into the pieces whose bytes the byte-level vocabulary merges.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
OPEN_SEQUENCES = 8192
WINDOW_PIECES = 16384
#: Placed pieces that leave a task in one batch.
PIECES_AT_ONCE = 1024
#: Sequences that one run of documents may fill, as a power of two.
RUN_BITS = 20
PIECE_SCHEMA = "doc_id long, piece int, start long, ids binary, sequence_id long, offset long"


@lru_cache(maxsize=2)
def byte_encoder(path: str):
    """An encoder for a byte-level BPE file in JSON form, whose ids are in merge order.

    A special token that stands in a text becomes its single id when encoded with
    ``allowed_special="all"``.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class OpenSequences:
    """At most ``limit`` open sequences of ``size`` tokens; bit f of ``free`` is set if one has f tokens left."""

    def __init__(self, size: int, limit: int, first_id: int):
        self.size, self.limit, self.next_id = size, limit, first_id
        self.free, self.count = 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]

    def _take(self, space: int) -> int:
        held = self.by_free[space]
        sequence = held.pop()
        if not held:
            self.free &= ~(1 << space)
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece, and the piece's offset in it."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.count >= self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            space, sequence = self.size, self.next_id
            self.next_id += 1
        if space > length:
            self.by_free[space - length].append(sequence)
            self.free |= 1 << (space - length)
            self.count += 1
        return sequence, self.size - space


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2, place: Column | None = None) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, ids, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers. A document is its
    text's ids and ``end_id``; one longer than ``size`` is cut so that only its first piece is
    shorter than ``size``. A null or empty text is the end id alone. ``tokenizer`` is the path
    of a byte-level BPE file that every executor can read. Repeated rows are packed each.

    ``place`` numbers the documents in the order in which they stand in ``docs``, below 2 ** 43.
    Each run of consecutive places then has sequences of its own, and they are numbered in the order
    of the runs. Without it, a task packs all that it reads together.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer)
        # Each task numbers its sequences in a range of its own.
        bins = OpenSequences(size, OPEN_SEQUENCES, TaskContext.get().partitionId() << 36)
        waiting: list[tuple] = []
        expected = None

        def placed() -> Iterator[pa.RecordBatch]:
            """Empties the window, longest pieces first; each is let go once its batch has left."""
            waiting.sort(key=lambda p: -len(p[3]))
            waiting.reverse()
            types = (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
            while waiting:
                rows = []
                while waiting and len(rows) < PIECES_AT_ONCE:
                    piece = waiting.pop()
                    rows.append((*piece, *bins.place(len(piece[3]) // 4)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)],
                    ["doc_id", "piece", "start", "ids", "sequence_id", "offset"])

        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                doc_id, text, at = (value.as_py() for value in row)
                if at is not None:
                    if at != expected:
                        yield from placed()
                        bins = OpenSequences(size, OPEN_SEQUENCES, at << RUN_BITS)
                    expected = at + 1
                ids = np.append(encoder.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                start = 0
                for piece, end in enumerate(range((len(ids) - 1) % size + 1, len(ids) + 1, size)):
                    waiting.append((doc_id, piece, start, ids[start:end].tobytes()))
                    start = end
                if len(waiting) >= WINDOW_PIECES:
                    yield from placed()
        yield from placed()

    place = F.lit(None) if place is None else place
    return docs.select("doc_id", "text", place.cast("long").alias("place")).mapInArrow(pack, PIECE_SCHEMA)
