"""Pack tokenised documents into training sequences of one length with hardly any padding.

Each task packs its own documents online by the sum-of-squares rule. Windows of ``length`` tokens are
described by a level array: how many windows are filled up to each level. A document goes to the level
that keeps the sum of the squared counts smallest, which keeps a mix of gaps open for later documents.
Documents longer than a window fill whole windows first. Windows still open at the end are cut up and
joined into full ones; what remains after that forms sequences whose lengths are powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from oreline.llm.text import slices
from oreline.llm.tokens import encoder, share_vocabulary

LENGTH = 2048
#: Open windows kept in memory by a task; with more, they are joined into full ones at once.
MAX_OPEN = 2000
#: Text encoded at a time by a task; its pieces take some twenty times as much memory.
AT_ONCE = 1 << 20
SCHEMA = ("{id} {type}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
          "`offset` bigint, ids binary")

#: A piece: document id, its first token's position in the document, the document's length, the ids.
Piece = tuple[object, int, int, np.ndarray]


class SumOfSquares:
    """Windows filled online; ``place`` returns the windows that a document completes."""

    def __init__(self, length: int = LENGTH, max_open: int = MAX_OPEN):
        self.length, self.max_open, self.open = length, max_open, 0
        self.count = np.zeros(length + 1, np.int64)
        self.windows: dict[int, list[list[Piece]]] = {}

    def level_for(self, size: int) -> int:
        """The level (0: a new window) at which ``size`` tokens keep the squared counts smallest."""
        before, after = self.count[:self.length - size + 1], self.count[size:self.length + 1]
        cost = np.where(before > 0, 1 - 2 * before, 2 * self.length + 2 * self.max_open) + 2 * after + 1
        cost[0] = 2 * after[0] + 1
        if size < self.length:
            cost[-1] -= 2 * after[-1] + 1  # a full window is no longer counted
        return len(cost) - 1 - int(np.argmin(cost[::-1]))

    def place(self, doc_id: object, ids: np.ndarray) -> list[list[Piece]]:
        full, total = [], len(ids)
        at = total - total % self.length
        for start in range(0, at, self.length):
            full.append([(doc_id, start, total, ids[start:start + self.length])])
        size = total - at
        if size:
            level = self.level_for(size)
            window = []
            if level:
                window = self.windows[level].pop()
                self.count[level] -= 1
                self.open -= 1
            window.append((doc_id, at, total, ids[at:].copy()))  # a view would keep the whole document in memory
            if level + size == self.length:
                full.append(window)
            else:
                self.windows.setdefault(level + size, []).append(window)
                self.count[level + size] += 1
                self.open += 1
        if self.open > self.max_open:
            full += self.join(last=False)
        return full

    def join(self, last: bool = True) -> list[list[Piece]]:
        """Close all open windows: cut their pieces into full windows and, at last, powers of two."""
        pieces = [p for level in sorted(self.windows, reverse=True) for w in self.windows[level] for p in w]
        left = sum(len(p[3]) for p in pieces)
        self.windows, self.open = {}, 0
        self.count[:] = 0
        out: list[list[Piece]] = []
        room, rest = 0, pieces[::-1]
        while rest:
            if not room:
                if left < self.length and not last:
                    break
                room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
                left -= room
                out.append([])
            doc_id, start, total, ids = rest.pop()
            out[-1].append((doc_id, start, total, ids[:room]))
            if len(ids) > room:
                rest.append((doc_id, start + room, total, ids[room:]))
            room -= min(room, len(ids))
        if rest:  # less than one window: it stays open
            size = sum(len(p[3]) for p in rest)
            self.windows, self.open = {size: [rest[::-1]]}, 1
            self.count[size] = 1
        return out


def pack(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
         end_id: int = 1, length: int = LENGTH) -> DataFrame:
    """Encode documents, end each with ``end_id`` and pack them; one row per piece of a sequence.

    Every token lies in exactly one piece. ``start`` is the piece's position in its document, ``offset``
    its position in the sequence; pieces of a sequence leave no gap. ``ids`` holds little-endian unsigned
    32-bit integers. A sequence that is neither ``length`` long nor a power of two does not occur. A null
    or empty text gives the end token alone; repeated ids are packed as separate documents. Other columns
    of ``docs`` are ignored. Sequence ids are unique, not dense: task number and count within the task.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary)
    source = docs.select(docs[id_column], docs[text_column].cast("string"))
    source = source.toDF("id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(shared.value).encode, SumOfSquares(length)
        number = TaskContext.get().partitionId() << 36

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            columns: list[list] = [[] for _ in range(7)]
            for pieces in sequences:
                offset = 0
                for doc_id, start, total, ids in pieces:
                    for column, value in zip(columns, (doc_id, start, len(ids), total, number, offset, ids.tobytes())):
                        column.append(value)
                    offset += len(ids)
                number += 1
            kinds = [id_type] + [pa.int64()] * 5 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        id_type = pa.int64()
        names = [id_column, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in batches:
            id_type = batch.schema.field("id").type
            for part in slices(batch, "text", AT_ONCE):
                full = []
                texts = part.column("text").to_pylist()
                for doc_id, ids in zip(part.column("id").to_pylist(), encode(texts)):
                    full += packer.place(doc_id, np.append(ids, np.uint32(end_id)))
                if full:
                    yield rows(full)
        if packer.open:
            yield rows(packer.join())

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, SCHEMA.format(id=f"`{id_column}`", type=kind))
