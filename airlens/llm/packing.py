"""Packing documents into training sequences of equal capacity with almost no padding.

A document longer than a sequence first fills whole sequences of its own. What
is left over is gathered into groups that fill `windows` sequences, and each
group is divided by Karmarkar-Karp multiway differencing: every remainder
starts as a partial partition of its own; the two with the largest imbalance
are merged again and again, the fullest window of one joining the emptiest of
the other. The near-equal windows that result are then brought down to the
capacity by cutting the surplus off a window's last pieces and moving it to
windows with room. The number of windows is fixed from the start: the smallest
that holds a group's tokens.

Each task packs the documents of its own input partition. There is no shuffle,
a retried task gives the same sequences, and only a partition's last group has
padding: less than one sequence in all.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from airlens.llm.encoding import encoder, with_end
from airlens.llm.text import slices

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Indexes of `sizes` divided into `windows` groups of near-equal sums."""
    heap = []
    for k, size in enumerate(sizes):
        partial = [(0, ())] * (windows - 1) + [(size, (k, ()))]
        heap.append((-size, k, partial))
    heapq.heapify(heap)
    label = len(sizes)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        merged = sorted(((x + y, (p, q)) for (x, p), (y, q) in zip(a, reversed(b))), key=lambda w: w[0])
        low = merged[0][0]  # only differences matter from here on
        heapq.heappush(heap, (low - merged[-1][0], label, [(x - low, p) for x, p in merged]))
        label += 1
    return [_leaves(tree) for _, tree in heap[0][2]] if heap else [[] for _ in range(windows)]


def _leaves(tree) -> list[int]:
    found, todo = [], [tree]
    while todo:
        node = todo.pop()
        if node and isinstance(node[0], int):
            found.append(node[0])
        else:
            todo.extend(node)
    return sorted(found)


def fill(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of (item, start, length) that hold every item whole or cut, none above the capacity."""
    count = -(-sum(sizes) // capacity)
    windows = [[(k, 0, sizes[k]) for k in group] for group in difference(sizes, count)]
    surplus = []
    for window in windows:
        over = sum(length for _, _, length in window) - capacity
        while over > 0:
            item, start, length = window.pop()
            moved = min(over, length)
            if moved < length:
                window.append((item, start, length - moved))
            surplus.append((item, start + length - moved, moved))
            over -= moved
    for window in windows:
        room = capacity - sum(length for _, _, length in window)
        while room > 0 and surplus:
            item, start, length = surplus.pop()
            window.append((item, start, min(room, length)))
            if length > room:
                surplus.append((item, start + room, length - room))
            room -= min(room, length)
    return windows


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0, windows: int = 16
) -> DataFrame:
    """Pieces of the documents' ids, each with its place in a sequence of at most `capacity` ids.

    `docs` needs doc_id and text. A document is its ids followed by `end_id`; a
    null or empty text is the end id alone. Rows that repeat are packed each
    for itself, a null doc_id stays null, other columns are ignored and an
    empty table gives no pieces. `ids` holds a piece's ids as little-endian
    unsigned 32-bit integers; offsets in a sequence are gapless from 0.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        sequence = TaskContext.get().partitionId() << 40
        pool: list[tuple] = []
        pooled = 0

        def place(group: list[tuple]) -> list[tuple]:
            nonlocal sequence
            rows = []
            for window in fill([stop - start for _, _, start, stop in group], capacity):
                offset = 0
                for k, cut, length in window:
                    doc, ids, start, _ = group[k]
                    at = start + cut
                    rows.append((doc, at, length, ids[4 * at : 4 * (at + length)], len(ids) // 4, sequence, offset))
                    offset += length
                sequence += 1
            return rows

        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                every, offsets = with_end(*encode(part["text"]), end_id)
                every, offsets = every.astype("<u4").tobytes(), offsets.tolist()
                for doc, first, last in zip(part["doc_id"].to_pylist(), offsets, offsets[1:]):
                    ids, n = every[4 * first : 4 * last], last - first
                    whole = n - n % capacity
                    for at in range(0, whole, capacity):
                        rows.append((doc, at, capacity, ids[4 * at : 4 * (at + capacity)], n, sequence, 0))
                        sequence += 1
                    if whole < n:
                        pool.append((doc, ids, whole, n))
                        pooled += n - whole
                    if pooled >= windows * capacity:
                        pooled -= windows * capacity
                        rows += place([*pool[:-1], (doc, ids, whole, n - pooled)])
                        pool = [(doc, ids, n - pooled, n)] if pooled else []
                yield _pieces(rows)
        if pool:
            yield _pieces(place(pool))

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * 7
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
