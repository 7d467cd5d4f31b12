"""Ranked lexical search over a stored index, by Block-Max MaxScore.

Documents are indexed in shards, runs of a few megabytes of text. For each term
of a shard the index keeps the documents that hold it, compressed in blocks, and
for each block the highest count of the term and the shortest document, which
bound the score that any document of the block can get from the term.

A search goes through a shard's terms from the highest bound to the lowest. Once
the bounds of the remaining terms together cannot lift a document into the
results, only documents already seen matter: the remaining lists are no longer
read as a whole. A block of theirs is decompressed only if its own bound lets one
of these documents still reach the results. Every task keeps one heap of results
per query over all its shards, and the heaps are merged at the end.

A score sums w * ((10**9 * tf) div (1000 * tf + 12 * m)) over a query's terms,
with m = 75 + (25 * n * N) div L: 100 for a document of average length. All of it
is integer arithmetic, so scores don't depend on how the documents are sharded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.text import ALPHANUMERIC, Words, slices

SHARD_BYTES = 32_000_000
BLOCK = 64
# Queries that are sent to every task at once; more are searched in several rounds.
ROUND = 10_000
# The row of a shard that lists its documents stands under this term.
DOCUMENTS = 0

INDEX = "shard long, term long, documents long, words long, blocks binary, postings binary"
# One per block: last document, highest count, shortest document, and where its compressed postings end.
BLOCK_KIND = np.dtype([("last", "<u4"), ("tf", "<u4"), ("length", "<u4"), ("end", "<u4")])


def _terms(found: Words) -> np.ndarray:
    """A hash of every word, never that of DOCUMENTS."""
    return found.hashes().view(np.int64) | 1


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers from 0 in as few bytes as each needs, seven bits a byte; also where each one ends."""
    values = values.astype(np.uint64)
    sizes = np.ones(len(values), np.int64)
    for bits in range(7, 64, 7):
        more = values >> np.uint64(bits) > 0
        if not more.any():
            break
        sizes += more
    ends = np.cumsum(sizes)
    packed = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    for k in range(int(sizes.max(initial=0))):
        has = sizes > k
        septet = (values[has] >> np.uint64(7 * k)).astype(np.uint8) & 127
        packed[(ends - sizes)[has] + k] = septet | ((sizes[has] > k + 1) * 128).astype(np.uint8)
    return packed, ends


def unpack_numbers(packed: np.ndarray) -> np.ndarray:
    """The numbers that pack_numbers packed."""
    last = np.flatnonzero(packed < 128)
    first = np.concatenate([[0], last[:-1] + 1]) if len(last) else last
    shift = np.arange(len(packed)) - np.repeat(first, last - first + 1)
    return np.add.reduceat((packed & 127).astype(np.int64) << 7 * shift, first) if len(last) else last


def build_index(docs: DataFrame) -> DataFrame:
    """INDEX rows of all documents: one per shard and term, and one per shard for its documents.

    `docs` needs doc_id and text; other columns are ignored. A term is a run of
    letters and digits, with everything outside ASCII counting as a letter; only
    A-Z are lower-cased. Null and empty texts hold no terms. Each row is a
    document of its own, also if its doc_id or text repeats.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size, held = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            for part in slices(batch, "text"):
                found = Words(part["text"], ALPHANUMERIC)
                terms, number = np.unique(_terms(found), return_inverse=True)
                keys, counts = np.unique(number * len(part) + found.owner, return_counts=True)
                ids = np.array([-1 if k is None else k for k in part["doc_id"].to_pylist()], np.int64)
                present = part["doc_id"].is_valid().to_numpy(zero_copy_only=False)
                held.append((terms[keys // len(part)], keys % len(part), counts, ids, present, found.counts))
                size += len(found.data)
                if size > SHARD_BYTES:
                    yield _shard(shard, held)
                    shard, size, held = shard + 1, 0, []
        if held:
            yield _shard(shard, held)

    return docs.select("doc_id", "text").mapInArrow(run, INDEX)


def _shard(shard: int, held: list[tuple]) -> pa.RecordBatch:
    """The rows of one shard; its documents are numbered in the order read."""
    before = np.cumsum([0, *(len(part[3]) for part in held)])
    terms, counts, ids, present, lengths = (np.concatenate([part[k] for part in held]) for k in (0, 2, 3, 4, 5))
    docs = np.concatenate([part[1] + start for part, start in zip(held, before)])
    order = np.argsort(terms, kind="stable")  # documents already ascend
    terms, docs, counts = terms[order], docs[order], counts[order]

    heads = np.flatnonzero(np.diff(terms, prepend=terms[:1] - 1)) if len(terms) else np.empty(0, np.int64)
    sizes = np.diff(np.append(heads, len(terms)))
    place = np.arange(len(terms)) - np.repeat(heads, sizes)
    starts = np.flatnonzero(place % BLOCK == 0)
    gaps = np.diff(docs, prepend=0)
    gaps[starts] = docs[starts]
    packed, ends = pack_numbers(np.stack([gaps, counts], axis=1).ravel())
    blocks = np.empty(len(starts), BLOCK_KIND)
    if len(starts):
        stops = np.append(starts[1:], len(terms))
        blocks["last"], blocks["end"] = docs[stops - 1], ends[2 * stops - 1]
        blocks["tf"] = np.maximum.reduceat(counts, starts)
        blocks["length"] = np.minimum.reduceat(lengths[docs], starts)
    # Ends count from the beginning of a term's own postings.
    first_block = np.searchsorted(starts, heads)
    block_ends = np.append(first_block[1:], len(starts))
    term_ends = blocks["end"][block_ends - 1].astype(np.int64)
    term_starts = np.concatenate([[0], term_ends[:-1]]) if len(heads) else term_ends
    blocks["end"] -= np.repeat(term_starts, block_ends - first_block).astype(np.uint32)

    def binary(own: bytes, data: np.ndarray, ends: np.ndarray) -> pa.Array:
        """`own` and then the pieces of `data` with the given ends."""
        offsets = np.concatenate([[0, len(own)], len(own) + ends]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ends) + 1, [None, pa.py_buffer(offsets), pa.py_buffer(own + data.tobytes())])

    listed = np.stack([lengths, present, ids]).astype("<i8").tobytes()
    columns = [
        pa.array(np.full(len(heads) + 1, shard)),
        pa.array(np.append(DOCUMENTS, terms[heads])),
        pa.array(np.append(np.count_nonzero(lengths), sizes)),
        pa.array(np.append(lengths.sum(), np.add.reduceat(counts, heads) if len(heads) else heads)),
        binary(b"", blocks, BLOCK_KIND.itemsize * block_ends),
        binary(listed, packed, term_ends),
    ]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in INDEX.split(", ")])


def impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score, but for the term's weight."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * m)


class Postings:
    """One term's documents in a shard, decompressed block by block when needed."""

    def __init__(self, blocks: bytes, packed: bytes, relative_length):
        self.blocks, self.packed = np.frombuffer(blocks, BLOCK_KIND), np.frombuffer(packed, np.uint8)
        self.bounds = impact(self.blocks["tf"].astype(np.int64), relative_length(self.blocks["length"].astype(np.int64)))
        self.highest = int(self.bounds.max())
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, k: int, m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and the term's impact on each."""
        if k not in self.known:
            start = int(self.blocks["end"][k - 1]) if k else 0
            self.known[k] = self._unpacked(start, int(self.blocks["end"][k]), [0], m)
        return self.known[k]

    def all(self, m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if -1 not in self.known:
            self.known[-1] = self._unpacked(0, len(self.packed), np.arange(0, len(self.blocks) * BLOCK, BLOCK), m)
        return self.known[-1]

    def _unpacked(self, start: int, end: int, heads, m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gaps, counts = unpack_numbers(self.packed[start:end]).reshape(-1, 2).T
        docs = np.cumsum(gaps)
        # The first gap of each block is the document itself.
        before = np.concatenate([[0], docs])[heads]
        docs -= np.repeat(before, np.diff(np.append(heads, len(docs))))
        return docs, impact(counts, m[docs])


def search_shard(query: list[tuple[int, int]], lists: dict[int, Postings], m: np.ndarray, k: int, least: int):
    """Documents of a shard that can be among the best `k`, with their scores.

    `query` has each term's hash and weight; `least` is the score that a
    document must at least have to enter the results found so far.
    """
    found = [(weight * lists[term].highest, weight, lists[term]) for term, weight in query if term in lists]
    found.sort(key=lambda x: -x[0])
    rest = np.append(np.cumsum([bound for bound, _, _ in found][::-1])[::-1], 0).tolist()  # bounds from each term on
    scores, at = np.zeros(len(m), np.int64), 0
    while at < len(found) and rest[at] >= least:
        _, weight, own = found[at]
        docs, adds = own.all(m)
        scores[docs] += weight * adds
        at += 1
        if at % 4 == 0 and len(m) > k:  # scores only grow, so the k-th best so far will be reached
            least = max(least, int(np.partition(scores, len(m) - k)[len(m) - k]))
    seen = np.flatnonzero(scores + rest[at] >= max(least, 1))
    for position in range(at, len(found)):
        _, weight, own = found[position]
        block, last = np.searchsorted(own.blocks["last"], seen), len(own.blocks) - 1
        limit = np.where(block <= last, weight * own.bounds[np.minimum(block, last)], 0)
        kept = scores[seen] + limit + rest[position + 1] >= least
        seen, block = seen[kept], block[kept]
        for b in np.unique(block[block <= last]).tolist():
            docs, adds = own.block(b, m)
            wanted = seen[block == b]
            place = np.searchsorted(docs, wanted)
            scores[wanted] += np.where(docs[place] == wanted, weight * adds[place], 0)
    return seen, scores[seen]


def query_terms(queries: DataFrame) -> DataFrame:
    """item_id, query (a hash of its text), term and how often the text holds it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = Words(part["text"], ALPHANUMERIC)
                yield pa.RecordBatch.from_arrays(
                    [part["item_id"].take(pa.array(found.owner)), part["query"].take(pa.array(found.owner)), pa.array(_terms(found))],
                    ["item_id", "query", "term"],
                )

    distinct = queries.select(F.col("item_id").cast("long"), F.xxhash64("text").alias("query"), "text").distinct()
    return distinct.mapInArrow(run, "item_id long, query long, term long").groupBy("item_id", "query", "term").agg(F.count("*").alias("times"))


def search(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The `k` best documents for each query: item_id, rank, doc_id, score.

    `index` is a stored table of `build_index`; `queries` needs item_id and text.
    Only documents with a score above 0 are returned. Equal scores rank by
    ascending doc_id, null last. Equal rows of `queries` are searched once, rows
    that share only their item_id get a ranking each, and a text without terms
    has no results; neither has an empty index. Queries are searched ROUND at a time.
    """
    terms = query_terms(queries)
    rounds = -(-queries.count() // ROUND)
    parts = [_heaps(index, terms.where(F.pmod("query", F.lit(rounds)) == r), k) for r in range(rounds)]
    heaps = index.sparkSession.createDataFrame([], HEAPS)
    for part in parts:
        heaps = heaps.unionByName(part)
    best = Window.partitionBy("item_id", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return heaps.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


HEAPS = "item_id long, query long, doc_id long, score long"


def _heaps(index: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """The best documents of each task's shards for one round of queries."""
    totals = index.where(F.col("term") == DOCUMENTS).agg(F.sum("documents"), F.sum("words")).first()
    count, words = (x or 0 for x in totals)
    wanted = F.broadcast(terms.select("term").distinct())  # bounded by the queries of a round
    held = index.join(wanted, "term", "left_semi").groupBy("term").agg(F.sum("documents").alias("documents"))
    asked: dict[tuple, list[tuple[int, int]]] = {}
    for item, query, term, times, documents in terms.join(held, "term").select("item_id", "query", "term", "times", "documents").toLocalIterator():
        weight = times * math.floor(1000 * math.log((2 * count + 2) / (2 * documents + 1)))
        if weight:
            asked.setdefault((item, query), []).append((term, weight))

    def relative_length(lengths: np.ndarray) -> np.ndarray:
        return 75 + 25 * lengths * count // words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[tuple, list[tuple]] = {key: [] for key in asked}
        for (lengths, present, ids), rows in _shards(batches):
            m = relative_length(lengths)
            lists = {term: Postings(blocks, packed, relative_length) for term, blocks, packed in rows}
            for key, query in asked.items():
                heap = heaps[key]
                docs, scores = search_shard(query, lists, m, k, -heap[-1][0] if len(heap) == k else 0)
                best = np.lexsort((ids[docs], present[docs] == 0, -scores))[:k]
                new = zip((-scores[best]).tolist(), (present[docs[best]] == 0).tolist(), ids[docs[best]].tolist())
                heaps[key] = sorted([*heap, *new])[:k]
        rows = [(*key, None if absent else doc, -score) for key, heap in heaps.items() for score, absent, doc in heap]
        columns = zip(*rows) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "query", "doc_id", "score"])

    asked_for = index.join(wanted, "term", "left_semi").unionByName(index.where(F.col("term") == DOCUMENTS))
    by_shard = asked_for.select("shard", "term", "blocks", "postings").repartition("shard")
    return by_shard.sortWithinPartitions("shard", F.col("term") != DOCUMENTS).mapInArrow(run, HEAPS)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Each shard's documents (lengths, whether they have an id, ids) and rows of term, blocks and postings."""
    shard, documents, rows = None, None, []
    for batch in batches:
        for number, term, blocks, packed in zip(*(column.to_pylist() for column in batch.columns)):
            if number != shard:
                if rows:
                    yield documents, rows
                shard, rows = number, []
            if term == DOCUMENTS:
                documents = np.frombuffer(packed, "<i8").reshape(3, -1)
            else:
                rows.append((term, blocks, packed))
    if rows:
        yield documents, rows
