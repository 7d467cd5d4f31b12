"""Probability of texts under a unigram model of subword pieces.

A word can be cut into pieces of an existing vocabulary in many ways. Its
probability is the sum over all of them of the product of piece probabilities,
found by a forward recursion in log space over the lattice of pieces. Piece
probabilities start from the vocabulary's own scores and are re-estimated from
all training words by expected counts (forward-backward).

Pieces never span two words, so a text's probability is the product over its
words, and each distinct word of the corpus is worked out once. Documents are
taken in bundles that share a small vocabulary of their own. Only these
vocabularies, not every occurrence of every word, are matched with the counts
and probabilities of the whole corpus, which therefore may outgrow any machine.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.sources.storage import new_run_folder

BUNDLE_BYTES = 32 << 20
CELLS = 2_000_000
_SLOTS = 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """The pieces of a sentencepiece vocabulary as bytes, a leading space marking the start of a word."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        found: dict[bytes, float] = {}
        for k in range(model.get_piece_size()):
            if model.is_control(k) or model.is_unknown(k):
                continue
            piece = bytes([int(model.id_to_piece(k)[1:-1], 16)]) if model.is_byte(k) else _as_bytes(model.id_to_piece(k))
            if b" " not in piece[1:]:
                found[piece] = max(found.get(piece, -np.inf), model.get_score(k))
        for byte in range(256):  # any text can be cut into bytes
            found.setdefault(bytes([byte]), min(found.values()))
        self.pieces = sorted(found)
        # Scores of merged pairs are negative ranks; frequencies fall about as one over the rank.
        rank = np.argsort(np.argsort([-found[p] for p in self.pieces], kind="stable"))
        weight = 1.0 / (rank + 10)
        self.start = weight / weight.sum()
        self.longest = max(map(len, self.pieces))
        keys = np.array([self._key(p) for p in self.pieces], np.uint64)
        self.tables = []
        ids = np.arange(len(keys))
        while len(ids):  # pieces whose slot is taken go to a further table
            multiplier = np.uint64(0xD6E8FEB86659FD93 + 2 * len(self.tables))
            slot = (keys[ids] * multiplier) >> np.uint64(64 - _SLOTS)
            _, first = np.unique(slot, return_index=True)
            table = np.full(1 << _SLOTS, -1, np.int32)
            table[slot[first]] = ids[first]
            self.tables.append((multiplier, table))
            ids = np.delete(ids, first)
        self.keys = keys

    @staticmethod
    def _key(piece: bytes) -> int:
        key = 0
        for byte in piece:
            key = (key * int(_BASE) + byte + 1) % (1 << 64)
        return key

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Piece numbers of hashed spans, -1 where there is none."""
        found = np.full(keys.shape, -1, np.int32)
        for multiplier, table in self.tables:
            at = table[(keys * multiplier) >> np.uint64(64 - _SLOTS)]
            found = np.where((at >= 0) & (self.keys[at] == keys), at, found)
        return found


def _as_bytes(piece: str) -> bytes:
    return piece.replace("▁", " ").encode()


def _groups(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of words of equal length, and their bytes after a leading space, a bounded number at a time."""
    sizes = np.array(list(map(len, words)), int)
    order = np.argsort(sizes, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        if len(at):
            size = int(sizes[at[0]])
            step = max(1, CELLS // (size + 1) ** 2)
            for k in range(0, len(at), step):
                part = at[k : k + step]
                text = np.frombuffer(b"".join(b" " + words[w] for w in part.tolist()), np.uint8)
                yield part, text.reshape(len(part), size + 1).astype(np.uint64) + np.uint64(1)


def _spans(text: np.ndarray, pieces: Pieces) -> list[np.ndarray]:
    """For each piece length from 1: the piece at every position, -1 where there is none."""
    key, found = np.zeros_like(text), []
    for size in range(1, min(pieces.longest, text.shape[1]) + 1):
        key = key[:, : text.shape[1] - size + 1] * _BASE + text[:, size - 1 :]
        found.append(pieces.find(key))
    return found


def _forward(spans: list[np.ndarray], weights: np.ndarray, width: int) -> np.ndarray:
    """Log-probability of everything up to each position; `weights` ends with -inf for missing pieces."""
    reach = np.full((width + 1, len(spans[0])), -np.inf)
    reach[0] = 0.0
    for end in range(1, width + 1):
        terms = [reach[end - k] + weights[spans[k - 1][:, end - k]] for k in range(1, min(len(spans), end) + 1)]
        top = np.maximum.reduce(terms)
        reach[end] = top + np.log(sum(np.exp(t - top) for t in terms))
    return reach


def _backward(spans: list[np.ndarray], weights: np.ndarray, width: int) -> np.ndarray:
    reach = np.full((width + 1, len(spans[0])), -np.inf)
    reach[width] = 0.0
    for start in range(width - 1, -1, -1):
        terms = [
            reach[start + k] + weights[spans[k - 1][:, start]] for k in range(1, min(len(spans), width - start) + 1)
        ]
        top = np.maximum.reduce(terms)
        reach[start] = top + np.log(sum(np.exp(t - top) for t in terms))
    return reach


def log10_words(words: list[bytes], pieces: Pieces, probabilities: np.ndarray) -> np.ndarray:
    """log10 of each word's probability summed over all its segmentations."""
    weights = np.append(np.log(probabilities), -np.inf)
    result = np.zeros(len(words))
    for at, text in _groups(words):
        result[at] = _forward(_spans(text, pieces), weights, text.shape[1])[-1]
    return result / np.log(10)


def expected_pieces(words: list[bytes], counts: np.ndarray, pieces: Pieces, probabilities: np.ndarray) -> np.ndarray:
    """How often each piece is expected in words that occur `counts` times."""
    weights = np.append(np.log(probabilities), -np.inf)
    total = np.zeros(len(pieces.pieces) + 1)
    for at, text in _groups(words):
        spans, width = _spans(text, pieces), text.shape[1]
        forward, backward = _forward(spans, weights, width), _backward(spans, weights, width)
        for k, found in enumerate(spans, 1):
            odds = forward[: width - k + 1].T + weights[found] + backward[k:].T - forward[-1][:, None]
            total += np.bincount(found.ravel() % len(total), (np.exp(odds) * counts[at][:, None]).ravel(), len(total))
    return total[:-1]


def _bundles(docs: DataFrame, training: Column) -> DataFrame:
    """Rows of two kinds: documents as numbers of their bundle's words, and the words with their training counts."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, size, rows = TaskContext.get().partitionId() << 24, 0, []
        vocabulary: dict[bytes, int] = defaultdict()
        vocabulary.default_factory = vocabulary.__len__
        counts = np.zeros(1 << 16, np.int64)

        def close() -> Iterator[pa.RecordBatch]:
            yield _documents(rows, bundle)
            words = list(vocabulary)
            for at in range(0, len(words), 50_000):
                part = words[at : at + 50_000]
                yield _rows(
                    bundle=pa.array(np.full(len(part), bundle)),
                    word=pa.array(part, pa.binary()),
                    place=pa.array(np.arange(at, at + len(part), dtype=np.int32)),
                    times=pa.array(counts[at : at + len(part)]),
                )

        for batch in batches:
            for doc, text, learned in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "training"))):
                words = (text or "").encode("utf-8", "surrogatepass").lower().split()
                numbers = np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words))
                places, times = np.unique(numbers, return_counts=True)
                if len(vocabulary) > len(counts):
                    counts = np.concatenate([counts, np.zeros(max(len(counts), len(vocabulary)), np.int64)])
                if learned:
                    counts[places] += times
                # Differences of sorted numbers are small, which compresses well.
                steps = np.diff(places, prepend=0).astype("<u4").tobytes()
                rows.append((doc, learned, len(words) + 1, steps, times.astype("<u4").tobytes()))
                size += len(text or "")
                if len(rows) >= 2_000:
                    yield _documents(rows, bundle)
                    rows = []
                if size >= BUNDLE_BYTES:
                    yield from close()
                    bundle, size, rows = bundle + 1, 0, []
                    vocabulary.clear()
                    counts[:] = 0
        yield from close()

    wanted = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    return wanted.mapInArrow(pack, ", ".join(f"{name} {kind}" for name, (kind, _) in _COLUMNS.items()))


_COLUMNS = {
    "bundle": ("long", pa.int64()),
    "doc_id": ("long", pa.int64()),
    "training": ("boolean", pa.bool_()),
    "n_tokens": ("long", pa.int64()),
    "steps": ("binary", pa.binary()),
    "repeats": ("binary", pa.binary()),
    "word": ("binary", pa.binary()),
    "place": ("int", pa.int32()),
    "times": ("long", pa.int64()),
}


def _rows(**columns: pa.Array) -> pa.RecordBatch:
    size = len(columns["bundle"])
    return pa.RecordBatch.from_arrays(
        [columns.get(name, pa.nulls(size, kind)) for name, (_, kind) in _COLUMNS.items()], list(_COLUMNS)
    )


def _documents(rows: list[tuple], bundle: int) -> pa.RecordBatch:
    names = ("doc_id", "training", "n_tokens", "steps", "repeats")
    columns = zip(*rows) if rows else [()] * len(names)
    arrays = {name: pa.array(c, _COLUMNS[name][1]) for name, c in zip(names, columns)}
    return _rows(bundle=pa.array(np.full(len(rows), bundle)), **arrays)


def score_documents(docs: DataFrame, training: Column, vocabulary: str, rounds: int = 2) -> DataFrame:
    """Word-unigram and subword-lattice scores (log10) of every row of `docs`, learned where `training` holds.

    Words are runs of characters other than ASCII white space with A-Z in lower
    case; every text ends with one end token, so null and empty texts have one
    token. Returns doc_id, training, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (add-half smoothed word frequencies) and score (the
    text's probability over all segmentations). Without training rows, pieces
    keep the vocabulary's weights.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "lattice")
    _bundles(docs, training).write.parquet(f"{folder}/bundles")
    texts, places = (spark.read.parquet(f"{folder}/bundles") for _ in range(2))
    texts = texts.where("n_tokens is not null").select("bundle", "doc_id", "training", "n_tokens", "steps", "repeats")
    places = places.where("word is not null").select("bundle", "word", "place", "times")
    places.groupBy("word").agg(F.sum("times").alias("count")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")

    ends = texts.where("training").count()
    tokens, kinds = words.where("count > 0").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    tokens, kinds = tokens + ends, kinds + (ends > 0)
    pieces = Pieces(vocabulary)
    probabilities, end = pieces.start * 0.99, 0.01
    for _ in range(rounds if ends else 0):
        expected = _expected(words.where("count > 0"), pieces, probabilities) + 0.01
        probabilities, end = expected / (expected.sum() + ends), ends / (expected.sum() + ends)

    def with_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = log10_words(batch["word"].to_pylist(), pieces, probabilities)
            columns = [batch["word"], batch["count"], pa.array(scores, pa.float32())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "count", "lattice"])

    scored = words.mapInArrow(with_scores, "word binary, count long, lattice float")
    known = places.select("bundle", "word", "place").join(scored, "word").select("bundle", "place", "count", "lattice")
    mass = np.log10(tokens + 0.5 * (kinds + 1))

    def add_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        size = known.num_rows
        count, lattice = np.zeros(size, np.int64), np.zeros(size)
        at = known["place"].to_numpy()
        count[at], lattice[at] = known["count"].to_numpy(), known["lattice"].to_numpy()
        base = np.log10(count + 0.5)
        sums = []
        for steps, repeats in zip(rows["steps"].to_pylist(), rows["repeats"].to_pylist()):
            words, times = np.cumsum(np.frombuffer(steps, "<u4"), dtype=np.int64), np.frombuffer(repeats, "<u4")
            sums.append((times @ (count[words] > 0), times @ base[words], times @ lattice[words]))
        seen, base_sum, lattice_sum = np.array(sums, np.float64).reshape(-1, 3).T
        n = rows["n_tokens"].to_numpy()
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "training": rows["training"],
                "n_tokens": n,
                "n_known": seen.astype(np.int64) + (ends > 0),
                "train_tokens": np.full(len(n), tokens),
                "base_score": base_sum + np.log10(ends + 0.5) - n * mass,
                "score": lattice_sum + np.log10(end),
            }
        )

    return (
        texts.groupBy("bundle")
        .cogroup(known.groupBy("bundle"))
        .applyInArrow(
            add_up,
            "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )


def _expected(words: DataFrame, pieces: Pieces, probabilities: np.ndarray) -> np.ndarray:
    """Expected count of every piece over all training words; one number for each piece reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(pieces.pieces))
        for batch in batches:
            total += expected_pieces(batch["word"].to_pylist(), batch["count"].to_numpy(), pieces, probabilities)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

    sums = words.mapInArrow(count, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    result = np.zeros(len(pieces.pieces))
    result[sums["piece"].to_numpy()] = sums["n"].to_numpy()
    return result
