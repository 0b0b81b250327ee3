"""Compresses vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, so all distances are exact and reruns on any cluster agree. A part
position's codebook starts as the parts of the vectors of smallest id; each round assigns all parts and
moves every entry to the mean of its parts, rounded down.

The nearest entry is found in a geometric near-neighbour access tree over the entries: each node has
split points, its other entries belong to the nearest of them, and every split point knows how near and
how far the entries of each child are from it. By the triangle inequality a query's distances to the
split points rule out whole children. Ranges are rounded outwards and a child goes only if it is
strictly too far, so no tie is lost; ties are settled on whole squared distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root

#: Components up to this size have exact squared distances in double precision.
_EXACT = 1 << 22
#: Components beyond this size are refused, as sums of their squares could exceed 64 bits.
_LARGEST = 1 << 27
_ROUNDING = 1e-9


def squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact for whole numbers in either of the two number types that are used here."""
    return (queries * queries).sum(axis=1)[:, None] - 2 * (queries @ points.T) + (points * points).sum(axis=1)


class EntryTree:
    """Nearest entry of whole-number vectors; ``numbers`` are the entries' own numbers in the codebook."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None, splits: int = 12, leaf: int = 24):
        self.numbers = np.arange(len(entries)) if numbers is None else numbers
        self.children: list[EntryTree] = []
        if len(entries) <= leaf:
            self.points = entries
            return
        chosen = [0]
        nearest = squared_distances(entries, entries[:1])[:, 0]
        while len(chosen) < splits:  # each split point is as far as possible from those before
            nearest[chosen] = -1
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squared_distances(entries, entries[chosen[-1:]])[:, 0])
        chosen.sort()
        self.points = entries[chosen]
        apart = squared_distances(entries, self.points)
        rest = np.setdiff1d(np.arange(len(entries)), chosen)
        owner = apart[rest].argmin(axis=1)
        self.owners = [j for j in range(splits) if (owner == j).any()]
        distance = np.sqrt(apart.astype(np.float64))
        self.low = np.array([distance[rest[owner == j]].min(axis=0) for j in self.owners]) * (1 - _ROUNDING)
        self.high = np.array([distance[rest[owner == j]].max(axis=0) for j in self.owners]) * (1 + _ROUNDING)
        self.children = [EntryTree(entries[rest[owner == j]], self.numbers[rest[owner == j]], splits, leaf) for j in self.owners]
        self.numbers = self.numbers[chosen]

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each query's nearest entry, the lowest of equally near ones, and its squared distance."""
        best, number = np.full(len(queries), np.iinfo(np.int64).max), np.full(len(queries), -1)
        self._search(queries, np.arange(len(queries)), best, number)
        return number, best

    def _search(self, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, number: np.ndarray) -> None:
        apart = squared_distances(queries[rows], self.points)
        first = apart.argmin(axis=1)
        found, at = apart[np.arange(len(rows)), first].astype(np.int64), self.numbers[first]
        better = (found < best[rows]) | ((found == best[rows]) & (at < number[rows]))
        best[rows[better]], number[rows[better]] = found[better], at[better]
        if not self.children:
            return
        distance = np.sqrt(apart.astype(np.float64))
        own = [first == j for j in self.owners]
        # A query's own region first: what it finds there rules out most of the others.
        for mine in (True, False):
            for child, inside, low, high in zip(self.children, own, self.low, self.high, strict=True):
                some = np.flatnonzero(inside == mine)
                reach = np.sqrt(best[rows[some]].astype(np.float64))[:, None] * (1 + _ROUNDING)
                near = ((distance[some] - reach <= high) & (distance[some] + reach >= low)).all(axis=1)
                if near.any():
                    child._search(queries, rows[some[near]], best, number)


def _whole(column: pa.Array, length: int, scale: int) -> np.ndarray:
    """Scaled components rounded down, a row for each vector."""
    if len(column) and np.any(np.diff(column.offsets.to_numpy()) != length):
        raise ValueError(f"all vectors must have {length} components")
    out = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(-1, length)
    if np.abs(out).max(initial=0) >= _LARGEST:
        raise ValueError(f"components must be smaller than {_LARGEST // scale}")
    return out if np.abs(out).max(initial=0) < _EXACT else out.astype(np.int64)


def _assign(batches: Iterator[pa.RecordBatch], books: np.ndarray, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Each batch with its parts, their entries' numbers and squared distances; parts come first."""
    wide = np.abs(books).max(initial=0) >= _EXACT
    trees = [EntryTree(book) for book in books]
    for batch in batches:
        vectors = _whole(batch.column("vector"), books.shape[0] * books.shape[2], scale)
        parts = np.ascontiguousarray(vectors.reshape(-1, books.shape[0], books.shape[2]).transpose(1, 0, 2))
        parts = parts.astype(np.int64) if wide else parts
        found = [tree.nearest(part) for tree, part in zip(trees, parts, strict=True)]
        yield batch, parts, np.array([n for n, _ in found]), np.array([d for _, d in found])


def _sum(batches: Iterator[pa.RecordBatch], books: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    """Sums and counts of the parts of each entry, over the partition."""
    n_parts, size, width = books.shape
    sums, counts = np.zeros((n_parts * size, width), np.int64), np.zeros(n_parts * size, np.int64)
    for _, parts, numbers, _ in _assign(batches, books, scale):
        slots = numbers + size * np.arange(n_parts)[:, None]
        np.add.at(sums, slots.ravel(), parts.reshape(-1, width).astype(np.int64))
        counts += np.bincount(slots.ravel(), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], names=["slot", "n", "sums"])


def _encode(batches: Iterator[pa.RecordBatch], books: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    for batch, _, numbers, distances in _assign(batches, books, scale):
        packed = np.ascontiguousarray(numbers.T.astype(np.uint8))
        codes = [row.tobytes().hex() for row in packed]
        yield pa.record_batch([batch.column("id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(distances.sum(axis=0))],
                              names=["id", "label", "code", "error"])


def learn_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> np.ndarray:
    """Codebooks by part, entry and position, from all rows of ``id, vector``; no vector may be NULL.

    The driver gets ``entries`` vectors to start from, and one sum for each entry and part in each round.
    """
    first = vectors.select("id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).toArrow()
    if not first.num_rows:
        return np.zeros((parts, 0, 0), np.int64)
    column = first.column("vector").combine_chunks()
    length = len(column[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components don't fall into {parts} equal parts")
    books = _whole(column, length, scale).astype(np.int64).reshape(-1, parts, length // parts).transpose(1, 0, 2)
    for _ in range(rounds):
        sums = (vectors.select("vector").mapInArrow(partial(_sum, books=books, scale=scale), "slot long, n long, sums array<long>")
                .groupBy("slot").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(books.shape[2]))).toArrow())
        slot, n, *totals = (c.to_numpy() for c in sums.columns)
        flat = books.reshape(-1, books.shape[2]).copy()
        flat[slot] = np.array(totals).T // n[:, None]
        books = flat.reshape(books.shape)
    return books


def compress(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """``(id, code, error, label_error, codebooks_sha256)`` of all ``rows`` of ``id, vector, label`` that have a vector.

    A vector that is NULL or empty, or holds a NULL or non-finite component, is left out. ``code`` has two
    hexadecimal digits for each part. ``error`` is the squared distance between the vector and its code,
    ``label_error`` the sum of it over all rows of one label, NULL being one too. Repeated ids each have
    their row; with fewer than ``entries`` rows the codebooks are smaller. At most 256 entries fit a code.
    """
    checkpoint_root(rows.sparkSession)
    finite = "size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    kept = rows.select("id", "vector", "label").filter(f"vector IS NOT NULL AND {finite}")
    books = learn_codebooks(kept, parts, entries, rounds, scale)
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    coded = kept.mapInArrow(partial(_encode, books=books, scale=scale), f"id {types['id']}, label {types['label']}, code string, error long").checkpoint()
    totals = coded.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error"))
    name = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("__label")))
            .select("id", "code", "error", "label_error", F.lit(name).alias("codebooks_sha256")))
