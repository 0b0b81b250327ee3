"""Timelines without overlaps: of all intervals of a key that hold an instant, the best one is in force.

The intervals of a key pass through one task in order of their starts. That task keeps only those that
hold the current instant in a heap, so its memory follows the overlap at one time, not the rows of a key.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F



class Sweep:
    """Spans of one key, as ``(start, end, name, score)``; starts must not decrease."""

    def __init__(self) -> None:
        self.heap: list[tuple[float, float, str, float]] = []
        self.spans: list[tuple[float, float, str, float]] = []
        self.now = -math.inf

    def _settle(self) -> None:
        """Notes which interval is in force from now on."""
        while self.heap and self.heap[0][3] <= self.now:
            heapq.heappop(self.heap)
        best = (self.heap[0][2], -self.heap[0][0]) if self.heap else None
        last = self.spans[-1] if self.spans and self.spans[-1][1] == math.inf else None
        if last and last[2:] == best:
            return
        if last:
            self.spans[-1] = (last[0], self.now, *last[2:])
        if best:
            self.spans.append((self.now, math.inf, *best))

    def move(self, to: float) -> None:
        """Lets intervals end one after another up to the instant ``to``."""
        if to > self.now:
            self._settle()
            while self.heap and self.heap[0][3] < to:
                self.now = self.heap[0][3]
                self._settle()
            self.now = to

    def add(self, start: float, end: float, name: str, score: float) -> None:
        self.move(start)
        heapq.heappush(self.heap, (-score, -start, name, end))

    def closed(self) -> list[tuple[float, float, str, float]]:
        """Spans that no later interval can change, which are then forgotten."""
        keep = 1 if self.spans and self.spans[-1][1] == math.inf else 0
        done, self.spans = self.spans[:len(self.spans) - keep], self.spans[len(self.spans) - keep:]
        return done


def _spans(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.RecordBatch]:
    names = [*(f"key{i}" for i in range(n_keys)), "start", "end", "name", "score"]

    def told(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        types = [*[pa.string()] * n_keys, pa.int64(), pa.int64(), pa.string(), pa.float64()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    def of(key: tuple, spans: list[tuple]) -> list[tuple]:
        return [(*key, int(a), None if b == math.inf else int(b), name, score) for a, b, name, score in spans]

    key, sweep = None, Sweep()
    for batch in batches:
        out = []
        for *own, start, end, name, score in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own != key:
                if key is not None:
                    sweep.move(math.inf)
                    out += of(key, sweep.spans)
                key, sweep = own, Sweep()
            sweep.add(start, math.inf if end is None else end, name, score)
        out += of(key, sweep.closed()) if key is not None else []
        yield told(out)
    if key is not None:
        sweep.move(math.inf)
        yield told(of(key, sweep.spans))


def best_in_force(intervals: DataFrame, keys: Sequence[str], start: str, end: str, name: str, score: str) -> DataFrame:
    """``keys, valid_from, valid_to, name, score``: one row per longest span with one ``name`` and ``score`` in force.

    An interval holds its ``start`` but not its ``end``; a NULL end is open. The highest ``score`` is the best,
    then the latest start, then the smallest name. NULL keys count as one key; instants that no interval holds
    are in no span. Intervals that end where they start, or before, and those without start, name or score don't count.
    """
    known = intervals.filter(F.col(start).isNotNull() & F.col(name).isNotNull() & F.col(score).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start))))
    schema = ", ".join([*(f"key{i} string" for i in range(len(keys))), "start long, end long, name string, score double"])
    rows = known.select(*(F.col(k).cast("string").alias(f"key{i}") for i, k in enumerate(keys)), F.unix_micros(start).alias("start"),
                        F.unix_micros(end).alias("end"), F.col(name).alias("name"), F.col(score).cast("double").alias("score"))
    by_key = [f"key{i}" for i in range(len(keys))]
    spans = rows.repartition(*by_key).sortWithinPartitions(*by_key, "start").mapInArrow(lambda batches: _spans(batches, len(by_key)), schema)
    return spans.select(*(F.col(f"key{i}").alias(k) for i, k in enumerate(keys)), F.timestamp_micros("start").alias("valid_from"),
                        F.timestamp_micros("end").alias("valid_to"), F.col("name").alias(name), F.col("score").alias(score))
