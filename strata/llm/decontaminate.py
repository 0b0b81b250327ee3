"""Finds benchmark items in documents: exact windows of item words, located by their rarest shingle.

A set-containment join with a prefix filter. A window of item words lies in a document only if its
rarest shingle (two neighbouring words) does, so only that one shingle of each window is joined:

1. count in the documents those shingles that benchmark items have;
2. for each window choose its rarest shingle and keep its place in the window;
3. read the documents again and keep the places of chosen shingles with the words around them;
4. join on the shingle, drop windows that would start before or end after the text (positional and
   length bounds), and compare all words of the window exactly.

Neither side is sent to all tasks: tasks get bit sets of fixed size, the rest are joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.prefilter import bit_array, marked
from strata.llm.words import mix, pieces, word_hashes
from strata.session import checkpoint_root


def _shingles(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingle that starts at each word: it and the next word, or it alone at the end of a row."""
    alone = mix(words ^ np.uint64(1))
    out = mix(words + np.append(words[1:], np.uint64(0)) * np.uint64(0x9E3779B97F4A7C15))
    ends = at[1:][np.diff(at) > 0] - 1
    out[ends] = alone[ends]
    return out, alone


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _lists(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Slices of ``values`` as an Arrow list column."""
    at = np.concatenate([[0], np.cumsum(lengths)])
    places = np.repeat(starts - at[:-1], lengths) + np.arange(at[-1])
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(_signed(values[places])))


def _windows(batches: Iterator[pa.RecordBatch], size: int, short_items: bool) -> Iterator[pa.RecordBatch]:
    """Every window of item words with its shingles; with ``short_items`` an item of fewer words is one window."""
    for part in pieces(batches):
        words, at = word_hashes(part.column("text"), symbols=True)
        counts = np.diff(at)
        length = np.minimum(counts, size)
        n = np.where(counts >= (1 if short_items else size), counts - length + 1, 0)
        row = np.repeat(np.arange(len(counts)), n)
        start = at[row] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        if not len(row):
            continue
        length = length[row]
        pairs, alone = _shingles(words, at)
        shingles = np.where(counts[np.repeat(np.arange(len(counts)), counts)] > 1, pairs, alone)
        yield pa.record_batch([part.column("item_id").take(pa.array(row)), _lists(words, start, length),
                               _lists(shingles, start, np.maximum(length - 1, 1))], names=["item_id", "words", "shingles"])


def _count(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often marked shingles occur in the partition."""
    found = [np.zeros(0, np.uint64)]
    for part in pieces(batches):
        words, at = word_hashes(part.column("text"), symbols=True)
        pairs, alone = _shingles(words, at)
        found += [x[marked(bits, x)] for x in (pairs, alone)]
        if len(found) > 64:
            found = [np.concatenate(found)]
            if len(found[0]) > 1 << 20:
                yield _counts(found.pop())
    if found:
        yield _counts(np.concatenate(found))


def _counts(shingles: np.ndarray) -> pa.RecordBatch:
    values, n = np.unique(shingles, return_counts=True)
    return pa.record_batch([pa.array(_signed(values)), pa.array(n)], names=["shingle", "n"])


def _places(batches: Iterator[pa.RecordBatch], bits: np.ndarray, size: int, single: bool) -> Iterator[pa.RecordBatch]:
    """A row for each document, then a row for each place of a marked shingle with the words around it."""
    context = TaskContext.get()
    row_id = (context.partitionId() if context else 0) << 40
    for part in pieces(batches):
        words, at = word_hashes(part.column("text"), symbols=True)
        rows = row_id + np.arange(part.num_rows)
        row_id += part.num_rows
        none = pa.nulls(part.num_rows, pa.int64())
        yield pa.record_batch([pa.array(rows), part.column("doc_id"), pa.array(np.diff(at)), none, none,
                               pa.nulls(part.num_rows, pa.list_(pa.int64()))], names=_NAMES)
        own = np.repeat(np.arange(part.num_rows), np.diff(at))
        padded = np.concatenate([np.zeros(size, np.uint64), words, np.zeros(size, np.uint64)])
        for shingles in _shingles(words, at)[:1 + single]:
            hit = np.flatnonzero(marked(bits, shingles))
            for begin in range(0, len(hit), 1 << 16):
                some = hit[begin:begin + (1 << 16)]
                row = own[some]
                yield pa.record_batch([pa.array(rows[row]), part.column("doc_id").take(pa.array(row)), pa.array(np.diff(at)[row]),
                                       pa.array(_signed(shingles[some])), pa.array(some - at[row]),
                                       _lists(padded, some + 1, np.full(len(some), 2 * size - 1))], names=_NAMES)


_NAMES = ["row", "doc_id", "n_words", "shingle", "place", "around"]


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = 10, short_items: bool = True) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)``, one row for each row of ``documents``.

    ``n_hit`` counts the document's words inside any occurrence of ``window`` consecutive item words,
    ``items`` has the sorted ids (as text) of items with such windows. An item of fewer words is one
    window, or none without ``short_items``. Words are runs of digits,
    letters and non-ASCII characters in lower case. A NULL text has no words; an item without words or
    id has no windows. Repeated rows are results of their own. Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    docs = documents.select("doc_id", "text")
    items = benchmark.filter(F.col("item_id").isNotNull()).select(F.col("item_id").cast("string").alias("item_id"), "text")
    windows = (items.mapInArrow(partial(_windows, size=window, short_items=short_items), "item_id string, words array<long>, shingles array<long>")
               .groupBy("words", "shingles").agg(F.collect_set("item_id").alias("items")).checkpoint())

    known = windows.select(F.explode("shingles").alias("shingle")).distinct()
    counts = (docs.select("text").mapInArrow(partial(_count, bits=bit_array(known)), "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n")))
    chosen = (windows.select("words", "items", F.posexplode("shingles").alias("offset", "shingle"))
              .join(counts, "shingle", "left")
              .groupBy("words").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest"), F.first("items").alias("items"))
              .select("words", "items", F.size("words").alias("length"), "rarest.shingle", "rarest.offset").checkpoint())
    single = not chosen.filter("length = 1").isEmpty()

    read = docs.mapInArrow(partial(_places, bits=bit_array(chosen.select("shingle")), size=window, single=single),
                           f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, shingle long, place long, around array<long>").checkpoint()
    # ``around`` has the word at ``place`` in its middle.
    hits = (read.filter(F.col("shingle").isNotNull()).join(chosen, "shingle")
            .withColumn("start", F.col("place") - F.col("offset"))
            .filter((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("n_words")))
            .filter(F.slice("around", F.lit(window) - F.col("offset"), F.col("length")) == F.col("words")))
    spans = (hits.groupBy("row", "start").agg(F.max(F.col("start") + F.col("length")).alias("end")))
    before = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = (spans.withColumn("from", F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
               .groupBy("row").agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit")))
    named = (hits.select("row", F.explode("items").alias("item")).distinct()
             .groupBy("row").agg(F.sort_array(F.collect_list("item")).alias("items")))
    return (read.filter(F.col("shingle").isNull()).select("row", "doc_id", "n_words")
            .join(covered, "row", "left").join(named, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
