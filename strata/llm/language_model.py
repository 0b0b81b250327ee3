"""Interpolated modified Kneser-Ney model of word n-grams, counted in Spark and scored from mapped files.

Counting is a chain of shuffles of packed arrays. Keys are 64-bit hashes, spread evenly, so a frequent
word makes no hot partition. Each reducer writes one sorted array of its range of hashes to the shared
folder; there are more ranges for more text, so that a task's memory stays the same. Workers map those
files and look up words and n-grams by binary search; the system pages in what is read, so neither the
driver nor a worker ever holds the model.

The folder named by ``spark.checkpoint.dir`` must be mounted on all machines, as files are mapped.
"""

from __future__ import annotations

import mmap
import os
import shutil
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.scratch import freed_shuffles
from strata.llm.words import mix, pieces, word_hashes
from strata.session import checkpoint_root, work_dir

#: The token after the last word of a text. No word has this hash.
_END = np.uint64(0)
_PACKED = "shard int, keys binary, counts binary"
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Distinct n-grams that a task holds before it passes them on.
_HELD = 1 << 21
#: Text looked up at once; larger pieces share more of the pages they read.
_PIECE = 1 << 21
#: Bytes of training text for each range of hashes. A task holds the n-grams of one range.
_RANGE = 1 << 24
#: The ranges are counted in so many turns, as only the n-grams of one turn are shuffled at a time.
_TURNS = 4
#: Counts from this one on don't fit the byte that most are stored in.
_HIGH = 255


def _local(path: str) -> str:
    """The folder as a path of the operating system."""
    scheme, _, rest = path.partition(":") if ":/" in path else ("file", "", path)
    if scheme != "file":
        raise ValueError(f"the model's files are memory-mapped, so spark.checkpoint.dir must be a mounted folder, not {path}")
    return "/" + rest.lstrip("/")


def _save(folder: str, name: str, array: np.ndarray) -> None:
    """Writes a file at once, so that a repeated task can only replace it by the same content."""
    own = os.path.join(folder, f"{name}.{uuid.uuid4().hex}.tmp")
    with open(own, "wb") as out:
        np.save(out, array)
    os.replace(own, os.path.join(folder, f"{name}.npy"))


def _save_counts(folder: str, name: str, counts: np.ndarray) -> None:
    """Writes one byte a count. Rows with a high count are in a second file, whole and after their number."""
    counts = counts.reshape(len(counts), -1)
    high = np.flatnonzero((counts >= _HIGH).any(axis=1))
    _save(folder, f"{name}-high", np.column_stack([high, counts[high]]).astype(np.int64))
    _save(folder, name, np.minimum(counts, _HIGH).astype(np.uint8))


def _squeezed(values: np.ndarray) -> bytes:
    """An array in few bytes: the first byte of every row, then the second and so on, compressed."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T)
    return planes.size.to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _restored(column: pa.ChunkedArray, kind: type, width: int = 1) -> list[np.ndarray]:
    """The arrays of :func:`_squeezed` in a column, as rows of ``width`` values."""
    out = []
    for value in column:
        data = value.as_buffer()
        size = int.from_bytes(data[:8], "little")
        planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd"), np.uint8).reshape(np.dtype(kind).itemsize * width, -1)
        rows = np.ascontiguousarray(planes.T).view(kind)
        out.append(rows if width > 1 else rows[:, 0])
    return out


def _gaps(keys: np.ndarray) -> np.ndarray:
    """Sorted hashes as the distances between them, whose high bytes are zeros."""
    return np.diff(keys, prepend=np.uint64(0))


def _sorted_keys(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.cumsum(gaps, dtype=np.uint64) for gaps in _restored(column, np.uint64)])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their total counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def _shard_starts(shards: int) -> np.ndarray:
    return np.arange(shards, dtype=np.uint64) << np.uint64(64 - (shards.bit_length() - 1)) if shards > 1 else np.zeros(1, np.uint64)


def _pack(keys: np.ndarray, counts: np.ndarray, shards: int) -> pa.RecordBatch:
    """One row for each range of hashes."""
    at = np.append(np.searchsorted(keys, _shard_starts(shards)), len(keys))
    full = np.flatnonzero(np.diff(at)).tolist()
    counts = counts.astype(np.int64)
    return pa.record_batch([pa.array(full, pa.int32()), pa.array([_squeezed(_gaps(keys[at[i]:at[i + 1]])) for i in full], pa.binary()),
                            pa.array([_squeezed(counts[at[i]:at[i + 1]]) for i in full], pa.binary())], names=["shard", "keys", "counts"])


def _with_ends(words: np.ndarray, at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of each row: its words, then ``end``."""
    return np.insert(words, at[1:], end), at + np.arange(len(at))


def _count_words(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for part in pieces(batches, size=_PIECE):
        tokens, _ = _with_ends(*word_hashes(part.column("text")), _END)
        parts.append(np.unique(tokens, return_counts=True))
        if len(parts) > 32:
            parts = [_summed(*map(np.concatenate, zip(*parts, strict=True)))]
    yield _pack(*_summed(*map(np.concatenate, zip(*parts, strict=True))), shards)


def _write_words(table: pa.Table, folder: str) -> pa.Table:
    """Writes a range of the vocabulary; tells its size and tokens."""
    shard = table.column("shard")[0].as_py()
    keys, counts = _summed(_sorted_keys(table.column("keys")), np.concatenate(_restored(table.column("counts"), np.int64)))
    _save(folder, f"words-{shard}", keys)
    _save_counts(folder, f"word-counts-{shard}", counts)
    return pa.table({"shard": pa.array([shard], pa.int32()), "n": [len(keys)], "total": [int(counts.sum())]})


class _Files:
    """Sorted arrays of hash ranges, mapped when first needed."""

    def __init__(self, folder: str, sizes: dict[int, int], shards: int, keys: str, counts: str, columns: int = 1):
        self.folder, self.sizes, self.keys, self.counts = folder, sizes, keys, counts
        self.columns = columns
        self.starts = _shard_starts(shards)
        self.base = np.concatenate([[0], np.cumsum([sizes.get(i, 0) for i in range(shards)])])
        self.open: dict[str, np.ndarray] = {}

    def map(self, name: str) -> np.ndarray:
        if name not in self.open:
            with open(os.path.join(self.folder, f"{name}.npy"), "rb") as file:
                np.lib.format.read_magic(file)
                shape, _, kind = np.lib.format.read_array_header_1_0(file)
                # A large model has more files than a process may keep open.
                mapped = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False)
                self.open[name] = np.ndarray(shape, kind, mapped, file.tell())
        return self.open[name]

    def counts_at(self, shard: int, rows: np.ndarray) -> np.ndarray:
        """The counts in some rows of a range, as :func:`_save_counts` wrote them."""
        count = self.map(f"{self.counts}-{shard}")[rows].astype(np.int64)
        high = np.flatnonzero((count == _HIGH).any(axis=1))
        if len(high):
            whole = self.map(f"{self.counts}-{shard}-high")
            count[high] = whole[np.searchsorted(whole[:, 0], rows[high]), 1:]
        return count

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Overall place and count of each hash; -1 and 0 for those not in the table."""
        order = np.argsort(wanted)
        ordered = wanted[order]
        first = np.ones(len(wanted), bool)
        first[1:] = ordered[1:] != ordered[:-1]
        # Most words and many n-grams repeat within a piece of text; each is looked up once.
        row = np.empty(len(wanted), np.int64)
        row[order] = np.cumsum(first) - 1
        ordered = ordered[first]
        place, count = np.full(len(ordered), -1, np.int64), np.zeros((len(ordered), self.columns), np.int64)
        at = np.append(np.searchsorted(ordered, self.starts), len(ordered))
        for shard in np.flatnonzero(np.diff(at)).tolist():
            if not self.sizes.get(shard):
                continue
            keys, some = self.map(f"{self.keys}-{shard}"), slice(at[shard], at[shard + 1])
            found = np.minimum(np.searchsorted(keys, ordered[some]), len(keys) - 1)
            same = keys[found] == ordered[some]
            place[some][same] = self.base[shard] + found[same]
            count[some][same] = self.counts_at(shard, found[same])
        return place[row], count[row] if self.columns > 1 else count[row, 0]


def _key(grams: np.ndarray) -> np.ndarray:
    """The hash of each row of word places."""
    out = np.zeros(len(grams), np.uint64)
    for column in grams.T:
        out = mix(out * _STEP + column.astype(np.uint64))
    return out


def _grams(places: np.ndarray, at: np.ndarray, order: int, begin: int) -> np.ndarray:
    """Each token's place after those of the ``order - 1`` before it; ``begin`` stands before a text."""
    inside = np.arange(len(places)) - np.repeat(at[:-1], np.diff(at))
    return np.column_stack([np.where(inside >= k, np.roll(places, k), begin) for k in range(order - 1, -1, -1)])


def _distinct(keys: np.ndarray, *columns: np.ndarray, summed: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, the columns of their first row and their sums."""
    if not len(keys):
        return keys, *columns, summed
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], *(c[order[first]] for c in columns), np.add.reduceat(summed[order], first, axis=0)


_STEPS = "kind int, shard int, keys binary, counts binary"
_GRAMS, _CONTEXTS, _SIZES = range(3)


def _step(kind: int, keys: np.ndarray, values: np.ndarray, counts: np.ndarray, shards: int) -> pa.Table:
    """One row for each range of the sorted ``keys``, with the values and counts of it."""
    at = np.append(np.searchsorted(keys, _shard_starts(shards)), len(keys))
    full = np.flatnonzero(np.diff(at)).tolist()
    return pa.table([pa.array([kind] * len(full), pa.int32()), pa.array(full, pa.int32()), pa.array([_squeezed(values[at[i]:at[i + 1]] if kind == _GRAMS else _gaps(values[at[i]:at[i + 1]])) for i in full], pa.binary()),
                     pa.array([_squeezed(counts[at[i]:at[i + 1]].astype(np.int64)) for i in full], pa.binary())], names=["kind", "shard", "keys", "counts"])


def _count_grams(batches: Iterator[pa.RecordBatch], words: _Files, order: int, begin: int, shards: int, turn: int) -> Iterator[pa.RecordBatch]:
    """Distinct n-grams in the ranges of one turn."""
    below = np.uint64(64 - (shards.bit_length() - 1))
    parts: list[tuple[np.ndarray, ...]] = []
    for part in pieces(batches, size=_PIECE):
        tokens, at = _with_ends(*word_hashes(part.column("text")), _END)
        grams = _grams(words.find(tokens)[0], at, order, begin).astype(np.uint32)
        keys = _key(grams)
        mine = np.flatnonzero((keys >> below) % np.uint64(_TURNS) == turn)
        parts.append(_distinct(keys[mine], grams[mine], summed=np.ones(len(mine), np.int64)))
        if len(parts) > 8:
            keys, grams, counts = map(np.concatenate, zip(*parts, strict=True))
            parts = [_distinct(keys, grams, summed=counts)]
            if len(parts[0][0]) > _HELD:
                yield from _step(_GRAMS, *parts.pop(), shards).to_batches()
    if parts:
        keys, grams, counts = map(np.concatenate, zip(*parts, strict=True))
        yield from _step(_GRAMS, *_distinct(keys, grams, summed=counts), shards).to_batches()


def _write_grams(table: pa.Table, folder: str, order: int, begin: int, shards: int) -> pa.Table:
    """Writes a range of the n-grams of one order; returns their contexts and the n-grams one word shorter.

    A shorter n-gram counts once for each word before it, but as often as it occurs at the start of a
    text. Those with more than one ``begin`` only carry that count down and are no n-grams of this order.
    """
    shard = table.column("shard")[0].as_py()
    grams = np.concatenate(_restored(table.column("keys"), np.uint32, order)).reshape(-1, order)
    keys, grams, counts = _distinct(_key(grams), grams, summed=np.concatenate(_restored(table.column("counts"), np.int64)))
    real = grams[:, 1] != begin if order > 1 else np.ones(len(keys), bool)
    out = []
    if order > 1:
        shorter = grams[:, 1:]
        out.append(_step(_GRAMS, *_distinct(_key(shorter), shorter, summed=np.where(shorter[:, 0] == begin, counts, 1)), shards))
    keys, grams, counts = keys[real], grams[real], counts[real]
    if len(keys):
        _save(folder, f"grams-{order}-{shard}", keys)
        _save_counts(folder, f"gram-counts-{order}-{shard}", counts)
    if order > 1:
        # The total of a context's n-grams, and how many of them count 1, 2 and more.
        told = np.column_stack([counts, counts == 1, counts == 2, counts > 2]).astype(np.int64)
        contexts, told = _distinct(_key(grams[:, :-1]), summed=told)
        out.append(_step(_CONTEXTS, contexts, contexts, told, shards))
    sizes = np.array([len(keys), counts.sum(), *((counts == k).sum() for k in (1, 2, 3, 4))], np.int64)
    out.append(pa.table({"kind": pa.array([_SIZES], pa.int32()), "shard": pa.array([shard], pa.int32()), "keys": pa.array([b""], pa.binary()), "counts": pa.array([sizes.tobytes()], pa.binary())}))
    return pa.concat_tables(out)


def _write_contexts(table: pa.Table, folder: str, order: int) -> pa.Table:
    """Writes a range of the contexts of one order; tells its size."""
    shard = table.column("shard")[0].as_py()
    keys, told = _distinct(_sorted_keys(table.column("keys")), summed=np.concatenate(_restored(table.column("counts"), np.int64, 4)))
    _save(folder, f"contexts-{order}-{shard}", keys)
    _save_counts(folder, f"context-counts-{order}-{shard}", told)
    return pa.table({"shard": pa.array([shard], pa.int32()), "n": [len(keys)]})


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What to take from counts of 1, 2 and more, from the numbers of keys counted 1 to 4 times.

    Tables too small to have all four, or so uneven that a discount would leave nothing for unseen
    words, use a half of the count.
    """
    half = np.array([0.0, 0.5, 1.0, 1.5])
    if not (n1 and n2 and n3 and n4):
        return half
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return found if (found[1:] > 0).all() else half


@dataclass
class Order:
    """The n-grams of one length, their contexts (none for single words) and discounts."""

    grams: _Files
    contexts: _Files | None
    discounts: np.ndarray


@dataclass
class NgramModel:
    """Where a fitted model's files are, and its few overall numbers."""

    words: _Files
    tokens: int
    #: From single words to the longest n-grams.
    orders: list[Order]
    #: Distinct words before all words, and the share of the lowest order left for unseen words.
    continuations: int
    spare: float

    @property
    def vocabulary(self) -> int:
        return int(self.words.base[-1])

    def log_probabilities(self, tokens: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of each token's probability after those before it, and its count in the training text."""
        if not self.orders:
            return np.zeros(len(tokens)), np.zeros(len(tokens), np.int64)
        places, count = self.words.find(tokens)
        grams = _grams(places, at, len(self.orders), self.vocabulary)
        chance = np.zeros(0)
        for n, order in enumerate(self.orders, 1):
            own = grams[:, -n:]
            seen = order.grams.find(_key(own))[1]
            left = seen - order.discounts[np.minimum(seen, 3)]
            if order.contexts is None:
                chance = left / self.continuations + self.spare / (self.vocabulary + 1)
                continue
            told = order.contexts.find(_key(own[:, :-1]))[1]
            total = np.maximum(told[:, 0], 1)
            # Not a matrix product, which numpy would spread over threads that mostly wait for each other.
            taken = sum(told[:, k] * order.discounts[k] for k in (1, 2, 3))
            chance = left / total + np.where(told[:, 0] > 0, taken / total, 1.0) * chance
        return np.log10(chance), count


def hash_ranges(size: int, partitions: int) -> int:
    """Into how many ranges, a power of two, hashes are parted for so many bytes of text."""
    return 1 << (max(2, partitions, -(-size // _RANGE)) - 1).bit_length()


def _drop_step(folder: str, order: int, kind: int, turn: int) -> None:
    """Removes rows that this fit has written between two of its jobs, once the second has read them."""
    path = os.path.join(folder, f"step-{order}", f"kind={kind}", f"turn={turn}")
    if os.path.exists(path):
        shutil.rmtree(path)


def fit(texts: DataFrame, order: int = 2) -> NgramModel:
    """Counts a model of n-grams up to ``order`` words over all rows of the column ``text``; NULL is an empty text."""
    if order < 2:
        raise ValueError("order must be at least 2")
    spark: SparkSession = texts.sparkSession
    checkpoint_root(spark)
    shared = work_dir(spark, "language-model")
    folder = _local(shared)
    os.makedirs(folder, exist_ok=True)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = hash_ranges(size, int(spark.conf.get("spark.sql.shuffle.partitions")))
    with freed_shuffles(spark):
        told = (texts.mapInArrow(partial(_count_words, shards=shards), _PACKED).groupBy("shard")
                .applyInArrow(lambda table: _write_words(table, folder), "shard int, n long, total long").collect())
    words = _Files(folder, {r.shard: r.n for r in told}, shards, "words", "word-counts")
    begin, tokens = int(words.base[-1]), sum(r.total for r in told)
    if begin >= (1 << 32) - 2:
        raise ValueError("the vocabulary has more than 2**32 words")
    if not tokens:
        return NgramModel(words, 0, [], 0, 1.0)
    orders: list[Order] = []
    sizes, step = np.zeros(6, np.int64), None
    with freed_shuffles(spark):
        for n in range(order, 0, -1):
            path = f"{shared}/step-{n}"
            for turn in range(_TURNS):
                if step is None:
                    grams = texts.mapInArrow(partial(_count_grams, words=words, order=order, begin=begin, shards=shards, turn=turn), _STEPS)
                else:
                    grams = step.filter((F.col("kind") == _GRAMS) & (F.col("turn") == turn)).drop("turn")
                (grams.groupBy("shard").applyInArrow(lambda table: _write_grams(table, folder, n, begin, shards), _STEPS)
                 .withColumn("turn", F.col("shard") % _TURNS)
                 .write.mode("append").partitionBy("kind", "turn").option("compression", "none").parquet(path))
                _drop_step(folder, n + 1, _GRAMS, turn)
            step = spark.read.schema(f"{_STEPS}, turn int").parquet(path)
            by_shard = {r.shard: np.frombuffer(r.counts, np.int64) for r in step.filter(F.col("kind") == _SIZES).collect()}
            sizes = np.sum([*by_shard.values()], axis=0)
            contexts = None
            if n > 1:
                found = {}
                for turn in range(_TURNS):
                    told = (step.filter((F.col("kind") == _CONTEXTS) & (F.col("turn") == turn)).groupBy("shard")
                            .applyInArrow(lambda table: _write_contexts(table, folder, n), "shard int, n long").collect())
                    found |= {r.shard: r.n for r in told}
                    _drop_step(folder, n, _CONTEXTS, turn)
                contexts = _Files(folder, found, shards, f"contexts-{n}", f"context-counts-{n}", 4)
            orders.insert(0, Order(_Files(folder, {k: int(v[0]) for k, v in by_shard.items()}, shards, f"grams-{n}", f"gram-counts-{n}"), contexts, discounts(*sizes[2:].tolist())))
    distinct, continuations, once, twice = sizes[:4].tolist()
    spare = float(orders[0].discounts[1:] @ [once, twice, distinct - once - twice]) / continuations
    return NgramModel(words, tokens, orders, continuations, spare)


def _score(batches: Iterator[pa.RecordBatch], model: NgramModel) -> Iterator[pa.RecordBatch]:
    for part in pieces(batches, size=_PIECE):
        tokens, at = _with_ends(*word_hashes(part.column("text")), _END)
        logs, count = model.log_probabilities(tokens, at)
        base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
        yield pa.record_batch([part.column("id"), part.column("held_out"), pa.array(np.diff(at)),
                               pa.array(np.add.reduceat((count > 0).astype(np.int64), at[:-1])), pa.array(np.full(part.num_rows, model.tokens)),
                               pa.array(np.add.reduceat(base, at[:-1])), pa.array(np.add.reduceat(logs, at[:-1]))],
                              names=["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_texts(documents: DataFrame, held_out: str, id_column: str = "doc_id", text_column: str = "text", order: int = 2) -> DataFrame:
    """Scores every row by a model of those for which the condition ``held_out`` is not true.

    Returns ``id_column, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are the
    words, A to Z in lower case, and one end. ``base_score`` is a unigram model that adds a half to
    each count; ``score`` is the log10 probability by n-grams of up to ``order`` words, so ``10 ** (-score / n_tokens)``
    is the perplexity. A NULL text has the end only. Without training rows ``score`` is 0. The
    model's files stay in the shared folder, as the result reads them.
    """
    docs = documents.select(F.col(id_column).alias("id"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"), F.col(text_column).alias("text"))
    model = fit(docs.filter("not held_out").select("text"), order)
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(partial(_score, model=model), f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double").withColumnRenamed("id", id_column)
