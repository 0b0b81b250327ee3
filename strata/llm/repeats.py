"""Removes long passages that documents repeat, wherever they start.

The text is treated as UTF-8 bytes. A byte is removed if a string of ``length`` bytes over it also
starts earlier: in a document of smaller id, or before it in the same document.

A suffix array of a whole corpus fits no machine, so the corpus is first cut by content:

1. *Blocks.* Each window of ``length`` bytes is named by the smallest hash of the short strings in it.
   Neighbouring windows mostly share their name and form a block. Equal windows have equal names, so
   only blocks of one name can hold equal windows. A block whose whole content occurred before is a
   repeat, which one shuffle of hashes decides.
2. *Suffix arrays.* Where blocks share a name but not their content, a repeat begins or ends inside
   them. Only for these the text is fetched. Each group of names gets an enhanced suffix array; a
   stack scan of its common prefixes yields the interval tree, and intervals whose occurrences are
   preceded by different bytes are the maximal repeats, each with all its occurrences.
3. The spans of both steps are merged for each document and cut from its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.prefilter import possible
from strata.llm.words import mix, pieces, text_bytes
from strata.session import checkpoint_root

#: Bytes of the short strings whose hashes name a window.
_SHORT = 32
_SEGMENT = 1 << 20
_LOW = np.uint64(_SEGMENT * 2 - 1)
_STEP = 0x9E3779B97F4A7C15
_BLOCK = "open boolean, name long, content long, id long, row long, start long, size long"
#: Bytes of text for which one suffix array is built.
_ARRAY_BYTES = 1 << 21


def _powers(base: int) -> np.ndarray:
    out = np.full(2 * _SEGMENT, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_STEP), _powers(pow(_STEP, -1, 1 << 64))


def _eight(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes at each place as one number; ``data`` ends with at least seven spare bytes."""
    return np.ndarray(len(data) - 7, f"{order}u8", data, strides=(1,))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _blocks(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Name, content hash, start and number of windows of each block of one segment."""
    n = len(data)
    inside = np.zeros(n + 1, np.int8)
    long = np.diff(at) >= length
    np.add.at(inside, at[:-1][long], 1)
    np.add.at(inside, at[1:][long] - length + 1, -1)
    valid = np.cumsum(inside[:-1], dtype=np.int8)[:n - length + 1].view(bool)
    eight = _eight(np.append(data, np.zeros(8, np.uint8)))
    short = np.zeros(n - _SHORT + 1, np.uint64)
    for j in range(0, _SHORT, 8):
        short = (short + eight[j:j + len(short)]) * np.uint64(0xC4CEB9FE1A85EC53 + 2 * j)
        short ^= short >> np.uint64(29)
    short *= np.uint64(0xFF51AFD7ED558CCD)
    place = np.arange(len(short), dtype=np.uint64)
    chosen = (_smallest(short & ~_LOW | place, length - _SHORT + 1) & _LOW).astype(np.int64)
    new = valid.copy()
    new[1:] &= (chosen[1:] != chosen[:-1]) | ~valid[:-1]
    starts_doc = at[:-1][long]
    new[starts_doc] = True
    start = np.flatnonzero(new)
    running = np.concatenate([[0], np.cumsum(valid)])
    size = np.diff(np.append(running[start], running[-1]))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(short * _UP[:len(short)], dtype=np.uint64)])
    end = start + size + length - _SHORT
    content = (sums[end] - sums[start]) * _DOWN[start]
    return mix(short[chosen[start]]), mix(content + mix(size.astype(np.uint64))), start, size


def _segments(part: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Bytes and row offsets of a piece; a text beyond a segment comes in overlapping ones."""
    data, at = text_bytes(part.column("text"))
    if len(data) <= _SEGMENT:
        yield data, at, 0
        return
    for begin in range(0, max(len(data) - length + 1, 1), _SEGMENT - length):
        own = data[begin:begin + _SEGMENT - 1]
        yield own, np.clip(at - begin, 0, len(own)), begin


def _first(name: np.ndarray, content: np.ndarray, *place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by name, content and place, and which in that order is the first of its content."""
    order = np.lexsort((*reversed(place), content, name))
    name, content = name[order], content[order]
    first = np.ones(len(order), bool)
    first[1:] = (name[1:] != name[:-1]) | (content[1:] != content[:-1])
    return order, first


def _rows(is_open: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(is_open), *(pa.array(c.view(np.int64)) for c in columns)],
                           names=["open", "name", "content", "id", "row", "start", "size"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """All blocks of a partition: repeats of it are settled (not open), others stay open."""
    found = []
    for part in pieces(batches):
        ids, rows = part.column("id").to_numpy(), part.column("row").to_numpy()
        for data, at, begin in _segments(part, length):
            if len(data) < length:
                continue
            name, content, start, size = _blocks(data, at, length)
            doc = np.searchsorted(at, start, "right") - 1
            found.append((name, content, ids[doc], rows[doc], start - at[doc] + begin, size))
    if found:
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        order, first = _first(*columns[:5])
        for begin in range(0, len(order), 1 << 17):
            some = order[begin:begin + (1 << 17)]
            yield _rows(first[begin:begin + (1 << 17)], [c[some] for c in columns])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settles open blocks whose content came before; open remain those that share only a name."""
    found = []
    for batch in batches:
        is_open = batch.column("open")
        yield batch.filter(pc.invert(is_open))
        found.append([c.to_numpy() for c in batch.filter(is_open).columns[1:]])
    if found:
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        order, first = _first(*columns[:5])
        columns = [c[order] for c in columns]
        name = columns[0]
        group = np.cumsum(np.concatenate([[0], name[1:] != name[:-1]])) if len(name) else name
        several = np.bincount(group, weights=first)[group] > 1 if len(name) else first
        keep = ~first | several
        yield _rows(first[keep], [c[keep] for c in columns])


def _texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cuts the text of open blocks out of their documents."""
    for batch in batches:
        for text, row_id, row, blocks in zip(*(batch.column(c) for c in ("text", "id", "row", "blocks")), strict=True):
            data, found = text.as_py().encode(), blocks.as_py()
            for begin in range(0, len(found), 4096):
                some = found[begin:begin + 4096]
                n = len(some)
                yield pa.record_batch([pa.array([b["name"] for b in some], pa.int64()), pa.array([row_id.as_py()] * n, pa.int64()),
                                       pa.array([row.as_py()] * n, pa.int64()), pa.array([b["start"] for b in some], pa.int64()),
                                       pa.array([data[b["start"]:b["start"] + b["size"] + length - 1] for b in some], pa.binary())],
                                      names=["name", "id", "row", "start", "text"])


class SuffixArray:
    """Suffixes of several texts in order, with the common prefix of each and the one before.

    Only suffixes of at least ``shortest`` bytes are kept. Common prefixes never run over the end of
    a text. Built by doubling the compared length; ranks of all lengths give the common prefixes.
    """

    def __init__(self, texts: list[bytes], shortest: int):
        lengths = np.array([len(t) for t in texts], np.int64)
        begins = np.cumsum(lengths) - lengths
        self.data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
        n = len(self.data) - 8
        self.text = np.repeat(np.arange(len(texts)), lengths)
        self.place = np.arange(n) - begins[self.text]
        left = lengths[self.text] - self.place
        # The first seven bytes and how many of them belong to the text.
        head = _eight(self.data, ">")[:n].astype(np.uint64)
        inside = np.minimum(left, 7).astype(np.uint64)
        cut = (np.uint64(8) - inside) * np.uint64(8)
        ranks, width = [self._rank((head >> cut << cut) | inside)], 7
        while width < lengths.max(initial=0):
            later = np.zeros(n, np.int64)
            more = np.flatnonzero(left > width)
            later[more] = ranks[-1][more + width] + 1
            ranks.append(self._rank(ranks[-1].astype(np.uint64) << np.uint64(32) | later.astype(np.uint64)))
            width *= 2
        order = np.argsort(ranks[-1], kind="stable")
        self.order = order[left[order] >= shortest]
        self.common = self._common(ranks, left)

    @staticmethod
    def _rank(keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        keys = keys[order]
        rank = np.empty(len(keys), np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]])) if len(keys) else keys
        return rank

    def _common(self, ranks: list[np.ndarray], left: np.ndarray) -> np.ndarray:
        a, b = self.order[:-1], self.order[1:]
        common, limit = np.zeros(len(a), np.int64), np.minimum(left[a], left[b]) if len(a) else np.zeros(0, np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            width = 7 << level
            fits = np.flatnonzero(common + width <= limit)
            same = ranks[level][a[fits] + common[fits]] == ranks[level][b[fits] + common[fits]]
            common[fits[same]] += width
        for _ in range(6):
            fits = np.flatnonzero(common < limit)
            same = self.data[a[fits] + common[fits]] == self.data[b[fits] + common[fits]]
            common[fits[same]] += 1
        return np.concatenate([[0], common])

    def maximal_repeats(self, shortest: int) -> Iterator[tuple[int, int, int]]:
        """``(from, to, length)``: the suffixes ``order[from:to]`` begin with a maximal repeat.

        A repeat is maximal if its occurrences are followed and preceded by different bytes; the
        start of a text differs from every byte.
        """
        before = np.where(self.place[self.order] > 0, self.data[self.order - 1].astype(np.int64), -1 - np.arange(len(self.order)))
        changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])]) if len(before) else before
        runs = np.flatnonzero(np.diff(np.concatenate([[False], self.common >= shortest, [False]]).astype(np.int8)))
        for begin, end in zip((runs[::2] - 1).tolist(), runs[1::2].tolist(), strict=True):
            if changes[end - 1] == changes[begin]:
                continue  # one byte precedes them all, and so the occurrences of every interval inside
            stack: list[tuple[int, int]] = []
            for i, common in enumerate([*self.common[begin + 1:end].tolist(), 0], begin):
                start = i
                while stack and stack[-1][1] > common:
                    start, depth = stack.pop()
                    if changes[i] != changes[start]:
                        yield start, i + 1, depth
                if common >= shortest and (not stack or stack[-1][1] < common):
                    stack.append((start, common))


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of all but the first occurrence of each maximal repeat."""
    some = list(batches)
    if not sum(batch.num_rows for batch in some):
        return
    table = pa.Table.from_batches(some)
    ids, rows, starts = (table.column(c).to_numpy() for c in ("id", "row", "start"))
    suffixes = SuffixArray(table.column("text").to_pylist(), length)
    text, place = suffixes.text[suffixes.order], suffixes.place[suffixes.order]
    start = starts[text] + place
    rank = np.empty(len(text), np.int64)
    rank[np.lexsort((start, rows[text], ids[text]))] = np.arange(len(text))
    covered = np.zeros(len(text), np.int64)
    for begin, end, depth in suffixes.maximal_repeats(length):
        first = begin + int(np.argmin(rank[begin:end]))
        kept = covered[first]
        np.maximum(covered[begin:end], depth, out=covered[begin:end])
        covered[first] = kept
    hit = np.flatnonzero(covered)
    yield pa.record_batch([pa.array(x) for x in (ids[text[hit]], rows[text[hit]], start[hit], covered[hit])], names=["id", "row", "start", "size"])


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ``(start, end)`` spans as one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


_RESULT = "id long, row long, n_bytes long, n_removed long, n_spans long, kept binary"


def _remove(batches: Iterator[pa.RecordBatch], digest: bool) -> Iterator[pa.RecordBatch]:
    """What is left of each text, or its digest, and how much was removed."""
    for batch in batches:
        for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
            out = []
            for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist(), strict=True):
                data, gone = (text or "").encode(), merged([(s["start"], s["end"]) for s in spans or []])
                kept, at = [], 0
                for start, end in gone:
                    kept.append(data[at:start])
                    at = end
                left = b"".join([*kept, data[at:]])
                out.append((len(data), len(data) - len(left), len(gone), hashlib.sha256(left).hexdigest().encode() if digest else left))
            columns = list(zip(*out, strict=True))
            yield pa.record_batch([part.column("id"), part.column("row"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                  names=["id", "row", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(documents: DataFrame, length: int = 100, digest: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, n_bytes, n_removed, n_spans, kept)``, one row for each row of ``documents``.

    ``kept`` has the remaining bytes, which may begin or end within a character, or with ``digest``
    their SHA-256 as hexadecimal text. A NULL text is empty. Rows of one id count as consecutive
    documents; rows without an id come last. Other columns are ignored. ``length`` is 40 at least.
    """
    if length < _SHORT + 8:
        raise ValueError(f"length must be at least {_SHORT + 8}")
    checkpoint_root(documents.sparkSession)
    last = (1 << 63) - 1
    docs = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(last)).alias("id"), F.col(text_column).alias("text"))
    if docs.groupBy("id").count().filter((F.col("count") > 1) | (F.col("id") == last)).isEmpty():
        docs = docs.withColumn("row", F.lit(0).cast("long"))
    else:  # their order must not change between reads
        docs = docs.withColumn("row", F.monotonically_increasing_id()).checkpoint()

    blocks = (docs.mapInArrow(partial(_cut, length=length), _BLOCK)
              .repartition(F.when(F.col("open"), F.col("name")).otherwise(F.xxhash64("id", "row", "start")))
              .mapInArrow(_settle, _BLOCK).checkpoint())
    wanted = (blocks.filter("open").groupBy("id", "row")
              .agg(F.collect_list(F.struct("name", "start", "size")).alias("blocks"), F.sum(F.col("size") + length - 1).alias("bytes")).checkpoint())
    arrays = 1 + (wanted.agg(F.sum("bytes")).first()[0] or 0) // _ARRAY_BYTES
    partial_spans = (possible(docs, "id", wanted.select("id")).filter("possible").join(wanted, ["id", "row"])
                     .select("text", "id", "row", "blocks")
                     .mapInArrow(partial(_texts, length=length), "name long, id long, row long, start long, text binary")
                     .repartition(arrays, "name").mapInArrow(partial(_repeats, length=length), "id long, row long, start long, size long"))
    spans = (blocks.filter("not open").select("id", "row", "start", (F.col("start") + F.col("size") + length - 1).alias("end"))
             .union(partial_spans.select("id", "row", "start", (F.col("start") + F.col("size")).alias("end")))
             .groupBy("id", "row").agg(F.collect_list(F.struct("start", "end")).alias("spans")).checkpoint())

    told = possible(docs, "id", spans.select("id"))
    changed = (told.filter("possible").join(spans, ["id", "row"], "left").select("id", "row", "text", "spans")
               .mapInArrow(partial(_remove, digest=digest), _RESULT))
    text = F.coalesce("text", F.lit(""))
    same = told.filter("not possible").select(
        "id", "row", F.octet_length(text).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), (F.sha2(text.cast("binary"), 256) if digest else text).cast("binary").alias("kept"))
    kept = F.col("kept").cast("string") if digest else F.col("kept")
    return same.union(changed).select(F.when(F.col("id") != last, F.col("id")).alias(id_column), "n_bytes", "n_removed", "n_spans", kept.alias("kept"))
