"""Words of whole text columns as 64-bit hashes, computed for many documents at once.

The functions work on the UTF-8 bytes of an Arrow text column inside a Spark task. No Python string
is made per word, so a pass over a text column costs a few nanoseconds a byte. Separators are ASCII,
which never occurs inside a multi-byte character, so splitting bytes equals splitting text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer document is one piece of its own.
CHUNK_BYTES = 1 << 18
#: Documents worked on at once.
CHUNK_DOCS = 4096

_MUL = np.uint64(0xFF51AFD7ED558CCD)
_MUL2 = np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(33)
#: Keeps the first n bytes of eight.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that any subset of bits is usable."""
    h = (h ^ (h >> _SHIFT)) * _MUL
    h = (h ^ (h >> _SHIFT)) * _MUL2
    return h ^ (h >> _SHIFT)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and each row's offsets; NULL counts as empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def unmix(h: np.ndarray) -> np.ndarray:
    """The inverse of :func:`mix`."""
    h = (h ^ (h >> _SHIFT)) * np.uint64(pow(int(_MUL2), -1, 1 << 64))
    h = (h ^ (h >> _SHIFT)) * np.uint64(pow(int(_MUL), -1, 1 << 64))
    return h ^ (h >> _SHIFT)


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded bytes, so that memory doesn't follow the batch size."""
    for batch in batches:
        _, at = text_bytes(batch.column(batch.schema.get_field_index(text)))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(at, at[begin] + size, "right")) - 1
            end = min(max(end, begin + 1), begin + CHUNK_DOCS, batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case, followed by eight zero bytes."""
    out = np.zeros(len(data) + 8, np.uint8)
    np.add(data, ((data - np.uint8(65)) < 26).view(np.uint8) << np.uint8(5), out=out[:len(data)])
    return out


def _is_space(data: np.ndarray) -> np.ndarray:
    """Space and the characters 9 to 13."""
    return (data == 32) | ((data - np.uint8(9)) < 5)


def _is_symbol(data: np.ndarray) -> np.ndarray:
    """All of ASCII but digits and small letters."""
    return (data < 128) & ((data - np.uint8(48)) >= 10) & ((data - np.uint8(97)) >= 26)


def word_spans(data: np.ndarray, at: np.ndarray, symbols: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in lowered bytes, and for each row the offsets of its words.

    Words are parted by white space, or with ``symbols`` by every ASCII character that is neither
    digit nor letter.
    """
    body = data[:at[-1]]
    inside = np.zeros(len(body) + 1, bool)
    np.logical_not(_is_symbol(body) if symbols else _is_space(body), out=inside[:-1])
    heads = at[:-1][at[:-1] < len(body)]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    first[heads] = inside[heads]
    last = inside[:-1] & ~inside[1:]
    tails = at[1:][at[1:] > 0] - 1
    last[tails] = inside[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, at)


def word_hashes(column: pa.Array, symbols: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, and for each row the offsets of its words (rows + 1)."""
    raw, at = text_bytes(column)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    data = lowered(raw)
    starts, ends, words_at = word_spans(data, at, symbols)
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    left = ends - starts
    total = mix((eight[starts] & _FIRST[np.minimum(left, 8)]) + left.astype(np.uint64) * _MUL2)
    longer = np.flatnonzero(left > 8)
    step = 8
    while len(longer):
        more = eight[starts[longer] + step] & _FIRST[np.minimum(left[longer] - step, 8)]
        total[longer] = mix(total[longer] * _MUL2 + more)
        step += 8
        longer = longer[left[longer] > step]
    return total, words_at


def ngrams(words: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``n`` consecutive words of one row each, and the row offsets of the result."""
    counts = np.maximum(np.diff(at) - n + 1, 0)
    out = np.concatenate([[0], np.cumsum(counts)])
    if not out[-1]:
        return np.zeros(0, np.uint64), out
    begin = np.repeat(at[:-1] - out[:-1], counts) + np.arange(out[-1])
    total = np.zeros(len(begin), np.uint64)
    for j in range(n):
        total = total * _MUL2 + words[begin + j]
    return mix(total), out
