"""Token counts of document sections from one encoding of the whole document.

Encoding sections one by one gives other tokens at their borders. So each document is encoded once, the
tokens' places in the text are worked out, and each token is given to the section where it starts. A
document's sections then always add up to its tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache, partial
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import pieces

if TYPE_CHECKING:  # only the tasks that count tokens need it
    import tiktoken

#: How byte-level vocabularies of rank files split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A vocabulary file beyond this isn't sent to the tasks.
_MOST_BYTES = 64 << 20


@cache
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder and the number of bytes of each token."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), lengths


def attribute(token_ends: np.ndarray, section_ends: np.ndarray, rule: str = "start") -> np.ndarray:
    """Tokens of each section, from places where tokens and sections end; both cover the same bytes.

    A token across a border counts where it starts, or with ``rule="end"`` where its last byte is.
    """
    place = np.concatenate([[0], token_ends[:-1]]) if rule == "start" else token_ends - 1
    return np.bincount(np.searchsorted(section_ends, place, "right"), minlength=len(section_ends))


def _count(batches: Iterator[pa.RecordBatch], ranks: bytes, rule: str) -> Iterator[pa.RecordBatch]:
    encoding, lengths = _encoding(ranks)
    for part in pieces(batches):
        out = []
        for text in part.column("text").to_pylist():
            if not text:
                out.append((0, 0, []))
                continue
            ends = np.cumsum(lengths[encoding.encode_ordinary(text)])
            borders = np.append(np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == 10) + 1, ends[-1])
            borders = np.unique(borders)
            crossing = len(borders) - len(np.intersect1d(borders, ends, assume_unique=True))
            out.append((len(ends), crossing, attribute(ends, borders, rule).tolist()))
        tokens, crossing, sections = zip(*out, strict=True)
        yield pa.record_batch([part.column("id"), pa.array(tokens, pa.int64()), pa.array(crossing, pa.int64()), pa.array(sections, pa.list_(pa.int64()))],
                              names=["id", "n_tokens", "n_crossed", "line_tokens"])


def count_line_tokens(documents: DataFrame, ranks_path: str | None = None, rule: str = "start", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, n_tokens, n_crossed, line_tokens)``, one row for each row of ``documents``.

    ``line_tokens`` has the tokens of each line, its line break included, and adds up to ``n_tokens``;
    ``n_crossed`` counts line ends that lie inside a token. A NULL or empty text has no lines.
    ``ranks_path`` is a file of token ranks on the driver; without it the byte-level file in the folder
    ``TOKENIZER_DIR`` is taken.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    if os.path.getsize(path) > _MOST_BYTES:
        raise ValueError(f"{path} has over {_MOST_BYTES} bytes")
    with open(path, "rb") as file:
        ranks = file.read()
    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(partial(_count, ranks=ranks, rule=rule), f"id {kind}, n_tokens long, n_crossed long, line_tokens array<long>")
            .withColumnRenamed("id", id_column))
