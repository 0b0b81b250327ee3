"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A letter trigram is their product after rotating the
first letter's vector twice and the second's once, so order matters. A text's vector is the sum of its
trigrams' vectors, and a language's prototype is the sum of its texts' normalised vectors. Vectors of
different trigrams are nearly at right angles, so the cosine of a text and a prototype tells how much
of the text's trigrams the language shares.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import pieces

#: Components of a vector.
DIMENSIONS = 512
#: Letter classes: 0 parts words, then a to z, and others share the rest by hash.
_CLASSES = 64
#: The answer for a text without letters.
UNKNOWN = "und"


@cache
def _letter_classes() -> np.ndarray:
    """The class of every character."""
    out = np.zeros(sys.maxunicode + 1, np.uint8)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            low = ord(char.lower()[0])
            out[code] = low - 96 if 97 <= low <= 122 else 27 + low * 2654435761 % (1 << 32) % (_CLASSES - 27)
    return out


@cache
def _vectors() -> tuple[np.ndarray, np.ndarray]:
    """Vectors of all pairs of letters, already rotated and multiplied, and of single letters."""
    letters = np.random.default_rng(512).choice(np.array([-1, 1], np.float32), (_CLASSES, DIMENSIONS))
    pairs = np.roll(letters, 2, axis=1)[:, None] * np.roll(letters, 1, axis=1)
    return pairs.reshape(-1, DIMENSIONS), letters


def _trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct trigrams of each text with their counts; none for a text without letters."""
    classes = _letter_classes()
    for text in texts.to_pylist():
        found = classes[np.frombuffer((text or "").encode("utf-32-le"), np.uint32)]
        # One class 0 stands for whatever is between two words.
        keep = found > 0
        keep[1:] |= found[:-1] > 0
        found = np.concatenate([[0], found[keep], [0]]).astype(np.int32)
        if not found.any():
            yield np.zeros(0, np.int64), np.zeros(0, np.float32)
            continue
        grams = np.sort((found[:-2] * _CLASSES + found[1:-1]) * _CLASSES + found[2:])
        first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        yield grams[first], np.diff(np.append(first, len(grams))).astype(np.float32)


def _vector(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    pairs, letters = _vectors()
    total = np.zeros(DIMENSIONS, np.float32)
    for begin in range(0, len(grams), 1 << 14):
        some = grams[begin:begin + (1 << 14)]
        bound = pairs[some // _CLASSES]
        bound *= letters[some % _CLASSES]
        total += counts[begin:begin + (1 << 14)] @ bound
    return total


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language the sum of the partition's texts, each of which counts alike."""
    sums: dict[str, dict[str, np.ndarray]] = {}
    for part in pieces(batches):
        for lang, (grams, counts) in zip(part.column("lang").to_pylist(), _trigrams(part.column("text")), strict=True):
            if len(grams):
                total = sums.setdefault(lang, np.zeros(_CLASSES ** 3, np.float32))
                total[grams] += counts / np.linalg.norm(counts)
    for lang, total in sums.items():
        grams = np.flatnonzero(total)
        yield pa.record_batch([pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()),
                               pa.array(_vector(grams, total[grams]).astype(np.float64))], names=["lang", "component", "value"])


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A vector of length 1 for each language of ``lang, text``; all rows with both are read.

    The driver gets one vector for each language, of which there are few.
    """
    rows = (labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
            .mapInArrow(_bundle, "lang string, component int, value double")
            .groupBy("lang", "component").agg(F.sum("value").alias("value")).collect())
    out: dict[str, np.ndarray] = {}
    for lang, component, value in rows:
        out.setdefault(lang, np.zeros(DIMENSIONS))[component] = value
    return {k: out[k] / (np.linalg.norm(out[k]) or 1) for k in sorted(out)}


def _predict(batches: Iterator[pa.RecordBatch], prototypes: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    names = list(prototypes)
    # What all languages have in common tells nothing and would hide small differences.
    table = np.array([*prototypes.values()], np.float32).reshape(len(names), DIMENSIONS)
    common = table.mean(axis=0) if len(names) > 1 else np.zeros(DIMENSIONS, np.float32)
    apart = table - common
    apart /= np.maximum(np.linalg.norm(apart, axis=1, keepdims=True), 1e-9)
    for part in pieces(batches):
        langs, scores = [], []
        for grams, counts in _trigrams(part.column("text")):
            if not len(grams) or not names:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            vector = _vector(grams, counts)
            vector /= np.linalg.norm(vector) or 1
            best = int(np.argmax(apart @ (vector - common * (vector @ common) / max(common @ common, 1e-9))))
            langs.append(names[best])
            scores.append(float(np.clip(table[best] @ vector, 0, 1)))
        columns = [part.column(c) for c in part.schema.names if c != "text"]
        yield pa.record_batch([*columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                              names=[*(c for c in part.schema.names if c != "text"), "lang_pred", "score"])


def identify_languages(documents: DataFrame, prototypes: dict[str, np.ndarray], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, lang_pred, score)``, one row for each row of ``documents``.

    ``score`` is the cosine with the language's prototype, 0 if negative. A text that is NULL or has no
    letter is ``und`` with score 0, and so is every text if there are no prototypes.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(partial(_predict, prototypes=prototypes), f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column))


def _keep(batches: Iterator[pa.RecordBatch], prototypes: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for part in pieces(batches):
        if not prototypes:
            yield part.filter(pa.array([len(grams) > 0 for grams, _ in _trigrams(part.column("text"))], pa.bool_()))
            continue
        told = next(_predict(iter([part.select(["text"])]), prototypes))
        known = pc.not_equal(told.column("lang_pred"), UNKNOWN)
        at = part.schema.get_field_index("lang")
        filled = pc.if_else(known, pc.coalesce(part.column("lang"), told.column("lang_pred").cast(part.schema.field(at).type)), part.column("lang"))
        yield part.set_column(at, part.schema.field(at), filled).filter(known)


def keep_identified(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """The rows of ``documents`` whose text has a language; a NULL ``lang`` is filled in.

    Without prototypes no language can be told: only texts without letters go, and ``lang`` stays NULL.
    """
    return documents.mapInArrow(partial(_keep, prototypes=prototypes), documents.schema)
