"""Finds toxic words with a linear-chain conditional random field and scores documents by them.

Labels say which documents are toxic, not which of their words. So words are labelled first: units (whole
words and word beginnings, which inflected forms share) that are far more frequent in toxic documents
than in others are marks, and a marked word of a toxic document is a toxic word. A marked word of another
document is not, so marks that also have harmless uses get low weights.

The field has a node for each word, toxic or not, with a weight for each mark, and a weight for two toxic
words in a row. Words without marks are harmless, so that long texts don't become toxic by their length.
The forward pass sums over all labellings, which gives the chance that any word of a document is toxic:
its score. With the backward pass it gives each word's own chance.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import lowered, mix, pieces, text_bytes, word_hashes, word_spans

#: Lengths in bytes of the word beginnings that are units.
_BEGINNINGS = range(3, 9)
#: Words of a training chain at most.
_CHAIN = 16
#: Tasks that a sample of labelled documents is spread over.
_SAMPLE_TASKS = 16


def word_units(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word's units, a row for each kind with 0 for none, and the offsets of each text's words."""
    whole, words_at = word_hashes(column, symbols=True)
    if not len(whole):
        return np.zeros((1 + len(_BEGINNINGS), 0), np.uint64), words_at
    raw, at = text_bytes(column)
    data = lowered(raw)
    starts, ends, _ = word_spans(data, at, symbols=True)
    head = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[starts]
    out = [whole]
    for n in _BEGINNINGS:
        begun = mix((head & np.uint64((1 << 8 * n) - 1)) + np.uint64(n))
        out.append(np.where(ends - starts > n, begun, np.uint64(0)))
    return np.array(out), words_at


@dataclass
class ToxicityField:
    """Sorted hashes of marks and their weights, the weight of every marked word, and that of two toxic words in a row."""

    marks: np.ndarray
    weights: np.ndarray
    word: float
    repeat: float

    def find_marks(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(word, mark)`` of all marked words in order; a word may have several marks."""
        low = np.uint64(0xFFFF)
        table = np.zeros(1 << 16, bool)
        table[self.marks & low] = True
        _, word = hits = np.nonzero(table[units & low])
        if not len(self.marks):
            return word, word
        found = units[hits]
        mark = np.minimum(np.searchsorted(self.marks, found), len(self.marks) - 1)
        real = np.flatnonzero(self.marks[mark] == found)
        real = real[np.argsort(word[real], kind="stable")]
        return word[real], mark[real]

    def word_chances(self, scores: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each marked word's part in the log of the sum over all labellings, and its chance to be toxic.

        ``follows`` tells which words come right after the marked word before them. The words between
        others are harmless, which leaves nothing to pass on.
        """
        twice, own, near = math.exp(self.repeat), np.exp(np.minimum(scores, 50.0)).tolist(), follows.tolist()
        forward, ratio = [], 0.0  # how much more labellings up to here end toxic than harmless
        for weight, after in zip(own, near, strict=True):
            ratio = weight * (1 + twice * ratio) / (1 + ratio) if after else weight
            forward.append(ratio)
        backward, ratio = [], 1.0
        for weight, after in zip(own[::-1], near[::-1], strict=True):
            backward.append(ratio)
            ratio = (1 + weight * twice * ratio) / (1 + weight * ratio) if after else 1.0
        odds = np.array(forward) * np.array(backward[::-1])
        return np.log1p(forward), odds / (1 + odds)


def _runs(word: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which of the marked words come right after another one of the same text."""
    follows = np.zeros(len(word), bool)
    follows[1:] = (np.diff(word) == 1) & ~np.isin(word[1:], at)
    return follows


def _count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents of the partition each unit occurs; 0 stands for all documents."""
    found: tuple[list[np.ndarray], list[np.ndarray]] = ([np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)])
    for part in pieces(batches):
        units, at = word_units(part.column("text"))
        for toxic, a, b in zip(part.column("toxic").to_pylist(), at[:-1], at[1:], strict=True):
            found[toxic].append(np.unique(np.append(units[:, a:b], np.uint64(0))))
    for toxic in (0, 1):
        unit, n = np.unique(np.concatenate(found[toxic]), return_counts=True)
        yield pa.record_batch([pa.array(unit.view(np.int64)), pa.array(n * toxic), pa.array(n * (1 - toxic))], names=["unit", "toxic", "other"])


def _chains(batches: Iterator[pa.RecordBatch], field: ToxicityField) -> Iterator[pa.RecordBatch]:
    """Distinct training chains, which are marked words in a row: each mark as place times marks plus number."""
    counts: Counter[tuple[int, tuple[int, ...]]] = Counter()
    for part in pieces(batches):
        units, at = word_units(part.column("text"))
        word, mark = field.find_marks(units)
        words, first = np.unique(word, return_index=True)
        toxic = np.asarray(part.column("toxic"))[np.searchsorted(at, words, "right") - 1]
        chain: list[int] = []
        place = 0
        for i, (own, follows) in enumerate(zip(np.split(mark, first[1:]), _runs(words, at), strict=True) if len(words) else ()):
            if chain and (not follows or place + 1 == _CHAIN):
                counts[int(toxic[i - 1]), tuple(chain)] += 1
                chain = []
            place = place + 1 if chain else 0
            chain += (place * len(field.marks) + own).tolist()
        if chain:
            counts[int(toxic[-1]), tuple(chain)] += 1
    yield pa.record_batch([pa.array([k[0] for k in counts], pa.int32()), pa.array([k[1] for k in counts], pa.list_(pa.int32())), pa.array(list(counts.values()), pa.int64())],
                          names=["toxic", "marks", "n"])


def _fit(field: ToxicityField, toxic: np.ndarray, marks: list[np.ndarray], n: np.ndarray, steps: int = 300, penalty: float = 0.02) -> None:
    """Maximises the chains' penalised likelihood by gradient steps of adapted size."""
    chain = np.repeat(np.arange(len(n)), [len(m) for m in marks])
    place, mark = np.divmod(np.concatenate(marks), len(field.marks))
    inside = np.zeros((_CHAIN, len(n)), bool)
    inside[place, chain] = True
    truth = np.zeros(inside.shape)
    truth[place, chain] = toxic[chain]
    pairs = (truth[1:] * truth[:-1]).sum(axis=0)
    values = np.concatenate([np.zeros(len(field.marks)), [0.0, 0.0]])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        scores = np.full(inside.shape, values[-2])
        np.add.at(scores, (place, chain), values[mark])
        own, twice = np.exp(np.minimum(scores, 50)) * inside, math.exp(values[-1])
        forward, backward = np.zeros_like(own), np.ones_like(own)
        forward[0] = own[0]
        for t in range(1, _CHAIN):
            forward[t] = own[t] * (1 + twice * forward[t - 1]) / (1 + forward[t - 1])
            u = own[-t]
            backward[-t - 1] = (1 + u * twice * backward[-t]) / (1 + u * backward[-t])
        chance = forward * backward / (1 + forward * backward)
        # Of labellings with a toxic word here, the share with a toxic one before it.
        both = chance[1:] * twice * forward[:-1] / (1 + twice * forward[:-1])
        wrong = (truth - chance) * n
        slope = np.concatenate([np.bincount(mark, wrong[place, chain], len(field.marks)), [wrong.sum(), ((pairs - both.sum(axis=0)) * n).sum()]]) - penalty * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        values += 0.1 * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
    field.weights, field.word, field.repeat = values[:-2], float(values[-2]), float(values[-1])


def _contexts(batches: Iterator[pa.RecordBatch], field: ToxicityField) -> Iterator[pa.RecordBatch]:
    """The two words before and the two after each occurrence of a mark."""
    for part in pieces(batches):
        units, at = word_units(part.column("text"))
        word, mark = field.find_marks(units)
        marks = pa.array(field.marks[mark].view(np.int64))
        for side, edge in ((1, at[:-1]), (-1, at[1:] - 1)):
            inside = np.ones(units.shape[1], np.uint64)
            inside[edge[np.diff(at) > 0]] = 0
            near = np.roll(units[0], side) * inside
            context = mix(np.roll(near, side) * inside * np.uint64(3) + near)[word]
            yield pa.record_batch([marks, pa.array(np.full(len(word), side, np.int32)), pa.array(context.view(np.int64))], names=["unit", "side", "context"])


def _telling(counts: DataFrame, toxic: int, other: int, least_ratio: float) -> DataFrame:
    """Units far more frequent in the ``toxic`` documents than in the ``other`` ones, by the log-likelihood ratio."""
    share = toxic / (toxic + other)
    ratio = f"2 * (toxic * ln(toxic / ((toxic + other) * {share}D)) + if(other = 0, 0, other * ln(other / ((toxic + other) * {1 - share}D))))"
    return counts.filter(f"toxic * {other} > 5 * other * {toxic}").withColumn("ratio", F.expr(ratio)).filter(F.col("ratio") > least_ratio)


def _find_marks(texts: DataFrame, least_ratio: float, most: int) -> np.ndarray:
    """The marks of ``text, toxic``; see :func:`learn_toxicity`.

    A toxic document with many copies would make marks of all its words. Copies of a word have the same
    neighbours, at one side at least. So occurrences with the same neighbours count once, and a unit that has
    few different neighbours for its number is no mark.
    """
    counts = (texts.mapInArrow(_count_units, "unit long, toxic long, other long").groupBy("unit")
              .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).checkpoint())
    totals = counts.filter("unit = 0").first()
    if not totals or not totals.toxic or not totals.other:
        return np.zeros(0, np.uint64)

    def taken(telling: DataFrame) -> np.ndarray:
        return np.sort(telling.orderBy(F.desc("ratio"), "unit").limit(most).select("unit").toArrow().column("unit").to_numpy().view(np.uint64))

    frequent = _telling(counts.filter("unit != 0"), totals.toxic, totals.other, least_ratio)
    field = ToxicityField(taken(frequent), np.zeros(0), 0.0, 0.0)
    places = (texts.filter("toxic = 1").mapInArrow(partial(_contexts, field=field), "unit long, side int, context long").groupBy("unit", "side", "context").count()
              .groupBy("unit", "side").agg(F.count("*").alias("places"), F.sum("count").alias("times"))
              .groupBy("unit").agg(F.min("places").alias("toxic"), F.max("times").alias("times")).filter("toxic > 0.15 * times"))
    return taken(_telling(places.join(counts.select("unit", "other"), "unit"), totals.toxic, totals.other, least_ratio))


def learn_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 6000, most_marks: int = 1 << 17, most_chains: int = 1 << 16, least_ratio: float = 30.0,
                   id_column: str = "doc_id", text_column: str = "text") -> ToxicityField:
    """Learns from ``labels`` of ``id_column, toxic`` (1 or 0) and the whole texts of those documents.

    At most ``sample`` documents of each label are used, chosen by a hash of their id. The driver gets at
    most ``most_marks`` marks and ``most_chains`` distinct chains, the most telling and frequent ones.
    ``least_ratio`` is the log-likelihood ratio that makes a mark. Of several labels of one document the
    highest counts; NULL labels and ids don't. Without both labels nothing is toxic.
    """
    known = labels.filter(f"toxic IN (0, 1) AND {id_column} IS NOT NULL").groupBy(F.col(id_column).alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = [known.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("id"), "id").limit(sample) for toxic in (0, 1)]
    texts = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "id")
             .select("text", "toxic").repartition(_SAMPLE_TASKS).checkpoint())
    field = ToxicityField(_find_marks(texts, least_ratio, most_marks), np.zeros(0), 0.0, 0.0)
    if len(field.marks):
        chains = (texts.mapInArrow(partial(_chains, field=field), "toxic int, marks array<int>, n long").groupBy("toxic", "marks")
                  .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "toxic", "marks").limit(most_chains).toArrow())
        totals = dict(map(tuple, known.groupBy("toxic").count().collect()))
        toxic = chains.column("toxic").to_numpy()
        # Each document of the sample stands for as many as there are of its label.
        n = chains.column("n").to_numpy() * np.array([max(1.0, totals[label] / sample) for label in (0, 1)])[toxic]
        _fit(field, toxic, [np.array(m, np.int64) for m in chains.column("marks").to_pylist()], n)
    return field


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())]))


def _score(batches: Iterator[pa.RecordBatch], field: ToxicityField, least: float) -> Iterator[pa.RecordBatch]:
    for part in pieces(batches):
        units, at = word_units(part.column("text"))
        word, mark = field.find_marks(units)
        words, place = np.unique(word, return_inverse=True)
        row = np.searchsorted(at, words, "right") - 1
        scores = field.word + np.bincount(place, field.weights[mark], len(words))
        follows = _runs(words, at)
        sums, chances = field.word_chances(scores, follows)
        totals = np.bincount(row, sums, part.num_rows)
        spans: list[list[dict]] = [[] for _ in range(part.num_rows)]
        toxic = np.flatnonzero(chances >= least)
        if len(toxic):
            raw, bytes_at = text_bytes(part.column("text"))
            starts, ends, _ = word_spans(lowered(raw), bytes_at, symbols=True)
            characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
            # Toxic words in a row are one span.
            for run in np.split(toxic, np.flatnonzero((np.diff(toxic) > 1) | ~follows[toxic[1:]]) + 1):
                text, first, last = row[run[0]], words[run[0]], words[run[-1]]
                begin = characters[bytes_at[text]]
                spans[text].append({"start": characters[starts[first]] - begin, "end": characters[ends[last]] - begin, "chance": chances[run].max()})
        yield pa.record_batch([part.column("id"), pa.array(-np.expm1(-totals)), pa.array(spans, _SPANS)], names=["id", "score", "spans"])


def score_toxicity(documents: DataFrame, field: ToxicityField, least: float = 0.5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, score, spans)``, one row for each row of ``documents``.

    ``score`` is the chance that any word is toxic: 0 for a text that is NULL or has no marked word.
    ``spans`` has ``start, end, chance`` of toxic words with a chance of at least ``least``; places count
    characters, ``end`` is exclusive. Other columns are ignored, and repeated ids each have their row.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(partial(_score, field=field, least=least), f"id {kind}, score double, spans array<struct<start: int, end: int, chance: double>>")
            .withColumnRenamed("id", id_column))
