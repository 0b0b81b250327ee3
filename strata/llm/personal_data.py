"""Finds personal data: known forms by pattern, repeated mentions by a skip-chain random field.

A phone number given once in full often returns without its prefix, an address as the name before its
``@``. Seen alone such a mention proves nothing. The field has a node for every mention that looks like
a number, an address or a name of one. Neighbours in the text share a chain potential; a mention
that repeats the last digits or the name of a known one, however far apart, shares a potential with it
that favours equal labels. Loopy message passing carries what patterns found to the other mentions of
the document.

Node and chain weights are learnt from the labels that patterns give to the mentions of all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import pieces, text_bytes

#: Labels of the field; all but the first are kinds of personal data, in their order.
LABELS = ("other", "email", "ip", "card", "phone")
_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MENTION = re.compile(r"\+?\(?[0-9][0-9().\x20-]{5,}[0-9]|[A-Za-z0-9._%+-]*+@?[A-Za-z0-9.-]*+")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, str]


def _digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """From each ``@`` outwards, so that long runs of name characters are read once."""
    floor, at = 0, text.find("@")
    while at >= 0:
        head = text[floor:at]
        name = len(head) - len(head.rstrip(_NAME))
        domain = _DOMAIN.match(text, at + 1) if name else None
        if domain:
            yield at - name, domain.end(), "email"
        floor = domain.end() if domain else at + 1
        at = text.find("@", floor)


def known_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of all patterns, by start and kind; places count characters."""
    out = list(_emails(text))
    out += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    out += [(*m.span(), "card") for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    out += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(out, key=lambda s: (s[0], LABELS.index(s[2])))


@dataclass
class Mention:
    """A node: its place, its features as bits, what similar mentions share, and its known label."""

    start: int
    end: int
    features: int
    key: str
    label: int


def mentions(text: str, known: list[Span]) -> list[Mention]:
    """The nodes of a text: known spans, and other numbers and names that could repeat one of them."""
    names = {text[a:b].partition("@")[0].lower() for a, b, kind in known if kind == "email"}
    taken = [(a, b, LABELS.index(kind)) for a, b, kind in known]
    free, last = [], 0
    for a, b, _ in [*taken, (len(text), len(text), 0)]:
        for m in _MENTION.finditer(text, last, max(a, last)) if a > last else ():
            found = m[0].rstrip(".-")
            if found and (sum(c.isdigit() for c in found) >= 7 or found.lower() in names):
                free.append((m.start(), m.start() + len(found), 0))
        last = max(last, b)
    out = []
    for a, b, label in sorted(taken + free):
        own = text[a:b]
        digits = _digits(own)
        is_name = "@" in own or own.lower() in names
        key = own.partition("@")[0].lower() if is_name else digits[-9:]
        size = 0 if is_name else 1 + sum(len(digits) > n for n in (8, 11, 15, 19))
        features = 1 << size | ("@" in own) << 6 | (own[0] == "+") << 7 | (own.count(".") == 3) << 8 | any(c.isalpha() for c in own) << 9 | ("-" in own or " " in own) << 10 | 1 << 11
        out.append(Mention(a, b, features, key, label))
    return out


def similar(found: list[Mention]) -> list[tuple[int, int]]:
    """Joins each mention without a label to the first known one that ends in its digits or has its name.

    Repeats of nothing known are joined to the first of them. So edges stay as few as mentions, and no
    repeat depends on those between it and the known mention.
    """
    known: dict[str, int] = {}
    for i, m in enumerate(found):
        if m.label:
            for key in (m.key, m.key[-8:], m.key[-7:]) if m.key.isdigit() else (m.key,):
                known.setdefault(key, i)
    out = []
    for i, m in enumerate(found):
        if not m.label and (first := known.setdefault(m.key, i)) != i:
            out.append((first, i))
    return out


_FEATURES = 12


def _bits(features: np.ndarray) -> np.ndarray:
    return (features[:, None] >> np.arange(_FEATURES) & 1).astype(float)


@dataclass
class Field:
    """Learnt weights, and how strongly similar mentions favour one label."""

    nodes: np.ndarray
    chain: np.ndarray
    agreement: float = 8.0

    def label_chances(self, found: list[Mention], settled: float = 1e-4, rounds: int = 1000) -> np.ndarray:
        """Each mention's label distribution after loopy message passing.

        Messages are passed until none changes by more than ``settled``; ``rounds`` only ends those
        that swing for ever.
        """
        n, k = len(found), len(LABELS)
        own = _bits(np.array([m.features for m in found])) @ self.nodes
        for i, m in enumerate(found):
            if m.label:  # no number of repeats may outweigh a pattern
                own[i] = -1e9
                own[i, m.label] = 0.0
        skips = similar(found)
        edges = np.array([(i, i + 1) for i in range(n - 1)] + skips, int).reshape(-1, 2)
        potential = np.concatenate([np.broadcast_to(self.chain, (n - 1, k, k)), np.broadcast_to(self.agreement * np.eye(k), (len(skips), k, k))])
        # Messages run both ways along each edge.
        source, target = np.concatenate([edges[:, 0], edges[:, 1]]), np.concatenate([edges[:, 1], edges[:, 0]])
        potential = np.concatenate([potential, potential.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(edges))
        messages = np.zeros((len(source), k))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + potential, axis=1)
            sent -= sent.max(axis=1, keepdims=True)
            change = np.abs(sent - messages).max(initial=0)
            messages = 0.5 * messages + 0.5 * sent
            if change <= settled:
                break
        belief = own.copy()
        np.add.at(belief, target, messages)
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)


def _candidates(part: pa.RecordBatch) -> list[str]:
    """The texts, empty for those without a digit and an ``@``, which have nothing to find."""
    data, at = text_bytes(part.column("text"))
    telling = np.concatenate([[0], np.cumsum(((data >= 48) & (data < 58)) | (data == 64))])
    some = pa.array(telling[at[1:]] > telling[at[:-1]])
    texts = [""] * part.num_rows
    for i, text in zip(np.flatnonzero(some).tolist(), part.column("text").filter(some).to_pylist(), strict=True):
        texts[i] = text
    return texts


def _observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of labelled features, and of the labels of neighbours (features -1)."""
    counts: Counter[tuple[int, int, int]] = Counter()
    for part in pieces(batches):
        for text in filter(None, _candidates(part)):
            found = mentions(text, known_spans(text))
            counts.update((m.features, m.label, 0) for m in found)
            counts.update((-1, a.label, b.label) for a, b in zip(found, found[1:], strict=False))
    if counts:
        features, first, second = zip(*counts, strict=True)
        yield pa.record_batch([pa.array(features, pa.int32()), pa.array(first, pa.int32()), pa.array(second, pa.int32()), pa.array(list(counts.values()), pa.int64())],
                              names=["features", "first", "second", "n"])


def learn_field(documents: DataFrame, text_column: str = "text") -> Field:
    """Learns from all documents; the driver gets counts of feature sets, at most 2**12 for each label."""
    rows = (documents.select(F.col(text_column).alias("text")).mapInArrow(_observe, "features int, first int, second int, n long")
            .groupBy("features", "first", "second").agg(F.sum("n").alias("n")).orderBy("features", "first", "second").collect())
    k = len(LABELS)
    near = np.ones((k, k))
    for r in rows:
        if r.features < 0:
            near[r.first, r.second] += r.n
    near /= near.sum()
    chain = np.log(near / near.sum(axis=1, keepdims=True) / near.sum(axis=0))
    seen = [r for r in rows if r.features >= 0]
    weights = np.zeros((_FEATURES, k))
    if seen:
        x, n = _bits(np.array([r.features for r in seen])), np.array([r.n for r in seen], float)
        y = np.eye(k)[[r.first for r in seen]]
        for _ in range(500):  # gradient steps of a penalised logistic regression
            chance = np.exp(x @ weights - (x @ weights).max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            weights += 0.5 * (x.T @ ((y - chance) * (n / n.sum())[:, None]) - 0.002 * weights)
    return Field(weights, 0.25 * chain)


def find_in_text(text: str, field: Field, least: float = 0.8) -> list[tuple[int, int, str, bool]]:
    """``(start, end, kind, known)`` of all spans in order; those that the field adds are not known."""
    known = known_spans(text)
    out = [(*s, True) for s in known]
    found = mentions(text, known) if known else []
    if len(found) > len(known):
        chances = field.label_chances(found)
        for m, chance in zip(found, chances, strict=True):
            if not m.label and chance[1:].max() >= least:
                out.append((m.start, m.end, LABELS[1 + int(chance[1:].argmax())], False))
    return sorted(out, key=lambda s: (s[0], LABELS.index(s[2])))


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("known", pa.bool_())]))


def _find(batches: Iterator[pa.RecordBatch], field: Field) -> Iterator[pa.RecordBatch]:
    for part in pieces(batches):
        spans = [[dict(zip(("start", "end", "kind", "known"), s, strict=True)) for s in find_in_text(t, field)] if t else [] for t in _candidates(part)]
        yield pa.record_batch([part.column("id"), pa.array(spans, _SPANS)], names=["id", "spans"])


def find_personal_data(documents: DataFrame, field: Field, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, spans)``, one row for each row of ``documents``; a NULL text has no spans.

    ``spans`` has ``start, end, kind, known`` in order. Places count characters, ``end`` is exclusive.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(partial(_find, field=field), f"id {kind}, spans array<struct<start: int, end: int, kind: string, known: boolean>>")
            .withColumnRenamed("id", id_column))


def _redact(batches: Iterator[pa.RecordBatch], field: Field) -> Iterator[pa.RecordBatch]:
    for part in pieces(batches):
        texts = part.column("text").to_pylist()
        for i, text in enumerate(_candidates(part)):
            for start, end, kind, _ in _apart(find_in_text(text, field)) if text else ():
                texts[i] = f"{texts[i][:start]}<{kind}>{texts[i][end:]}"
        at = part.schema.get_field_index("text")
        yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))


def _apart(spans: list[tuple[int, int, str, bool]]) -> list[tuple[int, int, str, bool]]:
    """Overlapping spans as one of the first kind, last span first."""
    out: list[tuple[int, int, str, bool]] = []
    for span in spans:
        if out and span[0] < out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], span[1]), *out[-1][2:])
        else:
            out.append(span)
    return out[::-1]


def redact(documents: DataFrame, field: Field) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind in angle brackets."""
    return documents.mapInArrow(partial(_redact, field=field), documents.schema)
