"""Vector codes against a plain computation with Python's whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from strata.llm.vector_codes import EntryTree, compress


def nearest(part, book):
    return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))


def expected(rows, parts, entries, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for _, v, _ in kept] for p in range(parts)]
    first = sorted(range(len(kept)), key=lambda r: (kept[r][0], kept[r][1]))[:entries]
    books = [[part[r] for r in first] for part in cut]
    for _ in range(rounds):
        for part, book in zip(cut, books, strict=True):
            groups = {}
            for v in part:
                groups.setdefault(nearest(v, book)[1], []).append(v)
            for i, own in groups.items():
                book[i] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    name = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    out, totals = [], {}
    for r, (i, _, label) in enumerate(kept):
        found = [nearest(part[r], book) for part, book in zip(cut, books, strict=True)]
        error = sum(d for d, _ in found)
        totals[label] = totals.get(label, 0) + error
        out.append((i, "".join(f"{n:02x}" for _, n in found), error, label))
    return sorted((i, code, error, totals[label], name) for i, code, error, label in out)


@pytest.mark.parametrize(("entries", "size"), [(64, 1.0), (256, 1.0), (40, 9000.0)])
def test_codes_equal_a_plain_search(spark, entries, size):
    rng = random.Random(5)
    # Few distinct values give many ties and repeated vectors.
    rows = [(i, [float(np.float32(rng.choice((rng.gauss(0, size), size / 4, -size / 4)))) for _ in range(8)], rng.choice((None, 1, 2))) for i in range(300)]
    rows += [(400, None, 1), (401, [], 1), (402, [1.0] * 7 + [None], None), (403, [math.nan] * 8, 2), (404, [-math.inf] * 8, 2), (7, rows[7][1], 1)]
    df = spark.createDataFrame([(*r, "x", 0) for r in rows], "id long, vector array<float>, label int, code string, error int").repartition(3)
    assert sorted(map(tuple, compress(df, 4, entries, 3).collect())) == expected(rows, 4, entries, 3)


def test_no_vectors_give_no_codes(spark):
    df = spark.createDataFrame([(1, None, 1)], "id long, vector array<float>, label int")
    assert compress(df).count() == 0


def test_tree_finds_the_lowest_of_equally_near_entries():
    rng = np.random.default_rng(1)
    entries = rng.integers(-3, 4, (500, 3)).astype(float)
    queries = rng.integers(-5, 6, (2000, 3)).astype(float)
    apart = ((queries[:, None] - entries) ** 2).sum(axis=2)
    number, distance = EntryTree(entries).nearest(queries)
    assert (number == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()
