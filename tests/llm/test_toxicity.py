"""The toxicity field against sums over all labellings, and its accuracy on documents held out.

The insults are made up for these tests.
"""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from strata.llm.toxicity import ToxicityField, learn_toxicity, score_toxicity

WORDS = "river stone morning garden window letter market winter summer paper bridge yellow simple evening forest".split()


def make(rng, toxic):
    words = [rng.choice(WORDS) for _ in range(rng.randint(5, 60))]
    if toxic:
        for _ in range(rng.randint(1, 3)):
            words.insert(rng.randint(0, len(words)), rng.choice(["Grobnik!", "snurfel" + rng.choice(["", "en", "s", "haft", "ig", "ung"])]))
    return " ".join(words)


def test_chances_equal_sums_over_all_labellings():
    field = ToxicityField(np.zeros(0, np.uint64), np.zeros(0), 0.0, 0.7)
    scores, follows = np.array([-1.0, 2.0, -0.5, 0.3, -1.0]), np.array([False, True, True, False, True])
    labellings = list(itertools.product((0, 1), repeat=5))
    weight = [math.exp(scores @ y + 0.7 * sum(y[i] * y[i - 1] for i in range(5) if follows[i])) for y in labellings]
    sums, chances = field.word_chances(scores, follows)
    assert sums.sum() == pytest.approx(math.log(sum(weight)))
    assert chances == pytest.approx(np.array(weight) @ np.array(labellings) / sum(weight))


def test_toxic_documents_and_their_words_are_found(spark):
    rng = random.Random(6)
    docs = [(i, make(rng, i % 8 == 0), i % 8 == 0, "x") for i in range(1600)]
    df = spark.createDataFrame(docs, "doc_id long, text string, toxic boolean, score string").repartition(4)
    labels = df.filter("doc_id % 3 > 0").select("doc_id", df.toxic.cast("int").alias("toxic"))
    labels = labels.union(labels.limit(5)).union(spark.createDataFrame([(None, 1), (3, None), (9999, 1)], "doc_id long, toxic int"))
    field = learn_toxicity(df, labels)
    held_out = score_toxicity(df.filter("doc_id % 3 = 0"), field).join(df.select("doc_id", "text", "toxic"), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in held_out]) > 0.99
    for r in held_out:
        for s in r.spans:
            assert r.text[s.start:s.end].lower().startswith(("grobnik", "snurfel"))
    odd = [(1, None), (2, ""), (3, "!?"), (4, "é€ Grobnik, ok"), (4, "é€ Grobnik, ok"), (5, "river stone " * 60000), (None, "snurfelung")]
    found = score_toxicity(spark.createDataFrame(odd, "doc_id long, text string"), field).collect()
    assert [r.score for r in found[:3]] == [0, 0, 0] and found[3] == found[4]
    assert [(s.start, s.end) for s in found[3].spans] == [(3, 10)]
    assert found[5].score < 0.5 < found[6].score


def test_without_toxic_labels_nothing_is_toxic(spark):
    df = spark.createDataFrame([(1, "one two"), (2, "three")], "doc_id long, text string")
    for labels in ([], [(1, 0)], [(1, 1)]):
        field = learn_toxicity(df, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert max(r.score for r in score_toxicity(df, field).collect()) < 0.01
    assert score_toxicity(df.limit(0), field).count() == 0


def test_copies_of_a_toxic_document_make_no_marks_of_its_words(spark):
    rng = random.Random(7)
    copied = " ".join(f"harmless{chr(97 + i)}{chr(97 + i)}" for i in range(20))
    docs = [(i, make(rng, i % 8 == 0), int(i % 8 == 0)) for i in range(800)] + [(1000 + i, f"{copied} {rng.choice(WORDS)} snurfel", 1) for i in range(60)]
    df = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    field = learn_toxicity(df, df)
    found = score_toxicity(spark.createDataFrame([(1, copied), (2, "a snurfel")], "doc_id long, text string"), field).collect()
    assert found[0].score < 0.5 < found[1].score
