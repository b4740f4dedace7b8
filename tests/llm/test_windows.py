"""Words left without repeated windows equal those of a plain count."""

import random
from collections import Counter

import pytest

from transitlake.llm import windows as W

from .rows import documents, no_documents, split


def _expected(texts, length):
    """Total words, removed words and the rest of each text."""
    words = [split(t) for t in texts]
    seen = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - length + 1) if seen[tuple(w[i:i + length])] > 1
                for j in range(i, i + length)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def _passages():
    """Texts made up for the test: shared passages around the limit, repeats in a text, a common line."""
    rng = random.Random(11)
    word = [f"w{i}é" for i in range(300)]
    line = [rng.choice(word) for _ in range(20)]
    shared = [rng.choice(word) for _ in range(60)]

    def some(n):
        return [rng.choice(word) for _ in range(n)]

    texts = [some(50) + shared[:n] + some(40) for n in (33, 34, 35, 36, 60)]
    texts += [some(30) + line + some(30) for _ in range(40)]
    twice = some(45)
    texts += [twice + some(9) + twice, ["same"] * 900, ["same"] * 34, ["same"] * 35, some(35)]
    return [rng.choice(["\n", " ", " \t"]).join(t) for t in texts]


@pytest.mark.parametrize("length,crowd", [(35, 1000), (35, 3), (35, 0), (8, 5)])
def test_rest_equals_a_plain_count(spark, length, crowd):
    texts = [r["text"] for r in documents(spark).collect()] + _passages()
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: tuple(r)[1:] for r in W.without_repeated_windows(frame, length, crowd).collect()}
    assert [got[i] for i in range(len(texts))] == _expected(texts, length)


def test_nulls_clashing_columns_and_no_documents(spark):
    rows = documents(spark).withColumnRenamed("size", "minimiser").withColumnRenamed("shard", "words")
    assert W.without_repeated_windows(rows).count() == rows.count()
    assert W.without_repeated_windows(no_documents(spark)).count() == 0
