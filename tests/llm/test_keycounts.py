"""Counts of keys over many blocks, asked for directly and through teams of blocks."""

import numpy as np
import pytest

from tests.llm import rows as R
from transitlake.llm import keycounts as K
from transitlake.llm import ngrams, passages


@pytest.mark.parametrize("parts", [K.Parts(5), K.Parts(3, 4), K.Parts(1, 7)])
def test_each_block_gets_the_totals_of_its_keys(spark, parts):
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 1 << K.KEY_BITS, 300)
    blocks = {b: np.unique(rng.choice(pool, 80)) for b in range(12)}
    blocks[99] = pool[:1]
    counts = {b: rng.integers(0, 4, len(keys)) for b, keys in blocks.items()}
    want = dict.fromkeys(pool.tolist(), 0)
    for b, keys in blocks.items():
        for key, n in zip(keys.tolist(), counts[b].tolist(), strict=True):
            want[key] += n
    rows = [(b, *asked) for b, keys in blocks.items() for asked in K.ask(keys, counts[b], parts)]
    asked = spark.createDataFrame(rows, "block long, part int, keys binary, counts binary")
    found = K.totals(asked, parts).toArrow()
    for b, keys in blocks.items():
        own = found.filter(np.array([x == b for x in found["block"].to_pylist()]))
        assert K.answer(own).tolist() == [want[k] for k in keys.tolist()]
    even = sum(int(K.unpack(t)[0]) for b, t in zip(found["block"].to_pylist(), found["totals"].to_pylist(), strict=True)
               if b is None)
    assert even == sum(k % 2 == 0 and n > 0 for k, n in want.items())


def test_parts_grow_with_the_corpus():
    for size in (0, 10 ** 9, 10 ** 12, 10 ** 14):
        parts = K.parts_for(size)
        assert parts.wide <= K.MAX_PARTS and size / (parts.wide * parts.deep) <= K.PART_TEXT_BYTES
    assert K.parts_for(10 ** 10).deep == 1


def test_teams_change_no_result(spark, monkeypatch):
    docs = R.documents(spark).persist()

    def results():
        found = passages.repeated_passages(docs, 60), ngrams.score_texts(docs, docs["doc_id"] % 5 == 1)
        return [sorted(map(repr, f.collect())) for f in found]

    direct = results()
    monkeypatch.setattr(K, "MAX_PARTS", 3)
    assert K.parts_for(0).deep > 1
    assert results() == direct
