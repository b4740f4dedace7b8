"""Corpus operators against plain reckoning over small rows, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm import rows as R
from transitlake.llm import text as T
from transitlake.llm import (
    decontamination,
    mixing,
    ngrams,
    passages,
    repetition,
    sharding,
    simhash,
    tokens,
    toxicity,
    warc,
)


@pytest.fixture(scope="module")
def docs(spark):
    return R.documents(spark).persist()


@pytest.fixture(scope="module")
def plain(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def some_order(found):
    return sorted(found, key=repr)


def test_repetition_measures(docs, plain):
    def windows(w):
        count = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        return len({i + j for i in range(len(w) - 7) if count[tuple(w[i:i + 8])] > 1 for j in range(8)})

    repeated = "a b c d e f g h i j " * 4 + "x # $"
    spark = docs.sparkSession
    more = spark.createDataFrame([(-1, repeated + "\nq r\nq r\n\n")], "doc_id long, text string")
    df = docs.select("doc_id", "text").union(more)
    got = df.select("doc_id", repetition.repetition_measures(df["text"]).alias("m")).select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words").collect()
    want = []
    for i, t in [*plain, *more.collect()]:
        w, lines = R.split(t), [x for x in (t or "").split("\n") if R.split(x)]
        want.append((i, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t or ""),
                     len(lines) - len(set(lines)), windows(w)))
    assert some_order(map(tuple, got)) == some_order(want)


def test_longest_repeats_by_hand():
    import numpy as np
    doc = np.array([0] * 9 + [1] * 3)
    word = np.array([1, 2, 3, 9, 1, 2, 3, 1, 2, 1, 2, 3])
    assert repetition.longest_repeats(doc, word).tolist() == [3, 2, 1, 0, 3, 2, 1, 2, 1, 0, 0, 0]


def test_texts_of_short_repeats_are_dropped(spark):
    # Made-up texts: words said seven times in a row, and one phrase that comes back once.
    stutter = " ".join(f"w{i} " * 7 for i in range(8))
    phrase = "as we said before "
    plain = phrase + " ".join(f"a{i}" for i in range(40)) + " " + phrase
    df = spark.createDataFrame([(1, stutter), (2, plain)], "doc_id long, text string")
    m = repetition.repetition_measures(df["text"])
    got = df.select("doc_id", m.alias("m")).select(
        "doc_id", "m.n_repeat_words", "m.n_covered_words", "m.longest_repeat").collect()
    assert some_order(map(tuple, got)) == [(1, 0, 56, 6), (2, 0, 8, 4)]
    assert [r.doc_id for r in repetition.keep_good(df).collect()] == [2]


def test_good_rows_keep_their_columns(docs):
    kept = repetition.keep_good(docs)
    assert kept.columns == docs.columns
    assert 0 < kept.count() == docs.where(F.size(F.split(F.trim("text"), r"\s+")) >= 20).count()


def test_tokens_equal_the_library(docs, plain):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = docs.select("doc_id", tokens.token_count(docs["text"], path)).collect()
    want = [(i, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in plain]
    assert some_order(map(tuple, got)) == some_order(want)


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a/", "x" * 30000), (2, "http://b/", "é\r\n\r\nWARC/1.1\r\n"), (3, None, "x" * 30000),
             (4, "http://c/", None), (5, "http://d/", ""), (None, None, "only")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = str(tmp_path / "archive")
    warc.write_archive(df, folder)
    got = {r.page_id: r for r in warc.read_archive(spark, folder).collect()}
    assert len(got) == 6
    for i, _, html in pages:
        first = {3: 1, 5: 4}.get(i)
        assert got[i].type == ("revisit" if first else "response") and got[i].refers_to == first
        assert got[i].payload == (None if first else (html or "").encode())
        assert got[i].digest == warc.payload_digest((html or "").encode())


def test_broken_chunks_are_refused():
    with pytest.raises(ValueError):
        warc.from_chunks(b"5\r\nabc\r\n0\r\n\r\n")


def test_near_duplicate_groups(docs, plain):
    def mark(text):
        w = R.split(R.lower_ascii(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42)
                  for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [mark(t) for _, t in plain]
    root = list(range(len(plain)))
    for _ in plain:
        root = [min(root[j] for j in range(len(marks)) if (marks[i] ^ marks[j]).bit_count() <= 2)
                for i in range(len(marks))]
    lowest = {r: min((plain[i][0] for i in range(len(root)) if root[i] == r and plain[i][0] is not None),
                     default=None) for r in set(root)}
    want = [(i, m, lowest[r]) for (i, _), m, r in zip(plain, marks, root, strict=True)]
    got = [(r.doc_id, r.print % 2 ** 64, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert some_order(got) == some_order(want)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(root))


def test_crowded_anchors_lose_no_link(spark, monkeypatch):
    rng = random.Random(4)
    # Many fingerprints that differ in few bits, so that they share anchors, and some far away.
    near = {0x5DEECE66D1234567 ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ (1 << rng.randrange(40, 64))
            for _ in range(400)}
    marks = sorted(near | {rng.getrandbits(64) for _ in range(100)})
    prints = spark.createDataFrame([(m - (m >> 63 << 64),) for m in marks], "print long").repartition(4).persist()

    def groups(links):
        root = {m: m for m in marks}
        moved = True
        while moved:
            moved = False
            for a, b in links:
                low = min(root[a], root[b])
                moved |= (root[a], root[b]) != (low, low)
                root[a] = root[b] = low
        return root

    want = groups([(a, b) for a in marks for b in marks if a < b and (a ^ b).bit_count() <= 2])
    for most in (10_000, 50, 0):
        monkeypatch.setattr(simhash, "CROWDED", most)
        links = [(r.a % 2 ** 64, r.b % 2 ** 64) for r in simhash.near_links(prints).collect()]
        assert groups(links) == want


def test_uneven_keys_are_looked_up_alike_by_any_join(spark):
    rows = spark.range(300).select("id", F.when(F.col("id") < 200, 0).when(
        F.col("id") < 290, F.col("id")).alias("key")).persist()
    table = (rows.where("key < 280").groupBy("key").agg(F.count("*").alias("copies"))
             .withColumn("value", F.col("key") * 2).checkpoint())
    want = [(i, k, None if k is None or k >= 280 else 2 * k) for i, k in rows.collect()]
    for limit, hot_keys in ((1000, 10), (0, 10), (0, 1), (0, 1000)):
        got = T.look_up(rows, table, "key", limit, hot_keys).select("id", "key", "value")
        assert some_order(map(tuple, got.collect())) == some_order(want)


def test_leaks_survive_two_replaced_words(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lam mu nu xi omicron pi"
    changed = passage.replace("delta", "D").replace("kappa", "K")
    rows = [(1, f"before {passage.upper()}, after"), (2, f"so {changed} on"), (3, "alpha beta gamma delta"),
            (4, None), (5, ""), (6, passage[:40]), (1, f"before {passage.upper()}, after")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (8, None), (9, "short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.overlaps(df, items).collect()} == {(1, 7), (2, 7)}
    assert {r.doc_id for r in decontamination.keep_clean(df, items).collect()} == {3, 4, 5, 6}


def test_leaks_equal_a_plain_comparison(spark):
    rng = random.Random(8)
    items = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n)] for n in (11, 14, 30, 8, 0)]
    texts = []
    for i in range(60):
        words = list(rng.choice(items))
        for _ in range(rng.randint(0, 5)):
            if words:
                words[rng.randrange(len(words))] = "other"
        texts.append([*(rng.choice("abc") for _ in range(rng.randint(0, 9))), *words, "end"])
    span, margin = decontamination.SPAN, decontamination.MARGIN

    def most_equal(text, item):
        best = 0
        for i in range(len(text) - span + 1):
            for j in range(len(item) - span + 1):
                if any(all(text[i + k] == item[j + k] for k, c in enumerate(mask) if c == "1")
                       for mask in decontamination.MASKS):
                    best = max(best, sum(text[i + k] == item[j + k] for k in range(-margin, span + margin)
                                         if 0 <= i + k < len(text) and 0 <= j + k < len(item)))
        return best

    want = {(i, n, most_equal(t, item)) for i, t in enumerate(texts) for n, item in enumerate(items)
            if most_equal(t, item) >= max(1, min(12, math.ceil(0.8 * len(item))))}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(items)], "item_id long, text string")
    found = decontamination.overlaps(docs, bench).collect()
    assert len(want) > 10 and {(r.doc_id, r.item_id, r.equal_words) for r in found} == want


def test_mix_meets_targets(docs):
    mix = mixing.mix_sources(docs, n_shards=3).select("row.source", "size", "source_size", "target", "draws")
    by_source = mix.groupBy("source").agg(
        F.sum(F.col("size") * F.size("draws")).alias("taken"), F.sum("size").alias("own"),
        F.max("size").alias("largest"), F.first("target").alias("target"),
        F.first("source_size").alias("stated"), F.max(F.size("draws")).alias("copies")).collect()
    assert mix.count() == docs.count()
    assert sum(r.target for r in by_source) == pytest.approx(1.5 * sum(r.own for r in by_source))
    for r in by_source:
        assert r.own == r.stated and r.copies <= 2 and r.target <= 2 * r.own
        assert abs(r.taken - r.target) <= r.largest / 2 + 1


def test_small_sources_come_near_their_targets(spark):
    # Made-up sources of a dozen texts each, of very unequal lengths.
    rows = [(12 * s + i, f"s{s}", "w " * (3 ** (i % 6) + 7 * i + s)) for s in range(6) for i in range(12)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken = F.sum(F.col("size") * F.size("draws"))
    by_source = (mixing.mix_sources(df).groupBy("row.source")
                 .agg((taken / F.first("target")).alias("share")).collect())
    assert len(by_source) == 6 and all(abs(r.share - 1) < 0.03 for r in by_source)


def test_quotas_are_dealt_whole(spark):
    quotas = spark.createDataFrame([("a", 50), (None, 7), ("c", 0), ("d", 13)], "source string, blocks long")
    dealt = mixing.shard_quotas(quotas, 5).collect()
    by_source, by_shard = Counter(), Counter()
    for r in dealt:
        by_source[r.source] += r.blocks
        by_shard[r.shard] += r.blocks
    assert by_source == {"a": 50, None: 7, "d": 13}
    assert len(by_shard) == 5 and max(by_shard.values()) - min(by_shard.values()) <= 3


def test_shards_are_even_and_gapless(spark):
    df = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") % 3 > 0, F.sha2(F.col("id").cast("string"), 256)).otherwise("same").alias("text"))
    rows = sharding.shard_documents(df, 6).collect()
    slots, sizes = {}, Counter()
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += r["size"]
    assert len(rows) == 3000 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 200


def test_small_groups_of_copies_share_a_shard(spark):
    df = spark.range(40_000).select(F.col("id").alias("doc_id"), F.sha2(
        (F.col("id") % 4_000).cast("string"), 256).alias("text"))
    rows = sharding.shard_documents(df, 6)
    assert rows.groupBy("row.text").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    sizes = [r.bytes for r in rows.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(sizes) == 6 and max(sizes) - min(sizes) <= 0.02 * 40_000 * 72 / 6


def test_scores_count_training_tokens(docs, plain):
    held = F.coalesce(docs["doc_id"], F.lit(0)) % 5 == 1
    got = ngrams.score_texts(docs, held).collect()
    sides = [((i or 0) % 5 == 1, [*R.split(R.lower_ascii(t)), None]) for i, t in plain]
    count = Counter(w for out, ws in sides if not out for w in ws)
    n, v = sum(count.values()), len(count)
    want = [(i, out, len(ws), sum(count[w] > 0 for w in ws), n, round(sum(
        math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws), 6))
        for (i, _), (out, ws) in zip(plain, sides, strict=True)]
    assert some_order((*r[:5], round(r.base_score, 6)) for r in got) == some_order(want)
    assert all(r.score <= 0 for r in got)


def test_severity_follows_three_grades(spark):
    rng = random.Random(2)
    rows = [(i, i % 3, R.words(rng, 30) + " bad" * (i % 3 > 0) + " worst" * (i % 3 > 1)) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, grade int, text string")
    model = toxicity.fit_severity(df.where("doc_id < 200"), df, "grade")
    got = df.where("doc_id >= 200").select("grade", toxicity.severity(F.col("text"), model).alias("s")).collect()
    assert all(abs(r.s - r.grade) < 0.5 for r in got)


def test_passages_are_removed_exactly(docs, plain):
    length = 60
    texts = [(i, (t or "").encode()) for i, t in plain]
    count = Counter(b[p:p + length] for _, b in texts for p in range(len(b) - length + 1))
    want = []
    for i, b in texts:
        gone = {q for p in range(len(b) - length + 1) if count[b[p:p + length]] > 1 for q in range(p, p + length)}
        want.append((i, len(b), len(gone), hashlib.sha256(
            bytes(c for q, c in enumerate(b) if q not in gone)).hexdigest()))
    got = [(r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.spans), r.kept_sha256)
           for r in passages.repeated_passages(docs, length).collect()]
    assert some_order(got) == some_order(want)


def test_empty_tables(spark):
    none = R.no_documents(spark)
    items = spark.createDataFrame([], "item_id long, text string")
    for df in (repetition.keep_good(none), simhash.keep_one_per_group(none), mixing.mixed_rows(none),
               decontamination.keep_clean(none, items), sharding.shard_documents(none),
               ngrams.score_texts(none, F.lit(False)), passages.repeated_passages(none),
               none.select(toxicity.severity(none["text"], toxicity.fit_severity(
                   none, none.withColumn("grade", F.lit(1)), "grade")))):
        assert df.collect() == []
