"""The corpus pipeline stage by stage, over a small corpus made up for the test."""

import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import rows as R

SCHEMA = "doc_id long, source string, text string, Shard string"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus(spark):
    """60 clean documents, then short, repetitive, copied and leaked ones, by id."""
    rng = random.Random(11)
    clean = [R.words(rng, rng.randint(60, 120)) for _ in range(60)]
    passage = R.words(rng, 20)
    texts = clean + ["too short", None, "the same few words again " * 30]
    texts += [clean[0], clean[0].upper(), clean[1] + " "]
    texts += [f"{R.words(rng, 40)} {passage} {R.words(rng, 40)}"]
    rows = [(i, f"s{i % 2}", t, "x") for i, t in enumerate(texts)]
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _after(spark, corpus, *names):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns = docs.columns
    for name in names:
        docs = STAGES[name](spark, docs, corpus)
        assert docs.columns == columns
    return docs


def _ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_quality_rules_drop_short_and_repetitive_texts(spark, corpus):
    assert _ids(_after(spark, corpus, "quality rules")) == [*range(60), 63, 64, 65, 66]


def test_one_document_of_each_group_of_copies_stays(spark, corpus):
    assert _ids(_after(spark, corpus, "near duplicates")) == sorted({*range(63), 66})


def test_documents_with_benchmark_passages_go(spark, corpus):
    assert _ids(_after(spark, corpus, "decontamination")) == list(range(66))


def test_mix_repeats_whole_documents(spark, corpus):
    before = {r.doc_id: r for r in _after(spark, corpus).collect()}
    mixed = _after(spark, corpus, "source mix").collect()
    assert all(r == before[r.doc_id] for r in mixed)
    assert max(Counter(r.doc_id for r in mixed).values()) == 2


def test_shards_replace_a_column_of_that_name(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    sharded = STAGES["shards"](spark, docs, corpus)
    assert sharded.columns == ["doc_id", "source", "text", "shard", "slot"]
    assert _ids(sharded) == _ids(docs) and dict(sharded.dtypes)["shard"] == "int"


def test_whole_run_holds_only_clean_documents_once_per_draw(spark, corpus):
    result = corpus_pipeline.run(spark, corpus)
    rows = result.groupBy("doc_id").agg(F.count("*").alias("n"), F.countDistinct("shard", "slot").alias("places"))
    found = rows.collect()
    assert {r.doc_id for r in found} <= set(range(60)) and all(r.n == r.places <= 2 for r in found)
    words = F.size(F.split("text", " "))
    taken = {r.source: r.n for r in result.groupBy("source").agg(F.sum(words).alias("n")).collect()}
    # Weights 3 and 1, but a source gives at most twice its words.
    assert taken["s0"] > 1.7 * taken["s1"]


def test_empty_corpus(spark, corpus):
    folder = tempfile.mkdtemp(prefix="empty-")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{corpus}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
