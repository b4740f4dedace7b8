"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed hashes some words of a window and skips the others, at fixed places. Training
and benchmark windows with an equal seed are laid side by side, and the words around
them are compared, so a passage is found although words in it were replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import text as T
from transitlake.plans.workspace import shared_dir

#: Words that count (1) and words that are ignored (0). With any two of 16 words replaced,
#: at least one window and mask still agree.
MASKS = ("11101101001", "11010110011", "10010110111")
SPAN = len(MASKS[0])
#: Words compared before and after a window, and how many must be equal in all.
MARGIN = 4
MIN_EQUAL = 12
#: For shorter passages, this share of their words.
MIN_SHARE = 0.8
#: Seeds that are sent to the executors at a time; more seeds take more passes.
PASS_SEEDS = 250_000


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; none for a null."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_remove(parts, "")


def _seeds(words: Column, at: Column) -> Column:
    """One hash per mask over the window that starts at ``at``."""
    return F.array(*[F.xxhash64(F.lit(i), *[F.get(words, at + j) for j, c in enumerate(mask)
                                            if c == "1"]) for i, mask in enumerate(MASKS)])


def _windows(size: Column) -> Column:
    """Starts of all windows; none in shorter texts."""
    return F.explode(F.when(size >= SPAN, F.sequence(F.lit(0), size - SPAN)))


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """``seed, item_id, near, needed`` for every window and mask of the benchmark.

    ``near`` holds the window with its margins; places beyond the passage are null.
    """
    pad = F.array_repeat(F.lit(None).cast("string"), MARGIN)
    return (benchmark.select("item_id", words_of(F.col("text")).alias("words"))
            .select("item_id", "words", F.size("words").alias("n"), _windows(F.size("words")).alias("at"))
            .select("item_id", F.slice(F.concat(pad, "words", pad), F.col("at") + 1,
                                       SPAN + 2 * MARGIN).alias("near"),
                    F.least(F.lit(MIN_EQUAL), F.ceil(F.col("n") * MIN_SHARE)).alias("needed"),
                    F.explode(_seeds(F.col("words"), F.col("at"))).alias("seed"))
            .distinct())


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, text_hash, item_id, equal_words`` for each document that holds a passage.

    ``equal_words`` is the most that agree around one window. Texts and passages of
    fewer than ``SPAN`` words never match; nulls have no words. Repeated rows give one
    result, and an empty table gives none.
    """
    shared_dir(docs.sparkSession)
    seeds = benchmark_seeds(benchmark).checkpoint()
    passes = 1 + seeds.count() // PASS_SEEDS
    words = F.col("words")
    windows = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                           words_of(docs["text"]).alias("words"))
               .select("doc_id", "text_hash", "words", _windows(F.size(words)).alias("at"))
               .select("*", F.explode(_seeds(words, F.col("at"))).alias("seed")))

    def hits(some: DataFrame) -> DataFrame:
        # Written out, so that a text's words never leave the generated code of the scan.
        equal = sum((F.coalesce(F.get(words, F.col("at") + (j - MARGIN)) == F.get(
            F.col("near"), F.lit(j)), F.lit(False)).cast("int")
            for j in range(SPAN + 2 * MARGIN)), F.lit(0))
        return (windows.join(F.broadcast(some), "seed")
                .groupBy("doc_id", "text_hash", "item_id", "needed")
                .agg(F.max(equal).alias("equal_words"))
                .where(F.col("equal_words") >= F.col("needed")).drop("needed"))

    if passes == 1:
        return hits(seeds)
    found = reduce(DataFrame.union, [
        hits(seeds.where(F.pmod("seed", F.lit(passes)) == i)) for i in range(passes)])
    return (found.groupBy("doc_id", "text_hash", "item_id")
            .agg(F.max("equal_words").alias("equal_words")))


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a benchmark passage, with all their columns."""
    found = (overlaps(docs, benchmark).select(F.col("text_hash").alias("_hash"))
             .distinct().checkpoint())
    found = T.broadcast_if_small(found, found.count(), 1_000_000)
    return docs.join(found, F.xxhash64(docs["text"]) == found["_hash"], "left_anti")


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage and its equal words."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return overlaps(docs, benchmark).select("doc_id", "item_id", "equal_words")
